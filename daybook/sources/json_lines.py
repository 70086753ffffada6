"""Landed JSON Lines files: one folder per import run, one record per line, unreadable lines kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daybook.sources import schemas

#: Files of run 12 lie in the folder ``import_run=12``.
RUN_FOLDER = "import_run"
UNREADABLE_LINE = "unreadable_line"


def read_json_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw records of every line, with ``unreadable_line`` for those that hold no record.

    A record is one JSON object whose fields have the declared types; an absent field is null and an unknown one is
    ignored.  Any other line, such as one that was cut off, comes back whole in ``unreadable_line`` with all
    fields null.  Lines of white space only hold nothing and are skipped.  The run is that of the file's folder,
    which an unreadable line has as well.
    """
    lines = T.StructType([T.StructField("value", T.StringType()), T.StructField(RUN_FOLDER, T.LongType())])
    text = spark.read.schema(lines).option("lineSep", "\n").text(folder).where(F.col("value").rlike(r"\S"))
    record = T.StructType([*schemas.RAW.fields, T.StructField("_unreadable", T.StringType())])
    parsed = F.from_json("value", record, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_unreadable"})
    # the parser also takes the first of several values in a line, and arrays
    readable = parsed["_unreadable"].isNull() & F.col("value").rlike(r"(?s)\A\s*\{.*\}\s*\z")
    rows = text.select("value", RUN_FOLDER, parsed.alias("record"), F.coalesce(readable, F.lit(False)).alias("readable"))
    return rows.select(
        *[
            F.col(RUN_FOLDER).alias("run_seq") if f.name == "run_seq" else F.when(F.col("readable"), F.col("record")[f.name]).alias(f.name)
            for f in schemas.RAW.fields
        ],
        F.when(~F.col("readable"), F.col("value")).alias(UNREADABLE_LINE),
    )


def write_json_lines(records: DataFrame, folder: str) -> None:
    """Write raw records as one file per run; rows with an ``unreadable_line`` are written as that line."""
    line = F.to_json(F.struct(*schemas.RAW.fieldNames()))
    if UNREADABLE_LINE in records.columns:
        line = F.coalesce(UNREADABLE_LINE, line)
    lines = records.select(line.alias("value"), F.col("run_seq").alias(RUN_FOLDER))
    lines.repartition(RUN_FOLDER).write.partitionBy(RUN_FOLDER).text(folder)
