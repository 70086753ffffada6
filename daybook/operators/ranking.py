"""Dense 1-based numbering within groups, without putting a whole group into one task.

A window partitioned by a coarse group (a calendar day) sends every row of the group to one task,
which cannot scale when a day is a large share of all rows.  Here the rows are range-partitioned
and sorted on (group, order), so a large group spans many partitions.  Each partition counts its
rows per group; a running sum over those small counts gives every (group, partition) block its
offset; a row's number is its block offset plus its position inside the block.  The sorted rows are
written once to the shared folder together with their block and row ids, so every later pass sees
the same blocks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.session import new_area


def _materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a fresh table in the shared folder and read it back (cuts lineage)."""
    path = new_area(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def number_within_groups(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[str],
    name: str,
    partitions: int | None = None,
) -> DataFrame:
    """``df`` plus ``name``: the 1-based position of each row within its group by ``order_cols``.

    ``order_cols`` must make a total order within a group, so the numbering is deterministic.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [*group_cols, *order_cols]
    # row ids are assigned once, in sorted order, and stored with the rows
    ordered = _materialize(
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_row_id", F.monotonically_increasing_id())
        .withColumn("_part", F.spark_partition_id()),
        "ranking",
    )
    blocks = ordered.groupBy(*group_cols, "_part").agg(
        F.min("_row_id").alias("_first_id"), F.count(F.lit(1)).alias("_rows")
    )
    before = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_before", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
    blocks = blocks.drop("_rows")
    # the block table has at most (partitions + groups) rows; the planner broadcasts it when small
    joined = ordered.join(blocks, [*group_cols, "_part"], "inner")
    return joined.withColumn(
        name, (F.col("_before") + F.col("_row_id") - F.col("_first_id") + F.lit(1)).cast("long")
    ).drop("_row_id", "_part", "_first_id", "_before")


def running_totals(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[str],
    value_cols: list[str],
    partitions: int | None = None,
) -> DataFrame:
    """``df`` plus ``<v>_before``: the sum of ``v`` over earlier rows of the group, per value column.

    Rows are range-partitioned and sorted on (group, order) and written once, so a large group spans
    many partitions.  Each (group, partition) block is summed; a running sum over the blocks gives
    each block its offset; inside a block a window adds the earlier rows.  A window only ever holds
    one block, which is bounded by the partition size, so no task receives a whole group.
    ``order_cols`` must make a total order within a group.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [*group_cols, *order_cols]
    ordered = _materialize(
        df.repartitionByRange(n, *keys).sortWithinPartitions(*keys).withColumn("_part", F.spark_partition_id()),
        "running",
    )
    blocks = ordered.groupBy(*group_cols, "_part").agg(*[F.sum(v).alias(f"_blk_{v}") for v in value_cols])
    earlier_blocks = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(
        *group_cols, "_part",
        *[F.coalesce(F.sum(f"_blk_{v}").over(earlier_blocks), F.lit(0)).alias(f"_off_{v}") for v in value_cols],
    )
    earlier_rows = Window.partitionBy(*group_cols, "_part").orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, -1
    )
    joined = ordered.join(blocks, [*group_cols, "_part"], "inner")
    return joined.select(
        *df.columns,
        *[(F.col(f"_off_{v}") + F.coalesce(F.sum(v).over(earlier_rows), F.lit(0))).cast("long").alias(f"{v}_before")
          for v in value_cols],
    )
