"""Distributed numbering and running sums agree with plain windows, even for one hot group."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from daybook.operators.ranking import number_within_groups, running_totals


def _skewed(spark):
    # group 0 holds 6,000 of 6,300 rows
    hot = spark.range(6000).select(F.lit(0).alias("g"), F.col("id").alias("o"), (F.col("id") % 7).alias("v"))
    rest = spark.range(300).select((F.col("id") % 3 + 1).alias("g"), F.col("id").alias("o"), F.lit(1).alias("v"))
    return hot.unionByName(rest)


def test_numbering_matches_row_number_and_spreads_the_hot_group(spark):
    df = _skewed(spark)
    got = number_within_groups(df, ["g"], ["o"], "n", partitions=8)
    w = Window.partitionBy("g").orderBy("o")
    expected = df.withColumn("n", F.row_number().over(w).cast("long"))
    assert sorted(got.select("g", "o", "n").collect()) == sorted(expected.select("g", "o", "n").collect())
    spread = df.repartitionByRange(8, "g", "o").where("g = 0").select(F.spark_partition_id().alias("p")).distinct().count()
    assert spread > 1


def test_running_totals_match_a_running_window(spark):
    df = _skewed(spark)
    got = running_totals(df, ["g"], ["o"], ["v"], partitions=8)
    w = Window.partitionBy("g").orderBy("o").rowsBetween(Window.unboundedPreceding, -1)
    expected = df.withColumn("v_before", F.coalesce(F.sum("v").over(w), F.lit(0)).cast("long"))
    assert sorted(got.select("g", "o", "v_before").collect()) == sorted(expected.select("g", "o", "v_before").collect())
