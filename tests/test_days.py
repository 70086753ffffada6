"""Local days, ordering, the message cap and the character budget."""

import datetime as dt

from pyspark.sql import functions as F

from daybook.functions import days
from daybook.operators import days as day_ops
from daybook.plans import digests as digest_plan
from rows import messages, utc

Z = "Europe/Moscow"


def test_moscow_day_bounds(spark):
    df = messages(spark, [{"sent_at": utc(2026, 7, 11, 21, 0)}, {"sent_at": utc(2026, 7, 12, 20, 59, 59, 999999)}])
    rows = day_ops.bucket_local_days(df, Z).collect()
    assert {r.local_date for r in rows} == {dt.date(2026, 7, 12)}
    assert rows[0].day_start == dt.datetime(2026, 7, 11, 21) and rows[0].day_end == dt.datetime(2026, 7, 12, 21)


def test_clock_changes_give_23_and_25_hour_days(spark):
    df = messages(spark, [{"sent_at": utc(2026, 3, 29, 12)}, {"sent_at": utc(2026, 10, 25, 12)}])
    rows = sorted(day_ops.bucket_local_days(df, "Europe/Berlin").collect(), key=lambda r: r.local_date)
    assert [(r.day_end - r.day_start).total_seconds() / 3600 for r in rows] == [23, 25]


def test_previous_local_day():
    assert days.previous_local_day("2026-07-13T01:00:00+00:00", Z) == dt.date(2026, 7, 12)
    for bad in ["2026-07-13T01:00:00", ("2026-07-13T01:00:00Z", "Mars/Base")]:
        try:
            days.previous_local_day(*bad) if isinstance(bad, tuple) else days.previous_local_day(bad, Z)
        except ValueError:
            continue
        raise AssertionError(f"accepted {bad}")


def _budget(spark, lengths):
    base = utc(2026, 7, 12, 10)
    df = messages(spark, [{"sent_at": base + dt.timedelta(seconds=i), "text": "я" * n} for i, n in enumerate(lengths)])
    return [(len(r.text), r.is_cut) for r in day_ops.capped_messages(df, Z).orderBy("msg_rank").collect()]


def test_character_budget(spark):
    assert _budget(spark, [59990, 50, 5]) == [(59990, False), (10, True)]
    assert _budget(spark, [60000, 5]) == [(60000, False)]


def test_message_cap_and_counts(spark):
    base = utc(2026, 7, 12, 10)
    recs = [{"sent_at": base + dt.timedelta(seconds=i), "text": "t"} for i in range(200)]
    recs.append({"sent_at": base + dt.timedelta(seconds=500), "text": "late https://a.com/x"})
    df = messages(spark, recs)
    counts = digest_plan.daily_counts(df, "2026-07-11", "2026-07-13", Z).orderBy("digest_date").collect()
    assert [(r.message_count, r.link_count) for r in counts] == [(0, 0), (201, 0), (0, 0)]
    assert day_ops.capped_messages(df, Z).count() == 200


def test_ranking_is_dense_and_partition_independent(spark):
    base = utc(2026, 7, 12, 0)
    recs = [{"sent_at": base + dt.timedelta(minutes=(i * 7) % 3000), "id": i, "chat": -(i % 3),
             "run_seq": 1 + i % 2, "source_seq": i} for i in range(400)]
    df = messages(spark, recs)
    a = {(r.source_chat_id, r.source_message_id): (r.local_date, r.msg_rank) for r in day_ops.order_day_messages(df, Z).collect()}
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = {(r.source_chat_id, r.source_message_id): (r.local_date, r.msg_rank) for r in day_ops.order_day_messages(df, Z).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == b
    from pyspark.sql import Window

    w = Window.partitionBy("local_date").orderBy(*day_ops.DAY_ORDER)
    plain = day_ops.with_local_date(df, Z).withColumn("r", F.row_number().over(w)).collect()
    assert {(r.source_chat_id, r.source_message_id): (r.local_date, r.r) for r in plain} == a


def test_caps_laws_on_the_sample(spark, data_root):
    import os

    import daybook.jobs as jobs

    folder = os.path.join(data_root, "sf0.01")
    kept = jobs.apply_char_budget(spark, folder)
    per_day = kept.groupBy("local_date").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.length("text")).alias("chars"),
        F.max("msg_rank").alias("last"), F.sum(F.col("is_cut").cast("int")).alias("cuts"),
        F.max(F.when(F.col("is_cut"), F.col("msg_rank"))).alias("cut_rank"),
    ).collect()
    assert all(r.n <= 200 and r.chars <= 60000 and r.last == r.n for r in per_day)
    assert all(r.cuts <= 1 and (r.cut_rank is None or r.cut_rank == r.last) for r in per_day)
    days = {r.local_date: r for r in jobs.capped_days(spark, folder).collect()}
    assert all(d.kept_count <= min(200, d.message_count) and d.kept_chars <= 60000 for d in days.values())
