"""Publishing and link-table laws: partial export reruns, repeated inserts, repeated pruning."""

import datetime as dt
import os

from daybook.operators import links as link_ops
from daybook.plans import linking, publishing
from daybook.sources.tables import Tables


def test_export_rerun_replaces_only_the_dates_written(spark, scratch):
    folder = os.path.join(scratch, "texts")
    a, b = dt.date(2026, 7, 11), dt.date(2026, 7, 12)
    first = spark.createDataFrame([(a, "# A\n\nline\n"), (b, "# B\n")], "digest_date date, markdown string")
    publishing.export_digest_text(first, folder)
    publishing.export_digest_text(spark.createDataFrame([(b, "# B v2\n\n")], "digest_date date, markdown string"), folder)
    got = {r.digest_date: r.content for r in publishing.read_digest_texts(spark, folder).collect()}
    assert got == {a: "# A\n\nline\n", b: "# B v2\n\n"}


def _copy_sample(spark, data_root, scratch):
    src = os.path.join(data_root, "sf0.001")
    folder = os.path.join(scratch, "in")
    for name in ["stored_messages", "stored_links"]:
        spark.read.parquet(os.path.join(src, f"{name}.parquet")).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return Tables.in_folder(spark, folder, write_root=os.path.join(scratch, "out"))


def test_inserting_links_again_adds_nothing(spark, data_root, scratch):
    t = _copy_sample(spark, data_root, scratch)
    before = t.links().count()
    added = linking.store_links(t, link_ops.extract_message_links(t.messages())).count()
    assert t.links().count() == before + added
    assert linking.store_links(t, link_ops.extract_message_links(t.messages())).count() == 0
    assert t.links().groupBy("source_chat_id", "source_message_id", "url").count().where("count > 1").count() == 0


def test_pruning_twice_gives_the_same_rows(spark, data_root, scratch):
    t = _copy_sample(spark, data_root, scratch)
    once = linking.prune_orphan_links(t)
    twice = linking.prune_orphan_links(once)
    assert sorted(once.links().collect()) == sorted(twice.links().collect())
    assert once.links().join(t.messages(), ["source_chat_id", "source_message_id"], "left_anti").count() == 0
