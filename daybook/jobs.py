"""Ready-to-run jobs over a folder of Parquet tables.

Every function takes a ``SparkSession`` and the folder holding ``raw_messages``, ``import_runs``,
``stored_messages``, ``stored_links``, ``stored_digests`` and ``model_responses`` (one
``<name>.parquet`` each) and returns a DataFrame.  Jobs that write (imports, link inserts, digest
publishing, streams) never touch that folder: they write to a fresh location under the session's
``spark.checkpoint.dir`` and return what they wrote, read back from storage.  The parameters are
the defaults a scheduled deployment uses: the Europe/Moscow zone, a digest range of
2026-02-27 to 2026-06-02, and the title ``Chat digest``.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook import session
from daybook.functions import profiles
from daybook.functions.days import DEFAULT_ZONE, previous_local_day
from daybook.operators import days as day_ops
from daybook.operators import digest as dg
from daybook.operators import domains, gaps, ingest, links as link_ops, quality, runs as run_ops, threads, topics, versions
from daybook.plans import digests as digest_plan
from daybook.plans import importing, linking, publishing, search, upkeep
from daybook.plans.summarizers import RecordedReplies
from daybook.sources import tables as tbl
from daybook.streaming import groups, incremental, sessions

ZONE = DEFAULT_ZONE
RANGE_FIRST = dt.date(2026, 2, 27)
RANGE_LAST = dt.date(2026, 6, 2)
REFRESH_FIRST = dt.date(2026, 3, 1)
REFRESH_LAST = dt.date(2026, 5, 31)
SCAN_START = dt.datetime(2026, 4, 1, 21, 0, tzinfo=dt.UTC)
SCAN_END = dt.datetime(2026, 4, 8, 21, 0, tzinfo=dt.UTC)
AS_OF = "2026-04-13T01:00:00+00:00"
SEARCHES = ["API", "далее", "docs example"]
DELETED_SENDERS = [6000000000, 6000000001, 6000000002]


def _tables(spark: SparkSession, data_dir: str, label: str | None = None) -> tbl.Tables:
    session.prepare(spark)
    root = session.new_area(spark, label) if label else None
    return tbl.Tables.in_folder(spark, data_dir, write_root=root)


def _classified(t: tbl.Tables) -> DataFrame:
    runs = t.import_runs()
    return ingest.classify_import(ingest.listed_rows(t.raw_messages(), runs), t.known_keys())


# ---- scans -------------------------------------------------------------------------------

def scan_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed raw records read with the declared schema, every record kept as it landed."""
    session.prepare(spark)
    return tbl.scan_history(spark, [os.path.join(data_dir, "raw_messages.parquet")])


def scan_messages_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored messages of all chats sent in [2026-04-01T21:00Z, 2026-04-08T21:00Z)."""
    return tbl.scan_messages_between(_tables(spark, data_dir).messages(), SCAN_START, SCAN_END)


# ---- landed records ----------------------------------------------------------------------

def normalize_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed record normalized: ids defaulted, time parsed, sender and attachment derived."""
    return ingest.normalize_messages(_tables(spark, data_dir).raw_messages())


def filter_content_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed records that carry content (no service records, no null or empty text)."""
    return ingest.filter_content_messages(_tables(spark, data_dir).raw_messages())


def validate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Content records with their reject reason and UTC send time."""
    raw = _tables(spark, data_dir).raw_messages()
    return ingest.validate_messages(raw.where(ingest.content_condition()))


def resolve_sender_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sender display name of every landed record."""
    raw = _tables(spark, data_dir).raw_messages()
    return raw.select(
        "run_seq", "source_seq", "sender_id", profiles.display_name(F.col("sender")).alias("sender_display_name")
    )


def label_attachments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The short attachment type of every landed record."""
    raw = _tables(spark, data_dir).raw_messages()
    return raw.select(
        "run_seq", "source_seq", "media_class", profiles.attachment_type(F.col("media_class")).alias("attachment_type")
    )


def classify_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """One import outcome per landed row of a listed run."""
    c = _classified(_tables(spark, data_dir))
    return c.select("run_seq", "source_seq", "source_chat_id", "source_message_id", "outcome", "reject_reason")


def match_existing_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted rows split into new and existing by message key."""
    c = _classified(_tables(spark, data_dir))
    return c.where(F.col("outcome").isin(ingest.NEW, ingest.EXISTING)).select(
        "run_seq", "source_seq", "source_chat_id", "source_message_id", "outcome"
    )


def changed_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted re-sends whose text differs from the text kept for their key."""
    t = _tables(spark, data_dir)
    return quality.changed_resends(_classified(t), t.messages())


# ---- import runs ---------------------------------------------------------------------------

def import_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counters, sum check and status per listed import run."""
    t = _tables(spark, data_dir)
    s = run_ops.import_summary(_classified(t), t.import_runs())
    return s.select("run_seq", "run_id", *run_ops.COUNTERS, "consistent", "status", "error_code")


def import_checkpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative counters of each run after every 100 processed rows."""
    t = _tables(spark, data_dir)
    return run_ops.import_checkpoints(_classified(t), t.import_runs(), 100)


def import_run_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every state of every run, as the import appends them to the run ledger."""
    result = importing.import_history(_tables(spark, data_dir, "import-ledger"))
    return result.ledger


def reject_reasons_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected rows per run and reason."""
    t = _tables(spark, data_dir)
    return run_ops.reject_reasons_by_run(_classified(t), t.import_runs())


def runs_to_retry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chats whose latest run failed, with the rows that run landed."""
    t = _tables(spark, data_dir)
    return run_ops.runs_to_retry(t.import_runs(), t.raw_messages())


def import_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the landed rows; one summary row per run, after the writes."""
    result = importing.import_history(_tables(spark, data_dir, "import"))
    return result.summary.select("run_id", "source_chat_ref", *run_ops.COUNTERS, "status", "error_code")


def insert_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored messages table after importing the landed rows."""
    result = importing.import_history(_tables(spark, data_dir, "insert-messages"))
    return result.tables.messages()


def quarantine_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected landed rows with their reasons, as the import quarantines them."""
    t = _tables(spark, data_dir, "quarantine")
    importing.import_history(t)
    return importing.read_quarantine(t)


def incremental_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored messages table after importing the landed rows as a restartable stream."""
    t = _tables(spark, data_dir, "incremental-import")
    layout = incremental.incremental_import(t, os.path.join(data_dir, "raw_messages.parquet"), t.write_root)
    return incremental.imported_messages(t, layout)


def resume_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """An import broken off after it stored its messages, then finished: each run's state at both times."""
    t = _tables(spark, data_dir, "resume-import")
    importing.store_new_messages(t, importing.begin_import(t))
    at_stop = session.staged(importing.latest_run_states(importing.read_ledger(t)), "states-at-stop")
    result = importing.import_history(t)
    latest = importing.latest_run_states(result.ledger).join(
        at_stop.select("run_id", F.col("status").alias("status_at_stop")), "run_id"
    )
    return t.import_runs().select("run_seq", "run_id").join(latest, "run_id").select(
        "run_seq", "run_id", "status_at_stop", "status", *run_ops.COUNTERS, "error_code"
    )


def import_run_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wall time of every import run with the number of rows it landed."""
    t = _tables(spark, data_dir)
    return run_ops.import_run_durations(t.import_runs(), t.run_finishes(), t.raw_messages())


def compact_message_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored messages rewritten in folders by date, so that one day is read alone."""
    columns = ["source_chat_id", "source_message_id", "sent_at", "sent_date", "sender_id", "sender_display_name", "text",
               "attachment_type", "reply_to_message_id", "imported_at", "run_seq", "source_seq"]
    return upkeep.compact_messages(_tables(spark, data_dir, "compact")).select(*columns)


def delete_sender_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deletes what three senders wrote, with its links; one row per date whose digest this changes."""
    return upkeep.delete_sender_messages(_tables(spark, data_dir, "delete-senders"), DELETED_SENDERS, ZONE)


def import_after_deletion(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored messages after three senders' messages were deleted and the landed rows imported."""
    t = _tables(spark, data_dir, "import-after-deletion")
    upkeep.delete_sender_messages(t, DELETED_SENDERS, ZONE)
    return importing.import_history(t).tables.messages()


# ---- days and caps ---------------------------------------------------------------------------

def bucket_local_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored message with its Moscow date and that day's UTC bounds."""
    return day_ops.bucket_local_days(_tables(spark, data_dir).messages(), ZONE)


def select_previous_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored messages of the local day before 2026-04-13T01:00Z (2026-04-12 in Moscow)."""
    day = previous_local_day(AS_OF, ZONE)
    msgs = day_ops.in_local_days(_tables(spark, data_dir).messages(), day, day, ZONE)
    return msgs.select(F.lit(day).alias("digest_date"), "source_chat_id", "source_message_id", "sent_at", "text")


def order_day_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored message ranked within its local day."""
    return day_ops.order_day_messages(_tables(spark, data_dir).messages(), ZONE)


def first_messages_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The earliest 200 stored messages of each local day."""
    return day_ops.first_messages_per_day(_tables(spark, data_dir).messages(), ZONE)


def apply_char_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's first 200 messages within 60,000 characters, the crossing text cut."""
    return day_ops.capped_messages(_tables(spark, data_dir).messages(), ZONE)


def capped_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per local day: messages, what survives the caps, and whether the input was truncated."""
    counts, _ = digest_plan.digest_inputs(_tables(spark, data_dir).messages(), None, None, ZONE)
    return counts.select("local_date", "message_count", "kept_count", "kept_chars", "count_capped",
                         "budget_cut", "is_truncated")


def daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages and capped links for every date of the digest range, empty days included."""
    return digest_plan.daily_counts(_tables(spark, data_dir).messages(), RANGE_FIRST, RANGE_LAST, ZONE)


def chat_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages and capped links per chat and local day."""
    counts, _ = digest_plan.digest_inputs(
        _tables(spark, data_dir).messages(), None, None, ZONE, group_cols=("source_chat_id",)
    )
    return counts.select("source_chat_id", "local_date", "message_count", "link_count")


def attachment_mix_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored messages per local day and attachment type."""
    return quality.attachment_mix_daily(_tables(spark, data_dir).messages(), ZONE)


def approx_active_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct senders per local day."""
    return quality.approx_active_senders(_tables(spark, data_dir).messages(), ZONE)


def sender_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sender with the latest display name and activity counts."""
    return quality.sender_directory(_tables(spark, data_dir).messages())


def missing_message_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps in the ids of each chat's history, and how many of the missing messages were replied to."""
    t = _tables(spark, data_dir)
    return gaps.missing_message_ranges(t.raw_messages(), t.messages())


def daily_topic_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten words that set each local day's talk apart."""
    return topics.daily_topic_words(_tables(spark, data_dir).messages(), ZONE)


def dangling_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored messages replying to an id not stored in their chat."""
    return quality.dangling_replies(_tables(spark, data_dir).messages())


def reply_thread_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thread root and depth of every stored message."""
    t = _tables(spark, data_dir)
    session.shared_root(spark)
    return threads.reply_thread_roots(t.messages())


def related_message_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages of each chat grouped by replies and by links shared on the same day."""
    return threads.related_message_groups(_tables(spark, data_dir).messages(), ZONE)


def live_message_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The groups of related messages, kept by a restartable stream over the stored messages."""
    session.prepare(spark)
    root = session.new_area(spark, "live-groups")
    groups.stream_groups(spark, os.path.join(data_dir, "stored_messages.parquet"), root, ZONE)
    return groups.read_groups(spark, root)


def conversation_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each chat's conversations, separated by 30 minutes of silence, from a restartable stream."""
    session.prepare(spark)
    root = session.new_area(spark, "sessions")
    sessions.stream_sessions(spark, os.path.join(data_dir, "stored_messages.parquet"), root)
    return sessions.read_sessions(spark, root)


def audit_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows breaking each declared rule of the stored tables."""
    t = _tables(spark, data_dir)
    return quality.audit_constraints(t.messages(), t.links(), t.digest_versions().drop("version"), t.import_runs())


# ---- links ---------------------------------------------------------------------------------

def extract_url_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trimmed URL candidate of every stored text."""
    return link_ops.extract_url_candidates(_tables(spark, data_dir).messages())


def canonicalize_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical form of every valid URL candidate."""
    cands = link_ops.extract_url_candidates(_tables(spark, data_dir).messages())
    return link_ops.canonicalize_links(cands).select("source_chat_id", "source_message_id", "pos", "url")


def extract_message_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct canonical links of every stored message, in first-seen order."""
    return link_ops.extract_message_links(_tables(spark, data_dir).messages())


def insert_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """The links table after adding the links of every stored message."""
    t = _tables(spark, data_dir, "insert-links")
    linking.store_links(t, link_ops.extract_message_links(t.messages()))
    return t.links()


def prune_orphan_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """The links table rewritten without links of missing messages."""
    return linking.prune_orphan_links(_tables(spark, data_dir, "prune-links")).links()


def store_daily_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """The links table after storing the links of each day's capped digest input."""
    t = _tables(spark, data_dir, "daily-links")
    _, kept = digest_plan.digest_inputs(t.messages(), RANGE_FIRST, RANGE_LAST, ZONE)
    linking.store_links(t, link_ops.extract_message_links(kept))
    return t.links()


def incremental_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """The links table after extracting links from stored messages read as a stream."""
    t = _tables(spark, data_dir, "incremental-links")
    return incremental.incremental_links(t, os.path.join(data_dir, "stored_messages.parquet"), t.write_root)


def link_hosts_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links, messages and chats per local day and host."""
    return link_ops.link_hosts_daily(link_ops.dated_links(_tables(spark, data_dir).messages(), ZONE))


def link_hosts_by_chat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which sites each chat shares: links, messages, first and last day per chat and host."""
    return link_ops.link_hosts_by_chat(link_ops.dated_links(_tables(spark, data_dir).messages(), ZONE))


def top_links_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten URLs shared in the most messages on each local day."""
    return link_ops.top_links_per_day(link_ops.dated_links(_tables(spark, data_dir).messages(), ZONE))


def url_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where and when each URL was first shared, and how widely."""
    return link_ops.url_first_seen(link_ops.dated_links(_tables(spark, data_dir).messages(), ZONE))


def link_domains_by_chat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and messages per chat and registrable domain, subdomains counted together."""
    t = _tables(spark, data_dir)
    return domains.link_domains_by_chat(t.messages(), t.public_suffixes())


def search_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links whose messages hold all words of a query, found through an index of the stored messages."""
    t = _tables(spark, data_dir, "search-links")
    search.build_link_search(t)
    return search.search_links(t, SEARCHES)


def approx_distinct_links_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct URLs per local day."""
    return link_ops.approx_distinct_links_per_day(link_ops.dated_links(_tables(spark, data_dir).messages(), ZONE))


# ---- digests -------------------------------------------------------------------------------

def _day_prompts(t: tbl.Tables) -> tuple[DataFrame, DataFrame, DataFrame]:
    counts, kept = digest_plan.digest_inputs(t.messages(), None, None, ZONE)
    prompts = dg.assemble_prompts(kept)
    return counts, kept, prompts


def assemble_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The summarizer input of every active local day."""
    counts, _, prompts = _day_prompts(_tables(spark, data_dir))
    flags = counts.select(F.col("local_date").alias("digest_date"), "is_truncated")
    return prompts.join(flags, "digest_date").select("digest_date", "prompt", "message_lines", "link_lines", "is_truncated")


def build_digest_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """One summarizer request per active local day."""
    _, _, prompts = _day_prompts(_tables(spark, data_dir))
    return dg.build_requests(prompts)


def generate_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """One summarizer reply (or llm_error) per active day, staged once.

    The summarizer here replays the recorded replies log (latest attempt per day).
    """
    t = _tables(spark, data_dir, "generate")
    _, _, prompts = _day_prompts(t)
    requests = dg.build_requests(prompts)
    path = os.path.join(t.write_root, "replies")
    RecordedReplies(t.responses()).replies(requests, ["digest_date"]).write.parquet(path)
    return spark.read.parquet(path).select("digest_date", "response", "error_code")


def extract_response_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digest text or llm_error for every recorded reply."""
    return dg.extract_response_text(_tables(spark, data_dir).responses())


def validate_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation of every recorded all-chats reply against its day's capped links."""
    t = _tables(spark, data_dir)
    _, kept = digest_plan.digest_inputs(t.messages(), None, None, ZONE)
    replies = t.responses().where(F.col("source_chat_id").isNull())
    checked = dg.validate_replies(replies, dg.day_link_ids(kept))
    return checked.select("response_id", "digest_date", "markdown", "reject_reason")


def check_digest_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message id and link that a recorded digest cites, and whether its day has it."""
    t = _tables(spark, data_dir)
    return dg.check_digest_sources(t.responses(), t.messages(), ZONE)


def response_quality_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unusable, badly formed and well-formed replies per summarizer model."""
    return dg.response_quality_by_model(_tables(spark, data_dir).responses())


def empty_day_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fixed digest of every date of the range without messages."""
    t = _tables(spark, data_dir)
    msgs = day_ops.in_local_days(t.messages(), RANGE_FIRST, RANGE_LAST, ZONE)
    active = msgs.select(day_ops.local_date(F.col("sent_at"), ZONE).alias("digest_date"))
    spine = day_ops.date_spine(spark, RANGE_FIRST, RANGE_LAST)
    return dg.empty_day_digests(spine, active, ZONE)


def daily_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links stored, replies validated and digests published for every date of the range."""
    t = _tables(spark, data_dir, "daily-digests")
    return digest_plan.run_daily_digests(
        t, RANGE_FIRST, RANGE_LAST, RecordedReplies(t.responses()), ZONE,
        export_folder=os.path.join(t.write_root, "digest_texts"),
    )


def per_chat_daily_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """One validated digest per chat and local day."""
    t = _tables(spark, data_dir, "chat-digests")
    return digest_plan.run_daily_digests(
        t, None, None, RecordedReplies(t.responses(), per_chat=True), ZONE, group_cols=("source_chat_id",)
    )


def scheduled_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily scheduled run for the clock time 2026-04-13T01:00Z."""
    t = _tables(spark, data_dir, "scheduled")
    return digest_plan.scheduled_digest(
        t, AS_OF, RecordedReplies(t.responses()), ZONE, export_folder=os.path.join(t.write_root, "digest_texts")
    )


def upsert_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The digest table after publishing the range's valid and empty-day digests."""
    t = _tables(spark, data_dir, "upsert")
    digest_plan.run_daily_digests(t, RANGE_FIRST, RANGE_LAST, RecordedReplies(t.responses()), ZONE)
    return t.digests()


def export_digest_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored digest exported as one text per date, read back."""
    t = _tables(spark, data_dir, "export")
    folder = os.path.join(t.write_root, "digest_texts")
    publishing.export_digest_text(t.digests(), folder)
    return publishing.read_digest_texts(spark, folder)


def assemble_weekly_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each week's digests and most shared links as one text for the summarizer."""
    t = _tables(spark, data_dir)
    return topics.assemble_weekly_prompts(t.digests(), t.messages(), ZONE)


def digest_source_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The message texts known when each digest was last written, and which of them changed since."""
    t = _tables(spark, data_dir)
    return versions.digest_source_texts(t.digests(), versions.message_versions(t.messages(), _classified(t), t.import_runs()))


def dates_to_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dates whose published digest is missing or stale."""
    t = _tables(spark, data_dir)
    return digest_plan.dates_to_refresh(t.messages(), t.digests(), REFRESH_FIRST, REFRESH_LAST, ZONE)


def refresh_digests_after_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import, then recompute digests for exactly the local dates that received new messages."""
    t = _tables(spark, data_dir, "refresh")
    result = importing.import_history(t)
    added = result.added.select(day_ops.local_date(F.col("sent_at"), ZONE).alias("digest_date"))
    touched = added.groupBy("digest_date").agg(F.count(F.lit(1)).alias("new_messages"))
    touched_path = os.path.join(t.write_root, "touched_dates")
    touched.write.parquet(touched_path)
    touched = spark.read.parquet(touched_path)
    inputs = digest_plan.digest_inputs(
        t.messages_by_date(), None, None, ZONE, only_dates=touched, stage=os.path.join(t.write_root, "digest_inputs")
    )
    digest_plan.run_daily_digests(
        t, None, None, RecordedReplies(t.responses()), ZONE, only_dates=touched, inputs=inputs,
        export_folder=os.path.join(t.write_root, "digest_texts"),
    )
    counts, _ = inputs
    counts = counts.withColumnRenamed("local_date", "digest_date")
    return touched.join(counts, "digest_date").select(
        "digest_date", "new_messages", "message_count", "link_count", "is_truncated"
    )


def streaming_daily_message_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message counts per local day kept by a restartable stream over the stored messages."""
    session.prepare(spark)
    root = session.new_area(spark, "stream-counts")
    return incremental.streaming_daily_message_counts(
        spark, os.path.join(data_dir, "stored_messages.parquet"), root, ZONE
    )


def latest_run_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """The run ledger read back after an import: the latest recorded state of every run."""
    result = importing.import_history(_tables(spark, data_dir, "run-states"))
    return importing.latest_run_states(result.ledger).select(
        "run_id", "state_seq", "source_chat_ref", "status", *run_ops.COUNTERS, "error_code"
    )


def digest_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every digest date after digesting the range: the audit trail of reruns."""
    t = _tables(spark, data_dir, "versions")
    digest_plan.run_daily_digests(t, RANGE_FIRST, RANGE_LAST, RecordedReplies(t.responses()), ZONE)
    return t.digest_versions().select(
        "digest_date", "version", "timezone", "message_count", "link_count", "model", "markdown", "updated_at"
    )
