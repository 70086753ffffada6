"""DuckDB statements of what each job returns, used to check the Spark jobs.

Each constant is one complete DuckDB query over views named after the tables
(``raw_messages``, ``import_runs``, ``stored_messages``, ``stored_links``, ``stored_digests``,
``model_responses``).  They state the results with DuckDB's own string, list and JSON functions,
so they are an independent formulation of the same rules.  Timestamps are returned as naive UTC.
"""

from __future__ import annotations

from daybook.functions.text import WHITESPACE
from daybook.functions.urls import _compatibility_delimiter_class
from daybook.operators.digest import EMPTY_DAY_LINES, HEADINGS, INSTRUCTIONS

ZONE = "Europe/Moscow"
TITLE = "Chat digest"
FIRST, LAST = "2026-02-27", "2026-06-02"

_URL = rf"""(?i)https?://[^{WHITESPACE}<>\[\]{{}}"'']+"""


def _local(col: str) -> str:
    return f"CAST(timezone('{ZONE}', {col}) AS DATE)"


def _utc(col: str) -> str:
    return f"timezone('UTC', {col})"


# Stored messages with local date, and the capped digest input (first 200, 60,000 characters).
_CAPPED = f"""
sm AS (SELECT *, {_local('sent_at')} AS local_date FROM {{source}}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY {{part}} local_date
      ORDER BY sent_at, run_seq, source_seq, source_chat_id, source_message_id) AS msg_rank
  FROM sm),
first200 AS (SELECT * FROM ranked WHERE msg_rank <= 200),
budget AS (
  SELECT *, coalesce(sum(length(text)) OVER (PARTITION BY {{part}} local_date ORDER BY msg_rank
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS prior
  FROM first200),
kept AS (
  SELECT local_date, msg_rank, source_chat_id, source_message_id, sent_at,
         substring(text, 1, CAST(60000 - prior AS BIGINT)) AS text,
         length(substring(text, 1, CAST(60000 - prior AS BIGINT))) < length(text) AS is_cut
  FROM budget WHERE prior < 60000)
"""


def _capped(per_chat: bool = False, source: str = "stored_messages") -> str:
    return _CAPPED.replace("{part}", "source_chat_id," if per_chat else "").replace("{source}", source)


def _links(source: str, extra: str = "") -> str:
    """CTEs ``cand``, ``canon`` and ``links`` over a relation with key columns and ``text``."""
    cls = _compatibility_delimiter_class()
    return f"""
matches AS (
  SELECT source_chat_id, source_message_id{extra}, regexp_extract_all(coalesce(text, ''), '{_URL}') AS m
  FROM {source}),
cand AS (
  SELECT source_chat_id, source_message_id{extra},
         unnest(m) AS raw, unnest(range(1, len(m) + 1)) AS pos
  FROM matches),
trimmed AS (
  SELECT *, regexp_replace(raw, '[.,;:!?]+$', '') AS s1 FROM cand),
trimmed2 AS (
  SELECT *, left(s1, CAST(length(s1) - least(length(regexp_extract(s1, '\\)+$', 0)),
         greatest(length(s1) - length(replace(s1, ')', '')) - (length(s1) - length(replace(s1, '(', ''))), 0)) AS BIGINT))
         AS candidate
  FROM trimmed),
parts AS (
  SELECT *,
    lower(split_part(candidate, ':', 1)) AS scheme,
    substr(candidate, strpos(candidate, ':') + 1) AS rest,
    starts_with(rest, '//') AS has_auth,
    regexp_extract(substr(rest, 3), '^[^/?#]*', 0) AS authority,
    split_part(substr(substr(rest, 3), length(authority) + 1), '#', 1) AS nofrag,
    split_part(nofrag, '?', 1) AS path,
    CASE WHEN strpos(nofrag, '?') > 0 THEN substr(nofrag, strpos(nofrag, '?') + 1) ELSE '' END AS query,
    regexp_extract(authority, '[^@]*$', 0) AS hostport,
    split_part(hostport, ':', 1) AS host,
    CASE WHEN strpos(hostport, ':') > 0 THEN substr(hostport, strpos(hostport, ':') + 1) ELSE '' END AS port,
    nullif(ltrim(port, '0'), '') AS port_digits
  FROM trimmed2),
canon AS (
  SELECT source_chat_id, source_message_id{extra}, pos, candidate,
    CASE WHEN scheme IN ('http', 'https') AND has_auth AND host <> ''
          AND NOT regexp_matches(authority, '[{cls}]')
          AND (port = '' OR (regexp_full_match(port, '[0-9]+') AND length(coalesce(port_digits, '')) <= 5
               AND coalesce(try_cast(port_digits AS INTEGER), 0) <= 65535))
    THEN scheme || '://' || lower(host)
         || CASE WHEN port = '' THEN '' ELSE ':' || CAST(coalesce(try_cast(port_digits AS INTEGER), 0) AS VARCHAR) END
         || path || CASE WHEN query <> '' THEN '?' || query ELSE '' END
    END AS url
  FROM parts),
firsts AS (
  SELECT source_chat_id, source_message_id{extra}, url, min(pos) AS first_pos
  FROM canon WHERE url IS NOT NULL GROUP BY ALL),
links AS (
  SELECT source_chat_id, source_message_id{extra}, url,
         row_number() OVER (PARTITION BY source_chat_id, source_message_id ORDER BY first_pos) AS link_pos
  FROM firsts)
"""


_WS = WHITESPACE


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^[{_WS}]+|[{_WS}]+$', '', 'g')"


# Landed rows of listed runs with outcome (skipped, error, new, existing) and reject reason.
_AWARE = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})T([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})$"
_NAIVE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"

_PARSED = f"""
  (CASE WHEN regexp_full_match(coalesce(date, ''), '{_AWARE[1:-1]}')
        AND CAST(substr(date, 1, 4) AS INT) >= 1
        AND CAST(substr(date, 12, 2) AS INT) <= 23 AND CAST(substr(date, 15, 2) AS INT) <= 59
        AND CAST(substr(date, 18, 2) AS INT) <= 59
        AND (right(date, 1) = 'Z' OR (CAST(substr(right(date, 5), 1, 2) AS INT) <= 23
                                      AND CAST(right(date, 2) AS INT) <= 59))
   THEN try_strptime(substr(date, 1, 19) || '.' || rpad(coalesce(nullif(regexp_extract(date, '\\.([0-9]+)', 1), ''), '0'), 6, '0'),
                     '%Y-%m-%dT%H:%M:%S.%f')
        - CASE WHEN right(date, 1) = 'Z' THEN INTERVAL 0 MINUTE
               ELSE (CASE WHEN substr(right(date, 6), 1, 1) = '-' THEN -1 ELSE 1 END)
                    * (CAST(substr(right(date, 5), 1, 2) AS INT) * INTERVAL 1 HOUR
                       + CAST(right(date, 2) AS INT) * INTERVAL 1 MINUTE) END
   END)"""

_CLASSIFIED = f"""
listed AS (SELECT * FROM raw_messages WHERE run_seq IN (SELECT run_seq FROM import_runs)),
norm AS (
  SELECT *,
    coalesce(chat_id, 0) AS source_chat_id, coalesce(id, 0) AS source_message_id,
    (coalesce(record_class = 'MessageService', false) OR action IS NOT NULL) AS is_service,
    {_PARSED} AS parsed
  FROM listed),
judged AS (
  SELECT *,
    CASE WHEN is_service OR message IS NULL OR message = '' THEN 'skipped'
         WHEN coalesce(id, 0) < 1 OR regexp_full_match(coalesce(date, ''), '{_NAIVE[1:-1]}') OR parsed IS NULL THEN 'error'
    END AS state,
    CASE WHEN is_service OR message IS NULL OR message = '' THEN NULL
         WHEN coalesce(id, 0) < 1 THEN 'bad_message_id'
         WHEN regexp_full_match(coalesce(date, ''), '{_NAIVE[1:-1]}') THEN 'no_timezone'
         WHEN parsed IS NULL THEN 'bad_timestamp' END AS reject_reason
  FROM norm),
acc AS (
  SELECT *, row_number() OVER (PARTITION BY source_chat_id, source_message_id
      ORDER BY run_seq, source_seq, message COLLATE "binary" NULLS FIRST, date COLLATE "binary" NULLS FIRST,
               sender_id NULLS FIRST, media_class COLLATE "binary" NULLS FIRST, reply_to_msg_id NULLS FIRST,
               sender.first_name COLLATE "binary" NULLS FIRST, sender.last_name COLLATE "binary" NULLS FIRST,
               sender.title COLLATE "binary" NULLS FIRST, sender.username COLLATE "binary" NULLS FIRST) AS key_rank,
    EXISTS (SELECT 1 FROM stored_messages s WHERE s.source_chat_id = judged.source_chat_id
            AND s.source_message_id = judged.source_message_id) AS is_stored
  FROM judged WHERE state IS NULL),
classified AS (
  SELECT *, CASE WHEN NOT is_stored AND key_rank = 1 THEN 'new' ELSE 'existing' END AS outcome FROM acc
  UNION ALL BY NAME
  SELECT *, NULL AS key_rank, NULL AS is_stored, state AS outcome FROM judged WHERE state IS NOT NULL)
"""

_NAME = """CASE WHEN sender IS NULL THEN NULL ELSE coalesce(
      nullif(concat_ws(' ', nullif(sender.first_name, ''), nullif(sender.last_name, '')), ''),
      nullif(sender.title, ''), nullif(sender.username, '')) END"""

_ATTACH = """CASE WHEN media_class IS NULL OR media_class = 'MessageMediaEmpty' THEN NULL
     WHEN (CASE WHEN starts_with(media_class, 'MessageMedia') THEN substr(media_class, 13) ELSE media_class END) = '' THEN 'unknown'
     ELSE lower(left(CASE WHEN starts_with(media_class, 'MessageMedia') THEN substr(media_class, 13) ELSE media_class END, 1)
          || regexp_replace(substr(CASE WHEN starts_with(media_class, 'MessageMedia') THEN substr(media_class, 13) ELSE media_class END, 2),
                            '([A-Z])', '_\\1', 'g')) END"""

_SUMMARY = f"""
counts AS (
  SELECT run_seq, count(*) AS processed,
    count(*) FILTER (WHERE outcome = 'new') AS new_count,
    count(*) FILTER (WHERE outcome = 'existing') AS existing_count,
    count(*) FILTER (WHERE outcome = 'skipped') AS skipped_count,
    count(*) FILTER (WHERE outcome = 'error') AS error_count
  FROM classified GROUP BY run_seq),
summary AS (
  SELECT r.run_seq, r.run_id, r.source_chat_ref, r.started_at,
    CAST(coalesce(processed, 0) AS BIGINT) AS processed, CAST(coalesce(new_count, 0) AS BIGINT) AS new_count,
    CAST(coalesce(existing_count, 0) AS BIGINT) AS existing_count, CAST(coalesce(skipped_count, 0) AS BIGINT) AS skipped_count,
    CAST(coalesce(error_count, 0) AS BIGINT) AS error_count,
    CASE WHEN fatal_error_code IS NOT NULL THEN 'failed' WHEN coalesce(error_count, 0) > 0 THEN 'partial' ELSE 'success' END AS status,
    fatal_error_code AS error_code
  FROM import_runs r LEFT JOIN counts c USING (run_seq))
"""

_CHECKPOINTS = """
ordered AS (
  SELECT run_seq, outcome, row_number() OVER (PARTITION BY run_seq ORDER BY source_seq,
      CASE outcome WHEN 'new' THEN 1 WHEN 'existing' THEN 2 WHEN 'skipped' THEN 3 ELSE 4 END) AS p
  FROM classified),
cum AS (
  SELECT run_seq, p,
    sum(CASE WHEN outcome = 'new' THEN 1 ELSE 0 END) OVER w AS new_count,
    sum(CASE WHEN outcome = 'existing' THEN 1 ELSE 0 END) OVER w AS existing_count,
    sum(CASE WHEN outcome = 'skipped' THEN 1 ELSE 0 END) OVER w AS skipped_count,
    sum(CASE WHEN outcome = 'error' THEN 1 ELSE 0 END) OVER w AS error_count
  FROM ordered WINDOW w AS (PARTITION BY run_seq ORDER BY p ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
checkpoints AS (
  SELECT r.run_id, CAST(p / 100 AS BIGINT) AS checkpoint, CAST(p AS BIGINT) AS processed,
    CAST(new_count AS BIGINT) AS new_count, CAST(existing_count AS BIGINT) AS existing_count,
    CAST(skipped_count AS BIGINT) AS skipped_count, CAST(error_count AS BIGINT) AS error_count
  FROM cum JOIN import_runs r USING (run_seq) WHERE p % 100 = 0)
"""


def _kept_links(per_chat: bool = False) -> str:
    return _capped(per_chat) + "," + _links("kept")


_DAY_COUNTS = f"""
WITH {_kept_links()},
spine AS (SELECT CAST(d AS DATE) AS digest_date FROM range(DATE '{FIRST}', DATE '{LAST}' + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)),
mc AS (SELECT local_date, count(*) AS n FROM sm GROUP BY ALL),
lc AS (SELECT k.local_date, count(*) AS n FROM links l JOIN kept k USING (source_chat_id, source_message_id) GROUP BY ALL),
day_counts AS (
  SELECT digest_date, CAST(coalesce(mc.n, 0) AS BIGINT) AS message_count, CAST(coalesce(lc.n, 0) AS BIGINT) AS link_count
  FROM spine LEFT JOIN mc ON mc.local_date = digest_date LEFT JOIN lc ON lc.local_date = digest_date)
"""

_CAPPED_DAYS = """
capped_days AS (
  SELECT m.local_date, CAST(m.n AS BIGINT) AS message_count, CAST(coalesce(k.n, 0) AS BIGINT) AS kept_count,
    CAST(coalesce(k.chars, 0) AS BIGINT) AS kept_chars, m.n > 200 AS count_capped,
    (coalesce(k.n, 0) < least(m.n, 200) OR coalesce(k.cut, false)) AS budget_cut,
    (m.n > 200 OR coalesce(k.n, 0) < least(m.n, 200) OR coalesce(k.cut, false)) AS is_truncated
  FROM (SELECT local_date, count(*) AS n FROM sm GROUP BY ALL) m
  LEFT JOIN (SELECT local_date, count(*) AS n, sum(length(text)) AS chars, bool_or(is_cut) AS cut FROM kept GROUP BY ALL) k
  USING (local_date))
"""

_EMPTY_MD = "".join(line + "\n" for line in EMPTY_DAY_LINES[1:])


def _reply_text(j: str = "j") -> str:
    ws_strip = _strip("array_to_string(chunks, chr(10))")
    return f"""
    CASE WHEN json_valid(response) THEN CAST(response AS JSON) END AS {j},
    CASE WHEN {j} IS NULL OR json_type({j}) <> 'OBJECT' THEN NULL
         WHEN json_type({j}, '$.output_text') = 'VARCHAR'
              AND regexp_matches({j} ->> '$.output_text', '[^{_WS}]') THEN {j} ->> '$.output_text'
    END AS top_text,
    CASE WHEN json_type({j}, '$.output') = 'ARRAY' THEN flatten(list_transform(
        CAST(json_extract({j}, '$.output[*]') AS JSON[]),
        lambda it: CASE WHEN json_type(it) = 'OBJECT' AND coalesce(json_type(it, '$.content'), '') = 'ARRAY' THEN
                list_transform(list_filter(CAST(json_extract(it, '$.content[*]') AS JSON[]),
                    lambda c: json_type(c) = 'OBJECT' AND coalesce(json_type(c, '$.type') = 'VARCHAR'
                         AND (c ->> '$.type') IN ('output_text', 'text'), false)
                         AND coalesce(json_type(c, '$.text') = 'VARCHAR', false)),
                    lambda c: c ->> '$.text')
              ELSE CAST([] AS VARCHAR[]) END))
         ELSE CAST([] AS VARCHAR[]) END AS chunks,
    CASE WHEN {j} IS NULL OR json_type({j}) <> 'OBJECT' THEN NULL
         WHEN top_text IS NOT NULL THEN top_text
         ELSE nullif({ws_strip}, '') END AS text"""


def _valid_check(md: str, day: str, ids: str) -> str:
    heads = " AND ".join(f"contains({md}, '{h}')" for h in HEADINGS)
    return f"""CASE WHEN {md} IS NULL THEN 'llm_error'
         WHEN NOT starts_with({md}, '# {TITLE} — ' || strftime({day}, '%Y-%m-%d')) THEN 'title'
         WHEN NOT ({heads}) THEN 'heading'
         WHEN NOT coalesce(list_bool_and(list_transform({ids}, lambda i: contains({md}, CAST(i AS VARCHAR)))), true) THEN 'source_id'
    END"""


_REPLIES = f"""
replies AS (SELECT *, {_reply_text()} FROM model_responses),
checked_replies AS (
  SELECT *, CASE WHEN text IS NOT NULL THEN {_strip('text')} || chr(10) END AS markdown FROM replies)
"""

ORACLES: dict[str, str] = {}

# Columns holding write times or fresh ids, which no statement can predict; comparisons skip them.
WRITE_TIME_COLUMNS: dict[str, set[str]] = {
    "insert_messages": {"imported_at"},
    "incremental_import": {"imported_at"},
    "insert_links": {"created_at"},
    "incremental_links": {"created_at"},
    "store_daily_links": {"created_at"},
    "upsert_digests": {"digest_id", "created_at", "updated_at"},
}

ORACLES["scan_history"] = "SELECT * FROM raw_messages"

ORACLES["scan_messages_between"] = f"""
SELECT source_chat_id, source_message_id, {_utc('sent_at')} AS sent_at, text, run_seq, source_seq
FROM stored_messages
WHERE sent_at >= TIMESTAMPTZ '2026-04-01 21:00:00+00' AND sent_at < TIMESTAMPTZ '2026-04-08 21:00:00+00'"""

ORACLES["bucket_local_days"] = f"""
SELECT source_chat_id, source_message_id, {_utc('sent_at')} AS sent_at, {_local('sent_at')} AS local_date,
  timezone('UTC', timezone('{ZONE}', CAST({_local('sent_at')} AS TIMESTAMP))) AS day_start,
  timezone('UTC', timezone('{ZONE}', CAST({_local('sent_at')} + INTERVAL 1 DAY AS TIMESTAMP))) AS day_end
FROM stored_messages"""

ORACLES["select_previous_day"] = f"""
SELECT DATE '2026-04-12' AS digest_date, source_chat_id, source_message_id, {_utc('sent_at')} AS sent_at, text
FROM stored_messages WHERE {_local('sent_at')} = DATE '2026-04-12'"""

ORACLES["order_day_messages"] = f"""
WITH {_capped()}
SELECT local_date, CAST(msg_rank AS BIGINT) AS msg_rank, source_chat_id, source_message_id, {_utc('sent_at')} AS sent_at
FROM ranked"""

ORACLES["first_messages_per_day"] = f"""
WITH {_capped()}
SELECT local_date, CAST(msg_rank AS BIGINT) AS msg_rank, source_chat_id, source_message_id, {_utc('sent_at')} AS sent_at, text
FROM first200"""

ORACLES["apply_char_budget"] = f"""
WITH {_capped()}
SELECT local_date, CAST(msg_rank AS BIGINT) AS msg_rank, source_chat_id, source_message_id,
  {_utc('sent_at')} AS sent_at, text, is_cut
FROM kept"""

ORACLES["capped_days"] = f"""
WITH {_capped()}, {_CAPPED_DAYS}
SELECT * FROM capped_days"""

ORACLES["daily_counts"] = _DAY_COUNTS + "SELECT * FROM day_counts"

ORACLES["chat_daily_counts"] = f"""
WITH {_kept_links(per_chat=True)},
mc AS (SELECT source_chat_id, local_date, count(*) AS n FROM sm GROUP BY ALL),
lc AS (SELECT k.source_chat_id, k.local_date, count(*) AS n FROM links l JOIN kept k USING (source_chat_id, source_message_id) GROUP BY ALL)
SELECT source_chat_id, local_date, CAST(mc.n AS BIGINT) AS message_count, CAST(coalesce(lc.n, 0) AS BIGINT) AS link_count
FROM mc LEFT JOIN lc USING (source_chat_id, local_date)"""

ORACLES["empty_day_digests"] = _DAY_COUNTS + f"""
SELECT digest_date, '{ZONE}' AS timezone, CAST(0 AS BIGINT) AS message_count, CAST(0 AS BIGINT) AS link_count,
  'none' AS model, '# {TITLE} — ' || strftime(digest_date, '%Y-%m-%d') || chr(10) || '{_EMPTY_MD.replace(chr(10), "' || chr(10) || '")}' AS markdown
FROM day_counts WHERE message_count = 0"""

ORACLES["filter_content_messages"] = """
SELECT run_seq, source_seq, chat_id, id, date, message FROM raw_messages
WHERE NOT (coalesce(record_class = 'MessageService', false) OR action IS NOT NULL)
  AND message IS NOT NULL AND message <> ''"""

ORACLES["validate_messages"] = f"""
WITH c AS (
  SELECT * FROM raw_messages
  WHERE NOT (coalesce(record_class = 'MessageService', false) OR action IS NOT NULL) AND message IS NOT NULL AND message <> ''),
v AS (
  SELECT run_seq, source_seq, coalesce(chat_id, 0) AS source_chat_id, coalesce(id, 0) AS source_message_id,
    {_PARSED} AS parsed,
    CASE WHEN coalesce(id, 0) < 1 THEN 'bad_message_id'
         WHEN regexp_full_match(coalesce(date, ''), '{_NAIVE[1:-1]}') THEN 'no_timezone'
         WHEN parsed IS NULL THEN 'bad_timestamp' END AS reject_reason
  FROM c)
SELECT run_seq, source_seq, source_chat_id, source_message_id,
  CASE WHEN reject_reason IS NULL THEN parsed END AS sent_at, reject_reason FROM v"""

ORACLES["normalize_messages"] = f"""
SELECT run_seq, source_seq, coalesce(chat_id, 0) AS source_chat_id, coalesce(id, 0) AS source_message_id,
  {_PARSED} AS sent_at, date AS date_text, message AS text, sender_id, {_NAME} AS sender_display_name,
  {_ATTACH} AS attachment_type, reply_to_msg_id AS reply_to_message_id,
  (coalesce(record_class = 'MessageService', false) OR action IS NOT NULL) AS is_service
FROM raw_messages"""

ORACLES["resolve_sender_names"] = f"""
SELECT run_seq, source_seq, sender_id, {_NAME} AS sender_display_name FROM raw_messages"""

ORACLES["label_attachments"] = f"""
SELECT run_seq, source_seq, media_class, {_ATTACH} AS attachment_type FROM raw_messages"""

ORACLES["classify_import"] = f"""
WITH {_CLASSIFIED}
SELECT run_seq, source_seq, source_chat_id, source_message_id, outcome, reject_reason FROM classified"""

ORACLES["match_existing_messages"] = f"""
WITH {_CLASSIFIED}
SELECT run_seq, source_seq, source_chat_id, source_message_id, outcome FROM classified WHERE outcome IN ('new', 'existing')"""

ORACLES["quarantine_rejects"] = f"""
WITH {_CLASSIFIED}
SELECT run_seq, source_seq, chat_id, id, date, message, reject_reason FROM classified WHERE outcome = 'error'"""

ORACLES["reject_reasons_by_run"] = f"""
WITH {_CLASSIFIED}
SELECT r.run_id, reject_reason, count(*) AS rejected FROM classified c JOIN import_runs r USING (run_seq)
WHERE outcome = 'error' GROUP BY ALL"""

ORACLES["import_summary"] = f"""
WITH {_CLASSIFIED}, {_SUMMARY}
SELECT run_seq, run_id, processed, new_count, existing_count, skipped_count, error_count,
  processed = new_count + existing_count + skipped_count + error_count AS consistent, status, error_code
FROM summary"""

ORACLES["import_history"] = f"""
WITH {_CLASSIFIED}, {_SUMMARY}
SELECT run_id, source_chat_ref, processed, new_count, existing_count, skipped_count, error_count, status, error_code
FROM summary"""

ORACLES["import_checkpoints"] = f"""
WITH {_CLASSIFIED}, {_CHECKPOINTS}
SELECT * FROM checkpoints"""

ORACLES["import_run_ledger"] = f"""
WITH {_CLASSIFIED}, {_SUMMARY}, {_CHECKPOINTS}
SELECT run_id, CAST(0 AS BIGINT) AS state_seq, source_chat_ref, {_utc('started_at')} AS started_at, 'running' AS status,
  CAST(0 AS BIGINT) AS processed, CAST(0 AS BIGINT) AS new_count, CAST(0 AS BIGINT) AS existing_count,
  CAST(0 AS BIGINT) AS skipped_count, CAST(0 AS BIGINT) AS error_count, NULL AS error_code FROM summary
UNION ALL
SELECT c.run_id, c.checkpoint, s.source_chat_ref, {_utc('s.started_at')}, 'running', c.processed, c.new_count,
  c.existing_count, c.skipped_count, c.error_count, NULL FROM checkpoints c JOIN summary s USING (run_id)
UNION ALL
SELECT run_id, CAST(processed // 100 + 1 AS BIGINT), source_chat_ref, {_utc('started_at')}, status, processed, new_count,
  existing_count, skipped_count, error_count, error_code FROM summary"""

_NEW_ROWS = f"""
SELECT source_chat_id, source_message_id, parsed AS sent_at, sender_id, {_NAME} AS sender_display_name,
  message AS text, {_ATTACH} AS attachment_type, reply_to_msg_id AS reply_to_message_id,
  NULL::TIMESTAMP AS imported_at, run_seq, source_seq
FROM classified WHERE outcome = 'new'"""

ORACLES["insert_messages"] = f"""
WITH {_CLASSIFIED}
SELECT source_chat_id, source_message_id, {_utc('sent_at')} AS sent_at, sender_id, sender_display_name, text,
  attachment_type, reply_to_message_id, {_utc('imported_at')} AS imported_at, run_seq, source_seq
FROM stored_messages
UNION ALL {_NEW_ROWS}"""
ORACLES["incremental_import"] = ORACLES["insert_messages"]

ORACLES["changed_resends"] = f"""
WITH {_CLASSIFIED},
kept AS (
  SELECT source_chat_id, source_message_id, text AS kept_text FROM stored_messages
  UNION ALL SELECT source_chat_id, source_message_id, message FROM classified WHERE outcome = 'new')
SELECT c.source_chat_id, c.source_message_id, c.run_seq, c.source_seq, k.kept_text, c.message AS landed_text
FROM classified c JOIN kept k USING (source_chat_id, source_message_id)
WHERE c.outcome = 'existing' AND k.kept_text IS DISTINCT FROM c.message"""

ORACLES["runs_to_retry"] = f"""
WITH latest AS (
  SELECT * FROM import_runs QUALIFY row_number() OVER (PARTITION BY source_chat_ref ORDER BY run_seq DESC) = 1)
SELECT l.source_chat_ref, l.run_seq, l.run_id, l.fatal_error_code AS error_code, {_utc('l.started_at')} AS started_at,
  CAST((SELECT count(*) FROM raw_messages r WHERE r.run_seq = l.run_seq) AS BIGINT) AS landed_rows
FROM latest l WHERE l.fatal_error_code IS NOT NULL"""

ORACLES["extract_url_candidates"] = f"""
WITH {_links('stored_messages')}
SELECT source_chat_id, source_message_id, CAST(pos AS BIGINT) AS pos, candidate FROM trimmed2"""

ORACLES["canonicalize_links"] = f"""
WITH {_links('stored_messages')}
SELECT source_chat_id, source_message_id, CAST(pos AS BIGINT) AS pos, url FROM canon WHERE url IS NOT NULL"""

ORACLES["extract_message_links"] = f"""
WITH {_links('stored_messages')}
SELECT source_chat_id, source_message_id, CAST(link_pos AS BIGINT) AS link_pos, url FROM links"""

_ALL_LINKS = f"""{_links('stored_messages')},
dl AS (SELECT l.*, {_local('m.sent_at')} AS local_date, m.sent_at
       FROM links l JOIN stored_messages m USING (source_chat_id, source_message_id))"""

ORACLES["link_hosts_daily"] = f"""
WITH {_ALL_LINKS}
SELECT local_date, regexp_extract(url, '^[^:]*://([^:/?]*)', 1) AS host, count(*) AS links,
  count(DISTINCT (source_chat_id, source_message_id)) AS messages, count(DISTINCT source_chat_id) AS chats
FROM dl GROUP BY ALL"""

ORACLES["top_links_per_day"] = f"""
WITH {_ALL_LINKS},
per AS (SELECT local_date, url, count(DISTINCT (source_chat_id, source_message_id)) AS messages,
          count(DISTINCT source_chat_id) AS chats FROM dl GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY local_date ORDER BY messages DESC, url COLLATE "binary" ASC) AS rank FROM per)
SELECT local_date, CAST(rank AS BIGINT) AS rank, url, messages, chats FROM r WHERE rank <= 10"""

ORACLES["url_first_seen"] = f"""
WITH {_ALL_LINKS}
SELECT url, {_utc('arg_min(sent_at, (sent_at, source_chat_id, source_message_id))')} AS first_sent_at,
  arg_min(source_chat_id, (sent_at, source_chat_id, source_message_id)) AS first_chat_id,
  arg_min(source_message_id, (sent_at, source_chat_id, source_message_id)) AS first_message_id,
  count(DISTINCT (source_chat_id, source_message_id)) AS messages, count(DISTINCT source_chat_id) AS chats
FROM dl GROUP BY url"""

ORACLES["insert_links"] = f"""
WITH {_links('stored_messages')}
SELECT source_chat_id, source_message_id, url, {_utc('created_at')} AS created_at FROM stored_links
UNION ALL
SELECT DISTINCT source_chat_id, source_message_id, url, NULL::TIMESTAMP FROM links l
WHERE NOT EXISTS (SELECT 1 FROM stored_links s WHERE s.source_chat_id = l.source_chat_id
                  AND s.source_message_id = l.source_message_id AND s.url = l.url)"""
ORACLES["incremental_links"] = ORACLES["insert_links"]

ORACLES["store_daily_links"] = f"""
WITH {_kept_links()}
SELECT source_chat_id, source_message_id, url, {_utc('created_at')} AS created_at FROM stored_links
UNION ALL
SELECT DISTINCT l.source_chat_id, l.source_message_id, l.url, NULL::TIMESTAMP FROM links l
JOIN kept k USING (source_chat_id, source_message_id)
WHERE k.local_date BETWEEN DATE '{FIRST}' AND DATE '{LAST}'
  AND NOT EXISTS (SELECT 1 FROM stored_links s WHERE s.source_chat_id = l.source_chat_id
                  AND s.source_message_id = l.source_message_id AND s.url = l.url)"""

ORACLES["prune_orphan_links"] = f"""
SELECT source_chat_id, source_message_id, url, {_utc('created_at')} AS created_at FROM stored_links l
WHERE EXISTS (SELECT 1 FROM stored_messages m WHERE m.source_chat_id = l.source_chat_id
              AND m.source_message_id = l.source_message_id)"""

ORACLES["dangling_replies"] = f"""
SELECT source_chat_id, source_message_id, reply_to_message_id, {_utc('sent_at')} AS sent_at FROM stored_messages m
WHERE reply_to_message_id IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM stored_messages p WHERE p.source_chat_id = m.source_chat_id AND p.source_message_id = m.reply_to_message_id)"""

ORACLES["attachment_mix_daily"] = f"""
SELECT {_local('sent_at')} AS local_date, attachment_type, count(*) AS messages FROM stored_messages GROUP BY ALL"""

ORACLES["sender_directory"] = f"""
SELECT sender_id,
  arg_max(sender_display_name, (sent_at, source_chat_id, source_message_id)) FILTER (WHERE sender_display_name IS NOT NULL) AS display_name,
  {_utc('max(sent_at)')} AS last_sent_at, count(*) AS messages, count(DISTINCT source_chat_id) AS chats
FROM stored_messages WHERE sender_id IS NOT NULL GROUP BY sender_id"""

ORACLES["audit_constraints"] = """
SELECT 'messages_not_null' AS rule, CAST(count(*) AS BIGINT) AS violations FROM stored_messages
  WHERE source_chat_id IS NULL OR source_message_id IS NULL OR sent_at IS NULL OR text IS NULL
UNION ALL SELECT 'messages_unique', CAST(coalesce(sum(n), 0) AS BIGINT) FROM (
  SELECT count(*) AS n FROM stored_messages GROUP BY source_chat_id, source_message_id HAVING count(*) > 1)
UNION ALL SELECT 'links_not_null', CAST(count(*) AS BIGINT) FROM stored_links
  WHERE source_chat_id IS NULL OR source_message_id IS NULL OR url IS NULL OR created_at IS NULL
UNION ALL SELECT 'links_unique', CAST(coalesce(sum(n), 0) AS BIGINT) FROM (
  SELECT count(*) AS n FROM stored_links GROUP BY source_chat_id, source_message_id, url HAVING count(*) > 1)
UNION ALL SELECT 'links_orphan', CAST(count(*) AS BIGINT) FROM stored_links l WHERE NOT EXISTS (
  SELECT 1 FROM stored_messages m WHERE m.source_chat_id = l.source_chat_id AND m.source_message_id = l.source_message_id)
UNION ALL SELECT 'digests_unique', CAST(coalesce(sum(n), 0) AS BIGINT) FROM (
  SELECT count(*) AS n FROM stored_digests GROUP BY digest_date HAVING count(*) > 1)
UNION ALL SELECT 'digests_counts', CAST(count(*) AS BIGINT) FROM stored_digests
  WHERE coalesce(message_count < 0, true) OR coalesce(link_count < 0, true)
UNION ALL SELECT 'runs_error_code', CAST(count(*) AS BIGINT) FROM import_runs
  WHERE fatal_error_code IS NOT NULL AND fatal_error_code NOT IN ('telegram_auth_error', 'telegram_access_error',
    'telegram_rate_limit_error', 'telegram_connection_error', 'database_error', 'internal_error')"""

ORACLES["reply_thread_roots"] = """
WITH RECURSIVE parents AS (
  SELECT m.source_chat_id, m.source_message_id,
    CASE WHEN EXISTS (SELECT 1 FROM stored_messages p WHERE p.source_chat_id = m.source_chat_id
                      AND p.source_message_id = m.reply_to_message_id) THEN m.reply_to_message_id END AS parent
  FROM stored_messages m),
walk(source_chat_id, source_message_id, cur, depth, path) AS (
  SELECT source_chat_id, source_message_id, source_message_id, 0, [source_message_id] FROM parents
  UNION ALL
  SELECT w.source_chat_id, w.source_message_id, p.parent, w.depth + 1, list_append(w.path, p.parent)
  FROM walk w JOIN parents p ON p.source_chat_id = w.source_chat_id AND p.source_message_id = w.cur
  WHERE p.parent IS NOT NULL AND NOT list_contains(w.path, p.parent)),
ends AS (
  SELECT w.*, p.parent AS next FROM walk w JOIN parents p ON p.source_chat_id = w.source_chat_id AND p.source_message_id = w.cur
  QUALIFY row_number() OVER (PARTITION BY w.source_chat_id, w.source_message_id ORDER BY w.depth DESC) = 1)
SELECT source_chat_id, source_message_id,
  CASE WHEN next IS NULL THEN cur END AS root_message_id, CASE WHEN next IS NULL THEN CAST(depth AS BIGINT) END AS depth
FROM ends"""

ORACLES["extract_response_text"] = f"""
WITH {_REPLIES}
SELECT response_id, digest_date, source_chat_id, attempt, text, CASE WHEN text IS NULL THEN 'llm_error' END AS error_code
FROM replies"""

ORACLES["response_quality_by_model"] = f"""
WITH {_REPLIES},
q AS (SELECT model, markdown,
  starts_with(markdown, '# {TITLE} — ' || strftime(digest_date, '%Y-%m-%d')) AS t,
  {" AND ".join(f"contains(markdown, '{h}')" for h in HEADINGS)} AS h FROM checked_replies)
SELECT model, count(*) AS responses, count(*) FILTER (WHERE markdown IS NULL) AS llm_errors,
  count(*) FILTER (WHERE markdown IS NOT NULL AND NOT t) AS no_title,
  count(*) FILTER (WHERE markdown IS NOT NULL AND t AND NOT h) AS missing_heading,
  count(*) FILTER (WHERE markdown IS NOT NULL AND t AND h) AS well_formed
FROM q GROUP BY model"""

_LINK_IDS = """
link_ids AS (
  SELECT k.local_date AS digest_date, list(DISTINCT k.source_message_id) AS ids
  FROM kept k JOIN links l USING (source_chat_id, source_message_id) GROUP BY ALL)
"""

ORACLES["validate_digests"] = f"""
WITH {_kept_links()}, {_LINK_IDS}, {_REPLIES}
SELECT response_id, r.digest_date, markdown,
  {_valid_check('markdown', 'r.digest_date', 'coalesce(li.ids, [])')} AS reject_reason
FROM checked_replies r LEFT JOIN link_ids li USING (digest_date) WHERE r.source_chat_id IS NULL"""

_PROMPTS = f"""
mlines AS (
  SELECT k.local_date, k.msg_rank,
    '[' || strftime({_utc('k.sent_at')}, '%Y-%m-%dT%H:%M:%S')
        || CASE WHEN microsecond({_utc('k.sent_at')}) % 1000000 <> 0
                THEN '.' || lpad(CAST(microsecond({_utc('k.sent_at')}) % 1000000 AS VARCHAR), 6, '0') ELSE '' END
        || '+00:00] message_id=' || CAST(k.source_message_id AS VARCHAR) || ': ' || k.text AS line
  FROM kept k),
llines AS (
  SELECT k.local_date, k.msg_rank, l.link_pos, 'message_id=' || CAST(k.source_message_id AS VARCHAR) || ': ' || l.url AS line
  FROM kept k JOIN links l USING (source_chat_id, source_message_id)),
prompts AS (
  SELECT m.local_date AS digest_date,
    'MESSAGES' || chr(10) || m.body || chr(10) || chr(10) || 'LINKS' || chr(10) || coalesce(l.body, '') AS prompt,
    CAST(m.n AS BIGINT) AS message_lines, CAST(coalesce(l.n, 0) AS BIGINT) AS link_lines
  FROM (SELECT local_date, string_agg(line, chr(10) ORDER BY msg_rank) AS body, count(*) AS n FROM mlines GROUP BY ALL) m
  LEFT JOIN (SELECT local_date, string_agg(line, chr(10) ORDER BY msg_rank, link_pos) AS body, count(*) AS n
             FROM llines GROUP BY ALL) l USING (local_date))
"""

ORACLES["assemble_prompts"] = f"""
WITH {_kept_links()}, {_CAPPED_DAYS}, {_PROMPTS}
SELECT p.digest_date, prompt, message_lines, link_lines, c.is_truncated
FROM prompts p JOIN capped_days c ON c.local_date = p.digest_date"""

_INSTR = INSTRUCTIONS.replace("{title}", TITLE).replace("'", "''")

ORACLES["build_digest_requests"] = f"""
WITH {_kept_links()}, {_PROMPTS}
SELECT digest_date, CAST(json_object('model', 'digest-model-a',
  'instructions', replace('{_INSTR}', '{{date}}', strftime(digest_date, '%Y-%m-%d')), 'input', prompt) AS VARCHAR) AS request
FROM prompts"""

_LATEST = """
latest AS (
  SELECT * FROM model_responses WHERE source_chat_id IS NULL
  QUALIFY row_number() OVER (PARTITION BY digest_date ORDER BY attempt DESC, response_id DESC) = 1)
"""

ORACLES["generate_digests"] = f"""
WITH {_kept_links()}, {_PROMPTS}, {_LATEST}
SELECT p.digest_date, l.response, CASE WHEN l.response IS NULL THEN 'llm_error' END AS error_code
FROM prompts p LEFT JOIN latest l USING (digest_date)"""

_DIGEST_RESULTS = f"""
{_DAY_COUNTS}, {_LINK_IDS}, {_LATEST},
lr AS (SELECT l.digest_date, l.model, {_reply_text()} FROM latest l),
lr2 AS (SELECT *, CASE WHEN text IS NOT NULL THEN {_strip('text')} || chr(10) END AS markdown FROM lr),
results AS (
  SELECT d.digest_date,
    CASE WHEN d.message_count = 0 THEN 'empty'
         WHEN r.markdown IS NULL THEN 'llm_error'
         WHEN {_valid_check('r.markdown', 'd.digest_date', 'coalesce(li.ids, [])')} IS NULL THEN 'ok'
         ELSE 'invalid_digest' END AS status,
    CASE WHEN d.message_count > 0 AND r.markdown IS NOT NULL
         THEN {_valid_check('r.markdown', 'd.digest_date', 'coalesce(li.ids, [])')} END AS reject_reason,
    d.message_count, d.link_count,
    CASE WHEN d.message_count = 0 THEN 'none' ELSE r.model END AS model,
    CASE WHEN d.message_count = 0 THEN '# {TITLE} — ' || strftime(d.digest_date, '%Y-%m-%d') || chr(10)
              || '{_EMPTY_MD.replace(chr(10), "' || chr(10) || '")}' ELSE r.markdown END AS markdown
  FROM day_counts d LEFT JOIN lr2 r USING (digest_date) LEFT JOIN link_ids li USING (digest_date)),
final AS (
  SELECT digest_date, status, reject_reason, message_count, link_count,
    CASE WHEN status IN ('ok', 'empty') THEN model END AS model,
    CASE WHEN status IN ('ok', 'empty') THEN markdown END AS markdown
  FROM results)
"""

ORACLES["daily_digests"] = _DIGEST_RESULTS + "SELECT * FROM final"

ORACLES["scheduled_digest"] = _DIGEST_RESULTS + "SELECT * FROM final WHERE digest_date = DATE '2026-04-12'"

ORACLES["upsert_digests"] = _DIGEST_RESULTS + f""",
pub AS (SELECT * FROM final WHERE status IN ('ok', 'empty'))
SELECT coalesce(s.digest_id, NULL) AS digest_id, coalesce(c.digest_date, s.digest_date) AS digest_date,
  CASE WHEN c.digest_date IS NOT NULL THEN '{ZONE}' ELSE s.timezone END AS timezone,
  CASE WHEN c.digest_date IS NOT NULL THEN c.message_count ELSE s.message_count END AS message_count,
  CASE WHEN c.digest_date IS NOT NULL THEN c.link_count ELSE s.link_count END AS link_count,
  CASE WHEN c.digest_date IS NOT NULL THEN c.markdown ELSE s.markdown END AS markdown,
  CASE WHEN c.digest_date IS NOT NULL THEN c.model ELSE s.model END AS model,
  {_utc('s.created_at')} AS created_at,
  CASE WHEN c.digest_date IS NULL THEN {_utc('s.updated_at')} END AS updated_at
FROM pub c FULL JOIN stored_digests s USING (digest_date)"""

ORACLES["export_digest_text"] = "SELECT digest_date, markdown AS content FROM stored_digests"

ORACLES["dates_to_refresh"] = f"""
WITH days AS (
  SELECT {_local('sent_at')} AS d, count(*) AS n, max(imported_at) AS last_import FROM stored_messages GROUP BY ALL),
spine AS (SELECT CAST(x AS DATE) AS digest_date FROM range(DATE '2026-03-01', DATE '2026-06-01', INTERVAL 1 DAY) t(x)),
j AS (
  SELECT s.digest_date, CAST(coalesce(days.n, 0) AS BIGINT) AS message_count, g.message_count AS digest_message_count,
    g.digest_date IS NOT NULL AS has, days.last_import, g.updated_at
  FROM spine s LEFT JOIN days ON days.d = s.digest_date LEFT JOIN stored_digests g ON g.digest_date = s.digest_date)
SELECT digest_date,
  CASE WHEN message_count > 0 AND NOT has THEN 'missing'
       WHEN has AND coalesce(last_import > updated_at, false) THEN 'late_messages'
       WHEN has AND digest_message_count IS DISTINCT FROM message_count THEN 'count_changed' END AS reason,
  message_count, digest_message_count
FROM j WHERE reason IS NOT NULL"""

ORACLES["streaming_daily_message_counts"] = f"""
SELECT {_local('sent_at')} AS local_date, count(*) AS message_count FROM stored_messages GROUP BY ALL"""

ORACLES["latest_run_states"] = f"""
WITH {_CLASSIFIED}, {_SUMMARY}
SELECT run_id, CAST(processed // 100 + 1 AS BIGINT) AS state_seq, source_chat_ref, status, processed, new_count,
  existing_count, skipped_count, error_count, error_code
FROM summary"""

ORACLES["refresh_digests_after_import"] = f"""
WITH {_CLASSIFIED},
added AS (SELECT source_chat_id, source_message_id, parsed AS sent_at, message AS text, run_seq, source_seq
          FROM classified WHERE outcome = 'new'),
after_import AS (
  SELECT source_chat_id, source_message_id, sent_at, text, run_seq, source_seq FROM stored_messages
  UNION ALL SELECT source_chat_id, source_message_id, timezone('UTC', sent_at), text, run_seq, source_seq FROM added),
touched AS (SELECT CAST(timezone('{ZONE}', timezone('UTC', sent_at)) AS DATE) AS digest_date, count(*) AS new_messages
            FROM added GROUP BY ALL),
{_capped(source="after_import")}, {_links("kept")}, {_CAPPED_DAYS},
lc AS (SELECT k.local_date, count(*) AS n FROM links l JOIN kept k USING (source_chat_id, source_message_id) GROUP BY ALL)
SELECT t.digest_date, CAST(t.new_messages AS BIGINT) AS new_messages, c.message_count,
  CAST(coalesce(lc.n, 0) AS BIGINT) AS link_count, c.is_truncated
FROM touched t JOIN capped_days c ON c.local_date = t.digest_date LEFT JOIN lc ON lc.local_date = t.digest_date"""

ORACLES["per_chat_daily_digests"] = f"""
WITH {_kept_links(per_chat=True)},
mc AS (SELECT source_chat_id, local_date AS digest_date, count(*) AS n FROM sm GROUP BY ALL),
lc AS (SELECT k.source_chat_id, k.local_date AS digest_date, count(*) AS n
       FROM links l JOIN kept k USING (source_chat_id, source_message_id) GROUP BY ALL),
link_ids AS (
  SELECT k.source_chat_id, k.local_date AS digest_date, list(DISTINCT k.source_message_id) AS ids
  FROM kept k JOIN links l USING (source_chat_id, source_message_id) GROUP BY ALL),
latest AS (
  SELECT * FROM model_responses WHERE source_chat_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY source_chat_id, digest_date ORDER BY attempt DESC, response_id DESC) = 1),
lr AS (SELECT l.source_chat_id, l.digest_date, l.model, {_reply_text()} FROM latest l),
lr2 AS (SELECT *, CASE WHEN text IS NOT NULL THEN {_strip('text')} || chr(10) END AS markdown FROM lr),
checked AS (
  SELECT mc.source_chat_id, mc.digest_date, CAST(mc.n AS BIGINT) AS message_count, CAST(coalesce(lc.n, 0) AS BIGINT) AS link_count,
    r.model, r.markdown, {_valid_check('r.markdown', 'mc.digest_date', 'coalesce(li.ids, [])')} AS reason
  FROM mc LEFT JOIN lc USING (source_chat_id, digest_date) LEFT JOIN lr2 r USING (source_chat_id, digest_date)
  LEFT JOIN link_ids li USING (source_chat_id, digest_date))
SELECT source_chat_id, digest_date,
  CASE WHEN reason IS NULL THEN 'ok' WHEN reason = 'llm_error' THEN 'llm_error' ELSE 'invalid_digest' END AS status,
  CASE WHEN reason <> 'llm_error' THEN reason END AS reject_reason, message_count, link_count,
  CASE WHEN reason IS NULL THEN model END AS model, CASE WHEN reason IS NULL THEN markdown END AS markdown
FROM checked"""

ORACLES["link_hosts_by_chat"] = f"""
WITH {_ALL_LINKS}
SELECT source_chat_id, regexp_extract(url, '^[^:]*://([^:/?]*)', 1) AS host, count(*) AS links,
  count(DISTINCT (source_chat_id, source_message_id)) AS messages, min(local_date) AS first_date, max(local_date) AS last_date
FROM dl GROUP BY ALL"""

# Words are found and lowered by DuckDB; the searches are those of the job.
ORACLES["search_links"] = f"""
WITH {_ALL_LINKS},
queries AS (SELECT unnest(['API', 'далее', 'docs example']) AS query),
words AS (
  SELECT source_chat_id, source_message_id, sent_at,
    list_transform(regexp_extract_all(text, '[\\pL\\pM\\pN]+'), lambda w: lower(w)) AS held FROM stored_messages)
SELECT query, url, count(*) AS messages, count(DISTINCT source_chat_id) AS chats, {_utc('max(words.sent_at)')} AS last_sent_at
FROM queries JOIN words ON list_has_all(held, list_transform(regexp_extract_all(query, '[\\pL\\pM\\pN]+'), lambda w: lower(w)))
JOIN dl USING (source_chat_id, source_message_id) GROUP BY query, url"""

ORACLES["link_domains_by_chat"] = f"""
WITH {_ALL_LINKS},
hosted AS (SELECT *, regexp_extract(url, '^[^:]*://([^:/?]*)', 1) AS host FROM dl),
labels AS (SELECT DISTINCT host, string_split(host, '.') AS l FROM hosted),
rules AS (SELECT starts_with(rule, '!') AS exception, string_split(ltrim(rule, '!'), '.') AS r FROM public_suffixes),
suffixes AS (
  SELECT host, l, coalesce(max(len(r)) FILTER (WHERE exception) - 1, max(len(r)) FILTER (WHERE NOT exception), 1) AS n
  FROM labels LEFT JOIN rules ON len(r) <= len(l) AND l[len(l) - len(r) + 2:] = r[2:] AND (r[1] = '*' OR r[1] = l[len(l) - len(r) + 1])
  GROUP BY host, l),
domains AS (
  SELECT host, CASE WHEN list_contains(l, '') OR regexp_full_match(host, '[0-9]+(\\.[0-9]+){{3}}') OR n >= len(l) THEN host
    ELSE array_to_string(l[len(l) - n:], '.') END AS domain FROM suffixes)
SELECT source_chat_id, domain, count(*) AS links, count(DISTINCT source_message_id) AS messages
FROM hosted JOIN domains USING (host) GROUP BY ALL"""

ORACLES["check_digest_sources"] = f"""
WITH {_REPLIES},
{_ALL_LINKS},
texts AS (SELECT response_id, digest_date, source_chat_id AS chat, text FROM replies WHERE text IS NOT NULL),
digest_links AS (
  WITH own AS (SELECT response_id AS source_message_id, 0 AS source_chat_id, text FROM texts), {_links('own')}
  SELECT source_message_id AS response_id, url FROM links),
cited AS (
  SELECT DISTINCT response_id, 'message' AS kind, unnest(regexp_extract_all(text, 'message_id=([0-9]+)', 1)) AS source FROM texts
  UNION ALL SELECT response_id, 'url', url FROM digest_links),
held AS (
  SELECT {_local('sent_at')} AS digest_date, source_chat_id, 'message' AS kind, CAST(source_message_id AS VARCHAR) AS source FROM stored_messages
  UNION ALL SELECT local_date, source_chat_id, 'url', url FROM dl)
SELECT c.response_id, t.digest_date, t.chat AS source_chat_id, c.kind, c.source,
  EXISTS (SELECT 1 FROM held h WHERE h.digest_date = t.digest_date AND h.kind = c.kind AND h.source = c.source
          AND (t.chat IS NULL OR h.source_chat_id = t.chat)) AS is_known
FROM cited c JOIN texts t USING (response_id)"""

ORACLES["missing_message_ranges"] = """
WITH rows AS (
  SELECT chat_id AS c, id AS i, reply_to_msg_id AS r FROM raw_messages WHERE chat_id IS NOT NULL
  UNION ALL SELECT source_chat_id, source_message_id, reply_to_message_id FROM stored_messages),
known AS (SELECT DISTINCT c, i FROM rows WHERE i >= 1),
ranges AS (SELECT c, i AS a, lead(i) OVER (PARTITION BY c ORDER BY i) AS b FROM known)
SELECT ranges.c AS source_chat_id, a + 1 AS first_missing_id, b - 1 AS last_missing_id, b - a - 1 AS missing,
  count(DISTINCT r) AS replied_ids
FROM ranges LEFT JOIN rows ON rows.c = ranges.c AND r > a AND r < b WHERE b - a > 1 GROUP BY ranges.c, a, b"""

ORACLES["daily_topic_words"] = f"""
WITH texts AS (SELECT {_local('sent_at')} AS local_date, regexp_replace(text, '{_URL}', ' ', 'g') AS text FROM stored_messages),
used AS (
  SELECT local_date, unnest(list_distinct(list_transform(regexp_extract_all(text, '[\\pL\\pM\\pN]+'), lambda w: lower(w)))) AS word FROM texts),
counted AS (SELECT local_date, word, count(*) AS messages FROM used GROUP BY ALL),
scored AS (
  SELECT *, count(*) OVER (PARTITION BY word) AS days,
    round(messages * ln((SELECT count(DISTINCT local_date) FROM texts) / count(*) OVER (PARTITION BY word)), 6) AS score FROM counted)
SELECT local_date, row_number() OVER (PARTITION BY local_date ORDER BY score DESC, word COLLATE "binary") AS word_rank, word, messages, days, score
FROM scored WHERE score > 0 QUALIFY word_rank <= 10"""

ORACLES["assemble_weekly_prompts"] = f"""
WITH {_ALL_LINKS},
written AS (
  SELECT CAST(date_trunc('week', digest_date) AS DATE) AS week_start, count(*) AS digests,
    string_agg(markdown || chr(10), '' ORDER BY digest_date, digest_id) AS texts
  FROM stored_digests WHERE model <> 'none' GROUP BY 1),
shared AS (
  SELECT CAST(date_trunc('week', local_date) AS DATE) AS week_start, url, count(*) AS n,
    first(source_message_id ORDER BY m.sent_at, source_chat_id, source_message_id) AS id
  FROM dl JOIN stored_messages m USING (source_chat_id, source_message_id) GROUP BY ALL),
top AS (SELECT *, row_number() OVER (PARTITION BY week_start ORDER BY n DESC, url COLLATE "binary") AS place FROM shared QUALIFY place <= 50),
lines AS (SELECT week_start, count(*) AS links, string_agg('message_id=' || id || ': ' || url || chr(10), '' ORDER BY place) AS body FROM top GROUP BY 1)
SELECT week_start, digests, coalesce(links, 0) AS links,
  'DIGESTS' || chr(10) || texts || 'LINKS' || chr(10) || coalesce(body, '') AS prompt
FROM written LEFT JOIN lines USING (week_start)"""

ORACLES["digest_source_texts"] = f"""
WITH {_CLASSIFIED},
versions AS (
  SELECT source_chat_id, source_message_id, imported_at AS known_at, run_seq, source_seq, {_utc('sent_at')} AS sent_at, text FROM stored_messages
  UNION ALL
  SELECT source_chat_id, source_message_id, started_at, run_seq, source_seq, parsed, message
  FROM classified JOIN import_runs USING (run_seq) WHERE outcome IN ('new', 'existing')),
placed AS (SELECT *, row_number() OVER (ORDER BY known_at, run_seq, source_seq, sent_at, text COLLATE "binary") AS place FROM versions),
last AS (SELECT source_chat_id, source_message_id, arg_max(text, place) AS last_text FROM placed GROUP BY ALL),
held AS (
  SELECT digest_id, digest_date, timezone, source_chat_id, source_message_id, arg_max(row(text, known_at, sent_at), place) AS v
  FROM stored_digests JOIN placed ON known_at <= updated_at GROUP BY ALL)
SELECT digest_id, digest_date, source_chat_id, source_message_id, v[1] AS text, {_utc('v[2]')} AS known_at, v[1] <> last_text AS changed_since
FROM held JOIN last USING (source_chat_id, source_message_id)
WHERE CAST(timezone(timezone, timezone('UTC', v[3])) AS DATE) = digest_date"""
