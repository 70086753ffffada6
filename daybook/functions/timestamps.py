"""Send-time validation: ISO-8601 text with an explicit UTC offset, converted to an instant.

The offset is applied arithmetically rather than through a zone parser, because offsets up to
23:59 are valid send times while ``java.time`` stops at 18:00.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_LOCAL = r"([0-9]{4})-([0-9]{2})-([0-9]{2})T([0-9]{2}):([0-9]{2}):([0-9]{2})(?:\.([0-9]{1,6}))?"
NAIVE_PATTERN = rf"^{_LOCAL}\z"

BAD_MESSAGE_ID = "bad_message_id"
NO_TIMEZONE = "no_timezone"
BAD_TIMESTAMP = "bad_timestamp"
REJECT_REASONS = (BAD_MESSAGE_ID, NO_TIMEZONE, BAD_TIMESTAMP)


# The accepted form, with hours, minutes, seconds and the offset range-checked in one pattern.
STRICT_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?"
    r"(Z|[+-]([01][0-9]|2[0-3]):[0-5][0-9])\z"
)
_LOCAL_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"


def parse_aware(text: Column) -> Column:
    """UTC instant of an ISO-8601 send time with ``Z`` or ``+HH:MM``/``-HH:MM``; null otherwise.

    The shape is checked by one pattern; the calendar (month lengths, leap years) by the strict
    timestamp parser on the local part, read in the pinned UTC session zone; the offset is then
    subtracted as minutes.
    """
    is_z = text.endswith("Z")
    local_text = F.substring(text, F.lit(1), F.length(text) - F.when(is_z, 1).otherwise(6))
    local = F.try_to_timestamp(local_text, F.lit(_LOCAL_FORMAT))
    offset = F.substring(text, -6, 6)
    offset_minutes = F.when(is_z, F.lit(0)).otherwise(
        F.when(F.substring(offset, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
        * (F.substring(offset, 2, 2).cast("int") * 60 + F.substring(offset, 5, 2).cast("int"))
    )
    instant = F.timestamp_micros(F.unix_micros(local) - offset_minutes.cast("long") * F.lit(60_000_000))
    shape_ok = text.rlike(STRICT_PATTERN) & (F.substring(text, 1, 4) != "0000")
    return F.when(F.coalesce(shape_ok, F.lit(False)), instant)


def reject_reason(message_id: Column, sent_text: Column) -> Column:
    """Why a content row cannot be stored: a non-positive id, no offset, or a bad time; else null."""
    text = F.coalesce(sent_text, F.lit(""))
    return (
        F.when(F.coalesce(message_id, F.lit(0)) < 1, F.lit(BAD_MESSAGE_ID))
        .when(text.rlike(NAIVE_PATTERN), F.lit(NO_TIMEZONE))
        .when(~text.rlike(STRICT_PATTERN) | parse_aware(text).isNull(), F.lit(BAD_TIMESTAMP))
    )
