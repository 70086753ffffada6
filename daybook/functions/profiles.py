"""Sender names and attachment labels derived from landed record fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _present(col: Column) -> Column:
    return F.nullif(col, F.lit(""))


def display_name(sender: Column) -> Column:
    """First and last name joined by a space, else title, else username; nothing is trimmed."""
    personal = _present(F.concat_ws(" ", _present(sender["first_name"]), _present(sender["last_name"])))
    return F.when(
        sender.isNotNull(),
        F.coalesce(personal, _present(sender["title"]), _present(sender["username"])),
    )


def attachment_type(media_class: Column) -> Column:
    """``MessageMediaWebPage`` becomes ``web_page``; no media or an empty one gives null."""
    rest = F.regexp_replace(media_class, F.lit("^MessageMedia"), F.lit(""))
    snake = F.lower(F.regexp_replace(rest, F.lit("(?<!^)(?=[A-Z])"), F.lit("_")))
    return (
        F.when(media_class.isNull() | (media_class == F.lit("MessageMediaEmpty")), F.lit(None).cast("string"))
        .when(rest == F.lit(""), F.lit("unknown"))
        .otherwise(snake)
    )


def is_service(record_class: Column, action: Column) -> Column:
    """Service records: class ``MessageService`` (exact case) or any action."""
    return F.coalesce(record_class == F.lit("MessageService"), F.lit(False)) | action.isNotNull()
