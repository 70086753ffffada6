"""HTTP(S) link rules: find candidates in text, trim them, and canonicalize.

A candidate is ``http://`` or ``https://`` in any letter case followed by characters that are not
white space, angle, square or curly brackets, or quotes.  It loses a trailing run of sentence
punctuation, then trailing ``)`` while closers outnumber openers.  A canonical URL has a lower-case
scheme and host, no credentials, no fragment, the port printed as an integer and an untouched
path and query.  Splitting is done with regular expressions rather than ``parse_url``, which
rejects hosts and paths that chat links commonly carry (Cyrillic hosts, underscores, bare ``%``).
"""

from __future__ import annotations

import functools
import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from daybook.functions.text import WHITESPACE

URL_PATTERN = rf"(?i)https?://[^{WHITESPACE}<>\[\]{{}}\"']+"

# Sentence punctuation removed from the end of a candidate.
TRAILING_PUNCTUATION = ".,;:!?"

# Scheme, authority, path and query of a URL, as URL splitting defines them.
_SPLIT = r"(?s)^([^:]*):(?://([^/?#]*))?([^?#]*)(?:\?([^#]*))?"


@functools.cache
def _compatibility_delimiter_class() -> str:
    """Characters whose NFKC compatibility form holds ``/ ? # @ :``.

    Such characters would turn into URL delimiters once a host is normalized for IDNA, so an
    authority holding one is rejected.  The class is derived from the Unicode database, never
    listed by hand.
    """
    codes = []
    for cp in range(0x80, sys.maxunicode + 1):
        if 0xD800 <= cp <= 0xDFFF:
            continue
        ch = chr(cp)
        folded = unicodedata.normalize("NFKC", ch)
        if folded != ch and any(d in folded for d in "/?#@:"):
            codes.append(cp)
    ranges: list[list[int]] = []
    for cp in codes:
        if ranges and ranges[-1][1] == cp - 1:
            ranges[-1][1] = cp
        else:
            ranges.append([cp, cp])
    return "".join(
        rf"\x{{{a:X}}}" if a == b else rf"\x{{{a:X}}}-\x{{{b:X}}}" for a, b in ranges
    )


def find_candidates(text: Column) -> Column:
    """All candidate matches in a text, left to right, without overlap (array of strings)."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(URL_PATTERN), F.lit(0))


def trim_candidate(candidate: Column) -> Column:
    """Strip trailing punctuation once, then unmatched trailing closing parentheses."""
    punct = "".join("\\" + c for c in TRAILING_PUNCTUATION)
    s = F.regexp_replace(candidate, F.lit(rf"[{punct}]+\z"), F.lit(""))
    trailing = F.length(F.regexp_extract(s, r"\)+\z", 0))
    closers = F.length(s) - F.length(F.replace(s, F.lit(")"), F.lit("")))
    openers = F.length(s) - F.length(F.replace(s, F.lit("("), F.lit("")))
    drop = F.least(trailing, F.greatest(closers - openers, F.lit(0)))
    return F.substring(s, F.lit(1), F.length(s) - drop)


def url_parts(url: Column) -> Column:
    """Split a URL into a struct of scheme, host, port, path, query and an authority check."""
    authority = F.regexp_extract(url, _SPLIT, 2)
    host_port = F.regexp_extract(authority, r"(?s)^(?:.*@)?(.*)$", 1)
    return F.struct(
        F.regexp_extract(url, _SPLIT, 1).alias("scheme"),
        F.regexp_extract(host_port, r"(?s)^([^:]*)", 1).alias("host"),
        F.regexp_extract(host_port, r"(?s)^[^:]*:(.*)$", 1).alias("port"),
        F.regexp_extract(url, _SPLIT, 3).alias("path"),
        F.regexp_extract(url, _SPLIT, 4).alias("query"),
        authority.rlike(f"[{_compatibility_delimiter_class()}]").alias("odd_authority"),
    )


def canonical_from_parts(p: Column) -> Column:
    """Canonical URL from ``url_parts``, or null when the URL is not a valid HTTP(S) link."""
    scheme = F.lower(p["scheme"])
    port = p["port"]
    port_digits = F.regexp_replace(port, F.lit("^0+"), F.lit(""))
    port_ok = (port == F.lit("")) | (
        port.rlike(r"^[0-9]+$")
        & (F.length(port_digits) <= 5)
        & (F.coalesce(F.nullif(port_digits, F.lit("")).try_cast("int"), F.lit(0)) <= 65535)
    )
    port_text = F.when(port == F.lit(""), F.lit("")).otherwise(
        F.concat(F.lit(":"), F.coalesce(F.nullif(port_digits, F.lit("")), F.lit("0")))
    )
    query_text = F.when(p["query"] == F.lit(""), F.lit("")).otherwise(F.concat(F.lit("?"), p["query"]))
    valid = scheme.isin("http", "https") & (p["host"] != F.lit("")) & port_ok & ~p["odd_authority"]
    return F.when(
        valid,
        F.concat(scheme, F.lit("://"), F.lower(p["host"]), port_text, p["path"], query_text),
    )


def canonical_url(url: Column) -> Column:
    """Canonical form of one URL column, or null when it is not a valid HTTP(S) link."""
    return canonical_from_parts(url_parts(url))


def message_urls(text: Column) -> Column:
    """Distinct canonical URLs of a text, in first-seen order (array of strings).

    The steps are staged as separate array transforms so each regular expression runs once per
    candidate; the work stays inside one row, so extracting links never needs a shuffle.
    """
    trimmed = F.transform(find_candidates(text), trim_candidate)
    parts = F.transform(trimmed, url_parts)
    urls = F.transform(parts, canonical_from_parts)
    return F.array_distinct(F.array_compact(urls))
