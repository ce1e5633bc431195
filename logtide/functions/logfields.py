"""Expressions that take apart raw access-log lines.

A raw line has five tab-separated fields: client ip, local time
``yyyy-MM-dd HH:mm:ss`` (UTC), request ``"GET /<path> HTTP/1.1"``, status and
referrer (``-`` or a URL).  Splits here drop trailing empty pieces, as the
producers' Java ``String.split`` does, and integers must be plain decimal
text: ``try_cast`` alone would accept ``" 12"``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_TEXT = r"\A[+-]?[0-9]+\z"
LOG_TIME_TEXT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
SHORT_TIME_TEXT = r"\A[0-9]{4}(-[0-9]{1,2}){2} [0-9]{1,2}(:[0-9]{1,2}){2}\z"

# Query parameters that carry the search words of a referring search page.
SEARCH_PARAMETERS = ["wd", "q", "query", "p"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_keep_leading(text: Column | str, sep: str) -> Column:
    """Split on a one-character separator, dropping trailing empty pieces.

    ``"a,b,,"`` gives ``["a", "b"]``; leading and inner empty pieces stay.
    """
    sep_re = "\\" + sep if sep in ".^$|?*+()[]{}\\" else sep
    return F.split(F.rtrim(_col(text), F.lit(sep)), sep_re, -1)


def strict_int(text: Column | str) -> Column:
    """INT of text matching ``[+-]?[0-9]+`` within INT range, else null."""
    c = _col(text)
    return F.when(c.rlike(INT_TEXT), c.try_cast("int"))


def log_time_utc(text: Column | str) -> Column:
    """TIMESTAMP of exact ``yyyy-MM-dd HH:mm:ss`` text read as UTC, else null.

    Fields must be zero-padded and name a real calendar time: ``2024-02-30``
    and ``2024-3-1 1:2:3`` give null.  The explicit ``+0000`` offset makes the
    result independent of the session time zone.
    """
    c = _col(text)
    parsed = F.try_to_timestamp(
        F.concat(c, F.lit(" +0000")), F.lit("yyyy-MM-dd HH:mm:ss Z")
    )
    return F.when(c.rlike(LOG_TIME_TEXT), parsed)


def compact_time(log_time: Column | str, event_time: Column | str) -> Column:
    """``yyyyMMddHHmmss`` of a valid log time, seconds kept; null otherwise.

    A valid log time text is already the UTC rendering of the instant, so the
    compact form is that text without its separators.
    """
    return F.when(
        _col(event_time).isNotNull(),
        F.translate(_col(log_time), "- :", ""),
    )


def utc_day(ts: Column | str) -> Column:
    """``yyyyMMdd`` of a timestamp's UTC date, whatever the session time zone."""
    days = F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int")
    return F.date_format(F.date_from_unix_date(days), "yyyyMMdd")


def day_date(day: Column | str) -> Column:
    """DATE of a ``yyyyMMdd`` day."""
    parts = [F.substring(_col(day), start, length).cast("int") for start, length in ((1, 4), (5, 2), (7, 2))]
    return F.make_date(*parts)


def padded_time(text: Column | str) -> Column:
    """Log time text with the leading zeros that its parts lack; other text is unchanged."""
    c = _col(text)
    return F.when(c.rlike(SHORT_TIME_TEXT), F.regexp_replace(c, r"\b([0-9])\b", "0$1")).otherwise(c)


def referrer_host(referrer: Column | str) -> Column:
    """Referring host, or null when there is none.

    Each ``//`` is replaced by ``/`` (left to right, no overlap), the text is
    split on ``/`` with trailing empty pieces dropped, and the second piece is
    the host when there are at least three pieces.  An empty host is none.
    Case, port and underscores are kept.  ``parse_url`` is not used: real
    referrers contain spaces, on which it fails.
    """
    collapsed = F.replace(_col(referrer), F.lit("//"), F.lit("/"))
    host = F.regexp_extract(collapsed, r"\A[^/]*/([^/]*)/+[^/]", 1)
    return F.when(host != "", host)


def search_keyword(referrer: Column | str) -> Column:
    """Search words of a referrer, or null.

    Takes the text after the first ``?``, splits it on ``&`` and picks the
    first piece whose name (text before ``=``) is one of
    ``SEARCH_PARAMETERS``; its value is the text after the first ``=``,
    unchanged (no percent-decoding).  An empty value gives null.  It is one
    regular expression, because Spark would repeat separate steps wherever a
    later step refers to them.
    """
    names = "|".join(SEARCH_PARAMETERS)
    value = F.regexp_extract(_col(referrer), rf"(?s)\A[^?]*\?(?:.*?&)??(?:{names})(?:=([^&]*))?(?=&|\z)", 1)
    return F.when(value != "", value)
