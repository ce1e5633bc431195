"""Column expressions shared by the operators (all JVM-side built-ins)."""

from logtide.functions.text import (
    decode_utf8,
    split_lines,
    split_tokens,
    trim_control,
)
from logtide.functions.logfields import (
    compact_time,
    log_time_utc,
    referrer_host,
    search_keyword,
    strict_int,
    split_keep_leading,
    utc_day,
)
from logtide.functions.rowkeys import (
    row_key,
    row_key_course_id,
    row_key_day,
    row_key_host,
)

__all__ = [
    "compact_time",
    "decode_utf8",
    "log_time_utc",
    "referrer_host",
    "row_key",
    "row_key_course_id",
    "row_key_day",
    "row_key_host",
    "search_keyword",
    "split_keep_leading",
    "split_lines",
    "split_tokens",
    "strict_int",
    "trim_control",
    "utc_day",
]
