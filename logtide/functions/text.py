"""Text decoding and tokenising expressions.

Messages arrive as bytes.  They are decoded as UTF-8 with every maximal
invalid byte sequence replaced by one U+FFFD (``make_valid_utf8``), and
tokenised on single spaces exactly: runs of spaces give empty tokens, an empty
text is one empty token, and nothing is case-folded or normalised.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 to U+0020, removed from both ends by a Java-style trim.
CONTROL_AND_SPACE = "".join(chr(i) for i in range(0x21))

# A line ends at '\n', '\r\n' or '\r'.
LINE_BREAK = "\r\n|\r|\n"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_utf8(body: Column | str) -> Column:
    """UTF-8 text of a binary column; invalid sequences become U+FFFD."""
    return F.make_valid_utf8(_col(body).cast("string"))


def trim_control(text: Column | str) -> Column:
    """Remove every character from U+0000 to U+0020 at both ends."""
    return F.btrim(_col(text), F.lit(CONTROL_AND_SPACE))


def split_tokens(text: Column | str, drop_trailing_empty: bool = False) -> Column:
    """Split at every single space, keeping empty tokens (also trailing ones).

    With ``drop_trailing_empty`` trailing empty tokens are dropped, as Java's
    ``String.split`` does: a line of spaces only gives no token at all, and
    an empty line stays one empty token.
    """
    c = _col(text)
    if not drop_trailing_empty:
        return F.split(c, " ", -1)
    stripped = F.rtrim(c, F.lit(" "))
    return F.when(
        (c != "") & (stripped == ""), F.array().cast("array<string>")
    ).otherwise(F.split(stripped, " ", -1))


def split_lines(text: Column | str) -> Column:
    """Cut text into lines at '\\n', '\\r\\n' or '\\r'.

    A terminator at the very end adds no line, so ``"a\\n"`` is one line and
    an empty text is one empty line.
    """
    c = _col(text)
    without_last_break = F.regexp_replace(c, r"(?:\r\n|\r|\n)\z", "")
    return F.split(without_last_break, LINE_BREAK, -1)
