"""Pseudonyms that only the holder of a secret can derive."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK_BYTES = 64


def pseudonym(text: Column, secret: str) -> Column:
    """The HMAC-SHA256 of ``text`` under ``secret`` in hex; null and empty texts stay.

    Equal texts get equal pseudonyms wherever the same secret is used.  The keys made
    from the secret are literals of the query, so plans and event logs of such a
    query need the same care as the secret itself.
    """
    if not secret:
        raise ValueError("a pseudonym needs a secret")
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > BLOCK_BYTES else key).ljust(BLOCK_BYTES, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    digest = F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, text.cast("binary")), 256))), 256)
    return F.when(text == "", text).otherwise(digest)
