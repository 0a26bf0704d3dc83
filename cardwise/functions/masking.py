"""Tokens that stand for identifying numbers in published tables."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardwise.functions.columns import col_of

BLOCK_BYTES = 64  # of SHA-256


def keyed_token(value: str | Column, secret: str) -> Column:
    """HMAC-SHA256 of the value's text in lowercase hex; NULL stays NULL.

    Equal values have equal tokens under one secret.  Without the secret a
    token can't be traced back by hashing all possible numbers.  Key material
    is part of the query plan, so plans and event logs of such a job need the
    same protection as the secret.
    """
    key = secret.encode("utf-8")
    if len(key) > BLOCK_BYTES:
        key = hashlib.sha256(key).digest()
    key = key.ljust(BLOCK_BYTES, b"\0")
    inner, outer = (F.unhex(F.lit(bytes(b ^ pad for b in key).hex())) for pad in (0x36, 0x5C))
    text = F.encode(col_of(value).cast("string"), "UTF-8")
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, text), 256))), 256)
