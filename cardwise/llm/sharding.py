"""Spread documents over shards by their key, so that growing moves few of them."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwise.llm.numbering import numbered


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each 64-bit key by jump consistent hashing (Lamping and Veach, 2014).

    A key's shard under ``shards + 1`` is either its shard under ``shards`` or
    the new one; there is no table of ring positions.
    """
    if shards < 1:
        raise ValueError("at least one shard is needed")
    state = keys.astype(np.int64).view(np.uint64).copy()
    shard = np.zeros(len(state), np.int64)
    active = np.arange(len(state))
    while len(active):
        state[active] = state[active] * np.uint64(2862933555777941757) + np.uint64(1)
        ahead = (shard[active] + 1) * (float(1 << 31) / ((state[active] >> np.uint64(33)).astype(np.float64) + 1.0))
        active, ahead = active[ahead < shards], ahead[ahead < shards]
        shard[active] = ahead.astype(np.int64)
    return shard.astype(np.int32)


def shard_of(key: Column, shards: int) -> Column:
    """Shard number of ``key`` (any type); NULL keys share one shard."""
    @F.pandas_udf("int")
    def jump(hashed: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(hashed.to_numpy(), shards))
    return jump(F.xxhash64(key))


def assign_shards(docs: DataFrame, key: str = "doc_id", shards: int = 40) -> DataFrame:
    """Add ``shard``, ``slot`` (from 0 without gaps in each shard) and ``grown_shard``.

    ``grown_shard`` is the shard once another one is appended: unchanged, or the
    new shard.  Only ``key`` and the number of shards decide, so repeated keys
    go together and reruns agree; slots follow the order in which the rows are
    stored.  An empty table gives an empty result.  Pass the columns to keep;
    ``shard``, ``slot`` and ``grown_shard`` of the input are replaced.
    """
    docs = docs.drop("shard", "slot", "grown_shard")
    sharded = docs.withColumns({"shard": shard_of(F.col(key), shards), "grown_shard": shard_of(F.col(key), shards + 1)})
    return numbered(sharded, "shard", "slot")[0]
