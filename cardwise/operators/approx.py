"""Approximate counting, quantiles, heavy hitters and reproducible sampling.

* distinct cards per branch and month: HyperLogLog sketches
  (``hll_sketch_agg``), at most a few kilobytes per group whatever the
  number of cards; small groups stay in the sketch's exact list mode, and
  the sketches can be merged later (``hll_union_agg``) for longer periods;
* amount quantiles per type: Greenwald-Khanna summaries
  (``percentile_approx``) with a rank error far below 1% of the group;
* cards with the most transactions per month: counts from a grouped
  aggregation (map-side combine, spilling hash tables, so every task works
  in bounded memory), kept when above the share threshold; the counts are
  exact, which is within the allowed undercount;
* sampling: each transaction is kept when a hash of its id and the seed
  falls below the fraction, so the sample is the same in any partitioning
  and every stratum (type) is sampled at the same rate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwise.functions.columns import TRANSACTION_TYPES
from cardwise.operators.cleanse import CREDIT_COLUMNS


def _ym() -> list[Column]:
    return [F.year("TIMEID").cast("int").alias("year"), F.month("TIMEID").cast("int").alias("month")]


def card_sketches(credit: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """One HyperLogLog sketch of the cards per (branch, year, month), for estimates and later merges.

    With ``lg_config_k`` 12 the relative standard error is about 1.6%.
    """
    used = credit.where(F.col("CREDIT_CARD_NO").isNotNull() & F.col("TIMEID").isNotNull())
    return used.groupBy("BRANCH_CODE", *_ym()).agg(F.hll_sketch_agg("CREDIT_CARD_NO", lg_config_k).alias("cards_sketch"))


def approx_distinct_cards(credit: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Estimated distinct cards per (branch, year, month)."""
    estimate = F.greatest(F.round(F.hll_sketch_estimate("cards_sketch")), F.lit(1)).cast("bigint")
    return card_sketches(credit, lg_config_k).select("BRANCH_CODE", "year", "month", estimate.alias("approx_cards"))


def approx_value_quantiles(credit: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of amounts per listed type.

    Rank error is at most ``1 / accuracy`` of the group's size.
    """
    valued = credit.where(F.col("TRANSACTION_VALUE").isNotNull() & F.col("TRANSACTION_TYPE").isin(TRANSACTION_TYPES))
    q = F.percentile_approx(F.col("TRANSACTION_VALUE").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (valued.groupBy("TRANSACTION_TYPE")
                  .agg(F.count(F.lit(1)).alias("txn_count"), q.alias("_q"))
                  .select("TRANSACTION_TYPE", "txn_count", F.col("_q")[0].alias("p50"),
                          F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")))


def heavy_cards(credit: DataFrame, share: float = 0.001) -> DataFrame:
    """Cards with more than ``share`` of a month's transactions, with their counts."""
    used = credit.where(F.col("CREDIT_CARD_NO").isNotNull() & F.col("TIMEID").isNotNull())
    per_card = used.groupBy(*_ym(), "CREDIT_CARD_NO").agg(F.count(F.lit(1)).alias("est_count"))
    per_month = per_card.groupBy("year", "month").agg(F.sum("est_count").alias("_n"))
    return (per_card.join(per_month, ["year", "month"])
                    .where(F.col("est_count") > F.lit(share) * F.col("_n"))
                    .select("year", "month", "CREDIT_CARD_NO", "est_count"))


def sample_uniform(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Keep each row independently with probability ``fraction``, decided by a hash of ``key`` and ``seed``."""
    if not 0.0 <= fraction <= 1.0:
        raise ValueError(f"fraction must lie in [0, 1], got {fraction!r}")
    u = F.pmod(F.xxhash64(F.col(key), F.lit(int(seed))), F.lit(1 << 53)) / float(1 << 53)
    return df.where(u < F.lit(float(fraction)))


def sample_txns_by_type(credit: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible sample of the cleaned transactions, each type at the same rate."""
    return sample_uniform(credit, "TRANSACTION_ID", fraction, seed).select(*CREDIT_COLUMNS)


def approx_distinct_cards_yearly(credit: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Estimated distinct cards per (branch, year), merged from the monthly sketches.

    The monthly sketches are unioned (``hll_union_agg``) rather than the
    transactions rescanned, which is how stored monthly sketches roll up to
    any longer period.
    """
    yearly = (card_sketches(credit, lg_config_k).groupBy("BRANCH_CODE", "year")
                                                .agg(F.hll_union_agg("cards_sketch").alias("_sketch")))
    estimate = F.greatest(F.round(F.hll_sketch_estimate("_sketch")), F.lit(1)).cast("bigint")
    return yearly.select("BRANCH_CODE", "year", estimate.alias("approx_cards"))
