"""Which customers stop using their card: learned from how they used it before.

Every customer is described as of a date by the transactions up to then: how
long ago the last one was, how many there were in recent windows and in all, and
how long the customer has been active.  A logistic regression learns from the
state three months before the data's last date who then made no transaction;
applied to the state at the last date, it tells the same for the months ahead.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Months that a customer must stay away to count as inactive.
MONTHS = 3
#: Days before the date in whose spans transactions are counted.
SPANS = [30, 91, 182, 365, 730]
_NEVER = 10_000.0  # days since the last transaction of a customer without any


def _days(later: Column, earlier: Column) -> Column:
    return F.datediff(later, earlier).cast("double")


def customer_states(customers: DataFrame, credit: DataFrame, seed: int = 7) -> DataFrame:
    """One row per ``SSN``: its state at the cut-off (``then_*``) and at the data's last date (``now_*``).

    ``inactive`` tells whether it has no transaction after the cut-off;
    ``held_out`` marks a random fifth by a hash of the SSN and ``seed``.
    """
    dated = credit.where(F.col("TIMEID").isNotNull()).groupBy("CUST_SSN", "TIMEID").agg(F.count(F.lit(1)).alias("n"))
    last = F.broadcast(credit.agg(F.max("TIMEID").alias("now")).select("now", F.add_months("now", -MONTHS).alias("then")))  # one row
    at = dated.join(last)
    features = []
    for when in ("then", "now"):
        past = F.col("TIMEID") <= F.col(when)
        features += [F.min(F.when(past, _days(F.col(when), F.col("TIMEID")))).alias(f"{when}_recency"),
                     F.max(F.when(past, _days(F.col(when), F.col("TIMEID")))).alias(f"{when}_tenure"),
                     F.sum(F.when(past, F.col("n"))).alias(f"{when}_total")]
        features += [F.sum(F.when(past & (_days(F.col(when), F.col("TIMEID")) < span), F.col("n"))).alias(f"{when}_{span}") for span in SPANS]
    used = at.groupBy("CUST_SSN").agg(*features, F.max(F.col("TIMEID") > F.col("then")).alias("active"))
    states = customers.select("SSN").join(used, F.col("SSN") == F.col("CUST_SSN"), "left").drop("CUST_SSN")
    filled = {}
    for when in ("then", "now"):
        recency, tenure, total = (F.col(f"{when}_{c}") for c in ("recency", "tenure", "total"))
        rate = F.coalesce(total, F.lit(0)) / (F.coalesce(tenure, F.lit(0.0)) + 91)
        filled |= {f"{when}_recency": F.log1p(F.coalesce(recency, F.lit(_NEVER))), f"{when}_tenure": F.log1p(F.coalesce(tenure, F.lit(0.0))),
                   f"{when}_total": F.log1p(F.coalesce(total, F.lit(0)).cast("double")), f"{when}_gaps": rate * F.coalesce(recency, F.lit(0.0)),
                   f"{when}_silent": F.exp(-91 * rate)}  # how likely a steady customer of this rate is to stay away
        filled |= {f"{when}_{s}": F.log1p(F.coalesce(f"{when}_{s}", F.lit(0)).cast("double")) for s in SPANS}
    split = F.pmod(F.xxhash64("SSN", F.lit(seed)), F.lit(5)) == 0
    return states.select("SSN", split.alias("held_out"), (~F.coalesce("active", F.lit(False))).alias("inactive"), *[c.alias(n) for n, c in filled.items()])


_INPUTS = ["recency", "tenure", "total", "gaps", "silent", *map(str, SPANS)]


def _at(states: DataFrame, when: str) -> DataFrame:
    return states.select("SSN", "held_out", F.col("inactive").cast("double").alias("label"), *[F.col(f"{when}_{c}").alias(c) for c in _INPUTS])


def fit_inactivity(states: DataFrame) -> PipelineModel:
    """Learn ``inactive`` from the states at the cut-off of the customers that are not held out."""
    learner = LogisticRegression(maxIter=100, regParam=0.001)
    return Pipeline(stages=[VectorAssembler(inputCols=_INPUTS, outputCol="features"), learner]).fit(_at(states, "then").where(~F.col("held_out")))


def score_inactivity(model: PipelineModel, states: DataFrame) -> DataFrame:
    """Probability of every customer to be inactive after the cut-off (``backtest_prob``) and after the last date (``inactive_prob``)."""
    def scored(when: str, name: str) -> DataFrame:
        return model.transform(_at(states, when)).select("SSN", "held_out", vector_to_array("probability")[1].alias(name))
    return scored("then", "backtest_prob").join(scored("now", "inactive_prob").drop("held_out"), "SSN")
