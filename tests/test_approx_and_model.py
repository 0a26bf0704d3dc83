"""Approximate answers checked against brute force; the model against held-out labels."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from cardwise.operators import approx
from cardwise.operators import model as M
from cardwise.plans import jobs
from cardwise.sources.tables import read_table


def _credit_rows(spark, folder):
    return jobs.credit(spark, folder).collect()


def test_distinct_cards_within_bounds(spark, sf001):
    rows = _credit_rows(spark, sf001)
    exact = defaultdict(set)
    for r in rows:
        if r.CREDIT_CARD_NO is not None and r.TIMEID is not None:
            exact[(r.BRANCH_CODE, r.TIMEID.year, r.TIMEID.month)].add(r.CREDIT_CARD_NO)
    got = {(r.BRANCH_CODE, r.year, r.month): r.approx_cards
           for r in approx.approx_distinct_cards(jobs.credit(spark, sf001)).collect()}
    assert set(got) == set(exact)
    assert all(got[k] >= 1 and abs(got[k] - len(v)) <= 0.2 * len(v) for k, v in exact.items())


def test_yearly_distinct_cards_from_merged_sketches(spark, sf001):
    exact = defaultdict(set)
    for r in _credit_rows(spark, sf001):
        if r.CREDIT_CARD_NO is not None and r.TIMEID is not None:
            exact[(r.BRANCH_CODE, r.TIMEID.year)].add(r.CREDIT_CARD_NO)
    got = {(r.BRANCH_CODE, r.year): r.approx_cards
           for r in approx.approx_distinct_cards_yearly(jobs.credit(spark, sf001)).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - len(v)) <= 0.05 * len(v) for k, v in exact.items())


def test_quantiles_rank_error_below_one_percent(spark, sf001):
    values = defaultdict(list)
    for r in _credit_rows(spark, sf001):
        if r.TRANSACTION_VALUE is not None and r.TRANSACTION_TYPE in ("Education", "Entertainment", "Healthcare",
                                                                       "Grocery", "Test", "Gas", "Bills"):
            values[r.TRANSACTION_TYPE].append(float(r.TRANSACTION_VALUE))
    got = approx.approx_value_quantiles(jobs.credit(spark, sf001)).collect()
    assert {r.TRANSACTION_TYPE for r in got} == set(values)
    for r in got:
        vs = sorted(values[r.TRANSACTION_TYPE])
        n = len(vs)
        assert r.txn_count == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in vs
            lo = sum(1 for x in vs if x < v)
            hi = sum(1 for x in vs if x <= v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_heavy_cards_are_complete_and_never_overcounted(spark, sf001):
    counts, totals = Counter(), Counter()
    for r in _credit_rows(spark, sf001):
        if r.CREDIT_CARD_NO is not None and r.TIMEID is not None:
            counts[(r.TIMEID.year, r.TIMEID.month, r.CREDIT_CARD_NO)] += 1
            totals[(r.TIMEID.year, r.TIMEID.month)] += 1
    got = {(r.year, r.month, r.CREDIT_CARD_NO): r.est_count for r in approx.heavy_cards(jobs.credit(spark, sf001)).collect()}
    for key, n in counts.items():
        month_n = totals[key[:2]]
        if n > 0.001 * month_n:
            assert key in got
    for key, est in got.items():
        month_n = totals[key[:2]]
        assert counts[key] > 0.0005 * month_n
        assert counts[key] - 0.0005 * month_n <= est <= counts[key]


def test_sample_is_reproducible_and_binomial_per_type(spark, sf001):
    credit = jobs.credit(spark, sf001)
    a = approx.sample_txns_by_type(credit, 0.05, seed=3)
    b = approx.sample_txns_by_type(credit.repartition(5), 0.05, seed=3)
    assert sorted(r.TRANSACTION_ID for r in a.collect()) == sorted(r.TRANSACTION_ID for r in b.collect())
    sizes = Counter(r.TRANSACTION_TYPE for r in credit.select("TRANSACTION_TYPE").collect())
    kept = Counter(r.TRANSACTION_TYPE for r in a.collect())
    for stratum, n in sizes.items():
        bound = 4 * math.sqrt(n * 0.05 * 0.95) + 1
        assert abs(kept[stratum] - n * 0.05) <= bound


def test_approval_model_beats_the_bar_on_held_out_applications(spark, sf001):
    loans = read_table(spark, sf001, "loan_apps")
    fitted, prepared, auc = M.fit_approval_model(loans, seed=11)
    assert auc >= 0.85
    scored = M.score_applications(fitted, prepared)
    assert scored.count() == loans.select("Application_ID").distinct().count()
    assert scored.where((F.col("probability_y") < 0) | (F.col("probability_y") > 1)).count() == 0
    assert scored.where(F.col("predicted_status") != F.when(F.col("probability_y") >= 0.5, "Y").otherwise("N")).count() == 0


def test_scoring_stream_equals_batch_scoring_of_ingested_applications(spark, sf0001):
    from pyspark.ml.functions import vector_to_array

    from cardwise.plans import models
    from cardwise.sources import payloads
    streamed = {r.Application_ID: (r.probability_y, r.predicted_status)
                for r in models.loan_eligibility_scoring(spark, sf0001).collect()}
    model, _ = models.train_approval_model(spark, sf0001)
    ingested = payloads.ingest_loans(read_table(spark, sf0001, "loan_payloads"))
    scored = model.transform(M.prepare_features(ingested))
    batch = {r.Application_ID: r.p for r in scored.select("Application_ID", vector_to_array("probability")[1].alias("p")).collect()}
    assert set(streamed) == set(batch)
    for app, (p, status) in streamed.items():
        assert math.isclose(p, batch[app], rel_tol=1e-9)
        assert status == ("Y" if p >= 0.5 else "N")
