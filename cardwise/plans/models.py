"""Training, saving and applying the loan approval and the customer inactivity model."""

from __future__ import annotations

import uuid

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwise.operators import cleanse, inactivity
from cardwise.operators import model as M
from cardwise.plans.storage import TableStore, create_marker, input_fingerprint, list_children
from cardwise.session import stable_folder
from cardwise.sources import payloads
from cardwise.sources.tables import read_table
from cardwise.streaming.runner import StreamJob, stream_table


def model_path(spark: SparkSession, folder: str, seed: int = 7) -> str:
    """Where the model fitted on a folder's applications is saved (one per input and seed)."""
    loans = read_table(spark, folder, "loan_apps")
    return f"{stable_folder(spark, 'models', folder)}/approval-{input_fingerprint(spark, [loans])}-{seed}"


def train_approval_model(spark: SparkSession, folder: str, seed: int = 7) -> tuple[PipelineModel, float | None]:
    """Fit and save the model, or load the one already saved for the same input and seed."""
    path = model_path(spark, folder, seed)
    complete = [c for c in list_children(spark, path) if c.startswith("complete=")]
    if complete:
        return PipelineModel.load(f"{path}/{complete[0].removeprefix('complete=')}"), None
    model, _, auc = M.fit_approval_model(read_table(spark, folder, "loan_apps"), seed)
    name = uuid.uuid4().hex
    model.write().save(f"{path}/{name}")
    create_marker(spark, f"{path}/complete={name}")  # a save that was stopped halfway has none
    return model, auc


def customer_inactivity_model(spark: SparkSession, folder: str, seed: int = 7) -> DataFrame:
    """Every customer with its probability to make no transaction for three months, now and, as a test, three months ago.

    The model is saved once for the same input and seed.  Customers that are
    ``held_out`` took no part in training.  Without customers there is no model and no row.
    """
    tables = {n: read_table(spark, folder, n) for n in ("card_customers", "bank_branches", "card_txns")}
    customers = cleanse.latest_customers(tables["card_customers"])
    store = TableStore(spark, stable_folder(spark, "models", folder))
    tag = f"{input_fingerprint(spark, list(tables.values()))}-{seed}"
    # Stored, since training passes over the states many times.
    states = store.stored("customer_states", inactivity.customer_states(customers, cleanse.clean_transactions(tables["card_txns"]), seed), tag)
    if states.where(~F.col("held_out")).isEmpty():
        return spark.createDataFrame([], "SSN bigint, held_out boolean, backtest_prob double, inactive_prob double")
    base = f"{store.root}/inactivity-{tag}"
    complete = [c for c in list_children(spark, base) if c.startswith("complete=")]
    if complete:
        return inactivity.score_inactivity(PipelineModel.load(f"{base}/{complete[0].removeprefix('complete=')}"), states)
    model, name = inactivity.fit_inactivity(states), uuid.uuid4().hex
    model.write().save(f"{base}/{name}")
    create_marker(spark, f"{base}/complete={name}")
    return inactivity.score_inactivity(model, states)


def loan_approval_model(spark: SparkSession, folder: str, seed: int = 7) -> DataFrame:
    """Every application with its approval probability and predicted status."""
    model, _ = train_approval_model(spark, folder, seed)
    prepared = M.prepare_features(M.distinct_applications(read_table(spark, folder, "loan_apps")))
    return M.score_applications(model, prepared)


def loan_eligibility_scoring(spark: SparkSession, folder: str, seed: int = 7,
                             max_files_per_trigger: int | None = None, trigger_every: str | None = None) -> DataFrame:
    """Score the applications arriving from the loan API with the saved model.

    The API responses are read as a stream, and every successful response's
    applications are parsed and scored as they arrive.  Returns the latest
    score of every application seen so far, with the call it came from.  With
    ``trigger_every`` the stream keeps running and scores responses as they
    are stored.
    """
    model, _ = train_approval_model(spark, folder, seed)
    records = payloads.application_records(stream_table(spark, folder, "loan_payloads", max_files_per_trigger))
    p = vector_to_array("probability")[1]
    scored = model.transform(M.prepare_features(records, keep=("url", "fetched_at", "pos"))).select(
        "Application_ID", "fetched_at", "url", "pos", p.alias("probability_y"),
        F.when(p >= 0.5, F.lit("Y")).otherwise(F.lit("N")).alias("predicted_status"))
    job = StreamJob(spark, folder, "loan_scoring")
    job.keep(scored, "Application_ID", F.max, ["fetched_at", "url", "pos"], trigger_every)
    return job.kept("Application_ID string, url string, fetched_at timestamp, probability_y double, predicted_status string")
