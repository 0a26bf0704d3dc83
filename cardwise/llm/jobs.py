"""Corpus jobs: each applies one operator to the whole ``documents`` table of a folder."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwise.llm import quality
from cardwise.llm.alignment import align_texts, weigh_links
from cardwise.llm.byte_pairs import encode_texts
from cardwise.llm.decontamination import find_leaks
from cardwise.llm.language import identify, train
from cardwise.llm.ngram_join import ngram_components
from cardwise.llm.numbering import stored, table
from cardwise.llm.packing import pack_documents
from cardwise.llm.personal_data import BASE_KINDS as PERSONAL_KINDS
from cardwise.llm.personal_data import find_personal_data
from cardwise.llm.repetition import repetition_report
from cardwise.llm.runs import find_runs
from cardwise.llm.secret_scan import BASE_KINDS as SECRET_KINDS
from cardwise.llm.secret_scan import find_secrets
from cardwise.llm.sharding import assign_shards
from cardwise.llm.spans import count_kind, listed
from cardwise.llm.token_files import read_token_files, tokenizer_file, write_token_files
from cardwise.session import work_root

#: A good document has good quality and is not toxic; one bad mark decides, a missing one leaves it open.
GOOD = "quality = 1 AND toxic = 0"


def token_file_digest(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as byte-level token ids and read the files back: place, length and checksum of each document."""
    path = f"{work_root(spark)}/tokens-{uuid.uuid4().hex}"
    write_token_files(table(spark, folder, "documents"), path, tokenizer_file("byte_bpe_50k.json"), vocabulary=50257)
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into as few sequences of 2048 tokens as best fit finds."""
    return pack_documents(table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Spread all documents over 40 shards by their id, and show where they go once a 41st is added."""
    docs = table(spark, folder, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"), F.lit("key").alias("law"))
    return assign_shards(docs, "doc_id", shards=40).select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def _span_digest(found: DataFrame, spans: str, kinds: list[str]) -> DataFrame:
    """Number of spans of each kind, a checksum of their places, and the places of all spans."""
    base = F.filter(spans, lambda s: s["kind"].isin(kinds))
    return found.select("doc_id", *[count_kind(F.col(spans), k).alias(f"n_{k}") for k in kinds],
                        F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed(F.col(spans)).alias("spans"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Places of personal data in all documents."""
    return _span_digest(find_personal_data(table(spark, folder, "documents")), "personal", PERSONAL_KINDS)


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Places of credentials in all documents."""
    return _span_digest(find_secrets(table(spark, folder, "documents").select("doc_id", "text")), "secrets", SECRET_KINDS)


def repetition_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition, length and symbol measures of all documents, and whether each is worth keeping."""
    return repetition_report(table(spark, folder, "documents"))


def linked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of all documents that share at least 85 % of their four-word shingles."""
    return ngram_components(table(spark, folder, "documents"), n=4, percent=85)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a passage of the benchmark, with the item and their similarity."""
    return find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of all documents, learned from four fifths of them; ``held_out`` marks the rest."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang", held_out.alias("held_out"))
    model = train(docs.where(~F.col("held_out")))
    return identify(docs, model, keep=("doc_id", "held_out"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of all documents, learned from the labelled ones, and whether each is kept."""
    docs = table(spark, folder, "documents")
    return quality.score(docs, quality.train(docs, table(spark, folder, "labels"), GOOD))


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Number of periodic runs of every document, its most often repeated one, and checksums of all runs and of the text without repeats.

    The greatest length for its period counts as most often repeated; of equals, the first.
    """
    def ahead(x: Column, y: Column) -> Column:
        return x["length"] * y["period"] - y["length"] * x["period"]

    found = find_runs(docs)
    top = F.aggregate("runs", F.element_at("runs", 1), lambda best, r: F.when(ahead(r, best) > 0, r).otherwise(best))
    lines = F.transform("runs", lambda r: F.concat_ws(",", *[r[c].cast("string") for c in ("start", "length", "period")]))
    text = F.when(F.size("runs") > 0, F.concat(F.array_join(lines, "\n"), F.lit("\n"))).otherwise("")
    found = found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), F.when(F.size("runs") > 0, top).alias("top"),
                         F.sha2(text.cast("binary"), 256).alias("runs_sha256"), F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
    return found.select("doc_id", "n_runs", "top.start", "top.length", "top.period",
                        F.expr("1000 * top.length div top.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Align the byte-level and the SentencePiece tokens of all documents, and weigh their links by how many documents share them."""
    aligned = align_texts(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    digest = F.when(F.col("n_a") > 0, F.sha2(F.col("groups").cast("binary"), 256)).otherwise("")
    aligned = stored(aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", digest.alias("groups_sha256"), "links",
                                    F.monotonically_increasing_id().alias("row")), "aligned")
    whole = aligned.drop("links").join(weigh_links(aligned, "row"), "row", "left")
    sums = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_best", "count_sum")]
    return whole.select("doc_id", "n_a", "n_b", "n_groups", "n_links", *sums, "groups_sha256")


def byte_pair_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents with a byte-level vocabulary and decode them again: number of tokens, checksums of ids and bytes."""
    decoded = encode_texts(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"), decode=True)
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
