"""From raw documents to packed training sequences, in five stages.

Each stage takes what the one before it kept, as a stored table:

1. ``quality``: drop documents that the quality classifier rejects;
2. ``near_duplicates``: keep one document of each group that is nearly equal;
3. ``benchmark``: drop documents that hold a passage of the benchmark;
4. ``personal_data``: replace personal data by its kind;
5. ``packing``: plan the training sequences.

All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwise.llm import quality
from cardwise.llm.decontamination import without_leaks
from cardwise.llm.jobs import GOOD
from cardwise.llm.ngram_join import keep_one_each
from cardwise.llm.numbering import broadcast_if_few, stored, table
from cardwise.llm.packing import pack_documents
from cardwise.llm.personal_data import find_personal_data, redacted
from cardwise.llm.token_files import tokenizer_file


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier keeps."""
    model = quality.train(docs, table(spark, sf_dir, "labels"), GOOD)
    return quality.score(docs, model, keep=tuple(docs.columns)).where("kept").select(*docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group that shares 80 % of its five-word shingles; of repeated rows, one."""
    return keep_one_each(spark, docs)


def clean_of_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    return without_leaks(docs, table(spark, sf_dir, "benchmark"))


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with every span of personal data replaced by its kind."""
    key = ["__hash", "__check"]  # equal texts hold the same personal data, whatever their ids
    keyed = docs.withColumns({"__hash": F.xxhash64("text"), "__check": F.xxhash64(F.lit(1), "text")})
    found = stored(find_personal_data(keyed, keep=tuple(key)).where(F.size("personal") > 0).dropDuplicates(key), "personal")
    texts = broadcast_if_few(found.select(*key))  # so that only texts with personal data are shuffled
    changed = (keyed.join(texts, key, "left_semi").join(found, key)
               .withColumn("text", redacted(F.col("text"), F.col("personal"))).select(*docs.columns))
    return (keyed.join(texts, key, "left_anti").select(*docs.columns).unionByName(changed)
            .withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every piece of every document in the training sequences."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality", good_documents),
    ("near_duplicates", distinct_documents),
    ("benchmark", clean_of_benchmark),
    ("personal_data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
