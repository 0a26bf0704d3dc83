"""Store the token ids of a corpus in fixed-width packed blocks and read them back.

A token folder holds two Parquet tables.  ``blocks``: runs of whole documents
in ascending id order; ``packed`` holds their ids, each in the fewest bits that
the vocabulary needs, least significant bit first, next to the documents' ids
and lengths.  ``index``: how many ids come before each block.  A block, or a
document within one, is unpacked with numpy without reading what precedes it,
and Parquet's statistics lead from a document id to its block.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwise.llm.text_batches import text_slices
from cardwise.llm.tokenizing import encoder

#: Ids after which a block is closed; a longer document is a block of its own.
BLOCK_IDS = 1 << 16

#: Bytes of text that are encoded at once; one longer text is encoded alone.
ENCODED_BYTES = 4_000_000

BLOCKS = ("file int, block int, first_doc long, last_doc long, bits int, n_ids long, "
          "doc_ids array<long>, lengths array<long>, packed binary")


def pack_ids(ids: np.ndarray, bits: int) -> bytes:
    """``ids`` one after another in ``bits`` bits each, least significant bit first."""
    if len(ids) and int(ids.max()) >> bits:
        raise ValueError(f"an id needs more than {bits} bits")
    if bits in (8, 16, 32):
        return ids.astype(f"<u{bits // 8}").tobytes()
    planes = (ids[:, None] >> np.arange(bits, dtype=ids.dtype)) & ids.dtype.type(1)
    return np.packbits(planes.astype(np.uint8), bitorder="little").tobytes()


def unpack_ids(packed: bytes, bits: int, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` of a packed run, without unpacking the others."""
    if bits in (8, 16, 32):
        return np.frombuffer(packed, f"<u{bits // 8}", stop - start, start * bits // 8).astype("<u4")
    first = start * bits // 8
    raw = np.frombuffer(packed, np.uint8, (stop * bits + 7) // 8 - first, first)
    planes = np.unpackbits(raw, bitorder="little")[start * bits - first * 8:][: (stop - start) * bits]
    return planes.reshape(-1, bits).astype("<u4") @ (np.uint32(1) << np.arange(bits, dtype=np.uint32))


def encoded_texts(column: pa.Array, tokenizer: str, spaced: bool, end_id: int) -> Iterator[tuple[int, bytes]]:
    """Row and ids (little-endian, 32 bits) of each text with the end id appended; NULL is empty."""
    encode, end = encoder(tokenizer, spaced), np.array([end_id], "<u4").tobytes()
    for row, data, bounds in text_slices(column, ENCODED_BYTES):
        raw = data.tobytes()
        texts = [raw[a:b].decode("utf-8", "replace") for a, b in zip(bounds[:-1], bounds[1:])]
        for i, ids in enumerate(encode(texts)):
            yield row + i, ids + end


def write_token_files(docs: DataFrame, path: str, tokenizer: str, vocabulary: int, id_column: str = "doc_id",
                      text_column: str = "text", end_id: int = 0, spaced: bool = True) -> None:
    """Encode every text, append ``end_id`` and write the token folder ``path``.

    ``id_column`` is an integer column without NULLs; documents with the same
    id stay neighbours in any order.  NULL and empty texts are the end id
    alone.  An empty table gives a folder without blocks.  Ids are stored in
    ``ceil(log2(vocabulary))`` bits.
    """
    bits = max(1, (vocabulary - 1).bit_length())

    def block(number: int, run: list[tuple[int, bytes]]) -> pa.RecordBatch:
        ids = np.frombuffer(b"".join(x for _, x in run), "<u4")
        row = {"file": TaskContext.get().partitionId(), "block": number, "first_doc": run[0][0], "last_doc": run[-1][0],
               "bits": bits, "n_ids": len(ids), "doc_ids": [d for d, _ in run], "lengths": [len(x) // 4 for _, x in run],
               "packed": pack_ids(ids, bits)}
        types = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row.values(), types)], list(row))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, run, size = 0, [], 0
        for batch in batches:
            keys = batch.column(0).to_pylist()
            for row, ids in encoded_texts(batch.column(1), tokenizer, spaced, end_id):
                run.append((keys[row], ids))
                size += len(ids) // 4
                if size >= BLOCK_IDS:
                    yield block(number, run)
                    number, run, size = number + 1, [], 0
        if run:
            yield block(number, run)

    spark = docs.sparkSession
    ordered = (docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
               .repartitionByRange("id").sortWithinPartitions("id"))
    ordered.mapInArrow(encode, BLOCKS).write.parquet(f"{path}/blocks")

    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    files = blocks.groupBy("file").agg(F.sum("n_ids").alias("ids"), F.min("first_doc").alias("first_doc"))
    earlier = Window.orderBy("first_doc", "file").rowsBetween(Window.unboundedPreceding, -1)  # one row a file
    files = files.select("file", F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("before"))
    in_file = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    (blocks.select("file", "block", F.coalesce(F.sum("n_ids").over(in_file), F.lit(0)).alias("inside"))
     .join(files, "file").select("file", "block", (F.col("before") + F.col("inside")).alias("start"))
     .write.parquet(f"{path}/index"))


def read_token_files(spark: SparkSession, path: str, first_doc: int | None = None, last_doc: int | None = None) -> DataFrame:
    """Documents of a token folder: ``doc_id``, ``start`` (ids before it in the folder) and ``ids``.

    ``ids`` are little-endian unsigned 32-bit integers, for
    ``numpy.frombuffer(ids, "<u4")``.  With a range of document ids only the
    blocks that hold it are read.
    """
    low, high = first_doc, last_doc

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ends = np.cumsum(row["lengths"])
                wanted = [i for i, d in enumerate(row["doc_ids"]) if (low is None or d >= low) and (high is None or d <= high)]
                if wanted:
                    begins = ends - row["lengths"]
                    base = int(begins[wanted[0]])
                    ids = unpack_ids(row["packed"], row["bits"], base, int(ends[wanted[-1]]))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([row["doc_ids"][i] for i in wanted], pa.int64()), pa.array(begins[wanted] + row["start"], pa.int64()),
                         pa.array([ids[begins[i] - base: ends[i] - base].tobytes() for i in wanted], pa.binary())], ["doc_id", "start", "ids"])

    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    if low is not None:
        blocks = blocks.where(F.col("last_doc") >= low)
    if high is not None:
        blocks = blocks.where(F.col("first_doc") <= high)
    index = spark.read.schema("file int, block int, start long").parquet(f"{path}/index")
    return (blocks.select("file", "block", "bits", "doc_ids", "lengths", "packed").join(index, ["file", "block"])
            .mapInArrow(decode, "doc_id long, start long, ids binary"))


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
