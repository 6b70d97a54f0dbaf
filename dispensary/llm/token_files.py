"""Token ids of a corpus in Parquet files, made for reading parts of them.

Each row holds one document's ids as a list column. Ids are dictionary-encoded, document ids and
counts delta-encoded; row groups and pages are small and carry indexes, and files follow document
order. Reading counts touches no ids, and reading a few documents touches only their pages.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import new_run_id, shared_dir
from .encoding import definition, encoded

TOKENS = "doc_id long, part int, before long, n_tokens long, tokens array<int>"

#: Parquet settings of the token files.
LAYOUT = {
    "compression": "zstd",
    "parquet.writer.version": "v2",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size": str(64 << 10),
    "parquet.page.row.count.limit": "1000",
    "parquet.enable.dictionary": "true",
    "parquet.enable.dictionary#doc_id": "false",
    "parquet.enable.dictionary#before": "false",
    "parquet.enable.dictionary#n_tokens": "false",
}

#: Texts turned into one Arrow batch of ids.
_ROWS = 256


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end: int) -> None:
    """Encode docs (doc_id, text) into token files in the new folder path, in ascending doc_id order.

    tokenizer is the JSON text of its definition; end is the id that closes each document. Null
    texts are empty; a null doc_id comes first, and rows that repeat one stand side by side.
    """

    def encode(batches):
        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            for at in range(0, len(batch), _ROWS):
                rows = batch.slice(at, _ROWS)
                ids = list(encoded(rows, tokenizer, end))
                sizes = np.array([len(x) // 4 for x in ids], np.int64)
                ends = np.cumsum(sizes)
                lists = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], ends)).astype(np.int32)),
                                                 pa.array(np.frombuffer(b"".join(ids), np.int32)))
                yield pa.record_batch([rows.column("doc_id"), pa.array(np.full(len(ids), part, np.int32)),
                                       pa.array(before + ends - sizes), pa.array(sizes), lists],
                                      names=["doc_id", "part", "before", "n_tokens", "tokens"])
                before += int(ends[-1])

    (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(encode, TOKENS)
     .write.options(**LAYOUT).parquet(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The documents of token files: doc_id, start (ids of all documents before it), n_tokens, tokens.

    The starts come from one count per file, which is all that is broadcast.
    """
    files = spark.read.schema(TOKENS).parquet(path)
    parts = files.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("base"))
    return (files.join(F.broadcast(parts), "part")
            .select("doc_id", (F.col("base") + F.col("before")).alias("start"), "n_tokens", "tokens"))


def checksums(tokens: DataFrame) -> DataFrame:
    """doc_id, start, n_tokens and ids_crc32, the CRC-32 of each list as little-endian unsigned 32-bit ids."""

    def digest(batches):
        for batch in batches:
            lists = batch.column("tokens")
            ids, at = memoryview(np.asarray(lists.values, "<u4")).cast("B"), lists.offsets.to_numpy()
            crcs = [zlib.crc32(ids[4 * lo : 4 * hi]) for lo, hi in zip(at[:-1], at[1:])]
            yield pa.record_batch([*(batch.column(c) for c in ("doc_id", "start", "n_tokens")), pa.array(crcs, pa.int64())],
                                  names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return tokens.mapInArrow(digest, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_token_files(spark: SparkSession, location: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the token files of documents, read them back and return each document's place and checksum."""
    path = f"{shared_dir(spark)}/corpus/tokens-{new_run_id()}"
    write_tokens(spark.read.parquet(f"{location}/documents.parquet"), path, definition("word_bpe_49k.json", tokenizer_dir), end=2)
    return checksums(read_tokens(spark, path))
