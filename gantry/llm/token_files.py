"""Token ids of documents in ORC files that can be read by stripe and searched by document id."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gantry.llm.tokens import encoder, tokenizer_file
from gantry.session import work_dir
from gantry.tables import read_table

END = 2
#: Integer run-length encoding comes with the format; indexes and Bloom filters let readers skip stripes.
FORMAT = {
    "orc.stripe.size": str(64 << 20),
    "orc.row.index.stride": "1000",
    "orc.create.index": "true",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
}


def write_token_files(docs: DataFrame, path: str, tokenizer: str, partitions: int, end: int = END) -> None:
    """Encode ``docs`` in ascending ``doc_id`` order into one ORC file per range of ids under ``path``.

    Each row holds ``doc_id``, ``file`` (the file's place in the order),
    ``place`` (ids of earlier documents in that file) and ``ids``, which close
    with ``end``.  Null texts are empty.  Null ids come first; equal ids are
    ordered by text.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, file, place = encoder(tokenizer), TaskContext.get().partitionId(), 0
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                ids = [np.append(x, np.uint32(end)) for x in known.encode(part.column(1))]
                sizes = np.array([len(x) for x in ids])
                ends = np.concatenate([[0], np.cumsum(sizes)])
                lists = pa.ListArray.from_arrays(
                    pa.array(ends, pa.int32()), pa.array(np.concatenate(ids).astype(np.int32))
                )
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(np.full(len(ids), file, np.int32)), pa.array(place + ends[:-1]), lists],
                    names=["doc_id", "file", "place", "ids"],
                )
                place += int(ends[-1])

    ordered = (
        docs.select(F.col("doc_id").cast("long"), "text")
        .repartitionByRange(partitions, "doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    rows = ordered.mapInArrow(encode, "doc_id long, file int, place long, ids array<int>")
    rows.write.options(**FORMAT).orc(path)


def read_token_files(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """Read token files by stripe; ``doc_ids`` are looked up through statistics and Bloom filters."""
    rows = spark.read.schema("doc_id long, file int, place long, ids array<int>").orc(path)
    return rows if doc_ids is None else rows.where(F.col("doc_id").isin(doc_ids))


def token_index(rows: DataFrame) -> DataFrame:
    """Where each document starts in the whole id sequence, its length, and a checksum of its ids as stored."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(3)
            flat, at = ids.values.to_numpy(zero_copy_only=False).astype("<u4"), ids.offsets.to_numpy()
            sums = [zlib.crc32(flat[a:b]) for a, b in zip(at[:-1], at[1:])]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(np.diff(at).astype(np.int64)), pa.array(sums, pa.int64())],
                names=["doc_id", "file", "place", "n_tokens", "ids_crc32"],
            )

    read = rows.mapInArrow(digest, "doc_id long, file int, place long, n_tokens long, ids_crc32 long")
    totals = rows.groupBy("file").agg(F.max(F.col("place") + F.size("ids")).alias("total"))
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("file", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base"))
    return read.join(bases, "file").select(
        "doc_id", (F.col("base") + F.col("place")).alias("start"), "n_tokens", "ids_crc32"
    )


def stored_token_ids(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Write the ids of all documents to token files and describe each document as read back from them."""
    path = work_dir(spark, "token-files")
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    tokenizer = tokenizer_file("word_bpe_49k.json", tokenizers)
    write_token_files(read_table(spark, folder, "documents"), path, tokenizer, partitions)
    return token_index(read_token_files(spark, path))
