"""Packing tokenised documents into sequences of fixed length."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gantry.llm.store import saved
from gantry.llm.tokens import encoder, tokenizer_file
from gantry.tables import read_table

END = 2
LENGTH = 1024
PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"


def cut_documents(docs: DataFrame, tokenizer: str, capacity: int = LENGTH, end: int = END) -> DataFrame:
    """The pieces of each document's ids, which close with ``end``.

    Only documents longer than ``capacity`` are cut.  Their pieces are full but
    for the first, which takes what is left.  Null texts are empty.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = encoder(tokenizer)
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch.column(0).to_pylist(), known.encode(batch.column(1))):
                ids = np.append(ids, np.uint32(end)).astype("<u4")
                ends = range(len(ids) % capacity or capacity, len(ids) + 1, capacity)
                start = 0
                for piece, stop in enumerate(ends):
                    rows.append((doc_id, piece, start, stop - start, zlib.crc32(ids[start:stop])))
                    start = stop
            if rows:
                kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), kinds)],
                    names=["doc_id", "piece", "start", "length", "ids_crc32"],
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECE)


def fewest_bins(counts: np.ndarray) -> int:
    """A lower bound for the bins that items need; ``counts[n]`` items have length ``n``, the last is the capacity.

    Dual-feasible functions replace lengths so that no bin can hold more than
    its capacity of replaced lengths; the bound is the best over two families.
    """
    capacity = len(counts) - 1
    length = np.arange(capacity + 1)
    best = -(-int((counts * length).sum()) // capacity)
    for small in range(1, capacity // 2 + 1):  # long items fill a bin, small ones vanish
        changed = np.where(length > capacity - small, capacity, np.where(length < small, 0, length))
        best = max(best, -(-int((counts * changed).sum()) // capacity))
    for k in range(1, 33):  # round lengths to k steps of the capacity
        scaled = length * (k + 1)
        changed = np.where(scaled % capacity == 0, length * k, scaled // capacity * capacity)
        best = max(best, -(-int((counts * changed).sum()) // (capacity * k)))
    return best


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Put each item, longest first, into the fullest bin that holds it: bin and offset of each item, fill of each bin."""
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    waiting: list[list[int]] = [[] for _ in range(capacity + 1)]  # bins by free room
    rooms = 0  # bit r is set if a bin has room r
    fills: list[int] = []
    for item in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[item])
        if fits := rooms >> need:
            room = need + (fits & -fits).bit_length() - 1
            into = waiting[room].pop()
            if not waiting[room]:
                rooms ^= 1 << room
        else:
            room, into = capacity, len(fills)
            fills.append(0)
        bins[item], offsets[item] = into, capacity - room
        fills[into] += need
        if room > need:
            waiting[room - need].append(into)
            rooms |= 1 << (room - need)
    return bins, offsets, np.array(fills, np.int64)


def pack(pieces: DataFrame, capacity: int = LENGTH, group_rows: int = 200_000) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces`` so that few sequences of ``capacity`` hold them all.

    Pieces are dealt evenly into groups of about ``group_rows``, each packed by
    best-fit decreasing; full bins are settled.  A lower bound for all pieces
    together certifies that the bins cannot be fewer.  While there are more, those
    with gaps exchange their pieces across fewer groups and are packed again, until
    a round saves no bin.  Lengths must lie between 1 and ``capacity``; other
    columns are kept, and repeated rows are packed each.
    """
    spark = pieces.sparkSession
    names = pieces.columns
    pool = saved(pieces.select(F.struct("*").alias("row"), F.col("length").alias("need")), "pieces")
    schema = f"row {pool.schema['row'].dataType.simpleString()}, need long, bin long, offset long, fill long"

    def counted(frame: DataFrame) -> np.ndarray:
        counts = np.zeros(capacity + 1, np.int64)
        for need, n in frame.groupBy("need").count().collect():  # one row per length at most
            counts[need] = n
        return counts

    def dealt(frame: DataFrame, groups: int, turn: int) -> DataFrame:
        def pack_group(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
            bins, offsets, fills = best_fit_decreasing(rows["need"].to_numpy(), capacity)
            base = (turn << 48) + (int(key[0]) << 24)
            return rows[["row", "need"]].assign(bin=base + bins, offset=offsets, fill=fills[bins])

        # The position in the stored files deals alike rows apart and stays the same if a task runs again.
        at = F.monotonically_increasing_id()
        spread = frame.select("row", "need", F.pmod(at + F.shiftright(at, 33), F.lit(groups)).alias("group"))
        return saved(spread.groupBy("group").applyInPandas(pack_group, schema), "packed")

    def bins_of(frame: DataFrame) -> int:
        return frame.where("offset = 0").count()

    counts = counted(pool)
    groups = max(1, -(-int(counts.sum()) // group_rows))
    packed = dealt(pool, groups, 0)
    settled, spare = [], packed
    used, bound, turn = bins_of(packed), fewest_bins(counts), 0
    while groups > 1 and used > bound:
        turn += 1
        gaps = spare.where(F.col("fill") < capacity)
        waiting = counted(gaps)
        groups = max(1, min(groups - 1, -(-int(waiting.sum()) // group_rows)))
        again = dealt(gaps.select("row", "need"), groups, turn)
        saving = bins_of(gaps) - bins_of(again)
        if saving <= 0:
            break
        settled.append(spare.where(F.col("fill") == capacity))
        spare, used = again, used - saving
    result = spare
    for part in settled:
        result = result.unionByName(part)
    return result.select(*(F.col("row").getField(c).alias(c) for c in names), F.col("bin").alias("sequence_id"), "offset")


def pack_documents(docs: DataFrame, tokenizers: str | None = None, capacity: int = LENGTH) -> DataFrame:
    """Cut the ids of ``docs`` into pieces and pack them into sequences."""
    return pack(cut_documents(docs, tokenizer_file("byte_bpe_50k.json", tokenizers), capacity), capacity)


def packed_sequences(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """All documents packed into sequences of at most 1,024 tokens."""
    return pack_documents(read_table(spark, folder, "documents"), tokenizers)
