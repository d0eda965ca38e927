"""Winnowed document fingerprints and how alike two fingerprints are."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gantry.tables import read_table

GRAM = 16
WINDOW = 32
_BASE = np.uint64(0x9E3779B97F4A7C15)


def winnow(text: str, gram: int = GRAM, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Select (hashes, positions) of k-grams: the smallest of each window, the rightmost of equal ones.

    Two texts that share ``window + gram - 1`` characters share at least one
    selected hash there.  A text shorter than ``gram`` has one hash, of all its
    characters; an empty text has none.
    """
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    if not len(codes):
        return np.zeros(0, np.uint32), np.zeros(0, np.uint32)
    gram = min(gram, len(codes))
    # Each pass doubles the length that a hash covers; the last one tops it up to a whole gram.
    codes = codes * _BASE
    hashes, covers = codes ^ (codes >> np.uint64(29)), 1
    while covers < gram:
        step = min(covers, gram - covers)
        hashes = (hashes[:-step] * _BASE) ^ (hashes[step:] >> np.uint64(31)) + hashes[step:]
        covers += step
    # The smallest hash comes first, and of equal hashes the one furthest right.
    last = np.uint64(0xFFFFFFFF)
    keys = (hashes & ~last) | (last - np.arange(len(hashes), dtype=np.uint64))
    window, covers = min(window, len(keys)), 1
    while covers < window:
        step = min(covers, window - covers)
        keys = np.minimum(keys[:-step], keys[step:])
        covers += step
    keys = keys[np.append(True, keys[1:] != keys[:-1])]
    return (keys >> np.uint64(32)).astype(np.uint32), (last - (keys & last)).astype(np.uint32)


_ENTRY = np.dtype([("hash", ">u4"), ("gap", "u1")])


def to_text(hashes: np.ndarray, positions: np.ndarray) -> str:
    """Write a fingerprint as ten hexadecimal digits an entry: the hash, then the distance from the entry before."""
    entries = np.zeros(len(hashes), _ENTRY)
    entries["hash"], entries["gap"] = hashes, np.diff(positions.astype(np.int64), prepend=0)
    return entries.tobytes().hex()


def from_text(fingerprint: str) -> tuple[np.ndarray, np.ndarray]:
    """Read back what :func:`to_text` wrote."""
    entries = np.frombuffer(bytes.fromhex(fingerprint), _ENTRY)
    return entries["hash"].astype(np.uint32), np.cumsum(entries["gap"], dtype=np.uint32)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of hashes that two fingerprints have in common: twice the common ones over all; 1 if both are empty."""
    a, b = np.unique(a), np.unique(b)
    if not len(a) + len(b):
        return 1.0
    return 2 * len(np.intersect1d(a, b, assume_unique=True)) / (len(a) + len(b))


def spliced(text: str, other: str) -> str:
    """``text`` with its last half replaced by as many first characters of ``other`` (or all it has)."""
    half = len(text) // 2
    return text[: len(text) - half] + other[:half]


def _bounds_below(value: Column, bounds: list[int]) -> Column:
    """How many of the ascending ``bounds`` are at most ``value``, by binary search."""
    if not bounds:
        return F.lit(0)
    steps = [1 << k for k in reversed(range(len(bounds).bit_length()))]
    table = F.array(*map(F.lit, bounds))

    def move(at: Column, step: Column) -> Column:
        fits = (at + step <= len(bounds)) & (F.get(table, F.least(at + step, F.lit(len(bounds))) - 1) <= value)
        return F.when(fits, at + step).otherwise(at)

    return F.aggregate(F.array(*map(F.lit, steps)), F.lit(0), move)


_RESULT = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double"
)


def _compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fingerprint documents that arrive in order; rows with ``turn`` 1 only show what follows the last one."""
    rows: list[tuple] = []
    before: tuple | None = None

    def compare(one: tuple, text: str, marks: np.ndarray) -> None:
        doc_id, own, (hashes, positions) = one
        changed = spliced(own, text)
        edited = winnow(changed)
        rows.append((
            doc_id, len(own), hashlib.sha256(changed.encode("utf-8", "surrogatepass")).hexdigest(),
            to_text(hashes, positions), to_text(*edited), likeness(hashes, edited[0]), likeness(hashes, marks),
        ))

    def flush() -> pa.RecordBatch:
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
        names = [part.split()[0] for part in _RESULT.split(", ")]
        out = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=names)
        rows.clear()
        return out

    ended = False
    for batch in batches:
        for doc_id, text, turn in zip(*(batch.column(k) for k in range(3))):
            if ended:
                continue
            text = text.as_py() or ""
            found = winnow(text)
            if before is not None:
                compare(before, text, found[0])
            before = (doc_id.as_py(), text, found)
            ended = turn.as_py() == 1
            if len(rows) >= 1000:
                yield flush()
    if before is not None and not ended:  # a lone partition whose following document is not known
        compare(before, before[1], before[2][0])
    if rows:
        yield flush()


def compare_with_next(docs: DataFrame, partitions: int) -> DataFrame:
    """Fingerprint each document, its half-edited text, and compare both and the next document's.

    The next document is the one with the next larger ``doc_id`` (equal ids:
    by text); the last one is followed by the first, so a lone document by
    itself.  Documents are dealt into ``partitions`` ranges of ``doc_id``.  The
    first document of each range is also sent to the range before it, so each
    text is shuffled about once.  A null id counts as the smallest, a null text
    as empty.  Other columns are ignored.
    """
    rows = docs.select(F.coalesce("doc_id", F.lit(-(2**63))).alias("key"), "doc_id", "text")
    shares = [k / partitions for k in range(1, partitions)] or [0.5]
    low, cuts = rows.agg(F.min("key"), F.percentile_approx("key", shares, 10_000)).first()
    bounds = sorted(set(cuts or []) - {low})[: partitions - 1]
    dealt = rows.withColumn("range", _bounds_below(F.col("key"), bounds)).withColumn("turn", F.lit(0))
    heads = dealt.where(F.col("key").isin(bounds + [low])).withColumn("turn", F.lit(1)).withColumn(
        "range", F.when(F.col("key") == F.lit(low), len(bounds)).otherwise(F.col("range") - 1)
    )
    ordered = (
        dealt.unionByName(heads)
        .repartitionById(len(bounds) + 1, F.col("range").cast("int"))
        .sortWithinPartitions("turn", "key", F.coalesce("text", F.lit("")))
    )
    return ordered.select("doc_id", "text", "turn").mapInArrow(_compare_neighbours, _RESULT)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, compared with an edited text and with the next document."""
    docs = read_table(spark, folder, "documents")
    return compare_with_next(docs, int(spark.conf.get("spark.sql.shuffle.partitions")))
