"""Linking documents whose word shingle sets are nearly equal.

Two sets link if their Jaccard similarity reaches a percentage.  The search has
three steps, none of which loses a link:

1. *Meeting.*  Hashes are split into more ranges than two linked sets can differ
   in elements, so some range holds the same elements in both.  Every document
   is sent, by a digest of each range, to the first document with that digest.
2. *Index.*  Documents that met form a neighbourhood.  There each set is a point:
   how many of its hashes fall into each of ``DIMENSIONS`` groups.  An R-tree over the
   points bounds the overlap of a set with all sets below a node by the sum of
   coordinate minima, and skips the nodes that can't reach the needed overlap.
3. *Verifying.*  Surviving pairs are compared hash by hash, unless the documents
   are already connected.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gantry.llm.graph import components
from gantry.llm.store import saved
from gantry.llm.words import mix, shingle_sets
from gantry.tables import read_table

DIMENSIONS = 32
LEAF = 16
#: Digests in one part of the meeting step, and hashes in one part of a neighbourhood.
PART_DIGESTS = 2_000_000
PART_HASHES = 8_000_000


def needed_overlap(a, b, percent: int):
    """The fewest common elements of linked sets with ``a`` and ``b`` elements."""
    return -(-percent * (a + b) // (100 + percent))


@cache
def _size_classes(percent: int) -> np.ndarray:
    """Where classes of set sizes start; linked sets are of the same class or of neighbouring ones."""
    starts = [1]
    while starts[-1] < 1 << 40:
        starts.append(starts[-1] * 100 // percent + 1)
    return np.array(starts)


@cache
def _ranges(size_class: int, percent: int) -> np.ndarray:
    """Upper bounds of the hash ranges for pairs whose smaller set is of this class.

    There is at least one range more than such sets differ in elements, and some
    to spare, so that not all unchanged ranges are empty.
    """
    smaller = int(_size_classes(percent)[size_class + 1]) - 1
    differ = (100 - percent) * (smaller + smaller * 100 // percent) // (100 + percent)
    n = differ + 1 + -(-60 // (differ + 1))
    return np.array([(k << 64) // n for k in range(1, n)], np.uint64)


def range_digests(hashes: np.ndarray, percent: int) -> np.ndarray:
    """Digests of the non-empty hash ranges of a set, for partners of its own size class and for smaller ones."""
    own = int(np.searchsorted(_size_classes(percent), len(hashes), "right")) - 1
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(mix(hashes), out=sums[1:])
    found = []
    for size_class in {own, max(own - 1, 0)}:
        ends = np.searchsorted(hashes, _ranges(size_class, percent))
        at = np.concatenate([[0], ends, [len(hashes)]])
        content, filled = np.diff(sums[at]), np.flatnonzero(np.diff(at))
        found.append(mix(content[filled] + (filled.astype(np.uint64) << np.uint64(8)) + np.uint64(size_class)))
    return np.concatenate(found)


def set_key(hashes: np.ndarray) -> int | None:
    """A key that equal sets share; empty sets have none."""
    return int.from_bytes(blake2b(hashes.tobytes(), digest_size=8).digest(), "little", signed=True) if len(hashes) else None


def profiles(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id``, ``place`` (a hash of id and text), the ``key`` of the shingle set, and its size ``n_shingles``."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(set_key(s), len(s)) for s in shingle_sets(batch.column(2), words)]
            keys, sizes = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(keys, pa.int64()), pa.array(sizes, pa.int64())],
                names=["doc_id", "place", "key", "n_shingles"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", place(), "text")
    return rows.mapInArrow(profile, f"doc_id {kind}, place long, key long, n_shingles long")


def place() -> Column:
    """Finds a document again: a hash of its id and text."""
    return F.xxhash64("doc_id", "text").alias("place")


def meetings(docs: DataFrame, words: int, percent: int, parts: int) -> DataFrame:
    """Pairs of keys (``first``, ``key``): each set with the first set that shares a range digest with it.

    Digests travel packed, one row for each part and batch of documents, and a
    part goes through them in document order.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = TaskContext.get().partitionId() << 32
        for batch in batches:
            digests, keys = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
            for hashes in shingle_sets(batch.column(0), words):
                if len(hashes):
                    digests.append(range_digests(hashes, percent))
                    keys.append(np.full(len(digests[-1]), set_key(hashes), np.int64))
            digests, keys = np.concatenate(digests), np.concatenate(keys)
            part = (digests >> np.uint64(32)) % np.uint64(parts)
            order = np.argsort(part, kind="stable")
            ends = np.searchsorted(part[order], np.arange(parts + 1))
            digests, keys = digests[order].astype(np.uint32), keys[order]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(parts), pa.int32()), pa.array(np.full(parts, turn)),
                 pa.array([digests[a:b].tobytes() for a, b in zip(ends, ends[1:])], pa.binary()),
                 pa.array([keys[a:b].tobytes() for a, b in zip(ends, ends[1:])], pa.binary())],
                names=["part", "turn", "digests", "keys"],
            )
            turn += 1

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = (np.zeros(0, np.uint32), np.zeros(0, np.int64))
        waiting, size = [known], 0

        def join() -> pa.RecordBatch:
            nonlocal known
            digests, keys = (np.concatenate(c) for c in zip(*waiting))
            order = np.argsort(digests, kind="stable")
            digests, keys = digests[order], keys[order]
            new = np.append(True, digests[1:] != digests[:-1])[: len(digests)]
            first = keys[new][np.cumsum(new) - 1]
            known = digests[new], keys[new]
            pairs = pd.DataFrame({"first": first, "key": keys})[first != keys].drop_duplicates()
            return pa.RecordBatch.from_pandas(pairs, preserve_index=False)

        for batch in batches:
            for digests, keys in zip(batch.column(0), batch.column(1)):
                waiting.append((np.frombuffer(digests.as_py(), np.uint32), np.frombuffer(keys.as_py(), np.int64)))
                size += len(waiting[-1][0])
                if size >= PART_DIGESTS:
                    yield join()
                    waiting, size = [known], 0
        yield join()

    sent = docs.select("text").mapInArrow(digest, "part int, turn long, digests binary, keys binary")
    dealt = sent.repartitionById(parts, "part").sortWithinPartitions("turn")
    return dealt.select("digests", "keys").mapInArrow(meet, "first long, key long").distinct()


class CountTree:
    """An R-tree of two levels over group counts: leaves of ``LEAF`` points under their coordinate maxima."""

    def __init__(self, counts: np.ndarray, sizes: np.ndarray):
        self.order = np.lexsort((*counts.T[:3], sizes))
        self.counts, self.sizes = counts, sizes
        self.starts = np.arange(0, len(sizes), LEAF)
        self.most = np.maximum.reduceat(counts[self.order], self.starts)
        self.smallest = sizes[self.order][self.starts]

    def search(self, counts: np.ndarray, size: int, percent: int) -> np.ndarray:
        """The points whose overlap with a set, by its counts, may be enough for a link."""
        least = np.maximum(self.smallest, -(-size * percent // 100))
        bound = np.minimum(self.most, counts).sum(axis=1)
        leaves = self.starts[(bound >= needed_overlap(size, least, percent)) & (self.smallest * percent <= size * 100)]
        points = (leaves[:, None] + np.arange(LEAF)).ravel()
        points = self.order[points[points < len(self.order)]]
        bound = np.minimum(self.counts[points], counts).sum(axis=1)
        return points[bound >= needed_overlap(size, self.sizes[points], percent)]


def link(sets: list[np.ndarray], percent: int) -> tuple[list[tuple[int, int]], np.ndarray]:
    """Links that connect ``sets`` as all their links do, and a label for each set's connected group."""
    sizes = np.array([len(s) for s in sets])
    groups = [np.bincount((s >> np.uint64(32)) % np.uint64(DIMENSIONS), minlength=DIMENSIONS) for s in sets]
    counts, label, links = np.array(groups), np.arange(len(sets)), []
    tree = CountTree(counts, sizes)
    for a in range(len(sets)):
        near = tree.search(counts[a], int(sizes[a]), percent)
        near = near[near > a]
        while len(near := near[label[near] != label[a]]):
            b, near = int(near[0]), near[1:]
            common = len(np.intersect1d(sets[a], sets[b], assume_unique=True))
            if common >= needed_overlap(sizes[a], sizes[b], percent):
                links.append((a, b))
                label[label == label[b]] = label[a]
    return links, label


def _batch(rows: list[tuple], fields: dict[str, pa.DataType]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, fields.values())], names=list(fields))


def neighbourhood_links(docs: DataFrame, members: DataFrame, words: int, percent: int) -> DataFrame:
    """Links within each part of each neighbourhood: ``a``, ``b``, and ``first``, ``part`` where they were found.

    ``members`` has ``first``, ``part`` and the ``place`` of a document with the
    set.  A row with equal ``a`` and ``b`` names a set that isn't connected with
    the neighbourhood's first set within this part.
    """
    sets_of = {"first": pa.int64(), "part": pa.int32(), "key": pa.int64(), "hashes": pa.binary()}
    links_of = {"a": pa.int64(), "b": pa.int64(), "first": pa.int64(), "part": pa.int32()}

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for hashes, homes in zip(shingle_sets(batch.column(0), words), batch.column(1)):
                key, raw = set_key(hashes), hashes.tobytes()
                rows += [(home["first"], home["part"], key, raw) for home in homes.as_py()]
                if len(rows) >= 1000:
                    yield _batch(rows, sets_of)
                    rows = []
            yield _batch(rows, sets_of)

    def connect(home: tuple[int, int], sets: dict[int, bytes]) -> list[tuple]:
        keys = list(sets)
        links, label = link([np.frombuffer(raw, np.uint64) for raw in sets.values()], percent)
        joined = label[keys.index(home[0])]
        return [(keys[a], keys[b], *home) for a, b in links] + [(k, k, *home) for k, own in zip(keys, label) if own != joined]

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, sets = None, {}
        for batch in batches:
            rows = []
            for first, part, key, raw in zip(*(column.to_pylist() for column in batch.columns)):
                if (first, part) != at:
                    if sets:
                        rows += connect(at, sets)
                    at, sets = (first, part), {}
                sets[key] = raw
            yield _batch(rows, links_of)
        if sets:
            yield _batch(connect(at, sets), links_of)

    homes = members.groupBy("place").agg(F.collect_set(F.struct("first", "part")).alias("homes"))
    # The homes grow with the documents, so they are never broadcast, however few there are.
    texts = docs.select("text", place()).join(homes.hint("merge"), "place").select("text", "homes")
    sets = texts.mapInArrow(shingle, "first long, part int, key long, hashes binary")
    near = sets.repartition("first", "part").sortWithinPartitions("first", "part")
    return near.mapInArrow(join, "a long, b long, first long, part int")


def _parted(members: DataFrame, hashes: int) -> DataFrame:
    """Split neighbourhoods of more than ``hashes`` hashes into ``parts``; the first set is in each of them."""
    sizes = members.groupBy("first").agg(F.ceil(F.sum("n_shingles") / hashes).cast("int").alias("parts"))
    own = F.array(F.pmod(F.xxhash64("key"), F.col("parts")).cast("int"))
    everywhere = F.sequence(F.lit(0), F.col("parts") - 1)
    part = F.explode(F.when(F.col("key") == F.col("first"), everywhere).otherwise(own)).alias("part")
    return members.join(sizes, "first").select("first", "key", "place", "n_shingles", "parts", part)


def set_links(docs: DataFrame, found: DataFrame, words: int, percent: int, part_hashes: int = PART_HASHES) -> DataFrame:
    """Links (``a``, ``b``) between keys of shingle sets that connect the sets as all their links do.

    ``found`` are the saved profiles of ``docs``.  Neighbourhoods are joined in
    parts of bounded size.  Sets that a part doesn't connect with the first set
    are then compared with all other parts, so no link across parts is lost.
    """
    total = found.agg(F.sum("n_shingles")).first()[0] or 0
    pairs = saved(meetings(docs, words, percent, max(1, total // (2 * PART_DIGESTS))), "meetings")
    everyone = pairs.union(pairs.select("first", "first").distinct())
    sets = found.where("key is not null").groupBy("key").agg(F.min("place").alias("place"), F.first("n_shingles").alias("n_shingles"))
    members = saved(_parted(everyone.join(sets, "key"), part_hashes), "neighbourhoods")
    links = saved(neighbourhood_links(docs, members, words, percent), "links")
    split = members.where("parts > 1")
    if not split.isEmpty():
        apart = links.where("a = b").select("first", F.col("a").alias("key")).distinct()
        alone = split.join(apart, ["first", "key"]).dropDuplicates(["first", "key"])
        # All parts meet all sets that stand apart, these in blocks of bounded size as well.
        blocks = alone.groupBy("first").agg(F.ceil(F.sum("n_shingles") / part_hashes).cast("int").alias("blocks"))
        block = F.pmod(F.xxhash64("key", F.lit(1)), F.col("blocks")).cast("int")
        guests = alone.join(blocks, "first").select(
            "first", "place", block.alias("block"), "blocks", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")
        )
        hosts = split.join(blocks, "first").select(
            "first", "place", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), "blocks", "part"
        )
        again = guests.union(hosts).select("first", "place", (F.col("part") * F.col("blocks") + F.col("block")).alias("part"))
        links = links.union(saved(neighbourhood_links(docs, again, words, percent), "links"))
    return links.where("a != b").select("a", "b")


def linked_groups(docs: DataFrame, words: int, percent: int, part_hashes: int = PART_HASHES) -> DataFrame:
    """Each row's ``doc_id``, ``place`` and ``n_shingles``, and the ``group`` of documents that links connect.

    Documents link if ``100 * common >= percent * all`` of their distinct runs of
    ``words`` words; a shorter text is one run.  Those without words, null texts
    among them, link with nothing and have no group.
    """
    found = saved(profiles(docs, words), "profiles")
    groups = components(set_links(docs, found, words, percent, part_hashes)).withColumnRenamed("node", "key")
    return found.join(groups, "key", "left").select(
        "doc_id", "place", "n_shingles", F.coalesce("component", "key").alias("group")
    )


def one_of_each_group(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near duplicates: that with the smallest id (null first).

    All documents without words stay.  Rows that repeat both id and text count once.
    """
    groups = linked_groups(docs, words, percent)
    alone = groups.where("group is null").select("place")
    kept = groups.where("group is not null").groupBy("group").agg(F.min(F.struct("doc_id", "place")).alias("kept"))
    rows = docs.select(F.struct("*").alias("row"), place())
    stays = alone.union(kept.select("kept.place")).distinct()
    return rows.join(stays, "place", "left_semi").dropDuplicates(["place"]).select("row.*")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of shingles and the smallest id among the documents that links connect it with."""
    groups = saved(linked_groups(read_table(spark, folder, "documents"), 4, 85), "groups")
    smallest = groups.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return groups.join(smallest, "group", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )
