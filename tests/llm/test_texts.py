"""Operators on text: compared with plain versions on small made-up documents."""

import random
import re
import time
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from gantry.llm import fingerprints, mixing, ngram_join, packing, token_files, toxicity
from gantry.llm.graph import components
from gantry.llm.tokens import Encoder, tokenizer_file

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, place int"
WORDS = [f"{a}{b}" for a in ("an", "be", "co", "di", "el", "fo") for b in ("ra", "st", "tu", "ve", "wi", "xo", "")]


def prose(seed: int, n: int) -> str:
    """Invented words, drawn at random."""
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + pick.choice(WORDS) for _ in range(n))


def edited(text: str, seed: int, changes: int) -> str:
    pick, words = random.Random(seed), text.split(" ")
    for _ in range(changes):
        words[pick.randrange(len(words))] = "changed"
    return " ".join(words)


@pytest.fixture(scope="module")
def rows():
    """Copies, near copies of growing distance, a repeated row, nulls, blanks and a very long text."""
    texts = [prose(k, 30 + 10 * k) for k in range(12)]
    texts += [edited(texts[k], 50 + k, c) for k in range(6, 12) for c in (1, 2, 4, 8)] + texts[:3]
    texts += [None, "", " \n\t", "one", "One", "two words", "a  b\n\nc\r\n d.", prose(99, 20_000), "naïve café, 中文。 it's"]
    out = [(k, t, None, (None, "b", "a")[k % 3], None if t is None else len(t), "clash", 7) for k, t in enumerate(texts)]
    return out + [out[0], (None, prose(5, 80), None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text: str | None, words: int) -> frozenset:
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(found[k : k + words]) for k in range(max(1, len(found) - words + 1))) if found else frozenset()


def groups_by_all_pairs(texts: list, words: int, percent: int) -> list[int]:
    sets = [shingles(t, words) for t in texts]
    label = list(range(len(sets)))
    for a, one in enumerate(sets):
        for b in range(a):
            if one and 100 * len(one & sets[b]) >= percent * len(one | sets[b]):
                label = [label[a] if x == label[b] else x for x in label]
    return label


def partition(pairs) -> set[frozenset]:
    """Groups of documents, whatever they are called."""
    found: dict = {}
    for doc, group in pairs:
        found.setdefault(group, set()).add(doc)
    return {frozenset(docs) for docs in found.values()}


@pytest.mark.parametrize("words,percent,part_hashes", [(4, 85, 8_000_000), (5, 80, 8_000_000), (4, 85, 300)])
def test_groups_match_all_pairs(docs, rows, words, percent, part_hashes):
    found = ngram_join.linked_groups(docs, words, percent, part_hashes).collect()
    want = groups_by_all_pairs([r[1] for r in rows], words, percent)
    assert Counter((r.doc_id, r.n_shingles) for r in found) == Counter((r[0], len(shingles(r[1], words))) for r in rows)
    filled = [(r[0], g) for r, g in zip(rows, want) if shingles(r[1], words)]
    assert partition((r.doc_id, r.group) for r in found if r.group is not None) == partition(filled)


def test_one_document_of_each_group_stays(docs, rows, nothing):
    kept = ngram_join.one_of_each_group(docs)
    assert kept.schema == docs.schema
    want = groups_by_all_pairs([r[1] for r in rows], 5, 80)
    filled = {g for r, g in zip(rows, want) if shingles(r[1], 5)}
    assert kept.count() == len(filled) + sum(not shingles(r[1], 5) for r in rows)
    assert ngram_join.one_of_each_group(nothing).count() == 0


def test_count_tree_loses_no_link():
    pick = np.random.default_rng(3)
    base = [np.unique(pick.integers(0, 2**63, 200, dtype=np.uint64)) for _ in range(5)]
    sets = [np.unique(np.append(b[: 200 - 4 * k], pick.integers(0, 2**63, k, dtype=np.uint64))) for b in base for k in range(15)]
    _, label = ngram_join.link(sets, 85)
    want = groups_by_all_pairs([" ".join(map(str, s)) for s in sets], 1, 85)
    assert partition(enumerate(label.tolist())) == partition(enumerate(want))


def test_components_of_paths_and_stars(spark):
    edges = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 140)] + [(7, 7), (200, 201), (201, 200)]
    found = components(spark.createDataFrame(edges, "a long, b long")).collect()
    want = {frozenset(range(41)), frozenset(range(100, 140)), frozenset({200, 201})}
    assert partition((r.node, r.component) for r in found) == want
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_winnowing_selects_rightmost_minima_and_keeps_the_guarantee():
    one = prose(1, 60)
    hashes, positions = fingerprints.winnow(one, 8, 12)
    own = {p: h for p in range(len(one) - 7) for h in fingerprints.winnow(one[p : p + 8], 8, 12)[0].tolist()}
    want = {max(range(at, at + 12), key=lambda p: (-own[p], p)) for at in range(len(own) - 11)}
    assert positions.tolist() == sorted(want)
    assert hashes.tolist() == [own[p] for p in positions.tolist()]
    shared = one[100:119]
    assert set(fingerprints.winnow("x" * 31 + shared + "yz" * 9, 8, 12)[0].tolist()) & set(hashes.tolist())
    again = fingerprints.from_text(fingerprints.to_text(hashes, positions))
    assert [a.tolist() for a in again] == [hashes.tolist(), positions.tolist()]


def test_documents_are_compared_with_the_next(docs, rows, nothing):
    found = fingerprints.compare_with_next(docs, 5).collect()
    order = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))
    want = Counter()
    for one, following in zip(order, order[1:] + order[:1]):
        text = fingerprints.spliced(one[1] or "", following[1] or "")
        marks = [fingerprints.winnow(t or "")[0] for t in (one[1], text, following[1])]
        want[one[0], len(one[1] or ""), len(text) and fingerprints.to_text(*fingerprints.winnow(text)),
             fingerprints.likeness(marks[0], marks[1]), fingerprints.likeness(marks[0], marks[2])] += 1
    assert Counter((r.doc_id, r.n_chars, r.edited_fingerprint or 0, r.near_edited, r.near_next) for r in found) == want
    assert fingerprints.compare_with_next(nothing, 5).count() == 0
    alone = fingerprints.compare_with_next(docs.where("doc_id = 3"), 5).first()
    assert alone.near_next == 1


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_those_of_whole_texts(rows, name):
    texts = [r[1] for r in rows] + ["\xa0  foo", " ", "x.,y ., é. ö,", "she’s a\x1c b \x85 c", "<|endoftext|> x", "😀 a 😀  b"]
    encoder = Encoder(tokenizer_file(name), words=3000)
    whole = Tokenizer.from_file(tokenizer_file(name))
    whole.encode_special_tokens = True
    want = [whole.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert [ids.tolist() for ids in encoder.encode(pa.array(texts))] == want
    assert [ids.tolist() for ids in encoder.encode(pa.array(texts)[3:9])] == want[3:9]


def test_token_files_round_trip(spark, docs, rows, nothing, tmp_path):
    path, tokenizer = str(tmp_path / "ids"), tokenizer_file("word_bpe_49k.json")
    token_files.write_token_files(docs, path, tokenizer, 4)
    whole, start, want = Tokenizer.from_file(tokenizer), 0, Counter()
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        ids = whole.encode(row[1] or "", add_special_tokens=False).ids + [2]
        want[row[0], start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())] += 1
        start += len(ids)
    stored = token_files.read_token_files(spark, path)
    assert Counter(map(tuple, token_files.token_index(stored).collect())) == want
    assert token_files.read_token_files(spark, path, [4]).count() == 1
    token_files.write_token_files(nothing, f"{path}-empty", tokenizer, 4)
    assert token_files.token_index(token_files.read_token_files(spark, f"{path}-empty")).count() == 0


def test_packing_is_gapless_and_near_the_bound(docs, nothing):
    tokenizer = tokenizer_file("byte_bpe_50k.json")
    pieces = packing.cut_documents(docs, tokenizer, 256)
    packed = packing.pack(pieces, 256, group_rows=40).toPandas()
    for _, sequence in packed.sort_values("offset").groupby("sequence_id"):
        ends = np.cumsum(sequence["length"])
        assert sequence["offset"].tolist() == [0, *ends[:-1]] and ends.iloc[-1] <= 256
    bound = packing.fewest_bins(np.bincount(packed["length"], minlength=257))
    assert packed["length"].sum() == pieces.agg({"length": "sum"}).first()[0]
    assert bound <= packed["sequence_id"].nunique() <= bound + 2
    assert packing.pack(packing.cut_documents(nothing, tokenizer), 1024).count() == 0


def test_bound_never_exceeds_a_packing():
    pick = np.random.default_rng(5)
    for _ in range(200):
        lengths = pick.integers(1, 61, 25)
        bins, offsets, fills = packing.best_fit_decreasing(lengths, 60)
        assert fills.max() <= 60 and fills.sum() == lengths.sum()
        assert packing.fewest_bins(np.bincount(lengths, minlength=61)) <= len(fills)
    assert packing.fewest_bins(np.bincount([31] * 5, minlength=61)) == 5


def test_toxicity_is_learned_and_located(spark, nothing):
    pick = random.Random(4)
    rows, labels = [], []
    for k in range(600):  # made-up insults mark toxic documents
        toxic = k % 5 == 0
        sentences = [prose(1000 * k + s, 8) for s in range(pick.randrange(1, 9))]
        if toxic:
            sentences.insert(pick.randrange(len(sentences) + 1), f"you {pick.choice(['grubface', 'mudbrain', 'grubhead'])} there")
        rows.append((k, ". ".join(sentences)))
        labels.append((k, int(toxic) if k % 50 else None))
    docs = spark.createDataFrame(rows + [(1000, None), (1001, ""), (None, "clean words")], "doc_id long, text string")
    marks = spark.createDataFrame(labels, "doc_id long, toxic int")
    model = toxicity.fit(docs, marks)
    tested = [k for k in range(600) if zlib.crc32(str(k).encode()) % 3 == 1]
    assert all((model.score(rows[k][1])[0] >= 0.7) == (k % 5 == 0) for k in tested)
    text = "good day. you mudbrain there. good night"
    assert [text[a:b] for a, b in model.score(text)[1]] == [" you mudbrain there"]
    text = "\u0130yi g\u00fcnler. you mudbrain there. good night"  # the first letter gets longer in lower case
    assert [text[a:b] for a, b in model.score(text)[1]] == [" you mudbrain there"]
    kept = {r.doc_id for r in toxicity.without_toxic(docs, marks).collect()}
    assert kept == {k for k in range(600) if k % 5} | {1000, 1001, None}
    assert toxicity.without_toxic(nothing, marks).count() == 0
    assert toxicity.without_toxic(docs, marks.limit(0)).count() == docs.count()


def test_mix_reaches_its_targets(spark, docs, rows, nothing):
    many = spark.createDataFrame([(k, prose(k, 1 + k % 9), "abcd"[min(3, k % 17)]) for k in range(3000)], "doc_id long, text string, source string")
    for frame in (many, docs):
        found = mixing.mix(frame).toPandas()
        found["source"] = [r["source"] for r in found["row"]]
        found["taken"] = found["size"] * found["copies"]
        sources = found.groupby("source", dropna=False).agg({"size": "sum", "source_size": "first", "target": "first", "taken": "sum"})
        assert (sources["size"] == sources["source_size"]).all()
        assert sources["target"].sum() == pytest.approx(found["size"].sum())
        assert (sources["target"] <= 3 * sources["size"] + 1e-6).all() and found["copies"].max() <= 3
        assert ((sources["taken"] - sources["target"]).abs() <= found["size"].max()).all()
    assert mixing.mixed_documents(many).count() == sum(mixing.mix(many).toPandas()["copies"])
    assert mixing.mix(nothing).count() == 0


def test_texts_without_words_are_taken_three_times_at_most(spark):
    rows = [(k, "", "small") for k in range(40)] + [(100, "one two", "small"), (101, "word " * 500, "large")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert mixing.mix(docs).selectExpr("max(copies)").first()[0] == 3


def test_excess_is_shared_again_by_weight(spark):
    sizes = spark.createDataFrame([("a", 900), ("b", 10), ("c", 90), (None, 0)], "source string, source_size long")
    found = {r.source: round(r.target, 6) for r in mixing.source_targets(sizes).collect()}
    assert found == {"a": 700.0, "b": 30.0, "c": 270.0, None: 0.0}
