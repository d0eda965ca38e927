"""Finding license notices by the positions of their rarest words."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gantry.tables import read_table

#: What stands between words, once A-Z are lower-cased.
BREAK = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Phrases that name a license, and its label.
NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Label, opening words of the notice, and the phrases in it without which it is not this license.
NOTICES = [
    ("apache-2.0", "licensed under the apache license version 2 0", ["apache license version 2 0"]),
    ("gpl-2.0", "licensed under the gnu general public license version 2", ["gnu general public license version 2"]),
    ("gpl-3.0", "licensed under the gnu general public license version 3", ["gnu general public license version 3"]),
    (
        "gpl-3.0-or-later",
        "you can redistribute it and or modify it under the terms of the gnu general public license as published by "
        "the free software foundation either version 3 of the license or at your option any later version",
        ["under the terms of the gnu general public license", "either version 3 of the license"],
    ),
    ("cc-by-nc", "licensed under cc by nc", ["cc by nc"]),
    ("cc-by-nd", "licensed under cc by nd", ["cc by nd"]),
    ("cc-by-sa", "licensed under cc by sa", ["cc by sa"]),
    ("cc-by", "licensed under a creative commons attribution 4 0 international license", ["creative commons attribution 4 0"]),
    (
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
        "documentation files the software to deal in the software without restriction",
        ["permission is hereby granted free of charge", "to deal in the software without restriction"],
    ),
    (
        "bsd",
        "redistribution and use in source and binary forms with or without modification are permitted provided that "
        "the following conditions are met",
        ["redistribution and use in source and binary forms", "the following conditions are met"],
    ),
    ("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", ["mozilla public license v 2 0"]),
    ("unlicense", "this is free and unencumbered software released into the public domain", ["free and unencumbered software"]),
]


@dataclass(frozen=True)
class Template:
    """Words that stand one after another; those of ``keys`` (places in ``words``) must all be there."""

    label: str
    words: tuple[str, ...]
    keys: tuple[range, ...]
    names: bool

    @classmethod
    def of(cls, label: str, text: str, phrases: list[str], names: bool = False) -> Template:
        words = tuple(text.split())
        keys = []
        for phrase in phrases:
            size = len(phrase.split())
            at = next(k for k in range(len(words)) if words[k : k + size] == tuple(phrase.split()))
            keys.append(range(at, at + size))
        return cls(label, words, tuple(keys), names)

    def postings(self) -> dict[str, int]:
        """Where each key word stands first."""
        return {self.words[k]: k for key in reversed(self.keys) for k in reversed(key)}


TEMPLATES = [Template.of(label, phrase, [phrase], True) for phrase, label in NAMES.items()] + [
    Template.of(*notice) for notice in NOTICES
]


def _words(text: Column) -> Column:
    """The words of a text, A-Z lower-cased."""
    # The Kelvin sign is the one other character that lower case would turn into a letter of A-Z.
    lower = F.lower(F.replace(F.coalesce(text, F.lit("")), F.lit("\u212a"), F.lit("\u212b")))
    return F.array_remove(F.split(lower, BREAK), "")


def _texts(words) -> Column:
    return F.array(*map(F.lit, words))


def rarest_words(docs: DataFrame, templates: list[Template], most: int = 2) -> list[list[str]]:
    """The ``most`` key words of each template with the highest inverse document frequency over all ``docs``, rarest first."""
    vocabulary = sorted({word for template in templates for word in template.postings()})
    held = docs.select(F.explode(F.array_intersect(_words(F.col("text")), _texts(vocabulary))).alias("word"))
    counts = dict(held.groupBy("word").count().collect())  # one row per word of the templates at most
    return [sorted(t.postings(), key=lambda word: (counts.get(word, 0), word))[:most] for t in templates]


def _matches(template: Template, rare: list[str], words: Column, hits: Column) -> Column:
    """Where ``template`` stands in ``words``: its rarest words agree on the start, then its key phrases are compared."""
    postings = template.postings()
    starts = None
    for word in rare:
        own = F.transform(F.filter(hits, lambda at: F.get(words, at) == word), lambda at: at - postings[word])
        starts = own if starts is None else F.array_intersect(starts, own)

    def stands(start: Column) -> Column:
        right = F.lit(True)
        for key in template.keys:
            found = F.slice(words, F.greatest(start + key.start, F.lit(0)) + 1, len(key))
            right &= (start + key.start >= 0) & (found == _texts(template.words[key.start : key.stop]))
        return right

    def match(start: Column) -> Column:
        alike = F.filter(
            F.sequence(F.lit(0), F.lit(len(template.words) - 1)),
            lambda k: F.get(words, start + k) == F.get(_texts(template.words), k),
        )
        share = F.lit(1.0) if template.names else F.size(alike) / F.lit(float(len(template.words)))
        first = (start + template.keys[0].start).cast("long")
        return F.struct(F.lit(template.label).alias("label"), F.lit(template.names).alias("names"), first.alias("word"), share.alias("share"))

    return F.transform(F.filter(starts, stands), match)


def scan_licenses(docs: DataFrame, templates: list[Template] = TEMPLATES) -> DataFrame:
    """Each document's row as ``row``, its number of words as ``n_words``, and the licenses found in it as ``matches``.

    A match has the template's ``label``, whether it ``names`` a license outright,
    the ``word`` (from 0) where its first key phrase starts, and the ``share`` of
    the template's words that stand in place.  All places of all templates are
    found, overlapping ones too: a template can only stand where its rarest words
    do.  Null texts count as empty; repeated rows are scanned alike.
    """
    anchors = rarest_words(docs, templates)
    rare = _texts(sorted({word for words in anchors for word in words}))
    split = docs.select(F.struct("*").alias("row"), _words(F.col("text")).alias("words"))
    words = F.col("words")
    at = F.filter(F.sequence(F.lit(0), F.size(words) - 1), lambda k: F.array_contains(rare, F.get(words, k)))
    placed = split.select("row", "words", F.when(F.arrays_overlap(words, rare), at).alias("hits"))
    found = F.concat(*(_matches(t, own, words, F.col("hits")) for t, own in zip(templates, anchors)))
    kind = "array<struct<label: string, names: boolean, word: bigint, share: double>>"
    matches = F.when(F.col("hits").isNotNull(), found).otherwise(F.array()).cast(kind)
    return placed.select("row", F.size(words).cast("long").alias("n_words"), matches.alias("matches"))


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The licenses that each document names or quotes.

    ``base_labels`` are those it names outright, at ``n_base`` places from
    ``first_word`` to ``last_word``; ``labels`` adds those of known notices.
    ``score`` is the share of the best notice that the document holds, 1 for a name.
    """
    found = scan_licenses(read_table(spark, folder, "documents")).select(
        F.col("row.doc_id").alias("doc_id"), "n_words", "matches", F.filter("matches", lambda m: m["names"]).alias("named")
    )

    def joined(matches: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.col(matches)["label"])), ",")

    return found.select(
        "doc_id", "n_words", F.size("named").cast("long").alias("n_base"),
        F.array_min("named.word").alias("first_word"), F.array_max("named.word").alias("last_word"),
        joined("named").alias("base_labels"), joined("matches").alias("labels"),
        F.coalesce(F.array_max("matches.share"), F.lit(0.0)).alias("score"),
    )
