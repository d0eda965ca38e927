"""License scans against a plain search for the phrases, on small made-up texts."""

import random
import re

from gantry.llm.license_scan import NAMES, scan_licenses


def plain(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places = [
        (k, label) for phrase, label in NAMES.items() for k in range(len(words))
        if words[k : k + len(phrase.split())] == phrase.split()
    ]
    return len(words), sorted(places)


def test_every_place_of_every_name_is_found(spark):
    random.seed(4)
    parts = ["gnu", "General", "public", "LICENSE", "apache", "cc", "by", "mit", "x1", "Ünï", "-", "\n", "  ", "K", "version", "2", "0"]
    parts += [phrase.upper() for phrase in NAMES]
    texts = [" ".join(random.choices(parts, k=random.randrange(60))) for _ in range(300)]
    texts += [None, "", " ,.", "apache license", "Apache-License" * 3, "mit license " * 3000, "\u212a license", "mıt license", "mİt license", "MIT\x7fLicense"]
    rows = [(k % 290, text, "clash", None) for k, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, words string, hits string")
    found = {}
    for row in scan_licenses(docs).collect():
        places = sorted((m.word, m.label) for m in row.matches if m.names)
        found.setdefault(row.row.text, []).append((row.n_words, places))
    assert all(each == plain(text) for text, several in found.items() for each in several)
    assert sum(map(len, found.values())) == len(texts)
    assert scan_licenses(docs.limit(0)).count() == 0


def test_notices_need_their_key_phrases_in_place(spark):
    texts = {
        "Licensed under the Apache License, Version 2.0 (the \"License\")": {("apache", 1.0), ("apache-2.0", 1.0)},
        "Apache License Version 2.0": {("apache", 1.0), ("apache-2.0", 5 / 8)},
        "Apache License, Version 1.1": {("apache", 1.0)},
        "Permission is hereby granted, free of charge, to any person": set(),
        "Licensed under CC BY-SA 4.0": {("cc-by", 1.0), ("cc-by-sa", 1.0)},
        "This is free and unencumbered software, released to nobody": {("unlicense", 7 / 11)},
    }
    docs = spark.createDataFrame([(text,) for text in texts], "text string")
    for row in scan_licenses(docs).collect():
        assert {(m.label, m.share) for m in row.matches} == texts[row.row.text], row.row.text
