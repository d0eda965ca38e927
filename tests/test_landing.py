"""Loading files once and keeping rejected rows, from files made up for the test."""

import os
import re

import pyarrow.parquet as pq

from gantry.plans import landing, text
from gantry.session import work_dir

PEOPLE, PAIRS = "/landing/persons/", "/landing/pairs/"


def test_files_load_once_and_rejects_keep_their_place(spark):
    root = work_dir(spark, "landing")
    first = [
        (PEOPLE + "d/a.txt", "id,name,age,rksj\r\n1,李,30,x\n\n2,b, 5,x\n3,c\nid,name,age,rksj"),
        (PEOPLE + "d/_a.txt", "bad"), ("/landing/words/w.txt", "bad"),
        (PAIRS + "p.txt", "1 2 tail\n\n7\r-3 99999999999\n4  5\n1 2 tail"), (PAIRS + "none.txt", ""),
    ]
    files = spark.createDataFrame(first, "path string, body string")
    assert landing.load_new_files(files, root) == 3
    assert landing.load_new_files(files, root) == 0
    more = spark.createDataFrame([(PEOPLE + "late.txt", "9,z,+7,,extra\n9,z,99999999999,")], "path string, body string")
    assert landing.load_new_files(files.union(more), root) == 1

    def rows(name):
        return sorted(tuple(row) for row in landing.landing_table(spark, root, name).collect())

    a, p, late = PEOPLE + "d/a.txt", PAIRS + "p.txt", PEOPLE + "late.txt"
    assert rows("person") == [(a, 18, "1", "李", 30, "x"), (late, 0, "9", "z", 7, "")]
    assert rows("pair") == [(p, 0, "1 2 tail", 1, 2), (p, 12, "-3 99999999999", -3, 99999999999), (p, 32, "1 2 tail", 1, 2)]
    assert rows("rejected") == [
        (p, 9, "", "fields"), (p, 10, "7", "fields"), (p, 27, "4  5", "number"), (a, 30, "2,b, 5,x", "number"),
        (a, 39, "3,c", "fields"), (a, 43, "id,name,age,rksj", "number"), (late, 14, "9,z,99999999999,", "number"),
    ]


def test_every_line_of_the_tables_has_an_outcome(spark, data_dir):
    root = work_dir(spark, "landing")
    rejected = {(row.path, row.offset): row for row in landing.landing_load_quarantine(spark, data_dir, root).collect()}
    accepted = sum(landing.landing_table(spark, root, name).count() for name in ("person", "pair"))
    lines = ignored = 0
    for file in pq.read_table(os.path.join(data_dir, "landing_files.parquet")).to_pylist():
        if not file["path"].startswith((PEOPLE, PAIRS)) or re.search(r"/[_.][^/]*$", file["path"]):
            continue
        parts = re.split("\r\n|\r|\n", file["body"])
        parts = parts[:-1] if parts[-1] == "" else parts
        lines += len(parts)
        ignored += sum(file["path"].startswith(PEOPLE) and (p == "" or (k == 0 and p == "id,name,age,rksj")) for k, p in enumerate(parts))
        for (path, offset), row in rejected.items():
            if path == file["path"]:
                assert file["body"].encode()[offset:].startswith(row.line.encode())
    assert rejected and lines == accepted + ignored + len(rejected)
