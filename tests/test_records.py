"""Record jobs on small rows built here (invented subscriber lines and values)."""

from decimal import Decimal

from pyspark.sql import functions as F

from gantry.functions.render import concat_columns, key_value_line, mask_keep_first
from gantry.functions.types import database_write_type, narrow_decimals
from gantry.operators.custom import reduce_by_key
from gantry.operators.records import stb_line_fields, stb_line_fields_native, stb_user_merge
from gantry.sources.files import file_lines_with_offsets, person_lines_typed
from gantry.streaming.state import sequence_within_key


def test_stb_merge_example(spark):
    lines = ["u1|A1|d1|s1|p1|1|1", "u1|A2|d2|s2|p2|3|2", "u1|A3|d3|s3|p3|2|3",
             "u2|B1|d4|s4|p4|9|5", "u2|B2|d5|s5|p5|10|5", "u3|C1|d6|s6|p6||", "short|line"]
    df = spark.createDataFrame(list(enumerate(lines, start=1)), "seq long, line string")
    merged, rejected = stb_user_merge(df)
    got = {r["user_id"]: r["out_line"] for r in merged.collect()}
    assert got == {"u1": "u1 d1|s3|A1|p2|3|3", "u2": "u2 d4|s4|B1|p4|9|5", "u3": "u3 d6|s6|C1|p6||"}
    assert rejected.count() == 1


def test_udtf_matches_native_expansion(spark):
    df = spark.createDataFrame([(1, "a||b\r"), (2, ""), (3, "x|y|z|w|v|u|t|s")], "seq long, line string")
    a = sorted(tuple(r) for r in stb_line_fields(spark, df).collect())
    b = sorted(tuple(r) for r in stb_line_fields_native(df).collect())
    assert a == b and (2, 1, "") in a


def test_offsets_count_bytes_and_terminators(spark):
    files = spark.createDataFrame([("/d/a.txt", "ab\r\n汉字\rx\n"), ("/d/_hidden", "zz"), ("/d/e.txt", "")],
                                  "path string, body string")
    got = [(r["offset"], r["line"], r["shown"]) for r in file_lines_with_offsets(files).orderBy("offset").collect()]
    assert got == [(0, "ab", "0:ab"), (4, "汉字", "4:汉字"), (11, "x", "11:x")]


def test_person_lines_typed_rejects(spark):
    lines = spark.createDataFrame([(" 1 ,Ann, 30",), ("id,name,age",), ("2,Bo",), ("3,Cy,1e2",), ("4,Di,5,x",)],
                                  "line string")
    parsed, rejected = person_lines_typed(lines)
    assert sorted(tuple(r) for r in parsed.collect()) == [(1, "Ann", 30), (4, "Di", 5)]
    assert rejected.count() == 3


def test_render_helpers(spark):
    df = spark.createDataFrame([("k", "v"), (None, "v"), ("k", None), (None, None), ("", "")], "k string, v string")
    got = [r[0] for r in df.select(key_value_line("k", "v")).collect()]
    assert got == ["k\tv", "v", "k", None, "\t"]
    masked = [r[0] for r in df.select(mask_keep_first(F.lit("王小明"))).limit(1).collect()]
    assert masked == ["王**"]
    ts = spark.createDataFrame([("a", None, "2024-03-01 00:00:00.120000")], "a string, b string, t string") \
        .withColumn("t", F.col("t").cast("timestamp"))
    assert concat_columns(ts, ["a", "b", "t"]).first()[0] == "a,2024-03-01 00:00:00.12"


def test_narrowing_and_export_types(spark):
    df = spark.createDataFrame([(Decimal("3000000000"), Decimal("12"), "x")],
                               "a decimal(38,0), b decimal(2,0), c string")
    out = narrow_decimals(df)
    assert out.dtypes == [("a", "int"), ("b", "int"), ("c", "string")]
    assert tuple(out.first()) == (None, 12, "x")
    from pyspark.sql import types as T
    assert database_write_type(T.DecimalType(38, 18)) == "NUMBER(38,4)"
    assert database_write_type(T.TimestampType()) == "DATE"


def test_user_reducer_equals_native_max(spark):
    rows = [("h1", Decimal("1.50")), ("h1", None), ("h2", None), ("h1", Decimal("9.25")), (None, Decimal("2.00"))]
    df = spark.createDataFrame(rows, "k string, fee decimal(10,2)").repartition(3)
    got = {r["k"]: r["m"] for r in reduce_by_key(df, "k", "fee", max, "decimal(10,2)", "m").collect()}
    assert got == {"h1": Decimal("9.25"), "h2": None, None: Decimal("2.00")}


def test_sequence_within_key_matches_brute_force(spark):
    rows = [("hot", t, p, o) for t in range(40) for p, o in ((0, t), (1, t))] + \
           [("a", 5, 0, 1), ("a", 1, 0, 2), ("b", 3, 2, 9)]
    df = spark.createDataFrame(rows, "k string, t long, p int, o long")
    got = {(r["k"], r["t"], r["p"], r["o"]): r["seen"]
           for r in sequence_within_key(df, "k", ["t", "p", "o"], partitions=5).collect()}
    expected = {}
    for k in {r[0] for r in rows}:
        for i, r in enumerate(sorted((r for r in rows if r[0] == k), key=lambda r: (r[1], r[2], r[3])), 1):
            expected[r] = i
    assert got == expected
