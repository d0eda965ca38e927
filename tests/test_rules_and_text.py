"""Edge cases of the text and quality rules on small rows built here (invented values)."""

from pyspark.sql import functions as F

from gantry.functions import quality as q
from gantry.functions.text import split_lines, tokens
from gantry.operators.quality import Check, quality_audit, unique_violations
from gantry.operators.text import secondary_sort


def _eval(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_tokens_follow_java_split(spark):
    got = _eval(spark, ["a b", "a  b", " a", "a  ", "", " "], tokens)
    assert got == [["a", "b"], ["a", "", "b"], ["", "a"], ["a"], [""], []]


def test_split_lines_terminators(spark):
    got = _eval(spark, ["a\nb\n", "a\r\nb", "a\rb\r\n", "", "\n", "x"], split_lines)
    assert got == [["a", "b"], ["a", "b"], ["a", "b"], [], [""], ["x"]]


def test_blank_rule(spark):
    got = _eval(spark, ["a", "　", "  ", "\t", None, ""], q.blank_violation)
    assert got == [False, False, True, True, True, True]


def test_name_rule(spark):
    good = ["王小明", "欧阳小明"]
    bad = ["王", "王 明", "测试", "王一二三四", "Jo Doe", None, "", "　"]
    assert _eval(spark, good + bad, q.name_violation) == [False] * 2 + [True] * len(bad)


def test_national_id_rule(spark):
    good = ["110000200002290016", "11000019900101003X", "110000900101001"]
    bad = ["110000200002290017", "11000019900101003x", "99000020000229001X", "110000180001010013",
           "110000299901010017", "110000901301001", "1234", "11000019000229001X", None,
           "110000200002290016\n", " 110000200002290016"]
    got = _eval(spark, good + bad, lambda c: q.national_id_violation(c, "2024-02-01"))
    assert got == [False] * 3 + [True] * len(bad)


def test_phone_rule(spark):
    good = ["13000000000", "1300000"]
    bad = ["130000", "130000000000", "19000000000", "13000000000\n", "1|000000000", None, "+86 13000000000"]
    assert _eval(spark, good + bad, q.phone_violation) == [False] * 2 + [True] * len(bad)


def test_plate_rule(spark):
    good = ["京A00000", "京A00000D", "京AD00000", "京A0000学"]
    bad = ["京AI0000", "京a00000", "京A0000", None, "京A00000 ", "京A00000\n"]
    assert _eval(spark, good + bad, q.plate_violation) == [False] * 4 + [True] * len(bad)


def test_bounds_parsing_and_unknown_rule():
    assert q.parse_bounds(">=◎4◎AND◎<=◎20") == [(">=", "4"), ("<=", "20")]
    try:
        q.rule_name(12)
    except ValueError:
        pass
    else:
        raise AssertionError("unknown rule code must be rejected")


def test_unique_reports_every_copy_and_nulls(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), (None, 4), ("c", 5), ("c", 5)], "k string, v int")
    got = sorted(r["v"] for r in unique_violations(df, "k").collect())
    assert got == [1, 2, 4, 5, 5]


def test_audit_report_counts_per_rule(spark):
    df = spark.createDataFrame([("a", " "), ("a", "x"), (None, "y")], "k string, name string")
    checks = [Check("t", "k", 2), Check("t", "name", "blank")]
    rows = {(r["column_name"], r["rule"]): (r["violations"], r["total_rows"])
            for r in quality_audit({"t": df}, checks).collect()}
    assert rows == {("k", "unique"): (3, 3), ("name", "blank"): (1, 3)}


def test_secondary_sort_numeric_descending(spark):
    lines = spark.createDataFrame([("2 3",), ("10 1",), ("2 11 x",), ("-1 5",), ("7",), ("1  2",),
                                   ("3000000000 1",)], "line string")
    got = [r["line"] for r in secondary_sort(lines).collect()]
    assert got == ["3000000000 1", "10 1", "2 11 x", "2 3", "-1 5"]
