"""Data-quality rules as boolean column expressions that are true on a violation.

Each rule is a native Spark expression, so an audit of many rules is one scan
with no Python evaluation, and the scan reads only the audited columns.  Null
violates every rule.  Values are never trimmed unless a rule says so.

Rules are numbered as in the audit specification the warehouse uses:

==== ============ =============================================================
code name         meaning of "bad"
==== ============ =============================================================
1    blank        null or only code points U+0000 to U+0020
2    unique       null, or the value occurs in more than one row (table rule)
3    name         not a listed surname followed by 1 to 3 CJK characters
4    national_id  invalid resident identity number
5    length       character length fails the (operator, bound) pairs
6    value_range  numeric value fails the (operator, bound) pairs
7    phone        not a mobile number prefix of 7 to 11 digits
8    plate        not a vehicle plate
9    code_lookup  absent from a code list (table rule)
10   time_range   timestamp fails the (operator, bound) pairs
11   freshness    not updated within a window before an audit time
==== ============ =============================================================
"""

from __future__ import annotations

import datetime as dt
from functools import lru_cache
from importlib import resources
from typing import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from gantry.functions.text import is_blank
from gantry.functions.times import utc_literal

RULE_CODES = {
    1: "blank",
    2: "unique",
    3: "name",
    4: "national_id",
    5: "length",
    6: "value_range",
    7: "phone",
    8: "plate",
    9: "code_lookup",
    10: "time_range",
    11: "freshness",
}
RULE_NAMES = {name: code for code, name in RULE_CODES.items()}

# Rules decided by one value alone; the others need the whole table or a code list.
ROW_RULES = {"blank", "name", "national_id", "length", "value_range", "phone", "plate",
             "time_range", "freshness"}


def rule_name(rule: int | str) -> str:
    """Resolve a rule code or name; an unknown rule is an error, never a pass."""
    if isinstance(rule, int) or (isinstance(rule, str) and rule.isdigit()):
        code = int(rule)
        if code not in RULE_CODES:
            raise ValueError(f"unknown quality rule code: {rule!r}")
        return RULE_CODES[code]
    if rule not in RULE_NAMES:
        raise ValueError(f"unknown quality rule: {rule!r}")
    return rule


# First two digits of a resident identity number: the 35 valid regions.
NATIONAL_ID_REGIONS = [
    "11", "12", "13", "14", "15",
    "21", "22", "23",
    "31", "32", "33", "34", "35", "36", "37",
    "41", "42", "43", "44", "45", "46",
    "50", "51", "52", "53", "54",
    "61", "62", "63", "64", "65",
    "71", "81", "82", "91",
]
# Weights of the 17 body digits and the check characters indexed by the sum mod 11.
NATIONAL_ID_WEIGHTS = [7, 9, 10, 5, 8, 4, 2, 1, 6, 3, 7, 9, 10, 5, 8, 4, 2]
NATIONAL_ID_CHECK_CHARS = "10X98765432"

# Plate rule: region characters that may open a plate (a capital A-Z may too),
# and the characters that may close the four-symbol form.
PLATE_REGIONS = "京津沪渝冀豫云辽黑湘皖鲁新苏浙赣鄂桂甘晋蒙陕吉闽贵粤青藏川宁琼使领"
PLATE_SPECIAL_ENDINGS = "挂学警港澳"

# Second digits of a mobile number accepted by default.
PHONE_SECOND_DIGITS = "34578"

# CJK range a personal name must lie in.
CJK_RANGE = r"\x{4e00}-\x{9fa5}"

_OPERATORS = {">", ">=", "<", "<=", "=", "==", "!=", "<>"}


@lru_cache(maxsize=1)
def default_surnames() -> tuple[str, ...]:
    """The default surname list, de-duplicated, in listed order."""
    text = resources.files("gantry.functions").joinpath("surnames.txt").read_text("utf-8")
    seen: dict[str, None] = {}
    for line in text.splitlines():
        if line.startswith("#"):
            continue
        for name in line.split():
            seen.setdefault(name, None)
    return tuple(seen)


def parse_bounds(spec: str | Sequence[tuple[str, object]]) -> list[tuple[str, object]]:
    """Turn ``">=◎4◎AND◎<=◎20"`` (or a list of pairs) into (operator, bound) pairs.

    The pairs describe acceptable values and must all hold.
    """
    if not isinstance(spec, str):
        pairs = [(str(op).strip(), bound) for op, bound in spec]
    else:
        parts = [p.strip() for p in spec.split("◎") if p.strip()]
        parts = [p for p in parts if p.upper() != "AND"]
        if len(parts) % 2:
            raise ValueError(f"bound specification needs operator and value pairs: {spec!r}")
        pairs = [(parts[i], parts[i + 1]) for i in range(0, len(parts), 2)]
    for op, _ in pairs:
        if op not in _OPERATORS:
            raise ValueError(f"unknown comparison operator {op!r}")
    if not pairs:
        raise ValueError("at least one (operator, bound) pair is needed")
    return pairs


def _compare(value: Column, op: str, bound: Column) -> Column:
    if op == ">":
        return value > bound
    if op == ">=":
        return value >= bound
    if op == "<":
        return value < bound
    if op == "<=":
        return value <= bound
    if op in ("=", "=="):
        return value == bound
    return value != bound


def _all_hold(value: Column, pairs: Iterable[tuple[str, Column]]) -> Column:
    ok = F.lit(True)
    for op, bound in pairs:
        ok = ok & _compare(value, op, bound)
    return ok


def _violation(ok: Column) -> Column:
    """A rule result that is never null: an undecidable value violates."""
    return ~F.coalesce(ok, F.lit(False))


def blank_violation(value: Column) -> Column:
    return is_blank(value)


def name_violation(value: Column, surnames: Sequence[str] | None = None) -> Column:
    """Bad unless the whole value is a listed surname plus 1 to 3 CJK characters."""
    names = tuple(surnames) if surnames is not None else default_surnames()
    single = sorted({s for s in names if len(s) == 1})
    double = sorted({s for s in names if len(s) == 2})
    n = F.length(value)
    all_cjk = value.rlike(rf"\A[{CJK_RANGE}]+\z")
    ok = all_cjk & (
        (F.substring(value, 1, 1).isin(single) & n.between(2, 4))
        | (F.substring(value, 1, 2).isin(double) & n.between(3, 5))
    )
    return _violation(ok)


def national_id_check(body: Column) -> Column:
    """The check character that belongs to the 17 digits before it."""
    weighted = None
    for i, w in enumerate(NATIONAL_ID_WEIGHTS):
        term = (F.ascii(F.substring(body, i + 1, 1)) - 48) * w
        weighted = term if weighted is None else weighted + term
    return F.substr(F.lit(NATIONAL_ID_CHECK_CHARS), (weighted % 11) + 1, F.lit(1))


def national_id_violation(value: Column, as_of: str | dt.date = "2024-06-01") -> Column:
    """Bad resident identity number: length, digits, birth date, region, check character."""
    as_of_date = F.lit(str(as_of)).cast("date")
    n = F.length(value)
    body = (
        F.when(n == 18, F.substring(value, 1, 17))
        .when(n == 15, F.concat(F.substring(value, 1, 6), F.lit("19"), F.substring(value, 7, 9)))
    )
    digits_ok = body.rlike(r"\A[0-9]{17}\z")
    birth = F.try_to_date(F.substring(body, 7, 8), "yyyyMMdd")
    date_ok = (
        birth.isNotNull()
        & (birth <= as_of_date)
        & ((F.year(as_of_date) - F.year(birth)) <= 150)
    )
    region_ok = F.substring(value, 1, 2).isin(NATIONAL_ID_REGIONS)
    check_ok = (n == 15) | (F.substring(value, 18, 1) == national_id_check(body))
    ok = n.isin(15, 18) & digits_ok & date_ok & region_ok & check_ok
    return _violation(ok)


def length_violation(value: Column, bounds) -> Column:
    """Character length (code points, untrimmed) must satisfy every pair."""
    pairs = [(op, F.lit(int(b))) for op, b in parse_bounds(bounds)]
    return _violation(_all_hold(F.length(value), pairs))


def value_range_violation(value: Column, bounds) -> Column:
    """The value, read as a number, must satisfy every pair."""
    pairs = [(op, F.lit(b).try_cast("decimal(38,10)")) for op, b in parse_bounds(bounds)]
    number = value.try_cast("decimal(38,10)")
    return _violation(_all_hold(number, pairs))


def phone_violation(value: Column, second_digits: str = PHONE_SECOND_DIGITS) -> Column:
    """Bad unless '1', an allowed second digit and 5 to 9 more ASCII digits."""
    allowed = "".join(sorted(set(second_digits)))
    if not allowed.isdigit():
        raise ValueError("allowed second digits must be decimal digits")
    return _violation(value.rlike(rf"\A1[{allowed}][0-9]{{5,9}}\z"))


_PLATE_SYMBOL = "A-HJ-NP-Z0-9"
PLATE_PATTERN = (
    rf"\A[{PLATE_REGIONS}A-Z][A-Z]"
    rf"(?:[0-9]{{5}}[DF]|[DF][{_PLATE_SYMBOL}][0-9]{{4}}|[{_PLATE_SYMBOL}]{{4}}[{_PLATE_SYMBOL}{PLATE_SPECIAL_ENDINGS}])\z"
)


def plate_violation(value: Column) -> Column:
    return _violation(value.rlike(PLATE_PATTERN))


def time_range_violation(value: Column, bounds) -> Column:
    """The timestamp must satisfy every (operator, bound) pair; bounds are UTC text."""
    pairs = [(op, utc_literal(str(b))) for op, b in parse_bounds(bounds)]
    return _violation(_all_hold(value.try_cast("timestamp"), pairs))


def freshness_violation(value: Column, as_of: str, window: str = "24 hours") -> Column:
    """Stale unless ``as_of - window <= value <= as_of``."""
    end = utc_literal(str(as_of))
    start = end - F.expr(f"INTERVAL {window}")
    return _violation(value.between(start, end))


def row_rule_violation(rule: int | str, value: Column, **params) -> Column:
    """Dispatch a row-level rule by code or name."""
    name = rule_name(rule)
    if name == "blank":
        return blank_violation(value)
    if name == "name":
        return name_violation(value, params.get("surnames"))
    if name == "national_id":
        return national_id_violation(value, params.get("as_of", "2024-06-01"))
    if name == "length":
        return length_violation(value, params["bounds"])
    if name == "value_range":
        return value_range_violation(value, params["bounds"])
    if name == "phone":
        return phone_violation(value, params.get("second_digits", PHONE_SECOND_DIGITS))
    if name == "plate":
        return plate_violation(value)
    if name == "time_range":
        return time_range_violation(value, params["bounds"])
    if name == "freshness":
        return freshness_violation(value, params["as_of"], params.get("window", "24 hours"))
    raise ValueError(f"rule {name!r} needs the whole table, not one value")
