"""Rendering rows as text and de-identifying columns."""

from __future__ import annotations

from typing import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gantry.functions.times import as_utc_wall_clock


def timestamp_text(ts: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` in UTC, plus ``.fraction`` without
    trailing zeros when the fraction of a second is not zero."""
    c = F.col(ts) if isinstance(ts, str) else ts
    c = as_utc_wall_clock(c)
    base = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    frac = F.regexp_replace(F.date_format(c, "SSSSSS"), "0+$", "")
    return F.when(c.isNull(), F.lit(None)).when(frac == "", base).otherwise(F.concat(base, F.lit("."), frac))


def concat_columns(df: DataFrame, columns: Iterable[str], sep: str = ",",
                   out: str = "line") -> DataFrame:
    """Join columns into one text column; null columns are skipped with their separator.

    Timestamps are rendered by :func:`timestamp_text`, other types as Spark
    casts them to text.
    """
    parts = []
    types = dict(df.dtypes)
    for name in columns:
        if types[name] == "timestamp":
            parts.append(timestamp_text(name))
        else:
            parts.append(F.col(name).cast("string"))
    return df.select(F.concat_ws(sep, *parts).alias(out))


def format_template(template: str, *cols: Column | str) -> Column:
    """Render a printf-style template; null arguments print as ``null``."""
    args = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit("null"))
            for c in cols]
    return F.format_string(template, *args)


def name_value_text(pairs: list[tuple[str, Column]], sep: str = ",") -> Column:
    """``name:value`` for every pair, joined by ``sep``; null values print ``null``."""
    parts = []
    for name, c in pairs:
        parts.append(F.concat(F.lit(f"{name}:"), F.coalesce(c.cast("string"), F.lit("null"))))
    return F.concat_ws(sep, *parts)


def mask_keep_first(value: Column | str) -> Column:
    """Keep the first character and replace every further code point by ``*``."""
    c = F.col(value) if isinstance(value, str) else value
    n = F.length(c)
    return F.when(n <= 1, c).otherwise(F.concat(F.substring(c, 1, 1), F.repeat(F.lit("*"), n - 1)))


def append_asterisks(value: Column | str, count: int = 14) -> Column:
    """Legacy masking mode: the value followed by ``count`` asterisks (hides nothing)."""
    c = F.col(value) if isinstance(value, str) else value
    return F.when(c.isNull(), c).otherwise(F.concat(c, F.lit("*" * count)))


def mask_columns(df: DataFrame, columns: Iterable[str], mode: str = "keep_first") -> DataFrame:
    """De-identify ``columns`` and pass every other column through, in order."""
    columns = list(columns)
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"columns to mask are not in the table: {missing}")
    if mode == "keep_first":
        fn = mask_keep_first
    elif mode == "append_asterisks":
        fn = append_asterisks
    else:
        raise ValueError(f"unknown masking mode {mode!r}")
    return df.withColumns({c: fn(c) for c in columns})


def key_value_line(key: Column | str, value: Column | str, sep: str = "\t") -> Column:
    """``key<sep>value``; a null side is left out with its separator, both null gives null."""
    k = F.col(key) if isinstance(key, str) else key
    v = F.col(value) if isinstance(value, str) else value
    return (
        F.when(k.isNotNull() & v.isNotNull(), F.concat(k, F.lit(sep), v))
        .when(k.isNotNull(), k)
        .otherwise(v)
    )
