"""Relational building blocks: joins, lookups, counts."""

from __future__ import annotations

from functools import reduce
from typing import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gantry.functions.render import name_value_text


#: Rows of one key that a single task joins with as many of the other side.
PIECE_ROWS = 1024


def inner_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
               right_columns: Iterable[str], piece_rows: int = PIECE_ROWS) -> DataFrame:
    """Equality join keeping every left column and chosen right columns.

    Null keys never match; duplicate keys on both sides multiply.  A key that is
    frequent on both sides is cut into pieces of about ``piece_rows`` rows, and
    any two pieces meet in a task of their own, as such a key makes more rows
    than one task can write in time.
    """
    cols = list(right_columns)
    l = left.select(F.col(left_key).alias("_key"), F.struct("*").alias("_left")).where("_key IS NOT NULL")
    r = right.select(F.col(right_key).alias("_key"), F.struct(*cols).alias("_right")).where("_key IS NOT NULL")
    found = [*[F.col("_left").getField(c).alias(c) for c in left.columns], *[F.col("_right").getField(c).alias(c) for c in cols]]
    repeated = r.groupBy("_key").agg(F.count("*").alias("_n")).where("_n > 1")
    of_left = l.join(repeated, "_key").groupBy("_key").agg(F.count("*").alias("_m"), F.first("_n").alias("_n"))
    pieces = of_left.where(F.col("_m") * F.col("_n") > piece_rows**2) \
        .select("_key", F.ceil(F.col("_m") / piece_rows).alias("_lefts"), F.ceil(F.col("_n") / piece_rows).alias("_rights"))
    crowded = pieces.collect()  # few, as each has many rows
    if not crowded:
        return l.join(r, "_key").select(*found)
    sizes = F.broadcast(left.sparkSession.createDataFrame(crowded, pieces.schema))
    tasks = min(2000, sum(row["_lefts"] * row["_rights"] for row in crowded))

    def cut(rows: DataFrame, side: str, own: str, other: str) -> DataFrame:
        placed = rows.join(sizes, "_key").withColumn(own, F.pmod(F.xxhash64(side), F.col(own)))
        met = placed.withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1)))
        return met.repartition(tasks, "_key", "_lefts", "_rights")

    pairs = cut(l, "_left", "_lefts", "_rights").join(cut(r, "_right", "_rights", "_lefts"), ["_key", "_lefts", "_rights"])
    return l.join(sizes, "_key", "left_anti").join(r, "_key").select(*found).union(pairs.select(*found))


def lookup(df: DataFrame, dim: DataFrame, key: str, dim_key: str, value_col: str,
           out_col: str) -> DataFrame:
    """Attach ``value_col`` of a small dimension by key; no match gives null.

    Every row of ``df`` is kept exactly once, so the dimension must have at
    most one row per key (duplicates are removed first).  Spark broadcasts the
    dimension if its size in bytes allows.
    """
    small = dim.select(F.col(dim_key).alias("_dk"), F.col(value_col).alias(out_col)).dropDuplicates(["_dk"])
    return df.join(small, df[key] == small["_dk"], "left").drop("_dk")


def group_count(df: DataFrame, key: str) -> DataFrame:
    """Rows per key value; null is a group."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))


def group_count_rendered(df: DataFrame, key: str) -> DataFrame:
    """:func:`group_count` plus ``shown``: ``key:value,n:count``."""
    counted = group_count(df, key)
    shown = name_value_text([(key, F.col(key)), ("n", F.col("n"))])
    return counted.withColumn("shown", shown)


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count per named table, as one small result."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
             for name, df in tables.items()]
    return reduce(lambda a, b: a.unionByName(b), parts)


def shifted_sum(df: DataFrame, column: str, shift: int = 1, out: str = "total") -> DataFrame:
    """Sum of ``column + shift`` over non-null values; null when there are none."""
    c = F.col(column)
    return df.where(c.isNotNull()).agg(F.sum(c + F.lit(shift).cast(df.schema[column].dataType)).alias(out))


def union_all(first: DataFrame, second: DataFrame) -> DataFrame:
    """All rows of both inputs, matched by position, duplicates kept."""
    return first.union(second)


def top_rows(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows of a total order (plans as a top-k, not a full sort)."""
    return df.orderBy(*order).limit(k)
