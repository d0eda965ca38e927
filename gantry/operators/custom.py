"""User-supplied functions: scalar predicates, associative reducers, partition maps.

These are escape hatches for logic a user brings as Python code.  They run
as Arrow-batched pandas functions, never row-at-a-time UDFs, and the
library's own operators use native expressions wherever one exists.
"""

from __future__ import annotations

import functools
from typing import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def vectorized_predicate(fn: Callable[[object], bool]) -> Callable[[Column], Column]:
    """Wrap a per-value Python predicate as an Arrow-batched pandas UDF.

    ``fn`` receives each value (``None`` for null) and returns True or False.
    """

    @F.pandas_udf(T.BooleanType())
    def apply(values: pd.Series) -> pd.Series:
        return values.map(lambda v: bool(fn(None if pd.isna(v) else v))).astype(bool)

    return apply


def count_flagged(df: DataFrame, column: str, predicate: Callable[[object], bool]) -> DataFrame:
    """Rows for which a user predicate returns true, with the total row count."""
    flag = vectorized_predicate(predicate)(F.col(column))
    return df.select(flag.alias("_bad")).agg(
        F.count_if(F.col("_bad")).alias("violations"),
        F.count(F.lit(1)).alias("total_rows"),
    )


def reduce_by_key(df: DataFrame, key: str, value: str, reducer: Callable[[object, object], object],
                  value_type: str, out: str) -> DataFrame:
    """Reduce values per key with a user's associative and commutative function.

    Plan: each input partition is first reduced to one value per key
    (``mapInPandas``), so a key with very many rows leaves every executor as a
    single partial value; the partials are then shuffled by key and reduced
    again (``applyInPandas``).  Null values are skipped; a key whose values
    are all null gets null.  Every key of the input appears once.
    """
    schema = f"{key} string, {out} {value_type}"

    def fold(values: pd.Series):
        vals = [v for v in values if v is not None and not pd.isna(v)]
        return functools.reduce(reducer, vals) if vals else None

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc: dict = {}
        seen: set = set()
        for pdf in batches:
            for k, grp in pdf.groupby(key, dropna=False, sort=False):
                k = None if pd.isna(k) else k
                seen.add(k)
                r = fold(grp[value])
                if r is None:
                    continue
                acc[k] = r if k not in acc else reducer(acc[k], r)
        rows = [(k, acc.get(k)) for k in seen]
        yield pd.DataFrame(rows, columns=[key, out])

    def final(pdf: pd.DataFrame) -> pd.DataFrame:
        k = pdf[key].iloc[0]
        return pd.DataFrame([(None if pd.isna(k) else k, fold(pdf[out]))], columns=[key, out])

    partials = df.select(F.col(key).cast("string").alias(key), F.col(value).alias(value)) \
        .mapInPandas(lambda it: partial(it), schema=schema)
    return partials.groupBy(key).applyInPandas(final, schema=schema)


def apply_partitions(df: DataFrame, fn: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]],
                     schema: str) -> DataFrame:
    """Run a user function once over each partition.

    ``fn`` gets the partition's rows as an iterator of pandas DataFrames, so it can
    keep state from the first row to the last without holding them all, and
    yields DataFrames with ``schema``.  It works for batch tables and for streams alike.
    """
    return df.mapInPandas(fn, schema=schema)
