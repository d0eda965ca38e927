"""Word counting, tokenising and line operators over text lines.

All operators take a DataFrame with a text column and return a lazy
DataFrame.  Counting plans as a partial aggregate before the shuffle, so a
very frequent token is combined on each executor before it moves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gantry.functions.text import token_count, tokens
from gantry.sinks.quarantine import divide


def explode_tokens(df: DataFrame, line_col: str = "line", keep: list[str] | None = None,
                   token_col: str = "token", pos_col: str | None = None) -> DataFrame:
    """One row per token of ``line_col``; ``pos_col`` holds its 0-based position."""
    keep = list(keep or [])
    if pos_col:
        return df.select(*keep, F.posexplode(tokens(line_col)).alias(pos_col, token_col))
    return df.select(*keep, F.explode(tokens(line_col)).alias(token_col))


def word_count(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Count each distinct token over all lines: ``word string, n long``."""
    return (
        explode_tokens(lines, line_col, token_col="word")
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def ranked_word_count(lines: DataFrame, line_col: str = "line", top: int | None = None) -> DataFrame:
    """Word counts ordered by count descending, then word by code point.

    ``top`` keeps only the first rows of that order (a top-k report).
    """
    ranked = word_count(lines, line_col).orderBy(F.col("n").desc(), F.col("word").asc())
    return ranked.limit(top) if top is not None else ranked


def redelimit(line: Column | str, sep: str = ",") -> Column:
    """Rejoin the space tokens of a line with ``sep``; empty tokens keep their place."""
    return F.array_join(tokens(line), sep)


def max_tokens_per_line(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """The largest token count of any line, with the number of lines."""
    return lines.agg(
        F.max(token_count(line_col)).cast("int").alias("max_tokens"),
        F.count(F.lit(1)).alias("lines"),
    )


def lines_containing(lines: DataFrame, literal: str, line_col: str = "line") -> DataFrame:
    """Lines holding ``literal`` as a case-sensitive substring (no pattern syntax)."""
    return lines.where(F.col(line_col).contains(F.lit(literal)))


INTEGER_PATTERN = r"\A-?[0-9]+\z"


def parse_leading_pair(lines: DataFrame, line_col: str = "line", store: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Split lines into those starting with two space-separated 64-bit integers and the rest.

    Returns ``(parsed, rejected)``; parsed rows carry ``first_value`` and
    ``second_value`` as longs, rejected rows keep the original columns.
    See :func:`divide` for ``store``.
    """
    fields = F.split(F.col(line_col), " ", -1)
    f1 = F.get(fields, 0)
    f2 = F.get(fields, 1)
    v1 = F.when(f1.rlike(INTEGER_PATTERN), f1.try_cast("bigint"))
    v2 = F.when(f2.rlike(INTEGER_PATTERN), f2.try_cast("bigint"))
    tagged = lines.withColumns({"first_value": v1, "second_value": v2})
    ok = F.col("first_value").isNotNull() & F.col("second_value").isNotNull()
    return divide(tagged, ok, tagged.columns, lines.columns, store)


def secondary_sort(lines: DataFrame, line_col: str = "line", store: str | None = None) -> DataFrame:
    """Lines ordered by their first, then second integer, both descending.

    Lines without two leading integers are set aside (see
    :func:`parse_leading_pair`).  The sort is a range-partitioned global sort
    on numeric columns, so values beyond 32 bits order correctly.
    """
    parsed, _ = parse_leading_pair(lines, line_col, store)
    return parsed.select(F.col(line_col).alias("line"), "first_value", "second_value").orderBy(
        F.col("first_value").desc(), F.col("second_value").desc()
    )
