"""Word and line jobs over landing files and the text topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gantry.functions.text import tokens
from gantry.operators import text as ops
from gantry.session import work_dir
from gantry.sources.files import file_lines
from gantry.sources.messages import topic_messages
from gantry.tables import LANDING_FILES, TOPIC_MESSAGES, read_table

WORDS_FOLDER = "/landing/words/"
PAIRS_FOLDER = "/landing/pairs/"
TEXT_TOPIC = "wordlines"


def word_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the visible files in the landing word folder."""
    return file_lines(read_table(spark, folder, LANDING_FILES), WORDS_FOLDER)


def text_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct messages of the text topic with a value."""
    return topic_messages(read_table(spark, folder, TOPIC_MESSAGES), TEXT_TOPIC, skip_null_values=True)


def ranked_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts of the landing word files, most frequent first (batch word-count job)."""
    return ops.ranked_word_count(word_lines(spark, folder))


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts over all text messages, unranked."""
    return ops.word_count(text_messages(spark, folder), "msg_value")


def line_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """One row per token of each text message, with its position."""
    msgs = text_messages(spark, folder)
    return msgs.select("partition", "offset", F.posexplode(tokens("msg_value")).alias("pos", "token"))


def redelimit_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each text message rewritten with commas between its space tokens."""
    msgs = text_messages(spark, folder)
    return msgs.select("partition", "offset", ops.redelimit("msg_value").alias("redelimited"))


def max_tokens_per_line(spark: SparkSession, folder: str) -> DataFrame:
    """Largest token count of any landing word line, with the line count."""
    return ops.max_tokens_per_line(word_lines(spark, folder))


def lines_containing(spark: SparkSession, folder: str, literal: str = "hotel") -> DataFrame:
    """Landing word lines containing a literal substring."""
    return ops.lines_containing(word_lines(spark, folder), literal).select("path", "line")


def pair_secondary_sort(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Lines of integer pairs from the landing pair files, both numbers descending; other lines stay in ``store``."""
    lines = file_lines(read_table(spark, folder, LANDING_FILES), PAIRS_FOLDER)
    return ops.secondary_sort(lines, store=store or work_dir(spark, "pair_lines"))


# Reference SQL (DuckDB) for the jobs above, over views named after the tables.
_LINES_SQL = """
WITH files AS (
  SELECT path, regexp_split_to_array(body, '\\r\\n|\\r|\\n') AS parts
  FROM landing_files
  WHERE starts_with(path, '{prefix}') AND NOT regexp_matches(path, '/[_.][^/]*$')
), lines AS (
  SELECT path, unnest(list_slice(parts, 1, len(parts) - CASE WHEN parts[-1] = '' THEN 1 ELSE 0 END)) AS line
  FROM files
)"""
_TOKENS_EXPR = ("CASE WHEN {v} = '' THEN [''] WHEN rtrim({v}, ' ') = '' THEN []::VARCHAR[] "
                "ELSE string_split(rtrim({v}, ' '), ' ') END")

RANKED_WORD_COUNT_SQL = _LINES_SQL.format(prefix=WORDS_FOLDER) + f"""
SELECT word, CAST(count(*) AS BIGINT) AS n
FROM (SELECT unnest({_TOKENS_EXPR.format(v='line')}) AS word FROM lines)
GROUP BY word ORDER BY n DESC, word
"""

_TEXT_MESSAGES_SQL = """
WITH msgs AS (
  SELECT DISTINCT ON (topic, "partition", "offset") "partition", "offset", msg_value
  FROM topic_messages WHERE topic = 'wordlines' AND msg_value IS NOT NULL
)"""

WORD_COUNT_SQL = _TEXT_MESSAGES_SQL + f"""
SELECT word, CAST(count(*) AS BIGINT) AS n
FROM (SELECT unnest({_TOKENS_EXPR.format(v='msg_value')}) AS word FROM msgs)
GROUP BY word
"""

LINE_TOKENS_SQL = _TEXT_MESSAGES_SQL + f"""
SELECT "partition", "offset", CAST(generate_subscripts(t, 1) - 1 AS INTEGER) AS pos, unnest(t) AS token
FROM (SELECT "partition", "offset", {_TOKENS_EXPR.format(v='msg_value')} AS t FROM msgs)
"""

REDELIMIT_LINES_SQL = _TEXT_MESSAGES_SQL + f"""
SELECT "partition", "offset", array_to_string({_TOKENS_EXPR.format(v='msg_value')}, ',') AS redelimited
FROM msgs
"""

MAX_TOKENS_PER_LINE_SQL = _LINES_SQL.format(prefix=WORDS_FOLDER) + f"""
SELECT CAST(max(len({_TOKENS_EXPR.format(v='line')})) AS INTEGER) AS max_tokens,
       CAST(count(*) AS BIGINT) AS lines
FROM lines
"""

LINES_CONTAINING_SQL = _LINES_SQL.format(prefix=WORDS_FOLDER) + """
SELECT path, line FROM lines WHERE contains(line, 'hotel')
"""

PAIR_SECONDARY_SORT_SQL = _LINES_SQL.format(prefix=PAIRS_FOLDER) + """
, fields AS (
  SELECT line, string_split(line, ' ') AS f FROM lines
)
SELECT line, TRY_CAST(f[1] AS BIGINT) AS first_value, TRY_CAST(f[2] AS BIGINT) AS second_value
FROM fields
WHERE len(f) >= 2 AND regexp_full_match(f[1], '-?[0-9]+') AND regexp_full_match(f[2], '-?[0-9]+')
  AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
ORDER BY first_value DESC, second_value DESC
"""
