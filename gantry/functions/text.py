"""Line splitting and tokenising rules for free text.

The word jobs tokenise lines the way Java's ``String.split(" ")`` does:

* an empty line gives one empty token;
* a line made only of spaces gives no token;
* otherwise the line, without its trailing spaces, is split at every single
  space, so leading and doubled spaces give empty tokens.

Only U+0020 is a separator.  Tabs, punctuation, case and Unicode stay inside
tokens; nothing is folded or normalised.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Line terminators: CR LF, a lone CR or a lone LF (CR LF must be tried first).
LINE_BREAK_PATTERN = r"\r\n|\r|\n"

# Characters removed by Java's String.trim(): code points U+0000 to U+0020.
CONTROL_OR_SPACE_CLASS = r"[\x00-\x20]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_lines(body: Column | str) -> Column:
    """Split a file body into its lines, as an array.

    Lines end at LF, CR LF or a lone CR.  A final terminator does not start
    another line, and an empty body has no lines.
    """
    parts = F.split(_col(body), LINE_BREAK_PATTERN, -1)
    trailing = F.when(F.element_at(parts, -1) == "", F.lit(1)).otherwise(F.lit(0))
    return F.slice(parts, 1, F.size(parts) - trailing)


def line_terminators(body: Column | str) -> Column:
    """The terminators of a body's lines, in order (``\r\n``, ``\r`` or ``\n``)."""
    return F.regexp_extract_all(_col(body), F.lit(f"({LINE_BREAK_PATTERN})"), 1)


def tokens(line: Column | str) -> Column:
    """Space tokens of a line, following Java's ``split(" ")`` (see module doc)."""
    c = _col(line)
    trimmed = F.rtrim(c)
    return (
        F.when(c.isNull(), F.lit(None).cast("array<string>"))
        .when(c == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )


def token_count(line: Column | str) -> Column:
    """Number of tokens of a line under :func:`tokens`."""
    return F.size(tokens(line))


def strip_controls(value: Column | str) -> Column:
    """Remove leading and trailing code points U+0000 to U+0020 (Java ``trim``)."""
    return F.regexp_replace(
        _col(value), rf"\A{CONTROL_OR_SPACE_CLASS}+|{CONTROL_OR_SPACE_CLASS}+\z", ""
    )


def is_blank(value: Column | str) -> Column:
    """True when the value is null or holds only code points U+0000 to U+0020."""
    c = _col(value)
    return c.isNull() | ~c.rlike(r"[^\x00-\x20]")


def file_name(path: Column | str) -> Column:
    """The last component of a slash-separated path."""
    return F.element_at(F.split(_col(path), "/", -1), -1)


def is_hidden_file(path: Column | str) -> Column:
    """Files whose name starts with ``_`` or ``.`` are partial uploads or checksums."""
    name = file_name(path)
    return name.startswith("_") | name.startswith(".")
