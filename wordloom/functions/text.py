"""Tokenizing rules as Spark column expressions.

Two splitting rules exist, and both use only U+0020 as the separator:

* Lines (word counting): trailing spaces are removed, then the line is split
  at every space. An empty line yields one empty token, a line of only spaces
  yields none, and leading or doubled spaces yield empty tokens.
* Document bodies (term statistics): tab, CR and LF first become spaces, the
  body is split at every space, and empty pieces are dropped.

Nothing is case-folded or normalized. Every expression is a built-in Spark
function, so it runs inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = " "
# Characters that turn into spaces before a body is split: tab, CR, LF.
BODY_BREAKS = "\t\r\n"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def line_tokens(line: Column | str) -> Column:
    """array<string> of the tokens of a text line, by the line rule above."""
    line = _col(line)
    trimmed = F.rtrim(line)
    empty = F.array().cast("array<string>")
    return F.when((line != "") & (trimmed == ""), empty).otherwise(F.split(trimmed, SPACE, -1))


def body_terms(body: Column | str) -> Column:
    """array<string> of the terms of a document body; a null body has none."""
    text = F.translate(F.coalesce(_col(body), F.lit("")), BODY_BREAKS, SPACE * len(BODY_BREAKS))
    return F.array_remove(F.split(text, SPACE, -1), "")


def file_name(path: Column | str) -> Column:
    """The part of a path after its last '/'."""
    return F.substring_index(_col(path), "/", -1)


def is_side_file(path: Column | str) -> Column:
    """True for side files: names starting with '_' or '.' are not data."""
    name = file_name(path)
    return name.startswith("_") | name.startswith(".")


def unix_day(ts: Column | str) -> Column:
    """Days since 1970-01-01 of a timestamp in UTC, whatever the session zone."""
    return F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int")
