"""Helpers shared by the text operators: column functions over whole texts
and the text form of found spans."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

SPANS = ArrayType(StructType().add("kind", StringType()).add("start", IntegerType()).add("end", IntegerType()))
_SPANS_ARROW = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), then)[0]


def decoded(value: bytes | None) -> str:
    """The text of stored bytes; null is empty, invalid bytes become U+FFFD."""
    return value.decode("utf-8", "replace") if value else ""


def span_finder(find: Callable[[str], list[tuple[str, int, int]]]) -> Callable[[str], Column]:
    """A column function from a text column to the spans that ``find`` reports
    in each whole text, as ``(kind, start, end)`` in code points."""

    @F.arrow_udf(SPANS)
    def spans(texts: pa.Array) -> pa.Array:
        found = [[{"kind": k, "start": a, "end": b} for k, a, b in find(decoded(t.as_py()))] for t in texts]
        return pa.array(found, type=_SPANS_ARROW)

    return lambda text: spans(F.col(text).cast("binary"))


def of_kinds(spans: str, *kinds: str) -> Column:
    """The spans of the given kinds, in their order."""
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
