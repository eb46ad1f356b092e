"""Secrets in text: keys and tokens that stand alone, and credentials whose
parts (an account name, a secret value, an endpoint) only mean something
together."""

from __future__ import annotations

import math
import re
from collections import Counter

from pyspark.sql import DataFrame

from wordloom.llm.texts import span_finder

# Patterns that are reported wherever they stand, with the shortest length
# that counts (of the value for an assignment, of the match for the others).
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
ASSIGN_CHARS, ACCESS_CHARS, HEX_CHARS = 6, 20, 24
STANDALONE = ("assign", "access", "hex")

# Weak parts, by the role they play in a credential. A blank line ends a scope.
# Account names may follow an underscore, as in DB_USER.
ACCOUNT = re.compile(
    r"""(?<![A-Za-z0-9])(?:client_?id|user_?name|user|login|account|access_?key_?id)["']?\x20*[:=]\x20*["']?[\w.@-]{3,}""", re.I | re.A)
ENDPOINT = re.compile(r"""\b[a-z][a-z0-9+]{1,15}://[^\s"'<>]+""")
OPAQUE = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}(?![A-Za-z0-9+/_-])")
BLANK_LINE = re.compile(r"\n[\x20\t\r]*\n")
SCOPE_CHARS = 200
OPAQUE_BITS = 3.0


def entropy(value: str) -> float:
    """Bits per character of the value's own character distribution."""
    return -sum(n / len(value) * math.log2(n / len(value)) for n in Counter(value).values())


def standalone_secrets(text: str) -> list[tuple[str, int, int]]:
    """Matches that need no partner, by start and then in the order of ``STANDALONE``."""
    found = []
    if ":" in text or "=" in text:
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= ASSIGN_CHARS]
    found += [("access", *m.span()) for m in ACCESS.finditer(text) if m.end() - m.start() >= ACCESS_CHARS]
    found += [("hex", *m.span()) for m in HEX.finditer(text) if m.end() - m.start() >= HEX_CHARS]
    return sorted(found, key=lambda s: (s[1], STANDALONE.index(s[0])))


def outside(spans: list[tuple[int, int]], partners: list[tuple[str, int, int]], size: int) -> list[tuple[int, int]]:
    """The spans of a text of ``size`` characters that overlap no partner: what
    is part of a link or an account's name doesn't complete it."""
    covered = bytearray(size if partners else 0)
    for _, start, end in partners:
        covered[start:end] = b"\1" * (end - start)
    return [s for s in spans if 1 not in covered[s[0]:s[1]]]


def weak_parts(text: str, found: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """Account names, among them the access key identifiers ``found`` alone,
    endpoints, and the values outside of them, among these all that is
    ``found`` alone; nothing if only values occur."""
    partners = []
    if ":" in text or "=" in text:
        partners += [("account", *m.span()) for m in ACCOUNT.finditer(text)]
        partners += [("endpoint", *m.span()) for m in ENDPOINT.finditer(text)]
    identifiers = [("account", start, end) for kind, start, end in found if kind == "access"]
    if not partners + identifiers:
        return []
    values = [m.span() for m in OPAQUE.finditer(text)
              if re.search("[0-9]", m[0]) and re.search("[A-Za-z]", m[0]) and entropy(m[0]) >= OPAQUE_BITS]
    values += [(start, end) for _, start, end in found]
    return partners + identifiers + [("value", *s) for s in outside(values, partners, len(text))]


def linked_parts(parts: list[tuple[str, int, int]], reach: int = SCOPE_CHARS) -> list[tuple[str, int, int]]:
    """The parts that have a complementary one within ``reach`` characters of
    the same scope: a value needs an account or an endpoint, and those need a
    value. One sweep in each direction joins the intervals in linear time.
    """
    linked = set()
    for step in (1, -1):
        near: dict[bool, int] = {}  # the closest edge seen so far, of values and of the rest
        for part in parts[::step]:
            kind, start, end = part
            if not kind:
                near.clear()
                continue
            other = near.get(kind != "value")
            if other is not None and (start - other if step > 0 else other - end) <= reach:
                linked.add(part)
            mine = kind == "value"
            edge = end if step > 0 else start
            near[mine] = edge if mine not in near else (max if step > 0 else min)(near[mine], edge)
    return [p for p in parts if p in linked]


def secrets(text: str) -> list[tuple[str, int, int]]:
    """All reported spans of one text by start: the standalone secrets, and
    the weak parts outside of them that complete each other. A standalone
    secret also serves as the value of an account or endpoint beside it, and
    an access key's identifier as the account of a value beside it."""
    found = standalone_secrets(text)
    weak = weak_parts(text, found)
    if not weak:
        return found
    breaks = [("", *m.span()) for m in BLANK_LINE.finditer(text)]
    linked = linked_parts(sorted(weak + breaks, key=lambda p: p[1:]))
    taken = bytearray(len(text))
    for _, start, end in found:
        taken[start:end] = b"\1" * (end - start)
    extra = [p for p in dict.fromkeys(linked) if not any(taken[p[1]:p[2]])]
    order = {kind: k for k, kind in enumerate((*STANDALONE, "account", "endpoint", "value"))}
    return sorted(found + extra, key=lambda s: (s[1], order[s[0]]))


_spans = span_finder(secrets)


def find_secrets(docs: DataFrame, text: str = "text", output: str = "secrets") -> DataFrame:
    """``docs`` with the column ``output``: the spans ``(kind, start, end)``
    of every secret in each whole text, in code points, ordered by start.

    Kinds ``assign``, ``access`` and ``hex`` are reported wherever they
    stand. Kinds ``account``, ``endpoint`` and ``value`` are weak alone and
    only reported where complementary parts stand within ``SCOPE_CHARS`` of
    each other in one scope. A null or empty text has no spans; repeated rows
    are judged alike; an existing column ``output`` is replaced.
    """
    return docs.withColumn(output, _spans(text))
