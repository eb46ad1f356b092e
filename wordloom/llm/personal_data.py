"""Personal data in text: patterns propose spans, checksums confirm them and
nearby words adjust their score."""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from wordloom.llm.texts import decoded, span_finder

# The part of an address from "@" on; the local part is read backwards from
# there, so that long runs of letters without an "@" cost one pass.
AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL_TAIL = re.compile(r"[A-Za-z0-9._%+-]*")
# A number can only begin where no digit stands before it.
IP = re.compile(r"(?<![0-9])([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
IBAN_START = re.compile(r"(?<![A-Za-z0-9])([A-Z]{2})[0-9]{2}(?=\x20?[A-Z0-9])")
# How long an account is, by the country that issues it. Other codes may have any length.
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU"}
_rest = lambda least, most: re.compile(rf"(?:\x20?[A-Z0-9]){{{least},{most}}}(?![A-Za-z0-9])")
IBAN_REST = {code: _rest(n - 4, n - 4) for n, codes in IBAN_COUNTRIES.items() for code in codes.split()}
ANY_REST = _rest(11, 30)
NUMBER = re.compile(r"(?<![0-9])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9])")
NOT_DIGIT = re.compile("[^0-9]+")
KINDS = ("email", "ip", "card", "phone", "iban", "number")

# A kind's score without context, and the words that raise it when they stand
# within CONTEXT_CHARS before the span.
SCORES = {"email": 1.0, "ip": 0.9, "card": 0.9, "phone": 0.9, "iban": 1.0, "number": 0.3}
CONTEXT = {"number": re.compile(r"(?i)\b(ssn|social security|tax|passport|identity|id)\b")}
CONTEXT_CHARS, CONTEXT_GAIN, LEAST_SCORE = 60, 0.5, 0.5


def luhn(digits: str) -> bool:
    """Whether a digit string passes the Luhn check."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def mod97(account: str) -> bool:
    """Whether an IBAN's check digits fit."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def emails(text: str) -> list[tuple[int, int]]:
    """Spans of e-mail addresses, leftmost and non-overlapping."""
    found, after = [], 0
    for m in AT_DOMAIN.finditer(text):
        at = m.start()
        start = at - LOCAL_TAIL.match(text[after:at][::-1]).end()
        if start < at:
            found.append((start, m.end()))
        # No local part reaches back over an "@".
        after = m.end() if start < at else at + 1
    return found


def ibans(text: str) -> list[tuple[int, int]]:
    """Spans of valid IBANs. Each has its country's length, so upper-case words
    or numbers behind it don't count as part of it."""
    found, after = [], 0
    for m in IBAN_START.finditer(text):
        rest = IBAN_REST.get(m[1], ANY_REST).match(text, m.end()) if m.start() >= after else None
        if rest and mod97(text[m.start():rest.end()].replace(" ", "")):
            after = rest.end()
            found.append((m.start(), after))
    return found


def score(kind: str, text: str, start: int) -> float:
    """The kind's score, raised by a fitting word just before the span."""
    context = CONTEXT.get(kind)
    near = context is not None and context.search(text, max(0, start - CONTEXT_CHARS), start)
    return SCORES[kind] + (CONTEXT_GAIN if near else 0)


def personal_data(text: str) -> list[tuple[str, int, int]]:
    """All confirmed spans of one text, by kind and then by start."""
    found = [("email", *s) for s in emails(text)] if "@" in text else []
    found += [("ip", *m.span()) for m in IP.finditer(text)
              if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m.groups())]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 16 and 16 <= len(digits := NOT_DIGIT.sub("", m[0])) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= len(NOT_DIGIT.sub("", m[0])) <= 15]
    found += [("iban", *s) for s in ibans(text)]
    found += [("number", *m.span()) for m in NUMBER.finditer(text)]
    return [s for s in found if score(s[0], text, s[1]) >= LEAST_SCORE]


_spans = span_finder(personal_data)


def find_personal_data(docs: DataFrame, text: str = "text", output: str = "personal_data") -> DataFrame:
    """``docs`` with the column ``output``: the spans ``(kind, start, end)``
    of personal data in each whole text, in code points, by kind (in the order
    of ``KINDS``) and start.

    A null or empty text has no spans; repeated rows are judged alike; an
    existing column ``output`` is replaced.
    """
    return docs.withColumn(output, _spans(text))


def masked(text: str) -> str:
    """``text`` with every span replaced by its kind in angle brackets; spans
    that overlap become one, named for the first."""
    out, end = [], 0
    for kind, start, stop in sorted(personal_data(text), key=lambda s: s[1:]):
        if start >= end:
            out += [text[end:start], f"<{kind}>"]
        end = max(end, stop)
    return "".join([*out, text[end:]])


@F.arrow_udf(StringType())
def _masked(texts: pa.Array) -> pa.Array:
    return pa.array([None if not t.is_valid else masked(decoded(t.as_py())) for t in texts], type=pa.string())


def mask_personal_data(text: str = "text") -> Column:
    """The text with its personal data masked; a null text stays null."""
    return _masked(F.col(text).cast("binary"))
