"""URL filters: host and path rules, and a weighted vocabulary of terms that
give unwanted sites away."""

from __future__ import annotations

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One of the strict terms rejects a URL; of the soft ones, several distinct.
STRICT_TERMS = """casino porn porno xxx hentai escort camgirls viagra cialis pharmacy-online warez keygen
torrent-download phishing malware""".split()
SOFT_TERMS = """ads adult bet bets betting bonus cheap click crack coupon dating deals escorts free gambling
hot jackpot loan loans lottery nude pills poker promo replica roulette serial sex sexy slots spins teen track
tracker winner win""".split()
STRICT_WEIGHT, SOFT_WEIGHT, REJECT_WEIGHT = 2, 1, 2

# Host and path prefixes with the verdict for what they cover.
RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)

_ASCII_LOWER = str.maketrans({c: c + 32 for c in range(65, 91)})


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The lower-cased host after the first ``://`` and the path behind it;
    both empty where there is no ``://``."""
    rest = r"(?s)^.*?://"
    host = F.regexp_extract(url, rest + r"([^/?#]*)", 1)
    path = F.regexp_extract(url, rest + r"[^/?#]*([^?#]*)", 1)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.coalesce(F.translate(host, upper, lower), F.lit("")), F.coalesce(path, F.lit(""))


def rule_for(host: Column, path: Column, rules=RULES) -> Column:
    """``struct(rule, verdict)`` of the longest rule that covers host and path, else null."""
    cases = None
    for rule_host, rule_path, verdict in sorted(rules, key=lambda r: -len(r[0] + r[1])):
        fits = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(rule_path)
        value = F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))
        cases = F.when(fits, value) if cases is None else cases.when(fits, value)
    return cases if cases is not None else F.lit(None).cast("struct<rule:string,verdict:string>")


def term_automaton(strict=STRICT_TERMS, soft=SOFT_TERMS) -> ahocorasick.Automaton:
    """The automaton over all terms, each with its weight."""
    automaton = ahocorasick.Automaton()
    for terms, weight in ((soft, SOFT_WEIGHT), (strict, STRICT_WEIGHT)):
        for term in terms:
            automaton.add_word(term, (term, weight))
    automaton.make_automaton()
    return automaton


def url_terms(url: str, automaton: ahocorasick.Automaton) -> dict[str, int]:
    """The distinct terms that stand in a URL as whole words, with their weights."""
    url = url.translate(_ASCII_LOWER)
    edge = lambda k: not (0 <= k < len(url) and url[k].isalnum())
    return {term: weight for end, (term, weight) in automaton.iter(url) if edge(end - len(term)) and edge(end + 1)}


TERMS = "struct<terms:array<string>,weight:int>"
_TERMS_ARROW = pa.struct([("terms", pa.list_(pa.string())), ("weight", pa.int32())])


def judge_urls(pages: DataFrame, url: str = "url", output: str = "url_verdict", rules=RULES,
               strict=STRICT_TERMS, soft=SOFT_TERMS) -> DataFrame:
    """``pages`` with the column ``output``: ``host``, ``path``, the longest
    fitting ``rule`` (else null), the vocabulary ``terms`` found as whole
    words, and the ``verdict``: the rule's, else ``block`` where the terms'
    weights reach ``REJECT_WEIGHT`` and ``allow`` otherwise.

    A null URL, and one without ``://``, has an empty host and path. An
    existing column ``output`` is replaced.
    """
    automaton = term_automaton(strict, soft)

    @F.arrow_udf(TERMS)
    def weighed(urls: pa.Array) -> pa.Array:
        found = [url_terms(u or "", automaton) for u in urls.to_pylist()]
        return pa.array([{"terms": sorted(f), "weight": sum(f.values())} for f in found], type=_TERMS_ARROW)

    host, path = host_and_path(F.col(url))
    judged = pages.withColumn(output, F.struct(host.alias("host"), path.alias("path"), weighed(F.col(url)).alias("found")))
    part = lambda name: F.col(f"{output}.{name}")
    rule = rule_for(part("host"), part("path"), rules)
    by_terms = F.when(part("found.weight") >= REJECT_WEIGHT, "block").otherwise("allow")
    return judged.withColumn(output, F.struct(
        part("host").alias("host"), part("path").alias("path"), rule["rule"].alias("rule"),
        part("found.terms").alias("terms"), F.coalesce(rule["verdict"], by_terms).alias("verdict")))
