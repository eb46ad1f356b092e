"""Quality rules: a table of thresholds over length, symbol, stop-word and
line measures, compiled into one projection of built-in functions."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordloom.llm.texts import let

# White space and symbols as the measures take them.
SPACE = r"\x20\x09-\x0D"
SYMBOLS = "#*$%&|<>"
REPEAT_WORDS = 8

# Common function words of English, Spanish, French and German.
STOP_WORDS = """a an and are as at be by for from has in is it of on or that the this to was were with
al como con de del el en es la las lo los no para por que se su un una y
au avec ce dans des du est et il je le les ne ou par pas plus pour qui sur une
auf das dem den der die ein eine er ich im ist mit nicht sich sie und von zu""".split()


class Rule(NamedTuple):
    """A text passes if ``measure`` lies between ``least`` and ``most``."""

    name: str
    measure: str
    least: float | None = None
    most: float | None = None


# Hard limits: a text outside them is no running text, whatever the rest says.
BASE_RULES = (
    Rule("too_short", "n_words", least=20),
    Rule("repetitive", "repeat_ratio", most=0.3),
)
RULES = (
    Rule("word_length", "mean_word_chars", least=2, most=15),
    Rule("symbols", "symbol_ratio", most=0.1),
    Rule("no_stop_words", "stop_word_ratio", least=0.02),
    Rule("same_lines", "dup_line_ratio", most=0.5),
)


def _joined_halves(width: int) -> Callable[[Column], Column]:
    """Hashes of windows twice as wide, from those of windows of ``width`` words."""
    return lambda half: F.transform(half, lambda x, k: F.xxhash64(x, F.get(half, k + width)))


def repeated_words(words: Column, size: int = REPEAT_WORDS) -> Column:
    """How many of ``words`` lie in a window of ``size`` words that occurs more
    than once. ``size`` is a power of two: a window's 64-bit hash comes from
    those of its halves. Only texts with a repeated window sort theirs."""
    windows, width = words, 1
    while width < size:
        windows = let(windows, _joined_halves(width))
        width *= 2
    windows = F.slice(windows, F.lit(1), F.greatest(F.size(words) - (size - 1), F.lit(0)))

    def covered(ordered: Column) -> Column:
        same = lambda x, other: F.coalesce(F.get(ordered, other)["hash"] == x["hash"], F.lit(False))
        twice = F.filter(ordered, lambda x, k: same(x, k - 1) | same(x, k + 1))
        starts = F.sort_array(F.transform(twice, lambda x: x["at"]))
        # Windows may overlap: each adds the words that the one before lacks.
        return F.aggregate(
            starts, F.struct(F.lit(0).alias("n"), F.lit(-size).alias("last")),
            lambda a, s: F.struct((a["n"] + F.least(F.lit(size), s - a["last"])).alias("n"), s.alias("last")),
            lambda a: a["n"])

    numbered = lambda hashes: F.sort_array(F.transform(hashes, lambda h, k: F.struct(h.alias("hash"), k.alias("at"))))
    return let(windows, lambda hashes: F.when(F.size(hashes) == F.size(F.array_distinct(hashes)), 0)
               .otherwise(let(numbered(hashes), covered)))


def measures(text: Column) -> Column:
    """The counts that rules build on, as one struct; a null text has no words."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{SPACE}]"))

    def counts(pieces: Column, words: Column, lines: Column) -> Column:
        return F.struct(
            F.size(words).alias("n_words"),
            (F.length(text) - F.size(pieces) + 1).alias("word_chars"),
            F.size(F.filter(words, lambda w: F.lower(w).isin(STOP_WORDS))).alias("n_stop_words"),
            repeated_words(words).alias("n_repeat_words"),
            (F.size(F.split(text, f"[{SYMBOLS}]")) - 1).alias("n_symbols"),
            F.size(lines).alias("n_lines"),
            (F.size(lines) - F.size(F.array_distinct(lines))).alias("n_dup_lines"))

    # The text cut at every single white-space character; words are the pieces with letters in them.
    return let(F.split(text, f"[{SPACE}]"), lambda pieces: let(F.filter(pieces, lambda w: w != ""),
               lambda words: let(lines, lambda lines: counts(pieces, words, lines))))


COUNTS = ("n_words", "word_chars", "n_stop_words", "n_repeat_words", "n_symbols", "n_lines", "n_dup_lines")
RATIOS = {
    "repeat_ratio": ("n_repeat_words", "n_words"), "mean_word_chars": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"), "stop_word_ratio": ("n_stop_words", "n_words"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
}


def failed(counts: Callable[[str], Column], rules: tuple[Rule, ...]) -> Column:
    """The names of the rules that a text breaks. A ratio is compared as a
    product, so that whole-number limits hold exactly and no text divides by 0."""
    def broken(rule: Rule) -> Column:
        top, below = RATIOS.get(rule.measure, (rule.measure, None))
        unit = counts(below) if below else F.lit(1)
        value = 100 * counts(top)
        tests = [value < round(100 * rule.least) * unit] if rule.least is not None else []
        tests += [value > round(100 * rule.most) * unit] if rule.most is not None else []
        return tests[0] if len(tests) == 1 else tests[0] | tests[1]

    return F.array_compact(F.array(*[F.when(broken(r), r.name) for r in rules]))


def judge_quality(docs: DataFrame, text: str = "text", output: str = "quality",
                  base_rules: tuple[Rule, ...] = BASE_RULES, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with the column ``output``: all counts, the broken
    ``base_rules`` and ``rules`` by name, and ``kept``, true where none is broken.

    Whole texts are measured. A null or empty text has no words and is too
    short; repeated rows are judged alike; an existing column ``output`` is
    replaced.
    """

    def judged(measured: Column) -> Column:
        counts = measured.getField
        base, more = failed(counts, base_rules), failed(counts, rules)
        return F.struct(*[counts(name).cast("long").alias(name) for name in COUNTS], base.alias("base_rules"),
                        more.alias("rules"), ((F.size(base) == 0) & (F.size(more) == 0)).alias("kept"))

    return docs.withColumn(output, let(measures(F.col(text)), judged))
