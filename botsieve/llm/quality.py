"""Quality rules: one projection of text measures held against a table of thresholds.

Every rule is a measure and the range that good text falls in.  The table is
compiled into a single verdict column of built-in functions, so the whole
operator is one pass over the documents without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What parts words: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"

#: Very common words of English, German, French and Spanish; running text always holds some.
STOP_WORDS = (
    "the of and to in a is that for it was on with as be at by this are or from have an not "
    "der die und das ist ein eine den von mit zu sich auf für im dem nicht auch es "
    "le la les des et un une du est en que qui dans pour par sur au avec pas "
    "el los las y del se por con para una su al lo como más de no"
).split()


MEASURES = ("n_words", "word_chars", "n_symbols", "n_stop_words", "n_lines", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class Rule:
    """A measure of :func:`with_measures` or an expression on them, and the range it must lie in; a null measure fails."""

    name: str
    measure: str
    low: float | None = None
    high: float | None = None


#: Length, symbol, stop-word and line rules for prose in any of the four languages.
PROSE_RULES = (
    Rule("length", "n_words", low=50),
    Rule("long_words", "try_divide(word_chars, n_words)", low=2, high=20),
    Rule("symbols", "try_divide(n_symbols, n_words)", high=0.1),
    Rule("stop_words", "try_divide(n_stop_words, n_words)", low=0.02),
    Rule("repeated_lines", "try_divide(n_dup_lines, n_lines)", high=0.5),
    Rule("repeated_words", "try_divide(n_repeat_words, n_words)", high=0.5),
)


def without_white_space(text: Column) -> Column:
    return reduce(lambda t, c: F.replace(t, F.lit(c), F.lit("")), WHITE_SPACE, text)


def with_measures(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add the length, symbol, line and repetition measures of each whole text.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_stop_words``, ``n_lines`` (lines with a word), ``n_dup_lines`` (those
    equal to an earlier line) and ``n_repeat_words`` (words in a run of three
    that the text holds at least twice, the first one included).  A null text
    has no words and no lines: every measure is 0.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    split = documents.withColumns({
        "_words": F.array_remove(F.split(body, r"[ \t-\r]+"), ""),
        "_lines": F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^ \t-\r]")),
        "word_chars": F.char_length(without_white_space(body)).cast("long"),
        "n_symbols": F.regexp_count(body, F.lit(r"[#*$%&|<>]")).cast("long"),
    })
    # Runs of three words as (hash, position), sorted so that equal runs are neighbours.
    runs = F.expr(
        "array_sort(transform(sequence(0, greatest(size(_words), 3) - 3),"
        " i -> struct(xxhash64(get(_words, i), get(_words, i + 1), get(_words, i + 2)) as run, i as at)))"
    )
    counted = split.withColumns({
        "n_words": F.size("_words").cast("long"),
        "n_lines": F.size("_lines").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_stop_words": F.size(F.filter("_words", lambda w: F.lower(w).isin(STOP_WORDS))).cast("long"),
        "_runs": runs,
    })
    repeated = counted.withColumn("_at", F.expr(
        "array_sort(transform(filter(_runs, (r, i) -> r.run <=> get(_runs, i - 1).run"
        " or r.run <=> get(_runs, i + 1).run), r -> r.at))"
    ))
    # A run covers three words, or fewer where the next repeated run begins earlier.
    covered = F.expr("aggregate(_at, struct(0L as n, -3 as last), (a, at) ->"
                     " struct(a.n + least(3, at - a.last) as n, at as last), a -> a.n)")
    # Measures come out of a generator: a filter on them would else be pushed down and compute the runs anew for every word.
    measures = F.struct(*MEASURES[:-1], covered.alias(MEASURES[-1]))
    return repeated.select(*[F.col(f"`{c}`") for c in documents.columns], F.inline(F.array(measures)))


def verdict(rules: tuple[Rule, ...] = PROSE_RULES) -> Column:
    """True where every rule of the table holds; false for a text without words."""
    tests = []
    for rule in rules:
        measure = F.expr(rule.measure)
        if rule.low is not None:
            tests.append(measure >= rule.low)
        if rule.high is not None:
            tests.append(measure <= rule.high)
    return (F.col("n_words") > 0) & F.coalesce(reduce(Column.__and__, tests), F.lit(False))


def quality_report(documents: DataFrame, rules: tuple[Rule, ...] = PROSE_RULES) -> DataFrame:
    """Measures and verdict for every document.

    One row per input row, repeated rows included.  ``base_failed`` marks texts
    of under 50 words or with more than half of their words in repeated runs;
    ``kept`` also asks for every rule of the table.  Null and empty texts fail.
    """
    measured = with_measures(documents.select("doc_id", "text"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return measured.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & verdict(rules)).alias("kept"),
        "n_stop_words", "n_lines",
    )


def keep_good(documents: DataFrame, rules: tuple[Rule, ...] = PROSE_RULES) -> DataFrame:
    """The documents that pass, with their own columns only."""
    row = F.struct(*[F.col(f"`{c}`") for c in documents.columns])
    measured = with_measures(documents.select(row.alias("row"), F.col("text").alias("body")), text="body")
    good = (F.col("n_words") >= 50) & (2 * F.col("n_repeat_words") <= F.col("n_words")) & verdict(rules)
    return measured.where(good).select("row.*")
