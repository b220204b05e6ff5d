"""Quality rules for texts: a table of thresholds compiled into one projection.

Each rule names a ratio and the range it must lie in. Everything is built from
Spark's own functions, so a text is read once, in place, and never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the be to of and that have with is in it for on as by this a an "
    "der die das und ist ein eine zu den von mit im "
    "le la les de des et un une est que pour dans en "
    "el los las y es por para con del se"
).split()

#: Rule, measure, the measure it is divided by, and the least and greatest ratio allowed.
RULES = [
    ("word_length", "word_chars", "n_words", 2.0, 15.0),
    ("symbols", "n_symbols", "n_words", 0.0, 0.1),
    ("stop_words", "n_stop_words", "n_words", 0.02, 1.0),
    ("capitals", "n_capitals", "word_chars", 0.0, 0.3),
    ("repeated_lines", "n_dup_lines", "n_lines", 0.0, 0.3),
    ("repeated_words", "n_repeat_words", "n_words", 0.0, 0.2),
]
#: Texts of fewer words are rejected whatever their ratios.
LEAST_WORDS = 10
#: Words of a run that counts as repeated when it stands in a text twice.
RUN = 5
MEASURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_stop_words", "n_capitals"]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def repeated_words(words: Column) -> Column:
    """How many ``words`` lie in a run of ``RUN`` words that the text holds twice or more.

    Runs are told apart by 64-bit hashes.
    """
    last = F.size(words) - RUN
    hash_at = lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(RUN)))
    hashes = F.when(last > 0, F.transform(F.sequence(F.lit(0), last), hash_at))

    def places(runs: Column) -> Column:
        alike = lambda i, j: F.coalesce(F.get(runs, i)["hash"] == F.get(runs, j)["hash"], F.lit(False))
        return F.filter(runs, lambda _, i: alike(i, i - 1) | alike(i, i + 1))["at"]

    # A run covers its words up to the start of the next one, the last covers all of its own.
    gaps = lambda at: F.transform(at, lambda x, i: F.least(F.coalesce(F.get(at, i + 1) - x, F.lit(RUN)), F.lit(RUN)))
    numbered = lambda hashes: F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at")))
    covered = lambda hashes: let(F.sort_array(let(F.sort_array(numbered(hashes)), places)), gaps)
    total = lambda hashes: F.aggregate(covered(hashes), F.lit(0), lambda total, n: total + n)
    # Most texts repeat nothing and need no sorting.
    return F.coalesce(let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), total(h))), F.lit(0))


def measures(text: Column) -> Column:
    """A struct of ``MEASURES``, all whole numbers; a null text has no words."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.rlike(line, F.lit(f"[^{SPACE}]")))

    def count(words: Column, lines: Column) -> Column:
        found = {
            "n_words": F.size(words),
            "word_chars": F.length(F.regexp_replace(text, f"[{SPACE}]+", "")),
            "n_symbols": F.regexp_count(text, F.lit(f"[{SYMBOLS}]")),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": repeated_words(words),
            "n_stop_words": F.size(F.filter(words, lambda w: F.lower(w).isin(STOP_WORDS))),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        }
        return F.struct(*(found[name].cast("long").alias(name) for name in MEASURES))

    return let(F.regexp_extract_all(text, F.lit(f"[^{SPACE}]+"), F.lit(0)), lambda words: let(lines, lambda lines: count(words, lines)))


def failed_rules(value: Callable[[str], Column]) -> Column:
    """Names of the rules that a text fails, given its measures by name.

    A text without words has no ratios; it fails ``words`` alone.
    """
    checks = [F.when(value("n_words") < LEAST_WORDS, "words")]
    for rule, part, whole, least, greatest in RULES:
        checks.append(F.when(~(value(part) / F.nullif(value(whole), F.lit(0))).between(least, greatest), rule))
    return F.array_compact(F.array(*checks))


def check_quality(docs: DataFrame) -> DataFrame:
    """``docs`` with ``measures``, a struct of counts, and ``failed``, the names of the rules each text fails.

    All rows and other columns stay as they are, repeated rows included; columns
    that bear an added name are replaced. Null and empty texts fail ``words``.
    Texts in scripts without spaces have few, long words, and fail ``word_length``.
    Filtering on the result measures each text once.
    """
    # A filter on the result would be pushed below a plain projection and measure every text anew for each rule.
    found = let(measures(F.col("text")), lambda m: F.struct(m.alias("measures"), failed_rules(lambda name: m[name]).alias("failed")))
    return docs.drop("measures", "failed").select("*", F.inline(F.array(found)))
