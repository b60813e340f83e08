"""Quality rules as a ledger: measure once, keep one bit per failed rule, decide later.

``measure`` computes the figures of every text, ``judge`` stores which rules
fail as bits of one number. A policy is a named, versioned set of rules;
applying one, or asking what each of its rules costs, reads only the ledger.
All of it is built from Spark's own functions on each row, without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"

#: Each rule by its bit: a text fails if the condition over its measurements holds.
RULES: dict[str, str] = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "exclamations": "10 * n_exclamations > 3 * n_words",
    "duplicate_lines": "2 * n_dup_lines > n_lines",
    "capitals": "2 * n_capitals > word_chars",
    "long_words": "word_chars > 20 * n_words",
}


@dataclass(frozen=True)
class Policy:
    """A versioned choice of rules; a text is kept if it fails none of them."""

    name: str
    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(1 << list(RULES).index(rule) for rule in self.rules)


BASE = Policy("base", 1, ("few_words", "repeated_words"))
STANDARD = Policy("standard", 1, tuple(RULES))


def _letting(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once per row."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _repeated_words(words: Column) -> Column:
    """How many words lie in a three-word window that the text holds twice or more."""
    triples = F.arrays_zip(
        words.alias("a"), F.slice(words, F.lit(2), F.size(words)).alias("b"), F.slice(words, F.lit(3), F.size(words)).alias("c")
    )
    windows = F.transform(F.slice(triples, F.lit(1), F.greatest(F.size(words) - 2, F.lit(0))), lambda t: F.xxhash64(t["a"], t["b"], t["c"]))

    def covered(ordered: Column) -> Column:
        again = F.transform(
            ordered,
            lambda w, i: F.when((w["h"] == F.get(ordered, i - 1)["h"]) | (w["h"] == F.get(ordered, i + 1)["h"]), w["i"]),
        )
        spots = F.transform(F.filter(again, lambda i: i.isNotNull()), lambda i: F.array(i, i + 1, i + 2))
        return F.size(F.array_distinct(F.flatten(spots)))

    def count(hashes: Column) -> Column:
        ordered = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(_letting(ordered, covered))

    return _letting(windows, count)


def measure(frame: DataFrame, text: str = "text") -> DataFrame:
    """Add the measurements of column ``text``; a null text measures as an empty one.

    Words are runs of characters other than space and U+0009 to U+000D, lines
    end at line feeds and count if they hold a word. Columns already named like
    a measurement are replaced.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    without = lambda characters, value=content: F.length(F.translate(value, characters, ""))
    words = F.array_remove(F.split(content, r"[\x20\x09-\x0D]+"), "")
    lines = F.filter(F.split(content, "\n"), lambda line: without(SPACES, line) > 0)
    long = lambda value: value.cast("long")
    return (
        frame.withColumns({"_words": words, "_lines": lines})
        .withColumns(
            {
                "n_words": long(F.size("_words")),
                "word_chars": long(without(SPACES)),
                "n_symbols": long(F.length(content) - without(SYMBOLS)),
                "n_exclamations": long(F.length(content) - without("!")),
                "n_capitals": long(F.length(F.regexp_replace(content, r"[^\p{Lu}]+", ""))),
                "n_lines": long(F.size("_lines")),
                "n_dup_lines": long(F.size("_lines") - F.size(F.array_distinct("_lines"))),
                "n_repeat_words": long(_repeated_words(F.col("_words"))),
            }
        )
        .drop("_words", "_lines")
    )


def judge(measured: DataFrame) -> DataFrame:
    """Add ``failures``: bit i is set if rule i of ``RULES`` fails. This is the ledger."""
    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(F.lit(0)) for i, rule in enumerate(RULES.values())]
    total = bits[0]
    for bit in bits[1:]:
        total = total.bitwiseOR(bit)
    return measured.withColumn("failures", total.cast("long"))


def passes(policy: Policy, failures: str = "failures") -> Column:
    """Whether a row of the ledger fails none of the policy's rules."""
    return F.col(failures).bitwiseAND(F.lit(policy.mask)) == 0


def ablation(ledger: DataFrame, policy: Policy) -> DataFrame:
    """Per rule of a policy: texts that fail it, and texts that only it rejects.

    The ledger is first counted by its failure bits, of which there are at most
    two to the number of rules; an empty ledger gives zeros.
    """
    found = ledger.groupBy(F.col("failures").bitwiseAND(F.lit(policy.mask)).alias("bits")).count()
    bit = {rule: 1 << list(RULES).index(rule) for rule in policy.rules}
    sums = [
        F.struct(
            F.lit(rule).alias("rule"),
            F.coalesce(F.sum(F.when(F.col("bits").bitwiseAND(F.lit(b)) != 0, F.col("count"))), F.lit(0)).alias("failed"),
            F.coalesce(F.sum(F.when(F.col("bits") == b, F.col("count"))), F.lit(0)).alias("failed_alone"),
        )
        for rule, b in bit.items()
    ]
    return found.agg(F.array(*sums).alias("rules")).select(F.inline("rules"))


def keep_good(frame: DataFrame, text: str = "text", policy: Policy = STANDARD) -> DataFrame:
    """The rows whose text passes the policy, with their own columns."""
    own = F.struct(*[F.col(f"`{c}`") for c in frame.columns]).alias("_row")
    ledger = judge(measure(frame.select(own, F.col(text).alias("_text")), "_text"))
    # Not a filter: Spark would move that below the measurements and compute them again for every rule.
    return ledger.select(F.explode(F.when(passes(policy), F.array("_row")))).select("col.*")
