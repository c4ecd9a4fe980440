"""Text quality rules kept as a ledger of failure bits.

Every rule is evaluated once per document. The ledger stores the measurements
the rules read and one bit per failed rule, so a new policy, or the question
what a rule changes, needs no second look at any text: a policy is a mask, and
a document passes it if none of the masked bits is set.

All of it is Spark SQL: no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Separates words: space and the control characters U+0009 to U+000D.
WORD_BREAK = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"

#: Rule name to the condition that a failing text meets, over its measurements.
#: A rule's bit is its position here: add new ones at the end.
RULES: dict[str, Callable[[Column], Column]] = {
    "few_words": lambda m: m["n_words"] < 50,
    "repeated_phrases": lambda m: 100 * m["n_repeat_words"] > 50 * m["n_words"],
    "many_symbols": lambda m: 20 * m["n_symbols"] > m["word_chars"],
    "short_words": lambda m: m["word_chars"] < 2 * m["n_words"],
    "long_words": lambda m: m["word_chars"] > 25 * m["n_words"],
    "repeated_lines": lambda m: (m["n_lines"] >= 4) & (2 * m["n_dup_lines"] > m["n_lines"]),
}

#: The rules each policy applies, by version.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("few_words", "repeated_phrases"),
    "v1": ("few_words", "repeated_phrases", "many_symbols", "short_words", "long_words", "repeated_lines"),
}


def _with(value: Column, use) -> Column:
    """``use(value)``, where the value is computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _words_in_repeats(words: Column, count: Column) -> Column:
    """Words inside three-word windows that the text has twice or more.

    Equal windows stand side by side once the windows are sorted by hash.
    """
    windows = F.transform(
        F.sequence(F.lit(0), count - 3),
        lambda i: F.struct(F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).alias("hash"), i.alias("at")),
    )

    def repeated(windows: Column) -> Column:
        twins = F.filter(
            windows,
            lambda w, i: F.coalesce(w["hash"] == F.get(windows, i - 1)["hash"], F.lit(False))
            | F.coalesce(w["hash"] == F.get(windows, i + 1)["hash"], F.lit(False)),
        )
        return F.sort_array(F.transform(twins, lambda w: w["at"]))

    def covered(starts: Column) -> Column:
        # A window adds its three words, less those that the next repeated one adds.
        added = F.transform(starts, lambda at, i: F.least(F.lit(3), F.coalesce(F.get(starts, i + 1) - at, F.lit(3))))
        return F.aggregate(added, F.lit(0), lambda total, words: total + words)

    return F.when(count < 4, 0).otherwise(_with(F.sort_array(windows), lambda w: _with(repeated(w), covered)))


def measure(documents: DataFrame, text: str = "text") -> DataFrame:
    """Adds a struct column ``measured`` with what the rules read; a null text has no words."""
    content = F.coalesce(F.col(text), F.lit(""))

    def of_words(words: Column) -> Column:
        count = F.size(words)
        return F.struct(
            count.cast("long").alias("n_words"),
            F.aggregate(words, F.lit(0).cast("long"), lambda total, w: total + F.length(w)).alias("word_chars"),
            _words_in_repeats(words, count).cast("long").alias("n_repeat_words"),
        )

    def of_lines(lines: Column) -> Column:
        return F.struct(
            F.size(lines).cast("long").alias("n_lines"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        )

    words = F.filter(F.split(content, WORD_BREAK), lambda w: w != "")
    lines = F.filter(F.split(content, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return documents.select(
        "*",
        _with(words, of_words).alias("_words"),
        _with(lines, of_lines).alias("_lines"),
        F.regexp_count(content, F.lit(f"[{SYMBOLS}]")).cast("long").alias("_symbols"),
    ).select(
        *documents.columns,
        F.struct("_words.*", "_lines.*", F.col("_symbols").alias("n_symbols")).alias("measured"),
    )


def ledger(documents: DataFrame, text: str = "text") -> DataFrame:
    """Adds ``measured`` and ``failures``, a long with the bit of every failed rule set."""
    rows = measure(documents, text)
    failures = F.lit(0).cast("long")
    for bit, fails in enumerate(RULES.values()):
        failures = failures.bitwiseOR(F.when(fails(F.col("measured")), F.lit(1 << bit)).otherwise(0).cast("long"))
    return rows.withColumn("failures", failures)


def policy_mask(policy: str) -> int:
    return sum(1 << list(RULES).index(rule) for rule in POLICIES[policy])


def passes(policy: str, failures: str = "failures") -> Column:
    """Whether a ledger row fails none of the policy's rules."""
    return F.col(failures).bitwiseAND(F.lit(policy_mask(policy))) == 0


def ablation(rows: DataFrame, policy: str) -> DataFrame:
    """For each rule of the policy: documents that fail it, and those it alone rejects.

    One aggregate over the distinct bit patterns of the ledger answers it.
    """
    patterns = rows.groupBy(F.col("failures").bitwiseAND(F.lit(policy_mask(policy))).alias("failed")).count()
    bits = F.explode(F.array(*(F.struct(F.lit(r).alias("rule"), F.lit(1 << list(RULES).index(r)).cast("long").alias("bit")) for r in POLICIES[policy])))
    return (
        patterns.select("failed", "count", bits.alias("rule"))
        .groupBy("rule.rule")
        .agg(
            F.sum(F.when(F.col("failed").bitwiseAND(F.col("rule.bit")) != 0, F.col("count")).otherwise(0)).alias("failing"),
            F.sum(F.when(F.col("failed") == F.col("rule.bit"), F.col("count")).otherwise(0)).alias("rejected_by_it_alone"),
        )
    )
