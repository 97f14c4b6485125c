"""Learned decision lists for text quality, applied as plain Spark expressions.

``measure`` counts a few properties of each whole text with built-in functions.
``learn`` covers the texts labelled as bad one rule after another: a rule is a
conjunction of thresholds, grown on one part of the labelled statistics as long
as it gets purer, then pruned on the rest.  ``verdict`` turns the ordered rules
into one conditional expression, so the decisions run inside Spark's own code
and read like the list that was learned.

A null or empty text has no words and fails the base rule, as does any text with
fewer than ``MIN_WORDS`` words or more than ``MAX_REPEATED`` percent of its words
in repeated runs of eight.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyhazard.functions.columns import with_settled_column

MIN_WORDS = 20
MAX_REPEATED = 30
RUN = 8
# Labelled texts whose statistics are used for learning, at most.
LEARNING_ROWS = 20_000

_BLANK = r"[\x20\x09-\x0D]"


class Condition(NamedTuple):
    feature: str
    above: bool
    threshold: float


# What rules may test, as SQL over the counts of ``measure``.
FEATURES = {
    "symbols_per_char": "stats.n_symbols / greatest(stats.word_chars, 1)",
    "capitals_per_char": "stats.n_capitals / greatest(stats.word_chars, 1)",
    "chars_per_word": "stats.word_chars / greatest(stats.n_words, 1)",
    "repeated_words": "stats.n_repeat_words / greatest(stats.n_words, 1)",
    "repeated_lines": "stats.n_dup_lines / greatest(stats.n_lines, 1)",
}


def measure(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` as struct ``row`` beside struct ``stats`` with the counts of each whole text.

    Keeping the input's columns in one struct lets them have any names.
    """
    df = docs.select(F.struct("*").alias("row"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    df = with_settled_column(df, "words", F.array_remove(F.split("text", _BLANK + "+"), ""))
    df = with_settled_column(df, "hashes", F.transform("words", lambda w: F.xxhash64(w)))
    n = F.size("words")
    runs = F.when(n >= RUN, F.transform(F.sequence(F.lit(1), n - RUN + 1),
                                        lambda i: F.xxhash64(F.slice("hashes", i, RUN))))
    df = with_settled_column(df, "runs", runs)
    # Positions are only sorted for the few texts that repeat a run.
    repeats = F.size(F.array_distinct("runs")) < F.size("runs")
    placed = F.when(repeats, F.array_sort(F.transform(
        "runs", lambda h, i: F.struct(h.alias("run"), i.alias("at")))))
    df = with_settled_column(df, "placed", placed)

    def shared(p: Column, i: Column) -> Column:
        return (F.get("placed", i - 1)["run"].eqNullSafe(p["run"])
                | F.get("placed", i + 1)["run"].eqNullSafe(p["run"]))

    starts = F.array_sort(F.transform(F.filter("placed", shared), lambda p: p["at"]))
    covered = F.aggregate(
        starts, F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda s, at: F.struct((at + RUN).alias("end"),
                               (s["n"] + at + RUN - F.greatest(at, s["end"])).alias("n")), lambda s: s["n"])
    lines = F.filter(F.split("text", "\n"), lambda x: F.regexp_like(x, F.lit(r"[^\x20\x09-\x0D]")))
    df = with_settled_column(df, "lines", lines)
    chars = F.char_length(F.array_join("words", ""))
    long = lambda c: c.cast("long")
    return df.select("row", F.struct(
        long(n).alias("n_words"), long(chars).alias("word_chars"),
        long(F.regexp_count("text", F.lit("[#*$%&|<>]"))).alias("n_symbols"),
        long(F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        long(F.coalesce(covered, F.lit(0))).alias("n_repeat_words"),
        long(F.size("lines")).alias("n_lines"),
        long(F.char_length("text") - F.char_length(F.regexp_replace("text", "[A-Z]+", ""))).alias("n_capitals"),
    ).alias("stats"))


def base_failed() -> Column:
    """True for texts that are too short or repeat themselves, over ``measure``'s result."""
    return ((F.col("stats.n_words") < MIN_WORDS)
            | (100 * F.col("stats.n_repeat_words") > MAX_REPEATED * F.col("stats.n_words")))


def learn(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
          rows: int = LEARNING_ROWS) -> list[list[Condition]]:
    """Rules, in order, that each mark bad texts (label 0), from at most ``rows`` labelled texts.

    ``labels`` has the id and ``quality``; rows with a null in either are not used.
    Without labelled texts of both kinds there are no rules.
    """
    chosen = (labels.select(F.col(id_column).alias("id"), "quality").dropna()
              .orderBy(F.xxhash64("id"), "id").limit(rows))
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    found = measure(texts.join(F.broadcast(chosen), "id")).filter(~base_failed())
    table = found.select("row.quality", *[F.expr(e).alias(k) for k, e in FEATURES.items()]).collect()
    if not table:
        return []
    data = np.array([tuple(r) for r in table], float)
    return cover(data[:, 1:], data[:, 0] == 0, list(FEATURES))


def cover(x: np.ndarray, bad: np.ndarray, names: Sequence[str], purity: float = 0.9,
          most_conditions: int = 3) -> list[list[Condition]]:
    """Sequential covering: grow a rule, prune it, drop what it covers, and start again.

    Ends when the best rule is right about fewer than ``purity`` of the texts
    that it covers in the pruning part.
    """
    order = np.lexsort((*x.T, bad))
    x, bad = x[order], bad[order]
    pruning = np.arange(len(x)) % 3 == 2
    rules: list[list[Condition]] = []
    left = np.ones(len(x), bool)
    while (left & bad & ~pruning).any():
        rule = _grow(x[left & ~pruning], bad[left & ~pruning], names, most_conditions)
        check, truth = x[left & pruning], bad[left & pruning]

        def worth(r: list[Condition]) -> float:
            hit = _covers(r, check, names)
            return (truth[hit].sum() - (~truth[hit]).sum()) / max(hit.sum(), 1)

        while len(rule) > 1 and worth(rule[:-1]) >= worth(rule):
            rule = rule[:-1]
        hit = _covers(rule, check, names)
        if not rule or not hit.any() or truth[hit].mean() < purity:
            break
        rules.append(rule)
        left &= ~_covers(rule, x, names)
    return rules


def _covers(rule: list[Condition], x: np.ndarray, names: Sequence[str]) -> np.ndarray:
    hit = np.ones(len(x), bool)
    for c in rule:
        v = x[:, names.index(c.feature)]
        hit &= (v > c.threshold) if c.above else (v <= c.threshold)
    return hit


def _grow(x: np.ndarray, bad: np.ndarray, names: Sequence[str], most: int) -> list[Condition]:
    """Add the threshold with the largest information gain until the rule is pure."""
    rule: list[Condition] = []
    while len(rule) < most and bad.any() and not bad.all():
        before = math.log2(bad.mean())
        best, chosen = 0.0, None
        for k, name in enumerate(names):
            cuts = np.unique(np.quantile(x[:, k], np.linspace(0, 1, 201)))
            for t in (cuts[:-1] + cuts[1:]) / 2:
                for above in (True, False):
                    hit = x[:, k] > t if above else x[:, k] <= t
                    p = int(bad[hit].sum())
                    if p and (gain := p * (math.log2(p / hit.sum()) - before)) > best:
                        best, chosen = gain, Condition(name, above, float(t))
        if chosen is None:
            break
        rule.append(chosen)
        hit = _covers([chosen], x, names)
        x, bad = x[hit], bad[hit]
    return rule


def verdict(rules: list[list[Condition]]) -> Column:
    """True where a text is kept: the base rule, then each learned rule in order, else keep."""
    out = F.when(base_failed(), False)
    for rule in rules:
        tests = [f"{FEATURES[c.feature]} {'>' if c.above else '<='} {c.threshold!r}D" for c in rule]
        out = out.when(F.expr(" AND ".join(f"({t})" for t in tests)), False)
    return out.otherwise(True)


def judge(docs: DataFrame, rules: list[list[Condition]], id_column: str = "doc_id",
          text_column: str = "text") -> DataFrame:
    """Per row: id, the counts, ``base_failed`` and ``kept``."""
    narrow = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return measure(narrow).select(
        F.col("row.id").alias(id_column),
        *[f"stats.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        base_failed().alias("base_failed"), verdict(rules).alias("kept"))


def keep_good(docs: DataFrame, rules: list[list[Condition]], text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` that the rules keep, with their columns unchanged."""
    return measure(docs, text_column).filter(verdict(rules)).select("row.*")
