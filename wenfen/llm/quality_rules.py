"""Quality rules learned as a decision list, applied as plain Spark expressions.

Text statistics are column expressions over each document's own row: no Python
runs on the executors and nothing is shuffled. Rules are conjunctions of
thresholds on these statistics. They are learned by sequential covering on a
bounded sample of labelled documents: grow the conjunction that best separates
bad documents, prune it on rows kept back, remove what it covers, repeat. The
result is one ordered conditional expression.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 5
#: Labelled documents that rules are learned from, at most; those with the smallest id hashes are taken.
FIT_ROWS = 20_000
#: Share of covered documents that must be bad, and their least number, for a rule to stay.
PURE, COVERED = 0.95, 5
MOST_RULES, MOST_TERMS, CUTS = 12, 3, 32

#: Shares and counts that rules may test, over the columns of `text_statistics`.
FEATURES = {
    "n_words": "n_words",
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbol_share": "n_symbols / greatest(word_chars, 1)",
    "dup_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
    "shout_share": "n_shouts / greatest(n_words, 1)",
    "distinct_share": "n_distinct / greatest(n_words, 1)",
}

#: (feature, "<=" or ">", threshold) terms that must all hold for a document to be dropped.
Rule = list[tuple[str, str, float]]


def text_statistics(docs: DataFrame) -> DataFrame:
    """`docs` (text, ...) with word_chars, n_words, n_lines, n_symbols, n_dup_lines, n_repeat_words, n_shouts, n_distinct.

    Words are runs of characters other than space and U+0009 to U+000D.
    n_repeat_words counts the words that lie in a five-word window which occurs
    more than once in the text. Null and empty texts have zeros throughout.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    solid = F.btrim(text, F.lit(" \t\n\x0b\f\r"))
    none = F.array().cast("array<string>")
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.btrim(x, F.lit(" \t\x0b\f\r"))) > 0)
    count = F.size("_words")
    windows = F.transform(
        F.sequence(F.lit(0), count - WINDOW), lambda i: F.xxhash64(*(F.get("_words", i + j) for j in range(WINDOW)))
    )
    # (hash, position) in order: equal windows lie side by side
    ordered = F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    again = F.filter(
        "_ordered",
        lambda x, i: (x["h"] == F.get("_ordered", i - 1)["h"]).eqNullSafe(True) | (x["h"] == F.get("_ordered", i + 1)["h"]).eqNullSafe(True),
    )
    covered = F.transform("_at", lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get("_at", i + 1) - p, F.lit(WINDOW))))
    return (
        docs.withColumn("_words", F.when(F.length(solid) > 0, F.split(solid, "[ \\t-\\r]+")).otherwise(none))
        .withColumn("_lines", lines)
        .withColumn("_windows", F.when(count >= WINDOW, windows))
        .withColumn("_ordered", F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), ordered))
        .withColumn("_at", F.sort_array(F.transform(again, lambda x: x["i"])))
        .withColumn("n_words", count.cast("long"))
        .withColumn("word_chars", F.length(F.array_join("_words", "")).cast("long"))
        .withColumn("n_lines", F.size("_lines").cast("long"))
        .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
        .withColumn("n_symbols", F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long"))
        .withColumn("n_repeat_words", F.coalesce(F.aggregate(covered, F.lit(0), lambda a, b: a + b), F.lit(0)).cast("long"))
        .withColumn("n_shouts", F.regexp_count(text, F.lit("!")).cast("long"))
        .withColumn("n_distinct", F.size(F.array_distinct("_words")).cast("long"))
        .drop("_words", "_lines", "_windows", "_ordered", "_at")
    )


def _holds(x: np.ndarray, names: list[str], rule: Rule) -> np.ndarray:
    ok = np.ones(len(x), dtype=bool)
    for name, sign, cut in rule:
        column = x[:, names.index(name)]
        ok &= column <= cut if sign == "<=" else column > cut
    return ok


def learn_rules(x: np.ndarray, bad: np.ndarray, names: list[str]) -> list[Rule]:
    """Sequential covering over rows of statistics; an empty list if nothing separates the bad rows."""
    rules: list[Rule] = []
    kept_back = np.arange(len(x)) % 3 == 0
    cuts = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, CUTS))) if len(x) else [] for f in range(len(names))]

    def precision(rule: Rule, rows: np.ndarray) -> float:
        hit = _holds(x, names, rule) & rows
        return (bad[hit].sum() + 1) / (hit.sum() + 2)

    left = np.ones(len(x), dtype=bool)
    while len(rules) < MOST_RULES and (left & bad).any():
        rule: Rule = []
        grow = left & ~kept_back
        while len(rule) < MOST_TERMS:
            held = grow & _holds(x, names, rule)
            base, best, term = np.log2((bad[held].sum() + 1) / (held.sum() + 2)), 1e-9, None
            for f, name in enumerate(names):
                for cut in cuts[f]:
                    for sign, hit in (("<=", x[:, f] <= cut), (">", x[:, f] > cut)):
                        hit = hit & held
                        found = bad[hit].sum()
                        gain = found * (np.log2((found + 1) / (hit.sum() + 2)) - base)
                        if gain > best:
                            best, term = gain, (name, sign, float(cut))
            if term is None:
                break
            rule.append(term)
        # leave out last terms that rows kept back do not support
        while len(rule) > 1 and precision(rule[:-1], left & kept_back) >= precision(rule, left & kept_back):
            rule.pop()
        hit = _holds(x, names, rule) & left if rule else np.zeros(len(x), dtype=bool)
        if hit.sum() < COVERED or bad[hit].mean() < PURE:
            break
        rules.append(rule)
        left &= ~hit
    return rules


def fit_rules(docs: DataFrame, labels: DataFrame, rows: int = FIT_ROWS) -> list[Rule]:
    """Learn from documents (doc_id, text) with a label (doc_id, quality); at most `rows` of them.

    An id with several labels counts as bad if any says so; null labels are left out.
    """
    chosen = (
        labels.filter("quality is not null and doc_id is not null")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(rows)
    )
    found = text_statistics(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))
    values = found.select((F.col("quality") <= 0).alias("bad"), *(F.expr(e).cast("double").alias(n) for n, e in FEATURES.items()))
    sample = values.orderBy(F.xxhash64(*values.columns)).limit(rows).collect()
    x = np.array([[r[n] for n in FEATURES] for r in sample], dtype=np.float64).reshape(-1, len(FEATURES))
    return learn_rules(x, np.array([r["bad"] for r in sample], dtype=bool), list(FEATURES))


def verdict(rules: list[Rule]) -> Column:
    """The number of the first rule that holds, from 1; null if none does."""
    out = F.lit(None).cast("int")
    for i, rule in reversed(list(enumerate(rules, 1))):
        held = F.lit(True)
        for name, sign, cut in rule:
            value = F.expr(FEATURES[name])
            held &= value <= cut if sign == "<=" else value > cut
        out = F.when(held, i).otherwise(out)
    return out


def rule_verdicts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """`docs` (doc_id, text) with statistics, base_failed, the rule that drops it, and kept.

    base_failed marks texts under ten words or with over a fifth of their words
    in repeated windows; they are dropped whatever the learned rules say.
    """
    found = text_statistics(docs).withColumn("rule", verdict(fit_rules(docs, labels)))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return found.withColumn("base_failed", failed).withColumn("kept", ~failed & F.col("rule").isNull())


def document_rules(spark, folder: str) -> DataFrame:
    """Statistics and verdict of every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return rule_verdicts(docs, spark.read.parquet(f"{folder}/labels.parquet")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "rule", "kept"
    )
