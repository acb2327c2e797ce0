"""Scoring-run evaluation: accuracy, per-class metrics, agreement, confusion."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_predictions(prior: DataFrame, run: str | None = None) -> DataFrame:
    """(run, id, label): per run and id the row with the latest scored_at (label may be null)."""
    df = prior if run is None else prior.filter(F.col("run") == run)
    return df.groupBy("run", "id").agg(F.max_by("label", "scored_at").alias("label"))


def per_class_metrics(pairs: DataFrame, classes=range(1, 11)) -> DataFrame:
    """pairs(run, gold, pred) -> (run, label, support, precision, recall, f1, accuracy)."""
    correct = (F.col("pred") == F.col("gold")) & F.col("pred").isNotNull()
    acc = pairs.groupBy("run").agg((F.sum(correct.cast("long")) / F.count(F.lit(1))).alias("accuracy"))
    gold_n = pairs.groupBy("run", F.col("gold").alias("label")).agg(
        F.count(F.lit(1)).alias("support"), F.sum(correct.cast("long")).alias("tp")
    )
    pred_n = (
        pairs.filter(F.col("pred").isNotNull())
        .groupBy("run", F.col("pred").alias("label"))
        .agg(F.count(F.lit(1)).alias("predicted"))
    )
    class_list = F.array(*[F.lit(int(c)) for c in classes])
    grid = acc.select("run", F.explode(class_list).alias("label"))  # runs x classes: a handful of rows
    m = grid.join(gold_n, ["run", "label"], "left").join(pred_n, ["run", "label"], "left").join(acc, "run")
    tp = F.coalesce("tp", F.lit(0))
    precision = F.try_divide(tp.cast("double"), F.col("predicted"))
    recall = F.try_divide(tp.cast("double"), F.col("support"))
    out = m.select(
        "run",
        "label",
        F.coalesce("support", F.lit(0)).cast("bigint").alias("support"),
        precision.alias("precision"),
        recall.alias("recall"),
        "accuracy",
    )
    f1 = F.try_divide(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))
    return out.select("run", "label", "support", "precision", "recall", f1.alias("f1"), "accuracy")


def agreement(a: DataFrame, b: DataFrame, run_a: str, run_b: str) -> DataFrame:
    """Agreement and Cohen's kappa of two (id, label) frames with non-null labels."""
    j = a.select("id", F.col("label").alias("la")).join(b.select("id", F.col("label").alias("lb")), "id", "full_outer")
    both = F.col("la").isNotNull() & F.col("lb").isNotNull()
    counts = j.agg(
        F.sum(both.cast("long")).alias("n_both"),
        F.sum((F.col("la").isNotNull() & F.col("lb").isNull()).cast("long")).alias("only_a"),
        F.sum((F.col("la").isNull() & F.col("lb").isNotNull()).cast("long")).alias("only_b"),
        F.sum((both & (F.col("la") == F.col("lb"))).cast("long")).alias("agree"),
    )
    pairs = j.filter(both)
    ma = pairs.groupBy(F.col("la").alias("label")).agg(F.count(F.lit(1)).alias("na"))
    mb = pairs.groupBy(F.col("lb").alias("label")).agg(F.count(F.lit(1)).alias("nb"))
    pe_num = ma.join(mb, "label").agg(F.sum(F.col("na").cast("double") * F.col("nb")).alias("pe_num"))
    # both sides are single-row aggregates, paired on a constant key
    r = counts.withColumn("_k", F.lit(1)).join(pe_num.withColumn("_k", F.lit(1)), "_k", "left")
    agreement_ = F.try_divide(F.col("agree").cast("double"), F.col("n_both"))
    pe = F.try_divide(F.coalesce("pe_num", F.lit(0.0)), F.col("n_both").cast("double") * F.col("n_both"))
    return r.select(
        F.lit(run_a).alias("run_a"),
        F.lit(run_b).alias("run_b"),
        F.coalesce("n_both", F.lit(0)).cast("bigint").alias("n_both"),
        F.coalesce("only_a", F.lit(0)).cast("bigint").alias("only_a"),
        F.coalesce("only_b", F.lit(0)).cast("bigint").alias("only_b"),
        F.coalesce("agree", F.lit(0)).cast("bigint").alias("agree"),
        agreement_.alias("agreement"),
        F.try_divide(agreement_ - pe, 1 - pe).alias("kappa"),
    )


def cross_tabulation(a: DataFrame, b: DataFrame) -> DataFrame:
    """(label_a, label_b, n, agreement, kappa) of two (id, label) frames over the ids in both.

    One row per pair of labels that occurs; agreement and Cohen's kappa are the
    same on every row, kappa being null if chance alone explains everything.
    """
    both = a.select("id", F.col("label").alias("label_a")).join(b.select("id", F.col("label").alias("label_b")), "id")
    pairs = both.groupBy("label_a", "label_b").agg(F.count(F.lit(1)).alias("n"))
    of_b = pairs.groupBy(F.col("label_b").alias("label_a")).agg(F.sum("n").cast("double").alias("in_b"))
    # summed over pairs, n times b's count of a's label is the product of both counts of every label
    sums = pairs.join(of_b, "label_a", "left").agg(
        F.sum("n").cast("double").alias("ids"),
        F.sum(F.when(F.col("label_a") == F.col("label_b"), F.col("n"))).cast("double").alias("equal"),
        F.sum(F.col("n") * F.coalesce("in_b", F.lit(0.0))).alias("chance"),
    )
    agreement_ = F.coalesce("equal", F.lit(0.0)) / F.col("ids")
    pe = F.col("chance") / (F.col("ids") * F.col("ids"))
    rates = sums.select(F.lit(1).alias("_k"), agreement_.alias("agreement"), F.try_divide(agreement_ - pe, 1 - pe).alias("kappa"))
    return pairs.withColumn("_k", F.lit(1)).join(F.broadcast(rates), "_k").drop("_k")


def confusion(pairs: DataFrame) -> DataFrame:
    return (
        pairs.filter(F.col("pred").isNotNull())
        .groupBy("run", "gold", F.col("pred").alias("predicted"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def top_k_per_group(df: DataFrame, group: list[str], order: list, k: int, rank_col: str = "rank") -> DataFrame:
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).filter(F.col(rank_col) <= k)
