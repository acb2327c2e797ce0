"""Label maintenance: annotator verdicts upserted over the ingested labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import run_folder
from ..sources.corpus import clean_train
from ..sources.current import CurrentTable
from .context import Corpus
from .preparation import INGEST_TRAIN_SQL


LABEL_SCHEMA = "id bigint, label int, origin string, updated_at timestamp"


def verdict_order() -> list:
    """The latest verdict counts; at one instant a label beats a retraction and the smallest label wins."""
    return [F.col("updated_at").desc_nulls_last(), F.col("label").isNull(), F.col("label")]


def final_verdicts(updates: DataFrame) -> DataFrame:
    """(id, label, updated_at): latest verdict per id; at a tie non-null beats null, then smallest label."""
    w = Window.partitionBy("id").orderBy(*verdict_order())
    return (
        updates.select("id", "label", "updated_at")
        .withColumn("_rn", F.row_number().over(w))
        .filter("_rn = 1")
        .drop("_rn")
    )


def merge_labels(base: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Upsert verdicts into (id, label[, origin, updated_at]); a null verdict deletes the id."""
    if "origin" not in base.columns:
        base = base.select(
            "id", "label", F.lit("base").alias("origin"), F.lit(None).cast("timestamp").alias("updated_at")
        )
    v = verdicts.select("id", F.col("label").alias("v_label"), F.col("updated_at").alias("v_at"))
    merged = base.join(v, "id", "full_outer")
    has_v = F.col("v_at").isNotNull()
    return merged.filter(~has_v | F.col("v_label").isNotNull()).select(
        "id",
        F.when(has_v, F.col("v_label")).otherwise(F.col("label")).alias("label"),
        F.when(has_v, F.lit("update")).otherwise(F.col("origin")).alias("origin"),
        F.when(has_v, F.col("v_at")).otherwise(F.col("updated_at")).alias("updated_at"),
    )


def current_labels(c: Corpus) -> DataFrame:
    return merge_labels(c.train.select("id", "label"), final_verdicts(c.tables.label_updates))


def update_labels(table: str, base: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge base labels (id, label) and verdicts into the label table at `table`; returns the current labels.

    The table stays between calls. Verdicts replace labels or, where null,
    delete them; a base label is inserted where its id has none, and follows a
    changed base label only as long as no verdict exists. Merging the same rows
    again changes nothing.
    """
    as_base = F.col("updated_at").isNull()
    newest_base = F.when(as_base, ~F.col("arriving"))
    latest, *ties = verdict_order()
    labels = CurrentTable(base.sparkSession, table, LABEL_SCHEMA, [latest, newest_base, *ties])
    known = labels.read().filter(as_base).select("id", "label")
    fresh = base.select("id", "label").join(known, ["id", "label"], "left_anti")
    rows = fresh.select("id", "label", F.lit("base").alias("origin"), F.lit(None).cast("timestamp").alias("updated_at"))
    labels.merge(rows.unionByName(updates.select("id", "label", F.lit("update").alias("origin"), "updated_at")))
    return labels.read().filter(F.col("label").isNotNull())


def apply_label_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Current label of every article: annotator verdicts merged into the ingested labels."""
    c = Corpus(spark, folder)
    return update_labels(f"{run_folder(spark, 'labels')}/current", c.train, c.tables.label_updates)


RUN_LABEL_SCHEMA = "id bigint, label int, updated_at timestamp, run int"


class RunLabels:
    """Current labels that stay between runs, each with the run that brought its verdict (0: none did).

    Deliveries may come late or twice: the latest verdict holds whichever run
    brings it, one that retracts a label keeps older ones from restoring it, and
    only buckets that a delivery changes are written.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = CurrentTable(spark, path, RUN_LABEL_SCHEMA, verdict_order())

    def start(self, base: DataFrame) -> int:
        """Begin with labels (id, label) that no verdict has judged."""
        return self.table.merge(base.select("id", "label", F.lit(None).cast("timestamp").alias("updated_at"), F.lit(0).alias("run")))

    def merge(self, verdicts: DataFrame, run: int) -> int:
        """Bring in verdicts (id, label, updated_at); returns how many buckets changed."""
        return self.table.merge(verdicts.select("id", "label", "updated_at", F.lit(run).alias("run")))

    def read(self) -> DataFrame:
        return self.table.read().filter(F.col("label").isNotNull())


def training_set_before(articles: DataFrame, updates: DataFrame, start) -> DataFrame:
    """(id, text, label, fetched_at) as the training set stood at a moment: what arrived later does not exist."""
    clean = clean_train(articles.filter(F.col("fetched_at") < start))[0]
    labels = merge_labels(clean.select("id", "label"), final_verdicts(updates.filter(F.col("updated_at") < start)))
    return clean.select("id", "text", "fetched_at").join(labels.select("id", "label"), "id").select("id", "text", "label", "fetched_at")


def rebuild_training_set(spark: SparkSession, folder: str) -> DataFrame:
    """The training set of every earlier scoring run, as it stood when the run began; one table per run is written."""
    c = Corpus(spark, folder)
    root = run_folder(spark, "training_sets")
    starts = c.tables.prior_predictions.groupBy("run").agg(F.min("scored_at").alias("start")).orderBy("run").collect()
    schema = "run string, id bigint, text string, label int, fetched_at timestamp"
    for i, r in enumerate(starts):
        rows = training_set_before(c.tables.news_train, c.tables.label_updates, F.lit(r["start"]))
        rows.select(F.lit(r["run"]).alias("run"), "*").write.parquet(f"{root}/{i}")
    return spark.read.schema(schema).parquet(*(f"{root}/{i}" for i in range(len(starts)))) if starts else spark.createDataFrame([], schema)


def annotator_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Per annotator: verdicts, ids judged, verdicts equal to the id's final label."""
    c = Corpus(spark, folder)
    rows = c.tables.label_updates.select("id", "label", "annotator", "updated_at").distinct()
    final = final_verdicts(rows).select("id", F.col("label").alias("final"))
    j = rows.join(final, "id", "left")
    return j.groupBy("annotator").agg(
        F.count(F.lit(1)).alias("verdicts"),
        F.countDistinct("id").alias("ids"),
        F.sum(F.when(F.col("final").isNotNull() & (F.col("label") == F.col("final")), 1).otherwise(0))
        .cast("bigint")
        .alias("kept"),
    ).select("annotator", "verdicts", "ids", "kept", (F.col("kept") / F.col("verdicts")).alias("agreement"))


def label_balance(spark: SparkSession, folder: str) -> DataFrame:
    c = Corpus(spark, folder)
    train_ids = c.train.select("id", "label")
    before = train_ids.groupBy("label").agg(F.count(F.lit(1)).alias("before"))
    after_rows = current_labels(c).join(train_ids.select("id"), "id", "left_semi")
    after = after_rows.groupBy("label").agg(F.count(F.lit(1)).alias("after"))
    labels = c.class_names()
    out = (
        labels.join(before, "label", "left")
        .join(after, "label", "left")
        .select(
            "label",
            "name",
            F.coalesce("before", F.lit(0)).cast("bigint").alias("before"),
            F.coalesce("after", F.lit(0)).cast("bigint").alias("after"),
        )
    )
    w = Window.partitionBy()  # ten rows: one per topic
    return out.withColumn("share", F.col("after") / F.sum("after").over(w))


# Reference SQL (DuckDB): current label per id over views news_train and label_updates.
CURRENT_LABELS_SQL = (
    "WITH clean AS (" + INGEST_TRAIN_SQL + "),\n"
    + r"""
base AS (SELECT id, label FROM clean),
v AS (
  SELECT id, label, updated_at FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, label IS NULL, label) AS rn
    FROM label_updates) WHERE rn = 1
)
SELECT coalesce(b.id, v.id) AS id,
       CASE WHEN v.id IS NOT NULL THEN v.label ELSE b.label END AS label,
       CASE WHEN v.id IS NOT NULL THEN 'update' ELSE 'base' END AS origin,
       v.updated_at AS updated_at
FROM base b FULL OUTER JOIN v ON b.id = v.id
WHERE v.id IS NULL OR v.label IS NOT NULL
"""
)

# Reference SQL (DuckDB): per annotator, verdicts and how many match the final label.
ANNOTATOR_AGREEMENT_SQL = r"""
WITH rows AS (SELECT DISTINCT id, label, annotator, updated_at FROM label_updates),
final AS (
  SELECT id, label AS final FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, label IS NULL, label) AS rn
    FROM rows) WHERE rn = 1
)
SELECT annotator, count(*) AS verdicts, count(DISTINCT r.id) AS ids,
       sum(CASE WHEN f.final IS NOT NULL AND r.label = f.final THEN 1 ELSE 0 END)::BIGINT AS kept,
       sum(CASE WHEN f.final IS NOT NULL AND r.label = f.final THEN 1 ELSE 0 END) / count(*) AS agreement
FROM rows r LEFT JOIN final f ON r.id = f.id
GROUP BY annotator
"""

# Reference SQL (DuckDB): training labels per topic before and after annotator updates.
LABEL_BALANCE_SQL = (
    "WITH cur AS (" + CURRENT_LABELS_SQL + "),\n"
    "clean AS (" + INGEST_TRAIN_SQL + "),\n"
    + r"""
before AS (SELECT label, count(*) AS n FROM clean GROUP BY label),
after AS (SELECT c.label, count(*) AS n FROM cur c JOIN clean t ON c.id = t.id GROUP BY c.label)
SELECT k.label, k.name, coalesce(b.n, 0)::BIGINT AS before, coalesce(a.n, 0)::BIGINT AS after,
       coalesce(a.n, 0) / sum(coalesce(a.n, 0)) OVER () AS share
FROM class_names k LEFT JOIN before b ON k.label = b.label LEFT JOIN after a ON k.label = a.label
"""
)
