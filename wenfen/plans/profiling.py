"""Corpus profiling jobs: feeds, duplicates, lengths, stop lists, vocabulary use.

Token statistics aggregate exploded token arrays with map-side partial
counts first, so joins against word lists run over distinct tokens rather
than token occurrences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import feed_key, held_out, hours_between, is_blank, md5_prefix_hex, utc_day
from ..operators import vocabulary as V
from ..operators.ranking import rank_within_groups, top_k_salted
from ..session import run_folder, stored
from ..sources import wordlists
from .context import Corpus
from .preparation import INGEST_TEST_SQL, INGEST_TRAIN_SQL, MAX_LEN, SQL_WS, training_vocabulary

HAN = r"\p{IsHan}"


def corpus_profile_by_feed(spark: SparkSession, folder: str) -> DataFrame:
    c = Corpus(spark, folder)
    raw = c.tables.news_train.withColumn("feed_key", feed_key("feed"))
    whole = raw.groupBy("feed_key").agg(F.count(F.lit(1)).alias("rows"))
    distinct_rows = (
        raw.select("feed_key", "id", "text", "label", "feed", "published_at", "fetched_at")
        .distinct()
        .groupBy("feed_key")
        .agg(F.count(F.lit(1)).alias("distinct_rows"))
    )
    late = F.col("published_at").isNotNull() & (hours_between("fetched_at", "published_at") > 72)
    stats = raw.groupBy("feed_key").agg(
        F.countDistinct("id").alias("ids"),
        F.sum(is_blank("text").cast("long")).alias("empty_texts"),
        F.sum(late.cast("long")).alias("late_rows"),
        F.max(F.char_length("text")).cast("int").alias("max_chars"),
        F.avg(F.char_length("text")).alias("mean_chars"),
    )
    # null feeds form their own group, so the per-feed parts join null-safely
    d = distinct_rows.withColumnRenamed("feed_key", "d_key")
    s = stats.withColumnRenamed("feed_key", "s_key")
    return (
        whole.join(d, whole.feed_key.eqNullSafe(d.d_key), "left")
        .join(s, whole.feed_key.eqNullSafe(s.s_key), "left")
        .select(
            F.col("feed_key").alias("feed"),
            F.col("rows").cast("bigint").alias("rows"),
            F.col("ids").cast("bigint").alias("ids"),
            (F.col("rows") - F.col("distinct_rows")).cast("bigint").alias("repeated_rows"),
            F.col("empty_texts").cast("bigint").alias("empty_texts"),
            F.col("late_rows").cast("bigint").alias("late_rows"),
            "max_chars",
            "mean_chars",
        )
    )


def normalize_feeds(spark: SparkSession, folder: str) -> DataFrame:
    c = Corpus(spark, folder)
    rows = c.tables.news_train.select("feed", "id", F.lit(1).alias("tr"), F.lit(0).alias("te")).unionByName(
        c.tables.news_test.select("feed", "id", F.lit(0).alias("tr"), F.lit(1).alias("te"))
    )
    return (
        rows.withColumn("key", feed_key("feed"))
        .groupBy("key")
        .agg(
            (F.countDistinct("feed") + F.max(F.col("feed").isNull().cast("int"))).cast("int").alias("spellings"),
            F.sum("tr").cast("bigint").alias("train_rows"),
            F.sum("te").cast("bigint").alias("test_rows"),
            F.countDistinct("id").cast("bigint").alias("distinct_ids"),
        )
        .withColumnRenamed("key", "feed")
    )


def duplicate_texts(spark: SparkSession, folder: str) -> DataFrame:
    c = Corpus(spark, folder)
    texts = c.train.select("id", "text", F.lit(1).alias("tr")).unionByName(
        c.test.select("id", "text", F.lit(0).alias("tr"))
    ).filter(F.col("text") != "")
    # group on the 128-bit digest, not on the text itself, to keep the shuffle key small
    keyed = texts.select(F.md5("text").alias("text_md5"), "id", "tr")
    return (
        keyed.groupBy("text_md5")
        .agg(
            F.countDistinct("id").alias("n_ids"),
            F.min("id").alias("min_id"),
            F.countDistinct(F.when(F.col("tr") == 1, F.col("id"))).alias("in_train"),
            F.countDistinct(F.when(F.col("tr") == 0, F.col("id"))).alias("in_test"),
        )
        .filter(F.col("n_ids") >= 2)
        .select(
            "text_md5",
            F.col("n_ids").cast("bigint"),
            "min_id",
            F.col("in_train").cast("bigint"),
            F.col("in_test").cast("bigint"),
        )
    )


def conflicting_labels(spark: SparkSession, folder: str) -> DataFrame:
    c = Corpus(spark, folder)
    keyed = c.train.select(F.md5("text").alias("text_md5"), "id", "label")
    per_label = keyed.groupBy("text_md5", "label").agg(F.count(F.lit(1)).alias("k"))
    # majority: most ids, ties to the smallest label -> max of (k, -label)
    return (
        per_label.groupBy("text_md5")
        .agg(
            F.sum("k").alias("n_ids"),
            F.sort_array(F.collect_list("label")).alias("labels"),
            F.max(F.struct(F.col("k"), (-F.col("label")).alias("neg"))).alias("best"),
        )
        .filter(F.size("labels") >= 2)
        .select(
            "text_md5",
            F.col("n_ids").cast("bigint"),
            "labels",
            (-F.col("best.neg")).cast("int").alias("majority"),
        )
    )


LENGTH_BUCKETS = [0, 1, 8, 16, 32, 64, 128, 256, 512]


def length_distribution(spark: SparkSession, folder: str) -> DataFrame:
    c = Corpus(spark, folder)
    lengths = c.train_tokens().select(F.size("tokens").alias("len"))
    bucket = F.lit(0)
    for lo in LENGTH_BUCKETS[1:]:
        bucket = F.when(F.col("len") >= lo, F.lit(lo)).otherwise(bucket)
    per = lengths.groupBy(bucket.alias("lo")).agg(
        F.count(F.lit(1)).alias("docs"),
        F.sum("len").alias("tokens"),
        F.sum(F.greatest(F.col("len") - MAX_LEN, F.lit(0))).alias("truncated"),
    )
    all_buckets = spark.range(1).select(F.explode(F.array(*[F.lit(b) for b in LENGTH_BUCKETS])).alias("lo"))
    return all_buckets.join(per, "lo", "left").select(
        F.col("lo").cast("int"),
        F.coalesce("docs", F.lit(0)).cast("bigint").alias("docs"),
        F.coalesce("tokens", F.lit(0)).cast("bigint").alias("tokens"),
        F.coalesce("truncated", F.lit(0)).cast("bigint").alias("truncated"),
    )


def segmented_counts(c: Corpus) -> DataFrame:
    docs = c.train.select("id", c.training_prep.tokens("text", remove_stop=False).alias("tokens"))
    return V.token_counts(docs)


def stopword_coverage(spark: SparkSession, folder: str) -> DataFrame:
    c = Corpus(spark, folder)
    counts = stored(segmented_counts(c), "token_counts")  # read for the total and for each list
    stop = c.stop_lists
    union = stop.filter(F.col("list_name").isin(list(wordlists.TRAINING_LISTS))).select(
        F.lit("union").alias("list_name"), "token"
    ).distinct()
    lists = stop.unionByName(union)
    words = lists.groupBy("list_name").agg(F.count(F.lit(1)).alias("words"))
    removed = lists.join(counts, "token").groupBy("list_name").agg(F.sum("n").alias("removed"))
    total = counts.agg(F.sum("n")).first()[0] or 0
    return words.join(removed, "list_name", "left").select(
        "list_name",
        F.col("words").cast("bigint"),
        F.coalesce("removed", F.lit(0)).cast("bigint").alias("removed"),
        F.try_divide(F.coalesce("removed", F.lit(0)).cast("double"), F.lit(total)).alias("share"),
    )


def stop_list_overlap(spark: SparkSession, folder: str) -> DataFrame:
    c = Corpus(spark, folder)
    stop = c.stop_lists
    sizes = stop.groupBy("list_name").agg(F.count(F.lit(1)).alias("size"))
    a = sizes.select(F.col("list_name").alias("list_a_name"), F.col("size").alias("size_a"))
    b = sizes.select(F.col("list_name").alias("list_b_name"), F.col("size").alias("size_b"))
    pairs = a.join(b, F.col("list_a_name") < F.col("list_b_name"))  # five names: ten pairs
    shared = (
        stop.alias("x")
        .join(stop.alias("y"), (F.col("x.token") == F.col("y.token")) & (F.col("x.list_name") < F.col("y.list_name")))
        .groupBy(F.col("x.list_name").alias("list_a_name"), F.col("y.list_name").alias("list_b_name"))
        .agg(F.count(F.lit(1)).alias("shared"))
    )
    out = pairs.join(shared, ["list_a_name", "list_b_name"], "left").withColumn(
        "shared", F.coalesce("shared", F.lit(0)).cast("bigint")
    )
    return out.select(
        "list_a_name",
        "list_b_name",
        "shared",
        (F.col("shared") / (F.col("size_a") + F.col("size_b") - F.col("shared"))).alias("jaccard"),
    )


def oov_rate_by_feed(spark: SparkSession, folder: str) -> DataFrame:
    c = Corpus(spark, folder)
    vocab = training_vocabulary(c).select("token", F.lit(1).alias("known"))
    docs = c.test_tokens().select("id", "feed", "tokens")
    per_feed_docs = docs.groupBy("feed").agg(F.countDistinct("id").alias("docs"))
    per_token = docs.select("feed", F.explode("tokens").alias("token")).groupBy("feed", "token").agg(
        F.count(F.lit(1)).alias("n")
    )
    stats = (
        per_token.join(vocab, "token", "left")
        .groupBy("feed")
        .agg(F.sum("n").alias("tokens"), F.sum(F.when(F.col("known").isNull(), F.col("n")).otherwise(0)).alias("unknown"))
    )
    st = stats.withColumnRenamed("feed", "s_feed")
    return per_feed_docs.join(st, per_feed_docs.feed.eqNullSafe(st.s_feed), "left").select(
        "feed",
        F.col("docs").cast("bigint"),
        F.coalesce("tokens", F.lit(0)).cast("bigint").alias("tokens"),
        F.coalesce("unknown", F.lit(0)).cast("bigint").alias("unknown"),
        F.try_divide(F.col("unknown").cast("double"), F.col("tokens")).alias("rate"),
    )


def vocabulary_drift(spark: SparkSession, folder: str, top: int = 200, min_total: int = 20) -> DataFrame:
    c = Corpus(spark, folder)
    tr = V.token_counts(c.train_tokens()).withColumnRenamed("n", "train")
    te = V.token_counts(c.test_tokens()).withColumnRenamed("n", "test")
    both = tr.join(te, "token", "full_outer").select(
        "token", F.coalesce("train", F.lit(0)).alias("train"), F.coalesce("test", F.lit(0)).alias("test")
    )
    totals = both.agg(F.sum("train"), F.sum("test"), F.count(F.lit(1))).first()
    t_train, t_test, v = float(totals[0] or 0), float(totals[1] or 0), float(totals[2] or 0)
    lift = F.log((F.col("test") + 1) / F.lit(t_test + v)) - F.log((F.col("train") + 1) / F.lit(t_train + v))
    kept = both.filter(F.col("train") + F.col("test") >= min_total).withColumn("lift", lift)
    return kept.orderBy(F.abs("lift").desc(), F.col("token").asc()).limit(top).select(
        "token", F.col("train").cast("bigint"), F.col("test").cast("bigint"), "lift"
    )


def top_terms_by_class(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    c = Corpus(spark, folder)
    docs = c.train_tokens().select("id", "label", "tokens")
    n_docs = docs.count()
    # terms are counted inside their articles, so only partial counts by topic and term are shuffled
    terms = docs.select("label", F.inline(V.term_counts("tokens"))).filter(F.char_length("token") > 1)
    tf = stored(terms.groupBy("label", "token").agg(F.count("*").alias("docs"), F.sum("tf").alias("tf")), "topic_terms")
    df_ = tf.groupBy("token").agg(F.sum("docs").alias("df"))
    scored = tf.join(df_, "token").select(
        "label", "token", (F.col("tf") * F.log(F.lit(float(n_docs)) / F.col("df"))).alias("score")
    )
    # a topic can hold a large share of the corpus: rank in salted parts, then over the survivors
    ranked = top_k_salted(scored, ["label"], [F.col("score").desc(), F.col("token").asc()], k, item="token")
    return ranked.select("label", "rank", "token", "score")


def unknown_han_chars(spark: SparkSession, folder: str, top: int = 500) -> DataFrame:
    c = Corpus(spark, folder)
    docs = c.train.select("id", c.training_prep.tokens("text", remove_stop=False).alias("tokens"))
    singles = docs.select("id", F.explode("tokens").alias("token")).filter(F.regexp_like("token", F.lit(f"^{HAN}$")))
    dictionary = wordlists.clean_dictionary(c.tables.seg_dict).select(F.col("word").alias("token"))
    per_doc = singles.groupBy("token", "id").agg(F.count(F.lit(1)).alias("k"))
    stats = per_doc.groupBy("token").agg(F.sum("k").alias("n"), F.count(F.lit(1)).alias("docs"))
    return (
        stats.join(dictionary, "token", "left_anti")
        .orderBy(F.col("n").desc(), F.col("token").asc())
        .limit(top)
        .select("token", F.col("n").cast("bigint"), F.col("docs").cast("bigint"))
    )


def dictionary_coverage(spark: SparkSession, folder: str) -> DataFrame:
    c = Corpus(spark, folder)
    docs = c.train.select("feed", c.training_prep.tokens("text", remove_stop=False).alias("tokens"))
    # a feed without any token keeps one row with a null token
    per = docs.select("feed", F.explode_outer("tokens").alias("token")).groupBy("feed", "token").agg(
        F.count(F.lit(1)).alias("n")
    )
    dictionary = wordlists.clean_dictionary(c.tables.seg_dict).select(
        F.col("word").alias("token"), F.lit(True).alias("in_dict")
    )
    han = F.char_length(F.regexp_replace("token", f"[^{HAN}]", ""))
    j = per.join(dictionary, "token", "left").withColumn("han", han * F.col("n"))
    stats = j.groupBy("feed").agg(
        F.coalesce(F.sum("han"), F.lit(0)).alias("han_chars"),
        F.sum(F.when(F.col("in_dict"), F.col("han")).otherwise(0)).alias("covered"),
    )
    return stats.select(
        "feed",
        F.col("han_chars").cast("bigint"),
        F.col("covered").cast("bigint"),
        F.try_divide(F.col("covered").cast("double"), F.col("han_chars")).alias("coverage"),
    )


def balanced_training_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Equal count per topic, chosen by text hash; ranks are exact even for a huge topic."""
    c = Corpus(spark, folder)
    rows = c.train.filter(~held_out("text")).select("id", "label", md5_prefix_hex("text", 16).alias("key"))
    m = rows.groupBy("label").count().agg(F.min("count")).first()[0] or 0
    ranked = rank_within_groups(rows, ["label"], ["key", "id"])
    return ranked.filter(F.col("rank") <= m).select("id", "label")


def partitioned_corpus_export(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Publish the clean corpus partitioned by feed and month; reruns replace the partitions."""
    c = Corpus(spark, folder)
    target = target or f"{run_folder(spark, 'corpus_export')}/corpus"
    export_corpus(c.train, target)
    return read_export(spark, target)


def month_of(ts) -> F.Column:
    return F.trunc(utc_day(ts), "month")


def export_corpus(clean: DataFrame, target: str) -> None:
    """Write the corpus partitioned by (feed, month), replacing only the partitions it writes.

    Rows are range-partitioned on (feed, month, id) first, so each task
    holds a contiguous key range and writes into one or two partition
    folders; a large feed spreads over many tasks instead of every task
    writing a small file into every folder.
    """
    spark = clean.sparkSession
    n_parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    out = clean.select("id", "text", "label", F.col("feed").alias("feed_name"), "feed", month_of("published_at").alias("month"), "fetched_at")
    (
        out.repartitionByRange(n_parts, "feed", "month", "id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("feed", "month")
        .parquet(target)
    )


def read_export(spark: SparkSession, target: str) -> DataFrame:
    schema = "id bigint, text string, label int, feed_name string, fetched_at timestamp, feed string, month date"
    rows = spark.read.schema(schema).parquet(target)
    return rows.select("id", "text", "label", F.col("feed_name").alias("feed"), "month", "fetched_at")


# Feed key (trimmed of Unicode white space, lower-cased) in DuckDB SQL.
_SQL_FEED = "lower(regexp_replace(feed, '^WS+|WS+$', '', 'g'))".replace("WS", SQL_WS)

# Reference SQL (DuckDB): raw training rows profiled per feed.
CORPUS_PROFILE_SQL = (
    r"""
WITH raw AS (SELECT *, FEEDKEY AS fk FROM news_train),
d AS (SELECT fk, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM raw) GROUP BY fk)
SELECT r.fk AS feed, count(*) AS rows, count(DISTINCT id) AS ids,
       count(*) - any_value(d.distinct_rows) AS repeated_rows,
       sum(CASE WHEN text IS NULL OR regexp_full_match(text, 'WS*') THEN 1 ELSE 0 END)::BIGINT AS empty_texts,
       sum(CASE WHEN published_at IS NOT NULL
                 AND epoch_us(fetched_at) - epoch_us(published_at) > 72 * 3600000000 THEN 1 ELSE 0 END)::BIGINT
         AS late_rows,
       max(length(text))::INTEGER AS max_chars,
       avg(length(text)) AS mean_chars
FROM raw r JOIN d ON r.fk IS NOT DISTINCT FROM d.fk
GROUP BY r.fk
""".replace("FEEDKEY", _SQL_FEED).replace("WS", SQL_WS)
)

# Reference SQL (DuckDB): feed spellings and row counts over both raw tables.
NORMALIZE_FEEDS_SQL = (
    r"""
WITH rows AS (
  SELECT feed, id, 1 AS tr, 0 AS te FROM news_train
  UNION ALL SELECT feed, id, 0, 1 FROM news_test
)
SELECT FEEDKEY AS feed,
       (count(DISTINCT feed) + max(CASE WHEN feed IS NULL THEN 1 ELSE 0 END))::INTEGER AS spellings,
       sum(tr)::BIGINT AS train_rows, sum(te)::BIGINT AS test_rows, count(DISTINCT id) AS distinct_ids
FROM rows GROUP BY 1
""".replace("FEEDKEY", _SQL_FEED)
)

# Reference SQL (DuckDB): texts held by two or more ids across both clean corpora.
DUPLICATE_TEXTS_SQL = (
    "WITH tr AS (" + INGEST_TRAIN_SQL + "),\nte AS (" + INGEST_TEST_SQL + "),\n"
    + r"""
t AS (SELECT id, text, 1 AS is_tr FROM tr UNION ALL SELECT id, text, 0 FROM te)
SELECT md5(text) AS text_md5, count(DISTINCT id) AS n_ids, min(id) AS min_id,
       count(DISTINCT id) FILTER (WHERE is_tr = 1) AS in_train,
       count(DISTINCT id) FILTER (WHERE is_tr = 0) AS in_test
FROM t WHERE text <> ''
GROUP BY md5(text) HAVING count(DISTINCT id) >= 2
"""
)

# Reference SQL (DuckDB): identical training texts carrying different labels.
CONFLICTING_LABELS_SQL = (
    "WITH tr AS (" + INGEST_TRAIN_SQL + "),\n"
    + r"""
pl AS (SELECT md5(text) AS text_md5, label, count(*) AS k FROM tr GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY text_md5 ORDER BY k DESC, label) AS rn FROM pl)
SELECT text_md5, sum(k)::BIGINT AS n_ids, list_sort(list(label)) AS labels,
       max(CASE WHEN rn = 1 THEN label END) AS majority
FROM ranked GROUP BY text_md5 HAVING count(*) >= 2
"""
)

# Reference SQL (DuckDB): a class-balanced sample of the training side by text hash.
BALANCED_SAMPLE_SQL = (
    "WITH tr AS (" + INGEST_TRAIN_SQL + "),\n"
    + r"""
s AS (SELECT id, label, substr(md5(text), 1, 16) AS key FROM tr
      WHERE ('0x' || substr(md5(text), 1, 8))::BIGINT % 5 <> 0),
m AS (SELECT min(n) AS m FROM (SELECT label, count(*) AS n FROM s GROUP BY label)),
r AS (SELECT id, label, row_number() OVER (PARTITION BY label ORDER BY key, id) AS rk FROM s)
SELECT id, label FROM r, m WHERE rk <= m.m
"""
)

# Reference SQL (DuckDB): the exported corpus as it reads back.
PARTITIONED_EXPORT_SQL = (
    "WITH tr AS (" + INGEST_TRAIN_SQL + ")\n"
    + r"""
SELECT id, text, label, feed, date_trunc('month', (published_at AT TIME ZONE 'UTC'))::DATE AS month, fetched_at
FROM tr
"""
)
