"""Jobs that score articles with the saved TextCNN and LSTM.

Serving preparation: tokenize, segment, drop the serving stop list, keep
the first 32 tokens, look them up in the saved word vectors. The whole
chain is one narrow stage after the ingest shuffle.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from ..operators import prepare as P
from ..operators import scoring as S
from ..operators.scoring import Scorer, WordVectors, load_params
from ..session import run_folder
from ..sources import stores
from .context import Corpus
from .labels import current_labels

MAX_LEN = 32


class Serving:
    """Saved models over one data folder, with the serving preparation."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.corpus = Corpus(spark, folder)

    @cached_property
    def vectors(self) -> WordVectors:
        return WordVectors.from_frame(self.corpus.word_vectors())

    def scorer(self, model: str) -> Scorer:
        return Scorer(model, load_params(self.corpus.tables.model_params, model), self.vectors, MAX_LEN)

    def tokens(self, df: DataFrame) -> DataFrame:
        return df.withColumn("tokens", self.corpus.serving_prep.tokens("text"))

    def scored(self, df: DataFrame, models=("textcnn",)) -> DataFrame:
        """Adds `<model>_logits` columns to a frame of (id, text, ...)."""
        out = self.tokens(df)
        for m in models:
            out = out.withColumn(f"{m}_logits", S.score_column(self.spark, "tokens", self.scorer(m)))
        return out


def predict_textcnn(spark: SparkSession, folder: str) -> DataFrame:
    s = Serving(spark, folder)
    return S.explode_classes(s.scored(s.corpus.test.select("id", "text")), "textcnn_logits")


def predict_lstm(spark: SparkSession, folder: str) -> DataFrame:
    s = Serving(spark, folder)
    return S.explode_classes(s.scored(s.corpus.test.select("id", "text"), ("lstm",)), "lstm_logits")


def textcnn_features(spark: SparkSession, folder: str) -> DataFrame:
    s = Serving(spark, folder)
    docs = s.tokens(s.corpus.test.select("id", "text"))
    return docs.select("id", S.score_column(spark, "tokens", s.scorer("textcnn"), output="features").alias("features"))


def dense_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Dense layer plus softmax over the pooled features, in built-in array functions."""
    s = Serving(spark, folder)
    params = s.scorer("textcnn").params
    feats = textcnn_features(spark, folder)
    logits = S.dense_column("features", params["dense.weight"], params["dense.bias"])
    return feats.select("id", S.softmax_column(logits).alias("probs"))


def decode_labels(spark: SparkSession, folder: str) -> DataFrame:
    s = Serving(spark, folder)
    scored = s.scored(s.corpus.test.select("id", "text"))
    labels = scored.select("id", S.top_class("textcnn_logits").alias("label"))
    return labels.join(F.broadcast(s.corpus.class_names()), "label", "left").select("id", "label", "name")


def demo_classify(spark: SparkSession, folder: str) -> DataFrame:
    """Label raw test articles with the stored TextCNN, vectors and serving stop list."""
    s = Serving(spark, folder)
    scored = s.scored(s.corpus.test.select("id", "text"))
    return scored.select("id", S.top_class("textcnn_logits").alias("label"))


def explain_labels(spark: SparkSession, folder: str) -> DataFrame:
    """(id, pos, token, label, logit, logit_without): what each kept word of a test article adds to its label.

    `logit_without` is the label's logit when the vector at this position alone is
    replaced by zeros; the further it lies below `logit`, the more the word spoke
    for the label.
    """
    s = Serving(spark, folder)
    docs = s.tokens(s.corpus.test.select("id", "text")).select("id", F.slice("tokens", 1, MAX_LEN).alias("tokens"))
    told = docs.select("id", "tokens", S.explain_column(spark, "tokens", s.scorer("textcnn")).alias("e"))
    words = told.select("id", "e.label", "e.logit", F.posexplode(F.arrays_zip("tokens", F.col("e.without").alias("without"))).alias("pos", "word"))
    return words.select("id", "pos", "word.tokens", "label", "logit", "word.without").toDF("id", "pos", "token", "label", "logit", "logit_without")


def ensemble_predict(spark: SparkSession, folder: str) -> DataFrame:
    s = Serving(spark, folder)
    scored = s.scored(s.corpus.test.select("id", "text"), ("textcnn", "lstm"))
    p = F.zip_with(
        S.softmax_column("textcnn_logits"), S.softmax_column("lstm_logits"), lambda a, b: (a + b) / 2
    )
    out = scored.select("id", p.alias("p"))
    return out.select("id", S.top_class("p").alias("label"), F.array_max("p").alias("prob"))


def confidence_frame(s: Serving) -> DataFrame:
    scored = s.scored(s.corpus.test.select("id", "text", "feed"))
    probs = scored.select("id", "feed", S.softmax_column("textcnn_logits").alias("p"))
    ordered = F.sort_array("p", asc=False)
    entropy = F.aggregate(
        "p", F.lit(0.0), lambda acc, v: acc - F.when(v > 0, v * F.log(v)).otherwise(F.lit(0.0))
    )
    return probs.select(
        "id",
        "feed",
        F.element_at(ordered, 1).alias("confidence"),
        (F.element_at(ordered, 1) - F.element_at(ordered, 2)).alias("margin"),
        entropy.alias("entropy"),
    )


def prediction_confidence(spark: SparkSession, folder: str) -> DataFrame:
    return confidence_frame(Serving(spark, folder)).drop("feed")


def low_confidence_queue(spark: SparkSession, folder: str, size: int = 100) -> DataFrame:
    """The `size` least certain unlabelled test articles (a bounded top-k report)."""
    s = Serving(spark, folder)
    conf = confidence_frame(s)
    gold = current_labels(s.corpus).select("id")
    unlabelled = conf.join(gold, "id", "left_anti")
    top = unlabelled.orderBy(F.col("margin").asc(), F.col("id").asc()).limit(size)
    w = Window.orderBy(F.col("margin").asc(), F.col("id").asc())  # at most `size` rows
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "id", "margin", "feed")


def confidence_calibration(spark: SparkSession, folder: str, bins: int = 10) -> DataFrame:
    """Reliability of the saved TextCNN's top-class probability against gold labels.

    Rows: test articles that carry a current annotator label. Confidence is
    the largest softmax probability; bins split [0, 1] into `bins` equal
    parts, the last one closed. One row per non-empty bin: bin, n,
    confidence (mean), accuracy (share whose top class equals the gold
    label), gap = |accuracy - confidence|, and ece, the n-weighted mean gap
    over all bins (the same on every row). A well-calibrated model has
    accuracy close to confidence in every bin.
    """
    s = Serving(spark, folder)
    scored = s.scored(s.corpus.test.select("id", "text"))
    probs = scored.select(
        "id",
        S.top_class("textcnn_logits").alias("pred"),
        F.array_max(S.softmax_column("textcnn_logits")).alias("conf"),
    )
    gold = current_labels(s.corpus).select("id", F.col("label").alias("gold"))
    rows = probs.join(gold, "id")
    bin_of = F.least(F.floor(F.col("conf") * bins), F.lit(bins - 1)).cast("int")
    per_bin = rows.groupBy(bin_of.alias("bin")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("conf").alias("confidence"),
        F.avg((F.col("pred") == F.col("gold")).cast("double")).alias("accuracy"),
    )
    per_bin = per_bin.withColumn("gap", F.abs(F.col("accuracy") - F.col("confidence")))
    everything = Window.partitionBy()  # at most `bins` rows
    ece = F.sum(F.col("n") * F.col("gap")).over(everything) / F.sum("n").over(everything)
    return per_bin.select("bin", "n", "confidence", "accuracy", "gap", ece.alias("ece"))


def model_loss(spark: SparkSession, folder: str) -> DataFrame:
    s = Serving(spark, folder)
    scored = s.scored(s.corpus.train.select("id", "text", "label"), ("textcnn", "lstm"))
    parts = []
    for m in ("textcnn", "lstm"):
        lg = F.col(f"{m}_logits")
        mx = F.array_max(lg)
        lse = mx + F.log(F.aggregate(lg, F.lit(0.0), lambda acc, v: acc + F.exp(v - mx)))
        row = scored.select(
            (lse - F.element_at(lg, F.col("label"))).alias("nll"),
            (S.top_class(lg) == F.col("label")).cast("double").alias("hit"),
        ).agg(
            F.count(F.lit(1)).alias("n"), F.avg("nll").alias("loss"), F.avg("hit").alias("accuracy")
        )
        parts.append(row.select(F.lit(m).alias("model"), "n", "loss", "accuracy"))
    return parts[0].unionByName(parts[1])


def embed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """(id, pos, token_id, vector) for the first 32 serving tokens of each test article."""
    s = Serving(spark, folder)
    docs = s.tokens(s.corpus.test.select("id", "text")).select("id", F.slice("tokens", 1, MAX_LEN).alias("tokens"))
    vecs = s.corpus.word_vectors()
    n_vec = vecs.count()
    if n_vec > 5_000_000:
        raise ValueError("word vector table exceeds the broadcast bound")
    long = P.long_form(docs)
    joined = long.join(F.broadcast(vecs), "token", "left")
    zeros = F.array_repeat(F.lit(0.0), s.vectors.dim).cast(ArrayType(DoubleType()))
    return joined.select(
        "id",
        "pos",
        F.coalesce("token_id", F.lit(1)).cast("int").alias("token_id"),
        F.coalesce("vector", zeros).alias("vector"),
    )


def word_vector_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    c = Corpus(spark, folder)
    path = f"{run_folder(spark, 'vector_store')}/vectors"
    stores.save_vectors(c.tables.word_vectors, path)
    return stores.load_vectors(spark, path)


def save_saved_textcnn(c: Corpus, path: str) -> None:
    """Store the saved TextCNN together with the preparation it serves with."""
    stores.save_classifier(
        c.spark,
        path,
        params=c.tables.model_params.filter(F.col("model") == "textcnn").select("tensor", "shape", "vals"),
        stop_words=c.stop_lists.filter(F.col("list_name") == "serving").select("token"),
        dictionary=c.tables.seg_dict.select("word"),
        vectors=c.word_vectors(),
        label_map=c.class_names().select("label").withColumn("class_index", F.col("label") - 1),
        config={"kind": "textcnn", "max_len": MAX_LEN, "segment": True},
    )


def classifier_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Store the TextCNN with all preparation state, then score from the store alone."""
    c = Corpus(spark, folder)
    path = f"{run_folder(spark, 'classifier_store')}/textcnn"
    save_saved_textcnn(c, path)
    return stores.load_classifier(spark, path).classify(c.test.select("id", "text"))


# Reference SQL (DuckDB): the vector store holds exactly the saved word vectors.
WORD_VECTOR_ROUNDTRIP_SQL = "SELECT token_id, token, vector FROM word_vectors"
