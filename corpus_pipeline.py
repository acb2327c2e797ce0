"""From raw documents to token files: the stages that prepare a training corpus.

`STAGES` lists (name, function); each function takes the session, the documents
that the stage before it kept, and the folder of the tables, and returns a
DataFrame. All but the last return documents with unchanged columns. `run`
writes each stage's result as Parquet in the shared folder and reads it again
for the next, so a lost executor never costs more than one stage.

Any column may hold nulls and documents may have further columns. Null and empty
texts score low and go in the first stage. An empty table passes every stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from wenfen.llm.decontaminate import without_items
from wenfen.llm.mixing import take_mix
from wenfen.llm.near_dedup import one_of_each
from wenfen.llm.quality_model import keep_good
from wenfen.llm.token_files import token_round_trip
from wenfen.session import run_folder


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop what the quality classifier rejects; it learns from the labelled part of these documents."""
    return keep_good(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies: five-word shingles, Jaccard of 0.8 or more."""
    return one_of_each(docs, shingle=5, percent=80)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return without_items(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each source as often as its target weight asks; repeated documents are repeated rows."""
    return take_mix(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the corpus as token files and return where each document lies in them."""
    return token_round_trip(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", drop_low_quality),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix),
    ("token files", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a table folder; returns the last stage's result."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = run_folder(spark, "corpus_pipeline")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{kept}/{i}")
        docs = spark.read.parquet(f"{kept}/{i}")
    return docs
