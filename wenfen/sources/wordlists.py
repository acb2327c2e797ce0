"""Stop lists and the segmentation dictionary.

Both are small reference tables. They are cleaned with Spark, then the
distinct words are collected once (after a size check) and broadcast, so
every token lookup on the executors is a hash-set probe instead of a join.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ..functions.text import clean_word

TRAINING_LISTS = ("list_a", "list_b", "list_c", "list_d")
SERVING_LIST = "serving"

# Largest word set the jobs will broadcast; larger lists are a configuration error.
MAX_BROADCAST_WORDS = 5_000_000


@F.pandas_udf(StringType())
def clean_word_udf(words: pd.Series) -> pd.Series:
    return words.map(clean_word)


def load_stop_lists(raw: DataFrame) -> DataFrame:
    """(list_name, token): cleaned, non-empty, one row per distinct word of a list."""
    return (
        raw.select("list_name", clean_word_udf("line").alias("token"))
        .filter(F.col("token") != "")
        .distinct()
    )


def merge_stop_lists(stop: DataFrame, lists=TRAINING_LISTS) -> DataFrame:
    """(token, n_lists): distinct union of the chosen lists."""
    return (
        stop.filter(F.col("list_name").isin(list(lists)))
        .groupBy("token")
        .agg(F.countDistinct("list_name").cast("int").alias("n_lists"))
    )


def clean_dictionary(seg_dict: DataFrame) -> DataFrame:
    """(word): trimmed, NFKC, lower-cased, non-empty, distinct; freq is not used."""
    return (
        seg_dict.filter(F.col("word").isNotNull())
        .select(clean_word_udf("word").alias("word"))
        .filter(F.col("word") != "")
        .distinct()
    )


def collect_words(df: DataFrame, column: str, limit: int = MAX_BROADCAST_WORDS) -> frozenset[str]:
    """Collect a bounded word column to the driver, refusing oversized inputs."""
    n = df.count()
    if n > limit:
        raise ValueError(f"{n} words exceed the broadcast bound of {limit}")
    return frozenset(r[0] for r in df.select(column).collect())


def stop_words(spark: SparkSession, stop_lists_raw: DataFrame, lists) -> frozenset[str]:
    stop = load_stop_lists(stop_lists_raw).filter(F.col("list_name").isin(list(lists)))
    return collect_words(stop.select("token").distinct(), "token")


def dictionary_words(seg_dict: DataFrame) -> frozenset[str]:
    return collect_words(clean_dictionary(seg_dict), "word")
