"""Readers for the news tables and their small companions.

Each table lives at `<folder>/<name>.parquet`. Only the columns a job
selects are read: Parquet scans prune columns and push filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "news_train",
    "news_test",
    "label_updates",
    "prior_predictions",
    "stop_lists",
    "seg_dict",
    "word_vectors",
    "model_params",
    "class_names",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


class Tables:
    """Lazy access to the tables of one data folder."""

    def __init__(self, spark: SparkSession, folder: str):
        from ..session import ship_package

        ship_package(spark)
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return read_table(self.spark, self.folder, name)
        raise AttributeError(name)

    def path(self, name: str) -> str:
        return table_path(self.folder, name)
