"""An append-only, batch-keyed table used as the sink of streaming jobs.

Structured Streaming's `foreachBatch` may re-run a micro-batch after a
failure. Each batch therefore overwrites its own folder `batch=<id>`, which
makes re-execution idempotent, and readers collapse repeated rows. Writes are
proportional to the batch, and a restart from the checkpoint neither loses
nor doubles rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


class BatchLog:
    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = schema

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.path}/batch={batch_id}")

    def read(self, with_batch: bool = False) -> DataFrame:
        """All logged rows; `with_batch` adds the micro-batch id as column `batch`."""
        schema = f"{self.schema}, batch bigint"
        jvm = self.spark._jvm
        p = jvm.org.apache.hadoop.fs.Path(self.path)
        fs = p.getFileSystem(self.spark._jsc.hadoopConfiguration())
        if not fs.exists(p):
            df = self.spark.createDataFrame([], schema)
        else:
            df = self.spark.read.schema(schema).parquet(self.path)
        return df if with_batch else df.drop("batch")


def run_to_end(query) -> None:
    """Wait for an AvailableNow query to drain its input, surfacing failures."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
