"""A table that keeps one current row per id between runs.

Rows lie in folders by a hash of their id. A merge compares arriving rows with
the stored ones of the same buckets and writes a new version of those buckets in
which something changed; readers take the newest finished version of each. A
merge that is repeated, or that failed half way, therefore changes nothing, and
rows may arrive in any order. Older versions stay on disk: no reader loses a
file, and whoever owns the table decides how long to keep them.

Rows are never taken out. Where a row means "deleted", keep it as such and leave
it out when reading, or an earlier row that arrives later would bring the id back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import file_system


#: Rows that one task writes into a bucket, on average.
FILE_ROWS = 1_000_000


class CurrentTable:
    """Current rows by `id`, of the given schema, under `path`.

    `order` ranks the rows of one id, best first; it may use the boolean column
    `arriving`, false for the stored row. The stored row wins ties. `buckets` is
    fixed when the table is first written; give large tables more.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, order: list, buckets: int = 16):
        self.spark, self.path, self.schema, self.order, self.buckets = spark, path, schema, order, buckets

    def _merges(self) -> list[int]:
        """Numbers of all merges, newest first."""
        fs, where = file_system(self.spark, self.path)
        names = [s.getPath().getName() for s in fs.listStatus(where)] if fs.exists(where) else []
        return sorted((int(n.removeprefix("merge=")) for n in names if n.startswith("merge=")), reverse=True)

    def versions(self) -> dict[int, str]:
        """The folder with the newest finished version of each bucket."""
        found: dict[int, str] = {}
        for merge in self._merges():
            fs, where = file_system(self.spark, f"{self.path}/merge={merge}")
            names = [s.getPath().getName() for s in fs.listStatus(where)]
            if "_SUCCESS" in names:
                for n in names:
                    if n.startswith("bucket="):
                        found.setdefault(int(n.removeprefix("bucket=")), f"{self.path}/merge={merge}/{n}")
            if len(found) == self.buckets:
                break
        return found

    def read(self, buckets: set[int] | None = None) -> DataFrame:
        """All current rows, or those of some buckets."""
        paths = [p for b, p in self.versions().items() if buckets is None or b in buckets]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def merge(self, rows: DataFrame) -> int:
        """Bring in rows of the table's schema; returns how many buckets changed."""
        bucket = F.pmod(F.xxhash64("id"), F.lit(self.buckets)).cast("int")
        first = Window.partitionBy("id").orderBy(*self.order, F.col("arriving"))

        def best(df: DataFrame) -> DataFrame:
            return df.withColumn("_place", F.row_number().over(first)).filter("_place = 1").drop("_place")

        arriving = best(rows.withColumn("arriving", F.lit(True))).persist()
        touched = {r[0] for r in arriving.select(bucket).distinct().collect()}
        merged = best(self.read(touched).withColumn("arriving", F.lit(False)).unionByName(arriving))
        merged = merged.withColumn("bucket", bucket).persist()
        changed = [r[0] for r in merged.filter("arriving").select("bucket").distinct().collect()]
        if changed:
            target = f"{self.path}/merge={max(self._merges(), default=-1) + 1}"
            out = merged.filter(F.col("bucket").isin(changed)).drop("arriving")
            # a hash of its own deals the rows of a large bucket over several tasks
            files = 1 + out.count() // (FILE_ROWS * len(changed))
            out.repartition(F.col("bucket"), F.pmod(F.xxhash64(F.lit("file"), "id"), F.lit(files))).write.partitionBy("bucket").parquet(target)
        merged.unpersist()
        arriving.unpersist()
        return len(changed)
