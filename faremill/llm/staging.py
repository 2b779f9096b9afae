"""Intermediate tables in the cluster's shared folder.

A staged table cuts the lineage: a lost executor costs at most the tasks it
was running, and several later steps read the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faremill.sources.storage import shared_scratch_dir


class Staging:
    """A fresh folder of Parquet tables under ``spark.checkpoint.dir``.

    The tables must outlive the call that wrote them, because the DataFrames
    built on them are lazy; :meth:`drop` removes a table that is done with.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.root = shared_scratch_dir(spark)
        self.written: set[str] = set()

    def write(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` and return the written rows; a table without rows keeps its schema."""
        path = f"{self.root}/{name}"
        df.write.parquet(path)
        self.written.add(name)
        return self.spark.read.schema(df.schema).parquet(path)

    def number(self, df: DataFrame, name: str = "rows") -> DataFrame:
        """Write ``df`` with a unique ``_row``, which stays the same however often the rows are read."""
        return self.write(df.withColumn("_row", F.monotonically_increasing_id()), name)

    def drop(self, name: str) -> None:
        """Remove a table that this object wrote."""
        if name in self.written:
            self.written.remove(name)
            path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
