"""Tables that an operator writes between its steps, in the session's shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.workspace import new_run_dir


class Steps:
    """One run's intermediate tables: written once, reread as plain scans.

    A written table cuts the lineage, so a lost executor costs a reread and not a
    recomputation, and joins see files on both sides, which lets adaptive execution
    split a partition that a frequent key has made large.
    """

    def __init__(self, spark: SparkSession, job: str) -> None:
        self.spark = spark
        self.folder = new_run_dir(spark, job)
        self._paths: dict[int, str] = {}
        self._n = 0

    def keep(self, df: DataFrame) -> DataFrame:
        self._n += 1
        path = f"{self.folder}/{self._n}"
        df.write.parquet(path)
        kept = self.spark.read.schema(df.schema).parquet(path)
        self._paths[id(kept)] = path
        return kept

    def drop(self, kept: DataFrame) -> None:
        """Delete a table that this object wrote and nothing will read again."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self._paths.pop(id(kept)))
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
