"""A Parquet table that grows by whole batches and is resolved when it is read.

Every batch is written to a folder of its own and counts only once that write has committed, so a
stopped writer leaves nothing visible and no batch rewrites the rows of another. Readers combine the
batches as the table's meaning asks: latest row per key, sum, or earliest record.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class BatchTable:
    """Batches of rows of one ``schema`` (DDL text) under ``path``, in folders ``batch=<number>``.

    ``partition_by`` names columns that split each batch into subfolders, for reads that filter on them.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, partition_by: Sequence[str] = ()):
        self.spark, self.path, self.schema, self.partition_by = spark, path.rstrip("/"), schema, list(partition_by)

    @property
    def _compacted(self) -> str:
        return f"{self.path}.compacted"

    def _committed(self, root: str) -> list[int]:
        """Numbers of the batches under ``root`` whose write committed."""
        folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root}/batch=*/_SUCCESS")
        fs = folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return sorted(int(f.getPath().getParent().getName().split("=")[1]) for f in fs.globStatus(folder) or [])

    def last(self) -> int:
        """The number of the last committed batch, compacted or not; -1 if there is none."""
        return max([*self._committed(self.path), *self._committed(self._compacted)], default=-1)

    def append(self, rows: DataFrame, batch: int) -> None:
        """Write a batch. The same number again replaces that batch, as a retried micro-batch must.
        Rows of a subfolder are brought together first, else every task would write a file to each."""
        if self.partition_by:
            rows = rows.hint("rebalance", *map(F.col, self.partition_by))
        writer = rows.write.mode("overwrite")
        (writer.partitionBy(*self.partition_by) if self.partition_by else writer).parquet(f"{self.path}/batch={batch}")

    def append_unseen(self, rows: DataFrame, batch: int, keys: Sequence[str]) -> DataFrame:
        """Append the rows whose ``keys`` no other batch holds, looking only in the partitions the rows fall in.

        Unless this is the first batch, ``rows`` are read once per partition column and once more, so persist them."""
        if not {*self._committed(self.path), *self._committed(self._compacted)} - {batch}:
            self.append(rows, batch)
            return self.read(only=[batch])
        seen = self.read(leave_out=batch)
        for column in self.partition_by:
            seen = seen.where(F.col(column).isin([r[0] for r in rows.select(column).distinct().collect()]))
        self.append(rows.join(seen.select(*keys), list(keys), "left_anti").select(*rows.columns), batch)
        return self.read(only=[batch])

    def _read(self, root: str, batches: list[int]) -> DataFrame:
        schema = f"{self.schema}, batch int"
        if not batches:
            return self.spark.createDataFrame([], schema)
        folders = [f"{root}/batch={n}" for n in batches]
        columns = self.spark.createDataFrame([], schema).columns
        return self.spark.read.schema(schema).option("basePath", root).parquet(*folders).select(*columns)

    def read(self, only: Sequence[int] | None = None, leave_out: int | None = None) -> DataFrame:
        """Rows of all committed batches with their ``batch`` number, or of some."""
        done = [n for n in self._committed(self._compacted) if leave_out is None or n < leave_out][-1:]
        stored = self._committed(self.path)
        fresh = [n for n in stored if n != leave_out and (not done or n > done[0])]
        if only is not None:
            return self._read(self.path, [n for n in stored if n in set(only)])
        return self._read(self.path, fresh).unionByName(self._read(self._compacted, done)) if done else self._read(self.path, fresh)

    def compact(self, resolve: Callable[[DataFrame], DataFrame], up_to: int | None = None) -> None:
        """Store ``resolve`` of all batches so far (or ``up_to`` one) as one; readers use it once it is complete.

        The batches it stands for are no longer read and can be removed by whoever keeps the storage, and so
        can earlier compactions. Later batches are numbered on. Compact between runs of a stream, not during one.
        """
        last = self.last() if up_to is None else up_to
        if last >= 0 and last not in self._committed(self._compacted)[-1:]:
            rows = self.read().where(F.col("batch") <= last)
            BatchTable(self.spark, self._compacted, self.schema, self.partition_by).append(resolve(rows).drop("batch"), last)


def newest_by_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Of each key only the rows of the last batch that holds it."""
    newest = rows.groupBy(*keys).agg(F.max("batch").alias("batch"))
    return rows.join(newest, [*keys, "batch"]).select(*rows.columns)
