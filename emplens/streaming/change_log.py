"""The log of changed rows behind a stream that keeps one current row per key.

Each batch's changed rows go to a ``batch_id=<n>`` folder, rewritten whole if the batch is replayed. From time to
time the rows that are still current are gathered in ``_current/through=<n>``. Reading takes the newest of these
and the batches after it, so it costs no more after a year than after a day. Batches that have been gathered are
no longer read and can be deleted by whoever keeps the folder.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emplens.sources.files import numbered_folders, path_exists

#: Batches after which current rows are gathered anew.
GATHER_EVERY = 50


@dataclass(frozen=True)
class ChangeLog:
    """Changed rows under ``folder``; of the rows with the same ``keys``, the greatest by ``order`` is current."""

    folder: str
    keys: tuple[str, ...]
    order: tuple[str, ...] = ("batch_id",)

    def write(self, batch: DataFrame, batch_id: int) -> None:
        """Log a batch, for use with ``foreachBatch``."""
        if batch_id and batch_id % GATHER_EVERY == 0:
            self.gather(batch.sparkSession, batch_id - 1)
        batch.write.mode("overwrite").parquet(f"{self.folder}/batch_id={batch_id}")

    def gather(self, spark: SparkSession, through: int) -> None:
        """Store the rows current after batch ``through``, which and whose predecessors must be complete."""
        target = f"{self.folder}/_current/through={through}"
        if not path_exists(spark, f"{target}/_SUCCESS"):
            self._newest(self._logged(spark, through)).write.mode("overwrite").parquet(target)

    def read(self, spark: SparkSession) -> DataFrame:
        """One row per key, with the batch that brought it in ``batch_id``."""
        return self._newest(self._logged(spark))

    def _logged(self, spark: SparkSession, through: int | None = None) -> DataFrame:
        """Rows that can be current after batch ``through``, or now."""
        gathered = numbered_folders(spark, f"{self.folder}/_current", "through", committed=True)
        last = max((n for n in gathered if through is None or n <= through), default=-1)
        later = [path for n, path in sorted(numbered_folders(spark, self.folder, "batch_id").items())
                 if n > last and (through is None or n <= through)]
        parts = [spark.read.parquet(gathered[last])] if last >= 0 else []
        if later or not parts:
            read = spark.read.option("basePath", self.folder).parquet(*(later or [self.folder]))
            parts.append(read.withColumn("batch_id", F.col("batch_id").cast("long")))
        return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])

    def _newest(self, rows: DataFrame) -> DataFrame:
        values = [name for name in rows.columns if name not in self.keys]
        newest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*values), F.struct(*self.order)).alias("_row"))
        return newest.select(*self.keys, "_row.*")
