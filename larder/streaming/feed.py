"""Read a folder as a stream and run a job on its micro-batches."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from larder.schemas import TABLES
from larder.session import STATE_STORE_SETTINGS
from larder.sources.files import HadoopFileSystem
from larder.sources.landing import landed_lines
from larder.sources.warehouse import Warehouse


@dataclass(frozen=True)
class FileStreamSource:
    """A streaming source that reads files as they arrive in a folder.

    Each micro-batch reads at most ``bytes_per_batch``, or a single larger file. A job stops after processing the
    available files, unless a trigger ``interval`` such as ``"1 minute"`` is set to keep polling.
    """

    folder: str
    file_format: str = "parquet"
    bytes_per_batch: int = 16 << 30
    interval: str | None = None

    def bronze_rows(self, spark: SparkSession) -> DataFrame:
        """Read the folder as a stream of bronze rows. A malformed record fails the query."""
        options = {"recursiveFileLookup": "true", "mode": "FAILFAST"}
        return self._reader(spark).load(
            self.folder, self.file_format, TABLES["bronze_recipes"].ddl, **options
        )

    def lines(self, spark: SparkSession) -> DataFrame:
        """Read the folder as a stream of ``landed_lines``."""
        return landed_lines(self._reader(spark), self.folder, self.file_format)

    def _reader(self, spark: SparkSession) -> DataStreamReader:
        # By default Spark would ignore files that are a week older than the newest it has seen.
        return spark.readStream.options(
            maxBytesPerTrigger=self.bytes_per_batch, maxFileAge="36500d"
        )

    def run(
        self,
        name: str,
        stream_df: DataFrame,
        warehouse: Warehouse,
        process_batch: Callable[[Warehouse, DataFrame], None],
        output_mode: str = "append",
    ) -> None:
        """Call ``process_batch`` with the latest tables and each micro-batch, resuming from the job's checkpoint."""
        if f"{HadoopFileSystem(warehouse.spark, self.folder).folder}/".startswith(
            f"{warehouse.folder}/bronze_recipes/"
        ):
            raise ValueError(
                "A warehouse's bronze folder also holds unpublished files; use drain_backlog instead"
            )
        for key, value in STATE_STORE_SETTINGS.items():
            stream_df.sparkSession.conf.set(
                key, stream_df.sparkSession.conf.get(key, None) or value
            )
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        query = (
            stream_df.writeStream.foreachBatch(
                lambda batch, _: process_batch(warehouse.reopen(), batch)
            )
            .outputMode(output_mode)
            .option("checkpointLocation", f"{warehouse.folder}/_streams/{name}")
            .trigger(**trigger)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()


@contextmanager
def cached(batch: DataFrame) -> Iterator[DataFrame]:
    """Persist a micro-batch within the context, so each action does not reread all columns from the source files."""
    try:
        yield batch.persist()
    finally:
        batch.unpersist()
