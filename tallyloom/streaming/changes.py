"""Merge-on-read upserts on plain Parquet: each micro-batch writes its changes once; reads keep the latest per key."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit

from tallyloom.operators.ranking import deduplicate_by_key

BATCH_ID_COLUMN = "batch_id"


class BatchPartitionedTable:
    """A table with one partition per micro-batch.

    Writes are idempotent: a replayed batch overwrites only its own partition, so a failure at any point neither
    loses nor duplicates changes. Write cost is independent of table size.
    """

    def __init__(self, path: str, template_df: DataFrame):
        """Open the table at `path` with the schema of `template_df`, creating an empty table if none exists."""
        self.spark = template_df.sparkSession
        self.path = path
        self.schema = template_df.withColumn(
            BATCH_ID_COLUMN, lit(0).cast("bigint")
        ).schema
        null_cols = [
            lit(None).cast(field.dataType).alias(field.name)
            for field in template_df.schema
        ]
        self.spark.range(0).select(*null_cols).write.parquet(
            f"{path}/{BATCH_ID_COLUMN}=-1", mode="ignore"
        )

    def write(self, changes_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch's changes to its partition."""
        changes_df.write.parquet(
            f"{self.path}/{BATCH_ID_COLUMN}={batch_id}", mode="overwrite"
        )

    def changes(self) -> DataFrame:
        """Return all changes written so far, with their `batch_id`."""
        return self.spark.read.schema(self.schema).parquet(self.path)

    def batches(self, first_batch_id: int, last_batch_id: int) -> DataFrame:
        """Return the changes for an inclusive range of batch IDs, without listing files of other batches."""
        batch_ids = ",".join(map(str, {-1, *range(first_batch_id, last_batch_id + 1)}))
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(f"{self.path}/{BATCH_ID_COLUMN}={{{batch_ids}}}")


class UpsertTable:
    """A table of the latest version of each key. Reads scan at most `compact_every` batches, regardless of stream age.

    Every `compact_every` batches, compaction writes a full snapshot to that batch's partition, superseding all
    earlier partitions. Once the batch is committed, those are no longer read and can be expired.
    """

    def __init__(
        self,
        path: str,
        template_df: DataFrame,
        keys: Sequence[str],
        compact_every: int = 16,
    ):
        """Open or create the table. `compact_every` must not change during the table's lifetime."""
        self._log = BatchPartitionedTable(path, template_df)
        self._keys = keys
        self._every = compact_every

    def write(self, changes_df: DataFrame, batch_id: int) -> None:
        """Upsert a micro-batch's changed rows, compacting the table when due."""
        if batch_id and batch_id % self._every == 0:
            changes_df = self._newest(
                self.versions(batch_id - 1).unionByName(
                    changes_df.withColumn(BATCH_ID_COLUMN, lit(batch_id))
                )
            )
        self._log.write(changes_df, batch_id)

    def versions(self, batch_id: int) -> DataFrame:
        """Return each key's version as of `batch_id`, plus any earlier versions not yet removed by compaction."""
        return self._log.batches(max(batch_id - batch_id % self._every, 0), batch_id)

    def latest(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._newest(
            self.versions(
                self._log.changes().agg(F.max(BATCH_ID_COLUMN)).first()[0] or 0
            )
        )

    def _newest(self, versions_df: DataFrame) -> DataFrame:
        return deduplicate_by_key(
            versions_df, self._keys, [desc(BATCH_ID_COLUMN)]
        ).drop(BATCH_ID_COLUMN)


def process_available(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    mode: str = "append",
) -> None:
    """Call `process_batch` on each micro-batch of data that arrived since the last run, then stop."""
    writer = stream_df.writeStream.outputMode(mode).option(
        "checkpointLocation", checkpoint_dir
    )
    writer.foreachBatch(process_batch).trigger(
        availableNow=True
    ).start().awaitTermination()


def upsert_aggregates(
    aggregates_df: DataFrame, keys: Sequence[str], output_dir: str
) -> DataFrame:
    """Upsert the changed keys of a streaming aggregation into a table, and return the table.

    There is no watermark, so late data is never dropped; the state store holds one row per key.
    """
    table = UpsertTable(f"{output_dir}/table", aggregates_df, keys)
    process_available(
        aggregates_df, table.write, f"{output_dir}/checkpoint", mode="update"
    )
    return table.latest()


def append_stream(stream_df: DataFrame, output_dir: str) -> DataFrame:
    """Append each row of a stream to a table exactly once, and return the table."""
    writer = stream_df.writeStream.format("parquet").option(
        "checkpointLocation", f"{output_dir}/checkpoint"
    )
    writer.trigger(availableNow=True).start(f"{output_dir}/table").awaitTermination()
    return stream_df.sparkSession.read.schema(stream_df.schema).parquet(
        f"{output_dir}/table"
    )
