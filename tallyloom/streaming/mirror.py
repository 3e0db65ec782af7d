"""Incremental mirror of a file library that accepts an upload only if it is newer than the stored copy."""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, sha2, shiftright

from tallyloom.operators.joins import join_group_summary
from tallyloom.runtime import run_concurrently
from tallyloom.sources.files import upload_version
from tallyloom.streaming.changes import (
    BATCH_ID_COLUMN,
    BatchPartitionedTable,
    UpsertTable,
    process_available,
)

MANIFEST_COLUMNS = ["file_path", "file_id", "area", "modified", "n_bytes", "sha256"]
# Bucket each path's uploads into ranges of 2**_RANGE_BITS IDs, so that a hot path is spread across tasks.
_RANGE_BITS = 16


class FileMirror:
    """Mirror a stream of uploads to `output_dir`. Payloads are written once and never used to compare versions."""

    def __init__(self, uploads_df: DataFrame, output_dir: str, compact_every: int = 16):
        self._uploads = uploads_df
        self._folder = output_dir
        files_df = self._with_digest(uploads_df)
        outcomes_df = uploads_df.select(
            "file_id",
            "file_path",
            lit(True).alias("accepted"),
            lit(True).alias("stored"),
        )
        self._files, self._manifest, self._outcomes = run_concurrently(
            uploads_df.sparkSession,
            lambda: BatchPartitionedTable(f"{output_dir}/files", files_df),
            lambda: UpsertTable(
                f"{output_dir}/manifest",
                files_df.select(*MANIFEST_COLUMNS),
                ["file_path"],
                compact_every,
            ),
            lambda: BatchPartitionedTable(f"{output_dir}/outcomes", outcomes_df),
        )

    def sync(self, on_accepted: Callable[[DataFrame, int], None] | None = None) -> None:
        """Ingest the uploads that have arrived since the last run.

        `on_accepted` is called with each batch's stored files and batch ID. It must be idempotent, overwriting
        its earlier output, because an interrupted batch is replayed.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self._outcomes.write(self._judge(batch_df, batch_id), batch_id)
            ids_to_store_df = (
                self._outcomes.batches(batch_id, batch_id)
                .filter("stored")
                .select("file_id")
            )
            self._files.write(
                self._with_digest(
                    batch_df.join(ids_to_store_df, "file_id", "left_semi")
                ),
                batch_id,
            )
            stored_df = self._files.batches(batch_id, batch_id).drop(BATCH_ID_COLUMN)
            self._manifest.write(stored_df.select(*MANIFEST_COLUMNS), batch_id)
            if on_accepted:
                on_accepted(stored_df, batch_id)

        process_available(self._uploads, process_batch, f"{self._folder}/checkpoint")

    def files(self) -> DataFrame:
        """Return the current file for each path, including `payload` and `sha256`."""
        return (
            self._files.changes()
            .drop(BATCH_ID_COLUMN)
            .join(self.manifest(), "file_id", "left_semi")
        )

    def manifest(self) -> DataFrame:
        """Return the metadata of the current files, without payloads."""
        return self._manifest.latest()

    def outcomes(self) -> DataFrame:
        """Return whether each upload was `accepted`, as if uploads were processed sequentially in `file_id` order.

        An accepted upload is also `stored` unless a later upload in the same batch supersedes it.
        """
        return self._outcomes.changes()

    def _judge(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Flag each upload by comparing it with the highest prior version of its path, including the stored copy."""
        version = upload_version().alias("version")
        bucket_keys = ["file_path", "stretch"]
        incoming_df = batch_df.select(
            "file_path",
            shiftright("file_id", _RANGE_BITS).alias("stretch"),
            version,
            "file_id",
        )
        existing_df = self._manifest.versions(batch_id - 1).join(
            incoming_df.select("file_path").distinct(), "file_path", "semi"
        )
        max_versions_df = incoming_df.drop("file_id").union(
            existing_df.select("file_path", lit(None), version)
        )
        max_versions_df = max_versions_df.groupBy(*bucket_keys).agg(
            F.max("version").alias("version")
        )
        path_window = Window.partitionBy("file_path")
        max_versions_df = max_versions_df.select(
            *bucket_keys,
            F.max("version")
            .over(
                path_window.orderBy("stretch").rowsBetween(
                    Window.unboundedPreceding, -1
                )
            )
            .alias("earlier"),
            F.max("version").over(path_window).alias("highest"),
        )
        bucket_window = (
            Window.partitionBy(*bucket_keys)
            .orderBy("file_id")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        is_stale = col("version") <= greatest(
            "earlier", F.max("version").over(bucket_window)
        )
        outcomes_df = join_group_summary(
            incoming_df, max_versions_df, bucket_keys
        ).withColumn("accepted", ~is_stale.eqNullSafe(True))
        is_stored = col("accepted") & (col("version") == col("highest"))
        return outcomes_df.select(
            "file_id", "file_path", "accepted", is_stored.alias("stored")
        )

    @staticmethod
    def _with_digest(files_df: DataFrame) -> DataFrame:
        return files_df.withColumn("sha256", sha2("payload", 256))
