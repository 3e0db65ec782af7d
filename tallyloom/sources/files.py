"""Read whole files from a directory or an upload log as rows of `file_path`, `modified`, `n_bytes` and `payload`."""

import gzip
import io
import posixpath
import zlib
from collections.abc import Iterator
from itertools import batched
from urllib.parse import urlsplit

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    bitwise_not,
    col,
    count,
    lit,
    ltrim,
    make_valid_utf8,
    regexp_replace,
    split,
    struct,
    xxhash64,
)

from tallyloom.functions import ColumnOrName, as_column
from tallyloom.functions.strings import base_name, has_suffix
from tallyloom.operators.joins import join_group_summary
from tallyloom.runtime import materialize

BATCH_ROWS = 10_000
BLOCK_BYTES = 1 << 20


def read_files(spark: SparkSession, root: str, glob: str = "*") -> DataFrame:
    """Recursively read the files under `root` whose names match `glob`, using the upload log's column names."""
    files_df = (
        spark.read.format("binaryFile")
        .options(recursiveFileLookup=True, pathGlobFilter=glob)
        .load(root)
    )
    return files_df.select(
        xxhash64("path").alias("file_id"),
        col("path").alias("file_path"),
        col("modificationTime").alias("modified"),
        col("length").alias("n_bytes"),
        col("content").alias("payload"),
    )


def list_files(files_df: DataFrame, prefix: str = "", extension: str = "") -> DataFrame:
    """List the path, name, modification time and size of files matching `prefix` and `extension`. Reads no payloads."""
    metadata_df = files_df.select(
        "file_path", base_name("file_path").alias("file_name"), "modified", "n_bytes"
    )
    return metadata_df.where(
        col("file_name").startswith(prefix) & has_suffix("file_name", extension)
    )


def upload_version() -> Column:
    """Return a sort key for a path's uploads: the latest `modified` ranks highest; ties go to the lowest `file_id`."""
    return struct("modified", bitwise_not("file_id").alias("seniority"))


def get_latest_uploads(uploads_df: DataFrame, area: str | None = None) -> DataFrame:
    """Deduplicate uploads by path, keeping the one with the highest `upload_version`.

    Superseded IDs are computed without reading payloads. They are materialized so that Spark can broadcast them
    when there are few, which avoids shuffling the payloads.
    """
    if area is not None:
        uploads_df = uploads_df.where(col("area") == area)
    versions_df = uploads_df.select(
        "file_path", "file_id", upload_version().alias("version")
    )
    path_stats_df = versions_df.groupBy("file_path").agg(
        F.max("version").alias("highest"), count("*").alias("n")
    )
    duplicates_df = join_group_summary(
        versions_df, path_stats_df.where(col("n") > 1), ["file_path"]
    )
    superseded_df = materialize(
        duplicates_df.where(col("version") < col("highest")).select("file_id")
    )
    return uploads_df.join(superseded_df, "file_id", "left_anti")


def load_files(spark: SparkSession, source: DataFrame | str, area: str) -> DataFrame:
    """Load a job's input files: the latest uploads in an area of an upload log, or all files under a directory.

    Paths read from a directory are rewritten to the upload log format, `/<area>/<relative path>`.
    """
    if isinstance(source, DataFrame):
        return get_latest_uploads(source, area)
    uri = urlsplit(source)
    root = uri.netloc + posixpath.normpath("/" + uri.path.lstrip("/")).rstrip("/")
    normalized_path = regexp_replace("file_path", rf"^.*?\Q{root}\E/", f"/{area}/")
    return read_files(spark, source).withColumn("file_path", normalized_path)


def decode_payload(payload: ColumnOrName) -> Column:
    """Decode a payload as UTF-8, stripping the byte order mark and replacing invalid bytes with U+FFFD."""
    return ltrim(make_valid_utf8(as_column(payload).cast("string")), lit("\ufeff"))


def split_payload_lines(payload: ColumnOrName) -> Column:
    """Split a payload into non-empty lines, accepting LF, CRLF and CR line endings."""
    return array_remove(split(decode_payload(payload), r"[\r\n]+"), "")


def read_gzip_lines(files_df: DataFrame) -> DataFrame:
    """Return `file_path` and `line` for each line of gzipped text. Corrupt files are skipped entirely.

    Each file is streamed twice, once to validate it and once to read it, so it is never fully decompressed in memory.
    """

    def decompress_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lines = (
            (path, line.decode("utf-8-sig", "replace").rstrip("\r\n"))
            for batch in batches
            for path, payload in zip(batch["file_path"], batch["payload"])
            if _is_valid_gzip(payload)
            for line in gzip.GzipFile(fileobj=io.BytesIO(payload))
        )
        for rows in batched(lines, BATCH_ROWS):
            yield pd.DataFrame(rows, columns=["file_path", "line"])

    return files_df.select("file_path", "payload").mapInPandas(
        decompress_batches, "file_path string, line string"
    )


def _is_valid_gzip(payload: bytes) -> bool:
    try:
        with gzip.GzipFile(fileobj=io.BytesIO(payload)) as stream:
            while stream.read(BLOCK_BYTES):
                pass
    except (OSError, EOFError, zlib.error):
        return False
    return True
