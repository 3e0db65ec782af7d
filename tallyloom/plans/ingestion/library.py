"""List the files to fetch from a remote document library, and mirror the fetched files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode

from tallyloom.functions.dates import parse_timestamp
from tallyloom.functions.numbers import parse_integer
from tallyloom.functions.strings import (
    base_name,
    has_suffix,
    parse_json_object,
    url_host,
    url_path,
)
from tallyloom.runtime import new_staging_path
from tallyloom.sources.files import get_latest_uploads, decode_payload
from tallyloom.sources.sinks import Outputs
from tallyloom.sources.tables import read_table, stream_table
from tallyloom.streaming.mirror import FileMirror

LISTING_SCHEMA = (
    "results array<struct<modified string, file struct<url string, length string>>>"
)
RECEIVABLES_FOLDER = "/library/receivables/FY 21"


def parse_file_listing(
    pages: DataFrame, prefix: str = "", extension: str = ""
) -> DataFrame:
    """Flatten a paginated JSON listing to one row per file under `prefix`. Folders have no URL and are filtered out."""
    results = parse_json_object(decode_payload("payload"), LISTING_SCHEMA)["results"]
    entries = pages.select("file_path", posexplode(results).alias("position", "entry"))
    remote_path = url_path("entry.file.url")
    files = entries.select(
        "file_path",
        (col("position") + 1).alias("entry_no"),
        url_host("entry.file.url").alias("host"),
        remote_path.alias("remote_path"),
        base_name(remote_path).alias("file_name"),
        parse_integer("entry.file.length", "bigint").alias("n_bytes"),
        parse_timestamp("entry.modified").alias("modified"),
    )
    return files.filter(
        col("remote_path").startswith(prefix) & has_suffix("remote_path", extension)
    )


def run_sync(
    uploads: DataFrame, mirror_dir: str, prefix: str = "", extension: str = ""
) -> Outputs:
    """Sync the mirror from an upload stream and return its `manifest`, `files` and `outcomes`."""
    path_filter = col("file_path").startswith(prefix) & has_suffix(
        "file_path", extension
    )
    mirror = FileMirror(uploads.filter(path_filter), mirror_dir)
    mirror.sync()
    return {
        "manifest": mirror.manifest(),
        "files": mirror.files(),
        "outcomes": mirror.outcomes(),
    }


def library_file_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mirror an upload stream and return the manifest. Stale uploads never overwrite newer files."""
    return run_sync(
        stream_table(spark, data_dir, "stored_files"), new_staging_path(spark, "mirror")
    )["manifest"]


def library_catalog_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the receivables CSV files in the library's paginated listing."""
    pages = get_latest_uploads(read_table(spark, data_dir, "stored_files"), "catalog")
    return parse_file_listing(pages, RECEIVABLES_FOLDER, ".csv")
