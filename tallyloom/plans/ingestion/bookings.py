"""Consolidate zipped booking exports with schema drift into one typed table, and audit the data."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    count_distinct,
    count_if,
    get,
    lit,
    nullif,
    posexplode,
    regexp_extract,
    size,
    when,
)

from tallyloom.functions import all_not_null
from tallyloom.functions.numbers import MONEY, parse_decimal, parse_integer, total
from tallyloom.functions.strings import base_name, has_suffix
from tallyloom.operators.columns import conform_to_schema
from tallyloom.operators.joins import join_group_summary, join_lookup
from tallyloom.operators.reconciliation import compare_totals, assert_all_rows
from tallyloom.runtime import materialize, new_staging_path
from tallyloom.sources.archives import (
    parse_archived_csv_records,
    extract_archives,
    records_to_map,
)
from tallyloom.sources.delimited import get_field_by_name, read_delimited, with_lineage
from tallyloom.sources.files import list_files, load_files
from tallyloom.sources.sinks import Outputs, write_outputs, write_delimited, write_table
from tallyloom.sources.tables import Source, read_table, stream_table
from tallyloom.streaming.changes import BATCH_ID_COLUMN, BatchPartitionedTable
from tallyloom.streaming.mirror import FileMirror

UPLOAD_AREA = "bookings"
LINEAGE_COLUMNS = ["file_path", "member", "record_no"]
FISCAL_PERIOD_COLUMNS = ["fiscal_year", "fiscal_quarter", "fiscal_period"]
AMOUNT_TYPE = "decimal(14,2)"
FIELDS = """
    fiscal_year fiscal_quarter fiscal_period product sales_order billto_name shipto_city net_amount method
    sales_level deal_id
""".split()


def extract_raw_records(files: DataFrame) -> DataFrame:
    """Extract headers and untyped records from the zip files in `files`, with an error row per unreadable archive."""
    return parse_archived_csv_records(
        files.filter(has_suffix("file_path", ".zip")), ["file_id", "file_path"]
    )


def cast_records(raw_records: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Cast raw records to the bookings schema, keeping lineage columns and the `error` row of each unreadable archive.

    Values that cannot be parsed as their column's type become null.
    """
    field_exprs = {name: get_field_by_name(name) for name in FIELDS}
    field_exprs |= {
        name: parse_integer(field_exprs[name])
        for name in ("fiscal_year", "fiscal_period")
    }
    field_exprs["net_amount"] = parse_decimal(field_exprs["net_amount"], AMOUNT_TYPE)
    business_unit = nullif(regexp_extract("file_path", "^/?[^/]+/([^/]*)/", 1), lit(""))
    return raw_records.filter((col("record_no") > 0) | all_not_null("error")).select(
        *passthrough_columns,
        *LINEAGE_COLUMNS,
        business_unit.alias("business_unit"),
        *[expr.alias(name) for name, expr in field_exprs.items()],
        "error",
    )


def _drop_error_rows(typed_records: DataFrame) -> DataFrame:
    return typed_records.filter(col("error").isNull()).drop("error")


def profile_headers(raw_records: DataFrame) -> DataFrame:
    """Count the archive members, distinct spellings, and populated and missing values for each header column."""
    cells = raw_records.select(
        "*", posexplode("header").alias("position", "column_name")
    )
    value = get("fields", col("position"))
    is_header = col("record_no") == 0
    # If a header has duplicate column names, count only the first occurrence.
    is_first_occurrence = (
        array_position("header", col("column_name")) == col("position") + 1
    )
    column_stats = cells.groupBy("column_name").agg(
        count_if(is_header & is_first_occurrence).alias("n_members"),
        count_distinct(when(is_header, value)).alias("n_spellings"),
        count_if(~is_header & is_first_occurrence & (value != "")).alias("n_filled"),
    )
    return join_group_summary(
        column_stats, raw_records.agg(count_if(~is_header).alias("n_records"))
    ).select(
        *column_stats.columns,
        (col("n_records") - col("n_filled")).alias("n_missing"),
        (col("n_filled") == 0).alias("all_empty"),
    )


def run_ingest(
    spark: SparkSession,
    archives: Source,
    output_dir: str,
    table: str | None = None,
    single_file: bool = False,
) -> Outputs:
    """Consolidate the archives from an upload log or a directory tree.

    Overwrites the pipe-delimited `consolidated` export and reads it back to validate its totals. Only then are the
    `records` appended to `table` (default: `bookings` under `output_dir`). Also returns the list of input
    `archives`, the `unreadable` ones, and a `manifest` that recipients can use to verify each exported file.
    """
    files = load_files(spark, archives, UPLOAD_AREA)
    outputs = write_outputs(
        output_dir,
        unpacked=cast_records(extract_raw_records(files)),
        archives=list_files(files, extension=".zip"),
    )
    records = _drop_error_rows(outputs["unpacked"])
    unreadable = (
        outputs.pop("unpacked")
        .filter(all_not_null("error"))
        .select("file_path", "error")
    )
    outputs |= {"records": records, "unreadable": unreadable}
    write_delimited(records, f"{output_dir}/consolidated", "|", single_file)
    exported = with_lineage(
        read_delimited(spark, f"{output_dir}/consolidated", "|", multiline=True)
    )
    exported = conform_to_schema(exported, records.schema.toDDL(), keep_others=True)
    manifest = exported.groupBy("source_file").agg(
        count("*").alias("n_records"), F.sum("net_amount").alias("amount")
    )
    totals = compare_totals(records, exported, FISCAL_PERIOD_COLUMNS, "net_amount")
    outputs |= write_outputs(output_dir, totals=totals, manifest=manifest)
    assert_all_rows(outputs["totals"], "agrees", "the export differs from the records")
    write_table(records, table or f"{output_dir}/bookings")
    return outputs


def run_profile(spark: SparkSession, archives: Source, output_dir: str) -> Outputs:
    """Write the header `profile`, and all `records` as maps of column name to non-empty string value."""
    raw_records = materialize(
        extract_raw_records(load_files(spark, archives, UPLOAD_AREA))
    )
    return write_outputs(
        output_dir,
        profile=profile_headers(raw_records),
        records=records_to_map(raw_records, LINEAGE_COLUMNS),
    )


def run_incremental_load(uploads: DataFrame, output_dir: str) -> DataFrame:
    """Incrementally load new archives from an upload stream and return the bookings table.

    Records are tagged with their upload ID and returned only while the mirror's manifest lists that upload as current.
    A re-uploaded archive therefore supersedes earlier records without a rewrite, even if it is itself unreadable.
    """
    uploads = uploads.filter(
        (col("area") == UPLOAD_AREA) & has_suffix("file_path", ".zip")
    )
    mirror = FileMirror(uploads, output_dir)
    table = BatchPartitionedTable(
        f"{output_dir}/records", cast_records(extract_raw_records(uploads), "file_id")
    )
    mirror.sync(
        lambda files, batch_id: table.write(
            cast_records(extract_raw_records(files), "file_id"), batch_id
        )
    )
    current_file_ids = mirror.manifest().select("file_id")
    return join_lookup(
        _drop_error_rows(table.changes()), current_file_ids, ["file_id"], "left_semi"
    ).drop("file_id", BATCH_ID_COLUMN)


def bookings_archive_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the latest booking archives into one typed table with record-level lineage."""
    uploads = read_table(spark, data_dir, "stored_files")
    return run_ingest(spark, uploads, new_staging_path(spark, "bookings"))["records"]


def bookings_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile header drift across the booking exports and flag columns that are always empty."""
    uploads = read_table(spark, data_dir, "stored_files")
    return run_profile(spark, uploads, new_staging_path(spark, "bookings-profile"))[
        "profile"
    ]


def bookings_amount_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return booking records with an unparseable amount and the reason; most are caused by a misplaced delimiter."""
    raw_records = extract_raw_records(
        load_files(spark, read_table(spark, data_dir, "stored_files"), UPLOAD_AREA)
    )
    records = raw_records.filter(col("record_no") > 0).select(
        *LINEAGE_COLUMNS,
        get_field_by_name("net_amount").alias("raw_amount"),
        size("fields").alias("n_fields"),
        size("header").alias("n_header_fields"),
    )
    reason = (
        when(col("n_fields") != col("n_header_fields"), "shifted")
        .when(col("raw_amount").isNull(), "missing")
        .otherwise("not_numeric")
    )
    return records.filter(parse_decimal("raw_amount", AMOUNT_TYPE).isNull()).withColumn(
        "reason", reason
    )


def archive_member_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the members of all uploaded booking archives, flagging unreadable archives and duplicate file names."""
    uploads = read_table(spark, data_dir, "stored_files")
    archives = uploads.filter(
        (col("area") == UPLOAD_AREA) & has_suffix("file_path", ".zip")
    )
    members = extract_archives(archives, ["file_id", "file_path"]).withColumn(
        "base_name", base_name("member")
    )
    is_readable = col("error").isNull()
    base_name_count = count("*").over(Window.partitionBy("file_id", "base_name"))
    return members.select(
        *["file_id", "member", "file_path", "base_name", "member_bytes"],
        when(is_readable, base_name_count > 1).alias("name_clash"),
        when(is_readable, "ok").otherwise("unreadable").alias("status"),
    )


def bookings_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load booking archives from a stream and return control totals per business unit and fiscal period."""
    records = run_incremental_load(
        stream_table(spark, data_dir, "stored_files"),
        new_staging_path(spark, "bookings"),
    )
    return records.groupBy("business_unit", "fiscal_year", "fiscal_period").agg(
        count_distinct("file_path").alias("n_archives"),
        count("*").alias("n_records"),
        count_if(col("net_amount").isNull()).alias("n_bad_amounts"),
        total("net_amount", MONEY).alias("net_amount"),
    )
