"""Readers for zip archives and the CSV exports they contain.

Archives are distributed across tasks and decompressed as streams, so a member can be much larger than task memory.
Extraction is all-or-nothing: an archive with any corruption produces a single row with `error` set.
"""

import codecs
import csv
import io
import lzma
import zipfile
import zlib
from collections import deque
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import batched
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    col,
    map_from_entries,
    posexplode_outer,
    struct,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyloom.operators.columns import sanitize_column_name
from tallyloom.sources.delimited import get_field_by_name
from tallyloom.sources.files import BATCH_ROWS, BLOCK_BYTES, read_files

_MEMBER_SCHEMA = "member string, member_bytes bigint, content binary, error string"
# Python workers emit records in blocks that share one header; the JVM explodes them into rows.
_BLOCK_SCHEMA = "member string, first_no bigint, header array<string>, records array<array<string>>, error string"
_RECORDS_PER_BLOCK = 500
# Exceptions that zipfile raises for truncated, corrupt, encrypted or unsupported content.
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    RuntimeError,
    ValueError,
)
_CSV_FIELD_SIZE_LIMIT = 2**31 - 1

StreamOpener = Callable[[], BinaryIO]


def extract_archives(
    files_df: DataFrame, keep_cols: Sequence[str], with_content: bool = False
) -> DataFrame:
    """Return one row per archive member, with `keep_cols`, `member`, `member_bytes`, `content` and `error`."""

    def extract_member(
        member: zipfile.ZipInfo, opener: StreamOpener, encoding: str
    ) -> Iterator[dict]:
        yield {
            "member_bytes": member.file_size,
            "content": opener().read() if with_content else None,
        }

    batch_size = 1 if with_content else BATCH_ROWS
    return _flat_map_files(
        files_df,
        keep_cols,
        _MEMBER_SCHEMA,
        partial(_flat_map_members, visit=extract_member),
        batch_size,
    )


def parse_archived_csv_records(
    files_df: DataFrame, keep_cols: Sequence[str]
) -> DataFrame:
    """Parse each `.csv` member into one row per record, with `member`, `record_no`, `header`, `fields` and `error`.

    `header` holds the member's sanitized column names, so members can have different schemas. Record 0 is the
    original header line. Members are decoded as UTF-8, falling back to Latin-1.
    """

    def parse_member(
        member: zipfile.ZipInfo, opener: StreamOpener, encoding: str
    ) -> Iterator[dict]:
        if member.filename.lower().endswith(".csv"):
            yield from _iter_csv_blocks(opener, encoding)

    return _expand_records(
        files_df, keep_cols, partial(_flat_map_members, visit=parse_member)
    )


def parse_csv_records(files_df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Parse standalone CSV files with schema drift into the same format as `parse_archived_csv_records`."""

    def parse_payload(payload: bytes) -> Iterator[dict]:
        opener = partial(io.BytesIO, payload)
        return _iter_csv_blocks(opener, _verify_and_detect_encoding(opener))

    return _expand_records(files_df, keep_cols, parse_payload)


def records_to_map(records_df: DataFrame, lineage_cols: Sequence[str]) -> DataFrame:
    """Convert raw records to `lineage_cols` plus `cells`, a map from column name to non-empty value.

    The map supports any number of distinct column names. A column that is always empty never appears as a key. If
    a header contains a duplicate name, the first occurrence is used.
    """

    def to_map_entry(name: Column) -> Column:
        return struct(name, get_field_by_name(name).alias("value"))

    entries = F.filter(
        transform(array_remove(array_distinct("header"), ""), to_map_entry),
        lambda x: x.value != "",
    )
    return records_df.where(col("record_no") > 0).select(
        *lineage_cols, map_from_entries(entries).alias("cells")
    )


def read_csv_with_schema_drift(spark: SparkSession, root: str) -> DataFrame:
    """Read all CSV files under `root` into the `records_to_map` format. Headers and encodings can vary by file."""
    records_df = parse_csv_records(
        read_files(spark, root, "*.[cC][sS][vV]"), ["file_path"]
    )
    return records_to_map(records_df, ["file_path", "record_no"])


def _expand_records(
    files_df: DataFrame,
    keep_cols: Sequence[str],
    parse_blocks: Callable[[bytes], Iterator[dict]],
) -> DataFrame:
    df = _flat_map_files(
        files_df,
        keep_cols,
        _BLOCK_SCHEMA,
        parse_blocks,
        BATCH_ROWS // _RECORDS_PER_BLOCK,
    )
    df = df.select("*", posexplode_outer("records").alias("_within", "fields"))
    record_no = (col("first_no") + col("_within")).alias("record_no")
    return df.select(*keep_cols, "member", record_no, "header", "fields", "error")


def _flat_map_files(
    files_df: DataFrame,
    keep_cols: Sequence[str],
    output_ddl: str,
    parse_payload: Callable[[bytes], Iterator[dict]],
    batch_size: int = BATCH_ROWS,
) -> DataFrame:
    schema = StructType(
        files_df.select(*keep_cols).schema.fields
        + StructType.fromDDL(output_ddl).fields
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def flat_map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            passthrough | row
            for batch in batches
            for passthrough, payload in zip(
                batch.select(list(keep_cols)).to_pylist(), batch["payload"]
            )
            for row in parse_payload(payload.as_py())
        )
        for chunk in batched(rows, batch_size):
            yield pa.RecordBatch.from_pylist(list(chunk), arrow_schema)

    return files_df.select(*keep_cols, "payload").mapInArrow(flat_map_batches, schema)


def _flat_map_members(
    payload: bytes,
    visit: Callable[[zipfile.ZipInfo, StreamOpener, str], Iterator[dict]],
) -> Iterator[dict]:
    try:
        archive = zipfile.ZipFile(io.BytesIO(payload))
        members = [member for member in archive.infolist() if not member.is_dir()]
        encodings = [
            _verify_and_detect_encoding(partial(archive.open, member))
            for member in members
        ]
    except _CORRUPT_ARCHIVE_ERRORS as error:
        yield {"error": f"{type(error).__name__}: {error}"}
        return
    for member, encoding in zip(members, encodings):
        for row in visit(member, partial(archive.open, member), encoding):
            yield {"member": member.filename} | row


def _verify_and_detect_encoding(opener: StreamOpener) -> str:
    """Detect a stream's encoding. Always reads to EOF, which also verifies a zip member's checksum."""
    with opener() as stream:
        blocks = iter(partial(stream.read, BLOCK_BYTES), b"")
        try:
            deque(codecs.iterdecode(blocks, "utf-8"), maxlen=0)
        except UnicodeDecodeError:
            deque(blocks, maxlen=0)
            return "latin-1"
    return "utf-8"


def _iter_csv_blocks(opener: StreamOpener, encoding: str) -> Iterator[dict]:
    csv.field_size_limit(_CSV_FIELD_SIZE_LIMIT)
    with io.BufferedReader(opener()) as stream:
        if stream.peek().startswith(codecs.BOM_UTF8):
            stream.read(len(codecs.BOM_UTF8))
        records = filter(
            None, csv.reader(io.TextIOWrapper(stream, encoding, newline=""))
        )
        header = None
        for block_index, block in enumerate(batched(records, _RECORDS_PER_BLOCK)):
            header = header or [sanitize_column_name(name) for name in block[0]]
            yield {
                "first_no": block_index * _RECORDS_PER_BLOCK,
                "header": header,
                "records": block,
            }
