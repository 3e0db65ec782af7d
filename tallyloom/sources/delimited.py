"""Readers for delimited text: plain exports, exports with schema drift, and reports with preambles and footers."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    concat,
    get,
    greatest,
    length,
    lit,
    nullif,
    posexplode,
    regexp_extract_all,
    replace,
    size,
    substr,
    transform,
    when,
)

from tallyloom.functions import ColumnOrName
from tallyloom.sources.files import split_payload_lines

# Matches a comma followed by either a quoted field (inner quotes escaped by doubling) or an unquoted field.
_FIELD_PATTERN = r',("(?:[^"]++|"")*+"(?=,|\z)|[^,]*)'


def read_delimited(
    spark: SparkSession,
    path: str,
    sep: str = ",",
    encoding: str = "UTF-8",
    multiline: bool = False,
) -> DataFrame:
    """Read CSV with a header row and quotes escaped by doubling. All columns are read as strings.

    `multiline` allows line breaks inside quoted fields, but makes files non-splittable.
    """
    return spark.read.csv(
        path,
        header=True,
        sep=sep,
        encoding=encoding,
        escape='"',
        multiLine=multiline,
        enforceSchema=False,
    )


def with_lineage(df: DataFrame, tags: Mapping[str, object] | None = None) -> DataFrame:
    """Add a `source_file` column with each row's input file name, plus a literal column for each tag."""
    tag_cols = {name: lit(value) for name, value in (tags or {}).items()}
    return df.withColumns({"source_file": col("_metadata.file_name"), **tag_cols})


def split_fields(line: ColumnOrName) -> Column:
    """Split a CSV line with any number of fields into an array of unquoted values."""
    fields = regexp_extract_all(concat(lit(","), line), lit(_FIELD_PATTERN), 1)

    def unquote(field: Column) -> Column:
        unescaped = replace(
            substr(field, lit(2), length(field) - 2), lit('""'), lit('"')
        )
        return when(field.like('"%"'), unescaped).otherwise(field)

    return transform(fields, unquote)


def get_field_by_name(name: str | Column) -> Column:
    """Look up a value in the `fields` array by its name in the `header` array. Return null if missing or empty."""
    return nullif(
        get("fields", (array_position("header", name) - 1).cast("int")), lit("")
    )


def parse_report_rows(
    files_df: DataFrame, keep_cols: Sequence[str], preamble: int = 0, footer: int = 0
) -> DataFrame:
    """Parse CSV reports into one row per data line, with `keep_cols`, `line_no`, `header` and `fields`.

    Empty lines are ignored. In each file, `preamble` lines are skipped before the header and `footer` lines at
    the end. Every file has its own header, so columns may differ between files.
    """
    skip_lines = preamble + 1
    lines_df = files_df.select(
        *keep_cols, split_payload_lines("payload").alias("lines")
    )
    body = F.slice(
        "lines", skip_lines + 1, greatest(size("lines") - skip_lines - footer, lit(0))
    )
    return (
        lines_df.select(
            *keep_cols,
            split_fields(get("lines", preamble)).alias("header"),
            body.alias("body")
        )
        .select(*keep_cols, "header", posexplode("body").alias("line_no", "line"))
        .select(*keep_cols, "line_no", "header", split_fields("line").alias("fields"))
    )
