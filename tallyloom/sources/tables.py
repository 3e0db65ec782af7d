"""Read job inputs from files, catalog tables or connectors and apply their declared schemas."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyloom.operators.columns import conform_to_schema, sanitize_columns
from tallyloom.sources.delimited import read_delimited
from tallyloom.sources.schemas import TABLE_SCHEMAS

Source = DataFrame | str


def is_path(name: str) -> bool:
    """Return whether a source or target is a path rather than a catalog table name."""
    return "/" in name


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path in `data_dir`, which can be a single Parquet file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table declared in `TABLE_SCHEMAS` from `data_dir`."""
    return read_input(spark, table_path(data_dir, name), TABLE_SCHEMAS[name])


def stream_table(
    spark: SparkSession, data_dir: str, name: str, **options: object
) -> DataFrame:
    """Read a declared table as a file stream. Options such as `maxBytesPerTrigger` limit the micro-batch size."""
    # The file stream source requires a directory or a glob; this glob matches both single-file and directory tables.
    return (
        spark.readStream.schema(TABLE_SCHEMAS[name])
        .options(**options)
        .parquet(f"{data_dir}/{{{name}}}.parquet")
    )


def read_input(
    spark: SparkSession, source: Source, schema: str, **csv_options: object
) -> DataFrame:
    """Read a job input, sanitize its column names and cast it to `schema`.

    `source` is a DataFrame, a catalog table, or a path. Paths ending in `.csv`, `.json` or `.jsonl`, with or
    without `.gz`, are read in that format; all other paths are read as Parquet. Schema inference is never used
    for text formats, so codes keep their leading zeros.
    """
    if isinstance(source, DataFrame):
        df = source
    elif source.lower().removesuffix(".gz").endswith(".csv"):
        df = read_delimited(spark, source, **csv_options)
    elif source.lower().removesuffix(".gz").endswith((".json", ".jsonl")):
        df = read_json_lines(spark, source, schema)
    else:
        df = spark.read.parquet(source) if is_path(source) else spark.table(source)
    return conform_to_schema(sanitize_columns(df), schema, keep_others=True)


def read_json_lines(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read plain or compressed JSON Lines. A malformed line produces a row of nulls."""
    return spark.read.schema(schema).json(path)


def read_source(
    spark: SparkSession,
    table: str | None = None,
    query: str | None = None,
    data_format: str | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a table or a query result from the catalog, or through a connector if `data_format` is set.

    Queries are pushed down to the connector, so filtering runs in the remote store.
    """
    if (table is None) == (query is None):
        raise ValueError("give either a table or a query")
    if data_format is None:
        return (
            spark.sql(query)
            if query
            else spark.read.options(**(options or {})).table(table)
        )
    reader = spark.read.format(data_format).options(**(options or {}))
    if query:
        return reader.option("query", query).load()
    return (
        reader.load(table) if is_path(table) else reader.option("dbtable", table).load()
    )


def get_lookup_list(lookup_df: DataFrame, list_name: str) -> DataFrame:
    """Return the rows of one manually maintained list from the combined lookup table."""
    return lookup_df.filter(col("list_name") == list_name)
