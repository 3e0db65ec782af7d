"""Writers for tables, delimited text, partitioned CSV extracts and job outputs."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyloom.runtime import map_concurrently
from tallyloom.sources.tables import is_path

Outputs = dict[str, DataFrame]

_CSV_WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_table(
    df: DataFrame,
    target: str,
    overwrite: bool = False,
    data_format: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> None:
    """Append to or overwrite a path, a catalog table or a JDBC table."""
    writer = (
        df.write.format(data_format)
        .options(**(options or {}))
        .mode("overwrite" if overwrite else "append")
    )
    if is_path(target):
        writer.save(target)
    elif data_format == "jdbc":
        writer.option("dbtable", target).save()
    else:
        writer.saveAsTable(target)


def write_delimited(
    df: DataFrame, path: str, sep: str = ",", single_file: bool = False
) -> None:
    """Overwrite `path` with CSV, including headers. `single_file` uses one task, so use it only for small outputs."""
    (df.repartition(1) if single_file else df).write.csv(
        path, mode="overwrite", sep=sep, **_CSV_WRITE_OPTIONS
    )


def write_partitioned_csv(df: DataFrame, partition_col: str, path: str) -> None:
    """Overwrite `path` with CSV files partitioned by `partition_col`."""
    df.write.partitionBy(partition_col).csv(
        path, mode="overwrite", **_CSV_WRITE_OPTIONS
    )


def save(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Overwrite a Parquet table and read it back."""
    df.write.partitionBy(*partition_by).parquet(path, mode="overwrite")
    written_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return written_df.select(*df.columns) if partition_by else written_df


def write_outputs(
    output_dir: str, **tables: DataFrame | Callable[[], DataFrame]
) -> Outputs:
    """Write each table to `<output_dir>/<name>` concurrently and return the written tables by name.

    If building a DataFrame triggers Spark jobs, pass a callable so that those jobs also run concurrently.
    """

    def write_output(name: str) -> DataFrame:
        table = tables[name]
        return save(
            table if isinstance(table, DataFrame) else table(), f"{output_dir}/{name}"
        )

    return dict(
        zip(tables, map_concurrently(SparkSession.active(), write_output, tables))
    )
