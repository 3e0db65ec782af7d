"""Remove boilerplate lines shared across many sites, such as cookie banners, share buttons and footers.

Lines are classified by distinct site count, so a line repeated on every page of just one site is retained. The count
is estimated with a HyperLogLog sketch per line, which uses bounded memory regardless of line frequency.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    posexplode,
    sequence,
    size,
    split,
    transform,
    when,
)

from tallyloom.llm.columns import (
    column,
    content_hash,
    evaluate_once,
    with_lookup_column,
    document_join_key,
    text_or_empty,
    unique_column_name,
)
from tallyloom.runtime import materialize

# Estimates within this many standard errors of the threshold are verified with an exact count.
_SKETCH_ERROR_MARGIN = 6


def remove_boilerplate(
    docs_df: DataFrame,
    min_sites: int = 10,
    site_col: str = "source",
    id_col: str = "doc_id",
    text_col: str = "text",
    sketch_bits: int = 12,
) -> DataFrame:
    """Remove lines that occur on at least `min_sites` sites, and add `n_lines` and `n_removed_lines` columns.

    Text is split on line feeds, and lines are compared after trimming spaces, tabs and carriage returns. Blank
    lines are always retained, and retained lines are not modified. Null text stays null; null and empty text have
    zero lines. Documents with a null site are cleaned but do not contribute to site counts. Duplicate rows do not
    affect site counts either.
    """
    join_key = document_join_key(id_col, text_col)
    text_lines = split(text_or_empty(text_col), "\n")
    keyed_df = docs_df.select(
        join_key.alias("key"),
        column(site_col).cast("string").alias("site"),
        text_lines.alias("parts"),
    )
    trimmed_line = btrim(col("content"), lit(" \t\r"))
    lines_df = keyed_df.select(
        "key", "site", posexplode("parts").alias("number", "content")
    ).filter(trimmed_line != "")
    lines_df = materialize(
        lines_df.select(
            "key", "site", "number", content_hash(trimmed_line).alias("line")
        )
    )
    boilerplate_df = find_boilerplate_lines(lines_df, min_sites, sketch_bits)
    removed_col = unique_column_name(docs_df, "removed")
    annotated_df = with_lookup_column(
        docs_df,
        join_key,
        materialize(boilerplate_df.groupBy("key").agg(collect_set("number"))),
        removed_col,
    )
    removed_indices = col(removed_col)

    def concat_retained_lines(lines: Column) -> Column:
        retained_indices = array_except(
            sequence(lit(0), size(lines) - 1), removed_indices
        )
        return array_join(transform(retained_indices, lambda i: lines[i]), "\n")

    output_columns = {
        text_col: when(removed_indices.isNull(), column(text_col)).otherwise(
            evaluate_once(text_lines, concat_retained_lines)
        ),
        "n_lines": when(text_or_empty(text_col) == "", 0)
        .otherwise(size(text_lines))
        .cast("long"),
        "n_removed_lines": coalesce(array_size(removed_indices), lit(0)).cast("long"),
    }
    return annotated_df.withColumns(output_columns).drop(removed_col)


def find_boilerplate_lines(
    lines_df: DataFrame, min_sites: int, sketch_bits: int = 12
) -> DataFrame:
    """Return rows whose `line` occurs on at least `min_sites` distinct sites, adding `sites` (the count) and `is_exact`.

    Each task builds partial sketches of at most `2 ** sketch_bits` registers, which the aggregation merges. Lines
    whose estimate is too close to the threshold are then counted exactly. Only one join processes all rows, and no
    join feeds directly into a group-by on `line`, so Spark can split a skewed line across many tasks.
    """
    if min_sites < 1:
        raise ValueError("min_sites must be at least 1")
    error_factor = math.exp(_SKETCH_ERROR_MARGIN * 1.04 / math.sqrt(2**sketch_bits))
    lower_bound = math.floor(min_sites / error_factor)
    upper_bound = math.ceil(min_sites * error_factor)
    approx_site_count = hll_sketch_estimate(hll_sketch_agg("site", sketch_bits))
    site_count = col("sites")
    approx_counts_df = materialize(
        lines_df.groupBy("line")
        .agg(approx_site_count.alias("sites"))
        .filter(site_count >= lower_bound)
    )
    candidates_df = materialize(lines_df.join(approx_counts_df, "line")).withColumn(
        "is_exact", site_count <= upper_bound
    )
    borderline_df = candidates_df.filter("is_exact").drop("sites")
    exact_counts_df = (
        borderline_df.groupBy("line")
        .agg(count_distinct("site").alias("sites"))
        .filter(site_count >= min_sites)
    )
    return candidates_df.filter(~col("is_exact")).unionByName(
        borderline_df.join(materialize(exact_counts_df), "line")
    )
