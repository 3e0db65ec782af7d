"""Text, table and link extraction, and link reachability, for stored web pages with `url` and `html` columns."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    btrim,
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    when,
)

from tallyloom.functions import all_not_null
from tallyloom.functions.draws import random_int
from tallyloom.functions.strings import title_from_url, url_authority
from tallyloom.functions.text import (
    ASCII_WHITESPACE,
    HTML_COMMENT_PATTERN,
    HTML_TAG_PATTERN,
    decode_entities,
    html_element_pattern,
    html_to_text,
)
from tallyloom.operators.columns import union_by_name
from tallyloom.operators.joins import join_group_summary, join_lookup
from tallyloom.runtime import materialize, compute_num_partitions

JAVASCRIPT_NOTICE = "enable JavaScript"
LINKS_PER_TASK = 200_000
_STEPS_PER_TABLE = 16
_PAGE, _PART = ["host", "url"], ["host", "part"]
# Captures the href value of an anchor tag. Quoted values of preceding attributes are skipped entirely.
_HREF_PATTERN = r"""(?i)<a(?=\s)(?:\s++|[^\s>"']++|"[^"]*+"|'[^']*+')*?(?<=[\s"'])href\s*=\s*("[^"]*"|'[^']*'|[^\s>]*)"""


def extract_page_texts(pages: DataFrame) -> DataFrame:
    """Replace `html` with `title`, `page_text`, and a `needs_script` flag for pages that ask to enable JavaScript."""
    title, body = title_from_url("url"), col("html")
    output_columns = {
        "title": title,
        "page_text": concat(title, lit(". "), body),
        "needs_script": body.contains(JAVASCRIPT_NOTICE),
    }
    return (
        pages.filter(all_not_null("url", "html"))
        .withColumn("html", html_to_text("html"))
        .withColumns(output_columns)
        .drop("html")
    )


def _strip_comments_and_scripts() -> Column:
    return regexp_replace(
        "html", f"(?is){HTML_COMMENT_PATTERN}|{html_element_pattern('script')}", ""
    )


def _element_content_pattern(tag: str, terminating_tags: str) -> str:
    """Build a regex that captures an element's content, even if its end tag is omitted."""
    return rf"(?is)<{tag}(?:\s[^>]*)?>(.*?)(?=</?(?:{terminating_tags})[\s>]|\z)"


def extract_table_column(pages: DataFrame) -> DataFrame:
    """Extract the `row_no` and first `cell` of each row in each page's first table body, skipping the first row."""
    table_body = regexp_extract(
        _strip_comments_and_scripts(),
        _element_content_pattern("tbody", "tbody|tfoot|table"),
        1,
    )
    row_array = regexp_extract_all(
        table_body, lit(_element_content_pattern("tr", "tr"))
    )
    rows = pages.select("url", posexplode(row_array).alias("row_no", "row"))
    cell_pattern = _element_content_pattern("td", "td|th")
    cell_text = decode_entities(
        regexp_replace(regexp_extract("row", cell_pattern, 1), HTML_TAG_PATTERN, "")
    )
    data_rows = rows.filter((col("row_no") > 0) & col("row").rlike(cell_pattern))
    return data_rows.select(
        "url", "row_no", btrim(cell_text, lit(ASCII_WHITESPACE)).alias("cell")
    )


def extract_links(pages: DataFrame) -> DataFrame:
    """Extract distinct `source` to `target` links within each `host`. Relative URLs resolve against the site root."""

    def resolve_href(quoted_href: Column) -> Column:
        href = regexp_replace(quoted_href, r"""(?s)^(["'])(.*)\1\z""", "$2")
        absolute = when(url_authority(href) == col("host"), href)
        relative = concat(
            lit("https://"), "host", lit("/"), regexp_replace(href, "^/", "")
        )
        resolved = when(href.rlike("^https?://"), absolute).when(
            ~href.rlike("^(#|mailto:)"), relative
        )
        return regexp_replace(resolved, r"/\z", "")

    anchors = pages.select(
        url_authority("url").alias("host"),
        col("url").alias("source"),
        explode(
            array_distinct(
                regexp_extract_all(_strip_comments_and_scripts(), lit(_HREF_PATTERN))
            )
        ).alias("href"),
    )
    return (
        anchors.select("host", "source", resolve_href(col("href")).alias("target"))
        .filter(all_not_null("target"))
        .distinct()
    )


def find_reachable_pages(
    links: DataFrame, seeds: DataFrame, task_links: int = LINKS_PER_TASK
) -> DataFrame:
    """Find each `url` reachable from the seeds' `host` and `url`, with its shortest path length as `depth`.

    Links must not cross hosts. Each host is split into partitions of about `task_links` links; most need only one.
    In each iteration, tasks traverse all links within their partitions. A partition is searched again only if a
    link from another partition reaches one of its pages by a shorter path.
    """
    entry_points = seeds.select(
        "host", col("url").alias("target"), lit(0).alias("depth")
    )
    edges = materialize(union_by_name([links, entry_points]))
    partitions_per_host = materialize(
        edges.groupBy("host").agg(ceil(count("*") / task_links).alias("parts"))
    )
    n_tasks = compute_num_partitions(links.sparkSession, edges.count(), task_links)

    def assign_partition(url: Column) -> Column:
        return random_int(col("parts"), url, purpose="part")

    partition_columns = {
        "part": assign_partition(coalesce("source", "target")),
        "target_part": assign_partition(col("target")),
    }
    active_edges = (
        join_group_summary(edges, partitions_per_host, ["host"])
        .withColumns(partition_columns)
        .drop("parts")
    )
    iteration_results = []
    links = active_edges.filter(all_not_null("source"))
    while True:
        schema = "host string, url string, part bigint, depth int, crossed boolean"
        reached = (
            active_edges.repartition(n_tasks, *_PART)
            .mapInArrow(_search_link_partition, schema)
            .groupBy(*_PAGE, "part")
        )
        reached = reached.agg(
            F.min("depth").alias("depth"), bool_or("crossed").alias("crossed")
        )
        if iteration_results:
            visited = (
                union_by_name(iteration_results)
                .groupBy(*_PAGE)
                .agg(F.min("depth").alias("known"))
            )
            reached = (
                reached.join(visited, _PAGE, "left")
                .filter("known IS NULL OR depth < known")
                .drop("known")
            )
        iteration_results.append(materialize(reached))
        if (frontier := iteration_results[-1].filter("crossed")).isEmpty():
            return (
                union_by_name(iteration_results)
                .groupBy(*_PAGE)
                .agg(F.min("depth").alias("depth"))
            )
        if len(iteration_results) > _STEPS_PER_TABLE:
            iteration_results = [materialize(union_by_name(iteration_results))]
        entry_points = frontier.select(
            *_PART,
            col("url").alias("target"),
            col("part").alias("target_part"),
            "depth",
        )
        active_edges = union_by_name(
            [
                join_lookup(
                    links, frontier.select(*_PART).distinct(), _PART, "left_semi"
                ),
                entry_points,
            ]
        )


def _factorize(chunks: list[pa.Array]) -> np.ndarray:
    """Dictionary-encode the values as integer codes. Null gets its own code."""
    encoded = pa.chunked_array(chunks).dictionary_encode(null_encoding="encode")
    return np.concatenate(
        [chunk.indices.to_numpy() for chunk in encoded.chunks], dtype=np.int64
    )


def _search_link_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Find shortest paths in all of a task's link partitions at once. A null `source` seeds `target` at `depth`.

    The search runs on integer page IDs. The URLs stay in Arrow, where they use far less memory.
    """
    if not (batch_list := list(batches)):
        return
    edges = pa.Table.from_batches(batch_list)
    host_ids = _factorize(edges["host"].chunks)
    url_ids = _factorize(edges["source"].chunks + edges["target"].chunks)
    page_ids = _factorize([pa.array(np.tile(host_ids, 2) * len(url_ids) + url_ids)])
    (sources, targets), depths = np.split(page_ids, 2), np.full(
        page_ids.max() + 1, np.inf
    )
    candidate_depths = edges["depth"].cast("double").fill_null(np.inf).to_numpy()
    while (is_shorter := candidate_depths < depths[targets]).any():
        np.minimum.at(depths, targets[is_shorter], candidate_depths[is_shorter])
        candidate_depths = depths[sources] + 1
    crosses_partition = edges["part"].to_numpy() != edges["target_part"].to_numpy()
    row_indices = np.unique(2 * targets + crosses_partition, return_index=True)[1]
    row_indices = row_indices[depths[targets[row_indices]] < np.inf]
    key_columns = (
        edges.select(["host", "target", "target_part"]).take(row_indices).columns
    )
    output_columns = [
        *key_columns,
        depths[targets[row_indices]].astype(np.int32),
        crosses_partition[row_indices],
    ]
    yield from pa.table(
        output_columns, names=[*_PAGE, "part", "depth", "crossed"]
    ).to_batches()
