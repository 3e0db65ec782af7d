"""Tests for column expressions, reshaping, ranking, quantiles and snapshot tables."""

import math
from datetime import date
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, desc, lit, row_number

from tallyloom.__main__ import main
from tallyloom.functions import arrays, dates, numbers, strings, text
from tallyloom.operators import columns, quantiles, ranking, reshape
from tallyloom.operators.joins import join_group_summary, join_lookup
from tallyloom.operators.reconciliation import compare_totals, check_grain
from tallyloom.runtime import (
    SizeLimitError,
    collect_bounded,
    materialize,
    get_shared_dir,
    temporary_stages,
    run_concurrently,
)
from tallyloom.sources import snapshots
from tests.helpers import assert_rows_equal


@pytest.mark.parametrize(
    "function, cases",
    [
        (
            numbers.parse_amount,
            {
                "$1,234.50": Decimal("1234.5"),
                " (1,234) ": -1234,
                "n/a": None,
                "5\n": None,
                "9" * 30: None,
            },
        ),
        (
            numbers.parse_integer,
            {"007": 7, "-7": None, " 7": None, "9" * 10: None, "": None},
        ),
        (numbers.parse_number, {"-.5e1": -5.0, "NaN": None, "1e999": None, "1d": None}),
        (
            dates.parse_date,
            {
                "20200229": date(2020, 2, 29),
                "2020/01/02": date(2020, 1, 2),
                "2019-02-29": None,
            },
        ),
        (dates.parse_date, {"2020-1-2": None, "2020-01/02": None, " 20200102": None}),
        (
            dates.calendar_parts,
            {
                "2021-01-03": {
                    "year": 2021,
                    "month": 1,
                    "month_name": "Jan",
                    "iso_week": 53,
                    "weekday": 6,
                }
            },
        ),
        (lambda day: dates.period_label(day, "yyyy.MM", -1), {"2020-02-29": "2019.02"}),
        (lambda code: strings.pad_code(code, 3), {" 20": "020", "1234": "1234"}),
        (
            lambda part: strings.composite_key([part, lit(3)]),
            {" 12 ": "12|3", None: None},
        ),
        (
            strings.parse_list,
            {"['a', '', 'b c']": ["a", "b c"], "[]": [], "1, 3": ["1", "3"]},
        ),
        (
            strings.title_from_url,
            {"https://a.example/b-c_d?x=ftp://y": "a.example b c d?x=ftp:  y"},
        ),
        (text.fold_accents, {"Café ½ ﬁ 北": "Cafe 12 fi "}),
        (text.tokenize, {"It's 4, ok": ["It", "'", "s", "4", ",", "ok"]}),
        (
            text.html_to_text,
            {
                "<SCRIPT>'</p>'</Script>a<!-- > -->&nbsp;&lt;b&gt; 1 < 2<style></style>": "a <b> 1 < 2"
            },
        ),
        (text.decode_entities, {f"&#{'9' * 5000};&amp;": "�&"}),
        (
            lambda value: arrays.one_hot(value, ["a", "b"]),
            {"b": [0, 1], "c": [0, 0], None: [0, 0]},
        ),
    ],
)
def test_column_expressions(spark, function, cases):
    df = spark.createDataFrame(list(zip(cases)), "value string")
    assert_rows_equal(df.select("value", function(col("value"))), cases.items())


def test_vector_expressions(spark):
    a = arrays.double_array_literal([3, 4])
    b = arrays.double_array_literal([0, 0])
    exprs = [
        arrays.dot(a, a),
        arrays.squared_distance(a, b),
        arrays.cosine_distance(a, a),
        arrays.cosine_distance(a, b),
    ]
    assert_rows_equal(
        spark.range(1).select(*exprs, arrays.row_mean([lit(1), lit(None), lit(2)])),
        [(25, 25, 0, None, 1.5)],
    )
    with pytest.raises(PySparkException, match="unknown category 0"):
        spark.range(1).select(arrays.one_hot("id", [1], strict=True)).collect()


def test_conform_to_schema_renames_casts_and_fills(spark):
    raw_df = spark.createDataFrame(
        [("7", "x"), ("bad", "y")], "old string, other string"
    )
    conformed_df = columns.conform_to_schema(
        raw_df,
        "unit string, n int, gap date",
        {"old": "n"},
        {"unit": "East", "gap": None},
    )
    assert_rows_equal(conformed_df, [("East", 7, None), ("East", None, None)])
    assert columns.drop_empty_columns(conformed_df).columns == ["unit", "n"]
    assert columns.get_columns_by_kind(conformed_df, "categorical") == ["unit"]
    with pytest.raises(ValueError, match="lacks"):
        columns.conform_to_schema(raw_df, "n int")
    with pytest.raises(ValueError, match="clash"):
        columns.sanitize_columns(raw_df.toDF("A B", "a_-b"))


def test_union_fills_missing_columns_and_preserves_nulls(spark):
    dfs = [
        spark.createDataFrame([(1, None)], "a int, B int"),
        spark.createDataFrame([(2, 3)], "b int, c int"),
    ]
    assert_rows_equal(columns.union_by_name(dfs, fill=0), [(1, None, 0), (0, 2, 3)])


def test_pivot_infers_periods(spark):
    long_df = spark.createDataFrame(
        [("a", 2, 1), ("a", 2, 2), ("b", 1, 5)], "key string, period int, value int"
    )
    wide_df = reshape.pivot_periods(long_df, ["key"], "period", {"v": "value"})
    assert wide_df.columns == ["key", "v_1", "v_2"]
    assert_rows_equal(wide_df, [("a", 0, 3), ("b", 5, 0)])


def test_null_join_keys_match_summaries_but_not_lookups(spark):
    facts = spark.createDataFrame([(1,), (None,)], "key int")
    lookup = facts.withColumn("found", lit(True))
    assert_rows_equal(join_lookup(facts, lookup, ["key"]), [(1, True), (None, None)])
    assert_rows_equal(
        join_group_summary(facts, lookup, ["key"]), [(1, True), (None, True)]
    )


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_running_total_and_row_number_match_window_functions(spark, keys):
    df = spark.range(500).selectExpr(
        "id", "if(id % 3 = 0, NULL, id % 7) AS key", "nullif(id % 5, 0) AS value"
    )
    order = [desc("value"), col("id")]
    window = Window.partitionBy(*keys).orderBy(*order)
    assert_rows_equal(
        ranking.running_total(df, order, "value", "sum", keys),
        df.withColumn("sum", F.sum("value").over(window)),
    )
    expected = df.select(
        "*", count("*").over(Window.partitionBy(*keys)), row_number().over(window) - 1
    )
    assert_rows_equal(
        ranking.with_row_number(df, order, "rank", keys, start=0, group_size="n"),
        expected,
    )


@pytest.mark.parametrize(
    "options",
    [{}, {"task_rows": 10}, {"discrete": True}, {"discrete": True, "task_rows": 10}],
)
def test_quantiles_are_exact_for_every_strategy(spark, options):
    df = spark.range(90_000).selectExpr(
        "CASE WHEN id < 3 THEN id WHEN id < 7 THEN 3 WHEN id < 10007 THEN 4 WHEN id < 30000 THEN 5 END AS key",
        "CASE WHEN id = 0 THEN double('nan') WHEN key = 5 THEN id % 4 ELSE exp(5 * sin(id)) END AS x",
    )
    levels = {
        "low": 0.0,
        "q1": 0.25,
        "near": 0.2501,
        "median": 0.5,
        "cut": 0.995,
        "top": 1.0,
    }
    groups = df.toPandas().dropna(subset="x").groupby("key", dropna=False)
    expected = [
        (
            None if math.isnan(key) else int(key),
            *np.quantile(group.x, list(levels.values())),
        )
        for key, group in groups
    ]
    assert_rows_equal(
        quantiles.group_quantiles(df, ["key"], "x", levels, **options),
        expected,
        rel=1e-12,
    )


@pytest.mark.parametrize(("discrete", "passes"), [(False, 2), (True, 1)])
def test_large_group_quantiles_scan_input_at_most_twice(spark, discrete, passes):
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    df = spark.range(20_001).mapInArrow(count_rows, "id long")
    assert_rows_equal(
        quantiles.group_quantiles(
            df, [], "id", quantiles.MEDIAN, discrete, task_rows=10
        ),
        [(10_000,)],
    )
    assert rows_scanned.value == passes * 20_001


def test_reconciliation_checks_detect_mismatches(spark):
    df = spark.range(3).withColumn("amount", lit(1))
    assert_rows_equal(check_grain(df.union(df), df, ["id"]), [(3, 3, 3, True)])
    assert_rows_equal(
        check_grain(df, df.withColumn("id", col("id") + 1), ["id"]), [(3, 3, 3, False)]
    )
    assert_rows_equal(
        compare_totals(df, df.where("id > 0"), ["id"], "amount")
        .where("NOT agrees")
        .select("id"),
        [(0,)],
    )


def test_write_overwrites_only_target_period_and_append_is_idempotent(spark, tmp_path):
    snapshot_path = str(tmp_path / "periods")
    history_path = str(tmp_path / "history")
    for period, n in [("2020.10", 1), ("2021.10", 5), ("2021.10", 0)]:
        snapshots.write_period(spark.range(n), snapshot_path, period)
        history_df = snapshots.append_if_absent(
            spark.range(n + 1).withColumn("period", lit(period)), history_path, "period"
        )
    assert snapshots.read_period(spark, snapshot_path, "2021.10").isEmpty()
    assert_rows_equal(
        snapshots.read_period(spark, snapshot_path, "2021.10", years_back=1),
        [(0, "2020.10")],
    )
    assert history_df.count() == 8


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "rows")) == 3
    with pytest.raises(SizeLimitError):
        collect_bounded(spark.range(4), 3, "rows")


def test_materialize_uses_shared_dir_and_cluster_requires_checkpoint_dir(spark):
    shared_dir = get_shared_dir(spark).removeprefix("file:")
    assert all(shared_dir in path for path in materialize(spark.range(3)).inputFiles())
    unconfigured_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(unconfigured_session)


def test_cli_lists_and_runs_queries(spark, medium, output, capsys):
    main([])
    assert "fund_churn: The funds that" in capsys.readouterr().out
    main(["fund_churn", medium, "--output", output])
    assert {row.status for row in spark.read.parquet(output).collect()} == {
        "New",
        "Discontinued",
    }


def test_temporary_stages_deletes_only_tables_created_in_scope(spark):
    outer_df = materialize(spark.range(1))
    with temporary_stages(spark):
        scoped_dfs = [
            materialize(outer_df),
            *run_concurrently(spark, lambda: materialize(spark.range(2))),
        ]
        files = [
            Path(df.inputFiles()[0].removeprefix("file:"))
            for df in [outer_df, *scoped_dfs]
        ]
    assert [file.exists() for file in files] == [True, False, False]


def test_python_udf_is_applied_only_to_values_that_need_it(spark, monkeypatch):
    monkeypatch.setattr(
        text,
        "per_row",
        lambda function, return_type, column: concat(lit("sent "), column),
    )
    df = spark.createDataFrame([("<b>plain</b>",), ("é",), ("&lt;",)], "value string")
    expected = [
        ("<b>plain</b>", "<b>plain</b>"),
        ("sent é", "é"),
        ("&lt;", "sent &lt;"),
    ]
    assert_rows_equal(
        df.select(text.fold_accents("value"), text.decode_entities("value")), expected
    )
