"""Incremental jobs produce the same tables regardless of batching, arrival order or interruptions."""

import random
from datetime import date
from decimal import Decimal
from itertools import batched, count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyloom.plans.documents.conversations import run_memory_stream
from tallyloom.plans.ingestion.bookings import run_incremental_load
from tallyloom.plans.ingestion.library import run_sync
from tallyloom.plans.sales.weekly import run_weekly_stream
from tallyloom.sources.tables import stream_table
from tallyloom.streaming.changes import UpsertTable
from tallyloom.streaming.mirror import FileMirror
from tests.helpers import (
    make_arrow_table,
    assert_rows_equal,
    make_upload_rows,
    make_zip,
)


@pytest.fixture
def arrive(spark, tmp_path):
    """Return a function that appends rows to a table as a new file and streams the table, one file per micro-batch."""
    file_counter = count()

    def append_rows(table_name, rows):
        table_dir = tmp_path / f"{table_name}.parquet"
        table_dir.mkdir(exist_ok=True)
        pq.write_table(
            make_arrow_table(table_name, rows),
            table_dir / f"{next(file_counter)}.parquet",
        )
        return stream_table(spark, str(tmp_path), table_name, maxFilesPerTrigger=1)

    return append_rows


def test_mirror_keeps_latest_version_and_breaks_ties_by_lowest_id(arrive, output):
    arrive(
        "stored_files",
        make_upload_rows(
            "x",
            {"/d/a.csv": "first", "/d/b.CSV": "later id", "/d/c.txt": "", "/e.csv": ""},
            10,
            day=5,
        ),
    )
    run_sync(arrive("stored_files", []), output, "/d/", ".csv")
    run_sync(
        arrive("stored_files", make_upload_rows("x", {"/d/a.csv": "stale"}, 20, day=4)),
        output,
        "/d/",
        ".csv",
    )
    stream = arrive(
        "stored_files",
        make_upload_rows("x", {"/d/a.csv": "same time"}, 30, day=5)
        + make_upload_rows("x", {"/d/b.CSV": "lower id"}, 1, day=5),
    )
    outputs = run_sync(stream, output, "/d/", ".csv")
    assert_rows_equal(
        outputs["files"].select("file_id", "payload"),
        [(10, b"first"), (1, b"lower id")],
    )
    assert_rows_equal(
        outputs["outcomes"].select("file_id", "accepted"),
        [(10, True), (11, True), (20, False), (30, False), (1, True)],
    )


def test_interrupted_batch_is_replayed_in_full(arrive, output):
    stream = arrive("stored_files", make_upload_rows("x", {"/a": "1", "/b": "2"}))
    attempts = []

    def fail_once(batch_df, batch_id):
        attempts.append((batch_id, batch_df.count()))
        if len(attempts) == 1:
            raise OSError("interrupted")

    with pytest.raises(StreamingQueryException):
        FileMirror(stream, output).sync(fail_once)
    mirror = FileMirror(stream, output)
    mirror.sync(fail_once)
    assert attempts == [(0, 2), (0, 2)]
    assert (
        mirror.manifest().count() == mirror.outcomes().filter("accepted").count() == 2
    )


def test_reuploaded_archive_replaces_its_records_even_if_unreadable(arrive, output):
    def load_archives(first_id, day, **archives):
        files = {
            f"/bookings/U/{name}.zip": content for name, content in archives.items()
        }
        records_df = run_incremental_load(
            arrive("stored_files", make_upload_rows("bookings", files, first_id, day)),
            output,
        )
        return sorted(row.net_amount for row in records_df.collect())

    def make_archive(*amounts):
        return make_zip(
            {"m.csv": "\n".join(["Net Amount", *map(str, amounts)]).encode()}
        )

    assert load_archives(1, 1, a=make_archive(1, 1), b=make_archive(2)) == [1, 1, 2]
    assert load_archives(3, 2, a=make_archive(3)) == [2, 3]
    assert load_archives(4, 0, a=make_archive(4)) == [2, 3]
    assert load_archives(5, 3, b=b"not an archive") == [3]


def test_late_arriving_sales_update_weekly_totals_exactly_once(arrive, output):
    def make_sale(day, ordered):
        return {"record_day": day, "ordered": ordered}

    sunday = date(2024, 1, 7)
    monday = date(2024, 1, 8)
    run_weekly_stream(
        arrive(
            "daily_sales",
            [
                make_sale(sunday, "$1,234.50"),
                make_sale(monday, "5"),
                make_sale(None, "9"),
            ],
        ),
        output,
    )
    arrive("daily_sales", [make_sale(date(2029, 1, 1), "n/a")])
    stream = arrive(
        "daily_sales", [make_sale(sunday, " (1,000)"), make_sale(sunday, "(-1)")]
    )
    for _ in range(2):
        weekly_df = run_weekly_stream(stream, output).select(
            "week_start", "n_rows", "ordered"
        )
        assert_rows_equal(
            weekly_df,
            [
                (date(2024, 1, 1), 3, Decimal("234.50")),
                (monday, 1, Decimal(5)),
                (date(2029, 1, 1), 1, Decimal(0)),
            ],
        )


def test_memory_stream_processes_each_turn_exactly_once(arrive, output):
    # Synthetic chat turns.
    turns = [
        {"conv_id": 1, "role": role, "text": text}
        for role, text in [("user", "hi"), ("User", "no"), ("assistant", None)]
    ]
    run_memory_stream(arrive("conversations", turns), output)
    stream = arrive("conversations", turns)
    for _ in range(2):
        assert_rows_equal(
            run_memory_stream(stream, output).drop("embedding"),
            [(1, None, "User previously responded with hi")] * 2,
        )


@pytest.mark.parametrize("batch_size", [60, 9])
def test_mirror_outcomes_match_sequential_processing(arrive, output, batch_size):
    rng = random.Random(0)
    latest_by_path = {}
    expected = []
    file_ids = sorted(rng.sample(range(-200_000, 200_000), 60))
    days = [i // 6 + rng.randrange(3) for i in range(60)]
    rows = [
        make_upload_rows("x", {rng.choice("aabc"): str(file_id)}, file_id, day)[0]
        for file_id, day in zip(file_ids, days)
    ]
    for row in rows:
        if (
            accepted := row["file_path"] not in latest_by_path
            or row["modified"] > latest_by_path[row["file_path"]]["modified"]
        ):
            latest_by_path[row["file_path"]] = row
        expected.append((row["file_id"], accepted))
    for batch in batched(rows, batch_size):
        mirror = FileMirror(
            arrive("stored_files", batch[::-1]), output, compact_every=3
        )
        mirror.sync()
    assert_rows_equal(mirror.outcomes().select("file_id", "accepted"), expected)
    assert_rows_equal(
        mirror.files().select("file_path", "payload"),
        [(path, row["payload"]) for path, row in latest_by_path.items()],
    )


def test_upsert_table_read_skips_batches_before_last_compaction(spark, output):
    def make_changes(batch_id: int):
        return spark.range(batch_id, batch_id + 2).selectExpr(
            "id", f"{batch_id} AS value"
        )

    table = UpsertTable(output, make_changes(0), ["id"], compact_every=3)
    for batch_id in (0, 1, 2, 3, 3, 4):
        table.write(make_changes(batch_id), batch_id)
    assert_rows_equal(table.latest(), enumerate([0, 1, 2, 3, 4, 4]))
    assert {path.split("/")[-2] for path in table.latest().inputFiles()} == {
        "batch_id=-1",
        "batch_id=3",
        "batch_id=4",
    }
