"""Test archive, listing and report ingestion and table copies. Inline files are synthetic, some deliberately corrupt."""

import csv
import io
import json
import re
import zipfile
from collections import Counter
from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path

import pytest

from tallyloom.plans.cities.reports import city_report_merge, merge_reports
from tallyloom.plans.ingestion import bookings
from tallyloom.plans.ingestion.library import parse_file_listing
from tallyloom.plans.ingestion.transfer import run_copy
from tallyloom.sources import archives
from tallyloom.sources.archives import extract_archives, read_csv_with_schema_drift
from tallyloom.sources.delimited import read_delimited, with_lineage
from tallyloom.sources.files import list_files, read_files
from tallyloom.sources.sinks import write_delimited
from tests.helpers import (
    assert_rows_equal,
    get_latest_payloads,
    query_duckdb,
    make_table_df,
    settings,
    make_upload_rows,
    write_files,
    write_tables,
    make_zip,
)

ARCHIVES = {
    "/bookings/East/a.ZIP": make_zip(
        {
            "x/": b"",
            "x/one.CSV": '﻿NET AMOUNT,Bill-To Name,Fiscal Year,Spare\r\n\r\n1.005,"Zoë ""Z""\nLtd|",2020,\r\n'.encode(),
            "y/one.CSV": b"Bill-To Name,Net Amount,Fiscal Year\nZo\xeb,1,200.50,+7\n a ,,99999999999\nb,1e3,\nc\n",
            "y/empty.csv": b"Net Amount\n",
            "notes.txt": b"Net Amount\n5\n",
        }
    ),
    "/bookings/East/cut.zip": make_zip({"one.csv": b"Net Amount\n1\n"})[:-9],
    "/bookings/East/flipped.zip": make_zip(
        {"good.csv": b"A\n1\n", "bad.txt": b"intact"}
    ).replace(b"intact", b"broken"),
    "/bookings/East/hollow.zip": make_zip({}),
    "/bookings/East/stray.txt": b"text",
}


@pytest.fixture
def odd_archives(tmp_path):
    return write_tables(
        tmp_path / "data", stored_files=make_upload_rows("bookings", ARCHIVES)
    )


def read_csv_members(data_dir) -> list[tuple[str, str, list[list[str]]]]:
    members = []
    for path, payload in get_latest_payloads(data_dir, "bookings").items():
        if path.lower().endswith(".zip") and zipfile.is_zipfile(io.BytesIO(payload)):
            archive = zipfile.ZipFile(io.BytesIO(payload))
            for name in filter(
                lambda name: name.lower().endswith(".csv"), archive.namelist()
            ):
                try:
                    text = archive.read(name).decode("utf-8-sig")
                except UnicodeDecodeError:
                    text = archive.read(name).decode("latin-1")
                members.append(
                    (
                        path,
                        name,
                        [
                            row
                            for row in csv.reader(io.StringIO(text, newline=""))
                            if row
                        ],
                    )
                )
    return members


def test_bookings_match_sequential_reference(spark, medium):
    def parse_int(text):
        return int(text) if text.isdigit() else None

    converters = {
        "fiscal_year": parse_int,
        "fiscal_period": parse_int,
        "net_amount": Decimal,
    }
    records = []
    invalid_records = []
    filled_counts = Counter()
    for path, member, (header, *rows) in read_csv_members(medium):
        for record_no, row in enumerate(rows, start=1):
            cells = {
                name.lower().replace("-", "").replace(" ", "_"): cell
                for name, cell in zip(header, row)
                if cell
            }
            filled_counts.update(cells.keys())
            if not re.fullmatch(r"-?\d+(\.\d+)?", cells.get("net_amount", "")):
                invalid_records.append(
                    (
                        path,
                        member,
                        record_no,
                        cells.pop("net_amount", None),
                        len(row),
                        len(header),
                    )
                )
            values = [
                converters.get(name, str)(cells[name]) if name in cells else None
                for name in bookings.FIELDS
            ]
            records.append((path, member, record_no, path.split("/")[2], *values))
    assert_rows_equal(bookings.bookings_archive_ingest(spark, medium), records)
    assert_rows_equal(
        bookings.bookings_amount_audit(spark, medium).drop("reason"), invalid_records
    )
    profile_df = (
        bookings.bookings_column_profile(spark, medium)
        .filter("NOT all_empty")
        .select("column_name", "n_filled", "n_missing")
    )
    assert_rows_equal(
        profile_df, [(name, n, len(records) - n) for name, n in filled_counts.items()]
    )
    period_counts = Counter((record[3], record[4], record[6]) for record in records)
    totals_df = bookings.bookings_incremental_load(spark, medium).select(
        "business_unit", "fiscal_year", "fiscal_period", "n_records"
    )
    assert_rows_equal(totals_df, [(*period, n) for period, n in period_counts.items()])


def test_ingest_consolidates_directory_with_malformed_archives(spark, tmp_path, output):
    write_files(tmp_path / "in put", ARCHIVES)
    outputs = bookings.run_ingest(
        spark, str(tmp_path / "in put" / "bookings"), output, single_file=True
    )
    expected = [
        ("x/one.CSV", 1, 2020, 'Zoë "Z"\nLtd|', Decimal("1.01")),
        ("y/one.CSV", 1, None, "Zoë", Decimal(1)),
        ("y/one.CSV", 2, None, " a ", None),
        ("y/one.CSV", 3, None, "b", None),
        ("y/one.CSV", 4, None, "c", None),
    ]
    records_df = spark.read.parquet(f"{output}/bookings").filter(
        "business_unit = 'East'"
    )
    assert_rows_equal(
        records_df.select(
            "member", "record_no", "fiscal_year", "billto_name", "net_amount"
        ),
        expected,
    )
    assert_rows_equal(
        outputs["unreadable"].select("file_path"),
        [("/bookings/East/cut.zip",), ("/bookings/East/flipped.zip",)],
    )
    assert_rows_equal(
        outputs["archives"].select("file_name"),
        zip(["a.ZIP", "cut.zip", "flipped.zip", "hollow.zip"]),
    )
    [export_path] = Path(output, "consolidated").glob("*.csv")
    assert_rows_equal(outputs["manifest"], [(export_path.name, 5, Decimal("2.01"))])


def test_audit_reports_failure_reason(spark, odd_archives):
    audit_df = bookings.bookings_amount_audit(spark, odd_archives).select(
        "record_no", "raw_amount", "reason"
    )
    assert_rows_equal(
        audit_df,
        [(2, None, "missing"), (3, "1e3", "not_numeric"), (4, None, "shifted")],
    )


def test_profile_counts_header_only_members_and_drops_empty_columns(spark, output):
    outputs = bookings.run_profile(
        spark,
        make_table_df(spark, "stored_files", make_upload_rows("bookings", ARCHIVES)),
        output,
    )
    expected = [
        ("net_amount", 3, 2, 3, 2, False),
        ("billto_name", 2, 1, 5, 0, False),
        ("fiscal_year", 2, 1, 3, 2, False),
        ("spare", 1, 1, 0, 5, True),
    ]
    assert_rows_equal(outputs["profile"], expected)
    cells = [
        row.cells for row in outputs["records"].orderBy("member", "record_no").collect()
    ]
    assert set().union(*cells) == {"billto_name", "fiscal_year", "net_amount"}
    assert cells[3:] == [
        {"billto_name": "b", "net_amount": "1e3"},
        {"billto_name": "c"},
    ]


def test_profile_handles_many_headerless_exports(spark, output):
    exports = {f"{i}.csv": f"x{i},x{i}\n1,2\n".encode() for i in range(1_500)}
    files_df = make_table_df(
        spark,
        "stored_files",
        make_upload_rows("bookings", {"/bookings/U/a.zip": make_zip(exports)}),
    )
    outputs = bookings.run_profile(spark, files_df, output)
    assert outputs["profile"].filter("n_filled = 1").count() == 1_500
    assert outputs["records"].filter("member = '7.csv'").first().cells == {"x7": "1"}


def test_member_is_opened_twice_and_streamed_in_blocks(monkeypatch):
    open_counts = Counter()
    original_open = zipfile.ZipFile.open
    payload = make_zip({"long.csv": b"A\n" + b"1\n" * 1_200 + b"\xe9\n"})

    def counting_open(archive, member):
        open_counts[member.filename] += 1
        return original_open(archive, member)

    monkeypatch.setattr(zipfile.ZipFile, "open", counting_open)
    blocks = list(
        archives._flat_map_members(
            payload, lambda member, *source: archives._iter_csv_blocks(*source)
        )
    )
    assert open_counts == {"long.csv": 2} and [
        block["first_no"] for block in blocks
    ] == [0, 500, 1_000]
    assert blocks[-1]["records"][-1] == ["é"]


def test_inventory_flags_name_collisions_and_corrupt_archives(spark, odd_archives):
    inventory_df = bookings.archive_member_inventory(spark, odd_archives).select(
        "file_id", "member", "name_clash", "status"
    )
    members = [
        (1, name, name.endswith("CSV"), "ok")
        for name in ("x/one.CSV", "y/one.CSV", "y/empty.csv", "notes.txt")
    ]
    assert_rows_equal(
        inventory_df,
        [*members, (2, None, None, "unreadable"), (3, None, None, "unreadable")],
    )


def test_inventory_includes_superseded_uploads(spark, medium):
    expected = []
    for row in query_duckdb(
        medium, "FROM stored_files WHERE area = 'bookings' AND file_path ILIKE '%.zip'"
    ).to_pylist():
        stream = io.BytesIO(row["payload"])
        entries = (
            zipfile.ZipFile(stream).infolist() if zipfile.is_zipfile(stream) else None
        )
        members = (
            [(None, None)]
            if entries is None
            else [(e.filename, e.file_size) for e in entries if not e.is_dir()]
        )
        expected += [(row["file_id"], *member) for member in members]
    assert_rows_equal(
        bookings.archive_member_inventory(spark, medium).select(
            "file_id", "member", "member_bytes"
        ),
        expected,
    )


def test_file_readers_handle_nested_directory(spark, tmp_path):
    root = write_files(
        tmp_path,
        {
            "/a1.csv": "X,Y\n1,2\n",
            "/deep/b.csv": "y,Z\n3,4\n",
            "/a2.zip": make_zip({"m": b"inside"}),
        },
    )
    assert_rows_equal(
        list_files(read_files(spark, root), "a", ".csv").select("file_name", "n_bytes"),
        [("a1.csv", 8)],
    )
    merged_df = read_csv_with_schema_drift(spark, root).select(
        "cells.x", "cells.y", "cells.z"
    )
    assert_rows_equal(merged_df, [("1", "2", None), (None, "3", "4")])
    members_df = extract_archives(
        read_files(spark, root, "*.zip"), ["file_path"], with_content=True
    )
    assert_rows_equal(members_df.select("member", "content"), [("m", b"inside")])
    assert_rows_equal(
        with_lineage(read_delimited(spark, f"{root}/a1.csv"), {"unit": "East"}),
        [("1", "2", "a1.csv", "East")],
    )


def test_delimited_text_round_trips(spark, output):
    df = spark.createDataFrame(
        [(" padded ", 'a|"b"\nc\\'), ("é", None)], "a string, b string"
    )
    write_delimited(df, output, "|")
    assert_rows_equal(read_delimited(spark, output, "|", multiline=True), df)


def test_listing_decodes_urls_once_and_ignores_session_time_zone(spark):
    entries = [
        {"modified": "2021-01-01T00:00:00Z", "file": {}},
        {
            "modified": "2021-03-04T05:06:07+01:00",
            "file": {"url": "https://h:8/d/a+b%2520%C3%A9.CSV?x=/y", "length": "12"},
        },
        {
            "modified": "2021-03-04T04:06",
            "file": {"url": "https://h/d/100% b.csv", "length": "1.5"},
        },
        {"modified": "yesterday", "file": {"url": "https://h/d/c.csv"}},
        {"file": {"url": "https://h/D/other.csv"}},
    ]
    page = json.dumps({"results": entries})
    pages_df = make_table_df(
        spark,
        "stored_files",
        make_upload_rows("catalog", {"/1": page, "/cut": page[:-1], "/html": "<p>"}),
    )
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        assert_rows_equal(
            parse_file_listing(pages_df, "/d/", ".csv").select(
                "entry_no", "host", "file_name", "n_bytes", "modified"
            ),
            [
                (2, "h", "a+b%20é.CSV", 12, datetime(2021, 3, 4, 4, 6, 7, tzinfo=UTC)),
                (3, "h", "100% b.csv", None, datetime(2021, 3, 4, 4, 6, tzinfo=UTC)),
                (4, "h", "c.csv", None, None),
            ],
        )


def test_city_reports_match_sequential_reference(spark, medium):
    metrics_by_city = {}
    for path, payload in get_latest_payloads(medium, "cities").items():
        for row in csv.DictReader(
            [line for line in payload.decode().splitlines() if line][3:-1]
        ):
            values = [float(row[str(year)] or 0) for year in range(2010, 2019)]
            metrics_by_city.setdefault(
                (path.split("/")[2], row["City"]), {}
            ).setdefault(Path(path).stem, values)
    expected = [
        (*city, metrics["gdp"], metrics["retail"])
        for city, metrics in metrics_by_city.items()
        if len(metrics) == 2
    ]
    assert_rows_equal(city_report_merge(spark, medium), expected)


def test_merge_reports_resolves_columns_by_name(spark, tmp_path):
    files = {
        "/R/gdp.csv": 'a\n\nb\nc\nCity,2011,2010\n"X, Y",2,1\n"X, Y",9,9\nZ ,1,1\nfooter,1,1\n\n',
        "/R/retail.csv": 'a\r\nb\r\nc\r\n2018,City,2010\r\n3e1,"X, Y",n/a\r\n1,Z\r\n1,footer',
        "/S/gdp.csv": "too\nshort",
    }
    merged_df = merge_reports(spark, write_files(tmp_path, files))
    assert_rows_equal(merged_df, [("R", "X, Y", [1, 2] + [0] * 7, [0] * 8 + [30])])


def test_copy_appends_or_overwrites_and_skips_empty_results(spark, output):
    query = "SELECT id, '' AS blank, double('nan') AS nan, string(NULL) AS unused FROM range(3)"
    run_copy(spark, "copied", query=query)
    assert_rows_equal(
        run_copy(spark, "copied", query=query).filter("NOT kept OR n_filled < 6"),
        [("unused", False, 0, 6)],
    )
    assert run_copy(spark, "copied", table="copied", replace=True).first().n_rows == 6
    assert_rows_equal(
        run_copy(spark, output, query="SELECT id FROM range(0)"), [("id", False, 0, 0)]
    )
    assert not Path(output).exists()
