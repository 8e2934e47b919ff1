import csv
import gzip
from datetime import date
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, raise_error, spark_partition_id

from tests.helpers import (
    create_df,
    collect_single_row,
    session_options,
    collect_sorted_tuples,
)
from tillsight.errors import MissingInputError, OutputConflictError, SchemaError
from tillsight.plans.clean_stage import column_report, run_clean, run_ingest
from tillsight.settings import DEFAULT_COLUMN_MAP, Settings, SourceSettings
from tillsight.sources import csv_files
from tillsight.sources.files import HadoopPath
from tillsight.sources.keyed_table import DELETED_COLUMN, KeyedTable

HEADER = list(DEFAULT_COLUMN_MAP.values())
ROW = ["1", "2024-01-01 10:00:00", "7.0", "10001", "Mug", "2", "5", "North"]


def write(path, *rows):
    path.parent.mkdir(exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows(rows)
    return Settings(source=SourceSettings(str(path.parent)))


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    rng = Random(1)
    # Generate random strings from characters that commonly break CSV parsers.
    texts = [
        "".join(rng.choices('a ,"\\\n\t#é', k=rng.randint(1, 6))) for _ in range(500)
    ]
    settings = write(
        tmp_path / "in/a.csv", HEADER, *([text, *ROW[1:-1], text] for text in texts)
    )
    raw_df = csv_files.read_export(spark, settings.source)
    assert [row[:8:7] for row in raw_df.orderBy("row_seq").collect()] == [
        (t, t) for t in texts
    ]

    csv_files.write_csv(raw_df, str(tmp_path / "out"))
    round_trip_source = SourceSettings(str(tmp_path / "out"), sequence_column="row_seq")
    assert collect_sorted_tuples(
        csv_files.read_export(spark, round_trip_source)
    ) == collect_sorted_tuples(raw_df)


def test_csv_round_trip_preserves_embedded_carriage_returns(spark, tmp_path):
    texts = ["a\r\nb", "a\rb", "\r", "a\n\r"]
    schema = ", ".join(f"`{name}` string" for name in HEADER)
    df = create_df(spark, [(text, *ROW[1:]) for text in texts], schema)
    csv_files.write_csv(df, str(tmp_path / "in"))
    assert collect_sorted_tuples(
        csv_files.read_export(spark, SourceSettings(str(tmp_path / "in"))), *HEADER
    ) == (collect_sorted_tuples(df))


def test_reads_gzipped_csv_with_byte_order_mark(spark, tmp_path):
    text = "\r\n".join(map(",".join, [HEADER, ROW]))
    (tmp_path / "a.csv.gz").write_bytes(gzip.compress(text.encode("utf-8-sig")))
    raw_df = csv_files.read_export(spark, SourceSettings(str(tmp_path / "*.gz")))
    assert collect_sorted_tuples(raw_df, *HEADER) == [tuple(ROW)]


@pytest.mark.parametrize("multiline", [True, False, None])
def test_rows_are_numbered_in_file_order(spark, tmp_path, multiline):
    for name, numbers in {
        "b é.csv": range(5, 900),
        "a.csv": range(5),
        "c.csv": [900],
    }.items():
        write(
            tmp_path / "in" / name, HEADER, *([number, *ROW[1:]] for number in numbers)
        )
    source = SourceSettings(str(tmp_path / "in"), multiline=multiline)
    with session_options(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        raw_df = csv_files.read_export(spark, source)
        assert [
            int(row.Invoice) for row in raw_df.orderBy("row_seq").collect()
        ] == list(range(901))


@pytest.mark.parametrize("name", ['a "quoted", name', "two\nlines"])
def test_large_file_is_split_into_multiple_partitions(spark, tmp_path, name):
    rows = [[str(number), *ROW[1:4], name, *ROW[5:]] for number in range(900)]
    write(tmp_path / "in/a.csv", HEADER, *rows)
    with session_options(spark, {"spark.sql.files.maxPartitionBytes": "8192"}):
        raw_df = csv_files.read_export(
            spark, SourceSettings(str(tmp_path / "in/a.csv"))
        )
        actual_rows = sorted(
            raw_df.select("row_seq", spark_partition_id(), *HEADER).collect()
        )
    assert [list(row[2:]) for row in actual_rows] == rows
    assert len({row[1] for row in actual_rows}) > 4


def test_preserves_order_across_multiline_and_single_line_files(spark, tmp_path):
    names = ["plain", "two\nlines", "plain too"]
    for prefix, name in zip("abc", names):
        settings = write(
            tmp_path / f"in/{prefix} é.csv", HEADER, [*ROW[:4], name, *ROW[5:]]
        )
    raw_df = csv_files.read_export(spark, settings.source)
    assert [row.Description for row in raw_df.orderBy("row_seq").collect()] == names


def test_null_rates_reveal_incorrect_column_mapping(spark, tmp_path):
    path = write(
        tmp_path / "in/a.csv", HEADER, ROW, ROW, [*ROW[:2], "NA", *ROW[3:]]
    ).source.path
    bad_mapping = {
        "unit_price": "Description",
        "region": "Market",
        "product_name": None,
    }
    _, profile = run_ingest(
        spark, Settings(source=SourceSettings(path, DEFAULT_COLUMN_MAP | bad_mapping))
    )
    report = {
        row[0]: (row.status, row.null_rate) for row in column_report(profile).collect()
    }
    assert report["unit_price"] == ("present", 1)
    assert report["customer_id"] == ("present", 0.3333)
    assert (report["region"], report["product_name"]) == (
        ("absent", None),
        ("unmapped", None),
    )


def test_missing_or_empty_source_error_includes_path(spark, tmp_path):
    for path in (tmp_path / "nowhere.csv", tmp_path):
        with pytest.raises(MissingInputError, match=path.name):
            csv_files.read_export(spark, SourceSettings(str(path)))


def test_invalid_header_error_lists_missing_and_available_columns(spark, tmp_path):
    settings = write(
        tmp_path / "in/a.csv", [name.replace("Price", "price") for name in HEADER]
    )
    with pytest.raises(SchemaError, match=r"unit_price \(mapped to 'Price'\).*'price'"):
        csv_files.read_export(spark, settings.source)
    with pytest.raises(SchemaError, match=r"quantity \(unmapped\)"):
        csv_files.read_export(
            spark, SourceSettings(settings.source.path, {"region": "Country"})
        )


@pytest.mark.parametrize("bad_file", ["a.csv", "z.csv"])
def test_invalid_header_in_any_file_fails_run_before_writing(store, tmp_path, bad_file):
    write(tmp_path / "in/m.csv", HEADER, ROW, ROW)
    settings = write(tmp_path / "in" / bad_file, HEADER[1:], ROW[1:])
    with pytest.raises(SchemaError, match="transaction_id"):
        run_clean(store, settings)
    assert not store.root.exists()


def test_ingest_returns_source_profile(spark, tmp_path):
    rows = [["", *HEADER[:-1]], ["0", *ROW[:-1]], ["1", "C2", "pending", *ROW[2:-1]]]
    profile = collect_single_row(
        run_ingest(spark, write(tmp_path / "in/a.csv", *rows))[1]
    )
    assert (profile["rows_read"], profile["unparsed_dates"]) == (2, 1)
    assert (profile["cancellation_rows"], profile["missing_optional"]) == (
        1,
        ["region"],
    )
    assert str(profile["date_min"]) == str(profile["date_max"]) == ROW[1]


def test_export_without_product_codes_skips_product_rule(store, tmp_path):
    settings = write(tmp_path / "in/a.csv", HEADER[:3] + HEADER[4:], ROW[:3] + ROW[4:])
    assert collect_single_row(run_clean(store, settings))["gross_revenue"] == 10


def test_call_list_round_trip_preserves_order_headers_and_text(
    spark, tmp_path, as_on_a_cluster
):
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type, _ in csv_files.CALL_LIST_LAYOUT
    )
    region = ' Côte, "A"\\\n'
    calls = [
        (n, f"00{n}", "Loyal", region, 0.1 + n, 1, 2, 1e7 + n, 0.3) for n in range(40)
    ]
    call_list_df = create_df(spark, calls, schema).orderBy(desc("revenue_365d"))
    path = csv_files.write_call_list(
        call_list_df, str(tmp_path), date(2025, 1, 2), "EUR"
    )

    actual_rows = (
        csv_files.read_call_list(spark, path).orderBy("list_position").collect()
    )
    assert actual_rows == [
        (position, *call) for position, call in enumerate(reversed(calls), 1)
    ]
    first_file = min((tmp_path / "at_risk_customers_2025-01-02.csv").glob("part-*"))
    assert first_file.read_text(encoding="utf-8").splitlines()[0] == (
        "Rank,Customer,Segment,Region,Churn prob.,Days silent,Orders,TTM revenue (EUR),"
        "Lifetime (EUR)"
    )


def test_overwrite_removes_stale_partitions(spark, store):
    with session_options(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        for rows in ([(1, "a"), (2, None)], [(3, "007")], []):
            store.write("table", create_df(spark, rows, "n int, part string"), ["part"])
            assert collect_sorted_tuples(store.read("table")) == rows


def test_store_never_overwrites_unmanaged_files(spark, store):
    spark.range(3).write.parquet(store.path("sales"))
    with pytest.raises(OutputConflictError, match="sales"):
        store.write("sales", spark.range(1))
    assert spark.read.parquet(store.path("sales")).count() == 3


def test_append_does_not_commit_orphaned_task_output(spark, store):
    store.write("table", spark.range(2))
    orphaned_task_dir = store.path(
        "table/_temporary/0/task_202401010000000000_0001_m_000000"
    )
    spark.range(2, 4).write.parquet(orphaned_task_dir)
    store.append("table", spark.range(2, 4))
    assert collect_sorted_tuples(store.read("table")) == [(0,), (1,), (2,), (3,)]


def test_read_raises_after_failed_write(spark, store):
    store.write("table", spark.range(3))
    with pytest.raises(Exception, match="disk full"):
        store.write(
            "table", spark.range(3).select(raise_error("disk full").cast("int"))
        )
    with pytest.raises(MissingInputError, match="no complete table"):
        store.read("table")


def test_documents_preserve_nulls_infinities_and_empty_arrays(spark, store):
    report_df = spark.sql(
        "SELECT named_struct('day', CAST(NULL AS date), 'z', double('-inf')) AS part, "
        "CAST(array() AS array<int>) AS none, map('k', timestamp_ntz '2025-03-09 02:30') AS at"
    )
    store.write_document("report", report_df)
    assert store.read_document("report").collect() == report_df.collect()


def test_upserts_and_deletes_persist_after_compaction(spark, store):
    def create_changes(*rows):
        return create_df(
            spark, rows, f"key string, value int, {DELETED_COLUMN} boolean"
        )

    table = KeyedTable(spark, store.path("keyed"), ["key"], compact_every=2)
    table.upsert(create_changes(("a", 1, False), ("b", 1, False), (None, 1, False)), 0)
    table.upsert(create_changes(("a", None, False), ("b", None, True)), 1)
    table.upsert(create_changes(("c", 3, False)), 2)
    table.upsert(create_changes((None, 4, False)), 3)
    assert collect_sorted_tuples(table.read()) == [("a", None), ("c", 3), (None, 4)]
    assert collect_sorted_tuples(table.read(before=1)) == [
        ("a", 1),
        ("b", 1),
        (None, 1),
    ]
    assert store.has("keyed/000000000xxx/000000000002-compacted")


def test_upsert_is_idempotent_and_uncommitted_versions_are_ignored(spark, store):
    table = KeyedTable(
        spark, store.path("keyed"), ["key"], {"value": F.sum}, compact_every=1
    )
    increment_df = create_df(spark, [("a", 5)], "key string, value bigint")
    for version in (0, 1, 1, 2, 2):
        table.upsert(increment_df, version)
    increment_df.write.parquet(store.path("keyed/000000000xxx/000000000003-changes"))
    assert (collect_sorted_tuples(table.read()), table.version()) == ([("a", 15)], 2)


def test_version_dirs_before_latest_compaction_are_not_listed(
    spark, store, monkeypatch
):
    table = KeyedTable(
        spark, store.path("keyed"), ["key"], {"value": F.sum}, compact_every=2
    )
    for version in (998, 999, 1000, 2000):
        table.upsert(create_df(spark, [("a", 5)], "key string, value bigint"), version)
    assert collect_sorted_tuples(table.read(before=1000)) == [("a", 10)]

    listed_paths = []
    original_names = HadoopPath.names
    monkeypatch.setattr(
        HadoopPath,
        "names",
        lambda folder, glob: listed_paths.append(folder.path)
        or original_names(folder, glob),
    )
    assert (collect_sorted_tuples(table.read()), table.version()) == ([("a", 20)], 2000)
    assert store.path("keyed/000000001xxx") in listed_paths
    assert store.path("keyed/000000000xxx") not in listed_paths
