"""Verify that streaming results match batch results across restarts, replays and late data."""

from datetime import date, datetime, timedelta
from hashlib import sha256
from random import Random
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import udf

from tests import awkward
from tests.helpers import (
    assert_same_rows,
    create_feed,
    create_df,
    line,
    collect_sorted_tuples,
)
from tillsight.operators import cleaning, concentration, daily
from tillsight.settings import Settings, SourceSettings
from tillsight.streaming import customers, intake, sightings, trading
from tillsight.streaming.job import line_stream

LINES = awkward.invoice_lines(Random(3), 150, date(2025, 3, 20), span=40)


class LandingZone:
    """A streaming source directory that receives one file of invoice lines per batch."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.landed = 0
        folder.mkdir()

    def deliver(self, job, *batches):
        for lines in batches:
            awkward.write_feed(
                self.folder / f"{self.landed}.parquet", lines, self.landed
            )
            self.landed += len(lines)
        job.catch_up(line_stream(self.spark, str(self.folder), files_per_batch=1))
        return job


@pytest.fixture
def landing(spark, tmp_path):
    return LandingZone(spark, tmp_path / "landing")


@pytest.fixture
def through_a_crash(spark, store, landing):
    """Stream three batches, crashing and restarting after the second is written but uncommitted."""

    def run(job_class):
        class CrashingJob(job_class):
            def apply(self, batch_df, batch_id):
                super().apply(batch_df, batch_id)
                assert batch_id == 0, "made-up crash"

        with pytest.raises(StreamingQueryException, match="made-up crash"):
            landing.deliver(
                CrashingJob(spark, store.root.path), LINES[0::3], LINES[1::3]
            )
        return landing.deliver(job_class(spark, store.root.path), LINES[2::3])

    return run


def test_clean_lines_and_audit_match_batch_after_restart(spark, through_a_crash):
    job = through_a_crash(intake.CleanLines)
    feed_df = create_feed(spark, LINES)
    assert_same_rows(
        job.result(), cleaning.clean(feed_df).drop("row_seq", "has_customer_id")
    )
    assert_same_rows(
        job.audit(), cleaning.cleaning_audit(cleaning.classify_lines(feed_df))
    )


def test_long_names_are_preserved_in_output_and_hashed_in_state(spark, store, landing):
    long_name = "Mug " * 750
    names = [
        long_name,
        f"{long_name}!",
        sha256(long_name.encode()).hexdigest(),
        "Mug",
        "",
        None,
    ]
    lines = [line(name=name) for name in names]
    job = landing.deliver(
        intake.CleanLines(spark, store.root.path), lines[::2] * 2, lines
    )
    assert_same_rows(job.result().select("product_name"), [(name,) for name in names])

    state_df = spark.read.format("statestore").load(store.path("_checkpoint"))
    assert (
        max(
            len(name or "")
            for (name,) in collect_sorted_tuples(state_df, "key.product_name")
        )
        == 64
    )


@pytest.mark.parametrize("sift", [False, True])
def test_deduplicates_rows_across_compaction_and_replay(
    spark, store, monkeypatch, sift
):
    monkeypatch.setattr(sightings, "TABLES_PER_MERGE", 2)
    batches = [
        [
            (1, "a"),
            (1, "a"),
            (None, None),
            (2, "a"),
            *((9, name) for name in "abcdefghij"),
        ],
        [(9, "a"), (9, None)],
        [],
        [(None, None), (None, "a")],
        [(1, "a"), (5, "a"), (9, None), (None, "a")],
        [(5, "a"), (2, "a"), (2, "b")],
    ]
    for batch_id in (0, 1, 2, 3, 3, 4, 5):
        batch_df = create_df(spark, batches[batch_id], "day int, name string")
        unseen_df = sightings.record_unseen_rows(
            store, "names", batch_df, batch_id, sift
        )
        assert_same_rows(
            unseen_df, list(set(batches[batch_id]).difference(*batches[:batch_id]))
        )


def test_duplicate_prefilter_reads_only_day_and_fingerprint(spark, store):
    batch_df = create_df(spark, [(1, "a"), (2, "b")], "day int, name string")
    sightings.record_unseen_rows(store, "names", batch_df, 0, sift=True)
    with patch.object(sightings, "sifted", wraps=sightings.sifted) as prefilter_spy:
        assert sightings.record_unseen_rows(
            store, "names", batch_df, 1, sift=True
        ).isEmpty()
    fingerprinted_df, key = prefilter_spy.call_args.args
    plan = fingerprinted_df.select(key)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<day:int,_fingerprint:bigint>" in plan


@pytest.mark.parametrize("with_fingerprints", [False, True])
def test_fingerprint_collisions_are_not_treated_as_duplicates(
    spark, store, with_fingerprints
):
    # Hashing skips nulls, so these two rows have the same fingerprint.
    first = (1, "a", None)
    second = (1, None, "a")
    schema = "day int, name string, note string"
    sightings.record_unseen_rows(
        store, "names", create_df(spark, [first], schema), 0, with_fingerprints
    )
    unseen_df = sightings.record_unseen_rows(
        store, "names", create_df(spark, [first, second], schema), 1, sift=True
    )
    assert_same_rows(unseen_df, [second])


def test_each_batch_row_is_evaluated_only_once(spark, store):
    call_count = spark.sparkContext.accumulator(0)

    def count_calls(name):
        call_count.add(1)
        return name

    job = trading.DailyByRegion(spark, store.root.path)
    batches = [line("1"), line("1"), line("2")], [line("2"), line("3")]
    for batch_id, lines in enumerate(batches):
        batch_df = job.prepare(create_feed(spark, lines))
        job.apply(
            batch_df.withColumn("product_name", udf(count_calls)("product_name")),
            batch_id,
        )
    assert collect_sorted_tuples(job.result(), "revenue", "orders", "customers") == [
        (15, 3, 1)
    ]
    assert call_count.value == 5


def assert_no_lookup_per_line(spark, store, landing, job_class):
    landing.deliver(job_class(spark, store.root.path), LINES)
    assert not (store.root / "_checkpoint/state").exists()


def test_customer_profiles_do_not_use_state_store(spark, store, landing):
    assert_no_lookup_per_line(spark, store, landing, customers.CustomerState)


def test_anomaly_alerts_do_not_use_state_store(spark, store, landing):
    assert_no_lookup_per_line(spark, store, landing, trading.AnomalyAlerts)


def test_regional_metrics_do_not_use_state_store(spark, store, landing):
    assert_no_lookup_per_line(spark, store, landing, trading.DailyByRegion)


def test_cleaning_state_has_one_key_per_distinct_line(spark, store, landing):
    landing.deliver(
        intake.CleanLines(spark, store.root.path), [line(), line(), line("2")]
    )
    state_df = spark.read.format("statestore").load(store.path("_checkpoint"))
    assert collect_sorted_tuples(state_df, "key.transaction_id") == [("1",), ("2",)]


def test_result_excludes_uncommitted_batch(spark, store):
    job = intake.Ingest(spark, store.root.path)
    for batch_id in (9, 10):
        job.append("lines", spark.range(batch_id, batch_id + 1), batch_id)
    spark.range(1).write.parquet(store.path("lines/batch=11"))
    assert_same_rows(job.result(), [(9,), (10,)])


def test_regional_metrics_match_batch_after_restart(spark, through_a_crash):
    expected_df = daily.daily_by_region(cleaning.clean(create_feed(spark, LINES)))
    assert_same_rows(through_a_crash(trading.DailyByRegion).result(), expected_df)


def test_concentration_matches_batch_after_restart(spark, through_a_crash):
    region_week_df = concentration.with_region_week(
        cleaning.clean(create_feed(spark, LINES))
    )
    totals_df = concentration.invoice_totals(
        region_week_df, concentration.REGION_WEEK_KEYS
    )
    job = through_a_crash(trading.ConcentrationAlerts)
    assert_same_rows(job.result(), concentration.regional_concentration(totals_df))


def test_alerts_are_raised_updated_and_retracted(spark, store, landing):
    def create_sale(day, price, invoice="1"):
        return line(invoice, datetime(2024, 1, 1) + timedelta(days=day), price=price)

    def ingest_and_get_alerts(*lines):
        job = landing.deliver(
            trading.AnomalyAlerts(spark, store.root.path), list(lines)
        )
        return collect_sorted_tuples(job.result(), "revenue", "direction", "orders")

    baseline_sales = [create_sale(day, 100 + day % 2) for day in range(14)]
    assert ingest_and_get_alerts(*baseline_sales, create_sale(14, 10)) == [
        (10, "drop", 1)
    ]
    assert ingest_and_get_alerts(create_sale(14, 10), create_sale(14, 20, "2")) == [
        (30, "drop", 2)
    ]
    assert ingest_and_get_alerts(create_sale(14, 70)) == []


def test_customer_state_handles_out_of_order_data(spark, store, landing):
    first = [line("C1", quantity=-3), line("C2", customer="never-buys", quantity=-1)]
    second = [
        line("3", "2024-01-02 10:00"),
        line("3", None),
        line("4", "2024-01-02 10:01", "8"),
    ]
    third = [
        line("3", "2024-01-01 09:00"),
        *second,
        line("5", "2024-04-01 10:00", customer=None),
    ]
    job = landing.deliver(
        customers.CustomerState(spark, store.root.path), first, second
    )
    assert collect_sorted_tuples(job.result(), "customer_id", "lapsed") == [
        ("7", False),
        ("8", False),
    ]
    assert collect_sorted_tuples(landing.deliver(job, third).result()) == [
        ("7", datetime(2024, 1, 1, 9), datetime(2024, 1, 2, 10), 1, 2, 10, 15, True),
        (
            "8",
            datetime(2024, 1, 2, 10, 1),
            datetime(2024, 1, 2, 10, 1),
            1,
            1,
            5,
            0,
            False,
        ),
    ]


def test_winback_is_counted_in_each_matching_scoring_window(spark, store, landing):
    run_dates = date(2024, 1, 1), date(2024, 3, 1)
    scores = [
        (customer, run_date, score)
        for run_date in run_dates
        for customer, score in [("7", 0.9), ("8", 0.1)]
    ]
    scores = create_df(
        spark, scores * 2, "customer_id string, snapshot_date date, score double"
    )
    first_batch = [
        line("1", "2024-03-30 23:59"),
        line("2", "2024-03-31 00:00"),
        line(customer="8"),
    ]
    late_batch = [
        line("3", "2024-01-01 00:00"),
        line("C4", quantity=-1),
        line("5", "2023-12-31"),
        *first_batch,
    ]
    for batch in (first_batch, late_batch):
        job = landing.deliver(customers.Winbacks(spark, store.root.path, scores), batch)
    assert collect_sorted_tuples(job.result()) == [
        (run_dates[0], "7", datetime(2024, 1, 1), 2, 10),
        (run_dates[1], "7", datetime(2024, 3, 30, 23, 59), 2, 10),
    ]


def test_ingest_maps_columns_by_file_header_and_rejects_invalid_files(
    spark, store, landing
):
    settings = Settings(source=SourceSettings(sequence_column="n"))
    header = "n,Invoice,InvoiceDate,Quantity,Price"
    timestamp = "2024-01-01 10:00:00"
    file_batches = [
        {
            "a": f'{header},Description\n1,A,{timestamp},2,5,"x\ny"\n',
            "only-header": f"{header}\n",
        },
        {
            "moved": f"Price,Quantity,InvoiceDate,Invoice,n\n5,two,{timestamp},Invoice,2\n",
            "no-price": f"n,Invoice,InvoiceDate,Quantity\n3,B,{timestamp},1\n",
            "wide [25]": f"{header}{',x' * 20}\n4,B,{timestamp},1,1\n",
            "wider": f'"x\ny"{"," * 293}{header},Customer ID,Description\n'
            f'{"x," * 293}5,D,{timestamp},3,1,7.0,"x\ny"\n',
        },
    ]
    for files in file_batches:
        for name, text in files.items():
            (landing.folder / f"{name}.csv").write_text(text)
        job = intake.Ingest(spark, store.root.path, settings)
        job.catch_up(intake.csv_stream(spark, str(landing.folder)))

    columns = "row_seq", "transaction_id", "customer_id", "product_name", "quantity"
    assert collect_sorted_tuples(job.result(), *columns) == [
        (1, "A", None, "x\ny", 2),
        (2, "Invoice", None, None, None),
        (4, "B", None, None, 1),
        (5, "D", "7", "x\ny", 3),
    ]
    assert collect_sorted_tuples(job.refused_files(), "missing_required") == [
        (["unit_price"],)
    ]
