"""Verify that full-feed jobs shuffle only fingerprints and aggregates rather than entire rows."""

import pytest

from tests.helpers import (
    assert_same_rows,
    create_large_feed,
    estimate_name_bytes,
    measure_shuffle_bytes,
)
from tillsight.operators import cleaning, joins
from tillsight.plans import clean_stage
from tillsight.queries import estimates, feed
from tillsight.queries.tables import table
from tillsight.sources.ledger import Ledger


@pytest.fixture(scope="module")
def large_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("large")
    create_large_feed(spark).write.parquet(f"{data_dir}/invoice_lines.parquet")
    return str(data_dir)


def assert_no_full_shuffle(spark, job):
    assert (
        measure_shuffle_bytes(spark, job)
        < estimate_name_bytes(create_large_feed(spark)) / 2
    )


@pytest.mark.parametrize("filter_words", [1, joins.FILTER_WORDS])
def test_prefilter_preserves_results_regardless_of_filter_saturation(
    spark, awkward_dir, monkeypatch, filter_words
):
    monkeypatch.setattr(joins, "FILTER_WORDS", filter_words)
    lines_df = table(spark, awkward_dir, "invoice_lines")
    assert_same_rows(
        cleaning.classify_lines(lines_df, sift=True), cleaning.classify_lines(lines_df)
    )


def test_write_typed_feed_avoids_full_shuffle(spark, store, large_dir):
    lines_df = table(spark, large_dir, "invoice_lines")
    assert_no_full_shuffle(spark, lambda: clean_stage.write_typed_feed(store, lines_df))
    assert Ledger(store).read().count() == 58_800
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", None) == "32"


def test_write_typed_feed_report_avoids_full_shuffle(spark, store, large_dir):
    lines_df = table(spark, large_dir, "invoice_lines")
    assert_no_full_shuffle(
        spark, lambda: clean_stage.write_typed_feed_report(store, lines_df)
    )


def test_rejected_lines_avoids_full_shuffle(spark, large_dir):
    assert_no_full_shuffle(spark, lambda: feed.rejected_lines(spark, large_dir))


def test_approx_active_customers_avoids_full_shuffle(spark, large_dir):
    assert_no_full_shuffle(
        spark, lambda: estimates.approx_active_customers(spark, large_dir)
    )


def test_clean_lines_avoids_full_shuffle(spark, large_dir):
    assert_no_full_shuffle(spark, lambda: feed.clean_lines(spark, large_dir).count())
