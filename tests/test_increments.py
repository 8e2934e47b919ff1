from datetime import date
from random import Random
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.helpers import (
    FailingStore,
    assert_matches_sql,
    assert_same_rows,
    create_feed,
    get_file_mtimes,
    create_df,
    line,
    measure_shuffle_bytes,
    collect_sorted_tuples,
)
from tillsight.errors import MissingInputError
from tillsight.operators import cleaning, daily, products, snapshots
from tillsight.plans import increments
from tillsight.plans.call_lists import merge_scoring_runs
from tillsight.plans.clean_stage import write_typed_feed
from tillsight.queries import upkeep_sql
from tillsight.queries.tables import table
from tillsight.settings import CleaningSettings, ModelSettings, Settings
from tillsight.sources.ledger import Ledger
from tillsight.sources.store import Store

INITIAL_LINES = [
    line("1", "2023-01-05 10:00", "fading"),
    line("2", "2024-01-01 10:00", name="Old name"),
    line("3", "2024-01-03 10:00", name="Mug"),
    line("C4", "2024-01-02 10:00", product="10002", quantity=-2),
    line("C5", "2024-01-03 10:00", quantity=-1),
    line(None, None, None, name=None),
]
INCREMENTAL_LINES = [
    line("6", "2024-01-02 09:00", "newcomer", "10002", name="First name"),
    line("3", "2024-01-03 10:00", name=None, quantity=4),
    line("7", "2024-02-01 10:00", product="10002", name="Second name"),
    line("C8", "2024-02-01 11:00", quantity=3),
    INITIAL_LINES[1],
    INITIAL_LINES[-1],
]

SCORES_SCHEMA = "customer_id string, snapshot_date date, score double"

FULL_REFRESH_BUILDERS = {
    "daily_series": daily.daily_series,
    "daily_by_region": daily.daily_by_region,
    "product_summary": products.product_summary,
    "scoring_frame": snapshots.scoring_frame,
}


@pytest.fixture
def delivery(spark, store):
    write_typed_feed(store, create_feed(spark, INITIAL_LINES, first_seq=100))
    increments.apply_delivery(store, create_feed(spark, []))
    return create_feed(spark, INCREMENTAL_LINES, first_seq=1)


def assert_matches_full_refresh(store):
    lines_df = cleaning.clean(
        create_feed(store.spark, INITIAL_LINES + INCREMENTAL_LINES)
    )
    for table_name, build_table in FULL_REFRESH_BUILDERS.items():
        assert_same_rows(store.read(table_name), build_table(lines_df))


def test_refresh_skips_days_before_each_customers_earliest_new_line(spark, store):
    existing_lines = [
        line("0", "2023-12-01 10:00", product="10009"),
        line("1", "2024-01-01 10:00", product="10002"),
        line("2", "2024-01-02 10:00"),
        line("1", "2024-03-01 10:00", product="10003"),
        line(None, "2024-03-02 10:00", product="10004"),
        line("3", "2024-03-02 10:00", "untouched"),
    ]
    late_lines = [
        line("1", "2024-02-01 10:00"),
        line("4", "2024-02-02 10:00", product="10003"),
    ]
    late_lines.append(line("5", None, "untouched"))
    write_typed_feed(store, create_feed(spark, existing_lines))
    increments.refresh_scoring_frame(store)
    increments.merge_delivery(store, create_feed(spark, late_lines))
    with patch.object(
        snapshots, "_new_products", wraps=snapshots._new_products
    ) as new_products_spy:
        increments.refresh_scoring_frame(store)
    assert new_products_spy.call_args.args[0].filter("product_id = '10009'").isEmpty()
    expected_df = snapshots.customer_days(
        cleaning.clean(create_feed(spark, existing_lines + late_lines))
    )
    assert_same_rows(store.read("customer_days"), expected_df)


def test_apply_delivery_matches_full_refresh_and_is_idempotent(store, delivery):
    part_mtimes = {
        path: mtime
        for path, mtime in get_file_mtimes(store.root.path).items()
        if "part-" in path.name
    }
    merge_stats_df = increments.apply_delivery(store, delivery)
    assert part_mtimes.items() <= get_file_mtimes(store.root.path).items()
    assert merge_stats_df.agg(F.sum("rows_inserted")).first()[0] == 4
    assert_matches_full_refresh(store)
    assert collect_sorted_tuples(store.read("product_summary"), "product_name") == [
        ("Mug",),
        ("Second name",),
    ]

    mtimes_before = get_file_mtimes(store.root.path)
    increments.apply_delivery(store, delivery)
    assert get_file_mtimes(store.root.path) == mtimes_before


def test_merge_can_be_retried_after_failure_between_table_writes(store, delivery):
    with pytest.raises(OSError, match="returns"):
        increments.apply_delivery(FailingStore(store, "returns"), delivery)
    assert store.read("sales").count() == 7
    with pytest.raises(MissingInputError, match="stopped halfway"):
        increments.merge_delivery(store, create_feed(store.spark, [line("another")]))
    increments.apply_delivery(store, delivery)
    assert_matches_full_refresh(store)


@pytest.mark.parametrize("name", ["product_summary", "scoring_frame"])
def test_failed_refresh_leaves_existing_table_readable(store, delivery, name):
    rows_before = collect_sorted_tuples(store.read(name))
    with pytest.raises(Exception, match=f"amending {name}"):
        increments.apply_delivery(FailingStore(store, name), delivery)
    assert collect_sorted_tuples(store.read(name)) == rows_before
    increments.apply_delivery(store, delivery)
    assert_matches_full_refresh(store)


def test_deliveries_with_overlapping_keys_match_full_refresh(spark, store, delivery):
    for batch in (INCREMENTAL_LINES[:2], INCREMENTAL_LINES[1:]):
        increments.apply_delivery(store, create_feed(spark, batch))
    assert_matches_full_refresh(store)


def test_merge_without_deduplication_is_idempotent_per_delivery(spark, store):
    settings = Settings(cleaning=CleaningSettings(drop_exact_duplicates=False))
    write_typed_feed(store, create_feed(spark, INITIAL_LINES), settings)
    delivery_df = create_feed(spark, INCREMENTAL_LINES + INCREMENTAL_LINES[:1])
    with pytest.raises(OSError, match="returns"):
        increments.merge_delivery(FailingStore(store, "returns"), delivery_df, settings)
    for _ in range(2):
        increments.merge_delivery(store, delivery_df, settings)
    full_feed_df = create_feed(
        spark, INITIAL_LINES + INCREMENTAL_LINES + INCREMENTAL_LINES[:1]
    )
    expected_df = cleaning.clean(
        full_feed_df, cleaning.CleaningPolicy.of(settings.cleaning)
    )
    assert_same_rows(Ledger(store).read().select(expected_df.columns), expected_df)

    increments.merge_delivery(
        store, delivery_df, settings, delivery_id="the-same-again-on-purpose"
    )
    assert Ledger(store).read().count() == expected_df.count() + delivery_df.count()


def test_shuffle_size_does_not_scale_with_unaffected_history(
    spark, tmp_path, as_on_a_cluster
):
    def measure_incremental_shuffle(n_history_lines):
        store = Store(spark, str(tmp_path / str(n_history_lines)))
        history_lines = [
            line(f"o{n}", "2024-01-20", f"c{n}", f"{20000 + n}")
            for n in range(n_history_lines)
        ]
        write_typed_feed(store, create_feed(spark, INITIAL_LINES + history_lines))
        increments.refresh_product_summary(store)

        def merge_and_refresh():
            increments.merge_delivery(store, create_feed(spark, INCREMENTAL_LINES))
            increments.refresh_product_summary(store)

        return measure_shuffle_bytes(spark, merge_and_refresh)

    assert measure_incremental_shuffle(30_000) < 1.2 * measure_incremental_shuffle(
        3_000
    )


def test_derived_tables_are_rebuilt_after_source_overwrite(spark, store, delivery):
    same_max_seq_df = create_feed(
        spark, INITIAL_LINES + INCREMENTAL_LINES[:2], first_seq=98
    )
    write_typed_feed(store, same_max_seq_df)
    increments.apply_delivery(store, delivery)
    assert_matches_full_refresh(store)


def test_call_list_history_merge_is_incremental_and_idempotent(
    spark, store, awkward_dir
):
    scores_df = table(spark, awkward_dir, "risk_scores")
    merge_scoring_runs(store, scores_df.filter(col("snapshot_date") < date(2025, 8, 1)))
    history_df = merge_scoring_runs(store, scores_df)
    assert_matches_sql(history_df, awkward_dir, upkeep_sql.CALL_LIST_HISTORY)

    mtimes_before = get_file_mtimes(store.root.path)
    merge_scoring_runs(store, scores_df)
    assert get_file_mtimes(store.root.path) == mtimes_before


def test_late_arriving_run_splits_validity_interval(spark, store):
    def make_run(month, score_a, score_b):
        return [
            ("a", date(2024, month, 1), score_a),
            ("b", date(2024, month, 1), score_b),
        ]

    merge_scoring_runs(
        store,
        create_df(spark, make_run(1, 0.9, 0.1) + make_run(3, 0.7, 0.1), SCORES_SCHEMA),
    )
    assert collect_sorted_tuples(
        merge_scoring_runs(
            store, create_df(spark, make_run(2, 0.1, 0.8), SCORES_SCHEMA)
        )
    ) == [
        ("a", date(2024, 1, 1), date(2024, 2, 1), 1, 0.9),
        ("a", date(2024, 3, 1), None, 1, 0.7),
        ("b", date(2024, 2, 1), date(2024, 3, 1), 1, 0.8),
    ]


def test_out_of_order_runs_match_single_batch_history(spark, store, tmp_path):
    rng = Random(2)
    settings = ModelSettings(at_risk_share=0.5)
    rows = [
        (str(n), date(2024, month, 1), rng.random())
        for n in range(30)
        for month in range(1, 8)
    ]
    scores_df = create_df(spark, rows, SCORES_SCHEMA)
    for months in ([2, 5], [7], [6, 3], [1, 4, 5]):
        history_df = merge_scoring_runs(
            store, scores_df.filter(F.month("snapshot_date").isin(months)), settings
        )
    assert_same_rows(
        history_df,
        merge_scoring_runs(Store(spark, str(tmp_path / "once")), scores_df, settings),
    )
