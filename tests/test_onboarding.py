from datetime import datetime
from pathlib import Path

import pytest

from tests.helpers import create_df, collect_sorted_tuples
from tillsight.plans.onboarding import onboard_shops
from tillsight.queries.tables import SCHEMAS
from tillsight.sources.store import Store

MAPPING = {
    "transaction_id": "no",
    "invoice_date": "at",
    "quantity": "n",
    "unit_price": "each",
}
TIME = "2024-01-01 10:00:00"

SETTINGS = [
    (1, MAPPING, "GBP", "C", ".", None, None, None),
    (2, MAPPING, "EUR", "R", ".", None, False, None),
    (3, MAPPING, "CHF", "C", ".", None, None, None),
]
FILES = [
    (10, 1, "no,at,n,each"),
    (11, 1, "no,AT,n"),
    (20, 2, "each,n,at,no"),
    (90, 9, "no"),
]
# The two malformed records in file 10 are synthetic test data.
RECORDS = [
    (10, f"A,{TIME},2,5"),
    (10, f"A,{TIME},2,5.0"),
    (10, f"C1,{TIME},-1,5"),
    (10, f'"B,{TIME},2,5'),
    (10, f"B,{TIME},2,5,extra"),
    (11, f"B,{TIME},2"),
    (20, f"5,2,{TIME},A"),
    (20, f"5,2,{TIME},A"),
    (20, f"5,1,{TIME},C1"),
]


@pytest.fixture(scope="module")
def onboarded(spark, tmp_path_factory):
    store = Store(spark, str(tmp_path_factory.mktemp("shops")))
    files = [
        (file_id, shop_id, "a.csv", datetime(2024, 1, 2), header)
        for file_id, shop_id, header in FILES
    ]
    records = [(record_id, *record) for record_id, record in enumerate(RECORDS)]
    tables = {"shop_settings": SETTINGS, "shop_files": files, "shop_records": records}
    onboard_shops(
        store, *(create_df(spark, rows, SCHEMAS[name]) for name, rows in tables.items())
    )
    return store


def test_applies_per_shop_cleaning_rules_and_partitions_by_shop(onboarded):
    sales = collect_sorted_tuples(onboarded.read("sales"), "shop_id", "transaction_id")
    assert sales == [(1, "A"), (2, "A"), (2, "A"), (2, "C1")]
    assert collect_sorted_tuples(
        onboarded.read("returns"), "shop_id", "line_revenue"
    ) == [(1, -5)]
    assert Path(onboarded.path("sales/shop_id=2")).is_dir()


def test_reports_rejected_files_and_malformed_records(onboarded):
    rejected = collect_sorted_tuples(
        onboarded.read("rejected_files"), "file_id", "missing_required"
    )
    assert rejected == [(11, "invoice_date,unit_price")]
    malformed = collect_sorted_tuples(
        onboarded.read("malformed_records"), "file_id", "record_id"
    )
    assert malformed == [(10, 3), (10, 4)]


def test_every_shop_has_a_quality_report(onboarded):
    reports_df = onboarded.read_document("quality_report")
    assert collect_sorted_tuples(
        reports_df, "shop_id", "figures.net_revenue", "rules.rows_dropped"
    ) == [
        (1, 5, [1, 1, 0, 0]),
        (2, 25, [0, 0, 0]),
        (3, 0, [0, 0, 0, 0]),
    ]
