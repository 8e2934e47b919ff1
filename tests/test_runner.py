"""End-to-end pipeline tests from a CSV export, run through the CLI and runner entry points."""

import json
import shutil
from dataclasses import replace
from decimal import ROUND_HALF_UP, Decimal
from pathlib import Path

import pytest
import yaml

from tests.helpers import (
    FailingStore,
    assert_same_rows,
    get_file_mtimes,
    collect_single_row,
    fetch_sql_records,
    collect_sorted_tuples,
)
from tillsight import cli
from tillsight.errors import MissingInputError, SettingsError
from tillsight.plans import clean_stage, runner
from tillsight.plans.dashboard import Dashboard
from tillsight.plans.increments import merge_delivery
from tillsight.plans.models_stage import model_figures
from tillsight.plans.report_stage import summarize_latest_report
from tillsight.queries import customers_sql, trading_sql, upkeep, upkeep_sql
from tillsight.queries.tables import EXPORT_COLUMNS, table
from tillsight.settings import ModelSettings, Settings, SourceSettings, load_settings
from tillsight.sources.csv_files import write_csv
from tillsight.sources.store import Store

CENT = Decimal("0.01")


@pytest.fixture(scope="module")
def settings_file(spark, sample_dir, tmp_path_factory):
    run_dir = tmp_path_factory.mktemp("run")
    export_path = str(run_dir / "export")
    write_csv(table(spark, sample_dir, "invoice_export").repartition(3), export_path)
    source = {
        "path": export_path,
        "columns": EXPORT_COLUMNS,
        "sequence_column": "row_seq",
    }
    # A small model is enough to test the stages. The model tests evaluate it at full size.
    config = {
        "output_dir": str(run_dir / "store"),
        "source": source,
        "model": {"trees": 3},
    }
    (run_dir / "settings.yaml").write_text(yaml.safe_dump(config))
    return str(run_dir / "settings.yaml")


@pytest.fixture(scope="module")
def finished(spark, settings_file):
    assert cli.main(["run", "--settings", settings_file]) == 0
    return Store(spark, load_settings(settings_file).output_dir)


@pytest.fixture
def copy(finished, store):
    shutil.copytree(finished.root.path, store.root.path)
    return store


def test_run_writes_consistent_tables_and_documents(finished):
    outputs = {
        row.output_name: row[2:] for row in runner.build_manifest(finished).collect()
    }
    assert len(outputs) == 15
    assert list(outputs.values()).count((1, None)) == 4
    assert outputs["churn_scores"] == outputs["scoring_frame"]
    assert outputs["daily_baseline"] == outputs["daily_series"]
    assert outputs["product_summary"][1] == outputs["sales"][1]


def test_model_report_matches_stored_tables(finished):
    metrics = collect_single_row(model_figures(finished))
    scores = finished.read("churn_scores").collect()
    at_risk_revenues = [row.revenue_365d for row in scores if row.at_risk]
    assert metrics["n_train_rows"] == finished.read("train_panel").count()
    assert metrics["customers_scored"] == len(scores)
    assert metrics["at_risk_customers"] == len(at_risk_revenues)
    assert metrics["revenue_at_risk_ttm"] == float(
        sum(at_risk_revenues).quantize(CENT, ROUND_HALF_UP)
    )
    assert metrics["n_anomalies"] == metrics["n_spikes"] + metrics["n_drops"]
    assert metrics["n_anomalies"] == finished.read("anomalies").count()
    assert (metrics["scoring_snapshot"] - metrics["validation_snapshot"]).days == 90
    assert collect_single_row(summarize_latest_report(finished))[
        "at_risk_customers"
    ] == len(at_risk_revenues)


def test_documents_are_plain_nested_json(finished):
    def read_document(name):
        (path,) = Path(finished.path(name)).glob("part-*")
        return json.loads(path.read_text(encoding="utf-8"))

    assert len(read_document("quality_report")["rules"]) == 5
    assert len(read_document("model_metrics")["model"]["feature_importance"]) == 17
    assert len(read_document("latest_metrics")["headline"]) == 8
    assert read_document("latest_narrative")["origin"] == "fixed-text"


def test_dashboard_views_match_run_outputs(finished):
    dashboard = Dashboard(finished)
    metrics = collect_single_row(model_figures(finished))
    views = {name: getattr(dashboard, name)().collect() for name in Dashboard.VIEWS}
    assert [name for name, rows in views.items() if not rows and name != "drops"] == []
    expected_counts = {
        "spikes": metrics["n_spikes"],
        "drops": metrics["n_drops"],
        "pool": metrics["customers_scored"],
        "call_list": metrics["at_risk_customers"],
        "revenue_trend": finished.read("daily_series").count(),
        "pareto_curve": finished.read("product_summary").count(),
        "churn_seasonality": metrics["n_train_snapshots"],
        "top_products": 15,
        "top_features": 10,
    }
    assert {name: len(views[name]) for name in expected_counts} == expected_counts
    assert (
        sum(row.customers for row in views["segment_summary"])
        == metrics["customers_scored"]
    )
    assert views["validation"][0].roc_auc == metrics["validation_auc"]
    assert (
        views["weekly_narrative"][0].narrative
        == collect_single_row(summarize_latest_report(finished))["narrative"]
    )


def test_publishes_regional_dashboard_without_narrative(spark, copy, tmp_path):
    with pytest.raises(Exception, match="disk full"):
        copy.write_document(
            "latest_narrative", spark.sql("SELECT int(raise_error('disk full')) x")
        )
    mtimes_before = get_file_mtimes(copy.root.path)
    target = Store(spark, str(tmp_path / "published"))
    options = ["--output", copy.root.path, "--region=Avermoor", "--products=3"]
    assert cli.main(["dashboard", target.root.path, *options]) == 0
    expected_counts = {
        "top_products": 3,
        "top_features": 10,
        "executive_kpis": 1,
        "weekly_narrative": 0,
    }
    expected_counts |= dict.fromkeys(["rolling_baseline", "spikes", "drops"], 0)
    assert {
        name: target.read(name).count() for name in expected_counts
    } == expected_counts
    assert set(collect_sorted_tuples(target.read("pool"), "region")) == {("Avermoor",)}
    assert get_file_mtimes(copy.root.path) == mtimes_before


def test_resume_skips_completed_stages_and_does_not_require_source(
    copy, finished, settings_file
):
    settings = load_settings(settings_file)
    with pytest.raises(OSError, match="val_panel"):
        runner.run(FailingStore(copy, "val_panel"), settings)
    assert copy.has("train_panel") and not copy.has("val_panel")
    for stage in ("models", "report"):
        with pytest.raises(MissingInputError, match="features stage did not finish"):
            runner.run(copy, settings, stage, resume=True)
    clean_mtimes = [
        get_file_mtimes(copy.path(name))
        for name in ("sales", "returns", "quality_report")
    ]

    rerun_stages = runner.run(
        copy, replace(settings, source=SourceSettings()), resume=True
    )
    assert list(rerun_stages) == ["features", "models", "report"]
    assert [
        get_file_mtimes(copy.path(name))
        for name in ("sales", "returns", "quality_report")
    ] == clean_mtimes
    assert_same_rows(runner.build_manifest(copy), runner.build_manifest(finished))
    assert runner.run(copy, settings, resume=True) == {}


def test_rerunning_stage_invalidates_downstream_outputs(copy, settings_file):
    options = ["--settings", settings_file, "--output", copy.root.path]
    assert cli.main(["run", "--stage=clean", *options]) == 0
    assert [stage.name for stage in runner.StageJournal(copy).finished()] == ["clean"]
    with pytest.raises(MissingInputError, match="features stage is older"):
        runner.run(copy, load_settings(settings_file), "models")


def test_incremental_load_updates_report_without_retraining(
    copy, settings_file, tmp_path
):
    header = ",".join(["row_seq", *EXPORT_COLUMNS.values()])
    rows = [
        f"{day},9,2025-12-0{day} 10:00:00,newcomer,10001,Mug,1.5,4,Nowhere"
        for day in (2, 3)
    ]
    (tmp_path / "next.csv").write_text("\n".join([header, *rows]))
    model_mtimes = get_file_mtimes(copy.path("churn_model"))

    options = ["--settings", settings_file, "--output", copy.root.path]
    assert cli.main(["deliver", str(tmp_path / "next.csv"), *options]) == 0
    assert (
        str(collect_single_row(summarize_latest_report(copy))["period_end"])
        == "2025-12-03"
    )
    assert (
        str(collect_single_row(model_figures(copy))["scoring_snapshot"]) == "2025-12-03"
    )
    assert collect_sorted_tuples(
        copy.read("churn_scores").filter("customer_id = 'newcomer'"), "monetary"
    ) == [(6,)]
    assert get_file_mtimes(copy.path("churn_model")) == model_mtimes


def test_regional_call_list_is_exported_and_never_overwritten(finished, tmp_path):
    command = [
        "calls",
        str(tmp_path),
        "--region=Avermoor",
        "--output",
        finished.root.path,
    ]
    assert (cli.main(command), cli.main(command)) == (0, 1)
    lines = [
        row
        for path in tmp_path.glob("*/part-*")
        for row in path.read_text().splitlines()[1:]
    ]
    at_risk_df = finished.read("churn_scores").filter("at_risk AND region = 'Avermoor'")
    assert len(lines) == at_risk_df.count() > 0


@pytest.mark.parametrize(
    ("stage", "missing"),
    [("features", "sales"), ("models", "train_panel"), ("report", "anomalies")],
)
def test_stage_error_names_missing_input(store, stage, missing):
    with pytest.raises(MissingInputError, match=missing):
        runner.run(store, Settings(), stage)


def test_rejects_unknown_stage_and_missing_source(store, capsys):
    with pytest.raises(SettingsError, match="no stage 'tidy'"):
        runner.run(store, Settings(), "tidy")
    assert cli.main(["run", "--stage=ingest", "--output", store.root.path]) == 1
    assert "source.path" in capsys.readouterr().err
    with pytest.raises(MissingInputError):
        runner.run(store, Settings())
    assert not store.root.exists()


def test_deterministic_model_metrics_match_reference_sql(spark, awkward_dir):
    metrics = collect_single_row(
        upkeep.models_stage(spark, awkward_dir, Settings(model=ModelSettings(3)))
    )
    (anomaly_summary,) = fetch_sql_records(awkward_dir, trading_sql.ANOMALY_SUMMARY)
    (features_summary,) = fetch_sql_records(awkward_dir, upkeep_sql.FEATURES_STAGE)
    snapshot = fetch_sql_records(awkward_dir, customers_sql.SCORING_FRAME)
    expected = anomaly_summary | {
        "validation_snapshot": features_summary["val_snapshot"],
        "scoring_snapshot": snapshot[0]["snapshot_date"],
        "n_train_rows": features_summary["train_rows"],
        "n_train_snapshots": features_summary["train_snapshots"],
        "customers_scored": len(snapshot),
        "ttm_revenue_all_customers": round(
            sum(row["revenue_365d"] for row in snapshot), 2
        ),
    }
    assert {name: metrics[name] for name in expected} == expected


def test_external_scores_replace_ranking_and_preserve_other_metrics(copy, tmp_path):
    tied_scores_df = copy.read("churn_scores").selectExpr(
        "customer_id", "snapshot_date", "0.5D AS score"
    )
    tied_scores_df.write.parquet(str(tmp_path / "scores"))
    before = collect_single_row(model_figures(copy))
    assert (
        cli.main(["scores", str(tmp_path / "scores"), "--output", copy.root.path]) == 0
    )
    after = collect_single_row(model_figures(copy))
    assert after["at_risk_customers"] == before["customers_scored"]
    assert after["validation_auc"] == before["validation_auc"]


def test_views_and_queries_can_be_shown_or_saved(
    finished, awkward_dir, tmp_path, capsys
):
    assert cli.main(["view", "segment_summary", "--output", finished.root.path]) == 0
    assert "Champions" in capsys.readouterr().out
    assert (
        cli.main(
            ["query", "cleaning_audit", awkward_dir, "--save", str(tmp_path / "x")]
        )
        == 0
    )
    assert finished.spark.read.parquet(str(tmp_path / "x")).count() == 5
