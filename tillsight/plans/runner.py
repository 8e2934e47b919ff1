"""Pipeline runner: run all stages in order, run a single stage, or resume an interrupted run."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from tillsight.errors import MissingInputError, SettingsError
from tillsight.functions.amounts import sum_money
from tillsight.plans import clean_stage, features_stage, models_stage, report_stage
from tillsight.runtime import timed
from tillsight.settings import Settings
from tillsight.sources.csv_files import read_validated_header
from tillsight.sources.ledger import TABLE_BY_KIND
from tillsight.sources.store import Store

ALL = "all"
INGEST = "ingest"


@dataclass(frozen=True)
class Stage:
    """A job and its outputs. ``tables`` maps each table to the column summed as its control total."""

    name: str
    run: Callable[[Store, Settings], DataFrame]
    tables: Mapping[str, str]
    documents: tuple[str, ...] = ()

    @property
    def outputs(self) -> tuple[str, ...]:
        return (*self.tables, *self.documents)


STAGES = (
    Stage(
        "clean",
        clean_stage.run_clean,
        dict.fromkeys(TABLE_BY_KIND.values(), "line_revenue"),
        (clean_stage.QUALITY_REPORT,),
    ),
    Stage(
        "features",
        features_stage.run_features,
        {
            features_stage.TRAIN_PANEL: "monetary",
            features_stage.VAL_PANEL: "monetary",
            features_stage.SCORING_FRAME: "monetary",
            features_stage.DAILY_SERIES: "revenue",
            features_stage.DAILY_BY_REGION: "revenue",
            features_stage.PRODUCT_SUMMARY: "revenue",
        },
    ),
    Stage(
        "models",
        models_stage.run_models,
        {
            models_stage.CHURN_SCORES: "monetary",
            models_stage.DAILY_BASELINE: "revenue",
            models_stage.ANOMALIES: "revenue",
        },
        (models_stage.MODEL_METRICS,),
    ),
    Stage(
        "report",
        report_stage.run_report,
        {},
        (report_stage.LATEST_METRICS, report_stage.LATEST_NARRATIVE),
    ),
)
STAGE_NAMES = (INGEST, *(stage.name for stage in STAGES), ALL)

_MAIN_METRICS = {
    clean_stage.QUALITY_REPORT: "kpis.net_revenue",
    models_stage.MODEL_METRICS: "risk.ttm_revenue_all_customers",
    report_stage.LATEST_METRICS: "headline.net_revenue.current",
}
_DAY_COLUMNS = ("snapshot_date", "trading_day", "period.end")


class StageJournal:
    """An ordered log of stage start and finish events, stored as numbered empty marker files."""

    def __init__(self, store: Store) -> None:
        self._store = store
        self._folder = store.root / "_journal"

    def note(self, stage: Stage, event: str) -> None:
        next_seq = max((seq for seq, _, _ in self._entries()), default=0) + 1
        (self._folder / f"{next_seq:08d}-{stage.name}-{event}").touch()

    def finished(self) -> list[Stage]:
        """Return the completed stages in order, stopping at the first incomplete or stale one.

        A stage is complete if its latest attempt finished after the upstream stage and all its
        outputs exist. This prevents stale outputs from being mixed with those of a newer run.
        """
        latest_events = self._latest()
        completed = []
        upstream_seq = 0
        for stage in STAGES:
            seq, event = latest_events.get(stage.name, (0, None))
            has_all_outputs = all(map(self._store.has, stage.outputs))
            if event != "finished" or seq < upstream_seq or not has_all_outputs:
                break
            completed.append(stage)
            upstream_seq = seq
        return completed

    def require_settled(self, stages: Sequence[Stage] = STAGES) -> None:
        """Raise ``MissingInputError`` if a stage did not finish or is older than its inputs.

        Stages with no journal entry are skipped, as other jobs may have written their outputs.
        """
        latest_events, upstream_seq = self._latest(), 0
        for name in (stage.name for stage in stages if stage.name in latest_events):
            seq, event = latest_events[name]
            if event != "finished" or seq < upstream_seq:
                reason = (
                    "did not finish"
                    if event != "finished"
                    else "is older than its inputs"
                )
                raise MissingInputError(
                    f"The last run of the {name} stage {reason}. Run it again."
                )
            upstream_seq = seq

    def _latest(self) -> dict[str, tuple[int, str]]:
        return {name: (seq, event) for seq, name, event in self._entries()}

    def _entries(self) -> list[tuple[int, str, str]]:
        parts = (name.split("-") for name in self._folder.names("[0-9]*"))
        return [(int(seq), stage, event) for seq, stage, event in parts]


def run(
    store: Store, settings: Settings, stage_name: str = ALL, resume: bool = False
) -> dict[str, DataFrame]:
    """Run one stage or all stages, and return the metrics of each stage that ran.

    Stages exchange data only through the store, and the first failure aborts the run. With
    ``resume``, completed stages are skipped and an incomplete stage is rerun in full. Ingest on its
    own is a dry run: it validates the source and column mapping without writing anything. The
    clean stage reads the source independently.
    """
    if stage_name not in STAGE_NAMES:
        raise SettingsError(
            f"There is no stage {stage_name!r}; choose from {list(STAGE_NAMES)}."
        )
    if stage_name == INGEST:
        return {INGEST: clean_stage.run_ingest(store.spark, settings)[1]}

    journal, metrics = StageJournal(store), {}
    completed = journal.finished() if resume else []
    pending = [
        stage
        for stage in STAGES
        if stage_name in (ALL, stage.name) and stage not in completed
    ]
    if STAGES[0] in pending:
        # Validate first so a missing or invalid source cannot invalidate a prior run in the journal.
        read_validated_header(store.spark, settings.source)
    for stage in pending:
        journal.require_settled(STAGES[: STAGES.index(stage)])
        journal.note(stage, "started")
        with timed(stage.name):
            metrics[stage.name] = stage.run(store, settings)
        journal.note(stage, "finished")
    return metrics


def build_manifest(store: Store) -> DataFrame:
    """Read back each stored stage output and return its row count and control total."""

    def build_manifest_row(stage: Stage, name: str) -> DataFrame:
        if name in stage.tables:
            df = store.read(name)
            control_total = sum_money(stage.tables[name])
        else:
            df = store.read_document(name)
            control_total = lit(None)
        return df.agg(
            lit(name).alias("output_name"),
            lit(stage.name).alias("stage"),
            count("*").alias("row_count"),
            control_total.cast("double").alias("control_total"),
        )

    return _summarize_outputs(store, build_manifest_row)


def get_output_status(store: Store) -> DataFrame:
    """Return the row count, main metric total and ``as_of`` date of each stored output."""

    def build_status_row(stage: Stage, name: str) -> DataFrame:
        if name in stage.tables:
            df, main_total = store.read(name), sum_money(stage.tables[name])
        else:
            df, metric_col = store.read_document(name), _MAIN_METRICS.get(name)
            main_total = F.sum(metric_col) if metric_col else lit(None)
        date_cols = [path for path in _DAY_COLUMNS if path.split(".")[0] in df.columns]
        return df.agg(
            lit(name).alias("output_name"),
            count("*").alias("rows"),
            main_total.cast("double").alias("total"),
            (F.max(date_cols[0]) if date_cols else lit(None))
            .cast("date")
            .alias("as_of"),
        )

    return _summarize_outputs(store, build_status_row)


def _summarize_outputs(
    store: Store, build_row: Callable[[Stage, str], DataFrame]
) -> DataFrame:
    summaries = [
        build_row(stage, name)
        for stage in STAGES
        for name in stage.outputs
        if store.has(name)
    ]
    return reduce(DataFrame.union, summaries)
