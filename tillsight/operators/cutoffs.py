"""Customer snapshot cutoff dates for training, validation and scoring."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    date_sub,
    datediff,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from tillsight.errors import InsufficientHistoryError
from tillsight.functions.dates import invoice_day
from tillsight.operators.cleaning import filter_sales_not_null
from tillsight.settings import SnapshotSettings

TRAIN = "train"
VALIDATION = "validation"
SCORING = "scoring"


def snapshot_calendar(
    lines: DataFrame, settings: SnapshotSettings = SnapshotSettings()
) -> DataFrame:
    """Return the cutoff dates that the sales history supports, each with its ``panel``.

    Scoring is on the last trading day and validation one churn window earlier. Training cutoffs are
    at least another window back, so training and validation label windows never overlap.
    """
    window_days = settings.churn_window_days
    panel_offsets = [(SCORING, 0), (VALIDATION, window_days)] + [
        (TRAIN, 2 * window_days + index * settings.spacing_days)
        for index in range(settings.train_snapshots)
    ]
    candidates = [
        struct(
            date_sub("last_day", days).alias("snapshot_date"), lit(panel).alias("panel")
        )
        for panel, days in panel_offsets
    ]
    has_min_history = (
        datediff("snapshot_date", "first_day") >= settings.min_history_days
    )
    window_end = when(col("panel") != SCORING, date_add("snapshot_date", window_days))
    return (
        filter_sales_not_null(lines)
        .agg(
            F.min(invoice_day()).alias("first_day"),
            F.max(invoice_day()).alias("last_day"),
        )
        .filter(isnotnull("last_day"))
        .select("first_day", inline(array(*candidates)))
        .filter((col("panel") != TRAIN) | has_min_history)
        .select("snapshot_date", "panel", window_end.alias("label_window_ends"))
    )


def require_closed_windows(
    cutoffs: Iterable[date],
    last_day: date,
    settings: SnapshotSettings = SnapshotSettings(),
) -> None:
    """Raise if a label window extends past the data, which would mislabel customers as churned."""
    for cutoff in cutoffs:
        window_end = cutoff + timedelta(days=settings.churn_window_days)
        if window_end > last_day:
            raise InsufficientHistoryError(
                f"Churn after {cutoff} is not known before {window_end}, but sales end on {last_day}."
            )


@dataclass(frozen=True)
class SnapshotCalendar:
    """Snapshot cutoffs as Python dates, used as literals in query plans."""

    train: tuple[date, ...]
    validation: date
    scoring: date

    @classmethod
    def for_training(
        cls, lines: DataFrame, settings: SnapshotSettings = SnapshotSettings()
    ) -> SnapshotCalendar:
        """Build the calendar. Raise if the sales history is too short for a training cutoff."""
        cutoffs = sorted(
            row.snapshot_date for row in snapshot_calendar(lines, settings).collect()
        )
        if len(cutoffs) <= 2:
            required_days = settings.min_history_days + 2 * settings.churn_window_days
            raise InsufficientHistoryError(
                f"There is no training cutoff: the first and last sale must be {required_days} days apart."
            )
        *train, validation, scoring = cutoffs
        return cls(tuple(train), validation, scoring)

    @property
    def labelled(self) -> tuple[date, ...]:
        return (*self.train, self.validation)

    @property
    def panel(self) -> Column:
        """The dataset split (train, validation or scoring) for a row's ``snapshot_date``."""
        cutoff = col("snapshot_date")
        return (
            when(cutoff == self.scoring, SCORING)
            .when(cutoff == self.validation, VALIDATION)
            .otherwise(TRAIN)
        )
