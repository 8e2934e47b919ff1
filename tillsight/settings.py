"""Pipeline settings and their defaults. Onboarding a retailer requires changing only these."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, fields, is_dataclass, replace
from pathlib import Path
from typing import Any

from tillsight.errors import SettingsError
from tillsight.schema import LINE_COLUMNS

# Maps each canonical column to its header in the standard export.
DEFAULT_COLUMN_MAP = {
    "transaction_id": "Invoice",
    "invoice_date": "InvoiceDate",
    "customer_id": "Customer ID",
    "product_id": "StockCode",
    "product_name": "Description",
    "quantity": "Quantity",
    "unit_price": "Price",
    "region": "Country",
}


def _require_positive(section: object, *names: str) -> None:
    for name in names:
        if not getattr(section, name) > 0:
            raise SettingsError(
                f"{name} must be above 0, not {getattr(section, name)!r}."
            )


def _require_fraction(section: object, *names: str) -> None:
    for name in names:
        if not 0 < getattr(section, name) < 1:
            raise SettingsError(
                f"{name} must lie between 0 and 1, not {getattr(section, name)!r}."
            )


@dataclass(frozen=True)
class SourceSettings:
    """Location and format of the CSV export.

    ``sequence_column`` names a column of unique sequence numbers; if unset, lines are numbered
    in file order. ``multiline`` indicates whether any field contains a line break; if unset, it is
    detected per file. ``timestamp_format`` is a Spark datetime pattern for non-ISO timestamps.
    """

    path: str | None = None
    columns: Mapping[str, str | None] = field(default_factory=DEFAULT_COLUMN_MAP.copy)
    sequence_column: str | None = None
    multiline: bool | None = None
    timestamp_format: str | None = None

    def __post_init__(self) -> None:
        unknown_columns = sorted(set(self.columns) - set(LINE_COLUMNS))
        if unknown_columns:
            raise SettingsError(
                f"Cannot map {unknown_columns}; the columns are {list(LINE_COLUMNS)}."
            )


@dataclass(frozen=True)
class CleaningSettings:
    """Rules for valid sales and returns. If no pattern is set, every product code is accepted."""

    cancellation_prefix: str = "C"
    product_code_pattern: str | None = r"^\d{5}"
    price_floor: float = 0
    drop_exact_duplicates: bool = True
    drop_missing_customer: bool = False


@dataclass(frozen=True)
class SnapshotSettings:
    """Customer snapshot schedule and the inactivity window that defines churn."""

    churn_window_days: int = 90
    lookback_days: int = 365
    spacing_days: int = 30
    train_snapshots: int = 10
    min_history_days: int = 180

    def __post_init__(self) -> None:
        _require_positive(
            self,
            "churn_window_days",
            "lookback_days",
            "spacing_days",
            "train_snapshots",
        )


@dataclass(frozen=True)
class ModelSettings:
    """Hyperparameters of the boosted churn classifier and the share of customers to flag."""

    trees: int = 250
    learning_rate: float = 0.06
    max_depth: int = 5
    min_leaf_rows: int = 40
    bins: int = 64
    seed: int = 42
    shuffles: int = 5
    at_risk_share: float = 0.10

    def __post_init__(self) -> None:
        _require_positive(
            self,
            "trees",
            "learning_rate",
            "max_depth",
            "min_leaf_rows",
            "bins",
            "shuffles",
        )
        _require_fraction(self, "at_risk_share")


@dataclass(frozen=True)
class AnomalySettings:
    """Anomaly detection settings. The baseline is the preceding ``window_days`` trading days."""

    window_days: int = 28
    min_days: int = 14
    z_threshold: float = 2.5

    def __post_init__(self) -> None:
        _require_positive(self, "z_threshold")
        if not 2 <= self.min_days <= self.window_days:
            raise SettingsError("min_days must be at least 2 and at most window_days.")


@dataclass(frozen=True)
class ReportSettings:
    """Periodic report settings. Shares are fractions of 1; ``mover_floor`` is a currency amount."""

    period_days: int = 7
    top_n: int = 5
    mover_floor: float = 100
    dominant_share: float = 0.15
    cancellation_tolerance: float = 0.01
    returns_base_share: float = 0.05

    def __post_init__(self) -> None:
        _require_positive(self, "period_days", "top_n")
        _require_fraction(
            self, "dominant_share", "cancellation_tolerance", "returns_base_share"
        )


@dataclass(frozen=True)
class NarratorSettings:
    """An optional hosted language model that words the summary.

    ``endpoint`` is the URL of a chat-completions service and ``key_variable`` the name of the
    environment variable that holds its key. Without an endpoint, nothing is sent anywhere.
    """

    endpoint: str | None = None
    model: str | None = None
    key_variable: str | None = None
    audience: str = "the management team"
    tone: str = "plain"
    max_words: int = 200
    timeout_seconds: float = 30


@dataclass(frozen=True)
class Settings:
    """Top-level settings for one retailer's pipeline run."""

    output_dir: str | None = None
    currency: str = "GBP"
    source: SourceSettings = field(default_factory=SourceSettings)
    cleaning: CleaningSettings = CleaningSettings()
    snapshots: SnapshotSettings = SnapshotSettings()
    model: ModelSettings = ModelSettings()
    anomaly: AnomalySettings = AnomalySettings()
    report: ReportSettings = ReportSettings()
    narrator: NarratorSettings = NarratorSettings()


def load_settings(path: str | Path) -> Settings:
    """Load a YAML file structured like :class:`Settings`, using defaults for omitted keys."""
    import yaml

    if not Path(path).is_file():
        raise SettingsError(f"There is no settings file at {path}.")
    return _apply_overrides(
        Settings(), yaml.safe_load(Path(path).read_text(encoding="utf-8")) or {}
    )


def _apply_overrides(section: Any, overrides: Any) -> Any:
    field_names = [item.name for item in fields(section)]
    if not isinstance(overrides, Mapping):
        raise SettingsError(
            f"Expected a section with some of {field_names}, not {overrides!r}."
        )
    changes = {}
    for name, value in overrides.items():
        if name not in field_names:
            raise SettingsError(
                f"Unknown setting {name!r}; this section has {field_names}."
            )
        default = getattr(section, name)
        changes[name] = (
            _apply_overrides(default, value) if is_dataclass(default) else value
        )
    return replace(section, **changes)
