"""Classify invoice lines as sales or returns, and record why the rest are dropped.

Cleaned lines share one table with a ``kind`` column, so deduplication runs once for both kinds.
Every rule is a row-level predicate that is pushed down to the scan.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    inline,
    isnotnull,
    lit,
    regexp_like,
    struct,
    when,
)

from tillsight.functions.amounts import decimal_literal, coalesce_zero, percent, total
from tillsight.operators.joins import skew_aware_join, sifted
from tillsight.runtime import materialize
from tillsight.schema import LINE_COLUMNS
from tillsight.settings import CleaningSettings

SALE = "sale"
RETURN = "return"

DEDUP_RULE = "drop_exact_duplicates"
SPLIT_RULE = "split_cancellations"


def is_sale() -> Column:
    return col("kind") == SALE


def is_return() -> Column:
    return col("kind") == RETURN


def filter_sales_not_null(lines: DataFrame, *required_cols: str) -> DataFrame:
    """Filter cleaned lines to sales that are non-null in all of the given columns."""
    return lines.filter(
        reduce(Column.__and__, (isnotnull(name) for name in required_cols), is_sale())
    )


@dataclass(frozen=True)
class CleaningRule:
    """A named condition that a sale must meet. A null condition counts as failed.

    ``active`` may be a column, so a rule can be disabled for individual feeds in a table.
    """

    name: str
    description: str
    keep: Column
    active: Column | bool = True
    covers_returns: bool = False

    @property
    def passed(self) -> Column:
        return ~lit(self.active) | self.keep


@dataclass(frozen=True)
class CleaningPolicy:
    """Cleaning steps for a feed: deduplicate, split off cancellations, apply rules in order."""

    drop_repeats: Column | bool
    is_cancellation: Column
    rules: tuple[CleaningRule, ...]

    @classmethod
    def of(cls, settings: CleaningSettings = CleaningSettings()) -> CleaningPolicy:
        return cls.standard(
            prefix=lit(settings.cancellation_prefix),
            product_pattern=lit(settings.product_code_pattern).cast("string"),
            price_floor=decimal_literal(settings.price_floor),
            drop_repeats=settings.drop_exact_duplicates,
            drop_guests=settings.drop_missing_customer,
        )

    @classmethod
    def standard(
        cls,
        prefix: Column,
        product_pattern: Column,
        price_floor: Column,
        drop_repeats: Column | bool,
        drop_guests: Column | bool,
    ) -> CleaningPolicy:
        """Build a policy with the standard rules, using parameters that may vary per row."""
        anchored_pattern = concat(lit("^(?:"), product_pattern, lit(")"))
        rules = (
            CleaningRule(
                "drop_non_product_lines",
                "The code is not that of goods: a fee, a voucher or a correction.",
                regexp_like("product_id", anchored_pattern),
                active=product_pattern.isNotNull(),
                covers_returns=True,
            ),
            CleaningRule(
                "drop_non_positive_quantity",
                "The quantity is missing, zero or negative.",
                col("quantity") > 0,
            ),
            CleaningRule(
                "drop_non_positive_price",
                "The unit price is missing or not above the floor.",
                col("unit_price") > price_floor,
            ),
            CleaningRule(
                "drop_missing_customer",
                "The buyer is a guest.",
                col("customer_id").isNotNull(),
                active=drop_guests,
            ),
        )
        is_cancellation = coalesce(col("transaction_id").startswith(prefix), lit(False))
        return cls(drop_repeats, is_cancellation, rules)

    def with_rules(self, *rules: CleaningRule) -> CleaningPolicy:
        """Return a copy of this policy with rules appended. They also appear in the audit."""
        return replace(self, rules=self.rules + rules)

    @property
    def keeps(self) -> Column:
        """Whether a line passes cleaning, as either a sale or a return."""
        return reduce(Column.__and__, map(self._satisfied, self.rules), lit(True))

    @property
    def kind(self) -> Column:
        return when(self.is_cancellation, RETURN).otherwise(SALE)

    @property
    def failed_rule(self) -> Column:
        """The name of the first rule that rejects a line; null if none does."""
        return coalesce(
            *(
                when(self._satisfied(rule), None).otherwise(rule.name)
                for rule in self.rules
            )
        )

    @property
    def steps(self) -> tuple[CleaningRule, ...]:
        """The ordered steps that reduce the feed to sales, as reported in the audit."""
        dedup_rule = CleaningRule(
            DEDUP_RULE,
            "An earlier row has the same values.",
            lit(True),
            self.drop_repeats,
        )
        split_rule = CleaningRule(
            SPLIT_RULE, "A cancellation is a return, not a sale.", ~self.is_cancellation
        )
        return (dedup_rule, split_rule, *self.rules)

    def _satisfied(self, rule: CleaningRule) -> Column:
        return (
            rule.passed if rule.covers_returns else self.is_cancellation | rule.passed
        )


def deduplicate_lines(
    feed: DataFrame, enabled: Column | bool = True, by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per distinct line, with its lowest ``row_seq`` and its count in ``copies``.

    Uses an aggregate rather than a window, so duplicates are combined before the shuffle and a
    heavily duplicated line does not cause skew.
    """
    columns = [*by, "row_seq", *LINE_COLUMNS]
    if enabled is False:
        return feed.select(*columns, lit(1).cast("long").alias("copies"))
    extra_keys = [] if enabled is True else [when(~enabled, col("row_seq"))]
    return (
        feed.groupBy(*by, *LINE_COLUMNS, *extra_keys)
        .agg(F.min("row_seq").alias("row_seq"), count("*").alias("copies"))
        .select(*columns, "copies")
    )


def _deduplicate_feed(feed: DataFrame, policy: CleaningPolicy, sift: bool) -> DataFrame:
    if not sift or policy.drop_repeats is False:
        return deduplicate_lines(feed, policy.drop_repeats)
    unique_rows, possible_duplicates = sifted(feed, LINE_COLUMNS)
    deduplicated = deduplicate_lines(possible_duplicates, policy.drop_repeats)
    return deduplicate_lines(unique_rows, enabled=False).unionByName(deduplicated)


def derive_line_columns(lines: DataFrame) -> DataFrame:
    return lines.withColumns(
        {
            "line_revenue": col("quantity") * col("unit_price"),
            "has_customer_id": col("customer_id").isNotNull(),
        }
    )


def clean(
    feed: DataFrame, policy: CleaningPolicy | None = None, sift: bool = False
) -> DataFrame:
    """Return the feed's deduplicated sales and returns, with their ``kind`` and revenue.

    With ``sift``, a Bloom filter pass finds possible duplicates, and only those are shuffled and
    compared. The result is the same. Use it if the feed is cheap to read and most lines are needed.
    """
    policy = policy or CleaningPolicy.of()
    deduplicated = _deduplicate_feed(feed.filter(policy.keeps), policy, sift)
    return derive_line_columns(
        deduplicated.select("row_seq", policy.kind.alias("kind"), *LINE_COLUMNS)
    )


def with_line_kind(deduplicated: DataFrame, policy: CleaningPolicy) -> DataFrame:
    """Add ``kind`` and the derived columns. ``kind`` is null for lines that cleaning drops."""
    return derive_line_columns(
        deduplicated.withColumn("kind", when(policy.keeps, policy.kind))
    )


def classify_lines(
    feed: DataFrame, policy: CleaningPolicy | None = None, sift: bool = False
) -> DataFrame:
    """Return every distinct line with its ``copies`` and ``kind``, for data quality metrics."""
    policy = policy or CleaningPolicy.of()
    return with_line_kind(_deduplicate_feed(feed, policy, sift), policy)


def get_discarded_lines(
    classified: DataFrame, new_lines: DataFrame | None = None
) -> DataFrame:
    """Return the rejected lines and duplicates that are not stored with the sales and returns.

    Combined with the stored lines, these rows give data quality metrics for the whole feed.
    ``is_repeat`` marks rows that add copies but no distinct line. For an incremental batch, only
    ``new_lines`` count as new.
    """
    is_new = lit(True)
    if new_lines is not None:
        classified = classified.join(
            new_lines.select("row_seq", is_new.alias("new")), "row_seq", "left"
        )
        is_new = isnotnull("new")
    is_stored = is_new & isnotnull("kind")
    return classified.select(
        *LINE_COLUMNS,
        (col("copies") - is_stored.cast("long")).alias("copies"),
        (is_stored | ~is_new).alias("is_repeat"),
    ).filter("copies > 0")


def union_discarded_lines(lines: DataFrame, discarded: DataFrame) -> DataFrame:
    """Union stored lines with the output of `get_discarded_lines`, for data quality metrics."""
    stored_lines = lines.withColumns({"copies": lit(1), "is_repeat": lit(False)})
    return stored_lines.unionByName(discarded, allowMissingColumns=True)


def count_rows_after_steps(
    deduplicated: DataFrame, policy: CleaningPolicy, by: Sequence[str] = ()
) -> DataFrame:
    """Count input rows (``after_0``) and the rows remaining after each step, in a single pass."""
    counts = [total("copies").alias("after_0")]
    is_retained = (
        ~col("is_repeat") if "is_repeat" in deduplicated.columns else lit(True)
    )
    for step, rule in enumerate(policy.steps, start=1):
        is_retained = is_retained & rule.passed
        counts.append(count_if(is_retained).alias(f"after_{step}"))
    return deduplicated.groupBy(*by).agg(*counts)


def build_cleaning_audit(
    counts: DataFrame, policy: CleaningPolicy, by: Sequence[str] = ()
) -> DataFrame:
    """Unpivot row counts to one row per active step. Disabling a step does not renumber others."""
    steps = [
        struct(
            lit(step).alias("step"),
            lit(rule.name).alias("rule"),
            lit(rule.description).alias("description"),
            coalesce_zero(f"after_{step - 1}").alias("rows_before"),
            coalesce_zero(f"after_{step}").alias("rows_after"),
            lit(rule.active).alias("active"),
        )
        for step, rule in enumerate(policy.steps, start=1)
    ]
    rows_dropped = col("rows_before") - col("rows_after")
    return (
        counts.select(*by, inline(array(*steps)))
        .filter("active")
        .drop("active")
        .withColumns(
            {
                "rows_dropped": rows_dropped,
                "pct_dropped": coalesce_zero(percent(rows_dropped, "rows_before", 3)),
            }
        )
    )


def cleaning_audit(
    classified: DataFrame, policy: CleaningPolicy | None = None
) -> DataFrame:
    """Report how many rows each cleaning step drops from the previous step's output."""
    policy = policy or CleaningPolicy.of()
    return build_cleaning_audit(count_rows_after_steps(classified, policy), policy)


def rejected_lines(feed: DataFrame, policy: CleaningPolicy | None = None) -> DataFrame:
    """Return every rejected row with all its line columns and the first rule it failed."""
    policy = policy or CleaningPolicy.of()
    first_copy = col("first_copy")
    if policy.drop_repeats is False:
        rows = feed.withColumn("first_copy", col("row_seq"))
    else:
        values = struct(*LINE_COLUMNS).alias("values")
        unique_rows, possible_duplicates = sifted(feed, LINE_COLUMNS)
        duplicates = deduplicate_lines(possible_duplicates).filter(col("copies") > 1)
        first_occurrences = materialize(
            duplicates.select(values, col("row_seq").alias("first_copy"))
        )
        rows = skew_aware_join(
            possible_duplicates.select("row_seq", values),
            first_occurrences,
            ["values"],
            "left",
        )
        rows = rows.select("row_seq", "first_copy", "values.*").unionByName(
            unique_rows.select("row_seq", *LINE_COLUMNS), allowMissingColumns=True
        )
    is_duplicate = first_copy != col("row_seq")
    rejected = rows.withColumns(
        {
            "rule": when(is_duplicate, DEDUP_RULE).otherwise(policy.failed_rule),
            "duplicate_of": when(is_duplicate, first_copy),
        }
    )
    return rejected.filter(col("rule").isNotNull()).select(
        "row_seq",
        "rule",
        policy.is_cancellation.alias("is_cancellation"),
        "duplicate_of",
        *LINE_COLUMNS,
    )
