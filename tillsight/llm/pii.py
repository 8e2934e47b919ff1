"""Detect and redact PII by classifying candidate spans with gradient-boosted trees.

Well-formed e-mail addresses, IP addresses, card numbers and international phone numbers are flagged
as ``base`` and always reported. All other candidates are scored on format and context features. The
margin is calibrated to a probability on held-out candidates, which are also used to tune a
threshold for each PII type.

The trees are trained with MLlib and compiled to a single SQL expression, so inference is a
projection of built-in functions, with no shuffle and no Python UDFs.

Null text is treated as empty, and long text is not truncated. Every row is processed, including
duplicates, and null ids are preserved. Other columns are ignored by detection and passed through by
redaction. An empty corpus returns no rows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_prepend,
    coalesce,
    col,
    concat,
    exists,
    exp,
    explode,
    expr,
    floor,
    greatest,
    lit,
    pmod,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    substr,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tillsight.llm.columns import let, prefix_scan, text_or_empty
from tillsight.llm.pii_candidates import PII_TYPES, candidates, features
from tillsight.llm.supervision import Calibration, bounded_sample
from tillsight.runtime import materialize

_THRESHOLDS = sorted(np.arange(1, 20) / 20, key=lambda threshold: abs(threshold - 0.5))
_PAGE_CHARACTERS = 1024


def _margin_sql(model: GBTClassificationModel) -> str:
    """Compile the weighted sum of the trees to SQL over an array named ``features``."""

    def compile_node(lines: Iterator[str]) -> str:
        line = next(lines).strip()
        if line.startswith("Predict: "):
            return f"{float(line.removeprefix('Predict: '))!r}D"
        feature_idx, threshold = re.fullmatch(
            r"If \(feature (\d+) <= (\S+)\)", line
        ).groups()
        left_sql = compile_node(lines)
        next(lines)
        return f"if(features[{feature_idx}] <= {threshold}D, {left_sql}, {compile_node(lines)})"

    trees = (
        compile_node(iter(tree.toDebugString.splitlines()[1:])) for tree in model.trees
    )
    return " + ".join(
        f"{weight!r}D * {tree}" for weight, tree in zip(model.treeWeights, trees)
    )


def _select_best_threshold(
    probabilities: np.ndarray, labels: np.ndarray, recall_weight: float
) -> float:
    """Return the threshold with the highest F-beta score, breaking ties by proximity to 0.5."""

    def score_threshold(threshold: float) -> float:
        predictions = probabilities >= threshold
        return labels[predictions].sum() / max(
            recall_weight**2 * labels.sum() + predictions.sum(), 1
        )

    return float(max(_THRESHOLDS, key=score_threshold))


def _with_previous_max_end(spans: Column) -> Column:
    """Add ``reach``, the maximum end offset of all preceding spans, to spans sorted by start."""
    max_ends = let(spans["end"], lambda ends: prefix_scan(ends, greatest))
    previous_max_ends = F.slice(array_prepend(max_ends, 0), 1, size(spans))
    return zip_with(
        spans, previous_max_ends, lambda span, max_end: span.withField("reach", max_end)
    )


@dataclass(frozen=True)
class PersonalDataModel:
    """PII classifier: trees compiled to SQL, their calibration, and thresholds for `PII_TYPES`."""

    margin_sql: str
    calibration: Calibration
    thresholds: tuple[float, ...]

    @classmethod
    def fit(
        cls,
        annotated_docs: DataFrame,
        max_candidates: int = 50_000,
        trees: int = 20,
        depth: int = 5,
        recall_weight: float = 2.0,
    ) -> PersonalDataModel:
        """Train on rows of ``text`` and annotated PII ``spans``, each with ``start`` and ``end``.

        A candidate is labelled positive if its offsets exactly match an annotated span. At most
        ``max_candidates`` are sampled by hash, and candidates from a quarter of the texts are held
        out. ``recall_weight`` is the importance of recall relative to precision (the beta in
        F-beta). Null ``spans`` are treated as empty. Raises ``ValueError`` if no training
        candidates remain.
        """
        texts_df = annotated_docs.select(text_or_empty().alias("text"), "spans")
        candidates_df = texts_df.select(
            xxhash64("text").alias("text_id"),
            "spans",
            explode(candidates(col("text"))).alias("span"),
        )
        span = col("span")
        is_positive = exists(
            "spans",
            lambda annotation: (annotation["start"] == span["start"])
            & (annotation["end"] == span["end"]),
        )
        examples_df = candidates_df.filter(~span["base"]).select(
            xxhash64("text_id", span["start"], span["kind"]).alias("key"),
            (pmod("text_id", lit(4)) == 0).alias("held_out"),
            span["kind"].alias("kind"),
            features(span).alias("features"),
            coalesce(is_positive, lit(False)).cast("int").alias("label"),
        )
        sample_df = bounded_sample(materialize(examples_df), col("key"), max_candidates)
        train_df = sample_df.filter("NOT held_out").withColumn(
            "features", array_to_vector("features")
        )
        if train_df.isEmpty():
            raise ValueError(
                "The annotated texts hold no candidate spans to learn from."
            )
        classifier = GBTClassifier(
            maxIter=trees,
            maxDepth=depth,
            stepSize=0.5,
            minInstancesPerNode=5,
            checkpointInterval=-1,
            seed=1,
        )
        margin_sql = _margin_sql(classifier.fit(train_df))

        held_out_rows = (
            sample_df.filter("held_out")
            .select("kind", expr(margin_sql), "label")
            .collect()
        )
        type_ids, margins, labels = np.array(held_out_rows).reshape(-1, 3).T
        calibration = Calibration.fit(margins, labels)
        thresholds = tuple(
            _select_best_threshold(
                calibration(margins[type_ids == type_id]),
                labels[type_ids == type_id],
                recall_weight,
            )
            for type_id in range(len(PII_TYPES))
        )
        return cls(margin_sql, calibration, thresholds)

    def find(self, docs: DataFrame) -> DataFrame:
        """Return the PII ``spans`` detected in each document.

        Each span has ``kind``, ``start``, ``end``, ``base`` and ``probability`` fields. Offsets are
        in code points, and ``end`` is exclusive. Spans are sorted by start, then `PII_TYPES` order,
        then end. Base spans are always included; others are dropped if nested in another span.
        Spans with identical offsets are deduplicated by highest probability. Empty text has no
        spans.
        """

        def format_span(span: Column) -> Column:
            pii_type = lit(list(PII_TYPES))[span["kind"]].alias("kind")
            return struct(
                pii_type,
                *(
                    span[name].alias(name)
                    for name in ("start", "end", "base", "probability")
                ),
            )

        spans_df = self._with_spans(docs, col("doc_id"))
        return spans_df.select(
            col("row").alias("doc_id"), transform("spans", format_span).alias("spans")
        )

    def redact(self, docs: DataFrame, length_column: str | None = None) -> DataFrame:
        """Replace each PII span in ``text`` with a placeholder for its type, such as ``[EMAIL]``.

        Overlapping spans are merged and use the first span's type. ``length_column`` is set to the
        redacted length. Rows without spans, including those with null text, are unchanged.
        """
        spans_df = self._with_spans(docs, struct("*"))
        redacted_text = let(
            col("spans"),
            lambda spans: when(
                size(spans) > 0, _redact_spans(spans_df.row.text, spans)
            ),
        )
        # The explode stops the optimizer from inlining span detection into each dependent column.
        redacted_df = spans_df.select(
            "row", explode(array(redacted_text)).alias("changed")
        )
        row = col("row").withField("text", coalesce("changed", "row.text"))
        if length_column:
            length = F.length("changed").cast(docs.schema[length_column].dataType)
            row = row.withField(
                length_column, coalesce(length, col("row")[length_column])
            )
        return redacted_df.select(row.alias("row")).select("row.*")

    def _with_spans(self, docs: DataFrame, passthrough_col: Column) -> DataFrame:
        candidates_df = docs.select(
            passthrough_col.alias("row"),
            let(text_or_empty(), candidates).alias("spans"),
        )
        features_df = candidates_df.withColumn(
            "described", transform("spans", features)
        )
        margins = expr(f"transform(described, features -> {self.margin_sql})")

        def score_span(span: Column, margin: Column) -> Column:
            log_odds = self.calibration.slope * margin + self.calibration.intercept
            probability = when(span["base"], 1.0).otherwise(1 / (1 + exp(-log_odds)))
            fields = (
                span[name].alias(name) for name in ("start", "kind", "end", "base")
            )
            return struct(*fields, probability.alias("probability"))

        accepted_spans = F.filter(
            zip_with("spans", margins, score_span),
            lambda span: span["probability"]
            >= lit(list(self.thresholds))[span["kind"]],
        )
        return features_df.select(
            "row", let(accepted_spans, _drop_nested_spans).alias("spans")
        )


def _drop_nested_spans(spans: Column) -> Column:
    def add_sort_key(span: Column) -> Column:
        return struct(
            span["start"],
            -span["end"],
            ~span["base"],
            -span["probability"],
            span.alias("span"),
        )

    widest_first = sort_array(transform(spans, add_sort_key))["span"]
    outer_spans = F.filter(
        let(widest_first, _with_previous_max_end),
        lambda span: span["base"] | (span["end"] > span["reach"]),
    )
    sorted_spans = sort_array(
        transform(outer_spans, lambda span: span.dropFields("reach"))
    )
    return when(size(spans) > 1, sorted_spans).otherwise(spans)


def _redact_spans(text: Column, spans: Column) -> Column:
    """Replace ``spans`` in ``text`` with their PII type placeholders.

    Indexing by code point requires a linear scan, so the text is split into fixed-size pages first.
    """

    def redact_pages(pages: Column) -> Column:
        def render_gap_and_placeholder(span: Column) -> Column:
            gap_start = span["reach"]
            gap_length = span["start"] - span["reach"]
            page_idx, n_pages = (
                floor(n / _PAGE_CHARACTERS).cast("int") for n in (gap_start, gap_length)
            )
            page_text = array_join(F.slice(pages, page_idx + 1, n_pages + 2), "")
            gap = substr(page_text, gap_start % _PAGE_CHARACTERS + 1, gap_length)
            placeholders = lit([f"[{pii_type.upper()}]" for pii_type in PII_TYPES])
            return when(gap_length >= 0, concat(gap, placeholders[span["kind"]]))

        return array_join(
            transform(_with_previous_max_end(spans), render_gap_and_placeholder), ""
        )

    pages = regexp_extract_all(text, lit(f"(?s).{{1,{_PAGE_CHARACTERS}}}+"), 0)
    return concat(let(pages, redact_pages), substr(text, array_max(spans["end"]) + 1))
