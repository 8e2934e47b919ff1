"""Queries that run each operator with default parameters on the Parquet tables in a data directory.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality,
toxic) and ``benchmark`` (item_id, text).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    floor,
    log2,
    sha2,
    size,
    sort_array,
    transform,
)

from tillsight.errors import SettingsError
from tillsight.llm import decontamination, interpolation, licenses, piece_sampling
from tillsight.llm.factorisation import FactorisationMachine
from tillsight.llm.jaccard_join import JaccardJoin
from tillsight.llm.likelihood_ratio import LikelihoodRatioRule
from tillsight.llm.pii import PersonalDataModel
from tillsight.llm.pii_surrogates import generate_synthetic_examples
from tillsight.llm.toxicity import ToxicityModel
from tillsight.operators.joins import skew_aware_join

PIECE_MODEL = "piece_bpe_32k.model"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def assign_fold(n_folds: int) -> Column:
    """Assign each document to a fold deterministically by hashing its id."""
    return crc32(col("doc_id").cast("string")) % n_folds


def load_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    """Load one label column, excluding the 20% of documents that are held out."""
    labels = table(spark, data_dir, "labels").filter(assign_fold(5) != 0)
    return labels.select("doc_id", col(label_col).alias("label"))


def load_piece_vocabulary(
    tokenizer_dir: str | None = None,
) -> piece_sampling.Vocabulary:
    """Load the SentencePiece model from ``tokenizer_dir``, which defaults to $TOKENIZER_DIR."""
    model_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not model_dir:
        raise SettingsError(
            f"Set TOKENIZER_DIR to the folder that holds {PIECE_MODEL}."
        )
    return piece_sampling.Vocabulary.load(os.path.join(model_dir, PIECE_MODEL))


def _select_predictions(
    scores: DataFrame, threshold: float, *extra_cols: Column | str
) -> DataFrame:
    held_out = assign_fold(5).eqNullSafe(0).alias("held_out")
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scores.select("doc_id", held_out, "score", predicted, *extra_cols)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under a trigram model trained on 6/7 of the corpus."""
    return interpolation.score_documents(
        table(spark, data_dir, "documents"), assign_fold(7) == 2
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that resemble those labelled high quality and are not short or repetitive."""
    docs = table(spark, data_dir, "documents")
    positive_ids = (
        table(spark, data_dir, "labels").filter("quality = 1").select("doc_id")
    )
    trusted = skew_aware_join(
        docs.select("doc_id", "text"),
        positive_ids,
        ["doc_id"],
        "left_semi",
        spread_by="text",
    )
    return LikelihoodRatioRule.fit(docs, trusted).apply(docs)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the base (rule-based) spans."""

    def format_spans(spans_col: str) -> Column:
        parts = transform(
            spans_col, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(parts, ",")

    def count_base_spans(pii_type: str) -> Column:
        matching_spans = F.filter("base", lambda span: span.kind == pii_type)
        return size(matching_spans).cast("long").alias(f"n_{pii_type}")

    model = PersonalDataModel.fit(generate_synthetic_examples(spark))
    detections = model.find(table(spark, data_dir, "documents"))
    return detections.withColumn(
        "base", F.filter("spans", lambda span: span.base)
    ).select(
        "doc_id",
        *map(count_base_spans, ("email", "ip", "card", "phone")),
        sha2(format_spans("base"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def sampled_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample one SentencePiece encoding per document and verify it by decoding."""
    return piece_sampling.encode(
        table(spark, data_dir, "documents"), load_piece_vocabulary()
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of similar documents."""
    return JaccardJoin(table(spark, data_dir, "documents")).classes()


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality from its text and ``n_chars``."""
    docs = table(spark, data_dir, "documents")
    size_bucket = floor(log2("n_chars"))
    model = FactorisationMachine.fit(
        docs, load_training_labels(spark, data_dir, "quality"), [size_bucket]
    )
    return _select_predictions(model.score(docs), 0.3)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with the benchmark, with a digest of the matched item ids."""
    docs, benchmark = (
        table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return decontamination.contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids, 256).alias("items_sha256"),
        "contaminated",
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses that each document mentions by name and those whose text it contains."""
    detections = licenses.scan(table(spark, data_dir, "documents"))
    label_cols = {name: array_join(name, ",") for name in ("base_labels", "labels")}
    with_counts = detections.withColumn("n_matches", size("matches").cast("long")).drop(
        "matches"
    )
    return with_counts.withColumns(label_cols)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic and locate its toxic passages."""
    docs = table(spark, data_dir, "documents")
    model = ToxicityModel.fit(docs, load_training_labels(spark, data_dir, "toxic"))
    bounds = transform(
        "passages", lambda passage: concat_ws(":", passage.start, passage.end)
    )
    return _select_predictions(
        model.score(docs), 0.5, "evidence", array_join(bounds, ",").alias("passages")
    )
