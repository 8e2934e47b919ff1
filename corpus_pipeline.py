"""Pipeline that converts raw documents into training tokens.

The stages filter toxic documents, remove near-duplicates, remove benchmark contamination, redact
PII and tokenize the remaining text. Each stage's output is written to shared storage as Parquet and
read back to truncate lineage, so an executor failure only recomputes the current stage.

Every stage except the last preserves its input columns, including any extra ones. Null text is
treated as empty: it is not flagged, matches no other document and produces no tokens. Duplicate
rows are deduplicated, and rows with a null id are processed normally. Empty input yields no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillsight.llm import decontamination, piece_sampling
from tillsight.llm.jaccard_join import JaccardJoin
from tillsight.llm.pii import PersonalDataModel
from tillsight.llm.pii_surrogates import generate_synthetic_examples
from tillsight.llm.queries import load_piece_vocabulary, table, load_training_labels
from tillsight.llm.toxicity import ToxicityModel
from tillsight.runtime import create_scratch_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the ``labels`` table and drop documents it predicts to be toxic."""
    return ToxicityModel.fit(
        docs, load_training_labels(spark, sf_dir, "toxic")
    ).without_toxic(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (word 5-gram Jaccard similarity >= 0.8)."""
    return JaccardJoin(docs).one_per_class()


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with the ``benchmark`` table."""
    return decontamination.remove_contaminated(docs, table(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and update ``n_chars``, if present, for modified texts."""
    model = PersonalDataModel.fit(generate_synthetic_examples(spark))
    return model.redact(
        docs, length_column="n_chars" if "n_chars" in docs.columns else None
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document's SentencePiece ids, and check that they decode to its text."""
    return piece_sampling.encode(docs, load_piece_vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("ngram_jaccard_join", drop_near_copies),
    ("benchmark_decontamination", drop_contaminated),
    ("pii", redact_personal_data),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    scratch_dir = create_scratch_dir(spark, "corpus")
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs
