"""End-to-end tests for the queries and the corpus pipeline."""

import hashlib
import re
from random import Random

import duckdb
import pytest
from pyspark.sql.functions import avg, col, lit

import corpus_pipeline
from tests.helpers import assert_same_rows, create_df, collect_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    corpus,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_pii import BASE_RULES, plain_base_spans
from tests.llm.test_toxicity import generate_toxic_text
from tillsight.llm import queries, queries_sql
from tillsight.llm.__main__ import main
from tillsight.llm.piece_sampling import decode
from tillsight.llm.pii import PersonalDataModel


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.language_model_scores, queries_sql.UNIGRAM_SCORES),
        (queries.quality_rules, queries_sql.TEXT_COUNTS),
        (queries.benchmark_contamination, queries_sql.BENCHMARK_CONTAMINATION),
        (queries.license_labels, queries_sql.LICENSE_MENTIONS),
    ],
    ids=["language model", "quality rules", "contamination", "licenses"],
)
def test_counts_match_reference_sql(spark, sample_dir, query, sql):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{sample_dir}/{name}.parquet'"
            )
        expected = connection.sql(sql)
        actual_df = query(spark, sample_dir)
        assert actual_df.columns[: len(expected.columns)] == expected.columns
        assert_same_rows(actual_df.select(expected.columns), expected.fetchall())


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")],
)
def test_classifiers_have_high_per_class_recall_on_held_out_documents(
    spark, data_root, query, label
):
    data_dir = str(data_root / "sf0.1")
    predictions_df = (
        query(spark, data_dir)
        .filter("held_out")
        .join(queries.table(spark, data_dir, "labels"), "doc_id")
    )
    correct_rate = avg((col("predicted") == col(label)).cast("int"))
    recalls = dict(predictions_df.groupBy(label).agg(correct_rate).collect())
    assert min(recalls[0], recalls[1]) >= 0.9


def test_pii_counts_and_digests_match_reference(
    spark, sample_dir, pii_model, monkeypatch
):
    monkeypatch.setattr(PersonalDataModel, "fit", lambda examples: pii_model)
    texts = dict(
        collect_sorted_tuples(
            queries.table(spark, sample_dir, "documents"), "doc_id", "text"
        )
    )
    rows = queries.personal_data(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        spans = plain_base_spans(texts[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in BASE_RULES
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))


def test_cli_saves_query_output(spark, sample_dir, tmp_path):
    main(["sampled_pieces", sample_dir, "--save", str(tmp_path / "pieces")])
    lossless_df = spark.read.parquet(str(tmp_path / "pieces")).filter("lossless")
    assert lossless_df.count() == queries.table(spark, sample_dir, "documents").count()


@pytest.fixture
def run_pipeline(spark, tmp_path, pii_model, monkeypatch):
    """Return a function that runs the pipeline on the given tables.

    The PII model does not depend on the input tables, so it is fitted only once.
    """
    monkeypatch.setattr(PersonalDataModel, "fit", lambda examples: pii_model)

    def run(doc_rows, label_rows, benchmark_rows):
        tables = {
            "documents": with_conflicting_columns(corpus(spark, doc_rows)).withColumn(
                "n_chars", lit(0)
            ),
            "labels": create_df(spark, label_rows, "doc_id long, toxic int"),
            "benchmark": create_df(spark, benchmark_rows, "item_id long, text string"),
        }
        for name, df in tables.items():
            df.write.parquet(str(tmp_path / f"{name}.parquet"))
        return corpus_pipeline.run(spark, str(tmp_path))

    return run


def test_pipeline_applies_every_stage(run_pipeline, vocabulary):
    rng = Random(15)
    clean_rows = [(100 + n, generate_text(rng, 100)) for n in range(200)]
    toxic_rows = [(400 + n, generate_toxic_text(rng, 80)) for n in range(40)]
    question = generate_text(rng, 30)
    # The email address is synthetic.
    extra_rows = [
        (500, f"{clean_rows[0][1]} again"),
        (501, f"{generate_text(rng, 50)} {question}"),
        (502, f"{generate_text(rng, 50)} kim@example.org"),
    ]
    labels = [(n, 0) for n, _ in clean_rows] + [(n, 1) for n, _ in toxic_rows[:35]]
    encoded_df = run_pipeline(
        EDGE_CASE_ROWS + clean_rows + toxic_rows + extra_rows, labels, [(1, question)]
    )

    expected_edge_cases = {n: text or "" for n, text in EDGE_CASE_ROWS if n != 7}
    redacted_row = 502, re.sub(r"\S+@\S+", "[EMAIL]", extra_rows[-1][1])
    assert_same_rows(
        decode(encoded_df, vocabulary),
        [*expected_edge_cases.items(), *clean_rows, redacted_row],
    )


def test_pipeline_handles_empty_tables(run_pipeline):
    assert collect_sorted_tuples(run_pipeline([], [], [])) == []
