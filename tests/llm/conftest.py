import pytest

from tests.llm.corpora import EDGE_CASE_ROWS, corpus, with_conflicting_columns
from tillsight.llm.pii import PersonalDataModel
from tillsight.llm.pii_surrogates import generate_synthetic_examples
from tillsight.llm.queries import load_piece_vocabulary


@pytest.fixture(scope="session")
def odd_docs(spark):
    return with_conflicting_columns(corpus(spark, EDGE_CASE_ROWS))


@pytest.fixture(scope="session")
def no_docs(spark):
    return corpus(spark, [])


@pytest.fixture(scope="session")
def pii_model(spark):
    return PersonalDataModel.fit(generate_synthetic_examples(spark))


@pytest.fixture(scope="session")
def vocabulary():
    return load_piece_vocabulary()
