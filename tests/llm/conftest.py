import pytest

from basketline.llm.queries import read_table


@pytest.fixture(scope="session")
def sample_docs(spark, sample_folder):
    return read_table(spark, sample_folder)
