"""Documents with odd rows, shared by the tests of the corpus operators."""

import pytest
from corpus_rows import PASSAGE, with_ids


@pytest.fixture(scope="session")
def odd_rows():
    """Null and empty texts, white space, a row twice, one id with two texts, no id, and a very long text."""
    return [(1, f"begin {PASSAGE} end"), (2, None), (3, ""), (4, " \t\n "), (5, f"other {PASSAGE}"), (5, f"other {PASSAGE}"),
            (6, "same id one"), (6, f"same id two {PASSAGE}"), (None, f"none {PASSAGE} tail"), (7, "word " * 40_000), (8, "Ünï çödé 中文  x")]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    return with_ids(spark, odd_rows)
