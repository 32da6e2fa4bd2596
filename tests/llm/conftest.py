"""Small synthetic corpora for testing the training-data operators."""

import random

import pytest

from tests.support import create_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string"


def prose(seed, num_words=80):
    """Generate a text of random words, deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghiklmnoprstu", k=rng.randint(2, 7)))
        for _ in range(num_words)
    )


# Null, empty, blank, very long and duplicate texts, plus a duplicate row, a duplicate id and a null id.
EDGE_CASE_ROWS = [
    (7, None),
    (3, ""),
    (-5, " \t\n "),
    (2**62, prose(1, 30_000)),
    (11, "Ünïcödé,  text.\nWith 名前 \U0001f600 and <|endoftext|> it's ﷐ done. "),
    (12, prose(2)),
    (13, prose(2)),
    (13, prose(2)),
    (14, prose(3)),
    (14, prose(4)),
    (None, prose(5)),
    (-(2**62), "x" * 5000),
]


@pytest.fixture
def odd_documents(spark):
    """Edge-case rows in several partitions, with extra columns named like the operators' output and helper columns."""
    colliding_columns = "score start length ids shard slot bits label weight rank id item seed _row _size".split()
    df = create_df(spark, EDGE_CASE_ROWS, DOCUMENTS_SCHEMA).repartition(3)
    return df.selectExpr("*", *(f"'extra' AS {name}" for name in colliding_columns))


@pytest.fixture
def no_documents(spark):
    return create_df(spark, [], DOCUMENTS_SCHEMA)
