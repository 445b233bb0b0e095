"""Check corpus queries against their SQL equivalents, where one exists."""

import math
import random

import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, random_text
from tests.support import assert_matches_sql, data_folder
from trendspark.llm import queries, queries_sql

QUERY_NAMES = [name.lower() for name in vars(queries_sql) if not name.startswith("_")]


@pytest.mark.parametrize("name", QUERY_NAMES)
def test_query_matches_sql_on_sample_tables(spark, name):
    folder = data_folder("sf0.001")
    assert_matches_sql(
        getattr(queries, name)(spark, folder),
        getattr(queries_sql, name.upper()),
        folder,
    )


@pytest.mark.parametrize("name", QUERY_NAMES)
def test_query_matches_sql_on_edge_case_rows(spark, corpus_folder, name):
    rng = random.Random(4)
    # These credentials are synthetic test data.
    keys = ["".join(rng.choices("abcdefGHJK2345", k=24)) for _ in range(60)]
    fragments = [
        "token=",
        "paſſwd: ",
        "API_KEY = '",
        " ",
        " ",
        "\n",
        "😀",
        "9f3c07b1e5a24d68",
        "AKIA" + "Q7" * 8,
    ]
    rows_with_secrets = [
        (
            doc_id,
            "".join(rng.choices([*fragments, *rng.sample(keys, 2)], k=25)),
            rng.choice("xy"),
            owner,
        )
        for doc_id, owner in enumerate(rng.choices(["a", "b", "c", None], k=100))
    ]
    page = random_text(1, 300)
    folder = corpus_folder(
        documents=[
            *EDGE_CASE_ROWS[:-1],
            *rows_with_secrets,
            (200, f"{random_text(2, 50)} {random_text(907, 40)}"),
            (201, "é" * 101),
        ],
        benchmark=[
            (1, random_text(907, 12)),
            (10, "ONE"),
            (2, "one!"),
            (None, random_text(908, 3)),
            (3, None),
            (4, "..."),
        ],
        pages=[
            (1, "u", page),
            (3, None, page),
            (3, "u", page),
            (None, "u", page),
            (4, "u", None),
            (5, "u", ""),
        ],
        embeddings=[
            *[
                (25 * n, [rng.choice([-0.3, 0.0, 0.5]) for _ in range(2)])
                for n in range(-4, 12)
            ],
            *[
                (0, [1.0]),
                (1, []),
                (None, [1.0, 1.0]),
                (500, None),
                (550, [None, 1.0]),
                (600, [math.nan, 1.0]),
            ],
        ],
    )
    assert_matches_sql(
        getattr(queries, name)(spark, folder),
        getattr(queries_sql, name.upper()),
        folder,
    )
