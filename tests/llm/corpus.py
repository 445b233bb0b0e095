"""Small test corpora. All texts are synthetic."""

import random

import pyarrow.parquet as pq
from hypothesis import strategies as st

from tests.support import data_folder

DOCS_SCHEMA = "doc_id bigint, text string"

_SYLLABLES = "an er th on re in es ti é ß ción 語 😀".split()


def random_text(seed: int, n_words: int) -> str:
    """Generate random words, some non-ASCII. Texts from different seeds share no long passages."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(n_words)
    )


# Covers null and empty text, whitespace, a null id, a duplicate row, one id with two texts, and a very long text.
EDGE_CASE_ROWS = [
    (901, None),
    (902, ""),
    (903, " \t\r\n\x0b\x0c "),
    (904, "One"),
    (905, "a\x00b   c\u2028\nİSTANBUL  it's \n\n 42\u3000 x"),
    (None, random_text(906, 60)),
    (907, random_text(907, 60)),
    (907, random_text(907, 60)),
    (908, random_text(908, 60)),
    (908, random_text(909, 60)),
    (-910, random_text(910, 30_000)),
]


def sample_rows(table: str, *columns: str, size: str = "sf0.01") -> list[tuple]:
    """Read the given columns of a sample table as row tuples."""
    sample_table = pq.read_table(
        f"{data_folder(size)}/{table}.parquet", columns=list(columns)
    )
    return list(zip(*(column.to_pylist() for column in sample_table.columns)))


# Texts built from tokenizer edge cases: whitespace variants, contractions, digits and a special token.
_WHITESPACE_CHARS = " \n\t\r\x0b\x1c\x85\xa0\u1680\u180e\u2003\u200b\u2028\u3000"
_EDGE_CASE_FRAGMENTS = [
    *_WHITESPACE_CHARS,
    *"' 's 'll a The 7 ٣ ! . , é à ß 語 😀".split(),
]
EDGE_CASE_TEXTS = st.lists(
    st.sampled_from([*_EDGE_CASE_FRAGMENTS, " ", " ", "<|endoftext|>"]), max_size=30
).map("".join)
