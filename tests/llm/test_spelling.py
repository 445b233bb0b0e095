import random
from collections import Counter
from itertools import permutations, product

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import DOCS_SCHEMA
from tests.support import assert_same_rows, collect_rows
from trendspark.llm.spelling import (
    PartEnum,
    group_variants,
    extract_words,
    compute_part_hashes,
    count_words,
)
from trendspark.settings import MAX_BROADCAST_ROWS

COUNTS_SCHEMA = "word string, n bigint"
SCHEMES = [PartEnum(), PartEnum(1, 3), PartEnum(2, 3), PartEnum(3, 1)]


def is_one_edit_apart(left, right):
    if len(left) == len(right):
        return sum(a != b for a, b in zip(left, right)) == 1
    shorter, longer = sorted((left, right), key=len)
    return len(longer) == len(shorter) + 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def brute_force(counts, min_ratio=5):
    neighbors = {
        word: [other for other in counts if is_one_edit_apart(word, other)]
        for word in counts
    }
    top_neighbors = {
        word: min(candidates, key=lambda other: (-counts[other], other))
        for word, candidates in neighbors.items()
        if candidates
    }
    corrections = {
        word: neighbor
        for word, neighbor in top_neighbors.items()
        if counts[neighbor] >= min_ratio * counts[word]
    }
    for word, count in counts.items():
        root = word
        while root in corrections:
            root = corrections[root]
        yield word, corrections.get(word), root, count, len(
            neighbors[word]
        ), counts.get(corrections.get(word))


def test_groups_misspellings_under_canonical_form(table):
    # The misspellings are synthetic test data.
    counts = {
        "receive": 500,
        "recieve": 90,
        "receve": 100,
        "recve": 20,
        "recv": 4,
        "deceive": 101,
        "receives": 500,
    }
    expected = [
        ("receive", None, "receive", 500, 3, None),
        ("receives", None, "receives", 500, 1, None),
        ("deceive", None, "deceive", 101, 1, None),
        ("recieve", None, "recieve", 90, 1, None),
        ("receve", "receive", "receive", 100, 3, 500),
        ("recve", "receve", "receive", 20, 2, 100),
        ("recv", "recve", "receive", 4, 1, 20),
    ]
    assert_same_rows(group_variants(table(COUNTS_SCHEMA, *counts.items())), expected)


@pytest.mark.parametrize(
    ("scheme", "bucket_size"), [(SCHEMES[0], 128), (SCHEMES[2], 4)]
)
def test_dense_vocabulary_and_anagrams_match_brute_force(
    table, configure, scheme, bucket_size
):
    configure({MAX_BROADCAST_ROWS.key: 30})
    rng = random.Random(5)
    words = [
        "".join(letters)
        for length in range(5)
        for letters in product("aé😀\uffff", repeat=length)
    ]
    words += [
        "prefix" + "".join(letters)
        for length in (4, 5)
        for letters in permutations("abcdß", length)
    ]
    counts = {word: rng.choice([1, 5, 5, 25, 125, 625]) for word in words}
    variants_df = group_variants(
        table(COUNTS_SCHEMA, *counts.items()), scheme=scheme, bucket_size=bucket_size
    )
    assert_same_rows(variants_df, brute_force(counts))


def test_long_words_and_correction_chains_match_brute_force(table):
    long_word = "".join(random.Random(1).choices("abé", k=3000))
    counts = {
        long_word: 50,
        long_word[:1700] + long_word[1701:]: 7,
        long_word[:9] + "z" + long_word[10:]: 1,
    }
    counts |= {"x" * length: 2**length for length in range(1, 20)}
    assert_same_rows(
        group_variants(table(COUNTS_SCHEMA, *counts.items()), min_ratio=2),
        brute_force(counts, 2),
    )


def test_handles_nulls_duplicates_extra_columns_and_empty_input(table):
    rows = [
        ("colour", 3, "x"),
        ("colour", 7, "y"),
        ("color", 2, None),
        (None, 9),
        ("colours", None),
        ("dolor", 0),
    ]
    expected = [
        ("colour", None, "colour", 10, 1, None),
        ("color", "colour", "colour", 2, 1, 10),
    ]
    assert_same_rows(
        group_variants(table(f"{COUNTS_SCHEMA}, form string", *rows)), expected
    )
    assert (
        collect_rows(group_variants(count_words(extract_words(table(DOCS_SCHEMA)))))
        == []
    )
    with pytest.raises(ValueError):
        group_variants(table(COUNTS_SCHEMA), min_ratio=1)


def test_words_are_counted_over_full_texts(table):
    rows = [(1, "STRAßE Straße, ÉCOLES écoles short x×yzzy"), (2, None), (3, "")]
    rows += [(None, "filler " * 50_000 + "straße9")]
    counts_df = count_words(
        extract_words(table(f"{DOCS_SCHEMA}, run string", *rows, rows[0])), min_count=2
    )
    assert Counter(dict(collect_rows(counts_df))) == {
        "straße": 5,
        "Écoles": 2,
        "écoles": 2,
        "x×yzzy": 2,
        "filler": 50_000,
    }


@given(
    st.text("abcé語😀", max_size=12),
    st.sampled_from("abz😀"),
    st.integers(0, 12),
    st.sampled_from(SCHEMES),
)
def test_words_one_edit_apart_share_a_signature(word, letter, position, scheme):
    variants = [
        word,
        word[:position] + letter + word[position + 1 :],
        word[:position] + letter + word[position:],
    ]
    original, replaced, inserted = compute_part_hashes(
        scheme.n_groups * scheme.n_parts, pa.array(variants)
    ).to_pylist()
    assert any(
        all(original[part] == replaced[part] for part in choice)
        for choice in scheme.choices()
    )
    assert any(
        all(original[part] == inserted[part] for part in choice)
        for choice in scheme.choices_for_one_bit()
    )
