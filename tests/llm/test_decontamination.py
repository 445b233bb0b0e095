import hashlib
import random
import re
from pathlib import Path

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_ROWS, random_text, sample_rows
from tests.support import assert_same_rows
from trendspark.llm import runtime
from trendspark.llm.decontamination import drop_contaminated, find_contamination
from trendspark.llm.queries import benchmark_overlap
from trendspark.llm.wu_manber import WuManber
from trendspark.sources import locations

ITEMS_SCHEMA = "item_id bigint, text string"


def split_words(text: str | None) -> tuple[str, ...]:
    lowered = re.sub("[A-Z]", lambda match: match.group().lower(), text or "")
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered))


def brute_force(rows, items, window):
    items_by_ngram = {}
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - window + 1, 1) if words else 0):
            items_by_ngram.setdefault(words[start : start + window], set()).add(item_id)
    lengths = set(map(len, items_by_ngram))
    for doc_id, text in rows:
        words = split_words(text)
        matched_positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if words[start : start + length] in items_by_ngram:
                    matched_positions.update(range(start, start + length))
                    matched_ids |= items_by_ngram[words[start : start + length]]
        yield doc_id, len(words), len(matched_positions), sorted(
            map(str, matched_ids - {None})
        )


def test_sample_and_edge_case_documents_match_brute_force(spark, corpus_folder):
    item_words = random_text(1, 14).split()
    items = sample_rows("benchmark", "item_id", "text")
    items += [
        (100, " ".join(item_words)),
        (99, " ".join(item_words[2:])),
        (101, "ONE"),
        (102, None),
        (103, "?!"),
    ]
    items += [(None, "it's 42\u3000")]
    rows = sample_rows("documents", "doc_id", "text") + EDGE_CASE_ROWS
    rows += [
        (2000, "_".join(item_words)),
        (2001, " ".join(item_words[:9])),
        (2002, " ".join(item_words[9:])),
    ]
    rows += [(2003, ", ".join(item_words[:10]))]
    expected = [
        (
            doc_id,
            n_words,
            n_matched,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            n_matched > 0,
        )
        for doc_id, n_words, n_matched, ids in brute_force(rows, items, 10)
    ]
    assert_same_rows(
        benchmark_overlap(spark, corpus_folder(documents=rows, benchmark=items * 2)),
        expected,
    )


def test_multi_pass_scan_matches_brute_force_without_materializing_text(
    table, tmp_path, monkeypatch
):
    def write_table_spy(df, folder):
        written_schemas.append(df.schema.simpleString())
        return write_table(df, folder)

    written_schemas = []
    write_table = runtime.write_table
    monkeypatch.setattr(runtime, "write_table", write_table_spy)
    monkeypatch.setattr(locations, "shared_folder", lambda _: str(tmp_path))
    rng = random.Random(10)
    rows = [
        (n, " ".join(rng.choices("abcdef", k=rng.randint(0, 60)))) for n in range(80)
    ]
    items = [
        (n % 20, " ".join(rng.choices("abcdef", k=rng.randint(3, 9))))
        for n in range(25)
    ]
    rows += [rows[1], (2, rows[3][1]), (None, rows[4][1]), (81, None)]
    result = find_contamination(
        table(DOCS_SCHEMA, *rows),
        table(ITEMS_SCHEMA, *items),
        window_words=4,
        pass_bytes=50,
    )
    assert_same_rows(
        result.select("doc_id", "contamination.*").drop("spans"),
        brute_force(rows, items, 4),
    )
    assert len(written_schemas) >= 6 and not any(
        "text:" in schema for schema in written_schemas
    )
    remaining_dirs = {file.parent.name for file in tmp_path.rglob("part-*")}
    assert (
        remaining_dirs == {Path(file).parent.name for file in result.inputFiles()}
        and len(remaining_dirs) == 1
    )


def test_only_contaminated_rows_are_dropped(table):
    rows = [(1, "the Short-item here", "a"), (2, "short items", "b"), (3, None, "c")]
    docs = table(f"{DOCS_SCHEMA}, contamination string", *rows)
    assert_same_rows(
        drop_contaminated(docs, table(ITEMS_SCHEMA, (1, "short item"))),
        docs.filter("doc_id > 1"),
    )
    assert_same_rows(drop_contaminated(docs, table(ITEMS_SCHEMA)), docs)


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 2), min_size=7, max_size=20),
    st.integers(1, 7),
    st.randoms(),
    st.integers(0, 400),
)
def test_wu_manber_finds_all_matches(source, length, rng, n_words):
    text = rng.choices([-1, 0, 0, 0, 1, 1, 2], k=n_words)
    starts = range(len(source) - length + 1)
    batches = WuManber(np.array(source), np.array(starts), length).search(
        np.array(text, np.int32)
    )
    expected = [
        (i, j)
        for i in range(n_words)
        for j in starts
        if text[i : i + length] == source[j : j + length]
    ]
    assert sorted(pair for batch in batches for pair in zip(*batch)) == expected


def test_shift_table_skips_most_positions_in_unrelated_text():
    source, text = np.random.default_rng(11).integers(0, 1000, (2, 10_000))
    assert len(WuManber(source, np.arange(500), 10).stops(text)) < len(text) / 200
