import random
import re
from itertools import combinations

import pytest
import xxhash

from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_ROWS, random_text, sample_rows
from tests.support import assert_same_rows, collect_rows
from trendspark.llm.components import component_labels
from trendspark.llm.queries import near_duplicates
from trendspark.llm.simhash import find_hamming_pairs, drop_near_duplicates
from trendspark.settings import MAX_BROADCAST_ROWS


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match.group().lower(), text or ""),
    )
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        components.update(
            dict.fromkeys(merged := components[a] | components[b], merged)
        )
    return components


def test_sample_and_edge_case_documents_match_brute_force(spark, corpus_folder):
    rows = sample_rows("documents", "doc_id", "text", size="sf0.001") + EDGE_CASE_ROWS
    rows += [
        (1000 + n, f"{random_text(1, 1000)} {random_text(2, n)}") for n in range(40)
    ] + [(1100, "two\tWORDS")]
    doc_fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    fingerprints = {fp for _, fp in doc_fingerprints}
    components = reference_components(
        fingerprints,
        [(a, b) for a, b in combinations(fingerprints, 2) if (a ^ b).bit_count() <= 2],
    )
    assert max(map(len, components.values())) > 5
    expected = [
        (
            doc_id,
            f"{fp:016x}",
            min(
                (
                    other_id
                    for other_id, other_fp in doc_fingerprints
                    if other_fp in components[fp] and other_id is not None
                ),
                default=None,
            ),
        )
        for doc_id, fp in doc_fingerprints
    ]
    assert_same_rows(near_duplicates(spark, corpus_folder(documents=rows)), expected)


@pytest.mark.parametrize(("max_distance", "bucket_size"), [(0, 1), (2, 12), (3, 150)])
def test_skewed_buckets_are_split_without_missing_pairs(
    table, root, max_distance, bucket_size
):
    rng = random.Random(9)
    bit_masks = [-(2**63), *(1 << bit for bit in rng.sample(range(63), 13))]
    fingerprints = {
        12345 ^ sum(rng.sample(bit_masks, rng.randint(0, 4))) for _ in range(700)
    }
    pairs_df = find_hamming_pairs(
        table("fingerprint bigint", *zip(fingerprints)), max_distance, bucket_size, root
    )
    expected = [
        (a, b)
        for a, b in combinations(sorted(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]
    assert_same_rows(pairs_df, expected)


@pytest.mark.parametrize("links_at_once", [1, 40, 1000])
def test_connected_components_of_long_chain_star_and_pairs(table, root, links_at_once):
    edges = (
        [(n, n + 1) for n in range(300)]
        + [(1000, n) for n in range(1001, 1200)]
        + [(-1, -2), (-2, -1), (-3, -4)]
    )
    edges += [(-(2**63), 2**63 - 1), (1 - 2**63, 2**63 - 2)]
    random.Random(3).shuffle(edges)
    edges_with_invalid_df = table(
        "a bigint, b bigint", *edges, (5000, 5000), (5001, None)
    )
    labels = dict(
        collect_rows(component_labels(edges_with_invalid_df, root, links_at_once))
    )
    components = reference_components({node for edge in edges for node in edge}, edges)
    assert labels.keys() == components.keys() and len(set(labels.values())) == 6
    assert all(labels[node] in components[node] for node in components)


@pytest.mark.parametrize("limit", [0, 100])
def test_keeps_one_row_per_cluster_and_shuffles_texts_at_most_once(
    table, configure, capsys, limit
):
    configure(
        {"spark.sql.autoBroadcastJoinThreshold": -1, MAX_BROADCAST_ROWS.key: limit}
    )
    rows = [
        (3, random_text(1, 50)),
        (2, random_text(1, 50) + "\n"),
        (None, random_text(1, 50)),
        (4, random_text(2, 50)),
        (4, random_text(2, 50)),
    ]
    rows += [(4, random_text(3, 50)), (None, random_text(4, 50)), (6, ""), (5, None)]
    deduplicated_df = drop_near_duplicates(
        table(
            f"{DOCS_SCHEMA}, key int, fingerprint int", *[(*row, 7, 8) for row in rows]
        )
    )
    deduplicated_df.explain("formatted")
    assert (
        len(re.findall(r"\) Exchange\nInput .*(text|first)#", capsys.readouterr().out))
        == 1
    )
    assert_same_rows(deduplicated_df, [(*rows[i], 7, 8) for i in (1, 3, 5, 6, 8)])
