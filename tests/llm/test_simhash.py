"""Tests for SimHash fingerprints and near-duplicate groups against brute-force references."""

import random
import re
from itertools import combinations

import pyarrow.parquet as pq
import pytest
from xxhash import xxh64_intdigest

from groundtime.llm import jobs
from groundtime.llm.components import connected_components
from groundtime.llm.simhash import (
    drop_near_duplicates,
    compute_simhash,
    link_similar_fingerprints,
    assign_index_cells,
    find_near_duplicate_groups,
)
from groundtime.session import create_small_dataframe
from tests.helpers import assert_rows
from tests.llm.texts import generate_prose


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        components.update(
            dict.fromkeys(merged := components[a] | components[b], merged)
        )
    return {node: min(component) for node, component in components.items()}


@pytest.mark.parametrize(
    "text",
    [
        "",
        " \t\n",
        "One",
        "Two\vwords",
        "ÄB Cd e f\x1cg h",
        "a b a b a b a",
        "a b c d",
        generate_prose(66_000, 0),
    ],
    ids=len,
)
def test_fingerprint_matches_reference(text):
    assert compute_simhash(text.encode()) == reference_fingerprint(text)


@pytest.mark.parametrize(
    ("max_distance", "block_rows"), [(3, 256), (3, 8), (6, 32), (0, 256)]
)
def test_index_yields_same_components_as_all_pairs_comparison(
    spark, max_distance, block_rows
):
    rng = random.Random(0)
    centres = [rng.getrandbits(64) for _ in range(30)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randrange(6)))
        for _ in range(400)
    )
    fingerprints = {
        (rng.choice([centres[0], rng.choice(centres)]) ^ mask) - 2**63
        for mask in flip_masks
    }
    expected_edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]
    edges = link_similar_fingerprints(
        create_small_dataframe(spark, zip(fingerprints), "fingerprint long"),
        max_distance,
        block_rows,
    ).collect()
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(fingerprints, expected_edges)


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(1)
    path = rng.sample(range(100), 100)
    edges = [
        *zip(path, path[1:], strict=False),
        *((199, leaf) for leaf in range(100, 199)),
        (300, 300),
    ]
    edges += [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(70)]
    expected = [
        (node, root)
        for node, root in reference_connected_components(range(301), edges).items()
        if node != root
    ]
    assert_rows(
        connected_components(create_small_dataframe(spark, edges, "a long, b long")),
        expected,
    )


def test_groups_edge_case_rows_and_keeps_one_per_group(spark):
    long_text = generate_prose(20_000, 1)
    other_text = generate_prose(50, 2)
    rows = [
        (5, long_text, "a"),
        (3, long_text.upper() + " more", "b"),
        (None, long_text, "c"),
        (7, None, "d"),
        (6, " ", "e"),
    ]
    rows += [
        (9, other_text, "g"),
        (9, other_text, "f"),
        (9, generate_prose(50, 3), "h"),
        (None, "all alone", None),
    ]
    docs = create_small_dataframe(
        spark, rows, "doc_id long, text string, fingerprint string"
    )
    expected_groups = [
        (5, 3),
        (3, 3),
        (None, 3),
        (7, 6),
        (6, 6),
        (9, 9),
        (9, 9),
        (9, 9),
        (None, None),
    ]
    assert_rows(find_near_duplicate_groups(docs).drop("fingerprint"), expected_groups)
    assert_rows(drop_near_duplicates(docs), [rows[1], rows[4], *rows[6:]])


def test_empty_input_returns_no_rows(spark):
    assert (
        drop_near_duplicates(
            create_small_dataframe(spark, [], "doc_id long, text string")
        ).count()
        == 0
    )


def test_job_matches_all_pairs_comparison(spark, tiny_tables):
    rows = pq.read_table(f"{tiny_tables}/documents.parquet").to_pylist()
    fingerprints = {row["doc_id"]: reference_fingerprint(row["text"]) for row in rows}
    roots = reference_connected_components(
        fingerprints,
        [
            (a, b)
            for a, b in combinations(fingerprints, 2)
            if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
        ],
    )
    assert len(set(roots.values())) < len(roots)
    assert_rows(
        jobs.simhash_groups(spark, tiny_tables),
        [
            (doc_id, f"{fingerprints[doc_id]:016x}", roots[doc_id])
            for doc_id in fingerprints
        ],
    )


def test_splits_skewed_cells_without_losing_edges(spark):
    rng = random.Random(3)
    # All fingerprints share their three lowest bytes, as thousands do in a corpus of billions; some share four or five.
    originals = [
        rng.getrandbits(63) >> shared_bits << shared_bits
        for shared_bits in [24] * 1200 + [32] * 200 + [40] * 40
    ]
    near_duplicates = [
        value
        ^ sum(1 << 8 * byte + rng.randrange(7) for byte in rng.sample(range(3, 8), 3))
        for value in originals
    ]
    values = sorted({*originals, *near_duplicates})
    fingerprints = create_small_dataframe(
        spark, [(value,) for value in values], "fingerprint long"
    )
    assert assign_index_cells(fingerprints, block_rows=8).selectExpr(
        "sum(blocks)"
    ).first()[0] < 25 * len(values)

    expected_edges = {
        (a, b)
        for i, a in enumerate(values)
        for b in values[:i]
        if (a ^ b).bit_count() <= 3
    }
    edges = {
        (max(edge), min(edge))
        for edge in link_similar_fingerprints(fingerprints, block_rows=8).collect()
    }
    assert edges == expected_edges
