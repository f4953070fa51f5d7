"""Tests for SimHash, its index and connected components against brute-force references."""

import re
from itertools import combinations
from random import Random

import numpy as np
import pytest
import xxhash

from shelfrank.llm.components import find_connected_components
from shelfrank.llm.gray_index import GrayForest, find_hamming_edges, build_key_masks
from shelfrank.llm.simhash import SimHash
from shelfrank.storage import create_local_df
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows


def signed(code):
    return code - (code >> 63 << 64)


def hamming_distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles], np.uint64
    )
    return signed(
        sum(1 << b for b in range(64) if 2 * (hashes >> b & 1).sum() > len(hashes))
    )


def find_component_roots(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    members = {node: {node} for node in nodes}
    for a, b in edges:
        if members[a] is not members[b]:
            merged = members[a] | members[b]
            members.update(dict.fromkeys(merged, merged))
    return {node: min(group) for node, group in members.items()}


def close_pairs(codes, max_distance):
    return [
        (a, b)
        for a, b in combinations(codes, 2)
        if hamming_distance(a, b) <= max_distance
    ]


@pytest.fixture(scope="module")
def codes():
    """Generate random codes, walks with steps around the Hamming threshold, and a dense cluster."""
    rng = Random(0)

    def flip_bits(code, n_bits, bit_width=64):
        return code ^ sum(1 << bit for bit in rng.sample(range(bit_width), n_bits))

    generated = [rng.getrandbits(64) for _ in range(200)] + [0, 2**64 - 1]
    for _ in range(500):
        generated.append(flip_bits(rng.choice(generated[-20:]), rng.randint(3, 6)))
    generated += [
        flip_bits(generated[0], rng.randint(1, 7), bit_width=24) for _ in range(300)
    ]
    return sorted(set(map(signed, generated)))


@pytest.mark.parametrize("limit", [0, 4, 9])
def test_gray_forest_matches_brute_force_pairs_per_bucket(codes, limit):
    forest = GrayForest(np.array(codes).view(np.uint64), np.array([0, 1, 400]))
    actual = [
        (codes[a], codes[b])
        for pair in forest.close_pairs(limit)
        for a, b in zip(*pair)
    ]
    assert sorted(actual) == close_pairs(codes[1:400], limit) + close_pairs(
        codes[400:], limit
    )


@pytest.mark.parametrize("n_codes, n_masks", [(10**5, 5), (10**8, 15), (10**10, 35)])
def test_codes_within_four_bits_share_a_masked_key(n_codes, n_masks):
    masks = build_key_masks(n_codes, 4)
    rng = Random(0)
    assert len(masks) == n_masks
    for _ in range(2_000):
        diff_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(mask & diff_bits == 0 for mask in masks)


@pytest.mark.parametrize("n_codes, page_size", [(1, 8_192), (1, 16), (10**8, 100)])
def test_hamming_edges_match_brute_force_components_at_any_page_size(
    spark, codes, n_codes, page_size
):
    codes_df = create_local_df(spark, [(code,) for code in codes], "code bigint")
    edges = collect_sorted_rows(find_hamming_edges(codes_df, n_codes, 4, page_size))
    assert find_component_roots(codes, edges) == find_component_roots(
        codes, close_pairs(codes, 4)
    )


def test_edge_count_is_linear_in_dense_cluster_size(spark):
    hypercube_df = spark.range(2**12).toDF("code")
    assert find_hamming_edges(hypercube_df, 2**12, 4, 2**15).count() < 5 * 2**12


@pytest.mark.usefixtures("at_any_size")
def test_connected_components_of_path_and_star_graphs(spark):
    path = Random(0).sample(range(100), 100)
    edges = [*zip(path, path[1:]), *((500, leaf) for leaf in range(200, 260))]
    edges_df = create_local_df(
        spark, [(max(x), min(x)) for x in edges], "node bigint, parent bigint"
    )
    nodes = {node for edge in edges for node in edge}
    assert_same_rows(
        find_connected_components(edges_df),
        list(find_component_roots(nodes, edges).items()),
    )


@pytest.fixture(scope="module")
def rows():
    text = prose(9, 2_000)
    variants = [
        text,
        text.upper(),
        text + " more",
        "new " + text,
        text.replace(" ", "\t \n"),
    ]
    return [
        *enumerate([*variants, *(prose(n) for n in range(20, 40))], start=10),
        *make_edge_case_rows(),
    ]


@pytest.fixture(scope="module")
def expected(rows):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    distinct_codes = {code for _, code in fingerprints}
    roots = find_component_roots(distinct_codes, close_pairs(distinct_codes, 4))

    def get_min_doc_id(code):
        ids = (doc_id for doc_id, other in fingerprints if roots[other] == roots[code])
        return min((doc_id for doc_id in ids if doc_id is not None), default=None)

    return [(doc_id, code, get_min_doc_id(code)) for doc_id, code in fingerprints]


def test_components_match_reference_on_edge_cases(spark, rows, expected):
    assert_same_rows(
        SimHash().components(with_conflicting_columns(documents(spark, rows))), expected
    )
    assert {component for *_, component in expected[:5]} == {10}


@pytest.mark.usefixtures("at_any_size")
def test_deduplicate_keeps_one_row_per_component(spark, rows, expected):
    docs_df = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = SimHash().deduplicate(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    representatives = {
        (doc_id, code) for doc_id, code, component in expected if doc_id == component
    }
    assert_same_rows(
        deduplicated_df.select("doc_id"), [(doc_id,) for doc_id, _ in representatives]
    )


def test_handles_empty_input(spark):
    assert SimHash().components(documents(spark, [])).isEmpty()
