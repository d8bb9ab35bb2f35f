"""Test SimHash fingerprints and near-duplicate groups against a brute-force reference."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from casario.llm.gray_index import GrayIndex, find_hamming_edges
from casario.llm.queries import simhash_groups
from casario.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_documents_df,
    random_text,
    read_sample_rows,
    split_words,
)


def reference_fingerprint(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        words[i : i + 3] for i in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = np.array(
        [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def brute_force_edges(codes, max_distance):
    values = np.array(codes, np.uint64)
    pairs = np.argwhere(np.bitwise_count(values[:, None] ^ values) <= max_distance)
    return values[pairs].tolist()


def connected_components(codes, edges):
    """Map each code to the set of codes in its connected component."""
    components = {code: {code} for code in codes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return components


def expected_groups(rows):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    codes = sorted({code for _, code in fingerprints})
    components = connected_components(codes, brute_force_edges(codes, 3))
    rows_with_id = [
        (doc_id, code) for doc_id, code in fingerprints if doc_id is not None
    ]
    return [
        (
            doc_id,
            code,
            min(
                (key for key, other in rows_with_id if other in components[code]),
                default=None,
            ),
        )
        for doc_id, code in fingerprints
    ]


def make_chained_and_clustered_codes():
    rng = random.Random(5)

    def flip_random_bits(code, num_bits, positions=range(64)):
        return code ^ sum(1 << bit for bit in rng.sample(positions, num_bits))

    codes = {0, 7, 2**63, 2**64 - 1}
    for _ in range(150):
        code = rng.getrandbits(64)
        for _ in range(8):
            codes.add(code := flip_random_bits(code, rng.randint(1, 6)))
    center = rng.getrandbits(64)
    codes |= {
        flip_random_bits(center, rng.randint(0, 7), range(0, 64, 3)) for _ in range(700)
    }
    return sorted(codes)


@pytest.mark.parametrize("max_distance", [0, 3, 4])
def test_connected_components_match_brute_force_across_shards(spark, max_distance):
    codes = make_chained_and_clustered_codes()
    codes_df = spark.createDataFrame(
        pa.table({"code": np.array(codes, np.uint64).view(np.int64)})
    )
    edges = [
        (a % 2**64, b % 2**64)
        for a, b in find_hamming_edges(codes_df, max_distance, 150).collect()
    ]
    assert connected_components(codes, edges) == connected_components(
        codes, brute_force_edges(codes, max_distance)
    )


@pytest.mark.parametrize("size", [1, 2, 4, 5, 1500])
def test_search_returns_exactly_the_codes_within_both_hamming_bounds(size):
    codes = np.array(make_chained_and_clustered_codes()[:size], np.uint64)
    actual = [
        pair
        for batch in GrayIndex(codes, codes).search(codes, 3)
        for pair in zip(*batch)
    ]
    differing_bits = codes[:, None] ^ codes
    is_match = (np.bitwise_count(differing_bits) <= 3) & (
        np.bitwise_count(differing_bits >> 32) <= 1
    )
    assert to_multiset(actual) == to_multiset(np.argwhere(is_match))


def test_groups_match_reference_on_edge_cases(odd_documents):
    actual = [
        (doc_id, code % 2**64, group_id)
        for doc_id, code, group_id in find_near_duplicate_groups(
            odd_documents
        ).collect()
    ]
    assert to_multiset(actual) == to_multiset(expected_groups(EDGE_CASE_ROWS))


def test_deduplication_keeps_one_row_per_group(spark):
    long_text = random_text(9, 5_000)
    unique_rows = [
        (1, None),
        (3, long_text),
        (6, random_text(1, 70)),
        (6, random_text(2, 70)),
        (None, random_text(3, 70)),
    ]
    near_duplicates = [
        (2, " "),
        (4, long_text.upper()),
        (5, f"{long_text} more"),
        (None, long_text),
    ]
    deduplicated_df = drop_near_duplicates(
        make_documents_df(spark, [*near_duplicates, *unique_rows, *unique_rows])
    )
    expected_df = make_documents_df(spark, unique_rows)
    assert (deduplicated_df.columns, to_multiset(deduplicated_df.collect())) == (
        expected_df.columns,
        to_multiset(expected_df.collect()),
    )


def test_empty_input_returns_no_rows(no_documents):
    assert find_near_duplicate_groups(no_documents).collect() == []


def test_groups_match_reference_on_sample_archive(
    spark, sample_archive, low_hot_key_limit
):
    rows = expected_groups(read_sample_rows(sample_archive))
    expected = [(doc_id, f"{code:016x}", group_id) for doc_id, code, group_id in rows]
    assert to_multiset(simhash_groups(spark, sample_archive).collect()) == to_multiset(
        expected
    )
