"""Tests for SimHash fingerprints and their connected components, against an all-pairs reference."""

import random
from itertools import combinations

import pytest

from deedmill.llm import queries, simhash
from deedmill.session import session_options
from tests.compare import LARGE_DATA_CONF, assert_same_rows
from tests.llm import brute_force
from tests.llm.corpora import create_documents_df, make_prose


def _create_fingerprints_df(spark, fingerprints: list[int]):
    signed_rows = [
        (doc_id, bits - (bits >> 63 << 64)) for doc_id, bits in enumerate(fingerprints)
    ]
    return spark.createDataFrame(signed_rows, "doc_id bigint, fingerprint bigint")


def _flip_random_bits(
    rng: random.Random, fingerprint: int, n_flips: int, among: int = 64
) -> int:
    return fingerprint ^ sum(1 << bit for bit in rng.sample(range(among), n_flips))


def test_components_match_brute_force(spark, corpus, corpus_texts):
    components_df = queries.simhash_near_dedup(spark, corpus)
    assert_same_rows(components_df, brute_force.find_near_duplicates(corpus_texts))


def test_clustering_handles_long_chains_and_skewed_buckets(spark):
    rng = random.Random(1)
    chain = [0]
    for _ in range(120):
        chain.append(_flip_random_bits(rng, chain[-1], rng.choice([4] * 9 + [5])))
    dense_cluster = [
        _flip_random_bits(rng, 2**64 - 1, rng.randrange(9), among=30)
        for _ in range(150)
    ]
    fingerprints = [
        *chain,
        *dense_cluster,
        *chain[:9],
        *[rng.getrandbits(64) for _ in range(50)],
    ]
    rng.shuffle(fingerprints)
    with session_options(spark, LARGE_DATA_CONF):
        components_df = simhash.cluster_fingerprints(
            _create_fingerprints_df(spark, fingerprints), tile_rows=8
        )
        expected = brute_force.find_connected_components(dict(enumerate(fingerprints)))
        assert_same_rows(
            components_df.select("doc_id", "component_id"), expected.items()
        )


def test_skewed_bucket_is_split_into_bounded_tables(spark):
    tables_df = simhash._assign_pivot_tables(
        _create_fingerprints_df(spark, list(range(2_000))), [1 << 40], tile_rows=100
    )
    assert (
        max(row["count"] for row in tables_df.groupBy("table").count().collect()) < 300
    )


@pytest.mark.parametrize("n_fingerprints", [0, 10**8, 10**11])
def test_some_band_matches_at_hamming_distance_four_for_any_corpus_size(n_fingerprints):
    masks = simhash._choose_band_masks(n_fingerprints, max_distance=4, tile_rows=512)
    assert all(
        n_fingerprints / 2 ** (mask % 2**64).bit_count() <= 1024 for mask in masks
    )
    for flipped_bits in combinations([*range(9), *range(57, 64)], 4):
        assert any(not mask & sum(1 << bit for bit in flipped_bits) for mask in masks)


def test_keeps_one_row_per_component_and_preserves_columns(spark):
    unique_rows = [
        (1, make_prose(1, 900)),
        (5, make_prose(2)),
        (6, None),
        (None, make_prose(3)),
    ]
    duplicate_rows = [(2, make_prose(1, 900) + " more"), (5, make_prose(2)), (7, " ")]
    deduped_df = simhash.drop_near_duplicates(
        create_documents_df(spark, unique_rows + duplicate_rows)
    )
    assert_same_rows(deduped_df, create_documents_df(spark, unique_rows))
