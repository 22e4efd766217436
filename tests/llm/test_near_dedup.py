"""Tests for HyperMinHash accuracy and for near-duplicate clustering against brute force."""

from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from gatecast.llm import hyperminhash, near_dedup, queries
from gatecast.llm.near_dedup import SimilarityConfig, near_copy_classes
from tests.llm import brute_force
from tests.llm.texts import index_by_doc_id, documents, apply_random_edits, random_words


def make_sketch_pairs(
    n_pairs: int, size: int, overlap: int, n_buckets: int = 448
) -> list[np.ndarray]:
    hashes = np.random.default_rng(size).integers(
        2**64, size=(n_pairs, 2 * size), dtype=np.uint64
    )
    set_ids = np.repeat(np.arange(n_pairs), size)
    sides = hashes[:, :size], hashes[:, size - overlap : 2 * size - overlap]
    return [
        hyperminhash.compute_sketches(set_ids, side.ravel(), n_pairs, n_buckets)
        for side in sides
    ]


@pytest.mark.parametrize("size, common", [(9, 8), (180, 160), (4500, 4000)])
def test_estimates_and_band_collisions_track_jaccard_across_set_sizes(size, common):
    left, right = make_sketch_pairs(300, size, common)
    estimates, _ = hyperminhash.estimate_jaccard(
        left, right, np.full(300, size), np.full(300, size)
    )
    assert estimates.mean() == pytest.approx(0.8, abs=0.01)
    matches = hyperminhash.band_keys(left, 64) == hyperminhash.band_keys(right, 64)
    assert (
        matches.mean() == pytest.approx(0.8**7, abs=0.02) and matches.any(axis=1).all()
    )


def test_expected_collisions_match_observed_for_disjoint_sets():
    left, right = make_sketch_pairs(3000, 2000, 0)
    expected = hyperminhash.expected_collisions(
        np.full(3000, 2000), np.full(3000, 2000), 448
    )
    assert np.count_nonzero((left == right) & (left > 0)) == pytest.approx(
        expected.sum(), rel=0.2
    )


def test_threshold_is_inclusive_and_clustering_is_transitive(spark):
    texts = ["a b c d", "a b c d E", "a b c d e f", "a b c x", "É", "é", "", None]
    result = near_copy_classes(
        documents(spark, texts), SimilarityConfig(shingle_words=1)
    )
    clusters = index_by_doc_id(result, "n_shingles", "component_id")
    assert [clusters[doc_id] for doc_id in range(8)] == [
        *[(4, 0), (5, 0), (6, 0), (4, 3)],
        *[(1, 4), (1, 5), (0, 6), (0, 7)],
    ]


def test_finds_near_duplicates_when_bucket_representatives_are_dissimilar(spark):
    # Each word is also a single-word document whose lower ID makes it its buckets' representative.
    words = [f"w{i}" for i in range(30)]
    texts = [*words, *(" ".join(words[i : i + 9]) for i in (0, 1, 2, 5, 6, 12, 20, 21))]
    config = SimilarityConfig(shingle_words=1, band_registers=1, tile_places=2)
    result = near_copy_classes(documents(spark, texts), config)
    expected = brute_force.find_near_duplicate_clusters(dict(enumerate(texts)), 1)
    assert index_by_doc_id(result, "n_shingles", "component_id") == expected
    assert [expected[doc_id][1] for doc_id in range(30, 38)] == [
        30,
        30,
        30,
        33,
        33,
        35,
        36,
        36,
    ]


def test_loosely_connected_clusters_match_brute_force(spark):
    rng = Random(5)
    original = random_words(rng, 120)
    texts = [
        " ".join(apply_random_edits(rng, original, rng.randint(0, 12)))
        for _ in range(250)
    ]
    result = near_copy_classes(
        documents(spark, texts), SimilarityConfig(tile_places=16)
    )
    expected = brute_force.find_near_duplicate_clusters(dict(enumerate(texts)), 5)
    assert index_by_doc_id(result, "n_shingles", "component_id") == expected


def test_tiling_scales_linearly_for_large_cluster_with_one_outlier(spark):
    members = spark.range(5000).selectExpr(
        "7 bucket", "id doc_id", "least(id, 1) root", "1 places"
    )
    tile_sizes = (
        near_dedup._assign_tiles(members, members.select("doc_id"), 100)
        .groupBy("tile")
        .count()
    )
    total, largest = tile_sizes.agg(F.sum("count"), F.max("count")).first()
    assert total == 5050 and largest < 150


def test_query_matches_brute_force(spark, corpus, corpus_folder):
    expected = brute_force.find_near_duplicate_clusters(corpus, 2)
    actual = index_by_doc_id(
        queries.near_dedup(spark, corpus_folder), "n_shingles", "component_id", "kept"
    )
    assert actual == {
        doc_id: (*row, row[1] == doc_id) for doc_id, row in expected.items()
    }
