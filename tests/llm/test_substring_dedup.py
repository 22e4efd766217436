"""Tests that suffix-tree substring deduplication matches brute-force n-gram counting."""

from collections import Counter
from hashlib import sha256
from random import Random

import numpy as np
import pytest

from gatecast.llm import queries
from gatecast.llm.substring_dedup import remove_repeats
from gatecast.llm.suffix_trees import find_nodes_at_depth
from tests.llm.brute_force import unrepeated_words
from tests.llm.texts import (
    index_by_doc_id,
    documents,
    apply_random_edits,
    random_words,
    split_words,
)


@pytest.mark.parametrize("alphabet, depth", [(1, 4), (2, 1), (2, 9), (3, 5), (50, 2)])
def test_suffixes_share_node_iff_prefixes_match_to_depth(alphabet, depth):
    symbols = np.random.default_rng(depth).integers(alphabet, size=600)
    starts = np.arange(len(symbols) - depth + 1)
    nodes = find_nodes_at_depth(symbols, starts, symbols[starts], depth)
    paths = [tuple(symbols[start : start + depth]) for start in starts]
    repeated = {path for path, count in Counter(paths).items() if count > 1}
    assert list(nodes >= 0) == [path in repeated for path in paths]
    node_paths = {
        (node, path) for node, path in zip(nodes, paths, strict=True) if node >= 0
    }
    assert len(node_paths) == len(repeated) == len({node for node, _ in node_paths})


def test_removes_repeated_substrings(spark):
    texts = ["a b c d e f", "x  b c d\ty a b", "c d q q q q", "e f", None]
    result = remove_repeats(documents(spark, texts), min_words=3)
    assert index_by_doc_id(result, "text", "n_words", "n_removed", "removed") == {
        0: ("a e f", 6, 3, [(1, 4)]),
        1: ("x y a b", 7, 3, [(1, 4)]),
        2: ("c d", 6, 4, [(2, 6)]),
        3: ("e f", 2, 0, []),
        4: ("", 0, 0, []),
    }


@pytest.mark.parametrize("min_words, group_suffixes", [(12, 1), (35, 20)])
def test_extending_prefixes_of_oversized_groups_preserves_results(
    spark, min_words, group_suffixes
):
    rng = Random(3)
    passage = random_words(rng, 90)
    texts = [
        " ".join(random_words(rng, 9) + apply_random_edits(rng, passage, n % 4))
        for n in range(60)
    ]
    texts += [" ".join(rng.choices("ab", k=400)), "z " * 600]
    result = remove_repeats(documents(spark, texts), min_words, group_suffixes)
    expected = unrepeated_words(dict(enumerate(texts)), min_words)
    assert index_by_doc_id(result, "text") == {
        doc_id: (" ".join(words),) for doc_id, words in expected.items()
    }


def test_query_returns_counts_and_digest_of_retained_words(
    spark, corpus, corpus_folder
):
    expected = {}
    for doc_id, retained_words in unrepeated_words(corpus, 35).items():
        n_words = len(split_words(corpus[doc_id]))
        expected[doc_id] = (
            n_words,
            n_words - len(retained_words),
            sha256(" ".join(retained_words).encode()).hexdigest(),
        )
    result = queries.substring_dedup(spark, corpus_folder)
    assert index_by_doc_id(result, "n_words", "n_removed", "kept_sha256") == expected
