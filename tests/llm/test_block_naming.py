"""Test that comparing block-based content IDs is equivalent to comparing the texts directly."""

from hashlib import sha256
from itertools import product

from gatecast.llm import queries
from gatecast.llm.block_naming import copy_groups, compute_content_ids
from tests.llm import brute_force
from tests.llm.texts import index_by_doc_id, documents, split_words


def test_content_ids_are_collision_free_and_independent_of_partitioning(spark):
    texts = [
        "".join(chars)
        for length in range(7)
        for chars in product("a\0é", repeat=length)
    ]
    docs_df = documents(spark, [*texts, *(" ".join(text) for text in texts)])
    content_ids = index_by_doc_id(
        compute_content_ids(docs_df, block_bytes=3), "level", "name"
    )
    assert len(set(content_ids.values())) == len(texts)
    assert all(content_ids[i] == content_ids[i + len(texts)] for i in range(len(texts)))
    assert (
        index_by_doc_id(
            compute_content_ids(docs_df.repartition(7), block_bytes=3), "level", "name"
        )
        == content_ids
    )


def test_keeps_longest_duplicate_and_breaks_ties_by_lowest_id(spark):
    texts = ["ab", "a b", "a\tb", "a b", None, "", " ", "AB"]
    assert index_by_doc_id(
        copy_groups(documents(spark, texts)), "keep_id", "group_size", "kept"
    ) == {
        0: (1, 3, False),
        1: (1, 3, True),
        2: (1, 3, False),
        3: (3, 1, True),
        4: (6, 3, False),
        5: (6, 3, False),
        6: (6, 3, True),
        7: (7, 1, True),
    }


def test_exact_dedup_matches_brute_force(spark, corpus, corpus_folder):
    expected = {
        doc_id: (
            *group,
            sha256("".join(split_words(corpus[doc_id])).encode()).hexdigest(),
        )
        for doc_id, group in brute_force.copy_groups(corpus).items()
    }
    actual_df = queries.exact_dedup(spark, corpus_folder)
    assert (
        index_by_doc_id(actual_df, "keep_id", "group_size", "text_sha256") == expected
    )
