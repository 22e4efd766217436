"""Tests that line deduplication with a filtered join matches an all-pairs comparison."""

import re
from collections import Counter
from math import log2
from random import Random

import pytest

from gatecast.llm import line_dedup, queries
from gatecast.llm.line_dedup import find_duplicate_lines, remove_similar_lines
from tests.llm import brute_force
from tests.llm.texts import index_by_doc_id, documents, apply_random_edits, random_words


@pytest.fixture
def n_pairs(monkeypatch) -> list[int]:
    """Record the number of candidate pairs passed to each verification call."""
    verify, counts = line_dedup._verified, []

    def verify_spy(pairs, *args):
        counts.append(pairs.count())
        return verify(pairs, *args)

    monkeypatch.setattr(line_dedup, "_verified", verify_spy)
    return counts


def test_removes_near_duplicate_lines(spark):
    texts = [
        "a b c d\n\nx y\n \nd  c\tb a a",
        "a b c d e\nb c d e f g\n\nx y z",
        "x y",
        "",
        None,
    ]
    result = remove_similar_lines(documents(spark, texts), counters=64, passes=1)
    assert index_by_doc_id(result, "text", "n_lines", "n_removed", "removed_lines") == {
        0: ("a b c d\n\nx y\n ", 5, 1, [4]),
        1: ("b c d e f g\n\nx y z", 4, 1, [0]),
        2: ("", 1, 1, [0]),
        3: ("", 1, 0, []),
        4: (None, 0, 0, []),
    }


def test_deduplicates_non_blank_lines_regardless_of_first_character(spark):
    text = "\n".join(["\ta b", "\x01", "é", "!", " \r\x0b\x0c"])
    result = remove_similar_lines(documents(spark, [text, text]), counters=64, passes=1)
    assert index_by_doc_id(result, "removed_lines") == {0: ([],), 1: ([0, 1, 2, 3],)}


@pytest.mark.parametrize(
    "percent, counters, passes", [(80, 4096, 2), (50, 1, 1), (100, 7, 1)]
)
def test_candidate_filters_have_no_false_negatives(spark, percent, counters, passes):
    rng, lines = Random(percent), []
    for size in [1, 2, 3, 4, 5, 9, 10, 20, 55, 60, 70, 150, 400] * 4:
        original = random_words(rng, size)
        lines += [
            apply_random_edits(rng, original, rng.randint(0, 1 + size // 3))
            for _ in range(8)
        ]
    rng.shuffle(lines)
    texts = dict(enumerate("\n".join(map(" ".join, lines[i::40])) for i in range(40)))
    rows = find_duplicate_lines(
        documents(spark, texts.values()), percent, counters, passes
    ).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        brute_force.find_near_duplicate_lines(texts, percent)
    )
    word_sets = brute_force.get_line_word_sets(texts)
    for row in rows:
        assert row[2:] < row[:2] and brute_force.is_jaccard_similar(
            word_sets[row[:2]], word_sets[row[2:]], percent
        )


@pytest.mark.parametrize("percent", [80, 35])
def test_matches_lines_at_length_filter_boundary(spark, percent):
    texts = []
    for size in range(1, 130):
        words = [f"{size}.{i}" for i in range(100 * size // percent)]
        texts.append("\n".join(map(" ".join, [words[:size], words][:: (-1) ** size])))
    result = find_duplicate_lines(
        documents(spark, texts), percent, counters=4096, passes=1
    )
    assert sorted(map(tuple, result.collect())) == [
        (i, 1, i, 0) for i in range(len(texts))
    ]


def test_large_near_duplicate_clusters_avoid_pair_explosion(spark, n_pairs):
    rng = Random(1)
    footer = " ".join(random_words(rng, 40))
    notice = [f"word{i}" for i in range(50)]
    # Each edited notice matches the original, but few of them match each other.
    notices = (
        " ".join(apply_random_edits(rng, notice, 5 * bool(i))) for i in range(3000)
    )
    docs = documents(
        spark, (f"{footer} page{n}\n{text}" for n, text in enumerate(notices))
    )
    assert find_duplicate_lines(docs, counters=2**16, passes=1).count() == 2 * 2999
    assert sum(n_pairs) < 5 * 3000


def test_verification_skips_identical_lines_and_checks_reordered_lines_once(
    spark, n_pairs
):
    rng = Random(2)
    words = [f"word{i}" for i in range(30)]
    texts = (
        f"all rights reserved\n{' '.join(rng.sample(words, 30))}" for _ in range(1000)
    )
    rows = find_duplicate_lines(
        documents(spark, texts), counters=4096, passes=1
    ).collect()
    expected = [
        (doc_id, line_no, 0, line_no) for doc_id in range(1, 1000) for line_no in (0, 1)
    ]
    assert sorted(map(tuple, rows)) == expected
    assert sum(n_pairs) == 999


def test_frequency_lookup_uses_subquery_without_per_row_copy(spark, capsys):
    lines = documents(spark, ["a b"]).selectExpr(
        "doc_id", "0 AS line_no", "text AS line"
    )
    line_dedup._build_line_signatures(lines, 80, 64).explain()
    assert re.search(r"lambdafunction\(coalesce\(\(Subquery", capsys.readouterr().out)


def test_verification_evaluates_only_candidate_documents(spark):
    text_expr = "if(id < 2, 'a  b ', raise_error('made-up failure')) AS text"
    docs = spark.range(50).selectExpr("id AS doc_id", text_expr)
    schema = "doc_id bigint, line_no int, match_doc_id bigint, match_line_no int"
    pairs = spark.createDataFrame([(1, 0, 0, 0)], schema)
    assert line_dedup._verified(pairs, docs, 80).collect() == [(1, 0, 0, 0, True)]


@pytest.mark.parametrize("counters", [64, 37])
def test_counts_words_by_hash_bucket(spark, counters):
    words = [f"word{i}" for i in range(40) for _ in range(i)]
    lines = spark.createDataFrame(
        [(f" {word}  {word}",) for word in words], "line string"
    )
    hashes = lines.selectExpr("xxhash64(substring_index(line, ' ', -1))").collect()
    counts = Counter(word_hash % counters for (word_hash,) in hashes)
    (classes,) = (
        spark.range(1).select(line_dedup._frequency_classes(lines, counters)).first()
    )
    expected = [int(1.5 * log2(2 * counts[bucket] + 1)) for bucket in range(counters)]
    assert [value >> line_dedup._HASH_BITS for value in classes[:counters]] == expected


def test_counter_overflow_falls_back_to_row_total(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "_COUNT_BITS", 8)
    lines = spark.createDataFrame([("the " * 256 + "end",)], "line string")
    (classes,) = spark.range(1).select(line_dedup._frequency_classes(lines, 16)).first()
    assert [value >> line_dedup._HASH_BITS for value in classes] == [
        int(1.5 * log2(258))
    ] * 16


def test_dissimilar_lines_are_pruned_before_grouping_into_versions(spark, monkeypatch):
    find_candidates = line_dedup._look_alikes
    first_occurrences = set()

    def find_candidates_spy(versions, percent):
        first_occurrences.update(map(tuple, versions.select("first.*").collect()))
        return find_candidates(versions, percent)

    monkeypatch.setattr(line_dedup, "_look_alikes", find_candidates_spy)
    docs = documents(
        spark, (f"a{n} b{n} c{n}\nall rights reserved" for n in range(200))
    )
    assert find_duplicate_lines(docs, counters=4096, passes=1).count() == 199
    assert first_occurrences == {(0, 1)}


def test_verification_computes_intersection_once_per_pair(spark, capsys):
    schema = "doc_id bigint, line_no int, match_doc_id bigint, match_line_no int"
    pairs = spark.createDataFrame([(1, 0, 0, 0)], schema)
    line_dedup._verified(pairs, documents(spark, ["a b", "b a"]), 80).explain()
    assert capsys.readouterr().out.count("array_intersect") == 1


def test_signatures_are_cached_during_use_then_unpersisted(spark, monkeypatch):
    find_duplicates, calls = line_dedup._copies, []

    def find_duplicates_spy(signatures, versions):
        calls.append((signatures, signatures.storageLevel.useDisk))
        return find_duplicates(signatures, versions)

    monkeypatch.setattr(line_dedup, "_copies", find_duplicates_spy)
    result = find_duplicate_lines(
        documents(spark, ["a b c d", "a b c d e"]), counters=64, passes=1
    )
    ((signatures, was_cached),) = calls
    assert was_cached and not signatures.storageLevel.useDisk
    assert result.collect() == [(1, 0, 0, 0)]


def test_query_matches_brute_force(spark, corpus, corpus_folder):
    duplicates = brute_force.find_near_duplicate_lines(corpus, 80)

    def drop_duplicate_lines(doc_id, text):
        lines = enumerate(text.split("\n"))
        return "\n".join(
            line for line_no, line in lines if (doc_id, line_no) not in duplicates
        )

    assert index_by_doc_id(queries.line_dedup(spark, corpus_folder), "text") == {
        doc_id: (text and drop_duplicate_lines(doc_id, text),)
        for doc_id, text in corpus.items()
    }
