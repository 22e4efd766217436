"""Tests for quality metrics against a Python reference and for learned rules on held-out data."""

from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from gatecast.llm import quality_rules, queries
from gatecast.llm.corpus import read_table
from gatecast.llm.decision_list import DecisionList, Threshold
from tests.llm.brute_force import ngrams
from tests.llm.texts import index_by_doc_id, split_words


def reference_counts(text: str) -> tuple:
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    trigram_counts = Counter(ngrams(words, 3))
    starts = (
        i for i, trigram in enumerate(ngrams(words, 3)) if trigram_counts[trigram] > 1
    )
    n_repeats = len({start + offset for start in starts for offset in range(3)})
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    failed = len(words) < 50 or 2 * n_repeats > len(words)
    n_dup_lines = len(lines) - len(set(lines))
    return len(words), len("".join(words)), n_symbols, n_dup_lines, n_repeats, failed


def test_counts_and_base_rules_match_reference(spark, corpus, corpus_folder):
    verdicts = queries.quality_verdicts(spark, corpus_folder)
    actual = index_by_doc_id(verdicts, *verdicts.columns[1:])
    assert {doc_id: row[:6] for doc_id, row in actual.items()} == {
        doc_id: reference_counts(text or "") for doc_id, text in corpus.items()
    }
    assert all(
        kept == (not failed and rule is None)
        for *_, failed, kept, rule in actual.values()
    )


def test_sequential_covering_recovers_two_rules_from_noisy_labels(spark):
    rng = np.random.default_rng(1)
    features = pd.DataFrame(rng.random((9000, 4)), columns=list("abcd"))
    true_labels = features.eval("a > 0.7 and b <= 0.4 or c > 0.9").to_numpy()
    noisy_labels = true_labels ^ (rng.random(9000) < 0.05)
    model = DecisionList.fit(features[:6000], noisy_labels[:6000])
    assert [
        {condition.statistic for condition in rule} for rule in model.rules[:2]
    ] in (
        [{"a", "b"}, {"c"}],
        [{"c"}, {"a", "b"}],
    )
    match = model.first_match({name: F.col(name) for name in "abcd"})
    predictions = (
        spark.createDataFrame(features[6000:]).select(match.isNotNull()).collect()
    )
    assert np.mean(np.ravel(predictions) == true_labels[6000:]) > 0.99


def test_reports_first_matching_rule(spark):
    rules = (Threshold("a", True, 2.0), Threshold("a", False, 3.0)), (
        Threshold("a", True, 1.0),
    )
    result = spark.range(1, 5).select(
        DecisionList(rules).first_match({"a": F.col("id")})
    )
    assert [row[0] for row in result.collect()] == [
        None,
        "a > 1",
        "a > 2 AND a <= 3",
        "a > 1",
    ]


def test_learns_no_rules_from_constant_or_empty_features():
    constant = pd.DataFrame({"a": np.ones(60)})
    for features, labels in [
        (constant, np.arange(60) < 40),
        (constant[:0], np.zeros(0, bool)),
    ]:
        assert DecisionList.fit(features, labels).rules == ()


def test_learned_rules_generalize_to_held_out_documents(spark, larger_folder):
    docs, labels = (
        read_table(spark, larger_folder, name) for name in ("documents", "labels")
    )
    rules = quality_rules.learn_rules(docs, labels.where("doc_id % 2 = 0"))
    held_out = quality_rules.apply_quality_rules(
        docs.join(labels.where("doc_id % 2 = 1"), "doc_id"), rules
    )
    confusion_matrix = Counter(
        (row.quality, row.kept) for row in held_out.collect() if not row.base_failed
    )
    assert confusion_matrix[1, False] <= 0.02 * confusion_matrix[1, True]
    assert confusion_matrix[0, False] > 3 * confusion_matrix[0, True]
