"""Tests for all operators and stages on empty input, null or duplicate IDs, and name collisions."""

from random import Random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from gatecast.llm import block_naming, line_dedup, near_dedup, pii, quality_rules
from gatecast.llm.decision_list import DecisionList
from gatecast.llm.queries import BYTE_VOCABULARY, WORD_VOCABULARY
from gatecast.llm.streaming_bpe import round_trip
from gatecast.llm.substring_dedup import remove_repeats
from gatecast.llm.token_counts import count_tokens
from gatecast.llm.vocabulary import resolve_tokenizer_path
from tests.llm.texts import random_words

ONE, OTHER, THIRD = (" ".join(random_words(Random(seed), 60)) for seed in range(3))
# The email address is synthetic.
ROWS = [
    (1, ONE),
    (1, ONE),
    (2, None),
    (2, f"{OTHER} lo@example.org"),
    (None, THIRD),
    (3, None),
]
INTERNAL_NAMES = (
    """name position width block bucket node root count prefix start removed runs row
    original mentions edits line line_no removed_lines size result chosen ids length kept rule
    n_words n_tokens replaced sequence_id a.b""".split()
)

ALL_ROW_IDS = [None, 1, 1, 2, 2, 3]
DISTINCT_IDS = [1, 2, 3]
OPERATORS = {
    "substrings": (remove_repeats, DISTINCT_IDS),
    "surrogates": (pii.pseudonymize, ALL_ROW_IDS),
    "lines": (
        lambda docs: line_dedup.remove_similar_lines(docs, counters=64, passes=1),
        DISTINCT_IDS,
    ),
    "copies": (block_naming.copy_groups, DISTINCT_IDS),
    "encoding": (
        lambda docs: round_trip(docs, resolve_tokenizer_path(BYTE_VOCABULARY)),
        ALL_ROW_IDS,
    ),
    "counting": (
        lambda docs: count_tokens(docs, resolve_tokenizer_path(WORD_VOCABULARY)),
        ALL_ROW_IDS,
    ),
    "quality": (
        lambda docs: quality_rules.apply_quality_rules(docs, DecisionList(())),
        ALL_ROW_IDS,
    ),
    "near_copies": (near_dedup.near_copy_classes, DISTINCT_IDS),
}
STAGE_IDS = {"quality_rules": [None, 1, 1, 2], "pii": ALL_ROW_IDS}


def make_docs_df(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(2)
    return docs.withColumns(dict.fromkeys(INTERNAL_NAMES, F.lit("mine")))


def sorted_doc_ids(rows) -> list[int | None]:
    return sorted((row.doc_id for row in rows), key=lambda doc_id: doc_id or 0)


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_handles_edge_case_tables(spark, name):
    operator, expected = OPERATORS[name]
    result = operator(make_docs_df(spark, ROWS))
    empty_result = operator(make_docs_df(spark, []))
    assert sorted_doc_ids(result.collect()) == expected and len(
        set(result.columns)
    ) == len(result.columns)
    assert empty_result.collect() == [] and empty_result.dtypes == result.dtypes


@pytest.mark.parametrize(
    "name", ["substrings", "surrogates", "copies", "quality", "near_copies"]
)
def test_operator_handles_all_null_or_blank_text(spark, name):
    operator, _ = OPERATORS[name]
    assert (
        sorted_doc_ids(
            operator(make_docs_df(spark, [(1, None), (2, ""), (3, " ")])).collect()
        )
        == DISTINCT_IDS
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_case_tables(spark, sample_folder, name, stage):
    docs = make_docs_df(spark, ROWS)
    result = stage(spark, docs, sample_folder)
    rows = result.collect()
    assert sorted_doc_ids(rows) == STAGE_IDS.get(name, DISTINCT_IDS)
    if name != "packing":
        assert result.dtypes == docs.dtypes
        assert {value for row in rows for value in row[2:]} == {"mine"}
    assert stage(spark, make_docs_df(spark, []), sample_folder).collect() == []
