"""Test that corpus queries expressible in SQL return the same rows as their reference SQL."""

import pytest

from gatecast.llm import queries
from tests.compare import assert_same_rows, run_reference_query

QUERIES_BY_REFERENCE = {
    "unrepeated_words": queries.substring_dedup,
    "copy_groups": queries.exact_dedup,
}


@pytest.mark.parametrize("name", QUERIES_BY_REFERENCE)
def test_query_matches_reference_sql(spark, larger_folder, name):
    assert_same_rows(
        QUERIES_BY_REFERENCE[name](spark, larger_folder),
        run_reference_query(larger_folder, name),
    )
