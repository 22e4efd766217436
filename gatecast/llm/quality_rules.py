"""Document quality filtering with two fixed rules and a decision list learned from labels."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatecast.llm.decision_list import DecisionList
from gatecast.llm.tasks import Columns, add_columns
from gatecast.llm.words import Words, distinct_counts, pair_ids

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REPEAT_WINDOW = 3
SYMBOLS = "[#*$%&|<>]"
SHORT_WORD = 3

COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_distinct_words",
    "n_short_words",
    "n_upper_words",
    "n_plain_words",
)

# Features available to rules, as (numerator, denominator). A None denominator means a raw count.
RATIOS = {
    "symbols_per_char": ("n_symbols", "word_chars"),
    "upper_word_share": ("n_upper_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "plain_word_share": ("n_plain_words", "n_words"),
    "short_word_share": ("n_short_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "chars_per_word": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "words": ("n_words", None),
}


def with_counts(docs: DataFrame) -> DataFrame:
    """Add the `COUNTS` columns for each row's text. All are 0 for a null or empty text.

    `word_chars` counts the code points in words. A line is counted only if it contains a word, and
    is a duplicate if it equals an earlier line. Repeat words belong to a trigram that occurs at
    least twice in the text. Plain words are alphabetic, and upper words are all uppercase.
    """
    return add_columns(
        docs, ["text"], _compute_counts, ", ".join(f"{name} bigint" for name in COUNTS)
    )


def learn_rules(
    docs: DataFrame, labels: DataFrame, max_examples: int = 50_000
) -> DecisionList:
    """Fit a decision list that predicts `quality` 0 among documents that pass the fixed rules.

    Training uses at most `max_examples` labelled documents, sampled by a hash of `doc_id`, which
    bounds the data that is broadcast and collected. Null labels are ignored. If a document has
    several labels, the lowest is used.
    """
    sample_order = F.xxhash64("doc_id")
    sampled_labels = (
        labels.where("doc_id IS NOT NULL AND quality IS NOT NULL")
        .groupBy("doc_id")
        .agg((F.min("quality") == 0).alias("rejected"))
        .orderBy(sample_order)
        .limit(max_examples)
    )
    examples = (
        with_counts(
            docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
        )
        .where(~_fails_fixed_rules())
        .select(
            "doc_id",
            "rejected",
            *(ratio.alias(name) for name, ratio in _ratio_columns().items()),
        )
        .orderBy(sample_order, *RATIOS)
        .limit(max_examples)
        .toArrow()
        .to_pandas()
    )
    return DecisionList.fit(examples[list(RATIOS)], examples["rejected"].to_numpy(bool))


def apply_quality_rules(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Add the `COUNTS` columns, `base_failed`, the first matching learned `rule`, and `kept`.

    Each row is evaluated independently, without a shuffle. `base_failed` means too few words or
    too much repetition, so a null or empty text is never kept.
    """
    rule_columns = {
        "base_failed": _fails_fixed_rules(),
        "rule": rules.first_match(_ratio_columns()),
    }
    passes_rules = ~F.col("base_failed") & F.col("rule").isNull()
    return with_counts(docs).withColumns(rule_columns).withColumn("kept", passes_rules)


def filter_by_quality(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Return the rows that `apply_quality_rules` marks as kept, unchanged."""
    wrapped_docs = docs.select("text", F.struct("*").alias("original"))
    return apply_quality_rules(wrapped_docs, rules).where("kept").select("original.*")


def _fails_fixed_rules() -> Column:
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    return (F.col("n_words") < MIN_WORDS) | is_repetitive


def _ratio_columns() -> dict[str, Column]:
    return {
        name: F.col(numerator)
        / (F.greatest(denominator, F.lit(1)) if denominator else 1)
        for name, (numerator, denominator) in RATIOS.items()
    }


def _compute_counts(texts: pa.Array) -> Columns:
    words = Words(texts)
    lengths = pc.utf8_length(words.distinct)
    distinct_word_stats = {
        "word_chars": lengths,
        "n_symbols": pc.count_substring_regex(words.distinct, SYMBOLS),
        "n_short_words": pc.less_equal(lengths, SHORT_WORD),
        "n_upper_words": pc.utf8_is_upper(words.distinct),
        "n_plain_words": pc.utf8_is_alpha(words.distinct),
    }
    return {
        "n_words": words.counts,
        "n_distinct_words": distinct_counts(words.owner, words.ids, len(texts)),
        "n_repeat_words": words.totals(_in_repeated_window(words)),
        **_line_counts(texts),
        **{
            name: words.totals(values.to_numpy(zero_copy_only=False)[words.ids])
            for name, values in distinct_word_stats.items()
        },
    }


def _in_repeated_window(words: Words) -> np.ndarray:
    starts = np.flatnonzero(words.remaining >= REPEAT_WINDOW)
    window_ids = pair_ids(words.gram_ids(starts, REPEAT_WINDOW), words.owner[starts])
    repeated_starts = starts[pd.Series(window_ids).duplicated(keep=False).to_numpy()]
    is_covered = np.zeros(len(words), bool)
    for offset in range(REPEAT_WINDOW):
        is_covered[repeated_starts + offset] = True
    return is_covered


def _line_counts(texts: pa.Array) -> Columns:
    lines = pc.split_pattern(texts.fill_null(""), "\n")
    has_words = pc.match_substring_regex(lines.flatten(), r"[^\x20\x09-\x0D]")
    doc_idx = pc.list_parent_indices(lines).filter(has_words).to_numpy()
    line_ids = lines.flatten().filter(has_words).dictionary_encode().indices.to_numpy()
    n_lines = np.bincount(doc_idx, minlength=len(texts))
    return {
        "n_lines": n_lines,
        "n_dup_lines": n_lines - distinct_counts(doc_idx, line_ids, len(texts)),
    }
