"""Tests for bin completion against exhaustive search and packing against reference token IDs."""

import zlib
from collections import defaultdict
from itertools import accumulate, chain
from random import Random

import numpy as np
import pytest

from gatecast.llm import bin_completion, packing, queries
from gatecast.llm.vocabulary import resolve_tokenizer_path
from tests.llm.texts import documents, random_words


def optimal_bin_count(sizes: list[int], capacity: int) -> int:
    best = {0: (1, 0)}
    for subset in range(1, 1 << len(sizes)):
        transitions = (
            (best[subset ^ 1 << n], size)
            for n, size in enumerate(sizes)
            if subset >> n & 1
        )
        best[subset] = min(
            (n_bins, load + size) if load + size <= capacity else (n_bins + 1, size)
            for (n_bins, load), size in transitions
        )
    return best[(1 << len(sizes)) - 1][0]


def size_histogram(sizes: list[int], capacity: int) -> list[int]:
    return np.bincount(sizes, minlength=capacity + 1).tolist()


def test_small_instances_are_packed_optimally():
    rng, n_improved = Random(1), 0
    for _ in range(150):
        low, high = rng.choice([(20, 50), (15, 45), (1, 100)])
        sizes = [rng.randint(low, high) for _ in range(rng.randint(7, 11))]
        bins = bin_completion.pack(sizes, 100)
        counts = size_histogram(sizes, 100)
        assert sorted(chain(*bins)) == sorted(sizes) and max(map(sum, bins)) <= 100
        assert (
            bin_completion.lower_bound(counts)
            <= len(bins)
            == optimal_bin_count(sizes, 100)
        )
        n_improved += len(bins) < len(bin_completion.best_fit(counts))
    assert n_improved > 0


@pytest.mark.parametrize("low, high", [(1, 3), (300, 900), (600, 800), (1, 2048)])
def test_large_instances_terminate_with_no_more_bins_than_best_fit(low, high):
    rng = Random(low)
    sizes = [rng.randint(low, high) for _ in range(4000)]
    bins = bin_completion.pack(sizes, 2048)
    assert sorted(chain(*bins)) == sorted(sizes) and max(map(sum, bins)) <= 2048
    assert len(bins) <= len(bin_completion.best_fit(size_histogram(sizes, 2048)))


def test_pack_accepts_empty_input_and_rejects_oversized_items():
    assert bin_completion.pack([], 10) == []
    with pytest.raises(ValueError, match="between"):
        bin_completion.pack([3, 11], 10)


def test_packs_each_token_exactly_once_without_gaps(
    spark, corpus, corpus_folder, byte_library
):
    expected = set()
    for doc_id, text in corpus.items():
        ids = np.array([*byte_library.encode(text or "").ids, 0], "<u4")
        for chunk_index, end in enumerate(reversed(range(len(ids), 0, -2048))):
            start = max(0, end - 2048)
            expected.add(
                (doc_id, chunk_index, start, end - start, zlib.crc32(ids[start:end]))
            )

    rows = queries.sequence_packing(spark, corpus_folder).collect()
    assert sorted(tuple(row[:5]) for row in rows) == sorted(expected)
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans), strict=True)
        assert (0, *accumulate(lengths))[:-1] == offsets and sum(lengths) <= 2048
    lower_bound = bin_completion.lower_bound(
        size_histogram([row.length for row in rows], 2048)
    )
    assert len(sequences) <= lower_bound + 1


def test_sequences_are_unique_across_shards_and_decode_to_source_text(
    spark, byte_library
):
    rng = Random(2)
    texts = [" ".join(random_words(rng, rng.randint(0, 6))) for _ in range(200)]
    path = resolve_tokenizer_path(queries.BYTE_VOCABULARY)
    chunks = packing.tokenize_into_chunks(
        documents(spark, texts), path, capacity=64, end_id=50256
    )
    rows = packing.build_sequences(packing.pack(chunks, 64, shard_pieces=50)).collect()
    assert sorted(doc_id for row in rows for doc_id in row.doc_ids) == list(range(200))
    for row in rows:
        ids = np.frombuffer(row.ids, "<u4").tolist()
        expected = "".join(f"{texts[doc_id]}<|endoftext|>" for doc_id in row.doc_ids)
        assert (
            len(ids) <= 64
            and byte_library.decode(ids, skip_special_tokens=False) == expected
        )
