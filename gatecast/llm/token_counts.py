"""Exact BPE token counts, computed with a heap and a linked list without emitting token IDs."""

from heapq import heapify, heappop, heappush
from itertools import pairwise
from string import whitespace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gatecast.llm.tasks import Columns, add_columns
from gatecast.llm.vocabulary import BoundedCache, PreTokenizer, Vocabulary
from gatecast.llm.words import Words


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add an `n_tokens` column without a shuffle.

    Null or empty text has zero tokens. A special token in the text counts as one token, and no
    BOS or EOS token is added.
    """
    vocabulary = Vocabulary.load(tokenizer_path)
    broadcast_counter = docs.sparkSession.sparkContext.broadcast(
        TokenCounter(vocabulary)
    )

    def count_batch(texts: pa.Array) -> Columns:
        return {"n_tokens": broadcast_counter.value.count_all(texts)}

    return add_columns(docs, ["text"], count_batch, "n_tokens bigint")


class TokenCounter:
    """Counts tokens in text using a BPE vocabulary."""

    def __init__(self, vocabulary: Vocabulary):
        self._byte_ids = vocabulary.byte_ids
        self._final_byte_ids = vocabulary.final_byte_ids
        self._ranks = vocabulary.ranks()
        self._merges = vocabulary.merges
        self._special_pattern = vocabulary.special_pattern()
        self._normalizer = vocabulary.normalizer
        self._split = PreTokenizer(vocabulary.pattern)
        self._by_word = not self._split(whitespace) and all(
            set(whitespace).isdisjoint(token) for token in vocabulary.specials
        )
        self._pieces = BoundedCache(self._count_piece)
        self._words = BoundedCache(self.count)

    def count_all(self, texts: pa.Array) -> np.ndarray:
        """Count tokens per text. If the tokenizer drops whitespace, counts are cached per word."""
        if not self._by_word:
            return np.array(
                [self.count(text or "") for text in texts.to_pylist()], np.int64
            )
        words = Words(texts)
        distinct_words = words.distinct.to_numpy(zero_copy_only=False)
        counts = np.fromiter(map(self._words.__getitem__, distinct_words), np.int64)
        return words.totals(counts[words.ids])

    def count(self, text: str) -> int:
        """Count the tokens in a single text."""
        segments = self._special_pattern.split(text)
        total = len(segments) - 1
        for segment in segments:
            if self._normalizer is not None:
                segment = self._normalizer.normalize_str(segment)
            total += sum(map(self._pieces.__getitem__, self._split(segment)))
        return total

    def _count_piece(self, piece: str) -> int:
        """Count the tokens in a pre-token as bytes minus merges, in O(n log n) for n bytes."""
        ranks = self._ranks
        merges = self._merges
        data = piece.encode()
        n_bytes = n_tokens = len(data)
        symbols = [self._byte_ids[byte] for byte in data]
        symbols[-1] = self._final_byte_ids[data[-1]]
        prev_links = list(range(-1, n_bytes))
        next_links = list(range(1, n_bytes + 1))
        heap = [
            (rank, pos)
            for pos, (left, right) in enumerate(pairwise(symbols))
            if (rank := ranks[left].get(right)) is not None
        ]
        heapify(heap)
        while heap:
            rank, pos = heappop(heap)
            left, right, merged = merges[rank]
            right_pos = next_links[pos]
            if symbols[pos] != left or symbols[right_pos] != right:
                continue
            symbols[pos], symbols[right_pos] = merged, None
            prev_pos = prev_links[pos]
            next_pos = next_links[right_pos]
            next_links[pos], prev_links[next_pos] = next_pos, pos
            n_tokens -= 1
            if (
                prev_pos >= 0
                and (rank := ranks[symbols[prev_pos]].get(merged)) is not None
            ):
                heappush(heap, (rank, prev_pos))
            if (
                next_pos < n_bytes
                and (rank := ranks[merged].get(symbols[next_pos])) is not None
            ):
                heappush(heap, (rank, pos))
        return n_tokens
