"""Streaming byte-pair encoding (BPE) and decoding with bounded buffers.

Appending text can change earlier tokens, but only within a lookahead distance determined by the
merge list; see Berglund and van der Merwe, "Formalizing BPE Tokenization" (2023). The encoder emits
each token once it is outside that distance. Token ids are stored as little-endian unsigned 32-bit
integers in a binary column, the format that training data loaders memory-map.
"""

import codecs
import struct
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gatecast.llm.tasks import Columns, add_columns
from gatecast.llm.vocabulary import BoundedCache, PreTokenizer, Vocabulary

ID_TYPE = np.dtype("<u4")

# Input chunk size: characters for the encoder, bytes of packed ids for the decoder.
_FEED_SIZE = 16_384

# The pre-tokenizer pattern needs at most this many characters to determine a piece, as in 'll.
_SPLIT_CONTEXT = 3


def encode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Tokenize `text` into an `ids` column. Null text has no ids; special strings become tokens."""
    encoder = docs.sparkSession.sparkContext.broadcast(
        Encoder(Vocabulary.load(tokenizer_path))
    )

    def encode_batch(texts: pa.Array) -> Columns:
        return {"ids": [encoder.value.encode(text or "") for text in texts.to_pylist()]}

    return add_columns(docs, ["text"], encode_batch, "ids binary")


def decode(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode each row's `ids` into a `decoded` text column.

    Null decodes to an empty string, unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    decoder = encoded.sparkSession.sparkContext.broadcast(
        Decoder(Vocabulary.load(tokenizer_path))
    )

    def decode_batch(packed: pa.Array) -> Columns:
        return {
            "decoded": [decoder.value.decode(ids or b"") for ids in packed.to_pylist()]
        }

    return add_columns(encoded, ["ids"], decode_batch, "decoded string")


def round_trip(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Encode and then decode each text, using one Python worker per task instead of two."""
    vocabulary = Vocabulary.load(tokenizer_path)
    encoder_decoder = docs.sparkSession.sparkContext.broadcast(
        (Encoder(vocabulary), Decoder(vocabulary))
    )

    def round_trip_batch(texts: pa.Array) -> Columns:
        encoder, decoder = encoder_decoder.value
        packed = [encoder.encode(text or "") for text in texts.to_pylist()]
        return {"ids": packed, "decoded": [decoder.decode(ids) for ids in packed]}

    return add_columns(docs, ["text"], round_trip_batch, "ids binary, decoded string")


def sufficient_lookahead(
    merges: Sequence[tuple[int, int, int]], lengths: Sequence[int]
) -> int:
    """Return the maximum number of trailing bytes whose tokens can change if a piece is extended.

    A change propagates left from the end, one token at a time, whenever a rule could merge that
    token with the unstable one after it. Each step uses a later rule, whose right side must have
    been built from the token crossed in the previous step. This finds the longest such chain.
    Raises ValueError if the merge list uses a token before creating it, or creates it twice.
    """
    left_child: dict[int, int] = {}
    lookaheads = [0] * len(lengths)
    for left, right, merged in merges:
        has_undefined_token = any(
            lengths[token] > 1 and token not in left_child for token in (left, right)
        )
        if has_undefined_token or merged in left_child:
            raise ValueError(
                "the merges are not in the order in which they build on each other"
            )
        unstable_bytes = lookaheads[right]
        while (right := left_child.get(right)) is not None:
            unstable_bytes = max(unstable_bytes, lookaheads[right])
        lookaheads[left] = max(lookaheads[left], unstable_bytes + lengths[left])
        left_child[merged] = left
    return max(lookaheads)


class Encoder:
    """Encodes a stream of text into a stream of packed token ids."""

    def __init__(self, vocabulary: Vocabulary):
        vocabulary.require_lossless()
        self._lengths = [len(token) for token in vocabulary.token_bytes]
        self.lookahead = sufficient_lookahead(vocabulary.merges, self._lengths)
        self.window = 2 * (self.lookahead + max(self._lengths))
        self._byte_ids = vocabulary.byte_ids
        self._ranks = vocabulary.ranks()
        self._merged = [merged for _, _, merged in vocabulary.merges]
        self._specials = vocabulary.specials
        self._special_pattern = vocabulary.special_pattern()
        self._split = PreTokenizer(vocabulary.pattern)
        self._pieces = BoundedCache(self._piece_ids)

    def encode(self, text: str) -> bytes:
        """Encode a complete text into packed token ids."""
        return b"".join(
            self.stream(
                text[pos : pos + _FEED_SIZE] for pos in range(0, len(text), _FEED_SIZE)
            )
        )

    def stream(self, chunks: Iterable[str]) -> Iterator[bytes]:
        """Yield token ids as they become stable. The ids do not depend on chunk boundaries.

        Between chunks, this buffers fewer than `window` bytes of the incomplete piece, plus a few
        characters that the pre-tokenizer pattern or a special token may still match.
        """
        pending, carryover = b"", ""
        for text, terminator_ids in self._stretches(chunks):
            pieces = self._split(carryover + text)
            carryover = partial_piece = ""
            while terminator_ids is None and pieces and len(carryover) < _SPLIT_CONTEXT:
                # A longer piece is a run of one character class, so matching resumes from its tail.
                piece = pieces.pop()
                partial_piece = piece[:-_SPLIT_CONTEXT]
                carryover = piece[-_SPLIT_CONTEXT:] + carryover
            if pending and pieces:
                yield self._piece_ids(pieces.pop(0), pending)
                pending = b""
            yield b"".join(map(self._pieces.__getitem__, pieces))
            stable_ids, pending = self._advance(pending + partial_piece.encode())
            yield _pack_ids(stable_ids + (terminator_ids or []))

    def _stretches(
        self, chunks: Iterable[str]
    ) -> Iterator[tuple[str, list[int] | None]]:
        """Yield each ordinary text segment with its terminating ids, or None if it may continue."""
        special_lookahead = max(map(len, self._specials), default=1) - 1
        text = ""
        for chunk in chunks:
            text, start = text + chunk, 0
            for match in self._special_pattern.finditer(text):
                if match.start() >= len(text) - special_lookahead:
                    break
                yield text[start : match.start()], [self._specials[match[0]]]
                start = match.end()
            end = max(start, len(text) - special_lookahead)
            yield text[start:end], None
            text = text[end:]
        start = 0
        for match in self._special_pattern.finditer(text):
            yield text[start : match.start()], [self._specials[match[0]]]
            start = match.end()
        yield text[start:], []

    def _piece_ids(self, piece: str, pending: bytes = b"") -> bytes:
        stable_ids, remainder = self._advance(pending + piece.encode())
        return _pack_ids(stable_ids + self._merge(remainder))

    def _advance(self, data: bytes) -> tuple[list[int], bytes]:
        """Return the stable token ids of an incomplete piece and the remaining bytes."""
        stable_ids, pos = [], 0
        while len(data) - pos >= self.window:
            safe_end = pos + self.window - self.lookahead
            for token in self._merge(data[pos : pos + self.window]):
                if pos + self._lengths[token] > safe_end:
                    break
                stable_ids.append(token)
                pos += self._lengths[token]
        return stable_ids, data[pos:]

    def _merge(self, data: bytes) -> list[int]:
        rank_table = self._ranks
        sentinel = len(self._merged)
        tokens = [self._byte_ids[byte] for byte in data]
        ranks = [
            rank_table[left].get(right, sentinel) for left, right in pairwise(tokens)
        ]
        while ranks and (rank := min(ranks)) < sentinel:
            pos = ranks.index(rank)
            tokens[pos] = merged = self._merged[rank]
            del tokens[pos + 1], ranks[pos]
            if pos:
                ranks[pos - 1] = rank_table[tokens[pos - 1]].get(merged, sentinel)
            if pos < len(ranks):
                ranks[pos] = rank_table[merged].get(tokens[pos + 1], sentinel)
        return tokens


class Decoder:
    """Decodes a stream of packed token ids into a stream of text."""

    def __init__(self, vocabulary: Vocabulary):
        self._tokens = pa.array(vocabulary.require_lossless().token_bytes, pa.binary())

    def decode(self, packed: bytes) -> str:
        """Decode a complete sequence of packed token ids into text."""
        return "".join(
            self.stream(
                packed[pos : pos + _FEED_SIZE]
                for pos in range(0, len(packed), _FEED_SIZE)
            )
        )

    def stream(self, chunks: Iterable[bytes]) -> Iterator[str]:
        """Yield decoded text, buffering only an incomplete UTF-8 sequence between chunks."""
        pending = b""
        for chunk in chunks:
            ids = np.frombuffer(chunk, ID_TYPE)
            token_bytes = self._tokens.take(ids[ids < len(self._tokens)])
            data = (
                pending
                + bytes(token_bytes.buffers()[2] or b"")[
                    : token_bytes.total_values_length
                ]
            )
            text, consumed = codecs.utf_8_decode(data, "replace", False)
            pending = data[consumed:]
            yield text
        yield pending.decode(errors="replace")


def _pack_ids(tokens: list[int]) -> bytes:
    return struct.pack(f"<{len(tokens)}I", *tokens)
