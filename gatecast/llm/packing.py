"""Pack tokenized documents into training sequences, splitting only those that are too long.

Packing uses only the chunk lengths. Chunks are hash-partitioned into shards of bounded size, each
with the same length distribution as the whole corpus, and every shard is packed by bin completion.
Sharding costs less than one partially filled sequence per shard.
"""

from collections import defaultdict
from functools import cached_property
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gatecast.llm import bin_completion
from gatecast.llm.corpus import deduplicate_by_doc_id, materialize_and_release_shuffles
from gatecast.llm.streaming_bpe import ID_TYPE
from gatecast.llm.tasks import Columns, map_batches, ship_library
from gatecast.llm.vocabulary import Vocabulary
from gatecast.llm.words import to_binary_array, offsets_of, concat_ranges, raw_bytes

# Larger slices contain more repeated words, and each distinct word is encoded only once.
_SLICE_BYTES = 12 << 20


def tokenize_into_chunks(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append `end_id`, and return `doc_id, piece, start, length, ids` rows.

    A document with more than `capacity` tokens is split so that only its first chunk can be shorter
    than `capacity`. A null or empty text yields one chunk containing just `end_id`.
    """
    vocabulary = Vocabulary.load(tokenizer_path)
    encoder = docs.sparkSession.sparkContext.broadcast(BatchEncoder(vocabulary))

    def tokenize_batch(batch: pa.RecordBatch) -> Columns:
        ids, offsets = encoder.value.encode(batch["text"])
        n_tokens = np.diff(offsets) + 1
        n_chunks = -(-n_tokens // capacity)
        chunk_idx = concat_ranges(np.zeros_like(n_chunks), n_chunks)
        first_lengths = np.repeat((n_tokens - 1) % capacity + 1, n_chunks)
        lengths = np.where(chunk_idx == 0, first_lengths, capacity)
        return {
            "doc_id": np.repeat(batch["doc_id"].to_numpy(), n_chunks),
            "piece": chunk_idx,
            "start": first_lengths + chunk_idx * capacity - lengths,
            "length": lengths,
            "ids": to_binary_array(
                np.insert(ids, offsets[1:], end_id), offsets_of(lengths)
            ),
        }

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return map_batches(
        deduplicate_by_doc_id(docs).select("doc_id", "text"),
        tokenize_batch,
        schema,
        _SLICE_BYTES,
    )


def pack(chunks: DataFrame, capacity: int, shard_pieces: int = 40_000) -> DataFrame:
    """Assign each chunk a `sequence_id` and an `offset` within that sequence, leaving no gaps.

    Each chunk needs a unique (`doc_id`, `piece`) key, which also breaks ties between equal lengths,
    and a `length` from 1 to `capacity`. Each task packs about `shard_pieces` chunks.
    """
    ship_library(chunks.sparkSession)
    chunks = materialize_and_release_shuffles(
        chunks.drop("sequence_id", "offset"), "pieces"
    )
    n_shards = max(1, -(-chunks.count() // shard_pieces))
    shard = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(n_shards))

    def pack_shard(shard_key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "descending"), ("piece", "descending")])
        local_id, offset = _assign_sequence_positions(
            table["length"].to_numpy().tolist(), capacity
        )
        sequence_id = local_id * n_shards + shard_key[0].as_py()
        return table.append_column("sequence_id", [sequence_id]).append_column(
            "offset", [offset]
        )

    join_keys = ["doc_id", "piece"]
    lengths = chunks.select(*join_keys, "length")
    schema = StructType(
        [*lengths.schema, *StructType.fromDDL("sequence_id bigint, offset bigint")]
    )
    positions = lengths.groupBy(shard).applyInArrow(pack_shard, schema).drop("length")
    return chunks.join(positions.hint("merge"), join_keys)


def build_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed chunks into one row per sequence, with `ids`, `doc_ids` and `offsets`."""
    sorted_chunks = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    concatenated_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks.alias("parts"))
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


def _assign_sequence_positions(
    lengths: list[int], capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    rows_by_length = defaultdict(list)
    for row, length in enumerate(lengths):
        rows_by_length[length].append(row)
    sequence_ids, offsets = np.zeros((2, len(lengths)), np.int64)
    for sequence_id, chunk_lengths in enumerate(bin_completion.pack(lengths, capacity)):
        offset = 0
        for length in chunk_lengths:
            row = rows_by_length[length].pop()
            sequence_ids[row], offsets[row] = sequence_id, offset
            offset += length
    return sequence_ids, offsets


class BatchEncoder:
    """Tokenizes a batch of texts, encoding each distinct word only once."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary.require_lossless()
        merged_ids = [token for _, _, token in vocabulary.merges]
        if merged_ids != sorted(merged_ids) or any(
            " " in special for special in vocabulary.specials
        ):
            raise ValueError(
                "ids must follow the merge order, and special tokens hold no space"
            )
        # Separate words with a dedicated special token, randomized to avoid collisions with input.
        self._separator = f"\0{uuid4().hex[-15:]}"
        self._lengths = np.array(
            [*map(len, vocabulary.token_bytes), len(self._separator)]
        )

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        vocabulary = self._vocabulary
        special_ids = set(vocabulary.specials.values())
        indexed_tokens = enumerate(vocabulary.token_bytes)
        return tiktoken.Encoding(
            "batch",
            pat_str=vocabulary.pattern,
            mergeable_ranks={
                token: id_ for id_, token in indexed_tokens if id_ not in special_ids
            },
            special_tokens={
                **vocabulary.specials,
                self._separator: len(vocabulary.token_bytes),
            },
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        data, offsets = raw_bytes(texts)
        # Safe to split here: no token spans a visible ASCII character and the space after it.
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (data[1:] == 0x20) & (data[:-1].view(np.int8) > 0x20)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary_array(data, boundaries).dictionary_encode()
        packed, byte_offsets = raw_bytes(
            self._encode_each(words.dictionary).take(words.indices)
        )
        return (
            packed.view(ID_TYPE),
            byte_offsets[np.searchsorted(boundaries, offsets)] // ID_TYPE.itemsize,
        )

    def _encode_each(self, words: pa.Array) -> pa.Array:
        empty, separator = pa.array([b"", self._separator.encode()], words.type)
        data, offsets = raw_bytes(pc.binary_join_element_wise(words, empty, separator))
        ids = self._encoding.encode_to_numpy(
            data.tobytes().decode(), allowed_special="all"
        )
        token_offsets = np.searchsorted(offsets_of(self._lengths[ids]), offsets)
        content_ids = np.delete(ids, token_offsets[1:] - 1).astype(ID_TYPE)
        return to_binary_array(
            content_ids, token_offsets - np.arange(len(token_offsets))
        )
