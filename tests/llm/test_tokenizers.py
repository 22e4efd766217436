"""Tests that encoding, decoding and token counting match the tokenizers library."""

from hashlib import sha256
from itertools import accumulate, cycle, islice, product
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gatecast.llm import queries
from gatecast.llm.packing import BatchEncoder
from gatecast.llm.streaming_bpe import (
    Decoder,
    Encoder,
    decode,
    encode,
    sufficient_lookahead,
)
from gatecast.llm.token_counts import TokenCounter
from gatecast.llm.vocabulary import BoundedCache, Vocabulary, resolve_tokenizer_path
from tests.llm.texts import index_by_doc_id, documents, edge_case_texts

FRAGMENTS = [*" \n\t  \x1c'!a7é漢Σİ́", "  ", "ll", "s", "re", "<|endoftext|>", "<|end"]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=30).map(
    "".join
)
HYPOTHESIS_SETTINGS = settings(
    max_examples=400, deadline=None, derandomize=True, database=None
)


def pack_token_ids(ids) -> bytes:
    return np.array(ids, "<u4").tobytes()


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary.load(resolve_tokenizer_path(queries.BYTE_VOCABULARY))


@pytest.fixture(scope="module")
def encoder(vocabulary) -> Encoder:
    return Encoder(vocabulary)


@pytest.fixture(scope="module")
def decoder(vocabulary) -> Decoder:
    return Decoder(vocabulary)


@pytest.fixture(scope="module")
def batch_encoder(vocabulary) -> BatchEncoder:
    return BatchEncoder(vocabulary)


@pytest.fixture(scope="module")
def counter() -> TokenCounter:
    return TokenCounter(
        Vocabulary.load(resolve_tokenizer_path(queries.WORD_VOCABULARY))
    )


@HYPOTHESIS_SETTINGS
@given(text=TEXTS, size=st.integers(1, 20))
def test_token_ids_are_independent_of_chunk_size(encoder, byte_library, text, size):
    chunks = (text[start : start + size] for start in range(0, len(text), size))
    assert b"".join(encoder.stream(chunks)) == pack_token_ids(
        byte_library.encode(text).ids
    )


@pytest.mark.parametrize(
    "alphabet", ["a", "etaoinshr", "-=_*.", "01", " \n", "ÃÂ", "'"]
)
def test_encoding_pretoken_longer_than_window_matches_reference(
    encoder, byte_library, alphabet
):
    rng = Random(alphabet)
    runs = (rng.choice(alphabet) * rng.choice([1, 1, 1, 2, 40]) for _ in range(2500))
    text = "".join(runs) + "s and more"
    chunks = (text[start : start + 333] for start in range(0, len(text), 333))
    assert b"".join(encoder.stream(chunks)) == pack_token_ids(
        byte_library.encode(text).ids
    )


def test_streams_long_word_with_bounded_buffering(encoder, decoder):
    n_emitted = 0

    def generate_chunks():
        for i, chunk in enumerate(islice(cycle(["tokens" * 10, "stream" * 10]), 400)):
            assert 60 * i - n_emitted < encoder.window + 20
            yield chunk

    for ids in encoder.stream(generate_chunks()):
        n_emitted += len(decoder.decode(ids))
    assert n_emitted == 60 * 400


def test_lookahead_equals_merge_chain_length():
    # "abc" encodes as (a, bc). In "abcd", c and d merge first, which lets a merge with b.
    a, b, c, d = range(4)
    assert (
        sufficient_lookahead([(c, d, 4), (b, c, 5), (a, b, 6)], [1, 1, 1, 1, 2, 2, 2])
        == 3
    )
    assert (
        sufficient_lookahead([(a, b, 6), (b, c, 5), (c, d, 4)], [1, 1, 1, 1, 2, 2, 2])
        == 1
    )
    with pytest.raises(ValueError, match="order"):
        sufficient_lookahead([(4, c, 5), (a, b, 4)], [1, 1, 1, 1, 2, 3])


@pytest.mark.parametrize("seed", range(12))
def test_tokens_before_lookahead_window_are_stable(seed):
    rng, lengths, merges = Random(seed), [1, 1], []
    while len(merges) < 4:
        pair = tuple(rng.randrange(len(lengths)) for _ in range(2))
        if pair not in [rule[:2] for rule in merges]:
            merges.append((*pair, len(lengths)))
            lengths.append(sum(lengths[token] for token in pair))
    lookahead = sufficient_lookahead(merges, lengths)

    def get_token_ends(text):
        tokens = "".join(map(str, text))
        for left, right, merged in merges:
            tokens = tokens.replace(f"{left}{right}", str(merged))
        return list(accumulate(lengths[int(token)] for token in tokens))

    for text in product((0, 1), repeat=11):
        all_ends = get_token_ends(text)
        for prefix_len in range(lookahead + 1, len(text)):
            stable_ends = [
                end
                for end in get_token_ends(text[:prefix_len])
                if end <= prefix_len - lookahead
            ]
            assert all_ends[: len(stable_ends)] == stable_ends


@HYPOTHESIS_SETTINGS
@given(ids=st.lists(st.integers(94, 255) | st.integers(0, 50_300), max_size=12))
def test_token_by_token_decoding_matches_reference(decoder, byte_library, ids):
    streamed = "".join(decoder.stream(pack_token_ids([token_id]) for token_id in ids))
    assert streamed == byte_library.decode(ids, skip_special_tokens=False)


@HYPOTHESIS_SETTINGS
@given(texts=st.lists(TEXTS | st.none(), min_size=1, max_size=3))
def test_batch_encoding_and_counting_match_per_text_reference(
    batch_encoder, counter, byte_library, word_library, texts
):
    column = pa.array(texts, pa.string())
    ids, offsets = batch_encoder.encode(column)
    encoded = [part.tolist() for part in np.split(ids, offsets[1:-1])]
    assert encoded == [byte_library.encode(text or "").ids for text in texts]
    assert list(counter.count_all(column)) == [
        len(word_library.encode(t or "")) for t in texts
    ]


def test_counter_supports_whitespace_preserving_vocabulary(vocabulary, byte_library):
    texts = edge_case_texts()[:-2]
    expected = [len(byte_library.encode(text or "")) for text in texts]
    assert list(TokenCounter(vocabulary).count_all(pa.array(texts))) == expected


def test_streaming_encoder_rejects_normalizing_vocabulary():
    with pytest.raises(ValueError, match="unchanged"):
        Encoder(Vocabulary.load(resolve_tokenizer_path(queries.WORD_VOCABULARY)))


def test_cache_enforces_capacity_and_max_key_length():
    cache = BoundedCache(len, capacity=3, longest=4)
    assert [cache["x" * size] for size in range(8)] == list(range(8))
    assert list(cache) == ["xxx", "xxxx"]


def test_encode_decode_round_trip(spark):
    path = resolve_tokenizer_path(queries.BYTE_VOCABULARY)
    texts = edge_case_texts()
    decoded = decode(encode(documents(spark, texts), path).drop("text"), path)
    assert index_by_doc_id(decoded, "decoded") == {
        doc_id: (text or "",) for doc_id, text in enumerate(texts)
    }


def test_round_trip_digests(spark, corpus, corpus_folder, byte_library):
    def compute_expected(text):
        ids = byte_library.encode(text).ids
        return (
            len(ids),
            sha256(pack_token_ids(ids)).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )

    result = queries.bpe_round_trip(spark, corpus_folder)
    assert index_by_doc_id(result, "n_tokens", "ids_sha256", "decoded_sha256") == {
        doc_id: compute_expected(text or "") for doc_id, text in corpus.items()
    }


def test_token_counts(spark, corpus, corpus_folder, word_library):
    def compute_expected(text):
        n_tokens = len(word_library.encode(text))
        return len(text.encode()), n_tokens, n_tokens > 2048

    result = queries.token_counts(spark, corpus_folder)
    assert index_by_doc_id(result, "n_bytes", "n_tokens", "over_limit") == {
        doc_id: compute_expected(text or "") for doc_id, text in corpus.items()
    }
