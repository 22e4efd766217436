"""Pseudonymize text by replacing PII and secrets with realistic surrogates.

An entity maps to the same surrogate regardless of location or formatting, distinct entities never
share a surrogate, and no surrogate collides with a real entity in the corpus. Only documents with
mentions are materialized or shuffled. Their original contents and the surrogate table remain in
the shared folder, which therefore needs the same protection as the input.
"""

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatecast.llm import surrogates
from gatecast.llm.corpus import materialize_and_release_shuffles
from gatecast.llm.entities import find_mentions
from gatecast.llm.tasks import Columns, add_columns
from gatecast.operators.joins import skew_join

_ENTITY_KEY = ["kind", "value"]
_SPANS_TYPE = "array<struct<start: int, end: int, kind: string>>"
_ATTEMPTS_PER_ROUND = 4
_MAX_ATTEMPTS = 128


def with_mentions(docs: DataFrame) -> DataFrame:
    """Add a `mentions` column with each mention's start and end in code points, kind and value."""
    schema = "mentions array<struct<start: int, end: int, kind: string, value: string>>"
    return add_columns(
        docs, ["text"], lambda texts: {"mentions": find_mentions(texts)}, schema
    )


def pseudonymize(docs: DataFrame, key: bytes | None = None) -> DataFrame:
    """Replace mentions in `text` with surrogates, listing their start, end and kind in `replaced`.

    Rows need no id and may be duplicated. Null texts and texts without mentions are unchanged.
    If `key` is omitted, it is derived from all detected entities. Runs over the same corpus are
    then reproducible, but a corpus with few enough entities to guess needs a secret key.
    """
    scanned = with_mentions(docs.select("text", F.struct("*").alias("original"))).drop(
        "text"
    )
    indexed = scanned.withColumn("row", F.monotonically_increasing_id())
    pii_docs = materialize_and_release_shuffles(
        indexed.where("size(mentions) > 0"), "mentions"
    )
    mentions = pii_docs.select("row", F.inline("mentions"))
    edits = (
        skew_join(mentions, build_surrogate_table(mentions, key), _ENTITY_KEY)
        .groupBy("row")
        .agg(
            F.expr(
                "array_sort(collect_list(struct(start, end, kind, surrogate))) AS edits"
            )
        )
    )
    edited_docs = add_columns(
        pii_docs.join(edits.hint("merge"), "row"),
        ["original.text", "edits"],
        _apply_edits,
        f"text string, replaced {_SPANS_TYPE}",
    ).select(
        F.col("original").withField("text", F.col("text")).alias("result"), "replaced"
    )
    clean_docs = scanned.where("size(mentions) = 0").select(
        "original", F.array().cast(_SPANS_TYPE)
    )
    result = F.col("result").withField("replaced", F.col("replaced"))
    return (
        edited_docs.union(clean_docs).select(result.alias("result")).select("result.*")
    )


def build_surrogate_table(mentions: DataFrame, key: bytes | None = None) -> DataFrame:
    """Map each distinct (`kind`, `value`) entity to a unique `surrogate`.

    Each round generates a few candidates per entity. Candidates that collide with a real entity or
    an assigned surrogate are rejected; the rest go to the earliest attempt that generated them.
    Entities still unassigned are retried. Raises RuntimeError if a kind has too few possible values.
    """
    mapping = (
        mentions.select(_ENTITY_KEY)
        .distinct()
        .withColumn("surrogate", F.lit(None).cast("string"))
    )
    mapping = materialize_and_release_shuffles(mapping, "surrogates")
    key = key or _derive_corpus_key(mapping)
    for first_attempt in range(0, _MAX_ATTEMPTS, _ATTEMPTS_PER_ROUND):
        mapping = materialize_and_release_shuffles(
            _assign_missing_surrogates(mapping, key, first_attempt), "surrogates"
        )
        if mapping.where("surrogate IS NULL").isEmpty():
            return mapping
    raise RuntimeError(
        "the corpus holds too many entities of one kind to give each a surrogate"
    )


def _derive_corpus_key(entities: DataFrame) -> bytes:
    digest = F.sha2(F.concat_ws(" ", *_ENTITY_KEY), 256)
    parts = (
        F.conv(F.substring(digest, pos, 15), 16, 10).cast("long")
        for pos in (1, 16, 31, 46)
    )
    return sha256(
        repr(tuple(entities.agg(*map(F.bit_xor, parts)).first())).encode()
    ).digest()


def _assign_missing_surrogates(
    mapping: DataFrame, key: bytes, first_attempt: int
) -> DataFrame:
    def generate_candidates(kinds: pa.Array, values: pa.Array) -> Columns:
        attempts = range(first_attempt, first_attempt + _ATTEMPTS_PER_ROUND)
        entities = zip(kinds.to_pylist(), values.to_pylist(), strict=True)
        return {
            "drawn": [
                [surrogates.generate_candidate(key, *e, n) for n in attempts]
                for e in entities
            ]
        }

    candidates = add_columns(
        mapping.where("surrogate IS NULL"),
        _ENTITY_KEY,
        generate_candidates,
        "drawn array<string>",
    ).select(*_ENTITY_KEY, F.posexplode("drawn").alias("attempt", "candidate"))
    reserved = mapping.selectExpr(
        *_ENTITY_KEY,
        "-1 AS attempt",
        "explode(array_compact(array(value, surrogate))) AS candidate",
    )
    accepted = (
        candidates.union(reserved)
        .groupBy("candidate")
        .agg(F.min(F.struct("attempt", *_ENTITY_KEY)).alias("winner"))
        .where("winner.attempt >= 0")
        .selectExpr(
            "winner.kind", "winner.value", "candidate AS surrogate", "winner.attempt"
        )
    )
    combined = accepted.union(mapping.withColumn("attempt", F.lit(_ATTEMPTS_PER_ROUND)))
    return combined.groupBy(_ENTITY_KEY).agg(
        F.min_by("surrogate", "attempt").alias("surrogate")
    )


def _apply_edits(texts: pa.Array, edits: pa.Array) -> Columns:
    results = {"text": [], "replaced": []}
    for text, row_edits in zip(texts.to_pylist(), edits.to_pylist(), strict=True):
        parts, spans, prev_end, shift = [], [], 0, 0
        for start, end, kind, surrogate in map(dict.values, row_edits):
            replacement = surrogates.render(kind, text[start:end], surrogate)
            parts += [text[prev_end:start], replacement]
            spans.append((start + shift, start + shift + len(replacement), kind))
            prev_end = end
            shift = shift + len(replacement) - (end - start)
        results["text"].append("".join(parts) + text[prev_end:])
        results["replaced"].append(spans)
    return results
