"""Near-duplicate clustering with HyperMinHash LSH and exact Jaccard verification.

Documents that match in a band of registers share an LSH bucket. Buckets are never expanded into
all pairs, and exact duplicates enter a bucket through a single representative. Each member is
first compared with the bucket's leader (its lowest `doc_id`), which connects even a huge group of
near duplicates in linear time. Members that remain in different clusters are then compared in
tiles of bounded size: by sketch first, and by full shingle set if the sketches cannot rule out a
match. Tiles return documents and edges, never candidate pairs. The resulting clusters are the
same as those from an all-pairs comparison within every bucket.
"""

from dataclasses import dataclass
from functools import partial
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatecast.llm import hyperminhash
from gatecast.llm.corpus import (
    deduplicate_by_doc_id,
    materialize_and_release_shuffles,
    exclude_documents,
)
from gatecast.llm.tasks import Columns, map_batches, map_groups
from gatecast.llm.words import (
    Words,
    to_binary_array,
    distinct_counts,
    offsets_of,
    concat_ranges,
    raw_bytes,
)
from gatecast.operators.components import find_connected_components
from gatecast.operators.joins import skew_join

_SKETCH_SCHEMA = """
    doc_id bigint, n_bytes bigint, n_shingles bigint, digest binary, registers binary,
    bands array<bigint>
"""
_PAIR_SCHEMA = "one bigint, other bigint"
_PAIR_BATCH_SIZE = 4096
_SHINGLE_BATCH_SIZE = 4096

# In a tile, each text takes one slot plus an extra slot per this many bytes.
_BYTES_PER_SLOT = 4096

# Verify a pair exactly unless its estimate is this many standard errors below the threshold.
_MARGIN = 5.5


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH settings for near-duplicate detection.

    Each text is a set of shingles of `shingle_words` words, with ASCII letters lowercased; a
    shorter text is a single shingle. Two texts match if their Jaccard similarity is at least
    `percent`. The default bands miss a pair at exactly 80% once in a few million, and more similar
    pairs far less often. A lower `percent` requires fewer `band_registers`.
    """

    shingle_words: int = 5
    percent: int = 80
    n_bands: int = 64
    band_registers: int = 7
    tile_places: int = 256


def near_copy_classes(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near duplicates, returning `doc_id`, `n_shingles`, `component_id` and `kept`.

    Clustering is transitive, and `component_id` is the lowest `doc_id` in the cluster. A text that
    is null or has no words has no shingles and forms its own cluster.
    """
    return _cluster_documents(deduplicate_by_doc_id(docs), config)


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the document with the lowest `doc_id` in each cluster, unchanged."""
    docs = deduplicate_by_doc_id(docs)
    return exclude_documents(docs, _cluster_documents(docs, config).where("NOT kept"))


def _cluster_documents(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    sketches = materialize_and_release_shuffles(
        map_batches(texts, partial(_sketch_batch, config), _SKETCH_SCHEMA), "sketches"
    )
    min_ids = sketches.groupBy("digest").agg(F.min("doc_id").alias("node"))
    nodes = skew_join(
        sketches.select("doc_id", "n_shingles", "digest"), min_ids, ["digest"]
    )
    nodes = materialize_and_release_shuffles(nodes.drop("digest"), "nodes")
    representatives = nodes.where("doc_id = node AND n_shingles > 0")
    followers = _pair_with_bucket_leaders(
        sketches.select("doc_id", "bands").join(representatives, "doc_id", "semi")
    )

    leader_pairs = followers.selectExpr("leader AS one", "doc_id AS other").distinct()
    sketch_pairs = _join_pair_details(leader_pairs, sketches, "n_shingles", "registers")
    likely_pairs = map_batches(
        sketch_pairs, partial(_filter_likely_pairs, config), _PAIR_SCHEMA
    )
    edges = map_batches(
        _join_pair_details(likely_pairs, texts, "text"),
        partial(_verify_pairs, config),
        _PAIR_SCHEMA,
    )
    roots = find_connected_components(
        materialize_and_release_shuffles(edges, "links"), "one", "other"
    )

    unresolved = _find_unresolved_candidates(followers, roots, sketches, config)
    if not unresolved.isEmpty():
        tiles = _assign_tiles(unresolved, texts, config.tile_places)
        edges = map_groups(
            tiles, "tile", partial(_find_edges_in_tiles, config), _PAIR_SCHEMA
        )
        roots = find_connected_components(
            roots.union(materialize_and_release_shuffles(edges, "links")),
            "node",
            "root",
        )

    component_id = F.expr("if(n_shingles = 0, doc_id, coalesce(root, node))")
    return nodes.join(roots, "node", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        (F.col("doc_id") == component_id).alias("kept"),
    )


def _pair_with_bucket_leaders(doc_bands: DataFrame) -> DataFrame:
    """Pair each non-leader member of a `bucket` with its `leader`, the lowest `doc_id` in it."""
    members = doc_bands.select("doc_id", F.explode("bands").alias("bucket"))
    shared_buckets = (
        members.groupBy("bucket")
        .agg(F.min("doc_id").alias("leader"), F.count("*").alias("n_members"))
        .where("n_members > 1")
    )
    return materialize_and_release_shuffles(
        skew_join(members, shared_buckets, ["bucket"]).where("doc_id != leader"),
        "buckets",
    )


def _join_pair_details(
    pairs: DataFrame, details: DataFrame, *columns: str
) -> DataFrame:
    for side in ("one", "other"):
        renamed = details.select("doc_id", *columns).toDF(
            side, *(f"{side}_{c}" for c in columns)
        )
        pairs = pairs.join(renamed.hint("merge"), side)
    return pairs


def _find_unresolved_candidates(
    followers: DataFrame,
    roots: DataFrame,
    sketches: DataFrame,
    config: SimilarityConfig,
) -> DataFrame:
    """Return followers whose sketch is similar to one in another cluster, for `_assign_tiles`.

    Buckets with the same largest cluster are merged to avoid shuffling a text once per band.
    """
    members = (
        followers.where("n_members > 2")
        .join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .selectExpr("bucket", "doc_id", "coalesce(root, doc_id) AS root", "1 AS places")
    )
    candidates = map_groups(
        _assign_tiles(members, sketches.drop("digest", "bands"), config.tile_places),
        "tile",
        partial(_filter_unresolved_in_tiles, config),
        "main bigint, doc_id bigint, root bigint, n_bytes bigint",
    )
    slots_expr = f"1 + n_bytes div {_BYTES_PER_SLOT} AS places"
    return materialize_and_release_shuffles(
        candidates.selectExpr(
            "main AS bucket", "doc_id", "root", slots_expr
        ).distinct(),
        "doubts",
    )


def _assign_tiles(
    members: DataFrame, details: DataFrame, block_slots: int
) -> DataFrame:
    """Assign bucket members and their details to tiles that cover every cross-cluster pair.

    A tile is a pair of blocks of about `block_slots` slots each. The bucket's largest cluster
    (`main`) gets its own blocks, which are never paired with each other, so the work is linear in
    its size when there are few other members. Compare two rows of a tile if their `side`s sum to 0.
    """
    mixed_buckets = (
        members.groupBy("bucket", "root")
        .agg(F.sum(F.least("places", F.lit(block_slots))).alias("size"))
        .groupBy("bucket")
        .agg(
            F.max(F.struct("size", "root")).alias("main"), F.sum("size").alias("total")
        )
        .where("total > main.size")
        .selectExpr(
            "bucket",
            "main.root AS main",
            f"ceil(main.size / {block_slots}) AS main_blocks",
            f"ceil((total - main.size) / {block_slots}) AS stray_blocks",
        )
    )
    block_expr = """if(root = main, stray_blocks + pmod(xxhash64(doc_id), main_blocks),
        pmod(xxhash64(doc_id), stray_blocks))"""
    partners_expr = "sequence(0, stray_blocks + if(root = main, 0, main_blocks) - 1)"
    return (
        skew_join(members, mixed_buckets, ["bucket"])
        .join(details.hint("merge"), "doc_id")
        .selectExpr(
            "*", f"{block_expr} AS block", f"explode({partners_expr}) AS partner"
        )
        .selectExpr(
            "xxhash64(bucket, least(block, partner), greatest(block, partner)) AS tile",
            "int(sign(partner - block)) AS side",
            "main",
            "root",
            *details.columns,
        )
    )


def _extract_shingles(texts: pa.Array, n_words: int) -> tuple[Words, np.ndarray]:
    """Return the words of the texts and the starting word index of each shingle."""
    words = Words(pc.ascii_lower(texts))
    is_start = words.remaining >= n_words
    is_start[words.offsets[:-1][words.counts > 0]] = True
    return words, np.flatnonzero(is_start)


def _sketch_batch(config: SimilarityConfig, batch: pa.RecordBatch) -> Columns:
    n_words = config.shingle_words
    n_bands = config.n_bands
    n_buckets = n_bands * config.band_registers
    words, starts = _extract_shingles(batch["text"], n_words)
    doc_idx = words.owner[starts]
    row_offsets = np.arange(len(batch) + 1)
    hashes = words.gram_hashes(starts, n_words)
    registers = hyperminhash.compute_sketches(doc_idx, hashes, len(batch), n_buckets)
    bands = hyperminhash.band_keys(registers, n_bands)
    normalized = words.joined(np.arange(len(words)), words.counts).cast(
        pa.large_binary()
    )
    return {
        "doc_id": batch["doc_id"],
        "n_bytes": pc.binary_length(batch["text"]),
        "n_shingles": distinct_counts(
            doc_idx, words.gram_ids(starts, n_words), len(batch)
        ),
        "digest": [sha256(text).digest() for text in normalized.to_pylist()],
        "registers": to_binary_array(registers.ravel(), row_offsets * n_buckets),
        "bands": pa.LargeListArray.from_arrays(row_offsets * n_bands, bands.ravel()),
    }


def _decode_registers(column: pa.Array) -> np.ndarray:
    return (
        raw_bytes(column)[0].view(hyperminhash.REGISTER_TYPE).reshape(len(column), -1)
    )


def _is_likely_similar(
    config: SimilarityConfig, registers: list[np.ndarray], sizes: list[np.ndarray]
) -> np.ndarray:
    threshold = config.percent / 100
    estimate, n_buckets = hyperminhash.estimate_jaccard(*registers, *sizes)
    margin = _MARGIN * np.sqrt(threshold * (1 - threshold) / n_buckets)
    passes_size_filter = 100 * np.minimum(*sizes) >= config.percent * np.maximum(*sizes)
    return passes_size_filter & (estimate >= threshold - margin)


def _filter_likely_pairs(config: SimilarityConfig, batch: pa.RecordBatch) -> Columns:
    registers = [
        _decode_registers(batch[f"{side}_registers"]) for side in ("one", "other")
    ]
    sizes = [batch[f"{side}_n_shingles"].to_numpy() for side in ("one", "other")]
    return batch.select(["one", "other"]).filter(
        _is_likely_similar(config, registers, sizes)
    )


def _filter_unresolved_in_tiles(
    config: SimilarityConfig, batch: pa.RecordBatch
) -> Columns:
    tile, side, root, size = (
        batch[c].to_numpy() for c in ("tile", "side", "root", "n_shingles")
    )
    registers = _decode_registers(batch["registers"])
    rows = np.arange(len(batch))
    pair_counts = np.searchsorted(tile, tile, "right") - rows - 1
    splits = (
        np.flatnonzero(np.diff(offsets_of(pair_counts)[:-1] // _PAIR_BATCH_SIZE)) + 1
    )
    is_unresolved = np.zeros(len(batch), bool)
    for chunk in np.split(rows, splits):
        pairs = np.stack(
            [
                np.repeat(chunk, pair_counts[chunk]),
                concat_ranges(chunk + 1, pair_counts[chunk]),
            ]
        )
        should_compare = (side[pairs].sum(axis=0) == 0) & np.not_equal(*root[pairs])
        pairs = pairs[:, should_compare & ~is_unresolved[pairs].all(axis=0)]
        is_candidate = _is_likely_similar(
            config, list(registers[pairs]), list(size[pairs])
        )
        is_unresolved[pairs[:, is_candidate]] = True
    return batch.filter(is_unresolved)


def _find_edges_in_tiles(config: SimilarityConfig, batch: pa.RecordBatch) -> Columns:
    """Compare the full shingle sets in each tile and return at most one edge per document."""
    words, starts = _extract_shingles(batch["text"], config.shingle_words)
    doc_idx = words.owner[starts]
    shingles = words.gram_ids(starts, config.shingle_words)
    tile = batch["tile"].to_numpy()
    root = batch["root"].to_numpy()
    new_root = root.copy()
    for start, end in pairwise(
        [0, *np.flatnonzero(tile[1:] != tile[:-1]) + 1, len(batch)]
    ):
        tile_slice = slice(*np.searchsorted(doc_idx, [start, end]))
        intersection = _intersection_sizes(
            doc_idx[tile_slice] - start, shingles[tile_slice], end - start
        )
        union = (
            np.add.outer(intersection.diagonal(), intersection.diagonal())
            - intersection
        )
        adjacency = 100 * intersection >= config.percent * union
        new_root[start:end] = root[start + _lowest_reachable(adjacency)]
    return {"one": root[new_root != root], "other": new_root[new_root != root]}


def _intersection_sizes(
    doc_idx: np.ndarray, shingles: np.ndarray, n_sets: int
) -> np.ndarray:
    """Compute all pairwise intersection sizes by multiplying slices of the incidence matrix."""
    order = np.argsort(shingles)
    doc_idx = doc_idx[order]
    col_idx = np.cumsum(np.diff(shingles[order], prepend=-1) != 0) - 1
    splits = np.flatnonzero(np.diff(col_idx // _SHINGLE_BATCH_SIZE)) + 1
    intersection = np.zeros((n_sets, n_sets), np.int64)
    for rows, columns in zip(
        np.split(doc_idx, splits), np.split(col_idx, splits), strict=True
    ):
        incidence = np.zeros((n_sets, columns[-1] - columns[0] + 1), np.float32)
        incidence[rows, columns - columns[0]] = 1
        intersection += (incidence @ incidence.T).astype(np.int64)
    return intersection


def _lowest_reachable(adjacency: np.ndarray) -> np.ndarray:
    labels = np.arange(len(adjacency))
    while (
        (new_labels := np.where(adjacency, labels, len(adjacency)).min(axis=1)) < labels
    ).any():
        labels = new_labels[new_labels]
    return labels


def _verify_pairs(config: SimilarityConfig, batch: pa.RecordBatch) -> Columns:
    n_pairs = len(batch)
    texts = pa.concat_arrays([batch["one_text"], batch["other_text"]])
    words, starts = _extract_shingles(texts, config.shingle_words)
    doc_idx = words.owner[starts]
    shingles = words.gram_ids(starts, config.shingle_words)
    sizes = distinct_counts(doc_idx, shingles, 2 * n_pairs)
    union = distinct_counts(doc_idx % n_pairs, shingles, n_pairs)
    intersection = sizes[:n_pairs] + sizes[n_pairs:] - union
    return batch.select(["one", "other"]).filter(
        100 * intersection >= config.percent * union
    )
