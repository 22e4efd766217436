"""Near-duplicate line removal using an exact set-similarity join in Spark SQL.

The join follows Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008).
With each line's words sorted by ascending frequency, two similar lines must share a word in their
prefixes and pass the positional and length filters. A bitmap filter (Sandes et al., 2017) prunes
most remaining false positives within the join, and the candidates are verified on the actual words.

A line needs only one earlier match. Exact duplicates are matched by SHA-256 digest. Other lines
are first compared with a few likely candidates, and only those still unmatched probe the index.
The cost is therefore linear in the number of exact and near duplicates of a frequent line.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce
from itertools import pairwise
from math import ceil
from operator import or_

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatecast.llm.corpus import deduplicate_by_doc_id, materialize_and_release_shuffles
from gatecast.operators.joins import skew_join
from gatecast.operators.sieve import apply_bloom_filter

_LINE_KEY = ["doc_id", "line_no"]
_MATCH_KEY = ["match_doc_id", "match_line_no"]

# Lines with more distinct words than this use four 64-bit bitmaps, since one would saturate.
_NARROW_BITMAP_WORDS = 96
_BITMAPS = ["bits0", "bits1", "bits2", "bits3"]
_QUARTER_BOUNDS = (-(2**62), 0, 2**62)

# Each word is encoded as an integer: its frequency class, followed by this many bits of its hash.
_HASH_BITS = 57
_DIGEST_BYTES = 16

# Words in this frequency class or higher occur more than 600 times.
_COMMON_CLASS = 14

# Packing several counters under one grouping key keeps each task's hash table small.
_COUNTERS_PER_ROW = 16

# Bits per counter when two are packed into a double's significand. A double sum cannot overflow.
_COUNT_BITS = 26


def remove_similar_lines(
    docs: DataFrame, percent: int = 80, counters: int = 2**20, passes: int = 2
) -> DataFrame:
    """Remove the lines identified by `find_duplicate_lines` from each document.

    Adds `n_lines` (the input line count), `n_removed` and `removed_lines` (their line numbers).
    Other lines are unchanged. A null text stays null and has no lines; an empty text has one.
    """
    docs = deduplicate_by_doc_id(docs)
    removed_by_doc = (
        _find_matches(docs.select("doc_id", "text"), percent, counters, passes)
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_set("line_no")).alias("removed_lines"))
    )
    removed_line_nos = F.coalesce("removed_lines", F.array().cast("array<int>"))

    def join_remaining_lines(lines: Column) -> Column:
        line_nos = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), removed_line_nos
        )
        return F.array_join(F.transform(line_nos, lambda line_no: lines[line_no]), "\n")

    # The single-element array makes Spark split each text once instead of once per line.
    deduplicated_text = F.transform(
        F.array(F.split("text", "\n")), join_remaining_lines
    )[0]
    n_newlines = F.octet_length("text") - F.octet_length(F.replace("text", F.lit("\n")))
    return (
        docs.drop("removed_lines")
        .join(removed_by_doc.hint("merge"), "doc_id", "left")
        .withColumns(
            {
                "text": F.when(
                    F.col("removed_lines").isNull(), F.col("text")
                ).otherwise(deduplicated_text),
                "n_lines": F.coalesce(n_newlines + 1, F.lit(0)).cast("long"),
                "n_removed": F.size(removed_line_nos).cast("long"),
                "removed_lines": removed_line_nos,
            }
        )
    )


def find_duplicate_lines(
    docs: DataFrame, percent: int = 80, counters: int = 2**20, passes: int = 2
) -> DataFrame:
    """Return each duplicate `doc_id, line_no` with an earlier match: `match_doc_id, match_line_no`.

    Lines are split on line feeds, numbered from 0, and ordered by `doc_id, line_no`. Two lines
    match if the Jaccard similarity of their word sets is at least `percent`, even if the earlier
    line is itself a duplicate. Blank lines never match.

    Word frequencies over all lines are counted in `counters` hash buckets, which bounds the size
    of the lookup table sent to each task. The join is split into `passes`, each over one shard of
    the words, to reduce peak scratch space. Neither parameter affects which lines are found.
    """
    texts = deduplicate_by_doc_id(docs).select("doc_id", "text")
    matches = _find_matches(texts, percent, counters, passes)
    return (
        matches.groupBy(_LINE_KEY)
        .agg(F.min(F.struct(_MATCH_KEY)).alias("m"))
        .select(*_LINE_KEY, "m.*")
    )


def _find_matches(
    texts: DataFrame, percent: int, counters: int, passes: int
) -> DataFrame:
    if not 0 < percent <= 100 or min(counters, passes) < 1:
        raise ValueError(
            "percent must be from 1 to 100, and counters and passes positive"
        )
    lines = texts.select(
        "doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    # Fast path: most lines start with a word, which a comparison detects without decoding them.
    non_blank_lines = lines.where((F.col("line") >= "!") | F.col("line").rlike(r"\S"))
    with _persisted_on_disk(
        _build_line_signatures(non_blank_lines, percent, counters)
    ) as signatures:
        versions = materialize_and_release_shuffles(_versions(signatures), "versions")
        near_duplicates = _verified(_look_alikes(versions, percent), texts, percent)
        initial_matches = materialize_and_release_shuffles(
            _copies(signatures, versions).union(near_duplicates), "matches"
        )

        matched_lines = initial_matches.groupBy(_LINE_KEY).agg(
            F.bool_or("is_copy").alias("is_copy")
        )
        # Skip indexing lines with the same word set as an earlier line, which has the same matches.
        flagged_lines = signatures.drop("digest", "looks").join(
            matched_lines, _LINE_KEY, "left"
        )
        indexed_lines = materialize_and_release_shuffles(
            flagged_lines.where("is_copy IS NOT TRUE"), "lines"
        )
    candidates_by_shard = (
        _find_candidate_pairs(indexed_lines, percent, shard_id, passes)
        for shard_id in range(passes)
    )
    candidates = reduce(
        DataFrame.union,
        (
            materialize_and_release_shuffles(shard, "candidates")
            for shard in candidates_by_shard
        ),
    )
    return initial_matches.union(_verified(candidates.distinct(), texts, percent))


@contextmanager
def _persisted_on_disk(df: DataFrame) -> Iterator[DataFrame]:
    """Persist `df` on executor disks. This copies arrays whole; Parquet encodes each element."""
    df.persist(StorageLevel.DISK_ONLY)
    try:
        # Populate the cache eagerly, since two scans in one query could both compute a partition.
        df.count()
        yield df
    finally:
        df.unpersist(blocking=True)


def _pieces(line_col: str) -> Column:
    """Tokenize a line, keeping empty tokens. Splitting on a literal space is 4x as fast as regex."""
    needs_normalization = reduce(
        or_, (F.col(line_col).contains(char) for char in "\t\x0b\x0c\r")
    )
    normalized = F.when(
        needs_normalization, F.regexp_replace(line_col, r"\s+", " ")
    ).otherwise(F.col(line_col))
    return F.split(normalized, " ")


def _counter_index_sql(hash_sql: str, counters: int) -> str:
    """Return SQL mapping a word hash to a counter. Powers of two use a mask to avoid division."""
    is_power_of_two = counters.bit_count() == 1
    return (
        f"{hash_sql} & {counters - 1}"
        if is_power_of_two
        else f"pmod({hash_sql}, {counters})"
    )


def _frequency_classes(lines: DataFrame, counters: int) -> Column:
    """Return an array with each counter's log-scaled word count in the high bits of a long.

    If a row's total exceeds the capacity of one counter, all its counters fall back to that total.
    """
    row_width = _COUNTERS_PER_ROW
    n_sums = _COUNTERS_PER_ROW // 2
    count_limit = 2**_COUNT_BITS
    sum_cols = [f"sum{i}" for i in range(n_sums)]
    zeros = [F.lit(0)] * (n_sums + 1)
    zero_counts = lines.sparkSession.range(ceil(counters / row_width)).select(
        "id", *zeros
    )
    # The low bits of a counter index select the sum column; the next bit selects its low or high half.
    bit_offset = (
        f"int(counter & {n_sums - 1}) + {_COUNT_BITS} * bit_count(counter & {n_sums})"
    )
    sum_exprs = (
        f"sum(double(shiftright(hit, {i}) & {count_limit + 1})) AS sum{i}"
        for i in range(n_sums)
    )
    # Add the zero counts after aggregating, since an earlier union would make Spark buffer every word.
    counts = (
        lines.select(F.explode(_pieces("line")).alias("word"))
        .where("word != ''")
        .selectExpr(f"{_counter_index_sql('xxhash64(word)', counters)} AS counter")
        .selectExpr(
            f"counter div {row_width} AS row", f"shiftleft(1L, {bit_offset}) AS hit"
        )
        .groupBy("row")
        .agg(F.count("*").alias("total"), *map(F.expr, sum_exprs))
        .union(zero_counts)
    )
    unpacked_counts = (
        f"if(sum(total) < {count_limit}, bigint(sum({sum_col})) {op} {count_limit}, sum(total))"
        for op in ("%", "div")
        for sum_col in sum_cols
    )
    classes = (
        F.expr(f"least(floor(1.5 * log2({count} + 1)), 63)")
        for count in unpacked_counts
    )
    shifted_classes = F.array(
        *(F.shiftleft(freq_class, _HASH_BITS) for freq_class in classes)
    )
    class_rows = counts.groupBy("row").agg(shifted_classes.alias("classes"))
    lookup_table = class_rows.agg(
        F.sort_array(F.collect_list(F.struct("row", "classes"))).alias("rows")
    )
    return lookup_table.select(F.flatten("rows.classes")).scalar()


def _build_line_signatures(lines: DataFrame, percent: int, counters: int) -> DataFrame:
    """Compute each line's filter inputs: its word set `size`, `prefix` of rarest words and bitmaps.

    Words are encoded as hashes with the frequency class in the high bits, so rare words sort first.
    `looks` holds blocking keys that near duplicates tend to share: a hash of the words just after
    the prefix, since edits introduce rare words, and each common word in the prefix, since only
    those can skew the index.
    """
    counter_index = _counter_index_sql("h", counters)
    encoded_word = f"coalesce(classes[{counter_index}] | shiftrightunsigned(h, {64 - _HASH_BITS}), 0)"
    # Expressions inside `transform` are interpreted (no codegen), so keep array functions outside.
    hashes = F.array_distinct(
        F.transform(_pieces("line"), lambda word: F.xxhash64(word))
    )
    # Shift distances are taken modulo 64, and `hash` produces an int faster than a cast.
    toggle_bit_sql = "bits ^ shiftleft(1L, hash(h))"
    bitmaps = (
        F.expr(
            f"aggregate(get(parts, {i}), 0L, (bits, h) -> {toggle_bit_sql}) AS {name}"
        )
        for i, name in enumerate(_BITMAPS)
    )
    encoded_lines = (
        lines.withColumn(
            "digest", F.unhex(F.substring(F.sha2("line", 256), 1, 2 * _DIGEST_BYTES))
        )
        .withColumn("hashes", F.array_remove(hashes, F.xxhash64(F.lit(""))))
        .transform(_with_hash_parts)
        .withColumn("classes", _frequency_classes(lines, counters))
        .withColumn("ranked", F.expr(f"transform(hashes, h -> {encoded_word})"))
        .select(*_LINE_KEY, "digest", F.sort_array("ranked").alias("words"), *bitmaps)
    )
    prefix_length = f"size(words) - int(({percent}L * size(words) + 99) div 100) + 1"
    common_threshold = f"{_COMMON_CLASS << _HASH_BITS}L"
    common_prefix_words = (
        f"if(element_at(words, {prefix_length}) < {common_threshold}, array(),"
        f" filter(slice(words, 1, {prefix_length}), w -> w >= {common_threshold}))"
    )
    return encoded_lines.selectExpr(
        *_LINE_KEY,
        "digest",
        "bigint(size(words)) AS size",
        f"slice(words, 1, {prefix_length}) AS prefix",
        f"concat({common_prefix_words}, array(xxhash64(slice(words, {prefix_length}, 4)))) AS looks",
        "bits0 ^ coalesce(bits1 ^ bits2 ^ bits3, 0) AS bits0",
        *_BITMAPS[1:],
    )


def _with_hash_parts(lines: DataFrame) -> DataFrame:
    """Split `hashes` into `parts`, one per bitmap: a single part, or four ranges for long lines.

    Sorting the range bounds in with the hashes finds the split points without a per-word predicate.
    """
    bounds = [F.lit(bound).cast("long") for bound in _QUARTER_BOUNDS]
    is_wide = F.size("hashes") > _NARROW_BITMAP_WORDS
    hashes_with_bounds = F.when(
        is_wide, F.sort_array(F.concat("hashes", F.array(*bounds)))
    )
    bound_positions = (F.array_position("fenced", bound) for bound in bounds)
    slice_ranges = pairwise([F.lit(0), *bound_positions, F.size("fenced") + 1])
    quarters = F.array(
        *(F.slice("fenced", low + 1, high - low - 1) for low, high in slice_ranges)
    )
    parts = F.when(is_wide, quarters).otherwise(F.array("hashes"))
    return (
        lines.withColumn("fenced", hashes_with_bounds)
        .withColumn("parts", parts)
        .drop("fenced")
    )


def _versions(signatures: DataFrame) -> DataFrame:
    """Return the `first` occurrence and `n_lines` count per distinct line and blocking key (`look`).

    Most keys occur only once and produce no pairs, so a Bloom filter drops them before sorting.
    Exact duplicates share all their keys, so none of theirs are dropped.
    """
    keyed_lines = signatures.select("*", F.posexplode("looks").alias("look_no", "look"))
    shared_keys = keyed_lines.groupBy("look").count().where("count > 1").select("look")
    return (
        apply_bloom_filter(keyed_lines, ["look"], shared_keys)
        .groupBy("look", "look_no", "digest", "size", "bits0")
        .agg(F.min(F.struct(_LINE_KEY)).alias("first"), F.count("*").alias("n_lines"))
    )


def _copies(signatures: DataFrame, versions: DataFrame) -> DataFrame:
    """Match each exact duplicate line to its first occurrence."""
    duplicate_groups = versions.where("n_lines > 1 AND look_no = 0")
    return (
        apply_bloom_filter(signatures, ["digest"], duplicate_groups.select("digest"))
        .join(duplicate_groups, "digest")
        .where(F.col("first") < F.struct(_LINE_KEY))
        .select(*_LINE_KEY, "first.*", F.lit(True))
        .toDF(*_LINE_KEY, *_MATCH_KEY, "is_copy")
    )


def _look_alikes(versions: DataFrame, percent: int) -> DataFrame:
    """Pair each distinct line with the representative lines of its blocking keys.

    These are the earliest line and the most frequent one, from which the others likely derive.
    """
    keyed_lines = versions.select("first", "size", "bits0", "n_lines", "look")
    earliest, most_frequent = (
        F.min(F.struct(precedence.alias("precedence"), "first", "size", "bits0"))
        for precedence in (F.lit(0).cast("long"), -F.col("n_lines"))
    )
    representatives = (
        keyed_lines.groupBy("look")
        .agg(
            F.array(earliest, most_frequent).alias("models"),
            F.count("*").alias("n_versions"),
        )
        .where("n_versions > 1")
        .select("look", F.explode(F.array_distinct("models")).alias("model"))
    )
    distance_lower_bound = (
        "greatest(abs(size - model.size), bit_count(bits0 ^ model.bits0))"
    )
    candidates = skew_join(keyed_lines, representatives, ["look"]).where(
        f"{100 + percent} * {distance_lower_bound} <= {100 - percent} * (size + model.size)"
    )
    pairs = candidates.where("model.first < first").select("first.*", "model.first.*")
    return materialize_and_release_shuffles(
        pairs.toDF(*_LINE_KEY, *_MATCH_KEY).distinct(), "candidates"
    )


def _find_candidate_pairs(
    indexed_lines: DataFrame, percent: int, shard_id: int, passes: int
) -> DataFrame:
    """Return the pairs in one word shard that pass all filters, probing with unmatched lines only."""
    postings = indexed_lines.select(
        *_LINE_KEY,
        "size",
        *_BITMAPS,
        F.col("is_copy").isNull().alias("open"),
        F.posexplode("prefix").alias("position", "word"),
    ).where(f"pmod(word, {passes}) = {shard_id}")
    # If both lines are unmatched (`open`), the larger probes, so the smaller can index a shorter prefix.
    in_short_prefix = f"{100 + percent} * (size - position) >= {2 * percent} * size"
    index = postings.where(f"NOT open OR {in_short_prefix}")

    y_earlier = "(y.doc_id < x.doc_id OR y.doc_id = x.doc_id AND y.line_no < x.line_no)"
    probe_order_filter = (
        f"if(y.open AND y.size != x.size, y.size < x.size, {y_earlier})"
    )
    length_filter = (
        f"100 * least(x.size, y.size) >= {percent} * greatest(x.size, y.size)"
    )
    positional_filter = (
        f"{100 + percent} * least(x.size - x.position, y.size - y.position)"
        f" >= {percent} * (x.size + y.size)"
    )
    folded_xor, *part_xors = (f"(x.{name} ^ y.{name})" for name in _BITMAPS)
    wide_distance = " + ".join(
        f"bit_count({part_xor})"
        for part_xor in (" ^ ".join([folded_xor, *part_xors]), *part_xors)
    )
    bitmap_filter = (
        f"{100 + percent} * coalesce({wide_distance}, bit_count({folded_xor}))"
        f" <= {100 - percent} * (x.size + y.size)"
    )
    join_condition = " AND ".join(
        [
            "x.word = y.word",
            length_filter,
            positional_filter,
            bitmap_filter,
            probe_order_filter,
        ]
    )
    later_key, earlier_key = (
        [
            f"if({y_earlier}, {then_alias}.{name}, {else_alias}.{name})"
            for name in _LINE_KEY
        ]
        for then_alias, else_alias in ("xy", "yx")
    )
    return (
        postings.where("open")
        .alias("x")
        .join(index.alias("y").hint("merge"), F.expr(join_condition))
        .selectExpr(*later_key, *earlier_key)
        .toDF(*_LINE_KEY, *_MATCH_KEY)
        .distinct()
    )


def _verified(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Return the pairs that meet the Jaccard threshold, with `is_copy` marking equal word sets."""
    line_keys = pairs.select(_LINE_KEY).union(pairs.select(_MATCH_KEY))
    line_nos_by_doc = line_keys.groupBy("doc_id").agg(
        F.collect_set("line_no").alias("numbers")
    )
    texts = apply_bloom_filter(texts, ["doc_id"], line_keys.select("doc_id"))
    # Exploding a single-element array makes Spark evaluate it once instead of once per reference.
    lines = (
        texts.join(line_nos_by_doc.hint("merge"), "doc_id")
        .withColumn("lines", F.explode(F.array(F.split("text", "\n"))))
        .withColumn("line_no", F.explode("numbers"))
        .selectExpr(*_LINE_KEY, "lines[line_no] AS line")
    )
    line_words, match_words = (
        F.array_remove(F.array_distinct(_pieces(line_col)), "")
        for line_col in ("line", "match_line")
    )
    intersection_size = F.expr("bigint(array_size(array_intersect(sets[0], sets[1])))")
    return (
        pairs.join(lines.toDF(*_MATCH_KEY, "match_line").hint("merge"), _MATCH_KEY)
        .join(lines.hint("merge"), _LINE_KEY)
        .withColumn("same", F.col("line") == F.col("match_line"))
        .withColumn(
            "sets",
            F.explode(
                F.array(F.when(~F.col("same"), F.array(line_words, match_words)))
            ),
        )
        .withColumn("common", F.explode(F.array(intersection_size)))
        .withColumn(
            "total", F.expr("bigint(array_size(sets[0])) + array_size(sets[1])")
        )
        .where(f"same OR 100 * common >= {percent} * (total - common)")
        .selectExpr(*_LINE_KEY, *_MATCH_KEY, "same OR 2 * common = total AS is_copy")
    )
