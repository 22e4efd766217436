"""Point-in-time filtering of captures against the blocklists and allowlists active at fetch time.

Each list is a change log with columns `list_name`, `pattern`, `action`, `listed_at` and
`expires_at`. A pattern is a host with an optional path, and also matches subdomains and subpaths.
An action is `block`, `allow`, or `remove`, which deletes the pattern from its list.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatecast.functions.instants import day_number
from gatecast.llm.corpus import materialize_and_release_shuffles
from gatecast.operators.joins import join_intervals_by_day, skew_join
from gatecast.operators.ordered import apply_blocked_window, lead

# In ascending order of precedence, used to break ties between entries.
ACTIONS = ("remove", "allow", "block")

_CAPTURE_KEY = ["url", "fetched_at"]
_MAX_TIMESTAMP = "timestamp'9999-12-31 00:00:00Z'"

# Matches an optional scheme and userinfo, the host (group 1), an optional port and the path (2).
_URL_PATTERN = r"^\s*(?:(?:[A-Za-z][\w+.-]*:)?//)?(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)(?::\d*)?([^?#\s]*)"


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Build the [`valid_from`, `valid_to`) intervals of each `action` per list and `pattern`.

    An entry is valid until it expires or is superseded by a later one for the same list and
    pattern. Patterns are normalized. Entries without a host, a timestamp or a known action are
    dropped, duplicates are removed, and a null `list_name` is treated as an empty string.
    """
    valid_entries = entries.select(
        F.coalesce("list_name", F.lit("")).alias("list_name"),
        _build_pattern(_host_labels("pattern"), _path_segments("pattern")).alias(
            "pattern"
        ),
        F.col("listed_at").alias("valid_from"),
        F.array_position(F.lit(list(ACTIONS)), F.col("action")).alias("precedence"),
        F.coalesce("expires_at", F.expr(_MAX_TIMESTAMP)).alias("expires_at"),
        "action",
    ).where("precedence > 0 AND valid_from IS NOT NULL AND pattern RLIKE '^[^/]'")
    key_cols = ["list_name", "pattern"]
    changes = valid_entries.groupBy(*key_cols, "valid_from").agg(
        F.max(F.struct("precedence", "expires_at", "action")).alias("entry")
    )
    day = day_number("valid_from")
    return (
        apply_blocked_window(
            changes, key_cols, "valid_from", day, next=lead("valid_from")
        )
        .selectExpr(
            *key_cols,
            "entry.action",
            "valid_from",
            "least(next, entry.expires_at) AS valid_to",
        )
        .where("action != 'remove' AND valid_from < valid_to")
    )


def classify_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Classify each `url` as of its `fetched_at`, adding a `verdict` and a `kept` flag.

    Active entries are ranked by longest host, then longest path, then `block` over `allow`, then
    list name descending. `list_name`, `pattern` and `valid_from` identify the best match, and the
    verdict is its action, or `unlisted` if nothing matches. Captures without a host are `invalid`
    and those without a fetch time are `undated`. `kept` is true only for `allow` and `unlisted`.
    """
    intervals = materialize_and_release_shuffles(
        build_validity_intervals(entries), "intervals"
    )
    lookup_keys = captures.select(_CAPTURE_KEY).dropna().distinct()
    lookup_keys = lookup_keys.withColumn(
        "pattern", F.explode(_covering_patterns(intervals))
    )
    active_matches = join_intervals_by_day(
        lookup_keys, intervals, ["pattern"], "fetched_at", "valid_from", "valid_to"
    ).where("valid_from <= fetched_at AND fetched_at < valid_to")
    specificity = F.length(F.substring_index("pattern", "/", 1)), F.length("pattern")
    entry_cols = ["list_name", "pattern", "valid_from"]
    best_matches = (
        active_matches.groupBy(_CAPTURE_KEY)
        .agg(F.max(F.struct(*specificity, "action", *entry_cols)).alias("entry"))
        .selectExpr(
            *_CAPTURE_KEY,
            "entry.action AS verdict",
            *(f"entry.{name}" for name in entry_cols),
        )
    )
    verdict = (
        F.when(F.coalesce(F.array_size(_host_labels("url")), F.lit(0)) == 0, "invalid")
        .when(F.col("fetched_at").isNull(), "undated")
        .otherwise(F.coalesce("verdict", F.lit("unlisted")))
    )
    return (
        skew_join(
            captures.drop("verdict", *entry_cols), best_matches, _CAPTURE_KEY, "left"
        )
        .withColumn("verdict", verdict)
        .withColumn("kept", F.col("verdict").isin("allow", "unlisted"))
    )


def _covering_patterns(intervals: DataFrame) -> Column:
    """Return the patterns matching `url`, bounded by the host and path depths in the lists."""
    n_labels = F.size(_host_labels("pattern"))
    n_segments = F.size(_path_segments("pattern"))
    bounds = intervals.agg(F.min(n_labels), F.max(n_labels), F.max(n_segments)).first()
    min_labels, max_labels, max_segments = (F.lit(bound or 0) for bound in bounds)
    labels = _host_labels("url")
    segments = _path_segments("url")

    def build_host_patterns(n: Column) -> Column:
        host = F.slice(labels, -n, n)
        depths = F.sequence(F.lit(0), F.least(max_segments, F.size(segments)))
        return F.transform(
            depths, lambda depth: _build_pattern(host, F.slice(segments, 1, depth))
        )

    label_counts = F.filter(
        F.sequence(min_labels, max_labels), lambda n: n.between(1, F.size(labels))
    )
    return F.flatten(F.transform(label_counts, build_host_patterns))


def _host_labels(url_col: str) -> Column:
    return F.array_remove(
        F.split(F.lower(F.regexp_extract(url_col, _URL_PATTERN, 1)), r"\."), ""
    )


def _path_segments(url_col: str) -> Column:
    return F.array_remove(F.split(F.regexp_extract(url_col, _URL_PATTERN, 2), "/"), "")


def _build_pattern(labels: Column, segments: Column) -> Column:
    return F.concat_ws("/", F.array_join(labels, "."), segments)
