"""Integrity checks on the master data referenced by fact tables and documents."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatecast.functions.nulls import all_not_null
from gatecast.operators.components import find_connected_components
from gatecast.operators.documents import filter_point_documents
from gatecast.operators.intervals import with_segment_start
from gatecast.operators.joins import skew_join, join_copartitioned
from gatecast.plans.points import compute_validity_steps
from gatecast.sources.schemas import DOCUMENT_TABLES
from gatecast.sources.tables import Tables
from gatecast.sources.workspace import materialize

# Each entry is (ID column, master table, referencing tables).
_FOREIGN_KEYS = (
    (
        "id_mp",
        "meter_points",
        (*DOCUMENT_TABLES, "series_definitions", "meter_point_details"),
    ),
    ("id_series", "series_definitions", ("outage_events",)),
    ("id_fg", "meter_points", ("forecasts",)),
)


def find_orphan_ids(tables: Tables) -> DataFrame:
    """Return foreign key values that have no master row, with their row counts.

    A negative `id_mp` marks a group-level series and does not need a master row.
    """
    violations = (
        _find_foreign_key_violations(tables, *foreign_key)
        for foreign_key in _FOREIGN_KEYS
    )
    return reduce(DataFrame.unionByName, violations).where(
        "id_column != 'id_mp' OR missing_id >= 0"
    )


def find_overlaps_and_gaps(details: DataFrame) -> DataFrame:
    """Find validity period overlaps and gaps that would double-count or drop a point's capacity."""
    steps = compute_validity_steps(details).where("cover != 1 AND until IS NOT NULL")
    kind_changed = F.expr("least(cover, 2) != least(cover_before, 2)")
    return (
        with_segment_start(steps, ["id_mp"], kind_changed)
        .groupBy("id_mp", "stretch_start")
        .agg(
            F.max("until").alias("stretch_end"),
            F.expr("if(max(cover) = 0, 'gap', 'overlap') AS kind"),
            F.max("cover").alias("max_cover"),
        )
    )


def find_connected_groups(documents: DataFrame, points: DataFrame) -> DataFrame:
    """Find connected components of groups that share meter points, directly or transitively.

    Edges link each of a point's groups to the one with the lowest ID, rather than pairwise.
    """
    group_points = documents.select("id_fg", "id_mp").unionByName(
        points.select("id_fg", "id_mp")
    )
    memberships = materialize(
        filter_point_documents(group_points).where(all_not_null("id_fg")).distinct(),
        "memberships",
    )
    min_group_ids = memberships.groupBy("id_mp").agg(F.min("id_fg").alias("home"))
    edges = skew_join(memberships, min_group_ids, ["id_mp"])
    roots = find_connected_components(edges, "id_fg", "home").withColumnRenamed(
        "node", "id_fg"
    )

    groups = edges.groupBy("id_fg").agg(
        F.expr("count_if(id_fg = home) AS n_home_points")
    )
    members = join_copartitioned([groups, roots], ["id_fg"], "left").withColumn(
        "family_id", F.coalesce("root", "id_fg")
    )
    component_sizes = members.groupBy("family_id").agg(
        F.count("*").alias("n_groups"), F.sum("n_home_points").alias("n_points")
    )
    return skew_join(members, component_sizes, ["family_id"]).select(
        "id_fg", *component_sizes.columns
    )


def _find_foreign_key_violations(
    tables: Tables, column: str, master_table: str, source_tables: Sequence[str]
) -> DataFrame:
    references = (
        getattr(tables, name).selectExpr(f"'{name}' AS source_table", column)
        for name in source_tables
    )
    counts = (
        reduce(DataFrame.unionByName, references)
        .groupBy("source_table", column)
        .count()
    )
    master_ids = getattr(tables, master_table).select(column).distinct()
    return join_copartitioned(
        [counts.where(all_not_null(column)), master_ids], [column], "anti"
    ).selectExpr(
        "source_table",
        f"{column} AS missing_id",
        f"'{column}' AS id_column",
        "count AS n_rows",
    )
