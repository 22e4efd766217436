"""Meter point master data: status, labels and validity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatecast.domain import ACTIVE_STATUSES
from gatecast.functions.nulls import all_not_null
from gatecast.operators.intervals import sweep_line

LABELS = ("country", "client", "mp_class")
LABEL_TERMINATOR = "|"


def filter_active_points(points: DataFrame) -> DataFrame:
    """Keep meter points with an active status. Only these count toward production."""
    return points.where(F.col("id_status").isin(*ACTIVE_STATUSES))


def get_group_labels(points: DataFrame) -> DataFrame:
    """Return the distinct label combinations of each group's active points.

    Each label is suffixed with `LABEL_TERMINATOR`.
    """
    labels = (F.concat(label, F.lit(LABEL_TERMINATOR)).alias(label) for label in LABELS)
    return filter_active_points(points).select("id_fg", *labels).distinct()


def compute_validity_steps(details: DataFrame) -> DataFrame:
    """Split each point's validity periods into disjoint intervals from `at` to `until`.

    `cover` is the number of periods that overlap the interval.
    """
    periods = details.where(
        all_not_null("id_mp") & (F.col("start_validity") < F.col("end_validity"))
    )
    return sweep_line(periods, ["id_mp"], "start_validity", "end_validity")
