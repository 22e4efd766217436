"""Streaming jobs that consume JSON messages from the broker."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatecast.domain import DOCUMENT_KEY
from gatecast.functions.instants import HOUR, micros_between, utc_day
from gatecast.sources.feed import ACCEPTED, Quarantine, accepted, check_messages
from gatecast.sources.keyed import AccumulatingTable, KeyedTable
from gatecast.sources.tables import Tables
from gatecast.sources.workspace import materialize
from gatecast.streaming.job import StreamJob

# Length of the feed monitoring window, which slides by one hour.
WINDOW_LENGTH = "6 hours"

# A message is late if the delay between document modification and publication exceeds this.
ALLOWED_LATENESS = HOUR

_DOCUMENT_KEY_SCHEMA = "id_fg bigint, id_mp bigint, id_mt int, ts timestamp"
_VERSIONS_SCHEMA = (
    f"{_DOCUMENT_KEY_SCHEMA}, message_id bigint, last_m timestamp, total_kwh double"
)
_REVISIONS_SCHEMA = f"""
    {_DOCUMENT_KEY_SCHEMA}, n_versions bigint, message_id bigint, last_m timestamp,
    first_kwh double, latest_kwh double
"""
_MESSAGES_SCHEMA = """
    message_id bigint, published_at timestamp, is_rejected boolean, is_late boolean,
    n_deliveries bigint, is_new boolean
"""
_WINDOWS_SCHEMA = """
    window_start timestamp, n_deliveries bigint, n_messages bigint, n_rejected bigint, n_late bigint
"""


class FeedRevisions(StreamJob):
    """Track each document's latest version and revision statistics, regardless of arrival order."""

    def __init__(self, tables: Tables, path: str) -> None:
        super().__init__(tables, path)
        self.quarantine = Quarantine(self.spark, f"{path}/quarantine")
        by_day = utc_day("ts")
        self._versions = AccumulatingTable(
            self.spark,
            f"{path}/versions",
            _VERSIONS_SCHEMA,
            by_day,
            lambda df: df.distinct(),
        )
        self._revisions = KeyedTable(
            self.spark, f"{path}/revisions", _REVISIONS_SCHEMA, by_day, DOCUMENT_KEY
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        validated_df = materialize(check_messages(batch_df).drop("vals"), "checked")
        self.quarantine.add_rejected(validated_df)
        self._versions.add(accepted(validated_df), batch_id)

        version = F.struct("last_m", "message_id", "total_kwh")
        first_version = F.min(version)
        latest_version = F.max(version)
        revisions_df = (
            self._versions.last_touched(*DOCUMENT_KEY)
            .groupBy(*DOCUMENT_KEY)
            .agg(
                F.count("*").alias("n_versions"),
                latest_version["message_id"].alias("message_id"),
                latest_version["last_m"].alias("last_m"),
                first_version["total_kwh"].alias("first_kwh"),
                latest_version["total_kwh"].alias("latest_kwh"),
            )
        )
        self._revisions.put(revisions_df, batch_id)

    def result(self) -> DataFrame:
        return self._revisions.read()


class FeedHealth(StreamJob):
    """Track feed volume, redeliveries, rejections and late messages over sliding windows."""

    def __init__(self, tables: Tables, path: str) -> None:
        super().__init__(tables, path)
        self._messages = AccumulatingTable(
            self.spark,
            f"{path}/messages",
            _MESSAGES_SCHEMA,
            utc_day("published_at"),
            _filter_new_messages,
        )
        self._windows = AccumulatingTable(
            self.spark,
            f"{path}/windows",
            _WINDOWS_SCHEMA,
            utc_day("window_start"),
            _sum_by_window,
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self._messages.log.has_batch(batch_id):
            self._messages.add(self._arrivals(batch_df), batch_id)
        window = F.window("published_at", WINDOW_LENGTH, slideDuration="1 hour")
        window_counts_df = (
            self._messages.log.last_rows()
            .groupBy(window["start"].alias("window_start"))
            .agg(
                F.sum("n_deliveries").alias("n_deliveries"),
                F.expr("count_if(is_new) AS n_messages"),
                F.expr("count_if(is_new AND is_rejected) AS n_rejected"),
                F.expr("count_if(is_new AND is_late) AS n_late"),
            )
        )
        self._windows.add(window_counts_df, batch_id)

    def result(self) -> DataFrame:
        return self._windows.read()

    def _arrivals(self, batch_df: DataFrame) -> DataFrame:
        """Validate a batch's messages and flag those not seen in earlier batches as `is_new`."""
        incoming_df = check_messages(batch_df).select(
            "message_id",
            "published_at",
            "n_deliveries",
            (F.col("verdict") != ACCEPTED).alias("is_rejected"),
            (micros_between("last_m", "published_at") > ALLOWED_LATENESS).alias(
                "is_late"
            ),
        )
        incoming_df = materialize(incoming_df, "checked")
        partitions = self._messages.log.partitions_of(incoming_df)
        ids_df = incoming_df.select("message_id")
        seen_df = self._messages.read(partitions, ids_df).selectExpr(
            "message_id", "false AS is_new"
        )
        return incoming_df.join(seen_df, "message_id", "left").fillna(True, "is_new")


def _filter_new_messages(messages_df: DataFrame) -> DataFrame:
    return messages_df.where("is_new")


def _sum_by_window(windows_df: DataFrame) -> DataFrame:
    return windows_df.groupBy("window_start").agg(
        *(F.sum(c).alias(c) for c in windows_df.columns[1:])
    )
