"""Queries that run the streaming jobs by replaying a data folder's tables as streams."""

from pyspark.sql import DataFrame, SparkSession

from gatecast.sources.tables import Tables
from gatecast.streaming.feed import FeedHealth, FeedRevisions
from gatecast.streaming.outages import DayAheadAvailability
