"""Read the input tables in a data folder using their declared schemas."""

from collections.abc import Callable
from dataclasses import dataclass, field, replace
from operator import methodcaller
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession

from gatecast.sources import schemas

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True, eq=False)
class Tables:
    """Lazy accessors for the Parquet tables at `<folder>/<name>.parquet`."""

    spark: SparkSession
    folder: str
    steps: tuple[tuple[str, Transform], ...] = field(default=(), kw_only=True)

    def where(self, **conditions: Column) -> Self:
        """Return a copy that filters each named table by the given condition."""
        return self.through(
            **{name: methodcaller("where", c) for name, c in conditions.items()}
        )

    def through(self, **steps: Transform) -> Self:
        """Return a copy that applies the given transform to each named table on read."""
        unknown_tables = sorted(steps.keys() - schemas.TABLES.keys())
        if unknown_tables:
            raise ValueError(f"no such tables: {unknown_tables}")
        return replace(self, steps=(*self.steps, *steps.items()))

    @property
    def forecasts(self) -> DataFrame:
        """Hourly forecasts in kWh per group, provider and type, with a value for each market."""
        return self._read("forecasts", schemas.FORECASTS)

    @property
    def planned_series(self) -> DataFrame:
        """Daily documents of actual availability and grid limits."""
        return self._read("planned_series", schemas.SERIES)

    @property
    def stamped_planned_series(self) -> DataFrame:
        """`planned_series` with the modification timestamp of each slot."""
        return self._read("planned_series", schemas.STAMPED_SERIES)

    @property
    def raw_series(self) -> DataFrame:
        """Daily documents of installed capacity, telemetry power and wind speed."""
        return self._read("raw_series", schemas.SERIES)

    @property
    def metered_series(self) -> DataFrame:
        """Daily documents of metered energy. They arrive late and may be duplicated."""
        return self._read("metered_series", schemas.METERED_SERIES)

    @property
    def stamped_metered_series(self) -> DataFrame:
        """`metered_series` with the modification timestamp of each slot."""
        return self._read("metered_series", schemas.STAMPED_METERED_SERIES)

    @property
    def metered_feed(self) -> DataFrame:
        """Broker messages whose JSON body is a version of a metered document."""
        return self._read("metered_feed", schemas.METERED_FEED)

    @property
    def outage_events(self) -> DataFrame:
        """Announced availability in percent. Each new version of a plan appends rows."""
        return self._read("outage_events", schemas.OUTAGE_EVENTS)

    @property
    def series_definitions(self) -> DataFrame:
        """The meter point and meter type of each event series."""
        return self._read("series_definitions", schemas.SERIES_DEFINITIONS)

    @property
    def meter_points(self) -> DataFrame:
        """Each meter point's current group, status and labels."""
        return self._read("meter_points", schemas.METER_POINTS)

    @property
    def meter_point_details(self) -> DataFrame:
        """Validity periods in which a meter point counts towards its group's capacity."""
        return self._read("meter_point_details", schemas.METER_POINT_DETAILS)

    @property
    def job_requests(self) -> DataFrame:
        """Evaluation job requests from the scheduler, stored as positional arguments."""
        return self._read("job_requests", schemas.JOB_REQUESTS)

    @property
    def imbalance_prices(self) -> DataFrame:
        """Prices per MWh by country and hour. Each correction appends a row."""
        return self._read("imbalance_prices", schemas.IMBALANCE_PRICES)

    def _read(self, name: str, schema: str) -> DataFrame:
        df = self._open(name, schema)
        for table_name, transform in self.steps:
            if table_name == name:
                df = transform(df)
        return df

    def _open(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}.parquet")
