"""Codes, keys and market rules shared by all jobs."""

from dataclasses import dataclass

# Meter types (id_mt) of time-series documents and series definitions.
TELEMETRY_POWER = 1
METERED_ENERGY = 2
WIND_SPEED = 4
AVAILABILITY = 9
GRID_LIMIT = 10
OUTAGE_EVENTS = 11
INSTALLED_CAPACITY = 16

# Forecast types (id_ft). An adjusted median already accounts for availability.
P10 = 1
MEDIAN = 3
P90 = 5
ADJUSTED_MEDIAN = 6
MEDIAN_TYPES = (MEDIAN, ADJUSTED_MEDIAN)

# Meter point statuses (id_status) included in production totals.
ACTIVE_STATUSES = (1, 2, 4)

# Sentinel id_mp for a group-level series.
GROUP_LEVEL = -1

# Default availability, in percent, for a plant with no announcements.
FULLY_AVAILABLE = 100.0

# Market gates. An intraday gate closes at the given local hour of the delivery day; the
# day-ahead gate closes on the previous day, at a time specified in each document.
DAY_AHEAD = "da"
INTRADAY_GATE_HOURS = {"i6": 6, "i8": 8, "i12": 12, "i16": 16, "i18": 18}
GATES = (DAY_AHEAD, *INTRADAY_GATE_HOURS)

# Markets with one to four sessions a day, mapped to the intraday gates that open their later
# sessions and to the forecast column used for trading.
MARKET_GATES = {
    "at": (),
    "i2": ("i12",),
    "i3": ("i8", "i16"),
    "i4": ("i6", "i12", "i18"),
}
MARKET_FORECASTS = {"at": "v_at", "i2": "v_iint2", "i3": "v_iint3", "i4": "v_iint4"}
FORECAST_VALUES = (*MARKET_FORECASTS.values(), "v_baf")

GROUP_HOUR = ("id_fg", "ts_h")
GROUP_DAY = ("id_fg", "utc_day")
POINT_HOUR = ("id_mp", "ts_h")
GROUP_POINT_HOUR = ("id_fg", "id_mp", "ts_h")
GROUP_PROVIDER = ("id_fg", "id_pr")
FEED_KEY = ("id_fg", "id_pr", "id_ft")
FORECAST_KEY = ("id_fg", "ts_h", "id_pr", "id_ft")
DOCUMENT_KEY = ("id_fg", "id_mp", "id_mt", "ts")


@dataclass(frozen=True)
class Variant:
    """A forecast variant to score. Its `name` is the suffix of its error columns."""

    name: str
    forecast: str
    availability: str | None = None

    @property
    def columns(self) -> tuple[str, ...]:
        return (
            (self.forecast, self.availability)
            if self.availability
            else (self.forecast,)
        )


# The best available forecast is scored as delivered; the others use their tradable values.
VARIANTS = (
    Variant("baf", "v_baf"),
    Variant("da", "forecast_at", "availability_at"),
    Variant("i2", "forecast_i2", "availability_i2"),
    Variant("i3", "forecast_i3", "availability_i3"),
    Variant("i4", "forecast_i4", "availability_i4"),
)


@dataclass(frozen=True)
class TimingQuirks:
    """Flags for two timing quirks present in published results. Both are enabled by default."""

    hour_at_slot_end: bool = True
    """Label each availability hour by its first slot's end, shifting hourly data an hour ahead."""
    slot_per_hour: bool = True
    """Offset each successive slot of a metered hour by one more full hour."""


NO_TIMING_QUIRKS = TimingQuirks(hour_at_slot_end=False, slot_per_hour=False)
