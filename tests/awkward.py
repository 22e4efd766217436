"""Small synthetic tables with a high rate of edge cases and invalid data.

IDs, timestamps and values come from tiny ranges, so ties, duplicates and boundary values are common.
Every nullable field is sometimes null, and some series do not start on the hour.
"""

import random
from datetime import datetime, timedelta

from tests.rows import HOUR_MS, make_job_args, at_hour, message, make_message_body

DAYS = range(-2, 12)
POINTS = range(8)
GROUPS = range(1, 5)


def generate_edge_case_rows(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = _RowGenerator(seed)
    return {
        "forecasts": rng.with_repeats(rng.forecasts()),
        "planned_series": rng.documents({9: [0, 50, 100], 10: [2, 10, 30]}),
        "raw_series": rng.documents(
            {16: [0, 40, 64], 1: [0, 7, 21, 40], 4: [1, 2.25, 3, 5, 8]}
        ),
        "metered_series": rng.documents(
            {2: [-1, 0, 0, 5, 12, 40, 64, 400]}, metered=True
        ),
        "metered_feed": rng.with_repeats([rng.message(n) for n in range(150)]),
        "outage_events": rng.with_repeats([rng.event() for _ in range(350)]),
        "series_definitions": [rng.definition(n) for n in range(12)],
        "meter_points": [rng.point(n) for n in POINTS[:-1]],
        "meter_point_details": rng.with_repeats([rng.validity() for _ in range(30)]),
        "job_requests": [
            {"request_id": 2, "args": make_job_args(24, 72, since=48)},
            {"request_id": 1, "args": make_job_args(0, 48)},
        ],
        "imbalance_prices": [rng.price(n) for n in range(3000)],
    }


class _RowGenerator(random.Random):
    def pick(self, *options):
        return self.choice(options)

    def mostly(self, default, *alternatives):
        return default if self.random() < 0.9 else self.choice(alternatives)

    def or_null(self, value):
        return value if self.random() < 0.97 else None

    def holed(self, **fields) -> dict:
        return {name: self.or_null(value) for name, value in fields.items()}

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 8)
        self.shuffle(rows)
        return rows

    def near(self, hours: float) -> datetime:
        return at_hour(hours) + timedelta(
            seconds=self.pick(0, 0, 0, 0.5, -0.5, 1, 1800)
        )

    def forecasts(self) -> list[dict]:
        feeds = [(group, 1, kind) for group in GROUPS for kind in (3, 6)]
        feeds += [(1, provider, 3) for provider in range(2, 6)] + [(2, 2, 3), (9, 1, 3)]
        feeds += [(1, 1, 1), (1, 1, 5)]
        return [
            self.forecast(*feed, 24 * day + hour)
            for feed in feeds
            for day in DAYS
            for _ in range(self.mostly(1, 0, 2))
            for hour in range(24)
        ]

    def forecast(self, group: int, provider: int, kind: int, hour: int) -> dict:
        value_columns = ("v_at", "v_iint2", "v_iint3", "v_iint4", "v_baf")
        values = {
            name: self.mostly(self.randrange(0, 120, 8), 0, -999)
            for name in value_columns
        }
        ts_h = at_hour(hour + self.mostly(0, 0.5))
        return self.holed(
            id_fg=group, ts_h=ts_h, hour_no=1, id_pr=provider, id_ft=kind, **values
        )

    def documents(
        self, values_by_kind: dict[int, list[float]], metered: bool = False
    ) -> list[dict]:
        documents = [
            self.holed(
                id_fg=self.mostly(GROUPS[point % 4], 1, GROUPS[point // 2]),
                id_mp=self.mostly(point, -1, 0),
                id_mt=kind,
                ts=at_hour(24 * day + self.mostly(0, 0.5, 0.5, 5)),
                gr=self.pick(60, 30, 15),
                lat_fg=self.pick(10, 12) * HOUR_MS,
                offset_ms=int(self.pick(1, 1, 2, -5, 5.5) * HOUR_MS),
                last_m=at_hour(24 * (day + self.randrange(4))),
                vals={"v": self.or_null(self.hours(values_by_kind[kind], metered))},
            )
            for kind in values_by_kind
            for point in POINTS
            for day in DAYS
            for _ in range(self.mostly(1, 0, 2))
        ]
        return self.with_repeats(documents)

    def hours(self, values: list[float], metered: bool) -> list[dict | None]:
        value, hours = self.choice(values), []
        for _ in range(self.mostly(24, 0, 7, 25, 60)):
            value = self.pick(value, value, value, self.choice(values))
            n_slots = self.mostly(1 if metered else 2, 0, 2, 4, 7)
            slots = [
                self.slot(self.mostly(value, *values), metered) for _ in range(n_slots)
            ]
            hours.append(self.or_null(self.holed(v=slots)))
        return hours

    def slot(self, value: float, metered: bool) -> dict | None:
        content = self.holed(v=value) if metered else value
        return self.or_null(self.holed(v=content, m=at_hour(self.randrange(3))))

    def event(self) -> dict:
        midnight = 24 * self.choice(DAYS[::2]) - 1
        start = midnight + self.randrange(-6, 54, 6)
        return self.holed(
            id_series=self.pick(0, *range(13)),
            start_validity=self.near(start),
            end_validity=self.near(
                start + self.mostly(self.pick(6, 12), 0, -6, 30, 500, 700_000)
            ),
            pct=self.pick(0, 25, 50, 100),
            start_reference=at_hour(midnight),
            end_reference=at_hour(midnight + self.mostly(48, 24, -24)),
            modified=self.near(
                midnight + self.pick(-40, -14, -12, 6, 8, 12, 16, 18, 36, 99)
            ),
        )

    def definition(self, id_series: int) -> dict:
        return {"id_series": id_series} | self.holed(
            id_mp=id_series % 9, id_mt=self.mostly(11, 9)
        )

    def point(self, id_mp: int) -> dict:
        labels = {
            name: self.pick("North", " north ", "a|b", "", None, "É", "É")
            for name in ("country", "client", "mp_class")
        }
        status = 3 if id_mp == 5 else self.pick(1, 2, 4)
        return (
            {"id_mp": id_mp}
            | self.holed(id_fg=GROUPS[id_mp % 3], id_status=status)
            | labels
        )

    def price(self, price_id: int) -> dict:
        return {"price_id": price_id} | self.holed(
            country=self.pick("NORTH", " north ", "a|b", "", "\u00e9", "E\u0301"),
            ts_h=at_hour(
                24 * self.choice(DAYS) + self.randrange(24) + self.mostly(0, 0.5)
            ),
            price_day_ahead=self.pick(-10, 40),
            price_short=self.pick(30, 90),
            price_long=self.pick(0, 50),
            published_at=at_hour(self.pick(300, 301)),
        )

    def validity(self) -> dict:
        start = self.randrange(-96, 240, 12)
        return self.holed(
            id_mp=self.randrange(9),
            start_validity=self.near(start),
            end_validity=self.near(
                start + self.pick(0, -12, 12, 36, 120, 700_000, 700_000)
            ),
        )

    def message(self, message_id: int) -> dict:
        start_hour = 24 * self.choice(DAYS[:4])
        modified_hour = start_hour + 24 * self.randrange(4)
        kwh = [self.or_null(self.randrange(9)) for _ in range(self.mostly(24, 0, 25))]
        point = self.mostly(self.randrange(4), -1)
        invalid_fields = self.mostly(
            {}, {"idFG": "1"}, {"ts": None}, {"values": {"v": [7]}}
        )
        body = make_message_body(
            kwh,
            start_hour,
            modified_hour,
            **{"idFG": point + 1, "idMP": point} | invalid_fields,
        )
        published_hour = modified_hour + self.pick(0, 1, 1.5, 22, 30)
        return message(
            message_id, self.mostly(body, None, " ", body[:90]), published_hour
        )
