"""Generate synthetic raw tables with low-cardinality values so that nulls, ties and duplicates are common."""

from __future__ import annotations

import json
import random
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from sunward.sources.schemas import SCHEMAS
from sunward.vocabulary import ZIP_LEVEL
from tests.builders import make_arrow_table, june

AIRPORT_CODES = ["HUB"] * 5 + [
    "AAA",
    "BBB",
    "CCC",
    "DDD",
    "EEE",
    "FFF",
    "aaa",
    "hub",
    " BBB",
    "CCC\n",
    "",
    None,
]
CITY_NAMES = ["Avon", "Avon", "Brill", "Cañon", "Dover", "avon", None]
CITY_IDS = [f"city/{number}" for number in range(8)] + [None]
ZIPS = ["001", "01", "002", "003", "004", "005", None]
POI_IDS = [f"p{number}" for number in range(25)] + [None]
ADDRESS_IDS = [f"a{number}" for number in range(15)] + [None]


class _RandomDataGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def maybe(self, value):
        return None if self.random.random() < 0.1 else value

    def moment(self):
        return june(13) + timedelta(
            hours=12 * self.random.randrange(12), microseconds=self.pick([0, 0, 1])
        )

    def number(self, low, high):
        return self.maybe(self.random.uniform(low, high))

    def position(self):
        latitude, longitude = self.pick(
            [
                (40, -100),
                (0, 179.9),
                (0, -179.9),
                (89.9, self.random.uniform(-180, 180)),
            ]
        )
        return self.number(latitude - 0.2, latitude + 0.2), self.number(
            longitude - 0.2, longitude + 0.2
        )

    def flight(self):
        return self.maybe(
            self.pick([1, self.random.randrange(150), self.random.randrange(150)])
        )

    def flight_status(self, row_index):
        timeliness = self.pick(
            ["OnTime", "OnTime", "Early", "Early", "Delayed", "ontime", "", None]
        )
        state = self.pick(["InGate", "InGate", "Cancelled", "InAir", None])
        schedule = (
            self.pick(AIRPORT_CODES),
            self.pick(AIRPORT_CODES),
            self.maybe(self.moment()),
            self.maybe(self.moment()),
        )
        outcome = state, self.maybe(self.random.randrange(-20, 90)), timeliness, None
        return (
            row_index,
            self.flight(),
            self.pick(["X1", "X2", None]),
            7,
            *schedule,
            *outcome,
            self.moment(),
            self.moment(),
        )

    def emissions(self, row_index):
        schedule = (
            self.pick(AIRPORT_CODES),
            self.pick(AIRPORT_CODES),
            self.maybe(self.moment()),
            self.pick(["N1", "W2", None]),
        )
        metrics = (
            self.number(-100, 3000),
            self.pick([50, 100, 200, 300, 0, -100, None]),
            self.number(-2, 40),
        )
        return row_index, self.flight(), "X1", *schedule, *metrics, self.moment()

    def forecast_day(self, row_index):
        forecast_dates = june(self.pick([12, 14, 16, 17])), date(
            2025, 6, self.random.randrange(12, 22)
        )
        metrics = (
            self.number(62, 82),
            self.number(0, 100),
            self.number(0, 100),
            self.number(0, 100),
        )
        return (
            self.pick(ZIPS),
            self.pick(["US"] * 6 + ["us", "XN", None]),
            *forecast_dates,
            *metrics,
        )

    def geo_index(self, row_index):
        return (
            self.pick(CITY_IDS),
            self.pick(CITY_NAMES),
            self.pick(["City"] * 6 + ["County", None]),
        )

    def geo_relationships(self, row_index):
        if row_index % 3 == 0:
            return (
                self.pick(["country/USA"] * 5 + ["country/X"]),
                None,
                "Country",
                self.pick(CITY_IDS),
                None,
                "City",
            )
        child_id = self.maybe(
            self.pick([f"zip/{self.random.randrange(40)}"] * 9 + [self.pick(CITY_IDS)])
        )
        levels = self.maybe("City"), self.maybe(ZIP_LEVEL)
        return (
            self.pick(CITY_IDS),
            self.pick(CITY_NAMES),
            levels[0],
            child_id,
            self.pick(ZIPS),
            levels[1],
        )

    def geo_timeseries(self, row_index):
        variable = self.pick(["Total Population, census"] * 5 + ["Households", None])
        observation_date = self.pick(
            [
                date(2019, 12, 31),
                date(2020, 1, 1),
                date(2022, 1, 1),
                date(2023, 1, 1),
                None,
            ]
        )
        return (
            self.pick(CITY_IDS),
            variable,
            observation_date,
            self.pick([0.0, 100_000.0, 100_001.0, 250_000.0, None]),
        )

    def poi(self, row_index):
        name = self.pick(
            ["City Zoo", " CITY  ZOO ", "Sea Life", "Café", "CAFÉ", " ", None]
        )
        category = self.pick(
            ["Zoo", "Aquarium", "Korean Restaurant", "zoo ", "Cafe", " ", None]
        )
        return self.pick(POI_IDS), name, category

    def poi_addresses(self, row_index):
        return self.pick(POI_IDS), self.pick(ADDRESS_IDS)

    def addresses(self, row_index):
        return (
            self.pick(ADDRESS_IDS),
            None,
            self.pick(CITY_IDS),
            self.maybe("country/USA"),
            *self.position(),
        )

    def run_log(self, row_index):
        scheduled_at = june(
            self.pick([28, 29, 30]),
            self.pick([0, 23]),
            self.pick([0, 30]),
            0,
            self.pick([0, 700_000]),
        )
        delays = self.pick([0, 1.5, 9]), self.pick([3, 61.25, 1800, 3600, 4000])
        timestamps = [
            self.maybe(scheduled_at + timedelta(seconds=delay)) for delay in delays
        ]
        task = self.pick(["dev", "prod"]), self.pick(
            ["vacation_spots_update", "email_notification"]
        )
        state = self.pick(
            ["SUCCEEDED"] * 3 + ["FAILED"] * 3 + ["SCHEDULED", "SKIPPED", "failed"]
        )
        predecessor_id = self.maybe(self.random.randrange(99))
        return (
            row_index,
            self.pick([1, 1, 2]),
            *task,
            state,
            scheduled_at,
            *timestamps,
            predecessor_id,
            None,
        )

    def home_documents(self, row_index):
        document = json.dumps(
            {
                "city": self.pick([*CITY_NAMES, 5]),
                "airport": self.pick([*AIRPORT_CODES, 404]),
            },
            indent=2,
        )
        content = self.pick([document] * 8 + [document[:-3], f"[{document}]", "", None])
        return (
            row_index,
            self.maybe(f"t{self.random.randrange(12)}@mail.example"),
            self.moment(),
            content,
        )

    def airport_list(self):
        def make_record(code):
            coordinates = [
                None if value is None else f"{value:.4f}" for value in self.position()
            ]
            fields = [
                "Field",
                self.pick(CITY_NAMES),
                self.pick(["United States", "Elsewhere", None]),
                code,
                "",
                *coordinates,
            ]
            return fields[: self.pick([7] * 6 + [2, 4])]

        return json.dumps([make_record(code) for code in AIRPORT_CODES * 2], indent=1)


_ROW_COUNTS = {
    "flight_status": 500,
    "emissions": 400,
    "forecast_day": 400,
    "geo_index": 16,
    "geo_relationships": 66,
    "geo_timeseries": 90,
    "poi": 50,
    "poi_addresses": 50,
    "addresses": 25,
    "run_log": 300,
    "home_documents": 80,
}
_UNIQUE_ROW_TABLES = ("run_log", "home_documents")


def write_messy_tables(output_dir: Path, seed: int, scale: float = 1) -> str:
    """Write all raw tables to `output_dir` as Parquet. At scale 0, only `stage_files` (the config files) has rows."""
    generator = _RandomDataGenerator(seed)
    tables = {
        name: [getattr(generator, name)(n) for n in range(int(row_count * scale))]
        for name, row_count in _ROW_COUNTS.items()
    }
    for name, rows in tables.items():
        if name not in _UNIQUE_ROW_TABLES:
            rows += generator.random.sample(rows, len(rows) // 8)
    tables["stage_files"] = [
        (f"{branch}/{file}", content)
        for branch in ("main", "dev")
        for file, content in (
            ("home.json", '{\n "airport": "HUB"\n}'),
            ("airport_list.json", generator.airport_list()),
        )
    ]
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(SCHEMAS[name], rows), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
