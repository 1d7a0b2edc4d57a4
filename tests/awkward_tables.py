"""Small synthetic versions of all input tables, covering the edge cases their schemas allow.

Values are sampled from small pools, so ties, zero sums, duplicate names, key collisions and gaps
exactly on a threshold are common. The malformed JSON and CSV records are intentional.
"""

import json
import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from railhouse.plans.defaults import MAIN_HUB, MAIN_LINE
from railhouse.streaming.messages import ARRIVAL_FIELDS
from tests.support import get_data_dir

FILES_PER_TABLE = 3

NAMES = [
    MAIN_HUB,
    "Ash",
    "ash",
    " Ash ",
    'Elm, "Old"',
    "Oak\r\nHall",
    "Yew\\",
    "#1",
    "NA",
]
# These two sort in opposite orders by code point and by UTF-16 code unit.
NAMES += ["Ａ", "🚆"]
LINE_NAMES = [MAIN_LINE, "Circle", "Night, Central", "night", "É\n", "Empty"]
FLAGS = [True, True, False, None]
STATION_IDS = [-3, *range(1, 25), 2**40]
BASE_TIMESTAMP = datetime(2026, 3, 8, 2, 30, 0, 123456)


def write_edge_case_tables(output_dir: Path, seed: int = 0) -> str:
    """Write each table as several Parquet files in random row order and return the directory."""
    rng = random.Random(seed)
    row_generator = _RowGenerator(rng)
    for name in (name for name in vars(_RowGenerator) if not name.startswith("_")):
        schema = pq.read_schema(
            f"{get_data_dir('sf0.001')}/{name}.parquet"
        ).remove_metadata()
        rows = [dict(zip(schema.names, row)) for row in getattr(row_generator, name)()]
        rng.shuffle(rows)
        (output_dir / f"{name}.parquet").mkdir()
        for part in range(FILES_PER_TABLE):
            table = pa.Table.from_pylist(rows[part::FILES_PER_TABLE], schema)
            pq.write_table(
                table, output_dir / f"{name}.parquet" / f"part-{part}.parquet"
            )
    return str(output_dir)


class _RowGenerator:
    """Each public method generates the rows for the table of the same name."""

    def __init__(self, rng: random.Random):
        self.pick = rng.choice
        self.some = lambda pool, count: rng.choices(pool, k=count)

    def station_sheet(self):
        lines = [
            None,
            "",
            ",",
            "Circle,",
            "DLR, District",
            "\tDLR ,DLR",
            "Night Central Circle",
        ]
        numeric_values = [None, math.nan, math.inf, -4.0, 0.0, 0.5, 101.0, 101.9, 5e12]
        for i in range(-40, 200, 3):
            yield (
                i**7,
                self.pick([None, math.nan, -math.inf, 500.0, 0.25, 123456789.0, -3.5]),
                self.pick([None, "", *NAMES]),
                self.pick(
                    [None, "", " ", "An Underground", "an underground", "Ａ", "🚆"]
                ),
                self.pick(lines),
                *self.some(["Yes", "yes", "Yes ", "No", "", None], 5),
                *self.some(numeric_values, 15),
            )

    def station_csv_lines(self):
        ids = ["1", "-2", '"007"', "", "nan", "+1", "1.0", " 1", str(2**63)]
        texts = [
            "",
            '""',
            '"NaN"',
            "NA",
            "null",
            " a\\",
            '"a,""b""\n"',
            "🚆" * 20,
            "é" * 201,
        ]
        flags = ["t", "F", "TRUE", '"false"', "", "NaN", "yes", "1"]
        lines = [
            "",
            "station_id,other",
            '"station_id"',
            "1,2",
            '1,a"b,c,,,,,,,',
            '1,"a,c,,,,,,,',
        ]
        for _ in range(120):
            fields = [self.pick(ids), *self.some(texts, 2), self.pick(ids)]
            lines.append(
                ",".join(fields + self.some(flags, self.pick([5, 6, 6, 6, 6, 7])))
            )
        return [
            (line_number, "made_up.csv", line) for line_number, line in enumerate(lines)
        ]

    def dim_networks(self):
        return [
            (1, "Metro", "Underground", BASE_TIMESTAMP),
            (2, "Coast", "Rail"),
            (3, "Unused", "Rail"),
        ]

    def dim_lines(self):
        for line_id, name in enumerate([*LINE_NAMES, "Circle"], start=1):
            yield line_id, name, self.pick([None, "", "#112233"]), self.pick(
                FLAGS
            ), BASE_TIMESTAMP

    def dim_stations(self):
        for i, station_id in enumerate(STATION_IDS):
            code = self.pick([None, "", "nan", "0042"])
            network_id = self.pick([None, 1, 2, 99])
            name = NAMES[i % len(NAMES)]
            yield station_id, code, name, network_id, *self.some(FLAGS, 6), *self.some(
                [BASE_TIMESTAMP, None], 2
            )

    def dim_date(self):
        years = [2012, 2013, 2015, 2016, 2017, 2019, 2019, 2020, 2021, 2022]
        for date_id, year in enumerate(years):
            is_annual = None if year == 2020 else True
            yield date_id, year, None, None, is_annual, "Year", date(year, 1, 1), date(
                year, 12, 31
            )
        for month in range(1, 14):
            yield 100 + month, 2021, 1, month, False, "Month", date(2021, 1, 1), date(
                2021, 1, 31
            )
        yield 150, 2023, 1, 2, None, "Month", date(2023, 2, 1), date(2023, 2, 28)

    def fact_station_lines(self):
        dates = [None, date(2012, 12, 31), date(2013, 1, 1), date(2019, 6, 1)]
        for i in range(90):
            station_id = self.pick([None, 999, *STATION_IDS[:-3]])
            line_id = self.pick([None, 98, 99, 1, 1, 2, 3, 4, 5, 7])
            period = self.pick(dates), self.pick([None, None, None, *dates])
            yield from [
                (i, station_id, line_id, self.pick(FLAGS), *period)
            ] * self.pick([1, 1, 2])

    def fact_passenger_entry_exit(self):
        for i in range(900):
            yield from [self._fact(i * 5003)] * self.pick([1, 1, 1, 3])
        for month in range(1, 14):
            yield -month, 1, 100 + month, month, None, None, "Monthly"

    def ridership_changes(self):
        watermark = datetime(2026, 5, 30)
        timestamps = [
            None,
            watermark - timedelta(microseconds=1),
            watermark,
            watermark + timedelta(days=1),
        ]
        for i in range(800, 1000):
            for updated_at in dict.fromkeys(self.some(timestamps, 2)):
                yield from [(*self._fact(i * 5003), updated_at)] * self.pick([1, 2])

    def arrival_snapshots(self):
        for poll_id in range(60):
            items = [self._prediction(20)[0] for _ in range(4)] + [
                self.pick([None, 7, "{}", [{}]])
            ]
            body = json.dumps(self.some(items, 5), indent=self.pick([None, 1]))
            body = self.pick(
                [body] * 12 + [None, "", "[]", "{}", "<html>", body[:-1], body + "]"]
            )
            yield poll_id, BASE_TIMESTAMP, MAIN_LINE, self.pick(
                [200] * 6 + [399, 400, None]
            ), body

    def arrival_messages(self):
        invalid_payloads = [
            None,
            "",
            " \t\r\n",
            "null",
            "[]",
            "12",
            "{}",
            "{'id': 1}",
            '{"ID": 1}',
            '{"id":',
        ]
        for i in range(700):
            prediction, predicted_at = self._prediction(16)
            text = json.dumps(prediction, ensure_ascii=self.pick([True, False]))
            value = self.pick(
                [text] * 9 + [self.pick([*invalid_payloads, f"[{text}]", text + " x"])]
            )
            delay = timedelta(
                seconds=self.pick([-(10**7), 0.9, 1, 1, 3600, 3600.000001])
            )
            yield i, predicted_at + delay, self.pick([None, "unknown"]), value

    def arrival_archive(self):
        for _ in range(1500):
            prediction, _ = self._prediction(self.pick([10, 12]))
            values = [prediction.get(field) for field in ARRIVAL_FIELDS]
            yield from [[None if v is None else str(v) for v in values]] * self.pick(
                [1, 1, 2]
            )

    def documents(self):
        texts = [
            None,
            "",
            " a  b ",
            "station Station\tstation,",
            'stationstation "x"\r\nnation',
        ]
        return list(enumerate(texts * 2))

    def _fact(self, fact_id: int) -> tuple:
        totals = [None, 0, -200, 200, 201, 4_000_000, 4_000_001, 8_000_000, 2**41]
        return (
            fact_id,
            self.pick([None, 999, *STATION_IDS[:-2], STATION_IDS[-1]]),
            self.pick([None, 999, *range(10), 101, 113]),
            *self.some(totals, 3),
            self.pick(["Annual"] * 6 + ["annual", None, "", "nan", "é" * 20, "x" * 21]),
            self.pick([None, "", "NaN", 'Audit, "final"', "🚆" * 50, "x" * 51]),
            self.pick([None, BASE_TIMESTAMP]),
        )

    def _prediction(self, day: int) -> tuple[dict, datetime]:
        """Return a prediction and its timestamp, close to midnight at the end of ``day``."""
        offset_seconds = 300 * self.pick(range(-20, 20)) + self.pick([0, 0, 0, 1, -1])
        predicted_at = datetime(2026, 6, day + 1) + timedelta(seconds=offset_seconds)
        expected_arrival = predicted_at + timedelta(
            seconds=self.pick([-1, 0, 0, 59, 60, 300, 300])
        )
        prediction = {
            "id": self.pick(["a", "", 17]),
            "stationName": self.pick(
                [MAIN_HUB, "Ash", "Ash_1", "", 'Elm, "Old"', "Oak\r\nHall"]
            ),
            "lineName": self.pick([MAIN_LINE, "Circle", ""]),
            "towards": self.pick([" 🚆 ", "\\", True]),
            "expectedArrival": f"{expected_arrival.isoformat()}Z",
            "vehicleId": self.pick(["1", 1, "1_1", ""]),
            "platformName": self.pick(["1", "", None]),
            "direction": self.pick(["inbound", "inbound", "outbound", "Inbound"]),
            "timestamp": self.pick(
                [f"{predicted_at.isoformat()}Z"] * 12 + ["2026-06-31T00:00:00Z", ""]
            ),
            "timeToStation": self.pick([30, -5, "30", 1.5, None, 2**40]),
            "extra": {"id": "nested", "timestamp": None},
        }
        prediction.pop(self.pick([*prediction, *[None] * 15]), None)
        return prediction, predicted_at
