"""Generate a small dataset with a high proportion of edge-case values.

All data, including the corrupted text, is synthetic. The few days around each start time
cover a month end, the switch to quarter-hourly prices, a DST transition and a year end.
"""

import csv
import io
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

NAN, INF = math.nan, math.inf

_ARROW_TYPES = {
    "i": pa.int64(),
    "s": pa.string(),
    "d": pa.float64(),
    "b": pa.bool_(),
    "t": pa.timestamp("us", "UTC"),
}
_CONSTRAINT_FIELDS = (
    "date_time_utc:t bidding_zone_from:s cnec_name:s tso:s cnec_type:s fmax:d ram:d aac:d "
    "shadow_price:d non_redundant:b"
)
_LINE_FIELDS = "file_path:s line_no:i line_text:s"
_TABLE_FIELDS = {
    "fb_domain": f"row_id:i file_name:s {_CONSTRAINT_FIELDS} bidding_zone_to:s cne_name:s "
    "substation_from:s substation_to:s published_at:t",
    "domain_revisions": f"revision_id:i issued_at:t change_type:s {_CONSTRAINT_FIELDS}",
    "spot_prices": "row_id:i file_name:s date_time_utc:s resolution_code:s map_code:s price:s "
    "update_time_utc:s sequence_no:s",
    "link_domain": "row_id:i file_name:s datetime_utc:s critical_branch_name:s tso_origin:s "
    "fmax:d ram:d fref:d dk1:d dk1_vl:d",
    "spot_file_lines": _LINE_FIELDS,
    "link_file_lines": _LINE_FIELDS,
    "zone_groups": "assessed_zone:s member_zone:s",
    "zone_targets": "bidding_zone:s valid_from:t valid_to:t min_ratio:d",
}

_START_TIMES = (
    "2025-09-23 12:00",
    "2025-09-30 12:00",
    "2025-10-25 12:00",
    "2025-12-31 12:00",
)
_HOURS = [
    datetime.fromisoformat(start) + timedelta(hours=n)
    for start in _START_TIMES
    for n in range(20)
]
_QUARTER_HOURS = [
    hour + timedelta(minutes=m) for hour in _HOURS[29:38] for m in (15, 30, 45)
]
_TIMES = [*_HOURS, *_QUARTER_HOURS, _HOURS[0] + timedelta(microseconds=1)]
_ZONES = ("DK1", "DK2", "SE4", "NO2", "ALL", "")
_NAMES = ("A", "a", " A", 'B, "old"', "Æ", "", "\U0001d400", "\uffee")

_GROUPS = {
    "DK1": ["DK1", "DK2", "DK2", None],
    "DK2": ["DK1", "DK2", "SE4"],
    "SE4": ["DK2", "NO2"],
    "NO2": ["NO2", "UNPRICED"],
    "ALL": [None],
    "": [""],
    "UNPRICED": ["DK1", "SE4"],
    "REMOTE": ["REMOTE", "DK1"],
    " DK1": [" DK1"],
    None: ["DK1"],
}


def get_table_schema(table: str) -> pa.Schema:
    fields = [column.split(":") for column in _TABLE_FIELDS[table].split()]
    return pa.schema([(name, _ARROW_TYPES[type_code]) for name, type_code in fields])


def write(output_dir: Path, with_rows: bool = True, seed: int = 7) -> None:
    for table, rows in _TableGenerator(seed).tables().items():
        schema = get_table_schema(table)
        records = [
            dict(zip(schema.names, row, strict=True)) for row in rows if with_rows
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{table}.parquet"
        )


class _TableGenerator(random.Random):
    def tables(self) -> dict[str, list[tuple]]:
        return {
            "fb_domain": self.numbered(self.domain()),
            "domain_revisions": self.revisions(),
            "spot_prices": self.numbered(self.prices()),
            "link_domain": self.numbered(self.exports()),
            "spot_file_lines": self.price_lines(),
            "link_file_lines": self.export_lines(),
            "zone_groups": [
                (zone, member) for zone, group in _GROUPS.items() for member in group
            ],
            "zone_targets": self.targets(),
        }

    def mostly(self, default, *edge_cases, share: float = 0.08):
        return self.choice(edge_cases) if self.random() < share else default

    def numbered(self, rows: list[tuple]) -> list[tuple]:
        ids = self.sample(range(-50, 3 * len(rows)), len(rows))
        return [(row_id, *row) for row_id, row in zip(ids, rows, strict=True)]

    def zone(self, zone: str) -> str | None:
        return self.mostly(
            zone, f" {zone}", f"{zone}\xa0", f"\t{zone}\u3000", zone.lower(), None
        )

    def number(self, *typical_values: float) -> float | None:
        return self.mostly(
            float(self.choice(typical_values)), None, NAN, INF, -INF, 0.0, -0.0, -100.0
        )

    def time_text(self, time: datetime) -> str | None:
        return self.mostly(
            str(time),
            f"{time:%Y-%m-%dT%H:%M}Z",
            f"\xa0{time:%Y-%m-%d %H:%M} ",
            f"{time:%Y-%m-%dT%H:%M:%S}.000Z",
            f"{time + timedelta(hours=2):%Y-%m-%dT%H:%M}+02:00",
            f"{time - timedelta(minutes=30):%Y-%m-%d %H:%M:%S}-00:30",
            *(
                f"{time:%Y-%m-%d}",
                "12:00",
                "2025-02-30 00:00:00",
                "2025-10-01 24:00:00",
                "",
                None,
            ),
            share=0.2,
        )

    def constraint(self, time: datetime, zone: str, name: str) -> tuple:
        return (
            self.mostly(time, None, share=0.02),
            self.zone(zone),
            self.mostly(name, None, share=0.02),
            self.mostly("TSO_DK", "tso_dk", "TSO_SE", "", None),
            self.mostly("BRANCH", "branch", "CORRIDOR", None),
            self.mostly(self.number(1000), 800.0),
            self.mostly(
                self.number(*range(700, 990, 10)), 100, 200, 500, 600, 9000, share=0.2
            ),
            self.number(0, 0, 0, 100),
            self.number(0, 0, 0.5, 12.25),
            self.mostly(self.random() < 0.7, None),
        )

    def domain(self) -> list[tuple]:
        delays = [timedelta(hours=n) for n in (0, 49, 59, 60, 72, 500)]
        return [
            (
                self.choice(["a.parquet", "b.parquet", "ALL"]),
                *self.constraint(time, zone, name),
                self.zone(self.choice(_ZONES)),
                self.mostly(f"line {_NAMES.index(name) // 3}", None),
                *[
                    self.mostly(self.choice("ABCDEFGHIJØ\uffee\U0001d400"), None)
                    for _ in range(2)
                ],
                self.mostly(
                    time - timedelta(hours=14),
                    None,
                    *[time + delay for delay in delays],
                ),
            )
            for time in _TIMES
            for zone in _ZONES
            for name in self.choices(_NAMES, k=self.choice([0, 1, 4, 6, 6, 8, 8, 25]))
        ]

    def revisions(self) -> list[tuple]:
        messages = self.numbered(
            [
                (
                    self.choice([None, *_HOURS[:3]]),
                    self.mostly(
                        self.choice(["UPSERT", "UPSERT", "DELETE"]), "upsert", None
                    ),
                    *self.constraint(
                        time, self.choice(_ZONES[:3]), self.choice(_NAMES)
                    ),
                )
                for time in self.choices(_TIMES[::4], k=700)
            ]
        )
        return messages + messages[::9]

    def prices(self) -> list[tuple]:
        edge_cases = ("0", "-0,00", "40.51", "41,5", "4.05e1", "+.5")
        edge_cases += ("1.030,00", "1d", "NaN", "1e999", "", None)
        return [
            (
                f"{time:%Y_%m}_{self.choice('ab')}.csv",
                self.time_text(time),
                "PT60M",
                self.zone(zone),
                self.mostly(
                    self.choice(["40,5", "40.50", "\u200340.5 "]),
                    *edge_cases,
                    share=0.25,
                ),
                self.time_text(self.choice(_HOURS[:2])),
                self.choice(["1", "2", "10", "1,5", None]),
            )
            for time in _TIMES
            for zone in _ZONES
            for _ in range(self.choice([0, 1, 2, 2, 3, 3, 3, 4, 4, 6]))
        ]

    def exports(self) -> list[tuple]:
        names = [
            "A DK1",
            'B, "DK2"-DK1',
            "_DK1_ DK2",
            "ØDK1",
            "DK10",
            "\U0001d400DK1",
            "A",
            None,
        ]
        forecasts = [[], *[["DK1_GB_EXP"]] * 4, ["DK1_GB_EXP"] * 3, [" DK1_GB_EXP"]]
        return [
            (
                file,
                self.time_text(time),
                name,
                "TSO_DK",
                self.number(1000),
                (
                    700.0
                    if name == "_DK1_ DK2"
                    else self.number(0, 600, 650, 700, 750, 900)
                ),
                self.number(-800, 400, 800, 800),
                self.number(0, 0.125, 0.25),
                self.number(0, 0.125),
            )
            for time in _HOURS
            for file in ("east.csv", "west.csv")
            for name in self.choices(names, [4, 4, 4, 1, 1, 1, 1, 1], k=6)
            + self.choice(forecasts)
        ]

    def lines(
        self, path: str, header: list[str], records: list[dict], separator: str
    ) -> list:
        def format_line(fields: list) -> str:
            buffer = io.StringIO()
            quoting = self.mostly(csv.QUOTE_MINIMAL, csv.QUOTE_ALL)
            csv.writer(buffer, delimiter=separator, quoting=quoting).writerow(fields)
            return buffer.getvalue().removesuffix("\r\n")

        rows = (
            [record.get(name.strip(), "other") for name in header] for record in records
        )
        dirty_rows = (
            self.mostly(row, [], row[:2], row[:-1], [*row, "surplus"]) for row in rows
        )
        return [
            (path, n, format_line(fields))
            for n, fields in enumerate([header, *dirty_rows], start=1)
        ]

    def price_lines(self) -> list[tuple]:
        names = "DateTime(UTC) ResolutionCode MapCode Price[Currency/MWh] UpdateTime(UTC) Sequence"
        columns = names.split()
        records = [dict(zip(columns, row[1:], strict=True)) for row in self.prices()]
        headers = {
            "a.csv": columns,
            "B [1]+%20.csv": [f" {name}\xa0" for name in reversed(columns)],
            "c.csv": [
                "Currency",
                "MapCode",
                "mapcode",
                "Price[Currency/MWh]",
                "DateTime(UTC)",
            ],
            "old/a.csv": columns,
            "a.csv.bak": columns,
        }
        files = [
            self.lines(path, header, records[start::5], "\t")
            for start, (path, header) in enumerate(headers.items())
        ]
        files.append(self.lines("empty.csv", columns, [], "\t"))
        return [line for file in files for line in file]

    def export_lines(self) -> list[tuple]:
        columns = "Datetime_UTC criticalBranch_name tsoOrigin fMax ram fRef DK1 DK1_VL".split()
        headers = {
            "east.csv": columns,
            "west.csv": ["DK2", " ram", "fmax", *reversed(columns)],
        }
        rows = self.exports()
        lines = [("note.txt", 1, "Exports land here.")]
        for path, header in headers.items():
            records = [
                dict(zip(columns, row[1:], strict=True))
                for row in rows
                if row[0] == path
            ]
            lines += self.lines(path, header, records, ",")
        return lines

    def targets(self) -> list[tuple]:
        return [
            (
                self.zone(self.choice(_ZONES[:4])),
                *[self.mostly(self.choice(_HOURS), None, share=0.15) for _ in range(2)],
                self.mostly(
                    self.choice([0.2, 0.5, 0.6, 0.8]), None, NAN, -INF, share=0.2
                ),
            )
            for _ in range(30)
        ]
