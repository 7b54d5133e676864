"""A small dataset of edge cases. All data, including the malformed strings, is synthetic."""

import json
import math
import random
from datetime import UTC, datetime, timedelta

from pyspark.sql.types import DoubleType, LongType, StringType, TimestampNTZType

from tests.support import make_spec, write_parquet
from weighbridge.schema import struct_of
from weighbridge.sources.tables import TABLE_SCHEMAS

SCHEMAS = TABLE_SCHEMAS | {
    "lineitem": struct_of(
        l_orderkey=LongType(),
        l_partkey=LongType(),
        l_suppkey=LongType(),
        l_quantity=DoubleType(),
        l_shipdate=TimestampNTZType(),
    ),
    "events": struct_of(
        event_id=LongType(),
        ts=TimestampNTZType(),
        event_type=StringType(),
        value=DoubleType(),
    ),
}

START = datetime(2023, 6, 1, tzinfo=UTC)

MAKES = [
    "Acme",
    "Acme",
    "Acme",
    "acme ",
    "A-cme",
    "Żubr",
    "ŻUBR",
    "",
    "a/b=c%20",
    "\U0001f3cd",
]
VALID = {
    "make": MAKES,
    "model": ["Dart", "Dart", "dart", "Dart S", "", "Ａ", "\U0001f600", 'say "hi"\\\n'],
    "year": [
        "2015",
        "2016",
        " 2016 ",
        "+2017",
        "2019.9",
        "2021.",
        "02022",
        "-2147483648",
    ],
    "type": ["Sport", "Sport", "sport", "Scooter", ""],
    "total_weight": [None, "", "45 kg", "600.0 kg", "120", " 1.5e2  kg", "+99. kg"]
    + ["180.5 kg (397.9 pounds)", "180.5 kg (500 pounds)", "181 kg (500 pounds)\n"],
    "dry_weight": [None, "", ".5 kg", "170 kg", "700 kg"],
    "power": [None, "", "0 HP", "-3 HP", "48.5 HP (36 kW)", "97 HP", "50 hp"],
    "displacement": [None, "n/a", "125 ccm", "649.0 ccm (39.6 cubic inches)", "1e3"],
    "bore_stroke": [None, "", "80 x 60", "81 x 60", "82 x 60", "83 x 60"],
    "wheelbase": [None, "", "1400 mm", "1410 mm", "1420 mm"],
    "total_length": [None, "", "2000 mm", "2100 mm"],
    "frame": [
        None,
        None,
        "",
        " ",
        "null",
        '{"a":1}',
        "x" * 256,
        "x" * 255 + "é",
        "€" * 90,
    ]
    + ["x" + "\U0001f600" * 70, "tab\tand\r\nbreak "],
}
INVALID = {
    "make": [None],
    "model": [None],
    "year": [None, "", "n/a", "2147483648", "2020\n", "２０２０", ".5", "2e3"],
    "type": [None],
    "total_weight": [
        "44.9 kg",
        "0 kg",
        "-5 kg",
        "600.1 kg",
        "2000 kg",
        " ",
        " kg",
        "120kg",
    ]
    + ["1e999 kg", "NaN kg", "12d kg", "120\n", "1,200 kg", "120,5 KG (x)", "265 Lbs"],
    "dry_weight": ["120kg", "0x1p3 kg", "Infinity"],
}
DAMAGED_JSON = [
    "",
    " ",
    "[",
    '[{"make": "Ac',
    "[{}] x",
    "[{}]]",
    "[],[]",
    "null",
    "7",
    '"[]"',
]
DAMAGED_JSON += ["[{'make': 'Acme'}]", "<html>"]


class _TestDataGenerator:
    def __init__(self, seed):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def record(self, fault_rate=0.3):
        record = {column: self.pick(values) for column, values in VALID.items()}
        while self.random.random() < fault_rate:
            column = self.pick(list(INVALID))
            record[column] = self.pick(INVALID[column])
        return record

    def records(self, n_records, fault_rate=0.3):
        base_records = [self.record(fault_rate) for _ in range(n_records)]
        return base_records + self.random.sample(base_records, n_records // 5)

    def json_object(self, fault_rate):
        extra_fields = [
            {},
            {},
            {"Make": "other"},
            {"year": 2018},
            {"gearbox": 6, "abs": True},
        ]
        extra_fields += [{"zone": {"make": "inner"}, "é": [1, "x"], "": None}]
        record = self.record(fault_rate) | self.pick(extra_fields)
        return {
            key: value
            for key, value in record.items()
            if value is not None or self.pick([0, 1])
        }

    def json_array(self, fault_rate):
        elements = [
            self.json_object(fault_rate) for _ in range(self.random.randrange(4))
        ]
        elements += self.pick(
            [[], [], ["error"], [None, 1], [[make_spec()]], [json.dumps(make_spec())]]
        )
        self.random.shuffle(elements)
        text = json.dumps(
            elements, indent=self.pick([None, 1]), ensure_ascii=self.pick([0, 1])
        )
        return self.pick(["", " \n"]) + text + self.pick(["", "\r\n"])

    def instant(self):
        step = self.pick([timedelta(minutes=10), timedelta(minutes=10, microseconds=1)])
        return (
            START
            + self.random.randrange(30) * step
            + timedelta(days=self.pick([0, 0, 0, 19]))
        )

    def responses(self):
        rows = []
        for response_id in self.random.sample(range(2**32, 2**32 + 900), 260):
            invalid_body = self.pick([*DAMAGED_JSON, None, '{"error": "refused"}'])
            rows.append(
                {
                    "response_id": response_id,
                    "make": self.pick([*MAKES, "Unlisted"]),
                    "year": self.pick([2014, 2015, 2015, 2016, 2017, 2018, 2022]),
                    "requested_at": self.instant(),
                    "status": self.pick([200, 200, 200, 200, 206, 429, None]),
                    "body": self.pick([self.json_array(fault_rate=0), invalid_body]),
                }
            )
        return rows

    def runs(self):
        weight_limits = {
            1: (45, 600),
            2: (45, 600),
            3: (600, 45),
            5: (100, 600),
            6: (45, 400),
        }
        weight_limits |= {
            7: (45, 600),
            8: (45, 600),
            9: (45, 600),
            10: (45, 45),
            12: (45, 600),
        }
        runs = [
            {
                "run_id": run_id,
                "job_name": "job %s",
                "run_label": f"run {run_id}",
                "started_at": START,
                "min_weight_limit": min_weight,
                "max_weight_limit": max_weight,
            }
            for run_id, (min_weight, max_weight) in weight_limits.items()
        ]
        clean = self.records(40, fault_rate=0)
        dirty = self.records(40)
        missing_weight = [record | {"total_weight": None} for record in clean[:20]]
        snapshots = {
            1: dirty,
            2: clean,
            3: clean,
            4: dirty,
            5: clean + clean[:3],
            6: clean[5:],
        }
        snapshots |= {
            7: missing_weight,
            9: [*clean, {}, make_spec(type=None)],
            10: clean,
            12: dirty[10:],
        }
        run_specs = [
            {"run_id": run_id} | row
            for run_id, rows in snapshots.items()
            for row in rows
        ]
        return runs, run_specs

    def feed(self):
        weights = ["180 kg", "180 kg", "181 kg", "", None, "20 kg"]
        hot_key_records = [
            make_spec(total_weight=self.pick(weights)) for _ in range(70)
        ]
        rows = []
        for delivery_id, record in enumerate(
            [*hot_key_records, *self.records(100), {}]
        ):
            fetched_at = self.instant()
            delay = timedelta(
                hours=self.pick([0, 1, 1, 400]), microseconds=self.pick([0, 1])
            )
            header = {"delivery_id": delivery_id, "batch_id": self.random.randrange(60)}
            timestamps = {"fetched_at": fetched_at, "landed_at": fetched_at + delay}
            rows.append(header | timestamps | record)
        return rows + self.random.choices(rows, k=40) + rows[:1] * 30

    def range_rules(self):
        rules = [
            ("total_weight", "kg", None, 45, 600),
            ("total_weight", "kg", None, 45, 600),
            ("total_weight", "pounds", "Sport", 600, 45),
            ("total_weight", "", "", None, None),
            ("Total_Weight", "kg", None, 1, 2),
            ("power", "H.", "Scooter", 1, None),
            ("displacement", "ccm", "Sidecar", None, 900),
            ("type", "kg", "Sport", 1, 2),
            ("year", "kg", None, 2016, 2020),
            ("battery", "kWh", "sport", 1, 30),
        ]
        columns = SCHEMAS["range_rules"].names
        return [
            dict(zip(columns, (rule_id, *rule))) for rule_id, rule in enumerate(rules)
        ]

    def tables(self):
        runs, run_specs = self.runs()
        timestamps = [None, datetime(1999, 12, 31, 23, 59, 59), datetime(2000, 1, 1)]
        numbers = [None, math.nan, 0.0, 0.1, 1.0, 50.0, 300.0, 301.0]
        file_contents = [
            *DAMAGED_JSON,
            "{}",
            *(self.json_array(0.3) for _ in range(25)),
        ]
        lines = [*DAMAGED_JSON, " {} ", "{},{}", "{}}", "{}],[{}", "[{}]", '"{}"']
        lines += [json.dumps(self.json_object(0.3)) for _ in range(40)]
        return {
            "raw_specs": [*self.records(300), *[make_spec()] * 150, {}, {}],
            "refresh_runs": runs,
            "run_specs": run_specs,
            "manufacturers": [{"make": make} for make in [*MAKES, "Unasked"]],
            "api_responses": self.responses(),
            "snapshot_files": [
                {"file_id": file_id, "stored_at": self.instant(), "content": content}
                for file_id, content in enumerate(file_contents)
            ],
            "snapshot_lines": [
                {"line_id": i, "payload": line} for i, line in enumerate(lines)
            ],
            "spec_feed": self.feed(),
            "range_rules": self.range_rules(),
            "lineitem": [
                dict(
                    l_orderkey=1,
                    l_partkey=1,
                    l_suppkey=1,
                    l_quantity=quantity,
                    l_shipdate=ts,
                )
                for quantity in numbers
                for ts in timestamps
            ],
            "events": [
                {
                    "event_id": 1,
                    "ts": self.pick(timestamps),
                    "event_type": self.pick([None, "", "click"]),
                    "value": self.pick(numbers),
                }
                for _ in range(30)
            ],
        }


def write_edge_case_tables(data_dir, seed=0):
    generator = _TestDataGenerator(seed)
    for name, rows in generator.tables().items():
        generator.random.shuffle(rows)
        write_parquet(data_dir / f"{name}.parquet", rows, SCHEMAS[name])


def write_empty_tables(data_dir):
    for name, schema in SCHEMAS.items():
        write_parquet(data_dir / f"{name}.parquet", [], schema)
