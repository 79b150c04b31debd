"""Synthetic edge-case tables with ties, gaps, near-duplicate text, skew and malformed records."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from tests.stars import date_key, date_member
from tests.support import HEADERS, csv_record, feed_rows, line
from tillstar.schema import LINE_COLUMNS, LINE_MEASURES, STAGING_MAX_LENGTHS

_TEXTS = [
    "Café",
    "Cafe\u0301",
    "café",
    "Café ",
    " Café",
    'say "hi", \\',
    "😀",
    "～",
    "NULL",
]
_DAYS = [
    date(2019, 12, 31),
    date(2022, 1, 1),
    date(2023, 3, 14),
    date(2023, 3, 15),
    date(2023, 12, 31),
    date(2024, 1, 1),
    date(2024, 2, 29),
    date(2024, 3, 1),
    date(2024, 11, 12),
]
_AMOUNTS = (
    "0 0 10 10 -10 20 20.0001 -0.0001 0.005 3.3333 999999.9999 -999999.9999".split()
)
_BROKEN_FIELDS = {
    "row_id": ["1.0", "+1", " 1", "9" * 20, "٣"],
    "order_date": [
        "2/30/2024",
        "2024-1-5",
        "1/5/24",
        "01/05/2024",
        "2024-01-05 ",
        '"1/5/2024"',
    ],
    "customer_name": [
        'a"b',
        '"a"b',
        '"open',
        '""',
        " ",
        "a,b",
        '"a""b"',
        "😀" * 100,
        "x" * 101,
    ],
    "postal_code": ["", "AB1", "1.5"],
    "sales": ["1e3", ".5", "5.", "999999.99995", "-0.00005", "NaN", "-"],
    "quantity": ["2147483648", "-2147483648", ""],
    "discount": ["99.995", "0.125"],
}


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every table in a data directory."""
    gen = _EdgeCaseGenerator(random.Random(seed))
    return {
        **gen.dimensions,
        "fact_sales": [gen.fact(key) for key in range(1, 240, 2)],
        "staging_lines": gen.batch(40),
        "order_feed": gen.feed(),
        "extract_lines": gen.extract_lines(),
        "order_sheet": gen.sheet(),
        "kpi_periods": [
            {
                "period_id": n,
                "start_date": gen.pick([*_DAYS, None, date.min]),
                "end_date": end,
            }
            for n, end in enumerate([*_DAYS, *_DAYS, None, date.max])
        ],
    }


class _EdgeCaseGenerator:
    def __init__(self, rng: random.Random) -> None:
        self.rng, self.pick = rng, rng.choice
        self.customers = [
            {
                "customer_id": f"C{n}",
                **self._texts("customer_name"),
                "segment": _TEXTS[n % 3],
            }
            for n in range(20)
        ]
        self.products = self._distinct(
            {
                "product_id": f"P{rng.randrange(12)}",
                "product_name": self.pick([*_TEXTS, *"PQRSTUVW", "P1"]),
                "category": self.pick(_TEXTS[:3]),
                "sub_category": self.pick(_TEXTS[2:6]),
            }
            for _ in range(24)
        )
        self.locations = self._distinct(
            {
                "postal_code": "00501",
                "country": "X",
                "state": state,
                "region": self.pick("Rr"),
            }
            | self._texts("city")
            for state in ["N", "n ", "S"] * 6
        )
        self.modes = [{"ship_mode": text} for text in _TEXTS[:4]]
        self.dimensions = {
            "dim_customer": self._stored(self.customers, "customer_key"),
            "dim_product": self._stored(self.products, "product_key"),
            "dim_location": self._stored(self.locations, "location_key"),
            "dim_ship_mode": self._stored(self.modes, "ship_mode_key"),
            "dim_date": [date_member(day) for day in _DAYS[1:]],
        }

    def fact(self, sales_key: int) -> dict:
        order_line = self.line(sales_key)
        foreign_keys = {}
        for table in ("customer", "product", "location", "ship_mode"):
            keys = [row[f"{table}_key"] for row in self.dimensions[f"dim_{table}"]]
            foreign_keys[f"{table}_key"] = (
                1 if self.rng.random() < 0.05 else self._skewed(keys)
            )
        return {
            "sales_key": sales_key,
            "order_id": self.pick([order_line["order_id"]] * 9 + [""]),
            "order_date_key": date_key(order_line["order_date"]),
            "ship_date_key": date_key(order_line["ship_date"]),
            **foreign_keys,
            **{name: order_line[name] for name in LINE_MEASURES},
        }

    def line(self, row_id: int) -> dict:
        members = [self.customers, self.products, self.locations, self.modes]
        return line(
            row_id,
            order_id=self._skewed(
                [f"{letter}{n}" for letter in "Oo" for n in range(20)]
            ),
            order_date=self.pick(_DAYS),
            ship_date=self.pick(_DAYS),
            sales=self.pick(_AMOUNTS),
            profit=self.pick(_AMOUNTS),
            quantity=self.pick([-1, 0, 1, 2, 2**31 - 1]),
            discount=self.pick(["0", "0.01", "0.20", "0.21", "0.75"]),
            **{
                name: value
                for rows in members
                for name, value in self._skewed(rows).items()
            },
        )

    def batch(self, size: int) -> list[dict]:
        """Generate a valid batch in which one existing customer has a different name."""
        lines = [self.line(row_id) for row_id in self.rng.sample(range(150, 300), size)]
        lines[0] |= self.customers[0] | {"customer_name": "Renamed"}
        return lines

    def feed(self) -> list[dict]:
        rows_with_nulls = [
            row | {self.pick(LINE_COLUMNS): None} for row in self.batch(30)
        ]
        oversized = [
            self.line(7) | {name: "😀" * (n + 1)}
            for name, n in STAGING_MAX_LENGTHS.items()
        ]
        conflicts = [
            self.line(n) | {"customer_id": "New", "segment": str(n)} for n in (400, 402)
        ]
        rows = feed_rows(
            self.batch(15)
            + rows_with_nulls
            + oversized[:2]
            + [dict.fromkeys(LINE_COLUMNS)],
            self.batch(15),
            self.batch(15) + oversized,
            self.batch(15) + [self.line(500) for _ in range(60)],
            self.batch(15) + conflicts,
            self.batch(15),
        )
        for row in rows:
            row["received_at"] = datetime(2025, 3, 30) + timedelta(
                minutes=self.rng.randrange(300)
            )
        return self.rng.sample(rows, len(rows))

    def extract_lines(self) -> list[dict]:
        header = ",".join(HEADERS)
        edge_case_records = [
            csv_record(self.line(900), **{name: text})
            for name, texts in _BROKEN_FIELDS.items()
            for text in texts
        ]
        files = {
            (1, "disputed.csv"): [header, *map(csv_record, self.batch(20))],
            (2, "_a b+c%20.csv"): [header, *map(csv_record, self.batch(20)[1:]), ""],
            (2, "header only.csv"): [header],
            (3, "broken.csv"): [header, *edge_case_records, header, ",", "," * 20],
            (4, "blank first line.csv"): ["", *map(csv_record, self.batch(20))],
            (5, "spaces.csv"): [header, csv_record(self.line(901)), " "],
            (6, "no header.csv"): [*map(csv_record, self.batch(20))],
            (7, "other.csv"): [
                'a,,"c""",d',
                "1, 2 ,1e5,007",
                "-3,,.5,+9223372036854775807",
                "1,2",
            ],
            (7, "bad header.csv"): ['a"b', "1"],
        }
        return [
            {
                "file_name": name,
                "line_no": line_no,
                "load_no": load_no,
                "line_text": text,
            }
            for (load_no, name), lines in files.items()
            for line_no, text in enumerate(lines, 1)
        ]

    def sheet(self) -> list[dict]:
        rows = []
        for index in range(150):
            row = self.line(index) | {
                "postal_code": 501,
                "quantity": self.rng.randrange(-1, 129),
            }
            for name in ("order_date", "ship_date"):
                midnight = datetime.combine(row[name], datetime.min.time())
                row[name] = midnight + timedelta(
                    seconds=self.pick([0, 0.5, 3600, 82800])
                )
            for name in ("sales", "profit"):
                row[name] = self.pick(
                    [row[name], Decimal(self.rng.randrange(-999, 9999)) / 97]
                )
            for name in ("postal_code", "sales", "discount", "profit"):
                row[name] = float("nan" if self.rng.random() < 0.05 else row[name])
            row |= {name: None for name in LINE_COLUMNS if self.rng.random() < 0.08}
            rows.append({"unnamed_0": index // 3} | row)
        return [*rows, *rows[:10], {"unnamed_0": 0}]

    def _texts(self, *columns: str) -> dict[str, str]:
        return {name: self.pick(_TEXTS) for name in columns}

    def _skewed(self, options: list):
        return options[0] if self.rng.random() < 1 / 3 else self.pick(options)

    @staticmethod
    def _distinct(rows) -> list[dict]:
        return list({tuple(row.items()): row for row in rows}.values())

    @staticmethod
    def _stored(members: list[dict], key_col: str) -> list[dict]:
        """Return the first 75% of the dimension members with non-contiguous surrogate keys."""
        return [
            {key_col: 3 * n} | row
            for n, row in enumerate(members[: len(members) * 3 // 4], 1)
        ]
