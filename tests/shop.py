"""Source data builders for tests. All names, addresses, phone numbers and malformed lines are synthetic."""

import itertools
import json
import math
import random
from datetime import date, datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from ordermill.sources.schemas import ORDER_EXPORT_SCHEMA, SCHEMAS

SKEWED_CUSTOMER_ID = 7000
ORDER_EXPORT_HEADER = ",".join(ORDER_EXPORT_SCHEMA.names)

MALFORMED_DATES = [
    None,
    "",
    "  ",
    "\t",
    " 2024-11-05",
    "2024-11-05 10:20",
    "2024-1-5",
    "05/11/2024",
    "2023-02-30",
    "soon",
]
EDGE_DATES = "1970-01-01 2021-12-20 2022-01-01 2024-01-01 2024-02-29 2024-12-31 2025-01-02 2099-12-31".split()
DENSE_DATES = [str(date(2024, 11, 24) + timedelta(days=offset)) for offset in range(14)]
SPARSE_DATES = [str(date(2022, 3, 1) + timedelta(days=29 * step)) for step in range(34)]


class Shop:
    """A source directory with one Parquet dataset per table, each initially empty."""

    def __init__(self, folder):
        self.folder, self.source = folder, str(folder)
        self.add(**{table: [] for table in SCHEMAS})

    def add(self, **tables):
        """Append one Parquet file to each given table. Columns missing from a record are null."""
        for table, records in tables.items():
            table_dir = self.folder / f"{table}.parquet"
            table_dir.mkdir(parents=True, exist_ok=True)
            arrow_table = pa.Table.from_pylist(records, to_arrow_schema(SCHEMAS[table]))
            pq.write_table(
                arrow_table,
                table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet",
            )
        return self


def feed_timestamp(hours):
    """Return the UTC timestamp ``hours`` after the feed start time."""
    return datetime(2025, 1, 1, tzinfo=timezone.utc) + timedelta(hours=hours)


def customer(customer_id, signup_date="2023-01-10", **overrides):
    return {
        "customer_id": customer_id,
        "full_name": "Orla Finch",
        "signup_date": signup_date,
        **overrides,
    }


def order(
    order_id,
    total_amount,
    currency="USD",
    order_date="2024-03-04",
    customer_id=1,
    **overrides,
):
    base_fields = {
        "order_id": order_id,
        "customer_id": customer_id,
        "order_date": order_date,
    }
    return {
        **base_fields,
        "total_amount": total_amount,
        "currency": currency,
        **overrides,
    }


def rate(currency, rate_to_usd, rate_date="2024-03-04"):
    return {"currency": currency, "rate_to_usd": rate_to_usd, "rate_date": rate_date}


def make_feed_message(message_id, received, record, changed=None):
    """Add change feed metadata to a record. ``received`` and ``changed`` are hours since the feed start time."""
    changed_at = feed_timestamp(received if changed is None else changed)
    return {
        "message_id": message_id,
        "received_at": feed_timestamp(received),
        "changed_at": changed_at,
        **record,
    }


def add_sequence_numbers(column, records):
    """Return the records with an increasing sequence number in ``column``."""
    return [{column: 3 * index + 1, **record} for index, record in enumerate(records)]


class _DirtyRowGenerator(random.Random):
    """Generate random rows with about 20% dirty values and a third of the rows skewed to one customer."""

    def mostly(self, typical_values, dirty_values):
        return self.choice(typical_values if self.random() < 0.8 else dirty_values)

    def customer_id(self, id_limit):
        return (
            SKEWED_CUSTOMER_ID
            if self.random() < 1 / 3
            else self.mostly(range(1, id_limit), [None, 0, -5, 2**62])
        )

    def day(self):
        return self.mostly(3 * DENSE_DATES + SPARSE_DATES + EDGE_DATES, MALFORMED_DATES)

    def currency(self):
        return self.mostly(
            ["USD", "EUR", "EUR", "JPY"],
            [None, "", " ", "\t", "usd", " eur\u00a0", "nan", "$"],
        )

    def customer(self, id_limit=50):
        names = [
            "Orla Finch",
            "orla finch ",
            "Orla Fintch",
            "Bram Oakes",
            'Oakes, "Bram"',
            "สมชาย ใจดี",
            "Zoë 🙂 Lindt",
        ]
        emails = [f"user{number}@shop.example" for number in range(250)]
        phones = [f"+99 (0) 555-01{number:03d}" for number in range(250)]
        return {
            "customer_id": self.customer_id(id_limit),
            "full_name": self.mostly(names, [None, "", "\u2003", "Al"]),
            "email": self.mostly(
                emails,
                [
                    None,
                    "",
                    "  ",
                    "\t",
                    "NaN",
                    " USER1@shop.example\u00a0",
                    "no-at-sign",
                ],
            ),
            "phone": self.mostly(
                phones, [None, "", " ", "call me", "0012\nx3", "๐๘๑-๒๓๔-๕๖๗๘", "²"]
            ),
            "signup_date": self.day(),
        }

    def order(self, id_limit=400):
        amounts = [round(self.uniform(5, 90), self.choice([0, 2, 4]))]
        return {
            "order_id": self.mostly(range(1, id_limit), [None, 77, 77]),
            "customer_id": self.customer_id(60),
            "order_date": self.day(),
            "total_amount": self.mostly(
                amounts, [None, math.nan, 0.0, -12.345, 0.001, 1.005, 2.675, 987654.25]
            ),
            "currency": self.mostly([self.currency()], ["NZD", "USD"]),
            "status": self.mostly(
                ["pending", "completed", "cancelled", "refunded"],
                [None, "", " Completed\t"],
            ),
            "note": self.mostly([None], ["", ' a, "b" \\', "two\nlines\r\n", "#"]),
        }

    def rate(self):
        rate_to_usd = self.mostly(
            [round(self.uniform(1, 1.3), 10), 1.5],
            [None, math.nan, 0.0, -1.0, 11.0, 0.0000612],
        )
        return rate(self.currency(), rate_to_usd, self.day())

    def order_line(self):
        fields = [
            "" if value is None else str(value)
            for value in map(self.order().get, ORDER_EXPORT_SCHEMA.names)
        ]
        line = ",".join(
            f'"{field}"' if self.random() < 0.2 else field for field in fields
        )
        return self.mostly(
            [line],
            ["", ORDER_EXPORT_HEADER, f"{line},x", f'"{line}', f"x{line}", "1,2,3"],
        )

    def customer_line(self):
        dirty_fields = [
            {"customer_id": "12"},
            {"customer_id": "x"},
            {"phone": 5550100},
            {"tier": {"a": [1]}, "B": 1},
        ]
        line = json.dumps(
            self.customer() | self.mostly([{}], dirty_fields),
            ensure_ascii=self.random() < 0.5,
        )
        return self.mostly([line], ["", line[:-4], "[1]", "null", "{}"])

    def with_repeats(self, records):
        records = records + self.choices(records, k=len(records) // 8)
        self.shuffle(records)
        return records

    def feed(self, records):
        """Generate feed messages spanning four days, with out-of-order and duplicate deliveries."""
        hours = [self.randrange(96) for _ in records]
        delays = [self.mostly([0, 0.01], [1, 1.5, 30]) for _ in records]
        messages = [
            make_feed_message(i, hours[i], record, hours[i] - delays[i])
            for i, record in enumerate(records)
        ]
        return self.with_repeats(messages)

    def lines(self, raw_lines):
        return add_sequence_numbers(
            "line_id",
            [
                {"file_name": f"store{self.randrange(3)}", "line": line}
                for line in raw_lines
            ],
        )

    def review(self):
        return {
            "left_customer_id": self.choice([SKEWED_CUSTOMER_ID, self.randrange(60)]),
            "right_customer_id": self.randrange(60),
            "reviewed_on": date(2024, self.randint(8, 12), 1),
            "same_person": self.choice([True, False, None]),
        }


def make_boundary_value_tables():
    """Return records with boundary values for their data types, to supplement :func:`generate_dirty_tables`."""
    ids = [-(2**63), 2**63 - 1]
    days = ["0001-01-01", "1582-10-10", "2024-03-04", "9999-12-31"]
    amounts = [5e-324, -0.0, 0.000001, 99_999_999.99]
    long_text = "İß" * 40_000
    contact_fields = {
        "full_name": long_text,
        "email": f"{long_text}@shop.example",
        "phone": "7" * 5000,
    }
    customers = [
        customer(key, day, **contact_fields)
        for key, day in zip([*ids, 101, 102], days, strict=True)
    ]
    orders = [
        order(key, amount, "CHF", day, key, status="completed", note=long_text)
        for key, day, amount in itertools.product(ids, days, amounts)
    ]
    rates = [
        rate("CHF", value, day)
        for day, value in zip(days, [5e-324, 1e-10, -0.0, 40.0], strict=True)
    ]
    rates += [rate("XAU", math.inf), rate(long_text, 1.0, long_text)]

    def make_feed(records):
        hours = itertools.cycle([-600_000, 0, 600_000])
        return [
            make_feed_message(2**63 - 1 - i, next(hours), record, next(hours))
            for i, record in enumerate(records)
        ]

    return {
        "raw_customers": [
            {"row_seq": -i, **record} for i, record in enumerate(customers)
        ],
        "raw_orders": orders,
        "exchange_rates": rates,
        "customer_feed": make_feed(customers),
        "order_feed": make_feed(orders),
        "rate_feed": make_feed(rates),
    }


def generate_dirty_tables(seed=1):
    """Generate a small dataset for every source table, covering the data quality issues a source may contain."""
    generator = _DirtyRowGenerator(seed)
    clean_day_orders = [
        order(
            900 + i, 10.0 + i, order_date="2023-07-07", customer_id=SKEWED_CUSTOMER_ID
        )
        for i in range(9)
    ]
    return {
        "raw_customers": add_sequence_numbers(
            "row_seq",
            generator.with_repeats([generator.customer() for _ in range(150)]),
        ),
        "raw_orders": generator.with_repeats(
            [generator.order() for _ in range(900)] + clean_day_orders
        ),
        "exchange_rates": generator.with_repeats(
            [generator.rate() for _ in range(200)]
        ),
        "customer_feed": generator.feed([generator.customer(56) for _ in range(120)]),
        "order_feed": generator.feed([generator.order(90) for _ in range(400)]),
        "rate_feed": generator.feed([generator.rate() for _ in range(120)]),
        "order_export_lines": generator.lines(
            [generator.order_line() for _ in range(200)]
        ),
        "customer_export_lines": generator.lines(
            [generator.customer_line() for _ in range(200)]
        ),
        "match_reviews": add_sequence_numbers(
            "review_id", [generator.review() for _ in range(120)]
        ),
    }
