"""Small synthetic tables with a high density of edge cases.

IDs have low cardinality and are skewed so that one hot key holds a third of the rows, producing many duplicates,
conflicts and ties. Any nullable value may be null, text may be empty or outside the Basic Multilingual Plane, amounts
may be zero or negative, and dates cluster around year ends, DST transitions and reporting window boundaries.
"""

import csv
import io
import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tallymart.schemas import (
    CSV_RECORDS_SCHEMA,
    SOURCE_FILE_SCHEMAS,
    ORDER_UPDATES_SCHEMA,
    STAGING_SCHEMAS,
)
from tallymart.sources.deliveries import STAGING_FILES

SCHEMAS = {
    **STAGING_SCHEMAS,
    "order_updates": ORDER_UPDATES_SCHEMA,
    "landing_records": CSV_RECORDS_SCHEMA,
}

HIGH_VOLUME_DATES = "2016-12-29 2017-01-07 2017-04-27 2017-09-27 2017-10-13 2018-04-17 2018-04-22 2018-04-28 2018-12-28".split()
STATUSES = [
    "delivered",
    "delivered",
    "shipped",
    "invoiced",
    "processing",
    "canceled",
    "Shipped",
    "shipped ",
    "",
]
CITIES = [
    "alpha",
    "Alpha",
    'be,"ta"',
    "two\nlines",
    "\nback\\",
    " ",
    "",
    "\uffee",
    "\U0001f600" * 101,
]
CATEGORIES = [
    "a",
    "b",
    "c",
    "d",
    "e",
    "f",
    "g",
    "h",
    "i",
    "j",
    "A",
    "",
    "\uffee",
    "\U0001f600",
]
AMOUNTS = ["0", "0", "0.01", "2.01", "-2.01", "10", "12.5", "99.99", "4000000"]
BAD_VALUES = [
    "12,90",
    "$15.00",
    " 4",
    "4.0",
    "4.5",
    "+1.005",
    "1e3",
    "9999999999",
    "2018-02-30 00:00:00",
    "2018-04-30",
]


class _DataGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.row_no = 0

    def pick(self, values):
        return None if self.random.random() < 0.07 else self.random.choice(values)

    def id(self, prefix: str, pool_size: int):
        edge_case_ids = ["", "\uffee", "\U0001f600"]
        return self.pick(
            [f"{prefix}0"] * (pool_size // 2)
            + [f"{prefix}{n}" for n in range(pool_size)]
            + edge_case_ids
        )

    def time(self) -> datetime:
        day = datetime.fromisoformat(self.random.choice(HIGH_VOLUME_DATES)) + timedelta(
            self.random.randrange(6)
        )
        return day + timedelta(seconds=self.random.choice([0, 0, 1, 1800, 86399]))

    def stamps(self) -> dict:
        self.row_no += self.random.randrange(1, 10**10)
        return {
            "row_no": self.row_no,
            "update_no": self.row_no,
            "received_at": self.time(),
        }

    def order(self) -> dict:
        return {
            **self.stamps(),
            "order_id": (
                self.id("o", 300)
                if self.random.random() < 0.1
                else f"o{self.random.randrange(1, 300)}"
            ),
            "customer_id": self.id("c", 150),
            "order_status": self.pick(STATUSES),
            "order_purchase_timestamp": self.pick([self.time()]),
            "order_delivered_customer_date": self.pick([self.time(), None]),
        }

    def item(self) -> dict:
        amounts = [Decimal(amount) for amount in AMOUNTS]
        return {
            **self.stamps(),
            "order_id": self.id("o", 320),
            "item_no": self.pick([1, 2]),
            "product_id": self.id("p", 60),
            "seller_id": self.id("s", 12),
            "price": self.pick(amounts),
            "freight_value": self.pick(amounts),
        }

    def customer(self) -> dict:
        return {
            **self.stamps(),
            "customer_id": self.id("c", 140),
            "customer_unique_id": self.id("c", 120),
            "customer_zip_code_prefix": self.pick(["00123"] * 9 + ["01234567890"]),
            "customer_city": self.pick(["alpha"] * 12 + CITIES),
            "customer_state": self.pick(["AA"] * 6 + ["BB", "aa", "AA ", ""]),
        }

    def product(self) -> dict:
        measurements = {
            name: self.pick([-1, 0, 1, 1000, 1001, 2**31 - 1])
            for name in STAGING_SCHEMAS["stg_products"].names[3:7]
        }
        category = self.pick(CATEGORIES)
        return {
            **self.stamps(),
            "product_id": self.id("p", 55),
            "product_category_name": category,
            **measurements,
        }

    def seller(self) -> dict:
        location = {
            "seller_city": self.pick(CITIES),
            "seller_state": self.pick(["AA", "BB"]),
        }
        return {**self.stamps(), "seller_id": self.id("s", 10), **location}

    def update(self) -> dict:
        return {**self.order(), "order_id": self.id("o", 90), "changed_at": self.time()}

    def with_copies(self, rows: list[dict]) -> list[dict]:
        return rows + self.random.sample(rows, len(rows) // 8)

    def csv_records(
        self, columns: list[str], rows: list[dict], dialect: int
    ) -> list[str]:
        """Serialize rows as CSV records, some deliberately malformed, in the given ``dialect`` (0, 1 or 2)."""
        columns = [columns, columns[::-1], [*columns[:-1], "long\nremark"]][dialect]
        header = [
            columns,
            [f" {name.replace('_', '-', 1).replace('_', '.', 1)} " for name in columns],
            columns,
        ][dialect]
        body = [
            [self.csv_value(row.get(name, self.pick(CITIES))) for name in columns]
            for row in rows
        ]
        body = [
            self.random.choice([fields] * 20 + [fields[1:], [*fields, ""], []])
            for fields in body
        ]
        records = []
        for fields in [header, *body, []]:
            buffer = io.StringIO()
            csv.writer(
                buffer, quoting=csv.QUOTE_ALL if dialect == 2 else csv.QUOTE_MINIMAL
            ).writerow(fields)
            records.append(
                buffer.getvalue().removesuffix("\n" if dialect == 1 else "\r\n")
            )
        return ["\ufeff" * bool(dialect) + records[0], *records[1:]]

    def csv_value(self, value):
        return (
            self.random.choice(BAD_VALUES)
            if not isinstance(value, str) and self.random.random() < 0.1
            else value
        )


def _generate_landing_records(
    generator: _DataGenerator, tables: dict[str, list[dict]]
) -> list[dict]:
    files = {
        ("007", "orders.csv"): ["order_id,ORDER-ID", "o1,o1"],
        ("007", "order_items.csv"): ["order_id,price"],
        ("007", "zero bytes.csv"): [""],
        ("007", "blank+header.csv"): ["", "1,2", "\r"],
        ("007", "odd `names` [1].csv"): ["folder,a(b),,größe", "1,-2.5,x,", "+2,3,,"],
        ("007", "LOUD.CSV"): ["a", "1"],
        ("007", "old/orders.csv"): ["order_id", "o1"],
        ("notes only", "notes.txt"): ["nothing to load"],
    }
    for dialect, folder in enumerate(["drop 1", "drop=2%20+", "drop[3]"]):
        for table, file_name in STAGING_FILES.items():
            rows = tables[table][dialect::3]
            if table == "stg_translation":
                rows = [
                    {**row, "product_category_name_english": folder}
                    for row in tables[table][4 - 2 * dialect :]
                ]
            files[folder, file_name] = generator.csv_records(
                SOURCE_FILE_SCHEMAS[file_name].names, rows, dialect
            )
    del files["drop=2%20+", "products.csv"]
    return [
        {
            "folder": folder,
            "file_name": file_name,
            "record_no": 5 + 3 * index,
            "raw_text": text,
        }
        for (folder, file_name), records in files.items()
        for index, text in enumerate(records)
    ]


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write every input table to ``output_dir`` as Parquet. Tables missing from ``tables`` are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> str:
    generator = _DataGenerator(seed)
    items = [generator.item() for _ in range(900)]
    tables = {
        "stg_orders": generator.with_copies([generator.order() for _ in range(400)]),
        "stg_items": generator.with_copies(items)
        + [{**item, **generator.stamps()} for item in items[:60]],
        "stg_customers": [generator.customer() for _ in range(260)],
        "stg_products": [generator.product() for _ in range(160)],
        "stg_sellers": [generator.seller() for _ in range(30)],
        "stg_translation": [
            {
                "product_category_name": name,
                "product_category_name_english": f"en {name.lower()}",
            }
            for name in CATEGORIES
            if name not in ("b", "c")
        ],
        "order_updates": generator.with_copies(
            [generator.update() for _ in range(300)]
        ),
    }
    tables["landing_records"] = _generate_landing_records(generator, tables)
    for rows in tables.values():
        generator.random.shuffle(rows)
    return write_tables(output_dir, tables)
