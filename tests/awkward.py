"""Small synthetic test exports in which nearly every row is an edge case.

Values are sampled from short lists, so duplicate keys, orphaned foreign keys and ties are far more
common than in real data.
"""

from __future__ import annotations

import datetime
import random
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ordermill.schemas import (
    CSV_RECORDS_SCHEMA,
    DETAILS,
    ENTITIES,
    GEOLOCATION,
    ITEMS,
    ORDERS,
    UPDATE_FEEDS,
    updates_schema,
)

SCHEMAS = {
    **{entity.name: entity.raw.schema for entity in ENTITIES},
    **{
        UPDATE_FEEDS[entity.name]: updates_schema(entity)
        for entity in (ORDERS, *DETAILS)
    },
    "csv_records": CSV_RECORDS_SCHEMA,
}

_DAYS = [
    "2016-12-25",
    "2017-10-01",
    "2017-10-02",
    "2017-11-30",
    "2017-12-25",
    "2018-07-02",
]
_TIME_SUFFIXES = [
    "",
    " 00:00:00",
    " 18:00:00",
    "T23:59:59.5",
    " 07:30",
    "T23:30:00-03:00",
    " 01:00+02",
]
_INVALID_TIMESTAMPS = [None, "", " ", "n/a", "2017", "2017-02-30", "31/12/2017 10:00"]
_INVALID_TIMESTAMPS += ["0000-00-00 00:00:00"]
TIMESTAMPS = (
    [day + suffix for day in _DAYS for suffix in _TIME_SUFFIXES]
    + [" 2017-10-01 "]
    + _INVALID_TIMESTAMPS
)
AMOUNTS = [
    None,
    *map(Decimal, ["0.00", "0.01", "0.05", "-7.35", "10.00", "10.00", "99999.99"]),
]
SCORES = [
    *"1234555",
    None,
    "",
    "5.0",
    "4.5",
    " 4",
    "-1",
    "+2",
    "10",
    "1.2.3",
    ".",
    ".5",
    "3.",
]
SCORES += ["5\n", "1e1", "NaN", "٥", "★★★"]
TEXTS = [
    None,
    "",
    " ",
    "fine",
    ' a, "b" ',
    "back\\",
    '\\"',
    "one\r\ntwo\rthree\n",
    "#1 📦",
    "\x00",
]
STATUSES = ["delivered"] * 9 + ["shipped", "created", "canceled", "Delivered", "", None]
HOT_KEYS = {
    "order_id": "o0",
    "product_id": "p0",
    "geolocation_zip_code_prefix": "01037",
}
DEGREES = [None, 0.0, -0.0, 10.5, 10.5, -23.25, 45.0, 90.0, 120.0, -200.0, float("nan")]
MEASURES = [None, 0.0, 250.0, 3000.0, float("nan"), float("inf")]
CSV_TEXTS = [
    "",
    ",,,,,,",
    "o1,1,p1,s1,2017-10-01,12.90,0",
    '"o1","002","p,1","s ""1""","n/a","-0.5",""',
    'o1,1,"two\r\nlines",\\, 2017-10-01 ,1,2',
    'r1,o1,5,"""",""",""",2017-10-01,2017-10-02T10:00:00',
    "o1,1,p1,s1,2017-10-01,12.90",
    "o1,1,p1,s1,2017-10-01,12,90,3",
    'o1,1,p"1,s1,2017-10-01,1,2',
    'o1,1,"p1"x,s1,2017-10-01,1,2',
    'o1,1, "p1",s1,2017-10-01,1,2',
    "o1,1,p1,s1,2017-10-01,1,2\n",
    'o1,"1\n",p1,s1,2017-10-01,1,2',
    "o1,1234567890,p1,s1,,1,2",
    "o1,1,p1,s1,,1.234,2",
    "o1,1,p1,s1,,1,$2",
    "o1,1,p1,s1,,9999999999999999.99,1",
    "o1,1,p1,s1,,10000000000000000,1",
]


def _make_ids(prefix: str, count: int) -> list[str | None]:
    return [
        None,
        "",
        f"{prefix}é",
        f"{prefix}😀",
        *(f"{prefix}{i}" for i in range(count)),
    ]


def _candidate_values(entity_name: str, column: str, dtype: str) -> list:
    order_ids = [f"o{i}" for i in range(90)] + ["o0"] * 10
    by_name = {
        "order_id": (
            order_ids + [None] * 3 if entity_name == "order_reviews" else order_ids
        ),
        "order_item_id": [1, 2, 3],
        "order_status": STATUSES,
        "customer_id": _make_ids("c", 30),
        "customer_unique_id": _make_ids("c", 40),
        "product_id": _make_ids("p", 12),
        "seller_id": _make_ids("s", 5),
        "review_id": _make_ids("r", 100),
        "review_score": SCORES,
        "payment_type": ["card", "CARD", "wallet", "", None],
        "product_category_name": [
            "toys",
            "Toys",
            "garden",
            "unknown",
            "a|b",
            "",
            None,
            None,
        ],
        "zip_code_prefix": ["01037", " 01037 ", "1037", "20000", "30000", "", None],
        "city": ["sãovila", " SÃOVILA", "saovila", "rio|claro", "", None],
        "state": ["QL", "ql ", "XM", "", None],
        "lat": DEGREES,
        "lng": DEGREES,
    }
    by_type = {
        "timestamp": TIMESTAMPS,
        "string": TEXTS,
        "double": MEASURES,
        "int": [None, 0, 1, 2, 12],
    }
    matches = [choices for name, choices in by_name.items() if column.endswith(name)]
    return matches[0] if matches else by_type.get(dtype, AMOUNTS)


def write_exports(folder: Path, **rows: list[dict]) -> str:
    """Write all exports and feeds as Parquet; omitted tables are empty and omitted columns null."""
    for name, ddl in SCHEMAS.items():
        table = pa.Table.from_pylist(
            rows.get(name, []), to_arrow_schema(StructType.fromDDL(ddl))
        )
        pq.write_table(table, folder / f"raw_{name}.parquet")
    return str(folder)


def write_edge_case_exports(folder: Path, seed: int = 1, hot_rows: int = 0) -> str:
    """Write a random set of edge-case exports.

    To simulate skew, items, geolocation and order updates get ``hot_rows`` extra rows for each of
    their ``HOT_KEYS``.
    """
    rng = random.Random(seed)
    row_counts = {"order_items": 400, "customers": 45, "products": 20, "sellers": 12}

    def generate_rows(entity, count: int) -> list[dict]:
        choices = {
            name: _candidate_values(entity.name, name, dtype)
            for name, dtype in entity.columns.items()
        }
        return [
            {name: rng.choice(values) for name, values in choices.items()}
            for _ in range(count)
        ]

    def generate_hot_rows(entity) -> list[dict]:
        keys = [key for key in HOT_KEYS if key in entity.columns]
        return [
            {**row, key: HOT_KEYS[key]}
            for key in keys
            for row in generate_rows(entity, hot_rows)
        ]

    def random_timestamp() -> datetime.datetime:
        offset = datetime.timedelta(
            seconds=rng.choice([0, 0.5, 3599, 3600, 86400, 86401, 200000])
        )
        return datetime.datetime(2018, 7, 1, tzinfo=datetime.UTC) + offset

    tables = {
        entity.name: generate_rows(entity, row_counts.get(entity.name, 120))
        for entity in ENTITIES
    }
    tables["order_items"] += generate_hot_rows(ITEMS)
    tables["geolocation"] += generate_hot_rows(GEOLOCATION)
    tables["order_updates"] = [
        {
            "update_id": i,
            "changed_at": random_timestamp(),
            "landed_at": random_timestamp(),
            **order,
        }
        for i, order in enumerate(generate_rows(ORDERS, 80) + generate_hot_rows(ORDERS))
    ]
    with_duplicates = {
        name: rows + rng.sample(rows, len(rows) // 8) for name, rows in tables.items()
    }
    entities = ("order_items", "order_reviews", "Order_Items")
    records = [(entity, text) for entity in entities for text in CSV_TEXTS * 2]
    with_duplicates["csv_records"] = [
        {
            "record_id": i,
            "entity": entity,
            "file_name": rng.choice(["a.csv", "b.csv"]),
            "record_no": 1 + i % 25,
            "csv_text": text,
        }
        for i, (entity, text) in enumerate(records)
    ]
    for entity in DETAILS:
        keyed_rows = [
            row
            for row in generate_rows(entity, 150)
            if None not in map(row.get, entity.key)
        ]
        changes = [
            {
                "update_id": i,
                "changed_at": random_timestamp(),
                "landed_at": random_timestamp(),
                **row,
            }
            | {"change_type": rng.choice(["upsert", "upsert", "delete", "DELETE"])}
            for i, row in enumerate(keyed_rows)
        ]
        with_duplicates[UPDATE_FEEDS[entity.name]] = changes + changes[::8]
    return write_exports(folder, **with_duplicates)
