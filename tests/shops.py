"""Helpers for building small shop datasets. All names, phone numbers and payments are synthetic."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tradeloom.sources.schemas import SOURCE_SCHEMAS
from tradeloom.sources.shop import Shop

Rows = Iterable[Sequence | Mapping]

at = datetime.fromisoformat


def create_arrow_table(schema: str, rows: Rows) -> pa.Table:
    """Build an Arrow table from sequences or mappings. Omitted columns are null; timestamps may be ISO strings."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, Mapping) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]

    def get_value(record: Mapping, field: pa.Field):
        value = record.get(field.name)
        return (
            at(value)
            if pa.types.is_timestamp(field.type) and isinstance(value, str)
            else value
        )

    return pa.table(
        {
            field.name: [get_value(record, field) for record in records]
            for field in arrow_schema
        },
        arrow_schema,
    )


def create_df(schema: str, rows: Rows) -> DataFrame:
    return SparkSession.active().createDataFrame(
        create_arrow_table(schema, rows), StructType.fromDDL(schema)
    )


def make_large_text(seed: int) -> str:
    """Generate 10 kB of random text that compresses poorly, so it is noticeable in shuffle metrics."""
    return Random(seed).randbytes(5000).hex()


def create_shop(tables: Mapping[str, Rows]) -> Shop:
    """Create an in-memory shop. Tables not provided are empty."""
    return Shop(lambda name: create_df(SOURCE_SCHEMAS[name], tables.get(name, [])))


def write_shop(source_dir: Path, tables: Mapping[str, Rows]) -> str:
    """Write the source tables as Parquet and return the directory path. Tables not provided get an empty file."""
    for name, schema in SOURCE_SCHEMAS.items():
        append_source_file(
            source_dir, name, create_arrow_table(schema, tables.get(name, []))
        )
    return str(source_dir)


def append_source_file(source_dir: Path, table_name: str, rows: pa.Table) -> None:
    """Append one Parquet file to a table in the source directory."""
    table_dir = source_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(rows, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet")


def order(number: int, updated_at: str | None, **overrides) -> dict:
    """Build an order row, by default placed by retailer ``c1`` with ``created_at`` equal to ``updated_at``."""
    ids = {
        "id": f"o{number}",
        "display_id": number,
        "customer_id": "c1",
        "cart_id": f"k{number}",
    }
    return {
        **ids,
        "created_at": updated_at,
        "updated_at": updated_at,
        "ts_order_status": "placed",
        **overrides,
    }


def make_paid_order_tables(*orders: dict, **overrides: Rows) -> dict[str, Rows]:
    """Build source tables with one payment and one line item per order. ``overrides`` adds or replaces tables."""
    return {
        "shop_order": orders,
        "shop_customer": [("c1", "Corner Shop", "555-0101", "100001")],
        "payment_session": [
            (f"s-{row['id']}", row["cart_id"], "payu", 1000) for row in orders
        ],
        "line_item": [
            (f"l-{row['id']}", row["id"], "v1", "M", 1, 1000) for row in orders
        ],
        "product": [("p1", "ST1", "Tee", "2023-01-01")],
        "product_variant": [("v1", "p1", "M"), ("v2", "p1", "L")],
        **overrides,
    }


_NORTHTOWN = {"city": " Northtown ", "province": "nan"}

# With a watermark of 2024-01-01, orders 1 to 3 pass every filter and each remaining order fails exactly one.
WORKED_EXAMPLE = {
    "shop_order": [
        order(
            1,
            "2024-03-01",
            created_at="2024-02-27 10:00",
            shipped_at="2024-02-28 23:30",
            delivered_at="2024-02-29",
            billing_address=_NORTHTOWN,
            distributor_id="d1",
            ts_order_status="delivered",
        ),
        order(2, "2024-03-02", customer_id="c2", distributor_id="d9"),
        order(3, "2024-03-03", billing_address=_NORTHTOWN, distributor_id="d1"),
        order(4, "2024-03-04", cart_id="k1", ts_order_status="not placed"),
        order(5, "2024-03-04", cart_id="k1", ts_order_status="payment pending"),
        order(6, "2024-03-04", cart_id="k1", ts_order_status=None),
        order(7, "2024-03-04", cart_id="k1", customer_id="c3"),
        order(8, "2024-03-04", cart_id="k1", customer_id="c4"),
        order(9, "2024-03-04", cart_id="k4"),
        order(10, "2024-03-04", cart_id="k5"),
        order(11, "2024-01-01", cart_id="k1"),
    ],
    "shop_customer": [
        ("c1", "\tCorner Shop ", " 555-0101", "100001"),
        ("c2", "None", None, "100002"),
        ("c3", "Sentinel", None, "888888"),
        ("c4", "No Code", None, None),
    ],
    "distributor": [("d1", "Depot One")],
    "payment_session": [
        ("s1", "k1", "payu", 100000, '{"mode":"card"}'),
        ("s2", "k2", "payu", 700, '{"mode":"bank"}'),
        ("s3", "k2", "payu", None, "{}"),
        ("s4", "k3", "payu", 5, '{"mode":null}'),
        ("s5", "k4", "manual", 900),
    ],
    "line_item": [
        ("l1", "o1", "v1", "M", 2, 19999),
        ("l2", "o1", "v1", " M ", 3, 19999),
        ("l3", "o1", "v3", "XL", 1, 5),
        ("l4", "o2", "v2", "", None, 2500),
    ],
    "cart": [
        ("k1", '{"user_agent":"OkHttp/4.9"}'),
        ("k2", '{"user_agent":"iPhone"}'),
        ("k3", '{"user_agent":"Mozilla/5.0 (iPhone)"}'),
    ],
    "loyalty_ledger": [
        ("o1", 500),
        ("o1", 250),
        ("o1", None),
        ("o2", None),
        ("o99", 1),
    ],
    "product": [
        ("p1", "ST1", " Tee ", "2023-01-01", None, ["g1", "g2", "g1", None]),
        ("p2", "ST2", "Cap", "2023-02-01", None, ["g3"]),
        ("p3", "ST3", "Retired", "2023-03-01", "2023-06-01"),
        ("p4", "ST4", "No Variants", "2023-04-01", None, []),
        ("p5", "None", "Sock", "2023-05-01", None, ["g9"]),
    ],
    "product_variant": [
        ("v1", "p1", "M"),
        ("v2", "p1", "L"),
        ("v3", "p1", "XL", "2023-06-01"),
        ("v4", "p2", "One"),
        ("v5", "p3", "S"),
        ("v6", "p5", "S"),
    ],
    "money_amount": [
        ("m1", "v1", 18000, "aaa", "2023-01-01"),
        ("m2", "v1", 19999, "bbb", "2023-02-01", None, None, 1),
        ("m3", "v1", 1, "aaa", "2023-03-01", "r1"),
        ("m4", "v1", 2, "aaa", "2023-03-01", None, "pl1"),
        ("m5", "v1", 3, "aaa", "2023-03-01", None, None, 0),
        ("m6", "v2", 2500, "aaa", None),
        ("m7", "v2", 2600, "aaa", "2023-03-01"),
        ("m8", "v6", 100, "aaa", "2023-05-01"),
        ("m9", "v6", 99, "aaa", "2023-05-01"),
    ],
    "product_category": [
        ("g1", "men/tops/tees/crew"),
        ("g2", "women/bottoms"),
        ("g3", "accessories"),
    ],
}
