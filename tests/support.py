"""Helpers to build small input tables and compare results. All people and orders are synthetic."""

import itertools
import json
import math
from collections import Counter
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tillstream import plain_sql, schemas

SECOND = 1_000
MINUTE = 60_000
HOUR = 3_600_000
DAY = 86_400_000

# 2024-01-01T00:00:00Z
T0 = 1_704_067_200_000

TABLES = {
    "checkout_events": schemas.delivered(schemas.CHECKOUT_EVENT),
    "payment_events": schemas.delivered(schemas.PAYMENT_EVENT),
    "checkout_messages": schemas.MESSAGE,
    "payment_messages": schemas.MESSAGE,
    "cart_requests": schemas.delivered(schemas.CART_REQUEST),
    "product_catalog": schemas.PRODUCT,
    "fraud_labels": schemas.FRAUD_LABEL,
}

_id_counter = itertools.count(1)


def millis_to_datetime(millis: int) -> datetime:
    return datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(milliseconds=millis)


def checkout(order: str | None = "o", at: int = 0, **changes) -> dict:
    """Build a valid checkout event with a total of 1000.0, `at` milliseconds after T0."""
    return {
        "event_id": f"chk_{next(_id_counter)}",
        "event_ts": T0 + at,
        "order_id": order,
        "customer_id": "cust_1",
        "customer_name": "Test Customer",
        "customer_email": "customer@shop.example",
        "customer_tier": "standard",
        "product_id": "prd_1",
        "product_name": "Kettle",
        "category": "Kitchen",
        "quantity": 2,
        "unit_price": 500.0,
        "discount_amount": 0.0,
        "currency": "inr",
        "shipping_city": "Northtown",
        "sales_channel": "web",
        "received_at": millis_to_datetime(T0 + at),
    } | changes


def payment(order: str | None = "o", at: int = MINUTE, **changes) -> dict:
    """Build a payment event that passes every rule when matched with the default `checkout`."""
    sequence_number = next(_id_counter)
    return {
        "event_id": f"pay_evt_{sequence_number}",
        "event_ts": T0 + at,
        "order_id": order,
        "payment_id": f"pay_{sequence_number}",
        "payment_method": "card",
        "payment_status": "authorized",
        "amount": 1000.0,
        "currency": "INR",
        "gateway": "Gate",
        "fraud_score": 0.1,
        "failure_reason": None,
        "received_at": millis_to_datetime(T0 + at),
    } | changes


def make_message(payload: dict | str | None, **changes) -> dict:
    """Build a topic record whose payload is a JSON-serialized event or raw text."""
    record = {
        "message_id": next(_id_counter),
        "topic_partition": 0,
        "received_at": millis_to_datetime(T0),
    }
    if isinstance(payload, dict):
        fields = dict(payload)
        record["received_at"] = fields.pop("received_at")
        payload = json.dumps(fields)
    return record | {"payload": payload} | changes


def _make_arrow_table(table: str, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLES[table]))


def make_df(spark: SparkSession, table: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(_make_arrow_table(table, rows), TABLES[table])


def deliver(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Append a Parquet file to each named input table. Other missing tables are created empty."""
    for table in TABLES:
        table_dir = data_dir / f"{table}.parquet"
        if table in tables or not table_dir.exists():
            table_dir.mkdir(parents=True, exist_ok=True)
            staging_file = table_dir / f"_{next(_id_counter)}.parquet"
            pq.write_table(
                _make_arrow_table(table, tables.get(table, [])), staging_file
            )
            staging_file.rename(table_dir / staging_file.name[1:])
    return str(data_dir)


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def values(df: DataFrame, *columns: str) -> list:
    """Collect sorted values for a single column, or sorted tuples for multiple columns."""
    rows = [tuple(row) for row in df.select(*columns).orderBy(*columns).collect()]
    return [row[0] for row in rows] if len(columns) == 1 else rows


def run_reference_sql(
    name: str, data_dir: str, tables: Iterable[str] = TABLES
) -> list[dict]:
    """Run one of the library's reference SQL statements in DuckDB and return its rows."""
    with duckdb.connect() as connection:
        for table in tables:
            path = Path(data_dir) / f"{table}.parquet"
            connection.read_parquet(
                str(path / "*" if path.is_dir() else path)
            ).create_view(table)
        return (
            connection.sql(plain_sql.build_statement(name)).to_arrow_table().to_pylist()
        )


def assert_same_rows(
    actual: Iterable[Mapping],
    expected: Iterable[Mapping],
    inexact_columns: Iterable[str] = (),
) -> None:
    """Assert rows are equal as multisets. Doubles must match exactly outside `inexact_columns`."""

    def to_multiset(rows: Iterable[Mapping]) -> Counter:
        return Counter(
            tuple(normalize_field(name, row[name]) for name in sorted(row))
            for row in rows
        )

    def normalize_field(name: str, value: object) -> tuple:
        if isinstance(value, float) and math.isnan(value):
            return name, "NaN"
        if isinstance(value, float) and name in inexact_columns:
            # Scale by an irrational factor so that short decimals avoid rounding ties.
            return name, f"{value * math.e + 1:.9g}"
        return name, value

    actual = to_multiset(actual)
    expected = to_multiset(expected)
    unexpected = list(actual - expected)
    missing = list(expected - actual)
    assert (sorted(unexpected, key=str)[:2], sorted(missing, key=str)[:2]) == ([], [])
