"""Test data builders. All symbols, companies, prices and articles are synthetic."""

import datetime as dt
import json
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from marketsift.market import Market
from marketsift.settings import DEFAULTS, Settings
from marketsift.sources.inputs import Inputs
from marketsift.sources.schemas import INPUT_TABLES

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def day(number: int) -> dt.date:
    """Return the date ``number`` days after 2025-01-01."""
    return dt.date(2025, 1, 1) + dt.timedelta(days=number)


def make_timestamp(day_number: int, hours: float = 0) -> dt.datetime:
    return dt.datetime(2025, 1, 1, tzinfo=dt.UTC) + dt.timedelta(
        days=day_number, hours=hours
    )


def make_bar(
    symbol: str, day_number: int | None, price: float, snapshot: int = 100, **values
) -> dict:
    """Build a ``bronze_prices`` row with open/close at ``price`` and high/low at ``price`` +/- 1."""
    return {
        "symbol": symbol,
        "date": None if day_number is None else day(day_number),
        "open": price,
        "high": price + 1,
        "low": price - 1,
        "close": price,
        "adj_close": price,
        "volume": 1000,
        "ingestion_date": day(snapshot),
    } | values


def listing(symbol: str | None, snapshot: int = 100, **values) -> dict:
    """Build a ``bronze_universe`` row."""
    row = {
        "symbol": symbol,
        "name": f"{symbol} Corp",
        "sector": "Tech",
        "subsector": "Software",
    }
    return row | {"ingestion_date": day(snapshot)} | values


def make_vendor_bar(day_number: int, price: float = 10.0, **values) -> dict:
    """Build a bar in the vendor's price response format."""
    prices = dict.fromkeys(["open", "high", "low", "close"], price)
    return {"date": str(day(day_number)), **prices, "volume": 1000} | values


def make_response(
    response_id: int,
    key: str | int,
    body,
    snapshot: int = 100,
    minute: int = 0,
    error=None,
) -> dict:
    """Build a vendor response for a symbol or page number. List and dict bodies are JSON-encoded."""
    return {
        "response_id": response_id,
        "page_no" if isinstance(key, int) else "symbol": key,
        "payload": json.dumps(body) if isinstance(body, list | dict) else body,
        "error": error,
        "fetched_at": make_timestamp(snapshot, 21 + minute / 60),
        "ingestion_date": day(snapshot),
    }


def make_article(
    article_id: int, symbol: str, title: str | None = "Quiet day", **values
) -> dict:
    """Build a ``news_articles`` row with a URL derived from ``article_id``."""
    url = f"https://news.example/{article_id}"
    row = {
        "article_id": article_id,
        "symbol": symbol,
        "pos": 0,
        "title": title,
        "url": url,
    }
    return row | {"fetched_at": make_timestamp(100)} | values


def make_arrow_table(schema: str, rows: Iterable[dict | Sequence]) -> pa.Table:
    """Build a table from an input table's name or a flat schema. Missing values are null."""
    columns = [column.split() for column in INPUT_TABLES.get(schema, schema).split(",")]
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[type_name]) for name, type_name in columns]
    )
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[dict | Sequence]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def make_market(
    spark: SparkSession, bars: list[dict], settings: Settings = DEFAULTS
) -> Market:
    """Build a ``Market`` whose universe contains every symbol in ``bars``."""
    members = [listing(symbol) for symbol in {row["symbol"] for row in bars}]
    return Market.from_snapshots(
        make_df(spark, "bronze_prices", bars),
        make_df(spark, "bronze_universe", members),
        settings,
    )


def collect_sorted(df: DataFrame, *columns) -> list:
    """Collect rows as sorted tuples, or as scalars for a single column. Nulls sort first."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    sorted_rows = sorted(
        rows, key=lambda row: [(value is not None, value) for value in row]
    )
    return [row[0] for row in sorted_rows] if table.num_columns == 1 else sorted_rows


class LandingZone:
    """An input folder that tests write Parquet files to."""

    def __init__(self, spark: SparkSession, path: Path):
        self.path = path
        self.inputs = Inputs(spark, str(path))

    def deliver(self, **tables: pa.Table | list[dict]) -> Inputs:
        """Append one Parquet file to each of the named tables."""
        for name, rows in tables.items():
            table_folder = self.path / f"{name}.parquet"
            table_folder.mkdir(parents=True, exist_ok=True)
            table = rows if isinstance(rows, pa.Table) else make_arrow_table(name, rows)
            pq.write_table(
                table,
                table_folder / f"part-{len(list(table_folder.iterdir()))}.parquet",
            )
        return self.inputs
