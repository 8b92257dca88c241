"""Helpers for building small input tables and comparing results."""

import math
from collections.abc import Iterable, Mapping
from datetime import date, datetime
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession

from rxtide.plans import sql
from rxtide.schema import TABLE_TYPES
from rxtide.session import MAX_BROADCAST_BYTES, MAX_GROUP_ROWS, MAX_INDICATORS

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}
# Low thresholds force the large-table execution strategies on small test inputs.
AT_SCALE_SETTINGS = {
    MAX_BROADCAST_BYTES.setting: "0",
    MAX_GROUP_ROWS.setting: "9",
    MAX_INDICATORS.setting: "60",
}

DEFAULT_SALE = {
    "pharmacy_name": "Hillside",
    "province": "Kigali",
    "drug_id": "DRUG A",
    "atc_code": "R03",
    "sale_date": date(2024, 8, 31),
    "units_sold": 10,
    "available_stock": 70,
    "season": "Icyi",
    "price_per_unit": 25.0,
    "promotion": 0,
    "effectiveness_rating": 5,
    "population_density": "medium",
    "income_level": "medium",
}
DEFAULT_REQUEST = {
    "batch_id": 1,
    "received_at": datetime(2024, 1, 1, 9, 30),
    "pharmacy_name": "Hillside",
    "province": "Kigali",
    "drug_id": "DRUG A",
    "atc_code": "M01AB",
    "season": "Urugaryi",
    "target_date": "2024-01-01",
    "start_date": "2024-01-01",
    "end_date": "2024-01-30",
    "available_stock": "470",
    "price_per_unit": "33.04",
    "promotion": "1",
    "effectiveness_rating": "5",
    "population_density": "high",
    "income_level": "medium",
    "expiration_date": "2024-12-31",
    "stock_entry_timestamp": "2023-12-01",
}


def make_sales_rows(*overrides: Mapping) -> list[dict]:
    """Build one row per mapping of overrides to ``DEFAULT_SALE``, with ``row_id`` starting at 1."""
    return [
        {**DEFAULT_SALE, "row_id": row_id, **override}
        for row_id, override in enumerate(overrides, start=1)
    ]


def make_request_rows(*overrides: Mapping) -> list[dict]:
    """Build one row per mapping of overrides to the valid ``DEFAULT_REQUEST``, with ``request_id`` starting at 1."""
    return [
        {**DEFAULT_REQUEST, "request_id": index + 1, "record_index": index, **override}
        for index, override in enumerate(overrides)
    ]


def make_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    schema = pa.schema(
        {name: ARROW_TYPES[dtype] for name, dtype in TABLE_TYPES[table_name].items()}
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_sales_df(spark: SparkSession, *overrides: Mapping) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table("pharmacy_sales", make_sales_rows(*overrides))
    )


def make_request_df(spark: SparkSession, *overrides: Mapping) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table("range_requests", make_request_rows(*overrides))
    )


def write_tables(
    folder: Path, without: Iterable[str] = (), **tables: Iterable[Mapping]
) -> str:
    """Append one Parquet file to each named table in ``folder``, dropping the columns listed in ``without``."""
    for table_name, rows in tables.items():
        table_path = folder / f"{table_name}.parquet"
        table_path.mkdir(parents=True, exist_ok=True)
        part_index = len(list(table_path.iterdir()))
        pq.write_table(
            make_arrow_table(table_name, rows).drop_columns(list(without)),
            table_path / f"part-{part_index}.parquet",
        )
    return str(folder)


def run_sql(source: str, statement: str) -> pa.Table:
    """Run a DuckDB statement against the tables in ``source`` and return the result."""
    with duckdb.connect() as connection:
        for table_name in TABLE_TYPES:
            path = Path(source) / f"{table_name}.parquet"
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table_name)
        return pa.table(connection.sql(statement))


def run_named_sql(source: str, name: str) -> pd.DataFrame:
    """Run one of the library's SQL statements or fragments and return the result sorted by its first column."""
    pdf = run_sql(source, sql.render_statement(name)).to_pandas()
    return pdf.sort_values(pdf.columns[0], ignore_index=True)


def values(df: DataFrame, *columns: str, by: str | None = None) -> list:
    """Collect ``columns`` as tuples (or scalars for a single column), optionally sorted by the ``by`` column."""
    rows = (df.orderBy(by) if by else df).select(*columns).collect()
    return [row[0] if len(columns) == 1 else tuple(row) for row in rows]


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return a pass-through DataFrame and an accumulator that counts the rows read from it."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, ignoring row order and allowing for floating-point rounding error."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    sort_columns = [
        field.name for field in actual.schema if not pa.types.is_floating(field.type)
    ]
    sorted_rows = (
        sorted(
            table.to_pylist(),
            key=lambda row: [repr(row[name]) for name in sort_columns],
        )
        for table in (actual, expected)
    )
    for actual_row, expected_row in zip(*sorted_rows):
        mismatches = {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if not _values_match(actual_row[name], expected_row[name])
        }
        assert not mismatches, f"{mismatches} in {actual_row}"


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
