"""Tests for reading sales, loading exports and publishing reports. All malformed lines and payloads are synthetic."""

import logging
from datetime import date, datetime

import pytest

from rxtide.plans import advice, requests
from rxtide.session import DUPLICATE_JSON_KEYS_SETTING
from rxtide.sources.order import assign_row_ids
from rxtide.sources.reports import Report, read_report, write_report
from rxtide.sources.tables import read_sales
from rxtide.workspace import create_literal_df
from tests.helpers import assert_same_rows, make_sales_df, values, write_tables

HEADER = "Drug_ID,Pharmacy_Name,Date,units_sold,available_stock"
EARLIER_FILE = [HEADER, "A,Hillside,2024-05-01,10,900"]
LATER_FILE = [
    HEADER,
    *["A,Hillside,2024-04-30,10,700"] * 39,
    "A,Hillside,2024-05-01,10,5",
    'A,"open',
]


def make_export_rows(file_id, *lines):
    return [
        {"file_id": file_id, "line_no": line_no, "line_text": text}
        for line_no, text in enumerate(lines, start=1)
    ]


@pytest.mark.parametrize("name", ["sales.csv", "SALES.CSV", "sales of may"])
def test_read_sales_casts_csv_columns_by_name_and_preserves_row_order(
    spark, tmp_path, name
):
    path = tmp_path / name
    lines = [
        f"Unnamed: 0,{HEADER},Supply_Chain_Delay",
        '0,A,"Lake, ""North""",2024-05-01,12.0,NA,None',
        "1,B,,soon,1.5,3,",
    ]
    path.write_text("\n".join(lines))
    sales_df = read_sales(spark, str(path))
    columns = (
        "pharmacy_name",
        "sale_date",
        "units_sold",
        "available_stock",
        "supply_chain_delay",
    )
    assert values(sales_df, *columns, by="row_id") == [
        ('Lake, "North"', date(2024, 5, 1), 12, None, "None"),
        (None, None, None, 3, None),
    ]
    assert "Unnamed: 0" in sales_df.columns
    assert "season" not in sales_df.columns


@pytest.mark.parametrize("file_format", ["csv", "json", "parquet"])
def test_report_round_trip_preserves_values(spark, tmp_path, file_format):
    drug_ids = [None, "", " padded ", 'a,"b"', "two\nlines", "back\\slash", "é"]
    timestamp = datetime(2024, 1, 2, 3, 4, 5, 678901)
    rows = [
        {"drug_id": drug_id, "price_per_unit": 1 / 3, "sale_timestamp": timestamp}
        for drug_id in drug_ids
    ]
    sales_df = make_sales_df(spark, *rows)
    sales_df = sales_df.withColumn(
        "sale_timestamp", sales_df.sale_timestamp.cast("timestamp_ntz")
    )
    write_report(spark, tmp_path, {"sales": sales_df}, file_format)
    assert_same_rows(read_report(spark, tmp_path, "sales"), sales_df)


def test_report_is_overwritten_only_by_successful_run(spark, tmp_path):
    write_report(spark, tmp_path, {"numbers": spark.range(5)})
    write_report(spark, tmp_path, {"numbers": spark.range(2)})
    with pytest.raises(ZeroDivisionError), Report(spark, tmp_path) as report:
        report.write({"numbers": spark.range(9), "broken": lambda: 1 / 0})
    assert values(read_report(spark, tmp_path, "numbers"), "id", by="id") == [0, 1]
    with pytest.raises(FileNotFoundError):
        read_report(spark, tmp_path, "broken")


@pytest.mark.parametrize(
    "line_numbers", [(-3, 0, 7), (-(2**63), 0, 2**63 - 1)], ids=["close", "far apart"]
)
def test_row_ids_are_unique_positive_and_ordered_for_extreme_keys(
    any_spark, line_numbers
):
    keys = [
        (file_id, line_no)
        for file_id in (-(2**63), -1, 2**40, 2**63 - 1)
        for line_no in line_numbers
    ]
    indexed_df = assign_row_ids(
        create_literal_df(
            any_spark, reversed(keys), {"file_id": "bigint", "line_no": "bigint"}
        )
    )
    actual = values(indexed_df, "row_id", "file_id", "line_no", by="row_id")
    assert [row[1:] for row in actual] == keys
    assert len({row_id for row_id, *_ in actual if row_id > 0}) == len(keys)


def test_generated_row_ids_are_ordered_by_file_name_not_size(spark, tmp_path):
    for file_units in ([0], range(1, 300)):
        rows = [{"units_sold": units} for units in file_units]
        source = write_tables(tmp_path, without=["row_id"], pharmacy_sales=rows)
    assert values(read_sales(spark, source), "units_sold", by="row_id") == list(
        range(300)
    )


def test_duplicate_json_key_keeps_last_value_without_changing_session_config(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set(DUPLICATE_JSON_KEYS_SETTING, "false")
    session.conf.set("spark.sql.shuffle.partitions", "5")
    payload = {
        "payload_id": 1,
        "received_at": datetime(2024, 1, 1),
        "body": '{"Drug_ID": "A", "Drug_ID": "B"}',
    }
    parsed_df = requests.parse_requests(
        session, write_tables(tmp_path, request_payloads=[payload])
    )
    assert values(parsed_df, "kind", "drug_id") == [("point", "B")]
    assert session.conf.get(DUPLICATE_JSON_KEYS_SETTING) == "false"
    assert parsed_df.sparkSession.conf.get("spark.sql.shuffle.partitions") == "5"


def test_market_analyses_are_published_as_json(spark, small_source, tmp_path):
    analyses_df = advice.market_analysis(spark, small_source, str(tmp_path))
    assert list(tmp_path.glob("runs/*/market_analyses/*.json"))
    assert_same_rows(read_report(spark, tmp_path, "market_analyses"), analyses_df)
