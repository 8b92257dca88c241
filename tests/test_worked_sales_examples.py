"""Tests for data quality checks, encodings and analyses on small sales datasets with hand-calculated results."""

from datetime import date, datetime

import pytest

from rxtide.plans import analysis, features, quality, training
from rxtide.schema import SALES_TYPES
from tests.helpers import DEFAULT_SALE, make_sales_rows, values, write_tables

MAY = date(2024, 5, 31)
JUNE = date(2024, 6, 1)
NEXT_YEAR = date(2025, 1, 1)


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that runs a job on default sales records, overriding the named columns with the given rows."""

    def run_job(job, columns, *rows):
        overrides = [dict(zip(columns.split(), row, strict=True)) for row in rows]
        return job(
            spark, write_tables(tmp_path, pharmacy_sales=make_sales_rows(*overrides))
        )

    return run_job


def collect_sorted_rows(df):
    return list(map(tuple, df.orderBy(*df.columns).collect()))


def test_drop_missing(spark, tmp_path):
    samples_by_type = {
        "string": "None",
        "int": 0,
        "double": 0.0,
        "timestamp_ntz": datetime(2024, 1, 1),
    }
    fill_values = {
        name: samples_by_type[dtype]
        for name, dtype in SALES_TYPES.items()
        if name not in DEFAULT_SALE
    }
    overrides = [
        fill_values,
        {"season": ""},
        {"season": None},
        {"drug_id": None},
        {"units_sold": None},
        dict.fromkeys(DEFAULT_SALE),
    ]
    assert collect_sorted_rows(
        quality.drop_missing(
            spark, write_tables(tmp_path, pharmacy_sales=make_sales_rows(*overrides))
        )
    ) == [
        (1, True, True, True, True),
        (2, True, True, True, False),
        (3, True, False, True, False),
        (4, True, True, False, False),
        (5, False, False, False, False),
    ]


def test_invalid_values(run):
    rows = [("icyi", "Unknown", ""), ("icyi", "R03 ", None), (None, None, "higher")]
    result_df = run(quality.invalid_values, "season atc_code income_level", *rows)
    assert collect_sorted_rows(result_df) == [
        ("atc_code", "R03 ", 1),
        ("income_level", "", 1),
        ("season", "icyi", 2),
    ]


def test_season_mismatches(run):
    rows = [
        (MAY, "Itumba"),
        (JUNE, "Itumba"),
        (JUNE, "Icyi "),
        (NEXT_YEAR, None),
        (None, "Winter"),
    ]
    result_df = run(quality.season_mismatches, "sale_date season", *rows).drop(
        "pharmacy_name", "sale_date"
    )
    assert collect_sorted_rows(result_df) == [
        (2, "Itumba", "Icyi"),
        (3, "Icyi ", "Icyi"),
        (4, None, "Urugaryi"),
    ]


def test_distinct_series(run):
    rows = [
        ("A", "Kigali", 1),
        ("A", "Kigali", 2),
        ("A", None, 0),
        ("a", "Kigali", -1),
        ("B", "Kigali", None),
    ]
    result_df = run(features.distinct_series, "drug_id province units_sold", *rows)
    assert collect_sorted_rows(result_df) == [
        ("A", "Hillside", None),
        ("A", "Hillside", "Kigali"),
        ("a", "Hillside", "Kigali"),
    ]


def test_latest_values(run):
    rows = [
        (JUNE, 0, None, "Icyi"),
        (JUNE, None, None, ""),
        (MAY, 9, -1, "Itumba"),
        (None, 7, 7, "Icyi"),
    ]
    columns = "sale_date units_sold available_stock season"
    result_df = run(features.latest_values, columns, *rows)
    assert values(result_df, *columns.split(), "center_type") == [
        (JUNE, 0, -1, "", None)
    ]


def test_season_context(run):
    rows = [
        (MAY, "Umuhindo", "M01AE"),
        (None, "Urugaryi", "N05C"),
        (JUNE, "icyi", "R03"),
        (NEXT_YEAR, "Icyi", None),
    ]
    result_df = run(features.season_context, "sale_date season atc_code", *rows)
    assert collect_sorted_rows(result_df.drop("season_period", "risk_profile")) == [
        (1, "Itumba", 3, "Propionic_derivatives", "Propionic_Acid", 1.4, 1.2),
        (2, None, 4, "Sleep_medications", "Sleep_Medications", 1.2, 1.2),
        (3, "Icyi", 1, "Respiratory_drugs", "Respiratory_Drugs", 1, 1),
        (4, "Urugaryi", 2, "Other", "General", 1, 1),
    ]


def test_standardize(run):
    rows = [
        (MAY, 10, 0, None),
        (JUNE, 30, 0, None),
        (NEXT_YEAR, 50, 1, 3),
        (None, None, None, 4),
    ]
    columns = "available_stock promotion competitor_count"
    actual = values(
        run(features.standardize, f"sale_date {columns}", *rows),
        *columns.split(),
        by="row_id",
    )
    assert actual == [(-1, 0, None), (1, 0, None), (3, 0, None), (None, None, None)]


def test_one_hot_encode(run):
    rows = [(MAY, "b", ""), (JUNE, "B", None), (NEXT_YEAR, "A", "Clinic")]
    assert collect_sorted_rows(
        run(features.one_hot_encode, "sale_date pharmacy_name center_type", *rows)
    ) == [
        (1, 9, [1, 2, 3, 4, 5, 6, 7, 8]),
        (2, 9, [0, 2, 3, 4, 5, 6, 7]),
        (3, 9, [2, 3, 4, 5, 6, 7]),
    ]


def test_center_type_demand(run):
    rows = [
        ("I", None, 90),
        ("I", "Clinic", 1),
        ("I", "Clinic", 2),
        *((drug, "Retail", 5) for drug in "HGFEDCBA"),
    ]
    expected = [
        ("Clinic", "I", 1, 2, 1.5),
        *(("Retail", drug, rank, 1, 5) for rank, drug in enumerate("ABCDEFG", 2)),
    ]
    assert (
        collect_sorted_rows(
            run(analysis.center_type_demand, "drug_id center_type units_sold", *rows)
        )
        == expected
    )


def test_correlation_matrix(run):
    result_df = run(
        analysis.correlation_matrix,
        "units_sold available_stock",
        (1, 1),
        (2, 3),
        (3, 2),
        (9, None),
    )
    cells = {
        (left_col, right_col): stats
        for left_col, right_col, *stats in result_df.collect()
    }
    assert len(cells) == 100
    assert (
        cells["units_sold", "available_stock"]
        == cells["available_stock", "units_sold"]
        == pytest.approx([3, 0.5])
    )
    edge_case_cells = [
        cells["units_sold", name]
        for name in ("units_sold", "promotion", "holiday_week")
    ]
    assert edge_case_cells == [[4, pytest.approx(1)], [4, None], [0, None]]


def test_daily_sales(run):
    rows = [
        ("A", MAY, 4),
        ("A", MAY, -1),
        ("F", JUNE, 3),
        ("F", MAY, None),
        *((drug, None, 9) for drug in "BCDE"),
    ]
    assert collect_sorted_rows(
        run(analysis.daily_sales, "drug_id sale_date units_sold", *rows)
    ) == [
        ("pharmacy", "Hillside", MAY, 3),
        ("pharmacy", "Hillside", JUNE, 3),
        ("top_drug", "A", MAY, 3),
    ]


def test_effectiveness_impact(run):
    rows = [(0, 0), (0, 8), (12, 6), (12, 14), (None, 99), (5, None)]
    result_df = run(
        analysis.effectiveness_impact, "effectiveness_rating units_sold", *rows
    )
    assert collect_sorted_rows(result_df) == [
        (0, 2, 4, pytest.approx(0.6)),
        (12, 2, 10, pytest.approx(0.6)),
    ]


def test_geographic_variation(run):
    rows = [
        ("A", "Kigali", 10),
        ("A", "Kigali", 14),
        ("A", "Western", 3),
        ("A", "Eastern", 3),
        ("A", None, 99),
    ]
    result_df = run(
        analysis.geographic_variation,
        "drug_id province units_sold",
        *rows,
        ("B", "Kigali", 0),
    )
    assert collect_sorted_rows(result_df) == [
        ("A", "Kigali", 12, "Eastern", 3, 4),
        ("B", "Kigali", 0, "Kigali", 0, None),
    ]


def test_season_impact(run):
    rows = [
        ("Icyi", -1),
        ("Icyi", 5),
        ("icyi", 2),
        ("Itumba", 1),
        ("Itumba", 1),
        ("Itumba", 7),
        (None, 50),
    ]
    assert collect_sorted_rows(
        run(analysis.season_impact, "season units_sold", *rows)
    ) == [
        ("Icyi", 2, 4, 2, 2, pytest.approx(18**0.5), 2, 0),
        ("Itumba", 3, 9, 3, 1, pytest.approx(12**0.5), 1, 50),
        ("icyi", 1, 2, 2, 2, None, 3, 0),
    ]


def test_rule_accuracy(run):
    # In Kigali, the rule predicts 170 when stock is below 100 and 120 when stock is null.
    result_df = run(
        training.rule_accuracy, "available_stock units_sold", (70, 200), (None, 80)
    )
    assert collect_sorted_rows(result_df) == [
        pytest.approx(
            ("Hillside", 2, 1250, 1250**0.5, 35, 47 / 72, 32.5, (47 / 72 + 0.675) / 2)
        )
    ]
