"""Tests for optimizations that avoid extra scans, shuffles and copies of large tables. All input is synthetic."""

from datetime import date
from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F

from rxtide.models import histograms, moments, trees
from rxtide.models.base import Inputs
from rxtide.models.history import SalesHistory
from rxtide.operators import features, request_features, series
from rxtide.session import MLLIB_ROWS_SETTING
from rxtide.workspace import stage
from tests.helpers import with_read_counter, make_sales_df, values
from tests.test_large_trees import INPUTS, assert_equals_mllib, design


@pytest.fixture(scope="module")
def binning(spark):
    session = spark.newSession()
    session.conf.set(MLLIB_ROWS_SETTING, "0")
    return session


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(("width", "n_grids"), [(1, 2), (16, 3), (256, 5), (1024, 6)])
def test_shared_grids_produce_per_feature_histograms(width, n_grids):
    rng = np.random.default_rng(1)
    sizes = [32, 2, 32, 7, 1, 32, 3, 4, 9]
    bins = np.array([rng.integers(size, size=500, dtype=np.uint8) for size in sizes])
    row_indices = np.arange(0, 500, 2)
    nodes = rng.integers(width, size=250, dtype=np.uint16)
    labels = rng.integers(-50, 50, size=250)
    expected = np.zeros((len(sizes), histograms.BINS, width), complex)
    for histogram, feature_bins in zip(expected, bins):
        np.add.at(histogram, (feature_bins[row_indices], nodes), 1 + 1j * labels)
    layout = histograms.HistogramLayout(sizes, width)
    assert sum(map(len, layout.tables)) == n_grids
    for totals in (labels + (1 << histograms.SUM_BITS), 1 + 1j * labels):
        tables = layout.empty(totals.dtype)
        layout.add(tables, layout.words(bins), row_indices, nodes, totals)
        assert np.array_equal(layout.histograms(tables), expected)


@pytest.mark.parametrize("late", [0.5, -1e12])
def test_sums_stay_exact_when_later_label_cannot_be_packed_as_integer(late):
    bins = np.array([[0, 1]], np.uint8)
    keys = np.zeros(2, np.uint32)
    blocks = [
        (bins, np.array(labels), keys)
        for labels in ([3.0, -4.0], [late, 1.0], [2.0, 2.0])
    ]
    ((_, packed),) = histograms._build_block_histograms(
        histograms.HistogramLayout([2], 1), {0: []}, False, (), 0, blocks
    )
    assert histograms._unpack_histograms(packed)[:3].tolist() == [
        complex(3, 5 + late),
        3 - 1j,
        0,
    ]


def test_each_tree_aggregates_its_bootstrap_sample_across_blocks():
    bins = np.zeros((1, 100), np.uint8)
    keys = np.random.default_rng(1).integers(2**32, size=100, dtype=np.uint32)
    blocks = [(bins, np.array(labels), keys) for labels in ([3.0] * 100, [-7.0] * 100)]
    actual = dict(
        histograms._build_block_histograms(
            histograms.HistogramLayout([1], 1), {0: [], 1: []}, True, (), 0, blocks
        )
    )
    sample_sizes = [
        int(
            histograms._make_bootstrap_sampler([tree])(tree, keys, np.ones(100, bool))[
                1
            ].sum()
        )
        for tree in (0, 1)
    ]
    assert [histograms._unpack_histograms(actual[tree, 0])[0] for tree in (0, 1)] == [
        size * (2 - 4j) for size in sample_sizes
    ]


def test_large_forest_counts_rows_once(binning):
    tracked_df, rows_read = with_read_counter(design(binning, 1000, 1))
    trees.fit_forest(tracked_df, INPUTS, trees=2, depth=1)
    assert rows_read.value == 3 * 1000


def test_concurrent_fits_do_not_shuffle_training_rows(spark):
    def fit_with_partitions(num_partitions):
        with histograms.binned(
            design(spark, 2000, num_partitions), INPUTS.numeric, 2000, cores=2
        ) as binned_rows:
            leaf_means = [
                histograms.leaf_means(tree).tolist()
                for tree in binned_rows.forest(2, 2)
            ]
            return b"Shuffled" in binned_rows.blocks.toDebugString(), leaf_means

    assert fit_with_partitions(4) == (False, fit_with_partitions(1)[1])


def test_requested_series_history_is_shuffled_once(spark, monkeypatch):
    plans = []
    days = [date(2024, 5, 2), date(2024, 5, 1), date(2024, 5, 2)]
    sales_df = stage(
        make_sales_df(
            spark,
            *[
                {"sale_date": day, "units_sold": units}
                for units, day in enumerate(days)
            ],
        )
    )
    monkeypatch.setattr(
        request_features, "stage", lambda df: plans.append(get_executed_plan(df)) or df
    )
    history_df = SalesHistory(sales_df).asked_by(sales_df)
    assert values(
        history_df, "state.prev_day_sales", "state.rolling_7day_mean", by="history_day"
    ) == [(1, 1), (2, 1)]
    assert [plan.count("Exchange hashpartitioning") for plan in plans] == [1]


def test_shelf_life_floors_days_without_interval_arithmetic(any_spark):
    timestamps = [
        "2024-09-08 00:00:00",
        "2024-09-08 00:00:00.000001",
        "2024-09-07 23:59:59",
        "1969-12-31 06:00:00",
        None,
    ]
    timestamp = F.explode(F.lit(timestamps).cast("array<timestamp_ntz>"))
    sale_date = F.lit(date(2024, 9, 8))
    df = any_spark.range(1).select(
        timestamp.alias("expiration_date"), sale_date.alias("sale_date")
    )
    result_df = features.with_shelf_life(
        df.withColumn("stock_entry_timestamp", F.col("expiration_date"))
    )
    expected = [(0, 0), (0, -1), (-1, 0), (-19975, 19974), (None, None)]
    assert (
        list(map(tuple, result_df.select(*features.SHELF_LIFE_FEATURES).collect()))
        == expected
    )
    assert "interval" not in get_executed_plan(result_df).lower()


def test_boosting_traverses_only_recent_trees_and_matches_mllib(
    spark, binning, monkeypatch
):
    tree_counts = []
    original_sums = histograms.BinnedRows._sums
    monkeypatch.setattr(
        histograms.BinnedRows,
        "_sums",
        lambda *args: tree_counts.append(len(args[-1])) or original_sums(*args),
    )
    assert_equals_mllib(spark, binning, partial(trees.fit_boosted, trees=11, depth=2))
    assert (len(tree_counts), max(tree_counts)) == (22, 4)


def test_boosted_trees_match_for_collected_and_shuffled_histograms(spark, monkeypatch):
    def fit_leaf_means():
        with histograms.binned(
            design(spark, 1000, 1), INPUTS.numeric, 1000, cores=1
        ) as binned_rows:
            return np.concatenate(
                [
                    histograms.leaf_means(tree)
                    for tree in binned_rows.boosted([1.0, 0.3], 2)
                ]
            )

    collected_means = fit_leaf_means()
    monkeypatch.setattr(histograms, "COLLECTED_HISTOGRAM_CELLS", 0)
    assert fit_leaf_means() == pytest.approx(collected_means)


@pytest.mark.parametrize(
    ("first_id", "most_sorted"), [(0, 2), (-5000, 20), (2**50, 20)]
)
def test_get_latest_values_sorts_few_rows_for_high_cardinality_strings(
    spark, first_id, most_sorted
):
    id_col = F.col("id")
    columns = {
        "row_id": id_col + first_id,
        "pharmacy_name": F.lit("Hillside"),
        "drug_id": F.lit("DRUG A"),
        "sale_date": F.date_from_unix_date(F.floor(id_col / 10).cast("int") - 50),
        "season": id_col.cast("string"),
        "units_sold": F.when(id_col <= 123, id_col),
    }
    sales_df = spark.range(1000).withColumns(columns).drop("id")
    assert values(series.get_latest_values(sales_df), "season", "units_sold") == [
        ("999", 123)
    ]
    assert (
        series._get_last_non_null_candidates(
            sales_df, ["sale_date", "season", "units_sold"]
        ).count()
        <= most_sorted
    )


def test_get_latest_values_is_exact_when_filter_is_saturated(any_spark, monkeypatch):
    monkeypatch.setattr(series, "FILTER_WORDS", 1)
    sales_df = make_sales_df(
        any_spark,
        *[{"drug_id": f"{units % 300}", "units_sold": units} for units in range(900)],
    )
    assert values(
        series.get_latest_values(sales_df), "units_sold", by="units_sold"
    ) == list(range(600, 900))


def test_implicit_missing_indicators_give_same_moments_as_explicit_columns(
    spark, monkeypatch
):
    monkeypatch.setattr(moments, "BATCH_ROWS", 15_000)
    id_col = F.col("id")
    feature_spec = Inputs(["x", "absent_x"], {"code": 4})
    columns = {
        "x": F.when(id_col % 3 > 0, id_col % 11),
        "code": id_col % 4,
        "units_sold": id_col % 5,
    }
    df = spark.range(25_000, numPartitions=1).withColumns(columns)
    imputed_df = df.withColumn("absent_x", F.isnull("x").cast("double")).fillna(0)
    actual = moments.moments_by(df, feature_spec, F.lit(0), with_absence=True)[0]
    assert actual.count == 25_000 and np.array_equal(
        actual.products, moments.moments_of(imputed_df, feature_spec).products
    )
