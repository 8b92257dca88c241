"""Test that operators for large and skewed data match naive implementations and distribute the work."""

import random
import re
from fractions import Fraction
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rxtide.operators import quantiles
from rxtide.operators.features import build_global_history
from rxtide.operators.joins import Lookup
from rxtide.operators.ordering import (
    with_trailing_window,
    with_row_number,
    running_totals,
)
from rxtide.operators.quantiles import (
    MEDIAN,
    column_quantiles,
    quantile_probabilities,
    cumulative_quantiles,
)
from rxtide.operators.restock import plan_from_recent_sales
from rxtide.operators.slices import Slices
from rxtide.session import MAX_GROUP_ROWS
from rxtide.sources.tables import read_sales
from rxtide.workspace import (
    SHARED_FOLDER_SETTING,
    materialize,
    output_folder,
    shared_folder,
    stage,
)
from tests.helpers import values

RNG = random.Random(3)
OTHER_KEYS = [None, *map(str, range(80))]
ROWS = [
    {
        "id": index,
        "key": "hot" if index % 3 == 0 else RNG.choice(OTHER_KEYS),
        "x": RNG.randrange(500),
    }
    for index in RNG.sample(range(600), 600)
]


def make_skewed_df(spark):
    return spark.createDataFrame(pa.Table.from_pylist(ROWS)).repartition(5)


def test_row_numbers_follow_sort_order(any_spark):
    ranked_df = with_row_number(make_skewed_df(any_spark), [F.desc("x"), "id"], "place")
    expected = sorted(ROWS, key=lambda row: (-row["x"], row["id"]))
    assert values(ranked_df, "place", "id", by="place") == [
        (row_number, row["id"]) for row_number, row in enumerate(expected, 1)
    ]


def test_row_numbers_restart_in_each_scope(any_spark):
    df = make_skewed_df(any_spark).withColumn("scope", (F.col("id") % 2).cast("string"))
    assert values(
        with_row_number(df, ["id"], "place", scope="scope"), "place", by="id"
    ) == [i // 2 + 1 for i in range(600)]
    assert with_row_number(df.where("id < 0"), ["id"], "place").isEmpty()


@pytest.mark.parametrize("depth", [1, 7, 20])
def test_trailing_window_spans_block_boundaries(any_spark, depth):
    df = with_trailing_window(
        make_skewed_df(any_spark),
        ["key"],
        ["id"],
        depth,
        lambda window: {"back": F.lag("x", depth).over(window)},
    )
    expected, history_by_key = [], {}
    for row in sorted(ROWS, key=lambda row: row["id"]):
        previous_values = history_by_key.setdefault(row["key"], [None] * depth)
        expected.append(previous_values[-depth])
        previous_values.append(row["x"])
    assert values(df, "back", by="id") == expected


def test_trailing_window_splits_hot_key(spark_at_scale):
    df = with_trailing_window(
        make_skewed_df(spark_at_scale),
        ["key"],
        ["id"],
        2,
        lambda window: {"step": F.row_number().over(window)},
    )
    assert max(values(df, "step")) <= 9 + 2


def test_slices_preserve_order_and_split_hot_key_evenly(spark):
    df = spark.range(30_000).withColumn(
        "day", F.greatest(F.col("id") * 7 % 90, F.lit(30))
    )
    slices = Slices.of(df, ["day", "id"])
    partitioned_pdf = (
        slices.gather(slices.assign(df))
        .withColumn("task", F.spark_partition_id())
        .toPandas()
    )
    assert partitioned_pdf.sort_values(["day", "id"]).task.is_monotonic_increasing
    assert partitioned_pdf.task.nunique() == slices.count == 8
    assert partitioned_pdf.task.value_counts().max() < 1.5 * 30_000 / 8


@pytest.mark.parametrize(("count", "partitions"), [(600, 3), (7, 8), (0, 2)])
def test_chained_lags_span_slice_boundaries(spark, count, partitions):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", partitions)
    df = make_skewed_df(session).where(F.col("id") < count)
    slices = Slices.of(df, ["id"])
    assigned_df = slices.assign(df)
    lagged_df = slices.with_lags(
        slices.gather(assigned_df), ["key"], 3, "place", ends_from=assigned_df
    )
    keys = [None] * 3 + [row["key"] for row in sorted(ROWS, key=lambda row: row["id"])]
    expected = [(index + 1, keys[index + 2], keys[index]) for index in range(count)]
    assert values(lagged_df, "place", "lag_1_key", "lag_3_key", by="id") == expected
    chained_df = slices.with_lags(lagged_df.where("id % 3 = 0"), ["id"], 1, "third")
    assert values(chained_df, "third", "lag_1_id", by="id") == list(
        enumerate([None, *range(0, count, 3)][:-1], 1)
    )


@pytest.mark.parametrize("leak_free", [False, True])
def test_global_history_uses_one_shuffle_and_no_python_udfs(
    spark, awkward_source, monkeypatch, capsys, leak_free
):
    monkeypatch.setattr(
        "rxtide.operators.slices.stage", lambda df: df.explain() or stage(df)
    )
    build_global_history(
        read_sales(spark, awkward_source), leak_free=leak_free
    ).explain()
    plans = capsys.readouterr().out
    assert len(re.findall(r"\bExchange ", plans)) == 1
    assert plans.count("Window [") == 1 + leak_free
    assert not re.search("Python|Arrow|Pandas", plans)


def test_quantiles_are_exact(any_spark):
    df = make_skewed_df(any_spark).withColumns(
        {"nothing": F.lit(None).cast("int"), "one": F.when(F.col("id") == 4, 2.5)}
    )
    probabilities = [Fraction(0), *quantile_probabilities(7), Fraction(1)]
    actual = column_quantiles(df, ["x", "nothing", "one"], probabilities)
    assert actual["x"] == pytest.approx(
        np.quantile([row["x"] for row in ROWS], [float(p) for p in probabilities])
    )
    assert (actual["nothing"], actual["one"]) == ([None] * 8, [2.5] * 8)


@pytest.fixture
def distinct_values(spark, monkeypatch):
    """Return distinct, skewed values that far outnumber the sample, and a list recording the row count per ranking pass."""
    session, ranked_counts = spark.newSession(), []
    session.conf.set(MAX_GROUP_ROWS.setting, 2000)
    monkeypatch.setattr(
        quantiles,
        "running_totals",
        lambda df, *args: ranked_counts.append(df.count()) or running_totals(df, *args),
    )
    return (
        session.range(200_000).withColumn(
            "x", F.exp(F.randn(1) * 3) + F.col("id") / 1e6
        ),
        ranked_counts,
    )


def test_quantiles_rank_only_values_near_target_ranks(distinct_values):
    (df, ranked_counts), probabilities = distinct_values, [Fraction(9, 10), MEDIAN]
    df = df.withColumns(
        {"tied": F.col("id") % 3, "rare": F.when(F.col("id") < 5, F.col("id"))}
    )
    actual = column_quantiles(df, ["x", "tied", "rare"], probabilities)
    pdf = df.drop("id").toPandas()
    assert actual == {
        column: pytest.approx(list(pdf[column].quantile([0.9, 0.5])), rel=1e-12)
        for column in pdf
    }
    assert len(ranked_counts) == 1 and ranked_counts[0] < 0.07 * len(pdf)


def test_quantiles_remain_exact_with_inaccurate_sketch(distinct_values, monkeypatch):
    df, ranked_counts = distinct_values
    monkeypatch.setattr(
        quantiles,
        "_brackets",
        lambda *_: (np.full((1, 1, 1), 50.0), np.full((1, 1, 1), 60.0)),
    )
    assert column_quantiles(df, ["x"], [MEDIAN]) == {
        "x": [pytest.approx(df.toPandas().x.median(), rel=1e-12)]
    }
    assert len(ranked_counts) == 2


def test_cumulative_quantiles_include_current_and_prior_periods(distinct_values):
    (df, ranked_counts), period_ends = distinct_values, [0, 3, 3, 90_000, 200_000]
    period = sum((F.col("id") >= end).cast("int") for end in period_ends)
    actual = cumulative_quantiles(df, ["x"], [MEDIAN], period, len(period_ends))
    x = df.toPandas().x
    assert actual == [
        {"x": [pytest.approx(x[:end].median(), rel=1e-12) if end else None]}
        for end in period_ends
    ]
    assert len(ranked_counts) == 1 and ranked_counts[0] < 0.15 * len(x)


def test_lookup_join_does_not_drop_or_duplicate_rows(any_spark):
    df = make_skewed_df(any_spark)
    lookup_df = (
        df.where("key != '7'").select("key", F.length("key").alias("length")).distinct()
    )
    keys = [row["key"] for row in sorted(ROWS, key=lambda row: row["id"])]
    expected = [None if key in (None, "7") else len(key) for key in keys]
    assert (
        values(Lookup.of(lookup_df, ["key"]).attach(df), "length", by="id") == expected
    )


def test_large_lookup_skips_broadcast_and_spreads_hot_key_across_partitions(
    spark_at_scale, capsys
):
    df = make_skewed_df(spark_at_scale)
    joined_df = (
        Lookup.of(df.groupBy("key").count(), ["key"])
        .attach(df)
        .withColumn("task", F.spark_partition_id())
    )
    assert len({row.task for row in joined_df.collect() if row.key == "hot"}) > 1
    joined_df.explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_recent_sales_plan_uses_predicate_pushdown_and_column_pruning(
    spark, small_source, capsys
):
    plan_from_recent_sales(read_sales(spark, small_source)).explain("formatted")
    plan = capsys.readouterr().out
    assert "GreaterThanOrEqual(sale_date" in plan
    assert "price_per_unit" not in plan
    assert plan.count("hashpartitioning") == 1
    assert "Sort" not in plan


def test_intermediate_results_are_written_to_shared_folder(spark):
    folder = spark.conf.get(SHARED_FOLDER_SETTING)
    assert materialize(spark.range(3)).count() == 3
    assert folder in spark.sparkContext.getCheckpointDir()
    assert output_folder(spark).startswith(folder)


def test_cluster_requires_shared_folder_setting():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        shared_folder(cluster_session)
