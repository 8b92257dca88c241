"""Train/test splits, cross-validation folds, regression metrics and permutation importance."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxtide.functions.core import (
    clamp_non_negative,
    clamp,
    first_match,
    alias_columns,
    fill_null,
    record,
)
from rxtide.functions.stats import (
    SEED,
    bucketize,
    random_key,
    random_uniform,
    has_multiple_values,
)
from rxtide.models.base import PREDICTION_COLUMN
from rxtide.operators.cleaning import require_rows
from rxtide.operators.quantiles import ranked_values
from rxtide.operators.statistics import histogram
from rxtide.schema import LABEL, ROW_ID
from rxtide.session import get_shuffle_partitions

IS_TEST = "is_test"
FOLD = "fold"
FOLDS = 5
FOLD_NUMBERS = range(1, FOLDS + 1)
TEST_FRACTION = 0.2
MIN_ROWS_TO_SPLIT = 10
# IDs that differ only in this many low-order bits share a bucket, so each bucket holds at most 4096 rows.
ID_BUCKET_BITS = 12
PERMUTATION_REPEATS = 5
PERMUTATION_GROUP_ROWS = 1000

# The R2 that a model must exceed for each grade.
GRADE_THRESHOLDS = {"EXCELLENT": 0.8, "GOOD": 0.6, "MODERATE": 0.4}


def with_test_split(
    df: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Flag a reproducible random ``test_fraction`` of rows as ``is_test``.

    With fewer than ``MIN_ROWS_TO_SPLIT`` rows, only the last row is held out.
    """
    sample_ids = [row[ROW_ID] for row in df.select(ROW_ID).take(MIN_ROWS_TO_SPLIT)]
    if require_rows(len(sample_ids)) < MIN_ROWS_TO_SPLIT:
        return df.withColumn(IS_TEST, F.col(ROW_ID) == max(sample_ids))
    return df.withColumn(IS_TEST, random_uniform("split", seed) < test_fraction)


def with_random_folds(
    df: DataFrame, n_folds: int = FOLDS, seed: int = SEED
) -> DataFrame:
    return df.withColumn(
        FOLD, (F.pmod(random_key("fold", seed), n_folds) + 1).cast("int")
    )


def with_contiguous_folds(
    df: DataFrame, order_column: str = ROW_ID, n_folds: int = FOLDS
) -> DataFrame:
    """Assign contiguous folds, numbered from 1, ordered by a unique integer column. The first folds get any remainder.

    To avoid a global sort, row counts per ID bucket locate the fold boundaries, and only those buckets are collected.
    """
    bucket = F.shiftright(order_column, ID_BUCKET_BITS)
    buckets_df = ranked_values(
        df.select(F.lit(order_column).alias("column"), bucket.alias("run")),
        ["column"],
        "run",
    )
    total_rows = F.col("group_weight")
    preceding_rows = F.col("weight_before")
    fold_size = F.call_function("div", total_rows, F.lit(n_folds))
    remainder = total_rows % n_folds
    boundary_offsets = F.array(
        *[
            fold_size * fold + F.least(remainder, F.lit(fold)) - preceding_rows
            for fold in range(1, n_folds)
        ]
    )
    boundaries = (
        buckets_df.withColumn("place", F.explode(boundary_offsets))
        .filter(F.col("place").between(1, F.col("weight")))
        .collect()
    )
    require_rows(len(boundaries))
    ids_by_bucket = (
        df.filter(bucket.isin([boundary.value for boundary in boundaries]))
        .groupBy(bucket)
        .agg(F.sort_array(F.collect_list(order_column)))
    )
    ids_by_bucket = dict(ids_by_bucket.collect())
    return df.withColumn(
        FOLD,
        bucketize(
            order_column,
            sorted(
                ids_by_bucket[boundary.value][boundary.place - 1]
                for boundary in boundaries
            ),
        ),
    )


def regression_metrics(scored_df: DataFrame, *group_keys: str) -> DataFrame:
    """Compute error metrics for ``prediction`` against units sold and a 0-1 confidence score, overall or per group.

    R2 is 0 for a constant label. In MAPE, rows with zero sales contribute no error but still count in the denominator.
    """
    error = F.col(LABEL) - F.col(PREDICTION_COLUMN).cast("double")
    mse = F.avg(error * error)
    r2 = F.when(
        has_multiple_values(LABEL), 1 - F.try_divide(mse, F.var_pop(LABEL))
    ).otherwise(0.0)
    mape = F.avg(fill_null(F.abs(F.try_divide(error, LABEL)), 0.0)) * 100
    metrics = {
        "row_count": F.count("*"),
        "mse": mse,
        "rmse": F.sqrt(mse),
        "mae": F.avg(F.abs(error)),
        "r2": r2,
        "mape": mape,
        "confidence": (clamp(r2, 0.0, 1.0) + clamp_non_negative(1 - mape / 100)) / 2,
    }
    return scored_df.groupBy(*group_keys).agg(*alias_columns(metrics))


def grade(r2: Column) -> Column:
    return first_match(
        {name: r2 > threshold for name, threshold in GRADE_THRESHOLDS.items()}, "POOR"
    )


def residual_summary(scored_df: DataFrame) -> DataFrame:
    """Return a histogram of residuals (actual - predicted) with their mean and sample standard deviation on each row."""
    residuals_df = scored_df.select(
        (F.col(LABEL) - F.col(PREDICTION_COLUMN)).alias("residual")
    )
    stats_df = residuals_df.agg(
        record(mean_residual=F.avg("residual"), std_residual=F.stddev("residual"))
    )
    histogram_df = histogram(residuals_df, "residual")
    return histogram_df.withColumn("spread", stats_df.scalar()).select(
        *histogram_df.columns, "spread.*"
    )


def permutation_importances(
    scored_df: DataFrame,
    weights: Mapping[str, float],
    n_repeats: int = PERMUTATION_REPEATS,
    seed: int = SEED,
) -> list[float]:
    """Return the mean decrease in R2 when each feature of a linear model is permuted across ``scored_df``.

    Rows are randomly assigned to small groups, regardless of pharmacy, drug or date. Each repeat cyclically shifts the
    values in a group by one more position, so a single shuffle covers all repeats and features. No rescoring is needed:
    replacing a value changes the row's residual by the feature's weight times the difference between the two values.
    """
    row_count, variance = scored_df.agg(
        F.count("*"), F.when(has_multiple_values(LABEL), F.var_pop(LABEL))
    ).first()
    if variance is None:
        return [0.0] * len(weights)
    group_id = F.pmod(
        random_key("ring", seed), math.ceil(row_count / PERMUTATION_GROUP_ROWS)
    )
    member = F.array(
        random_uniform("place", seed), F.col(LABEL) - F.col(PREDICTION_COLUMN), *weights
    )
    original = F.col("own")
    permuted = F.col("other")
    members = F.col("members")
    shifted_members = [
        members[(F.col("place") + offset) % F.size(members)]
        for offset in range(1, n_repeats + 1)
    ]
    residual_deltas = [
        weight * (original[i] - permuted[i])
        for i, weight in enumerate(weights.values(), start=2)
    ]
    mse_increases_df = (
        scored_df.select(group_id.alias("ring"), member.alias("member"))
        .repartition(get_shuffle_partitions(scored_df.sparkSession), "ring")
        .groupBy("ring")
        .agg(F.sort_array(F.collect_list("member")).alias("members"))
        .select(members, F.posexplode(members).alias("place", "own"))
        .select(original, F.explode(F.array(*shifted_members)).alias("other"))
        .agg(*[F.avg(delta * (2 * original[1] + delta)) for delta in residual_deltas])
    )
    return [mse_increase / variance for mse_increase in mse_increases_df.first()]
