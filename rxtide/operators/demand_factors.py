"""Analyze the effect of season, promotion, price, effectiveness and other factors on demand."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxtide.domain import DEFAULT_SEASON, TRAINING_PROFILE
from rxtide.functions.core import first_match, alias_columns, fill_null, percent_change
from rxtide.functions.seasons import drug_category
from rxtide.functions.stats import pearson_corr
from rxtide.operators import statistics
from rxtide.operators.bands import ALL, OUTBREAK_LEVELS, outbreak_level
from rxtide.operators.cleaning import drop_null_rows
from rxtide.operators.ordering import with_row_number, with_rank, top_n, top_n_per_group
from rxtide.operators.statistics import level_means
from rxtide.schema import LABEL
from rxtide.workspace import materialize

log = logging.getLogger(__name__)

MAX_FACTOR_LEVELS = 30
PLANNING_SEASONS = ("Urugaryi", "Itumba", "Icyi", "Umuhindo")

# Minimum requirements for estimating a drug's elasticity, and the thresholds for classifying it.
MIN_ELASTICITY_ROWS = 10
MIN_PRICE_CORRELATION = 0.1
ELASTIC_THRESHOLD = -0.5
INELASTIC_THRESHOLD = -0.2


def highest_mean_level(level_col: str, condition: Column | None = None) -> Column:
    """Return an aggregate for the ``level`` with the highest ``mean``. Ties are broken by ascending level."""
    return _first_level_by(level_col, -F.col("mean_units"), condition)


def lowest_mean_level(level_col: str, condition: Column | None = None) -> Column:
    """Return an aggregate for the ``level`` with the lowest ``mean``. Ties are broken by ascending level."""
    return _first_level_by(level_col, F.col("mean_units"), condition)


def variation(sales: DataFrame, group_col: str, level_col: str) -> DataFrame:
    """Return each group's ``level_col`` values with the highest and lowest mean units, and the ratio of the means."""
    return (
        level_means(sales, group_col, level_col)
        .groupBy(group_col)
        .agg(
            highest_mean_level(level_col).alias("peak"),
            lowest_mean_level(level_col).alias("low"),
        )
        .select(
            group_col,
            F.col("peak.level").alias(f"peak_{level_col}"),
            F.col("peak.mean").alias("peak_mean"),
            F.col("low.level").alias(f"low_{level_col}"),
            F.col("low.mean").alias("low_mean"),
            F.try_divide("peak.mean", "low.mean").alias("variation"),
        )
    )


def most_seasonal(sales: DataFrame, group_col: str, n: int) -> DataFrame:
    """Return the ``n`` groups with the highest ratio of peak-season to low-season mean units."""
    variation_df = drop_null_rows(variation(sales, group_col, "season"), "variation")
    ranked_df = top_n(
        variation_df, [F.desc("variation"), group_col], n, "variation_rank"
    )
    return ranked_df.select(group_col, "variation_rank", *variation_df.columns[1:])


def season_impact(sales: DataFrame) -> DataFrame:
    """Return per-season statistics ranked by mean units, with the percentage above the lowest season's mean."""
    seasons_df = with_rank(
        statistics.group_stats(sales, "season"),
        F.col("mean_units"),
        "season",
        "season_rank",
    )
    return seasons_df.withColumn(
        "pct_over_low",
        percent_change("mean_units", seasons_df.agg(F.min("mean_units")).scalar()),
    )


def top_drugs_per_season(sales: DataFrame, n: int) -> DataFrame:
    """Return each season's top ``n`` drugs by mean units, with the season's row count and mean."""
    season_drugs = drop_null_rows(sales, "season", LABEL).groupBy("season", "drug_id")
    season_drugs = materialize(
        season_drugs.agg(F.count("*").alias("rows"), F.sum(LABEL).alias("units"))
    )
    seasons_df = season_drugs.groupBy("season").agg(
        F.sum("rows").alias("season_rows"),
        (F.sum("units") / F.sum("rows")).alias("season_mean"),
    )
    drugs_df = drop_null_rows(season_drugs, "drug_id").withColumn(
        "drug_mean", F.col("units") / F.col("rows")
    )
    top_drugs_df = top_n_per_group(
        drugs_df, ["season"], [F.desc("drug_mean"), "drug_id"], n, "drug_rank"
    )
    return top_drugs_df.select("season", "drug_rank", "drug_id", "drug_mean").join(
        seasons_df, "season"
    )


def season_category_matrix(sales: DataFrame) -> DataFrame:
    """Pivot mean units by drug category and season. Empty cells are null, but a season with no sales at all is 0."""
    df = sales.withColumns(
        {
            "drug_category": drug_category("atc_code", TRAINING_PROFILE),
            "season": fill_null("season", DEFAULT_SEASON),
        }
    )
    pivot_df = statistics.pivot_mean(df, "drug_category", "season", PLANNING_SEASONS)
    # The profile defines a small, fixed set of categories, so collecting them into one row is safe.
    collected_df = pivot_df.agg(
        F.collect_list(F.struct("drug_category", *PLANNING_SEASONS)).alias(
            "categories"
        ),
        F.struct(*[F.count(season).alias(season) for season in PLANNING_SEASONS]).alias(
            "cells"
        ),
    )
    means = {
        season.lower(): F.when(F.col("cells")[season] > 0, F.col(season)).otherwise(0.0)
        for season in PLANNING_SEASONS
    }
    return collected_df.select("cells", F.inline("categories")).select(
        "drug_category", *alias_columns(means)
    )


def promotion_lift(sales: DataFrame) -> DataFrame:
    """Compute mean units with and without promotion and the resulting lift, per drug (ranked) and overall."""
    cohorts = {"no_promo": F.col("promotion") == 0, "promo": F.col("promotion") == 1}
    aggregates = {}
    for cohort, condition in cohorts.items():
        aggregates |= {
            f"{cohort}_rows": F.count_if(condition),
            f"{cohort}_units": F.sum(F.when(condition, F.col(LABEL))),
        }
    no_promo_mean, promo_mean = (
        F.try_divide(f"{cohort}_units", f"{cohort}_rows") for cohort in cohorts
    )
    lift_ratio = F.try_divide(promo_mean, no_promo_mean)

    valid_df = drop_null_rows(sales, LABEL).filter(F.col("promotion").isin(0, 1))
    drugs_df = valid_df.groupBy("drug_id").agg(*alias_columns(aggregates))
    drugs_df = with_rank(
        drugs_df,
        F.when(F.col("drug_id").isNotNull(), lift_ratio),
        "drug_id",
        "lift_rank",
    )
    overall_df = drugs_df.agg(
        *[fill_null(F.sum(name), 0).alias(name) for name in aggregates]
    )
    return (
        drop_null_rows(drugs_df, "drug_id")
        .withColumn("scope", F.lit("drug"))
        .unionByName(
            overall_df.withColumns({"scope": F.lit("all"), "drug_id": F.lit(ALL)}),
            allowMissingColumns=True,
        )
        .select(
            "scope",
            "drug_id",
            "no_promo_rows",
            no_promo_mean.alias("no_promo_mean"),
            "promo_rows",
            promo_mean.alias("promo_mean"),
            lift_ratio.alias("lift_ratio"),
            percent_change(promo_mean, no_promo_mean).alias("lift_percent"),
            "lift_rank",
        )
    )


def top_drugs_by_promotion_lift(sales: DataFrame, n: int = 10) -> DataFrame:
    """Return the ``n`` drugs with the highest promotion lift, ordered by rank."""
    return (
        drop_null_rows(promotion_lift(sales), "lift_rank")
        .drop("scope")
        .orderBy("lift_rank")
        .limit(n)
    )


def outbreak_response(sales: DataFrame, group_col: str) -> DataFrame:
    """Compute each group's mean units per outbreak level. ``response`` is the ratio of the High to the None level."""
    means = {
        f"{label.lower()}_mean": F.avg(F.when(F.col("band") == band, F.col(LABEL)))
        for band, label in enumerate(OUTBREAK_LEVELS, start=1)
    }
    return (
        drop_null_rows(sales, group_col, LABEL)
        .withColumn("band", outbreak_level())
        .groupBy(F.col(group_col).alias("subject"))
        .agg(*alias_columns(means))
        .withColumn("response", F.try_divide("high_mean", "none_mean"))
    )


def price_sensitivity(sales: DataFrame, group_col: str = "atc_code") -> DataFrame:
    """Rank groups by the correlation between price and units, most negative first."""
    stats_df = (
        drop_null_rows(sales, group_col, LABEL)
        .groupBy(group_col)
        .agg(*alias_columns(_price_demand_aggregates()))
    )
    return with_row_number(
        stats_df,
        [F.asc_nulls_last("price_correlation"), group_col],
        "sensitivity_rank",
        "int",
    )


def price_elasticity(
    sales: DataFrame,
    min_rows: int = MIN_ELASTICITY_ROWS,
    min_correlation: float = MIN_PRICE_CORRELATION,
) -> DataFrame:
    """Estimate elasticity as correlation * mean price / mean units, for drugs that exceed both minimums."""
    correlation = F.col("price_correlation")
    elasticity = F.col("elasticity")
    class_conditions = {
        "elastic": elasticity < ELASTIC_THRESHOLD,
        "inelastic": elasticity > INELASTIC_THRESHOLD,
    }
    drugs_df = (
        drop_null_rows(sales, "drug_id")
        .groupBy("drug_id")
        .agg(F.count("*").alias("rows"), *alias_columns(_price_demand_aggregates()))
        .filter(
            (F.col("rows") > min_rows)
            & (F.abs(correlation) > min_correlation)
            & (F.col("avg_units") != 0)
        )
        .withColumn(
            "elasticity", F.try_divide(correlation * F.col("avg_price"), "avg_units")
        )
        .withColumn("elasticity_class", first_match(class_conditions, "moderate"))
        .drop("rows")
    )
    return with_rank(drugs_df, F.abs(elasticity), "drug_id", "elasticity_rank")


def effectiveness_impact(sales: DataFrame) -> DataFrame:
    """Compute mean units per effectiveness rating, with the overall correlation between rating and units."""
    correlation = sales.agg(pearson_corr("effectiveness_rating", LABEL)).scalar()
    return level_means(sales, "effectiveness_rating").withColumn(
        "overall_correlation", correlation
    )


def categorical_levels(
    sales: DataFrame, factors: Sequence[str], max_levels: int = MAX_FACTOR_LEVELS
) -> DataFrame:
    """Rank each factor's levels by mean units and add its ANOVA F-test. Log and skip high-cardinality factors."""
    levels_df = statistics.factor_levels(sales, factors)
    level_counts = dict(levels_df.groupBy("factor").count().collect())
    for factor, count in level_counts.items():
        if count > max_levels:
            log.warning("Skipped the factor %s, which has %d levels", factor, count)
    eligible_factors = [
        factor for factor, count in level_counts.items() if count <= max_levels
    ]
    levels_df = levels_df.filter(F.col("factor").isin(eligible_factors))
    anova_df = statistics.anova(levels_df, eligible_factors).select(
        "factor", "f_statistic", "is_significant"
    )
    ranked_df = top_n_per_group(
        levels_df,
        ["factor"],
        [F.desc("mean_units"), "factor_level"],
        max_levels,
        "level_rank",
    )
    return ranked_df.drop("squares").join(F.broadcast(anova_df), "factor")


def _price_demand_aggregates() -> dict[str, Column]:
    return {
        "price_correlation": pearson_corr("price_per_unit", LABEL),
        "avg_price": F.avg("price_per_unit"),
        "avg_units": F.avg(LABEL),
    }


def _first_level_by(
    level_col: str, sort_key: Column, condition: Column | None
) -> Column:
    candidate = F.struct(
        sort_key.alias("order"),
        F.col(level_col).alias("level"),
        F.col("mean_units").alias("mean"),
    )
    return F.min(candidate if condition is None else F.when(condition, candidate))
