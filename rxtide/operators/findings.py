"""Summary metrics from the demand analyses."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxtide.domain import NO_DELAY
from rxtide.functions.core import fill_null, percent_change, record
from rxtide.functions.stats import pearson_corr
from rxtide.operators import bands
from rxtide.operators.cleaning import drop_null_rows, existing_columns
from rxtide.operators.demand_factors import highest_mean_level, lowest_mean_level
from rxtide.operators.statistics import FACTOR_LEVEL, unpivot_factors, level_means
from rxtide.schema import LABEL
from rxtide.session import run_concurrently

REPORTED_CORRELATIONS = 3
QUANTILE_FACTORS = {
    "price_per_unit": bands.PRICE_BANDS,
    "availability_score": bands.AVAILABILITY_BANDS,
}


def key_findings(
    correlations: DataFrame, lifts: DataFrame, season_means: DataFrame
) -> DataFrame:
    """Return one row per finding, from target correlations, per-drug promotion lifts and per-season mean units.

    Findings with a null value are omitted.
    """
    rank = F.col("signed_rank")
    correlation = F.col("correlation")
    top_correlations_df = correlations.filter(
        (rank <= REPORTED_CORRELATIONS) & (correlation > 0)
    ).select(
        F.array(
            _finding(
                F.concat(F.lit("correlation_"), rank.cast("string")),
                F.col("feature"),
                correlation,
            )
        )
    )
    top_drug = F.max(
        F.when(F.col("lift_rank") == 1, F.struct("drug_id", "lift_percent"))
    )
    promotions_df = lifts.agg(
        F.array(
            _finding("mean_promotion_lift", None, F.avg("lift_percent")),
            _finding(
                "top_promotion_drug", top_drug["drug_id"], top_drug["lift_percent"]
            ),
        )
    )
    peak = highest_mean_level("season")
    low = lowest_mean_level("season")
    seasonality_df = season_means.agg(
        F.array(
            _finding("peak_season", peak["level"], peak["mean"]),
            _finding("low_season", low["level"], low["mean"]),
            _finding("season_gap_pct", None, percent_change(peak["mean"], low["mean"])),
        )
    )
    findings_df = (
        top_correlations_df.union(promotions_df).union(seasonality_df).toDF("findings")
    )
    return drop_null_rows(findings_df.select(F.inline("findings")), "finding_value")


def demand_factor_levels(sales: DataFrame) -> DataFrame:
    """Compute the row count and mean units per level of every available demand factor, in one grouped scan."""
    labelled_df = drop_null_rows(sales, LABEL)

    def bin_by_quantile(name: str) -> Column:
        labels = QUANTILE_FACTORS[name]
        return bands.band_label(
            bands.quantile_band(labelled_df, name, len(labels)), labels
        )

    quantile_cols = existing_columns(sales, QUANTILE_FACTORS)
    level_exprs = {
        "season": F.col("season"),
        "disease_outbreak": bands.band_label(
            bands.outbreak_level(), bands.OUTBREAK_LEVELS
        ),
        "effectiveness_rating": F.col("effectiveness_rating"),
        "supply_chain_delay": fill_null("supply_chain_delay", NO_DELAY),
        **dict(
            zip(
                quantile_cols,
                run_concurrently(
                    sales.sparkSession,
                    [partial(bin_by_quantile, name) for name in quantile_cols],
                ),
            )
        ),
    }
    level_exprs = {
        name: expr if name in sales.columns else F.lit(None)
        for name, expr in level_exprs.items()
    }
    return level_means(
        unpivot_factors(labelled_df.withColumns(level_exprs), list(level_exprs)),
        *FACTOR_LEVEL,
    )


def demand_factor_headlines(sales: DataFrame, levels_df: DataFrame) -> DataFrame:
    """Return one row with the effect of each factor in ``demand_factor_levels``, null if missing or undefined."""

    def percent_over_baseline(factor: str, level: str, baseline: str) -> Column:
        means = (
            F.max(
                F.when(
                    (F.col("factor") == factor) & (F.col("factor_level") == name),
                    F.col("mean_units"),
                )
            )
            for name in (level, baseline)
        )
        return percent_change(*means)

    rating = (
        F.col("effectiveness_rating")
        if "effectiveness_rating" in sales.columns
        else F.lit(None).cast("int")
    )
    overall_stats = sales.agg(
        record(rows=F.count(LABEL), correlation=pearson_corr(rating, LABEL))
    ).scalar()
    is_season = F.col("factor") == "season"
    peak = highest_mean_level("factor_level", is_season)
    low = lowest_mean_level("factor_level", is_season)
    effects_df = levels_df.agg(
        peak["level"].alias("peak_season"),
        low["level"].alias("low_season"),
        percent_change(peak["mean"], low["mean"]).alias("season_gap_pct"),
        percent_over_baseline("disease_outbreak", "High", "None").alias(
            "outbreak_over_none_pct"
        ),
        percent_over_baseline("disease_outbreak", "High", "Low").alias(
            "outbreak_over_low_pct"
        ),
        percent_over_baseline("price_per_unit", "Very Low", "Very High").alias(
            "price_sensitivity_pct"
        ),
        percent_over_baseline("availability_score", "Very High", "Low").alias(
            "availability_lift_pct"
        ),
    )
    return effects_df.withColumn("overall", overall_stats).select(
        F.col("overall.rows").alias("record_count"),
        *effects_df.columns,
        F.col("overall.correlation").alias("rating_correlation"),
    )


def _finding(name: str | Column, subject: Column | None, value: Column) -> Column:
    return record(
        finding=name, subject=F.lit(subject).cast("string"), finding_value=value
    )
