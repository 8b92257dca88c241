"""Jobs that run an end-to-end analysis, write its report tables and return its findings."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxtide.domain import PROVINCES, SEASONS
from rxtide.models.datasets import FACTORS
from rxtide.models.importance import shuffled_importances
from rxtide.operators import best_sellers, demand_factors, findings, statistics
from rxtide.operators.best_sellers import keep_top_drugs
from rxtide.operators.cleaning import (
    check_columns,
    drop_null_rows,
    has_columns,
    existing_columns,
)
from rxtide.schema import LABEL, NUMERIC_FACTORS
from rxtide.sources.reports import Report
from rxtide.sources.tables import read_sales
from rxtide.workspace import materialize


def sales_driver_report(
    spark: SparkSession, source: str, out_dir: str | None = None
) -> DataFrame:
    """Analyse sales drivers and return the key findings on correlations, promotions and seasons.

    Writes correlations, season means, promotion lift per drug, outbreak response and price sensitivity per drug
    class, the pharmacy-by-province matrix, and the findings as ``summary``.
    """
    sales = check_columns(read_sales(spark, source))
    tables = {
        "correlations": lambda: statistics.target_correlations(
            sales, existing_columns(sales, NUMERIC_FACTORS)
        ),
        "season_means": lambda: statistics.level_means(sales, "season"),
        "promotion_lift": lambda: demand_factors.promotion_lift(sales)
        .filter(F.col("scope") == "drug")
        .drop("scope"),
        "price_sensitivity": lambda: demand_factors.price_sensitivity(sales),
        "pharmacy_province_matrix": lambda: statistics.pivot_mean(
            sales, "pharmacy_name", "province", PROVINCES
        ),
    }
    if has_columns(sales, "disease_outbreak"):
        tables["outbreak_response"] = demand_factors.outbreak_response(
            sales, "atc_code"
        ).orderBy(F.desc("response"))
    with Report(spark, out_dir) as report:
        report.write(tables)
        summary = findings.key_findings(
            *map(report.read, ("correlations", "promotion_lift", "season_means"))
        )
        return report.write_result("summary", summary)


def demand_factor_report(
    spark: SparkSession, source: str, out_dir: str | None = None
) -> DataFrame:
    """Return a single-row summary of how season, outbreaks, price, availability and effectiveness affect demand.

    Writes the summary to ``findings``, and the mean units per level of each factor and of supply delay to
    ``factor_levels``. Factors whose columns are missing are skipped.
    """
    sales = check_columns(read_sales(spark, source))
    with Report(spark, out_dir) as report:
        factor_levels = report.write_result(
            "factor_levels", findings.demand_factor_levels(sales)
        )
        return report.write_result(
            "findings", findings.demand_factor_headlines(sales, factor_levels)
        )


def top_drug_report(
    spark: SparkSession, source: str, out_dir: str | None = None
) -> DataFrame:
    """Report demand by season for the ten best-selling drugs, and by province for the top eight.

    Also writes the drugs with the highest promotion lift, price elasticities, permutation importance of the demand
    factors, daily units and monthly growth for the top five, and demand by facility type for the top eight.
    """
    sales = check_columns(read_sales(spark, source))
    top_drugs = materialize(best_sellers.best_sellers(sales, 10))
    filter_top_n = partial(keep_top_drugs, sales, ranking=top_drugs)
    tables = {
        "permutation_importance": lambda: shuffled_importances(
            drop_null_rows(sales, LABEL), FACTORS
        ),
        "promotion_lift": lambda: demand_factors.top_drugs_by_promotion_lift(sales),
        "price_elasticity": lambda: demand_factors.price_elasticity(sales),
        "daily_units": lambda: best_sellers.daily_totals(filter_top_n(5), "drug_id"),
        "monthly_trend": lambda: best_sellers.monthly_trend(filter_top_n(5)),
    }
    if has_columns(sales, "center_type"):
        tables["center_type_demand"] = lambda: statistics.level_means(
            filter_top_n(8), "center_type", "drug_id", "sales_rank"
        )
    with Report(spark, out_dir) as report:
        profiles = best_sellers.leader_profiles(
            sales, top_drugs, seasonal=10, geographic=8
        )
        return report.write_result("top_drugs", profiles, beside=tables)


def seasonal_report(
    spark: SparkSession, source: str, out_dir: str | None = None, top: int = 3
) -> DataFrame:
    """Report mean units and top drugs per season. Also writes a drug-by-season matrix for the ten best sellers."""
    sales = check_columns(read_sales(spark, source))
    get_top_drugs = partial(demand_factors.top_drugs_per_season, sales, top)
    matrix = statistics.pivot_mean(
        keep_top_drugs(sales, 10), "drug_id", "season", SEASONS
    )
    with Report(spark, out_dir) as report:
        return report.write_result(
            "season_leaders", get_top_drugs, beside={"drug_season_matrix": matrix}
        )


def pharmacy_scorecard(
    spark: SparkSession,
    source: str,
    out_dir: str | None = None,
    pharmacy: str | None = None,
) -> DataFrame:
    """Report sales, drug assortment, stock turnover, seasonal totals and best sellers for one or all pharmacies."""
    sales = check_columns(read_sales(spark, source))
    with Report(spark, out_dir) as report:
        return report.write_result(
            "scorecards", best_sellers.pharmacy_scorecards(sales, pharmacy)
        )
