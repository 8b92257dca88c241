"""Jobs for exploratory analysis of sales drivers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxtide.domain import PROVINCES, SEASONS
from rxtide.operators import bands, best_sellers, demand_factors, statistics
from rxtide.operators.best_sellers import keep_top_drugs
from rxtide.operators.cleaning import existing_columns, select_by_type
from rxtide.operators.ordering import with_rank
from rxtide.schema import LABEL, NUMERIC_FACTORS, TEXT_COLUMNS
from rxtide.sources.tables import read_sales


def season_impact(spark: SparkSession, source: str) -> DataFrame:
    """Rank seasons by mean units, with summary statistics and each season's lift over the lowest-selling one."""
    return demand_factors.season_impact(read_sales(spark, source))


def seasonal_variation(spark: SparkSession, source: str, top: int = 5) -> DataFrame:
    """Return the drug classes whose mean units vary most between their peak and low seasons."""
    return demand_factors.most_seasonal(read_sales(spark, source), "atc_code", top)


def season_category_matrix(spark: SparkSession, source: str) -> DataFrame:
    """Compute mean units by drug category and season for seasonal stock planning."""
    return demand_factors.season_category_matrix(read_sales(spark, source))


def drug_season_matrix(spark: SparkSession, source: str) -> DataFrame:
    """Pivot mean units by drug and season. Unrecognized seasons are grouped into the ``other`` column."""
    return statistics.pivot_mean(
        read_sales(spark, source), "drug_id", "season", SEASONS
    )


def pharmacy_province_matrix(spark: SparkSession, source: str) -> DataFrame:
    """Pivot mean units by pharmacy and province. Unrecognized provinces are grouped into the ``other`` column."""
    return statistics.pivot_mean(
        read_sales(spark, source), "pharmacy_name", "province", PROVINCES
    )


def geographic_variation(spark: SparkSession, source: str) -> DataFrame:
    """Return each drug's highest- and lowest-selling provinces and the sales gap between them."""
    return best_sellers.geographic_variation(read_sales(spark, source))


def target_correlations(spark: SparkSession, source: str) -> DataFrame:
    """Rank the numeric demand factors by signed and absolute correlation with units sold."""
    sales = read_sales(spark, source)
    return statistics.target_correlations(
        sales, existing_columns(sales, NUMERIC_FACTORS)
    )


def correlation_matrix(spark: SparkSession, source: str) -> DataFrame:
    """Correlate every pair of numeric sales columns, using the rows where both values are non-null."""
    sales = read_sales(spark, source)
    return statistics.correlation_matrix(
        sales, existing_columns(sales, [LABEL, *NUMERIC_FACTORS])
    )


def anova(spark: SparkSession, source: str) -> DataFrame:
    """Run a one-way ANOVA per string column to test whether mean units differ significantly between its levels."""
    sales = read_sales(spark, source)
    factors = existing_columns(sales, TEXT_COLUMNS)
    return statistics.anova(statistics.factor_levels(sales, factors), factors)


def categorical_drivers(
    spark: SparkSession,
    source: str,
    max_factors: int = 3,
    max_levels: int = demand_factors.MAX_FACTOR_LEVELS,
) -> DataFrame:
    """Rank the levels of the first ``max_factors`` string columns by mean units, skipping high-cardinality columns."""
    sales = read_sales(spark, source)
    return demand_factors.categorical_levels(
        sales, select_by_type(sales, "text").columns[:max_factors], max_levels
    )


def box_stats(spark: SparkSession, source: str) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts of units sold, per season and per promotion status."""
    return statistics.box_stats(read_sales(spark, source), ["season", "promotion"])


def stock_histogram(
    spark: SparkSession, source: str, bins: int = statistics.HISTOGRAM_BINS
) -> DataFrame:
    """Compute an equal-width histogram of stock levels for each pharmacy."""
    return statistics.histogram(
        read_sales(spark, source), "available_stock", ["pharmacy_name"], bins
    )


def daily_sales(spark: SparkSession, source: str, top: int = 5) -> DataFrame:
    """Compute total daily units for each pharmacy and for each of the best-selling drugs."""
    sales = read_sales(spark, source)

    def compute_daily_totals(scope: str, rows: DataFrame, key: str) -> DataFrame:
        totals = best_sellers.daily_totals(rows, key)
        return totals.select(
            F.lit(scope).alias("scope"),
            F.col(key).alias("subject"),
            "sale_date",
            "total_units",
        )

    return compute_daily_totals("pharmacy", sales, "pharmacy_name").union(
        compute_daily_totals("top_drug", keep_top_drugs(sales, top), "drug_id")
    )


def promotion_lift(spark: SparkSession, source: str) -> DataFrame:
    """Compute the promotional lift in mean units, overall and for each drug."""
    return demand_factors.promotion_lift(read_sales(spark, source))


def outbreak_impact(
    spark: SparkSession, source: str, include_zero: bool = False
) -> DataFrame:
    """Compare mean units across the four disease outbreak levels. ``include_zero`` includes 0 in the lowest level."""
    return bands.outbreak_impact(read_sales(spark, source), include_zero)


def outbreak_response(spark: SparkSession, source: str, top: int = 10) -> DataFrame:
    """Rank drug classes and best-selling drugs separately by their sales lift during outbreaks."""
    sales = read_sales(spark, source)
    class_response = demand_factors.outbreak_response(sales, "atc_code").select(
        F.lit("class").alias("scope"), "*"
    )
    drug_response = demand_factors.outbreak_response(
        keep_top_drugs(sales, top), "drug_id"
    ).select(F.lit("top_drug"), "*")
    return with_rank(
        class_response.union(drug_response),
        F.col("response"),
        "subject",
        "response_rank",
        scope="scope",
    )


def price_band_impact(spark: SparkSession, source: str) -> DataFrame:
    """Compare mean units across exact price quintiles, overall and in each province."""
    return bands.price_band_impact(read_sales(spark, source))


def approx_price_bands(spark: SparkSession, source: str) -> DataFrame:
    """Compare mean units across approximate price quintiles, using two scans regardless of table size."""
    return bands.approximate_price_bands(read_sales(spark, source))


def price_sensitivity(spark: SparkSession, source: str) -> DataFrame:
    """Rank drug classes by how strongly higher prices are associated with lower sales."""
    return demand_factors.price_sensitivity(read_sales(spark, source))


def price_elasticity(spark: SparkSession, source: str) -> DataFrame:
    """Estimate each drug's price elasticity and classify it as elastic, moderate or inelastic."""
    return demand_factors.price_elasticity(read_sales(spark, source))


def effectiveness_impact(spark: SparkSession, source: str) -> DataFrame:
    """Show how mean units vary with a drug's effectiveness rating."""
    return demand_factors.effectiveness_impact(read_sales(spark, source))


def supply_availability_impact(spark: SparkSession, source: str) -> DataFrame:
    """Compare mean units across supply delays and availability quartiles, separately and in combination."""
    return bands.supply_availability_impact(read_sales(spark, source))


def center_type_demand(spark: SparkSession, source: str, top: int = 8) -> DataFrame:
    """Compare the mean units of the best-selling drugs across facility types."""
    top_drug_sales = keep_top_drugs(read_sales(spark, source), top)
    return statistics.level_means(
        top_drug_sales, "center_type", "drug_id", "sales_rank"
    )


def monthly_trend(spark: SparkSession, source: str, top: int = 5) -> DataFrame:
    """Classify the monthly sales trend of each best-selling drug as growing, stable or declining."""
    return best_sellers.monthly_trend(keep_top_drugs(read_sales(spark, source), top))


def drug_stats(spark: SparkSession, source: str) -> DataFrame:
    """Compute the exact count, sum, mean, median and standard deviation of units sold for each drug."""
    return statistics.group_stats(read_sales(spark, source), "drug_id")


def approx_drug_stats(spark: SparkSession, source: str) -> DataFrame:
    """Profile every drug in one scan, with approximate quartiles and an approximate distinct pharmacy count."""
    return statistics.approximate_group_stats(read_sales(spark, source), "drug_id")
