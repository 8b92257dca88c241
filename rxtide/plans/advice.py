"""Jobs that generate business recommendations for markets and for range requests, including invalid requests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxtide.operators import advice, markets
from rxtide.sources.reports import write_report
from rxtide.sources.requests import read_requests
from rxtide.sources.tables import read_table


def business_warnings(spark: SparkSession, source: str) -> DataFrame:
    """Return the stock, price, expiry and season warnings for each request, as of the date it was received."""
    return read_requests(spark, source, "range").select(
        "request_id", F.inline(advice.business_warnings("received_at"))
    )


def risks_and_suggestions(spark: SparkSession, source: str) -> DataFrame:
    """Return the operational risks and optimization suggestions for each request, with their severity."""
    advice_items = F.concat(
        advice.risk_factors("received_at"), advice.optimization_suggestions()
    )
    return (
        read_requests(spark, source, "range")
        .select("request_id", F.inline(advice_items))
        .drop("figure")
    )


def pricing_analysis(spark: SparkSession, source: str) -> DataFrame:
    """Evaluate each request's price against the drug's rating and local income, and recommend a pricing action."""
    return _compute_request_metrics(spark, source, advice.pricing_analysis())


def promotion_advice(spark: SparkSession, source: str) -> DataFrame:
    """Classify each request's market position and recommend whether to launch, keep or cut a promotion."""
    return _compute_request_metrics(spark, source, advice.promotion_advice())


def seasonal_insights(spark: SparkSession, source: str) -> DataFrame:
    """Return the peak season, low season and seasonal variation for each request's drug category."""
    return _compute_request_metrics(spark, source, advice.seasonal_insights())


def market_analysis(
    spark: SparkSession, source: str, out_dir: str | None = None
) -> DataFrame:
    """Rate each requested market and write a JSON report with pricing, promotion, competition and growth strategies."""
    strategies = markets.market_strategies(read_table(spark, source, "market_requests"))
    write_report(spark, out_dir, {"market_analyses": strategies}, "json")
    return strategies


def market_opportunities(spark: SparkSession, source: str) -> DataFrame:
    """List each requested market's business opportunities in order, with their time horizon."""
    return markets.market_opportunities(read_table(spark, source, "market_requests"))


def category_patterns(spark: SparkSession, source: str) -> DataFrame:
    """Label the drug categories in each market request with their seasonality and price sensitivity."""
    return markets.category_patterns(read_table(spark, source, "market_requests"))


def _compute_request_metrics(
    spark: SparkSession, source: str, metrics: Column
) -> DataFrame:
    return (
        read_requests(spark, source, "range")
        .withColumn("figures", metrics)
        .select("request_id", "figures.*")
    )
