"""Restock policies that compute the order quantity and priority for each pharmacy and drug.

All policies compare stock with a daily demand rate. They differ in the source of that rate, in rounding and in their
priority tiers. Rates derived from sales are averaged per row, so days with no rows do not count as zero demand.
"""

from collections.abc import Sequence
from datetime import date
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxtide.domain import SEASONS, TRAINING_PROFILE
from rxtide.functions.core import (
    non_null_array,
    clamp_non_negative,
    first_match,
    alias_columns,
    translate,
)
from rxtide.functions.dates import packed_sale_sort_key
from rxtide.functions.exact import Ratio, to_exact_decimal
from rxtide.functions.seasons import days_per_season, season_multipliers
from rxtide.operators.cleaning import (
    clean,
    drop_null_rows,
    filter_sales,
    recent_window,
    select_or_null,
)
from rxtide.operators.ordering import with_row_number
from rxtide.operators.series import last_non_null, opening_stock, series_sales
from rxtide.schema import LABEL, ROW_ID, SERIES

PLANNING_DAYS = 30
SAFETY_STOCK_FRACTION = 0.2

# Tier thresholds in days of supply, and sentinel values for series with no demand.
PRIORITY_DAYS = {"URGENT": 7, "HIGH": 14, "MEDIUM": 30}
URGENCY_DAYS = {"CRITICAL": 7, "HIGH": 14, "MEDIUM": 21}
LOWEST_TIER = "LOW"
SEVERITY = {"CRITICAL": 1, "URGENT": 1, "HIGH": 2, "MEDIUM": 3, "LOW": 4}
DAYS_WITHOUT_DEMAND = 999
DAYS_WITHOUT_STOCK_OR_DEMAND = 100.0


def severity(tier_col: str) -> Column:
    """Map a tier to its sort rank, where 1 is the most severe."""
    return translate(tier_col, SEVERITY, "int")


def filter_sales_with_stock(sales: DataFrame) -> DataFrame:
    return drop_null_rows(series_sales(sales), "available_stock")


def aggregate_stock_positions(
    sales: DataFrame, lineage_cols: Sequence[str] = (), position: Column | None = None
) -> DataFrame:
    """Aggregate the row count, units sold, last sale date and current stock per series.

    State per series has a fixed size, so this also works on streaming DataFrames. Current stock comes from the row with
    the highest ``position``, which defaults to ``packed_sale_sort_key``. That row's ``lineage_cols`` are included as
    ``stock_<name>``.
    """
    position = packed_sale_sort_key() if position is None else position
    return (
        filter_sales_with_stock(sales)
        .groupBy(*SERIES)
        .agg(
            F.count("*").alias("row_count"),
            F.sum(LABEL).alias("total_sales"),
            F.max("sale_date").alias("last_sale_date"),
            F.max_by("available_stock", position).alias("current_stock"),
            *[F.max_by(name, position).alias(f"stock_{name}") for name in lineage_cols],
        )
    )


def plan_from_recent_sales(
    sales: DataFrame,
    lookback_days: int = PLANNING_DAYS,
    horizon: int = PLANNING_DAYS,
    lineage_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute whole-unit order quantities from the recent sales rate.

    Tier thresholds are inclusive: a series exactly on a threshold gets the more urgent tier.
    """
    return aggregate_stock_positions(
        recent_window(filter_sales_with_stock(sales), lookback_days), lineage_cols
    ).select(
        *SERIES,
        _projected_demand(1).alias("avg_daily_sales"),
        "total_sales",
        "current_stock",
        _days_of_supply().value().alias("days_supply_remaining"),
        _projected_demand(horizon).alias(f"forecast_{horizon}_day"),
        clamp_non_negative(_shortfall(horizon).whole()).alias("restock_needed"),
        _days_of_supply()
        .tier(PRIORITY_DAYS, LOWEST_TIER, inclusive=True)
        .alias("priority"),
        *[f"stock_{name}" for name in lineage_cols],
    )


def history_policy_columns(horizon: int = PLANNING_DAYS) -> dict[str, Column]:
    """Return the plan columns for the output of ``aggregate_stock_positions``.

    Order quantities are not rounded, and tier thresholds are exclusive.
    """
    return {
        "avg_daily_units": _projected_demand(1),
        "current_stock": F.col("current_stock"),
        "days_of_stock": _days_of_supply().value(),
        f"projected_{horizon}_day": _projected_demand(horizon),
        "restock_needed": clamp_non_negative(_shortfall(horizon).value()),
        "priority": _days_of_supply().tier(PRIORITY_DAYS, LOWEST_TIER),
    }


def plan_from_history(sales: DataFrame, horizon: int = PLANNING_DAYS) -> DataFrame:
    """Compute order quantities from each series' mean sales rate over its full history."""
    return aggregate_stock_positions(sales).select(
        *SERIES, *alias_columns(history_policy_columns(horizon))
    )


def plan_from_forecast(
    forecast: DataFrame, sales: DataFrame, horizon: int = PLANNING_DAYS
) -> DataFrame:
    """Compute order quantities to cover a daily forecast of ``horizon`` days.

    Tiers are based on the rounded ``days_of_supply`` shown in the output.
    """
    demand = F.col("predicted_units")
    stock = F.col("available_stock")
    demand_totals = forecast.groupBy(*SERIES).agg(
        F.sum(demand).alias("predicted_units")
    )
    stock_levels = (
        series_sales(sales)
        .groupBy(*SERIES)
        .agg(opening_stock().alias("available_stock"))
    )
    days_of_supply = F.when(
        (stock == 0) & (demand == 0), DAYS_WITHOUT_STOCK_OR_DEMAND
    ).otherwise(
        Ratio(to_exact_decimal(stock) * horizon, to_exact_decimal(demand)).rounded(1)
    )
    tier_conditions = {
        tier: F.col("days_of_supply") < threshold
        for tier, threshold in PRIORITY_DAYS.items()
    }
    return (
        demand_totals.join(stock_levels, list(SERIES), "left")
        .withColumns(
            {
                "restock_amount": clamp_non_negative(demand - stock),
                "days_of_supply": days_of_supply,
            }
        )
        .withColumn("priority", first_match(tier_conditions, LOWEST_TIER))
    )


def build_seasonal_alerts(
    sales: DataFrame,
    as_of: date,
    horizon: int = PLANNING_DAYS,
    safety_fraction: float = SAFETY_STOCK_FRACTION,
    pharmacy: str | None = None,
) -> DataFrame:
    """Build restock alerts for the ``horizon`` days after ``as_of``, including safety stock.

    Demand is each series' latest sale scaled by the seasonal multipliers for those days. It is computed in tenths of a
    unit, the precision of the multipliers, so all arithmetic is exact.
    """
    selected_sales = select_or_null(
        sales,
        ROW_ID,
        *SERIES,
        "sale_date",
        LABEL,
        "province",
        "atc_code",
        "available_stock",
    )
    latest_sales = (
        series_sales(filter_sales(clean(selected_sales), pharmacy))
        .groupBy(*SERIES)
        .agg(
            last_non_null("province").alias("province"),
            F.max_by(
                F.struct(LABEL, "atc_code", "available_stock"), packed_sale_sort_key()
            ).alias("last"),
        )
        .withColumn(
            "demand_tenths",
            to_exact_decimal("last.units_sold")
            * _seasonal_multiplier_sum_tenths("last.atc_code", as_of, horizon),
        )
    )
    demand = F.col("demand_tenths")
    stock = to_exact_decimal("last.available_stock", places=1) * 10
    safety_multiplier = 1 + Fraction(str(safety_fraction))
    shortfall = Ratio(
        demand * safety_multiplier.numerator - stock * safety_multiplier.denominator,
        F.lit(10 * safety_multiplier.denominator),
    )
    days_of_supply = Ratio(
        F.when(demand > 0, stock * horizon).otherwise(DAYS_WITHOUT_DEMAND),
        F.when(demand > 0, demand).otherwise(1),
    )
    return latest_sales.select(
        *SERIES,
        "province",
        F.col("last.available_stock").alias("current_stock"),
        Ratio(demand, F.lit(10)).whole().alias("predicted_demand"),
        days_of_supply.rounded(1).alias("days_of_stock"),
        clamp_non_negative(shortfall.whole()).alias("recommended_restock"),
        days_of_supply.tier(URGENCY_DAYS, LOWEST_TIER).alias("urgency"),
    )


def worklist_sort_order(quantity_col: str = "restock_needed") -> list[Column]:
    """Return the worklist sort keys: most severe priority first, then largest order quantity."""
    return [severity("priority"), F.desc(quantity_col), *map(F.col, SERIES)]


def build_worklist(
    plan: DataFrame, quantity_col: str = "restock_needed", top_n: int = 10
) -> DataFrame:
    """Rank all rows of a plan by ``worklist_sort_order`` and flag the first ``top_n`` urgent orders."""
    ranked = with_row_number(plan, worklist_sort_order(quantity_col), "work_rank")
    return ranked.withColumn(
        "is_top_urgent", (F.col("priority") == "URGENT") & (F.col("work_rank") <= top_n)
    )


def summarize_priorities(
    plan: DataFrame,
    quantity_col: str,
    tier_col: str = "priority",
    demand_col: str | None = None,
) -> DataFrame:
    """Return one row with the item count, urgent or critical count, and sums of ``quantity_col`` and ``demand_col``."""
    aggregations = {
        "items": F.count("*"),
        "urgent_items": F.count_if(severity(tier_col) == 1),
        "total_need": F.sum(quantity_col),
    }
    if demand_col is not None:
        aggregations["total_demand"] = F.sum(demand_col)
    return plan.agg(*alias_columns(aggregations))


def compare_policies(
    recent_plan: DataFrame, history_plan: DataFrame, alerts: DataFrame
) -> DataFrame:
    """Full outer join the three rule-based plans and flag whether the plans covering a series agree on its severity."""
    plans = [
        recent_plan.select(*SERIES, "restock_needed", "priority").toDF(
            *SERIES, "recent_need", "recent_priority"
        ),
        history_plan.select(*SERIES, "restock_needed", "priority").toDF(
            *SERIES, "history_need", "history_priority"
        ),
        alerts.select(*SERIES, "recommended_restock", "urgency").toDF(
            *SERIES, "alert_need", "alert_urgency"
        ),
    ]
    severities = non_null_array(
        severity("recent_priority"),
        severity("history_priority"),
        severity("alert_urgency"),
    )
    joined = (
        plans[0]
        .join(plans[1], list(SERIES), "full")
        .join(plans[2], list(SERIES), "full")
    )
    return joined.withColumn(
        "tiers_agree", F.array_min(severities) == F.array_max(severities)
    )


def _projected_demand(horizon: int) -> Column:
    return Ratio(
        to_exact_decimal("total_sales") * horizon, to_exact_decimal("row_count")
    ).value()


def _days_of_supply() -> Ratio:
    return Ratio(
        to_exact_decimal("current_stock") * F.col("row_count"),
        to_exact_decimal("total_sales"),
    )


def _shortfall(horizon: int) -> Ratio:
    return Ratio(
        to_exact_decimal("total_sales") * horizon
        - to_exact_decimal("current_stock") * F.col("row_count"),
        to_exact_decimal("row_count"),
    )


def _seasonal_multiplier_sum_tenths(
    atc_code_col: str, as_of: date, horizon: int
) -> Column:
    """Sum a drug class's seasonal multipliers over the ``horizon`` days after ``as_of``, in tenths."""
    season_days = days_per_season(
        F.date_add(F.lit(as_of), 1), F.date_add(F.lit(as_of), horizon)
    )
    multipliers = season_multipliers(atc_code_col, TRAINING_PROFILE)
    return sum(
        season_days[index] * F.rint(10 * multipliers[index])
        for index in range(len(SEASONS))
    ).cast("int")
