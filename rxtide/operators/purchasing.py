"""Budget allocation for restock orders. Amounts are stored as integer cents, so all sums are exact."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxtide.functions.core import (
    clamp_non_negative,
    first_match,
    alias_columns,
    fill_null,
)
from rxtide.functions.dates import packed_sale_sort_key
from rxtide.operators.cleaning import drop_null_rows, select_or_null
from rxtide.operators.ordering import running_totals
from rxtide.operators.restock import severity
from rxtide.schema import ROW_ID, SERIES
from rxtide.workspace import materialize

BUDGET_FRACTION = 0.5
# Enough precision to sum any number of orders without overflow.
MONEY_TYPE = "decimal(37, 0)"
FUNDING_STATUSES = ("full", "partial", "unfunded", "unpriced")


def latest_unit_prices(sales: DataFrame) -> DataFrame:
    """Return the latest positive price per series as ``unit_cents``, rounded half to even with a minimum of 1."""
    prices = drop_null_rows(
        select_or_null(sales, ROW_ID, *SERIES, "sale_date", "price_per_unit"),
        *SERIES,
        "sale_date",
    )
    unit_cents = F.greatest(
        F.rint(100 * F.max_by("price_per_unit", packed_sale_sort_key())), F.lit(1)
    ).cast("bigint")
    return (
        prices.filter(F.col("price_per_unit") > 0)
        .groupBy(*SERIES)
        .agg(unit_cents.alias("unit_cents"))
    )


def price_orders(worklist: DataFrame, sales: DataFrame) -> DataFrame:
    """Return worklist items that need restocking, with ``unit_cents`` and ``order_cents`` (both null if unpriced)."""
    orders = worklist.filter(F.col("restock_needed") > 0).select(
        *SERIES, "work_rank", "priority", "restock_needed"
    )
    priced = orders.join(latest_unit_prices(sales), list(SERIES), "left")
    return materialize(
        priced.withColumn("order_cents", F.col("restock_needed") * F.col("unit_cents"))
    )


def compute_budget_cents(orders: DataFrame, fraction: float = BUDGET_FRACTION) -> int:
    """Return ``fraction`` of the total cost of the orders from ``price_orders``, rounded down to whole cents."""
    total_cents = (
        orders.agg(F.sum(F.col("order_cents").cast(MONEY_TYPE))).first()[0] or 0
    )
    return int(total_cents) * Fraction(str(fraction)) // 1


def allocate_budget(orders: DataFrame, budget_cents: int) -> DataFrame:
    """Allocate the budget to the orders from ``price_orders`` in ``work_rank`` order.

    Adds ``funded_units``, ``spent_cents`` and ``status`` (one of ``FUNDING_STATUSES``).

    The first order that exceeds the remaining budget gets as many whole units as are affordable. Later orders get
    nothing, even if the remainder would cover them, so nothing is bought while a higher-priority need is unmet. Each
    allocation therefore depends only on the total cost of the preceding orders, which can be computed with a
    distributed running sum instead of a loop.
    """
    if budget_cents < 0:
        raise ValueError(
            f"The budget must not be negative, but is {budget_cents} cents."
        )
    with_cost = orders.withColumn("cost", fill_null("order_cents", 0).cast(MONEY_TYPE))
    with_totals = running_totals(with_cost, [], "work_rank", "cost")
    remaining_cents = clamp_non_negative(
        F.lit(str(budget_cents)).cast(MONEY_TYPE) - F.col("weight_before")
    )
    funded_units = fill_null(
        F.call_function(
            "div", F.least(remaining_cents, "cost").cast("bigint"), F.col("unit_cents")
        ),
        0,
    )
    status_conditions = {
        "unpriced": F.col("unit_cents").isNull(),
        "unfunded": funded_units == 0,
        "partial": funded_units < F.col("restock_needed"),
    }
    allocation_columns = {
        "funded_units": funded_units,
        "spent_cents": fill_null(funded_units * F.col("unit_cents"), 0),
        "status": first_match(status_conditions, "full"),
    }
    return with_totals.select(*orders.columns, *alias_columns(allocation_columns))


def spending_by_priority(allocations: DataFrame) -> DataFrame:
    """Aggregate needed and funded cents and units, plus order counts by status, per priority (most severe first)."""
    aggregations = {
        "needed_cents": fill_null(F.sum(F.col("order_cents").cast(MONEY_TYPE)), 0),
        "spent_cents": F.sum(F.col("spent_cents").cast(MONEY_TYPE)),
        "needed_units": F.sum("restock_needed"),
        "funded_units": F.sum("funded_units"),
        **{
            f"{status}_orders": F.count_if(F.col("status") == status)
            for status in FUNDING_STATUSES
        },
    }
    return (
        allocations.groupBy("priority")
        .agg(*alias_columns(aggregations))
        .orderBy(severity("priority"))
    )
