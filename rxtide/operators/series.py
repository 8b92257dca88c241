"""Time series operators. A series is the sales of one drug at one pharmacy, ordered by date and row ID."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from rxtide.functions.core import ColumnLike, all_not_null, clamp, fill_null
from rxtide.functions.dates import date_sequence, sale_sort_order, packed_sale_sort_key
from rxtide.operators.cleaning import drop_null_rows, latest_date
from rxtide.operators.joins import Lookup
from rxtide.operators.ordering import with_trailing_window
from rxtide.schema import LABEL, ROW_ID, SERIES
from rxtide.session import get_shuffle_partitions

DAYS_PER_WEEK = 7
FILTER_WORDS = 1 << 19
EPOCH = date(1970, 1, 1)
HISTORY_COLUMNS = (
    "prev_day_sales",
    "prev_week_sales",
    "rolling_7day_mean",
    "prior_7day_mean",
)


def series_sales(sales: DataFrame) -> DataFrame:
    """Return the rows with a non-null pharmacy, drug, sale date and units sold."""
    return drop_null_rows(sales, *SERIES, "sale_date", LABEL)


def get_latest_sale_date(sales: DataFrame) -> date:
    """Return the latest sale date of any series. With no series, every plan is empty, so ``EPOCH`` is a safe default."""
    return latest_date(series_sales(sales)) or EPOCH


def get_distinct_series(sales: DataFrame) -> DataFrame:
    return series_sales(sales).select("drug_id", "pharmacy_name", "province").distinct()


def last_non_null(name: str, position: Column | None = None) -> Column:
    """Return an aggregate expression for the column's latest non-null value."""
    return F.max_by(
        name,
        F.when(
            F.col(name).isNotNull(),
            packed_sale_sort_key() if position is None else position,
        ),
    )


def opening_stock() -> Column:
    """Return an aggregate expression for the first stock level reported on a series' latest date, or null if none."""
    last_stock_date = F.max(
        F.when(F.col("available_stock").isNotNull(), F.col("sale_date"))
    )
    return F.when(
        last_stock_date == F.max("sale_date"),
        last_non_null("available_stock", packed_sale_sort_key(within_day=-1)),
    )


def get_latest_values(sales: DataFrame) -> DataFrame:
    """Return the latest non-null value of each column per series. The values may come from different rows.

    Aggregating string columns makes Spark sort the entire input, so it is first filtered to a few candidate rows.
    """
    columns = [name for name in sales.columns if name != ROW_ID]
    value_columns = [name for name in columns if name not in SERIES]
    candidates = _get_last_non_null_candidates(
        drop_null_rows(sales, *SERIES, "sale_date"), value_columns
    )
    candidates = candidates.repartition(
        get_shuffle_partitions(sales.sparkSession), *SERIES
    ).withColumn("_position", packed_sale_sort_key())
    latest_values = candidates.groupBy(*SERIES).agg(
        *[last_non_null(name, F.col("_position")).alias(name) for name in value_columns]
    )
    return latest_values.select(*columns)


def get_latest_rows(sales: DataFrame) -> DataFrame:
    """Return the first row on each series' latest date, with that date's opening stock as ``series_last_stock``.

    Row IDs are found by aggregating a few columns, without a sort. They are unique, so the join back has no hot keys.
    """
    rows = series_sales(sales)
    first_id = F.max_by(ROW_ID, packed_sale_sort_key(within_day=-1))
    latest_ids = rows.groupBy(*SERIES).agg(
        first_id.alias(ROW_ID), opening_stock().alias("series_last_stock")
    )
    return (
        Lookup.of(latest_ids.drop(*SERIES), [ROW_ID])
        .match(rows)
        .select(*sales.columns, "series_last_stock")
    )


def with_table_last_stock(latest_rows: DataFrame, sales: DataFrame) -> DataFrame:
    """Add the stock on the table's latest date to ``get_latest_rows`` output; null for series with no sale that day."""
    is_latest_date = F.col("sale_date") == F.lit(latest_date(series_sales(sales)))
    return latest_rows.withColumn(
        "table_last_stock", F.when(is_latest_date, F.col("series_last_stock"))
    )


def with_history(
    sales: DataFrame,
    carried: Sequence[str] = (),
    period: str | None = None,
    all_in_series: bool = False,
) -> DataFrame:
    """Add ``HISTORY_COLUMNS`` and a one-row lag of each ``carried`` column as ``prior_<name>``.

    ``seventh_last_sales`` counts the current row as the first, so it equals the next row's ``prev_week_sales``.
    Offsets are in rows, not days, and missing history defaults to 0. Rows with a null pharmacy or drug belong to no
    series: each gets its own window partition to avoid null-key skew, and 0 for every history feature.

    If a ``period`` column is given, ``may_close`` flags each series' last row per period, and the last row of each
    block in an oversized series. Set ``all_in_series`` when no series key is null to keep the output partitioned by
    series for the next step.
    """
    has_series_key = all_not_null(*SERIES)

    def build_history_columns(window: WindowSpec) -> dict[str, Column]:
        period_end_columns = (
            {"may_close": ~F.lead(period).over(window).eqNullSafe(F.col(period))}
            if period
            else {}
        )
        return {
            "prev_day_sales": F.lag(LABEL, 1, 0).over(window),
            "prev_week_sales": F.lag(LABEL, DAYS_PER_WEEK, 0).over(window),
            "seventh_last_sales": F.lag(LABEL, DAYS_PER_WEEK - 1, 0).over(window),
            "rolling_7day_mean": F.when(
                has_series_key,
                F.avg(LABEL).over(window.rowsBetween(1 - DAYS_PER_WEEK, 0)),
            ).otherwise(0.0),
            "prior_7day_mean": fill_null(
                F.avg(LABEL).over(window.rowsBetween(-DAYS_PER_WEEK, -1)), 0.0
            ),
            **{f"prior_{name}": F.lag(name, 1, 0).over(window) for name in carried},
            **period_end_columns,
        }

    if all_in_series:
        return with_trailing_window(
            sales, SERIES, sale_sort_order(), DAYS_PER_WEEK, build_history_columns
        )
    salted = sales.withColumn("_single", F.when(~has_series_key, F.col(ROW_ID)))
    return with_trailing_window(
        salted,
        [*SERIES, "_single"],
        sale_sort_order(),
        DAYS_PER_WEEK,
        build_history_columns,
    ).drop("_single")


def expand_dates(
    rows: DataFrame, start: ColumnLike, end: ColumnLike, day: str = "forecast_date"
) -> DataFrame:
    """Explode each row into one row per date from ``start`` to ``end`` inclusive. A reversed range yields no rows."""
    return rows.withColumn(day, F.explode(date_sequence(start, end)))


def _get_last_non_null_candidates(
    dated_sales: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return a small superset of the rows that hold a series' latest non-null value for any of ``columns``.

    A hash aggregate finds the maximum integer rank per column, with ranks non-decreasing in ``packed_sale_sort_key``.
    The results go into a bounded-size Bloom filter. Rank ties and hash collisions cause only false positives.
    """
    rank = F.shiftleft(F.unix_date("sale_date").cast("bigint"), 32) + clamp(
        F.col(ROW_ID), 0, 2**32 - 1
    )
    ranked = dated_sales.withColumn(
        "_rank", F.when(F.col(ROW_ID).isNotNull(), rank).otherwise(-(2**63))
    )
    max_ranks = F.array(
        *[F.max(F.when(all_not_null(name), F.col("_rank"))) for name in columns]
    )
    candidate_keys = (
        ranked.groupBy(*SERIES)
        .agg(F.array_distinct(max_ranks).alias("_rank"))
        .withColumn("_rank", F.explode("_rank"))
    )
    key_hash = F.xxhash64(*SERIES, "_rank")
    word_index = F.pmod(F.shiftright(key_hash, 6), FILTER_WORDS).alias("_word")
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), key_hash.bitwiseAND(63).cast("int")
    )
    bloom_filter = Lookup.of(
        candidate_keys.groupBy(word_index).agg(F.bit_or(bit_mask).alias("_bits")),
        ["_word"],
    )
    return (
        bloom_filter.match(ranked.select("*", word_index))
        .filter(F.col("_bits").bitwiseAND(bit_mask) != 0)
        .select(*dated_sales.columns)
    )
