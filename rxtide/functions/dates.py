"""Date parts, date differences and sort keys for sales. All are independent of the session time zone."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from rxtide.functions.core import ColumnLike, column, fill_null
from rxtide.schema import ROW_ID

SATURDAY = 5
NULL_DATE_SORT_KEY = 2**31 - 1


def extract_date_parts(date_col: ColumnLike, prefix: str) -> dict[str, Column]:
    """Extract year, month, day and quarter (named with ``prefix``), weekday (Monday = 0), weekend flag, day of year."""
    return {
        f"{prefix}_year": F.year(date_col),
        f"{prefix}_month": F.month(date_col),
        f"{prefix}_day": F.dayofmonth(date_col),
        "day_of_week": F.weekday(date_col),
        "is_weekend": (F.weekday(date_col) >= SATURDAY).cast("int"),
        f"{prefix}_quarter": F.quarter(date_col),
        "day_of_year": F.dayofyear(date_col),
    }


def whole_days(start: ColumnLike, end: ColumnLike) -> Column:
    """Return the elapsed time floored to days, so -6 hours gives -1. Dates are treated as midnight."""
    elapsed = column(end).cast("timestamp_ntz") - column(start).cast("timestamp_ntz")
    days = F.extract(F.lit("DAY"), elapsed)
    return days - (elapsed < F.make_dt_interval(days)).cast("bigint")


def calendar_days_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Count the calendar days from ``start`` to ``end``, ignoring the time of day."""
    return F.datediff(column(end).cast("date"), column(start).cast("date"))


def whole_days_by_type(
    start: ColumnLike, end: ColumnLike, data_types: Sequence[str | None]
) -> Column:
    """Compute ``whole_days`` for known types, avoiding slow interval arithmetic for date/timestamp_ntz pairs."""
    match data_types:
        case "date", "timestamp_ntz":
            return calendar_days_between(start, end).cast("bigint")
        case "timestamp_ntz", "date":
            is_past_midnight = column(start) > column(start).cast("date").cast(
                "timestamp_ntz"
            )
            return calendar_days_between(start, end) - is_past_midnight.cast("bigint")
    return whole_days(start, end)


def date_sequence(start: ColumnLike, end: ColumnLike) -> Column:
    """Return the dates from ``start`` to ``end`` inclusive, or null if ``start`` is after ``end``."""
    return F.when(column(start) <= column(end), F.sequence(start, end))


def sale_sort_order() -> list[Column]:
    """Return the chronological sort order for sales: by date with nulls last, then by row ID."""
    return [F.asc_nulls_last("sale_date"), F.asc(ROW_ID)]


def sale_sort_keys() -> list[Column]:
    """Return two integer sort keys whose ascending order matches ``sale_sort_order``."""
    return [fill_null(F.unix_date("sale_date"), NULL_DATE_SORT_KEY), F.col(ROW_ID)]


def packed_sale_sort_key(within_day: int = 1) -> Column:
    """Return a single numeric key matching ``sale_sort_order``. ``within_day=-1`` reverses the order within each day.

    Unlike a struct, a decimal fits in a fixed-width buffer, so ``max_by`` on this key avoids a sort-based aggregation.
    """
    date_key, row_id = sale_sort_keys()
    date_offset = date_key * F.lit(str(2**64)).cast("decimal(20, 0)")
    return date_offset + row_id if within_day > 0 else date_offset - row_id
