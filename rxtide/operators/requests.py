"""Parsing, sanitization and validation of prediction requests.

A point request covers a single day and a range request covers a date range. All request fields arrive as strings.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxtide.domain import (
    CAPITAL_PROVINCE,
    DEFAULT_PRICE,
    DEFAULT_RATING,
    CATEGORY_DOMAINS,
    PROVINCES,
    SEASONS,
    UNKNOWN,
)
from rxtide.functions.core import (
    all_not_null,
    non_null_array,
    any_of,
    clamp,
    first_match,
    evaluate_once,
    fill_null,
)
from rxtide.functions.dates import calendar_days_between
from rxtide.functions.text import is_blank, parse_day, parse_moment, parse_number, trim
from rxtide.operators.ordering import top_n_per_group
from rxtide.schema import (
    REQUEST_DATE_FIELDS,
    REQUEST_FIELDS,
    REQUEST_LEVEL_FIELDS,
    REQUEST_TIMESTAMP_FIELDS,
    REQUEST_TEXT_FIELDS,
    REQUEST_NUMERIC_FIELDS,
    SERIES,
)

OK = "ok"
REJECTED = "rejected"
MISSING_FIELD = "missing_field"

# (min, max, default) for each numeric field of a point request.
POINT_NUMBERS = {
    "available_stock": (0, 50_000, 0),
    "price_per_unit": (0.01, 1000, DEFAULT_PRICE),
    "effectiveness_rating": (1, 10, DEFAULT_RATING),
    "competitor_count": (0, 50, 3),
    "promotion": (0, 1, 0),
    "disease_outbreak": (0, 1, 0),
    "holiday_week": (0, 1, 0),
}

# Range request rules: required fields, (error code, min, max) per numeric field, and date range limits in days.
RANGE_REQUIRED = (
    "pharmacy_name",
    "province",
    "drug_id",
    "atc_code",
    "start_date",
    "end_date",
    "season",
)
RANGE_NUMBERS = {
    "available_stock": ("bad_stock", 0, 100_000),
    "price_per_unit": ("bad_price", 0.01, 10_000),
    "effectiveness_rating": ("bad_rating", 1, 10),
    "promotion": ("bad_promotion", 0, 1),
}
MIN_NAME_LENGTH = 2
MAX_PERIOD_DAYS = 1095
MAX_DISTANCE_DAYS = 1825

# Required fields for lenient validation and maximum batch size, by request type.
MINIMAL_REQUIRED_FIELDS = {
    "range": ("pharmacy_name", "drug_id", "start_date", "end_date", "season"),
    "point": ("pharmacy_name", "province", "drug_id", "target_date"),
}
MAX_BATCH_SIZE = {"range": 50, "point": 100}
UNIQUE_RANGE_FIELDS = (*SERIES, "start_date")


def sent(name: str) -> Column:
    """Return the raw, unparsed value of a field in a normalized request."""
    return F.col(f"sent_{name}")


def normalize_requests(requests: DataFrame) -> DataFrame:
    """Trim strings, lowercase density and income, and parse numbers and dates. Raw values are kept in ``sent_*``."""
    parsers = [
        (REQUEST_TEXT_FIELDS, trim),
        (REQUEST_LEVEL_FIELDS, lambda name: F.lower(trim(name))),
        (REQUEST_NUMERIC_FIELDS, parse_number),
        (REQUEST_DATE_FIELDS, parse_day),
        (REQUEST_TIMESTAMP_FIELDS, parse_moment),
    ]
    raw_columns = {f"sent_{name}": F.col(name) for name in REQUEST_FIELDS}
    return requests.withColumns(
        {name: parse(name) for names, parse in parsers for name in names} | raw_columns
    )


def sanitize_point_requests(requests: DataFrame) -> DataFrame:
    """Sanitize normalized point requests for scoring and add a ``status`` column.

    Only requests missing a pharmacy or drug are rejected. Other invalid values are clamped or replaced with defaults.
    """
    province = F.col("province")
    numeric_columns = {
        name: clamp(fill_null(name, default), *bounds)
        for name, (*bounds, default) in POINT_NUMBERS.items()
    }
    return requests.withColumns(
        {
            "status": F.when(
                any_of(is_blank(sent(name)) for name in SERIES), REJECTED
            ).otherwise(OK),
            "province": F.when(province.isin(*PROVINCES, UNKNOWN), province).otherwise(
                CAPITAL_PROVINCE
            ),
            "atc_code": fill_null("atc_code", UNKNOWN),
            "season": sent("season"),
            "target_date": F.coalesce("target_date", "received_at").cast("date"),
            **numeric_columns,
        }
    )


def if_accepted(value: Column) -> Column:
    """Return ``value`` if the request status is ``OK``, otherwise null."""
    return F.when(F.col("status") == OK, value)


def validate_range_requests(requests: DataFrame) -> DataFrame:
    """Validate normalized range requests, adding the ``error_code`` of the first failed check (null if valid)."""
    start = F.col("start_date")
    end = F.col("end_date")
    optional_dates = ("expiration_date", "stock_entry_timestamp")
    error_conditions = {
        MISSING_FIELD: any_of(is_blank(sent(name)) for name in RANGE_REQUIRED),
        "short_name": F.length("pharmacy_name") < MIN_NAME_LENGTH,
        "bad_province": _is_outside_domain("province"),
        "short_drug": F.length("drug_id") < MIN_NAME_LENGTH,
        "bad_atc": _is_outside_domain("atc_code"),
        "bad_season": _is_outside_domain("season"),
        "bad_date": start.isNull() | end.isNull(),
        "date_order": start > end,
        "long_span": calendar_days_between(start, end) > MAX_PERIOD_DAYS,
        "too_old": calendar_days_between(start, "received_at") > MAX_DISTANCE_DAYS,
        "too_far": calendar_days_between("received_at", end) > MAX_DISTANCE_DAYS,
        **{
            code: _is_unparsable(name) | ~F.col(name).between(*bounds)
            for name, (code, *bounds) in RANGE_NUMBERS.items()
        },
        "bad_density": _is_outside_domain("population_density"),
        "bad_income": _is_outside_domain("income_level"),
        "bad_optional_date": any_of(
            _is_unparsable(name) & (sent(name) != "") for name in optional_dates
        ),
        "expired": calendar_days_between(start, "expiration_date") < 0,
    }
    return requests.withColumn(
        "error_code", evaluate_once(first_match(error_conditions))
    )


def check_required(requests: DataFrame, request_type: str) -> DataFrame:
    """Apply lenient validation to normalized requests, adding all ``missing_fields`` and the first ``error_code``."""
    missing_fields = non_null_array(
        *[
            F.when(sent(name).isNull(), name)
            for name in MINIMAL_REQUIRED_FIELDS[request_type]
        ]
    )
    error_conditions = {
        MISSING_FIELD: any_of(
            sent(name).isNull() for name in MINIMAL_REQUIRED_FIELDS[request_type]
        )
    }
    if request_type == "range":
        error_conditions |= {
            "bad_season": ~sent("season").isin(*SEASONS),
            "bad_date": any_of(map(_is_unparsable, REQUEST_DATE_FIELDS)),
            "date_order": F.col("start_date") > F.col("end_date"),
            "bad_number": any_of(
                map(
                    _is_unparsable,
                    ("available_stock", "price_per_unit", "effectiveness_rating"),
                )
            ),
        }
    return requests.withColumns(
        {"missing_fields": missing_fields, "error_code": first_match(error_conditions)}
    )


def batch_verdicts(
    requests: DataFrame,
    is_invalid: Column,
    max_size: int | None = None,
    unique_by: Sequence[str] = (),
) -> DataFrame:
    """Accept or reject each batch as a whole, reporting the index of the first invalid or duplicate record.

    Two records are duplicates when the trimmed raw values of their ``unique_by`` fields are equal.
    """
    batches = requests.groupBy("batch_id").agg(
        F.count("*").alias("record_count"),
        F.min(F.when(is_invalid, F.col("record_index"))).alias("invalid_record"),
    )
    violation_cols = ["invalid_record"]
    if unique_by:
        request_keys = requests.select(
            "batch_id",
            "record_index",
            *[trim(sent(name)).alias(name) for name in unique_by],
        )
        occurrences = top_n_per_group(
            request_keys, ["batch_id", *unique_by], ["record_index"], 2, "copy"
        )
        first_duplicates = (
            occurrences.filter(F.col("copy") == 2)
            .groupBy("batch_id")
            .agg(F.min("record_index").alias("duplicate"))
        )
        batches = batches.join(first_duplicates, "batch_id", "left")
        violation_cols.append("duplicate")
    too_large = F.lit(False) if max_size is None else F.col("record_count") > max_size
    return batches.select(
        "batch_id",
        "record_count",
        first_match(
            {"too_large": too_large}
            | {name: all_not_null(name) for name in violation_cols},
            OK,
        ).alias("verdict"),
        F.when(~too_large, F.coalesce(*violation_cols)).alias("first_offender"),
    )


def _is_unparsable(name: str) -> Column:
    return sent(name).isNotNull() & F.col(name).isNull()


def _is_outside_domain(name: str) -> Column:
    return ~F.col(name).isin(*CATEGORY_DOMAINS[name])
