"""Jobs that parse, validate and preprocess prediction requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxtide.functions.core import alias_columns, record
from rxtide.operators import requests
from rxtide.operators.cleaning import coerce_numeric, drop_null_rows
from rxtide.operators.encoding import hash_code
from rxtide.operators.request_features import (
    PROXY_VARIANTS,
    REQUEST_FEATURES,
    proxy_features,
    with_request_features,
)
from rxtide.operators.requests import MINIMAL_REQUIRED_FIELDS, MAX_BATCH_SIZE, OK
from rxtide.schema import REQUEST_LEVEL_FIELDS
from rxtide.sources.payloads import read_payloads, parse_request_records
from rxtide.sources.requests import (
    read_point_requests,
    read_range_requests,
    read_requests,
)
from rxtide.sources.tables import read_table

IDENTITY_COLUMNS = ("pharmacy_name", "province", "drug_id", "atc_code")
# Output column -> (source column, number of hash buckets).
HASH_ENCODINGS = {
    "pharmacy_code": ("pharmacy_name", 1000),
    "drug_code": ("drug_id", 1000),
    "province_code": ("province", 100),
    "class_code": ("atc_code", 100),
}


def parse_requests(spark: SparkSession, source: str) -> DataFrame:
    """Parse raw JSON payloads into one row per record. Malformed payloads and records are kept as error rows."""
    numeric_fields = dict.fromkeys(["available_stock", "price_per_unit"])
    records = coerce_numeric(
        parse_request_records(read_payloads(spark, source), numbers_in=numeric_fields),
        numeric_fields,
    )
    date_fields = ("target_date", "start_date", "end_date")
    return records.select(
        "payload_id",
        "record_index",
        "kind",
        *IDENTITY_COLUMNS,
        "season",
        *date_fields,
        *numeric_fields
    )


def sanitize_requests(spark: SparkSession, source: str) -> DataFrame:
    """Sanitize point requests for scoring: trim text, clamp numbers and fill defaults. Rejected requests get nulls."""
    fields = (
        *IDENTITY_COLUMNS,
        *REQUEST_LEVEL_FIELDS,
        "target_date",
        *requests.POINT_NUMBERS,
    )
    sanitized_columns = {name: requests.if_accepted(F.col(name)) for name in fields}
    return read_point_requests(spark, source).select(
        "request_id", "status", *alias_columns(sanitized_columns)
    )


def validate_requests(spark: SparkSession, source: str) -> DataFrame:
    """Run strict validation on range requests and return the first error code for each invalid request."""
    is_valid = F.col("error_code").isNull()
    return read_range_requests(spark, source).select(
        "request_id", is_valid.alias("is_valid"), "error_code"
    )


def check_required(spark: SparkSession, source: str) -> DataFrame:
    """Run lenient validation on range and point requests, listing all missing required fields."""
    range_results, point_results = (
        requests.check_required(read_requests(spark, source, kind), kind).select(
            F.lit(kind).alias("kind"), "request_id", "missing_fields", "error_code"
        )
        for kind in ("range", "point")
    )
    return range_results.union(point_results)


def validate_batches(spark: SparkSession, source: str) -> DataFrame:
    """Accept or reject each request batch as a whole, and report its first invalid record."""
    range_results = requests.batch_verdicts(
        read_range_requests(spark, source),
        F.col("error_code").isNotNull(),
        MAX_BATCH_SIZE["range"],
        unique_by=requests.UNIQUE_RANGE_FIELDS,
    )
    point_results = requests.batch_verdicts(
        read_point_requests(spark, source),
        F.col("status") != OK,
        MAX_BATCH_SIZE["point"],
    )
    return range_results.select(F.lit("range").alias("kind"), "*").union(
        point_results.select(F.lit("point"), "*")
    )


def request_features(spark: SparkSession, source: str) -> DataFrame:
    """Build model features for each accepted point request."""
    accepted_df = read_point_requests(spark, source).filter(F.col("status") == OK)
    return with_request_features(accepted_df).select("request_id", *REQUEST_FEATURES)


def stock_proxy_features(spark: SparkSession, source: str) -> DataFrame:
    """Build the full and simple variants of the legacy model's numeric features for point requests."""
    valid_df = drop_null_rows(
        read_table(spark, source, "point_requests"), *MINIMAL_REQUIRED_FIELDS["point"]
    )
    variants = [
        record(variant=variant, **proxy_features(variant)) for variant in PROXY_VARIANTS
    ]
    return requests.normalize_requests(valid_df).select(
        "request_id", F.inline(F.array(*variants))
    )


def hash_encode(spark: SparkSession, source: str) -> DataFrame:
    """Hash the categorical identifiers in point requests into a fixed number of buckets. Needs no fitted vocabulary."""
    encoded_columns = {
        output_col: hash_code(input_col, num_buckets)
        for output_col, (input_col, num_buckets) in HASH_ENCODINGS.items()
    }
    return read_table(spark, source, "point_requests").select(
        "request_id", *alias_columns(encoded_columns)
    )
