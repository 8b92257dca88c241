"""Read, parse and validate the request tables."""

from pyspark.sql import DataFrame, SparkSession

from rxtide.operators.requests import (
    normalize_requests,
    sanitize_point_requests,
    validate_range_requests,
)
from rxtide.sources.tables import read_table


def read_requests(spark: SparkSession, source: str, kind: str) -> DataFrame:
    """Read and normalize the ``point`` or ``range`` requests."""
    return normalize_requests(read_table(spark, source, f"{kind}_requests"))


def read_point_requests(spark: SparkSession, source: str) -> DataFrame:
    """Read and sanitize all point requests, adding their ``status``."""
    return sanitize_point_requests(read_requests(spark, source, "point"))


def read_range_requests(spark: SparkSession, source: str) -> DataFrame:
    """Read and validate all range requests, setting ``error_code`` on the invalid ones."""
    return validate_range_requests(read_requests(spark, source, "range"))
