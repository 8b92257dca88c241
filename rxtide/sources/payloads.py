"""Read and parse the raw JSON payloads of prediction calls."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxtide.functions.core import first_match, alias_columns, fill_null
from rxtide.schema import REQUEST_DATE_FIELDS, REQUEST_FIELDS, SOURCE_NAMES, to_ddl
from rxtide.session import DUPLICATE_JSON_KEYS_SETTING, with_setting
from rxtide.sources.tables import read_table

# Keys under which a body may nest its records, in order of precedence.
WRAPPER_KEYS = ("records", "predictions")
ERROR_KINDS = ("bad_payload", "bad_record")
END_SENTINEL = "rxtide: end of body"
NON_EMPTY_OBJECT_PATTERN = r'^\s*+\{\s*+"'


def get_json_session(spark: SparkSession) -> SparkSession:
    """Return a session for reading payloads. Duplicate keys are valid JSON, but keeping the last value is opt-in."""
    return with_setting(spark, DUPLICATE_JSON_KEYS_SETTING, "true")


def read_payloads(spark: SparkSession, source: str) -> DataFrame:
    return deduplicate_payloads(
        read_table(get_json_session(spark), source, "request_payloads")
    )


def deduplicate_payloads(payloads: DataFrame) -> DataFrame:
    """Deduplicate payloads by ``payload_id``. Partial aggregation reduces duplicates before the shuffle."""
    return payloads.dropDuplicates(["payload_id"])


def parse_request_records(
    payloads: DataFrame, numbers_in: Collection[str] = REQUEST_FIELDS
) -> DataFrame:
    """Explode payloads into one row per record, with its ``kind`` and the request fields as strings.

    A body is a single record, an array of records, or an object wrapping such an array. A body with no records yields
    one ``bad_payload`` row with index -1, and a non-object element yields a ``bad_record`` row. All fields accept
    JSON strings; those listed in ``numbers_in`` also accept JSON numbers.

    ``call_kind`` classifies the whole payload: null if it is unparsable, ``empty`` if its array is empty, ``range`` if
    its records are under ``predictions`` or any has a date range, and ``point`` otherwise. The payloads must be read
    with a session from ``get_json_session``.
    """
    fields = F.col("fields")
    record = F.col("element").try_cast(
        f"struct<{to_ddl({SOURCE_NAMES[name]: 'variant' for name in REQUEST_FIELDS})}>"
    )
    start, end = (fields[SOURCE_NAMES[name]] for name in REQUEST_DATE_FIELDS)
    kind_conditions = {
        "bad_payload": F.col("record_index").isNull(),
        "bad_record": fields.isNull(),
        "range": _is_non_null(start) & _is_non_null(end),
    }
    text_fields = {
        name: _variant_to_string(fields[SOURCE_NAMES[name]], name in numbers_in)
        for name in REQUEST_FIELDS
    }
    return (
        _with_elements(payloads)
        .select("*", F.posexplode_outer("elements").alias("record_index", "element"))
        .withColumn("fields", record)
        .select(
            "payload_id",
            fill_null("record_index", -1).alias("record_index"),
            first_match(kind_conditions, "point").alias("kind"),
            "call_kind",
            "received_at",
            *alias_columns(text_fields),
        )
    )


def _with_elements(payloads: DataFrame) -> DataFrame:
    """Parse each body into its record ``elements`` and ``call_kind``. Both are null unless it is a single JSON value.

    Spark's parser stops after the first value and ignores trailing text. Wrapping the body in an array that ends with
    a sentinel forces the entire body to be well-formed.
    """

    def extract(path: str = "", dtype: str = "variant") -> Column:
        return F.try_variant_get("items", f"$[0]{path}", dtype)

    elements = F.when(
        ~F.col("body").rlike(NON_EMPTY_OBJECT_PATTERN), extract(dtype="array<variant>")
    )
    for key in WRAPPER_KEYS:
        elements = elements.when(
            extract(f".{key}").isNotNull(), extract(f".{key}", "array<variant>")
        )
    is_well_formed = F.try_variant_get("items", "$[1]", "string") == END_SENTINEL
    parsed = payloads.withColumn(
        "items",
        F.try_parse_json(F.concat(F.lit("["), "body", F.lit(f',"{END_SENTINEL}"]'))),
    )
    call_kind_conditions = {
        "empty": F.array_size("elements") == 0,
        "range": (extract(".records").isNull() & extract(".predictions").isNotNull())
        | F.exists("elements", _has_date_range),
    }
    call_kind = F.when(
        F.col("elements").isNotNull(), first_match(call_kind_conditions, "point")
    )
    unwrapped = parsed.withColumn(
        "elements", F.when(is_well_formed, elements.otherwise(F.array(extract())))
    )
    return unwrapped.select(
        "payload_id", "received_at", "elements", call_kind.alias("call_kind")
    )


def _has_date_range(element: Column) -> Column:
    start, end = (
        F.try_variant_get(element, f'$["{SOURCE_NAMES[name]}"]', "variant")
        for name in REQUEST_DATE_FIELDS
    )
    return _is_non_null(start) & _is_non_null(end)


def _is_non_null(value: Column) -> Column:
    return value.isNotNull() & ~F.is_variant_null(value)


def _variant_to_string(value: Column, allow_numbers: bool) -> Column:
    json_type = F.substring_index(F.schema_of_variant(value), "(", 1)
    allowed_types = (
        ("STRING", "BIGINT", "DECIMAL", "DOUBLE") if allow_numbers else ("STRING",)
    )
    return F.when(json_type.isin(*allowed_types), value.cast("string"))
