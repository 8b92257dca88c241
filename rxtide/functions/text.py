"""Strict parsers for text input from outlets and clients. Malformed values become null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rxtide.functions.core import ColumnLike, column, finite_or_null

ASCII_SPACE = " \t\n\r\f\v"

# Spark casts ignore surrounding whitespace, but are more lenient than these patterns and slow to reject invalid input.
NUMBER_PATTERN = r"^\s*+[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"
PLAIN_NUMBER_PATTERN = r"^\s*+\d{1,18}+\.?+\d*+\s*+\z"
PLAIN_INTEGER_PATTERN = r"^\s*+\d{1,18}+\s*+\z"
DATE_PATTERN = r"^\s*+(?!0000)\d{4}-\d\d-\d\d(?:[ T]\d\d:\d\d:\d\d)?\s*+\z"

# CSV values that are treated as null.
MISSING_MARKERS = ("", "NA", "N/A", "n/a", "NaN", "nan", "null", "NULL")

# Possessive quantifiers keep matching linear-time and prevent stack overflows on long fields.
QUOTED_BODY_PATTERN = r'[^"]*+(?:""[^"]*+)*+'
CSV_FIELD_PATTERN = rf'"{QUOTED_BODY_PATTERN}"[^,]*+|[^",][^,]*+|'


def trim(text: ColumnLike) -> Column:
    """Strip leading and trailing ASCII whitespace, including tabs and line breaks."""
    return F.btrim(text, F.lit(ASCII_SPACE))


def is_blank(text: ColumnLike) -> Column:
    """Check whether ``text`` is null or the empty string."""
    return F.coalesce(text, F.lit("")) == ""


def parse_number(text: ColumnLike) -> Column:
    """Parse a finite decimal number with optional sign, fraction and exponent as a double."""
    text = column(text)
    number = text.try_cast("double")
    return F.when(text.rlike(PLAIN_NUMBER_PATTERN), number).when(
        text.rlike(NUMBER_PATTERN), finite_or_null(number)
    )


def parse_whole(text: ColumnLike, kind: str = "bigint") -> Column:
    """Parse an integer that fits the type ``kind``. For example, 12 and 12.0 are valid but 12.5 is not."""
    text = column(text)
    as_double = text.try_cast("double")
    as_decimal = text.try_cast("decimal(38, 19)")
    as_integer = F.when(as_double == 0, 0).when(
        F.abs(as_double).between(1, 1e19) & (as_decimal % 1 == 0),
        as_decimal.try_cast(kind),
    )
    return F.when(text.rlike(PLAIN_INTEGER_PATTERN), text.try_cast(kind)).when(
        text.rlike(NUMBER_PATTERN), as_integer
    )


def parse_moment(text: ColumnLike) -> Column:
    """Parse a valid YYYY-MM-DD date with an optional HH:MM:SS time as ``timestamp_ntz``."""
    text = column(text)
    return F.when(text.rlike(DATE_PATTERN), text.try_cast("timestamp_ntz"))


def parse_day(text: ColumnLike) -> Column:
    """Parse ``text`` with ``parse_moment`` and truncate the result to a date."""
    return parse_moment(text).cast("date")


def parse_as(text: ColumnLike, kind: str) -> Column:
    """Parse ``text`` as one of the data types in the sales schema."""
    if kind in ("int", "bigint"):
        return parse_whole(text, kind)
    return {
        "string": column,
        "double": parse_number,
        "date": parse_day,
        "timestamp_ntz": parse_moment,
    }[kind](text)


def null_if_missing(field: Column) -> Column:
    """Replace a CSV field with null if it matches a missing-value marker."""
    return F.when(~field.isin(*MISSING_MARKERS), field)


def split_csv(line: ColumnLike) -> Column:
    """Split a CSV line into any number of fields and unquote them. Return null if a quote is unterminated.

    A quote character only starts a quoted value at the beginning of a field. Elsewhere it is treated as a literal.
    """
    line = column(line)
    terminated_line = F.concat(line, F.lit(","))
    fields = F.regexp_extract_all(
        terminated_line, F.lit(rf"\G({CSV_FIELD_PATTERN}),"), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        terminated_line.rlike(rf"^(?:(?:{CSV_FIELD_PATTERN}),)*+\z"),
        F.transform(fields, _unquote),
    )


def _unquote(field: Column) -> Column:
    body, suffix = (
        F.regexp_extract(field, rf'(?s)^"({QUOTED_BODY_PATTERN})"(.*)', group)
        for group in (1, 2)
    )
    return F.when(
        field.startswith('"'),
        F.concat(F.replace(body, F.lit('""'), F.lit('"')), suffix),
    ).otherwise(field)
