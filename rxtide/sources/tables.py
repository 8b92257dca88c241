"""Read input tables and persist result tables."""

from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rxtide.functions.core import finite_or_null
from rxtide.functions.text import parse_as, null_if_missing
from rxtide.operators.joins import Lookup
from rxtide.schema import ROW_ID, SALES_TYPES, SOURCE_NAMES, TABLE_TYPES, to_ddl
from rxtide.sources.files import exists, is_file
from rxtide.sources.order import restore_load_order, with_table_row_number
from rxtide.workspace import join_path, create_literal_df

# Where a sales table lists its soft-deleted files. Spark's readers skip it because of the leading underscore.
TOMBSTONE_PATH = "_withdrawn/files"


def table_path(source: str, table: str) -> str:
    """Return ``source`` if it is a Parquet or CSV path, otherwise the table's path under the ``source`` directory."""
    source = join_path(source)
    return (
        source
        if source.lower().endswith((".parquet", ".csv"))
        else join_path(source, f"{table}.parquet")
    )


def sales_path(spark: SparkSession, source: str) -> str:
    """Like ``table_path``, but treat a single file as the sales table regardless of its name."""
    return (
        str(source) if is_file(spark, source) else table_path(source, "pharmacy_sales")
    )


def read_table(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Read a Parquet input table with its declared schema. Columns missing from the files are null."""
    return spark.read.schema(to_ddl(TABLE_TYPES[table])).parquet(
        table_path(source, table)
    )


def read_sales(spark: SparkSession, source: str) -> DataFrame:
    """Read the sales history from a ``.parquet`` table, or from any other file as CSV with a header.

    Missing columns are not added, so jobs can warn about them and skip the steps that need them. A table without
    ``row_id`` is staged once and numbered by file name and position within the file. A table loaded from the outlets'
    files has ids in file and line order, regardless of arrival order, and excludes soft-deleted files.
    """
    path = sales_path(spark, source)
    is_csv = not path.lower().endswith(".parquet")
    raw_df = (
        spark.read.csv(path, header=True, escape='"', enforceSchema=False)
        if is_csv
        else spark.read.parquet(path)
    )
    raw_df = (
        restore_load_order(filter_active_rows(raw_df, path))
        if ROW_ID in raw_df.columns
        else with_table_row_number(raw_df, ROW_ID)
    )
    renames = {
        SOURCE_NAMES[name]: name
        for name in SALES_TYPES
        if SOURCE_NAMES[name] in raw_df.columns
    }
    sales = raw_df.withColumnsRenamed(renames)
    if is_csv:
        sales = sales.withColumns(
            {
                name: null_if_missing(F.col(name))
                for name in SALES_TYPES
                if name in sales.columns
            }
        )
    return conform_sales(sales)


def conform_sales(sales: DataFrame) -> DataFrame:
    """Cast the known sales columns to their declared types. Unparsable strings, NaN and infinities become null."""
    casts = {}
    for name, dtype in sales.dtypes:
        target_type = SALES_TYPES.get(name, dtype)
        if dtype in ("double", "float"):
            casts[name] = finite_or_null(sales[f"`{name}`"]).try_cast(target_type)
        elif dtype != target_type:
            casts[name] = (
                parse_as(name, target_type)
                if dtype == "string"
                else F.col(name).try_cast(target_type)
            )
    return sales.withColumns(casts)


def soft_delete_files(files: DataFrame, path: str) -> None:
    """Write a tombstone for each given ``file_id`` to the sales table at ``path``. The rows remain in storage."""
    append_new(
        files.select("file_id").distinct(), join_path(path, TOMBSTONE_PATH), ["file_id"]
    )


def read_tombstones(spark: SparkSession, path: str) -> DataFrame | None:
    """Return every soft-deleted ``file_id`` of the sales table at ``path``, or None if there are no tombstones."""
    tombstone_path = join_path(path, TOMBSTONE_PATH)
    if is_file(spark, path) or not exists(spark, tombstone_path):
        return None
    return spark.read.schema("file_id bigint").parquet(tombstone_path)


def filter_active_rows(df: DataFrame, path: str) -> DataFrame:
    """Drop batch or streaming rows whose file was soft-deleted from the sales table at ``path``."""
    if (
        "file_id" not in df.columns
        or (tombstones := read_tombstones(df.sparkSession, path)) is None
    ):
        return df
    return (
        Lookup.of(tombstones, ["file_id"])
        .match(df, "left_anti")
        .select(*[f"`{name}`" for name in df.columns])
    )


def read_if_exists(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame | None:
    """Read the Parquet table at ``path``, or return None if it does not exist yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_or_empty(
    spark: SparkSession, path: str, column_types: Mapping[str, str]
) -> DataFrame:
    """Read the given columns of the Parquet table at ``path``, or return an empty DataFrame if it does not exist."""
    existing_df = read_if_exists(spark, path, to_ddl(column_types))
    return (
        create_literal_df(spark, [], column_types)
        if existing_df is None
        else existing_df.select(*column_types)
    )


def append_new(
    df: DataFrame, path: str, keys: Sequence[str], key_filter: Column | None = None
) -> DataFrame:
    """Append the rows whose key is not yet in the Parquet table, and return the whole table.

    The append is idempotent: rerunning after a failure or on overlapping input adds no duplicates. ``key_filter`` is a
    predicate on the keys that every row of ``df`` must satisfy. It avoids scanning the rest of the table.
    """
    spark = df.sparkSession
    existing_df = read_if_exists(spark, path, df.schema)
    if existing_df is not None and key_filter is not None:
        existing_df = existing_df.filter(key_filter)
    new_df = (
        df
        if existing_df is None
        else df.join(existing_df.select(*keys).distinct(), list(keys), "left_anti")
    )
    new_df.select(*df.columns).write.mode("append").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
