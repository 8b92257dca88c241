"""Incrementally ingest the outlets' sales files from an inbox folder, tracking every file in a manifest.

Every file is read as CSV regardless of its name, so move uploads into the inbox only once they are complete. A run
reads only new, modified or previously unreadable files. It registers them, appends their lines to the tables and
publishes the manifest last, so the next run recovers from a failure at any step.

A file whose previously loaded lines have changed may be a correction or new sales under a reused file name. The
content alone cannot distinguish the two, so the caller chooses one of ``REWRITE_POLICIES``.
"""

import logging
from collections.abc import Iterable, Mapping

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rxtide.functions.core import first_match, alias_columns, fill_null
from rxtide.operators.joins import Lookup
from rxtide.schema import LABEL, SOURCE_NAMES, TABLE_TYPES, to_ddl
from rxtide.session import run_concurrently, with_setting
from rxtide.sources import files
from rxtide.sources.exports import (
    OK,
    Exports,
    missing_required_columns,
    read_stored_tables,
    soft_delete_export_files,
)
from rxtide.sources.order import with_file_row_number
from rxtide.sources.register import FileRegistry
from rxtide.sources.reports import Report, find_report
from rxtide.workspace import join_path, materialize, output_folder, create_literal_df

log = logging.getLogger(__name__)

UNREADABLE = "unreadable"
REWRITTEN = "rewritten"
NOT_TEXT_REASON = "The file is not UTF-8 text."
HELD_BACK_REASON = (
    "Lines that were loaded before have changed, so nothing of this version is loaded."
)
# Policies for a rewritten file: skip it, replace its existing rows, or append it alongside them.
REWRITE_POLICIES = HOLD, REPLACE, ADD = "hold", "replace", "add"
# Substrings of Spark error messages that indicate a bad file rather than a cluster failure.
FILE_ERROR_MARKERS = ("FAILED_READ_FILE", "PATH_NOT_FOUND", "URISyntaxException")
READ_ERRORS = (PySparkException, Py4JJavaError)
LISTING_PARALLELISM_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
OPEN_COST_SETTING = "spark.sql.files.openCostInBytes"
OPEN_COST_BYTES = 16 * 1024

LISTING_TYPES = {
    "file_name": "string",
    "file_path": "string",
    "file_bytes": "bigint",
    "modified_ms": "bigint",
}
FILE_STATE_COLUMNS = ("file_id", "file_bytes", "modified_ms")
LINE_TYPES = {**TABLE_TYPES["export_lines"], "file_name": "string"}
TOTAL_TYPES = {
    "loaded_rows": "bigint",
    "rejected_lines": "bigint",
    "total_units": "bigint",
    "last_sale_date": "date",
}
MANIFEST_ENTRY_TYPES = {
    "file_name": "string",
    "first_run": "int",
    "status": "string",
    "data_lines": "bigint",
    **TOTAL_TYPES,
    "reason": "string",
    "missing_columns": "array<string>",
    "file_id": "bigint",
    "file_bytes": "bigint",
    "modified_ms": "bigint",
}


def load_inbox(
    spark: SparkSession, inbox: str, folder: str, on_rewrite: str = HOLD
) -> DataFrame:
    """Incrementally load the files under ``inbox`` into the tables in ``folder`` and update the manifest.

    Returns the manifest: ``MANIFEST_ENTRY_TYPES`` for every file seen by any run, as of its last read, plus
    ``is_reconciled``, which shows whether the tables match it. File IDs are assigned by arrival run, then by name.
    Lines appended to a known file are loaded. A rewritten file is treated as new unless the policy is ``HOLD``. A
    later run with no pending files leaves the tables untouched, so downstream consumers see no change.
    """
    if on_rewrite not in REWRITE_POLICIES:
        raise ValueError(
            f"A rewritten file takes one of the policies {REWRITE_POLICIES}, not {on_rewrite!r}."
        )
    last_run, previous = (
        find_report(spark, folder, name) for name in ("last_run", "manifest")
    )
    run_id = 1 if last_run is None else last_run.first().run + 1
    previous = (
        create_literal_df(spark, [], MANIFEST_ENTRY_TYPES)
        if previous is None
        else previous.select(*MANIFEST_ENTRY_TYPES)
    )
    processed = previous.where(
        ~F.col("status").isin(
            [UNREADABLE] if on_rewrite == HOLD else [UNREADABLE, REWRITTEN]
        )
    )
    registry = FileRegistry(spark, folder, run_id)
    listing = _list_inbox_files(spark, inbox, folder)
    registry.admit(listing)
    pending = materialize(
        registry.identified(listing).join(
            processed, list(FILE_STATE_COLUMNS), "left_anti"
        )
    )

    entries = previous
    if last_run is None or not pending.isEmpty():
        new_entries = _load_files(pending, registry, on_rewrite)
        entries = previous.join(new_entries, "file_name", "left_anti").unionByName(
            new_entries
        )
    manifest = _reconciled(entries, *read_stored_tables(spark, folder))
    with Report(spark, folder) as report:
        report.write(
            {
                "manifest": manifest,
                "last_run": create_literal_df(spark, [(run_id,)], {"run": "int"}),
            },
            "parquet",
        )
    manifest = report.read("manifest")
    _log_file_warnings(manifest)
    return manifest


def _load_files(
    pending: DataFrame, registry: FileRegistry, on_rewrite: str
) -> DataFrame:
    """Load the pending files into the tables and return their manifest entries."""
    lines, errors = _read_files(pending)
    rewritten = registry.rewritten(pending.join(errors, "file_id", "left_anti"), lines)
    if rewritten is not None and on_rewrite != HOLD:
        registry.renew(rewritten.table, replacing=on_rewrite == REPLACE)
        pending, rewritten = materialize(registry.identified(pending)), None
        lines = Lookup.of(pending.select("file_name", "file_id"), ["file_name"]).attach(
            lines.drop("file_id")
        )
    loadable = exports = Exports.of(lines)
    if rewritten is not None:
        loadable, errors = exports.without(rewritten), errors.union(
            rewritten.table.withColumn("reason", F.lit(HELD_BACK_REASON))
        )

    def write_tables() -> None:
        # Order matters: readers must never see both versions of a file, and lines must be registered before loading.
        soft_delete_export_files(registry.folder, registry.replaced())
        registry.record(loadable.lines)
        loadable.append_to(registry.folder)

    return run_concurrently(
        registry.spark,
        [
            lambda: materialize(_build_manifest_entries(pending, exports, errors)),
            write_tables,
        ],
    )[0]


def _list_inbox_files(spark: SparkSession, inbox: str, folder: str) -> DataFrame:
    if not files.exists(spark, inbox):
        raise FileNotFoundError(f"There is no inbox at {inbox}.")
    if files.qualify_path(spark, inbox) == files.qualify_path(spark, folder):
        raise ValueError(
            "The output needs a folder of its own, since every file in the inbox is read as sales."
        )
    return _create_files_df(
        spark, files.list_files(spark, inbox, except_in=folder), LISTING_TYPES
    )


def _read_files(pending: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the lines of all fully readable UTF-8 files, and a failure ``reason`` for every other ``file_id``."""
    spark = pending.sparkSession
    paths = {}
    errors = {}
    for file_id, path in (
        pending.where(F.col("file_bytes") > 0).select("file_id", "file_path").collect()
    ):
        try:
            paths[file_id] = _ensure_readable_path(spark, path)
        except READ_ERRORS as error:
            errors[file_id] = files.format_root_cause(error)
    try:
        lines = _numbered_lines(pending, paths)
    except READ_ERRORS:
        if not (read_errors := _find_read_errors(spark, list(paths.items()))):
            raise
        errors |= read_errors
        lines = _numbered_lines(
            pending,
            {
                file_id: path
                for file_id, path in paths.items()
                if file_id not in read_errors
            },
        )

    non_utf8 = Lookup.of(
        lines.where(~F.is_valid_utf8("line_text")).select("file_id").distinct(),
        ["file_id"],
    )
    errors_df = _create_files_df(
        spark, list(errors.items()), {"file_id": "bigint", "reason": "string"}
    )
    return non_utf8.match(lines, "left_anti"), errors_df.union(
        non_utf8.table.withColumn("reason", F.lit(NOT_TEXT_REASON))
    )


def _ensure_readable_path(spark: SparkSession, path: str) -> str:
    """Return a path that Spark can read, copying the file to the shared folder under a safe name if needed."""
    name = path.rpartition("/")[2]
    if not files.is_hidden(name) and not files.has_invalid_checksum_path(path):
        return path
    safe_name = f"x{name.removesuffix(files.UPLOAD_SUFFIX)}".replace(":", "-")
    return files.copy_file(spark, path, join_path(output_folder(spark), safe_name))


def _numbered_lines(pending: DataFrame, paths: Mapping[int, str]) -> DataFrame:
    spark = pending.sparkSession
    if not paths:
        return create_literal_df(spark, [], LINE_TYPES)
    lines = with_file_row_number(_read_text(spark, paths.values()), "line_no", "path")
    file_lookup = _create_files_df(
        spark, list(paths.items()), {"file_id": "bigint", "path": "string"}
    )
    file_lookup = Lookup.of(
        file_lookup.join(pending.select("file_id", "file_name"), "file_id"), ["path"]
    )
    file_id = F.coalesce(
        "file_id",
        F.raise_error(F.concat(F.lit("Lines came from the unlisted file "), "path")),
    )
    return (
        file_lookup.attach(lines)
        .select(file_id, "line_no", "value", "file_name")
        .toDF(*LINE_TYPES)
    )


def _read_text(spark: SparkSession, paths: Iterable[str]) -> DataFrame:
    """Read many small text files, avoiding Spark's defaults of one listing task per file and few files per read task."""
    session = with_setting(
        spark, LISTING_PARALLELISM_SETTING, str(spark.sparkContext.defaultParallelism)
    )
    return with_setting(session, OPEN_COST_SETTING, str(OPEN_COST_BYTES)).read.text(
        list(map(files.literal, paths))
    )


def _find_read_errors(
    spark: SparkSession, suspects: list[tuple[int, str]]
) -> dict[int, str]:
    """Why each file fails that cannot be read to its end. A group that fails is halved; a sound one is read once."""
    try:
        _read_text(spark, [path for _, path in suspects]).count()
    except READ_ERRORS as error:
        if not any(marker in str(error) for marker in FILE_ERROR_MARKERS):
            raise
        if len(suspects) == 1:
            return {suspects[0][0]: files.format_root_cause(error)}
        mid = len(suspects) // 2
        return _find_read_errors(spark, suspects[:mid]) | _find_read_errors(
            spark, suspects[mid:]
        )
    return {}


def _build_manifest_entries(
    pending: DataFrame, exports: Exports, errors: DataFrame
) -> DataFrame:
    """Build manifest entries from the source files, computing totals independently of the table writes."""
    is_ok = F.col("status") == OK
    agg_exprs = {
        "loaded_rows": F.count_if(is_ok),
        "rejected_lines": F.count_if(~is_ok),
        **_sales_totals(),
    }
    totals = (
        exports.typed(LABEL, "sale_date")
        .groupBy("file_id")
        .agg(*alias_columns(agg_exprs))
    )
    headers = exports.headers.select(
        "file_id", missing_required_columns().alias("missing_columns")
    )
    entries = (
        pending.join(totals, "file_id", "left")
        .join(headers, "file_id", "left")
        .join(errors, "file_id", "left")
    )

    loaded_count = fill_null("loaded_rows", 0)
    rejected_count = fill_null("rejected_lines", 0)
    status_rules = {
        REWRITTEN: F.col("reason") == HELD_BACK_REASON,
        UNREADABLE: F.col("reason").isNotNull(),
        "empty": loaded_count + rejected_count == 0,
        "no_label": F.array_contains("missing_columns", SOURCE_NAMES[LABEL]),
        "rejected": loaded_count == 0,
        "partial": rejected_count > 0,
    }
    counts = {
        "data_lines": loaded_count + rejected_count,
        "loaded_rows": loaded_count,
        "rejected_lines": rejected_count,
    }
    return entries.withColumns(
        {**counts, "status": first_match(status_rules, "loaded")}
    ).select(*MANIFEST_ENTRY_TYPES)


def _reconciled(
    manifest: DataFrame, sales: DataFrame, rejected: DataFrame
) -> DataFrame:
    """Add ``is_reconciled``: whether each file's totals match its rows in the sales and rejected lines tables."""
    loaded = sales.select("file_id", LABEL, "sale_date", F.lit(True).alias("is_loaded"))
    stored = loaded.unionByName(rejected.select("file_id"), allowMissingColumns=True)
    agg_exprs = {
        "loaded_rows": F.count("is_loaded"),
        "rejected_lines": F.count_if(F.isnull("is_loaded")),
    }
    totals = stored.groupBy("file_id").agg(
        F.struct(*alias_columns(agg_exprs | _sales_totals())).alias("written")
    )
    totals_match = F.coalesce(
        F.col("written") == F.struct(*TOTAL_TYPES), F.col("data_lines") == 0
    )
    is_reconciled = (totals_match & (F.col("status") != REWRITTEN)).alias(
        "is_reconciled"
    )
    return manifest.join(totals, "file_id", "left").select(
        *MANIFEST_ENTRY_TYPES, is_reconciled
    )


def _sales_totals() -> dict[str, Column]:
    units = F.sum(F.col(LABEL).cast("decimal(20, 0)")).try_cast("bigint")
    return {"total_units": units, "last_sale_date": F.max("sale_date")}


def _log_file_warnings(manifest: DataFrame) -> None:
    warning_rules = {
        "cannot be read": F.col("status") == UNREADABLE,
        "were rewritten and are held back": F.col("status") == REWRITTEN,
        "do not add up to their rows in the tables": ~F.col("is_reconciled"),
    }
    summary = manifest.groupBy(first_match(warning_rules).alias("fault")).agg(
        F.count("*"), F.min("file_name")
    )
    for message, count, example_file in summary.dropna(subset="fault").collect():
        log.warning(
            "%d files %s, such as %r; the manifest lists them",
            count,
            message,
            example_file,
        )


def _create_files_df(
    spark: SparkSession, rows: list[tuple], types: Mapping[str, str]
) -> DataFrame:
    """Create a DataFrame with one row per file via Arrow, since there may be too many rows for a literal."""
    schema = to_arrow_schema(StructType.fromDDL(to_ddl(types)))
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(types, row)) for row in rows], schema)
    )
