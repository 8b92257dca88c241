"""Jobs that load, audit and clean the sales history."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxtide.domain import SEASONS
from rxtide.functions.stats import SEED
from rxtide.operators import cleaning
from rxtide.schema import LABEL, ROW_ID, TABLE_TYPES, to_ddl
from rxtide.session import run_concurrently
from rxtide.sources import exports, inbox
from rxtide.sources.reports import Report, write_report
from rxtide.sources.tables import read_if_exists, read_sales, read_table, table_path
from rxtide.workspace import materialize, output_folder

log = logging.getLogger(__name__)


def ingest_sales_files(
    spark: SparkSession,
    source: str,
    out_dir: str | None = None,
    on_rewrite: str = inbox.HOLD,
) -> DataFrame:
    """Ingest the outlets' CSV files into a typed sales table and return every loaded line with its status.

    ``source`` either contains the ``export_lines`` table or is an inbox of raw files, which is loaded with
    ``reconcile_sales_inbox``. Valid lines are written to the sales table in ``out_dir``, ordered by file and line, and
    downstream jobs can use that directory as their source. Invalid lines are written to ``rejected_lines`` with their
    raw text and rejection reason. Reruns append only new lines. The ``missing_columns`` report lists the required
    columns missing from each file.
    """
    output_dir = output_folder(spark, out_dir)
    path = table_path(source, "export_lines")
    lines = (
        read_if_exists(spark, path, to_ddl(TABLE_TYPES["export_lines"]))
        if path.endswith(".parquet")
        else None
    )
    if lines is None:
        reconcile_sales_inbox(spark, source, output_dir, on_rewrite=on_rewrite)
    else:
        files = exports.Exports.of(lines)
        header_audit = files.headers.withColumn(
            "missing_columns", exports.missing_required_columns()
        )
        run_concurrently(
            spark,
            [
                lambda: files.append_to(output_dir),
                lambda: _report_missing_columns(header_audit, output_dir),
            ],
        )
    return exports.read_loaded_lines(spark, output_dir)


def reconcile_sales_inbox(
    spark: SparkSession,
    source: str,
    out_dir: str | None = None,
    strict: bool = False,
    on_rewrite: str = inbox.HOLD,
) -> DataFrame:
    """Ingest new files from the ``source`` inbox, regardless of file name, and track every file in a manifest.

    Writes the same tables to ``out_dir`` as ``ingest_sales_files``, plus a ``manifest`` that persists between runs. The
    manifest records each file's first run, status, line counts, units and last date, or the ``reason`` it is
    unreadable. ``is_reconciled`` indicates whether the tables match those figures. Unreadable and unreconciled files
    are logged. With ``strict``, they also fail the job after everything else has been loaded and written.

    ``on_rewrite`` controls how to handle a file whose previously loaded lines have changed: ``hold`` marks it as
    ``rewritten`` and skips it, ``replace`` overwrites its existing rows, and ``add`` appends its rows while keeping
    the existing ones.
    """
    output_dir = output_folder(spark, out_dir)
    manifest = inbox.load_inbox(spark, source, output_dir, on_rewrite)
    _report_missing_columns(manifest, output_dir)
    if strict and (
        failed_count := manifest.filter(
            (F.col("status") == inbox.UNREADABLE) | ~F.col("is_reconciled")
        ).count()
    ):
        raise ValueError(
            f"{failed_count} files are unreadable or do not add up; the manifest in {output_dir} lists them."
        )
    return manifest


def audit_export_columns(spark: SparkSession, source: str) -> DataFrame:
    """Report each CSV file's missing required columns and the columns that exceed the null threshold."""
    return exports.audit_columns(read_table(spark, source, "export_lines"))


def clean_sales(
    spark: SparkSession, source: str, out_dir: str | None = None
) -> DataFrame:
    """Prepare sales for modelling by dropping unlabelled rows and imputing nulls with defaults and medians.

    Logs missing required columns and the number of dropped rows. Writes each invalid season and its row count to
    ``invalid_seasons``.
    """
    sales = cleaning.check_columns(read_sales(spark, source))

    def log_dropped_rows() -> None:
        log.info(
            "Dropped %d rows without %s",
            sales.filter(F.col(LABEL).isNull()).count(),
            LABEL,
        )

    def report_invalid_seasons() -> None:
        invalid_seasons = cleaning.invalid_values(
            cleaning.select_or_null(sales, "season"), {"season": SEASONS}
        )
        with Report(spark, out_dir) as report:
            invalid_seasons = report.write_result("invalid_seasons", invalid_seasons)
        if most_frequent := invalid_seasons.orderBy(
            F.desc("row_count"), "invalid_value"
        ).first():
            log.warning(
                "%d rows state the invalid season %r",
                most_frequent.row_count,
                most_frequent.invalid_value,
            )
            log.warning(
                "The report invalid_seasons lists all %d invalid seasons",
                invalid_seasons.count(),
            )

    return run_concurrently(
        spark, [lambda: cleaning.clean(sales), log_dropped_rows, report_invalid_seasons]
    )[0]


def profile_columns(spark: SparkSession, source: str) -> DataFrame:
    """Count missing values in each sales column. Raises if the table is empty or has no label column."""
    profile = materialize(
        cleaning.profile_columns(cleaning.check_columns(read_sales(spark, source)))
    )
    cleaning.require_rows(profile.first().row_count)
    return profile


def drop_missing(spark: SparkSession, source: str) -> DataFrame:
    """Flag which of the analyses' missing-value policies retain each sales row. All-null rows are excluded."""
    return cleaning.missing_value_policies(read_sales(spark, source))


def drop_sparse_columns(
    spark: SparkSession, source: str, max_null_share: float = cleaning.MAX_NULL_FRACTION
) -> DataFrame:
    """Drop unnamed and mostly null columns from the sales history."""
    return cleaning.drop_sparse_columns(read_sales(spark, source), max_null_share)


def invalid_values(spark: SparkSession, source: str) -> DataFrame:
    """List the season, province, drug class, density and income values that are outside their allowed sets."""
    return cleaning.invalid_values(read_sales(spark, source))


def season_mismatches(spark: SparkSession, source: str) -> DataFrame:
    """Return sales whose stated season does not match the sale date, along with the expected season."""
    mismatches = cleaning.season_mismatches(read_sales(spark, source))
    stated_season = F.col("season").alias("stated_season")
    return mismatches.select(
        ROW_ID, "pharmacy_name", "sale_date", stated_season, "expected_season"
    )


def sample_rows(
    spark: SparkSession, source: str, size: int = 5000, seed: int = SEED
) -> DataFrame:
    """Return a small, reproducible sample of labelled sales for plotting demand factor interactions."""
    columns = (
        ROW_ID,
        "pharmacy_name",
        "sale_date",
        "season",
        "availability_score",
        "disease_outbreak",
        LABEL,
    )
    return cleaning.sample_rows(
        cleaning.drop_null_rows(read_sales(spark, source), LABEL).select(*columns),
        size,
        seed,
    )


def _report_missing_columns(files: DataFrame, output_dir: str) -> None:
    missing_columns = files.select(
        "file_id", F.explode("missing_columns").alias("column_name")
    )
    write_report(files.sparkSession, output_dir, {"missing_columns": missing_columns})
    for name, count in missing_columns.groupBy("column_name").count().collect():
        log.warning(
            "%d files lack the required column %s; the report missing_columns lists them",
            count,
            name,
        )
