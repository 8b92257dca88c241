"""Test sales history lookups for a long-running service, which start with scans and then switch to an index."""

from datetime import date

from pyspark.sql import functions as F

from rxtide.models.history import SCANS_BEFORE_INDEX, SalesHistory
from rxtide.models.serving import LiveSales
from rxtide.operators.cleaning import clean
from rxtide.operators.series import series_sales
from rxtide.schema import SERIES
from rxtide.sources.tables import read_sales
from rxtide.workspace import stage
from tests.helpers import (
    assert_same_rows,
    with_read_counter,
    make_request_df,
    make_sales_df,
    make_sales_rows,
    values,
    write_tables,
)


def test_index_lookup_matches_scan_without_reading_source(any_spark, awkward_source):
    sales_df = stage(series_sales(clean(read_sales(any_spark, awkward_source))))
    largest_series_df = (
        sales_df.groupBy(*SERIES)
        .count()
        .orderBy(F.desc("count"), *SERIES)
        .limit(2)
        .select(*SERIES)
    )
    unmatched_df = make_request_df(
        any_spark, {"drug_id": None}, {"pharmacy_name": "Nowhere"}
    ).select(*SERIES)
    requests_df = stage(largest_series_df.union(largest_series_df).union(unmatched_df))
    instrumented_df, read_counter = with_read_counter(sales_df)
    history = SalesHistory(instrumented_df, scans=1, bucket_rows=10)
    scan_result = history.asked_by(requests_df).toArrow()
    index = history.index
    assert scan_result.num_rows > 0

    read_counter.value = 0
    assert_same_rows(history.asked_by(requests_df), scan_result)
    assert history.asked_by(requests_df.limit(0)).isEmpty()
    assert read_counter.value == 0
    num_files_read = (
        index.buckets_of(largest_series_df)
        .select(F.input_file_name())
        .distinct()
        .count()
    )
    assert num_files_read <= 2 < len(index.table.inputFiles())


def test_index_lookup_is_empty_without_sales(spark):
    assert (
        SalesHistory(make_sales_df(spark), scans=0)
        .asked_by(make_request_df(spark, {}))
        .isEmpty()
    )


def test_sales_added_after_indexing_are_visible_in_next_batch(spark, tmp_path):
    source = write_tables(tmp_path, pharmacy_sales=make_sales_rows({"units_sold": 4}))
    live_sales = LiveSales(spark, source)
    requests_df = make_request_df(spark, {})
    for _ in range(SCANS_BEFORE_INDEX + 1):
        assert values(live_sales.history_for(requests_df), "state.prev_day_sales") == [
            4
        ]
    write_tables(
        tmp_path,
        pharmacy_sales=make_sales_rows(
            {"row_id": 2, "sale_date": date(2024, 9, 1), "units_sold": 9}
        ),
    )
    assert values(
        live_sales.history_for(requests_df), "state.prev_day_sales", by="history_day"
    ) == [4, 9]
