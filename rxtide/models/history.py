"""Sales history lookups for a service that repeatedly queries a few series at a time.

Scanning for the requested series works best when the sales data is about to change. Once the same data has served a
few batches, the history of all series is materialized once, partitioned by bucket, and each batch reads only the
buckets it needs.
"""

import math
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxtide.operators.cleaning import drop_null_rows
from rxtide.operators.features import with_turnover
from rxtide.operators.joins import Lookup
from rxtide.operators.request_features import daily_history
from rxtide.operators.series import with_history
from rxtide.schema import SERIES
from rxtide.workspace import stage

BUCKET = "bucket"
BUCKET_ROWS = 1 << 20
MAX_BUCKETS = 1 << 16
SCANS_BEFORE_INDEX = 4


@dataclass(frozen=True, eq=False)
class HistoryIndex:
    """A ``daily_history`` hash-partitioned by series. A series has at most one row per day, so there are no hot keys."""

    table: DataFrame
    bucket: Column

    @classmethod
    def of(
        cls, history_df: DataFrame, bucket_rows: int = BUCKET_ROWS
    ) -> "HistoryIndex":
        n_buckets = min(math.ceil(history_df.count() / bucket_rows) or 1, MAX_BUCKETS)
        bucket = F.pmod(F.xxhash64(*SERIES), n_buckets).cast("int")
        return cls(
            stage(history_df.withColumn(BUCKET, bucket).repartition(BUCKET), BUCKET),
            bucket,
        )

    def buckets_of(self, series_df: DataFrame) -> DataFrame:
        """Return all rows in the buckets that contain these series. Partition pruning skips every other file."""
        bucket_ids = [
            bucket for (bucket,) in series_df.select(self.bucket).distinct().collect()
        ]
        return self.table.filter(F.col(BUCKET).isin(bucket_ids)).drop(BUCKET)


class SalesHistory:
    """History lookups over cleaned ``sales``, valid only while that data is unchanged."""

    def __init__(
        self,
        sales: DataFrame,
        scans: int = SCANS_BEFORE_INDEX,
        bucket_rows: int = BUCKET_ROWS,
    ) -> None:
        self._sales = sales
        self._scans_left = scans
        self._bucket_rows = bucket_rows

    def asked_by(self, requests_df: DataFrame) -> DataFrame:
        """Return the ``daily_history`` of only the requested series. A scan and the index give the same result."""
        requested_series = Lookup.of(
            drop_null_rows(requests_df, *SERIES).select(*SERIES).distinct(), SERIES
        )
        if not self._scans_left:
            return requested_series.match(
                self.index.buckets_of(requested_series.table), "left_semi"
            )
        self._scans_left -= 1
        sales = requested_series.match(self._sales, "left_semi")
        # Large lookups use a shuffle join, whose partitioning the lag windows can reuse unless the rows are staged.
        return _build_history(stage(sales) if requested_series.is_small else sales)

    @cached_property
    def index(self) -> HistoryIndex:
        return HistoryIndex.of(_build_history(self._sales), self._bucket_rows)


def _build_history(sales: DataFrame) -> DataFrame:
    return daily_history(
        with_history(with_turnover(drop_null_rows(sales, *SERIES)), all_in_series=True)
    )
