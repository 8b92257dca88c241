"""Deduplication index of the ids a stream has processed, with a lookup cost that does not grow with its history.

The ids of consecutive batches form a *segment*. Each batch is merged into the newest segment, which is periodically
compacted into the next, so there are at most ``LEVELS`` segments. A segment is sorted and split into *buckets*, which
are files of bounded size. A small manifest per batch lists the current buckets and their id ranges. No directory
listing is needed, and a batch reads only the buckets whose range contains one of its ids, so a late redelivery reads
a bucket rather than the full history.
"""

import json
import math
import uuid
from bisect import bisect_left, bisect_right
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxtide.operators.cleaning import drop_null_rows
from rxtide.operators.joins import Lookup
from rxtide.operators.ordering import SLICE
from rxtide.operators.slices import Slices
from rxtide.sources import files
from rxtide.workspace import join_path

LEVELS = 5
LEVEL_RATIO = 16
IDS_PER_BUCKET = 1 << 20


class Bucket(NamedTuple):
    """Metadata for one file of the segment that starts at ``first_batch``."""

    file: str
    first_batch: int
    lowest: int
    highest: int
    size: int


@dataclass(frozen=True)
class IdIndex:
    """An index of the integer column ``key`` across a stream's micro-batches, which are numbered from 0.

    The index is append-only, and each batch sees only earlier batches. A batch that is replayed after a failure
    therefore gets the same lookup results. Null ids are never recorded.
    """

    spark: SparkSession
    path: str
    key: str
    bucket_ids: int = IDS_PER_BUCKET

    def unseen(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Return the rows whose id was not recorded by any batch before ``batch_id``."""
        if not (buckets := self.buckets_before(batch_id)):
            return df
        ids = Lookup.of(self._ids(df), [self.key])
        if not (candidate_buckets := self.touched(buckets, ids.table)):
            return df
        seen_ids = Lookup(
            ids.match(self._read(candidate_buckets), "left_semi"),
            ids.keys,
            ids.size_bytes * LEVELS,
        )
        return seen_ids.match(df, "left_anti")

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Record the ids of a batch, unless the batch is already indexed."""
        if files.exists(self.spark, self._note(batch_id)):
            return
        first_batch = segment_start(batch_id)
        buckets = self.buckets_before(batch_id)
        retained_buckets = [
            bucket for bucket in buckets if bucket.first_batch < first_batch
        ]
        new_buckets = self._write_segment(
            df, buckets[len(retained_buckets) :], first_batch
        )
        files.write_text_atomic(
            self.spark, self._note(batch_id), json.dumps(retained_buckets + new_buckets)
        )

    def buckets_before(self, batch_id: int) -> list[Bucket]:
        """Return the buckets containing the ids of all earlier batches, oldest segment first."""
        manifest = (
            "[]"
            if batch_id == 0
            else files.read_text_file(self.spark, self._note(batch_id - 1))
        )
        if manifest is None:
            raise FileNotFoundError(
                f"{self._note(batch_id - 1)} is missing, so redeliveries could not be recognised."
            )
        return [Bucket(*entry) for entry in json.loads(manifest)]

    def touched(self, buckets: list[Bucket], ids: DataFrame) -> list[Bucket]:
        """Return the buckets whose range contains any id. Only non-empty slices between their bounds are collected."""
        bounds = sorted(
            {
                bound
                for bucket in buckets
                for bound in (bucket.lowest, bucket.highest + 1)
                if bound < 1 << 63
            }
        )
        slices = sorted(
            idx
            for (idx,) in Slices.at(self.key, bounds)
            .assign(ids)
            .select(SLICE)
            .distinct()
            .collect()
        )

        def overlaps_ids(bucket: Bucket) -> bool:
            first_slice = bisect_right(bounds, bucket.lowest)
            last_slice = bisect_right(bounds, bucket.highest)
            return bisect_left(slices, first_slice) < bisect_right(slices, last_slice)

        return list(filter(overlaps_ids, buckets))

    def _write_segment(
        self, df: DataFrame, buckets_to_merge: list[Bucket], first_batch: int
    ) -> list[Bucket]:
        ids = (
            self._ids(df).union(self._read(buckets_to_merge))
            if buckets_to_merge
            else self._ids(df)
        )
        n_buckets = math.ceil(
            max(1, df.count() + sum(bucket.size for bucket in buckets_to_merge))
            / self.bucket_ids
        )
        segment_dir = join_path("segments", f"{first_batch}-{uuid.uuid4().hex}")
        sorted_ids = (
            ids.repartitionByRange(n_buckets, self.key)
            .distinct()
            .sortWithinPartitions(self.key)
        )
        sorted_ids.write.parquet(join_path(self.path, segment_dir))
        segment_df = self.spark.read.schema(ids.schema).parquet(
            join_path(self.path, segment_dir)
        )
        ranges = segment_df.groupBy("_metadata.file_name").agg(
            F.min(self.key), F.max(self.key), F.count("*")
        )
        return [
            Bucket(join_path(segment_dir, name), first_batch, *stats)
            for name, *stats in sorted(ranges.collect())
        ]

    def _ids(self, df: DataFrame) -> DataFrame:
        return (
            drop_null_rows(df, self.key)
            .select(F.col(self.key).cast("bigint"))
            .distinct()
        )

    def _read(self, buckets: list[Bucket]) -> DataFrame:
        paths = [join_path(self.path, bucket.file) for bucket in buckets]
        return self.spark.read.schema(f"`{self.key}` bigint").parquet(*paths)

    def _note(self, batch_id: int) -> str:
        return join_path(self.path, "notes", f"{batch_id}.json")


def segment_start(batch_id: int) -> int:
    """Return the first batch of the segment that ``batch_id`` is merged into.

    Segments end where the batch count is a multiple of a power of ``LEVEL_RATIO``.
    """
    n_batches = batch_id + 1
    remainders = (n_batches % LEVEL_RATIO**level for level in range(1, LEVELS))
    return n_batches - next(filter(None, remainders), n_batches)
