"""Test live reloading of models and sales in streams, and the deduplication index. All requests are synthetic."""

import json
import random
from dataclasses import replace
from datetime import date, datetime
from functools import partial

import pytest

from rxtide.models import datasets, linear
from rxtide.models.releases import ReleaseServer
from rxtide.models.serving import LiveSales, newest_model
from rxtide.models.store import ModelStore
from rxtide.models.training import Experiment
from rxtide.operators.cleaning import UnusableSalesError
from rxtide.operators.request_features import daily_history
from rxtide.plans import streams, training
from rxtide.sources.tables import read_sales
from rxtide.streaming.index import LEVELS, IdIndex, segment_start
from rxtide.streaming.jobs import start_scoring_stream, start_serving_stream
from rxtide.streaming.tables import read_table_stream
from rxtide.workspace import create_literal_df
from tests.helpers import (
    assert_same_rows,
    make_sales_df,
    make_sales_rows,
    values,
    write_tables,
)

SERIES = ["pharmacy_name", "drug_id"]
POINT_REQUEST = {"Pharmacy_Name": "Hillside", "Drug_ID": "DRUG A", "Date": "2024-09-30"}
RULE_PREDICTION = (None, None, 170, "demand_rule")


def sold(*days):
    """Return one sale for each given day in August, with units sold equal to the day of the month."""
    return [
        {"row_id": day, "sale_date": date(2024, 8, day), "units_sold": day}
        for day in days
    ]


def make_request_payload(payload_id, day, *records):
    body = json.dumps(list(records) or POINT_REQUEST)
    return {
        "payload_id": payload_id,
        "received_at": datetime(2024, 8, day, 23, 59),
        "body": body,
    }


def write_payloads_atomically(source_dir, *payloads):
    """Write payloads to a temporary file and rename it so a running stream never reads a partial file."""
    write_tables(source_dir / "draft", request_payloads=payloads)
    (temp_file,), table_dir = (source_dir / "draft").rglob(
        "part-*"
    ), source_dir / "request_payloads.parquet"
    table_dir.mkdir(exist_ok=True)
    temp_file.rename(table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet")


@pytest.fixture(scope="module")
def last_sale_plus(spark):
    """Return a factory for models that predict the series' previous units sold plus a constant offset."""
    train_df = datasets.build_focused_dataset(make_sales_df(spark, *sold(1, 2)))
    base_model = Experiment.prepare(train_df, datasets.FOCUSED, scaled=False).fit(
        linear.fit_linear
    )
    return lambda offset: replace(
        base_model, regressor=linear.LinearModel(offset, {"scaled_prev_day_sales": 1.0})
    )


def test_serving_stream_reloads_releases_and_sales_without_changing_past_responses(
    spark, tmp_path, last_sale_plus
):
    source = write_tables(tmp_path, pharmacy_sales=make_sales_rows(*sold(1, 4, 5)))
    output_dir = tmp_path / "out"
    store = ModelStore(spark, output_dir / "models")
    store.save("first", last_sale_plus(100.0), 0.0, released_on=date(2024, 8, 5))
    backdated_request = POINT_REQUEST | {"Date": "2024-08-02"}
    write_payloads_atomically(
        tmp_path,
        make_request_payload(1, 4),
        make_request_payload(2, 5, POINT_REQUEST, backdated_request, {}),
        make_request_payload(3, 5) | {"body": "{"},
    )
    server = ReleaseServer(
        ModelStore(spark, store.root),
        LiveSales(spark, source),
        str(output_dir / "failed_releases"),
    )
    payloads_df = read_table_stream(spark, source, "request_payloads")
    query = start_serving_stream(
        payloads_df,
        str(output_dir / "answers"),
        str(output_dir / "rejected_records"),
        server,
        "1 second",
    )
    try:
        query.processAllAvailable()
        for name, offset, day in (("damaged", 200.0, 10), ("third", 300.0, 20)):
            store.save(
                name, last_sale_plus(offset), 0.0, released_on=date(2024, 8, day)
            )
        (catalog_file,) = output_dir.glob("models/catalog/*2024-08-10*/*.parquet")
        catalog_file.write_text("corrupted on purpose")
        write_tables(tmp_path, pharmacy_sales=make_sales_rows(*sold(7, 19, 25)))
        write_payloads_atomically(
            tmp_path,
            make_request_payload(2, 5, POINT_REQUEST, backdated_request, {}),
            make_request_payload(4, 9),
            make_request_payload(5, 19),
            make_request_payload(6, 20),
        )
        query.processAllAvailable()
    finally:
        query.stop()

    # Simulate a crash after the last batch was written, then add a release that would change its responses.
    for commit_file in output_dir.glob("answers_progress/commits/*1*"):
        commit_file.unlink()
    store.save("mended", last_sale_plus(400.0), 0.0, released_on=date(2024, 8, 10))
    write_payloads_atomically(
        tmp_path, make_request_payload(1, 4), make_request_payload(7, 19)
    )
    responses_df = streams.serve_with_reload(spark, source, str(output_dir)).orderBy(
        "payload_id", "record_index"
    )
    assert values(
        responses_df,
        "payload_id",
        "model_date",
        "raw_score",
        "predicted_demand",
        "model_name",
    ) == [
        (1, *RULE_PREDICTION),
        (2, date(2024, 8, 5), 104, 104, "first"),
        (2, date(2024, 8, 5), 101, 101, "first"),
        (4, date(2024, 8, 5), 107, 107, "first"),
        (5, *RULE_PREDICTION),
        (6, date(2024, 8, 20), 319, 319, "third"),
        (7, date(2024, 8, 10), 407, 407, "mended"),
    ]
    rejected_df = spark.read.parquet(str(output_dir / "rejected_records"))
    assert sorted(values(rejected_df, "payload_id", "error_code")) == [
        (2, "missing_field"),
        (3, "bad_payload"),
    ]
    assert values(
        spark.read.parquet(str(output_dir / "failed_releases")), "released_on"
    ) == [date(2024, 8, 10)]


def test_scoring_stream_reloads_model_and_sales(spark, tmp_path, last_sale_plus):
    source = write_tables(tmp_path, pharmacy_sales=make_sales_rows(*sold(3)))
    store = ModelStore(spark, tmp_path / "models")
    write_payloads_atomically(tmp_path, make_request_payload(0, 1))
    load_model = partial(
        newest_model, ModelStore(spark, store.root), None, LiveSales(spark, source)
    )
    payloads_df = read_table_stream(spark, source, "request_payloads")
    query = start_scoring_stream(
        payloads_df, f"{source}/answers", load_model, "1 second"
    )
    updates = [
        lambda: store.save("new", last_sale_plus(100.0), 0.0),
        lambda: write_tables(tmp_path, pharmacy_sales=make_sales_rows(*sold(8))),
    ]
    try:
        query.processAllAvailable()
        for payload_id, apply_update in enumerate(updates, start=1):
            apply_update()
            write_payloads_atomically(tmp_path, make_request_payload(payload_id, 1))
            query.processAllAvailable()
    finally:
        query.stop()
    assert values(
        spark.read.parquet(f"{source}/answers"), "predicted_demand", by="payload_id"
    ) == [170, 103, 108]


def test_live_history_matches_training_history_for_requested_series(
    any_spark, awkward_source
):
    history_df = daily_history(
        datasets.build_focused_history(read_sales(any_spark, awkward_source))
    )
    requested_df = history_df.filter("hash(pharmacy_name, drug_id) % 2 = 0")
    assert 0 < requested_df.count() < history_df.count()
    assert_same_rows(
        LiveSales(any_spark, awkward_source).history_for(requested_df.select(*SERIES)),
        requested_df,
    )


def test_release_trains_only_on_sales_before_release_date(spark, tmp_path):
    source = write_tables(
        tmp_path,
        pharmacy_sales=make_sales_rows(
            *sold(1, 2, 3), {"row_id": 9, "sale_date": None}
        ),
    )
    store = ModelStore(spark, tmp_path / "models")
    for release_date, expected in (
        (date(2024, 8, 3), (date(2024, 8, 3), 2)),
        (None, (date(2024, 8, 4), 3)),
    ):
        release_df = training.release_model(spark, source, store.root, release_date)
        assert values(release_df, "released_on", "training_rows") == [expected]
    with pytest.raises(UnusableSalesError):
        training.release_model(spark, source, store.root, date(2024, 8, 1))
    assert list(store.releases()) == [date(2024, 8, 3), date(2024, 8, 4)]


def test_index_bounds_segment_count_and_write_amplification():
    segment_starts, max_segments, batches_written, n_batches = [], 0, 0, 300_000
    for batch_id in range(n_batches):
        start = segment_start(batch_id)
        assert start == batch_id or start in segment_starts
        segment_starts = [
            *(prev_start for prev_start in segment_starts if prev_start < start),
            start,
        ]
        max_segments = max(max_segments, len(segment_starts))
        batches_written = batches_written + batch_id + 1 - start
    assert max_segments == LEVELS
    assert batches_written < 35 * n_batches


def test_index_file_count_stays_bounded_across_batches(spark, tmp_path):
    index = IdIndex(spark, str(tmp_path), "id")
    file_counts = []
    for batch_id in range(100):
        index.add(
            spark.range(5 * batch_id, 5 * batch_id + 5, numPartitions=1), batch_id
        )
        file_counts.append(len(index.buckets_before(batch_id + 1)))
    assert max(file_counts[:20]) == max(file_counts) == 2
    assert values(index.unseen(spark.range(-1, 501), 100), "id", by="id") == [-1, 500]
    assert index.unseen(spark.range(500), 40).count() == 300


def test_late_duplicate_lookup_reads_single_bucket(spark, tmp_path):
    def make_ids_df(*ids):
        return create_literal_df(
            spark, [(record_id,) for record_id in ids], {"id": "bigint"}
        )

    index = IdIndex(spark, str(tmp_path), "id", bucket_ids=100)
    boundary_ids = (-(2**63), 2**63 - 1)
    initial_ids = random.Random(1).sample(range(0, 4000, 2), 2000)
    for batch_id, ids in enumerate(
        [(*initial_ids, *boundary_ids, None), (), (5001, 5002, 5002)]
    ):
        index.add(make_ids_df(*ids), batch_id)
    index.add(make_ids_df(7), 2)
    buckets = index.buckets_before(3)
    assert len(buckets) > 20
    assert [
        bucket.first_batch for bucket in index.touched(buckets, make_ids_df(1000))
    ] == [0]
    lookup_df = make_ids_df(None, 7, 1000, 1001, 5002, 5003, *boundary_ids)
    assert values(index.unseen(lookup_df, 3), "id", by="id") == [None, 7, 1001, 5003]
    with pytest.raises(FileNotFoundError):
        index.unseen(lookup_df, 4)
