"""Tests for distinguishing corrupt model releases from cluster failures. All sales and corruption are synthetic."""

import shutil
import uuid
from contextlib import contextmanager
from datetime import date
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from rxtide.models.base import FeatureSet
from rxtide.models.linear import fit_linear
from rxtide.models.store import ModelStore, UnusableModelError
from rxtide.models.training import Experiment
from tests.helpers import make_sales_df

MARCH, MAY = date(2025, 3, 1), date(2025, 5, 1)


@pytest.fixture(scope="module")
def released(spark, tmp_path_factory):
    sales_df = make_sales_df(
        spark,
        *(
            {"available_stock": n, "units_sold": n % 7, "drug_id": f"D{n % 3}"}
            for n in range(9)
        ),
    )
    features = FeatureSet(
        "tiny", ["available_stock", "drug_mean"], means={"drug_mean": ["drug_id"]}
    )
    store = ModelStore(spark, tmp_path_factory.mktemp("released"))
    store.save(
        "pharmacy_tiny",
        Experiment.prepare(sales_df, features).fit(fit_linear),
        0.0,
        released_on=MARCH,
    )
    return store.root


@pytest.fixture
def store(spark, released, tmp_path):
    return ModelStore(spark, shutil.copytree(released, tmp_path / "store"))


def write_corrupt_catalog_file(store, name):
    path = Path(store.root, "catalog", name)
    path.parent.mkdir(exist_ok=True)
    path.write_text("no Parquet")


@contextmanager
def jobs_cancelled(spark):
    """Cancel Spark jobs submitted by this thread, as happens when a streaming query is stopped."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setJobGroup(job_group, "stopping")
    sc._jsc.sc().cancelJobGroupAndFutureJobs(job_group)
    try:
        yield
    finally:
        sc._jsc.clearJobGroup()


def test_job_cancellation_is_not_treated_as_model_corruption(spark, store):
    entry = store.releases()[MARCH]
    with jobs_cancelled(spark), pytest.raises(
        (Py4JJavaError, PySparkException), match="cancelled"
    ):
        store.open(entry)
    assert store.open(entry).name == "pharmacy_tiny"


def test_releases_ignores_unrelated_catalog_files(store):
    write_corrupt_catalog_file(store, "notes.txt")
    assert list(store.releases()) == [MARCH]


def test_partition_with_invalid_date_does_not_block_other_models(store):
    write_corrupt_catalog_file(store, "release=2025-13-45_a/part-0.parquet")
    assert store.load().name == "pharmacy_tiny"


def test_release_with_missing_entry_is_listed_but_fails_to_open(store):
    write_corrupt_catalog_file(store, f"release={MAY}_a/_SUCCESS")
    releases = store.releases()
    assert list(releases) == [MARCH, MAY]
    with pytest.raises(UnusableModelError):
        store.open(releases[MAY])
