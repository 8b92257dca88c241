"""Session configuration, execution strategy thresholds, and concurrent Spark actions."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

ROCKSDB_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
DUPLICATE_JSON_KEYS_SETTING = "spark.sql.variant.allowDuplicateKeys"
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass": ROCKSDB_STATE_STORE,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    DUPLICATE_JSON_KEYS_SETTING: "true",
}
CONCURRENT_ACTIONS = 8


class StrategyThreshold(NamedTuple):
    """A size threshold above which an operator switches execution strategy. It does not affect results."""

    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.setting, str(self.default)))


MAX_BROADCAST_BYTES = StrategyThreshold(
    "spark.rxtide.maxBroadcastBytes", 32 * 1024 * 1024
)
MAX_GROUP_ROWS = StrategyThreshold("spark.rxtide.maxGroupRows", 50_000)
MAX_INDICATORS = StrategyThreshold("spark.rxtide.maxIndicators", 1024)
MAX_EQUATIONS = StrategyThreshold("spark.rxtide.maxEquations", 2048)
ABSORBED_COLUMNS_SETTING = "spark.rxtide.absorbedColumns"
MLLIB_ROWS_SETTING = "spark.rxtide.maxMllibRows"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("rxtide").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def with_setting(spark: SparkSession, name: str, value: str) -> SparkSession:
    """Return ``spark`` if it already has the config value, else a copy with it set. Never modifies ``spark``."""
    if spark.conf.get(name) == value:
        return spark
    new_session = spark.newSession()
    inherited_conf = new_session.conf.getAll
    for key, conf_value in (spark.conf.getAll | {name: value}).items():
        if inherited_conf.get(key) != conf_value:
            new_session.conf.set(key, conf_value)
    return new_session


def get_absorbed_columns(spark: SparkSession) -> list[str]:
    """Return the string columns that linear models absorb. Unlike a ``StrategyThreshold``, this changes the model."""
    return (
        spark.conf.get(ABSORBED_COLUMNS_SETTING, "pharmacy_name")
        .replace(",", " ")
        .split()
    )


def get_max_mllib_rows(spark: SparkSession) -> int:
    """Return the row limit for MLlib tree training. Unlike a ``StrategyThreshold``, this affects random sampling."""
    return int(spark.conf.get(MLLIB_ROWS_SETTING, "50000"))


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
