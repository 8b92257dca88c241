"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxtide.llm import sql

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
SYLLABLES = {
    "en": "th er on an in st wh ing ly ed".split(),
    "de": "sch ung ei ch tz pf keit ü ge ver".split(),
    "fr": "eau é oi que è ment aux ç ier ou".split(),
    "es": "ción ñ ado ue rr os í ja ll ez".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "one",
    "\0 nul\0byte \x1c\x85\xa0\u2028\u3000 spaces that are not ASCII",
    "Ünïcödé İSTANBUL 漢字かな 👩‍🔬🏳️‍🌈 e\u0301",
    "<|endoftext|> isn't special, we'll see  \n\n  1234567.89!!",
    "x" * 30_000,
]


def make_random_text(seed: int, n_words: int, lang: str = "en") -> str:
    rng = random.Random(f"{lang}{seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(n_words)
    )


def make_long_text() -> str:
    """Return a text that exceeds the block size limit."""
    return make_random_text(0, 250_000)


def words_of(text: str | None) -> list[str]:
    return WORD_PATTERN.findall(text or "")


def make_documents_table(
    texts: Sequence[str | None],
    ids: Iterable[int | None] | None = None,
    **extra_columns: list,
) -> pa.Table:
    columns = {
        "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        "lang": pa.array(extra_columns.pop("lang", [None] * len(texts)), pa.string()),
        "source": pa.nulls(len(texts), pa.string()),
        "n_chars": pa.array(
            [None if text is None else len(text) for text in texts], pa.int64()
        ),
    }
    return pa.table(columns | extra_columns)


def documents(
    spark: SparkSession,
    texts: Sequence,
    ids: Iterable | None = None,
    **extra_columns: list,
) -> DataFrame:
    return spark.createDataFrame(
        make_documents_table(texts, ids, **extra_columns)
    ).coalesce(3)


def with_clashing_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add the named columns, plus others likely to collide with the operators' internal column names."""
    colliding_names = [
        *names,
        "result",
        "row",
        "key",
        "size",
        "salt",
        "serial",
        "part",
        "digit",
        "node",
        "count",
        "a.b c",
    ]
    return df.withColumns(dict.fromkeys(colliding_names, F.lit("extra")))


def write_source(folder: Path, **tables: pa.Table) -> str:
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def run_statement(source: str, name: str) -> pa.Table:
    with duckdb.connect(config={"threads": 2}) as connection:
        for path in Path(source).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return pa.table(connection.sql(sql.load_sql(name)))
