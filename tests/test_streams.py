"""Tests that streaming results match batch results regardless of input order, micro-batch boundaries or restarts."""

import random
import re

import pytest
from pyspark.errors import StreamingQueryException

from rxtide.plans import sql, streams
from rxtide.sources.tables import append_new
from rxtide.streaming import jobs
from rxtide.streaming.tables import KeyedTable, read_table_stream
from rxtide.workspace import create_literal_df
from tests.awkward_tables import make_edge_case_tables
from tests.helpers import (
    assert_same_rows,
    run_sql,
    make_sales_rows,
    values,
    write_tables,
)

INPUTS = {
    streams.score_stream: "request_payloads",
    streams.stream_daily_sales: "pharmacy_sales",
    streams.stream_restock_plan: "pharmacy_sales",
}


@pytest.mark.parametrize("job", INPUTS)
def test_stream_resumes_without_data_loss_or_duplicates(spark, tmp_path, job):
    table_name = INPUTS[job]
    rows = make_edge_case_tables()[table_name]
    random.Random(4).shuffle(rows)
    output_dir = tmp_path / "out"
    for parts in ([0, 1], [2]):
        for part in parts:
            source = write_tables(tmp_path, **{table_name: rows[part::3]})
        result = job(spark, source, str(output_dir), files_per_batch=1).toArrow()
        assert_same_rows(result, run_sql(source, sql.render_statement(job.__name__)))
        # Simulate a crash after the last batch was written but before it was committed to the checkpoint.
        last_batch_id = max(
            int(path.name) for path in output_dir.glob("*_progress/commits/[0-9]*")
        )
        for commit_file in output_dir.glob(f"*_progress/commits/*{last_batch_id}*"):
            commit_file.unlink()


def test_rule_based_scoring_uses_no_python_udfs(spark, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr(
        jobs, "append_new", lambda df, *args: df.explain() or append_new(df, *args)
    )
    for _ in range(2):
        source = write_tables(
            tmp_path, request_payloads=make_edge_case_tables()["request_payloads"]
        )
    query = jobs.start_scoring_stream(
        read_table_stream(spark, source, "request_payloads", 1),
        str(tmp_path / "answers"),
    )
    query.awaitTermination()
    query.explain()
    plans = capsys.readouterr().out
    assert "LeftAnti" in plans
    assert not re.search("Python|Arrow|Pandas", plans)


def test_restock_stream_rejects_sales_without_row_ids(spark, tmp_path):
    source = write_tables(
        tmp_path, without=["row_id"], pharmacy_sales=make_sales_rows({})
    )
    with pytest.raises(StreamingQueryException, match="needs a row_id"):
        streams.stream_restock_plan(spark, source)


def test_keyed_table_returns_latest_upserts_across_snapshots(spark, tmp_path):
    types = {"key": "string", "units": "int"}
    table = KeyedTable(
        spark,
        str(tmp_path),
        ["key"],
        create_literal_df(spark, [], types).schema,
        snapshot_every=2,
    )
    assert table.read().isEmpty()
    for version, updates in [
        (0, [("a", 1), ("b", 2)]),
        (1, [("a", 3)]),
        (1, [("a", 3)]),
        (2, [("c", 4), ("a", None)]),
    ]:
        table.upsert(create_literal_df(spark, updates, types), version)
    assert values(table.read(), "key", "units", by="key") == [
        ("a", None),
        ("b", 2),
        ("c", 4),
    ]
