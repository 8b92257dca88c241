"""Tests that jobs match their reference SQL and pipeline stages drop the expected rows. All texts are synthetic."""

import subprocess
import sys
from pathlib import Path

import pyarrow as pa
import pytest

import corpus_pipeline
from rxtide import cli
from rxtide.llm import jobs
from rxtide.sources.reports import read_report
from rxtide.workspace import stage
from tests.helpers import assert_same_rows, values
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    make_documents_table,
    make_random_text,
    run_statement,
    with_clashing_columns,
    write_source,
)

STATEMENTS = {
    "exact_copies": jobs.find_exact_copies,
    "near_duplicates": jobs.find_near_duplicates,
    "repetition_counts": jobs.judge_repetition,
    "url_rules": jobs.judge_urls,
    "license_names": jobs.scan_licenses,
    "infilled_texts": jobs.rearrange_for_infilling,
}


@pytest.fixture(scope="module")
def odd_source(tmp_path_factory):
    notices = "MIT License. The Apache\nlicense, the General-Public-License and the MIT license"
    docs = make_documents_table(
        [
            *EDGE_CASE_TEXTS,
            notices,
            notices.upper(),
            "a b\n" * 30,
            make_random_text(1, 80),
            make_random_text(1, 75),
        ]
    )
    urls = [
        None,
        "",
        "org/",
        "a://",
        "a://ORG/",
        "a://x.example.org/en/1#/es/",
        "a://b.com/de",
        "a://b.com/de/?c://d",
    ]
    pages = pa.table({"page_id": range(len(urls)), "url": urls})
    return write_source(tmp_path_factory.mktemp("odd"), documents=docs, pages=pages)


@pytest.mark.parametrize("source", ["small_source", "odd_source"])
@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_reference_sql(spark, request, source, name):
    source = request.getfixturevalue(source)
    expected = run_statement(source, name)
    assert expected.num_rows > 0
    assert_same_rows(
        STATEMENTS[name](spark, source).select(*expected.column_names), expected
    )


def test_each_stage_drops_expected_documents(spark, tmp_path, tokenizer_file):
    labeled_texts = [
        make_random_text(n, 60) + " blorptard" * (n % 4 == 0) for n in range(160)
    ]
    texts_by_kind = {
        "toxicity": [f"blorptard {make_random_text(500, 300)}"],
        "quality_rules": [None, "", "far too short", make_random_text(501, 12) * 9],
        "exact_dedup": [make_random_text(502, 60), make_random_text(503, 250_000)],
        "clean": [make_random_text(502, 60), make_random_text(503, 250_000)],
        "near_dedup": [make_random_text(502, 63), make_random_text(503, 225_000)],
    }
    kinds = ["clean" if n % 4 else "toxicity" for n in range(160)] + [
        kind for kind in texts_by_kind for _ in texts_by_kind[kind]
    ]
    table = make_documents_table(
        [*labeled_texts, *(text for texts in texts_by_kind.values() for text in texts)]
    )
    labels = pa.table(
        {"doc_id": range(160), "toxic": [int(n % 4 == 0) for n in range(160)]}
    )
    source = write_source(
        tmp_path, documents=pa.concat_tables([table, table[1:2]]), labels=labels
    )

    docs = spark.read.parquet(f"{source}/documents.parquet")
    remaining_ids = set(range(len(kinds)))
    for name, transform in corpus_pipeline.STAGES:
        assert docs.columns == table.column_names
        docs = stage(
            transform(
                spark, with_clashing_columns(docs, "score", "kept", "length"), source
            )
        )
        remaining_ids -= {doc_id for doc_id, kind in enumerate(kinds) if kind == name}
        assert set(values(docs, "doc_id")) == remaining_ids
    assert docs.filter("piece = 0").count() == kinds.count("clean")


def test_pipeline_handles_empty_corpus(spark, tmp_path, tokenizer_file):
    labels = pa.table({"doc_id": [0], "toxic": [0]})[:0]
    assert corpus_pipeline.run(
        spark, write_source(tmp_path, documents=make_documents_table([]), labels=labels)
    ).isEmpty()


def test_job_runs_from_cli(spark, odd_source, tmp_path):
    cli.main(
        ["judge_urls", odd_source, "--result", str(tmp_path)], cli.discover_jobs(jobs)
    )
    assert_same_rows(
        read_report(spark, tmp_path, "judge_urls"), jobs.judge_urls(spark, odd_source)
    )


def test_core_library_does_not_import_llm_subpackage():
    script = "import sys, rxtide.cli; rxtide.cli.jobs(); sys.exit('rxtide.llm' in sys.modules)"
    assert (
        subprocess.run(
            [sys.executable, "-c", script], cwd=Path(__file__).parents[2]
        ).returncode
        == 0
    )
