"""Test sales inbox ingestion and its manifest. All input files, including corrupt ones, are synthetic."""

import gzip
from datetime import date

import pytest

from rxtide.plans import quality
from rxtide.sources import inbox
from rxtide.sources.files import get_path_summary
from rxtide.sources.reports import read_report
from rxtide.sources.tables import read_sales
from tests.helpers import values

HEADER = "Drug_ID,Pharmacy_Name,Date,units_sold,available_stock"
VALID_CSV = f"{HEADER}\nA,Hillside,2024-05-01,10,900\n".encode()
SALE_DATE = date(2024, 5, 1)
MANIFEST_COLUMNS = (
    "status",
    "data_lines",
    "loaded_rows",
    "rejected_lines",
    "total_units",
    "last_sale_date",
)


def write_inbox_files(inbox_dir, files):
    for name, content in files.items():
        (inbox_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (inbox_dir / name).write_bytes(content)
    return str(inbox_dir)


def index_by_file_name(manifest_df, *columns):
    return {
        name: tuple(rest) for name, *rest in values(manifest_df, "file_name", *columns)
    }


def test_manifest_lists_every_file_regardless_of_name_or_status(
    spark, tmp_path, caplog
):
    names = [
        "b.CSV",
        "no ending",
        "_u.csv",
        ".dot",
        "up._COPYING_",
        "a+b %20 é.txt",
        "[1]{x,y}*?.csv",
        "day=1/_c/d",
    ]
    cases = {name: (VALID_CSV, "loaded", 1, 1, 0, 10, SALE_DATE) for name in names} | {
        "packed.gz": (gzip.compress(VALID_CSV), "loaded", 1, 1, 0, 10, SALE_DATE),
        "windows.csv": (
            b"\xef\xbb\xbfunits_sold,Date\r\n4,NA\r\n\r\n,\r\n",
            "loaded",
            2,
            2,
            0,
            4,
            None,
        ),
        "blank.csv": (b"", "empty", 0, 0, 0, None, None),
        "header.csv": (b"Drug_ID\n\n", "empty", 0, 0, 0, None, None),
        "notes.md": (b"Notes\nA\nA\n", "no_label", 2, 0, 2, None, None),
        "open.csv": (b'units_sold\n"5\n', "rejected", 1, 0, 1, None, None),
        "mixed.csv": (
            VALID_CSV + b"A,Hillside,2024-06-01,7,1,too many\n",
            "partial",
            2,
            1,
            1,
            10,
            SALE_DATE,
        ),
        "sheet.xlsx": (b"PK\x03\x04\xff\xfe\n\x80", "unreadable", 0, 0, 0, None, None),
        "cut.gz": (
            gzip.compress(VALID_CSV * 5000)[:-30],
            "unreadable",
            0,
            0,
            0,
            None,
            None,
        ),
        "no.gz": (VALID_CSV, "unreadable", 0, 0, 0, None, None),
    }
    inbox_dir = write_inbox_files(
        tmp_path, {name: content for name, (content, *_) in cases.items()}
    )
    manifest_df = quality.reconcile_sales_inbox(spark, inbox_dir, f"{inbox_dir}/out")
    assert index_by_file_name(manifest_df, *MANIFEST_COLUMNS) == {
        name: entry[1:] for name, entry in cases.items()
    }
    assert all(values(manifest_df, "is_reconciled"))
    reasons = dict(values(manifest_df.dropna(subset="reason"), "file_name", "reason"))
    assert set(reasons) == {"sheet.xlsx", "cut.gz", "no.gz"}
    assert "UTF-8" in reasons["sheet.xlsx"] and "EOF" in reasons["cut.gz"]
    assert "3 files cannot be read" in caplog.text
    rejected_df = spark.read.parquet(f"{inbox_dir}/out/rejected_lines")
    assert sorted(values(rejected_df, "file_name", "line_no", "status")) == [
        ("mixed.csv", 3, "malformed"),
        ("notes.md", 2, "no_label"),
        ("notes.md", 3, "no_label"),
        ("open.csv", 2, "malformed"),
    ]

    write_inbox_files(tmp_path, {"no.gz": gzip.compress(VALID_CSV)})
    with pytest.raises(ValueError, match="2 files are unreadable"):
        quality.reconcile_sales_inbox(spark, inbox_dir, f"{inbox_dir}/out", strict=True)
    rerun_manifest = index_by_file_name(
        read_report(spark, f"{inbox_dir}/out", "manifest"), "first_run", "status"
    )
    assert (set(rerun_manifest), rerun_manifest["no.gz"]) == (set(cases), (1, "loaded"))


def test_incremental_runs_skip_unchanged_files_and_recover_from_failure(
    spark, tmp_path, monkeypatch
):
    files_read = []
    original_numbered_lines = inbox._numbered_lines
    output_dir = str(tmp_path / "out")

    def spy_numbered_lines(pending, paths):
        files_read.append(sorted(path.rpartition("/")[2] for path in paths.values()))
        return original_numbered_lines(pending, paths)

    monkeypatch.setattr(inbox, "_numbered_lines", spy_numbered_lines)
    inbox_dir = write_inbox_files(
        tmp_path / "in", {"m": VALID_CSV, "grown": VALID_CSV, "rewritten": VALID_CSV}
    )
    quality.reconcile_sales_inbox(spark, inbox_dir, output_dir)
    changed_files = {
        "a": VALID_CSV,
        "grown": VALID_CSV + b"A,Hillside,,5,1\n",
        "rewritten": VALID_CSV.replace(b"10", b"999"),
    }
    write_inbox_files(tmp_path / "in", changed_files)
    with monkeypatch.context() as failure_patch, pytest.raises(ZeroDivisionError):
        failure_patch.setattr(inbox, "_reconciled", lambda *_: 1 / 0)
        quality.reconcile_sales_inbox(spark, inbox_dir, output_dir)
    path_summaries = set()
    for _ in range(2):
        manifest_df = quality.reconcile_sales_inbox(spark, inbox_dir, output_dir)
        path_summaries.add(
            get_path_summary(spark, f"{output_dir}/pharmacy_sales.parquet")
        )
        assert index_by_file_name(
            manifest_df, "file_id", "first_run", "total_units", "is_reconciled"
        ) == {
            "grown": (1, 1, 15, True),
            "m": (2, 1, 10, True),
            "rewritten": (3, 1, 999, False),
            "a": (4, 2, 10, True),
        }
    assert len(path_summaries) == 1
    assert files_read == [
        ["grown", "m", "rewritten"],
        sorted(changed_files),
        sorted(changed_files),
    ]
    assert values(read_sales(spark, output_dir), "units_sold", by="row_id") == [
        10,
        5,
        10,
        10,
        10,
    ]


def test_reads_paths_containing_colons(spark, tmp_path):
    files = {
        "a.csv": VALID_CSV,
        "at 10:30.csv": VALID_CSV,
        "10:45.gz": gzip.compress(VALID_CSV),
        "11:00/b.csv": VALID_CSV,
    }
    manifest_df = quality.reconcile_sales_inbox(
        spark, write_inbox_files(tmp_path, files)
    )
    assert index_by_file_name(manifest_df, "status", "total_units") == dict.fromkeys(
        files, ("loaded", 10)
    )


def test_accepts_empty_inbox_and_rejects_invalid_paths(spark, tmp_path):
    assert quality.reconcile_sales_inbox(spark, str(tmp_path)).isEmpty()
    with pytest.raises(FileNotFoundError):
        quality.reconcile_sales_inbox(spark, str(tmp_path / "absent"))
    with pytest.raises(ValueError, match="folder of its own"):
        quality.reconcile_sales_inbox(spark, str(tmp_path), str(tmp_path))
