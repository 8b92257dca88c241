"""Test that blocks respect size limits and kernels process each complete text exactly once without a shuffle."""

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rxtide.llm import blocks, text
from tests.helpers import values
from tests.llm.helpers import documents, with_clashing_columns, words_of


def test_blocks_respect_byte_and_row_limits_without_splitting_texts():
    texts = pa.array(["a" * 600_000, "b" * 400_000, "c" * 2_000_000, *[""] * 5000])
    assert [len(block) for block in blocks.blocks(texts)] == [
        2,
        1,
        blocks.BLOCK_ROWS,
        5000 - blocks.BLOCK_ROWS,
    ]


@given(
    st.lists(
        st.text("ab \t\n\v\f\r\x1c\x85\xa0é\0", max_size=20), min_size=2, max_size=6
    )
)
def test_split_words_and_split_lines_handle_sliced_arrays(texts):
    block, texts = pa.array(texts)[1:], texts[1:]
    expected_lines = [
        [line for line in doc.split("\n") if words_of(line)] for doc in texts
    ]
    for tokens, expected in (
        (text.split_words(block), list(map(words_of, texts))),
        (text.split_lines(block), expected_lines),
    ):
        decoded = tokens.vocabulary.take(tokens.codes).to_pylist()
        assert [
            decoded[start:stop] for start, stop in zip(tokens.bounds, tokens.bounds[1:])
        ] == expected


def test_kernel_runs_once_and_overwrites_only_its_output_columns(spark, capsys):
    def repeat_text(block):
        return {"twice": [2 * doc for doc in block.to_pylist()]}

    docs_df = with_clashing_columns(documents(spark, ["ab", None, "c"]), "Twice")
    result_df = blocks.with_kernel_columns(
        docs_df, blocks.sanitize_text("text"), repeat_text, "twice string"
    ).filter("twice != 'cc'")
    assert values(result_df, "twice", "`a.b c`", by="doc_id") == [
        ("abab", "extra"),
        ("", "extra"),
    ]
    result_df.explain()
    plan = capsys.readouterr().out
    assert (plan.count("EvalPython"), plan.count("Exchange")) == (1, 0)


def test_sanitize_text_replaces_invalid_utf8(spark):
    # The input is intentionally invalid UTF-8.
    invalid_df = spark.range(1).select(F.lit(b"a\xffb").cast("string").alias("text"))
    assert invalid_df.select(blocks.sanitize_text("text")).first()[0] == "a\ufffdb"
