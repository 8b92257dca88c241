"""Format conversations for training with loss mask spans, and audit the formatted output."""

import hashlib
import re
from collections.abc import Iterator
from itertools import groupby, islice
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rxtide.functions.core import clamp, alias_columns, record
from rxtide.llm.blocks import BLOCK_ROWS, sanitize_text, with_kernel_columns
from rxtide.llm.template import Template, unescape
from rxtide.operators.joins import Lookup
from rxtide.operators.ordering import with_row_number, running_totals
from rxtide.workspace import stage

CHATML_TEMPLATE = """\
{% for message in messages -%}
{{ turn_start }}{{ quote(message.role) }}
{% if message.role == learned_role -%}
    {% generation %}{{ escape(message.content) }}{{ turn_end if learn_to_stop else "" }}{% endgeneration %}
    {{- "" if learn_to_stop else turn_end }}
{%- else -%}
    {{ escape(message.content) }}{{ turn_end }}
{%- endif %}
{% endfor %}"""
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
CHATML_TURN_PATTERN = re.compile(
    f"{re.escape(TURN_START)}([^\n]*)\n(.*?){re.escape(TURN_END)}\n", re.DOTALL
)

TURNS_PER_PART = 256
PART_BYTES = 4 << 20
TURN_ORDER = ("unnumbered", "turn", "role", "tie_break")
AUDIT_SCHEMA = "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"


def build_chatml_template(
    learned_role: str = "assistant", learn_to_stop: bool = False
) -> Template:
    """Build a ChatML template that escapes message content.

    The loss mask covers the content of ``learned_role`` and, if ``learn_to_stop`` is set, its end-of-turn token.
    """
    options = {"learned_role": learned_role, "learn_to_stop": learn_to_stop}
    return Template(
        CHATML_TEMPLATE, turn_start=TURN_START, turn_end=TURN_END, **options
    )


def format_conversations(
    turns_df: DataFrame,
    template: Template,
    turns_per_part: int = TURNS_PER_PART,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Render (conv_id, turn, role, text) rows as ``conv_id``, ``part``, ``n_parts``, ``text`` and ``loss_spans``.

    Each conversation produces one row unless it exceeds ``turns_per_part`` turns or ``part_bytes`` of text. Oversized
    conversations are ordered with a distributed sort and rendered as zero-indexed parts that concatenate to the full
    text. Turns are never split, so a part's last turn may take it over the byte limit. Spans are code point offsets
    into their row's text.

    Null roles and texts are treated as empty, and long texts are not truncated. Null turn numbers sort last, and ties
    are broken by role, then text. Duplicate rows are kept as separate turns, and rows with a null ID form a single
    conversation. Other columns are ignored. Empty input produces empty output.
    """
    text = sanitize_text("text")
    keyed_df = turns_df.select(
        # Wrap the ID in a struct to make the join key null-safe.
        F.struct(F.col("conv_id").cast("bigint").alias("conv_id")).alias("key"),
        F.col("turn").isNull().alias("unnumbered"),
        "turn",
        sanitize_text("role").alias("role"),
        # Sampled sort keys are collected in one place, so use a prefix and hash of the text to keep them small.
        F.concat(F.substring(text, 1, 32), F.lit("\0"), F.md5(text)).alias("tie_break"),
        text.alias("text"),
    )
    sizes_df = keyed_df.groupBy("key").agg(
        F.count("*").alias("n_turns"), F.sum(F.octet_length("text")).alias("n_bytes")
    )
    exceeds_limits = (F.col("n_turns") > turns_per_part) | (
        F.col("n_bytes") > part_bytes
    )
    oversized_lookup = Lookup.of(
        sizes_df.where(exceeds_limits).drop("n_bytes"), ["key"]
    )
    if oversized_lookup.size_bytes:
        joined_df = oversized_lookup.attach(keyed_df)
        is_oversized = F.col("n_turns").isNotNull()
        parts_df = _whole(joined_df.where(~is_oversized)).unionByName(
            _split_into_parts(joined_df.where(is_oversized), turns_per_part, part_bytes)
        )
    else:
        parts_df = _whole(keyed_df)

    def render_block(block: pa.StructArray) -> dict:
        rows = zip(*(field.to_pylist() for field in block.flatten()))
        texts, spans = zip(
            *(
                template.render(list(zip(roles, texts)), *position_args)
                for texts, roles, *position_args in rows
            )
        )
        return {"text": texts, "loss_spans": spans}

    output_schema = "text string, loss_spans array<struct<start: bigint, end: bigint>>"
    rendered_df = with_kernel_columns(
        parts_df,
        F.struct("turns.text", "turns.role", "first_index", "n_turns"),
        render_block,
        output_schema,
    )
    return rendered_df.select("key.conv_id", "part", "n_parts", "text", "loss_spans")


def audit_chatml(formatted_df: DataFrame) -> DataFrame:
    """Parse ChatML into counts and checksums for detecting dropped or injected turns and incorrect loss masks.

    Returns one row per conversation: ``conv_id``; ``n_turns``; ``turns_sha256``, the hash of every turn's
    newline-terminated role and text; ``loss_chars`` and ``loss_sha256`` of the unescaped text in the loss spans; and
    ``formatted_chars``. Hashing is sequential, so all parts of a conversation are streamed through a single task.
    """
    multipart_df = (
        formatted_df.where(F.col("n_parts") > 1)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    schema = StructType.fromDDL(AUDIT_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def audit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (row.as_py() for batch in batches for row in batch.to_struct_array())
        audit_rows = (
            _audit_conversation(*conversation)
            for conversation in groupby(parts, lambda part: part["conv_id"])
        )
        while block := list(islice(audit_rows, BLOCK_ROWS)):
            yield pa.record_batch(list(map(list, zip(*block))), arrow_schema)

    return (
        formatted_df.where(F.col("n_parts") == 1)
        .mapInArrow(audit_partition, schema)
        .union(multipart_df.mapInArrow(audit_partition, schema))
    )


def _collect_sorted_turns(*sort_cols: str) -> Column:
    """Return an aggregate expression that collects each turn's text and role, ordered by ``sort_cols``."""
    turns = F.sort_array(
        F.collect_list(F.struct(*dict.fromkeys([*sort_cols, "role", "text"])))
    )
    return F.transform(
        turns, lambda turn: record(text=turn["text"], role=turn["role"])
    ).alias("turns")


def _whole(turns_df: DataFrame) -> DataFrame:
    part_metadata = {
        "part": F.lit(0),
        "n_parts": F.lit(1),
        "first_index": F.lit(0),
        "n_turns": F.size("turns"),
    }
    conversations_df = turns_df.groupBy("key").agg(_collect_sorted_turns(*TURN_ORDER))
    return conversations_df.withColumns(
        {name: value.cast("bigint") for name, value in part_metadata.items()}
    )


def _split_into_parts(
    turns_df: DataFrame, turns_per_part: int, part_bytes: int
) -> DataFrame:
    """Split conversations into parts by cumulative turn weight.

    A turn's weight is its share of the turn limit or the byte limit, whichever is larger, capped at one full part.
    """
    staged_df = stage(turns_df.withColumn("serial", F.monotonically_increasing_id()))
    numbered_df = with_row_number(staged_df, ["key", *TURN_ORDER, "serial"], "position")
    part_capacity = turns_per_part * part_bytes
    text_bytes = F.octet_length("text").cast("bigint")
    weights_df = numbered_df.select(
        "key",
        "position",
        clamp(text_bytes * turns_per_part, part_bytes, part_capacity).alias("load"),
    )
    assignments_df = running_totals(weights_df, ["key"], "position", "load").withColumn(
        "part", F.expr(f"weight_before div {part_capacity}")
    )
    bounds_aggs = {"start": F.min("position"), "n_parts": F.max("part") + 1}
    bounds_lookup = Lookup.of(
        assignments_df.groupBy("key").agg(*alias_columns(bounds_aggs)), ["key"]
    )
    joined_df = bounds_lookup.attach(
        Lookup.of(assignments_df.select("position", "part"), ["position"]).match(
            numbered_df
        )
    )
    first_index = F.min(F.col("position") - F.col("start")).alias("first_index")
    return joined_df.groupBy("key", "n_turns", "part", "n_parts").agg(
        _collect_sorted_turns("position"), first_index
    )


def _audit_conversation(conv_id: int | None, parts: Iterator[dict]) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        formatted_chars += len(part["text"])
        for role, content in CHATML_TURN_PATTERN.findall(part["text"]):
            n_turns += 1
            turns_hash.update(f"{unquote(role)}\n{unescape(content)}\n".encode())
        for span in part["loss_spans"]:
            loss_text = unescape(part["text"][span["start"] : span["end"]])
            loss_chars += len(loss_text)
            loss_hash.update(loss_text.encode())
    return (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
