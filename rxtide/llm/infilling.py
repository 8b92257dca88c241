"""Fill-in-the-middle (FIM): move a random span of each text to the end so that a model learns infilling.

Texts are split only at the boundaries of *units*, such as lines. The ``regex`` library captures every repetition of a
group, so one full match of ``(unit)*`` yields all end offsets, which give the unit count and the two split points. Only
those three numbers are returned from the Python worker. The formats follow Bavarian et al. (2022).
"""

from dataclasses import dataclass
from itertools import product
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxtide.functions.core import any_of, first_match, fill_null, record
from rxtide.llm.blocks import sanitize_text, with_kernel_columns
from rxtide.llm.text import as_strings

LINE_PATTERN = r"[^\n]*\n|[^\n]+"
WORD_PATTERN = r"\S+\s*|\s+"
GRAPHEME_PATTERN = r"\X"

PLAIN_FORMAT = "plain"
# Segment order for each FIM format.
FIM_FORMATS = {
    "psm": ("prefix", "suffix", "middle"),
    "spm": ("suffix", "prefix", "middle"),
}


class SentinelTokens(NamedTuple):
    """The tokens that precede each segment of a FIM-formatted text."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"


@dataclass(frozen=True)
class InfillingSettings:
    """Settings for applying FIM to ``percent`` of texts at ``unit`` boundaries, using SPM for ``spm_percent`` of those.

    Change ``seed`` to get different split points, for example for each epoch.
    """

    unit: str = LINE_PATTERN
    percent: int = 100
    spm_percent: int = 50
    seed: int = 7
    markers: SentinelTokens = SentinelTokens()

    def __post_init__(self) -> None:
        if regex.fullmatch(self.unit, ""):
            raise ValueError(f"The unit {self.unit!r} must not match an empty text.")
        pairs = list(product(self.markers, repeat=2))
        has_overlap = any(
            left.endswith(right[:size])
            for left, right in pairs
            for size in range(1, len(right))
        )
        if has_overlap or sum(left in right for left, right in pairs) > len(
            self.markers
        ):
            raise ValueError(
                f"The markers {tuple(self.markers)} overlap, so a text could not be restored."
            )

    def draws(self, key: Column) -> list[Column]:
        """Derive four pseudorandom unsigned 32-bit integers from the SHA-256 of ``<seed>:<key>``.

        They determine the two split points, whether to apply FIM, and the format.
        """
        digest = F.sha2(
            F.concat(F.lit(f"{self.seed}:"), fill_null(key.cast("string"), "")), 256
        )
        return [
            F.conv(F.substring(digest, 8 * index + 1, 8), 16, 10).cast("bigint")
            for index in range(4)
        ]

    def find_cuts(self, block: pa.StructArray) -> dict[str, tuple]:
        """Compute each text's unit count and its prefix and middle lengths in code points, given two random draws."""
        units_pattern = regex.compile(f"({self.unit})*+")

        def compute_split(text: str, *draws: int) -> tuple:
            if (match := units_pattern.fullmatch(text)) is None:
                return None, None, None
            boundaries = [0, *match.ends(1)]
            middle_start, middle_end = sorted(
                boundaries[draw % len(boundaries)] for draw in draws
            )
            return len(boundaries) - 1, middle_start, middle_end - middle_start

        result_cols = zip(*map(compute_split, *map(as_strings, block.flatten())))
        return dict(zip(("n_units", "prefix_chars", "middle_chars"), result_cols))


def with_infilling(
    docs_df: DataFrame,
    settings: InfillingSettings = InfillingSettings(),
    text_col: str = "text",
) -> DataFrame:
    """Apply FIM, adding ``n_units``, ``form``, the transformed ``output``, ``prefix_chars`` and ``middle_chars``.

    Split points and format depend only on the seed, ``doc_id`` and full text, so duplicate rows and reruns give the
    same result. A null ID is treated as an empty string. A text stays ``plain``, with null lengths, if it is null or
    empty, contains a sentinel token, or is not sampled. A text that cannot be split into units also stays ``plain``
    and has null ``n_units``. If the split points coincide, the middle is empty. Existing columns with the output names
    are replaced. Empty input produces empty output.
    """
    text = sanitize_text(text_col)
    first_split_draw, second_split_draw, sample_draw, format_draw = settings.draws(
        F.col("doc_id")
    )
    kernel_input = record(text=text, one=first_split_draw, other=second_split_draw)
    split_df = with_kernel_columns(
        docs_df,
        kernel_input,
        settings.find_cuts,
        "n_units bigint, prefix_chars bigint, middle_chars bigint",
    )

    has_marker = any_of(text.contains(marker) for marker in settings.markers)
    is_plain = (
        (fill_null("n_units", 0) == 0)
        | (sample_draw % 100 >= settings.percent)
        | has_marker
    )
    split_df = split_df.withColumn(
        "form",
        first_match(
            {PLAIN_FORMAT: is_plain, "spm": format_draw % 100 < settings.spm_percent},
            "psm",
        ),
    )

    fim_format = F.col("form")
    prefix_chars = F.col("prefix_chars")
    middle_chars = F.col("middle_chars")
    segments = {
        "prefix": F.substr(text, F.lit(1), prefix_chars),
        "middle": F.substr(text, prefix_chars + 1, middle_chars),
        "suffix": F.substr(text, prefix_chars + middle_chars + 1),
    }
    marked_segments = {
        name: F.concat(F.lit(marker), segments[name])
        for name, marker in settings.markers._asdict().items()
    }
    outputs = [
        F.when(fim_format == name, F.concat(*map(marked_segments.get, segment_order)))
        for name, segment_order in FIM_FORMATS.items()
    ]
    length_cols = {
        "prefix_chars": F.when(fim_format != PLAIN_FORMAT, prefix_chars),
        "middle_chars": F.when(fim_format != PLAIN_FORMAT, middle_chars),
    }
    return split_df.withColumns({"output": F.coalesce(*outputs, text), **length_cols})


def restored(
    output_col: str = "output",
    format_col: str = "form",
    markers: SentinelTokens = SentinelTokens(),
) -> Column:
    """Reconstruct the original text using only the FIM output and its format."""

    def reassemble_text(*segment_order: str) -> Column:
        first_marker, second_marker, third_marker = (
            getattr(markers, name) for name in segment_order
        )
        segments = {
            segment_order[0]: F.substr(
                F.substring_index(output_col, second_marker, 1),
                F.lit(len(first_marker) + 1),
            ),
            segment_order[1]: F.substring_index(
                F.substring_index(output_col, third_marker, 1), second_marker, -1
            ),
            segment_order[2]: F.substring_index(output_col, third_marker, -1),
        }
        return F.concat(segments["prefix"], segments["middle"], segments["suffix"])

    return F.coalesce(
        *[
            F.when(F.col(format_col) == name, reassemble_text(*segment_order))
            for name, segment_order in FIM_FORMATS.items()
        ],
        output_col,
    )
