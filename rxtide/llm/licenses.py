"""Fuzzy matching of short license notices in text.

A notice that allows k edits is split into k + 1 seeds, so any match must contain at least one seed exactly. An
Aho-Corasick automaton finds the seeds, and expensive ``regex`` fuzzy matching runs only on a small window around each.
"""

import re
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxtide.functions.core import fill_null
from rxtide.llm.blocks import sanitize_text, with_kernel_columns
from rxtide.llm.text import SPACE, as_strings

# Words are runs of ASCII letters, digits and non-ASCII characters.
WORD_PATTERN = re.compile("[0-9A-Za-z\x80-\U0010ffff]+")
WORD_TRANSLATION_TABLE = bytes(
    byte if WORD_PATTERN.match(chr(byte)) else SPACE for byte in range(256)
).lower()
MATCH_SCHEMA = "struct<label: string, notice: string, edits: int, first_word: bigint, start: bigint, end: bigint>"


class Notice(NamedTuple):
    """A lowercase, single-spaced phrase that identifies license ``label`` within an edit distance of ``max_edits``.

    The word ``intact`` must match exactly, because a single edit can turn one short license name into another.
    """

    label: str
    text: str
    max_edits: int = 0
    intact: str | None = None

    @classmethod
    def as_written(
        cls,
        label: str | None,
        text: str | None,
        max_edits: int | None,
        intact: str | None,
    ) -> "Notice":
        """Build a notice from raw text, normalizing case and punctuation. Matching is exact without ``max_edits``."""
        normalized_text, required_word = (
            _normalize_words((value or "").encode()) for value in (text, intact)
        )
        if not label or not normalized_text or (max_edits or 0) < 0:
            raise ValueError(
                f"A notice needs a label, some words and no negative edits: {(label, text, max_edits)}"
            )
        if required_word and required_word not in normalized_text.split(" "):
            raise ValueError(f"{intact!r} is no word of the notice {text!r}.")
        return cls(label, normalized_text, max_edits or 0, required_word or None)


# License names, matched exactly.
LICENSE_NAME_NOTICES = (
    Notice("mit", "mit license"),
    Notice("apache", "apache license"),
    Notice("gpl", "general public license"),
)
# Common notice phrases. Each allows fewer edits than its edit distance to any other license's notice.
LICENSE_TEXT_NOTICES = (
    Notice("mit", "under the mit license", 1, intact="mit"),
    Notice("mit", "permission is hereby granted free of charge", 3),
    Notice("apache", "under the apache license", 2),
    Notice("apache", "apache license version 2 0", 2),
    Notice("gpl", "gnu general public license", 2),
    Notice("lgpl", "lesser general public license", 2),
    Notice("agpl", "affero general public license", 2),
    Notice("mpl", "mozilla public license", 2),
    Notice("bsd", "under the bsd license", 1, intact="bsd"),
    Notice("bsd", "redistribution and use in source and binary forms", 3),
    Notice("cc0", "cc0 1 0"),
    Notice("cc-by", "cc by 4 0"),
    Notice("cc-by", "creative commons attribution 4 0", 1),
    Notice("cc-by-nc", "cc by nc"),
    Notice("cc-by-nc", "attribution noncommercial", 2),
    Notice("cc-by-nc-nd", "cc by nc nd"),
    Notice("cc-by-nc-nd", "attribution noncommercial noderivatives", 3),
    Notice("cc-by-nc-nd", "attribution noncommercial noderivs", 2),
    Notice("cc-by-nc-sa", "cc by nc sa"),
    Notice("cc-by-nc-sa", "attribution noncommercial sharealike", 3),
    Notice("cc-by-nd", "cc by nd"),
    Notice("cc-by-nd", "attribution noderivatives", 2),
    Notice("cc-by-sa", "cc by sa"),
    Notice("cc-by-sa", "attribution sharealike", 2),
    Notice("public-domain", "released into the public domain", 2),
    Notice("reserved", "all rights reserved", 1),
)


class NoticeMatcher:
    """Matches notices on word boundaries, ignoring ASCII case and the punctuation between words."""

    def __init__(self, notices: Sequence[Notice]):
        self._notices = notices
        self._patterns = [
            regex.compile(
                f" ((?:{regex.escape(notice.text)}){{e<={notice.max_edits}}}) ",
                regex.BESTMATCH,
            )
            for notice in notices
        ]
        self._seeds = ahocorasick.Automaton()
        for notice_idx, (_, text, max_edits, _) in enumerate(notices):
            if text != _normalize_words(text.encode()) or len(text) <= max_edits:
                raise ValueError(
                    f"{text!r} must be lower-case words with single spaces, and longer than its edits."
                )
            for start, stop in pairwise(
                len(text) * i // (max_edits + 1) for i in range(max_edits + 2)
            ):
                self._seeds.add_word(
                    text[start:stop],
                    [*self._seeds.get(text[start:stop], ()), (notice_idx, stop)],
                )
        self._seeds.make_automaton()

    def scan(self, texts: pa.Array) -> dict[str, list]:
        n_words, matches = [], []
        for text in as_strings(texts.cast(pa.large_binary())):
            normalized_text = _normalize_words(text)
            n_words.append(normalized_text.count(" ") + bool(normalized_text))
            raw_matches = self._find(f" {normalized_text} ") if self._notices else []
            matches.append(
                list(self._located(raw_matches, normalized_text, text.decode()))
                if raw_matches
                else []
            )
        return {"n_words": n_words, "matches": matches}

    def _find(self, padded_text: str) -> list[tuple[int, int, int, int]]:
        """Return (start, end, notice index, edits) per match, resolving overlaps of the same notice by fewest edits."""
        candidates = {
            (notice_idx, end + 1 - stop)
            for end, seeds in self._seeds.iter(padded_text)
            for notice_idx, stop in seeds
        }
        matches = []
        for notice_idx, approx_start in sorted(candidates):
            _, text, max_edits, required_word = self._notices[notice_idx]
            match = self._patterns[notice_idx].search(
                padded_text,
                max(approx_start - max_edits - 1, 0),
                approx_start + len(text) + max_edits + 1,
            )
            if match and (
                required_word is None or required_word in match[1].split(" ")
            ):
                new_match = (
                    match.start(1) - 1,
                    match.end(1) - 1,
                    notice_idx,
                    sum(match.fuzzy_counts),
                )
                if (
                    not matches
                    or matches[-1][2] != notice_idx
                    or matches[-1][1] <= new_match[0]
                ):
                    matches.append(new_match)
                elif new_match[3] < matches[-1][3]:
                    matches[-1] = new_match
        return sorted(matches)

    def _located(
        self, matches: list[tuple[int, int, int, int]], normalized_text: str, text: str
    ) -> Iterator[tuple]:
        """Map offsets in the normalized text to word indices and character spans in the original text."""
        spans = [word.span() for word in WORD_PATTERN.finditer(text)]
        offset = first_word = 0
        for start, end, notice_idx, edits in matches:
            offset, first_word = start, first_word + normalized_text.count(
                " ", offset, start
            )
            last_word = first_word + normalized_text.count(" ", start, end)
            yield *self._notices[notice_idx][:2], edits, first_word, spans[first_word][
                0
            ], spans[last_word][1]


def scan_licenses(
    docs: DataFrame,
    notices: Sequence[Notice] = LICENSE_NAME_NOTICES + LICENSE_TEXT_NOTICES,
    text_col: str = "text",
) -> DataFrame:
    """Scan the full text for notices and add ``n_words``, ``matches``, their sorted ``labels``, and a ``score``.

    Each match has a label, notice, edit count, zero-based ``first_word`` index, and ``start`` and ``end`` offsets in
    code points. The score is the highest ``1 - edits / notice length``, or 0 if nothing matches. Null or empty text has
    no words and no matches. Rows are processed independently, so duplicates are preserved and empty input produces
    empty output. Existing columns with the same names are overwritten.
    """
    scanned_df = with_kernel_columns(
        docs,
        sanitize_text(text_col),
        NoticeMatcher(notices).scan,
        f"n_words bigint, matches array<{MATCH_SCHEMA}>",
    )
    similarities = F.transform(
        "matches", lambda match: 1 - match["edits"] / F.length(match["notice"])
    )
    labels = F.sort_array(F.array_distinct("matches.label"))
    return scanned_df.withColumns(
        {"labels": labels, "score": fill_null(F.array_max(similarities), 0.0)}
    )


def _normalize_words(text: bytes) -> str:
    return b" ".join(text.translate(WORD_TRANSLATION_TABLE).split()).decode()
