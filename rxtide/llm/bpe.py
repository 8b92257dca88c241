"""Byte-level BPE: encode text to token IDs and character offsets, and decode IDs back to bytes and text."""

import base64
from functools import partial
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from rxtide.llm.blocks import (
    to_list_array,
    sizes_to_offsets,
    sanitize_text,
    with_kernel_columns,
)
from rxtide.llm.text import WHITE_SPACE, as_strings, from_bytes, to_bytes

# The cache is scanned once per block, so use a larger block size than the default.
BLOCK_BYTES = 2 << 20
CACHE_BYTES = 24 << 20
TOKEN_SCHEMA = "token_ids array<int>, token_starts array<int>, token_ends array<int>"
REPLACEMENT_CHAR_BYTES = "\N{REPLACEMENT CHARACTER}".encode()


def _build_byte_alphabet() -> list[str]:
    """Map each byte to its vocabulary character: itself if visible, otherwise the next code point from U+0100."""
    unused_code_points = count(256)
    return [
        chr(
            byte
            if chr(byte).isprintable() and chr(byte) != " "
            else next(unused_code_points)
        )
        for byte in range(256)
    ]


def _build_letter_suffix_table() -> np.ndarray:
    """Build a lookup table of whether a text ends in a one- or two-byte UTF-8 letter, indexed by its last two bytes."""
    table = np.zeros((256, 256), bool)
    for letter in filter(str.isalpha, map(chr, range(0x800))):
        *lead_bytes, last_byte = letter.encode()
        table[lead_bytes or slice(None), last_byte] = True
    return table


BYTE_ALPHABET = _build_byte_alphabet()
ENDS_IN_LETTER = _build_letter_suffix_table()
IS_WHITE_SPACE = np.isin(np.arange(256), list(WHITE_SPACE.encode()))


class BytePairCodec:
    """Byte-level BPE codec with standard pre-tokenization into contractions, letters, numbers, symbols and whitespace.

    Special-token strings are encoded as ordinary text, which prevents documents from injecting special tokens.

    A few frequent words make up most of a corpus, so texts are split into chunks at guaranteed pre-token boundaries and
    the ``tokenizers`` library encodes each distinct chunk once. The IDs match those from encoding the full text.
    """

    def __init__(self, model: models.BPE, special_tokens: dict[int, str] | None = None):
        self._model = model
        self._split = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=True)
        char_to_byte = {char: byte for byte, char in enumerate(BYTE_ALPHABET)}
        id_to_bytes = {
            token_id: text.encode() for token_id, text in (special_tokens or {}).items()
        }
        for token, token_id in Tokenizer(model).get_vocab().items():
            if token_id not in id_to_bytes:
                id_to_bytes[token_id] = bytes(char_to_byte[char] for char in token)
        # The extra entry at the end is the fallback for all out-of-vocabulary IDs.
        self._bytes = pa.array(
            [
                id_to_bytes.get(token_id, REPLACEMENT_CHAR_BYTES)
                for token_id in range(max(id_to_bytes) + 2)
            ],
            pa.binary(),
        )
        self._cached_chunks = pa.array([], pa.large_string())
        self._cached_ids = pa.array([], pa.list_(pa.int32()))

    @classmethod
    def from_ranks(cls, path: str | Path) -> "BytePairCodec":
        """Load a ``.tiktoken`` file. Any two tokens that concatenate to a third form a merge with that token's rank."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        ranks = {
            "".join(BYTE_ALPHABET[byte] for byte in base64.b64decode(token)): int(rank)
            for token, rank in lines
        }
        merges = [
            (token[:split_index], token[split_index:])
            for token in sorted(ranks, key=ranks.get)
            for split_index in range(1, len(token))
            if token[:split_index] in ranks and token[split_index:] in ranks
        ]
        return cls(models.BPE(ranks, merges, ignore_merges=True))

    @classmethod
    def from_json(cls, path: str | Path) -> "BytePairCodec":
        """Load a ``tokenizers`` JSON file. It must define a byte-level BPE with no normalizer or prefix space."""
        tokenizer = Tokenizer.from_file(str(path))
        pre_tokenizer = tokenizer.pre_tokenizer
        is_byte_level = (
            isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
        )
        if (
            not is_byte_level
            or tokenizer.normalizer is not None
            or not isinstance(tokenizer.model, models.BPE)
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE.")
        added_tokens = tokenizer.get_added_tokens_decoder()
        return cls(
            tokenizer.model,
            {token_id: token.content for token_id, token in added_tokens.items()},
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode a block of texts, returning the flattened token IDs and each text's offsets into them."""
        data, text_offsets = to_bytes(texts)
        chunk_offsets = _find_chunk_offsets(data, text_offsets)
        chunks = from_bytes(data, chunk_offsets, pa.large_string()).dictionary_encode()
        ids = self._look_up(chunks.dictionary).take(chunks.indices)
        return (
            ids.flatten().to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(chunk_offsets, text_offsets)],
        )

    def offsets(
        self, texts: pa.Array, ids: np.ndarray, row_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's start and end code point offsets in its text. Tokens sharing a character all span it."""
        data, _ = to_bytes(texts)
        cumulative_chars = np.cumsum(data & 0xC0 != 0x80, dtype=np.int32)
        byte_offsets = sizes_to_offsets(pc.binary_length(self._bytes).to_numpy()[ids])
        text_starts = np.repeat(
            sizes_to_offsets(pc.utf8_length(texts).to_numpy())[:-1].astype(np.int32),
            np.diff(row_offsets),
        )
        return (
            cumulative_chars[byte_offsets[:-1]] - 1 - text_starts,
            cumulative_chars[byte_offsets[1:] - 1] - text_starts,
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token IDs to bytes."""
        unknown_id = len(self._bytes) - 1
        flat_ids = ids.flatten().fill_null(unknown_id).to_numpy()
        data, byte_offsets = to_bytes(
            self._bytes.take(
                np.where((flat_ids < 0) | (flat_ids > unknown_id), unknown_id, flat_ids)
            )
        )
        return from_bytes(
            data,
            byte_offsets[sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())],
            pa.large_binary(),
        )

    def _look_up(self, chunks: pa.Array) -> pa.ListArray:
        """Return token IDs for distinct chunks. The cache stops growing when full, as frequent chunks appear early."""
        chunk_indices = pc.index_in(self._cached_chunks, chunks)
        cache_indices = np.full(len(chunks), -1)
        cache_indices[chunk_indices.drop_null()] = pc.indices_nonzero(
            chunk_indices.is_valid()
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._cached_ids) + np.arange(
            len(cache_misses)
        )
        new_chunks = chunks.take(cache_misses)
        new_ids = pa.array(
            map(self._tokenize, as_strings(new_chunks)), self._cached_ids.type
        )
        ids = pa.concat_arrays([self._cached_ids, new_ids])
        if ids.nbytes + self._cached_chunks.nbytes + new_chunks.nbytes <= CACHE_BYTES:
            self._cached_chunks, self._cached_ids = (
                pa.concat_arrays([self._cached_chunks, new_chunks]),
                ids,
            )
        return ids.take(cache_indices)

    def _tokenize(self, chunk: str) -> list[int]:
        # Fast path: an alphabetic word is a single pre-token, so it only needs mapping to the byte-level alphabet.
        if chunk.removeprefix(" ").isalpha():
            pre_tokens = [chunk.encode().decode("latin-1").translate(BYTE_ALPHABET)]
        else:
            pre_tokens = [
                pre_token for pre_token, _ in self._split.pre_tokenize_str(chunk)
            ]
        return [
            token.id
            for pre_token in pre_tokens
            for token in self._model.tokenize(pre_token)
        ]


def encode(docs: DataFrame, codec: BytePairCodec, text: str = "text") -> DataFrame:
    """Tokenize the text, adding ``token_ids`` and the 0-based code point offsets ``token_starts`` and ``token_ends``.

    Null or empty text produces no tokens, and long text is not truncated. Rows are processed independently, so
    duplicates are preserved and empty input produces empty output. Existing columns with the same names are replaced.
    """
    return with_kernel_columns(
        docs,
        sanitize_text(text),
        partial(_encode_block, codec),
        TOKEN_SCHEMA,
        BLOCK_BYTES,
    )


def decode(rows: DataFrame, codec: BytePairCodec, ids: str = "token_ids") -> DataFrame:
    """Decode token IDs, adding ``decoded_bytes`` (the exact bytes) and ``decoded_text``.

    Bytes are concatenated before UTF-8 decoding, so characters split across tokens are restored. If the IDs start or
    end mid-character, the bytes keep the partial sequence and the text contains U+FFFD. A null list decodes to an empty
    value, and a null or unknown ID decodes to U+FFFD. Existing columns with the same names are replaced.
    """
    token_ids = F.col(ids).try_cast("array<int>")
    decoded_df = with_kernel_columns(
        rows,
        token_ids,
        lambda block: {"decoded_bytes": codec.decode(block)},
        "decoded_bytes binary",
    )
    return decoded_df.withColumn(
        "decoded_text", F.make_valid_utf8(F.col("decoded_bytes").cast("string"))
    )


def encode_and_decode(
    docs: DataFrame, codec: BytePairCodec, text: str = "text"
) -> DataFrame:
    """Add the ``encode`` columns and round-tripped ``decoded_bytes``, using one Python worker per task instead of two.

    Null or empty text produces no IDs or bytes, and long text is not truncated. Rows are processed independently, so
    duplicates are preserved and empty input produces empty output. Existing columns with the same names are replaced.
    """

    def round_trip_block(texts: pa.Array) -> dict[str, pa.Array]:
        encoded = _encode_block(codec, texts)
        return encoded | {"decoded_bytes": codec.decode(encoded["token_ids"])}

    return with_kernel_columns(
        docs,
        sanitize_text(text),
        round_trip_block,
        f"{TOKEN_SCHEMA}, decoded_bytes binary",
        BLOCK_BYTES,
    )


def _encode_block(codec: BytePairCodec, texts: pa.Array) -> dict[str, pa.Array]:
    ids, row_offsets = codec.encode(texts)
    starts, ends = codec.offsets(texts, ids, row_offsets)
    columns = {"token_ids": ids, "token_starts": starts, "token_ends": ends}
    return {
        name: to_list_array(values, row_offsets) for name, values in columns.items()
    }


def _find_chunk_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets where the pre-tokenizer always splits, regardless of context.

    It always splits between a letter and an ASCII non-letter, and between a visible ASCII character and whitespace.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    candidates = np.flatnonzero(
        (data < 0x80) & ((data | 0x20) - np.uint8(ord("a")) >= 26)
    )
    candidates = candidates[candidates >= 2]
    prev_bytes = data[candidates - 1]
    is_after_letter = ENDS_IN_LETTER[data[candidates - 2], prev_bytes]
    is_space_after_visible = (
        (prev_bytes > 0x20) & (prev_bytes < 0x7F) & IS_WHITE_SPACE[data[candidates]]
    )
    is_boundary[candidates] = is_after_letter | is_space_after_visible
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
