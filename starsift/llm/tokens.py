"""Encode full texts into token ids that match the ``tokenizers`` library."""

import json
import os
import string
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from starsift.llm.arrays import lengths_to_offsets, row_slices, to_binary, to_bytes

# Storage format of token ids in binary columns.
TOKEN_ID_DTYPE = np.dtype("<u4")

# Bytes of text per encode batch: large enough to amortize a full scan of the word cache.
ENCODE_BATCH_BYTES = 4 << 20

MAX_REMEMBERED_WORDS = 1_000_000
MAX_CACHED_WORD_BYTES = 48
TOKENIZER_CALL_BYTES = 16_384

# Tokenizer steps that never cross a word-start boundary.
LOCAL_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}

# UTF-8 lead bytes of non-ASCII whitespace characters.
MULTIBYTE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]
PUNCTUATION = ".,;:!?#$%&*)"


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"], name))


def uses_byte_level_split(settings: dict) -> bool:
    """Check whether a tokenizer applies the standard byte-level split pattern to unmodified text."""
    pre_tokenizer = settings["pre_tokenizer"] or {}
    return (
        settings["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )


class TokenEncoder:
    """Encodes texts without BOS tokens, truncation or padding, and appends ``end_id`` to each.

    Most words in a corpus repeat. If the tokenizer's settings guarantee that words are encoded
    independently, their ids are cached per worker and only cache misses are tokenized. Otherwise,
    texts are tokenized whole. Special tokens in the text are recognized, as the library does by
    default.
    """

    def __init__(self, tokenizer_path: str, end_id: int = 0):
        self.definition = Path(tokenizer_path).read_text(encoding="utf-8")
        self.end_id = end_id
        self.by_word = _has_independent_words(json.loads(self.definition))
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.large_list(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` and the per-text offsets into them."""
        data, offsets = to_bytes(texts)
        is_boundary = (
            _word_starts(data) if self.by_word else np.zeros(len(data) + 1, bool)
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary(data, boundaries).dictionary_encode()
        ids_per_word = self._look_up(words.dictionary).take(words.indices)
        token_offsets = ids_per_word.offsets.to_numpy()[
            np.searchsorted(boundaries, offsets)
        ]
        ids = np.insert(ids_per_word.values.to_numpy(), token_offsets[1:], self.end_id)
        return ids.astype(TOKEN_ID_DTYPE, copy=False), token_offsets + np.arange(
            len(token_offsets)
        )

    def max_id(self) -> int:
        return max(
            self.end_id, *Tokenizer.from_str(self.definition).get_vocab().values()
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each distinct word, tokenizing only cache misses.

        Cached words are looked up in the batch because the batch's hash table is much smaller.
        """
        batch_indices = pc.index_in(self._words, words)
        hit_indices = batch_indices.drop_null().to_numpy()
        miss_indices = np.flatnonzero(
            np.bincount(hit_indices, minlength=len(words)) == 0
        )
        new_words = words.take(miss_indices)
        new_ids = self._tokenize(new_words)
        ids = pa.concat_arrays([self._ids.filter(batch_indices.is_valid()), new_ids])
        self._remember(new_words, new_ids)
        return ids.take(np.argsort(np.concatenate([hit_indices, miss_indices])))

    def _tokenize(self, words: pa.Array) -> pa.Array:
        ids = [np.zeros(0, np.uint32)]
        counts = [np.zeros(0, np.int64)]
        for rows in row_slices(to_bytes(words)[1], TOKENIZER_CALL_BYTES):
            batch = words[rows].cast(pa.large_string()).to_pylist()
            encoded = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoded.ids, np.uint32))
            counts.append(
                np.bincount(np.array(encoded.word_ids, np.int64), minlength=len(batch))
            )
        offsets = lengths_to_offsets(np.concatenate(counts))
        return pa.LargeListArray.from_arrays(offsets, np.concatenate(ids))

    def _remember(self, words: pa.Array, ids: pa.Array) -> None:
        """Cache short words. When full, evict the newer half, since frequent words appear early."""
        is_short = pc.less_equal(pc.binary_length(words), MAX_CACHED_WORD_BYTES)
        is_full = len(self._words) + len(words) > MAX_REMEMBERED_WORDS
        retained = slice(MAX_REMEMBERED_WORDS // 2 if is_full else None)
        self._words = pa.concat_arrays([self._words[retained], words.filter(is_short)])
        self._ids = pa.concat_arrays([self._ids[retained], ids.filter(is_short)])


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Mark the last space or line feed before a word, and punctuation after an ASCII letter."""
    is_word_start = np.zeros(len(data) + 1, bool)
    candidates = np.flatnonzero(data[1:-1] < ord("A")) + 1
    before = data[candidates - 1]
    current = data[candidates]
    after = data[candidates + 1]
    no_space_after = (after > ord(" ")) & ~np.isin(after, MULTIBYTE_SPACE_LEAD_BYTES)
    precedes_word = np.isin(current, list(b" \n")) & no_space_after
    follows_letter = np.isin(before, list(string.ascii_letters.encode()))
    is_word_start[candidates] = precedes_word | (
        follows_letter & np.isin(current, list(PUNCTUATION.encode()))
    )
    return is_word_start


def _has_independent_words(settings: dict) -> bool:
    added_tokens = settings["added_tokens"]
    if (
        settings["model"].get("dropout")
        or any(
            token[flag]
            for token in added_tokens
            for flag in ("single_word", "lstrip", "rstrip")
        )
        or any(
            set(token["content"]) & set(string.whitespace + PUNCTUATION)
            for token in added_tokens
        )
    ):
        return False
    normalizer = settings["normalizer"]
    pre_tokenizer = settings["pre_tokenizer"] or {}
    normalizers = normalizer.get("normalizers", [normalizer]) if normalizer else []
    first_step, *remaining_steps = pre_tokenizer.get("pretokenizers") or [pre_tokenizer]
    return uses_byte_level_split(settings) or (
        all(step in LOCAL_NORMALIZERS for step in normalizers)
        and first_step == WORD_SPLIT
        and all(step["type"] == "ByteLevel" for step in remaining_steps)
    )
