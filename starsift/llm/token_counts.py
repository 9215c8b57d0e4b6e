"""Exact token counting with a tokenizer compiled to finite-state transducers."""

import json
import re
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length

from starsift.llm.arrays import lengths_to_offsets, row_sums, to_binary, to_bytes
from starsift.llm.tasks import apply_text_udf, sanitized_text
from starsift.llm.tokens import uses_byte_level_split
from starsift.llm.transducers import BpeTokenCounter, ByteLevelSplitter

# Bytes that map to themselves in a byte-level vocabulary. The rest map to U+0100 onward, in order.
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


@dataclass
class CompiledTokenizer:
    """A byte-level BPE tokenizer's merge rules, special tokens and transducers."""

    merges: list[tuple[bytes, bytes]]
    specials: list[str]

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text, counting each special token as one."""
        if not self.specials:
            return self._count_ordinary(texts)
        longest_first = sorted(self.specials, key=len, reverse=True)
        segments = pc.split_pattern_regex(
            texts, "|".join(map(re.escape, longest_first))
        )
        n_segments = pc.list_value_length(segments).to_numpy()
        ordinary_counts = row_sums(
            self._count_ordinary(segments.flatten()), lengths_to_offsets(n_segments)
        )
        return ordinary_counts + n_segments - 1

    @cached_property
    def _transducers(self) -> tuple[ByteLevelSplitter, BpeTokenCounter]:
        return ByteLevelSplitter(), BpeTokenCounter(self.merges)

    def _count_ordinary(self, texts: pa.Array) -> np.ndarray:
        splitter, counter = self._transducers
        data, offsets = to_bytes(texts)
        boundaries = splitter.cuts(data, offsets)
        pretokens = to_binary(data, boundaries).dictionary_encode()
        counts = counter.count(pretokens.dictionary)[pretokens.indices.to_numpy()]
        return row_sums(counts, np.searchsorted(boundaries, offsets))


def compile_tokenizer(path: str) -> CompiledTokenizer:
    """Load a ``tokenizers`` file, raising ``ValueError`` if the transducers do not support it."""
    settings = json.loads(Path(path).read_text(encoding="utf-8"))
    model = settings["model"]
    added_tokens = settings["added_tokens"]
    unprintable = sorted(set(range(256)) - set(PRINTABLE_BYTES))
    char_to_byte = {chr(byte): byte for byte in PRINTABLE_BYTES}
    char_to_byte |= {chr(0x100 + i): byte for i, byte in enumerate(unprintable)}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        model["type"] != "BPE"
        or not uses_byte_level_split(settings)
        or not char_to_byte.keys() <= model["vocab"].keys()
        or any(model.get(option) for option in unsupported_options)
        or any(
            token[flag]
            for token in added_tokens
            for flag in ("single_word", "lstrip", "rstrip")
        )
        or len({token["normalized"] for token in added_tokens}) > 1
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    pairs = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    ]
    merges = [
        tuple(bytes(map(char_to_byte.__getitem__, part)) for part in pair)
        for pair in pairs
    ]
    return CompiledTokenizer(merges, [token["content"] for token in added_tokens])


def count_tokens(docs: DataFrame, tokenizer: CompiledTokenizer) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` columns for each full text, without a shuffle.

    Counts match the ``tokenizers`` library with no inserted special tokens, truncation or padding,
    but tokens are never materialized. Both are 0 for null or empty text, and there is no limit on
    text or word length. All rows are kept, including those with null or duplicate ids. Existing
    columns with these names are overwritten; others pass through. Empty input gives empty output.
    """
    n_tokens = apply_text_udf(
        docs.sparkSession, CompiledTokenizer.count, tokenizer, "long"
    )
    n_bytes = octet_length(sanitized_text()).cast("long")
    return docs.withColumns({"n_bytes": n_bytes, "n_tokens": n_tokens})
