"""Vectorized term counting over Arrow batches, for full corpus scans during model training.

Row-wise processing spends most of its time on regex matching and per-token object allocation.
Tokenization here matches :func:`starsift.functions.text.tokens`.
"""

import re
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, try_divide
from pyspark.sql.types import BinaryType, StructField, StructType

from starsift.functions.text import TOKEN_SEPARATOR, tokens
from starsift.runtime import ship_library

Batches = Iterator[pa.RecordBatch]

# Translation table that lowercases each byte and maps default separator bytes to spaces.
TOKEN_BYTES = re.sub(TOKEN_SEPARATOR.encode(), b" ", bytes(range(256))).lower()

# The only non-ASCII characters whose lowercase contains an ASCII letter: dotted I and Kelvin sign.
NON_ASCII_UPPERCASE = "\u0130\u212a"


def partial_term_totals(documents: DataFrame, separator: str) -> DataFrame:
    """Return ``total_count`` and ``doc_count`` per batch and ``term``, for the caller to sum.

    The empty term is a sentinel that counts the documents with non-null text.
    """
    texts = _prepare_texts(documents.filter(isnotnull("text")), [], separator)
    return texts.mapInArrow(
        _count_terms_in_batches, "term string, total_count long, doc_count long"
    )


def term_vectors(
    documents: DataFrame,
    columns: Sequence[Column | str],
    terms: Sequence[str],
    weights: Sequence[float],
    separator: str,
) -> DataFrame:
    """Return ``columns`` and a sparse ``features`` vector of weighted term counts per document.

    If ``terms`` is empty, vectors get one unused dimension because MLlib requires at least one.
    """
    texts = _prepare_texts(documents, columns, separator)
    schema = StructType([*texts.schema[:-1], StructField("features", VectorUDT())])
    return texts.mapInArrow(
        partial(_vectorize_batches, list(terms), np.array(weights, float)), schema
    )


def pack_term_indices(
    documents: DataFrame,
    columns: Sequence[Column | str],
    terms: Sequence[str],
    separator: str,
) -> DataFrame:
    """Return ``columns`` and each document's term indices, packed into binary ``features``.

    The encoding is much smaller than a vector, and Spark sorts and caches it as opaque bytes.
    :func:`unpack_terms` decodes it into the same entries that :func:`term_vectors` produces.
    """
    texts = _prepare_texts(documents, columns, separator)
    schema = StructType([*texts.schema[:-1], StructField("features", BinaryType())])
    return texts.mapInArrow(partial(_pack_batches, list(terms)), schema)


def unpack_terms(weights: Sequence[float], packed: pa.Array) -> tuple[np.ndarray, ...]:
    """Decode ``packed`` into term indices, row indices and weighted counts, in (term, row) order."""
    dtype = _term_index_dtype(len(weights))
    binary = packed.cast(pa.large_binary())
    _, offset_buffer, data = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[binary.offset :][: len(binary) + 1]
    token_ids = np.frombuffer(data[offsets[0] : offsets[-1]], dtype).astype(np.int64)
    token_rows = np.repeat(np.arange(len(binary)), np.diff(offsets) // dtype.itemsize)
    term_indices, row_indices, counts = _count_pairs(token_ids, token_rows, len(binary))
    return term_indices, row_indices, counts * np.array(weights, float)[term_indices]


def term_usage(
    documents: DataFrame, column: str, terms: Sequence[str], separator: str
) -> DataFrame:
    """Return each ``term_index`` with its ``doc_count`` and those documents' mean ``column``."""
    texts = _prepare_texts(
        documents, [col(column).cast("double").alias("value")], separator
    )
    schema = "term_index int, doc_count long, value_count long, value_sum double"
    return (
        texts.mapInArrow(partial(_aggregate_term_usage, list(terms)), schema)
        .groupBy("term_index")
        .agg(
            F.sum("doc_count").alias("doc_count"),
            try_divide(F.sum("value_sum"), F.sum("value_count")).alias("mean"),
        )
    )


def _prepare_texts(
    documents: DataFrame, columns: Sequence[Column | str], separator: str
) -> DataFrame:
    """Select ``columns`` and the text as bytes, or tokenize in Spark for a custom separator."""
    ship_library(documents.sparkSession.sparkContext)
    is_default = separator == TOKEN_SEPARATOR
    text = col("text").cast("binary") if is_default else tokens("text", separator)
    return documents.select(*columns, text.alias("_text"))


def _tokenize_batch(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Dictionary-encode a batch's tokens and return their row indices, codes and dictionary."""
    if pa.types.is_list(texts.type):
        lengths = texts.value_lengths().fill_null(0).to_numpy()
        encoded = texts.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
    else:
        lengths, interleaved_tokens = _split_utf8_tokens(texts)
        encoded = interleaved_tokens.dictionary_encode()
        codes = np.frombuffer(encoded.indices.buffers()[1], np.int32, len(encoded))[::2]
    return (
        np.repeat(np.arange(len(texts)), lengths),
        codes.astype(np.int64),
        encoded.dictionary,
    )


def _split_utf8_tokens(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Return the token count of each UTF-8 text and a flat array of tokens interleaved with nulls.

    The null slots span the separators, so tokens need not be copied out of the text buffer.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    raw_bytes = texts.buffers()[2].to_pybytes()
    for char in NON_ASCII_UPPERCASE:
        if char.encode() in raw_bytes:
            texts = pc.replace_substring(texts, char, char.lower())
    # Prepend a space to each text so that tokens do not merge across row boundaries.
    _, offsets, data = pc.binary_replace_slice(texts, 0, 0, b" ").buffers()
    normalized = data.to_pybytes().translate(TOKEN_BYTES)
    in_token = np.frombuffer(normalized, np.uint8) != ord(" ")
    bounds = np.flatnonzero(np.diff(in_token, prepend=False, append=False))
    lengths = np.diff(
        np.searchsorted(bounds[::2], np.frombuffer(offsets, np.int64, len(texts) + 1))
    )
    validity_bitmap = np.full(len(bounds) // 8 + 1, 0b01010101, np.uint8)
    buffers = [pa.py_buffer(part) for part in (validity_bitmap, bounds, normalized)]
    return lengths, pa.Array.from_buffers(
        pa.large_string(), max(len(bounds) - 1, 0), buffers
    )


def _lookup_term_indices(
    texts: pa.Array, terms: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and term index of each token in the batch that appears in ``terms``."""
    row_indices, codes, dictionary = _tokenize_batch(texts)
    indices = (
        pc.index_in(dictionary, terms.cast(dictionary.type))
        .fill_null(-1)
        .to_numpy()[codes]
    )
    matched_positions = np.flatnonzero(indices >= 0)
    return row_indices[matched_positions], indices[matched_positions]


def _term_index_dtype(term_count: int) -> np.dtype:
    return np.min_scalar_type(term_count).newbyteorder("<")


def _count_pairs(
    major: np.ndarray, minor: np.ndarray, width: int
) -> tuple[np.ndarray, ...]:
    """Return the sorted distinct index pairs and their counts. Requires ``minor < width``."""
    keys = major * width + minor
    key_dtype = np.promote_types(np.min_scalar_type(keys.max(initial=0)), np.uint32)
    pairs, counts = np.unique(keys.astype(key_dtype), return_counts=True)
    major_indices = pairs // width
    return (
        major_indices.astype(np.int32),
        (pairs - major_indices * width).astype(np.int32),
        counts,
    )


def _count_terms_in_batches(batches: Batches) -> Batches:
    for batch in batches:
        row_indices, codes, dictionary = _tokenize_batch(batch["_text"])
        terms = dictionary.cast(pa.string())
        _, doc_codes, _ = _count_pairs(row_indices, codes, len(terms))
        totals = pa.record_batch(
            {
                "term": terms,
                "total_count": np.bincount(codes),
                "doc_count": np.bincount(doc_codes),
            }
        )
        yield totals
        yield pa.record_batch([[""], [0], [batch.num_rows]], schema=totals.schema)


def _pack_batches(terms: list[str], batches: Batches) -> Batches:
    vocabulary = pa.array(terms, pa.string())
    dtype = _term_index_dtype(len(terms))
    for batch in batches:
        row_indices, term_indices = _lookup_term_indices(batch["_text"], vocabulary)
        offsets = (
            np.searchsorted(row_indices, np.arange(batch.num_rows + 1)) * dtype.itemsize
        )
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(term_indices.astype(dtype)),
        ]
        packed = pa.Array.from_buffers(pa.large_binary(), batch.num_rows, buffers)
        yield batch.append_column("features", packed.cast(pa.binary())).drop_columns(
            "_text"
        )


def _aggregate_term_usage(terms: list[str], batches: Batches) -> Batches:
    vocabulary = pa.array(terms, pa.string())
    size = max(len(terms), 1)
    doc_counts = np.zeros(size, np.int64)
    value_counts = np.zeros(size, np.int64)
    sums = np.zeros(size)
    for batch in batches:
        rows, indices, _ = _count_pairs(
            *_lookup_term_indices(batch["_text"], vocabulary), size
        )
        has_value = batch["value"].is_valid().to_numpy(zero_copy_only=False)
        doc_counts += np.bincount(indices, minlength=size)
        value_counts += np.bincount(indices[has_value.take(rows)], minlength=size)
        sums += np.bincount(
            indices, batch["value"].fill_null(0).to_numpy().take(rows), size
        )
    aggregates = {
        "doc_count": doc_counts,
        "value_count": value_counts,
        "value_sum": sums,
    }
    yield pa.record_batch({"term_index": np.arange(size, dtype=np.int32), **aggregates})


def _vectorize_batches(
    terms: list[str], weights: np.ndarray, batches: Batches
) -> Batches:
    vocabulary = pa.array(terms, pa.string())
    size = max(len(terms), 1)
    for batch in batches:
        rows, indices, counts = _count_pairs(
            *_lookup_term_indices(batch["_text"], vocabulary), size
        )
        offsets = np.searchsorted(rows, np.arange(batch.num_rows + 1)).astype(np.int32)
        sparse_fields = [
            np.zeros(batch.num_rows, np.int8),
            np.full(batch.num_rows, size, np.int32),
            pa.ListArray.from_arrays(offsets, indices),
            pa.ListArray.from_arrays(offsets, counts * weights[indices]),
        ]
        vectors = pa.StructArray.from_arrays(sparse_fields, VectorUDT.sqlType().names)
        yield batch.append_column("features", vectors).drop_columns("_text")
