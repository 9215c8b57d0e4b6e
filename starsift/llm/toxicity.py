"""Toxicity scoring with multiple-instance learning: a document is toxic if any sentence is.

Labels are per document. Each sentence gets a logistic score from its terms, sentence scores are
aggregated with noisy-OR, and term weights are fitted against the document label. A clean label
implies that every sentence is clean, while a toxic label requires only one toxic sentence. Weight
therefore concentrates on toxic terms, and sentence scores locate the toxic parts of a document.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial
from typing import NamedTuple
from unicodedata import category

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, inline, ln, octet_length, when

from starsift.llm.arrays import (
    decode_code_points,
    lengths_to_offsets,
    offsets_to_row_indices,
    row_sums,
    run_offsets,
    to_binary,
    to_bytes,
    to_lists,
)
from starsift.llm.labels import SampleLimits, sample_labelled_docs
from starsift.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    text_batches,
    apply_text_udf,
)

SENTENCE_TERMINATORS = ".!?"
SENTENCE_BREAKS = "\n\r。！？"

# A word's terms are the word itself and its prefixes of these lengths, which match inflected forms.
STEM_LENGTHS = (5, 7)
MAX_TERM_BYTES = 200

# The intercept of the logistic sentence score.
INTERCEPT = -1.0

# Critical value of the G-test for independence of term and label at p = 0.001.
MIN_CHI_SQUARED = 10.83

SENTENCE_TYPE = "array<struct<start: long, end: long, score: double, sentence: string>>"


class Sentences(NamedTuple):
    """The sentences and words of a batch of texts, excluding sentences with no words."""

    offsets: np.ndarray
    spans: np.ndarray
    word_offsets: np.ndarray
    words: pa.DictionaryArray

    def terms(self) -> list[pa.Array]:
        """Return the distinct words lowercased, then their stems (null if a word is too short)."""
        words = pc.utf8_lower(self.words.dictionary.cast(pa.string()))
        stems = [
            pc.if_else(
                pc.greater(pc.utf8_length(words), length),
                pc.binary_join_element_wise(
                    pc.utf8_slice_codeunits(words, 0, length), "-", ""
                ),
                None,
            )
            for length in STEM_LENGTHS
        ]
        return [words, *stems]

    def occurrences(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sentence index and ``vocabulary`` index of each term match, in text order."""
        term_ids = [
            pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()
            for terms in self.terms()
        ]
        term_ids = np.stack(term_ids, axis=1)
        codes = self.words.indices.to_numpy()
        matched_words = np.flatnonzero((term_ids >= 0).any(axis=1)[codes])
        rows, columns = np.nonzero(term_ids[codes[matched_words]] >= 0)
        sentence_indices = (
            np.searchsorted(self.word_offsets, matched_words[rows], "right") - 1
        )
        return sentence_indices, term_ids[codes[matched_words[rows]], columns]


def split_sentences(texts: pa.Array) -> Sentences:
    """Split texts at line breaks, CJK terminators, and ``.``, ``!`` or ``?`` before whitespace.

    Words are runs of letters, digits and marks. ``spans`` are character offsets within each text.
    """
    data, byte_offsets = to_bytes(texts)
    code_points, positions = decode_code_points(data)
    text_offsets = np.searchsorted(positions, byte_offsets)
    is_word_char, is_break, is_terminator = _character_tables()

    is_word = is_word_char[code_points]
    continues_word = np.concatenate([[False], is_word]) & np.concatenate(
        [is_word, [False]]
    )
    continues_word[text_offsets] = False
    starts = np.flatnonzero(is_word & ~continues_word[:-1])
    ends = np.flatnonzero(is_word & ~continues_word[1:]) + 1
    word_boundaries = np.append(np.stack([starts, ends], axis=1), len(code_points))
    words = to_binary(data, positions[word_boundaries]).take(2 * np.arange(len(starts)))

    separators = np.flatnonzero(~is_word)
    terminators = separators[
        is_terminator[code_points[separators]]
        & (code_points.take(separators + 1, mode="clip") <= ord(" "))
    ]
    sentence_boundaries = np.sort(
        np.concatenate(
            [
                terminators + 1,
                separators[is_break[code_points[separators]]],
                text_offsets,
            ]
        )
    )
    sentence_ends = sentence_boundaries[
        np.searchsorted(sentence_boundaries, starts, "right")
    ]
    word_offsets = run_offsets(sentence_ends)
    spans = np.stack([starts, sentence_ends], axis=1)[word_offsets[:-1]]
    offsets = np.searchsorted(spans[:, 0], text_offsets)
    spans -= text_offsets[offsets_to_row_indices(offsets), None]
    return Sentences(offsets, spans, word_offsets, words.dictionary_encode())


@dataclass(frozen=True)
class ToxicityModel:
    """Toxic term weights and the baseline hazard (``leak``) of a text with no toxic terms.

    A hazard is ``-log(1 - probability)``, so noisy-OR over sentences reduces to a sum of hazards.
    """

    terms: pa.Array
    weights: np.ndarray
    leak: float

    def score(self, texts: pa.Array) -> np.ndarray:
        sentences = split_sentences(texts)
        return -np.expm1(
            -self.leak - row_sums(self._hazards(sentences), sentences.offsets)
        )

    def locate(self, texts: pa.Array, threshold: float) -> pa.Array:
        """Return the sentences in each text that score at least ``threshold``."""
        sentences = split_sentences(texts)
        scores = -np.expm1(-self._hazards(sentences))
        is_toxic = scores >= threshold
        rows = offsets_to_row_indices(sentences.offsets)[is_toxic]
        spans = sentences.spans[is_toxic]
        full_texts = texts.to_pylist()
        snippets = [
            full_texts[row][start:end] for row, (start, end) in zip(rows, spans)
        ]
        matches = pa.StructArray.from_arrays(
            [
                spans[:, 0],
                spans[:, 1],
                scores[is_toxic],
                pa.array(snippets, pa.string()),
            ],
            ["start", "end", "score", "sentence"],
        )
        return to_lists(
            matches, lengths_to_offsets(row_sums(is_toxic, sentences.offsets))
        )

    def _hazards(self, sentences: Sentences) -> np.ndarray:
        sentence_indices, term_ids = sentences.occurrences(self.terms)
        return _hazard(
            np.bincount(sentence_indices, self.weights[term_ids], len(sentences.spans))
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    *,
    bound: SampleLimits = SampleLimits(),
    max_terms: int = 20_000,
    penalty: float = 1.0,
) -> ToxicityModel:
    """Fit a model on a sample from :func:`sample_labelled_docs`, limited by ``bound``.

    Only texts and labels are used. Spark counts the sample's terms and selects the ``max_terms``
    most associated with toxic documents; only their occurrences are passed to the optimizer.
    The L2 ``penalty`` spreads weight across all toxic terms in a document, where the likelihood
    alone could rely on just one. Unless the sample contains both classes, no terms are selected
    and every text scores the smoothed fraction of toxic documents.
    """
    sample_df = sample_labelled_docs(docs, labels, label, bound)
    vocabulary = _select_toxic_terms(sample_df, max_terms)

    def extract_features(batches: Batches) -> Iterator[Columns]:
        for batch in text_batches(batches):
            sentences = split_sentences(batch["text"])
            sentence_indices, term_ids = sentences.occurrences(vocabulary)
            offsets = np.searchsorted(sentence_indices, sentences.offsets)
            yield {
                "draw": batch["draw"],
                "label": batch["label"],
                "sentences": to_lists(sentence_indices, offsets),
                "terms": to_lists(term_ids, offsets),
            }

    schema = "draw long, label boolean, sentences array<int>, terms array<int>"
    features = (
        map_batches(sample_df, extract_features, schema).toArrow().sort_by("draw")
    )
    weights, leak = _fit_noisy_or(features, len(vocabulary), penalty)
    return ToxicityModel(vocabulary.filter(weights > 0), weights[weights > 0], leak)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> Column:
    """Return the probability that each full ``text`` in ``docs`` is toxic, without a shuffle.

    Sentences with no toxic terms score exactly 0, so length alone never makes a text toxic.
    Null or empty text gets the model's baseline score. Only ``text`` is read, so null ids,
    duplicate rows and column name collisions have no effect, and identical texts score the same.
    """
    return apply_text_udf(docs.sparkSession, ToxicityModel.score, model, "double")


def find_toxic_sentences(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.2
) -> DataFrame:
    """Return ``doc_id``, ``start``, ``end``, ``score`` and ``sentence`` for each toxic sentence.

    ``start`` and ``end`` are zero-based character offsets. Null, empty and clean texts produce
    no rows. Duplicate input rows produce duplicate matches.
    """
    locate = partial(ToxicityModel.locate, threshold=threshold)
    matches = apply_text_udf(docs.sparkSession, locate, model, SENTENCE_TYPE)
    return docs.select("doc_id", inline(matches))


@cache
def _character_tables() -> np.ndarray:
    """Build code point lookup tables for word characters, sentence breaks and terminators."""
    tables = np.zeros((3, 0x110000), bool)
    tables[0, :0x40000] = [
        category(chr(code_point))[0] in "LMN" for code_point in range(0x40000)
    ]
    tables[1, list(map(ord, SENTENCE_BREAKS))] = True
    tables[2, list(map(ord, SENTENCE_TERMINATORS))] = True
    return tables


def _hazard(weight_sums: np.ndarray) -> np.ndarray:
    """Return the hazard of each logistic score, minus that of a sentence with no toxic terms."""
    return np.logaddexp(0, INTERCEPT + weight_sums) - np.logaddexp(0, INTERCEPT)


def _count_terms(batches: Batches) -> Iterator[Columns]:
    """Yield each term's toxic and clean document frequencies for each batch."""
    for batch in text_batches(batches):
        sentences = split_sentences(batch["text"])
        is_toxic = batch["label"].to_numpy(zero_copy_only=False)
        rows = offsets_to_row_indices(sentences.word_offsets[sentences.offsets])
        for terms in sentences.terms():
            encoded = terms.dictionary_encode()
            n_terms = len(encoded.dictionary)
            codes = encoded.indices.fill_null(-1).to_numpy()[
                sentences.words.indices.to_numpy()
            ]
            doc_term_keys = np.sort((rows * n_terms + codes)[codes >= 0])
            doc_indices, codes = np.divmod(
                doc_term_keys[run_offsets(doc_term_keys)[:-1]], max(n_terms, 1)
            )
            yield {
                "term": encoded.dictionary,
                "toxic": np.bincount(codes[is_toxic[doc_indices]], minlength=n_terms),
                "clean": np.bincount(codes[~is_toxic[doc_indices]], minlength=n_terms),
            }


def _select_toxic_terms(sample_df: DataFrame, max_terms: int) -> pa.Array:
    """Select the top terms that pass a G-test and are at least twice as common in toxic texts."""
    n_toxic, n_clean = sample_df.agg(count_if("label"), count_if(~col("label"))).first()
    if not n_toxic or not n_clean:
        return pa.array([], pa.string())
    toxic = col("toxic")
    clean = col("clean")
    n_docs = n_toxic + n_clean
    doc_fraction = (toxic + clean) / n_docs
    contingency_cells = [
        (toxic, n_toxic * doc_fraction),
        (clean, n_clean * doc_fraction),
        (n_toxic - toxic, n_toxic * (1 - doc_fraction)),
        (n_clean - clean, n_clean * (1 - doc_fraction)),
    ]
    g_statistic = 2 * sum(
        when(observed > 0, observed * ln(observed / expected)).otherwise(0)
        for observed, expected in contingency_cells
    )
    top_terms_df = (
        map_batches(sample_df, _count_terms, "term string, toxic long, clean long")
        .filter(octet_length("term") <= MAX_TERM_BYTES)
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .filter(
            (toxic / n_toxic >= 2 * clean / n_clean) & (g_statistic >= MIN_CHI_SQUARED)
        )
        .orderBy(g_statistic.desc(), "term")
        .limit(max_terms)
    )
    return pa.array([row.term for row in top_terms_df.collect()], pa.string())


def _fit_noisy_or(
    features: pa.Table, n_terms: int, penalty: float, n_steps: int = 600
) -> tuple[np.ndarray, float]:
    """Fit non-negative term weights and the leak by maximizing penalized likelihood with Adam.

    One toxic and two clean pseudo-documents with no terms are added to keep the leak finite.
    """
    is_toxic = np.append(features["label"].to_numpy(), [True, False, False]).astype(
        bool
    )
    term_ids = pc.list_flatten(features["terms"]).to_numpy()
    rows = offsets_to_row_indices(
        lengths_to_offsets(pc.list_value_length(features["terms"]).to_numpy())
    )
    offsets = run_offsets(rows, pc.list_flatten(features["sentences"]).to_numpy())
    sentence_indices = offsets_to_row_indices(offsets)
    doc_indices = rows[offsets[:-1]]

    params = np.append(np.ones(n_terms), np.log(0.1))
    weights = params[:-1]
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for step in range(n_steps):
        leak = np.exp(params[-1])
        weight_sums = np.bincount(sentence_indices, weights[term_ids], len(doc_indices))
        hazards = leak + np.bincount(doc_indices, _hazard(weight_sums), len(is_toxic))
        hazard_grad = np.where(is_toxic, np.exp(-hazards) / np.expm1(-hazards), 1.0)
        logit_grad = hazard_grad[doc_indices] / (1 + np.exp(-INTERCEPT - weight_sums))
        weight_grad = (
            np.bincount(term_ids, logit_grad[sentence_indices], n_terms)
            + penalty * weights
        )
        gradient = np.append(weight_grad, leak * hazard_grad.sum())
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.02 * (gradient**2 - second_moment)
        params -= (
            0.1 * (1 - step / n_steps) * first_moment / (np.sqrt(second_moment) + 1e-8)
        )
        np.maximum(weights, 0, out=weights)
    return weights, float(np.exp(params[-1]))
