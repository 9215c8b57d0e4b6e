"""Compression-based quality scoring: good text compresses better with a good-text dictionary."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame

from starsift.llm.labels import SampleLimits, sample_labelled_docs
from starsift.llm.tasks import apply_text_udf

COMPRESSION_LEVEL = 3

# Texts are compressed in windows. A long text would otherwise serve as its own dictionary.
WINDOW_BYTES = 1024

# Very short texts compress similarly under any dictionary, so each margin is smoothed with a prior
# equivalent to this many bytes of typical text.
PRIOR_BYTES = 96

# Fetch the sample in this many partitions so that the driver never holds more than one copy.
SAMPLE_FETCHES = 8

CALIBRATION_FOLDS = 4
TEXT_PER_DICTIONARY_BYTE = 6
MIN_DICTIONARY_BYTES = 1024


@dataclass(frozen=True)
class Dictionaries:
    """Zstandard dictionaries with the same size limit, trained on good and bad text respectively."""

    good: bytes
    bad: bytes

    @classmethod
    def train(
        cls, texts: np.ndarray, is_good: np.ndarray, dict_size: int
    ) -> "Dictionaries":
        """Train both dictionaries, excluding lines that occur in both classes, such as licences."""
        good_texts = texts[is_good]
        bad_texts = texts[~is_good]
        bad_lines = {line for text in bad_texts for line in text.splitlines()}
        shared_lines = bad_lines.intersection(
            line for text in good_texts for line in text.splitlines()
        )

        def remove_shared_lines(text: bytes) -> bytes:
            return b"\n".join(
                line for line in text.splitlines() if line not in shared_lines
            )

        return cls(
            _train_dictionary(map(remove_shared_lines, good_texts), dict_size),
            _train_dictionary(map(remove_shared_lines, bad_texts), dict_size),
        )

    def savings(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the bytes saved on each full text by using the good dictionary over the bad one."""
        compressed_sizes = []
        for dict_data in (self.bad, self.good):
            dictionary = zstandard.ZstdCompressionDict(dict_data)
            compressor = zstandard.ZstdCompressor(
                COMPRESSION_LEVEL, dictionary, write_dict_id=False
            )
            compressed_sizes.append(
                [
                    sum(map(len, map(compressor.compress, _split_windows(text))))
                    for text in texts
                ]
            )
        return np.subtract(*compressed_sizes, dtype=np.float64)


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries and an isotonic calibration curve mapping savings per byte to P(good)."""

    dictionaries: Dictionaries
    typical_margin: float
    margins: np.ndarray
    probabilities: np.ndarray

    def score(self, texts: pa.Array) -> np.ndarray:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        margins = _compute_margins(
            self.dictionaries.savings(encoded), encoded, self.typical_margin
        )
        return np.interp(margins, self.margins, self.probabilities)


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    *,
    bound: SampleLimits = SampleLimits(10_000, 32 << 20),
    dictionary_bytes: int = 110 << 10,
) -> QualityModel:
    """Fit a quality model on a sample from :func:`sample_labelled_docs`, limited by ``bound``.

    Only texts and labels are used. The calibration curve is fitted by isotonic regression on
    out-of-fold compression savings. If either class is missing, the model predicts the smoothed
    fraction of good texts for every input, which is 0.5 if there are no labels.
    """
    sample_df = sample_labelled_docs(docs, labels, label, bound).coalesce(
        SAMPLE_FETCHES
    )
    rows = sorted(
        (row.draw, row.text.encode(), row.label) for row in sample_df.toLocalIterator()
    )
    texts = np.array([text for _, text, _ in rows], object)
    is_good = np.array([label_value for _, _, label_value in rows], bool)
    if is_good.all() or not is_good.any():
        base_rate = (is_good.sum() + 1) / (len(is_good) + 2)
        return QualityModel(
            Dictionaries(b"", b""), 0.0, np.zeros(1), np.array([base_rate])
        )

    lengths = np.array([len(text) for text in texts])
    min_class_bytes = int(min(lengths[is_good].sum(), lengths[~is_good].sum()))
    max_dict_size = max(
        min_class_bytes // TEXT_PER_DICTIONARY_BYTE, MIN_DICTIONARY_BYTES
    )
    dict_size = min(dictionary_bytes, max_dict_size)
    folds = np.where(is_good, is_good.cumsum(), (~is_good).cumsum()) % CALIBRATION_FOLDS
    savings = np.zeros(len(texts))
    for fold in range(CALIBRATION_FOLDS):
        held_out = folds == fold
        savings[held_out] = Dictionaries.train(
            texts[~held_out], is_good[~held_out], dict_size
        ).savings(texts[held_out])
    typical_margin = float(np.median(savings / np.maximum(lengths, 1)))
    calibration_curve = _fit_isotonic_curve(
        _compute_margins(savings, texts, typical_margin), is_good
    )
    return QualityModel(
        Dictionaries.train(texts, is_good, dict_size),
        typical_margin,
        *calibration_curve,
    )


def score_quality(docs: DataFrame, model: QualityModel) -> Column:
    """Return the probability that each ``text`` in ``docs`` is high quality, without a shuffle.

    Long texts are scored across all their windows. A null or empty text gets the score of the
    typical margin. Only ``text`` is read, so null ids, duplicate rows and column name collisions
    have no effect, and identical texts get identical scores.
    """
    return apply_text_udf(docs.sparkSession, QualityModel.score, model, "double")


def _split_windows(text: bytes) -> list[bytes]:
    return [
        text[start : start + WINDOW_BYTES]
        for start in range(0, len(text), WINDOW_BYTES)
    ]


def _compute_margins(
    savings: np.ndarray, texts: Sequence[bytes], typical_margin: float
) -> np.ndarray:
    lengths = np.fromiter(map(len, texts), np.int64)
    return (savings + PRIOR_BYTES * typical_margin) / (lengths + PRIOR_BYTES)


def _train_dictionary(texts: Iterable[bytes], dict_size: int) -> bytes:
    """Train a dictionary, falling back to the raw text if there is too little training data."""
    windows = [window for text in texts for window in _split_windows(text)]
    np.random.default_rng(0).shuffle(windows)
    try:
        return zstandard.train_dictionary(
            dict_size, windows, k=64, d=6, level=COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        return b"".join(windows)[:dict_size]


def _fit_isotonic_curve(
    margins: np.ndarray, is_good: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic regression by pooling adjacent violators (PAVA) and return its breakpoints.

    The targets are smoothed as in Platt scaling, so that no score is exactly 0 or 1.
    """
    n_good, n_bad = is_good.sum(), (~is_good).sum()
    targets = np.where(is_good, (n_good + 1) / (n_good + 2), 1 / (n_bad + 2))
    unique_margins, inverse_idx, counts = np.unique(
        margins, return_inverse=True, return_counts=True
    )
    steps = []
    for high, total, count in zip(
        unique_margins, np.bincount(inverse_idx, targets), counts
    ):
        low = high
        while steps and steps[-1][2] / steps[-1][3] >= total / count - 1e-12:
            low, _, prev_total, prev_count = steps.pop()
            total = total + prev_total
            count = count + prev_count
        steps.append((low, high, total, count))
    step_array = np.array(steps)
    return step_array[:, :2].ravel(), np.repeat(step_array[:, 2] / step_array[:, 3], 2)
