"""Document log-likelihoods under a unigram model and a recurrent model.

Both are distributions over the distinct training tokens plus an out-of-vocabulary (OOV) word. The
recurrent model gives each frequent word its own token and hashes all others into buckets. A
bucket's probability is split by exact counts among its words and one OOV word of its own, so the
two scores are directly comparable.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
    pmod,
    shiftright,
    when,
    xxhash64,
)

from starsift.functions.draws import DEFAULT_SEED
from starsift.llm.arrays import (
    EncodedWords,
    chunk_rows,
    lengths_to_offsets,
    row_sums,
    split_words,
    to_lists,
)
from starsift.llm.gru import END, OTHER, Gru
from starsift.llm.tasks import (
    Batches,
    Columns,
    select_id_and_text,
    map_batches,
    text_batches,
)
from starsift.runtime import cut_lineage

SMOOTHING = 0.1

# The end-of-text token is counted as the empty string, which never occurs as a word.
END_WORD = ""

# Limits on the word counts broadcast to every worker. Other counts are looked up with a join.
MAX_COMMON_WORDS = 1 << 19
MAX_COMMON_WORD_BYTES = 40

# The bucket count is this factor times sqrt(number of hashed words), so it grows with the corpus.
BUCKETS_PER_ROOT = 4

# Weights are averaged in blocks of this size to spread the aggregation across tasks.
AVERAGING_BLOCK_SIZE = 512

# Larger batches repeat fewer words across batches, and fill more lanes alongside their longest text.
BATCH_BYTES = 8 << 20

PARTIAL_SCHEMA = "doc_id long, n_tokens long, n_common long, log_counts double, gain double, rare array<string>"


@dataclass(frozen=True)
class Alphabet:
    """The network's token ids: end-of-text, hash ``buckets`` and the ``predicted`` words."""

    predicted: pa.Array
    buckets: int

    def encode(self, words: pa.Array) -> np.ndarray:
        indices = pc.index_in(words, self.predicted).fill_null(-1).to_numpy()
        rare_words = (
            words.filter(indices < 0)
            .cast(pa.large_binary())
            .to_numpy(zero_copy_only=False)
        )
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, rare_words), np.uint64)
        tokens = indices + OTHER + self.buckets
        tokens[indices < 0] = OTHER + hashes % self.buckets
        return tokens


@dataclass(frozen=True)
class Vocabulary:
    """Common words and their counts, most frequent first, plus the network and its alphabet."""

    words: pa.Array
    counts: np.ndarray
    texts: int
    alphabet: Alphabet
    network: Gru

    def tokens(self, words: EncodedWords) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's token ids, including the end-of-text token, and their offsets."""
        distinct_ids = self.alphabet.encode(words.distinct)
        tokens = np.insert(distinct_ids[words.codes], words.offsets[1:], END)
        return tokens, words.offsets + np.arange(len(words.offsets))


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model: per-token ``counts``, total and distinct token counts, and the network."""

    counts: DataFrame
    train_tokens: int
    distinct_tokens: int
    vocabulary: Broadcast
    weights: np.ndarray


def fit_language_model(
    docs: DataFrame,
    *,
    predicted_words: int = 4096,
    hidden: int = 16,
    window: int = 24,
    learning_rate: float = 0.02,
    merges: int = 4,
    seed: int = DEFAULT_SEED,
) -> LanguageModel:
    """Count all tokens in ``docs`` and train the network on them for one epoch.

    Texts are split on ASCII whitespace, with A-Z lowercased and an end-of-text token appended.
    Documents are hashed into ``merges`` shards, each twice as large as the previous one. For each
    shard, every task trains a replica of the network with backpropagation truncated to ``window``
    tokens, and the replicas are averaged. The network, unlike the counts, therefore depends on
    the partitioning.

    The top ``predicted_words`` words each get their own token. All others, including OOV words,
    are hashed into buckets, whose number grows with the vocabulary size. Words in the same bucket
    share their context.

    Null text is treated as empty, and duplicate rows count each time. With no documents, every
    token has probability 1 in both models.
    """
    texts = select_id_and_text(docs)
    partial_counts = map_batches(
        texts.select("text"), _count_words, "word string, count long"
    )
    counts = cut_lineage(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    n_tokens, n_distinct, n_texts, common_words = _summarise_counts(counts)

    words = common_words["word"].combine_chunks()
    frequencies = common_words["count"].to_numpy()
    top_counts = frequencies[:predicted_words]
    n_hashed_words = n_distinct - bool(n_texts) - len(top_counts)
    n_buckets = max(math.ceil(BUCKETS_PER_ROOT * math.sqrt(n_hashed_words)), 1)
    # Use take(): a slice would be serialised with the buffers of all common words.
    alphabet = Alphabet(words.take(np.arange(len(top_counts))), n_buckets)
    smoothed_counts = (
        np.concatenate([[n_texts], _bucket_counts(counts, alphabet), top_counts])
        + SMOOTHING
    )
    network = Gru(
        smoothed_counts / smoothed_counts.sum(), hidden, window, learning_rate
    )
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(
        Vocabulary(words, frequencies, n_texts, alphabet, network)
    )

    weights = network.initial_vector(seed)
    shard_key = pmod(xxhash64(lit(seed), "doc_id"), lit(2**merges - 1)) + 1
    for shard_index in range(merges if n_tokens else 0):
        shard = texts.filter(shiftright(shard_key, shard_index) == 1).select("text")
        weights = _train_and_average(shard, broadcast_vocab, weights)
    return LanguageModel(counts, n_tokens, n_distinct, broadcast_vocab, weights)


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` per document.

    Scores are log10 probabilities of the full text, including the end-of-text token.
    ``base_score`` uses the unigram model with additive smoothing of 0.1, and ``score`` uses the
    recurrent model, whose hidden state carries across the whole text. ``n_known`` counts the
    tokens seen in training. Texts are not shuffled; only their rare words are, to join the counts.

    A null or empty text consists of just the end-of-text token. Each input row produces one output
    row, even with a null or duplicate id. Other columns are ignored, and empty input gives an
    empty result.
    """
    broadcast_vocab = model.vocabulary
    weights = model.weights
    total = _smoothed_total(model.train_tokens, model.distinct_tokens)

    def score_batches(batches: Batches) -> Iterator[Columns]:
        vocabulary = broadcast_vocab.value
        log_counts = np.append(np.log10(vocabulary.counts + SMOOTHING), 0.0)
        log_end = math.log10(vocabulary.texts + SMOOTHING) if vocabulary.texts else 0.0
        # The network's normaliser includes one OOV word per bucket; the base score's has only one.
        log_correction = math.log1p(
            SMOOTHING * (vocabulary.alphabet.buckets - 1) / total
        )
        log_unigram = vocabulary.network.log_unigram + log_correction
        for batch in text_batches(batches, BATCH_BYTES):
            words = split_words(batch["text"])
            tokens, offsets = vocabulary.tokens(words)
            gru_log_probs = vocabulary.network.log_likelihoods(weights, tokens, offsets)
            unigram_log_probs = row_sums(log_unigram[tokens], offsets)
            indices = (
                pc.index_in(words.distinct, vocabulary.words).fill_null(-1).to_numpy()
            )
            is_rare = (indices < 0)[words.codes]
            n_rare = row_sums(is_rare, words.offsets)
            yield {
                "doc_id": batch["doc_id"],
                "n_tokens": np.diff(offsets),
                "n_common": np.diff(words.offsets) - n_rare + (vocabulary.texts > 0),
                "log_counts": row_sums(log_counts[indices][words.codes], words.offsets)
                + log_end,
                "gain": (gru_log_probs - unigram_log_probs) / math.log(10),
                "rare": to_lists(
                    words.distinct.take(words.codes[is_rare]),
                    lengths_to_offsets(n_rare),
                ),
            }

    partial_scores = map_batches(
        select_id_and_text(docs), score_batches, PARTIAL_SCHEMA
    )
    partial_scores = cut_lineage(
        partial_scores.withColumn("row", monotonically_increasing_id())
    )
    rare_scores = (
        partial_scores.select("row", explode("rare").alias("word"))
        .join(model.counts, "word")
        .groupBy("row")
        .agg(
            count("*").alias("n_seen"),
            F.sum(log10(col("count") + SMOOTHING)).alias("seen"),
        )
    )
    n_known = col("n_common") + col("n_seen")
    base_score = (
        col("log_counts")
        + col("seen")
        + (col("n_tokens") - n_known) * math.log10(SMOOTHING)
        - col("n_tokens") * math.log10(total)
    )
    return (
        partial_scores.join(rare_scores, "row", "left")
        .fillna({"n_seen": 0, "seen": 0.0})
        .select(
            "doc_id",
            "n_tokens",
            n_known.alias("n_known"),
            base_score.alias("base_score"),
            (base_score + col("gain")).alias("score"),
        )
    )


def _smoothed_total(tokens: int, n_distinct: int) -> float:
    return tokens + SMOOTHING * (n_distinct + 1)


def _count_words(batches: Batches) -> Iterator[Columns]:
    for batch in text_batches(batches, BATCH_BYTES):
        words = split_words(batch["text"])
        yield {"word": words.distinct, "count": np.bincount(words.codes)}
        yield {"word": [END_WORD], "count": [batch.num_rows]}


def _bucket_counts(counts: DataFrame, alphabet: Alphabet) -> np.ndarray:
    """Sum the smoothed counts of the training words in each hash bucket."""

    def assign_buckets(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            yield {
                "bucket": alphabet.encode(batch["word"]) - OTHER,
                "count": batch["count"],
            }

    bucket_sums = (
        map_batches(
            counts.filter(col("word") != END_WORD),
            assign_buckets,
            "bucket long, count long",
        )
        .filter(col("bucket") < alphabet.buckets)
        .groupBy("bucket")
        .agg((F.sum("count") + SMOOTHING * count("*")).alias("mass"))
        .toArrow()
    )
    smoothed_counts = np.zeros(alphabet.buckets)
    smoothed_counts[bucket_sums["bucket"].to_numpy()] = bucket_sums["mass"].to_numpy()
    return smoothed_counts


def _summarise_counts(counts: DataFrame) -> tuple[int, int, int, pa.Table]:
    """Return the token, distinct token and text counts, and the common words sorted by frequency.

    The frequency cutoff is the lowest power of two that keeps at most ``MAX_COMMON_WORDS`` words.
    """
    magnitude = floor(log2("count"))
    histogram = (
        counts.groupBy(magnitude.alias("magnitude"))
        .agg(
            F.sum("count").alias("tokens"),
            count("*").alias("words"),
            F.sum(when(col("word") == END_WORD, col("count")).otherwise(0)).alias(
                "texts"
            ),
        )
        .collect()
    )
    histogram.sort(reverse=True)
    within_limit = np.cumsum([row.words for row in histogram]) <= MAX_COMMON_WORDS
    cutoff = min(
        (row.magnitude for row, fits in zip(histogram, within_limit) if fits),
        default=64,
    )
    is_common = (magnitude >= cutoff) & octet_length("word").between(
        1, MAX_COMMON_WORD_BYTES
    )
    common_words = counts.filter(is_common).toArrow()
    totals = (
        sum(row[name] for row in histogram) for name in ("tokens", "words", "texts")
    )
    return *totals, common_words.sort_by(
        [("count", "descending"), ("word", "ascending")]
    )


def _train_and_average(
    texts: DataFrame, broadcast_vocab: Broadcast, weights: np.ndarray
) -> np.ndarray:
    """Train one replica per task and average them block by block, weighted by token count."""

    def train_partition(batches: Batches) -> Iterator[Columns]:
        vocabulary = broadcast_vocab.value
        words = (
            split_words(batch["text"]) for batch in text_batches(batches, BATCH_BYTES)
        )
        local_weights, n_tokens = vocabulary.network.train(
            weights, (vocabulary.tokens(w)[0] for w in words)
        )
        if n_tokens:
            offsets, _ = chunk_rows(
                np.array([0, len(local_weights)]), AVERAGING_BLOCK_SIZE
            )
            token_counts = np.full(len(offsets) - 1, float(n_tokens))
            yield {
                "start": offsets[:-1],
                "tokens": token_counts,
                "values": to_lists(local_weights, offsets),
            }

    replicas = map_batches(
        texts, train_partition, "start long, tokens double, values array<double>"
    )
    mean = Summarizer.mean(array_to_vector(col("values")), col("tokens"))
    blocks = sorted(
        replicas.groupBy("start").agg(mean).collect(), key=lambda block: block.start
    )
    if not blocks:
        return weights
    return np.concatenate([values.toArray() for _, values in blocks]).astype(
        weights.dtype
    )
