"""Queries that apply each operator to a full table, with the signature ``(spark, data_dir)``.

``data_dir`` contains ``documents.parquet``, ``embeddings.parquet`` and ``labels.parquet``.
Tokenizer files are loaded from the directory set by ``TOKENIZER_DIR``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit, octet_length

from starsift.llm.labels import Fold
from starsift.llm.language_model import fit_language_model, score_documents
from starsift.llm.mixing import mix_sources, compute_sampling_rates
from starsift.llm.near_duplicates import cluster_near_duplicates
from starsift.llm.neighbour_search import find_nearest_neighbours
from starsift.llm.packing import tokenize_and_split, pack_pieces
from starsift.llm.quality import fit_quality, score_quality
from starsift.llm.records import read_records, write_records
from starsift.llm.token_counts import compile_tokenizer, count_tokens
from starsift.llm.tokens import TOKEN_ID_DTYPE, TokenEncoder, get_tokenizer_path
from starsift.llm.toxicity import fit_toxicity, score_toxicity
from starsift.llm.vector_duplicates import cluster_vector_duplicates
from starsift.llm.vector_index import build_index
from starsift.runtime import scratch_folder, ensure_min_partitions

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
TOKEN_LIMIT = 1024

TOXICITY_HOLD_OUT = Fold(5, 0)
QUALITY_HOLD_OUT = Fold(3, 1)
LANGUAGE_HOLD_OUT = Fold(10, 0)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours (Euclidean) of each vector whose id is divisible by 100."""
    embeddings_df = _read_table(spark, data_dir, "embeddings")
    neighbours_df = find_nearest_neighbours(
        build_index(embeddings_df), embeddings_df.filter(col("vec_id") % 100 == 0)
    )
    return neighbours_df.orderBy("query_id", "rank")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and byte-level tokens per document, and flag documents over ``TOKEN_LIMIT``."""
    tokenizer = compile_tokenizer(get_tokenizer_path(BYTE_TOKENIZER))
    return count_tokens(_read_texts(spark, data_dir), tokenizer).select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic, holding out a fifth of the labels."""
    docs = _read_texts(spark, data_dir)
    labels = load_training_labels(spark, data_dir, TOXICITY_HOLD_OUT)
    return _predict_labels(
        docs, score_toxicity(docs, fit_toxicity(docs, labels)), TOXICITY_HOLD_OUT
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, holding out a third of the labels."""
    docs = _read_texts(spark, data_dir)
    labels = load_training_labels(spark, data_dir, QUALITY_HOLD_OUT)
    return _predict_labels(
        docs, score_quality(docs, fit_quality(docs, labels)), QUALITY_HOLD_OUT
    )


def text_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at Jaccard similarity >= 0.75 over five-word shingles."""
    return cluster_near_duplicates(_read_texts(spark, data_dir))


def vector_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's neighbour count and duplicate cluster at cosine similarity >= 0.95."""
    return cluster_vector_duplicates(_read_table(spark, data_dir, "embeddings"))


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability, holding out a tenth of the documents from training."""
    docs = _read_texts(spark, data_dir)
    held_out = LANGUAGE_HOLD_OUT.holds()
    model = fit_language_model(docs.filter(~held_out))
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece with its token id checksum and its position in a packed sequence."""
    pieces_df = tokenize_and_split(
        _read_texts(spark, data_dir), TokenEncoder(get_tokenizer_path(WORD_TOKENIZER))
    )
    return pack_pieces(pieces_df.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size."""
    docs = _read_table(spark, data_dir, "documents")
    return mix_sources(docs, compute_sampling_rates(docs))


def token_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all documents through binary records and return their token counts and checksums."""
    records_dir = scratch_folder(spark, "records")
    encoder = TokenEncoder(get_tokenizer_path(BYTE_TOKENIZER))
    write_records(_read_table(spark, data_dir, "documents"), encoder, records_dir)
    n_tokens = (octet_length("ids") / TOKEN_ID_DTYPE.itemsize).cast("long")
    return read_records(spark, records_dir).select(
        "doc_id", "start", n_tokens.alias("n_tokens"), crc32("ids").alias("ids_crc32")
    )


def load_training_labels(
    spark: SparkSession, data_dir: str, hold_out: Fold
) -> DataFrame:
    """Load the labels, excluding the held-out fold."""
    return _read_table(spark, data_dir, "labels").filter(~hold_out.holds())


def _predict_labels(docs: DataFrame, score: Column, hold_out: Fold) -> DataFrame:
    scored_df = docs.select(
        "doc_id", hold_out.holds().alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def _read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_partitions(
        _read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
