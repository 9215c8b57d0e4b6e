"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. Every stage except the last preserves the
document schema and ids. Null and empty texts are scored like any other and packed as an end token.
Rows with duplicate ids are collapsed during near-duplicate removal. Extra columns pass through
regardless of name, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from starsift.llm.mixing import mix_sources, compute_sampling_rates
from starsift.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from starsift.llm.packing import tokenize_and_split, pack_pieces
from starsift.llm.quality import fit_quality, score_quality
from starsift.llm.queries import (
    QUALITY_HOLD_OUT,
    TOXICITY_HOLD_OUT,
    WORD_TOKENIZER,
    load_training_labels,
)
from starsift.llm.tokens import TokenEncoder, get_tokenizer_path
from starsift.llm.toxicity import fit_toxicity, score_toxicity
from starsift.runtime import scratch_folder, ensure_min_partitions
from starsift.sources.files import FileSystem
from starsift.sources.tables import write_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with a toxicity score below 0.5."""
    model = fit_toxicity(docs, load_training_labels(spark, sf_dir, TOXICITY_HOLD_OUT))
    return docs.filter(score_toxicity(docs, model) < 0.5)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with a quality score of at least 0.5."""
    model = fit_quality(docs, load_training_labels(spark, sf_dir, QUALITY_HOLD_OUT))
    return docs.filter(score_quality(docs, model) >= 0.5)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the lowest id in each cluster."""
    return drop_near_duplicates(
        docs, cluster_near_duplicates(ensure_min_partitions(docs))
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size."""
    return mix_sources(docs, compute_sampling_rates(docs), annotate=False)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and split documents, then assign each piece a position in a 2,048-token sequence."""
    pieces = tokenize_and_split(
        ensure_min_partitions(docs), TokenEncoder(get_tokenizer_path(WORD_TOKENIZER))
    )
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("near_duplicates", drop_copies),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's output is written as Parquet to a new directory under ``spark.checkpoint.dir`` and
    read back, so losing an executor never recomputes an earlier stage. Each intermediate table is
    deleted once the next one is complete.
    """
    checkpoint_dir = scratch_folder(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    previous_stage = None
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{checkpoint_dir}/{name}")
        if previous_stage:
            FileSystem(spark, checkpoint_dir).discard(
                f"{checkpoint_dir}/{previous_stage}"
            )
        previous_stage = name
    return docs
