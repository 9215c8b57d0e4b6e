"""Labelled documents for the classifiers: held-out folds and a bounded training sample."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    crc32,
    octet_length,
    when,
    xxhash64,
)

from starsift.llm.tasks import sanitized_text
from starsift.runtime import cut_lineage


@dataclass(frozen=True)
class Fold:
    """A hash-based fold: the documents where ``crc32(doc_id as string) % modulus == remainder``."""

    modulus: int
    remainder: int

    def holds(self) -> Column:
        """Return a predicate for fold membership, which is false for a null ``doc_id``."""
        return (crc32(col("doc_id").cast("string")) % self.modulus).eqNullSafe(
            self.remainder
        )


@dataclass(frozen=True)
class SampleLimits:
    """Maximum document count and total text bytes of a classifier's training sample."""

    documents: int = 20_000
    text_bytes: int = 64 << 20


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, limits: SampleLimits
) -> DataFrame:
    """Sample distinct texts within ``limits``, with a boolean ``label`` and a hash key (``draw``).

    Labels other than 0 and 1, and those with a null or unknown ``doc_id``, are ignored. Texts are
    deduplicated so that a large group of duplicates cannot dominate. Conflicting labels are
    resolved by majority vote, with ties going to 1. Texts larger than 1/16 of the byte limit are
    excluded, and no text is truncated.
    """
    sampled_labels = (
        labels.select("doc_id", col(label_col).cast("double").alias("label"))
        .filter(col("label").isin(0, 1))
        .join(docs.select("doc_id").distinct(), "doc_id", "semi")
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
        .orderBy(xxhash64("doc_id"))
        .limit(limits.documents)
    )
    texts = cut_lineage(
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy(sanitized_text())
        .agg((avg("label") >= 0.5).alias("label"))
        .withColumns({"draw": xxhash64("text"), "bytes": octet_length("text")})
        .filter(col("bytes") <= limits.text_bytes // 16)
    )
    hash_cutoff = (
        texts.select("draw", "bytes")
        .orderBy("draw")
        .limit(limits.documents)
        .withColumn("total", F.sum("bytes").over(Window.orderBy("draw")))
        .agg(F.max(when(col("total") <= limits.text_bytes, col("draw"))))
        .first()[0]
    )
    return texts.filter(col("draw") <= hash_cutoff).drop("bytes")
