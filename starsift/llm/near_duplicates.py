"""Clustering and removal of exact and near-duplicate texts.

Documents with identical shingle sets are deduplicated first, so that any number of exact
duplicates costs only one row in the Hamming join.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    equal_null,
    isnotnull,
    lit,
    min_by,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from starsift.llm.components import connected_components, with_component
from starsift.llm.hamming_join import SKETCH_SCHEMA, HammingJoin
from starsift.llm.joins import broadcast_if_small, row_digest
from starsift.llm.signatures import MultiIndex
from starsift.llm.tasks import select_id_and_text, map_batches
from starsift.runtime import cut_lineage


def cluster_near_duplicates(
    docs: DataFrame,
    *,
    similarity: float = 0.75,
    shingle_words: int = 5,
    index: MultiIndex | None = None,
    block_rows: int = 1024,
) -> DataFrame:
    """Cluster documents, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Texts are split on ASCII whitespace, with A-Z lowercased. Documents are linked if the Jaccard
    similarity of their shingle sets is at least ``similarity``. ``component_id`` is the minimum id
    in the connected component, and that document is kept. Every match within the Hamming radius of
    ``index`` is found. By default, the false negative rate is 1 in 10,000 for pairs right at the
    threshold, and far lower for more similar pairs. ``block_rows`` controls task size and does not
    affect the result.

    Null, empty and blank texts have no shingles and no edges, and texts may have any length. Each
    input row produces one output row. Rows that share an id are treated as one document with the
    edges of all its texts. A row with a null id has no edges and a null component, and is kept.
    Other columns are ignored, and empty input gives an empty result.
    """
    hamming_join = HammingJoin(
        index or MultiIndex.for_similarity(similarity),
        Fraction(similarity).limit_denominator(10**6),
        shingle_words,
        block_rows,
    )
    texts = select_id_and_text(docs).withColumn("text_hash", xxhash64("text"))
    sketches = cut_lineage(map_batches(texts, hamming_join.sketch, SKETCH_SCHEMA))
    valid_sketches = sketches.filter(isnotnull("doc_id") & (col("n_shingles") > 0))
    first_doc = F.min(struct("doc_id", "text_hash", "n_shingles", "signature")).alias(
        "first"
    )
    sets = cut_lineage(
        valid_sketches.groupBy("digest")
        .agg(first_doc, count("*").alias("copies"))
        .select(
            "digest", "copies", "first.*", monotonically_increasing_id().alias("set_id")
        )
    )
    representatives = sets.filter(col("copies") > 1).select(
        "digest", col("doc_id").alias("b")
    )
    exact_edges = valid_sketches.select("digest", col("doc_id").alias("a")).join(
        representatives, "digest"
    )
    components = connected_components(
        hamming_join.links(sets, texts).union(exact_edges.select("a", "b"))
    )
    return with_component(sketches.select("doc_id", "n_shingles"), components).select(
        "doc_id",
        "n_shingles",
        col("component").alias("component_id"),
        equal_null("doc_id", "component").alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` marked as ``kept`` in ``clusters``, with all their columns.

    Rows that share a kept id are deduplicated to the one whose text sorts first. Ties are broken
    by a digest of the whole row, so the result is deterministic across task retries and
    partitionings. All rows with a null id are kept.
    """
    flagged_ids = cut_lineage(
        clusters.filter(isnotnull("doc_id"))
        .groupBy(col("doc_id").alias("id"), "kept")
        .count()
        .filter(~col("kept") | (col("count") > 1))
    )
    unique_rows = docs.join(
        broadcast_if_small(flagged_ids), docs["doc_id"] == flagged_ids["id"], "anti"
    )
    duplicate_ids = flagged_ids.filter("kept").select(col("id").alias("doc_id"))
    if duplicate_ids.isEmpty():
        return unique_rows
    sort_key = struct(coalesce("text", lit("")), row_digest(struct("*")))
    first_row = min_by(struct("*"), sort_key).alias("row")
    duplicate_rows = docs.join(broadcast_if_small(duplicate_ids), "doc_id", "semi")
    return unique_rows.unionByName(
        duplicate_rows.groupBy("doc_id").agg(first_row).select("row.*")
    )
