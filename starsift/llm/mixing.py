"""Mix sources to target weights by Poisson resampling, using only DataFrame functions."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    broadcast,
    ceil,
    coalesce,
    col,
    element_at,
    explode,
    floor,
    greatest,
    least,
    lit,
    octet_length,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from starsift.functions.draws import DEFAULT_SEED
from starsift.llm.joins import row_digest
from starsift.operators.joins import is_broadcastable, join_null_safe
from starsift.runtime import cut_lineage, create_small_dataframe

MAX_BROADCAST_BYTES = 32 << 20
MAX_COPIES_PER_TASK_ROW = 1024

# Truncate the Poisson distribution this many standard deviations from the mean, plus twice as many
# counts in the upper tail. The omitted probability is about the resolution of a 53-bit uniform draw.
TAIL_STDDEVS = 9


def compute_sampling_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    temperature: float = 2.0,
    epochs: float = 1.0,
    size: Column | None = None,
) -> DataFrame:
    """Return the ``size``, target ``share`` and required sampling ``rate`` for each ``source``.

    Shares are proportional to ``weights`` if given (unlisted sources get 0), and otherwise to
    ``size ** (1 / temperature)``. They are normalised over sources with a positive size, and the
    mix is ``epochs`` times as large as the corpus. ``size`` measures a document, and defaults to
    its UTF-8 byte length plus one for end-of-text, so a null or empty text has size 1. A null
    source is treated as its own source.
    """
    if not all(0 <= value < math.inf for value in [epochs, *(weights or {}).values()]):
        raise ValueError("Weights and epochs must be finite and not negative")
    if not temperature > 0:
        raise ValueError("The temperature must be positive")
    size = coalesce(octet_length("text"), lit(0)) + 1 if size is None else size
    sources = docs.groupBy("source").agg(F.sum(size).cast("double").alias("size"))
    if weights is None:
        sources = sources.withColumn("weight", F.pow("size", 1 / temperature))
    else:
        weight_rows = [
            {"source": source, "weight": weight} for source, weight in weights.items()
        ]
        targets = create_small_dataframe(
            docs.sparkSession, weight_rows, "source string, weight double"
        )
        sources = join_null_safe(sources, broadcast(targets), ["source"], "left")
    weight = coalesce(when(col("size") > 0, col("weight")), lit(0.0))
    sources = cut_lineage(sources.withColumn("weight", weight))

    total_size, total_weight = sources.agg(F.sum("size"), F.sum("weight")).first()
    share = col("weight") / (total_weight or 1.0)
    rate = when(
        share > 0, share * epochs * (total_size or 0.0) / col("size")
    ).otherwise(0.0)
    return sources.select("source", "size", share.alias("share"), rate.alias("rate"))


def mix_sources(
    docs: DataFrame,
    rates: DataFrame,
    *,
    seed: int = DEFAULT_SEED,
    annotate: bool = True,
) -> DataFrame:
    """Replicate each document by a Poisson-distributed count with its source's ``rate`` as mean.

    The output is globally sorted by a random key. ``annotate`` adds that key as ``shuffle_key``,
    along with a zero-based ``copy`` index. Counts and order depend only on the seed, ``doc_id``,
    ``source`` and ``text``, so the mix is deterministic across task retries and partitionings. A
    hot source never lands in a single task.

    Null ids, null or empty texts and null sources are sampled normally, and sources without a rate
    are dropped. Exact duplicate rows are sampled independently, while rows that differ only in
    other columns share a random draw. Those columns pass through regardless of type, but any whose
    names clash with the added columns are replaced. Empty input gives an empty result.
    """
    fields = [
        coalesce(col(name).cast("string"), lit("")) for name in ("doc_id", "source")
    ]
    annotations = ["copy", "shuffle_key"] if annotate else []
    key = xxhash64(lit(seed), *fields, "text").alias("key")
    rows = docs.drop(*annotations).select(
        struct("*").alias("row"), "doc_id", "source", key
    )
    pmf_tables = cut_lineage(_build_poisson_tables(rates))
    table_bytes = 8 * F.size("masses") + coalesce(octet_length("source"), lit(0))
    max_copies_expr = F.max(col("least") + F.size("masses"))
    total_bytes, max_copies = pmf_tables.agg(
        F.sum(table_bytes), max_copies_expr
    ).first()
    if (total_bytes or 0) <= MAX_BROADCAST_BYTES:
        pmf_tables = broadcast(pmf_tables)

    draw = shiftrightunsigned("key", 11) / float(1 << 53)
    rows_with_counts = join_null_safe(
        _with_distinct_keys(rows), pmf_tables, ["source"]
    ).select(
        "row", "key", (col("least") + _inverse_cdf(col("masses"), draw)).alias("count")
    )
    return (
        _replicate_rows(rows_with_counts, max_copies or 0)
        .select("row", "copy", xxhash64("key", "copy").alias("shuffle_key"))
        .orderBy("shuffle_key")
        .select("row.*", *annotations)
    )


def _build_poisson_tables(rates: DataFrame) -> DataFrame:
    """Build each source's Poisson PMF (``masses``), starting at the count ``least``.

    Uses the ratios of consecutive probabilities, because ``exp(-rate)`` underflows for large rates.
    """
    rate = col("rate")
    half_width = TAIL_STDDEVS * sqrt("rate")
    min_count = greatest(floor(rate - half_width), lit(0))
    unnormalised_pmf = aggregate(
        sequence(min_count + 1, ceil(rate + half_width) + 2 * TAIL_STDDEVS),
        array(lit(1.0)),
        lambda acc, count: array_append(acc, element_at(acc, -1) * rate / count),
    )
    pmf = aggregate(
        "relative",
        lit(0.0),
        lambda total, mass: total + mass,
        lambda total: transform("relative", lambda mass: mass / total),
    )
    return (
        rates.filter(rate > 0)
        .select("source", min_count.alias("least"), unnormalised_pmf.alias("relative"))
        .select("source", "least", pmf.alias("masses"))
    )


def _inverse_cdf(pmf: Column, draw: Column) -> Column:
    """Return the first index at which the cumulative probability exceeds ``draw``."""

    def step(acc: Column, mass: Column) -> Column:
        index = acc["passed"] + (acc["left"] >= mass).cast("int")
        return struct((acc["left"] - mass).alias("left"), index.alias("passed"))

    initial = struct(draw.alias("left"), lit(0).alias("passed"))
    return aggregate(pmf, initial, step)["passed"]


def _with_distinct_keys(rows: DataFrame) -> DataFrame:
    """Assign a new ``key`` to each duplicate of a row after its first occurrence.

    Duplicate rows share an id, so the ids alone determine which rows, if any, need grouping.
    """

    def rekey_duplicates(df: DataFrame) -> DataFrame:
        key = when(col("copy") > 0, xxhash64("copy", "key")).otherwise(col("key"))
        grouped = df.groupBy(
            "doc_id", "source", "key", row_digest(col("row")).alias("digest")
        )
        rows_with_counts = grouped.agg(
            F.first("row").alias("row"), F.count("*").alias("count")
        )
        return (
            _replicate_rows(rows_with_counts, max_copies)
            .withColumn("key", key)
            .select(*rows.columns)
        )

    duplicate_ids = cut_lineage(rows.groupBy("doc_id").count().filter(col("count") > 1))
    max_copies = duplicate_ids.agg(F.max("count")).first()[0]
    if max_copies is None:
        return rows
    if not is_broadcastable(duplicate_ids):
        return rekey_duplicates(rows)
    unique_rows, duplicate_rows = (
        join_null_safe(rows, broadcast(duplicate_ids), ["doc_id"], how)
        for how in ("anti", "semi")
    )
    return unique_rows.union(rekey_duplicates(duplicate_rows))


def _replicate_rows(rows: DataFrame, max_copies: int) -> DataFrame:
    """Replicate each row ``count`` times, indexed by ``copy``, splitting large counts over tasks."""
    rows = rows.filter(col("count") > 0)
    first = lit(0)
    last = col("count") - 1
    if max_copies > MAX_COPIES_PER_TASK_ROW:
        chunk_starts = explode(
            sequence(first, last, lit(MAX_COPIES_PER_TASK_ROW).cast("long"))
        )
        rows = rows.withColumn("first", chunk_starts).repartition("key", "first")
        first = col("first")
        last = least(last, first + MAX_COPIES_PER_TASK_ROW - 1)
    return rows.withColumn("copy", explode(sequence(first, last)))
