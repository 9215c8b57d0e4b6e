"""Detect distribution drift between recent reviews and the historical training data."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    count_if,
    isnotnull,
    lit,
    ln,
    try_element_at,
)

from starsift.functions.literals import complex_literal
from starsift.operators.quantiles import discrete_quantile, rank_values
from starsift.runtime import cut_lineage
from starsift.schema import NUMERIC_COLUMNS

DRIFT_COLUMNS = (*NUMERIC_COLUMNS, "review_length")


def distribution_drift(
    history: DataFrame,
    recent: DataFrame,
    columns: Sequence[str] = DRIFT_COLUMNS,
    bins: int = 10,
) -> DataFrame:
    """Bin both DataFrames by the quantiles of ``history`` and compute each column's drift.

    ``up_to`` is a bin's inclusive upper bound; the last bin is unbounded. ``drift`` is the
    column's population stability index (PSI): by convention, below 0.1 is stable and above
    0.25 calls for retraining. Counts are smoothed by adding 0.5 to keep the PSI finite.
    """
    combined = history.select(*columns, lit(False).alias("recent")).union(
        recent.select(*columns, lit(True))
    )
    value_counts = cut_lineage(
        combined.unpivot("recent", list(columns), "field", "value")
        .filter(isnotnull("value"))
        .groupBy("field", "value")
        .agg(
            count_if(~col("recent")).alias("count"), count_if("recent").alias("recent")
        )
    )
    value = col("value")
    cut_points = array(
        *[discrete_quantile(value, Fraction(i, bins)) for i in range(1, bins)]
    )
    edges_by_field = dict(
        rank_values(value_counts, ["value"], ["field"])
        .groupBy("field")
        .agg(cut_points)
        .collect()
    )
    bin_edges = try_element_at(
        complex_literal(edges_by_field, "map<string,array<double>>"), "field"
    )
    upper_bound = array_min(F.filter(bin_edges, lambda edge: edge >= value))
    bin_counts = value_counts.groupBy("field", upper_bound.alias("up_to")).agg(
        F.sum("count").alias("history_rows"), F.sum("recent").alias("recent_rows")
    )
    field_window = Window.partitionBy("field")

    def smoothed_share(count_column: str) -> Column:
        return (col(count_column) + 0.5) / F.sum(col(count_column) + 0.5).over(
            field_window
        )

    expected = smoothed_share("history_rows")
    actual = smoothed_share("recent_rows")
    psi_terms = bin_counts.withColumn(
        "drift", (actual - expected) * ln(actual / expected)
    )
    return psi_terms.withColumn("drift", F.sum("drift").over(field_window))
