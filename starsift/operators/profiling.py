"""Summary statistics and distributions of raw reviews. NaN counts as missing throughout."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    floor,
    grouping,
    inline_outer,
    isnotnull,
    least,
    lit,
    max_by,
    negate,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import DoubleType, FloatType, NumericType, StructField

from starsift.functions.dates import extract_year
from starsift.functions.numbers import nan_to_null
from starsift.functions.text import char_count, word_count
from starsift.operators.quantiles import interpolated_quantile, rank_values
from starsift.runtime import cut_lineage, create_small_dataframe

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
HISTOGRAM_BINS = 50


class ValueCounts:
    """Value frequencies for numeric ``fields``, computed with one scan and one shuffle.

    The counts are materialized, so a full report can be built without rescanning the input.
    """

    def __init__(self, rows: DataFrame, fields: Mapping[str, Column | str]):
        numeric_df = rows.select(
            *[nan_to_null(column).alias(name) for name, column in fields.items()]
        )
        unpivoted = numeric_df.unpivot([], None, "field", "value")
        self._counts = cut_lineage(unpivoted.groupBy("field", "value").count())
        non_null_count = when(isnotnull("value"), col("count"))
        field_stats = self._counts.groupBy("field").agg(
            F.sum("count").alias("row_count"),
            coalesce(F.sum(non_null_count), lit(0)).alias("non_null"),
            nan_to_null(
                F.sum(col("value") * col("count")) / F.sum(non_null_count)
            ).alias("mean"),
            F.min("value").alias("min"),
            F.max("value").alias("max"),
        )
        empty_stats = {
            "row_count": 0,
            "non_null": 0,
            "mean": None,
            "min": None,
            "max": None,
        }
        self.figures = {name: {"field": name, **empty_stats} for name in fields}
        self.figures |= {row.field: row.asDict() for row in field_stats.collect()}

    def summary(
        self, fields: Sequence[str], quantiles: Mapping[str, float] | None = None
    ) -> DataFrame:
        """Return the :func:`describe_numeric` statistics and named, interpolated ``quantiles``."""
        value, quantiles = col("value"), quantiles or {}
        field_stats = create_small_dataframe(
            self._counts.sparkSession,
            [self.figures[name] for name in fields],
            "field string, non_null bigint, mean double, min double, max double",
        )
        value_counts = self._counts.filter(
            value.isNotNull() & col("field").isin(*fields)
        )
        ranked = (
            rank_values(value_counts, ["value"], ["field"])
            if quantiles
            else value_counts
        )
        sum_of_squares = F.sum(col("count") * (value - col("mean")) ** 2)
        return (
            ranked.join(broadcast(field_stats), "field")
            .unionByName(field_stats, allowMissingColumns=True)
            .groupBy(*field_stats.columns)
            .agg(
                nan_to_null(
                    sqrt(try_divide(sum_of_squares, col("non_null") - 1))
                ).alias("stddev"),
                *[
                    interpolated_quantile(value, q).alias(name)
                    for name, q in quantiles.items()
                ],
            )
            .withColumnRenamed("non_null", "count")
            .select("field", "count", "mean", "stddev", "min", "max", *quantiles)
        )

    def distribution(self, field: str, data_type: str = "double") -> DataFrame:
        """Count ``reviews`` per ``field`` value, ascending. Missing values form a null group."""
        value = col("value").cast(data_type).alias(field)
        return (
            self._of(field).select(value, col("count").alias("reviews")).orderBy(field)
        )

    def histogram(self, field: str, bins: int = HISTOGRAM_BINS) -> DataFrame:
        """Compute the :func:`histogram` of ``field``."""
        spark = self._counts.sparkSession
        min_value, max_value = self.figures[field]["min"], self.figures[field]["max"]
        if min_value is None:
            return create_small_dataframe(
                spark, [], "bin int, lo double, hi double, reviews bigint"
            )
        if min_value == max_value:
            min_value, max_value = min_value - 0.5, max_value + 0.5
        value_range = max_value - min_value

        def bin_edge(index: Column) -> Column:
            return when(index == bins, max_value).otherwise(
                index * value_range / bins + min_value
            )

        # Multiply before dividing so that an integer exactly on an edge falls in the upper bin.
        bin_index = least(
            floor((col("value") - min_value) * bins / value_range), lit(bins - 1)
        )
        all_bins = spark.range(bins, numPartitions=1).select("id", lit(0))
        binned = (
            self._of(field)
            .dropna()
            .select(bin_index.alias("bin"), "count")
            .union(all_bins)
        )
        bin_col = col("bin")
        return (
            binned.groupBy(bin_col.cast("int").alias("bin"))
            .agg(F.sum("count").alias("reviews"))
            .select(
                "bin",
                bin_edge(bin_col).alias("lo"),
                bin_edge(bin_col + 1).alias("hi"),
                "reviews",
            )
            .orderBy("bin")
        )

    def _of(self, field: str) -> DataFrame:
        return self._counts.filter(col("field") == field)


def column_profile(rows: DataFrame) -> DataFrame:
    """Return ``field``, ``data_type``, ``row_count``, ``non_null`` and ``nulls`` per column."""

    def build_field_stats(field: StructField) -> Column:
        is_float = isinstance(field.dataType, (DoubleType, FloatType))
        return struct(
            lit(field.name),
            lit(field.dataType.simpleString()),
            count("*"),
            count(nan_to_null(field.name) if is_float else field.name),
        )

    aggregated = rows.agg(array(*map(build_field_stats, rows.schema)).alias("figures"))
    exploded = aggregated.select(inline_outer("figures"))
    profile = exploded.toDF("field", "data_type", "row_count", "non_null")
    return profile.withColumn("nulls", col("row_count") - col("non_null"))


def describe_numeric(
    rows: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return ``count``, ``mean``, sample ``stddev``, ``min`` and ``max`` per numeric ``field``."""
    columns = numeric_columns(rows) if columns is None else columns
    return ValueCounts(rows, {name: name for name in columns}).summary(columns)


def describe_quartiles(
    rows: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Extend :func:`describe_numeric` with exact, interpolated ``p25``, ``p50`` and ``p75``."""
    columns = numeric_columns(rows) if columns is None else columns
    return ValueCounts(rows, {name: name for name in columns}).summary(
        columns, QUARTILES
    )


def reviews_per_year(reviews: DataFrame, date_column: str = "date") -> DataFrame:
    """Count ``reviews`` per ``year``, ascending. Unparseable dates form a null group."""
    return _count_reviews_by(reviews, extract_year(date_column), "year")


def star_distribution(reviews: DataFrame, stars_column: str = "stars") -> DataFrame:
    """Count ``reviews`` per ``stars`` value, ascending. Missing stars form a null group."""
    return _count_reviews_by(reviews, nan_to_null(stars_column), "stars")


def text_lengths(reviews: DataFrame) -> DataFrame:
    """Return each review's ID and stars with its uncapped ``char_count`` and ``word_count``."""
    return reviews.select(
        "review_id",
        nan_to_null("stars").alias("stars"),
        char_count("text").alias("char_count"),
        word_count("text").alias("word_count"),
    )


def histogram(rows: DataFrame, column: str, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Count ``reviews`` in equal-width bins from the minimum to the maximum, including empty bins.

    Each ``bin`` covers ``[lo, hi)``, except the last, which also includes ``hi``. A constant
    column's range is widened by 0.5 on each side, and a column without values has no bins.
    """
    return ValueCounts(rows, {column: column}).histogram(column, bins)


def dataset_overview(reviews: DataFrame) -> DataFrame:
    """Return a one-row summary of review count, stars, maximum useful votes and years covered."""
    projected = reviews.select(
        extract_year("date").alias("year"),
        nan_to_null("stars").alias("stars"),
        "useful",
    )
    # The rollup computes per-year rows and a grand total in one scan; the final aggregate uses both.
    rollup_stats = projected.rollup("year").agg(
        grouping("year").alias("is_total"),
        count("*").alias("reviews"),
        nan_to_null(avg("stars")).alias("mean_stars"),
        nan_to_null(stddev_samp("stars")).alias("stddev_stars"),
        F.max("useful").alias("max_useful"),
    )
    peak_year_sort_key = when(isnotnull("year"), struct("reviews", negate("year")))
    return rollup_stats.agg(
        coalesce(F.max("reviews"), lit(0)).alias("total_reviews"),
        max_by("mean_stars", "is_total").alias("mean_stars"),
        max_by("stddev_stars", "is_total").alias("stddev_stars"),
        F.max("max_useful").alias("max_useful"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        max_by("year", peak_year_sort_key).alias("peak_year"),
    )


def numeric_columns(rows: DataFrame) -> list[str]:
    return [
        field.name for field in rows.schema if isinstance(field.dataType, NumericType)
    ]


def _count_reviews_by(rows: DataFrame, group_col: Column, alias: str) -> DataFrame:
    return (
        rows.groupBy(group_col.alias(alias))
        .agg(count("*").alias("reviews"))
        .orderBy(alias)
    )
