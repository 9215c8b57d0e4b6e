"""Forecast a business's monthly mean rating from its previous active month."""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from starsift.functions.dates import to_month_index
from starsift.functions.draws import DEFAULT_SEED
from starsift.models.evaluation import rmse
from starsift.models.training import (
    PARALLEL_FITS,
    SearchResult,
    fit_on_columns,
    param_grid,
    repartition_deterministically,
    untrained_model,
    validation_split,
)
from starsift.operators.monthly import MONTH_KEY
from starsift.operators.quantiles import discrete_quantile, rank_low_cardinality_values
from starsift.operators.sampling import TRAIN_FRACTION

# Feature and target columns, default hyperparameters and the tuning grid.
FEATURES = ("lag_avg1", "lag_cnt1", "year", "month")
TARGET = "avg_rating"
DEFAULT_NUM_TREES = 50
DEFAULT_MAX_DEPTH = 5
TREE_GRID = (50, 100)
DEPTH_GRID = (5, 10)

ROWS_PER_PARTITION = 250_000


def fit_forecast(
    train: DataFrame,
    num_trees: int = DEFAULT_NUM_TREES,
    max_depth: int = DEFAULT_MAX_DEPTH,
    seed: int = DEFAULT_SEED,
) -> PipelineModel:
    """Fit a random forest on the forecast features, with one training row per business and month.

    If the training set is empty, the model predicts the previous month's rating.
    """
    return _fit_forests(train, [_build_forest(num_trees, max_depth, seed)])[0]


def predict_months(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Add the model's ``prediction`` column to the forecast features."""
    return model.transform(features).select(*features.columns, "prediction")


def grid_search_forecast(
    train: DataFrame,
    tree_counts: Sequence[int] = TREE_GRID,
    depths: Sequence[int] = DEPTH_GRID,
    seed: int = DEFAULT_SEED,
    parallelism: int = PARALLEL_FITS,
) -> SearchResult:
    """Compute validation RMSE for each parameter combination; ties go to fewer trees, then lower depth.

    Each candidate is fitted independently, on the same rows and with the same seed. ``train`` is
    read several times and should be cached or materialized.
    """
    candidates = param_grid(num_trees=tree_counts, max_depth=depths)
    train_split, validation = validation_split(train, MONTH_KEY, seed)
    models = _fit_forests(
        train_split,
        [_build_forest(**params, seed=seed) for params in candidates],
        parallelism,
    )
    prediction_cols = [f"candidate_{i}" for i in range(len(models))]
    for prediction_col, model in zip(prediction_cols, models):
        validation = predict_months(model, validation).withColumnRenamed(
            "prediction", prediction_col
        )
    errors = validation.agg(
        *[rmse(TARGET, prediction_col) for prediction_col in prediction_cols]
    ).first()
    return SearchResult("rmse", candidates, errors, higher_is_better=False)


def split_by_time(
    features: DataFrame, train_fraction: float = TRAIN_FRACTION
) -> tuple[DataFrame, DataFrame, str | None]:
    """Return the rows up to and including a cutoff month, the later rows, and the cutoff as ``yyyy-MM``.

    The cutoff is the month in which the cumulative fraction of rows reaches ``train_fraction``.
    """
    month_index = to_month_index()
    ranked_months = rank_low_cardinality_values(
        features.groupBy(month_index.alias("number")).count(), ["number"]
    )
    cutoff = ranked_months.agg(
        discrete_quantile(col("number"), train_fraction)
    ).first()[0]
    if cutoff is None:
        return features, features, None
    cutoff_month = f"{cutoff // 12:04d}-{cutoff % 12 + 1:02d}"
    return (
        features.filter(month_index <= cutoff),
        features.filter(month_index > cutoff),
        cutoff_month,
    )


def _fit_forests(
    train: DataFrame, forests: Sequence[RandomForestRegressor], parallelism: int = 1
) -> list[PipelineModel]:
    """Fit each forest and clip its predictions to the range of the training ratings.

    Clipping only matters on tiny datasets, where a tree with an empty bootstrap sample predicts 0.
    """
    row_count, min_rating, max_rating = train.agg(
        count("*"), F.min(TARGET), F.max(TARGET)
    ).first()
    if not row_count:
        return [untrained_model(prediction="lag_avg1")] * len(forests)
    partitioned = repartition_deterministically(
        train, MONTH_KEY, row_count, ROWS_PER_PARTITION
    ).select(*FEATURES, TARGET)
    clip_expr = f"least(greatest(forest_mean, {min_rating!r}D), {max_rating!r}D)"
    clip_stage = SQLTransformer(
        statement=f"SELECT *, {clip_expr} AS prediction FROM __THIS__"
    )
    models = fit_on_columns(partitioned, FEATURES, forests, parallelism)
    return [PipelineModel([*model.stages, clip_stage]) for model in models]


def _build_forest(num_trees: int, max_depth: int, seed: int) -> RandomForestRegressor:
    return RandomForestRegressor(
        labelCol=TARGET,
        predictionCol="forest_mean",
        numTrees=num_trees,
        maxDepth=max_depth,
        seed=seed,
        # Cache node ids to avoid sending the partial trees to the executors at every level.
        cacheNodeIds=True,
    )
