"""Forecasting jobs.

The fixed-parameter and tuned jobs split business-month rows at random, so later months leak into
predictions for earlier ones. :func:`backtest_by_time` measures out-of-time performance, and
:func:`forecast_next_month` predicts beyond the observed data.
"""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from starsift.functions.draws import DEFAULT_SEED
from starsift.jobs.outputs import (
    FORECASTS,
    TIME_BACKTEST,
    TUNED_FORECASTS,
    JobResult,
    OutputRoot,
)
from starsift.models.evaluation import rmse
from starsift.models.forecast import (
    DEFAULT_MAX_DEPTH,
    DEPTH_GRID,
    TARGET,
    TREE_GRID,
    DEFAULT_NUM_TREES,
    fit_forecast,
    predict_months,
    grid_search_forecast,
    split_by_time,
)
from starsift.models.training import PARALLEL_FITS, is_fitted
from starsift.operators.monthly import (
    MONTH_KEY,
    forecast_features,
    monthly_stats,
    next_month_features,
)
from starsift.operators.sampling import split_rows
from starsift.runtime import cut_lineage


def forecast_ratings(
    root: OutputRoot,
    num_trees: int = DEFAULT_NUM_TREES,
    max_depth: int = DEFAULT_MAX_DEPTH,
    seed: int = DEFAULT_SEED,
) -> JobResult:
    """Train on 80% of the business-month rows, then save the model and its test set predictions."""
    train_df, test_df = split_rows(_build_features(root), MONTH_KEY, seed=seed)
    model = fit_forecast(train_df, num_trees, max_depth, seed)
    return _save_results(
        root, FORECASTS, model, test_df, num_trees=num_trees, max_depth=max_depth
    )


def forecast_ratings_tuned(
    root: OutputRoot,
    tree_counts: Sequence[int] = TREE_GRID,
    depths: Sequence[int] = DEPTH_GRID,
    seed: int = DEFAULT_SEED,
    parallelism: int = PARALLEL_FITS,
) -> JobResult:
    """Like :func:`forecast_ratings`, but tuned by grid search and saved under a separate name.

    Candidates are validated within the training set, and the best is refitted on the whole set.
    """
    train_df, test_df = split_rows(_build_features(root), MONTH_KEY, seed=seed)
    search = grid_search_forecast(train_df, tree_counts, depths, seed, parallelism)
    model = fit_forecast(train_df, **search.best, seed=seed)
    return _save_results(
        root, TUNED_FORECASTS, model, test_df, **search.best, candidates=search.report()
    )


def backtest_by_time(
    root: OutputRoot,
    num_trees: int = DEFAULT_NUM_TREES,
    max_depth: int = DEFAULT_MAX_DEPTH,
    seed: int = DEFAULT_SEED,
) -> JobResult:
    """Train on the earliest 80% of the business-month rows and evaluate on the later ones."""
    train_df, test_df, cutoff = split_by_time(_build_features(root))
    model = fit_forecast(train_df, num_trees, max_depth, seed)
    return _save_results(root, TIME_BACKTEST, model, test_df, cutoff_month=cutoff)


def forecast_next_month(
    reviews: DataFrame,
    num_trees: int = DEFAULT_NUM_TREES,
    max_depth: int = DEFAULT_MAX_DEPTH,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train on all business-month rows and predict the month after each business's latest.

    If no business has two months of data, no model can be fitted and the forecast falls back to
    the latest rating.
    """
    monthly_df = cut_lineage(monthly_stats(reviews))
    model = fit_forecast(forecast_features(monthly_df), num_trees, max_depth, seed)
    return predict_months(model, next_month_features(monthly_df))


def _build_features(root: OutputRoot) -> DataFrame:
    return cut_lineage(forecast_features(monthly_stats(root.cleaned().read())))


def _save_results(
    root: OutputRoot,
    name: str,
    model: PipelineModel,
    test_df: DataFrame,
    **metadata: object
) -> JobResult:
    predictions = predict_months(model, test_df).select(
        *MONTH_KEY, "prediction", TARGET
    )
    written_df = root.publish(name, model, predictions)
    metrics = written_df.agg(
        count("*").alias("test_rows"), rmse(TARGET, "prediction").alias("rmse")
    )
    report = {"fitted": is_fitted(model), **metrics.first().asDict(), **metadata}
    return JobResult(model, written_df, root.record(name, report))
