"""Queries for the monthly business rating forecast model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, count, lit

from starsift.functions.draws import DEFAULT_SEED
from starsift.jobs import forecast as forecast_jobs
from starsift.jobs import view
from starsift.jobs.outputs import FORECASTS, TUNED_FORECASTS
from starsift.models.baselines import forecast_baselines, forecast_errors_by_year
from starsift.models.evaluation import rmse
from starsift.models.forecast import TARGET, grid_search_forecast
from starsift.models.training import validation_split
from starsift.operators.monthly import MONTH_KEY, forecast_features, monthly_stats
from starsift.operators.sampling import split_rows
from starsift.plans import businesses
from starsift.plans.workspace import Workspace
from starsift.runtime import cut_lineage, create_small_dataframe


def forecast_baseline_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the test RMSE of the previous-month and training-mean baselines."""
    return forecast_baselines(businesses.forecast_features(spark, data_dir))


def forecast_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the forecasting job and return its stored predictions for the held-out months."""
    root = Workspace(spark, data_dir).outputs_with_cleaned()
    return forecast_jobs.forecast_ratings(root).predictions


def forecast_ratings_tuned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the forecasting job with grid search and return the best model's stored predictions."""
    root = Workspace(spark, data_dir).outputs_with_cleaned()
    return forecast_jobs.forecast_ratings_tuned(root).predictions


def forecast_ratings_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the forecast: train on earlier months and return predictions for the latest."""
    root = Workspace(spark, data_dir).outputs_with_cleaned()
    return forecast_jobs.backtest_by_time(root).predictions


def forecast_next_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each business's rating for the month after its latest review."""
    return forecast_jobs.forecast_next_month(Workspace(spark, data_dir).usable())


def forecast_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each random forest's validation RMSE with a mean baseline and flag the best model."""
    train_df, _ = split_rows(businesses.forecast_features(spark, data_dir), MONTH_KEY)
    train_df = cut_lineage(train_df)
    fit_df, validation_df = validation_split(train_df, MONTH_KEY, DEFAULT_SEED)
    fit_rows, mean = fit_df.agg(count("*"), avg(TARGET)).first()
    validation_rows, baseline = validation_df.agg(
        count("*"), rmse(TARGET, lit(mean))
    ).first()
    stats = {
        "fit_rows": fit_rows,
        "validation_rows": validation_rows,
        "baseline_rmse": baseline,
    }
    return create_small_dataframe(
        spark,
        [{**trial, **stats} for trial in grid_search_forecast(train_df).report()],
        "num_trees int, max_depth int, fit_rows bigint, validation_rows bigint,"
        " baseline_rmse double, rmse double, selected boolean",
    )


def forecast_error_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yearly error of the stored forecasts and the two baselines."""
    root = Workspace(spark, data_dir).outputs_with(FORECASTS, forecast_ratings)
    features_df = forecast_features(monthly_stats(root.cleaned().read()))
    return forecast_errors_by_year(root.table(FORECASTS), features_df)


def view_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten stored forecasts from the tuned model."""
    root = Workspace(spark, data_dir).outputs_with(
        TUNED_FORECASTS, forecast_ratings_tuned
    )
    return view.view_forecasts(spark, root.table_path(TUNED_FORECASTS))
