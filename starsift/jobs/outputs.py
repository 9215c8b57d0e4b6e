"""Storage layout for job output tables, models and reports."""

import json
import logging
from dataclasses import dataclass
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from starsift.models.training import is_fitted
from starsift.operators.sampling import REVIEW_KEY
from starsift.runtime import run_concurrently
from starsift.sources.files import FileSystem
from starsift.sources.keyed_table import KeyedTable
from starsift.sources.tables import has_table, write_table

log = logging.getLogger(__name__)

LANDING = "landing"
PARSED = "parsed"
QUARANTINE = "quarantine"
CLEANED = "cleaned"
EXPLORATION = "exploration"
PROFILE = "profile"
RATING_PREDICTIONS = "rating_predictions"
USER_SEGMENTS = "user_segments"
SCALED_USER_SEGMENTS = "user_segments_scaled"
FORECASTS = "forecasting_predictions"
TUNED_FORECASTS = "forecasting_predictions_tuned"
TIME_BACKTEST = "forecasting_backtest_by_time"
MONTHLY_STATS = "business_monthly_stats"
FORECAST_FEATURES = "forecast_features"


@dataclass(frozen=True)
class JobResult:
    """The result of a model job: the fitted model, its predictions and its metrics report."""

    model: PipelineModel
    predictions: DataFrame
    report: dict


class OutputRoot:
    """The root directory for all job outputs::

    <root>/<name>                a Parquet table
    <root>/models/<name>         the MLlib pipeline that produced it
    <root>/reports/<name>.json   the job's metrics
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.files = FileSystem(spark, path)

    def table_path(self, name: str) -> str:
        return f"{self.path}/{name}"

    def model_path(self, name: str) -> str:
        return f"{self.path}/models/{name}"

    def report_path(self, name: str) -> str:
        return f"{self.path}/reports/{name}.json"

    def cleaned(self) -> KeyedTable:
        """Return the cleaned reviews table, including incrementally merged reviews."""
        return KeyedTable(self.spark, self.table_path(CLEANED), REVIEW_KEY)

    def has_table(self, name: str) -> bool:
        return has_table(self.spark, self.table_path(name))

    def table(self, name: str) -> DataFrame:
        """Read the current snapshot of a table written by overwrite, merge or streaming."""
        return KeyedTable.open(self.spark, self.table_path(name)).read()

    def model(self, name: str) -> PipelineModel:
        """Load the model saved by a completed job."""
        if self.report(name) is None:
            raise FileNotFoundError(
                f"No finished model at {self.model_path(name)}; run its job"
            )
        return PipelineModel.load(self.model_path(name))

    def report(self, name: str) -> dict | None:
        """Return a job's metrics if its last run completed, otherwise None."""
        try:
            return json.loads(self.files.read_text(self.report_path(name)) or "null")
        except json.JSONDecodeError:
            return None

    def publish(self, name: str, model: PipelineModel, df: DataFrame) -> DataFrame:
        """Overwrite a job's model and table, and return the stored table.

        The report is cleared first, marking the outputs incomplete until :meth:`record` is called.
        Raises ValueError if a job with no training rows would overwrite a fitted model.
        """
        prev_report = self.report(name)
        if (
            not is_fitted(model)
            and prev_report is not None
            and prev_report.get("fitted", True)
        ):
            raise ValueError(
                f"There are no training rows; {self.model_path(name)} is kept"
            )
        self.files.write_text(self.report_path(name), "")
        stored_df, _ = run_concurrently(
            self.spark,
            [
                partial(write_table, df, self.table_path(name)),
                partial(model.write().overwrite().save, self.model_path(name)),
            ],
        )
        return stored_df

    def record(self, name: str, metrics: dict) -> dict:
        """Write a job's metrics to its JSON report and log them."""
        report_json = json.dumps(metrics, indent=2, ensure_ascii=False, default=str)
        self.files.write_text(self.report_path(name), report_json)
        log.info("%s: %s", name, report_json)
        return metrics
