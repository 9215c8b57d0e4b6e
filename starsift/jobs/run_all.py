"""End-to-end pipeline from raw files to the cleaned table, four models and four result tables."""

import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cache, partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from starsift.jobs import outputs
from starsift.jobs.clean import clean_parsed
from starsift.jobs.explore import store_exploration
from starsift.jobs.forecast import forecast_ratings, forecast_ratings_tuned
from starsift.jobs.outputs import OutputRoot
from starsift.jobs.rating import predict_ratings
from starsift.jobs.segments import segment_users
from starsift.models.training import PARALLEL_FITS
from starsift.operators.rows import union_batches
from starsift.runtime import run_concurrently, create_small_dataframe
from starsift.schema import REVIEW_SCHEMA
from starsift.sources.files import SUCCESS_MARKER
from starsift.sources.landing import land_lines
from starsift.sources.parsed import parse_landed

log = logging.getLogger(__name__)

MODEL_JOBS = {
    "ratings": (outputs.RATING_PREDICTIONS, predict_ratings),
    "segments": (outputs.USER_SEGMENTS, segment_users),
    "forecast": (outputs.FORECASTS, forecast_ratings),
    "forecast-tuned": (outputs.TUNED_FORECASTS, forecast_ratings_tuned),
}
STAGES = ("land", "clean", "explore", *MODEL_JOBS)
RESULT_TABLES = tuple(table for table, _ in MODEL_JOBS.values())


@dataclass(frozen=True)
class Stage:
    """A pipeline stage: its output name under the root, its job and the job's settings."""

    writes: str
    job: Callable[..., object]
    settings: Mapping[str, object]

    def run(
        self,
        root: OutputRoot,
        input_stamp: str,
        force: bool,
        get_inputs: Callable[[], tuple],
        parallel_fits: int = 1,
    ) -> None:
        """Run the job on ``get_inputs()`` if the stage is out of date or ``force`` is set.

        A stage is up to date if ``input_stamp``, its settings and all its table, model and report
        files are unchanged since the last run. A hyperparameter search fits up to
        ``parallel_fits`` candidates concurrently.
        """
        signature = inspect.signature(self.job)
        settings = signature.bind_partial(**self.settings)
        settings.apply_defaults()
        parallelism_kwargs = (
            {"parallelism": parallel_fits}
            if settings.arguments.pop("parallelism", None)
            else {}
        )
        state_path = f"{root.path}/_receipts/{self.writes}"
        input_stamp = f"{input_stamp} {json.dumps(settings.arguments, default=repr)}"
        if (
            not force
            and root.files.read_text(state_path)
            == f"{input_stamp} {self._output_stamp(root)}"
        ):
            log.info("%s is up to date", self.writes)
            return
        self.job(*get_inputs(), **settings.arguments, **parallelism_kwargs)
        root.files.write_text(state_path, f"{input_stamp} {self._output_stamp(root)}")

    def _output_stamp(self, root: OutputRoot) -> str:
        table_path = root.table_path(self.writes)
        model_path = root.model_path(self.writes)
        return root.files.stamp(
            table_path,
            f"{table_path}/{SUCCESS_MARKER}",
            model_path,
            root.report_path(self.writes),
        )


def run_all(
    lines_df: DataFrame | None,
    root: OutputRoot,
    stages: Sequence[str] = STAGES,
    settings: Mapping[str, Mapping[str, object]] | None = None,
    parallelism: int = len(MODEL_JOBS) * PARALLEL_FITS,
    force: bool = False,
) -> DataFrame:
    """Run ``stages`` in dependency order, and return the ``row_count`` of each stored table.

    Stages share data only through ``root``, so each can run independently; only ``land`` needs
    the raw ``lines_df``. ``settings`` maps stage names to job keyword arguments. A rerun skips
    files already landed and, unless ``force`` is set, stages that are up to date. Each landed line
    is parsed once. Model stages run concurrently, with at most ``parallelism`` fits at a time.
    """
    settings = settings or {}
    if unknown := sorted({*stages, *settings} - set(STAGES)):
        raise ValueError(f"Unknown stages {unknown}; choose from {list(STAGES)}")
    landing_path = root.table_path(outputs.LANDING)
    cleaned = root.cleaned()
    if "land" in stages:
        if lines_df is None:
            raise ValueError("The land stage needs input files")
        land_lines(lines_df, landing_path, skip_landed=True)

    landing_stamp = root.files.stamp(landing_path)
    get_parsed = cache(
        partial(parse_landed, root.spark, landing_path, root.table_path(outputs.PARSED))
    )
    if "clean" in stages:
        stage = Stage(outputs.CLEANED, clean_parsed, settings.get("clean", {}))
        stage.run(root, landing_stamp, force, lambda: (get_parsed(), cleaned.path))
    if "explore" in stages:
        stage = Stage(
            outputs.EXPLORATION, store_exploration, settings.get("explore", {})
        )
        stage.run(
            root,
            landing_stamp,
            force,
            lambda: (get_parsed().select(*REVIEW_SCHEMA.names), root),
        )

    model_stages = [
        Stage(*MODEL_JOBS[name], settings.get(name, {}))
        for name in MODEL_JOBS
        if name in stages
    ]
    max_workers = max(min(parallelism, len(model_stages)), 1)
    cleaned_stamp = f"{root.files.stamp(cleaned.path)} {cleaned.version()}"
    fits_per_job = parallelism // max_workers
    jobs = [
        partial(stage.run, root, cleaned_stamp, force, lambda: (root,), fits_per_job)
        for stage in model_stages
    ]
    run_concurrently(root.spark, jobs, max_workers)
    return count_outputs(root)


def count_outputs(root: OutputRoot) -> DataFrame:
    """Return ``output_name`` and ``row_count`` for each existing cleaned or result table."""
    names = (outputs.CLEANED, *RESULT_TABLES)
    tables = {name: root.table(name) for name in names if root.has_table(name)}
    if not tables:
        return create_small_dataframe(
            root.spark, [], "output_name string, row_count bigint"
        )
    return union_batches(
        [
            df.agg(lit(name).alias("output_name"), count("*").alias("row_count"))
            for name, df in tables.items()
        ]
    )
