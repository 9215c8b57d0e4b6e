"""Shared training utilities: deterministic partitioning and hyperparameter selection."""

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import product

from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame

from starsift.operators.sampling import split_rows
from starsift.runtime import cached, run_concurrently

log = logging.getLogger(__name__)

# Round the partition count up to a multiple of eight, unless partitions would be nearly empty.
PARTITION_STEP = 8
MIN_PARTITION_FILL = 0.005

# A single fit leaves the cluster idle between short jobs, so several fits run concurrently.
PARALLEL_FITS = 4

Candidate = Mapping[str, int]


def repartition_deterministically(
    df: DataFrame, keys: Sequence[str], row_count: int, rows_per_partition: int
) -> DataFrame:
    """Repartition and sort ``df`` so that its layout depends only on ``keys`` and the row count.

    MLlib seeds bootstrap sampling and centroid initialisation per partition, so a seed alone does
    not make a fit reproducible across file layouts and cluster sizes.
    """
    full_partitions = max(row_count, 1) / rows_per_partition
    rounded_partitions = PARTITION_STEP * math.ceil(full_partitions / PARTITION_STEP)
    num_partitions = min(
        rounded_partitions, math.ceil(full_partitions / MIN_PARTITION_FILL)
    )
    return df.repartition(num_partitions, *keys).sortWithinPartitions(*keys)


def untrained_model(**outputs: str) -> PipelineModel:
    """Return a placeholder model for empty training data. Each output is a fixed SQL expression."""
    log.warning(
        "There are no training rows, so nothing is fitted; the answers are %s", outputs
    )
    projection = ", ".join(
        f"{expression} AS {name}" for name, expression in outputs.items()
    )
    return PipelineModel(
        [SQLTransformer(statement=f"SELECT *, {projection} FROM __THIS__")]
    )


def is_fitted(model: PipelineModel) -> bool:
    """Return whether the pipeline has a fitted stage, which an :func:`untrained_model` lacks."""
    return any(isinstance(stage, Model) for stage in model.stages)


def fit_on_columns(
    df: DataFrame,
    features: Sequence[str],
    estimators: Sequence[Estimator],
    parallelism: int = PARALLEL_FITS,
) -> list[PipelineModel]:
    """Fit one pipeline per estimator on the numeric ``features``, using all rows.

    The fits share one cached DataFrame, so ``df`` should contain only the features and the label.
    """
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    with cached(assembler.transform(df).drop(*features)) as training_df:
        fit_tasks = [partial(estimator.fit, training_df) for estimator in estimators]
        models = run_concurrently(df.sparkSession, fit_tasks, parallelism)
    return [PipelineModel([assembler, model]) for model in models]


def param_grid(**params: Sequence[int]) -> list[Candidate]:
    """Return every combination of the given parameter values, in ascending order."""
    if not all(params.values()):
        raise ValueError(f"Every parameter needs at least one value, got {params}")
    combinations = product(*[sorted(set(values)) for values in params.values()])
    return [dict(zip(params, values)) for values in combinations]


@dataclass(frozen=True)
class SearchResult:
    """Validation scores for all candidates. Undefined scores are None."""

    metric: str
    candidates: Sequence[Candidate]
    scores: Sequence[float | None]
    higher_is_better: bool

    @property
    def best(self) -> Candidate:
        """The best-scoring candidate. Ties go to the earlier one, and None scores rank last."""
        sign = -1 if self.higher_is_better else 1
        losses = [math.inf if score is None else sign * score for score in self.scores]
        return self.candidates[losses.index(min(losses))]

    def report(self) -> list[dict]:
        """Return one record per candidate with its parameters, score and ``selected`` flag."""
        return [
            {**candidate, self.metric: score, "selected": candidate is self.best}
            for candidate, score in zip(self.candidates, self.scores)
        ]


def validation_split(df: DataFrame, keys: Sequence[str], seed: int) -> list[DataFrame]:
    """Split ``df`` 80/20 into training and validation sets, independently of the test split."""
    return split_rows(df, keys, purpose="tune", seed=seed)
