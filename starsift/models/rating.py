"""Predict a review's star rating from its text using TF-IDF features and a random forest."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import (
    CountVectorizerModel,
    ElementwiseProduct,
    IndexToString,
    RegexTokenizer,
)
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    first,
    get,
    isnotnull,
    lit,
    row_number,
    when,
    xxhash64,
)

from starsift.functions.draws import DEFAULT_SEED
from starsift.functions.literals import complex_literal
from starsift.models.evaluation import accuracy
from starsift.models.sparse_forest import SparseForestClassifier
from starsift.models.training import (
    PARALLEL_FITS,
    Candidate,
    SearchResult,
    param_grid,
    repartition_deterministically,
    untrained_model,
    validation_split,
)
from starsift.operators.joins import find_hot_keys
from starsift.operators.ratings import index_labels
from starsift.operators.sampling import REVIEW_KEY, sample_rows, split_rows
from starsift.operators.term_batches import (
    pack_term_indices,
    term_usage,
    term_vectors,
    unpack_terms,
)
from starsift.operators.terms import TermRules, Vocabulary, fit_vocabulary
from starsift.runtime import (
    cached,
    collect_at_most,
    run_concurrently,
    create_small_dataframe,
)

# Default random forest hyperparameters.
NUM_TREES = 20
MAX_DEPTH = 5

MAX_CLASSES = 1000

# During training, MLlib's random forest uses four bytes per (row, vocabulary term) cell. If the
# total would exceed 2 GB, the sparse implementation is used instead.
CELLS_PER_PARTITION = 50_000_000
MAX_DENSE_CELLS = 500_000_000


@dataclass(frozen=True)
class RatingFitResult:
    """A fitted model and its training statistics. ``commonest_stars`` is the lowest on ties."""

    model: PipelineModel
    train_rows: int
    term_count: int
    commonest_stars: int | None

    def evaluate(self, predictions: DataFrame) -> dict:
        """Return the accuracy of ``predictions`` and of a majority-class baseline."""
        metrics = predictions.agg(
            count("*").alias("test_rows"),
            accuracy("stars", lit(self.commonest_stars)).alias("baseline_accuracy"),
            accuracy("stars", "predicted_stars").alias("accuracy"),
        )
        return {"train_rows": self.train_rows, **metrics.first().asDict()}


def fit_rating_model(
    train: DataFrame,
    rules: TermRules = TermRules(),
    num_trees: int = NUM_TREES,
    max_depth: int = MAX_DEPTH,
    seed: int = DEFAULT_SEED,
) -> RatingFitResult:
    """Fit the vocabulary, IDF weights, label index and random forest on ``train`` only.

    Duplicate reviews are collapsed into one weighted row to avoid partition skew. With an empty
    vocabulary, the forest can only predict the majority class.
    """
    labels, vocabulary = run_concurrently(
        train.sparkSession,
        [
            partial(collect_at_most, index_labels(train), MAX_CLASSES, "star classes"),
            partial(fit_vocabulary, train, rules, in_batches=True),
        ],
    )
    if not labels:
        null_outputs = {
            "prediction": "CAST(NULL AS double)",
            "predicted_stars": "CAST(NULL AS int)",
        }
        return RatingFitResult(untrained_model(**null_outputs), 0, 0, None)
    classes = [row.stars for row in sorted(labels, key=lambda row: row.label)]
    row_count = sum(row.review_count for row in labels)

    encoder = _build_encoder(vocabulary, rules)
    # Declare the number of classes so the forest does not need an extra pass to infer it.
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": max(len(classes), 2)}}
    num_features = len(vocabulary.terms)
    packed = row_count * num_features > MAX_DENSE_CELLS
    estimator_cls = SparseForestClassifier if packed else RandomForestClassifier
    forest = estimator_cls(
        numTrees=num_trees, maxDepth=max_depth, seed=seed, weightCol="count"
    )
    label = _label_column(classes).alias("label", metadata=label_metadata)
    training_df = _prepare_training_data(
        train, vocabulary, rules, label, row_count, packed
    )
    with cached(training_df) as encoded:
        if packed:
            fitted = forest.fit_packed(
                encoded, num_features, partial(unpack_terms, vocabulary.idf)
            )
        else:
            fitted = forest.fit(encoded)

    decoder = IndexToString(
        inputCol="prediction",
        outputCol="predicted_stars",
        labels=[str(c) for c in classes],
    )
    majority_class = min(labels, key=lambda row: (-row.review_count, row.stars)).stars
    model = PipelineModel([*encoder.stages, fitted, decoder])
    return RatingFitResult(model, row_count, num_features, majority_class)


def search_rating_models(
    train: DataFrame,
    rules: TermRules,
    vocabulary_sizes: Sequence[int],
    tree_counts: Sequence[int] = (NUM_TREES,),
    seed: int = DEFAULT_SEED,
    parallelism: int = PARALLEL_FITS,
) -> SearchResult:
    """Grid-search vocabulary size and tree count by validation accuracy.

    If there is only one candidate, it is selected without being evaluated.
    """
    candidates = param_grid(vocabulary_size=vocabulary_sizes, num_trees=tree_counts)
    if len(candidates) == 1:
        return SearchResult("accuracy", candidates, [None], higher_is_better=True)
    fit_df, validation_df = validation_split(train, REVIEW_KEY, seed)

    def score_candidate(candidate: Candidate) -> float | None:
        candidate_rules = replace(rules, size=candidate["vocabulary_size"])
        result = fit_rating_model(
            fit_df, candidate_rules, candidate["num_trees"], seed=seed
        )
        return result.evaluate(predict_stars(result.model, validation_df))["accuracy"]

    trials = [partial(score_candidate, candidate) for candidate in candidates]
    scores = run_concurrently(train.sparkSession, trials, parallelism)
    return SearchResult("accuracy", candidates, scores, higher_is_better=True)


def predict_stars(
    model: PipelineModel, reviews: DataFrame, in_batches: bool = False
) -> DataFrame:
    """Add ``predicted_stars`` and its label index, ``prediction``, dropping rows with null text.

    Supports batch and streaming DataFrames and does not require ``stars``. Setting ``in_batches``
    gives the same predictions but drops the ``text`` column; it starts Python workers, but is
    faster on large tables.
    """
    df = reviews.filter(isnotnull("text"))
    columns = (reviews.drop("text") if in_batches else reviews).columns
    if in_batches and (forest := _find_stage(model, RandomForestClassificationModel)):
        terms = _find_stage(model, CountVectorizerModel).vocabulary
        idf = _find_stage(model, ElementwiseProduct).getScalingVec().toArray()
        df = term_vectors(
            df, columns, terms, idf, _find_stage(model, RegexTokenizer).getPattern()
        )
        model = PipelineModel([forest, _find_stage(model, IndexToString)])
    stars = col("predicted_stars").cast("int").alias("predicted_stars")
    return model.transform(df).select(*columns, "prediction", stars)


def labelled_predictions(model: PipelineModel, reviews: DataFrame) -> DataFrame:
    """Return actual and predicted ratings as labels and stars. Unseen classes get a null label."""
    label = _label_column(model_classes(model)).alias("label")
    scored = predict_stars(
        model, reviews.select("review_id", "stars", "text"), in_batches=True
    )
    return scored.select("review_id", "prediction", label, "stars", "predicted_stars")


def model_classes(model: PipelineModel) -> list[int]:
    """Return the star ratings the model can predict, in label order."""
    decoder = _find_stage(model, IndexToString)
    return [int(label) for label in decoder.getLabels()] if decoder else []


def compare_sample_sizes(
    reviews: DataFrame,
    rules: TermRules = TermRules(),
    percents: Sequence[int] = (5, 100),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train on each percentage of the training set and report accuracy on the full test set.

    Accuracy is null if a sample is too small to produce a vocabulary.
    """
    train, test = split_rows(reviews, REVIEW_KEY, seed=seed)

    def run_trial(percent: int) -> dict:
        sample = sample_rows(train, REVIEW_KEY, percent / 100, seed)
        result = fit_rating_model(sample, rules, seed=seed)
        metrics = {
            "sample_percent": percent,
            **result.evaluate(predict_stars(result.model, test)),
        }
        return metrics if result.term_count else {**metrics, "accuracy": None}

    spark = reviews.sparkSession
    return create_small_dataframe(
        spark,
        run_concurrently(spark, [partial(run_trial, percent) for percent in percents]),
        "sample_percent int, train_rows bigint, test_rows bigint,"
        " baseline_accuracy double, accuracy double",
    )


def term_importance(model: PipelineModel, reviews: DataFrame) -> DataFrame:
    """Rank the model's terms by impurity-based feature importance.

    Importance does not show the direction of an effect, so each term also gets the count and
    mean rating of the ``reviews`` that contain it.
    """
    terms, importances = [], []
    separator = TermRules().separator
    if forest := _find_stage(model, RandomForestClassificationModel):
        separator = _find_stage(model, RegexTokenizer).getPattern()
        terms = _find_stage(model, CountVectorizerModel).vocabulary
        importances = forest.featureImportances.toArray().tolist()
    rows = [
        {"term": term, "importance": score}
        for term, score in zip(terms, importances)
        if term
    ]
    vocabulary = create_small_dataframe(
        reviews.sparkSession, rows, "term string, importance double"
    )

    term = get(complex_literal(terms, "array<string>"), "term_index")
    usage = term_usage(reviews, "stars", terms, separator).withColumn("term", term)
    # This unpartitioned window is bounded by the vocabulary size (one row per term).
    rank_window = Window.orderBy(desc("importance"), "term")
    return vocabulary.join(usage, "term", "left").select(
        row_number().over(rank_window).alias("position"),
        "term",
        "importance",
        F.sum("importance").over(rank_window).alias("cumulative_importance"),
        coalesce("doc_count", lit(0)).alias("doc_count"),
        col("mean").alias("term_avg_rating"),
    )


def _prepare_training_data(
    train: DataFrame,
    vocabulary: Vocabulary,
    rules: TermRules,
    label: Column,
    row_count: int,
    packed: bool,
) -> DataFrame:
    """Return ``features``, ``label`` and ``count`` per distinct review, in a deterministic layout.

    Text is encoded map-side, so the single shuffle carries two hashes and either a sparse vector
    (matching the output of :func:`_build_encoder`) or the ``packed`` term indices it derives from.
    Hot keys, whose duplicates alone would exceed the partition size, are pre-aggregated.
    """
    rows_per_partition = CELLS_PER_PARTITION // rules.size
    keys = ["id_hash", "text_hash", "label"]
    hashes = xxhash64(*REVIEW_KEY).alias("id_hash"), xxhash64("text").alias("text_hash")
    weight = lit(1).cast("long").alias("count")

    def encode(reviews: DataFrame) -> DataFrame:
        columns = [*hashes, label]
        terms = vocabulary.terms
        separator = rules.separator
        if packed:
            return pack_term_indices(reviews, columns, terms, separator).select(
                "*", weight
            )
        return term_vectors(reviews, columns, terms, vocabulary.idf, separator).select(
            "*", weight
        )

    def deduplicate(df: DataFrame) -> DataFrame:
        agg_exprs = first("features").alias("features"), F.sum("count").alias("count")
        return df.groupBy(*keys).agg(*agg_exprs)

    reviews = train.withColumn("_id", concat_ws(":", *REVIEW_KEY))
    hot_keys = None
    if row_count > rows_per_partition:
        hot_keys = find_hot_keys(
            reviews, "_id", row_count, rows_per_partition / row_count
        )
    encoded = encode(
        reviews if hot_keys is None else reviews.join(hot_keys, "_id", "anti")
    )
    if hot_keys is not None:
        encoded = encoded.union(
            deduplicate(encode(reviews.join(hot_keys, "_id", "semi")))
        )
    deduped = deduplicate(
        repartition_deterministically(encoded, keys, row_count, rows_per_partition)
    )
    return deduped.sortWithinPartitions(*keys).select("features", "label", "count")


def _build_encoder(vocabulary: Vocabulary, rules: TermRules) -> PipelineModel:
    """Build the TF-IDF pipeline. The vocabulary excludes stop words, so no remover is needed."""
    weights = Vectors.dense(vocabulary.idf or [0.0])
    return PipelineModel(
        [
            RegexTokenizer(inputCol="text", outputCol="words", pattern=rules.separator),
            vocabulary.vectorizer("words", "term_counts"),
            ElementwiseProduct(
                inputCol="term_counts", outputCol="features", scalingVec=weights
            ),
        ]
    )


def _label_column(classes: Sequence[int]) -> Column:
    position = array_position(
        complex_literal(list(classes), "array<int>"), col("stars")
    )
    return when(position > 0, position - 1.0)


def _find_stage(model: PipelineModel, stage_type: type) -> Transformer | None:
    return next(
        (stage for stage in model.stages if isinstance(stage, stage_type)), None
    )
