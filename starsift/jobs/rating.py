"""Rating job: train a model to predict stars from review text, and score the test set."""

from collections.abc import Sequence
from dataclasses import replace

from starsift.functions.draws import DEFAULT_SEED
from starsift.jobs.outputs import RATING_PREDICTIONS, JobResult, OutputRoot
from starsift.models.rating import (
    NUM_TREES,
    fit_rating_model,
    labelled_predictions,
    model_classes,
    search_rating_models,
)
from starsift.models.training import PARALLEL_FITS, is_fitted
from starsift.operators.sampling import REVIEW_KEY, sample_rows, split_rows
from starsift.operators.terms import TermRules


def predict_ratings(
    root: OutputRoot,
    rules: TermRules = TermRules(),
    fraction: float = 1.0,
    vocabulary_sizes: Sequence[int] | None = None,
    tree_counts: Sequence[int] = (NUM_TREES,),
    seed: int = DEFAULT_SEED,
    parallelism: int = PARALLEL_FITS,
) -> JobResult:
    """Train on 80% of the stored cleaned reviews; save the model and its test set predictions.

    ``fraction`` downsamples the reviews before splitting, for a quick run. Given multiple
    vocabulary sizes or tree counts, the best combination is selected on a validation split of
    the training set and refitted on the full training set. The report includes test accuracy.
    """
    reviews_df = sample_rows(root.cleaned().read(), REVIEW_KEY, fraction, seed)
    train_df, test_df = split_rows(reviews_df, REVIEW_KEY, seed=seed)

    candidate_sizes = vocabulary_sizes or [rules.size]
    search = search_rating_models(
        train_df, rules, candidate_sizes, tree_counts, seed, parallelism
    )
    best_rules = replace(rules, size=search.best["vocabulary_size"])
    fit = fit_rating_model(train_df, best_rules, search.best["num_trees"], seed=seed)

    stored_df = root.publish(
        RATING_PREDICTIONS, fit.model, labelled_predictions(fit.model, test_df)
    )
    report = {
        "fitted": is_fitted(fit.model),
        **fit.evaluate(stored_df),
        "classes": model_classes(fit.model),
        "commonest_stars": fit.commonest_stars,
        "candidates": search.report(),
    }
    return JobResult(fit.model, stored_df, root.record(RATING_PREDICTIONS, report))
