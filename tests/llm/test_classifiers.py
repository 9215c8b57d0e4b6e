"""Test the toxicity and quality classifiers on held-out texts. Insults and low-quality texts are synthetic."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from starsift.llm.labels import Fold, SampleLimits, sample_labelled_docs
from starsift.llm.quality import fit_quality, score_quality
from starsift.llm.toxicity import (
    fit_toxicity,
    find_toxic_sentences,
    score_toxicity,
    split_sentences,
)
from tests.llm.corpus import (
    INSULTS,
    documents,
    add_insults,
    degrade_text,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df, to_tuples

CLASSIFIERS = [(fit_toxicity, score_toxicity), (fit_quality, score_quality)]


def make_labelled_rows(seeds: range) -> list[tuple[int, str, int, int]]:
    """Build (doc_id, text, toxic, quality) rows; every seventh is toxic and every fifth is low quality."""
    rows = []
    for seed in seeds:
        text = generate_text(seed, random.Random(seed).randint(30, 200))
        text = text if seed % 5 else degrade_text(text, seed)
        rows.append(
            (
                seed,
                text if seed % 7 else add_insults(text, seed),
                int(not seed % 7),
                min(seed % 5, 1),
            )
        )
    return rows


def create_document_and_label_dfs(spark, rows):
    df = create_df(
        spark, rows, "doc_id long, text string, toxic int, quality int"
    ).coalesce(2)
    df = with_conflicting_columns(df)
    return df.drop("toxic", "quality"), df.drop("text")


@pytest.fixture(scope="module")
def models(spark):
    training_dfs = create_document_and_label_dfs(spark, make_labelled_rows(range(600)))
    return fit_toxicity(*training_dfs), fit_quality(*training_dfs)


@pytest.mark.parametrize("which", [0, 1], ids=["toxicity", "quality"])
def test_held_out_scores_are_accurate_and_calibrated(models, which):
    rows = make_labelled_rows(range(1000, 1400))
    scores = models[which].score(pa.array([row[1] for row in rows]))
    labels = np.array([row[2 + which] for row in rows])
    assert ((scores >= 0.5) == labels).mean() >= 0.98
    assert scores.mean() == pytest.approx(labels.mean(), abs=0.03)


def test_scores_cover_end_of_long_text_without_length_bias(models):
    toxicity_model, quality_model = models
    long_text = generate_text(1, 40_000)
    clean_score, toxic_score = toxicity_model.score(
        pa.array([long_text, f"{long_text} You {' '.join(INSULTS[:3]).upper()}!"])
    )
    assert clean_score < 0.1 and toxic_score > 0.8
    original_score, degraded_score = quality_model.score(
        pa.array([long_text, f"{generate_text(2, 1000)} {degrade_text(long_text, 0)}"])
    )
    assert original_score > 0.9 and degraded_score < 0.1


def test_toxic_sentences_are_located_and_scores_combine_by_noisy_or(spark, models):
    first = f"Né ta “{INSULTS[0]}” ri!"
    second = f"Su {INSULTS[1]}s, {INSULTS[2]} do"
    text = f"😀 Ta ri mon. {first} El su.\n{second}\nKa ver."
    docs_df = with_conflicting_columns(
        documents(spark, [(1, text), (2, generate_text(0, 50)), (3, None)])
    )
    toxic_sentences = find_toxic_sentences(docs_df, models[0]).collect()
    assert [(row.doc_id, row.sentence) for row in toxic_sentences] == [
        (1, first),
        (1, second),
    ]
    assert [text[row.start : row.end] for row in toxic_sentences] == [first, second]
    non_toxic_prob = (
        np.exp(-models[0].leak)
        * (1 - toxic_sentences[0].score)
        * (1 - toxic_sentences[1].score)
    )
    assert models[0].score(pa.array([text])) == pytest.approx([1 - non_toxic_prob])


def test_sentences_do_not_cross_document_boundaries():
    texts = ["one two", "three. 3.5 four?! five", "", "...", "六。七"]
    sentences = split_sentences(pa.array(texts))
    assert sentences.offsets.tolist() == [0, 1, 4, 4, 4, 6]
    assert sentences.spans.tolist() == [
        [0, 7],
        [0, 6],
        [7, 17],
        [18, 22],
        [0, 1],
        [2, 3],
    ]


@pytest.mark.parametrize("which", [0, 1], ids=["toxicity", "quality"])
def test_edge_case_rows_get_valid_probabilities(spark, models, which):
    score_fn = CLASSIFIERS[which][1]
    model = models[which]
    docs_df = with_conflicting_columns(documents(spark, edge_case_rows()))
    expected = [
        (doc_id, float(model.score(pa.array([text or ""]))[0]))
        for doc_id, text in edge_case_rows()
    ]
    assert_same_rows(docs_df.select("doc_id", score_fn(docs_df, model)), expected)
    assert all(0 < score < 1 for _, score in expected)
    assert to_tuples(docs_df.limit(0).select(score_fn(docs_df, model))) == []


@pytest.mark.parametrize("fit", [fit_toxicity, fit_quality])
def test_fit_handles_missing_single_class_and_invalid_labels(spark, fit):
    def fit_and_score(rows):
        return fit(*create_document_and_label_dfs(spark, rows)).score(
            pa.array(["", "any text"])
        )

    assert fit_and_score([]) == pytest.approx([0.4, 0.4], abs=0.1001)
    assert (
        fit_and_score([(n, generate_text(n, 9), 1, 1) for n in range(9)]) > 0.8
    ).all()
    edge_cases = [
        (doc_id, text, *[[0, 1, None, 7][n % 4]] * 2)
        for n, (doc_id, text) in enumerate(edge_case_rows())
    ]
    assert np.isfinite(fit_and_score(edge_cases)).all()
    assert np.isfinite(fit_and_score([(1, "", 0, 0), (2, "x", 1, 1)])).all()


def test_sampling_respects_limits_and_deduplicates(spark):
    rows = [
        (n, "a third are copies" if n % 3 == 0 else f"text {n:05d}", 0, 1)
        for n in range(300)
    ]
    docs_df, labels_df = create_document_and_label_dfs(spark, rows + rows[:50])

    def sample_texts(limits):
        return [
            row.text
            for row in sample_labelled_docs(
                docs_df, labels_df, "toxic", limits
            ).collect()
        ]

    assert len(sample_texts(SampleLimits())) == 201
    assert 20 <= len(sample_texts(SampleLimits(documents=50))) <= 50
    assert 480 <= sum(map(len, sample_texts(SampleLimits(text_bytes=500)))) <= 500


def test_folds_are_assigned_by_crc32_of_doc_id(spark):
    ids = [None, -5, *range(30)]
    membership_df = documents(spark, [(n, "") for n in ids]).select(
        "doc_id", Fold(3, 1).holds()
    )
    assert_same_rows(
        membership_df,
        [(n, n is not None and zlib.crc32(b"%d" % n) % 3 == 1) for n in ids],
    )
