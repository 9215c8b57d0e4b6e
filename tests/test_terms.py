import math

import pytest
from pyspark.ml.feature import IDF

from starsift.operators.cleaning import filter_valid_reviews
from starsift.operators.terms import (
    TermRules,
    fit_vocabulary,
    tf_idf,
    tokenize,
    vocabulary_coverage,
    vocabulary_table,
)
from starsift.sources.dataset import Dataset
from tests.support import assert_same_rows, create_df, to_tuples


def documents(spark, *texts):
    return create_df(spark, [(text,) for text in texts], "text string")


def test_vocabulary_ranks_by_term_count_and_filters_by_document_frequency(spark):
    texts = ["pear plum fig kiwi kiwi kiwi the"] * 2 + ["rare " * 50, "the", ""]
    rules = TermRules(stop_words=["THE"], size=3, min_documents=2)
    idf = math.log(6 / 3)
    assert_same_rows(
        vocabulary_table(documents(spark, *texts), rules),
        [("kiwi", 0, 6, 2, idf), ("fig", 1, 2, 2, idf), ("pear", 2, 2, 2, idf)],
    )


def test_default_stop_words_match_dataset(spark, small_dir):
    assert TermRules().excluded() == Dataset(spark, small_dir).stop_words()


def test_idf_matches_mllib(spark, small_dir):
    reviews = filter_valid_reviews(Dataset(spark, small_dir).reviews())
    vocabulary = fit_vocabulary(reviews)
    counts = vocabulary.vectorizer("filtered", "counts").transform(tokenize(reviews))
    idf_model = IDF(inputCol="counts", minDocFreq=5).fit(counts)
    assert vocabulary.idf == pytest.approx(list(idf_model.idf))


def test_out_of_vocabulary_terms_are_counted_but_not_indexed(spark):
    rules = TermRules(stop_words=["the"], min_documents=1)
    vocabulary = fit_vocabulary(documents(spark, "soup soup bread"), rules)
    test_df = documents(spark, "Bread, the new NEW soup; bread", "the")
    encoded_df = vocabulary_coverage(test_df, vocabulary, rules).drop("text")
    assert to_tuples(encoded_df) == [([0, 1], [1, 2], 2), ([], [], 0)]


def test_empty_vocabulary_produces_no_tf_idf_rows(spark):
    texts = documents(spark, *["the and of"] * 9)
    vocabulary = fit_vocabulary(texts)
    assert vocabulary.terms == []
    assert tf_idf(texts, vocabulary).isEmpty()


def test_custom_separator_preserves_accents(spark):
    rules = TermRules(stop_words=[], min_documents=1, separator=r"[^\p{L}']")
    texts = documents(spark, "Café wasn't café")
    weights = tf_idf(texts, fit_vocabulary(texts, rules), rules)
    assert_same_rows(weights.select("term", "term_count"), [("café", 2), ("wasn't", 1)])
