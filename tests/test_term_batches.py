import pytest
from pyspark.ml.feature import ElementwiseProduct, RegexTokenizer
from pyspark.ml.linalg import Vectors

from starsift.operators.term_batches import (
    pack_term_indices,
    term_vectors,
    unpack_terms,
)
from starsift.operators.terms import TermRules, fit_vocabulary, vocabulary_table
from tests.support import create_df, to_tuples

# The first two Unicode planes contain all cased letters.
EVERY_CHARACTER = "x".join(chr(n) for n in range(0x20000) if not 0xD800 <= n < 0xE000)

# These texts and the invalid UTF-8 below are synthetic test data.
TEXTS = [
    *[None] * 3,
    *[""] * 3,
    " !? ",
    "The soup, the SOUP... and_a 2nd soup",
    "İstanbul 5K café soup\U0001f60bok\x00ok\tok\n",
    None,
    "soup",
    "ok",
    EVERY_CHARACTER,
]
INVALID_UTF8 = b"soup\xe2ok \xff\xf0\x9fsoup\xc3"


@pytest.fixture(params=["false", "true"], ids=["usual_offsets", "large_offsets"])
def documents(spark, set_conf, request):
    set_conf(
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": "3",
            "spark.sql.execution.arrow.useLargeVarTypes": request.param,
        }
    )
    encoded_texts = [
        *[None if text is None else text.encode() for text in TEXTS],
        INVALID_UTF8,
    ]
    df = spark.createDataFrame(list(enumerate(encoded_texts)), "id int, text binary")
    return df.selectExpr("id", "string(text) AS text").coalesce(1)


@pytest.mark.parametrize("separator", [r"\W", r"[\s,x]"])
def test_batched_vocabulary_matches_unbatched(documents, separator):
    rules = TermRules(["the"], 50, 1, separator)
    actual = to_tuples(vocabulary_table(documents, rules, in_batches=True))
    assert actual == to_tuples(vocabulary_table(documents, rules)) and len(actual) > 10


@pytest.mark.parametrize(
    "rules",
    [TermRules([], 50, 1), TermRules([], 50, 2, r"[\s,]"), TermRules([], 50, 99)],
    ids=["usual", "own_separator", "no_terms"],
)
def test_batched_vectors_match_mllib(documents, rules):
    texts = documents.dropna()
    vocabulary = fit_vocabulary(documents, rules)
    tokenizer = RegexTokenizer(
        inputCol="text", outputCol="words", pattern=rules.separator
    )
    counts = vocabulary.vectorizer("words", "counts").transform(
        tokenizer.transform(texts)
    )
    idf = Vectors.dense(vocabulary.idf or [0.0])
    idf_scaler = ElementwiseProduct(
        inputCol="counts", outputCol="features", scalingVec=idf
    )
    actual = term_vectors(
        texts, ["id"], vocabulary.terms, vocabulary.idf, rules.separator
    )
    assert (
        actual.collect()
        == idf_scaler.transform(counts).select("id", "features").collect()
    )


def test_null_text_produces_empty_vector(spark):
    texts = create_df(
        spark, [(None,), ("Soup soup",), (None,)], "text string"
    ).coalesce(1)
    actual = [
        row.features
        for row in term_vectors(texts, [], ["soup"], [1.5], r"\W").collect()
    ]
    assert actual == [Vectors.sparse(1, entries) for entries in ({}, {0: 3.0}, {})]


@pytest.mark.parametrize("unused", [0, 300, 70_000])
def test_unpacked_terms_match_vector_entries(documents, unused):
    terms = [*[f"absent{n}" for n in range(unused)], "soup", "x", "ok"]
    weights = [1 + n / 7 for n in range(len(terms))]
    vectors = term_vectors(documents, [], terms, weights, r"\W").collect()
    packed = (
        pack_term_indices(documents, [], terms, r"\W")
        .toArrow()["features"]
        .combine_chunks()
    )
    for row_slice in (slice(None), slice(0, 6), slice(8, 11)):
        expected = [
            (term_index, row_index, value)
            for row_index, (vector,) in enumerate(vectors[row_slice])
            for term_index, value in zip(vector.indices, vector.values)
        ]
        assert list(zip(*unpack_terms(weights, packed[row_slice]))) == sorted(expected)
