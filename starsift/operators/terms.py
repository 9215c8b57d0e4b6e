"""Vocabulary, term counts and TF-IDF weights. Every row with a ``text`` is one document."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import CountVectorizerModel, StopWordsRemover
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    arrays_zip,
    asc,
    broadcast,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    explode,
    explode_outer,
    first,
    get,
    inline,
    lit,
    ln,
    map_from_entries,
    map_values,
    posexplode,
    row_number,
    struct,
    unwrap_udt,
)

from starsift.functions.literals import complex_literal
from starsift.functions.text import TOKEN_SEPARATOR, tokens, remove_words
from starsift.operators.rows import top_rows_per_group
from starsift.operators.term_batches import partial_term_totals
from starsift.runtime import create_small_dataframe

# The default number of terms, and the documents that a term must occur in.
VOCABULARY_SIZE = 1000
MIN_DOCUMENTS = 5

# No token is empty, so the empty term is free to stand for "any document". Counting it like
# a term yields the number of documents from the same scan.
ALL_DOCUMENTS_SENTINEL = ""


@dataclass(frozen=True)
class TermRules:
    """What counts as a term, and which terms enter the vocabulary.

    The vocabulary is the ``size`` terms with the most occurrences among those found in at
    least ``min_documents``; ties go by term. ``stop_words=None`` means MLlib's English list.
    """

    stop_words: Collection[str] | None = None
    size: int = VOCABULARY_SIZE
    min_documents: int = MIN_DOCUMENTS
    separator: str = TOKEN_SEPARATOR

    def excluded(self) -> list[str]:
        """The stop words in lower case."""
        words = self.stop_words
        if words is None:
            words = StopWordsRemover.loadDefaultStopWords("english")
        return sorted({word.lower() for word in words if word})


@dataclass(frozen=True)
class Vocabulary:
    """Learned terms in index order, with their inverse document frequencies."""

    terms: list[str]
    idf: list[float]

    def vectorizer(self, words: str, output: str) -> CountVectorizerModel:
        """The MLlib stage that turns a token list into a sparse vector of term counts."""
        # MLlib needs at least one term; the empty one never matches.
        return CountVectorizerModel.from_vocabulary(self.terms or [""], words, output)


def tokenize(documents: DataFrame, rules: TermRules = TermRules()) -> DataFrame:
    """Add each text's tokens as ``words``, and as ``filtered`` without the stop words."""
    with_words = documents.withColumn("words", tokens("text", rules.separator))
    return with_words.withColumn("filtered", remove_words("words", rules.excluded()))


def vocabulary_table(
    documents: DataFrame, rules: TermRules = TermRules(), in_batches: bool = False
) -> DataFrame:
    """Per ``term``: ``term_index``, ``total_count``, ``doc_count`` and ``idf``, from one scan.

    With N documents, ``idf`` is ``ln((N + 1) / (doc_count + 1))``. Counting ``in_batches`` gives
    the same rows; it starts Python workers, but is several times faster on a large table.
    """
    totals = (
        _batched_term_totals(documents, rules)
        if in_batches
        else _term_totals(documents, rules)
    )
    ranked = _top_terms(totals, rules, "doc_count")
    idf = ln((col("of_all_documents") + 1) / (col("doc_count") + 1))
    return ranked.select(
        "term", "term_index", "total_count", "doc_count", idf.alias("idf")
    )


def fit_vocabulary(
    documents: DataFrame, rules: TermRules = TermRules(), in_batches: bool = False
) -> Vocabulary:
    """Learn the vocabulary. Only its ``rules.size`` terms are collected."""
    table = vocabulary_table(documents, rules, in_batches)
    rows = sorted(table.collect(), key=lambda row: row.term_index)
    return Vocabulary([row.term for row in rows], [row.idf for row in rows])


def term_counts(documents: DataFrame, words: str, vocabulary: Vocabulary) -> DataFrame:
    """Add the ascending ``term_indices`` found in a token list, and their ``term_counts``.

    Terms are counted within each row, so there is no shuffle and no need for a document key.
    """
    counted = vocabulary.vectorizer(words, "_vector").transform(documents)
    vector = unwrap_udt("_vector")
    return counted.withColumns(
        {
            "term_indices": vector["indices"],
            "term_counts": vector["values"].cast("array<int>"),
        }
    ).drop("_vector")


def vocabulary_coverage(
    documents: DataFrame, vocabulary: Vocabulary, rules: TermRules = TermRules()
) -> DataFrame:
    """:func:`term_counts` of each text, with the number of ``unknown_tokens`` they miss."""
    counted = term_counts(tokenize(documents, rules), "filtered", vocabulary)
    known = aggregate("term_counts", lit(0), lambda total, count: total + count)
    unknown = F.size("filtered") - known
    return counted.withColumn("unknown_tokens", unknown).drop("words", "filtered")


def tf_idf(
    documents: DataFrame, vocabulary: Vocabulary, rules: TermRules = TermRules()
) -> DataFrame:
    """One row per document and vocabulary term in it; ``weight`` is ``term_count`` times IDF."""
    with_words = documents.withColumn("words", tokens("text", rules.separator))
    entries = inline(arrays_zip("term_indices", "term_counts"))
    found = term_counts(with_words, "words", vocabulary).select(
        *documents.columns, entries.alias("term_index", "term_count")
    )
    return _with_tf_idf_weight(found, vocabulary)


def top_terms_per_business(
    reviews: DataFrame, rules: TermRules = TermRules(), count: int = 5
) -> DataFrame:
    """The ``count`` vocabulary terms with the most TF-IDF weight in each business's reviews."""
    vocabulary = fit_vocabulary(reviews, rules)
    numbered = [
        {"term": term, "term_index": index}
        for index, term in enumerate(vocabulary.terms)
    ]
    # At most rules.size rows. Shuffling a term's number is cheaper than shuffling its text.
    numbers = create_small_dataframe(
        reviews.sparkSession, numbered, "term string, term_index int"
    )
    counts = (
        reviews.select(
            "business_id", explode(tokens("text", rules.separator)).alias("term")
        )
        .join(broadcast(numbers), "term")
        .groupBy("business_id", "term_index")
        .agg(F.count("*").alias("term_count"))
    )
    weighted = _with_tf_idf_weight(counts, vocabulary)
    top = top_rows_per_group(
        weighted, ["business_id"], [desc("weight"), asc("term")], count
    )
    return top.select("business_id", "position", "term", "term_count", "weight")


def term_rating_profile(
    reviews: DataFrame, rules: TermRules = TermRules()
) -> DataFrame:
    """How the reviews that hold each vocabulary term spread over the stars, from one scan.

    ``term_share`` is the fraction of the term's reviews with those stars, and ``lift`` its
    ratio to the same fraction of all reviews.
    """
    totals = (
        _term_totals(reviews, rules, by=["stars"])
        .groupBy("term")
        .agg(
            F.sum("total_count").alias("total_count"),
            F.sum("doc_count").alias("doc_count"),
            # One entry per stars value.
            map_from_entries(collect_list(struct("stars", "doc_count"))).alias(
                "by_stars"
            ),
        )
    )
    cells = _top_terms(totals, rules, "by_stars").select(
        "term",
        "of_all_documents",
        col("doc_count").alias("term_docs"),
        explode_outer("by_stars").alias("stars", "doc_count"),
    )
    docs = col("doc_count")
    overall = col("of_all_documents")
    all_docs = aggregate(
        map_values(overall), lit(0.0), lambda total, count: total + count
    )
    share = docs / col("term_docs")
    star_sum = F.sum(docs * col("stars").cast("double")).over(
        Window.partitionBy("term")
    )
    return cells.select(
        "term",
        "stars",
        "doc_count",
        share.alias("term_share"),
        (share / (overall[col("stars")] / all_docs)).alias("lift"),
        (star_sum / col("term_docs")).alias("term_avg_rating"),
    )


def _with_tf_idf_weight(counts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add the ``term`` and its TF-IDF ``weight`` to rows of ``term_index`` and ``term_count``."""
    idf = get(complex_literal(vocabulary.idf, "array<double>"), "term_index")
    term = get(complex_literal(vocabulary.terms, "array<string>"), "term_index")
    return counts.withColumns({"term": term, "weight": col("term_count") * idf})


def _term_totals(
    documents: DataFrame, rules: TermRules, by: Sequence[str] = ()
) -> DataFrame:
    """``total_count`` and ``doc_count`` per term, including :data:`EVERY_DOCUMENT`.

    Each text is exploded into its tokens followed by its distinct tokens. Both figures are
    then plain counts that combine before the shuffle, where a distinct count of documents
    would shuffle one row per document and term.
    """
    words = documents.select(*by, tokens("text", rules.separator).alias("words"))
    listed = concat(
        "words", array_distinct("words"), array(lit(ALL_DOCUMENTS_SENTINEL))
    )
    terms = words.withColumn("length", F.size("words")).select(
        *by, "length", posexplode(listed).alias("place", "term")
    )
    is_occurrence = col("place") < col("length")
    return (
        terms.filter(~col("term").isin(*rules.excluded()))
        .groupBy(*by, "term")
        .agg(
            count_if(is_occurrence).alias("total_count"),
            count_if(~is_occurrence).alias("doc_count"),
        )
    )


def _batched_term_totals(documents: DataFrame, rules: TermRules) -> DataFrame:
    """:func:`_term_totals` from the totals of each batch of documents."""
    return (
        partial_term_totals(documents, rules.separator)
        .filter(~col("term").isin(*rules.excluded()))
        .groupBy("term")
        .agg(
            F.sum("total_count").alias("total_count"),
            F.sum("doc_count").alias("doc_count"),
        )
    )


def _top_terms(totals: DataFrame, rules: TermRules, overall: str) -> DataFrame:
    """The vocabulary rows of ``totals``, with ``term_index`` and ``of_all_documents``.

    The latter is the column ``overall`` of the :data:`EVERY_DOCUMENT` row. The window comes
    after the limit, so it never sees more rows than the vocabulary has.
    """
    is_term = col("term") != ALL_DOCUMENTS_SENTINEL
    order = [is_term.asc(), desc("total_count"), asc("term")]
    ranking = Window.orderBy(*order)
    eligible = totals.filter((col("doc_count") >= rules.min_documents) | ~is_term)
    return (
        eligible.orderBy(*order)
        .limit(rules.size + 1)
        .withColumns(
            {
                "term_index": row_number().over(ranking) - 2,
                "of_all_documents": first(overall).over(ranking),
            }
        )
        .filter(is_term)
    )
