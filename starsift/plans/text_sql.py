"""DuckDB SQL for the text analysis queries."""

from starsift.plans.shared_sql import USABLE_REVIEWS, draw

_DOCUMENT_CTES = f"""
    documents AS MATERIALIZED (
        SELECT row_number() OVER () AS document, review_id, business_id, stars,
               {draw("split", "review_id")} >= 0.8 AS held_out, words,
               list_filter(words, lambda token: NOT list_contains(unwanted, token)) AS filtered
        FROM (SELECT *, regexp_extract_all(lower(text), '[a-z0-9_]+') AS words,
                     (SELECT coalesce(list(lower(word)), []) FROM stop_words) AS unwanted
              FROM {USABLE_REVIEWS})),
    counts AS (
        SELECT document, review_id, business_id, stars, held_out, term, count(*)::INT AS term_count
        FROM (SELECT *, unnest(filtered) AS term FROM documents) GROUP BY ALL)"""


def _vocabulary_ctes(fit_filter: str = "true") -> str:
    return f"""{_DOCUMENT_CTES},
    vocabulary AS (
        SELECT term, row_number() OVER (ORDER BY sum(term_count) DESC, term)::INT - 1 AS term_index,
               sum(term_count)::BIGINT AS total_count, count(*) AS doc_count,
               ln(((SELECT count(*) FROM documents WHERE {fit_filter}) + 1) / (count(*) + 1)) AS idf
        FROM counts WHERE {fit_filter} GROUP BY term HAVING count(*) >= 5
        QUALIFY term_index < 1000)"""


REVIEW_TOKENS = (
    f"WITH {_DOCUMENT_CTES} SELECT review_id, words, filtered FROM documents"
)

VOCABULARY = f"WITH {_vocabulary_ctes()} SELECT * FROM vocabulary"

TF_IDF_WEIGHTS = f"""
    WITH {_vocabulary_ctes()}
    SELECT review_id, term, term_index, term_count, term_count * idf AS weight
    FROM counts JOIN vocabulary USING (term)"""

HELD_OUT_TERM_COUNTS = f"""
    WITH {_vocabulary_ctes("NOT held_out")},
    vectors AS (
        SELECT document, list(term_index ORDER BY term_index) AS indices,
               list(term_count ORDER BY term_index) AS occurrences, sum(term_count) AS known
        FROM counts JOIN vocabulary USING (term) GROUP BY document)
    SELECT review_id, coalesce(indices, []) AS term_indices,
           coalesce(occurrences, []) AS term_counts,
           (len(filtered) - coalesce(known, 0))::INT AS unknown_tokens
    FROM documents LEFT JOIN vectors USING (document) WHERE held_out"""

TERM_RATING_PROFILE = f"""
    WITH {_vocabulary_ctes()},
    overall AS (
        SELECT stars, count(*) / sum(count(*)) OVER () AS share FROM documents GROUP BY stars),
    cells AS (
        SELECT DISTINCT term, stars, count(*) OVER (PARTITION BY term, stars) AS doc_count,
               doc_count / count(*) OVER (PARTITION BY term) AS term_share,
               avg(stars) OVER (PARTITION BY term) AS term_avg_rating
        FROM counts WHERE term IN (SELECT term FROM vocabulary))
    SELECT term, stars, doc_count, term_share, term_share / share AS lift, term_avg_rating
    FROM cells JOIN overall USING (stars)"""

BUSINESS_TOP_TERMS = f"""
    WITH {_vocabulary_ctes()},
    weights AS (
        SELECT business_id, term, sum(term_count)::BIGINT AS term_count,
               sum(term_count) * idf AS weight
        FROM counts JOIN vocabulary USING (term) GROUP BY business_id, term, idf)
    SELECT business_id,
           row_number() OVER (PARTITION BY business_id ORDER BY weight DESC, term)::INT AS position,
           term, term_count, weight
    FROM weights QUALIFY position <= 5"""
