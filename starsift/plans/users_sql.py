"""DuckDB SQL for the user profile queries."""

from starsift.plans.shared_sql import CLEANED_REVIEWS, user_profiles_sql

_PROFILES = user_profiles_sql(CLEANED_REVIEWS)


def _z_score(feature: str) -> str:
    return f"""coalesce(
        ({feature} - avg({feature}) OVER ()) / nullif(stddev_samp({feature}) OVER (), 0), 0)"""


USER_PROFILES = f"SELECT * FROM {_PROFILES}"

SCALED_PROFILES = f"""
    SELECT user_id, {_z_score("review_count")} AS z_review_count,
           {_z_score("avg_rating_given")} AS z_rating, {_z_score("avg_review_length")} AS z_length
    FROM {_PROFILES}"""

ACTIVITY_DISTRIBUTION = f"""
    WITH levels AS (
        SELECT review_count, count(*) AS user_count, avg(avg_rating_given) AS mean_rating,
               avg(avg_review_length) AS mean_length, sum(review_count) AS written
        FROM {_PROFILES} GROUP BY review_count)
    SELECT * EXCLUDE (written),
           sum(user_count) OVER so_far / sum(user_count) OVER () AS cumulative_user_share,
           sum(written) OVER so_far / sum(written) OVER () AS cumulative_review_share
    FROM levels WINDOW so_far AS (ORDER BY review_count)"""

RATING_GROUP_SILHOUETTE = f"""
    WITH points AS (
        SELECT user_id, floor(avg_rating_given)::INT AS rating_group, review_count::DOUBLE AS x,
               avg_rating_given AS y, avg_review_length AS z
        FROM {_PROFILES}),
    sums AS (
        SELECT rating_group AS id, count(*) AS n, sum(x) AS x, sum(y) AS y, sum(z) AS z,
               sum(x * x + y * y + z * z) AS squares
        FROM points GROUP BY rating_group),
    distances AS (
        SELECT user_id, rating_group, g.id, g.n,
               g.n * (x * x + y * y + z * z) + g.squares
               - 2 * (x * g.x + y * g.y + z * g.z) AS total
        FROM (SELECT *, unnest((SELECT list(sums) FROM sums)) AS g FROM points)),
    sides AS (
        SELECT rating_group, max(total / nullif(n - 1, 0)) FILTER (id = rating_group) AS a,
               min(total / n) FILTER (id <> rating_group) AS b
        FROM distances GROUP BY user_id, rating_group),
    scores AS (
        SELECT rating_group,
               CASE WHEN b IS NULL THEN NULL WHEN a IS NULL OR a = b THEN 0
                    ELSE (b - a) / greatest(a, b) END AS score
        FROM sides)
    SELECT rating_group, count(*) AS user_count, avg(score) AS group_silhouette,
           (SELECT avg(score) FROM scores) AS overall_silhouette
    FROM scores GROUP BY rating_group"""
