"""DuckDB SQL stating what the feedback and social feed reports return."""

FEEDBACK_BY_MONTH = """SELECT source, CAST(date_trunc('month', timestamp) AS DATE) AS month, count(*)::BIGINT AS feedback,
       count(*) FILTER (WHERE rating BETWEEN 1 AND 5)::BIGINT AS rated,
       count(*) FILTER (WHERE comment IS NOT NULL AND regexp_replace(comment, '^\\s+|\\s+$', '', 'g') <> '')::BIGINT
         AS commented
FROM (SELECT DISTINCT * FROM feedback) GROUP BY 1, 2"""

SOCIAL_POSTS_BY_PLATFORM_DAY = """SELECT platform, CAST(timestamp AS DATE) AS day, count(*)::BIGINT AS posts
FROM (SELECT DISTINCT * FROM social_posts) WHERE timestamp IS NOT NULL GROUP BY 1, 2"""

STORE_FEEDBACK_RATINGS = """SELECT store_id, CAST(date_trunc('month', timestamp) AS DATE) AS month,
       count(*)::BIGINT AS feedback,
       count(*) FILTER (WHERE rating BETWEEN 1 AND 5)::BIGINT AS rated,
       avg(rating) FILTER (WHERE rating BETWEEN 1 AND 5) AS avg_rating,
       count(*) FILTER (WHERE rating = 1)::BIGINT AS rating_1,
       count(*) FILTER (WHERE rating = 2)::BIGINT AS rating_2,
       count(*) FILTER (WHERE rating = 3)::BIGINT AS rating_3,
       count(*) FILTER (WHERE rating = 4)::BIGINT AS rating_4,
       count(*) FILTER (WHERE rating = 5)::BIGINT AS rating_5
FROM (SELECT DISTINCT * FROM feedback) WHERE source = 'store' GROUP BY 1, 2"""

ORACLES = {
    "feedback_by_month": FEEDBACK_BY_MONTH,
    "social_posts_by_platform_day": SOCIAL_POSTS_BY_PLATFORM_DAY,
    "store_feedback_ratings": STORE_FEEDBACK_RATINGS,
}
