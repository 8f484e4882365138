"""The jobs' results stated as DuckDB SQL, for checking the Spark plans.

Each constant computes, over the views ``businesses``, ``reviews`` and
``rec_requests``, exactly what the job of the same name returns.  The
statements are written straight from the definitions (catalog filters, tag
parsing, IDF, profiles, cosine, ranking), independently of the Spark code,
so agreement between the two is evidence that the distributed plan is right.

DuckDB differences handled here: casting a DOUBLE to INTEGER rounds, so
stars are truncated with ``trunc`` first; RE2's ``\\s`` is ASCII-only, so
leading white space also matches ``\\p{Z}`` (no-break and other spaces).
"""

from __future__ import annotations

from dinerec.operators.catalog import (
    DROP_NULL_CATEGORIES_SQL,
    FILTER_CATEGORY_SQL,
    FILTER_CITY_SQL,
    FILTER_POPULAR_SQL,
    PROJECT_COLUMNS_SQL,
    READ_ITEMS_SQL,
)

__all__ = [
    "DROP_NULL_CATEGORIES_SQL",
    "FILTER_CATEGORY_SQL",
    "FILTER_CITY_SQL",
    "FILTER_POPULAR_SQL",
    "PROJECT_COLUMNS_SQL",
    "READ_ITEMS_SQL",
]

READ_REVIEWS_SQL = "SELECT review_id, user_id, business_id, stars FROM reviews"

CAST_RATINGS_SQL = """
SELECT review_id, user_id, business_id, CAST(trunc(stars) AS INTEGER) AS stars FROM reviews
"""

SPLIT_BUCKET = "CAST(('0x' || substr(md5('42:' || review_id), 1, 8))::BIGINT % 100 AS INTEGER)"

SPLIT_RATINGS_SQL = f"""
SELECT review_id, {SPLIT_BUCKET} AS bucket, {SPLIT_BUCKET} < 80 AS is_train FROM reviews
"""

RATING_POLARITY_SQL = """
SELECT review_id, CAST(trunc(stars) AS INTEGER) AS stars,
       CASE WHEN CAST(trunc(stars) AS INTEGER) > 2 THEN 1 ELSE -1 END AS polarity
FROM reviews WHERE stars IS NOT NULL
"""

# Catalog, its ratings (usable, in catalog, stars truncated) and both indexes.
CATALOG_CTES = """
catalog AS (
    SELECT business_id, name, city, review_count, stars, categories
    FROM businesses
    WHERE city = 'Montréal' AND review_count > 5 AND contains(categories, 'Restaurants')
),
catalog_ratings AS (
    SELECT review_id, user_id, business_id, CAST(trunc(stars) AS INTEGER) AS stars
    FROM reviews
    WHERE user_id IS NOT NULL AND business_id IS NOT NULL AND stars IS NOT NULL
      AND business_id IN (SELECT business_id FROM catalog)
),
item_index AS (
    SELECT business_id, CAST(row_number() OVER (ORDER BY business_id) - 1 AS INTEGER) AS bid
    FROM catalog
),
user_index AS (
    SELECT user_id, count(*) AS n_ratings,
           CAST(row_number() OVER (ORDER BY count(*) DESC, user_id) - 1 AS INTEGER) AS uid
    FROM catalog_ratings GROUP BY user_id
)
"""

RESTRICT_TO_CATALOG_SQL = f"""
WITH {CATALOG_CTES}
SELECT review_id, user_id, business_id, stars FROM reviews
WHERE business_id IN (SELECT business_id FROM catalog)
"""

RATINGS_PER_USER_SQL = f"""
WITH {CATALOG_CTES}
SELECT user_id, count(*) AS n_ratings FROM catalog_ratings GROUP BY user_id
"""

KEEP_ACTIVE_USERS_SQL = f"""
WITH {CATALOG_CTES}
SELECT review_id, user_id, business_id, stars FROM catalog_ratings
WHERE user_id IN (SELECT user_id FROM catalog_ratings GROUP BY user_id HAVING count(*) >= 5)
"""

INDEX_ITEMS_SQL = f"""
WITH {CATALOG_CTES}
SELECT business_id, bid FROM item_index
"""

INDEX_USERS_SQL = f"""
WITH {CATALOG_CTES}
SELECT user_id, n_ratings, uid FROM user_index
"""

ATTACH_ITEM_INDEX_SQL = f"""
WITH {CATALOG_CTES}
SELECT r.review_id, r.user_id, r.business_id, r.stars, i.bid
FROM reviews r JOIN item_index i USING (business_id)
"""

PREPARE_RATINGS_SQL = f"""
WITH {CATALOG_CTES}
SELECT r.review_id, r.user_id, u.uid, r.business_id, i.bid, r.stars,
       {SPLIT_BUCKET.replace('review_id', 'r.review_id')} < 80 AS is_train
FROM catalog_ratings r
JOIN user_index u USING (user_id)
JOIN item_index i USING (business_id)
WHERE u.n_ratings >= 5
"""

GLOBAL_MEAN_BASELINE_SQL = f"""
WITH prepared AS ({PREPARE_RATINGS_SQL}),
m AS (SELECT avg(stars::DOUBLE) AS train_mean FROM prepared WHERE is_train)
SELECT (SELECT train_mean FROM m) AS train_mean,
       sqrt(avg(power((SELECT train_mean FROM m) - stars, 2))) AS rmse,
       avg(abs((SELECT train_mean FROM m) - stars)) AS mae,
       count(*) AS rows_scored
FROM prepared WHERE NOT is_train
"""

SAVE_MODEL_SQL = f"""
WITH {CATALOG_CTES}
SELECT 'user' AS kind, user_id AS key, uid AS idx FROM user_index
UNION ALL
SELECT 'item' AS kind, business_id AS key, bid AS idx FROM item_index
"""

# The content model: tags, IDF, content ratings, vectors and profiles.
CONTENT_CTES = (
    CATALOG_CTES
    + r""",
tokens AS (
    SELECT business_id, regexp_replace(tok, '^[\s\p{Z}]+', '') AS tag
    FROM (SELECT business_id, unnest(string_split(categories, ',')) AS tok FROM catalog)
),
item_tags AS (SELECT DISTINCT business_id, tag FROM tokens WHERE tag <> 'Restaurants'),
tagged AS (SELECT business_id, count(*) AS n_tags FROM item_tags GROUP BY business_id),
idf AS (
    SELECT tag, count(*) AS df, log10((SELECT count(*) FROM tagged)::DOUBLE / count(*)) AS idf
    FROM item_tags GROUP BY tag
),
tf AS (
    SELECT t.business_id, t.tag, 1.0::DOUBLE / sqrt(g.n_tags) AS tf
    FROM item_tags t JOIN tagged g USING (business_id)
),
content_rows AS (
    SELECT review_id, user_id, business_id, CAST(trunc(stars) AS INTEGER) AS stars
    FROM reviews
    WHERE user_id IS NOT NULL AND business_id IS NOT NULL AND stars IS NOT NULL
      AND business_id IN (SELECT business_id FROM tagged)
),
content_user_index AS (
    SELECT user_id, CAST(row_number() OVER (ORDER BY count(*) DESC, user_id) - 1 AS INTEGER) AS uid
    FROM content_rows GROUP BY user_id
),
content_ratings AS (
    SELECT *, CAST(('0x' || substr(md5('42:' || review_id), 1, 8))::BIGINT % 100 AS INTEGER) < 80 AS is_train
    FROM content_rows
    WHERE user_id IN (SELECT user_id FROM content_rows GROUP BY user_id HAVING count(*) >= 5)
),
rated_items AS (SELECT business_id, count(*) AS n_ratings FROM content_ratings GROUP BY business_id),
item_vectors AS (
    SELECT tf.business_id, tf.tag, tf.tf * idf.idf AS weight
    FROM tf JOIN idf USING (tag)
    WHERE tf.business_id IN (SELECT business_id FROM rated_items)
),
item_norms AS (
    SELECT business_id, sqrt(sum(weight * weight)) AS item_norm FROM item_vectors GROUP BY business_id
),
profile_sums AS (
    SELECT r.user_id, tf.tag, sum(CASE WHEN r.stars > 2 THEN 1.0 ELSE -1.0 END * tf.tf) AS w
    FROM content_ratings r JOIN tf USING (business_id)
    WHERE r.is_train
    GROUP BY r.user_id, tf.tag
),
profiles AS (
    SELECT user_id, tag, CASE WHEN abs(w) < 1e-9 THEN 0.0::DOUBLE ELSE w END AS weight FROM profile_sums
),
profile_users AS (
    SELECT user_id, CAST(count(*) FILTER (WHERE abs(weight) > 1e-9) AS INTEGER) AS n_tags,
           sqrt(sum(weight * weight)) AS norm
    FROM profiles GROUP BY user_id
),
kept_users AS (SELECT * FROM profile_users WHERE norm > 1e-9)
"""
)


def _scored_pairs_ctes(pairs: str, prefix: str) -> str:
    """CTEs scoring the (user_id, business_id) rows of CTE ``pairs``."""
    return f"""
{prefix}_dots AS (
    SELECT p.user_id, p.business_id, sum(v.weight * coalesce(pr.weight, 0.0)) AS dot
    FROM (SELECT DISTINCT user_id, business_id FROM {pairs}) p
    JOIN item_vectors v ON v.business_id = p.business_id
    LEFT JOIN profiles pr ON pr.user_id = p.user_id AND pr.tag = v.tag
    GROUP BY p.user_id, p.business_id
),
{prefix}_scored AS (
    SELECT d.user_id, d.business_id,
           CASE WHEN abs(d.dot) < 1e-9 THEN 0.0::DOUBLE ELSE d.dot END AS dot,
           n.item_norm, u.norm AS profile_norm
    FROM {prefix}_dots d
    JOIN item_norms n USING (business_id)
    JOIN kept_users u USING (user_id)
),
{prefix}_cos AS (
    SELECT *, CASE WHEN item_norm = 0 THEN NULL
                   WHEN abs(dot / (item_norm * profile_norm)) < 1e-9 THEN 0.0::DOUBLE
                   ELSE dot / (item_norm * profile_norm) END AS cos
    FROM {prefix}_scored
)"""


HELDOUT_CTES = (
    CONTENT_CTES
    + """,
test_rows AS (
    SELECT review_id, user_id, business_id, stars FROM content_ratings
    WHERE NOT is_train AND user_id IN (SELECT user_id FROM kept_users)
),"""
    + _scored_pairs_ctes("test_rows", "heldout")
    + """,
heldout AS (
    SELECT t.review_id, t.user_id, t.business_id, t.stars, c.dot, c.item_norm, c.profile_norm, c.cos,
           3 + 2 * c.cos AS prediction
    FROM test_rows t JOIN heldout_cos c USING (user_id, business_id)
)
"""
)

# Candidates of the requested users: every item with a vector, minus rated items.
def _recommend_ctes(targets_sql: str) -> str:
    return (
        CONTENT_CTES
        + f""",
targets AS ({targets_sql}),
history AS (
    SELECT DISTINCT user_id, business_id FROM content_ratings WHERE user_id IN (SELECT user_id FROM targets)
),
candidates AS (SELECT t.user_id, n.business_id FROM targets t CROSS JOIN item_norms n),
unseen AS (
    SELECT c.user_id, c.business_id FROM candidates c
    WHERE NOT EXISTS (SELECT 1 FROM history h WHERE h.user_id = c.user_id AND h.business_id = c.business_id)
),"""
        + _scored_pairs_ctes("unseen", "unseen")
        + """,
ranked AS (
    SELECT user_id, business_id, 3 + 2 * cos AS prediction,
           CAST(row_number() OVER (PARTITION BY user_id ORDER BY round(3 + 2 * cos, 6) DESC, business_id)
                AS INTEGER) AS rank
    FROM unseen_cos WHERE cos IS NOT NULL
)
"""
    )


REQUESTED_PROFILE_USERS = """
    SELECT DISTINCT user_id FROM rec_requests
    WHERE user_id IS NOT NULL AND user_id IN (SELECT user_id FROM kept_users)
"""
REQUESTED_USERS = "SELECT DISTINCT user_id FROM rec_requests WHERE user_id IS NOT NULL"
TOP_CONTENT_USER = """
    SELECT user_id FROM content_user_index WHERE uid = 0 AND user_id IN (SELECT user_id FROM kept_users)
"""
ALL_PROFILE_USERS = "SELECT user_id FROM kept_users"

RECOMMEND_CTES = _recommend_ctes(REQUESTED_PROFILE_USERS)

ITEM_TAGS_SQL = f"WITH {CONTENT_CTES} SELECT business_id, tag FROM item_tags"
DROP_UNTAGGED_ITEMS_SQL = f"WITH {CONTENT_CTES} SELECT business_id, CAST(n_tags AS INTEGER) AS n_tags FROM tagged"
TAG_VOCABULARY_SQL = f"WITH {CONTENT_CTES} SELECT DISTINCT tag FROM item_tags"
CORPUS_SIZE_SQL = f"WITH {CONTENT_CTES} SELECT count(*) AS n_items FROM tagged"
TAG_DOCUMENT_FREQUENCY_SQL = f"WITH {CONTENT_CTES} SELECT tag, df FROM idf"
TAG_IDF_SQL = f"WITH {CONTENT_CTES} SELECT tag, df, idf FROM idf"
ITEM_NORMS_SQL = f"""WITH {CONTENT_CTES}
SELECT business_id, CAST(n_tags AS INTEGER) AS n_tags, sqrt(n_tags) AS norm FROM tagged"""
ITEM_TF_SQL = f"WITH {CONTENT_CTES} SELECT business_id, tag, tf FROM tf"
ITEM_TFIDF_SQL = f"WITH {CONTENT_CTES} SELECT business_id, tag, weight FROM item_vectors"
KEEP_RATED_ITEMS_SQL = f"WITH {CONTENT_CTES} SELECT business_id, n_ratings FROM rated_items"
ATTACH_ITEM_FEATURES_SQL = f"""WITH {CONTENT_CTES}
SELECT r.review_id, r.user_id, r.business_id, r.stars, tf.tag, tf.tf
FROM content_ratings r JOIN tf USING (business_id) WHERE r.is_train"""
USER_PROFILES_SQL = f"WITH {CONTENT_CTES} SELECT user_id, tag, weight FROM profiles"
DROP_EMPTY_PROFILES_SQL = f"WITH {CONTENT_CTES} SELECT user_id, n_tags, norm FROM kept_users"
BUILD_CONTENT_MODEL_SQL = f"""WITH {CONTENT_CTES}
SELECT n.business_id, i.bid, CAST(t.n_tags AS INTEGER) AS n_tags, n.item_norm AS norm
FROM item_norms n JOIN tagged t USING (business_id) JOIN item_index i USING (business_id)"""

PAIR_VECTORS_SQL = f"""WITH {HELDOUT_CTES}
SELECT review_id, user_id, business_id, stars, dot, item_norm, profile_norm FROM heldout"""
SCORE_HELDOUT_CONTENT_SQL = f"""WITH {HELDOUT_CTES}
SELECT review_id, user_id, business_id, stars, prediction FROM heldout WHERE cos IS NOT NULL"""
EVALUATE_CONTENT_SQL = f"""WITH {HELDOUT_CTES}
SELECT sqrt(avg(power(prediction - stars, 2))) AS rmse, avg(abs(prediction - stars)) AS mae,
       count(*) AS rows_scored
FROM heldout WHERE cos IS NOT NULL"""
RMSE_SQL = f"""WITH {HELDOUT_CTES}
SELECT sqrt(avg(power(prediction - stars, 2))) AS rmse FROM heldout WHERE cos IS NOT NULL"""
MAE_SQL = f"""WITH {HELDOUT_CTES}
SELECT avg(abs(prediction - stars)) AS mae FROM heldout WHERE cos IS NOT NULL"""

USER_HISTORY_SQL = f"""WITH {CONTENT_CTES}
SELECT DISTINCT user_id, business_id FROM content_ratings
WHERE user_id IN ({REQUESTED_USERS})"""
CANDIDATE_PAIRS_SQL = f"WITH {RECOMMEND_CTES} SELECT user_id, business_id FROM candidates"
EXCLUDE_SEEN_SQL = f"WITH {RECOMMEND_CTES} SELECT user_id, business_id FROM unseen"
COSINE_SCORES_SQL = f"WITH {RECOMMEND_CTES} SELECT user_id, business_id, cos FROM unseen_cos WHERE cos IS NOT NULL"
RESCALE_SCORES_SQL = f"""WITH {RECOMMEND_CTES}
SELECT user_id, business_id, 3 + 2 * cos AS prediction FROM unseen_cos WHERE cos IS NOT NULL"""
RANK_SCORES_SQL = f"WITH {RECOMMEND_CTES} SELECT user_id, business_id, prediction, rank FROM ranked"
TOP_K_SQL = f"WITH {RECOMMEND_CTES} SELECT user_id, business_id, prediction, rank FROM ranked WHERE rank <= 20"
ATTACH_ITEM_DETAILS_SQL = f"""WITH {RECOMMEND_CTES}
SELECT r.user_id, r.business_id, r.prediction, r.rank, c.name, c.review_count, c.stars AS business_rating,
       c.categories
FROM ranked r JOIN catalog c USING (business_id) WHERE r.rank <= 20"""


def _recommend_select(ctes: str) -> str:
    return f"""WITH {ctes}
SELECT r.user_id, u.uid, r.business_id, i.bid, c.name, r.prediction, c.review_count,
       c.stars AS business_rating, c.categories, r.rank
FROM ranked r
JOIN catalog c USING (business_id)
JOIN content_user_index u USING (user_id)
JOIN item_index i USING (business_id)
WHERE r.rank <= 20"""


RECOMMEND_CONTENT_SQL = _recommend_select(RECOMMEND_CTES)
RECOMMEND_CONTENT_TOP_USER_SQL = _recommend_select(_recommend_ctes(TOP_CONTENT_USER))
RECOMMEND_CONTENT_ALL_USERS_SQL = f"""WITH {_recommend_ctes(ALL_PROFILE_USERS)}
SELECT user_id, business_id, prediction, rank FROM ranked WHERE rank <= 20"""

RECOMMENDED_TAG_COUNTS_SQL = rf"""WITH recs AS ({RECOMMEND_CONTENT_SQL}),
rec_tokens AS (
    SELECT user_id, regexp_replace(tok, '^[\s\p{{Z}}]+', '') AS tag
    FROM (SELECT user_id, unnest(string_split(categories, ',')) AS tok FROM recs)
)
SELECT user_id, tag, count(*) AS n FROM rec_tokens WHERE tag <> 'Restaurants' GROUP BY user_id, tag"""

STREAM_RECOMMEND_REQUESTS_SQL = f"""WITH {_recommend_ctes(REQUESTED_PROFILE_USERS)}
SELECT q.request_id, r.user_id, r.business_id, r.prediction, r.rank
FROM rec_requests q JOIN ranked r ON r.user_id = q.user_id
WHERE r.rank <= q.k"""

INGEST_BUSINESSES_SQL = """
SELECT business_id, name, city, review_count, stars, categories FROM businesses
WHERE business_id IS NOT NULL
  AND business_id IN (SELECT business_id FROM businesses GROUP BY business_id HAVING count(*) = 1)
"""

INGEST_REVIEWS_SQL = """
SELECT DISTINCT review_id, user_id, business_id, stars, useful, funny, cool, text, date FROM reviews
WHERE review_id IS NOT NULL AND user_id IS NOT NULL AND business_id IS NOT NULL AND stars IS NOT NULL
  AND stars BETWEEN 1 AND 5
"""

ITEM_POPULARITY_SQL = f"""
WITH {CATALOG_CTES},
counts AS (
    SELECT business_id, count(*) AS n_ratings, count(DISTINCT user_id) AS n_reviewers,
           avg(stars::DOUBLE) AS mean_stars
    FROM catalog_ratings GROUP BY business_id
)
SELECT c.business_id, c.review_count, coalesce(n.n_ratings, 0) AS n_ratings,
       coalesce(n.n_reviewers, 0) AS n_reviewers, c.stars AS stored_stars, n.mean_stars
FROM catalog c LEFT JOIN counts n USING (business_id)
"""

USER_COVERAGE_SQL = f"""
WITH prepared AS ({PREPARE_RATINGS_SQL}),
{CONTENT_CTES},
targets AS (SELECT DISTINCT user_id FROM rec_requests WHERE user_id IS NOT NULL)
SELECT t.user_id,
       (SELECT count(*) FROM reviews r WHERE r.user_id = t.user_id) AS n_reviews,
       (SELECT count(*) FROM catalog_ratings r WHERE r.user_id = t.user_id) AS n_catalog_ratings,
       t.user_id IN (SELECT user_id FROM prepared WHERE is_train) AS has_factor,
       t.user_id IN (SELECT user_id FROM kept_users) AS has_profile
FROM targets t
"""

SIMILAR_RESTAURANTS_SQL = f"""
WITH {CONTENT_CTES},
vectors AS (SELECT business_id, tag, tf * idf AS weight FROM tf JOIN idf USING (tag)),
norms AS (SELECT business_id, sqrt(sum(weight * weight)) AS norm FROM vectors GROUP BY business_id),
dots AS (
    SELECT a.business_id, b.business_id AS similar_id, sum(a.weight * b.weight) AS dot
    FROM vectors a JOIN vectors b USING (tag)
    WHERE a.business_id <> b.business_id
    GROUP BY ALL
),
similar_pairs AS (
    SELECT d.business_id, d.similar_id, d.dot / (a.norm * b.norm) AS similarity
    FROM dots d JOIN norms a USING (business_id) JOIN norms b ON b.business_id = d.similar_id
    WHERE a.norm > 0 AND b.norm > 0
)
SELECT business_id, similar_id, similarity,
       CAST(row_number() OVER (PARTITION BY business_id ORDER BY round(similarity, 6) DESC, similar_id) AS INTEGER) AS rank
FROM similar_pairs WHERE similarity >= 1e-9
QUALIFY rank <= 20
"""

EXPLAIN_RECOMMENDATIONS_SQL = f"""
WITH {CONTENT_CTES},
recs AS ({RECOMMEND_CONTENT_ALL_USERS_SQL}),
parts AS (
    SELECT r.user_id, r.business_id, r.rank, p.tag, 2 * p.weight * v.weight / (u.norm * n.item_norm) AS contribution
    FROM recs r
    JOIN item_vectors v USING (business_id)
    JOIN item_norms n USING (business_id)
    JOIN profiles p ON p.user_id = r.user_id AND p.tag = v.tag
    JOIN kept_users u ON u.user_id = r.user_id
)
SELECT * FROM parts WHERE abs(contribution) >= 1e-9
"""

LIKED_TOGETHER_SQL = f"""
WITH prepared AS ({PREPARE_RATINGS_SQL}),
likes AS (SELECT DISTINCT user_id, business_id FROM prepared WHERE stars > 2),
likers AS (SELECT business_id, count(*) AS n FROM likes GROUP BY business_id),
both_liked AS (
    SELECT a.business_id, b.business_id AS also_liked_id, count(*) AS n_users
    FROM likes a JOIN likes b USING (user_id)
    WHERE a.business_id <> b.business_id
    GROUP BY ALL HAVING count(*) >= 5
)
SELECT p.business_id, p.also_liked_id, p.n_users, p.n_users / a.n AS confidence,
       (p.n_users / a.n) / (b.n / (SELECT count(DISTINCT user_id) FROM likes)) AS lift
FROM both_liked p JOIN likers a USING (business_id) JOIN likers b ON b.business_id = p.also_liked_id
"""
