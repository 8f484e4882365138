"""Every exact job agrees with its DuckDB statement on the sample tables."""

from __future__ import annotations

import math

import duckdb
import pytest

from dinerec.plans import duckdb_sql as sql
from dinerec.plans import jobs
from dinerec.streaming import jobs as stream_jobs

CASES = [
    ("read_items", jobs.read_items, sql.READ_ITEMS_SQL),
    ("read_reviews", jobs.read_reviews, sql.READ_REVIEWS_SQL),
    ("filter_city", jobs.filter_city, sql.FILTER_CITY_SQL),
    ("filter_popular", jobs.filter_popular, sql.FILTER_POPULAR_SQL),
    ("filter_category", jobs.filter_category, sql.FILTER_CATEGORY_SQL),
    ("drop_null_categories", jobs.drop_null_categories, sql.DROP_NULL_CATEGORIES_SQL),
    ("project_columns", jobs.project_columns, sql.PROJECT_COLUMNS_SQL),
    ("cast_ratings", jobs.cast_ratings, sql.CAST_RATINGS_SQL),
    ("restrict_to_catalog", jobs.restrict_to_catalog, sql.RESTRICT_TO_CATALOG_SQL),
    ("ratings_per_user", jobs.ratings_per_user, sql.RATINGS_PER_USER_SQL),
    ("keep_active_users", jobs.keep_active_users, sql.KEEP_ACTIVE_USERS_SQL),
    ("split_ratings", jobs.split_ratings, sql.SPLIT_RATINGS_SQL),
    ("rating_polarity", jobs.rating_polarity, sql.RATING_POLARITY_SQL),
    ("index_items", jobs.index_items, sql.INDEX_ITEMS_SQL),
    ("index_users", jobs.index_users, sql.INDEX_USERS_SQL),
    ("attach_item_index", jobs.attach_item_index, sql.ATTACH_ITEM_INDEX_SQL),
    ("item_tags", jobs.item_tags, sql.ITEM_TAGS_SQL),
    ("drop_untagged_items", jobs.drop_untagged_items, sql.DROP_UNTAGGED_ITEMS_SQL),
    ("tag_vocabulary", jobs.tag_vocabulary, sql.TAG_VOCABULARY_SQL),
    ("corpus_size", jobs.corpus_size, sql.CORPUS_SIZE_SQL),
    ("tag_document_frequency", jobs.tag_document_frequency, sql.TAG_DOCUMENT_FREQUENCY_SQL),
    ("tag_idf", jobs.tag_idf, sql.TAG_IDF_SQL),
    ("item_norms", jobs.item_norms, sql.ITEM_NORMS_SQL),
    ("item_tf", jobs.item_tf, sql.ITEM_TF_SQL),
    ("item_tfidf", jobs.item_tfidf, sql.ITEM_TFIDF_SQL),
    ("keep_rated_items", jobs.keep_rated_items, sql.KEEP_RATED_ITEMS_SQL),
    ("attach_item_features", jobs.attach_item_features, sql.ATTACH_ITEM_FEATURES_SQL),
    ("user_profiles", jobs.user_profiles, sql.USER_PROFILES_SQL),
    ("drop_empty_profiles", jobs.drop_empty_profiles, sql.DROP_EMPTY_PROFILES_SQL),
    ("build_content_model", jobs.build_content_model, sql.BUILD_CONTENT_MODEL_SQL),
    ("pair_vectors", jobs.pair_vectors, sql.PAIR_VECTORS_SQL),
    ("score_heldout_content", jobs.score_heldout_content, sql.SCORE_HELDOUT_CONTENT_SQL),
    ("evaluate_content", jobs.evaluate_content, sql.EVALUATE_CONTENT_SQL),
    ("rmse", jobs.rmse, sql.RMSE_SQL),
    ("mae", jobs.mae, sql.MAE_SQL),
    ("user_history", jobs.user_history, sql.USER_HISTORY_SQL),
    ("candidate_pairs", jobs.candidate_pairs, sql.CANDIDATE_PAIRS_SQL),
    ("exclude_seen", jobs.exclude_seen, sql.EXCLUDE_SEEN_SQL),
    ("cosine_scores", jobs.cosine_scores, sql.COSINE_SCORES_SQL),
    ("rescale_scores", jobs.rescale_scores, sql.RESCALE_SCORES_SQL),
    ("rank_scores", jobs.rank_scores, sql.RANK_SCORES_SQL),
    ("top_k", jobs.top_k, sql.TOP_K_SQL),
    ("attach_item_details", jobs.attach_item_details, sql.ATTACH_ITEM_DETAILS_SQL),
    ("recommend_content", jobs.recommend_content, sql.RECOMMEND_CONTENT_SQL),
    ("recommend_content_top_user", jobs.recommend_content_top_user, sql.RECOMMEND_CONTENT_TOP_USER_SQL),
    ("recommend_content_all_users", jobs.recommend_content_all_users, sql.RECOMMEND_CONTENT_ALL_USERS_SQL),
    ("recommended_tag_counts", jobs.recommended_tag_counts, sql.RECOMMENDED_TAG_COUNTS_SQL),
    ("content_job", jobs.content_job, sql.RECOMMEND_CONTENT_SQL),
    ("prepare_ratings", jobs.prepare_ratings, sql.PREPARE_RATINGS_SQL),
    ("global_mean_baseline", jobs.global_mean_baseline, sql.GLOBAL_MEAN_BASELINE_SQL),
    ("ingest_businesses", jobs.ingest_businesses, sql.INGEST_BUSINESSES_SQL),
    ("ingest_reviews", jobs.ingest_reviews, sql.INGEST_REVIEWS_SQL),
    ("stream_ingest_reviews", stream_jobs.stream_ingest_reviews, sql.INGEST_REVIEWS_SQL),
    ("stream_ratings_per_user", stream_jobs.stream_ratings_per_user, sql.RATINGS_PER_USER_SQL),
    ("stream_user_profiles", stream_jobs.stream_user_profiles, sql.USER_PROFILES_SQL),
    ("stream_recommend_requests", stream_jobs.stream_recommend_requests, sql.STREAM_RECOMMEND_REQUESTS_SQL),
    ("item_popularity", jobs.item_popularity, sql.ITEM_POPULARITY_SQL),
    ("user_coverage", jobs.user_coverage, sql.USER_COVERAGE_SQL),
    ("recommend_content_by_tag_set", jobs.recommend_content_by_tag_set, sql.RECOMMEND_CONTENT_ALL_USERS_SQL),
    ("similar_restaurants", jobs.similar_restaurants, sql.SIMILAR_RESTAURANTS_SQL),
    ("explain_recommendations", jobs.explain_recommendations, sql.EXPLAIN_RECOMMENDATIONS_SQL),
    ("liked_together", jobs.liked_together, sql.LIKED_TOGETHER_SQL),
]


# The smallest tables leave these empty (their few profiled users have rated everything), so
# they are compared one scale up.
RECOMMENDATIONS = {
    "user_history",
    "candidate_pairs",
    "exclude_seen",
    "cosine_scores",
    "rescale_scores",
    "rank_scores",
    "top_k",
    "attach_item_details",
    "recommend_content",
    "recommend_content_top_user",
    "recommend_content_all_users",
    "recommended_tag_counts",
    "content_job",
    "stream_recommend_requests",
    "recommend_content_by_tag_set",
    "similar_restaurants",
    "explain_recommendations",
    "liked_together",
}


def _norm(value):
    if hasattr(value, "item"):
        value = value.item()
    if isinstance(value, float):
        rounded = round(value, 6)
        return 0.0 if rounded == 0 else rounded
    return value


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def _duck(folder):
    con = duckdb.connect()
    for table in ("businesses", "reviews", "rec_requests"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{folder}/{table}.parquet'")
    return con


@pytest.mark.parametrize("name,job,statement", CASES, ids=[c[0] for c in CASES])
def test_job_matches_duckdb(spark, small_dir, medium_dir, name, job, statement):
    folder = medium_dir if name in RECOMMENDATIONS else small_dir
    got = job(spark, folder)
    result = _duck(folder).execute(statement)
    expected_columns = [d[0] for d in result.description]
    expected = _rows(result.fetchall())
    assert expected
    assert got.columns == expected_columns
    assert _rows(got.collect()) == expected


def test_sample_tables_are_not_trivial(spark, small_dir, medium_dir):
    # The smallest tables leave no unseen item for their few profiled users,
    # so recommendations are checked to be non-empty one scale up.
    assert jobs.recommend_content(spark, medium_dir).count() > 0
    row = jobs.evaluate_content(spark, small_dir).collect()[0]
    assert row.rows_scored > 0 and 0 <= row.mae <= row.rmse and not math.isnan(row.rmse)
