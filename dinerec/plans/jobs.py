"""Runnable jobs: each takes a session and the folder holding the tables.

``tables_dir`` holds ``businesses.parquet``, ``reviews.parquet`` and
``rec_requests.parquet``.  Every job reads them with declared schemas and
returns a lazy DataFrame; jobs that must persist tables or models write them
under the session's shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinerec.functions.ratings import FOLD_SEED, SPLIT_SEED, TRAIN_PERCENT
from dinerec.operators import als, answers, approx, diagnostics
from dinerec.operators import catalog as cat
from dinerec.operators import features as feat
from dinerec.operators import indexing, metrics, phrases, places, profiles, ranking, ratings, scoring
from dinerec.operators.liked_together import liked_items
from dinerec.operators.liked_together import liked_together as count_liked_together
from dinerec.plans import collaborative, content, hybrid, rankings
from dinerec.session import materialize, new_work_dir, shared_root
from dinerec.sources import ingest, models, tables


def _items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_items(spark, tables.table_path(tables_dir, tables.BUSINESSES))


def _reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_reviews(spark, tables.table_path(tables_dir, tables.REVIEWS))


def _requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_requests(spark, tables.table_path(tables_dir, tables.REQUESTS))


def _catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.select_catalog(_items(spark, tables_dir))


def _model(spark: SparkSession, tables_dir: str, materialize_tables: bool = False) -> content.ContentModel:
    return content.build_content_model(
        _items(spark, tables_dir), _reviews(spark, tables_dir), materialize_tables=materialize_tables
    )


def _scoring_model(spark: SparkSession, tables_dir: str) -> content.ContentModel:
    """A content model whose reused tables are computed once and stored.

    Used by every job that reads content ratings: the activity filter, the
    profiles and the scoring all read the stored rating rows, so the review
    feed is scanned once.
    """
    return _model(spark, tables_dir, materialize_tables=True)


def _catalog_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable in-catalog reviews with integer stars, before the activity filter."""
    reviews = ratings.usable_ratings(_reviews(spark, tables_dir))
    return ratings.cast_ratings(ratings.restrict_to_catalog(reviews, _catalog(spark, tables_dir)))


# ---------------------------------------------------------------- sources


def read_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The business table's six used columns, every row as stored."""
    return _items(spark, tables_dir)


def read_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The review table's four used columns, every row as stored."""
    return _reviews(spark, tables_dir)


# ---------------------------------------------------------------- catalog


def filter_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Businesses whose city is exactly Montréal (code point for code point)."""
    return cat.filter_city(_items(spark, tables_dir))


def filter_popular(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Businesses with more than five stored reviews (the stored column, not a recount)."""
    return cat.filter_popular(_items(spark, tables_dir))


def filter_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Businesses whose categories contain 'Restaurants' as a case-sensitive substring."""
    return cat.filter_category(_items(spark, tables_dir))


def drop_null_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Businesses whose categories text is present (empty text is kept)."""
    return cat.drop_null_categories(_items(spark, tables_dir))


def project_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Businesses reduced to business_id, name, review_count and categories."""
    return cat.project_columns(_items(spark, tables_dir))


# ---------------------------------------------------------------- ratings


def cast_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every review with its stars truncated toward zero to an integer."""
    return ratings.cast_ratings(_reviews(spark, tables_dir))


def restrict_to_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews of catalog restaurants, each review row kept once."""
    return ratings.restrict_to_catalog(_reviews(spark, tables_dir), _catalog(spark, tables_dir))


def ratings_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable in-catalog rating rows per user: the activity measure."""
    return ratings.ratings_per_user(_catalog_ratings(spark, tables_dir))


def keep_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In-catalog ratings of users with at least five such rows."""
    # Counting and filtering both read the rows: store them once instead of scanning reviews twice.
    return ratings.keep_active_users(materialize(_catalog_ratings(spark, tables_dir)))


def split_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 80/20 train/test flag of every review, from a seeded hash of review_id."""
    return ratings.split_ratings(_reviews(spark, tables_dir)).select("review_id", "bucket", "is_train")


def rating_polarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Like (+1) or dislike (-1) of every rated review."""
    return ratings.rating_polarity(_reviews(spark, tables_dir))


def index_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense 0-based ids of catalog restaurants in id order."""
    return indexing.index_items(_catalog(spark, tables_dir))


def index_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense 0-based ids of in-catalog reviewers, most active first."""
    return indexing.index_users(_catalog_ratings(spark, tables_dir))


def attach_item_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews of catalog restaurants with the restaurant's integer id."""
    item_index = indexing.index_items(_catalog(spark, tables_dir))
    return ratings.attach_item_index(_reviews(spark, tables_dir), item_index)


# ---------------------------------------------------------------- features


def item_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct tags of each catalog restaurant, without the stop tag."""
    return _model(spark, tables_dir).tags


def drop_untagged_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog restaurants with at least one tag, and their tag count."""
    return _model(spark, tables_dir).tagged.select("business_id", "n_tags")


def tag_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All distinct tags of the catalog."""
    return feat.tag_vocabulary(_model(spark, tables_dir).tags)


def corpus_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The number of tagged catalog restaurants, N of the IDF."""
    return feat.corpus_size(_model(spark, tables_dir).tag_sets)


def tag_document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The number of tagged catalog restaurants carrying each tag."""
    return feat.tag_document_frequency(_model(spark, tables_dir).tags)


def tag_idf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inverse document frequency log10(N / df) of each tag."""
    return _model(spark, tables_dir).idf


def item_norms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Length of each tagged restaurant's 0/1 tag vector."""
    return feat.item_norms(_model(spark, tables_dir).tag_sets)


def item_tf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unit-length tag vector of each tagged restaurant."""
    return _model(spark, tables_dir).tf


def item_tfidf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """TF-IDF vector of each restaurant that keeps a rating."""
    return _scoring_model(spark, tables_dir).vectors


def multi_hot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wide 0/1 table of tagged restaurants, one column per tag."""
    model = _model(spark, tables_dir)
    return feat.multi_hot(model.tags, feat.vocabulary_list(feat.tag_vocabulary(model.tags)))


def keep_rated_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tagged restaurants that keep a rating after the activity filter."""
    return _scoring_model(spark, tables_dir).rated_items


# ---------------------------------------------------------------- profiles


def attach_item_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each training rating with its restaurant's TF vector, one row per tag."""
    model = _scoring_model(spark, tables_dir)
    train = model.ratings.where(F.col("is_train")).select("review_id", "user_id", "business_id", "stars")
    return profiles.attach_item_features(train, model.tf)


def user_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signed tag profile of every user with training ratings."""
    return _scoring_model(spark, tables_dir).profiles


def drop_empty_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users whose profile can be scored (non-zero norm), with size and norm."""
    return _scoring_model(spark, tables_dir).users.select("user_id", "n_tags", "norm")


def export_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wide profile table of the requested users, one column per tag."""
    model = _scoring_model(spark, tables_dir)
    targets = content.target_profiles(model, _requests(spark, tables_dir)).select("user_id")
    vocabulary = feat.vocabulary_list(feat.tag_vocabulary(model.tags))
    return profiles.export_profiles(model.profiles, targets, vocabulary)


# ---------------------------------------------------------------- scoring


def pair_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out ratings with the dot product and both norms of their vectors."""
    return content.heldout_pairs(_scoring_model(spark, tables_dir)).select(
        "review_id", "user_id", "business_id", "stars", "dot", "item_norm", "profile_norm"
    )


def score_heldout_content(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Content prediction of every scorable held-out rating."""
    return content.score_heldout(_scoring_model(spark, tables_dir))


def evaluate_content(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out RMSE, MAE and row count of the content model."""
    return content.evaluate_content(_scoring_model(spark, tables_dir))


def rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out root mean squared error of the content model."""
    return metrics.rmse(content.score_heldout(_scoring_model(spark, tables_dir)))


def mae(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out mean absolute error of the content model."""
    return metrics.mae(content.score_heldout(_scoring_model(spark, tables_dir)))


def user_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Restaurants each requested user has rated, train and test together."""
    return content.user_history(_scoring_model(spark, tables_dir), _requests(spark, tables_dir))


def candidate_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every requested user with a profile paired with every restaurant with a vector."""
    return content.candidate_pairs(_scoring_model(spark, tables_dir), _requests(spark, tables_dir))


def exclude_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidate pairs whose restaurant the user has not rated."""
    return content.unseen_pairs(_scoring_model(spark, tables_dir), _requests(spark, tables_dir))


def cosine_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cosine between profile and TF-IDF vector for every unseen candidate."""
    model = _scoring_model(spark, tables_dir)
    return scoring.cosine_scores(content.score_candidates(model, _requests(spark, tables_dir)))


def rescale_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cosine scores mapped onto the 1-5 star scale."""
    return scoring.rescale_scores(cosine_scores(spark, tables_dir))


def rank_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every unseen candidate of each requested user, ranked."""
    model = _scoring_model(spark, tables_dir)
    ranked = content.ranked_recommendations(model, _requests(spark, tables_dir), k=None)
    return ranked.select("user_id", "business_id", "prediction", F.col("rank").cast("int").alias("rank"))


def top_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each requested user's 20 best-ranked unseen restaurants."""
    model = _scoring_model(spark, tables_dir)
    ranked = content.ranked_recommendations(model, _requests(spark, tables_dir), k=ranking.TOP_K)
    return ranked.select("user_id", "business_id", "prediction", F.col("rank").cast("int").alias("rank"))


def attach_item_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The top 20 with name, stored review count, own rating and categories."""
    model = _scoring_model(spark, tables_dir)
    top = content.ranked_recommendations(model, _requests(spark, tables_dir), k=ranking.TOP_K)
    top = top.select("user_id", "business_id", "prediction", F.col("rank").cast("int").alias("rank"))
    return ranking.attach_item_details(top, model.catalog).select(
        "user_id", "business_id", "prediction", "rank", "name", "review_count", "business_rating", "categories"
    )


def recommend_content(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each requested user's top 20 unseen restaurants with ids and details."""
    return content.recommend_content(_scoring_model(spark, tables_dir), _requests(spark, tables_dir))


def recommend_content_top_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The top 20 for the most active content user."""
    model = _scoring_model(spark, tables_dir)
    return content.recommend_content(model, indexing.top_user(model.user_index()))


def recommend_content_all_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The top 20 for every user with a profile, written as a table."""
    out = new_work_dir(spark, "content_recommendations")
    model = _scoring_model(spark, tables_dir)
    content.recommend_all_users(model).write.parquet(out)
    model.release()
    return spark.read.parquet(out)


def recommend_content_by_tag_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The top 20 for every user with a profile, each distinct tag set scored once per user."""
    return content.recommend_by_tag_set(_scoring_model(spark, tables_dir))


def similar_restaurants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 restaurants most similar in tags to each catalog restaurant, rated or not."""
    return content.similar_items(_scoring_model(spark, tables_dir))


def explain_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each tag of a recommended restaurant adds to its score for the user."""
    model = _scoring_model(spark, tables_dir)
    return content.explain_recommendations(model, materialize(content.recommend_all_users(model)))


def liked_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of restaurants that at least 5 users like both, with confidence and lift."""
    return count_liked_together(liked_items(_prepared(spark, tables_dir).ratings))


def recommended_tag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tag counts over each requested user's top 20: the category mix."""
    # Only the recommended rows' categories matter, so the ids are not attached.
    model = _scoring_model(spark, tables_dir)
    top = content.ranked_recommendations(model, _requests(spark, tables_dir), k=ranking.TOP_K)
    return ranking.recommended_tag_counts(ranking.attach_item_details(top, model.catalog))


# ---------------------------------------------------------------- approximate statistics


def approx_reviewers_per_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct reviewers of each catalog restaurant (HyperLogLog++)."""
    in_catalog = ratings.restrict_to_catalog(_reviews(spark, tables_dir), _catalog(spark, tables_dir))
    return approx.approx_reviewers_per_item(in_catalog)


def approx_user_activity_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quantiles of users' in-catalog rating counts."""
    return approx.approx_activity_quantiles(ratings.ratings_per_user(_catalog_ratings(spark, tables_dir)))


# ---------------------------------------------------------------- collaborative filtering


def _prepared(spark: SparkSession, tables_dir: str) -> collaborative.PreparedRatings:
    return collaborative.prepare_ratings(_items(spark, tables_dir), _reviews(spark, tables_dir))


def als_settings() -> tuple:
    """Every setting that shapes a tuned model: catalog filters, rating preparation, splits and grid."""
    return (
        (cat.CITY, cat.MIN_REVIEWS, cat.CATEGORY_TEXT),
        (ratings.MIN_USER_RATINGS, SPLIT_SEED, TRAIN_PERCENT, FOLD_SEED),
        (als.RANKS, als.REG_PARAMS, als.MAX_ITER, als.FOLDS, als.SEED),
    )


def _als_state(spark: SparkSession, tables_dir: str) -> tuple[models.SavedModel, DataFrame]:
    """The saved tuned model and prepared rating table for these inputs.

    Models are keyed by the input files and every setting that shapes them; a
    complete earlier save is loaded, never overwritten.  Otherwise the rating
    table is written, the grid is tuned, and the best model is saved in a
    new folder.
    """
    fingerprint = models.input_fingerprint(
        spark,
        [tables.table_path(tables_dir, tables.BUSINESSES), tables.table_path(tables_dir, tables.REVIEWS)],
    )
    settings = hashlib.sha1(repr(als_settings()).encode()).hexdigest()
    store = f"{shared_root(spark)}/dinerec/als/{fingerprint}-{settings}"
    cached = _ALS_STATES.get(store)
    if cached is not None and cached[1].sparkSession is spark:
        return cached
    for attempt in models.subfolders(spark, store):
        if models.is_complete(spark, f"{attempt}/als"):
            state = (models.load_model(spark, f"{attempt}/als"), spark.read.parquet(f"{attempt}/ratings"))
            _ALS_STATES[store] = state
            return state
    attempt = f"{store}/{uuid.uuid4().hex}"
    prepared = _prepared(spark, tables_dir)
    prepared.ratings.write.parquet(f"{attempt}/ratings")
    written = spark.read.parquet(f"{attempt}/ratings")
    saved = collaborative.train_and_save(
        collaborative.PreparedRatings(written, prepared.user_index, prepared.item_index, prepared.catalog),
        f"{attempt}/als",
    )
    state = (saved, written)
    _ALS_STATES[store] = state
    return state


# Saved models already located in this process, by store folder.
_ALS_STATES: dict[str, tuple[models.SavedModel, DataFrame]] = {}


def prepare_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The prepared rating table, written to a new folder and read back."""
    out = new_work_dir(spark, "prepared_ratings")
    _prepared(spark, tables_dir).ratings.write.parquet(out)
    return spark.read.parquet(out)


def fit_als(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User and item factors of one ALS fit (rank 20, regParam 0.5) on the training rows."""
    prepared = _prepared(spark, tables_dir).ratings
    train = materialize(collaborative.train_rows(prepared).select("uid", "bid", "stars"))
    model = als.fit_als(train, rank=20, reg_param=0.5)
    return materialize(als.factor_table(model))


def tune_als(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean cross-validated RMSE of every grid point, the best one marked."""
    saved, _ = _als_state(spark, tables_dir)
    return saved.grid


def save_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The saved id dictionaries of the tuned model (saving it first if needed)."""
    saved, _ = _als_state(spark, tables_dir)
    return saved.users.select(F.lit("user").alias("kind"), "key", F.col("idx").cast("int").alias("idx")).unionByName(
        saved.items.select(F.lit("item").alias("kind"), "key", F.col("idx").cast("int").alias("idx"))
    )


def load_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The saved model's factors under their string ids."""
    saved, _ = _als_state(spark, tables_dir)
    return models.factor_rows(saved)


def predict_als(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tuned-model predictions of held-out ratings whose user and item have factors."""
    saved, prepared = _als_state(spark, tables_dir)
    return collaborative.predict_heldout(saved, prepared)


def evaluate_als(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out RMSE and MAE of the tuned model and the chosen grid point."""
    saved, prepared = _als_state(spark, tables_dir)
    return collaborative.evaluate_als(saved, prepared)


def global_mean_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out error of predicting every rating by the training mean."""
    return metrics.global_mean_baseline(_prepared(spark, tables_dir).ratings)


def recommend_als(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tuned-model scores of every unseen catalog restaurant for each requested user."""
    saved, prepared = _als_state(spark, tables_dir)
    return collaborative.score_unseen(saved, prepared, _requests(spark, tables_dir))


def recommend_als_top_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tuned-model scores of every unseen restaurant for the most active user."""
    saved, prepared = _als_state(spark, tables_dir)
    top = saved.users.where(F.col("idx") == 0).select(F.col("key").alias("user_id"))
    return collaborative.score_unseen(saved, prepared, top)


def recommend_als_all_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best unseen restaurants by ALS score for every user, written as a table."""
    saved, prepared = _als_state(spark, tables_dir)
    users = saved.users.join(
        saved.model.userFactors.select(F.col("id").alias("idx")), "idx", "left_semi"
    ).select(F.col("key").alias("user_id"))
    out = new_work_dir(spark, "als_recommendations")
    collaborative.recommend_top(saved, prepared, users).write.parquet(out)
    return spark.read.parquet(out)


def compare_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out error of the content model, tuned ALS and the global mean, side by side."""
    content_row = evaluate_content(spark, tables_dir).select(F.lit("content").alias("model"), "rmse", "mae", "rows_scored")
    saved, prepared = _als_state(spark, tables_dir)
    als_row = collaborative.evaluate_als(saved, prepared).select(
        F.lit("als").alias("model"), "rmse", "mae", "rows_scored"
    )
    # The stored rating table of the ALS model is the global mean's input too.
    mean_row = metrics.global_mean_baseline(prepared).select(
        F.lit("global_mean").alias("model"), "rmse", "mae", "rows_scored"
    )
    return content_row.unionByName(als_row).unionByName(mean_row)


def evaluate_rankings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out likes recovered by the top 20 of tuned ALS, content and popularity."""
    saved, prepared = _als_state(spark, tables_dir)
    return rankings.evaluate_rankings(saved, prepared, _scoring_model(spark, tables_dir))


# ---------------------------------------------------------------- ingest and end-to-end jobs


def ingest_businesses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean business table after quarantining rows with a missing or repeated id."""
    raw = tables.read_businesses(spark, tables.table_path(tables_dir, tables.BUSINESSES))
    out = new_work_dir(spark, "ingest_businesses")
    ingest.write_result(ingest.validate_businesses(raw), out)
    return spark.read.schema(tables.BUSINESS_SCHEMA).parquet(f"{out}/clean").select(*tables.ITEM_COLUMNS)


def ingest_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean review table after quarantining unusable rows and dropping repeats."""
    raw = tables.read_review_table(spark, tables.table_path(tables_dir, tables.REVIEWS))
    out = new_work_dir(spark, "ingest_reviews")
    ingest.write_result(ingest.validate_reviews(raw), out)
    return spark.read.schema(tables.REVIEW_SCHEMA).parquet(f"{out}/clean")


def _write_content_model(model: content.ContentModel, out: str) -> None:
    """Write the IDF, item vector and profile tables of ``model`` under ``out``."""
    model.idf.write.parquet(f"{out}/idf")
    model.vectors.write.parquet(f"{out}/item_vectors")
    model.profiles.join(model.users, "user_id", "left_semi").write.parquet(f"{out}/profiles")


def build_content_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the content model's tables; return one row per item with a vector."""
    model = _scoring_model(spark, tables_dir)
    out = new_work_dir(spark, "content_model")
    _write_content_model(model, out)
    vectors = spark.read.parquet(f"{out}/item_vectors")
    packed = scoring.pack_item_vectors(vectors)
    sizes = model.tagged.select("business_id", "n_tags")
    return (
        packed.join(sizes, "business_id", "inner")
        .join(model.item_index(), "business_id", "inner")
        .select("business_id", "bid", F.col("n_tags").cast("int").alias("n_tags"), F.col("item_norm").alias("norm"))
    )


def content_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The content job end to end; returns the recommendations and writes its side outputs."""
    model = _scoring_model(spark, tables_dir)
    requests = _requests(spark, tables_dir)
    out = new_work_dir(spark, "content_job")
    _write_content_model(model, out)
    content.evaluate_content(model).write.parquet(f"{out}/metrics")
    content.recommend_content(model, requests).write.parquet(f"{out}/recommendations")
    recommendations = spark.read.parquet(f"{out}/recommendations")
    ranking.recommended_tag_counts(recommendations).write.parquet(f"{out}/tag_counts")
    targets = content.target_profiles(model, requests).select("user_id")
    model.profiles.join(targets, "user_id", "left_semi").write.parquet(f"{out}/target_profiles")
    model.release()
    return recommendations


def als_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ALS job end to end; returns the requested users' scores and writes the metrics."""
    saved, prepared = _als_state(spark, tables_dir)
    out = new_work_dir(spark, "als_job")
    collaborative.evaluate_als(saved, prepared).write.parquet(f"{out}/metrics")
    scores = collaborative.score_unseen(saved, prepared, _requests(spark, tables_dir))
    scores.write.parquet(f"{out}/recommendations")
    return spark.read.parquet(f"{out}/recommendations")


def hybrid_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blend tuned ALS and content scores; returns every user's top 20 and writes weight and metrics."""
    saved, prepared = _als_state(spark, tables_dir)
    model = _scoring_model(spark, tables_dir)
    out = new_work_dir(spark, "hybrid_job")
    weight = hybrid.learn_weight(saved, prepared, model)
    spark.range(1).select(F.lit(weight).alias("als_weight")).write.parquet(f"{out}/weight")
    hybrid.evaluate_blend(saved, prepared, model, weight).write.parquet(f"{out}/metrics")
    hybrid.recommend_blend(saved, prepared, model, weight).write.parquet(f"{out}/recommendations")
    model.release()
    return spark.read.parquet(f"{out}/recommendations")


# ---------------------------------------------------------------- places, hours and words


def _businesses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_businesses(spark, tables.table_path(tables_dir, tables.BUSINESSES))


def nearest_restaurants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 catalog restaurants closest to each one, for places that are full or closed."""
    return places.nearest_places(cat.select_catalog(_businesses(spark, tables_dir)))


def duplicate_businesses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of businesses that are probably one place listed twice, which splits its reviews."""
    return places.same_listings(_businesses(spark, tables_dir))


def recommend_open_now(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each request's top k unseen restaurants that are open when it is made, and until when."""
    model = _scoring_model(spark, tables_dir)
    return content.recommend_open(model, _requests(spark, tables_dir), _businesses(spark, tables_dir))


def answer_all_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each request's k unseen restaurants: the content model's best, then popular ones, also for unknown users."""
    model = _scoring_model(spark, tables_dir)
    requests = _requests(spark, tables_dir)
    longest = requests.agg(F.max("k")).first()[0] or 0
    k = max(1, min(longest, model.catalog.count()))
    ranked = content.ranked_recommendations(model, requests, k)
    return answers.answer_requests(requests, ranked, _catalog_ratings(spark, tables_dir))


def typical_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten two-word phrases that each catalog restaurant's reviews use more than others'."""
    reviews = tables.read_review_table(spark, tables.table_path(tables_dir, tables.REVIEWS))
    return phrases.typical_phrases(reviews, _catalog(spark, tables_dir))


# ---------------------------------------------------------------- diagnostics


def item_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored review count and stars of each catalog restaurant beside recounted ones."""
    return diagnostics.item_popularity(_catalog(spark, tables_dir), _catalog_ratings(spark, tables_dir))


def user_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each requested user id: review counts and whether each model can serve it."""
    prepared = collaborative.prepare_ratings(_items(spark, tables_dir), _reviews(spark, tables_dir))
    factor_users = collaborative.train_rows(prepared.ratings).select("user_id")
    model = _scoring_model(spark, tables_dir)
    return diagnostics.user_coverage(
        _requests(spark, tables_dir),
        _reviews(spark, tables_dir),
        _catalog_ratings(spark, tables_dir),
        factor_users,
        model.users.select("user_id"),
    )
