"""The content recommender: TF-IDF item vectors, signed profiles, cosine scores.

``build_content_model`` declares every table of the model lazily; Catalyst
plans each output from the scans up, pushing the catalog filters into the
business scan and pruning the review scan to four columns.  Only the
tables an output reuses several times are persisted, on request.

Model, step by step:

* tagged catalog: catalog items with at least one tag besides the stop tag;
  N is their number and ``idf(t) = log10(N / df(t))`` over them;
* content ratings: usable reviews of tagged catalog items, stars truncated,
  users with at least 5 such rows, split 80/20 by a hash of review_id;
* item vectors: ``tf(i, t) * idf(t)`` for items that still have a rating;
* profiles: sum of ``polarity * tf`` over each user's training rows;
* prediction: ``3 + 2 * cos(item vector, profile)``;
* top k: one score per user and distinct tag set, from products of small
  matrices, cut per user and block before the final ranking.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinerec.functions.ratings import truncate_stars
from dinerec.functions.tags import STOP_TAGS
from dinerec.functions.vectors import ZERO_TOLERANCE
from dinerec.operators import catalog as cat
from dinerec.operators import features as feat
from dinerec.operators import indexing, opening, profiles, ranking, ratings, scoring, tag_sets
from dinerec.operators.metrics import regression_metrics
from dinerec.session import broadcast_if_small, materialize


class ContentModel:
    """All tables of a content model, built lazily.

    The catalog tables (catalog, tag sets, IDF, TF) are declared up front and
    never read reviews.  The review-derived tables (ratings, vectors,
    profiles) are declared on first use, so a job that only needs tag
    features never touches the review feed, and a scoring job builds each
    review-derived table once.
    """

    def __init__(
        self,
        items: DataFrame,
        reviews: DataFrame,
        city: str,
        min_reviews: int,
        category_text: str,
        stop_tags: Sequence[str],
        min_ratings: int,
        profile_rule: str,
        train_flag: str | None,
        materialize_tables: bool,
    ):
        self._reviews = reviews
        self._min_ratings = min_ratings
        self._profile_rule = profile_rule
        self._train_flag = train_flag
        self._materialize = materialize_tables
        self._held: list[DataFrame] = []
        keep = self._keep
        self.catalog = keep(cat.select_catalog(items, city, min_reviews, category_text))
        self.tag_sets = keep(feat.item_tag_sets(self.catalog, stop_tags))
        self.tagged = feat.drop_untagged_items(self.tag_sets)
        self.tags = feat.item_tags(self.tagged)
        self.idf = keep(feat.tag_idf(self.tags, self.tag_sets))
        self.tf = feat.item_tf(self.tagged)

    def _keep(self, df: DataFrame) -> DataFrame:
        if not self._materialize:
            return df
        cached = _cached(df)
        self._held.append(cached)
        return cached

    def release(self) -> None:
        """Drop the cached tables; call once every result built from the model is written."""
        for df in self._held:
            df.unpersist()
        self._held.clear()

    @cached_property
    def rows(self) -> DataFrame:
        """Usable reviews of tagged catalog items, stars truncated, before the activity filter."""
        rows = content_rows(self._reviews, self.tagged)
        return materialize(rows) if self._materialize else rows

    @property
    def candidate_ratings(self) -> DataFrame:
        return self.rows.select("review_id", "user_id", "business_id", "stars")

    @cached_property
    def ratings(self) -> DataFrame:
        """review_id, user_id, business_id, stars, is_train of active users."""
        return self._keep(active_content_ratings(self.rows, self._min_ratings, self._train_flag))

    @cached_property
    def rated_items(self) -> DataFrame:
        """business_id, n_ratings of tagged items that keep a rating."""
        return ratings.keep_rated_items(self.tagged, self.ratings)

    @cached_property
    def vectors(self) -> DataFrame:
        """business_id, tag, weight: TF-IDF of rated items."""
        rated_tf = self.tf.join(self.rated_items.select("business_id"), "business_id", "left_semi")
        return self._keep(feat.item_tfidf(rated_tf, self.idf))

    @cached_property
    def items(self) -> DataFrame:
        """business_id, entries (tag, weight), item_norm: packed item vectors."""
        return self._keep(scoring.pack_item_vectors(self.vectors))

    @cached_property
    def profiles(self) -> DataFrame:
        """user_id, tag, weight from the training rows."""
        train = self.ratings.where(F.col("is_train"))
        return self._keep(profiles.user_profiles(train, self.tf))

    @cached_property
    def summaries(self) -> DataFrame:
        """user_id, profile, norm, n_tags for every profiled user."""
        return self._keep(profiles.profile_summary(self.profiles))

    @cached_property
    def users(self) -> DataFrame:
        """Summaries of users kept by the profile rule."""
        return profiles.drop_empty_profiles(self.summaries, self._profile_rule)

    def user_index(self) -> DataFrame:
        """Dense user ids over content ratings before the activity filter."""
        return indexing.index_users(self.candidate_ratings)

    def item_index(self) -> DataFrame:
        """Dense item ids over the whole catalog."""
        return indexing.index_items(self.catalog)


def _cached(df: DataFrame) -> DataFrame:
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def content_rows(reviews: DataFrame, tagged: DataFrame) -> DataFrame:
    """Usable reviews of tagged catalog items with stars truncated; other columns kept."""
    usable = ratings.restrict_to_catalog(ratings.usable_ratings(reviews), tagged)
    return usable.withColumn("stars", truncate_stars(F.col("stars")))


def active_content_ratings(
    rows: DataFrame, min_ratings: int = ratings.MIN_USER_RATINGS, train_flag: str | None = None
) -> DataFrame:
    """Rows of active users with ``is_train``.

    The split is the hash of review_id unless ``train_flag`` names a boolean
    column of ``rows`` that already says which rows are for training.
    """
    active = ratings.keep_active_users(rows, min_ratings)
    if train_flag is None:
        active = ratings.split_ratings(active)
    else:
        active = active.withColumn("is_train", F.col(train_flag).cast("boolean"))
    return active.select("review_id", "user_id", "business_id", "stars", "is_train")


def build_content_model(
    items: DataFrame,
    reviews: DataFrame,
    city: str = cat.CITY,
    min_reviews: int = cat.MIN_REVIEWS,
    category_text: str = cat.CATEGORY_TEXT,
    stop_tags: Sequence[str] = STOP_TAGS,
    min_ratings: int = ratings.MIN_USER_RATINGS,
    profile_rule: str = "zero_norm",
    train_flag: str | None = None,
    materialize_tables: bool = False,
) -> ContentModel:
    """The content model over a business table and a review table.

    With ``materialize_tables`` the review-derived rating rows are computed
    once and checkpointed in the shared folder (the review feed is scanned
    once per model, and the lineage is cut there), and the small tables that
    scoring reads several times (catalog tags, vectors, profiles) are cached.
    Cached partitions lost with an executor are recomputed from the
    checkpoint, not from the raw feed.
    """
    return ContentModel(
        items,
        reviews,
        city,
        min_reviews,
        category_text,
        stop_tags,
        min_ratings,
        profile_rule,
        train_flag,
        materialize_tables,
    )


def heldout_pairs(model: ContentModel) -> DataFrame:
    """Test rows with both vectors attached and scored (zero-norm items included)."""
    test = model.ratings.where(~F.col("is_train")).select("review_id", "user_id", "business_id", "stars")
    return scoring.pair_vectors(test, model.users, model.items)


def score_heldout(model: ContentModel) -> DataFrame:
    """``(review_id, user_id, business_id, stars, prediction)`` for scorable test rows."""
    return heldout_pairs(model).where(F.col("prediction").isNotNull()).select(
        "review_id", "user_id", "business_id", "stars", "prediction"
    )


def evaluate_content(model: ContentModel) -> DataFrame:
    """One row: held-out ``rmse``, ``mae`` and ``rows_scored``."""
    return regression_metrics(score_heldout(model))


def target_profiles(model: ContentModel, users: DataFrame) -> DataFrame:
    """Profiles of the requested users that have one (exact id match)."""
    targets = ratings.target_users(users)
    return model.users.join(targets, "user_id", "left_semi")


def candidate_pairs(model: ContentModel, users: DataFrame) -> DataFrame:
    """``(user_id, business_id)`` for every requested user with a profile and every item with a vector."""
    return scoring.candidate_pairs(
        target_profiles(model, users).select("user_id"), model.items.select("business_id")
    )


def unseen_pairs(model: ContentModel, users: DataFrame) -> DataFrame:
    """``candidate_pairs`` without the items a user has rated.

    Rated items are left out inside the block rows, so no join carries every pair.
    """
    targets = target_profiles(model, users).select("user_id")
    return scoring.candidate_pairs(targets, model.items.select("business_id"), ratings.user_history(model.ratings, targets))


def user_history(model: ContentModel, users: DataFrame) -> DataFrame:
    """Items the requested users rated in content ratings, train and test together."""
    return ratings.user_history(model.ratings, ratings.target_users(users))


def _scoring_sides(model: ContentModel, users: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The requested users' profiles, the scorable items and the users' rated items."""
    targets = target_profiles(model, users)
    # An item whose vector has zero length has no cosine with any profile, so
    # it is left out before pairing rather than scored and dropped.
    return (
        targets.select("user_id", "profile", F.col("norm").alias("profile_norm")),
        model.items.where(F.col("item_norm") > 0),
        ratings.user_history(model.ratings, targets),
    )


def score_candidates(model: ContentModel, users: DataFrame) -> DataFrame:
    """``(user_id, business_id, dot, cos, prediction)`` for every unseen scorable item.

    A user and a part of a tag set have one score, which is then handed to the part's items.
    """
    targets, items, history = _scoring_sides(model, users)
    return tag_sets.score_all(targets, tag_sets.assign_parts(items, tag_sets.distinct_vectors(items)), history)


def top_recommendations(model: ContentModel, users: DataFrame, k: int = ranking.TOP_K) -> DataFrame:
    """Each user's ``k`` best unseen items, with one score per user and distinct tag set."""
    targets, items, history = _scoring_sides(model, users)
    parts = tag_sets.assign_parts(items, tag_sets.distinct_vectors(items))
    return tag_sets.best_of_parts(targets, parts, k, history)


def ranked_recommendations(model: ContentModel, users: DataFrame, k: int | None = ranking.TOP_K) -> DataFrame:
    """``(user_id, business_id, prediction, rank)``: each user's ranked unseen items, cut at ``k``.

    With a ``k`` only ``k`` items per user and block leave the scoring step;
    without one every unseen item is ranked.  Then items are ranked by their number in
    id order, which takes far less room in the shuffle than the id.
    """
    if k is not None:
        return top_recommendations(model, users, k)
    targets, items, history = _scoring_sides(model, users)
    numbers = materialize(model.item_index())
    numbered = lambda df: df.join(broadcast_if_small(numbers), "business_id").drop("business_id").withColumnRenamed("bid", "business_id")
    items = numbered(items)
    scored = tag_sets.score_all(targets, tag_sets.assign_parts(items, tag_sets.distinct_vectors(items)), numbered(history))
    ranked = ranking.rank_scores(scored.select("user_id", "business_id", "prediction"))
    return ranked.withColumnRenamed("business_id", "bid").join(broadcast_if_small(numbers), "bid").select("user_id", "business_id", "prediction", "rank")


def recommend_content(model: ContentModel, users: DataFrame, k: int = ranking.TOP_K) -> DataFrame:
    """Each requested user's ``k`` best unseen items with ids, details and rank.

    The user index covers every content user; it is first cut down to the
    requested users (a broadcast semi join), so only small tables meet the
    top-k rows.
    """
    top = ranked_recommendations(model, users, k)
    detailed = ranking.attach_item_details(top, model.catalog)
    targets = broadcast_if_small(ratings.target_users(users))
    user_ids = model.user_index().join(targets, "user_id", "left_semi").select("user_id", "uid")
    item_ids = model.item_index()
    return (
        detailed.join(broadcast_if_small(user_ids), "user_id", "inner")
        .join(broadcast_if_small(item_ids), "business_id", "inner")
        .select(
            "user_id",
            "uid",
            "business_id",
            "bid",
            "name",
            "prediction",
            "review_count",
            "business_rating",
            "categories",
            F.col("rank").cast("int").alias("rank"),
        )
    )


def recommend_all_users(model: ContentModel, k: int = ranking.TOP_K) -> DataFrame:
    """``(user_id, business_id, prediction, rank)`` for every user with a profile."""
    return ranked_recommendations(model, model.users.select("user_id"), k).select(
        "user_id", "business_id", "prediction", F.col("rank").cast("int").alias("rank")
    )


def recommend_open(model: ContentModel, requests: DataFrame, businesses: DataFrame) -> DataFrame:
    """Each request's best unseen restaurants among those open at its time, and when they close.

    ``requests`` has request_id, user_id, requested_at and k; ``businesses`` the columns is_open and
    hours.  Closed restaurants are left out before the best ``k`` are cut, so every list is as
    long as the open restaurants allow.  Each user and minute of the week is answered once.
    """
    moment = opening.minute_of_week(F.col("requested_at"))
    asked = requests.where("k > 0 AND requested_at IS NOT NULL AND user_id IS NOT NULL").withColumn("moment", moment)
    asked = asked.withColumn("asker", F.concat_ws("@", "moment", "user_id"))
    targets, items, history = _scoring_sides(model, asked)
    wanted = businesses.join(broadcast_if_small(items.select("business_id")), "business_id", "left_semi")
    openings = materialize(opening.weekly_openings(wanted))
    items = items.join(broadcast_if_small(openings.select("business_id")), "business_id", "left_semi")
    # The ranking is per user; here each user and moment stands for one.
    askers = asked.select("user_id", "moment", "asker").distinct()
    users = targets.join(askers, "user_id").drop("user_id").withColumnRenamed("asker", "user_id")
    seen = history.join(askers, "user_id").select(F.col("asker").alias("user_id"), "business_id")
    largest = asked.agg(F.max("k")).first()[0] or 1
    parts = tag_sets.assign_parts(items, tag_sets.distinct_vectors(items))
    top = tag_sets.best_of_parts(users, parts, largest, seen, openings=openings)
    return (
        asked.join(top.withColumnRenamed("user_id", "asker"), "asker")
        .where("rank <= k")
        .join(openings, "business_id")
        .select(
            "request_id",
            "user_id",
            "business_id",
            "prediction",
            F.col("rank").cast("int").alias("rank"),
            opening.closing_time(F.col("openings"), F.col("requested_at")).alias("closes_at"),
        )
    )


def recommend_by_tag_set(model: ContentModel, k: int = ranking.TOP_K) -> DataFrame:
    """``recommend_all_users``, whose scores are made once per user and distinct tag set."""
    return recommend_all_users(model, k)


def similar_items(model: ContentModel, k: int = ranking.TOP_K) -> DataFrame:
    """The ``k`` items most similar in tags to every tagged catalog item, rated or not."""
    return tag_sets.similar_items(scoring.pack_item_vectors(feat.item_tfidf(model.tf, model.idf)), k)


def explain_recommendations(model: ContentModel, recommendations: DataFrame) -> DataFrame:
    """``(user_id, business_id, rank, tag, contribution)``: what each tag adds to a recommendation's score.

    3 plus a recommendation's contributions is its prediction; tags that add
    nothing have no row.
    """
    users = model.users.select("user_id", "profile", F.col("norm").alias("profile_norm"))
    weight = F.element_at("profile", F.col("entry.tag")) * F.col("entry.weight")
    return (
        recommendations.join(broadcast_if_small(model.items.where(F.col("item_norm") > 0)), "business_id")
        .join(users, "user_id")
        .withColumn("entry", F.explode("entries"))
        .select(
            "user_id",
            "business_id",
            "rank",
            F.col("entry.tag").alias("tag"),
            (2 * weight / (F.col("profile_norm") * F.col("item_norm"))).alias("contribution"),
        )
        .where(F.abs("contribution") >= ZERO_TOLERANCE)
    )
