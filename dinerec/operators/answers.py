"""Complete answers to recommendation requests: a model's results first, popular places for the rest.

A user's popular places are found by arithmetic: the sorted positions of the
places to leave out tell which position the next free place has, so only as many
rows as a request asks for are ever joined, not the whole list of places.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinerec.operators.indexing import dense_index
from dinerec.operators.ratings import user_history


def by_popularity(ratings: DataFrame) -> DataFrame:
    """``(business_id, place)``: rated places numbered from 0, most rating rows first, then by id."""
    counts = ratings.groupBy("business_id").agg(F.count(F.lit(1)).alias("n_ratings"))
    return dense_index(counts, [F.col("n_ratings").desc(), F.col("business_id").asc()], "place").select("business_id", "place")


def free_place(taken: Column, nth: Column) -> Column:
    """The ``nth`` number (from 0) that is not in the sorted array ``taken`` of distinct numbers."""
    free_before = F.transform(taken, lambda place, i: place - i)
    return nth + F.size(F.filter(free_before, lambda free: free <= nth))


def answer_requests(requests: DataFrame, ranked: DataFrame, ratings: DataFrame) -> DataFrame:
    """``(request_id, user_id, business_id, source, prediction, rank)``: ``k`` unseen places for every request.

    ``requests`` needs request_id, user_id and k; ``ranked`` holds each user's best unseen
    places (user_id, business_id, prediction, rank), at least ``k`` of them where there
    are as many; ``ratings`` one row per rating.  Users without ranked places, null
    ids among them, get popular places only.  A list is shorter than ``k`` only if no
    rated place is left; ``k`` below 1 gives no rows.  Each distinct user and ``k`` is
    answered once, however many requests share them.
    """
    asked = requests.where("k >= 1").select("user_id", "k").distinct()
    popular = by_popularity(ratings)
    chosen = asked.join(ranked.select("user_id", "business_id", "prediction", "rank"), "user_id").where("rank <= k")
    left_out = asked.join(user_history(ratings, requests), "user_id").select("user_id", "k", "business_id")
    places = (
        left_out.withColumn("chosen", F.lit(0))
        .union(chosen.select("user_id", "k", "business_id", F.lit(1)))
        .join(popular, "business_id", "left")  # a chosen place without a rating still fills a rank
        .groupBy("user_id", "k")
        .agg(F.sum("chosen").alias("n_chosen"), F.sort_array(F.collect_set("place")).alias("taken"))
    )
    n_chosen = F.coalesce("n_chosen", F.lit(0))
    taken = F.coalesce("taken", F.array().cast("array<int>"))
    missing = F.least(F.col("k") - n_chosen, F.lit(popular.count()) - F.size(taken)).cast("int")
    filled = (
        asked.join(places, ["user_id", "k"], "left")
        .select("user_id", "k", n_chosen.alias("n_chosen"), taken.alias("taken"), missing.alias("missing"))
        .where("missing > 0")
        .select("*", F.explode(F.sequence(F.lit(0), F.col("missing") - 1)).alias("nth"))
        .select("user_id", "k", free_place(F.col("taken"), F.col("nth")).alias("place"), (F.col("n_chosen") + F.col("nth") + 1).alias("rank"))
        .join(popular, "place")
    )
    answers = chosen.select("user_id", "k", "business_id", F.lit("content").alias("source"), "prediction", F.col("rank").cast("int")).union(
        filled.select("user_id", "k", "business_id", F.lit("popular"), F.lit(None).cast("double"), F.col("rank").cast("int"))
    )
    request, answer = requests.alias("request"), answers.alias("answer")
    same = F.col("request.user_id").eqNullSafe(F.col("answer.user_id")) & (F.col("request.k") == F.col("answer.k"))
    return request.join(answer, same).select("request_id", "request.user_id", "business_id", "source", "prediction", "rank")
