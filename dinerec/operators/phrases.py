"""Two-word phrases that set a restaurant's reviews apart from all others."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dinerec.session import broadcast_if_small, stored

TOP_PHRASES = 10
MIN_REVIEWS = 5
SCORE_DECIMALS = 6


def phrases_of(text: Column) -> Column:
    """The distinct pairs of neighbouring words of ``text``, in lower case.

    Words are the longest runs of letters, marks and numbers; only white space may stand between two.
    """
    stretches = F.split(F.lower(text), r"(?U)[^\p{L}\p{M}\p{N}\s]+")
    words = F.transform(stretches, lambda s: F.filter(F.split(s, r"(?U)\s+"), lambda word: word != ""))
    pairs = lambda w: F.zip_with(w, F.slice(w, 2, F.greatest(F.size(w), F.lit(1))), lambda a, b: F.concat(a, F.lit(" "), b))
    return F.array_distinct(F.filter(F.flatten(F.transform(words, pairs)), lambda pair: pair.isNotNull()))


def log_likelihood(both: Column, place: Column, phrase: Column, total: Column) -> Column:
    """Twice the log-likelihood ratio of a phrase and a place being independent.

    ``both`` reviews of the ``place``'s contain the phrase, which ``phrase`` of all ``total`` reviews do.
    """
    cells = (
        (both, place, phrase),
        (place - both, place, total - phrase),
        (phrase - both, total - place, phrase),
        (total - place - phrase + both, total - place, total - phrase),
    )
    terms = (F.when(seen > 0, seen * F.ln(seen * total / (row * column))).otherwise(0.0) for seen, row, column in cells)
    return 2 * sum(terms, F.lit(0.0))


def typical_phrases(reviews: DataFrame, catalog: DataFrame, k: int = TOP_PHRASES) -> DataFrame:
    """``(business_id, phrase, n_reviews, score, rank)``: the ``k`` most telling phrases of each catalog place.

    ``reviews`` needs review_id, business_id and text; repeated deliveries count once.  A phrase
    needs ``MIN_REVIEWS`` reviews of the place and more than chance would give.  Counts are
    aggregated before they are joined, so a place with many reviews is no hot key.
    """
    ids = broadcast_if_small(catalog.select("business_id"))
    usable = reviews.where("text IS NOT NULL").join(ids, "business_id", "left_semi")
    usable = stored(usable.select("review_id", "business_id", "text").dropDuplicates(["review_id"]), "phrase-reviews")
    counts = stored(
        usable.select("business_id", F.explode(phrases_of(F.col("text"))).alias("phrase"))
        .groupBy("business_id", "phrase")
        .agg(F.count("*").alias("n_reviews")),
        "phrase-counts",
    )
    places = usable.groupBy("business_id").agg(F.count("*").alias("place"))
    frequent = counts.where(F.col("n_reviews") >= MIN_REVIEWS)
    phrases = counts.groupBy("phrase").agg(F.sum("n_reviews").alias("everywhere"), F.max("n_reviews").alias("most"))
    total = F.lit(usable.count())
    compared = (
        frequent.join(broadcast_if_small(places), "business_id")
        .join(phrases.where(F.col("most") >= MIN_REVIEWS), "phrase")
        .where(F.col("n_reviews") * total > F.col("place") * F.col("everywhere"))
        .withColumn("score", log_likelihood(F.col("n_reviews"), F.col("place"), F.col("everywhere"), total))
    )
    order = Window.partitionBy("business_id").orderBy(F.round("score", SCORE_DECIMALS).desc(), "phrase")
    ranked = compared.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("business_id", "phrase", "n_reviews", "score", "rank")
