"""Scoring items by tag set: items with the same tags share one vector and one score.

A catalog has far fewer tag sets than items, so a score is computed once per
distinct vector and then handed to its items.  The items of a common tag set are
cut into parts of bounded size.  Users and parts meet in blocks, and each task
multiplies two small matrices, so a score costs a few multiplications instead of
a look-up per tag.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinerec.functions.vectors import ZERO_TOLERANCE, entries_norm, snap_zero, sparse_dot
from dinerec.operators import opening, ranking, scoring
from dinerec.session import broadcast_if_small

# Expected items of one part of a tag set.
PART_ITEMS = 32
# Expected parts and users of one block.
BLOCK_PARTS = 8192
BLOCK_USERS = 2048
# Most numbers in a matrix of a task.
MAX_CELLS = 1 << 23


def distinct_vectors(items: DataFrame) -> DataFrame:
    """``(entries, set_id, n_items)``: every distinct vector, named by its smallest item."""
    return items.groupBy("entries").agg(F.min("business_id").alias("set_id"), F.count("*").alias("n_items"))


def assign_parts(items: DataFrame, vectors: DataFrame) -> DataFrame:
    """``(business_id, entries, item_norm, set_id, part_id)``: each item with its tag set and part."""
    part = F.pmod(F.xxhash64("business_id"), F.ceil(F.col("n_items") / PART_ITEMS))
    return items.join(broadcast_if_small(vectors), "entries").select(
        "business_id", "entries", "item_norm", "set_id", F.concat_ws("/", "set_id", part.cast("string")).alias("part_id")
    )


def _flat(lists: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """The values of all lists end to end, and the row each one comes from."""
    values = np.concatenate([np.asarray(values) for values in lists]) if len(lists) else np.array([])
    return values, np.repeat(np.arange(len(lists)), [len(values) for values in lists])


def _matrix(rows: pd.DataFrame, tags: pd.Index) -> np.ndarray:
    """The weights of every row in one column per tag; other tags are left out."""
    names, row = _flat(rows["tags"])
    column = tags.get_indexer(names)
    weights, known = _flat(rows["weights"])[0], column >= 0
    matrix = np.zeros((len(rows), len(tags)))
    matrix[row[known], column[known]] = weights[known]
    return matrix


def _snap(values: np.ndarray) -> np.ndarray:
    return np.where(np.abs(values) < ZERO_TOLERANCE, 0.0, values)


def _slices(parts: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """``parts`` in pieces whose matrix has a bounded size, whatever the number of tags."""
    cells = len(parts) * len(pd.unique(_flat(parts["tags"])[0]))
    if cells <= MAX_CELLS or len(parts) == 1:
        yield parts
    else:
        half = len(parts) // 2
        yield from _slices(parts.iloc[:half])
        yield from _slices(parts.iloc[half:])


def _best_items(users: pd.DataFrame, parts: pd.DataFrame, k: int, low: float, high: float) -> Iterator[pd.DataFrame]:
    """The ``k`` best free items of every user among ``parts``: unseen ones, open at the user's ``moment`` if there is one.

    Parts are taken by score and first member, so each part's first member precedes all
    of any later part.  The best ``k`` lie in the parts taken once ``k`` of these first
    members are free; a user with fewer takes four times as many parts.
    """
    parts = parts.assign(head=[members[0] for members in parts["members"]]).sort_values("head", ignore_index=True)
    tags = pd.Index(np.unique(_flat(parts["tags"])[0]))
    weights, norms = _matrix(parts, tags), parts["item_norm"].to_numpy()
    # Each part's tags in order, padded with weight 0: exact scores add up in this order everywhere.
    names, row = _flat(parts["tags"])
    sizes = np.bincount(row, minlength=len(parts))
    place = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    columns = np.zeros((len(parts), sizes.max()), np.int64)
    columns[row, place] = tags.get_indexer(names)
    entries = np.zeros(columns.shape)
    entries[row, place] = _flat(parts["weights"])[0]

    members, owner = _flat(parts["members"])
    counts = np.bincount(owner, minlength=len(parts))
    starts = np.cumsum(counts) - counts
    order = np.argsort(np.argsort(members))
    item_numbers = pd.Index(members)
    hours = _flat(parts["hours"])[0].reshape(-1, len(opening.DAYS), 2) if "moment" in users else None

    def keys(cosines: np.ndarray) -> np.ndarray:
        scale = 10**ranking.SCORE_DECIMALS
        return np.floor(((low + high) / 2 + (high - low) / 2 * cosines) * scale + 0.5)

    # Users with long histories look at more parts, so they come together.
    users = users.assign(n_seen=[len(seen) for seen in users["seen"]]).sort_values("n_seen", ignore_index=True)
    # Many places are closed at any time, so more parts are taken at once.
    waiting = [(users, k if hours is None else 4 * k)]
    while waiting:
        group, wanted = waiting.pop()
        step = max(1, MAX_CELLS // 8 // max(len(parts), len(tags), min(wanted, len(parts)) * len(members) // len(parts)))
        if len(group) > step:
            waiting += [(group.iloc[first : first + step], wanted) for first in range(0, len(group), step)]
            continue
        some = group
        profiles, lengths = _matrix(some, tags), some["profile_norm"].to_numpy()
        ranks = keys(_snap(_snap(profiles @ weights.T) / (norms * lengths[:, None]))) * len(parts) - np.arange(len(parts))
        taken = min(len(parts), wanted + int(some["n_seen"].max()))
        least = np.partition(ranks, len(parts) - taken, axis=1)[:, len(parts) - taken]
        user, part = np.nonzero(ranks >= least[:, None])
        dots = np.zeros(len(user))
        for position in range(columns.shape[1]):
            dots += entries[part, position] * profiles[user, columns[part, position]]
        cosines = _snap(_snap(dots) / (norms[part] * lengths[user]))

        n = counts[part]
        found = np.repeat(np.arange(len(part)), n)
        item = np.arange(len(found)) - np.repeat(np.cumsum(n) - n, n) + starts[part][found]
        seen, reader = _flat(some["seen"])
        free = ~np.isin(user[found] * len(members) + item, reader * len(members) + item_numbers.get_indexer(seen))
        if hours is not None:
            free &= opening.open_at(hours, item, some["moment"].to_numpy()[user[found]])
        found, item = found[free], item[free]
        if taken < len(parts):
            free_firsts = np.bincount(user[found[item == starts[part[found]]]], minlength=len(some))
            short = free_firsts < k
            if short.any():
                waiting.append((some[short], 4 * wanted))
                done = ~short[user[found]]
                found, item = found[done], item[done]
        best = np.lexsort((order[item], -keys(cosines[found]), user[found]))
        found, item = found[best], item[best]
        owners = user[found]
        chosen = np.arange(len(owners)) - np.searchsorted(owners, owners) < k
        yield pd.DataFrame(
            {
                "user_id": some["user_id"].to_numpy()[owners[chosen]],
                "business_id": members[item[chosen]],
                "prediction": (low + high) / 2 + (high - low) / 2 * cosines[found[chosen]],
            }
        )


def best_of_parts(
    users: DataFrame,
    parts: DataFrame,
    k: int,
    history: DataFrame | None = None,
    low: float = 1.0,
    high: float = 5.0,
    openings: DataFrame | None = None,
) -> DataFrame:
    """``(user_id, business_id, prediction, rank)``: each user's ``k`` best unseen items.

    ``users`` is ``(user_id, profile, profile_norm)``, ``parts`` comes from
    ``assign_parts``; the prediction is the cosine mapped from [-1, 1] onto
    ``low`` to ``high``.  Items that ``history`` (distinct user_id, business_id) holds are
    left out one by one, whatever else shares their tags.  With ``openings``
    (business_id, openings), ``users`` also has ``moment``, a minute of the week, and only
    items open then are listed.
    """
    n_parts = parts.select("part_id").distinct().count()
    blocks, buckets = -(-n_parts // BLOCK_PARTS) or 1, -(-users.count() // BLOCK_USERS) or 1
    block = F.pmod(F.xxhash64("part_id"), F.lit(blocks)).alias("_block")
    numbers = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    member, moment, hours = F.struct("business_id"), [], []
    if openings is not None:
        parts = parts.join(broadcast_if_small(openings.select("business_id", opening.as_minutes("openings").alias("hours"))), "business_id")
        member, moment, hours = F.struct("business_id", "hours"), ["moment"], [F.flatten("members.hours").alias("hours")]
    packed = (
        parts.groupBy("part_id", block)
        .agg(
            F.first("entries.tag").alias("tags"),
            F.first("entries.weight").alias("weights"),
            F.first("item_norm").alias("item_norm"),
            F.sort_array(F.collect_list(member)).alias("members"),
        )
        .select("part_id", "_block", "tags", "weights", "item_norm", F.col("members.business_id").alias("members"), *hours)
        .withColumn("_bucket", numbers(buckets))
    )
    nothing = F.array().cast("array<string>")
    keyed = users.select(
        "user_id",
        F.map_keys("profile").alias("tags"),
        F.map_values("profile").alias("weights"),
        "profile_norm",
        *moment,
        F.pmod(F.xxhash64("user_id"), F.lit(buckets)).alias("_bucket"),
        numbers(blocks).alias("_block"),
    )
    if history is None:
        keyed = keyed.withColumn("seen", nothing)
    else:
        seen = (
            history.join(broadcast_if_small(parts.select("business_id", block)), "business_id")
            .groupBy("user_id", "_block")
            .agg(F.collect_list("business_id").alias("seen"))
        )
        keyed = keyed.join(seen, ["user_id", "_block"], "left").withColumn("seen", F.coalesce("seen", nothing))

    def best_of_block(some_users: pd.DataFrame, some_parts: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"user_id": [], "business_id": [], "prediction": []})]
        if len(some_users) and len(some_parts):
            for piece in _slices(some_parts):
                found.extend(_best_items(some_users, piece, k, low, high))
        return pd.concat([rows for rows in found if len(rows)] or found)

    best = (
        keyed.groupBy("_block", "_bucket")
        .cogroup(packed.groupBy("_block", "_bucket"))
        .applyInPandas(best_of_block, "user_id string, business_id string, prediction double")
    )
    return ranking.top_k(ranking.rank_scores(best), k)


def score_all(users: DataFrame, parts: DataFrame, history: DataFrame) -> DataFrame:
    """``(user_id, business_id, dot, cos, prediction)`` for every user and item that ``history`` does not hold.

    ``users`` and ``parts`` are those of ``best_of_parts``.
    """
    # Here a part stands for an item, and a user's seen items are found by their part.
    packed = parts.groupBy(F.col("part_id").alias("business_id")).agg(
        F.first("entries").alias("entries"), F.first("item_norm").alias("item_norm"), F.collect_list("business_id").alias("members")
    )
    seen = history.join(broadcast_if_small(parts.select("business_id", "part_id")), "business_id").select(
        "user_id", F.col("part_id").alias("business_id"), F.col("business_id").alias("item")
    )
    pairs = scoring.pair_with_blocks(users, packed, seen, seen_column="item")
    # Each step is an array of its own, so no dot product is computed twice.
    dots = F.transform(
        "items", lambda i: F.struct(i["members"].alias("members"), i["item_norm"].alias("norm"), sparse_dot(i["entries"], F.col("profile")).alias("dot"))
    )
    cosines = F.transform(
        dots,
        lambda i: F.struct(
            i["members"].alias("members"),
            snap_zero(i["dot"]).alias("dot"),
            snap_zero(F.try_divide(snap_zero(i["dot"]), i["norm"] * F.col("profile_norm"))).alias("cos"),
        ),
    )
    scored = pairs.select("user_id", "seen", F.explode(cosines).alias("part"))
    members = F.col("part.members")
    unseen = F.when(F.size("seen") == 0, members).otherwise(F.array_except(members, "seen"))
    return scored.select("user_id", F.explode(unseen).alias("business_id"), "part.dot", "part.cos").withColumn("prediction", scoring.rescale(F.col("cos")))


def similar_items(items: DataFrame, k: int = ranking.TOP_K) -> DataFrame:
    """``(business_id, similar_id, similarity, rank)``: the ``k`` other items closest in tags.

    Lists of ``k + 1`` items are made once per tag set; each item then takes its
    set's list without itself.  Items that share no weighted tag are never listed,
    and an item whose vector has zero length has no list.
    """
    weighted = items.where(F.col("item_norm") > 0)
    vectors = distinct_vectors(weighted)
    parts = assign_parts(weighted, vectors)
    as_users = vectors.select(
        F.col("set_id").alias("user_id"),
        F.map_from_entries("entries").alias("profile"),
        entries_norm(F.col("entries")).alias("profile_norm"),
    )
    lists = (
        best_of_parts(as_users, parts, k + 1, low=-1.0, high=1.0)
        .where(F.col("prediction") > 0)
        .groupBy(F.col("user_id").alias("set_id"))
        .agg(F.array_sort(F.collect_list(F.struct("rank", "business_id", "prediction"))).alias("best"))
    )
    others = F.slice(F.filter("best", lambda other: other["business_id"] != F.col("business_id")), 1, k)
    return (
        parts.join(broadcast_if_small(lists), "set_id")
        .select("business_id", F.posexplode(others).alias("position", "other"))
        .select(
            "business_id",
            F.col("other.business_id").alias("similar_id"),
            F.col("other.prediction").alias("similarity"),
            (F.col("position") + 1).cast("int").alias("rank"),
        )
    )
