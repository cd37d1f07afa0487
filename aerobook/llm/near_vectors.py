"""Near-duplicate embeddings by exact comparison of all pairs that can be close enough.

Vectors go to the shard with the nearest centre. Two vectors within range can
only lie in different shards when both are near the plane halfway between the two
centres, so each vector is compared with its own shard and with the shards whose
plane it is near to. Nothing else is left out, whatever the size or density of a
group. Links are exact cosines in double precision.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .similar import components, find, for_each_unit, unite
from .storage import Scratch

SIMILARITY = 0.93
SHARD_ROWS, UNIT_ROWS = 3000, 4096
AT_ONCE = 256
ROUNDING = 1e-9


def matrix(column: pd.Series) -> np.ndarray:
    return np.array(column.tolist(), float)


def unit_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, label, unit): the usable vectors at length 1, scaled first so that no square overflows."""
    good = "label is not null and size(embedding) > 0 and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    return (
        vectors.where(good)
        .withColumn("largest", F.expr("array_max(transform(embedding, x -> abs(double(x))))")).where("largest > 0")
        .withColumn("wide", F.expr("transform(embedding, x -> x / largest)"))
        .withColumn("length", F.expr("sqrt(aggregate(wide, 0D, (total, x) -> total + x * x))"))
        .select("vec_id", "label", F.expr("transform(wide, x -> x / length)").alias("unit"))
    )


def spread_over_shards(units: DataFrame, similarity: float) -> DataFrame:
    """Each vector with its ``home`` shard and all shards, ``near``, that may hold vectors within range of it.

    There is one centre for about ``SHARD_ROWS`` vectors of a label and width. A
    vector y of another shard is at least as close to that shard's centre d as to
    the home centre c, so x.(c - d) <= (x - y).(c - d) <= |x - y| |c - d|.
    A task holds the distances of ``AT_ONCE`` vectors to the centres at a time.
    """
    chance = F.pmod(F.xxhash64("node"), F.lit(SHARD_ROWS)) == 0
    first = units.groupBy("label", F.size("unit").alias("width")).agg(F.min_by("unit", F.xxhash64("node")).alias("unit"))
    centres = units.where(chance).select("label", F.size("unit").alias("width"), "unit").union(first).distinct().toPandas()
    by_label = {key: (group.index.to_numpy(), matrix(group["unit"])) for key, group in centres.groupby(["label", "width"])}
    reach = np.sqrt(max(0.0, 2 - 2 * similarity))

    def assign(frames):
        for frame in frames:
            for key, group in frame.groupby(["label", frame["unit"].map(len).rename("width")]):
                names, middle = by_label[key]
                for start in range(0, len(group), AT_ONCE):
                    part = group.iloc[start : start + AT_ONCE]
                    cosine = matrix(part["unit"]) @ middle.T
                    home = cosine.argmax(axis=1)
                    homes, at = np.unique(home, return_inverse=True)
                    apart = np.sqrt(np.maximum(0, 2 - 2 * middle[homes] @ middle.T))[at]
                    near = cosine.max(axis=1, keepdims=True) - cosine <= reach * apart + ROUNDING
                    near[np.arange(len(home)), home] = True
                    yield part.assign(home=names[home], near=[names[n] for n in near])

    return units.mapInPandas(assign, "label int, unit array<double>, node long, weight long, home long, near array<long>")


def meeting_blocks(shards: DataFrame) -> DataFrame:
    """Copy each vector to the units (root, low, high) in which its block meets the blocks of the shards near it.

    Shards are cut into blocks of about ``UNIT_ROWS`` rows. Two vectors meet in one unit at most.
    """
    sizes = shards.groupBy("home").agg(F.ceil(F.count("*") / UNIT_ROWS).cast("int").alias("n_blocks"))
    name = lambda shard, number: F.shiftleft(F.col(shard), 24) + number
    own = shards.join(sizes, "home").withColumn("block", name("home", F.pmod(F.xxhash64("node"), F.col("n_blocks")))).drop("n_blocks", "home")
    others = sizes.select(F.col("home").alias("other"), F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)).alias("number"))
    met = own.withColumn("other", F.explode("near")).drop("near").join(others.select("other", name("other", F.col("number")).alias("met")), "other")
    return met.select("node", "weight", "unit", "block", F.lit(0).alias("root"), F.least("block", "met").alias("low"), F.greatest("block", "met").alias("high"))


def compare_vectors(group: pd.DataFrame, similarity: float) -> pd.DataFrame:
    """(node, linked, star) of one unit: the weight linked to each vector, and the smallest node that links lead to."""
    group = group.sort_values("node", ignore_index=True)
    node, weight, block = (group[name].to_numpy() for name in ("node", "weight", "block"))
    points, parent, linked = matrix(group["unit"]), np.arange(len(node)), np.zeros(len(node), np.int64)
    low, high = group["low"].iat[0], group["high"].iat[0]
    left, right = np.flatnonzero(block == low), np.flatnonzero(block == high)
    for start in range(0, len(left) if len(right) else 0, AT_ONCE):
        own = left[start : start + AT_ONCE]
        close = points[own] @ points[right].T >= similarity
        if low == high:
            close[np.arange(len(own)), start + np.arange(len(own))] = False
        else:
            linked[right] += weight[own] @ close
        linked[own] += close @ weight[right]
        a, b = np.nonzero(close & (find(parent, own)[:, None] != find(parent, right)))
        unite(parent, own[a], right[b])
    return pd.DataFrame({"node": node, "linked": linked, "star": node[find(parent, np.arange(len(node)))]})


def link_near_vectors(vectors: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors`` (vec_id, embedding, label).

    Vectors with equal labels are linked when their cosine is at least
    ``similarity``. ``n_links`` counts the vectors linked directly,
    ``component_id`` is the smallest vec_id that links lead to, and ``kept`` marks
    the one vector of each component that bears it. Vectors that are null, empty,
    zero or hold null or non-finite parts, and those without a label, link with
    nothing. Vectors of different lengths are never compared.
    """
    scratch = Scratch(vectors.sparkSession, "near-vectors")
    vectors = vectors.select("vec_id", "embedding", F.col("label").cast("int").alias("label"))
    usable = scratch.store(unit_vectors(vectors), "usable")
    units = scratch.store(usable.groupBy("label", "unit").agg(F.min("vec_id").alias("node"), F.count("*").alias("weight")), "units")
    shards = scratch.store(spread_over_shards(units, similarity), "shards")
    found = for_each_unit(meeting_blocks(shards), lambda group: compare_vectors(group, similarity), "node long, linked long, star long")
    found = scratch.store(found, "found")
    linked = found.groupBy("node").agg(F.sum("linked").alias("linked"))
    joined = components(found.select("node", F.col("star").alias("root")), scratch, "links")
    classes = units.join(linked, "node").join(joined, "node", "left").select(
        "label", "unit", (F.col("weight") - 1 + F.col("linked")).alias("n_links"), F.coalesce("root", "node").alias("component_id")
    )
    placed_back = usable.join(scratch.store(classes, "classes"), ["label", "unit"]).select("vec_id", "n_links", "component_id")
    good = usable.select("vec_id").distinct()
    alone = vectors.join(good, "vec_id", "left_anti").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return placed_back.union(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def search_recall(vectors: DataFrame, found: DataFrame, similarity: float = SIMILARITY, every: int = 20) -> float:
    """The share of true links that ``found`` counts, for the vectors whose vec_id is a multiple of ``every``.

    The true links come from comparing these vectors with all others of their
    label, without shards: an audit, not a part of the search.
    """
    usable = unit_vectors(vectors.select("vec_id", "embedding", "label"))
    query = usable.where(F.col("vec_id") % every == 0).select("label", F.col("vec_id").alias("query"), F.col("unit").alias("own"))
    cosine = F.expr("aggregate(zip_with(own, unit, (x, y) -> x * y), 0D, (total, x) -> total + x)")
    true = usable.join(query, "label").where("query <> vec_id and size(own) = size(unit)").where(cosine >= similarity).groupBy(F.col("query").alias("vec_id")).agg(F.count("*").alias("n"))
    row = true.join(found, "vec_id").agg(F.sum("n").alias("n"), F.sum(F.least("n", "n_links")).alias("found")).first()
    return 1.0 if not row.n else row.found / row.n
