"""k-means on unscaled ``(weight, change)`` panel days.

Points are panel rows with both values present (not NaN), repeats included. Starting centres
come from k-means++ seeding on all distinct points, whose random numbers are hashes of the points, so
the order of the rows doesn't matter; then exact Lloyd passes
run for every requested ``k`` at once: one distributed job per pass assigns each point to its
nearest centre for every ``k`` and averages the clusters from the sums of all tasks. Iteration stops at a fixed point, where every point
sits with its nearest centre (ties to the lower number) and every centre is the mean of its
points. Clusters are numbered by ascending ``(weight, change)`` of their centre.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketmood.session import shared_dir

SEED = 42
# A guard against endless runs; reaching it is an error, never a result.
MAX_PASSES = 5_000

Centres = list[tuple[int, float, float]]


def kmeans_points(panel: DataFrame) -> DataFrame:
    """Rows with weight and change both present and not NaN: ``(date, origin, weight, change)``."""
    ok = F.col("weight").isNotNull() & F.col("change").isNotNull() & ~F.isnan("weight") & ~F.isnan("change")
    return panel.where(ok).select("date", "origin", "weight", "change")


def _dist(w: float, c: float) -> Column:
    return (F.col("weight") - F.lit(float(w))) ** 2 + (F.col("change") - F.lit(float(c))) ** 2


def nearest(centres: Centres) -> Column:
    """Cluster number of the nearest centre by squared distance; ties go to the lowest number."""
    ordered = sorted(centres)
    dists = [_dist(w, c) for _, w, c in ordered]
    best = F.least(*dists) if len(dists) > 1 else dists[0]
    expr = F.lit(int(ordered[-1][0]))
    for (cid, _, _), d in zip(reversed(ordered[:-1]), reversed(dists[:-1])):
        expr = F.when(d == best, F.lit(int(cid))).otherwise(expr)
    return expr


def assign(points: DataFrame, centres: Centres) -> DataFrame:
    """Each point with the number of its nearest centre in ``cluster``."""
    return points.withColumn("cluster", nearest(centres))


def inertia_one(points: DataFrame) -> Column:
    """Within-cluster sum of squares with one cluster: ``n * (var_pop(x) + var_pop(y))``."""
    return F.count(F.lit(1)) * (F.var_pop("weight") + F.var_pop("change"))


def plus_plus(points: DataFrame, k: int, seed: int = SEED) -> list[tuple[float, float]]:
    """k-means++ seeds: up to ``k`` distinct points, fewer only if there are no more. The first ``j``
    are the seeds for ``j`` clusters.

    Each seed takes one aggregate. The greatest ``log(u) / weight``, with a uniform ``u`` for each
    distinct point, draws a point in proportion to its weight, the squared distance to the nearest seed."""
    chosen: list[tuple[float, float]] = []
    # Adding zero makes -0.0 and 0.0 the same point.
    w, c = F.col("weight") + F.lit(0.0), F.col("change") + F.lit(0.0)
    while len(chosen) < k:
        # The seeds travel as a one-row table, so every draw runs the same compiled plan.
        table = points.sparkSession.createDataFrame([(seed + len(chosen), chosen)], "turn long, seeds array<struct<w:double, c:double>>")
        apart = F.array_min(F.transform("seeds", lambda s: (w - s["w"]) * (w - s["w"]) + (c - s["c"]) * (c - s["c"])))
        u = (F.shiftrightunsigned(F.xxhash64("turn", w, c), 11) + F.lit(0.5)) / F.lit(2.0**53)
        drawn = points.crossJoin(F.broadcast(table)).select(w.alias("w"), c.alias("c"), u.alias("u"), F.coalesce(apart, F.lit(1.0)).alias("d")).where("d > 0")
        best = drawn.agg(F.max(F.struct((F.log("u") / F.col("d")).alias("key"), "w", "c")).alias("best")).first()["best"]
        if best is None:
            break
        chosen.append((best["w"], best["c"]))
    return chosen


def _pass(points: DataFrame, runs: dict[int, Centres]) -> dict[int, dict[int, tuple[float, float, int]]]:
    """One Lloyd pass for every run: cluster means and sizes keyed by ``k`` then cluster.

    Each task adds up its own points in NumPy and returns one row per cluster; the nearest centre is the first position
    of the smallest distance."""
    found = {k: np.array([(w, c) for _, w, c in sorted(cs)], dtype=float) for k, cs in runs.items()}

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = {k: np.zeros((len(cs), 3)) for k, cs in found.items()}
        for batch in batches:
            w, c = batch["weight"].to_numpy(), batch["change"].to_numpy()
            for k, cs in found.items():
                near = ((w - cs[:, :1]) ** 2 + (c - cs[:, 1:]) ** 2).argmin(axis=0)
                totals[k] += np.column_stack([np.bincount(near, by, len(cs)) for by in (w, c, None)])
        rows = [(k, i, *row) for k, total in totals.items() for i, row in enumerate(total.tolist()) if row[2]]
        yield pd.DataFrame(rows, columns=["k", "cluster", "w", "c", "n"])

    per_task = points.select("weight", "change").mapInPandas(sums, "k int, cluster int, w double, c double, n double")
    stats = per_task.groupBy("k", "cluster").agg(
        (F.sum("w") / F.sum("n")).alias("w"), (F.sum("c") / F.sum("n")).alias("c"), F.sum("n").alias("n")).collect()
    ids = {k: [cid for cid, _, _ in sorted(cs)] for k, cs in runs.items()}
    out: dict[int, dict[int, tuple[float, float, int]]] = {k: {} for k in runs}
    for r in stats:
        out[r["k"]][ids[r["k"]][r["cluster"]]] = (float(r["w"]), float(r["c"]), int(r["n"]))
    return out


def _farthest(points: DataFrame, centres: Centres) -> tuple[float, float]:
    d = F.least(*[_dist(w, c) for _, w, c in centres]) if len(centres) > 1 else _dist(centres[0][1], centres[0][2])
    r = points.select("weight", "change", d.alias("d")).orderBy(F.desc("d"), "weight", "change").first()
    return float(r[0]), float(r[1])


def _settled(cur: Centres, new: Centres, rel: float = 1e-12) -> bool:
    """Centres unchanged up to rounding: partial sums merge in task order, so the same
    assignment can give means that differ in the last bits."""
    for (_, w0, c0), (_, w1, c1) in zip(cur, new):
        if abs(w1 - w0) > rel * max(1.0, abs(w0)) or abs(c1 - c0) > rel * max(1.0, abs(c0)):
            return False
    return True


def _spread_and_checkpoint(points: DataFrame) -> DataFrame:
    """Points spread over at least every core, checkpointed to the shared folder."""
    spark = points.sparkSession
    shared_dir(spark)
    pts = points.select("weight", "change")
    n = max(pts.rdd.getNumPartitions(), spark.sparkContext.defaultParallelism)
    return pts.repartition(n).checkpoint(eager=True)


def lloyd(points: DataFrame, ks: Sequence[int], seed: int = SEED,
          max_passes: int = MAX_PASSES) -> dict[int, list[tuple[int, float, float, int]]]:
    """Fixed-point centres and sizes for each ``k`` (numbered by seeding order).

    ``points`` are read in every pass; see ``_spread_and_checkpoint``."""
    seeds = plus_plus(points, max(ks, default=0), seed)
    # Clusters are numbered by their centres before every pass, so that a point as near to two
    # centres goes to the lower number, not to the one seeded first.
    numbered = lambda cs: [(i, w, c) for i, (w, c) in enumerate(sorted((w, c) for _, w, c in cs))]
    runs = {k: numbered([(i, w, c) for i, (w, c) in enumerate(seeds[:k])]) for k in ks if k >= 1 and seeds}
    done: dict[int, list[tuple[int, float, float, int]]] = {}
    for _ in range(max_passes):
        if not runs:
            break
        stats = _pass(points, runs)
        nxt = {}
        for k, cur in runs.items():
            got = stats[k]
            if len(got) < len(cur):
                empty = next(cid for cid, _, _ in cur if cid not in got)
                fw, fc = _farthest(points, cur)
                nxt[k] = [(cid, fw, fc) if cid == empty else (cid, w, c) for cid, w, c in cur]
                continue
            new = [(cid, got[cid][0], got[cid][1]) for cid, _, _ in cur]
            if _settled(cur, new):
                done[k] = [(cid, w, c, got[cid][2]) for cid, w, c in cur]
            else:
                nxt[k] = new
        runs = {k: numbered(cs) for k, cs in nxt.items()}
    if runs:
        raise RuntimeError(f"k-means for k = {sorted(runs)} hasn't settled after {max_passes} passes")
    return done


def centres(points: DataFrame, ks: Sequence[int] = range(2, 6), seed: int = SEED) -> DataFrame:
    """``(k, cluster, weight, change, size)``: a k-means fixed point for each ``k``."""
    found = lloyd(_spread_and_checkpoint(points), ks, seed)
    rows = []
    for k in sorted(found):
        ranked = sorted(found[k], key=lambda r: (r[1], r[2]))
        rows += [(k, rank, w, c, n) for rank, (_, w, c, n) in enumerate(ranked)]
    return points.sparkSession.createDataFrame(rows, "k int, cluster int, weight double, change double, size bigint")


def elbow(points: DataFrame, ks: Sequence[int] = range(1, 20), seed: int = SEED) -> DataFrame:
    """``(k, inertia)``: within-cluster sum of squares after Lloyd passes for each ``k`` (at the
    fixed point; ``k = 1`` in closed form); all ``k`` share
    each pass and the final cost job."""
    pts = _spread_and_checkpoint(points)
    found = lloyd(pts, [k for k in ks if k > 1], seed)
    costs = [
        F.sum(F.least(*[_dist(w, c) for _, w, c, _ in cs]) if len(cs) > 1 else _dist(cs[0][1], cs[0][2])).alias(f"k{k}")
        for k, cs in sorted(found.items())
    ]
    row = pts.agg(inertia_one(pts).alias("k1"), *costs).first()
    rows = [(k, float(row[f"k{k}"] or 0.0)) for k in ks if f"k{k}" in row.asDict()]
    return points.sparkSession.createDataFrame(rows, "k int, inertia double")
