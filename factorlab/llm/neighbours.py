"""Approximate nearest neighbours by cosine in a forest of hash prefixes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Trees, and bits of a vector's hash string in each: one for each random plane, set on its positive side.
TREES, BITS = 64, 24
#: The search ascends until the trees together hold so many candidates, repeats counted, in each portion.
CANDIDATES = 8_000
#: Vectors indexed together, and queries put to them at once.
INDEX_ROWS, QUERY_ROWS = 16_384, 4_096


class Forest:
    """For each tree, the hash strings of all vectors as a sorted array."""

    def __init__(self, unit: np.ndarray, seed: int = 1):
        self.planes = np.random.default_rng(seed).standard_normal((TREES, unit.shape[1], BITS))
        hashes = self.hashes(unit)
        self.order = np.argsort(hashes, axis=1, kind="stable")
        self.sorted = np.take_along_axis(hashes, self.order, axis=1)

    def hashes(self, unit: np.ndarray) -> np.ndarray:
        weight = 1 << np.arange(BITS - 1, -1, -1)
        return np.stack([(unit @ p > 0) @ weight for p in self.planes])

    def candidates(self, unit: np.ndarray, wanted: int):
        """For each query, the numbers of all vectors that share its longest prefixes.

        The search descends to the full hash string in every tree, then ascends in all trees together, a bit at
        a time, until they hold ``wanted`` candidates or all vectors.
        """
        hashes = self.hashes(unit)
        low, high = (np.zeros(hashes.shape, "i8") for _ in range(2))
        todo = np.arange(len(unit))
        for cut in range(BITS + 1):
            for t in range(TREES):
                prefix = hashes[t, todo] >> cut
                low[t, todo] = np.searchsorted(self.sorted[t], prefix << cut)
                high[t, todo] = np.searchsorted(self.sorted[t], (prefix + 1) << cut)
            todo = todo[(high - low)[:, todo].sum(axis=0) < wanted]
            if not len(todo):
                break
        for q in range(len(unit)):
            seen = np.zeros(self.order.shape[1], bool)
            for t in range(TREES):
                seen[self.order[t, low[t, q]:high[t, q]]] = True
            yield np.flatnonzero(seen)


def _matrix(column: pa.ChunkedArray, rows: np.ndarray) -> np.ndarray:
    vectors = column.combine_chunks().take(pa.array(rows))
    return vectors.flatten().to_numpy(zero_copy_only=False).astype("f8").reshape(len(rows), -1)


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, candidates: int = CANDIDATES) -> DataFrame:
    """The ``k`` nearest found for each row of ``vectors`` (vec_id, embedding) with ``is_query``, itself excepted.

    Returns query_id, rank (from 1), vec_id and score, the cosine in double precision; ties go to the smaller
    vec_id.  Vectors that are null, zero, of another length than most, or hold a null or non-finite
    component take no part, neither as queries.  Rows that repeat a vec_id count once.  Other columns are not
    read.

    Equal vectors are indexed once, with the k + 1 smallest vec_ids that have them, so a vector that many
    rows share neither fills the candidates nor gathers in a task.  The index is cut into portions of
    bounded size, and every query visits each of them.
    """
    rows = vectors.select("vec_id", "embedding", F.coalesce(is_query, F.lit(False)).alias("is_query")).filter(
        F.col("vec_id").isNotNull() & F.coalesce(
            F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
            & F.exists("embedding", lambda x: x != 0), F.lit(False)))
    length = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    rows = rows.filter(F.size("embedding") == (length.n if length else 0)).withColumn("equal", F.xxhash64("embedding"))
    first = Window.partitionBy("equal", "embedding").orderBy("vec_id")
    indexed = (rows.select("equal", "embedding", "vec_id").withColumn("place", F.dense_rank().over(first))
               .filter(F.col("place") <= k + 1).groupBy("equal", "embedding")
               .agg(F.array_sort(F.collect_set("vec_id")).alias("ids")).checkpoint())
    queries = rows.filter("is_query").select("vec_id", "embedding").dropDuplicates(["vec_id"]).checkpoint()
    portions, rounds = -(-indexed.count() // INDEX_ROWS) or 1, -(-queries.count() // QUERY_ROWS) or 1
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    part = lambda key, n: F.pmod(F.xxhash64(F.lit("part"), key), F.lit(n)).cast("int")
    visits = (indexed.select("ids", "embedding", F.lit(False).alias("asks"), part("equal", portions).alias("portion"),
                             every(rounds).alias("round"))
              .unionByName(queries.select(F.array("vec_id").alias("ids"), "embedding", F.lit(True).alias("asks"),
                                          every(portions).alias("portion"), part("vec_id", rounds).alias("round"))))

    def search(table: pa.Table) -> pa.Table:
        asks = table["asks"].to_numpy()
        out: list[tuple[int, int, float]] = []
        if asks.any() and not asks.all():
            ids = table["ids"].to_pylist()
            asked, held = np.flatnonzero(asks), np.flatnonzero(~asks)
            wanted, vectors = _matrix(table["embedding"], asked), _matrix(table["embedding"], held)
            sizes = np.sqrt((vectors ** 2).sum(axis=1))
            unit = vectors / sizes[:, None]
            size = np.sqrt((wanted ** 2).sum(axis=1))
            for q, found in enumerate(Forest(unit).candidates(wanted / size[:, None], candidates)):
                rough = unit[found] @ (wanted[q] / size[q])
                if len(found) > k + 1:
                    found = found[rough >= np.partition(rough, -k - 1)[-k - 1] - 1e-12]
                # Summed row by row, so that a score doesn't depend on where a vector stands.
                score = (vectors[found] * wanted[q]).sum(axis=1) / (sizes[found] * size[q])
                own = ids[asked[q]][0]
                pairs = sorted((-s, i) for s, f in zip(score.tolist(), found) for i in ids[held[f]] if i != own)
                out += [(own, i, -s) for s, i in pairs[:k]]
        columns = list(zip(*out)) or [[], [], []]
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))],
                        names=["query_id", "vec_id", "score"])

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (visits.groupBy("portion", "round").applyInArrow(search, "query_id long, vec_id long, score double")
            .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
