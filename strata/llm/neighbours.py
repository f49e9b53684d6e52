"""Nearest neighbours by inner product, with multiprobe p-stable hashing.

Every vector is scaled into the unit ball and lifted onto the unit sphere by one
more component, which turns the largest inner product into the smallest distance.
A table hashes a vector by a few Gaussian projections, cut into slots of equal
width.  Where the projections of a query and of a neighbour at the usual distance
differ, they do so by a known normal law, so each bucket's chance of holding such a
neighbour can be estimated.  A query visits buckets in the order of that chance,
its own and those with perturbed slots, until enough of it is covered; candidates of
all tables are merged and ranked by their exact inner product.

How near neighbours are differs from query to query, most of all where part of the
table is a dense cluster.  So the usual distance only decides where a query looks
first.  The last of the candidates found there is no nearer than the last true
neighbour, and the query goes on until neighbours at that distance are covered too.

Equal vectors are indexed once, with the smallest ids among them: no more of them
can reach a result.  Buckets are compared with their queries in blocks of bounded
size, and a block hands on only the best of each query.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W

from strata.sources.tables import ensure_checkpoint_dir

BLOCK = 4096
SAMPLE = 4000
BEST = "array<struct<minus: double, id: long>>"


@dataclass
class HashTables:
    """Projections of each table, and how near a usual neighbour is."""

    projections: np.ndarray  # table x projection x component
    offsets: np.ndarray  # table x projection
    width: float
    longest: float  # the greatest length of a vector
    cosine: float  # of a query and a usual neighbour near the end of its list
    chance: float  # of finding such a neighbour that a table must offer

    def places(self, vectors: np.ndarray, query: bool) -> np.ndarray:
        """Projections (vector x table x projection) on the unit sphere."""
        lengths = np.linalg.norm(vectors, axis=1, keepdims=True)
        if query:
            lifted = np.hstack([vectors / lengths, np.zeros_like(lengths)])
        else:
            lifted = np.hstack([vectors / self.longest, np.sqrt(np.maximum(0, 1 - (lengths / self.longest) ** 2))])
        return np.einsum("vd,tpd->vtp", lifted, self.projections)

    def buckets(self, vectors: np.ndarray) -> list[list[int]]:
        slots = np.floor((self.places(vectors, False) + self.offsets) / self.width).astype(int)
        return [[_code(t, s) for t, s in enumerate(tables)] for tables in slots.tolist()]

    def probes(self, vectors: np.ndarray) -> list[list[int]]:
        """The buckets each query visits first."""
        return [self._covering(places, self.cosine) for places in self.places(vectors, True).tolist()]

    def further_probes(self, vectors: np.ndarray, last: np.ndarray) -> list[list[int]]:
        """The buckets each query visits after ``probes``, when the list found there
        ends with the inner product ``last``."""
        cosines = np.clip(last / np.linalg.norm(vectors, axis=1) / self.longest, 0, 0.999).tolist()
        deeper = [self._covering(places, cosine) for places, cosine in zip(self.places(vectors, True).tolist(), cosines)]
        return [list(set(more).difference(first)) for more, first in zip(deeper, self.probes(vectors))]

    def _covering(self, places: list[list[float]], cosine: float) -> list[int]:
        return [_code(t, s) for t, place in enumerate(places) for s in self._by_chance(t, place, cosine)]

    def _by_chance(self, table: int, place: list[float], cosine: float) -> Iterator[tuple[int, ...]]:
        """Slots of a table, likeliest first, until ``chance`` of holding a neighbour
        at ``cosine`` is covered."""
        spread = math.sqrt(max(1e-9, 1 - cosine**2)) * math.sqrt(2)
        ranked = []
        for value, offset in zip(place, self.offsets[table].tolist()):
            centre = cosine * value
            first = math.floor((centre - 4 * spread + offset) / self.width)
            edges = [(slot * self.width - offset - centre) / spread for slot in range(first, math.floor((centre + 4 * spread + offset) / self.width) + 2)]
            share = [(math.erf(b) - math.erf(a)) / 2 for a, b in zip(edges, edges[1:])]
            ranked.append(sorted(((p, first + i) for i, p in enumerate(share) if p > 0), reverse=True))
        start = (0,) * len(ranked)
        waiting, seen, covered = [(-math.prod(r[0][0] for r in ranked), start)], {start}, 0.0
        while waiting and covered < self.chance:
            chance, at = heapq.heappop(waiting)
            covered -= chance
            yield tuple(r[i][1] for r, i in zip(ranked, at))
            for k, i in enumerate(at):
                if i + 1 < len(ranked[k]):
                    further = (*at[:k], i + 1, *at[k + 1 :])
                    if further not in seen:
                        seen.add(further)
                        heapq.heappush(waiting, (chance * ranked[k][i + 1][0] / ranked[k][i][0], further))


def _code(table: int, slots) -> int:
    """A bucket's number; its table is the remainder by 64."""
    mixed = 0
    for slot in slots:
        mixed = (mixed * 0x100000001B3 + slot + 0x8000) % (1 << 56)
    return mixed * 64 + table


def _matrix(vectors: pa.Array | pa.ChunkedArray, dims: int) -> np.ndarray:
    """Vectors as rows of doubles, shorter ones filled up with zeros."""
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    flat, ends = vectors.flatten().to_numpy(zero_copy_only=False), np.cumsum(np.diff(vectors.offsets.to_numpy()))
    rows = np.zeros((len(vectors), dims))
    if len(flat) == rows.size:
        return flat.astype(float).reshape(rows.shape)
    for row, part in zip(rows, np.split(flat, ends[:-1])):
        row[: len(part)] = part
    return rows


def fit_tables(distinct: DataFrame, dims: int, wanted: int, *, tables: int = 2, found: float = 0.96, sample: int = SAMPLE) -> HashTables:
    """Sets up the hashing for ``distinct`` vectors (``vec``) of ``dims`` components.

    The usual cosine comes from about ``sample`` of them.  The number of projections
    grows with the logarithm of the table, so that buckets keep their size.
    """
    total, longest = distinct.agg(F.count(F.lit(1)), F.max("norm")).first()
    some = distinct.where(F.pmod(F.xxhash64("vec"), F.lit(1 << 30)) < int(sample / max(total, 1) * (1 << 30))).select("vec").toArrow()
    cosine = 0.5
    if len(some) > 1:
        x = _matrix(some["vec"], dims)
        lengths = np.linalg.norm(x, axis=1)
        cosines = (x[:1000] / lengths[:1000, None]) @ (x / longest).T
        cosines[np.arange(len(cosines)), np.arange(len(cosines))] = -1
        cosine = float(np.clip(np.quantile(cosines, max(0.0, 1 - wanted / total)), 0.05, 0.999))
    n = max(0, round(math.log2(max(total, 1) / (BLOCK / 2))))
    random = np.random.default_rng(7)
    width = 2.0
    return HashTables(random.standard_normal((tables, n, dims + 1)), random.uniform(0, width, (tables, n)), width, longest or 1.0, cosine, 1 - (1 - found) ** (1 / tables) if n else 1.0)


def _compare(dims: int, wanted: int):
    """Ranks one block of vectors for each query of one block."""

    def compare(queries: pa.Table, block: pa.Table) -> pa.Table:
        q, x = _matrix(queries["asked"], dims), _matrix(block["vec"], dims)
        ids = block["ids"].to_pylist()
        first = np.array([i[0] for i in ids], np.int64)
        best = []
        for start in range(0, len(q) if len(x) else 0, 256):
            scores = q[start : start + 256] @ x.T
            least = np.partition(scores, max(0, len(x) - wanted), axis=1)[:, max(0, len(x) - wanted)]
            for query, row, low in zip(q[start:], scores, least):
                near = np.flatnonzero(row >= low - 1e-9 * max(1.0, abs(low)))
                exact = -(x[near] * query).sum(axis=1)
                order = np.lexsort((first[near], exact))[:wanted]
                listed = sorted((float(exact[o]), i) for o in order for i in ids[near[o]])[:wanted]
                best.append([{"minus": m, "id": i} for m, i in listed])
        return pa.table({"query": queries["query"][: len(best)], "best": pa.array(best, pa.list_(pa.struct([("minus", pa.float64()), ("id", pa.int64())])))})

    return compare


def _search(index: DataFrame, probes: DataFrame, dims: int, wanted: int) -> DataFrame:
    """The ``wanted`` best (minus inner product, id) of each query: (query, best)."""
    held = index.groupBy("bucket").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    asked = probes.groupBy("bucket").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("crowds"))
    sizes = held.join(asked, "bucket")

    def spread(n: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(n) - 1))

    vectors = index.join(sizes, "bucket").select("bucket", F.pmod("cls", "blocks").cast("int").alias("block"), spread("crowds").alias("crowd"), "ids", "vec")
    queries = probes.join(sizes, "bucket").select("bucket", spread("blocks").alias("block"), F.pmod("cls", "crowds").cast("int").alias("crowd"), F.col("cls").alias("query"), F.col("vec").alias("asked"))
    key = ("bucket", "block", "crowd")
    compared = queries.groupBy(*key).cogroup(vectors.groupBy(*key)).applyInArrow(_compare(dims, wanted), f"query long, best {BEST}")
    return _merge(compared, wanted)


def _merge(lists: DataFrame, wanted: int) -> DataFrame:
    """The ``wanted`` best of all ``lists`` of each query, each once."""
    merged = lists.groupBy("query").agg(F.sort_array(F.flatten(F.collect_list("best"))).alias("merged"))
    # Repeats are adjacent; array_distinct would compare all structs with each other.
    once = F.filter("merged", lambda b, i: (i == 0) | (b != F.get("merged", i - 1)))
    return merged.select("query", F.slice(once, 1, wanted).alias("best"))


def nearest(vectors: DataFrame, id_col: str, vector_col: str, is_query: Column, *, k: int = 20, found: float = 0.96) -> DataFrame:
    """The ``k`` rows with the largest inner product for each row where
    ``is_query`` holds: ``query_id``, ``rank`` (from 1), ``id_col`` and ``score``.

    ``found`` is the share of these rows that the search aims to find.  A query whose
    buckets hold fewer than ``k`` others is compared with all rows.

    Equal scores are ranked by id.  Rows with the query's own id are no candidates,
    and repeated rows count once.  Null and zero vectors, those with null or
    non-finite components and rows without an id take no part; a shorter vector
    counts as filled up with zeros.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    finite = F.forall("vec", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("vec", lambda x: x != 0)
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vec"), is_query.alias("asks")).where(F.col("id").isNotNull() & F.col("vec").isNotNull() & finite).distinct()
    # One more than k: a query's own id drops out of its list.
    smallest = F.row_number().over(W.partitionBy("vec").orderBy("id"))
    norm = F.sqrt(F.aggregate("vec", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))
    distinct = (
        rows.withColumn("n", smallest).where(F.col("n") <= k + 1).groupBy("vec").agg(F.sort_array(F.collect_list("id")).alias("ids"))
        .select(F.monotonically_increasing_id().alias("cls"), "ids", "vec", norm.alias("norm")).checkpoint()
    )
    dims = distinct.agg(F.max(F.size("vec"))).first()[0] or 1
    tables = fit_tables(distinct, dims, k, found=found)
    asking = rows.where("asks").join(distinct.select("vec", "cls"), "vec").select("id", "cls").checkpoint()
    queries = distinct.join(asking.select("cls").distinct(), "cls", "left_semi").select("cls", "vec")

    @F.arrow_udf("array<long>")
    def buckets(vecs: pa.Array) -> pa.Array:
        return pa.array(tables.buckets(_matrix(vecs, dims)), pa.list_(pa.int64()))

    @F.arrow_udf("array<long>")
    def probes(vecs: pa.Array) -> pa.Array:
        return pa.array(tables.probes(_matrix(vecs, dims)), pa.list_(pa.int64()))

    @F.arrow_udf("array<long>")
    def further_probes(vecs: pa.Array, last: pa.Array) -> pa.Array:
        return pa.array(tables.further_probes(_matrix(vecs, dims), last.to_numpy(zero_copy_only=False)), pa.list_(pa.int64()))

    index = distinct.select("cls", "ids", "vec", F.explode(buckets("vec")).alias("bucket"))
    best = _search(index, queries.select("cls", "vec", F.explode(probes("vec")).alias("bucket")), dims, k + 1).checkpoint()
    if tables.offsets.shape[1]:
        full = best.where(F.size("best") > k)
        ends = full.select(F.col("query").alias("cls"), (-F.element_at("best", -1)["minus"]).alias("last"))
        deeper = queries.join(ends, "cls").select("cls", "vec", further_probes("vec", "last").alias("buckets")).checkpoint()
        deeper = deeper.select("cls", "vec", F.explode("buckets").alias("bucket"))
        # Queries whose buckets held too few vectors are compared with a whole table.
        few = queries.join(ends, "cls", "left_anti")
        if not few.isEmpty():
            codes = index.select("bucket").distinct().where(F.pmod("bucket", F.lit(64)) == 0)
            deeper = deeper.unionByName(few.crossJoin(F.broadcast(codes)))
        best = _merge(full.unionByName(_search(index, deeper, dims, k + 1)), k + 1)
    listed = asking.join(best.withColumnRenamed("query", "cls"), "cls")
    others = F.slice(F.filter("best", lambda b: b["id"] != F.col("id")), 1, k)
    ranked = listed.select(F.col("id").alias("query_id"), F.posexplode(others).alias("at", "b"))
    return ranked.select("query_id", (F.col("at") + 1).alias("rank"), F.col("b.id").alias(id_col), (-F.col("b.minus")).alias("score"))
