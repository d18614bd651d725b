"""Nearest neighbours by inner product, through multiprobe cross-polytope hashing.

A hash turns a unit vector by random signs and fast Hadamard transforms and
names the nearest of the signed axes. A table joins a few hashes into one
bucket per vector; a query also looks into the buckets of its next nearest
axes. How many tables, hashes and probes there are is measured: a sample of the
queries is searched exhaustively, and the cheapest choice that finds enough of
their true neighbours is taken.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.llm.near_vectors import hadamard
from cartwheel.llm.tables import stored

SAMPLE = 100
CELL_ROWS = 2000
CELL_QUERIES = 20_000
GROUP_ROWS = 50_000
GROUPS = 16
# A probe, and a vector's copy for one more table, cost about as much as comparing this many pairs of vectors.
PROBE_COST = 200
COPY_COST = 200


@dataclass(frozen=True)
class Tables:
    """`tables` of `depth` hashes each; a query probes the `probes` nearest axes of every hash.

    With a depth of 0 all vectors share one bucket, so a search is exhaustive.
    """

    tables: int = 1
    depth: int = 0
    probes: int = 1

    def own(self, unit: np.ndarray) -> np.ndarray:
        """The bucket of each vector in each table."""
        return self._buckets([heights(unit, h).argmax(axis=1)[:, None] for h in range(self.tables * self.depth)], len(unit))

    def probed(self, unit: np.ndarray) -> np.ndarray:
        """The buckets that each query looks into; equally many in each table, one table after the other."""
        return self._buckets([np.argpartition(-heights(unit, h), self.probes - 1, axis=1)[:, :self.probes]
                              for h in range(self.tables * self.depth)], len(unit))

    def _buckets(self, axes: list[np.ndarray], n: int) -> np.ndarray:
        out = []
        for table in range(self.tables):
            hashes = axes[table * self.depth:(table + 1) * self.depth]
            for choice in product(*(range(h.shape[1]) for h in hashes)):
                bucket = np.full(n, table, np.int64)
                for h, at in zip(hashes, choice):
                    bucket = bucket * 65_536 + h[:, at]
                out.append(bucket)
        return np.stack(out, axis=1)


def heights(unit: np.ndarray, number: int) -> np.ndarray:
    """How far each vector reaches along each signed axis after the pseudo-random turn of that number."""
    size = 1 << max(1, (unit.shape[1] - 1).bit_length())
    draws = np.random.default_rng(number)
    turned = np.zeros((len(unit), size))
    turned[:, :unit.shape[1]] = unit
    for _ in range(3):
        turned = hadamard(turned * draws.choice([-1.0, 1.0], size)) / np.sqrt(size)
    return np.concatenate([turned, -turned], axis=1)


def choose_tables(queries: np.ndarray, neighbours: np.ndarray, n_vectors: int, n_queries: int, recall: float) -> Tables:
    """The cheapest tables in which a share `recall` of the pairs (a query and its true neighbour, both as unit vectors) meet."""
    ranks = []
    for number in range(12):
        reach, axis = heights(queries, number), heights(neighbours, number).argmax(axis=1)
        ranks.append((reach > reach[np.arange(len(axis)), axis][:, None]).sum(axis=1))
    axes, options = reach.shape[1], []
    for depth in (1, 2, 3):
        for tables in range(1, 12 // depth + 1):
            worst = np.array(ranks[:tables * depth]).reshape(tables, depth, -1).max(axis=1)
            probes = int(np.quantile(worst.min(axis=0), recall, method="higher")) + 1
            cost = tables * (n_vectors * (probes / axes) ** depth + PROBE_COST * probes**depth + COPY_COST * n_vectors / n_queries)
            options.append((cost, tables, depth, probes))
    return Tables(*min(options)[1:])


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 20, recall: float = 0.96) -> DataFrame:
    """For each row of `vectors` where `is_query` holds, the `k` other rows with the largest inner product.

    Returns query_id, rank (from 1), vec_id and score, nearest first and ties
    to the smaller vec_id. Scores are exact, in double precision; about a share
    `recall` of the true neighbours is found. A query that finds fewer than `k`
    is searched again exhaustively, so it lacks neighbours only where the table does.

    Vectors that are null, empty, zero or hold null or non-finite components
    take no part, and only vectors of one length are compared. Equal vectors
    are searched and found as one, so a large group of copies costs no more
    than one. Rows with the same vec_id and vector count once; rows without a
    vec_id take no part. Other columns are ignored.
    """
    usable = ("vec_id is not null and size(embedding) > 0 and forall(embedding, x -> x is not null and not isnan(x)"
              " and abs(x) < double('inf')) and exists(embedding, x -> x <> 0)")
    rows = vectors.where(usable).select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", is_query.alias("asks"))
    first = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    classes = stored(rows.select("embedding", "vec_id").distinct().withColumn("nth", first).where(F.col("nth") <= k + 1)
                     .groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
                     .withColumn("node", F.monotonically_increasing_id()), "distinct-vectors")
    asked = stored(rows.where("asks").select("vec_id", "embedding").distinct().join(classes, "embedding")
                   .select(F.col("vec_id").alias("query_id"), "node"), "queries")
    queries = stored(classes.join(asked.select("node").distinct(), "node", "left_semi").drop("ids"), "query-vectors")
    found = None
    for r in classes.groupBy(F.size("embedding").alias("length")).agg(F.count("*").alias("n"), F.sum(F.size("ids")).alias("ids")).collect():
        same = F.size("embedding") == r.length
        part = _search(classes.where(same), queries.where(same), r.n, min(k + 1, r.ids), k + 1, recall)
        found = part if found is None else found.union(part)
    if found is None:
        return asked.selectExpr("query_id", "1 rank", "query_id vec_id", "0d score")
    neighbours = F.expr(f"""slice(array_sort(filter(flatten(transform(found, c -> transform(c.ids, i ->
        struct(-c.score as below, i as vec_id)))), x -> x.vec_id <> query_id)), 1, {k})""")
    return asked.join(found, "node").select("query_id", F.posexplode(neighbours).alias("at", "x")).select(
        "query_id", (F.col("at") + 1).alias("rank"), "x.vec_id", (-F.col("x.below")).alias("score"))


def _search(classes: DataFrame, queries: DataFrame, n: int, enough: int, k: int, recall: float) -> DataFrame:
    """node and found, its `k` nearest classes, for vectors of one length; `enough` ids are there to be found."""
    longest = classes.agg(F.max(F.expr("sqrt(aggregate(embedding, 0d, (s, x) -> s + double(x) * x))"))).first()[0]
    sample = stored(queries.orderBy(F.xxhash64("node")).limit(SAMPLE), "sampled-queries")
    truth = _probe(classes, sample, Tables(), longest, n, k).select("node", F.explode("found").alias("x")).select(
        F.col("node").alias("query"), F.col("x.node").alias("node")).where("query <> node")
    pairs = truth.join(sample.selectExpr("node query", "embedding asked"), "query").join(classes, "node").select("asked", "embedding").collect()
    if not pairs:
        return _probe(classes, queries, Tables(), longest, n, k)
    tables = choose_tables(_unit(np.array([p.asked for p in pairs], float), None),
                           _unit(np.array([p.embedding for p in pairs], float), longest), n, queries.count(), recall)
    found = stored(_probe(classes, queries, tables, longest, n, k), "neighbours")
    plenty = found.where(F.expr("aggregate(found, 0, (s, x) -> s + size(x.ids))") >= enough)
    rest = stored(queries.join(plenty, "node", "left_anti"), "lone-queries")
    return plenty if rest.isEmpty() else plenty.union(_probe(classes, rest, Tables(), longest, n, k))


def _unit(vectors: np.ndarray, longest: float | None) -> np.ndarray:
    """Vectors of length 1 with one dimension more, whose angles order as inner products do.

    Candidates are divided by the `longest` and filled up in the new dimension; queries (None) are 0 there.
    """
    if longest is None:
        vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        return np.pad(vectors / np.linalg.norm(vectors, axis=1, keepdims=True), ((0, 0), (0, 1)))
    vectors = vectors / longest
    return np.column_stack([vectors, np.sqrt(np.maximum(0, 1 - (vectors**2).sum(axis=1)))])


def _matrix(column: pa.Array) -> np.ndarray:
    return np.array(column.flatten(), float).reshape(len(column), -1)


def _probe(classes: DataFrame, queries: DataFrame, tables: Tables, longest: float, n: int, k: int) -> DataFrame:
    """node and found, its `k` nearest classes (score, node, ids) among those in the buckets that it probes.

    Buckets are cut into cells of bounded size on both sides, and cells are
    dealt into groups. A query goes once to each group in which it has a cell
    and brings back its `k` best from there.
    """
    def buckets(rows: DataFrame, which, longest: float | None) -> DataFrame:
        def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at in range(0, len(batch), 2000):
                    part = batch.slice(at, 2000)
                    found = which(_unit(_matrix(part["embedding"]), longest))
                    yield pa.RecordBatch.from_arrays([np.repeat(part["node"], found.shape[1]), found.ravel()], ["node", "bucket"])

        return rows.select("node", "embedding").mapInArrow(hashed, "node long, bucket long")

    own, probed = stored(buckets(classes, tables.own, longest), "buckets"), stored(buckets(queries, tables.probed, None), "probes")
    large = stored(own.selectExpr("bucket", "1 own", "0 asked").union(probed.selectExpr("bucket", "0 own", "1 asked")).groupBy("bucket").agg(
        F.ceil(F.sum("own") / CELL_ROWS).alias("parts"), F.ceil(F.sum("asked") / CELL_QUERIES).alias("turns")).where("parts > 1 or turns > 1"), "large-buckets")
    groups = max(GROUPS, n * tables.tables // GROUP_ROWS)

    def cells(rows: DataFrame, dealt: str, spread: str) -> DataFrame:
        """Each row goes to one cell in the direction `dealt` and to all in the direction `spread`."""
        each = rows.join(large, "bucket", "left").fillna(1, ["parts", "turns"]).select(
            "node", "bucket", F.pmod(F.xxhash64("node"), F.col(dealt)).alias(dealt),
            F.explode(F.sequence(F.lit(0).cast("long"), F.col(spread) - 1)).alias(spread))
        return each.select("node", F.xxhash64("bucket", "parts", "turns").alias("cell")).withColumn("group", F.pmod("cell", F.lit(groups)))

    held = cells(own, "parts", "turns").join(classes, "node")
    asking = cells(probed, "turns", "parts").groupBy("node", "group").agg(F.collect_set("cell").alias("cells")).join(queries, "node")

    def compare(held: pa.Table, asking: pa.Table) -> pa.Table:
        if not len(held) or not len(asking):
            return FOUND.empty_table()
        held = held.sort_by("cell")
        vectors, wanted = _matrix(held["embedding"].combine_chunks()), _matrix(asking["embedding"].combine_chunks())
        nodes, cell = held["node"].to_numpy(), held["cell"].to_numpy()
        probes = asking["cells"].combine_chunks()
        probing = np.repeat(np.arange(len(asking)), np.diff(probes.offsets))
        order = np.argsort(probes.flatten(), kind="stable")
        probing, probed = probing[order], np.array(probes.flatten())[order]
        best = []
        for start, end in zip(*_runs(probed)):
            low, high = np.searchsorted(cell, probed[start], "left"), np.searchsorted(cell, probed[start], "right")
            for at in range(start, end if high > low else start, 1000):
                those = probing[at:min(at + 1000, end)]
                scores = wanted[those] @ vectors[low:high].T
                top = np.argpartition(-scores, k - 1, axis=1)[:, :k] if high - low > k else np.broadcast_to(np.arange(high - low), scores.shape)
                best.append(np.stack([np.repeat(those, top.shape[1]), low + top.ravel()]))
        if not best:
            return FOUND.empty_table()
        query, at = np.concatenate(best, axis=1)
        # Summed one by one, so that a pair has the same score wherever it meets.
        score = np.concatenate([(wanted[query[i:i + 10_000]] * vectors[at[i:i + 10_000]]).sum(axis=1) for i in range(0, len(at), 10_000)])
        order = np.lexsort([nodes[at], -score, query])
        query, at, score = query[order], at[order], score[order]
        new = np.append(True, (np.diff(query) != 0) | (np.diff(nodes[at]) != 0))  # a class may share several buckets with a query
        query, at, score = query[new], at[new], score[new]
        starts, ends = _runs(query)
        kept = np.arange(len(query)) - np.repeat(starts, ends - starts) < k
        query, at, score = query[kept], at[kept], score[kept]
        starts, _ = _runs(query)
        structs = pa.StructArray.from_arrays([pa.array(score), pa.array(nodes[at]), held["ids"].combine_chunks().take(pa.array(at))], fields=list(FOUND.field("found").type.value_type))
        return pa.table([pa.array(asking["node"].to_numpy()[query[starts]]),
                         pa.ListArray.from_arrays(pa.array(np.append(starts, len(query)), pa.int32()), structs)], schema=FOUND)

    met = held.groupBy("group").cogroup(asking.groupBy("group")).applyInArrow(compare, FOUND_DDL)
    nearest_first = "struct(-c.score as below, c.node as node, c.ids as ids)"
    return met.groupBy("node").agg(F.flatten(F.collect_list("found")).alias("found")).select("node", F.expr(
        f"transform(slice(array_sort(array_distinct(transform(found, c -> {nearest_first}))), 1, {k}),"
        " c -> struct(-c.below as score, c.node as node, c.ids as ids)) as found"))


FOUND_DDL = "node long, found array<struct<score: double, node: long, ids: array<long>>>"
FOUND = pa.schema([("node", pa.int64()), ("found", pa.list_(pa.struct([
    ("score", pa.float64()), ("node", pa.int64()), ("ids", pa.list_(pa.int64()))])))])


def _runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of equal values."""
    starts = np.flatnonzero(np.append(True, values[1:] != values[:-1])) if len(values) else np.zeros(0, int)
    return starts, np.append(starts[1:], len(values)) if len(values) else starts
