"""Find near-duplicate embeddings by cross-polytope hashing."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.graphs import components
from cartwheel.llm.tables import stored

COSINE = 0.95
RECALL = 0.995
PROBES = 4
PART_ROWS = 2000


@dataclass(frozen=True)
class CrossPolytope:
    """Tables of `depth` hashes each; a hash is the nearest of the 2d signed
    axes after three turns of random signs and a fast Hadamard transform."""

    dimensions: int
    depth: int
    tables: int

    def buckets(self, unit: np.ndarray) -> np.ndarray:
        """For each vector and table its own bucket and the PROBES - 1 next likely ones."""
        size = 1 << max(1, (self.dimensions - 1).bit_length())
        draws = np.random.default_rng(7)
        out = np.zeros((len(unit), self.tables, PROBES), np.int64)
        for table in range(self.tables):
            choices = []
            for _ in range(self.depth):
                turned = np.zeros((len(unit), size))
                turned[:, :unit.shape[1]] = unit
                for _ in range(3):
                    turned = hadamard(turned * draws.choice([-1.0, 1.0], size)) / np.sqrt(size)
                both = np.concatenate([turned, -turned], axis=1)
                near = np.argpartition(-both, PROBES - 1, axis=1)[:, :PROBES]
                height = np.take_along_axis(both, near, axis=1)
                order = np.argsort(-height, axis=1, kind="stable")
                choices.append((np.take_along_axis(near, order, axis=1), np.take_along_axis(height, order, axis=1)))
            own = np.stack([c[0][:, 0] for c in choices], axis=1)
            # Each other probe changes one hash of the table to a lower choice, least loss of height first.
            losses = np.concatenate([c[1][:, :1] - c[1][:, 1:] for c in choices], axis=1)
            for probe, pick in enumerate(np.argsort(losses, axis=1, kind="stable")[:, :PROBES - 1].T, 1):
                changed, rows = own.copy(), np.arange(len(unit))
                which, rank = pick // (PROBES - 1), pick % (PROBES - 1) + 1
                changed[rows, which] = np.stack([c[0] for c in choices], axis=1)[rows, which, rank]
                out[:, table, probe] = self._number(changed)
            out[:, table, 0] = self._number(own)
        return out

    def _number(self, choices: np.ndarray) -> np.ndarray:
        number = np.zeros(len(choices), np.int64)
        for choice in choices.T:
            number = number * (4 * self.dimensions) + choice
        return number


def hadamard(rows: np.ndarray) -> np.ndarray:
    n, size = rows.shape
    half = 1
    while half < size:
        pairs = rows.reshape(n, -1, 2, half)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(n, size)
        half *= 2
    return rows


def meeting(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first table and its least bucket that each pair shares; tables beyond the last where none."""
    same = a[:, :, :, None] == b[:, :, None, :]
    shared = same.any(axis=(2, 3))
    table = np.where(shared.any(axis=1), shared.argmax(axis=1), a.shape[1])
    at = np.minimum(table, a.shape[1] - 1)
    rows = np.arange(len(a))
    bucket = np.where(same[rows, at].any(axis=2), a[rows, at], np.iinfo(np.int64).max).min(axis=1)
    return table, bucket


def choose_tables(dimensions: int, n_vectors: int, cosine: float, recall: float) -> CrossPolytope:
    """Hashes enough that chance fills no bucket, and tables enough that made-up
    pairs just at the threshold meet in one with probability `recall`."""
    depth = max(1, min(4, int(np.ceil(np.log(max(n_vectors, 2) / 8) / np.log(2 * dimensions)))))
    draws = np.random.default_rng(11)
    a = draws.normal(size=(2000, dimensions))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b = draws.normal(size=a.shape)
    b -= (a * b).sum(axis=1, keepdims=True) * a
    b /= np.maximum(np.linalg.norm(b, axis=1, keepdims=True), 1e-300)
    b = cosine * a + np.sqrt(1 - cosine**2) * b
    tables = 1
    while True:
        hashes = CrossPolytope(dimensions, depth, tables)
        if (meeting(hashes.buckets(a), hashes.buckets(b))[0] < tables).mean() >= recall:
            return hashes
        tables += max(1, tables // 3)


def near_vectors(vectors: DataFrame, cosine: float = COSINE, recall: float = RECALL) -> DataFrame:
    """Per row of `vectors`: vec_id, n_links (other rows at `cosine` or more),
    component_id (the smallest vec_id that links reach, itself included) and kept.

    Candidates share a bucket of one of the hash tables; every link is verified
    in double precision, so none is false, and at least about `recall` of those
    just at the threshold are found, more of the closer ones. Equal vectors
    are compared once. A bucket beyond PART_ROWS is split into parts that meet
    pair by pair in tasks of their own. Tasks return sums and one link per
    vector, never all pairs.

    A vector that is null, empty, zero or has null or non-finite components
    links with nothing, and vectors link only with others of their length.
    Rows that repeat a vec_id count each. Other columns are ignored.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    usable = ("size(embedding) > 0 and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('inf'))"
              " and exists(embedding, x -> x <> 0)")
    classes = stored(rows.where(usable).groupBy("embedding").agg(F.min("vec_id").alias("least_id"), F.count("*").alias("size"))
                     .withColumn("node", F.monotonically_increasing_id()), "distinct-vectors")
    found = None
    for r in classes.groupBy(F.size("embedding").alias("dimensions")).count().collect():
        hashes = choose_tables(r.dimensions, r["count"], cosine, recall)
        part = _verified(classes.where(F.size("embedding") == r.dimensions), hashes, cosine)
        found = part if found is None else found.union(part)
    if found is None:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                           F.lit(True).alias("kept"))
    found = stored(found, "vector-links")
    roots = components(found.selectExpr("node a", "root b"))
    linked = stored(classes.join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
                    .join(roots, "node", "left").select(
                        "embedding", "least_id", (F.col("size") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                        F.coalesce("root", "node").alias("root")), "linked-vectors")
    least = stored(linked.groupBy("root").agg(F.min("least_id").alias("component_id")), "vector-components")
    linked = stored(linked.join(least, "root").select("embedding", "n_links", "component_id"), "vector-memberships")
    return rows.join(linked, "embedding", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"),
    ).withColumn("kept", F.expr("vec_id <=> component_id"))


MEMBER = "node long, size long, vector binary, buckets binary, slot int, bucket long"


def _verified(classes: DataFrame, hashes: CrossPolytope, cosine: float) -> DataFrame:
    """node, links (rows that it links with) and root (a node that it is connected to), several rows per node."""
    slots = hashes.tables * PROBES

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), 2000):
                t = whole.slice(at, 2000)
                unit = np.array(t["embedding"].flatten(), float).reshape(len(t), -1)
                unit /= np.abs(unit).max(axis=1, keepdims=True)
                unit /= np.linalg.norm(unit, axis=1, keepdims=True)
                buckets = hashes.buckets(unit)
                for slot in range(slots):
                    yield pa.RecordBatch.from_arrays([
                        t["node"], t["size"], pa.array([x.tobytes() for x in unit], pa.binary()),
                        pa.array([x.tobytes() for x in buckets], pa.binary()),
                        pa.array(np.full(len(t), slot // PROBES, np.int32)), pa.array(buckets[:, slot // PROBES, slot % PROBES])],
                        [x.split()[0] for x in MEMBER.split(", ")])

    members = classes.select("node", "size", "embedding").mapInArrow(deal, MEMBER).withColumnRenamed("slot", "table")
    large = stored(classes.select("node", "size", "embedding").mapInArrow(deal, MEMBER).groupBy(F.col("slot").alias("table"), "bucket").count()
                   .where(F.col("count") > 1).withColumn("parts", F.ceil(F.col("count") / PART_ROWS)), "buckets")
    own = F.pmod(F.xxhash64("node"), F.col("parts"))
    split = members.join(large, ["table", "bucket"]).withColumn("own", own).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).withColumns(
        {"low": F.least("own", "other"), "high": F.greatest("own", "other")})

    def verify(key, t):
        table, bucket, low, high = (x.as_py() for x in key)
        vectors = np.frombuffer(b"".join(t["vector"].to_pylist())).reshape(len(t), -1)
        buckets = np.frombuffer(b"".join(t["buckets"].to_pylist()), np.int64).reshape(len(t), hashes.tables, PROBES)
        size, own = t["size"].to_numpy(), t["own"].to_numpy()
        links, root = np.zeros(len(t), np.int64), np.arange(len(t))
        pairs = []
        for at in range(0, len(t), 500):
            i, j = np.nonzero(vectors[at:at + 500] @ vectors.T >= cosine)
            i += at
            right = (i < j) & ((low == high) | (own[i] != own[j]))
            for k in range(0, len(i[right]), 20_000):
                a, b = i[right][k:k + 20_000], j[right][k:k + 20_000]
                first_table, first_bucket = meeting(buckets[a], buckets[b])
                here = (first_table == table) & (first_bucket == bucket)  # each pair counts where it first meets
                pairs.append((a[here], b[here]))
        a, b = (np.concatenate([p[k] for p in pairs]) for k in (0, 1)) if pairs else (root[:0], root[:0])
        np.add.at(links, a, size[b])
        np.add.at(links, b, size[a])
        while (root[a] != root[b]).any():
            least = np.minimum(root[a], root[b])
            np.minimum.at(root, a, least)
            np.minimum.at(root, b, least)
            root = root[root]
        some = np.flatnonzero(links)
        node = t["node"].to_numpy()
        return pa.table({"node": node[some], "links": links[some], "root": node[root[some]]})

    return split.groupBy("table", "bucket", "low", "high").applyInArrow(verify, "node long, links long, root long")
