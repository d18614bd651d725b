"""Group documents whose SimHash fingerprints differ in few bits.

Pigeonring filtering: the 64 bits lie on a ring of segments, one more than the
bits that may differ. If two fingerprints differ in at most that many bits in
all, then from some segment on, the differences in the first one, two, three
... segments stay within zero, one, two ... The first of these bounds make the
key of an index join, the others are checked inside the join, and only a
pair that passes all of them is compared in full.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.frames import stored
from cartwheel.functions.graphs import components
from cartwheel.llm.fingerprints import with_fingerprints

MOST_KEY_SEGMENTS = 3  # keys of more segments would only pay from a million million fingerprints on
PROBES_PER_TASK = 2_000_000
MOST_TASKS = 20_000


def near_duplicate_groups(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """Per row of `docs`: doc_id, fingerprint (16 hexadecimal digits) and
    component_id, the smallest doc_id that links of at most `max_bits` differing
    bits reach, itself included.

    Words are taken in lower case (A to Z only) between ASCII white space. Null
    and wordless texts have fingerprint 0 and link like any other. Rows with
    equal fingerprints meet as one, so a large group of copies costs no pairs.
    A null doc_id takes part but names no component unless the whole component
    lacks ids. Other columns are ignored.
    """
    prints = stored(with_fingerprints(docs, shingle), "fingerprints")
    return _with_least(prints, F.col("doc_id"), max_bits).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), F.col("least").alias("component_id"))


def spare_near_copies(docs: DataFrame, key: str, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """The string column `key`, which differs between all rows, of all rows of `docs` but one of each group of near copies.

    The row with the smallest doc_id stays; one without an id only where the whole group lacks ids.
    """
    prints = stored(with_fingerprints(docs, shingle, key, "string"), "fingerprints")
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.col(key).alias("key"))
    return _with_least(prints, order, max_bits).where(F.col(key) != F.col("least.key")).select(key)


def _with_least(prints: DataFrame, value: Column, max_bits: int) -> DataFrame:
    """`prints` with the least `value` among all rows that links of at most `max_bits` differing bits reach.

    Fingerprints and components grow with the documents, so they are never broadcast.
    """
    distinct = prints.groupBy("fingerprint").agg(F.min(value).alias("least"))
    roots = components(near_pairs(distinct.select("fingerprint"), max_bits))
    rooted = stored(distinct.join(roots.toDF("fingerprint", "root"), "fingerprint", "left")
                    .withColumn("root", F.coalesce("root", "fingerprint")), "roots")
    named = stored(rooted.groupBy("root").agg(F.min("least").alias("least")), "components")
    found = stored(rooted.drop("least").join(named.hint("merge"), "root").select("fingerprint", "least"), "memberships")
    return prints.join(found.hint("merge"), "fingerprint")


def near_pairs(prints: DataFrame, max_bits: int, key_segments: int | None = None) -> DataFrame:
    """Each pair (a, b) of distinct fingerprints that differ in at most `max_bits` bits, once.

    A key of more segments brings fewer wrong candidates but takes more probes,
    one for each way in which its segments may differ. By default the number of
    fingerprints decides how many segments, at least two, cost least.
    """
    if max_bits == 0:
        return prints.select(F.col("fingerprint").alias("a"), F.col("fingerprint").alias("b")).limit(0)
    n = max_bits + 1
    cuts = [64 * i // n for i in range(n + 1)]
    masks = [((1 << cuts[i + 1]) - (1 << cuts[i])) for i in range(n)]
    segment = lambda value, i: value.bitwiseAND(F.lit(_signed(masks[i % n])))
    prints = stored(prints, "distinct-fingerprints")
    rows = prints.count()
    chains = {width: _chains(masks, width) for width in ([key_segments] if key_segments else range(2, min(n, MOST_KEY_SEGMENTS) + 1))}
    # Probes, and the candidates that they meet by chance.
    cost = {width: len(found) * (1 + rows / 2 ** (64 * width // n)) for width, found in chains.items()}
    probing = chains[min(cost, key=cost.get)]
    spread = prints.repartition(min(MOST_TASKS, rows * len(probing) // PROBES_PER_TASK + 1))
    indexed = _keyed(spread, [chain for chain in probing if chain[2] == 0]).withColumnRenamed("fingerprint", "a")
    differing = F.col("a").bitwiseXOR(F.col("b"))
    # Spark takes the unfolded rows for no more than the fingerprints and would broadcast them.
    return indexed.join(_keyed(spread, probing).withColumnRenamed("fingerprint", "b").hint("merge"), ["start", "key"]).where(
        (F.col("a") < F.col("b")) & (F.col("start") == _first_chain(differing, segment, n))
        & (F.bit_count(differing) <= max_bits)).select("a", "b")


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def _chains(masks: list[int], width: int) -> list[tuple[int, int, int]]:
    """For keys of `width` segments: each start, the key's bits, and each set of them that may differ there."""
    found = []
    for start in range(len(masks)):
        ring = [masks[(start + k) % len(masks)] for k in range(width)]
        differing = [0]
        for k, mask in enumerate(ring):
            bits = [1 << bit for bit in range(64) if mask >> bit & 1]
            differing = [old + sum(more) for old in differing for n in range(k - old.bit_count() + 1) for more in combinations(bits, n)]
        found += [(start, _signed(sum(ring)), _signed(bits)) for bits in differing]
    return found


def _keyed(prints: DataFrame, chains: list[tuple[int, int, int]]) -> DataFrame:
    """fingerprint, start and key for every chain."""
    unfolded = prints.select("fingerprint", F.explode(F.lit([list(chain) for chain in chains]).cast("array<array<bigint>>")).alias("chain"))
    return unfolded.select("fingerprint", F.col("chain")[0].alias("start"),
                           F.col("fingerprint").bitwiseAND(F.col("chain")[1]).bitwiseXOR(F.col("chain")[2]).alias("key"))


def _first_chain(differing: Column, segment, n: int) -> Column:
    """The first segment from which the running sum of differences stays within its budget."""
    def holds(i: int) -> Column:
        parts = [F.bit_count(segment(differing, i + k)) for k in range(n)]
        return reduce(lambda x, y: x & y, [sum(parts[1:k + 1], parts[0]) <= k for k in range(n)])

    return F.coalesce(*[F.when(holds(i), F.lit(i)) for i in range(n)])
