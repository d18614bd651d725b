"""Mix sources to target weights by repeating or leaving out whole documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.llm.tables import stored

WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
GROUP = 64


def source_targets(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """Per source: source_size, n_docs and target.

    Sources in order of code point, null last, take the weights in turn and
    share the size of the whole corpus in proportion. No target exceeds `most`
    times its source's size; what this leaves over is shared among the others.
    The windows hold one row per source.
    """
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    totals = totals.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")).cast("double"))
    # In order of the rate at which they reach their limit, sources are full up to some point;
    # the rate of the others is the greatest that the remaining size and weight ever give.
    by_limit = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    every = Window.partitionBy()
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    rate = ((F.sum("source_size").over(every) - most * F.coalesce(F.sum("source_size").over(before), F.lit(0)))
            / F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing)))
    return totals.withColumn("rate", rate).withColumn("rate", F.max("rate").over(every)).select(
        "source", "source_size", "n_docs",
        F.least(most * F.col("source_size").cast("double"), F.col("weight") * F.col("rate")).alias("target"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES,
                key: str | None = None) -> DataFrame:
    """Per row of `docs`: doc_id, size (its words), source_size, target (of its
    source), taken (the words that the mix takes, copies counted) and copies.

    Each document is due the same number of copies within its source. The whole
    part is given to all; the fractions are settled by pivotal rounding: of two
    documents, one passes words to the other, in a random direction that keeps
    both expectations, until one of them has a whole number of copies, and the
    other goes on. Documents are dealt into groups of about GROUP, each leaves
    one open document, and these meet in fewer groups until one per source is
    left, which is rounded to the nearest. So a source misses its target by
    less than one document.

    The draws depend on the doc_id, or on the text of rows without one, so
    reruns agree. A null text has size 0 and a null source is a source of its own. The column `key` is returned too;
    others are ignored.
    """
    keys = [key] if key else []
    sized = stored(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text")).alias("seed"), F.col("source").cast("string").alias("source"),
        F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size"), *keys), "sizes")
    targets = stored(source_targets(sized, weights, most), "targets")
    due = F.least(F.col("target") / F.col("source_size"), F.lit(float(most)))
    rows = sized.join(targets.withColumnRenamed("source", "of"), F.expr("source <=> of")).withColumn(
        "due", F.when(F.col("source_size") > 0, due).otherwise(0.0)).select(
        "doc_id", "seed", "source", "size", "source_size", "target", "n_docs",
        F.floor("due").alias("copies"), (F.col("due") - F.floor("due")).alias("share"), *keys)
    open_rows = rows.where("share > 0 and size > 0")
    settled = [rows.where("not (share > 0 and size > 0)").drop("n_docs", "share")]
    most_docs = targets.agg(F.max("n_docs")).first()[0] or 0
    groups = GROUP
    while True:
        rounded = stored(_settle(open_rows, groups, keys), "rounding")
        settled.append(rounded.select(F.explode("settled").alias("x")).select("x.*"))
        open_rows = rounded.select("open.*")
        if groups >= most_docs:
            break
        groups *= GROUP
    settled.append(open_rows.withColumn("copies", F.col("copies") + F.round("share").cast("long")).drop("n_docs", "share"))
    out = settled[0]
    for part in settled[1:]:
        out = out.unionByName(part)
    return out.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies", *keys)


def _settle(rows: DataFrame, per_group: int, keys: list[str]) -> DataFrame:
    """One step of the reduction: groups of documents, each with those settled and one still open."""
    group = F.pmod(F.xxhash64("seed", F.lit(per_group)), F.ceil(F.col("n_docs") / per_group))
    doc = F.struct("size", "seed", "doc_id", "source", "source_size", "target", "n_docs", "copies", "share", *keys)
    docs = F.sort_array(F.collect_list(doc), asc=False)
    steps = F.aggregate(
        F.slice("docs", 2, F.greatest(F.size("docs") - 1, F.lit(0))),
        F.array(_step(F.element_at("docs", 1), F.element_at("docs", 1), F.lit(0), F.element_at("docs", 1)["share"])),
        lambda done, other: F.array_append(done, _duel(F.element_at(done, -1)["open"], other)))
    return rows.groupBy("source", group.alias("group")).agg(docs.alias("docs")).select(
        steps.alias("steps")).select(F.element_at("steps", -1)["open"].alias("open"), F.transform(
            F.slice("steps", 2, F.greatest(F.size("steps") - 1, F.lit(0))), lambda s: s["settled"]).alias("settled"))


def _duel(a: Column, b: Column) -> Column:
    """Words pass between `a` and `b` until one has none or all of its own."""
    has = lambda x: x["share"] * x["size"]
    lacks = lambda x: (1 - x["share"]) * x["size"]
    to_a, to_b = F.least(lacks(a), has(b)), F.least(has(a), lacks(b))
    draw = F.pmod(F.xxhash64(a["seed"], b["seed"], F.lit("draw")), F.lit(1 << 40)) / F.lit(float(1 << 40))
    return F.when(draw * (to_a + to_b) < to_b, F.when(
        lacks(a) <= has(b), _step(b, a, F.lit(1), b["share"] - lacks(a) / b["size"])).otherwise(
        _step(a, b, F.lit(0), a["share"] + has(b) / a["size"]))).otherwise(F.when(
        has(a) <= lacks(b), _step(b, a, F.lit(0), b["share"] + has(a) / b["size"])).otherwise(
        _step(a, b, F.lit(1), a["share"] - lacks(b) / a["size"])))


def _step(open_: Column, settled: Column, more: Column, share: Column) -> Column:
    return F.struct(
        open_.withField("share", share).alias("open"),
        settled.withField("copies", settled["copies"] + more.cast("long")).dropFields("n_docs", "share").alias("settled"))
