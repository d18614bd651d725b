"""Find documents with the same text by naming, without trusting a hash.

Texts are cut into blocks of fixed size. The distinct blocks are sorted and
numbered; then each pair of adjacent numbers gets a number of its own, and so
on until one number names the whole text. Texts of equal length have equal
names exactly when they are equal.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.tables import stored

BLOCK_BYTES = 4096
DOC = ["row", "doc_id", "text_sha256", "n_bytes"]


def exact_copies(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Per row of `docs`: doc_id, keep_id (the largest doc_id with this text),
    group_size (rows with this text), kept (whether this is the row to keep)
    and text_sha256.

    A null text counts as empty. Rows that repeat a doc_id and its text count
    in group_size and share one verdict. A null doc_id is kept only where no
    copy has an id. Other columns are ignored.
    """
    names = _names(*_numbered_blocks(docs, block_bytes, F.monotonically_increasing_id()))
    groups = stored(names.groupBy("n_bytes", "name").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")), "copies")
    return names.join(groups, ["n_bytes", "name"]).select(
        "doc_id", "keep_id", "group_size", F.expr("doc_id <=> keep_id").alias("kept"), "text_sha256")


def spare_copies(docs: DataFrame, key: str, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The column `key`, which differs between all rows, of all rows of `docs` but one of each text.

    The row with the largest doc_id stays; one without an id only where no copy has one.
    """
    names = _names(*_numbered_blocks(docs, block_bytes, F.col(key)))
    groups = stored(names.groupBy("n_bytes", "name").agg(F.max(F.struct("doc_id", "row")).alias("keep")), "copies")
    return names.join(groups, ["n_bytes", "name"]).where(F.col("row") != F.col("keep.row")).select(F.col("row").alias(key))


def mark(block: Column, attempt: int) -> Column:
    """A short stand-in for a block, with which its number finds its way back."""
    return F.struct(*[F.xxhash64(F.lit(2 * attempt + i), block).alias(f"h{i}") for i in range(2)])


def _numbered_blocks(docs: DataFrame, block_bytes: int, row: Column) -> tuple[DataFrame, DataFrame]:
    """The documents' rows, told apart by `row`, with the marks of their blocks, and the number of each mark.

    The distinct blocks are compared in full. Should two of them share a mark,
    all blocks are marked anew, so a mark never stands for two blocks.
    """
    body = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    last = F.floor(F.greatest(F.octet_length(body) - 1, F.lit(0)) / block_bytes).cast("int")
    blocks = F.transform(F.sequence(F.lit(0), last), lambda i: F.substring(body, i * block_bytes + 1, F.lit(block_bytes)))
    distinct = docs.select(F.explode(blocks).alias("block")).distinct()
    for attempt in count():
        numbers = stored(distinct.select(mark(F.col("block"), attempt).alias("mark")).groupBy("mark").count()
                         .sort("mark").withColumn("name", F.monotonically_increasing_id()), "block-names")
        if numbers.where("count > 1").isEmpty():
            break
    rows = stored(docs.select(
        row.alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
        F.sha2(body, 256).alias("text_sha256"), F.octet_length(body).alias("n_bytes"),
        F.transform(blocks, lambda b: mark(b, attempt)).alias("marks")), "block-marks")
    return rows, numbers.select("mark", "name")


def _names(rows: DataFrame, numbers: DataFrame) -> DataFrame:
    """The columns DOC and one name per row of the documents."""
    level = stored(rows.select(*DOC, F.size("marks").alias("parts"), F.posexplode("marks").alias("place", "mark"))
                   .join(numbers, "mark").drop("mark"), "names")
    done = level.where("parts = 1").select(*DOC, "name")
    while not (level := level.where("parts > 1")).isEmpty():
        half = lambda odd: F.coalesce(F.max(F.when(F.col("place") % 2 == odd, F.col("name"))), F.lit(-1))
        pairs = stored(level.groupBy(*DOC, F.ceil(F.col("parts") / 2).alias("parts"), F.floor(F.col("place") / 2).alias("place"))
                       .agg(half(0).alias("left"), half(1).alias("right")), "pairs")
        numbers = stored(pairs.select("left", "right").distinct().sort("left", "right")
                         .withColumn("name", F.monotonically_increasing_id()), "pair-names")
        level = stored(pairs.join(numbers, ["left", "right"]).drop("left", "right"), "names")
        done = done.union(level.where("parts = 1").select(*DOC, "name"))
    return done
