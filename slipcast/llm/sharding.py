"""Assignment of documents to shards of near-equal size, with equal texts kept together.

Groups of equal texts are the atoms. In the order of their text hash they are cut into contiguous
shards whose largest is as small as possible: the smallest capacity for which filling shard after
shard needs no more shards than there are is found by binary search, and the cuts fall where the
filling with that capacity starts a new shard.

The search works on a summary of bounded size. Groups that fill a good part of a shard are listed
one by one (there are at most ``shards * LARGE`` of them); all others are summed by the first bits
of their hash. A group that is larger than an even share of what is left gets a shard of its own.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slipcast.session import fresh_dir

#: Bytes that a document takes besides its text.
OVERHEAD = 16
#: Hash cells of small groups, and the part of an even shard (1 / LARGE) from which a group is listed alone.
CELLS, LARGE = 1 << 16, 8
#: Pieces of a shard that are numbered independently.
PIECES = 256


def fill(sizes: list[int], capacity: int) -> list[int]:
    """Indexes at which shards start when each is filled up to the capacity; sizes must not exceed it."""
    starts, load = [0], 0
    for i, size in enumerate(sizes):
        if load + size > capacity:
            starts.append(i)
            load = 0
        load += size
    return starts


def minimax_cuts(sizes: list[int], shards: int) -> list[int]:
    """Starts of at most ``shards`` contiguous shards with the smallest possible largest one."""
    low, high = max([0, *sizes]), sum(sizes)
    while low < high:
        middle = (low + high) // 2
        if len(fill(sizes, middle)) <= shards:
            high = middle
        else:
            low = middle + 1
    return fill(sizes, low)


def assign_shards(docs: DataFrame, shards: int = 40) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` of each document.

    ``size`` is the UTF-8 length of the text plus 16; a null text counts as an empty one. Slots
    number a shard's documents from 0 without gaps. Rows that repeat a doc_id are numbered each. A
    shard stays empty only if there are fewer groups than shards or one group outweighs them.
    Other columns are ignored.
    """
    spark, folder = docs.sparkSession, fresh_dir(docs.sparkSession, "shards")
    text = F.coalesce("text", F.lit(""))
    docs.select(
        "doc_id", (F.octet_length(text) + F.lit(OVERHEAD).cast("long")).alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("group")
    ).write.parquet(f"{folder}/documents")
    rows = spark.read.parquet(f"{folder}/documents")
    rows.groupBy("group").agg(F.sum("size").alias("size"), F.count("*").alias("n")).write.parquet(f"{folder}/groups")
    groups = spark.read.parquet(f"{folder}/groups")
    total = groups.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]

    large = F.col("size") * shards * LARGE > total
    cell = F.expr(f"pmod(shiftright(group, 40), {CELLS})")
    single = {r["group"]: r["size"] for r in groups.where(large).select("group", "size").collect()}
    cells = {r["cell"]: r["size"] for r in groups.where(~large).groupBy(cell.alias("cell")).agg(F.sum("size").alias("size")).collect()}

    alone: list[int] = []
    left = total
    for group, size in sorted(single.items(), key=lambda x: (-x[1], x[0])):
        if len(alone) == shards - 1 or size * (shards - len(alone)) <= left:
            break
        alone.append(group)
        left -= size
    atoms = [(c, None, size) for c, size in cells.items()] + [((g >> 40) % CELLS, g, size) for g, size in single.items() if g not in alone]
    atoms.sort(key=lambda a: (a[0], a[1] is not None, a[1] or 0))
    starts = minimax_cuts([size for *_, size in atoms], shards - len(alone))
    shard_of = list(accumulate((int(i in set(starts[1:])) for i in range(len(atoms))), initial=len(alone)))[1:] if atoms else []

    listed = {g: s for s, g in enumerate(alone)} | {g: s for (_, g, _), s in zip(atoms, shard_of, strict=True) if g is not None}
    # The first cell of each shard; a cell belongs to the last shard that starts at or before it.
    firsts: dict[int, int] = {}
    for (c, g, _), s in zip(atoms, shard_of, strict=True):
        if g is None:
            firsts.setdefault(s, c)
    bounds = ", ".join(f"struct({s} as shard, {c}L as cell)" for s, c in sorted(firsts.items())) or "struct(0 as shard, 0L as cell)"
    listed_table = spark.createDataFrame(list(listed.items()), "group long, listed int")
    by_cell = F.expr(f"element_at(filter(array({bounds}), b -> b.cell <= home), -1).shard")
    # The listed groups are bounded by the number of shards.
    placed = rows.withColumn("home", cell).join(F.broadcast(listed_table), "group", "left")
    placed = placed.select("doc_id", "size", "text_crc32", F.coalesce("listed", by_cell).alias("shard"), F.expr(f"pmod(xxhash64(doc_id), {PIECES})").alias("piece"))
    return numbered(placed)


def numbered(placed: DataFrame) -> DataFrame:
    """Adds ``slot``, a gapless number within ``shard``, from numbers within its pieces and the pieces' sizes."""
    counts = placed.groupBy("shard", "piece").agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("shard", "piece", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    inside = F.row_number().over(Window.partitionBy("shard", "piece").orderBy("doc_id", "text_crc32")) - 1
    rows = placed.withColumn("inside", inside).join(F.broadcast(offsets), ["shard", "piece"])
    return rows.select("doc_id", "size", "text_crc32", "shard", (F.col("offset") + F.col("inside")).cast("long").alias("slot"))
