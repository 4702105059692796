"""Near-duplicate documents by an exact Jaccard join of their word shingles.

The join is a blocked product of the sparse document-by-shingle matrix with its transpose.

1. Each scan task hashes the shingles of its texts, keeps one copy of equal shingle sets, and deals
   the incidences to blocks by shingle. A block counts in how many sets each shingle occurs and
   passes on only shingles that two or more sets share: no other can add to an overlap.
2. Two sets that are similar enough share a shingle among the rarest few of each (as many as may be
   missing from the other, plus one). Sets without a shared shingle there have no partner.
3. The remaining sets are grouped by those rare shingles, groups are cut into tiles of bounded size,
   and every pair of tiles is multiplied: overlaps are accumulated shingle by shingle, and pairs
   below the bound that follows from their sizes are dropped. A tile pair returns at most one link
   per set, enough to connect what belongs together, never all its pairs.

Shingles and sets are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from slipcast.llm.components import connected_components
from slipcast.llm.words import gram_hashes, hashes, spaced_words, texts_of
from slipcast.session import fresh_dir

#: Most sets in a tile, which bounds the memory of a tile pair.
TILE = 2000
#: Text whose shingles a block holds on average, which bounds the memory of a block.
BLOCK_BYTES = 1 << 26
_BLOCK = "block int, docs binary, nodes binary, sizes binary, counts binary, shingles binary"
_NAMES = ["block", "docs", "nodes", "sizes", "counts", "shingles"]


def shingle_set(text: bytes, k: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of k words; of the whole text, if it has fewer words; none without words."""
    h = hashes(spaced_words(text))
    return np.unique(gram_hashes(h, min(k, len(h)))) if len(h) else h


def incidence_blocks(docs: DataFrame, k: int, blocks: int) -> DataFrame:
    """Packed rows of the incidence matrix by shingle block, and rows (with ``docs``) that give each document's set."""
    shift = np.uint64(64 - (blocks.bit_length() - 1)) if blocks > 1 else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for whole in batches:
            for batch in (whole.slice(i, 2000) for i in range(0, whole.num_rows, 2000)):
                rows: dict[str, list] = {name: [] for name in _NAMES}
                every, new = [], []
                for text in texts_of(batch):
                    s = shingle_set(text, k)
                    node = xxh3_64_intdigest(s.tobytes()) if len(s) else 0
                    every.append((node, len(s)))
                    if len(s) and node not in seen:
                        seen.add(node)
                        new.append((node, s))
                nodes, sizes = np.array([n for n, _ in every], np.uint64), np.array([n for _, n in every], np.int32)
                keys = np.array(batch.column("doc_id").to_pylist(), np.int64)
                _add(rows, int(xxh3_64_intdigest(keys.tobytes()) % blocks), keys, nodes, sizes, None, None)
                if new:
                    nodes, sizes = np.array([n for n, _ in new], np.uint64), np.array([len(s) for _, s in new], np.int32)
                    shingles = np.concatenate([s for _, s in new])
                    owner = np.repeat(np.arange(len(new), dtype=np.int64), sizes)
                    block = (shingles >> shift).astype(np.int64) if shift is not None else np.zeros(len(shingles), np.int64)
                    counts = np.bincount(block * len(new) + owner, minlength=blocks * len(new)).reshape(blocks, -1)
                    shingles = shingles[np.argsort(block.astype(np.uint16 if blocks <= 1 << 16 else np.int64), kind="stable")]
                    ends = np.cumsum(counts.sum(1))
                    for b in np.flatnonzero(counts.any(1)).tolist():
                        has = np.flatnonzero(counts[b])
                        _add(rows, b, None, nodes[has], sizes[has], counts[b, has].astype(np.int32), shingles[ends[b] - counts[b].sum() : ends[b]])
                yield pa.RecordBatch.from_arrays([pa.array(rows["block"], pa.int32()), *(pa.array(rows[n], pa.binary()) for n in _NAMES[1:])], _NAMES)

    return docs.select("doc_id", "text").mapInArrow(run, _BLOCK)


def _add(rows: dict[str, list], block: int, *arrays: np.ndarray | None) -> None:
    rows["block"].append(block)
    for name, values in zip(_NAMES[1:], arrays, strict=True):
        rows[name].append(None if values is None else values.tobytes())


def _joined(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(x for x in column.to_pylist() if x), kind)


def shared_shingles(parts: int) -> Callable[[pa.Table], pa.Table]:
    """Keeps a block's incidences of shingles that several sets have, dealt to ``parts`` by set."""

    def run(table: pa.Table) -> pa.Table:
        members = table.filter(table["docs"].is_valid())
        table = table.filter(table["docs"].is_null())
        nodes, sizes, counts = _joined(table["nodes"], np.uint64), _joined(table["sizes"], np.int32), _joined(table["counts"], np.int32)
        shingles = _joined(table["shingles"], np.uint64)
        order = np.argsort(shingles)
        same = shingles[order][1:] == shingles[order][:-1]
        order = order[np.append(same, False) | np.insert(same, 0, False)] if len(order) else order
        owner = np.repeat(np.arange(len(nodes)), counts)[order]
        shingles = shingles[order]
        # Scan tasks drop repeats of a set among their own texts only; here each set counts once.
        order = np.lexsort((nodes[owner], shingles))
        owner, shingles = owner[order], shingles[order]
        first = np.ones(len(order), bool)
        first[1:] = (shingles[1:] != shingles[:-1]) | (nodes[owner][1:] != nodes[owner][:-1])
        owner, shingles = owner[first], shingles[first]
        _, group, df = np.unique(shingles, return_inverse=True, return_counts=True)
        df = df[group].astype(np.int32)
        part = (nodes[owner] % np.uint64(parts)).astype(np.int64)
        order = np.flatnonzero(df > 1)
        # A set's repeated hash and size compress to almost nothing where they stand together.
        order = order[np.lexsort((nodes[owner[order]], part[order]))]
        cuts = np.searchsorted(part[order], np.arange(parts + 1))
        out = [(p, order[a:b]) for p, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)) if b > a]
        found = {
            "block": [p for p, _ in out], "docs": [None] * len(out), "nodes": [nodes[owner[i]].tobytes() for _, i in out], "sizes": [sizes[owner[i]].tobytes() for _, i in out],
            "counts": [df[i].tobytes() for _, i in out], "shingles": [shingles[i].tobytes() for _, i in out],
        }
        return pa.concat_tables([members.select(_NAMES), pa.table(found, members.select(_NAMES).schema)])

    return run


def candidate_sets(percent: int) -> Callable[[pa.Table], pa.Table]:
    """The sets that share one of their rarest shingles, with those (``keys``) and all their shared shingles."""

    def run(table: pa.Table) -> pa.Table:
        nodes, sizes, df, shingles = (_joined(table[c], t) for c, t in (("nodes", np.uint64), ("sizes", np.int32), ("counts", np.int32), ("shingles", np.uint64)))
        order = np.lexsort((shingles, df, nodes))
        nodes, sizes, shingles = nodes[order], sizes[order].astype(np.int64), shingles[order]
        starts = np.flatnonzero(np.insert(nodes[1:] != nodes[:-1], 0, True)) if len(nodes) else np.zeros(0, np.int64)
        ends = np.append(starts[1:], len(nodes))
        n = sizes[starts]
        # Shingles that no other set has are the rarest and use up the places first.
        places = n - (percent * n + 99) // 100 + 1 - (n - (ends - starts))
        kept = [(int(a), int(b), int(p), int(m)) for a, b, p, m in zip(starts, ends, places, n, strict=True) if p > 0]
        return pa.table({
            "node": pa.array([nodes[a] for a, *_ in kept], pa.uint64()).view(pa.int64()),
            "size": pa.array([m for *_, m in kept], pa.int64()),
            "keys": pa.array([shingles[a : min(a + p, b)].view(np.int64) for a, b, p, _ in kept], pa.list_(pa.int64())),
            "shingles": pa.array([shingles[a:b].tobytes() for a, b, *_ in kept], pa.binary()),
        })

    return run


def tile_links(percent: int) -> Callable[[pa.Table], pa.Table]:
    """Links that connect the similar sets of two tiles (``side`` 0 and 1) or of one (``side`` 0 only).

    Which of many possible links are returned depends on the sets alone, so a repeated task returns the same ones.
    """

    def run(table: pa.Table) -> pa.Table:
        table = table.take(np.argsort(table["node"].to_numpy()))
        nodes, size, side = (table[c].to_numpy() for c in ("node", "size", "side"))
        sets = [np.frombuffer(x, np.uint64) for x in table["shingles"].to_pylist()]
        owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        _, column = np.unique(np.concatenate(sets), return_inverse=True)
        order = np.argsort(column, kind="stable")
        rows_of = np.split(owner[order], np.cumsum(np.bincount(column))[:-1])
        columns_of = np.split(column, np.cumsum([len(s) for s in sets])[:-1])
        two, label, links = side.any(), np.arange(len(sets)), []
        for i in np.flatnonzero(side == 0).tolist():
            overlap = np.bincount(np.concatenate([rows_of[c] for c in columns_of[i]]), minlength=len(sets))
            near = (100 * overlap >= percent * (size + size[i] - overlap)) & (label != label[i])
            if two:
                near &= side == 1
            for j in np.flatnonzero(near).tolist():
                if label[j] != label[i]:
                    links.append((nodes[i], nodes[j]))
                    label[label == label[j]] = label[i]
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    return run


def near_duplicates(docs: DataFrame, k: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of each document.

    Two documents link when their sets of k-word shingles have a Jaccard similarity of at least
    ``percent`` / 100; a component is what links connect, named by its smallest doc_id. Words are
    split at ASCII white space and A-Z lower-cased. A text with fewer than k words is one shingle.
    A null text, or one without words, links with nothing. Rows that repeat a doc_id are returned
    each; rows without one are left out. Other columns are ignored.
    """
    spark, folder = docs.sparkSession, fresh_dir(docs.sparkSession, "near_duplicates")
    # The blocks grow in number with the corpus, not in size; there are enough for all of the deployment's shuffle partitions.
    text_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 << max(int(spark.conf.get("spark.sql.shuffle.partitions")) - 1, text_bytes // BLOCK_BYTES).bit_length()
    incidences = incidence_blocks(docs.where("doc_id is not null"), k, blocks)
    incidences.groupBy("block").applyInArrow(shared_shingles(blocks), _BLOCK).write.parquet(f"{folder}/shared")
    shared = spark.read.parquet(f"{folder}/shared")

    sets = shared.where("docs is null").groupBy("block").applyInArrow(candidate_sets(percent), "node long, size long, keys array<long>, shingles binary")
    sets.write.parquet(f"{folder}/candidates")
    candidates = spark.read.parquet(f"{folder}/candidates")
    keys = candidates.select("node", F.explode("keys").alias("key"))
    hubs = keys.groupBy("key").agg(F.min("node").alias("hub"), F.max("node").alias("other")).where("hub <> other")
    grouped = connected_components(keys.join(hubs, "key").select(F.col("node").alias("a"), F.col("hub").alias("b")))

    tiles = grouped.groupBy("component").agg(F.ceil(F.count("*") / TILE).cast("int").alias("tiles"))
    tiled = candidates.drop("keys").join(grouped, "node").join(tiles, "component").withColumn("tile", F.expr("pmod(xxhash64(node), tiles)"))
    paired = tiled.withColumn("other", F.explode(F.expr("sequence(0L, tiles - 1L)"))).select(
        "component", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"), (F.col("tile") > F.col("other")).cast("int").alias("side"), "node", "size", "shingles"
    )
    links = paired.groupBy("component", "low", "high").applyInArrow(tile_links(percent), "a long, b long")
    linked = connected_components(links)

    members = shared.where("docs is not null").select("docs", "nodes", "sizes").mapInArrow(_unpacked, "doc_id long, node long, n_shingles long")
    named = members.where("n_shingles > 0").groupBy("node").agg(F.min("doc_id").alias("least")).join(linked, "node", "left")
    named = named.select("node", "least", F.coalesce("component", "node").alias("component"))
    names = named.join(named.groupBy("component").agg(F.min("least").alias("component_id")), "component").select("node", "component_id")
    with_words = members.where("n_shingles > 0").join(names, "node").select("doc_id", "n_shingles", "component_id")
    return with_words.union(members.where("n_shingles = 0").select("doc_id", "n_shingles", "doc_id"))


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        docs, nodes, sizes = (np.frombuffer(b"".join(batch.column(c).to_pylist()), t) for c, t in (("docs", np.int64), ("nodes", np.int64), ("sizes", np.int32)))
        yield pa.RecordBatch.from_arrays([pa.array(docs), pa.array(nodes), pa.array(sizes.astype(np.int64))], ["doc_id", "node", "n_shingles"])
