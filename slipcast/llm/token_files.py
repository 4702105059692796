"""Token ids of a corpus in grammar-compressed files with random access.

Documents are range-partitioned and sorted by id, encoded, and gathered into blocks. Within a block
the most frequent pairs of neighbouring symbols are replaced by new symbols, again and again until
none is frequent (Re-Pair). The block stores the rules, each symbol's expansion length and where each document
starts, so one document, or one token range of it, is decoded without the rest.

The files are Parquet tables with one row for each block, so they can lie in any store.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import compress, pairwise
from pathlib import Path
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

#: Id that ends each document.
END = 2
#: Ids of a block, about; a longer document has a block of its own.
BLOCK_IDS = 1 << 20
#: New symbols of a round of pair replacement at most, and the fewest places a pair must have.
NEW_SYMBOLS, MIN_PLACES = 2048, 16
#: Bytes of text that are encoded at once, about.
SLICE_BYTES = 8 << 20
#: Encoded pieces that a task remembers, about.
REMEMBERED = 800_000


class Grammar(NamedTuple):
    base: int  # first nonterminal
    rules: np.ndarray  # two symbols for each nonterminal, which are older than it
    lengths: np.ndarray  # ids that each nonterminal stands for
    symbols: np.ndarray
    starts: np.ndarray  # where each document's symbols start, and the end of the last


def repair(ids: np.ndarray, starts: np.ndarray, base: int, rounds: int | None = None) -> Grammar:
    """Compresses the ids of several documents; ``starts`` has their first places and the total. Pairs never span documents.

    Without ``rounds``, it ends when no pair has ``MIN_PLACES`` places.
    """
    symbols, starts = ids.astype(np.uint32), starts.astype(np.int64)
    rules, lengths, after, newest = [], [], base, 0
    while len(symbols) > 1 and (rounds is None or len(rules) < rounds):
        pairs = (symbols[:-1].astype(np.uint64) << np.uint64(32)) | symbols[1:]
        inside = np.ones(len(pairs), bool)
        inside[starts[1:-1][(starts[1:-1] > 0) & (starts[1:-1] < len(symbols))] - 1] = False
        # Once all frequent pairs of a round are replaced, only pairs with one of its new symbols can be frequent.
        fresh = symbols >= newest
        ordered = np.sort(pairs[inside & (fresh[:-1] | fresh[1:])])
        first = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])) if len(ordered) else np.zeros(0, np.int64)
        counts = np.diff(np.append(first, len(ordered)))
        often = np.flatnonzero(counts >= MIN_PLACES)
        if capped := len(often) > NEW_SYMBOLS:
            often = np.sort(often[np.argpartition(-counts[often], NEW_SYMBOLS)[:NEW_SYMBOLS]])
        if not len(often):
            break
        chosen = ordered[first[often]]
        left, right = (chosen >> np.uint64(32)).astype(np.uint32), chosen.astype(np.uint32)
        # A small table by left and right symbol tells which new symbol, if any, stands for a pair.
        (lefts, row), (rights, column) = (np.unique(side, return_inverse=True) for side in (left, right))
        row_of, column_of, width = np.zeros(after, np.int32), np.zeros(after, np.int32), len(rights) + 1
        row_of[lefts], column_of[rights] = np.arange(1, len(lefts) + 1) * width, np.arange(1, width)
        table = np.full((len(lefts) + 1) * width, -1, np.min_scalar_type(-len(chosen)))
        table[(row + 1) * width + column + 1] = np.arange(len(chosen))
        rule = table[row_of[symbols[:-1]] + column_of[symbols[1:]]]
        hit = np.flatnonzero((rule >= 0) & inside)
        rule = rule[hit].astype(np.uint32)
        # Of hits that overlap in a chain, the first, third, fifth, ... are replaced.
        opens = np.append(True, np.diff(hit) > 1)
        odd = (np.arange(len(hit)) - np.maximum.accumulate(np.where(opens, np.arange(len(hit)), 0))) % 2 == 0
        hit, rule = hit[odd], rule[odd]
        known = np.concatenate(lengths) if lengths else np.zeros(0, np.int64)
        size = lambda s: np.where(s < base, 1, known[np.maximum(s.astype(np.int64) - base, 0)] if len(known) else 1)
        new_lengths = size(left) + size(right)
        symbols[hit] = after + rule
        rules.append(np.stack([left, right], 1))
        lengths.append(new_lengths)
        newest = newest if capped else after
        after += len(chosen)
        stays = np.ones(len(symbols), bool)
        stays[hit + 1] = False
        symbols, starts = symbols[stays], starts - np.searchsorted(hit + 1, starts)
    return Grammar(base, np.concatenate(rules) if rules else np.zeros((0, 2), np.uint32), np.concatenate(lengths) if lengths else np.zeros(0, np.int64), symbols, starts)


def expand(g: Grammar, first: int, last: int) -> np.ndarray:
    """Ids of the documents from ``first`` to before ``last``; only their symbols are read."""
    symbols = g.symbols[g.starts[first] : g.starts[last]]
    while (at := np.flatnonzero(symbols >= g.base)).size:
        wide = np.ones(len(symbols), np.int64)
        wide[at] = 2
        place = np.cumsum(wide) - wide
        out = np.repeat(symbols, wide)
        pair = g.rules[symbols[at] - g.base]
        out[place[at]], out[place[at] + 1] = pair[:, 0], pair[:, 1]
        symbols = out
    return symbols


def token_range(g: Grammar, doc: int, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to before ``stop`` of one document; symbols outside are skipped by their expansion lengths."""
    symbols = g.symbols[g.starts[doc] : g.starts[doc + 1]].astype(np.int64)
    sizes = np.ones(len(symbols), np.int64)
    new = symbols >= g.base
    sizes[new] = g.lengths[symbols[new] - g.base]
    ends = np.cumsum(sizes)
    a, b = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop, "left") + 1
    piece = g._replace(symbols=g.symbols[g.starts[doc] :][a:b], starts=np.array([0, b - a]))
    before = int(ends[a - 1]) if a else 0
    return expand(piece, 0, 1)[start - before : stop - before]


#: Maps line feeds to spaces and every other ASCII character that is neither a letter, a digit nor white space to a full stop.
_SYMBOLS = bytes(32 if c == 10 else c if c in b" \t\r\x0b\x0c" or c >= 128 or chr(c).isalnum() else 46 for c in range(256))


class Encoder:
    """Encodes whole texts piece by piece. No token spans a space or a line feed, so pieces between them are encoded apart and remembered."""

    def __init__(self, definition: bytes):
        self.tokenizer = Tokenizer.from_buffer(definition)
        # For lower-case Latin words the tokenizer's other steps change nothing.
        self.plain = Tokenizer.from_buffer(definition)
        self.plain.normalizer, self.plain.pre_tokenizer = None, Sequence([WhitespaceSplit(), ByteLevel(add_prefix_space=False, use_regex=False)])
        self.special = [token.content.lower() for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[str, bytes] = {}

    def spaced(self, text: str) -> str:
        """The text with a space wherever it may be cut."""
        text = text.replace("\n", " ")
        # Special tokens are matched before the tokenizer ignores case, so other spellings of them must stay as they are.
        if plain := text.isascii():
            lower = text.lower()
            text = text if any(token in lower for token in self.special) else lower
        # A full stop or comma after a letter or digit and before a space is a token of its own.
        if (plain or all(c.isascii() or c.isalnum() for c in set(text))) and b".. " not in text.encode().translate(_SYMBOLS):
            text = text.replace(", ", " , ").replace(". ", " . ")
        return text

    def learn(self, new: list[str]) -> None:
        lower = [x.lower() for x in new]
        latin = [x.isalpha() and x.islower() and (x.isascii() or max(x) < "\u0250") for x in lower]
        words, lowered = list(compress(new, latin)), list(compress(lower, latin))
        for i in range(0, len(words), 1000):
            found = self.plain.encode(" ".join(lowered[i : i + 1000]), add_special_tokens=False)
            some = words[i : i + 1000]
            self._keep(some, found.ids, np.array(found.word_ids, np.int64), np.arange(len(some) + 1))
        words = [x for x, plain in zip(new, latin, strict=True) if not plain]
        for i in range(0, len(words), 500):
            found = self.tokenizer.encode(" ".join(some := words[i : i + 500]), add_special_tokens=False)
            self._keep(some, found.ids, np.array([at for at, _ in found.offsets], np.int64), np.cumsum([0, *(len(x) + 1 for x in some)]))

    def _keep(self, pieces: list[str], ids: list[int], places: np.ndarray, starts: np.ndarray) -> None:
        cuts, packed = (4 * np.searchsorted(places, starts)).tolist(), np.array(ids, np.uint32).tobytes()
        self.known.update((x, packed[a:b]) for x, a, b in zip(pieces, cuts, cuts[1:], strict=False))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text and the end id."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        cut = pc.split_pattern(pa.array(map(self.spaced, texts), pa.large_string()), " ")
        pieces = cut.flatten().dictionary_encode()
        distinct = pieces.dictionary.to_pylist()
        packed = list(map(self.known.get, distinct))
        gaps = [i for i, ids in enumerate(packed) if ids is None]
        self.learn([distinct[i] for i in gaps])
        for i in gaps:
            packed[i] = self.known[distinct[i]]
        sizes = np.fromiter(map(len, packed), np.int64, len(packed)) // 4
        # Each piece's ids are copied from its place among the distinct ones.
        own = pieces.indices.to_numpy()
        n = sizes[own]
        ends = np.append(0, np.cumsum(n))
        shift = (np.cumsum(sizes) - sizes)[own] - ends[:-1]
        ids = np.frombuffer(b"".join(packed), np.uint32)[np.repeat(shift, n) + np.arange(ends[-1])]
        last = ends[cut.offsets.to_numpy()[1:]]
        return np.split(np.insert(ids, last, END), (last + np.arange(1, len(last) + 1))[:-1]) if texts else []


@lru_cache(maxsize=1)
def _encoder(definition: bytes) -> Encoder:
    return Encoder(definition)


_BLOCKS = pa.schema([
    ("part", pa.int32()), ("before", pa.int64()), ("n_ids", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("base", pa.int64()),
    ("rules", pa.binary()), ("lengths", pa.binary()), ("symbols", pa.binary()), ("starts", pa.binary()),
])


def write_token_files(docs: DataFrame, tokenizer_file: str, path: str) -> None:
    """Writes all documents' ids, in ascending order of doc_id, as files under ``path``.

    A null or empty text has only the end id. Rows that repeat a doc_id are all written, one after
    the other; rows without one come first. Other columns are ignored.
    """
    definition = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_bytes())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, before = _encoder(definition.value), TaskContext.get().partitionId(), 0
        base = encoder.tokenizer.get_vocab_size()
        keys: list[int | None] = []
        ids: list[np.ndarray] = []

        def block() -> pa.RecordBatch:
            g = repair(np.concatenate(ids), np.cumsum([0, *map(len, ids)]), base)
            arrays = (g.rules.astype("<u4"), g.lengths.astype("<i8"), g.symbols.astype("<u4"), g.starts.astype("<i8"))
            row = (part, before, sum(map(len, ids)), list(keys), base, *(a.tobytes() for a in arrays))
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, _BLOCKS, strict=True)], schema=_BLOCKS)

        held = 0
        for batch in batches:
            bytes_before = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False))
            cuts = np.flatnonzero(np.diff(bytes_before // SLICE_BYTES)) + 1
            for a, b in pairwise([0, *cuts.tolist(), batch.num_rows]):
                some = batch.slice(a, b - a)
                for key, found in zip(some.column("doc_id").to_pylist(), encoder.encode([text or "" for text in some.column("text").to_pylist()]), strict=True):
                    keys.append(key)
                    ids.append(found)
                    held += len(found)
                    if held >= BLOCK_IDS:
                        yield block()
                        before, held = before + held, 0
                        keys.clear()
                        ids.clear()
        if ids:
            yield block()

    ordered = docs.select(docs["doc_id"].cast("long").alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    schema = "part int, before long, n_ids long, doc_ids array<long>, base long, rules binary, lengths binary, symbols binary, starts binary"
    ordered.mapInArrow(run, schema).write.parquet(path)


def grammar(row: dict) -> Grammar:
    """The grammar of one row of the files."""
    kinds = {"rules": "<u4", "lengths": "<i8", "symbols": "<u4", "starts": "<i8"}
    arrays = {name: np.frombuffer(row[name], kind) for name, kind in kinds.items()}
    return Grammar(row["base"], **arrays | {"rules": arrays["rules"].reshape(-1, 2)})


def document_lengths(g: Grammar) -> np.ndarray:
    """Number of ids of each document, from the expansion lengths alone."""
    sizes = np.ones(len(g.symbols), np.int64)
    new = g.symbols >= g.base
    sizes[new] = g.lengths[g.symbols[new] - g.base]
    return np.diff(np.append(0, np.cumsum(sizes))[g.starts])


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "start", "n_tokens", "ids_crc32"]
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1).to_pylist()[0]
            g = grammar(row)
            ids, ends = expand(g, 0, len(row["doc_ids"])).astype("<u4", copy=False), np.append(0, np.cumsum(document_lengths(g)))
            sums = [crc32(ids[a:b]) for a, b in zip(ends, ends[1:], strict=False)]
            columns = (row["doc_ids"], ends[:-1] + row["offset"] + row["before"], np.diff(ends), sums)
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids_crc32`` of each document in the files."""
    blocks = spark.read.parquet(path)
    # One row for each writing task, so the running total over the tasks is small.
    totals = blocks.groupBy("part").agg(F.sum("n_ids").alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    return blocks.join(F.broadcast(offsets), "part").mapInArrow(_documents, "doc_id long, start long, n_tokens long, ids_crc32 long")
