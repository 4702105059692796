"""Archives, conversation tries and word runs against plain Python, on small rows made up for the tests."""

import base64
import gzip
import random
from collections import defaultdict
from hashlib import sha1

import pyarrow as pa
import pytest

from slipcast.llm import conversation_trie, queries, warc, word_runs
from slipcast.llm.words import hashes
from tests.llm.made_up import documents, odd_texts

PAGES = "page_id long, url string, html string, size int, digest string, original long"


def pages(spark, rows):
    return spark.createDataFrame([(*r, 1, "x", 2) for r in rows], PAGES)


def made_up_pages():
    return [
        (7, "http://a/b c\r\nWARC-Type: request", "<p>same</p>"), (3, "http://a", "<p>same</p>"), (4, None, None), (9, "http://e", ""), (5, "ü", "Ünï" * 30_000),
        (8, "http://break", "a\r\n\r\nWARC/1.1\r\n\r\n"), (11, "http://b", "<p>same</p>"), (12, "x", "x" * 3_000_000),
    ]


@pytest.mark.parametrize("least", [0, 5])
def test_archives_keep_each_payload_once_and_give_all_back(spark, scratch, least):
    rows = made_up_pages()
    warc.archive_pages(pages(spark, rows).repartition(3), f"file://{scratch}/archive", least)
    found = {int(warc_id(r.record_id)): r for r in warc.read_archives(spark, f"{scratch}/archive").collect()}
    assert sorted(found) == sorted(r[0] for r in rows)
    for page, _, html in rows:
        payload = (html or "").encode()
        first = min(p for p, _, h in rows if (h or "") == (html or "")) if len(payload) >= least else page
        r = found[page]
        assert r.payload_bytes == len(payload) and r.payload_digest == "sha1:" + base64.b32encode(sha1(payload).digest()).decode()
        assert (r.record_type, r.refers_to) == (("response", None) if first == page else ("revisit", f"<urn:page:{first}>"))
        assert r.payload == (payload if first == page else b"")
    assert found[7].target_uri == "http://a/b%20c%0D%0AWARC-Type:%20request" and found[4].target_uri is None


def warc_id(name):
    return name.removeprefix("<urn:page:").removesuffix(">")


def test_header_predicates_reach_the_archives(spark, scratch):
    warc.archive_pages(pages(spark, made_up_pages()), f"{scratch}/archive")
    found = warc.read_archives(spark, f"{scratch}/archive", ["record_id", "record_type", "target_uri"])
    chosen = found.where("record_type = 'response' and target_uri like 'http://%' and record_id in ('<urn:page:3>', '<urn:page:4>')")
    plan = chosen._jdf.queryExecution().executedPlan().toString()
    assert "Filter" not in plan.replace("RuntimeFilters", "")
    assert [r.record_id for r in chosen.collect()] == ["<urn:page:3>"]


def test_archives_of_other_writers():
    # A made-up archive: plain records, members without a length, and a record that is no HTTP message.
    def record(kind, block, more=""):
        return f"WARC/1.0\r\nWARC-Type: {kind}\r\n{more}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"

    http = b"HTTP/1.1 200 OK\r\nContent-Length: 4\r\n\r\nbody"
    records = [record("warcinfo", b"software: made up\r\n"), record("response", http, "Content-Type: application/http; msgtype=response\r\n"), record("metadata", b"z" * 200_000), record("resource", b"")]
    for data in (b"".join(records), b"".join(map(gzip.compress, records)), records[0] + b"".join(map(gzip.compress, records[1:]))):
        found = list(warc.parse_records(pa.PythonFile(pa.BufferReader(data), "r")))
        assert [r.fields["warc-type"] for r in found] == ["warcinfo", "response", "metadata", "resource"]
        assert [r.payload for r in found] == [b"software: made up\r\n", b"body", b"z" * 200_000, b""]
        some = list(warc.parse_records(pa.PythonFile(pa.BufferReader(data), "r"), lambda fields: fields["warc-type"] == "resource", False))
        assert [r.payload for r in some] == [None]
    with pytest.raises(ValueError, match="no end"):
        list(warc.parse_records(pa.PythonFile(pa.BufferReader(gzip.compress(records[2])[:-100]), "r")))


def test_archive_index_of_odd_and_empty_tables(spark, scratch):
    pages(spark, [(None, "a", "x"), (2, "b", "x"), (2, "b", "x"), (1, "c", None)]).write.parquet(f"{scratch}/pages.parquet")
    found = queries.page_archive_index(spark, scratch).collect()
    assert sorted((r.page_id or 0, r.payload_bytes, r.record_type, r.refers_to) for r in found) == [(0, 1, "revisit", 2), (1, 0, "response", None), (2, 1, "response", None), (2, 1, "response", None)]
    warc.archive_pages(pages(spark, []), f"{scratch}/none")
    assert warc.read_archives(spark, f"{scratch}/none").count() == 0


def made_up_turns(seed):
    """Made-up chats: few different turns, so that openings are shared; some repeat a conversation or have no turns."""
    r = random.Random(seed)
    chats = {c: [(r.choice(["user", None]), r.choice(["a b", "a\tb c", "", None])) for _ in range(r.choice([0, 1, 2, 3, 6]))] for c in r.sample(range(1000), 60)}
    for c in list(chats)[:20]:
        chats[c] = [("user", "hello there")] * 3
    chats[5000] = [("user", "again and again")] * 300
    return chats


@pytest.mark.parametrize("seed, shard", [(1, 4096), (2, 3), (3, 1)])
def test_trie_equals_a_plain_one_for_any_shards(spark, seed, shard):
    chats = made_up_turns(seed)
    rows = [(c, None if i == 0 else i, role, text, 0) for c, turns in chats.items() for i, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, shard int").repartition(7)
    ids = spark.createDataFrame([(c,) for c in chats], "conv_id long")
    members = defaultdict(list)
    for c in sorted(chats):
        for d in range(len(chats[c]) + 1):
            members[tuple((a or "", b or "") for a, b in chats[c][:d])].append(c)
    expected = {}
    for node, convs in members.items():
        below = [x for x in members if x[: len(node)] == node]
        leaves = sum(not any(len(y) == len(x) + 1 and y[:-1] == x for y in below) for x in below)
        saved = sum((len(members[x]) - 1) * len(x[-1][1].split()) for x in below if x)
        children = sum(len(x) == len(node) + 1 for x in below)
        parent = members[node[:-1]][0] if node else None
        expected[convs[0], len(node)] = (parent, len(convs), children, leaves, saved, [c for c in convs if len(chats[c]) == len(node)])

    if shard == 4096:
        trie = conversation_trie.build_trie(turns, ids)
        ends = defaultdict(list)
        for r in trie.ends.orderBy("shard").collect():
            ends[bytes(r.node)] += r.conv_ids
        got = {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_words, ends[bytes(r.node)]) for r in trie.nodes.collect()}
        assert got == expected
        return
    # The same sums, from shards of a few conversations each.
    rows = sorted((r.path or b"", r.conv_id, r.words) for r in conversation_trie.conversation_paths(turns, ids).collect())
    shared = [-1] + [conversation_trie.shared_turns(bytes(a[0]), bytes(b[0])) for a, b in zip(rows, rows[1:], strict=False)]
    forks = [False] + [len(a[0]) > n * conversation_trie.WIDTH for a, n in zip(rows, shared[1:], strict=False)]
    total = defaultdict(lambda: [10**9, 0, 0, 0, 0, 0, 0])
    for i in range(0, len(rows), shard):
        part = rows[i : i + shard]
        for node, _, depth, conv, n, children, leaves, common, above, _, _ in conversation_trie.shard_nodes([r[1] for r in part], [bytes(r[0]) for r in part], [r[2] for r in part], shared[i : i + shard], forks[i : i + shard]):
            t = total[node]
            total[node] = [min(t[0], conv), depth, t[2] + n, t[3] + children, t[4] + leaves, t[5] + common, above]
    assert {(t[0], t[1]): (t[2], t[3], t[4], t[5] - (t[2] - 1) * t[6]) for t in total.values()} == {k: v[1:5] for k, v in expected.items()}


def test_trie_of_no_conversations(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert queries.shared_openings(none, none).count() == 0


def plain_runs(words, least=12):
    found = set()
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            if (length := i + q - start) >= max(least, 2 * q) and not any(words[start : start + length - p] == words[start + p : start + length] for p in range(1, q)):
                found.add((start, length, q))
            i += 1
    return sorted(found, key=lambda run: (run[0], run[1], run[2]))


def made_up_repeats(seed):
    r = random.Random(seed)
    texts = []
    for _ in range(25):
        n, letters = r.choice([0, 1, 11, 12, 13, 40, 300]), "abcdefghijklmnopqrstuvwxyz"[: r.choice([1, 2, 3, 26])]
        words = [r.choice(letters) for _ in range(n)]
        start = r.randrange(n + 1)
        period = r.randint(1, max(1, (n - start) // 2))
        texts.append(" ".join((words[:start] + words[start : start + period] * (n // period + 1))[:n] + [r.choice("ab") for _ in range(r.choice([0, 20]))]))
    return texts


@pytest.mark.parametrize("tile, periods", [(8, 1), (64, 2), (4096, 16)])
def test_runs_equal_plain_ones_for_any_tiles(spark, monkeypatch, tile, periods):
    monkeypatch.setattr(word_runs, "TILE", tile)
    monkeypatch.setattr(word_runs, "TILE_PERIODS", periods)
    texts = [t for seed in range(8) for t in made_up_repeats(seed)]
    rows = [
        (document, int(q), int(a), int(b))
        for octave in word_runs.periodic_intervals([hashes([w.encode() for w in t.split()]) for t in texts])
        for document, q, a, b in zip(*octave, strict=True)
    ]
    table = spark.createDataFrame([(int(d), q, a, b) for d, q, a, b in rows], "doc int, period long, start long, stop long")
    found = defaultdict(list)
    for r in word_runs.stitch(table, ["doc"]).collect():
        found[r.doc].append((r.start, r.length, r.period))
    for i, text in enumerate(texts):
        assert sorted(found[i]) == plain_runs(text.split()), text


def test_collapsed_texts_with_odd_rows(spark):
    texts = [*made_up_repeats(9), *(t if t is None else t[:3000] for t in odd_texts())]
    rows = [*enumerate(texts), (0, "a b " * 9), (None, "c " * 20)]
    found = defaultdict(list)
    for r in word_runs.collapse_runs(documents(spark, rows)).collect():
        found[r.doc_id].append(([(x.start, x.length, x.period) for x in r.runs], r.text))
    for doc, text in rows:
        words = [w.decode() for w in (text or "").encode().split()]
        runs = plain_runs(words)
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert (runs, " ".join(w for i, w in enumerate(words) if i not in dropped)) in found[doc]
    assert sum(map(len, found.values())) == len(rows)
    assert word_runs.collapse_runs(documents(spark, [])).count() == 0
