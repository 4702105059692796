import re
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pyarrow as pa

from slipcast.llm import components, decontamination, line_dedup, queries, shingle_join
from tests.llm.made_up import documents, odd_texts, prose


def ascii_lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def brute_line_report(docs):
    held = defaultdict(set)
    key = lambda line: ascii_lower(line.strip(" \t\n\x0b\x0c\r"))
    for i, text in docs:
        for line in (text or "").split("\n"):
            held[key(line)].add(i)
    out = {}
    for i, text in docs:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or len(held[key(x)]) < 3 or i == max(held[key(x)])]
        out[i] = (len(lines), len(lines) - len(kept), sha256("\n".join(kept).encode()).hexdigest())
    return out


def brute_groups(docs, k, percent):
    sets = {}
    for i, text in docs:
        w = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
        sets[i] = {tuple(w[j : j + k]) for j in range(max(1, len(w) - k + 1))} if w else set()
    label = {i: i for i in sets}
    for i in sets:
        for j in sets:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = {x: new if y == old else y for x, y in label.items()}
    return {i: (len(s), label[i]) for i, s in sets.items()}


def brute_leaks(docs, items, span=10):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(t))
    windows = defaultdict(set)
    for item, text in items:
        w = words(text)
        for j in range(max(1, len(w) - span + 1) if w else 0):
            windows[tuple(w[j : j + span])].add(str(item))
    out = {}
    for i, text in docs:
        w, hit, found = words(text), set(), set()
        for n in {len(x) for x in windows}:
            for j in range(len(w) - n + 1):
                if (x := tuple(w[j : j + n])) in windows:
                    hit.update(range(j, j + n))
                    found |= windows[x]
        out[i] = (len(w), len(hit), len(found), sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit))
    return out


def family(seed, n, edits=3, words=80):
    """A text and copies of copies of it, each with a few more words changed."""
    r, text = np.random.default_rng(seed), prose(seed, words).split(" ")
    out = []
    for _ in range(n):
        out.append(" ".join(text))
        text = list(text)
        for at in r.integers(0, len(text), edits):
            text[at] = f"w{r.integers(1000)}"
    return out


def near_copies():
    return [*odd_texts(), *family(11, 40), *family(12, 5, 1), *family(13, 2, 30), *[prose(20, 50)] * 6]


def test_repeated_lines_equal_brute_force(spark, scratch, data_root):
    stated = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("doc_id", "text").collect()
    lines = ["The same line in many documents.", "  the SAME line in many documents.\r", "just two documents have this one", "short", "é" * 19, "é" * 20]
    made = [(1000 + i, "\n".join(lines[j] for j in range(6) if i % (j + 1) == 0) + f"\nown {i}") for i in range(12)] + [(2000 + i, t) for i, t in enumerate(odd_texts())]
    docs = [tuple(r) for r in stated] + made
    documents(spark, docs).repartition(7).write.parquet(f"{scratch}/documents.parquet")
    rows = {r[0]: tuple(r)[1:] for r in queries.repeated_line_report(spark, scratch).collect()}
    assert rows == brute_line_report(docs)


def test_line_dedup_keeps_columns_and_null_texts(spark):
    docs = documents(spark, [None, "", *["a line that all of them have"] * 4])
    cleaned = line_dedup.drop_repeated_lines(docs)
    assert cleaned.columns == [*docs.columns, "n_lines", "n_dropped"]
    assert [r.text for r in cleaned.orderBy("doc_id").collect()] == [None, "", "", "", "", "a line that all of them have"]
    assert line_dedup.drop_repeated_lines(documents(spark, [])).count() == 0


def test_runs_of_a_key_that_many_partitions_hold(spark):
    docs = documents(spark, [f"one line in every single document\n{i}" for i in range(500)]).repartition(9)
    dropped = {r.doc_id: r.n_dropped for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert dropped == {i: int(i != 499) for i in range(500)}


def test_near_duplicates_equal_brute_force(spark, monkeypatch):
    docs = list(enumerate(near_copies()))
    for k, percent, tile in ((4, 85, 2000), (5, 80, 2000), (4, 85, 7)):
        monkeypatch.setattr(shingle_join, "TILE", tile)
        rows = {r[0]: tuple(r)[1:] for r in shingle_join.near_duplicates(documents(spark, docs).repartition(4), k, percent).collect()}
        assert rows == brute_groups(docs, k, percent)
    assert shingle_join.near_duplicates(documents(spark, []), 4, 85).count() == 0
    assert shingle_join.near_duplicates(documents(spark, [None, ""]), 4, 85).count() == 2


def test_near_duplicate_groups_of_stated_documents(spark, data_root):
    docs = [tuple(r) for r in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("doc_id", "text").collect()]
    rows = {r[0]: tuple(r)[1:] for r in queries.near_duplicate_groups(spark, f"{data_root}/sf0.001").collect()}
    assert rows == brute_groups(docs, 4, 85)


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(300, 340)] + [(5, 5), (None, 3), (160, 90)]
    found = {r.node: r.component for r in components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 90 for i in [90, *range(100, 161)]} | {i: 7 for i in [7, *range(300, 340)]}


def test_near_duplicates_do_not_depend_on_the_order_in_which_sets_arrive(spark, monkeypatch):
    plain = shingle_join.tile_links

    def in_any_order(percent):
        links = plain(percent)
        return lambda table: links(table.take(np.random.default_rng().permutation(table.num_rows)))

    monkeypatch.setattr(shingle_join, "tile_links", in_any_order)
    family = prose(5, 80)
    docs = documents(spark, [f"{family} ending{i}" for i in range(60)])
    assert {r.component_id for r in shingle_join.near_duplicates(docs, 4, 85).collect()} == {0}


def test_links_of_a_tile_are_the_same_in_any_order():
    shared = np.arange(100, dtype=np.uint64)
    sets = [np.append(shared, np.uint64(1000 + i % 7)) for i in range(40)]
    tile = pa.table({"node": [i * 17 % 41 for i in range(40)], "size": [101] * 40, "side": [i % 2 for i in range(40)], "shingles": [s.tobytes() for s in sets]})
    first = shingle_join.tile_links(85)(tile)
    assert first.num_rows and all(shingle_join.tile_links(85)(tile.take(np.random.default_rng(i).permutation(40))) == first for i in range(5))


def test_benchmark_leaks_equal_brute_force(spark, scratch, data_root):
    stated = [tuple(r) for r in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("doc_id", "text").collect()]
    items = [tuple(r) for r in spark.read.parquet(f"{data_root}/sf0.001/benchmark.parquet").collect()]
    long = prose(31, 40)
    items += [(900, None), (901, ""), (902, long), (903, long), (904, "Only Seven: words! stand in this item"), (905, "one"), (906, "0 0 0 0 0 0 0 0 0 0 0"), (907, " ".join(long.split()[5:15])), (10, "the end of it")]
    made = [(5000 + i, t) for i, t in enumerate([*odd_texts(), long, "x " + " ".join(long.split()[3:12]), "y " + " ".join(long.split()[3:13]) + " z", "only seven WORDS stand, in this item only", "0 " * 30, f"{long}\n{long}", "it is the end of it the end of it"])]
    docs = stated + made
    documents(spark, docs).repartition(3).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    rows = {r[0]: tuple(r)[1:] for r in queries.benchmark_leaks(spark, scratch).collect()}
    assert rows == brute_leaks(docs, items)
    assert Counter(r[-1] for r in rows.values())[True] > 8


def test_blocks_follow_the_size_of_the_corpus(spark, monkeypatch):
    docs = documents(spark, [prose(i // 2, 60) + (" end" if i % 2 else "") for i in range(80)])
    few = sorted(tuple(r) for r in shingle_join.near_duplicates(docs).collect())
    monkeypatch.setattr(shingle_join, "BLOCK_BYTES", 200)
    asked, plain = [], shingle_join.incidence_blocks
    monkeypatch.setattr(shingle_join, "incidence_blocks", lambda docs, k, blocks: asked.append(blocks) or plain(docs, k, blocks))
    assert sorted(tuple(r) for r in shingle_join.near_duplicates(docs).collect()) == few
    assert asked[0] >= 64 and {c for *_, c in few} == set(range(0, 80, 2))


def test_items_that_share_an_instruction_meet_a_document_as_one_set(spark):
    # Made-up benchmark: every item starts with the same instruction, and some of them leak whole.
    instruction = prose(77, 25)
    items = [(i, f"{instruction} question{i} " + " ".join(f"w{i}x{j}" for j in range(12))) for i in range(2000)]
    docs = [(i, f"start{i} {instruction} end{i}") for i in range(300)] + [(300 + i, f"copy of {items[i][1]}") for i in range(5)]
    leaks = decontamination.find_leaks(documents(spark, docs), spark.createDataFrame(items, "item_id long, text string"))
    found = leaks.documents.cache()
    lists = {tuple(r.found): r["items"] for r in leaks.items.collect()}
    everything = sorted(str(i) for i, _ in items)
    assert len(lists) == 6 and all(x == everything for x in lists.values())
    assert {r.doc_id: r.n_hit for r in found.collect()} == {i: 25 for i in range(300)} | {300 + i: 38 for i in range(5)}
    assert found.where("doc_id < 300").select("found").distinct().count() == 1 and max(map(len, lists)) == 2


def test_no_benchmark_means_no_hits(spark):
    empty = spark.createDataFrame([], "item_id long, text string")
    assert [r.n_hit for r in decontamination.benchmark_hits(documents(spark, ["a b", None]), empty).collect()] == [0, 0]


def test_winnowing_picks_from_every_window():
    h = np.random.default_rng(1).integers(0, 50, 400).astype(np.uint64)
    picked = set(decontamination.winnow(h, 6).tolist())
    assert all(picked & set(range(i, i + 6)) for i in range(395)) and len(picked) < 250
