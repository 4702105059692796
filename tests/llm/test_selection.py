import re
import zlib
from collections import Counter, defaultdict

import numpy as np

from slipcast.llm import licenses, main_text, queries, sharding, vector_search
from tests.llm.made_up import documents, odd_texts, prose

PAGE = """<!doctype html><html><head><title>T</title><style>p{{a:b}}</style><script>var x="</p>";</script></head><body>
<header class="site"><h1>Site name</h1></header><nav><ul><li><a href=/a>Home</a></li></ul></nav><div id="cookie-notice"><p>We use cookies, and more cookies, to show you this long notice about cookies.</p></div>
{article}<div class="comments"><p>First reader says a rather long thing, with commas, and full stops. Really.</p></div>
<aside>Side</aside><form><p>Your mail</p><input name=m></form><footer>&copy; us</footer></body></html>"""


def test_main_text_of_articles():
    body = "<h2>A &amp; B</h2><p>One  <b>two</b>three,\n four.<p>Five<br>six &lt;seven&gt; &#233;.</p><ul><li>Item<li>Other</ul><p>End.</p>"
    text = "A & B One twothree, four. Five six <seven> é. Item Other End."
    for article in (f"<article>{body}</article>", f'<div class="wrap"><div class="story-text">{body}</div></div>', f"<main><section>{body}</section></main>"):
        assert main_text.main_text(PAGE.format(article=article)) == text


def test_main_text_keeps_sections_whose_names_contain_boilerplate_words():
    sections = '<h2 id="search-methods">Search</h2><p>One, two.</p><section id="related-work"><h2>Related</h2><p>Three, four.</p></section><section id="discussion"><p class="share-enabled">Five.</p></section>'
    text = "Search One, two. Related Three, four. Five."
    dropped = '<div class="comments">A reader says, at length, this.</div><div class="share">Send it</div>'
    for start, end in (("<article>", "</article>"), ('<div class="story-text share-enabled">', "</div>"), ("<main>", "</main>")):
        assert main_text.main_text(PAGE.format(article=start + sections + dropped + end)) == text
    outside = '<div class="post-comments"><p>A reader says, at length, this.</p></div><div id="main-menu">Home</div>'
    assert main_text.main_text(f'<body class="single-post"><article>{sections}</article>{outside}</body>') == text
    assert main_text.main_text('<body><h2 id="search-methods">Search</h2><p>One, two.</p></body>') == "Search One, two."


def test_main_text_keeps_linked_headings_and_references():
    references = "".join(f"<li><a href=/{i}>Author {i}, A long title of a work, and its journal.</a></li>" for i in range(4))
    article = f'<h2><a href="#a">First part</a></h2><p>One, two, three.</p><ul>{references}</ul><div class="sources"><ol>{references}</ol></div>'
    listed = " ".join(f"Author {i}, A long title of a work, and its journal." for i in range(4))
    for start, end in (("<article>", "</article>"), ('<div class="story">', "</div>"), ('<main><div class="text">', "</div></main>")):
        assert main_text.main_text(PAGE.format(article=start + article + end)) == f"First part One, two, three. {listed} {listed}"
    apart = f'<article><div class="text"><p>One, two, three.</p></div><div class="sources"><ol>{references}</ol></div></article>'
    assert main_text.main_text(PAGE.format(article=apart)) == f"One, two, three. {listed}"
    menu = '<div><ul><li><a href="/a">Home</a></li><li><a href="/b">News</a></li></ul><p>One, two, three, and more text.</p></div>'
    assert main_text.main_text(f"<body>{menu}</body>") == "One, two, three, and more text."


def test_quotes_and_words_in_attributes_lose_no_text():
    for tag in ('p class="x""', "p title=Bob's", 'p title="The hidden valley"', 'p data-note="display: none"', "p title='a > b' data-x", 'p href=a="b', "p hidden-note=1"):
        assert main_text.main_text(f"<article><p>One, two.</p><{tag}>Three, four.</p><p>Five.</p></article>") == "One, two. Three, four. Five.", tag
    for tag in ("p hidden", 'p HIDDEN=""', 'p style="color: red; display : none"', "p class=x style=display:none"):
        assert main_text.main_text(f"<article><p>One, two.</p><{tag}>Three, four.</p><p>Five.</p></article>") == "One, two. Five.", tag


def test_ratios_tell_content_where_no_name_does():
    # A made-up page whose elements all have telltale-free names: only text and punctuation set the story apart.
    links = "".join(f"<li><a href=/{i}>Topic {i}</a></li>" for i in range(8))
    story = "".join(f"<p>Sentence {i} of the story is long enough, has a comma, and ends with a stop.</p>" for i in range(6))
    facts = "".join(f"<span>Fact {i}</span><br>" for i in range(3))
    page = f"<body><div class=a><ul>{links}</ul></div><div class=b>{story}</div><div class=a><ul>{links}</ul></div><div class=c><div>{facts}</div></div><div class=d><table><tr><td>Tel 123</td></tr></table></div></body>"
    text = main_text.main_text(page)
    assert text == " ".join(f"Sentence {i} of the story is long enough, has a comma, and ends with a stop." for i in range(6))
    assert len(main_text.text_blocks(page)) > 6 + 16


def test_main_text_of_odd_pages(spark):
    cases = {None: "", "": "", "plain words": "plain words", "<p>cut <a href='x": "cut", "<script>never closed <p>x</p>": "", "<nav>only menu</nav>": "", "a<!-- b": "a", "<p>x &am": "x &am"}
    pages = spark.createDataFrame([(i, "u", h, "clash") for i, h in enumerate(cases)], "page_id long, url string, html string, text string")
    rows = main_text.extract_main_text(pages, keep=("page_id", "url")).orderBy("page_id").collect()
    assert [(r.text, r.n_chars) for r in rows] == [(t, len(t)) for t in cases.values()]
    deep = "<div>" * 3000 + "x" + "</div>" * 3000
    assert main_text.main_text(deep) == "x"


def test_main_text_of_stated_pages(spark, data_root):
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{data_root}/sf0.01/pages.parquet").collect()}
    wrong = 0
    for r in queries.page_main_text(spark, f"{data_root}/sf0.01").collect():
        article = re.search(r"<article>(.*?)(</article>|\Z)", pages[r.page_id], re.S)[1]
        plain = " ".join(re.sub(r"<(/?)(p|br|h1)>", " ", article).replace("<b>", "").replace("&amp;", "&").replace("&quot;", '"').split())
        wrong += r.text != plain
    assert wrong <= 0.01 * len(pages)


def test_shards_are_even_and_keep_equal_texts_together(spark, scratch):
    texts = [prose(i, 5 + i % 90) for i in range(900)] + [prose(7, 30)] * 300 + odd_texts()
    documents(spark, texts).write.parquet(f"{scratch}/documents.parquet")
    rows = queries.document_shards(spark, scratch).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    slots, shard_of, load = defaultdict(list), defaultdict(set), Counter()
    for r in rows:
        text = texts[r.doc_id] or ""
        assert (r.size, r.text_crc32, r.law, r.grown_shard) == (len(text.encode()) + 16, zlib.crc32(text.encode()), "bytes", None)
        slots[r.shard].append(r.slot)
        shard_of[text].add(r.shard)
        load[r.shard] += r.size
    assert set(slots) <= set(range(40)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, shard_of.values())) == 1
    groups = Counter()
    for t in texts:
        groups[t or ""] += len((t or "").encode()) + 16
    light = [n for n in groups.values() if n * 40 < sum(groups.values())]
    assert max(load.values()) <= max(max(groups.values()), 1.1 * sum(light) / (40 - (len(groups) - len(light))) + max(light))
    assert sharding.assign_shards(documents(spark, [])).count() == 0


def test_minimax_cuts_are_optimal():
    def best(sizes, shards):
        if shards == 1 or len(sizes) <= 1:
            return sum(sizes)
        return min(max(sum(sizes[:i]), best(sizes[i:], shards - 1)) for i in range(1, len(sizes) + 1))

    r = np.random.default_rng(2)
    for _ in range(60):
        sizes, shards = r.integers(1, 30, r.integers(1, 9)).tolist(), int(r.integers(1, 5))
        cuts = sharding.minimax_cuts(sizes, shards)
        assert len(cuts) <= shards
        assert max(sum(sizes[a:b]) for a, b in zip(cuts, [*cuts[1:], len(sizes)], strict=True)) == best(sizes, shards)


def test_license_names_equal_brute_force(spark, scratch):
    names = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
    texts = [*odd_texts(), "Under the MIT-License, or the Apache License; CC BY-NC 4.0.", "GNU\nGeneral (Public) License gnu general public license", "cc by cc by by cc", "apache licenses mit licensed", "the apache license", "MIT license", "ccby éapache license apache licenseé", "gnu gnu general public license cc"]
    texts += ["Redistribution and use in source and binary forms, with or without changes, are permitted", "We use cc. By now nothing."]
    documents(spark, texts).write.parquet(f"{scratch}/documents.parquet")
    rows = {r.doc_id: r for r in queries.license_report(spark, scratch).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        at = [(j, label) for j in range(len(w)) for name, label in names.items() if w[j : j + len(name.split())] == name.split()]
        r = rows[i]
        assert (r.n_words, r.n_base) == (len(w), len(at)), text
        assert (r.first_word, r.last_word) == ((at[0][0], at[-1][0]) if at else (None, None)), text
        assert r.base_labels == ",".join(sorted({x for _, x in at})) and set(r.base_labels.split(",")) - {""} <= set(r.labels.split(","))
        assert (r.score == 1.0) if at else 0 <= r.score <= 1
    assert rows[len(texts) - 2].labels == "bsd" and rows[len(texts) - 2].score < 1
    assert licenses.scan_licenses(documents(spark, [])).count() == 0


def brute_neighbours(vectors, n):
    ids = np.array([i for i, _ in vectors])
    x = np.array([v for _, v in vectors], np.float64)
    out = {}
    for i, v in zip(ids, x, strict=True):
        if i % 20 == 0:
            scores = x @ v
            order = np.lexsort((ids, -scores))
            out[i] = [(int(ids[j]), scores[j]) for j in order if ids[j] != i][:n]
    return out


def test_vector_search_recall(spark, data_root):
    known = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{data_root}/sf0.1/embeddings.parquet").collect()]
    right = brute_neighbours(known, 20)
    found = defaultdict(set)
    for r in queries.embedding_neighbours(spark, f"{data_root}/sf0.1").collect():
        found[r.query_id].add(r.vec_id)
    assert all(len(found[q]) == 20 for q in right)
    assert np.mean([len(found[q] & {i for i, _ in near}) / 20 for q, near in right.items()]) >= 0.9


def test_vector_search_of_small_tables_finds_all_it_can(spark):
    r = np.random.default_rng(5)
    for size in (12, 25):
        rows = [(i, r.normal(size=6).tolist()) for i in range(size)]
        vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
        found = Counter(x.query_id for x in vector_search.nearest_vectors(vectors, "id >= 0", 20).collect())
        assert found == {i: min(20, size - 1) for i in range(size)}


def test_vector_search_splits_the_queries_of_a_block(spark, monkeypatch):
    r = np.random.default_rng(6)
    rows = [(i, r.normal(size=6).tolist()) for i in range(200)]
    search = vector_search.search_blocks

    def bounded(n, n_cells):
        run = search(n, n_cells)

        def checked(queries, entries):
            assert queries.num_rows <= 50
            return run(queries, entries)

        return checked

    monkeypatch.setattr(vector_search, "search_blocks", bounded)
    monkeypatch.setattr(vector_search, "QUERIES", 25)
    found = defaultdict(list)
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    for x in vector_search.nearest_vectors(vectors, "id >= 0", 5, visited=1.0).orderBy("query_id", "rank").collect():
        found[x.query_id].append(x.vec_id)
    assert len(found) == 200
    assert all(found[q] == [i for i, _ in near] for q, near in brute_neighbours(rows, 5).items())


def test_vector_search_of_odd_rows_is_exact_when_all_cells_are_visited(spark):
    r = np.random.default_rng(3)
    rows = [(i, r.normal(size=6).round(1).tolist()) for i in range(1, 200)] + [(i, [1.0, 2.0, 0.0, 0.0, -1.0, 3.0]) for i in range(200, 260)]
    odd = [(300, None), (320, [0.0] * 6), (340, [None] * 6), (360, [float("nan")] * 6), (380, [float("inf")] * 6), (400, [1.0]), (420, []), (20, rows[19][1])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").repartition(5)
    found = defaultdict(list)
    for x in vector_search.nearest_vectors(vectors, "id % 20 = 0", 20, visited=1.0).orderBy("query_id", "rank").collect():
        found[x.query_id].append((x.vec_id, x.score))
    right = brute_neighbours(rows, 20)
    assert found.keys() == right.keys()
    for q, near in right.items():
        assert np.allclose([s for _, s in found[q]], [s for _, s in near])
    assert [i for i, _ in found[200]] == [i for i, _ in right[200]]
    assert vector_search.nearest_vectors(vectors.limit(0), "id % 20 = 0").count() == 0
    assert vector_search.nearest_vectors(vectors.where("vec_id = 20"), "id % 20 = 0").count() == 0
