"""Near duplicates, vector search, training order, URLs and pages on small made-up rows."""

from __future__ import annotations

import random
import re
import tracemalloc
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from salesmart.llm import host_reputation, main_text, near_duplicates, training_order, tree_match, vector_search
from salesmart.llm.components import connected_components


def _components(pairs, nodes):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_components_of_paths_stars_and_loops(spark):
    chance = random.Random(1)
    pairs = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (300, 200), (200, 300)]
    pairs += [(chance.randint(400, 499), chance.randint(400, 499)) for _ in range(60)]
    found = connected_components(spark.createDataFrame([*pairs, (None, 1)], "a long, b long")).collect()
    linked = {n for a, b in pairs if a != b for n in (a, b)}
    expected = _components(pairs, {n for p in pairs for n in p})
    assert {r["node"]: r["component"] for r in found} == {n: expected[n] for n in linked}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize(("words", "similar"), [(3, 90), (5, 80)])
def test_near_duplicates_equal_all_pairs(spark, words, similar, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 7)
    chance = random.Random(words)
    texts = [None, "", "  ", "one", "One", "one two", "a b c", "A b  c"]
    for size in (12, 30, 90, 400):
        base = [f"w{chance.randint(0, 10**6)}" for _ in range(size)]
        for _ in range(25):
            copy = list(base)
            for _ in range(chance.randint(0, max(1, size // 25))):
                copy[chance.randrange(size)] = f"x{chance.randint(0, 9)}"
            texts.append(" ".join(copy))
    rows = [(i * 3, t, -1, "x") for i, t in enumerate(texts)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, n_shingles long, same string").repartition(3)

    def shingles(text):
        w = (text or "").lower().split()
        return set(zip(*[w[i:] for i in range(words)], strict=False)) if len(w) >= words else {tuple(w)} if w else set()

    sets = {i: shingles(t) for i, t, *_ in rows}
    pairs = [
        (a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= similar * len(sets[a] | sets[b])
    ]
    expected = _components(pairs, sets)
    found = near_duplicates.near_duplicates(frame, words=words, similar=similar).collect()
    assert sorted(map(tuple, found)) == [(i, len(s), expected[i]) for i, s in sets.items()]
    assert near_duplicates.near_duplicates(frame.limit(0)).count() == 0


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(60))
    frame = spark.createDataFrame([(1, None), (2, text), (3, text), (4, text + " more"), (5, ""), (5, "")], "doc_id long, text string")
    assert sorted(r["doc_id"] for r in near_duplicates.keep_one_of_each(frame).collect()) == [1, 2, 5, 5]


def test_shingle_sets_of_a_batch_are_not_held_together(monkeypatch):
    monkeypatch.setattr(near_duplicates, "HELD_SHINGLES", 10_000)
    monkeypatch.setattr(near_duplicates, "HELD_CHARS", 20_000)
    texts = [" ".join(f"w{i * 300 + k}" for k in range(300)) for i in range(2000)]
    batch = pa.RecordBatch.from_pydict({"doc_id": range(2000), "node": range(2000), "text": texts})
    all_sets = 8 * 2000 * 296
    counted = 2**64 // 10 * 3
    steps = [
        near_duplicates.name_sets([batch], 5),
        near_duplicates.cut_sets([batch], 5, near_duplicates.Sizes(80, 100), 40),
        near_duplicates.deal_shingles([batch], 5, counted, 3),
    ]
    for step in steps:
        tracemalloc.start()
        assert sum(found.num_rows for found in step)
        _, peak = tracemalloc.get_traced_memory()
        tracemalloc.stop()
        assert peak < all_sets / 2


def test_ranges_of_shingles_get_only_their_own_documents():
    texts = [None, *(f"a b c d e{i // 2}" for i in range(400))]
    batch = pa.RecordBatch.from_pydict({"doc_id": range(1000, 1401), "text": texts})
    (dealt,) = near_duplicates.deal_shingles([batch], 5, 2**64 - 1, 5)
    found = []
    for row in dealt.to_pylist():
        keys, ids = np.frombuffer(row["keys"], np.uint32), np.frombuffer(row["ids"], np.int64)
        owners = ids[np.frombuffer(row["owners"], np.uint16)]
        assert set(owners) == set(ids) and len(ids) == len(set(ids))
        found += [(row["part"], int(k), int(o)) for k, o in zip(keys, owners, strict=True)]
    assert sorted(o for *_, o in found) == list(range(1001, 1401))
    assert len({(part, key) for part, key, _ in found}) == 200


def test_shingles_alone_are_counted_in_pieces(monkeypatch):
    monkeypatch.setattr(near_duplicates, "HELD_SHINGLES", 50)
    texts = ["a b c d e f g", "a b c d e f h", *(f"p q r s t{i} u v" for i in range(100))]
    batches = [pa.RecordBatch.from_pydict({"doc_id": [i], "text": [t]}) for i, t in enumerate(texts)]
    dealt = pa.Table.from_batches(near_duplicates.deal_shingles(batches, 5, 2**64 - 1, 0)).to_pandas()
    found = near_duplicates.count_alone(dealt)
    assert len(dealt) > 1
    assert dict(zip(found["node"], found["alone"])) == {0: 1, 1: 1} | {i: 3 for i in range(2, 102)}


def test_nearest_vectors_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD", 150)
    monkeypatch.setattr(vector_search, "BLOCK", 5)
    monkeypatch.setattr(vector_search, "LEAF", 8)
    chance = np.random.default_rng(1)
    rows = [(i, chance.normal(size=6).round(1).tolist()) for i in range(400)] + [(400 + i, [0.5] * 6) for i in range(20)]
    odd = [(900, None), (901, [1.0, None]), (902, [float("nan")] * 6), (903, [float("inf")] * 6)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    vectors = frame.select("vec_id", vector_search.whole_numbers(frame["embedding"]).alias("vector"))
    found = vector_search.top_k(vectors, vectors.where("vec_id % 20 = 0"), 5).orderBy("query_id", "rank").collect()
    ids, matrix = np.array([i for i, _ in rows]), np.floor(1024 * np.array([v for _, v in rows])).astype(int)
    expected = []
    for q in ids[ids % 20 == 0]:
        score = matrix @ matrix[q]
        expected += [(q, n, ids[i], score[i]) for n, i in enumerate([i for i in np.lexsort((ids, -score)) if i != q][:5], 1)]
    assert [tuple(r) for r in found] == expected
    assert vector_search.top_k(vectors.limit(0), vectors.limit(0)).count() == 0
    few = vectors.where("vec_id < 3")
    assert vector_search.top_k(few, few).count() == 6
    smaller = vectors.where("vec_id < 50").select("vec_id", F.transform("vector", lambda x: F.least(x, F.lit(0)) - 1).alias("vector"))
    repeated = vectors.unionByName(smaller).unionByName(vectors)
    assert vector_search.top_k(repeated, vectors.where("vec_id % 20 = 0"), 5).orderBy("query_id", "rank").collect() == found


def test_ball_tree_leaves_out_only_what_is_too_low(monkeypatch):
    monkeypatch.setattr(vector_search, "LEAF", 4)
    chance = np.random.default_rng(2)
    groups = chance.integers(-5000, 5000, (12, 5)).repeat(30, axis=0)
    vectors = (groups + chance.integers(-50, 50, groups.shape)).astype(float)
    tree = vector_search.BallTree(np.arange(len(vectors)), vectors)
    queries = vectors[::30]
    scores = queries @ tree.vectors.T
    least = np.sort(scores, axis=1)[:, -10]
    bounds = tree.leaf_bounds(queries, least)
    for leaf, (_, start, end) in enumerate(tree.leaves):
        highest = scores[:, start:end].max(1)
        assert ((bounds[:, leaf] >= highest) | (highest < least)).all()
    assert (bounds == -np.inf).mean() > 0.5


@pytest.mark.parametrize("count", [1, 2, 5, 64, 1000])
def test_slots_are_a_permutation(count):
    slots = training_order.slot_of(np.arange(count), count, key=7)
    assert sorted(slots) == list(range(count))
    assert count < 64 or (slots != training_order.slot_of(np.arange(count), count, key=8)).any()


def test_training_order_round_trip(spark, scratch):
    texts = [None, "", *[f"text {i} " * (i % 40) for i in range(120)]]
    frame = spark.createDataFrame([(t,) for t in texts], "text string").repartition(4)
    sequences = training_order.fixed_sequences(frame, length=64).cache()
    count = training_order.write_in_order(sequences, f"{scratch}/order", key=3, stride=10)
    rows = training_order.read_from(spark, f"{scratch}/order").collect()
    assert sorted(r["slot"] for r in rows) == list(range(count))
    assert all(r["shard"] == r["slot"] // 10 for r in rows)
    assert sorted(bytes(r["tokens"]) for r in rows) == sorted(bytes(r["tokens"]) for r in sequences.collect())
    assert sorted(r["slot"] for r in training_order.read_from(spark, f"{scratch}/order", 17).collect()) == list(range(17, count))
    tokens = {r["slot"]: r["tokens"] for r in rows}
    for slot in (0, 17, count - 1, count):
        in_order = [r for shard in training_order.shards_from(spark, f"{scratch}/order", slot) for r in shard.collect()]
        assert [(r["slot"], r["tokens"]) for r in in_order] == [(s, tokens[s]) for s in range(slot, count)]
    assert all(len(list(shard.glob("*.parquet"))) == 1 for shard in Path(scratch, "order", "shards").glob("shard=*"))
    assert training_order.write_in_order(sequences.limit(0), f"{scratch}/none", key=3) == 0
    assert training_order.read_from(spark, f"{scratch}/none").count() == 0
    assert not list(training_order.shards_from(spark, f"{scratch}/none"))


def test_urls_by_rule_and_reputation(spark):
    good = [(f"http://a{i}.fine.org/{j}", False) for i in range(5) for j in range(20)]
    bad = [(f"http://b{i}.awful.org/{j}", True) for i in range(5) for j in range(20)]
    outcomes = spark.createDataFrame([*good, *bad, (None, True), ("http://x.org", None)], "url string, bad boolean")
    urls = {
        "http://A.Shop.com?x": ("a.shop.com", "", None, "allow"),
        "http://www.shop.com/en/1#t": ("www.shop.com", "/en/1", "www.shop.com/en/", "allow"),
        "https://m.shop.com/en/": ("m.shop.com", "/en/", "shop.com/en/", "block"),
        "http://myshop.com/en/": ("myshop.com", "/en/", "com/", "allow"),
        "ftp://new.awful.org/x": ("new.awful.org", "/x", None, "block"),
        "http://b1.awful.org/": ("b1.awful.org", "/", None, "block"),
        "http://a1.fine.org/": ("a1.fine.org", "/", None, "allow"),
        "no host": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rules = {"com/": "allow", "shop.com/en/": "block", "www.shop.com/en/": "allow"}
    pages = spark.createDataFrame([(u, "mine", "own") for u in urls for _ in range(2)], "url string, host string, suffix string")
    found = host_reputation.judge_urls(pages, outcomes, rules).collect()
    assert len(found) == 2 * len(urls)
    for r in found:
        assert (r["host"], r["path"], r["rule"], r["verdict"]) == urls[r["url"]], r
        assert r["suffix"] == "own"
    assert host_reputation.judge_urls(pages, outcomes.limit(0), {}).where("verdict = 'allow'").count() == 2 * len(urls)
    assert host_reputation.judge_urls(pages.limit(0), outcomes, rules).count() == 0


def test_host_bounds_equal_a_direct_computation(spark):
    # Bad and all outcomes of made-up hosts, below their domain and suffix.
    hosts = {
        ("com", "x.com", "a.x.com"): (9, 10),
        ("com", "x.com", "b.x.com"): (30, 40),
        ("com", "y.com", "y.com"): (1, 50),
        ("org", "z.org", "z.org"): (0, 3),
        ("co.uk", "w.co.uk", "v.w.co.uk"): (2, 20),
        ("", "10.0.0.1", "10.0.0.1"): (19, 20),
        ("", "10.9.9.1", "10.9.9.1"): (0, 20),
    }
    rows = [(f"http://{h}/{i}", i < bad) for (*_, h), (bad, total) in hosts.items() for i in range(total)]
    pages = spark.createDataFrame([(f"http://{h}/",) for *_, h in hosts], "url string")
    found = host_reputation.judge_urls(pages, spark.createDataFrame(rows, "url string, bad boolean"), {}).collect()

    def shrunk(groups, above):
        room = sum(above(g) * (1 - above(g)) * (n - 1) for g, (_, n) in groups.items())
        beyond = sum(n * (bad / n - above(g)) ** 2 - above(g) * (1 - above(g)) for g, (bad, n) in groups.items())
        strength = min(1000, max(2, room / beyond - 1)) if beyond > 0 else 1000
        return {g: ((bad + strength * above(g)) / (n + strength), n + strength) for g, (bad, n) in groups.items()}

    def level(depth):
        sums = {}
        for name, (bad, total) in hosts.items():
            before = sums.get(name[:depth], (0, 0))
            sums[name[:depth]] = (before[0] + bad, before[1] + total)
        return sums

    whole = level(0)[()]
    rates = {(): ((1 + whole[0]) / (2 + whole[1]), 0)}
    for depth in (1, 2, 3):
        rates |= shrunk(level(depth), lambda g: rates[g[:-1]][0])
    for r in found:
        rate, n = next(v for g, v in rates.items() if len(g) == 3 and g[2] == r["host"])
        bound = max(0, rate - host_reputation.DEVIATIONS * (rate * (1 - rate) / (n + 1)) ** 0.5)
        assert r["bad_rate_bound"] == pytest.approx(bound)
        assert (r["verdict"] == "block") == (bound > host_reputation.BLOCKED_FROM)
    assert {r["host"] for r in found if r["verdict"] == "block"} >= {"10.0.0.1", "b.x.com"}


def _page(i, body):
    return (
        f"<!DOCTYPE html><html><head><title>t{i}</title><script>var a = '<p>';</script></head><body>"
        f"<div class='top-menu'>Menu {i}</div><div id=wrap><div class=side-bar>news {i}</div><div class=story>{body}</div>"
        f"<section class='user-comments'><p>reader {i} says a lot of things here</p></section></div><footer>end {i}</footer>"
    )


def test_main_text_of_pages(spark):
    pages, expected = [], []
    for i in range(12):
        host = "one.example" if i < 8 else f"host{i}.example"
        body = f"<h1>Title &amp; {i}</h1><p>First\n  <b>bold{i}</b>text<br>more<p>Same words<ul><li>a{i}<li>b</ul><form>field</form>"
        pages.append((i, f"http://{host}/{i}", _page(i, body), "old"))
        expected.append(f"Title & {i}\nFirst bold{i}text more\nSame words\na{i}\nb")
    odd = [None, "", "plain words", "<p>cut off <b", "<script>never closed", "<!-- x", "</p></div>", "<div>" * 3000 + "deep"]
    pages += [(100 + i, None, h, "old") for i, h in enumerate(odd)]
    pages += [(200 + i, f"http://deep{i}.example/", tag * 3000 + "deep", "old") for i, tag in enumerate(["<div>", "<b>", "<ul><li>"])]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string, text string")
    found = {r["page_id"]: r["text"] for r in main_text.main_texts(frame).collect()}
    assert [found[i] for i in range(12)] == expected
    assert [found[100 + i] for i in range(len(odd))] == ["", "", "plain words", "cut off", "", "", "", "deep"]
    assert {found[200 + i] for i in range(3)} == {"deep"}
    assert main_text.main_texts(frame.limit(0)).count() == 0
    assert not re.search("reader|news|Menu", " ".join(found.values()))


@pytest.mark.parametrize(
    "page",
    [
        "<body class='has-sidebar'><div><p>{}</p></div><div class=sidebar>news</div>",
        "<body><div id='page-with-header'><div class=header>Site</div><p>{}</p></div>",
        "<body><article class='post comment-open'><p>{}</p></article><div class=comments>first</div>",
    ],
)
def test_names_of_large_elements_hide_no_text(spark, page):
    texts = [f"story {i} of a long day by the sea" for i in range(3)]
    frame = spark.createDataFrame([(t, f"http://a.example/{i}", page.format(t)) for i, t in enumerate(texts)], "own string, url string, html string")
    assert all(r["text"] == r["own"] for r in main_text.main_texts(frame).collect())


def test_heading_and_lead_beside_the_longest_element_stay(spark):
    def page(i):
        entry = "<ul>" + f"<li>item {i} of a long list</li>" * 9 + "</ul>" if i % 2 else f"<p>long story {i}</p>" * 9
        return f"<body><div class=top>Site</div><div class=post><h1>Title {i}</h1><p>Lead {i}</p><div class=entry>{entry}<p>End {i}</p></div></div>"

    frame = spark.createDataFrame([(i, f"http://a.example/{i}", page(i)) for i in range(12)], "i long, url string, html string")
    for r in main_text.main_texts(frame).collect():
        i, lines = r["i"], r["text"].split("\n")
        assert lines == [f"Title {i}", f"Lead {i}", *[f"item {i} of a long list" if i % 2 else f"long story {i}"] * 9, f"End {i}"]


def test_each_layout_of_a_host_has_its_template(spark):
    def page(i):
        kind = ("blog", "shop", "wiki")[i % 3]
        return f"<body><div class=top>The {kind} by the sea</div><div class={kind} id=n{i}><h1>Title {i}</h1><section>Text {i}</section></div>"

    frame = spark.createDataFrame([(i, f"http://a.example/{i}", page(i)) for i in range(60)], "i long, url string, html string")
    assert all(r["text"] == f"Title {r['i']}\nText {r['i']}" for r in main_text.main_texts(frame).collect())


def test_notices_repeated_within_articles_are_left_out(spark):
    def page(i):
        return f"<article><h1>Title {i}</h1><p>Text {i}</p><div class=info>Read more in our shop</div><p>Ask us anything</p><p>End {i}</p></article>"

    hosts = ["large.example"] * 30 + ["small.example"] * 6 + ["single.example"]
    frame = spark.createDataFrame([(h, i, f"http://{h}/{i}", page(i)) for i, h in enumerate(hosts)], "own string, i long, url string, html string")
    for r in main_text.main_texts(frame).collect():
        notices = {"large.example": [], "small.example": ["Ask us anything"], "single.example": ["Read more in our shop", "Ask us anything"]}
        assert r["text"].split("\n") == [f"Title {r['i']}", f"Text {r['i']}", *notices[r["own"]], f"End {r['i']}"]


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p title=don't>one</p><p>two, isn't it</p><p>three</p>", "one\ntwo, isn't it\nthree"),
        ('<p>see <a href="x"">this</a> page</p>', "see this page"),
        ("<p title='a > b' lang=en>one</p>", "one"),
        (
            '<article><header class="entry-header"><h1>Title</h1></header><p>Text</p><div class="section-header"><h2>Part</h2></div>'
            '<p class="share-price">Up by 3</p><div class="share-box">Send it</div><div class="comment-list"><p>First!</p></div></article>',
            "Title\nText\nPart\nUp by 3",
        ),
    ],
)
def test_ordinary_markup_loses_no_text(page, text):
    assert main_text.extract(page, frozenset()) == text


def _tree(chance, depth=0):
    if depth and chance.random() < 0.4:
        return tree_match.Tree(tree_match.TEXT, text=chance.randint(1, 3))
    children = [_tree(chance, depth + 1) for _ in range(chance.randint(0, 4 if depth < 3 else 0))]
    return tree_match.Tree(chance.randint(1, 2) if depth else 0, children)


def _largest(a, b):
    """The size of the best matching by trying every one."""
    if a.label != b.label:
        return 0
    if a.label == tree_match.TEXT:
        return 1 + (a.same == b.same)

    def rest(i, j):
        if i == len(a.children) or j == len(b.children):
            return 0
        return max(rest(i + 1, j), rest(i, j + 1), _largest(a.children[i], b.children[j]) + rest(i + 1, j + 1))

    return 1 + rest(0, 0)


def test_tree_matching_is_the_largest(monkeypatch):
    chance = random.Random(9)
    for cells in (1, 4, 10**6):
        monkeypatch.setattr(tree_match, "CELLS", cells)
        for _ in range(300):
            a, b = _tree(chance), _tree(chance)
            assert sum(x.size if x.same == y.same else 1 for x, y in tree_match.matching(a, b)) == _largest(a, b)


def test_constant_text_among_a_varying_number_of_others_is_template(spark):
    def page(i):
        lead = "".join(f"<p>Lead {i} {k}</p>" for k in range(i % 4))
        return f"<body><div class=story><h1>Title {i}</h1>{lead}<p>Ask us anything</p><p>End {i}</p></div></body>"

    frame = spark.createDataFrame([(i, f"http://a.example/{i}", page(i)) for i in range(20)], "i long, url string, html string")
    for r in main_text.main_texts(frame).collect():
        i = r["i"]
        assert r["text"].split("\n") == [f"Title {i}", *[f"Lead {i} {k}" for k in range(i % 4)], f"End {i}"]
