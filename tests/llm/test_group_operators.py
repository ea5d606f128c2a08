"""Near-duplicates, shards, URL rules and page texts on small made-up inputs, by brute force."""

import collections
import random
import tracemalloc

import numpy as np
import xxhash

from quayside.llm import common, embedding_dedup, sharding, simhash, site_style, url_rules


def _components(ids, links):
    group = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return group


def test_connected_groups_of_chains_stars_and_pairs(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(200, 201), (201, 200), (300, 300)]
    got = dict(map(tuple, common.connected(spark.createDataFrame(links, "a bigint, b bigint")).collect()))
    expected = _components({x for link in links for x in link}, links)
    assert got == {i: low for i, low in expected.items() if i != low}


def _print(text, size):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
    shingles = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) * 2 > len(hashes))


def test_simhash_groups_match_brute_force(documents):
    rng = random.Random(8)
    base = [" ".join(f"w{rng.randrange(500)}" for _ in range(300)) for _ in range(12)]
    rows = []
    for i in range(90):
        words = rng.choice(base).split(" ")
        words[rng.randrange(300)] = "Changed"
        rows.append((i, "  ".join(words)))
    rows += [(200, None), (201, ""), (202, "one two"), (203, "ONE\ntwo"), (203, "ONE\ntwo"), (204, "long " * 30_000)]
    prints = [(i, _print(text, 4)) for i, text in rows]
    links = [(a, b) for a, x in prints for b, y in prints if (x ^ y).bit_count() <= 4]
    expected = _components([i for i, _ in prints], links)
    got = simhash.simhash_groups(documents(rows), 4, 4).collect()
    assert sorted((r.doc_id, r.fingerprint % (1 << 64), r.component_id) for r in got) == sorted((i, x, expected[i]) for i, x in prints)
    kept = simhash.one_per_group(documents(rows), 4, 4)
    assert {r.doc_id for r in kept.collect()} == set(expected.values())
    assert simhash.simhash_groups(documents([]), 4, 4).count() == 0


def test_one_row_of_each_group_is_kept_whatever_its_id(documents):
    rng = random.Random(11)
    a, b, c, d = (" ".join(f"w{rng.randrange(500)}" for _ in range(200)) for _ in range(4))
    rows = [(1, a), (1, a), (2, a), (None, b), (None, b), (3, c), (4, c), (4, d)]
    kept = simhash.one_per_group(documents(rows))
    assert kept.columns == documents(rows).columns
    assert collections.Counter((r.doc_id, r.text) for r in kept.collect()) == collections.Counter([(1, a), (None, b), (3, c), (4, d)])


def test_small_tiles_find_the_same_groups(spark):
    values = np.random.default_rng(1).integers(0, 1 << 12, 600).astype(np.int64)
    rows = [(int(i), int(v)) for i, v in enumerate(np.unique(values))]
    frame = spark.createDataFrame(rows, "id bigint, fingerprint bigint")
    got = {r.node: r.component for r in common.connected(simhash.near_fingerprints(frame, 1, tile=20)).collect()}
    links = [(a, b) for a, x in rows for b, y in rows if (x ^ y).bit_count() <= 1]
    assert {i: low for i, low in _components([i for i, _ in rows], links).items() if i != low} == got


def test_embedding_links_match_brute_force(spark):
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((25, 16))
    vectors = [(centres[i % 25] + 0.12 * rng.standard_normal(16)).tolist() for i in range(400)] + [centres[0].tolist()] * 30
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] + [1.0] * 15]
    rows = [(i, v, 1) for i, v in enumerate(vectors + odd)]
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, copies int")
    got = {r.vec_id: (r.n_links, r.component_id) for r in embedding_dedup.embedding_groups(frame, leaf_rows=40).collect()}
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    np.fill_diagonal(near, False)
    assert set(got) == set(range(len(rows))) and all(got[i] == (0, i) for i in range(len(vectors), len(rows)))
    found = sum(got[i][0] for i in range(len(vectors)))
    assert 0.9 * near.sum() <= found <= near.sum()
    assert all(got[i][0] <= near[i].sum() for i in range(len(vectors)))
    assert embedding_dedup.embedding_groups(frame.limit(0)).count() == 0


def test_links_of_a_large_group_of_near_copies_are_found(spark):
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((1500, 32))
    vectors[:500] = vectors[0] + 0.3 * rng.standard_normal((500, 32))
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    expected = (unit @ unit.T >= 0.9).sum() - len(unit)
    frame = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id bigint, embedding array<double>")
    found = sum(r.n_links for r in embedding_dedup.embedding_groups(frame, leaf_rows=60).collect())
    assert expected > 100_000 and 0.9 * expected <= found <= expected


def test_shards_follow_weights_and_move_only_into_the_new_one(documents):
    rows = [(i, "x" * (i % 50)) for i in range(6000)] + [(None, None), (7, "again")]
    shards = sharding.even_tree()
    out = sharding.shard_documents(documents(rows), shards, sharding.with_new_region(shards), rows_per_block=100).collect()
    slots = collections.defaultdict(list)
    for r in out:
        slots[r.shard].append(r.slot)
        assert r.grown_shard in (r.shard, 8)
    assert len(out) == len(rows) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(abs(len(s) - 750) < 120 for s in slots.values())
    heavy = [s._replace(weight=3.0 if s.number == 0 else 1.0) for s in shards]
    heavier = sharding.shard_documents(documents(rows), heavy, shards).collect()
    assert 0.25 < sum(r.shard == 0 for r in heavier) / len(rows) < 0.35


def test_url_verdicts_match_brute_force(spark):
    rules = [("org", "/", "allow"), ("a.org", "/x", "block"), ("a.org", "/x/y", "allow"), ("org", "/x/yy", "block"), ("b.a.org", "/", "block")]
    rng = random.Random(9)
    urls = [f"http://{rng.choice(['A.org', 'b.a.ORG', 'c.b.a.org', 'xa.org', 'org', 'a.com'])}{rng.choice(['', '/', '/x', '/x/y?q', '/x/yy#f', '/X'])}" for _ in range(300)]
    rows = list(enumerate([*urls, None, "", "no-scheme", "://", "http://a.org?x/y"]))
    pages = spark.createDataFrame([(i, u, "own") for i, u in rows], "page_id bigint, url string, host string")
    got = url_rules.judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string"), lanes=3).collect()
    assert len(got) == len(rows)
    for r in got:
        fits = [(len(h + p), len(h), h + p, v) for h, p, v in rules if f".{r.host}".endswith(f".{h}") and r.path.startswith(p)]
        assert (r.rule, r.verdict) == (max(fits)[2:] if fits else (None, "allow")), r


def test_large_page_ids_come_back_exactly(spark):
    ids = [2**53 + 1, 2**63 - 1, None]
    pages = spark.createDataFrame([(i, "http://a.org/") for i in ids], "page_id bigint, url string")
    rules = spark.createDataFrame([("a.org", "/", "block")], "host string, path string, verdict string")
    assert {r.page_id for r in url_rules.judge_urls(pages, rules, lanes=1).collect()} == set(ids)


PAGE = """<html><head><title>t</title><style>p{{}}</style></head><body><nav><a href="/">Home</a></nav>
<div class="box">Follow our weekly letter</div><div class="text"><h1>Title {0}</h1><p>First &amp; <b>bold {0}<p>Second
  line {0}</div><div id="comments"><p>Nice one {0}!</p></div><script>var a = "</p>";</script><footer>&copy; us</footer>"""


def test_style_tree_finds_repeated_boxes(spark):
    rows = [(i, "https://Site.example/a", PAGE.format(i)) for i in range(40)]
    rows += [(50, "http://one.example/", "<article><p>Kept<aside>No</aside></article><p>Out"), (51, None, None), (52, "x", ""), (53, "x", "plain <")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    got = {r.page_id: r.text for r in site_style.extract_text(pages).collect()}
    assert all(got[i] == f"Title {i}\nFirst & bold {i}\nSecond line {i}" for i in range(40)), got[0]
    assert (got[50], got[51], got[52], got[53]) == ("Kept", "", "", "plain <")


def test_wrappers_named_like_noise_keep_their_text():
    def text(page):
        return site_style.main_text(site_style.read_page(page)[0], set())

    story = "<p>" + "A long story. " * 20 + "</p>"
    kept = ("A long story. " * 20).strip()
    comments = '<div id="comments"><article class="comment"><p>Nice!</p></article></div>'
    assert text(f'<div class="layout has-sidebar">{story}<div class="sidebar">More</div></div><footer>Us</footer>') == kept
    assert text(f'<article class="post comments-open">{story}</article>{comments}') == kept
    assert text(f'<div class="has-sidebar"><main>{story}{comments}</main></div>') == kept


def test_notices_repeated_inside_articles_are_cut(spark):
    page = "<article><p>Story {0} is told here at some length, unlike all others<div>Write to us</div><section><p>Thanks for reading</section></article>"
    copied = "<article><p>One article<p>that all pages copy</article>"
    rows = [(i, "http://a.example/", page.format(i)) for i in range(30)] + [(100 + i, "http://b.example/", copied) for i in range(30)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    got = {r.page_id: r.text for r in site_style.extract_text(pages).collect()}
    assert all(got[i] == f"Story {i} is told here at some length, unlike all others" for i in range(30)), got[0]
    assert all(got[100 + i] == "One article\nthat all pages copy" for i in range(30))


def test_unclosed_elements_and_links_lose_no_text():
    def text(page):
        return site_style.main_text(site_style.read_page(page)[0], set())

    assert text("<p>One<button>Go<p>Two") == "One Go\nTwo"
    assert text("<p>One<button>Go<p>Hidden<button>x</button><p>Two") == "One\nTwo"
    assert text("<p>One<svg><text>x</text></svg> and <select><option>y</select>two") == "One and two"
    assert text('<article><p>See <a class="related-link" href=x>this page</a> for more</p></article>') == "See this page for more"
    assert text("<ul><li><p>a<li>b</ul><dl><dt>c<dd>d<dt>e</dl>") == "a\nb\nc\nd\ne"
    assert text("<table><tr><td>f<td>g<tr><td>h<tbody><tr><td>i</table>") == "f g\nh\ni"


def test_long_and_deep_pages_need_little_memory():
    rows = "<article><table>" + "<tr><td>one<td>two" * 50_000 + "</table></article>"
    deep = "<article>" + "<div>x" * 20_000 + "</div>" * 20_000 + "<p>last</p></article>"
    for page, blocks in ((rows, 50_000), (deep, 20_001), ("<button>a" * 20_000, 1)):
        tracemalloc.start()
        found, _ = site_style.read_page(page)
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert len(found) == blocks and peak < 50_000_000
