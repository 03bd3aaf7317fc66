"""Components, near duplicates, shards and url verdicts against brute force."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict
from itertools import combinations
from urllib.parse import urljoin

import pytest
import xxhash
from pyspark.sql import functions as F

from gridmarket.llm import simhash
from gridmarket.llm.common import Scratch
from gridmarket.llm.components import connected_components
from gridmarket.llm.sharding import shard_of, shards_by_bytes
from gridmarket.llm.url_rules import UrlRule, judge_urls, page_links, resolve_url


def components(nodes, links):
    root = {n: n for n in nodes}
    def find(n):
        while root[n] != n:
            n = root[n]
        return n
    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_connected_components(spark):
    chance = random.Random(5)
    links = [(i, i + 1) for i in range(100, 140)] + [(200, i) for i in range(201, 260)] + [
        (chance.randrange(90), chance.randrange(90)) for _ in range(60)] + [(3, 3)]
    nodes = {n for a, b in links for n in (a, b) if a != b}
    rows = spark.createDataFrame([*links, *links[:5], (None, 1), (1, None)], "a bigint, b bigint")
    found = [tuple(r) for r in connected_components(rows, Scratch(spark, "test"), "a", "b").collect()]
    assert len(found) == len(nodes)
    assert dict(found) == components(nodes, [x for x in links if x[0] != x[1]])
    assert connected_components(rows.limit(0), Scratch(spark, "test"), "a", "b").count() == 0


def fingerprint(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    width = min(4, len(words))
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + width]), 42) for i in range(len(words) - width + 1)]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_index_sets_cover_every_near_pair():
    for distance in range(8):
        sets = simhash.index_positions(distance)
        assert all(any(set(s) <= set(same) for s in sets) for same in combinations(range(8), 8 - distance))


@pytest.mark.parametrize("block", [2048, 3])
def test_near_links_find_every_pair(spark, monkeypatch, block):
    monkeypatch.setattr(simhash, "BLOCK_ROWS", block)
    chance = random.Random(7)
    prints = {0}
    for _ in range(25):
        start = chance.getrandbits(64)
        prints |= {start, *(start ^ sum(1 << b for b in chance.sample(range(64), k)) for k in (1, 3, 4, 5, 6))}
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    links = simhash.near_links(spark.createDataFrame([(p,) for p in signed], "fingerprint bigint"), Scratch(spark, "test"))
    near = [(a, b) for a, b in combinations(signed, 2) if ((a ^ b) & (1 << 64) - 1).bit_count() <= 4]
    assert components(signed, [tuple(r) for r in links.collect()]) == components(signed, near)


def test_near_duplicate_groups(spark, make_docs, odd_docs):
    base = " ".join(f"w{i}" for i in range(300))
    texts = [base, "other words stand here", base + " more", None, "", " \n", base, "Other WORDS stand here", "one"]
    docs = make_docs(texts, [7, 5, 3, 9, 8, 11, 7, 6, 20]).withColumn("id_key", F.lit(1)).withColumn("root", F.lit(1))
    rows = simhash.near_duplicate_groups(docs).collect()
    assert Counter((r.doc_id, r.fingerprint % (1 << 64)) for r in rows) == Counter(
        (i, fingerprint(t)) for i, t in zip([7, 5, 3, 9, 8, 11, 7, 6, 20], texts))
    assert {r.doc_id: r.component_id for r in rows} == {7: 3, 3: 3, 5: 5, 6: 5, 9: 8, 8: 8, 11: 8, 20: 20}
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [3, 5, 8, 20]
    odd = simhash.near_duplicate_groups(odd_docs).collect()
    assert len(odd) == odd_docs.count()
    assert simhash.drop_near_duplicates(odd_docs).count() == len({r.root for r in odd})
    assert simhash.drop_near_duplicates(docs.limit(0)).count() == 0


def test_shards(spark, make_docs, odd_docs):
    for docs, shards in ((odd_docs, 8), (make_docs(["a", None, "", "é" * 40]), 3), (odd_docs.limit(0), 4)):
        texts = sorted((r.doc_id is not None, r.doc_id or 0, len((r.text or "").encode()) + 1) for r in docs.collect())
        rows = shards_by_bytes(docs, shards).collect()
        assert Counter((r.doc_id, r.size, r.text_crc32) for r in rows) == Counter(
            (r.doc_id, len((r.text or "").encode()) + 1, zlib.crc32((r.text or "").encode())) for r in docs.collect())
        by_shard = defaultdict(list)
        for r in sorted(rows, key=lambda r: (r.shard, r.slot)):
            by_shard[r.shard].append(r)
        order = [r.doc_id for s in sorted(by_shard) for r in by_shard[s]]
        assert order == [i if known else None for known, i, _ in texts]
        for rs in by_shard.values():
            assert [r.slot for r in rs] == list(range(len(rs)))
        if rows:
            target, largest = sum(r.size for r in rows) / shards, max(r.size for r in rows)
            assert all(abs(sum(r.size for r in by_shard[s]) - target) <= largest for s in range(shards))


def test_a_tiny_last_row_stays_in_the_last_shard(spark):
    rows = [(total - size, size, total) for total in (10**4, 3 * 10**10, 10**18) for size in (1, 1565)] + [(0, 1, 10**18)]
    found = spark.createDataFrame(rows, "before bigint, size bigint, total bigint").select(
        shard_of(F.col("before"), F.col("size"), F.col("total"), 8).alias("shard")).collect()
    assert [r.shard for r in found] == [(2 * b + s) * 8 // (2 * t) for b, s, t in rows] == [7] * 6 + [0]


def test_url_verdicts_pass_through_aliases(spark):
    rules = [UrlRule("block", "bad.org/"), UrlRule("allow", "good.org/"), UrlRule("block", "good.org/x/")]
    urls = ["http://bad.org/1", "https://a.net/1?utm_source=feed", "https://b.net/1", "http://c.net/1", "http://WWW.Good.org/x/2",
            "http://good.org/1", "ftp://d.net", None, "no address", "https://a.net/1#top"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string").withColumn("node", F.lit("x"))
    links = spark.createDataFrame(
        [("http://bad.org/1", "http://a.net/1"), ("http://a.net/1", "http://e.net/"), ("http://bad.org/1", "http://b.net/2"),
         ("http://c.net/1", "http://bad.org/9"), ("http://c.net/1", "http://good.org/3"), (None, "http://d.net")], "source string, target string")
    found = {r.page_id: r for r in judge_urls(pages, links, rules).collect()}
    assert [found[i].verdict for i in range(10)] == ["block", "block", "allow", "allow", "block", "allow", "allow", "allow", "allow", "block"]
    assert [i for i in found if found[i].inherited] and found[3].inherited and not found[2].inherited
    assert (found[4].host, found[4].path, found[4].rule) == ("www.good.org", "/x/2", "good.org/x/")
    assert (found[6].host, found[6].path, found[7].host, found[8].path) == ("d.net", "", "", "")
    assert judge_urls(pages.limit(0), links.limit(0), rules).count() == 0


def test_page_links(spark):
    html = ['<head><link href="/a" rel=canonical></head>', "<META HTTP-EQUIV=refresh content='0; URL=https://x.org/b'>", None, "canonical"]
    pages = spark.createDataFrame([(f"http://h.org/{i}", h) for i, h in enumerate(html)], "url string, html string")
    assert {tuple(r) for r in page_links(pages).collect()} == {("http://h.org/0", "http://h.org/a"), ("http://h.org/1", "https://x.org/b")}


def test_link_targets_are_resolved_like_a_browser_does(spark):
    pages = ["http://h.org", "https://h.org/a/b.html?x=1", "http://h.org/a/b/"]
    targets = ["c.html", "./c", "../c", "../../../c/./d", "/c/../d", "//i.org/c", "?y=2", "http://i.org/a/c?z=..", "c?d=/../e"]
    rows = spark.createDataFrame([(p, t) for p in pages for t in targets], "page string, target string")
    for r in rows.withColumn("full", resolve_url(F.col("page"), F.col("target"))).collect():
        assert r.full.rstrip("/") == urljoin(r.page, r.target).rstrip("/"), r


def test_only_true_aliases_are_blocked(spark):
    link = '<link rel="canonical" href="{}">'
    rows = [("http://bad.org/x", link.format("index.html")), ("http://fine.org/x", link.format("index.html")),
            ("http://one.net/", link.format("http://BAD.org/Y")), ("http://Two.net/?a=1&b=2", ""),
            ("http://bad.org/z", link.format("http://two.net/?a=1&amp;b=2")), ("no address", link.format("http://bad.org/x"))]
    pages = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "page_id int, url string, html string")
    found = {r.page_id: r.verdict for r in judge_urls(pages, page_links(pages), [UrlRule("block", "bad.org/")]).collect()}
    assert [found[i] for i in range(6)] == ["block", "allow", "block", "block", "block", "allow"]
