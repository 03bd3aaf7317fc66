"""Repeat removal, dataset manifests and vector codes against plain versions of their rules."""

from __future__ import annotations

import math
import random
import re
import zlib
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridmarket.llm import queries, vector_codes
from gridmarket.llm.manifest import dataset_manifest, field, fold, leaf_digest
from gridmarket.llm.repeats import remove_repeats, word_hashes

WORD = re.compile(r"[^\x20\x09-\x0D]+")
digest = lambda *parts: sha256("".join(parts).encode()).hexdigest()


def without_repeats(rows, words):
    """[(id, number of words, words that stay)] by looking every window up in a dictionary."""
    split = [WORD.findall(text or "") for _, text in rows]
    first = {}
    for (i, _), found in zip(rows, split):
        for at in range(len(found) - words + 1 if i is not None else 0):
            window = tuple(found[at:at + words])
            first[window] = min(first.get(window, i), i)
    kept = []
    for (i, _), found in zip(rows, split):
        gone = set()
        for at in range(len(found) - words + 1 if i is not None else 0):
            if first[tuple(found[at:at + words])] < i:
                gone |= set(range(at, at + words))
        kept.append((i, len(found), " ".join(w for k, w in enumerate(found) if k not in gone)))
    return sorted(kept, key=str)


@pytest.mark.parametrize("group_suffixes", [1 << 20, 40])
def test_repeats_match_a_dictionary_of_windows(spark, group_suffixes):
    chance = random.Random(5)
    words = ["the", "of", "and", *(f"w{i}" for i in range(40)), "straße", "x" * 9000, "x" * 8999 + "y"]
    passage = " ".join(chance.choices(words, k=30))
    rows = [(i, " \t".join(chance.choices(words, weights=[60, 40, 20, *[1] * 43], k=chance.randint(0, 60)))) for i in range(60)]
    rows += [(100 + i, f"a{i} {passage}\n{passage} b{i}") for i in range(5)]
    rows += [(7, passage), (7, passage), (7, "of " + passage), (None, passage), (-3, None), (-4, ""), (-5, " \n"), (3, passage)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("part", F.lit("x")).withColumn("places", F.lit(1))
    got = remove_repeats(docs.repartition(3), words=4, group_suffixes=group_suffixes).collect()
    assert sorted(((r.doc_id, r.n_words, r.text) for r in got), key=str) == without_repeats(rows, 4)
    for r in got:
        assert r.n_words - len(r.text.split()) == sum(run.end - run.start for run in r.removed)
    assert remove_repeats(docs.limit(0)).count() == 0


def test_words_of_neighbouring_texts_stay_apart():
    data = np.frombuffer("ab cdef\x85g".encode("latin-1"), np.uint8)
    starts, hashes = word_hashes(data, np.array([0, 5, 5]))
    assert starts.tolist() == [0, 3, 5]
    assert len(set(hashes.tolist())) == 3


def test_repeats_of_the_odd_table(spark, odd_dir, odd_docs):
    rows = [(r.doc_id, r.text) for r in odd_docs.select("doc_id", "text").collect()]
    expected = [(i, n, n - len(text.split()), sha256(text.encode()).hexdigest()) for i, n, text in without_repeats(rows, 13)]
    assert sorted(map(tuple, queries.unrepeated_documents(spark, odd_dir).collect())) == sorted(expected)


def plain_tree(leaves, fanout):
    """(root, siblings of each leaf) of one tree."""
    proofs, nodes = [[] for _ in leaves], [(leaf, [i]) for i, leaf in enumerate(leaves)]
    while len(nodes) > 1:
        parents = []
        for start in range(0, len(nodes), fanout):
            run = nodes[start:start + fanout]
            for k, (_, below) in enumerate(run):
                for leaf in below:
                    proofs[leaf] += [other for j, (other, _) in enumerate(run) if j != k]
            parents.append((digest(*(node for node, _ in run)), [leaf for _, below in run for leaf in below]))
        nodes = parents
    return nodes[0][0], proofs


def plain_manifest(rows, fanout):
    """Sorted (source, id, leaf, subroot, root, digest of the proof) from rows of source, id and leaf."""
    trees = {}
    for source, i, leaf in rows:
        trees.setdefault(source, []).append((i is not None, i or 0, leaf))
    order = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    built = {s: plain_tree([leaf for *_, leaf in sorted(trees[s])], fanout) for s in order}
    root, above = plain_tree([built[s][0] for s in order], fanout)
    return sorted(((s, i if known else None, leaf, built[s][0], root, digest(*proof, *above[k]))
                   for k, s in enumerate(order) for (known, i, leaf), proof in zip(sorted(trees[s]), built[s][1])), key=str)


@pytest.mark.parametrize("fanout, levels", [(2, 1), (3, 1), (16, 3)])
def test_manifest_matches_plain_trees(spark, fanout, levels):
    sizes = {None: 3, "": 1, "a": 53, "b": 28, "é": 9, "Z": 2}
    rows = [(s, i if i else None, digest(str(s), str(i))) for s, n in sizes.items() for i in range(n)]
    rows += [rows[10], rows[10]]
    records = spark.createDataFrame(rows, "source string, id bigint, digest string").withColumn("tree", F.lit("kept"))
    got = dataset_manifest(records.repartition(4), fanout=fanout, levels=levels)
    siblings = F.flatten(F.transform("proof", lambda s: F.array(s["before"], s["after"])))
    found = got.select("source", "id", "digest", "subroot", "root", F.sha2(F.array_join(siblings, ""), 256),
                       "tree", (fold(F.col("digest"), F.col("proof")) == F.col("root")).alias("proven")).collect()
    assert sorted((tuple(r)[:6] for r in found), key=str) == plain_manifest(rows, fanout)
    assert all(r.proven and r.tree == "kept" for r in found)
    assert dataset_manifest(records.limit(0)).count() == 0


def test_manifest_finds_tampered_documents(spark, odd_dir, odd_docs):
    text = {r.doc_id: r.text for r in odd_docs.collect()}
    plain = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaves = {r.doc_id: digest(*map(plain, (r.doc_id, r.source, r.lang, r.n_chars, r.text))) for r in odd_docs.collect()}
    rows = queries.document_manifest(spark, odd_dir).collect()
    assert {r.doc_id: r.leaf for r in rows} == leaves and len(rows) == len(text)
    for r in rows:
        tampered = zlib.crc32(str(r.doc_id).encode()) % 5 == 0 and re.search("[A-Z]", text[r.doc_id] or "") is not None
        assert r.verified != tampered


def plain_codes(rows, parts, entries, rounds):
    """Sorted (id, codes, error) by comparing every part with every entry."""
    kept = sorted((i, v) for i, v, _ in rows if i is not None and v and all(x is not None and math.isfinite(x) for x in v))
    whole = [[math.floor(256 * x) for x in v] for _, v in kept]
    width = len(whole[0]) // parts
    split = [[v[p * width:(p + 1) * width] for p in range(parts)] for v in whole]
    books = [[v[p] for v in split[:entries]] for p in range(parts)]
    nearest = lambda x, book: min((sum((a - b) ** 2 for a, b in zip(x, e)), k) for k, e in enumerate(book))
    for _ in range(rounds):
        for p, book in enumerate(books):
            groups = {}
            for v in split:
                groups.setdefault(nearest(v[p], book)[1], []).append(v[p])
            for k, members in groups.items():
                book[k] = [sum(c) // len(members) for c in zip(*members)]
    found = [[nearest(v[p], books[p]) for p in range(parts)] for v in split]
    return sorted((i, [k for _, k in f], sum(d for d, _ in f)) for (i, _), f in zip(kept, found)), books


def test_vector_codes_match_full_comparison(spark):
    chance = random.Random(3)
    rows = [(i, [round(chance.gauss(0, 0.2), 2) for _ in range(8)], i % 3 or None) for i in range(120)]
    rows += [(5, rows[5][1], 2), (200, None, 1), (201, [0.1] * 7 + [None], 1), (202, [0.1] * 7 + [math.nan], 1),
             (203, [math.inf] + [0.1] * 7, 1), (None, [0.1] * 8, 1), (204, [-0.001] * 8, None), (205, [], 1)]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int").withColumn("codes", F.lit(1))
    codes, books = vector_codes.compress_vectors(vectors.repartition(3), parts=4, entries=10, rounds=2)
    expected, expected_books = plain_codes([(i, v and [None if x is None else float(np.float32(x)) for x in v], l) for i, v, l in rows], 4, 10, 2)
    assert sorted((r.vec_id, r.codes, r.error) for r in codes.collect()) == expected
    assert books.tolist() == expected_books
    assert vector_codes.compress_vectors(vectors.limit(0))[0].count() == 0


def test_pivots_spare_most_distances():
    values = np.random.default_rng(1).integers(-200, 200, (500, 4, 4))
    book = vector_codes.Codebook(np.ascontiguousarray(values[:64].transpose(1, 0, 2)), np.ascontiguousarray(values[:4].transpose(1, 0, 2)))
    index, best, computed = vector_codes.nearest_entries(values, vector_codes.pivot_distances(values, book.pivots), book)
    full = ((values[:, :, None, :] - book.entries[None]) ** 2).sum(axis=3)
    assert (index == full.argmin(axis=2)).all() and (best == full.min(axis=2)).all()
    assert computed < full.size / 3


def test_code_query_counts_labels_together(spark, odd_dir):
    rows = queries.vector_codes(spark, odd_dir).join(
        spark.read.parquet(f"{odd_dir}/embeddings.parquet").select("vec_id", "label"), "vec_id").collect()
    totals = {}
    for r in rows:
        totals[r.label] = totals.get(r.label, 0) + r.error
        assert re.fullmatch(r"([0-3][0-9a-f]){16}", r.code)
    assert all(r.label_error == totals[r.label] for r in rows) and rows
