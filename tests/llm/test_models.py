"""Tokens, page texts, quality scores, benchmark leaks and the pipeline."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from gridmarket.llm.bpe import Encoder, Lexicon, Vocabulary, encode_documents
from gridmarket.llm.contamination import ItemMatcher, drop_contaminated, find_benchmark_items, normal_form
from gridmarket.llm.quality_model import FEATURES, score_quality, text_features


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_encoder_equals_the_tokenizer(tokenizer):
    exact, vocabulary, chance = Tokenizer.from_file(tokenizer), Vocabulary.read(tokenizer), random.Random(1)
    words = [b" the", b" then", b" of", b"a", b" often", b" hen"]
    encoder = Encoder(vocabulary, Lexicon.compile(dict(zip(words, vocabulary.merge(words)))))
    letters = [*"abct 's’é\n\t\r\x1c\x85\xa0　漢字1²½!?#'re'll \0🙂    ", "<|endoftext|>", " the", "  ", " a "]
    texts = ["".join(chance.choices(letters, k=chance.randrange(30))) for _ in range(5000)] + ["etaoin" * 200]
    ids = encoder.encode(texts)
    assert ids == [exact.encode(t, add_special_tokens=False).ids for t in texts]
    assert [encoder.decode(i) for i in ids] == [exact.decode(i, skip_special_tokens=False) for i in ids]


def test_runs_of_spaces_stay_whole_after_an_empty_text():
    tokens = [b" ", b"a", b"  "]
    encoder = Encoder(Vocabulary(tokens, {(0, 0): (0, 2)}, {}), Lexicon.compile({}))
    assert [encoder.encode([t])[0] for t in ("", " ", "a   a", "   ")] == [[], [0], [1, 2, 0, 1], [2, 0]]


def test_lexicon_finds_its_words_only():
    entries = {w.encode(): [i, i + 1][: 1 + i % 2] for i, w in enumerate(["a", "ab", "cab", "cable", "table", "tab", "é"])}
    lexicon = Lexicon.compile(entries)
    others = [b"", b"b", b"ca", b"tables", b"x" * 40, b"a\0"]
    assert lexicon.find([*entries, *others]) == [*entries.values(), *[None] * len(others)]
    assert Lexicon.compile({}).find([b"a"]) == [None]


def test_encoded_documents(spark, odd_docs, tokenizer):
    exact = Tokenizer.from_file(tokenizer)
    texts = {(r.doc_id, r.text or "") for r in odd_docs.collect()}
    rows = encode_documents(odd_docs.withColumn("ids", F.lit(1)), tokenizer, lexicon_words=50).collect()
    assert len(rows) == odd_docs.count() and {(r.doc_id, r.decoded) for r in rows} == texts
    assert all(r.ids == exact.encode(r.decoded, add_special_tokens=False).ids for r in rows)
    assert encode_documents(odd_docs.limit(0), tokenizer).count() == 0


def least_edits(pattern, text):
    before, best = list(range(len(pattern) + 1)), len(pattern)
    for char in text:
        now = [0]
        for i, p in enumerate(pattern):
            now.append(min(before[i] + (p != char), before[i + 1] + 1, now[-1] + 1))
        before, best = now, min(best, now[-1])
    return best


def test_items_are_found_within_the_error_budget():
    chance = random.Random(2)
    words = ["".join(chance.choices("abcdefghij", k=chance.randint(2, 8))) for _ in range(60)]
    for _ in range(150):
        items = [" ".join(chance.choices(words, k=chance.randint(8, 25))) for _ in range(3)]
        matcher, edited = ItemMatcher(items, 0.05), [*chance.choice(items)]
        for _ in range(chance.randint(0, 9)):
            edited[chance.randrange(len(edited))] = chance.choice(["x", "", "yz"])
        text = " ".join(chance.choices(words, k=20)) + "  " + "".join(edited).upper() + ", " + " ".join(chance.choices(words, k=9))
        hits = matcher.find(text)
        for i, item in enumerate(items):
            best = least_edits(item, normal_form(text))
            assert min((h.distance for h in hits if h.item == i), default=None) == (best if best <= matcher.budgets[i] else None)
        assert bool(matcher.find(text, first_only=True)) == bool(hits)


def test_leaks(spark, make_docs):
    item = "The quick brown fox jumps over the lazy dog while seven wizards watch"
    items = spark.createDataFrame([(1, item), (2, None), (3, "short"), (1, item)], "item_id int, text string")
    docs = make_docs([f"é. {item}!", item.replace("lazy", "lazzy").lower(), "the quick brown fox", None, "", "Too SHORT!", "shorter", "resort"])
    found = find_benchmark_items(docs, items).collect()
    assert sorted((r.doc_id, r.item_id, r.distance, r.start, r.end) for r in found) == [(0, 1, 0, 3, 3 + len(item)), (1, 1, 1, 0, len(item) + 1), (5, 3, 0, 4, 9)]
    assert sorted(r.doc_id for r in drop_contaminated(docs, items).collect()) == [2, 3, 4, 6, 7]
    assert find_benchmark_items(docs, items.limit(0)).count() == 0 and drop_contaminated(docs, items.limit(0)).count() == 8


def test_top_word_counts_the_whole_text():
    top = lambda text: text_features(text)[FEATURES.index("top_word")]
    words = [f"w{i}" for i in range(100)]
    assert top(" ".join(words + ["spam"] * 300)) == 0.75 and top(" ".join(words[:60] + ["spam"] * 20)) == 0.25
    assert top("one") == 1 and top("") == top(None) == 0


def test_quality_scores_hold_on_unseen_documents(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.01/{t}.parquet") for t in ("documents", "labels"))
    rows = score_quality(docs, labels).join(labels, "doc_id").where("held_out").collect()
    assert len(rows) > 50 and sum((r.score >= 0.3) == (r.quality == 1) for r in rows) / len(rows) > 0.9


def test_scores_of_odd_documents(spark, odd_docs, odd_dir):
    labels = spark.read.parquet(f"{odd_dir}/labels.parquet")
    rows = score_quality(odd_docs, labels).collect()
    assert len(rows) == odd_docs.count() and all(0 <= r.score <= 1 for r in rows)
    assert {r.score for r in score_quality(odd_docs, labels.limit(0)).collect()} == {0.5}


def test_pipeline_on_odd_documents(spark, odd_dir, odd_docs):
    docs = odd_docs
    for _, step in corpus_pipeline.STAGES[:-1]:
        docs = step(spark, docs, odd_dir)
        assert docs.columns == odd_docs.columns
    assert corpus_pipeline.run(spark, odd_dir).count() == docs.count() > 0
