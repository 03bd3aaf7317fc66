"""Byte-level BPE encoding with a memory-mapped lexicon of the corpus's frequent words."""

from __future__ import annotations

import gc
import heapq
import json
import re
import uuid
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmarket.llm.common import Scratch
from gridmarket.sources.store import shared_dir

# How byte-level tokenizers part a text into words before they merge.
_WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_SINGLE_SPACE = re.compile(r"(?<=\S) (?=\S)")
LEXICON_WORDS = 262_144
LONGEST_ENTRY = 32  # bytes of a lexicon word
REMEMBERED = 1_000_000  # words a task keeps the ids or counts of


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in vocabulary files: itself if printable, else one above 255."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """Tokens, merges and special strings of a byte-level BPE tokenizer."""

    def __init__(self, tokens: Sequence[bytes], merges: dict[tuple[int, int], tuple[int, int]], special: dict[str, int]):
        self.tokens, self.merges, self.special = tokens, merges, special
        self.of_byte = {t[0]: i for i, t in enumerate(tokens) if len(t) == 1}
        self._byte_ids = np.array([self.of_byte.get(b, 0) for b in range(256)], np.int32)
        # Merges by pair for searching, and the token each rank makes.
        table = np.array(sorted((a << 32 | b, rank) for (a, b), (rank, _) in merges.items()), np.int64).reshape(-1, 2)
        self._pairs, self._pair_ranks = np.ascontiguousarray(table[:, 0]), table[:, 1].astype(np.int32)
        self._merged = np.array([new for _, new in merges.values()], np.int32)

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        """From a tokenizer's JSON file on the caller's machine."""
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model, letters = spec["model"], _byte_letters()
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        tokens = [b""] * (max([*model["vocab"].values(), *special.values()]) + 1)
        for text, i in model["vocab"].items():
            tokens[i] = text.encode() if text in special else bytes(letters[c] for c in text)
        for text, i in special.items():
            tokens[i] = text.encode()
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        ids = model["vocab"]
        return cls(tokens, {(ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in enumerate(pairs)}, special)

    def merge(self, words: Sequence[bytes]) -> list[list[int]]:
        """Each word's ids: the pair of lowest rank is merged first, the leftmost of equals, until none is left."""
        out: list[list[int]] = [[]] * len(words)
        by_length: dict[int, list[int]] = defaultdict(list)
        for i, word in enumerate(words):
            by_length[len(word) if len(word) <= 64 else 0].append(i)
        for i in by_length.pop(0, ()):
            out[i] = self._merge_long([self.of_byte[b] for b in words[i]])
        for length, places in by_length.items():
            letters = np.frombuffer(b"".join([words[i] for i in places]), np.uint8).reshape(-1, length)
            for rows, ids in self._merge_rows(self._byte_ids[letters]):
                for row, found in zip(rows.tolist(), ids.tolist()):
                    out[places[row]] = found
        return out

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair; the number of merges if it has none."""
        key = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self._pairs, key), len(self._pairs) - 1)
        return np.where(self._pairs[at] == key, self._pair_ranks[at], len(self._pairs))

    def _merge_rows(self, ids: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Merge words of one length side by side; yields row numbers and ids of those that are done."""
        rows, none = np.arange(len(ids)), len(self._pairs)
        ranks = self._ranks(ids[:, :-1], ids[:, 1:])
        while ids.shape[1] > 1 and len(rows):
            at = ranks.argmin(axis=1)
            best = ranks[np.arange(len(rows)), at]
            done = best == none
            if done.any():
                yield rows[done], ids[done]
                rows, ids, ranks, at, best = (x[~done] for x in (rows, ids, ranks, at, best))
            # Each merge takes one place: what follows the pair moves up by one.
            every, places = np.arange(len(rows)), np.arange(ids.shape[1] - 1)
            ids = np.take_along_axis(ids, places + (places > at[:, None]), axis=1)
            ids[every, at] = self._merged[best]
            ranks = np.take_along_axis(ranks, places[:-1] + (places[:-1] >= at[:, None]), axis=1)
            for first in (at - 1, at):
                ok = (first >= 0) & (first < ids.shape[1] - 1)
                ranks[every[ok], first[ok]] = self._ranks(ids[every[ok], first[ok]], ids[every[ok], first[ok] + 1])
        yield rows, ids

    def _merge_long(self, ids: list[int]) -> list[int]:
        """The same merges from a queue, for words too long to look through for each merge."""
        after = [*range(1, len(ids)), -1]
        before = [*range(-1, len(ids) - 1)]
        queue = [(found[0], i, pair) for i, pair in enumerate(zip(ids, ids[1:])) if (found := self.merges.get(pair))]
        heapq.heapify(queue)
        while queue:
            _, i, pair = heapq.heappop(queue)
            j = after[i]
            if j < 0 or (ids[i], ids[j]) != pair:  # one of the two was merged meanwhile
                continue
            ids[i], ids[j], after[i] = self.merges[pair][1], -1, after[j]
            if after[i] >= 0:
                before[after[i]] = i
            for k in (before[i], i):
                if k >= 0 and after[k] >= 0 and (found := self.merges.get(new := (ids[k], ids[after[k]]))):
                    heapq.heappush(queue, (found[0], k, new))
        return [i for i in ids if i >= 0]


class Lexicon:
    """A minimal acyclic transducer from words to their ids.

    Words share prefixes and suffixes. Each edge carries how many entries are
    passed over by taking it; along a word's path these add up to its entry
    number, which gives its ids.
    """

    def __init__(self, edges: np.ndarray, targets: np.ndarray, skipped: np.ndarray, final: np.ndarray,
                 starts: np.ndarray, ids: np.ndarray):
        self.parts = (edges, targets, skipped, final, starts, ids)
        self.edges, self.targets, self.skipped, self.final, self.starts, self.ids = self.parts

    @classmethod
    def compile(cls, entries: dict[bytes, list[int]]) -> Lexicon:
        """From words of 1 to ``LONGEST_ENTRY`` bytes without zero bytes."""
        words = sorted(entries)
        states: dict[tuple, int] = {}
        sizes: list[int] = []  # words that can be completed from a state

        def state(low: int, high: int, depth: int) -> int:
            ends = low < high and len(words[low]) == depth
            at, out = low + ends, []
            while at < high:
                byte, end = words[at][depth], at
                while end < high and words[end][depth] == byte:
                    end += 1
                out.append((byte, state(at, end, depth + 1)))
                at = end
            key = (ends, *out)
            if key not in states:
                states[key] = len(states)
                sizes.append(ends + sum(sizes[t] for _, t in out))
            return states[key]

        root = state(0, len(words), 0)
        rows = []
        for (ends, *out), number in states.items():
            passed = int(ends)
            for byte, target in out:
                rows.append(((root - number) * 256 + byte, root - target, passed))
                passed += sizes[target]
        rows.sort()
        table = np.array(rows, np.int32).reshape(-1, 3)
        final = np.array([ends for ends, *_ in states], np.int32)[::-1]
        ids = [entries[w] for w in words]
        return cls(*(np.ascontiguousarray(table[:, i]) for i in range(3)), final,
                   np.cumsum([0, *map(len, ids)], dtype=np.int32), np.array([*chain.from_iterable(ids)], np.int32))

    def to_bytes(self) -> bytes:
        return b"".join([np.array([len(p) for p in self.parts], np.int32).tobytes(), *(p.astype(np.int32).tobytes() for p in self.parts)])

    @classmethod
    def open(cls, path: str) -> Lexicon:
        """Map a written lexicon into memory; the processes of a machine share its pages."""
        whole = np.memmap(path, np.int32, "r")
        return cls(*np.split(whole[6:], np.cumsum(whole[:5])))

    def find(self, words: Sequence[bytes]) -> list[list[int] | None]:
        """The ids of each word, or None for words that aren't in the lexicon."""
        fits = [0 < len(w) <= LONGEST_ENTRY and 0 not in w for w in words]
        text = np.array([w if ok else b"" for w, ok in zip(words, fits)], f"S{LONGEST_ENTRY}")
        text = text.view(np.uint8).reshape(-1, LONGEST_ENTRY)
        state, entry = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        alive = np.array(fits, bool) & (len(self.edges) > 0)
        for place in range(LONGEST_ENTRY):
            at = np.flatnonzero(alive & (text[:, place] > 0))
            if not len(at):
                break
            key = state[at] * 256 + text[at, place]
            edge = np.minimum(np.searchsorted(self.edges, key), len(self.edges) - 1)
            known = self.edges[edge] == key
            alive[at[~known]] = False
            at, edge = at[known], edge[known]
            entry[at] += self.skipped[edge]
            state[at] = self.targets[edge]
        alive &= self.final[state] > 0
        return [self.ids[self.starts[e]:self.starts[e + 1]].tolist() if ok else None
                for e, ok in zip(entry.tolist(), alive.tolist())]


def _spaced(piece: str) -> bool:
    return not piece or piece[0].isspace() or piece[-1].isspace()


class Encoder:
    """Encodes and decodes whole texts; what stands between two spaces is looked up once and remembered."""

    def __init__(self, vocabulary: Vocabulary, lexicon: Lexicon):
        self.vocabulary, self.lexicon = vocabulary, lexicon
        self._special = regex.compile("(" + "|".join(map(regex.escape, vocabulary.special)) + ")") if vocabulary.special else None
        self._known: dict[str, list[int]] = {}  # by piece, without the space before it
        self._words: dict[str, list[int]] = {}
        self._spaced: set[str] = set()  # the known pieces that are empty or have white space at an end

    def _pieces(self, text: str, unknown: set[str]) -> list[str]:
        """The text parted at single spaces between other characters, where words always part.

        Pieces without known ids are added to ``unknown``.
        """
        pieces = text.split(" ")
        found = set(pieces)
        new = found.difference(self._known)
        # Such pieces belong with their neighbours, known or not.
        if any(map(_spaced, new)) or not self._spaced.isdisjoint(found):
            pieces = _SINGLE_SPACE.split(text)
            new = set(pieces).difference(self._known)
        unknown |= new
        return pieces

    def _learn(self, pieces: set[str], starts: set[str]) -> None:
        """Remember the ids of pieces that follow a space, and of the words that texts start with."""
        parted = {p: _WORD.findall(" " + p) for p in pieces}
        new = [*{w for found in (*parted.values(), *map(_WORD.findall, starts)) for w in found}.difference(self._words)]
        raw = [w.encode() for w in new]
        self._words.update(zip(new, self.lexicon.find(raw)))
        unseen = [(w, r) for w, r in zip(new, raw) if self._words[w] is None]
        self._words.update(zip([w for w, _ in unseen], self.vocabulary.merge([r for _, r in unseen])))
        self._spaced.update(filter(_spaced, pieces))
        for piece, found in parted.items():
            self._known[piece] = self._words[found[0]] if len(found) == 1 else [i for w in found for i in self._words[w]]

    def encode(self, texts: Sequence[str]) -> list[list[int]]:
        """The ids of each text."""
        if len(self._known) > REMEMBERED:
            self._known, self._words, self._spaced = {}, {}, set()
        unknown: set[str] = set()
        # Every second part is a special string.
        parted = [[part if i % 2 else self._pieces(part, unknown) for i, part in enumerate(self._special.split(t) if self._special else [t])]
                  for t in texts]
        starts = {pieces[0] for parts in parted for pieces in parts[::2]}
        self._learn(unknown, starts)
        encoded = []
        for parts in parted:
            ids: list[int] = []
            for i, part in enumerate(parts):
                if i % 2:
                    ids.append(self.vocabulary.special[part])
                    continue
                for word in _WORD.findall(part[0]):
                    ids.extend(self._words[word])
                ids.extend(chain.from_iterable(map(self._known.__getitem__, part[1:])))
            encoded.append(ids)
        return encoded

    def decode(self, ids: Sequence[int]) -> str:
        return b"".join(map(self.vocabulary.tokens.__getitem__, ids)).decode("utf-8", "replace")


def frequent_words(docs: DataFrame, text_column: str, limit: int) -> list[str]:
    """Up to ``limit`` most frequent words between spaces, counted over all whole texts.

    Only words of letters are taken. Counts are summed in each task first. They
    are ranked by their logarithm in steps, and all words of a step are taken or
    none, so only the chosen words ever reach the driver.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def rows() -> pa.RecordBatch:
            kept = {w: n for w, n in counts.items() if w.isalpha() and len(w) < LONGEST_ENTRY}
            return pa.RecordBatch.from_arrays([pa.array(kept.keys(), pa.string()), pa.array(kept.values(), pa.int64())],
                                              names=["word", "n"])
        for batch in batches:
            for text in batch.column(0).to_pylist():
                counts.update(text.split(" ") if text else ())
                if len(counts) > REMEMBERED:
                    yield rows()
                    counts.clear()
        yield rows()

    scratch = Scratch(docs.sparkSession, "word-counts")
    totals = scratch.keep(
        docs.select(text_column).mapInArrow(count, "word string, n bigint").groupBy("word")
        .agg(F.floor(16 * F.log2(F.sum("n"))).alias("step")), "totals")
    taken, least = 0, None
    for row in sorted(totals.groupBy("step").count().collect(), reverse=True):
        taken += row["count"]
        if taken > limit:
            break
        least = row.step
    words = [] if least is None else [r.word for r in totals.where(F.col("step") >= least).select("word").collect()]
    scratch.drop("totals")
    return words


def _share(spark: SparkSession, lexicon: Lexicon) -> str:
    """Hand the lexicon to all executors, later ones included; the name to open it by."""
    name = f"lexicon-{uuid.uuid4().hex}"
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{shared_dir(spark)}/{name}")
    out = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path)
    out.write(lexicon.to_bytes())
    out.close()
    spark.sparkContext.addFile(path.toString())
    return name


def encode_documents(docs: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text",
                     lexicon_words: int = LEXICON_WORDS) -> DataFrame:
    """(id_column, ids, decoded), one row per input row.

    ``tokenizer`` is the path of a byte-level BPE tokenizer's JSON file on the
    caller's machine. ``ids`` are the tokens of the whole text, special strings
    in it being tokens of their own; ``decoded`` is the text made of them. The
    ``lexicon_words`` most frequent words of all texts are encoded once and
    compiled into a lexicon that executors map into memory; all other words are
    merged where they occur. The lexicon's size changes the speed only. Null
    and empty texts have no tokens. Other columns are ignored.
    """
    spark = docs.sparkSession
    vocabulary = Vocabulary.read(tokenizer)
    words = [w for word in frequent_words(docs, text_column, lexicon_words) if len(w := f" {word}".encode()) <= LONGEST_ENTRY]
    name = _share(spark, Lexicon.compile(dict(zip(words, vocabulary.merge(words)))))
    shipped = spark.sparkContext.broadcast((vocabulary.tokens, vocabulary.merges, vocabulary.special))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(Vocabulary(*shipped.value), Lexicon.open(SparkFiles.get(name)))
        # The remembered ids are many lists without cycles, which the collector would walk in vain.
        gc.disable()
        try:
            for batch in batches:
                for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                    ids = encoder.encode([t or "" for t in part.column(1).to_pylist()])
                    texts = pa.array([encoder.decode(i) for i in ids], pa.string())
                    lists = pa.array(ids, pa.list_(pa.int32()))
                    yield pa.RecordBatch.from_arrays([part.column(0), lists, texts], names=["id", "ids", "decoded"])
        finally:
            gc.enable()

    kind = docs.schema[id_column].dataType.simpleString()
    return (docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
            .mapInArrow(encode, f"id {kind}, ids array<int>, decoded string")
            .select(F.col("id").alias(id_column), "ids", "decoded"))
