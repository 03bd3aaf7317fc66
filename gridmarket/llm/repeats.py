"""Removal of passages that an earlier document already holds, by suffix trees in parts.

Every word of the corpus starts a suffix. Suffixes are dealt out by a prefix of
variable length: it ends at the first word that is rare enough for its group to
fit into memory. Each group is the subtree of the suffixes that begin with its
prefix, cut at the depth of the shortest repeat that counts. An internal node
that deep is a passage with several places; the places outside its first
document are removed, and where they overlap they join to maximal repeats.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmarket.llm.common import Scratch

# Suffixes that one group may hold, and frequent words that every task may know.
GROUP_SUFFIXES, FREQUENT_WORDS = 1 << 20, 1 << 20
# Suffixes that a task sorts at once, and bytes of text that it hashes at once.
CHUNK_WORDS, CHUNK_BYTES = 1 << 20, 1 << 20
# Least number of parts that groups and documents are dealt into; a prime, so that no pattern of ids favours one.
PARTS = 1021
# Words above this many bytes are hashed one by one.
LONG_WORD = 1 << 12

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
BYTE_WEIGHTS = np.cumprod(np.full(LONG_WORD, 0x9E3779B97F4A7C15, np.uint64))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly; equal numbers stay equal."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


def word_hashes(data: np.ndarray, text_starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(first byte, hash) of every word in ``data``, the bytes of texts that begin at ``text_starts``."""
    begins = ~SPACE[data]
    begins[1:] &= SPACE[data[:-1]]
    inside = text_starts[text_starts < len(data)]
    begins[inside] = ~SPACE[data[inside]]
    starts = np.flatnonzero(begins)
    hashes = np.empty(len(starts), np.uint64)
    done = 0
    while done < len(starts):
        upto = max(done + 1, int(np.searchsorted(starts, starts[done] + CHUNK_BYTES)))
        low, high = starts[done], starts[upto] if upto < len(starts) else len(data)
        block, first = data[low:high], starts[done:upto] - low
        size = np.diff(first, append=high - low)
        place = np.arange(len(block)) - np.repeat(first, size)
        terms = (block.astype(np.uint64) + np.uint64(1)) * BYTE_WEIGHTS[np.minimum(place, LONG_WORD - 1)]
        terms[SPACE[block]] = 0
        hashes[done:upto] = np.add.reduceat(terms, first)
        for i in np.flatnonzero(size > LONG_WORD):
            word = block[first[i]:first[i] + size[i]]
            blank = np.flatnonzero(SPACE[word])
            if (blank[0] if len(blank) else len(word)) > LONG_WORD:
                hashes[done + i] = xxhash.xxh3_64_intdigest(word[:blank[0]] if len(blank) else word)
        done = upto
    return starts, mixed(hashes)


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of a binary column without nulls, not copied."""
    width = np.int64 if pa.types.is_large_binary(column.type) else np.int32
    offsets = np.frombuffer(column.buffers()[1], width)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data is not None else np.empty(0, np.uint8)
    return data, offsets - offsets[0]


def batch_words(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first text, end text, row of each word, hash of each word) for runs of whole texts of bounded size."""
    data, offsets = text_buffers(column)
    first = 0
    while first < len(column):
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + 4 * CHUNK_BYTES)) - 1)
        cuts = offsets[first:end + 1] - offsets[first]
        starts, hashes = word_hashes(data[offsets[first]:offsets[end]], cuts[:-1])
        yield first, end, np.searchsorted(cuts, starts, side="right") - 1 + first, hashes
        first = end


def window_hashes(rows: np.ndarray, hashes: np.ndarray, words: int,
                  frequent: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first word, hash, hash of the group's prefix) of each window of ``words`` words inside one text."""
    count = max(len(hashes) - words + 1, 0)
    total, prefix = np.zeros(count, np.uint64), np.zeros(count, np.uint64)
    if frequent is not None:
        rare = np.ones(len(hashes), bool)
        if len(frequent):
            short = _short(hashes)
            rare = frequent[np.minimum(np.searchsorted(frequent, short), len(frequent) - 1)] != short
        going_on = np.ones(count, bool)
    weights = mixed(np.arange(1, words + 1, dtype=np.uint64)) | np.uint64(1)
    for i, weight in enumerate(weights):
        total += hashes[i:i + count] * weight
        if frequent is not None and going_on.any():
            prefix[going_on] = total[going_on]
            going_on &= ~rare[i:i + count]
    whole = np.flatnonzero(rows[:count] == rows[words - 1:words - 1 + count])
    return whole, mixed(total[whole]), mixed(prefix[whole])


def pack(hashes: np.ndarray, ids: np.ndarray) -> bytes:
    """Two columns of 64-bit numbers, the sorted ids as differences, byte by byte, so that equal high bytes compress."""
    steps = np.diff(ids.view(np.uint64), prepend=np.uint64(0))
    return np.concatenate([hashes, steps]).view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack(packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, ids) of ``pack``."""
    both = np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(8, -1).T).view(np.uint64).ravel()
    return both[:len(both) // 2], np.cumsum(both[len(both) // 2:]).view(np.int64)


def _first_and_later(hashes: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of each passage's smallest id, and of its other ids, each id once."""
    order = np.lexsort((ids, hashes))
    h, i = hashes[order], ids[order]
    new_hash = np.append(True, h[1:] != h[:-1])[:len(h)]
    new_id = new_hash | np.append(True, i[1:] != i[:-1])[:len(i)]
    return order[new_hash], order[new_id & (i != i[new_hash][np.cumsum(new_hash) - 1])]


def _dealt(parts: np.ndarray, hashes: np.ndarray, ids: np.ndarray, found: bool) -> pa.RecordBatch:
    """One row per part with its packed places."""
    order = np.lexsort((ids, parts))
    values, starts = np.unique(parts[order], return_index=True)
    packed = [pack(hashes[places], ids[places]) for places in np.split(order, starts[1:])] if len(values) else []
    return pa.RecordBatch.from_arrays(
        [pa.array(values.astype(np.int64)), pa.array(np.full(len(values), found)), pa.array(packed, pa.binary())],
        names=["part", "found", "places"])


def _short(hashes: np.ndarray) -> np.ndarray:
    """Half of a word's hash, by which words are counted; words that share it count as one."""
    return (hashes >> np.uint64(32)).astype(np.uint32)


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for *_, hashes in batch_words(batch.column("text")):
            words, counts = np.unique(_short(hashes), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int32)), pa.array(counts)], names=["word", "n"])


def repeated_places(texts: DataFrame, words: int, frequent: np.ndarray, parts: int) -> DataFrame:
    """(part, places): passages that also start in a document with a smaller id, dealt out by document.

    A passage of a hot group is sent on once per task and run of texts, not once
    per place: within those, all but its first document are already settled.
    """

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple[np.ndarray, ...]] = []

        def settled() -> Iterator[pa.RecordBatch]:
            hashes, ids, groups = (np.concatenate(c) for c in zip(*waiting))
            waiting.clear()
            first, later = _first_and_later(hashes, ids)
            yield _dealt((groups[first] % np.uint64(parts)).astype(np.int64), hashes[first], ids[first], False)
            yield _dealt(ids[later] % parts, hashes[later], ids[later], True)

        for batch in batches:
            ids = batch.column("id").to_numpy(zero_copy_only=False)
            for *_, rows, hashes in batch_words(batch.column("text")):
                at, passages, groups = window_hashes(rows, hashes, words, frequent)
                waiting.append((passages, ids[rows[at]], groups))
                if sum(len(w[0]) for w in waiting) >= CHUNK_WORDS:
                    yield from settled()
        if waiting:
            yield from settled()

    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, waiting = None, []

        def later_places() -> Iterator[pa.RecordBatch]:
            if waiting:
                hashes, ids = (np.concatenate(c) for c in zip(*waiting))
                waiting.clear()
                _, later = _first_and_later(hashes, ids)
                yield _dealt(ids[later] % parts, hashes[later], ids[later], True).drop_columns("found")

        for batch in batches:
            settled = batch.filter(batch.column("found"))
            if len(settled):
                yield settled.drop_columns("found")
            for at, found, places in zip(*(batch.column(c) for c in ("part", "found", "places"))):
                if found.as_py():
                    continue
                if at.as_py() != part:
                    yield from later_places()
                    part = at.as_py()
                waiting.append(unpack(places.as_py()))
        yield from later_places()

    dealt = texts.where("id is not null").mapInArrow(suffixes, "part bigint, found boolean, places binary")
    return dealt.repartition("part").sortWithinPartitions("part").mapInArrow(nodes, "part bigint, places binary")


def _runs(removed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.flatnonzero(np.diff(removed.astype(np.int8), prepend=0, append=0))
    return edges[::2], edges[1::2]


def _place_keys(hashes: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """One number for each passage and document."""
    return mixed(hashes + mixed(ids.view(np.uint64)))


def _runs(removed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values."""
    edges = np.flatnonzero(np.diff(removed.astype(np.int8), prepend=0, append=0))
    return edges[::2], edges[1::2]


def _without_places(rows: pa.RecordBatch, known: np.ndarray, words: int) -> pa.RecordBatch:
    """Texts without the words of the passages in ``known`` (sorted keys)."""
    ids, texts = rows.column("id"), rows.column("text")
    numbers, has_id = ids.fill_null(0).to_numpy(zero_copy_only=False), ids.is_valid().to_numpy(zero_copy_only=False)
    kept, n_words, n_runs, run_starts, run_ends = [], [], [], [], []
    for first, end, row_of, hashes in batch_words(texts):
        depth = np.zeros(len(hashes) + 1, np.int64)
        if len(known):
            at, passages, _ = window_hashes(row_of, hashes, words)
            keys = _place_keys(passages, numbers[row_of[at]])
            hit = known[np.minimum(np.searchsorted(known, keys), len(known) - 1)] == keys
            at = at[hit & has_id[row_of[at]]]
            depth[at] += 1
            depth[at + words] -= 1
        removed = np.cumsum(depth)[:-1] > 0
        bounds = np.searchsorted(row_of, np.arange(first, end + 1))
        for row, low, high in zip(range(first, end), bounds[:-1], bounds[1:]):
            found = texts[row].as_py().split()
            starts, ends = _runs(removed[low:high])
            stay = [found[a:b] for a, b in zip((0, *ends), (*starts, len(found)))]
            kept.append(b" ".join(chain.from_iterable(stay)))
            n_words.append(len(found))
            n_runs.append(len(starts))
            run_starts.append(starts)
            run_ends.append(ends)
    runs = pa.StructArray.from_arrays([pa.array(np.concatenate(r).astype(np.int32)) for r in (run_starts, run_ends)],
                                      names=["start", "end"])
    offsets = pa.array(np.append(0, np.cumsum(n_runs)).astype(np.int32))
    return pa.RecordBatch.from_arrays([ids, pa.array(kept, pa.binary()), pa.array(n_words, pa.int64()),
                                       pa.ListArray.from_arrays(offsets, runs)], names=["id", "text", "n_words", "removed"])


def remove_repeats(docs: DataFrame, words: int = 13, id_column: str = "doc_id", text_column: str = "text",
                   group_suffixes: int = GROUP_SUFFIXES) -> DataFrame:
    """(id_column, text, n_words, removed), one row per input row, without passages of earlier documents.

    A passage of ``words`` words is removed where the same words also start in
    a document with a smaller id. Passages are judged on the input, not on what
    is left. ``text`` holds the words that stay, joined by one space, and
    ``removed`` the maximal runs of removed words (``start`` to ``end``, counted
    from 0, end exclusive).

    Null texts count as empty. Ids are whole numbers; rows with a null id keep
    their text and are no earlier document to others. Rows that share an id are
    judged alike against smaller ids and not against each other. Other columns
    are ignored; an empty table gives an empty result.

    Passages are compared by 64-bit hashes. Texts cross the cluster once, to
    meet the places found in them.
    """
    scratch = Scratch(docs.sparkSession, "repeats")
    texts = docs.select(F.col(id_column).cast("bigint").alias("id"),
                        F.coalesce(F.col(text_column).cast("binary"), F.lit(b"")).alias("text"))
    counts = scratch.keep(texts.select("text").mapInArrow(_word_counts, "word int, n bigint")
                          .groupBy("word").agg(F.sum("n").alias("n")), "words")
    total = counts.agg(F.sum("n")).first()[0] or 0
    # At most total / limit words are that frequent, so the list stays bounded.
    limit = max(group_suffixes, total // FREQUENT_WORDS)
    frequent = np.sort(np.array([r.word for r in counts.where(F.col("n") > limit).select("word").collect()],
                                np.int32).view(np.uint32))
    scratch.drop("words")
    parts = max(PARTS, total // group_suffixes | 1)
    places = repeated_places(texts, words, frequent, parts)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, waiting, known = None, [], np.empty(0, np.uint64)
        for batch in batches:
            part_of = batch.column("part").to_numpy(zero_copy_only=False)
            starts = np.flatnonzero(part_of[1:] != part_of[:-1]) + 1
            for low, high in zip((0, *starts), (*starts, len(part_of))):
                if low == high:
                    continue
                if part_of[low] != part:
                    part, waiting, known = part_of[low], [], np.empty(0, np.uint64)
                rows = batch.slice(low, high - low)
                found = rows.column("places").drop_null()  # they come before the texts of their part
                waiting += [_place_keys(*unpack(p.as_py())) for p in found]
                if len(found) < len(rows):
                    if waiting:
                        known, waiting = np.sort(np.concatenate([known, *waiting])), []
                    yield _without_places(rows.slice(len(found)), known, words)

    part_of_id = F.pmod(F.coalesce("id", F.xxhash64("text")), F.lit(parts)).alias("part")
    both = (places.select("part", F.lit(None).cast("bigint").alias("id"), F.lit(None).cast("binary").alias("text"), "places")
            .unionByName(texts.select(part_of_id, "id", "text", F.lit(None).cast("binary").alias("places"))))
    kept = (both.repartition("part").sortWithinPartitions("part", F.col("text").isNotNull())
            .mapInArrow(cut, "id bigint, text binary, n_words bigint, removed array<struct<start:int,end:int>>"))
    return kept.select(F.col("id").alias(id_column), F.col("text").cast("string").alias("text"), "n_words", "removed")
