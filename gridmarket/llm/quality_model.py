"""A generalised additive model with pairwise interactions that scores text quality."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmarket.llm.common import Scratch

FEATURES = ("log_words", "word_length", "distinct_words", "top_word", "long_words", "words_per_line", "dup_lines", "upper",
            "digits", "stops", "marks", "symbols", "other_ascii", "non_ascii")
BINS, COARSE_BINS = 32, 8
SAMPLE_ROWS = 100_000


def text_features(text: str | None) -> list[float]:
    """Shape of a whole text: word, line and character statistics in the order of ``FEATURES``."""
    data = (text or "").encode("utf-8", "replace")
    words = data.split()
    n = max(len(words), 1)
    lines = [line for line in data.split(b"\n") if line.strip()]
    chars = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    size = max(int(chars[33:].sum()), 1)
    share = lambda letters: float(chars[np.frombuffer(letters, np.uint8)].sum()) / size
    counts = Counter(words)
    return [float(np.log1p(len(words))), size / n, len(counts) / n, max(counts.values(), default=0) / n,
            sum(len(w) > 20 for w in words) / n, n / max(len(lines), 1), 1 - len(set(lines)) / max(len(lines), 1),
            float(chars[65:91].sum()) / size, float(chars[48:58].sum()) / size, share(b".,;:"), share(b"!?"),
            share(b"#*$%&|<>"), share(b"\"'()+-/=@[]\\^_`{}~"), float(chars[128:].sum()) / size]


class Table(NamedTuple):
    """A term of the model: the features it reads and its score for each of their bins."""

    features: tuple[int, ...]
    scores: np.ndarray


class AdditiveModel(NamedTuple):
    """Bin edges per feature, an intercept, and one lookup table per feature and chosen pair."""

    edges: list[np.ndarray]
    coarse: list[np.ndarray]
    intercept: float
    tables: list[Table]

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 per row: table scores of the row's bins, added up."""
        fine, coarse = _bins(rows, self.edges), _bins(rows, self.coarse)
        total = np.full(len(rows), self.intercept)
        for table in self.tables:
            if len(table.features) == 1:
                total += table.scores[fine[table.features[0]]]
            else:
                total += table.scores[coarse[table.features[0]], coarse[table.features[1]]]
        return 1 / (1 + np.exp(-total))


def _edges(column: np.ndarray, bins: int) -> np.ndarray:
    return np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) if len(column) else np.empty(0)


def _bins(rows: np.ndarray, edges: Sequence[np.ndarray]) -> list[np.ndarray]:
    return [np.searchsorted(e, rows[:, i], side="right") for i, e in enumerate(edges)]


def _best_cut(slope: np.ndarray, weight: np.ndarray) -> tuple[float, int]:
    """Gain and place of the best cut of a row of bins in two."""
    if len(slope) < 2:
        return 0.0, 0
    a, b = np.cumsum(slope)[:-1], np.cumsum(weight)[:-1]
    value = lambda s, w: s * s / (w + 1)
    gains = value(a, b) + value(slope.sum() - a, weight.sum() - b) - value(slope.sum(), weight.sum())
    at = int(np.argmax(gains))
    return float(gains[at]), at + 1


def _shallow_tree(slope: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Step values per bin of a tree with up to four leaves."""
    out = np.zeros(slope.shape)
    if slope.ndim == 2:  # one cut of the first feature, then one of the second on either side
        cut = _best_cut(slope.sum(axis=1), weight.sum(axis=1))[1]
        for side in (slice(None, cut), slice(cut, None)):
            if slope[side].size:
                second = _best_cut(slope[side].sum(axis=0), weight[side].sum(axis=0))[1]
                for part in (slice(None, second), slice(second, None)):
                    out[side, part] = slope[side, part].sum() / (weight[side, part].sum() + 1)
        return out
    leaves = [slice(0, len(slope))]
    for _ in range(3):
        gain, i, cut = max((*_best_cut(slope[x], weight[x])[:1], i, _best_cut(slope[x], weight[x])[1]) for i, x in enumerate(leaves))
        if gain <= 0:
            break
        x = leaves.pop(i)
        leaves += [slice(x.start, x.start + cut), slice(x.start + cut, x.stop)]
    for x in leaves:
        out[x] = slope[x].sum() / (weight[x].sum() + 1)
    return out


def fit(rows: np.ndarray, labels: np.ndarray, rounds: int = 150, pairs: int = 6, rate: float = 0.1) -> AdditiveModel:
    """Fit by cyclic boosting: each round visits every term in turn and adds one shallow tree of its bins.

    Single features come first. The pairs whose joint bins explain most of what
    is left then get tables of their own. With labels of one kind, or none, all
    scores are that kind's smoothed share.
    """
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    edges = [_edges(rows[:, i], BINS) for i in range(rows.shape[1])]
    coarse = [_edges(rows[:, i], COARSE_BINS) for i in range(rows.shape[1])]
    fine, wide = _bins(rows, edges), _bins(rows, coarse)
    total = np.full(len(rows), np.log(share / (1 - share)))
    model = AdditiveModel(edges, coarse, float(np.log(share / (1 - share))), [])
    if not 0 < labels.sum() < len(labels):
        return model

    def sums(cells: np.ndarray, shape: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-total))
        add = lambda w: np.bincount(cells, w, int(np.prod(shape))).reshape(shape)
        return add(labels - chance), add(chance * (1 - chance))

    def boost(terms: list[tuple[tuple[int, ...], np.ndarray, tuple[int, ...]]]) -> None:
        scores = [np.zeros(shape) for _, _, shape in terms]
        for _ in range(rounds):
            for table, (_, cells, shape) in zip(scores, terms):
                step = rate * _shallow_tree(*sums(cells, shape))
                table += step
                total[:] += step.reshape(-1)[cells]
        model.tables.extend(Table(features, table) for (features, _, _), table in zip(terms, scores))

    boost([((i,), fine[i], (len(e) + 1,)) for i, e in enumerate(edges)])
    joint = []
    for a, b in combinations(range(rows.shape[1]), 2):
        shape = (len(coarse[a]) + 1, len(coarse[b]) + 1)
        cells = wide[a] * shape[1] + wide[b]
        slope, weight = sums(cells, shape)
        joint.append((float((slope**2 / (weight + 1)).sum()), ((a, b), cells, shape)))
    boost([term for _, term in sorted(joint, key=lambda j: -j[0])[:pairs]])
    return model


def is_held_out(id_column: Column) -> Column:
    """True for the fifth of ids, by the CRC-32 of their text, that the model never learns from."""
    return F.coalesce(F.crc32(id_column.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def score_quality(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """(id_column, held_out, score), one row per input row.

    ``labels`` (doc_id, quality 0 or 1) teaches the model, without the held-out
    ids. It is fitted on up to ``sample_rows`` labelled documents, chosen by
    their hashed ids; every document is scored, on its whole text alone.
    Null and empty texts are scored like a text without words. Null labels are
    ignored and contradicting labels of one document are all used. Other
    columns are ignored; without labels all scores are 0.5.
    """
    scratch = Scratch(docs.sparkSession, "quality-model")

    @F.pandas_udf("array<double>")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series([text_features(t) for t in texts], dtype=object)

    rows = scratch.keep(docs.select(F.col(id_column).alias("id"), features(text_column).alias("features")), "features")
    known = labels.where("quality in (0, 1)").select(F.col("doc_id").alias("id"), F.col("quality").cast("double").alias("label"))
    taught = rows.where(~is_held_out(F.col("id"))).join(known, "id")
    # A share by hash instead of an ordered limit, for which every partition would send the driver its own first rows.
    # It aims a little lower than the limit, which then only cuts what chance or repeated ids add.
    share = 0.95 * sample_rows / max(taught.count(), 1)
    sample = (taught.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < min(share, 1.0) * 1_000_000)
              .limit(sample_rows).select("features", "label").toPandas())
    learned = np.array(sample["features"].tolist(), float).reshape(-1, len(FEATURES))
    model = fit(learned, sample["label"].to_numpy(float))

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(model.score(np.array(batch.tolist(), float).reshape(-1, len(FEATURES))))

    return rows.select(F.col("id").alias(id_column), is_held_out(F.col("id")).alias("held_out"),
                       scored("features").alias("score"))
