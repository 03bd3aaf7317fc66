"""Text statistics and quality cutoffs that bound the share of good documents rejected."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridmarket.llm.common import WORD_PATTERN, Scratch, free_name
from gridmarket.llm.spans import let

SYMBOLS = "[#*$%&|<>]"
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


class Metric(NamedTuple):
    """A score of the text statistics; documents above a cutoff are rejected."""

    name: str
    score: Callable[[Callable[[str], Column]], Column]
    cutoffs: Sequence[float]


def _share(part: str, whole: str) -> Callable[[Callable[[str], Column]], Column]:
    return lambda c: F.coalesce(F.try_divide(c(part).cast("double"), c(whole)), F.lit(0.0))


TENTHS = tuple(i / 40 for i in range(1, 40))
METRICS = (Metric("symbols", _share("n_symbols", "word_chars"), TENTHS),
           Metric("dup_lines", _share("n_dup_lines", "n_lines"), TENTHS),
           Metric("repeats", _share("n_repeat_words", "n_words"), TENTHS))


def _repeat_words(words: Column) -> Column:
    """Number of words that lie in three-word windows found twice or more.

    Windows are compared by hash. Hash and position share one long, so that
    sorting the longs puts equal windows side by side: the position takes as
    many low bits as the text needs, the hash all others.
    """
    def covered(hashes: Column) -> Column:
        bits = F.length(F.bin(F.size(hashes)))
        shift = lambda value, by: F.call_function("shiftright", value, by)
        low = F.call_function("shiftleft", F.lit(1).cast("bigint"), bits) - 1

        def places(packed: Column) -> Column:
            same = lambda a, b: F.coalesce(shift(a, bits) == shift(b, bits), F.lit(False))
            marked = F.transform(packed, lambda x, i: F.when(
                same(x, F.get(packed, i - 1)) | same(x, F.get(packed, i + 1)), x.bitwiseAND(low)))
            starts = F.filter(marked, lambda x: x.isNotNull())
            return F.size(F.array_distinct(F.flatten(F.transform(starts, lambda p: F.array(p, p + 1, p + 2)))))

        packed = F.transform(hashes, lambda h, i: h.bitwiseAND(F.bitwise_not(low)).bitwiseOR(i.cast("bigint")))
        return let(F.sort_array(packed), places)

    hashes = F.slice(F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2))),
                     F.lit(1), F.greatest(F.size(words) - 2, F.lit(0)))
    return let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))


def text_statistics(text: Column) -> Column:
    """Struct of the counts the quality rules use, over the whole text; all 0 for null.

    n_words, word_chars (code points in words), n_symbols, n_lines (lines with
    a word), n_dup_lines (of these, those equal to an earlier line) and
    n_repeat_words (words in three-word windows found twice or more).
    """
    whole = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(whole, "\n", -1), lambda line: line.rlike(WORD_PATTERN))
    counted = lambda words: F.struct(
        F.size(words).cast("bigint").alias("n_words"), F.length(F.array_join(words, "")).cast("bigint").alias("word_chars"),
        _repeat_words(words).cast("bigint").alias("n_repeat_words"))
    by_word = let(F.regexp_extract_all(whole, F.lit(WORD_PATTERN), F.lit(0)), counted)
    by_line = let(lines, lambda x: F.struct(F.size(x).cast("bigint").alias("n_lines"),
                                             (F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("n_dup_lines")))
    symbols = (F.length(whole) - F.length(F.regexp_replace(whole, SYMBOLS, ""))).cast("bigint")
    return F.struct(by_word.alias("by_word"), by_line.alias("by_line"), symbols.alias("n_symbols"))


def _statistic(stats: Column) -> Callable[[str], Column]:
    """The counts in a struct of ``text_statistics``, by name."""
    part = dict.fromkeys(("n_words", "word_chars", "n_repeat_words"), "by_word") | dict.fromkeys(("n_lines", "n_dup_lines"), "by_line")
    return lambda name: stats[part[name]][name] if name in part else stats[name]


def base_failed(count: Callable[[str], Column]) -> Column:
    """Too short, or more than half of the words repeated."""
    return (count("n_words") < 50) | (100 * count("n_repeat_words") > 50 * count("n_words"))


def binomial_tail(hits: Column, trials: Column, rate: float) -> Column:
    """P(X <= hits) of a binomial variable, summed exactly in logarithms."""
    odds = F.log(F.lit(rate / (1 - rate)))
    start = F.struct((trials * F.log(F.lit(1 - rate))).alias("term"), (trials * F.log(F.lit(1 - rate))).alias("total"))

    def add(state: Column, i: Column) -> Column:
        term = state["term"] + F.log((trials - i + 1) / i) + odds
        high, gap = F.greatest(state["total"], term), F.abs(state["total"] - term)
        return F.struct(term.alias("term"), (high + F.log1p(F.exp(-gap))).alias("total"))

    steps = F.when(hits > 0, F.sequence(F.lit(1).cast("bigint"), hits)).otherwise(F.array().cast("array<bigint>"))
    return F.when(hits >= trials, 1.0).otherwise(F.exp(F.aggregate(steps, start, add, lambda s: s["total"])))


def certified_cutoffs(holdout: DataFrame, stratum: str, metrics: Sequence[Metric] = METRICS,
                      max_false_rejection: float = 0.02, error: float = 0.05) -> DataFrame:
    """(stratum, one cutoff column per metric) from scores of good documents only.

    ``holdout`` has the stratum and one score column per metric. In each
    stratum a metric's cutoffs are tested from loosest to strictest; a cutoff
    passes if the exact binomial chance of so few false rejections is at most
    the error level when the true rate is the limit. Testing stops at the first
    failure, so a sequence needs no correction; the error level is divided by
    the number of sequences (strata times metrics), and the rejection limit by
    the number of metrics. With probability ``1 - error``, no stratum loses
    more than ``max_false_rejection`` of its good documents. A null cutoff
    means that the labels can't support any. An empty holdout gives no rows.
    """
    above = [F.sum((F.col(m.name) > c).cast("bigint")).alias(f"{m.name}_{i}")
             for m in metrics for i, c in enumerate(m.cutoffs)]
    counts = holdout.groupBy(stratum).agg(F.count("*").alias("trials"), *above).withColumn(
        "sequences", F.count("*").over(Window.partitionBy(F.lit(0))) * len(metrics))
    limit = max_false_rejection / len(metrics)

    def strictest(metric: Metric) -> Column:
        tests = F.array(*[F.struct(F.lit(float(c)).alias("cutoff"), F.col(f"{metric.name}_{i}").alias("hits"))
                          for i, c in enumerate(metric.cutoffs)])
        # Hits fall as cutoffs rise, so the cutoffs that pass are the upper end of the list.
        passed = F.filter(tests, lambda t: binomial_tail(t["hits"], F.col("trials"), limit) <= error / F.col("sequences"))
        return F.array_min(F.transform(passed, lambda t: t["cutoff"])).alias(metric.name)

    return counts.select(stratum, *[strictest(m) for m in metrics])


def _good_scores(docs: DataFrame, labels: DataFrame, stats: Column, id_column: str, stratum: str,
                 metrics: Sequence[Metric]) -> DataFrame:
    """Stratum and scores of the documents labelled good that the fixed rules let pass."""
    good = labels.groupBy("doc_id").agg(F.min("quality").alias("quality")).where("quality = 1").select(
        F.col("doc_id").alias(id_column))

    def scores(stats: Column) -> Column:
        count = _statistic(stats)
        return F.when(~base_failed(count), F.array(F.struct(*[m.score(count).alias(m.name) for m in metrics])))

    # A filter would be moved below this step and compute the statistics a second time.
    return docs.join(good, id_column, "left_semi").select(
        F.coalesce(stratum, F.lit("")).alias("stratum"), F.inline(let(stats, scores)))


def _verdict(count: Callable[[str], Column], metrics: Sequence[Metric], cutoff: Callable[[str], Column]) -> Column:
    rejected = F.lit(False)
    for m in metrics:
        rejected = rejected | F.coalesce(m.score(count) > cutoff(m.name), F.lit(False))
    return ~base_failed(count) & ~rejected


def judge_quality(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  stratum_column: str = "lang", metrics: Sequence[Metric] = METRICS, **risk: float) -> DataFrame:
    """(id_column, text statistics, base_failed, kept), one row per input row.

    ``labels`` (doc_id, quality 0 or 1) is the holdout of ``certified_cutoffs``,
    which gives each stratum its cutoffs; ``risk`` holds that function's limits.
    Fixed rules come first: under 50 words, or more than half of them repeated,
    fails a document. Null texts count as empty, a null stratum is a stratum of
    its own. A stratum without certified cutoffs keeps all that the fixed rules
    let pass. Contradicting labels of one document count as bad. Other columns
    are ignored; empty tables are fine.
    """
    scratch = Scratch(docs.sparkSession, "quality-rules")
    stats = scratch.keep(
        docs.select(F.col(id_column).alias("id"), F.col(stratum_column).alias("in_stratum"),
                    text_statistics(F.col(text_column)).alias("stats")), "statistics")
    count = _statistic(F.col("stats"))
    holdout = _good_scores(stats, labels, F.col("stats"), "id", "in_stratum", metrics)
    cutoffs = scratch.keep(certified_cutoffs(holdout, "stratum", metrics, **risk), "cutoffs")
    judged = stats.join(cutoffs, F.coalesce("in_stratum", F.lit("")) == F.col("stratum"), "left")
    return judged.select(F.col("id").alias(id_column), *[count(s).alias(s) for s in STATISTICS],
                         base_failed(count).alias("base_failed"), _verdict(count, metrics, F.col).alias("kept"))


def keep_good_documents(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                        stratum_column: str = "lang", metrics: Sequence[Metric] = METRICS, **risk: float) -> DataFrame:
    """The rows of ``docs`` that ``judge_quality`` keeps, with all their columns.

    Labelled documents are read first to set the cutoffs; then one pass filters
    all documents where they lie, without moving texts.
    """
    scratch = Scratch(docs.sparkSession, "quality-filter")
    stats = text_statistics(F.col(text_column))
    holdout = _good_scores(docs, labels, stats, id_column, stratum_column, metrics)
    stratum, cutoffs = free_name(docs, "in_stratum"), free_name(docs, "cutoffs")
    table = scratch.keep(
        certified_cutoffs(holdout, "stratum", metrics, **risk)
        .select(F.col("stratum").alias(stratum), F.struct(*[m.name for m in metrics]).alias(cutoffs)), "cutoffs")
    keep = let(stats, lambda s: _verdict(_statistic(s), metrics, lambda name: F.col(cutoffs)[name]))
    return (docs.join(table, F.coalesce(stratum_column, F.lit("")) == F.col(stratum), "left")
            .where(keep).select(*docs.columns))
