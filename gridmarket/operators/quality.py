"""Data-quality checks. Each returns a DataFrame of findings; ``raise_if_findings``
turns any finding into an error for fail-fast runs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmarket.functions.parsing import NUMBER_PATTERN, parse_timestamp, trimmed
from gridmarket.operators.clean import HOURS_PER_YEAR, hourly_lines, series_hour_counts
from gridmarket.operators.ordering import previous_in_order
from gridmarket.sources.tables import EXPORT_MEASURES


class DataQualityError(RuntimeError):
    """Raised by fail-fast checks when findings exist."""


def raise_if_findings(findings: DataFrame, what: str) -> DataFrame:
    """Raise ``DataQualityError`` when ``findings`` has a row; else return it unchanged."""
    first = findings.limit(1).collect()
    if first:
        raise DataQualityError(f"{what}: findings exist, first is {first[0].asDict()}")
    return findings


def _file_findings(export: DataFrame, measures: list[str]) -> DataFrame:
    """Counts over the distinct lines of each file: one row per measure column, and ``'*'`` for repeated lines.

    Values are judged before copies of a line are dropped, so their texts are never shuffled.
    """
    def judged(c: str) -> Column:
        """Four bits: a dash, missing, malformed, padded."""
        v, t = F.col(c), trimmed(c)
        found = (t == "-", v.isNull(), (t != "-") & ~t.rlike(NUMBER_PATTERN), v != t)
        return sum((F.when(f, 1 << bit).otherwise(0) for bit, f in enumerate(found)), F.lit(0)).cast("long")

    flags = sum((judged(c) * F.lit(16 ** i) for i, c in enumerate(measures)), F.lit(0).cast("long"))
    lines = export.select("file_name", "line_no", flags.alias("flags")).groupBy("file_name", "line_no").agg(
        F.first("flags").alias("flags"), F.count("*").alias("n"))
    has = lambda i, bit: F.count_if(F.col("flags").bitwiseAND(F.lit(16 ** i << bit).cast("long")) != 0)
    zero = F.lit(0).cast("long")
    files = lines.groupBy("file_name").agg(
        F.count("line_no").alias("n_lines"), F.count("*").alias("n_all"), F.sum("n").alias("n_delivered"),
        *[has(i, bit).alias(f"n{i}_{bit}") for i in range(len(measures)) for bit in range(4)])
    column = lambda i, c: F.struct(
        F.lit(c).alias("column"), F.col(f"n{i}_0").alias("n_dash"),
        F.when(F.col(f"n{i}_1") == F.col("n_all"), zero).otherwise(F.col(f"n{i}_1")).alias("n_null"),
        F.col(f"n{i}_2").alias("n_invalid"), F.col(f"n{i}_3").alias("n_padded"), zero.alias("n_repeated"))
    repeated = F.struct(F.lit("*").alias("column"), *[zero.alias(c) for c in ("n_dash", "n_null", "n_invalid", "n_padded")],
                        (F.col("n_delivered") - F.col("n_lines")).alias("n_repeated"))
    return files.where("file_name is not null").select(
        "file_name", "n_lines", F.inline(F.array(*[column(i, c) for i, c in enumerate(measures)], repeated)))


def validate_exports(exports: dict[str, DataFrame]) -> DataFrame:
    """Missing, malformed, padded and repeated values per export file and column.

    ``exports`` maps export name (``gen_export`` ...) to its raw table. Counts are
    over distinct lines; ``n_repeated`` (extra copies of a line) is reported on
    column ``'*'``. Columns that are null on every line of a file are part of
    that file's layout gap and are not reported as nulls.
    """
    found = reduce(DataFrame.unionByName, [_file_findings(df, EXPORT_MEASURES[name]) for name, df in exports.items()])
    counts = ["n_dash", "n_null", "n_invalid", "n_padded", "n_repeated"]
    return found.where(sum((F.col(c) for c in counts), F.lit(0)) > 0).select("file_name", "column", "n_lines", *counts)


def check_sorted(exports: list[DataFrame]) -> DataFrame:
    """Lines whose timestamp is earlier than that of the previous line of the same file.

    Lines are taken in ``line_no`` order per file after deduplication; equal
    timestamps pass and unparsable dates are skipped. The look-back is split
    into blocks, so a file of any size never lands in one task.
    """
    lines = reduce(DataFrame.unionByName, [
        e.select("file_name", "line_no", "start_date") for e in exports
    ]).dropDuplicates(["file_name", "line_no"])
    ts = lines.select("file_name", "line_no", parse_timestamp("start_date").alias("start_ts")) \
        .where(F.col("start_ts").isNotNull())
    prev = previous_in_order(ts, ["file_name"], "line_no", ["start_ts"])
    return prev.where(F.col("start_ts") < F.col("prev_start_ts")).select(
        "file_name", "line_no", "start_ts", "prev_line_no", "prev_start_ts")


def check_complete_years(gen_export: DataFrame, load_export: DataFrame,
                         price_export: DataFrame, hours: int = HOURS_PER_YEAR) -> DataFrame:
    """Series and years whose cleaned hourly line count differs from ``hours``."""
    parts = [
        series_hour_counts(hourly_lines(gen_export, "zone", {}), "zone")
        .select(F.lit("generation").alias("source"), F.col("zone").alias("series"), "year", "n_hours"),
        series_hour_counts(hourly_lines(load_export, "zone", {}), "zone")
        .select(F.lit("load").alias("source"), F.col("zone").alias("series"), "year", "n_hours"),
        series_hour_counts(hourly_lines(price_export, "market", {}), "market")
        .select(F.lit("price").alias("source"), F.col("market").alias("series"), "year", "n_hours"),
    ]
    counts = reduce(DataFrame.unionByName, parts)
    return counts.where(F.col("n_hours") != hours).select(
        "source", "series", "year", F.col("n_hours").cast("long"),
        (F.lit(hours) - F.col("n_hours")).cast("long").alias("missing_hours"))


def check_not_null(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Row and null counts of each column, from one aggregate; an empty table gives zeros."""
    cols = columns or df.columns
    counts = df.agg(F.count("*").alias("n_rows"), F.array(*[F.struct(
        F.lit(c).alias("column"), F.count_if(F.col(c).isNull()).alias("n_null")) for c in cols]).alias("found"))
    return counts.select("n_rows", F.inline("found")).select(
        "column", "n_rows", "n_null", (F.col("n_null") == 0).alias("complete"))


PANEL_KEYS = ["start_ts", "year", "month", "day", "hour_of_year", "zone"]


def compare_tables(left: DataFrame, right: DataFrame, keys: list[str] = PANEL_KEYS,
                   rtol: float = 1e-3) -> DataFrame:
    """Column-by-column comparison of two tables on ``keys`` within a relative tolerance.

    One row per non-key column: matched and unmatched key counts, the norm of
    the difference over matched keys, the larger norm of the two columns, and
    ``passed`` (norm test, no unmatched keys, no null among matched values).
    """
    value_cols = [c for c in left.columns if c not in keys]
    l = left.select(*keys, *[F.col(c).cast("double").alias("l_" + c) for c in value_cols],
                    F.lit(True).alias("__l"))
    r = right.select(*keys, *[F.col(c).cast("double").alias("r_" + c) for c in value_cols],
                     F.lit(True).alias("__r"))
    both = l.join(r, [l[k].eqNullSafe(r[k]) for k in keys], "full")
    matched = F.col("__l").isNotNull() & F.col("__r").isNotNull()
    aggs = [F.count_if(matched).alias("n_matched"),
            F.count_if(F.col("__r").isNull()).alias("n_left_only"),
            F.count_if(F.col("__l").isNull()).alias("n_right_only")]
    for c in value_cols:
        lc, rc = F.col("l_" + c), F.col("r_" + c)
        aggs += [
            F.sum(F.when(matched, F.pow(lc - rc, 2))).alias("d_" + c),
            F.sum(F.when(matched, F.pow(lc, 2))).alias("nl_" + c),
            F.sum(F.when(matched, F.pow(rc, 2))).alias("nr_" + c),
            F.count_if(matched & (lc.isNull() | rc.isNull())).alias("nn_" + c),
        ]
    norm = lambda name: F.sqrt(F.coalesce(F.col(name), F.lit(0.0)))
    found = F.array(*[F.struct(
        F.lit(c).alias("column"), norm("d_" + c).alias("norm_diff"),
        F.greatest(norm("nl_" + c), norm("nr_" + c)).alias("norm_max"), F.col("nn_" + c).alias("n_null_matched"))
        for c in value_cols])
    out = both.agg(*aggs).select("n_matched", "n_left_only", "n_right_only", F.inline(found))
    return out.select(
        "column", "n_matched", "n_left_only", "n_right_only", "norm_diff", "norm_max",
        ((F.col("norm_diff") <= F.lit(rtol) * F.col("norm_max")) & (F.col("n_left_only") == 0)
         & (F.col("n_right_only") == 0) & (F.col("n_null_matched") == 0)).alias("passed"))


def compare_objectives(left: DataFrame, right: DataFrame, rtol: float = 1e-3) -> DataFrame:
    """Objective values of two result sets per scenario within a relative tolerance.

    Both inputs carry ``model, plan_id, year, isolated, kind, value``; values of
    different kinds never pass.
    """
    keys = ["model", "plan_id", "year", "isolated"]
    l = left.select(*keys, F.col("kind").alias("l_kind"), F.col("value").alias("left_value"))
    r = right.select(*keys, F.col("kind").alias("r_kind"), F.col("value").alias("right_value"))
    both = l.join(r, keys, "full")
    same_kind = F.coalesce(F.col("l_kind") == F.col("r_kind"), F.lit(False))
    lv, rv = F.col("left_value"), F.col("right_value")
    passed = (lv.isNotNull() & rv.isNotNull() & same_kind
              & (F.abs(lv - rv) <= F.lit(rtol) * F.greatest(F.abs(lv), F.abs(rv))))
    return both.select(*keys, "left_value", "right_value", same_kind.alias("same_kind"),
                       F.coalesce(passed, F.lit(False)).alias("passed"))
