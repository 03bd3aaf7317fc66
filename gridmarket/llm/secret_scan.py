"""Secrets in texts: known formats, and strings whose sliding-window entropy is high."""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmarket.llm.spans import find_spans, let

WINDOW = 20


class SecretFormat(NamedTuple):
    """A kind of secret: its pattern, the group that holds the value, and the value's least length."""

    kind: str
    pattern: str
    group: int
    least: int


FORMATS = (
    SecretFormat("assign", r"(?i)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
                 2, 12),
    SecretFormat("access", r"AKIA[A-Z0-9]+", 0, 18),
    SecretFormat("hex", r"[0-9a-f]{16,}", 0, 16),
)


class CharacterClass(NamedTuple):
    """Strings made of one class of characters, and the bits per character that mark a random one."""

    kind: str
    pattern: str
    bits: float


# Mixed strings need a digit and both letter cases, which words and identifiers seldom have together. With one letter
# case, a digit must stand between letters, of which one is no hexadecimal digit.
CLASSES = (CharacterClass("entropy_hex", r"(?<![A-Za-z0-9+/_=-])(?:[0-9A-F]{20,}|[0-9a-f]{20,})(?![A-Za-z0-9+/_=-])", 3.0),
           CharacterClass("entropy_mixed", r"(?<![A-Za-z0-9+/_=-])(?=[a-z0-9+/_=-]*+[A-Z])(?=[A-Z0-9+/_=-]*+[a-z])"
                                           r"(?=[A-Za-z+/_=-]*+[0-9])[A-Za-z0-9+/_=-]{20,}", 3.7),
           CharacterClass("entropy_lower", r"(?<![A-Za-z0-9+/_=-])(?=[0-9]*+[a-z]++[0-9]++[a-z])(?=[0-9a-f]*+[g-z])"
                                           r"[a-z0-9]{20,}+(?![A-Za-z0-9+/_=-])", 3.6),
           CharacterClass("entropy_upper", r"(?<![A-Za-z0-9+/_=-])(?=[0-9]*+[A-Z]++[0-9]++[A-Z])(?=[0-9A-F]*+[G-Z])"
                                           r"[A-Z0-9]{20,}+(?![A-Za-z0-9+/_=-])", 3.6))

# Strings that look random but are public: counting-up alphabets, checksums of lock files, sample keys of manuals.
ALLOWED = (r"(?i)0123456789|abcdefghijklmnop", r"^sha(1|256|384|512)[-_]", r"EXAMPLE")


def peak_entropy(value: Column, window: int = WINDOW) -> Column:
    """Highest Shannon entropy in bits per character of any ``window`` characters in a row.

    The counts of one window give those of the next: only the character that
    leaves and the one that enters change the sum of count * log2(count).
    A shorter value is one window.
    """
    part = lambda n: F.when(n > 0, n * F.log2(F.greatest(n, F.lit(1)))).otherwise(0.0)
    count = lambda text, char: F.length(text) - F.length(F.replace(text, char, F.lit("")))

    def slide(state: Column, char: Column) -> Column:
        kept = F.substring(state["window"], 2, window)
        gone = F.substring(state["window"], 1, 1)
        left, entered = count(kept, gone), count(kept, char)
        total = state["total"] + part(left) - part(left + 1) + part(entered + 1) - part(entered)
        return F.struct(F.concat(kept, char).alias("window"), total.alias("total"),
                        F.least(state["least"], total).alias("least"))

    def scan(first: Column) -> Column:
        total = F.aggregate(F.array_distinct(F.split(first, "")), F.lit(0.0), lambda t, c: t + part(count(first, c)))
        start = let(total, lambda t: F.struct(first.alias("window"), t.alias("total"), t.alias("least")))
        rest = F.filter(F.split(F.substring(value, window + 1, 2**31 - 1), ""), lambda c: c != "")
        size = F.length(first)
        return F.log2(size) - F.aggregate(rest, start, slide, lambda s: s["least"]) / size

    return let(F.substring(value, 1, window), scan)


def secret_spans(text: Column, classes: Sequence[CharacterClass] = CLASSES, allowed: Sequence[str] = ALLOWED) -> Column:
    """Array of (start, rank, end, kind) in order, of the known formats and the high-entropy strings.

    The formats' spans cover the whole match, with the key word before an
    assigned value. A high-entropy string is reported besides the format that
    also covers it, unless a pattern in ``allowed`` is found in it.
    """
    def spans(found: Column, rank: int, kind: str) -> Column:
        return F.transform(found, lambda s: F.struct(s["start"].alias("start"), F.lit(rank).alias("rank"),
                                                     s["end"].alias("end"), F.lit(kind).alias("kind")))

    def known(rank: int, f: SecretFormat) -> Column:
        long_enough = F.filter(find_spans(text, f.pattern, f.group), lambda s: F.length(s["found"]) >= f.least)
        return spans(long_enough, rank, f.kind)

    def random(rank: int, c: CharacterClass) -> Column:
        def secret(s: Column) -> Column:
            suppressed = F.lit(False)
            for pattern in allowed:
                suppressed = suppressed | s["found"].rlike(pattern)
            return ~suppressed & (peak_entropy(s["found"]) >= c.bits)
        return spans(F.filter(find_spans(text, c.pattern), secret), rank, c.kind)

    lists = [known(i, f) for i, f in enumerate(FORMATS)]
    lists += [random(len(FORMATS) + i, c) for i, c in enumerate(classes)]
    return F.array_sort(F.concat(*lists))


def scan_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 classes: Sequence[CharacterClass] = CLASSES, allowed: Sequence[str] = ALLOWED) -> DataFrame:
    """(id_column, spans), one row per input row; ``spans`` as in ``secret_spans``.

    Whole texts are searched where they lie, without a shuffle. Null and empty
    texts have no spans. Other columns are ignored.
    """
    return docs.select(F.col(id_column), secret_spans(F.col(text_column), classes, allowed).alias("spans"))


assert math.log2(WINDOW) > max(c.bits for c in CLASSES)
