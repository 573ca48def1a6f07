"""Column expressions shared by the jobs. All of them are built-in Spark expressions, so they run
inside whole-stage code generation with no Python on the executors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Empty or white-space-only text, Unicode spaces (tab, no-break space, ...) and the ASCII
# separator controls included.
BLANK_PATTERN = r"(?U)^[\s\x1c-\x1f]*$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes null; every other value, null included, is kept."""
    c = col(c)
    return F.when(~F.isnan(c), c)


def is_missing(c: str | Column) -> Column:
    """True when the value is null or NaN."""
    c = col(c)
    return c.isNull() | F.isnan(c)


def is_blank(c: str | Column) -> Column:
    """True for text that is empty or only white space (Unicode spaces included)."""
    return col(c).rlike(BLANK_PATTERN)


def blank_to_null(c: str | Column) -> Column:
    """Empty and all-white-space text becomes null; other text is kept untrimmed."""
    c = col(c)
    return F.when(~c.rlike(BLANK_PATTERN), c)


def label_by_prefix(text: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The label of the first rule whose prefix starts ``text``; null when none matches."""
    out = F.lit(None).cast("string")
    for prefix, label in reversed(list(rules)):
        out = F.when(text.startswith(prefix), F.lit(label)).otherwise(out)
    return out


def label_by_substring(text: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """Apply substring rules in order, a later match overriding an earlier one; null when none
    matches."""
    out = F.lit(None).cast("string")
    for sub, label in rules:
        out = F.when(text.contains(sub), F.lit(label)).otherwise(out)
    return out


def percent_ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """``numerator / denominator * 100``; null when the denominator is 0 or either is null."""
    return F.try_divide(col(numerator), col(denominator)) * F.lit(100.0)


def flag(cond: Column) -> Column:
    """1 when ``cond`` is true, otherwise 0 (null included)."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def unit_hash(seed: int, key: str | Column) -> Column:
    """A repeatable number in [0, 1) from the first eight hex digits of md5('<seed>:<key>').

    It depends only on the key, so membership never changes with partitioning or row order."""
    text = F.concat(F.lit(f"{seed}:"), col(key).cast("string"))
    head = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")
    return head.cast("double") / F.lit(float(2**32))


def edges_below(edges, v, max_edges: int):
    """Number of values in the sorted array ``edges`` that are below ``v``, by binary search:
    about log2(max_edges) comparisons per row instead of one per edge."""
    steps = []
    step = 1
    while step * 2 <= max_edges:
        step *= 2
    while step >= 1:
        steps.append(step)
        step //= 2
    return F.aggregate(
        F.array(*[F.lit(s) for s in steps]),
        F.lit(0),
        lambda acc, s: F.when(
            (acc + s <= F.size(edges)) & (F.element_at(edges, acc + s) < v), acc + s
        ).otherwise(acc),
    )
