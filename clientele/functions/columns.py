"""Column expressions: bins, rule maps, flags, ratios and list text.

All of these are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


WHITE_SPACE = " \t\n\r\x0b\f"
NUMBER = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def trimmed(col: str | Column) -> Column:
    """Text without outer white space of any kind; ``trim`` alone removes only spaces."""
    return F.btrim(_c(col), F.lit(WHITE_SPACE))


def number_or(col: str | Column, default: float) -> Column:
    """A decimal number written in text; anything else, also ``NaN`` and ``12d``, gives ``default``."""
    return F.coalesce(F.when(trimmed(col).rlike(NUMBER), trimmed(col).try_cast("double")), F.lit(default))


def cut(col: str | Column, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Right-closed bins (e0, e1], (e1, e2], ...; values outside give null."""
    c = _c(col)
    expr = None
    for lo, hi, label in zip(edges, edges[1:], labels):
        cond = (c > F.lit(lo)) & (c <= F.lit(hi))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(None).cast("string"))


def assign_rules(rules: Sequence[tuple[Column, object]], default: object = None) -> Column:
    """Masked assignment where the last matching rule wins; no match gives ``default``."""
    expr = None
    for cond, value in reversed(list(rules)):
        v = value if isinstance(value, Column) else F.lit(value)
        expr = F.when(cond, v) if expr is None else expr.when(cond, v)
    d = default if isinstance(default, Column) else F.lit(default)
    return expr.otherwise(d)


def recode(col: str | Column, mapping: Mapping[str, object], keep_unmapped: bool = True) -> Column:
    """Map values through ``mapping``; unknown values pass through or become null."""
    c = _c(col)
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    mapped = F.try_element_at(F.create_map(*pairs), c)
    return F.coalesce(mapped, c) if keep_unmapped else mapped


def ratio(num: str | Column, den: str | Column) -> Column:
    """num / den, null when den is 0 or null."""
    return F.try_divide(_c(num).cast("double"), _c(den).cast("double"))


def contains_any(col: str | Column, terms: Sequence[str]) -> Column:
    """Case-insensitive substring test against any term; null text never matches."""
    c = F.lower(_c(col))
    hit = None
    for t in terms:
        one = F.instr(c, t.lower()) > 0
        hit = one if hit is None else (hit | one)
    return F.coalesce(hit, F.lit(False))


def bracket_list(col: str | Column) -> Column:
    """Parse list text such as ``[A, B]``: drop the brackets, split on commas,
    trim items and drop empty ones.  ``[]`` gives an empty array; null stays null."""
    inner = F.regexp_replace(trimmed(col), r"^\[|\]$", "")
    items = F.transform(F.split(inner, ","), trimmed)
    return F.filter(items, lambda s: s != F.lit(""))


def not_equal_keep_null(col: str | Column, value: object) -> Column:
    """Inequality under which a null counts as different."""
    return ~_c(col).eqNullSafe(F.lit(value))


def words(col: str | Column) -> Column:
    """Upper-case, turn ',' and '.' into spaces and split on white space runs."""
    spaced = F.translate(F.upper(_c(col)), ",.", "  ")
    return F.filter(F.split(spaced, r"\s+"), lambda s: s != F.lit(""))


def sanitize_name(text: str) -> str:
    """Column-safe name: runs of non-alphanumerics become '_' and a trailing '_' goes."""
    import re
    return re.sub(r"[^0-9A-Za-z]+", "_", text).rstrip("_")
