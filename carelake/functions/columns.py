"""Column expressions shared by the operators.

Everything here returns a ``pyspark.sql.Column`` built from Spark's own
functions, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space, Unicode-aware (tabs and no-break spaces too),
# which is what Python's str.strip removes and Spark's trim does not.
_EDGE_SPACE = r"(?U)^\s+|\s+$"
# An integer field: optional sign and ASCII digits, optional surrounding space.
_INTEGER_TEXT = r"(?U)^\s*[+-]?[0-9]+\s*$"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; NULL stays NULL."""
    return F.regexp_replace(col_of(c), _EDGE_SPACE, "")


def normalize_code(c: Column | str) -> Column:
    """Upper-case a medical code and strip surrounding white space."""
    return F.upper(strip_ws(c))


def parse_long(c: Column | str) -> Column:
    """Text to bigint when it is a signed run of ASCII digits, else NULL."""
    c = col_of(c)
    return F.when(c.rlike(_INTEGER_TEXT), strip_ws(c).try_cast("bigint"))


def path_segment(path: Column | str, index: int) -> Column:
    """The ``index``-th (0-based) '/'-separated segment of a path, NULL when absent."""
    return F.get(F.split(col_of(path), "/"), index)


def csv_field(parts: Column, index: int) -> Column:
    """Field ``index`` (0-based) of a split line, NULL when the line is shorter."""
    return F.get(parts, index)


def sorted_distinct_join(c: Column | str, sep: str) -> Column:
    """Aggregate: distinct non-NULL values sorted by code point and joined; NULL when empty."""
    s = F.array_sort(F.collect_set(col_of(c)))
    return F.when(F.size(s) > 0, F.array_join(s, sep))


def share_pct(part: Column | str, whole: Column | str) -> Column:
    """``part / whole * 100`` rounded half away from zero to two decimals.

    The division runs in decimal arithmetic so exact halves round the same
    way on every engine, then the result is returned as a double.
    """
    num = col_of(part).cast("decimal(20,0)") * F.lit(100)
    return F.round(F.try_divide(num, col_of(whole).cast("decimal(20,0)")), 2).cast("double")


def name_score(claim_name: Column | str, other_name: Column | str, fold_case: bool) -> Column:
    """``1 - editdistance(a, b) / max(length(a), 1)`` with ``a`` the claim-side name.

    The denominator is the claim-side length, so the score is asymmetric and
    can be negative. With ``fold_case`` both names are lower-cased for the
    distance only. NULL when either name is NULL.
    """
    a = col_of(claim_name)
    b = col_of(other_name)
    dist = F.levenshtein(F.lower(a), F.lower(b)) if fold_case else F.levenshtein(a, b)
    score = F.lit(1.0) - dist / F.greatest(F.length(a), F.lit(1))
    return F.when(a.isNotNull() & b.isNotNull(), score)


def full_name(first: Column | str, last: Column | str) -> Column:
    """``first + ' ' + last``; NULL when either part is NULL."""
    return F.concat(col_of(first), F.lit(" "), col_of(last))


def false_if_null(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))
