"""Scalar and aggregate column helpers.

All of these are built-in Spark expressions (JVM side, whole-stage codegen),
except ``is_json_document``, an Arrow-batched check that needs a strict JSON
parser.
"""

from __future__ import annotations

import sys
import json
from collections.abc import Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Functions of this module run on executors; ship them by value so the
# executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Collation that compares strings ignoring case and accents.
CASE_ACCENT_INSENSITIVE = "UNICODE_CI_AI"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def round_half_up(col: str | Column, places: int = 2) -> Column:
    """Round half away from zero (``F.round``, not banker's ``bround``)."""
    return F.round(_c(col), places)


def month_label(ts: str | Column) -> Column:
    """Zero-padded ``yyyy-MM`` label; NULL stays NULL."""
    return F.date_format(_c(ts), "yyyy-MM")


def day_of(ts: str | Column) -> Column:
    """Calendar date of a timestamp."""
    return F.to_date(_c(ts))


def fold_case_accents(col: str | Column) -> Column:
    """The string under a case- and accent-insensitive collation.

    Grouping, joining or partitioning on the result treats ``'Ábc'`` and
    ``'abc'`` as equal; ``min``/``max`` of the original column still pick the
    smallest spelling in code-point order.
    """
    return F.collate(_c(col), CASE_ACCENT_INSENSITIVE)


def canonical_enum(col: str | Column, values: Sequence[str]) -> Column:
    """Map a value equal to one of ``values`` ignoring case to its listed spelling.

    Anything else (blanks included) maps to NULL; NULL stays NULL.
    """
    pairs = []
    for v in values:
        pairs += [F.lit(v.lower()), F.lit(v)]
    return F.element_at(F.create_map(*pairs), F.lower(_c(col)))


def grade_band(marks: str | Column) -> Column:
    """Letter grade: >= 90 'A+', >= 80 'A', >= 70 'B', >= 60 'C', otherwise 'F'.

    NULL marks fall through to 'F'.
    """
    m = _c(marks)
    return (F.when(m >= 90, "A+").when(m >= 80, "A").when(m >= 70, "B")
            .when(m >= 60, "C").otherwise("F"))


def sum_or_null(col: str | Column) -> Column:
    """SQL ``SUM``: NULLs skipped, NULL when nothing is summed."""
    return F.sum(_c(col))


def mean_half_up(col: str | Column, places: int = 2) -> Column:
    """Exact mean of an integer or decimal column, rounded half away from zero.

    The column must have at most ``places`` decimals. The mean is computed on integers in units of ``10**-places``: with ``S`` the sum and
    ``n`` the count of non-NULL values, ``sign(S) * ((2|S| + n) div 2n)``. This
    avoids the double rounding of ``round(avg(x), 2)``. NULL when ``n`` is 0.
    """
    units = F.sum((_c(col) * F.lit(10 ** places)).cast("decimal(38,0)"))
    n = F.count(_c(col))
    quotient = F.call_function("div", F.abs(units) * 2 + n, F.lit(2) * n)
    signed = F.when(units < 0, -quotient).otherwise(quotient)
    return F.when(n > 0, signed.cast("decimal(38,0)") / F.lit(10 ** places)).cast(
        f"decimal(38,{places})"
    )


@F.pandas_udf(T.BooleanType())
def is_json_document(s: pd.Series) -> pd.Series:
    """TRUE when the text is exactly one JSON document, NULL for NULL input.

    Arrow-batched. Uses a strict parser: trailing text after the document, and
    the non-standard ``NaN``/``Infinity`` literals, are rejected; repeated
    object keys are allowed, as in JSON itself. Numbers may be of any length;
    documents nested too deeply for the parser (about a thousand levels) are
    rejected.
    """

    def _bad_constant(name: str) -> None:
        raise ValueError(name)

    def check(v: object) -> object:
        if v is None:
            return None
        try:
            json.loads(v, parse_constant=_bad_constant, parse_int=str)
            return True
        except (ValueError, TypeError, RecursionError):
            return False

    return s.map(check).astype("boolean")
