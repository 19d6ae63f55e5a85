"""Column expressions shared by the jobs.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation on the executors; none of them calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from crease.schemas import FORMATS


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: str | Column) -> Column:
    """NULL or the empty string.  Text made only of spaces is not blank."""
    return F.coalesce(col_of(c), F.lit("")) == F.lit("")


def not_blank(c: str | Column) -> Column:
    return ~is_blank(c)


def null_if_empty(c: str | Column) -> Column:
    """The empty string becomes NULL; every other value is kept."""
    return F.nullif(col_of(c), F.lit(""))


def strip_ws(c: str | Column) -> Column:
    """Remove leading and trailing white space of any kind (tabs, newlines…)."""
    return F.regexp_replace(col_of(c), r"^\s+|\s+$", "")


def base_name(path: str | Column) -> Column:
    """Last segment of a ``/``-separated path."""
    return F.substring_index(col_of(path), "/", -1)


def match_id_from_path(path: str | Column) -> Column:
    """File name without folders and without its last extension.

    ``.../tests_json/64100.json`` gives ``64100`` and ``.../64100.v2.json``
    gives ``64100.v2``.  As with the usual ``splitext`` rule, dots at the start
    of a name do not begin an extension, so ``.json`` stays ``.json``.
    """
    return F.regexp_replace(base_name(path), r"^(\.*[^.].*)\.[^.]*$", "$1")


def format_rank(fmt: str | Column) -> Column:
    """Position of a format in donor order: test 0, odi 1, t20 2."""
    expr = F.lit(None).cast("int")
    for i, name in reversed(list(enumerate(FORMATS))):
        expr = F.when(col_of(fmt) == name, F.lit(i)).otherwise(expr)
    return expr


def donor_order(fmt: str | Column = "format", match_id: str | Column = "match_id", path: str | Column = "path") -> Column:
    """Sort key of the donor pool: format (test, odi, t20), match_id as text, path."""
    return F.struct(format_rank(fmt).alias("r"), col_of(match_id).alias("m"), col_of(path).alias("p"))


def route_format(match_type: str | Column) -> Column:
    """Format by substring test on a lower-cased match type, in the order
    test, odi, t20 (so ``it20`` is t20); NULL when none matches."""
    mt = col_of(match_type)
    expr = F.lit(None).cast("string")
    for name in reversed(FORMATS):
        expr = F.when(mt.contains(name), F.lit(name)).otherwise(expr)
    return expr


def decimal_number(text: str | Column) -> Column:
    """Integer value of a decimal number written as text, truncated toward
    zero: optional sign, digits, optional fraction or exponent, surrounding
    white space ignored.  Anything else (``''``, ``final``, ``NaN``) is NULL."""
    t = strip_ws(text)
    pattern = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
    whole = F.regexp_extract(t, r"^([+-]?[0-9]*)", 1)
    plain = F.when(whole.rlike("[0-9]"), whole.try_cast("bigint")).otherwise(F.lit(0).cast("bigint"))
    value = F.when(t.rlike("[eE]"), t.try_cast("double").try_cast("bigint")).otherwise(plain)
    return F.when(t.rlike(pattern), value).otherwise(F.lit(None).cast("bigint"))
