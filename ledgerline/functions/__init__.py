"""Column-level helpers shared by the operators and plans.

All of them build JVM-side expressions from ``pyspark.sql.functions``, so they stay
inside whole-stage code generation. The only Python helper is ``nfc``, a vectorised
pandas UDF for Unicode normalisation, which Spark SQL has no built-in for.
"""

from __future__ import annotations

import datetime as _dt

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(38, 6)


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c: str | Column) -> Column:
    """Cast an exact sum to the reporting type decimal(38,6)."""
    return col(c).cast(MONEY)


def signed_amount(amount: str = "transaction_amount", sign: str = "transaction_sign") -> Column:
    """amount x sign; NULL when either is NULL."""
    return F.col(amount) * F.col(sign)


def net_flow(amount: str = "transaction_amount", sign: str = "transaction_sign") -> Column:
    """Sum of amount x sign; NULL when no row has both values."""
    return money(F.sum(signed_amount(amount, sign)))


def side_sum(
    side: int,
    amount: str = "transaction_amount",
    sign: str = "transaction_sign",
    zero_when_none: bool = True,
) -> Column:
    """Sum of amounts whose sign equals ``side`` (+1 income, -1 expense, both positive).

    ``zero_when_none`` picks between the two conventions of the ledger jobs: 0 when no
    row matches (statements, turnover) or NULL (features).
    """
    total = F.sum(F.when(F.col(sign) == side, F.col(amount)))
    if zero_when_none:
        total = F.coalesce(total, F.lit(0))
    return money(total)


def month_key(date: str | Column) -> Column:
    """``yyyy-MM`` text of a date, the partition key of the month-partitioned tables."""
    return F.date_format(col(date), "yyyy-MM")


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col(ts)) / 86400).cast("int"))


#: Text that is a decimal number, with an exponent if need be.
DECIMAL_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def to_number(c: Column, data_type: T.DataType) -> Column:
    """Convert a value to double the way a forgiving number parser would.

    Numbers stay numbers, text is trimmed and parsed, and anything unparseable, NaN
    and NULL become NULL.
    """
    if isinstance(data_type, T.NumericType):
        value = c.cast("double")
    elif isinstance(data_type, T.StringType):
        text = F.trim(c)
        value = F.when(text.rlike(DECIMAL_NUMBER), text.try_cast("double"))
    else:
        value = F.lit(None).cast("double")
    return F.when(F.isnan(value), F.lit(None).cast("double")).otherwise(value)


def typed_literal(text: str, data_type: T.DataType) -> Column:
    """A value given as text, converted to ``data_type``; NULL when it is not a valid literal.

    Converting the text (rather than the column) keeps comparisons in the column's own
    type, so ``'1.5'`` never matches the integer 1.
    """
    if isinstance(data_type, T.StringType):
        return F.lit(text)
    value = F.lit(text).try_cast(data_type)
    if isinstance(data_type, T.DecimalType):
        # A cast rounds to the column's scale; a value that needs more digits is not valid.
        return F.when(value == F.lit(text).try_cast(T.DecimalType(38, 18)), value)
    return value


def month_bounds(start: _dt.date, end: _dt.date) -> tuple[str, str]:
    return start.strftime("%Y-%m"), end.strftime("%Y-%m")


@F.pandas_udf(T.StringType())
def nfc(s: pd.Series) -> pd.Series:
    """Unicode NFC normalisation, batch-wise over Arrow."""
    return s.str.normalize("NFC")


def normalized_name(c: str | Column) -> Column:
    """NFC, trimmed, inner white-space runs collapsed to one space, lower case."""
    text = nfc(col(c))
    text = F.regexp_replace(text, r"^\s+|\s+$", "")
    text = F.regexp_replace(text, r"\s+", " ")
    return F.lower(text)


def as_date(value: _dt.date | str) -> _dt.date:
    return _dt.date.fromisoformat(value) if isinstance(value, str) else value
