"""User-supplied business rules plugged into Spark.

Built-in expressions are preferred everywhere; these show the extension
points a data team uses when a rule lives in Python.  All are Arrow-batched
(pandas UDFs, Arrow UDTFs), never row-at-a-time pickled UDFs.
"""

from __future__ import annotations

import calendar
import datetime as _dt
from decimal import ROUND_DOWN, Decimal

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

# Price tiers: (label, exclusive upper bound); the last tier is open.
PRICE_TIERS = [("budget", 50), ("standard", 300), ("premium", 1000)]
TOP_TIER = "luxury"
UNKNOWN_TIER = "unknown"


@pandas_udf(T.StringType())
def price_tier_udf(price: pd.Series) -> pd.Series:
    """The price-tier rule as a vectorised scalar function."""
    tier = pd.Series(TOP_TIER, index=price.index)
    known = price.notna()
    for label, upper in reversed(PRICE_TIERS):
        tier[known & (price.where(known, upper) < upper)] = label
    return tier.where(known, UNKNOWN_TIER)


def price_tier_expr(price: Column) -> Column:
    """The same rule as a built-in conditional expression."""
    expr = F.when(price.isNull(), F.lit(UNKNOWN_TIER))
    for label, upper in PRICE_TIERS:
        expr = expr.when(price < F.lit(upper), F.lit(label))
    return expr.otherwise(F.lit(TOP_TIER))


@pandas_udf(T.DoubleType())
def weighted_mean_udaf(value: pd.Series, weight: pd.Series) -> float:
    """Weighted mean sum(value * weight) / sum(weight), computed in decimal
    arithmetic; NULL when the weights sum to 0.  Inputs may be pre-combined
    (one row per distinct value with its summed weight) without changing the
    result."""
    total = sum(int(w) for w in weight)
    if total == 0:
        return None
    num = sum(Decimal(v) * int(w) for v, w in zip(value, weight))
    return float(num / total)


@pandas_udf(T.DoubleType())
def median_from_counts_udaf(value: pd.Series, count: pd.Series) -> float:
    """Exact median (mean of the two middle values for an even count) of a
    multiset given as distinct values with their multiplicities."""
    pairs = sorted((Decimal(v), int(c)) for v, c in zip(value, count) if int(c) > 0)
    n = sum(c for _, c in pairs)
    if n == 0:
        return None

    def at(k: int) -> Decimal:  # k-th smallest, 0-based
        seen = 0
        for v, c in pairs:
            seen += c
            if k < seen:
                return v
        raise IndexError(k)

    if n % 2:
        return float(at(n // 2))
    return float((at(n // 2 - 1) + at(n // 2)) / 2)


def _add_months(d: _dt.date, k: int) -> _dt.date:
    y, m = divmod(d.month - 1 + k, 12)
    y, m = d.year + y, m + 1
    return _dt.date(y, m, min(d.day, calendar.monthrange(y, m)[1]))


# Orders paying at least this much are split into three monthly instalments.
INSTALMENT_THRESHOLD = Decimal("600.00")
INSTALMENT_COUNT = 3


def instalment_udtf():
    """A table function ``instalment_plan(amount, paid_date)`` yielding
    ``(instalment_no, due_date, amount)`` rows whose amounts sum to ``amount``."""
    from pyspark.sql.functions import udtf

    schema = T.StructType([T.StructField("instalment_no", T.IntegerType()),
                           T.StructField("due_date", T.DateType()),
                           T.StructField("amount", T.DecimalType(18, 2))])

    @udtf(returnType=schema)
    class InstalmentPlan:
        def eval(self, amount, paid_date):
            if amount is None or paid_date is None:
                return
            amount = Decimal(amount)
            if amount >= INSTALMENT_THRESHOLD:
                part = (amount / INSTALMENT_COUNT).quantize(Decimal("0.01"), rounding=ROUND_DOWN)
                parts = [part] * (INSTALMENT_COUNT - 1)
                parts.append(amount - part * (INSTALMENT_COUNT - 1))
            else:
                parts = [amount]
            for k, p in enumerate(parts):
                yield k + 1, _add_months(paid_date, k), p

    return InstalmentPlan
