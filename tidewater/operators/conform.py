"""Conforming text extracts to typed columns without dropping rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text accepted for a timestamp: date, time and up to six fraction digits.
TIMESTAMP_TEXT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$"


def _parse(text: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.TimestampType):
        return F.when(text.rlike(TIMESTAMP_TEXT), F.try_to_timestamp(
            text, F.lit("yyyy-MM-dd HH:mm:ss[.SSSSSS]")))
    if isinstance(dtype, T.StringType):
        return text
    return text.try_cast(dtype)


def conform(df: DataFrame, types: Mapping[str, T.DataType], required: Sequence[str] = (),
            lower: Sequence[str] = (), keep: Sequence[str] = ()) -> DataFrame:
    """Trim every text value (blank becomes NULL), cast it to its target type
    and collect sorted reasons: ``bad_<col>`` when non-NULL text fails its
    cast, ``missing_<col>`` when a required value ends up NULL.  Every input
    row is kept, with NULL in place of values that failed."""
    out, reasons = [], []
    for c, dtype in types.items():
        text = F.trim(F.col(c))
        text = F.when(text != "", text)
        value = _parse(text, dtype)
        if c in lower:
            value = F.lower(value)
        out.append(value.alias(c))
        reasons.append(F.when(text.isNotNull() & value.isNull(), F.lit(f"bad_{c}")))
        if c in required:
            reasons.append(F.when(value.isNull(), F.lit(f"missing_{c}")))
    tags = F.array_sort(F.array_compact(F.array(*reasons)))
    return df.select(*keep, *out, tags.alias("reasons"))
