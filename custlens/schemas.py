"""Record types of the analysis jobs and binding tables to them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from custlens.functions.times import parse_time_text

# An app event as the funnel jobs read it.
EVENT = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("event_time", T.TimestampType()),
    ]
)

# A payment trade as the RFM jobs read it.
TRADE = T.StructType(
    [
        T.StructField("trade_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("pay_time", T.TimestampType()),
        T.StructField("amount", T.DoubleType()),
    ]
)

# A user profile record.
USER = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("age", T.IntegerType()),
    ]
)


# An entry of the audit log, with the user who acted.
AUDIT_ENTRY = T.StructType(
    [
        T.StructField("action", T.StringType()),
        T.StructField("user", T.StructType([T.StructField("id", T.LongType()), T.StructField("ip", T.StringType())])),
        T.StructField("detail", T.StringType()),
    ]
)


def conform(df: DataFrame, schema: T.StructType, keep: Sequence[str] = ()) -> DataFrame:
    """Bind a table to a record type by field name, casting each field explicitly, after the columns in ``keep``.

    Time fields held as text are parsed with the producers' layouts; other
    casts are ANSI-safe (``try_cast``).  A missing field raises instead of
    silently becoming NULL.
    """
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"missing fields for {schema.simpleString()}: {missing}")
    cols = []
    source = dict(df.dtypes)
    for f in schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.TimestampType) and source[f.name] == "string":
            c = parse_time_text(c)
        elif source[f.name] != f.dataType.simpleString():
            c = c.try_cast(f.dataType)
        cols.append(c.alias(f.name))
    return df.select(*keep, *cols)
