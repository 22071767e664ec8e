"""Typed reads: documents or rows as records of a type that the caller declares.

A record type is a Spark ``StructType``; fields may be records and lists
themselves.  Every value is bound on its own, so one bad field leaves the
others alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from custlens.functions.json import json_double, json_is_number, json_long, json_text, json_type, object_fields, read_json
from custlens.functions.times import parse_time_text
from custlens.schemas import conform


def typed_value(v: Column, kind: T.DataType) -> Column:
    """A JSON value as ``kind``; NULL when it is missing, null or of another JSON type.

    Text, whole numbers, numbers and booleans must be just that: ``"7"`` is no
    number.  A whole number that doesn't fit is NULL.  Times and dates are text
    in the producers' layouts, fraction dropped.  Decimals are rounded to their scale.
    """
    if isinstance(kind, T.StructType):
        # An object without any of the fields is still a record; anything else is none.
        return F.when(json_type(v).startswith("OBJECT"), typed_record(object_fields(v), kind))
    if isinstance(kind, T.ArrayType):
        return F.transform(F.try_variant_get(v, "$", "array<variant>"), lambda item: typed_value(item, kind.elementType))
    if isinstance(kind, T.MapType):
        return F.transform_values(object_fields(v), lambda _, item: typed_value(item, kind.valueType))
    if isinstance(kind, T.StringType):
        return json_text(v)
    if isinstance(kind, T.BooleanType):
        return F.when(json_type(v) == "BOOLEAN", F.try_variant_get(v, "$", "boolean"))
    if isinstance(kind, T.IntegralType):
        return json_long(v).try_cast(kind)
    if isinstance(kind, T.FractionalType) and not isinstance(kind, T.DecimalType):
        return json_double(v).cast(kind)
    if isinstance(kind, T.DecimalType):
        return F.when(json_is_number(v), F.try_variant_get(v, "$", kind.simpleString()))
    if isinstance(kind, (T.TimestampType, T.DateType)):
        return parse_time_text(json_text(v)).cast(kind)
    if isinstance(kind, T.VariantType):
        return v
    raise TypeError(f"no JSON value can be read as {kind.simpleString()}")


def typed_record(fields: Column, record: T.StructType) -> Column:
    """An object's fields (``map<string, variant>``) as a record, bound by exact field name."""
    return F.struct(*[typed_value(fields[f.name], f.dataType).alias(f.name) for f in record.fields])


def load_records(
    rows: DataFrame, record: T.StructType, body: str | None = None, keep: tuple[str, ...] = (), strict: bool = False
) -> DataFrame:
    """Rows as records of a declared type: the columns in ``keep``, then the record's fields.

    With ``body``, that column holds each record as JSON text.  Rows whose text
    is missing or not one JSON object are left out; keys may be unquoted unless
    ``strict``.  Fields that aren't declared are ignored.

    Without ``body``, the rows' own columns are bound (see :func:`custlens.schemas.conform`).
    """
    if body is None:
        return conform(rows, record, keep)
    read = read_json(body, lambda doc: typed_record(object_fields(doc), record), strict)
    return rows.select(*keep, read.alias("_record")).where(F.col("_record").isNotNull()).select(*keep, "_record.*")
