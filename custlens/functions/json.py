"""Reading JSON text held in string columns.

Documents and event attributes arrive as JSON text.  ``json_object`` reads the
text as a top-level JSON object into ``map<string, variant>``: the map is NULL
when the text is missing, broken, truncated or not an object, and each value
keeps its JSON type, so a number can be told from a string holding digits.

``strict=True`` accepts only standard JSON (quoted keys, double quotes);
``strict=False`` also accepts unquoted keys such as ``{test: 7}``.  Single
quotes and non-numeric numbers (NaN, Infinity) are rejected in both modes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_OBJECT = T.MapType(T.StringType(), T.VariantType())


def _options(strict: bool) -> dict[str, str]:
    return {
        "allowUnquotedFieldNames": "false" if strict else "true",
        "allowSingleQuotes": "false",
        "allowNonNumericNumbers": "false",
        "allowNumericLeadingZeros": "false",
        "mode": "PERMISSIVE",
    }


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used, in filters too."""
    return F.element_at(F.transform(F.array(value), use), 1)


def read_json(c: Column | str, use: Callable[[Column], Column], strict: bool = True) -> Column:
    """``use`` of the JSON object in a text, as a variant; NULL unless the text is one object and nothing else.

    The text is parsed once, however often ``use`` refers to it.  Spark's
    reader ignores what follows the first value, so the text is read as a field
    of another object, in front of a second field: anything after the object
    then breaks the reading or adds a field.
    """
    text = F.col(c) if isinstance(c, str) else c
    framed = F.from_json(F.concat(F.lit('{"doc":'), text, F.lit(',"end":0}')), _OBJECT, _options(strict))

    def checked(read: Column) -> Column:
        return F.when((F.size(read) == 2) & F.map_contains_key(read, "end"), use(read["doc"]))

    return F.when(F.ltrim(text, F.lit(" \t\r\n")).startswith("{"), _once(framed, checked))


def one_json_object(c: Column | str, strict: bool = True) -> Column:
    """True when the text is one JSON object and nothing else."""
    return F.coalesce(read_json(c, lambda doc: F.lit(True), strict), F.lit(False))


def object_fields(v: Column) -> Column:
    """A JSON object's fields as ``map<string, variant>``; NULL for any other JSON type."""
    return F.try_variant_get(v, "$", "map<string,variant>")


def json_object(c: Column | str, strict: bool = True) -> Column:
    """JSON object text to ``map<string, variant>``; NULL when unreadable."""
    return read_json(c, object_fields, strict)


def json_field(doc: Column, name: str) -> Column:
    """A top-level field of an object given as a variant; NULL when absent."""
    return F.try_variant_get(doc, f'$["{name}"]', "variant")


def json_type(v: Column) -> Column:
    """JSON type of a variant value: BIGINT, DECIMAL(p,s), DOUBLE, STRING, BOOLEAN, VOID, OBJECT<...>, ARRAY<...>."""
    return F.schema_of_variant(v)


def json_is_number(v: Column) -> Column:
    """True when the value is a JSON number (integer or decimal), False otherwise (NULL-safe)."""
    t = json_type(v)
    return F.coalesce(
        t.isin("BIGINT", "DOUBLE", "FLOAT", "INT", "SMALLINT", "TINYINT") | t.startswith("DECIMAL"),
        F.lit(False),
    )


def json_is_integer(v: Column) -> Column:
    """True when the value is a JSON integer that fits in 64 bits."""
    t = json_type(v)
    return F.coalesce(t.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), F.lit(False))


def json_is_string(v: Column) -> Column:
    """True when the value is a JSON string."""
    return F.coalesce(json_type(v) == F.lit("STRING"), F.lit(False))


def json_double(v: Column) -> Column:
    """A JSON number as DOUBLE; NULL for any other JSON type."""
    return _once(v, lambda x: F.when(json_is_number(x), F.try_variant_get(x, "$", "double")))


def json_long(v: Column) -> Column:
    """A JSON integer as BIGINT; NULL for any other JSON type."""
    return _once(v, lambda x: F.when(json_is_integer(x), F.try_variant_get(x, "$", "bigint")))


def json_text(v: Column) -> Column:
    """A JSON string's text; NULL for any other JSON type."""
    return _once(v, lambda x: F.when(json_is_string(x), F.try_variant_get(x, "$", "string")))
