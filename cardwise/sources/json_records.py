"""Typed reading of JSON text with exact rules on value kinds.

Text is parsed by ``from_json`` with the declared fields as ``VARIANT`` values,
and each field is taken only when the JSON value has the declared kind: a number
sent as a string, or a string sent as a number, gives NULL in that field alone.
Of a key that an object repeats, the last value counts.  Everything runs as
built-in expressions on the executors.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StringType, StructField, StructType, TimestampType, VariantType

_INTEGER_KINDS = ["TINYINT", "SMALLINT", "INT", "BIGINT"]
_DIGITS = r"\A[+-]?[0-9]+\z"
#: What Spark's parser allows beyond JSON.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END = "end of text"


def _named(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def _variants(schema: StructType) -> StructType:
    return StructType([StructField(f.name, VariantType()) for f in schema.fields])


def json_object(text: str | Column, schema: StructType) -> Column:
    """The fields of ``schema`` in a text that is one complete JSON object and nothing else, as VARIANTs; else NULL.

    The parser stops behind the first value, so the text is read as the first
    element of an array whose second holds the text's own hash: whatever
    follows the object breaks the array or moves the hash.
    """
    text = F.col(text) if isinstance(text, str) else text
    mark = F.xxhash64(text)
    fields = _variants(schema).add(_END, VariantType())
    pair = F.from_json(F.concat(F.lit("["), text, F.lit(f',{{"{_END}":'), mark.cast("string"), F.lit("}]")), ArrayType(fields), _STRICT)
    return _named(pair, lambda p: F.when((F.size(p) == 2) & (F.try_variant_get(p[1][_END], "$", "bigint") == mark), p[0]))


def json_items(text: str | Column) -> Column:
    """The elements of a text that is one complete JSON array: ``text`` and whether it ``is_object``; else NULL.

    Elements are told apart without looking inside them, so an odd one costs no
    other.  A string comes without its quotes; a second reading, in which every
    string begins with a letter, tells it from an object.
    """
    text = F.col(text) if isinstance(text, str) else text
    mark = F.xxhash64(text).cast("string")
    pair = F.from_json(F.concat(F.lit("["), text, F.lit(',["'), mark, F.lit('"]]')), "array<array<string>>", _STRICT)
    lettered = F.from_json(F.regexp_replace(text, r'"((?:[^"\\]++|\\.)*+)"', '"s$1"'), "array<string>", _STRICT)

    def item(x: Column, y: Column) -> Column:
        return F.struct(x.alias("text"), F.coalesce(F.startswith(y, F.lit("{")), F.lit(False)).alias("is_object"))

    return _named(pair, lambda p: F.when((F.size(p) == 2) & (p[1][0] == mark), F.zip_with(p[0], lettered, item)))


def item_fields(text: str | Column, schema: StructType) -> Column:
    """The fields of ``schema`` in an object that ``json_items`` found, as VARIANTs."""
    return F.from_json(text, _variants(schema), _STRICT)


def kind(v: Column) -> Column:
    """The JSON kind of a VARIANT: ``OBJECT<...>``, ``ARRAY<...>``, ``BIGINT``, ``STRING``, ``VOID``..."""
    return F.schema_of_variant(v)


def json_string(v: Column) -> Column:
    return F.when(kind(v) == "STRING", F.try_variant_get(v, "$", "string"))


def json_integer(v: Column) -> Column:
    return F.when(kind(v).isin(_INTEGER_KINDS), F.try_variant_get(v, "$", "bigint"))


def json_number(v: Column) -> Column:
    k = kind(v)
    numeric = k.isin(_INTEGER_KINDS) | k.startswith("DECIMAL") | (k == "DOUBLE") | (k == "FLOAT")
    return F.when(numeric, F.try_variant_get(v, "$", "double"))


def json_integer_or_digits(v: Column) -> Column:
    """A JSON integer, or a JSON string of an optional sign and ASCII digits read as that number."""
    text = json_string(v)
    return F.coalesce(json_integer(v), F.when(text.rlike(_DIGITS), text.try_cast("bigint")))


def typed_fields(v: Column, schema: StructType, digit_strings: Sequence[str] = ()) -> list[Column]:
    """One column per schema field, from a JSON object's fields as VARIANTs, by the kind rules.

    Strings must be JSON strings, integers JSON integers (or, for the fields
    in ``digit_strings``, all-digit strings), doubles any JSON number, and
    timestamps JSON strings holding an ISO 8601 instant.
    """
    out = []
    for field in schema.fields:
        value = v[field.name]
        if isinstance(field.dataType, StringType):
            col = json_string(value)
        elif isinstance(field.dataType, LongType):
            col = json_integer_or_digits(value) if field.name in digit_strings else json_integer(value)
        elif isinstance(field.dataType, IntegerType):
            col = json_integer(value)
        elif isinstance(field.dataType, DoubleType):
            col = json_number(value)
        elif isinstance(field.dataType, TimestampType):
            col = json_string(value).try_cast("timestamp")
        else:
            raise TypeError(f"unsupported field type {field.dataType} for {field.name}")
        out.append(col.cast(field.dataType).alias(field.name))
    return out
