"""JSON inspection built on Spark's VARIANT type.

The feeds mix JSON numbers with quoted numbers, arrays with lone objects and
whole texts with truncated ones, and the decoders must tell these apart. Parsing
once into a VARIANT keeps every check JVM-side and inside whole-stage codegen:
``try_parse_json`` is null for text that is not valid JSON, and
``schema_of_variant`` names the JSON type of any value.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER_TYPE_PATTERN = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(\d+,\d+\))$"


def parse(text: Column) -> Column:
    """The text as a VARIANT; null when the text is null or not valid JSON."""
    return F.try_parse_json(text)


def field(v: Column, name: str) -> Column:
    """The value of a top-level field as a VARIANT; null when the field is absent
    or ``v`` is not an object. A field holding JSON null gives a VARIANT null."""
    return F.try_variant_get(v, f"$.{name}", "variant")


def json_type(v: Column) -> Column:
    """The JSON type of a VARIANT as Spark names it (``STRING``, ``BIGINT``,
    ``DECIMAL(6,2)``, ``DOUBLE``, ``BOOLEAN``, ``VOID`` for null, ``OBJECT<...>``,
    ``ARRAY<...>``); null for a SQL null."""
    return F.schema_of_variant(v)


def is_present(v: Column) -> Column:
    """True when the value exists and is not JSON null."""
    return v.isNotNull() & ~F.is_variant_null(v)


def is_number(v: Column) -> Column:
    """True when the value is a JSON number (not a quoted one)."""
    return F.coalesce(json_type(v).rlike(NUMBER_TYPE_PATTERN), F.lit(False))


def is_string(v: Column) -> Column:
    return F.coalesce(json_type(v) == F.lit("STRING"), F.lit(False))


def is_object(v: Column) -> Column:
    return F.coalesce(F.try_variant_get(v, "$", "map<string,variant>").isNotNull(), F.lit(False))


def as_array(v: Column) -> Column:
    """The elements of a JSON array as ``ARRAY<VARIANT>``; null for anything else."""
    return F.try_variant_get(v, "$", "array<variant>")


def as_double(v: Column) -> Column:
    return F.try_variant_get(v, "$", "double")


def as_string(v: Column) -> Column:
    return F.try_variant_get(v, "$", "string")


def number_field(v: Column, name: str) -> Column:
    """A field as DOUBLE when it holds a JSON number, else null."""
    f = field(v, name)
    return F.when(is_number(f), as_double(f))


def string_field(v: Column, name: str) -> Column:
    """A field as STRING when it holds a JSON string, else null."""
    f = field(v, name)
    return F.when(is_string(f), as_string(f))


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]
