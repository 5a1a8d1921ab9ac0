"""Type-strict access to JSON fields.

JSON text is parsed once into a VARIANT; a field is read only when its JSON
type matches (a string field must hold a JSON string, a number field a JSON
number), so a wrongly typed field is null instead of being coerced.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from riverline.functions.text import parse_decimal

NUMERIC_TYPE_PATTERN = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(.*\))$"


def parse(text: Column) -> Column:
    """JSON text as VARIANT; null when the text is not one valid JSON value.

    The parser ignores what follows a value.  Nothing can follow an object whose only
    ``}`` ends the text; any other text is read inside an array and inside an object:
    nothing but the value itself fits both."""
    flat = text.startswith("{") & (F.instr(text, "}") == F.length(text))
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    named = F.try_parse_json(F.concat(F.lit('{"a":'), text, F.lit("}")))
    single = F.when(named.isNotNull() & F.try_variant_get(listed, "$[1]", "variant").isNull(), F.try_variant_get(listed, "$[0]", "variant"))
    return F.when(flat, F.try_parse_json(text)).otherwise(single)


def json_type(v: Column, path: str | None = None) -> Column:
    """JSON type name of the value (at ``path``), e.g. ``STRING``, ``BIGINT``,
    ``OBJECT<...>``; null when absent."""
    node = v if path is None else F.try_variant_get(v, path, "variant")
    return F.schema_of_variant(node)


def is_object(v: Column) -> Column:
    return json_type(v).startswith("OBJECT")


def string_field(v: Column, path: str) -> Column:
    return F.when(json_type(v, path) == "STRING", F.try_variant_get(v, path, "string"))


def number_field(v: Column, path: str) -> Column:
    return F.when(json_type(v, path).rlike(NUMERIC_TYPE_PATTERN), F.try_variant_get(v, path, "double"))


def number_or_numeric_string(v: Column, path: str) -> Column:
    """A JSON number, or a JSON string holding a decimal number, as DOUBLE."""
    t = json_type(v, path)
    return F.when(t.rlike(NUMERIC_TYPE_PATTERN), F.try_variant_get(v, path, "double")).when(
        t == "STRING", parse_decimal(F.try_variant_get(v, path, "string"), "double")
    )
