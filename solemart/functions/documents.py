"""Strict JSON parsing in which an invalid array element does not affect the other elements."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from solemart.functions.columns import ColumnOrName, evaluate_once

_JSON_OPTIONS = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "troubled"}


def parse_json_object(text: ColumnOrName, schema: str) -> Column:
    """Parse text with a DDL schema; return null unless it is exactly one complete JSON object.

    Values of the wrong type become null, and non-object array elements have all fields null.

    ``from_json`` ignores trailing text, so the document is both parsed as an object member and
    counted as an array element; no trailing text passes both checks. ``from_json`` also continues
    after an error in a typed field, which suits type mismatches but hides syntax errors. Documents
    flagged as corrupt are therefore reparsed as a string map, where every error is fatal.
    """
    wrapped = F.concat(F.lit('{"document":'), text, F.lit(',"complete":true}'))
    typed = F.from_json(
        wrapped, f"document {schema}, complete boolean, troubled string", _JSON_OPTIONS
    )
    untyped = F.from_json(
        wrapped, "document map<string, string>, complete boolean", _JSON_OPTIONS
    )
    is_object = evaluate_once(
        untyped, lambda parsed: parsed["complete"] & parsed["document"].isNotNull()
    )
    is_single_value = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1

    def extract_valid_document(parsed: Column) -> Column:
        fallback = F.when(
            is_object, _parse_items_individually(text, DataType.fromDDL(schema))
        )
        document = F.when(parsed["complete"], parsed["document"])
        return F.nvl2(parsed["troubled"], fallback, document)

    return F.when(is_single_value, evaluate_once(typed, extract_valid_document))


def _parse_items_individually(text: ColumnOrName, kind: StructType) -> Column:
    """Read each array of structs as an array of strings, then parse each element separately."""
    item_types = {
        field.name: field.dataType.elementType
        for field in kind
        if isinstance(getattr(field.dataType, "elementType", None), StructType)
    }
    string_array = ArrayType(StringType())
    outer_fields = [
        StructField(field.name, string_array) if field.name in item_types else field
        for field in kind
    ]

    def parse_field(parsed: Column, name: str) -> Column:
        if name not in item_types:
            return parsed[name]
        return F.transform(
            parsed[name], lambda item: _parse_items_individually(item, item_types[name])
        )

    def build_struct(parsed: Column) -> Column:
        return F.struct(*(parse_field(parsed, name).alias(name) for name in kind.names))

    outer = F.from_json(text, StructType(outer_fields), _JSON_OPTIONS)
    return evaluate_once(outer, build_struct) if item_types else outer
