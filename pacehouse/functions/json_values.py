"""Strict JSON parsing.

By default, ``from_json`` ignores trailing content, returns partial results for malformed documents and coerces
any value to a string. The pipeline must distinguish truncated payloads from complete ones, and the number 7 from
the string "7". The few ambiguous documents are therefore parsed again, only to validate their syntax or types.
"""

from collections.abc import Iterable, Mapping
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'fault')"

# (prefix, suffix) pairs that wrap the input in an array or an object. Crafted input can escape either wrapper,
# but not both: its first unmatched closing bracket is a syntax error in one of them.
_ARRAY_WRAPPER = ('{"docs":[', '],"end":true}')
_OBJECT_WRAPPER = ('{"doc":', ',"end":true}')

# Matches any string that could have been coerced from a non-string JSON value.
_MAYBE_COERCED = r'^([\[{"]|(true|false|-?\d[\d.eE+-]*)$)'


class JsonField(NamedTuple):
    """The dot-separated path and expected SQL type of a JSON field."""

    path: str
    sql_type: str

    @property
    def is_string(self) -> bool:
        return self.sql_type == "string"


def with_json_fields(
    df: DataFrame, json_expr: str, fields: Mapping[str, JsonField]
) -> DataFrame:
    """Parse the JSON returned by the SQL expression ``json_expr`` and add a column for each of the ``fields``.

    Missing values and type mismatches become null. Also adds ``well_formed`` (the input is exactly one JSON
    object) and ``well_typed`` (it is well formed and has no type mismatches). If an object has duplicate keys,
    which value is used is unspecified.
    """
    parsed = _parse_wrapped_json_sql(
        json_expr,
        _ARRAY_WRAPPER,
        f"docs array<{_struct_type(fields.values())}>, end boolean, fault string",
    )
    # ``fault`` is set on type mismatches and syntax errors. A parse that reads no document fields detects only the latter.
    is_single_value = " AND ".join(
        f"{_parse_wrapped_json_sql(json_expr, wrapper, 'end boolean')}.end"
        for wrapper in (_OBJECT_WRAPPER, _ARRAY_WRAPPER)
    )
    has_valid_syntax = f"if(_frame.fault IS NULL AND NOT contains({json_expr}, ']'), true, {is_single_value})"
    document = f"if(_frame.end AND size(_frame.docs) = 1 AND {has_valid_syntax}, get(_frame.docs, 0), NULL)"

    values = {
        name: _strict_value_sql(json_expr, field) for name, field in fields.items()
    }
    type_checks = [
        f"_doc.{field.path} <=> {values[name]}"
        for name, field in fields.items()
        if field.is_string
    ]
    return (
        df.selectExpr("*", f"{parsed} AS _frame")
        .selectExpr(
            "*",
            f"inline(array(struct({document} AS _doc, _frame.fault IS NULL AS _is_clean)))",
        )
        .selectExpr(
            "* EXCEPT (_frame, _doc, _is_clean)",
            "_doc IS NOT NULL AS well_formed",
            " AND ".join(["_doc IS NOT NULL", "_is_clean", *type_checks])
            + " AS well_typed",
            *(f"{value} AS {name}" for name, value in values.items()),
        )
    )


def evaluate_once(value: Column) -> Column:
    """Evaluate an expensive column once per row. The generator stops Spark inlining it into each filter using it."""
    return F.explode(F.array(value))


def _parse_wrapped_json_sql(
    json_expr: str, wrapper: tuple[str, str], schema: str
) -> str:
    return f"from_json(concat('{wrapper[0]}', {json_expr}, '{wrapper[1]}'), '{schema}', {_JSON_OPTIONS})"


def _struct_type(fields: Iterable[JsonField], depth: int = 0) -> str:
    struct_fields = []
    for key, group in groupby(
        sorted(fields), lambda field: field.path.split(".")[depth]
    ):
        subfields = list(group)
        is_leaf = subfields[0].path.count(".") == depth
        struct_fields.append(
            f"{key}: {subfields[0].sql_type if is_leaf else _struct_type(subfields, depth + 1)}"
        )
    return f"struct<{', '.join(struct_fields)}>"


def _strict_value_sql(json_expr: str, field: JsonField) -> str:
    value = f"_doc.{field.path}"
    if not field.is_string:
        return value
    # Parse only this field as a variant, because parsing the whole document as one fails on duplicate keys.
    variant = f"from_json({json_expr}, '{_struct_type([JsonField(field.path, 'variant')])}').{field.path}"
    is_string = f"schema_of_variant({variant}) = 'STRING'"
    # Nest the conditions, because the optimizer may reorder an AND and run the second parse for every row.
    return f"if({value} RLIKE r'{_MAYBE_COERCED}', if({is_string}, {value}, NULL), {value})"
