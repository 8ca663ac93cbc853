"""JSON expressions for message payloads and change-capture envelopes.

Spark's JSON readers are lenient: they stop after the first complete value, so
``{"a":1} x`` parses. A payload is therefore read as the first element of an array that ends in a
marker. It counts as *one JSON object* only if it starts with ``{`` and the marker comes second, which
the same parse tells. A member of an unexpected type is NULL and leaves the others as they are.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_LEADING_BRACE = r"^[ \t\r\n]*\{"
_BLANK = r"(?U)^\s*\z"
_END = "__end__"
_STRICT = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Change-capture envelope: every member the capture tool writes. Row values are text or
# null; maps keep non-string JSON values as their JSON text.
ENVELOPE_FIELDS = (
    "data ARRAY<MAP<STRING,STRING>>, old ARRAY<MAP<STRING,STRING>>, type STRING, "
    "database STRING, `table` STRING, es BIGINT, ts BIGINT, id BIGINT, isDdl BOOLEAN, "
    "`sql` STRING, mysqlType MAP<STRING,STRING>, sqlType MAP<STRING,STRING>"
)


# The envelope without row images: data elements stay raw JSON text (counted, not decoded).
# Jobs that read only the header (type, table, times, DDL flag, row count) parse faster.
ENVELOPE_HEADER_FIELDS = (
    "data ARRAY<STRING>, type STRING, database STRING, `table` STRING, es BIGINT, ts BIGINT, "
    "isDdl BOOLEAN, `sql` STRING, mysqlType MAP<STRING,STRING>"
)


def parse_once(df, text: Column, fields_ddl: str, out: str):
    """Add ``out``: ``text`` parsed as one JSON object into a struct of ``fields_ddl`` (NULL unless valid).

    The parse sits inside a one-element ``explode`` so later filters on its result cannot
    be rewritten to repeat the (expensive) parse; each payload is parsed exactly once.
    """
    marked = F.concat(F.lit("["), text, F.lit(f',{{"{_END}":1}}]'))
    parsed = df.select("*", F.explode(F.array(F.from_json(marked, f"array<struct<{_END} INT, {fields_ddl}>>", _STRICT))).alias(_END))
    whole = text.rlike(_LEADING_BRACE) & (F.size(_END) == 2) & (F.col(_END)[1][_END] == 1)
    return parsed.withColumn(out, F.when(whole, F.col(_END)[0])).drop(_END)


def elements(text: Column, name: str, parsed: Column) -> Column:
    """Member ``name`` as an array of maps, of which an element that is no object becomes NULL.

    ``parsed`` is what a plain parse found. It gives up the whole array for one such element; only then, the
    array is read again, element by element.
    """
    raw = F.from_json(text, f"`{name}` ARRAY<STRING>", _STRICT)[name]
    each = F.transform(raw, lambda x: F.from_json(x, "MAP<STRING,STRING>"))
    return F.when(parsed.isNull() & text.rlike(rf'"{name}"\s*:\s*\['), each).otherwise(parsed)


def reject_reason(text: Column, parsed: Column) -> Column:
    """'null', 'empty' (blank text) or 'malformed' for a payload that is not one JSON object."""
    return (F.when(text.isNull(), F.lit("null"))
            .when(text.rlike(_BLANK), F.lit("empty"))
            .when(parsed.isNull(), F.lit("malformed")))


_SPACE = re.compile(r"[ \t\r\n]*")
#: A member without escapes whose value is a string, a number or null: most members of a row, read at once.
_PLAIN_MEMBER = re.compile(r'[ \t\r\n]*"([^"\\\x00-\x1f]*+)"[ \t\r\n]*:[ \t\r\n]*("[^"\\\x00-\x1f]*+"|null|-?[0-9][0-9.eE+-]*+)[ \t\r\n]*(?=[,}])')
_LOWER = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}
_NUMBERS_AS_TEXT = json.JSONDecoder(parse_int=str, parse_float=str)


def _skip(text: str, at: int) -> int:
    return _SPACE.match(text, at).end()


def object_members(text: str, at: int = 0) -> Iterator[tuple[str, object, int, int]]:
    """Every member of the valid JSON object at ``at``: key, value, and where the value's text begins and ends."""
    at = _skip(text, _skip(text, at) + 1)
    while text[at] != "}":
        if plain := _PLAIN_MEMBER.match(text, at):
            (start, end), at = plain.span(2), plain.end()
            yield plain[1], text[start + 1:end - 1] if text[start] == '"' else None if text[start] == "n" else text[start:end], start, end
            at += text[at] == ","
            continue
        key, at = _NUMBERS_AS_TEXT.raw_decode(text, _skip(text, at))
        start = _skip(text, _skip(text, at) + 1)
        value, end = _NUMBERS_AS_TEXT.raw_decode(text, start)
        yield key, value, start, end
        at = _skip(text, end)
        if text[at] == ",":
            at = _skip(text, at + 1)


def array_elements(text: str, at: int) -> Iterator[tuple[object, int]]:
    """Every element of the valid JSON array at ``at``, and where its text begins."""
    at = _skip(text, at + 1)
    while text[at] != "]":
        value, end = _NUMBERS_AS_TEXT.raw_decode(text, at)
        yield value, at
        at = _skip(text, end)
        if text[at] == ",":
            at = _skip(text, at + 1)


def _as_text(text: str, value: object, start: int, end: int) -> str | None:
    """Strings unescaped, null as None, any other value as written."""
    return value if value is None or text[start] == '"' else text[start:end]


def _members(text: str) -> dict[str, str | None]:
    """The top-level members of a valid JSON object as text; on a repeated key the first one."""
    members = {}
    for key, *value in object_members(text):
        members.setdefault(key, _as_text(text, *value))
    return members


def _storable(text: str | None) -> str | None:
    """Halves of surrogate pairs can be escaped in JSON but not stored; they become question marks."""
    return text if text is None else text.encode("utf-8", "replace").decode()


@F.pandas_udf(T.MapType(T.StringType(), T.StringType()))
def object_fields(texts: pd.Series) -> pd.Series:
    """Top-level members of valid JSON objects as MAP<STRING,STRING>; on a repeated key the first occurrence wins.

    Strings come back unquoted, JSON null as NULL, all other values as their JSON text as written.
    """
    return texts.map(lambda text: {_storable(k): _storable(v) for k, v in _members(text).items()}, na_action="ignore")


def pseudonym(value: str, secret: str) -> str:
    """Twenty hexadecimal digits that stand for ``value``, the same ones wherever it occurs."""
    return hashlib.sha256((secret + value).encode("utf-8", "replace")).hexdigest()[:20]


def _lower(key: str) -> str:
    """``key`` with only A-Z in lower case."""
    return key.lower() if key.isascii() else key.translate(_LOWER)


def mask_members(text: str, arrays: tuple[str, ...], names: frozenset[str], secret: str) -> str:
    """A valid JSON object with pseudonyms for the values of some members; all other characters stay.

    Masked are the members called ``names`` (lower case; any case matches) of objects directly inside the top-level ``arrays``.
    """
    parts, done = [], 0
    for name, value, start, _ in object_members(text):
        if name not in arrays or not isinstance(value, list):
            continue
        for element, at in array_elements(text, start):
            for key, *found in object_members(text, at) if isinstance(element, dict) else ():
                if _lower(key) in names and (plain := _as_text(text, *found)) is not None:
                    parts += [text[done:found[1]], f'"{pseudonym(plain, secret)}"']
                    done = found[2]
    return "".join(parts) + text[done:]


def masked(text: Column, arrays: tuple[str, ...], names: list[str], secret: str) -> Column:
    """``mask_members`` over a column of valid JSON objects."""
    lower = frozenset(map(_lower, names))

    @F.pandas_udf(T.StringType())
    def run(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: mask_members(t, arrays, lower, secret), na_action="ignore")
    return run(text)


def one_document(text: Column) -> Column:
    """``text`` as a variant if it is one JSON document, of any kind, without repeated keys in an object; else NULL."""
    marked = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END}"]')))
    second, third = (F.try_variant_get(marked, f"$[{k}]", kind) for k, kind in ((1, "string"), (2, "variant")))
    return F.when((second == _END) & third.isNull(), F.try_variant_get(marked, "$[0]", "variant"))


def variant_kind(doc: Column, path: str) -> Column:
    """The variant type name of ``path`` in ``doc`` ('STRING', 'BIGINT', 'DOUBLE', 'VOID', ...)."""
    return F.schema_of_variant(F.try_variant_get(doc, path, "variant"))


def member_if_string(doc: Column, path: str) -> Column:
    return F.when(variant_kind(doc, path) == "STRING", F.try_variant_get(doc, path, "string"))


def member_if_number(doc: Column, path: str, spark_type: str) -> Column:
    kind = variant_kind(doc, path)
    is_number = kind.rlike(r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL.*|FLOAT|DOUBLE)\z")
    return F.when(is_number, F.try_variant_get(doc, path, spark_type))


def member_if_integer(doc: Column, path: str) -> Column:
    kind = variant_kind(doc, path)
    return F.when(kind.isin("TINYINT", "SMALLINT", "INT", "BIGINT"),
                  F.try_variant_get(doc, path, "bigint"))
