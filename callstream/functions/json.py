"""JSON text as it arrives on a feed: strict framing, decoding and encoding.

Spark's ``from_json`` stops at the end of the first value and ignores anything
after it, so ``{"a":1}{"a":2}`` would decode as ``{"a":1}``. ``decode_json``
therefore parses each line wrapped as ``[line]``, an array that must hold one
object, and only keeps fields of lines that hold exactly one JSON object.
Parsing is strict: single quotes and ``NaN`` are rejected, keys match
case-sensitively and a repeated key keeps its last value.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Parser options for strict JSON (Spark's defaults accept single quotes and NaN).
STRICT_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowNumericLeadingZeros": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
}

# Text that is an optional sign and ASCII digits, nothing else ($ would also match before a final line break).
INTEGER_TEXT_PATTERN = r"^[+-]?[0-9]+\z"

# Text that may hold numbers too long or too large for Spark's variant type, or characters beyond U+FFFF (plain or
# escaped), which Spark sorts before some smaller ones.
BEYOND_VARIANT_PATTERN = r"[0-9]{19}|[0-9][eE][+-]?[0-9]|[\x{10000}-\x{10FFFF}]|\\u[dD][89abAB]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def one_json_value(text: Column | str) -> Column:
    """True when ``text`` holds one JSON value and nothing after it but white space.

    This checks framing only; validity is decided by the strict parser that
    reads the value (``normalize_json`` combines both).

    ``[text,0]`` must be an array of two elements: a second value or trailing
    text makes it longer or invalid (null). Text holding a ``]`` could close
    the array early and hide what follows, so for it ``[text]`` must also be an
    array of exactly one element; an early close gives both arrays the same
    length. Each test is one tokenizer pass without building values.
    """
    t = _col(text)
    one = F.json_array_length(F.concat(F.lit("["), t, F.lit("]")))
    two = F.json_array_length(F.concat(F.lit("["), t, F.lit(",0]")))
    closes_early = F.instr(t, "]") > 0
    return F.coalesce((two == 2) & F.when(closes_early, one == 1).otherwise(F.lit(True)), F.lit(False))


def schema_from_sample(sample: str) -> T.StructType:
    """All-text schema whose fields are the sample record's top-level keys, sorted."""
    record = json.loads(sample)
    if not isinstance(record, dict):
        raise ValueError("the sample record must be a JSON object")
    return T.StructType([T.StructField(k, T.StringType(), True) for k in sorted(record)])


def parsed_ok(parsed_list: Column, text: Column | str) -> Column:
    """True when ``text`` was exactly one JSON object, given its parse as ``[text]``.

    The array parse fails (null) on invalid JSON and on a second value glued
    on without a comma; a comma-separated second value makes the array
    longer; a non-object makes the element null or the parse fail. Text
    holding a ``]`` could close the array early and hide what follows, so
    for it ``[text,0]`` must also be an array of exactly two elements.
    """
    t = _col(text)
    closes_early = F.instr(t, "]") > 0
    framed = F.json_array_length(F.concat(F.lit("["), t, F.lit(",0]"))) == 2
    ok = (
        (F.size(parsed_list) == 1)
        & F.get(parsed_list, 0).isNotNull()
        & F.when(closes_early, framed).otherwise(F.lit(True))
    )
    return F.coalesce(ok, F.lit(False))


def parse_once(df: DataFrame, schema: T.StructType, column: str = "value", keep: Iterable[str] = (),
               name: str = "_parsed") -> DataFrame:
    """``keep`` columns, the text column and its strict parse as ``[text]`` in column ``<name>_list``.

    The text is parsed once, wrapped in brackets as an array of objects, which
    both decodes the fields and exposes a glued second value (see
    ``parsed_ok``). The parse comes out of a one-row generator: Spark pushes a
    filter through a projection by copying the projected expression into it,
    so a filter on a decoded field would parse every line a second time (and,
    when the input is spread over cores first, before the spread); a
    generator's output cannot be pushed that way.
    """
    wrapped = F.concat(F.lit("["), F.col(column), F.lit("]"))
    # A parse error makes the whole array null, so no corrupt-record column is needed.
    parsed = F.from_json(wrapped, T.ArrayType(schema), STRICT_JSON_OPTIONS)
    carried = [k for k in keep if k != column]
    return df.select(*carried, column, F.inline(F.array(F.struct(parsed.alias(f"{name}_list")))))


def decode_json(
    df: DataFrame,
    schema: T.StructType,
    column: str = "value",
    keep: Iterable[str] = (),
    flag: str | None = "json_ok",
) -> DataFrame:
    """Decode a JSON text column into one column per schema field.

    Fields are null for lines that are not exactly one JSON object. Unknown keys
    are dropped, missing keys give null, and a nested value is kept as its JSON
    text when the field is declared as a string. ``flag`` names an optional
    boolean column telling whether the line was one JSON object.
    """
    keep = list(keep)
    staged = with_parsed_ok(parse_once(df, schema, column, keep), column)
    ok = F.col("_ok")
    fields = [F.when(ok, F.col("_parsed").getField(f.name)).alias(f.name) for f in schema.fields]
    out = [F.col(k) for k in keep] + fields
    if flag:
        out.append(ok.alias(flag))
    return staged.select(*out)


def with_parsed_ok(staged: DataFrame, column: str = "value", parsed: str = "_parsed", name: str = "_ok") -> DataFrame:
    """Add the parsed object as ``parsed`` and its "exactly one JSON object" flag as ``name``.

    Both come out of a one-row generator, computed once per line, so filters on
    the flag or on fields guarded by it do not repeat the framing work.
    """
    parsed_list = F.col(f"{parsed}_list")
    row = F.struct(F.get(parsed_list, 0).alias(parsed), parsed_ok(parsed_list, column).alias(name))
    return staged.select("*", F.inline(F.array(row))).drop(f"{parsed}_list")


def is_integer(text: Column | str) -> Column:
    """True when the text is a signed 64-bit integer: optional sign, ASCII digits, no spaces.

    Null text is not integer text.
    """
    t = _col(text)
    return F.coalesce(t.rlike(INTEGER_TEXT_PATTERN) & t.try_cast("long").isNotNull(), F.lit(False))


def strict_long(text: Column | str) -> Column:
    """The text as a 64-bit integer when it is integer text, else null."""
    t = _col(text)
    return F.when(t.rlike(INTEGER_TEXT_PATTERN), t.try_cast("long"))


def strict_long_sql(name: str) -> str:
    """SQL text of ``strict_long`` over a column, for settings written as SQL."""
    return f"CASE WHEN `{name}` RLIKE r'{INTEGER_TEXT_PATTERN}' THEN TRY_CAST(`{name}` AS BIGINT) END"


def variant_string(v: Column | str) -> Column:
    """The value of a variant when it holds a JSON string, else null."""
    c = _col(v)
    return F.when(F.schema_of_variant(c) == "STRING", F.try_variant_get(c, "$", "string"))


def encode_json(fields: Mapping[str, Column | str]) -> Column:
    """A JSON object with the given keys and typed values; null fields are left out."""
    return F.to_json(F.struct(*[_col(v).alias(k) for k, v in fields.items()]))


def double_text(x: Column | str) -> Column:
    """Plain decimal text of a double that reads back to the same double.

    Java's shortest representation is used where it has no exponent
    (1e-3 <= |x| < 1e7); elsewhere the value goes through a wide decimal and
    its trailing zeros are trimmed. Non-finite values give null.
    """
    c = _col(x)
    a = F.abs(c)
    plain = c.cast("string")
    small = F.regexp_replace(c.try_cast(T.DecimalType(38, 34)).cast("string"), "0+$", "")
    large = F.regexp_replace(c.try_cast(T.DecimalType(38, 4)).cast("string"), "0+$", "")
    text = (
        F.when(c.isNull() | F.isnan(c) | (a == F.lit(float("inf"))), F.lit(None).cast("string"))
        .when((a == 0) | ((a >= 1e-3) & (a < 1e7)), plain)
        .when(a < 1e-3, small)
        .otherwise(large)
    )
    return F.regexp_replace(text, r"\.$", ".0")


def encode_json_strings(fields: Mapping[str, Column | str]) -> Column:
    """A JSON object whose values are all JSON strings; null values are left out.

    Doubles are written with ``double_text`` so that they read back exactly.
    """
    return F.to_json(F.struct(*[_col(v).alias(k) for k, v in fields.items()]))


class _Number(str):
    """A JSON number as it was written."""


def _canonical(value: object) -> str:
    """Compact JSON text of a parsed value, keys sorted by code point."""
    if isinstance(value, _Number):
        return value
    if isinstance(value, list):
        return "[" + ",".join([_canonical(item) for item in value]) + "]"
    if isinstance(value, dict):
        return "{" + ",".join([f"{_canonical(key)}:{_canonical(value[key])}" for key in sorted(value)]) + "}"
    return json.dumps(value, ensure_ascii=False)


def _canonical_texts(texts: pa.Array) -> pa.Array:
    """Canonical JSON of each text; null for null and for what is not JSON."""
    sys.setrecursionlimit(max(sys.getrecursionlimit(), 5000))  # Spark's parser allows 1,000 levels of nesting
    out: list[bytes | None] = []
    for text in texts.to_pylist():
        try:
            value = None if text is None else _canonical(json.loads(text, parse_int=_Number, parse_float=_Number))
        except ValueError:
            value = None
        # Half of a surrogate pair, which UTF-8 cannot hold, stays an escape.
        out.append(None if value is None else value.encode("utf-8", "backslashreplace"))
    return pa.array(out, pa.binary()).cast(pa.string())


def normalize_json(text: Column | str) -> tuple[Column, Column]:
    """Check and canonicalise JSON text; return ``(ok, normalized)``.

    ``ok`` is true when the text is one valid JSON value whose objects repeat
    no key. ``normalized`` is the value without white space outside strings and
    with object keys sorted by code point at every level, or null when not ok.
    Spark's variant encoding does both for ordinary text. The rare text that it
    would change (see ``BEYOND_VARIANT_PATTERN``) is rewritten in Arrow batches,
    with its numbers as they were spelled; other rows reach Python as nulls.
    """
    t = _col(text)
    v = F.try_parse_json(t)
    ok = F.coalesce(v.isNotNull() & one_json_value(t), F.lit(False))
    exact = F.arrow_udf(_canonical_texts, "string")(F.when(t.rlike(BEYOND_VARIANT_PATTERN), t))
    return ok, F.when(ok, F.coalesce(exact, F.to_json(v)))
