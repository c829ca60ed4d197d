"""JSON document expressions over Spark's variant type.

Documents stay schemaless: they are parsed into ``variant`` values, edited as
``map<string, variant>`` and compared through ``to_json``, which writes object
members in sorted order and numbers by value, so equal JSON values give equal
text regardless of member order or spacing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A marker appended after the text to prove that the text holds exactly one
# JSON value.  try_parse_json stops after the first complete value and ignores
# what follows, so "[" + text + ',"<marker>"]' only reads back as a two-element
# array ending in the marker when nothing but white space follows the value.
_END_MARKER = "\\u0001roadwatch:end-of-value\\u0001"
_END_MARKER_VALUE = "\u0001roadwatch:end-of-value\u0001"


def computed_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` evaluated once however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def present(value: Column) -> Column:
    """Keeps the rows where ``value`` is not NULL, evaluated once for the test and the result (use in a select)."""
    return F.explode(F.filter(F.array(value), lambda v: v.isNotNull()))


def parse_json_strict(text: Column) -> Column:
    """Parse text holding exactly one JSON value; NULL for anything else.

    Rejects truncated text, trailing content, a leading byte-order mark and
    non-standard literals (NaN, Infinity).  Of members with one name the last
    counts, if the session allows them (:func:`roadwatch.session.build_session` does).
    """
    return computed_once(
        F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END_MARKER}"]'))),
        lambda wrapped: F.when((F.try_variant_get(wrapped, "$[1]", "string") == F.lit(_END_MARKER_VALUE))
                               & F.try_variant_get(wrapped, "$[2]", "variant").isNull(),
                               F.try_variant_get(wrapped, "$[0]", "variant")))


def parse_array_strict(text: Column) -> Column:
    """Elements of text holding exactly one JSON array, as ``array<variant>``; NULL for anything else.

    Each element is a value of its own, so only elements, not whole arrays, must fit in a variant.
    """
    wrapped = F.from_json(F.concat(F.lit("["), text, F.lit(f',["{_END_MARKER}"]]')), "array<array<variant>>",
                          {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    return computed_once(wrapped, lambda w: F.when(
        (F.size(w) == 2) & (F.try_variant_get(F.get(F.get(w, F.lit(1)), F.lit(0)), "$", "string")
                            == F.lit(_END_MARKER_VALUE)), F.get(w, F.lit(0))))


def json_kind(v: Column) -> Column:
    """JSON kind of a variant: object, array, string, number, boolean or null."""
    schema = F.schema_of_variant(v)
    return (F.when(v.isNull(), F.lit(None).cast("string"))
            .when(schema.startswith("OBJECT"), "object")
            .when(schema.startswith("ARRAY"), "array")
            .when(schema == "STRING", "string")
            .when(schema == "BOOLEAN", "boolean")
            .when(schema == "VOID", "null")
            .otherwise("number"))


def is_object(v: Column) -> Column:
    return F.try_variant_get(v, "$", "struct<_any:variant>").isNotNull()


def as_members(v: Column) -> Column:
    """The object's members as ``map<string, variant>``; NULL unless an object."""
    return F.try_variant_get(v, "$", "map<string,variant>")


def parse_object(text: Column) -> Column:
    """Parse text that must be exactly one JSON object; NULL otherwise."""
    return computed_once(parse_json_strict(text), lambda v: F.when(is_object(v), v))


def member(v: Column, name: str) -> Column:
    """A top-level member as a variant; NULL when absent (a JSON null is kept)."""
    return F.try_variant_get(v, f"$['{name}']", "variant")


def has_member(v: Column, name: str) -> Column:
    return member(v, name).isNotNull()


def without_members(v: Column, *names: str) -> Column:
    """The object without the named top-level members; nested ones stay."""
    members = as_members(v)
    kept = F.map_filter(members, lambda k, _: ~k.isin(*names))
    return F.to_variant_object(kept)


def with_string_id(v: Column, key: Column) -> Column:
    """The object with its ``_id`` member replaced by (or added as) ``key``."""
    members = F.map_filter(as_members(v), lambda k, _: k != F.lit("_id"))
    return F.to_variant_object(F.map_concat(members, F.create_map(F.lit("_id"), key.cast("variant"))))


def id_text(v: Column) -> Column:
    """String form of an ``_id`` value.

    A string as is, an integer as decimal text, the inner string of an object
    whose only member ``$oid`` is a string; NULL for any other form.
    """
    schema = F.schema_of_variant(v)
    return (F.when(schema == "STRING", F.variant_get(v, "$", "string"))
            .when((schema == "BIGINT") | schema.rlike(r"^DECIMAL\(\d+,0\)$"),
                  F.variant_get(v, "$", "decimal(38,0)").cast("string"))
            .when(schema == "OBJECT<`$oid`: STRING>", F.variant_get(v, "$['$oid']", "string")))


def plain_id_text(v: Column) -> Column:
    """Like :func:`id_text` but without the ``$oid`` form (feed documents)."""
    schema = F.schema_of_variant(v)
    return (F.when(schema == "STRING", F.variant_get(v, "$", "string"))
            .when((schema == "BIGINT") | schema.rlike(r"^DECIMAL\(\d+,0\)$"),
                  F.variant_get(v, "$", "decimal(38,0)").cast("string")))


# A JSON string of any length, matched without backtracking.
_STRING = r'("(?:[^"\\]|\\.)*+")'
# A JSON string (kept as it is), a negative zero, or a whole double as to_json writes it ("100.0").
_STRING_OR_WHOLE = _STRING + r"|-(0)(?:\.0)?(?![0-9.Ee])|(-?[0-9]+)\.0(?![0-9Ee])"
# A JSON string, or a double as to_json writes very large and very small ones ("1.5E10", "1.0E-5").
_STRING_OR_EXPONENT = _STRING + r"|(-?[0-9]\.[0-9]+E-?[0-9]+)"
_MARK = "\u0000"


def _plain_number(token: Column) -> Column:
    """``d.fffE<n>`` written out without its exponent."""
    sign, lead = F.regexp_extract(token, "^-?", 0), F.regexp_extract(token, "([0-9])[.]", 1)
    digits = F.concat(lead, F.regexp_extract(token, "[.]([0-9]*?)0*E", 1))
    n = F.regexp_extract(token, "E(-?[0-9]+)$", 1).cast("int")
    point = n + 1  # digits before the decimal point
    return F.concat(sign, F.when(n < 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits))
                    .when(F.length(digits) <= point, F.rpad(digits, point, "0"))
                    .otherwise(F.concat(F.substring(digits, F.lit(1), point), F.lit("."),
                                        F.substring(digits, point + 1, F.length(digits)))))


def _without_exponents(text: Column) -> Column:
    """Strings and exponent numbers are cut out between marks (to_json escapes
    the mark character inside strings), so odd pieces are tokens: strings
    stay, numbers are rewritten.  Texts without a digit-E-digit skip it."""
    pieces = F.split(F.regexp_replace(text, _STRING_OR_EXPONENT, f"{_MARK}$1$2{_MARK}"), _MARK, -1)
    fixed = F.transform(pieces, lambda p, i: F.when((i % 2 == 1) & ~p.startswith('"'), _plain_number(p))
                        .otherwise(p))
    return F.when(text.rlike("[0-9]E-?[0-9]"), F.array_join(fixed, "")).otherwise(text)


def canonical_json(v: Column) -> Column:
    """Text that is equal when two variants are equal JSON values, numbers
    compared by value: 100, 100.0 and 1E2 all read 100, and 1e-5 reads 0.00001."""
    return computed_once(F.to_json(v), lambda text: F.regexp_replace(
        _without_exponents(text), _STRING_OR_WHOLE, "$1$2$3"))


def content_hash(v: Column) -> Column:
    """256-bit digest of a document's canonical JSON, for grouping copies."""
    return F.sha2(canonical_json(v), 256)


def strict_utf8(body: Column) -> Column:
    """Decode bytes as strict UTF-8 without decompression; NULL if invalid."""
    return F.try_validate_utf8(body.cast("string"))


def string_member(v: Column, name: str) -> Column:
    """A top-level member's value when it is a JSON string; NULL otherwise."""
    m = member(v, name)
    return F.when(F.schema_of_variant(m) == "STRING", F.variant_get(m, "$", "string"))


def whole_member(v: Column, name: str) -> Column:
    """A top-level member's value when it is a whole number of 64 bits in any spelling (3, 3.0, 3e0); NULL otherwise."""
    return canonical_json(member(v, name)).try_cast("bigint")


def number_member(v: Column, name: str) -> Column:
    """A top-level member's value when it is a JSON number; NULL otherwise."""
    return computed_once(member(v, name), lambda m: F.when(json_kind(m) == "number", F.try_variant_get(m, "$", "double")))
