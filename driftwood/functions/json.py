"""JSON expressions that run inside the JVM: strict validity, typed field reads, defaults.

Spark's JSON reader is lenient: it accepts single quotes, ``NaN`` and text after the first value. The
strict test below places the text as the first member of a wrapper object followed by a sentinel
member, and parses it with the lenient options switched off; reading the sentinel back means the
text held exactly one JSON value and nothing else. Everything stays a Catalyst expression, so it
works on batch and streaming frames alike with no Python involved.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Reader options that make Spark's parser reject what strict JSON (RFC 8259) rejects.
STRICT_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
}

# The sentinel is written with a JSON escape, so the raw text can never contain it by accident;
# decoded it starts with a NUL character.
_SENTINEL_JSON = '"\\u0000driftwood-end"'
_SENTINEL_VALUE = "\u0000driftwood-end"


def _one_value(text: Column) -> Column:
    """Parse ``[<text>, <sentinel>]``: it has two elements, the second the sentinel, only for one value.

    A text that closes the array early, or brings members or elements of its own, gives another array
    or no JSON at all.
    """
    wrapped = F.concat(F.lit("["), text, F.lit("," + _SENTINEL_JSON + "]"))
    found = F.from_json(wrapped, T.ArrayType(T.StringType()), STRICT_OPTIONS)
    return (F.size(found) == 2) & (F.get(found, F.lit(1)) == F.lit(_SENTINEL_VALUE))


def is_strict_json_value(text: Column) -> Column:
    """True when ``text`` is exactly one JSON value in strict syntax; false otherwise (never NULL).

    Duplicate object keys are allowed. Leading or trailing JSON white space is allowed; a byte-order
    mark or any second value is not.
    """
    return F.coalesce(_one_value(text), F.lit(False))


def is_strict_json_object(text: Column) -> Column:
    """True when ``text`` is exactly one strict JSON object (see :func:`is_strict_json_value`)."""
    return F.coalesce(text.rlike(r"^[ \t\r\n]*\{") & is_strict_json_value(text), F.lit(False))


def parse_fields(text: Column, schema: T.StructType | str) -> Column:
    """Typed struct of the named fields of a JSON object.

    A repeated key takes its last value. A missing key, JSON null or a value of the wrong JSON type for
    a numeric or boolean field gives NULL for that field only (Spark keeps partial results).
    """
    return F.from_json(text, schema, {"allowNonNumericNumbers": "false"})


def _string_only(value: Column) -> Column:
    """The text of a variant holding a JSON string; NULL for any other JSON type, null or absence."""
    return F.when(F.schema_of_variant(value) == F.lit("STRING"), F.variant_get(value, "$", "string"))


def parse_fields_strict(text: Column, schema: T.StructType) -> Column:
    """Like :func:`parse_fields`, but a text field holds only JSON strings.

    Spark's reader would hand back the JSON text of a number, boolean or object given for a text
    field. Here text fields are read as variants first, so their JSON type is known, and anything
    but a string reads NULL. A repeated key still takes its last value.
    """
    text_fields = [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]
    fast = F.from_json(text, schema, {"allowNonNumericNumbers": "false"})
    if not text_fields:
        return fast
    # Only text that a number, boolean, object or array would also produce needs its JSON type
    # checked. The variant read is the slow path: it sits behind one condition, so it runs only for
    # rows where some text field is ambiguous.
    ambiguous = {n: fast.getField(n).rlike(_NON_STRING_SHAPE) for n in text_fields}
    any_ambiguous = F.lit(False)
    for flag in ambiguous.values():
        any_ambiguous = any_ambiguous | F.coalesce(flag, F.lit(False))
    typed = F.when(
        any_ambiguous,
        F.from_json(text, T.StructType([T.StructField(n, T.VariantType()) for n in text_fields]), {"allowNonNumericNumbers": "false"}),
    )
    fields = []
    for f in schema.fields:
        value = fast.getField(f.name)
        if f.name in text_fields:
            value = F.when(ambiguous[f.name], _string_only(typed.getField(f.name))).otherwise(value)
        fields.append(value.alias(f.name))
    return F.when(fast.isNotNull(), F.struct(*fields))


# Shapes of the text Spark gives for a non-string JSON value read into a text field.
_NON_STRING_SHAPE = r"^(-|[0-9]|true$|false$|\{|\[)"


def with_parsed_fields(df, text_col: str, schema: T.StructType, out_col: str):
    """Add ``out_col``: the fields of ``schema`` read from ``text_col`` as :func:`parse_fields_strict` does.

    Done in separate projections so each JSON parse runs once per row: Catalyst keeps an expensive
    expression that later columns reference several times in its own projection instead of
    inlining it.
    """
    text_fields = [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]
    opts = {"allowNonNumericNumbers": "false"}
    staged = df.withColumn("_fast", F.from_json(F.col(text_col), schema, opts))
    if not text_fields:
        return staged.withColumnRenamed("_fast", out_col)
    flags = {n: F.coalesce(F.col("_fast").getField(n).rlike(_NON_STRING_SHAPE), F.lit(False)) for n in text_fields}
    any_flag = F.lit(False)
    for flag in flags.values():
        any_flag = any_flag | flag
    variant_schema = T.StructType([T.StructField(n, T.VariantType()) for n in text_fields])
    staged = staged.withColumn("_typed", F.when(any_flag, F.from_json(F.col(text_col), variant_schema, opts)))
    fields = []
    for f in schema.fields:
        value = F.col("_fast").getField(f.name)
        if f.name in text_fields:
            value = F.when(flags[f.name], _string_only(F.col("_typed").getField(f.name))).otherwise(value)
        fields.append(value.alias(f.name))
    return staged.withColumn(out_col, F.when(F.col("_fast").isNotNull(), F.struct(*fields))).drop("_fast", "_typed")


def json_field(text: Column, key: str, default: str | None = None) -> Column:
    """One text field of a JSON object, with ``default`` only when the key is absent.

    A present key with JSON null (or a value that is not a string) yields NULL, not the default.
    """
    value = parse_fields_strict(text, T.StructType([T.StructField(key, T.StringType())])).getField(key)
    present = F.array_contains(F.json_object_keys(text), F.lit(key))
    return F.when(present, value).otherwise(F.lit(default))
