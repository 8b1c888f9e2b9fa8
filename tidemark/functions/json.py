"""JSON helpers built on Spark's own parsers.

Two readers are combined. ``from_json`` with string fields gives each field's
text (a string's content, a number or boolean as written). ``try_parse_json``
gives a VARIANT whose ``schema_of_variant`` tells the JSON type of a value and
separates JSON null from a missing key. Both run inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.time import as_column


def string_fields_schema(names) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType()) for n in names])


def parse_variant(text: str | Column) -> Column:
    """Parse JSON text to a VARIANT; NULL when it is not exactly one JSON value.

    The parser stops after the first value. So the text is parsed as the first
    of two array elements, and the second, a hash that the text cannot hold
    itself, must be found behind it.
    """
    t = as_column(text)
    mark = F.xxhash64(t)
    pair = F.try_parse_json(F.concat(F.lit("["), t, F.lit(","), mark.cast("string"), F.lit("]")))

    def first_if_whole(parsed: Column) -> Column:
        return F.when(F.try_variant_get(parsed, "$[1]", "bigint") == mark, F.variant_get(parsed, "$[0]", "variant"))

    return F.transform(F.array(pair), first_if_whole)[0]  # names the pair, so it is parsed once


def is_json_object(text: str | Column, variant: Column) -> Column:
    """True when the text is exactly one JSON object.

    White space may surround it; a byte-order mark, an array, a scalar, empty
    or cut-off text, or NULL give false. ``variant`` is the parsed text.
    """
    t = as_column(text)
    return F.coalesce(variant.isNotNull() & t.rlike(r"^\s*\{"), F.lit(False))


#: A number behind a colon, with all that stands before it since the last such
#: number. Strings are passed over as a whole, so text in them never counts, and
#: no part of the pattern can go back, so long messages take one pass.
NUMBER_VALUE = r'\G((?>[^":]++|"(?>[^"\\]++|\\.)*+"|:(?!\s*-?[0-9]))*+:\s*)(-?[0-9][0-9.eE+-]*+)'
#: A number that the parser may write differently: all but plain integers of up to 15
#: digits and short fractions, which end in a zero only if it is their one decimal.
UNUSUAL_NUMBER = (
    r":\s*(?=-?[0-9])(?!(?:0|-?[1-9][0-9]{0,14}|-?(?:0\.(?!00)|[1-9][0-9]{0,6}\.)(?:0|[0-9]{0,7}[1-9]))(?![0-9.eE]))"
)
#: Marks a number that was put in quotes (the control character "unit separator").
NUMBER_MARK = "\x1f"


def field_texts(text: str | Column, names) -> Column:
    """Struct of the named top-level fields as text; NULL for a missing key or
    JSON null. Key names match exactly, and numbers stay as written.

    The parser passes fractions through a double (``12.50`` becomes ``12.5``). Where that
    can change a number, all are put in quotes before it reads the text, at every
    depth alike, and their mark is taken off again.
    """
    t = as_column(text)
    quoted = F.when(t.rlike(UNUSUAL_NUMBER), F.regexp_replace(t, NUMBER_VALUE, r'$1"\\u001f$2"')).otherwise(t)
    parsed = F.from_json(quoted, string_fields_schema(names))

    def as_written(value: Column) -> Column:
        in_object = F.regexp_replace(value, r'"\\u001[fF](-?[0-9][0-9.eE+-]*)"', "$1")
        return (
            F.when(value.startswith(NUMBER_MARK), F.substring(value, 2, 2**31 - 1))
            .when(F.substring(value, 1, 1).isin("{", "[") & value.contains('"\\u001'), in_object)
            .otherwise(value)
        )

    def unmarked(fields: Column) -> Column:
        return F.when(fields.isNotNull(), F.struct(*[as_written(fields[name]).alias(name) for name in names]))

    return F.transform(F.array(parsed), unmarked)[0]  # names the fields, so the text is parsed once


def with_variant_kinds(frame: DataFrame, variant: str, fields, prefix: str = "_k_") -> DataFrame:
    """Add one column per field holding ``schema_of_variant`` of that
    top-level field (NULL for a missing key, 'VOID' for JSON null).

    Each field's type is computed once here, in its own projection, so the
    checks that read it are cheap column references.
    """
    return frame.withColumns(
        {
            f"{prefix}{name}": F.schema_of_variant(F.variant_get(F.col(variant), f"$.{name}", "variant"))
            for name in fields
        }
    )


def kind_of(schema: Column, text: Column | None = None) -> Column:
    """Map a ``schema_of_variant`` string to a JSON kind: 'missing', 'null',
    'string', 'integer', 'number', 'boolean', 'object' or 'array'.

    A VARIANT drops trailing zeros, so when ``text`` (the field as written)
    is given, only numbers written as bare digits count as integers.
    """
    integer_type = schema.isin("TINYINT", "SMALLINT", "INT", "BIGINT")
    if text is not None:
        numeric = integer_type | schema.startswith("DECIMAL") | schema.isin("FLOAT", "DOUBLE")
        integer_type = numeric & text.rlike(r"^-?[0-9]+$")
    return (
        F.when(schema.isNull(), F.lit("missing"))
        .when(schema == "VOID", F.lit("null"))
        .when(schema == "STRING", F.lit("string"))
        .when(schema == "BOOLEAN", F.lit("boolean"))
        .when(schema.startswith("OBJECT"), F.lit("object"))
        .when(schema.startswith("ARRAY"), F.lit("array"))
        .when(integer_type, F.lit("integer"))
        .otherwise(F.lit("number"))
    )
