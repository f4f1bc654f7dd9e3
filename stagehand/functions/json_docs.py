"""Parsing staged file bodies into JSON documents, entirely with built-in expressions.

Spark's JSON-to-variant parser stops after the first complete value and ignores
whatever follows, so ``try_parse_json('{"a":1}\\n{"b":2}')`` returns the first
object. A file body or a line only counts as one document when all of it is one
JSON value, so every candidate text is wrapped as the first element of a
two-element array whose second element is a fixed marker string. The wrapper
parses to exactly ``[value, marker]`` only when the text is one complete JSON
value; trailing text, a second value or a stray bracket all break that shape.
Objects with a repeated key do not parse at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Second array element appended after the candidate text; written with a JSON
# escape so a body would have to contain this exact escaped text to imitate it.
_MARKER_JSON = '"\\u0001end-of-document\\u0001"'
_MARKER_VALUE = "\u0001end-of-document\u0001"
_BLANK = r"^\s*$"

DOC_ARRAY_TYPE = "array<struct<doc_index:int,line_no:int,doc:variant>>"
REJECT_ARRAY_TYPE = "array<struct<line_no:int,line:string>>"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def wrap_parse(text: Column | str) -> Column:
    """Parse ``[text, marker]``; feed the result to :func:`unwrap`."""
    return F.try_parse_json(F.concat(F.lit("["), _col(text), F.lit("\n," + _MARKER_JSON + "]")))


def computed_once(df: DataFrame, **columns: Column) -> DataFrame:
    """``df`` with more columns, each computed once a row however many later expressions and filters use it.

    Spark copies an ordinary column's expression into the filters that it moves down, but not
    that of a column which a generator makes.
    """
    for name, value in columns.items():
        df = df.select(*[c for c in df.columns if c != name], F.explode(F.array(value)).alias(name))
    return df


def unwrap(wrapped: Column) -> Column:
    """The JSON value of a :func:`wrap_parse` result when the text was exactly one value, else NULL."""
    ok = (F.try_variant_get(wrapped, "$[1]", "string") == F.lit(_MARKER_VALUE)) & F.variant_get(
        wrapped, "$[2]", "variant"
    ).isNull()
    return F.when(ok, F.variant_get(wrapped, "$[0]", "variant"))


def parse_one(text: Column | str) -> Column:
    """Variant of a text holding exactly one JSON value (surrounding white space allowed), else NULL."""
    return unwrap(wrap_parse(text))


def json_kind(v: Column) -> Column:
    """JSON type of a variant: 'null', 'string', 'number', 'boolean', 'object', 'array'; NULL if absent."""
    schema = F.schema_of_variant(v)
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(schema == "VOID", "null")
        .when(schema == "STRING", "string")
        .when(schema == "BOOLEAN", "boolean")
        .when(schema.startswith("OBJECT"), "object")
        .when(schema.startswith("ARRAY"), "array")
        .otherwise("number")
    )


def is_object(v: Column) -> Column:
    """True for a JSON object, false for anything else including NULL.

    Only an object casts to a struct; asking for one (absent) field avoids
    walking the whole document, which describing its type would do.
    """
    probe = F.try_variant_get(v, "$", "struct<__is_object_probe:boolean>")
    return F.coalesce(probe.isNotNull(), F.lit(False))


def _parsed_lines(body: Column) -> Column:
    """Array of ``struct<line_no, line, doc>`` over the newline-separated lines of a body."""
    raw = F.transform(
        F.split(body, "\n", -1),
        lambda line, i: F.struct(
            (i + 1).cast("int").alias("line_no"), line.alias("line"), wrap_parse(line).alias("w")
        ),
    )
    return F.transform(
        raw,
        lambda x: F.struct(x["line_no"].alias("line_no"), x["line"].alias("line"), unwrap(x["w"]).alias("doc")),
    )


def body_documents(body: Column | str, whole: Column) -> Column:
    """Array of ``struct<doc_index, line_no, doc>`` for a staged file body.

    ``whole`` must be ``parse_one(body)``, computed once in an earlier projection.
    A body that is one JSON value is one document (index 1, line 0). Otherwise
    every newline-separated line that is one JSON value is a document, numbered
    1, 2, ... in line order. Empty bodies give an empty array.
    """
    body = _col(body)
    docs = F.filter(_parsed_lines(body), lambda x: x["doc"].isNotNull())
    numbered = F.transform(
        docs,
        lambda x, i: F.struct(
            (i + 1).cast("int").alias("doc_index"), x["line_no"].alias("line_no"), x["doc"].alias("doc")
        ),
    )
    single = F.array(F.struct(F.lit(1).alias("doc_index"), F.lit(0).alias("line_no"), whole.alias("doc")))
    return F.when(whole.isNotNull(), single).otherwise(numbered)


def body_rejects(body: Column | str, whole: Column) -> Column:
    """Array of ``struct<line_no, line>``: the non-blank lines that are not one JSON value.

    Bodies that parse whole have none. Line numbers count every line from 1,
    blank ones included.
    """
    body = _col(body)
    bad = F.filter(
        _parsed_lines(body), lambda x: x["doc"].isNull() & ~x["line"].rlike(_BLANK)
    )
    bad = F.transform(bad, lambda x: F.struct(x["line_no"].alias("line_no"), x["line"].alias("line")))
    return F.when(whole.isNotNull(), F.array().cast(REJECT_ARRAY_TYPE)).otherwise(bad)


def first_document(body: Column | str, whole: Column) -> Column:
    """The first document of a body: the whole body, else its first parsing line; NULL if none."""
    body = _col(body)
    first_line = F.try_element_at(F.filter(_parsed_lines(body), lambda x: x["doc"].isNotNull()), F.lit(1))
    return F.when(whole.isNotNull(), whole).otherwise(first_line["doc"])
