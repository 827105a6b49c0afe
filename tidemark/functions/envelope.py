"""Decoding event-hub capture rows: the binary body holds a UTF-8 JSON envelope
``{"context": {...}, "created": ms, "injested": ms, "type": s, "uuid": s}`` (the producer
spells the ingest time ``injested``), and ``context`` is a free-form nested object.

``from_json`` reads the members against a declared schema, so nothing is inferred, and a
variant of the body tells a text from an object. Context paths are read with one more
``from_json`` over the context text, never with one ``get_json_object`` per path.

The JSON reader would rewrite numbers (1.10 as 1.1, 1e3 as 1000.0). So numbers are turned into
marked texts before reading, and back into their own text after.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

ENVELOPE_SCHEMA_DDL = "context string, created string, injested string, type string, uuid string"

#: Stands before a number that was made a text. It is from the private use area of Unicode; the
#: numbers of a text that has it already are left to the JSON reader.
MARK = "\ue000"
_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
#: From the end of the last number, over whole strings and all that is no number, to the next one.
_NUMBER = (rf'(?s)\G([^"0-9-]*+(?:{_STRING}[^"0-9-]*+)*+)'
           r'(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?=[\s,}\]])')


def mark_numbers(text: Column) -> Column:
    """Make every number of a JSON text a marked string. A malformed number stays, and so does
    what follows it, so the text doesn't become valid."""
    return F.when(text.contains(MARK), text).otherwise(F.regexp_replace(text, _NUMBER, f'$1"{MARK}$2"'))


def restore_numbers(text: Column) -> Column:
    """Undo :func:`mark_numbers` in a member, be it a number or a JSON text with numbers."""
    return F.when(text.contains(MARK), F.regexp_replace(text, f'"{MARK}([-+.0-9eE]+)"|^{MARK}(?=[-0-9][-+.0-9eE]*$)', "$1")).otherwise(text)


def decode_envelope(body: Column) -> Column:
    """Struct ``context, created, injested, type, uuid, ok``.

    ``ok`` is false, and every member NULL, for an empty body or one that is not a JSON
    object, such as an object with text behind it. Members that are missing or of the wrong
    kind are NULL: ``context`` must be an object (kept as its JSON text), ``created`` and
    ``injested`` integers (epoch ms), ``type`` and ``uuid`` texts. Where a name occurs twice
    in a body, the last value counts, and of its kind only numbers are told from texts.
    """
    text = body.cast("string")
    # The parser stops at the end of a value. With the length behind the body, text that
    # follows the object keeps the length from being read.
    framed = F.concat(F.lit('{"body":'), mark_numbers(text), F.lit('\n,"length":'), F.length(text), F.lit("}"))
    parsed = F.from_json(framed, f"body struct<{ENVELOPE_SCHEMA_DDL}>, length int", {"allowSingleQuotes": "false"})
    members, kinds = parsed["body"], F.try_parse_json(text)
    ok = F.coalesce(members.isNotNull() & (parsed["length"] == F.length(text)), F.lit(False))

    def of_kind(name: str, kind: str) -> Column:
        found = F.schema_of_variant(F.try_variant_get(kinds, f"$.{name}", "variant"))
        as_kind = found.startswith(kind) | (kinds.isNull() & ~members[name].startswith(MARK))
        return F.when(as_kind & ok, members[name]).alias(name)

    def integer(name: str) -> Column:
        whole = F.regexp_extract(members[name], f"^{MARK}(-?[0-9]+)$", 1)
        return F.when(ok, whole.try_cast("bigint")).alias(name)

    return F.struct(
        restore_numbers(of_kind("context", "OBJECT")).alias("context"),
        integer("created"),
        integer("injested"),
        of_kind("type", "STRING"),
        of_kind("uuid", "STRING"),
        ok.alias("ok"),
    )


def _obj(*names: str) -> StructType:
    return StructType([StructField(n, StringType()) for n in names])


# Context paths read by the lake jobs, as a nested schema whose leaves are all text: a
# number arrives as its JSON text and a nested object as its JSON text.
CONTEXT_SCHEMA = StructType([
    StructField("account", _obj("id")),
    StructField("anonymous", _obj("id")),
    StructField("user", _obj("id")),
    StructField("session", _obj("id")),
    StructField("search", _obj("id")),
    StructField("portal", _obj("id")),
    StructField("experiment", _obj("id")),
    StructField("variant", _obj("id")),
    StructField("timetracking", _obj("id", "created", "name", "timeSinceStart")),
    StructField("request", _obj("clientIP", "userAgent")),
    StructField("application", _obj("repo", "name", "page", "visibility")),
    StructField("page", _obj("title", "url", "referrer")),
    StructField("element", _obj("tid")),
    StructField("element_tid", StringType()),
    StructField("page meta", _obj("load. ms")),
])


def parse_context(context_text: Column) -> Column:
    """The context JSON text as a struct of the known paths (NULL leaves when absent)."""
    return F.from_json(mark_numbers(context_text), CONTEXT_SCHEMA)


def path(ctx: Column, dotted: str) -> Column:
    """A leaf of a parsed context; path segments are separated by '/' so that key names
    may contain dots and spaces (``'page meta/load. ms'``)."""
    out = ctx
    for part in dotted.split("/"):
        out = out.getField(part)
    return restore_numbers(out)
