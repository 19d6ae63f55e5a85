"""Stored match files: current versions, parsing and quarantine.

``match_files`` is an append-only log of stored files: a path stored again
later supersedes its earlier version, and exact repeats occur.  Every job
reads it through :func:`current_files`, then :func:`parse_documents` splits
the current ``.json`` files into accepted documents and rejected ones.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crease.functions.columns import match_id_from_path
from crease.schemas import CORRUPT_COLUMN, DOCUMENT_SCHEMA, NUMBERS_AS_TEXT, PARSE_SCHEMA

# Reader options that make from_json as strict as a standard JSON parser.
_STRICT_JSON = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_COLUMN,
    "allowSingleQuotes": "false",
    "allowComments": "false",
    "allowUnquotedFieldNames": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
}

_BOM = bytearray(b"\xef\xbb\xbf")


def current_files(files: DataFrame) -> DataFrame:
    """The latest stored version of every path.

    One row per distinct path, taken from its row with the greatest
    ``modified_at``; rows equal in path and time are identical copies, so any
    one of them serves.  Ranking with ``row_number() == 1`` lets Spark insert
    a partial group limit before the shuffle, so each map task sends at most
    one row per path: a path with a huge number of versions or copies does not
    pile up in one task, and superseded content is dropped before it crosses
    the network.  ``modified_at`` is returned as a timestamp; stored times
    without a zone are read in the session time zone.
    """
    w = Window.partitionBy("path").orderBy(F.col("modified_at").desc())
    return (
        files.select("path", F.col("modified_at").cast("timestamp").alias("modified_at"), "length", "content")
        .withColumn("_version_rank", F.row_number().over(w))
        .where(F.col("_version_rank") == 1)
        .drop("_version_rank")
    )


def json_files(current: DataFrame) -> DataFrame:
    """Current files whose path ends in ``.json`` (case-sensitive)."""
    return current.where(F.col("path").endswith(".json"))


def match_ids(current: DataFrame) -> DataFrame:
    """``(path, match_id)`` for every current ``.json`` file, usable or not."""
    return json_files(current).select("path", match_id_from_path("path").alias("match_id"))


def _every_text(value: str, kind: T.DataType, test: Callable[[str, bool], str], name: str = "", depth: int = 0) -> str:
    """SQL for whether ``test`` holds for every text field inside a parsed value; its
    second argument says whether the field may be a number."""
    if isinstance(kind, T.StructType):
        inside = [_every_text(f"{value}.{f.name}", f.dataType, test, f.name, depth) for f in kind.fields]
        return " and ".join(x for x in inside if x)
    if isinstance(kind, (T.ArrayType, T.MapType)):
        values, element = (value, kind.elementType) if isinstance(kind, T.ArrayType) else (f"map_values({value})", kind.valueType)
        inside = _every_text(f"x{depth}", element, test, name, depth + 1)
        return inside and f"coalesce(forall({values}, x{depth} -> {inside}), true)"
    return f"coalesce({test(value, name in NUMBERS_AS_TEXT)}, true)" if isinstance(kind, (T.StringType, T.VariantType)) else ""


def _as_variants(kind: T.DataType) -> T.DataType:
    """The same type with variants, which know their JSON type, for all text."""
    if isinstance(kind, T.StructType):
        return T.StructType([T.StructField(f.name, _as_variants(f.dataType)) for f in kind.fields])
    if isinstance(kind, T.ArrayType):
        return T.ArrayType(_as_variants(kind.elementType))
    if isinstance(kind, T.MapType):
        return T.MapType(kind.keyType, _as_variants(kind.valueType))
    return T.VariantType() if isinstance(kind, T.StringType) else kind


def _text_is_text(text: str, parsed: str) -> Column:
    """Whether all text fields hold JSON text.

    The parser also turns other values into text: ``true``, ``12`` and ``{"a":1}``.
    Only a document with text that looks like one of them is parsed again, with
    types kept.
    """
    number = r"-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?|NaN|[+-]?(INF|Infinity)"
    other, numeric = r"true|false|[\[{](.|\n)*", "|BIGINT|DOUBLE|FLOAT|DECIMAL.*"
    surely = lambda value, number_too: f"not {value} rlike r'^({other}{'' if number_too else '|' + number})$'"
    exactly = lambda value, number_too: f"schema_of_variant({value}) rlike '^(STRING|VOID{numeric if number_too else ''})$'"
    kinds = _as_variants(DOCUMENT_SCHEMA)
    options = ", ".join(f"'{part}'" for option in _STRICT_JSON.items() for part in option)
    again = f"array(from_json({text}, '{kinds.simpleString()}', map({options})))"
    return F.expr(f"({_every_text(parsed, DOCUMENT_SCHEMA, surely)}) or forall({again}, doc -> {_every_text('doc', kinds, exactly)})")


def _rejection_reason(content: Column, text: Column, parsed: Column) -> Column:
    """Why a file cannot be accepted, or NULL when it can.

    The checks run in order and stop at the first that fails.  Counting the
    top-level values is a second, streaming pass of the JSON tokenizer that
    builds no rows, so it costs far less than the parse itself.
    """
    trimmed = F.regexp_replace(text, r"^\s+|\s+$", "")
    # As the first member of an object that has one more, a single JSON value
    # leaves exactly two keys; text that continues after it adds or hides some.
    # The other key is a digest of the text, which cannot write it itself.
    end = F.md5(content)
    keys = F.json_object_keys(F.concat(F.lit('{"document":'), text, F.lit(',"'), end, F.lit('":1}')))
    return (
        F.when(~F.expr("is_valid_utf8(_doc_text)"), F.lit("content is not valid UTF-8"))
        .when(content.substr(1, 3) == F.lit(_BOM), F.lit("content starts with a byte-order mark"))
        .when(trimmed == "", F.lit("file is empty"))
        .when(keys.isNull(), F.lit("text is not well-formed JSON (truncated or malformed)"))
        .when(keys != F.array(F.lit("document"), end), F.lit("text holds more than one JSON value"))
        .when(~trimmed.startswith("{"), F.lit("top-level JSON value is not an object"))
        .when(
            parsed.isNull() | parsed[CORRUPT_COLUMN].isNotNull() | ~_text_is_text("_doc_text", "_parsed"),
            F.lit("a known field has the wrong JSON type"),
        )
    )


def parse_documents(current: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse every current ``.json`` file once.

    Returns ``path, match_id, doc, reason``: ``doc`` is the parsed document
    (struct of ``info`` and ``innings``) for accepted files, and ``reason`` is
    a non-empty explanation for rejected ones, whose ``doc`` is NULL.  A file
    is accepted when its bytes are UTF-8 without a byte-order mark and its
    text is exactly one JSON object that fits the document schema; ``{}`` is
    accepted.  Parsing is a narrow, per-row step with no shuffle.  Columns
    named in ``keep`` are carried through unchanged.
    """
    staged = json_files(current).select(
        *keep,
        "path",
        match_id_from_path("path").alias("match_id"),
        "content",
        F.col("content").cast("string").alias("_doc_text"),
    )
    parsed = staged.withColumn("_parsed", F.from_json("_doc_text", PARSE_SCHEMA, _STRICT_JSON))
    reason = _rejection_reason(F.col("content"), F.col("_doc_text"), F.col("_parsed"))
    with_reason = parsed.withColumn("reason", reason)
    return with_reason.select(
        *keep,
        "path",
        "match_id",
        F.when(
            F.col("reason").isNull(),
            F.struct(F.col("_parsed.info").alias("info"), F.col("_parsed.innings").alias("innings")),
        ).alias("doc"),
        "reason",
    )


def read_documents(parsed: DataFrame) -> DataFrame:
    """Accepted documents: ``path, match_id, doc``."""
    return parsed.where(F.col("reason").isNull()).select("path", "match_id", "doc")


def quarantine_documents(parsed: DataFrame) -> DataFrame:
    """Rejected files: ``path, match_id, reason``.  Every current ``.json``
    path is in exactly one of :func:`read_documents` and this table."""
    return parsed.where(F.col("reason").isNotNull()).select("path", "match_id", "reason")
