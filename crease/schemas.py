"""Fixed schemas of the inputs and of the built tables.

Types are never inferred: a match document is parsed against
``DOCUMENT_SCHEMA`` and every table is written and read with the schemas
below, so ``season`` stays text and ``"NA"`` is never mistaken for a null.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Name of the column that ``from_json`` fills with the raw text of a
# document that does not fit ``DOCUMENT_SCHEMA``.
CORRUPT_COLUMN = "_corrupt_record"

def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


_S = T.StringType()
_I = T.IntegerType()

WICKET = _struct(
    ("kind", _S),
    ("player_out", _S),
    ("fielders", T.ArrayType(_struct(("name", _S)))),
)

DELIVERY = _struct(
    ("batter", _S),
    ("bowler", _S),
    ("non_striker", _S),
    ("runs", _struct(("batter", _I), ("extras", _I), ("total", _I))),
    ("wickets", T.ArrayType(WICKET)),
)

INFO = _struct(
    ("match_type", _S),
    ("season", _S),
    ("venue", _S),
    ("city", _S),
    ("dates", T.ArrayType(_S)),
    ("teams", T.ArrayType(_S)),
    ("toss", _struct(("winner", _S), ("decision", _S))),
    ("outcome", _struct(("result", _S), ("winner", _S), ("by", T.MapType(_S, _I)))),
    ("event", _struct(("name", _S), ("match_number", _S))),
    ("balls_per_over", _I),
    ("match_type_number", _I),
    ("overs", _I),
    ("gender", _S),
    ("officials", T.MapType(_S, T.ArrayType(_S))),
    ("player_of_match", T.ArrayType(_S)),
    ("team_type", _S),
)

# Text fields that may be JSON numbers: a season of 2019 reads as "2019".
NUMBERS_AS_TEXT = {"season", "match_number"}

# A match document.  Other text fields accept text only, and integer fields
# reject it, so a document with "overs": "20" does not fit and is set aside.
# Unknown keys are ignored.
DOCUMENT_SCHEMA = _struct(
    ("info", INFO),
    (
        "innings",
        T.ArrayType(
            _struct(
                ("team", _S),
                ("overs", T.ArrayType(_struct(("over", _I), ("deliveries", T.ArrayType(DELIVERY))))),
            )
        ),
    ),
)

# The same schema with the column that receives unparsable documents.
PARSE_SCHEMA = T.StructType(
    DOCUMENT_SCHEMA.fields + [T.StructField(CORRUPT_COLUMN, T.StringType(), True)]
)

MATCH_FILES_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType(), False),
        T.StructField("modified_at", T.TimestampType(), False),
        T.StructField("length", T.LongType(), False),
        T.StructField("content", T.BinaryType(), False),
    ]
)

STRINGS = T.ArrayType(T.StringType())
OFFICIALS = T.MapType(T.StringType(), STRINGS)

# The 22 match columns, in table order.
MATCH_COLUMNS = [
    ("match_id", T.StringType()),
    ("match_type", T.StringType()),
    ("season", T.StringType()),
    ("venue", T.StringType()),
    ("city", T.StringType()),
    ("dates", STRINGS),
    ("teams", STRINGS),
    ("toss_winner", T.StringType()),
    ("toss_decision", T.StringType()),
    ("outcome_result", T.StringType()),
    ("outcome_winner", T.StringType()),
    ("outcome_type", T.StringType()),
    ("outcome_by", T.IntegerType()),
    ("event_name", T.StringType()),
    ("event_match_number", T.LongType()),
    ("balls_per_over", T.IntegerType()),
    ("match_type_number", T.IntegerType()),
    ("overs", T.IntegerType()),
    ("gender", T.StringType()),
    ("officials", OFFICIALS),
    ("player_of_match", STRINGS),
    ("team_type", T.StringType()),
]

MATCH_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in MATCH_COLUMNS])

CLEAN_MATCH_SCHEMA = T.StructType([T.StructField("format", T.StringType(), True)] + MATCH_SCHEMA.fields)

# The 14 delivery columns, in table order.
DELIVERY_COLUMNS = [
    ("match_id", T.StringType()),
    ("innings", T.IntegerType()),
    ("batting_team", T.StringType()),
    ("over", T.IntegerType()),
    ("delivery_in_over", T.IntegerType()),
    ("batter", T.StringType()),
    ("bowler", T.StringType()),
    ("non_striker", T.StringType()),
    ("runs_batter", T.IntegerType()),
    ("runs_extras", T.IntegerType()),
    ("runs_total", T.IntegerType()),
    ("wicket_kind", T.StringType()),
    ("wicket_player_out", T.StringType()),
    ("wicket_fielders", STRINGS),
]

DELIVERY_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in DELIVERY_COLUMNS])

# Formats in donor order: the pool lists Tests, then ODIs, then T20s.
FORMATS = ("test", "odi", "t20")


def text_columns(schema: T.StructType) -> list[str]:
    """Names of the plain string columns of ``schema``."""
    return [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]
