"""Formatting chat data of differing layouts with one template, and reading it back.

Records arrive as JSON text or as nested columns in different layouts: a prompt with its response, an
instruction with input and output, lists of messages. A record's fingerprint is a hash of those of its
nested field paths that can bear turns. It selects the layout, which says declaratively where the
turns are. The canonical turns are written as

    <|role|>
    text</s>

and a loss mask covers the assistant's texts. Strings in a text that a chat model could take for
control are broken by a backslash, which reading back removes. Everything is DataFrame and SQL
functions.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TURNS = "array<struct<role:string,text:string>>"

#: Field paths of each layout, and the SQL expression of its turns over the parsed ``record``.
LAYOUTS = {
    "messages[].content,messages[].role": (
        "transform(variant_get(record, '$.messages', 'array<struct<role:string,content:string>>'),"
        " m -> struct(m.role AS role, m.content AS text))"
    ),
    "conversations[].from,conversations[].value": (
        "transform(variant_get(record, '$.conversations', 'array<struct<from:string,value:string>>'),"
        " m -> struct(CASE m.from WHEN 'human' THEN 'user' WHEN 'gpt' THEN 'assistant' ELSE m.from END AS role,"
        " m.value AS text))"
    ),
    "prompt,response": (
        "array(struct('user' AS role, variant_get(record, '$.prompt', 'string') AS text),"
        " struct('assistant' AS role, variant_get(record, '$.response', 'string') AS text))"
    ),
    "instruction,output": (
        "array(struct('user' AS role, variant_get(record, '$.instruction', 'string') AS text),"
        " struct('assistant' AS role, variant_get(record, '$.output', 'string') AS text))"
    ),
    "input,instruction,output": (
        "array(struct('user' AS role, concat_ws('\\n\\n', variant_get(record, '$.instruction', 'string'),"
        " nullif(variant_get(record, '$.input', 'string'), '')) AS text),"
        " struct('assistant' AS role, variant_get(record, '$.output', 'string') AS text))"
    ),
}

CLOSE = "</s>\n"
#: What follows the first character of a control string: of this template, and of other common ones.
_CONTROL = r"(?=\||/?s>|/?INST\]|</?SYS>>)"
_BARE = rf"([<\[])(\\*){_CONTROL}"
_BROKEN = rf"([<\[])\\(\\*){_CONTROL}"


#: Every path that some layout reads, in order.
PATHS = sorted({path for paths in LAYOUTS for path in paths.split(",")})
#: The longest text that JSON parsing is sure to take.
LONGEST_JSON_TEXT = 20_000_000


def field_paths(record: Column) -> Column:
    """Which of ``PATHS`` a parsed JSON record has, joined by commas; other fields don't count."""

    def has(path: str) -> Column:
        name, inside, field = path.partition("[].")
        kind = F.schema_of_variant(F.variant_get(record, f"$.{name}", "variant"))
        return kind.rlike(rf"^ARRAY<OBJECT<(.*, )?{field}: ") if inside else kind.isNotNull()

    return F.concat_ws(",", *[F.when(has(path), F.lit(path)) for path in PATHS])


def column_paths(kind: T.StructType) -> str:
    """The same for records that are nested columns, from their type."""
    found = []
    for path in PATHS:
        name, inside, field = path.partition("[].")
        own = kind[name].dataType if name in kind.names else None
        if inside:
            own = own.elementType if isinstance(own, T.ArrayType) else None
            own = own if isinstance(own, T.StructType) and field in own.names else None
        found += [path] if own is not None else []
    return ",".join(found)


def canonical_turns(df: DataFrame, record_col: str) -> DataFrame:
    """All columns of ``df``, plus ``layout_id`` and ``turns``, an array of (role, text).

    ``layout_id`` is the hash of the record's field paths that can bear turns. Records of an unknown
    layout, missing ones and those that are not JSON have null turns. A missing role or text counts
    as empty. Input columns of these names are replaced.

    Nested columns may hold texts of any length. JSON text beyond ``LONGEST_JSON_TEXT`` characters that
    can't be parsed is an error, as it may be valid and only too long.
    """
    kind = df.schema[record_col].dataType
    own = F.col(record_col)
    turns = F.lit(None).cast(TURNS)
    if isinstance(kind, T.StructType):
        paths = column_paths(kind)
        out = df.withColumn("layout_id", F.when(own.isNotNull(), F.xxhash64(F.lit(paths))))
        if paths in LAYOUTS:
            fields = re.sub(r"variant_get\(record, '\$\.(\w+)', '[^']*'\)", rf"`{record_col}`.\1", LAYOUTS[paths])
            turns = F.when(own.isNotNull(), F.expr(fields))
    else:
        too_long = F.raise_error(F.lit("a record is too long to parse as JSON; pass it as nested columns"))
        record = F.try_parse_json(own)
        parsed = F.when(record.isNull() & (F.length(own) > LONGEST_JSON_TEXT), F.parse_json(too_long.cast("string"))).otherwise(record)
        out = df.withColumn("_record", parsed)
        out = out.withColumn("layout_id", F.when(F.col("_record").isNotNull(), F.xxhash64(field_paths(F.col("_record")))))
        for paths, expression in LAYOUTS.items():
            chosen = F.col("layout_id") == F.xxhash64(F.lit(",".join(sorted(paths.split(",")))))
            turns = F.when(chosen, F.expr(expression.replace("record,", "_record,"))).otherwise(turns)
    filled = F.transform("turns", lambda t: F.struct(
        F.coalesce(t["role"], F.lit("")).alias("role"), F.coalesce(t["text"], F.lit("")).alias("text")
    ))
    return out.withColumn("turns", turns).withColumn("turns", filled).drop("_record")


def _header(turn: Column) -> Column:
    return F.concat(F.lit("<|"), F.url_encode(turn["role"]), F.lit("|>\n"))


def format_turns(turns: Column) -> Column:
    """The turns as one text by the template."""
    return F.array_join(
        F.transform(turns, lambda t: F.concat(_header(t), F.regexp_replace(t["text"], _BARE, r"$1$2\\"), F.lit(CLOSE))), ""
    )


def read_turns(formatted: Column) -> Column:
    """The turns that ``format_turns`` wrote."""

    def turn(part: Column) -> Column:
        head = F.locate("|>\n", part)
        body = F.substring(part, head + 3, F.length(part) - head - 2 - len(CLOSE))
        return F.struct(F.url_decode(F.substring(part, F.lit(1), head - 1)).alias("role"), unbroken(body).alias("text"))

    parts = F.filter(F.split(formatted, r"<\|", -1), lambda part, i: i > 0)
    return F.transform(parts, turn)


def unbroken(text: Column) -> Column:
    """A formatted text as it was before its control strings were broken."""
    return F.regexp_replace(text, _BROKEN, "$1$2")


def loss_spans(formatted: Column) -> Column:
    """Where the assistant's texts lie in a formatted conversation: (start, end), in characters."""
    header = "<|assistant|>\n"
    parts = F.split(formatted, r"<\|", -1)
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def step(done: Column, part: Column) -> Column:
        end = done["at"] + F.length(part)
        span = F.struct((done["at"] + len(header) - 2).cast("int").alias("start"), (end - len(CLOSE)).cast("int").alias("end"))
        spans = F.when(part.startswith(header[2:]), F.array_append(done["spans"], span)).otherwise(done["spans"])
        return F.struct((end + 2).cast("int").alias("at"), spans.alias("spans"))

    return F.aggregate(parts, start, step, lambda done: done["spans"])


def records_of_turns(rows: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """One ``record`` in the messages layout per conversation, as a nested column, from a row per turn.

    Turns are in order of their number; equal numbers in order of role, then text. Every row
    counts, repeated ones too. Rows without an id make up one conversation.
    """
    turn = F.struct(
        F.col(turn_col).alias("turn"),
        F.coalesce(role_col, F.lit("")).alias("role"),
        F.coalesce(text_col, F.lit("")).alias("content"),
    )
    ordered = F.transform(F.sort_array(F.collect_list(turn)), lambda t: t.dropFields("turn"))
    return rows.groupBy(F.col(id_col)).agg(F.struct(ordered.alias("messages")).alias("record"))


def format_conversations(records: DataFrame, record_col: str = "record") -> DataFrame:
    """All columns of ``records``, plus ``turns``, ``formatted`` and its ``loss_spans``.

    The last two are null where the turns are. Input columns of these names are replaced.
    """
    out = canonical_turns(records, record_col).withColumn("formatted", format_turns(F.col("turns")))
    return out.withColumn("loss_spans", loss_spans(F.col("formatted")))
