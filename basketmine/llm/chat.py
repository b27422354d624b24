"""Conversations in any known layout as one training text with a loss mask.

Records arrive as variants.  The nested field paths of each record are hashed,
and the hash selects the declared mapping that turns the layout into canonical
turns of role and text.  Turns are then written in one template::

    <s>role
    text</s>

Control strings inside a text get a backslash after their first character (one
more, where some are there), which reading takes away again, so no text can
open or close a turn.  The loss mask lists where assistant texts lie.  All of it
is built-in SQL functions.

Defined results: null texts and roles are empty; repeated rows are repeated
turns; a record without turns gives an empty text; an unknown layout gives null
turns, so callers can set it aside; an empty table gives an empty table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketmine.llm.text import free_name

# Field paths of a layout, as Spark spells the schema of such a record without
# its scalar types, and the SQL that maps a record `r` to its turns.
_TURN_LIST = (
    "transform(variant_get(r, '$.{field}', 'array<struct<{role}:string,{text}:string>>'), "
    "t -> named_struct('role', {role_sql}, 'text', t.{text}))"
)
_SHARED_ROLE = "CASE t.from WHEN 'human' THEN 'user' WHEN 'gpt' THEN 'assistant' ELSE t.from END"


def _pair(user: str, assistant: str) -> str:
    return f"array(named_struct('role', 'user', 'text', {user}), named_struct('role', 'assistant', 'text', {assistant}))"


def _field(name: str) -> str:
    return f"variant_get(r, '$.{name}', 'string')"


LAYOUTS = {
    "OBJECT<messages: ARRAY<OBJECT<content, role>>>": _TURN_LIST.format(field="messages", role="role", text="content", role_sql="t.role"),
    "OBJECT<conversations: ARRAY<OBJECT<from, value>>>": _TURN_LIST.format(
        field="conversations", role="from", text="value", role_sql=_SHARED_ROLE
    ),
    "OBJECT<prompt, response>": _pair(_field("prompt"), _field("response")),
    "OBJECT<completion, prompt>": _pair(_field("prompt"), _field("completion")),
    "OBJECT<instruction, output>": _pair(_field("instruction"), _field("output")),
    "OBJECT<input, instruction, output>": _pair(
        f"concat_ws('\\n\\n', {_field('instruction')}, nullif({_field('input')}, ''))", _field("output")
    ),
    "OBJECT<messages: ARRAY<>>": "cast(array() AS array<struct<role:string,text:string>>)",
}

_CONTROL = r"(<|\[)(\\*)(/?(?:s>|INST\]))"
_ESCAPED = r"(<|\[)\\(\\*)(/?(?:s>|INST\]))"


def fingerprint(record: Column) -> Column:
    """A hash of the nested field paths of a variant, whatever its scalar types."""
    paths = F.regexp_replace(F.schema_of_variant(record), r": (?!OBJECT|ARRAY)\w+(\(\d+,\d+\))?", "")
    return F.xxhash64(F.regexp_replace(paths, r"ARRAY<\w+>", "ARRAY<>"))


def canonical_turns(records: DataFrame, record: str, turns: str = "turns") -> DataFrame:
    """Add ``turns`` (array of role and text), null where the layout is unknown."""
    layout, mapped = fingerprint(F.col("r")), None
    for paths, mapping in LAYOUTS.items():
        case = layout == F.xxhash64(F.lit(paths))
        mapped = F.when(case, F.expr(mapping)) if mapped is None else mapped.when(case, F.expr(mapping))
    # The mappings read the record as r; another column of that name steps aside.
    aside = free_name([*records.columns, turns], "r")
    named = records if record == "r" else records.withColumnRenamed("r", aside).withColumnRenamed(record, "r")
    return named.withColumn(turns, mapped).withColumnRenamed("r", record).withColumnRenamed(aside, "r")


def escape(text: Column) -> Column:
    return F.regexp_replace(text, _CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, "$1$2$3")


def format_turns(records: DataFrame, turns: str = "turns") -> DataFrame:
    """Add ``formatted`` and ``loss_spans`` (start, length in code points)."""
    name = free_name([*records.columns, turns], "parts")
    parts = F.transform(
        turns,
        lambda t: F.struct(
            F.concat(F.lit("<s>"), F.url_encode(F.coalesce(t["role"], F.lit(""))), F.lit("\n")).alias("head"),
            escape(F.coalesce(t["text"], F.lit(""))).alias("body"),
            F.coalesce(t["role"] == "assistant", F.lit(False)).alias("learned"),
        ),
    )
    start = F.struct(F.lit(0).alias("at"), F.expr("cast(array() AS array<struct<start:int,length:int>>)").alias("spans"))

    def step(done: Column, part: Column) -> Column:
        body = done["at"] + F.length(part["head"])
        span = F.array(F.struct(body.alias("start"), F.length(part["body"]).alias("length")))
        return F.struct(
            (body + F.length(part["body"]) + 4).alias("at"),
            F.when(part["learned"], F.concat(done["spans"], span)).otherwise(done["spans"]).alias("spans"),
        )

    whole = F.array_join(F.transform(name, lambda p: F.concat(p["head"], p["body"], F.lit("</s>"))), "")
    return (
        records.withColumn(name, parts)
        .withColumns({"formatted": whole, "loss_spans": F.aggregate(name, start, step, lambda done: done["spans"])})
        .drop(name)
    )


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) that a formatted text holds."""
    closed = F.split(formatted, "</s>")
    return F.transform(
        F.slice(closed, F.lit(1), F.size(closed) - 1),
        lambda t: F.struct(
            F.url_decode(F.substring_index(F.substr(t, F.lit(4)), "\n", 1)).alias("role"),
            unescape(F.regexp_replace(t, r"\A<s>[^\n]*\n", "")).alias("text"),
        ),
    )


def learned_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between."""
    return F.array_join(F.transform(spans, lambda s: unescape(F.substr(formatted, s["start"] + 1, s["length"]))), "")


def conversation_records(rows: DataFrame) -> DataFrame:
    """Gather rows by turn (conv_id, turn, role, text) into one record each."""
    ordered = F.array_sort(F.collect_list(F.struct("turn", "role", "text")))
    messages = F.transform(ordered, lambda t: F.struct(t["role"].alias("role"), F.coalesce(t["text"], F.lit("")).alias("content")))
    return rows.groupBy("conv_id").agg(F.to_variant_object(F.struct(messages.alias("messages"))).alias("record"))


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Format conversations and describe what the formatted texts hold."""
    formatted = format_turns(canonical_turns(conversation_records(rows), "record"))
    read = formatted.select(
        "conv_id",
        read_turns(F.col("formatted")).alias("turns"),
        learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(told, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
    )
