"""Formats chats of different layouts with one template and marks what a model learns from.

The nested field paths that a record has are hashed to a fingerprint; the fingerprint
selects the mapping that turns the record into canonical turns. Everything is made of
Spark's own functions, so no text leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: Names that exports with ``from`` and ``value`` give the two speakers.
SPEAKERS = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}
#: Texts may be as long as a value can be.
ANY_LENGTH = {"maxStringLen": str(2**31 - 1)}


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it occurs there."""
    return F.transform(F.array(value), use)[0]


def _turn(role: str | Column, text: Column) -> Column:
    role = F.lit(role) if isinstance(role, str) else F.coalesce(role, F.lit(""))
    return F.struct(role.alias("role"), F.coalesce(text, F.lit("")).alias("text"))


def _speaker(name: Column) -> Column:
    known = F.create_map(*[F.lit(x) for pair in SPEAKERS.items() for x in pair])
    return F.coalesce(known[name], name)


def _list(role: str, text: str, named: Callable[[Column], Column] = lambda name: name) -> Callable[[Column, Column], Column]:
    """A list of messages, each with its role."""
    return lambda fields, messages: F.transform(messages, lambda m: _turn(named(m[role]), m[text]))


def _pair(*names: tuple[str, str]) -> Callable[[Column, Column], Column]:
    """One field for each turn; a system text that is null or empty makes no turn."""

    def turns(fields: Column, messages: Column) -> Column:
        made = F.array(*[_turn(role, fields[name]) for name, role in names])
        return F.filter(made, lambda t: (t["role"] != "system") | (t["text"] != ""))

    return turns


def _instruction(fields: Column, messages: Column) -> Column:
    """An instruction with an input below it, and the answer."""
    asked = F.concat_ws("\n", fields["instruction"], F.when(fields["input"] != "", fields["input"]))
    return F.array(_turn("user", asked), _turn("assistant", fields["output"]))


#: Nested field paths of each layout, sorted, and what makes turns of a record's fields and its list of messages.
#: The first layout whose paths a record has is taken.
LAYOUTS: dict[tuple[str, ...], Callable[[Column, Column], Column]] = {
    ("messages", "messages[].from", "messages[].value"): _list("from", "value", _speaker),
    ("messages",): _list("role", "content"),
    ("conversations", "conversations[].content", "conversations[].role"): _list("role", "content"),
    ("conversations",): _list("from", "value", _speaker),
    ("completion", "prompt"): _pair(("prompt", "user"), ("completion", "assistant")),
    ("prompt", "response", "system"): _pair(("system", "system"), ("prompt", "user"), ("response", "assistant")),
    ("prompt", "response"): _pair(("prompt", "user"), ("response", "assistant")),
    ("answer", "question"): _pair(("question", "user"), ("answer", "assistant")),
    ("instruction", "output"): _instruction,
}
LISTS = ("messages", "conversations")


def fingerprints(fields: Column, messages: Column) -> Column:
    """For each layout the hash of those of its field paths that a record has."""
    name = F.when(F.map_contains_key(fields, LISTS[0]), LISTS[0]).otherwise(LISTS[1])
    nested = F.transform(F.flatten(F.transform(messages, lambda m: F.map_keys(m))), lambda key: F.concat(name, F.lit("[]."), key))
    present = F.concat(F.map_keys(fields), F.coalesce(F.array_distinct(nested), F.array().cast("array<string>")))

    def of(paths: tuple[str, ...], present: Column) -> Column:
        known = F.array(*map(F.lit, paths))
        return F.xxhash64(F.array_join(F.array_intersect(known, present), ","))

    return _once(present, lambda p: F.array(*[of(paths, p) for paths in LAYOUTS]))


def canonical_turns(record: Column | str) -> Column:
    """The turns of a JSON record as an array of (role, text); null if it has none of the layouts.

    A null text or role is an empty one, as is one that a message lacks, and other fields don't matter.
    Broken JSON and null records have no layout. A record is parsed twice: for its fields, and for its messages.
    """
    record = F.col(record) if isinstance(record, str) else record

    def choose(fields: Column, messages: Column, marks: Column) -> Column:
        turns = F.lit(None).cast("array<struct<role: string, text: string>>")
        for i, (paths, mapping) in reversed([*enumerate(LAYOUTS.items())]):
            turns = F.when(marks[i] == F.xxhash64(F.lit(",".join(paths))), mapping(fields, messages)).otherwise(turns)
        return turns

    def read(fields: Column) -> Column:
        messages = F.from_json(F.coalesce(*[fields[name] for name in LISTS], F.lit("[]")), "array<map<string,string>>", ANY_LENGTH)
        return _once(
            F.coalesce(messages, F.array().cast("array<map<string,string>>")),
            lambda m: _once(fingerprints(fields, m), lambda marks: choose(fields, m, marks)),
        )

    return _once(F.from_json(record, "map<string,string>", ANY_LENGTH), read)


def escaped(text: Column) -> Column:
    """``text`` without the start of any marker: a ``<|`` gets a backslash in between, one more if it has some."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    """What ``escaped`` was given."""
    return F.regexp_replace(text, r"<(\\*)\\\|", "<$1|")


def segments(turns: Column | str) -> Column:
    """The formatted chat as an array of (text, loss), to be joined with nothing in between.

    ``loss`` marks what a model is trained to write: the assistant's texts, without the
    marks around them. A chat without turns has no segments.
    """
    segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    return F.flatten(
        F.transform(
            turns,
            lambda t: F.array(
                segment(F.concat(F.lit(TURN), escaped(t["role"]), F.lit(TEXT)), F.lit(False)),
                segment(escaped(t["text"]), t["role"] == "assistant"),
                segment(F.lit(END), F.lit(False)),
            ),
        )
    )


def parsed(formatted: Column) -> Column:
    """The turns (role, text) of a formatted chat."""
    parts = F.split(formatted, r"<\|end\|>")
    turns = F.slice(parts, F.lit(1), F.size(parts) - 1)
    halves = F.transform(turns, lambda t: F.split(F.substr(t, F.lit(len(TURN) + 1)), r"<\|text\|>"))
    return F.transform(halves, lambda h: F.struct(unescaped(h[0]).alias("role"), unescaped(h[1]).alias("text")))


def message_records(rows: DataFrame) -> DataFrame:
    """``(conv_id, record)``: one JSON record for each conversation of ``rows(conv_id, turn, role, text)``.

    Rows stand in the order of ``turn``, null first; rows of the same turn by role,
    then text, and repeated rows are kept. A conversation is one record and must fit
    into one value.
    """
    text = lambda c: F.coalesce(F.col(c), F.lit("")).alias(c)
    ordered = F.sort_array(F.collect_list(F.struct("turn", text("role"), text("text"))))
    messages = F.transform(ordered, lambda m: F.struct(m["role"].alias("role"), m["text"].alias("content")))
    return rows.groupBy("conv_id").agg(F.to_json(F.struct(messages.alias("messages"))).alias("record"))
