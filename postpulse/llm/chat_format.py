"""Conversations of any common layout as training text with a loss mask.

Records may be one turn, a list of messages, an instruction with its output or a prompt
with its response, also mixed in one table, as when JSON files of several origins are read
together. The paths of the fields that a record fills are hashed; the hash selects a
mapping from those fields to turns. The turns of a conversation are then written as one
text:

    <s>user\\nHow are you?</s><s>assistant\\nWell.</s>

Control strings inside texts get a backslash, so that they start no turn and no text is
lost: ``</s>`` becomes ``<\\/s>`` and ``<\\/s>`` becomes ``<\\\\/s>``.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

TURN = "array<struct<role:string,text:string>>"
#: Strings that steer a model: this template's own and those of the common instruction template.
_CONTROL = r"(/?(?:s>|INST\]))"


@dataclass(frozen=True)
class Layout:
    """Where a record keeps its turns.

    ``turns`` lists (role, text field) in order, or holds one (role field, text field) pair where
    ``each`` names the list of messages, or where every record is a turn (``each`` is ""). Fields in
    ``optional`` may be null or absent. ``roles`` renames roles.
    """

    turns: tuple[tuple[str, str], ...]
    each: str | None = None
    optional: tuple[str, ...] = ()
    roles: dict[str, str] = field(default_factory=dict)

    def paths(self) -> list[str]:
        """The paths of all fields, in order."""
        names = [name for turn in self.turns for name in (turn if self.each is not None else turn[1:])]
        return sorted(f"{self.each}.{n}" if self.each else n for n in names)

    def filled(self) -> list[list[str]]:
        """Each set of paths that a record of this layout may fill."""
        always = [p for p in self.paths() if p not in self.optional]
        return [sorted([*always, *some]) for k in range(len(self.optional) + 1) for some in combinations(self.optional, k)]


LAYOUTS = (
    Layout((("role", "content"),), each="messages", optional=("messages.role", "messages.content")),
    Layout((("from", "value"),), each="conversations", optional=("conversations.from", "conversations.value"),
           roles={"human": "user", "gpt": "assistant"}),
    Layout((("system", "system"), ("user", "instruction"), ("user", "input"), ("assistant", "output")), optional=("system", "input")),
    Layout((("system", "system"), ("user", "prompt"), ("assistant", "response")), optional=("system",)),
    Layout((("system", "system"), ("user", "prompt"), ("assistant", "completion")), optional=("system",)),
    Layout((("role", "text"),), each="", optional=("role", "text")),
)


def _field_tests(schema: T.StructType) -> dict[str, Column]:
    """For the path of every text field, also in lists of records, whether a row fills it."""
    def holds(messages: Column, name: str) -> Column:
        return F.exists(messages, lambda m: m[name].isNotNull())

    tests = {}
    for f in schema:
        inner = f.dataType.elementType if isinstance(f.dataType, T.ArrayType) else None
        if isinstance(inner, T.StructType):
            for name in inner.names:
                tests[f"{f.name}.{name}"] = holds(F.col(f"`{f.name}`"), name)
        elif isinstance(f.dataType, T.StringType):
            tests[f.name] = F.col(f"`{f.name}`").isNotNull()
    return tests


def _fingerprint(paths: list[Column]) -> Column:
    return F.xxhash64(F.concat_ws("\n", *paths))


def record_turns(schema: T.StructType, layouts: tuple[Layout, ...] = LAYOUTS) -> Column:
    """The turns of a record as an array of (role, text); null where no layout fits.

    Fields that no layout names do not count. Of two layouts with the same fields the first one
    is taken. Null roles and texts become empty, but absent parts of an instruction or a
    prompt give no turn.
    """
    known = {p for layout in layouts for p in layout.paths()}
    tests = {p: test for p, test in sorted(_field_tests(schema).items()) if p in known}
    mine, turns, seen = _fingerprint([F.when(test, F.lit(p)) for p, test in tests.items()]), None, set()
    for layout in layouts:
        if not {p for p in layout.paths() if p not in layout.optional} <= set(tests) or not set(layout.paths()) & set(tests):
            continue
        wanted = [tuple(paths) for paths in layout.filled() if set(paths) <= set(tests) and tuple(paths) not in seen]
        seen |= set(wanted)
        fits = mine.isin(*[_fingerprint([F.lit(p) for p in paths]) for paths in wanted])
        value = _mapped(layout, set(tests))
        turns = F.when(fits, value) if turns is None else turns.when(fits, value)
    return F.lit(None).cast(TURN) if turns is None else turns


def _mapped(layout: Layout, present: set[str]) -> Column:
    def turn(role: Column, text: Column) -> Column:
        for old, new in layout.roles.items():
            role = F.when(role == old, new).otherwise(role)
        return F.struct(F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))

    def value(name: str, record: Column | None = None) -> Column:
        path = f"{layout.each}.{name}" if layout.each else name
        if path not in present:
            return F.lit(None).cast("string")
        return (F.col(f"`{name}`") if record is None else record[name]).cast("string")

    if layout.each is None:
        parts = [F.when(value(name).isNotNull(), turn(F.lit(role), value(name))) for role, name in layout.turns]
        return F.array_compact(F.array(*parts)).cast(TURN)
    role, text = layout.turns[0]
    if not layout.each:
        return F.array(turn(value(role), value(text))).cast(TURN)
    return F.transform(F.col(f"`{layout.each}`"), lambda m: turn(value(role, m), value(text, m))).cast(TURN)


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL, "$1$2$3")


def format_chats(records: DataFrame, id_col: str = "conv_id", order_col: str | None = "turn", learn_from: str = "assistant",
                 layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """One row per conversation: the id, ``formatted`` text and ``loss_spans``, the (start, length)
    in characters of every ``learn_from`` text in it.

    Records of one id form one conversation, in the order of ``order_col`` (nulls first, ties by the
    first role, then in a fixed order); without that column every record should have an id of its own. Records of no known
    layout and empty lists of messages add no turn; a conversation without any turn has an empty
    text. Repeated records repeat their turns. Records without an id form one conversation.
    """
    order = F.lit(None).cast("int") if order_col is None else F.col(order_col)
    turns = records.select(F.col(id_col).alias("id"), order.alias("order"), record_turns(records.schema, layouts).alias("turns"))
    # Records that tie in everything before their number are equal, so it does not matter which one is first.
    record = F.struct("order", F.col("turns")[0]["role"].alias("role"), F.xxhash64("turns").alias("hash"), F.monotonically_increasing_id().alias("number"))
    turns = turns.select("id", record.alias("record"), F.posexplode_outer("turns").alias("at", "turn")).select(
        "id", "record", "at", F.col("turn.role").alias("role"), F.concat(F.lit("<s>"), F.url_encode("turn.role"), F.lit("\n")).alias("head"),
        escape(F.col("turn.text")).alias("body"))
    before = Window.partitionBy("id").orderBy("record", "at").rowsBetween(Window.unboundedPreceding, -1)
    size = F.length("head") + F.length("body") + len("</s>")
    placed = turns.withColumn("start", F.coalesce(F.sum(size).over(before), F.lit(0)).cast("bigint"))
    span = F.struct((F.col("start") + F.length("head")).alias("start"), F.length("body").cast("bigint").alias("length"))
    parts = F.collect_list(F.when(F.col("body").isNotNull(), F.struct("start", F.concat("head", "body", F.lit("</s>")).alias("text"))))
    return placed.groupBy(F.col("id").alias(id_col)).agg(
        F.array_join(F.sort_array(parts)["text"], "").alias("formatted"),
        F.sort_array(F.collect_list(F.when(F.col("role") == learn_from, span))).alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as they were before."""
    parts = F.filter(F.split(formatted, "</s>"), lambda p: p != "")
    return F.transform(parts, lambda p: F.struct(
        F.url_decode(F.substring_index(F.substr(p, F.lit(4)), "\n", 1)).alias("role"),
        unescape(F.substr(p, F.locate("\n", p) + 1)).alias("text")))


def read_learnt_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, as it was before, with nothing between."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape(F.substr(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")
