"""Chat records of mixed layouts to marked training text.

Chat data comes as prompt and response fields, as instructions, or as lists of messages
under several names. A record here is one JSON object. Its nested field paths, such as
``messages[].role``, are hashed into a fingerprint, and the fingerprint selects one of the
declarative :data:`LAYOUTS`, which says where each turn's role and text stand. All work is
done by built-in Spark functions.

Every turn becomes ``<|im_start|>role``, a line break, the text and ``<|im_end|>``. Marks
inside texts are escaped, so a text can never end its own turn, and :func:`read_chats`
gives every text back unchanged.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
TRAINED_ROLE = "assistant"


@dataclass(frozen=True)
class Layout:
    """Where a record keeps its turns.

    ``fields`` maps a top-level text field to the role that says it, in order of the turns.
    ``messages`` names a list of objects instead, with ``role`` and ``text`` as the keys of
    each object; ``roles`` translates the role names used there.
    """

    fields: tuple[tuple[str, str], ...] = ()
    messages: str = ""
    role: str = ""
    text: str = ""
    roles: tuple[tuple[str, str], ...] = ()

    def paths(self) -> list[str]:
        """The nested field paths that records of this layout have, sorted."""
        if self.messages:
            return sorted([self.messages, f"{self.messages}[].{self.role}", f"{self.messages}[].{self.text}"])
        return sorted(name for name, _ in self.fields)


LAYOUTS = (
    Layout(fields=(("prompt", "user"), ("response", "assistant"))),
    Layout(fields=(("prompt", "user"), ("completion", "assistant"))),
    Layout(fields=(("system", "system"), ("prompt", "user"), ("response", "assistant"))),
    Layout(fields=(("instruction", "user"), ("output", "assistant"))),
    Layout(fields=(("system", "system"), ("instruction", "user"), ("output", "assistant"))),
    Layout(messages="messages", role="role", text="content"),
    Layout(messages="conversations", role="from", text="value", roles=(("human", "user"), ("gpt", "assistant"))),
)


def _hash(paths: list[str]) -> str:
    return hashlib.md5("\n".join(paths).encode()).hexdigest()


def _known(layouts: tuple[Layout, ...]) -> tuple[list[str], list[str], list[str]]:
    """Text fields, message lists and nested paths that any of the layouts uses."""
    texts = sorted({name for x in layouts for name, _ in x.fields})
    lists = sorted({x.messages for x in layouts if x.messages})
    return texts, lists, sorted({path for x in layouts for path in x.paths()})


def fingerprint(record: Column, parsed: Column, layouts: tuple[Layout, ...] = LAYOUTS) -> Column:
    """Hash of the record's nested field paths, leaving out paths that no layout uses."""
    _, lists, known = _known(layouts)
    nested = [
        F.transform(
            F.array_distinct(F.flatten(F.transform(F.filter(parsed[name], lambda m: m.isNotNull()), F.map_keys))),
            lambda key, name=name: F.concat(F.lit(f"{name}[]."), key),
        )
        for name in lists
    ]
    nothing = F.array().cast("array<string>")
    found = F.concat(F.json_object_keys(record), *[F.coalesce(x, nothing) for x in nested])
    paths = F.array_sort(F.array_intersect(found, F.array(*map(F.lit, known))))
    return F.md5(F.array_join(paths, "\n"))


def _turn(role: Column, text: Column) -> Column:
    return F.struct(F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))


def _turns(layout: Layout, parsed: Column) -> Column:
    """The turns of a record of this layout, as (role, text) structs."""
    if not layout.messages:
        return F.array(*[_turn(F.lit(role), parsed[name]) for name, role in layout.fields])

    def turn(message: Column) -> Column:
        role = message[layout.role]
        named = role
        for theirs, ours in layout.roles:
            named = F.when(role == theirs, ours).otherwise(named)
        return _turn(named, message[layout.text])

    return F.transform(parsed[layout.messages], turn)


def canonical_turns(records: DataFrame, column: str = "record", layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """Replace the JSON column by ``turns``, an array of ``role, text``.

    Fields that no layout uses are ignored. ``turns`` is null where the fingerprint belongs
    to no layout (unknown, null or broken records). A null role or text is empty. A list
    without messages has no nested paths; it gives an empty array.
    """
    texts, lists, _ = _known(layouts)
    schema = ", ".join([f"`{c}` string" for c in texts] + [f"`{c}` array<map<string,string>>" for c in lists])
    # Spark's JSON reader would refuse strings of over 100 million characters by default.
    parsed = F.from_json(records[column], schema, {"maxStringLen": str(2**31 - 1)})
    work = records.withColumn("turns", F.struct(parsed.alias("parsed"), records[column].alias("record")))
    parsed, record = F.col("turns.parsed"), F.col("turns.record")
    work = work.withColumn(
        "turns", F.struct(parsed.alias("parsed"), fingerprint(record, parsed, layouts).alias("fingerprint"))
    )
    chosen = F.lit(None).cast("array<struct<role:string,text:string>>")
    for layout in layouts:
        turns = _turns(layout, F.col("turns.parsed"))
        chosen = F.when(F.col("turns.fingerprint") == _hash(layout.paths()), turns).otherwise(chosen)
        if layout.messages:
            without = F.col("turns.fingerprint") == _hash([layout.messages])
            chosen = F.when(without, turns).otherwise(chosen)
    kept = [c for c in records.columns if c not in (column, "turns")]
    return work.select(*[F.col(f"`{c}`") for c in kept], chosen.alias("turns"))


def escaped(text: Column) -> Column:
    """The text without ``<|``: every ``<``, backslashes, ``|`` gets one more backslash."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


#: Characters that a role can't hold as they are, and what stands for them. The first must stay first.
_ROLE_CODES = (("%", "%25"), ("\n", "%0A"), ("|", "%7C"))


def _escaped_role(role: Column) -> Column:
    for char, code in _ROLE_CODES:
        role = F.replace(role, F.lit(char), F.lit(code))
    return role


def _unescaped_role(role: Column) -> Column:
    for char, code in reversed(_ROLE_CODES):
        role = F.replace(role, F.lit(code), F.lit(char))
    return role


def format_chats(chats: DataFrame) -> DataFrame:
    """Replace ``turns`` by ``segments``, an array of ``text, loss``.

    The segments' texts, put together, are the formatted conversation. ``loss`` is true on
    the segments that a model learns from: the texts of the assistant, without any mark. A
    conversation without turns gives an empty array, and null turns give null.
    """

    def segments(turn: Column) -> Column:
        head = F.concat(F.lit(START), _escaped_role(turn["role"]), F.lit("\n"))
        parts = [(head, F.lit(False)), (escaped(turn["text"]), turn["role"] == TRAINED_ROLE), (F.lit(END), F.lit(False))]
        return F.array(*[F.struct(text.alias("text"), loss.alias("loss")) for text, loss in parts])

    kept = [F.col(f"`{c}`") for c in chats.columns if c not in ("turns", "segments")]
    return chats.select(*kept, F.flatten(F.transform("turns", segments)).alias("segments"))


def read_chats(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back: replaces ``segments`` by three columns.

    ``formatted`` is the whole text, ``turns`` are the role and text of each turn found in it,
    and ``loss_text`` is all text under the loss mask, both unescaped.
    """
    text = F.array_join(F.transform("segments", lambda s: s["text"]), "")

    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        start = F.length(role) + 2
        body = F.substring(part, start, F.length(part) - start - len(END) + 1)
        return _turn(_unescaped_role(role), unescaped(body))

    parts = F.split("formatted", START.replace("|", r"\|"))
    loss = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescaped(s["text"]))
    kept = [F.col(f"`{c}`") for c in formatted.columns if c not in ("segments", "formatted", "turns", "loss_text")]
    return (
        formatted.select(*kept, "segments", text.alias("formatted"))
        .withColumn("turns", F.transform(F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0))), turn))
        .withColumn("loss_text", F.array_join(loss, ""))
        .drop("segments")
    )


def chat_digests(chats: DataFrame) -> DataFrame:
    """One row per conversation read back: sizes and SHA-256 hashes of its turns and of what is trained."""
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return chats.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
