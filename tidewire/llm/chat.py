r"""Write conversations as training text by a template, with built-in functions only.

``TEMPLATE`` says for each role which pieces make up a turn and which of them
the model learns to write. ``AFTER`` is a finite-state machine over roles: it
names the roles that may follow each role, and marks conversations that break
the order as invalid. They are written all the same.

Control strings inside a text are broken by a backslash after their first
character, and backslashes are doubled, so that a written conversation can be
read back exactly.

Turns are taken in order of turn, role and text, nulls first; repeated rows are
repeated turns. A null text is empty; a null role is an empty one.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TEXT, ROLE = object(), object()

# For each role, its pieces in order: a literal, the turn's text or its role, and whether the loss counts it.
TEMPLATE = {
    "system": (("<<SYS>>", False), (TEXT, False), ("<</SYS>>", False)),
    "user": (("[INST] ", False), (TEXT, False), (" [/INST]", False)),
    "assistant": (("<s>", False), (TEXT, True), ("</s>", False)),
}
OTHER = (("[ROLE]", False), (ROLE, False), ("[/ROLE]", False), (TEXT, False), ("[/TURN]", False))

# Roles that may follow a role; the empty string stands for the start.
AFTER = {"": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}


def _controls() -> list[str]:
    pieces = [p for turn in (*TEMPLATE.values(), OTHER) for p, _ in turn if isinstance(p, str)]
    return sorted({p.strip() for p in pieces})


def escape(text: Column) -> Column:
    """Double each backslash and put one after the first character of each control string."""
    starts = "|".join(f"{re.escape(c[0])}(?={re.escape(c[1:])})" for c in _controls())
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), f"({starts})", r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _segments(role: Column, text: Column) -> Column:
    def turn(pieces) -> Column:
        return F.array(*(F.struct(
            (escape(text) if p is TEXT else escape(role) if p is ROLE else F.lit(p)).alias("text"),
            F.lit(loss).alias("loss")) for p, loss in pieces))

    out = turn(OTHER)
    for name, pieces in TEMPLATE.items():
        out = F.when(role == name, turn(pieces)).otherwise(out)
    return out


def format_turns(df: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                 text_col: str = "text") -> DataFrame:
    """One row per turn: ``conv_id``, ``position``, ``segments`` (text and loss flag) and ``in_order``."""
    rows = df.select(df[conv_col].alias("conv_id"), df[turn_col].alias("turn"), F.coalesce(df[role_col], F.lit("")).alias("role"),
                     F.coalesce(df[text_col], F.lit("")).alias("text"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    previous = F.lag("role", 1, "").over(order)
    allowed = F.lit(False)
    for state, roles in AFTER.items():
        allowed = allowed | ((F.col("previous") == state) & F.col("role").isin(*roles))
    return (rows.withColumn("position", F.row_number().over(order)).withColumn("previous", previous)
            .select("conv_id", "position", _segments(F.col("role"), F.col("text")).alias("segments"),
                    allowed.alias("in_order")))


def format_conversations(df: DataFrame, **columns: str) -> DataFrame:
    """One row per conversation: ``conv_id``, ``segments`` in order, ``formatted`` text and ``valid``."""
    turns = format_turns(df, **columns).groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("position", "segments"))).alias("turns"), F.every("in_order").alias("valid"))
    joined = turns.select("conv_id", "valid", F.flatten(F.col("turns.segments")).alias("segments"))
    return joined.select("conv_id", "segments", F.array_join(F.col("segments.text"), "").alias("formatted"), "valid")


def _turn_pattern(pieces) -> str:
    return "".join(re.escape(p) if isinstance(p, str) else "(.*?)" for p, _ in pieces)


def read_turns(formatted: Column) -> Column:
    """The ``(role, text)`` pairs of a written conversation, without escapes."""
    turn = "|".join(_turn_pattern(p) for p in (*TEMPLATE.values(), OTHER))

    def read(found: Column) -> Column:
        pattern = f"(?s)^{_turn_pattern(OTHER)}$"
        role, text = F.regexp_extract(found, pattern, 1), F.regexp_extract(found, pattern, 2)
        for name, pieces in TEMPLATE.items():
            pattern = f"(?s)^{_turn_pattern(pieces)}$"
            fits = found.startswith(pieces[0][0])
            role = F.when(fits, name).otherwise(role)
            text = F.when(fits, F.regexp_extract(found, pattern, 1)).otherwise(text)
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return F.transform(F.regexp_extract_all(formatted, F.lit(f"(?s){turn}"), 0), read)


def conversation_digests(df: DataFrame, **columns: str) -> DataFrame:
    """Digests of what can be read back from each written conversation: its turns and the text under the loss."""
    written = format_conversations(df, **columns).select(
        "conv_id", "valid", F.length("formatted").cast("bigint").alias("formatted_chars"),
        read_turns(F.col("formatted")).alias("turns"),
        F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "").alias("learned"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return written.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("learned").cast("bigint").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars", "valid")
