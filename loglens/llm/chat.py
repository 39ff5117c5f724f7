"""Chat conversations as training windows of limited length.

Prefix sums over the tokens of a conversation's turns place every turn in a
span of whole turns.  A window shows the conversation's system turn, a limited
stretch of history before the span, and the span itself.  Only assistant turns
of the span are training targets; repeated ones are masked, so that each
target counts once.

A turn is written as a line with its role, its text and an end line.  Control
strings inside texts are escaped, and ``read_turns`` restores them.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.session import materialize

BUDGET = 4096
HISTORY = 1024
# Tokens counted for the lines around a text.
TURN_TOKENS = 4
TARGET_ROLE = "assistant"
SYSTEM_ROLE = "system"
END = "\n</turn>\n"
TURN = re.compile(r"<turn ([^\n]*)>\n(.*?)\n</turn>\n", re.DOTALL)


def word_tokens(text: Column) -> Column:
    """Words and punctuation marks of a text: the default measure of length."""
    return F.regexp_count(text, F.lit(r"\w++|[^\w\s]"))


def _escaped(text: Column) -> Column:
    """A control string gets one backslash, and backslashes before it are doubled."""
    return F.regexp_replace(text, r"(?<!\\)(\\*+)(</?turn)", r"$1$1\\$2")


def unescaped(text: str) -> str:
    return re.sub(r"(?<!\\)(\\*)\1\\(</?turn)", r"\1\2", text)


def _with_offsets(turns: DataFrame) -> DataFrame:
    """Turns with the tokens of their conversation before them.

    Conversations are cut where range partitions end, so a very long one is
    summed by several tasks.
    """
    order = ["conv_id", "turn", "role", "text"]
    placed = materialize(turns.repartitionByRange(*order).withColumn("part", F.spark_partition_id()))
    sums = placed.groupBy("conv_id", "part").agg(F.sum("tokens").alias("n"))
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(F.col("conv_id").alias("_conv"), F.col("part").alias("_part"), F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    inside = Window.partitionBy("conv_id", "part").orderBy(*order[1:]).rowsBetween(Window.unboundedPreceding, -1)
    local = placed.withColumn("inside", F.coalesce(F.sum("tokens").over(inside), F.lit(0)))
    same = F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("part") == F.col("_part"))
    return local.join(starts, same).select("conv_id", "role", "text", "tokens", (F.col("before") + F.col("inside")).alias("at"))


def format_conversations(turns: DataFrame, budget: int = BUDGET, history: int = HISTORY, tokens: Column | None = None) -> DataFrame:
    """Rows (conv_id, window, formatted, repeated, loss), several per long conversation.

    ``turns`` has conv_id, turn, role and text; turns with an equal number are
    ordered by role and text, and a null role or text counts as empty.  Turns
    without a conv_id form one conversation.  ``budget`` limits the tokens of a
    window's history and span, except that a longer turn stands alone, whole;
    the retained system turn comes on top.  ``window`` orders the windows of a
    conversation, ``repeated`` counts the turns at the front that an earlier
    window has already shown, and ``loss`` lists the character ranges of targets.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    length = (word_tokens(text) if tokens is None else tokens) + TURN_TOKENS
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), text.alias("text"), length.cast("long").alias("tokens"))
    # A turn across a span limit is a span of its own, so that no span of several turns is too long.
    span = F.array(*[F.floor(at / (budget - history)) for at in (F.col("at"), F.col("at") + F.col("tokens") - 1)])
    placed = materialize(_with_offsets(rows).withColumn("window", F.min("at").over(Window.partitionBy("conv_id", span))))

    later = placed.where("at = window and window > 0").select(F.col("conv_id").alias("_conv"), F.col("window").alias("_window"))
    same = F.col("conv_id").eqNullSafe(F.col("_conv"))
    stretch = F.floor(F.col("_window") / history)
    near = later.withColumn("_stretch", F.explode(F.array(stretch, stretch - 1)))
    before = placed.join(near, same & (F.floor(F.col("at") / history) == F.col("_stretch")))
    before = before.where((F.col("at") < F.col("_window")) & (F.col("at") >= F.col("_window") - history))
    system = placed.where((F.col("at") == 0) & (F.col("role") == SYSTEM_ROLE)).join(later, same).where(F.col("_window") > history)

    def shown(part: DataFrame, window: str, again: bool) -> DataFrame:
        return part.select("conv_id", F.col(window).alias("window"), F.struct("at", "role", "text", F.lit(again).alias("again")).alias("turn"))

    every = shown(placed, "window", False).union(shown(before, "_window", True)).union(shown(system, "_window", True))
    windows = every.groupBy("conv_id", "window").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    return windows.select("conv_id", "window", *_written("turns"))


def _written(turns: str) -> list[Column]:
    """Text, number of repeated turns and target ranges of a window."""

    def role(turn: Column) -> Column:
        return F.replace(F.replace(turn["role"], F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n"))

    parts = F.transform(
        turns,
        lambda t: F.struct(
            F.concat(F.lit("<turn "), role(t), F.lit(">\n")).alias("head"),
            _escaped(t["text"]).alias("body"),
            ((t["role"] == TARGET_ROLE) & ~t["again"]).alias("target"),
        ),
    )
    ranges = F.aggregate(
        parts,
        F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start:int,end:int>>)").alias("loss")),
        lambda a, p: F.struct(
            (a["at"] + F.length(p["head"]) + F.length(p["body"]) + len(END)).alias("at"),
            F.when(
                p["target"],
                F.concat(
                    a["loss"],
                    F.array(
                        F.struct(
                            (a["at"] + F.length(p["head"])).alias("start"),
                            (a["at"] + F.length(p["head"]) + F.length(p["body"])).alias("end"),
                        )
                    ),
                ),
            )
            .otherwise(a["loss"])
            .alias("loss"),
        ),
        lambda a: a["loss"],
    )
    return [
        F.array_join(F.transform(parts, lambda p: F.concat(p["head"], p["body"], F.lit(END))), "").alias("formatted"),
        F.size(F.filter(turns, lambda t: t["again"])).alias("repeated"),
        ranges.alias("loss"),
    ]


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) of every turn in a formatted window."""
    names = {"n": "\n", "\\": "\\"}
    return [(re.sub(r"\\(.)", lambda m: names[m[1]], role), unescaped(text)) for role, text in TURN.findall(formatted)]


def conversation_digests(windows: DataFrame) -> DataFrame:
    """Per conversation, what its formatted windows hold, read back from them.

    ``turns_sha256`` covers role, line end, text and line end of every turn,
    ``loss_sha256`` and ``loss_chars`` the unescaped targets.  Windows are read
    one after the other, so a conversation of any length needs little memory.
    """

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, done = None, []
        for batch in batches:
            for row in batch.itertuples(index=False):
                conv_id = None if pd.isna(row.conv_id) else row.conv_id
                if now is None or now[0] != conv_id:
                    if now:
                        done.append((*now[:2], now[2].hexdigest(), now[3], now[4].hexdigest(), now[5]))
                    now = [conv_id, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, text in read_turns(row.formatted)[row.repeated :]:
                    now[1] += 1
                    now[2].update(f"{role}\n{text}\n".encode())
                for part in row.loss:
                    target = unescaped(row.formatted[part["start"] : part["end"]])
                    now[3] += len(target)
                    now[4].update(target.encode())
                now[5] += len(row.formatted)
            yield pd.DataFrame(done, columns=columns)
            done = []
        if now:
            yield pd.DataFrame([(*now[:2], now[2].hexdigest(), now[3], now[4].hexdigest(), now[5])], columns=columns)

    columns = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kind = windows.schema["conv_id"].dataType.simpleString()
    ordered = windows.repartition("conv_id").sortWithinPartitions("conv_id", "window")
    return ordered.mapInPandas(digest, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
