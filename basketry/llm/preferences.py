"""Preference pairs as a shared prompt and two completions with loss masks.

The turns that a chosen and a rejected conversation begin with in common are the
prompt, rendered once.  What follows in each is its completion; only what the
assistant says in it is trained on.  Everything is Spark SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"


def conversations(turns: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """Gather turn rows (``turn``, ``role``, ``text``) into one ``turns`` array per conversation, in order."""
    ordered = F.sort_array(F.collect_list(F.struct("turn", "role", "text")))
    return turns.groupBy(id_column).agg(
        F.transform(ordered, lambda t: F.struct(t.role.alias("role"), t.text.alias("text"))).alias("turns"))


def _opening(turn: Column) -> Column:
    return F.concat(F.lit(TURN_START), F.coalesce(turn.role, F.lit("user")), F.lit("\n"))


def _content(turn: Column) -> Column:
    """The text, with turn marks in it broken up so that they cannot pass for real ones."""
    return F.replace(F.coalesce(turn.text, F.lit("")), F.lit("<|"), F.lit("< |"))


def _rendered(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(_opening(t), _content(t), F.lit(f"{TURN_END}\n"))), "")


def _trained(turns: Column) -> Column:
    """Character ranges of the assistant's words and their end marks in the rendered ``turns``."""
    def add(done: Column, turn: Column) -> Column:
        start = done.at + F.length(_opening(turn))
        end = start + F.length(_content(turn)) + len(TURN_END)
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct((end + 1).alias("at"),
                        F.when(turn.role == "assistant", F.concat(done.spans, span)).otherwise(done.spans).alias("spans"))

    none = F.array().cast("array<struct<start:int,end:int>>")
    return F.aggregate(turns, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda done: done.spans)


def preference_examples(pairs: DataFrame, chosen: str = "chosen", rejected: str = "rejected",
                        id_column: str = "conv_id") -> DataFrame:
    """Render pairs of conversations, arrays of ``role`` and ``text``, for preference training.

    Returns ``id_column``, ``prompt``, ``prompt_turns``, and for each side the completion and its
    ``_mask``: the half-open character ranges that count in the loss.  Turns are common only if
    role and text are equal, nulls included.  If one conversation begins with all of the other,
    the shorter has an empty completion and mask; so have both if they are equal.  A null array
    is an empty conversation, a null role is the user's, a null text is empty, and a null turn
    is one of null role and text.
    """
    turn = lambda t: F.struct(t.role.alias("role"), t.text.alias("text"))
    side = lambda name: F.transform(F.coalesce(pairs[name], F.array().cast(pairs.schema[name].dataType)), turn)
    turns = pairs.select(pairs[id_column], side(chosen).alias("a"), side(rejected).alias("b"))
    differs = F.array_position(F.zip_with("a", "b", lambda x, y: x.eqNullSafe(y)), False)
    split = turns.withColumn("n", F.when(differs > 0, differs - 1).otherwise(F.size("a")).cast("int"))
    rest = lambda name: F.slice(name, F.col("n") + 1, F.greatest(F.size(name) - F.col("n"), F.lit(0)))
    return split.select(
        id_column, _rendered(F.slice("a", 1, F.col("n"))).alias("prompt"), F.col("n").alias("prompt_turns"),
        _rendered(rest("a")).alias("chosen"), _trained(rest("a")).alias("chosen_mask"),
        _rendered(rest("b")).alias("rejected"), _trained(rest("b")).alias("rejected_mask"))
