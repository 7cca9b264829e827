"""Formatting preference pairs for training on chosen and rejected conversations.

The turns that both conversations of a pair begin with are rendered once, as the prompt.
What follows in each becomes a completion: a list of segments, of which only the
assistant's words and their end marks are trained on.

A null role or text counts as empty; turns that share a number are ordered by role and text.
A pair lacking one side has an empty completion there, and equal conversations leave both
empty; ``usable`` is false for these.  An empty table gives no rows.  A pair becomes one row,
so it has to fit in one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"


def opening(turn: Column) -> Column:
    return F.concat(F.lit(OPEN), turn.role, F.lit("\n"))


def body(turn: Column) -> Column:
    """The turn's words and end mark; marks that occur within the words are broken up."""
    return F.concat(F.replace(turn.text, F.lit("<|"), F.lit("< |")), F.lit(CLOSE + "\n"))


def completion(turns: Column, trained_role: str) -> Column:
    return F.flatten(F.transform(turns, lambda t: F.array(
        F.struct(opening(t).alias("text"), F.lit(False).alias("trained")),
        F.struct(body(t).alias("text"), (t.role == trained_role).alias("trained")))))


def format_preferences(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per pair: pair_id, prompt, shared_turns, chosen, rejected, usable.

    ``turns`` has pair_id, side ('chosen' or 'rejected'), turn, role and text.  chosen and
    rejected are arrays of (text, trained); joining the prompt and a side's texts gives that
    conversation whole.
    """
    def side(name: str) -> Column:
        turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
        return F.array_sort(F.collect_list(F.when(F.col("side") == name, turn))).alias(name)

    pairs = turns.groupBy("pair_id").agg(side("chosen"), side("rejected"))
    same = F.zip_with("chosen", "rejected", lambda a, b: F.coalesce((a.role == b.role) & (a.text == b.text), F.lit(False)))
    first = F.array_position(same, F.lit(False))
    shared = F.when(first > 0, first - 1).otherwise(F.size("chosen")).cast("int")
    pairs = pairs.withColumn("shared_turns", shared)

    def rest(name: str) -> Column:
        return completion(F.slice(name, F.col("shared_turns") + 1, F.greatest(F.size(name), F.lit(1))), trained_role)

    prompt = F.array_join(F.transform(F.slice("chosen", F.lit(1), F.col("shared_turns")),
                                      lambda t: F.concat(opening(t), body(t))), "")
    return pairs.select("pair_id", prompt.alias("prompt"), "shared_turns", rest("chosen").alias("chosen"),
                        rest("rejected").alias("rejected"),
                        ((F.size("chosen") > F.col("shared_turns")) & (F.size("rejected") > F.col("shared_turns")))
                        .alias("usable"))
