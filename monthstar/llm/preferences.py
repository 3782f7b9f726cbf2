"""Training pairs from preferred and rejected conversations.

Everything runs as Spark SQL expressions over arrays of turns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN = "array<struct<role: string, text: string>>"


def gather_turns(rows: DataFrame, conversation: str = "conv_id", turn: str = "turn") -> DataFrame:
    """One row for each conversation: its id and ``turns`` (role, text) in order.

    Ties of the turn number, repeated rows among them, are ordered by role and text.  Rows
    without a turn number come first.
    """
    ordered = F.sort_array(F.collect_list(F.struct(F.col(turn).alias("at"), "role", "text")))
    return rows.groupBy(conversation).agg(F.transform(ordered, lambda t: F.struct(t["role"], t["text"])).alias("turns"))


def render_turn(turn: Column) -> Column:
    """A turn between its marks; a missing role or text counts as empty."""
    return F.concat(F.lit("<|im_start|>"), F.coalesce(turn["role"], F.lit("")), F.lit("\n"),
                    F.coalesce(turn["text"], F.lit("")), F.lit("<|im_end|>\n"))


def format_pairs(pairs: DataFrame, chosen: str = "chosen", rejected: str = "rejected", pair_id: str = "pair_id",
                 trained_role: str = "assistant") -> DataFrame:
    """Render each pair as one shared prompt and two completions with loss masks.

    ``chosen`` and ``rejected`` are arrays of turns.  Their longest common run of leading
    turns becomes ``prompt``, rendered once; ``prompt_turns`` counts it.  What follows is
    given as ``chosen`` and ``rejected``: arrays of ``text`` and ``trained``, which is true
    for turns of ``trained_role`` only.  A missing conversation counts as one without turns,
    and equal ones give two empty completions.  Other columns are ignored.
    """
    none = F.array().cast(TURN)
    both = pairs.select(F.col(pair_id).alias("pair_id"), F.coalesce(F.col(chosen).cast(TURN), none).alias("a"),
                        F.coalesce(F.col(rejected).cast(TURN), none).alias("b"))
    same = F.zip_with("a", "b", lambda x, y: x.eqNullSafe(y))
    # Padding with a null turn makes the shorter conversation differ where it ends.
    differs = F.array_position(F.concat(same, F.array(F.lit(False))), False)
    split = both.withColumn("n", F.least(differs - 1, F.size("a"), F.size("b")).cast("int"))

    def completion(turns: str) -> Column:
        rest = F.slice(F.col(turns), F.col("n") + 1, F.size(turns))
        return F.transform(rest, lambda t: F.struct(
            render_turn(t).alias("text"), F.coalesce(t["role"] == trained_role, F.lit(False)).alias("trained")))

    prompt = F.array_join(F.transform(F.slice("a", F.lit(1), F.col("n")), render_turn), "")
    return split.select("pair_id", F.col("n").alias("prompt_turns"), prompt.alias("prompt"),
                        completion("a").alias("chosen"), completion("b").alias("rejected"))
