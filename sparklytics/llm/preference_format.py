"""Preference pairs for training, with the common start of both conversations as prompt."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
TRAINED_ROLE = "assistant"


def _turns(rows: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str,
           name: str) -> DataFrame:
    turn = F.struct(F.col(turn_col).alias("turn"),
                    F.coalesce(F.col(role_col), F.lit("")).alias("role"),
                    F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return (rows.where(F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("id"))
            .agg(F.array_sort(F.collect_list(turn)).alias(name)))


def _head(turn: Column) -> Column:
    return F.concat(F.lit(TURN_START), turn["role"], F.lit("\n"))


def _rendered(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(
        _head(t), t["text"], F.lit(TURN_END + "\n"))), "")


def _mask(turns: Column, trained_role: str) -> Column:
    """One digit for each character: 1 where it is trained on (replies and their end sign)."""
    def digits(turn: Column) -> Column:
        reply = F.when(turn["role"] == trained_role, "1").otherwise("0")
        return F.concat(F.repeat(F.lit("0"), F.length(_head(turn))),
                        F.repeat(reply, F.length(turn["text"]) + len(TURN_END)), F.lit("0"))
    return F.array_join(F.transform(turns, digits), "")


def format_preferences(chosen: DataFrame, rejected: DataFrame, id_col: str = "conv_id",
                       turn_col: str = "turn", role_col: str = "role", text_col: str = "text",
                       trained_role: str = TRAINED_ROLE) -> DataFrame:
    """One row for each id that both tables have: the prompt and two completions.

    The tables hold one row a turn. ``prompt`` renders the longest run of first
    turns with equal roles and texts; ``chosen`` and ``rejected`` render what
    follows, with ``chosen_mask`` and ``rejected_mask`` of the same length.
    ``prompt_turns`` counts the common turns. Null roles and texts count as
    empty, and turns with equal numbers stand in the order of role and text.
    Equal conversations give empty completions. A result row holds a whole
    conversation, so that is what one task must hold.
    """
    pairs = (_turns(chosen, id_col, turn_col, role_col, text_col, "c")
             .join(_turns(rejected, id_col, turn_col, role_col, text_col, "r"), "id"))
    same = F.zip_with("c", "r", lambda a, b: F.coalesce(
        (a["role"] == b["role"]) & (a["text"] == b["text"]), F.lit(False)))
    first_other = F.array_position(same, False)
    common = F.when(first_other > 0, first_other - 1).otherwise(F.size("c")).cast("int")
    split = pairs.withColumn("n", common).select(
        "id", "n", F.slice("c", F.lit(1), F.col("n")).alias("prompt"),
        *[F.slice(x, F.col("n") + 1, F.size(x)).alias(x) for x in ("c", "r")])
    return split.select(
        F.col("id").alias(id_col), F.col("n").alias("prompt_turns"),
        _rendered(F.col("prompt")).alias("prompt"),
        _rendered(F.col("c")).alias("chosen"), _mask(F.col("c"), trained_role).alias("chosen_mask"),
        _rendered(F.col("r")).alias("rejected"),
        _mask(F.col("r"), trained_role).alias("rejected_mask"))
