"""Formatting of preference pairs: the turns that both conversations share become one prompt.

Everything is a column expression, so formatting runs inside whatever stage reads the pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAINED_ROLE = "assistant"
TURN_HEAD = "<|{role}|>\n"
TURN_END = "<|end|>\n"


def conversations(turns: DataFrame) -> DataFrame:
    """Collect turn rows (conv_id, turn, role, text) into one row per conversation: conv_id and ``turns``.

    Turns stand in order of their number; a repeated row counts once, and different rows of one number
    follow each other by role and text. A conversation is one training example and must fit in a row.
    """
    turn = F.struct("turn", "role", "text")
    ordered = F.array_sort(F.collect_set(turn))
    return turns.groupBy("conv_id").agg(F.transform(ordered, lambda t: F.struct(t.role.alias("role"), t.text.alias("text"))).alias("turns"))


def shared_turns(a: Column | str, b: Column | str) -> Column:
    """How many turns two conversations have in common from their start, by role and text."""
    a, b = (F.col(x) if isinstance(x, str) else x for x in (a, b))
    both = F.least(F.size(a), F.size(b))
    same = F.zip_with(F.slice(a, 1, both), F.slice(b, 1, both), lambda x, y: x.eqNullSafe(y))
    first_other = F.array_position(same, False).cast("int")
    return F.when(first_other > 0, first_other - 1).otherwise(both)


def _head(turn: Column) -> Column:
    before, after = TURN_HEAD.split("{role}")
    return F.concat(F.lit(before), F.coalesce(turn.role, F.lit("")), F.lit(after))


def _body(turn: Column) -> Column:
    return F.concat(F.coalesce(turn.text, F.lit("")), F.lit(TURN_END))


def format_preferences(pairs: DataFrame) -> DataFrame:
    """Render pairs of a preferred and a rejected conversation for preference training.

    ``chosen`` and ``rejected`` hold the turns of each conversation, an array of (role, text). Both columns
    are replaced by what follows the longest common start: an array of (text, in_loss) pieces, of which
    only the assistant's words and their end mark count for the loss. The common start is rendered once
    as ``prompt``, and ``prompt_turns`` tells its length. All other columns stay.

    A null conversation has no turns, a null role or text is empty. Equal conversations are all prompt
    and have no completions; a conversation that ends where the other goes on has an empty one.
    """
    none = F.array().cast("array<struct<role: string, text: string>>")
    sides = {c: F.coalesce(F.col(c), none) for c in ("chosen", "rejected")}
    shared = shared_turns(*sides.values())

    def completion(turns: Column) -> Column:
        return F.flatten(F.transform(F.slice(turns, F.col("prompt_turns") + 1, F.size(turns)), lambda t: F.array(
            F.struct(_head(t).alias("text"), F.lit(False).alias("in_loss")),
            F.struct(_body(t).alias("text"), F.coalesce(t.role == TRAINED_ROLE, F.lit(False)).alias("in_loss")))))

    prompt = F.array_join(F.transform(F.slice(sides["chosen"], 1, F.col("prompt_turns")), lambda t: F.concat(_head(t), _body(t))), "")
    return (pairs.withColumn("prompt_turns", shared).withColumn("prompt", prompt)
            .withColumns({c: completion(turns) for c, turns in sides.items()}))
