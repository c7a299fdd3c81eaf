"""Format preference pairs of conversations as prompt and masked completions.

A pair's chosen and rejected conversations usually begin with the same turns.
That common prefix is rendered once as the prompt; what follows on either side
becomes that side's completion, with the spans a model should learn marked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURNS_PER_RECORD = 256


def _side(side: str) -> Column:
    """The turn's distinct messages on one side, in a fixed order."""
    return F.sort_array(F.collect_set(F.when(F.col("side") == side, F.struct("role", "text"))))


def _pieces(messages: str, learn: bool) -> str:
    """Each message as (header, body, learned or not)."""
    learned = "m.role = 'assistant'" if learn else "false"
    return (
        f"transform({messages}, m -> struct(concat('<|', m.role, '|>\\n') AS header,"
        f" concat(replace(m.text, '<|', '< |'), '<|end|>\\n') AS body, {learned} AS learned))"
    )


def _text(pieces: str) -> Column:
    return F.expr(f"array_join(transform({pieces}, p -> concat(p.header, p.body)), '')")


def _spans(pieces: str) -> Column:
    """[start, end) of every learned body, in characters of the rendered text."""
    before = f"aggregate(slice({pieces}, 1, i), 0L, (n, p) -> n + length(p.header) + length(p.body))"
    return F.expr(
        f"filter(transform({pieces}, (q, i) -> if(q.learned, named_struct("
        f"'start', {before} + length(q.header), 'end', {before} + length(q.header) + length(q.body)), null)),"
        " s -> s IS NOT NULL)"
    )


def format_preferences(turns: DataFrame, turns_per_record: int = TURNS_PER_RECORD) -> DataFrame:
    """One record per pair: ``prompt``, and ``chosen`` and ``rejected`` with their learned spans.

    ``turns`` has ``pair_id``, ``side`` (chosen or rejected), ``turn``, ``role`` and
    ``text``.  The prompt is the longest common prefix of turns.  Completions
    begin at the first turn that differs; ``chosen_mask`` and ``rejected_mask`` list
    the character spans of assistant replies, end marker included, that carry
    loss.  ``diverges_at`` is that turn, null if both sides are equal (then both
    completions are empty).

    A conversation of more than ``turns_per_record`` turn numbers continues in
    further records (``part`` 1, 2, ...), so no task ever holds an unbounded one;
    joined in order they give the whole text.  Repeated rows count once; several
    messages at one turn stand in order of role and text.  A null turn comes
    before the first, a null role is ``unknown``, a null text is empty, rows with
    a null pair or another side are ignored.  ``<|`` inside a text becomes ``< |``,
    so that texts can't forge a marker.
    """
    steps = (
        turns.where("pair_id IS NOT NULL AND side IN ('chosen', 'rejected')")
        .select(
            "pair_id", "side", F.coalesce(F.col("turn").cast("long"), F.lit(-1)).alias("turn"),
            F.coalesce("role", F.lit("unknown")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
        )
        .groupBy("pair_id", "turn")
        .agg(_side("chosen").alias("on_chosen"), _side("rejected").alias("on_rejected"))
    )
    splits = steps.groupBy("pair_id").agg(
        F.min(F.when(F.col("on_chosen") != F.col("on_rejected"), F.col("turn"))).alias("diverges_at")
    )
    common = "diverges_at IS NULL OR turn < diverges_at"
    part = F.greatest(F.floor(F.col("turn") / turns_per_record), F.lit(0)).cast("long")
    collected = lambda messages, when: F.expr(
        f"flatten(transform(sort_array(collect_list(if({when}, struct(turn, {messages} AS messages), null))), t -> t.messages))"
    )
    records = (
        steps.join(splits, "pair_id")
        .groupBy("pair_id", "diverges_at", part.alias("part"))
        .agg(
            collected("on_chosen", common).alias("shared"),
            collected("on_chosen", f"NOT ({common})").alias("chosen_turns"),
            collected("on_rejected", f"NOT ({common})").alias("rejected_turns"),
        )
        .withColumns({
            "shared": F.expr(_pieces("shared", learn=False)),
            "chosen_turns": F.expr(_pieces("chosen_turns", learn=True)),
            "rejected_turns": F.expr(_pieces("rejected_turns", learn=True)),
        })
    )
    return records.select(
        "pair_id", "part", "diverges_at", _text("shared").alias("prompt"),
        _text("chosen_turns").alias("chosen"), _spans("chosen_turns").alias("chosen_mask"),
        _text("rejected_turns").alias("rejected"), _spans("rejected_turns").alias("rejected_mask"),
    )
