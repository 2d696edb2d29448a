"""Aggregate chat turns into training examples for sequence packing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm.tasks import ROW_BYTES, sanitize_text
from ordermill.operators.joins import join_lookup
from ordermill.operators.ranking import compute_value_positions

TRAINED_ROLES = ("assistant",)
# Far larger than one sequence, so only conversations that would be cut anyway are split into several examples.
MAX_EXAMPLE_BYTES = 4 * 1024 * 1024

_LAST_TURN = 2**63 - 1


def _find_oversized_turns(turns: DataFrame, example_bytes: int) -> DataFrame:
    """Return the byte offset (``below``) and size (``ties``) of each turn number in conversations over the limit."""
    turn_sizes = turns.select(
        "doc_id", "turn", (F.octet_length("text") + ROW_BYTES).alias("size")
    )
    oversized = (
        turn_sizes.groupBy("doc_id")
        .agg(F.sum("size").alias("size"))
        .filter(F.col("size") > example_bytes)
    )
    oversized_turns = join_lookup(
        turn_sizes,
        oversized.select("doc_id"),
        ["doc_id"],
        "left_semi",
        match_nulls=True,
    )
    return compute_value_positions(
        oversized_turns, "turn", ["doc_id"], weight="size"
    ).drop("total")


def build_conversation_examples(
    turns: DataFrame,
    trained_roles: Sequence[str] = TRAINED_ROLES,
    example_bytes: int = MAX_EXAMPLE_BYTES,
) -> DataFrame:
    """Build (doc_id, turns) examples from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Only turns from ``trained_roles`` contribute to the loss. Turns are sorted by turn number (nulls last),
    then by role and text. Null text is treated as empty, rows are deduplicated, and all rows with a null
    ``conv_id`` form one conversation. A conversation larger than ``example_bytes`` is split into
    consecutive examples of about that size, so no task has to collect it in full.
    """
    normalized = turns.select(
        F.col("conv_id").alias("doc_id"),
        F.coalesce(F.col("turn").cast("long"), F.lit(_LAST_TURN)).alias("turn"),
        "role",
        sanitize_text("text").alias("text"),
    )
    with_offsets = join_lookup(
        normalized,
        _find_oversized_turns(normalized, example_bytes),
        ["doc_id", "turn"],
        "left",
        match_nulls=True,
    )
    salt = F.when(
        F.col("ties") > example_bytes, F.pmod(F.xxhash64("role", "text"), F.col("ties"))
    ).otherwise(0)
    section = F.floor((F.col("below") + salt) / example_bytes).alias("section")
    sorted_turns = F.sort_array(F.collect_set(F.struct("turn", "role", "text")))
    flagged_turns = F.transform(
        sorted_turns,
        lambda turn: F.struct(
            turn["text"].alias("text"),
            turn["role"].isin(*trained_roles).alias("trained"),
        ),
    )
    examples = with_offsets.groupBy("doc_id", section).agg(flagged_turns.alias("turns"))
    # Packing depends on row order, and a retried task must produce the same sequences.
    return examples.sortWithinPartitions("doc_id", "section").drop("section")
