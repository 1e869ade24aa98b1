"""Deduplicate logged conversations and render them as training text.

A log that stores the full history with every request contains many snapshots of each conversation,
each a prefix of the next. Every turn gets a rolling hash of the conversation up to that point. A
conversation whose final hash matches a prefix hash of another is a snapshot and is removed by an
anti-join. This step shuffles only hashes, and map-side aggregation reduces a first turn shared by
many conversations to one row. Text is shuffled once, for rendering.

Turns are ordered by ``turn``, nulls last, with ties broken by role and then by the SHA-256 of the
text. A null role becomes ``unknown`` and null text becomes an empty string. Duplicate rows and rows
with a null ``conv_id`` are dropped, and other columns are ignored.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.columns import div
from tallyloom.operators.joins import semi_join
from tallyloom.operators.ordered import (
    OrderedRows,
    order_within_keys,
    position,
    running_sum,
)
from tallyloom.sources.scratch import materialize

# The rolling hash consists of two sums of 64-bit hashes.
_HASH_COLUMNS = ("hash_a", "hash_b")


@dataclass(frozen=True)
class ChatTemplate:
    """The delimiters around each turn and the roles to train on.

    Any ``marker`` in a role or text is replaced with ``defused`` so that content cannot inject a turn.
    """

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"
    marker: str = "<|"
    defused: str = "< |"
    trained_roles: tuple[str, ...] = ("assistant",)


CHAT_ML = ChatTemplate()


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """Return the ``conv_id`` of each conversation that is not a prefix of a longer one.

    Conversations are compared by their ordered roles and texts, not by turn numbers. Among
    duplicate conversations, the one with the smallest id is kept.
    """
    # Each term hashes its position, so the sum is order-sensitive but can still be computed in slices.
    terms = {
        name: F.xxhash64(F.lit(name), "position", "role", "digest").cast("decimal(20)")
        for name in _HASH_COLUMNS
    }
    ordered = _number_turns(_normalize_turns(turns).drop("text")).extend(
        **{name: running_sum(terms[name]) for name in _HASH_COLUMNS}
    )
    hashes = ordered.rows().select(
        "conv_id",
        *[terms[name].alias(f"term_{name}") for name in _HASH_COLUMNS],
        *[(F.col(name) - terms[name]).alias(name) for name in _HASH_COLUMNS],
    )
    # Each row holds its turn's hash terms and the hash of all preceding turns.
    prefix_hashes = materialize(hashes, "turn-hashes")
    full_hashes = prefix_hashes.groupBy("conv_id").agg(
        *[F.sum(f"term_{name}").alias(name) for name in _HASH_COLUMNS]
    )
    deduplicated = full_hashes.groupBy(*_HASH_COLUMNS).agg(
        F.min("conv_id").alias("conv_id")
    )
    return deduplicated.join(
        prefix_hashes.select(*_HASH_COLUMNS).distinct(),
        list(_HASH_COLUMNS),
        "left_anti",
    ).select("conv_id")


def render_maximal_conversations(
    turns: DataFrame, template: ChatTemplate = CHAT_ML, turns_per_part: int = 1_000
) -> DataFrame:
    """Render maximal conversations as ``conv_id``, ``part``, ``n_turns``, ``text`` and ``trained_spans``.

    Each conversation produces one row, part 0, unless it exceeds ``turns_per_part`` turns, in which
    case it is split into consecutive parts. A span covers the text and end delimiter of a trained
    turn, as zero-based, end-exclusive character offsets within its part.
    """

    def escape_marker(col_name: str) -> Column:
        return F.replace(col_name, F.lit(template.marker), F.lit(template.defused))

    turn_struct = F.struct(
        "position",
        F.concat(
            F.lit(template.before_role),
            escape_marker("role"),
            F.lit(template.after_role),
        ).alias("head"),
        F.concat(escape_marker("text"), F.lit(template.after_text)).alias("body"),
        F.col("role").isin(*template.trained_roles).alias("trained"),
    )
    maximal_ids = materialize(maximal_conversations(turns), "maximal-conversations")
    numbered = _number_turns(_normalize_turns(turns))
    # A plain join preserves partitioning by conversation, which is a problem only if one is too long for a task.
    rows = (
        semi_join(numbered.rows(), maximal_ids)
        if numbered.sliced
        else numbered.rows().join(maximal_ids, "conv_id")
    )
    parts = rows.groupBy(
        "conv_id", div(F.col("position") - 1, turns_per_part).alias("part")
    ).agg(
        F.count("*").alias("n_turns"),
        F.sort_array(F.collect_list(turn_struct)).alias("turns"),
    )
    text = F.array_join(
        F.transform("turns", lambda turn: F.concat(turn["head"], turn["body"])), ""
    )
    return parts.select(
        "conv_id",
        "part",
        "n_turns",
        text.alias("text"),
        _compute_trained_spans().alias("trained_spans"),
    )


def _normalize_turns(turns: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return turns.filter(F.col("conv_id").isNotNull()).select(
        "conv_id",
        F.isnull("turn").alias("unnumbered"),
        "turn",
        F.coalesce("role", F.lit("unknown")).alias("role"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
        text.alias("text"),
    )


def _number_turns(turns: DataFrame) -> OrderedRows:
    ordered = order_within_keys(
        turns, ["conv_id"], ["unnumbered", "turn", "role", "digest"], distinct=True
    )
    return ordered.extend(position=position())


def _compute_trained_spans() -> Column:
    def add_turn(acc: Column, turn: Column) -> Column:
        start = acc["length"] + F.length(turn["head"])
        end = start + F.length(turn["body"])
        updated_spans = F.array_append(
            acc["spans"], F.struct(start.alias("start"), end.alias("end"))
        )
        return F.struct(
            end.alias("length"),
            F.when(turn["trained"], updated_spans)
            .otherwise(acc["spans"])
            .alias("spans"),
        )

    initial = F.struct(
        F.lit(0).alias("length"),
        F.array().cast("array<struct<start:int,end:int>>").alias("spans"),
    )
    return F.aggregate("turns", initial, add_turn)["spans"]
