"""Format chat logs as training text, dropping conversations that are prefixes of longer ones.

A service that logs the whole conversation on each request also stores every prefix of it. Each turn
gets a rolling hash of the conversation up to that turn. A conversation whose final hash matches a
non-final hash of another is such a prefix, and an anti-join drops it. Deduplication uses only the
hashes; text is shuffled once the maximal conversations are known. Only Spark built-ins are used.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    bit_xor,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    floor,
    isnull,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from rxmart.llm.columns import fingerprint
from rxmart.operators.joins import join_skewed, stage_lookup
from rxmart.operators.ordered import (
    OrderedGroups,
    RunningAggregate,
    sum_after,
    sum_before,
)
from rxmart.scratch import stage


@dataclass(frozen=True)
class ChatTemplate:
    """The delimiters around a turn's role and text (default: ChatML), and the roles to train on."""

    before_role: str = "<|im_start|>"
    before_text: str = "\n"
    after_text: str = "<|im_end|>"
    after_turn: str = "\n"
    missing_role: str = "unknown"
    learned_roles: tuple[str, ...] = ("assistant",)


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 1000,
) -> DataFrame:
    """Render the maximal conversations from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    A conversation is dropped if its roles and texts are a prefix of a longer one's, regardless of
    turn numbers. Exact duplicates keep the smallest id, and ``copies`` counts them. The output has
    ``conv_id``, ``part``, ``n_turns``, ``copies``, ``text`` and ``learned``: the loss mask, as code
    point ranges (zero-based ``start``, exclusive ``end``) covering the text and end marker of each
    turn to train on. Conversations longer than ``turns_per_part`` turns are split into parts,
    numbered from 0.

    Duplicate rows count once. Distinct rows with the same turn number are all kept, ordered by
    hash, and null turn numbers sort last. A null role is rendered as the template's
    ``missing_role`` and a null text as empty. Rows with a null ``conv_id`` are dropped.
    """
    rows = turns.where("conv_id IS NOT NULL").select(
        "conv_id",
        "turn",
        coalesce("role", lit(template.missing_role)).alias("role"),
        coalesce("text", lit("")).alias("text"),
    )
    turn_hash = fingerprint("role", "text").alias("said")
    rows = rows.withColumn(
        "place", struct(isnull("turn").alias("is_last"), "turn", turn_hash)
    )

    prefixes = stage(
        _with_prefix_hashes(rows.select("conv_id", "place").distinct()), "prefixes"
    )
    deduped = join_skewed(
        prefixes,
        stage(_maximal_conversations(prefixes), "maximal"),
        ["conv_id"],
        "inner",
    )
    deduped = stage_lookup(
        deduped.select("conv_id", "place", "position", "copies"), "turns"
    )
    parts = (
        rows.join(deduped, ["conv_id", "place"])
        .groupBy(
            "conv_id", floor(col("position") / turns_per_part).alias("part"), "copies"
        )
        .agg(sort_array(collect_set(struct("position", "role", "text"))).alias("turns"))
    )
    return parts.select(
        "conv_id",
        "part",
        size("turns").alias("n_turns"),
        "copies",
        _render_turns(col("turns"), template).alias("text"),
        _loss_ranges(col("turns"), template).alias("learned"),
    )


def _with_prefix_hashes(turn_keys: DataFrame) -> DataFrame:
    """Add each turn's ``position``, remaining turn count (``to_come``) and rolling ``prefix`` hash.

    The prefix hash is the XOR of per-turn hashes of content and position (Zobrist hashing), so it
    can be combined across the slices of a very long conversation.
    """

    def xor(left: Column, right: Column) -> Column:
        return coalesce(left, lit(0)).bitwiseXOR(coalesce(right, lit(0)))

    hashes = {
        half: xxhash64("position", f"place.said.{half}") for half in ("high", "low")
    }
    running = (
        OrderedGroups.of(turn_keys, ["conv_id"], "place")
        .with_running(position=sum_before(lit(1)), to_come=sum_after(lit(1)))
        .with_running(
            **{
                half: RunningAggregate(hashes[half], bit_xor, xor, looks_back=True)
                for half in hashes
            }
        )
    )
    prefix = struct(*[xor(col(half), hashes[half]).alias(half) for half in hashes])
    return running.rows.select(
        "conv_id", "place", "position", "to_come", prefix.alias("prefix")
    )


def _maximal_conversations(prefixes: DataFrame) -> DataFrame:
    """Return the distinct conversations that are not a prefix of a longer one.

    Both sides of the anti-join have one row per hash.
    """
    final_hashes = prefixes.where("to_come = 0").groupBy("prefix")
    final_hashes = final_hashes.agg(
        F.min("conv_id").alias("conv_id"), count("*").alias("copies")
    )
    proper_prefixes = prefixes.where("to_come > 0").select("prefix").distinct()
    return final_hashes.join(proper_prefixes, "prefix", "left_anti").drop("prefix")


def _render_turns(turns: Column, template: ChatTemplate) -> Column:
    def render(turn: Column) -> Column:
        header = concat(
            lit(template.before_role), turn["role"], lit(template.before_text)
        )
        return concat(
            header, turn["text"], lit(template.after_text + template.after_turn)
        )

    return array_join(transform(turns, render), "")


def _loss_ranges(turns: Column, template: ChatTemplate) -> Column:
    def make_state(length: Column, ranges: Column) -> Column:
        return struct(length.alias("length"), ranges.alias("ranges"))

    def add_turn(acc: Column, turn: Column) -> Column:
        header_length = F.length(turn["role"]) + len(
            template.before_role + template.before_text
        )
        start = acc["length"] + header_length
        end = start + F.length(turn["text"]) + len(template.after_text)
        appended = array_append(
            acc["ranges"], struct(start.alias("start"), end.alias("end"))
        )
        is_training_target = turn["role"].isin(*template.learned_roles)
        ranges = when(is_training_target, appended).otherwise(acc["ranges"])
        return make_state(end + len(template.after_turn), ranges)

    initial_state = make_state(
        lit(0), array().cast("array<struct<start: int, end: int>>")
    )
    return aggregate(turns, initial_state, add_turn, lambda acc: acc["ranges"])
