"""Convert conversations into training examples, one per assistant turn."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.sources.small_tables import broadcast_if_small

ASSISTANT = "assistant"
TURNS_PER_PART = 512


@dataclass(frozen=True)
class ChatTemplate:
    """Formats a turn as ``turn_start``, role, ``role_end``, text and ``turn_end``.

    To prevent injection, these markers and the ``reserved`` strings used by other templates are
    escaped in roles and texts: a backslash is inserted after their first character, and existing
    backslashes are doubled.
    """

    turn_start: str = "<|im_start|>"
    role_end: str = "<|im_sep|>"
    turn_end: str = "<|im_end|>"
    reserved: Sequence[str] = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")

    def __post_init__(self):
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "a control string needs two characters or more and no backslash"
            )
        suffixes = "".join(control[1:] for control in self.controls)
        if any(control[0] in suffixes for control in self.controls):
            raise ValueError(
                "the first character of a control string may not occur inside one"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        """All control strings that require escaping."""
        return (self.turn_start, self.role_end, self.turn_end, *self.reserved)

    def escape(self, text: Column | str) -> Column:
        """Escape control strings and backslashes in the text."""
        pattern = "|".join(map(re.escape, self.controls))
        first_chars = re.escape(
            "".join(sorted({control[0] for control in self.controls}))
        )
        return F.regexp_replace(
            text, rf"(?s)(?=[\\{first_chars}])(?=\\|{pattern}).", r"$0\\"
        )

    def unescape(self, text: Column | str) -> Column:
        """Reverse :meth:`escape`."""
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def parse(self, formatted: Column | str) -> Column:
        """Parse a formatted conversation into an array of ``role, text`` structs."""

        def parse_turn(body: Column) -> Column:
            role = F.substring_index(body, self.role_end, 1)
            text = F.substring_index(
                F.substring_index(body, self.role_end, -1), self.turn_end, 1
            )
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return F.transform(
            F.array_remove(F.split(formatted, re.escape(self.turn_start)), ""),
            parse_turn,
        )


def expand_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    keep_unanswered: bool = False,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Build one example per assistant turn, with prior turns as context and loss on the reply only.

    ``turns`` must have ``conv_id, turn, role, text``; other columns are ignored. The result has
    ``conv_id, example, part, text, loss_start, loss_end, is_last``. Sorting by ``example`` gives
    reply order, and the loss mask covers code points in ``[loss_start, loss_end)``. With
    ``keep_unanswered``, a conversation that does not end with a reply also gets a final example
    with an empty loss mask, so that no turn is dropped.

    Each example is one row unless its turn numbers reach ``turns_per_part``. It is then split into
    rows to be concatenated in ``part`` order, which bounds the turns per row and per group.
    ``last_part`` is the conversation's last part index; when it is 0, all of that conversation's
    examples are in one partition.

    Null roles and texts are treated as empty. Null turn numbers sort first, ties are broken by role
    and text, and duplicate rows are kept as separate turns. Rows with a null ``conv_id`` form one
    conversation.
    """
    part = F.greatest(F.floor(F.col("turn") / turns_per_part), F.lit(0)).alias("part")
    overflow_groups = turns.filter(F.col("turn") >= turns_per_part).groupBy(
        F.col("conv_id").alias("long_id")
    )
    last_parts = broadcast_if_small(overflow_groups.agg(F.max(part).alias("last_part")))
    turns = turns.select("conv_id", part, "turn", "role", "text")
    turns = turns.join(last_parts, F.expr("conv_id <=> long_id"), "left").fillna(
        {"last_part": 0}
    )

    def select_target_turns(parts: DataFrame) -> DataFrame:
        is_last = (F.col("part") == F.col("last_part")) & F.col("ends_part")
        return (
            parts.select("*", F.inline("turns"))
            .withColumns({"example": F.struct("part", "position"), "is_last": is_last})
            .filter(F.col("is_reply") | F.col("is_last") & F.lit(keep_unanswered))
        )

    loss_end = F.when(
        F.col("is_reply"), F.col("end") - len(template.turn_end)
    ).otherwise(0)
    target_parts = select_target_turns(_format_parts(turns, template)).select(
        "conv_id",
        "example",
        "part",
        F.left("text", "end").alias("text"),
        F.greatest(loss_end - F.col("text_length"), F.lit(0)).alias("loss_start"),
        loss_end.alias("loss_end"),
        "is_last",
        "last_part",
    )
    overflow_targets = select_target_turns(
        _format_parts(turns.filter("part > 0"), template)
    )
    earlier_parts = _format_parts(turns.filter("part < last_part"), template).select(
        "conv_id", "part", "text"
    )
    contexts = overflow_targets.selectExpr(
        "conv_id AS own_id", "example", "is_last", "last_part"
    ).join(earlier_parts, F.expr("own_id <=> conv_id AND part < example.part"))
    context_parts = contexts.drop("own_id").withColumns(
        {"loss_start": F.lit(0), "loss_end": F.lit(0)}
    )
    return target_parts.unionByName(context_parts)


def trainable_text(template: ChatTemplate = ChatTemplate()) -> Column:
    """Return the unescaped text covered by the loss mask in an :func:`expand_conversations` row."""
    target = F.substring(
        "text", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start")
    )
    return template.unescape(target)


def _format_parts(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    """Return each part's formatted ``text``, with per-turn metadata and offsets in ``turns``."""
    role, text = (
        template.escape(F.coalesce(name, F.lit(""))) for name in ("role", "text")
    )
    turn = F.struct("turn", role.alias("role"), text.alias("text"))
    group_keys = ["conv_id", "part", "last_part"]
    parts = turns.groupBy(*group_keys).agg(
        F.sort_array(F.collect_list(turn)).alias("turns")
    )

    def format_turn(turn: Column) -> Column:
        start, separator, end = map(F.lit, template.controls[:3])
        return F.concat(start, turn["role"], separator, turn["text"], end)

    def build_turn_metadata(turn: Column, position: Column) -> Column:
        end = F.aggregate(
            F.slice("lengths", 1, position + 1), F.lit(0), lambda acc, x: acc + x
        )
        return F.struct(
            position.alias("position"),
            (turn["role"] == ASSISTANT).alias("is_reply"),
            F.length(turn["text"]).alias("text_length"),
            end.alias("end"),
            (position == F.size("lengths") - 1).alias("ends_part"),
        )

    return (
        parts.withColumn("formatted", F.transform("turns", format_turn))
        .withColumn("lengths", F.transform("formatted", F.length))
        .withColumn("text", F.array_join("formatted", ""))
        .select(
            *group_keys,
            "text",
            F.transform("turns", build_turn_metadata).alias("turns"),
        )
    )
