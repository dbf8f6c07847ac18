"""From the event log of a chat service to training text with a loss mask, with built-in functions only.

`reconstruct` folds events into messages, `render` marks up each conversation, and `read_back` undoes the markup.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from airmart.llm.expressions import running_totals, substrings, text_or_empty

START, DELTA, EDIT, REGENERATE, DELETE = EVENT_KINDS = (
    "start",
    "delta",
    "edit",
    "regenerate",
    "delete",
)


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is `turn_start`, its role, `role_end`, its text and `turn_end`.

    These markers and the `reserved` strings are control strings. In roles and texts a backslash is put after the first
    character of each, and after every backslash, so that no message can forge a turn and nothing is lost.
    """

    turn_start: str = "<s>"
    role_end: str = "<|says|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = (
        "[INST]",
        "[/INST]",
        "<|endoftext|>",
        "<|im_start|>",
        "<|im_end|>",
    )

    def __post_init__(self):
        # Such strings cannot overlap, so none can arise where a text meets a marker.
        if not all(
            re.fullmatch(r"[<\[][^<>\[\]\\]+[>\]]", control)
            for control in self.control_strings
        ):
            raise ValueError(
                "A control string must be a name in one pair of angle or square brackets"
            )
        if len(set(self.control_strings)) < len(self.control_strings):
            raise ValueError("The control strings must differ")

    @property
    def control_strings(self) -> tuple[str, ...]:
        """The strings that occur in rendered text only as markup."""
        return self.turn_start, self.role_end, self.turn_end, *self.reserved

    def escape(self, text: Column) -> Column:
        """Defuse the control strings in a text."""
        openings = (
            f"{_quote_regex(control[0])}(?={_quote_regex(control[1:])})"
            for control in self.control_strings
        )
        return F.regexp_replace(text, "|".join([r"\\", *openings]), r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Undo `escape`."""
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")


DEFAULT_TEMPLATE = ChatTemplate()


def reconstruct_messages(events: DataFrame) -> DataFrame:
    """Fold events (`conv_id`, `sequence`, `message_id`, `kind`, `role`, `text`) into the final messages.

    Returns `conv_id`, `turn` (the sequence of the message's first event), `role` (the first one given) and `text`.
    A delta appends its text. A start, edit or regeneration replaces all earlier text by its own, and a deletion removes
    the message until one of those follows. Redelivered events count once, and other or null kinds are ignored.
    A null sequence comes last, ties go by kind, role and text, a null text is empty, and null is an id like any other.

    A conversation's log is partitioned further by message and sorted with spilling. Superseded text is dropped before
    anything is gathered, so a task's memory follows the longest final message and not the longest log.
    """
    message = ("conv_id", "message_id")
    event = F.struct(col("sequence").isNull(), "sequence", "kind", "role", "text")
    newest_first = Window.partitionBy(*message).orderBy(event.desc())
    later_resets = F.count_if(col("kind") != DELTA).over(
        newest_first.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_redelivered = event.eqNullSafe(F.lag(event).over(newest_first))
    aged = (
        events.filter(col("kind").isin(*EVENT_KINDS))
        .select(*message, "sequence", "kind", "role", text_or_empty().alias("text"))
        .withColumns(
            {
                "age": F.row_number().over(newest_first),
                "counts": (later_resets == 0) & ~is_redelivered,
            }
        )
    )
    parts = F.sort_array(
        F.collect_list(F.when(col("counts"), F.struct("age", "text"))), asc=False
    )
    folded = aged.groupBy(*message).agg(
        F.min("sequence").alias("turn"),
        F.max_by("role", F.when(col("role").isNotNull(), col("age"))).alias("role"),
        F.array_join(parts["text"], "").alias("text"),
        F.bool_or(col("counts") & (col("kind") == DELETE)).alias("deleted"),
    )
    return folded.filter(~col("deleted")).select("conv_id", "turn", "role", "text")


def render_conversations(
    messages: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    loss_role: str = "assistant",
) -> DataFrame:
    """For each `conv_id` of messages (`turn`, `role`, `text`): the `formatted` text and its `loss_spans`.

    The spans, in code points from 0 with `end` exclusive, cover exactly the escaped texts of `loss_role`. Every row is
    a turn, repeated or not. A null turn comes last, ties go by role and text, null roles and texts are empty, and other
    columns are ignored. A conversation becomes one string. To render endless ones in parts of bounded size, make
    `conv_id` a struct of the id and `floor(turn / n)`.
    """
    role = text_or_empty("role").alias("role")
    text = text_or_empty().alias("text")
    in_order = F.sort_array(
        F.collect_list(F.struct(col("turn").isNull(), "turn", role, text))
    )

    def marked_up(message: Column) -> Column:
        head = F.concat(
            F.lit(template.turn_start),
            template.escape(message["role"]),
            F.lit(template.role_end),
        )
        body = template.escape(message["text"])
        has_loss = message["role"] == loss_role
        return F.struct(
            head.alias("head"), body.alias("body"), has_loss.alias("has_loss")
        )

    def loss_span(turn: Column, turn_end: Column) -> Column:
        end = turn_end - len(template.turn_end)
        return F.when(
            turn["has_loss"],
            F.struct((end - F.length(turn["body"])).alias("start"), end.alias("end")),
        )

    conversations = messages.groupBy("conv_id").agg(
        F.transform(in_order, marked_up).alias("turns")
    )
    texts = F.transform(
        "turns",
        lambda turn: F.concat(turn["head"], turn["body"], F.lit(template.turn_end)),
    )
    ends = running_totals(F.transform(texts, lambda turn: F.length(turn)))
    return conversations.select(
        "conv_id",
        F.array_join(texts, "").alias("formatted"),
        F.array_compact(F.zip_with("turns", ends, loss_span)).alias("loss_spans"),
    )


def parse_rendered(
    rendered: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Add the `turns` (`role`, `text`) that `formatted` holds and the `loss_text` under `loss_spans`, unescaped."""
    start, role_end, end = map(
        _quote_regex, (template.turn_start, template.role_end, template.turn_end)
    )

    def unescaped(group: int) -> Column:
        found = F.regexp_extract_all(
            "formatted", F.lit(f"(?s){start}(.*?){role_end}(.*?){end}"), group
        )
        return F.transform(found, template.unescape)

    turns = F.zip_with(
        unescaped(1),
        unescaped(2),
        lambda role, text: F.struct(role.alias("role"), text.alias("text")),
    )
    masked = F.transform(
        substrings(col("formatted"), col("loss_spans")), template.unescape
    )
    return rendered.withColumns({"turns": turns, "loss_text": F.array_join(masked, "")})


def _quote_regex(text: str) -> str:
    return rf"\Q{text}\E"
