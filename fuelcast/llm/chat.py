"""Format rows of chat turns as training texts with a loss mask, using only Spark SQL.

    <|start|>user<|message|>Hello<|break|>Awake?<|end|><|start|>assistant<|message|>Yes.<|end|>

Consecutive turns with the same role are merged into one block, separated by break markers. Control
strings in a text or role are escaped with a backslash after their first character, and backslashes
are doubled. This prevents marker injection and lets `parse_turns` recover every turn exactly.
"""

import re
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fuelcast.functions import ColumnOrName, as_column
from fuelcast.llm.expressions import chunk_array, let, start_offsets

# Control strings from widely used chat templates, which a tokenizer might also treat as special.
EXTERNAL_CONTROL_TOKENS = (
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
    "<<SYS>>",
    "<</SYS>>",
    "<|im_start|>",
    "<|im_end|>",
    "<|endoftext|>",
)


@dataclass(frozen=True)
class ChatTemplate:
    """The markers of a chat format, other strings to escape, and the roles to train on."""

    block_start: str = "<|start|>"
    role_end: str = "<|message|>"
    turn_break: str = "<|break|>"
    block_end: str = "<|end|>"
    reserved: tuple[str, ...] = EXTERNAL_CONTROL_TOKENS
    loss_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        if any(
            len(token) < 2 or "\\" in token
            for token in (*self._markers, *self.reserved)
        ):
            raise ValueError(
                "A control string needs two characters or more, and no backslash"
            )
        for (i, left), (j, right) in product(enumerate(self._markers), repeat=2):
            suffixes = [left[start:] for start in range(i == j, len(left))]
            if any(
                right.startswith(suffix) or suffix.startswith(right)
                for suffix in suffixes
            ):
                raise ValueError(f"The markers {left!r} and {right!r} overlap")

    @property
    def _markers(self) -> tuple[str, ...]:
        return self.block_start, self.role_end, self.turn_break, self.block_end

    def escape(self, text: Column) -> Column:
        """Escape all control strings and backslashes in `text`."""
        control_pattern = "|".join(map(_escape_regex, (*self._markers, *self.reserved)))
        return F.regexp_replace(text, rf"(?s)\\|(?={control_pattern}).", r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Remove the escaping added by `escape`."""
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")


DEFAULT_TEMPLATE = ChatTemplate()


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    part_turns: int | None = None,
) -> DataFrame:
    """Return one row per `conv_id`, with its `formatted` text, `n_blocks` and `loss_spans`.

    Each span holds the zero-based `start` and `length`, in UTF-8 bytes, of one text to train on. An
    output row contains all of its turns. If a conversation may be too long for one row, set
    `part_turns` to split it into ranges of that many turn numbers, which are formatted in parallel
    and identified by `part`.

    Turns are ordered by `turn`, with nulls last and ties broken by role and text. A null role or
    text is treated as empty, duplicate rows become duplicate turns, and rows with a null `conv_id`
    form one conversation. Texts are never truncated. Other columns are ignored, and empty input
    returns no rows.
    """
    group_keys = [F.col("conv_id")]
    if part_turns:
        group_keys.append(F.floor(F.col("turn") / part_turns).alias("part"))
    turn = F.struct(
        F.col("turn").isNull().alias("is_unnumbered"),
        "turn",
        *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")),
    )
    grouped_df = turns_df.groupBy(*group_keys).agg(
        F.sort_array(F.collect_list(turn)).alias("turns")
    )
    rendered = let(
        _merge_consecutive_turns(F.col("turns")),
        lambda blocks: _render(blocks, template),
    )
    return grouped_df.select(*grouped_df.columns[:-1], F.inline(F.array(rendered)))


def parse_turns(
    formatted: ColumnOrName, template: ChatTemplate = DEFAULT_TEMPLATE
) -> Column:
    """Parse a formatted conversation back into an array of (`role`, `text`) structs."""

    def extract_turns(parts: Column) -> Column:
        role = template.unescape(
            F.substr(parts[0], F.lit(len(template.block_start) + 1))
        )
        return F.transform(
            F.split(parts[1], _escape_regex(template.turn_break)),
            lambda text: F.struct(
                role.alias("role"), template.unescape(text).alias("text")
            ),
        )

    def parse_block(block: Column) -> Column:
        return let(F.split(block, _escape_regex(template.role_end)), extract_turns)

    blocks = F.array_remove(F.split(formatted, _escape_regex(template.block_end)), "")
    return F.flatten(F.transform(blocks, parse_block))


def extract_loss_text(
    formatted: ColumnOrName,
    loss_spans: ColumnOrName,
    template: ChatTemplate = DEFAULT_TEMPLATE,
) -> Column:
    """Return the unescaped text of all loss spans, concatenated without a separator."""

    def concat_spans(utf8: Column) -> Column:
        def extract_span(span: Column) -> Column:
            return utf8.substr(span["start"] + 1, span["length"]).cast("string")

        return F.array_join(F.transform(loss_spans, extract_span), "")

    return template.unescape(let(as_column(formatted).cast("binary"), concat_spans))


def _merge_consecutive_turns(turns: Column) -> Column:
    """Merge consecutive sorted turns with the same role into (`role`, `texts`) structs."""

    def make_block_array(role: Column, texts: Column) -> Column:
        return F.array(F.struct(role.alias("role"), texts.alias("texts")))

    def merge_pair(left: Column, right: Column) -> Column:
        last = F.get(left, F.size(left) - 1)
        first = F.get(right, 0)
        merged = F.concat(
            F.slice(left, 1, F.size(left) - 1),
            make_block_array(first["role"], F.concat(last["texts"], first["texts"])),
            F.slice(right, 2, F.size(right) - 1),
        )
        return F.when(last["role"] == first["role"], merged).otherwise(
            F.concat(left, right)
        )

    def merge_all(block_arrays: Column) -> Column:
        empty_array = F.array().cast(
            "array<struct<role: string, texts: array<string>>>"
        )
        return F.aggregate(block_arrays, empty_array, merge_pair)

    turn_blocks = F.transform(
        turns, lambda turn: make_block_array(turn["role"], F.array(turn["text"]))
    )
    return merge_all(F.transform(chunk_array(turn_blocks), merge_all))


def _render(blocks: Column, template: ChatTemplate) -> Column:
    def make_segment(text: Column, is_trained: Column | None = None) -> Column:
        is_trained = F.lit(False) if is_trained is None else is_trained
        return F.struct(text.alias("text"), is_trained.alias("is_trained"))

    def render_block(block: Column) -> Column:
        role = block["role"]
        header = F.concat(
            F.lit(template.block_start), template.escape(role), F.lit(template.role_end)
        )

        def render_turn(text: Column, index: Column) -> Column:
            prefix = F.when(index == 0, header).otherwise(template.turn_break)
            is_trained = role.isin(*template.loss_roles)
            return F.array(
                make_segment(prefix), make_segment(template.escape(text), is_trained)
            )

        body = F.flatten(F.transform(block["texts"], render_turn))
        return F.concat(body, F.array(make_segment(F.lit(template.block_end))))

    def to_loss_span(segment: Column, start: Column) -> Column:
        length = F.octet_length(segment["text"]).alias("length")
        return F.when(
            segment["is_trained"], F.struct(start.cast("int").alias("start"), length)
        )

    def assemble(segments: Column) -> Column:
        starts = start_offsets(
            F.transform(segments["text"], lambda text: F.octet_length(text))
        )
        return F.struct(
            F.array_join(segments["text"], "").alias("formatted"),
            F.size(blocks).alias("n_blocks"),
            F.array_compact(F.zip_with(segments, starts, to_loss_span)).alias(
                "loss_spans"
            ),
        )

    return let(F.flatten(F.transform(blocks, render_block)), assemble)


def _escape_regex(text: str) -> str:
    """Return a Java regex that matches `text` literally."""
    return re.sub(r"[^A-Za-z0-9]", lambda match: rf"\x{{{ord(match[0]):x}}}", text)
