"""Render conversations with a compiled chat template and verify the output by round trip."""

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lit, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.llm.rows import valid_utf8_text
from tallyhouse.llm.templates import ChatTemplate, unescape

INSTRUCT = ChatTemplate(
    """
    {{- begin -}}
    {%- for message in messages -%}
        {%- set content = message.content | escape -%}
        {%- if message.role == 'user' -%}
            [INST] {{ content }} [/INST]
        {%- elif message.role == 'assistant' -%}
            {{ ' ' }}{% generation %}{{ content }}{% endgeneration %}{{ end }}
        {%- else -%}
            [ROLE] {{ message.role | escape }} [/ROLE] {{ content ~ end }}
        {%- endif -%}
    {%- endfor -%}
    """,
    control_strings=("<s>", "</s>", "[INST]", "[/INST]", "[ROLE]", "[/ROLE]"),
    constants={"begin": "<s>", "end": "</s>"},
)
_INSTRUCT_TURN = re.compile(
    r"(?s)\[INST] (.*?) \[/INST]|(?:\[ROLE] (.*?) \[/ROLE])? (.*?)</s>"
)

_LAST_PART = 2**63 - 1
_ROWS_PER_BATCH = 256


def format_conversations(
    turns: DataFrame, template: ChatTemplate = INSTRUCT, turns_per_part: int = 1000
) -> DataFrame:
    """Render `turns` (`conv_id`, `turn`, `role`, `text`) as `formatted` text with `loss_spans`.

    Each conversation is split into one row per `turns_per_part` turn numbers, so very long ones
    are distributed across tasks. Concatenating the parts in `first_turn` order gives the full
    text. A part contains `part_turns` of the conversation's `n_turns`, and its spans are code
    point offsets relative to that part.

    A null role or text is treated as empty. Null turn numbers sort last, and ties are broken by
    role and then text. Duplicate rows are kept as separate turns, and rows with a null id form
    one conversation.
    """
    part = coalesce(floor(col("turn") / turns_per_part), lit(_LAST_PART))
    key = struct(
        col("conv_id").cast("long").alias("conv_id"), part.alias("part")
    ).alias("key")
    keyed_turns = turns.select(
        key,
        "turn",
        valid_utf8_text("role").alias("role"),
        valid_utf8_text().alias("text"),
    )

    conv_window = Window.partitionBy("key.conv_id")
    part_offsets = keyed_turns.groupBy("key").count()
    part_offsets = part_offsets.select(
        "key",
        (F.sum("count").over(conv_window.orderBy("key.part")) - col("count")).alias(
            "before"
        ),
        F.sum("count").over(conv_window).alias("n_turns"),
    )
    sorted_turns = (
        keyed_turns.repartition("key")
        .join(part_offsets, "key")
        .sortWithinPartitions("key", "turn", "role", "text")
        .select("key.conv_id", "before", "n_turns", "role", "text")
    )
    schema = (
        "conv_id long, first_turn long, part_turns long, n_turns long, formatted string, "
        "loss_spans array<struct<start: long, end: long>>"
    )
    return _map_records(
        sorted_turns,
        partial(_render_conversations, template=template, limit=turns_per_part),
        schema,
    )


def parse_instruct_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Parse text rendered by `INSTRUCT` back into (role, text) pairs."""
    for match in _INSTRUCT_TURN.finditer(formatted):
        user_text, role, text = match.groups()
        if user_text is not None:
            yield "user", unescape(user_text)
        else:
            yield "assistant" if role is None else unescape(role), unescape(text)


def compute_round_trip_digests(parts: DataFrame) -> DataFrame:
    """Hash the parsed turns and loss-span text of each conversation formatted by `INSTRUCT`.

    `turns_sha256` covers each role and text, both followed by a newline. Hashing is sequential,
    so the parts of a multi-part conversation are streamed through a single task in order.
    """
    is_single_part = col("part_turns") == col("n_turns")
    multi_part = (
        parts.where(~is_single_part)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "first_turn")
    )
    schema = (
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
        "formatted_chars long"
    )
    return _map_records(
        parts.where(is_single_part).union(multi_part), _hash_conversations, schema
    )


def _render_conversations(
    rows: Iterable[dict], template: ChatTemplate, limit: int
) -> Iterator[tuple]:
    for (conv_id, first_turn, n_turns), part in groupby(
        rows, itemgetter("conv_id", "before", "n_turns")
    ):
        while messages := [(row["role"], row["text"]) for row in islice(part, limit)]:
            rendered = template.render(messages, first_turn, n_turns)
            yield conv_id, first_turn, len(
                messages
            ), n_turns, rendered.text, rendered.loss_spans
            first_turn += len(messages)


def _hash_conversations(rows: Iterable[dict]) -> Iterator[tuple]:
    for conv_id, parts in groupby(rows, itemgetter("conv_id")):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = 0
        for part in parts:
            formatted = part["formatted"]
            formatted_chars += len(formatted)
            for role, text in parse_instruct_turns(formatted):
                turns_hash.update(f"{role}\n{text}\n".encode())
                n_turns += 1
            for span in part["loss_spans"]:
                loss_text = unescape(formatted[span["start"] : span["end"]])
                loss_hash.update(loss_text.encode())
                loss_chars += len(loss_text)
        yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars


def _map_records(
    rows: DataFrame, transform: Callable[[Iterable[dict]], Iterator[tuple]], schema: str
) -> DataFrame:
    """Stream each partition's rows through `transform`, using Arrow batches for transfer."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = transform(row for batch in batches for row in batch.to_pylist())
        while chunk := list(islice(records, _ROWS_PER_BATCH)):
            yield pa.record_batch(list(zip(*chunk, strict=True)), schema=arrow_schema)

    return rows.mapInArrow(map_partition, schema)
