"""Format conversations as training text with a loss mask, and audit the output."""

from collections.abc import Callable, Iterable, Iterator
from hashlib import sha256
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from bankstrata.llm.batches import SLICE_BYTES, iter_bounded_slices, ship_code
from bankstrata.llm.chat_template import (
    INSTRUCTION_TEMPLATE,
    ChatTemplate,
    Turn,
    unescape,
)
from bankstrata.llm.documents import text_or_empty
from bankstrata.operators.joins import join_lookup
from bankstrata.operators.keys import hot_keys
from bankstrata.operators.ordered import running_totals
from bankstrata.scratch import materialise, materialise_counted

TRAINED_ROLE = "assistant"

_TURN_OVERHEAD_BYTES = 32
_ROWS_PER_BATCH = 64
_FORMATTED_SCHEMA = "part long, whole boolean, text string, loss_spans array<struct<start: long, end: long>>"
_DIGEST_SCHEMA = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def format_chats(
    turns_df: DataFrame,
    template: ChatTemplate = INSTRUCTION_TEMPLATE,
    part_bytes: int = 1 << 20,
) -> DataFrame:
    """Render (`conv_id`, `turn`, `role`, `text`) rows as text that parses back losslessly.

    Returns `conv_id`, `part`, `whole`, the rendered `text`, and `loss_spans`: the code point
    offsets of the assistant's messages. A conversation of up to `part_bytes` yields one `whole`
    row. Longer ones are split at turn boundaries and rendered in parallel; concatenating the texts
    in `part` order gives the full conversation. A turn is never split, regardless of length.

    Turns are ordered by `turn` (nulls last), with role and text as tie-breakers. Duplicate rows are
    kept as repeated turns. A null role or text is treated as empty, and rows with a null `conv_id`
    form one conversation. Empty input gives empty output, and other columns are ignored.
    """
    message = F.struct(
        F.col("turn").isNull().alias("unnumbered"),
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )
    messages_df = turns_df.select(
        F.struct("conv_id").alias("chat"), message.alias("said")
    )
    grouped_parts = _assign_parts(messages_df, part_bytes).groupBy(
        "chat.conv_id", "part", "whole"
    )

    def render_parts(parts: Iterator[dict]) -> Iterator[tuple]:
        for part in parts:
            turns = [Turn(turn["role"], turn["text"]) for turn in part["said"]]
            text, parsed = template.format(turns, begins=part["part"] == 0)
            spans = [
                (start, end) for turn, start, end in parsed if turn.role == TRAINED_ROLE
            ]
            yield part["conv_id"], part["part"], part["whole"], text, spans

    sorted_messages = F.sort_array(F.collect_list("said")).alias("said")
    return _map_rows(
        grouped_parts.agg(sorted_messages), render_parts, _FORMATTED_SCHEMA
    )


def audit_chats(
    formatted_df: DataFrame, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> DataFrame:
    """Compute per-conversation counts and digests using only the output of `format_chats`.

    `turns_sha256` covers role, newline, text, newline of each parsed turn. `loss_chars` and
    `loss_sha256` cover the unescaped text under the loss mask. SHA-256 cannot be computed in
    parallel, so the parts of a long conversation are streamed sequentially through one task.
    """
    digest_cols, formatted_cols = (
        StructType.fromDDL(ddl).names for ddl in (_DIGEST_SCHEMA, _FORMATTED_SCHEMA)
    )

    def audit_or_pass_through(rows: Iterator[dict]) -> Iterator[tuple]:
        for row in rows:
            if row["whole"]:
                yield row["conv_id"], *_compute_digests([row], template), *len(
                    formatted_cols
                ) * [None]
            else:
                yield row["conv_id"], *len(digest_cols) * [None], *map(
                    row.get, formatted_cols
                )

    def audit_parts(rows: Iterator[dict]) -> Iterator[tuple]:
        for conv_id, parts in groupby(rows, itemgetter("conv_id")):
            yield conv_id, *_compute_digests(parts, template)

    # Scan the formatted output once. Only parts of long conversations are kept for a second pass.
    first_pass_df = materialise(
        _map_rows(
            formatted_df,
            audit_or_pass_through,
            f"{_DIGEST_SCHEMA}, {_FORMATTED_SCHEMA}",
        )
    )
    parts_df = first_pass_df.where("part IS NOT NULL").repartition("conv_id")
    audited_df = _map_rows(
        parts_df.sortWithinPartitions("conv_id", "part"), audit_parts, _DIGEST_SCHEMA
    )
    return (
        first_pass_df.where("part IS NULL")
        .drop(*formatted_cols)
        .unionByName(audited_df)
    )


def _map_rows(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterator[tuple]], output_ddl: str
) -> DataFrame:
    """Stream each partition through `func`, which yields `conv_id` and the `output_ddl` fields."""
    ship_code(df.sparkSession)
    schema = StructType([df.schema["conv_id"], *StructType.fromDDL(output_ddl)])
    row_type = pa.struct(to_arrow_schema(schema))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (
            chunk
            for batch in batches
            for chunk in iter_bounded_slices(batch, SLICE_BYTES)
        )
        results = func(row for chunk in slices for row in chunk.to_pylist())
        while output_rows := list(islice(results, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_struct_array(pa.array(output_rows, row_type))

    return df.mapInArrow(apply, schema)


def _assign_parts(df: DataFrame, part_bytes: int) -> DataFrame:
    """Assign each turn a `part` by byte offset, and flag unsplit conversations as `whole`."""
    turn_bytes = (
        F.octet_length("said.text") + F.octet_length("said.role") + _TURN_OVERHEAD_BYTES
    )
    sizes_df = df.groupBy("chat").agg(
        F.sum(turn_bytes).alias("bytes"), F.count("*").alias("turns")
    )
    oversized_df, num_oversized = materialise_counted(
        sizes_df.where(F.col("bytes") > part_bytes)
    )
    single_part_cols = {"part": F.lit(0).cast("long"), "whole": F.lit(True)}
    if not num_oversized:
        return df.withColumns(single_part_cols)
    skewed_keys = hot_keys(oversized_df, ["chat"], "turns")
    short_df, long_df = (
        join_lookup(df, oversized_df, ["chat"], how, skewed_keys)
        for how in ("anti", "semi")
    )
    part = F.floor((F.col("through") - turn_bytes) / part_bytes)
    split_df = running_totals(
        long_df, ["chat"], ["said"], {"through": turn_bytes}
    ).select(*df.columns, part.alias("part"), F.lit(False).alias("whole"))
    return short_df.withColumns(single_part_cols).unionByName(split_df)


def _compute_digests(
    parts: Iterable[dict], template: ChatTemplate
) -> tuple[int, str, int, str, int]:
    turns_hash, loss_hash = sha256(), sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        formatted_chars += len(part["text"])
        for (role, text), _, _ in template.parse(part["text"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for span in part["loss_spans"]:
            loss_text = unescape(part["text"][span["start"] : span["end"]])
            loss_hash.update(loss_text.encode())
            loss_chars += len(loss_text)
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
