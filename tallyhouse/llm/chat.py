"""Conversations rendered through a compiled template, with the spans on which a model's loss is computed."""

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    isnull,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.llm.columns import null_to_empty
from tallyhouse.llm.runtime import prepare_python_workers, materialize
from tallyhouse.llm.template_compiler import Template, unescape
from tallyhouse.operators.joins import KeySet, lookup
from tallyhouse.operators.ordered import with_preceding

TURNS_PER_PART = 1000
CONTROL_TOKENS = ("<turn>", "</turn>", "<text>")
DEFAULT_CHAT_TEMPLATE = r"""
{%- for turn in messages -%}
    <turn>{{ turn.role | escape(controls) }}<text>
    {%- if turn.role == 'assistant' -%}
        {% generation %}{{ turn.text | escape(controls) }}{% endgeneration %}
    {%- else -%}
        {{ turn.text | escape(controls) }}
    {%- endif -%}
    </turn>{{ '\n' }}
{%- endfor -%}
{%- if add_generation_prompt %}<turn>assistant<text>{% endif -%}
"""
_TURN_PATTERN = re.compile("<turn>(.*?)<text>(.*?)</turn>\n", re.DOTALL)
_TURN_SORT_COLUMNS = ["is_unnumbered", "turn", "role", "text"]
_RENDERED_SCHEMA = (
    "part long, text string, loss_spans array<struct<start: long, end: long>>"
)
_DIGEST_SCHEMA = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
_DIGESTS_PER_BATCH = 10_000


def build_default_template(add_generation_prompt: bool = False) -> Template:
    """The standard template. No text can forge its markers, and the loss is on the assistant's texts alone."""
    return Template(
        DEFAULT_CHAT_TEMPLATE,
        controls=CONTROL_TOKENS,
        add_generation_prompt=add_generation_prompt,
    )


def format_conversations(
    turns: DataFrame, template: Template, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` to ``conv_id``, ``part``, ``is_whole``, ``text``
    and ``loss_spans``, the ``start`` and exclusive ``end`` in code points of what ``generation`` blocks wrote.

    A conversation is one row, unless it has more than ``turns_per_part`` turns. It is then rendered by many tasks,
    and its texts in the order of ``part`` add up to the same result.

    Turns are ordered by number with null last, then by role and text. A null role or text is empty, repeated rows
    are all rendered, and the rows without a ``conv_id`` are one conversation. Other columns are ignored.
    """
    schema = StructType(
        [turns.schema["conv_id"], *StructType.fromDDL(_RENDERED_SCHEMA)]
    ).toNullable()

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            arguments = (
                batch[name].to_pylist() for name in ("turns", "first", "turn_count")
            )
            outputs = list(map(template.render, *arguments))
            texts = [output.text for output in outputs]
            spans = pa.array([output.spans for output in outputs], span_type)
            yield pa.record_batch(
                [batch["conv_id"], batch["part"], texts, spans], names=schema.names
            )

    def rendered(parts: DataFrame, is_whole: bool) -> DataFrame:
        """The flag is a constant of each branch, so a filter on it spares rendering the other."""
        texts = parts.withColumn("first", col("part") * turns_per_part).mapInArrow(
            render, schema
        )
        return texts.select(
            "conv_id", "part", lit(is_whole).alias("is_whole"), "text", "loss_spans"
        )

    prepare_python_workers(turns.sparkSession)
    whole, cut = _split_conversations(turns, turns_per_part)
    return rendered(whole, True).union(rendered(cut, False))


def parse_turns(text: str) -> list[tuple[str, str]]:
    """The roles and texts that :func:`marked_turns` rendered."""
    return [
        (unescape(role), unescape(said)) for role, said in _TURN_PATTERN.findall(text)
    ]


def audit_conversations(formatted: DataFrame) -> DataFrame:
    """Read the standard template's output back, and digest each conversation's turns and text under the loss mask.

    ``turns_sha256`` covers role, line feed, text and line feed of every turn. A digest is sequential, so the parts
    of a long conversation stream through one task, which holds one batch of them at a time.
    """
    schema = StructType(
        [formatted.schema["conv_id"], *StructType.fromDDL(_DIGEST_SCHEMA)]
    ).toNullable()
    row_type = pa.struct(to_arrow_schema(schema))

    def audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (part for batch in batches for part in batch.to_pylist())
        digests = (
            (conv_id, *_digest_conversation(own))
            for conv_id, own in groupby(parts, lambda part: part["conv_id"])
        )
        while some := list(islice(digests, _DIGESTS_PER_BATCH)):
            yield pa.RecordBatch.from_struct_array(pa.array(some, row_type))

    in_order = (
        formatted.where("NOT is_whole")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return formatted.where("is_whole").union(in_order).mapInArrow(audit, schema)


def _split_conversations(
    turns: DataFrame, turns_per_part: int
) -> tuple[DataFrame, DataFrame]:
    """The whole and the cut conversations: per ``conv_id`` and ``part``, the ``turn_count`` and ordered ``turns``."""
    texts = (null_to_empty(name).alias(name) for name in ("role", "text"))
    turns = turns.select(
        "conv_id", isnull("turn").alias("is_unnumbered"), "turn", *texts
    )
    in_order = sort_array(collect_list(struct(*_TURN_SORT_COLUMNS)))
    gathered = transform(
        in_order, lambda turn: turn.dropFields("is_unnumbered", "turn")
    ).alias("turns")
    turn_count = count("*").alias("turn_count")

    long = materialize(
        turns.groupBy("conv_id")
        .agg(turn_count)
        .where(col("turn_count") > turns_per_part)
    )
    long_ids = KeySet(long.select("conv_id"))
    whole = (
        long_ids.others(turns)
        .groupBy("conv_id")
        .agg(turn_count, gathered)
        .selectExpr("*", "0L AS part")
    )
    told_apart = materialize(
        long_ids.members(turns).withColumn("copy", monotonically_increasing_id())
    )
    numbered = with_preceding(
        told_apart, ["conv_id"], [*_TURN_SORT_COLUMNS, "copy"], number=("sum", "1")
    )
    cut = lookup(numbered, long, ["conv_id"], nulls_match=True).selectExpr(
        "*", f"number DIV {turns_per_part} AS part"
    )
    return whole, cut.groupBy("conv_id", "part", "turn_count").agg(gathered)


def _digest_conversation(parts: Iterable[dict]) -> tuple[int, str, int, str, int]:
    turns, loss = hashlib.sha256(), hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        for role, text in parse_turns(part["text"]):
            turns.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for span in part["loss_spans"]:
            learned = unescape(part["text"][span["start"] : span["end"]])
            loss.update(learned.encode())
            loss_chars += len(learned)
        formatted_chars += len(part["text"])
    return n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), formatted_chars
