"""Convert conversations into training examples: one per reply, with all preceding turns as context.

Most conversations are aggregated into a single row and expanded after one shuffle. Long conversations are instead
split into parts of bounded size using distributed running totals, and each part is replicated for every example that
includes it. In both cases, output size is quadratic in conversation length.
"""

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trendspark.llm.chat_template import INSTRUCT_TEMPLATE, ChatTemplate
from trendspark.llm.documents import text_or_empty
from trendspark.llm.runtime import (
    get_shuffle_partitions,
    ship_library,
    store,
    store_and_count,
)
from trendspark.llm.skew import split_by_keys
from trendspark.operators.joins import broadcast_if_small, join_null_safe
from trendspark.operators.ordering import running_totals
from trendspark.sources.locations import scratch_folder

ASSISTANT_ROLE = "assistant"

_TURN_SORT_KEY = ["lacks_turn", "turn", "role", "text"]
# Per-turn overhead added to the role and text lengths, so that parts made of empty turns are also bounded.
_TURN_CHARS = 64
# Each part of a long conversation is replicated to another task for every batch of this many examples.
_EXAMPLES_PER_COPY = 64
_DIGESTS_PER_BATCH = 4096
_DIGEST_COLUMNS = {
    "n_turns": "long",
    "turns_sha256": "string",
    "loss_chars": "long",
    "loss_sha256": "string",
    "formatted_chars": "long",
    "n_replies": "long",
}


def prefix_examples(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCT_TEMPLATE,
    keep_unanswered: bool = False,
    part_chars: int = 1 << 17,
) -> DataFrame:
    """Build one training example per assistant turn from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    An example's ``text`` is the conversation up to and including that reply. Only the reply text is trainable: it spans
    ``[loss_start, loss_end)`` in zero-based code points and is followed only by its closing delimiter. ``example`` is
    the zero-based index among the conversation's ``n_examples``. Turns after the last reply are dropped unless
    ``keep_unanswered`` is set, which adds a final example with the whole conversation and null loss offsets.

    Conversations longer than about ``part_chars`` are flagged with ``is_split``. Their examples span multiple rows of
    whole turns, to be read in ``part`` order, with the loss offsets set on the row containing the reply. Text is never
    truncated; a single turn is limited only by Spark's maximum string size.

    Turns are ordered by ``turn`` with nulls last, then by role and text. Duplicate rows are kept as separate turns. A
    null role or text is treated as empty, and rows with a null id form one conversation. Other columns are ignored, and
    empty input gives empty output.
    """
    role = F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role")
    turns = turns.select(
        "conv_id",
        F.isnull("turn").alias("lacks_turn"),
        "turn",
        role,
        text_or_empty().alias("text"),
    )
    is_answered = _is_reply(F.max(F.struct(*_TURN_SORT_KEY[:-1]))["role"]).alias(
        "is_answered"
    )
    sizes = turns.groupBy("conv_id").agg(F.sum(_size()).alias("size"), is_answered)
    long_convs, n_long = store_and_count(sizes.where(F.col("size") > part_chars))
    expand = partial(_expand_parts, template=template, keep_unanswered=keep_unanswered)
    if not n_long:
        return expand(_single_part_conversations(turns), is_split=False)
    long_conv_turns, short_conv_turns = split_by_keys(
        turns, "conv_id", long_convs, n_long
    )
    parts = join_null_safe(
        _parts(long_conv_turns, part_chars),
        broadcast_if_small(long_convs, n_long),
        ["conv_id"],
    )
    return expand(_single_part_conversations(short_conv_turns), is_split=False).union(
        expand(parts, is_split=True)
    )


def parse_examples(
    examples: DataFrame, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> DataFrame:
    """Parse each row's text into ``turns`` (role and text) and ``target`` (the text in the loss span, or null)."""
    text = F.col("text")
    start = F.col("loss_start")
    end = F.col("loss_end")
    rendered = F.when(
        F.col("part") == 0, F.substr(text, F.lit(len(template.start) + 1))
    ).otherwise(text)
    target = template.unescape(F.substr(text, start + 1, end - start))
    return examples.withColumns(
        {"turns": template.read_turns(rendered), "target": target}
    )


def conversation_digests(
    examples: DataFrame, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> DataFrame:
    """Compute control totals per conversation from the example texts alone, for reconciliation with the source.

    ``n_turns`` and ``turns_sha256`` (over newline-terminated roles and texts) describe the last example, which contains
    all turns. ``loss_chars``, ``loss_sha256`` and ``n_replies`` describe the concatenated targets of all examples, and
    ``formatted_chars`` is the total length of all examples. Digests are updated row by row, so a conversation is never
    collected in memory.
    """
    ship_library(examples.sparkSession)
    turns = F.when(
        F.col("example") == F.col("n_examples") - 1, F.col("turns")
    ).otherwise(F.array())
    lines = F.transform(
        turns,
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    parsed = parse_examples(examples, template).withColumns(
        {"lines": lines, "n_chars": F.length("text")}
    )
    schema = StructType().add("conv_id", examples.schema["conv_id"].dataType)
    for name, dtype in _DIGEST_COLUMNS.items():
        schema.add(name, dtype)
    arrow_schema = to_arrow_schema(schema)

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        digests = (
            _digest(*conversation)
            for conversation in groupby(rows, itemgetter("conv_id"))
        )
        return (
            pa.RecordBatch.from_pylist([*chunk], arrow_schema)
            for chunk in batched(digests, _DIGESTS_PER_BATCH)
        )

    def compute_digests(df: DataFrame) -> DataFrame:
        partitioned = df.select(
            "conv_id", "example", "part", "lines", "target", "n_chars"
        ).repartition("conv_id")
        return partitioned.sortWithinPartitions(
            "conv_id", "example", "part"
        ).mapInArrow(digest_partition, schema)

    # Newly built unsplit examples are already partitioned by conv_id. Process them separately to avoid another shuffle.
    return compute_digests(parsed.where(~F.col("is_split"))).union(
        compute_digests(parsed.where("is_split"))
    )


def _size() -> Column:
    return F.length("role").cast("long") + F.length("text") + _TURN_CHARS


def _is_reply(role: Column) -> Column:
    return role == ASSISTANT_ROLE


def _collect_sorted_turns() -> Column:
    return F.sort_array(F.collect_list(F.struct(*_TURN_SORT_KEY))).alias("turns")


def _single_part_conversations(turns: DataFrame) -> DataFrame:
    """Aggregate each conversation into a single part."""
    roles = F.col("turns.role")
    return (
        turns.repartition("conv_id")
        .groupBy("conv_id")
        .agg(_collect_sorted_turns())
        .withColumns(dict.fromkeys(["part", "replies_before"], F.lit(0).cast("long")))
        .withColumn("n_replies", F.size(F.filter(roles, _is_reply)).cast("long"))
        .withColumn("is_answered", _is_reply(F.element_at(roles, -1)))
    )


def _parts(turns: DataFrame, part_chars: int) -> DataFrame:
    """Bucket turns into parts of ``part_chars`` by start offset, with preceding and total reply counts."""
    with scratch_folder(turns.sparkSession) as scratch:
        # Running totals would merge duplicate turns, so add a unique id and materialize it to keep it stable.
        with_ids = store(
            turns.withColumn("copy", F.monotonically_increasing_id()), scratch
        )
        with_sizes = with_ids.withColumns(
            {"size": _size(), "replies": _is_reply(F.col("role")).cast("long")}
        )
        totals = running_totals(
            with_sizes,
            ["conv_id"],
            [*_TURN_SORT_KEY, "copy"],
            ["size", "replies"],
            spread=True,
        )
        part = F.floor((F.col("size_through") - F.col("size")) / part_chars).alias(
            "part"
        )
        replies_before = F.min(F.col("replies_through") - F.col("replies")).alias(
            "replies_before"
        )
        n_replies = F.min("replies_total").alias("n_replies")
        return store(
            totals.groupBy("conv_id", part).agg(
                _collect_sorted_turns(), replies_before, n_replies
            )
        )


def _expand_parts(
    parts: DataFrame, template: ChatTemplate, keep_unanswered: bool, is_split: bool
) -> DataFrame:
    """Explode each part into one prefix per reply it contains, plus a full copy for every later example."""
    n_examples = F.col("n_replies") + (
        F.lit(keep_unanswered) & ~F.col("is_answered")
    ).cast("long")
    reply_ends = F.array_compact(
        F.transform(
            "turns.role", lambda role, index: F.when(_is_reply(role), index + 1)
        )
    )
    rendered = F.transform(
        "turns", lambda turn: template.write_turn(turn["role"], turn["text"])
    )
    last = F.col("n_examples") - 1
    first = F.col("first")
    copies = (
        parts.withColumns(
            {"n_examples": n_examples, "reply_ends": reply_ends, "turns": rendered}
        )
        .where(F.col("replies_before") <= last)
        .withColumn(
            "first",
            F.explode(F.sequence("replies_before", last, F.lit(_EXAMPLES_PER_COPY))),
        )
    )
    if is_split:
        copies = copies.repartition(
            get_shuffle_partitions(parts.sparkSession), "conv_id", "part", "first"
        )
    examples = copies.withColumn(
        "example",
        F.explode(F.sequence(first, F.least(first + _EXAMPLES_PER_COPY - 1, last))),
    )

    reply_end = F.get(
        "reply_ends", (F.col("example") - F.col("replies_before")).cast("int")
    )
    start = F.when(F.col("part") == 0, template.start).otherwise("")
    text = F.concat(
        start,
        F.array_join(F.slice("turns", 1, F.coalesce(reply_end, F.size("turns"))), ""),
    )
    reply_start = F.length("text") - F.length(F.get("turns", reply_end - 1))
    role = F.lit(ASSISTANT_ROLE)
    return examples.withColumn("text", text).select(
        "conv_id",
        "example",
        "n_examples",
        F.lit(is_split).alias("is_split"),
        "part",
        "text",
        (reply_start + F.length(template.opening(role))).alias("loss_start"),
        F.when(
            reply_end.isNotNull(), F.length("text") - F.length(template.closing(role))
        ).alias("loss_end"),
    )


def _digest(conv_id, rows: Iterator[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    totals = dict.fromkeys(["n_turns", "loss_chars", "formatted_chars", "n_replies"], 0)
    for row in rows:
        turns_hash.update("".join(row["lines"]).encode())
        totals["n_turns"] += len(row["lines"])
        totals["formatted_chars"] += row["n_chars"]
        if row["target"] is not None:
            loss_hash.update(row["target"].encode())
            totals["loss_chars"] += len(row["target"])
            totals["n_replies"] += 1
    return {
        "conv_id": conv_id,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
        **totals,
    }
