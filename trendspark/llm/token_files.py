"""Write a corpus as one ordered stream of token ids in compressed shards, and read it back.

The output folder holds the shards (see ``token_shard``) and ``manifest.parquet``, which records each shard's offset in
the stream and is written last. Tasks are idempotent: a retry writes the same bytes to the same file names.
"""

import json
import os
from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from trendspark.llm.arrays import (
    as_bytes,
    lengths_to_offsets,
    portions,
    iter_chunk_slices,
)
from trendspark.llm.documents import text_bytes
from trendspark.llm.runtime import (
    create_file,
    open_file,
    ship_library,
    store,
    require_empty_folder,
    write_table,
)
from trendspark.llm.token_ids import ID_TYPE, build_ids_column, ids_type
from trendspark.llm.token_shard import ShardLayout, ShardReader, ShardWriter
from trendspark.llm.word_cache import WordCache
from trendspark.sources.locations import Location, scratch_folder

MANIFEST_FILE = "manifest.parquet"

_WORDS_PER_CALL = 256

Encoder = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str | os.PathLike,
    end_id: int,
    shard_ids: int = 1 << 26,
    layout: ShardLayout = ShardLayout(),
) -> DataFrame:
    """Tokenize each text with a ``tokenizers`` file, append ``end_id``, and write the token ids in ``doc_id`` order.

    Returns the manifest: each shard's ``file``, ``start`` offset in the stream, and ``n_ids``. Documents never span
    shards, and a shard rolls over soon after reaching ``shard_ids`` tokens. ``folder`` must be empty or not exist.

    A null or empty text is encoded as just ``end_id``. Null ``doc_id`` values sort first. Rows with a duplicate
    ``doc_id`` are all written, ordered by text hash. Other columns are ignored. Empty input gives an empty manifest.
    """
    spark = docs.sparkSession
    ship_library(spark)
    target = require_empty_folder(spark, folder)
    texts = docs.select(F.col("doc_id").cast("long"), text_bytes().alias("text"))
    # Adding the hash to the sort key lets a skewed doc_id span several partitions.
    sorted_texts = texts.orderBy("doc_id", F.xxhash64("text"))
    write = partial(
        _write_shards,
        target.uri,
        Path(tokenizer_file).read_text("utf-8"),
        end_id,
        shard_ids,
        layout,
    )
    with scratch_folder(spark) as scratch:
        shards = store(
            sorted_texts.mapInArrow(
                write, "task long, file string, offset long, n_ids long"
            ),
            scratch,
        )
        # The unpartitioned window is safe: it has one row per task, regardless of the document count.
        task_offset = F.sum("total").over(Window.orderBy("task")) - F.col("total")
        tasks = (
            shards.groupBy("task")
            .agg(F.sum("n_ids").alias("total"))
            .withColumn("before", task_offset)
        )
        start = (F.col("before") + F.col("offset")).alias("start")
        return write_table(
            shards.join(tasks, "task").select("file", start, "n_ids"),
            target / MANIFEST_FILE,
        )


def read_tokens(spark: SparkSession, folder: str, packed: bool = False) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` offset in the stream, and token ``ids``, including the end token.

    ``ids`` is an array column, or a binary column if ``packed`` is set (see ``token_ids``).
    """
    ship_library(spark)
    source = Location(spark, folder)
    manifest = spark.read.parquet((source / MANIFEST_FILE).pattern)
    partitioned_by_shard = manifest.repartitionByRange(
        max(manifest.count(), 1), "start"
    )
    read = partial(_read_shards, source.absolute, packed)
    return partitioned_by_shard.mapInArrow(
        read, f"doc_id long, start long, ids {ids_type(packed)}"
    )


def _write_shards(
    folder: str,
    tokenizer: str,
    end_id: int,
    shard_ids: int,
    layout: ShardLayout,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    partition_id = TaskContext.get().partitionId()
    n_written = 0
    chunks = (
        batch[row_slice] for batch in batches for row_slice in portions(batch["text"])
    )
    while (rows := next(chunks, None)) is not None:
        name = f"part-{partition_id:06d}-{n_written:012d}.tokens"
        with create_file(f"{folder}/{name}") as file:
            writer = ShardWriter(file, layout)
            while rows is not None:
                ids, offsets = text_encoder(tokenizer)(rows["text"])
                writer.append(
                    rows["doc_id"],
                    np.diff(offsets) + 1,
                    np.insert(ids, offsets[1:], end_id),
                )
                rows = next(chunks, None) if writer.n_ids < shard_ids else None
            writer.finish()
        yield pa.record_batch(
            {
                "task": [partition_id],
                "file": [name],
                "offset": [n_written],
                "n_ids": [writer.n_ids],
            }
        )
        n_written += writer.n_ids


def _read_shards(
    folder: str, packed: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        with open_file(f"{folder}/{entry['file']}") as file:
            reader = ShardReader(file)
            documents = reader.documents()
            offsets = lengths_to_offsets(documents["n_tokens"].to_numpy())
            for row_slice in iter_chunk_slices(np.diff(offsets) * ID_TYPE.itemsize):
                bounds = offsets[row_slice.start : row_slice.stop + 1]
                yield pa.record_batch(
                    {
                        "doc_id": documents["doc_id"][row_slice],
                        "start": entry["start"] + bounds[:-1],
                        "ids": build_ids_column(
                            reader.ids(bounds[0], bounds[-1]),
                            bounds - bounds[0],
                            packed,
                        ),
                    }
                )


@lru_cache(maxsize=1)
def text_encoder(definition: str) -> Encoder:
    """Build an encoder of UTF-8 texts to token ids and offsets from a tokenizer's JSON. Cached per worker process."""
    # Spark already runs one worker per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if not _supports_word_cache(json.loads(definition)):
        return partial(_encode_full_texts, tokenizer)
    # In a byte-level vocabulary, each character of a token represents one byte.
    vocabulary = tokenizer.get_vocab()
    token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
    token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
    return WordCache(partial(_encode_words, tokenizer, token_bytes)).encode


def _supports_word_cache(definition: dict) -> bool:
    """Check whether the tokenizer is plain byte-level BPE, which never crosses ``word_cache`` word boundaries."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    added_tokens = definition.get("added_tokens", [])
    return (
        definition.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            map(
                model.get,
                (
                    "dropout",
                    "unk_token",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                ),
            )
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and all(
            "!" <= char <= "~" for token in added_tokens for char in token["content"]
        )
        and not any(token["lstrip"] or token["rstrip"] for token in added_tokens)
    )


def _encode_full_texts(
    tokenizer: Tokenizer, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    decoded = [text.decode("utf-8", "replace") for text in as_bytes(texts)]
    ids = [
        np.array(enc.ids, ID_TYPE)
        for enc in tokenizer.encode_batch_fast(decoded, add_special_tokens=False)
    ]
    return np.concatenate(ids), lengths_to_offsets(np.array(list(map(len, ids))))


def _encode_words(
    tokenizer: Tokenizer, token_bytes: np.ndarray, words: list[bytes]
) -> list[bytes]:
    """Tokenize words in batches, then split the token ids per word using byte offsets."""
    decoded = [word.decode("utf-8", "replace") for word in words]
    ids = []
    for start in range(0, len(decoded), _WORDS_PER_CALL):
        batch = decoded[start : start + _WORDS_PER_CALL]
        ids += tokenizer.encode_batch_fast(
            [batch], is_pretokenized=True, add_special_tokens=False
        )[0].ids
    ids = np.array(ids, ID_TYPE)
    word_offsets = lengths_to_offsets(
        np.fromiter(map(len, map(str.encode, decoded)), np.int64)
    )
    return as_bytes(
        build_ids_column(
            ids,
            np.searchsorted(lengths_to_offsets(token_bytes[ids]), word_offsets),
            packed=True,
        )
    )
