"""Linear-time byte-level BPE that backtracks from longest matches instead of merging.

A token sequence is a valid BPE encoding if and only if each adjacent pair is *compatible*: applying BPE to the pair's
bytes alone reproduces that pair. Every suffix of a text therefore has exactly one such sequence. The encoder scans
right to left: it tries the longest token ending at the current position, then shorter ones, and backtracks if none is
compatible. Because each suffix has a unique encoding, no position is visited twice. An Aho-Corasick automaton over
the bytes, decoded as Latin-1, finds the longest matches in one pass.
"""

from array import array
from base64 import b64decode
from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from math import inf
from os import PathLike
from pathlib import Path

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendspark.llm.arrays import cut, flatten_texts, portions
from trendspark.llm.documents import text_bytes
from trendspark.llm.runtime import release_memory, ship_library
from trendspark.llm.token_ids import flatten_ids, build_ids_column, ids_type
from trendspark.llm.word_cache import SPLIT_PATTERN, WordCache

# Letters and digits added after Unicode 16. The regex package recognizes them, but tiktoken treats them as
# punctuation, and our token ids must match tiktoken's.
_AFTER_UNICODE_16 = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3
    16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6
    1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4
    1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""

# Use a prime so that pair keys are distributed evenly across the cache slots.
_PAIR_SLOTS = 524_287
_EMPTY_SLOT = -(2**63)
_NONE = -1


def encode(
    docs: DataFrame,
    ranks_file: str | PathLike,
    packed: bool = False,
    with_decoded: bool = False,
) -> DataFrame:
    """Replace the ``text`` column of ``docs`` with token ``ids``, in one pass without a shuffle.

    Each line of ``ranks_file`` holds a base64 token and its rank; the file is read on the driver and sent to the
    executors. There are no special tokens. The ids are an array, or binary if ``packed`` (see ``token_ids``).
    ``with_decoded`` also applies :func:`decode` in the same pass, for round-trip validation.

    Null or empty text produces no ids. All rows are preserved, and empty input gives empty output. Other columns are
    preserved regardless of name, except that an existing ``ids`` is overwritten. A few copies of each text must fit in
    task memory.
    """
    ranks = Path(ranks_file).read_bytes()

    def encode_chunk(texts: pa.Array) -> dict[str, pa.Array]:
        ids = build_ids_column(*_cached_encoder(ranks).encode(texts), packed)
        return {"ids": ids, **(_decode_column(ranks, ids) if with_decoded else {})}

    output_types = {
        "ids": ids_type(packed),
        **({"decoded": "binary"} if with_decoded else {}),
    }
    return _convert_ids(
        docs.withColumn("ids", text_bytes()).drop("text"), encode_chunk, output_types
    )


def decode(df: DataFrame, ranks_file: str | PathLike) -> DataFrame:
    """Decode ``ids`` into a binary ``decoded`` column, overwriting any existing column of that name.

    The ids may be an array or packed. Null decodes to empty bytes, and an out-of-vocabulary id raises an error.
    """
    return _convert_ids(
        df,
        partial(_decode_column, Path(ranks_file).read_bytes()),
        {"decoded": "binary"},
    )


class BacktrackingEncoder:
    """BPE encoder equivalent to repeatedly merging the lowest-ranked adjacent pair, leftmost first."""

    def __init__(self, ranks: dict[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._ranks = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        self._tokens = {rank: token for token, rank in self._ranks.items()}
        self._size = max(self._tokens) + 1
        self._pieces_of = _compile_split_pattern().findall
        # Each cache slot holds the key of the last pair checked there, bitwise inverted if the pair is incompatible.
        self._checked = array("q", [_EMPTY_SLOT]) * _PAIR_SLOTS
        # A token that is unreachable by merging is only used when it matches an entire piece.
        reachable = {
            token: rank
            for token, rank in self._ranks.items()
            if self._merged(token) == [token]
        }
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        self._lengths, self._next_shorter = [0] * self._size, [_NONE] * self._size
        for token, rank in reachable.items():
            self._automaton.add_word(token, rank)
            suffixes = (token[start:] for start in range(1, len(token)))
            self._next_shorter[rank] = next(
                (reachable[suffix] for suffix in suffixes if suffix in reachable), _NONE
            )
            self._lengths[rank] = len(token)
        self._automaton.make_automaton()

    def encode(self, text: bytes) -> list[int]:
        """Encode UTF-8 text as token ids. Invalid UTF-8 bytes are preserved and split like punctuation."""
        ids = []
        for piece in self._pieces_of(text.decode("utf-8", "surrogateescape")):
            if not piece.isascii():
                piece = piece.encode("utf-8", "surrogateescape").decode("latin-1")
            ids += (
                [self._ranks[piece]] if piece in self._ranks else self._backtrack(piece)
            )
        return ids

    def _backtrack(self, piece: str) -> list[int]:
        lengths = self._lengths
        next_shorter = self._next_shorter
        pair_cache = self._checked
        vocab_size = self._size
        # The automaton reports matches ending at the same byte from longest to shortest.
        longest_matches = []
        for end_index, token in self._automaton.iter(piece):
            if end_index == len(longest_matches):
                longest_matches.append(token)
        stack = []
        end = len(piece)
        token = longest_matches[-1]
        while True:
            is_compatible = True
            if stack:
                pair_key = token * vocab_size + stack[-1]
                cached = pair_cache[pair_key % _PAIR_SLOTS]
                is_compatible = cached == pair_key or (
                    cached != ~pair_key and self._check_pair(token, stack[-1])
                )
            if is_compatible:
                stack.append(token)
                end -= lengths[token]
                if not end:
                    return stack[::-1]
                token = longest_matches[end - 1]
                continue
            while next_shorter[token] == _NONE:
                token = stack.pop()
                end += lengths[token]
            token = next_shorter[token]

    def _check_pair(self, left: int, right: int) -> bool:
        tokens = [self._tokens[left], self._tokens[right]]
        pair_key = left * self._size + right
        is_compatible = self._merged("".join(tokens)) == tokens
        self._checked[pair_key % _PAIR_SLOTS] = pair_key if is_compatible else ~pair_key
        return is_compatible

    def _merged(self, text: str) -> list[str]:
        """Apply the reference BPE merge algorithm. It is quadratic, but only runs on one or two tokens."""
        parts, get_rank = list(text), self._ranks.get
        ranks = [get_rank(left + right, inf) for left, right in zip(parts, parts[1:])]
        while ranks and (min_rank := min(ranks)) < inf:
            index = ranks.index(min_rank)
            parts[index] += parts.pop(index + 1)
            del ranks[index]
            if index > 0:
                ranks[index - 1] = get_rank(parts[index - 1] + parts[index], inf)
            if index < len(ranks):
                ranks[index] = get_rank(parts[index] + parts[index + 1], inf)
        return parts


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Parse a ranks file into a token-to-rank mapping. Ranks also serve as token ids."""
    return {
        b64decode(token): int(rank)
        for token, rank in map(bytes.split, filter(None, content.splitlines()))
    }


def _compile_split_pattern() -> regex.Pattern:
    excluded = regex.sub(
        r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), _AFTER_UNICODE_16
    )
    return regex.compile(
        regex.sub(
            r"\\p\{.\}", lambda match: f"[{match[0]}--[{excluded}]]", SPLIT_PATTERN
        ),
        regex.V1,
    )


@lru_cache(maxsize=1)
def _cached_encoder(ranks: bytes) -> WordCache:
    """Build one encoder per worker process, so later tasks reuse the automaton and the word cache."""
    encoder = BacktrackingEncoder(parse_ranks(ranks))
    return WordCache(
        lambda words: [array("i", encoder.encode(word)).tobytes() for word in words]
    )


@lru_cache(maxsize=1)
def _tokens_by_id(ranks: bytes) -> pa.Array:
    tokens = {rank: token for token, rank in parse_ranks(ranks).items()}
    return pa.array(map(tokens.get, range(max(tokens) + 1)), pa.large_binary())


def _decode_column(ranks: bytes, column: pa.Array) -> dict[str, pa.Array]:
    ids, offsets = flatten_ids(column)
    tokens = _tokens_by_id(ranks).take(ids)
    if tokens.null_count:
        raise IndexError("An id is not in the vocabulary")
    data, token_offsets = flatten_texts(tokens)
    return {"decoded": cut(data, token_offsets[offsets]).cast(pa.binary())}


def _convert_ids(
    df: DataFrame, convert: Callable[[pa.Array], dict], output_types: dict[str, str]
) -> DataFrame:
    """Add or replace columns by applying ``convert`` to ``ids``. Results are returned to Spark in small batches."""
    ship_library(df.sparkSession)
    schema = df.withColumns(
        {name: F.lit(None).cast(dtype) for name, dtype in output_types.items()}
    ).schema
    input_columns = df.columns

    def convert_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        renamed = (batch.rename_columns(input_columns) for batch in batches)
        for chunk in (
            batch[chunk_slice]
            for batch in renamed
            for chunk_slice in portions(batch["ids"])
        ):
            out = convert(chunk["ids"])
            yield pa.record_batch(
                [out[name] if name in out else chunk[name] for name in schema.names],
                schema.names,
            )

    def convert_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from convert_batches(batches)
        release_memory()

    # Use positional column names, since Spark would parse a dot in a name as struct field access.
    return df.toDF(*map(str, range(len(input_columns)))).mapInArrow(
        convert_partition, schema
    )
