"""Linear-time byte-level byte pair encoding (BPE) and decoding.

Two tokens are *compatible* if applying BPE to their concatenated bytes yields the same two tokens.
Each piece has exactly one tokenization in which all adjacent tokens are compatible, and it is the
one BPE produces. Instead of replaying merges, the encoder therefore takes the longest matching
token and backtracks to shorter ones when adjacent tokens are incompatible.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Callable, Sequence
from functools import cached_property, lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lookthrough.llm.batches import with_batch_columns, build_list_array
from lookthrough.llm.columns import sanitize_text

# Pre-tokenization pattern of the public 50k vocabularies. Each piece is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
BYTE_VOCAB_SIZE = 256
ID_BYTES = 4
PAIR_CACHE_SIZE = 1 << 17
DEFAULT_PIECE_CACHE_SIZE = 1 << 20
MAX_CACHED_PIECE_LENGTH = 32


class Tokenizer:
    """BPE tokenizer over ranked ``tokens``: all single bytes, then merges of two earlier tokens.

    Tokens and pieces are stored as Latin-1 strings (one character per byte) for Aho-Corasick.
    Each worker caches the ids of up to ``memo_size`` pieces, at about 200 bytes per entry.
    """

    def __init__(
        self,
        tokens: Sequence[bytes],
        pattern: str = SPLIT_PATTERN,
        memo_size: int = DEFAULT_PIECE_CACHE_SIZE,
    ):
        if sorted(tokens[:BYTE_VOCAB_SIZE]) != [
            bytes([value]) for value in range(BYTE_VOCAB_SIZE)
        ]:
            raise ValueError(
                f"the first {BYTE_VOCAB_SIZE} ranks must be the single bytes"
            )
        self._split = regex.compile(pattern)
        self._memo_size = memo_size
        self._tokens = [token.decode("latin-1") for token in tokens]
        self._ranks: dict[str, int] = {}
        self._halves: list[tuple[int, int] | None] = []
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for rank, token in enumerate(self._tokens):
            self._halves.append(
                self._last_merge(token) if rank >= BYTE_VOCAB_SIZE else None
            )
            self._ranks[token] = rank
            self._automaton.add_word(token, rank)
        self._automaton.make_automaton()
        self._lengths = [len(token) for token in self._tokens]
        self._shorter = [self._longest_prefix(token) for token in self._tokens]

    @classmethod
    def from_rank_file(cls, path: str, **options) -> Tokenizer:
        """Load a file with one Base64 token and rank per line. Only the driver needs the file."""
        with open(path, "rb") as rank_file:
            ranked = sorted(
                (int(rank), token) for token, rank in map(bytes.split, rank_file)
            )
        if [rank for rank, _ in ranked] != list(range(len(ranked))):
            raise ValueError(f"the ranks of {path} do not count up from 0")
        return cls([base64.b64decode(token) for _, token in ranked], **options)

    def encode(self, text: str) -> bytes:
        """Encode ``text`` to token ids packed as little-endian unsigned 32-bit integers."""
        return b"".join(
            map(self._pieces.__getitem__, self._split.findall(text, concurrent=False))
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to bytes, or to null if it contains a null or unknown id."""
        flat_ids = ids.flatten()
        valid_ids = pc.if_else(
            pc.and_(pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self))),
            flat_ids,
            None,
        )
        tokens = build_list_array(
            ids.value_lengths().fill_null(0).to_numpy(),
            self._token_bytes.take(valid_ids),
        )
        return pc.binary_join(tokens, b"")

    def __len__(self) -> int:
        return len(self._tokens)

    def __getstate__(self) -> dict:
        cached_attrs = {"_pieces", "_known_follower", "_token_bytes"}
        return {
            name: value
            for name, value in vars(self).items()
            if name not in cached_attrs
        }

    @cached_property
    def _pieces(self) -> _PieceCache:
        return _PieceCache(self._encode_piece, self._memo_size)

    @cached_property
    def _known_follower(self) -> Callable[[int, int], int]:
        return lru_cache(PAIR_CACHE_SIZE)(self._follower)

    @cached_property
    def _token_bytes(self) -> pa.Array:
        return pa.array([token.encode("latin-1") for token in self._tokens])

    def _encode_piece(self, text: str) -> bytes:
        piece = text.encode().decode("latin-1")
        lengths = self._lengths
        longest_prefix = self._shorter
        find_compatible = self._known_follower
        size = len(piece)
        longest_match = [-1] * (size + 1)
        for last_index, token in self._automaton.iter(piece):
            longest_match[last_index + 1 - lengths[token]] = token

        # The compatible tokenization up to a position is unique, so dead ends are never retried.
        ids, dead_ends = [], set()
        position, token = 0, longest_match[0]
        while position < size:
            if ids:
                token = find_compatible(ids[-1], token)
            if token < 0:
                dead_ends.add(position)
                popped_token = ids.pop()
                position = position - lengths[popped_token]
                token = longest_prefix[popped_token]
            elif (end := position + lengths[token]) in dead_ends:
                token = longest_prefix[token]
            else:
                ids.append(token)
                position, token = end, longest_match[end]
        return struct.pack(f"<{len(ids)}I", *ids)

    def _follower(self, left: int, token: int) -> int:
        """Return the longest prefix of ``token`` (or itself) compatible with ``left``, else -1."""
        while token >= 0 and not self._compatible(left, token):
            token = self._shorter[token]
        return token

    def _compatible(self, left: int, right: int) -> bool:
        """Undo boundary merges, latest first, checking no cross-boundary merge takes priority."""
        rank_limit = len(self._tokens)
        while (
            self._ranks.get(self._tokens[left] + self._tokens[right], rank_limit)
            >= rank_limit
        ):
            if left < BYTE_VOCAB_SIZE and right < BYTE_VOCAB_SIZE:
                return True
            if left > right:
                rank_limit, left = left, self._halves[left][1]
            else:
                # On equal ranks the leftmost merge applies first, which is the cross-boundary one.
                rank_limit = right + 1
                right = self._halves[right][0]
        return False

    def _last_merge(self, token: str) -> tuple[int, int]:
        for split in range(1, len(token)):
            pair = self._ranks.get(token[:split]), self._ranks.get(token[split:])
            if None not in pair and self._compatible(*pair):
                return pair
        raise ValueError(
            f"{token.encode('latin-1')!r} is not a merge of two earlier tokens"
        )

    def _longest_prefix(self, token: str) -> int:
        prefixes = (token[:end] for end in range(len(token) - 1, 0, -1))
        return next(
            (self._ranks[prefix] for prefix in prefixes if prefix in self._ranks), -1
        )


class _PieceCache(dict):
    """Cache of token ids for short pieces. Evicts the most recently added half when full."""

    def __init__(self, encode: Callable[[str], bytes], size: int):
        self._encode, self._size = encode, size

    def __missing__(self, piece: str) -> bytes:
        ids = self._encode(piece)
        if len(self) >= self._size:
            for _ in range(self._size // 2):
                self.popitem()
        if len(piece) <= MAX_CACHED_PIECE_LENGTH:
            self[piece] = ids
        return ids


def encode_texts(
    docs: DataFrame,
    tokenizer: Tokenizer,
    verify: bool = False,
    text_column: str = "text",
) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens`` for the full text of each row, without a shuffle.

    Null or empty text yields no tokens. Special tokens are not supported and encode as plain text.
    If ``verify`` is set, the job fails unless all ids decode back to their original text.
    """
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def encode_batch(texts: pa.Array) -> tuple:
        ids = _unpack_token_ids(
            [tokenizer_bc.value.encode(text) for text in texts.to_pylist()]
        )
        if verify and tokenizer_bc.value.decode(ids) != texts.cast(pa.binary()):
            raise ValueError(
                "some text does not survive encoding; does the pattern skip any?"
            )
        return ids, ids.value_lengths()

    return with_batch_columns(
        docs,
        sanitize_text(text_column),
        encode_batch,
        "token_ids array<int>, n_tokens bigint",
    )


def decode_tokens(
    docs: DataFrame, tokenizer: Tokenizer, ids_column: str = "token_ids"
) -> DataFrame:
    """Add ``decoded``, the bytes for each list of ids, which may contain partial characters.

    A null list is treated as empty. A list containing a null or unknown id decodes to null.
    """
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tokenizer)
    return with_batch_columns(
        docs,
        F.col(ids_column),
        lambda batch: [tokenizer_bc.value.decode(batch)],
        "decoded binary",
    )


def encode_and_decode(
    docs: DataFrame, tokenizer: Tokenizer, text_column: str = "text"
) -> DataFrame:
    """Encode as in ``encode_texts`` and decode the result in one pass through the Python worker.

    Adds ``packed_ids`` (little-endian unsigned 32-bit integers that a training job can
    memory-map), ``n_tokens`` and ``decoded`` (the bytes those ids decode to).
    """
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def round_trip_batch(texts: pa.Array) -> tuple:
        packed = [tokenizer_bc.value.encode(text) for text in texts.to_pylist()]
        ids = _unpack_token_ids(packed)
        return packed, ids.value_lengths(), tokenizer_bc.value.decode(ids)

    schema = "packed_ids binary, n_tokens bigint, decoded binary"
    return with_batch_columns(
        docs, sanitize_text(text_column), round_trip_batch, schema
    )


def _unpack_token_ids(packed: list[bytes]) -> pa.ListArray:
    return build_list_array(
        [len(ids) // ID_BYTES for ids in packed], np.frombuffer(b"".join(packed), "<i4")
    )
