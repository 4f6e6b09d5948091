"""Byte-level BPE encoding and decoding by replaying merges over a vocabulary.

The pieces of a whole batch of texts are reduced to their distinct forms. An
inverted index from merge rank to the positions of that pair then applies the
merges to all of them together, lowest rank first; a merge looks again only at
the pairs beside it. Texts are put together from the encoded pieces.

A null or empty text has no tokens. Special tokens have no meaning here: their
strings are ordinary text. Any text decodes to its own bytes.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Callable, Sequence
from functools import cache, partial

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from segmint.llm.batches import add_columns, column_values

#: How the published rank files split a text into pieces.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

RANK_FILE = "byte_bpe_multi_50k.tiktoken"

#: Rank of a pair that never merges.
NEVER = np.iinfo(np.int64).max


class ByteBpe:
    """A rank table: token bytes to rank, which is also the token's id."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        pairs, self.disturbing = {}, set()
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
                # merging a part may make way for this earlier merge
                self.disturbing.update(part for part in (left, right) if part is not None and part > rank)
        self._pairs = np.array(sorted(pairs), np.int64)
        self._pair_ranks = np.array([pairs[key] for key in self._pairs.tolist()], np.int64)

    @classmethod
    def from_lines(cls, lines: Sequence[bytes]) -> ByteBpe:
        """Read the lines of a rank file: base64 of the token, then its rank."""
        return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines) if token})

    def pair_rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self._pairs, keys), len(self._pairs) - 1)
        return np.where(self._pairs[at] == keys, self._pair_ranks[at], NEVER)

    def encode_pieces(self, pieces: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces in a row, and the boundaries of each piece among them."""
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        symbols = self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        starts = np.cumsum(lengths) - lengths
        whole = np.fromiter((self.ranks.get(piece, -1) for piece in pieces), np.int64, len(pieces))
        alive = self._replay(symbols, np.repeat(np.arange(len(pieces)), lengths), np.repeat(whole >= 0, lengths))
        symbols[starts[whole >= 0]] = whole[whole >= 0]
        alive[starts[whole >= 0]] = True
        counts = np.add.reduceat(alive, starts, dtype=np.int64) if len(pieces) else starts
        return symbols[alive], np.concatenate(([0], np.cumsum(counts)))

    def _replay(self, symbols: np.ndarray, piece: np.ndarray, known: np.ndarray) -> np.ndarray:
        """Merge ``symbols`` in place; returns which positions still start a token.

        Positions of ``known`` pieces, which are single tokens, are left out.
        """
        size = len(symbols)
        after = np.arange(1, size + 1)
        before = np.arange(-1, size - 1)
        ends = np.flatnonzero(np.append(piece[1:] != piece[:-1], True)) if size else after
        after[ends] = -1
        before[(ends + 1)[:-1]] = -1
        alive = ~known
        rank_at = np.full(size, NEVER)
        index: dict[int, list[np.ndarray]] = {}
        queue: list[int] = []

        def look_at(places: np.ndarray) -> None:
            """Rank the pairs that start at ``places`` and enter them in the index."""
            found = np.where(after[places] < 0, NEVER, self.pair_rank(symbols[places], symbols[after[places]]))
            rank_at[places] = found
            places, found = places[found != NEVER], found[found != NEVER]
            order = np.argsort(found, kind="stable")
            places, found = places[order], found[order]
            cuts = np.flatnonzero(found[1:] != found[:-1]) + 1
            for rank, group in zip(found[np.append(0, cuts)].tolist() if len(found) else (), np.split(places, cuts)):
                enter(rank, group)

        def enter(rank: int, places: np.ndarray) -> None:
            if rank not in index:
                index[rank] = []
                heapq.heappush(queue, rank)
            index[rank].append(places)

        look_at(np.flatnonzero(alive))
        while queue:
            rank = heapq.heappop(queue)
            left = np.unique(np.concatenate(index.pop(rank)))
            left = left[rank_at[left] == rank]
            if len(left) > 1:
                left = self._leftmost(left, after)
                if rank in self.disturbing:
                    left, later = self._until_disturbed(rank, left, symbols, before, after, piece)
                    if len(later):
                        enter(rank, later)
            right = after[left]
            beyond = after[right]
            symbols[left] = rank
            alive[right] = False
            rank_at[right] = NEVER
            after[left] = beyond
            before[beyond[beyond >= 0]] = left[beyond >= 0]
            previous = before[left]
            if len(left):
                look_at(np.concatenate((left, previous[previous >= 0])))
        return alive

    @staticmethod
    def _leftmost(left: np.ndarray, after: np.ndarray) -> np.ndarray:
        """Of pairs that overlap in a chain, every other one from the left."""
        chained = np.append(False, after[left[:-1]] == left[1:])
        if not chained.any():
            return left
        place = np.arange(len(left))
        first = np.maximum.accumulate(np.where(chained, 0, place))
        return left[(place - first) % 2 == 0]

    def _until_disturbed(self, rank: int, left: np.ndarray, symbols: np.ndarray, before: np.ndarray,
                         after: np.ndarray, piece: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Split ``left`` where a merge makes way for an earlier one in its piece, which must go first."""
        merged = np.full(len(left), rank)
        beyond, previous = after[after[left]], before[left]
        disturbed = (beyond >= 0) & (self.pair_rank(merged, symbols[beyond]) < rank)
        disturbed |= (previous >= 0) & (self.pair_rank(symbols[previous], merged) < rank)
        disturbed |= self.pair_rank(merged[:1], merged[:1]) < rank
        if not disturbed.any():
            return left, left[:0]
        so_far = np.cumsum(disturbed) - disturbed
        opens = np.append(True, piece[left[1:]] != piece[left[:-1]])
        at_open = np.maximum.accumulate(np.where(opens, so_far, 0))
        later = so_far > at_open
        return left[~later], left[later]

    def encode_batch(self, texts: Sequence[str | None]) -> list[np.ndarray]:
        """Ids of every text."""
        split = _splitter().findall
        vocabulary: dict[str, int] = {}
        rows = []
        for text in texts:
            pieces = split(text or "")
            rows.append(np.fromiter((vocabulary.setdefault(p, len(vocabulary)) for p in pieces), np.int32, len(pieces)))
        ids, bounds = self.encode_pieces([piece.encode() for piece in vocabulary])
        ids, lengths = ids.astype("<u4"), np.diff(bounds)
        return [gather_ragged(ids, bounds[row], lengths[row]) for row in rows]

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that ``ids`` stand for."""
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


def gather_ragged(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``values[starts[i]:starts[i] + lengths[i]]`` of all ``i`` in a row."""
    before = np.cumsum(lengths) - lengths
    return values[np.repeat(starts - before, lengths) + np.arange(lengths.sum())]


@cache
def _splitter() -> regex.Pattern:
    return regex.compile(PIECES)


@cache
def _shared_table(content: bytes) -> ByteBpe:
    """One table for all tasks of a Python worker."""
    return ByteBpe.from_lines(content.splitlines())


def encode_and_decode(df: DataFrame, rank_file: str, text: str = "text") -> DataFrame:
    """``df`` with ``token_ids`` (ids as little-endian unsigned 32-bit integers) and ``decoded`` (their bytes).

    The rank file is read where this is called and sent along with the tasks.
    """
    with open(rank_file, "rb") as file:
        content = file.read()
    fields = [T.StructField("token_ids", T.BinaryType()), T.StructField("decoded", T.BinaryType())]
    return add_columns(df, text, fields, partial(_encoder, content))


def _encoder(content: bytes) -> Callable[[pa.Array], list[list]]:
    table = _shared_table(content)

    def run(column: pa.Array) -> list[list]:
        ids = table.encode_batch(column_values(column))
        return [[row.tobytes() for row in ids], [table.decode(row) for row in ids]]

    return run


def encoded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of tokens of every document, and digests of its ids and of what they decode to.

    The rank file lies in the folder that the environment variable
    ``TOKENIZER_DIR`` names.
    """
    documents = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    encoded = encode_and_decode(documents, os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    return encoded.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
