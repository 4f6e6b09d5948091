"""Packing tokenised documents into training windows of a fixed size.

Documents arrive one by one. What exceeds a window fills windows of its own;
the rest goes to the fill level that keeps the sum of squared counts of
partly filled windows smallest (sum-of-squares packing), so no level piles up
and small and large rests keep meeting. An array holds the count per level.

Every task packs its own rows and needs no shuffle. When its rows end, the
emptiest open windows are cut up to fill the others, and the last one is cut
into windows whose sizes are powers of two, which need no padding.

A null or empty text is a document of its end token alone. Repeated rows are
packed as often as they occur.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from segmint.llm.batches import byte_level_characters, returning_memory, text_bytes

WINDOW = 4096
END_TOKEN = 2
TOKENIZER_FILE = "word_bpe_49k.json"
#: Words, and parts of words, whose ids a Python worker remembers.
REMEMBERED_WORDS = 250_000

#: Letters of ASCII and Latin-1, then ASCII punctuation other than an apostrophe.
PLAIN_WORD = re.compile(rb"((?:[a-zA-Z]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])+)([!-&(-/:-@\[-^`{-~]*)")

PIECES = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


@dataclass
class Piece:
    """Tokens ``start`` onwards of the document in row ``row``."""

    row: object
    start: int
    ids: np.ndarray
    doc_tokens: int

    def cut(self, size: int) -> tuple[Piece, Piece]:
        return (Piece(self.row, self.start, self.ids[:size], self.doc_tokens),
                Piece(self.row, self.start + size, self.ids[size:], self.doc_tokens))


@dataclass
class Packer:
    """Places pieces online; full windows come back at once, the others at the end."""

    size: int = WINDOW
    levels: np.ndarray = field(init=False)
    open: dict[int, list[list[Piece]]] = field(default_factory=dict)

    def __post_init__(self) -> None:
        self.levels = np.zeros(self.size + 1, np.int64)

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        while len(piece.ids) >= self.size:
            whole, piece = piece.cut(self.size)
            yield [whole]
        if len(piece.ids):
            yield from self._place(piece)

    def _place(self, piece: Piece) -> Iterator[list[Piece]]:
        length = len(piece.ids)
        level = self.best_level(length)
        window = [piece]
        if level:
            window = self.open[level].pop() + window
            self.levels[level] -= 1
        if level + length == self.size:
            yield window
        else:
            self.levels[level + length] += 1
            self.open.setdefault(level + length, []).append(window)

    def best_level(self, length: int) -> int:
        """The fill level, or 0 for a new window, after which the squared counts sum to least.

        Moving a window from level ``h`` to ``h + length`` changes the sum by
        ``2 * (levels[h + length] - levels[h] + 1)``. The fullest level wins a tie.
        """
        before = self.levels[: self.size - length + 1]
        change = 2 * (self.levels[length:] - before + 1)
        change[before == 0] = np.iinfo(np.int64).max
        change[0] = 2 * self.levels[length] + 1
        if before[-1]:  # a full window is no longer counted
            change[-1] = 1 - 2 * before[-1]
        return len(change) - 1 - int(change[::-1].argmin())

    def close(self) -> Iterator[list[Piece]]:
        """Fill the fullest windows with the pieces of the emptiest, then cut the last one."""
        windows = [window for level in sorted(self.open) for window in self.open[level]]
        spare: list[Piece] = []
        while windows:
            window = windows.pop()
            room = self.size - sum(len(piece.ids) for piece in window)
            while room and (spare or windows):
                spare = spare or windows.pop(0)
                first, rest = spare.pop().cut(room)
                window.append(first)
                room -= len(first.ids)
                if len(rest.ids):
                    spare.append(rest)
            if room:
                yield from self._powers_of_two(window)
            else:
                yield window
        if spare:
            yield from self._powers_of_two(spare)

    @staticmethod
    def _powers_of_two(pieces: list[Piece]) -> Iterator[list[Piece]]:
        pieces = pieces[::-1]
        left = sum(len(piece.ids) for piece in pieces)
        while left:
            room = size = 1 << (left.bit_length() - 1)
            window = []
            while room:
                first, rest = pieces.pop().cut(room)
                window.append(first)
                room -= len(first.ids)
                if len(rest.ids):
                    pieces.append(rest)
            left -= size
            yield window


class WordTokenizer:
    """Encodes texts word by word and remembers the words.

    Only for tokenizers that drop white space, where the ids of a text are
    those of its words. Where a tokenizer also lower-cases and parts letters
    from punctuation, the parts of plain words go to its merges at once and are
    remembered apart, so that ``Word`` and ``word,`` cost little after ``word``.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.known: dict[bytes, bytes] = {}
        self.parts: dict[str, bytes] = {"": b""}
        self.byte_level = {byte: char for char, byte in byte_level_characters().items()}
        samples = [word.encode() for word in ("Plain", "words.", "ENDED),", "so-", "c++", "aaa###", "Älter,", "garçon", "ÿÀß|")]
        self.takes_plain = [self._plain(word) for word in samples] == self._whole(samples)

    def _plain(self, word: bytes) -> bytes | None:
        """Ids of a plain word, or null for any other."""
        found = PLAIN_WORD.fullmatch(word)
        if not found:
            return None
        letters, marks = found.groups()
        return self._part(letters.decode().lower()) + self._part(marks.decode())

    def _part(self, part: str) -> bytes:
        ids = self.parts.get(part)
        if ids is None:
            tokens = self.tokenizer.model.tokenize(part.encode().decode("latin-1").translate(self.byte_level))
            ids = self.parts[part] = array("I", [token.id for token in tokens]).tobytes()
        return ids

    def _whole(self, words: list[bytes]) -> list[bytes]:
        encoded = self.tokenizer.encode_batch([word.decode() for word in words], add_special_tokens=False)
        return [array("I", found.ids).tobytes() for found in encoded]

    def encode(self, texts: list[bytes]) -> Iterator[np.ndarray]:
        """Ids of every text."""
        if len(self.known) > REMEMBERED_WORDS:  # the newer half stays
            self.known = dict(islice(self.known.items(), len(self.known) // 2, None))
        if len(self.parts) > REMEMBERED_WORDS:
            self.parts = {"": b""} | dict(islice(self.parts.items(), len(self.parts) // 2, None))
        split = [text.split() for text in texts]
        new = {word for words in split for word in words if word not in self.known}
        found = {word: self._plain(word) if self.takes_plain else None for word in new}
        others = [word for word, ids in found.items() if ids is None]
        found.update(zip(others, self._whole(others)))
        self.known.update(found)
        for words in split:
            yield np.frombuffer(b"".join(map(self.known.__getitem__, words)), "<u4")


@cache
def _shared_tokenizer(definition: str) -> WordTokenizer:
    """One tokenizer for all tasks of a Python worker, on the task's own core."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordTokenizer(definition)


def pack_documents(df: DataFrame, tokenizer_file: str, text: str = "text", size: int = WINDOW,
                   end_token: int = END_TOKEN) -> DataFrame:
    """The pieces of all documents, with the columns of ``df`` other than ``text``.

    ``ids`` holds the piece's tokens as little-endian unsigned 32-bit integers,
    ``start`` their place in the document, ``sequence_id`` and ``offset`` their
    place in a training window. Columns of ``df`` that have the name of a new
    one are left out. The tokenizer is read where this is called.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    added = StructType.fromDDL(PIECES)
    carried = [name for name in df.columns if name != text and name.lower() not in added.names]
    rows = df.select(F.col(text).alias("text"), F.struct(F.lit(0), *carried).alias("row"))
    schema = StructType([rows.schema["row"], *added.fields])
    arrow = to_arrow_schema(schema)

    def table(windows: list[tuple[int, list[Piece]]]) -> pa.RecordBatch:
        found = [(piece.row, piece.start, len(piece.ids), piece.ids.tobytes(), piece.doc_tokens, number, offset)
                 for number, window in windows
                 for piece, offset in zip(window, np.cumsum([0, *(len(p.ids) for p in window)]).tolist())]
        columns = zip(*found) if found else [[]] * len(arrow)
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow)], schema=arrow)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, packer = _shared_tokenizer(definition), Packer(size)
        first = TaskContext.get().partitionId() << 40
        count = 0

        def numbered(windows: Iterator[list[Piece]]) -> Iterator[tuple[int, list[Piece]]]:
            nonlocal count
            for window in windows:
                yield first + count, window
                count += 1

        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                full = []
                for row, ids in zip(part.column(1).to_pylist(), tokenizer.encode(list(text_bytes(part.column(0))))):
                    ids = np.append(ids, np.uint32(end_token)).astype("<u4")
                    full.extend(numbered(packer.add(Piece(row, 0, ids, len(ids)))))
                yield table(full)
        yield table(list(numbered(packer.close())))

    packed = rows.mapInArrow(lambda batches: returning_memory(run(batches)), schema)
    return packed.select(*(F.col("row")[name].alias(name) for name in carried), *added.names)


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every piece of every document, its window and the checksum of its tokens.

    The tokenizer lies in the folder that the environment variable
    ``TOKENIZER_DIR`` names.
    """
    documents = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    return with_checksums(pack_documents(documents, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)))


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Replace the tokens of packed pieces by their CRC-32."""
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
