"""Alignment of the tokens that two tokenizers cut the same text into.

Texts are shuffled whole, so that every distinct text is tokenised and aligned
once, whatever the number of its copies. Tokens of the two sides are linked
where they share bytes; links are counted over the corpus, each as often as
its text occurs, and every document gets the measures of its text.

A null or empty text has no tokens, nor has one that a tokenizer can't
give back byte for byte. Repeated rows are documents of their own and count as
copies of their text.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from functools import cache, partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from segmint.llm.batches import add_columns, byte_level_characters, column_values, free_name
from segmint.llm.byte_bpe import PIECES
from segmint.llm.frequent import join_frequent
from segmint.sources.workspace import materialize

BYTE_LEVEL_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"

#: Most token pairs, and most texts, that are sent to every task.
FREQUENT_PAIRS = 500_000
FREQUENT_TEXTS = 50_000

MEASURES = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
#: Counts, digest and pairs of a text without tokens.
NO_TOKENS = (0, 0, 0, 0, "", [], [])


class Aligner:
    """Cuts texts with both tokenizers and compares where the cuts lie."""

    def __init__(self, byte_level: str, pieces: bytes):
        byte_of = byte_level_characters()
        ranks = {bytes(map(byte_of.__getitem__, token)): number for token, number in json.loads(byte_level)["model"]["vocab"].items()
                 if all(char in byte_of for char in token)}
        # an id is the rank of its merge here, so the faster library finds the same tokens; special ones are left out
        ranks = {token: number for token, number in ranks.items() if number < len(ranks)}
        self.a = tiktoken.Encoding("byte-level", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.a_bytes = sorted(ranks, key=ranks.__getitem__)
        self.b_bytes = [bytes([int(piece[3:-1], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
                        for i, piece in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))]
        self.a_lengths, self.b_lengths = (np.array([*map(len, tokens)]) for tokens in (self.a_bytes, self.b_bytes))
        # ids in writing, with what follows them inside a group and at the end of their side of it
        self.writing = [f"{i}{mark}" for size, marks in ((len(self.a_bytes), ",|"), (len(self.b_bytes), ",;"))
                        for i in range(size) for mark in marks]

    def measures(self, text: str) -> tuple:
        """Counts of tokens, groups and links, a digest of the groups, and each linked pair with its number."""
        whole = f" {text}".encode()
        a_ids, b_ids = self.a.encode_ordinary(f" {text}"), self.b.encode(text)
        if any(b"".join(map(tokens.__getitem__, ids)) != whole
               for tokens, ids in ((self.a_bytes, a_ids), (self.b_bytes, b_ids))):
            return NO_TOKENS
        a, b = np.array(a_ids), np.array(b_ids)
        a_ends, b_ends = np.cumsum(self.a_lengths[a]), np.cumsum(self.b_lengths[b])
        # between two neighbouring cuts lies one token of either side: a link
        a_cut, b_cut = np.zeros(len(whole) + 1, bool), np.zeros(len(whole) + 1, bool)
        a_cut[a_ends] = b_cut[b_ends] = True
        cuts = np.flatnonzero(a_cut | b_cut)
        a_at, b_at = (np.cumsum(cut[cuts]) - cut[cuts] for cut in (a_cut, b_cut))
        pairs, times = np.unique(a[a_at] << 32 | b[b_at], return_counts=True)
        a_last, b_last = b_cut[a_ends], a_cut[b_ends]
        groups = self._written(a, b, a_last, b_last)
        return len(a), len(b), int(a_last.sum()), len(cuts), sha256(groups.encode()).hexdigest(), pairs, times

    def _written(self, a: np.ndarray, b: np.ndarray, a_last: np.ndarray, b_last: np.ndarray) -> str:
        """All groups, where the ``last`` token of a side ends one: those of ``a`` before those of ``b`` in each."""
        a_stop, b_start = np.flatnonzero(a_last) + 1, np.append(0, np.flatnonzero(b_last) + 1)
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + b_start[np.cumsum(a_last) - a_last]] = 2 * a + a_last
        order[np.arange(len(b)) + a_stop[np.cumsum(b_last) - b_last]] = 2 * (len(self.a_bytes) + b) + b_last
        return "".join(map(self.writing.__getitem__, order.tolist()))[:-1]


@cache
def _shared_aligner(byte_level: str, pieces: bytes) -> Aligner:
    """One aligner for all tasks of a Python worker."""
    return Aligner(byte_level, pieces)


def _measure(byte_level: str, pieces: bytes) -> Callable[[pa.Array], list[list]]:
    aligner = _shared_aligner(byte_level, pieces)
    return lambda texts: [*zip(*map(aligner.measures, column_values(texts)))] or [[]] * 7


def align_documents(df: DataFrame, byte_level_file: str, piece_file: str, text: str = "text") -> DataFrame:
    """The columns of ``df`` other than ``text``, with the measures of the alignment of its text.

    ``n_a`` and ``n_b`` count the tokens of both tokenizers, ``n_groups`` the
    shortest stretches that both cut alike, ``n_links`` the pairs of tokens that
    share bytes. ``count_sum`` adds up, over these links, how often the corpus
    links the same two ids; ``n_best`` counts the links whose ids are the pair
    that the corpus links most often for that id of the second tokenizer.
    ``groups_sha256`` is a digest of the groups. The first tokenizer gets the
    text with a space before it, as the second adds one. Columns of ``df`` that
    have the name of a new one are left out. Both files are read where this is called.
    """
    spark = df.sparkSession
    with open(byte_level_file, encoding="utf-8") as file:
        byte_level = file.read()
    with open(piece_file, "rb") as file:
        pieces = file.read()
    key = free_name(df, "text_key")
    carried = [name for name in df.columns if name != text and name.lower() not in (*MEASURES, "groups_sha256")]
    documents = materialize(spark, df.select(*carried, F.when(F.length(text) > 0, F.unhex(F.sha2(text, 256))).alias(key)), "text-keys")

    longs = T.ArrayType(T.LongType())
    fields = [*(T.StructField(name, T.LongType()) for name in MEASURES[:4]), T.StructField("groups_sha256", T.StringType()),
              T.StructField("pairs", longs), T.StructField("times", longs)]
    distinct = df.where(F.length(text) > 0).groupBy(F.col(text).alias("text")).agg(F.count(F.lit(1)).alias("copies"))
    aligned = add_columns(distinct.select("text", F.unhex(F.sha2("text", 256)).alias(key), "copies"), "text", fields,
                          partial(_measure, byte_level, pieces))
    aligned = materialize(spark, aligned.drop("text"), "aligned-texts")

    links = aligned.select(key, "copies", F.inline(F.arrays_zip("pairs", "times")).alias("pair", "times"))
    of_b = Window.partitionBy(F.col("pair").bitwiseAND(0xFFFFFFFF))
    pairs = links.groupBy("pair").agg(F.sum(F.col("times") * F.col("copies")).alias("total"))
    pairs = materialize(spark, pairs.withColumn("best", F.col("total") == F.max("total").over(of_b)), "pair-counts")
    scores = join_frequent(links, pairs, "pair", "total", FREQUENT_PAIRS).groupBy(key).agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("total")).alias("count_sum"))
    measured = materialize(spark, aligned.drop("pairs", "times").join(scores, key, "left").na.fill(0), "alignment")

    with_text = join_frequent(documents, measured, key, "copies", FREQUENT_TEXTS)
    without = documents.where(F.col(key).isNull()).select(
        *carried, *(F.lit(0).cast("long").alias(name) for name in MEASURES), F.lit("").alias("groups_sha256"))
    return with_text.select(*without.columns).unionByName(without)


def aligned_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """How two tokenizers cut every document, and how usual their links are in the corpus.

    The tokenizers lie in the folder that the environment variable
    ``TOKENIZER_DIR`` names.
    """
    documents = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    folder = os.environ["TOKENIZER_DIR"]
    return align_documents(documents, os.path.join(folder, BYTE_LEVEL_FILE), os.path.join(folder, PIECE_FILE))
