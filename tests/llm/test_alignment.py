"""Aligned tokens against whole texts tokenised at once and compared byte by byte."""

import os
from collections import Counter
from hashlib import sha256

import pytest
import sentencepiece
from tokenizers import Tokenizer

from segmint.llm import alignment
from segmint.llm.batches import byte_level_characters

FOLDER = os.environ.get("TOKENIZER_DIR", "")
A_FILE, B_FILE = (os.path.join(FOLDER, name) for name in (alignment.BYTE_LEVEL_FILE, alignment.PIECE_FILE))
NOTHING = (0, 0, 0, 0, 0, 0, "")

TEXTS = [
    "The quick brown fox, isn't it?", "The quick brown fox, isn't it?", "The quick brown fox, isn't it?",
    None, "", " ", "  two  leading and double  spaces ", "tabs\tand\nlines\n \n end", "trailing \n", "x \x1c y\x1fz", "a\xa0b  c　 d",
    "日本語のテキスト と 한국어", "Ünïcödé straße ŋ 🎉🎉 é", "<|endoftext|> and <s> </s> <unk> <0x41> are plain text",
    "a▁b is no space", "zero\x00byte", "12345 67.89% $#@! don't we'll", "word " * 300, "x" * 500, "re re re're 's 's",
]


def expected(texts):
    a, b = Tokenizer.from_file(A_FILE), sentencepiece.SentencePieceProcessor(model_file=B_FILE)
    a.encode_special_tokens = True
    byte_of = byte_level_characters()

    def tokens(text):
        if not text:
            return None
        a_ids, b_ids = a.encode(f" {text}", add_special_tokens=False).ids, b.encode(text)
        a_bytes = [bytes(byte_of[c] for c in a.id_to_token(i)) for i in a_ids]
        b_bytes = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in b_ids]
        whole = f" {text}".encode()
        return (a_ids, a_bytes, b_ids, b_bytes) if b"".join(a_bytes) == whole == b"".join(b_bytes) else None

    rows, counts = [], Counter()
    for found in map(tokens, texts):
        if not found:
            rows.append(None)
            continue
        a_ids, a_bytes, b_ids, b_bytes = found
        a_at = [i for i, token in enumerate(a_bytes) for _ in token]
        b_at = [i for i, token in enumerate(b_bytes) for _ in token]
        links = [(a_ids[i], b_ids[j]) for i, j in sorted({*zip(a_at, b_at)})]
        counts.update(links)
        groups, start = [], 0
        for end in range(1, len(a_at) + 1):
            if end == len(a_at) or (a_at[end] != a_at[end - 1] and b_at[end] != b_at[end - 1]):
                groups.append("|".join(",".join(str(ids[i]) for i in dict.fromkeys(at[start:end]))
                                       for ids, at in ((a_ids, a_at), (b_ids, b_at))))
                start = end
        rows.append((len(a_ids), len(b_ids), links, groups))
    best = Counter()
    for (_, b_id), count in counts.items():
        best[b_id] = max(best[b_id], count)
    return [NOTHING if row is None else (
        row[0], row[1], len(row[3]), len(row[2]), sum(counts[link] == best[link[1]] for link in row[2]),
        sum(counts[link] for link in row[2]), sha256(";".join(row[3]).encode()).hexdigest()) for row in rows]


def measured(rows):
    return {r.doc_id: tuple(r[name] for name in (*alignment.MEASURES, "groups_sha256")) for r in rows}


@pytest.mark.parametrize("frequent", [500_000, 5])
def test_alignment_equals_whole_texts_compared_byte_by_byte(spark, monkeypatch, frequent):
    monkeypatch.setattr(alignment, "FREQUENT_PAIRS", frequent)
    monkeypatch.setattr(alignment, "FREQUENT_TEXTS", frequent)
    table = spark.createDataFrame([(i, text, 1, "x") for i, text in enumerate(TEXTS)],
                                  "doc_id long, text string, N_A int, text_key string")
    found = alignment.align_documents(table, A_FILE, B_FILE)
    assert found.columns == ["doc_id", "text_key", *alignment.MEASURES, "groups_sha256"]
    found = found.collect()
    assert len(found) == len(TEXTS)
    assert measured(found) == dict(enumerate(expected(TEXTS)))


def test_documents_of_the_tables(spark, sf0001):
    found = alignment.aligned_documents(spark, sf0001)
    assert dict(found.dtypes) == {"doc_id": "bigint", "groups_sha256": "string"} | dict.fromkeys(alignment.MEASURES, "bigint")
    rows = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()
    assert measured(found.collect()) == dict(zip((r.doc_id for r in rows), expected([r.text for r in rows])))


def test_empty_table(spark):
    assert alignment.align_documents(spark.createDataFrame([], "doc_id long, text string"), A_FILE, B_FILE).count() == 0

