"""Operators on single texts, against brute force, round trips and other libraries."""

import gzip
import hashlib
import itertools
import time
import os
import random
import re
import zlib

import numpy as np
import pytest
import tiktoken
import xxhash
from tokenizers import Tokenizer

from segmint.llm import byte_bpe, html_text, language, licenses, packing, quality, simhash, warc

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")


def random_texts(alphabet: str, count: int, longest: int, seed: int = 7) -> list[str]:
    pick = random.Random(seed)
    return ["".join(pick.choices(alphabet, k=pick.randrange(longest))) for _ in range(count)]


ODD_TEXTS = ["", " ", "\n", "a", "a" * 3000, " " * 2001 + "x", "=-" * 999, "'s don't ''s !'s  'll", "<|endoftext|>", "漢字 🙂é\x85\xa0x"]


# ------------------------------------------------------------ tokens

@pytest.fixture(scope="module")
def bpe():
    with open(os.path.join(TOKENIZERS, byte_bpe.RANK_FILE), "rb") as file:
        return byte_bpe.ByteBpe.from_lines(file.readlines())


def test_merge_replay_equals_tiktoken_and_round_trips(bpe):
    known = tiktoken.Encoding("own", pat_str=byte_bpe.PIECES, mergeable_ranks=bpe.ranks, special_tokens={})
    texts = ODD_TEXTS + random_texts("ab =-eтж漢 \n'stl1²", 800, 200)
    for text, ids in zip(texts, bpe.encode_batch(texts)):
        assert ids.tolist() == known.encode_ordinary(text)
        assert bpe.decode(ids) == text.encode()


def test_merges_that_make_way_for_an_earlier_one():
    ranks = {bytes([b]): b for b in range(256)} | {b"ba": 256, b"ab": 257, b"aba": 258, b"bab": 259, b"abab": 260}
    ranks |= {b"aab": 256, b"ba": 261}  # an earlier merge that only a later token makes possible
    known = tiktoken.Encoding("own", pat_str=byte_bpe.PIECES, mergeable_ranks=ranks, special_tokens={})
    texts = random_texts("ab", 500, 40)
    for text, ids in zip(texts, byte_bpe.ByteBpe(ranks).encode_batch(texts)):
        assert ids.tolist() == known.encode_ordinary(text)


def test_word_tokenizer_equals_the_library_on_whole_texts():
    path = os.path.join(TOKENIZERS, packing.TOKENIZER_FILE)
    with open(path, encoding="utf-8") as file:
        own = packing.WordTokenizer(file.read())
    known = Tokenizer.from_file(path)
    known.encode_special_tokens = True
    texts = ODD_TEXTS + random_texts("abcE 's\n\t-=é́İΣς漢\x85\xa0 12", 500, 150)
    for text, ids in zip(texts, own.encode([text.encode() for text in texts])):
        assert ids.tolist() == known.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("longest", [3, 40, 100, 700])
def test_packer_places_every_token_once_without_padding(longest):
    pick, packer, windows = random.Random(longest), packing.Packer(128), []
    documents = {i: np.arange(pick.randrange(1, longest)) for i in range(400)}
    for i, ids in documents.items():
        windows += packer.add(packing.Piece(i, 0, ids, len(ids)))
    windows += packer.close()
    for window in windows:
        size = sum(len(piece.ids) for piece in window)
        assert size <= 128 and size & (size - 1) == 0
    pieces = sorted(((p.row, p.start, p.ids) for window in windows for p in window), key=lambda piece: piece[:2])
    for i, ids in documents.items():
        assert np.concatenate([p[2] for p in pieces if p[0] == i]).tolist() == ids.tolist()


def test_best_level_minimises_the_sum_of_squares():
    packer, pick = packing.Packer(32), random.Random(1)
    for _ in range(500):
        packer.levels[1:32] = [pick.randrange(4) for _ in range(31)]
        length = pick.randrange(1, 32)

        def after(level):
            levels = packer.levels.copy()
            levels[level] -= level > 0
            levels[level + length] += level + length < 32
            return int((levels**2).sum())

        open_levels = [0, *(h for h in range(1, 33 - length) if packer.levels[h])]
        assert after(packer.best_level(length)) == min(map(after, open_levels))


# ------------------------------------------------------------ statistics and fingerprints

def slow_repeats(words):
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    return len({i + k for i, window in enumerate(windows) if windows.count(window) > 1 for k in range(3)})


def test_text_statistics_against_a_plain_count():
    for text in ODD_TEXTS + random_texts("ab\n #é\t", 300, 60):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert quality.text_statistics(text.encode()) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines),
            len(lines) - len(set(lines)), slow_repeats(words) if len(words) < 200 else quality.repeated_words([w.encode() for w in words]))


def test_least_spread_subset_leaves_out_a_cluster_of_outliers():
    pick = np.random.default_rng(0)
    points = np.vstack([pick.normal(0, 1, (300, 4)), pick.normal(12, 0.1, (60, 4))])
    kept = quality.least_spread_subset(points)
    assert kept[:300].mean() > 0.9 and not kept[300:].any()
    assert quality.least_spread_subset(np.ones((50, 4))).all()


def slow_simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprints_against_a_plain_count():
    for text in ODD_TEXTS + random_texts("abÉC \n\t", 200, 80):
        assert simhash.simhash(text.encode()) % (1 << 64) == slow_simhash(text)


def test_simhash_of_a_long_text_is_the_same_in_parts(monkeypatch):
    text = " ".join(f"w{n * n % 97}" for n in range(500))
    for at_once in (1, 7, 496, 497, 498):
        monkeypatch.setattr(simhash, "SHINGLES_AT_ONCE", at_once)
        assert simhash.simhash(text.encode()) % (1 << 64) == slow_simhash(text)


@pytest.mark.parametrize("total", [0, 1e3, 1e7, 1e10])
def test_thresholds_find_every_pair_within_the_limit(total):
    both = np.full((64, 64), total / 4)
    np.fill_diagonal(both, total / 2)
    for limit in (0, 1, 4, 6):
        parts = simhash.plan_parts(both, total, limit)
        assert sum(part.threshold + 1 for part in parts) == limit + 1
        assert len({bit for part in parts for bit in part.bits}) == sum(len(part.bits) for part in parts)


# ------------------------------------------------------------ language and licenses

def test_ngrams_ignore_case_and_what_is_no_letter():
    one, other = language.ngram_counts("Hello, world 12"), language.ngram_counts("hello  world")
    assert set(one[0]) == set(other[0])


def test_license_notices_with_changes_and_spans():
    index = licenses.LicenseIndex(licenses.NOTICES)
    text = "x (c) All  rights, reserved! Licensed under the very Apache License, Version 2.0. Permission is granted"
    found = index.scan(text)
    assert [(m.license, m.matched_words) for m in found] == [("proprietary", 3), ("Apache-2.0", 7)]
    assert index.scan("") == [] and index.scan("all rights " * 5000) == []
    assert len(index.scan("All rights reserved. " * 50)) == 50


@pytest.mark.parametrize("name, text", [
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-3.0", "licensed under the Creative Commons Attribution-ShareAlike 3.0 Unported License"),
    ("CC-BY-ND-3.0", "licensed under a Creative Commons Attribution-NoDerivs 3.0 Unported License"),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
                "Public License as published by the Free Software Foundation; either version 2 of the License, or later"),
    ("LGPL-2.1", "This work is licensed under the GNU Lesser General Public License, version 2.1"),
    ("GPL", "Released under the GNU General Public License"), ("ISC", "Released under the ISC License"),
    ("MPL-2.0", "subject to the terms of the Mozilla Public License, v. 2.0. This Source Code Form is subject to the terms of "
                "the Mozilla Public License, v. 2.0"),
    ("AGPL-3.0", "Licensed under the GNU Affero General Public License version 3"), ("CC0-1.0", "CC0 1.0 Universal"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
])
def test_common_licenses_by_their_usual_words(name, text):
    assert {m.license for m in licenses.LicenseIndex(licenses.NOTICES).scan(text)} == {name}


def test_every_notice_gives_its_own_license():
    index = licenses.LicenseIndex(licenses.NOTICES)
    for name, notice in licenses.NOTICES:
        assert [m.license for m in index.scan(notice)] == [name], notice


def test_notices_with_as_many_words_changed_as_a_match_may_lack():
    for name, notice in licenses.NOTICES:
        index, words = licenses.LicenseIndex([(name, notice)]), notice.split()
        size = len(index.templates[0][1])
        if len(words) != size or size > 11:
            continue
        free = [i for i, word in enumerate(index.templates[0][1].tolist()) if word not in index.named[0]]
        for changed in itertools.combinations(free, int(size * (1 - licenses.LEAST_COVERAGE) + 1e-9)):
            for other in ([], ["other"]):
                text = " ".join(w for i, word in enumerate(words) for w in (other if i in changed else [word]))
                assert [m.license for m in index.scan(f"so {text} so")] == [name], text


@pytest.mark.parametrize("text", [
    "This work is licensed under the Foo License", "Released under the Python License",
    "Licensed under the Artistic License, Version 2.0", "Licensed under the Apache License, Version 1.1",
    "licensed under a Creative Commons Attribution 1.0 International License", "Licensed under the GNU Free Documentation License",
])
def test_licenses_without_a_template_are_not_taken_for_others(text):
    assert licenses.LicenseIndex(licenses.NOTICES).scan(text) == []


# ------------------------------------------------------------ pages and archives

@pytest.mark.parametrize("html, lines", [
    ("<table><tr><td rowspan=2>A<td>B<tr><td>C</table>", ["A  B", "   C"]),
    ("<table><tr><td>A<td rowspan=3 colspan=2>B<td>C<tr><td>D<td>E<tr><td>F</table>", ["A  B    C", "D       E", "F"]),
    (f"<table><tr><td>{'w' * 90}<td>B<tr><td>C<td>D</table>", ["w" * 90 + "  B", "C" + " " * 91 + "D"]),
])
def test_cells_stay_in_their_columns(html, lines):
    assert html_text.html_to_text(html).split("\n") == lines


def test_long_lines_take_time_in_proportion():
    def seconds(pieces):
        start = time.process_time()
        html_text.html_to_text("<p>" + "<b>word</b> " * pieces)
        return time.process_time() - start

    assert seconds(200_000) < 12 * seconds(50_000)


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("plain &amp; text", "plain & text"),
    ("<p>one<p>two <b>b</b>\n three<br>four", "one\n\ntwo b three\nfour"),
    ("<ul><li>a<li>b<ul><li>c</ul><li>d</ul>", "- a\n- b\n  - c\n- d"),
    ("<ol start=9><li>x<li>y</ol>", "9. x\n10. y"),
    ("<table><tr><th>Name<th>Qty<tr><td>apple<td>3</table>", "Name   Qty\napple  3"),
    ("<table><tr><td><table><tr><td>in</table><td>out</table>", "in  out"),
    ("a<script>if (x<y) '</p>'</script>b<style>c</style><!-- d --><p hidden>e</p><i style='display:none'>f</i>", "ab"),
    ("<title>t</title><body>x<pre>\n a  b\n  c</pre>y", "x\n\n a  b\n  c\n\ny"),
    ("<p>so <math><semantics><mrow><mi>x</mi><mo>=</mo><mfrac><mn>1</mn><mn>2</mn></mfrac></mrow>"
     "<annotation>x=\\frac12</annotation></semantics></math> holds", "so x=1 2 holds"),
    ("<p>a <svg><title>t</title><defs><text>d</text></defs><defs/><path d='M0'/><text>Jan</text><text>Feb &amp; on</text></svg>b",
     "a\nJan\nFeb & on\nb"),
    ("<p>Size <select><option>S<option selected>M<option>L</select> only", "Size M only"),
    ("<select><option disabled>Pick<option>one<option>two</select>", "one"),
    ("<select multiple><optgroup label=g><option>a<option>b</select>", "g\na\nb"),
    ("<p>Note<textarea>\n a &lt;b>\n  c</textarea>end", "Note\n a <b>\n  c\nend"), ("<defs>x</defs>", "x"),
    ("5 < 6 <p don't>z", "5 < 6\n\nz"), ("x<a href='y", "x"), ("a</p></b>b", "ab"),
])
def test_page_text(html, text):
    assert html_text.html_to_text(html) == text


def test_page_text_of_broken_and_deep_pages_takes_linear_time():
    for part in ("<div>", "<", "<a ", "<a '", "<!--", "<p>x", "<li>", "<table><tr><td>", "<br>", "</b>"):
        assert html_text.html_to_text("start " + part * 20_000).startswith("start")


def response(body: bytes, headers: bytes = b"", **fields: str) -> bytes:
    """A made-up response record."""
    block = b"HTTP/1.1 200 OK\r\n" + headers + b"\r\n" + body
    fields = {"WARC_Type": "response", "WARC_Record-ID": "<urn:uuid:1>", "WARC_Date": "2025-01-01T00:00:00Z"} | fields
    return b"WARC/1.1\r\n" + "".join(f"{k.replace('_', '-')}: {v}\r\n" for k, v in fields.items()).encode() + (
        f"Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n")


def test_derived_records_refer_to_their_source_and_state_their_digests():
    body = "<p>caf\xe9".encode("latin-1")
    stated = "sha1:" + hashlib.sha1(body).hexdigest()
    record = response(body, b"Content-Type: text/html; charset=latin-1\r\nX-Own: 1\r\n", WARC_Payload_Digest=stated)
    metadata, conversion = warc.derive(record)
    assert conversion["text"] == "café" and conversion["digest_verified"] is True
    for derived in (metadata, conversion):
        read = warc.Message.parse(derived["warc_record"])
        block = read.body[: int(read.get("Content-Length"))]
        assert read.get("WARC-Refers-To") == derived["refers_to"] == "<urn:uuid:1>"
        assert warc.digest_matches(read.get("WARC-Block-Digest"), block)
    assert b"http-x-own: 1" in metadata["warc_record"] and stated.encode() in metadata["warc_record"]
    assert warc.derive(record) == [metadata, conversion]


def test_chunked_bodies_and_what_is_no_response():
    chunked = b"4\r\n<p>a\r\n2;x\r\nbc\r\n0\r\n\r\n"
    assert warc.derive(response(chunked, b"Transfer-Encoding: chunked\r\n"))[1]["text"] == "abc"
    for record in (None, b"", b"junk", response(b"", WARC_Type="request"), b"WARC/1.1\r\n\r\n"):
        assert warc.derive(record) == []


def test_encoded_bodies_are_read_whole_or_give_no_conversion():
    raw = zlib.compressobj(wbits=-15)
    for encoding, body in {
        "gzip": gzip.compress(b"<p>one ") + gzip.compress(b"two"), "deflate": raw.compress(b"<p>one two") + raw.flush(),
        "x-gzip": b"<p>one two", "deflate, gzip": gzip.compress(zlib.compress(b"<p>one two")), "br": b"<p>one two",
    }.items():
        assert warc.derive(response(body, f"Content-Encoding: {encoding}\r\n".encode()))[1]["text"] == "one two"
    # made-up bytes in place of a compressed page
    metadata, = warc.derive(response(b"\x8b\x04\x80<p>x\x03", b"Content-Encoding: br\r\n"))
    assert metadata["record_type"] == "metadata" and b"Concurrent" not in metadata["warc_record"]


@pytest.mark.parametrize("charset", ["undefined", "idna", "unicode_escape", "punycode", "base64", "utf-7", "no-such", "rot13", "\xff"])
def test_no_stated_encoding_ends_the_job(charset):
    made = warc.derive(response("<p>a \\ud800 é".encode(), f"Content-Type: text/html; charset={charset}\r\n".encode("latin-1")))
    assert made[1]["text"] == "a \\ud800 é"


def test_responses_are_read_by_their_type():
    plain = b"one\r\n  a<b and c>d\n\nend"
    assert warc.derive(response(plain, b"Content-Type: text/plain\r\n"))[1]["text"] == "one\n  a<b and c>d\n\nend"
    assert warc.derive(response("<p>\u044f".encode("koi8-r"), b"Content-Type: text/html; charset=KOI8-R\r\n"))[1]["text"] == "\u044f"
    for kind in (b"image/png", b"application/pdf", b"application/octet-stream", b"text/css"):
        # made-up bytes in place of a file
        metadata, = warc.derive(response(b"\x89PNG\r\n\x1a\n<p>x", b"Content-Type: " + kind + b"\r\n"))
        assert metadata["record_type"] == "metadata"
