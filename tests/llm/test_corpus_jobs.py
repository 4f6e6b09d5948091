"""Operators on DataFrames, with odd rows, against brute force."""

import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from segmint.llm import components, language, licenses, packing, quality, simhash, urls, vector_search

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, Kept string, row int"
TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), packing.TOKENIZER_FILE)

WORDS = {
    "en": "the house of green and river with that stone this under walking people thing while".split(),
    "fr": "le maison des verte est riviere avec que pierre cette dans marchant gens chose pendant".split(),
}


def made_up_documents() -> list[tuple]:
    """Made-up texts in two languages, with junk, copies, nulls and a repeated row."""
    pick = np.random.default_rng(5)
    rows = []
    for i in range(300):
        lang = "en" if i % 2 else "fr"
        words = [f"{a}{b}" if k % 3 else a for k, (a, b) in enumerate(zip(
            pick.choice(WORDS[lang], 120), pick.choice(WORDS[lang], 120)))]
        text = " ".join(words)
        rows.append((i, text, lang, f"s{i % 3}", len(text), "x", 1))
    junk = " ".join(f"{w}#$%" for w in rows[0][1].split())
    return rows + [
        (1000, rows[5][1], "en", "s0", 1, None, None), (1001, rows[5][1].upper(), "en", None, 1, None, None),
        (1002, junk, "fr", "s0", 1, None, None), (1003, None, None, None, None, None, None),
        (1004, "", "en", "s0", 0, None, None), (1005, "same words " * 100, "en", "s0", 1, None, None), rows[7]]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(made_up_documents(), DOCUMENTS)


@pytest.fixture(scope="module")
def no_documents(spark):
    return spark.createDataFrame([], DOCUMENTS)


def test_quality_keeps_usual_texts_and_their_columns(documents, no_documents):
    kept = quality.keep_usual_texts(documents)
    assert kept.schema == documents.schema
    ids = sorted(row.doc_id for row in kept.collect())
    assert ids == sorted([*range(300), 7, 1000, 1001])
    assert quality.keep_usual_texts(no_documents).count() == 0


def test_alike_junk_in_two_fifths_of_a_source_is_rejected(spark):
    clean = [row for row in made_up_documents()[:300] if row[2] == "en"]
    # made-up junk: the words of a clean text with symbols after each
    junk = [(1000 + i, " ".join(f"{w}#$%" for w in row[1].split()), *row[2:]) for i, row in enumerate(clean[:100])]
    documents = spark.createDataFrame([(*row[:3], "spammy", *row[4:]) for row in clean + junk], DOCUMENTS)
    assert sorted(row.doc_id for row in quality.keep_usual_texts(documents).collect()) == [row[0] for row in clean]


def test_a_page_of_repeated_short_lines_is_rejected(spark):
    rows = [row for row in made_up_documents()[:300] if row[2] == "en"]
    # a made-up page: a few long lines, and between them four times as many that repeat
    words = rows[0][1].split()
    long_lines = [" ".join(words[i : i + 12]) for i in range(0, 120, 12)]
    page = "\n".join(f"{line}\nReply\nShare\nReply\nShare" for line in long_lines)
    n_words, _, _, n_lines, n_dup_lines, n_repeat_words = quality.text_statistics(page.encode())
    assert n_dup_lines / n_lines < 0.86 and n_repeat_words / n_words < 0.5
    documents = spark.createDataFrame([*rows, (1000, page, *rows[0][2:])], DOCUMENTS)
    assert sorted(row.doc_id for row in quality.keep_usual_texts(documents).collect()) == [row[0] for row in rows]


def test_outliers_of_a_rare_language_are_rejected_and_its_usual_texts_kept(spark):
    rows = made_up_documents()[:300]
    # a made-up language of long words with few texts, and one of them with symbols throughout
    rare = [(1000 + i, " ".join(w * 4 for w in row[1].split()), "xx", *row[3:]) for i, row in enumerate(rows[:9])]
    junk = (2000, " ".join(f"{w}#$%" for w in rare[0][1].split()), *rare[0][2:])
    for others in (rows, []):
        kept = quality.keep_usual_texts(spark.createDataFrame([*others, *rare, junk], DOCUMENTS))
        assert sorted(row.doc_id for row in kept.collect()) == [row[0] for row in [*others, *rare]]


def test_languages_of_held_out_texts(documents, no_documents):
    model = language.learn_languages(documents.where("doc_id % 5 <> 0"))
    found = language.identify_languages(documents, model).where("doc_id < 300").collect()
    assert all(row.lang_pred == row.lang and 0 < row.score <= 1 and not row.rejected for row in found)
    odd = {row.doc_id: row for row in language.identify_languages(documents, model).where("doc_id > 1002").collect()}
    assert odd[1003].lang_pred == odd[1004].lang_pred == "und" and odd[1003].rejected
    nothing = language.learn_languages(no_documents)
    assert {row.lang_pred for row in language.identify_languages(documents, nothing).collect()} == {"und"}


def connected(links: list[tuple]) -> dict:
    """Smallest connected vertex, by depth-first search."""
    near = defaultdict(set)
    for a, b in links:
        near[a].add(b)
        near[b].add(a)
    found = {}
    for start in sorted(near):
        stack = [start] if start not in found else []
        while stack:
            if (vertex := stack.pop()) not in found:
                found[vertex] = start
                stack += near[vertex]
    return found


def test_components_of_chains_stars_and_random_links(spark):
    pick = np.random.default_rng(2)
    links = [(i, i + 1) for i in range(100, 140)] + [(500, i) for i in range(501, 560)]
    links += [(int(a), int(b)) for a, b in pick.integers(1000, 1200, (120, 2)) if a != b]
    found = components.connected_components(spark.createDataFrame([*links, (3, 3), (None, 4)], "a long, b long"))
    assert {row.vertex: row.component for row in found.collect()} == connected(links)
    assert found.count() == len(connected(links))


def brute_groups(fingerprints: list[int], limit: int) -> dict:
    links = [(i, j) for i in range(len(fingerprints)) for j in range(i)
             if (fingerprints[i] ^ fingerprints[j]).bit_count() <= limit]
    return {i: connected(links).get(i, i) for i in range(len(fingerprints))}


@pytest.mark.parametrize("block", [1000, 5])
def test_links_between_fingerprints_against_all_pairs(spark, monkeypatch, block):
    """With small blocks the crowded keys are dealt out."""
    monkeypatch.setattr(simhash, "BLOCK", block)
    pick, values = np.random.default_rng(3), []
    for centre in pick.integers(0, 1 << 62, 40).tolist():
        for _ in range(8):
            flips = pick.choice(64, pick.integers(0, 7), replace=False)
            values.append(centre ^ sum(1 << int(bit) for bit in flips))
    values = sorted(set(values))
    rows = spark.createDataFrame([(simhash._signed(v), i) for i, v in enumerate(values)], "fingerprint long, vertex long")
    for total in (len(values), 1e7, 1e10):  # few narrow parts, then wide ones with flipped bits
        parts = simhash.plan_parts(np.full((64, 64), total / 4) + np.eye(64) * total / 4, total, 4)
        found = components.connected_components(simhash.find_links(rows, parts, 4))
        groups = {row.vertex: row.component for row in found.collect()}
        assert {i: groups.get(i, i) for i in range(len(values))} == brute_groups(values, 4)


def test_one_row_of_every_group_stays(spark, documents, no_documents):
    rows = documents.where("doc_id < 20 OR doc_id IN (1000, 1001, 1003, 1004)").union(
        spark.createDataFrame([(None, "lost", None, None, None, None, None)] * 2, DOCUMENTS))
    kept = simhash.drop_near_duplicates(rows)
    assert kept.schema == rows.schema
    assert sorted((row.doc_id for row in kept.collect()), key=str) == sorted([*range(20), 1003, None, None], key=str)
    assert simhash.drop_near_duplicates(no_documents).count() == 0


def test_a_document_with_several_texts_links_the_copies_of_each(spark):
    one, other, third = (" ".join(f"{stem}{n}" for n in range(60)) for stem in ("ash", "birch", "cedar"))
    rows = spark.createDataFrame(
        [(3, one), (5, one), (5, other), (7, other), (8, third), (8, third), (None, third), (None, one)],
        "doc_id long, text string")
    groups = {(row.doc_id, row.component_id) for row in simhash.near_duplicate_groups(rows).collect()}
    assert groups == {(3, 3), (5, 3), (7, 3), (8, 8), (None, None)}
    kept = simhash.drop_near_duplicates(rows).collect()
    assert sorted((row.doc_id or 0, row.text) for row in kept) == sorted([(0, third), (0, one), (3, one), (8, third)])


def test_nearest_vectors_against_all_pairs(spark):
    pick = np.random.default_rng(4)
    vectors = pick.normal(0, 0.3, (400, 20)).round(1)
    vectors[50:80] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, []), (902, [None] * 20), (903, [float("nan")] * 20), (904, [float("inf")] * 20),
           (None, [9.0] * 20), (910, [9.0] * 3)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = defaultdict(list)
    for row in vector_search.nearest_vectors(df, F.col("vec_id") % 10 == 0, group_size=30).collect():
        found[row.query_id].append((row["rank"], row.vec_id, row.score))
    whole = np.floor(1024 * vectors).astype(np.int64)
    assert set(found) == set(range(0, 400, 10))
    for query, best in found.items():
        scores = whole @ whole[query]
        order = [int(i) for i in np.lexsort((np.arange(400), -scores)) if i != query][:10]
        assert sorted(best) == [(k + 1, i, int(scores[i])) for k, i in enumerate(order)]
    assert vector_search.nearest_vectors(df.limit(0), F.lit(True)).count() == 0


def test_urls_by_rule_and_by_looks(spark):
    cases = {
        None: ("", "", None), "no scheme": ("", "", None), "http://A.Example.NET/en/x?y": ("a.example.net", "/en/x", "example.net/en/"),
        "http://b.net/": ("b.net", "/", "net/"), "http://b.net?x": ("b.net", "", None), "http://badexample.com/de/": ("badexample.com", "/de/", None),
        "x://example.com/de/1#a://b": ("example.com", "/de/1", "example.com/de/"), "ftp://org/fr/": ("org", "/fr/", "org/fr/"),
    }
    many = [f"https://{'casino-x' if i % 4 == 0 else f'site{i % 9}'}.example.com/en/{i}" for i in range(400)]
    df = spark.createDataFrame([(url, "x") for url in [*cases, *many]], "url string, host string")
    model = urls.train_url_model(urls.label_by_words(df))
    found = {row.url: row for row in urls.judge_urls(df, model).collect()}
    for url, expected in cases.items():
        assert (found[url].host, found[url].path, found[url].rule) == expected
    assert all((found[url].verdict == "block") == ("casino" in url) for url in many)
    alike = urls.train_url_model(df.limit(0).selectExpr("url", "true AS blocked"))
    assert urls.judge_urls(df, alike).where("rule IS NULL AND verdict <> 'allow'").count() == 0


def test_every_labelled_site_counts_beyond_the_sample(spark):
    # sites that look alike and have five made-up labels each; one site in three is unwanted
    labelled = spark.range(15_000).selectExpr(
        "concat('https://www.s', substring(md5(string(id % 3000)), 1, 8), '.com/', 10000 + id) AS url", "id % 3 = 0 AS blocked")
    model = urls.train_url_model(labelled, sample_urls=1500)
    new = labelled.selectExpr("concat(url, '1') AS url", "blocked").distinct()
    wrong = urls.judge_urls(new, model).where("blocked <> (verdict = 'block')")
    assert wrong.count() == 0


def test_packed_pieces_carry_the_columns_and_license_rows_too(documents, no_documents):
    pieces = packing.pack_documents(documents, TOKENIZER)
    assert pieces.columns[:5] == ["doc_id", "lang", "source", "n_chars", "Kept"]
    sizes = pieces.groupBy("doc_id").agg(F.sum("length").alias("n"), F.max("doc_tokens").alias("m"), F.count("*"))
    assert sizes.where("n <> m AND doc_id <> 7").count() == 0
    assert sizes.where("doc_id IN (1003, 1004) AND n = 1").count() == 2
    assert packing.pack_documents(no_documents, TOKENIZER).count() == 0
    assert licenses.scan_licenses(documents).count() == licenses.scan_licenses(no_documents).count() == 0


def test_pipeline_stages_keep_the_columns_and_clean_documents(spark, documents):
    rows = documents
    for name, stage in corpus_pipeline.STAGES[:-1]:
        rows = stage(spark, rows, "")
        assert rows.schema == documents.schema
    assert sorted(row.doc_id for row in rows.collect()) == list(range(300))
    packed = corpus_pipeline.packing(spark, rows, "")
    assert packed.select("doc_id").distinct().count() == 300
