"""Small made-up tables against plain computations: odd rows, ties, copies and clashing column names."""

import os
import random
import sys
import time
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F

from scorebook.llm import class_model, fingerprints, languages, license_templates, licenses, mixing, pieces, quality, simhash, url_filters, vectors

DOCS = "doc_id long, text string, lang string, source string, score int"


@pytest.fixture(scope="module")
def docs(spark):
    """Texts of random syllables, with exact and near copies, a null, an empty and a very long one."""
    rng = random.Random(3)
    words = lambda n, parts: " ".join("".join(rng.choice(parts) for _ in range(rng.randrange(1, 4))) for _ in range(n))
    rows = [(i, words(80, ["the", "an", "ing"]) if i % 2 else words(80, ["der", "ung", "ß"]), "en" if i % 2 else "de", f"s{i % 3}", i) for i in range(30)]
    rows += [(40, rows[0][1], "de", None, 1), (40, rows[0][1], "de", None, 1), (41, rows[1][1].upper(), None, "s1", 1), (42, None, None, None, None),
             (43, "", "en", "s0", 0), (44, " \n\t", "en", "s0", 0), (45, "12 34", "en", "s0", 0), (46, words(20_000, ["the", "an"]), "en", "s2", 0)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


def _shingles(text, n):
    w = (text or "").split()
    return {tuple(w[i:i + n]) for i in range(max(1, len(w) - n + 1))} if w else set()


def test_fingerprints_estimate_resemblance_and_merge(spark, docs):
    marked = docs.select("doc_id", "text", fingerprints.fingerprint(F.col("text")).alias("f"))
    rows = marked.select("*", fingerprints.distinct_shingles(F.col("f")).alias("n"), fingerprints.resemblance(F.col("f"), F.col("f")).alias("self")).collect()
    for r in rows:
        true = len(_shingles(r.text, 5))
        assert r.self == 1 and abs(r.n - true) <= 0.3 * true and (r.f == "") == (true == 0)
    whole = fingerprints.merge_fingerprints(marked.withColumn("all", F.lit(1)), "all", "f").first().fingerprint
    assert whole == "".join(sorted({r.f[i:i + 16] for r in rows for i in range(0, len(r.f), 16)})[:fingerprints.SIZE])


def test_keys_of_close_fingerprints_are_not_broadcast(spark):
    """A short table of fingerprints has very many keys, too many to send to every task whole."""
    few = spark.createDataFrame([(0,), (7,), (255,)], "fingerprint long")
    pairs = simhash.close_fingerprints(few)
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
    assert [tuple(r) for r in pairs.collect()] == [(0, 7)]


def test_simhash_bits_and_groups(docs):
    rows = simhash.near_duplicates(docs).collect()
    texts = dict(docs.select("doc_id", "text").collect())
    for r in rows:
        w = (texts[r.doc_id] or "").lower().replace("ẞ", "ß").split() if r.doc_id != 46 else None
        if w is None:
            continue
        h = [xxhash.xxh64_intdigest(" ".join(w[i:i + 3]), 42) for i in range(max(1, len(w) - 2))] if w else []
        assert r.fingerprint % 2**64 == sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))
    bits = [r.fingerprint % 2**64 for r in rows]
    groups = [{i} for i in range(len(rows))]
    for i in range(len(rows)):
        for j in range(i):
            if (bits[i] ^ bits[j]).bit_count() <= 3 and groups[i] is not groups[j]:
                groups[i] |= groups[j]
                for k in groups[i]:
                    groups[k] = groups[i]
    assert [r.component_id for r in rows] == [min(rows[k].doc_id for k in groups[i]) for i in range(len(rows))]
    assert simhash.without_near_duplicates(docs).count() == len({r.component_id for r in rows})


def test_close_codewords_meet_after_any_single_error():
    words = np.random.default_rng(0).integers(0, 1 << 23, 2_000)
    for bit in range(23):
        assert (simhash.close_codewords(words) == simhash.close_codewords(words ^ (1 << bit))[:, :1]).any(axis=1).all()


def test_linked_vectors(spark):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(60, 16))
    all_vectors = [*base.tolist(), *(base[:30] + 0.05 * rng.normal(size=(30, 16))).tolist(), base[0].tolist(), (base[1] * 7).tolist()]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15, [], [1.0, 2.0]]
    rows = [(i, v, i) for i, v in enumerate(all_vectors + odd)]
    out = vectors.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, cell int"), cell_size=20, margin=0.224)
    unit = np.array(all_vectors) / np.linalg.norm(all_vectors, axis=1)[:, None]
    links = ((unit @ unit.T) >= 0.9).sum(axis=1) - 1
    found = {r.vec_id: r for r in out.collect()}
    assert len(found) == len(rows)
    assert [found[i].n_links for i in range(len(rows))] == [*links.tolist(), *[0] * len(odd)]
    assert found[30 + 30].component_id == 0 and found[90].component_id == 0 and found[95].kept


def test_links_across_cell_borders_are_found_by_default(spark):
    rng = np.random.default_rng(2)
    unit = rng.normal(size=(300, 3))
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    out = vectors.near_duplicate_vectors(spark.createDataFrame(list(enumerate(unit.tolist())), "vec_id long, embedding array<double>"), cell_size=20)
    assert [r.n_links for r in out.orderBy("vec_id").collect()] == (((unit @ unit.T) >= 0.9).sum(axis=1) - 1).tolist()


def test_mix_fills_targets(spark, docs):
    sized = mixing.mix_sizes(docs)
    plan = mixing.plan_mix(sized, mixing.cyclic_weights(sized))
    rows = mixing.with_copies(sized, plan, "id").collect()
    assert [tuple(r) for r in sorted(rows, key=str)] == [tuple(r) for r in sorted(mixing.with_copies(sized, plan, "id").collect(), key=str)]
    assert all(0 <= r.copies <= 3 for r in rows)
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert own[0].target <= 3 * own[0].source_size + 1e-6
        assert abs(sum(r.copies * r.size for r in own) - own[0].target) <= max(r.size for r in own)
    assert abs(sum({r.source: r.target for r in rows}.values()) - sum(r.size for r in rows)) < 1e-3
    assert mixing.mixed_documents(docs, plan).count() == sum(r.copies for r in rows)


def test_languages_and_quality(spark, docs):
    prototypes = languages.learn_prototypes(docs.where("doc_id < 20"))
    found = {r.doc_id: r.l for r in docs.select("doc_id", languages.identify_language(F.col("text"), prototypes).alias("l")).collect()}
    assert all(found[i].lang == ("en" if i % 2 else "de") for i in range(20, 30))
    assert all(found[i].lang == "und" and found[i].score == 0 for i in (42, 43, 44, 45))
    bad = spark.createDataFrame([(100 + i, f"x{i}### $$$ %%% &&& {i}", "en", "s0", 0) for i in range(20)], DOCS)
    both = docs.where("doc_id < 30").unionByName(bad)
    labels = both.select("doc_id", (F.col("doc_id") < 100).cast("int").alias("quality")).where("doc_id % 2 = 0")
    model = quality.learn_quality(both, labels)
    assert all((r.quality >= quality.ACCEPTED) == (r.doc_id < 100) for r in quality.with_quality(both, model).collect())
    assert quality.with_quality(docs.where("text is null"), model).first().quality < 0.01


def test_pieces_equal_the_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoder, library = pieces.PrefixEncoder(pieces.read_model(path)), sentencepiece.SentencePieceProcessor(model_file=path)
    rng = random.Random(5)
    texts = ["".join(rng.choice("aabtheerin  \n\t▁<>/0x12.,ß한😀\x00") for _ in range(rng.randrange(80))) for _ in range(3_000)]
    for text in [*texts, "", " ", "a" * 3_000, "<s></s><0x0A>", " " * 100]:
        assert np.frombuffer(encoder.encode(text), "<i4").tolist() == library.encode(text, add_eos=True)


def test_ids_leave_a_task_in_small_parts():
    encoder = pieces.PrefixEncoder(pieces.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))
    texts = ["some words " * 1_000] * 300 + [None]
    parts = list(pieces.id_lists(pa.array(texts), encoder))
    assert len(parts) > 3 and max(map(len, parts)) * len(texts[0]) <= 1 << 20
    assert [x for p in parts for x in p.to_pylist()] == [np.frombuffer(encoder.encode(t), "<i4").tolist() for t in texts]


def test_class_probabilities(docs):
    model = class_model.learn_classes(docs, classes=4)
    rows = class_model.score_texts(docs, model).collect()
    assert len(rows) == docs.count() and all(r.n_known == r.n_tokens for r in rows)
    assert sum(r.score for r in rows) > sum(r.base_score for r in rows)
    assert np.allclose((10 ** model.log_after).sum(axis=1), 1) and model.tokens == sum(r.n_tokens for r in rows)
    few = {k: getattr(model, k)[:5] for k in ("frequent", "frequent_counts", "frequent_classes")}
    joined = class_model.score_texts(docs, replace(model, **few)).collect()
    key = lambda r: (r.doc_id, r.n_tokens)
    assert np.allclose([r[2:] for r in sorted(rows, key=key)], [r[2:] for r in sorted(joined, key=key)])


def test_texts_are_encoded_once_to_be_decoded(spark):
    model = pieces.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    encoded = spark.createDataFrame([("one two",), (None,)], "text string").select("text", pieces.encode_pieces(F.col("text"), model).alias("ids"))
    decoded = encoded.select("text", F.size("ids").alias("n"), pieces.decode_pieces(F.col("ids"), model).alias("again"))
    assert decoded._jdf.queryExecution().executedPlan().toString().count("encode(text") == 1
    assert [r.again for r in decoded.collect()] == ["one two", ""]


def test_encoders_remember_words_in_little_memory():
    encoder = pieces.PrefixEncoder(pieces.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))
    for start in range(0, 400_000, 10_000):
        encoder.encode(" ".join(f"w{i}" for i in range(start, start + 10_000)))  # made-up words
    held = [part for words in (encoder._words, encoder._words._older) for entry in words.items() for part in entry]
    assert sum(map(sys.getsizeof, held)) < 20 << 20


def test_counting_words_is_faster_than_finding_them():
    rng = random.Random(3)
    # Made-up words.
    texts = pa.array([" ".join(f"w{rng.randrange(50_000)}" for _ in range(500)) for _ in range(1_000)])
    begun = time.process_time()
    hashes, endings, _ = class_model._tokens(texts)
    found = time.process_time()
    counted = pa.Table.from_batches(class_model.word_counts(iter([pa.record_batch([texts], ["text"])])))
    assert time.process_time() - found < 4 * (found - begun)
    ending_of, n = dict(zip(hashes.view(np.int64).tolist(), endings.tolist(), strict=True)), Counter(hashes.view(np.int64).tolist())
    assert sorted(zip(*(c.to_pylist() for c in counted.columns), strict=True)) == sorted((word, ending_of[word], n[word]) for word in n)


def test_coded_texts_have_short_rows(spark):
    texts = spark.createDataFrame([(f"a b x{i} " * 20,) for i in range(1_000)], "text string").coalesce(1)
    words = np.sort(class_model._tokens(pa.array(["a b"]))[0])
    rows = class_model.CodedTexts(texts, words).table.collect()
    sizes = [len(r["codes"]) for r in rows]
    assert sum(sizes) == 61_000 and max(sizes) < class_model._ROW_CODES + 61
    assert all(sum(c >= len(words) for c in r["codes"]) == len(r["others"]) and r["codes"][-1] == 0 for r in rows)


def test_every_training_word_is_clustered_by_its_neighbours(spark, monkeypatch):
    monkeypatch.setattr(class_model, "UNIT_WORDS", 4)
    rng = random.Random(7)
    # Made-up words: the two kinds take turns and share all their endings.
    texts = [" ".join(f"{kind}{rng.randrange(40)}xyz" for _ in range(30) for kind in "ab") for _ in range(60)]
    model = class_model.learn_classes(spark.createDataFrame([(t,) for t in texts], "text string"), classes=3, frequent=10)
    of = {r["word"]: r["class"] for r in model.vocabulary.collect()}
    hashes = {kind: class_model._tokens(pa.array([" ".join(f"{kind}{i}xyz" for i in range(40))]))[0][:-1].view(np.int64) for kind in "ab"}
    first, second = ({of[h] for h in hashes[kind].tolist()} for kind in "ab")
    assert not first & second


def test_licenses(spark):
    notice = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
    rows = [(1, "é one\nreleased under the mit license. two", 0), (2, f"x {notice} y {notice}", 0), (3, None, 0), (4, "", 0), (5, "released under the terms of the license", 0)]
    found = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string, license int")).collect()
    assert sorted((r.doc_id, r.license) for r in found) == [(1, "MIT"), (2, "ISC"), (2, "ISC")]
    assert all(rows[r.doc_id - 1][1][r.start:r.end] == r.match for r in found)


def test_whole_licenses_and_close_notices_get_their_own_name(spark):
    agpl = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published "
            "by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.")
    texts = [("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."), ("AGPL-3.0-or-later", agpl),
             ("GPL-2.0-or-later", agpl.replace("Affero ", "").replace("version 3", "version 2")),
             *[(name, text) for name, text in license_templates.TEMPLATES if len(text.split()) > 100]]
    assert {"AGPL-3.0", "GPL-3.0", "LGPL-2.1", "CC0-1.0", "Unlicense", "BSD-2-Clause", "BSD-3-Clause"} <= {name for name, _ in texts}
    found = licenses.scan_licenses(spark.createDataFrame([(i, f"before {t} after") for i, (_, t) in enumerate(texts)], "doc_id long, text string")).collect()
    # Some texts end with a notice to copy, so the longest match is the text itself.
    longest = {r.doc_id: r.license for r in sorted(found, key=lambda r: r.end - r.start)}
    assert [longest.get(i) for i in range(len(texts))] == [name for name, _ in texts]
    assert sum(r.doc_id < 3 for r in found) == 3
    twice = spark.createDataFrame([(1, 2 * (dict(texts)["MIT"] + "\n"))], "doc_id long, text string")
    assert [r.license for r in licenses.scan_licenses(twice).collect()] == ["MIT", "MIT"]


def test_url_filters(spark):
    rules = spark.createDataFrame([("com", "/", "allow"), ("a.com", "/x", "block"), ("www.a.com", "/x", "allow"), (None, "/", "block")], "host string, path string, verdict string")
    urls = ["http://A.com/xy?q", "https://www.a.com/x", "http://b.a.com/", "http://a.com", "http://ba.com/x", "a.com/x", None, "", "http://a.com/xy?q"]
    rows = url_filters.filter_urls(spark.createDataFrame([(i, u, "r") for i, u in enumerate(urls)], "id int, url string, rule string"), rules).orderBy("id").collect()
    assert [r.rule for r in rows] == ["a.com/x", "www.a.com/x", "com/", None, "com/", None, None, None, "a.com/x"]
    assert [r.verdict for r in rows] == ["block", "allow", "allow", "allow", "allow", "allow", "allow", "allow", "block"]


def test_a_host_with_very_many_labels(spark):
    rules = spark.createDataFrame([("a.com", "/", "block")], "host string, path string, verdict string")
    urls = spark.createDataFrame([(f"http://{'a.' * 60_000}com/x",)], "url string")
    assert url_filters.filter_urls(urls, rules).first().rule == "a.com/"


def test_number_signs_are_no_letters(spark, docs):
    prototypes = languages.learn_prototypes(docs)
    texts = spark.createDataFrame([("5 ½",), ("²",), ("Ⅷ 3",), ("the ½",)], "text string")
    assert [r.found.lang for r in texts.select(languages.identify_language(F.col("text"), prototypes).alias("found")).collect()] == ["und", "und", "und", "en"]


def test_vectors_of_every_length_are_compared(spark):
    rng = np.random.default_rng(4)
    rows = [(i, (rng.normal(size=3 + i % 3)).tolist()) for i in range(240)]
    rows += [(240 + i, (np.array(v) * 2).tolist()) for i, v in rows[:90]]
    unit = [np.array(v) / np.linalg.norm(v) for _, v in rows]
    links = [sum(len(a) == len(b) and a @ b >= 0.9 for b in unit) - 1 for a in unit]
    for cell_size in (20, 6_000):
        found = vectors.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), cell_size=cell_size).orderBy("vec_id").collect()
        assert [r.n_links for r in found] == links


@pytest.mark.parametrize("job", [
    lambda d: simhash.near_duplicates(d), lambda d: class_model.score_texts(d, class_model.learn_classes(d)), lambda d: licenses.scan_licenses(d),
    lambda d: mixing.with_copies(d, mixing.plan_mix(mixing.mix_sizes(d), mixing.cyclic_weights(d))),
    lambda d: quality.with_quality(d, quality.learn_quality(d, d.selectExpr("doc_id", "1 as quality"))),
    lambda d: vectors.near_duplicate_vectors(d.selectExpr("doc_id as vec_id", "array(1.0D) as embedding")),
])
def test_empty_tables(docs, job):
    assert job(docs.limit(0)).count() == 0


def test_class_pairs_are_those_of_the_texts(spark, docs, monkeypatch):
    monkeypatch.setattr(class_model, "UNIT_WORDS", 8)
    for frequent in (40, 100_000):
        model = class_model.learn_classes(docs, classes=5, frequent=frequent, rounds=2)
        of = {r["word"]: r["class"] for r in model.vocabulary.collect()}
        counts = {r["word"]: r["n"] for r in model.vocabulary.collect()}
        hashes = [class_model._tokens(pa.array([r.text], pa.string()))[0].view(np.int64).tolist() for r in docs.select("text").collect()]
        seen = np.zeros(5)
        for h in sum(hashes, []):
            seen[of[h]] += 1
        assert np.array_equal(model.class_tokens, seen) and sum(counts.values()) == seen.sum() == model.tokens
    # With every word at hand in the tasks, the transitions are exact too.
    pairs = np.zeros((5, 5))
    for text in hashes:
        for before, after in zip([0, *text], text):
            pairs[of[before], of[after]] += 1
    overall = (seen + 0.5) / (seen + 0.5).sum()
    assert np.allclose(10 ** model.log_after, (pairs + 5 * overall) / (pairs.sum(axis=1, keepdims=True) + 5))
