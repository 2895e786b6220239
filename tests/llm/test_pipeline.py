"""The stages of the corpus pipeline, one by one and in a row, on made-up texts."""

import random

import pytest

import corpus_pipeline

KIND = "doc_id long, text string, lang string, source string, n_chars long, found string, quality int, words string"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Documents in two invented languages with copies, junk, odd rows and columns named like the stages' own."""
    rng = random.Random(4)
    text = lambda parts: " ".join("".join(rng.choice(parts) for _ in range(rng.randrange(1, 4))) for _ in range(90))
    texts = [text(["the", "an", "ing"]) if i % 2 else text(["der", "ung", "eß"]) for i in range(40)]
    texts += [texts[0], texts[1] + " end", None, "", "12 34 56"] + [f"x{i}### $$$ %%% &&& {i}" for i in range(20)]
    rows = [(i, t, None if i == 5 else "en" if i % 2 else "de", f"s{i % 3}" if i % 7 else None, len(t or ""), f"f{i}", i, "w") for i, t in enumerate(texts)]
    root = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, KIND).repartition(3).write.parquet(f"{root}/documents.parquet")
    labels = [(i, int(i < 40), 0) for i in [*range(0, 40, 2), *range(45, 65, 2)]]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    return root


def by_id(table):
    return {r.doc_id: r.asDict() for r in table.collect()}


def test_filters_keep_clean_documents_and_their_columns(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    before = by_id(docs)
    good = corpus_pipeline.good_documents(spark, docs, folder)
    assert good.columns == docs.columns
    assert by_id(good) == {i: row for i, row in before.items() if i < 42}
    known = corpus_pipeline.documents_in_a_language(spark, docs, folder)
    assert known.columns == docs.columns
    assert by_id(known) == {i: row | {"lang": row["lang"] or "en"} for i, row in before.items() if i not in (42, 43, 44)}


def test_the_language_of_a_text_is_found_once(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    plan = corpus_pipeline.documents_in_a_language(spark, docs, folder)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_one_document_of_each_group_stays(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").where("doc_id < 42")
    kept = by_id(corpus_pipeline.distinct_documents(spark, docs, folder))
    assert kept == {i: row for i, row in by_id(docs).items() if i not in (40, 41)}


def test_mix_repeats_whole_rows(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").where("doc_id < 40")
    before, mixed = by_id(docs), corpus_pipeline.balanced_documents(spark, docs, folder)
    assert mixed.columns == docs.columns
    assert all(r.asDict() == before[r.doc_id] for r in mixed.collect())


def test_all_stages(spark, folder):
    rows = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in rows} <= set(range(40)) and len(rows) > 20
    assert all(r.decodes_to_text and r.n_tokens == len(r.ids) > 0 for r in rows)


def test_empty_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0
