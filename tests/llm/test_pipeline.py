"""The stages carry out their decisions and keep everything else."""

import pytest

import corpus_pipeline

# Invented documents; the credential is made up for this test.
ENGLISH = "the quick brown fox jumps over the lazy dog while seven other animals watch from behind the old fence"
ROWS = [
    (1, ENGLISH, "en", "a", 1),
    (2, ENGLISH.replace(" ", "  "), "en", "a", 1),
    (3, "1234 !!", "en", "a", 1),
    (4, None, None, None, None),
    (5, "a completely different line of words about ships and token=deadbeefdeadbeefdeadbeef99 at sea", None, "b", 1),
    (5, "a completely different line of words about ships and token=deadbeefdeadbeefdeadbeef99 at sea", None, "b", 1),
    (None, "one more short text without any number of its own", "en", "b", 1),
]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages_in_turn(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "")
        assert docs.columns == [c.split()[0] for c in SCHEMA.split(", ")]
        kept.append(sorted(str(r["doc_id"]) for r in docs.collect()))
    assert kept == [["1", "2", "5", "5", "None"], ["1", "5", "None"], ["1", "5", "None"], ["1", "5", "None"]]
    found = {r["doc_id"]: r for r in docs.collect()}
    assert found[5]["text"].endswith("ships and [secret] at sea") and found[5]["lang"] == "en"
    assert found[1]["text"] == ENGLISH and found[1]["n_chars"] == len(ENGLISH)
    packed = corpus_pipeline.pack_sequences(spark, docs, "")
    assert {r["doc_id"] for r in packed.collect()} == {1, 5, None}


def test_texts_stay_when_no_document_has_a_label(spark):
    docs = spark.createDataFrame([(i, text, None, source, n) for i, text, _, source, n in ROWS], SCHEMA)
    kept = corpus_pipeline.keep_known_languages(spark, docs, "").collect()
    assert sorted(str(r["doc_id"]) for r in kept) == ["1", "2", "5", "5", "None"]
    assert {r["lang"] for r in kept} == {None}


def test_columns_named_like_the_stages_own_stay(spark):
    extra = ["score", "lang_pred", "base_spans", "secret_spans", "document", "component_id", "keep_id"]
    docs = spark.createDataFrame(ROWS, SCHEMA).selectExpr("*", *[f"concat('own ', doc_id) as {name}" for name in extra])
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "")
        assert docs.columns == [c.split()[0] for c in SCHEMA.split(", ")] + extra
        for row in docs.collect():
            assert {row[name] for name in extra} == {row["doc_id"] and f"own {row['doc_id']}"}


@pytest.mark.parametrize("rows", [0, 1])
def test_small_tables(spark, rows, tmp_path):
    spark.createDataFrame(ROWS[:rows], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == rows
