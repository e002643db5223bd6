"""Every stage of the corpus pipeline on rows with null and repeated ids."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from riskloom.llm.secret_ownership import REDACTED
from riskloom.llm.stored_tables import stored, with_row_keys

PICK = random.Random(8)
#: Random words, made up for the test.
TEXTS = [" ".join("".join(PICK.choices("aeinorst", k=6)) for _ in range(40)) for _ in range(5)]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def table(spark, rows):
    return spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in rows], SCHEMA)


def result(stage, spark, docs, folder=""):
    found = stage(spark, docs, folder)
    assert found.columns == docs.columns
    return sorted(((r.doc_id, r.text) for r in found.collect()), key=str)


@pytest.mark.parametrize("keep", [lambda x: x, stored])
def test_row_keys_differ(spark, keep):
    docs = keep(table(spark, [(None, "a"), (1, "a"), (1, "a")]).repartition(3))
    first, again = ({(r.k, r.doc_id) for r in with_row_keys(docs, "k").collect()} for _ in range(2))
    assert len({k for k, _ in first}) == 3 and (keep is not stored or first == again)


def test_quality_judges_each_row(spark):
    rows = [(None, TEXTS[0]), (None, "bad"), (1, TEXTS[1]), (1, "bad"), (2, TEXTS[2])]
    expected = [(None, TEXTS[0]), (1, TEXTS[1]), (2, TEXTS[2])]
    assert result(corpus_pipeline.keep_good_quality, spark, table(spark, rows)) == sorted(expected, key=str)


def test_different_texts_of_one_id_are_no_duplicates(spark):
    rows = [(None, TEXTS[0]), (None, TEXTS[0]), (1, TEXTS[1]), (1, TEXTS[2]), (1, TEXTS[2]), (None, TEXTS[3]), (3, TEXTS[3]), (2, TEXTS[3])]
    expected = [(None, TEXTS[0]), (1, TEXTS[1]), (1, TEXTS[2]), (2, TEXTS[3])]
    assert result(corpus_pipeline.keep_one_of_each_class, spark, table(spark, rows)) == sorted(expected, key=str)


def test_contamination_is_judged_for_each_row(spark, tmp_path):
    spark.createDataFrame([(1, TEXTS[4])], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [(None, TEXTS[0]), (None, TEXTS[4]), (1, TEXTS[1]), (1, TEXTS[4])]
    found = result(corpus_pipeline.drop_contaminated, spark, table(spark, rows), str(tmp_path))
    assert found == sorted([(None, TEXTS[0]), (1, TEXTS[1])], key=str)


def test_secrets_of_each_row_are_redacted(spark):
    # Made up for the test: none of these credentials opens anything.
    secrets = ["AKIA" + letter * 16 for letter in "QRST"]
    rows = [(None, f"a {secrets[0]}"), (None, "plain"), (1, f"bcd {secrets[1]} e"), (1, f"{secrets[2]} f"), (2, secrets[3])]
    expected = [(None, f"a {REDACTED}"), (None, "plain"), (1, f"bcd {REDACTED} e"), (1, f"{REDACTED} f"), (2, REDACTED)]
    assert result(corpus_pipeline.redact_live_secrets, spark, table(spark, rows)) == sorted(expected, key=str)


def test_each_row_is_packed(spark):
    rows = [(None, "a"), (None, "a"), (1, "a"), (1, "a b c")]
    found = corpus_pipeline.pack(spark, table(spark, rows), "").where("start = 0").collect()
    assert sorted(str(r.doc_id) for r in found) == ["1", "1", "None", "None"]
