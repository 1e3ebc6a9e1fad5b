"""The corpus stages on small made-up tables: what each removes, what it keeps, and rows with gaps."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from tests.llm.test_training_data import made_up_text

#: The columns of ``documents`` and some with names that the operators use.
SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, score string, ambiguous string, n_lines string, "
          "lines string, keep_words string, kept string, component_id string")
ITEM = "zero one two three four five six seven eight nine ten eleven"
SHARED = "this line stands in three documents"


def documents(spark, rows):
    return spark.createDataFrame([(i, t, lang, None, None if t is None else len(t), *"abcdefg") for i, t, lang in rows], SCHEMA)


@pytest.fixture(scope="module")
def tables(spark, scratch):
    rng = random.Random(8)
    copied = made_up_text(rng, 200)
    rows = [(i, f"{made_up_text(rng, 80)}\n{SHARED}" if i < 3 else made_up_text(rng, 80), "xx") for i in range(20)]
    rows += [(30, copied, "xx"), (31, copied + " more", None), (40, f"{made_up_text(rng, 500)} {ITEM} {made_up_text(rng, 20)}", "xx"),
             (50, None, "xx"), (51, "", None), (52, "12 34", "xx"), (None, made_up_text(rng, 90), None), (19, made_up_text(rng, 70), "xx")]
    rows.append(rows[5])
    folder = f"{scratch}/corpus"
    documents(spark, rows).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_stages_remove_what_they_should_and_keep_the_rest(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    gone = {"language identification": [50, 51, 52], "line deduplication": [], "near-duplicate removal": [5, 31], "benchmark decontamination": [40]}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, tables).cache()
        assert result.columns == docs.columns
        before, after = (sorted(str(r.doc_id) for r in x.collect()) for x in (docs, result))
        for i in gone[name]:
            before.remove(str(i))
        assert after == before, name
        assert {tuple(r[5:]) for r in result.collect()} == {tuple("abcdefg")}
        docs = result
    texts = {r.doc_id: r for r in docs.collect()}
    assert [SHARED in texts[i].text for i in range(3)] == [False, False, True]
    assert all(r.n_chars == len(r.text) for r in texts.values())


def test_a_run_packs_what_the_stages_keep(spark, tables):
    packed = corpus_pipeline.run(spark, tables)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == {*range(20), 30, None}


def test_stages_take_an_empty_table(spark, tables):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, documents(spark, []), tables).isEmpty()
