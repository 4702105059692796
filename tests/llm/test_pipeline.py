"""Every stage of the corpus pipeline, and all of them in turn, on a small corpus made up for the tests."""

import os

import numpy as np
import pytest

import corpus_pipeline
from slipcast.llm import byte_bpe, queries
from tests.llm.made_up import prose

SCHEMA = "doc_id long, text string, lang string, n_chars long, keep string, __keep long, __doc int, n_lines string, component_id long, id long"
SHARED = "This line stands in many of the documents, word for word."
PASSAGE = "a benchmark asks which river runs past the mill of the third miller"


def corpus():
    good = {i: prose(i, 150) for i in range(40)}
    good |= {50 + i: f"{prose(100 + i, 80)}\n{SHARED}\n{prose(200 + i, 80)}" for i in range(4)}
    good |= {60: good[0], 61: good[1] + " end", 62: f"{prose(300, 90)} {PASSAGE} {prose(301, 90)}", 63: prose(302, 9000)}
    junk = {70 + i: "$$ >> ## 000 !!! @@ || " * (20 + i) for i in range(20)}
    return good | junk


@pytest.fixture()
def folder(spark, scratch):
    texts = corpus()
    rows = [(i, t, "en", len(t), "x", 1, 2, "y", 3, 4) for i, t in texts.items()]
    # Odd rows: a null and empty texts, a document delivered twice, and one without an id.
    rows += [(90, None, None, None, *rows[0][4:]), (91, "", "en", 0, *rows[0][4:]), (92, "", "en", 0, *rows[0][4:]), rows[5], (None, texts[7], "en", 1, *rows[0][4:])]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, int(i < 70), 0) for i in texts], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([("q1", PASSAGE), ("q2", None), ("q3", "not in any of the documents at all, so it finds nothing")], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    return scratch


def test_every_stage_takes_effect_and_keeps_the_columns(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, folder)
        assert out.schema.simpleString() == docs.schema.simpleString(), name
        left[name] = [(r.doc_id, r.text) for r in out.collect()]
    texts = corpus()
    ids = {name: [i for i, _ in rows if i is not None] for name, rows in left.items()}
    assert set(range(40)) <= set(ids["quality"]) and not set(ids["quality"]) & set(range(70, 90))
    assert sorted(ids["line_dedup"]) == sorted([*texts, 5, 90, 91, 92])
    assert {i for i, t in left["line_dedup"] if SHARED in (t or "")} == {53} and dict(left["line_dedup"])[90] is None
    assert not set(ids["near_duplicates"]) & {60, 61} and ids["near_duplicates"].count(5) == 1 and {0, 1, 90, 91, 92} <= set(ids["near_duplicates"])
    assert set(texts) - set(ids["decontamination"]) == {62} and ids["decontamination"].count(5) == 2
    assert all(any(i is None for i, _ in rows) for rows in left.values())


def test_run_encodes_what_all_stages_keep(spark, folder):
    rows = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert set(range(2, 40)) <= set(rows) and not set(rows) & {60, 61, 62, *range(70, 90)}
    with open(os.path.join(os.environ["TOKENIZER_DIR"], queries.BYTE_RANKS), "rb") as f:
        coder = byte_bpe.encoding(f.read())
    decoded = coder.decode(np.frombuffer(rows[51].ids, "<u4").tolist())
    assert decoded == corpus()[51].replace(f"\n{SHARED}", "") and rows[51].n_tokens == len(rows[51].ids) // 4


def test_an_empty_corpus_passes_every_stage(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0, name
