"""Each stage of the corpus pipeline on small made-up documents, whose columns
have the names that the stages use themselves."""

import random

import pytest

import corpus_pipeline as pipeline
from socialspark.session import cut_lineage

SCHEMA = "doc_id long, text string, lang string, source string, score string, rejected int, document string, lang_pred string"
WORDS = {"en": "the house and a river of many trees with their old stone bridges".split(),
         "de": "das haus und ein fluss mit vielen bäumen über alte steinerne brücken".split()}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    pick = random.Random(2)
    rows = []
    for i in range(80):
        lang = pick.choice(["en", "de"])
        text = " ".join(pick.choices(WORDS[lang], k=60))
        if i % 8 == 0:
            text += " vile filthy scum" * 6  # stands for toxic text
        rows.append((i, text, lang, f"s{i % 5}", "kept", 1, "kept", None))
    body = rows[1][1]
    rows += [(100, body.replace(" ", "  "), "en", "s0", "kept", 1, "kept", None),  # a copy but for white space
             (101, body + " end", "en", "s1", "kept", 1, "kept", None),  # a near copy
             (102, None, None, None, None, None, None, None), (103, "123 456", "en", "s1", "kept", 1, "kept", None),
             rows[2], rows[2]]
    path = tmp_path_factory.mktemp("corpus")
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 8 == 0)) for i in range(80)], "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")
    return str(path)


def test_every_stage(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    original = {tuple(r) for r in docs.collect()}
    toxic = {i for i in range(80) if i % 8 == 0}
    kept = {}
    for name, stage in pipeline.STAGES:
        columns = docs.columns
        docs = cut_lineage(stage(spark, docs, folder))
        kept[name] = [r.doc_id for r in docs.select("doc_id").collect()]
        if name != "packing":
            assert docs.columns == columns and {tuple(r) for r in docs.collect()} <= original
    assert set(kept["language"]) == {*range(80), 100, 101}  # no text, or no letters: no language
    assert set(kept["toxicity"]) == {*range(80), 100, 101} - toxic
    assert sorted(kept["exact duplicates"]) == sorted({*range(80), 100, 101} - toxic - {1})  # the longer copy stays
    assert len(kept["near duplicates"]) == len(set(kept["near duplicates"])) == 80 - len(toxic)
    assert set(kept["packing"]) == set(kept["near duplicates"])
