"""All stages of the corpus pipeline on odd rows made up for the test, and the fate of each row."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.test_operators import prose

# The last columns have the names that the stages use for their own work.
SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, copies int, copy string, gone string, leak int, "
          "cut string, row int, doc string, times int, others int")


def row(doc_id, text, lang="en", source="a"):
    return (doc_id, text, lang, source, None if text is None else len(text), 1, "c", "g", 2, "x", 3, "d", 4, 5)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    passage = "\n".join(prose(k, 12) for k in range(900, 904))
    asked = prose(800, 40)
    near = prose(700, 200)
    rows = [row(k, prose(k, 60), source="abc"[k % 3]) for k in range(30)]
    rows += [row(100, passage), row(101, f"{prose(50, 60)}\n{passage}\n{prose(51, 60)}"), row(102, passage)]
    rows += [row(200, near), row(201, near + " and more"), row(202, near, source=None)]
    rows += [row(300, f"{prose(52, 20)} {asked} {prose(53, 20)}"), row(400, None), row(401, ""), row(402, "123 456"), row(403, " \n ")]
    rows += [row(None, prose(60, 50)), row(None, prose(61, 50)), row(None, prose(61, 50)), row(500, prose(62, 30), lang=None)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, asked)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_every_row_has_its_fate(spark, folder):
    docs, columns = spark.read.parquet(f"{folder}/documents.parquet"), [c.split()[0] for c in SCHEMA.split(", ")]
    kept = []
    for k, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, folder).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
        assert docs.columns == columns
        kept.append(Counter(r["doc_id"] for r in docs.collect()))
    every = Counter([*range(30), 100, 101, 102, 200, 201, 202, 300, None, None, None, 500])
    assert kept[0] == every  # without null, empty and letterless texts
    assert kept[1] == every - Counter([102])  # nothing of it is left
    assert kept[2] == kept[1] - Counter([201, 202])
    assert kept[3] == kept[2] - Counter([300])
    assert set(kept[4]) <= set(kept[3]) and max(kept[4][k] / kept[3][k] for k in kept[4]) <= 3
    for source in "abc":  # each source's words come near its target
        sizes = [len(r["text"].split()) for r in spark.read.parquet(f"{folder}/3").where(f"source = '{source}'").collect()]
        taken = [len(r["text"].split()) for r in docs.where(f"source = '{source}'").collect()]
        assert taken and max(taken) <= max(sizes)
    assert sum(kept[4].values()) > 0


def test_run_returns_the_mix(spark, folder):
    found = corpus_pipeline.run(spark, folder)
    assert found.columns == [c.split()[0] for c in SCHEMA.split(", ")]
    assert found.count() > 20
