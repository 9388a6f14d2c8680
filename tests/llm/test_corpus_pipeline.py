"""Each stage of the corpus pipeline on small tables with odd rows.  All texts, keys and insults are made up for the tests."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

ITEM = "which of these seven rivers runs through the old town of lower marrow"
KEY = "password = hunter22hunter22"
# Columns whose names the operators use for themselves come first and last.
SCHEMA = "found string, doc_id long, text string, lang string, source string, n_chars long, copies string, known string, planned_id int, score double"


def words(number: int, seed: int) -> str:
    source = random.Random(seed)
    return " ".join("".join(source.choices(["ba", "lo", "mi", "ter", "un", "gra"], k=3)) for _ in range(number))


def table(spark, texts: list[tuple[int | None, str | None]]):
    return spark.createDataFrame([("f", i, t, "en", "web", len(t or ""), "c", "k", 7, 0.5) for i, t in texts], SCHEMA)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    texts = [(i, words(60, i).replace(" ", " vile dolt ", 3 * (i % 3 == 0))) for i in range(300)]
    spark.createDataFrame(texts, "doc_id long, text string").write.parquet(f"{path}/labelled.parquet")
    spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(300)], "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def kept(frame) -> list[tuple[int | None, str | None]]:
    assert frame.columns[0] == "found"
    return sorted(((row.doc_id, row.text) for row in frame.collect()), key=repr)


def test_toxic_rows_go(spark, folder):
    labelled = [tuple(row) for row in spark.read.parquet(f"{folder}/labelled.parquet").orderBy("doc_id").collect()]
    odd = [(None, labelled[0][1]), (None, "ba lo mi"), (900, None), (901, ""), (901, "")]
    left = kept(corpus_pipeline.drop_toxic(spark, table(spark, labelled + odd), folder))
    toxic, other = (sum((i % 3 == 0) == wanted for i, _ in left if i is not None and i < 300) for wanted in (True, False))
    assert toxic < 50 and other > 190  # of 100 and 200
    assert [pair for pair in left if pair[0] is None or pair[0] >= 900] == sorted(odd[1:], key=repr)


def test_one_of_each_group_stays(spark, folder):
    long = words(400, 1)
    rows = [(5, long), (3, long + " ba"), (3, long + " ba"), (9, words(50, 2)), (None, long), (None, long), (7, None), (6, "")]
    assert kept(corpus_pipeline.drop_near_duplicates(spark, table(spark, rows), folder)) == sorted(
        [(3, long + " ba"), (9, words(50, 2)), (None, long), (None, long), (6, "")], key=repr
    )


def test_rows_with_benchmark_items_go_also_without_an_id(spark, folder):
    holding = f"{words(30, 3)} {ITEM} {words(30, 4)}"
    clean = [(None, "ba lo"), (2, None), (3, ""), (4, words(20, 5)), (4, words(20, 5))]
    rows = [(None, holding), (1, holding), (4, holding), *clean]
    assert kept(corpus_pipeline.drop_contaminated(spark, table(spark, rows), folder)) == sorted(clean, key=repr)


def test_secrets_are_replaced_and_all_else_stays(spark, folder):
    frame = table(spark, [(1, f"so {KEY} then"), (None, KEY), (2, None), (3, ""), (3, "")])
    result = corpus_pipeline.redact_secrets(spark, frame, folder)
    assert result.columns == frame.columns
    rows = sorted(result.collect(), key=repr)
    assert all("hunter" not in (row.text or "") and row.n_chars == len(row.text or "") for row in rows) and len(rows) == 5
    assert {(row.found, row.known, row.copies, row.planned_id, row.score) for row in rows} == {("f", "k", "c", 7, 0.5)}
    assert next(row.text for row in rows if row.doc_id == 1).startswith("so ")


def test_copies_replace_a_column_of_that_name(spark, folder):
    frame = table(spark, [(1, words(9, 1)), (2, None), (None, words(5, 2)), (3, ""), (3, "")])
    result = corpus_pipeline.mix_sources(spark, frame, folder)
    assert result.columns == [name for name in frame.columns if name != "copies"] + ["copies"]
    assert sorted((repr(row.doc_id), row.copies) for row in result.collect()) == [("1", 1), ("2", 1), ("3", 1), ("3", 1), ("None", 1)]


def test_every_stage_takes_an_empty_table(spark, folder):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, table(spark, [(1, "a")]).limit(0), folder).collect() == []


def test_the_whole_run(spark, folder, tmp_path):
    rows = [(i, words(40, i)) for i in range(20)] + [(20, words(40, 1)), (21, f"{words(40, 50)} {ITEM}"), (22, f"{words(40, 51)} {KEY}"), (None, None)]
    table(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").where("item_id is not null" if name == "benchmark" else "false").write.parquet(f"{tmp_path}/{name}.parquet")
    result = {row.doc_id: row for row in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(result) == {*range(20), 22, None}
    assert "hunter" not in result[22].text and result[3].text == words(40, 3)
