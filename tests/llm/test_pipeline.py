"""Each stage of the corpus pipeline on small documents. All texts and credentials are made up for the tests."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long, extra string"
WORDS = "we all went home by the old road and saw a good many people there today while rain fell on every roof".split()


def _line(seed, n=40):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + (str(rng.randrange(99)) if rng.random() < 0.2 else "") for _ in range(n))


def _table(spark, texts):
    return spark.createDataFrame([(i, t, "en", "web", None if t is None else len(t), "x") for i, t in texts], DOCS)


def _ids(docs):
    return sorted(r.doc_id if r.doc_id is not None else -1 for r in docs.select("doc_id").collect())


@pytest.fixture
def folder(spark, tmp_path):
    labels = [(i, 1, int(i < 40)) for i in range(120)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    items = [(1, "which of these three planets has the most moons"), (2, None)]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_toxic_documents_go(spark, folder):
    texts = [(i, f"{_line(i)} {'idiot ' if i < 40 else ''}{_line(-i)}") for i in range(120)]
    texts += [(200, _line(200) + " 1d10t"), (201, _line(201)), (202, None), (203, ""), (None, _line(204))]
    kept = pipeline.drop_toxic(spark, _table(spark, texts), folder)
    assert kept.columns == pipeline.COLUMNS
    assert _ids(kept) == [-1, *range(40, 120), 201, 202, 203]


def test_one_of_each_group_of_copies_stays(spark, folder):
    near = _line(1, 200).split()
    texts = [(5, " ".join(near)), (3, " ".join(near)), (9, " ".join([*near[:-1], "end"])), (7, _line(2)), (8, None), (10, ""), (None, _line(3))]
    kept = pipeline.drop_near_duplicates(spark, _table(spark, texts), folder)
    assert kept.columns == pipeline.COLUMNS and _ids(kept) == [-1, 3, 7, 8, 10]


def test_documents_with_benchmark_items_go(spark, folder):
    held = "Which of these three planets has the most moons"
    texts = [(1, f"{_line(1, 500)} {held} {_line(2, 500)}"), (2, _line(1, 500)), (3, None), (None, held), (None, "moons"), (4, "")]
    kept = pipeline.drop_benchmark_leaks(spark, _table(spark, texts), folder)
    assert kept.columns == pipeline.COLUMNS and _ids(kept) == [-1, 2, 3, 4]


def test_secrets_are_masked_and_every_document_stays(spark, folder):
    texts = [(1, "my password = hunter2hunter2 is long"), (2, "the old road"), (3, None), (4, "")]
    masked = {r.doc_id: r for r in pipeline.mask_secrets(spark, _table(spark, texts), folder).collect()}
    assert masked[1].text == "my [secret] is long" and masked[1].n_chars == len(masked[1].text)
    assert [masked[i].text for i in (2, 3, 4)] == ["the old road", None, ""]


def test_token_ids_decode_to_the_text(spark, folder):
    from deskdata.llm import byte_bpe

    encoded = pipeline.encode(spark, _table(spark, [(1, "It's an old road, é漢"), (2, None)]), folder)
    assert {r.doc_id: r.text for r in byte_bpe.decode_documents(encoded).collect()} == {1: "It's an old road, é漢", 2: ""}


def test_all_stages_in_a_row(spark, folder):
    held = "which of these three planets has the most moons"
    texts = [(i, f"{_line(i)} {'idiot ' if i < 40 else ''}{_line(-i)}") for i in range(120)]
    texts += [(300, texts[50][1]), (301, f"{_line(301)} {held}"), (302, _line(302) + " password = hunter2hunter2")]
    _table(spark, texts).drop("extra").write.parquet(f"{folder}/documents.parquet")
    out = pipeline.run(spark, folder).withColumn("own", F.col("n_tokens") * 4 == F.length("ids"))
    rows = out.collect()
    assert sorted(r.doc_id for r in rows) == [*range(40, 120), 302] and all(r.own for r in rows)
    assert all(len(np.frombuffer(bytes(r.ids), "<u4")) == r.n_tokens for r in rows)
