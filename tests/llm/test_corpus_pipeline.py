"""All stages on odd rows: null and repeated ids, repeated rows, further columns, empty tables."""

import numpy as np
import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row_number string"


def prose(seed: int) -> str:
    """Sentences of words made up for the test."""
    random = np.random.default_rng(seed)
    syllables = ["ta", "re", "mi", "so", "lu", "ven", "dor", "pel", "ka", "ni"]
    words = ["".join(random.choice(syllables, random.integers(1, 4))) for _ in range(120)]
    return ". ".join(" ".join(words[i : i + 8]).capitalize() for i in range(0, 120, 8)) + "."


def junk(seed: int) -> str:
    return " ".join(f"$$$ {x} ||| !!!" for x in np.random.default_rng(seed).integers(0, 9, 60))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    benchmark = prose(900)
    texts = [(i, prose(i) if i % 4 else junk(i)) for i in range(200)]
    texts += [(1, prose(1)), (None, prose(2)), (None, junk(500)), (None, prose(501)), (None, benchmark), (7, prose(502)), (300, None), (301, ""), (302, "mail someone@example.com " + prose(503))]
    rows = [(i, t, "en", "web", None if t is None else len(t), "mine") for i, t in texts]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 > 0), 0) for i in range(200)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, benchmark)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_every_stage_decides_row_by_row(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    good = corpus_pipeline.good_quality(spark, docs, folder)
    assert good.columns == docs.columns
    texts = [r.text for r in good.collect()]
    assert not any("$$$" in (t or "") for t in texts) and sum(prose(1) == t for t in texts) == 2 and prose(501) in texts
    single = corpus_pipeline.without_near_duplicates(spark, good, folder)
    left = [r.text for r in single.collect()]
    assert single.columns == docs.columns and len(left) == len(set(left)) and {t or "" for t in left} == {t or "" for t in texts}
    clean = corpus_pipeline.without_benchmarks(spark, single, folder)
    assert {r.text for r in clean.collect()} == set(left) - {prose(900)}
    private = corpus_pipeline.without_personal_data(spark, clean, folder)
    assert private.count() == clean.count() and not private.where("text LIKE '%someone@%'").count()
    mixed = corpus_pipeline.mixed_to_targets(spark, private, folder)
    assert set(docs.columns) <= set(mixed.columns) and mixed.count() > 0


def test_empty_tables_pass(spark, folder, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
    # Without labels or items nothing is rejected.
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.good_quality(spark, docs, str(tmp_path)).count() == docs.count()
    assert corpus_pipeline.without_benchmarks(spark, docs, str(tmp_path)).count() == docs.count()
