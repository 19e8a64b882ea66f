import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerline.llm.mixing import mix_sources
from ledgerline.llm.storage import stored
from ledgerline.sources.tables import read_table


@pytest.mark.parametrize("tables", ["odd", "sf0.001"])
def test_stages(spark, tables):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], tables)
    docs = read_table(spark, folder, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, folder).persist()
        assert after.columns == docs.columns, name
        assert after.join(docs, "doc_id", "left_anti").where(F.col("doc_id").isNotNull()).count() == 0
        assert after.select("doc_id").distinct().count() > 0.7 * docs.select("doc_id").distinct().count()
        docs = after
    encoded = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert encoded.count() == docs.count()


def test_mixed_documents_come_in_the_order_of_the_mix(spark):
    rows = [(k, "four words in here", "large" if k < 2000 else "small") for k in range(2200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    wanted = [r.doc_id for r in mix_sources(docs).orderBy("place").collect()]
    assert [r.doc_id for r in corpus_pipeline.mixed(spark, docs, "").collect()] == wanted


def test_planted_documents_go_and_clean_ones_stay(spark, tmp_path):
    # Made-up documents: every fifth has invented insults; copies of clean ones come at the end.
    draw = random.Random(7)
    syllables = [a + b for a in ("ban", "lor", "mit", "sev", "tun", "pel") for b in ("ada", "eko", "iru", "omo")]
    texts = []
    for k in range(1000):
        words = [draw.choice(syllables) + draw.choice(syllables) for _ in range(draw.randrange(150, 300))]
        for _ in range(8 if k % 5 == 0 else 0):
            words[draw.randrange(len(words))] = "grobble" + draw.choice(["", "st", "ning", "ly"])
        texts.append(words)
    copied = [k for k in range(300) if k % 5]
    exact = [texts[k] for k in copied[:40]]
    # A changed word in every 45 leaves no long passage equal, but most of the shingles.
    edited = [[f"new{n}" if n % 45 == 44 else w for n, w in enumerate(texts[k])] for k in copied[40:80]]
    rows = [(k, " ".join(words), "en", f"source{k % 3}") for k, words in enumerate(texts + exact + edited)]
    docs = spark.createDataFrame([(*r, len(r[1])) for r in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(k, int(k % 5 == 0)) for k in range(1000)], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, str(tmp_path)), str(tmp_path / name))
    assert {r.doc_id for r in docs.select("doc_id").distinct().collect()} == {k for k in range(1000) if k % 5}
    untouched = docs.join(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"), ["doc_id", "text"], "left_semi")
    assert untouched.count() == docs.count()
