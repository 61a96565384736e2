"""The whole way from raw documents to packed sequences, with a few added documents."""

import random
import string

import numpy as np
import tokenizers
from pyspark.sql import functions as F

import corpus_pipeline
from dugout.llm import bpe


def test_every_stage_takes_effect(spark, sf001, tmp_path, monkeypatch):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    good = (docs.join(labels.where("quality = 1"), "doc_id", "left_semi").where("lang = 'en' and size(split(text, ' ')) > 150")
            .dropDuplicates(["text"]).orderBy("doc_id").limit(2).collect())
    copied, leaky = good
    rng = random.Random(4)
    noise = " ".join("".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9))) for _ in range(300))
    columns = ["doc_id", "text", "lang", "source"]
    added = spark.createDataFrame([(1_000_001, copied.text, "en", copied.source), (1_000_002, noise, None, "noise")],
                                  docs.select(*columns).schema).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    # The password is made up for the test.
    with_secret = F.when(F.col("doc_id") == leaky.doc_id, F.concat("text", F.lit(" password=hunter22"))).otherwise(F.col("text"))
    folder = str(tmp_path)
    docs.withColumn("text", with_secret).unionByName(added).write.parquet(f"{folder}/documents.parquet")
    labels.write.parquet(f"{folder}/labels.parquet")

    given = {}

    def watched(name, stage):
        def call(spark, docs, folder):
            given[name] = docs
            return stage(spark, docs, folder)

        return name, call

    monkeypatch.setattr(corpus_pipeline, "STAGES", [watched(*s) for s in corpus_pipeline.STAGES])
    packed = corpus_pipeline.run(spark, folder).toPandas()

    assert list(given) == ["quality", "language", "near_duplicates", "secrets", "packing"]
    assert all(df.columns == docs.columns for df in given.values())
    ids = {name: {r.doc_id for r in df.select("doc_id").collect()} for name, df in given.items()}
    assert ids["quality"] > ids["language"] >= ids["near_duplicates"] > ids["secrets"] == ids["packing"] == set(packed.doc_id)
    assert len(ids["near_duplicates"]) >= 0.95 * len(ids["language"])
    assert 1_000_001 in ids["near_duplicates"] and 1_000_001 not in ids["secrets"]
    assert copied.doc_id in ids["packing"] and 1_000_002 not in ids["packing"]

    texts = {r.doc_id: r for r in given["packing"].collect()}
    assert "hunter22" not in texts[leaky.doc_id].text and texts[leaky.doc_id].text.endswith("[secret]")
    assert all(r.n_chars == len(r.text) for r in texts.values())
    decoder = tokenizers.Tokenizer.from_str(bpe.vocabulary())
    for doc, own in packed.groupby("doc_id"):
        tokens = np.concatenate([np.frombuffer(x, "<u4") for x in own.sort_values("start").token_ids])
        assert tokens[-1] == 0 and decoder.decode(tokens[:-1].tolist(), skip_special_tokens=False) == texts[doc].text
