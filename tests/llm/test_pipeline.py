"""All stages of the pipeline, one after the other, on a few documents and labels."""

from __future__ import annotations

import os

import corpus_pipeline

SAMPLE = 150


def test_every_stage_takes_effect(spark, data_root, tmp_path):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet"))
    first = docs.orderBy("doc_id").limit(SAMPLE)
    longest = first.orderBy(docs.text.substr(1, 1).isNull(), -docs.n_chars).limit(1)
    copies = [longest.selectExpr(f"{9000 + i}L AS doc_id", text, "lang", "source", "n_chars") for i, text in enumerate(["text", "concat(text, ' once more') AS text"])]
    odd = spark.createDataFrame([(9100, None, None, None, None), (9101, "", "en", "s", 0), (9102, "1 2 3", "en", "s", 5)], docs.schema)
    first.union(copies[0]).union(copies[1]).union(odd).write.parquet(str(tmp_path / "documents.parquet"))
    spark.read.parquet(os.path.join(data_root, "sf0.001", "labels.parquet")).write.parquet(str(tmp_path / "labels.parquet"))
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    packed = {p["doc_id"] for p in pieces}
    assert SAMPLE * 0.7 < len(packed) <= SAMPLE
    assert not packed & {9000, 9001, 9100, 9101, 9102}
    lengths: dict[int, int] = {}
    for p in pieces:
        lengths[p["sequence_id"]] = lengths.get(p["sequence_id"], 0) + p["length"]
    assert max(lengths.values()) <= 1024
