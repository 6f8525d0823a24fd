"""The whole corpus pipeline over small made-up tables, with odd rows and columns named like its own."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from eventtally.llm.tables import stored

OWN = {"copies": 7, "copy_no": 8, "source_size": 9, "target": 10, "words": 11, "_toxicity": 12, "_row": 13, "_shorter": 14, "component_id": 15}
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{name} int" for name in OWN)


def write(spark, folder, rows, labels):
    rows = [(i, t, "en", s, None if t is None else len(t), *OWN.values()) for i, t, s in rows]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_every_stage_keeps_rows_and_columns(spark, tmp_path):
    rng = random.Random(2)
    vocabulary = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 9))) for _ in range(800)]
    text = lambda n: " ".join(rng.choices(vocabulary, k=n))
    rows = [(i, text(rng.randint(5, 80)), f"s{i % 4}" if i % 5 else None) for i in range(300)]
    # Every seventh text insults with an invented word; the last rows are a near copy, a shared passage and odd texts.
    rows = [(i, f"{t} zzkrox {text(3)}" if i % 7 == 0 else t, s) for i, t, s in rows]
    shared = text(60)
    rows += [(1_000, rows[1][1] + " end", "s1"), (1_001, f"{text(70)} {shared}", "s1"), (1_002, f"{shared} {text(70)}", "s2"), (1_003, None, "s1"), (1_004, "", None)]
    folder = write(spark, tmp_path, rows, [(i, 1, int(i % 7 == 0)) for i in range(300)])
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:4]:
        docs = stored(stage(spark, docs, folder), "stage")
        assert docs.schema.simpleString() == f"struct<{SCHEMA.replace(', ', ',').replace(' ', ':').replace('long', 'bigint')}>"
        assert docs.select(*OWN).distinct().collect() == [tuple(OWN.values())]
        kept[name] = {r["doc_id"]: r["text"] for r in docs.collect()}
    toxic = {i for i in range(0, 300, 7)}
    assert not toxic & set(kept["toxicity"]) and len(kept["toxicity"]) >= 0.98 * (len(rows) - len(toxic))
    assert 1_000 not in kept["near-duplicates"] or rows[1][1].count(" ") < 24
    assert set(kept["near-duplicates"]) == set(kept["repeated passages"])
    assert not any(shared in (t or "") for t in kept["repeated passages"].values())

    packed = corpus_pipeline.packed(spark, docs, folder)
    used = packed.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("end")).collect()
    assert all(r["n"] == r["end"] <= 4_096 for r in used)
    assert {r["doc_id"] for r in packed.select("doc_id").collect()} == set(kept["source mix"])


@pytest.mark.parametrize("labels", [[], [(1, 1, 0)]])
def test_the_pipeline_runs_on_no_documents_and_few_labels(spark, tmp_path, labels):
    assert corpus_pipeline.run(spark, write(spark, tmp_path / "none", [], labels)).count() == 0
    one = write(spark, tmp_path / "one", [(1, "one text", "a"), (2, None, None)], labels)
    assert {r["doc_id"] for r in corpus_pipeline.run(spark, one).collect()} <= {1, 2}
