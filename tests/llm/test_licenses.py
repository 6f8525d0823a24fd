"""License notices against a plain search through every word."""

from __future__ import annotations

import random
import re

import pytest

from eventtally.llm import licenses, queries

BASE = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    places = [(i, label) for phrase, label in BASE.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in places}))


def scan(spark, folder, texts):
    rows = [(i, t, "clash", 7) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, notices string, _words int").repartition(3).write.parquet(f"{folder}/documents.parquet")
    found = queries.license_notices(spark, str(folder)).collect()
    assert len(found) == len(texts)
    return {r["doc_id"]: r for r in found}


def test_phrases_equal_a_plain_search(spark, tmp_path):
    rng = random.Random(3)
    pool = "cc by CC-BY general public license All Rights reserved the of nc gnu Lizenz é naïve 4.0 version".split()
    texts = [rng.choice([" ", ", ", "\n"]).join(rng.choices(pool, k=rng.randrange(60))) for _ in range(300)]
    texts += [None, "", " .,;", "cc", "by", "cc by", "CC_BY", "ccby", "cc by" * 3, "cc by " * 20_000, "Kelvin cc éby", "all rights\x00reserved"]
    got = scan(spark, tmp_path, texts)
    for i, text in enumerate(texts):
        row = got[i]
        assert (row["n_words"], row["n_base"], row["first_word"], row["last_word"], row["base_labels"]) == plain(text), text
        assert set(filter(None, row["base_labels"].split(","))) <= set(row["labels"].split(",")) and 0 <= row["score"] <= 1
        assert (row["score"] > 0) == (row["labels"] != "")


def test_notices_are_found_inside_texts(spark, tmp_path):
    rng = random.Random(4)
    filler = lambda n: " ".join(rng.choices("this work is under the software of license a version public free copy".split(), k=n))
    texts = [f"{filler(50)} {notice.words.upper()}. {filler(50)}" for notice in licenses.NOTICES]
    edited = {
        "Permission is hereby granted, free of charge, to all people obtaining a copy of this program": "mit",
        "This is licensed under the Apache License, Version 2.1": "apache-2.0",
        "Redistribution and use of it in source and binary forms, with or without modification, are permitted": "bsd",
        "mit license": "",
        "The license of the Apache people, version 2": "",
    }
    got = scan(spark, tmp_path, [*texts, *edited, *[filler(200) for _ in range(100)]])
    for i, notice in enumerate(licenses.NOTICES):
        assert notice.label in got[i]["labels"].split(",") and got[i]["score"] == pytest.approx(1)
    for i, label in enumerate(edited.values(), len(texts)):
        assert got[i]["labels"] == label
    assert {got[i]["labels"] for i in range(len(texts) + len(edited), len(got))} == {""}


def test_no_documents(spark, tmp_path):
    assert scan(spark, tmp_path, []) == {}
