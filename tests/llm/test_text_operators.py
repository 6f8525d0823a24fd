"""The text operators against plain versions of what they compute, on small made-up rows with odd ones among them."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from eventtally.llm import (
    fingerprints, language_model, minhash, mixing, neighbours, packing, repeats, sharding, simple8b, token_files, toxicity,
    vector_links,
)
from eventtally.llm.encoding import Encoder
from eventtally.llm.tables import word_count
from eventtally.llm.textarrays import utf8

SCHEMA = "doc_id long, text string, source string, _bucket int, copies int"
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _texts() -> list[str | None]:
    draw = random.Random(5)
    words = ["".join(draw.choices("abcdeéß", k=draw.randint(1, 7))) for _ in range(400)]
    texts: list[str | None] = [" ".join(draw.choices(words, k=draw.randint(1, 90))) for _ in range(60)]
    passage = " ".join(draw.choices(words, k=60))
    texts += [texts[3], texts[3], texts[4] + " end", f"{texts[5]} {passage}", f"{passage} {texts[6]}", passage * 3]
    return [*texts, None, "", " \n", "one", "One", "a b", " ".join(draw.choices(words, k=9000))]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, ["a", "b", None][i % 3], 1, 2) for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _groups(ids, linked) -> dict[int, int]:
    found = {i: i for i in ids}
    for _ in ids:
        before = dict(found)
        for a, b in linked:
            found[a] = found[b] = min(found[a], found[b])
        if before == found:
            break
    return found


def test_few_outsiders_do_not_multiply_a_large_bucket(spark):
    # 5,000 documents of one component and two others share a bucket; a second bucket has one component only.
    placed = spark.range(5_000).selectExpr("7L as bucket", "id", "0L as component").union(spark.range(9).selectExpr("8L", "id", "0L"))
    placed = placed.union(spark.createDataFrame([(7, 9_001, 9_001), (7, 9_002, 9_002)], "bucket long, id long, component long"))
    met = minhash._meetings(placed, part_rows=100).selectExpr("id", "outside", "part", "explode(meetings) as at").collect()
    assert len(met) <= 5_002 + 2 * 51 and {r["outside"] for r in met if r["id"] < 5_000} == {-1}
    there = {}
    for r in met:
        there.setdefault(tuple(r["at"]), []).append(r)
    pairs = {(a["id"], b["id"]) for (left, right), rows in there.items() for a in rows if a["outside"] == left for b in rows if b["part"] == right}
    assert pairs == {(a, b) for a in (9_001, 9_002) for b in [*range(5_000), 9_001, 9_002]}


def test_near_duplicates_match_all_pairs(docs, empty):
    sets = {}
    for i, text in enumerate(_texts()):
        w = _words(text)
        sets[i] = {tuple(w[j : j + 3]) for j in range(max(1, len(w) - 2))} if w else set()
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    expected = _groups(sets, linked)
    rows = minhash.near_duplicates(docs, words=3, percent=85).collect()
    assert len(linked) >= 4
    assert {r.doc_id: (r.component_id, r.n_shingles, r.kept) for r in rows} == {i: (c, len(sets[i]), c == i) for i, c in expected.items()}
    assert minhash.near_duplicates(empty).count() == 0


def test_remaining_links_of_a_bucket_are_found():
    """Three documents in two components, of which one pair has 9 of 10 shingles in common."""
    table = pa.table({
        "component": [1, 1, 7], "part": pa.array([0, 0, 0], pa.int32()), "outside": pa.array([-1, -1, 0], pa.int32()),
        "shingles": [list(range(10)), list(range(50, 60)), list(range(1, 10))], "left_part": [0] * 3, "right_part": [0] * 3,
    })
    assert minhash._links_between(85)(table).to_pylist() == [{"a": 7, "b": 1}]
    assert minhash._links_between(95)(table).num_rows == 0


@pytest.mark.parametrize("cells", [{}, {"cell_rows": 8, "part_rows": 16}])
def test_linked_vectors_match_all_pairs(spark, cells):
    draw = np.random.default_rng(2)
    near = draw.normal(size=(12, 6)).repeat(12, axis=0) + draw.normal(size=(144, 6)) * 0.25
    rows = [(i, [float(np.float32(x)) for x in v], i % 2) for i, v in enumerate(near)]
    rows += [(200, rows[0][1], 0), (201, None, 0), (202, [0.0] * 6, 0), (203, [float("nan")] * 6, 1), (204, rows[0][1], None), (205, [], 1), (206, [None, 1.0], 1)]
    usable = {i: (g, np.array(v) / np.linalg.norm(v)) for i, v, g in rows if i <= 200}
    linked = [(a, b) for a in usable for b in usable if a < b and usable[a][0] == usable[b][0] and usable[a][1] @ usable[b][1] >= 0.93]
    times, groups = Counter(x for pair in linked for x in pair), _groups([r[0] for r in rows], linked)
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    found = vector_links.linked_vectors(vectors, 0.93, **cells).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == {i: (times[i], groups[i]) for i, _, _ in rows}


def test_vectors_in_all_directions_meet_few_times(spark, monkeypatch):
    """No cell can be ruled out for vectors that point anywhere; even so, each meets every part of the cells once."""
    draw = np.random.default_rng(4).normal(size=(3000, 64))
    vectors = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(draw)], "vec_id long, embedding array<float>, label int")
    # In place of links, the rows that each task is given are counted, all for vector 0.
    monkeypatch.setattr(vector_links, "_links_within", lambda _: lambda rows: pa.table({"id": [0], "links": [len(rows)], "peer": [0]}))
    found = vector_links.linked_vectors(vectors, 0.93, cell_rows=500, part_rows=500)
    assert 3000 <= found.where("vec_id = 0").first().n_links <= 3000 * 20


@pytest.mark.parametrize("length", [40, 200])
def test_cut_repeats_match_every_window(docs, empty, length):
    texts = {i: (t or "").encode() for i, t in enumerate(_texts())}
    times = Counter(t[i : i + length] for t in texts.values() for i in range(len(t) - length + 1))
    for row in repeats.cut_repeats(docs, length).collect():
        text = texts[row.doc_id]
        covered = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if times[text[i : i + length]] > 1:
                covered[i : i + length] = b"\1" * length
        assert bytes(row.kept) == bytes(b for b, c in zip(text, covered) if not c)
        assert sum(s.end - s.start for s in row.removed) == sum(covered)
    assert repeats.cut_repeats(empty).count() == 0


@pytest.mark.parametrize("size", [38, 47])
def test_crowds_around_a_common_passage_are_split(spark, monkeypatch, size):
    """Many texts hold one passage, some with a few more bytes in common; no group may exceed its bound."""
    draw, length, lined_up = random.Random(size), 40, repeats._repeated_in
    letters = lambda n: "".join(draw.choices("abcdefgh", k=n))
    passage, ends = letters(size), [letters(12) for _ in range(6)]
    texts = [letters(30) + draw.choice(ends)[-draw.randint(1, 12):] + passage + draw.choice(ends)[: draw.randint(1, 12)] + letters(30) for _ in range(150)]

    def bounded(length):
        merge = lined_up(length)

        def checked(table):
            assert max(Counter(table["shared"].to_pylist()).values()) <= 8
            return merge(table)

        return checked

    monkeypatch.setattr(repeats, "_CROWD", 8)
    monkeypatch.setattr(repeats, "_repeated_in", bounded)
    times = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    rows = repeats.cut_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), length).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id]
        inside = {j for i in range(len(text) - length + 1) if times[text[i : i + length]] > 1 for j in range(i, i + length)}
        assert bytes(row.kept).decode() == "".join(c for j, c in enumerate(text) if j not in inside)


def test_a_repeated_row_keeps_its_text(spark):
    draw = random.Random(8)
    words = lambda n: " ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(n))
    passage = words(40)
    own, other, third = f"{words(50)} {passage}", f"{passage} {words(50)}", words(90)
    rows = [(1, own), (1, own), (2, other), (3, third), (3, third), (4, words(70)), (4, words(80)), (None, "a"), (None, "a")]
    docs = spark.createDataFrame([(i, x, len(x)) for i, x in rows], "doc_id long, text string, n_chars int")
    cut = {r.doc_id: bytes(r.kept).decode() for r in repeats.cut_repeats(docs.where("doc_id < 4"), 200).collect()}
    assert cut == {1: own.replace(passage, ""), 2: other.replace(passage, ""), 3: third}
    whole = corpus_pipeline.without_near_duplicates(spark, docs, "")
    assert Counter((r.doc_id, r.text) for r in whole.collect()) == Counter({**dict.fromkeys(rows, 1), (None, "a"): 2})
    for table, times in ((docs, Counter(rows)), (whole, Counter({**dict.fromkeys(rows, 1), (None, "a"): 2}))):
        left = Counter((r.doc_id, r.text) for r in corpus_pipeline.without_repeats(spark, table, "").collect())
        assert left == Counter({(i, x.replace(passage, "")): n for (i, x), n in times.items()})


def test_texts_cut_at_whole_characters_stay_readable(docs):
    assert all(bytes(r.kept).decode() is not None for r in repeats.cut_repeats(docs, 41, whole_characters=True).collect())


def test_mix_meets_its_targets_and_agrees_on_reruns(docs, empty):
    size = word_count(F.col("text"))
    mix = lambda d: mixing.mixed_by_cycle(d, size, (5.0, 2.0, 1.0), 1.5, 2, keep_untaken=True)
    rows = mix(docs).collect()
    assert sorted(map(str, rows)) == sorted(map(str, mix(docs).collect()))
    assert {r.doc_id for r in rows} == set(range(len(_texts())))
    assert max(r.copy_no for r in rows) <= 2
    total = sum({r.source: r.source_size for r in rows}.values())
    assert sum({r.source: r.target for r in rows}.values()) == pytest.approx(1.5 * total)
    assert mix(empty).count() == 0


def test_shares_above_the_limit_go_to_other_sources(spark):
    sizes = spark.createDataFrame([("a", 10, 5.0), ("b", 100, 2.0), ("c", 100, 1.0), ("d", 9, 0.0)], "source string, source_size long, weight double")
    targets = {r.source: r.target for r in mixing.source_targets(sizes, 1.0, 2).collect()}
    assert targets == pytest.approx({"a": 20, "b": 199 * 2 / 3, "c": 199 / 3, "d": 0})


@pytest.mark.parametrize("shards", [1, 7, 100])
def test_a_new_shard_only_takes_keys(spark, shards):
    keys = spark.range(4000).union(spark.sql("select cast(null as long)"))
    rows = keys.select(sharding.jump_shard(F.col("id"), shards).alias("old"), sharding.jump_shard(F.col("id"), shards + 1).alias("new")).collect()
    assert {r.old for r in rows} == set(range(shards))
    assert all(r.new in (r.old, shards) for r in rows)
    assert sum(r.new == shards for r in rows) == pytest.approx(4001 / (shards + 1), rel=0.5)


def test_slots_have_no_gaps(docs, empty):
    slots = {}
    for row in sharding.assign_shards(docs, "doc_id", 5, slot_rows=3).collect():
        slots.setdefault(row.shard, []).append(row.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.assign_shards(empty, "doc_id", 5).count() == 0


def test_fingerprints_estimate_common_shingles(spark):
    words = [str(i) for i in range(2000)]
    texts = [" ".join(words[:1000]), " ".join(words[200:1200]), " ".join(words[1000:]), "a b", "a b", "", None]
    rows = fingerprints.with_fingerprint(spark.createDataFrame(list(enumerate(texts)), "i int, t string"), "t", "p")
    pairs = rows.alias("x").join(rows.alias("y"), F.lit(True)).select("x.i", F.col("y.i").alias("j"), fingerprints.likeness(F.col("x.p"), F.col("y.p")).alias("s"))
    alike = {(r.i, r.j): r.s for r in pairs.collect()}
    assert alike[0, 1] == pytest.approx(796 / 1196, abs=0.15)
    assert alike[0, 2] < 0.05 and alike[3, 4] == alike[5, 6] == alike[0, 0] == 1


def test_every_row_gets_the_next_one(spark):
    ids = [5, -3, 10**18, 7, 8, 100, 101, 2]
    rows = neighbours.with_next(spark.createDataFrame([(i,) for i in ids], "k long"), "k", ["k"], "next", range_rows=2).collect()
    ids.sort()
    assert {r.k: r.next.k for r in rows} == dict(zip(ids, ids[1:] + ids[:1]))


@pytest.mark.parametrize("top", [1, 2, 50_000, 2**60, 2**64 - 1])
@pytest.mark.parametrize("count", [0, 1, 1023, 1025, 3000])
def test_simple8b_round_trip(count, top):
    values = np.random.default_rng(count).integers(0, top, count, dtype=np.uint64, endpoint=True)
    assert (simple8b.decode(*simple8b.encode(values), count) == values).all()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_encode_like_whole_texts(name):
    encoder = Encoder(os.path.join(os.environ["TOKENIZER_DIR"], name))
    texts = [*(t or "" for t in _texts()), "it's  two \n\n lines. X.y", "a <|endoftext|> b", " lead", "trail ", "b　c  d  e", "Ärger—«x» 12,5%"]
    ids, lengths = encoder.encode(*utf8(pa.array(texts)))
    ends = np.cumsum(lengths)
    for text, end, length in zip(texts, ends, lengths):
        assert ids[end - length : end].tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_token_files_round_trip(spark, docs, empty, tmp_path):
    token_files.write_token_files(docs, str(tmp_path / "ids"), TOKENIZER, end_id=2)
    tokenizer, start = Encoder(TOKENIZER).tokenizer, 0
    for row, text in zip(token_files.read_token_files(spark, str(tmp_path / "ids")).orderBy("doc_id").collect(), _texts(), strict=True):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert (row.start, row.n_tokens, np.frombuffer(row.ids, "<u4").tolist()) == (start, len(ids), ids)
        start += len(ids)
    token_files.write_token_files(empty, str(tmp_path / "none"), TOKENIZER, end_id=2)
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0


def test_packed_sequences_hold_every_token_once(docs, empty):
    pieces = packing.token_pieces(docs, TOKENIZER, end_id=2, capacity=256)
    rows = packing.pack(pieces, 256, ("doc_id", "start"), rows=80, group_rows=40).collect()
    sequences, parts = {}, {}
    for r in rows:
        assert len(r.ids) == 4 * r.length
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        parts.setdefault((r.doc_id, r.doc_tokens), []).append((r.start, r.length))
    for spans in [*sequences.values(), *parts.values()]:
        spans.sort()
        assert [s for s, _ in spans] == [sum(n for _, n in spans[:i]) for i in range(len(spans))]
    assert all(sum(n for _, n in s) <= 256 for s in sequences.values())
    assert all(sum(n for _, n in spans) == tokens for (_, tokens), spans in parts.items())
    assert packing.pack(packing.token_pieces(empty, TOKENIZER, 2, 256), 256, ("doc_id",), rows=0).count() == 0


def test_language_model_counts_and_chances(docs, empty, monkeypatch):
    train = F.col("doc_id") % 4 != 1
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 20_000)
    rows = language_model.score_texts(docs, train).collect()
    tokens = {i: [*_words(t), None] for i, t in enumerate(_texts())}
    counts = Counter(w for i, t in tokens.items() if i % 4 != 1 for w in t)
    size = sum(counts.values())
    for r in rows:
        own = tokens[r.doc_id]
        base = sum(np.log10((counts[w] + 0.5) / (size + 0.5 * (len(counts) + 1))) for w in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[w] > 0 for w in own), size)
        assert r.base_score == pytest.approx(base) and r.score < 0
    assert len(rows) == len(tokens) and language_model.score_texts(empty, train).count() == 0


def test_toxicity_finds_altered_insults(spark):
    """Made-up sentences: nonsense words, some with an invented insult."""
    draw = random.Random(3)
    word = lambda: "".join(draw.choices(["ba", "do", "ki", "lu", "me", "ra", "su", "to"], k=draw.randint(1, 4)))
    sentence = lambda *extra: " ".join(draw.sample([*(word() for _ in range(12)), *extra], 12 + len(extra)))
    insults = ["vexgrim", "fnorkhead"]
    texts = [(sentence(draw.choice(insults)), True) for _ in range(60)] + [(sentence(), False) for _ in range(120)]
    model = toxicity.fit(*zip(*texts))
    tests = [sentence("vexgrim"), sentence("vex-grim!"), sentence("vexxgrim"), sentence("fnorkheads"), sentence(), sentence(), "", None]
    scored = toxicity.score_toxicity(spark.createDataFrame(list(enumerate(tests)), "doc_id int, text string"), model)
    assert [r.toxicity > 0.5 for r in scored.orderBy("doc_id").collect()] == [True] * 4 + [False] * 4
    assert 0 < toxicity.fit(["a", "b"], [False, False]).score(np.zeros((1, 3)))[0] < 0.5


def test_toxicity_tells_insults_from_the_plain_words_they_begin_with():
    """Made-up sentences of nonsense words: "gralmund" is harmless, with an ending it is an invented insult."""
    draw = random.Random(5)
    word = lambda: "".join(draw.choices(["ba", "do", "ki", "lu", "me", "ra", "su", "to"], k=draw.randint(1, 4)))
    sentence = lambda *extra: " ".join([*(word() for _ in range(12)), *extra])
    endings = ["ba", "do", "ki", "lu", "me", "ra", "su", "to"]
    insult = lambda: "gralmund" + draw.choice(endings)
    # One clean text in sixty quotes an insult.
    clean = lambda i: sentence("gralmund", *([insult()] if i % 60 == 0 else []))
    texts = [(sentence(insult(), insult()), True) for _ in range(80)] + [(clean(i), False) for i in range(240)]
    model = toxicity.fit(*zip(*texts))
    tests = [sentence("gralmund" + e) for e in endings] + [sentence("gralmund") for _ in endings]
    scores = toxicity._Scorer(model)(*utf8(pa.array(tests)))
    assert (scores > 0.5).tolist() == [True] * 8 + [False] * 8
