"""The queries over whole tables, compared with plain versions on a small table with odd rows."""

from __future__ import annotations

import hashlib
import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from eventtally.llm import queries

#: Made up for the test: null, empty, repeated, accented and long texts, in no order of ids.
TEXTS = {7: "A plain text, with words.", 3: None, 12: "", 5: "été, déjà vu \U0001f600 " * 3, 9: "A plain text, with words.", 20: "many words " * 5000}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, None if i == 5 else "web", "en", None, t, "x") for i, t in TEXTS.items()]
    # ``copies`` and ``size`` clash with columns that the operators add.
    schema = "doc_id long, source string, lang string, n_chars long, text string, copies string"
    spark.createDataFrame(rows, schema).selectExpr("*", "copies as size").write.parquet(f"{path}/documents.parquet")
    return path


def _ids(name: str, text: str | None) -> np.ndarray:
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    return np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")


def test_token_files_hold_the_tokenizers_ids_in_document_order(spark, folder):
    expected, start = [], 0
    for i in sorted(TEXTS):
        ids = _ids("byte_bpe_50k.json", TEXTS[i])
        expected.append((i, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, queries.token_id_files(spark, folder).collect())) == expected


def test_packed_pieces_are_cut_from_the_tokenizers_ids(spark, folder):
    pieces = queries.packed_sequences(spark, folder).collect()
    for i, text in TEXTS.items():
        ids, at = _ids("word_bpe_49k.json", text), 0
        for piece in sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start):
            assert (piece.start, piece.doc_tokens) == (at, len(ids))
            assert piece.ids_crc32 == zlib.crc32(ids[at : at + piece.length].tobytes())
            at += piece.length
        assert at == len(ids)
    for sequence in {p.sequence_id for p in pieces}:
        end = 0
        for piece in sorted((p for p in pieces if p.sequence_id == sequence), key=lambda p: p.offset):
            assert piece.offset == end
            end += piece.length
        assert end <= 4096


def test_shards_report_sizes_and_checksums(spark, folder):
    rows = {r.doc_id: r for r in queries.sharded_documents(spark, folder).collect()}
    assert rows.keys() == TEXTS.keys()
    for i, text in TEXTS.items():
        data = (text or "").encode()
        assert (rows[i]["size"], rows[i].text_crc32) == (len(data) + 8, zlib.crc32(data))
        assert 0 <= rows[i].shard < 24 and rows[i].grown_shard in (rows[i].shard, 24)


def test_fingerprints_compare_with_the_edited_text(spark, folder):
    rows, order = {r.doc_id: r for r in queries.document_fingerprints(spark, folder).collect()}, sorted(TEXTS)
    for i, after in zip(order, order[1:] + order[:1]):
        text, following = TEXTS[i] or "", TEXTS[after] or ""
        tail = len(text) // 4
        edited = text[: len(text) - tail] + following[:tail]
        assert (rows[i].n_chars, rows[i].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= rows[i].near_edited <= 1 and 0 <= rows[i].near_next <= 1
    assert rows[7].fingerprint == rows[9].fingerprint != rows[20].fingerprint
