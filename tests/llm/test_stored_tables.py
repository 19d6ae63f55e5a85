"""The operators over stored tables: each returned value against plain Python."""

from __future__ import annotations

import hashlib
import os
import tempfile
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from crease.llm import tables


@pytest.fixture(scope="module")
def folder(spark, docs, texts):
    path = tempfile.mkdtemp(prefix="crease-tables-")
    docs.write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, i % 2) for i in texts], "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


@pytest.fixture(scope="module")
def empty_folder(spark, folder):
    path = tempfile.mkdtemp(prefix="crease-tables-")
    for name in ("documents", "labels"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{path}/{name}.parquet")
    return path


def _sha256(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def test_classified_documents(spark, folder, texts):
    for read, parts, held in ((tables.document_languages, 5, 0), (tables.document_toxicity, 3, 1)):
        rows = read(spark, folder).collect()
        assert {r.doc_id: r.held_out for r in rows} == {i: zlib.crc32(str(i).encode()) % parts == held for i in texts}
        assert all(0 <= r.score <= 1 for r in rows) and len(rows) == len(texts)
    assert all(r.predicted == (r.score >= 0.7) for r in rows)


def test_no_documents(spark, empty_folder):
    for read in (tables.document_languages, tables.document_toxicity, tables.document_lines, tables.document_personal_data, tables.packed_documents):
        assert read(spark, empty_folder).collect() == []


def test_checksums_of_kept_lines(spark, folder, texts):
    got = {r.doc_id: r for r in tables.document_lines(spark, folder).collect()}
    assert got.keys() == texts.keys()
    for i in (1, 307, 300, 301, 302, 310, 105):  # texts that lose nothing
        text = texts[i] or ""
        assert (got[i].n_lines, got[i].n_dropped, got[i].kept_sha256) == (text.count("\n") + 1, 0, _sha256(text))
    assert got[100].n_dropped > 0


def test_checksums_of_personal_data(spark):
    path = tempfile.mkdtemp(prefix="crease-tables-")
    # Made-up addresses and numbers.
    rows = [(1, "é a@b.example 10.0.0.1, 4111 1111 1111 1111"), (2, "+1 555 010 0199"), (3, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{path}/documents.parquet")
    spans = {1: "email:2:13,ip:14:22,card:24:43", 2: "phone:0:15", 3: ""}
    counts = {1: (1, 1, 1, 0), 2: (0, 0, 0, 1), 3: (0, 0, 0, 0)}
    got = {r.doc_id: tuple(r)[1:] for r in tables.document_personal_data(spark, path).collect()}
    assert got == {i: (*counts[i], _sha256(spans[i]), spans[i]) for i in spans}


def test_checksums_of_tokens(spark, folder, texts):
    word = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    byte = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for tokenizer in (word, byte):
        tokenizer.no_truncation()
        tokenizer.no_padding()
    got = {r.doc_id: tuple(r)[1:] for r in tables.document_tokens(spark, folder).collect()}
    for i, text in texts.items():
        ids = word.encode(text or "", add_special_tokens=False).ids
        assert got[i] == (len(ids), _sha256(np.array(ids, "<u4").tobytes()), _sha256(word.decode(ids, skip_special_tokens=False)))
    ids = {i: np.array([*byte.encode(t or "", add_special_tokens=False).ids, 1], "<u4") for i, t in texts.items()}
    pieces = tables.packed_documents(spark, folder).collect()
    for r in pieces:
        assert r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start : r.start + r.length].tobytes()) and r.doc_tokens == len(ids[r.doc_id])
    assert sum(r.length for r in pieces) == sum(map(len, ids.values()))
