"""Token ids and packing against the tokenizers library."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from crease.llm.bpe import WordCodec, decode_ids, encode_texts
from crease.llm.packing import balance, pack_documents
from crease.llm.tokens import TokenReader

PARTS = [" ", "\n", "\t", "  ", "a", "B", "'s", "'LL", "é", "é", "7", "!", "==", "<|endoftext|>", "\0", "\x1c", "\x85", " ", "Σ", "İ", "ß", "th", "ing", "日本"]


@pytest.fixture(scope="module")
def odd_texts():
    r = random.Random(1)
    return ["".join(r.choices(PARTS, k=r.randint(0, 14))) for _ in range(4000)] + ["ha" * 2000, "=" * 3000]


def _file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _ids(name, texts):
    return [x.ids for x in Tokenizer.from_file(_file(name)).encode_batch(texts, add_special_tokens=False)]


def test_words_encode_and_decode_like_the_library(odd_texts):
    codec, library = WordCodec(_file("word_bpe_49k.json")), Tokenizer.from_file(_file("word_bpe_49k.json"))
    for text, ids in zip(odd_texts, _ids("word_bpe_49k.json", odd_texts)):
        got = codec.encode(text)
        assert np.frombuffer(got, np.uint32).tolist() == ids, repr(text)
        assert codec.decode(got) == library.decode(ids, skip_special_tokens=False)


def test_cut_texts_encode_like_whole_ones(odd_texts):
    got = TokenReader(_file("byte_bpe_50k.json")).encode(odd_texts)
    assert [x.tolist() for x in got] == _ids("byte_bpe_50k.json", odd_texts)


def test_words_with_marks_and_gaps_encode_like_whole_texts():
    r = random.Random(3)
    parts = ["word", " été", "Ñandú", "ώρα", " слово", "日本", "x\u0301", "7", " ", "  ", "\n", "\n\n", "\r\n", "\xa0", "\u3000", "\x1c", "\x85", ",", ".", "!", "!!", "'s", "...", "×", "<|endoftext|>", "\0"]
    texts = ["".join(r.choices(parts, k=r.randint(0, 12))) for _ in range(20_000)]
    got = TokenReader(_file("byte_bpe_50k.json")).encode([None, *texts])
    assert [x.tolist() for x in got] == [[], *_ids("byte_bpe_50k.json", texts)]


def test_a_word_is_encoded_once_whatever_follows_it():
    reader = TokenReader(_file("byte_bpe_50k.json"))
    list(reader.encode(["a word, a word. a word\na word", "a word  \n a word!"]))
    assert sorted(p for p in reader.known if "word" in p) == [" word"]


def test_table_round_trip(docs, texts, no_docs):
    file = _file("word_bpe_49k.json")
    got = {r.doc_id: (np.frombuffer(r.ids, np.uint32).tolist(), r.text) for r in decode_ids(encode_texts(docs, file), file).collect()}
    library = Tokenizer.from_file(file)
    assert got.keys() == texts.keys()
    for i, ids in zip(texts, _ids("word_bpe_49k.json", [t or "" for t in texts.values()])):
        assert got[i] == (ids, library.decode(ids, skip_special_tokens=False))
    assert encode_texts(no_docs, file).collect() == []


def test_packed_pieces_hold_every_token_once(docs, texts, no_docs):
    file = _file("byte_bpe_50k.json")
    rows = pack_documents(docs, file, end_id=1, capacity=256).collect()
    whole = dict(zip(texts, _ids("byte_bpe_50k.json", [t or "" for t in texts.values()])))
    pieces, sequences = {}, {}
    for r in rows:
        pieces.setdefault(r.doc_id, []).append((r.start, np.frombuffer(r.ids, np.uint32).tolist(), r.length, r.doc_tokens))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert pieces.keys() == texts.keys()
    for i, found in pieces.items():
        joined = []
        for start, ids, length, total in sorted(found):
            assert (start, length, total) == (len(joined), len(ids), len(whole[i]) + 1)
            joined += ids
        assert joined == whole[i] + [1]
    for found in sequences.values():
        end = 0
        for offset, length in sorted(found):
            assert offset == end
            end += length
        assert end <= 256
    assert len(sequences) <= sum(len(x) + 1 for x in whole.values()) / 256 + 3
    assert pack_documents(no_docs, file, end_id=1).collect() == []


def test_balanced_sequences_cost_about_the_same():
    lengths = np.random.default_rng(2).integers(1, 200, 3000)
    costs = [sum(n + n * n / 512 for _, _, n in b) for b in balance(lengths, 1024, 1.0, 1 / 512)[:-1]]
    assert max(costs) < 1.2 * min(costs)
