"""Token ids against the tokenizer itself, and the stored form against the ids put in."""

import os
import random
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tastemap.llm import token_store
from tastemap.llm.token_store import Codes, store_tokens, stored_documents, stored_token_counts
from tastemap.llm.tokens import Encoder

FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def direct(name):
    tokenizer = Tokenizer.from_file(path(name))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", FILES)
def test_words_make_up_the_text(name):
    cached, plain = Encoder(open(path(name), encoding="utf-8").read()), direct(name)
    parts = st.sampled_from([" ", "\n", "\n\n", "  ", "\t", " ", " ", "\x1c", "don't", "'s", "The", "é", "é", "́", "12", "½",
                             "&&&", ",", "Σ", "ΑΣ", "İ", "日本", "🙂", "<|endoftext|>", "ﬁ", "_",
                             "ÀÉß", "ŉ", "ǅ", "ªº", "Straße.", "l'été", "ĲŁ", "ə"])

    @settings(max_examples=1500, deadline=None)
    @given(st.one_of(st.lists(parts, max_size=12).map("".join), st.text(max_size=20)))
    def check(text):
        assert np.frombuffer(cached.encode(text), "<u4").tolist() == plain(text)
    check()


@pytest.mark.parametrize("name", FILES)
def test_marks_after_a_letter_with_a_combining_mark(name):
    cached, plain = Encoder(open(path(name), encoding="utf-8").read()), direct(name)
    for text in ("İ&&&", "a İ, b", "Straße."):
        assert np.frombuffer(cached.encode(text), "<u4").tolist() == plain(text)


def test_any_id_can_be_read_alone():
    rng = random.Random(1)
    ids = np.array([rng.choice([0, 3, 255, 256, 65535, 65536, 2**32 - 1, rng.randrange(50000)]) for _ in range(3000)], "<u4")
    codes = Codes(*Codes.pack(ids))
    assert len(codes) == 3000 and [codes[k] for k in range(3000)] == ids.tolist() == codes.all().tolist()
    assert len(Codes(*Codes.pack(ids[:0]))) == 0


def test_round_trip_of_odd_rows(docs, monkeypatch):
    monkeypatch.setattr(token_store, "SEGMENT_IDS", 50)
    rows = [(9, "last words"), (None, "no id"), (3, None), (4, ""), (5, "many words " * 40), (4, "again"), (-1, "A  b\n\n")]
    encode, start, expected = direct(FILES[0]), 0, []
    for i, text in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[1] or "")):
        ids = encode(text) + [2]
        expected.append((i, start, ids))
        start += len(ids)
    found = stored_documents(store_tokens(docs(*rows), path(FILES[0]), 2)).collect()
    assert [(r.doc_id, r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in sorted(found, key=lambda r: r.start)] == expected
    assert stored_documents(store_tokens(docs("a").limit(0), path(FILES[0]), 2)).count() == 0


def test_whole_table(spark, sf01):
    encode, start = direct(FILES[0]), 0
    found = {r.doc_id: tuple(r)[1:] for r in stored_token_counts(spark, sf01).collect()}
    for r in spark.read.parquet(f"{sf01}/documents.parquet").orderBy("doc_id").collect():
        ids = encode(r.text) + [2]
        assert found.pop(r.doc_id) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert not found
