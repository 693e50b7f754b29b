"""Token ids, counts and id files against the tokenizer library and exact round trips."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ledgerline.llm import simple8b
from ledgerline.llm.byte_pairs import byte_pairs
from ledgerline.llm.id_files import WordIds, read_id_files, write_id_files
from ledgerline.llm.token_counts import PieceCounts, count_tokens
from ledgerline.llm.token_ids import TextEncoder, decode_ids, encode_texts


def library_ids(path, texts):
    return [one.ids for one in Tokenizer.from_file(path).encode_batch([text or "" for text in texts], add_special_tokens=False)]


def test_ids_and_text_match_the_library(odd_documents, tokenizer_file):
    path = tokenizer_file("byte_bpe_50k.json")
    rows = odd_documents.select("doc_id", "text").collect()
    ids = library_ids(path, [row.text for row in rows])
    want = Counter((row.doc_id, tuple(one), row.text or "") for row, one in zip(rows, ids, strict=True))
    found = decode_ids(encode_texts(odd_documents, path), path).collect()
    assert Counter((row.id, tuple(np.frombuffer(row.ids, "<u4").tolist()), row.text) for row in found) == want
    assert all(row.n_tokens == len(row.ids) // 4 for row in found)
    at_once = encode_texts(odd_documents, path, decode=True).collect()
    assert Counter((row.id, row.n_tokens, row.ids, row.text) for row in at_once) == Counter((row.id, row.n_tokens, row.ids, row.text) for row in found)


def test_counts_match_the_library(odd_documents, tokenizer_file):
    path = tokenizer_file("byte_bpe_50k.json")
    rows = odd_documents.select("doc_id", "text").collect()
    ids = library_ids(path, [row.text for row in rows])
    want = Counter((row.doc_id, len((row.text or "").encode()), len(one)) for row, one in zip(rows, ids, strict=True))
    assert Counter(map(tuple, count_tokens(odd_documents, path).collect())) == want


def test_empty_table(spark, tokenizer_file, tmp_path):
    path = tokenizer_file("byte_bpe_50k.json")
    none = spark.createDataFrame([], "doc_id long, text string")
    assert decode_ids(encode_texts(none, path), path).collect() == []
    assert count_tokens(none, path).collect() == []
    write_id_files(none, f"{tmp_path}/ids", path, 2)
    assert read_id_files(spark, f"{tmp_path}/ids").collect() == []


@settings(max_examples=200, deadline=None)
@given(st.text(alphabet=" \n\t'saltreing.,<|>19 é😀", max_size=60))
def test_any_text_is_merged_as_in_the_library(text):
    spec, library, encoder, counts = _shared()
    ids = library.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(encoder.encode([text])[0], "<u4").tolist() == ids
    assert counts.total(text) == len(ids)


def test_forgetting_changes_no_ids(tokenizer_file, monkeypatch):
    monkeypatch.setattr("ledgerline.llm.token_ids.REMEMBERED", 0)
    path = tokenizer_file("byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        encoder = TextEncoder(byte_pairs(file.read()))
    texts = ["some words", "some other words<|endoftext|>", "some words"]
    found = [np.frombuffer(encoder.encode([text])[0], "<u4").tolist() for text in texts]
    assert found == library_ids(path, texts)


_made = []


def _shared():
    import os

    if not _made:
        with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
            spec = file.read()
        pairs = byte_pairs(spec)
        _made.append((spec, Tokenizer.from_str(spec), TextEncoder(pairs), PieceCounts(pairs)))
    return _made[0]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_id_files_give_back_every_document_in_order(odd_documents, tokenizer_file, tmp_path, name):
    path = tokenizer_file(name)
    write_id_files(odd_documents, f"{tmp_path}/ids", path, 2)
    rows = odd_documents.select("doc_id", "text").collect()
    want = Counter((row.doc_id, (*one, 2)) for row, one in zip(rows, library_ids(path, [row.text for row in rows]), strict=True))
    found = sorted(read_id_files(odd_documents.sparkSession, f"{tmp_path}/ids").collect(), key=lambda row: row.start)
    assert Counter((row.id, tuple(np.frombuffer(row.ids, "<u4").tolist())) for row in found) == want
    assert [row.id for row in found] == sorted((row.doc_id for row in rows), key=lambda one: -1 if one is None else one)
    assert [row.start for row in found] == [sum(one.n_tokens for one in found[:place]) for place in range(len(found))]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 3), st.integers(0, 50_000), st.integers(0, 2**64 - 1)), max_size=900), st.data())
def test_simple8b_round_trip(values, data):
    values = np.array(values, dtype=np.uint64)
    words, block_starts = simple8b.pack(values)
    assert simple8b.unpack(words, len(values)).tolist() == values.tolist()
    if len(values):
        start = data.draw(st.integers(0, len(values) - 1))
        count = data.draw(st.integers(1, len(values) - start))
        assert simple8b.unpack_range(words, block_starts, start, count).tolist() == values[start : start + count].tolist()


def test_small_integers_share_words():
    assert len(simple8b.pack(np.ones(600, dtype=np.uint64))[0]) == 10
    assert len(simple8b.pack(np.full(600, 2**15 - 1, dtype=np.uint64))[0]) == 150


def test_a_word_is_encoded_once_whatever_signs_follow_it(tokenizer_file, monkeypatch):
    with open(tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as file:
        encoder = WordIds(file.read())
    texts = ["Größe", "Größe, Größe&&& größe.", "x_ x's, x' (x) Größe,%%"]
    whole = encoder._packed(texts)
    encoder.encode(["Größe , . &&& ,%%"])
    asked, packed = [], encoder._packed
    monkeypatch.setattr(encoder, "_packed", lambda words: asked.extend(words) or packed(words))
    assert encoder.encode(texts[:1] + ["Größe, Größe&&&"]) and asked == []
    assert encoder.encode(texts) == whole
