import json
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from rebill.llm import bpe, token_files, words
from rebill.llm.packing import text_encoder


def library(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids, lambda ids: tokenizer.decode(ids, skip_special_tokens=False)


def odd_texts(n=400):
    """Random mixtures of signs that meet in few real texts."""
    signs = ["'", "s", "'s", "'re", " ", "  ", "\n", " ", "\t", "a", "The", "é", "é", "7", "42", ".", "!?", "\U0001f600", "Σ", "<|endoftext|>"]
    rng = random.Random(3)
    return ["".join(rng.choices(signs, k=rng.randint(1, 12))) for _ in range(n)]


@pytest.fixture(scope="module")
def byte_file(tokenizers_dir):
    return os.path.join(tokenizers_dir, "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def word_file(tokenizers_dir):
    return os.path.join(tokenizers_dir, "word_bpe_49k.json")


def test_ids_and_texts_equal_the_librarys(docs, byte_file):
    encode, decode = library(byte_file)
    texts = [r.text for r in docs.collect()] + odd_texts()
    coder = bpe.Coder(bpe.PairMerges(byte_file))
    for text, ids in zip(texts, coder.encode([t or "" for t in texts])):
        assert np.frombuffer(ids, "<u4").tolist() == encode(text), text
        assert coder.decode(ids) == decode(encode(text))


def test_a_text_with_thousands_of_added_tokens(byte_file):
    text = "stop <|endoftext|>" * 3000
    ids = bpe.Coder(bpe.PairMerges(byte_file)).encode([text])[0]
    assert np.frombuffer(ids, "<u4").tolist() == library(byte_file)[0](text)


def test_encoded_documents_decode_to_their_texts(docs, byte_file):
    encoded = bpe.encode_documents(docs, byte_file).select("text", "n_tokens", "ids", bpe.decoder(byte_file)("ids").alias("back"))
    for row in encoded.collect():
        assert row.back == (row.text or "") and row.n_tokens == len(row.ids) // 4


def test_words_are_the_whole_text():
    for text in odd_texts():
        assert "".join(words.words_with_blanks(text)) == text


def test_library_encoder_equals_the_library(docs, word_file):
    encode, _ = library(word_file)
    texts = [r.text or "" for r in docs.collect()] + odd_texts()
    for text, ids in zip(texts, token_files.LibraryEncoder(word_file).encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == encode(text), text


def test_letters_of_other_unicode_versions(word_file):
    """Capitals and marks that the library and Python may know from different
    versions, with older ones beside them."""
    capitals = [0x1C89, 0xA7CB, 0xA7DC, 0x10D50, 0x16EA0]
    marks = [0x898, 0xC3C, 0x1ACE, 0x10EFD, 0x1133B, 0x1E4EF, 0x301]
    texts = [f"ab{chr(c)}cd {chr(c)} E" for c in capitals]
    texts += [f"q{chr(m)}\u0316 q\u0301{chr(m)} E\u0301" for m in marks] + ["\U00011935\U00011930", "\U00011938 \U0001f600"]
    encode, _ = library(word_file)
    for text, ids in zip(texts, token_files.LibraryEncoder(word_file).encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == encode(text), ascii(text)


def test_token_files_return_every_document_in_order(docs, word_file, scratch):
    encode, _ = library(word_file)
    manifest = token_files.write_token_files(docs, word_file, f"{scratch}/ids", 2)
    got = sorted(map(tuple, token_files.read_token_files(manifest).collect()))
    start, want = 0, []
    for row in sorted(docs.collect(), key=lambda r: r.doc_id):
        ids = [*encode(row.text), 2]
        want.append((row.doc_id, start, len(ids), np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert [(d, s, n, bytes(i)) for d, s, n, i in got] == want


def test_a_file_with_many_chunks(scratch, monkeypatch):
    monkeypatch.setattr(token_files, "CHUNK_IDS", 10)
    out, rng = token_files.TokenFile(f"{scratch}/a.bin"), np.random.default_rng(0)
    docs = [(i, rng.integers(0, 2**32, n).astype("<u4").tobytes()) for i, n in enumerate([0, 3, 47, 10, 1])]
    for doc in docs:
        out.add(*doc)
    out.close()
    assert list(token_files.read_token_file(f"{scratch}/a.bin")) == docs


def test_empty_table(no_docs, word_file, byte_file, scratch):
    assert token_files.read_token_files(token_files.write_token_files(no_docs, word_file, f"{scratch}/none", 2)).count() == 0
    assert bpe.round_trip_digests(no_docs, byte_file).count() == 0


def test_files_that_treat_texts_otherwise(word_file, byte_file, scratch):
    """Copies of the tokenizer files with one changed setting each."""
    with open(byte_file, encoding="utf-8") as file:
        plain = json.load(file)
    with open(word_file, encoding="utf-8") as file:
        by_word = json.load(file)
    assert token_files.LibraryEncoder(word_file).by_word
    plain["pre_tokenizer"]["add_prefix_space"] = True
    by_word["normalizer"]["normalizers"][1]["content"] = "x"
    for name, spec in (("plain", plain), ("word", by_word)):
        with open(f"{scratch}/{name}.json", "w", encoding="utf-8") as file:
            json.dump(spec, file)
    with pytest.raises(ValueError):
        bpe.PairMerges(f"{scratch}/plain.json")
    for name in ("plain", "word"):
        path, text = f"{scratch}/{name}.json", "Two  words"
        encode, _ = library(path)
        for ids in (token_files.LibraryEncoder(path).encode([text])[0], text_encoder(path)(text)):
            assert np.frombuffer(ids, "<u4").tolist() == encode(text)
