"""Encoding against the tokenizers library. All texts are made up for the tests."""

import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from emplens.llm import encoding
from emplens.llm.encoding import TextEncoder
from emplens.llm.lexicon import Lexicon, compile_lexicon, encode_and_decode, frequent_words, ship_lexicon

LETTERS = [*"ab ,.'\n\t\x1c\x85\xa0 Éé́ΣİßK1٣!한가😀", "'s ", "<|endoftext|>", "  ", "Don't", "ab, ", "x. ", "\r\n"]


def odd_texts(n, seed=1):
    chance = random.Random(seed)
    return ["".join(chance.choices(LETTERS, k=chance.randint(0, 14))) for _ in range(n)]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_and_decoded_text_equal_the_library(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    encoder, library = TextEncoder(path), Tokenizer.from_file(path)
    for text in odd_texts(20_000) + ["word " * 5000]:
        expected = library.encode(text, add_special_tokens=False).ids
        ids = encoder.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == expected, repr(text)
        assert encoder.decode(ids) == library.decode(expected, skip_special_tokens=False)
    assert encoder.encode(None) == encoder.encode("") == b""


def test_a_word_is_merged_once_whatever_surrounds_it_and_however_many_others_come(monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    monkeypatch.setattr(encoding, "MAX_CHUNKS", 12)
    encoder, library, merged = TextEncoder(path), Tokenizer.from_file(path), []
    merge = encoder._spaced._merge
    encoder._spaced._merge = lambda piece: merged.append(piece) or merge(piece)
    # Only pieces that are not a word may need the library's search for pieces.
    encoder._spaced._tokenizer = None
    for other in ("ab", "cd", "ef", "gh", "ij", "kl", "mn", "op", "qr", "st", "uv", "wx", "yz"):
        for text in (f"a mitheng {other}", f"a mitheng,%%% {other}", f"a mitheng!!\nOn {other}"):
            assert np.frombuffer(encoder.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
    assert merged.count("Ġmitheng") == 1


def test_the_lexicon_holds_exactly_its_words(tmp_path):
    chance = random.Random(2)
    words = {"".join(chance.choices("abcé", k=chance.randint(1, 6))) for _ in range(2000)}
    entries = {w: np.array([len(w), hash(w) % 1000][:1 + len(w) % 2], "<u4").tobytes() for w in words}
    (tmp_path / "lexicon").write_bytes(compile_lexicon(entries))
    lexicon = Lexicon(str(tmp_path / "lexicon"))
    for word in words | {"".join(chance.choices("abcdé", k=chance.randint(0, 7))) for _ in range(2000)}:
        assert lexicon.get(word) == entries.get(word)


def test_documents_encode_and_decode_as_the_library_does(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    texts = odd_texts(400, 5) + [None, "the same words " * 50]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    name = ship_lexicon(spark, frequent_words(df), path)
    for r in encode_and_decode(df, path, name).withColumn("hash", F.sha2("ids", 256)).collect():
        ids = library.encode(texts[r["doc_id"]] or "", add_special_tokens=False).ids
        assert r["hash"] == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert r["decoded"] == library.decode(ids, skip_special_tokens=False)


def test_frequent_words_stop_before_a_tie_that_does_not_fit(spark):
    df = spark.createDataFrame([("A a a b b c c d",), (None,)], "text string")
    assert frequent_words(df, 2) == ["a"]
    assert sorted(frequent_words(df, 3)) == ["a", "b", "c"]
