"""Packing: exact pieces, no gaps or overlaps, and few sequences. All texts are made up for the tests."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from emplens.llm.packing import best_fit, pack_documents, pack_pieces, packed_tokens, token_pieces


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _texts():
    chance = random.Random(3)
    texts = [" ".join(chance.choices(["Word,", "été", "x", "Ünï-code", "1984", "don't"], k=chance.randint(0, 60))) for _ in range(80)]
    return dict(enumerate([None, "", " \n", "<|endoftext|>", "long " * 700] + texts))


def _check(rows, ids, capacity):
    places, pieces = defaultdict(list), defaultdict(list)
    for r in rows:
        places[r["sequence_id"]].append((r["offset"], r["length"]))
        pieces[r["doc_id"]].append(r)
    for spans in places.values():
        at = 0
        for offset, length in sorted(spans):
            assert offset == at
            at += length
        assert at <= capacity
    for doc_id, expected in ids.items():
        at = 0
        for number, r in enumerate(sorted(pieces.pop(doc_id), key=lambda r: r["piece"])):
            part = np.array(expected[at:at + capacity], "<u4")
            assert (r["piece"], r["start"], r["length"], r["ids_crc32"]) == (number, at, len(part), zlib.crc32(part.tobytes()))
            at += len(part)
        assert at == len(expected)
    assert not pieces
    return len(places)


def test_documents_are_packed_whole_and_tightly(spark, path):
    texts, tokenizer = _texts(), Tokenizer.from_file(path)
    ids = {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for i, t in texts.items()}
    df = spark.createDataFrame([(i, t, 9) for i, t in texts.items()], "doc_id long, text string, length int")
    places = pack_documents(df, path, 256)
    assert _check(places.collect(), ids, 256) <= 1 + -(-sum(map(len, ids.values())) // 256)
    tokens = defaultdict(list)
    for r in packed_tokens(df, path, 256).orderBy("doc_id", "piece").collect():
        tokens[r["doc_id"]] += r["ids"]
    assert tokens == ids


def test_rows_without_an_id_and_repeated_ones_are_packed_once_each(spark, path):
    rows = [(None, "x"), (None, "été été"), (7, "Word, x"), (7, "Word, x"), (7, "1984"), (8, None), (8, None), (9, "x " * 400)]
    packed = packed_tokens(spark.createDataFrame(rows, "doc_id long, text string"), path, 256).collect()
    tokenizer = Tokenizer.from_file(path)
    expected = []
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        expected += [(doc_id, at // 256, ids[at:at + 256]) for at in range(0, len(ids), 256)]
    assert sorted(((r["doc_id"], r["piece"], r["ids"]) for r in packed), key=str) == sorted(expected, key=str)
    assert len({(r["sequence_id"], r["offset"]) for r in packed}) == len(expected)


def test_documents_of_half_a_sequence_or_more_never_gather_in_one_task(spark):
    """No two of them fit together, so packing again saves nothing and has to stop."""
    chance = random.Random(9)
    rows = [(i, 0, chance.randint(2100, 4000)) for i in range(6000)]
    df = spark.createDataFrame(rows, "doc_id long, piece int, length long")
    packed = pack_pieces(df.checkpoint(), 4096, shard_pieces=100).collect()
    assert len(packed) == len({r["sequence_id"] for r in packed}) == 6000
    assert np.unique([r["sequence_id"] >> 32 for r in packed], return_counts=True)[1].max() < 1000
    backwards = pack_pieces(df.orderBy("length").checkpoint(), 4096, shard_pieces=100).collect()
    assert sorted(map(tuple, packed)) == sorted(map(tuple, backwards))


def test_many_small_shards_are_merged_until_all_is_placed(spark, path):
    texts, tokenizer = _texts(), Tokenizer.from_file(path)
    ids = {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for i, t in texts.items()}
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    packed = pack_pieces(token_pieces(df, path, 256).checkpoint(), 256, shard_pieces=10)
    assert _check(packed.collect(), ids, 256) <= 3 + -(-sum(map(len, ids.values())) // 256)


def test_an_empty_table_packs_to_nothing(spark, path):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), path).count() == 0


@pytest.mark.parametrize("lengths", [[1] * 500, [100] * 7, [51] * 30 + [49] * 30, list(range(1, 101)) * 5])
def test_best_fit_comes_close_to_the_least_number_of_sequences(lengths):
    sequence, offset = best_fit(np.array(lengths), 100)
    used = np.bincount(sequence, weights=lengths)
    assert used.max() <= 100 and (used > 0).sum() <= 1.02 * -(-sum(lengths) // 100) + 1
