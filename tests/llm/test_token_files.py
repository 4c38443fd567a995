"""Token files, their key index and the separator scan. All texts are made up for the tests."""

import os
import uuid
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from emplens.llm.key_index import KeyIndex
from emplens.llm.separators import document_token_counts
from emplens.llm.token_files import NO_KEY, read_token_files, write_token_files


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.mark.parametrize("n", [0, 1, 2, 1000, 50_000])
def test_every_key_has_its_own_slot_and_strangers_have_none(n):
    keys = np.unique(np.random.default_rng(n).integers(-2**63, 2**63 - 1, n))
    index = KeyIndex.build(keys)
    assert sorted(index.slots(keys)) == list(range(len(keys)))
    strangers = np.setdiff1d(np.arange(1000), keys)
    assert (index.slots(strangers) >= 0).sum() <= 1


def test_documents_come_back_by_key(spark, path, tmp_path):
    texts = {7: "seven <|endoftext|>", -3: "!!", 900: None, 12: "", 13: "a\n\nb  c", 5: "x " * 3000, None: "no key"}
    df = spark.createDataFrame([(i, t, "x") for i, t in texts.items()] + [(7, "again", "x")], "doc_id long, text string, shard string")
    folder = f"file://{tmp_path}/{uuid.uuid4().hex}"
    manifest = write_token_files(df, path, folder, 0, 3)
    library, expected, start = Tokenizer.from_file(path), [], 0
    rows = sorted(((NO_KEY if i is None else i), t or "") for i, t in [*texts.items(), (7, "again")])
    got = {}
    for r in read_token_files(df, manifest, folder).collect():
        got.setdefault(r["doc_id"], []).append((r["start"], r["n_tokens"], r["ids_crc32"]))
    assert sum(map(len, got.values())) == len(rows)
    for key, text in rows:
        if key == 7:
            continue  # two documents under one key may come in either order
        ids = library.encode(text, add_special_tokens=False).ids + [0]
        expected.append((key, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
    assert [(k, *got[k][0][1:]) for k, _, _ in expected] == expected
    for start, n, _ in sorted(x for places in got.values() for x in places):
        assert start == sum(m for places in got.values() for s, m, _ in places if s < start)
    strangers = spark.createDataFrame([(8,), (10**12,)], "doc_id long")
    assert read_token_files(strangers, manifest, folder).count() == 0


def test_no_documents_no_files(spark, path, tmp_path):
    empty = spark.createDataFrame([], "doc_id long, text string")
    manifest = write_token_files(empty, path, f"file://{tmp_path}/none", 0, 2)
    assert manifest.count() == 0 and read_token_files(empty, manifest, f"file://{tmp_path}/none").count() == 0


def test_separator_scan_stitches_documents_across_blocks(spark, tmp_path):
    chance = np.random.default_rng(8)
    files, expected = [], []
    for number in range(6):
        lengths = chance.choice([1, 1, 2, 5, 40, 300], chance.integers(0, 40))
        ids = np.concatenate([np.append(chance.integers(0, 9, n - 1), 9) for n in lengths] + [np.zeros(3 * (number % 2), int)])
        name = f"file://{tmp_path}/{number}.ids"
        (tmp_path / f"{number}.ids").write_bytes(ids.astype("<u2").tobytes())
        files.append((name, len(ids), 1))
        ends = np.cumsum(lengths).tolist()
        rows = [(name, i, int(e - n), int(n), True) for i, (e, n) in enumerate(zip(ends, lengths))]
        expected += rows + ([(name, len(rows), ends[-1] if ends else 0, 3, False)] if number % 2 else [])
    df = spark.createDataFrame(files, "file string, ids long, document int")
    for block in (7, 64, 100_000):
        assert sorted(tuple(r) for r in document_token_counts(df, 9, block_ids=block).collect()) == sorted(expected)
