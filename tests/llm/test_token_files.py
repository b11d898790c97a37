"""Token files: numbers survive packing, and files give back what the tokenizer's library makes of every text."""

from __future__ import annotations

import os
import random
import tempfile

import numpy as np
import pyarrow as pa
import pytest

from quaystone.llm.token_files import TextEncoder, pack_numbers, store_token_ids, unpack_numbers


def _path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _folder() -> str:
    return os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "tokens")


@pytest.mark.parametrize("count", [0, 1, 3, 4, 5, 1000])
def test_packed_numbers_come_back(count):
    rng = np.random.default_rng(count)
    values = (rng.integers(0, 2**32, count, dtype=np.uint64) >> rng.integers(0, 32, count).astype(np.uint64)).astype(np.uint32)
    values[:4] = [0, 255, 256, 2**32 - 1][:count]
    assert unpack_numbers(*pack_numbers(values), count).tolist() == values.tolist()


def test_words_encode_as_whole_texts_do():
    encoder = TextEncoder(_path())
    assert encoder.by_word
    rng = random.Random(3)
    letters = list("aBé'sDt.,!? \n\t\r\x0b\x1c  ́ͅΣσς日本ǅİ12½<|>") + ["<|endoftext|>", "don't ", "Å"]
    texts = ["".join(rng.choice(letters) for _ in range(rng.randrange(40))) for _ in range(300)]
    special = ["a<|endoftext|>B", "<|ENDOFTEXT|>", "x. <|startoftext|>y"]
    assert special[0] not in texts
    for texts, by_word in ((texts, True), (texts[:9] + special, True), (texts, False)):
        encoder.by_word = by_word
        ids, borders = encoder.encode(pa.array(texts))
        for text, start, end in zip(texts, borders[:-1], borders[1:]):
            assert ids[start:end].tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_files_give_back_every_document_in_order(spark, table, prose):
    texts = [(7, "Seven words, of which some repeat: seven."), (3, None), (None, "no id"), (5, ""), (7, "another seven"),
             (-2, prose(1, 400_000)), (9, "seven"), (9, "seven"), (2**40, "日本語 text")]
    encoder = TextEncoder(_path())
    found = store_token_ids(table(texts), _folder(), _path()).orderBy("start").collect()
    assert [r.doc_id for r in found] == [None, -2, 3, 5, 7, 7, 9, 9, 2**40]
    assert [r.start for r in found] == np.cumsum([0, *(len(r.ids) // 4 for r in found[:-1])]).tolist()
    expected = sorted(([*encoder.tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for _, t in texts))
    assert sorted(np.frombuffer(r.ids, "<u4").tolist() for r in found) == expected


def test_empty_table_gives_no_documents(spark, table):
    assert store_token_ids(table([]), _folder(), _path()).count() == 0
