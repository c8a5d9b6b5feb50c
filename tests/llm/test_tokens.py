"""Token lookups against the tokenizer's own library on made-up texts."""

import os
import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from pricetide.llm import tokens
from pricetide.llm.queries import tokenizer_file
from pricetide.llm.tokens import PieceTable, frequent_lengths, read_definition

BITS = ["a", " ", "  ", "\n", "\t", "word", "é", "漢字", " x", "<|endoftext|>", "'s", "12", "!!", "\r\n", "\x1c", "\xa0", "Ġ"]


@pytest.fixture(scope="module")
def path():
    return tokenizer_file("byte_bpe_50k.json")


def texts():
    rng = random.Random(1)
    return [None, "", " ", "  ", "漢" * 5000, *("".join(rng.choices(BITS, k=rng.randint(1, 9))) for _ in range(8000))]


def test_pieces_give_the_tokens_of_whole_texts(path, monkeypatch):
    monkeypatch.setattr(tokens, "WORKER_PIECES", 3000)
    monkeypatch.setattr(tokens, "SLICE_BYTES", 5000)
    definition, rows = read_definition(path), pa.array(texts())
    want = [e.ids for e in Tokenizer.from_file(path).encode_batch([t or "" for t in texts()], add_special_tokens=False)]
    counted, kept = PieceTable(definition, known=frequent_lengths(definition)), PieceTable(definition, "<u2")
    for _ in range(2):  # with an empty and with a full memory
        assert counted.counts(rows).tolist() == [len(ids) for ids in want]
        assert [ids.tolist() for ids in kept.ids(rows)] == want
    assert counted.counts(rows[:0]).tolist() == []


def test_long_pieces_are_not_remembered(path):
    table = PieceTable(read_definition(path))
    table.counts(pa.array(["a " + "x" * 1000 + " short"]))
    assert set(table.pieces) == {"a", "short"}
