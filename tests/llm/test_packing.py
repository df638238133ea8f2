"""Packed sequences hold every document's tokens, in few sequences."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np

from deskdata.llm import packing

DOCS = "doc_id long, text string, length long"


def _pieces(rows, capacity, end_id=2):
    from tokenizers import Tokenizer

    model = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    model.encode_special_tokens = True
    for doc_id, text, _ in rows:
        ids = [*model.encode(text or "", add_special_tokens=False).ids, end_id]
        cuts = [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
        for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
            yield doc_id, k, a, b - a, zlib.crc32(np.array(ids[a:b], "<u4").tobytes())


def _documents():
    rng = random.Random(5)
    texts = [None, "", " \n", "<|endoftext|> it's", "é漢😀", "x" * 3000]
    texts += [" ".join(rng.choice(["tree", "1984", "don't", "Été", "!!", "a"]) for _ in range(rng.choice([1, 9, 40, 200]))) for _ in range(80)]
    rows = [(i, t, -1) for i, t in enumerate(texts)]
    return [*rows, rows[9], rows[9], (None, "no id", None)]


def test_every_piece_is_placed_once_and_sequences_are_few(spark):
    rows = _documents()
    for task_pieces in (7, 1_000_000):  # many small rounds, and one task for all
        given = spark.createDataFrame(rows, DOCS).repartition(5)
        found = packing.pack_documents(given, capacity=64, task_pieces=task_pieces).collect()
        listed = sorted((str(r.doc_id), r.piece, r.start, r.length, r.ids_crc32) for r in found)
        assert listed == sorted((str(i), *rest) for i, *rest in _pieces(rows, 64))
        places = defaultdict(list)
        for r in found:
            places[r.sequence_id].append((r.offset, r.length))
        for held in places.values():
            held.sort()
            ends = np.cumsum([n for _, n in held])
            assert [at for at, _ in held] == [0, *ends[:-1]] and ends[-1] <= 64
        fewest = -(-sum(r.length for r in found) // 64)
        assert len(places) <= (1.15 if task_pieces == 7 else 1.02) * fewest + 1


def test_best_fit_takes_the_fullest_bin_with_room():
    sizes = np.array([6, 5, 4, 3, 2, 10, 12])
    assert packing.best_fit(sizes, 10).tolist() == [2, 3, 2, 3, 3, 1, 0]


def test_no_documents(spark):
    assert packing.pack_documents(spark.createDataFrame([], DOCS)).count() == 0
