"""Toxicity scores that see through disguised spelling.

A writer who hides an insult sends the intended letters through a noisy
channel: digits and symbols for letters ("1d10t"), spaces or dots between them
("i d i o t"), letters repeated at will. Each disguised word is a lattice of
the letters it may stand for; a Viterbi search under a character trigram model
of the corpus finds the likeliest path. The restored words are scored together
with the plain ones, and so are words without their repeated letters and words
that one space breaks in two ("idi ot", "id 10t").

The scorer is a list of words and word beginnings, learned from labelled
documents: every one that toxic documents hold more often than chance explains
is an entry, and carries the share of toxic documents among those that hold it
and no stronger one.
The same is asked again of the toxic documents left without an entry, where
rarer words stand out. A text's score is that of its strongest entry, or the
rate of toxic documents without any. Null and empty texts score that rate.
"""

from __future__ import annotations

import re
from functools import partial
from math import log

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskdata.llm.labelled import labelled_sample
from deskdata.llm.text import Words, buffers, mix, shingle_sets, slices, span_hashes, words
from deskdata.operators.reuse import materialize

#: Letters that a disguising character may stand for.
STANDS_FOR = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l",
}
#: Characters that may stand between the letters of a word without a meaning.
FILLERS = ".-_*'~"
#: Word beginnings that are features besides the whole word, in bytes.
STEMS = (4, 5, 6)
_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_DISGUISE = np.zeros(256, bool)
_DISGUISE[[ord(c) for c in "0123456789@$!|+(" + FILLERS]] = True
#: Classes of the character model: a to z, anything else that is a letter, and the edge of a word.
_CLASS = np.full(256, 27)
_CLASS[_LETTER] = 26
_CLASS[65:91] = _CLASS[97:123] = np.arange(26)
_REMEMBERED = 200_000
#: Bytes of the longest part of a word that one space breaks in two.
_PART = 12
_SIGNS = np.zeros(256, bool)
_SIGNS[[ord(c) for c in STANDS_FOR if c < "\x80"]] = True
_SIGN = re.compile("[" + re.escape("".join(STANDS_FOR) + FILLERS) + "]")
_REPEATED = re.compile(r"([^\W\d_])\1+")


def letter_model(texts: DataFrame) -> np.ndarray:
    """Log-probability of a character class given the two before it, from every word of all texts."""

    def count(batches):
        total = np.zeros(28**3, np.int64)
        for batch in slices(batches):
            data, _ = buffers(batch["text"])
            codes = _CLASS[data]
            codes = np.concatenate([[27, 27], codes, [27]])
            total += np.bincount((codes[:-2] * 28 + codes[1:-1]) * 28 + codes[2:], minlength=28**3)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["code", "times"])

    counts = np.zeros(28**3)
    for row in texts.select("text").mapInArrow(count, "code long, times long").groupBy("code").agg(F.sum("times")).collect():
        counts[row[0]] = row[1]
    counts = counts.reshape(28, 28, 28)
    one = (counts.sum((0, 1)) + 1) / (counts.sum() + 28)
    two = (counts.sum(0) + 20 * one) / (counts.sum((0, 1))[:, None] + 20)
    return np.log((counts + 20 * two) / (counts.sum(2, keepdims=True) + 20))


def restore(word: str, model: list) -> str:
    """The likeliest intended letters of a disguised word. White space in it may part words or not."""
    best = {(27, 27): (0.0, None)}
    before = ""
    for char in word.lower():
        if "a" <= char <= "z" or ord(char) > 127 and char not in STANDS_FOR:
            arcs = [(char, 0.0)] + ([("", -1.0)] if char == before else [])
            before = char
        elif char in STANDS_FOR:
            arcs = [(c, -0.5) for c in STANDS_FOR[char]] + ([("", -4.0)] if char in "!|+(" else [])
            before = char
        else:
            arcs = [("", 0.0)] + ([(" ", 0.0)] if char == " " else [])
        reached: dict = {}
        for (a, b), (score, said) in best.items():
            for letter, cost in arcs:
                c = 27 if letter == " " else min(ord(letter) - 97, 26) if letter else -1
                state = (b, c) if letter else (a, b)
                value = score + cost + (model[a][b][c] if letter else 0.0)
                if state not in reached or value > reached[state][0]:
                    reached[state] = (value, (said, letter) if letter else said)
        best = reached
    said = max(((score + model[a][b][27], said) for (a, b), (score, said) in best.items()), key=lambda end: end[0])[1]
    letters = []
    while said:
        said, letter = said
        letters.append(letter)
    return "".join(reversed(letters))


def _readings(span: str, model: list) -> str:
    """All that a span may say, one after the other.

    A spaced word is also read without the single letters next to it ("a" in
    "a l o s e r"), and repeated letters as two and as one.
    """
    parts = span.split()
    said = {span.lower()} if len(parts) == 1 else set()
    if len(parts) == 2:
        said.add(restore(span, model))
    elif len(parts) > 2:
        said |= {restore(" ".join(some), model) for some in (parts, parts[1:], parts[:-1], parts[1:-1])}
    elif _SIGN.search(span):
        said.add(restore(span, model))
    said |= {_REPEATED.sub(r"\1\1", s) for s in said} | {_REPEATED.sub(r"\1", s) for s in said}
    return " ".join(sorted(said))


def _disguised(found: Words) -> tuple[np.ndarray, np.ndarray]:
    """First and last word of every span that may hide a word.

    That is one word with signs or repeated letters, such a word with signs and a neighbour,
    or three or more single characters in a row.
    """
    data, starts, ends = found.data, found.starts, found.ends
    if not len(starts):
        return starts, starts
    money = np.zeros(len(data), bool)
    for sign in ("€".encode(), "£".encode()):
        at = np.flatnonzero(data[len(sign) - 1 :] == sign[-1])
        for k in range(len(sign)):
            at = at[data[at + k] == sign[k]]
        for k in range(len(sign)):
            money[at + k] = True
    letter = _LETTER[data] & ~money
    digit = (data >= 48) & (data < 58)
    odd = _DISGUISE[data] | money
    odd[1:-1] &= letter[2:] | letter[:-2] | odd[:-2] & odd[2:]
    odd[1:] |= letter[1:] & (data[1:] < 128) & (data[1:] | 32 == data[:-1] | 32)
    inside, letters, signs, chars = (
        np.concatenate([[0], np.cumsum(flags)])
        for flags in (odd, letter, (letter | digit) & (data & 192 != 128), data & 192 != 128)
    )
    # fillers and other marks behind the last character that can be a letter are punctuation
    last = np.maximum.accumulate(np.where(letter | digit | money | _SIGNS[data], np.arange(len(data)), -1))
    end = np.maximum(last[ends - 1] + 1, starts)
    mixed = np.flatnonzero((inside[end] > inside[starts]) & (letters[end] > letters[starts]))
    single = (signs[ends] - signs[starts] == 1) | (chars[ends] - chars[starts] == 1)
    doc = np.searchsorted(found.first, np.arange(len(starts)), "right")
    change = np.flatnonzero(np.diff(np.where(single, doc, 0), prepend=0, append=0))
    low, high = change[:-1], change[1:] - 1
    spaced = single[low] & (high - low >= 2) & (letters[ends[high]] > letters[starts[low]])
    sign = np.concatenate([[0], np.cumsum(digit | money | _SIGNS[data])])
    short = ends - starts <= _PART
    signed = short & (sign[end] > sign[starts]) & (letters[end] > letters[starts])
    pair = np.flatnonzero((signed[1:] | signed[:-1]) & short[1:] & short[:-1] & (doc[1:] == doc[:-1]) & ~(single[1:] & single[:-1]))
    return np.concatenate([mixed, low[spaced], pair]), np.concatenate([mixed, high[spaced], pair + 1])


def _broken(texts: pa.Array, keys: np.ndarray, model: list) -> tuple[np.ndarray, np.ndarray]:
    """Entries among the words that one space breaks in two, as places in ``keys``, and the text each stands in.

    Neighbours that form an entry are looked up first; the lattice then says whether the space parts words.
    """
    data, offsets = buffers(texts)
    letter = np.concatenate([[False], _LETTER[data], [False]])
    starts, ends = np.flatnonzero(letter[1:-1] & ~letter[:-2]), np.flatnonzero(letter[1:-1] & ~letter[2:]) + 1
    short = ends - starts <= _PART
    near = np.flatnonzero(short[1:] & short[:-1] & (starts[1:] == ends[:-1] + 1))
    near = near[data[ends[near]] == 32]
    low, high = starts[near], ends[near + 1]
    text = np.searchsorted(offsets, low, "right") - 1
    whole = high <= offsets[text + 1]
    low, high, text = low[whole], high[whole], text[whole]
    solid = data != 32
    place = np.concatenate([[0], np.cumsum(solid)])
    hashes = span_hashes(data[solid], place[low], place[high], fold=True)
    at = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
    hits = np.flatnonzero(keys[at] == hashes)
    said = [restore(data[low[i] : high[i]].tobytes().decode(errors="replace"), model) for i in hits.tolist()]
    hits = hits[np.array([" " not in s for s in said], bool)]
    return at[hits], text[hits]


def _features(texts: pa.Array, model: list, known: dict[int, str]) -> tuple[np.ndarray, np.ndarray]:
    """Feature hashes of each text's words, plain and restored, and the text each belongs to."""
    found = words(texts)
    low, high = _disguised(found)
    restored, owner = [], np.searchsorted(found.first, low, "right") - 1
    keys = np.where(low == high, found.hashes[low], span_hashes(found.data, found.starts[low], found.ends[high], fold=True))
    for key, a, b in zip(keys.tolist(), found.starts[low].tolist(), found.ends[high].tolist(), strict=True):
        if key not in known:
            if len(known) >= _REMEMBERED:
                known.clear()
            known[key] = _readings(found.data[a:b].tobytes().decode(), model)
        restored.append(known[key])
    out, owners = [], []
    for part, of in ((texts, None), (pa.array(restored, pa.string()), owner)):
        data, offsets = buffers(part)
        letter = _LETTER[data]
        edge = np.ones(len(data) + 1, bool)
        edge[1:-1] = ~letter[:-1]
        edge[offsets] = True
        starts = np.flatnonzero(edge[:-1] & letter)
        edge[:-1] = ~letter
        edge[offsets] = edge[-1] = True
        ends = np.flatnonzero(edge[1:] & letter) + 1
        text = np.searchsorted(offsets, starts, "right") - 1
        text = text if of is None else of[text]
        out.append(span_hashes(data, starts, ends, fold=True))
        owners.append(text)
        for n in STEMS:
            long = ends - starts > n
            out.append(span_hashes(data, starts[long], starts[long] + n, fold=True) + np.uint64(n))
            owners.append(text[long])
    return np.concatenate(out), np.concatenate(owners)


def _without_copies(sample: DataFrame) -> pd.DataFrame:
    """``doc_id, label`` of the sample, with one document of each group of copies and near copies.

    All words of a text that was copied often would else look like signs of its label.
    Near copies agree in most of their shingles, so also in the smallest by one of three orders.
    """

    def sign(batches):
        for batch in slices(batches):
            shingles, first = shingle_sets(words(batch["text"]))
            least = np.zeros((3, batch.num_rows), np.int64)
            some = np.diff(first) > 0
            for k in range(3 if some.any() else 0):
                least[k, some] = np.minimum.reduceat(mix(shingles + np.uint64(k)), first[:-1][some]).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["label"], *map(pa.array, least)], ["doc_id", "label", "a", "b", "c"])

    found = sample.mapInArrow(sign, "doc_id long, label int, a long, b long, c long").toPandas().sort_values(["doc_id", "a"])
    for order in "abc":
        found = found.drop_duplicates(["label", order])
    return found[["doc_id", "label"]]


def _evidence(toxic, clean, rate: float):
    """How much likelier (as a logarithm) these counts are at their own share of toxic documents than at ``rate``; 0 below it."""
    share = toxic / (toxic + clean)
    value = toxic * np.log(share / rate) + clean * np.log(np.maximum(1 - share, 1e-300) / (1 - rate))
    return value.where(share > rate, 0.0)


def learn_entries(sample: DataFrame, model: list, support: int = 3, precision: float = 0.8) -> tuple:
    """(sorted feature hashes, their scores, score without any) from ``doc_id, text, label`` rows.

    The driver weighs every feature that passes ``support`` and ``precision``; the bounded sample bounds them.
    """

    def explode(batches):
        known: dict[int, str] = {}
        for batch in slices(batches):
            features, owners = _features(batch["text"], model, known)
            pairs = np.unique(np.stack([owners.astype(np.uint64), features]), axis=1)
            of = pa.array(pairs[0].astype(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(of), batch["label"].take(of), pa.array(pairs[1].view(np.int64))],
                ["doc_id", "label", "feature"],
            )

    kept = _without_copies(sample)
    toxic, clean = int((kept["label"] == 1).sum()), int((kept["label"] == 0).sum())
    if not toxic or not clean:
        return np.empty(0, np.uint64), np.empty(0), 0.0 if not toxic else 1.0
    ids = sample.sparkSession.createDataFrame([(i,) for i in kept["doc_id"].tolist()], "doc_id long")
    sample = sample.join(F.broadcast(ids), "doc_id", "left_semi")
    held = materialize(sample.mapInArrow(explode, "doc_id long, label int, feature long"))
    counts = held.groupBy("feature").agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
    tried = log(counts.filter(F.col("toxic") + F.col("clean") >= support).count() + 1)
    strong = counts.filter((F.col("toxic") >= support) & (F.col("toxic") >= precision * (F.col("toxic") + F.col("clean"))))
    table = held.join(F.broadcast(strong), "feature").toPandas()
    left, rest = table[table["label"] == 1], toxic
    chosen = []
    while len(left):
        found = left.groupby("feature").agg(gain=("doc_id", "size"), toxic=("toxic", "first"), clean=("clean", "first"))
        found = found[(found["gain"] >= support) & (_evidence(found["gain"], found["clean"], rest / (rest + clean)) > tried)]
        if not len(found):
            break
        chosen += found.index.tolist()
        explained = left.loc[left["feature"].isin(found.index), "doc_id"].unique()
        left, rest = left[~left["doc_id"].isin(explained)], rest - len(explained)
    table = table[table["feature"].isin(chosen)]
    table = table.assign(share=table["toxic"] / (table["toxic"] + table["clean"] + 1))
    # a doubtful entry is judged by the documents that hold no stronger one
    decided = table.sort_values(["share", "feature"], ascending=[False, True]).drop_duplicates("doc_id").groupby("feature")["label"]
    entries = table.groupby("feature")[["share"]].first().join(decided.agg(["sum", "size"])).fillna(0)
    scores = (entries["sum"] + entries["share"]) / (entries["size"] + 1)
    keys = entries.index.to_numpy(np.int64).view(np.uint64)
    order = np.argsort(keys)
    return keys[order], scores.to_numpy(float)[order], rest / (rest + clean + 1)


def _score(batches, columns: list[str], model: list, entries: tuple):
    keys, scores, otherwise = entries
    known: dict[int, str] = {}
    for batch in slices(batches):
        out = np.full(batch.num_rows, otherwise)
        if len(keys):
            features, owners = _features(batch["text"], model, known)
            at = np.minimum(np.searchsorted(keys, features), len(keys) - 1)
            hit = keys[at] == features
            np.maximum.at(out, owners[hit], scores[at[hit]])
            at, owners = _broken(batch["text"], keys, model)
            np.maximum.at(out, owners, scores[at])
        yield pa.RecordBatch.from_arrays([*(batch[c] for c in columns), pa.array(out)], [*columns, "score"])


def score_toxicity(documents: DataFrame, labels: DataFrame, keep: list[str] | None = None, per_label: int = 5_000) -> DataFrame:
    """The ``keep`` columns (by default ``doc_id``) of every document, with its ``score`` between 0 and 1.

    ``labels`` has ``doc_id`` and ``label`` (1: toxic); the words are learned
    from at most ``per_label`` documents of each label, the letter model from
    all texts. Only texts enter a score.
    """
    keep = keep or ["doc_id"]
    model = letter_model(documents).tolist()
    entries = learn_entries(labelled_sample(documents, labels, per_label), model)
    given = documents.select(*dict.fromkeys([*keep, "text"]))
    schema = given.select(*keep).withColumn("score", F.lit(0.0)).schema
    return given.mapInArrow(partial(_score, columns=keep, model=model, entries=entries), schema)
