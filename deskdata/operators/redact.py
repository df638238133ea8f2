"""Removing very many known strings from texts at once.

All strings of a block form one automaton (Aho-Corasick), which finds every
one of them in a single pass over a text, however many there are. More strings
than one block holds take one more pass for each further block. Every few
passes the texts are written and read again, as all passes of one stage run at
the same time, each with an automaton in memory. A find counts
where it stands alone, with no letter or digit directly beside it, whatever
its case.

What replaces a find begins and ends with a letter and occurs in no string
sought. So a replacement can neither complete another string nor free one
beside it, and one pass leaves nothing to find.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskdata.config import fresh_dir

#: Passes, and so automata for each core, at work at the same time.
PASSES = 4


class _Fold(dict):
    """Each character regardless of case, always as one character."""

    def __missing__(self, code: int) -> int:
        one = chr(code).casefold()
        self[code] = ord(one if len(one) == 1 else chr(code).lower()[0])
        return self[code]


_FOLD = _Fold()


def folded(text: str) -> str:
    return text.lower() if text.isascii() else text.translate(_FOLD)


def automaton(strings: list[str]):
    import ahocorasick

    found = ahocorasick.Automaton()
    for string in strings:
        found.add_word(string, len(string))
    found.make_automaton()
    return found


def replaced(text: str | None, search, mark: str) -> str | None:
    """``text`` with ``mark`` for every find that stands alone; overlapping ones are replaced as one."""
    if not text:
        return text
    spans = []
    for last, length in search.iter(folded(text)):
        start, end = last + 1 - length, last + 1
        if not (start and text[start - 1].isalnum()) and not (end < len(text) and text[end].isalnum()):
            while spans and spans[-1][1] > start:
                start = min(start, spans.pop()[0])
            spans.append((start, end))
    if not spans:
        return text
    parts, at = [], 0
    for start, end in spans:
        parts += [text[at:start], mark]
        at = end
    return "".join([*parts, text[at:]])


@lru_cache(2)
def _search(block):
    """The automaton of a broadcast block, built once in each process."""
    return automaton(block.value)


def _blocks(strings: DataFrame, size: int) -> Iterator[list[str]]:
    block, held = [], 0
    for row in strings.toLocalIterator():
        block.append(folded(row[0]))
        held += len(row[0])
        if held >= size:
            yield block
            block, held = [], 0
    if block:
        yield block


def unused_mark(strings: DataFrame, word: str = "redacted") -> str:
    """A replacement that is part of none of the strings."""
    for turn in count():
        mark = word + "x" * turn
        if strings.filter(F.lower("string").contains(mark)).isEmpty():
            return mark


def without_strings(df: DataFrame, columns: list[str], strings: DataFrame, block_chars: int = 2_000_000) -> tuple[DataFrame, str]:
    """``df`` with every one of ``strings`` replaced in the given text columns, and the replacement.

    ``strings`` has one text column; its values are trimmed, and empty ones
    ignored. At most ``block_chars`` characters of them are held at once by
    the driver's iteration and by each automaton. A text that holds none stays
    as it is, NULL included.
    """
    spark = df.sparkSession
    sought = strings.select(F.trim(F.col(strings.columns[0])).alias("string")).filter("string <> ''").distinct()
    mark = unused_mark(sought)
    for turn, block in enumerate(_blocks(sought, block_chars)):
        if turn and turn % PASSES == 0:
            path = f"{fresh_dir(spark, 'redacted')}/texts"
            df.write.parquet(path)
            df = spark.read.parquet(path)
        shared = spark.sparkContext.broadcast(block)

        def clean(batches, shared=shared):
            search = _search(shared)
            for batch in batches:
                for name in columns:
                    texts = pa.array([replaced(t, search, mark) for t in batch[name].to_pylist()], batch[name].type)
                    batch = batch.set_column(batch.schema.get_field_index(name), name, texts)
                yield batch

        df = df.mapInArrow(clean, df.schema)
    return df, mark
