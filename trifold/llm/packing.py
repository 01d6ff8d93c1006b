"""Packing of tokenized documents into fixed-length training sequences.

Bounded-space online packing: every task keeps a fixed number of open
sequences, puts each piece into the one it fits best, and emits the fullest
when none has room.  What stays open at the end of the tasks is merged.
"""

from __future__ import annotations

import os
from array import array

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trifold.session import reliable_checkpoint

LENGTH = 4096
OPEN = 64  # sequences that a task keeps open
LEAST_CUT = 32  # tokens of room for which a piece is cut to fill a sequence
TASKS_PER_MERGE = 64
CACHED_WORDS = 900_000
TEXTS = 16  # encoded together
WORD_END = "</w>"  # how such a tokenizer marks the last token of a word

_SCHEMA = "doc_id {id}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, task int"
_NAMES = [c.split()[0] for c in _SCHEMA.split(", ")]


class WordEncoder:
    """Token ids of whole texts by a tokenizer that drops white space.

    Such a tokenizer never joins characters across a space or line feed, so
    each run between them is encoded once and kept, up to ``CACHED_WORDS``.
    The ids are those that the tokenizer gives for the whole text; names of
    special tokens in a text become these tokens, as the tokenizer has it.
    """

    _made: dict[str, "WordEncoder"] = {}

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {}
        tokens = self.tokenizer.get_vocab(with_added_tokens=True)
        self.last = np.zeros(max(tokens.values()) + 1, bool)
        self.last[[i for token, i in tokens.items() if token.endswith(WORD_END)]] = True

    @classmethod
    def of(cls, path: str) -> "WordEncoder":
        """The encoder for a tokenizer file, one for each Python process."""
        if path not in cls._made:
            cls._made[path] = cls(path)
        return cls._made[path]

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit integers."""
        return self.encode_all([text])[0]

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """The ids of each text; new words of all texts are learned together."""
        known = self.known
        runs = [text.replace("\n", " ").split(" ") for text in texts]
        new = set().union(*runs).difference(known)
        if new:
            if len(known) + 2 * len(new) > CACHED_WORDS:
                known.clear()
                new = set().union(*runs)
            self._learn(new)
        return [b"".join(map(known.__getitem__, words)) for words in runs]

    def _learn(self, new: set[str]) -> None:
        """Encode new words; those that differ by A-Z or a last full stop or comma share one encoding.

        Only words whose lower case is all letters are taken apart or encoded
        together: a combining mark would join the full stop behind it.
        """
        known, built, wanted = self.known, [], {""}
        for word in new:
            stem, tail = word.lower() if word.isascii() and "<" not in word else word, ""
            if stem[-1:] in (".", ",") and stem[:-1].lower().isalpha():
                stem, tail = stem[:-1], stem[-1]
                wanted.add(tail)
            wanted.add(stem)
            if tail or stem != word:
                built.append((word, stem, tail))
        wanted = wanted.difference(known)
        letters = [s for s in wanted if s.lower().isalpha()]
        ids = np.array(self.tokenizer.encode(" ".join(letters), add_special_tokens=False).ids, np.uint32)
        ends = (4 * (np.flatnonzero(self.last[ids]) + 1)).tolist()
        if len(ends) == len(letters):
            data = ids.tobytes()
            known.update((s, data[a:b]) for s, a, b in zip(letters, [0, *ends], ends))
            wanted.difference_update(letters)
        rest = list(wanted)
        for word, found in zip(rest, self.tokenizer.encode_batch_fast(rest, add_special_tokens=False)):
            known[word] = array("I", found.ids).tobytes()
        for word, stem, tail in built:
            known[word] = known[stem] + known[tail]


class Packer:
    """Open sequences of one task.  A piece is ``(doc_id, start, ids, doc_tokens)``."""

    def __init__(self, length: int, slots: int):
        self.length, self.slots = length, slots
        self.open: list[list] = []
        self.room = np.zeros(0, np.int64)

    def add(self, piece: tuple):
        """Place a piece; yields the sequences that this closes."""
        doc, start, ids, total = piece
        while len(ids):
            n = len(ids) // 4
            if n >= self.length:
                yield [(doc, start, ids[: 4 * self.length], total)]
                ids, start = ids[4 * self.length :], start + self.length
                continue
            fits = np.flatnonzero(self.room >= n)
            if len(fits):
                at = fits[self.room[fits].argmin()]
                self.open[at].append((doc, start, ids, total))
                self.room[at] -= n
                if self.room[at] == 0:
                    yield self._close(at)
                return
            if len(self.open) < self.slots:
                self.open.append([(doc, start, ids, total)])
                self.room = np.append(self.room, self.length - n)
                return
            at = int(self.room.argmin())
            if self.slots == 1 or self.room[at] >= LEAST_CUT:
                cut = int(self.room[at])
                self.open[at].append((doc, start, ids[: 4 * cut], total))
                ids, start = ids[4 * cut :], start + cut
            yield self._close(at)

    def _close(self, at: int) -> list:
        self.room = np.delete(self.room, at)
        return self.open.pop(at)


def _rows(sequences, task: int, first: int | None, types: dict):
    """Record batches of the pieces of ``sequences``, numbered from ``first``; unnumbered when it is null."""
    held: list[tuple] = []
    size = 0
    for n, sequence in enumerate(sequences):
        offset = 0
        for doc, start, ids, total in sequence:
            length = len(ids) // 4
            held.append((doc, start, length, ids, total, None if first is None else first + n, offset, task))
            offset += length
            size += len(ids)
        if size > 1 << 23:
            yield _batch(held, types)
            held, size = [], 0
    if held:
        yield _batch(held, types)


def _batch(rows: list[tuple], types: dict) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, types[n]) for n, c in zip(_NAMES, zip(*rows))], _NAMES)


def pack(docs: DataFrame, tokenizer: str, end_id: int = 2, length: int = LENGTH, slots: int = OPEN) -> DataFrame:
    """``(doc_id, start, length, ids, doc_tokens, sequence_id, offset)``: the pieces of all packed sequences.

    Every text is encoded whole by the tokenizer file ``tokenizer`` (one that
    drops white space), followed by ``end_id``; a null or empty text is just
    that id.  A piece holds the ``length`` ids of its document after the first
    ``start``, as little-endian unsigned 32-bit integers in ``ids``, and lies
    at ``offset`` in its sequence.  Every id lies in exactly one piece, and no
    sequence is longer than ``length``.  Repeated rows are packed each on
    their own; other columns are ignored; an empty table gives no pieces.

    Documents that are longer than a sequence fill whole ones; the rest of
    them, and shorter documents, stay in one piece unless every open sequence
    is too full.  Then the fullest is filled up by a cut and emitted.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    schema = _SCHEMA.format(id=docs.schema["doc_id"].dataType.simpleString())
    types = {f.name: f.type for f in to_arrow_schema(docs.sparkSession.createDataFrame([], schema).schema)}
    end = array("I", [end_id]).tobytes()

    def first_pass(batches):
        encoder, packer, task = WordEncoder.of(tokenizer), Packer(length, slots), TaskContext.get().partitionId()

        def closed():
            for batch in batches:
                for at in range(0, batch.num_rows, TEXTS):
                    part = batch.slice(at, TEXTS)
                    texts = [text or "" for text in part.column("text").to_pylist()]
                    for doc, ids in zip(part.column("doc_id").to_pylist(), encoder.encode_all(texts)):
                        yield from packer.add((doc, 0, ids + end, len(ids) // 4 + 1))

        yield from _rows(closed(), task, task << 32, types)
        yield from _rows(packer.open, task, None, types)

    def merge(batches):
        packer, tail, task = Packer(length, slots), Packer(length, 1), TaskContext.get().partitionId()

        def closed():
            for batch in batches:
                for row in batch.to_pylist():
                    yield from packer.add((row["doc_id"], row["start"], row["ids"], row["doc_tokens"]))
            for sequence in packer.open:
                for piece in sequence:
                    yield from tail.add(piece)
            yield from tail.open

        yield from _rows(closed(), task, (1 << 62) + (task << 32), types)

    packed = reliable_checkpoint(docs.select("doc_id", "text").mapInArrow(first_pass, schema))
    left = packed.where("sequence_id is null")
    tasks = left.agg(F.max("task")).first()[0] or 0
    merged = reliable_checkpoint(left.repartition(tasks // TASKS_PER_MERGE + 1, F.floor(F.col("task") / TASKS_PER_MERGE)).mapInArrow(merge, schema))
    return packed.where("sequence_id is not null").union(merged).drop("task")
