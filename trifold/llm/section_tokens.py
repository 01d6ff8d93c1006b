"""Token counts of the sections of a document, from one encoding of the whole text.

Encoding sections one by one gives other tokens than the document has, since
tokens may cross a border.  Here each text is encoded once, the byte span of
every token is known from the lengths of the tokens, and the spans are joined
with the sections' intervals.
"""

from __future__ import annotations

import base64
import os
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

LONG_SPACE = re.compile(r"[^\S\x1c-\x1f]{10000,}")  # white space that the pattern's search could not take in one go

_encoders: dict[tuple[str, str], tuple] = {}


def byte_encoder(path: str, pattern: str = PATTERN) -> tuple:
    """The encoding of a ``.tiktoken`` rank file and the byte length of each of its tokens, once for each process."""
    if (path, pattern) not in _encoders:
        import tiktoken

        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, rank in ranks.items():
            lengths[rank] = len(token)
        name = os.path.basename(path)
        _encoders[path, pattern] = tiktoken.Encoding(name, pat_str=pattern, mergeable_ranks=ranks, special_tokens={}), lengths
    return _encoders[path, pattern]


def encode(encoder, text: str) -> np.ndarray:
    """Token ids of a whole text, long runs of white space included.

    The pattern takes all of a run but its last character as one piece, or the
    whole run at the end of the text.  Long ones are handed over as such
    pieces, since searching them would exhaust the stack.
    """
    found, at = [], 0
    for run in LONG_SPACE.finditer(text):
        end = run.end() - (run.end() < len(text))
        found += [encoder.encode_to_numpy(text[at : run.start()], disallowed_special=()), encoder._encode_single_piece(text[run.start() : end])]
        at = end
    return np.concatenate([*found, encoder.encode_to_numpy(text[at:], disallowed_special=())]).astype(np.int64)


def tokens_by_section(token_ends: np.ndarray, section_starts: np.ndarray, size: int) -> np.ndarray:
    """How many tokens each section gets.

    Sections start at ``section_starts`` (the first at 0) and reach to the
    next; ``token_ends`` are the ends of the tokens, which cover ``size``
    bytes.  A token that crosses a border goes to the section that holds most
    of its bytes, the earlier one when they hold the same.
    """
    starts = np.concatenate([[0], token_ends[:-1]])
    first = np.searchsorted(section_starts, starts, "right") - 1
    last = np.searchsorted(section_starts, token_ends - 1, "right") - 1
    borders = np.append(section_starts, size)
    for i in np.flatnonzero(first != last):
        cuts = np.clip(borders[first[i] : last[i] + 2], starts[i], token_ends[i])
        first[i] += int(np.diff(cuts).argmax())
    return np.bincount(first, minlength=len(section_starts))


def section_token_counts(docs: DataFrame, ranks: str, separator: str = "\n") -> DataFrame:
    """``(doc_id, section, start, n_bytes, n_tokens)`` for every section of every text.

    Sections are numbered from 0 and each ends after a ``separator`` (or at
    the end of the text), so they cover the text; ``start`` and ``n_bytes``
    are positions in its UTF-8 bytes.  ``ranks`` is the path of a byte-level
    ``.tiktoken`` file.  The counts of a document add up to its tokens; a
    token across a border goes to the section with most of its bytes, the
    earlier one in a tie.  An empty text is one empty section without tokens,
    and so is a null text.  Repeated rows are counted each on their own; other
    columns are ignored.
    """
    from pyspark.sql.pandas.types import to_arrow_type

    id_type = to_arrow_type(docs.schema["doc_id"].dataType)
    mark = separator.encode()
    names = ["section", "start", "n_bytes", "n_tokens"]

    def run(batches):
        encoder, lengths = byte_encoder(ranks)
        for batch in batches:
            taken, columns = [], [[] for _ in names]
            for text in batch.column("text"):
                text = text.as_py() or ""
                data = text.encode()
                starts = [0]
                while (at := data.find(mark, starts[-1])) >= 0 and at + len(mark) < len(data):
                    starts.append(at + len(mark))
                starts = np.array(starts)
                tokens = encode(encoder, text)
                counts = tokens_by_section(np.cumsum(lengths[tokens]), starts, len(data)) if data else np.zeros(1, np.int64)
                taken.append(len(starts))
                for column, values in zip(columns, (np.arange(len(starts)), starts, np.diff(starts, append=len(data)), counts)):
                    column.append(values)
            ids = batch.column("doc_id").take(pa.array(np.repeat(np.arange(len(taken)), taken)))
            yield pa.RecordBatch.from_arrays([ids.cast(id_type), *[pa.array(np.concatenate(c).astype(np.int64)) for c in columns]], ["doc_id", *names])

    id_name = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_name}, section long, start long, n_bytes long, n_tokens long")
