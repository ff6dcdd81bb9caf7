"""Documents as token ids, packed into training sequences of one fixed length.

Texts are tokenized and packed in the same task, block by block, so nothing is shuffled and a
task holds one block at a time.  Within a block, pieces are placed from the longest to the
shortest, each into the sequence it fills best.  A segment tree over the free room of the open
sequences finds that sequence in logarithmic time.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How byte-level vocabularies part a text before merging: endings, words, numbers, marks, blanks.
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

# The tokenizer gives up on much longer runs of blanks, so such a run is tokenized in parts.
LONG_BLANK = re.compile(r"\s{4096}")

SCHEMA = ("sequence_id bigint, n_tokens int, input_ids binary, position_ids binary, "
          "cu_seqlens array<int>, doc_ids array<bigint>, doc_starts array<int>")


def tokenizer(ranks: str) -> tiktoken.Encoding:
    """The tokenizer of a rank file: a token in base 64 and its id on each line."""
    with open(ranks, "rb") as lines:
        merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(ranks), pat_str=PATTERN, mergeable_ranks=merges, special_tokens={})


def encoded(encode: Callable[[str], list[int]], text: str) -> list[int]:
    """The token ids of a text; no run of blanks is too long."""
    cuts = [0, *(run.end() for run in LONG_BLANK.finditer(text)), len(text)]
    return [token for a, b in zip(cuts, cuts[1:]) for token in encode(text[a:b])]


class Rooms:
    """Open sequences by their free room; finds the smallest room that is large enough."""

    def __init__(self, most: int):
        self.width = 1 << most.bit_length()
        self.filled = bytearray(2 * self.width)
        self.open: dict[int, list[int]] = {}

    def put(self, room: int, sequence: int) -> None:
        self.open.setdefault(room, []).append(sequence)
        node = room + self.width
        while node and not self.filled[node]:
            self.filled[node] = 1
            node //= 2

    def take(self, least: int) -> tuple[int, int] | None:
        """``(room, sequence)`` with the smallest room of at least ``least``, which is removed."""
        node = least + self.width
        while not self.filled[node]:
            while node & 1:  # a right child: what follows lies beyond its parent
                node //= 2
            if not node:
                return None
            node += 1
        while node < self.width:
            node = 2 * node + (not self.filled[2 * node])
        room = node - self.width
        sequence = self.open[room].pop()
        if not self.open[room]:
            self.filled[node] = 0
            while node > 1 and not (self.filled[node] or self.filled[node ^ 1]):
                node //= 2
                self.filled[node] = 0
        return room, sequence


def best_fit(sizes: list[int], length: int) -> list[list[int]]:
    """Pack pieces of at most ``length`` tokens; returns the pieces of each sequence."""
    rooms, sequences = Rooms(length), []
    for piece in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        room, at = rooms.take(sizes[piece]) or (length, len(sequences))
        if at == len(sequences):
            sequences.append([])
        sequences[at].append(piece)
        if room > sizes[piece]:
            rooms.put(room - sizes[piece], at)
    return sequences


def _packed(block: list[tuple[int | None, int, np.ndarray]], length: int, pad: int, kind: str,
            next_id: Callable[[], int]) -> pa.RecordBatch:
    """The sequences of one block of ``(document, start, tokens)`` pieces, one row each."""
    rows = []
    for pieces in best_fit([len(tokens) for _, _, tokens in block], length):
        parts = [block[i] for i in pieces]
        bounds = np.cumsum([0] + [len(tokens) for _, _, tokens in parts])
        ids, positions = np.full(length, pad, kind), np.zeros(length, kind)
        for (_, _, tokens), a, b in zip(parts, bounds, bounds[1:]):
            ids[a:b], positions[a:b] = tokens, np.arange(b - a)
        rows.append((next_id(), int(bounds[-1]), ids.tobytes(), positions.tobytes(), bounds.tolist(),
                     [doc for doc, _, _ in parts], [start for _, start, _ in parts]))
    types = [pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.list_(pa.int32()), pa.list_(pa.int64()),
             pa.list_(pa.int32())]
    names = [field.split()[0] for field in SCHEMA.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)


def pack_documents(docs: DataFrame, ranks: str, id: str = "doc_id", text: str = "text",
                   length: int = 2048, end: int = 50_256, pad: int | None = None,
                   block: int = 1 << 22) -> DataFrame:
    """One row per packed sequence of ``length`` token ids.

    ``ranks`` is the path of a tiktoken rank file, which every worker must be able to open.  A
    document's tokens are followed by ``end``; a longer one is cut into pieces of ``length``
    without losing a token.  ``block`` is the number of tokens that are packed together: it
    bounds a task's memory and costs at most the last, partly filled sequences of each block.

    ``input_ids`` is one row of the id matrix and ``position_ids`` restarts from 0 with each
    segment; both are little-endian 16-bit numbers, or 32-bit ones if ``end`` or ``length``
    needs them, and ``numpy.frombuffer(b"".join(rows), "<u2").reshape(-1, length)`` is the
    matrix.  ``cu_seqlens`` holds the bounds of the segments, ``doc_ids`` and ``doc_starts``
    say which document each one comes from and at which of its tokens it starts.
    ``sequence_id`` is unique and follows the order of the input.  Null and empty texts give
    no tokens; repeated rows are packed as often as they come; a null id stays null.
    """
    pad = end if pad is None else pad
    kind = "<u2" if max(end, pad, length) < 1 << 16 else "<u4"

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokenizer(ranks).encode_ordinary
        count = iter(range(TaskContext.get().partitionId() << 32, 1 << 62))
        held, waiting = [], 0
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_py()
                if not text:
                    continue
                tokens = np.array(encoded(encode, text) + [end], kind)
                for start in range(0, len(tokens), length):
                    held.append((doc, start, tokens[start:start + length]))
                waiting += len(tokens)
                if waiting >= block:
                    yield _packed(held, length, pad, kind, count.__next__)
                    held, waiting = [], 0
        if held:
            yield _packed(held, length, pad, kind, count.__next__)

    return docs.select(F.col(id).cast("bigint"), F.col(text)).mapInArrow(pack, SCHEMA)
