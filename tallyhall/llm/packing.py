"""Packing documents into training sequences of a fixed number of tokens.

Overlong documents are first cut into full windows. What is left of each document
is placed by best-fit decreasing: the longest rest first, always into the open
window with the least space that still takes it. A segment tree over the space
left finds that window. Packing runs where the text is read, over groups of a
bounded number of tokens, so nothing is shuffled and memory doesn't grow with the
input; each group leaves at most a few windows part-filled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tallyhall.llm.tokens import id_encoder

ID_BYTES = 4
GROUP_TOKENS = 2 << 20
ROWS_OUT = 1000
SEQUENCES = (
    "sequence_id long, ids binary, "
    "pieces array<struct<doc_id: long, start: long, length: long, doc_tokens: long, offset: long>>"
)
ARROW_SEQUENCES = pa.schema(
    [
        ("sequence_id", pa.int64()),
        ("ids", pa.binary()),
        ("pieces", pa.list_(pa.struct([(n, pa.int64()) for n in ("doc_id", "start", "length", "doc_tokens", "offset")]))),
    ]
)


class OpenWindows:
    """Open windows by the space they have left."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.windows: list[list] = [[] for _ in range(capacity + 1)]

    def _add(self, space: int, change: int) -> None:
        node = space + self.leaves
        while node:
            self.count[node] += change
            node >>= 1

    def put(self, space: int, window: list) -> None:
        self.windows[space].append(window)
        self._add(space, 1)

    def tightest(self, need: int) -> tuple[int, list] | None:
        """Take out the window with the least space of at least ``need``."""
        node = need + self.leaves
        while not self.count[node]:
            while node & 1:  # a right child: nothing to its right under this parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.count[2 * node] else 2 * node + 1
        space = node - self.leaves
        self._add(space, -1)
        return space, self.windows[space].pop()


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Windows as lists of positions in ``lengths``, each at most ``capacity`` long in total."""
    open_windows = OpenWindows(capacity)
    windows = []
    for item in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        found = open_windows.tightest(lengths[item])
        if found is None:
            found = capacity, []
            windows.append(found[1])
        space, window = found
        window.append(item)
        if space > lengths[item]:
            open_windows.put(space - lengths[item], window)
    return windows


def _sequences(docs: Iterable[tuple], capacity: int, group_tokens: int) -> Iterator[tuple[bytes, list[tuple]]]:
    """Ids and pieces of each sequence, from pairs of a document's id and packed token ids."""
    rests: list[tuple] = []
    held = 0

    def packed():
        for window in best_fit([len(r[0]) // ID_BYTES for r in rests], capacity):
            pieces, offset = [], 0
            for ids, doc, start, total in (rests[i] for i in window):
                pieces.append((doc, start, len(ids) // ID_BYTES, total, offset))
                offset += len(ids) // ID_BYTES
            yield b"".join(rests[i][0] for i in window), pieces

    for doc, ids in docs:
        total = len(ids) // ID_BYTES
        full = total - total % capacity
        for start in range(0, full, capacity):
            yield ids[start * ID_BYTES : (start + capacity) * ID_BYTES], [(doc, start, capacity, total, 0)]
        if total > full:
            rests.append((ids[full * ID_BYTES :], doc, full, total))
            held += total - full
        if held >= group_tokens:
            yield from packed()
            rests, held = [], 0
    yield from packed()


def pack_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int = 1024, end_id: int = 0, group_tokens: int = GROUP_TOKENS
) -> DataFrame:
    """Training sequences of at most ``capacity`` tokens that hold every token of ``docs`` once.

    ``docs`` has ``doc_id`` and ``text``. A document is its text's ids, without
    added special tokens, then ``end_id``; a null or empty text is that id alone.
    Each sequence has its ``ids`` (little-endian unsigned 32-bit), and its
    ``pieces`` in order: document, first token within it, length, the document's
    tokens and the offset within the sequence. Repeated rows are packed each on
    its own. An empty table gives no sequences.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = id_encoder(tokenizer_path)
        end = end_id.to_bytes(ID_BYTES, "little")
        number = TaskContext.get().partitionId() << 36

        def encoded():
            for batch in batches:
                for at in range(0, batch.num_rows, ROWS_OUT):
                    ids, texts = (c.to_pylist() for c in batch.slice(at, ROWS_OUT).columns)
                    yield from zip(ids, (tokens + end for tokens in encoder.encode(texts)))
            encoder.forget()

        def rows(found):
            columns = [
                pa.array(range(number, number + len(found)), pa.int64()),
                pa.array([ids for ids, _ in found], pa.binary()),
                pa.array(
                    [[dict(zip(("doc_id", "start", "length", "doc_tokens", "offset"), p)) for p in pieces] for _, pieces in found],
                    ARROW_SEQUENCES.field("pieces").type,
                ),
            ]
            return pa.RecordBatch.from_arrays(columns, schema=ARROW_SEQUENCES)

        found = []
        for sequence in _sequences(encoded(), capacity, group_tokens):
            found.append(sequence)
            if len(found) == ROWS_OUT:
                yield rows(found)
                number += len(found)
                found = []
        if found:
            yield rows(found)

    return docs.select("doc_id", "text").mapInArrow(pack, SEQUENCES)
