"""Pack documents into training sequences with sum-of-squares bin packing (Csirik et al., 2006).

An array counts the open windows (bins) at each fill level. Each document is placed at the level
that minimizes the sum of squared counts, which keeps a variety of gap sizes for later documents.
The algorithm is online, so each task packs documents as it tokenizes them, with no token shuffle.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, islice
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.llm.tasks import Batches, iter_chunks
from chartlake.llm.tokens import ID_BYTES, Encoder

_PIECE_FIELDS = ("doc_id", "start", "length", "doc_tokens", "offset")
_ENCODE_BATCH_BYTES = 2 << 20
_TOKENS_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class Piece:
    """A contiguous slice of token ``ids`` at ``start`` in a document of ``doc_tokens`` tokens."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: bytes

    def __len__(self) -> int:
        return len(self.ids) // ID_BYTES

    def part(self, start: int, end: int) -> Piece:
        """Return the slice ``[start, end)``, with token offsets relative to this piece."""
        ids = self.ids[start * ID_BYTES : end * ID_BYTES]
        return Piece(self.doc_id, self.doc_tokens, self.start + start, ids)


Window = list[Piece]


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    pad_id: int = 0,
    capacity: int = 2048,
    max_gap: int = 7,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize and pack documents into one row per sequence. Every token appears exactly once.

    Each document is encoded as its token ids followed by ``eos_id``, so a null or empty text yields
    only that id. Every row counts as a document, even if its ``doc_id`` is null or duplicated.
    ``tokenizer_path`` is read on the driver; see ``Encoder`` for details on it and ``by_word``.

    A document is split if it exceeds ``capacity``, or to fill a window with more than ``max_gap``
    free slots at the end of the task's input; setting ``max_gap`` to ``capacity`` disables the
    latter. The packing depends on the input partitioning, but not on row order within a partition.

    - ``sequence_id``: unique, but not consecutive.
    - ``ids``: little-endian uint32 token ids, of which the first ``n_tokens`` are not padding. They
      are padded to ``capacity`` with ``pad_id``, unless ``n_tokens`` is a power of two.
    - ``pieces``: each piece's ``doc_id``, its ``start`` within the document's ``doc_tokens``
      tokens, its ``length``, and its ``offset`` in the sequence.
    """
    if capacity < 1 or max_gap < 0:
        raise ValueError("capacity must be positive, and max_gap must not be negative")
    definition = Path(tokenizer_path).read_text("utf-8")
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )
    eos, pad = (token_id.to_bytes(ID_BYTES, "little") for token_id in (eos_id, pad_id))

    def tokenize_documents(batches: Batches) -> Iterator[Piece]:
        # Workers keep their copy of a broadcast, so the encoder's word cache persists across tasks.
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = Encoder(
                broadcast_state.value["definition"], by_word
            )
        encode = broadcast_state.value["encoder"].encode
        for chunk in iter_chunks(batches, _ENCODE_BATCH_BYTES):
            for doc_id, ids in zip(chunk["doc_id"].to_pylist(), encode(chunk["text"])):
                yield Piece(doc_id, len(ids) // ID_BYTES + 1, 0, ids + eos)

    def pack_partition(batches: Batches) -> Batches:
        windows = pack_online(tokenize_documents(batches), capacity, max_gap)
        while window_batch := list(islice(windows, _TOKENS_PER_BATCH // capacity + 1)):
            yield _build_sequence_batch(window_batch, capacity, pad)

    texts = docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )
    piece_schema = ", ".join(f"{name}: long" for name in _PIECE_FIELDS)
    packed = texts.sortWithinPartitions("doc_id", "text").mapInArrow(
        pack_partition,
        f"n_tokens long, ids binary, pieces array<struct<{piece_schema}>>",
    )
    return packed.select(F.monotonically_increasing_id().alias("sequence_id"), "*")


def pack_online(
    documents: Iterable[Piece], capacity: int, max_gap: int
) -> Iterator[Window]:
    """Yield packed windows as they close, keeping at most ``2 * capacity`` windows open."""
    open_windows = WindowsByFillLevel(capacity)
    for document in documents:
        for start in range(0, len(document), capacity):
            if full_window := open_windows.place(
                document.part(start, start + capacity)
            ):
                yield full_window
        if len(open_windows) >= 2 * capacity:
            yield from _fill_window_gaps(open_windows.drain(), capacity, max_gap)
    yield from _fill_window_gaps(open_windows.drain(), capacity, max_gap)


class WindowsByFillLevel:
    """Partially filled windows, indexed by token count."""

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._counts = np.zeros(capacity + 1, np.int32)
        self._windows: list[list[Window]] = [[] for _ in range(capacity)]

    def __len__(self) -> int:
        return int(self._counts.sum())

    def best_level(self, size: int) -> int:
        """Return the fill level at which adding ``size`` tokens minimizes the sum of squares.

        Level 0 means a new window. Ties go to the highest level.
        """
        source = self._counts[: self._capacity - size + 1]
        target = self._counts[size:]
        costs = np.where(source > 0, 2 * (target - source + 1), np.iinfo(np.int32).max)
        costs[0] = 2 * target[0] + 1
        # A window that becomes full is no longer counted.
        costs[-1] -= 1
        return len(costs) - 1 - int(costs[::-1].argmin())

    def place(self, piece: Piece) -> Window | None:
        """Add a piece to a window at the best level, and return that window if it is now full."""
        level, window = self.best_level(len(piece)), []
        if level:
            window = self._windows[level].pop()
            self._counts[level] -= 1
        window.append(piece)
        level += len(piece)
        if level == self._capacity:
            return window
        self._windows[level].append(window)
        self._counts[level] += 1
        return None

    def drain(self) -> Iterator[Window]:
        """Remove and yield all windows in ascending order of fill level."""
        self._counts[:] = 0
        for windows in self._windows:
            yield from windows
            windows.clear()


def _fill_window_gaps(
    windows: Iterable[Window], capacity: int, max_gap: int
) -> Iterator[Window]:
    """Fill gaps in the fullest windows with pieces from the emptiest, splitting them as needed."""
    pending = deque(windows)
    while pending:
        window = pending.pop()
        gap = capacity - sum(map(len, window))
        while gap > max_gap and pending:
            piece = pending[0].pop()
            window.append(piece.part(0, gap))
            if len(piece) > gap:
                pending[0].append(piece.part(gap, len(piece)))
            elif not pending[0]:
                pending.popleft()
            gap -= len(window[-1])
        yield window


def _build_sequence_batch(
    windows: list[Window], capacity: int, pad: bytes
) -> pa.RecordBatch:
    token_counts, sequences, pieces = [], [], []
    for window in windows:
        *offsets, n_tokens = accumulate(map(len, window), initial=0)
        padding = b"" if n_tokens.bit_count() == 1 else pad * (capacity - n_tokens)
        token_counts.append(n_tokens)
        sequences.append(b"".join([*(piece.ids for piece in window), padding]))
        pieces.append(
            [
                (piece.doc_id, piece.start, len(piece), piece.doc_tokens, offset)
                for piece, offset in zip(window, offsets)
            ]
        )
    piece_type = pa.struct(dict.fromkeys(_PIECE_FIELDS, pa.int64()))
    schema = pa.schema(
        {"n_tokens": "int64", "ids": "binary", "pieces": pa.list_(piece_type)}
    )
    return pa.record_batch([token_counts, sequences, pieces], schema=schema)
