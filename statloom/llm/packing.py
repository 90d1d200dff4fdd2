"""Pack texts into token sequences of one capacity, with little padding, by harmonic classes.

A piece belongs to class k if k pieces of its length fill a sequence, but k + 1 don't fit. A sequence takes
exactly k pieces of class k, so no search for a fitting gap is needed, each task packs its own documents, and nothing
is shuffled. That wastes little where lengths lie just below capacity / k. So whole sequences are cut off
the front of a document first, and the rest is cut into the fewest pieces of such lengths.

What a task has left at its end, less than one sequence a class, is laid end to end and cut at the capacity.
The last part is cut into sequences whose lengths are powers of two, which need no padding.
"""

import functools
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statloom.llm.token_ids import token_ids

ID_BYTES = 4
#: Pieces handed back at a time.
ROWS = 5_000


@functools.lru_cache(maxsize=8)
def cut_lengths(capacity: int, slack: float) -> list[tuple[int, ...]]:
    """For each length below ``capacity``, the fewest lengths that add up to it and whose classes leave at most
    ``slack`` of a sequence empty; of several ways, one whose shortest piece is longest."""
    good = [n for n in range(1, capacity) if capacity % n <= slack * capacity]
    best = [(0, 0, ())]
    for length in range(1, capacity):
        ways = ((best[length - n][0] + 1, -min(n, *best[length - n][2], n), (n, *best[length - n][2])) for n in good if n <= length)
        best.append(min(ways))
    return [lengths for _, _, lengths in best]


class Packer:
    """Packs the documents of one task. ``rows`` holds the pieces of finished sequences."""

    def __init__(self, capacity: int, slack: float, first_sequence: int):
        self.capacity, self.cuts = capacity, cut_lengths(capacity, slack)
        self.sequence = first_sequence
        self.waiting = defaultdict(list)
        self.rows = []

    def add(self, key, ids: bytes) -> None:
        tokens = len(ids) // ID_BYTES
        start = 0
        for length in (*[self.capacity] * (tokens // self.capacity), *self.cuts[tokens % self.capacity]):
            share = self.capacity // length
            group = self.waiting[share]
            group.append((key, start, ids[start * ID_BYTES : (start + length) * ID_BYTES], tokens))
            start += length
            if len(group) == share:
                self.close(self.waiting.pop(share))

    def close(self, pieces: list[tuple]) -> None:
        offset = 0
        for key, start, ids, tokens in pieces:
            length = len(ids) // ID_BYTES
            self.rows.append((key, start, length, ids, tokens, self.sequence, offset))
            offset += length
        self.sequence += 1

    def finish(self) -> None:
        """Lay what is left end to end, and cut it into full sequences and ones of a power of two."""
        left = [piece for group in self.waiting.values() for piece in group][::-1]
        self.waiting.clear()
        tokens = sum(len(ids) for _, _, ids, _ in left) // ID_BYTES
        powers = [1 << b for b in reversed(range(self.capacity.bit_length())) if (tokens % self.capacity) >> b & 1]
        for room in [self.capacity] * (tokens // self.capacity) + powers:
            taken = []
            while room:
                key, start, ids, total = left.pop()
                if len(ids) > room * ID_BYTES:
                    left.append((key, start + room, ids[room * ID_BYTES :], total))
                    ids = ids[: room * ID_BYTES]
                taken.append((key, start, ids, total))
                room -= len(ids) // ID_BYTES
            self.close(taken)


def pack(docs: DataFrame, tokenizer_path: str, capacity: int = 1024, closing_id: int = 0, slack: float = 1 / 64,
         key: str = "doc_id", text: str = "text") -> DataFrame:
    """(``key``, start, length, ids, doc_tokens, sequence_id, offset) for every piece of every document.

    A document is the ids of its whole text and ``closing_id``; a null text is an empty one. ``ids`` holds the piece's
    ids as little-endian unsigned 32-bit numbers. ``start`` counts the document's ids before the piece, ``doc_tokens``
    all of them, and ``offset`` the ids before the piece in its sequence. Sequences are to be padded to
    ``capacity``, unless their length is a power of two. Each leaves at most ``slack`` of it empty. Rows with equal or null keys are
    documents of their own, and other columns are left out. ``tokenizer_path`` is read once, on Spark's driver.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(definition)
    rows = docs.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    names = ["key", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = token_ids(shared.value), closing_id.to_bytes(ID_BYTES, "little")
        packer = Packer(capacity, slack, TaskContext.get().partitionId() << 33)
        types = None

        def packed() -> pa.RecordBatch:
            columns = zip(*packer.rows, strict=True)
            batch = pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)
            packer.rows.clear()
            return batch

        for batch in batches:
            types = [batch.schema.field("key").type, pa.int64(), pa.int64(), pa.binary(), *[pa.int64()] * 3]
            for name, value in zip(batch["key"], batch["text"], strict=True):
                packer.add(name.as_py(), encoder.of(value.as_py()).tobytes() + end)
                if len(packer.rows) >= ROWS:
                    yield packed()
        packer.finish()
        if packer.rows:
            yield packed()

    schema = f"key {kind}, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"
    return rows.mapInArrow(work, schema).withColumnRenamed("key", key)
