"""Best-fit packing of tokenized documents into sequences of fixed capacity.

Groups of pieces are packed side by side, each by best fit, longest piece first. Sequences that come
out nearly full are final. A group leaves one sequence at most that is half empty, and only those can
still be joined with others. They and as many of the emptiest other sequences count as single items in
the next round, until one group has packed all that is left.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnmart.llm.text import blocks
from learnmart.llm.tokens import word_tokens
from learnmart.session import cut_lineage

CAPACITY = 2048
GROUP_ITEMS = 50_000
SPARE_SHARE = 1 / 256  # a sequence with less room than this is final


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY) -> DataFrame:
    """One row per piece of at most ``capacity`` tokens of each document, its ids closed by a 0.

    Only longer documents are cut. ``start`` counts the ids before the piece, ``ids_crc32`` is the
    CRC-32 of its ids as little-endian 32-bit numbers. A NULL or empty text is the single id 0.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = word_tokens(vocabulary)
        for batch in batches:
            for block in blocks(batch["text"]):
                ids, bounds = table.texts(block)
                ids = ids.astype("<u4", copy=False)
                rows = []
                for row in range(block.rows):
                    own = np.append(ids[bounds[row]:bounds[row + 1]], np.uint32(0))
                    for piece, start in enumerate(range(0, len(own), capacity)):
                        part = own[start:start + capacity]
                        rows.append((row, piece, start, len(part), zlib.crc32(part.tobytes())))
                row, piece, start, length, crc = np.array(rows, dtype=np.int64).T
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(pa.array(row + block.first)), pa.array(piece, pa.int32()),
                     pa.array(start), pa.array(length), pa.array(crc)],
                    names=["doc_id", "piece", "start", "length", "ids_crc32"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """The bin of every item: longest first, each into the fullest bin that still has room."""
    bins = np.empty(len(lengths), dtype=np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, opened = 0, 0  # a bit for each amount of room that some bin has
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen = capacity, opened
            opened += 1
        bins[item] = chosen
        by_room[room - length].append(chosen)
        rooms |= 1 << (room - length)
    return bins


def _merge(items: pa.Table, capacity: int) -> pa.Table:
    """Pack items (``size`` and ``members``) into bins of the same shape."""
    sizes = items["size"].to_numpy()
    bins = best_fit(sizes, capacity)
    order = np.argsort(bins, kind="stable")
    members = items["members"].combine_chunks().take(pa.array(order))
    ends = np.cumsum(members.value_lengths().to_numpy(zero_copy_only=False))
    last = np.flatnonzero(np.append(np.diff(bins[order]) > 0, True))
    return pa.table({"size": pa.array(np.bincount(bins, sizes).astype(np.int64)),
                     "members": pa.ListArray.from_arrays(pa.array(np.append(0, ends[last]), pa.int32()), members.flatten())})


def pack(pieces: DataFrame, capacity: int = CAPACITY, group_items: int = GROUP_ITEMS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` (gapless from 0) to pieces with a ``length``.

    ``group_items`` pieces at most are packed together, which bounds the memory of a task and hardly
    changes the number of sequences. Repeated rows are packed as often as they occur.
    """
    columns = pieces.columns
    items = cut_lineage(pieces.select(F.col("length").alias("size"), F.array(F.struct(*columns)).alias("members")), "pieces")
    full = F.col("size") > capacity * (1 - SPARE_SHARE)
    done, left = [items.where(full)], items.where(~full)
    count = left.count()
    while count:
        groups = -(-count // group_items)
        bins = cut_lineage(
            left.repartition(groups, F.pmod(F.xxhash64("members"), F.lit(groups)))
            .groupBy(F.pmod(F.xxhash64("members"), F.lit(groups)))
            .applyInArrow(lambda group: _merge(group, capacity), items.schema), "bins")
        half_empty = F.col("size") <= capacity // 2
        count = bins.where(half_empty).count() if groups > 1 else 0
        if not count:
            done.append(bins)
            break
        # Each half-empty sequence can go into one other, so the emptiest of these are enough.
        place = F.struct("size", F.xxhash64("members").alias("order"))
        others = bins.where(~half_empty & ~full).select(place.alias("place"))
        last = others.orderBy("place").limit(count).agg(F.max("place").alias("last")).first()["last"]
        goes_on = half_empty if last is None else half_empty | (
            ~full & (place <= F.struct(F.lit(last["size"]).cast("long").alias("size"), F.lit(last["order"]).cast("long").alias("order"))))
        done.append(bins.where(~goes_on))
        left = bins.where(goes_on)
        count = left.count()
    sequences = reduce(DataFrame.unionByName, done).withColumn("sequence_id", F.monotonically_increasing_id())

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = batch["members"].value_lengths().to_numpy(zero_copy_only=False)
            members = batch["members"].flatten()
            fields = {name: members.field(i) for i, name in enumerate(columns)}
            length = fields["length"].to_numpy()
            before = np.cumsum(length) - length
            first = np.repeat(np.cumsum(counts) - counts, counts)
            yield pa.RecordBatch.from_arrays(
                [*fields.values(), pa.array(np.repeat(batch["sequence_id"].to_numpy(), counts)),
                 pa.array(before - before[first])], names=[*columns, "sequence_id", "offset"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return sequences.select("members", "sequence_id").mapInArrow(place, f"{fields}, sequence_id long, offset long")


def packed_documents(spark, tables: str) -> DataFrame:
    """All documents as token pieces with their place in sequences of 2048 tokens."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(token_pieces(docs, vocabulary))
