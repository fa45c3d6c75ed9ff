"""Packs token sequences into fixed-length training sequences under several limits at once.

Every sequence has room for a number of tokens, of segments (pieces of different
examples, which attention masks keep apart) and of loss-bearing tokens (in instruction
data only responses are learned).  Examples are vectors of these three needs, and each
sequence is filled greedily: of the waiting examples that fit whole, take the one whose
needs point most in the direction of the room that is left, by dot product.  When none
fits, a longer example is cut to close the gap.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyforge.llm.staging import map_arrow, table
from skyforge.llm.tokens import byte_encoder, tokenizer_file

#: Examples that wait together for a place in one task; more fill better, and take longer to search.
WAITING = 2048
#: Tokens that wait together at most, beside one example.
WAITING_TOKENS = 8 << 20


@dataclass(frozen=True)
class Limits:
    """Room of one sequence."""

    tokens: int = 1024
    segments: int = 64
    loss_tokens: int = 1024


class Packer:
    """Fills one sequence after another from waiting examples."""

    def __init__(self, limits: Limits):
        if min(limits.tokens, limits.segments, limits.loss_tokens) < 1:
            raise ValueError("every limit must be at least 1")
        self.limits = limits
        self.room = np.array([limits.tokens, limits.segments, limits.loss_tokens], np.float64)
        self.needs = np.zeros((WAITING, 3))
        #: per waiting example: what it is, its next token, its end, and where its loss begins
        self.waiting: list[tuple[object, int, int, int] | None] = [None] * WAITING
        self.free = list(range(WAITING))
        self.sequence = 0

    def add(self, example: object, length: int, loss_from: int) -> Iterator[tuple[object, int, int, int, int]]:
        """Take an example in; yields pieces (example, start, length, sequence, offset) of sequences it completes."""
        while not self.free or self.needs[:, 0].sum() > WAITING_TOKENS:
            yield from self._fill()
        self._put(self.free.pop(), (example, 0, length, loss_from))

    def finish(self) -> Iterator[tuple[object, int, int, int, int]]:
        while len(self.free) < WAITING:
            yield from self._fill()

    def _put(self, slot: int, entry: tuple[object, int, int, int]) -> None:
        _, start, end, loss_from = entry
        self.waiting[slot] = entry
        self.needs[slot] = end - start, 1, max(0, end - max(start, loss_from))

    def _fill(self) -> Iterator[tuple[object, int, int, int, int]]:
        """Compose one sequence."""
        left, offset = self.room.copy(), 0
        while left[0] > 0 and left[1] > 0:
            fits = (self.needs[:, 1] > 0) & (self.needs <= left).all(axis=1)
            if fits.any():
                match = (self.needs / self.room) @ (left / self.room)
                slot = int(np.where(fits, match, -1).argmax())
                take = int(self.needs[slot, 0])
            else:
                slot = int(self.needs[:, 0].argmax())
                if not self.needs[slot, 1]:
                    break
                _, start, end, loss_from = self.waiting[slot]
                # tokens before the loss begins are limited by length alone
                take = min(end - start, int(left[0]), max(0, loss_from - start) + int(left[2]))
                if take < 1:
                    break
            example, start, end, loss_from = self.waiting[slot]
            loss = max(0, start + take - max(start, loss_from))
            yield example, start, take, self.sequence, offset
            offset += take
            left -= (take, 1, loss)
            if start + take < end:
                self._put(slot, (example, start + take, end, loss_from))
            else:
                self.waiting[slot], self.needs[slot] = None, 0
                self.free.append(slot)
        self.sequence += 1


def pack(examples: DataFrame, tokenizer: str, limits: Limits = Limits(), end_token: int = 0, key: str = "doc_id",
         text: str = "text", loss_from: str | None = None) -> DataFrame:
    """Tokens of all texts, each followed by ``end_token``, dealt into sequences within ``limits``.

    One row per piece: ``key, start`` (tokens of its example before it), ``length, ids``
    (little-endian 32-bit numbers), ``example_tokens, sequence_id`` and ``offset``, its place
    in the sequence.  Pieces of a sequence follow each other without gaps, and each token
    lies in exactly one piece.  ``loss_from`` may name a column with the number of leading
    tokens, such as a prompt's, that bear no loss (NULL: none).

    Each task packs the texts it reads and keeps only the waiting ones in memory; just its
    last sequence can stay short.  NULL and empty texts are the end token alone; repeated
    rows are packed each; other columns are ignored.
    """
    kind = examples.schema[key].dataType.simpleString()
    schema = (f"key {kind}, start bigint, length bigint, ids binary, example_tokens bigint, "
              "sequence_id bigint, offset bigint")
    end = np.array([end_token], "<u4").tobytes()

    def run(batches):
        encoder, packer = byte_encoder(tokenizer), Packer(limits)
        first = TaskContext.get().partitionId() << 40
        key_type = None

        def rows(pieces) -> pa.RecordBatch:
            columns = list(zip(*((owner, start, length, ids[4 * start:4 * (start + length)], len(ids) // 4,
                                  first + sequence, offset)
                                 for (owner, ids), start, length, sequence, offset in pieces))) or [()] * 7
            types = [key_type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                              ["key", "start", "length", "ids", "example_tokens", "sequence_id",
                                               "offset"])

        for batch in batches:
            key_type, pieces, size = batch.schema.field(0).type, [], 0
            for owner, value, skip in zip(*(batch.column(i) for i in range(3))):
                ids = encoder.encode(value.as_py() or "") + end
                size += len(ids)
                pieces.extend(packer.add((owner.as_py(), ids), len(ids) // 4, skip.as_py()))
                if size > 1 << 24:
                    yield rows(pieces)
                    pieces, size = [], 0
            yield rows(pieces)
        if key_type is not None:
            yield rows(packer.finish())

    skipped = F.coalesce(F.col(loss_from), F.lit(0)).cast("bigint") if loss_from else F.lit(0).cast("bigint")
    narrow = examples.select(F.col(key).alias("key"), F.col(text).alias("text"), skipped.alias("loss_from"))
    return map_arrow(narrow, run, schema).withColumnRenamed("key", key)


def packed_documents(spark, base_dir: str) -> DataFrame:
    """All ``documents`` as training sequences of up to 1,024 tokens, with a checksum of each piece's tokens."""
    pieces = pack(table(spark, base_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         F.col("example_tokens").alias("doc_tokens"), "sequence_id", "offset")
