"""Token counts and token ids of whole texts, by public tokenizer files.

Corpora repeat their words, so both encoders cut a text where the tokenizer is
certain to cut it too, encode each distinct piece once, and keep the answer for
later texts.  The memory of pieces is bounded: it starts afresh once it is full.
Texts that such a cut could change go to the tokenizer library whole.
"""

from __future__ import annotations

import functools
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyforge.llm.staging import map_arrow, table

#: Distinct pieces remembered by one Python worker.
MEMORY = 600_000
#: Bytes of text encoded together, and the length from which one text is cut up.
BATCH_BYTES = 4 << 20
#: Characters whose classes (letter, digit, white space) no Unicode version changes.
SETTLED = "ɐ"


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _library(path: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


class WordCounter:
    """Counts tokens for a tokenizer that drops white space, word by word."""

    def __init__(self, path: str):
        self.tokenizer = _library(path)
        self.known: dict[str, int] = {"": 0}
        a, b, both = (self._encode([x])[0] for x in ("ab", "cd", "ab cd"))
        if self._encode([" "]) != [0] or a + b != both:
            raise ValueError(f"{path} does not drop white space, so texts cannot be counted by words")

    def _encode(self, texts: list[str]) -> list[int]:
        return [len(x) for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def counts(self, texts: list[str]) -> list[int]:
        words = [x.replace("\n", " ").split(" ") for x in texts]
        fresh = list(set().union(*words).difference(self.known))
        if len(self.known) + len(fresh) > MEMORY:
            self.known = {"": 0}
            fresh = list(set().union(*words).difference(self.known))
        self.known.update(zip(fresh, self._encode(fresh)))
        return [sum(map(self.known.__getitem__, x)) for x in words]


def _pieces(text: str, most: int) -> Iterator[str]:
    """Cut ``text`` at spaces into parts of about ``most`` characters."""
    start = 0
    while len(text) - start > most:
        cut = text.find(" ", start + most)
        if cut < 0:
            break
        yield text[start:cut]
        start = cut
    yield text[start:]


@functools.lru_cache(maxsize=2)
def word_counter(path: str) -> WordCounter:
    """One counter per worker process and tokenizer; it outlives single tasks."""
    return WordCounter(path)


def token_counts(docs: DataFrame, tokenizer: str, limit: int = 2048, key: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """Tokens of every text: ``key, n_bytes, n_tokens, over_limit``, one row per input row.

    Special strings inside a text count as their single token; nothing is added,
    cut off or padded.  NULL and empty texts have 0 bytes and 0 tokens.  Repeated
    rows and NULL keys keep their rows; other columns are ignored.
    """

    def count(batches):
        counter = word_counter(tokenizer)
        for batch in batches:
            totals, owners, parts, size = [0] * batch.num_rows, [], [], 0
            for row, value in enumerate(batch.column(1)):
                for piece in _pieces(value.as_py() or "", BATCH_BYTES):
                    owners.append(row)
                    parts.append(piece)
                    size += len(piece)
                    if size >= BATCH_BYTES:
                        for owner, n in zip(owners, counter.counts(parts)):
                            totals[owner] += n
                        owners, parts, size = [], [], 0
            for owner, n in zip(owners, counter.counts(parts) if parts else ()):
                totals[owner] += n
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(totals, pa.int64())],
                                             ["key", "n_bytes", "n_tokens"])

    narrow = docs.select(F.col(key).alias("key"), F.col(text).alias("text"),
                         F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint").alias("n_bytes"))
    kind = narrow.schema["key"].dataType.simpleString()
    out = map_arrow(narrow, count, f"key {kind}, n_bytes bigint, n_tokens bigint")
    return out.select(F.col("key").alias(key), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


class ByteEncoder:
    """Token ids, as little-endian 32-bit numbers, for a byte-level BPE file.

    A single space between two visible characters always starts a new token, so
    texts are cut there.  Pieces of settled characters are merged by ``tiktoken``
    with ranks read from the same file; it is several times faster and gives the
    same ids.  All others, and texts with special strings, go to ``tokenizers``.
    """

    PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

    def __init__(self, path: str):
        import tiktoken

        self.tokenizer = _library(path)
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocabulary = spec["model"]["vocab"]
        self.special = [x["content"] for x in spec["added_tokens"]]
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        order = [vocabulary["".join(m)] for m in merges]
        plain = (spec["normalizer"] is None and spec["pre_tokenizer"]["type"] == "ByteLevel"
                 and not spec["pre_tokenizer"]["add_prefix_space"])
        if not plain or order != sorted(order):
            raise ValueError(f"{path} is not a plain byte-level BPE whose ids follow its merges")
        shown = self._shown_bytes()
        ranks = {bytes(shown[c] for c in token): rank for token, rank in vocabulary.items()
                 if token not in self.special}
        self.ranks = tiktoken.Encoding("bytes", pat_str=self.PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.known: dict[str, bytes | None] = {}

    @staticmethod
    def _shown_bytes() -> dict[str, int]:
        """Byte-level vocabularies write visible Latin-1 bytes as themselves, the rest from U+0100 on."""
        visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
        hidden = [b for b in range(256) if b not in visible]
        return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}

    def _ids(self, piece: str) -> bytes:
        if piece and max(piece) < SETTLED:
            ids = self.ranks.encode_ordinary(piece)
        else:
            ids = self.tokenizer.encode(piece, add_special_tokens=False).ids
        return np.array(ids, "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        if any(x in text for x in self.special):
            return self._whole(text)
        first, *rest = text.split(" ")
        if not rest:
            return self._ids(text)
        *middle, last = rest
        if first[-1:].isspace() or not last or last[0].isspace():
            return self._whole(text)
        known = self.known
        if len(known) >= MEMORY:
            known.clear()
        for piece in middle:
            if piece not in known:
                loose = not piece or piece[0].isspace() or piece[-1].isspace()
                known[piece] = None if loose else self._ids(" " + piece)
        found = [known[piece] for piece in middle]
        return self._whole(text) if None in found else b"".join([self._ids(first), *found, self._ids(" " + last)])

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


@functools.lru_cache(maxsize=2)
def byte_encoder(path: str) -> ByteEncoder:
    """One encoder per worker process and tokenizer; it outlives single tasks."""
    return ByteEncoder(path)


def document_token_counts(spark, base_dir: str) -> DataFrame:
    """Token counts of all ``documents``, to plan sequence lengths and find texts over 2,048 tokens."""
    return token_counts(table(spark, base_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
