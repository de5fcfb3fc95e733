"""Pack tokenised examples into training sequences under several limits at once.

Each example asks for tokens, segments and loss-bearing tokens, and each sequence has a
limit on all three. An example goes to the open sequence whose free room is most in line
with what it asks for: the largest dot product of both vectors, as shares of the limits.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gridcast.llm.batches import ROWS, utf8
from gridcast.session import ship_package

CACHE_WORDS, CACHE_STEMS = 300_000, 500_000
_PUNCTUATION = ".,;:!?*&%$#|()\""
PIECES_DDL = ("doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, "
              "sequence_id bigint, offset bigint")


@dataclass(frozen=True)
class Limits:
    """What one sequence holds at most. ``open_sequences`` bounds the search and the memory."""

    tokens: int = 4096
    segments: int = 512
    loss_tokens: int = 4096
    open_sequences: int = 32


class WordTokenizer(dict):
    """Ids (as little-endian 32-bit bytes) of each word between white space, kept once known.

    Only for tokenizers that drop white space and letter case: a word's ids then don't
    depend on its neighbours. Punctuation around a word is coded apart from its stem, as
    the tokenizer does, so that each stem is merged once however it is written.
    """

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.stems: dict[str, bytes] = {}

    def _parts(self, word: str) -> tuple[str, ...]:
        if word.isascii() and word.isalnum():
            return (word.lower(),)
        core = word.strip(_PUNCTUATION)
        # Lower case can add a mark to a letter ("İ"), which then joins the punctuation.
        stem = core.lower()
        if not core or not stem[0].isalnum() or not stem[-1].isalnum():
            return (word,)
        start = word.index(core)
        return tuple(filter(None, (word[:start], stem if core.isascii() else core,
                                   word[start + len(core):])))

    def _learn(self, words: list[bytes]) -> None:
        split = [self._parts(w.decode()) for w in words]
        if len(self.stems) > CACHE_STEMS:
            self.stems.clear()
        if new := list({p for parts in split for p in parts if p not in self.stems}):
            coded = self.tokenizer.encode(new, is_pretokenized=True, add_special_tokens=False)
            ids, low = np.array(coded.ids, "<u4").tobytes(), 0
            ends = np.searchsorted(np.array(coded.word_ids, "i8"), np.arange(len(new)), "right")
            for part, end in zip(new, (4 * ends).tolist(), strict=True):
                self.stems[part] = ids[low:end]
                low = end
        for word, parts in zip(words, split, strict=True):
            self[word] = b"".join([self.stems[p] for p in parts])

    def encode(self, texts: list[bytes]) -> list[bytes]:
        if len(self) > CACHE_WORDS:
            self.clear()
        split = [text.split() for text in texts]
        if new := list({w for words in split for w in words if w not in self}):
            self._learn(new)
        return [b"".join(map(self.__getitem__, words)) for words in split]


@lru_cache(maxsize=2)
def load_tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


@dataclass
class Piece:
    """Part of an example: ``ids`` as bytes, of which ``loss`` tokens bear loss."""

    doc_id: int | None
    start: int
    ids: bytes
    doc_tokens: int
    loss: int

    @property
    def tokens(self) -> int:
        return len(self.ids) // 4

    def cut(self, at: int) -> tuple[Piece, Piece]:
        """The first ``at`` tokens and the rest; loss-bearing tokens stand at the end."""
        plain = self.tokens - self.loss
        first = max(0, at - plain)
        return (Piece(self.doc_id, self.start, self.ids[:4 * at], self.doc_tokens, first),
                Piece(self.doc_id, self.start + at, self.ids[4 * at:], self.doc_tokens,
                      self.loss - first))


@dataclass
class Sequence:
    pieces: list[Piece] = field(default_factory=list)
    tokens: int = 0
    loss: int = 0

    def add(self, piece: Piece) -> None:
        self.pieces.append(piece)
        self.tokens += piece.tokens
        self.loss += piece.loss


class Packer:
    """Packs a stream of pieces, holding at most ``limits.open_sequences`` open sequences."""

    def __init__(self, limits: Limits):
        self.limits = limits
        self.open: list[Sequence] = []

    def _closed(self, s: Sequence) -> bool:
        most = self.limits
        return (s.tokens >= most.tokens or s.loss >= most.loss_tokens
                or len(s.pieces) >= most.segments)

    def _room(self, s: Sequence, piece: Piece) -> int:
        """How many of the piece's first tokens the sequence can still take."""
        free = min(piece.tokens, self.limits.tokens - s.tokens)
        return min(free, piece.tokens - piece.loss + self.limits.loss_tokens - s.loss)

    def _best(self, piece: Piece) -> Sequence | None:
        """The open sequence that takes the whole piece with the largest dot product."""
        most, best, score = self.limits, None, -1.0
        for s in self.open:
            if self._room(s, piece) == piece.tokens:
                fit = (piece.tokens * (most.tokens - s.tokens) / most.tokens ** 2
                       + (most.segments - len(s.pieces)) / most.segments ** 2
                       + piece.loss * (most.loss_tokens - s.loss) / most.loss_tokens ** 2)
                if fit > score:
                    best, score = s, fit
        return best

    def add(self, piece: Piece) -> Iterator[Sequence]:
        """Place a piece; gives the sequences that are now full."""
        while piece.tokens:
            target = self._best(piece)
            if target is None and len(self.open) < self.limits.open_sequences:
                self.open.append(target := Sequence())
            elif target is None:
                # Nowhere whole: fill the fullest sequence and go on with the rest.
                target = max(self.open, key=lambda s: s.tokens)
            part, piece = piece.cut(self._room(target, piece))
            target.add(part)
            if self._closed(target):
                self.open.remove(target)
                yield target

    def finish(self) -> Iterator[Sequence]:
        """Join what is left into full sequences, and the last one into powers of two.

        A sequence of such a length needs no padding.
        """
        rest = sorted(self.open, key=lambda s: -s.tokens)
        self.open, limits = [], self.limits
        self.limits = Limits(limits.tokens, limits.segments, limits.loss_tokens, 1)
        for s in rest:
            for piece in s.pieces:
                yield from self.add(piece)
        last, self.open, self.limits = self.open, [], limits
        for s in last:
            size, target = 1 << (s.tokens.bit_length() - 1), Sequence()
            for piece in s.pieces:
                while piece.tokens:
                    part, piece = piece.cut(min(piece.tokens, size - target.tokens))
                    target.add(part)
                    left = s.tokens = s.tokens - part.tokens
                    if target.tokens == size:
                        yield target
                        size, target = 1 << max(0, left.bit_length() - 1), Sequence()


def pack(examples: DataFrame, encode: Callable[[], Callable[[list[bytes]], list[bytes]]],
         end_id: int | None = None, limits: Limits = Limits(), doc_id: str = "doc_id",
         text: str = "text", prompt: str | None = None) -> DataFrame:
    """Tokenise and pack every example; one row per piece.

    ``encode()`` runs once per task and returns a function from UTF-8 texts to their ids as
    little-endian 32-bit bytes. ``end_id`` follows each example. Tokens of column ``prompt``
    precede the text and bear no loss. Null and empty texts give ``end_id`` alone, or no row
    without one. Examples may be cut; every token lies in exactly one piece. Rows that share a
    ``doc_id`` are packed separately.

    Returns ``doc_id, start, length, ids, doc_tokens, sequence_id, offset``. Each task packs its
    own rows, so nothing is shuffled and a lost task is simply run again.
    """
    ship_package(examples.sparkSession)
    end = b"" if end_id is None else np.uint32(end_id).tobytes()
    columns = [F.col(doc_id).cast("long"), F.col(text).cast("string"),
               (F.col(prompt) if prompt else F.lit(None)).cast("string")]
    source = examples.select(*[c.alias(f"_{i}") for i, c in enumerate(columns)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        first = TaskContext.get().partitionId() << 40
        packer, coder, made = Packer(limits), encode(), 0

        def rows(sequences: Iterator[Sequence]) -> Iterator[tuple]:
            nonlocal made
            for s in sequences:
                offset = 0
                for p in s.pieces:
                    yield (p.doc_id, p.start, p.tokens, p.ids, p.doc_tokens, first + made, offset)
                    offset += p.tokens
                made += 1

        def table(found: list[tuple]) -> pa.RecordBatch:
            kinds = [pa.int64()] * 3 + [pa.binary()] + [pa.int64()] * 3
            names = [x.split()[0] for x in PIECES_DDL.split(", ")]
            return pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(zip(*found, strict=True), kinds, strict=True)],
                names=names)

        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                ids, texts, prompts = batch.slice(at, ROWS).columns
                heads = coder(utf8(prompts)) if prompt else [b""] * len(ids)
                found = []
                for key, head, body in zip(ids.to_pylist(), heads, coder(utf8(texts)),
                                           strict=True):
                    whole = head + body + end
                    piece = Piece(key, 0, whole, len(whole) // 4, (len(whole) - len(head)) // 4)
                    found += rows(packer.add(piece))
                if found:
                    yield table(found)
        if found := list(rows(packer.finish())):
            yield table(found)

    return source.mapInArrow(run, PIECES_DDL)


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int = 2,
                   limits: Limits = Limits(segments=Limits.tokens)) -> DataFrame:
    """``pack`` for plain documents with a tokenizer that drops white space.

    Documents have no bound on segments of their own, so that many short ones fill a sequence.
    """
    return pack(docs, lambda: load_tokenizer(tokenizer_file).encode, end_id, limits)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 4,096 tokens; one row per piece."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return with_checksums(pack_documents(docs, word_tokenizer_file()))


def word_tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def with_checksums(pieces: DataFrame) -> DataFrame:
    """The pieces with the CRC-32 of their ids in place of the ids."""
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
