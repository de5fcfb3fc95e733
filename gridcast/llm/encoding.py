"""Byte-level BPE: texts to token ids and back.

The tiktoken library does the merging, with a local rank file. Long texts are cut
where white space follows something else: no match of the split pattern crosses
such a place, so the pieces give the ids of the whole text.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.batches import add_columns, strings

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECE_CHARS = 100_000
_BOUNDARY = re.compile(r"(?<=\S)[ \t\n\r\f\v]")
_SPACE = r"[^\S\x1c-\x1f]"  # white space as the split pattern's own engine sees it
# All of a run but its last character is one match of the pattern, unless the text ends there.
_LONG_SPACE = re.compile(rf"(?<!{_SPACE}){_SPACE}{{{PIECE_CHARS},}}+")


@lru_cache(maxsize=2)
def _ranks(rank_file: str) -> dict[bytes, int]:
    with open(rank_file, "rb") as lines:
        return {base64.b64decode(token): int(rank)
                for token, rank in (line.split() for line in lines if line.strip())}


@lru_cache(maxsize=4)
def load_encoding(rank_file: str, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    """An encoding without special tokens from a file of base64 tokens and ranks."""
    return tiktoken.Encoding(rank_file, pat_str=pattern, mergeable_ranks=_ranks(rank_file),
                             special_tokens={})


def _unsplit(encoding: tiktoken.Encoding) -> tiktoken.Encoding:
    """The same vocabulary, taking every text as one match."""
    return load_encoding(encoding.name, r"(?s:.+)")


def pieces(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """Cut ``text`` at safe boundaries into pieces of about ``size`` characters."""
    start = 0
    while len(text) - start > size and (cut := _BOUNDARY.search(text, start + size)):
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def encode_text(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """The ids of ``text``, however long it or a run of white space in it is."""
    if len(text) <= PIECE_CHARS:
        return encoding.encode_ordinary(text)
    ids, low = [], 0
    for run in _LONG_SPACE.finditer(text):
        end = run.end() - (run.end() < len(text))
        for piece in pieces(text[low:run.start()]):
            ids += encoding.encode_ordinary(piece)
        ids += _unsplit(encoding).encode_ordinary(text[run.start():end])
        low = end
    for piece in pieces(text[low:]):
        ids += encoding.encode_ordinary(piece)
    return ids


def encode_documents(docs: DataFrame, rank_file: str, pattern: str = SPLIT_PATTERN,
                     text: str = "text", tokens: str = "tokens") -> DataFrame:
    """Replace column ``text`` by ``tokens``, the ids of each whole text.

    Null and empty texts give an empty list. ``rank_file`` must be readable under
    this path on every executor.
    """
    def compute(texts: pa.Array) -> list[pa.Array]:
        encoding = load_encoding(rank_file, pattern)
        return [pa.array([encode_text(encoding, t) for t in strings(texts)], pa.list_(pa.int32()))]

    return add_columns(docs, f"`{tokens}` array<int>", compute, text, drop=[text])


def decode_documents(docs: DataFrame, rank_file: str, pattern: str = SPLIT_PATTERN,
                     tokens: str = "tokens", decoded: str = "decoded") -> DataFrame:
    """Replace column ``tokens`` by ``decoded``, the raw bytes that the ids stand for.

    Ids cut anywhere decode to the right bytes, even inside a character. A null list
    gives empty bytes.
    """
    def compute(ids: pa.Array) -> list[pa.Array]:
        encoding = load_encoding(rank_file, pattern)
        return [pa.array([encoding.decode_bytes(x or []) for x in ids.to_pylist()], pa.binary())]

    return add_columns(docs, f"`{decoded}` binary", compute, tokens, drop=[tokens])


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the decoded bytes.

    Equal digests across releases show that tokenisation has not changed, and
    ``decoded_sha256`` equals the digest of the text's UTF-8 bytes.
    """
    rank_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    encoded = encode_documents(docs, rank_file).select(
        "doc_id", F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("tokens").cast("array<string>")), 256).alias("ids_sha256"),
        "tokens")
    return decode_documents(encoded, rank_file).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))
