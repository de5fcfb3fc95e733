"""Each report over a folder of tables, with its digests worked out a second time."""

import os
import zlib
from hashlib import sha256

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from gridcast.llm import (encoding, language, nearest, packing, passages, simhash, vectors)


@pytest.fixture(scope="module")
def texts(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").toPandas()
    return {r.doc_id: r.text or "" for r in docs.itertuples()}


@pytest.fixture(scope="module")
def embeddings(spark, sf001):
    found = spark.read.parquet(f"{sf001}/embeddings.parquet").orderBy("vec_id").toPandas()
    return found.vec_id.to_numpy(), np.array(found.embedding.tolist(), float)


def test_documents_without_repeats(spark, sf001, texts):
    found = passages.documents_without_repeats(spark, sf001).toPandas()
    assert sorted(found.doc_id) == sorted(texts)
    for r in found.itertuples():
        gone = sum(s["end"] - s["start"] for s in r.removed)
        assert len(r.text or "") == len(texts[r.doc_id]) - gone


def test_languages(spark, sf001, texts):
    found = language.document_languages(spark, sf001).toPandas()
    assert sorted(found.doc_id) == sorted(texts) and found.score.between(0, 1).all()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in found.itertuples())


def test_near_duplicate_embeddings(spark, sf001, embeddings):
    ids, x = embeddings
    found = vectors.near_duplicate_embeddings(spark, sf001).toPandas().sort_values("vec_id")
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = unit @ unit.T >= 0.9
    assert found.vec_id.tolist() == ids.tolist()
    assert found.n_links.tolist() == (links.sum(1) - 1).tolist()
    assert (found.kept == (found.vec_id == found.component_id)).all()


def test_nearest_embeddings(spark, sf001, embeddings):
    ids, x = embeddings
    found = nearest.nearest_embeddings(spark, sf001).toPandas()
    asked = np.flatnonzero(ids % 20 == 0)
    assert set(found.groupby("query_id")["rank"].max()) == {20} and len(found) == 20 * len(asked)
    hits = 0
    for q in asked:
        score = x @ x[q]
        score[q] = -np.inf
        hits += (found.score[found.query_id == ids[q]] >= np.sort(score)[-20] - 1e-9).sum()
    assert hits >= 0.9 * len(found)


def test_packed_documents(spark, sf001, texts):
    found = packing.packed_documents(spark, sf001).orderBy("doc_id", "start").toPandas()
    coder = Tokenizer.from_file(packing.word_tokenizer_file())
    coder.encode_special_tokens = True
    for doc_id, pieces in found.groupby("doc_id"):
        ids = np.array(coder.encode(texts[doc_id], add_special_tokens=False).ids + [2], "<u4")
        assert pieces.length.sum() == len(ids) and set(pieces.doc_tokens) == {len(ids)}
        for p in pieces.itertuples():
            assert zlib.crc32(ids[p.start:p.start + p.length].tobytes()) == p.ids_crc32
    for _, s in found.sort_values("offset").groupby("sequence_id"):
        assert s.offset.tolist() == [0, *s.length.cumsum()[:-1]] and s.length.sum() <= 4096
    assert found.doc_id.nunique() == len(texts)


def test_token_round_trip(spark, sf001, texts):
    found = encoding.token_round_trip(spark, sf001).toPandas().set_index("doc_id")
    coder = encoding.load_encoding(os.path.join(os.environ["TOKENIZER_DIR"],
                                                "byte_bpe_multi_50k.tiktoken"))
    assert isinstance(coder, tiktoken.Encoding) and len(found) == len(texts)
    for doc_id, text in texts.items():
        row = found.loc[doc_id]
        assert row.decoded_sha256 == sha256(text.encode()).hexdigest()
        ids = coder.encode_ordinary(text)
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == sha256(",".join(map(str, ids)).encode()).hexdigest()


def test_near_duplicate_documents(spark, sf001, texts):
    found = simhash.near_duplicate_documents(spark, sf001).toPandas()
    assert all(r.fingerprint == f"{simhash.fingerprint(texts[r.doc_id].encode()):016x}"
               for r in found.itertuples())
    codes = np.array([int(h, 16) for h in found.fingerprint], np.uint64)
    near = np.bitwise_count(codes[:, None] ^ codes) <= 4
    component = found.component_id.to_numpy()
    assert ((component[:, None] == component) | ~near).all() and len(found) == len(texts)
