"""Searches compared with slow versions written straight from their definitions, and odd tables."""

import random
import re
import tempfile

import pytest

from gridcast.llm import nearest, passages, quality, secret_scan, vectors

DOCS = "doc_id bigint, text string"


def _leftmost(pattern, text, accept):
    """Matches tried at every position in turn; those not accepted still use up their text."""
    found, at = [], 0
    while at < len(text):
        m = pattern.match(text, at)
        if m and m.end() > at:
            if accept(m):
                found.append(m.span())
            at = m.end()
        else:
            at += 1
    return found


def test_known_secrets_equal_a_search_at_every_position():
    # Made-up fragments that almost form credentials.
    parts = ["password", "PassWd", "secret", "token", "api_key", "APIKEY", "\"", "'", " ", "  ", ":",
             "=", "AKIA", "AKIAIOSFOD", "NN7EXAMPLE", "abc123", "0123456789abcdef", "deadbeef", "x",
             "é", "İ", "\n", "/", "_", ".", "-", "A1B2C3D4"]
    kinds = {
        "assign": (re.compile("(?i:(password|passwd|secret|token|api_?key))[\"']? *[:=] *[\"']?"
                              "([A-Za-z0-9+/_.=-]+)", re.A), lambda m: len(m[2]) >= 6),
        "access": (re.compile("AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 20),
        "hex": (re.compile("[0-9a-f]+"), lambda m: len(m[0]) >= 24)}
    rng, seen = random.Random(3), set()
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 14)))
        want = {(kind, *span) for kind, (pattern, accept) in kinds.items()
                for span in _leftmost(pattern, text, accept)}
        found = secret_scan.find_known_forms(text)
        assert set(found) == want and len(found) == len(want), text
        seen |= {kind for kind, *_ in found}
    assert seen == set(kinds)


def test_repeated_lines_equal_a_search_through_all_earlier_texts(spark):
    rng = random.Random(5)
    lines = [" ".join(f"w{i}x{j}" for j in range(rng.randint(1, 30))) for i in range(60)]
    rows = [(i, "\n".join(rng.choices(lines, k=rng.randint(0, 5)))) for i in range(40)]
    seen, want = set(), {}
    for doc_id, text in rows:
        kept = []
        for line in text.split("\n"):
            if line not in seen:
                kept += line.split()
                seen.add(line)
        want[doc_id] = kept
    found = passages.remove_repeated_passages(spark.createDataFrame(rows[::-1], DOCS)).collect()
    assert {r.doc_id: r.text.split() for r in found} == want


def test_copies_of_very_long_texts_are_removed(spark):
    long = " ".join(f"word{i}" for i in range(150_000))
    rows = [(1, long), (2, "before it " + long + " after it"), (3, long), (4, None), (5, "")]
    found = {r.doc_id: r for r in passages.remove_repeated_passages(
        spark.createDataFrame(rows, DOCS)).collect()}
    assert found[1].text == long and found[3].text == "" and found[4].text is None
    left = found[2].text.split()
    assert left[:2] == ["before", "it"] and left[-2:] == ["after", "it"]
    assert len(left) < 4 + 2 * passages.WINDOW + 4


def _folder(spark, **tables):
    path = tempfile.mkdtemp(prefix="run-")
    for name, (rows, ddl) in tables.items():
        spark.createDataFrame(rows, ddl).write.parquet(f"{path}/{name}.parquet")
    return path


def test_reports_on_empty_tables(spark):
    path = _folder(spark, documents=([], DOCS), labels=([], "doc_id bigint, quality int"),
                   embeddings=([], "vec_id bigint, embedding array<float>"))
    for report in (passages.documents_without_repeats, quality.document_quality,
                   vectors.near_duplicate_embeddings, nearest.nearest_embeddings):
        assert report(spark, path).count() == 0


def test_quality_of_odd_texts(spark):
    """Null, empty and very long texts, repeated labels, and columns named like the results."""
    plain = "The committee met on Monday and agreed on a plan for the new bridge. "
    rows = [(i, plain * (1 + i % 3) if i % 2 else "buy now!!! $$$ " * (1 + i % 5), 9.0, "x")
            for i in range(60)]
    rows += [(60, None, 1.0, "x"), (61, "", 1.0, "x"), (62, plain * 15_000, 1.0, "x")]
    marks = [(i, i % 2) for i in range(60)] + [(1, 1), (None, 1), (2, None)]
    path = _folder(spark, documents=(rows, DOCS + ", score double, statistics string"),
                   labels=(marks, "doc_id bigint, quality int"))
    found = {r.doc_id: r for r in quality.document_quality(spark, path).collect()}
    assert set(found) == set(range(63)) and all(0 <= r.score <= 1 for r in found.values())
    assert all(found[i].predicted == i % 2 for i in range(60))
    assert found[60].score == pytest.approx(found[61].score, rel=1e-12)
