"""Fill-in-the-middle documents against a plain-Python version and an exact round trip; all texts are made up."""

import hashlib
import random

import pytest

from orderdesk.llm import infill

SCHEMA = "doc_id long, text string, form string, piece string"


def expected(doc_id, text):
    text = text or ""
    drawn = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(drawn[i:i + 8], 16) for i in (0, 8, 16, 24)]
    n = len(text)
    if not text or "<P>" in text or "<S>" in text or "<M>" in text or h[2] % 100 >= 90:
        return text, (n, "plain", None, None)
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = "<P>" + text[:a], "<M>" + text[a:b], "<S>" + text[b:]
    spm = h[3] % 100 < 20
    return (suffix + prefix if spm else prefix + suffix) + middle, (n, "spm" if spm else "psm", a, b - a)


@pytest.fixture(scope="module")
def rows():
    chance = random.Random(7)
    texts = [None, "", "a", "é漢\U0001f600x", "with <P> a mark", "a<b>c<S", "<", "\x00 \r\n ", "ab" * 1_200_000]
    texts += ["".join(chance.choices("ab<>PSMé漢 \n", k=chance.randrange(300))) for _ in range(300)]
    return [(i, t, "clash", "clash") for i, t in enumerate(texts)] + [(5, "again", None, None), (5, "again", None, None), (None, "no id", "", "")]


@pytest.mark.parametrize("chars", [infill.PIECE_CHARS, 7])
def test_digests_and_texts_equal_plain_python(spark, rows, chars, monkeypatch):
    if chars == 7:
        rows = [r for r in rows if len(r[1] or "") < 1000]
    monkeypatch.setattr(infill, "PIECE_CHARS", chars)
    docs = spark.createDataFrame(rows, SCHEMA)
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    want = []
    for doc_id, text, *_ in rows:
        out, columns = expected(doc_id, text)
        want.append((doc_id, *columns, sha(out), sha(text or "")))
    assert sorted(map(str, map(tuple, infill.round_trip(docs).collect()))) == sorted(map(str, want))
    pieces = infill.fill_in_middle(docs)
    assert sorted(str((r.doc_id, r.text)) for r in infill.joined_texts(pieces).collect()) == sorted(
        str((i, expected(i, t)[0])) for i, t, *_ in rows)
    assert sorted(str((r.doc_id, r.text)) for r in infill.joined_texts(infill.restored(pieces)).collect()) == sorted(
        str((i, t or "")) for i, t, *_ in rows)


def test_empty_table(spark):
    assert infill.round_trip(spark.createDataFrame([], SCHEMA)).count() == 0
