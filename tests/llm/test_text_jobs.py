"""The text jobs over a folder of invented documents, against counts made one text at a time."""

import random
import re
import zlib
from collections import Counter

import pytest

import corpus_pipeline
from orderdesk.llm import jobs

WORDS = "amber birch cedar delta ember frost grove heath inlet jetty knoll larch mossy night ocean pearl".split()
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}


def invented_texts():
    chance = random.Random(5)
    plain = [" ".join(chance.choices(WORDS, k=chance.randint(55, 90))) for _ in range(60)]
    odd = [None, "", " \n ", "one", "a b c a b c\nx y\nx y\n\n$$ é|", "All Rights\tReserved. CC BY, cc-by cc by-sa", "GNU General Public License " * 3]
    return plain + [plain[0], plain[1] + " end"] + odd + [plain[2] + " vile filth" * 4] * 2 + [p + " vile filth" for p in plain[3:20]]


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(invented_texts()))


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("texts"))
    rows = [(i, t, "en", (None, "web", "books")[i % 3], len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{path}/documents.parquet")
    labels = [(i, int("$" not in (t or "")), int("vile" in (t or ""))) for i, t in texts.items()]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def by_id(rows):
    found = {r.doc_id: r for r in rows.collect()}
    assert len(found) == len(invented_texts())
    return found


def test_shards_hold_every_document_once(spark, folder, texts):
    found = by_id(jobs.document_shards(spark, folder))
    for i, text in texts.items():
        data = (text or "").encode()
        assert (found[i].size, found[i].text_crc32, found[i].law) == (len(data) + 1, zlib.crc32(data), "key")
        assert found[i].grown_shard in (found[i].shard, 16)
    for shard in range(16):
        slots = sorted(r.slot for r in found.values() if r.shard == shard)
        assert slots == list(range(len(slots)))


def test_licence_phrases_are_found_at_every_place(spark, folder, texts):
    found = by_id(jobs.licence_notices(spark, folder))
    for i, text in texts.items():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        places = [(k, label) for phrase, label in PHRASES.items() for k in range(len(words)) if words[k:k + len(phrase.split())] == phrase.split()]
        starts = [k for k, _ in places]
        row = found[i]
        assert (row.n_words, row.n_base, row.first_word, row.last_word, row.base_labels) == (
            len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in places})))
        assert set(filter(None, row.base_labels.split(","))) <= set(row.labels.split(",")) and 0 <= row.score <= 1


def test_quality_counts_and_first_verdict(spark, folder, texts):
    found = by_id(jobs.document_quality(spark, folder))
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        often = {w for w, n in Counter(windows).items() if n > 1}
        repeated = len({k + d for k, w in enumerate(windows) if w in often for d in range(3)})
        lines = (text or "").split("\n")
        copies = sum(bool(re.search(r"[^\x20\x09-\x0D]", line)) and line in lines[:k] for k, line in enumerate(lines))
        failed = len(words) < 50 or 100 * repeated > 50 * len(words)
        row = found[i]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words, row.base_failed) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), copies, repeated, failed)
        assert not (failed and row.kept)


def test_mix_takes_each_source_near_its_target(spark, folder, texts):
    found = by_id(jobs.source_mix(spark, folder))
    size = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in texts.items()}
    for source in range(3):
        rows = [found[i] for i in texts if i % 3 == source]
        total = sum(size[i] for i in texts if i % 3 == source)
        assert all((r.size, r.source_size) == (size[r.doc_id], total) and 0 <= r.taken <= 3 * r.size for r in rows)
        assert sum(r.taken for r in rows) == pytest.approx(rows[0].target, abs=2 * 64)


def test_pipeline_drops_toxic_texts_and_copies_and_encodes_the_rest(spark, folder, texts):
    stages = dict(corpus_pipeline.STAGES)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    clean = {r.doc_id for r in stages["toxicity"](spark, docs, folder).collect()}
    assert clean == {i for i, t in texts.items() if "vile" not in (t or "")}
    result = corpus_pipeline.run(spark, folder)
    left = {r.doc_id for r in result.select("doc_id").collect()}
    assert left and left <= clean and len(left & {0, 60}) <= 1 and len(left & {1, 61}) <= 1
