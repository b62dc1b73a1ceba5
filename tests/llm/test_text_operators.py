"""Text operators on small awkward rows, against brute force, round trips and held-out rows.

All texts, personal values and labels here are made up for the tests.
"""

import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from orderdesk.llm import (jobs, language, licences, mixing, near_copies, pieces, pseudonyms, quality, sharding, topk,
                           toxicity)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, shard string"
WORDS = "amber birch cedar delta ember frost grove heath inlet jetty knoll larch mossy night ocean pearl".split()
ODD = [None, "", "   ", "one", "Three Word text", "a\nb\n\nb", "é漢字 ▁ \x00 tab\t", "x" * 5000]


def sentence(seed: int, n: int = 60) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, a copy, a near copy and plain texts; two extra columns clash with the operators' own."""
    texts = ODD + [sentence(i) for i in range(12)]
    texts += [texts[8], texts[8] + " end", sentence(99, 3000)]
    rows = [(i, t, None if i % 7 == 0 else "en", None if i % 5 == 0 else f"s{i % 3}", None, "clash", "clash")
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).cache()


def texts_of(docs):
    return {r.doc_id: r.text for r in docs.collect()}


def test_shards_are_gapless_and_growth_moves_rows_only_into_the_new_shard(spark, docs):
    tree = sharding.ShardTree.even(2, 2, 2)
    rows = sharding.assign_shards(docs, tree).collect()
    by_shard = {}
    for r in rows:
        by_shard.setdefault(r["shard"], []).append(r["slot"])
    assert len(rows) == docs.count() and all(sorted(s) == list(range(len(s))) for s in by_shard.values())
    ids = spark.range(4000).select(tree.place(F.col("id")).alias("a"), tree.grown(2.0).place(F.col("id")).alias("b")).collect()
    moved = [r for r in ids if r.a != r.b]
    assert {r.b for r in moved} == {8} and 0.15 < len(moved) / len(ids) < 0.25
    heavier = sharding.ShardTree((((1.0, 1.0), (1.0, 1.0)), ((1.0, 1.0), (1.0, 3.0))))
    both = spark.range(4000).select(tree.place(F.col("id")).alias("a"), heavier.place(F.col("id")).alias("b"))
    assert all(r.b >= 4 for r in both.where("a <> b").collect())


def test_licence_phrases_equal_brute_force(spark):
    chance = random.Random(5)
    vocabulary = "cc by all rights reserved general public license under other".split()
    texts = [" ".join(chance.choices(vocabulary, k=chance.randrange(50))) for _ in range(400)] + [None, ""]
    automaton = licences.LicenceAutomaton(licences.NOTICES, licences.PHRASES)
    counts, found = licences.scan_texts(pa.array(texts), automaton)
    for text, n, finds in zip(texts, counts, found, strict=True):
        words = (text or "").split()
        places = sorted((i, label) for phrase, label in licences.PHRASES.items() for i in range(len(words))
                        if words[i:i + len(phrase.split())] == phrase.split())
        assert n == len(words) and places == sorted((f.first, f.label) for f in finds if f.phrase)


def test_licence_notice_is_found_with_a_changed_word(spark):
    text = "before it " + licences.NOTICES["mit"][1].replace("free of charge", "free of any charge") + " and after"
    rows = licences.licence_spans(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert [f.label for f in rows.finds] == ["mit"] and rows.finds[0].first == 2 and rows.finds[0].covered > 0.8


def test_every_licence_notice_has_its_own_label_only():
    """Notices in the wording of the licences, with made-up text around them."""
    commons = "This work is licensed under a Creative Commons Attribution{} License."
    gnu = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} as published "
           "by the Free Software Foundation; either version {} of the License, or (at your option) any later version.")
    texts = {
        commons.format("-NonCommercial-ShareAlike 4.0 International"): "cc-by-nc-sa", commons.format(" 4.0 International"): "cc-by",
        commons.format("-NoDerivatives 4.0 International"): "cc-by-nd", commons.format("-ShareAlike 3.0 Unported"): "cc-by-sa",
        commons.format("-NonCommercial 4.0 International"): "cc-by-nc", "Licensed under CC BY-NC-ND 4.0": "cc-by-nc-nd",
        gnu.format("General Public License", 2): "gpl-2.0", gnu.format("General Public License", "3.0"): "gpl-3.0",
        gnu.format("Lesser General Public License", 2.1): "lgpl-2.1", gnu.format("Affero General Public License", 3): "agpl-3.0",
        gnu.format("Library General Public License", 2): "lgpl-2.0",
        "This work is licensed under the GNU Lesser General Public License, version 2.1": "lgpl-2.1"}
    texts |= {notice: label for label, notices in licences.NOTICES.items() for notice in notices}
    around = [f"Some words before. {t} Some words after." for t in texts]
    _, found = licences.scan_texts(pa.array(around), licences.LicenceAutomaton(licences.NOTICES, licences.PHRASES))
    got = {t: {f.label for f in finds if not f.phrase} for t, finds in zip(texts, found, strict=True)}
    assert got == {t: {label} for t, label in texts.items()}


def test_licence_runs_equal_brute_force():
    chance = random.Random(4)
    notices = {str(i): [" ".join(chance.sample("abcdefghijkl", 9))] for i in range(6)}
    automaton = licences.LicenceAutomaton(notices, {})
    for _ in range(300):
        pieces_ = [notices[str(chance.randrange(6))][0].split() for _ in range(4)]
        text = [w for p in pieces_ for w in p[chance.randrange(5):chance.randrange(5, 10)]]
        expected = set()
        for n, notice in enumerate(notices.values()):
            words = notice[0].split()
            for i in range(len(text)):
                for j in range(len(words)):
                    if i and j and text[i - 1] == words[j - 1]:
                        continue
                    size = 0
                    while i + size < len(text) and j + size < len(words) and text[i + size] == words[j + size]:
                        size += 1
                    if size >= licences.SHORTEST_RUN:
                        expected.add((n, i, j, size))
        runs = automaton.scan([automaton.vocabulary.index(w) for w in text])[1]
        assert len(runs) == len(set(runs)) and set(runs) == expected


def test_language_mixture(spark):
    alphabets = {"aa": "abcde ", "bb": "vwxyz "}
    chance = random.Random(1)
    made = lambda lang, n=300: "".join(chance.choices(alphabets[lang], k=n))
    rows = [(i, made(lang), lang) for i, lang in enumerate(["aa", "bb"] * 20)] + [(90, None, "aa"), (91, made("aa"), None)]
    model = language.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    new = [(1, made("aa")), (2, made("aa", 900) + " " + made("bb", 300)), (3, "123 !?"), (4, None), (5, "")]
    got = {r.doc_id: r for r in language.predict_languages(spark.createDataFrame(new, "doc_id long, text string"), model).collect()}
    assert (got[1].lang_pred, got[1].score) == ("aa", 1.0)
    assert got[2].lang_pred == "aa" and set(got[2].languages) == {"aa", "bb"} and 0.6 < got[2].score < 0.9
    assert all((got[i].lang_pred, got[i].score, got[i].languages) == ("und", 0.0, {}) for i in (3, 4, 5))


def brute_groups(texts):
    sets = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k:k + 5]) for k in range(len(words) - 4)} if len(words) > 4 else ({tuple(words)} if words else set())
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= 75 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


@pytest.mark.parametrize("frequent", [50, 2])
def test_near_copy_groups_equal_brute_force(spark, docs, frequent, monkeypatch):
    monkeypatch.setattr(near_copies, "FREQUENT", frequent)
    texts, chance = texts_of(docs), random.Random(2)
    for i in range(100, 140):  # near copies of one text, some linked only through others
        words = texts[9].split()
        for _ in range(chance.randrange(4)):
            words[chance.randrange(len(words))] = "changed"
        texts[i] = " ".join(words)
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies.near_copy_groups(rows).collect()}
    assert got == brute_groups(texts)


def test_rows_without_doc_id_are_kept_apart(spark):
    rows = [(None, sentence(1), "s"), (None, sentence(1), "s"), (None, None, "s"), (1, sentence(1), "s"), (2, sentence(1), "s")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    groups = sorted(map(str, (tuple(r) for r in near_copies.near_copy_groups(frame).collect())))
    n = len({tuple(sentence(1).split()[i:i + 5]) for i in range(56)})
    assert groups == sorted(map(str, [(None, n, None), (None, n, None), (None, 0, None), (1, n, 1), (2, n, 1)]))
    assert sorted(str(r.doc_id) for r in near_copies.one_of_each_group(frame).collect()) == ["1", "None", "None", "None"]
    assert sorted(r.taken for r in mixing.words_taken(frame).where("doc_id is null").collect()) == [0, 60, 60]
    assert [r.text for r in mixing.mixed_documents(frame).where("doc_id is null").collect()] == [sentence(1)] * 2


def test_one_row_is_left_of_a_repeated_doc_id(spark):
    rows = [(1, sentence(1), "b"), (1, sentence(1), "a"), (2, None, "a"), (2, "some text", "b"), (3, "other words", "c")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert sorted(tuple(r) for r in near_copies.one_of_each_group(frame).collect()) == [rows[1], rows[3], rows[4]]


def test_toxicity_on_held_out_rows(spark):
    text = lambda i: sentence(i, 40) + (" nasty" if i % 4 == 0 else "")
    rows = spark.createDataFrame([(i, text(i)) for i in range(600)], "doc_id long, text string")
    labels = spark.range(400).selectExpr("id as doc_id", "int(id % 4 = 0) as label")
    model = toxicity.train(rows, labels)
    new = rows.where("doc_id >= 400").union(spark.createDataFrame([(1000, None), (1001, "")], rows.schema))
    scores = {r.doc_id: r.score for r in toxicity.toxicity_scores(new, model).collect()}
    assert all((scores[i] >= 0.7) == (i % 4 == 0) for i in range(400, 600))
    assert scores[1000] == scores[1001] < 0.7


def test_quality_statistics_and_rules(spark):
    texts = ["a b c a b c\nx\nx\n\n$$ é", None, ""]
    got = quality.text_statistics(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert got[0].asDict() | {"doc_id": 0} == {"doc_id": 0, "n_words": 10, "word_chars": 11, "n_symbols": 2, "n_dup_lines": 1,
                                               "n_repeat_words": 6, "n_lines": 4, "n_capitals": 0, "n_digits": 0}
    assert all(v == 0 for row in got[1:] for k, v in row.asDict().items() if k != "doc_id")
    rows = [(i, sentence(i) + (" $#" * 20 if i % 5 == 0 else "")) for i in range(300)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    rules = quality.train(frame, frame.selectExpr("doc_id", "doc_id % 5 <> 0 as good").where("doc_id < 200"))
    kept = quality.text_statistics(frame).select("doc_id", quality.verdict(rules).alias("kept")).collect()
    assert all(r.kept == (r.doc_id % 5 != 0) for r in kept)


def test_top_k_equals_brute_force(spark):
    chance = np.random.default_rng(3)
    vectors = np.round(chance.normal(size=(300, 6)), 1)
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [1.0] * 5 + [None]), (902, [float("nan")] * 6), (903, [float("inf")] * 6)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    got = sorted(tuple(r) for r in topk.top_inner_products(frame, frame.where("vec_id % 50 = 0"), 5).collect())
    whole = np.floor(256 * vectors.astype(np.float32).astype(float)).astype(int)
    expected = []
    for q in range(0, 300, 50):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:5]
        expected += [(q, rank, int(i), int(scores[i])) for rank, i in enumerate(best, 1)]
    assert got == expected


def test_small_blocks_of_vectors_find_the_same(spark, monkeypatch):
    frame = spark.range(200).selectExpr("if(id = 150, null, id) as vec_id", "array(float(id % 7), float(id % 11), float(id % 13)) as embedding")
    whole = sorted(topk.top_inner_products(frame, frame.where("vec_id % 10 = 0"), 4).collect())
    monkeypatch.setattr(topk, "BLOCK_ROWS", 30)
    monkeypatch.setattr(topk, "BLOCK_QUERIES", 3)
    assert sorted(topk.top_inner_products(frame, frame.where("vec_id % 10 = 0"), 4).collect()) == whole and len(whole) == 76


def test_pseudonyms_keep_formats_and_links(spark):
    values = ["4111 1111 1111 1111", "+1 (212) 555-0100", "203.0.113.9", "2024-02-29", "some.one7@example.com"]
    rows = [(0, " and ".join(values)), (1, values[0].replace(" ", "-")), (2, None), (3, ""), (4, "no 1234567890123 card")]
    got = {r.doc_id: r.text for r in pseudonyms.pseudonymise(
        spark.createDataFrame(rows, "doc_id long, text string"), "key").collect()}
    new = got[0].split(" and ")
    assert len(new) == 5 and all(a != b for a, b in zip(values, new, strict=True))
    assert re.fullmatch(r"\d{4} \d{4} \d{4} \d{4}", new[0]) and got[1] == new[0].replace(" ", "-")
    digits = [int(d) for d in new[0] if d != " "][::-1]
    assert (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0
    assert re.fullmatch(r"\+1 \(\d{3}\) \d{3}-\d{4}", new[1]) and all(int(o) < 256 for o in new[2].split("."))
    assert re.fullmatch(r"\d{4}-\d\d-\d\d", new[3]) and re.fullmatch(r"[a-z]{4}\.[a-z]{3}\d@example\.com", new[4])
    assert (got[2], got[3], got[4]) == (None, "", rows[4][1])


def pseudonyms_of(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r.text for r in pseudonyms.pseudonymise(rows, "key").orderBy("doc_id").collect()]


def test_neighbouring_numbers_do_not_change_a_pseudonym(spark):
    """Cards, phones and addresses are made up."""
    values = ["4111 1111 1111 1111", "4111111111111111", "3782 822463 10005", "41 11 1111 1111 1111",
              "+1 (826) 555-4081", "+12125550100", "+44 7911 123456", "+33 1 23 45 67 89", "212-555-0100",
              "190.137.223.20", "2024-02-29"]
    around = ["{} 123", "12 {}", "{} 12/25", "7 {} 12th", "{} 190.137.223.21", "{} 2023-01-31", "{} 5500 0000 0000 0004"]
    alone = pseudonyms_of(spark, values + ["190.137.223.21", "2023-01-31", "5500 0000 0000 0004"])
    assert all(a != b for a, b in zip(values, alone))
    new = dict(zip(around[-3:], alone[-3:]))
    texts = [a.format(v) for a in around for v in values]
    expected = [(a[:3] + new[a] if a in new else a).format(v) for a in around for v in alone[:len(values)]]
    assert pseudonyms_of(spark, texts) == expected


def test_dates_ibans_and_social_security_numbers_keep_their_formats(spark):
    """All numbers are made up or published examples."""
    dates = ["1980-12-31", "31/12/1980", "31.12.1980", "12/31/1980", "31-12-1980", "1980/12/31"]
    new = pseudonyms_of(spark, dates)
    year, month, day = new[0].split("-")
    assert new[0] != dates[0] and new[1:] == [f"{day}/{month}/{year}", f"{day}.{month}.{year}", f"{month}/{day}/{year}",
                                              f"{day}-{month}-{year}", f"{year}/{month}/{day}"]
    ibans = ["DE89 3704 0044 0532 0130 00", "GB29NWBK60161331926819", "NO93 8601 1117 947"]
    for old, new in zip(ibans, pseudonyms_of(spark, [f"{i} 123" for i in ibans]), strict=True):
        plain = new.removesuffix(" 123").replace(" ", "")
        assert new[:2] == old[:2] and plain[4:] != old.replace(" ", "")[4:] and len(new) == len(old) + 4
        assert int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1
    new = pseudonyms_of(spark, ["078-05-1120", "078 05 1120 12", "899-99-9999", "001-01-0001"])
    assert all(re.fullmatch(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}", n) for n in [new[0], *new[2:]])
    assert new[0] != "078-05-1120" and new[1] == new[0].replace("-", " ") + " 12"
    same = ["31/02/1980", "DE88 3704 0044 0532 0130 00", "666-05-1120", "000-05-1120"]
    assert pseudonyms_of(spark, same) == same


def test_secrets_of_any_length_and_spelling_are_replaced(spark):
    """All secrets are made up."""
    long = "aB3$" * 100
    found = ["password: hunter22", "Password: hunter22", "PASSWORD=hunter22", "passwd = hunter22", f"password={long}", "secret: abc123",
             "ab12" * 40, "AKIA" + "Z9" * 15, "ghp_" + "a1B2" * 9, "2001:db8::ff00:42:8329", "A001:0DB8:0:0:0:0:0:1", "x" * 70 + "@example.com"]
    new = pseudonyms_of(spark, found)
    for old, text in zip(found, new, strict=True):
        shape = lambda t: re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub("[0-9]", "0", t)))
        tail = re.split(r"[=:] ?(?=[^:]*$)", text)[-1] if "pass" in old.lower() or "secret" in old else text
        assert len(text) == len(old) and tail not in old, old
        if not re.fullmatch("[0-9a-fA-F:]+", old):
            assert shape(text) == shape(old)
    assert new[0][-8:] == new[1][-8:] == new[2][-8:] == new[3][-8:] and new[4][-9:] != long[-9:]
    assert re.fullmatch("[0-9a-f]{160}", new[6]) and re.fullmatch("[0-9a-f]{4}:[0-9a-f]{3}::[0-9a-f:]+", new[9])
    plain = ["the secret: he was at home", "at 12:30:45 in std::vector", "a passwordless door"]
    assert pseudonyms_of(spark, plain) == plain


def test_long_runs_of_numbers_are_searched(spark):
    numbers = "1 " * 20_000
    assert pseudonyms_of(spark, [numbers + "4111111111111111"])[0].endswith(pseudonyms_of(spark, ["4111111111111111"])[0])


def test_numbers_are_permuted_one_to_one(spark):
    new = spark.range(189 * 773).select(pseudonyms.permuted_number(F.col("id"), 189, 773, "key").alias("n"))
    assert tuple(new.agg(F.count_distinct("n"), F.min("n"), F.max("n")).first()) == (146097, 0, 146096)


def test_pieces_round_trip_and_equal_the_models_own(spark, docs):
    from sentencepiece import SentencePieceProcessor
    own = SentencePieceProcessor(model_file=jobs.piece_model())
    for r in pieces.encode_and_decode(docs, jobs.piece_model()).join(docs.select("doc_id", "text"), "doc_id").collect():
        assert r.decoded == r.text and r.n_tokens == len(r.token_ids or [])
        assert r.text is None or "▁" in r.text or r.token_ids == own.encode(r.text)


def test_mix_comes_near_its_targets(spark, docs):
    rows = [r.asDict() for r in mixing.words_taken(docs).collect()]
    assert len(rows) == docs.count() and all(0 <= r["taken"] <= 3 * r["size"] for r in rows)
    assert sum(r["taken"] for r in rows) == pytest.approx(sum(r["size"] for r in rows), rel=0.1)
    again = {r.doc_id: r.taken for r in mixing.words_taken(docs.repartition(3)).collect()}
    assert again == {r["doc_id"]: r["taken"] for r in rows}
    sizes = docs.sparkSession.createDataFrame([("a", 60), ("a", 40), ("b", 10), ("c", 0), (None, 100)], "source string, size long")
    targets = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    assert targets == pytest.approx({"a": 90.0, "b": 30.0, "c": 0.0, None: 90.0})
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns and all(r.text in texts_of(docs)[r.doc_id] for r in mixed.collect())


def test_blocks_are_dealt_alike_in_one_piece_or_several():
    whole = list(mixing.shard_counts(100_000, 37, 2, 0, 37))
    assert whole == [row for first in range(0, 37, 5) for row in mixing.shard_counts(100_000, 37, 2, first, first + 5)]
    assert [shard for shard, _, _ in whole] == list(range(37)) and sum(count for _, _, count in whole) == 100_000
    assert all(begin == sum(count for _, _, count in whole[:i]) for i, (_, begin, _) in enumerate(whole))
    assert max(abs(count - 100_000 / 37) for _, _, count in whole) < 300


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert sharding.assign_shards(none, jobs.SHARDS).count() == 0
    assert near_copies.near_copy_groups(none).count() == 0
    assert mixing.words_taken(none).count() == 0 and mixing.mixed_documents(none).count() == 0
    model = toxicity.train(none, spark.createDataFrame([], "doc_id long, label int"))
    assert {r.score for r in toxicity.toxicity_scores(docs, model).collect()} == {0.5}
    languages = language.train(none)
    assert {r.lang_pred for r in language.predict_languages(docs, languages).collect()} == {"und"}
    assert quality.train(none, spark.createDataFrame([], "doc_id long, good boolean")) == []
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert topk.top_inner_products(vectors, vectors, 5).count() == 0


def test_every_operator_takes_odd_rows_and_clashing_columns(spark, docs):
    n = docs.count()
    assert licences.licence_spans(docs).count() == quality.text_statistics(docs).count() == n
    assert pseudonyms.pseudonymise(docs, "key").columns == docs.columns
    assert near_copies.one_of_each_group(docs).columns == docs.columns
    assert os.path.exists(jobs.piece_model())
