"""Text operators against plain brute-force versions, on small rows built here.

The words are made up; odd rows cover null and blank texts, repeated rows, a long text and extra
columns whose names clash with those the operators add.
"""

import os
import random
import re
import tracemalloc
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm import language, license_texts, licenses, mixing, packing, passages, simhash, tokens, urls

SCHEMA = "doc_id long, text string, lang string, source string, n_words long, score double, owned string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sample_rows():
    rng = random.Random(4)
    vocabulary = ["".join(rng.choice("abdeiklmnorstuvé") for _ in range(rng.randint(1, 7))) for _ in range(400)]
    prose = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    shared, base = prose(20), prose(300)
    texts = [None, "", " \t\n\x0b ", "one", "One", "...", prose(5000), base, base, [*base[:150], "changed", *base[151:]]]
    texts += [[*prose(30), *shared, *prose(10)] for _ in range(6)] + [[*shared[:13], *prose(3)], shared[:12], prose(3), prose(4)]
    texts += [prose(rng.randint(1, 80)) for _ in range(40)]
    rows = []
    for i, text in enumerate(texts):
        joined = text if text is None or isinstance(text, str) else "  ".join(text[:5]) + "\n" + " ".join(text[5:])
        rows.append((i * 3, joined, "xx", [None, "a", "b", "c", "é"][i % 5], 7, 0.5, "mine"))
    return rows


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(sample_rows(), SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def expected_kept(rows, window):
    words = {i: WORD.findall(text or "") for i, text in rows}
    first = {}
    for i in sorted(words):
        for k in range(len(words[i]) - window + 1):
            first.setdefault(tuple(words[i][k : k + window]), i)
    kept = {}
    for i, own in words.items():
        covered = set()
        for k in range(len(own) - window + 1):
            if first[tuple(own[k : k + window])] < i:
                covered.update(range(k, k + window))
        kept[i] = (" ".join(w for k, w in enumerate(own) if k not in covered), len(own), len(covered))
    return kept


@pytest.mark.parametrize("bits", [None, 10])
def test_repeated_passages_leave_only_their_first_document(docs, bits):
    found = passages.remove_repeated_passages(docs, window=13, bits=bits)
    assert found.columns == ["doc_id", "text", "lang", "source", "score", "owned", "kept_text", "n_words", "n_removed"]
    kept = {r.doc_id: (r.kept_text, r.n_words, r.n_removed) for r in found.collect()}
    assert kept == expected_kept([(r[0], r[1]) for r in sample_rows()], 13)
    assert sum(k[2] for k in kept.values()) > 500


def test_repeated_rows_and_null_ids_keep_their_passages(spark):
    text = " ".join(map(str, range(20)))
    docs = spark.createDataFrame([(5, text), (5, text), (None, text), (9, text)], "doc_id long, text string")
    removed = sorted((r.doc_id or 0, r.n_removed) for r in passages.remove_repeated_passages(docs).collect())
    assert removed == [(0, 0), (5, 0), (5, 0), (9, 20)]


def test_long_texts_are_judged_whole(spark):
    rng = random.Random(12)
    first = [str(rng.randint(0, 10**6)) for _ in range(180_000)]  # several pieces of text
    second = [f"new{i}" if i % 41 == 0 else word for i, word in enumerate(first)]
    third = first[90_000:90_040]
    rows = [(i, " ".join(words)) for i, words in enumerate([first, second, third])]
    found = passages.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"), window=13)
    assert {r.doc_id: (r.kept_text, r.n_words, r.n_removed) for r in found.collect()} == expected_kept(rows, 13)


def test_passages_are_sketched_from_small_batches(spark, monkeypatch):
    windows, most = passages._windows, 2 * passages.BATCH_BYTES

    def checked(batch, window):
        assert batch.nbytes < most
        yield from windows(batch, window)

    monkeypatch.setattr(passages, "_windows", checked)
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(setting, None)
    docs = spark.range(0, 2000, 1, 1).selectExpr("id AS doc_id", "repeat(concat(id, ' '), 2000) AS text")
    assert passages.repeated_window_sketch(docs, 13, 16, 20_000_000).any()
    assert spark.conf.get(setting, None) == before


def expected_print(text, size):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[k : k + size]) for k in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


@pytest.mark.parametrize("distance", [0, 4, 7])
def test_simhash_groups_equal_a_full_comparison(spark, docs, distance):
    near = [(1000 + i, "word " * (i % 7) + "tail", *r[2:]) for i, r in enumerate(sample_rows())]
    rows = [*sample_rows(), *near]
    prints = {r[0]: expected_print(r[1], 4) for r in rows}
    group = {i: i for i in prints}
    for _ in range(len(prints)):
        lower = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= distance) for i in prints}
        if lower == group:
            break
        group = lower
    found = simhash.near_duplicates(spark.createDataFrame(rows, SCHEMA), 4, distance).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in found} == {i: (f"{prints[i]:016x}", group[i]) for i in prints}


def test_one_document_of_each_group_stays_once(docs):
    kept = simhash.keep_first_of_each_group(docs.unionByName(docs), 4, 4)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert len(ids) == len(set(ids)) and 21 in ids and 24 not in ids


def test_null_and_repeated_ids_lose_no_group_and_no_mixed_document(spark):
    rng = random.Random(4)
    texts = [" ".join(f"w{rng.randrange(10_000)}" for _ in range(60)) for _ in range(8)]
    ids = [None, None, None, 5, 5, 5, 6, 7]
    rows = [*zip(ids, texts), (None, texts[0]), (None, texts[6]), (9, texts[3])]
    docs = spark.createDataFrame([(i, text, "a") for i, text in rows], "doc_id long, text string, source string")
    kept = simhash.keep_first_of_each_group(docs, 4, 4).checkpoint()
    assert sorted((r.text, r.doc_id or 0) for r in kept.collect()) == sorted((text, i or 0) for i, text in zip(ids, texts))
    assert sorted(r.text for r in mixing.mixed_documents(kept, (1,)).collect()) == sorted(texts)


def test_dense_fingerprint_groups_are_connected(spark):
    import numpy as np

    prints = np.array([(1 << i) - 1 for i in range(0, 64, 3)] * 5 + list(range(200)), np.uint64)
    left, right = simhash._group_links(np.zeros(len(prints), np.int64), np.ones(len(prints), bool), prints, 4)
    nodes, lowest = simhash.local_components(left, right)
    assert set(nodes) == set(prints) and set(lowest) == {0}


def test_crowded_segments_are_compared_in_blocks(spark):
    rng = random.Random(9)
    centers = [rng.getrandbits(41) << 23 for _ in range(30)]  # all share their lowest segment
    prints = {c ^ (1 << rng.randrange(23, 63)) ^ (1 << rng.randrange(23)) for c in centers for _ in range(12)}
    signed = spark.createDataFrame([(p - (p >> 63 << 64),) for p in prints], "fingerprint long")
    whole, cut = (
        {tuple(r) for r in simhash.connected_components(simhash.fingerprint_links(signed, 4, rows)).collect()} for rows in (1000, 5)
    )
    assert simhash._crowded_keys(signed, 4, 5).where("blocks > 1").count() > 0
    assert len(whole) > 200 and cut == whole


def test_packing_is_an_exact_round_trip(docs):
    lengths = (16, 64, 256)
    found = packing.pack_documents(docs.unionByName(docs), lengths).collect()
    pieces = {}
    for row in found:
        texts = row.text.split(packing.BETWEEN)
        assert row.length in lengths and len(WORD.findall(row.text)) == row.n_words <= row.length
        assert row.n_words > max([0, *(x for x in lengths if x < row.length)])
        for piece in zip(row.doc_ids, row.first_words, texts, strict=True):
            pieces.setdefault(piece[0], []).append(piece[1:])
    for i, text, *_ in sample_rows():
        words = [w for _, piece in sorted(pieces.get(i, []))[::2] for w in WORD.findall(piece)]
        assert words == WORD.findall(text or "")
    assert sum(r.n_words for r in found) > 0.97 * sum(r.length for r in found)


def test_sources_send_their_targets(docs):
    found = mixing.mix_sources(docs, (3, 1, 2), budget_share=1.5, most_laps=2).collect()
    assert len(found) == len(sample_rows())
    sources = {}
    for row in found:
        assert 0 <= row.taken <= 2 * row.size
        total = sources.setdefault(row.source, [0, 0, row.source_size, row.target])
        total[0] += row.size
        total[1] += row.taken
    budget = 1.5 * sum(s[0] for s in sources.values())
    weights = dict(zip(["a", "b", "c", "é", None], (3, 1, 2, 3, 1)))
    assert sum(s[3] for s in sources.values()) == pytest.approx(budget)
    levels = {s[3] / weights[name] for name, s in sources.items() if s[3] < 2 * s[0] - 1e-6}
    assert all(level == pytest.approx(max(levels)) for level in levels)
    for name, (size, taken, source_size, target) in sources.items():
        assert size == source_size and abs(taken - target) <= 1 and target <= 2 * size
        assert target >= 2 * size - 1e-6 or target / weights[name] == pytest.approx(max(levels))
    again = mixing.mix_sources(docs.repartition(5), (3, 1, 2), budget_share=1.5, most_laps=2).collect()
    assert sorted(map(repr, again)) == sorted(map(repr, found))


def test_rules_equal_trying_each_on_every_url(spark):
    rules = [urls.Rule("allow", "org/"), urls.Rule("block", "example.org/es/"), urls.Rule("block", "example.org/en/1"), urls.Rule("block", "com/")]
    cases = {
        None: ("", "", None, "allow"),
        "no scheme.org/": ("", "", None, "allow"),
        "http://example.org": ("example.org", "", None, "allow"),
        "HTTP://WWW.Example.ORG/es/a?b#c": ("www.example.org", "/es/a", "example.org/es/", "block"),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://example.org/en/123": ("example.org", "/en/123", "example.org/en/1", "block"),
        "http://notexample.org/en/123": ("notexample.org", "/en/123", "org/", "allow"),
        "http://xcom/": ("xcom", "/", None, "allow"),
        "http://É.com/a://b": ("É.com", "/a://b", "com/", "block"),
        "http://a.com?x=/": ("a.com", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, url, "old") for i, url in enumerate([*cases, *cases])], "page_id long, url string, host string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in urls.judge_urls(pages, rules).collect()}
    assert found == dict(enumerate([*cases.values(), *cases.values()]))


def test_token_counts_equal_the_library(spark):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [r[1] for r in sample_rows()] + [
        "a <|endoftext|>  <|endoftext|>b", "it's  12 ½ 3000\r\n\n x", "ÀÉ ñandú", "日本 語\u2003x\u00a0y\x85z", "tab\there \x1c x", "!!!??? ...", "x" * 3000, "\ud7ff 😀😀",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    tokenizer = Tokenizer.from_file(file)
    expected = [len(e.ids) for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    found = {r.doc_id: r for r in tokens.count_tokens(docs, file).collect()}
    assert [found[i].n_tokens for i in range(len(texts))] == expected
    assert all(r.n_bytes == len((r.text or "").encode()) and r.over_limit == (r.n_tokens > 512) for r in found.values())


def test_languages_are_told_apart_on_texts_not_trained_on(spark):
    rng = random.Random(8)
    letters = {"ab": "abcdeé", "xy": "vwxyzu"}
    text = lambda lang: " ".join("".join(rng.choice(letters[lang]) for _ in range(5)) for _ in range(rng.randint(1, 60)))
    rows = [(i, text(lang), lang) for i, lang in enumerate(["ab", "xy"] * 150)]
    labelled = spark.createDataFrame([*rows[:200], (900, None, "ab"), (901, "abc", None), (902, "", "ab")], "doc_id long, text string, lang string")
    model = language.train(labelled)
    odd = [(1000, None, None), (1001, "123 ...", None), (1002, "", None), (1003, "bead " * 50_000, "ab")]
    found = {r.doc_id: r for r in language.identify(spark.createDataFrame([*rows[200:], *odd], labelled.schema), model).collect()}
    assert sum(found[i].lang_pred == lang for i, _, lang in rows[200:]) >= 99
    assert all(found[i].lang_pred == "und" and found[i].score == 0 and not found[i].accepted for i in (1000, 1001, 1002))
    assert found[1003].lang_pred == "ab" and found[1003].accepted
    unfitted = language.train(labelled.where("false"))
    assert {r.lang_pred for r in language.identify(labelled, unfitted).collect()} == {"und"}


def test_license_notices_are_found_where_they_stand(spark):
    mit = licenses.TEMPLATES["MIT"]
    changed = mit.upper().replace("FREE OF CHARGE", "WITHOUT CHARGE").replace("OBTAINING", "who is obtaining")
    texts = {
        1: "début, All Rights  Reserved! tail", 2: f"x {mit} y", 3: f"é x\n{changed}", 4: "rights are all reserved", 5: None, 6: "",
        7: "Released under the MIT License. All rights reserved.",
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = licenses.scan_licenses(docs).orderBy("doc_id", "first_word").collect()
    assert [(r.doc_id, r.license) for r in found] == [
        (1, "all-rights-reserved"), (2, "MIT"), (3, "MIT"), (7, "MIT-notice"), (7, "all-rights-reserved"),
    ]
    spans = [texts[r.doc_id].encode()[r.first_byte : r.first_byte + r.n_bytes].decode() for r in found]
    assert spans[0] == "All Rights  Reserved" and spans[1] == mit and spans[2].startswith("PERMISSION") and spans[4] == "All rights reserved"
    assert found[1].coverage == 1 and 0.85 < found[2].coverage < 1


def test_license_variants_are_told_apart_and_whole_texts_covered(spark):
    grant = "This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public License as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    texts = {
        "MIT": license_texts.MIT, "BSD-2-Clause": license_texts.BSD_2_CLAUSE, "BSD-3-Clause": license_texts.BSD_3_CLAUSE, "ISC": license_texts.ISC,
        "CC-BY-NC-4.0": "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "CC-BY-SA-4.0": "Creative Commons Attribution-ShareAlike 4.0 International License",
        "CC-BY-3.0": "This work is licensed under a Creative Commons Attribution 3.0 Unported License.",
        "GPL-2.0-or-later": grant.format("General", "2"), "GPL-3.0-or-later": grant.format("General", "3"),
        "LGPL-2.1-or-later": grant.format("Lesser General", "2.1"), "AGPL-3.0-or-later": grant.format("Affero General", "3"),
    }
    docs = spark.createDataFrame([(i, f"before\n{text.strip()}\nafter") for i, text in enumerate(texts.values())], "doc_id long, text string")
    found = licenses.scan_licenses(docs).orderBy("doc_id").collect()
    assert [(r.license, r.coverage) for r in found] == [(name, 1.0) for name in texts]
    assert [r.n_words for r in found] == [len(re.findall("[A-Za-z0-9]+", text)) for text in texts.values()]


def test_short_notices_in_a_row_each_have_their_match(spark):
    docs = spark.createDataFrame([(1, "All rights reserved.\n" * 5)], "doc_id long, text string")
    assert [r.first_word for r in licenses.scan_licenses(docs).collect()] == [0, 3, 6, 9, 12]


def test_empty_tables_give_empty_results(none):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    results = [
        passages.remove_repeated_passages(none), simhash.near_duplicates(none, 4, 4), packing.pack_documents(none),
        mixing.mix_sources(none, (3, 1)), mixing.mixed_documents(none, (3, 1)), tokens.count_tokens(none, file),
        licenses.scan_licenses(none), language.identify(none, language.train(none)),
        urls.judge_urls(none.withColumn("url", F.lit("")), [urls.Rule("allow", "org/")]),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_repeated_texts_do_not_swell_the_language_sample(spark):
    texts = spark.range(600).selectExpr("concat('text ', id) as text", "'xx' as lang")
    copies = spark.range(5000).selectExpr("'the same again' as text", "'xx' as lang")
    table = language.sample_labelled(texts.unionByName(copies), rows_per_language=300)
    found = table.column("text").to_pylist()
    assert 200 < len(found) == len(set(found)) < 400


def test_language_training_holds_two_bytes_for_each_subword(spark):
    texts = [("".join(chr(97 + (i * j) % 26) for j in range(90_000)), "ab"[i % 2]) for i in range(40)]
    labelled = spark.createDataFrame(texts, "text string, lang string").localCheckpoint()
    tracemalloc.start()
    language.train(labelled)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    subwords = 40 * 3 * 90_000
    assert peak < 2 * subwords + 18_000_000  # beside the subwords: the texts, the model and one text's work


def test_languages_of_long_texts_add_up_over_their_pieces(spark):
    rng = random.Random(21)
    words = {"aa": ["the", "house", "with", "water"], "bb": ["das", "haus", "mit", "wasser"]}
    labelled = [(" ".join(rng.choices(own, k=30)), lang) for lang, own in words.items() for _ in range(60)]
    model = language.train(spark.createDataFrame(labelled, "text string, lang string"))
    short = " ".join(["das haus"] * 60 + ["the house"] * 20)
    texts = [short, " ".join([short] * 1500), "x", " \n"]  # the second is cut into pieces
    found = {r.doc_id: r for r in language.identify(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), model).collect()}
    assert found[0].lang_pred == found[1].lang_pred == "bb" and found[0].score == pytest.approx(found[1].score, abs=1e-3)
    assert found[2].lang_pred in words and found[3].lang_pred == language.UNKNOWN


def test_words_with_unusual_characters_are_counted_as_the_library_counts_them(spark):
    rng = random.Random(22)
    odd = ["the", " house", " ", "  ", "\n", "“quoted”", "it’s", " — ", "дом", "漢字", "\u2003", "\x85", "\xa0", "é", "e\u0301", "12", " 3", "<|endoftext|>", "!", "👍🏽"]
    texts = ["".join(rng.choices(odd, k=rng.randint(1, 30))) for _ in range(3000)]
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(file)
    found = tokens.count_tokens(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), file).collect()
    assert {r.doc_id: r.n_tokens for r in found} == {i: len(library.encode(t, add_special_tokens=False).ids) for i, t in enumerate(texts)}


def test_pieces_without_id_fill_all_groups(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_BYTES", 20_000)
    docs = spark.createDataFrame([(None, f"text number {i} " * 20) for i in range(500)], "doc_id long, text string")
    groups = packing.pack_documents(docs).selectExpr("sequence_id >> 32 as g").distinct().count()
    assert groups == docs.selectExpr("sum(octet_length(text))").first()[0] // 20_000 + 1


def test_the_mix_is_one_order_cut_at_the_budget(docs):
    """Every turn of every document in one list, sent word by word: what comes before the budget is taken."""
    found = mixing.mix_sources(docs, (3, 1, 2), budget_share=1.5, most_laps=2).collect()
    words, taken = [], Counter()
    for row in (r for r in found if r.size):
        goal, end = round(row.target), round(row.finish * row.target)
        for lap in range(2):
            start = end - row.size + lap * row.source_size
            words += [((start + n) / goal, (row.source, end)) for n in range(1, row.size + 1)]
    budget = sum({r.source: round(r.target) for r in found}.values())
    taken.update(document for _, document in sorted(words, key=lambda w: w[0])[:budget])
    assert taken == {(r.source, round(r.finish * r.target)): r.taken for r in found if r.taken}
