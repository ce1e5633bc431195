import os
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from logtide.llm import decontamination, language_id, license_scan, personal_data, source_mixing, token_output
from logtide.llm.queries import FOLD, domain_model, tokenizer_file


def test_languages_of_held_out_texts(documents, odd_docs, no_docs):
    model = language_id.fit_language_model(documents.where(f"{FOLD} <> 0"))
    held_out = documents.where(f"{FOLD} = 0").select("doc_id", "lang")
    right = language_id.predict_languages(documents, model).join(held_out, "doc_id").where("lang = lang_pred").count()
    assert right >= 0.9 * held_out.count()
    odd = {r.doc_id: r for r in language_id.predict_languages(odd_docs, model).collect()}
    assert odd[1].lang_pred == odd[2].lang_pred == odd[6].lang_pred == "und" and odd[6].score == 0
    assert {r.doc_id for r in language_id.keep_identified(odd_docs, model, 0).collect()} == {3, 4, 5, None}
    assert language_id.predict_languages(no_docs, model).count() == 0
    numbers = odd_docs.where("doc_id = 6").withColumn("text", F.lit("\u00bd \u00b2 \u2167"))
    assert language_id.predict_languages(numbers, model).first().lang_pred == "und"
    empty = language_id.fit_language_model(no_docs)
    assert {r.lang_pred for r in language_id.predict_languages(odd_docs, empty).collect()} == {"und"}


@pytest.mark.parametrize("pass_chars", [10**6, 60])
def test_benchmark_windows_equal_brute_force(spark, odd_docs, pass_chars):
    items = [(1, "a b c d e f g h i j k l"), (2, "Same WORDS"), (3, None), (4, "..."), (5, "x y x y x y x y x y x y x y")]
    texts = [(10, "0 a b c d e f g h i j k l 1"), (11, "x y " * 9), (12, "b c d e f g h i j"), (13, "same-words, same words")]
    docs = spark.createDataFrame(texts, "doc_id long, text string").union(odd_docs.select("doc_id", "text"))
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    found = decontamination.find_benchmark_text(docs, benchmark, pass_chars=pass_chars).collect()
    hits = {r.doc_id: (r.n_words, r.n_hit, r.n_items) for r in found}
    assert len(found) == docs.count()
    assert [hits[i] for i in (10, 11, 12, 13, 4, 1)] == [(14, 12, 1), (18, 18, 1), (9, 0, 0), (4, 4, 1), (4, 2, 1), (0, 0, 0)]
    clean = decontamination.drop_contaminated(docs, benchmark, pass_chars=pass_chars)
    assert {r.doc_id for r in clean.collect()} == {12, 1, 2, 3, None, 6}


def test_window_search_equals_a_look_at_every_place():
    random = np.random.default_rng(8)
    for _ in range(2000):
        size = int(random.integers(1, 6))
        items = [(str(i), " ".join(random.choice(list("abc"), random.integers(0, 9)))) for i in range(random.integers(1, 6))]
        words = decontamination.words_of(" ".join(random.choice(list("abcd"), random.integers(0, 30))))
        hit, owners = set(), set()
        for item, text in items:
            own = decontamination.words_of(text)
            length = min(size, len(own))
            for i in range(len(own) - length + 1 if length else 0):
                for at in range(len(words) - length + 1):
                    if words[at : at + length] == own[i : i + length]:
                        hit.update(range(at, at + length))
                        owners.add(item)
        spans, found = decontamination.search_text(words, decontamination.BenchmarkIndex(items, size).searches)
        assert ({i for a, b in spans for i in range(a, b)}, found) == (hit, owners), (words, items)


def test_licenses_are_found_in_changed_form(spark, odd_docs):
    text = "Intro.\nRELEASED under the\nMIT licence!! Released under the MIT License. licensed under nothing"
    docs = spark.createDataFrame([(1, text), (2, "under the license of the state")], "doc_id long, text string")
    found = license_scan.scan_licenses(docs, dice=0.7).collect()
    assert [(r.doc_id, r.license, r.first_word) for r in found] == [(1, "MIT", 1), (1, "MIT", 6)]
    assert license_scan.scan_licenses(odd_docs).count() == 0


def test_similar_licences_are_told_apart():
    notices = {
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.": ["CC-BY-NC-4.0"],
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": ["CC-BY-SA-4.0"],
        "This work is licensed under a Creative Commons Attribution 4.0 International License.": ["CC-BY-4.0"],
        "This work is licensed under the GNU Lesser General Public License, version 2.1.": ["LGPL-2.1"],
        "This work is licensed under the GNU General Public License, version 9.": [],
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.": ["GPL-2.0"],
        "Released under the BSD 3-Clause License.": ["BSD-3-Clause"],
        "Distributed under the Boost Software License, Version 1.0. (See the file)": ["BSL-1.0"],
        "Content is available under CC BY-SA 3.0.": ["CC-BY-SA-3.0"],
        "Attribution-Non-Commercial 4.0": ["CC-BY-NC-4.0"],
        "Creative Commons Attribution Share Alike 2.5": ["CC-BY-SA-2.5"],
        "// SPDX-License-Identifier: Apache-2.0": ["Apache-2.0"],
        "SPDX-License-Identifier: LGPL-2.1-or-later": ["LGPL-2.1"],
        "GNU GENERAL PUBLIC LICENSE\n Version 3, 29 June 2007\n\n Copyright (C) 2007": ["GPL-3.0"],
        "The work was done under the supervision of the state, version 3.": [],
        license_scan.BSD_START: ["BSD-2-Clause"],
        license_scan.BSD_START + license_scan.BSD_NAMES: ["BSD-3-Clause"],
    }
    matcher = license_scan.TemplateMatcher(list(license_scan.TEMPLATES), 0.8)
    assert {text: [name for _, _, name, _ in matcher.find(license_scan.word_pairs(text))] for text in notices} == notices


def test_base_spans_equal_the_plain_patterns():
    plain = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([ -]?[0-9])+",
        "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    }
    holds = {
        "email": lambda t, d: True,
        "ip": lambda t, d: all(int(p) <= 255 for p in t.split(".")),
        "card": lambda t, d: 14 <= len(d) <= 19 and personal_data.passes_luhn(d),
        "phone": lambda t, d: 10 <= len(d) <= 15,
    }
    # made-up pieces of addresses and numbers
    pieces = ["a", "@", ".", "1", "2", " ", "-", "+", "b.c", "@x.y", "(", "1.2.3.4", "4111111111111111", "é", "\n", "256", "+1 (614) 555-8001"]
    random = np.random.default_rng(2)
    for _ in range(5000):
        text = "".join(random.choice(pieces, random.integers(1, 12)))
        found = [(m.start(), k, m.end()) for k, p in plain.items() for m in re.finditer(p, text) if holds[k](m[0], personal_data.digits_of(m[0]))]
        assert personal_data.spelled(personal_data.base_spans(text)) == personal_data.spelled(found), text


def test_doubtful_spans_are_judged_by_their_surroundings(spark):
    # made-up numbers and addresses
    forms = {
        "phone +1 (614) 555-80{:02d}": "phone", "see +1 614 555 80{:02d}": "phone", "call 614-555-80{:02d} now": "phone",
        "invoice 614-555-80{:02d} paid": None, "mail joe{:02d}(at)example.com": "email", "write to jim{:02d}@example.com": "email",
        "serial 40030366266497{:02d}": None,
    }
    rows = [(i, form.format(i % 40), wanted) for i, (form, wanted) in enumerate(f for f in forms.items() for _ in range(40))]
    rows = [r for r in rows if r[2] or not personal_data.base_spans(r[1])]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string, wanted string")).collect()
    kinds = {r.doc_id: r.spans.split(":")[0] or None for r in found}
    assert {text: kinds[i] for i, text, _ in rows} == {text: wanted for _, text, wanted in rows}


def test_personal_data_of_odd_texts(odd_docs, no_docs):
    found = personal_data.find_personal_data(odd_docs).collect()
    assert len(found) == 8 and {r.spans for r in found} == {""}
    assert personal_data.find_personal_data(no_docs).count() == 0


def test_pieces_encode_like_whole_texts():
    # made-up texts of parts that could go wrong where they meet
    parts = [" ", " ", "\n", "\t", "\r", "\x1c", "\x85", "\xa0", "\u2003", "\u3000", "a", "the", "'s", "1", ".", ",", "!", "\u2026", "%",
             "\xe9", "\u6f22", "\u0301", "\U0001f600", "<|endoftext|>"]
    random = np.random.default_rng(5)
    texts = ["".join(random.choice(parts, size)) for size in random.integers(0, 14, 20_000)]
    with open(tokenizer_file(), encoding="utf-8") as file:
        encoder = token_output.TextEncoder(file.read())
    assert encoder.by_piece
    found = encoder.encode(texts[:10_000]) + encoder.encode(texts[10_000:])
    plain = encoder.tokenizer.encode_batch(texts, add_special_tokens=False)
    assert [ids.tolist() for ids in found] == [e.ids for e in plain]


def test_tokens_survive_the_round_trip(spark, odd_docs, no_docs):
    plain = Tokenizer.from_file(tokenizer_file())
    texts = [(9, "a\x1c b !\x1d! <|endoftext|> x  \n\n y\t z   "), (8, " lead  two\n  three\r\n"), (7, "word " * 3000)]
    docs = spark.createDataFrame(texts, "doc_id long, text string").union(odd_docs.select("doc_id", "text"))
    found = token_output.token_output(docs, tokenizer_file()).orderBy("start").collect()
    rows = sorted(((r.doc_id, r.text) for r in docs.collect()), key=lambda r: (r[0] is not None, r[0] or 0))
    start = 0
    for got, (doc_id, text) in zip(found, rows, strict=True):
        ids = plain.encode(text or "", add_special_tokens=False).ids + [0]
        assert tuple(got) == (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert token_output.token_output(no_docs, tokenizer_file()).count() == 0


def test_repeated_passages_of_rare_ids_get_rules():
    random = np.random.default_rng(1)
    passage = np.arange(5000, 5064)
    parts = [part for _ in range(100) for part in (random.integers(0, 3000, 200), passage)]
    ids = np.concatenate(parts).astype(np.uint32)
    sequence, rules, lengths = token_output.compress(ids, 6000, 2**16)
    assert lengths.max() == 64 and len(sequence) == len(ids) - 100 * 63
    reader = token_output.ShardReader(6000, 2, *(a.astype(k).tobytes() for a, k in ((rules, "<u4"), (lengths, "<u4"), (sequence, "<u2"))))
    assert reader.decode(0, len(ids)).tolist() == ids.tolist()


def test_any_range_of_a_shard_can_be_decoded():
    ids = np.tile([5, 6, 7, 5, 6, 9], 500).astype(np.uint32)
    sequence, rules, lengths = token_output.compress(ids, 10, 2000)
    assert len(sequence) < len(ids) / 50 and lengths.max() > 2
    packed = [a.astype("<u4").tobytes() for a in (rules, lengths, sequence)]
    reader = token_output.ShardReader(10, 4, *packed)
    for start, stop in ((0, 3000), (17, 18), (123, 2877), (5, 5)):
        assert reader.decode(start, stop).tolist() == ids[start:stop].tolist()


def test_mixing_reaches_its_targets(spark, odd_docs, no_docs):
    texts = [(i, f"{'red apple' if i % 4 else 'blue stone'} number {i}", "fruit" if i % 4 else "rock") for i in range(400)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, domain string")
    model = source_mixing.fit_domains(docs, docs)
    mixed = source_mixing.mixing_rates(docs, model, {"fruit": 0.5, "rock": 0.5}).collect()
    shares = sum(np.array(r.posteriors) * r.n_tokens * r.rate for r in mixed) / sum(r.n_tokens for r in mixed)
    assert model.domains == ["fruit", "rock"] and np.abs(shares - 0.5).max() < 0.01
    used = source_mixing.mix_documents(docs, model, {"fruit": 0.5, "rock": 0.5})
    assert used.columns == docs.columns and 150 < used.where("domain = 'rock'").count() < 250
    assert source_mixing.mixing_rates(odd_docs, model, {"rock": 1}).count() == 8
    assert source_mixing.mix_documents(no_docs, model, {"rock": 1}).count() == 0
    unlabelled = source_mixing.fit_domains(odd_docs, odd_docs.selectExpr("doc_id", "cast(null as string) domain"))
    assert source_mixing.mix_documents(odd_docs, unlabelled, {}).count() == 8


def test_rates_equal_plain_projected_gradient_descent(spark):
    random = np.random.default_rng(12)
    posteriors, tokens = random.dirichlet([2, 1, 0.5], 500), random.integers(0, 300, 500)
    soft = spark.createDataFrame(list(zip(tokens.tolist(), posteriors.tolist())), "n_tokens long, posteriors array<double>")
    for targets in ([0.5, 0.3, 0.2], [0.3, 0.2, 0.5]):
        rates = source_mixing.rates_after(posteriors, source_mixing.fit_rates(soft, np.array(targets), tolerance=1e-6))
        plain = np.ones(500)
        for _ in range(20_000):
            plain = np.maximum(0, plain - 0.5 * posteriors @ ((tokens * plain) @ posteriors / tokens.sum() - targets))
        assert rates.min() >= 0 and np.abs((tokens * rates) @ posteriors / tokens.sum() - targets).max() <= 1e-6
        assert np.abs(rates - plain).max() < 0.05


def test_one_label_per_document_and_shares_as_labelled(spark):
    texts = spark.createDataFrame([(i, f"text {i}") for i in range(400)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, "good") for i in range(400)] + [(i, "toxic") for i in range(40)], "doc_id long, domain string")
    assert source_mixing.fit_domains(texts, labels).domains == ["good", "toxic"]
    rows = source_mixing.labelled_sample(texts, labels.where("domain = 'toxic' or doc_id >= 40"), 30).collect()
    assert {d: (len(w), sum(w)) for d in ("good", "toxic") if (w := [r.weight for r in rows if r.domain == d])} == {"good": (30, 360), "toxic": (30, 40)}


def test_toxic_texts_are_told_apart_when_held_out(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    documents = spark.read.parquet(os.path.join(tables, "documents.parquet")).select("doc_id", "text")
    model = domain_model(spark, tables, documents.where(f"{FOLD} <> 0"))
    labels = spark.read.parquet(os.path.join(tables, "labels.parquet")).where(f"{FOLD} = 0").dropDuplicates(["doc_id"])
    judged = source_mixing.domain_posteriors(documents.where(f"{FOLD} = 0"), model).join(labels, "doc_id").collect()
    found = [r.toxic for r in judged if model.domains[int(np.argmax(r.posteriors))] == "toxic"]
    assert sum(found) >= 0.7 * sum(r.toxic or 0 for r in judged) and len(found) - sum(found) <= 20


def test_samples_hold_each_document_once(spark, monkeypatch):
    # one id has nearly all rows and comes first in hash order
    ids = spark.range(300).orderBy(F.xxhash64("id")).limit(40).collect()
    rows = [(ids[0].id, f"again {i}") for i in range(2000)] + [(r.id, f"text {r.id}") for r in ids[1:]]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"lang": F.lit("en"), "domain": F.lit("good")})
    sizes = []
    monkeypatch.setattr(language_id, "train_network", lambda windows, *_: sizes.append(len(windows)))
    language_id.fit_language_model(docs, texts_per_language=30)
    assert sizes == [30]
    assert source_mixing.labelled_sample(docs, docs.select("doc_id", "domain").distinct(), 30).count() == 30


def test_pipeline_keeps_clean_documents(spark):
    import corpus_pipeline

    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(os.path.join(tables, "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, docs, tables)
        assert kept.columns == docs.columns and kept.count() >= 0.6 * docs.count(), name
