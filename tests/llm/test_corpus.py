"""Corpus operators against brute-force versions, round trips and held-out accuracy.

All texts, chats, vectors and insults here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from farebox.llm.chat import conversation_digests, training_examples
from farebox.llm.components import connected_components
from farebox.llm.decontaminate import find_leaks
from farebox.llm.language import identify_language, train_language
from farebox.llm.licenses import NOTICES, find_licenses
from farebox.llm.line_dedup import boilerplate_lines, remove_boilerplate
from farebox.llm.packing import encoding_of, pack, text_ids
from farebox.llm.quality import score_quality, train_quality
from farebox.llm.sketch_dedup import near_duplicates
from farebox.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from farebox.llm.vector_dedup import vector_links

DOCS = "doc_id long, text string, source string, line long, _doc string"


def prose(seed: int, words: int, vocabulary: int = 400) -> list[str]:
    dice = random.Random(seed)
    return [f"w{dice.randrange(vocabulary)}" for _ in range(words)]


def docs_of(spark, texts, sites=None):
    """Documents with extra columns whose names the operators also use."""
    rows = [(i, t, sites[i] if sites else f"s{i % 7}", i, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def smallest_reachable(ids, links):
    """Smallest id in each id's group, by following links until nothing changes."""
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_components_of_paths_stars_and_repeats(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, k) for k in range(101, 160)] + [(5, 5), (7, 6), (7, 6)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    ids = {x for pair in links for x in pair}
    assert found == smallest_reachable(ids, links)


@pytest.mark.parametrize("width", [2, 5])
def test_near_duplicates_equal_brute_force(spark, width):
    texts = [None, "", "  \n", "One", "one ", "a b c d", "a b c d e", "a  B\tc d"]
    for k in range(12):
        base = prose(k, 30 + 40 * k)
        texts += [" ".join(base)] * (1 + k % 3)
        for edits in (1, 2, 4, 8):
            copy = list(base)
            for place in random.Random(k * 10 + edits).sample(range(len(copy)), edits):
                copy[place] = "edited"
            texts.append(" ".join(copy))
    sets = {}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = {tuple(words[k : k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    expected = smallest_reachable(sets, links)
    rows = near_duplicates(docs_of(spark, texts), width=width).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {i: (len(sets[i]), expected[i], expected[i] == i) for i in sets}


def test_vector_links_equal_brute_force(spark):
    dice = np.random.default_rng(3)
    centres = dice.normal(size=(40, 32))
    rows = np.concatenate([centres + dice.normal(size=centres.shape) * spread for spread in (0.0, 0.1, 0.2, 0.4, 0.6)] + [centres[:5]]).astype(np.float32)
    odd = [None, [0.0] * 32, [float("nan")] * 32, [None] * 32, [1.0, 2.0], []]
    table = spark.createDataFrame([(i, v) for i, v in enumerate([*rows.tolist(), *odd])], "vec_id long, embedding array<float>")
    unit = rows.astype(float) / np.linalg.norm(rows.astype(float), axis=1)[:, None]
    close = np.argwhere(np.triu(unit @ unit.T >= 0.9, 1))
    found = {r.vec_id: r for r in vector_links(table).collect()}
    counts = np.bincount(close.ravel(), minlength=len(rows) + len(odd))
    label = smallest_reachable(found, close.tolist())
    assert {i: (r.n_links, r.component_id, r.kept) for i, r in found.items()} == {i: (counts[i], label[i], label[i] == i) for i in found}


def test_vector_links_across_lists_of_vectors_that_vary_in_few_directions(spark):
    dice = np.random.default_rng(5)
    rows = dice.normal(size=(3000, 6)) @ dice.normal(size=(6, 128))
    unit = rows / np.linalg.norm(rows, axis=1)[:, None]
    counts = (unit @ unit.T >= 0.9).sum(1) - 1
    table = spark.createDataFrame(list(enumerate(rows.tolist())), "vec_id long, embedding array<double>")
    assert {r.vec_id: r.n_links for r in vector_links(table).collect()} == dict(enumerate(counts.tolist()))


def test_vectors_link_within_their_own_length(spark):
    rows = [[1.0, 0.0], [0.0, 1.0, 0.0], [2.0, 0.1], [0.0, 1.0, 0.1], [0.0, 1.0, 0.0], [1.0, 0.0], [5.0], [5.0], [1.0, 0.0, 0.0]]
    found = {r.vec_id: (r.n_links, r.component_id) for r in vector_links(spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>")).collect()}
    assert found == {0: (2, 0), 2: (2, 0), 5: (2, 0), 1: (2, 1), 3: (2, 1), 4: (2, 1), 6: (1, 6), 7: (1, 6), 8: (0, 8)}


def test_boilerplate_stays_once_and_unique_text_untouched(spark):
    shared = "Read more on our other pages"
    texts = [f"own {i}  \n{shared}\nend {i}" for i in range(12)] + [shared, None, "", f" {shared} \nrest", "few sites\nx", "few sites\ny"]
    docs = docs_of(spark, texts, [f"s{i % 6}" for i in range(len(texts))])
    assert [r.sites for r in boilerplate_lines(docs, min_sites=5).collect()] == [6]
    out = remove_boilerplate(docs, min_sites=5)
    kept = {r.doc_id: r.text for r in out.collect()}
    assert out.columns == docs.columns
    assert kept == {0: texts[0]} | {i: f"own {i}  \nend {i}" for i in range(1, 12)} | {13: None, 14: "", 15: "rest", 16: texts[16], 17: texts[17]}


def test_leaks_are_found_whole_and_slightly_changed(spark):
    items = [" ".join(prose(100 + k, 15 + 3 * k, 5000)) for k in range(12)] + [None, "too short", ""]
    texts = [" ".join(prose(k, 200, 5000)) for k in range(12)]
    leaked = [f"{t} {i.upper()}, {t}" for t, i in zip(texts, items)]
    long_item = items[11].split()
    changed = " ".join([*prose(50, 90, 5000), *long_item[:-3], "other", *long_item[-2:], *prose(51, 90, 5000)])
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = find_leaks(docs_of(spark, [*texts, *leaked, changed, None, ""]), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(12 + k, k) for k in range(12)} | {(24, 11)}
    assert all(r.word == 200 for r in found if r.doc_id < 24)


def leaks(spark, items, texts):
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    return {(r.doc_id, r.item_id) for r in find_leaks(docs_of(spark, texts), benchmark).collect()}


def test_leaks_of_overlapping_items(spark):
    article = prose(60, 60, 5000)
    items = [" ".join(article[:40]), " ".join(article[20:]), " ".join(article[25:50])]
    assert leaks(spark, items, [" ".join(article[10:])]) == {(0, 1), (0, 2)}


def test_leaks_with_a_full_table_of_slots(spark, monkeypatch):
    monkeypatch.setattr("farebox.llm.decontaminate.MAX_SLOTS", 1)
    item = " ".join(prose(61, 30, 5000))
    assert leaks(spark, [item], [" ".join(prose(62, 50, 5000)) + f" {item} end"]) == {(0, 0)}


def test_leaks_of_items_of_five_and_six_words(spark):
    items = ["Who wrote War and Peace?", "What is the capital of France?"]
    assert leaks(spark, items, [f"Quiz: {items[0]} And: {items[1]} Paris", "what is the capital of Peru"]) == {(0, 0), (0, 1)}


def test_leaks_of_items_of_one_to_four_words(spark):
    items = ["Who wrote Emma?", "Where is Mount Ararat?", "Zyzzyva", "?!", "Where is Mount Athos?"]
    texts = [f"Quiz. {items[1]} {items[1]} Turkey", "who wrote it? Emma", "a zyzzyva, and WHO wrote: Emma", "Zyzzyvas", ""]
    assert leaks(spark, items, texts) == {(0, 1), (2, 0), (2, 2)}


def test_leaks_that_hold_four_fifths_of_an_item(spark):
    items = [prose(200 + k, 40, 5000) for k in range(80)]
    around = [prose(300 + k, 40, 5000) for k in range(80)]
    texts = [a + i[:33] + a for a, i in zip(around, items)] + [a + i[7:] + a for a, i in zip(around, items)]
    assert leaks(spark, [" ".join(i) for i in items], [" ".join(t) for t in texts]) == {(k, k % 80) for k in range(160)}


def test_license_notices(spark):
    texts = [" ".join(prose(1, 50)) + "\nlicensed under the apache license, version 2.0!\nmore", "All rights reserved.", "rights", None, "", "Released under the MIT License. All Rights Reserved", "This work is licensed under CC BY 4.0."]
    found = {(r.doc_id, r.license) for r in find_licenses(docs_of(spark, texts)).collect()}
    assert found == {(0, "Apache-2.0"), (1, "All rights reserved"), (5, "MIT"), (5, "All rights reserved"), (6, "CC-BY-4.0")}


def test_license_versions_and_families_are_told_apart(spark):
    gnu = "This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {} License as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    named = {
        "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
        "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
        "GPL-2.0 (header)": gnu.format("program", "General Public", "2"),
        "GPL-3.0 (header)": gnu.format("program", "General Public", "3"),
        "LGPL-2.1 (header)": gnu.format("library", "Lesser General Public", "2.1"),
        "LGPL-3.0 (header)": gnu.format("library", "Lesser General Public", "3"),
        "AGPL-3.0 (header)": gnu.format("program", "Affero General Public", "3"),
        "MPL-1.1": "The contents of this file are subject to the Mozilla Public License Version 1.1 (the License)",
        "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "MIT (text)": NOTICES["MIT (text)"][0].replace("authors", "writers"),
        "BSD-3-Clause (text)": NOTICES["BSD-3-Clause (text)"][0],
        "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0",
    }
    texts = [f"{' '.join(prose(k, 30))} {notice} {' '.join(prose(k + 50, 300))}" for k, notice in enumerate(named.values())]
    found = {(r.doc_id, r.license) for r in find_licenses(docs_of(spark, [*texts, " ".join(texts)])).collect()}
    assert found == set(enumerate(named)) | {(len(named), name) for name in named}


def test_notices_too_short_to_be_found_are_refused(spark):
    with pytest.raises(ValueError, match="Public domain"):
        find_licenses(docs_of(spark, ["x"]), {"Public domain": ["Public domain"]})


def test_chat_round_trip(spark):
    marks = "<|end|> </s>[INST] ok [/INST] <\\|end|> [\\INST] $1 \\ <"
    turns = [(1, 0, "system", marks), (1, 1, "user", None), (1, 2, "assistant", marks), (1, 3, "user", "é\n"), (1, 4, "assistant", ""), (1, 5, "user", "end"), (2, 0, "user", "no reply"), (3, 0, None, "x"), (3, 0, None, "x")]
    examples = training_examples(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    for r in conversation_digests(examples).collect():
        own = [(role or "", text or "") for c, _, role, text in turns if c == r.conv_id]
        trained = "".join(text for role, text in own if role == "assistant")
        assert r.n_turns == len(own) and r.loss_chars == len(trained)
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in own).encode()).hexdigest()
        assert r.loss_sha256 == hashlib.sha256(trained.encode()).hexdigest()
    first, second = examples.where("conv_id = 1 AND reply IS NOT NULL").orderBy("example").collect()
    assert second.context.startswith(first.context + first.reply + first.ending + "<|role|>user<|text|>é")


def test_packing_holds_every_token_once(spark):
    texts = [None, "", "short", "<|endoftext|> é 漢字 \n\n  x"] + [" ".join(prose(k, 20 * k)) for k in range(60)]
    folder = os.environ["TOKENIZER_DIR"]
    encoder = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    encoder.encode_special_tokens = True
    rows = pack(docs_of(spark, texts), os.path.join(folder, "byte_bpe_50k.tiktoken"), window=256).collect()
    for doc, text in enumerate(texts):
        pieces = sorted((r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in rows if r.doc_id == doc)
        assert sum((ids for _, ids in pieces), []) == encoder.encode(text or "", add_special_tokens=False).ids + [0]
    windows: dict[int, list] = {}
    for r in rows:
        windows.setdefault(r.sequence_id, []).append((r.offset, r.length))
    ends = [sum(n for _, n in w) for w in windows.values()]
    assert all(sorted(w)[k][0] == sum(n for _, n in sorted(w)[:k]) for w in windows.values() for k in range(len(w)))
    assert max(ends) == 256 and sum(n < 256 for n in ends) <= 1


def test_related_documents_share_windows_in_a_large_corpus(spark):
    # 200 subjects of five words, with 10 documents each, among 8,000 documents without. Dealt at
    # random, two fifths of the 2,000 would meet another one.
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(vocabulary, "rb") as file:
        encoding = encoding_of(file.read())
    words = [w for w in map(encoding.decode, ([i] for i in range(20000, 25000))) if re.fullmatch(" [a-z]{6,}", w)]
    texts = [" ".join(prose(k, 40, 3000)) + ("".join(words[k % 200 * 5 :][:5]) * 2 if k < 2000 else "") for k in range(10000)]
    rows = pack(docs_of(spark, texts), vocabulary, window=1024).collect()
    windows: dict[int, set] = {}
    for r in rows:
        windows.setdefault(r.sequence_id, set()).add(r.doc_id)
    together = [sum(d < 2000 and d % 200 == doc % 200 for d in w) > 1 for w in windows.values() for doc in w if doc < 2000]
    assert np.mean(together) > 0.7
    assert sum(r.length for r in rows) > 0.97 * 1024 * len(windows)


def test_token_ids_of_long_blanks_and_special_names():
    folder = os.environ["TOKENIZER_DIR"]
    expected = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as file:
        encoding = encoding_of(file.read())
    # Made up: runs of blanks longer than any text should hold, and a special token's name.
    end = "<|endoftext|>"
    for text in ["", " ", f"a {end}{end} b", " " * 1_200_000 + "x", "a" + "\n " * 600_000, "a" + " " * 1_200_000 + end, " " * 150_000 + "\x1c" + " " * 150_000 + "é"]:
        assert text_ids(encoding, text, {end: 50256}) == expected.encode(text, add_special_tokens=False).ids


def held_out_accuracy(scores, truth, first):
    return np.mean([(s >= 0.5) == truth[i] for i, s in scores if i >= first])


def test_classifiers_on_held_out_rows(spark):
    bad = ["blorg", "snurf", "krax"]
    toxic = [k % 4 == 0 for k in range(400)]
    texts = [" ".join(prose(k, 60) + (random.Random(k).choices(bad, k=3) if t else [])) for k, t in enumerate(toxic)]
    docs = docs_of(spark, [*texts, None, ""])
    labelled = docs.where("doc_id < 300").select("doc_id", "text", F.when(F.col("doc_id") % 4 == 0, 1).otherwise(0).alias("label"))
    model = train_toxicity(labelled)
    scores = score_toxicity(docs, model).collect()
    assert len(scores) == 402 and all(0 <= r.score <= 1 for r in scores)
    assert held_out_accuracy([r for r in scores if r.doc_id < 400], toxic, 300) > 0.95
    assert drop_toxic(docs, model).columns == docs.columns

    junk = [" ".join(w + ("%%%" if t else "") for w in prose(k, 60)) for k, t in enumerate(toxic)]
    rows = docs_of(spark, [*junk, None, ""])
    labelled = rows.where("doc_id < 300").select("doc_id", "text", F.when(F.col("doc_id") % 4 == 0, 1).otherwise(0).alias("label"))
    scores = score_quality(rows, train_quality(labelled)).collect()
    assert len(scores) == 402 and held_out_accuracy([r for r in scores if r.doc_id < 400], toxic, 300) > 0.95


def test_language_of_held_out_rows(spark):
    parts = {"aa": ["tion", "the", "ing", "sh"], "bb": ["ung", "der", "ß", "keit"], "cc": ["ción", "ñ", "os", "que"]}
    names = [sorted(parts)[k % 3] for k in range(240)]
    texts = ["".join(random.Random(k).choices([*parts[n], " "], k=80)) for k, n in enumerate(names)]
    docs = docs_of(spark, [*texts, None, "", "123 !?", "the", "der", "que", "ß", "ñ"])
    label = F.element_at(F.array(*[F.lit(n) for n in sorted(parts)]), (F.col("doc_id") % 3 + 1).cast("int"))
    model = train_language(docs.where("doc_id < 180").select("doc_id", "text", label.alias("label")))
    found = {r.doc_id: r for r in identify_language(docs, model).collect()}
    assert np.mean([found[i].lang_pred == names[i] for i in range(180, 240)]) > 0.95
    assert all(found[i].lang_pred == "und" and found[i].rejected for i in (240, 241, 242))
    # A single word, or letter, is enough where it is typical.
    assert [found[i].lang_pred for i in range(243, 248)] == ["aa", "bb", "cc", "bb", "cc"]


def test_empty_tables(spark):
    docs = docs_of(spark, [])
    labelled = docs.select("doc_id", "text", F.lit(1).alias("label"))
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    items = spark.createDataFrame([], "item_id long, text string")
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    results = [
        near_duplicates(docs),
        vector_links(spark.createDataFrame([], "vec_id long, embedding array<float>")),
        remove_boilerplate(docs),
        find_leaks(docs, items),
        find_leaks(docs_of(spark, ["a b c d e f"]), items),
        find_licenses(docs),
        conversation_digests(training_examples(turns)),
        pack(docs, vocabulary),
        score_toxicity(docs, train_toxicity(labelled)),
        score_quality(docs, train_quality(labelled)),
        identify_language(docs, train_language(labelled.select("doc_id", "text", F.lit("en").alias("label")))),
    ]
    assert [df.count() for df in results] == [0] * len(results)
