"""Spelling variants, token alignment and text likelihood against brute force."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece

from farebox.llm.alignment import TokenizerPair, align_tokens, score_links, stretches
from farebox.llm.attention import AttentionModel
from farebox.llm.packing import encoding_of, text_ids
from farebox.llm import scoring
from farebox.llm.scoring import score_texts
from farebox.llm.spelling import letter_runs, one_edit_pairs, spelling_groups
from pyspark.sql import functions as F

DOCS = "doc_id long, text string"


@pytest.fixture(scope="module")
def vocabularies():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model")]


def _one_edit(a: str, b: str) -> bool:
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a != b and (a[i + 1 :] == b[i + 1 :] or a[i + 1 :] == b[i:] or a[i:] == b[i + 1 :])


def test_one_edit_pairs_of_words_of_any_length(spark):
    dice = random.Random(3)
    words = {"a" * n for n in (2, 3, 31, 32, 33, 34, 500, 501)}
    for n in (2, 3, 5, 8, 31, 32, 33, 35, 36, 64, 4000):
        word = "".join(dice.choice("ab") for _ in range(n))
        at = dice.randrange(n)
        words |= {word, word[:at] + "é" + word[at:], word[:at] + "é" + word[at + 1 :], word[:at] + word[at + 1 :]}
    words = [w for w in words if len(w) > 1]
    expected = {(a, b) for a in words for b in words if _one_edit(a, b)}
    found = one_edit_pairs(spark.createDataFrame([(w,) for w in words], "word string")).collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_spelling_groups_follow_forms_to_the_commonest(spark):
    text = "Maison " * 13 + "maisom " * 6 + "mzisom " * 3 + "jardin " * 3 + "jardim " * 3 + "JARDÎN chat chat chat rare1"
    docs = spark.createDataFrame([(1, text), (1, None), (None, ""), (2, "  42 !")], DOCS).withColumn("word", F.lit("x"))
    rows = {r.word: tuple(r)[1:] for r in spelling_groups(letter_runs(docs)).collect()}
    assert rows == {
        "maison": (13, 1, None, None, "maison"),
        "maisom": (6, 2, "maison", 13, "maison"),
        "mzisom": (3, 1, "maisom", 6, "maison"),
        "jardin": (3, 1, None, None, "jardin"),
        "jardim": (3, 1, None, None, "jardim"),
    }
    assert spelling_groups(letter_runs(docs.limit(0))).count() == 0


def test_stretches_cover_both_sequences():
    dice = random.Random(5)
    for _ in range(300):
        end = dice.randint(1, 200)
        a, b = (sorted({*dice.sample(range(1, end + 1), dice.randint(1, end)), end}) for _ in range(2))
        if dice.random() < 0.5:
            b = sorted({*a, dice.randint(1, end)} - {a[0] if len(a) > 1 else 0})
        groups = []
        for p, i, q, j, single in stretches(a, b):
            groups += [([x], [y]) for x, y in zip(a[p:i], b[q:j])] if single else [(a[p:i], b[q:j])]
        assert [x for g in groups for x in g[0]] == a and [y for g in groups for y in g[1]] == b
        assert [g[0][-1] for g in groups] == [g[1][-1] for g in groups] == sorted({*a} & {*b})


# Made up: control strings, blanks and characters that the tokenizers part differently.
TEXTS = ["The quick brown fox, isn't it?\nNext line", "a  b\n\n c\t </s><|endoftext|> <0x41> ▁x é 日本語 ", " lead", "x" * 500 + "  " * 40, "don't stop\r\nnow", "", None, "Same words again. Same words again."]


def test_alignment_equals_common_ends(spark, vocabularies):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)] + [(0, TEXTS[0])], DOCS).withColumn("links", F.lit("extra"))
    encoding = encoding_of(open(vocabularies[0], "rb").read())
    model = sentencepiece.SentencePieceProcessor(model_file=vocabularies[1])
    piece = lambda i: bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()
    expected, linked = [], []
    for i, text in [*enumerate(TEXTS), (0, TEXTS[0])]:
        a, b = (text_ids(encoding, " " + text), model.encode(text)) if text else ([], [])
        if b"".join(map(piece, b)) != (" " + text).encode() if text else True:
            expected.append((i, 0, 0, 0, ""))
            linked.append(Counter())
            continue
        ends = [np.cumsum([len(t) for t in side]).tolist() for side in (map(encoding.decode_single_token_bytes, a), map(piece, b))]
        cuts = [0, *sorted({*ends[0]} & {*ends[1]})]
        groups = [[[t for t, e in zip(side, own) if low < e <= high] for side, own in zip((a, b), ends)] for low, high in zip(cuts, cuts[1:])]
        expected.append((i, len(a), len(b), len(groups), ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)))
        linked.append(Counter((x, y) for g in groups for x in g[0] for y in g[1]))
    aligned = align_tokens(docs, *vocabularies)
    assert sorted(tuple(r)[:5] for r in aligned.collect()) == sorted(expected)
    counts = Counter(pair for own in linked for pair in own)
    best = {a: max(n for (x, _), n in counts.items() if x == a) for a, _ in counts}
    sums = [(e[0], own.total(), sum(n for p, n in own.items() if counts[p] == best[p[0]]), sum(n * counts[p] for p, n in own.items())) for e, own in zip(expected, linked)]
    assert sorted(tuple(r) for r in score_links(aligned).select("doc_id", "n_links", "n_best", "count_sum").collect()) == sorted(sums)


def test_parts_that_occur_again_are_aligned_once(vocabularies, monkeypatch):
    calls = []
    align = TokenizerPair.align
    monkeypatch.setattr(TokenizerPair, "align", lambda self, a, b: calls.append(a) or align(self, a, b))
    both = TokenizerPair(*(open(path, "rb").read() for path in vocabularies))
    for _ in range(3):
        both.learn(set(both.parts("same words and the same words, " * 50)))
    assert len(calls) == 5 + 1  # the last word has a blank behind it


def test_word_scores_and_learning(spark, vocabularies):
    dice = random.Random(1)
    follow = {w: dice.sample(range(40), 2) for w in range(40)}
    names = ["".join(dice.choice(["ba", "lo", "ti", "ren", "su"]) for _ in range(3)) for _ in range(40)]

    def made_up(length):
        at, out = 0, []
        for _ in range(length):
            at = dice.choice(follow[at])
            out.append(names[at])
        return " ".join(out)

    rows = [(i, made_up(60)) for i in range(400)] + [(400, None), (401, ""), (401, "unseen Words\tHERE " * 3), (None, "x")]
    docs = spark.createDataFrame(rows, DOCS).withColumn("words", F.lit(1))
    scores = score_texts(docs, vocabularies[0], F.col("doc_id") % 5 != 1).collect()
    counts = Counter(t for i, text in rows if i is not None and i % 5 != 1 for t in [*re.findall("[^\x20\x09-\x0d]+", (text or "").lower()), None])
    total, distinct = counts.total(), len(counts)
    expected = []
    for i, text in rows:
        tokens = [*re.findall("[^\x20\x09-\x0d]+", (text or "").lower()), None]
        base = sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (distinct + 1))) for t in tokens)
        expected.append((i, len(tokens), sum(counts[t] > 0 for t in tokens), total, round(base, 6)))
    assert sorted(((*tuple(r)[:4], round(r.base_score, 6)) for r in scores), key=repr) == sorted(expected, key=repr)
    held_out = [r for r in scores if r.doc_id is not None and r.doc_id % 5 == 1 and r.n_tokens == 61]
    # Each word allows two successors, which word counts can't know.
    assert sum(r.score for r in held_out) > 0.8 * sum(r.base_score for r in held_out)
    assert all(r.score < 0 for r in scores)
    assert score_texts(docs.limit(0), vocabularies[0], F.lit(True)).count() == 0


def test_likelihood_learns_from_texts_beyond_the_first_ids(spark, vocabularies, monkeypatch):
    # Made-up texts: each word allows two successors, which word counts can't know.
    dice, words = random.Random(5), "red blue green black white brown grey pink gold tan".split()

    def text():
        at = [0]
        for _ in range(150):
            at.append((at[-1] * 2 + dice.randrange(2)) % 10)
        return " ".join(words[i] for i in at)

    docs = spark.createDataFrame([(i, text()) for i in range(6000)], DOCS).repartition(4, "doc_id")
    monkeypatch.setattr(scoring, "START_TOKENS", 1)
    totals = score_texts(docs, vocabularies[0], F.col("doc_id") % 5 != 1).where("doc_id % 5 = 1").agg(F.sum("score"), F.sum("base_score")).first()
    assert totals[0] > 0.8 * totals[1]


def test_attention_probabilities_add_up_to_one():
    counts = np.array([5, 0, 3, 9, 0, 1, 2, 4])
    model = AttentionModel(counts)
    model.train(model.entry[np.random.default_rng(1).integers(0, 8, (20, 49))], epochs=1)
    model.freeze()
    for before in ([], [3], [3, 2] * 30):
        texts = [np.array([*before, i]) for i in range(8)]
        known = model.log10([np.array(before)])[0] if before else 0.0
        assert sum(10 ** (s - known) for s in model.log10(texts)) == pytest.approx(1, abs=1e-3)
    # A window's later ids don't change what earlier ones scored.
    ids = np.random.default_rng(2).integers(0, 8, 200)
    parts = model.log10([ids[:n] for n in range(1, 201)])
    assert (np.diff(parts) < 1e-6).all()


def test_attention_learns_along_the_slopes_of_its_loss():
    model = AttentionModel(np.array([5, 0, 3, 9, 0, 1, 2, 4]))
    model.weights = {name: w.astype(float) for name, w in model.weights.items()}
    windows = model.entry[np.random.default_rng(1).integers(0, 8, (6, 33))]
    given, wanted = windows[:, :-1], windows[:, 1:]

    def loss():
        model.freeze()
        return -model._log(given, wanted, np.zeros(len(given), int)).mean()

    for name, slope in model._slopes(given, wanted).items():
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        before, losses = model.weights[name][at], []
        for step in (1e-4, -1e-4):
            model.weights[name][at] = before + step
            losses.append(loss())
        model.weights[name][at] = before
        assert slope[at] == pytest.approx((losses[0] - losses[1]) / 2e-4, rel=0.001), name


def test_toxic_rows_are_dropped_whatever_the_columns_are_called(spark):
    from farebox.llm.toxicity import drop_toxic, train_toxicity

    rows = [(i, "you are stupid trash" if i % 2 else "the river is calm today", i % 2) for i in range(60)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, label int")
    odd = labelled.select("doc_id", "text", *[F.lit(1).alias(name) for name in ("crawl date", "crawl-date", "a.b", "a:b")])
    kept = drop_toxic(odd, train_toxicity(labelled))
    assert kept.columns == odd.columns and {r.doc_id for r in kept.collect()} == set(range(0, 60, 2))
