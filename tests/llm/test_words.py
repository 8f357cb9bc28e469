"""Operators on words in order: phrases, periodic runs and the quality
classifier, against brute force and on held-out rows.  All texts are made up."""

import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from billscope.llm.periodic_runs import find_runs, periodic_runs, run_report
from billscope.llm.phrases import CountingFilter, collocations, score_phrases
from billscope.llm.quality_classifier import isotonic, quality_scores

SYLLABLES = ["ba", "ko", "mi", "ru", "te", "so", "né", "la", "ren", "st"]


def split(text):
    return re.findall(r"[^ \t-\r]+", text or "")


def runs_by_hand(words, least, repeats):
    """All runs, by comparing the words with themselves at every distance."""
    found = {}
    for q in range(1, len(words) // repeats + 1):
        same = "".join("x" if a == b else "." for a, b in zip(words, words[q:]))
        for m in re.finditer("x+", same):
            if len(m[0]) + q >= max(least, repeats * q):
                found.setdefault((m.start(), len(m[0]) + q), q)
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def periodic_text(rng):
    n = rng.choice((0, 1, 24, 70, 200))
    kind = rng.randrange(4)
    if kind == 0:
        return [rng.randrange(2) for _ in range(n)]
    if kind == 1:  # a run of runs
        return ([*[rng.randrange(4) for _ in range(5)] * 6, 7] * 24)[:n]
    if kind == 2:  # Fibonacci word: repeats of many lengths
        a, b = [0], [0, 1]
        while len(b) < n:
            a, b = b, b + a
        return b[:n]
    return [x for _ in range(n // 9) for x in [rng.randrange(50) for _ in range(rng.randrange(1, 9))] * rng.randrange(1, 9)]


@pytest.mark.parametrize("least, repeats", [(24, 3), (10, 2)])
def test_runs_match_brute_force(least, repeats):
    rng = random.Random(3)
    for _ in range(150):
        texts = [periodic_text(rng) for _ in range(rng.randrange(1, 6))]
        texts.append(texts[0])  # copies share a grammar, but no run goes from one into the other
        words, text = np.array(sum(texts, []), np.int64), np.repeat(np.arange(len(texts)), list(map(len, texts)))
        found, at = (find_runs(words, text, least, repeats).tolist() if len(words) else []), 0
        expected = []
        for own in texts:
            expected += [[s + at, n, q] for s, n, q in runs_by_hand(own, least, repeats)]
            at += len(own)
        assert found == expected


def test_runs_are_collapsed_in_odd_texts(spark):
    texts = [None, "", " \n", "one", "a  b\tc " * 10 + "end", "x " * 50 + "y\n" + "é z " * 20, "word " * 100_000]
    rows = [(i, t, [i]) for i, t in enumerate(texts)] + [(None, "q " * 30, None), (9007199254740993, "q", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs array<int>")
    found = {r.doc_id: (r.runs, r.collapsed) for r in periodic_runs(docs).collect()}
    assert found[4] == ([(0, 30, 3)], "a b c end") and found[5] == ([(0, 50, 1), (51, 40, 2)], "x y é z")
    assert found[6] == ([(0, 100_000, 1)], "word") and found[None] == ([(0, 30, 1)], "q") and found[9007199254740993] == ([], "q")
    assert all(found[i] == ([], " ".join(split(texts[i]))) for i in range(4))
    best = {r.doc_id: r for r in run_report(docs).collect()}
    assert (best[5].n_runs, best[5].start, best[5].period, best[5].exponent_milli) == (2, 0, 1, 50_000)
    assert best[0].n_runs == 0 and best[0].start is None and best[0].runs_sha256
    assert run_report(docs.limit(0)).count() == 0


def test_filters_keep_every_phrase():
    rng = np.random.default_rng(4)
    words = rng.integers(1, 40, (5000, 4))
    words[::2, 2:] = 0
    expected = Counter(map(tuple, words.tolist()))
    pieces = [p.pack() for chunk in (words[:3000], words[3000:]) for _, p in CountingFilter.of(chunk)[0].parts(3)]
    merged, _ = CountingFilter.merge([CountingFilter.unpack(type("Row", (), p)) for p in pieces])
    assert dict(zip(map(tuple, merged.words().tolist()), merged.count.tolist())) == expected


def phrases_by_hand(rows, least, most):
    out, langs = {}, {}
    for lang, text in rows:
        counts = langs.setdefault(lang or "und", Counter())
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            own = re.findall("[^ \t]+", piece)
            for n in (1, 2, 3, 4):
                counts.update(tuple(own[i:i + n]) for i in range(len(own) - n + 1))
    for lang, f in langs.items():
        known = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {p[i:i + n] for p, a in known.items() for n in range(2, len(p)) for i in range(len(p) - n + 1)
                  if 100 * a >= 80 * known[p[i:i + n]]}
        rows = []
        for p, a in known.items():
            if p not in inside:
                score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        total = sum(a for p, a in f.items() if len(p) == 1)
        for rank, (score, a, p, l, r) in enumerate(sorted(rows)[:most], 1):
            out[lang, rank] = p.decode(), -a, l, r, total, -score
    return out


def test_phrases_match_direct_counts(spark):
    rng = random.Random(8)
    words = [a + b for a in SYLLABLES for b in ("", "X", "é")]
    fixed = ["new York city hall", "a a a a a a", "ba ko", "mi, ru te", "so\tla  ren"]
    rows = [(i, rng.choice(("en", "fr", None)), " ".join(rng.choice(fixed) if rng.random() < 0.3 else rng.choice(words) + rng.choice(("", "", ".", "\n"))
                                                        for _ in range(rng.choice((3, 60, 200))))) for i in range(150)]
    rows += [(900, "en", None), (901, "xx", ""), (902, "en", " ,.\n"), (3, "en", rows[3][2]), (None, "en", "ba ko " * 2000)]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, lang string, text string, word int").repartition(4)
    found = {(r.lang, r["rank"]): (r.phrase, r.a, r.l, r.r, r.n, r.score) for r in collocations(docs, most=8).collect()}
    assert found == phrases_by_hand([r[1:] for r in rows], 30, 8) and len(found) > 15
    assert collocations(docs.limit(0)).count() == 0


def test_scores_of_huge_counts_are_exact(spark):
    a = 9_000_000_000_000_001
    rows = [("en", [1], a + 1), ("en", [2], a + 2), ("en", [1, 2], a)]
    row = score_phrases(spark.createDataFrame(rows, "lang string, numbers array<long>, a long")).first()
    assert row.score == 2_000_000 * a // (2 * a + 3)


def test_isotonic_means_never_fall():
    assert isotonic(np.array([1, 1, 2, 1.]), np.array([0, 1, 0, 1.])).tolist() == [0, 1 / 3, 1 / 3, 1]


def test_quality_of_unseen_documents(spark):
    rng = random.Random(6)

    def prose(n):
        return " ".join("".join(rng.choices(SYLLABLES, k=rng.randrange(1, 4))) for _ in range(n))

    rows = [(i, prose(rng.randrange(20, 200)), 1) for i in range(400)]
    rows += [(1000 + i, re.sub(" ", "!!! ", prose(rng.randrange(20, 200))).upper(), 0) for i in range(120)]
    rows += [(2000 + i, (prose(2) + " ") * 40, 0) for i in range(120)]
    odd = [(5000, None, None), (5001, "", None), (None, "ba ko", None), (5002, "mi " * 200_000, None), (3, rows[3][1], 1)]
    table = spark.createDataFrame(rows + odd, "doc_id long, text string, quality int").repartition(4)
    labels = table.select("doc_id", "quality")
    docs = table.withColumnRenamed("quality", "score")
    found = quality_scores(docs, labels).collect()
    truth = {i: q for i, _, q in rows}
    unseen = [r for r in found if r.held_out and r.doc_id in truth]
    assert len(found) == len(rows) + len(odd) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in found)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in found if r.doc_id is not None)
    assert sum(r.predicted == truth[r.doc_id] for r in unseen) >= 0.97 * len(unseen) > 100
    # Labels of held-out documents change nothing.
    swapped = labels.selectExpr("doc_id", "if(crc32(string(doc_id)) % 3 = 1, 1 - quality, quality) quality")
    again = {r.doc_id: r.score for r in quality_scores(docs, swapped).collect()}
    assert all(again[r.doc_id] == pytest.approx(r.score) for r in found)
    assert {r.score for r in quality_scores(docs, labels.limit(0)).collect()} == {0.5}
    assert quality_scores(docs.limit(0), labels).count() == 0
