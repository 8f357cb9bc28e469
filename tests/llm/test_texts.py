"""Operators on documents against brute force, on made-up rows that include null,
empty, blank, repeated and long texts."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from billscope.llm.decontamination import benchmark_matches
from billscope.llm.language_model import language_model_scores
from billscope.llm.mixing import mix_sources, mixed_blocks, words_taken
from billscope.llm.near_duplicates import near_duplicates
from billscope.llm.private_data import find_private_data, private_data_report, sanitise
from billscope.llm.queries import document_scores
from billscope.llm.repeats import maximal_repeats, remove_repeats

WORDS = [a + b for a in ("ba", "ko", "mi", "ru", "te", "so", "né") for b in ("", "la", "ren", "st", "ty", "vo", "zim")]


def words(text):
    return re.findall(r"[^ \t-\r]+", text or "")


def folded(text):
    return words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.fixture(scope="module")
def texts():
    """Prose made up for these tests, with copies and near copies."""
    rng = random.Random(5)
    out = {i: " ".join(rng.choices(WORDS, k=rng.choice((12, 60, 150)))) for i in range(60)}
    base = rng.choices(WORDS, k=140)
    for i in range(60, 100):  # a group of variants, some too different to be linked
        own = list(base)
        for _ in range(i % 5):
            own[rng.randrange(140)] = f"new{rng.randrange(10 ** 6)}"
        out[i] = " ".join(own)
    odd = [None, "", " \n\t", "one", "One", "a b c d", "A b c d", "a b c d e", out[3], out[3].upper(), "\n".join([out[4]] * 3),
           out[5] + "\n" + out[6], "x" * 5000, "la " * 3000]
    return out | {200 + i: t for i, t in enumerate(odd)}


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 3}", 0, 1) for i, t in texts.items()]
    # Extra columns whose names the operators use inside.
    return spark.createDataFrame(rows, "doc_id long, text string, source string, block long, hash int").repartition(5)


def test_near_duplicates_match_all_pairs(documents, texts):
    sets = {}
    for i, text in texts.items():
        w = folded(text)
        sets[i] = {tuple(w[k:k + 5]) for k in range(len(w) - 4)} or ({tuple(w)} if w else set())
    group = {i: i for i in texts}
    for a in texts:
        for b in texts:
            if a < b and group[a] != group[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) > 0:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(documents).collect()}
    assert found == {i: (len(sets[i]), group[i], group[i] == i) for i in texts}


def test_repeats_removed_match_brute_force(documents, texts):
    seen, expected = set(), {}
    for i in sorted(texts):
        data = (texts[i] or "").encode()
        own = [data[k:k + 50] for k in range(len(data) - 49)]
        gone = bytearray(len(data))
        for k, s in enumerate(own):
            if s in seen:
                gone[k:k + 50] = b"\1" * 50
        seen.update(own)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        expected[i] = len(data), sum(gone), hashlib.sha256(kept).hexdigest()
    rows = remove_repeats(documents).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.kept_sha256) for r in rows} == expected
    assert all(sum(s.end - s.start for s in r.removed) == r.n_removed for r in rows)


def test_maximal_repeats_have_all_occurrences():
    found = {texts: places for size, t, p in maximal_repeats([b"xabcy", b"zabcw", b"abc"], 3)
             for texts, places in [(size, sorted(zip(t.tolist(), p.tolist())))]}
    assert found == {3: [(0, 1), (1, 1), (2, 0)]}


def test_scores_match_direct_counts(documents, texts):
    one, two = Counter(), Counter()
    for i, text in texts.items():
        if zlib.crc32(str(i).encode()) % 5 != 1:
            own = [*folded(text), None]
            one.update(own)
            two.update(zip(own, own[1:]))
    total = sum(one.values())
    mass = total + 0.5 * (len(one) + 1)
    for row in language_model_scores(documents).collect():
        own = [*folded(texts[row.doc_id]), None]
        base = [(one[w] + 0.5) / mass for w in own]
        full = [base[0], *((two[a, b] + 20 * p) / (one[a] + 20) for a, b, p in zip(own, own[1:], base[1:]))]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(one[w] > 0 for w in own), total)
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 1)
        assert row.base_score == pytest.approx(sum(map(math.log10, base)))
        assert row.score == pytest.approx(sum(map(math.log10, full)))


def test_benchmark_items_are_found_where_they_are(spark, documents, texts):
    item = texts[7].split()[:30] if len(texts[7].split()) > 30 else texts[60].split()[:30]
    edited = [*item[:14], "changed", *item[15:]]
    rows = [(1, "before it all " + re.sub("[a-z]", lambda m: m[0].upper(), " ".join(item)) + " after"), (2, " ".join(edited)), (3, None), (4, "short one"),
            (5, " ".join(reversed(item))), (6, " ".join(item[:12]))]
    benchmark = spark.createDataFrame([(9, " ".join(item)), (8, None), (7, ""), (6, "short one")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in benchmark_matches(
        spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()}
    assert set(found) == {(1, 9), (2, 9), (4, 6)}
    assert (found[1, 9].word_start, found[1, 9].word_end, found[1, 9].similarity) == (3, 33, 1.0)


def test_mix_reaches_targets_and_repeats_itself(documents, texts):
    mix = mix_sources(documents, block_words=8)
    rows = {r.doc_id: r for r in words_taken(mix).collect()}
    assert set(rows) == set(texts)
    assert all(r.size == len(words(texts[i])) and r.taken <= 3 * r.size for i, r in rows.items())
    source = {i: None if i % 7 == 0 else i % 3 for i in texts}
    targets = {source[i]: r.target for i, r in rows.items()}
    assert sum(targets.values()) == pytest.approx(sum(r.size for r in rows.values()))
    for name, target in targets.items():
        assert sum(r.taken for i, r in rows.items() if source[i] == name) == pytest.approx(target, rel=0.05)
    again = {r.doc_id: r.taken for r in words_taken(mix_sources(documents.repartition(3), block_words=8)).collect()}
    assert again == {i: r.taken for i, r in rows.items()}
    blocks = mixed_blocks(mix, documents).collect()
    assert sum(len(words(b.text)) for b in blocks) == sum(r.taken for r in rows.values())


def test_private_data_by_form(spark):
    # Addresses and numbers made up for this test.
    rows = [(1, "mail é a.b@x-y.org. or c@d"), (2, "at 10.0.0.256 and 10.0.0.1.9"), (3, "card 4111 1111-1111 1111, not 4111 1111 1111 1112"),
            (4, "call +1 (555) 010-9999 now"), (5, None), (6, ""), (7, "b@c" + ".d" * 20_000), (8, "nothing here")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.spans for r in private_data_report(docs).collect()}
    assert found == {1: "email:7:18", 2: "ip:18:26", 3: "card:5:24", 4: "phone:5:22", 5: "", 6: "", 7: "email:0:40003", 8: ""}
    masked = {r.doc_id: r.text for r in sanitise(docs).collect()}
    assert masked[1] == "mail é <email>. or c@d" and masked[3].startswith("card <card>, not") and masked[5] is None
    assert masked[8] == "nothing here"


def test_private_data_matches_plain_expressions(spark):
    """Against the kinds' definitions, matched one after another by another engine."""
    def luhn(digits):
        twice = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return sum(d // 10 + d % 10 for d in twice) % 10 == 0

    def digits(value):
        return re.sub("[^0-9]", "", value)

    kinds = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", lambda v: True),
             ("ip", r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+", lambda v: all(int(x) <= 255 for x in v.split("."))),
             ("card", r"[0-9](?:[ -]?[0-9])+", lambda v: 13 <= len(digits(v)) <= 19 and luhn(digits(v))),
             ("phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda v: 9 <= len(digits(v)) <= 15)]
    # Addresses and numbers made up for this test.
    pieces = ["a.b@x-y.org", "é", "10.0.0.1", "999.1.1.1", "4111 1111-1111 1111", "4111111111111112", "+1 (555) 010-9999", "@", ".", " ", "\n", "7", "-", "c@d"]
    rng = random.Random(2)
    texts = ["".join(rng.choices(pieces, k=rng.choice((3, 12, 400)))) for _ in range(200)] + ["x@y.z, " * 6000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    for row in private_data_report(docs).collect():
        own = [[(k, m.start(), m.end()) for m in re.finditer(pattern, texts[row.doc_id]) if good(m[0])] for k, pattern, good in kinds]
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == list(map(len, own))
        listed = ",".join(f"{k}:{a}:{b}" for spans in own for k, a, b in spans)
        assert row.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()


def test_words_that_reveal_an_address_are_found(spark):
    # People and addresses made up for this test.
    rows = [(i, f"note {i} the swordfish club writes from box@club.example today") for i in range(4)]
    rows += [(10 + i, f"note {i} the weather today is fine") for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = find_private_data(docs).select("doc_id", F.transform("found", lambda s: s["value"]).alias("v")).collect()
    values = {r.doc_id: set(r.v) for r in found}
    assert "swordfish" in values[0] and "the" not in values[0] and values[10] == set()


def test_revealing_words_go_from_documents_without_the_address(spark):
    # People and addresses made up for this test.
    rows = [(i, f"note {i} the swordfish club writes from box@club.example today {'again ' * i}") for i in range(6)]
    rows += [(6, "the Swordfish meets today")] + [(10 + i, f"note {i} the weather today is fine") for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    masked = {r.doc_id: r.text for r in sanitise(docs).collect()}
    assert masked[6] == "the  meets today" and "swordfish" not in masked[0] and "@" not in masked[0]
    assert masked[10] == rows[7][1]


def test_landed_documents_are_scored_with_two_words_of_history(spark, documents, texts, scratch):
    documents.write.parquet(f"{scratch}/documents.parquet")
    grams = Counter()
    for i, text in texts.items():
        if zlib.crc32(str(i).encode()) % 5 != 1:
            own = (*folded(text), None)
            grams.update(own[k:k + n] for n in (1, 2, 3) for k in range(len(own) - n + 1))
    single = [c for g, c in grams.items() if len(g) == 1]
    for row in document_scores(spark, scratch).collect():
        own, total = (*folded(texts[row.doc_id]), None), 0.0
        for k in range(len(own)):
            p = (grams[own[k:k + 1]] + 0.5) / (sum(single) + 0.5 * (len(single) + 1))
            for n in range(1, min(k, 2) + 1):
                p = (grams[own[k - n:k + 1]] + 20 * p) / (grams[own[k - n:k]] + 20)
            total += math.log10(p)
        assert row.score == pytest.approx(total)
