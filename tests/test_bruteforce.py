"""Window reports against plain-Python versions of their rules, on seeded
random monthly series with zeros, negatives, cancelling amounts and gaps."""

import random
from datetime import date
from decimal import Decimal

from billscope.functions.rules import CARD, MANDATE
from billscope.plans.accounts import collection_run
from billscope.plans.consumption import consumption_report, inactivity_alerts
from billscope.plans.history import zero_spend_runs
from billscope.plans.portfolio import spend_bridge

MONTHS = [f"{y}-{m:02d}" for y in range(2022, 2027) for m in range(1, 13)]
FISCAL = [10, 11, 12, 1, 2, 3, 4, 5, 6, 7, 8, 9]


def random_spend(seed: int, accounts: int = 40):
    rng = random.Random(seed)
    rows = []
    for a in range(accounts):
        start = rng.randrange(0, 40)
        for ym in MONTHS[start:start + rng.randrange(1, 24)]:
            if rng.random() < 0.3:
                continue  # a gap
            amount = rng.choice([Decimal(0), Decimal(0), Decimal(100), Decimal(-100), Decimal("12.34"), Decimal(-5)])
            rows.append((f"acc{a:03d}", ym, amount))
    return rows


def frame(spark, rows):
    return spark.createDataFrame(
        [(amt, f"name {s}", s, ym, int(ym[:4]), int(ym[5:])) for s, ym, amt in rows],
        "totalAmount decimal(18,2), societyName string, societyId string, yearMonth string, year int, month int")


def flags_by_hand(rows, pairs):
    out = {}
    for acc in sorted({r[0] for r in rows}):
        own = sorted((ym, amt) for s, ym, amt in rows if s == acc)
        billed = {int(ym[5:]) for ym, _ in own}
        seq = [(ym, amt, FISCAL.index(int(ym[5:])) + 1) for ym, amt in own]
        seq += [(None, None, FISCAL.index(m) + 1) for m in FISCAL if m not in billed]
        amounts = [a or 0 for _, a, _ in seq]
        flag = [None] * len(seq)
        for width, mark in ((3, 3), (2, 2)) if pairs else ((3, 3),):
            for i in range(len(seq) - width + 1):
                if sum(amounts[i:i + width]) == 0:
                    for j in range(i, i + width):
                        flag[j] = flag[j] or mark
        for (ym, _, pos), f in zip(seq, flag):
            out[(acc, pos, ym)] = f
    return out


def test_zero_flags_match_brute_force(spark):
    for seed in (1, 2, 3):
        rows = random_spend(seed)
        for pairs in (False, True):
            got = {(r["societyId"], int(r["mois"][:2]), r["yearMonth"]): r["warning"]
                   for r in consumption_report(frame(spark, rows), with_pair_flag=pairs).collect()}
            assert got == flags_by_hand(rows, pairs)


def test_streaks_match_brute_force(spark):
    rows = random_spend(7, 60)
    ms = frame(spark, rows)
    for as_of in (date(2024, 3, 15), date(2024, 7, 1), date(2025, 1, 31)):
        lo = (as_of.year * 12 + as_of.month - 1) - 6
        window = [ym for ym in MONTHS
                  if lo <= int(ym[:4]) * 12 + int(ym[5:]) - 1 <= as_of.year * 12 + as_of.month - 1]
        if as_of.day != 1:
            window = window[1:]
        expect = {}
        for acc in {r[0] for r in rows}:
            amounts = {ym: amt for s, ym, amt in rows if s == acc}
            streak = 0
            for ym in reversed(window):
                if amounts.get(ym, 0) != 0:
                    break
                streak += 1
            if streak >= 2:
                expect[acc] = streak
        got = {r["societyId"]: r["warning_month"] for r in inactivity_alerts(ms, as_of).collect()}
        assert got == expect


def test_silent_runs_match_brute_force(spark):
    rows = random_spend(11, 60)
    expect = set()
    for acc in {r[0] for r in rows}:
        amounts = {ym: amt for s, ym, amt in rows if s == acc}
        span = [ym for ym in MONTHS if min(amounts) <= ym <= max(amounts)]
        run = []
        for ym in span + [None]:
            if ym is not None and amounts.get(ym, 0) == 0:
                run.append(ym)
                continue
            if len(run) >= 2:
                expect.add((acc, run[0], run[-1], len(run)))
            run = []
    got = {(r["societyId"], r["run_start"], r["run_end"], r["months"]) for r in zero_spend_runs(frame(spark, rows)).collect()}
    assert got == expect


def test_spend_bridge_explains_every_change(spark):
    rng = random.Random(8)
    # No account spends in 2021-2022 or 2022-2023.
    years = [2018, 2019, 2020, 2023, 2024]
    totals = {(f"acc{a}", y): Decimal(rng.choice([-5, 0, 10, 10, 25])) for a in range(60) for y in years if rng.random() < 0.7}
    fiscal = spark.createDataFrame([(a, f"{y}-{y + 1}", t) for (a, y), t in totals.items()],
                                   "societyId string, fiscal_year string, total decimal(18,2)")
    expect = {}
    for year in range(2019, 2025):
        row = dict.fromkeys(("new", "returned", "grown", "shrunk", "lost"), Decimal(0))
        for a in {a for a, _ in totals}:
            now, before = totals.get((a, year), Decimal(0)), totals.get((a, year - 1), Decimal(0))
            earlier = any(t > 0 for (b, y), t in totals.items() if b == a and y < year)
            cause = "lost" if before > 0 >= now else "new" if now > 0 and not earlier else \
                "returned" if now > 0 >= before else "grown" if now > before else "shrunk"
            row[cause] += now - before
        opening, closing = (sum(t for (_, y), t in totals.items() if y == k) for k in (year - 1, year))
        expect[f"{year}-{year + 1}"] = (opening, *row.values(), closing)
    assert {r[0]: tuple(r[1:]) for r in spend_bridge(fiscal).collect()} == expect
    assert spend_bridge(fiscal.where("fiscal_year = '2019-2020'")).count() == 0


def test_collection_run_marks_unclear_means(spark):
    # Amounts and mandates made up for this test.
    spend = spark.createDataFrame([(Decimal(a), "n", s, "2026-05") for s, a in zip("abcdef", (5, -3, 7, 8, 0, 9))],
                                  "totalAmount decimal(18,2), societyName string, societyId string, yearMonth string")
    entities = spark.createDataFrame(
        [("a", MANDATE, "m1"), ("a", MANDATE, "m1"), ("b", MANDATE, "m2"), ("b", MANDATE, "m1"), ("c", CARD, None),
         ("d", MANDATE, ""), ("e", CARD, None)], "societyId string, payment string, mandatId string")
    got = {r.societyId: (r.payments, r.mandate_ids, r.to_review) for r in collection_run(spend, entities, "2026-05").collect()}
    assert got == {"a": ([MANDATE], ["m1"], False), "b": ([MANDATE], ["m1", "m2"], True), "c": ([CARD], [], False),
                   "d": ([MANDATE], [], True), "f": ([], [], True)}
