"""Groupings and models checked against brute force on small made-up rows
and held-out data."""

from collections import defaultdict

from pyspark.sql import functions as F

from billscope import queries, schemas
from billscope.functions.unicode import fold_name_text
from billscope.plans import entities
from billscope.sources import read_societies

from tests.conftest import data_dir

ODD = data_dir("odd")


def societies_with(spark, rows):
    """Made-up account documents: (_id, name, [(raison, mandatId), ...])."""
    data = [{"_id": i, "name": n, "status": 0,
             "billings": [{"_id": f"e{i}{k}", "raison": r, "mandatId": m} for k, (r, m) in enumerate(ents)]}
            for i, n, ents in rows]
    return spark.createDataFrame(data, schemas.SOCIETIES)


def test_clusters_are_connected_components(spark):
    # a-b share a mandate, b-c share a legal name up to case, accents and
    # outer spaces, d stands alone, e-f share a name; '' and null never link.
    soc = societies_with(spark, [
        ("a", "A", [("X", "M1")]), ("b", "B", [("Café ", "M1")]), ("c", "C", [("  CAFÉ", None)]),
        ("d", "D", [("", ""), (None, None)]), ("e", "E", [("Nord", "")]), ("f", "F", [("nord", "")]),
        ("g", "G", [("", "")])])
    got = {r["societyId"]: (r["cluster_id"], r["cluster_size"])
           for r in entities.entity_account_clusters(spark, soc).collect()}
    assert got == {"a": ("a", 3), "b": ("a", 3), "c": ("a", 3), "e": ("e", 2), "f": ("e", 2)}


def test_clusters_match_union_find_on_data(spark):
    soc = read_societies(spark, ODD)
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owners = defaultdict(set)
    for r in soc.select("_id", "billings").collect():
        for b in r["billings"] or []:
            raison = fold_name_text(b["raison"], collapse_spaces=False)
            if raison:
                owners["r:" + raison].add(r["_id"])
            if b["mandatId"]:
                owners["m:" + b["mandatId"]].add(r["_id"])
    for ids in owners.values():
        ids = sorted(ids)
        for other in ids[1:]:
            parent[find(other)] = find(ids[0])
    groups = defaultdict(list)
    for node in list(parent):
        groups[find(node)].append(node)
    expect = {n: (min(g), len(g)) for g in groups.values() if len(g) >= 2 for n in g}
    got = {r["societyId"]: (r["cluster_id"], r["cluster_size"])
           for r in queries.entity_account_clusters(spark, ODD).collect()}
    assert got == expect


def test_duplicate_names_fold_case_space_and_accents(spark):
    nfd = "Café du  Port"
    soc = societies_with(spark, [("1", "Café du Port", []), ("2", nfd, []), ("3", " CAFÉ DU PORT ", []),
                                 ("4", "   ", []), ("5", None, []), ("6", "Other", [])])
    rows = entities.duplicate_account_names(soc).collect()
    assert [(r["name_key"], r["account_ids"]) for r in rows] == [("café du port", ["1", "2", "3"])]


def test_fold_name_text():
    assert fold_name_text("  Straße  Nord ") == "strasse nord"
    assert fold_name_text("   ") is None and fold_name_text(None) is None


def test_cluster_spend_adds_up(spark):
    clusters = queries.entity_account_clusters(spark, ODD)
    per = queries.entity_cluster_spend(spark, ODD)
    assert per.agg(F.sum("accounts")).first()[0] == clusters.count()
    ms = queries.monthly_spend(spark, ODD)
    expect = ms.join(clusters, "societyId", "left_semi").agg(F.sum("totalAmount")).first()[0]
    assert per.agg(F.sum("total")).first()[0] == expect


def crm_bodies(spark, orgs, run="2026-06-01 06:00:00"):
    """Made-up CRM responses: one refused call, then one page of ``orgs``."""
    from datetime import datetime
    import json as _json
    t = datetime.fromisoformat(run)
    rows = [(1, t, t, 0, 429, _json.dumps({"success": False, "data": None, "errorCode": 429})),
            (2, t, t, 0, 200, _json.dumps({"success": True, "data": orgs}, ensure_ascii=False))]
    return spark.createDataFrame(rows, schemas.CRM_RESPONSES)


def test_crm_name_match_folds_names(spark):
    from billscope.plans.crm_links import crm_name_match
    soc = societies_with(spark, [("s1", "Café  du Port", []), ("s2", "CAFÉ DU PORT", []),
                                 ("s3", "Nord", []), ("s4", None, [])])
    orgs = [{"id": 1, "name": " café du port ", "cf_society": None, "update_time": "2026-01-01 00:00:00"},
            {"id": 2, "name": "nord", "cf_society": "", "update_time": "2026-01-01 00:00:00"},
            {"id": 3, "name": "Nord", "cf_society": "s3", "update_time": "2026-01-01 00:00:00"},
            {"id": 4, "name": "", "cf_society": None, "update_time": "2026-01-01 00:00:00"}]
    got = sorted((r["org_id"], r["societyId"], r["candidates"])
                 for r in crm_name_match(soc, crm_bodies(spark, orgs)).collect())
    assert got == [(1, "s1", 2), (1, "s2", 2), (2, "s3", 1)]


def test_ingest_societies_quarantines_bad_ids(spark):
    from billscope.plans.ingest import ingest_societies
    soc = societies_with(spark, [("5c877c180100003c5a000000", "a", [("R", "M")]),
                                 ("5C877C180100003C5A000001", "b", []), ("bad", "c", [])])
    landed, quarantine = ingest_societies(soc)
    assert [r["_id"] for r in landed.collect()] == ["5c877c180100003c5a000000"]
    assert sorted(r["_id"] for r in quarantine.collect()) == ["5C877C180100003C5A000001", "bad"]
    row = landed.first()
    assert row["entity_count"] == 1 and row["billings"][0]["raison"] == "R" and row["status_known"]


def test_ingest_societies_on_data(spark):
    landed = queries.ingest_societies(spark, ODD)
    raw = read_societies(spark, ODD)
    good = raw.where(F.col("_id").rlike("^[0-9a-f]{24}$"))
    assert landed.count() == good.count()
    sample = {r["_id"]: r for r in landed.collect()}
    for r in good.collect():
        got = sample[r["_id"]]
        assert got["second_id"] == r["id"] and got["name"] == r["name"]
        assert got["entity_count"] == len(r["billings"] or [])
        subs = (r["settings"] or {})["subscriptions"] if r["settings"] else None
        if subs is None:
            assert got["subscriptions"] is None
        else:
            assert [s["name"] for s in got["subscriptions"]] == [s["name"] for s in subs]
