"""Nearest texts against a comparison of all with all."""

from __future__ import annotations

import random

from feedgate.functions.casts import fold
from feedgate.operators.similar import nearest_texts
from feedgate.plans import profiles, recovery, validation
from feedgate.workspace import read_table


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def nearest(text, candidates, most=3):
    near = {c: edits(text, c) for c in candidates if abs(len(c) - len(text)) <= most}
    best = min(near.values(), default=most + 1)
    return (None, []) if best > most else (best, sorted(c for c, d in near.items() if d == best))


def test_random_texts(spark):
    rng = random.Random(3)
    texts = ["".join(rng.choices("abé😀", k=rng.randint(1, 9))) for _ in range(400)]
    known = {(t, g) for t in texts[:80] for g in (1, None) if rng.random() < 0.7}
    unknown = {(t, g) for t in texts[80:] for g in (1, None, 2)} - known
    found = nearest_texts(spark.createDataFrame(list(unknown), "text string, g int"),
                          spark.createDataFrame(list(known), "text string, g int"), ["g"]).collect()
    assert len(found) == len(unknown)
    for r in found:
        assert (r.distance, r.suggestions) == nearest(r.text, [t for t, g in known if g == r.g]), r


def test_suggestions_match_all_pairs(spark, odd_dir):
    found = {(r.field, r.partner_code_c, r.value_key): (r.n_rows, r.distance, r.suggestions)
             for r in recovery.suggest_master_matches(spark, odd_dir).collect()}
    names = {r[0] for r in read_table(spark, odd_dir, "partners").select(fold("distributor_name")).collect()} - {None, ""}
    places = {}
    for code, place in read_table(spark, odd_dir, "locations").select("partner_code", fold("location")).collect():
        if place:
            places.setdefault(code, set()).add(place)
    want = {}
    for r in validation.check_in_master(spark, odd_dir).where("not in_master").withColumn("key", fold("cust_name")).collect():
        if r.key:
            n = want.get(("cust_name", None, r.key), (0,))[0]
            want["cust_name", None, r.key] = (n + r.n_rows, *nearest(r.key, names))
    for r in profiles.unknown_locations_by_partner(spark, odd_dir).collect():
        if r.location_key:
            want["warehouse_loc", r.partner_code_c, r.location_key] = (
                r.n_rows, *nearest(r.location_key, places.get(r.partner_code_c, ())))
    assert found == want
    assert any(d for _, d, _ in want.values())
