"""Licence scans, filter audits and conversation repair against plain restatements."""

import re
from itertools import permutations, product

import pytest
from pyspark.sql import functions as F

from courtcast.llm import conversation_repair, filter_audit, licence_scan

# Made-up texts with notices, tags and what lies around them.
LICENSED = [
    None, "", "no notice here",
    "Released under the MIT License. See also: mit-license, MIT\nLicense; the MIT Licenses.",
    "CC BY CC BY-NC 4.0 é CC BY", "GNU  General\tPublic/License, version 3. Apache License 2.0",
    "// SPDX-License-Identifier: MIT OR (GPL-2.0-only AND Apache-2.0)\ncode",
    "/* SPDX-License-Identifier: GPL-2.0-only WITH Classpath-exception-2.0 */",
    "SPDX-License-Identifier: AGPL-3.0-or-later AND", "SPDX-License-Identifier", "\xa0mit license　 mit license",
    "mit license " * 3000,
]


def test_licence_places_equal_a_plain_search(spark):
    rows = spark.createDataFrame([(i, t, "kept", 1.0) for i, t in enumerate(LICENSED)], "id int, text string, x string, duty double")
    found = {r["id"]: r for r in licence_scan.find_licences(rows.repartition(3)).collect()}
    for i, text in enumerate(LICENSED):
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        expected = sorted(
            (at, label) for phrase, label in licence_scan.COUNTED.items() for at in range(len(words))
            if words[at:at + len(phrase.split())] == phrase.split()
        )
        assert found[i]["n_words"] == len(words) and found[i]["x"] == "kept"
        assert sorted((p["word"], p["label"]) for p in found[i]["licences"] if p["counted"]) == expected
        assert (found[i]["duty"] > 0) == bool(found[i]["licences"])
    others = lambda i: {p["label"] for p in found[i]["licences"] if not p["counted"]}
    assert [others(i) for i in range(4, 10)] == [{"cc-by-nc"}, set(), {"mit", "gpl", "apache"}, {"gpl"}, set(), set()]
    assert found[6]["duty"] == licence_scan.NOTICE and found[7]["duty"] == licence_scan.FILES


@pytest.mark.parametrize("line, duty", [
    ("MIT", licence_scan.NOTICE),
    ("mit and gpl-3.0+ or 0BSD", licence_scan.FREE),
    ("MIT AND (GPL-3.0+ OR 0BSD)", licence_scan.NOTICE),
    ("((AGPL-3.0-only))", licence_scan.NETWORK),
    ("MIT This file is", licence_scan.NOTICE),
    ("LicenseRef-Acme OR CC-BY-SA-4.0 */", licence_scan.WORK),
    ("MIT OR", None), ("(MIT", None), ("", None), (") MIT", None), ("nothing known", None), ("GPL-2.0 WITH", None),
    ("(" * 5000 + "MIT" + ")" * 5000, licence_scan.NOTICE),
])
def test_licence_expressions(line, duty):
    found = licence_scan.evaluate(line)
    assert (found and found[1]) == duty


def test_filter_steps_equal_a_run_of_the_filters(spark):
    docs = [
        (1, "a b", "en"), (2, "a b", "en"), (3, "a b", None), (4, "X", "en"), (5, "", "en"), (6, None, ""), (7, "long text", "de"),
        (7, "X", "de"), (8, "a b", "de"), (None, "alone", "de"),
    ]
    marks = [(1, True), (2, None), (2, True), (4, True), (8, False), (99, True)]
    failures = {"A": F.length("text") < 3, "B": F.col("text").contains("b"), "unused": F.lit(None).cast("boolean")}
    frame = spark.createDataFrame(docs, "doc_id long, text string, lang string").withColumn("mask", F.lit("extra"))
    counts = filter_audit.failure_counts(
        frame.repartition(4), failures, F.col("lang"), spark.createDataFrame(marks, "doc_id long, good boolean")
    )
    got = {
        (r["part"], r["filter_order"], r["step"]): tuple(r[3:])
        for r in filter_audit.filter_interactions(counts, "ABNE", ["good"]).collect()
    }
    good = {1, 2, 4}
    first = {}
    for i, text, _ in sorted(docs, key=lambda d: (d[0] is None, d[0])):
        first.setdefault(text or "", i)
    fails = lambda d: {
        "A": len(d[1]) < 3 if d[1] is not None else False, "B": "b" in (d[1] or ""), "N": False, "E": first[d[1] or ""] != d[0]
    }
    expected = {}
    for part in {d[2] or "" for d in docs}:
        members = [(d[0], fails(d)) for d in docs if (d[2] or "") == part]
        total = dict.fromkeys("ABNE", 0)
        for order in map("".join, permutations("ABNE")):
            left = members
            for step, name in enumerate(order, 1):
                removed = [m for m in left if m[1][name]]
                left = [m for m in left if not m[1][name]]
                total[name] += len(removed)
                expected[part, order, step] = [
                    len(left), len(removed), sum(m[1][name] for m in members) - len(removed),
                    sum(m[1][name] and sum(m[1].values()) == 1 for m in members), sum(m[0] in good for m in removed),
                ]
        for (of, order, step), row in expected.items():
            if of == part:
                row.append(total[order[step - 1]])
    assert got == {key: tuple(row) for key, row in expected.items()}
    none = filter_audit.failure_counts(frame.limit(0), failures, F.col("lang"), spark.createDataFrame(marks, "doc_id long, good boolean"))
    assert filter_audit.filter_interactions(none, "ABNE", ["good"]).count() == 0


def brute_repair(initials, faults):
    """Cheapest edits by trying all, with up to two inserted turns."""
    best = None
    for edits in product("DKuaIJ", repeat=len(initials) + 2):
        rows = iter(zip(initials, faults))
        cost, audit, said = 0, "", ""
        try:
            for edit in edits:
                if edit in "IJ":  # an inserted user or assistant turn
                    cost, audit, said = cost + 5, audit + "I", said + ("u" if edit == "I" else "a")
                    continue
                initial, found = next(rows, (None, None))
                if initial is None:
                    break
                if edit == "D":
                    cost, audit = cost + 2, audit + "D"
                    continue
                if found in ("blank", "duplicate") or (edit == "K" and not initial):
                    raise ValueError
                cost += (edit != "K") + 5 * (found == "truncated")
                audit, said = audit + ("K" if edit == "K" else "R"), said + (initial if edit == "K" else edit)
        except ValueError:
            continue
        if next(rows, None) is None and re.fullmatch("(s?(ua)+)?", said):
            best = min(best or (cost, audit), (cost, audit))
    return best


def test_cheapest_edits_equal_a_full_search():
    cases = [[*p] for n in range(3) for p in product([("s", None), ("u", None), ("a", None), ("u", "truncated"), ("a", "blank"), ("", None)], repeat=n)]
    cases += [[("u", None), ("u", None), ("a", None)], [("a", None), ("u", None), ("a", "truncated")], [("s", None), ("s", None), ("a", None)]]
    for case in cases:
        initials, faults = [c[0] for c in case], [c[1] for c in case]
        assert conversation_repair.cheapest_edits(initials, faults) == brute_repair(initials, faults), case


def test_inserts_where_they_are_cheap():
    costs = conversation_repair.Costs(rerole=9, delete=9, insert=1)
    assert conversation_repair.cheapest_edits(["u", "u", "a"], [None] * 3, costs) == (1, "KIKK")
    assert conversation_repair.cheapest_edits(["s"], [None], costs) == (2, "KII")
    assert conversation_repair.cheapest_edits(["a", "a"], [None] * 2, costs) == (2, "IKIK")


def test_conversations_are_repaired(spark):
    # Made-up turns with faults of every kind.
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hi."), (1, 1, "user", "Hi."), (1, 4, "assistant", "Hello!"),
        (2, None, None, None), (2, 3, "user", "No end"), (3, 0, "user", "a?"), (3, 1, "user", "b."),
        (None, 5, "assistant", "Lost."),
    ]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("cost", F.lit("x"))
    got = {r["conv_id"]: r for r in conversation_repair.repair_conversations(frame.repartition(3)).collect()}
    short = lambda r: (*[r[c] for c in conversation_repair.COUNTS], r["audit"], [tuple(t) for t in r["repaired"]])
    assert short(got[1]) == (2, 0, 1, 0, 1, 2, "KKDK", [("system", "Be brief."), ("user", "Hi."), ("assistant", "Hello!")])
    assert short(got[2]) == (0, 1, 0, 1, 1, 4, "DD", [])
    assert short(got[3]) == (0, 0, 0, 0, 1, 1, "KR", [("user", "a?"), ("assistant", "b.")])
    assert short(got[None]) == (0, 0, 0, 0, 0, 2, "D", [])
    assert conversation_repair.repair_conversations(frame.limit(0)).count() == 0


def test_long_conversations_are_repaired_in_one_go():
    found = conversation_repair.cheapest_edits(["u", "a"] * 3000 + ["u"], [None] * 6001)
    assert found == (2, "K" * 6000 + "D")
