"""Filters applied one after the other to small invented texts, against the audit."""

import re
from collections import Counter
from itertools import permutations

from kpiwright.llm import filter_audit

LONG = " ".join(f"word{i}" for i in range(220))
TEXTS = [None, "", "", "Short one", LONG, LONG, LONG, LONG + " 5%", " ".join(["again"] * 300), LONG.upper(), LONG + "\t\nx | y", "a b & A", "É" * 40 + " \x0b z", LONG + " " + "Q" * 60]
SCHEMA = "doc_id long, text string, lang string, id string, part string, key string, fails string"


def fails(letter, doc, text, docs):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
        "D": bool(re.search(r"[#$%&*|]", text)),
        "E": any(t == text and i < doc for i, t, _ in docs),
    }[letter]


def test_audit_matches_filters_applied_in_turn(spark):
    docs = [(i, t or "", ("en", "de", None)[i % 3] or "") for i, t in enumerate(TEXTS)] + [(3, "Short one", "en")]
    good, toxic = {1, 4, 6, 9, 13}, {0, 4, 8, 11}
    rows = [(i, None if i == 0 else t, lang or None, "x", "x", "x", "x") for i, t, lang in docs]
    failed = filter_audit.failures(spark.createDataFrame(rows, SCHEMA).repartition(4))
    failed = failed.selectExpr("*", *[f"id in ({','.join(map(str, ids))}) as {name}" for name, ids in (("good", good), ("toxic", toxic))])
    expected, shares = {}, Counter()
    for part in {lang for _, _, lang in docs}:
        mine = [d for d in docs if d[2] == part]
        broken = [{c for c in "ABCDE" if fails(c, d[0], d[1], docs)} for d in mine]
        for order in map("".join, permutations("ABCDE")):
            left = set(range(len(mine)))
            for step, letter in enumerate(order, 1):
                gone = {i for i in left if letter in broken[i]}
                left -= gone
                shares[part, letter] += len(gone)
                expected[part, order, step] = (
                    len(left),
                    len(gone),
                    sum(letter in b for b in broken) - len(gone),
                    broken.count({letter}),
                    sum(mine[i][0] in good for i in gone),
                    sum(mine[i][0] in toxic for i in gone),
                )
    found = filter_audit.audit_filters(failed).collect()
    assert {(r.part, r.filter_order, r.step): tuple(r)[3:9] for r in found} == expected and len(found) == len(expected)
    assert all(r.shapley == shares[r.part, r.filter_order[r.step - 1]] for r in found)
    assert filter_audit.audit_filters(failed.limit(0)).count() == 0


def test_rows_without_an_id_come_last(spark):
    rows = [(None, "same", None), (None, "same", None), (5, "same", None), (None, "other", None)]
    found = filter_audit.failures(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    assert sorted((r.id or 0, r.part, r.fails) for r in found) == [(0, "", "A"), (0, "", "AE"), (0, "", "AE"), (5, "", "A")]
