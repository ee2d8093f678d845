"""The filter audit against a plain run of the filters in every order."""

from __future__ import annotations

import re
from itertools import permutations

from civlink.llm.filter_audit import audit

COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def _failed(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {
        name
        for name, failed in {
            "A": len(words) < 100,
            "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": re.search(r"[#$%&*|]", text),
        }.items()
        if failed
    }


def _brute_force(docs, labels):
    labels = {doc_id: (quality, toxic) for doc_id, quality, toxic in labels}
    docs = [(doc_id, text or "", part or "") for doc_id, text, part in docs]
    judged = []
    for doc_id, text, part in docs:
        copy = doc_id is not None and any(i is not None and i < doc_id and t == text for i, t, _ in docs)
        judged.append((part, _failed(text) | ({"E"} if copy else set()), *labels.get(doc_id, (None, None))))
    found = {}
    for part in {part for part, *_ in judged}:
        for order in permutations("ABCDE"):
            left = [row for row in judged if row[0] == part]
            for step, name in enumerate(order, 1):
                failing = [row for row in judged if row[0] == part and name in row[1]]
                removed = [row for row in left if name in row[1]]
                left = [row for row in left if name not in row[1]]
                alone = sum(row[1] == {name} for row in failing)
                good, toxic = sum(row[2] == 1 for row in removed), sum(row[3] == 1 for row in removed)
                found[part, "".join(order), step] = [len(left), len(removed), len(failing) - len(removed), alone, good, toxic]
        for name in "ABCDE":
            mine = [key for key in found if key[0] == part and key[1][key[2] - 1] == name]
            total = sum(found[key][1] for key in mine)
            for key in mine:
                found[key].append(total)
    return found


def test_same_counts_as_running_every_order(spark):
    plain = " ".join(f"word{i}" for i in range(120))
    texts = [plain, plain + " #", "short", "short", "SHORT", "", None, "a " * 200, "A " * 200, plain.upper(), "é é " * 99, "x" * 100_000, "\t\n\v\f\r "]
    docs = [(i, texts[i % len(texts)] if i % 3 else plain, ["en", "de", None, ""][i % 4]) for i in range(90)]
    docs += [(None, "short", "fr")]
    labels = [(i, i % 2, None if i % 7 == 3 else int(i % 5 == 0)) for i in range(0, 120, 2)]
    table = spark.createDataFrame([(*doc, True) for doc in docs], "doc_id long, text string, lang string, failed boolean")
    found = audit(table, spark.createDataFrame([(*label, "x") for label in labels], "doc_id long, quality int, toxic int, part string"))
    assert {(r["part"], r["filter_order"], r["step"]): [r[c] for c in COUNTS] for r in found.collect()} == _brute_force(docs, labels)


def test_repeated_rows_are_one_document_and_empty_tables_give_none(spark):
    docs = spark.createDataFrame([(1, "same", "en"), (1, "same", "en"), (2, "same", "en")], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    first = audit(docs, labels).where("filter_order = 'EABCD' AND step = 1").first()
    assert (first["kept"], first["removed"]) == (1, 1)
    assert audit(docs.where("false"), labels).count() == 0
