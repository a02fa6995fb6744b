"""Filter steps against a plain version that applies the filters one after the other."""

import itertools
import os
import random
import re

from marketbars.llm import jobs
from marketbars.llm.filter_audit import audit_documents, audit_filters

WORDS = re.compile("[^\x20\x09-\x0d]+")


def failed(text):
    words = WORDS.findall(text)
    return {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
        "D": bool(re.search("[#$%&*|]", text)),
    }


def plain(docs, labels):
    first = {}
    for i, text, _ in docs:
        first[text or ""] = min(i, first.get(text or "", i))
    rows = [(i, s or "", {**failed(t or ""), "E": first[t or ""] < i}) for i, t, s in docs]
    out = {}
    for part in {s for _, s, _ in rows}:
        own = [(i, f) for i, s, f in rows if s == part]
        removed_in_all = dict.fromkeys("ABCDE", 0)
        for order in itertools.permutations("ABCDE"):
            left = own
            for step, letter in enumerate(order, 1):
                gone = [(i, f) for i, f in left if f[letter]]
                left = [(i, f) for i, f in left if not f[letter]]
                removed_in_all[letter] += len(gone)
                failing = [f for _, f in own if f[letter]]
                lost = [sum(labels.get(i, (0, 0))[k] == 1 for i, _ in gone) for k in (0, 1)]
                out[part, "".join(order), step] = [len(left), len(gone), len(failing) - len(gone), sum(sum(f.values()) == 1 for f in failing), *lost]
        for (p, order, step), values in out.items():
            if p == part:
                values.append(removed_in_all[order[step - 1]])
    return out


def audited(docs, labels):
    return {(r.part, r.filter_order, r.step): list(r)[3:] for r in audit_documents(docs, labels).collect()}


def test_equals_a_plain_version(spark):
    draw = random.Random(2)
    texts = [None, "", " \t", "one", "one", "ONE #", "é è " * 250, " ".join(map(str, range(300))), " ".join(map(str, range(300))) + " A|B", "\n".join("Ab%d" % i for i in range(200))]
    docs = [(i, draw.choice(texts), draw.choice(["x", "y", "", None])) for i in range(400)]
    labels = {i: (draw.randint(0, 1), draw.choice([0, 1, None])) for i in range(0, 500, 3)}
    table = spark.createDataFrame([(*d, "clash") for d in docs], "doc_id long, text string, source string, good string")
    marks = spark.createDataFrame([(i, *m) for i, m in labels.items()], "doc_id long, quality int, toxic int")
    assert audited(table, marks) == plain(docs, labels)
    assert audited(table.limit(0), marks) == {}


def test_two_filters_by_hand(spark):
    # Three documents fail the first filter, two the second, one of them both.
    rows = [("p", a, b, a, None) for a, b in ((True, False), (True, False), (True, True), (False, True), (False, None))]
    docs = spark.createDataFrame(rows, "part string, long boolean, dull boolean, good boolean, toxic boolean")
    got = {(r.filter_order, r.step): tuple(r)[3:] for r in audit_filters(docs, ["long", "dull"]).collect()}
    assert got == {
        ("AB", 1): (2, 3, 0, 2, 3, 0, 5),
        ("AB", 2): (1, 1, 1, 1, 0, 0, 3),
        ("BA", 1): (3, 2, 0, 1, 1, 0, 3),
        ("BA", 2): (1, 2, 1, 2, 2, 0, 5),
    }


def test_job_over_odd_documents(spark, odd_dir):
    read = lambda name: spark.read.parquet(os.path.join(odd_dir, f"{name}.parquet"))
    docs = [tuple(r) for r in read("documents").select("doc_id", "text", "source").collect()]
    labels = {r.doc_id: (r.quality, r.toxic) for r in read("labels").collect()}
    got = {(r.part, r.filter_order, r.step): list(r)[3:] for r in jobs.filter_interactions(spark, odd_dir).collect()}
    assert got == plain(docs, labels)
