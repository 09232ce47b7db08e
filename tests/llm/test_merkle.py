"""The Merkle manifest against plain hashing of whole trees, one tree at a time."""

import hashlib
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from alertlake.llm import merkle

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, leaf string, tree int"


def digest(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf_of(row):
    return digest(*("-" if row[f] is None else f"{len(str(row[f]).encode())}:{row[f]}" for f in FIELDS))


def tree(nodes, proofs):
    """The root over (digest, rows below it) nodes; adds each row's siblings to its proof."""
    while len(nodes) > 1:
        up = []
        for k in range(0, len(nodes), 2):
            run = nodes[k:k + 2]
            for node in run:
                for row in node[1]:
                    proofs.setdefault(row, []).extend(d for d, below in run if below is not node[1])
            up.append((digest(*(d for d, _ in run)), [row for _, below in run for row in below]))
        nodes = up
    return nodes[0]


def plainly(rows, changes=lambda row: row):
    """Everything by building the whole tree anew for each changed row."""
    def roots(rows, proofs):
        order = sorted(rows, key=lambda r: (r["lang"] is not None, (r["lang"] or "").encode(), r["doc_id"]))
        subroots = [tree([(r["leaf"], [r["doc_id"]]) for r in group], proofs) for _, group in groupby(order, key=lambda r: r["lang"])]
        return {row: d for d, below in subroots for row in below}, tree(subroots, proofs)[0]

    rows = [{**r, "leaf": leaf_of(r)} for r in rows]
    proofs = {}
    subroots, root = roots(rows, proofs)
    out = {}
    for k, r in enumerate(rows):
        _, folded = roots([*rows[:k], {**r, "leaf": leaf_of(changes(r))}, *rows[k + 1:]], {})
        out[r["doc_id"]] = (r["leaf"], subroots[r["doc_id"]], root, proofs.get(r["doc_id"], []), folded)
    return out


def made_up(n, langs):
    rng = np.random.default_rng(n)
    return [{"doc_id": int(k) * 3 - 5, "source": [None, "web", "bücher"][k % 3], "lang": langs[int(rng.integers(len(langs)))],
             "n_chars": None if k % 7 == 3 else int(k), "text": [None, "", "é \U0001f600 text", "long " * 500][k % 4]} for k in range(n)]


@pytest.mark.parametrize("n, langs, levels", [(1, ["en"], 11), (2, ["en"], 11), (45, [None, "en", "de", "zz", "é"], 2), (33, ["en"], 1),
                                              (9, [None], 3), (5, list("abcde"), 11)])
def test_equals_hashing_whole_trees(spark, n, langs, levels):
    rows = made_up(n, langs)
    more = F.when(F.col("doc_id") % 2 == 0, F.col("n_chars") + 1).otherwise(F.col("n_chars"))
    frame = spark.createDataFrame([tuple(r[f] for f in FIELDS) + ("other", 1) for r in rows], SCHEMA).repartition(3)
    found = merkle.prove_rows(frame, "doc_id", FIELDS, "lang", {"n_chars": more}, levels).collect()

    def changed(r):
        return {**r, "n_chars": r["n_chars"] + 1} if r["doc_id"] % 2 == 0 and r["n_chars"] is not None else r

    assert {r["doc_id"]: (r["leaf"], r["subroot"], r["root"], r["proof"], r["folded_root"]) for r in found} == plainly(rows, changed)


def test_no_rows_and_repeated_rows(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert merkle.prove_rows(none, "doc_id", FIELDS, "lang").collect() == []
    same = spark.createDataFrame([(None, None, None, None, None, "x", 1)] * 3, SCHEMA)
    found = merkle.prove_rows(same, "doc_id", FIELDS, "lang").collect()
    assert len(found) == 3 and {r["folded_root"] for r in found} == {found[0]["root"]}


def test_states_are_those_of_the_standard_hash():
    texts = [digest(str(k)) for k in range(5)]
    root, kept = merkle.build(merkle._words("".join(texts)), 3)
    level = texts
    for _ in range(3):
        level = [digest(*level[k:k + 2]) for k in range(0, len(level), 2)]
    assert merkle._texts(root) == level
    assert len(kept) == 3
