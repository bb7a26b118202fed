"""Merkle proofs against a plain version, on small texts made up for the tests."""

from __future__ import annotations

import hashlib

import pytest

from postpulse.llm.merkle_manifest import prove_rows

FIELDS = ["doc_id", "source", "text"]
SCHEMA = "doc_id long, text string, source string, found string, leaf string"


def h(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row, text) -> str:
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (row[0], row[2], text)))


def climb(nodes: list[tuple[str, list]], fan_out: int) -> str:
    """The root above (digest, members) nodes; notes the siblings that each member passes."""
    while len(nodes) > 1:
        level = []
        for a in range(0, len(nodes), fan_out):
            run = nodes[a : a + fan_out]
            for i, (_, members) in enumerate(run):
                for m in members:
                    m["steps"].append(([d for d, _ in run[:i]], [d for d, _ in run[i + 1 :]]))
            level.append((h(*(d for d, _ in run)), [m for _, members in run for m in members]))
        nodes = level
    return nodes[0][0]


def plain(rows, fan_out: int = 3) -> list[tuple]:
    leaves = [{"id": r[0], "source": r[2], "leaf": leaf(r, r[1]), "found": leaf(r, r[3]), "steps": []} for r in rows]
    tops = []
    for source in sorted({r[2] for r in rows}, key=lambda s: (s is not None, (s or "").encode())):
        mine = sorted((x for x in leaves if x["source"] == source), key=lambda x: (x["id"] is not None, x["id"] or 0, x["leaf"], x["found"]))
        subroot = climb([(x["leaf"], [x]) for x in mine], fan_out)
        for x in mine:
            x["subroot"] = subroot
        tops.append((subroot, mine))
    root, out = climb(tops, fan_out), []
    for x in leaves:
        folded = x["found"]
        for before, after in x["steps"]:
            folded = h(*before, folded, *after)
        out.append((x["id"], x["leaf"], x["subroot"], root, h(*(d for b, a in x["steps"] for d in b + a)), folded, folded == root))
    return out


def rows_of(sizes: dict, changed: int = 4) -> list[tuple]:
    rows, i = [], 0
    for source, n in sizes.items():
        for _ in range(n):
            text = None if i % 11 == 3 else f"line {i}\nné {i}" * (i % 3)
            rows.append((i * 7 % 1000, text, source, text if i % changed or text is None else text.replace("\n", ""), "x"))
            i += 1
    return rows


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 3}, {"a": 4, None: 1, "é": 28, "Z": 2, "": 3}, {f"s{i}": 1 + i % 3 for i in range(11)}])
@pytest.mark.parametrize("fan_out", [2, 3])
def test_proofs_equal_a_plain_tree(spark, sizes, fan_out):
    rows = rows_of(sizes)
    if len(rows) > 20:
        rows += [rows[1], (None, None, None, None, None), (None, "x", "a", "y", None), (rows[2][0], "other text", rows[2][2], "other text", "x")]
    got = prove_rows(spark.createDataFrame(rows, SCHEMA).repartition(3), FIELDS, {"text": "found"}, fan_out=fan_out)
    assert got.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(plain(rows, fan_out), key=str)


def test_no_rows_give_no_proofs(spark):
    assert prove_rows(spark.createDataFrame([], SCHEMA), FIELDS).count() == 0


def test_more_rows_than_the_usual_recursion_limit(spark):
    before = spark.conf.get("spark.sql.cteRecursionRowLimit")
    spark.conf.set("spark.sql.cteRecursionRowLimit", "50")
    try:
        assert prove_rows(spark.createDataFrame(rows_of({"a": 60}), SCHEMA), FIELDS).where("verified").count() == 60
        assert spark.conf.get("spark.sql.cteRecursionRowLimit") == "50"
    finally:
        spark.conf.set("spark.sql.cteRecursionRowLimit", before)
