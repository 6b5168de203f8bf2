"""Merkle proofs against trees built by hand."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from policybook.llm.merkle import prove_documents

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, node int, digest string"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def fold_by_hand(leaves, children):
    """The top above some leaves, and each leaf's siblings from the bottom up."""
    below, proofs = [[i] for i in range(len(leaves))], [""] * len(leaves)
    while len(leaves) > 1:
        runs = [range(i, min(i + children, len(leaves))) for i in range(0, len(leaves), children)]
        for run in runs:
            for child in run:
                for i in below[child]:
                    proofs[i] += "".join(leaves[j] for j in run if j != child)
        below, leaves = [[i for child in run for i in below[child]] for run in runs], [digest(*(leaves[j] for j in run)) for run in runs]
    return leaves[0], proofs


def expected(rows, children=3):
    groups = {}
    for row in sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0] is not None, r[0] or 0, leaf(r))):
        groups.setdefault(row[1], []).append(row)
    trees = [fold_by_hand([leaf(r) for r in group], children) for group in groups.values()]
    root, above = fold_by_hand([top for top, _ in trees], children)
    return sorted(
        ((r[0] or 0), leaf(r), top, root, proof + rest)
        for (top, proofs), rest, group in zip(trees, above, groups.values()) for r, proof in zip(group, proofs)
    )


def made_rows():
    sizes = {None: 2, "": 1, "a": 70, "b": 9, "B": 10, "é": 28, "zz": 1}
    rows = [(100 * k + i, source, "en", i, f"text {i}\nof {source}", 1, "x") for k, (source, n) in enumerate(sizes.items()) for i in range(n)]
    # Missing values, an empty text, a repeated id and a repeated row.
    return rows + [(None, "b", None, None, None, 1, "x"), (5000, "b", "", 0, "", 1, "x"), (200, "a", "en", 7, "other", 1, "x"), rows[5], rows[5]]


@pytest.mark.parametrize("children, levels", [(3, 8), (3, 1), (2, 2)])
def test_proofs_match_trees_built_by_hand(spark, children, levels):
    rows = made_rows()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = prove_documents(docs, children=children, levels=levels).collect()
    assert sorted(((r.doc_id or 0), r.leaf, r.subroot, r.root, r.proof) for r in found) == expected(rows, children)
    assert all(r.verified and r.folded_root == r.root for r in found)


def test_changed_texts_do_not_verify(spark):
    rows = made_rows()
    docs = spark.createDataFrame(rows, SCHEMA)
    received = F.when(F.col("doc_id") % 2 == 0, F.replace(F.col("text"), F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    found = {r.doc_id: r for r in prove_documents(docs, received, levels=2).collect()}
    assert {i for i, r in found.items() if not r.verified} == {r[0] for r in rows if r[0] is not None and r[0] % 2 == 0 and "\n" in r[4]}
    # Changing the document itself gives the root that the received one folds to.
    changed = [(*r[:4], r[4].replace("\n", ""), *r[5:]) if r[0] == 502 else r for r in rows]
    assert found[502].folded_root == expected(changed)[0][3]


def test_one_document_and_none(spark):
    row = (1, "a", "en", 3, "w " * 2_000_000, 1, "x")
    only = prove_documents(spark.createDataFrame([row], SCHEMA)).first()
    assert (only.leaf, only.subroot, only.root, only.proof) == (leaf(row),) * 3 + ("",)
    assert prove_documents(spark.createDataFrame([], SCHEMA)).count() == 0
