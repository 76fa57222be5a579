import hashlib
import random
import zlib

import pytest
from pyspark.sql import functions as F

from rivulet.llm.merkle import manifest, proof_text

# Rows are made up for the tests.
DOCS = "doc_id long, source string, lang string, n_chars long, text string, leaf string, lo long, tree string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(row):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def climb(digests):
    """The root of one tree and, per leaf, its siblings level by level."""
    proofs, owners = [[] for _ in digests], [[i] for i in range(len(digests))]
    while len(digests) > 1:
        runs = [range(i, min(i + 3, len(digests))) for i in range(0, len(digests), 3)]
        for run in runs:
            for node in run:
                for i in owners[node]:
                    proofs[i].append(("".join(digests[j] for j in run if j < node),
                                      "".join(digests[j] for j in run if j > node)))
        owners = [sum((owners[j] for j in run), []) for run in runs]
        digests = [sha("".join(digests[j] for j in run)) for run in runs]
    return digests[0], proofs


def by_brute_force(rows):
    trees = {}
    for row in rows:
        trees.setdefault(row[1], []).append(row)
    names = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    made = {}
    for name in names:
        trees[name].sort(key=lambda r: (r[0] is not None, r[0] or 0, leaf_of(r)))
        made[name] = climb([leaf_of(r) for r in trees[name]])
    root, tops = climb([made[name][0] for name in names])
    out = []
    for name, top in zip(names, tops):
        for row, proof in zip(trees[name], made[name][1]):
            changed, steps = list(row), proof + top
            if row[0] is not None and row[4] is not None and zlib.crc32(str(row[0]).encode()) % 2 == 0:
                changed[4] = row[4].replace("\n", "")
            folded = leaf_of(changed)
            for before, after in steps:
                folded = sha(before + folded + after)
            out.append((row[0], leaf_of(row), made[name][0], root, sha("".join(b + a for b, a in steps)),
                        folded, folded == root))
    return sorted(out, key=repr)


def found(spark, rows):
    docs = spark.createDataFrame([(*r, "x", 5, "y") for r in rows], DOCS)
    even = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    damaged = F.when(even, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    proofs = manifest(docs, {"text": damaged}).select(
        "doc_id", "leaf", "subroot", "root", F.sha2(proof_text(), 256), "folded_root", "verified")
    return sorted((tuple(r) for r in proofs.collect()), key=repr)


def test_equals_brute_force(spark):
    pick = random.Random(2)
    rows = [(i, pick.choice(["hot"] * 5 + ["b", "", "é", "Z"]), pick.choice(["en", None]), pick.choice([i, None]),
             pick.choice(["a\nb", "", None, "\n", f"text {i} é"])) for i in range(90)]
    rows += [(200, None, None, None, None), (201, "one", "en", 3, "a\nb"), (None, "hot", "en", 1, "x\ny"), rows[3], rows[3],
             (202, "b", "en", 1, "long\n" * 200_000)]
    expected = by_brute_force(rows)
    assert {r[6] for r in expected} == {True, False}
    assert found(spark, rows) == expected


@pytest.mark.parametrize("rows", [[], [(4, "a", "en", 1, "x\ny")], [(1, None, None, None, None), (2, "a", "en", 1, "x")]])
def test_smallest_tables(spark, rows):
    assert found(spark, rows) == (by_brute_force(rows) if rows else [])


def test_any_received_column_is_checked(spark):
    docs = spark.createDataFrame([(i, "s", "en", 1, "t", "x", 1, "y") for i in range(5)], DOCS)
    assert manifest(docs).where("verified").count() == 5
    other = {"lang": F.when(F.col("doc_id") == 3, F.lit(None)).otherwise(F.col("lang"))}
    assert [r.doc_id for r in manifest(docs, other).where("NOT verified").collect()] == [3]
