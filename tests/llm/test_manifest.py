"""The hash tree against one built by plain loops over small tables."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from eventtally.llm import manifest, queries


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_leaf(values):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def plain_path(nodes, place):
    """Siblings of the node at ``place`` as pairs of texts, and the top node."""
    path = []
    while len(nodes) > 1:
        first = place - place % 8
        path.append(("".join(nodes[first:place]), "".join(nodes[place + 1 : first + 8])))
        nodes = [sha("".join(nodes[i : i + 8])) for i in range(0, len(nodes), 8)]
        place //= 8
    return path, nodes[0]


def plain_tree(rows):
    """rows: (group, key, leaf, changed) -> {(group, key, leaf): (subroot, root, path, changed root)}"""
    groups = {}
    for row in rows:
        groups.setdefault(row[0], []).append(row)
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    for members in groups.values():
        members.sort(key=lambda r: (r[1] is not None, r[1] or 0, r[2]))
    subroots = [plain_path([r[2] for r in groups[g]], 0)[1] for g in order]
    found = {}
    for at, g in enumerate(order):
        upper, root = plain_path(subroots, at)
        for place, (_, key, leaf, changed) in enumerate(groups[g]):
            path = plain_path([r[2] for r in groups[g]], place)[0] + upper
            top = changed
            for before, after in path:
                top = sha(before + top + after)
            found[g, key, leaf] = (subroots[at], root, path, top)
    return found


@pytest.mark.parametrize("levels", [1, 2, 4])
def test_tree_equals_a_plain_one(spark, levels):
    sizes = {"en": 150, "de": 64, "": 9, None: 8, "é": 1, "fr": 65}
    rows = [(g, i * 7 % 1009 - 300, f"{g} {i}") for g, n in sizes.items() for i in range(n)]
    rows += [("en", None, "no key"), ("en", -300, "same key"), ("xx", 10**15, "far")]
    df = spark.createDataFrame(rows, "lang string, id long, text string").withColumn("tree", F.lit("clash"))
    leaf, changed = F.sha2("text", 256), F.sha2(F.upper("text"), 256)
    got = manifest.hash_tree(df, "lang", "id", leaf, changed, block_levels=levels).collect()
    expected = plain_tree([(g, k, sha(t), sha(t.upper())) for g, k, t in rows])
    assert len(got) == len(rows) == len(expected)
    for r in got:
        path = [(s["before"], s["after"]) for s in r["siblings"]]
        assert (r["subroot"], r["root"], path, r["version"][-1]) == expected[r["group"], r["key"], r["leaf"]]
        assert len(r["version"]) == len(path) + 1


def test_one_row_is_its_own_root_and_no_rows_give_none(spark):
    df = spark.createDataFrame([("en", 1, "a")], "lang string, id long, text string")
    (row,) = manifest.hash_tree(df, "lang", "id", F.sha2("text", 256)).collect()
    assert row["leaf"] == row["subroot"] == row["root"] == sha("a") and row["siblings"] == [] and row["version"] == [sha("a")]
    assert manifest.hash_tree(df.limit(0), "lang", "id", F.sha2("text", 256)).collect() == []


def test_manifest_of_documents(spark, tmp_path):
    # Made-up documents; "same" has nothing to lower, so changing it goes unseen.
    texts = ["Upper Case", "same", None, "", "Ärger", "ÄRGER", "x" * 100_000 + "Y"] * 5
    docs = [(i, t, ["en", None, "de"][i % 3], None if i % 4 else "web", None if t is None else len(t), "x") for i, t in enumerate(texts)]
    schema = "doc_id long, text string, lang string, source string, n_chars long, leaf string"
    for rows in (docs, []):
        folder = str(tmp_path / str(len(rows)))
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/documents.parquet")
        got = {r["doc_id"]: r for r in queries.document_manifest(spark, folder).collect()}
        assert len(got) == len(rows)
    import zlib

    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    leaves = []
    for doc_id, text, lang, source, n_chars, _ in docs:
        changed = text.translate(lower) if text and zlib.crc32(str(doc_id).encode()) % 3 == 0 else text
        leaves.append((lang, doc_id, *(plain_leaf([doc_id, source, lang, n_chars, t]) for t in (text, changed))))
    expected = plain_tree(leaves)
    got = {r["doc_id"]: r for r in queries.document_manifest(spark, str(tmp_path / str(len(docs)))).collect()}
    for lang, doc_id, leaf, changed in leaves:
        subroot, root, path, folded = expected[lang, doc_id, leaf]
        proof = sha("".join(before + after for before, after in path))
        assert got[doc_id][:7] == (doc_id, leaf, subroot, root, proof, folded, leaf == changed)
    assert {r["verified"] for r in got.values()} == {True, False}
