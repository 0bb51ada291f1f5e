"""Near duplicates by shingles, hard negatives, manifests and dropped duplicates, against plain versions.

All texts and vectors here are made up for the tests.
"""

import hashlib
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickfold.llm import exact_dedup, hard_negatives, merkle, set_sketch, simhash

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
ODD = [None, "", " \n", "a", "A", "a b", "a b c", "é中🙂 \x00x y", "word " * 3000, "x" * 50_000]


def _docs(spark, texts, sources=(None, "s", "é", "")):
    return spark.createDataFrame([(i, t, None, sources[i % len(sources)], None) for i, t in enumerate(texts)], SCHEMA)


def _near_copies(draw, words, copies, edits):
    base = [f"w{draw.randrange(10**6)}" for _ in range(words)]
    for _ in range(copies):
        text = list(base)
        for _ in range(draw.randint(0, edits)):
            text[draw.randrange(words)] = f"n{draw.randrange(10**6)}"
        yield " ".join(text)


@pytest.mark.parametrize("bucket_pairs", [0, 10**6])
def test_components_equal_those_of_all_pairs(spark, monkeypatch, bucket_pairs):
    """Groups whose members are partly just too different, compared as rows and in blocks."""
    monkeypatch.setattr(set_sketch, "BUCKET_PAIRS", bucket_pairs)
    monkeypatch.setattr(set_sketch, "BLOCK_SETS", 16)
    draw = random.Random(2)
    texts = [*ODD, *ODD, *_near_copies(draw, 150, 70, 8), *_near_copies(draw, 40, 30, 2), *(" ".join(map(str, range(n, n + 60))) for n in range(0, 60, 4))]
    draw.shuffle(texts)
    sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set())
    component = list(range(len(texts)))
    links = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if a and b and 100 * len(a & b) >= 85 * len(a | b)]
    while True:
        before = list(component)
        for i, j in links:
            component[i] = component[j] = min(component[i], component[j])
        if before == component:
            break
    got = {r["doc_id"]: r for r in set_sketch.similar_documents(_docs(spark, texts).withColumn("node", F.lit("mine"))).collect()}
    assert [got[i]["component_id"] for i in range(len(texts))] == component
    assert all(got[i]["n_shingles"] == len(sets[i]) and got[i]["kept"] == (component[i] == i) for i in range(len(texts)))


def test_similar_documents_of_an_empty_table_and_without_ids(spark):
    assert set_sketch.similar_documents(_docs(spark, [])).count() == 0
    rows = set_sketch.similar_documents(_docs(spark, ["a b c d"] * 3).withColumn("doc_id", F.expr("if(doc_id = 1, null, doc_id)"))).collect()
    assert {(r["doc_id"], r["component_id"], r["kept"]) for r in rows} == {(0, 0, True), (2, 0, False), (None, None, True)}


def test_hard_negatives_equal_a_full_search(spark, monkeypatch):
    """Ties, repeated and odd vectors, several blocks."""
    monkeypatch.setattr(hard_negatives, "ROWS_PER_BLOCK", 100)
    monkeypatch.setattr(hard_negatives, "ANCHORS_PER_BLOCK", 10)
    draw = np.random.default_rng(3)
    centres = draw.normal(0, 0.2, (4, 10))
    rows = []
    for i in range(400):
        vector = (centres[draw.integers(4)] + draw.normal(0, 0.05, 10)).tolist() if i % 9 else centres[0].tolist()
        rows.append((i, int(draw.integers(4)), vector))
    rows += [(500, None, rows[1][2]), (510, 1, None), (520, 1, [None] * 10), (530, 2, [math.nan] * 10), (540, 2, [math.inf] * 10), (550, 3, [])]
    table = spark.createDataFrame(rows, "vec_id bigint, label int, embedding array<double>").withColumn("score", F.lit("mine"))
    got = hard_negatives.hard_negatives(table, F.col("vec_id") % 10 == 0).collect()
    known = [(i, y, [math.floor(256 * x) for x in v] + [0] * (10 - len(v))) for i, y, v in rows if y is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    want = set()
    for anchor, label, vector in known:
        if anchor % 10:
            continue
        order = sorted((-sum(a * b for a, b in zip(vector, v)), i, y) for i, y, v in known if i != anchor)
        for s, positive, _ in [x for x in order if x[2] == label][:5]:
            near = [(i, -t) for t, i, y in order if y != label and 30 * -s <= 100 * -t <= 90 * -s][:10]
            want |= {(anchor, positive, n + 1, i, -s, t) for n, (i, t) in enumerate(near)}
    assert len(got) == len(want) and {tuple(r) for r in got} == want
    assert hard_negatives.hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def _hash(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _tree(hashes):
    """Top of a tree and each leaf's siblings on the way there."""
    paths, place = [[] for _ in hashes], list(range(len(hashes)))
    while len(hashes) > 1:
        for path, at in zip(paths, place):
            run = hashes[at // 3 * 3 : at // 3 * 3 + 3]
            path.append(("".join(run[: at % 3]), "".join(run[at % 3 + 1 :])))
        place = [at // 3 for at in place]
        hashes = [_hash("".join(hashes[i : i + 3])) for i in range(0, len(hashes), 3)]
    return hashes[0], paths


@pytest.mark.parametrize("count", [1, 2, 10, 130])
def test_manifest_equals_a_plain_tree(spark, count):
    texts = [ODD[i % len(ODD)] for i in range(count)]
    docs = _docs(spark, texts).withColumn("leaf", F.lit("mine"))
    trees = {}
    for r in docs.collect():
        fields = (r["doc_id"], r["source"], r["lang"], r["n_chars"], r["text"])
        leaf = _hash("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in fields))
        trees.setdefault(r["source"], []).append((r["doc_id"], leaf))
    sources = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    within = {s: _tree([leaf for _, leaf in trees[s]]) for s in sources}
    root, above = _tree([within[s][0] for s in sources])
    want = {}
    for source, rest in zip(sources, above):
        top, paths = within[source]
        want |= {i: (leaf, top, root, path + rest) for (i, leaf), path in zip(trees[source], paths)}
    proofs = merkle.document_proofs(docs, keep=["leaf"])
    checked = proofs.withColumn("same", merkle.folded_root(F.col("leaf"), F.col("path")) == F.col("root")).withColumn(
        "other", merkle.folded_root(F.sha2(F.lit("x"), 256), F.col("path")) == F.col("root")
    ).collect()
    assert {r["doc_id"]: (r["leaf"], r["subroot"], r["root"], [tuple(p) for p in r["path"]]) for r in checked} == want
    assert all(r["same"] and not r["other"] and r["kept"]["leaf"] == "mine" for r in checked)


def test_manifest_of_an_empty_table(spark):
    assert merkle.document_proofs(_docs(spark, [])).count() == 0


def test_dropping_duplicates_keeps_columns_of_any_name(spark):
    texts = ["one text of some words"] * 4 + ["one  text of some words", "quite another text here", None]
    docs = _docs(spark, texts)
    for name in ("extra_id", "gone_id", "gone_text", "component_id"):
        docs = docs.withColumn(name, F.lit("mine"))
    for left in (exact_dedup.drop_exact_duplicates(docs), simhash.drop_near_duplicates(docs)):
        assert left.columns == docs.columns
        assert {r["doc_id"] for r in left.collect()} in ({4, 5, 6}, {0, 5, 6})
