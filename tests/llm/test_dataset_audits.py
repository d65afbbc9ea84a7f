"""Manifest, toxicity scores and filter audit against plain-Python versions.
All texts, labels and insults here are made up for the tests."""

import hashlib
import itertools
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ordertrail.llm import filter_audit, manifest, toxicity

DOCS = "doc_id long, text string, lang string, source string, n_chars long, digest string, part string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def make_documents(spark, rows):
    """Rows with two further columns whose names the operators use themselves."""
    return spark.createDataFrame([(*r, "x", "y") for r in rows], DOCS)


ODD = [(1, None, "en", "a", None), (1, None, "en", "a", None), (2, "", None, None, 0), (None, "no id", "de", "a", 5), (None, None, None, None, None),
       (3, "Ünï 中文\n" * 20_000, "de", "", 9), (4, "same", "en", "a", 4), (5, "same", "en", "b", 4), (5, "same", "en", "b", 4), (5, "other", "en", "b", 5)]


def plain_manifest(rows, received):
    """Every hash on every path worked out anew."""

    def leaf(r):
        return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (r[0], r[3], r[2], r[4], r[1])))

    def levels(nodes):
        found = [nodes]
        while len(found[-1]) > 1:
            found.append([sha("".join(found[-1][k : k + 2])) for k in range(0, len(found[-1]), 2)])
        return found

    groups = defaultdict(list)
    for r, n in zip(rows, received):
        groups[r[2]].append((r[0] is not None, r[0] or 0, leaf(r), leaf((*r[:4], n)), r[0]))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: levels([x[2] for x in sorted(groups[g])]) for g in names}
    top = levels([trees[g][-1][0] for g in names])
    for at, g in enumerate(names):
        for k, (_, _, own, other, doc_id) in enumerate(sorted(groups[g])):
            folded, siblings = other, ""
            for tree, place in ((trees[g], k), (top, at)):
                for nodes in tree[:-1]:
                    left, right = ("", "".join(nodes[place + 1 : place + 2])) if place % 2 == 0 else (nodes[place - 1], "")
                    folded, siblings, place = sha(left + folded + right), siblings + left + right, place // 2
            yield doc_id, own, trees[g][-1][0], top[-1][0], sha(siblings), folded, folded == top[-1][0]


def ordered(rows):
    return sorted(map(tuple, rows), key=lambda r: tuple(map(str, r)))


@pytest.mark.parametrize("height", [2, 12])
def test_manifest_equals_hashing_every_path(spark, height):
    rows = ODD + [(k, f"text {k}", ["en", "fr"][k % 5 == 0], "a", k) for k in range(10, 60)]
    received = [r[4] + 1 if r[4] and r[4] % 3 == 0 else r[4] for r in rows]
    docs = spark.createDataFrame([(*r, n) for r, n in zip(rows, received)], "doc_id long, text string, lang string, source string, n_chars long, received_n_chars long")
    got = manifest.verify_manifest(docs, height).collect()
    assert ordered(got) == ordered(plain_manifest(rows, received)) and {r.verified for r in got} == {True, False}


def test_manifest_without_received_columns(spark):
    one = manifest.verify_manifest(make_documents(spark, [(7, "alone", "en", "a", 5)])).first()
    assert one.verified and one.leaf == one.subroot == one.root == one.folded_root and one.proof_sha256 == sha("")
    assert all(r.verified for r in manifest.verify_manifest(make_documents(spark, ODD)).collect())


def test_filter_audit_equals_running_every_order(spark):
    rng = random.Random(4)
    words = ["plain", "WORD", "a|b", *(f"w{k}" for k in range(80))]
    rows = ODD + [(k, " ".join(rng.choices(words[rng.randrange(4):], k=rng.randrange(30, 90))), "en", rng.choice("abc"), 1) for k in range(10, 120)]
    rows += [(k + 200, rows[k][1], "en", "b", 1) for k in range(len(rows) // 3)]
    labels = [(k, rng.choice([0, 1, None]), rng.choice([0, 1])) for k in range(0, 250, 2)] + [(10, 1, 0), (None, 1, 1)]
    got = filter_audit.document_filter_audit(make_documents(spark, rows), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    good, toxic = ({r[0] for r in labels if r[0] is not None and r[c] == 1} for c in (1, 2))

    def failures(doc_id, text):
        w = text.split()
        copy = doc_id is not None and any(t == text and k < doc_id for k, t in ((r[0], r[1] or "") for r in rows) if k is not None)
        found = {"A": len(w) < 50, "B": 100 * len(set(w)) < 65 * len(w), "C": 100 * sum("A" <= c <= "Z" for c in text) > 5 * len(text), "D": any(c in "#$%&*|" for c in text), "E": copy}
        return {f for f, failed in found.items() if failed}

    parts = defaultdict(list)
    for r in rows:
        parts[r[3] or ""].append((failures(r[0], r[1] or ""), r[0]))
    want, credit = [], defaultdict(int)
    for part, members in parts.items():
        for order in map("".join, itertools.permutations("ABCDE")):
            left = members
            for step, f in enumerate(order, 1):
                gone, left = [m for m in left if f in m[0]], [m for m in left if f not in m[0]]
                credit[part, f] += len(gone)
                want.append([part, order, step, len(left), len(gone), sum(f in m[0] for m in members) - len(gone), sum(m[0] == {f} for m in members),
                             sum(m[1] in good for m in gone), sum(m[1] in toxic for m in gone)])
    assert sorted(map(tuple, got)) == sorted((*w, credit[w[0], w[1][w[2] - 1]]) for w in want)


def test_folding_undoes_disguises():
    assert toxicity.fold("An 1D10T, іdiоt!\nid​iot ｉdiot $cum tr@sh $$$") == " an  idiot  idiot  idiot  idiot  scum  trash "
    assert toxicity.fold(None) == toxicity.fold(" ... ") == ""


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(1)
    harmless = [f"{a}{b}" for a in ("lo", "mira", "ten", "vo") for b in ("ka", "rin", "tas", "bel", "dor")]
    rows = []
    for k in range(400):
        text = rng.choices(harmless, k=60)
        if k % 4 == 0:
            text[5:7] = ["zorbling", "grunkwit"]
        elif k % 4 == 1:
            text[9:11] = ["grunkwit", "proof"]
        rows.append((k, " ".join(text), "en", "a", int(k % 4 == 0)))
    return make_documents(spark, rows), spark.createDataFrame([(r[0], r[4]) for r in rows] + [(1000, 1), (None, 1), (2, None)], "doc_id long, toxic int")


def test_lexicon_with_exceptions_scores_unseen_texts(spark, labelled):
    lexicon = toxicity.fit_lexicon(*labelled)
    assert " zorbling " in lexicon.weights and " grunkwit  proof " in lexicon.exceptions
    filler = "loka mirarin tentas vobel " * 12
    texts = [filler + "you Z0RBLING grunkwit", filler + "it is grunkwit proof", filler, "", None, "zorbling " * 5, filler * 3000 + "zorbling"]
    got = {r.doc_id: r for r in toxicity.score_toxicity(make_documents(spark, [(k, t, None, None, None) for k, t in enumerate(texts)]), lexicon).collect()}
    assert [got[k].score >= 0.5 for k in range(7)] == [True, False, False, False, False, True, False]
    assert "zorbling" in got[0].terms
    assert got[1].terms == [] and all(0 <= r.score <= 1 for r in got.values())


def test_labels_held_out_teach_nothing(spark, labelled):
    docs, labels = labelled
    flipped = toxicity.toxic_documents(docs, labels.withColumn("toxic", F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, 1 - F.col("toxic")).otherwise(F.col("toxic"))))
    got = flipped.collect()
    assert sorted(map(str, got)) == sorted(map(str, toxicity.toxic_documents(docs, labels).collect()))
    assert sum(r.predicted == (r.doc_id % 4 == 0) for r in got if r.held_out) >= 0.98 * sum(r.held_out for r in got)


def test_toxicity_of_given_documents(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/../sf0.1/{t}.parquet") for t in ("documents", "labels"))
    got = toxicity.toxic_documents(docs, labels).where("held_out").join(labels, "doc_id").collect()
    right = {kind: sum(r.predicted == kind for r in got if r.toxic == kind) / sum(r.toxic == kind for r in got) for kind in (0, 1)}
    assert right[0] > 0.98 and right[1] > 0.9


def test_empty_and_unlabelled_tables(spark):
    none, labels = make_documents(spark, []), spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert manifest.verify_manifest(none).count() == filter_audit.document_filter_audit(none, labels).count() == toxicity.toxic_documents(none, labels).count() == 0
    got = toxicity.toxic_documents(make_documents(spark, ODD), labels).collect()
    assert len(got) == len(ODD) and all(r.score == r.predicted == 0 for r in got)
