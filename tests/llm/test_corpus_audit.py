"""Filter audit, fingerprint classes and whitening against plain versions. All texts are made up."""

import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from sparklytics.llm import queries
from sparklytics.llm.filter_audit import audit_filters
from sparklytics.llm.simhash import close_pairs, fingerprint, fingerprint_classes
from sparklytics.llm.whitening import BLOCK_ROWS, whiten

BLANKS = re.compile(r"[\x20\x09-\x0D]+")
# Columns of the operators' own, which tables may have too.
CLASHING = {"id": 1, "part": "x", "hash": 2, "n": 3, "failed": 4, "first": 5, "fingerprint": 6,
            "component_id": 7, "position": 8, "whitened": 9, "vector": 10}


def with_clashes(df):
    return df.select("*", *[F.lit(v).alias(k) for k, v in CLASHING.items() if k not in df.columns])


def prose(r, n):
    return " ".join("".join(r.choices("abcdefg", k=4)) for _ in range(n))


def words_of(text):
    return [w for w in BLANKS.split(text or "") if w]


def audit_rows():
    r = random.Random(5)
    texts = [prose(r, n) for n in (20, 49, 50, 60, 80)] + ["AB CD " * 30, "a # b " * 40, "É É", "",
                                                            "\x0b\x1ca\x85b ", "x" * 300_000]
    rows = [(i, r.choice(texts), r.choice(["s", "t", None, ""])) for i in range(120)]
    return rows + rows[:5] + [(7, texts[0], "s"), (7, texts[1], "s"), (None, texts[0], "s"),
                              (None, texts[0], "s"), (200, None, "t"), (201, None, None)]


def test_audit_equals_running_the_filters(spark):
    rows = audit_rows()
    labels = [(i, i % 2, int(i % 5 == 0)) for i in range(0, 120, 2)] + [(4, None, 1), (None, 1, 1)]
    smallest = {}
    for i, text, _ in rows:
        if i is not None:
            smallest[text or ""] = min(i, smallest.get(text or "", i))

    def failed(i, text):
        words, text = words_of(text), text or ""
        return "".join(name for name, fails in {
            "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": re.search(r"[#$%&*|]", text), "E": i is not None and smallest[text] < i,
        }.items() if fails)

    good = {i for i, quality, _ in labels if quality == 1 and i is not None}
    toxic = {i for i, _, t in labels if t == 1 and i is not None}
    docs = [(part or "", failed(i, text), i) for i, text, part in rows]
    expected, removed_by = {}, Counter()
    for part in {d[0] for d in docs}:
        for order in permutations("ABCDE"):
            left = [d for d in docs if d[0] == part]
            for step, name in enumerate(order, 1):
                hit = [d for d in left if name in d[1]]
                left = [d for d in left if name not in d[1]]
                fails = [d for d in docs if d[0] == part and name in d[1]]
                removed_by[part, name] += len(hit)
                expected[part, "".join(order), step] = (
                    len(left), len(hit), len(fails) - len(hit), sum(d[1] == name for d in fails),
                    sum(d[2] in good for d in hit), sum(d[2] in toxic for d in hit))
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = audit_filters(with_clashes(df), spark.createDataFrame(
        labels, "doc_id long, quality int, toxic int")).collect()
    assert {tuple(r[:3]): tuple(r[3:9]) for r in found} == expected
    assert all(r.shapley == removed_by[r.part, r.filter_order[r.step - 1]] for r in found)
    assert len(found) == len(expected)


def test_audit_of_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert audit_filters(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int")).isEmpty()


def plain_fingerprint(text):
    words = BLANKS.split(re.sub("[A-Z]", lambda m: m[0].lower(), text or "").strip("\t\n\x0b\x0c\r "))
    if words == [""]:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint(monkeypatch):
    monkeypatch.setattr("sparklytics.llm.simhash.HASHES_AT_ONCE", 7)
    r = random.Random(1)
    for text in ["", " \n", "One", "one TWO", "É a\x0bb\x85c", "a b c", *[prose(r, n) for n in range(4, 40)]]:
        assert fingerprint(text) % (1 << 64) == plain_fingerprint(text)


def classes_of(prints):
    """Smallest linked member for each print, by comparing all pairs."""
    root = {p: p for p in prints}

    def top(p):
        while root[p] != p:
            p = root[p]
        return p

    for a in prints:
        for b in prints:
            if a < b and (a ^ b).bit_count() <= 2:
                a_top, b_top = sorted((top(a), top(b)))
                root[b_top] = a_top
    return {p: top(p) for p in prints}


@pytest.mark.parametrize("crowded", [1, 3, 1000])
def test_close_pairs_link_what_all_pairs_link(spark, crowded):
    r = random.Random(2)
    prints = {0, (1 << 64) - 1, 1 << 63, (1 << 63) - 1}
    for _ in range(25):
        near = r.getrandbits(64)
        for _ in range(8):
            prints.add(near)
            for bit in r.sample(range(64), r.choice([1, 2, 3])):
                near ^= 1 << bit
    signed = spark.createDataFrame([(p - (1 << 64) if p >> 63 else p,) for p in prints], "fingerprint long")
    pairs = [(a % (1 << 64), b % (1 << 64)) for a, b in close_pairs(signed, crowded).collect()]
    assert pairs and all(a != b and (a ^ b).bit_count() <= 2 for a, b in pairs)
    linked = {p: {p} for p in prints}
    for a, b in pairs:
        if linked[a] is not linked[b]:
            linked[a] |= linked[b]
            for p in linked[b]:
                linked[p] = linked[a]
    assert {p: min(linked[p]) for p in prints} == classes_of(prints)


def test_fingerprint_classes(spark):
    r = random.Random(3)
    texts = [prose(r, n) for n in (5, 300, 400)]
    for base in texts[1:3]:
        for _ in range(12):
            words = base.split()
            words[r.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
    texts += ["", None, " ", texts[1].upper(), texts[1], "x" * 200_000]
    rows = [(i + 3, t) for i, t in enumerate(texts)] + [(3, texts[0]), (None, texts[1]), (None, "alone")]
    r.shuffle(rows)
    prints = {t: plain_fingerprint(t) for _, t in rows}
    classes = classes_of(set(prints.values()))
    first = {}
    for i, t in rows:
        if i is not None:
            c = classes[prints[t]]
            first[c] = min(i, first.get(c, i))
    df = with_clashes(spark.createDataFrame(rows, "doc_id long, text string"))
    found = [(i, f % (1 << 64), c) for i, f, c in fingerprint_classes(df).collect()]
    assert Counter(found) == Counter((i, prints[t], first.get(classes[prints[t]])) for i, t in rows)
    assert len(set(first.values())) < len(set(prints.values()))
    assert fingerprint_classes(df.limit(0)).isEmpty()


@pytest.mark.parametrize("rows", [40, 5 * BLOCK_ROWS - 3])
def test_whitening(spark, rows):
    random_numbers = np.random.default_rng(4)
    values = (random_numbers.normal(size=(rows, 4)) @ random_numbers.normal(size=(4, 6)) * 50
              ).astype("i8") + 1_000_000
    values[:, 3] = 1_000_007  # no variance
    df = with_clashes(spark.createDataFrame(
        [(v,) for v in values.tolist()] + [(values[0].tolist(),)] * 9 + [(None,), ([1],)], "point array<long>"))
    found, fitted = whiten(df, "point", 3)
    different = np.unique(values, axis=0)
    n = len(different)
    centred = different - different.mean(axis=0)
    variances, axes = np.linalg.eigh(centred.T @ centred / n)
    assert fitted.n == n and fitted.sums == different.sum(axis=0).tolist()
    assert np.allclose(fitted.variances, variances[::-1][:3])
    assert np.allclose(fitted.explained, variances[::-1][:3] / variances.sum())
    assert fitted.identity_error < 1e-9
    got = sorted((tuple(r.point), tuple(r.whitened)) for r in found.collect())
    assert [g[0] for g in got] == [tuple(v) for v in different.tolist()]
    expected = centred @ axes[:, ::-1][:, :3] / np.sqrt(variances[::-1][:3])
    assert np.allclose(np.abs([g[1] for g in got]), np.abs(expected), atol=1e-8)


@pytest.mark.parametrize("rows", [[], [(None,)], [([3.0, 4.0],)], [([3.0, 4.0],), ([3.0, 4.0],)], [([],)]])
def test_whitening_without_variance(spark, rows):
    found, fitted = whiten(spark.createDataFrame(rows, "point array<double>"), "point")
    assert found.isEmpty() and fitted is None


def test_embeddings_with_missing_entries(spark, tmp_path):
    r = np.random.default_rng(6)
    good = [(i, [float(x) for x in r.normal(size=4)]) for i in range(30)]
    bad = [(50, None), (51, [1.0, None, 0.0, 0.0]), (52, [float("nan")] * 4), (53, [float("-inf")] * 4)]
    (spark.createDataFrame(good + bad + good[:2], "vec_id long, embedding array<float>")
     .write.parquet(str(tmp_path / "embeddings.parquet")))
    found = queries.whitened_embeddings(spark, str(tmp_path)).collect()
    assert Counter(row.vec_id for row in found) == Counter({i: 8 if i < 2 else 4 for i in range(30)})
    x = {i: [int(np.floor(np.float64(np.float32(c)) * 64)) + 1_000_000 for c in v] for i, v in good}
    sums = [sum(column) for column in zip(*x.values())]
    assert all(row.n == 30 and row.deviation == sum((30 * c - s) ** 2 for c, s in zip(x[row.vec_id], sums))
               for row in found)
