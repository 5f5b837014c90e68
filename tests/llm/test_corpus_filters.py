"""Quality, duplicates, leaks, preferences and scores against plain versions. All texts are made up."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from sparklytics.llm import dart_minhash, decontamination, log_bilinear, preference_format, quality_rules
from sparklytics.llm.graph_classes import components
from sparklytics.llm.shingles import word_hashes
from sparklytics.llm.text_statistics import with_text_statistics

WORDS = [a + b for a in "bcdfgklmnprst" for b in ("a", "e", "io", "u")]
ALL_COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(r, n):
    return " ".join("".join(r.choices(WORDS, k=3)) for _ in range(n))


def changed(r, text, n):
    words = text.split(" ")
    for i in r.sample(range(len(words)), n):
        words[i] = "changed"
    return " ".join(words)


def shingle_set(text):
    words = text.split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


@pytest.fixture(scope="module")
def texts():
    """Exact and near copies, a chain of small changes, odd rows."""
    r = random.Random(3)
    base = [prose(r, r.randint(30, 200)) for _ in range(25)]
    out = base + base[:4] + [changed(r, t, r.randint(1, 6)) for t in base for _ in range(3)]
    chain = base[0]
    for _ in range(5):
        chain = changed(r, chain, 1)
        out.append(chain)
    return out + ["", " \n", "one two", "one two", None, "x" * 50_000]


def test_text_statistics(spark, texts):
    rows = texts + ["a b c d e a b c d e f", "\x0ba|b\n\na|b\n#", "A b É"]
    df = spark.createDataFrame([(i, t, 7) for i, t in enumerate(rows)], "doc_id int, text string, n_words int")
    for row in with_text_statistics(df).collect():
        text = row.text or ""
        for blank in "\x09\x0b\x0c\x0d":
            text = text.replace(blank, " ")
        lines = [line for line in text.split("\n") if line.strip(" ")]
        words = [w for w in text.replace("\n", " ").split(" ") if w]
        runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        count = Counter(runs)
        covered = {j for i, run in enumerate(runs) if count[run] > 1 for j in range(i, i + 5)}
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text),
            len(lines) - len(set(lines)), len(covered))


def test_quality_rules_find_junk(spark):
    r = random.Random(4)
    docs, labels = [], []
    for i in range(600):
        text = prose(r, 40)
        if i % 3 == 0:
            text = text.replace(" ", " ## " if i % 2 else "! ").upper()
        docs.append((i, text))
        labels.append((i, int(i % 3 > 0)))
    docs += [(600, None), (601, "too short"), (None, prose(r, 40))]
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    labels = spark.createDataFrame(labels + [(None, 0), (5, None)], "doc_id long, quality int")
    rules = quality_rules.learn_quality_rules(docs, labels)
    kept = {row.doc_id for row in quality_rules.keep_good_documents(docs, rules).collect()}
    assert kept == {i for i in range(600) if i % 3} | {None}
    assert quality_rules.learn_quality_rules(docs, labels.limit(0)) == []


def test_signatures_estimate_weighted_similarity():
    r = np.random.default_rng(5)
    agreed, true = [], []
    for _ in range(40):
        elements = r.integers(0, 2**63, 60).astype("u8")
        a, b = r.uniform(0.1, 4, (2, 60))
        rows = dart_minhash.signatures([(elements, a), (elements[::-1], b[::-1])])
        agreed.append((rows[0] == rows[1]).mean())
        true.append(np.minimum(a, b).sum() / np.maximum(a, b).sum())
    assert np.mean(agreed) == pytest.approx(np.mean(true), abs=0.03)


def classes_by_all_pairs(texts):
    sets = [shingle_set(t or "") for t in texts]
    root = list(range(len(texts)))

    def find(i):
        return i if root[i] == i else find(root[i])
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and len(a & b) >= 0.8 * len(a | b):
                x, y = sorted((find(i), find(j)))
                root[y] = x
    return {i: find(i) for i in range(len(texts))}


def test_near_duplicate_classes(spark, texts):
    expected = classes_by_all_pairs(texts)
    df = spark.createDataFrame([*enumerate(texts), (None, texts[0])], "doc_id long, text string")
    got = {r.doc_id: r.class_id for r in dart_minhash.near_duplicate_classes(df).collect()}
    assert got == expected | {None: None}
    kept = dart_minhash.drop_near_duplicates(df.withColumn("id", F.lit(1)))
    assert {r.doc_id for r in kept.collect()} == {*expected.values(), None}
    assert dart_minhash.near_duplicate_classes(df.limit(0)).count() == 0


def test_one_row_of_each_class_stays(spark):
    r = random.Random(9)
    a, b = prose(r, 40), prose(r, 40)
    rows = [(5, a), (7, a), (5, b), (3, b), (3, b), (9, "x y"), (9, "x y"), (8, None), (None, a), (None, a)]
    for kind in ("int", "long"):
        df = spark.createDataFrame(rows, f"doc_id {kind}, text string")
        kept = sorted(map(tuple, dart_minhash.drop_near_duplicates(df).collect()), key=repr)
        assert kept == sorted([(5, a), (3, b), (9, "x y"), (8, None), (None, a), (None, a)], key=repr)


def test_loose_copies_of_one_text(spark):
    r = random.Random(5)
    base = prose(r, 120)
    texts = [base]
    for i in range(150):
        words = base.split(" ")
        for at in r.sample(range(120), i % 6):
            words[at] = f"x{r.randrange(1000)}"
        texts.append(" ".join(words))
    expected = classes_by_all_pairs(texts)
    assert 1 < len(set(expected.values())) < len(texts)
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = dart_minhash.near_duplicate_classes(df).collect()
    assert {r.doc_id: r.class_id for r in found} == expected


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7), (-5, 3)]
    got = {r.node: r.class_id for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: -5 for i in [-5, *range(41)]} | {100 + i: 100 for i in range(30)}


def test_benchmark_items_in_documents(spark):
    r = random.Random(6)
    items = [prose(r, n) for n in (5, 6, 8, 12, 20, 40, 44, 45, 90, 200)]
    short = {10: "just four words here", 11: "one"}
    docs = []
    for i, item in enumerate(items[:10]):
        docs += [f"{prose(r, 300)} {item} {prose(r, 50)}", item, prose(r, 60)]
        docs += [f"{prose(r, 20)} {changed(r, item, k)} {prose(r, 20)}" for k in (1, 2, 4)]
    docs += ["", None, "too short", f"{prose(r, 9)} just four words here {prose(r, 9)}", "just four\nwords here",
             "just four or words here", "one", "two one two"]
    want = {(d, i) for d, text in enumerate(docs) for i, item in enumerate(items)
            if len(shingle_set(item) & shingle_set(text or "")) >= 0.8 * len(shingle_set(item))}
    want |= {(d, i) for d, text in enumerate(docs) for i, item in short.items()
             if f" {item} " in f" {' '.join((text or '').split())} "}
    df = spark.createDataFrame([*enumerate(docs), (0, docs[0]), (None, docs[0])], "doc_id long, text string")
    benchmark = spark.createDataFrame([*enumerate(items), *short.items(), (12, ""), (13, None)],
                                      "item_id long, text string")
    got = decontamination.contaminated_documents(df, benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in got) == sorted(want)
    clean = {r.doc_id for r in decontamination.drop_contaminated(df, benchmark).collect()}
    assert clean == set(range(len(docs))) - {d for d, _ in want} | {None}
    assert decontamination.contaminated_documents(df, benchmark.limit(0)).count() == 0


def test_preference_pairs(spark):
    schema = "conv_id long, turn int, role string, text string"
    start = [(1, 0, "user", "q"), (1, 1, "assistant", "a")]
    chosen = start + [(1, 2, "user", "more"), (1, 3, "assistant", "good"), (2, 0, "user", None), (3, 0, "user", "x")]
    rejected = start + [(1, 2, "user", "more"), (1, 3, "assistant", "bad!!"), (2, 0, "user", ""), (4, 0, "user", "x")]
    got = {r.conv_id: r for r in preference_format.format_preferences(
        spark.createDataFrame(chosen, schema), spark.createDataFrame(rejected, schema)).collect()}
    assert set(got) == {1, 2}
    assert got[1].prompt == ("<|im_start|>user\nq<|im_end|>\n<|im_start|>assistant\na<|im_end|>\n"
                             "<|im_start|>user\nmore<|im_end|>\n")
    assert got[1].chosen == "<|im_start|>assistant\ngood<|im_end|>\n"
    trained = "".join(c for c, m in zip(got[1].rejected, got[1].rejected_mask, strict=True) if m == "1")
    assert trained == "bad!!<|im_end|>"
    assert (got[2].prompt_turns, got[2].chosen, got[2].rejected_mask) == (1, "", "")


def test_scores(spark, monkeypatch):
    monkeypatch.setattr(log_bilinear, "FREQUENT_SHARE", 270 / 16_000)  # about half of the words
    monkeypatch.setattr(log_bilinear, "TOKENS_AT_ONCE", 1000)
    r = random.Random(7)
    # Every second word follows from the one before it.
    texts = [" ".join(f"W{k} w{(k * 7) % 30}" for k in r.choices(range(30), k=60)) for _ in range(300)]
    rows = [*enumerate(texts), (300, None), (300, None), (None, "w1 new")]
    got = log_bilinear.score_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    learned = [t for i, t in rows if i is not None and zlib.crc32(str(i).encode()) % 10]
    counts = Counter(w for t in learned for w in [*(t or "").lower().split(), None])
    total, distinct = sum(counts.values()), len(counts)
    assert len(got) == 303
    for row in got:
        words = [*(dict(rows)[row.doc_id] or "").lower().split(), None]
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in words)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (
            len(words), sum(w in counts for w in words), total)
        assert row.base_score == pytest.approx(base)
    unseen = [r for r in got if r.held_out and r.doc_id is not None]
    assert sum(r.score for r in unseen) > 0.95 * sum(r.base_score for r in unseen)
    assert len({r.score for r in got if r.doc_id == 300}) == 1
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert log_bilinear.score_documents(empty).count() == 0


def test_sums_of_many_documents_share_a_row():
    tokens = np.zeros(30_000, log_bilinear.ADDED)
    tokens["row"], tokens["sums"] = np.arange(30_000) % 10_000 - 5000, [1, -2, -3]
    added = log_bilinear._add_up([tokens[:7000], tokens[7000:]])
    blocks, parts = log_bilinear._packed(added, added["row"] % 4)
    assert blocks.tolist() == [0, 1, 2, 3]
    read = np.concatenate([np.frombuffer(part, log_bilinear.ADDED) for part in parts])
    assert sorted(read["row"].tolist()) == list(range(-5000, 5000))
    assert (read["sums"] == [3, -6, -9]).all()


def test_words_of_a_group_are_normalised_and_learned():
    r = np.random.default_rng(3)
    model = log_bilinear.Model.start(np.arange(4, dtype="u8"), np.full(5, 0.2))
    model.inputs[:, :-1] *= 5
    # Context 0 is followed by word 10 and context 1 by word 11; word 12 comes after either.
    first = r.integers(0, 2, 3000)
    tokens = np.zeros(3008, log_bilinear.GROUPED)
    tokens["context"][:3000, 0], tokens["context"][:, 1] = first, 3
    tokens["key"][:3000] = np.where(r.random(3000) < 0.2, 12, 10 + first)
    tokens["key"][3000:], tokens["held"][3000:] = [10, 11, 12, 99] * 2, True
    tokens["context"][3004:, 0] = 1
    counts, base, logs = log_bilinear._score_group(model, tokens, 5000, 7)
    for context in (slice(3000, 3004), slice(3004, 3008)):
        assert (10 ** logs[context]).sum() == pytest.approx(1, abs=1e-4)
    assert 10 ** logs[3000] > 0.6 > 0.2 > 10 ** logs[3001] and 10 ** logs[3005] > 0.6
    assert counts[3003] == 0 and base[3003] == pytest.approx(math.log10(0.1 / 5000.8))


def test_short_texts_are_read_together():
    texts = ["A b\tc", "", " \n ", "\u00c9 \u2003x", "w" * 100_000 + " W", "z " * 70_000, "a"]
    keys, lengths = log_bilinear.token_keys(pa.array(texts))
    model = log_bilinear.Model.start(np.sort(keys[[0, 1, -1]]), np.full(6, 1 / 6))
    outcomes = model.outcomes(keys)
    starts = np.cumsum(lengths) - lengths
    contexts = model.contexts(outcomes, starts)
    assert lengths.tolist() == [4, 1, 1, 3, 3, 70_001, 2]
    for text, start, length in zip(texts, starts, lengths, strict=True):
        own = slice(start, start + length)
        folded = "".join(c.lower() if c < "\x80" else c for c in text)
        assert keys[own].tolist() == [*word_hashes(folded).tolist(), log_bilinear.END]
        assert (contexts[:, own] == model.contexts(outcomes[own])).all()


def test_model_is_normalised():
    model = log_bilinear.Model.start(np.array([3, 5, 9], "u8"), np.array([0.4, 0.3, 0.2, 0.1]))
    trainer = log_bilinear.Trainer(model, 0)
    tokens = np.tile(np.array([3, 5, 9, 7], "u8"), 500)
    outcomes = model.outcomes(tokens)
    before = model.log_probabilities(outcomes).sum()
    for _ in range(200):
        trainer.step(model.contexts(outcomes), outcomes)
    assert model.log_probabilities(outcomes).sum() > 0.3 * before
    last = [np.exp(model.log_probabilities(np.array([0, 1, k]))[-1] if k < 3 else 0) for k in range(3)]
    assert 0 < sum(last) <= 3


def test_every_repeated_word_is_predicted_from_context():
    r = np.random.default_rng(8)
    pairs = r.permutation(2000).reshape(-1, 2)
    tokens = pairs[r.integers(0, len(pairs), 40_000)].ravel().astype("u8")
    keys, counts = np.unique(tokens, return_counts=True)
    shares = counts / counts.sum() * 0.999
    model = log_bilinear.Model.start(keys, np.append(shares, 0.001))
    outcomes = model.outcomes(tokens)
    assert len(set(outcomes)) == len(keys) > 1900
    start = model.log_probabilities(outcomes)
    assert start == pytest.approx(np.log(shares[np.searchsorted(keys, tokens)]), abs=1e-3)
    trainer, contexts = log_bilinear.Trainer(model, 0), model.contexts(outcomes)
    for _ in range(10):
        for at in range(0, len(tokens), 2000):
            trainer.step(contexts[:, at:at + 2000], outcomes[at:at + 2000])
    # The second word of each pair follows from the first.
    assert model.log_probabilities(outcomes)[1::2].mean() > start[1::2].mean() + 1
    every = np.arange(len(keys) + 1)
    context = np.repeat(contexts[:, 1:2], len(every), axis=1)
    assert np.exp(model.log_probabilities(every, context)).sum() == pytest.approx(1, abs=1e-3)


def test_stages_keep_columns_and_survive_odd_tables(spark, texts, tmp_path):
    r = random.Random(8)
    rows = [(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts + [prose(r, 50)])]
    rows += [(None, prose(r, 30), None, None, None), rows[0]]
    benchmark = [(0, " ".join(texts[3].split(" ")[:20]))]
    spark.createDataFrame(rows, ALL_COLUMNS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(benchmark, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int") \
        .write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.createDataFrame(rows, ALL_COLUMNS)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0
        assert stage(spark, docs, str(tmp_path)).dtypes == docs.dtypes
    out = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert len(texts) in out and None in out and 3 not in out and len(out[len(texts)].token_ids) > 50
