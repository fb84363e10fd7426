"""Prefix trees and ranked search against brute-force versions, quality scores on held-out texts."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from palmwise.llm import lexical, passages, prefixes
from palmwise.llm.queries import opening_tree


@pytest.mark.parametrize("block_rows", [500_000, 5])
def test_prefix_tree_of_small_conversations(spark, block_rows):
    # Made-up turns: shared openings, copies, gaps, repeated rows, nulls.
    rng = random.Random(2)
    turns = [(c, t, "user" if t % 2 else "assistant", rng.choice("abé")) for c in range(60) for t in range(rng.randrange(1, 7))]
    turns += [(90, None, None, None), (90, 1, "user", "a"), (90, 1, "user", "a"), (91, 3, None, "a"), (91, 3, "user", None), (None, 0, "user", "a")]
    talks = defaultdict(list)
    for conv, turn, role, text in turns:
        if conv is not None:
            talks[conv].append((turn is not None, turn or 0, role is not None, role or "", text is not None, text or ""))
    whole = {conv: tuple((x[3], x[5]) for x in sorted(rows)) for conv, rows in talks.items()} | {99: ()}
    members, below = defaultdict(list), defaultdict(set)
    for conv, talk in sorted(whole.items()):
        for d in range(len(talk) + 1):
            members[talk[:d]].append(conv)
            if d:
                below[talk[: d - 1]].add(talk[:d])

    def subtree(node):
        yield node
        for child in below[node]:
            yield from subtree(child)

    expected = set()
    for node, convs in list(members.items()):
        tree = list(subtree(node))
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in tree if n)
        ends = ",".join(str(c) for c in convs if whole[c] == node)
        leaves = sum(not below[n] for n in tree)
        parent = members[node[:-1]][0] if node else None
        expected.add((convs[0], len(node), parent, len(convs), len(below[node]), leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    table = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string").withColumn("node_a", F.lit("x"))
    ids = spark.createDataFrame([(99,), (90,)], "conv_id long")
    if block_rows > 5:
        got = opening_tree(table, ids)
        assert opening_tree(table.limit(0)).collect() == []
    else:
        nodes, _ = prefixes.prefix_tree(table, ids, block_rows)
        got = nodes.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes")
        expected = {row[:7] for row in expected}
    assert sorted(map(tuple, got.collect()), key=str) == sorted(expected, key=str)


def test_node_table_gives_every_digest_its_own_slot():
    digests = np.random.default_rng(0).integers(0, 2**63, (5000, 2), np.uint64)
    table = prefixes.NodeTable(digests[:4000])
    assert sorted(table.slots(digests[:4000])) == list(range(4000))
    assert (table.slots(digests[4000:]) == -1).all()


@pytest.mark.parametrize(("block_postings", "whole"), [(500_000, 512), (300, 2), (300, 0)])
def test_search_ranks_like_scoring_every_document(spark, block_postings, whole):
    rng = random.Random(3)
    vocabulary = [*(f"w{i}" for i in range(50)), "É", "x_y", "Ab"]
    docs = [(i, " ".join(rng.choices(vocabulary, range(len(vocabulary), 0, -1), k=rng.randrange(1, 60)))) for i in range(150)]
    docs += [(500, docs[0][1]), (500, docs[0][1]), (501, None), (502, ""), (503, "-- ##"), (None, docs[1][1]), (504, "w1 " * 3000)]
    items = [(1, "w1 w2 w2 É"), (2, "w40, AB ab"), (3, None), (4, "unheard of"), (5, "w1"), (5, "w7 w8"), (1, "w1 w2 w2 É"), (6, "y")]

    def terms(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    held = [(doc, Counter(terms(text)), len(terms(text))) for doc, text in docs if terms(text)]
    total, df = sum(n for *_, n in held), Counter(t for _, c, _ in held for t in c)
    expected = []
    for item in {i for i, _ in items}:
        query = Counter(t for text in {text for i, text in items if i == item} for t in terms(text))
        scores = []
        for doc, counts, n in held:
            m = 100 - 25 + (25 * n * len(held)) // total
            score = sum(k * math.floor(1000 * math.log((2 * len(held) + 2) / (2 * df[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 12 * m)) for t, k in query.items() if counts[t])
            scores.append((-score, doc is not None, doc or 0, doc))
        expected += [(item, rank, row[3], -row[0]) for rank, row in enumerate(sorted(scores)[:7], 1) if row[0]]
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    queries = spark.createDataFrame(items, "item_id long, text string")
    got = lexical.best_documents(table, queries, 7, block_queries=4, block_postings=block_postings, whole=whole)
    assert sorted(map(tuple, got.collect())) == sorted(expected)
    assert lexical.best_documents(table.limit(0), queries).collect() == lexical.best_documents(table, queries.limit(0)).collect() == []


def test_one_bad_passage_is_found_in_held_out_texts(spark):
    rng = random.Random(5)

    def text(bad):
        parts = [" ".join(f"{rng.choice('aeiou')}{rng.choice('bdkt')}{rng.randrange(9)}" for _ in range(120)) for _ in range(6)]
        if bad:
            parts[rng.randrange(6)] = "buy now!!! " * 40
        return " ".join(parts)

    docs = spark.createDataFrame([(i, text(i % 4 == 0), 7) for i in range(400)] + [(400, None, 7), (401, "", 7)], "doc_id long, text string, score int")
    labels = docs.select("doc_id", (F.col("doc_id") % 4 != 0).cast("int").alias("quality"))
    labels = labels.union(spark.createDataFrame([(None, 1), (1, None), (7777, 0)], "doc_id long, quality int"))
    model = passages.fit_quality(docs.where("doc_id < 300"), labels)
    rows = passages.score_quality(docs, model).collect()
    assert all((r["score"] > 0.5) == (r["doc_id"] % 4 != 0) for r in rows if 300 <= r["doc_id"] < 400)
    assert rows[400]["score"] == rows[401]["score"] and 0 <= rows[400]["score"] <= 1
    assert passages.fit_quality(docs.limit(0), labels) is None
    assert passages.score_quality(docs.limit(1), None).first()["score"] == 0.5
    assert passages.score_quality(docs.limit(0), model).collect() == []


def test_network_follows_its_gradients():
    rng = np.random.default_rng(4)
    model = passages.PassageModel(hidden=5, gate=3)
    x, first, y = rng.normal(size=(9, passages.FEATURES)), np.array([0, 2, 3]), np.array([0.0, 1.0, 0.0])
    model.weights = {name: w.astype(float) for name, w in model.weights.items()}

    def loss():
        total = 0.0
        for rows, wanted in zip(np.split(x, first[1:]), y):
            h, _, _, attention = model.encode(rows)
            share = np.exp(attention) / np.exp(attention).sum()
            p = passages.sigmoid(share @ h @ model.weights["decide"][:-1] + model.weights["decide"][-1])
            total -= np.log(p if wanted else 1 - p) / len(y)
        return total

    for name, gradient in model.gradients(x, first, y).items():
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        model.weights[name][at] += 1e-5
        up = loss()
        model.weights[name][at] -= 2e-5
        assert abs((up - loss()) / 2e-5 - gradient[at]) < 1e-6
        model.weights[name][at] += 1e-5


def test_long_texts_are_scored_in_parts():
    model = passages.PassageModel()
    text = b"some words and others too " * 900
    assert abs(model.score(text, part=4 * passages.PASSAGE) - model.score(text)) < 1e-3
