"""Word search, whitening and shards against brute force, on small tables with odd rows made up for the tests."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from quarry.llm import ranked_search, sharding, whitening

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def texts():
    rnd = np.random.default_rng(2)
    made = [" ".join(f"w{k}" for k in np.minimum(rnd.geometric(0.03, rnd.integers(1, 80)), 99)) for _ in range(300)]
    odd = [None, "", " .,;\n", "Émile É é W1-W2_w3", "\x7fw1\x00w2", "東京 w5 w5", "w7 " * 5000]
    return made + odd + made[:40] + ["w1 w2 w3"] * 60


@pytest.fixture(scope="module")
def docs(spark):
    """Repeated texts, a row without an id, and columns named like those that the operators add."""
    rows = [(i * 3, t, 1, "x", 2.0) for i, t in enumerate(texts())] + [(None, "w1 w2", 1, "x", 2.0)]
    return spark.createDataFrame(rows, "doc_id long, text string, shard int, slot string, score double").repartition(5)


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def best_documents(rows, queries, most):
    held = [(r.doc_id, Counter(terms(r.text))) for r in rows]
    n_docs, n_terms = sum(bool(c) for _, c in held), sum(c.total() for _, c in held)
    df = Counter(t for _, c in held for t in c)
    found = []
    for item, text in queries:
        scores = {}
        for doc_id, counts in held:
            m = 25 + (75 * counts.total() * n_docs) // n_terms
            scores[doc_id] = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * ((10**9 * counts[t]) // (1000 * counts[t] + 8 * m))
                for t in terms(text)
                if t in counts
            )
        ranked = sorted((-s, d) for d, s in scores.items() if s > 0 and d is not None)[:most]
        found += [(item, k + 1, d, -s) for k, (s, d) in enumerate(ranked)]
    return sorted(found)


def test_ranked_documents_equal_brute_force(spark, docs):
    queries = [(1, "w1 w2 w3 w3"), (2, "w50 w60 w70 nowhere"), (3, None), (4, "..."), (5, "É 東京 W7"), (6, " ".join(f"w{k}" for k in range(1, 90))), (1, "w1 w2 w3 w3")]
    items = spark.createDataFrame(queries, "item_id int, text string")
    got = sorted(tuple(r) for r in ranked_search.ranked_documents(docs, items, 7).collect())
    assert got == best_documents(docs.collect(), queries[:-1], 7)


def test_ranked_documents_of_nothing(docs, spark):
    items = spark.createDataFrame([(1, "w1")], "item_id long, text string")
    assert ranked_search.ranked_documents(docs.where("false"), items).count() == 0
    assert ranked_search.ranked_documents(docs, items.where("false")).count() == 0


def test_ldl_counts_and_eigenpairs():
    rnd = np.random.default_rng(3)
    for size in (1, 2, 7, 40):
        half = rnd.standard_normal((size, size))
        matrix = half @ half.T
        values = np.linalg.eigvalsh(matrix)[::-1]
        for shift in [*(values + 1e-7), *(values - 1e-7), 0.0]:
            assert whitening.above(matrix, shift) == (values > shift).sum()
        found, vectors = whitening.leading_eigenpairs(matrix, 16)
        assert np.allclose(found, values[:16], rtol=1e-10, atol=1e-12 * values[0])
        assert np.allclose(matrix @ vectors.T, vectors.T * found, atol=1e-11 * values[0])
    found, vectors = whitening.leading_eigenpairs(np.diag([2.0, 2.0, 1.0, 0.0]), 16)  # equal and absent variances
    assert len(found) == 3 and np.allclose(found, [2.0, 2.0, 1.0]) and np.allclose(vectors @ vectors.T, np.eye(3))


def test_whitened_vectors(spark):
    rnd = np.random.default_rng(4)
    vectors = (rnd.standard_normal((200, 5)) * [3, 2, 1, 0.5, 0]).tolist()
    unusable = [None, [], [1.0, None, 1.0, 1.0, 1.0], [math.nan] * 5, [math.inf, 0.0, 0.0, 0.0, 0.0], [1.0, 2.0]]
    rows = [(i, v, "n") for i, v in enumerate([*vectors, *unusable, *[vectors[0]] * 50])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, n string").repartition(4)
    got = whitening.whitened(table).orderBy("vec_id", "component").toPandas()
    assert len(got) == 250 * 4 and set(got["n"]) == {200} and got["identity_error"].max() < 1e-9
    x = np.floor(np.array(vectors) * 64).astype(int) + 1_000_000
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    want = ((x - x.mean(axis=0)) @ axes[:, ::-1] / np.sqrt(np.maximum(values[::-1], 1e-9)))[:, :4]
    own = got["whitened"].to_numpy().reshape(-1, 4)
    assert np.allclose(np.abs(own[:200]), np.abs(want), atol=1e-9) and (own[200:] == own[0]).all()
    assert got["deviation"].tolist()[: 200 * 4 : 4] == ((200 * x - x.sum(axis=0)) ** 2).sum(axis=1).tolist()
    assert whitening.whitened(table.where("false")).count() == 0
    assert whitening.whitened(table.where("vec_id = 1")).count() == 0


def smallest(sizes, shards):
    """The smallest capacity, tried one by one."""
    capacity = max(sizes)
    while True:
        runs, left = 0, 0
        for size in sizes:
            if size > left:
                runs, left = runs + 1, capacity
            left -= size
        if runs <= shards:
            return capacity
        capacity += 1


@pytest.mark.parametrize("shards, cells", [(4, 1 << 13), (7, 1 << 13), (7, 64)])
def test_shards_are_as_small_as_their_order_allows(docs, shards, cells, monkeypatch):
    monkeypatch.setattr(sharding, "CELLS", cells)
    sizes = sharding.text_sizes(docs)
    got = sharding.sharded(sizes.withColumn("slot", sizes["size"]), ["key_a", "key_b"], shards=shards).collect()
    assert sorted(r.size for r in got) == sorted(len((r.text or "").encode()) + 16 for r in docs.collect())
    groups, by_shard = defaultdict(list), defaultdict(list)
    for r in got:
        groups[r.key_a, r.key_b].append(r)
        by_shard[r.shard].append(r)
    assert all(len({r.shard for r in group}) == 1 for group in groups.values())
    assert all(sorted(r.slot for r in shard) == list(range(len(shard))) for shard in by_shard.values())
    first = {key: min(-1 if r.doc_id is None else r.doc_id for r in group) for key, group in groups.items()}
    ordered = sorted(groups, key=lambda key: (first[key], key))
    in_order = [groups[key][0].shard for key in ordered]
    assert in_order == sorted(in_order) and max(in_order) < shards
    least = smallest([sum(r.size for r in groups[key]) for key in ordered], shards)
    largest = max(sum(r.size for r in shard) for shard in by_shard.values())
    total = sum(r.size for r in got)
    assert largest == least if cells > 64 else least <= largest <= least + total / cells


def test_shards_of_few_rows(docs):
    sizes = sharding.text_sizes(docs)
    assert sharding.sharded(sizes.where("false"), ["key_a", "key_b"]).count() == 0
    few = sharding.sharded(sizes.where("doc_id < 9"), ["key_a", "key_b"]).collect()
    assert len({r.shard for r in few}) == 3 and {r.slot for r in few} == {0}
