"""Embeddings in near-duplicate components, periodic runs and the trie of conversations,
each against a plain computation by definition."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from brasa.llm import conversation_trie, periodic_runs, vector_duplicates


def _components(linked: np.ndarray) -> list[int]:
    head = list(range(len(linked)))
    for i in range(len(linked)):
        todo = [i] if head[i] == i else []
        while todo:
            for j in np.flatnonzero(linked[todo.pop()]):
                if head[j] > i:
                    head[j] = i
                    todo.append(int(j))
    return head


def test_links_of_vectors_equal_those_of_all_pairs(spark):
    rng = np.random.default_rng(5)  # made up: loose vectors, chains, a dense group and copies
    near = lambda m, by: m + by * rng.normal(size=m.shape) / m.shape[1] ** 0.5 * np.linalg.norm(m, axis=1, keepdims=True)
    loose = rng.normal(size=(3500, 32))
    chain = [loose[:1]]
    for _ in range(20):
        chain.append(near(chain[-1], 0.35))
    m = np.concatenate([loose, near(loose[:900], 0.3), near(loose[:300], 0.45), *chain, near(np.repeat(loose[7:8], 2300, 0), 0.28),
                        np.repeat(loose[9:10] * 3, 40, 0)])
    m = m[rng.permutation(len(m))]
    odd = [None, [], [0.0] * 32, [None] + [1.0] * 31, [float("nan")] * 32, [float("inf")] * 32, [1.0, 1.0], [2.0, 2.0]]
    rows = [(i, v, 1, 2) for i, v in enumerate([*m.tolist(), *odd])]
    df = spark.createDataFrame([*rows, rows[5]], "vec_id long, embedding array<double>, node int, leaf int")
    got = vector_duplicates.similar_vectors(df).toPandas().sort_values(["vec_id", "kept"]).reset_index(drop=True)

    unit = m / np.linalg.norm(m, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    want = linked.sum(1) + linked[:, 5]
    want[5] += 1  # row 5 stands in the table twice
    got = got.drop(index=got.index[(got.vec_id == 5)][0]).reset_index(drop=True)
    missed = want.sum() - got.n_links[:len(m)].sum()
    assert (got.n_links[:len(m)] <= want).all() and missed <= 0.001 * want.sum()
    assert (got.component_id[:len(m)] == _components(linked)).mean() > 0.999
    assert got.n_links[len(m):].tolist() == [0] * 6 + [1, 1] and got.component_id.iloc[-1] == len(m) + 6
    assert vector_duplicates.similar_vectors(df.limit(0)).count() == 0


def _runs(words: list[str]) -> list[tuple[int, int, int]]:
    """By definition: every longest stretch with a period that is its smallest."""
    n, found = len(words), []
    for q in range(1, n // 3 + 1):
        same = [words[i] == words[i + q] for i in range(n - q)] + [False]
        start = 0
        for i, equal in enumerate(same):
            if not equal:
                length = i - start + q
                if length >= max(24, 3 * q) and not any(
                        words[start:start + length - r] == words[start + r:start + length] for r in range(1, q)):
                    found.append((start, length, q))
                start = i + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_equal_the_definition(spark):
    pick = random.Random(3)
    texts: list[str | None] = [None, "", " \t\n", "a " * 23, "a " * 24, "x y " * 30, "w " * 100_000]
    for _ in range(300):  # made up: passages of few different words, over and over
        words: list[str] = []
        while len(words) < pick.randrange(20, 150):
            passage = [str(pick.randrange(pick.choice([1, 2, 3, 9]))) for _ in range(pick.randrange(1, 12))]
            words += passage * pick.randrange(1, 9) + words[-pick.randrange(40):]
        texts.append(pick.choice([" ", "\n", " \t"]).join(words))
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, runs int")
    got = {r.doc_id: r for r in periodic_runs.find_runs(docs).collect()}
    digests = {r.doc_id: r for r in periodic_runs.run_digests(docs).collect()}
    seen = 0
    for i, text in enumerate(texts):
        words = [w.decode() for w in (text or "").encode().split()]
        runs = _runs(words) if len(words) < 1000 else [(0, len(words), 1)]
        seen += len(runs)
        gone = {j for a, n, q in runs for j in range(a + q, a + n)}
        left = " ".join(w for j, w in enumerate(words) if j not in gone)
        assert [tuple(r) for r in got[i].periodic.runs] == runs
        assert (got[i].periodic.words, got[i].periodic.collapsed, got[i].runs) == (len(words), left, 0)
        best = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=(None,) * 3)
        listed = "".join(f"{a},{n},{q}\n" for a, n, q in runs)
        assert tuple(digests[i])[1:] == (len(runs), *best, best[1] and best[1] * 1000 // best[2],
                                         hashlib.sha256(listed.encode()).hexdigest(), hashlib.sha256(left.encode()).hexdigest())
    assert seen > 300 and periodic_runs.find_runs(docs.limit(0)).count() == 0


def _trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """By definition: the members of every prefix, then sums over the nodes below."""
    members, ends, below = defaultdict(list), defaultdict(list), defaultdict(list)
    for c, turns in conversations.items():
        ends[tuple(turns)].append(c)
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    for node in members:
        for d in range(len(node) + 1):
            below[node[:d]].append(node)
    leaves = {n for n in members if len(below[n]) == 1}
    cost = {n: (len(members[n]) - 1) * len(n[-1][1].encode()) if n else 0 for n in members}
    return sorted(((min(members[n]), len(n), min(members[n[:-1]]) if n else None, len(members[n]),
                    sum(len(m) == len(n) + 1 for m in below[n]), sum(m in leaves for m in below[n]), sum(cost[m] for m in below[n]),
                    hashlib.sha256(",".join(map(str, sorted(ends[n]))).encode()).hexdigest()) for n in members), key=str)


@pytest.mark.parametrize("range_rows", [20_000, 12])
def test_trie_equals_the_definition(spark, monkeypatch, range_rows):
    monkeypatch.setattr(conversation_trie, "RANGE_ROWS", range_rows)
    monkeypatch.setattr(conversation_trie, "ID_CHUNK", 7)
    pick = random.Random(9)  # made up turns; a third of all conversations are the same
    turn = lambda: (pick.choice(["user", "assistant", ""]), pick.choice(["é", "", "b" * 9, "yes"]))
    said = {c: [turn() for _ in range(pick.randrange(7))] for c in range(-20, 200)}
    said |= {c: [("user", "hello"), ("assistant", "hi")] for c in range(200, 320)}
    said[400] = [("user", "on and on")] * 300
    df = spark.createDataFrame(list(said.items()), "conv_id long, turns array<struct<role:string,text:string>>")
    assert sorted(map(tuple, conversation_trie.prefix_trie(df).collect()), key=str) == _trie(said)
    assert conversation_trie.prefix_trie(df.limit(0)).count() == 0


def test_turns_are_gathered_in_order_and_without_nulls(spark):
    rows = [(1, 2, "b", "x"), (1, None, None, None), (1, 0, "a", None), (1, 2, "a", "x"), (2, 1, "a", "y"), (2, 1, "a", "y")]
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    got = {r.conv_id: [tuple(t) for t in r.turns] for r in conversation_trie.gathered_turns(df).collect()}
    assert got == {1: [("", ""), ("a", ""), ("a", "x"), ("b", "x")], 2: [("a", "y"), ("a", "y")]}
