"""The jobs over whole tables, each column against a plain computation by definition."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from brasa.llm import (exact_dedup, line_dedup, mixing, near_duplicates, packing, secret_scan, toxicity, vector_duplicates,
                       vector_search)

from .test_corpus import _gone

ID, TEXT, SOURCE = 0, 1, 3


@pytest.fixture(scope="module")
def rows():
    """Made up: toxic words, secrets, copies, near copies, shared passages, odd texts and a repeated row."""
    pick = random.Random(21)
    words = ["".join(pick.choice("abdklmortu") for _ in range(7)) for _ in range(2000)]
    said = lambda n: " ".join(pick.choice(words) for _ in range(n))
    texts: list[str | None] = []
    for i in range(500):
        text = said(pick.randrange(20, 120))
        texts.append(f"{text} {'grob fies gemein ' * 3}{said(9)}" if i % 4 == 0 else text)
    passage = said(55)
    texts += [f"{said(8)}\n{passage}\n{said(8)}" for _ in range(5)] + [f"{said(30)} and\n{said(30)}"] * 3
    texts += texts[1:9] + [t.replace(" ", "\t\n", 1) for t in texts[11:15]] + [f"{t} more" for t in texts[21:30]]
    texts += [None, "", " \t\n", said(30_000), 'é token="abcdef12" AKIA' + "A1" * 8 + " " + "0f" * 20 + " secret=" + "ab" * 16]
    made = [(i, t, "en", pick.choice(["b", "a", "é", None]), len(t or "")) for i, t in enumerate(texts)]
    return made + made[17:18]


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(6)
    m = np.repeat(rng.normal(size=(60, 16)), 8, axis=0)
    m += 0.25 * rng.normal(size=m.shape)
    m[40:70] = m[40]  # equal ones: ties go to the smaller id
    return m


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory, rows, vectors):
    path = str(tmp_path_factory.mktemp("tables"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.selectExpr("*", "1 AS row", "'x' AS size").write.parquet(f"{path}/documents.parquet")
    labels = [(r[ID], 1, int("grob" in (r[TEXT] or ""))) for r in rows[:-1]]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    odd = [None, [0.0] * 16, [None] * 16, [float("nan")] * 16]
    spark.createDataFrame([(i, v) for i, v in enumerate([*vectors.tolist(), *odd])], "vec_id long, embedding array<double>").write.parquet(
        f"{path}/embeddings.parquet")
    return path


def _components(linked: list[list[int]]) -> list[int]:
    head = list(range(len(linked)))
    for i in range(len(linked)):
        todo = [i] if head[i] == i else []
        while todo:
            for j in linked[todo.pop()]:
                if head[j] > i:
                    head[j] = i
                    todo.append(j)
    return head


def test_secrets(spark, folder, rows):
    patterns = {"assign": r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]{8,})""",
                "access": "AKIA[A-Z0-9]{12,}", "hex": "[0-9a-f]{32,}"}
    found = {r.doc_id: r for r in secret_scan.secret_report(spark, folder).collect()}
    for r in rows:
        spans = sorted((m.start(), list(patterns).index(kind), m.end(), kind)
                       for kind, p in patterns.items() for m in re.finditer(p, r[TEXT] or ""))
        listed = ",".join(f"{kind}:{a}:{b}" for a, _, b, kind in spans)
        got, kinds = found[r[ID]], Counter(s[3] for s in spans)
        assert (got.n_assign, got.n_access, got.n_hex) == tuple(kinds[k] for k in patterns)
        assert (got.base_sha256, got.spans) == (hashlib.sha256(listed.encode()).hexdigest(), listed)
    assert found[rows[-2][ID]].n_assign == 2 and found[rows[-2][ID]].n_hex == 2


def test_packed_pieces(spark, folder, rows):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = {r[ID]: np.array(tokenizer.encode(r[TEXT] or "", add_special_tokens=False).ids + [0], dtype="<u4") for r in rows}
    pieces, covered = packing.packed_documents(spark, folder).toPandas(), defaultdict(Counter)
    for p in pieces.itertuples():
        own = ids[p.doc_id]
        assert p.length > 0 and p.doc_tokens == len(own) and p.ids_crc32 == zlib.crc32(own[p.start:p.start + p.length].tobytes())
        covered[p.doc_id].update(range(p.start, p.start + p.length))
    times = Counter(r[ID] for r in rows)
    assert all(covered[i] == Counter({j: times[i] for j in range(len(own))}) for i, own in ids.items())
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum().tolist()[:-1]] and sequence.length.sum() <= 1024
    assert pieces.sequence_id.nunique() * 1024 <= 1.05 * pieces.length.sum()


def test_toxicity_learns_nothing_from_held_out_labels(spark, folder, rows, tmp_path):
    got = toxicity.document_toxicity(spark, folder).toPandas().sort_values(["doc_id", "score"])
    held_out = np.array([zlib.crc32(str(i).encode()) % 5 == 0 for i in got.doc_id])
    toxic = np.array(["grob" in (rows[i][TEXT] or "") for i in got.doc_id])
    assert len(got) == len(rows) and (got.held_out == held_out).all() and got.score.between(0, 1).all()
    assert (got.predicted == (got.score >= 0.5)).all() and (got.predicted == toxic)[held_out].mean() > 0.95

    spark.read.parquet(f"{folder}/documents.parquet").write.parquet(str(tmp_path / "documents.parquet"))
    spark.read.parquet(f"{folder}/labels.parquet").selectExpr(
        "doc_id", "quality", "if(crc32(cast(string(doc_id) AS binary)) % 5 = 0, 1 - toxic, toxic) AS toxic").write.parquet(
        str(tmp_path / "labels.parquet"))
    again = toxicity.document_toxicity(spark, str(tmp_path)).toPandas().sort_values(["doc_id", "score"])
    assert np.allclose(again.score, got.score)


def test_source_mix(spark, folder, rows):
    size = lambda r: len(re.findall(r"[^\x20\x09-\x0D]+", r[TEXT] or ""))
    total = Counter()
    for r in rows:
        total[r[SOURCE]] += size(r)
    weight = dict(zip(["a", "b", "é", None], [5, 2, 1, 5]))
    target, open_ = {}, set(weight)
    while True:
        left = 1.5 * sum(total.values()) - sum(target.values())
        shares = {s: left * weight[s] / sum(weight[o] for o in open_) for s in open_}
        above = {s for s in open_ if shares[s] > 2 * total[s]}
        if not above:
            break
        target |= {s: 2.0 * total[s] for s in above}
        open_ -= above
    target |= shares
    by_id, taken = {r[ID]: r for r in rows}, Counter()
    got = mixing.source_mix(spark, folder).collect()
    for g in got:
        r = by_id[g.doc_id]
        assert (g["size"], g.source_size) == (size(r), total[r[SOURCE]]) and g.target == pytest.approx(target[r[SOURCE]])
        assert 0 <= g.taken <= 2 * g["size"]
        taken[r[SOURCE]] += g.taken
    long_one = next(r[SOURCE] for r in rows if size(r) == 30_000)  # is taken whole or not at all
    assert len(got) == len(rows) and all(abs(taken[s] - target[s]) <= (15_000 if s == long_one else 0.03 * target[s] + 60) for s in target)


def test_exact_copies(spark, folder, rows):
    groups = defaultdict(list)
    for r in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", r[TEXT] or "")].append((-len(r[TEXT] or ""), r[ID]))
    want = []
    for plain, members in groups.items():
        members.sort()
        want += [(i, members[0][1], len(members), j == 0, hashlib.sha256(plain.encode()).hexdigest()) for j, (_, i) in enumerate(members)]
    assert sorted(map(tuple, exact_dedup.exact_copies(spark, folder).collect())) == sorted(want)


def test_similar_documents(spark, folder, rows):
    ordered = sorted(rows, key=lambda r: r[ID])
    spoken = [re.findall(r"\w+", (r[TEXT] or "").lower()) for r in ordered]
    sets = [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set() for w in spoken]
    linked = [[j for j, b in enumerate(sets) if i != j and a and len(a & b) >= 0.8 * len(a | b)] for i, a in enumerate(sets)]
    want = [(r[ID], ordered[c][ID], len(links)) for r, c, links in zip(ordered, _components(linked), linked)]
    got = near_duplicates.similar_documents(spark, folder).collect()
    assert sorted((g.doc_id, g.class_id, g.n_links) for g in got) == sorted(want)
    assert sum(g.kept for g in got) == len(set(_components(linked)))


def test_documents_without_repeats(spark, folder, rows):
    ordered = sorted(rows, key=lambda r: r[ID])
    gone = _gone([r[TEXT] for r in ordered], 50)
    want = [(r[ID], r[TEXT] and "\n".join(x for j, x in enumerate(r[TEXT].split("\n")) if j not in gone[i]), len(gone[i]))
            for i, r in enumerate(ordered)]
    got = line_dedup.documents_without_repeats(spark, folder).collect()
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str) and sum(w[2] for w in want) > 10


def test_nearest_vectors(spark, folder, vectors):
    got, hits = vector_search.nearest_vectors(spark, folder).toPandas(), 0
    queries = range(0, len(vectors), 20)
    for q in queries:
        scores = vectors @ vectors[q]
        scores[q] = -np.inf
        found = got[got.query_id == q].sort_values("rank")
        assert found["rank"].tolist() == list(range(1, 21)) and np.allclose(found.score, scores[found.vec_id], rtol=1e-12)
        assert [*zip(-found.score, found.vec_id)] == sorted(zip(-found.score, found.vec_id))
        hits += len(set(found.vec_id) & set(np.lexsort((np.arange(len(scores)), -scores.round(9)))[:20]))
    assert got.query_id.nunique() == len(queries) and hits >= 0.95 * 20 * len(queries)


def test_linked_embeddings(spark, folder, vectors):
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = [[j for j in np.flatnonzero(row >= 0.9).tolist() if j != i] for i, row in enumerate(unit @ unit.T)]
    want = [(i, len(links), c, i == c) for i, (links, c) in enumerate(zip(linked, _components(linked)))]
    want += [(i, 0, i, True) for i in range(len(vectors), len(vectors) + 4)]
    got = vector_duplicates.linked_embeddings(spark, folder).select("vec_id", "n_links", "component_id", "kept").collect()
    assert sorted(map(tuple, got)) == want
