"""Text jobs that compare documents: copies, repeated lines, near-duplicates, mixing,
vector search and the corpus pipeline."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from brasa import session
from brasa.llm import exact_dedup, line_dedup, mixing, near_duplicates, vector_search
from brasa.operators.components import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _text(pick: random.Random, words: int) -> str:
    return " ".join(f"w{pick.randrange(5000)}" for _ in range(words))


@pytest.fixture(scope="module")
def documents(spark):
    """Made up: copies, near copies, shared passages, nulls, empty and long texts."""
    pick = random.Random(5)
    base = [_text(pick, pick.randrange(5, 150)) for _ in range(40)]
    passage = _text(pick, 60)
    texts = base + base[:10] + [t.replace(" ", "\t", 2) for t in base[:5]] + [None, None, "", "  ", _text(pick, 20_000)]
    texts += [f"{t} {_text(pick, 1)}" for t in base[10:25]] + [f"{_text(pick, 9)}\n{passage}\n{_text(pick, 9)}" for _ in range(8)]
    rows = [(i if i != 3 else None, t, "en", pick.choice(["a", "b", "c", None]), len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[-2:], SCHEMA)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_exact_copies_equal_the_sql(spark, documents):
    clashing = documents.selectExpr("doc_id", "text", "1 AS row", "2 AS key", "3 AS sha", "4 AS id")
    got = exact_dedup.mark_exact_copies(clashing, bucket_rows=3)
    con = duckdb.connect()
    con.register("documents", documents.toPandas().astype({"doc_id": "Int64"}))
    assert _rows(got) == sorted(con.execute(exact_dedup.EXACT_COPIES_SQL).fetchall(), key=str)
    assert exact_dedup.mark_exact_copies(documents.limit(0)).count() == 0


def test_directory_splits_overfull_buckets():
    counts = {p: 3 for p in range(8)} | {9: 100}
    buckets = defaultdict(int)
    for prefix, bucket in exact_dedup.bucket_directory(counts, 4, 6):
        buckets[bucket] += counts[prefix]
    assert sum(buckets.values()) == 124 and sorted(buckets.values()) == [6, 6, 6, 6, 100]
    assert exact_dedup.bucket_directory({}, 4, 6) == []


def _gone(texts, least):
    """By definition: all runs of lines with enough words that came before."""
    seen, gone = set(), defaultdict(set)
    for row, text in enumerate(texts):
        lines = [(j, x.strip(" "), len(x.split())) for j, x in enumerate((text or "").split("\n")) if x.split()]
        for a in range(len(lines)):
            for b in range(a + 1, len(lines) + 1):
                run = tuple(x[1] for x in lines[a:b])
                if sum(x[2] for x in lines[a:b]) >= least:
                    if run in seen:
                        gone[row] |= {x[0] for x in lines[a:b]}
                    seen.add(run)
    return gone


@pytest.mark.parametrize("least", [8, 20])
def test_repeated_runs_of_lines_go(spark, least):
    pick = random.Random(6)
    common = [_text(pick, pick.choice([1, 2, 3, 5, 8])) for _ in range(9)]
    texts = ["\n".join(pick.choice([*common, " ", _text(pick, 2)]) for _ in range(pick.randrange(18))) for _ in range(90)]
    texts += [None, "", "\n", *texts[:9]]
    docs = spark.createDataFrame([(i, t, 0, 0) for i, t in enumerate(texts)], "doc_id long, text string, row int, gone int")
    got = {r.doc_id: r for r in line_dedup.drop_repeated_lines(docs, min_words=least).collect()}
    gone = _gone(texts, least)
    for i, text in enumerate(texts):
        want = text and "\n".join(x for j, x in enumerate(text.split("\n")) if j not in gone[i])
        assert (got[i].text, got[i].removed_lines) == (want, len(gone[i]))
    assert sum(map(len, gone.values())) > 0


def test_components_of_paths_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(200, 200)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert got == {**{i: 0 for i in range(41)}, **{100 + i: 100 for i in range(30)}}


def test_links_equal_those_of_all_pairs(spark, documents, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 300)  # so that groups are split
    texts = documents.toPandas()
    sets = []
    for text in texts.text:
        words = (text or "").lower().split()
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    linked = [[i != j and bool(a) and len(a & b) >= 0.8 * len(a | b) for j, b in enumerate(sets)] for i, a in enumerate(sets)]
    numbered = documents.withColumn("row", near_duplicates.F.monotonically_increasing_id())
    got = near_duplicates.near_duplicate_classes(numbered).toPandas().sort_values("row")
    assert got.n_links.tolist() == [sum(x) for x in linked]
    assert got.kept.sum() == len(got[["class_id"]].assign(alone=got.row.where(got.n_links == 0)).drop_duplicates())


def test_only_texts_to_compare_are_moved(spark, capsys):
    rows = spark.range(70_000).union(spark.range(2 ** 33, 2 ** 33 + 40_000))
    texts = rows.select(F.col("id").alias("row"), F.concat(F.lit("text "), "id").alias("text"))
    tasks = rows.where("id % 7 = 0 OR id IN (1, 32767, 32768, 32769, 8589934592)").select(F.col("id").alias("node"))
    with session.session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):  # as with very many tasks
        named = near_duplicates._named_texts(texts, tasks)
        named.explain()
        assert "Exchange hashpartitioning(row" not in capsys.readouterr().out
        wanted = texts.join(tasks, F.col("row") == F.col("node"), "left_semi")
        assert _rows(named) == _rows(wanted) and named.count() > 15_000


def test_many_short_similar_texts_are_verified_in_small_blocks(spark, monkeypatch):
    verify = near_duplicates._verify

    def bounded(group, depth):
        assert len(group["node"]) <= 5_000
        return verify(group, depth)

    monkeypatch.setattr(near_duplicates, "_verify", bounded)
    words = " ".join(f"w{i}" for i in range(19))  # made up: a template that ends in a number
    docs = spark.range(8_000).selectExpr("id AS row", "id AS doc_id", f"concat('{words} ', id) AS text")
    got = near_duplicates.near_duplicate_classes(docs).toPandas()
    assert (got.n_links == 7_999).all() and (got.class_id == 0).all() and got.kept.sum() == 1


def test_shared_boilerplate_joins_no_texts(spark, monkeypatch):
    pick = random.Random(8)
    site = _text(pick, 60)  # made up: pages that share 60 of 100 words, two of them also the rest
    texts = [f"{site} {_text(pick, 40)}" for _ in range(1_500)]
    texts += [f"{texts[0]} more", f"{texts[7]} more words"]
    docs = spark.createDataFrame([(i, i, t) for i, t in enumerate(texts)], "row long, doc_id long, text string")

    def none_of_them(group, depth):
        assert len(group["node"]) <= 20
        return verify(group, depth)

    verify = near_duplicates._verify
    monkeypatch.setattr(near_duplicates, "_verify", none_of_them)
    got = near_duplicates.near_duplicate_classes(docs).where("n_links > 0").toPandas()
    assert sorted(zip(got.doc_id, got.class_id)) == [(0, 0), (7, 7), (1500, 0), (1501, 7)]


def test_most_links_at_the_threshold_are_found(spark):
    pick = random.Random(9)
    texts = []  # made up: pairs of texts that share 80% to 85% of their shingles
    for _ in range(400):
        words = _text(pick, 204).split()
        texts += [" ".join(words), " ".join(words[:182 + pick.randrange(6)] + _text(pick, 22).split())]
    docs = spark.createDataFrame([(i, i, t) for i, t in enumerate(texts)], "row long, doc_id long, text string")
    shingler, linked = near_duplicates.Shingler(), 0
    for a, b in zip(texts[::2], texts[1::2]):
        a, b = set(shingler.shingles(a).tolist()), set(shingler.shingles(b).tolist())
        linked += 2 * (len(a & b) >= 0.8 * len(a | b))
    assert linked > 500
    assert near_duplicates.near_duplicate_classes(docs).where("n_links = 1").count() >= 0.99 * linked


@pytest.mark.parametrize("job", [
    lambda spark, folder: line_dedup.drop_repeated_lines(spark.read.parquet(f"{folder}/documents.parquet")),
    lambda spark, folder: near_duplicates.similar_documents(spark, folder),
    lambda spark, folder: exact_dedup.exact_copies(spark, folder),
    lambda spark, folder: corpus_pipeline.keep_one_of_each(spark, spark.read.parquet(f"{folder}/documents.parquet"), folder),
], ids=["line_dedup", "near_duplicates", "exact_dedup", "keep_one_of_each"])
def test_results_hold_when_files_are_split_anew(spark, tmp_path, monkeypatch, job):
    pick = random.Random(4)
    passage = _text(pick, 60)  # made up: every third document is long and a near copy
    texts = [f"{passage}\n{_text(pick, 1)}" if i % 3 == 0 else _text(pick, 20 + i) for i in range(24)]
    docs = spark.createDataFrame([(i, t, "en", "a", len(t)) for i, t in enumerate(texts)], SCHEMA)
    docs.repartitionByRange(6, "doc_id").write.parquet(str(tmp_path / "documents.parquet"))
    want = sorted(map(str, job(spark, str(tmp_path)).collect()))
    fresh_path, paths, largest = session.fresh_path, [], "spark.sql.files.maxPartitionBytes"

    def path_after_new_splits(*args):  # the first table is stored from few splits, later ones from many
        spark.conf.set(largest, "1k" if paths else "128m")
        paths.append(fresh_path(*args))
        return paths[-1]

    monkeypatch.setattr(session, "fresh_path", path_after_new_splits)
    try:
        assert sorted(map(str, job(spark, str(tmp_path)).collect())) == want
    finally:
        spark.conf.unset(largest)


def test_sources_reach_their_targets(spark, documents):
    sizes = documents.withColumn("size", mixing.word_count(documents["text"])).drop("text")
    got = mixing.mix_sources(sizes.withColumn("mark", sizes["size"])).toPandas()
    total = got["size"].sum()
    by_source = got.groupby("source", dropna=False)
    own, target = by_source["size"].sum(), by_source["target"].first()
    weights = np.array([5, 2, 1, 5])  # a, b, c and null
    want, open_ = np.zeros(4), np.ones(4, dtype=bool)
    while True:
        want[open_] = (1.5 * total - want[~open_].sum()) * weights[open_] / weights[open_].sum()
        above = open_ & (want > 2 * own.to_numpy())
        if not above.any():
            break
        want[above], open_[above] = 2 * own.to_numpy()[above], False
    assert np.allclose(target, want)
    taken = (got["size"] * got["copies"]).groupby(got["source"].fillna("")).sum()
    longest = by_source["size"].max()
    for name, words in taken.items():  # one document of 20,000 words is most of its source
        assert abs(words - target[name or np.nan]) <= max(60, longest[name or np.nan] / 2 - 500)
    assert got.copies.between(0, 2).all() and (got["mark"] == got["size"]).all() and len(got) == documents.count()
    assert mixing.mix_sources(sizes.limit(0)).count() == 0


def test_search_finds_the_nearest(spark):
    rng = np.random.default_rng(8)
    m = np.repeat(rng.normal(size=(30, 16)), 40, axis=0) + 0.5 * rng.normal(size=(1200, 16))
    m[100:160] = m[100]  # many equal vectors: ties go to the smaller id
    rows = [(i, v.tolist(), 0) for i, v in enumerate(m)]
    odd = [(5000, None, 0), (5020, [0.0] * 16, 0), (5040, [None] * 16, 0), (5060, [float("nan")] * 16, 0), (5080, [1.0], 0), (None, [1.0] * 16, 0)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, list int")
    got = vector_search.search_vectors(df.where("vec_id IS NOT NULL"), df.where("vec_id % 20 = 0"), k=10).toPandas()
    hits = 0
    for q in range(0, 1200, 20):
        scores = m @ m[q]
        scores[q] = -np.inf
        found = got[got.query_id == q].sort_values("rank")
        assert found["rank"].tolist() == list(range(1, 11)) and np.allclose(found.score, scores[found.vec_id])
        hits += len(set(found.vec_id) & set(np.argsort(-scores, kind="stable")[:10]))
    assert hits >= 0.9 * 600 and got.query_id.nunique() == 60
    assert vector_search.search_vectors(df.limit(0), df).count() == 0


def test_search_reads_enough_of_several_thousand_lists(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "LIST_ROWS", 4)
    m = np.random.default_rng(3).normal(size=(12_000, 24))  # made up, without clusters
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(m)], "vec_id long, embedding array<double>")
    got = vector_search.search_vectors(df, df.where("vec_id % 100 = 0")).toPandas()
    hits = 0
    for q, found in got.groupby("query_id"):
        scores = m @ m[q]
        scores[q] = -np.inf
        hits += len(set(found.vec_id) & set(np.argsort(-scores)[:20]))
    assert hits >= 0.9 * 120 * 20


def test_pipeline_keeps_clean_documents_and_columns(spark, documents, tmp_path):
    documents.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, 0, 0)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    docs, kept = spark.read.parquet(str(tmp_path / "documents.parquet")), []
    for i, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        assert i == 4 or docs.schema == documents.schema
        kept.append(docs.count())
    assert kept[0] == documents.count() > kept[1] > kept[2]
    ids = Counter(r.doc_id for r in spark.read.parquet(str(tmp_path / "near_duplicates")).collect())
    assert all(ids[i] == 1 for i in range(25, 40)) and corpus_pipeline.run(spark, str(tmp_path)).count() > 0


def test_toxic_documents_go_and_clean_ones_stay(spark, tmp_path):
    pick = random.Random(12)  # made up: two invented words stand for toxic ones
    texts = [f"{_text(pick, 60)} {'grob fies grob fies ' * 3 if i % 4 == 0 else ''}{_text(pick, 60)}" for i in range(1200)]
    rows = [(i, t, "en", "a", len(t)) for i, t in enumerate(texts)] + [(5000, None, None, None, None), (5001, "", "en", "a", 0)]
    docs = spark.createDataFrame(rows + rows[1:2], SCHEMA)
    spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(900)], "doc_id long, quality int, toxic int").write.parquet(
        str(tmp_path / "labels.parquet"))
    kept = corpus_pipeline.drop_toxic(spark, docs, str(tmp_path))
    ids = Counter(r.doc_id for r in kept.collect())
    assert kept.columns == docs.columns and ids[1] == 2 and ids[5000] == ids[5001] == 1
    assert sum(ids[i] > 0 for i in range(0, 1200, 4)) <= 15 and sum(ids[i] > 0 for i in range(1200) if i % 4) >= 890
