"""Finding toxic passages as maximum-scoring segments of a text.

Labelled documents give each token a log-odds score for toxic text, with an informative
Dirichlet prior: counts are smoothed by how often the token, or failing that its stem,
occurs overall, and a score counts only as far as it stands clear of its standard error.
A linear scan over the scores of a text finds every maximal segment, so each toxic passage
is found wherever it stands. Extreme-value statistics turn the segments' scores into an
expected number of such passages in clean text of that length, and a logistic curve turns
this into a probability.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brasa.sinks import stage_table
from brasa.sources.detections import read_table

MAX_LABELLED = 20_000  # labelled documents that the model is fitted on
PRIOR = 200.0  # pseudo-tokens of the prior in each class, shared out by overall frequency
LEAST_PRIOR = 0.5  # pseudo-tokens of a token however rare
CLEAR = 1.65  # standard errors by which a score must differ from zero
STEM = 4  # letters that stand for a word that was not seen
FOLDS = 5

_WORD = re.compile(r"[^\W\d_]+")
_STEM_MARK = "^"
SPANS = "array<struct<start:int,end:int,score:double>>"


def terms_of(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


def log_odds(counts: DataFrame) -> DataFrame:
    """``counts`` (``term`` and its texts among ``toxic`` and ``clean`` ones) with the term's
    ``score``: log-odds with a Dirichlet prior in proportion to both counts together, drawn
    towards zero by ``CLEAR`` standard errors."""
    totals = counts.agg(F.count("*").alias("terms"), *[F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in ("toxic", "clean")]).first()
    prior = LEAST_PRIOR + PRIOR * (F.col("toxic") + F.col("clean")) / max(1.0, totals["toxic"] + totals["clean"])
    seen = {c: F.col(c) + prior for c in ("toxic", "clean")}
    logit = {c: F.log(seen[c]) - F.log(totals[c] + PRIOR + LEAST_PRIOR * totals["terms"] - seen[c]) for c in seen}
    odds = logit["toxic"] - logit["clean"]
    clear = F.abs(odds) - CLEAR * F.sqrt(1 / seen["toxic"] + 1 / seen["clean"])
    return counts.withColumn("score", F.signum(odds) * F.greatest(clear, F.lit(0.0)))


def maximal_segments(scores: list[float]) -> list[tuple[int, int, float]]:
    """All maximal segments (start, end, total) of positive total, in linear time (Ruzzo
    and Tompa): no part of one can be cut off or added without lowering its total."""
    # Each candidate: start, end, running total before it and at its end, and the last
    # earlier candidate that starts from a lower running total.
    found: list[tuple[int, int, float, float]] = []
    back: list[int] = []
    total = 0.0
    for i, score in enumerate(scores):
        before, total = total, total + score
        if score <= 0:
            continue
        start, left = i, before
        while True:
            j = len(found) - 1
            while j >= 0 and found[j][2] >= left:
                j = back[j]
            if j < 0 or found[j][3] >= total:
                break
            start, left = found[j][0], found[j][2]
            del found[j:], back[j:]
        found.append((start, i + 1, left, total))
        back.append(j)
    return [(a, b, high - low) for a, b, low, high in found]


class ToxicityModel:
    """Token scores and calibration, small enough for every task to hold."""

    def __init__(self, words: dict[str, float], drift: float):
        self.words, self.drift = words, drift
        self.decay, self.size = 1.0, 1.0  # of the extreme-value distribution
        self.curve = (-2.0, 1.0)  # intercept and slope over the surprise

    def token_scores(self, terms: list[str]) -> list[float]:
        """A token's own score, else that of its stem; neutral tokens count ``drift``, so a
        segment ends where toxic tokens get rare."""
        words, drift = self.words, self.drift
        own = [words.get(t) for t in terms]
        return [drift + (words.get(_STEM_MARK + t[:STEM], 0.0) if s is None else s)
                for s, t in zip(own, terms)]

    def surprise(self, segments: list[tuple[int, int, float]], length: int) -> float:
        """How unlikely a text's segments are in clean text of its length: the sum, over the
        segments expected less than once, of minus the log of their expected number."""
        expected = math.log(max(1.0, self.size * length))
        return sum(max(0.0, self.decay * score - expected) for _, _, score in segments)

    def score(self, text: str | None) -> float:
        terms = terms_of(text)
        return self.probability(self.surprise(maximal_segments(self.token_scores(terms)), len(terms)))

    def probability(self, surprise: float) -> float:
        z = self.curve[0] + self.curve[1] * math.log1p(surprise)
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, z))))

    def passages(self, text: str | None) -> list[tuple[int, int, float]]:
        """(start, end, score) in code points of the segments expected less than once."""
        places = [m.span() for m in _WORD.finditer((text or "").lower())]
        terms = [(text or "").lower()[a:b] for a, b in places]
        least = math.log(max(1.0, self.size * len(terms)))
        return [(places[a][0], places[b - 1][1], s) for a, b, s in maximal_segments(self.token_scores(terms))
                if self.decay * s > least]

    def fit_extremes(self, best: np.ndarray, lengths: np.ndarray) -> None:
        """Fit the extreme-value distribution to the best segments of clean texts."""
        # The best segment of clean text of length n is above s with n * size * exp(-decay s).
        if len(best) > 1 and best.std() > 0:
            self.decay = float(np.clip(math.pi / (best.std() * math.sqrt(6)), 0.2, 5.0))
            self.size = float(np.exp(self.decay * (best.mean() - 0.5772 / self.decay)) / lengths.mean())

    def fit_curve(self, surprises: np.ndarray, toxic: np.ndarray) -> None:
        """Fit the logistic curve to the surprises of toxic and clean texts."""
        x, y = np.log1p(surprises), toxic.astype(float)
        if len(y) == 0:
            return
        base = (y.sum() + 0.5) / (len(y) + 1)
        w = np.array([math.log(base / (1 - base)), 0.0])
        design = np.column_stack([np.ones(len(x)), x])
        for _ in range(30):  # logistic regression with a weak pull towards a rising curve
            p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
            pull = 0.05 * (w - np.array([w[0], 2.0]))
            hessian = (design * (p * (1 - p))[:, None]).T @ design + 0.05 * np.eye(2)
            w = w - np.linalg.solve(hessian, design.T @ (p - y) + pull)
        self.curve = (float(w[0]), max(0.0, float(w[1])))


def _measured(texts: DataFrame, model: ToxicityModel) -> pd.DataFrame:
    """For each of the calibration texts its label, number of tokens, best segment and surprise."""
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for text, toxic in zip(batch["text"], batch["toxic"]):
                scores = shared.value.token_scores(terms_of(text))
                segments = maximal_segments(scores)
                found.append((toxic, len(scores), max((s for _, _, s in segments), default=0.0), shared.value.surprise(segments, len(scores))))
            yield pd.DataFrame(found, columns=["toxic", "length", "best", "surprise"])

    return texts.select("text", F.col("toxic").cast("int")).mapInPandas(
        measure, "toxic int, length long, best double, surprise double").toPandas().sort_values(["toxic", "length", "best", "surprise"])


def fold_of(id_column: Column) -> Column:
    return F.crc32(F.coalesce(id_column.cast("string"), F.lit("")).cast("binary")) % FOLDS


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> ToxicityModel:
    """A model learned from ``labels`` (``doc_id``, ``toxic``) of ``docs``, without the fold 0
    that is held out: token scores from three folds, the calibration from the fourth.

    At most ``max_labelled`` labels are used, chosen by a hash of the id; all tokens of
    their texts count. Rows without an id or label are left out. Without any toxic label
    every text gets the same low score.
    """
    known = (labels.select("doc_id", "toxic").where("doc_id IS NOT NULL AND toxic IN (0, 1)")
             .where(fold_of(F.col("doc_id")) != 0).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
             .orderBy(F.xxhash64("doc_id")).limit(max_labelled))
    texts = stage_table(docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").dropDuplicates(["doc_id"]),
                        "labelled")
    learning = fold_of(F.col("doc_id")) != 1

    def tokens(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 100):  # few texts at a time have few tokens in memory
                part = batch.iloc[at:at + 100]
                # Each token once per text: a text that repeats a word says so only once.
                words = [sorted({w for t in set(terms_of(x)) for w in (t, _STEM_MARK + t[:STEM])}) for x in part["text"]]
                yield pd.DataFrame({"toxic": np.repeat(part["toxic"].to_numpy(), [len(w) for w in words]),
                                    "term": [t for w in words for t in w]})

    share = texts.where(learning).select("text", F.col("toxic").cast("int")).mapInPandas(tokens, "toxic int, term string")
    counted = stage_table(share.groupBy("term").agg(
        F.sum("toxic").cast("double").alias("toxic"), F.sum(1 - F.col("toxic")).cast("double").alias("clean")), "terms")
    # Only tokens whose score is not zero are sent. Their number is bounded by the labelled texts.
    rows = log_odds(counted).where("score <> 0").select("term", "toxic", "score").toPandas()
    toxic_texts = counted.agg(F.sum("toxic")).first()[0]
    toxic_share = float(rows["toxic"][rows["score"] > 0].sum() / toxic_texts) if toxic_texts else 0.5
    model = ToxicityModel(dict(zip(rows["term"], rows["score"])), math.log(1 - min(0.5, max(0.02, toxic_share))))
    rest = texts.where(~learning)
    measured = _measured(rest, model)
    clean = measured[(measured["toxic"] == 0) & (measured["length"] > 0)]
    model.fit_extremes(clean["best"].to_numpy(), clean["length"].to_numpy())
    measured = _measured(rest, model)
    model.fit_curve(measured["surprise"].to_numpy(), measured["toxic"].to_numpy())
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", score_col: str = "toxicity",
                   passages_col: str | None = None) -> DataFrame:
    """``docs`` with the probability that each whole text is toxic, from its segments, and
    on request the toxic passages themselves.

    Only the text counts. Null and empty texts have no segments and get the lowest score.
    All columns stay; those of the given names are replaced. One narrow pass.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([shared.value.score(t) for t in texts], dtype="float64")

    @F.pandas_udf(SPANS)
    def passages(texts: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(("start", "end", "score"), p)) for p in shared.value.passages(t)] for t in texts])

    scored = docs.withColumn(score_col, score(F.col(text_col)))
    return scored.withColumn(passages_col, passages(F.col(text_col))) if passages_col else scored


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document, learned from the labels of the folds not held out."""
    docs = read_table(spark, tables_dir, "documents")
    model = fit_toxicity(docs, read_table(spark, tables_dir, "labels"))
    scored = score_toxicity(docs.select("doc_id", "text"), model, score_col="score")
    return scored.select("doc_id", (fold_of(F.col("doc_id")) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
