"""Toxicity scores from weak supervision.

Many weak voters look at a text: one per term of a lexicon mined from labelled
documents, and a few writing patterns.  A generative label model estimates by
expectation-maximisation how often each voter fires on toxic and on other texts,
and how strongly voters repeat each other; its posterior labels train a linear
classifier, which scores whole texts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swingtake.llm.runtime import settle, ship_package

FIT_ROWS = 20_000           # labelled documents that the models are fitted on, at most
MIN_TOXIC = 4               # toxic documents a term must occur in
MIN_PRECISION = 0.95        # share of toxic ones among the documents with a term
_PREFIXES = (3, 4, 5, 6)    # a term is a whole word or the first letters of words
_WORD = re.compile(r"[^\W\d_]+")

# Ways of writing that may or may not go with toxicity; the label model finds out.
PATTERNS = (re.compile(r"!!"), re.compile(r"\?\?"), re.compile(r"[A-Z]{6}"))


@dataclass(frozen=True)
class ToxicityModel:
    """Terms (``word`` or ``start*``), and the weights of terms and patterns."""
    terms: tuple[str, ...] = ()
    weights: tuple[float, ...] = field(default=(0.0,) * len(PATTERNS))
    intercept: float = -20.0


@lru_cache(maxsize=4)
def _finder(terms: tuple[str, ...]) -> ahocorasick.Automaton | None:
    found = ahocorasick.Automaton()
    by_text: dict[str, list[tuple[int, bool]]] = {}
    for i, term in enumerate(terms):
        by_text.setdefault(term.rstrip("*"), []).append((i, not term.endswith("*")))
    for text, uses in by_text.items():
        found.add_word(text, (len(text), uses))
    if not terms:
        return None
    found.make_automaton()
    return found


def votes(text: str | None, terms: tuple[str, ...]) -> list[int]:
    """The voters that fire: terms by position, then patterns; none for null or empty text."""
    if not text:
        return []
    lowered, fired, finder = text.lower(), set(), _finder(terms)
    for end, (length, uses) in finder.iter(lowered) if finder else ():
        start = end - length + 1
        if start and lowered[start - 1].isalpha():
            continue
        inside = end + 1 < len(lowered) and lowered[end + 1].isalpha()
        fired.update(i for i, whole in uses if not (whole and inside))
    return sorted(fired) + [len(terms) + i for i, p in enumerate(PATTERNS) if p.search(text)]


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Toxic and other documents per term, added up within the task."""
    counts = (Counter(), Counter())
    for batch in batches:
        for text, toxic in zip(batch.column(0), batch.column(1).to_pylist()):
            words = set(_WORD.findall((text.as_py() or "").lower()))
            starts = {w[:n] + "*" for w in words for n in _PREFIXES if len(w) >= n}
            counts[toxic].update(words | starts)
    terms = list(counts[1])
    terms += [t for t in counts[0] if t not in counts[1]]
    yield pa.RecordBatch.from_pydict({
        "term": pa.array(terms, pa.string()),
        "toxic": pa.array([counts[1][t] for t in terms], pa.int64()),
        "other": pa.array([counts[0][t] for t in terms], pa.int64())})


def mine_terms(sample: DataFrame) -> tuple[str, ...]:
    """Terms that mark toxic documents of ``sample`` (text, toxic), strongest first.

    A start of words gives way to a longer term that occurs nearly as often, so
    the lexicon is as specific as the evidence; terms that a kept start covers
    add nothing and go.  Texts that repeat count once.
    """
    counts = (sample.dropDuplicates(["text"]).mapInArrow(_count_terms, "term string, toxic long, other long")
              .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
              .where((F.col("toxic") >= MIN_TOXIC)
                     & (F.col("toxic") >= MIN_PRECISION * (F.col("toxic") + F.col("other"))))
              .orderBy(F.desc("toxic"), "term").collect())
    seen = {r["term"]: r["toxic"] for r in counts}
    longer: Counter = Counter()
    for term, n in seen.items():
        text = term.rstrip("*")
        for length in range(min(_PREFIXES), len(text) + (not term.endswith("*"))):
            longer[text[:length] + "*"] = max(longer[text[:length] + "*"], n)
    kept: dict[str, None] = {}
    for term in sorted((t for t, n in seen.items() if longer[t] < 0.9 * n), key=len):
        text = term.rstrip("*")
        if not any(text[:n] + "*" in kept for n in range(min(_PREFIXES), len(text) + 1)):
            kept[term] = None
    return tuple(t for t in seen if t in kept)


def fit_label_model(fired: np.ndarray, known: np.ndarray, rounds: int = 25) -> np.ndarray:
    """Posterior probability that each row is toxic, from its votes.

    ``fired`` is rows x voters.  The ``known`` label is one more voter, whose
    reliability is estimated like the others'.  A voter that repeats others, beyond
    what toxicity explains, counts for less: its evidence is divided by one plus
    the sum of its correlations within the classes.
    """
    posterior = np.where(known > 0, 0.999, 0.001)
    fired = np.hstack([fired, known[:, None]])
    share = np.ones(fired.shape[1])
    for turn in range(rounds):
        prior = float(np.clip(posterior.mean(), 1e-4, 1 - 1e-4))
        on = (posterior @ fired + 0.1) / (posterior.sum() + 1)
        off = ((1 - posterior) @ fired + 0.1) / ((1 - posterior).sum() + 1)
        if turn == 0:
            rest = fired - np.outer(posterior, on) - np.outer(1 - posterior, off)
            scale = np.sqrt((rest ** 2).sum(axis=0)) + 1e-9
            related = np.clip((rest / scale).T @ (rest / scale), 0, 1)
            np.fill_diagonal(related, 0)
            related[-1] = related[:, -1] = 0        # the label is not a copy of any voter
            share = 1 / (1 + np.where(related > 0.2, related, 0).sum(axis=0))
        yes, no = share * np.log(on / off), share * np.log((1 - on) / (1 - off))
        evidence = np.log(prior / (1 - prior)) + fired @ (yes - no) + no.sum()
        posterior = 1 / (1 + np.exp(-np.clip(evidence, -30, 30)))
    return posterior


def fit_linear(fired: np.ndarray, target: np.ndarray, penalty: float = 0.1, steps: int = 30
               ) -> tuple[np.ndarray, float]:
    """Weights and intercept of a logistic regression on soft labels (Newton steps)."""
    x = np.hstack([fired, np.ones((len(fired), 1))])
    ridge = np.full(x.shape[1], penalty)
    ridge[-1] = 1e-3
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge)
        step = np.linalg.solve(hessian, x.T @ (p - target) + ridge * w)
        w -= np.clip(step, -4, 4)
    return w[:-1], float(w[-1])


def fit(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> ToxicityModel:
    """Fit on ``docs`` (doc_id, text) with ``labels`` (doc_id, toxic 0/1).

    At most ``fit_rows`` labelled documents are used, chosen by a hash of their
    id; labels that are null, or that contradict each other, are left out.
    Without documents of both kinds the model scores every text 0.
    """
    ship_package(docs.sparkSession)
    chosen = (labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").groupBy("doc_id")
              .agg(F.min("toxic").cast("int").alias("toxic"), F.max("toxic").alias("_most"))
              .where("toxic = _most").drop("_most")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(fit_rows))
    sample = settle(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
                    .dropDuplicates(["doc_id"]).select("text", "toxic"), "toxicity-sample")
    if sample.select("toxic").distinct().count() < 2:
        return ToxicityModel()
    terms = mine_terms(sample)

    @F.arrow_udf("array<int>")
    def voters(texts: pa.Array) -> pa.Array:
        return pa.array([votes(t.as_py(), terms) for t in texts], pa.list_(pa.int32()))

    rows = sample.select(voters("text").alias("fired"), "toxic").collect()
    fired = np.zeros((len(rows), len(terms) + len(PATTERNS)))
    for i, row in enumerate(rows):
        fired[i, row["fired"]] = 1
    posterior = fit_label_model(fired, np.array([r["toxic"] for r in rows]))
    weights, intercept = fit_linear(fired, posterior)
    return ToxicityModel(terms, tuple(weights.tolist()), intercept)


def toxicity(df: DataFrame, text: Column | str, model: ToxicityModel) -> Column:
    """The probability, 0 to 1, that a text is toxic; null and empty texts get the base rate."""
    ship_package(df.sparkSession)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        sums = [model.intercept + sum(model.weights[i] for i in votes(t.as_py(), model.terms))
                for t in texts]
        return pa.array(1 / (1 + np.exp(-np.clip(np.array(sums, dtype=float), -30, 30))), pa.float64())

    return score(text)
