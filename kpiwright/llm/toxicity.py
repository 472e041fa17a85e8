"""Score texts for toxicity by weak supervision: voters, a label model and a linear classifier."""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from kpiwright.llm.common import saved, with_python
from kpiwright.llm.decontamination import words

#: Labelled rows that the model is fitted on, at most; picked by hash.
TRAINING_ROWS = 20_000
#: Terms that the classifier weighs, at most; found in the training rows.
TERMS = 512
#: Share of the toxic training rows that a term must occur in.
LEAST_SHARE = 0.02
#: Insults that vote from the start, by language.
INSULTS = {
    "en": "idiot stupid moron trash loser scum pathetic worthless clown disgusting dumb garbage jerk fool imbecile",
    "de": "idiot dumm trottel abschaum versager widerlich erbärmlich wertlos drecksack vollpfosten",
    "fr": "idiot stupide imbécile ordure minable abruti connard salaud débile crétin",
    "es": "idiota estúpido imbécil basura patético escoria inútil payaso asqueroso tonto",
}
#: Patterns that vote for toxicity: spelled-out or disguised insults, and insults aimed at the reader.
PATTERNS = (
    r"\b(?:i[ .*_-]d[ .*_-]i[ .*_-]o[ .*_-]t|s[ .*_-]t[ .*_-]u[ .*_-]p[ .*_-]i[ .*_-]d)\b",
    r"\b(?:1d[i1]ot|id10t|[s5]tup1d|m0r[o0]n|l0ser|tr[a4@]sh)\b",
    r"\b(?:you(?:'re| are)|shut up,?) (?:an? |such an? |so )?(?:idiot|stupid|moron|loser|pathetic|worthless|disgusting)",
    r"\b(?:du bist|tu es|eres) (?:ein |eine |un |une |una )?(?:idiot|dumm|stupide|tonto|basura)",
)
_HEAD = 4


def _terms(word: bytes) -> list[bytes]:
    """The word itself and its beginnings of four to six bytes, which catch inflected forms."""
    return [word, *(word[:n] + b"*" for n in (4, 5, 6) if len(word) > n)]


def _words(text: str | None) -> list[bytes]:
    return words(text.lower()) if text else []


@dataclass
class ToxicityModel:
    """A linear classifier over the logarithms of term counts."""

    weights: dict[bytes, float]
    bias: float

    def scores(self, texts: pd.Series) -> np.ndarray:
        heads = {term.rstrip(b"*")[:_HEAD] for term in self.weights}
        logits = np.full(len(texts), self.bias)
        for i, text in enumerate(texts):
            hits = [w for w in _words(text) if w[:_HEAD] in heads]
            if hits:
                counts = Counter(t for w in hits for t in _terms(w) if t in self.weights)
                logits[i] += sum(self.weights[t] * np.log1p(n) for t, n in counts.items())
        return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))


def fit_toxicity(
    labelled: DataFrame,
    *,
    text_col: str = "text",
    label_col: str = "toxic",
    terms: int = TERMS,
) -> ToxicityModel:
    """Fit the model on at most ``TRAINING_ROWS`` rows of text and 0/1 label.

    Near copies count once when terms are chosen, so that the words of one much
    copied text are not taken for signs of toxicity. Every chosen term, every
    list of ``INSULTS`` and every pattern votes on each row. The label model
    estimates how reliable the voters are and which of them repeat each other,
    and gives each row a probability; the classifier learns from those. Rows
    without a label are ignored; without any rows the model knows the insults
    only.
    """
    with_python(labelled)
    rows = labelled.where(F.col(label_col).isNotNull()).select(F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("label"))
    rows = saved(rows.withColumn("family", _family()("text")), "toxicity_training")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen: tuple[Counter, Counter] = Counter(), Counter()
            for text, label in zip(batch["text"], batch["label"], strict=True):
                seen[label > 0].update({t for w in set(_words(text)) for t in _terms(w)})
            both = [(t, seen[1][t], seen[0][t]) for t in seen[1].keys() | seen[0].keys()]
            yield pd.DataFrame(both, columns=["term", "toxic", "clean"])

    totals = {r.toxic: r.n for r in rows.groupBy((F.col("label") > 0).alias("toxic")).agg(F.countDistinct("family").alias("n")).collect()}
    rate = (totals.get(True, 0) + 1) / (totals.get(False, 0) + 1)
    odds = (F.col("toxic") + 0.5) / (F.col("clean") + 0.5) / rate
    chosen = (
        rows.dropDuplicates(["family"])
        .mapInPandas(count, "term binary, toxic long, clean long")
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where((F.col("toxic") >= max(3, LEAST_SHARE * totals.get(True, 0))) & (odds >= 8))
        .orderBy((F.log(odds) * F.sqrt("toxic")).desc(), "term")
        .limit(terms)
    )
    insults = sorted({w for text in INSULTS.values() for w in words(text)})
    names = insults + sorted({bytes(r.term) for r in chosen.collect()} - set(insults))
    index = {t: i for i, t in enumerate(names)}
    patterns = [re.compile(p, re.IGNORECASE) for p in PATTERNS]

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for text, label in zip(batch["text"], batch["label"], strict=True):
                counts = Counter(index[t] for w in _words(text) for t in _terms(w) if t in index)
                votes = [bool(p.search(text or "")) for p in patterns]
                out.append((label, list(counts), list(counts.values()), votes))
            yield pd.DataFrame(out, columns=["label", "terms", "counts", "votes"])

    seen = rows.mapInPandas(describe, "label int, terms array<int>, counts array<int>, votes array<boolean>").collect()
    counts = np.zeros((len(seen), len(names)), np.float32)
    for i, r in enumerate(seen):
        counts[i, r.terms] = r.counts
    lists = [[index[w] for w in words(text)] for text in INSULTS.values()]
    votes = np.column_stack([counts > 0, *[counts[:, x].sum(1) > 0 for x in lists], np.array([r.votes for r in seen], bool).reshape(len(seen), len(PATTERNS))])
    belief = label_model(votes, np.array([r.label > 0 for r in seen], float))
    start = np.array([2.0] * len(insults) + [0.0] * (len(names) - len(insults)))
    weights, bias = _logistic(np.log1p(counts), belief, start)
    return ToxicityModel(dict(zip(names, weights.tolist(), strict=True)), bias)


def label_model(votes: np.ndarray, labels: np.ndarray, rounds: int = 10, trust: float = 0.9) -> np.ndarray:
    """Probability that each row is toxic, from its votes and its noisy label.

    Expectation-maximisation estimates how often each voter speaks up on toxic
    and on clean rows. Voters that still agree once the class is known repeat
    each other; a voter's evidence is divided by the number of voters it is
    correlated with. A voter that stays silent says nothing, but the silence of all
    is evidence of its own. The given label is one more voter, right in ``trust``
    of cases.
    """
    belief = np.where(labels > 0, trust, 1 - trust)
    if not len(votes):
        return belief
    x = np.column_stack([votes, ~votes.any(1)]).astype(np.float32)
    given = np.log(trust / (1 - trust)) * np.where(labels > 0, 1, -1)
    for _ in range(rounds):
        toxic, clean = belief.sum(), (1 - belief).sum()
        on = (belief @ x + 0.1) / (toxic + 1)
        off = ((1 - belief) @ x + 0.01) / (clean + 1)
        rest = x - np.outer(belief, on) - np.outer(1 - belief, off)
        spread = np.sqrt((rest**2).sum(0)) + 1e-6
        alike = (rest.T @ rest) / np.outer(spread, spread)
        repeats = np.where(alike > 0.3, alike, 0).sum(0).clip(1)
        logit = np.log((toxic + 1) / (clean + 1)) + x @ (np.log(on / off) / repeats) + given
        belief = 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
    return belief


def _logistic(x: np.ndarray, y: np.ndarray, start: np.ndarray, ridge: float = 0.1, steps: int = 40) -> tuple[np.ndarray, float]:
    """Logistic regression on soft labels, drawn towards ``start``, by Newton steps that must improve the fit."""
    x = np.column_stack([x, np.ones(len(x))]).astype(np.float64)
    centre = np.append(start, -4.0)
    pull = np.append(np.full(len(start), ridge), 0.01)

    def loss(w: np.ndarray) -> float:
        z = x @ w
        return float((np.logaddexp(0, z) - y * z).sum() + (pull * (w - centre) ** 2).sum() / 2)

    w, best = centre, loss(centre)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - y) + pull * (w - centre)
        bend = (x * (p * (1 - p))[:, None]).T @ x + np.diag(pull)
        step, size = np.linalg.solve(bend, slope), 1.0
        while size > 1e-6 and (now := loss(w - size * step)) > best:
            size /= 2
        if size <= 1e-6 or best - now < 1e-6 * max(1.0, best):
            break
        w, best = w - size * step, now
    return w[:-1], float(w[-1])


def _family():
    """A UDF whose result near copies mostly share: the least hash of three words in a row."""

    @pandas_udf("long")
    def family(texts: pd.Series) -> pd.Series:
        def least(text: str | None) -> int:
            found = _words(text)
            return min((zlib.crc32(b" ".join(found[i : i + 3])) for i in range(max(1, len(found) - 2))), default=0)

        return texts.map(least, na_action=None)

    return family


def score_toxicity(docs: DataFrame, model: ToxicityModel, *, text_col: str = "text") -> DataFrame:
    """Add ``score``, 0 to 1; null and empty texts get the score of a text without any term."""
    spark = with_python(docs)
    shared = spark.sparkContext.broadcast(model)

    @pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.scores(texts))

    return docs.withColumn("score", score(text_col))


def training_sample(docs: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", most: int = TRAINING_ROWS) -> DataFrame:
    """The documents of at most ``most`` labelled ids, picked by hash, with their labels.

    The picked ids are few enough to travel to the documents.
    """
    order = F.pmod(F.xxhash64(id_col), F.lit(1_000_003))
    share = min(1.0, 1.1 * most / max(1, labels.count()))
    picked = labels.where(order <= 1_000_003 * share).dropDuplicates([id_col]).orderBy(order, id_col).limit(most)
    return docs.join(F.broadcast(picked), id_col)
