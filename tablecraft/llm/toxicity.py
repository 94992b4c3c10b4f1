"""Toxicity scores from a weighted lexicon.

Texts are lower-cased and folded (letters of other scripts that look like Latin
ones, and digits that stand for letters, become those letters), so that
disguised spellings match.  One Aho-Corasick pass then finds every lexicon stem
at the start of a word.  Hits inside exception phrases do not count.  The summed
weights, normalised by the text's length, give a score between 0 and 1.

The lexicon, its weights, the exception phrases and the calibration are learned
from labelled texts.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .textbytes import slices

#: Labelled texts that the lexicon is learned from, at most, of each label.
TRAINING_TEXTS = 3000

# Cyrillic and Greek letters, and the Latin letters that they look like.
_LOOKALIKES = ("авекмнорстухіјѕԁɡαβεηικνορτυχω", "abekmhopctyxijsdgabenikvoptuxw")
# Digits and signs written in place of letters.
_SUBSTITUTES = ("013457@$", "oieastas")
_SPACES = "\t\n\x0b\x0c\r"
_FOLD = {
    **str.maketrans(*_LOOKALIKES),
    **str.maketrans(*_SUBSTITUTES),
    **str.maketrans(_SPACES, " " * len(_SPACES)),
    **dict.fromkeys((0xAD, 0x200B, 0x200C, 0x200D, 0x2060, 0xFEFF)),  # invisible characters
}


def fold(text: str) -> str:
    """The text in the spelling that the lexicon uses, with a space before its first word."""
    return " " + text.lower().translate(_FOLD)


@dataclass
class ToxicityLexicon:
    """Stems with weights, exception phrases, and a logistic calibration of the normalised weight."""

    weights: dict[str, float]
    exceptions: set[str] = field(default_factory=set)
    slope: tuple[float, float, float] = (0.0, 0.0, -3.0)

    def __post_init__(self):
        self._automaton = None

    def __getstate__(self):
        return {**self.__dict__, "_automaton": None}

    def _compiled(self):
        if self._automaton is None:
            self._automaton = ahocorasick.Automaton()
            for stem, weight in self.weights.items():
                self._automaton.add_word(stem, (len(stem), weight))
            for phrase in self.exceptions:
                self._automaton.add_word(phrase, (len(phrase), None))
            self._automaton.make_automaton()
        return self._automaton

    def features(self, text: str) -> tuple[float, float]:
        """The summed weight of the hits outside exception phrases, plain and by length, on log scales."""
        folded = fold(text)
        hits, excused = [], []
        if self.weights:
            for end, (length, weight) in self._compiled().iter(folded):
                (excused if weight is None else hits).append((end - length + 1, end, weight))
        if excused:
            hits = [h for h in hits if not any(a <= h[0] and h[1] <= b for a, b, _ in excused)]
        total = sum(h[2] for h in hits)
        return math.log1p(total), math.log1p(1000 * total / (len(folded) + 200))

    def score(self, text: str | None) -> float:
        """Between 0 and 1, higher for toxic; a null text scores as an empty one."""
        a, b = self.features(text or "")
        u, v, w = self.slope
        return 1 / (1 + math.exp(-min(50.0, max(-50.0, u * a + v * b + w))))


def _stems(text: str) -> set[str]:
    words = {w for w in fold(text).split(" ") if len(w) >= 4}
    return {" " + w[:n] for w in words for n in range(4, min(len(w), 12) + 1)}


def learn_lexicon(texts: list[str], toxic: list[int], least_support: int = 5, least_odds: float = 3.0,
                  share: float = 0.003) -> ToxicityLexicon:
    """Learn stems, exception phrases and calibration from texts marked 1 (toxic) or 0.

    A stem enters if its log-odds of standing in toxic texts are at least
    ``least_odds`` and it stands in at least ``share`` of them (and in
    ``least_support`` texts); a longer stem enters beside a shorter one only if
    it tells more.  Without texts of both kinds the lexicon is empty.
    """
    groups: tuple[Counter, Counter] = Counter(), Counter()
    n = [0, 0]
    for text, label in zip(texts, toxic):
        groups[label].update(_stems(text))
        n[label] += 1
    if not n[0] or not n[1]:
        return ToxicityLexicon({}, slope=(0.0, 0.0, 3.0 if n[1] else -3.0))
    clean, bad = groups
    odds = {
        s: math.log((k + 0.5) / (n[1] + 1)) - math.log((clean[s] + 0.5) / (n[0] + 1))
        for s, k in bad.items() if k >= max(least_support, share * n[1])
    }
    weights: dict[str, float] = {}
    for stem in sorted(odds, key=len):
        shorter = max((weights[stem[:k]] for k in range(5, len(stem)) if stem[:k] in weights), default=0.0)
        if odds[stem] >= least_odds and odds[stem] > shorter + 1.0:
            weights[stem] = odds[stem]
    lexicon = ToxicityLexicon(weights)
    lexicon.exceptions = _exceptions(lexicon, texts, toxic)
    lexicon.__post_init__()
    lexicon.slope = _calibrate(np.array([lexicon.features(t) for t in texts]), np.array(toxic, float))
    return lexicon


def _exceptions(lexicon: ToxicityLexicon, texts: list[str], toxic: list[int], least: int = 5) -> set[str]:
    """Word pairs around a stem that stand in ``least`` clean texts or more and in no toxic one."""
    found: tuple[Counter, Counter] = Counter(), Counter()
    for text, label in zip(texts, toxic):
        folded, pairs = fold(text), set()
        for end, (length, _) in lexicon._compiled().iter(folded) if lexicon.weights else ():
            start = end - length + 1
            stop = folded.find(" ", end)
            stop = len(folded) if stop < 0 else stop
            before = folded.rfind(" ", 0, start)
            after = folded.find(" ", stop + 1)
            if before >= 0:
                pairs.add(folded[before:stop])
            pairs.add(folded[start : len(folded) if after < 0 else after])
        found[label].update(p for p in pairs if len(p) < 80)
    return {p for p, k in found[0].items() if k >= least and p not in found[1]}


def _calibrate(features: np.ndarray, labels: np.ndarray, steps: int = 30) -> tuple[float, float, float]:
    """Logistic regression by Newton steps with a light ridge; both labels weigh the same in total."""
    x = np.c_[features, np.ones(len(features))]
    theta = np.zeros(3)
    ridge = np.diag([0.05, 0.05, 0.001])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ theta, -50, 50)))
        gradient = x.T @ (p - labels) + ridge @ theta
        hessian = (x * (p * (1 - p))[:, None]).T @ x + ridge
        theta -= np.linalg.solve(hessian, gradient)
    return tuple(float(t) for t in theta)


def training_texts(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_TEXTS) -> tuple[list[str], list[int]]:
    """Texts and labels to learn from: at most ``limit`` of each label, chosen by a hash of the id."""
    marked = labels.where("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    order = F.xxhash64("doc_id")
    chosen = marked.where("toxic = 1").orderBy(order).limit(limit).unionByName(
        marked.where("toxic = 0").orderBy(order).limit(limit))
    rows = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id")
    rows = sorted((r.doc_id, r.text, r.toxic) for r in rows.toLocalIterator())
    return [r[1] for r in rows], [r[2] for r in rows]


def score_toxicity(docs: DataFrame, lexicon: ToxicityLexicon, threshold: float = 0.7) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on) of every whole text.

    Null and empty texts get the score of a text without hits.  Repeated rows
    are scored each.  Other columns of ``docs`` are not read.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            scores = np.array([lexicon.score(t) for t in part.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(scores), pa.array((scores >= threshold).astype(np.int32))],
                ["doc_id", "score", "predicted"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id bigint, score double, predicted int")


def without_toxic(docs: DataFrame, lexicon: ToxicityLexicon, threshold: float = 0.7) -> DataFrame:
    """The rows of ``docs`` whose ``text`` scores below ``threshold``, with all their columns."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            yield part.filter(pa.array([lexicon.score(t) < threshold for t in part.column("text").to_pylist()]))

    return docs.mapInArrow(keep, docs.schema)
