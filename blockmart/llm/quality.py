"""Quality classifier trained without hand-made labels.

Overlapping heuristics vote on every text: good, poor, or no opinion.  Expectation-maximisation over
the counts of all vote patterns estimates how far each heuristic is to be trusted, and with that how
likely a text with given votes is good.  Those posteriors are the labels from which a linear scorer
over hashed byte pairs learns; it also judges texts on which no heuristic has an opinion.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blockmart.llm.batches import small_batches

#: Frequent function words of English, French, German and Spanish.
FUNCTION_WORDS = frozenset(
    b"a an and are as at be by for from in is it of on or that the this to was with "
    b"au aux avec dans de des du elle en est et il la le les ou par pas pour que qui sur un une "
    b"al con del el es esta las los no para por se su y "
    b"auf das den der die ein eine im ist mit nicht und von zu".split()
)
HEURISTICS = ("symbols", "capitals", "word repeats", "line repeats", "function words", "word length")
FEATURES = 1024
#: Texts of about so many bytes or fewer give the scorer little to go by, and count for less.
SHORT_TEXT = 64
UPPER = np.zeros(256, bool)
UPPER[ord("A") : ord("Z") + 1] = True
LETTER = UPPER.copy()
LETTER[ord("a") : ord("z") + 1] = True
LETTER[0xC0:] = True  # the first byte of each character outside ASCII
#: Characters of Greek, Cyrillic and all later scripts start with this byte or a higher one.
OTHER_SCRIPTS = 0xCD
#: Likewise for the scripts that set no spaces between words, such as Thai, Chinese and Japanese.
UNSPACED_SCRIPTS = 0xE0
SYMBOL = np.zeros(256, bool)
SYMBOL[[*b"#$%&*+/<=>@\\^_`{|}~!"]] = True


def _vote(value: float, poor_from: float, good_to: float) -> int:
    return -1 if value >= poor_from else 1 if value <= good_to else 0


def measures(text: bytes) -> tuple[np.ndarray, list[bytes], float, float]:
    """Byte counts, words, and the shares of words and of lines that repeat an earlier neighbour."""
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    words = text.split()
    lines = text.split(b"\n")
    same = sum(map(bytes.__eq__, words, words[1:])) / max(1, len(words))
    return counts, words, same, 1 - len(set(lines)) / len(lines)


def votes(text: bytes) -> list[int]:
    """One vote of each of ``HEURISTICS``: 1 good, -1 poor, 0 no opinion."""
    counts, words, same_words, same_lines = measures(text)
    n = max(1, len(text))
    letters = counts[LETTER].sum()
    length = letters / max(1, len(words))
    common = sum(map(FUNCTION_WORDS.__contains__, words)) / max(1, len(words))
    long_enough = len(words) >= 20
    latin = 2 * counts[OTHER_SCRIPTS:].sum() < letters
    spaced = 2 * counts[UNSPACED_SCRIPTS:].sum() < letters
    if len(words) < 8:  # too little to tell
        return [0] * len(HEURISTICS)
    return [
        _vote(counts[SYMBOL].sum() / n, 0.03, 0.005),
        _vote(counts[UPPER].sum() / max(1, letters), 0.25, 0.08),
        _vote(same_words, 0.2, 0.05),
        _vote(same_lines, 0.3, 0.05) if text.count(b"\n") >= 4 else 0,
        _vote(-common, -0.01, -0.1) if long_enough and latin else 0,
        _vote(abs(length - 6), 5, 3.5) if long_enough and spaced else 0,
    ]


def pattern_number(given: list[int]) -> int:
    """The votes as one number to the base 3."""
    number = 0
    for vote in given:
        number = 3 * number + vote + 1
    return number


def _patterns() -> np.ndarray:
    places = 3 ** np.arange(len(HEURISTICS))[::-1]
    return np.arange(3 ** len(HEURISTICS))[:, None] // places % 3


def _shares(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=0)


def _mixture(counts: np.ndarray, share: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray, float]:
    """Expectation-maximisation from ``share``, how far each vote pattern belongs to each class.

    Returns the final shares, the votes seen by class, heuristic and vote, and the log-likelihood.
    Within a class the heuristics vote independently, and having no opinion says nothing.
    """
    chosen = (_patterns()[:, :, None] == np.arange(3)).astype(float)  # pattern, heuristic, vote
    chosen[:, :, 1] = 0
    for _ in range(rounds):
        weight = share * counts
        prior = (weight.sum(axis=1) + 1) / (counts.sum() + len(weight))
        seen = np.einsum("cp,phv->chv", weight, chosen) + 1
        chance = seen / (seen[:, :, :1] + seen[:, :, 2:])
        log = np.log(prior)[:, None] + np.einsum("chv,phv->cp", np.log(chance), chosen)
        top = log.max(axis=0)
        total = np.exp(log - top).sum(axis=0)
        share = np.exp(log - top) / total
    return share, seen, float(counts @ (top + np.log(total)))


def label_model(counts: np.ndarray, rounds: int = 300) -> tuple[np.ndarray, np.ndarray]:
    """Posterior of a good text for each vote pattern, and each heuristic's accuracy.

    ``counts`` has the number of texts by pattern.  Good texts form one class.  Poor ones form one
    too, or several: texts may be poor in ways that only one or two heuristics see, and most votes
    would then take them for good.  How many there are is read off the votes.  From one class for each
    heuristic, classes are dropped as long as the others explain the votes about as well, that is worse
    by no more than the parameters saved (Akaike's criterion).  The rounds start from plain shares of
    the votes for good and for poor.
    """
    side = _patterns()
    for_good, for_poor = (side == 2).sum(axis=1), (side == 0).sum(axis=1)
    parameters = len(HEURISTICS) + 1
    alike = _mixture(counts, _shares(np.stack((for_good + 1.0, for_poor + 1.0))), rounds)
    apart = _mixture(counts, _shares(np.vstack((for_good / len(HEURISTICS) + 0.1, (side == 0).T + 0.02))), rounds)
    while len(apart[0]) > 2:
        fewer = [_mixture(counts, _shares(np.delete(apart[0], k, axis=0) + 1e-6), rounds // 5) for k in range(1, len(apart[0]))]
        best = max(fewer, key=lambda fit: fit[2])
        if apart[2] - best[2] > parameters:
            break
        apart = best
    more_parameters = (len(apart[0]) - 2) * parameters
    share, seen, _ = apart if apart[2] - alike[2] > more_parameters + 1 else alike
    right = seen[1:, :, 0].sum(axis=0) + seen[0, :, 2]
    wrong = seen[1:, :, 2].sum(axis=0) + seen[0, :, 0]
    return share[0], right / (right + wrong)


def features(text: bytes) -> np.ndarray:
    """Square roots of the shares of hashed byte pairs, then the shares of repeats and a constant."""
    data = np.frombuffer(text, np.uint8).astype(np.uint32)
    slots = (data[:-1] * 256 + data[1:]) * np.uint32(2654435761) >> np.uint32(22)
    _, _, same_words, same_lines = measures(text)
    shares = np.sqrt(np.bincount(slots, minlength=FEATURES) / (len(slots) + SHORT_TEXT))
    return np.concatenate((shares, (same_words, same_lines, 1))).astype(np.float32)


def fit_scorer(rows: np.ndarray, labels: np.ndarray, rounds: int = 400, decay: float = 1e-4) -> np.ndarray:
    """Weights of a logistic regression on soft ``labels``, by accelerated gradient descent."""
    weights = ahead = np.zeros(rows.shape[1], np.float32)
    for k in range(rounds):
        wrong = (1 / (1 + np.exp(-rows @ ahead)) - labels) / len(rows)
        last, weights = weights, ahead - 2.0 * (rows.T @ wrong + decay * ahead)
        ahead = weights + k / (k + 3) * (weights - last)
    return weights


@dataclass(frozen=True)
class QualityModel:
    """What was learnt: posterior by vote pattern, accuracy by heuristic, and the scorer's weights."""

    posterior: np.ndarray
    accuracy: np.ndarray
    weights: np.ndarray

    def judge(self, text: Column) -> Column:
        """Struct of ``label_posterior`` and ``score``, both from 0 (poor) to 1 (good).

        A text without words, or null, scores 0.
        """
        posterior, weights = self.posterior, self.weights

        @F.pandas_udf("label_posterior double, score double")
        def judged(texts: pd.Series) -> pd.DataFrame:
            found = [
                (posterior[pattern_number(votes(t))], 1 / (1 + np.exp(-float(features(t) @ weights)))) if t and not t.isspace() else (0.0, 0.0)
                for t in texts
            ]
            return pd.DataFrame(found, columns=["label_posterior", "score"])

        return judged(text.cast("binary"))


def _pattern(texts: pd.Series) -> pd.Series:
    return pd.Series([pattern_number(votes(t or b"")) for t in texts], dtype="int32")


def _example(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([(pattern_number(votes(t or b"")), features(t or b"").tobytes()) for t in texts], columns=["pattern", "features"])


def sampled(docs: DataFrame, share: float, id_col: str, text_col: str) -> DataFrame:
    """About ``share`` of the rows, the same in every run; copies of a text are thinned like other rows."""
    return docs.where(F.pmod(F.xxhash64(id_col, text_col), F.lit(2**30)) < int(share * 2**30))


def fit_quality(docs: DataFrame, text_col: str = "text", most_examples: int = 8000, id_col: str = "doc_id") -> QualityModel:
    """Learn from ``docs`` themselves.

    The label model counts the votes on all texts that have words.  The scorer learns from at most about
    ``most_examples`` of them, chosen by a hash of id and text so that reruns agree.
    """
    docs = docs.where(F.col(text_col).cast("string").rlike(r"\S"))
    text = F.col(text_col).cast("binary")
    with small_batches(docs.sparkSession):
        by_pattern = docs.select(F.pandas_udf(_pattern, "int")(text).alias("pattern")).groupBy("pattern").count().collect()
    counts = np.zeros(3 ** len(HEURISTICS))
    for pattern, n in by_pattern:
        counts[pattern] = n
    posterior, accuracy = label_model(counts)
    share = min(1.0, most_examples / max(1.0, counts.sum()))
    chosen = sampled(docs, share, id_col, text_col)
    example = F.pandas_udf(_example, "pattern int, features binary")
    with small_batches(docs.sparkSession):
        examples = chosen.select(example(text).alias("e")).select("e.*").limit(2 * most_examples).collect()
    if not examples:
        return QualityModel(posterior, accuracy, np.zeros(FEATURES + 3, np.float32))
    rows = np.frombuffer(b"".join(e.features for e in examples), np.float32).reshape(len(examples), -1)
    labels = posterior[[e.pattern for e in examples]].astype(np.float32)
    return QualityModel(posterior, accuracy, fit_scorer(rows, labels))


def scored(docs: DataFrame, least_score: float = 0.5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, label_posterior, score, kept`` for every row, judged by a model learnt from ``docs``."""
    model = fit_quality(docs, text_col, id_col=id_col)
    judged = docs.select(F.col(id_col), model.judge(F.col(text_col)).alias("j")).select(id_col, "j.*")
    return judged.withColumn("kept", F.col("score") >= least_score)


def keep_good(docs: DataFrame, least_score: float = 0.5, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` that score at least ``least_score``, unchanged."""
    model = fit_quality(docs, text_col, id_col=id_col)
    return docs.where(model.judge(F.col(text_col))["score"] >= least_score)
