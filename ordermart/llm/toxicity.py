"""Score toxicity with a subsequence string kernel and a support vector machine.

Two words are alike if they share subsequences of three characters; those with
gaps count less, so an insult with inserted characters stays close to the plain
one.  Nyström landmarks, a few hundred words, turn the kernel into vectors, on
which a linear support vector machine is trained.  Labels mark whole documents:
each toxic one is taken to hold a toxic word, at first the one whose subsequences
are typical of toxic documents, later the one that the machine itself ranks
highest.  A document scores as its most toxic word does.

Because the kernel is a sum over subsequences, the trained machine folds into one
weight for each of them, and scoring a text is a lookup.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.llm.common import draw

#: Labelled documents of each class that the machine is trained on, at most.
SAMPLE_DOCS = 1000
#: Words that the kernel compares others with.
LANDMARKS = 600
#: Distances between the three characters, and what each further place costs.
GAPS = ((1, 1), (1, 2), (2, 1), (1, 3), (2, 2), (3, 1))
DECAY = 0.6
#: Subsequences are counted in this many places.
PLACES = 1 << 15
#: Shares of documents well below this count as none.
RARE = 0.01
#: Words of each clean document that the machine learns from in a round: those it takes for the worst.
HARDEST = 5
#: Documents that score at least this much are toxic.
TOXIC = 0.7

_LETTER = np.array([chr(c).isalpha() for c in range(0x3000)])


class Subsequences:
    """The character subsequences of a text's words: place, weight and word of each, held in few bytes."""

    def __init__(self, text: str):
        chars = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
        letter = _LETTER[np.minimum(chars, len(_LETTER) - 1)] | (chars >= len(_LETTER))
        blank = (chars == 0x20) | ((chars >= 0x09) & (chars <= 0x0D))
        # Marks inside a word are dropped; a blank opens the word that follows it.
        chars = np.concatenate(([0], np.where(blank, 0, chars)[letter | blank])).astype(np.uint32)
        opens = chars == 0
        # Letters that stand alone one after another are one spaced-out word.
        at = np.flatnonzero(opens)
        single = np.diff(np.append(at, len(chars))) == 2
        joined = np.zeros(len(chars), bool)
        joined[at[1:][single[1:] & single[:-1]]] = True
        self.chars = chars[~joined]
        self.words = (np.cumsum(self.chars == 0) - 1).astype(np.int32)
        self.count = int(self.words[-1]) + 1
        mixed = self.chars * np.uint32(0x9E3779B1)
        place, word, self.lengths = [], [], []
        for a, b in GAPS:
            n = len(mixed) - a - b
            if n <= 0:
                self.lengths.append(0)
                continue
            same = self.words[:n] == self.words[a + b :]
            code = (mixed[:n] * np.uint32(31) + mixed[a : a + n]) * np.uint32(0x85EBCA6B) + mixed[a + b :]
            code ^= code >> np.uint32(15)
            place.append((code * np.uint32(0xC2B2AE35) >> np.uint32(17))[same].astype(np.uint16))
            word.append(self.words[:n][same])
            self.lengths.append(len(word[-1]))
        self.place = np.concatenate([np.empty(0, np.uint16), *place])
        self.word = np.concatenate([np.empty(0, np.int32), *word])

    @property
    def weight(self) -> np.ndarray:
        """Each subsequence's weight, by its gaps."""
        return np.repeat(np.array([DECAY ** (a + b) for a, b in GAPS], np.float32), self.lengths)

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Each word's score by the weights of its subsequences, whatever the word's length."""
        weight = self.weight
        total = np.bincount(self.word, weight * weights[self.place], self.count)
        norm = np.bincount(self.word, weight**2, self.count)
        return total / np.sqrt(np.maximum(norm, 1e-9))

    def spelled(self) -> list[bytes]:
        """The characters of each word."""
        at = np.append(np.flatnonzero(self.chars == 0), len(self.chars)) * 4
        data = self.chars.tobytes()
        return [data[a:b] for a, b in zip(at.tolist(), at[1:].tolist())]

    def unit(self, word: int) -> tuple[bytes, np.ndarray, np.ndarray]:
        """A word's characters, and the places and weights of its subsequences as a unit vector."""
        own = self.word == word
        weight = self.weight[own]
        length = np.sqrt(max(float((weight**2).sum()), 1e-9))
        return self.chars[self.words == word].tobytes(), self.place[own], weight / length


class Model:
    """A trained machine: a weight for each subsequence, and where the classes part."""

    def __init__(self, weights: np.ndarray, cut: float, slope: float):
        self.weights, self.cut, self.slope = weights.astype(np.float32), cut, slope

    def score(self, text: str | None) -> float:
        """How toxic the text is, from 0 to 1; ``TOXIC`` is where the classes part."""
        top = float(Subsequences(text or "").scores(self.weights).max())
        return float(1 / (1 + np.exp(-self.slope * (top - self.cut)) * (1 / TOXIC - 1)))


def train(toxic: list[str], clean: list[str], rounds: int = 5) -> Model:
    """Train on the texts of toxic and clean documents; without one of them nothing is toxic."""
    if not toxic or not clean:
        return Model(np.zeros(PLACES), 1.0, 50.0)
    sides = [[Subsequences(t) for t in toxic], [Subsequences(t) for t in clean]]
    shares = []
    for docs in sides:
        seen = np.zeros(PLACES)
        for d in docs:
            seen[np.unique(d.place)] += 1
        shares.append(seen / len(docs))
    # Subsequences that few documents hold say little.
    weights = np.log((shares[0] + RARE) / (shares[1] + RARE))
    harmless = {w for d in sides[1] for w in d.spelled()}
    suspects = [(d, [i for i, w in enumerate(d.spelled()) if w not in harmless]) for d in sides[0]]
    suspects = [(d, own) for d, own in suspects if own]
    if not suspects:
        return train([], clean)
    good: dict[bytes, tuple] = {}
    met: Counter[bytes] = Counter()
    for _ in range(rounds):
        # No word of a clean document can be what makes another one toxic.
        bad = [d.unit(max(own, key=d.scores(weights).__getitem__)) for d, own in suspects]
        for d in sides[1]:
            for word in map(d.unit, np.argsort(-d.scores(weights))[:HARDEST].tolist()):
                good[word[0]] = word
                met[word[0]] += 1
        bad += [_with_insertion(word, i) for i, word in enumerate(bad)]
        weights = _support_vectors(bad, list(good.values()), [met[w] for w in good])
    top = [np.array([d.scores(weights).max() for d in docs]) for docs in sides]
    cuts = np.unique(np.concatenate(top))
    hits = [len(t) - np.searchsorted(np.sort(t), cuts) for t in top]
    f1 = 2 * hits[0] / (hits[0] + hits[1] * len(top[0]) / len(top[1]) + len(top[0]))
    best = int(f1.argmax())
    cut = (cuts[best] + cuts[best - 1]) / 2 if best else cuts[0]
    spread = np.concatenate(top).std()
    return Model(weights, float(cut), float(4 / max(spread, 1e-6)))


def _with_insertion(word: tuple, i: int) -> tuple:
    """The word with one more letter inside, as those write it who avoid a filter."""
    chars = np.frombuffer(word[0], np.uint32)[1:].tobytes().decode("utf-32-le", "surrogatepass")
    at = 1 + i % max(len(chars) - 1, 1)
    return Subsequences(chars[:at] + "xzqkjw"[i % 6] + chars[at:]).unit(0)


def _support_vectors(bad: list[tuple], good: list[tuple], met: list[int], penalty: float = 0.3) -> np.ndarray:
    """Weights over all places of a linear machine on the landmarks' kernel vectors.

    ``met`` says how often each good word was met.
    """
    rng = np.random.default_rng(0)
    distinct = [list({u[0]: u for u in words}.values()) for words in (bad, good)]
    chosen = [words[i] for words in distinct for i in rng.permutation(len(words))[: LANDMARKS // 2]]
    landmarks = np.zeros((PLACES, len(chosen)), np.float32)
    for i, (_, place, weight) in enumerate(chosen):
        np.add.at(landmarks[:, i], place, weight)
    kernel = np.array([w @ landmarks[p] for _, p, w in chosen])
    values, vectors = np.linalg.eigh((kernel + kernel.T).astype(np.float64) / 2)
    held = values > 1e-3
    root = vectors[:, held] / np.sqrt(values[held])
    z = np.array([w @ landmarks[p] for _, p, w in bad + good]) @ root
    z = np.hstack((z, np.ones((len(z), 1))))
    y = np.repeat([1.0, -1.0], [len(bad), len(good)])
    # Squared hinge loss: solve for the words inside the margin until they stay the same.
    importance = np.concatenate((np.full(len(bad), 1 / len(bad)), np.array(met) / sum(met))) * len(y) / 2
    w, inside = np.zeros(z.shape[1]), np.ones(len(y), bool)
    for _ in range(30):
        s = z[inside] * importance[inside, None]
        w = np.linalg.solve(s.T @ z[inside] + penalty * np.eye(len(w)), s.T @ y[inside])
        now = y * (z @ w) < 1
        if (now == inside).all():
            break
        inside = now
    return landmarks @ (root @ w[:-1])


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCS) -> Model:
    """Train on up to ``sample`` labelled documents of each class, drawn evenly.

    ``labels`` has ``doc_id`` and ``toxic`` (1 or 0); other values are ignored.
    """
    ids = [
        labels.filter(F.col("toxic") == toxic).select("doc_id", "toxic").distinct()
        .orderBy(draw(F.col("doc_id")), "doc_id").limit(sample)
        for toxic in (1, 0)
    ]
    rows = docs.select("doc_id", "text").filter("text IS NOT NULL").join(F.broadcast(ids[0].unionAll(ids[1])), "doc_id")

    def learn(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "text"])
        model = train(*(rows["text"][rows["toxic"] == toxic].tolist() for toxic in (1, 0)))
        return pd.DataFrame({"weights": [model.weights.tobytes()], "cut": [model.cut], "slope": [model.slope]})

    # The sample is small enough for one task, which has more memory to spare than the driver.
    schema = "weights binary, cut double, slope double"
    learned = rows.select("doc_id", "text", "toxic").groupBy().applyInPandas(learn, schema).collect()
    if not learned:
        return train([], [])
    return Model(np.frombuffer(learned[0]["weights"], np.float32), learned[0]["cut"], learned[0]["slope"])


def toxicity(docs: DataFrame, model: Model) -> Column:
    """A column with the toxicity of ``text``, from 0 to 1; a NULL text scores as an empty one."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield texts.map(shared.value.score, na_action=None).astype(float)

    return score("text")
