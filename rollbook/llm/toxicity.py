"""Toxicity of documents, seen through simple disguises.

Toxic words get past word lists as ``1d10t``, ``i d i o t`` or ``idiooot``.
This treats what is written as a noisy copy of what was meant: every
suspicious token becomes a lattice of characters it may stand for, and Viterbi
decoding finds the most likely path under a character model counted over the
whole corpus.  Original and restored words are then scored together.

Word evidence is learnt from labelled documents: for whole words and their
first letters, the log odds of a toxic label, less two standard errors, so
that what was seen rarely weighs little.  A document's strongest words go
through a logistic function fitted on labelled documents kept apart.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.columns import keeps_columns
from rollbook.llm.words import slices, text_buffer

#: What a character in disguise may stand for.
STANDS_FOR = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c"}
#: Cost, in nats, of a disguised character, and of a character left as a symbol.
DISGUISE, SYMBOL = 0.5, 6.0
SPACED = re.compile(r"(?<!\S)(?:[^\s.,][ .*_-]){3,}[^\s.,](?![^\s.,!?])")
RUN = re.compile(r"(.)\1*", re.DOTALL)
THRICE = re.compile(r"(.)\1\1")
EDGE = ".,;:!?\"'()[]{}<>*_-"
#: Longest stretch that is decoded, with runs of one character cut to three; longer ones are keys, not words.
LONGEST = 40
#: What parts the words of a longer token: characters that stand for no letter.
PARTS = re.compile(r"[^\w@$!|+(]+|_+")
#: Hash slots of the character model.
SLOTS = 1 << 18
#: How the text before a decoded word is taken to end.
BEFORE = b"he "
LOWER = np.arange(256, dtype=np.uint32)
LOWER[65:91] += 32
REMEMBERED = 400_000


def _slot(key):
    return (key * 2654435761 & 0xFFFFFFFF) >> 14


class CharacterModel:
    """Chance of a byte after the three before it, from hashed counts."""

    def __init__(self, counts: np.ndarray):
        self.four, self.three = counts
        self.known: dict[bytes, float] = {}

    def cost(self, gram: bytes) -> float:
        if gram not in self.known:
            key = int.from_bytes(gram, "big")
            share = (self.four[_slot(key)] + 0.05) / (self.three[_slot(key >> 8)] + 0.05 * 256)
            self.known[gram] = -math.log(min(1.0, share))
        return self.known[gram]

    def decode(self, lattice: list[list[tuple[str, float]]]) -> str:
        """The cheapest choice of one (text, cost) from each step of the lattice."""
        paths = {BEFORE: (0.0, "")}
        for step in lattice:
            best: dict[bytes, tuple[float, str]] = {}
            for context, (cost, text) in paths.items():
                for more, price in step:
                    last, total = context, cost + price
                    for byte in more.encode():
                        gram = last + bytes([byte])
                        total, last = total + self.cost(gram), gram[1:]
                    if last not in best or total < best[last][0]:
                        best[last] = total, text + more
            paths = best
        return min(paths.values())[1]


def count_characters(docs: DataFrame) -> np.ndarray:
    """Hashed counts of all four-byte and three-byte runs of the corpus, ASCII in lower case."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(2 * SLOTS, dtype=np.int64)
        for batch in slices(batches, size=1 << 20):
            data = LOWER[text_buffer(batch.column("text"))[0]]
            if len(data) > 3:
                three = (data[:-2] << np.uint32(16)) | (data[1:-1] << np.uint32(8)) | data[2:]
                four = (three[:-1] << np.uint32(8)) | data[3:]
                for part, keys in enumerate((four, three)):
                    slots = (keys * np.uint32(2654435761)) >> np.uint32(14)
                    found[part * SLOTS : (part + 1) * SLOTS] += np.bincount(slots, minlength=SLOTS)
        kept = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(kept), pa.array(found[kept])], ["slot", "n"])

    rows = docs.select("text").mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(2 * SLOTS, dtype=np.float64)
    out[rows["slot"].to_numpy(dtype=np.int64)] = rows["n"]
    return out.reshape(2, SLOTS)


def lattice_of(written: str, spaced: bool = False) -> list[list[tuple[str, float]]]:
    """What each character may stand for, what a run of one may shrink to, and where words may end."""
    steps: list[list[tuple[str, float]]] = []
    for run in RUN.finditer(written):
        char, size = run[1], len(run[0])
        options = [(c, DISGUISE) for c in STANDS_FOR.get(char, "")]
        options.append((char, 0.0 if char.isalpha() else SYMBOL))
        if size == 1:
            steps.append(options)
        elif size == 2:
            steps.append([(2 * c, 2 * p) for c, p in options])
        else:
            steps.append([(n * c, p + DISGUISE) for c, p in options for n in (1, 2)])
        if spaced:
            steps.append([("", 0.0), (" ", 0.0)])
    return steps


def features(word: str) -> list[str]:
    """A word and its first 4, 5 and 6 letters."""
    return [word, *(f"{word[:n]}-" for n in (4, 5, 6) if len(word) >= n)]


@dataclass
class ToxicityModel:
    """All that scoring needs; small, whatever the corpus's size."""

    characters: np.ndarray
    weights: dict[str, float] = field(default_factory=dict)
    curve: tuple[float, ...] = (-4.0, 0.0, 0.0, 0.0)


class Reader:
    """Turns texts into restored words and scores, remembering words it has seen."""

    def __init__(self, model: ToxicityModel):
        self.model, self.characters = model, CharacterModel(model.characters)
        self.seen: dict[str, float] = {}

    def restored(self, token: str) -> list[str]:
        """The word in a token, and what it may have been meant to be."""
        token = RUN.sub(lambda run: run[0][:3], token)
        if len(token) > LONGEST:
            parts = [part for part in PARTS.split(token) if 0 < len(part) <= LONGEST]
            return [token.strip(EDGE), *(word for part in parts for word in self.restored(part))]
        word = token.strip(EDGE)
        if word.isalpha() and not THRICE.search(word) and len(word) >= len(token) - 2:
            return [word]
        if not any(map(str.isalpha, token)):
            return [word]
        return list({word, *(self.characters.decode(lattice_of(t)).strip(EDGE) for t in {token.rstrip(".,;:!?"), word} if t)})

    def spaced(self, text: str) -> list[str]:
        """Words that were written letter by letter."""
        found = (m[0][::2] for m in SPACED.finditer(text))
        return [w for letters in found for w in (letters, *self.characters.decode(lattice_of(letters, True)).split())]

    def words(self, text: str) -> set[str]:
        text = text.lower()
        return {w for token in set(text.split()) for w in self.restored(token)}.union(self.spaced(text))

    def weight(self, token: str) -> float:
        if token not in self.seen:
            if len(self.seen) >= REMEMBERED:
                self.seen.clear()
            get = self.model.weights.get
            self.seen[token] = max(get(f, 0.0) for w in self.restored(token) for f in features(w))
        return self.seen[token]

    def strongest(self, text: str) -> list[float]:
        """Weights of the three strongest words."""
        text = text.lower()
        found = [w for w in map(self.weight, set(text.split())) if w]
        found += [w for w in map(self.weight, self.spaced(text)) if w]
        return (sorted(found, reverse=True) + [0.0] * 3)[:3]

    def score(self, text: str) -> float:
        bias, *slopes = self.model.curve
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, bias + sum(a * b for a, b in zip(slopes, self.strongest(text)))))))


def fit_curve(x: np.ndarray, y: np.ndarray) -> tuple[float, ...]:
    """Ridge-regularised logistic regression by Newton's method."""
    x = np.column_stack([np.ones(len(x)), x])
    w = np.zeros(x.shape[1])
    ridge = np.diag([0.01] + [0.1] * (x.shape[1] - 1))
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (y - p) - ridge @ w)
        w += step * min(1.0, 4 / max(1e-9, np.abs(step).max()))
    return tuple(w.tolist())


def fit_toxicity(docs: DataFrame, labels: DataFrame, most_rows: int = 20_000) -> ToxicityModel:
    """Learn from at most ``most_rows`` labelled documents, drawn by a hash of their ids.

    The character model counts all of ``docs``.  Three quarters of the drawn
    rows give the word weights, the rest the curve.  Without labels of both
    kinds, the model scores every text low.
    """
    spark = docs.sparkSession
    model = ToxicityModel(count_characters(docs))
    drawn = (
        labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("long").alias("_toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows)
        .withColumn("_part", F.pmod(F.xxhash64(F.lit(1), "doc_id"), F.lit(4)))
    )
    rows = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("text", "_toxic", "_part")  # most_rows at most
    shared = spark.sparkContext.broadcast(model)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(shared.value)
        for batch in batches:
            found = (Counter(), Counter())
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("_toxic").to_pylist()):
                found[toxic].update({f for w in reader.words(text or "") if len(w) <= LONGEST for f in features(w)} | {""})
            for toxic, counts in enumerate(found):
                n = list(counts.values())
                yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array([x * (1 - toxic) for x in n], pa.int64()), pa.array([x * toxic for x in n], pa.int64())], ["feature", "clean", "toxic"])

    counted = rows.where("_part > 0").mapInArrow(count, "feature string, clean long, toxic long").groupBy("feature").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    counted = counted.where("toxic >= 3 and toxic * 3 >= clean or feature = ''").toPandas()
    counts = {f: (a, b) for f, a, b in zip(counted["feature"], counted["clean"], counted["toxic"])}
    clean, toxic = counts.pop("", (0, 0))
    if not clean or not toxic:
        return model
    for name, (a, b) in counts.items():
        odds = math.log((b + 0.5) / (toxic + 1)) - math.log((a + 0.5) / (clean + 1))
        low = odds - 2 * math.sqrt(1 / (a + 0.5) + 1 / (b + 0.5))
        if low > 0:
            model.weights[name] = low
    learnt = spark.sparkContext.broadcast(model)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(learnt.value)
        for batch in batches:
            top = np.array([reader.strongest(t or "") for t in batch.column("text").to_pylist()], dtype=np.float64).reshape(-1, 3)
            yield pa.RecordBatch.from_arrays([*(pa.array(top[:, i]) for i in range(3)), batch.column("_toxic")], ["a", "b", "c", "toxic"])

    kept = rows.where("_part = 0").mapInArrow(measure, "a double, b double, c double, toxic long").toPandas()
    if kept["toxic"].nunique() == 2:
        model.curve = fit_curve(kept[["a", "b", "c"]].to_numpy(), kept["toxic"].to_numpy(dtype=np.float64))
    else:
        model.curve = (-4.0, 1.0, 1.0, 0.0)
    return model


def with_toxicity(docs: DataFrame, model: ToxicityModel, name: str = "score") -> DataFrame:
    """``docs`` with a score from 0 to 1, which replaces a column of that name.

    Only the text is looked at; a null one counts as empty and scores low.
    """
    docs = docs.drop(name)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(shared.value)
        for batch in slices(batches):
            yield batch.append_column(name, pa.array([reader.score(t or "") for t in batch.column("text").to_pylist()], pa.float64()))

    return docs.mapInArrow(score, docs.withColumn(name, F.lit(0.0)).schema)


@keeps_columns("doc_id", "text")
def drop_toxic(docs: DataFrame, labels: DataFrame, most: float = 0.5) -> DataFrame:
    """The documents that score below ``most``, with all their columns.

    A null text counts as empty.  Repeated rows share their score, so all of them stay or go.
    """
    return with_toxicity(docs, fit_toxicity(docs, labels), "_toxicity").where(F.col("_toxicity") < most).drop("_toxicity")
