"""Toxicity of text that may be disguised, by a noisy-channel model.

Writers hide words behind look-alike characters, stray separators, stretched letters and
spaces between letters.  Every such word is decoded first: each character can stand for
several letters or for none, and a Viterbi search picks the reading that a character
model of ordinary text finds likeliest.  Restored words are then scored by how much more
often they, or words beginning like them, occur in texts labelled toxic.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.common import SLICE_ROWS, WordCache, map_slices, stored
from rivulet.session import read_export

#: Labelled texts learned from, at most about this many.
TRAINING_ROWS = 10_000
#: How much text a task remembers the evidence of, word by word; takes up to about 200 MB.
CACHE_CHARS = 16_000_000
#: Letters from here on are ideographs and syllables, which nothing else stands for.  The character model
#: sees them as one letter, so it stays as small as alphabets are, whatever the texts.
_FIRST_IDEOGRAPH = "\u2e80"
_IDEOGRAPH, _IDEOGRAPHS = "\u4e00", re.compile(f"[{_FIRST_IDEOGRAPH}-\U0010ffff]")

#: What a character in a disguised word may stand for.
LOOKALIKES = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b",
              "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l",
              "¡": "i", "*": "aeiou", "#": "h"}
#: Costs in nats of a substitution, a dropped separator, a dropped look-alike, and of dropping
#: a repeat of a character that the word stretches, or merely doubles.
_SUBSTITUTE, _DROP_MARK, _DROP_LOOKALIKE, _DROP_REPEAT, _DROP_DOUBLE = 1.0, 1.0, 8.0, 0.3, 4.0
_DOUBLED = re.compile(r"(.)\1")
_STRETCHED = re.compile(r"(.)\1\1")
_GAP = re.compile(r" {2,}")
#: Cost in nats of ending a word at a single space between spelled-out letters; wider gaps end words freely.
_BREAK = 3.0
#: Three or more single characters in a row, as in a word spelled out.
_SPACED = re.compile(r"(?<!\S)\S(?:[ \t]+\S(?!\S)){2,}")
_EDGES = ".,;:!?\"'()[]{}«»„“”…-"
_LETTERS = re.compile(r"[^\W\d_]+")
_DIGIT, _MARK = re.compile(r"\d"), re.compile(r"[\W_]")
#: Costs in nats of one digit among ten and one mark among thirty, which the character model does not tell apart.
_ANY_DIGIT, _ANY_MARK = math.log(10), math.log(30)


def bare(chunk: str) -> str:
    """A chunk in lower case, without the punctuation around it."""
    return chunk.lower().rstrip(_EDGES).lstrip("\"'([{«„“…-.,;:?")


def _triples_of(words: Counter) -> Counter:
    alike: dict[int, list[str]] = defaultdict(list)  # the parts of all words that occur equally often
    for chunk, count in words.items():
        word = bare(chunk)
        alike[count].extend([word] if word.isalpha() else
                            _LETTERS.findall(word) or ([_MARK.sub("#", _DIGIT.sub("0", word))] if word else []))
    triples: Counter = Counter()
    for count, parts in alike.items():
        line = f"^^{'$^^'.join(parts)}$"
        line = line if line.isascii() else _IDEOGRAPHS.sub(_IDEOGRAPH, line)
        for triple, times in Counter([line[i:i + 3] for i in range(len(line) - 2)]).items():
            if "$" not in triple[:2]:  # else it spans two words
                triples[triple] += times * count
    return triples


def letter_triples(texts: DataFrame) -> dict[str, int]:
    """How often three characters follow each other in the words of every ``text``.

    ^ and $ stand for the edges of a word, 0 for any digit and # for any mark in words
    without letters, and one ideograph for all.  Each task adds up its own texts first, so little is moved.
    """
    def run(batches):
        def table(triples: Counter) -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"triple": list(triples), "n": list(triples.values())},
                                              schema=pa.schema([("triple", pa.string()), ("n", pa.int64())]))

        words: Counter = Counter()
        chars = 0
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                for text in batch.column(0).slice(start, SLICE_ROWS).to_pylist():
                    words.update(text.split())
                    chars += len(text)
                if len(words) > 300_000 or chars > 20_000_000:
                    yield table(_triples_of(words))
                    words.clear()
                    chars = 0
        yield table(_triples_of(words))

    counted = (texts.where("text IS NOT NULL").select("text").mapInArrow(run, "triple string, n long")
                    .groupBy("triple").agg(F.sum("n").alias("n")))
    return {r["triple"]: r["n"] for r in counted.collect()}  # triples of alphabets, whatever the input


class LetterModel:
    """Letter trigrams of words, with add-k smoothing; gives costs in nats."""

    def __init__(self, triples: dict[str, int], smoothing: float = 0.05):
        pairs: dict[str, float] = defaultdict(float)
        for triple, count in triples.items():
            pairs[triple[:2]] += count
        letters = len({triple[2] for triple in triples}) + 1
        self.unseen = {pair: math.log((n + smoothing * letters) / smoothing) for pair, n in pairs.items()}
        self.uniform = math.log(letters)
        self.seen = {triple: math.log((pairs[triple[:2]] + smoothing * letters) / (n + smoothing))
                     for triple, n in triples.items()}

    def cost(self, context: str, letter: str) -> float:
        known = self.seen.get(context + letter)
        return self.unseen.get(context, self.uniform) if known is None else known


class Restorer:
    """Decodes disguised words."""

    def __init__(self, model: LetterModel):
        self.model = model

    def restore(self, chunk: str) -> str:
        """The lower-case word a chunk stands for; unchanged when nothing hides it."""
        word = bare(chunk)
        return word if word.isalpha() and not _DOUBLED.search(word) else self.decode(word)

    def join_spaced(self, text: str) -> str:
        """Write words spelled out with spaces between their letters as words."""
        return _SPACED.sub(lambda m: self.decode(_GAP.sub("  ", m[0].lower().replace("\t", " "))), text)

    def decode(self, word: str) -> str:
        """Viterbi search over the readings of every character; a state is the last two letters.

        A space is either dropped or ends a word; two spaces stand for any wider gap.  Where no letter stands beside them, or
        spaces do, digits and marks may also stand for themselves.
        """
        cost = self.model.cost
        literal = " " in word or not any(map(str.isalpha, word))
        stretched = set(_STRETCHED.findall(word.replace(" ", "")))
        best: dict[str, tuple[float, tuple | None]] = {"^^": (0.0, None)}  # text so far as a linked list
        before = ""
        for at, symbol in enumerate(word):
            if symbol == " ":
                price = 0.0 if word[at + 1:at + 2] == " " else _BREAK
                ended = min(((total + (price + cost(context, "$") if context != "^^" else 0.0), context, text)
                             for context, (total, text) in best.items()), key=lambda option: option[0])
                best["^^"] = (ended[0], ended[2] if ended[1] == "^^" else (ended[2], " "))
                continue
            if symbol != before and symbol.isalpha():  # most letters have one reading only
                letter = symbol if symbol < _FIRST_IDEOGRAPH else _IDEOGRAPH
                following = {}
                for context, (total, text) in best.items():
                    state, value = context[1] + letter, total + cost(context, letter)
                    if state not in following or value < following[state][0]:
                        following[state] = (value, (text, symbol))
                best, before = following, symbol
                continue
            likes = LOOKALIKES.get(symbol, "")
            # What the model sees, the price, and what is written.
            readings = [(symbol if symbol < _FIRST_IDEOGRAPH else _IDEOGRAPH, 0.0, symbol)] if symbol.isalpha() else [
                *((letter, _SUBSTITUTE, letter) for letter in likes),
                ("", _DROP_LOOKALIKE if likes else _DROP_MARK, "")]
            if literal and not symbol.isalpha():
                readings.append(("0", _ANY_DIGIT, symbol) if symbol.isdecimal() else ("#", _ANY_MARK, symbol))
            if symbol == before:
                readings.append(("", _DROP_REPEAT if symbol in stretched else _DROP_DOUBLE, ""))
            following = {}
            for context, (total, text) in best.items():
                for letter, price, written in readings:
                    state = context[1] + letter if letter else context
                    value = total + price + (cost(context, letter) if letter else 0.0)
                    if state not in following or value < following[state][0]:
                        following[state] = (value, (text, written) if letter else text)
            best, before = following, symbol
        _, text = min(((total + cost(context, "$"), text) for context, (total, text) in best.items()),
                      key=lambda option: option[0])
        letters = []
        while text:
            text, letter = text
            letters.append(letter)
        return "".join(reversed(letters))


def features_of(word: str) -> list[str]:
    """The word and its beginnings, which carry over to inflected forms."""
    return [f"{word}$", *(word[:n] for n in (4, 5, 6) if len(word) >= n)]


class ToxicityModel:
    """Letter model, feature weights and the curve from evidence to probability."""

    def __init__(self, triples: dict[str, int], weights: dict[str, float], curve: tuple[float, float]):
        self.triples, self.weights, self.curve = triples, weights, curve

    def scorer(self):
        """A function from text to probability, with its own word cache."""
        restorer, weights = Restorer(LetterModel(self.triples)), self.weights
        evidence = WordCache(lambda chunk: max([weights.get(f, 0.0) for f in features_of(restorer.restore(chunk))]),
                             CACHE_CHARS)
        base, slope = self.curve

        def score(text: str | None) -> float:
            total = sum(map(evidence.__getitem__, restorer.join_spaced(text or "").split()))
            evidence.trim()
            return 1 / (1 + math.exp(-max(-30.0, min(30.0, base + slope * math.log1p(total)))))
        return score


def _fit_curve(rows: list[tuple[float, int]]) -> tuple[float, float]:
    """Logistic regression of the label on log(1 + evidence), by Newton's method."""
    if not rows:
        return -3.0, 1.0
    x = np.array([[1.0, math.log1p(e)] for e, _ in rows])
    y = np.array([label for _, label in rows], float)
    weight = np.array([-1.0, 1.0])
    penalty = np.diag([1e-3, 0.05])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weight, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (y - p) - penalty @ weight)
        weight = weight + np.clip(step, -3, 3)
        if abs(step).max() < 1e-6:
            break
    return float(weight[0]), float(weight[1])


def _weight(bad: int, all_bad: int, good: int, all_good: int) -> float:
    """Logarithm of how much likelier a feature is in toxic texts, on the cautious side.

    Both counts are moved by their standard error, so that rare coincidences weigh nothing.
    """
    return math.log((max(bad - math.sqrt(bad), 0) + 0.01) / (all_bad + 1) * (all_good + 1)
                    / (good + math.sqrt(good) + 1))


def _weights(rows: list, halves: tuple[int, ...], sizes: dict[tuple[int, int], int]) -> dict[str, float]:
    all_bad, all_good = (sum(sizes.get((h, t), 0) for h in halves) for t in (1, 0))
    found = {r["feature"]: _weight(sum(r[f"bad{h}"] for h in halves), all_bad,
                                   sum(r[f"good{h}"] for h in halves), all_good) for r in rows}
    return {feature: weight for feature, weight in found.items() if weight > 1.5}


def learn_toxicity(labelled: DataFrame, texts: DataFrame | None = None) -> ToxicityModel:
    """Learn from (text, toxic) rows; pass a bounded number of them.

    The character model is counted on every row of ``texts``, which need no labels; without
    them, on the labelled rows.
    The curve is fitted on evidence that each half of the rows gets from weights learned on
    the other half, so it sees evidence as it looks on unseen text.
    """
    spark = labelled.sparkSession
    sample = labelled.where("text IS NOT NULL AND toxic IS NOT NULL").select("text", F.col("toxic").cast("int"))
    sample = stored(sample.withColumn("half", (F.rand(seed=11) < 0.5).cast("int")), "toxicity-sample")
    counts = letter_triples(sample if texts is None else texts)
    shared = spark.sparkContext.broadcast(counts)

    def begin():
        restorer = Restorer(LetterModel(shared.value))
        restore = WordCache(restorer.restore)

        def work(batch):
            out = {"feature": [], "toxic": [], "half": []}
            for text, toxic, half in zip(*(column.to_pylist() for column in batch.columns)):
                own = {f for c in restorer.join_spaced(text).split() for f in features_of(restore[c])}
                out["feature"].extend(own)
                out["toxic"].extend([toxic] * len(own))
                out["half"].extend([half] * len(own))
                restore.trim()
            return out
        return work

    sizes = {(r["half"], r["toxic"]): r["count"] for r in sample.groupBy("half", "toxic").count().collect()}
    seen = map_slices(sample, begin, "feature string, toxic int, half int")
    tallies = [F.count_if((F.col("half") == half) & (F.col("toxic") == toxic)).alias(f"{name}{half}")
               for half in (0, 1) for toxic, name in ((0, "good"), (1, "bad"))]
    bad, good = F.col("bad0") + F.col("bad1"), F.col("good0") + F.col("good1")
    share = sum(n for (_, t), n in sizes.items() if t == 1) / max(1, sum(sizes.values()))
    # As many as the labelled rows, whose number is bounded, have telling words.
    features = seen.groupBy("feature").agg(*tallies).where((bad >= 3) & (bad > 3 * share * (bad + good))).collect()
    scored = []
    for half in (0, 1):
        other = ToxicityModel(counts, _weights(features, (1 - half,), sizes), (0.0, 1.0))
        scored += _evidence(sample.where(F.col("half") == half), other).collect()
    curve = _fit_curve([(r["evidence"], r["toxic"]) for r in scored])
    return ToxicityModel(counts, _weights(features, (0, 1), sizes), curve)


def _evidence(sample: DataFrame, model: ToxicityModel) -> DataFrame:
    """(evidence, toxic) of labelled rows, read back from the score of an identity curve."""
    shared = sample.sparkSession.sparkContext.broadcast(model)

    def begin():
        score = shared.value.scorer()

        def work(batch):
            odds = [(p := score(text)) / (1 - p) for text in batch.column(0).to_pylist()]
            return {"evidence": [o - 1 for o in odds], "toxic": batch.column(1)}
        return work
    return map_slices(sample.select("text", F.col("toxic").cast("int")), begin, "evidence double, toxic int")


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` (doc_id, text and any columns to keep) with score and predicted.

    Columns that ``docs`` has under these two names are replaced.

    The score is the estimated probability of the label toxic, from the whole text;
    predicted is 1 from 0.5 on.  Null and empty texts get the score of a text without any
    sign of toxicity.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in docs.columns if c not in ("text", "score", "predicted")]

    def begin():
        score = shared.value.scorer()

        def work(batch):
            scores = [score(text) for text in batch.column(len(kept)).to_pylist()]
            return {**{c: batch.column(i) for i, c in enumerate(kept)},
                    "score": scores, "predicted": [int(s >= 0.5) for s in scores]}
        return work

    rows = docs.select(*kept, "text")
    types = ", ".join(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in kept)
    return map_slices(rows, begin, f"{types}, score double, predicted int")


def _held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is toxic, learned from four fifths of the labels."""
    docs = read_export(spark, tables_dir, "documents").select("doc_id", "text")
    labels = (read_export(spark, tables_dir, "labels").where("doc_id IS NOT NULL AND toxic IS NOT NULL")
              .where(~_held_out()).select("doc_id", "toxic"))
    share = min(1.0, TRAINING_ROWS / max(1, labels.count()))
    chosen = labels.where(F.rand(seed=3) < share).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    # About TRAINING_ROWS small rows, so the documents need not move to meet them.
    model = learn_toxicity(docs.join(F.broadcast(chosen), "doc_id"), docs)
    return score_toxicity(docs.select("doc_id", _held_out().alias("held_out"), "text"), model)
