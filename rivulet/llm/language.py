"""Language identification by cross-parsing entropy.

For every language a suffix automaton holds passages of labelled text.  A text to be judged is
cut into the longest pieces that occur there, across words: the better it fits the language, the
fewer pieces it takes.  Pieces times the bits needed to point at one of them estimate the
information a text carries under each language, and the cheapest language wins.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.llm.common import map_slices, replace_slices
from rivulet.llm.suffix_automaton import SuffixAutomaton, count_phrases
from rivulet.session import read_export

UNDETERMINED = "und"
#: The sample learned from: labels (the commonest), labelled rows of each, and passages of their texts.
LANGUAGES = 200
ROWS_PER_LANGUAGE = 500
PASSAGES_PER_LANGUAGE = 150
PASSAGE_CHARS = 200
#: Characters of text parsed under one language before the next one's turn.
GROUP_CHARS = 200_000

_NO_LETTERS = re.compile(r"[\W\d_]+")


def has_letter(text: str | None) -> bool:
    """Whether a text has a letter; number signs such as ½ are none."""
    return any(map(str.isalpha, text or ""))


def _spaced_words(text: str) -> str:
    """The text in lower case, everything between its words being one space."""
    return _NO_LETTERS.sub(" ", f" {text.lower()} ")


@dataclass(frozen=True)
class LanguageSample:
    """What a language is known by: its name and passages written in it."""

    name: str
    passages: tuple[str, ...]


def learn_languages(labelled: DataFrame, rows: int = ROWS_PER_LANGUAGE, passages: int = PASSAGES_PER_LANGUAGE,
                    languages: int = LANGUAGES) -> list[LanguageSample]:
    """Different passages of each ``lang``, from about ``rows`` labelled texts, the commonest language first.

    Passages come from anywhere in the whole texts; those of mislabelled texts are left out.  Rows without text or label are ignored.
    """
    labelled = labelled.select("text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    commonest = labelled.groupBy("lang").count().orderBy(F.col("count").desc(), "lang").limit(languages)
    sizes = {r["lang"]: r["count"] for r in commonest.collect()}
    if not sizes:
        return []
    million = 1_000_000
    share = F.create_map(*[F.lit(x) for name, n in sizes.items()
                           for x in (name, min(million, rows * million // n + 1))])
    chosen = labelled.where(F.rand(seed=7) * million < F.try_element_at(share, "lang"))
    pieces = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{PASSAGE_CHARS}}}"), F.lit(0))
    different = chosen.select("lang", F.explode(pieces).alias("passage")).where(r"passage RLIKE '\\p{L}'").distinct()
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("passage"), "passage"))
    found: dict[str, list[str]] = {name: [] for name in sizes}
    for row in different.withColumn("rank", rank).where(F.col("rank") <= passages).orderBy("lang", "rank").collect():
        found[row["lang"]].append(row["passage"])
    return _without_mislabelled([LanguageSample(name, tuple(texts)) for name, texts in found.items() if texts])


class CrossParser:
    """Judges texts by the languages learned."""

    def __init__(self, languages: list[LanguageSample]):
        samples = [[_spaced_words(passage) for passage in x.passages] for x in languages]
        self.names = [x.name for x in languages]
        self.automata = [SuffixAutomaton(sample).linked() for sample in samples]
        self.bits = [math.log2(1 + sum(map(len, sample))) for sample in samples]

    def judge(self, texts: Iterable[str | None]) -> Iterator[tuple[str, float]]:
        """(language, lead) of every text: how much cheaper the winner is than the runner-up, from 0 to 1.

        Texts are parsed in groups, under one language after the other.  An automaton is too large to
        stay in a processor's cache beside the others, and far slower to walk from memory.
        """
        group, chars = [], 0
        for text in texts:
            group.append(_spaced_words(text) if self.names and has_letter(text) else "")
            chars += len(group[-1])
            if chars >= GROUP_CHARS:
                yield from self._judge_group(group)
                group, chars = [], 0
        yield from self._judge_group(group)

    def _judge_group(self, group: list[str]) -> Iterator[tuple[str, float]]:
        by_language = [[count_phrases(start, words) * bits for words in group]
                       for start, bits in zip(self.automata, self.bits)]
        for at, words in enumerate(group):
            if not words:
                yield UNDETERMINED, 0.0
                continue
            costs = [of_texts[at] for of_texts in by_language]
            first, *others = sorted(costs)
            yield self.names[costs.index(first)], 1.0 - first / others[0] if others else 1.0


def _without_mislabelled(languages: list[LanguageSample]) -> list[LanguageSample]:
    """The samples without passages that read like another language.

    Each half of the passages is judged by the other half, so that none vouches for itself.  A language
    that would lose all its passages, or has a single one, keeps them.
    """
    kept: dict[str, list[str]] = {x.name: [] for x in languages}
    for half in (0, 1):
        parser = CrossParser([LanguageSample(x.name, x.passages[1 - half::2]) for x in languages if len(x.passages) > 1])
        for x in languages:
            passages = x.passages[half::2]
            for passage, (name, lead) in zip(passages, parser.judge(passages)):
                if name == x.name or lead == 0.0:
                    kept[x.name].append(passage)
    return [LanguageSample(x.name, tuple(kept[x.name]) if len(x.passages) > 1 and kept[x.name] else x.passages)
            for x in languages]


def predict_language(docs: DataFrame, languages: list[LanguageWords]) -> DataFrame:
    """``docs`` (doc_id, text and any columns to keep) with lang_pred and score.

    Columns that ``docs`` has under these two names are replaced.

    A text without letters, a null text, and every text when nothing was learned give
    ``und`` and 0.  Between equally cheap languages the more common one wins, at score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(languages)
    kept = [c for c in docs.columns if c not in ("text", "lang_pred", "score")]

    def begin():
        parser = CrossParser(shared.value)

        def work(batch):
            judged = list(parser.judge(text.as_py() for text in batch.column(len(kept))))
            return {**{c: batch.column(i) for i, c in enumerate(kept)},
                    "lang_pred": [j[0] for j in judged], "score": [j[1] for j in judged]}
        return work

    rows = docs.select(*kept, "text")
    types = ", ".join(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in kept)
    return map_slices(rows, begin, f"{types}, lang_pred string, score double")


def label_by_language(docs: DataFrame) -> DataFrame:
    """The documents whose language can be told, ``lang`` being the one their text is in.

    The languages are learned from the documents' own ``lang``, which single rows may have wrong or
    lack.  Where no row names one, every document with a letter stays as ``und``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(learn_languages(docs))

    def begin():
        if not shared.value:
            return lambda texts: [UNDETERMINED if has_letter(text) else None for text in texts]
        parser = CrossParser(shared.value)

        def languages(texts):
            return [None if name == UNDETERMINED else name for name, _ in parser.judge(texts)]
        return languages

    named = docs.withColumn("lang", F.col("lang").cast("string"))
    return replace_slices(named, "text", "lang", begin)


def _held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    docs = read_export(spark, tables_dir, "documents")
    languages = learn_languages(docs.where(~_held_out()))
    return predict_language(docs.select("doc_id", _held_out().alias("held_out"), "text"), languages)
