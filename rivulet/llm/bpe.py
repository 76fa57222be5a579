"""BPE encoding by dynamic programming over prefixes.

The encoding of a prefix ends in exactly one token, so it is enough to store that last
token for every prefix of a word: it is the vocabulary string ending there whose
neighbour, the last token of the prefix before it, would stay separate from it under the
merge rules.  A suffix automaton of the vocabulary bounds how long such a string can be.
Following the last tokens back from the word's end gives the ids.

How a prefix goes on depends only on the starts of vocabulary strings it ends in and on the
last tokens before them.  Prefixes alike in these are worked out once, whatever their word.
"""

from __future__ import annotations

import hashlib
from array import array

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from rivulet.llm.common import WordCache, filter_slices, map_slices
from rivulet.llm.pretokens import WordBpe, tokenizer_json
from rivulet.llm.suffix_automaton import PackedAutomaton, SuffixAutomaton
from rivulet.session import read_export


class _Match:
    """A piece of the vocabulary matched at some position, with what can follow and end there."""

    __slots__ = ("state", "text", "then", "inner", "final", "begun", "open")

    def __init__(self, state: int, text: str, inner: list, final: list, begun: list[int]):
        self.state, self.text, self.inner, self.final = state, text, inner, final
        self.begun = begun  # lengths of the ends of the text with which a longer token begins
        self.open = text[len(text) - begun[-1]:]  # the longest of these ends
        self.then: dict[str, _Match] = {}


class _Prefix(dict):
    """All prefixes that go on alike; holds the prefix that follows with each next symbol."""

    __slots__ = ("match", "token", "last", "encoder")

    def __init__(self, encoder: PrefixEncoder, match: _Match, last: tuple):
        super().__init__()
        self.encoder, self.match = encoder, match
        self.token = last[0]  # the last token
        self.last = last  # the same of prefixes 0, 1, 2, ... symbols shorter, where still needed; then match.open

    def __missing__(self, symbol: str) -> _Prefix:
        value = self[symbol] = self.encoder.follow(self, symbol)
        return value


class PrefixEncoder:
    """Encodes and decodes with the vocabulary of a word-end BPE file.

    Beyond ``most_prefixes`` remembered prefixes it starts afresh; the ids do not depend on it.
    """

    def __init__(self, content: str, most_prefixes: int = 200_000):
        self.most_prefixes = most_prefixes
        bpe = self.bpe = WordBpe(content)
        self.strings = {i: s for s, i in [*bpe.vocab.items(), *bpe.special.items()]}
        #: The two ids each token was merged from, as left * width + right, and the rank of that merge.
        self.halves: dict[int, int] = {}
        self.born: dict[int, int] = {}
        for pair, rank in bpe.ranks.items():
            if bpe.made[rank] not in self.born:
                self.halves[bpe.made[rank]] = pair
                self.born[bpe.made[rank]] = rank
        self.sizes = {i: len(s.removesuffix(bpe.end)) for s, i in bpe.vocab.items()}
        ends = {s.removesuffix(bpe.end) for s in bpe.vocab if s != bpe.end}
        self.automaton = PackedAutomaton(SuffixAutomaton(sorted(ends)))
        self._starts = {s[:size] for s in ends for size in range(len(s))}
        self._start = _Match(0, "", [], [], [0])
        self._matches: dict[str, _Match] = {}  # at most one for each substring of the vocabulary
        self._prefixes: dict[tuple, _Prefix] = {}
        self._forget()

    def _forget(self) -> None:
        """Start afresh with the empty prefix."""
        for prefix in self._prefixes.values():
            prefix.clear()  # prefixes can lead back to each other, which would keep them in memory
        self._prefixes.clear()
        self._first = _Prefix(self, self._start, (-1, ""))

    def _stay_separate(self, pair: int) -> bool:
        """Whether two adjacent tokens, left * width + right, survive all merges across their border.

        Runs the merges backwards.  At any time one fragment touches the border on each
        side; their merge must not come before the merge that next swallows one of them.
        """
        if pair < 0:  # nothing stands before the first token
            return True
        ranks, width, born, halves = self.bpe.ranks, self.bpe.width, self.born, self.halves
        left, right = divmod(pair, width)
        limit = len(self.bpe.made)
        while ranks.get(left * width + right, limit) >= limit:
            born_left, born_right = born.get(left, -1), born.get(right, -1)
            if born_left == born_right == -1:
                return True
            if born_left > born_right:
                limit, left = born_left, halves[left] % width
            else:  # of equal merges the leftmost runs first, so one across would precede this
                limit, right = born_right + 1, halves[right] // width
        return False

    def _ending(self, match: str, end: str) -> list[tuple[int, int]]:
        """(length, id) of the tokens that are suffixes of a matched piece, longest first."""
        out = []
        for size in range(len(match), 0, -1):
            token = self.bpe.vocab.get(match[-size:] + end)
            if token is not None:
                symbols = [self.bpe.vocab[c] for c in match[-size:]]
                symbols[-1] = self.bpe.vocab[match[-1] + end]
                if self.bpe.merge(symbols) == [token]:  # others never come out of merging
                    out.append((size, token))
        return out

    def _advance(self, match: _Match, symbol: str) -> _Match:
        """The longest piece of the vocabulary ending in ``symbol``, by the suffix automaton."""
        automaton, state, length = self.automaton, match.state, len(match.text)
        while (following := automaton.step(state, symbol)) < 0:
            state = automaton.links[state]
            length = automaton.lengths[state]
        text = (match.text[len(match.text) - length:] if length else "") + symbol
        if text not in self._matches:
            self._matches[text] = _Match(following, text,
                                         self._ending(text, ""), self._ending(text, self.bpe.end),
                                         [n for n in range(len(text) + 1) if text[len(text) - n:] in self._starts])
        match.then[symbol] = self._matches[text]
        return self._matches[text]

    def _last_token(self, last: tuple, tokens: list[tuple[int, int]]) -> int:
        """The one of the tokens ending here that stays separate from the token before it."""
        width = self.bpe.width
        for size, token in tokens:
            if self._stay_separate(last[size - 1] * width + token):
                return token
        raise ValueError("the vocabulary lacks a symbol")

    def follow(self, prefix: _Prefix, symbol: str) -> _Prefix:
        """The prefix one symbol longer."""
        match = prefix.match.then.get(symbol) or self._advance(prefix.match, symbol)
        before = (self._last_token(prefix.last, match.inner), *prefix.last)
        last = [-1] * (match.begun[-1] + 1)
        for size in match.begun:
            last[size] = before[size]
        key = *last, match.open
        following = self._prefixes.get(key)
        if following is None:
            if len(self._prefixes) >= self.most_prefixes:
                self._forget()
            following = self._prefixes[key] = _Prefix(self, match, key)
        return following

    def _end(self, prefix: _Prefix, symbol: str) -> int:
        match = prefix.match.then.get(symbol) or self._advance(prefix.match, symbol)
        return self._last_token(prefix.last, match.final)

    def encode_word(self, word: str) -> list[int]:
        """Token ids of one word in the byte alphabet."""
        prefix, last = self._first, [-1]  # the last token of every prefix so far
        for symbol in word[:-1]:
            prefix = prefix[symbol]
            last.append(prefix.token)
        token = self._end(prefix, word[-1])
        sizes = self.sizes
        ids, stop = [token], len(word) - sizes[token]
        while stop:
            token = last[stop]
            ids.append(token)
            stop -= sizes[token]
        return ids[::-1]

    def encode_chunk(self, chunk: str) -> list[int]:
        if chunk in self.bpe.special:
            return [self.bpe.special[chunk]]
        return [i for word in self.bpe.words(chunk) for i in self.encode_word(word)]

    def encode(self, text: str | None) -> list[int]:
        return [i for piece in self.bpe.pieces(text or "") for i in self.encode_chunk(piece)]

    def decode(self, ids: list[int]) -> str:
        """The file names no decoder, so token strings are joined by spaces."""
        return " ".join(map(self.strings.__getitem__, ids))


def encode_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Per document: doc_id, n_tokens, ids_sha256, decoded_sha256.

    The digests are of the decimal ids joined by spaces and of the decoded text.  A null
    or empty text has no tokens and decodes to an empty text.  Every row is encoded whole,
    repeated ones too; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def begin():
        encoder = PrefixEncoder(shared.value)

        def texts(piece: str) -> tuple[bytes, bytes]:
            ids = encoder.encode_chunk(piece)
            return " ".join(map(str, ids)).encode(), encoder.decode(ids).encode()

        known = WordCache(texts, max_chars=8_000_000)

        def work(batch):
            out = {"doc_id": batch.column(0), "n_tokens": [], "ids_sha256": [], "decoded_sha256": []}
            for text in batch.column(1).to_pylist():
                parts = list(map(known.__getitem__, encoder.bpe.pieces(text))) if text else []
                ids = b" ".join([p[0] for p in parts])
                out["n_tokens"].append(ids.count(b" ") + 1 if ids else 0)
                out["ids_sha256"].append(hashlib.sha256(ids).hexdigest())
                out["decoded_sha256"].append(hashlib.sha256(b" ".join([p[1] for p in parts])).hexdigest())
                known.trim()
            return out
        return work

    rows = docs.select("doc_id", "text")
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return map_slices(rows, begin, f"doc_id {id_type}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def token_ids(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Per document: doc_id and its token ids; an empty list for a null or empty text."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def begin():
        encoder = PrefixEncoder(shared.value)
        known = WordCache(lambda piece: array("i", encoder.encode_chunk(piece)).tobytes())

        def work(batch):
            ids, ends = bytearray(), [0]
            for text in batch.column(1).to_pylist():
                ids += b"".join(map(known.__getitem__, encoder.bpe.pieces(text or "")))
                ends.append(len(ids) // 4)
                known.trim()
            return {"doc_id": batch.column(0),
                    "ids": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), np.frombuffer(ids, np.int32))}
        return work

    rows = docs.select("doc_id", "text")
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return map_slices(rows, begin, f"doc_id {id_type}, ids array<int>")


def document_encodings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    return encode_documents(read_export(spark, tables_dir, "documents"), tokenizer_json())
