"""The rules of a ``tokenizers`` BPE file with word ends: cutting text into words, merging words.

White space never joins a token, so a text is handled chunk by chunk and every chunk is
worked out once.  Special tokens are cut out first.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from collections.abc import Callable

from tokenizers import Tokenizer

TOKENIZER_FILE = "word_bpe_49k.json"

#: White space for Python's str.split but not for Unicode, so not for the tokenizer.
_SEPARATORS = re.compile("[\x1c-\x1f]")
#: Chunks of printable ASCII and Latin-1 letters need no normalising beyond lower case.
_LATIN = re.compile("[!-~À-ÖØ-öø-ÿ]+")
_LATIN_WORDS = re.compile(r"[a-zß-öø-ÿ]+|[0-9]|'(?:s|t|re|ve|m|ll|d)|[^\t-\r a-z0-9ß-öø-ÿ]+")
#: Runs of such chunks with the white space between them, and every other chunk.
_RUNS = re.compile(r"([\t-\r -~À-ÖØ-öø-ÿ]+)(?!\S)|(\S+)")
_NEVER = 1 << 60


def _byte_alphabet() -> dict[int, int]:
    """Byte-level BPE writes a visible Latin-1 byte as itself and numbers the others from 256."""
    hidden = [b for b in range(256) if not (33 <= b <= 126 or b >= 161) or b == 173]
    return {b: 256 + i for i, b in enumerate(hidden)}


_BYTES = _byte_alphabet()


def tokenizer_json(folder: str | None = None) -> str:
    """The tokenizer file's content; ``folder`` defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


class WordBpe:
    """Vocabulary, merges and the normalising and splitting rules of one tokenizer file."""

    def __init__(self, content: str):
        model = json.loads(content)
        self.end = model["model"]["end_of_word_suffix"]
        self.vocab: dict[str, int] = model["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in model["added_tokens"]}
        self.width = 1 + max([*self.vocab.values(), *self.special.values()])
        #: Rank of the merge of two ids, keyed left * width + right, and the id each rank makes.
        self.ranks: dict[int, int] = {}
        self.made: list[int] = []
        for merge in model["model"]["merges"]:
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            self.ranks[self.vocab[left] * self.width + self.vocab[right]] = len(self.made)
            self.made.append(self.vocab[left + right])
        self._special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        # Only the rules for normalising and splitting are asked of the library, so it needs no vocabulary.
        bare = {**model["model"], "vocab": {}, "merges": []}
        self._rules = Tokenizer.from_str(json.dumps({**model, "model": bare, "added_tokens": [], "post_processor": None}))

    def chunks(self, text: str) -> list[str]:
        """White-space separated chunks; special tokens stand alone."""
        return self._cut(text, self._split)

    def pieces(self, text: str) -> list[str]:
        """The same with Latin chunks cut into their lower-case words, which repeat more often.

        No special token may look like a single word; those of the file are set in ``<|``, ``|>``.
        """
        return self._cut(text, self._split_words)

    def _cut(self, text: str, split: Callable[[str], list[str]]) -> list[str]:
        if self._special and any(s in text for s in self.special):
            return [c for part in self._special.split(text) if part
                    for c in ([part] if part in self.special else split(part))]
        return split(text)

    @staticmethod
    def _split(text: str) -> list[str]:
        return [text] if _SEPARATORS.search(text) else text.split()

    @staticmethod
    def _split_words(text: str) -> list[str]:
        if _SEPARATORS.search(text):
            return [text]
        out: list[str] = []
        for latin, other in _RUNS.findall(text):
            out += _LATIN_WORDS.findall(latin.lower()) if latin else [other]
        return out

    def words(self, chunk: str) -> list[str]:
        """The words of a chunk in the vocabulary's byte alphabet, without word ends."""
        if _LATIN.fullmatch(chunk):
            words = _LATIN_WORDS.findall(chunk.lower())
            return words if chunk.isascii() else [
                w.encode().decode("latin-1").translate(_BYTES) for w in words]
        text = self._rules.normalizer.normalize_str(chunk)
        return [piece for piece, _ in self._rules.pre_tokenizer.pre_tokenize_str(text) if piece]

    def symbols(self, word: str) -> list[int]:
        """Ids of a word's characters, the last one as a word end."""
        vocab = self.vocab
        ids = [vocab[c] for c in word]
        ids[-1] = vocab[word[-1] + self.end]
        return ids

    def merge(self, ids: list[int]) -> list[int]:
        """Apply the earliest possible merge, leftmost first, until none is left."""
        if len(ids) > 64:
            return self._merge_long(ids)
        ranks, width = self.ranks.get, self.width
        pairs = [ranks(a * width + b, _NEVER) for a, b in zip(ids, ids[1:])]
        while pairs:
            rank = min(pairs)
            if rank == _NEVER:
                break
            at = pairs.index(rank)
            new = ids[at] = self.made[rank]
            del ids[at + 1], pairs[at]
            if at:
                pairs[at - 1] = ranks(ids[at - 1] * width + new, _NEVER)
            if at < len(pairs):
                pairs[at] = ranks(new * width + ids[at + 1], _NEVER)
        return ids

    def _merge_long(self, ids: list[int]) -> list[int]:
        """The same with a heap of candidates, so that very long words stay near linear."""
        ranks, width = self.ranks, self.width
        after, before = [*range(1, len(ids)), -1], [-1, *range(len(ids) - 1)]
        heap = [(ranks[key], i) for i, key in enumerate(a * width + b for a, b in zip(ids, ids[1:]))
                if key in ranks]
        heapq.heapify(heap)
        while heap:
            rank, i = heapq.heappop(heap)
            j = after[i]
            if ids[i] < 0 or j < 0 or ranks.get(ids[i] * width + ids[j]) != rank:
                continue  # one side has been merged since
            ids[i], ids[j], after[i] = self.made[rank], -1, after[j]
            if after[i] >= 0:
                before[after[i]] = i
            for left in (before[i], i):
                if left >= 0 and after[left] >= 0:
                    new = ranks.get(ids[left] * width + ids[after[left]])
                    if new is not None:
                        heapq.heappush(heap, (new, left))
        return [i for i in ids if i >= 0]
