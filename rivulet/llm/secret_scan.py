"""Secrets in text: a keyword automaton finds where to look, anchored patterns decide.

One Aho-Corasick pass finds all keywords that start a secret, and only there a regular
expression is tried.  Runs of hex digits have no keyword and are their own anchor.
Tokens that carry a checksum are reported only if it is right.
"""

from __future__ import annotations

import hashlib
import re
import zlib

import ahocorasick
from pyspark.sql import DataFrame, SparkSession

from rivulet.llm.common import map_slices
from rivulet.session import read_export

KINDS = ("assign", "access", "hex", "github", "npm")
_ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
#: Prefixes of tokens that end in a checksum of their random part.
_CHECKED = {"ghp_": "github", "gho_": "github", "ghu_": "github", "ghs_": "github", "ghr_": "github",
            "npm_": "npm"}

_ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_ACCESS = re.compile("AKIA[A-Z0-9]+")
_HEX = re.compile("[0-9a-f]{16,}")
_CHECKED_BODY = re.compile("[a-z]{3}_([0-9A-Za-z]{30})([0-9A-Za-z]{6})(?![0-9A-Za-z])")
_BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
_LOWER = {c: c + 32 for c in range(65, 91)}


def checksum(body: str) -> str:
    """CRC-32 in six base-62 digits."""
    value, digits = zlib.crc32(body.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = _BASE62[digit] + digits
    return digits


class SecretScanner:
    def __init__(self):
        self.keywords = ahocorasick.Automaton()
        for word in (*_ASSIGN_WORDS, "akia", *_CHECKED):
            self.keywords.add_word(word, word)
        self.keywords.make_automaton()

    def scan(self, text: str | None) -> list[tuple[int, int, int]]:
        """(start, end, kind number) of all secrets, in that order; ends are exclusive."""
        if not text:
            return []
        lower = text.lower()
        if len(lower) != len(text):  # a letter whose lower case is longer
            lower = text.translate(_LOWER)
        spans, assigned, accessed = [], 0, 0
        hits = sorted((end - len(word) + 1, word) for end, word in self.keywords.iter(lower))
        for start, word in hits:
            if word == "akia":
                if start >= accessed and (found := _ACCESS.match(text, start)):
                    accessed = found.end()
                    if accessed - start >= 18:
                        spans.append((start, accessed, 1))
            elif word in _CHECKED:
                found = _CHECKED_BODY.match(text, start)
                if found and text.startswith(word, start) and checksum(found[1]) == found[2]:
                    spans.append((start, found.end(), KINDS.index(_CHECKED[word])))
            elif start >= assigned and (found := _ASSIGN.match(text, start)):
                assigned = found.end()
                if assigned - found.start(1) >= 12:
                    spans.append((start, assigned, 0))
        spans += [(m.start(), m.end(), 2) for m in _HEX.finditer(text)]
        return sorted(spans, key=lambda s: (s[0], s[2]))


def find_secrets(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, n_assign, n_access, n_hex, base_sha256, spans.

    ``spans`` lists kind:start:end of every secret by position, comma-joined, in code
    points; ``base_sha256`` is the digest of that list without the checksummed kinds.
    Null and empty texts have none.  Every row gets its result; other columns are ignored.
    """
    def begin():
        scanner = SecretScanner()

        def work(batch):
            out = {"doc_id": batch.column(0), "n_assign": [], "n_access": [], "n_hex": [],
                   "base_sha256": [], "spans": []}
            for text in batch.column(1).to_pylist():
                spans = scanner.scan(text)
                kinds = [s[2] for s in spans]
                shown = [f"{KINDS[k]}:{start}:{end}" for start, end, k in spans]
                base = ",".join(s for s, k in zip(shown, kinds) if k < 3)
                for number, name in enumerate(("n_assign", "n_access", "n_hex")):
                    out[name].append(kinds.count(number))
                out["base_sha256"].append(hashlib.sha256(base.encode()).hexdigest())
                out["spans"].append(",".join(shown))
            return out
        return work

    rows = docs.select("doc_id", "text")
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return map_slices(rows, begin, f"doc_id {id_type}, n_assign long, n_access long, n_hex long, "
                                   "base_sha256 string, spans string")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passwords, keys and tokens left in every document."""
    return find_secrets(read_export(spark, tables_dir, "documents"))
