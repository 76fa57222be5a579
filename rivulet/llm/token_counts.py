"""Token counts with a whole-token shortcut.

Before any text is read, every vocabulary string is encoded on its own; those that come
out as one token are proven "whole".  A word of the text that is a whole string counts as
one token without any merging, and only the rest are merged, each distinct one once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.common import WordCache, map_slices
from rivulet.llm.pretokens import WordBpe, tokenizer_json
from rivulet.session import read_export

TOKEN_LIMIT = 2048


def whole_words(bpe: WordBpe) -> frozenset[str]:
    """Words that encode as exactly one token."""
    ends = (v.removesuffix(bpe.end) for v in bpe.vocab if v.endswith(bpe.end) and v != bpe.end)
    return frozenset(word for word in ends if len(bpe.merge(bpe.symbols(word))) == 1)


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """Per document: doc_id, n_bytes, n_tokens, over_limit.

    ``tokenizer`` is the content of the tokenizer file.  Special tokens inside a text count
    as one; none are added.  A null text counts as empty: no bytes, no tokens.  Every row
    gets its own count, repeated ones too; other columns are ignored.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast((tokenizer, whole_words(WordBpe(tokenizer))))

    def begin():
        content, whole = shared.value
        bpe = WordBpe(content)

        def tokens(chunk: str) -> int:
            if chunk in bpe.special:
                return 1
            return sum(1 if word in whole else merged[word] for word in bpe.words(chunk))

        merged = WordCache(lambda word: len(bpe.merge(bpe.symbols(word))))
        known = WordCache(tokens)

        def work(batch):
            counts = []
            for text in batch.column(1).to_pylist():
                counts.append(sum(map(known.__getitem__, bpe.chunks(text))) if text else 0)
                known.trim()
                merged.trim()
            return {"doc_id": batch.column(0), "n_bytes": batch.column(2), "n_tokens": counts,
                    "over_limit": [n > limit for n in counts]}
        return work

    rows = docs.select("doc_id", "text",
                       F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return map_slices(rows, begin, f"doc_id {id_type}, n_bytes long, n_tokens long, over_limit boolean")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context limit."""
    return count_tokens(read_export(spark, tables_dir, "documents"), tokenizer_json())
