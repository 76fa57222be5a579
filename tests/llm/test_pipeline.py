import os
import random

import pytest

import corpus_pipeline

# Documents and benchmark items are made up for the tests.
DOCS = ("doc_id long, text string, lang string, source string, n_chars long, _sha string, _key string, sha string, "
        "key string, keep_id long, its_id long, score double")


def write(spark, folder, texts, items):
    rows = [(i, text, lang, None, None, f"s{i}", f"k{i}", "a", "b", 1, 2, 0.5) for i, text, lang in texts]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")


def stages(spark, folder):
    """The rows after every stage but the last."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, folder)
        assert found.columns == docs.columns
        docs = found.checkpoint()
        yield name, {r.doc_id: r for r in docs.collect()}


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the tokenizer files")
def test_each_stage_removes_its_own_documents(spark, scratch):
    pick = random.Random(9)
    words = {"en": "the river walks under stone bridges while people sleep".split(),
             "de": "über wiesen zieht schwerer nebel langsam durch täler".split()}
    text = lambda lang: " ".join(pick.choice(words[lang]) + pick.choice("aeiou") * pick.randint(0, 2) for _ in range(60))
    clean = [(i, text("en" if i % 2 else "de"), "en" if i % 2 else "de") for i in range(20)]
    item = text("en")
    near = clean[3][1].rsplit(" ", 1)[0] + " changed"
    rest = [(20, clean[1][1], "en"), (21, near, None), (22, f"{clean[5][1]} {item} end", "en"), (23, "12 ½ +", "en"), (24, None, "de"),
            (25, text("de"), None), (26, text("de"), "en")]
    write(spark, scratch, clean + rest, [("q1", item), ("q2", "the river"), (None, None)])
    kept = dict(stages(spark, scratch))
    assert set(range(27)) - set(kept["language"]) == {23, 24}
    assert {kept["language"][i].lang for i in (25, 26)} == {"de"} and kept["language"][21].lang == "en"
    assert set(kept["language"]) - set(kept["exact_duplicates"]) == {1}  # 20 is its copy
    assert set(kept["exact_duplicates"]) - set(kept["near_duplicates"]) == {21}
    assert set(kept["near_duplicates"]) - set(kept["benchmark"]) == {22}
    for i, row in kept["benchmark"].items():
        assert (row._sha, row._key, row.sha, row.key, row.keep_id, row.its_id) == (f"s{i}", f"k{i}", "a", "b", 1, 2)
    encoded = corpus_pipeline.run(spark, scratch).collect()
    assert {r.doc_id for r in encoded} == set(kept["benchmark"]) and all(r.ids for r in encoded)


def test_empty_tables_pass_through(spark, scratch):
    write(spark, scratch, [], [])
    assert all(not rows for _, rows in stages(spark, scratch))
