import hashlib
import random
import re

from rivulet.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from rivulet.llm.line_dedup import drop_repeated_lines
from rivulet.llm.near_duplicates import drop_near_duplicates, near_duplicates

# Rows are made up for the tests.
DOCS = "doc_id long, text string, kept string, keep_id string"


def rows(spark, texts):
    """Documents with extra columns that share names with results."""
    return spark.createDataFrame([(i, t, "x", "y") for i, t in texts], DOCS)


def test_exact_duplicates_keep_the_largest_id_once(spark):
    docs = rows(spark, [(1, "a"), (5, "a"), (3, "a"), (2, None), (4, ""), (6, "A"), (7, "b"), (7, "b"), (None, "a")])
    found = {(r.doc_id, r.keep_id, r.group_size) for r in exact_duplicates(docs).collect()}
    assert found == {(1, 5, 4), (5, 5, 4), (3, 5, 4), (None, 5, 4), (2, 4, 2), (4, 4, 2), (6, 6, 1), (7, 7, 2)}
    kept = [r for r in exact_duplicates(docs).collect() if r.kept]
    assert sorted(r.doc_id for r in kept) == [4, 5, 6, 7]
    assert {r.text_sha256 for r in kept if r.doc_id == 5} == {hashlib.sha256(b"a").hexdigest()}
    left = drop_exact_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == [4, 5, 6, 7]


def test_dedup_of_empty_tables(spark):
    empty = rows(spark, [])
    assert exact_duplicates(empty).count() == 0
    assert drop_repeated_lines(empty).count() == 0
    assert near_duplicates(empty).count() == 0


def lines_by_brute_force(texts):
    def key(line):
        line = line.strip(" \t\n\v\f\r")
        return re.sub("[A-Z]", lambda m: m[0].lower(), line) if len(line) >= 10 else None
    owner = {}
    for doc_id, text in texts:
        for k in {key(line) for line in (text or "").split("\n")} - {None}:
            owner[k] = min(owner.get(k, doc_id), doc_id)
    return {i: "\n".join(x for x in (t or "").split("\n") if key(x) is None or owner[key(x)] == i) for i, t in texts}


def test_repeated_lines_stay_in_the_first_document(spark):
    pick = random.Random(5)
    pool = [f"line number {i} of the pool" for i in range(12)] + [" LINE number 3 of the pool\t", "short", "", "Ünï çödé lines"]
    texts = [(i, "\n".join(pick.choices(pool, k=pick.randint(0, 9)))) for i in range(60)] + [(60, None), (61, "x" * 50_000)]
    got = {r.doc_id: r for r in drop_repeated_lines(rows(spark, texts)).collect()}
    assert {i: r.text for i, r in got.items()} == lines_by_brute_force(texts)
    assert all(r.n_lines - r.n_dropped == r.text.count("\n") + 1 for r in got.values() if r.n_lines > r.n_dropped)


def components_by_brute_force(texts, size, percent):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        size_here = min(size, len(words))
        return {tuple(words[i:i + size_here]) for i in range(len(words) - size_here + 1)} if words else set()
    sets = {i: shingles(t) for i, t in texts}
    label = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and label[b] < label[a] and 100 * both >= percent * len(sets[a] | sets[b]):
                    label[a], changed = label[b], True
    return {i: (len(sets[i]), label[i]) for i in sets}


def test_near_duplicates_match_brute_force(spark):
    pick = random.Random(9)
    vocabulary = [f"w{i}" for i in range(300)]
    bases = [[pick.choice(vocabulary) for _ in range(pick.choice([2, 8, 40, 120]))] for _ in range(8)]
    passage = [f"p{i}" for i in range(30)]
    texts = []
    for i in range(110):
        words = list(pick.choice(bases))
        for _ in range(pick.choice([0, 1, 1, 2, 4])):
            words[pick.randrange(len(words))] = pick.choice(vocabulary)
        texts.append((i, " ".join(words + passage * (i % 7 == 0))))
    texts += [(110, None), (111, " \n"), (112, "One two"), (113, "one\t two "), (114, "")]
    for size, percent in ((3, 90), (5, 80)):
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(rows(spark, texts), size, percent).collect()}
        assert got == components_by_brute_force(texts, size, percent)
    left = drop_near_duplicates(rows(spark, texts))
    expected = {i for i, (_, c) in components_by_brute_force(texts, 5, 80).items() if i == c}
    assert {r.doc_id for r in left.collect()} == expected and left.columns == rows(spark, []).columns


def test_near_duplicates_are_dropped_by_row_not_by_id(spark):
    words = [f"w{i}" for i in range(60)]
    text, copy, other = " ".join(words), " ".join(words[:-1] + ["x"]), " ".join(reversed(words))
    given = [(1, text), (2, copy), (2, other), (None, copy), (None, text), (1, text), (1, copy), (3, None), (3, None)]
    docs = spark.createDataFrame(given, "doc_id long, text string")
    left = [tuple(r) for r in drop_near_duplicates(docs).collect()]
    assert len(left) == 4 and left.count((2, other)) == 1 and left.count((3, None)) == 2
    assert left.count((1, text)) + left.count((1, copy)) == 1


def test_texts_made_of_the_same_passages_link_only_when_similar(spark):
    pick = random.Random(3)
    passages = [" ".join(f"w{pick.randrange(900)}" for _ in range(11)) for _ in range(14)]
    texts = []
    for i in range(0, 160, 2):
        chosen = pick.sample(passages, pick.choice([2, 5, 8]))
        texts.append((i, "\n".join(chosen)))
        words = " ".join(chosen).split()
        words[pick.randrange(len(words))] = "edited"
        texts.append((i + 1, " ".join(words[:len(words) - pick.choice([0, 0, 3, 9])])))
    for size, percent in ((3, 90), (5, 80)):
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(rows(spark, texts), size, percent).collect()}
        assert got == components_by_brute_force(texts, size, percent)
        assert 80 < len({component for _, component in got.values()}) < 160
