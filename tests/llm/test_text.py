import gc
import hashlib
import itertools
import os
import random
import re
import tracemalloc

from tokenizers import Tokenizer

from rivulet.llm import language
from rivulet.llm.bpe import PrefixEncoder, encode_documents, token_ids
from rivulet.llm.decontaminate import benchmark_blocks, drop_contaminated, find_passages
from rivulet.llm.html_text import extract_text
from rivulet.llm.language import CrossParser, LanguageSample, has_letter, label_by_language, learn_languages, predict_language
from rivulet.llm.pretokens import TOKENIZER_FILE, tokenizer_json
from rivulet.llm.secret_scan import KINDS, SecretScanner, checksum, find_secrets
from rivulet.llm.suffix_automaton import SuffixAutomaton, count_phrases
from rivulet.llm.token_counts import count_tokens
from rivulet.llm.toxicity import LetterModel, Restorer, learn_toxicity, score_toxicity

# All texts are made up for the tests; secrets and corrupted words among them are not real.
ODD = [None, "", " ", "a" * 3000, "It's 42% naïve!!", "x<|endoftext|>y", "\x1c a\x1cb", "İstanbul ΣΑΣ", "漢字 🙂 é", "!" * 200]


def docs(spark, texts):
    return spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, score int")


def test_encoding_equals_the_tokenizer(spark):
    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    pick = random.Random(2)
    pieces = ["the", "tion", "a", "aa", "é", "ß", "'s", " ", "\n", "1", "...", "Q", "́", "<|startoftext|>"]
    texts = ODD + ["".join(pick.choices(pieces, k=pick.randint(1, 40))) for _ in range(300)]
    ids = [e.ids for e in reference.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    encoder = PrefixEncoder(tokenizer_json())
    assert [encoder.encode(t) for t in texts] == ids
    frame = docs(spark, texts)
    assert {r.doc_id: r.ids for r in token_ids(frame, tokenizer_json()).collect()} == dict(enumerate(ids))
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for r in encode_documents(frame, tokenizer_json()).collect():
        expected = ids[r.doc_id]
        assert r.n_tokens == len(expected) and r.ids_sha256 == digest(" ".join(map(str, expected)))
        assert r.decoded_sha256 == digest(reference.decode(expected, skip_special_tokens=False))
    for r in count_tokens(frame, tokenizer_json(), limit=20).collect():
        assert (r.n_tokens, r.over_limit) == (len(ids[r.doc_id]), len(ids[r.doc_id]) > 20)
        assert r.n_bytes == len((texts[r.doc_id] or "").encode())


def test_alike_prefixes_are_encoded_once():
    encoder, steps = PrefixEncoder(tokenizer_json()), []

    def follow(prefix, symbol):
        steps.append(symbol)
        return PrefixEncoder.follow(encoder, prefix, symbol)

    encoder.follow = follow
    encoder.encode("Internationalist")
    assert "".join(steps) == "internationalis"
    encoder.encode("internationalism international, INTERNATIONALISTS")
    assert "".join(steps) == "internationalist"


def test_encoding_of_mixed_scripts_with_few_remembered_prefixes():
    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    pick = random.Random(3)
    pieces = ["don", "'T", "'", "''", "ll", "É", "e", "\u0301", "“", "”", "\xa0", "\x85", " ", "\t", "ª", "²", "×", "Ω", "7", "?!",
              "inter", "nation", "<|endoftext|>", "<|ENDOFTEXT|>", "\x1f", "中"]
    texts = ["".join(pick.choices(pieces, k=pick.randint(1, 30))) for _ in range(2000)]
    encoder = PrefixEncoder(tokenizer_json(), most_prefixes=20)
    expected = reference.encode_batch(texts, add_special_tokens=False)
    assert [encoder.encode(t) for t in texts] == [e.ids for e in expected]


def test_encoder_and_its_remembered_prefixes_take_little_memory():
    pick, content = random.Random(4), tokenizer_json()
    words = ["".join(pick.choices("etaoinshrdlu", k=8)) for _ in range(20_000)]
    gc.collect()
    tracemalloc.start()
    try:
        encoder = PrefixEncoder(content)
        tables = tracemalloc.get_traced_memory()[0]
        for word in words:
            encoder.encode_word(word)
        remembered = tracemalloc.get_traced_memory()[0] - tables
    finally:
        tracemalloc.stop()
    assert tables < 40_000_000
    assert remembered < 700 * len(encoder._prefixes)


def test_forgotten_prefixes_leave_memory_at_once():
    encoder, pick = PrefixEncoder(tokenizer_json(), most_prefixes=500), random.Random(5)
    gc.collect()
    gc.disable()
    try:
        for _ in range(5_000):
            encoder.encode_word("".join(pick.choices("aent", k=12)))
        assert sum(type(x) is type(encoder._first) for x in gc.get_objects()) < 600
    finally:
        gc.enable()


def passages_by_brute_force(text, items):
    words_of = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    words, hit, found = words_of(text), set(), set()
    for item, content in items:
        own = words_of(content)
        size = min(10, len(own))
        for i in range(len(own) - size + 1 if size else 0):
            for j in range(len(words) - size + 1):
                if words[j:j + size] == own[i:i + size]:
                    hit.update(range(j, j + size))
                    found.add(str(item))
    return len(words), len(hit), len(found)


def test_benchmark_passages_match_brute_force(spark):
    pick = random.Random(4)
    vocabulary = ["red", "blue", "Grün", "x1", "of", "the"]
    items = [(i, " ".join(pick.choices(vocabulary, k=n))) for i, n in enumerate([14, 12, 25, 10, 4, 1, 0])] + [(9, None)]
    texts = [" ".join(pick.choices(vocabulary, k=30)) for _ in range(20)] + [None, "", "only Other words"]
    texts += [f"Before, {items[n][1].upper().replace(' ', '--')}! after" for n in (0, 2, 3)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    expected = {i: passages_by_brute_force(t, items) for i, t in enumerate(texts)}
    telling = [item for item in items if len((item[1] or "").split()) >= 8]
    clean = {i for i, t in enumerate(texts) if not passages_by_brute_force(t, telling)[1]}
    assert any(expected[i][1] for i in clean)  # short items alone drop nothing
    for block_words in (500_000, 5):  # one pass, and several
        got = find_passages(docs(spark, texts), benchmark, block_words).collect()
        assert {r.doc_id: (r.n_words, r.n_hit, r.n_items) for r in got} == expected
        left = drop_contaminated(docs(spark, texts), benchmark, block_words)
        assert {r.doc_id for r in left.collect()} == clean


def test_benchmark_blocks_are_collected_one_at_a_time(spark):
    benchmark = spark.createDataFrame([(i, f"item {i} of the benchmark") for i in range(20)], "item_id long, text string")
    count, blocks = benchmark_blocks(benchmark, 10)
    assert count > 1 and iter(blocks) is blocks
    assert sorted(item for block in blocks for item, _ in block.value) == list(range(20))


def secrets_by_brute_force(text):
    patterns = [(r"""(?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 12),
                ("AKIA[A-Z0-9]+", 0, 18), ("[0-9a-f]+", 0, 16)]
    spans = [(m.start(), k, m.end()) for k, (p, group, least) in enumerate(patterns)
             for m in re.finditer(p, text) if len(m[group]) >= least]
    return [(s, e, k) for s, k, e in sorted(spans)]


def test_secrets_match_plain_patterns(spark):
    pick = random.Random(8)
    pieces = ["password", "SECRET", "token", "api_key", "ApiKey", "=", ":", " ", '"', "AKIA", "ABCDEFGH12345678", "0123456789abcdef", "dead", "İ", "K", "ſ", "x-_/+."]
    scanner = SecretScanner()
    for _ in range(3000):
        text = "".join(pick.choices(pieces, k=pick.randint(1, 12)))
        assert [s for s in scanner.scan(text) if s[2] < 3] == secrets_by_brute_force(text), text
    body = "Ab3" * 10
    good, bad = f"ghp_{body}{checksum(body)}", f"ghp_{body}000000"
    assert [KINDS[k] for *_, k in scanner.scan(f"{good} {bad}")] == ["github"]
    found = find_secrets(docs(spark, [None, f"é {good}"])).orderBy("doc_id").collect()
    assert [r.spans for r in found] == ["", "github:2:42"]


def test_languages_are_told_apart(spark):
    pick = random.Random(1)
    words = {"aa": "tok lem rit pon sabal".split(), "bb": "ŝue ŭio eaĉ ouae iiu".split()}
    text = lambda lang: " ".join(pick.choice(words[lang]) + pick.choice(words[lang]) for _ in range(12))
    labelled = spark.createDataFrame([(text(lang), lang) for lang in ("aa", "bb") for _ in range(40)] + [(None, "aa"), ("tok", None)], "text string, lang string")
    languages = learn_languages(labelled)
    unseen = [text("aa") for _ in range(20)] + [text("bb") for _ in range(20)] + [None, "", "½ ² ① 12 + 3"]
    got = predict_language(docs(spark, unseen), languages).orderBy("doc_id").collect()
    assert [r.lang_pred for r in got] == ["aa"] * 20 + ["bb"] * 20 + ["und"] * 3
    assert all(0 <= r.score <= 1 for r in got)
    assert {r.lang_pred for r in predict_language(docs(spark, unseen), []).collect()} == {"und"}
    known = docs(spark, unseen).selectExpr("*", "CASE WHEN doc_id % 5 = 0 THEN NULL WHEN doc_id < 20 THEN 'aa' ELSE 'bb' END AS lang")
    labelled_again = label_by_language(known)
    assert labelled_again.columns == known.columns
    assert {r.doc_id: r.lang for r in labelled_again.collect()} == {i: "aa" if i < 20 else "bb" for i in range(40)}
    unlabelled = label_by_language(docs(spark, unseen).selectExpr("*", "CAST(NULL AS string) AS lang"))
    assert {r.doc_id for r in unlabelled.collect()} == set(range(40))


def test_pieces_are_the_longest_matches():
    pick = random.Random(4)
    for _ in range(200):
        known = ["".join(pick.choices("abc ", k=pick.randint(0, 30))) for _ in range(3)]
        text = "".join(pick.choices("abcd ", k=pick.randint(0, 40)))
        pieces, rest = 0, text
        while rest:
            longest = max(n for n in range(len(rest) + 1) if any(rest[:n] in k for k in known))
            pieces, rest = pieces + 1, rest[max(1, longest):]
        assert count_phrases(SuffixAutomaton(known).linked(), text) == pieces


def test_texts_are_parsed_one_language_after_the_other(monkeypatch):
    samples = [LanguageSample("aa", ("tok lem rit",)), LanguageSample("bb", ("sue uio eac",)), LanguageSample("cc", ("tok lem rit",))]
    parser = CrossParser(samples)
    texts = ["tok lem", None, "½ 12", "uio sue eac", "", "tok lem", "漢字 rit", "lem " * 100_000, "eac"]
    expected = []
    for text in texts:
        costs = [count_phrases(start, f" {text.strip()} ") * bits for start, bits in zip(parser.automata, parser.bits)] if has_letter(text) else []
        expected.append((parser.names[costs.index(min(costs))], 1 - min(costs) / sorted(costs)[1]) if costs else ("und", 0.0))
    parsed = []
    monkeypatch.setattr(language, "count_phrases", lambda start, words: parsed.append(id(start)) or count_phrases(start, words))
    assert list(parser.judge(iter(texts))) == expected
    # the long text ends the first group
    assert [len(list(same)) for _, same in itertools.groupby(parsed)] == [8, 8, 8, 1, 1, 1]
    assert list(CrossParser([]).judge(["tok", None])) == [("und", 0.0)] * 2 and list(parser.judge([])) == []


def test_languages_of_odd_tables(spark):
    rows = [("tok lem rit " * 9, "aa"), ("tok lem rit " * 9, "bb"), ("tok lem rit " * 9, "bb"), ("12 34", "cc")]
    languages = learn_languages(spark.createDataFrame(rows, "text string, lang string"))
    assert [x.name for x in languages] == ["bb", "aa"]
    # equally cheap languages, repeated rows, a very long text
    got = predict_language(docs(spark, ["tok rit", "tok rit", "lem " * 200_000]), languages).collect()
    assert [(r.lang_pred, r.score) for r in got] == [("bb", 0.0)] * 3
    assert predict_language(docs(spark, ["x"]).limit(0), languages).count() == 0
    assert learn_languages(spark.createDataFrame([], "text string, lang string")) == []


def test_disguised_words_are_restored_and_scored(spark):
    pick = random.Random(3)
    plain = "garden window river morning table silver market letter".split()
    clean = [" ".join(pick.choices(plain, k=25)) for _ in range(200)]
    toxic = [f"{t} blorkhead {pick.choice(plain)} snivel" for t in clean[:60]]
    labelled = spark.createDataFrame([(t, 0) for t in clean] + [(t, 1) for t in toxic], "text string, toxic int")
    model = learn_toxicity(labelled)
    restorer = Restorer(LetterModel(model.triples))
    restore, join_spaced = restorer.restore, restorer.join_spaced
    assert [restore(w) for w in ("bl0rkh3ad!", "sn.i.vel", "blooooorkhead", "window,")] == ["blorkhead", "snivel", "blorkhead", "window"]
    assert [restore(w) for w in ("sniivel", "letter", "bloorkhead", "5n1v3l")] == ["snivel", "letter", "blorkhead", "snivel"]
    assert join_spaced("s n i v e l b l o r k h e a d") == "snivel blorkhead" and join_spaced("s n\ni v") == "s n\ni v"
    assert join_spaced("the s n i v e l  r i v e r end") == "the snivel river end"
    tests = ["river bl0rkhead and 5nivel", "river morning", None, "", "silver " * 5000]
    got = score_toxicity(docs(spark, tests), model).orderBy("doc_id").collect()
    assert [r.predicted for r in got] == [1, 0, 0, 0, 0]


def test_short_words_in_disguise_and_plain_numbers():
    # Counts made up for the test: a rude word of three letters, an article and years.
    counts = {"^^a": 900, "^as": 300, "ass": 300, "ss$": 300, "^a$": 600, "^^m": 90, "^mo": 90, "mor": 90, "oro": 90, "ron": 90,
              "on$": 90, "^^0": 200, "^00": 200, "000": 400, "00$": 200}
    restorer = Restorer(LetterModel(counts))
    assert [restorer.restore(w) for w in ("455", "@$$", "2019", "1995")] == ["ass", "ass", "2019", "1995"]
    assert [restorer.join_spaced(t) for t in ("an a s s", "a m o r o n", "m o r o n  a s s")] == ["an ass", "a moron", "moron ass"]


def test_letters_are_counted_on_all_texts(spark):
    labelled = spark.createDataFrame([("garden window", 0), ("river snivel", 1)] * 5, "text string, toxic int")
    texts = docs(spark, ["Żółw, żółw 12"] * 300 + [None, ""])
    triples = learn_toxicity(labelled, texts).triples
    assert triples == {**dict.fromkeys(["^^ż", "^żó", "żół", "ółw", "łw$"], 600), **dict.fromkeys(["^^0", "^00", "00$"], 300)}


def test_ideographs_count_as_one_letter_and_stay_in_texts(spark):
    # Made-up runs of ideographs.
    texts = docs(spark, ["".join(chr(0x4e00 + 7 * i + k) for k in range(4)) for i in range(300)])
    labelled = spark.createDataFrame([("garden window", 0)] * 3, "text string, toxic int")
    triples = learn_toxicity(labelled, texts).triples
    assert triples == {"^^一": 300, "^一一": 300, "一一一": 600, "一一$": 300}
    assert Restorer(LetterModel(triples)).restore("河河流.水") == "河河流水"


def test_pages_lose_everything_but_the_article(spark):
    def page(title, *paragraphs):
        return (f"<html><head><title>{title}</title><script>var t='<p>no</p>';</script></head><body><nav><ul><li><a href=/>Home"
                f"</a></li></ul></nav><div class='ad'>Buy now, this is a long advertisement text</div><article id=a7><h1>{title}</h1>"
                + "".join(f"<p>{p}" for p in paragraphs) + "</article><div class=comments><p>First! what a long comment to read"
                "</p></div><footer>&copy; someone with a long imprint line</footer></body></html>")
    long = "A sentence of the article &amp; more\n  of it, with <b>bold</b> words."
    rows = [(1, "http://h.example/1", page("One", long, "Short.")), (2, "http://h.example/2", page("Two", long)),
            (3, None, page("Three", long)), (4, "http://h.example/4", None), (5, "x", ""), (2, "http://h.example/2", page("Two", long))]
    got = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    texts = sorted((r.page_id, r.text) for r in got.collect())
    body = "A sentence of the article & more of it, with bold words."
    assert texts == [(1, f"One\n{body}\nShort."), (2, f"Two\n{body}"), (2, f"Two\n{body}"), (3, f"Three\n{body}"), (4, ""), (5, "")]


def extracted(spark, *pages):
    rows = [(i, f"http://h.example/{i}", page) for i, page in enumerate(pages)]
    got = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    return [r.text for r in got.orderBy("page_id").collect()]


def test_split_articles_and_other_layouts_stay_whole(spark):
    part = "A long paragraph in one section of the article."
    split = ("<body><nav>Home</nav><article><h1>Title</h1><p>The lead stands directly in the article."
             + f"<section><p>{part}</section>" * 3 + "</article></body>")
    plain = (f"<body><div class=top><p>Logo</div><div class=post><h1>Title</h1><div class=text><p>{part}<p>{part}</div></div></body>")
    other = f"<body><article><p>A short teaser block, no more.</article><div class=story><h2>Story</h2>{f'<p>{part}' * 9}</div></body>"
    got = extracted(spark, split, split, split, plain, other)
    assert got[:3] == ["\n".join(["Title", "The lead stands directly in the article.", part, part, part])] * 3
    assert got[3] == f"Title\n{part}\n{part}"
    assert got[4].endswith("\n".join(["Story", *[part] * 9]))


def test_classes_that_mention_side_parts_keep_the_page(spark):
    page = ("<html class=sidebar><body class='post has-sidebar'><div class='row with-sidebar'><main id=skip><article class='hentry comments-open comments'>"
            "<h1>Title</h1><p>The article has a sentence to keep.</p><div class=share-buttons>Tell all your friends about it</div>"
            "</article></main><div class='sidebar left'><p>Other things to read on this site</div></div></body></html>")
    assert extracted(spark, page) == ["Title\nThe article has a sentence to keep."]


def test_forms_headers_and_apostrophes_leave_the_article_whole(spark):
    """Pages put together from parts, of which only the article's own may come back."""
    pick = random.Random(8)
    sentence = lambda: " ".join(pick.choices("river stone it's café 5&lt;6 walks under a bridge".split(), k=12)) + "."
    plain = lambda text: text.replace("&lt;", "<")
    pages, expected = [], []
    for _ in range(60):
        title, parts = " ".join(sentence().split()[:4]), [sentence() for _ in range(pick.randint(3, 6))]
        head = pick.choice(["<h1>{}</h1>", "<header><h1>{}</h1></header>", "<header class=header><h1 title=it's>{}</h1></header>"]).format(title)
        body = "".join(pick.choice(["<p>{}</p>", "<p title=it's>{}</p>", "<p>{}", "<p data-x='a>b'>{}</p>"]).format(x) for x in parts)
        form = "<form action=/s><label>Your name</label><input name=n><p>We answer every letter within two days.</p></form>"
        article = f"<article>{head}{body}{pick.choice(['', form])}</article>"
        page = f"<header><h2>Site name</h2></header><nav><ul><li>Home</ul></nav>{article}<aside><p>{sentence()}</aside><footer>Imprint</footer>"
        page = pick.choice(["{}", "<form id=page><input type=hidden name=state>{}</form>", "<div class=wrap>{}</div>"]).format(page)
        if form in page and page.startswith("<form"):
            page = page.replace(form, "")  # forms do not nest
        pages.append(f"<html><body>{page}</body></html>")
        expected.append("\n".join([plain(title), *map(plain, parts)]))
    assert extracted(spark, *pages) == expected
    only = "<body><form><p>Write to us and we answer within two days.</p><label>Name</label><input></form></body>"
    wrapped = "<body><form><div><p>" + "</p><p>".join(parts[:3]) + "</p></div></form></body>"
    assert extracted(spark, only, wrapped, "<body><form>" + "<a b='c' " * 5000) == ["", "\n".join(map(plain, parts[:3])), ""]
