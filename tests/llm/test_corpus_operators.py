"""Corpus operators against plain Python, on small rows made up here."""

import html
import math
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from featurecast.llm import (
    bpe,
    embedding_duplicates,
    language_id,
    main_text,
    mixing,
    near_duplicates,
    personal_data,
    repeated_passages,
    token_files,
    vector_search,
)

DOCS = "doc_id long, text string, lang string, source string, n_chars long, kept string"
VECTORS = "vec_id long, embedding array<double>, label string, rank int"


@pytest.fixture(scope="module")
def definition():
    return bpe.read_definition(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


@pytest.fixture(scope="module")
def docs(spark, tables):
    return spark.read.parquet(f"{tables}/documents.parquet")


def frame(spark, texts, schema=DOCS):
    """Odd rows: null ids and texts, a clashing extra column."""
    return spark.createDataFrame([(i, t, "xx", None, None, "no") for i, t in texts], schema)


def test_empty_tables(spark, definition, tmp_path):
    docs, vectors = spark.createDataFrame([], DOCS), spark.createDataFrame([], VECTORS)
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    token_files.write_token_files(docs, str(tmp_path / "ids"), definition)
    for found in (language_id.identify_languages(docs), near_duplicates.find_near_duplicates(docs),
                  near_duplicates.keep_one(docs), personal_data.find_personal_data(docs), mixing.mix_sources(docs),
                  repeated_passages.remove_repeated_passages(docs), main_text.extract_main_text(pages),
                  embedding_duplicates.group_vectors(vectors), vector_search.search(vectors, F.col("vec_id") > 0)):
        assert found.count() == 0


def test_main_text_drops_what_surrounds_the_article():
    page = ('<body class="has-sidebar"><header>Site</header><div class="wrap12"><div id="sidebar">Side</div>'
            '<div class="post-body"><h2>Title &lt;x&gt;</h2>Loose<br>text<p>One   two <a href="x>y">link</a></p>'
            '<ul><li>a<li>b</ul><form>f</form><div class="ad-slot">buy</div><p>Last &amp; least 1 < 2</p></div>'
            '<section class="comments"><p>first!</p></section></div><script>"</p>"</script><footer>F')
    assert main_text.text_at(page, None) == "Title <x>\n\nLoose text\n\nOne two link\n\na\n\nb\n\nLast & least 1 < 2"
    assert main_text.text_at(None, "body") == "" and main_text.text_at("<p>", None) == ""


def test_main_text_goes_on_after_unclosed_elements():
    head = "<html><head><title>T <b>x</b></title><script>'</head><body>'</script><meta charset=utf-8>"
    for start in (f"{head}<body>", head, f"{head}</head><body>", f"{head}<title>never closed<body>"):
        assert main_text.text_at(f"{start}<p>One</p><p>Two", None) == "One\n\nTwo"
    assert main_text.text_at(f"{head}One<br>two", None) == "One two"
    for empty in ('<svg class="i" />', "<math/>", "<svg><path>", "<object data=x>", "<select-box>", "<svg><text>no</text></svg>"):
        assert main_text.text_at(f"<p>One {empty}two</p><p>Three</p>", None).split() == ["One", "two", "Three"]
    assert main_text.text_at("<p>One</p><script>if (a<b) </p>", None) == "One"


def test_main_text_keeps_all_parts_of_an_article():
    lead, text = "Lead. " * 20, "Text. " * 80
    page = (f'<div class="top"><a href="/">All the news of the day</a></div><div class="post"><div class="lead">{lead}</div>'
            f'<div class="text">{text}</div></div><div class="share">Share this</div>')
    for path in (None, "body/div.post", "body/div.post/div.text", "body/div.other"):
        assert main_text.text_at(page, path) == f"{lead.strip()}\n\n{text.strip()}"


def test_main_text_reads_class_names_as_a_whole():
    story = "<p>The harbour was rebuilt after the flood of that year.</p>"
    page = (f'<body><div class="has-sidebar"><article>{story}<div class="social-history"><p>Guilds paid for the walls.</p></div>'
            '<div class="share-buttons">Share this</div><section class="article-comments"><p>Nice read, thank you!</p></section>'
            '</article><div class="intro"><p>Read by many this week.</p></div></div></body>')
    wanted = "The harbour was rebuilt after the flood of that year.\n\nGuilds paid for the walls."
    assert main_text.text_at(page, None) == wanted
    # A host path around the article brings nothing back from beside it.
    assert main_text.text_at(page, "body/div.has-sidebar") == wanted


def test_main_text_of_pages(spark, tables):
    pages = spark.read.parquet(f"{tables}/pages.parquet")
    found = {r["page_id"]: r["text"] for r in main_text.extract_main_text(pages).collect()}
    for row in pages.collect():
        article = re.search(r"<article>(.*?)</article>", row["html"], re.S)[1]
        blocks = re.split(r"</?(?:p|h1)>", re.sub(r"</?b>", "", article.replace("<br>", " ")))
        assert found[row["page_id"]] == "\n\n".join(b for b in (" ".join(html.unescape(x).split()) for x in blocks) if b)


def test_languages_of_held_out_documents(spark, docs):
    found = language_id.identify_languages(docs).join(docs.select("doc_id", "lang"), "doc_id").where("held_out")
    assert found.where("lang = lang_pred").count() >= 0.95 * found.count()
    model = language_id.train(docs)
    odd = frame(spark, [(1, None), (2, ""), (3, "12 34 !?"), (4, "the of and")])
    got = [r[0] for r in odd.select(language_id.predicted_language(model, F.col("text")).lang_pred).collect()]
    assert got[:3] == ["und"] * 3 and got[3] != "und"


def test_copies_of_a_text_teach_once(spark):
    rows = [("only text", "aa")] * 3000 + [(f"other words {n}", "bb") for n in range(40)]
    model = language_id.train(spark.createDataFrame(rows, "text string, lang string"), sample_rows=20)
    assert model.languages == ["aa", "bb"]


def test_passages_keep_their_first_occurrence(spark):
    passage = " ".join(f"Sentence {n} has some words of its own." for n in "one two three four five six".split())
    rows = frame(spark, [(1, f"First here. {passage} Then more."), (2, f"Second here. {passage} And other."),
                         (3, None), (4, ""), (5, "Second here."), (5, "Second here.")])
    got = sorted((r["doc_id"], r["text"] or "") for r in repeated_passages.remove_repeated_passages(rows).collect())
    assert got == [(1, f"First here. {passage} Then more."), (2, "Second here. And other."), (3, ""), (4, ""),
                   (5, "Second here."), (5, "Second here.")]


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(4)
    texts = []
    for _ in range(25):  # made-up words; each text comes with copies that differ in a few places
        words = [f"w{rng.randint(0, 300)}" for _ in range(rng.choice([1, 3, 12, 60]))]
        for changes in (0, 0, 1, 3, 6):
            own = list(words)
            for _ in range(changes):
                own[rng.randrange(len(own))] = f"x{rng.randint(0, 99)}"
            texts.append(" ".join(own))
    texts += [None, "", "  "]
    sets = [frozenset(zip(w, w[1:])) or frozenset(w) for w in ((t or "").split() for t in texts)]
    names = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            names[i] = min(names[j] for j, b in enumerate(sets) if i == j or a and 100 * len(a & b) >= 80 * len(a | b))
    got = near_duplicates.find_near_duplicates(frame(spark, list(enumerate(texts))), 2).orderBy("doc_id").collect()
    assert [(r["n_shingles"], r["component_id"], r["kept"]) for r in got] == [
        (len(s), n, n == i) for i, (s, n) in enumerate(zip(sets, names))]


def test_signatures_match_as_often_as_the_similarity_asks():
    assert [near_duplicates.matches_needed(p) for p in (50, 80, 100)] == [2, 10, 24]
    with pytest.raises(ValueError):
        near_duplicates.matches_needed(20)


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    first, second, third, fourth = (" ".join(f"{name}{n}" for n in range(40)) for name in "abcd")
    rows = [(1, first), (None, first), (None, second), (None, second), (None, third), (7, fourth), (7, first), (7, "e f"),
            (7, "e f"), (None, None), (None, "")]
    got = near_duplicates.keep_one(frame(spark, rows)).collect()
    assert sorted((r["doc_id"] or 0, r["text"] or "") for r in got) == [
        (0, ""), (0, ""), (0, second), (0, third), (1, first), (7, fourth), (7, "e f")]


def test_known_personal_data_equals_plain_patterns(spark):
    rng = random.Random(3)
    texts = ["".join(rng.choice("ab@@..1234567890 -+()_é\n") for _ in range(50)) for _ in range(500)]
    texts += [None, "", "a@b" + ".c" * 20000, "1." * 20000, "x" * 100000 + "@", "+1" + " " * 20000, "4111 1111 1111 1111"]
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "phone": r"\+[0-9][ ().0-9-]+[0-9]"}
    found = personal_data.find_personal_data(frame(spark, list(enumerate(texts)))).orderBy("doc_id").collect()
    for row in found:
        text = texts[row["doc_id"]] or ""
        if len(text) == 50:
            for kind, pattern in plain.items():
                assert [(s["start"], s["end"]) for s in row[kind]] == [
                    m.span() for m in re.finditer(pattern, text)
                    if kind == "email" or 8 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
    assert [s["end"] for s in found[-1]["card"]] == [19]


def test_contexts_of_known_data_find_other_identifiers(spark):
    rows = [(i, f"Reach me at user{i}@mail.example soon") for i in range(5)]  # made-up addresses and codes
    rows += [(8, "Reach me at QX-77120-B soon"), (9, "Order part QX-99120-B soon")]
    found = {r["doc_id"]: [s["value"] for s in r["identifier"]] for r in
             personal_data.find_personal_data(frame(spark, rows)).collect()}
    assert found[8] == ["QX-77120-B"] and found[9] == []


def test_redaction_takes_all_that_is_found(spark):
    rows = [(i, f"Reach me at user{i}@mail.example soon") for i in range(5)]  # made-up addresses, codes and numbers
    rows += [(None, "Reach me at QX-77120-B soon"), (9, "Order part QX-99120-B soon"), (10, None),
             (11, "é 10.0.0.4 4111 1111 1111 1111, 4111 1111 1111 1111.x@mail.example!")]
    got = personal_data.redact(frame(spark, rows))
    assert got.columns == frame(spark, rows).columns
    assert sorted((r["doc_id"] or 0, r["text"] or "") for r in got.where("doc_id is null or doc_id > 4").collect()) == [
        (0, "Reach me at [identifier] soon"), (9, "Order part QX-99120-B soon"), (10, ""),
        (11, "é [ip] [card], [card][email]!")]


def test_mixture_meets_weights_and_repeats(spark, docs):
    assert mixing.find_exponent([0.9, 0.1], max_repeats=5.0) == 0.0
    exponent = mixing.find_exponent([0.7, 0.2, 0.1], target_entropy=0.9)
    assert math.isclose(mixing.entropy(mixing.tempered([0.7, 0.2, 0.1], exponent)), 0.9, abs_tol=1e-6)
    mixed = mixing.mix_sources(docs, max_repeats=2.0).groupBy("source").agg(
        F.sum("n_tokens").alias("tokens"), F.first("weight").alias("weight"), F.max("epoch").alias("epoch")).collect()
    total = sum(r["tokens"] for r in mixed)
    assert all(abs(r["tokens"] / total - r["weight"]) < 0.05 and r["epoch"] < 2 for r in mixed)


def test_mixture_counts_words_and_keeps_clashing_columns(spark):
    counts = {" a b\n": 2, "\n\n": 0, None: 0, "": 0, "one\ttwo  three": 3}
    rows = [(n, text, None, "own", 7, 8) for n, text in enumerate(counts)] * 2
    made = spark.createDataFrame(rows, "doc_id long, text string, source string, _block string, epochs int, last_turn int")
    mixed = mixing.mix_sources(made).collect()
    assert {r["text"]: r["n_tokens"] for r in mixed} == counts and len(mixed) == len(rows)
    assert {(r["_block"], r["epochs"], r["last_turn"]) for r in mixed} == {("own", 7, 8)}


def test_encoding_equals_the_library(definition):
    from tokenizers import Tokenizer

    rng, library = random.Random(1), Tokenizer.from_str(definition)
    signs = "ab'sİIΣςÉé  \x1c\x85　\n1²٣一👍<|endoftext|>~_-!.ßﬁtdlmrve"
    texts = ["".join(rng.choice(signs) for _ in range(rng.randint(0, 40))) for _ in range(3000)]
    texts += ["ab" * 3000, "x<|endoftext|>Y <|endo", None, "a" * 500 + " hello" * 900]
    names = bpe.token_names(definition)
    for text, ids in zip(texts, bpe.RunIds(bpe.RunEncoder(definition), piece=1000).texts(iter(texts))):
        want = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == want
        assert bpe.decode_ids(ids, names) == library.decode(want, skip_special_tokens=False)


def test_token_files_round_trip(spark, definition, tmp_path):
    rows = frame(spark, [(7, "b b"), (3, None), (3, "a"), (None, "c"), (12, "d e f")])
    token_files.write_token_files(rows, str(tmp_path / "ids"), definition)
    got = token_files.read_token_files(spark, str(tmp_path / "ids")).orderBy("start").collect()
    assert [r["doc_id"] for r in got] == [None, 3, 3, 7, 12]
    assert sorted(r["n_tokens"] for r in got) == [1, 2, 2, 3, 4]


def test_runs_encoded_by_stem_equal_the_library(definition):
    from tokenizers import Tokenizer

    library, texts = Tokenizer.from_str(definition), token_files.worker_ids(definition, 2)
    signs = ["a", "B", "H", "h", "\u0331", "\u0301", "\u00c9", "\u0130", "1", "\u00b2", ".", ",", "'", "'s", "'S", "!", "\u2026",
             "<", "|", ">", "<|endoftext|>", "<|ENDOFTEXT|>", " ", " ", "\n", "&", "$", "\u4e2d"]
    rng = random.Random(4)
    made = ["".join(rng.choices(signs, k=rng.randrange(12))) for _ in range(5000)]
    for text, ids in zip(made, texts.texts(made)):
        assert np.frombuffer(ids, "<u2").tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)


def test_keyed_ids_find_only_their_keys():
    keys = np.arange(0, 9000, 3)
    part = token_files.segment(keys, np.ones(3000, int), keys.astype("<u2").tobytes(), 2)
    ids = next(token_files.segments(part + b"\n"))
    assert all(ids.get(int(k))[0][1].tolist() == [k] for k in keys) and not any(ids.get(int(k) + 1) for k in keys)


def vectors(spark):
    rng = np.random.default_rng(5)
    base = rng.normal(size=(30, 16))
    rows = [(base[i % 30] + rng.normal(scale=0.12, size=16)).tolist() for i in range(600)] + [[1.0] * 16] * 50
    table = [(i, v, str(i % 3), 0) for i, v in enumerate(rows)]
    odd = [(900, None, "0", 0), (901, [0.0] * 16, "0", 0), (902, [float("nan")] * 16, "0", 0), (903, rows[0], None, 0)]
    return np.array(rows), spark.createDataFrame(table + odd, VECTORS)


def test_vectors_are_sent_once_to_each_region_of_cells(spark, monkeypatch):
    monkeypatch.setattr(embedding_duplicates, "CELL_ROWS", 20)
    sent, links_between = spark.sparkContext.accumulator(0), embedding_duplicates.links_between

    def counted(own, met, similarity):
        sent.add(len(own) + len(met))
        return links_between(own, met, similarity)

    monkeypatch.setattr(embedding_duplicates, "links_between", counted)
    points = np.random.default_rng(3).normal(size=(900, 32)).tolist()
    table = spark.createDataFrame([(i, v, "0", 0) for i, v in enumerate(points)], VECTORS)
    assert embedding_duplicates.group_vectors(table).where("n_links > 0").isEmpty()
    assert 0 < sent.value <= 2 * len(points)


@pytest.mark.parametrize("cell_rows, block_rows", [(20, 100), (20, 1000)])
def test_vector_groups_in_regions_equal_brute_force(spark, monkeypatch, cell_rows, block_rows):
    check_vector_groups(spark, monkeypatch, cell_rows, block_rows)


def test_vector_groups_equal_brute_force(spark, monkeypatch):
    check_vector_groups(spark, monkeypatch, 40, 30)


def check_vector_groups(spark, monkeypatch, cell_rows, block_rows):
    monkeypatch.setattr(embedding_duplicates, "CELL_ROWS", cell_rows)
    monkeypatch.setattr(embedding_duplicates, "BLOCK_ROWS", block_rows)
    rows, table = vectors(spark)
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    label = np.arange(len(rows)) % 3
    linked = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    names = np.arange(len(rows))
    for _ in rows:
        names = np.where(linked, names, len(rows)).min(axis=1)
    got = embedding_duplicates.group_vectors(table).orderBy("vec_id").collect()
    assert [(r["n_links"], r["component_id"]) for r in got] == [
        *zip((linked.sum(axis=1) - 1).tolist(), names.tolist()), *[(0, i) for i in range(900, 904)]]


def test_vector_search_recall(spark):
    rows, table = vectors(spark)
    got = vector_search.search(table.where("label is not null"), F.col("vec_id") % 20 == 0).toPandas()
    hits = 0
    for query, found in got.groupby("query_id"):
        score = (rows * rows[query]).sum(axis=1)
        score[query] = -np.inf
        hits += len(set(np.lexsort((np.arange(len(rows)), -score))[:20]) & set(found["vec_id"]))
        assert found.sort_values("rank")["score"].is_monotonic_decreasing
    assert hits >= 0.9 * 20 * got["query_id"].nunique() and got["query_id"].nunique() == 33


def test_vector_search_in_rounds_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "LEAF_ROWS", 15)
    monkeypatch.setattr(vector_search, "FIRST_VISITS", 1)
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", 10)
    rows, table = vectors(spark)
    table = table.where("label is not null and vec_id < 900")
    repeated = table.union(table.where("vec_id = 40"))  # a query that is there twice, and is found twice
    got = vector_search.search(repeated, F.col("vec_id") % 20 == 0, recall=1.0).orderBy("query_id", "rank").collect()
    ids = np.append(np.arange(len(rows)), 40)
    for query in range(0, len(rows), 20):
        score = (rows[ids] * rows[query]).sum(axis=1)
        best = [i for i in np.lexsort((ids, -score)) if ids[i] != query][:20]
        assert [(r["vec_id"], r["score"]) for r in got if r["query_id"] == query] == [(ids[i], score[i]) for i in best]


@pytest.mark.parametrize("percent", [50, 80, 95])
def test_similar_signatures_share_a_posting_of_several_coordinates(percent):
    needed, rng = near_duplicates.matches_needed(percent), np.random.default_rng(5)
    postings = near_duplicates.posted_coordinates(needed)
    assert all(len(together) == min(needed, 2) for together in postings)
    for _ in range(300):
        agreeing = set(rng.permutation(near_duplicates.COORDINATES)[:needed].tolist())
        assert any(agreeing.issuperset(together) for together in postings)
