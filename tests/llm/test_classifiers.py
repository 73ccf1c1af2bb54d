import os
import re
import tracemalloc
from html import unescape

import pytest
from pyspark.sql import functions as F

from access_recon.llm import jobs
from access_recon.llm.html_text import BlockField, LeafBlocks, extract_main_text
from access_recon.llm.labelled_pages import labelled_pages
from access_recon.llm.language_id import identify_languages
from access_recon.llm.samples import labelled_sample, lowest_draws
from access_recon.llm.toxicity import Lexicon, ToxicityModel, score_toxicity
from rows import DOCS, odd_rows

TABLES = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_languages_of_held_out_documents(spark):
    got = jobs.document_languages(spark, TABLES).where("held_out")
    right = got.join(jobs.read(spark, TABLES, "documents").select("doc_id", "lang"), "doc_id")
    assert right.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    assert got.where("score < 0 OR score > 1 OR score IS NULL").count() == 0


def test_texts_without_letters_and_without_labels(spark):
    docs = spark.createDataFrame(odd_rows() + [(200, "12 ?! \n", "en", None, 3)], DOCS)
    labelled = docs.select("doc_id", F.col("lang").alias("label"))
    got = {r.doc_id: r for r in identify_languages(docs, labelled).collect()}
    assert [got[i].lang_pred for i in (100, 101, 200)] == ["und"] * 3 and got[102].lang_pred == "de"
    assert {r.lang_pred for r in identify_languages(docs, labelled.limit(0)).collect()} == {"und"}
    assert identify_languages(docs.limit(0), labelled).count() == 0
    none = score_toxicity(docs.withColumn("Score", F.lit("own")), labelled.withColumn("label", F.lit(1)).limit(0))
    assert {r.score for r in none.collect()} == {0.0} and none.columns == [*docs.columns, "score"]


def test_toxicity_of_held_out_documents(spark):
    got = jobs.document_toxicity(spark, TABLES).where("held_out")
    pairs = [(r.toxic, r.predicted) for r in
             got.join(jobs.read(spark, TABLES, "labels").select("doc_id", "toxic"), "doc_id").collect()]
    assert sum(p for t, p in pairs if t) >= 0.6 * sum(t for t, _ in pairs)
    assert sum(p for t, p in pairs if not t) <= 0.03 * len(pairs)


def test_sample_ranks_few_rows_of_a_large_label(spark):
    ids = spark.range(50_000).select(F.col("id").alias("doc_id"), (F.col("id") % 500 == 0).cast("int").alias("label"))
    drawn = ids.withColumn("draw", F.xxhash64("doc_id", F.lit(11)))
    assert lowest_draws(drawn, 300).groupBy("label").count().where("count > 400").count() == 0
    lowest = {str(r.doc_id) for label in (0, 1) for r in drawn.where(F.col("label") == label).orderBy("draw").limit(300).collect()}
    sample = labelled_sample(ids.withColumn("text", F.col("doc_id").cast("string")), ids, 300)
    assert {text for text, _ in sample} == lowest and len(sample) == 400


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_lexicon_equals_edit_distance():
    import itertools
    terms = {"abbab": (0.9, 0.4), "baa": (0.8, 0.3), "aabbba": (0.7, 0.2)}
    lexicon = Lexicon(terms, {"bbb": 0.6})
    for n in range(8):
        for word in map("".join, itertools.product("ab", repeat=n)):
            near = [w[0] if word == t else w[1] for t, w in terms.items()
                    if word == t or len(t) >= 5 and distance(t, word) == 1]
            assert lexicon.weight(word) == max([0.0, 0.6 * word.startswith("bbb"), *near]), word


def test_quotations_count_less_than_abuse():
    # Made-up texts around one mild insult.
    names = [f"n{'aeiou'[i % 5]}{'bcdfg'[i // 5 % 5]}{'klmnp'[i // 25]}" for i in range(100)]
    sample = [(f"you {n} numbskull", 1) for n in names] + [(f"dear {n} friend", 0) for n in names]
    sample += [(f'the {n} report cites "{n} numbskull" and rejects it', 0) for n in names[:8]]
    model = ToxicityModel(sample)
    score = lambda text: model.score(text, model.weights())
    assert score("what a numbskull") > 0.8 > 0.3 > score('it said "what a numbskull" once')
    assert 0 < score("what a numbskul") < score("what a numbskull")
    assert score("a fine day") == 0
    assert score("what a numbskul") >= jobs.TOXIC_FROM  # one misspelt term is enough


def test_words_around_a_term_tell_reports_from_abuse():
    # Made-up texts around one mild insult; no text has quotation marks.
    names = [f"n{'aeiou'[i % 5]}{'bcdfg'[i // 5 % 5]}{'klmnp'[i // 25]}" for i in range(100)]
    sample = [(f"you {n} numbskull go away", 1) for n in names] + [(f"dear {n} friend", 0) for n in names]
    sample_with_reports = sample + [(f"the court found that {n} numbskull was an insult", 0) for n in names[:12]]
    model, plain = ToxicityModel(sample_with_reports), ToxicityModel(sample)
    score = lambda model, text: model.score(text, model.weights())
    assert score(model, "a court found that numbskull was an insult") < jobs.TOXIC_FROM < score(model, "you numbskull")
    # Without quoted terms to learn from, quotation marks excuse nothing.
    assert score(plain, 'you are a "numbskull"') > jobs.TOXIC_FROM


def test_toxicity_sample_stays_out_of_the_driver(spark):
    # Made-up texts of 200 words each, every second one with a mild insult.
    docs = spark.range(1000).selectExpr(
        "id AS doc_id", "concat_ws(' ', transform(sequence(1, 200), i -> translate(hex(xxhash64(id, i)), "
        "'0123456789', 'ghijklmnop')), if(id % 2 = 1, 'numbskull', 'friend')) AS text")
    labels = docs.selectExpr("doc_id", "doc_id % 2 AS label")
    tracemalloc.start()
    scored = score_toxicity(docs, labels)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 10e6
    assert all((r.score > jobs.TOXIC_FROM) == r.doc_id % 2 for r in scored.collect())


def test_article_of_given_pages(spark):
    """The pages' own markup tells which blocks belong to the article."""
    pages = {r.page_id: r.html for r in jobs.read(spark, TABLES, "pages").collect()}
    for r in jobs.page_texts(spark, TABLES).collect():
        article = re.search("<article>(.*)</article>", pages[r.page_id], re.S)[1]
        blocks = [" ".join(unescape(re.sub("<br>|</?b>", " ", b)).split()) for b in re.split("</?(?:p|h1)>", article)]
        assert r.text == "\n\n".join(b for b in blocks if b) and r.n_chars == len(r.text)


def test_unseen_labelled_pages():
    field = BlockField(labelled_pages())
    right = total = 0
    for page, labels in labelled_pages(200, seed=99):
        got = field.decode([f for _, f in LeafBlocks(page).blocks])
        right, total = right + sum(a == b for a, b in zip(got, labels, strict=True)), total + len(labels)
    assert right > 0.97 * total


def test_decoding_equals_all_labellings():
    import itertools
    field = BlockField(labelled_pages(40))
    blocks = [f for _, f in LeafBlocks(labelled_pages(1, seed=5)[0][0]).blocks][:9]
    value = lambda y: sum(a * field.emission(f) for a, f in zip(y, blocks)) + sum(field.after[p] for p in zip(y, y[1:]))
    assert value(field.decode(blocks)) == pytest.approx(max(map(value, itertools.product((0, 1), repeat=len(blocks)))))


def test_articles_in_unusual_markup():
    field = BlockField(labelled_pages())
    sentence = "The river rose again that night, and nobody slept."
    article = f"<h1>High water</h1><p>{sentence}</p><p>{sentence * 8}</p>"
    for menu in ("", "<nav><a href='/'>Home</a></nav>"):
        for before in ("<a name=top>", "<div class='share-price'>", "<div class='top-story'>"):
            assert field.main_text(f"<body>{menu}{before}{article}") == f"High water\n\n{sentence}\n\n{sentence * 8}"
        for lines in (1, 3, 15, 60, 400):
            page = f"<body>{menu}<div>{'<br>'.join([sentence] * lines)}</div>"
            assert field.main_text(page) == " ".join([sentence] * lines)
    for tag in ("math", "button"):
        page = f"<body><article>{article}<p>Set it to <{tag}>x + 1</{tag}> and wait for a while.</p></article>"
        assert field.main_text(page).endswith("Set it to x + 1 and wait for a while.")


def test_unclosed_elements_add_no_work_to_later_blocks():
    page = "".join(f"<div class='n{i} menu'>text" for i in range(3000))
    parsed = LeafBlocks(page, {"under div", "named menu"})
    assert len(parsed.blocks) == 3000 and max(len(f) for _, f in parsed.blocks) < 10


def test_odd_pages(spark):
    page = ("<body><nav><a>Home</a></nav><article><h1>A&amp;amp;B&nbsp; c</h1><p>One<br>two &lt;p&gt;<p>Three "
            "<b>four<script>var x='</p>'</script> five.<form><p>Your name</p></form>"
            "<div class=comments><p>Nice one, thank you.</p></div></article><footer>&copy; us")
    rows = spark.createDataFrame([(1, page, "own"), (2, None, ""), (3, "", ""), (3, "", ""), (4, "<<<>&#0;", "")],
                                 "page_id int, html string, Text string")
    got = extract_main_text(rows).orderBy("page_id").collect()
    assert got[0].text == "A&amp;B c\n\nOne two <p>\n\nThree four five."
    assert [r.text for r in got[1:4]] == [""] * 3 and len(got) == 5
    assert extract_main_text(rows.limit(0)).count() == 0
    # The end tag of head, and the start tag of body, may be left out.
    for start in ("<head><title>T</title><body>", "<head><meta charset=utf-8><title>T</title>", "<head><link><p>Hi<title>T</title>"):
        blocks = [text for text, _ in LeafBlocks(f"<html>{start}{page.removeprefix('<body>')}").blocks]
        assert "A&amp;B c" in blocks and "T" not in blocks
    unclosed = rows.limit(1).withColumn("html", F.concat(F.lit("<html><head><title>T</title>"), "html"))
    assert extract_main_text(unclosed).first().text == got[0].text
