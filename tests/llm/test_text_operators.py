"""Token counts, languages, toxicity and main text against the tokenizer library, and on held-out rows.

All texts, insults and pages here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import time

import pytest
from pyspark.sql import functions as F

from tallyspark.llm import language_id, main_text, page_examples, token_counts, toxicity
from tallyspark.llm.token_counts import TOKENIZER_FILE, count_tokens, token_counter

ODD_TEXTS = [
    None, "", " ", "\n\n  \t", "a", "it's  we'll\u00a0x", "<|endoftext|>", "a<|endoftext|> b<|endoftext|><|endoftext|>", "é ü 漢字 🙂🙂",
    "\u0000\u001c\u0085\u2028x\u3000y", "x" * 3000, "the " * 3000, "don't DON'T 12345 ²³ Ⅷ", " <|endoftext|", "\ufeffa\u200bb",
]


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def test_token_counts_equal_the_library(spark, tokenizer_path, small_dir):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer_path)
    table = [row.text for row in spark.read.parquet(f"{small_dir}/documents.parquet").select("text").collect()]
    source = random.Random(3)
    alphabet = "aeT'sl 1\n\t.é<|ß漢\u0301_-"
    texts = ODD_TEXTS + table + ["".join(source.choices(alphabet, k=source.randint(1, 60))) for _ in range(2000)]
    frame = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens int")
    got = {row.doc_id: row.n_tokens for row in count_tokens(frame, tokenizer_path).collect()}
    expected = {i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(texts)}
    assert got == expected


def test_every_character_is_split_as_by_the_library(tokenizer_path):
    from tokenizers import Tokenizer

    library, count = Tokenizer.from_file(tokenizer_path), token_counter(tokenizer_path)
    for start in range(0, 0x110000, 0x400):
        text = "".join(f"a{chr(c)}1 {chr(c)}." for c in range(start, start + 0x400) if not 0xD800 <= c < 0xE000)
        assert count(text) == len(library.encode(text, add_special_tokens=False).ids), hex(start)


def test_token_counts_of_an_empty_table(spark, tokenizer_path):
    assert count_tokens(spark.createDataFrame([], "doc_id long, text string"), tokenizer_path).collect() == []


def test_languages_of_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    found = language_id.document_languages(spark, folder)
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    rows = found.join(truth, "doc_id").where("held_out and lang is not null and lang_pred <> 'und'").collect()
    assert len(rows) > 100 and sum(row.lang == row.lang_pred for row in rows) / len(rows) > 0.97


def test_language_edge_cases(spark):
    schema = "doc_id long, text string, lang string, score int"
    texts = [(1, "the cat and the dog", "en", 0), (2, "der hund und die katze", "de", 0), (3, None, "fr", 0), (4, "x", None, 0)]
    profiles = language_id.learn_profiles(spark.createDataFrame(texts, schema))
    assert sorted(profiles) == ["de", "en"]
    docs = [(1, None, None, 0), (2, "", None, 0), (3, "123 !?", None, 0), (None, "und der hund", None, 0), (5, "the dog " * 5000, None, 0), (5, "the dog " * 5000, None, 0)]
    frame = spark.createDataFrame(docs, schema)
    assert [row.lang_pred for row in language_id.identify(frame, profiles).collect()] == ["und", "und", "und", "de", "en", "en"]
    assert {tuple(row)[1:] for row in language_id.identify(frame, {}).collect()} == {("und", 0.0)}
    assert language_id.learn_profiles(spark.createDataFrame([], schema)) == {}


def test_gram_counts_by_hand():
    grams, counts = language_id.gram_counts("Ab, ab")
    named = {}
    for gram, count in zip(grams.tolist(), counts.tolist()):
        letters = []
        while gram:
            letters.append(chr(gram & ((1 << language_id.LETTER_BITS) - 1)))
            gram >>= language_id.LETTER_BITS
        named["".join(reversed(letters))] = count
    assert named == {"a": 2, "b": 2, " a": 2, "ab": 2, "b ": 2, " ab": 2, "ab ": 2}


def test_toxicity_of_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("toxic is not null")
    rows = toxicity.document_toxicity(spark, folder).join(labels, "doc_id").where("held_out").select("toxic", "score", "predicted").collect()
    toxic, other = ([row.score for row in rows if row.toxic == label] for label in (1, 0))
    above = sum((a > b) + (a == b) / 2 for a in toxic for b in other) / len(toxic) / len(other)
    assert above > 0.85
    assert sum(row.predicted for row in rows if row.toxic == 0) / len(other) < 0.03
    assert sum(row.predicted for row in rows if row.toxic == 1) / len(toxic) > 0.6


def test_toxicity_edge_cases(spark):
    source = random.Random(5)
    word = lambda: "".join(source.choices(["ba", "lo", "mi", "ter", "un", "gra"], k=3))
    texts = [(i, " ".join(word() for _ in range(60)).replace(" ", " vile dolt ", 3 * (i % 3 == 0)), 0) for i in range(300)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, score int")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(300)] + [(None, 1), (5, None)], "doc_id long, toxic int")
    model = toxicity.learn_from_tables(docs, labels)
    odd = spark.createDataFrame([(1, None, 7), (2, "", 7), (None, texts[0][1], 7), (4, word() + " ", 7), (4, (texts[0][1] + " ") * 500, 7)], docs.schema)
    assert [row.score >= 0.5 for row in toxicity.score_texts(odd, model).collect()] == [False, False, True, False, True]
    assert [row.doc_id for row in toxicity.without_toxic(odd, model).collect()] == [1, 2, 4]
    assert toxicity.learn_from_tables(docs, labels.where("toxic = 1")) is None
    assert toxicity.score_texts(odd, None).agg(F.max("score")).first()[0] == 0.0
    assert toxicity.without_toxic(odd.limit(0), model).count() == 0


def test_a_toxic_passage_in_a_long_text_is_found():
    source = random.Random(5)
    insults = ["vile", "dolt", "rotten", "oaf", "stinking", "lout"]
    plain = [[("".join(source.choices(["ba", "lo", "mi", "ter", "un", "gra"], k=3))) for _ in range(60)] for _ in range(400)]
    toxic = lambda words: " ".join(w if i % 3 else source.choice(insults) for i, w in enumerate(words))
    model = toxicity.learn([(toxic(w), 1) if i % 3 == 0 else (" ".join(w), 0) for i, w in enumerate(plain[:350])], 0.3)
    long = " ".join(" ".join(words) for words in plain[350:] * 3)
    assert model.score(long) < 0.5 <= model.score(f"{long} {toxic(plain[350])} {long}")


@pytest.mark.xfail(strict=True, reason="a text that only repeats one short phrase compresses well without the toxic dictionary too")
def test_a_repeated_short_insult_is_toxic():
    source = random.Random(5)
    plain = [" ".join("".join(source.choices(["ba", "lo", "mi", "ter"], k=3)) for _ in range(60)) for _ in range(300)]
    model = toxicity.learn([(t.replace(" ", " vile dolt ", 3), 1) if i % 3 == 0 else (t, 0) for i, t in enumerate(plain)], 0.3)
    assert model.score("vile dolt " * 20) >= 0.5


def test_main_text_of_pages_not_trained_on():
    model, wrong, total = main_text.default_model(), 0, 0
    for html in page_examples.labelled_pages(200, seed=11):
        blocks = main_text.read_blocks(html, model.known)
        expected = [block.text.startswith(page_examples.MAIN_MARK) for block in blocks]
        for block in blocks:
            block.text = block.text.removeprefix(page_examples.MAIN_MARK) or "-"
        wrong += sum(a != b for a, b in zip(expected, model.labels(blocks)))
        total += len(blocks)
    assert wrong / total < 0.02


def test_main_text_by_hand(spark):
    page = (
        "<html><head><title>t</title><script>var a='</p>';</script></head><body><nav><a href='/'>Home</a></nav><div class='ad'>Buy this now.</div>"
        "<article><h1>A  title</h1><p>One &amp; <b>two</b>\n three.<p>Four&#33;</p></article>"
        "<div class='comments'><p>I read this and liked it.</p></div><footer>&copy; us</footer></body>"
    )
    rows = [(1, "u", page, "x"), (2, None, None, "x"), (3, "u", "", "x"), (None, "u", page, "x"), (5, "u", "<div>" * 3000, "x"), (6, "u", "<![if x]><p", "x")]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    text = "A title\n\nOne & two three.\n\nFour!"
    assert [row.text for row in main_text.extract(frame).collect()][:5] == [text, "", "", text, ""]
    assert main_text.extract(frame.limit(0)).count() == 0


def test_every_part_of_an_article_is_kept():
    article = (
        "<article><h1>Plum cake</h1><p>This cake is baked on one tray and keeps for days.</p><h3>What you need</h3><ul><li>Flour</li><li>Six plums</li></ul>"
        "<h4>Steps</h4><ol><li>Mix the flour with the butter.</li><li>Bake it</li></ol>"
        "<table><caption>Times</caption><tr><th>Tray</th><td>40 minutes</td></tr></table><h5>Why it works</h5>"
        "<p>Heat grows as <math><mi>q</mi><mo>=</mo><mi>m</mi><mi>c</mi><mi>t</mi></math> says.</p><math><mi>a</mi><mo>=</mo><mn>2</mn></math>"
        "<figure><img src='x'><figcaption>The finished cake</figcaption></figure><h6>Storing</h6><dl><dt>Cold</dt><dd>Three days</dd></dl></article>"
    )
    page = "<html><body><nav><ul><li><a href='/'>Home</a></li><li><a href='/c'>Cakes</a></li></ul></nav>{}<aside><h3>More</h3><ol><li><a href='/p'>Pear pie</a></li></ol></aside><footer>&copy; us</footer></body></html>"
    expected = [
        "Plum cake", "This cake is baked on one tray and keeps for days.", "What you need", "Flour", "Six plums", "Steps", "Mix the flour with the butter.",
        "Bake it", "Times", "Tray", "40 minutes", "Why it works", "Heat grows as q=mct says.", "a=2", "The finished cake", "Storing", "Cold", "Three days",
    ]
    assert main_text.main_text(page.format(article), main_text.default_model()).split("\n\n") == expected


def test_pages_of_unclosed_tags_take_time_in_proportion():
    model = main_text.default_model()
    for part in ("<div>x</p>", "<p><div><b>x<p>y</p>", "<li><section><i>x</b></td>", "</div></p>x<td>"):
        began = time.monotonic()
        main_text.main_text(part * (2_000_000 // len(part)), model)
        assert time.monotonic() - began < 30


def test_viterbi_equals_trying_all_labels():
    from itertools import product

    source = random.Random(2)
    model = main_text.ChainModel({n: source.uniform(-2, 2) for n in "abc"}, [[0.3, -1.0], [-0.5, 1.2]], frozenset("abc"))
    for _ in range(50):
        blocks = [main_text.Block("x", 0, frozenset(source.sample("abc", 2))) for _ in range(6)]
        scores = [sum(model.weights[n] for n in block.above) for block in blocks]

        def value(labels):
            return sum(s * y for s, y in zip(scores, labels)) + sum(model.moves[a][b] for a, b in zip(labels, labels[1:]))

        assert value(model.labels(blocks)) == pytest.approx(max(map(value, product((0, 1), repeat=6))))
