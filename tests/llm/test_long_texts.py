"""Texts of extreme length and content, which every text operator must take whole."""

from __future__ import annotations

import time

from tokenizers import Tokenizer

from riskloom.llm.bpe import tokenizer_file, word_end_encoder
from riskloom.llm.contamination import find_contamination
from riskloom.llm.main_text import ChainField, main_text
from riskloom.llm.text_quality import judge_quality
from riskloom.llm.token_counts import token_count


def test_tokens_of_millions_of_spaces(spark):
    path = tokenizer_file("byte_bpe_50k.json")
    texts = ["a" + " " * 2_000_000 + "b", "x y " * 20_000]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    library = Tokenizer.from_file(path)
    counted = [row.n for row in docs.select(token_count("text", path).alias("n")).collect()]
    assert counted == [len(library.encode(t, add_special_tokens=False)) for t in texts]


def test_pages_with_tens_of_thousands_of_open_elements():
    text = "This is the article's only paragraph, and it is long enough to look like running text to any reader of it."
    for start, end in (("<div>", ""), ("<b>", "</i>"), ("<x-y>", "</section>"), ("<p><div><x-y>x", "</u>")):
        page = f"<nav>Home</nav><article><p>{text}</p></article>" + (start + end) * 50_000 + "<footer>End</footer>"
        began = time.process_time()
        assert main_text(page, ChainField.prior()).startswith(text)
        assert time.process_time() - began < 30


def test_characters_newer_than_the_unicode_tables():
    path = tokenizer_file("word_bpe_49k.json")
    # Letters and digits that later versions of Unicode added, and one that is still free.
    words = ["plain", "x\U00010d50y", "\U0001c89a", "Ᲊb", "\U0001ccf3", "\U000e0fff"]
    library = Tokenizer.from_file(path)
    ids, starts = word_end_encoder(path).encode_words(words)
    for i, word in enumerate(words):
        assert ids[starts[i] : starts[i + 1]].tolist() == library.encode(word, add_special_tokens=False).ids


def test_contamination_of_a_text_of_a_million_words(spark):
    passage = [f"p{i}" for i in range(13)]
    words = [f"w{i % 977}" for i in range(1_000_000)]
    places = [0, 1017, 1024 * 5 - 6, 700_000, 1_000_000 - 13]
    for at in places:
        words[at : at + 13] = passage
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(passage[:12])), (3, None)], "doc_id long, text string")
    items = spark.createDataFrame([(7, " ".join(passage))], "item_id long, text string")
    found = {r.doc_id: (r.n_words, r.n_hit, r.n_items) for r in find_contamination(docs, items).collect()}
    assert found == {1: (1_000_000, 13 * len(places), 1), 2: (12, 0, 0), 3: (0, 0, 0)}


def test_small_tables_are_judged_and_brackets_are_no_symbols(spark):
    clean = "the [first] house by the river was old and (mostly) quiet in winter"
    odd = "## $$ %% && || << >> ** ## $$ %% && || << >> **"
    docs = spark.createDataFrame([(i, clean, "en", "a") for i in range(9)] + [(9, odd, "en", "a")], "doc_id long, text string, lang string, source string")
    found = {r.doc_id: r for r in judge_quality(docs).collect()}
    assert found[0].n_symbols == 0 and found[0].kept
    assert found[9].n_symbols == 32 and not found[9].kept
