"""Pseudonyms, benchmark passages and page text, on rows made up for the test."""

import re
import time

import numpy as np
import pyarrow as pa
import pytest

from geointake.llm import decontamination, main_text, pseudonyms

# None of these numbers, addresses or secrets belongs to anyone: they are made up for the test.
PERSONAL = (
    "mail Ab.34@mail7.example.com ip 97.51.17.173 card 4111 1111 1111 1111 account 4539578763621486 "
    'phone +1 (017) 555-7713, number 123-45-6789 on 2024-02-29 or 31/12/1999 token = "04dbebab91ab85687d33eeaaf9ac699e1188f962"'
)


@pytest.mark.parametrize("n", [1, 2, 3, 10, 100, 1000])
def test_permutations_are_complete_and_move_everything(n):
    permute = pseudonyms.Permutation(b"key", n, "test")
    image = [permute(i) for i in range(n)]
    assert sorted(image) == list(range(n))
    assert n == 1 or all(i != v for i, v in enumerate(image))
    assert [permute(v, back=True) for v in image] == list(range(n))


def test_pseudonyms_keep_formats_and_come_back():
    new = pseudonyms.Pseudonyms(b"key")(PERSONAL)
    for old in re.findall(r"\S*\d\S*\d\S*", PERSONAL):
        assert old not in new.split()
    assert pseudonyms.Pseudonyms(b"key", back=True)(new) == PERSONAL
    card = re.search(r"card ([\d ]+) account", new)[1].replace(" ", "")
    assert pseudonyms.luhn_digit(card[:-1]) == card[-1]
    assert pseudonyms.Pseudonyms(b"other")(PERSONAL) != new


# Dates and account numbers made up for the test, or from public examples of the format.
@pytest.mark.parametrize("old, form", [
    ("12.03.1985", r"\d\d\.\d\d\.\d{4}"),
    ("12/25/1985", r"(0\d|1[0-2])/(1[3-9]|[23]\d)/\d{4}"),
    ("1985-03-12T10:00:00", r"\d{4}-\d\d-\d\dT10:00:00"),
    ("DE89370400440532013000", r"DE\d{20}"),
    ("GB82 WEST 1234 5698 7654 32", r"GB\d\d [A-Z]{4} \d{4} \d{4} \d{4} \d\d"),
])
def test_dates_and_accounts_keep_their_format(old, form):
    new = pseudonyms.Pseudonyms(b"key")(f"on {old}.")
    assert re.fullmatch(f"on {form}\\.", new) and old not in new
    assert pseudonyms.Pseudonyms(b"key", back=True)(new) == f"on {old}."
    if old[:2].isalpha():
        plain = new[3:-1].replace(" ", "")
        assert pseudonyms.iban_digits(plain[:2], plain[4:]) == plain[2:4]


@pytest.mark.parametrize("text", [
    "12.345.678", "100 200 300", "1990-1995-2000", "4111 1111 1111 1112", "9807915762804491", "+12 34", "(12) 345", "555 1234 5678",
])
def test_other_numbers_stay(text):
    assert pseudonyms.Pseudonyms(b"key")(f"see {text} there") == f"see {text} there"


# Addresses, numbers and a secret made up for the test.
@pytest.mark.parametrize("text", [
    "жанна@example.com", "Ἑλένη.7@example.com", "+49-30-1234567", "+4930123456", "Phone: 555-123-4567", "(030) 123-4567",
    "a1bcdefabcdefabcdefabcdefabcde2f",
])
def test_what_no_digits_show_is_found(spark, text):
    docs = spark.createDataFrame([(f"see {text} there",)], "text string")
    new = pseudonyms.pseudonymize(docs, b"key")
    assert text not in new.first().text and len(new.first().text) == len(text) + 10
    assert pseudonyms.pseudonymize(new, b"key", back=True).first().text == f"see {text} there"


def test_words_around_account_numbers_hide_nothing():
    # A public example of an account number, and a made-up text around a test card.
    new = pseudonyms.Pseudonyms(b"key")("BE68 5390 0754 7034 BANK, ID12 4111 1111 1111 1111")
    assert re.fullmatch(r"BE\d\d \d{4} \d{4} \d{4} BANK, ID12 \d{4} \d{4} \d{4} \d{4}", new)
    assert "5390 0754" not in new and "4111 1111" not in new


def test_equal_values_stay_linked_and_other_texts_stay_whole(spark):
    clean = ["", None, "version 2.0, section 3.1.4 of 2023-02-30", "1,000,000 words in 1999", "a@b", "x " * 50_000]
    rows = [(i, t, -1 if t is None else len(t)) for i, t in enumerate([*clean, f"first {PERSONAL}", f"second {PERSONAL}"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    new = {r.doc_id: r for r in pseudonyms.pseudonymize(docs, b"key").collect()}
    assert [new[i].text for i in range(len(clean))] == clean
    first, second = new[6].text, new[7].text
    assert first != rows[6][1] and first.removeprefix("first") == second.removeprefix("second")
    assert new[6].n_chars == len(first)
    back = pseudonyms.pseudonymize(spark.createDataFrame(list(new.values()), docs.schema), b"key", back=True)
    assert {r.doc_id: r.text for r in back.collect()} == {i: t for i, t, _ in rows}


def shared_words(text: str, item: str) -> int:
    """Most equal words in any 13 neighbouring places, over all alignments."""
    a, b = text.lower().split(), item.lower().split()
    best = 0
    for shift in range(-len(b), len(a)):
        same = [0 <= i + shift < len(a) and a[i + shift] == b[i] for i in range(len(b))]
        best = max(best, max(sum(same[i : i + 13]) for i in range(max(1, len(b) - 12))))
    return best


def test_passages_are_found_despite_replaced_words(spark):
    random = np.random.default_rng(2)
    text = lambda n: [f"w{x}" for x in random.integers(0, 4000, n)]
    items = [text(int(random.integers(13, 40))) for _ in range(20)]
    rows = []
    for i in range(120):
        words = text(60)
        if i % 3:
            passage = list(items[i % 20])
            for at in random.integers(0, len(passage), i % 3 - 1 + i % 2):
                passage[at] = "replaced"
            words[20:20] = passage
        rows.append((i, " ".join(words)))
    benchmark = spark.createDataFrame([(i, " ".join(t).upper()) for i, t in enumerate(items)], "item_id long, text string")
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.find_passages(docs, benchmark).collect()}
    expected = {(i, j) for i, t in rows for j, item in enumerate(items) if shared_words(t, " ".join(item)) >= 0.8 * 13}
    assert found == expected and len(found) > 50
    kept = {r.doc_id for r in decontamination.drop_contaminated(docs, benchmark).collect()}
    assert kept == {i for i, _ in rows} - {i for i, _ in expected}


def test_items_of_every_length(spark):
    random = np.random.default_rng(3)
    items = [[f"i{n}w{random.integers(0, 9)}" for _ in range(n)] for n in range(1, 16)]
    rows = []
    for i in range(1200):
        passage = list(items[i % 15])
        for at in random.permutation(len(passage))[: i // 15 % 4]:
            passage[at] = "other"
        rows.append((i, " ".join(["before"] * int(random.integers(0, 3)) + passage + ["after"] * int(random.integers(0, 14)))))

    def fits(text, item):
        width = min(len(item), 13)
        needed = width if len(item) < 8 else 0.8 * width
        return any(
            sum(a == b for a, b in zip(text[i : i + width], item[j : j + width])) >= needed
            for i in range(len(text) - width + 1) for j in range(len(item) - width + 1))

    expected = {(i, len(item)) for i, t in rows for item in items if fits(t.split(), item)}
    found = decontamination.find_passages(
        spark.createDataFrame(rows, "doc_id long, text string"),
        spark.createDataFrame([(len(t), " ".join(t)) for t in items], "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == expected and len(expected) > 400


def test_repeated_words_take_little_work():
    seeds = decontamination.index_items([7], ["same " * 1000])
    piece = next(decontamination.slices(pa.array(["same " * 100_000])))
    started = time.monotonic()
    assert decontamination.passages(piece, seeds) == [(0, 0, 13, 0)]
    assert time.monotonic() - started < 5


def test_blocks_of_the_benchmark_find_the_same(spark, sf001):
    docs, items = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "benchmark"))
    whole = next(decontamination.benchmark_blocks(items))
    blocks = list(decontamination.benchmark_blocks(items, block_chars=2000))
    assert len(blocks) > 1 and sorted(i for b in blocks for i in b.items) == sorted(whole.items)


def test_odd_benchmarks(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "short text"), (4, "a b c d e f g h " * 3)], "doc_id long, text string")
    items = spark.createDataFrame([(1, None), (2, ""), (3, "short"), (4, "a b c d e f g h"), (4, "a b c d e f g h")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.find_passages(docs, items).collect()} == {(3, 3), (4, 4)}
    assert decontamination.find_passages(docs, items.limit(0)).count() == 0
    assert decontamination.drop_contaminated(docs, items.limit(0)).count() == 4
    assert decontamination.drop_contaminated(docs.limit(0), items).count() == 0


def page(body: str) -> str:
    return f"<html><head><title>no</title><style>p{{}}</style></head><body>{body}</body></html>"


def test_named_frames_go_and_articles_stay(spark):
    body = (
        "<header><h1>Site</h1></header><div class='cookie-notice'>We use</div><main><h1>Big &amp; bold</h1>"
        "<p>One <b>two</b><br>three  a < b<p>Four&nbsp;five<div class=\"share\">tweet</div><ul><li>x<li>y</ul></main>"
        "<div id='comments'><p>nice</p></div><script>var a='<p>no</p>'</script><form>name</form>"
    )
    rows = [(1, "http://a.example/1", page(body), "old"), (2, None, None, "old"), (3, "x", "", "old"), (4, "http://b.example", "bare text", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = {r.page_id: (r.text, r.n_chars) for r in main_text.extract_main_text(pages).collect()}
    text = "Big & bold\nOne two three a < b\nFour five\nx\ny"
    assert got == {1: (text, len(text)), 2: ("", 0), 3: ("", 0), 4: ("bare text", 9)}
    assert main_text.extract_main_text(pages.limit(0)).count() == 0


def test_unnamed_frames_are_told_by_their_repetition(spark):
    body = "<div class='a'>Same on every page</div><div class='b'><p>Story {0} tells {0}</p></div><div class='c'><a href='#'>Link {0}</a></div>"
    pages = spark.createDataFrame([(i, "http://a.example/", page(body.format(i))) for i in range(12)], "page_id long, url string, html string")
    assert {r.page_id: r.text for r in main_text.extract_main_text(pages).collect()} == {i: f"Story {i} tells {i}" for i in range(12)}


def test_pages_without_article_keep_their_text_on_sites_with_articles(spark):
    bodies = [f"<{'article' if i % 5 < 3 else 'div class=content'}>Story {i} tells {i}</><div class='a'>Same</div>" for i in range(20)]
    pages = spark.createDataFrame([(i, "http://a.example/", page(b.replace("</>", "</article>" if i % 5 < 3 else "</div>")))
                                   for i, b in enumerate(bodies)], "page_id long, url string, html string")
    assert {r.page_id: r.text for r in main_text.extract_main_text(pages).collect()} == {i: f"Story {i} tells {i}" for i in range(20)}


@pytest.mark.parametrize("body", [
    "<div class='layout has-sidebar'><article>Long story</article></div>",
    "<div id='page' class='no-sidebar'><main>Long story</main><div class='share'>tweet</div></div>",
    "<article class='post has-comments'>Long story<div class='share'>tweet</div></article>",
    "<main><div class='has-sidebar'><article>Long story</article></div></main>",
    "<article><svg class='icon'/>Long story</article><svg><text>no</text></svg>",
    "<article data-title='The hidden cost'>Long story</article>",
    "<article class='post hidden md:block'>Long story</article>",
    "<title-bar>Menu</title-bar><article>Long story</article><style-guide>x</style-guide>",
    "<article><div id='social-history'>Long story</div></article>",
    "<article><section class='notice-board'>Long story</section><div class='share-buttons'>tweet</div></article>",
    "<article>Long story<p hidden>no</p><p style='display: none'>no</p><p aria-hidden=true>no</p></article>",
])
def test_names_and_icons_never_cut_the_article(body):
    found = list(main_text.blocks(page(body)))
    assert [b.text for b in found if b.kind in main_text.kept_kinds(found)] == ["Long story"]


def test_a_site_without_article_tags(spark):
    """The tree alone tells the story from menus, notices, teasers and boxes that stand on every page."""
    body = (
        "<div class='xa'><ul><li><a href='/'>Home</a><li><a href='/news'>News</a></ul></div><div class='xb'>All rights reserved by the site</div>"
        "<div class='xc'><h1>Title {0}</h1><p>Story {0} begins with <a href='#'>a link</a> and goes on.</p><p>Then {0} ends.</p></div>"
        "<div class='xd'><a href='/{0}'>Read number {0} next</a></div><div class='notice'>We use cookies</div>"
    )
    rows = [(i, f"https://site{i % 2}.example/{i}", page(body.format(i))) for i in range(40)]
    got = main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == {
        i: f"Title {i}\nStory {i} begins with a link and goes on.\nThen {i} ends." for i in range(40)}


def test_the_tree_judges_doubtful_parts_of_an_article(spark):
    body = "<article>Story {0}<div class='widget-note'>Support our work</div><div class='search-party'>Party {0} set out</div></article>"
    pages = spark.createDataFrame([(i, "http://a.example/", page(body.format(i))) for i in range(12)], "page_id long, url string, html string")
    assert {r.page_id: r.text for r in main_text.extract_main_text(pages).collect()} == {i: f"Story {i}\nParty {i} set out" for i in range(12)}
