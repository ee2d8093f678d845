"""Page texts, URL rules and fingerprints on small made-up rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pytest

from civlink.llm import fingerprints, html_text, url_filter


@pytest.mark.parametrize(
    "page, text",
    [
        (None, ""),
        ("", ""),
        ("<p> </p>", ""),
        ("just  text", "just text"),
        ("<body><nav><a>Home</a></nav><article><h1>A &amp; B</h1><p>One<br>two<p>Three&nbsp;<b>4</b></article><footer>F</footer>", "A & B\nOne two\nThree 4"),
        ("<article><p>Text</p><section class='comments'><p>Nice read, thanks!</p></section></article><div id=sideBar>More</div>", "Text"),
        ("<script>var a='<p>no</p>'</script><style>p{}</style><p>Yes</p><!-- <p>no</p> --><form>Name</form>", "Yes"),
        ("<div><p>First long paragraph of text.</p><p>Second one.</p></div><ul><li><a>link</a><li><a>link</a></ul>", "First long paragraph of text.\nSecond one."),
    ],
)
def test_main_text(page, text):
    assert html_text.main_text(page) == text


LONG = "A long paragraph about one thing and another. " * 9


def test_articles_do_not_hide_other_text():
    long = f"<p>{LONG}</p>"
    found = html_text.main_text(f"<div><div>{long * 2}</div><div>{long}</div></div><article><h3>Next</h3><p>Soon</p></article>")
    assert found.count("A long") == 27 and "Soon" not in found
    found = html_text.main_text(f"<div><article>{long * 2}<p>One</p></article></div><div><article>{long}<p>Two</p></article></div><div>Bye</div>")
    assert found.count("A long") == 27 and "One" in found and "Two" in found and "Bye" not in found


@pytest.mark.parametrize(
    "page",
    [
        "<div class='content has-sidebar'>{0}{0}<div class=sidebar>More</div></div>",
        "<article class='post comments-open'>{0}{0}<section id=comments><article class=comment>More</article></section></article>",
        "<div class=widget-container>{0}{0}</div><div class='widget share'>More</div>",
        "<div class=widget>{0}</div><div class=widget>{0}</div><div class=share>More</div>",
        "<div class=related><article>{0}{0}</article></div><div class=ads>More</div>",
        "<article>{0}{0}</article><div class=comments><p>More</p>{0}{0}{0}{0}{0}</div>",
    ],
)
def test_names_do_not_remove_the_text(page):
    found = html_text.main_text(page.format(f"<p>{LONG}</p>"))
    assert found.count("A long") == 18 and "More" not in found


def test_short_parts_and_loose_text_are_kept():
    long, links = f"<p>{LONG}</p>", "<ul><li><a>Another page</a><li><a>And another</a></ul>"
    page = f"Intro <a>here</a><div><h1>Title</h1><section>{long * 2}</section><section><h2>End</h2><p>Short.</p></section>Loose</div>"
    text = ["Intro here", "Title", LONG.strip(), LONG.strip(), "End", "Short.", "Loose"]
    assert html_text.main_text(page).split("\n") == text
    assert html_text.main_text(f"<div><h3>More</h3>{links}</div>{page}{links}").split("\n") == text
    assert html_text.main_text(f"{page}<div><p>Sources</p>{links}</div>").split("\n") == [*text, "Sources"]


@pytest.mark.parametrize(
    "notice",
    [
        "<div>Copyright 2024 Example. All rights reserved.</div>",
        "<div><p>Example Ltd, 1 High Street</p><p>&copy; 2024</p></div>",
        "<div><div>We use cookies to improve this page. <a>Settings</a></div></div>",
        "<p>Tous droits réservés</p>",
        "<table><tr><td>(c) 1999 Example</table>",
    ],
)
@pytest.mark.parametrize(
    "text",
    [
        "<div><h1>Title</h1>{0}{0}<p>The end.</p></div>",
        "<h1>Title</h1>{0}{0}<p>The end.</p>",
        "<div><div><h1>Title</h1>{0}{0}</div><div><p>The end.</p></div></div>",
        "<table><tr><td><h1>Title</h1>{0}{0}<p>The end.</p></table>",
        "<div><h1>Title</h1></div><div>{0}</div><div>{0}</div><div>The end.</div>",
    ],
)
def test_unmarked_notices_go_and_short_parts_stay(text, notice):
    text = text.format(f"<p>{LONG}</p>")
    expected = ["Title", LONG.strip(), LONG.strip(), "The end."]
    assert html_text.main_text(f"{notice}{text}").split("\n") == expected
    assert html_text.main_text(f"<body>{text}{notice}</body>").split("\n") == expected


def test_texts_about_notices_are_kept():
    about = "<p>Copyright protects books.</p><p>Cookies need butter.</p>"
    assert "butter" in html_text.main_text(f"<div><p>{LONG}</p></div><div>{about}</div>")
    inside = f"<div><p>{LONG}</p><p>We use cookies, said the baker.</p><p>{LONG}</p></div>"
    assert "baker" in html_text.main_text(f"<div>Menu</div>{inside}")


def test_long_and_broken_pages():
    assert html_text.main_text("<div>" * 20_000 + "deep") == "deep"
    assert html_text.main_text("<b>x" * 20_000 + "</i>" * 2_000) == "x" * 20_000


def test_url_rules_match_row_by_row_version(spark):
    rng = random.Random(8)
    hosts = ["net", "a.net", "Example.net", "x.example.net", "notexample.net", "example.com", "b.org", "org", "", "net.com"]
    paths = ["", "/", "/en/", "/en", "/en/a?b=/de/", "/de/x#y", "/fr/", "?q=/fr/", "#/fr/"]
    urls = [None, "", "no address", "a://"] + [f"http://{rng.choice(hosts)}{rng.choice(paths)}" for _ in range(400)]
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr", "block"), ("x.example.net", "", "block")]

    def expected(url):
        rest = (url or "").partition("://")[2]
        host = re.split("[/?#]", rest)[0]
        path = re.split("[?#]", rest[len(host) :])[0]
        host = host.lower()
        fits = [(len(h + p), h + p, v) for h, p, v in rules if f".{host}".endswith(f".{h}") and path.startswith(p)]
        _, rule, verdict = max(fits, default=(0, None, "allow"))
        return host, path, rule, verdict

    pages = spark.createDataFrame([(url, "clash") for url in urls], "url string, verdict string")
    listed = spark.createDataFrame(rules, "host string, path string, verdict string")
    found = [tuple(r) for r in url_filter.judge(pages, listed).collect()]
    assert sorted(found, key=str) == sorted([(url, *expected(url)) for url in urls], key=str)
    assert {r["verdict"] for r in url_filter.judge(pages, listed.where("false")).collect()} == {"allow"}


def test_likeness_estimates_weighted_similarity():
    rng = random.Random(9)
    words = [f"w{i}" for i in range(120)]
    texts = [" ".join(rng.choices(words[i * 2 : i * 2 + 60], k=300)) for i in range(30)]
    prints = fingerprints.fingerprints([*texts, texts[0], "", " "])
    assert fingerprints.likeness(prints[0], prints[30]) == 1
    assert fingerprints.likeness(prints[31], prints[32]) == 1 and fingerprints.likeness(prints[0], prints[31]) == 0
    bags = [Counter(text.split()) for text in texts]
    errors = [
        fingerprints.likeness(prints[i], prints[j]) - sum((bags[i] & bags[j]).values()) / sum((bags[i] | bags[j]).values())
        for i in range(30)
        for j in range(i)
    ]
    assert abs(sum(errors) / len(errors)) < 0.03 and max(map(abs, errors)) < 0.3


@pytest.mark.parametrize("rows_per_part", [3, 1000])
def test_edited_texts_use_the_next_document(spark, monkeypatch, rows_per_part):
    monkeypatch.setattr(fingerprints, "ROWS_PER_PART", rows_per_part)
    monkeypatch.setattr(fingerprints, "BATCH_CHARS", 50)
    texts = {i * 7 % 41: f"text é {i} " * (i % 5) or None for i in range(41)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    order = sorted(texts, reverse=True)
    found = {r["doc_id"]: r["edited_sha256"] for r in fingerprints.compare_edited(docs).collect()}
    for doc_id, after in zip(order, [*order[1:], order[0]]):
        text, other = texts[doc_id] or "", texts[after] or ""
        edited = text[: len(text) - len(text) // 2] + other[: len(text) // 2]
        assert found[doc_id] == hashlib.sha256(edited.encode()).hexdigest()


def test_fingerprints_of_odd_tables(spark):
    docs = spark.createDataFrame([(None, "a b"), (None, "c"), (4, "a b"), (4, "a b")], "doc_id long, text string")
    assert fingerprints.compare_edited(docs).count() == 4
    assert fingerprints.compare_edited(docs.where("doc_id IS NULL")).count() == 2
    assert fingerprints.compare_edited(docs.where("false")).count() == 0
