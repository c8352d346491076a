"""Main texts of pages whose markup misleads."""

import pytest

from tagpulse.llm.page_templates import extract_main_text

STORY = ["The river rose overnight and reached the lower bridge by morning.", "Nobody was hurt, but the mill stays closed until the water falls."]


def _paragraphs(texts):
    return "".join(f"<p>{t}</p>" for t in texts)


# Made-up pages; each should give the story alone.
PAGES = {
    "a wrapper named after what it lacks": f'<div class="site no-sidebar"><nav>Home</nav><div class="text">{_paragraphs(STORY)}</div></div>',
    "one form around the page": f'<form action="/x"><div class="ad">Buy now</div><div class="text">{_paragraphs(STORY)}</div></form>',
    "a section named like a menu": f'<article>{_paragraphs(STORY[:1])}<section class="related-work">{_paragraphs(STORY[1:])}</section></article>',
    "a teaser as the only article": f'<article class="teaser"><p>More news</p></article><div class="text">{_paragraphs(STORY)}</div>',
    "compound names": f'<div class="site-header">The Paper</div><div class="text">{_paragraphs(STORY)}</div><div id="comments-list"><p>First!</p></div>',
    "a comment as an article": f'<article>{_paragraphs(STORY)}</article><article class="comment"><p>{"So true! " * 40}</p></article>',
    "a search form": f'<form><p>Search</p></form><article>{_paragraphs(STORY)}</article><div class="sidebar"><p>{"Links " * 60}</p></div>',
}


@pytest.mark.parametrize("name", PAGES)
def test_single_pages(spark, name):
    page = spark.createDataFrame([(1, "http://a.example/1", f"<html><body>{PAGES[name]}</body></html>")], "page_id long, url string, html string")
    assert extract_main_text(page).first().text == "\n\n".join(STORY)


def test_what_a_host_repeats_is_template_but_copies_are_not(spark):
    def page(host, n, story):
        notice = '<div class="gdpr-box"><p>We value your privacy and use small files to do so.</p></div>'
        return n, f"http://{host}.example/{n}", f'<body>{notice}<div class="text">{_paragraphs(story)}</div></body>'

    stories = [[f"Report {n} from the valley tells of {n * 7} sheep.", f"They were counted {n} times."] for n in range(12)]
    rows = [page("news", n, s) for n, s in enumerate(stories)] + [page("news", 100 + n, stories[0]) for n in range(50)]
    rows += [(500, None, None), (501, "http://news.example/x", "")]
    got = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {n: "\n\n".join(s) for n, s in enumerate(stories)} | {100 + n: "\n\n".join(stories[0]) for n in range(50)} | {500: "", 501: ""}
