import re
from html import unescape

from matchfold.llm.main_text import main_text, page_texts

WORDS = "Plain sentences of the article go on and on, with commas, for a while. "
# Pages made up for the test.
PAGE = f"""<!DOCTYPE html><html><head><title>No</title><style>p{{}}</style></head><body><header>Site</header>
<ul class="menu"><li><a href=/>Home</a><li><a href=/x>Other</a></ul><div id="cookie-notice">We use cookies {WORDS}</div>
<div><div><h1>Title &amp; more</h1><p>{WORDS * 3}<b>bold</b>&nbsp;end<br>next<p>Short.<p>{WORDS * 2}<script>var a = "<p>no</p>";</script>
<ul><li>one<li>two</ul></div></div><div class="comments"><p>{WORDS * 9}</p></div><footer>&copy; {WORDS}</footer></body></html>"""


def test_article_without_surroundings():
    words = WORDS.strip()
    assert main_text(PAGE).split("\n") == ["Title & more", f"{words} {words} {words} bold end next", "Short.", f"{words} {words}", "one", "two"]


def test_articles_in_several_parts():
    # Sections and a long list made up for the test, in a plain page.
    part = lambda name, n: [f"{name} {i} {WORDS * 4}".strip() for i in range(n)]
    for tag, n, items in [("section", 5, 0), ("div", 3, 8), ("div", 1, 20)]:
        first, second, listed = part("first", n), part("second", n), part("item", items)
        page = "".join(f"<{tag}><h2>Head</h2>{''.join(f'<p>{p}</p>' for p in ps)}</{tag}>" for ps in (first, second))
        page = f"<body><div><a href=/>Home</a></div><div><h1>Title</h1>{page}<ul>{''.join(f'<li>{x}</li>' for x in listed)}</ul></div><div>Imprint</div></body>"
        assert main_text(page).split("\n") == ["Title", "Head", *first, "Head", *second, *listed]


def test_linked_blocks_stay_and_link_groups_go():
    text, link = (WORDS * 4).strip(), lambda x: f"<a href=/{x}>{x} linked</a>"
    items = lambda name: "".join(f"<li>{link(name + str(i))}</li>" for i in range(4))
    page = (f"<body><div><h1>{link('title')}</h1><p>{text}</p><h2>{link('head')}</h2><p>{link('whole')}</p><p>{text}</p><ul>{items('menu')}</ul>"
            f"<div>{link('x')} | {link('y')} | {link('z')}</div><ol>{items('note')}</ol><h2>More</h2><ul>{items('more')}</ul><h2>References</h2><ul>{items('ref')}</ul></div>")
    assert main_text(page).split("\n") == ["title linked", text, "head linked", "whole linked", text, *[f"note{i} linked" for i in range(4)], "More",
                                           "References", *[f"ref{i} linked" for i in range(4)]]


def test_wrappers_that_hold_the_article():
    text, inner = WORDS.strip(), f"<nav>menu</nav><div class=sidebar>Side {WORDS}</div><div><p>{WORDS * 2}</p><p>{WORDS * 3}</p></div><div id=comments><article>{WORDS * 9}</article></div>"
    for start, end in [("<form action=x>", "</form>"), ("<div class='layout with-sidebar'>", "</div>"), ("<form><div class=content-sidebar-wrap>", "</div></form>"),
                       ("<div class=content-sidebar-wrap><article>", "</article></div>")]:
        assert main_text(f"<body><header>Site</header>{start}{inner}{end}<footer>End</footer></body>").split("\n") == [" ".join([text] * 2), " ".join([text] * 3)]


def test_title_and_lead_before_the_text():
    # Layouts made up for the test; only the last block of each page is long.
    text, lead = (WORDS * 4).strip(), "A short lead."
    body = f"<div class=text><p>{text}</p><p>{text}</p><p>{text}</p></div><div>Imprint</div>"
    menu = "<div><a href=/>Home</a></div><ul class=menu><li><a href=/a>A</a></ul>"
    assert main_text(f"<body>{menu}<h1>Title</h1>{body}").split("\n") == ["Title", text, text, text]
    assert main_text(f"<body>{menu}<h1>Title</h1><div><p>{lead}</p></div>{body}").split("\n") == ["Title", lead, text, text, text]
    assert main_text(f"<body>{menu}<h1>Title</h1><div>{body}</div>").split("\n")[:2] == ["Title", text]


def test_sections_named_like_link_groups():
    text = (WORDS * 4).strip()
    page = (f"<body><article><h1>Title</h1><p>{text}</p><section class=share><h2>Share prices</h2><p>{text}</p></section>"
            "<div class=share>Share <a href=/x>here</a> <a href=/y>there</a></div></article>")
    assert main_text(page).split("\n") == ["Title", text, "Share prices", text]


def test_odd_pages():
    assert [main_text(p) for p in (None, "", "<p>", "just text", "<p>a<", "<nav>menu</nav>", "</div></p>x")] == ["", "", "", "just text", "a<", "", "x"]
    assert main_text("<div>" * 50_000 + "deep") == "deep"
    assert main_text("<p>" + "long " * 100_000) == ("long " * 100_000).strip()


def test_pages_table(spark, small_root):
    got = {r.page_id: r for r in page_texts(spark, small_root).collect()}
    pages = spark.read.parquet(f"{small_root}/pages.parquet").collect()
    assert len(got) == len(pages)
    for page in pages:
        article = re.search(r"<article>(.*?)(</article>|<footer>)", page.html, re.S)[1]
        blocks = [" ".join(unescape(re.sub(r"<[^>]+>", " " , b.replace("<b>", "").replace("</b>", ""))).split()) for b in re.split(r"</?(?:p|h1)>", article)]
        assert got[page.page_id].text == "\n".join(filter(None, blocks)) and got[page.page_id].n_chars == len(got[page.page_id].text)
