"""Labelled pages to train the article extractor on, composed from common page layouts.

Each page combines one way to mark up an article with surroundings in one of
several styles.  The article's element carries the attribute ``data-main``;
adverts, comments and the like inside it are closed off by their own element
outside the marked parts.  Texts are random words of random length, so the
model cannot learn from their wording.
"""

from __future__ import annotations

import random

from chronodim.llm.html_text import LABEL

PAGES = 240

_SYLLABLES = "ba con da el fi gra hu in jo ka lo mer no or pa qui ra sen ti u ver wa xi yo zen".split()
_ARTICLES = ("<article>{}</article>", "<main>{}</main>", '<div class="post content">{}</div>', '<div id="content">{}</div>',
             '<section class="story">{}</section>', '<div class="entry-content">{}</div>', "<div>{}</div>",
             '<div role="main"><div class="text body">{}</div></div>', '<main><article class="article">{}</article></main>')
_BEFORE = ("<nav><ul>{links}</ul></nav>", "<header>{words}</header>", '<div class="menu"><ul>{links}</ul></div>',
           '<div id="header"><a href="/">{words}</a></div>', '<div class="top navigation">{links}</div>',
           '<header><div class="logo">{words}</div><nav>{links}</nav></header>')
_AFTER = ("<footer>&copy; {words}</footer>", '<div class="footer"><p>{words}</p></div>', "<aside><p>{words}</p></aside>",
          '<div class="sidebar widget"><ul>{links}</ul><p>{words}</p></div>',
          '<footer><ul>{links}</ul><p>{words}</p></footer>', '<div id="sidebar">{words}</div>')
# Found beside the article as well as inside it.
_ANYWHERE = ('<div class="ad">{words}</div>', '<div class="advert banner">{words}</div>', '<div class="ads sponsored promo">{words}</div>',
             '<div class="cookie notice">{words}</div>', '<div class="consent popup" role="dialog"><p>{words}</p></div>',
             '<section class="comments"><h2>{words}</h2><p>{words}</p><p>{words}</p></section>',
             '<div id="comments"><ol><li class="comment"><p>{words}</p></li></ol></div>',
             "<form><label>{words}</label><button>{words}</button></form>", '<div class="newsletter subscribe"><form>{words}</form></div>',
             '<div class="share social">{links}</div>', '<div class="related recommended"><h3>{words}</h3><ul>{links}</ul></div>',
             "<aside>{words}</aside>", '<div class="alert message" role="alert">{words}</div>', "<nav>{links}</nav>",
             '<div class="breadcrumb">{links}</div>')


def _words(draw: random.Random, most: int) -> str:
    words = ["".join(draw.choices(_SYLLABLES, k=draw.randint(1, 4))) for _ in range(draw.randint(1, most))]
    return " ".join(words).capitalize() + draw.choice(("", ".", "."))


def _fill(draw: random.Random, layout: str) -> str:
    links = "".join(f'<li><a href="/{i}">{_words(draw, 3)}</a></li>' for i in range(draw.randint(2, 7)))
    while "{words}" in layout:
        layout = layout.replace("{words}", _words(draw, draw.choice((6, 12, 60))), 1)
    return layout.replace("{links}", links)


def _article(draw: random.Random) -> str:
    """Paragraphs, headings, lists, quotes and tables, each marked; now and then something foreign between them."""
    parts = [f"<h1 {LABEL}>{_words(draw, 12)}</h1>"]
    for _ in range(draw.randint(1, 9)):
        kind = draw.choices(("p", "h2", "ul", "blockquote", "table", "pre", "figure"), (30, 3, 2, 2, 1, 1, 1))[0]
        inside = {"ul": "<li>{}</li><li>{}</li>", "table": "<tr><td>{}</td><td>{}</td></tr>",
                  "figure": "<figcaption>{}{}</figcaption>"}.get(kind, "{} <b>{}</b>")
        parts.append(f"<{kind} {LABEL}>{inside.format(_words(draw, draw.choice((2, 30, 120))), _words(draw, 20))}</{kind}>")
        if draw.random() < 0.15:
            parts.append(_fill(draw, draw.choice(_ANYWHERE)))
    return "".join(parts)


def labelled_pages(count: int = PAGES, seed: int = 5) -> list[str]:
    draw = random.Random(seed)
    pages = []
    for i in range(count):
        around = [_fill(draw, draw.choice(_ANYWHERE)) for _ in range(draw.randint(0, 3))]
        before = [_fill(draw, x) for x in draw.sample(_BEFORE, draw.randint(1, 2))] + around[:1]
        after = around[1:] + [_fill(draw, x) for x in draw.sample(_AFTER, draw.randint(1, 2))]
        body = "".join([*before, _ARTICLES[i % len(_ARTICLES)].format(_article(draw)), *after])
        pages.append(f"<html><head><title>{_words(draw, 9)}</title></head><body>{body}</body></html>")
    return pages
