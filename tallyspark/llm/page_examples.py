"""Labelled web pages for training the main-text extractor.

The pages are put together at random from the parts that articles on the web have,
in several styles of markup.  Which blocks are main text is known by construction.
All wording is invented.
"""

from __future__ import annotations

import random

MAIN_MARK = ""  # stands before every block of main text

SYLLABLES = "ba co di fe gu ha jo ki lu me no pa ra se ti vo wen zar tion ing er al".split()

MAIN_WRAPPERS = [
    '<article>{}</article>', '<main>{}</main>', '<main><article>{}</article></main>', '<div class="article">{}</div>',
    '<div class="post-content">{}</div>', '<div class="entry-content">{}</div>', '<div id="content">{}</div>',
    '<div class="article-body">{}</div>', '<section class="story">{}</section>', '<div id="main"><div class="text">{}</div></div>',
    '<table><tr><td>{}</td></tr></table>', '<div>{}</div>', '<div class="page"><div>{}</div></div>',
]
MENUS = [
    '<nav>{}</nav>', '<div class="menu">{}</div>', '<div id="nav">{}</div>', '<ul class="navigation">{}</ul>',
    '<div class="breadcrumb">{}</div>', '<div class="links">{}</div>',
]
HEADERS = ['<header>{}</header>', '<div id="header">{}</div>', '<div class="masthead">{}</div>', '<div class="banner">{}</div>']
FOOTERS = ['<footer>{}</footer>', '<div id="footer">{}</div>', '<div class="copyright">{}</div>', '<div class="legal">{}</div>']
ASIDES = [
    '<aside>{}</aside>', '<div class="sidebar">{}</div>', '<div id="sidebar">{}</div>', '<div class="related">{}</div>',
    '<div class="widget">{}</div>', '<div class="recommended teaser">{}</div>', '<div class="newsletter promo">{}</div>',
]
ADVERTS = [
    '<div class="ad">{}</div>', '<div class="ads">{}</div>', '<div class="advert">{}</div>', '<div class="advertisement">{}</div>',
    '<div class="sponsored">{}</div>', '<div id="ad-top">{}</div>', '<ins class="ad">{}</ins>',
]
NOTICES = [
    '<div class="notice">{}</div>', '<div class="cookie-notice">{}</div>', '<div id="consent">{}</div>', '<div class="alert">{}</div>',
    '<div role="alert" class="message popup">{}</div>', '<dialog>{}</dialog>', '<div class="subscribe">{}</div>',
]
FORMS = ['<form>{}</form>', '<form class="search">{}</form>', '<form id="login"><fieldset>{}</fieldset></form>']
COMMENTS = [
    '<section class="comments">{}</section>', '<div id="comments">{}</div>', '<div class="comment">{}</div>',
    '<ol class="commentlist">{}</ol>', '<section id="discussion" class="replies">{}</section>',
    '<section class="comments"><article class="comment">{}</article></section>',
]

TEXT_PARTS = ["<p>{}</p>"] * 8 + ["<p><b>{}<br>", "<ul><li>{}</li></ul>", "<ol><li>{}</li></ol>", "<blockquote>{}</blockquote>", "<pre>{}</pre>", "<div>{}</div>"]
SHORT_PARTS = [
    "<h2>{}</h2>", "<h3>{}</h3>", "<h4>{}</h4>", "<h5>{}</h5>", "<h6>{}</h6>", "<ul><li>{}</li><li>{}</li></ul>", "<ol><li>{}</li><li>{}</li><li>{}</li></ol>",
    "<table><caption>{}</caption><thead><tr><th>{}</th><th>{}</th></tr></thead><tbody><tr><td>{}</td><td>{}</td></tr></tbody></table>",
    "<figure><img src='/'><figcaption>{}</figcaption></figure>", "<dl><dt>{}</dt><dd>{}</dd></dl>", "<p>{}</p>",
    "<details><summary>{}</summary>{}</details>",
]


def _words(source: random.Random, least: int, most: int) -> str:
    words = ["".join(source.choices(SYLLABLES, k=source.randint(1, 3))) for _ in range(source.randint(least, most))]
    return " ".join(words)


def _sentences(source: random.Random, most: int) -> str:
    return " ".join(_words(source, 3, 18).capitalize() + source.choice(".....?!") for _ in range(source.randint(1, most)))


def _links(source: random.Random) -> str:
    item = source.choice(["<li><a href='/'>{}</a></li>", "<a href='/'>{}</a> ", "<p><a href='/'>{}</a></p>"])
    return "".join(item.format(_words(source, 1, 4)) for _ in range(source.randint(2, 8)))


def _aside_text(source: random.Random) -> str:
    return source.choice([_links(source), f"<h3>{_words(source, 1, 4)}</h3>{_links(source)}", f"<p>{_sentences(source, 3)}</p>", _sentences(source, 3)])


def _main_text(source: random.Random) -> str:
    blocks = []
    if source.random() < 0.8:
        blocks.append(f"<h1>{MAIN_MARK}{_words(source, 1, 12).capitalize()}</h1>")
    for _ in range(source.choice([1, 2, 3, 5, 8, 13])):
        if source.random() < 0.3:
            before, *after = source.choice(SHORT_PARTS).split("{}")
            blocks.append(before + "".join(MAIN_MARK + _words(source, 1, 8) + source.choice(["", "."]) + markup for markup in after))
            continue
        text = _sentences(source, source.choice([1, 1, 2, 6]))
        if source.random() < 0.15:
            text += f" <a href='/'>{_words(source, 1, 3)}</a>."
        blocks.append(source.choice(TEXT_PARTS).format(MAIN_MARK + text))
        if source.random() < 0.08:
            blocks.append(source.choice(ADVERTS + ASIDES + NOTICES).format(_aside_text(source)))
    return "".join(blocks)


def labelled_pages(number: int, seed: int = 0) -> list[str]:
    """HTML pages in which :data:`MAIN_MARK` begins every block of main text."""
    source = random.Random(seed)
    pages = []
    for _ in range(number):
        def part(wrappers: list[str], text: str, chance: float) -> str:
            return source.choice(wrappers).format(text) if source.random() < chance else ""

        main = _main_text(source)
        comments = part(COMMENTS, "".join(f"<p>{_sentences(source, 4)}</p>" for _ in range(source.randint(1, 4))), 0.4)
        inside = comments if source.random() < 0.3 else ""
        footer = f"&copy; {_words(source, 1, 3)} &middot; {_sentences(source, 2)}"
        pages.append(
            "<html><head><title>" + _words(source, 2, 8) + "</title></head><body>"
            + part(NOTICES, _sentences(source, 2), 0.3) + part(HEADERS, _words(source, 1, 6), 0.5)
            + part(MENUS, _links(source), 0.8) + part(ADVERTS, _sentences(source, 2), 0.5) + part(FORMS, _words(source, 1, 4), 0.2)
            + source.choice(MAIN_WRAPPERS).format(main + inside)
            + ("" if inside else comments) + part(ASIDES, _aside_text(source), 0.5) + part(FORMS, _words(source, 1, 6), 0.2)
            + part(ADVERTS, _sentences(source, 2), 0.3) + part(FOOTERS, footer, 0.8) + "</body></html>"
        )
    return pages
