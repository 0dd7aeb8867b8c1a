"""Labelled web pages to train the content model on.

The pages are composed from typical page parts, each with a mark that tells
whether it belongs to the main text. Their words are made up.
"""

from __future__ import annotations

import random

#: Attribute that labels an element and all below it: 1 for main text, 0 for the rest.
MARK = "data-main"

#: Names that sites give to the parts around an article.
AROUND = {
    "nav": "menu nav navbar navigation breadcrumb breadcrumbs toc pagination pager topbar",
    "header": "header masthead site-header page-top logo branding",
    "footer": "footer site-footer bottom copyright legal colophon imprint",
    "aside": "sidebar side-bar aside related widget recommended trending popular more-stories",
    "div": "ad ads advert advertisement sponsored promo banner promotion sponsor adsense",
    "section": "comments comment comment-list reader-comments discussion replies respond disqus reactions",
    "form": "search signup newsletter subscribe login contact survey feedback",
    "dialog": "cookie cookie-notice notice consent gdpr alert popup modal warning privacy message",
    "ul": "share social sharing follow tags tag-list meta links",
}
#: Names of the element around the main text.
ARTICLE = "article content main post entry story post-body entry-content article-body article-content text body-text main-content"

#: Names of elements that only arrange a page.
WRAPPERS = "page wrap wrapper container inner outer row col column layout site grid"


def labelled_pages(number: int = 500, seed: int = 1) -> list[str]:
    rng = random.Random(seed)
    return [_page(rng) for _ in range(number)]


def _text(rng: random.Random, least: int = 1, most: int = 60) -> str:
    return " ".join("".join(rng.choices(["ka", "lo", "mi", "ter", "una", "sé"], k=rng.randint(1, 4))) for _ in range(rng.randint(least, most))).capitalize() + "."


def _links(rng: random.Random) -> str:
    """Links to other pages, in elements without a name."""
    links = [f'<a href="/x">{_text(rng, 1, 3)}</a>' for _ in range(rng.randint(1, 6))]
    if rng.random() < 0.5:
        return f'<ul {MARK}="0">' + "".join(f"<li>{x}</li>" for x in links) + "</ul>"
    return f'<div {MARK}="0">' + rng.choice([" ", " | "]).join(links) + "</div>"


def _part(rng: random.Random) -> str:
    tag, names = rng.choice(list(AROUND.items()))
    name = rng.choice(names.split())
    if rng.random() < 0.15:
        return _links(rng)
    plain = tag not in ("div", "section", "ul") and rng.random() < 0.4
    tag = tag if plain or rng.random() < 0.4 else "div"
    named = "" if plain else f' {rng.choice(["class", "class", "id"])}="{name}"'
    inner = rng.choice([
        lambda: _text(rng, 1, 30),
        lambda: "<ul>" + "".join(f'<li><a href="/x">{_text(rng, 1, 3)}</a></li>' for _ in range(rng.randint(1, 6))) + "</ul>",
        lambda: "".join(f"<p>{_text(rng)}</p>" for _ in range(rng.randint(1, 4))),
        lambda: f"<h3>{_text(rng, 1, 4)}</h3><div><p>{_text(rng)}</p></div>",
        lambda: f'<label>{_text(rng, 1, 4)}</label><input name="q">',
    ])()
    return f'<{tag}{named} {MARK}="0">{inner}</{tag}>'


def _paragraph(rng: random.Random) -> str:
    """A paragraph, with marked words in it at times, or an advert."""
    kind = rng.random()
    if kind < 0.8:
        return f"<p>{_text(rng)}</p>"
    if kind < 0.9:
        return f'<p>{_text(rng)} <{rng.choice(["span", "em", "a", "code"])} class="{rng.choice(["highlight", "term", "link", "note", "x"])}">{_text(rng, 1, 5)}</span> {_text(rng)}</p>'
    return f'<p>{_text(rng)} <span class="{rng.choice(AROUND["div"].split())}" {MARK}="0">{_text(rng, 1, 9)}</span> {_text(rng)}</p>'


def _wrapped(rng: random.Random, inner: str, named: bool = True) -> str:
    """`inner` in up to three elements that only arrange the page, or in a cell of a table."""
    for _ in range(rng.choice([0, 0, 1, 2, 3])):
        name = f' {rng.choice(["class", "id"])}="{rng.choice(WRAPPERS.split())}"' if named and rng.random() < 0.5 else ""
        inner = f"<div{name}>{inner}</div>"
    if rng.random() < 0.15:
        links = "".join(f'<a href="/x">{_text(rng, 1, 3)}</a> ' for _ in range(rng.randint(1, 6)))
        side = rng.choice([f'<td {MARK}="0">{links}</td>', f"<td>{_part(rng)}</td>"])
        return f"<table><tr>{side}<td>{inner}</td></tr></table>"
    return inner


def _article(rng: random.Random) -> tuple[str, bool]:
    """The main text, and whether it has an element of its own."""
    blocks = [f"<h1>{_text(rng, 1, 9)}</h1>"] if rng.random() < 0.8 else []
    for _ in range(rng.randint(1, 8)):
        blocks.append(rng.choice([
            lambda: _paragraph(rng), lambda: _paragraph(rng), lambda: f"<p>{_text(rng, 1, 2)}",
            lambda: f"<h2>{_text(rng, 1, 6)}</h2>", lambda: f"<blockquote><p>{_text(rng)}</p></blockquote>",
            lambda: f"<ul><li>{_text(rng, 1, 12)}</li><li>{_text(rng, 1, 12)}</li></ul>", lambda: f"<div>{_text(rng)}</div>",
            lambda: f"<table><tr><td>{_text(rng, 1, 3)}</td><td>{_text(rng, 1, 3)}</td></tr></table>", lambda: f"<pre>{_text(rng)}</pre>",
            lambda: f"<figure><figcaption>{_text(rng, 1, 9)}</figcaption></figure>",
        ])())
    if rng.random() < 0.15:
        blocks = [_text(rng, 1, 4)]  # a very short article, without any element in it
    for _ in range(rng.choice([0, 0, 1, 2])):
        blocks.insert(rng.randint(0, len(blocks)), _part(rng))
    inner = _wrapped(rng, "".join(blocks), named=False)
    kind = rng.random()
    if kind < 0.3:
        return inner, False
    if kind < 0.55:
        return f'<article {MARK}="1">{inner}</article>', True
    if kind < 0.65:
        return f'<main {MARK}="1">{inner}</main>', True
    tag = rng.choice(["div", "section", "article"])
    return f'<{tag} {rng.choice(["class", "id"])}="{rng.choice(ARTICLE.split())}" {MARK}="1">{inner}</{tag}>', True


def _page(rng: random.Random) -> str:
    before, after = ("".join(_part(rng) for _ in range(rng.randint(0, 4))) for _ in range(2))
    article, own = _article(rng)
    # Where the main text has no element of its own, it belongs to the page as a whole.
    loose = f"<p>{_text(rng, 1, 6)}</p>" if own and rng.random() < 0.3 else ""
    body = _wrapped(rng, before + loose + _wrapped(rng, article) + after)
    return f'<html {MARK}="{int(not own)}"><head><title>{_text(rng, 1, 5)}</title></head><body>{body}</body></html>'
