"""Labelled web pages for training: invented pages whose main text is known.

Each page mixes the parts that real pages have (menus, notices, adverts, side columns, comments,
forms) around an article, in several layouts and naming habits. Some elements carry no telling
name, so that a model has to learn from the text's shape as well. The words are invented: what
matters is how long texts are, how they end and what they link to, in any language.
"""

from __future__ import annotations

from collections.abc import Callable
from random import Random

LABEL = "data-label"

# Usual names of page parts in class and id attributes.
NAMES = {
    "main": "content article-body post-content entry-content story article post main-content page-content text-body",
    "menu": "menu navbar nav-main navigation top-menu breadcrumbs pagination tabs toolbar",
    "head": "header masthead site-header banner top-bar logo branding",
    "foot": "footer site-footer copyright colophon bottom legal",
    "side": "sidebar widget side-column related recommended popular-posts trending tag-cloud read-more teaser",
    "notice": "cookie-notice consent gdpr-banner alert notice popup modal paywall-message subscribe-notice disclaimer",
    "advert": "ad ads advert advertisement sponsored promo ad-slot banner-ad promotion commercial",
    "form": "newsletter search-form login signup contact-form subscribe feedback",
    "share": "share social-buttons sharing follow-us author-box byline-links",
    "comment": "comments comment comment-list discussion responses replies reader-comments disqus-thread user-comments",
}


class PageMaker:
    """Builds one random page after another."""

    def __init__(self, draw: Random):
        self.draw = draw
        parts = ("an", "ber", "co", "de", "el", "for", "ga", "hi", "is", "jo", "ku", "la", "mo", "ne", "or", "pa", "qué", "ri")
        self.vocabulary = ["".join(draw.choices(parts, k=draw.randint(1, 4))) for _ in range(500)]

    def words(self, fewest: int, most: int) -> str:
        return " ".join(self.draw.choices(self.vocabulary, k=self.draw.randint(fewest, most)))

    def sentences(self, fewest: int, most: int) -> str:
        ends = (".", ".", ".", ".", "!", "?")
        return " ".join(self.words(2, 22).capitalize() + self.draw.choice(ends)
                        for _ in range(self.draw.randint(fewest, most)))

    def link(self, most: int = 4) -> str:
        return f'<a href="/{self.words(1, 1)}">{self.words(1, most).capitalize()}</a>'

    def links(self, most: int = 8) -> str:
        found = [self.link() for _ in range(self.draw.randint(2, most))]
        return self.draw.choice((
            "<ul><li>" + "</li><li>".join(found) + "</li></ul>", "<ul><li>" + "<li>".join(found) + "</ul>",
            " | ".join(found), "<p>" + " ".join(found) + "</p>"))

    def part(self, kind: str, tags: str, inner: str, named: float = 1.0, label: str = "") -> str:
        """An element of one of the ``tags``; a plain div carries its usual name with chance ``named``."""
        tag = self.draw.choice(tags.split())
        name = self.draw.choice(NAMES[kind].split())
        if self.draw.random() > (named if tag == "div" else 0.6):
            name = self.draw.choice(("", "", "box", "row", "col", "wrapper", "container", "inner"))
        elif self.draw.random() < 0.2:
            name += self.draw.choice(("-container", "-wrapper", "-box", "-inner"))
        name = f' {self.draw.choice(("class", "class", "id"))}="{name}"' if name else ""
        return f'<{tag}{name}{f" {LABEL}={label}" if label else ""}>{inner}</{tag}>'

    def menu(self) -> str:
        return self.part("menu", "nav nav div", self.links(), 0.7)

    def head(self) -> str:
        title = self.draw.choice((f"<h1>{self.words(1, 3)}</h1>", f"<p>{self.words(2, 8)}</p>", self.link(), ""))
        return self.part("head", "header div", f"<div>{self.words(1, 3)}</div>{title}" + (self.menu() if self.draw.random() < 0.5 else ""))

    def foot(self) -> str:
        line = f"&copy; {self.words(1, 3)} {self.draw.choice(('', '&middot; '))}{self.sentences(1, 2)}"
        if self.draw.random() < 0.1:
            return f"<p>{line}</p>"
        return self.part("foot", "footer footer div", self.draw.choice((line, f"<p>{line}</p>{self.links()}", self.links() + line)))

    def side(self) -> str:
        text = self.draw.choice((self.links(), f"<p>{self.sentences(1, 3)}</p>", f"<p>{self.link()} {self.sentences(1, 1)}</p>" * 2))
        return self.part("side", "aside aside div section", f"<h3>{self.words(1, 3)}</h3>{text}")

    def notice(self) -> str:
        text = self.sentences(1, 4)
        return self.part("notice", "div div section", self.draw.choice((text, f"<p>{text}</p>")) + f"<button>{self.words(1, 2)}</button>" * self.draw.randint(0, 2))

    def advert(self) -> str:
        text = self.draw.choice((self.sentences(1, 3), f"<p>{self.sentences(1, 3)}</p>", f"<h4>{self.words(2, 5)}</h4>{self.link(9)}"))
        return self.part("advert", "div div aside", text)

    def form(self) -> str:
        return self.part("form", "form", f"<p>{self.sentences(1, 2)}</p><label>{self.words(1, 3)}</label><input name=q>"
                         f"<select><option>{self.words(1, 2)}<option>{self.words(1, 2)}</select><button>{self.words(1, 2)}</button>")

    def share(self) -> str:
        return self.part("share", "div ul", "".join(f"<li>{self.link(2)}</li>" for _ in range(3)))

    def comments(self) -> str:
        one = self.draw.choice(("<div class=comment>{}<p>{}</p></div>", "<li><b>{}</b><p>{}</p></li>", "<article class=comment><h4>{}</h4>{}</article>"))
        return self.part("comment", "section div div ol", f"<h3>{self.words(1, 3)}</h3>" + "".join(
            one.format(self.words(1, 2), self.sentences(1, 5)) for _ in range(self.draw.randint(1, 6))))

    def piece(self) -> str:
        """A piece of an article other than a usual paragraph."""
        return self.draw.choice((
            f"<h2>{self.words(1, 8)}</h2>", f"<h3>{self.words(1, 6)}</h3>", f"<blockquote><p>{self.sentences(1, 3)}</p></blockquote>",
            "<ul>" + "".join(f"<li>{self.words(1, 14)}</li>" for _ in range(3)) + "</ul>", f"<pre>{self.words(3, 30)}</pre>",
            f"<figure><img src=a.png><figcaption>{self.words(3, 12)}</figcaption></figure>", f"<p>{self.words(1, 6)}</p>",
            f"<p>{self.sentences(1, 2)} {self.link()} {self.sentences(1, 2)}</p>", f"<p>{self.link(8)}</p>",
            "<table>" + f"<tr><td>{self.words(1, 3)}<td>{self.words(1, 3)}</tr>" * 3 + "</table>"))

    def article(self) -> str:
        """The main text, at times with other parts inside."""
        title = f"<h1>{self.words(2, 14).capitalize()}{self.draw.choice(('', '.'))}</h1>"
        parts = [self.draw.choice((title, title, f"<header>{title}</header>", ""))]
        close = self.draw.choice(("</p>", "</p>", ""))
        for _ in range(self.draw.choice((1, 2, 4, 8, 14))):
            parts.append(f"<p>{self.sentences(1, 7)}{close}")
            if self.draw.random() < 0.25:
                parts.append(self.piece())
        for other in self.draw.sample((self.advert, self.share, self.side, self.form, self.notice), self.draw.choice((0, 1, 1, 2, 3))):
            parts.insert(self.draw.randint(1, len(parts)), f"<div {LABEL}=other>{other()}</div>")
        if self.draw.random() < 0.2:
            parts.append(f"<div {LABEL}=other>{self.comments()}</div>")
        inner = "".join(parts)
        if self.draw.random() < 0.2:
            inner = f"<div>{inner}</div>"
        return self.part("main", "article article main div div section td", inner, 0.8, "main")

    def some(self, *makers: Callable[[], str]) -> str:
        return "".join(make() for make in makers if self.draw.random() < 0.45)

    def page(self) -> str:
        if self.draw.random() < 0.06:  # nothing but the text
            return f"<body {LABEL}=main>" + self.draw.choice((
                self.words(3, 9), self.sentences(1, 3), f"<p>{self.sentences(1, 9)}</p>" * self.draw.randint(1, 3)))
        if self.draw.random() < 0.06:  # columns laid out by a table
            return f"<table><tr><td>{self.links()}</td><td {LABEL}=main>{self.article()}</td></tr></table><p>&copy; {self.words(1, 3)}"
        before = self.some(self.notice, self.head, self.menu, self.menu, self.advert, self.side, self.form)
        after = self.some(self.share, self.advert, self.side, self.comments, self.comments, self.form, self.menu, self.notice)
        whole = before + self.article() + after
        if self.draw.random() < 0.4:
            whole = f'<div class="{self.draw.choice(("wrapper", "page", "container", "site"))}">{whole}</div>'
        return f"<html><head><title>{self.words(2, 9)}</title></head><body>{whole}{self.foot() if self.draw.random() < 0.8 else ''}</body></html>"


def labelled_pages(count: int, seed: int = 1) -> list[str]:
    """So many pages whose elements with ``data-label`` say what is ``main`` text and what ``other``."""
    maker = PageMaker(Random(seed))
    return [maker.page() for _ in range(count)]
