"""Cutting HTML pages into blocks of text, and made-up pages with known main text to learn from."""

from __future__ import annotations

import random
import re
from html.parser import HTMLParser
from typing import NamedTuple

# Elements that stand inside a line of text; every other tag ends a block.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr picture q rp rt ruby s samp small source span strike strong sub sup time tt u var wbr".split())
# Elements without an end tag, and elements whose content is no text of the page.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
SILENT = frozenset("script style title noscript template svg math iframe object canvas audio video select textarea button datalist".split())
# Elements that can stand in a head; any other one ends it, as its end tag may be left out.
IN_HEAD = frozenset("html head base basefont bgsound link meta title style script noscript noframes template".split())
# An opening tag that ends an element of the second kind, if it is the innermost block.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"td", "th", "tr"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_NAME = re.compile(r"[a-z]+|[0-9]+")


class Element(NamedTuple):
    tag: str
    names: tuple[str, ...]
    is_main: bool
    silent: bool  # it or an element around it holds no text of the page


class Block(NamedTuple):
    text: str
    path: tuple[str, ...]  # tags, classes and ids of the enclosing elements
    linked: float  # share of the text inside links
    is_main: bool  # only known for made-up pages


class BlockParser(HTMLParser):
    """Collects the blocks of a page in order; white space is collapsed, character references are decoded."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[Element] = []
        # Where the open elements of each tag stand, and how many of them have each name, outermost first.
        self.places: dict[str, list[int]] = {}
        self.names: dict[str, int] = {}
        self.parts: list[str] = []
        self.links = self.linked = 0

    def end_innermost(self):
        element = self.open.pop()
        self.places[element.tag].pop()
        for name in element.names:
            self.names[name] -= 1
            if not self.names[name]:
                del self.names[name]

    def end_element(self, tag):
        """End the innermost open element of this tag, if there is one, and all that is open inside."""
        if places := self.places.get(tag):
            for _ in range(len(self.open) - places[-1]):
                self.end_innermost()

    def handle_starttag(self, tag, attrs):
        if tag == "body" or tag not in IN_HEAD and self.open and self.open[-1].tag == "head":
            self.end_element("head")
        if tag == "br":
            self.parts.append(" ")
        if tag == "a":
            self.links += 1
        if tag not in INLINE:
            self.end_block()
            if tag == "button":
                self.end_element(tag)
            while self.open and (self.open[-1].tag == "p" or self.open[-1].tag in ENDS.get(tag, ())):
                self.end_innermost()
            if tag not in VOID:
                attrs = dict(attrs)
                names = _NAME.findall(f"{attrs.get('class') or ''} {attrs.get('id') or ''} {attrs.get('role') or ''}".lower())
                main = attrs["data-main"] == "1" if "data-main" in attrs else bool(self.open and self.open[-1].is_main)
                element = Element(tag, (f"<{tag}>", *names), main, tag in SILENT or bool(self.open and self.open[-1].silent))
                self.places.setdefault(tag, []).append(len(self.open))
                self.open.append(element)
                for name in element.names:
                    self.names[name] = self.names.get(name, 0) + 1

    def handle_endtag(self, tag):
        if tag == "a":
            self.links = max(0, self.links - 1)
        if tag not in INLINE:
            self.end_block()
            self.end_element(tag)

    def handle_data(self, data):
        if self.open and self.open[-1].tag == "head" and data.strip():
            self.end_element("head")
        if not (self.open and self.open[-1].silent):
            self.parts.append(data)
            if self.links:
                self.linked += len(data)

    def end_block(self):
        if self.parts:
            raw = "".join(self.parts)
            if text := " ".join(raw.split()):
                self.blocks.append(Block(text, tuple(self.names), min(1.0, self.linked / len(raw)), bool(self.open and self.open[-1].is_main)))
            self.parts, self.linked = [], 0


def page_blocks(html: str | None) -> list[Block]:
    """The blocks of a page; a null page has none. Text after a broken tag at the end is kept."""
    parser = BlockParser()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    return parser.blocks


# Elements that hold an article on common sites, and those that surround or interrupt it.
ARTICLES = ("article", "main", "main|id=content", "div|class=post-content", "div|class=article-body", "div|class=entry-content", "div|id=main-content", "section|class=story", "div|class=content", "article|class=post", "div|class=text")
MENUS = ("nav", "ul|class=menu", "div|class=navbar", "div|id=navigation", "header", "div|class=breadcrumb", "nav|class=main-nav")
ASIDES = ("aside", "div|class=sidebar", "div|class=ad", "div|class=advert banner", "div|class=cookie-notice", "div|class=notice", "div|class=newsletter", "form", "div|class=related", "div|class=share social", "div|class=promo", "div|class=popup", "section|class=widget", "div|class=ads sponsored", "div|class=alert", "form|class=search", "form|class=subscribe")
COMMENTS = ("div|class=comments", "section|id=comments", "ol|class=comment-list", "div|class=reader-comments", "div|id=disqus_thread")
FOOTERS = ("footer", "div|class=footer", "div|id=footer", "footer|class=site-footer")
NOTICES = ("We use cookies", "All rights reserved", "© 2020", "Subscribe to our newsletter", "Advertisement", "Read more", "Share this", "Log in", "Privacy policy", "Related articles")


def made_up_page(rng: random.Random) -> str:
    """A page of invented words; the elements of its main text are marked data-main="1", others "0"."""

    def words(least: int, most: int) -> str:
        n = int(least * (most / least) ** rng.random())
        return " ".join("".join(rng.choice("aeioulnrstdm") for _ in range(rng.randint(2, 9))) for _ in range(n)).capitalize() + "."

    def element(kind: str, content: str, main: int) -> str:
        tag, _, attribute = kind.partition("|")
        name, _, value = attribute.partition("=")
        return f'<{tag} data-main="{main}"' + (f' {name}="{value}"' if name else "") + f">{content}</{tag}>"

    def items() -> str:
        return "<ul>" + "".join(f'<li><a href="/x">{words(1, 4)}</a></li>' for _ in range(rng.randint(2, 8))) + "</ul>"

    def aside() -> str:
        text = rng.choice((items, lambda: words(2, 40), lambda: f"<p>{words(2, 40)}</p>", lambda: f"<h3>{words(1, 4)}</h3>" + items(), lambda: f"<p>{rng.choice(NOTICES)} {words(1, 20)}</p>", lambda: f"<label>{words(1, 3)}</label><input><p>{words(1, 12)}</p>"))
        return element(rng.choice(ASIDES), text(), 0)

    def paragraph() -> str:
        text = words(1, 150)
        kind = rng.random()
        if kind < 0.75:
            return f"<p>{text}</p>" if rng.random() < 0.8 else f"<p><b>{text}<br>"
        return rng.choice((f"<h2>{words(1, 9)}</h2>", f"<ul><li>{text}</li><li>{words(1, 20)}</li></ul>", f"<blockquote>{text}</blockquote>", f"<pre>{text}</pre>", f"<div>{text}</div>", f"<table><tr><td>{words(1, 5)}</td><td>{words(1, 5)}</td></tr></table>", f'<p><a href="/y">{words(1, 9)}</a> {words(1, 30)}</p>', f"<figure><figcaption>{words(2, 12)}</figcaption></figure>"))

    body = [f"<h1>{words(1, 12)}</h1>" if rng.random() < 0.7 else f"<header><h1>{words(1, 12)}</h1></header>"] if rng.random() < 0.85 else []
    for _ in range(rng.randint(1, 16)):
        body.append(paragraph())
        if rng.random() < 0.06:
            body.append(aside())
    comments = element(rng.choice(COMMENTS), "".join(f'<div class="comment"><p>{words(2, 60)}</p></div>' for _ in range(rng.randint(1, 6))), 0) if rng.random() < 0.35 else ""
    inside = rng.random() < 0.4
    article = element(rng.choice(ARTICLES), "".join(body) + comments * inside, 1) + comments * (not inside)
    if rng.random() < 0.3:
        article = f'<{rng.choice(("div", "main", "section"))} class="{rng.choice(("wrapper", "container", "page", "row"))}">{article}'
    before = [element(rng.choice(MENUS), items() if rng.random() < 0.8 else words(1, 12), 0)] * (rng.random() < 0.9) + [aside() for _ in range(rng.choice((0, 0, 1, 1, 2)))]
    after = [aside() for _ in range(rng.choice((0, 0, 1, 2)))] + [element(rng.choice(FOOTERS), rng.choice((items(), f"{rng.choice(NOTICES)} {words(1, 20)}")), 0)] * (rng.random() < 0.9)
    return "<html><body>" + "".join(before) + article + "".join(after) + "</body></html>"
