"""Reads HTML into nested containers and blocks of text, in one pass over the page."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field

# Elements whose content is not text of the page.
UNSEEN = frozenset({"script", "style", "noscript", "template", "textarea", "select", "button", "svg", "math", "iframe",
                    "object", "video", "audio", "canvas", "head", "title"})
# Of these, the content is not markup either.
RAW = frozenset({"script", "style", "noscript", "textarea", "title", "iframe"})
_END = {tag: re.compile(rf"</{tag}(?=[\s/>])", re.I) for tag in UNSEEN}
# Elements that frame parts of a page.
CONTAINERS = frozenset({"html", "body", "main", "article", "section", "div", "nav", "aside", "header", "footer", "form", "dialog",
                        "menu", "address", "fieldset", "details", "center"})
# Elements that begin and end a block of text.
BLOCKS = frozenset({"p", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "li", "dl", "dt", "dd", "table", "caption", "thead", "tbody",
                    "tfoot", "tr", "td", "th", "blockquote", "pre", "figure", "figcaption", "hr", "summary", "legend", "hgroup"})

DEEPEST = 100

_OPENING = re.compile(r"<(?:(/?)([a-zA-Z][^\s/>]*)|(!--)|[!?/])")
_TAG_PART = re.compile(r"""[>"']""")
_ATTRIBUTE = re.compile(r"""\b(class|id|role|itemprop|hidden)\b(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


@dataclass
class Element:
    """A container: its tag, the words that name it, and in page order its containers and the numbers of its texts."""

    tag: str
    names: tuple[str, ...] = ()
    children: list[Element | int] = field(default_factory=list)


def _names(attributes: str) -> tuple[str, ...]:
    """The words of what names an element, in any spelling such as ``side-bar`` or ``cookieNote``; parts with digits do not count."""
    found = set()
    for kind, *values in _ATTRIBUTE.findall(attributes):
        if kind.lower() == "hidden":
            found.add("hidden")
        for part in "".join(values).split():
            if not any(c.isdigit() for c in part):
                found.update(w.lower() for w in _WORD.findall(part))
    return tuple(sorted(found))


def _tag_end(page: str, at: int, last: dict[str, int]) -> int:
    """The place of the ``>`` that ends a tag, outside quotes; -1 if there is none."""
    while at <= last[">"]:
        mark = _TAG_PART.search(page, at)
        if mark is None or mark[0] == ">":
            return mark.start() if mark else -1
        # A quote that is never closed is a plain character.
        at = page.find(mark[0], mark.end()) + 1 if mark.end() <= last[mark[0]] else mark.end()
    return -1


def read_page(page: str) -> tuple[Element, list[str]]:
    """The page's outermost element, and its blocks of text.

    References are decoded and white space is one space. Text inside elements
    that show none is left out. End tags without a start are ignored, and
    elements left open end with the one around them. Containers nested deeper
    than ``DEEPEST`` count as part of the one around them. Time grows with the
    length of the page, also for unclosed tags, quotes and comments.
    """
    last = {c: page.rfind(c) for c in ">\"'"}
    last_comment, closings = page.rfind("-->"), {}
    root = Element("html")
    open_, opened, deeper = [root], Counter(), 0
    blocks: list[str] = []
    text: list[str] = []
    unseen, nested, at = "", 0, 0

    def end_block() -> None:
        words = " ".join(html.unescape("".join(text)).split())
        text.clear()
        if words:
            open_[-1].children.append(len(blocks))
            blocks.append(words)

    def closes(name: str) -> bool:
        """Whether an end tag of this name lies ahead."""
        if name not in closings:
            closings[name] = max((m.start() for m in _END[name].finditer(page)), default=-1)
        return closings[name] >= at

    while at < len(page):
        tag = _OPENING.search(page, at)
        if not unseen:
            text.append(page[at:tag.start() if tag else len(page)])
        if tag is None:
            break
        if tag[3]:
            end = page.find("-->", tag.end()) if tag.end() <= last_comment else -1
            at = end + 3 if end >= 0 else len(page)
            continue
        end = _tag_end(page, tag.end(), last)
        if end < 0:
            if not unseen:
                text.append(page[tag.start():])
            break
        at, name, closing = end + 1, (tag[2] or "").lower(), bool(tag[1])
        if unseen == "head" and not closing and (name in CONTAINERS or name in BLOCKS):
            unseen = ""
        if unseen:
            if name == unseen:
                nested += -1 if closing else 1
                unseen = unseen if nested else ""
            elif name in RAW and not closing and closes(name):
                at = _END[name].search(page, at).start()
        elif name in UNSEEN:
            if not closing and name in RAW:
                at = _END[name].search(page, at).start() if closes(name) else len(page)
            elif not closing and page[end - 1] != "/" and closes(name):
                unseen, nested = name, 1
        elif name in CONTAINERS:
            end_block()
            if closing and deeper:
                deeper -= 1
            elif closing and opened[name]:
                while open_[-1].tag != name:
                    opened[open_.pop().tag] -= 1
                opened[open_.pop().tag] -= 1
            elif not closing and len(open_) > DEEPEST:
                deeper += 1
            elif not closing and not (name in ("html", "body") and (name == "html" or opened[name])):
                element = Element(name, _names(page[tag.end():end]))
                open_[-1].children.append(element)
                open_.append(element)
                opened[name] += 1
        elif name in BLOCKS:
            end_block()
        elif name == "br":
            text.append(" ")
    end_block()
    return root, blocks
