"""The text blocks of one web page, and what its markup says about each."""

from __future__ import annotations

import re
from html import unescape
from typing import NamedTuple

#: Elements whose content is not text of the page.
_UNREAD = {"script", "style", "title", "textarea", "template", "noscript", "iframe", "svg", "select", "object"}
#: Elements that hold a page's furniture.
_FURNITURE = {"nav", "footer", "aside", "form", "dialog", "menu", "button", "header"}
#: Words in an element's class, id or role that say the same.
_FURNITURE_WORDS = {
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "alert", "banner", "breadcrumb",
    "breadcrumbs", "complementary", "consent", "contentinfo", "cookie", "cookies",
    "footer", "header", "login", "menu", "modal", "nav", "navbar", "navigation", "newsletter",
    "notice", "pagination", "popup", "promo", "promotion", "recommended", "related",
    "search", "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget",
}
#: Words that mark what readers wrote. Each comment may be an article of its own.
_COMMENT_WORDS = {"comment", "comments", "disqus", "replies", "respond"}
#: Words beside these that say nothing about the content: "share-buttons" is furniture, "related-work" may be a chapter.
_LAYOUT_WORDS = {
    "area", "article", "articles", "bar", "block", "body", "bottom", "box", "button", "buttons", "container", "content",
    "form", "icons", "inner", "item", "left", "link", "links", "list", "main", "meta", "outer", "page", "post", "posts",
    "right", "section", "signup", "site", "slot", "text", "thread", "top", "unit", "wrap", "wrapper",
}
_CONTENT = {"article", "main"}
_BLOCKS = {
    "address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details", "dialog", "div",
    "dl", "dt", "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6",
    "header", "hr", "legend", "li", "main", "menu", "nav", "ol", "p", "pre", "section", "summary", "table",
    "tbody", "tfoot", "thead", "tr", "ul",
}
_SPACED = {"br", "td", "th", "img", "input", "option"}
_EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}

_TAG = re.compile(r"""<(?:(!--)|(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|[!?/][^>]*+>)""")
_TELLING = re.compile("class|id|role|hidden|style", re.I)
_ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""")
_NOT_SHOWN = re.compile(r"display\s*:\s*none", re.I)
_WORD = re.compile(r"[a-z]+")


class Block(NamedTuple):
    """``place``: "content" inside an article or main element, "furniture", or "open" if nothing is said."""

    text: str
    place: str


def _says(name: str, words: set[str], in_content: bool) -> bool:
    """Whether a class, id or role has one of the ``words``; in an article, with nothing but layout words beside it."""
    parts = _WORD.findall(name)
    return not words.isdisjoint(parts) and (not in_content or words.union(_LAYOUT_WORDS).issuperset(parts))


def _furniture(tag: str, attributes: str, in_content: bool) -> str:
    """"comments" for an element with what readers wrote, "other" for other furniture, else an empty text."""
    if tag in _FURNITURE and not (tag == "header" and in_content):
        return "other"
    if tag in ("body", "html") or not _TELLING.search(attributes):
        return ""
    found: dict[str, str] = {}
    for name, *value in _ATTRIBUTE.findall(attributes):
        found.setdefault(name.lower(), "".join(value))
    names = " ".join(found.get(a, "") for a in ("class", "id", "role")).lower().split()
    if any(_says(name, _COMMENT_WORDS, in_content or tag in _CONTENT) for name in names):
        return "comments"
    if tag in _CONTENT or tag == "header":
        return ""
    words = _FURNITURE_WORDS - {"header"} if in_content else _FURNITURE_WORDS
    hidden = "hidden" in found or found.get("aria-hidden", "").lower() == "true" or _NOT_SHOWN.search(found.get("style", ""))
    return "other" if hidden or any(_says(name, words, in_content) for name in names) else ""


def blocks_of(html: str) -> list[Block]:
    """All text blocks in page order, with references decoded and white space turned into single spaces."""
    blocks: list[Block] = []
    pending: list[str] = []
    content, inside, depth, furniture_in_content, kind = 0, "", 0, False, ""
    at = 0

    def close() -> None:
        text = " ".join("".join(pending).split())
        pending.clear()
        if text:
            blocks.append(Block(text, "furniture" if inside else "content" if content else "open"))

    while True:
        tag = _TAG.search(html, at)
        text = html[at:tag.start() if tag else len(html)]
        if text:
            pending.append(unescape(text) if "&" in text else text)
        if tag is None:
            break
        at = tag.end()
        if tag[1]:
            end = html.find("-->", tag.start() + 2)
            at = len(html) if end < 0 else end + 3
            continue
        if not tag[3]:
            continue
        closing, name, attributes = bool(tag[2]), tag[3].lower(), tag[4]
        if name in _UNREAD and not closing:
            if not attributes.endswith("/"):
                end = re.compile(rf"</{name}\b[^>]*>", re.I).search(html, at)
                at = end.end() if end else len(html)
            continue
        if name in _SPACED:
            pending.append(" ")
        elif name in _BLOCKS:
            close()
        if inside:
            # An article never stands in a page's furniture, except for comments: that was left open.
            if not closing and name in _CONTENT and not furniture_in_content and kind != "comments":
                close()
                inside = ""
            elif name == inside:
                depth += -1 if closing else 1
                if not depth or (name == "p" and not closing):
                    close()
                    inside = ""
                    if closing:
                        continue
            elif inside == "p" and name in _BLOCKS:
                inside = ""
        if not inside and not closing and name not in _EMPTY and (found := _furniture(name, attributes, content > 0)):
            close()
            inside, depth, furniture_in_content, kind = name, 1, content > 0, found
        elif name in _CONTENT and not (inside and kind == "comments") and not (inside and closing and not furniture_in_content):
            if closing:
                close()
                # What stood open in the article ends with it.
                inside = "" if furniture_in_content else inside
            content = max(0, content + (-1 if closing else 1))
    close()
    return blocks
