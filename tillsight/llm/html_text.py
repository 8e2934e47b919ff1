"""Extract visible text, title, links and meta tags from HTML, tolerating malformed markup."""

from __future__ import annotations

import html
import re
from dataclasses import dataclass

# Matches the remainder of a tag. Quoted values may contain ">"; scanning stops at the next "<".
_TAG_END = r"""(?:[^<>"']++|"[^"<]*+"|'[^'<]*+'|["'])*+>"""

_HIDDEN_ELEMENT = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|(script|style|template|noscript|title)\b[^<>]*+>"
    r"((?:[^<]++|<(?!/\1\b))*+)(?:</[^<>]*+>)?)",
    re.IGNORECASE | re.DOTALL,
)
_METADATA_TAG = re.compile(
    rf"<(a|area|link|img|iframe|meta|html)(\s{_TAG_END})", re.IGNORECASE
)
_ATTRIBUTE = re.compile(r"""\s([\w:-]++)\s*+=\s*+(?:"([^"]*)"|'([^']*)'|([^\s>]+))""")
_BLOCK_TAG = re.compile(
    r"</?(?:p|br|li|div|h[1-6]|ul|ol|dl|dt|dd|tr|td|th|table|hr|pre|nav|article|section|aside"
    rf"|header|footer|main|form|blockquote|figure|figcaption|address|option)\b{_TAG_END}",
    re.IGNORECASE,
)
_ANY_TAG = re.compile(rf"<[/!?]?[A-Za-z]{_TAG_END}")


@dataclass(frozen=True)
class Page:
    text: str
    title: str | None
    language: str | None
    metas: list[dict[str, str]]
    links: list[dict[str, str]]


def _normalise_text(text: str) -> str:
    return " ".join(html.unescape(text).split())


def parse_page(markup: str) -> Page:
    """Parse HTML, splitting ``text`` into lines at block tags and dropping scripts, styles and comments."""
    titles = []

    def strip_hidden_element(match: re.Match) -> str:
        if (match[1] or "").lower() == "title":
            titles.append(_normalise_text(match[2]))
        return ""

    visible_markup = _HIDDEN_ELEMENT.sub(strip_hidden_element, markup)
    language, metas, links = None, [], []
    for tag, raw_attributes in _METADATA_TAG.findall(visible_markup):
        attributes = {
            key.lower(): html.unescape(a or b or c)
            for key, a, b, c in _ATTRIBUTE.findall(raw_attributes)
        }
        tag = tag.lower()
        if tag == "html":
            language = attributes.get("lang")
        elif tag == "meta":
            metas.append(attributes)
        elif url := attributes.get("href") or attributes.get("src"):
            links.append({"tag": tag, "url": url})

    blocks = _ANY_TAG.sub(
        "", _BLOCK_TAG.sub("\n", visible_markup.replace("\n", " "))
    ).split("\n")
    text = "\n".join(filter(None, map(_normalise_text, filter(None, blocks))))
    return Page(text, titles[0] if titles else None, language, metas, links)
