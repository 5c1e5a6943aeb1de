"""Anchor extraction from one HTML page (a per-row helper run inside
``mapInPandas``).  Uses the standard-library HTML parser: markup inside
comments, scripts and styles is never read as anchors, character references
are decoded, and attribute names arrive lower-cased.
"""

from __future__ import annotations

from html.parser import HTMLParser
from urllib.parse import urljoin, urlsplit


class _AnchorParser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.anchors: list[tuple[dict, list[str]]] = []
        self._open: tuple[dict, list[str]] | None = None

    def _close(self):
        if self._open is not None:
            self.anchors.append(self._open)
            self._open = None

    def parse_marked_section(self, i, report=1):
        """``<![...`` outside CDATA is no HTML: skip it like a comment instead of failing on it."""
        return self.parse_bogus_comment(i)

    def handle_starttag(self, tag, attrs):
        if tag == "a":
            self._close()
            self._open = (dict((k, v if v is not None else "") for k, v in attrs), [])

    def handle_startendtag(self, tag, attrs):
        if tag == "a":
            self._close()
            self.anchors.append((dict((k, v if v is not None else "") for k, v in attrs), []))

    def handle_endtag(self, tag):
        if tag == "a":
            self._close()

    def handle_data(self, data):
        if self._open is not None:
            self._open[1].append(data)

    def close(self):
        super().close()
        self._close()


def anchors_with_href(html: str | None) -> list[tuple[dict, str]]:
    """(attributes, text) of every ``<a>`` carrying an ``href``, in document order."""
    if not html:
        return []
    parser = _AnchorParser()
    parser.feed(html)
    parser.close()
    return [(attrs, "".join(text).strip()) for attrs, text in parser.anchors if "href" in attrs]


def resolve(page_url: str | None, href: str) -> str:
    """Resolve an href lacking scheme or host against the page URL; a malformed one stays as it is."""
    try:
        parts = urlsplit(href)
        return href if parts.scheme and parts.netloc else urljoin(page_url or "", href)
    except ValueError:
        return href


def page_links(page_url: str | None, html: str | None, require_target: bool) -> list[tuple[str, str, str]]:
    """(url, name, target) per resolved URL; the last anchor in document order wins."""
    found: dict[str, tuple[str, str, str]] = {}
    for attrs, text in anchors_with_href(html):
        target = attrs.get("target", "")
        if require_target and (not target or target == "_self"):
            continue
        url = resolve(page_url, attrs["href"].strip())
        found.pop(url, None)
        found[url] = (url, text, target)
    return list(found.values())
