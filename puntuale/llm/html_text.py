"""Main text of web pages by composite text density.

The density of an element is its characters per tag, raised where few of them
belong to links and lowered where many do. An element's sum over its children
is largest for the one that holds the paragraphs of the article. Where the page
marks its article, all of that is returned. Elsewhere the search climbs from
that element to its parent only while another child there holds paragraphs too:
one whose own sum is a good part of the largest and whose density is above the
lowest on the way up to the body. Below that threshold, link-heavy children are
taken for lists of links and left out. Elements that are never article text by
their kind or by what their class, id or role says are left out beforehand.

After Sun, Song and Liao, "DOM based content extraction via text density" (SIGIR 2011).
"""

from __future__ import annotations

import html
import math
import re
from collections.abc import Iterator
from itertools import accumulate

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Elements whose content is never read as markup.
RAW = "script|style|noscript|template|textarea|iframe|svg|title"
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that are not article text.
SKIPPED = frozenset("head nav footer aside button select menu dialog script style noscript template textarea iframe "
                    "svg title object canvas audio video".split())
#: Elements that run on within a line.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q ruby rt s "
                   "samp small span strike strong sub sup time tt u var wbr".split())
#: An open element of the first kind ends where one of the second begins.
ENDED_BY = {
    "p": frozenset("address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr "
                   "li main nav ol p pre section table td th tr ul".split()),
    "li": frozenset(["li"]), "dt": frozenset(["dt", "dd"]), "dd": frozenset(["dt", "dd"]),
    "tr": frozenset(["tr", "tbody", "tfoot"]), "td": frozenset(["td", "th", "tr"]), "th": frozenset(["td", "th", "tr"]),
    "option": frozenset(["option"]), "head": frozenset(["body"]),
}
#: Elements that an implied end does not reach out of.
CLOSED = frozenset("table ul ol dl div article section body html main aside nav footer header form blockquote".split())
#: Words in a class, id or role that mark what surrounds an article.
AROUND = frozenset("ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent "
                   "contentinfo cookie cookies disqus footer menu nav navbar navigation newsletter notice pagination popup "
                   "promo promoted related search share sharing sidebar social sponsor sponsored subscribe widget".split())
#: Words that may stand beside those in one name without changing what it says, as in ``site-footer``.
PLAIN = frozenset("area bar block bottom box button buttons container content form global inner left link links list main page "
                  "panel post primary right secondary section site slot top unit wrap wrapper".split())
#: A child that holds at least this share of the largest sum is a part of the article too.
PART_OF_ARTICLE = 0.25

MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?P<raw>{RAW})\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-z][a-z0-9:-]*)(?P<rest>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+|[^>]*)>|<[!?/][^>]*>|<[a-z/!?][^>]*\Z",
    re.IGNORECASE | re.DOTALL)
ATTRIBUTE = re.compile(r"([^\s\"'>/=]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")
CONCEALED = re.compile(r"display\s*:\s*none", re.IGNORECASE)


def names_surroundings(name: str) -> bool:
    """Whether a class, id or role says that an element stands around the article: ``cookie-bar``, but not ``market-share``."""
    words = set(re.split(r"[^a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", "-", name).lower())) - {""}
    return bool(words & AROUND) and words <= AROUND | PLAIN


class Page:
    """Elements in page order, with the parent, last descendant and own text of each."""

    def __init__(self, source: str):
        self.tags, self.parents, self.ends, self.dropped = ["html"], [-1], [0], [False]
        #: Text and the element it stands in, or None where a block begins or ends.
        self.pieces: list[tuple[int, str] | None] = []
        self.open = [0]
        at = 0
        for found in MARKUP.finditer(source):
            self._text(source[at:found.start()])
            at = found.end()
            if name := found["name"]:
                if found["end"]:
                    self._end(name.lower())
                else:
                    self._start(name.lower(), found["rest"])
        self._text(source[at:])
        while self.open:
            self._close()
        self._drop_forms()
        for i in range(1, len(self.tags)):
            self.dropped[i] = self.dropped[i] or self.dropped[self.parents[i]]

    def _drop_forms(self) -> None:
        """Leave out forms, except one around the article: it holds an article or main element, or most of the text."""
        forms = [i for i, tag in enumerate(self.tags) if tag == "form"]
        if not forms:
            return
        around = self.dropped[:]
        for i in range(1, len(around)):
            around[i] = around[i] or around[self.parents[i]]
        total = [0] * (len(around) + 1)
        for piece in self.pieces:
            if piece and not around[piece[0]]:
                total[piece[0] + 1] += len("".join(piece[1].split()))
        total = list(accumulate(total))
        for i in forms:
            marked = any(self.tags[k] in ("article", "main") and not around[k] for k in range(i, self.ends[i]))
            self.dropped[i] |= not marked and 2 * (total[self.ends[i]] - total[i]) <= total[-1]

    def _text(self, text: str) -> None:
        if text:
            self.pieces.append((self.open[-1], html.unescape(text) if "&" in text else text))

    def _start(self, tag: str, rest: str) -> None:
        if tag in ("html", "body") and tag in (self.tags[i] for i in self.open[1:]) or tag == "html":
            return
        for depth in range(len(self.open) - 1, 0, -1):
            around = self.tags[self.open[depth]]
            if tag in ENDED_BY.get(around, ()):
                while len(self.open) > depth:
                    self._close()
                break
            if around in CLOSED:
                break
        if tag not in INLINE:
            self.pieces.append(None)
        elif tag == "br":
            self.pieces.append((self.open[-1], " "))
        parent = self.open[-1]
        self.tags.append(tag)
        self.parents.append(parent)
        self.ends.append(len(self.tags))
        self.dropped.append(self._is_around(tag, rest))
        if tag not in VOID and not rest.endswith("/"):
            self.open.append(len(self.tags) - 1)

    def _is_around(self, tag: str, rest: str) -> bool:
        if tag in SKIPPED:
            return True
        if tag == "header":
            return not any(self.tags[i] in ("article", "main") for i in self.open)
        if not rest or tag in ("body", "article", "main"):
            return False
        given = {name.lower(): "".join(values) for name, *values in ATTRIBUTE.findall(rest)}
        return ("hidden" in given or given.get("aria-hidden", "").lower() == "true"
                or CONCEALED.search(given.get("style", "")) is not None
                or any(names_surroundings(name) for a in ("class", "id", "role") for name in given.get(a, "").split()))

    def _close(self) -> None:
        element = self.open.pop()
        self.ends[element] = len(self.tags)
        if self.tags[element] not in INLINE:
            self.pieces.append(None)

    def _end(self, tag: str) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            if self.tags[self.open[depth]] == tag:
                while len(self.open) > depth:
                    self._close()
                return
            if tag in INLINE and self.tags[self.open[depth]] in CLOSED:
                return


def _densities(page: Page) -> tuple[list[float], list[int], list[int]]:
    """Composite text density, characters and link characters of each element."""
    n = len(page.tags)
    chars, tags, linked, links = [0] * n, [0] * n, [0] * n, [0] * n
    for piece in page.pieces:
        if piece and not page.dropped[piece[0]]:
            chars[piece[0]] += len("".join(piece[1].split()))
    for i in range(n - 1, 0, -1):
        if page.tags[i] == "a":
            linked[i], links[i] = chars[i], links[i] + 1
        if not page.dropped[i]:
            parent = page.parents[i]
            chars[parent] += chars[i]
            tags[parent] += tags[i] + 1
            linked[parent] += linked[i]
            links[parent] += links[i]
    share = linked[0] / max(1, chars[0])
    found = []
    for c, t, lc, lt in zip(chars, tags, linked, links):
        if not c:
            found.append(0.0)
            continue
        base = math.log(c / max(1, c - lc) * lc + share * c + math.e)
        found.append(c / max(1, t) * math.log(1 + c / max(1, lc) * max(1, t) / max(1, lt)) / base)
    return found, chars, linked


def _whole_article(page: Page, path: list[int], sums: list[float], density: list[float], threshold: float) -> int:
    """The highest element of ``path`` up to which other children hold parts of the article."""
    inside = set(path)
    parts = {page.parents[i] for i in range(1, len(density)) if i not in inside and not page.dropped[i]
             and density[i] > threshold and sums[i] >= PART_OF_ARTICLE * sums[path[0]]}
    return next((i for i in reversed(path[1:]) if i in parts), path[0])


def main_text(source: str | None) -> str:
    """The article of a page: one line per block, white space made single spaces; empty if there is none."""
    page = Page(source or "")
    density, chars, linked = _densities(page)
    sums = [0.0] * len(density)
    for i in range(1, len(density)):
        if not page.dropped[i]:
            sums[page.parents[i]] += density[i]
    root = max(range(len(density)), key=lambda i: (sums[i] or density[i] * 1e-6, -i))
    path = [root]
    while page.parents[path[-1]] >= 0:
        path.append(page.parents[path[-1]])
    threshold = min(density[i] for i in path)
    named = [i for i in path if page.tags[i] in ("article", "main")]
    root = named[0] if named else _whole_article(page, path, sums, density, threshold)
    skipped = [False] * len(density)
    for i in range(root + 1, page.ends[root]):
        lists_links = not named and page.tags[i] not in INLINE and 2 * linked[i] > chars[i] and density[i] < threshold
        skipped[i] = skipped[page.parents[i]] or page.dropped[i] or lists_links
    lines, line = [], []
    for piece in [*page.pieces, None]:
        if piece is None:
            lines.append(" ".join("".join(line).split()))
            line = []
        elif root <= piece[0] < page.ends[root] and not skipped[piece[0]] and not page.dropped[piece[0]]:
            line.append(piece[1])
    return "\n".join([x for x in lines if x])


def extract(page_html: str | Column) -> Column:
    """The main text of each page; null counts as an empty page."""
    def run(series: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in series:
            yield pd.Series([main_text(page) for page in pages], dtype=object)

    return F.pandas_udf(run, "string")(page_html)
