"""Main text of web pages from the container that the pages of a host agree on.

Each page scores its containers by how much plain text they hold.  The best
one's path of tags and classes is a vote; Spark counts the votes of each host,
and every page of the host is then extracted with the winning path.  A page
without that path uses its own best container.
"""

from __future__ import annotations

import re
from collections import defaultdict
from html import unescape
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.batches import map_texts
from ledgerline.session import materialize

#: A tag that is never closed ends at the next one and is text.
TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^<>"']|"[^"]*"|'[^']*')*+)>""", re.DOTALL)
CLASS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
#: Containers nested deeper than this belong to the one at this depth, as where no element is ever closed.
DEEPEST = 200
#: Their content is no markup and never text.
RAW = {"script", "style", "noscript", "template", "textarea", "iframe", "svg"}
CONTAINERS = {"article", "main", "section", "div", "body", "td"}
#: Never part of the main text.
AROUND = {"nav", "footer", "aside", "form", "head", "button", "select", "menu", "dialog"}
#: Elements that begin and end a block of text.
BLOCKS = {*CONTAINERS, *AROUND, "header"} | set(
    "address blockquote center dd details dl dt figcaption figure h1 h2 h3 h4 h5 h6 hr html legend li ol option p pre summary "
    "table tbody tfoot th thead tr ul".split()
)
#: An open one ends where the next of its kind begins.
SIBLINGS = {"li", "dt", "dd", "tr", "td", "th", "option"}
#: Words of a class, id or role that mark such a part in other elements.
AROUND_NAMES = set(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments cookie cookies consent disqus footer form "
    "masthead menu modal nav navbar navigation newsletter notice notices pager pagination popup promo related share sharing "
    "sidebar social sponsor sponsored subscribe toolbar widget".split()
)
#: Parts that may be longer than the main text.
LONG_PARTS = set("ad ads advert adverts advertisement comment comments disqus related sponsor sponsored".split())
#: Names that tell what a page has, lacks or is about, as in has-sidebar, no-comments or tag-social; they name no part.
ABOUT_PAGE = re.compile(r"(?<![a-z])(?:has|no|not|with|without|hide|tag|category)[-_][\w-]*", re.IGNORECASE)
MAIN_NAMES = {"article", "content", "main", "post", "entry", "story", "body", "text"}


class Mark(NamedTuple):
    """An element that its name or tag marks as a part around the main text, or as main text."""

    tag: str
    part_names: set[str]
    #: How much its plain text counts as main text.
    weight: int
    #: Marked elements around it, by number.
    within: tuple[int, ...]


class Page:
    """Blocks of text in page order, each with the paths of the containers it lies in."""

    def __init__(self, html: str) -> None:
        self.blocks: list[tuple[tuple[str, ...], str, int]] = []
        self._marks: list[Mark] = []
        # For each block the marked elements it lies in.
        self._within: list[tuple[int, ...]] = []
        # Open elements: tag, paths of the containers down to it, whether its tag is around the main text, marked elements.
        stack: list[tuple[str, tuple[str, ...], bool, tuple[int, ...]]] = [("", (), False, ())]
        text: list[str] = []
        linked = links = at = 0
        # Without this end, every sign that opens a tag would be followed to the end of a page that closes none.
        last = html.rfind(">") + 1
        while tag := TAG.search(html, at, last):
            if tag.start() > at:
                text.append(html[at : tag.start()])
                linked += links and tag.start() - at
            at = tag.end()
            name, closing = (tag[2] or "").lower(), bool(tag[1])
            if name == "a":
                links = int(not closing)
            elif name == "br":
                text.append(" ")
            elif name in RAW and not closing:
                end = re.compile(f"</{name}", re.IGNORECASE).search(html, at)
                at = end.start() if end else len(html)
            elif name in BLOCKS:
                self._close(text, linked, *stack[-1][1:])
                linked = 0
                if closing:
                    opened = next((place for place in range(len(stack) - 1, 0, -1) if stack[place][0] == name), len(stack))
                    del stack[opened:]
                    continue
                if stack[-1][0] == "p" or stack[-1][0] == name and name in SIBLINGS:
                    stack.pop()
                if name != "hr":
                    stack.append(self._open(name, tag[3], stack))
        text.append(html[at:])
        self._close(text, linked, *stack[-1][1:])
        if any(mark.part_names for mark in self._marks):
            parts = self._parts()
            self.blocks = [block for block, within in zip(self.blocks, self._within, strict=True) if parts.isdisjoint(within)]

    def _close(self, text: list[str], linked: int, paths: tuple[str, ...], around: bool, within: tuple[int, ...]) -> None:
        if text and not around and (joined := " ".join(unescape("".join(text)).split())):
            self.blocks.append((paths, joined, linked))
            self._within.append(within)
        text.clear()

    def _open(
        self, name: str, attributes: str, stack: list[tuple[str, tuple[str, ...], bool, tuple[int, ...]]]
    ) -> tuple[str, tuple[str, ...], bool, tuple[int, ...]]:
        _, paths, around, within = stack[-1]
        names = _names(attributes)
        # A header inside the article holds its title.
        around = around or name in AROUND or name == "header" and not any(one[0] in ("article", "main") for one in stack)
        deep = len(stack) > DEEPEST
        if name in CONTAINERS and not deep:
            paths = (*paths, ">".join([*paths[-1:], ".".join([name, *sorted(names)])]))
        if name != "body" and not around and not deep:
            part_names = names & AROUND_NAMES and _names(attributes, ABOUT_PAGE) & AROUND_NAMES
            weight = 3 if name == "article" else 2 if name == "main" or name in CONTAINERS and names & MAIN_NAMES and not part_names else 0
            if part_names or weight:
                self._marks.append(Mark(name, part_names, weight, within))
                within = (*within, len(self._marks) - 1)
        return name, paths, around, within

    def _parts(self) -> set[int]:
        """Marked elements that are around the main text: those named so, unless the main text is in them."""
        marks = self._marks
        sizes, loose, total = [0] * len(marks), defaultdict(int), 0
        for (_, text, linked), within in zip(self.blocks, self._within, strict=True):
            plain = max(0, len(text) - 2 * linked)
            total += plain
            for number in within:
                sizes[number] += plain
            loose[next((number for number in reversed(within) if marks[number].part_names), None)] += plain
        main = [(number, mark.weight * sizes[number], mark.within) for number, mark in enumerate(marks) if mark.weight and sizes[number]]

        def holds_main_text(number: int, mark: Mark) -> bool:
            # An article in another one is a comment or a teaser if it is named so.
            if mark.tag in ("article", "main") and not any(marks[one].tag == "article" for one in mark.within):
                return True
            inside = max((value for _, value, within in main if number in within), default=0)
            beside = max((value for one, value, within in main if one != number and number not in within and one not in mark.within), default=0)
            # Teasers and comments may be articles too, but short ones beside the main text.
            if 2 * inside > beside and inside > loose[None] + sum(loose[one] for one in mark.within if marks[one].part_names):
                return True
            if mark.part_names & LONG_PARTS:
                return sizes[number] == total > 0
            return sizes[number] > max(beside, total / 2)

        return {number for number, mark in enumerate(marks) if mark.part_names and not holds_main_text(number, mark)}

    def best(self) -> str | None:
        """Path of the container with the most plain text; those named or tagged as main text count more."""
        scores: defaultdict[str, float] = defaultdict(float)
        for paths, text, linked in self.blocks:
            for path in paths:
                scores[path] += max(0, len(text) - 2 * linked)

        def weight(path: str) -> float:
            tag, *names = path.rpartition(">")[2].split(".")
            named = 3.0 if tag == "article" else 2.0 if tag == "main" or MAIN_NAMES & set(names) else 1.0
            return scores[path] * (named + 0.01 * path.count(">"))

        return max(sorted(scores), key=weight, default=None)

    def text(self, path: str | None) -> str:
        """Blocks within ``path``, one per line; if the page lacks it, within its own best container."""
        found = [text for paths, text, _ in self.blocks if path in paths]
        if not found:
            path = self.best()
            found = [text for paths, text, _ in self.blocks if path is None or path in paths]
        return "\n".join(found)


def _names(attributes: str, but: re.Pattern[str] | None = None) -> set[str]:
    """Words of the class, id and role, without numbers, so that pages of one template agree; ``but`` leaves out names."""
    if not attributes:
        return set()
    found = " ".join("".join(one) for one in CLASS.findall(attributes)).lower()
    if but:
        found = but.sub(" ", found)
    return set(re.findall(r"[a-z]+", found))


def extract_main_text(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """Main text of every page: ``id``, ``url``, ``text``.

    Blocks are joined in page order by a line feed, white space within them is
    one space.  A null or empty page has an empty text.  Pages without a host
    vote together.  Every row gives one row, repeated rows and null ids included.
    Very long pages and broken markup are read whole, in time that grows with
    their length.
    """
    id_type = pages.schema[id_column].dataType.simpleString()
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url_column), F.lit("")), r"^[^:/?#]*://(?:[^/?#]*@)?([^/?#:]*)", 1))
    pages = pages.select(
        F.col(id_column).alias("id"), F.col(url_column).alias("url"), F.coalesce(html_column, F.lit("")).alias("html"), host.alias("host")
    )

    def vote():
        return lambda rows: {"host": rows["host"], "path": [Page(html).best() for html in rows["html"]]}

    votes = map_texts(pages.select("host", "html"), vote, "host string, path string", "html")
    counted = votes.where("path IS NOT NULL").groupBy("host", "path").agg(F.count("*").alias("votes"))
    winners = counted.groupBy("host").agg(F.max_by("path", F.struct("votes", "path")).alias("path"))

    def extract():
        def apply(rows: dict[str, list]) -> dict[str, list]:
            texts = [Page(html).text(path) for html, path in zip(rows["html"], rows["path"], strict=True)]
            return {"id": rows["id"], "url": rows["url"], "text": texts}

        return apply

    # Written, so that its size is known: pages are shuffled only if there are very many hosts.
    chosen = pages.join(materialize(winners), "host", "left").select("id", "url", "html", "path")
    return map_texts(chosen, extract, f"id {id_type}, url string, text string", "html")
