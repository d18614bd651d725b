"""Cut a web page into flat blocks of text with what a classifier needs to know of each."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section select summary table tbody td"
    " textarea tfoot th thead tr ul".split())
SKIPPED = frozenset("head title script style template noscript svg math iframe object canvas textarea select button".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
AROUND = frozenset("nav aside footer form menu dialog".split())
AROUND_NAMES = frozenset(
    "ad ads adv advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer"
    " header login masthead menu nav navbar navigation newsletter notice pagination popup promo promoted related replies"
    " search share sharing sidebar signup social sponsor sponsored subscribe tags toolbar widget".split())
NOT_AROUND = frozenset("no non with without has hide".split())
"""Before one of AROUND_NAMES in a name: the element only says whether the page has such a part."""
IN_HEAD = frozenset("base link meta noscript script style template title".split())
"""Tags that leave an open head open."""
P_ENDS = (frozenset(["p"]), frozenset("td th caption button object table".split()))
ITEM_PASSES = frozenset("address div p".split())
ENDS = {
    **dict.fromkeys(
        "address article aside blockquote center details dialog div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6"
        " header hr main menu nav ol p pre section table ul".split(), [P_ENDS]),
    **{tag: [(ended, (BLOCKS | SKIPPED) - ITEM_PASSES - ended), P_ENDS] for tag, ended in (
        ("li", frozenset(["li"])), ("dt", frozenset(["dt", "dd"])), ("dd", frozenset(["dt", "dd"])))},
    "option": [(frozenset(["option"]), frozenset(["select"]))],
    **{tag: [(frozenset(ended.split()), frozenset(["table"]))] for tag, ended in (
        ("td", "td th"), ("th", "td th"), ("tr", "caption tr td th"), ("thead", "caption thead tbody tfoot tr td th"),
        ("tbody", "caption thead tbody tfoot tr td th"), ("tfoot", "caption thead tbody tfoot tr td th"))},
}
"""By tag: open elements that it ends where their end tags are left out, and those past which it ends none."""
SPACE = re.compile(r"\s+")


@dataclass
class Block:
    text: str
    words: int
    link_density: float
    around: bool
    """Whether the page marks it as part of a menu, advert, footer or the like."""
    inside: bool
    """Whether the page marks it as part of an article or its main part."""

    own = property(lambda self: (min(self.words, 40), self.link_density))


class _Cutter(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[tuple[str, bool, bool, int]] = []  # tag, around, inside, the last of `named` that holds it
        self.named: list[int] = [0]  # by element with one of AROUND_NAMES the next such one around it; 0 is the page
        self.wrappers: set[int] = {0}  # those of them that hold the page's main part
        self.holders: list[int] = []  # by block
        self.count: Counter[str] = Counter()  # of open tags
        self.text: list[str] = []
        self.links: list[str] = []
        self.in_link = self.skipped = 0

    def handle_starttag(self, tag, attrs):
        if tag in BLOCKS:
            self.end_block()
        self.imply_ends(tag)
        if tag == "br":
            self.text.append(" ")
        elif tag == "a":
            self.in_link = 1
        elif tag in SKIPPED:
            self.skipped += 1
            self.push(tag, *self.state())
        elif tag in BLOCKS and tag not in EMPTY:
            around, inside, named = self.state()
            names = [re.split("[_-]+", x) for k, v in attrs if k in ("class", "id", "role") for x in (v or "").lower().split()]
            hidden = any(k == "hidden" for k, _ in attrs)
            around |= tag in AROUND or tag == "header" and not inside or hidden
            if tag not in ("html", "body", "main") and any(map(names_surroundings, names)):
                self.named.append(named)
                named = len(self.named) - 1
            if tag == "main" or tag == "h1" and inside and not around:
                held = named if tag == "main" else self.article()
                while held not in self.wrappers:
                    self.wrappers.add(held)
                    held = self.named[held]
            self.push(tag, around, inside or tag in ("article", "main") or any("main" in x for x in names), named)

    def handle_endtag(self, tag):
        if tag == "a":
            self.in_link = 0
        if tag in BLOCKS:
            self.end_block()
        if tag in BLOCKS or tag in SKIPPED:
            for i in range(len(self.open) - 1, -1, -1):
                if self.open[i][0] == tag:
                    self.close_from(i)
                    break

    def imply_ends(self, tag):
        """Close what the start of `tag` ends: a head, or elements like a paragraph or list item."""
        if self.open and self.open[-1][0] == "head" and tag not in IN_HEAD:
            self.close_from(len(self.open) - 1)
        for ended, around in ENDS.get(tag, ()):
            if any(self.count[x] for x in ended):
                first = None
                for i in range(len(self.open) - 1, -1, -1):
                    if self.open[i][0] in around:
                        break
                    if self.open[i][0] in ended:
                        first = i
                if first is not None:
                    self.close_from(first)

    def push(self, tag, *state):
        self.open.append((tag, *state))
        self.count[tag] += 1

    def close_from(self, i):
        for tag, *_ in self.open[i:]:
            self.skipped -= tag in SKIPPED
            self.count[tag] -= 1
        del self.open[i:]

    def handle_data(self, data):
        if self.open and self.open[-1][0] == "head" and data.strip():
            self.close_from(len(self.open) - 1)
        if not self.skipped:
            self.text.append(data)
            if self.in_link:
                self.links.append(data)

    def article(self) -> int:
        """What is named like surroundings around the innermost open article."""
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] == "article":
                return self.open[i - 1][3]
        return 0

    def state(self) -> tuple[bool, bool, int]:
        return self.open[-1][1:] if self.open else (False, False, 0)

    def end_block(self):
        text = SPACE.sub(" ", "".join(self.text)).strip()
        if text:
            words = text.count(" ") + 1
            around, inside, named = self.state()
            self.blocks.append(Block(text, words, min(1.0, len(" ".join(self.links).split()) / words), around, inside))
            self.holders.append(named)
        self.text, self.links = [], []

    def mark_named(self):
        """Mark what stands in elements named like a menu, sidebar or comments.

        One that holds the page's main part, or an article with the page's
        headline, is a wrapper and marks nothing.
        """
        around = [False]
        for i, outer in enumerate(self.named[1:], 1):
            around.append(around[outer] or i not in self.wrappers)
        for block, named in zip(self.blocks, self.holders):
            block.around |= around[named]


def names_surroundings(parts: list[str]) -> bool:
    """Whether a class, id or role, cut at its hyphens, is that of a menu, sidebar or the like."""
    return any(part in AROUND_NAMES and before not in NOT_AROUND for before, part in zip(["", *parts], parts))


def page_blocks(html: str | None) -> list[Block]:
    """The page's texts in order, white space made single; scripts, styles and the like are no text."""
    cutter = _Cutter()
    cutter.feed(html or "")
    cutter.close()
    cutter.end_block()
    cutter.mark_named()
    return cutter.blocks


def features(blocks: list[Block]) -> list[tuple[float, ...]]:
    """For each block: whether its page marks an article; whether it is marked as surroundings; whether it is inside
    an article; words and link density of itself and of its neighbours up to two away.

    Neighbours are those that are not surroundings, as these are put between the parts of a text.
    """
    marked = any(b.inside for b in blocks)
    edge = (0, 0.0)
    own = [edge, edge, *(b.own for b in blocks if not b.around), edge, edge]
    found, at = [], 2
    for b in blocks:
        near = [edge] * 4 if b.around else [own[at + i] for i in (-2, -1, 1, 2)]
        at += not b.around
        found.append((float(marked), float(b.around), float(b.inside), *b.own, *(x for pair in near for x in pair)))
    return found
