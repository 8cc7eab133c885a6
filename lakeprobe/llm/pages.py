"""The main text of web pages, by two passes of rules over their blocks.

A page is cut into blocks: the runs of text between block-level tags.  The first pass decides blocks by what they are
made of: those in menus, headers, footers, sidebars, forms and the like, and those made of links, are boilerplate; long blocks with many stop
words and few links are text.  The second pass decides the rest, mostly headlines and short paragraphs: a headline goes with the next
decided block, any other with the nearest one, and text wins a tie.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Common words of English, French, German, Spanish, Italian and Portuguese.
STOP_WORDS = frozenset(
    """a about after all also an and are as at be been but by can for from had has have he her his i if in into is it its more no not of on
    one or our out she so that the their them there they this to up was we were what when which who will with would you your
    au aux avec ce ces dans de des du elle en est et il ils la le les leur mais ne nous ou par pas plus pour que qui sa se ses son sont sur un une
    aber als am auch auf aus bei bis das dem den der die durch ein eine einen einer er es für hat ich im ist mit nach nicht noch nur
    oder sich sie sind so über um und von vor war wie wird wir zu zum zur
    al como con del el entre era este esta fue ha hay las lo los más muy no o para pero por porque que se sin sobre su sus también una y ya
    che di è gli i nel non per più sono da do dos das em na não os um uma""".split()
)
# Elements whose content is never shown as text.
UNSEEN = frozenset("head script style noscript template iframe object svg math canvas audio video select datalist textarea button".split())
# Elements whose content is markup-free text up to their own end tag.
RAW = frozenset("script style textarea title iframe noscript".split())
# Elements around the text of a page, never part of it.
AROUND = frozenset("nav footer aside form menu dialog fieldset".split())
# Words of a class, id or role that mark such parts.
AROUND_WORDS = frozenset(
    """ad ads adsense advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies
    dialog disclaimer disqus footer form gdpr masthead menu modal nav navbar navigation newsletter notice notices notification pager pagination popup promo promoted
    promotion related replies respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget""".split()
)
# Words that turn such a mark into a remark on the whole page, as in "with-sidebar".
REMARKS = frozenset(("has", "no", "with", "without"))
# Elements that hold the article, and class, id, role or itemprop values that say the same.
ARTICLE = frozenset(("article", "main"))
ARTICLE_WORDS = frozenset(("article", "articlebody", "main"))
# Elements whose text can be a link without being a menu entry.
PROSE = frozenset("p h1 h2 h3 h4 h5 h6 blockquote figcaption".split())
# Elements that flow within a block; any other element starts a new one.
INLINE = frozenset(
    """a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q ruby rb rp rt s samp small span strike strong sub sup time
    tt u var wbr""".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that a new one of the same group ends where no end tag did.
SIBLINGS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}

#: Share of a block's characters inside links above which it is boilerplate.
MAX_LINKS = 0.5
#: Words a block needs, and the share of them that are stop words, to be text without looking at its neighbours.
TEXT_WORDS, TEXT_STOP_WORDS = 10, 0.2

_ATTRIBUTES = r"""(?>[^>"']++|"[^"]*+"|'[^']*+')*+"""
_TAG = re.compile(rf"<(/?)([a-zA-Z][^\s/>]*+)({_ATTRIBUTES})>")
_LOOSE_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>")
_RAW_END = {name: re.compile(rf"</{name}(?=[\s/>])", re.I) for name in RAW}
_ATTRIBUTE = re.compile(r"""(class|id|role|itemprop|hidden|style|aria-hidden)(?:\s*+=\s*+("[^"]*"|'[^']*'|[^\s"'>]+))?(?=[\s/]|$)""", re.I)
_WORD_PARTS = re.compile(r"[a-z]+|[A-Z][a-z]*")
_LETTERS = re.compile(r"[^\W\d_]+")


@dataclass
class Section:
    """An open element: whether its text is hidden, lies around the article, or in it."""

    name: str
    unseen: bool = False
    around: bool = False
    article: bool = False


@dataclass
class Block:
    """A run of text, the characters of it inside links, and where it stands."""

    section: Section
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    text: str = ""


def _open(name: str, attributes: str, parent: Section) -> Section:
    marks, hidden = [], False
    for key, value in _ATTRIBUTE.findall(attributes) if attributes.strip(" /") else ():
        key, value = key.lower(), unescape(value.strip("\"'"))
        if key in ("class", "id", "role", "itemprop"):
            marks += value.split()
        elif key == "style":
            hidden = hidden or "display:none" in value.replace(" ", "").lower()
        else:
            hidden = hidden or key == "hidden" or value.lower() == "true"
    article, around = name in ARTICLE, name in AROUND
    if name == "header":  # that of an article holds its headline
        around = not parent.article
    if name not in ("html", "body"):
        for mark in marks:
            # Articles carry many marks about their subject; only whole ones tell what they are.
            words = {mark.lower()} | (set() if name in ARTICLE else {w.lower() for w in _WORD_PARTS.findall(mark)})
            if not words & REMARKS:
                article |= bool(words & ARTICLE_WORDS)
                around |= bool(words & AROUND_WORDS)
    return Section(name, parent.unseen or hidden or name in UNSEEN, parent.around or around, parent.article or article)


def blocks(html: str) -> list[Block]:
    """The visible blocks of a page, in order, in time proportional to its length.

    Missing and misplaced end tags are mended the way browsers do: a paragraph ends where a new block starts, a list item at the next
    one, and an end tag without a start is ignored.  A page cut off inside a tag or comment ends there.
    """
    stack, names = [Section("")], Counter()
    found, block = [], Block(stack[0])
    link_depth = 0  # open elements when the current link started; 0 outside links
    at, quotes = 0, True

    def text(piece: str) -> None:
        if piece and not stack[-1].unseen:
            piece = unescape(piece)
            block.parts.append(piece)
            if link_depth:
                block.linked += sum(map(len, piece.split()))

    def close(depth: int) -> None:
        nonlocal link_depth
        while len(stack) > depth:
            names[stack.pop().name] -= 1
        if link_depth > len(stack):
            link_depth = 0

    while True:
        start = html.find("<", at)
        text(html[at:] if start < 0 else html[at:start])
        if start < 0:
            break
        tag = _TAG.match(html, start) if quotes else None
        if not tag:
            sign = html[start + 1 : start + 3].lstrip("/")[:1]
            if sign in ("!", "?"):
                comment = html.startswith("<!--", start)
                mark = "-->" if comment else ">"
                end = html.find(mark, start + 2)
                at = len(html) if end < 0 else end + len(mark)
                continue
            if not sign.isascii() or not sign.isalpha():
                text("<")
                at = start + 1
                continue
        if not tag:  # a quote without an end: from here on, a tag ends at the next bracket
            tag, quotes = _LOOSE_TAG.match(html, start), False
        if not tag:
            break
        at, ends, name = tag.end(), tag[1] == "/", tag[2].lower()
        if name in INLINE:
            if name == "a":
                link_depth = 0 if ends else len(stack)
            elif name == "br":
                text(" ")
            continue
        if block.parts:
            found.append(block)
        if ends:
            if names[name]:
                close(next(d for d in range(len(stack) - 1, 0, -1) if stack[d].name == name))
        elif name not in VOID:
            if stack[-1].name == "p":
                close(len(stack) - 1)
            if stack[-1].name in SIBLINGS.get(name, ()):
                close(len(stack) - 1)
            stack.append(_open(name, tag[3], stack[-1]))
            names[name] += 1
            if name in RAW:
                end = _RAW_END[name].search(html, at)
                if not stack[-1].unseen:
                    text(html[at : end.start() if end else len(html)])
                at = end.start() if end else len(html)
        block = Block(stack[-1])
    found.append(block)
    for b in found:
        b.text = " ".join("".join(b.parts).split())
    return [b for b in found if b.text]


def _decide(block: Block) -> bool | None:
    """The first pass: whether a block is text, or None where its own make-up does not tell."""
    if block.linked > MAX_LINKS * len(block.text.replace(" ", "")):
        return None if block.section.article and block.section.name in PROSE else False
    words = _LETTERS.findall(block.text.lower())
    if len(words) >= TEXT_WORDS and sum(map(STOP_WORDS.__contains__, words)) >= TEXT_STOP_WORDS * len(words):
        return True
    return None


def _label(found: list[Block]) -> list[bool]:
    """Both passes: whether each block is text.  Blocks are all text where none can be decided."""
    decided = [_decide(b) for b in found]
    last, before, after = None, [], []
    for i, label in enumerate(decided):
        last = i if label is not None else last
        before.append(last)
    last = None
    for i in reversed(range(len(found))):
        last = i if decided[i] is not None else last
        after.append(last)
    labels = []
    for i, (b, j, k) in enumerate(zip(found, before, reversed(after))):
        if re.fullmatch("h[1-6]", b.section.name) and k is not None:
            j = k
        near = [(abs(i - n), not decided[n]) for n in (j, k) if n is not None]
        labels.append(not min(near)[1] if near else True)
    return labels


def main_text(html: str | None) -> str:
    """The article of a page: its text blocks in page order, joined by one space.

    Character references are decoded, and white space inside a block counts as one space.  A page that marks its article (an
    ``article`` or ``main`` element, or a class or id that says so) has no text outside of it.  NULL, empty and text-free pages give an empty text.
    """
    # What surrounds an article says nothing about the blocks in it.
    found = [b for b in blocks(html or "") if not b.section.around]
    found = [b for b in found if b.section.article] or found
    return " ".join(b.text for b, is_text in zip(found, _label(found)) if is_text)


@F.pandas_udf(StringType())
def extract_text(html: pd.Series) -> pd.Series:
    """Column form of ``main_text``."""
    return html.map(main_text)
