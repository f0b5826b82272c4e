"""Main text of web pages by two passes over their blocks.

The first pass judges each block by its length, its share of link text and its share of
stop words; in an article element half of what is asked elsewhere will do. Blocks that this
leaves open take the label of the nearest decided neighbours in a second pass.
"""

from __future__ import annotations

import re
from bisect import bisect
from collections import Counter
from collections.abc import Iterable, Iterator
from html import unescape
from typing import NamedTuple

from pyspark.sql import DataFrame

from quarry.llm.tables import map_rows

#: Common short words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    """a an and are as at be by for from he in is it of on or that the they this to was were which with you not have has but
    als auch auf das dem den der des die ein eine einen er es für im ist mit nicht sich sie sind und von war werden wird zu zur
    au aux avec ce ces dans de des du elle en est et il la le les ne nous pas par pour que qui sa se son sur une un vous
    al como con del el ella en es esta este fue la las lo los más no o para pero por que se son su sus un una y""".split()
)

MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    |<(script|style|noscript|template|svg|math|iframe|object|textarea|select|button)\b[^>]*>.*?(?:</\1\s*>|\Z)
    |<(/?)([a-z][a-z0-9:-]*)((?:"[^"]*"|'[^']*'|[^>"'])*+)>
    |</?[a-z][^>]*>|<[!?/][^>]*>""",
    re.S | re.I | re.X,
)
#: The same, but a tag ends at the first ">", even between quotes.
PLAIN_MARKUP = re.compile(MARKUP.pattern.replace("""(?:"[^"]*"|'[^']*'|[^>"'])*+""", "[^>]*"), re.S | re.I | re.X)
UNFINISHED = re.compile("<[a-z!?/]", re.I)
BROKEN_TAGS = 8  # tags with an open quote after which a page's quotes are no longer heeded
ATTRIBUTE = re.compile(r"""(?:^|\s)(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)

INLINE = frozenset(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label map mark picture q ruby rp rt s
    samp small source span strike strong sub sup time tt u var video audio wbr""".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose end tag may be missing; they never hold other blocks' context.
LOOSE = frozenset("p li dt dd tr td th thead tbody tfoot option h1 h2 h3 h4 h5 h6".split())
BOILERPLATE = frozenset("head nav header footer aside form menu dialog".split())
ARTICLE = frozenset(("article", "main"))
#: Whole names in class, id and role, with - for _, of page parts that are not the article.
PART_NAMES = frozenset(
    """ad ads advert adverts advertisement advertisements advertising adsense ad-banner ad-box ad-container ad-slot ad-wrapper
    alert banner breadcrumb breadcrumbs byline comment comments comment-body comment-form comment-list commentlist comment-respond
    comments-area comments-list comments-section complementary consent contentinfo cookie cookies cookie-banner cookie-bar
    cookie-consent cookie-notice disqus disqus-thread footer footer-links footer-nav gdpr header login login-form main-menu
    main-nav main-navigation masthead menu menu-bar mobile-menu modal nav nav-bar nav-links nav-menu navbar navigation newsletter
    newsletter-signup notice notices pager page-footer pagination popup post-navigation promo promos promotion promotions
    recommendation recommendations recommended related related-articles related-links related-posts replies reply respond search
    search-bar search-box search-form share share-buttons share-links sharing sidebar sidebar-widget signup site-footer site-header
    site-nav site-navigation social social-icons social-links social-media social-share sponsor sponsored sponsors subscribe
    toolbar top-bar top-nav widget widgets widget-area""".split()
)


class Block(NamedTuple):
    text: str
    links: float  # share of the characters inside links
    part: str  # "article", "boilerplate" or "" where the markup says nothing


def _part(tag: str, attributes: str, outer: str) -> str:
    """The part that an element makes of its content, given the part it lies in.

    A "wrapper" is boilerplate by its name only, so an article element inside is judged
    afresh. In an article, where further article elements are comments, names are final.
    """
    if outer == "boilerplate" or tag in ("html", "body"):
        return outer
    if tag in BOILERPLATE and not (tag == "header" and outer == "article") or HIDDEN.search(attributes):
        return "boilerplate"
    if outer == "wrapper" and tag not in ARTICLE:
        return outer
    names = " ".join(value.strip("\"'") for _, value in ATTRIBUTE.findall(attributes)) if attributes else ""
    if names and not PART_NAMES.isdisjoint(names.lower().replace("_", "-").split()):
        return "boilerplate" if outer == "article" else "wrapper"
    return "article" if tag in ARTICLE else outer


def _markup(html: str) -> Iterator[re.Match]:
    """Tags, comments and elements without text, in time proportional to the length of any page.

    Looking for the end of a tag with an open quote can take the whole rest of the page, so
    after ``BROKEN_TAGS`` of them quotes don't count.
    """
    pattern, at, broken = MARKUP, 0, 0
    while match := pattern.search(html, at):
        yield match
        at = match.end()
        if match.lastindex is None and html[match.start() + 1] not in "!?":
            broken += 1
            if broken == BROKEN_TAGS:
                pattern = PLAIN_MARKUP


def page_blocks(html: str) -> list[Block]:
    """The non-empty text blocks of a page in order, white space collapsed.

    A tag that the end of the page cuts off is dropped with all that follows, as in browsers.
    """
    if cut := UNFINISHED.search(html, html.rfind(">") + 1):
        html = html[: cut.start()]
    blocks: list[Block] = []
    pieces: list[str] = []
    linked: list[str] = []
    stack: list[tuple[str, str]] = [("", "")]  # open elements with the part they lie in
    opened: Counter[str] = Counter()  # how often each tag is on the stack
    loose_part, in_link, at = "", False, 0

    def flush() -> None:
        nonlocal in_link
        text = " ".join("".join(pieces).split())
        if text:
            link_text = " ".join("".join(linked).split())
            part = loose_part or stack[-1][1]
            blocks.append(Block(text, len(link_text) / len(text), "boilerplate" if part == "wrapper" else part))
        pieces.clear()
        linked.clear()
        in_link = False

    def add(raw: str) -> None:
        text = unescape(raw)
        pieces.append(text)
        if in_link:
            linked.append(text)

    for m in _markup(html):
        if m.start() > at:
            add(html[at : m.start()])
        at = m.end()
        tag, closing = (m[3] or "").lower(), m[2] == "/"
        if not tag:
            continue
        if tag == "a":
            in_link = not closing
        elif tag == "br":
            add(" ")
        elif tag not in INLINE:
            flush()
            loose_part = ""
            if tag in VOID:
                continue
            if closing:
                while opened[tag]:
                    last = stack.pop()[0]
                    opened[last] -= 1
                    if last == tag:
                        break
                continue
            if tag == "body":
                stack = [("", "")]
                opened.clear()
            part = _part(tag, m[4], stack[-1][1])
            if tag in LOOSE:
                loose_part = part
            else:
                stack.append((tag, part))
                opened[tag] += 1
    if at < len(html):
        add(html[at:])
    flush()
    return blocks


def classify_blocks(blocks: list[Block], short: int = 70, most_links: float = 0.5, least_stop_words: float = 0.2) -> list[bool]:
    """Whether each block belongs to the main text.

    Open blocks of an article element only heed the decided ones in such elements, if there
    are any, and never what the markup rules out. Where no block is surely text, all open ones
    are, or else what stands in article elements.
    """
    labels: list[bool | None] = []
    for b in blocks:
        asked = 0.5 if b.part == "article" else 1.0
        if b.part == "boilerplate" or b.links > 1 - asked * (1 - most_links):
            labels.append(False)
        elif len(b.text) < asked * short:
            labels.append(None)
        else:
            words = b.text.lower().split()
            labels.append(sum(w in STOP_WORDS for w in words) >= asked * least_stop_words * len(words) or None)
    if True not in labels:
        return [label is None if None in labels else b.part == "article" for b, label in zip(blocks, labels, strict=True)]
    everywhere = [i for i, label in enumerate(labels) if label is not None]
    in_articles = [i for i in everywhere if blocks[i].part == "article"] or [i for i in everywhere if blocks[i].part != "boilerplate"]
    out = []
    for i, label in enumerate(labels):
        if label is None:
            decided = in_articles if blocks[i].part == "article" else everywhere
            k = bisect(decided, i)
            near = decided[max(0, k - 1) : k + 1]
            closest = min(abs(j - i) for j in near)
            label = any(labels[j] for j in near if abs(j - i) == closest)
        out.append(bool(label))
    return out


def main_text(html: str | None) -> str:
    blocks = page_blocks(html or "")
    return "\n".join(b.text for b, keep in zip(blocks, classify_blocks(blocks), strict=True) if keep)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` (code points) for every page.

    Blocks are joined by one line break. Null, empty and text-free pages give an empty text;
    repeated rows are repeated; columns other than page_id, url and html are ignored.
    """

    def extract(rows: Iterator[tuple]) -> Iterable[tuple]:
        for page_id, url, html in rows:
            text = main_text(html)
            yield page_id, url, text, len(text)

    return map_rows(pages.select("page_id", "url", "html"), extract, "page_id long, url string, text string, n_chars long")
