"""Main text of web pages, without what their site repeats around and within it.

Each page is cut into blocks of text. A block knows the hash of the smallest element that
holds it and says enough to be recognised. Spark counts the hashes per host, and an element
that recurs on many different pages of its host is template and goes, also from within an
article. Copies of a whole article count as one page, so they stay.
"""

from __future__ import annotations

import re
import sys
from collections import Counter
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser
from itertools import accumulate, takewhile

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.storage import RunTables

#: Elements that hold no text of the page's subject.
DROPPED = frozenset("aside button dialog footer head header iframe input menu nav noscript object script select style svg template textarea title".split())
#: Names of menus, notices, adverts and comments in class, id and role.
DROPPED_NAME = re.compile(
    r"(?:^|[\s_-])(?:ad|ads|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|copyright|disqus|footer|header|menu|modal|nav|navbar|"
    r"navigation|newsletter|notice|popup|promo|related|replies|share|sidebar|social|sponsor\w*|subscribe|widget)(?:$|[\s_-])", re.I)
#: Of these, the ones that may well be longer than the article they stand beside.
LONG_NAME = re.compile(r"(?:^|[\s_-])(?:comments?|consent|cookies?|disqus|replies)(?:$|[\s_-])", re.I)
#: Names that say what a layout has or lacks, such as has-sidebar.
LAYOUT_NAME = re.compile(r"(?:^|(?<=\s))(?:has|no|with|without)[_-]\S*", re.I)
#: Words that may stand beside those in a name and leave its meaning. Any other word, as in
#: share-price, makes it a name of content, unless most of the text is links.
BESIDE = frozenset("""area article articles bar block body bottom box btn button buttons card column container content count desktop form global group icons
    inner item items left link links list main mobile page panel post posts primary reader right row secondary section signup site slot sticky stories
    story text thread top unit user wrap wrapper""".split())
CONTENT = frozenset(("article", "main"))
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that a following start tag ends, if it is one of these.
CLOSED_BY = {"p": None, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"}}
#: For the hash of a run of blocks.
PRIME, BASE = (1 << 61) - 1, 1_000_003
#: Shorter text within an article, such as a heading or a table cell, is template only
#: together with what surrounds it.
TELLING_WORDS = 5


def name_doubt(named: str) -> tuple[int, bool]:
    """What class, id and role say against an element: 0 to 2 as in ``Element``, and whether a
    name only touches on it, as share-price does on share."""
    doubt, touched = 0, False
    for name in LAYOUT_NAME.sub("", named).split():
        if DROPPED_NAME.search(name):
            if all(len(word) < 3 or word in BESIDE or DROPPED_NAME.fullmatch(word) for word in re.findall("[^\\W\\d_]+", name.lower())):
                doubt = max(doubt, 2 if LONG_NAME.search(name) else 1)
            else:
                touched = True
    return doubt, touched


class Element:
    """An element of a page; ``doubt`` is 1 if its name or kind speaks against its text, 2 if
    the text may also be long, and 0 otherwise. One that is ``touched`` goes if it is mostly links."""

    __slots__ = ("name", "parent", "dropped", "doubt", "touched", "doubted", "sizes", "links", "in_content", "in_link", "in_paragraph", "first", "last")

    def __init__(self, name: str, parent: Element | None, dropped: bool = False, doubt: int = 0, touched: bool = False) -> None:
        self.name, self.parent, self.dropped, self.doubt, self.touched = name, parent, dropped, doubt, touched
        self.doubted = max(doubt, parent.doubted) if parent else doubt
        self.sizes = [0, 0, 0]  # characters without any doubt, without long doubtful parts, and all
        self.links = 0  # characters in links
        self.in_content = name in CONTENT or parent is not None and parent.in_content
        self.in_link = name == "a" or parent is not None and parent.in_link
        self.in_paragraph = name == "p" or parent is not None and parent.in_paragraph
        self.first, self.last = sys.maxsize, 0  # the range of its blocks

    def within(self) -> Iterator[Element]:
        """The element and those around it."""
        element = self
        while element:
            yield element
            element = element.parent


class BlockParser(HTMLParser):
    """Collects the pieces of text and the innermost element of each block of text."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Element("", None)
        self.elements = [self.root]
        self.blocks: list[tuple[list[tuple[str, Element]], Element]] = []
        self.open: list[tuple[str, Element]] = []
        self.names: Counter[str] = Counter()  # of the open elements
        self.text: list[tuple[str, Element]] = []

    def innermost(self) -> Element:
        return self.open[-1][1] if self.open else self.root

    def close_from(self, place: int) -> None:
        self.names.subtract(name for name, _ in self.open[place:])
        del self.open[place:]

    def end_block(self) -> None:
        if self.text:
            self.blocks.append((self.text, self.innermost()))
            self.text = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.end_block()
            while self.open:
                closed_by = CLOSED_BY.get(self.open[-1][0], ())
                if tag == "p" and self.open[-1][0] in INLINE and self.innermost().in_paragraph:
                    self.close_from(-1)  # a new paragraph ends what the last one left open
                elif closed_by is None or tag in closed_by:
                    self.close_from(-1)
                else:
                    break
        elif tag == "br":
            self.text.append((" ", self.innermost()))
        if tag not in VOID:
            above = self.innermost()
            named = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role"))
            dropped = (tag in DROPPED and not (tag == "header" and above.in_content)
                       or any(name == "hidden" or name == "aria-hidden" and value == "true" for name, value in attrs))
            doubt, touched = name_doubt(named) if named and tag not in ("html", "body", *CONTENT) else (0, False)
            doubt = max(doubt, int(tag == "form"))
            if (dropped or doubt) and not above.dropped and tag in INLINE:
                self.text.append((" ", above))
            element = Element(tag, above, above.dropped or dropped, doubt, touched)
            self.elements.append(element)
            self.open.append((tag, element))
            self.names[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        for i in range(len(self.open) - 1, -1, -1) if self.names[tag] else ():
            if self.open[i][0] == tag:
                self.close_from(i)
                break
            if self.open[i][0] not in INLINE and tag in INLINE:
                break  # a stray end tag doesn't close the blocks around it

    def handle_data(self, data: str) -> None:
        element = self.innermost()
        if not element.dropped:
            self.text.append((data, element))
            size = len(data.strip())
            for least in range(element.doubted, 3):
                element.sizes[least] += size
            element.links += size * element.in_link


def settle_doubts(parser: BlockParser) -> None:
    """Drop the doubtful elements, but none that holds the page's article or most of its text.

    On a page with an article, only what stands in it counts as the page's text.
    """
    for element in reversed(parser.elements[1:]):
        element.parent.sizes = [a + b for a, b in zip(element.parent.sizes, element.sizes)]
        element.parent.links += element.links
    article = max((e for e in parser.elements if e.name in CONTENT), key=lambda e: e.sizes, default=parser.root)
    around, inside, (_, short, whole) = set(article.within()), {article}, article.sizes
    for element in parser.elements[1:]:
        gone = element.parent.dropped
        if element.parent in inside:
            inside.add(element)
        if element.doubt and not gone and element not in around:
            most = 2 * element.sizes[1] > short if element.doubt == 1 else element.sizes[2] == whole
            gone = not (most and element in inside)
        elif element.touched and not gone and element not in around:
            gone = 2 * element.links > element.sizes[2]
        element.dropped |= gone


def text_hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text) >> 1


def longest(texts: Iterable[str]) -> list[str]:
    """The longest text up to each place, from none; of equally long ones the smallest."""
    return list(accumulate(texts, lambda a, b: min(a, b, key=lambda t: (-len(t), t)), initial=""))


def page_blocks(html: str) -> list[tuple[str, int, int]]:
    """(text, hash of its element, mark) of the blocks of a page that may be its main text, in order.

    An element that recurs brings all elements within it, so the hash of the smallest is
    enough. It is 0 for short text that no element within the article sets apart. The mark is
    the hash of the longest text outside the element: copies of an article agree in it, and
    pages that only share a template don't. The work grows with the page, however deep it nests.
    """
    parser = BlockParser()
    parser.feed(html)
    parser.close()
    parser.end_block()
    settle_doubts(parser)
    blocks = []
    for pieces, element in parser.blocks:
        text = " ".join("".join(piece for piece, own in pieces if not own.dropped).split())
        if text:
            blocks.append((text, element))
    content = [(text, element) for text, element in blocks if element.in_content]
    blocks, least = content or blocks, TELLING_WORDS if content else 1
    for place, (_, element) in enumerate(blocks):
        element.first, element.last = min(element.first, place), place + 1
    for element in reversed(parser.elements[1:]):
        element.parent.first, element.parent.last = min(element.parent.first, element.first), max(element.parent.last, element.last)
    texts = [text for text, _ in blocks]
    words = list(accumulate((text.count(" ") + 1 for text in texts), initial=0))
    hashes = list(accumulate(map(text_hash, texts), lambda before, own: (before * BASE + own) % PRIME, initial=0))
    before, after = longest(texts), longest(reversed(texts))[::-1]
    two_longest, found = sorted(set(texts), key=lambda t: (-len(t), t))[:2], []
    for text, element in blocks:
        own, mark = 0, ""
        if text.count(" ") + 1 >= least:
            own, mark = text_hash(f"<{element.name}>{text}"), next((t for t in two_longest if t != text), "")
        else:
            # fewer than ``least`` blocks pass through any element on their way up
            around = next((e for e in takewhile(lambda e: e.name not in CONTENT, element.within()) if words[e.last] - words[e.first] >= least), None)
            if around:
                run = (hashes[around.last] - hashes[around.first] * pow(BASE, around.last - around.first, PRIME)) % PRIME
                own, mark = text_hash(f"<{around.name}>{run}"), longest((before[around.first], after[around.last]))[-1]
        found.append((text, own, text_hash(mark)))
    return found


def extract_main_text(pages: DataFrame, least_pages: int = 10, least_share: float = 0.2, many_pages: int = 500) -> DataFrame:
    """The article text of every page (page_id, url, html), blocks joined by line ends.

    Returns page_id, url, text and n_chars. White space within a block becomes one blank.
    If a page has an article or main element with text, only text in it counts. Template
    goes from all pages: elements on at least ``least_pages`` different pages of a host that are
    ``least_share`` of its pages, or on ``many_pages``, however large the host. A null or empty page gives an empty text; pages whose url is null
    count as one host. Other columns are ignored.
    """
    def parse(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [page_blocks(html or "") for html in frame.pop("html")]
            frame["texts"] = [[text for text, _, _ in blocks] for blocks in found]
            frame["elements"] = [[element for _, element, _ in blocks] for blocks in found]
            frame["marks"] = [[mark for _, _, mark in blocks] for blocks in found]
            yield frame

    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[^/]*//([^/?#]*)", 1)), F.lit(""))
    stored = RunTables(pages.sparkSession, "html-extraction").store
    parsed = stored(
        pages.select("page_id", "url", host.alias("host"), "html")
        .mapInPandas(parse, "page_id long, url string, host string, texts array<string>, elements array<long>, marks array<long>"), "blocks")
    sizes = parsed.groupBy("host").agg(F.count("*").alias("pages"))
    # few rows a host; stored, so that Spark knows their size and exchanges the texts only if it must
    template = stored(parsed.select("host", F.inline(F.arrays_zip("elements", "marks")).alias("element", "mark")).where("element <> 0")
                      .groupBy("host", "element").agg(F.count_distinct("mark").alias("count")).where(F.col("count") >= least_pages).join(sizes, "host")
                      .where((F.col("count") >= least_share * F.col("pages")) | (F.col("count") >= many_pages))
                      .groupBy("host").agg(F.collect_set("element").alias("gone")), "template")
    text = F.array_join(F.expr("""transform(filter(arrays_zip(texts, elements),
        b -> gone is null or not array_contains(gone, b.elements)), b -> b.texts)"""), "\n")
    return (parsed.join(template, "host", "left").withColumn("text", text)
            .select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars")))
