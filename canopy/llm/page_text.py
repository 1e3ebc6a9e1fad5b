"""Main text of web pages, by a style tree per site.

The pages of a host are merged into one tree of styles: a node is a path of tags with their class,
id and role names. A node's content matters by the entropy of its texts over the host's pages, less the
share that is link text: menus and legal lines repeat from page to page, articles do not. Names tell the
rest: blocks inside an ``article`` are kept, those inside a ``nav`` or an ``ad`` are not, even if their texts
vary. Such a name says nothing where the element holds most of the page's main text, as in
``<body class="has-sidebar">`` or a form around the whole page.

The tree is built from counts per node and text, so a host with most of the pages is as many rows
to combine as it has different texts, spread over all tasks. Pages of a host with the same blocks count
once, or articles that were copied would look like menus.
"""

from __future__ import annotations

import html
import re
import unicodedata
from collections import Counter
from collections.abc import Collection, Iterator
from hashlib import blake2b
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.llm.url_filter import url_host
from canopy.operators.joins import sized_side

#: Elements that hold no text to read; those whose content is not markup; and of these, the ones that run to the page's end if left open.
SILENT_TAGS = frozenset("script style template noscript title svg math canvas iframe object textarea select datalist option button".split())
RAW_TAGS = frozenset("script style title iframe textarea".split())
CODE_TAGS = frozenset("script style".split())
#: Elements without an end tag, and the head, whose end tag may be left out and whose text is all in silent elements.
VOID_TAGS = frozenset("area base br col embed head hr img input link meta param source track wbr".split())
#: Elements that run on within a block of text.
INLINE_TAGS = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q ruby rt rp s samp "
                        "small span strike strong sub sup time tt u var br img wbr".split())
#: Elements that end an open one of their own kind when they start.
SELF_CLOSING_TAGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
#: Names of tags, classes, ids and roles around an article's text.
CONTENT_NAMES = frozenset("article main articlebody content entry story post artikel inhalt beitrag contenu contenido articulo".split())
#: Names of adverts and reader comments, which also tell as a part of longer names, such as ``comment-list``.
EXTRA_NAMES = frozenset("ad ads advert adverts advertisement advertising sponsor sponsored promo promotion newsletter cookie cookies consent comment comments "
                        "disqus werbung anzeige anzeigen kommentar kommentare publicite pub annonce annonces commentaire commentaires "
                        "publicidad anuncio anuncios comentario comentarios".split())
#: Names of what else surrounds articles. Inside one, they tell only as a whole name: a ``section-header`` is part of the text.
NOISE_NAMES = EXTRA_NAMES | frozenset(
    "nav menu menubar navigation navbar breadcrumb breadcrumbs header footer banner aside sidebar complementary contentinfo form search notice "
    "popup modal dialog subscribe share sharing social related recommended reply replies respond widget pagination pager toolbar login signup alert "
    "navigationsleiste kopfzeile seitenleiste hinweis suche barre recherche entete pied cabecera pie buscar aviso".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements nested deeper than this count as part of the one around them, as in browsers.
DEEPEST = 512
#: Elements that mark a page's main text.
MAIN_TAGS = frozenset("article main".split())
#: Blocks inside no telling name are kept from this content importance on.
KEEP_FROM = 0.3

_TAG_START = re.compile(r"<(?:(!--)|[!?]|(/?)([a-zA-Z][^\s/>]*))")
_ATTRIBUTES = re.compile(r"""(?:[^>"']|"[^"]*"|'[^']*')*+>""")
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_WORDS = re.compile(r"[^\W\d_]+")
#: A slash at the end of a start tag that is not part of an unquoted value.
_CLOSED = re.compile(r"""(?:^|["'\s]|\s[^\s"'=]+)/\s*\Z""")


class Named(NamedTuple):
    """An element with telling names; ``place`` tells those of a page apart."""

    place: int
    noise: bool
    content: bool
    main: bool


class Tag(NamedTuple):
    """A tag of a page: where it starts and ends, its name (empty for comments and declarations) and what follows the name."""

    start: int
    end: int
    closes: bool
    name: str
    attributes: str


class Tags:
    """Finds one tag after the other, in time proportional to the page's length whatever it holds."""

    def __init__(self, source: str) -> None:
        self.source, self.quotes = source, True

    def next(self, at: int) -> Tag | None:
        """The first tag from ``at`` on. Without a further ``>``, the rest is text."""
        found = _TAG_START.search(self.source, at)
        if not found:
            return None
        if found[1]:
            end = self.source.find("-->", found.end())
            return Tag(found.start(), end + 3 if end >= 0 else len(self.source), False, "", "")
        whole = _ATTRIBUTES.match(self.source, found.end()) if self.quotes else None
        self.quotes = whole is not None  # an open quote would be looked for to the page's end again and again
        end = whole.end() if whole else self.source.find(">", found.end()) + 1
        return Tag(found.start(), end, bool(found[2]), (found[3] or "").lower(), self.source[found.end():end - 1]) if end else None


def _tells_noise(tag: str, name: str, inside: bool) -> bool:
    """Whether a name says that its element is not part of an article, within which it may be."""
    words = set(_WORDS.findall(unicodedata.normalize("NFKD", name).encode("ascii", "ignore").decode()))
    if words & EXTRA_NAMES:
        return True
    return name in NOISE_NAMES and tag not in HEADINGS if inside else bool(words & NOISE_NAMES)


def _node(tag: str, attributes: str, place: int, inside: bool) -> tuple[str, tuple[Named, ...]]:
    """A style name for an element, and what its names tell, if anything; ``inside`` an element with a content name."""
    names = [n.lower() for m in _NAMES.findall(attributes) for n in "".join(m).split()]
    noise = any(_tells_noise(tag, n, inside) for n in [tag, *names])
    content = any(w in CONTENT_NAMES for n in [tag, *names] for w in _WORDS.findall(n))
    told = (Named(place, noise, content, tag in MAIN_TAGS and not noise),) if noise or content else ()
    return ".".join([tag, *sorted({re.sub(r"\d+", "", n) for n in names})]), told


def _raw_end(source: str, tag: str, at: int, closed: bool) -> int:
    """Where an element without markup inside ends whose start tag ends at ``at``: there, if it has no end tag.

    After a start tag ``closed`` by a slash, an end tag still counts if it is the next tag of that name.
    """
    either = closed or tag not in CODE_TAGS
    end = re.compile(rf"<{'(/?)' if either else '(/)'}{tag}(?=[\s/>])[^>]*>", re.I).search(source, at)
    if end:
        return end.end() if end[1] else at
    return at if either else len(source)


def page_blocks(source: str) -> list[tuple[str, tuple[Named, ...], str, int]]:
    """Blocks of text in page order: style path, elements with telling names around it, text, characters in links."""
    stack: list[tuple[str, str, tuple[Named, ...]]] = [("", "", ())]
    blocks: list[tuple[str, tuple[Named, ...], str, int]] = []
    silent: list[tuple[str, int, list]] = []  # open silent elements, with the blocks and the stack before them
    parts: list[str] = []
    linked = in_link = at = 0

    def end_block() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            blocks.append(("/".join(s[1] for s in stack[1:]), stack[-1][2], text, linked))
        parts.clear()
        linked = 0

    tags = Tags(source)
    while at < len(source):
        found = tags.next(at)
        words = source[at:found.start if found else len(source)]
        parts.append(words)
        linked += len(words.strip()) if in_link else 0
        if not found:
            break
        at, tag = found.end, found.name
        if not tag:
            continue
        if tag in INLINE_TAGS:
            in_link = (not found.closes) if tag == "a" else in_link
            if tag == "br":
                parts.append(" ")
            continue
        end_block()
        in_link = 0
        if tag in SILENT_TAGS:
            closed = _CLOSED.search(found.attributes) is not None
            if found.closes:
                places = [i for i, s in enumerate(silent) if s[0] == tag]
                if places:  # only now is it sure that the text since the start tag is inside
                    _, n, stack = silent[places[-1]]
                    del blocks[n:], silent[places[-1]:]
            elif tag in RAW_TAGS:
                at = _raw_end(source, tag, at, closed)
            elif not closed:
                silent.append((tag, len(blocks), stack[:]))
        elif found.closes:
            places = [i for i, s in enumerate(stack) if s[0] == tag]
            if places:
                del stack[places[-1]:]
                while silent and len(silent[-1][2]) > len(stack):
                    silent.pop()
        elif tag not in VOID_TAGS and len(stack) <= DEEPEST:
            if stack[-1][0] == "p" or stack[-1][0] in SELF_CLOSING_TAGS.get(tag, ()):
                stack.pop()
            around = stack[-1][2]
            name, told = _node(tag, found.attributes, at, any(x.content and not x.noise for x in around))
            if tag == "header" and around and around[-1].content:  # an article's own heading
                told = ()
            stack.append((tag, name, around + told))
    end_block()
    return blocks


def main_blocks(source: str, repeated: Collection[str]) -> list[str]:
    """The page's blocks of main text, given the style paths whose texts repeat on the site.

    The main text that decides which names to ignore is what ``MAIN_TAGS`` hold; without any, what is inside
    content names; without those, all text that varies.
    """
    blocks = page_blocks(source)
    sizes: list[int] = []
    for counts in (lambda path, around: any(x.main for x in around), lambda path, around: any(x.content and not x.noise for x in around),
                   lambda path, around: path not in repeated):
        sizes = [len(text) - linked if counts(path, around) else 0 for path, around, text, linked in blocks]
        if any(sizes):
            break
    held: Counter[Named] = Counter()
    for (_, around, _, _), size in zip(blocks, sizes):
        for x in around:
            held[x] += size
    noise = {x for x, size in held.items() if x.noise and 2 * size <= sum(sizes)}
    return [text for path, around, text, _ in blocks
            if noise.isdisjoint(around) and (path not in repeated or any(x.content for x in around))]


def _block_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for host, source in zip(batch["host"], batch["html"]):
            blocks = page_blocks(source)
            page = int.from_bytes(blake2b(repr([(path, text) for path, _, text, _ in blocks]).encode("utf-8", "replace"), digest_size=8).digest(), signed=True)
            rows += [(host, page, i, path, text, len(text), links) for i, (path, _, text, links) in enumerate(blocks)]
        yield pd.DataFrame(rows, columns=["host", "page", "place", "path", "text", "chars", "linked"])


def repeated_styles(pages: DataFrame) -> DataFrame:
    """(host, styles): the style paths of each host whose content importance is below ``KEEP_FROM``."""
    blocks = pages.select(url_host(F.col("url")).alias("host"), F.coalesce("html", F.lit("")).alias("html")).mapInPandas(
        _block_rows, "host string, page long, place int, path string, text string, chars long, linked long")
    once = blocks.withColumn("text", F.xxhash64("text")).distinct()
    texts = (once.groupBy("host", "path", "text")
             .agg(F.count("*").alias("n"), F.sum("chars").alias("chars"), F.sum("linked").alias("linked")))
    total = F.sum("n")
    entropy = F.log(total) - F.sum(F.col("n") * F.log("n")) / total
    nodes = texts.groupBy("host", "path").agg(
        F.least(F.lit(1.0), F.sum("linked") / F.sum("chars")).alias("linked"),
        F.when(total < 3, 1.0).otherwise(entropy / F.log(total)).alias("variety"))
    low = F.col("variety") * (1 - F.col("linked")) < KEEP_FROM
    return nodes.where(low).groupBy("host").agg(F.collect_list("path").alias("styles"))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` with ``text``, the page's main text, added or replaced.

    Character references are decoded, white space inside a block becomes one space, and blocks are
    joined in page order by an empty line. A null or empty page has an empty text; pages without a
    URL form one site. Unclosed and stray tags are tolerated. Pages are read twice and not shuffled
    as long as the list of repeated styles is small enough to broadcast.
    """
    def texts(html_pages: pd.Series, styles: pd.Series) -> pd.Series:
        return pd.Series([
            "\n\n".join(main_blocks(source or "", low))
            for source, low in zip(html_pages, (set(s) if s is not None else set() for s in styles))], dtype=object)

    styles = sized_side(repeated_styles(pages).withColumnRenamed("host", "_host").withColumnRenamed("styles", "_styles"))
    main_text = F.pandas_udf(texts, "string")
    return (pages.join(styles, url_host(F.col("url")) == F.col("_host"), "left")
            .withColumn("text", main_text("html", "_styles")).drop("_host", "_styles"))
