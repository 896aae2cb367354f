"""Main text of web pages, without what a site repeats on its pages.

Templates are found by counting: the subtrees of each page's elements are hashed, the
hashes counted per host, and subtrees that recur across many pages of the host are deleted.
Pages may be copies of each other, so pages with equal text count once, and a subtree that holds an
article is never deleted. Elements
whose tag or class says that they are menus, notices, adverts, forms or comments go as well. Adverts and comments
differ from page to page, so counting can't confirm them; but names don't count for
what holds the article, for headings and paragraphs, or where they would take all text of an article.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.llm.staging import only, split_rows, staged

# Elements whose content is never text of the page.
HIDDEN = frozenset("script style noscript template iframe object svg canvas select button textarea title head "
                   "audio video map math datalist".split())
# Elements around the article, by tag, role or class.
AROUND = frozenset("nav footer aside menu dialog".split())
AROUND_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert form menu".split())
# Names such as has-sidebar tell of a layout, not of the element itself.
AROUND_CLASS = re.compile(
    r"(?:^|[\s_-])(?<!\bhas[_-])(?<!\bwith[_-])(?<!\bno[_-])(?<!\bwithout[_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|notice|popup|modal|overlay|"
    r"sidebar|side-?bar|widget|menu|nav(?:bar|igation)?|breadcrumbs?|footer|masthead|site-?header|comments?|disqus|"
    r"respond|replies|share|sharing|social|newsletter|subscribe|signup|login|related(?![_-]works?\b)|recommend\w*|pagination|pager|"
    r"toolbar|skip-?link)(?:$|[\s_\d-])", re.I)
# In an article such a name counts only if all its words do: share-buttons does, share-prices and notice-period don't.
NAME_WORDS = frozenset("ad ads article area banner bar block body bottom box btn button buttons card class comment comments "
                       "consent container content cookie cookies count cta disqus floating footer form gdpr group header icon icons "
                       "inline inner item items js left link links list login main menu modal nav navigation newsletter notice "
                       "overlay page pager pagination panel popup post posts promo recommend recommended related replies respond "
                       "right row section share sharing sidebar signup site slot social sponsor sponsored story sticky subscribe "
                       "thread toolbar top unit widget wrap wrapper".split())
BLOCKS = frozenset("address article aside blockquote body dd details div dl dt fieldset figcaption figure footer form h1 h2 "
                   "h3 h4 h5 h6 header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul "
                   "caption".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Opening one of the keys ends an open element of its values, up to the nearest container.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}, "option": {"option"}}
_CONTAINERS = frozenset("article aside body div footer form header html main nav ol section table td th ul".split())
_MAIN = frozenset(("article", "main"))
# In an article, a notice of the site is on this share of its pages at least, and recurs on so many hosts at most. Other
# recurring lines, such as licenses and set phrases, are text.
SITE_WIDE = 0.5
NOTICE_HOSTS = 5
# Elements in an article that may be a notice of the site. Headings, list items and cells may recur in different articles.
_NOTICES = frozenset("address aside blockquote details div dl fieldset figure footer form header ol p pre section table ul".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE = _HEADINGS | {"p"}

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|textarea|title|noscript|template|iframe)\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*+>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<[!?/][^>]*>", re.S | re.I)
_ATTRIBUTE = re.compile(r"""\b(class|id|role|hidden|aria-hidden)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""", re.I)


def _is_around(tag: str, attributes: str, inside: bool) -> bool:
    """Whether an element is no part of the article by its tag, its role or as it is hidden."""
    if tag in HIDDEN or tag in AROUND or (tag == "header" and not inside):
        return True
    if not attributes or tag in ("html", "body", "article", "main"):
        return False
    for name, value in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), value.strip("\"'").lower()
        if name == "hidden" or (name == "aria-hidden" and value == "true") or (name == "role" and value in AROUND_ROLES):
            return True
    return False


def _is_named(tag: str, attributes: str, inside: bool) -> bool:
    """Whether an element's name says that it is no part of the article.

    Sections of an article often have their heading as id, so an id of several words says nothing there.
    """
    if tag == "form":
        return True
    if not attributes or tag in _PROSE or tag in ("html", "body", "article", "main"):
        return False
    for name, value in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), value.strip("\"'")
        if name == "id" and inside and tag == "section" and re.search("[_-]", value):
            continue
        if name in ("class", "id") and any(
                AROUND_CLASS.search(word) and (not inside or NAME_WORDS.issuperset(re.findall("[a-z]+", word.lower())))
                for word in value.split()):
            return True
    return False


def read_page(source: str) -> list[tuple[str, bool, list[int]]]:
    """The text blocks of a page.

    Each block has its text, whether it is in the article, and the hashes of the subtrees around it,
    without those that hold an article; the hashes are odd in the article and even outside. Blocks of menus, notices and the like are left out. Elements left
    open end with their parents.
    """
    blocks: list[tuple[str, bool, list[list]]] = []
    subtrees: list[int | None] = []  # None for those that hold an article
    stack: list[list] = []  # tag, start, around, in the article, number of the subtree, named as no part of the article
    articles, marked = 0, False  # marked: an article, main or h1 element was seen
    words: list[str] = []

    def flush() -> None:
        text = " ".join(html.unescape("".join(words)).split())
        words.clear()
        if text:
            blocks.append((text, bool(stack) and stack[-1][3], list(stack)))

    def close(end: int) -> None:
        tag, start, _, inside, number, _ = stack.pop()
        if number is not None and subtrees[number] is not None:
            subtrees[number] = (xxhash.xxh64_intdigest(source[start:end]) - 2**63) & ~1 | inside

    at = 0
    for m in _TOKEN.finditer(source):
        around = bool(stack) and stack[-1][2]
        if m.start() > at and not around:
            words.append(source[at:m.start()])
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag:
            continue
        if m[2]:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
            if depth is None:
                continue
            if any(e[0] in BLOCKS for e in stack[depth:]):
                flush()
            while len(stack) > depth:
                close(m.end() if len(stack) == depth + 1 else m.start())
            continue
        if tag in BLOCKS:
            flush()
        elif tag == "br":
            words.append(" ")
        if tag in VOID:
            continue
        ended = ENDS.get(tag, {"p"} if tag in BLOCKS else ())
        for i in range(len(stack) - 1, -1, -1):
            if stack[i][0] in ended:
                while len(stack) > i:
                    close(m.start())
                break
            if stack[i][0] in _CONTAINERS:
                break
        inside = tag in _MAIN or (bool(stack) and stack[-1][3])
        around = (bool(stack) and stack[-1][2]) or _is_around(tag, m[4], inside)
        if tag in _MAIN:
            for element in stack:
                if element[4] is not None:
                    subtrees[element[4]] = None
        # Later articles may be comments or teasers, which the names around them tell.
        if tag in ("main", "h1") or (tag == "article" and not articles):
            marked = True
            for element in stack:
                element[5] = False
        articles += tag == "article" and not around
        named = _is_named(tag, m[4], inside) and not any(e[0] in _PROSE for e in stack)
        number = None
        if tag in (_NOTICES if inside else BLOCKS) and tag not in ("html", "body"):
            number = len(subtrees)
            subtrees.append(0)
        stack.append([tag, m.start(), around, inside, number, named])
    if at < len(source) and not (stack and stack[-1][2]):
        words.append(source[at:])
    flush()
    while stack:
        close(len(source))
    # Where nothing marks the article, an element with most of the page's text is its layout, whatever its name.
    total = sum(len(text) for text, _, _ in blocks)
    held: dict[int, int] = {}
    for text, _, elements in blocks if not marked else ():
        for element in elements:
            if element[5]:
                held[id(element)] = held.get(id(element), 0) + len(text)
                element[5] = 2 * held[id(element)] <= total
    kept = [b for b in blocks if not any(e[5] for e in b[2])]
    if any(b[1] for b in blocks) and not any(b[1] and not any(e[0] in _HEADINGS for e in b[2]) for b in kept):
        kept = [b for b in blocks if b[1] or not any(e[5] for e in b[2])]
    return [(text, inside, [subtrees[e[4]] for e in elements if e[4] is not None and subtrees[e[4]] is not None])
            for text, inside, elements in kept]


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (page_id, url, html) to blocks, the hashes of all subtrees with text, and a hash of the text."""
    block = pa.list_(pa.struct([("text", pa.string()), ("inside", pa.bool_()), ("around", pa.list_(pa.int64()))]))
    for batch in batches:
        for part in (batch.slice(i, 500) for i in range(0, len(batch), 500)):
            blocks, subtrees, contents = [], [], []
            for source in part["html"]:
                found = read_page(source.as_py() or "")
                subtrees.append(list({h for _, _, chain in found for h in chain}))
                if 2 * sum(len(b[0]) for b in found if b[1]) >= sum(len(b[0]) for b in found):
                    found = [b for b in found if b[1]]
                blocks.append([{"text": text, "inside": inside, "around": chain} for text, inside, chain in found])
                contents.append(xxhash.xxh64_intdigest("\n".join(b[0] for b in found)) - 2**63)
            yield pa.RecordBatch.from_arrays(
                [part["page_id"], part["url"], pa.array(blocks, block), pa.array(subtrees, pa.list_(pa.int64())),
                 pa.array(contents, pa.int64())],
                names=["page_id", "url", "blocks", "subtrees", "content"])


def host_of(url: Column) -> Column:
    """The host of a URL in lower case; empty where there is none."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1))


def _without(blocks: Column, deleted: Column) -> Column:
    """The blocks outside the ``deleted`` subtrees.

    If more than three quarters of an article's blocks recur, its pages are copies with small changes, and it stays whole.
    """
    inside = F.filter(blocks, lambda b: b["inside"])
    recurring = F.filter(inside, lambda b: F.arrays_overlap(b["around"], deleted))
    return F.when(4 * F.size(recurring) > 3 * F.size(inside), F.filter(
        blocks, lambda b: b["inside"] | ~F.arrays_overlap(b["around"], deleted))
    ).otherwise(F.filter(blocks, lambda b: ~F.arrays_overlap(b["around"], deleted)))


def _main_text(blocks: Column) -> Column:
    """The text of the article, or of all blocks if most of it is outside, as where articles are teasers."""
    def length(of: Column) -> Column:
        return F.aggregate(of, F.lit(0), lambda total, b: total + F.length(b["text"]))

    inside = F.filter(blocks, lambda b: b["inside"])
    main = F.when(F.exists(blocks, lambda b: ~b["inside"]) & (2 * length(inside) < length(blocks)), blocks).otherwise(inside)
    return F.array_join(F.transform(main, lambda b: b["text"]), "\n\n")


def extract_text(pages: DataFrame, least_pages: int = 5, least_share: float = 0.2) -> DataFrame:
    """The main text of every row of ``pages`` (page_id, url, html): page_id, url, text.

    A subtree is part of the site's template if it recurs on at least ``least_pages`` pages and
    ``least_share`` of all pages of its host; in an article, also by ``SITE_WIDE`` and ``NOTICE_HOSTS``. Text blocks are joined by an empty line, each with its white space turned
    into single spaces. NULL and empty pages give an empty text; pages of a host with equal text count as one page; a URL
    without a host counts to one common host.
    """
    read = staged(only(pages, "page_id", "url", "html").mapInArrow(
        _read, "page_id long, url string, blocks array<struct<text: string, inside: boolean, around: array<long>>>, subtrees array<long>, "
        "content long")
        .withColumn("row", F.monotonically_increasing_id()).withColumn("host", F.xxhash64(host_of(F.col("url")))), "pages")
    sizes = read.groupBy("host").agg(F.count_distinct("content").alias("pages"))
    counts = (read.select("host", "content", F.explode("subtrees").alias("subtree")).groupBy("host", "subtree")
              .agg(F.count_distinct("content").alias("n")).where(F.col("n") >= least_pages))
    counts = staged(counts, "recurring")
    hosts = counts.groupBy("subtree").agg(F.count("*").alias("hosts"))
    in_article = F.col("subtree").bitwiseAND(F.lit(1)) == 1
    template = staged(counts.join(sizes, "host").join(hosts, "subtree").where(
        (F.col("n") >= least_share * F.col("pages"))
        & (~in_article | ((F.col("n") >= SITE_WIDE * F.col("pages")) & (F.col("hosts") <= NOTICE_HOSTS))))
        .select("host", "subtree"), "template")
    around = F.array_distinct(F.flatten(F.transform("blocks", lambda b: b["around"])))
    deleted = staged(read.select("row", "host", F.explode(around).alias("subtree")).join(template, ["host", "subtree"])
                     .groupBy("row").agg(F.collect_list("subtree").alias("deleted")), "deleted")
    # Only pages that may lose something are shuffled.
    judged, plain = split_rows(read, deleted, "row")
    judged = judged.join(deleted, "row", "left").withColumn("blocks", F.when(
        F.col("deleted").isNull(), F.col("blocks")).otherwise(_without(F.col("blocks"), F.col("deleted"))))
    text = _main_text(F.col("blocks")).alias("text")
    return plain.select("page_id", "url", text).unionByName(judged.select("page_id", "url", text))
