"""Extract the main text of web pages with wrappers learned per host.

Every page becomes a tree of block elements. The trees of one host are aligned
with each other, and where they disagree the wrapper is generalised: an element
that occurs several times, or in another order, becomes part of a repeated
group, an element that some pages lack becomes optional, and text that differs
becomes a slot. The result is a regular expression without unions, kept as a
tree. Text that all pages have in the same place is part of the template, not of
the article, and so are repeated groups of nothing but links outside an article.
Elements and names that mark menus, footers, comments and the like are left out.

Wrappers are learned from all pages: each task aligns its own pages, and the
partial wrappers of a host are merged in two steps.

Odd rows: a null or empty page has an empty text; a page without a readable host
belongs to the host ''; repeated rows and copies of a page give repeated results
and teach the wrapper nothing new; an empty table gives an empty result. Extra
columns are ignored.
"""

from __future__ import annotations

import pickle
import re
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import lru_cache
from hashlib import blake2b
from html import unescape
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableprep.llm.common import ship_package, small_batches, table
from tableprep.session import materialize

#: Hosts whose wrappers a task holds before it passes them on.
HOSTS = 2000
#: Keys over which the pages and partial wrappers of one host are dealt.
DEALS = 16
#: Elements nested deeper than this belong to the element at this depth.
DEPTH = 150
#: Shared text of more words than this that is most of a page is an article with copies, not a template.
COPIED_WORDS = 60

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|select|svg|iframe)\b.*?(?:</\1\s*>|\Z)|<[!?][^>]*>"
    r"""|<(/?[a-z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|[^<]+|<""", re.S | re.I)
NAMES = re.compile(r"""(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
VOID = set("area base br col embed hr img input link meta source track wbr".split())
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong "
             "sub sup time tt u var wbr".split())
# Elements that close an open element of the same group when they begin.
SIBLINGS = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
            "th": {"td", "th"}, "option": {"option"}}
# Elements that are never part of an article, and names of classes, ids and roles that mark the same.
FURNITURE = set("head title nav header footer aside form menu button dialog".split())
FURNITURE_NAMES = re.compile(
    r"(?<![a-z])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|disqus|footer|header|menu|"
    r"modal|nav|navbar|navigation|newsletter|notice|popup|promo|related|replies|search|share|sharing|sidebar|social|sponsor\w*|subscribe|"
    r"toolbar|widget)(?![a-z])", re.I)
# Names such as with-sidebar describe the page around an element.
LAYOUT_NAMES = re.compile(r"(?:with|without|has|no|is|show|hide)[-_]", re.I)
COMMENT_NAMES = {"comment", "comments", "reply"}
MAIN = {"article", "main"}


@lru_cache(maxsize=20_000)
def _kind(tag: str, attributes: str) -> str:
    """An element's name, with a ! if it looks like page furniture."""
    names = [name for m in NAMES.finditer(attributes) for name in m[1].strip("\"'").split()]
    if tag in MAIN:
        marked = any(name.lower() in COMMENT_NAMES for name in names)
    else:
        marked = tag in FURNITURE or tag not in ("html", "body") and any(
            FURNITURE_NAMES.search(name) and not LAYOUT_NAMES.match(name) for name in names)
    return tag + "!" * marked


def parse(html: str) -> list:
    """The page as [kind, child, ...] block elements; a child (text, linked) is a
    piece of text. Open elements are closed where browsers close them."""
    root: list = ["html"]
    # Per open element: its name, the block element around its text, the list that takes the text, whether it is in a link.
    path = [("html", root, root, False)]
    article = False
    for m in TOKEN.finditer(html):
        tag = m[2]
        if tag is None:
            if m[1] is None and m[0][:2] not in ("<!", "<?"):
                path[-1][2].append((m[0], path[-1][3]))
            continue
        tag = tag.lower()
        name = tag.lstrip("/")
        if tag[0] == "/":
            at = next((i for i in range(len(path) - 1, 0, -1) if path[i][0] == name), 0)
            if at:
                del path[at:]
            continue
        kind = _kind(name, m[3])
        if name in INLINE:
            _, block, text, linked = path[-1]
            if name == "br":
                text.append((" ", linked))
            opened = name, block, [] if kind[-1] == "!" else text, linked or name == "a"
        else:
            closes = SIBLINGS.get(name, {"p"})
            for i in range(len(path) - 1, 0, -1):
                if path[i][0] in closes:
                    del path[i:]
                    break
                if path[i][0] not in INLINE:
                    break
            around = [open_[0] for open_ in path]
            if kind in MAIN and not article and not {"nav", "aside", "footer"} & set(around):
                # What holds the article isn't furniture, whatever its name.
                article = True
                for open_ in path:
                    open_[1][0] = open_[1][0].rstrip("!")
            elif name == "h1" and around[-1] == "header" and MAIN & set(around):
                path[-1][1][0] = "header"
            parent = path[-1][1]
            element = [kind] if len(path) < DEPTH else parent
            if element is not parent:
                parent.append(element)
            opened = name, element, element, path[-1][3]
        if name not in VOID and not m[3].endswith("/"):
            path.append(opened)
    return _with_blocks(root)


def _with_blocks(element: list) -> list:
    """The same element with its pieces of text joined to blocks (text, linked, digest)."""
    children: list = []
    for is_text, items in groupby(element[1:], lambda child: isinstance(child, tuple)):
        if not is_text:
            children += map(_with_blocks, items)
            continue
        pieces = list(items)
        if text := " ".join(unescape("".join(piece for piece, _ in pieces)).split()):
            linked = all(in_link for piece, in_link in pieces if piece.strip())
            digest = int.from_bytes(blake2b(text.encode("utf-8", "replace"), digest_size=7).digest())
            children.append((text, linked, digest))
    return [element[0], *children]


def fold(element: list) -> dict:
    """The wrapper of one element of one page.

    ``fixed`` holds the digests of texts that every page has here, ``closing`` of
    those in the last element of a repeated group, ``low`` and
    ``high`` tell whether all pages have the same text below, ``links`` whether
    all of it is links. ``parts`` has one wrapper per kind of child element.
    """
    part = {"optional": False, "repeated": False, "links": True, "fixed": set(), "closing": set(), "low": 0, "parts": {}}
    for child in element[1:]:
        if isinstance(child, tuple):
            part["fixed"].add(child[2])
            part["closing"].add(child[2])
            part["low"] += child[2]
            part["links"] &= child[1]
        elif child[0][-1] != "!":
            own = fold(child)
            part["low"] += own["low"]
            part["links"] &= own["links"]
            if known := part["parts"].get(child[0]):
                _repeat(known, own)
            else:
                part["parts"][child[0]] = own
    part["high"] = part["low"]
    return part


def _repeat(one: dict, two: dict) -> None:
    """Take another element of the same page into a repeated group."""
    one["repeated"] = True
    one["links"] &= two["links"]
    one["fixed"] |= two["fixed"]
    one["closing"] = two["closing"]
    one["low"] += two["low"]
    one["high"] = one["low"]
    for kind, part in two["parts"].items():
        if kind in one["parts"]:
            _repeat(one["parts"][kind], part)
        else:
            one["parts"][kind] = part


def align(one: dict, two: dict) -> dict:
    """The wrapper that fits whatever either of two wrappers fits (``one``, changed)."""
    one["optional"] |= two["optional"]
    one["repeated"] |= two["repeated"]
    one["links"] &= two["links"]
    one["fixed"], one["closing"] = one["fixed"] & two["fixed"], one["closing"] & two["closing"]
    one["low"], one["high"] = min(one["low"], two["low"]), max(one["high"], two["high"])
    a, b = one["parts"], two["parts"]
    first, second = list(a), list(b)
    if first == second:
        for kind in first:
            align(a[kind], b[kind])
        return one
    parts: dict = {}
    for what, i, j, k, m in SequenceMatcher(None, first, second, autojunk=False).get_opcodes():
        for kind in first[i:j] if what == "equal" else first[i:j] + second[k:m]:
            if kind in parts:
                continue
            if kind in a and kind in b:
                parts[kind] = align(a[kind], b[kind])
                parts[kind]["repeated"] |= what != "equal"
            else:
                parts[kind] = a.get(kind) or b[kind]
                parts[kind]["optional"] = True
    one["parts"] = parts
    return one


def without_slots(part: dict, several: bool) -> dict:
    """What reading a page needs of a wrapper. Texts of a single page, of copies of
    one page, or of an element that some pages lack are no template."""
    several = several and not part["optional"]
    return part | {"fixed": part["fixed"] if several else set(), "closing": part["closing"] if several else set(),
                   "parts": {kind: without_slots(own, several or kind in MAIN) for kind, own in part["parts"].items()}}


def _has_article(element: list) -> bool:
    return any(child[0] in MAIN or _has_article(child) for child in element[1:] if isinstance(child, list) and child[0][-1] != "!")


def read(page: list, wrapper: dict) -> str:
    """The article's text, a line per block: what the page has in its article, or
    anywhere if it has none, without the texts of the wrapper's template."""
    article = _has_article(page)
    blocks: list[tuple[str, bool]] = []

    def visit(element: list, part: dict | None, inside: bool, judged: bool) -> None:
        for child in element[1:]:
            if isinstance(child, tuple):
                if inside or not article:
                    # An article may open with the same words on all pages; a notice stands alone or closes it.
                    template = part["closing" if inside else "fixed"] if judged and part else ()
                    blocks.append((child[0], child[2] in template))
            elif child[0][-1] != "!":
                own = part["parts"].get(child[0]) if part else None
                if own and not article and own["repeated"] and own["links"]:
                    continue
                if child[0] in MAIN and not inside:
                    # Articles that are all the same have no template of their own.
                    visit(child, own, True, bool(own) and own["low"] != own["high"])
                else:
                    # What only some pages have is no template, and an article keeps its title.
                    visit(child, own, inside, judged and bool(own) and not own["optional"] and not (inside and child[0] == "h1"))

    visit(page, wrapper, False, True)
    shared = [text for text, fixed in blocks if fixed]
    copied = (sum(len(text.split()) for text in shared) > COPIED_WORDS
              and 2 * sum(map(len, shared)) > sum(len(text) for text, _ in blocks))
    return "\n".join(text for text, fixed in blocks if copied or not fixed)


def learn_wrappers(pages: DataFrame) -> DataFrame:
    """(host, wrapper) from all pages (host, html), the wrapper pickled."""
    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, dict] = {}

        def partial() -> pa.RecordBatch:
            return pa.record_batch([pa.array(known, pa.string()), pa.array(map(pickle.dumps, known.values()), pa.binary())],
                                   names=["host", "wrapper"])

        for batch in small_batches(batches):
            for host, html in zip(*(column.to_pylist() for column in batch.columns)):
                page = fold(parse(html))
                known[host] = align(known[host], page) if host in known else page
            if len(known) > HOSTS:
                yield partial()
                known.clear()
        yield partial()

    def merge(last: bool):
        def merged(key: tuple, rows: pa.Table) -> pa.Table:
            wrapper = None
            for own in rows["wrapper"]:
                own = pickle.loads(own.as_py())
                wrapper = align(wrapper, own) if wrapper else own
            return pa.table({"host": [key[0].as_py()], "wrapper": [pickle.dumps(without_slots(wrapper, wrapper["low"] != wrapper["high"]) if last else wrapper)]})
        return merged

    partial = pages.where("html is not null").select("host", "html").mapInArrow(learn, "host string, wrapper binary")
    dealt = partial.withColumn("deal", F.pmod(F.xxhash64("wrapper"), F.lit(DEALS)))
    dealt = dealt.groupBy("host", "deal").applyInArrow(merge(False), "host string, wrapper binary")
    return dealt.groupBy("host").applyInArrow(merge(True), "host string, wrapper binary")


def extract_text(pages: DataFrame, id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """(id, url, text): the main text of every page."""
    ship_package(pages.sparkSession)
    host = F.lower(F.coalesce(F.regexp_extract(pages[url], r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1), F.lit("")))
    rows = pages.select(pages[id].alias("id"), pages[url].alias("url"), pages[html].alias("html"), host.alias("host"))
    wrappers = materialize(learn_wrappers(rows), "wrappers")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        load = lru_cache(maxsize=1000)(pickle.loads)
        for batch in small_batches(batches):
            texts = [read(parse(page), load(wrapper)) if page and wrapper else ""
                     for page, wrapper in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(texts, pa.string())], names=["id", "url", "text"])

    # Should the join shuffle the pages, those of one host are dealt over several keys.
    wrappers = wrappers.withColumn("deal", F.explode(F.sequence(F.lit(0), F.lit(DEALS - 1))))
    dealt = rows.withColumn("deal", F.pmod(F.xxhash64("id", "html"), F.lit(DEALS)).cast("int"))
    joined = dealt.join(wrappers, ["host", "deal"], "left").select("id", "url", "html", "wrapper")
    kind = rows.schema["id"].dataType.simpleString()
    return joined.mapInArrow(extract, f"id {kind}, url string, text string").withColumnsRenamed({"id": id, "url": url})


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page, with its length in characters."""
    found = extract_text(table(spark, tables_dir, "pages"))
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
