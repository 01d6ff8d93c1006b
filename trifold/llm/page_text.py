"""Main text of web pages by wrapper induction.

Pages of one host come from the same templates.  Their element trees are
aligned by simple tree matching and merged into a template for the host:
texts that most pages have in one place belong to the template, slots whose
text varies hold content.  The main text of a page is what varies in its
article, or in the whole page where the host has none, without the parts that
are named as menus, notices, adverts and the like.
"""

from __future__ import annotations

import hashlib
import html as entities
import json
import re
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trifold.llm import arrays
from trifold.session import reliable_checkpoint

# Elements without content, elements of raw text, and elements that hold blocks of text.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
RAW = frozenset("script style textarea title template noscript iframe svg".split())
BLOCKS = frozenset(
    "html head body main article section div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody tfoot tr td th caption "
    "blockquote pre figure figcaption address details summary center nav header footer aside form fieldset menu dialog "
    "button select option label script style textarea title template noscript iframe svg hr".split()
)
# Elements and words in class or id that name parts outside the main text.
CHROME = frozenset("nav footer aside form fieldset menu dialog button select option label head".split()) | RAW
CHROME_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising sponsored promo banner nav navigation navbar menu breadcrumb breadcrumbs "
    "sidebar aside footer masthead notice notices cookie cookies consent newsletter subscribe signup popup modal form "
    "comment comments reply replies disqus share sharing social related widget pagination".split()
)
# Elements that hold a whole page or article; their classes often tell its topic.
SINGLE = frozenset("html body main article".split())
# An opening tag ends an open element of these kinds, unless one of the barriers is nearer.
ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
BARRIERS = frozenset("ul ol dl table select article section div body html".split())

_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<(/?)([a-zA-Z][^\s/>]*+)([^>]*)>""", re.S
)
_NAMED = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_WORD = re.compile(r"[a-z]+")
_DIGIT = re.compile(r"\d")


class Node:
    """An element that holds blocks; ``kids`` are nodes and strings, inline markup is left out.

    Nodes of different pages align by ``label``: the tag and its classes, after
    a minus sign for chrome.  Ids and numbered classes differ by page and are left out.
    """

    __slots__ = ("tag", "label", "chrome", "kids")

    def __init__(self, tag: str, attributes: str = ""):
        self.tag, self.kids = tag, []
        names = " ".join(a or b or c for _, a, b, c in _NAMED.findall(attributes)).lower() if "=" in attributes else ""
        self.chrome = tag in CHROME or not CHROME_WORDS.isdisjoint(_WORD.findall(names))
        self.label = f"-{tag}" if self.chrome else tag
        if not self.chrome and tag not in SINGLE and names:
            kinds = " ".join(a or b or c for kind, a, b, c in _NAMED.findall(attributes) if kind.lower() != "id").lower().split()
            self.label = " ".join([tag, *(k for k in kinds if not _DIGIT.search(k))])


HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
DEEPEST = 150  # levels of a tree; elements further down become siblings there, in page order


def parse(page: str) -> Node:
    """The element tree of a page; missing end tags are supplied, stray ones ignored."""
    root = Node("html")
    stack, at = [root], 0
    below: list[str] = []  # open elements beyond the deepest level
    while (m := _TAG.search(page, at)) is not None:
        if m.start() > at:
            stack[-1].kids.append(page[at : m.start()])
        at = m.end()
        closing, tag, attributes = (m[1], m[2], m[3]) if m[2] else (m[4], m[5], m[6])
        if not tag:
            continue
        tag = tag.lower()
        if tag == "br":
            stack[-1].kids.append("\n")
        if tag not in BLOCKS or tag in ("html", "body") and (closing or len(stack) > 1):
            continue
        if closing and tag in below:
            while below.pop() != tag:
                pass
            stack[-1].kids.append(Node("div"))  # ends the block
            continue
        if closing:
            for i in range(len(stack) - 1, 0, -1):
                if stack[i].tag == tag:
                    del stack[i:]
                    break
            continue
        ends = ENDS.get(tag, ("p",) if tag not in ("button", "label", "select", "option") and tag not in RAW else ())
        for i in range(len(stack) - 1, 0, -1):
            if stack[i].tag in ends:
                del stack[i:]
                break
            if stack[i].tag in BARRIERS:
                break
        node = Node(tag, attributes)
        stack[-1].kids.append(node)
        if tag in RAW and not attributes.endswith("/"):
            end = re.compile(rf"</{tag}\b[^>]*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif tag not in VOID and len(stack) < DEEPEST:
            stack.append(node)
        elif tag not in VOID:
            below.append(tag)
    stack[-1].kids.append(page[at:])
    return root


def pieces(node: Node) -> Iterator[Node | str]:
    """The children of a node, neighbouring strings as one text; blank ones are left out."""
    for text, kids in groupby(node.kids, lambda k: isinstance(k, str)):
        if not text:
            yield from kids
        elif whole := "".join(kids).strip():
            yield whole


def text_key(place: str, text: str) -> str:
    """Hash of a text and the labels above it."""
    return hashlib.blake2b(f"{place}\0{text}".encode("utf-8", "replace"), digest_size=8).hexdigest()


def outline(nodes: list[Node], above: str = "") -> dict:
    """Template of a run of equal-labelled siblings: label, pages, pages by text, characters, and parts.

    Runs of siblings with one label are one part, so lists and paragraphs of any number align.
    """
    place = f"{above}/{nodes[0].label}"
    if nodes[0].chrome:
        return {"l": nodes[0].label, "n": 1, "t": {}, "c": 0, "k": []}
    own = [p for n in nodes for p in pieces(n) if isinstance(p, str)]
    texts = {text_key(place, p): 1 for p in own}
    return {"l": nodes[0].label, "n": 1, "t": texts, "c": sum(map(len, own)), "k": [outline(run, place) for run in runs(nodes)]}


def runs(nodes: list[Node]) -> list[list[Node]]:
    """The children of ``nodes``, neighbours with one label together."""
    out: list[list[Node]] = []
    for node in nodes:
        for kid in node.kids:
            if isinstance(kid, str):
                continue
            if out and out[-1][0].label == kid.label:
                out[-1].append(kid)
            else:
                out.append([kid])
    return out


def match(a: dict, b: dict) -> tuple[int, list[tuple[int, int]]]:
    """Simple tree matching: the most nodes that align in order, and the pairs of parts that do."""
    if a["l"] != b["l"]:
        return 0, []
    if [k["l"] for k in a["k"]] == [k["l"] for k in b["k"]]:
        return 1 + sum(match(x, y)[0] for x, y in zip(a["k"], b["k"])), [(i, i) for i in range(len(a["k"]))]
    weight = [[match(x, y)[0] for y in b["k"]] for x in a["k"]]
    rows, columns = len(a["k"]), len(b["k"])
    best = [[0] * (columns + 1) for _ in range(rows + 1)]
    for i in range(rows):
        for j in range(columns):
            best[i + 1][j + 1] = max(best[i][j + 1], best[i + 1][j], best[i][j] + weight[i][j])
    pairs, i, j = [], rows, columns
    while i and j:
        if best[i][j] == best[i - 1][j]:
            i -= 1
        elif best[i][j] == best[i][j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            pairs.append((i, j))
    return 1 + best[rows][columns], pairs[::-1]


PARTS = 200  # parts of a template's node, and texts
FEW = 5  # pages from which on a host shows what is constant
MOST = 0.8  # share of the pages with a part that hold a constant text


def merge(a: dict, b: dict) -> dict:
    """Template of the pages of both; parts without a partner stay in their place.

    Of more than ``PARTS`` parts or texts those that most pages have stay, so a
    template does not grow with its pages.
    """
    parts, i, j = [], 0, 0
    for x, y in [*match(a, b)[1], (len(a["k"]), len(b["k"]))]:
        parts += a["k"][i:x] + b["k"][j:y]
        if x < len(a["k"]):
            parts.append(merge(a["k"][x], b["k"][y]))
        i, j = x + 1, y + 1
    if len(parts) > PARTS:
        common = sorted(range(len(parts)), key=lambda i: -parts[i]["n"])[:PARTS]
        parts = [parts[i] for i in sorted(common)]
    texts = dict(a["t"])
    for key, n in b["t"].items():
        texts[key] = texts.get(key, 0) + n
    if len(texts) > PARTS:
        texts = dict(sorted(texts.items(), key=lambda t: -t[1])[:PARTS])
    return {"l": a["l"], "n": a["n"] + b["n"], "t": texts, "c": a["c"] + b["c"], "k": parts}


def _is_chrome(label: str) -> bool:
    return label.startswith("-")


def constant_texts(template: dict) -> list[str]:
    """Keys of the texts that belong to a template, as most pages with their part have them.

    None for a host of fewer than ``FEW`` pages, or of copies of one page,
    where no text varies.
    """
    found, varies, left = [], False, [template]
    while left:
        t = left.pop()
        constant = [key for key, n in t["t"].items() if n >= MOST * t["n"]]
        varies |= len(constant) < len(t["t"])
        found += constant if t["n"] >= FEW else []
        left += t["k"]
    return found if varies else []


def content_path(template: dict) -> list[str]:
    """Labels from the root to the article of a template, the one with most text.

    Only the root where the host has no article: its main text may lie in several parts.
    """

    def weigh(t: dict) -> int:
        if _is_chrome(t["l"]) or t["l"].partition(" ")[0] == "header":
            return 0
        return t["c"] + sum(weigh(k) for k in t["k"])

    def article(t: dict) -> bool:
        return t["l"].partition(" ")[0] == "article" or any(article(k) for k in t["k"] if not _is_chrome(k["l"]))

    path, at = [template["l"]], template
    while at["l"].partition(" ")[0] != "article":
        parts = [k for k in at["k"] if not _is_chrome(k["l"]) and article(k)]
        if not parts:
            break
        at = max(parts, key=weigh)
        path.append(at["l"])
    return path


def main_text(root: Node, path: list[str], constant: frozenset[str] = frozenset()) -> str:
    """Blocks below the nodes at the end of ``path``, or of the whole page if it has none there, one a line.

    Texts whose keys are ``constant`` belong to the template and are left out,
    but for headings above text of the page's own.  A page without any text of
    its own is a copy of others, and keeps all.
    """
    nodes, place = [root], "/" + "/".join(path)
    for label in path[1:]:
        nodes = [k for n in nodes for k in n.kids if not isinstance(k, str) and k.label == label]
    if not nodes:
        nodes, place = [root], f"/{root.label}"
    blocks: list[tuple[str, bool, bool]] = []  # text, whether it is the page's own, whether it is a heading

    def walk(node: Node, place: str, top: bool):
        for part in pieces(node):
            if isinstance(part, str):
                text = " ".join(entities.unescape(part).split())
                if text:
                    own = not constant or text_key(place, part) not in constant
                    blocks.append((text, own, node.tag in HEADINGS))
            elif not part.chrome and not (top and part.tag == "header"):
                walk(part, f"{place}/{part.label}", top and part.tag not in ("article", "main"))

    for node in nodes:
        walk(node, place, node.tag not in ("article", "main"))
    if not any(own for _, own, _ in blocks):
        return "\n".join(text for text, _, _ in blocks)
    kept, wanted = [], False
    for text, own, heading in reversed(blocks):
        if own or heading and wanted:
            kept.append(text)
        wanted = own or heading and wanted
    return "\n".join(reversed(kept))


HELD_HOSTS = 2_000  # templates that a task holds before it hands them on


def host_templates(pages: DataFrame) -> DataFrame:
    """``(host, template)``: the way to the article and the constant texts, merged from all ``pages (host, html)``: first within each task, then for each host."""

    def emit(held):
        return pa.RecordBatch.from_arrays([pa.array(list(held), pa.string()), pa.array([json.dumps(t) for t in held.values()], pa.string())], ["host", "template"])

    def learn(batches):
        held: dict[str, dict] = {}
        for batch in batches:
            for host, page in zip(batch.column("host").to_pylist(), batch.column("html")):
                found = outline([parse(page.as_py() or "")])
                held[host] = merge(held[host], found) if host in held else found
                if len(held) > HELD_HOSTS:
                    yield emit(held)
                    held = {}
        yield emit(held)

    def join(batches):
        for group in arrays.groups(batches, "host"):
            whole = None
            for text in group.column("template"):
                part = json.loads(text.as_py())
                whole = part if whole is None else merge(whole, part)
            yield pa.RecordBatch.from_arrays([pa.array([group["host"][0].as_py()]), pa.array([json.dumps([content_path(whole), constant_texts(whole)])])], ["host", "template"])

    parts = pages.select("host", "html").mapInArrow(learn, "host string, template string")
    return parts.repartition("host").sortWithinPartitions("host").mapInArrow(join, "host string, template string")


def page_text(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text)``: the main text of every page.

    White space inside a block becomes one space, and blocks are joined by
    one LF.  ``text`` is empty for a null or empty page and for one without
    main text.  Pages without a usable ``url`` count as one host.  Repeated
    rows are extracted each on their own; other columns are ignored.  A
    page's text is never cut, and every page of a host shapes its template.
    """
    host = F.lower(F.coalesce(F.regexp_extract("url", "^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]+)", 1), F.lit("")))
    rows = pages.select("page_id", "url", host.alias("host"), "html")
    found = reliable_checkpoint(host_templates(rows))

    def extract(batches):
        for batch in batches:
            templates: dict[str, tuple[list[str], frozenset[str]]] = {}
            texts = []
            for page, template in zip(batch.column("html"), batch.column("template").to_pylist()):
                known = templates.get(template)
                if known is None:
                    path, constant = json.loads(template) if template else (["html"], [])
                    known = templates[template] = path, frozenset(constant)
                texts.append(main_text(parse(page.as_py() or ""), *known))
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    id_type = pages.schema["page_id"].dataType.simpleString()
    return rows.join(found, "host", "left").select("page_id", "url", "html", "template").mapInArrow(extract, f"page_id {id_type}, url string, text string")
