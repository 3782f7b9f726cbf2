"""Main text of web pages by a graphical model over the tree of elements.

Each element of a page either belongs to the article or does not.  Its tag, its names,
and how much text and how many links it holds speak for one or the other, and so does the
state of its parent.  Messages passed up the tree and down again give every element's
chance given the whole page.  Text whose element more likely belongs than not is kept.

The potentials are counted on labelled pages (see ``labelled_pages``).
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthstar.llm.labelled_pages import LABEL, labelled_fragments, labelled_pages

#: A comment, a declaration, or a tag with its attributes; ``>`` may stand inside quoted values.
#: What the page's end cuts off inside a tag is no text.  Nothing is tried twice, so that no
#: page takes long.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+'|))*+)>|<[/!?a-zA-Z][^>]*+\Z", re.S)
_ATTRIBUTE = re.compile(r"(class|id|role|hidden|aria-hidden|" + LABEL + r")(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?(?=[\s/>]|\Z)", re.I)
#: Elements whose content is never shown as text.
UNSEEN = frozenset("script style template noscript iframe object svg math head title textarea select option button canvas audio video".split())
#: Of these, the ones that hold no markup.
RAW = frozenset("script style textarea title iframe noscript".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that begin a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section summary table tbody td tfoot th "
    "thead tr ul".split())
#: Elements that a new one of the given kind ends, up to the nearest of the second group.
_ENDED = {
    "li": (frozenset(["li"]), frozenset(["ul", "ol", "menu"])), "dd": (frozenset(["dd", "dt"]), frozenset(["dl"])),
    "dt": (frozenset(["dd", "dt"]), frozenset(["dl"])), "tr": (frozenset(["tr"]), frozenset(["table"])),
    "td": (frozenset(["td", "th"]), frozenset(["tr", "table"])), "th": (frozenset(["td", "th"]), frozenset(["tr", "table"]))}
_HINTS = {
    "aside": re.compile(r"\b(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|side-?bar|aside|widget|related|recommend\w*|popular|share|social|follow)\b", re.I),
    "frame": re.compile(r"\b(?:nav\w*|menu|bread-?crumbs?|head(?:er)?|foot(?:er)?|top-?bar|pag(?:er|ination)|tags?|toolbar|masthead|copyright)\b", re.I),
    "notice": re.compile(r"\b(?:cookies?|consent|gdpr|notice|alert|modal|popup|overlay|newsletter|subscribe|sign-?up|login|paywall)\b", re.I),
    "talk": re.compile(r"\b(?:comments?|replies|reply|discussion|respond|disqus|reviews?)\b", re.I),
    "text": re.compile(r"\b(?:article|post|entry|story|content|main|body|text|prose)\b", re.I),
}


@dataclass
class Element:
    """A block element; inline ones count as part of it."""

    tag: str
    parent: int
    names: str = ""
    label: str | None = None
    words: int = 0
    linked: int = 0
    inner_words: int = 0
    inner_linked: int = 0


@dataclass
class Page:
    """Elements, parents first, and blocks of text in page order with their elements."""

    elements: list[Element] = field(default_factory=lambda: [Element("page", -1)])
    blocks: list[tuple[int, str]] = field(default_factory=list)


def read_page(source: str) -> Page:
    """Parse a page leniently: missing end tags are assumed where a browser does."""
    page, texts = Page(), []
    stack = [0]  # block elements that are open
    links = at = 0

    def flush() -> None:
        text = " ".join("".join(texts).split())
        texts.clear()
        if text:
            page.blocks.append((stack[-1], text))

    def add(raw: str) -> None:
        text = html.unescape(raw)
        texts.append(text)
        element, n = page.elements[stack[-1]], len(text.split())
        element.words += n
        element.linked += n if links else 0

    def close(tags: frozenset[str], until: frozenset[str]) -> None:
        for i in range(len(stack) - 1, 0, -1):
            tag = page.elements[stack[i]].tag
            if tag in tags:
                flush()
                del stack[i:]
                return
            if tag in until:
                return

    ends: dict[str, dict[int, int]] = {}
    while (m := _MARKUP.search(source, at)) is not None:
        if m.start() > at:
            add(source[at:m.start()])
        at = m.end()
        tag = (m[2] or "").lower()
        if not tag:
            continue
        if m[1]:
            if tag == "a":
                links = max(links - 1, 0)
            elif tag in BLOCKS:
                close(frozenset([tag]), frozenset())
            continue
        if tag in UNSEEN:
            if tag not in ends:
                ends[tag] = _ends_of(source, tag)
            at = max(at, ends[tag].get(m.start(), at))
        elif tag == "br":
            texts.append(" ")
        elif tag == "a":
            links += 1
        elif tag in BLOCKS:
            flush()
            close(frozenset(["p"]), frozenset(["td", "th", "table"]))
            if tag in _ENDED:
                close(*_ENDED[tag])
            if tag == "hr":
                continue
            links = 0
            found = {a[0].lower(): a[1] or a[2] or a[3] for a in _ATTRIBUTE.findall(m[3])} if m[3] else {}
            names = " ".join([*(found.get(k, "") for k in ("class", "id", "role")), *(["hidden"] if "hidden" in found else [])])
            page.elements.append(Element(tag, stack[-1], names, found.get(LABEL)))
            stack.append(len(page.elements) - 1)
    if at < len(source):
        add(source[at:])
    flush()
    if len(page.elements) == 1:
        page.elements[0].tag = "text"  # no page at all
    for element in page.elements:
        element.inner_words, element.inner_linked = element.words, element.linked
    for element in reversed(page.elements[1:]):
        above = page.elements[element.parent]
        above.inner_words += element.inner_words
        above.inner_linked += element.inner_linked
    return page


def _ends_of(source: str, tag: str) -> dict[int, int]:
    """Where each element of the kind ends, by where it starts.  One whose end tag is missing
    hides nothing, unless it holds raw text: then all that follows."""
    ends: dict[int, int] = {}
    starts: list[int] = []
    until = r"|(?=<body[\s>])" if tag == "head" else ""
    for m in re.compile(rf"<(/?){tag}(?=[\s/>])[^>]*+>{until}", re.I | re.A).finditer(source):
        if m[1] == "" and not m[0].endswith("/>"):
            if not (tag in RAW and starts):
                starts.append(m.start())
        elif starts and not m[0].endswith("/>"):
            ends[starts.pop()] = m.end()
    return ends | ({start: len(source) for start in starts} if tag in RAW else {})


def clues(element: Element) -> tuple[str, ...]:
    """What can be seen of an element, one value for each kind of clue."""
    names = re.sub(r"[_\W]+", " ", element.names)
    hint = next((k for k, pattern in _HINTS.items() if names and pattern.search(names)), "none")
    share = element.inner_linked / element.inner_words if element.inner_words else 0
    own = "some" if element.words else "none"  # text that is in no element below
    return (f"tag {element.tag}", f"text {element.tag if element.tag == 'body' else 'any'} {own}", f"name {hint}", f"words {min(element.inner_words, 40).bit_length()}",
            f"links {'none' if not share else 'some' if share < 0.4 else 'most'}")


class PageModel:
    """Potentials of clues and of parent and child states, as logarithms of odds and chances."""

    def __init__(self, pages: list[str], fragments: list[str]) -> None:
        """Learn from labelled pages, and from fragments of which everything is article."""
        seen, pairs = Counter(), Counter()
        states = [0, 0]
        for source, whole in [*((p, 0) for p in pages), *((f, 1) for f in fragments)]:
            elements = read_page(source).elements
            state: list[int] = []
            for element in elements:
                own = state[element.parent] if element.label is None and state else int(element.label == "text" or whole)
                if state:
                    pairs[state[element.parent], own] += 1
                state.append(own)
                states[own] += 1
                seen.update((clue, own) for clue in clues(element))
        kinds = Counter(clue.split()[0] for clue, _ in {(c, 0) for c, _ in seen})
        self._weights = {
            clue: math.log((seen[clue, 1] + 0.5) / (states[1] + 0.5 * kinds[clue.split()[0]]))
            - math.log((seen[clue, 0] + 0.5) / (states[0] + 0.5 * kinds[clue.split()[0]]))
            for clue, _ in seen}
        chance = lambda a, b: (pairs[a, b] + 0.5) / (pairs[a, 0] + pairs[a, 1] + 1)
        self._passes = tuple(tuple(chance(a, b) for b in (0, 1)) for a in (0, 1))

    def marginals(self, elements: list[Element]) -> list[float]:
        """Chance that each element belongs to the article, by sum-product messages."""
        (p00, p01), (p10, p11) = self._passes
        own = [sum(self._weights.get(clue, 0.0) for clue in clues(element)) for element in elements]
        up = own[:]  # odds for the element from itself and all below it
        message = [0.0] * len(elements)
        for i in range(len(elements) - 1, 0, -1):
            odds = math.exp(max(min(up[i], 50.0), -50.0))
            message[i] = math.log((p10 + p11 * odds) / (p00 + p01 * odds))
            up[elements[i].parent] += message[i]
        total = up[:]
        for i in range(1, len(elements)):
            rest = math.exp(max(min(total[elements[i].parent] - message[i], 50.0), -50.0))
            total[i] += math.log((p01 + p11 * rest) / (p00 + p10 * rest))
        return [1 / (1 + math.exp(-max(min(t, 50.0), -50.0))) for t in total]

    def main_text(self, source: str) -> str:
        """Blocks of the article, a line each."""
        page = read_page(source)
        chances = self.marginals(page.elements)
        return "\n".join(text for element, text in page.blocks if chances[element] > 0.5)


def extract_main_text(pages: DataFrame, source: str = "html", keep: tuple[str, ...] = ("page_id", "url"),
                      model: PageModel | None = None) -> DataFrame:
    """The columns ``keep`` of every row and ``text``, the article of its whole page.

    White space inside a block becomes one space.  A null or empty page, and one without
    an article, gives an empty text.
    """
    model = model or PageModel(labelled_pages(), labelled_fragments())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [model.main_text(page.as_py() or "") for page in batch.column(len(keep))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(keep)], pa.array(texts, pa.string())], names=[*keep, "text"])

    rows = pages.select(*keep, F.col(source).alias("the page"))
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-1])
    return rows.mapInArrow(run, f"{kinds}, text string")


def page_texts(spark, sf_dir: str) -> DataFrame:
    """Main text of every page and its length."""
    texts = extract_main_text(spark.read.parquet(f"{sf_dir}/pages.parquet"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
