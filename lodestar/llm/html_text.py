"""Main text of web pages by tag-path ratios.

The text blocks of a page are grouped by their path of tags from the root.
Article paragraphs share a path that holds much text and punctuation per block;
menus and other furniture have paths with little.  Both ratios are smoothed along
the page, fused and compared with a threshold.  The article or main element
around the chosen paths, or else the part of the page that holds them all, is the
article, and all its blocks are kept, short ones too, but for those whose tags or
names say that they are no part of the article.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Callable, Collection, Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.llm.texts import append, struct_array

#: All up to a tag's end.  Only after "=" does a quote open a value, of any length; one that never closes is like other characters.
_INSIDE = r"""(?:[^=>]++|=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>"'][^\s>]*+)?+)*+(?:>|\Z)"""
#: A comment, an element whose content is no text, a tag, or another declaration.
_MARKUP = re.compile(
    rf"""<!--.*?(?:-->|\Z)
      | <(?P<raw>script|style|noscript|template|textarea|title|svg|math|iframe|object|select|button)(?=[\s/>]){_INSIDE}.*?(?:</(?P=raw)\s*+>|\Z)
      | <(?P<end>/)?(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_INSIDE})
      | <[a-z/!?][^>]*+(?:>|\Z)""", re.I | re.S | re.X)
#: An attribute's name and its value, which a quote that never closes takes to the end.
_ATTRIBUTE = re.compile(r"""([^\s=/>]+)(?:\s*=\s*(?:"([^"]*)(?:"|\Z)|'([^']*)(?:'|\Z)|([^\s>"'][^\s>]*)))?""")
_PARTS = re.compile(r"[A-Z]?[a-zß-ÿ]+|[A-Z]+")
_SPACE = re.compile(r"\s+")

#: Tags that stand inside a line of text and start no block.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label mark q rp rt ruby s "
                   "samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Open tags that a new tag ends, and the tags that shield them.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}
#: Tags that hold no article text.
FURNITURE_TAGS = frozenset("head nav footer aside form menu dialog fieldset".split())
#: Marks of what readers wrote, which can be much longer than the article; in English, German, French and Spanish.
READER_NAMES = frozenset("comment comments disqus replies reply kommentar kommentare leserkommentare commentaire commentaires "
                         "comentario comentarios".split())
#: Marks of adverts; only these also take words out of a line of text.
ADVERT_NAMES = frozenset("ad ads advert adverts advertisement advertising sponsor sponsored werbung anzeige anzeigen "
                         "publicité publicite publicidad anuncio anuncios".split())
#: Words in a class, id or role that mark menus, notices and the like, in the same languages.
FURNITURE_NAMES = READER_NAMES | ADVERT_NAMES | frozenset(
    "alert banner breadcrumb breadcrumbs complementary consent contentinfo cookie cookies copyright dialog disclaimer footer gdpr "
    "login menu modal nav navbar navigation newsletter notice notices pager pagination popup promo promoted promotion recommended "
    "related search share sharing sidebar signup social subscribe subscription toolbar widget "
    "anmeldung fusszeile fußzeile hinweis hinweise menü seitenleiste suche teilen "
    "avis connexion partager recherche aviso avisos buscar compartir lateral menú".split())
#: Words beside these that say nothing about content, only about place and form.
LAYOUT_NAMES = frozenset("area bar block body bottom box button col container content form global group header icon inner item items "
                         "left link links list main outer page panel post posts primary right row secondary section site text title "
                         "top wrap wrapper".split())
#: These hold the page's head outside an article and the article's title inside.
HEADER_NAMES = frozenset({"header", "masthead"})
#: What a whole page hangs on: names on these say nothing about their text.
TRUNK = frozenset({"html", "body", "main", "article"})
ARTICLE_TAGS = frozenset({"main", "article"})
#: What lies directly in these is the whole page, with its menus.
PAGE_TAGS = frozenset({"", "html", "body", "form"})
HEADINGS = frozenset({"h1", "h2", "h3", "h4", "h5", "h6"})

#: A mark counts for nothing if its parts hold more than half of the text and this share of it and all unmarked text.
WRAPPER_SHARE, READER_SHARE = 0.8, 0.95
#: A path is chosen if its fused ratio is at least this share of the page's best.
THRESHOLD = 0.3
#: The article element is sought around the deepest part of the page with this share of the text in chosen paths.
ARTICLE_SHARE = 0.8
#: Paths with more than this share of their text in links do not show where the article is.
LINK_SHARE = 0.6


@dataclass
class Block:
    path: int
    text: str
    linked: int


def _marks(tag: str, attributes: str, names: frozenset[str]) -> tuple[dict[str, bool], bool]:
    """Names that speak for furniture, each with whether it stands for what readers wrote; whether the text may overrule them.

    A name with other words than furniture and layout may be taken from what the part is
    about, as generated ids are, and so may any id of a section.  Ids of headings always are.
    """
    found, doubtful = {}, True
    values = {kind.lower(): "".join(value) for kind, *value in reversed(_ATTRIBUTE.findall(attributes))}
    # Text that is hidden until found is folded up for readers to open.
    if values.get("hidden", "until-found").lower() != "until-found" or values.get("aria-hidden", "").lower() == "true":
        found["<hidden>"], doubtful = False, False
    for kind in ("class", "id", "role"):
        for name in values.get(kind, "").split() if kind != "id" or tag not in HEADINGS else ():
            parts = [p.lower() for p in _PARTS.findall(name)]
            if not names.isdisjoint(parts) and parts[0] not in ("has", "with", "no"):
                found[name] = not READER_NAMES.isdisjoint(parts)
                doubtful &= (kind == "id" and tag == "section" and not found[name]
                             or not all(p in names or p in LAYOUT_NAMES for p in parts))
    return found, bool(found) and doubtful


class Paths:
    """Tag paths as a tree: a path is its last tag, with class and id, below the path of the tag around it.

    Paths are numbered from the root down, so sums over all that a path holds take one
    pass from the last number to the first, however deep the tree is.
    """

    def __init__(self):
        self.numbers: dict[tuple[int, str], int] = {}
        self.parents, self.tags, self.article = [0], [""], [False]
        self.marks: list[dict[str, bool]] = [{}]
        self.doubtful: list[int] = []

    def below(self, parent: int, tag: str, attributes: str) -> int:
        number = self.numbers.get((parent, tag + attributes))
        if number is None:
            number = self.numbers[parent, tag + attributes] = len(self.parents)
            names = FURNITURE_NAMES if self.article[parent] else FURNITURE_NAMES | HEADER_NAMES
            self.parents.append(parent)
            self.tags.append(tag)
            self.article.append(self.article[parent] or tag in ARTICLE_TAGS)
            marks, doubtful = _marks(tag, attributes, names) if attributes and tag not in TRUNK else ({}, False)
            if tag in FURNITURE_TAGS or tag == "header" and not self.article[parent]:
                marks[f"<{tag}>"], doubtful = False, False
            self.marks.append(marks)
            if doubtful:
                self.doubtful.append(number)
        return number

    def held(self, own: Iterable[float]) -> list[float]:
        """What each path and all below it have together."""
        total = list(own)
        for p in range(len(total) - 1, 0, -1):
            total[self.parents[p]] += total[p]
        return total

    def within(self, chosen: Callable[[int], object]) -> list[bool]:
        """Whether a path or one that it hangs on is chosen."""
        found = [bool(chosen(0))]
        for p in range(1, len(self.parents)):
            found.append(found[self.parents[p]] or bool(chosen(p)))
        return found

    def chain(self, path: int) -> list[int]:
        """The path and all that it hangs on, up to the root."""
        found = [path]
        while path:
            path = self.parents[path]
            found.append(path)
        return found

    def furniture(self, blocks: list[Block]) -> list[bool]:
        """Which paths are furniture.

        A doubtful mark counts only if the part reads unlike the page's unmarked text:
        mostly links, or much shorter blocks.  Any mark on a wrapper says nothing if the
        wrapper holds the article: an article or main element longer than all unmarked
        text, or most of the text of the page's unmarked article or main element, or of
        the page if it has none.
        """
        marks = self.marks
        if not any(marks):
            return [False] * len(marks)
        text, count, linked = ([0] * len(marks) for _ in range(3))
        for b in blocks:
            text[b.path] += len(b.text) - b.linked
            linked[b.path] += b.linked
            count[b.path] += 1
        held, parts, links = self.held(text), self.held(count), self.held(linked)
        marked = self.within(marks.__getitem__)
        free = sum(n for n, m in zip(text, marked) if not m)
        usual = free / max(1, sum(n for n, m in zip(count, marked) if not m))
        void = {p for p in self.doubtful if self.tags[p] in HEADINGS or links[p] <= LINK_SHARE * (links[p] + held[p])
                and held[p] >= THRESHOLD * usual * parts[p]}
        marks = [{} if p in void else m for p, m in enumerate(marks)]

        marked = self.within(marks.__getitem__)
        free = sum(n for n, m in zip(text, marked) if not m)
        readers = self.within(lambda p: any(marks[p].values()))
        articles = [p for p, tag in enumerate(self.tags) if tag in ARTICLE_TAGS]
        wrapped = max((p for p in articles if marked[p] and not readers[p]), key=held.__getitem__, default=None)
        if wrapped is not None and held[wrapped] > free:
            for p in self.chain(wrapped):
                marks[p] = {}
            marked = self.within(marks.__getitem__)
        scope = max((p for p in articles if not marked[p]), key=held.__getitem__, default=0)
        inside = self.within(scope.__eq__)
        free = sum(n for n, m, i in zip(text, marked, inside) if i and not m)
        sizes = self._named_sizes(marks, held, scope)
        ignored = {name for name, (size, reader) in sizes.items() if 2 * size > held[scope]
                   and size > (READER_SHARE if reader else WRAPPER_SHARE) * (size + free)}
        return self.within(lambda p: marks[p].keys() - ignored if inside[p] else marks[p])

    def _named_sizes(self, marks: list[dict[str, bool]], held: list[float], scope: int) -> dict[str, tuple[float, bool]]:
        """Text under each name in ``scope``, parts inside others of that name counted once."""
        below: list[list[int]] = [[] for _ in marks]
        for p in range(1, len(marks)):
            below[self.parents[p]].append(p)
        sizes: dict[str, tuple[float, bool]] = {}
        open_: Counter[str] = Counter()
        waiting = [(scope, True)]
        while waiting:
            p, enter = waiting.pop()
            for name, reader in marks[p].items():
                if enter and not open_[name]:
                    size, known = sizes.get(name, (0, False))
                    sizes[name] = size + held[p], known or reader
                open_[name] += 1 if enter else -1
            if enter:
                waiting.append((p, False))
                waiting += [(child, True) for child in below[p]]
        return sizes


class OpenTags:
    """The tags around a place in the page, with their paths."""

    def __init__(self):
        self.tags: list[tuple[str, int]] = [("", 0)]
        self.count: Counter[str] = Counter()

    def push(self, tag: str, path: int) -> None:
        self.tags.append((tag, path))
        self.count[tag] += 1

    def close(self, tags: Collection[str], shields: Collection[str] = ()) -> None:
        """Close the innermost tag of these and all in it, unless a shield stands between."""
        if any(map(self.count.__getitem__, tags)):
            depth = len(self.tags) - 1
            while self.tags[depth][0] not in tags:
                if self.tags[depth][0] in shields:
                    return
                depth -= 1
            self.count.subtract(tag for tag, _ in self.tags[depth:])
            del self.tags[depth:]


def blocks(page: str) -> tuple[Paths, list[Block]]:
    """Text blocks in page order; character references are decoded, white space is one space, adverts in a line are left out."""
    paths, found, open_ = Paths(), [], OpenTags()
    pieces: list[str] = []
    linked, in_link, at = 0, False, 0
    advert, nested = "", 0               # inline tag of an advert, and how many of that tag are open in it

    def end_block() -> None:
        nonlocal linked, advert
        text = _SPACE.sub(" ", "".join(pieces)).strip()
        if text:
            found.append(Block(open_.tags[-1][1], text, min(linked, len(text))))
        pieces.clear()
        linked, advert = 0, ""

    def add(text: str) -> None:
        nonlocal linked
        if text and not advert:
            pieces.append(html.unescape(text) if "&" in text else text)
            linked += len(pieces[-1]) * in_link

    for m in _MARKUP.finditer(page):
        add(page[at:m.start()])
        at = m.end()
        tag = (m["tag"] or "").lower()
        if tag == "a":
            in_link = not m["end"]
        if not tag or tag in INLINE:
            if advert and tag == advert:
                nested += -1 if m["end"] else 1
                advert = advert if nested else ""
            elif tag and not advert and not m["end"] and tag not in VOID and len(m["attributes"]) > 1:
                if (marked := _marks(tag, m["attributes"], ADVERT_NAMES))[0].keys() - {"<hidden>"} and not marked[1]:
                    advert, nested = tag, 1
            continue
        if tag == "br":
            pieces.append(" ")
            continue
        end_block()
        if tag in VOID:
            continue
        if m["end"]:
            open_.close((tag,))
            continue
        if open_.tags[-1][0] == "p":
            open_.close(("p",))
        open_.close(*ENDS.get(tag, ((), ())))
        open_.push(tag, paths.below(open_.tags[-1][1], tag, m["attributes"].removesuffix(">").strip()))
    add(page[at:])
    end_block()
    return paths, found


def _smooth(values: np.ndarray) -> np.ndarray:
    """Weights 1, 2, 1 over neighbouring blocks."""
    padded = np.pad(values, 1, mode="edge")
    return (padded[:-2] + 2 * values + padded[2:]) / 4


def main_blocks(page: str) -> list[str]:
    """The article's blocks in page order."""
    paths, every = blocks(page)
    furniture = paths.furniture(every)
    found = [b for b in every if not furniture[b.path]]
    if not found:
        return []
    path = np.array([b.path for b in found])
    length = np.array([len(b.text) for b in found], dtype=float)
    marks = np.array([sum(map(b.text.count, ",.;:?!")) for b in found], dtype=float)
    count = np.bincount(path, minlength=len(furniture))
    text = np.bincount(path, weights=length, minlength=len(furniture))
    menus = np.bincount(path, weights=[b.linked for b in found], minlength=len(furniture)) > LINK_SHARE * text
    fused = np.zeros(len(count))
    for per_path in (text, np.bincount(path, weights=marks, minlength=len(furniture))):
        ratio = _smooth((per_path / np.maximum(count, 1))[path])
        own = np.bincount(path, weights=ratio, minlength=len(furniture)) / np.maximum(count, 1)
        fused += own / (own.max() or 1.0)
    fused[menus] = 0.0
    chosen = np.flatnonzero((fused >= THRESHOLD * fused.max()) & (fused > 0))
    if not len(chosen):
        return []
    shown = np.zeros(len(furniture))
    shown[chosen] = text[chosen]
    held = paths.held(shown.tolist())
    # Parts are numbered from the root down, so the deepest part that holds enough has the largest number.
    around = paths.chain(max(part for part, size in enumerate(held) if size >= ARTICLE_SHARE * held[0]))
    article = next((part for tag in ("article", "main") for part in reversed(around) if paths.tags[part] == tag), None)
    title: list[Block] = []
    if article is None:
        article = max(part for part, n in enumerate(paths.held((shown > 0).tolist())) if n == len(chosen))
        if len(chosen) == 1 and paths.parents[article]:
            article = paths.parents[article]  # a single path of paragraphs: their headings and lists stand beside it
        inside = paths.within(article.__eq__)
        if not any(inside[b.path] and paths.tags[b.path] == "h1" for b in found):
            start = next(i for i, b in enumerate(every) if inside[b.path] and not furniture[b.path])
            title = _title_before(paths, every, start, furniture, menus)
    inside = paths.within(article.__eq__)
    kept = [b for b in found if inside[b.path]]
    if paths.tags[article] in PAGE_TAGS:
        # Nothing parts the article from the page's menus but its first and last paragraph.
        inner = [i for i, b in enumerate(kept) if shown[b.path]]
        kept = [b for i, b in enumerate(kept) if inner[0] < i < inner[-1] or not menus[b.path] or paths.tags[b.path] in HEADINGS]
    return [b.text for b in title + kept]


def _title_before(paths: Paths, every: list[Block], start: int, furniture: list[bool], menus: np.ndarray) -> list[Block]:
    """The page's title and what follows it up to block ``start``, if no menu or other furniture stands between."""
    for i in range(start - 1, -1, -1):
        if paths.tags[every[i].path] == "h1" and not furniture[every[i].path]:
            return every[i:start]
        if furniture[every[i].path] or menus[every[i].path]:
            break
    return []


def with_main_text(df: DataFrame, page: str = "html") -> DataFrame:
    """Append ``text``, the article's blocks joined by blank lines, and ``n_chars``, its code points.

    A page that is null, empty or without an article has an empty text.
    """

    @F.arrow_udf("struct<text:string,n_chars:bigint>")
    def extract(pages: pa.Array) -> pa.Array:
        texts = ["\n\n".join(main_blocks(p or "")) for p in pages.to_pylist()]
        return struct_array({"text": pa.array(texts, pa.string()), "n_chars": pa.array([len(t) for t in texts], pa.int64())})

    return append(df, extract(F.col(page).cast("string")), ["text", "n_chars"])
