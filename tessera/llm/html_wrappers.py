"""Main text of web pages, by wrappers inferred for each host.

A page is a stream of text slots with their places in the structure. Neighbouring
equal parts fold into a repeated group, and pages of one host are aligned slot by
slot: what only some of them have becomes an optional group. The result is a
union-free regular expression of single, repeated and optional slots, the host's
wrapper. Each slot knows which texts recur in it. What stands in the same slot on
most pages, though these tell of different things, is part of the template and no
text of the page; what changes is. Tag names and class words help to tell which of
the changing text is the article, unless an element so named holds most of it.

Wrappers of a host are aligned in groups of bounded size, then those of the groups,
and so on until one is left, as one host may have a third of all pages.
"""

from __future__ import annotations

import html
import json
import re
from collections.abc import Iterable, Iterator
from difflib import SequenceMatcher
from hashlib import blake2b
from itertools import groupby

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from . import spans

#: A comment, the start of an element whose content is no text, a declaration, or a tag.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|template|noscript|textarea|title|svg|iframe|select)(?=[\s/>])((?:\"[^\"]*\"|'[^']*'|[^>\"'])*+(?=>)|[^>]*)(?:>|\Z)"
    r"|<[!?][^>]*>"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*+)>",
    re.S | re.I,
)
#: Such elements that go on to the end of the page if they have no end tag; of the
#: others only the tag is skipped then.
RAW = frozenset("script style textarea title iframe".split())
TITLE = re.compile(r"<title(?:\s[^>]*)?>(.*?)</title", re.S | re.I)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
#: Elements within a line of text; they neither end a block nor count as structure.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements without an end tag.
VOID = frozenset("area base col embed hr input link meta param source track".split())
#: Open elements without an end tag that end where the named one begins; an open
#: paragraph ends at every block.
ENDS = {
    "li": ("li",), "option": ("option",), "dt": ("dt", "dd"), "dd": ("dt", "dd"),
    "td": ("td", "th"), "th": ("td", "th"), "tr": ("td", "th", "tr"),
}
#: Elements that never hold the article's text.
ASIDE = frozenset("nav header footer aside form button menu dialog head".split())
#: Words in class, id or role of such parts.
ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent contentinfo cookie cookies disqus "
    "footer header masthead menu nav navbar navigation newsletter notice notices popup promo promoted related reply replies respond search "
    "share sharing sidebar social sponsor sponsored subscribe toolbar widget widgets".split()
)
#: Such words for an ``article`` element, which may be a comment or a teaser.
OTHER_ARTICLES = frozenset("comment comments reply replies related promo".split())
#: Of the words above, those for what may be long and is never the article.
FIRM_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising comment comments consent cookie cookies disqus newsletter popup promo promoted "
    "reply replies respond sponsor sponsored subscribe".split()
)
#: Those that may also be what a part of an article is about: "related-work".
TOPIC_WORDS = frozenset("header menu navigation notice notices related search share sharing social".split())
#: Marks after the name of an element that stands beside the article: by its tag, by
#: a firm word, by a topic, or by anything else.
BESIDE = re.compile(r"[^!%~?]*[!%~?]")
#: Words that tell of a layout, not of what an element holds: "has-sidebar".
LAYOUT = re.compile(r"\b(?:has|no|with|without)-[a-z]+")
SLOT = "#"
#: Elements nested deeper share the place of the one around them, so that a long
#: page without end tags keeps short places.
DEEPEST = 48
#: Elements that hold the article; they have a place of their own at any depth.
CONTAINERS = ("article", "main")
#: Elements that are text, or parts of a text, and not what holds it together.
TEXTUAL = frozenset("p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody tfoot tr td th caption blockquote pre figure figcaption address hgroup".split())
#: Different pages that must share a text before it counts as template.
WITNESSES = 3
#: About so many wrappers are aligned in one task.
GROUP = 64
#: Wrappers up to so many characters in all are sent to every executor; beyond
#: that, pages and wrappers meet by a shuffle.
MOST_SENT = 16 << 20


def _label(name: str, attributes: str) -> str:
    """Tag name, with a mark for what seems to stand beside the article."""
    if name in ("html", "body", "main", "h1"):
        return name
    known = {w for found in NAMED.findall(attributes) for w in re.split(r"[^a-z]+", LAYOUT.sub("", found.lower()))}
    beside = known & (OTHER_ARTICLES if name == "article" else ASIDE_WORDS)
    if name in ASIDE and name != "form":
        return name + "!"
    if beside & FIRM_WORDS:
        return name + "%"
    if name == "form" or beside - TOPIC_WORDS:
        return name + "?"
    return name + "~" * bool(beside)


def _end_of(name: str, attributes: str, page: str, at: int, unclosed: set[str]) -> int:
    """Where an element without text ends whose start tag ends at ``at``.
    ``unclosed`` collects names that have no end tag in the rest of the page."""
    if name in unclosed or (name == "svg" and attributes.endswith("/")):
        return at
    end = re.compile(rf"</{name}(?=[\s/>])[^>]*>", re.I).search(page, at)
    if end:
        return end.end()
    unclosed.add(name)
    return len(page) if name in RAW else at


def places(page: str, elements: list[tuple[str, int]] | None = None) -> Iterable[tuple[str, str, bool, bool]]:
    """Texts of a page in order: the place in the structure (labels of the open
    elements), the raw text, whether a new block begins with it, and whether it is
    a link. Missing end tags are supplied. ``elements`` receives the page's elements in
    order, each with its name and the number of the one around it; the text is in the
    one that ``elements[0]`` names."""
    names: list[str] = []
    stack = [""]
    elements = [] if elements is None else elements
    elements.append(("", 0))
    inside = [0]
    at, fresh, link = 0, True, False
    unclosed: set[str] = set()
    while tag := MARKUP.search(page, at):
        if tag.start() > at:
            yield stack[-1], page[at : tag.start()], fresh, link
            fresh = False
        at = tag.end()
        if tag[1]:
            at = _end_of(tag[1].lower(), tag[2], page, at, unclosed)
        if tag[4] is None:
            continue
        name = tag[4].lower()
        if name in INLINE:
            if name == "br":
                yield stack[-1], " ", fresh, link
            elif name == "a":
                link = not tag[3]
            continue
        fresh = True
        if tag[3]:
            if name in names:
                while names.pop() != name:
                    stack.pop()
                    inside.pop()
                stack.pop()
                inside.pop()
                elements[0] = ("", inside[-1])
        elif name not in VOID:
            while names and (names[-1] == "p" or names[-1] in ENDS.get(name, ())):
                names.pop()
                stack.pop()
                inside.pop()
            names.append(name)
            elements.append((name, inside[-1]))
            inside.append(len(elements) - 1)
            elements[0] = ("", inside[-1])
            label, around = _label(name, tag[5]), stack[-1]
            if len(names) <= DEEPEST or (name in CONTAINERS and f"/{name}" not in around):
                stack.append(f"{around}/{label}")
            else:
                stack.append(around + label[len(name) :] * (not BESIDE.match(around)))
    if at < len(page):
        yield stack[-1], page[at:], fresh, link


def blocks(page: str, elements: list[tuple[str, int]] | None = None, inside: list[int] | None = None) -> list[tuple[str, str, bool]]:
    """Place and raw text of each block that is not blank, and whether
    most of it is a link. ``elements`` receives the page's elements, ``inside`` the
    number of the one in which each block begins."""
    found: list[tuple[str, list[str], list[bool]]] = []
    elements = [] if elements is None else elements
    begun = []
    for place, text, fresh, link in places(page, elements):
        if fresh or not found:
            found.append((place, [], []))
            begun.append(elements[0][1])
        found[-1][1].append(text)
        found[-1][2].append(link)
    joined = [(place, "".join(texts), 2 * sum(len(t) for t, link in zip(texts, links, strict=True) if link) > sum(map(len, texts))) for place, texts, links in found]
    if inside is not None:
        inside += [element for element, block in zip(begun, joined, strict=True) if not block[1].isspace()]
    return [block for block in joined if not block[1].isspace()]


def groups(tokens: list[str]) -> list[tuple[str, list[int]]]:
    """Runs of equal neighbouring tokens as one repeated group (``+``), each with
    the numbers of the tokens in it."""
    names: list[str] = []
    many: list[bool] = []
    held: list[list[int]] = []
    for k, token in enumerate(tokens):
        if names and names[-1] == token:
            many[-1] = True
            held[-1].append(k)
        else:
            names.append(token)
            many.append(False)
            held.append([k])
        for width in (2, 3, 4):  # groups of a few tokens that repeat as a whole
            if len(names) >= 2 * width and names[-width:] == names[-2 * width : -width]:
                again = held[-width:]
                del names[-width:], many[-width:], held[-width:]
                many[-width:] = [True] * width
                for own, more in zip(held[-width:], again, strict=True):
                    own += more
    return [(name + "+" * plus, numbers) for name, plus, numbers in zip(names, many, held, strict=True)]


def fold(tokens: list[str]) -> list[str]:
    """Runs of equal neighbouring tokens as one repeated group (``+``)."""
    return [token for token, _ in groups(tokens)]


def digest(text: str) -> str:
    """Short name of a text, whatever its white space."""
    return blake2b(" ".join(text.split()).encode("utf-8", "replace"), digest_size=8).hexdigest()


def page_wrapper(page: str) -> list[list]:
    """The page as a wrapper of its own. Items are [token, optional, pages, texts];
    for each text of the slot, ``texts`` has the number of pages with it and, up to
    ``WITNESSES``, their different subjects and contents.

    The subject is the heading or else the title, so versions of one article have
    one subject. The content is the two longest blocks."""
    found = blocks(page)
    texts = [digest(text) for _, text, _ in found]
    longest = sorted(range(len(found)), key=lambda k: (-len(found[k][1]), k))[:2]
    content = digest(" ".join(sorted(texts[k] for k in longest)))
    heading = " ".join(text for place, text, _ in found if place.endswith("/h1"))
    title = TITLE.search(page)
    named = heading or (title[1] if title else "")
    subject = content if not named or named.isspace() else digest(named)
    return [
        [token, False, 1, {texts[k]: [1, [subject], [content]] for k in numbers}]
        for token, numbers in groups([place + SLOT for place, _, _ in found])
    ]


def _both(first: list, second: list) -> list:
    """Pages and texts of two slots that are one."""
    if not first or not second:
        return first or second
    texts = dict(first[1])
    for text, (count, *seen) in second[1].items():
        if text in texts:
            known = texts[text]
            seen = [a if len(a) >= WITNESSES else sorted({*a, *b})[:WITNESSES] for a, b in zip(known[1:], seen, strict=True)]
            count += known[0]
        texts[text] = [count, *seen]
    return [first[0] + second[0], texts]


def frequent(wrapper: list[list]) -> list[list]:
    """The wrapper without texts that fewer than a quarter of a slot's pages have,
    so that its size doesn't follow the number of pages."""
    return [[token, optional, pages, {t: seen for t, seen in texts.items() if 4 * seen[0] >= pages}] for token, optional, pages, texts in wrapper]


def align(wrapper: list[list], sample: list[list]) -> list[list]:
    """Both expressions in one. Items are [token, optional], with pages and texts
    if known; a repeated group matches a single one, and what only one side has
    becomes optional."""
    left, right = ([item[0].rstrip("+") for item in side] for side in (wrapper, sample))
    if left == right:
        steps = [("equal", 0, len(left), 0, len(right))]
    else:
        steps = SequenceMatcher(None, left, right, autojunk=False).get_opcodes()
    merged: list[list] = []
    for kind, a, b, c, d in steps:
        if kind == "equal":
            merged += [[max(x[0], y[0], key=len), x[1] or y[1], *_both(x[2:], y[2:])] for x, y in zip(wrapper[a:b], sample[c:d], strict=True)]
        else:
            merged += [[item[0], True, *item[2:]] for item in (*wrapper[a:b], *sample[c:d])]
    return merged


def template_texts(wrapper: list[list]) -> tuple[frozenset[tuple[str, str]], frozenset[tuple[str, str]]]:
    """Place and digest of the texts that at least half of a slot's pages share:
    those on pages of different subjects, and those on pages that differ at least
    in content."""
    shared = [
        (token.rstrip("+")[: -len(SLOT)], text, seen)
        for token, _, pages, texts in wrapper for text, (count, *seen) in texts.items() if 2 * count >= pages
    ]
    by_subject, by_content = (frozenset((place, text) for place, text, seen in shared if len(seen[k]) >= WITNESSES) for k in (0, 1))
    return by_subject, by_content | by_subject


def _around_most(elements: list[tuple[str, int]], inside: list[int], sizes: list[int]) -> range:
    """Numbers of the elements within the innermost one that holds more than half of
    the sizes, each of which lies in the element that ``inside`` names. It is an element
    that holds text together, an article as a whole; none if only the page does so."""
    held, last = [0] * len(elements), list(range(len(elements)))
    for element, size in zip(inside, sizes, strict=True):
        held[element] += size
    for element in range(len(elements) - 1, 0, -1):
        around = elements[element][1]
        held[around] += held[element]
        last[around] = max(last[around], last[element])
    core = max((e for e in range(1, len(elements)) if 2 * held[e] > held[0]), default=0)
    while core and elements[core][0] in TEXTUAL:
        core = elements[core][1]
    element = core
    while element:
        core = element if elements[element][0] == "article" else core
        element = elements[element][1]
    return range(core, last[core] + 1) if elements[core][0] not in ("", "html", "body") else range(0)


def own_blocks(page: str, template: tuple[frozenset, frozenset]) -> list[tuple[str, str, bool]]:
    """The page's blocks without those of the template; a text that pages share stays
    if it lies within the element that holds most of the page's own text. Where
    subjects don't tell pages apart, one that has less than a fifth of its text for
    itself is a version of another page, and what they share is its text."""
    elements: list[tuple[str, int]] = []
    inside: list[int] = []
    found = blocks(page, elements, inside)
    by_subject, by_content = template
    if not by_content:
        return found
    elements[0] = ("", 0)
    known = [(place, digest(text)) for place, text, _ in found]
    size = lambda flags: [len(text) * (own and not {"!", "%"} & set(place)) for (place, text, _), own in zip(found, flags, strict=True)]
    own, rest = ([key not in shared for key in known] for shared in (by_content, by_subject))
    own = own if 5 * sum(size(own)) >= sum(size(rest)) else rest
    core = _around_most(elements, inside, size(own))
    return [block for block, new, element in zip(found, own, inside, strict=True) if new or element in core]


def _holds_article(element: str, inside: list[tuple[str, str, bool]], total: int) -> bool:
    """Whether the article goes on in an element whose name says otherwise: it has
    most of the page's running text, or it is a part of the article in paragraphs."""
    mark, start = element[-1], len(element)
    names = {name for place, _, _ in inside for name in place[start:].split("/")}
    running = sum(len(text) for place, text, link in inside if not link and "!" not in place[start:])
    if 2 * running > total and (mark != "%" or names & {"main", "h1"}):
        return True
    prose = sum(len(text) for place, text, link in inside if not link and place.endswith("/p"))
    return mark == "~" and bool({"article", "main"} & set(element.split("/"))) and 2 * prose > sum(len(text) for _, text, _ in inside)


def unmarked(found: list[tuple[str, str, bool]], total: int) -> list[tuple[str, str, bool]]:
    """The blocks without the marks of elements that hold article text after all."""
    kept = []
    for element, part in groupby(found, key=lambda block: (BESIDE.match(block[0]) or [""])[0]):
        inside = list(part)
        if element and element[-1] != "!" and _holds_article(element, inside, total):
            inside = unmarked([(element[:-1] + place[len(element) :], text, link) for place, text, link in inside], total)
        kept += inside
    return kept


def main_text(page: str, template: tuple[frozenset, frozenset] = (frozenset(), frozenset())) -> str:
    """Text of the page without that of the template and what stands beside the
    article: in ``article`` elements, else in ``main``, else anywhere. Character
    references are decoded; white space within a block is one space, and each block
    is a line."""
    own = own_blocks(page, template)
    total = sum(len(text) for place, text, link in own if not link and "!" not in place)
    clean = [(set(place.split("/")), text) for place, text, _ in unmarked(own, total) if not BESIDE.match(place)]
    inside = ([text for names, text in clean if container in names] for container in ("article", "main"))
    best = next(filter(None, inside), [text for _, text in clean])
    lines = (" ".join(html.unescape(text).split()) for text in best)
    return "\n".join(line for line in lines if line)


def infer_wrappers(pages: DataFrame, host: str, html_col: str, group: int = GROUP) -> DataFrame:
    """``host`` and its ``wrapper`` (JSON list of [token, optional, pages, texts])."""

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known: dict[tuple, list[list]] = {}
            for name, page in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                own = page_wrapper(page.as_py() or "")
                key = (name, *(item[0].rstrip("+") for item in own))
                known[key] = align(known[key], own) if key in known else own
            yield pa.RecordBatch.from_arrays([
                pa.array([key[0] for key in known], type=pa.string()),
                pa.array([json.dumps(frequent(w)) for w in known.values()], type=pa.string()),
            ], names=["host", "wrapper"])

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        expressions = [json.loads(s) for s in sorted(rows["wrapper"], key=lambda s: (-len(s), s))]
        wrapper = expressions[0]
        for sample in expressions[1:]:
            wrapper = align(wrapper, sample)
        return pd.DataFrame({"host": [rows["host"].iloc[0]], "wrapper": [json.dumps(frequent(wrapper))]})

    found = materialize(pages.select(F.col(host).alias("host"), html_col).mapInArrow(summarize, "host string, wrapper string"))
    while True:
        most = found.groupBy("host").count().agg(F.max("count")).first()[0] or 0
        parts = -(-most // group)
        dealt = found.withColumn("part", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(max(1, parts))))
        found = materialize(dealt.groupBy("host", "part").applyInPandas(lambda rows: merge(rows), "host string, wrapper string"))
        if parts <= 1:
            return found


def extract_main_text(pages: DataFrame, url_col: str = "url", html_col: str = "html", out: str = "text") -> DataFrame:
    """The table with ``html_col`` replaced by ``out``, the page's main text.

    Hosts come from the URL; pages without one share a wrapper. A null or empty
    page gives an empty text, and so does one without an article. Repeated rows
    stay; an existing column ``out`` is replaced.
    """

    @F.arrow_udf("string")
    def extract(page: pa.Array, wrapper: pa.Array) -> pa.Array:
        known: dict[str, tuple[frozenset, frozenset]] = {}
        found = []
        for text, expression in zip(page.to_pylist(), wrapper.to_pylist(), strict=True):
            if expression not in known:
                known[expression] = template_texts(json.loads(expression))
            found.append(main_text(text or "", known[expression]))
        return pa.array(found, type=pa.string())

    host = F.coalesce(F.lower(F.regexp_extract(url_col, r"^[^/?#]*//([^/?#]*)", 1)), F.lit(""))
    of_host, expression = (spans.free_name(name, pages.columns) for name in ("_host", "_wrapper"))
    hosted = pages.withColumn(of_host, host)
    wrappers = infer_wrappers(hosted, of_host, html_col).select(F.col("host").alias(of_host), F.col("wrapper").alias(expression))
    if (wrappers.agg(F.sum(F.length(of_host) + F.length(expression))).first()[0] or 0) <= MOST_SENT:
        wrappers = F.broadcast(wrappers)
    kept = [c for c in pages.columns if c not in (html_col, out)]
    return hosted.join(wrappers, of_host, "left").select(*kept, extract(html_col, expression).alias(out))
