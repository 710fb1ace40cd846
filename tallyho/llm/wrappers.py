"""Main text of web pages by inferred page templates.

Pages of one host come from a few templates. Their element streams are aligned
one after another into a wrapper: a regular expression without alternatives, in
which every element has its children in order. Neighbours of one kind become a
repeated group, elements that some pages lack become optional, and text becomes a
slot, which remembers whether all pages say the same there.

The wrapper shows where a host keeps its articles: in the element made for them,
or else where most of the changing text is, with the headings and introductions
beside it. The text is then read from there, page by page, without menus, adverts,
forms, comments and the like.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b
from html import unescape

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyho.sources.sinks import checkpoint_root

# Comments and elements whose content isn't text, tags, and text. Runs are never given back.
TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(script|style|title|textarea|template|noscript|iframe|svg|select|object)\b[^>]*+>.*?(?:</\1\s*+>|\Z)
    | <([a-z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>
    | <([a-z][^\s/>]*+)([^>]*+)>?
    | </([a-z][^\s>]*+)[^>]*+>?
    | <[!?/][^>]*+>?
    | ([^<]++|<)""",
    re.VERBOSE | re.IGNORECASE | re.DOTALL,
)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
WORD = re.compile(r"[a-z]+")

# Elements that run on within a line, and those without content.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements and words in class, id or role that mark what isn't the article.
ASIDE = frozenset("nav header footer aside form button dialog menu fieldset".split())
ASIDE_WORDS = frozenset(
    """ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments consent contentinfo cookie cookies
    copyright dialog disclaimer disqus footer gdpr header login masthead menu modal nav navbar navigation newsletter notice notices notification
    overlay pager pagination popup promo promoted promotion recommended related replies reply respond search share sharing sidebar signup social
    sponsor sponsored subscribe subscription toolbar widget complementary""".split()
)
# Those for what others wrote or what lies elsewhere, which may be long and made of articles too.
OTHERS_WORDS = frozenset("comment comments disqus promo promoted promotion recommended related replies reply respond sponsored widget".split())
ARTICLE, WHOLE = ("article", "main"), frozenset(("html", "body", "article", "main"))
# An open element of these is closed by a new one of the same group.
CLOSES = {"p": "p", "li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr td th", "td": "td th", "th": "td th", "option": "option"}
#: Deeper elements count as part of the one around them.
DEPTH = 60
#: Elements in a row that a wrapper tells apart by their order, at most.
MOST_IN_ORDER = 100
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())


#: Kinds of aside: by the element itself, by a word for a part of the layout, and by one for others' texts.
BY_NAME, BY_LAYOUT, BY_OTHERS = 1, 2, 3


def aside_kind(name: str, attributes: str, inside_article: bool) -> int:
    """Why an element may be an aside, or 0."""
    if name in ASIDE and not (name == "header" and inside_article):
        return BY_NAME
    if not attributes or name in HEADINGS:
        return 0
    words = {w for m in NAMED.finditer(attributes) for w in WORD.findall((m[1] or m[2] or m[3] or "").lower())}
    words &= ASIDE_WORDS if name not in WHOLE else {"comment", "comments", "reply"}
    if inside_article:  # that of a section, not of the page
        words -= {"header"}
    return 0 if not words else BY_OTHERS if words & OTHERS_WORDS else BY_LAYOUT


#: Name of an element, the kind of aside it may be, and where it begins in the page.
Element = tuple[str, int, int]
#: Elements around a block, its text, and how many of its characters are links.
Block = tuple[tuple[Element, ...], str, int]


def read_blocks(html: str) -> list[Block]:
    """Text of each block with the elements around it, in page order. Asides, scripts
    and styles are left out.

    Words like "sidebar" also mark layouts that have one. So an element isn't an aside
    by its words alone if it holds the page's article or, on a page without one, most
    of the text.
    """
    stack: list[Element] = []
    opened: Counter[str] = Counter()
    asides = links = linked = 0
    parts: list[str] = []
    blocks: list[Block] = []
    # asides by words and articles that are open, by where they begin
    worded: list[tuple[int, int]] = []
    articles: list[int] = []
    around: list[tuple[tuple[tuple[int, int], ...], int | None]] = []
    holders: dict[int, list[int]] = {}
    within: dict[int, int | None] = {}

    def block() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split())
        parts.clear()
        if text:
            blocks.append((tuple(stack[:DEPTH]), text, linked))
            around.append((tuple(worded), articles[-1] if articles else None))
        linked = 0

    def close() -> str:
        nonlocal asides
        name, kind, start = stack.pop()
        opened[name] -= 1
        asides -= kind == BY_NAME
        if worded and worded[-1][0] == start:
            worded.pop()
        if articles and articles[-1] == start:
            articles.pop()
        return name

    for m in TOKEN.finditer(html):
        kind = m.lastindex
        if kind == 7:
            if not asides:
                parts.append(m[7])
                linked += len(m[7]) if links else 0
        elif kind in (3, 5):
            name, attributes = (m[2] or m[4]).lower(), m[3] or m[5]
            if name == "a":
                links = 1
            if name in EMPTY:
                if name in ("br", "hr"):
                    parts.append(" ")
            elif name not in INLINE or aside_kind(name, attributes, True):
                block()
                closes = CLOSES.get(name, "").split()
                while closes and stack and stack[-1][0] in closes:
                    close()
                aside = aside_kind(name, attributes, opened["article"] + opened["main"] > 0)
                if aside > BY_NAME and len(worded) == DEPTH:
                    aside = BY_NAME
                stack.append((name, aside, m.start()))
                opened[name] += 1
                asides += aside == BY_NAME
                if aside > BY_NAME:
                    within[m.start()] = articles[-1] if articles else None
                    worded.append((m.start(), aside))
                elif name in ARTICLE and not asides:
                    articles.append(m.start())
                    holders[m.start()] = [at for at, _ in worded]
        elif kind == 6:
            name = m[6].lower()
            if name == "a":
                links = 0
            if opened[name] > 0:
                block()
                while close() != name:
                    pass
    block()
    if not within:
        return blocks

    held: Counter[int] = Counter()
    sizes: Counter[int] = Counter()
    for (_, text, _), (words, article) in zip(blocks, around):
        for at, _ in words:
            held[at] += len(text)
        if article is not None:
            sizes[article] += len(text)
    total = sum(len(text) for _, text, _ in blocks)
    kinds = dict(w for words, _ in around for w in words)
    others = {at for at, kind in kinds.items() if kind == BY_OTHERS}
    layout = {at for at in others if held[at] > 0.9 * total and all(at in holders[a] for a in sizes)}
    # others' articles say nothing about what is around them
    own = {a: size for a, size in sizes.items() if not others.difference(layout).intersection(holders[a])}
    longest = max(own.values(), default=0)
    layout.update(at for a, size in own.items() if 2 * size >= longest for at in holders[a])
    layout.update(at for at in kinds.keys() - others if held[at] > 0.5 * total and (not own or within[at] is not None))
    return [b for b, (words, _) in zip(blocks, around) if all(at in layout for at, _ in words)]


# A wrapper node is [name, quantifier, children]; a slot is ["#", quantifier, characters, characters of links, pages, text].
# Pages are digests of up to two different pages that say the same in the slot, so copies of a page count once. The text is
# None if it changes from page to page, and a digest if it is long or a page has several there.


def digest(text: str) -> str:
    return "\0" + blake2b(text.encode("utf-8", "surrogatepass"), digest_size=8).hexdigest()


def page_wrapper(html: str) -> list:
    """The wrapper of a single page."""
    root = ["", "", []]
    open_: list[list] = [root]
    path: tuple[Element, ...] = ()
    blocks = read_blocks(html)
    page = digest("\n".join(text for _, text, _ in blocks))
    for around, text, linked in blocks:
        same = next((i for i, (a, b) in enumerate(zip(path, around)) if a != b), min(len(path), len(around)))
        del open_[same + 1 :]
        for name, _, _ in around[same:]:
            child = [name, "", []]
            open_[-1][2].append(child)
            open_.append(child)
        path = around
        open_[-1][2].append(["#", "", len(text), linked, [page], text if len(text) <= 200 else digest(text)])
    return fold(root)


def fold(node: list) -> list:
    """Turn neighbours of one kind into a repeated group, from the leaves up."""
    if node[0] != "#":
        out: list[list] = []
        for child in map(fold, node[2]):
            if out and out[-1][0] == child[0]:
                out[-1] = align(out[-1], child, one_page=True)
                out[-1][1] = "*" if "?" in out[-1][1] or "*" in out[-1][1] else "+"
            else:
                out.append(child)
        node[2] = out
    return node


def align(a: list, b: list, one_page: bool = False) -> list:
    """Generalise two nodes of one name so that the result matches what either does."""
    many, optional = ("+" in a[1] + b[1] or "*" in a[1] + b[1]), ("?" in a[1] + b[1] or "*" in a[1] + b[1])
    quantifier = ("*" if optional else "+") if many else "?" if optional else ""
    if a[0] == "#":
        text = a[5] if a[5] == b[5] else digest(f"{a[5]}\n{b[5]}") if one_page else None
        pages = [] if text is None else a[4] if a[4] == b[4] else sorted({*a[4], *b[4]})[:2]
        return ["#", quantifier, a[2] + b[2], a[3] + b[3], pages, text]
    x, y, out = a[2], b[2], []
    while x and y:
        if x[0][0] == y[0][0]:
            out.append(align(x[0], y[0], one_page))
            x, y = x[1:], y[1:]
            continue
        # a mismatch: one side has something more, up to where the other's next element follows
        i = next((i for i, n in enumerate(x) if n[0] == y[0][0]), None)
        j = next((j for j, n in enumerate(y) if n[0] == x[0][0]), None)
        if j is None or i is not None and i <= j:
            i = i or 1
            out += map(optionally, x[:i])
            x = x[i:]
        else:
            out += map(optionally, y[:j])
            y = y[j:]
    out += map(optionally, x or y)
    return [a[0], quantifier, out if len(out) <= MOST_IN_ORDER else gather(out, one_page)]


def gather(nodes: list[list], one_page: bool) -> list[list]:
    """One repeated group for each kind of element, wherever it stood, so that a wrapper
    doesn't grow with the number of pages. All that was counted stays counted."""
    groups: dict[str, list] = {}
    for node in nodes:
        known = groups.get(node[0])
        groups[node[0]] = [node[0], "*", *align(known, node, one_page)[2:]] if known else node
    return list(groups.values())


def optionally(node: list) -> list:
    return [node[0], {"": "?", "+": "*"}.get(node[1], node[1]), *node[2:]]


def expression(node: list) -> str:
    """The wrapper as a regular expression, for reading."""
    inner = "#" if node[0] == "#" else f"<{node[0]}>{''.join(map(expression, node[2]))}</{node[0]}>"
    return f"({inner}){node[1]}" if node[1] else inner


def article_places(wrapper: list) -> dict:
    """Where a host keeps its articles: the element's names from the root (``at``),
    elements around other text that isn't the template's (``beside``), and what the
    template says in those (``fixed``)."""

    def weight(node: list) -> int:
        return max(0, node[2] - 2 * node[3]) if node[0] == "#" else sum(map(weight, node[2]))

    def own(slot: list) -> bool:
        """Whether the text belongs to its page and not to the template."""
        return slot[5] is None or len(slot[4]) == 1

    def slots(node: list, path: tuple[str, ...], without: list | None = None) -> Iterator[tuple[tuple[str, ...], list]]:
        for child in node[2]:
            if child[0] == "#":
                yield path, child
            elif child is not without:
                yield from slots(child, (*path, child[0]), without)

    def changing(node: list) -> int:
        return sum(weight(s) for _, s in slots(node, ()) if own(s))

    def named(node: list, path: tuple[str, ...]) -> Iterator[tuple[int, tuple[str, ...], list]]:
        if node[0] in ARTICLE:
            yield weight(node), path, node
        elif node[0] != "#":
            for child in node[2]:
                yield from named(child, (*path, child[0]))

    found = max(named(wrapper, ()), key=lambda x: x[:2], default=None)
    # a teaser in an article doesn't make it the page's text
    if found and 2 * changing(found[2]) >= changing(wrapper):
        return {"at": found[1], "beside": [], "fixed": []}
    node, path = wrapper, ()
    while True:
        below = [c for c in node[2] if c[0] != "#"]
        best = max(below, key=weight, default=None)
        if best is None or "+" in best[1] or "*" in best[1] or weight(best) < 0.7 * weight(node):
            break
        node, path = best, (*path, best[0])

    others = [] if node is wrapper else list(slots(wrapper, (), node))
    beside = {p for p, s in others if weight(s) and own(s)}
    fixed = {s[5] for p, s in others if p in beside and not own(s)}
    # headings that many pages share belong to the article if they stand within it
    around = {p[:i] for p in (path, *beside) for i in range(1, len(p)) if p[i - 1] not in ("html", "body")}
    headings = {(p, s[5]) for p, s in others if p and p[-1] in HEADINGS and p[:-1] in around}
    beside |= {p for p, _ in headings}
    return {"at": path, "beside": sorted(beside), "fixed": sorted(fixed - {text for _, text in headings} - {None})}


def extract(html: str, places: dict | None) -> str:
    """Main text of a page. A page that doesn't fit its host's places is read by its own wrapper."""
    blocks = read_blocks(html)
    found: list[str] = []
    for known in (places, None):
        places = known or article_places(page_wrapper(html))
        at, beside, fixed = tuple(places["at"]), set(map(tuple, places["beside"])), set(places["fixed"])
        found, fits = [], False
        for path, text, linked in blocks:
            names = tuple(e[0] for e in path)
            if names[: len(at)] == at:
                found.append(text)
                fits = True
            elif names in beside and 2 * linked < len(text) and not fixed.intersection((text, digest(text))):
                found.append(text)
        if fits or not blocks:
            break
    return " ".join(found)


def host(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(F.lower(url), r"^[a-z][a-z0-9+.-]*://([^/?#]*)", 1), F.lit(""))


#: Hosts that a task holds wrappers of before it hands them on.
HOSTS = 2_000
#: Tasks' wrappers of a host are aligned in so many groups first.
GROUPS = 32
#: Characters of learned places that may be broadcast; more are joined by shuffle.
BROADCAST_CHARS = 32_000_000


def learn_places(pages: DataFrame) -> DataFrame:
    """``host`` and ``places`` (JSON) of every host; ``pages`` has ``host`` and ``html``.

    Every page is learned from. Each task aligns its own pages of a host, so what is
    shuffled grows with the number of hosts and tasks only.
    """

    def fold_pages(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[str, list] = {}
        for df in frames:
            for name, html in zip(df["host"], df["html"]):
                new = page_wrapper(html)
                known[name] = align(known[name], new) if name in known else new
            if len(known) > HOSTS:
                yield pd.DataFrame({"host": list(known), "wrapper": list(map(json.dumps, known.values()))}, dtype=object)
                known = {}
        yield pd.DataFrame({"host": list(known), "wrapper": list(map(json.dumps, known.values()))}, dtype=object)

    def joined(df: pd.DataFrame) -> list:
        whole = None
        for text in df["wrapper"]:
            whole = json.loads(text) if whole is None else align(whole, json.loads(text))
        return whole

    def join_some(df: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"host": df["host"][:1], "wrapper": [json.dumps(joined(df))]}, dtype=object)

    def join_all(df: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"host": df["host"][:1], "places": [json.dumps(article_places(joined(df)))]}, dtype=object)

    wrappers = "host string, wrapper string"
    parts = pages.select("host", "html").where("html is not null").mapInPandas(fold_pages, wrappers)
    some = parts.groupBy("host", F.pmod(F.xxhash64("wrapper"), F.lit(GROUPS)).alias("group")).applyInPandas(join_some, wrappers)
    return some.groupBy("host").applyInPandas(join_all, "host string, places string")


def main_text(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """``pages`` with ``main_text``: the article of each page, blocks joined by a space.

    A NULL or empty page, and one without text, gives an empty string. Pages without
    a URL form one host. Repeated pages are each read. A column named ``main_text``
    is replaced. An empty table gives an empty result.
    """
    checkpoint_root(pages.sparkSession)
    plain = pages.drop("main_text")
    places = learn_places(plain.select(host(plain[url]).alias("host"), plain[html].alias("html"))).checkpoint()
    small = (places.agg(F.sum(F.length("places") + F.length("host"))).first()[0] or 0) <= BROADCAST_CHARS
    places = F.broadcast(places) if small else places

    @F.pandas_udf("string")
    def read(html: pd.Series, places: pd.Series) -> pd.Series:
        known = {p: json.loads(p) for p in places.dropna().unique()}
        return pd.Series([extract(h, known[p]) if h and p else "" for h, p in zip(html, places)], dtype=object)

    found = plain.join(places, host(plain[url]) == places["host"], "left")
    return found.select(*[plain[c] for c in plain.columns], read(plain[html], places["places"]).alias("main_text"))
