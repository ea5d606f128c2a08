"""Main text of web pages, found with a style tree for each site.

The pages of a host are merged into one tree of their elements (tag, class and id; containers
without either are told apart by their place among the like). What an element holds on a site tells what it is for: menus, notices and footers
repeat their layout and their text from page to page, articles don't. Both are measured as
entropy over the host's pages, and branches of low importance are cut from every page.

Markup that names its purpose (``nav``, ``footer``, ``class="ad"``) is believed, as is an
``article`` or ``main`` element, so that hosts with few pages are read well too.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.common import stored

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|title|iframe|svg|select|button)\b(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+>.*?(?:</(?P=raw)\s*>|(?=<(?:button|select)\b)(?=<(?P=raw)\b)|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attributes>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<[!/?a-zA-Z][^>]*(?:>|\Z)"
    r"|(?P<text>[^<]+|<)",
    re.DOTALL | re.IGNORECASE,
)
_NAMES = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong"
    " sub sup time tt u var wbr td th".split()
)
#: Elements that an open paragraph can't hold; they end it.
ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr"
    " main menu nav ol p pre section table ul li dt dd".split()
)
#: Elements whose end tag may be missing: each ends those of its kind that are still open.
ENDS_ALIKE = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "option": ("option",),
    "tr": ("tr",),
    "thead": ("tr", "thead", "tbody", "tfoot"),
    "tbody": ("tr", "thead", "tbody", "tfoot"),
    "tfoot": ("tr", "thead", "tbody", "tfoot"),
}
#: Elements nested deeper share the branch of the one at this depth, so that a branch's name stays short.
MAX_DEPTH = 512
#: Elements that pages use for layout. Without class and id, the first of them in their parent are branches of their own.
CONTAINERS = frozenset("div section table ul ol dl".split())
PLACES = 8
_PLACE = re.compile(r"~\d+(?=/|$)")
NOISE_TAGS = frozenset("head nav footer aside form menu dialog".split())
NOISE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments consent cookie"
    " cookies disclaimer disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice notices pagination popup promo"
    " promotion related replies reply respond share sharing sidebar signup social sponsor sponsored subscribe widget".split()
)
LANDMARKS = frozenset(["article", "main", "role=main"])


def _name(tag: str, attributes: str) -> tuple[str, bool]:
    """An element's name in the style tree, and whether it declares itself as something else than main text."""
    words, noise = [tag], tag in NOISE_TAGS
    for kind, *values in _NAMES.findall(attributes) if "=" in attributes else ():
        value = re.sub(r"\d+", "0", "".join(values).lower())
        if kind.lower() == "role":
            words.append(f"role={value}")
            noise |= value in ("navigation", "banner", "contentinfo", "complementary", "search", "form")
        else:
            words += value.split()
            noise |= not NOISE_WORDS.isdisjoint(re.split(r"[^a-z]+", value)) and tag not in ("html", "body")
    return ".".join(words), noise


class Block:
    """A stretch of text inside one block element: its branch in the tree, its words, and what markup says about it."""

    __slots__ = ("path", "text", "declared_noise", "main")

    def __init__(self, path: str, text: str, declared_noise: bool, main: bool):
        self.path, self.text, self.declared_noise, self.main = path, text, declared_noise, main


def _without_open_ends(page: str) -> str:
    """The page with controls and drawings that never end turned into plain text, so that they don't hide what follows."""
    for tag in ("button", "select", "svg", "noscript", "template"):
        last = max((found.start() for found in re.finditer(f"</{tag}", page, re.IGNORECASE)), default=0)
        page = page[:last] + re.sub(rf"<{tag}\b", " <b", page[last:], flags=re.IGNORECASE)
    return page


def read_page(page: str | None) -> tuple[list[Block], dict[str, list[str]]]:
    """Text blocks of a page in order, and for each branch the sequence of elements it holds."""
    blocks: list[Block] = []
    layout: dict[str, list[str]] = {}
    # tag, path, elements on the way that declare themselves as noise, main text
    open_tags: list[tuple[str, str, tuple[str, ...], bool]] = [("", "", (), False)]
    noise_of: list[tuple[str, ...]] = []
    landmarks: list[tuple[str, ...]] = []
    parts: list[str] = []
    places: list[dict[str, int]] = [{}]  # for each open element, how many plain containers of each kind it holds so far

    def flush() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            _, path, noise, main = open_tags[-1]
            blocks.append(Block(path, text, bool(noise), main))
            noise_of.append(noise)

    def close(at: int) -> None:
        flush()
        del open_tags[at:], places[at:]

    for token in _TOKEN.finditer(_without_open_ends(page or "")):
        if (text := token["text"]) is not None:
            parts.append(text)
            continue
        if token["tag"] is None:
            continue
        tag, attributes = token["tag"].lower(), token["attributes"]
        if token["close"]:
            at = next((i for i in range(len(open_tags) - 1, 0, -1) if open_tags[i][0] == tag), 0)
            if at:
                close(at)
            elif tag in ("td", "th"):
                parts.append(" ")
            elif tag not in INLINE:
                flush()
            continue
        if tag in INLINE:
            if tag in ("br", "td", "th"):
                parts.append(" ")
            continue
        flush()
        if tag in VOID:
            continue
        if tag in ENDS_PARAGRAPH and open_tags[-1][0] == "p":
            close(len(open_tags) - 1)
        while open_tags[-1][0] in ENDS_ALIKE.get(tag, ()):
            close(len(open_tags) - 1)
        name, noise = _name(tag, attributes)
        _, path, noise_above, main = open_tags[-1]
        if tag == "header" and not main:
            noise = True
        layout.setdefault(path, []).append(name)
        landmark = not LANDMARKS.isdisjoint(name.split("."))
        if name in CONTAINERS:
            places[-1][name] = place = min(places[-1].get(name, 0) + 1, PLACES)
            name = f"{name}~{place}"
        places.append({})
        if len(open_tags) <= MAX_DEPTH:
            path = f"{path}/{name}"
            noise_here = (*noise_above, path) if noise else noise_above
        else:
            noise_here = noise_above or ((path,) if noise else ())
        if landmark:
            landmarks.append(noise_here)
        open_tags.append((tag, path, noise_here, main or landmark))
    flush()
    believed = _wrappers(blocks, noise_of, landmarks)
    if believed:
        for block, noise in zip(blocks, noise_of, strict=True):
            block.declared_noise = not believed.issuperset(noise)
    return blocks, layout


def _wrappers(blocks: list[Block], noise_of: list[tuple[str, ...]], landmarks: list[tuple[str, ...]]) -> set[str]:
    """Elements that hold the page's main text, though their names speak of something else (``has-sidebar``).

    They lie on the way to the page's landmark, the first with the fewest such names above it; on
    a page without landmarks they hold nearly all text that isn't in a menu or the like.
    """
    if landmarks:
        return set(min(landmarks, key=len))
    held: dict[str, int] = {}
    total = 0
    for block, noise in zip(blocks, noise_of, strict=True):
        if any(path.rpartition("/")[2].partition(".")[0] in NOISE_TAGS for path in noise):
            continue
        total += len(block.text)
        for path in set(noise):
            held[path] = held.get(path, 0) + len(block.text)
    return {path for path, size in held.items() if size > 0.9 * total}


def _host(url: str | None) -> str:
    return re.split(r"[/?#]", (url or "").partition("://")[2], maxsplit=1)[0].lower()


def low_importance(pages: DataFrame, threshold: float) -> DataFrame:
    """``host`` and ``branches``: for each host, the branches of its style tree that carry no content of their own.

    A branch's importance is one minus the mean evenness with which its texts (and, with less
    weight, its layouts) spread over the host's pages: 0 if all pages show the same, 1 if each
    shows its own. Texts count once however many pages copy them, so a site full of copied
    articles keeps them; and a branch is cut only if it is much less important than the site.
    """

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for url, page in zip(batch["url"], batch["html"], strict=True):
                blocks, layout = read_page(page)
                host = _host(url)
                own = {(block.path, 1, xxhash.xxh3_64_intdigest(block.text) >> 1) for block in blocks}
                own |= {
                    (path, 0, xxhash.xxh3_64_intdigest(" ".join(names)) >> 1)
                    for path, names in layout.items()
                    if any(path == text_path or text_path.startswith(path + "/") for text_path, kind, _ in own if kind)
                }
                rows += [(host, *feature) for feature in own]
                rows.append((host, "", 2, 0))
            yield pd.DataFrame(rows, columns=["host", "path", "kind", "feature"])

    seen = (
        pages.select("url", "html")
        .mapInPandas(features, "host string, path string, kind int, feature bigint")
        .groupBy("host", "path", "kind", "feature")
        .count()
    )
    seen = stored(seen, "style-features")
    counted = seen.groupBy("host", "path", "kind").agg(
        F.count("*").alias("features"), F.sum(F.log("count")).alias("spread"), F.sum("count").alias("pages")
    )
    counted = stored(counted, "style-tree")
    sizes = counted.filter("kind = 2").select("host", F.col("pages").alias("host_pages"))
    # Each branch holds what the branches below it hold.
    steps = F.split("path", "/")
    above = F.transform(F.sequence(F.lit(1), F.size(steps)), lambda n: F.array_join(F.slice(steps, 1, n), "/"))
    branches = (
        counted.filter("kind < 2")
        .select("host", F.explode(above).alias("path"), "kind", "features", "spread")
        .groupBy("host", "path")
        .agg(
            *(
                F.sum(F.when(F.col("kind") == kind, F.col(value))).alias(f"{value}_{kind}")
                for kind in (0, 1)
                for value in ("features", "spread")
            )
        )
        .join(sizes, "host")
    )
    # A few more pages than there are: little evidence leaves a branch important.
    even = F.log(F.col("host_pages") + 8)
    texts, layouts = (F.coalesce(F.col(f"spread_{k}") / F.col(f"features_{k}"), F.lit(0.0)) / even for k in (1, 0))
    rated = branches.select("host", "path", (1 - 0.9 * texts - 0.1 * layouts).alias("importance"))
    site = rated.filter("path = ''").select("host", F.col("importance").alias("site"))
    # A single text is a leaf of its branch, wherever that lies among its like; most pages must show
    # it, so that copied articles stay.
    repeated = (
        seen.filter("kind = 1")
        .groupBy("host", F.regexp_replace("path", _PLACE.pattern, "").alias("path"), "feature")
        .agg(F.sum("count").alias("count"))
        .filter("count > 4")
        .join(sizes, "host")
        .filter(F.col("count") > (F.col("host_pages") + 8) / 2)
        .select("host", F.concat_ws("#", "path", "feature").alias("path"))
    )
    return (
        rated.join(site, "host")
        .filter((F.col("importance") < threshold * F.col("site")) & (F.col("path") != ""))
        .select("host", "path")
        .union(repeated)
        .groupBy("host")
        .agg(F.collect_list("path").alias("branches"))
    )


def _leaf(block: Block) -> str:
    return f"{_PLACE.sub('', block.path)}#{xxhash.xxh3_64_intdigest(block.text) >> 1}"


def main_text(blocks: list[Block], cut: set[str]) -> str:
    """Blocks of main text joined by new lines.

    If the page marks its main text with a landmark, that is what counts, and within it only
    elements with a class or id of their own can be cut for low importance. Texts that most of
    the site's pages repeat are cut everywhere, unless they are the better part of the page: then
    it is a copy of an article.
    """
    marked = any(block.main and not block.declared_noise for block in blocks)

    def keep(block: Block) -> bool:
        if block.declared_noise or marked and not block.main:
            return False
        path, plain = block.path, True
        while path and cut:
            parent, _, name = path.rpartition("/")
            plain = marked and ("." not in name or not LANDMARKS.isdisjoint(name.split(".")))
            if path in cut and not plain:
                return False
            path = parent
        return True

    kept = [block for block in blocks if keep(block)]
    own = [block for block in kept if _leaf(block) not in cut] if cut else kept
    if 2 * sum(len(block.text) for block in own) > sum(len(block.text) for block in kept):
        kept = own
    return "\n".join(block.text for block in kept)


def extract_text(pages: DataFrame, threshold: float = 0.6) -> DataFrame:
    """``page_id``, ``url`` and main ``text`` of each row of ``pages`` (``page_id``, ``url``, ``html``).

    White space within a block becomes one space, character references are decoded, and blocks
    are joined by new lines. A null or empty page gives an empty text; pages without a host in
    their URL form one site. Rows come back one for one. Other columns are not read.

    The table is read twice. Only hashes are shuffled, already combined where the pages lie, and
    pages are never gathered by host, so a site of any size is spread over all tasks.
    """
    trees = stored(low_importance(pages, threshold), "low-importance")
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^.*?://([^/?#]*)", 1))
    named = pages.select("page_id", "url", "html", host.alias("host"))

    @F.pandas_udf("string")
    def extracted(htmls: pd.Series, branches: pd.Series) -> pd.Series:
        sets = {}
        out = []
        for page, cut in zip(htmls, branches, strict=True):
            key = tuple(cut) if cut is not None else ()
            out.append(main_text(read_page(page)[0], sets.setdefault(key, set(key))))
        return pd.Series(out, dtype=object)

    return named.join(trees, "host", "left").select("page_id", "url", extracted("html", "branches").alias("text"))
