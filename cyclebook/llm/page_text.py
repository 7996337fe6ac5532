"""Main text of web pages by wrappers inferred from the pages of each host.

A wrapper is a regular expression without unions over a host's tag streams:
nested groups that may be optional or repeated, and slots where the text
differs from page to page.  It is inferred by aligning one page after another
with the expression so far: a tag that only one side has becomes optional, a
neighbour of the same kind makes a group repeated, differing text a slot.
Neighbouring sections are groups of their own, by their position.
The wrapper then tells where the host keeps its main text: in its article or
main element, or else in the smallest group that holds most of the text in
slots.  Sections there whose text is the same on all pages are left out, and so are
those whose class mentions an aside, unless they hold most of the host's text.
A page that lacks the main group is read by an expression of its own.

Aligning is done per task first, then per host in two steps, so no task gathers
all pages of a large host.  Null and empty pages have an empty text; pages
without a host share one wrapper.
"""

from __future__ import annotations

import html
import json
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclebook.llm.common import Scratch, read_table

#: Elements whose content is no text of the page.
HIDDEN = "script|style|noscript|template|textarea|select|iframe|svg|title"
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
#: An opening tag closes an open element of the same set.
IMPLIED_END = tuple(map(frozenset, (("li",), ("dt", "dd"), ("tr",), ("td", "th"), ("option",))))
SECTIONS = frozenset("article aside body div footer form header main nav section table ul ol blockquote".split())
ASIDE_TAGS = frozenset("header nav footer aside form button head dialog".split())
ASIDE_WORDS = frozenset("ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments cookie "
                        "cookies disqus footer menu modal nav navbar navigation newsletter notice popup promo related "
                        "replies respond share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
MAIN_TAGS = ("article", "main")
#: Never an aside, whatever their class says.
KEPT_TAGS = frozenset(("html", "body", *MAIN_TAGS))
#: Without a main element: share of the slot text that the main group holds.
MAIN_SHARE = 0.7
#: Neighbouring sections beyond so many form one repeated group.
MAX_POSITIONS = 20
MERGE_GROUPS = 64
MAX_BROADCAST_HOSTS = 50_000

_TOKEN = re.compile(rf"<!--.*?(?:-->|\Z)|<(?P<hidden>{HIDDEN})\b[^>]*>.*?(?:</(?P=hidden)\s*>|\Z)"
                    r"|<(?P<end>/?)(?P<tag>[a-z][\w:-]*)(?P<rest>(?:\"[^\"]*\"|'[^']*'|[^>\"'])*)>|<[!?/][^>]*>", re.S | re.I)
_WORD_ENDS = re.compile(r"[\s_-]+")
_MARKS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)


def _label(tag: str, rest: str) -> tuple[str, str]:
    """Name of the group, and a mark: "!" if the element is no part of the main text, "?" if its class only hints at it."""
    if tag in KEPT_TAGS:
        return tag, ""
    marks = " ".join(m[1] or m[2] or m[3] or "" for m in _MARKS.finditer(rest)).lower() if rest else ""
    words = set(marks.split())
    if tag in ASIDE_TAGS or words & ASIDE_WORDS:
        return tag, "!"
    if words & {"main", "main-content"} and tag in ("div", "section"):
        return "main", ""
    return tag, "?" if marks and ASIDE_WORDS.intersection(_WORD_ENDS.split(marks)) else ""


def blocks(page: str | None) -> list[tuple[tuple[str, ...], str, int]]:
    """(path of block elements, text, characters inside links) of every block of text, in order."""
    out: list[tuple[tuple[str, ...], str, int]] = []
    path: list[tuple[str, str, Counter]] = []
    top: Counter = Counter()
    text: list[str] = []
    at = linked = links = 0

    def close_block() -> None:
        nonlocal linked
        joined = " ".join(html.unescape("".join(text)).split())
        if joined:
            out.append((tuple(p[1] for p in path), joined, linked))
        text.clear()
        linked = 0

    page = page or ""
    for m in _TOKEN.finditer(page):
        text.append(page[at:m.start()])
        linked += (m.start() - at) * (links > 0)
        at = m.end()
        tag = (m["tag"] or "").lower()
        if tag in INLINE:
            if tag == "br":
                text.append(" ")
            elif tag == "a":
                links = 0 if m["end"] else 1
            continue
        if not tag:
            continue
        close_block()
        if m["end"]:
            if any(p[0] == tag for p in path):
                while path.pop()[0] != tag:
                    pass
            continue
        if path and path[-1][0] == "p":
            path.pop()
        for same in IMPLIED_END:
            if tag in same:
                for i in range(len(path) - 1, -1, -1):
                    if path[i][0] in same:
                        del path[i:]
                        break
                    if path[i][0] in SECTIONS:
                        break
        if tag not in VOID:
            name, mark = _label(tag, m["rest"])
            if tag in SECTIONS and name not in KEPT_TAGS:
                seen = path[-1][2] if path else top
                seen[name, mark] += 1
                if seen[name, mark] > 1:
                    name += f"#{min(seen[name, mark], MAX_POSITIONS)}"
            path.append((tag, name + mark, Counter()))
    text.append(page[at:])
    close_block()
    return out


def expression(page: list[tuple[tuple[str, ...], str, int]]) -> dict:
    """One page as an expression.

    {"n": pages, "g": groups by label, "t": text or null for a slot, "c": characters of that text outside links}
    """
    top: dict = {"n": 1, "g": {}, "c": 0}
    for path, text, linked in page:
        node = top
        for label in path:
            node = node["g"].setdefault(label, {"n": 1, "g": {}, "c": 0})
        node["c"] += max(len(text) - 2 * linked, 0)
        if "t" not in node:
            node["t"] = text[:200]
        elif node["t"] != text[:200]:  # a repeated group
            node["t"] = None
    return top


def aligned(a: dict, b: dict) -> dict:
    """The expression that covers both: groups of one side are optional (their n stays behind their parent's)."""
    out = {"n": a["n"] + b["n"], "c": a["c"] + b["c"], "g": dict(a["g"])}
    for label, group in b["g"].items():
        out["g"][label] = aligned(out["g"][label], group) if label in out["g"] else group
    if "t" in a or "t" in b:
        out["t"] = a.get("t", b.get("t")) if a.get("t", b.get("t")) == b.get("t", a.get("t")) else None
    return out


def _size(node: dict, slots_only: bool) -> int:
    """Characters of a group's text in slots, or of all its text, without asides."""
    own = node["c"] if not slots_only or node.get("t", "") is None else 0
    return own + sum(_size(group, slots_only) for label, group in node["g"].items() if label[-1] != "!")


def main_place(wrapper: dict) -> tuple[list[str], list[list[str]]]:
    """Path of the group that holds the main text (empty if there is none), and of the groups in the page to leave out."""
    slots = _size(wrapper, True) > 0
    total, left_out = _size(wrapper, slots), []

    def inner(node: dict, path: list[str]) -> list[tuple[int, list[str], dict]]:
        """Groups below that are no asides."""
        found = []
        for label, group in node["g"].items():
            size, at = _size(group, slots), [*path, label]
            if label[-1] == "?" and size <= total / 2:
                left_out.append(at)
            elif label[-1] != "!":
                found.append((size, at, group))
        return found

    def marked(node: dict, path: list[str]) -> list[tuple[int, list[str], dict]]:
        found = []
        for size, at, group in inner(node, path):
            found += [(size, at, group)] if at[-1] in MAIN_TAGS else marked(group, at)
        return found

    def fixed(node: dict, path: list[str]) -> None:
        for size, at, group in inner(node, path):
            if size == 0 and slots and group["n"] > 1 and re.split("[#?]", at[-1])[0] in SECTIONS:
                left_out.append(at)
            else:
                fixed(group, at)

    best = max(marked(wrapper, []), key=lambda m: m[0], default=None)
    node, path = (best[2], best[1]) if best else (wrapper, [])
    while not best:
        sections = [g for g in inner(node, path) if re.split("[#?]", g[1][-1])[0] in SECTIONS | {"html"}]
        size, at, group = max(sections, key=lambda g: g[0], default=(0, path, node))
        if size <= MAIN_SHARE * total:
            break
        node, path = group, at
    fixed(node, path)
    return path, left_out


def main_text(page: str | None, place: tuple[list[str], list[list[str]]] | None) -> str:
    """Text blocks of the main group, one to a line."""
    found = blocks(page)
    if not place or not place[0] or not any(list(b[0][:len(place[0])]) == place[0] for b in found):
        place = main_place(expression(found))
    path, left_out = tuple(place[0]), {tuple(p) for p in place[1]}
    return "\n".join(text for where, text, _ in found
                     if where[:len(path)] == path and not any(label[-1] == "!" for label in where)
                     and not any(where[:i] in left_out for i in range(len(path) + 1, len(where) + 1)))


def infer_wrappers(pages: DataFrame, host_col: str = "host", html_col: str = "html") -> DataFrame:
    """``host`` and ``wrapper``, the aligned expression of all its pages as JSON."""
    def per_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: dict[str, dict] = {}
        for pdf in batches:
            for host, page in zip(pdf["host"], pdf["html"]):
                new = expression(blocks(page))
                seen[host] = aligned(seen[host], new) if host in seen else new
        part = TaskContext.get().partitionId() % MERGE_GROUPS
        if seen:
            yield pd.DataFrame({"host": list(seen), "part": part, "wrapper": [json.dumps(w) for w in seen.values()]})

    def merge(pdf: pd.DataFrame) -> pd.DataFrame:
        whole = None
        for text in pdf["wrapper"].sort_values():
            whole = json.loads(text) if whole is None else aligned(whole, json.loads(text))
        return pdf.head(1).assign(wrapper=json.dumps(whole))

    schema = "host string, part int, wrapper string"
    return pages.select(F.col(host_col).alias("host"), F.col(html_col).alias("html")).mapInPandas(per_task, schema) \
        .groupBy("host", "part").applyInPandas(merge, schema) \
        .groupBy("host").applyInPandas(merge, schema).select("host", "wrapper")


def extract_text(pages: DataFrame, url_col: str = "url", html_col: str = "html", text_col: str = "text") -> DataFrame:
    """Add the main text of every page as ``text_col``; other columns stay."""
    host = F.coalesce(F.lower(F.regexp_extract(url_col, r"^[A-Za-z][\w+.-]*://([^/?#]*)", 1)), F.lit(""))

    @F.pandas_udf("string")
    def places(wrappers: pd.Series) -> pd.Series:
        return pd.Series([json.dumps(main_place(json.loads(w))) for w in wrappers], dtype=object)

    @F.pandas_udf("string")
    def read(page: pd.Series, place: pd.Series) -> pd.Series:
        return pd.Series([main_text(h, None if p is None else json.loads(p)) for h, p in zip(page, place)], dtype=object)

    wrappers = infer_wrappers(pages.select(host.alias("host"), F.col(html_col).alias("html")))
    where = Scratch(pages.sparkSession, "wrappers").store(wrappers.select(F.col("host").alias("_host"), places("wrapper").alias("_place")))
    if where.count() <= MAX_BROADCAST_HOSTS:  # a few short labels each
        where = F.broadcast(where)
    # The caller's row travels as one column, so none of its names can clash.
    return pages.select(F.struct("*").alias("_row"), host.alias("_host")).join(where, "_host", "left") \
        .select(*[F.col("_row")[c].alias(c) for c in pages.columns if c != text_col],
                read(F.col("_row")[html_col], F.col("_place")).alias(text_col))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every page: page_id, url, text and n_chars."""
    return extract_text(read_table(spark, base_dir, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
