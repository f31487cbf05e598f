"""Main text of web pages by wrapper inference.

Pages of one host come from the same template.  Their token streams are
aligned one after the other into a regular expression without alternatives:
text that differs becomes a slot, what only some pages have becomes optional,
and rows that follow each other become a repeated group.  The wrapper tells
which container holds the article and which texts belong to the template.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from difflib import SequenceMatcher
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from socialspark.llm.common import batch, bound_batches
from socialspark.session import cut_lineage

PAGES_PER_HOST = 8
LONGEST_ROW = 12  # tokens of a repeated group
DEEPEST_PATH = 128  # containers named in a path; text below that depth counts with the last of them

# Nothing here backtracks, so broken markup takes no longer than sound markup.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|iframe|textarea|title)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+(?:\"[^\"]*+\"|'[^']*+')|=|[^>=]++)*+)(?:>|\Z)|<[!?/][^>]*+(?:>|\Z)|[^<]++|<",
    re.S | re.I)
_NAMED = re.compile(r"\b(class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+)", re.I)
_INLINE = frozenset("a abbr b bdi bdo cite code data dfn em font i kbd mark q s samp small span strike strong sub sup "
                    "time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_CONTAINERS = frozenset("html body div section article main aside nav header footer form table ul ol dl figure "
                        "fieldset details dialog menu".split())
_OTHER_PARTS = frozenset("nav header footer aside menu dialog".split())
# Controls and drawings, whose text is no prose.  They end at these tags even if left open.
_CONTROLS = frozenset("button select svg".split())
_NO_CONTROL = _CONTAINERS | frozenset("p h1 h2 h3 h4 h5 h6 li tr td th dt dd pre blockquote hr".split())
# A form around any of these is the frame of the page.
_SECTIONS = frozenset("article main nav aside header footer h1".split())

# Names of parts that are not the article: as first word, as main word, and as end of a joined word.
_OTHER_FIRST = frozenset("ad ads advert adverts advertisement breadcrumb breadcrumbs cookie cookies disqus newsletter "
                         "promo promoted related sponsored subscribe".split())
_OTHER_MAIN = _OTHER_FIRST | frozenset(
    "banner comment comments complementary consent contentinfo footer header masthead menu nav navbar navigation notice "
    "popup replies respond search share sharing sidebar social toolbar widget".split())
_OTHER_ENDS = ("banner", "breadcrumbs", "comments", "footer", "menu", "navbar", "sidebar", "toolbar", "topnav")
# Words that say how a container is laid out, not what it holds.
_LAYOUT = frozenset("area bar block body bottom box button buttons column container content group icons inner item items "
                    "left links list outer panel right row section slot text thread top unit wrap wrapper".split())
_STATES = frozenset("has hide is no show with without".split())
_BLANK = re.compile(r"\s+")
_OUT = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("text", pa.string())])


@dataclass
class Block:
    """A run of text between block tags, with the containers around it."""

    text: str
    path: tuple[str, ...]
    other: bool  # in a menu, footer, advert or the like
    linked: bool
    article: bool  # in a container marked as the article
    form: int  # number of the innermost form around it, 0 for none


def names_other_part(names: str, in_article: bool) -> bool:
    """Whether a container's class, id or role names a menu, notice, advert or the like.

    The main word of a name decides: ``share-buttons`` are for sharing, a
    ``share-price`` is not, and ``has-sidebar`` tells what lies beside.
    """
    for name in names.split():
        words = [w for w in re.split(r"[^a-z]+", name) if w]
        if not words or words[0] in _STATES:
            continue
        main = next((w for w in reversed(words) if w not in _LAYOUT), words[0])
        if in_article and main == "header":
            continue
        if words[0] in _OTHER_FIRST or main in _OTHER_MAIN or main.endswith(_OTHER_ENDS):
            return True
    return False


class Container(NamedTuple):
    """An open container; what its parents say holds for it too."""

    name: str = ""
    path: tuple[str, ...] = ()
    other: bool = False
    article: bool = False
    form: int = 0


def blocks(page: str) -> tuple[list[Block], list[str]]:
    """The text blocks of a page and its stream of block tags, ``#`` for a text."""
    found, stream, held = [], [], []
    open_, names_open = [Container()], Counter()
    links = linked = forms = 0
    frames: set[int] = set()
    control = ""

    def close_block() -> None:
        nonlocal linked
        if held:
            if text := _BLANK.sub(" ", html.unescape("".join(held))).strip():
                at = open_[-1]
                found.append(Block(text, at.path, at.other, bool(linked), at.article, at.form))
                stream.append("#")
            held.clear()
        linked = 0

    for token in _TOKEN.finditer(page):
        name = token[3]
        if name is None:
            if not control and (token[0][:1] != "<" or token[0] == "<"):
                held.append(token[0])
                linked += links > 0
            continue
        name = name.lower()
        if control and name not in _NO_CONTROL:
            control = "" if token[2] and name == control else control
            continue
        control = ""
        if name in _CONTROLS:
            control = "" if token[2] or token[4].endswith("/") else name
            continue
        if name in _INLINE:
            links = max(0, links + (-1 if token[2] else 1)) if name == "a" else links
            continue
        close_block()
        if name in _SECTIONS:
            frames.add(open_[-1].form)
        if name in _CONTAINERS:
            if token[2]:
                while names_open[name]:
                    closed = open_.pop().name
                    names_open[closed] -= 1
                    if closed == name:
                        break
            elif not token[4].endswith("/"):
                around = open_[-1]
                names = " ".join(value.strip("\"'").lower() for _, value in _NAMED.findall(token[4]))
                other = around.other or name in _OTHER_PARTS and not (name == "header" and around.article) \
                    or (around.article or name not in ("html", "body", "article", "main")) \
                    and names_other_part(names, around.article)
                forms += name == "form"
                path = around.path
                if len(path) < DEEPEST_PATH:
                    path += (f"{name}.{names}" if names else name,)
                open_.append(Container(name, path, other, around.article or name in ("article", "main"),
                                       forms if name == "form" else around.form))
                names_open[name] += 1
        if name not in _VOID:
            stream.append(f"{token[2]}{name}")
    close_block()
    for block in found:
        block.other |= block.form > 0 and block.form not in frames
    return found, stream


def fold(stream: list[str]) -> list[str]:
    """Replace rows that repeat side by side by one row, its first token marked ``+``."""
    out: list[str] = []
    for token in stream:
        out.append(token)
        for n in range(1, min(LONGEST_ROW, len(out) // 2) + 1):
            row, before = out[-n:], out[-2 * n:-n]
            if row[-1] == before[-1].rstrip("+") and row == [t.rstrip("+") for t in before]:
                del out[-n:]
                out[-n] = out[-n].rstrip("+") + "+"
                break
    return out


@dataclass
class Wrapper:
    """The expression of a host's pages, where their article lies and what the template says itself."""

    expression: list[str] = field(default_factory=list)
    main: str = ""
    fixed: frozenset[str] = frozenset()


def align(wrapper: list[str], page: list[str]) -> list[str]:
    """Generalise a wrapper so that it also covers a page: mismatches become optional (``?``)."""
    plain = [t.rstrip("?+") for t in wrapper]
    other = [t.rstrip("+") for t in page]
    out: list[str] = []
    for kind, a, b, c, d in SequenceMatcher(None, plain, other, autojunk=False).get_opcodes():
        if kind == "equal":
            out += [w if p[-1] != "+" or "+" in w else f"{q}+{'?' * w.endswith('?')}"
                    for w, p, q in zip(wrapper[a:b], page[c:d], plain[a:b])]
        else:
            out += [w if w.endswith("?") else w + "?" for w in wrapper[a:b]]
            out += [p + "?" for p in page[c:d]]
    return out


def infer(pages: list[str]) -> Wrapper:
    """The wrapper of some pages of one host.

    Texts that all pages have enter the expression as they are (in quotes), any
    other text as a slot.  Those that the pages also have at the same place are
    the template's own; the rest of them, and what fills the slots, is content.
    """
    expression: list[str] = []
    read = [blocks(page) for page in {p: None for p in pages}]
    texts = Counter(t for found, _ in read for t in {b.text for b in found})
    shared = {t for t, n in texts.items() if len(read) > 2 and n == len(read)}
    for found, stream in read:
        own = iter(found)
        stream = fold([t if t != "#" or (text := next(own).text) not in shared else f'"{text}"' for t in stream])
        expression = align(expression, stream) if expression else stream
    fixed = {t.rstrip("+")[1:-1] for t in expression if t[0] == '"' and t[-1] != "?"}
    fixed = frozenset(fixed) if len(fixed) < len(texts) else frozenset()
    size: Counter = Counter()
    for b in (b for found, _ in read for b in found):
        if not b.other and not b.linked and b.text not in fixed:
            for depth in range(1, len(b.path) + 1):
                size["/".join(b.path[:depth])] += len(b.text)
    whole = max(size.values(), default=0)
    # The innermost container that still holds nearly all running text.
    main = max((p for p, n in size.items() if n >= 0.9 * whole), key=lambda p: p.count("/"), default="")
    return Wrapper(expression, main, fixed)


def extract(page: str, wrapper: Wrapper) -> str:
    """The article's blocks in page order, joined by one space."""
    found = [b for b in blocks(page)[0] if not b.other]
    article = [b for b in found if b.article]
    if not article:
        inside = [b for b in found if ("/".join(b.path) + "/").startswith(wrapper.main + "/")] if wrapper.main else []
        article = [b for b in inside or found if b.text not in wrapper.fixed]
    return " ".join(b.text for b in article)


def main_texts(pages: DataFrame, per_host: int = PAGES_PER_HOST) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of every row of ``pages``.

    The wrapper of a host is inferred from at most ``per_host`` of its pages,
    those whose ids hash lowest; it is then applied to all of them.  Null and
    empty pages have an empty text.  Pages without a host share a wrapper.
    Repeated rows are each extracted; other columns are ignored.
    """
    bound_batches(pages.sparkSession)
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^(?:[a-zA-Z][\w+.-]*:)?//([^/?#]*)", 1)), F.lit(""))
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), host.alias("host"))
    order = W.partitionBy("host").orderBy(F.xxhash64("page_id"), "page_id")
    chosen = (pages.select("page_id", host.alias("host")).withColumn("place", F.row_number().over(order))
              .where(F.col("place") <= per_host).select("page_id"))

    def learn(group: pd.DataFrame) -> pd.DataFrame:
        w = infer(group["html"].tolist())
        return pd.DataFrame({"host": group["host"].iloc[:1], "main": [w.main], "fixed": [sorted(w.fixed)]})

    wrappers = cut_lineage(rows.join(chosen.distinct(), "page_id", "left_semi").groupBy("host").applyInPandas(
        learn, "host string, main string, fixed array<string>"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            texts = [extract(page, Wrapper([], main or "", frozenset(fixed or ())))
                     for page, main, fixed in zip(*(b[c].to_pylist() for c in ("html", "main", "fixed")))]
            yield batch(_OUT, b["page_id"], b["url"], texts)

    return (rows.join(wrappers, "host", "left").select("page_id", "url", "html", "main", "fixed")
            .mapInArrow(run, "page_id long, url string, text string"))
