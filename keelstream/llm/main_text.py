"""Main text of web pages: the contiguous run of words and tags with the highest score."""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A comment, an element whose content is no markup, another tag, or text. A tag whose quote is never closed ends at
#: the next ``>``. Each form takes all that it has looked at, so a page of any shape is read once.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg|iframe)\b[^>]*>.*?(?:</\1\s*+>|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*+)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+(?:[\"'][^>]*+)?)(>|\Z)|([^<]+|<)",
    re.S | re.I,
)
#: Elements that end a line of text.
BLOCKS = set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section summary table tbody td tfoot th thead title tr ul".split()
)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements around the main text, and words in a class, id or role that mark others as such.
AROUND = set("head nav footer aside form button select dialog menu".split())
#: Those that never wrap a whole page.
APART = AROUND - {"form"} | {"header"}
MARKED = re.compile(
    r"(?:^|(?<!\bhas)(?<!\bno)(?<!\bwith)(?<!\bwithout)[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|discussion|disqus|footer|gdpr|login|masthead|menu|modal|nav"
    r"|navbar|navigation|newsletter|notices?|pager|pagination|popup|promo\w*|related|replies|respond|search|share|sharing|side|sidebar|signup|site-header|social|sponsor\w*|subscribe|toolbar|topbar|widget)(?=$|[\s_-])",
    re.I,
)
#: Elements whose id often repeats their heading, and so says nothing about their place on the page.
WRITTEN = set("h1 h2 h3 h4 h5 h6 p section li dt dd figure table blockquote".split())
NAMED = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)


def is_marked(tag: str, attributes: str, inside: bool) -> bool:
    """Whether a class, role or id marks an element as lying around the main text.

    Inside an article, an id counts only if it is such a word and nothing else.
    """
    for kind, *values in NAMED.findall(attributes):
        value = "".join(values)
        found = MARKED.search(value)
        if found and (kind.lower() != "id" or (tag not in WRITTEN and (not inside or found.group() == value))):
            return True
    return False


def unmarked_words(parents: list[int], marks: list[bool], words: list[int]) -> int:
    """Words that lie in no marked element. Parents come before their children."""
    around = list(marks)
    for k in range(1, len(parents)):
        around[k] = around[k] or around[parents[k]]
    return sum(n for n, a in zip(words, around, strict=True) if not a)


def tokens(page: str) -> Iterator[tuple[str, str, bool]]:
    """(tag or "", text, whether it lies around the main text) for every tag and text of a page.

    The mark of an element doesn't count if the element is a wrapper of the main text, such as a form around the
    whole page: if it holds the ``main`` element or else the first article, or, on a page with neither, most words.
    """
    found: list[tuple[str, str, int]] = []
    # By element, the page itself first: its parent, its tag, whether it is marked, and the words in it.
    parents, names, marks, words = [0], [""], [False], [0]
    open_tags: list[tuple[str, int]] = []
    depth: Counter[str] = Counter()
    main = article = 0

    def leave() -> str:
        name = open_tags.pop()[0]
        depth[name] -= 1
        return name

    for _, closing, tag, attributes, end, text in TOKEN.findall(page):
        if tag and not end:
            # A tag that the page breaks off in is text, such as "a <b".
            tag, text = "", f"<{closing}{tag}{attributes}"
        at = open_tags[-1][1] if open_tags else 0
        if text:
            words[at] += len(text.split())
            found.append(("", text, at))
        elif tag:
            tag = tag.lower()
            if closing:
                if depth[tag]:
                    while leave() != tag:
                        pass
                found.append((f"/{tag}", "", at))
                continue
            if tag in BLOCKS and open_tags and open_tags[-1][0] == "p":
                leave()
                at = open_tags[-1][1] if open_tags else 0
            inside = depth["article"] + depth["main"] > 0
            named = tag not in ("html", "body", "main") and is_marked(tag, attributes, inside)
            parents.append(at)
            names.append(tag)
            marks.append(tag in AROUND or (tag == "header" and not inside) or (named and tag != "article"))
            words.append(0)
            at = len(parents) - 1
            if tag == "main":
                main = main or at
            elif tag == "article" and not article and not named and not any(depth[name] for name in APART):
                article = at
            if tag not in VOID:
                open_tags.append((tag, at))
                depth[tag] += 1
            found.append((tag, "", at))
    free = unmarked_words(parents, marks, words)
    for k in range(len(parents) - 1, 0, -1):
        words[parents[k]] += words[k]
    if at := main or article:
        while at:
            marks[at], at = False, parents[at]
    else:
        for k, name in enumerate(names):
            # Long comments beside a short text hold most words too, but leave more than a tenth of them outside.
            if marks[k] and name not in APART and 2 * words[k] > words[0] and (name == "form" or words[k] > 9 * free):
                marks[k] = False
    for k in range(1, len(parents)):
        marks[k] = marks[k] or marks[parents[k]]
    for tag, text, at in found:
        yield tag, text, marks[at]


def count_tokens(page: str) -> tuple[Counter[str], Counter[str]]:
    """How often each tag, and words, occur inside and outside of a page's ``article`` elements."""
    inside, outside, depth = Counter(), Counter(), 0
    for tag, text, around in tokens(page):
        depth = max(0, depth - (tag == "/article"))
        (inside if depth else outside)["around" if around else tag or "word"] += len(text.split()) if text else 1
        depth += tag == "article"
    return inside, outside


def learn_weights(counts: dict[str, tuple[int, int]]) -> dict[str, float]:
    """Scores of words and tags from how often each occurs inside and outside the main text of labelled pages.

    A score is the log of how much more often the token occurs inside than outside. Words score between 0.1
    and 1 and tags at most -0.05; one never seen scores -0.2. What lies around the main text is left out of it
    anyway, so each token there costs little, and an advert doesn't cut an article in two.
    """
    known = {"around": (0, 0), "word": (0, 0), **counts}
    odds = {k: math.log((inside + 0.5) / (outside + 0.5)) for k, (inside, outside) in known.items()}
    weights = {k: max(-10.0, min(-0.05, v)) for k, v in odds.items()}
    return weights | {"word": min(1.0, max(0.1, odds["word"])) if counts else 1.0, "around": max(-0.1, weights["around"])}


def extract(page: str | None, weights: dict[str, float]) -> str:
    """The best-scoring region's blocks, one per line, without what lies around the main text."""
    found = list(tokens(page or ""))
    total, start, best, region = 0.0, 0, 0.0, (0, 0)
    for k, (tag, text, around) in enumerate(found):
        total += (len(text.split()) if text else 1) * weights.get("around" if around else tag or "word", -0.2)
        if total <= 0:
            total, start = 0.0, k + 1
        elif total > best:
            best, region = total, (start, k + 1)
    blocks, block = [], []
    for tag, text, around in [*found[slice(*region)], ("p", "", False)]:
        if text and not around:
            block.append(text)
        elif tag.lstrip("/") in BLOCKS:
            blocks.append(" ".join(html.unescape("".join(block)).split()))
            block = []
        elif tag == "br":
            block.append(" ")
    return "\n".join(b for b in blocks if b)


def train_page_weights(pages: DataFrame, rows: int = 2000, page: str = "html") -> dict[str, float]:
    """Weights from at most ``rows`` different pages with an ``article`` element, those with the smallest hashes.

    Tokens are counted where the pages are; one row for each kind of token reaches the driver.
    """
    column = F.col(f"`{page}`")
    labelled = pages.where(F.lower(column).contains("</article>")).select(F.xxhash64(column).alias("key"), column.alias("html"))
    chosen = labelled.select("key").distinct().orderBy("key").limit(rows).agg(F.max("key")).first()[0]
    if chosen is None:
        return learn_weights({})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in batches:
            for html_text in part["html"]:
                inside, outside = count_tokens(html_text)
                yield pd.DataFrame([(k, inside[k], outside[k]) for k in {*inside, *outside}], columns=["token", "inside", "outside"])

    counted = labelled.where(F.col("key") <= chosen).dropDuplicates(["key"]).mapInPandas(count, "token string, inside long, outside long")
    return learn_weights({r.token: (r.inside, r.outside) for r in counted.groupBy("token").agg(F.sum("inside").alias("inside"), F.sum("outside").alias("outside")).collect()})


def extract_main_text(pages: DataFrame, weights: dict[str, float], page: str = "html", keep: list[str] | None = None) -> DataFrame:
    """The ``keep`` columns (all by default) with ``text`` and ``n_chars``, its code points.

    A null or empty page has an empty text. Repeated rows stay, and columns with the results' names are replaced.
    """
    names = [c for c in (pages.columns if keep is None else keep) if c not in ("text", "n_chars")]
    source = pages.select(*[F.col(f"`{c}`") for c in names], F.col(f"`{page}`").alias("_page"))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            texts = [extract(p, weights) for p in rows["_page"]]
            yield rows.drop(columns="_page").assign(text=texts, n_chars=[len(t) for t in texts])

    return source.mapInPandas(read, type(source.schema)(source.schema.fields[:-1]).add("text", "string").add("n_chars", "long"))
