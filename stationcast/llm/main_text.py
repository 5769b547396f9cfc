"""Extract the main text of web pages with boosted trees over DOM nodes.

Each element of a page is described by its tag, the words of its class, id
and role, its depth, its place among its siblings and the text, links and tags
below it. Boosted trees give the odds that the element belongs to the article.
The page is then labelled as a whole: outside the article, inside it, or set
aside within it (an advert between paragraphs, say). Below an element that is
set aside nothing returns to the article, so an element and its ancestors
never contradict each other.

The trees learn from pages that this module composes in many layouts, and from
a bounded sample of given pages whose own ``article`` elements label them.
"""

from __future__ import annotations

import random
import re
from html.parser import HTMLParser

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationcast.llm.batches import map_pieces
from stationcast.llm.boosted_trees import BoostedTrees, fit_boosted_trees

#: Given pages that the trees learn from, at most, and the longest of them.
SAMPLE_PAGES = 200
SAMPLE_CHARS = 50_000
COMPOSED_PAGES = 400

# Elements that start and end a block of text.
BLOCKS = frozenset("""address article aside blockquote body center dd details dialog div dl dt fieldset
figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary
table tbody td tfoot th thead tr ul caption""".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements whose text is never shown as text of the page.
HIDDEN = frozenset("head script style noscript template svg title textarea select option iframe object".split())
# An element of the key ends open elements of the values, up to the nearest block that holds both.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
        "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
HOLDERS = frozenset("ul ol menu dl table body html article main section div".split())

ARTICLE_TAGS = frozenset("article main".split())
ASIDE_TAGS = frozenset("nav header footer aside form button dialog menu fieldset".split())
ARTICLE_WORDS = frozenset("article content post entry main story text body prose".split())
ASIDE_WORDS = frozenset("""ad ads advert advertisement advertising sponsor sponsored promo banner nav navbar
navigation menu breadcrumb breadcrumbs header masthead footer sidebar aside widget related recommended
popular share sharing social comment comments discussion reply replies respond disqus cookie cookies
consent notice notification alert gdpr newsletter subscribe signup subscription login search form modal
popup overlay legal copyright pagination pager toolbar tags meta byline author""".split())

_WORDS = re.compile(r"[A-Za-z][a-z]*")
_LABEL = "data-part"


class _Page(HTMLParser):
    """Elements and texts of a page, in page order; broken markup is tolerated."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.names, self.labels = ["html"], [-1], [frozenset()], [None]
        self.texts: list[tuple[int, str]] = []  # (element, text); a border has an empty text
        self.open = [0]
        self.feed(html)
        self.close()

    def parse_marked_section(self, i, report=1):
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:  # an unknown mark such as <![ endif]> is a comment up to the next >
            return self.parse_bogus_comment(i, report)

    def _end_to(self, place: int) -> None:
        del self.open[place:]

    def handle_starttag(self, tag, attrs):
        if tag in ("html", "body") and tag in (self.tags[k] for k in self.open):
            return
        if tag in BLOCKS:
            self.texts.append((self.open[-1], ""))
            for place in range(len(self.open) - 1, 0, -1):  # a block ends an open paragraph
                if self.tags[self.open[place]] == "p":
                    self._end_to(place)
                    break
                if self.tags[self.open[place]] in BLOCKS:
                    break
        if tag in ENDS:
            for place in range(len(self.open) - 1, 0, -1):
                if self.tags[self.open[place]] in ENDS[tag]:
                    self._end_to(place)
                    break
                if self.tags[self.open[place]] in HOLDERS:
                    break
        given = dict(attrs)
        self.tags.append(tag)
        self.parents.append(self.open[-1])
        named = " ".join(given.get(k) or "" for k in ("class", "id", "role"))
        self.names.append(frozenset(w.lower() for w in _WORDS.findall(named)))
        self.labels.append(given.get(_LABEL))
        if tag == "br":
            self.texts.append((self.open[-1], " "))
        if tag not in VOID:
            self.open.append(len(self.tags) - 1)

    def handle_endtag(self, tag):
        if tag in BLOCKS:
            self.texts.append((self.open[-1], ""))
        for place in range(len(self.open) - 1, 0, -1):
            if self.tags[self.open[place]] == tag:
                self._end_to(place)
                break
            if tag not in BLOCKS and self.tags[self.open[place]] in BLOCKS:
                break  # an inline end tag doesn't end a block

    def handle_data(self, data):
        self.texts.append((self.open[-1], data))


def node_features(page: _Page, use_article_tags: bool = True) -> np.ndarray:
    """One row of numbers for each element."""
    n = len(page.tags)
    parents = np.array(page.parents)
    hidden, linked = np.zeros(n, bool), np.zeros(n, bool)
    depth, turn = np.zeros(n), np.zeros(n)
    inside = np.zeros((n, 4))  # article tag, aside tag, article words, aside words: here or above
    own = np.zeros((n, 4))
    children = np.zeros(n)
    for k, (tag, parent, names) in enumerate(zip(page.tags, page.parents, page.names)):
        own[k] = (use_article_tags and tag in ARTICLE_TAGS, tag in ASIDE_TAGS,
                  bool(names & ARTICLE_WORDS), bool(names & ASIDE_WORDS))
        hidden[k], linked[k] = tag in HIDDEN, tag == "a"
        inside[k] = own[k]
        if parent >= 0:
            depth[k], turn[k] = depth[parent] + 1, children[parent]
            children[parent] += 1
            hidden[k] |= hidden[parent]
            linked[k] |= linked[parent]
            inside[k] = np.maximum(inside[k], inside[parent])
    below = np.zeros((n, 4))  # characters, characters in links, elements, sentence marks
    below[:, 2] = 1
    for element, text in page.texts:
        if text and not hidden[element]:
            size = len(text.strip())
            below[element] += (size, size * linked[element], 0, text.count(". ") + text.endswith("."))
    for k in range(n - 1, 0, -1):
        below[parents[k]] += below[k]
    chars, links, elements, marks = below.T
    up = np.maximum(parents, 0)
    kind = np.array([(t == "p", t[0] == "h" and t[1:].isdigit(), t in ("li", "ul", "ol"), t in BLOCKS)
                     for t in page.tags], float)
    return np.column_stack([
        own, inside, kind, hidden, linked, depth, turn, children, children[up], np.log1p(chars),
        links / np.maximum(chars, 1), np.log1p(chars / elements), np.log1p(marks),
        chars / np.maximum(chars[up], 1), links[up] / np.maximum(chars[up], 1), np.log1p(chars[up])])


def _label_page(page: _Page, log_odds: np.ndarray) -> np.ndarray:
    """Which elements are inside the article, in the likeliest consistent labelling."""
    outside, inside, aside = 0, 1, 2
    yes, no = -np.logaddexp(0, -log_odds), -np.logaddexp(0, log_odds)
    best = np.column_stack([no, yes, no])
    turn_in, turn_off = np.zeros(len(best), bool), np.zeros(len(best), bool)
    for k in range(len(best) - 1, 0, -1):
        turn_in[k] = best[k, inside] > best[k, outside]
        turn_off[k] = best[k, aside] > best[k, inside]
        best[page.parents[k]] += (max(best[k, outside], best[k, inside]),
                                  max(best[k, inside], best[k, aside]), best[k, aside])
    state = np.full(len(best), outside)
    for k in range(1, len(best)):
        above = state[page.parents[k]]
        state[k] = (aside if above == aside or above == inside and turn_off[k]
                    else inside if above == inside or turn_in[k] else outside)
    return state == inside


def extract(html: str, trees: BoostedTrees) -> str:
    """Main text of a page: its blocks on lines, each with single spaces."""
    page = _Page(html)
    keep = _label_page(page, trees.log_odds(node_features(page)))
    hidden = [False] * len(page.tags)
    for k, tag in enumerate(page.tags):
        hidden[k] = tag in HIDDEN or k > 0 and hidden[page.parents[k]]
    blocks, block = [], []
    for element, text in [*page.texts, (0, "")]:
        if not text:
            blocks.append(" ".join("".join(block).split()))
            block = []
        elif keep[element] and not hidden[element]:
            block.append(text)
    return "\n".join(b for b in blocks if b)


def compose_page(draw: random.Random) -> str:
    """A made-up page whose elements say in ``data-part`` whether they are main text."""
    words = lambda n: " ".join("".join(draw.choice("aeioubcdlmnrst") for _ in range(draw.randint(2, 9)))
                               for _ in range(n))
    sentence = lambda: words(draw.randint(3, 25)).capitalize() + "."
    plain = draw.random() < 0.4  # a layout of div elements only

    def part(tag: str, name: str, inner: str, label: int) -> str:
        named = f' class="{name}"' if plain or draw.random() < 0.5 else ""
        return f'<{"div" if plain else tag}{named} data-part="{label}">{inner}</{"div" if plain else tag}>'

    links = lambda n: "<ul>" + "".join(f'<li><a href="#">{words(draw.randint(1, 3))}</a></li>'
                                      for _ in range(n)) + "</ul>"
    aside = [lambda: f'<div class="{draw.choice(["ad", "advert", "sponsored", "promo banner"])}" data-part="0">{sentence()}</div>',
             lambda: f'<div class="{draw.choice(["cookie-notice", "alert", "newsletter-signup", "share"])}" data-part="0"><p>{sentence()}</p></div>',
             lambda: part("form", "search-form", f'<label>{words(2)}</label><input><button>{words(1)}</button>', 0),
             lambda: part("aside", draw.choice(["sidebar", "related"]), f"<h3>{words(2)}</h3>" + links(5), 0)]
    body = f"<h1>{words(draw.randint(2, 9))}</h1>" * (draw.random() < 0.8)
    for _ in range(draw.choice([1, 1, 2, 4, 8, 20])):
        kind = draw.random()
        text = " ".join(sentence() for _ in range(draw.choice([1, 1, 2, 5, 12])))
        body += (f"<p>{text}</p>" if kind < 0.7 else f"<p><b>{words(3)}<br><p>{text}</p>" if kind < 0.8
                 else f"<h2>{words(3)}</h2><p>{text} <a href='#'>{words(2)}</a> {sentence()}</p>" if kind < 0.9
                 else f"<ul><li>{text}</li><li>{sentence()}</li></ul>" if kind < 0.95
                 else f"<blockquote>{text}</blockquote>")
        if draw.random() < 0.15:
            body += draw.choice(aside)()
    comments = part("section", "comments", "".join(f'<div class="comment"><p>{sentence()}</p></div>'
                                                   for _ in range(draw.randint(1, 6))), 0)
    within = draw.random()
    main = part("article", draw.choice(["article", "post-content", "entry", "story"]),
                body + comments * (within < 0.2), 1)
    top = part("header", "header", f"<p>{words(3)}</p>", 0) * (draw.random() < 0.5) + part("nav", "menu", links(6), 0)
    before = "".join(draw.choice(aside)() for _ in range(draw.randint(0, 2)))
    after = comments * (0.2 < within < 0.4) + "".join(draw.choice(aside)() for _ in range(draw.randint(0, 1)))
    foot = part("footer", "footer", f"&copy; {words(2)} &middot; {sentence()}", 0)
    return f'<html><body data-part="0">{top}{before}{main}{after}{foot}</body></html>'


def _labels(page: _Page) -> np.ndarray:
    """Labels given by ``data-part``, else by the page's own article and aside elements."""
    found = np.zeros(len(page.tags))
    for k, (tag, parent) in enumerate(zip(page.tags, page.parents)):
        above = found[parent] if parent >= 0 else 0
        if page.labels[k] is not None:
            found[k] = float(page.labels[k])
        elif tag in ASIDE_TAGS or tag in HIDDEN or page.names[k] & ASIDE_WORDS:
            found[k] = 0
        else:
            found[k] = above or tag in ARTICLE_TAGS
    return found


def fit_main_text(pages: DataFrame, sample_pages: int = SAMPLE_PAGES,
                  composed_pages: int = COMPOSED_PAGES) -> BoostedTrees:
    """Fit the trees; of ``pages`` (html) at most ``sample_pages`` are used.

    Pages without an article element teach nothing and are not sampled. Half of
    the sample is learnt with its article tags hidden, so that the other features
    carry pages that have none.
    """
    fit = (pages.where(F.col("html").contains("<article") & (F.length("html") <= SAMPLE_CHARS))
           .select("html", F.xxhash64("html").alias("draw")))
    # Pages are drawn by their hashes, so that tasks don't send whole pages that others outdo.
    drawn = [r.draw for r in fit.select("draw").distinct().orderBy("draw").limit(sample_pages).collect()]
    sample = fit.where(F.col("draw").isin(drawn)).dropDuplicates(["draw"]).orderBy("draw").collect()
    draw = random.Random(5)
    learnt = [_Page(r.html) for r in sample] + [_Page(compose_page(draw)) for _ in range(composed_pages)]
    rows = np.concatenate([node_features(p, k % 2 == 0) for k, p in enumerate(learnt)])
    return fit_boosted_trees(rows, np.concatenate([_labels(p) for p in learnt]))


def extract_main_text(pages: DataFrame, trees: BoostedTrees) -> DataFrame:
    """``text`` and ``n_chars`` for every row of ``pages`` (page_id, url, html).

    A null or empty html, and a page without main text, give an empty text.
    Markup that is cut off or nested wrongly is read as far as it goes.
    """
    def make():
        def read(rows: dict) -> dict:
            texts = [extract(html, trees) if html else "" for html in rows["html"]]
            return {"page_id": rows["page_id"], "url": rows["url"], "text": texts,
                    "n_chars": [len(t) for t in texts]}
        return read
    return map_pieces(pages.select("page_id", "url", "html"),
                      "page_id long, url string, text string, n_chars long", make)
