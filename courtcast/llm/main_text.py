"""Main text of web pages, by the ratio of text to tags.

The standard library's parser reads a page as a stream of events.  Text between
two block tags is one line, and its ratio is its characters per tag.  A Gaussian
smooths the ratios over neighbouring lines of one region, so short lines within
an article rise.  A threshold then finds the dense lines, and the smallest
element that holds most of their text is the content; all its lines are kept.

Names and classes are hints.  Elements whose name says that they hold no article
text (menus, forms and the like) give no lines.  A class or id that says so hides
an element, but not one around the article itself, nor the only dense text.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from courtcast.llm.batches import add_columns

# Elements whose text is never article text.
SKIPPED = set(
    "head title script style noscript template nav footer aside form button select option textarea "
    "iframe object svg canvas audio video menu dialog".split()
)
# Words in class, id or role that mark such an element.
MARKS = set(
    "ad ads advert adverts advertisement advertising banner sponsor sponsored promo promotion "
    "nav navbar navigation menu breadcrumb breadcrumbs pagination header masthead footer sidebar widget "
    "related recommended share sharing social newsletter subscribe subscription signup login search "
    "cookie cookies consent gdpr notice notices alert popup modal overlay disclaimer copyright "
    "comment comments replies reply respond disqus".split()
)
BLOCKS = set(
    "address article blockquote body caption center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 "
    "header hgroup hr html legend li main ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
SECTIONS = {"article", "main", "section", "div", "body"}
# Elements that an element of the same kind, without an end tag, ends.
ITEMS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"}}
# What marks say of an element: nothing, only its id has one, or its class or role.
PLAIN, BY_ID, MARKED = range(3)
LINE_SPREAD = 1.0  # of the Gaussian, in lines
THRESHOLD = 0.5  # of the page's highest smoothed ratio
MOST_RATIO = 50.0  # denser lines count as this dense, so that one long paragraph doesn't set the threshold
MOST_VOTES = 200  # characters of one line that count when the content element is chosen
LEAST_VOTES = 100  # dense characters without which a page shows no article


class PageLines(HTMLParser):
    """Collects lines (text, tags within, region, section) from parser events."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, int, int]] = []
        self.open: list[tuple[str, bool, int]] = []  # elements, whether each starts skipping, the section around it
        self.open_names: Counter[str] = Counter()
        self.open_blocks: list[int] = []  # places in ``open`` of those that end a line or are skipped
        # The section around each one, and its element; those with marks count as sections.
        self.sections: list[tuple[int, str]] = [(0, "")]
        self.marks = [PLAIN]  # of each section
        self.section = 0
        self.skipping = 0
        self.region = 0
        self.text: list[str] = []
        self.tags = 0

    def end_line(self) -> None:
        if line := " ".join("".join(self.text).split()):
            self.lines.append((line, self.tags, self.region, self.section))
        self.text, self.tags = [], 0

    def pop(self, to: int) -> None:
        for name, skips, around in reversed(self.open[to:]):
            self.skipping -= skips
            if skips or self.section != around:
                self.end_line()
                self.region += 1
            self.section = around
            self.open_names[name] -= 1
        del self.open[to:]
        while self.open_blocks and self.open_blocks[-1] >= to:
            self.open_blocks.pop()

    def unwanted(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        if tag in SKIPPED:
            return True
        # An article's own header holds its headline.
        if tag == "header":
            return not (self.open_names["article"] or self.open_names["main"])
        if tag in ("html", "body", "article", "main"):
            return False
        given = dict(attrs)
        return "hidden" in given or (given.get("aria-hidden") or "").lower() == "true"

    def marked(self, tag: str, attrs: list[tuple[str, str | None]]) -> int:
        if not attrs or tag in ("html", "body", "main", "header"):
            return PLAIN
        given = dict(attrs)
        has = lambda *names: not MARKS.isdisjoint(re.split(r"[^a-z]+", " ".join(given.get(a) or "" for a in names).lower()))
        if has("class", "role"):
            return MARKED
        if has("id"):
            return BY_ID if tag == "section" or tag in HEADINGS else MARKED
        return PLAIN

    def hidden(self, votes: list[int]) -> list[bool]:
        """Whether marks hide each section, given the dense text directly in it.

        Ids of headings and sections within an article name its topics.  Marks
        don't hide what is around the main part or the longest article.  An
        article with marks of its own may be a comment or a teaser, so it must be
        longer than all text that is shown without it.  Without any article, a
        page that would show no dense text shows the marked element with most of it.
        """
        articles = {"article"} if any(name == "article" for _, name in self.sections) else {"main"}
        size, within = [0] * len(self.sections), [False] * len(self.sections)
        for text, *_, section in self.lines:
            size[section] += len(text)
        hides = []
        for i, (around, name) in enumerate(self.sections):
            within[i] = within[around] or name in articles
            exempt = name == "article" or self.marks[i] == BY_ID and within[i]
            hides.append(self.marks[i] != PLAIN and not exempt)
        for i in range(len(self.sections) - 1, 0, -1):
            if not hides[i]:
                size[self.sections[i][0]] += size[i]
        own = [
            i for i, (_, name) in enumerate(self.sections)
            if name == "article" and (self.marks[i] == PLAIN or size[i] > size[0])
        ]
        shown = [i for i, (_, name) in enumerate(self.sections) if name == "main"]
        shown += sorted(own, key=size.__getitem__)[-1:]
        if not shown:
            marked = list(range(len(self.sections)))  # the outermost hiding section around each one
            held = [0] * len(self.sections)
            for i, (around, _) in enumerate(self.sections):
                marked[i] = marked[around] if i and marked[around] else i * hides[i]
                held[marked[i]] += votes[i]
            best = max(range(len(held)), key=lambda i: held[i] if i else 0)
            if held[0] < LEAST_VOTES <= held[best]:
                shown = [best]
        for i in shown:
            while i:
                hides[i] = False
                i = self.sections[i][0]
        for i, (around, _) in enumerate(self.sections):
            hides[i] = hides[i] or hides[around]
        return hides

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.end_line()
            self.close_implied(tag)
        elif tag == "br":
            self.text.append(" ")
        self.tags += 1
        if tag in EMPTY:
            return
        skips = self.unwanted(tag, attrs)
        marks = PLAIN if skips or self.skipping else self.marked(tag, attrs)
        if skips or marks or tag in SECTIONS:
            if not self.skipping:
                self.end_line()
            self.region += 1
        if tag in BLOCKS or tag in SKIPPED:
            self.open_blocks.append(len(self.open))
        self.open.append((tag, skips, self.section))
        self.open_names[tag] += 1
        if marks or tag in SECTIONS:
            self.sections.append((self.section, tag))
            self.marks.append(marks)
            self.section = len(self.sections) - 1
        self.skipping += skips

    def close_implied(self, tag: str) -> None:
        if self.open_blocks and self.open[self.open_blocks[-1]][0] in ITEMS.get(tag, set()) | {"p"}:
            self.pop(self.open_blocks[-1])

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_line()
        self.tags += 1
        if self.open_names[tag]:
            at = len(self.open) - 1
            while self.open[at][0] != tag:
                at -= 1
            self.pop(at)

    def handle_data(self, data: str) -> None:
        if not self.skipping:
            self.text.append(data)

    def unknown_decl(self, data: str) -> None:
        """Marked sections hold no text."""


def smoothed(ratios: np.ndarray, regions: np.ndarray) -> np.ndarray:
    """Gaussian mean of each line's ratio and those of its neighbours in the same region."""
    total, weights = ratios.copy(), np.ones(len(ratios))
    for step in range(1, min(int(3 * LINE_SPREAD), len(ratios) - 1) + 1):
        weight = np.exp(-0.5 * (step / LINE_SPREAD) ** 2) * (regions[step:] == regions[:-step])
        total[step:] += weight * ratios[:-step]
        total[:-step] += weight * ratios[step:]
        weights[step:] += weight
        weights[:-step] += weight
    return total / weights


def content_sections(
    sections: list[tuple[int, str]], votes: list[int], filled: set[int]
) -> tuple[list[bool], bool]:
    """Whether each section is content, and whether its name says so.

    ``votes`` is the dense text directly in each section; ``filled`` are those
    with any text.  Content are articles and the main part if they hold dense
    text, or any text on a page with hardly any dense text.  Otherwise it is the
    smallest element that holds more than half of all dense text.  A ``section``
    is only a part of the element around it.
    """
    inside = [False] * len(sections)
    for i, (around, name) in enumerate(sections):
        inside[i] = inside[around] or name in ("article", "main")
    if any(inside[i] and (votes[i] or sum(votes) < LEAST_VOTES) for i in filled):
        return inside, True
    held = list(votes)
    for i in range(len(sections) - 1, 0, -1):
        held[sections[i][0]] += held[i]
    top = max(i for i, n in enumerate(held) if 2 * n > held[0] or i == 0)
    while sections[top][1] == "section":
        top = sections[top][0]
    for i, (around, _) in enumerate(sections):
        inside[i] = i == top or inside[around]
    return inside, False


def main_text(html: str | None) -> str:
    """The page's article, one line for each block; empty if there is none."""
    page = PageLines()
    page.feed(html or "")
    page.close()
    page.end_line()
    if not page.lines:
        return ""
    regions = np.array([region for _, _, region, _ in page.lines])
    ratios = smoothed(np.array([min(MOST_RATIO, len(text) / max(1, tags)) for text, tags, *_ in page.lines]), regions)
    dense = ratios >= THRESHOLD * ratios.max()
    votes = [0] * len(page.sections)
    for (text, *_, section), is_dense in zip(page.lines, dense, strict=True):
        votes[section] += min(MOST_VOTES, len(text)) * bool(is_dense)
    hides = page.hidden(votes)
    shown = [0 if hidden else n for n, hidden in zip(votes, hides, strict=True)]
    filled = {section for *_, section in page.lines if not hides[section]}
    content, named = content_sections(page.sections, shown, filled)
    kept = [i for i, (*_, section) in enumerate(page.lines) if content[section] and not hides[section]]
    if not named:  # menus before and after the article's parts
        dense_regions = set(regions[dense].tolist())
        ends = [i for i in kept if page.lines[i][2] in dense_regions]
        kept = [i for i in kept if ends and ends[0] <= i <= ends[-1]]
    return "\n".join(page.lines[i][0] for i in kept)


def extract_main_text(df: DataFrame, html: str = "html", out: str = "text") -> DataFrame:
    """``df`` with the main text of each whole page.

    Character references are decoded, white space within a block becomes one
    space, and blocks follow in page order, one to a line.  Null and empty pages
    and pages without text give empty text.  Tags left open and broken markup
    are read as far as they make sense.
    """
    def compute(pages: pa.Array) -> list[pa.Array]:
        return [pa.array([main_text(p) for p in pages.to_pylist()], pa.string())]

    return add_columns(df, html, [T.StructField(out, T.StringType())], compute)
