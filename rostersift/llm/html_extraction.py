"""Extract the main text of web pages by scoring their HTML elements.

Each paragraph is scored by length and comma count, and its score is propagated to ancestor containers
with decreasing weights. Container scores are then penalized by link density. The top-scoring container
is kept in full, along with any siblings that are part of the same article.
"""

from __future__ import annotations

from collections import Counter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rostersift.llm.html_tree import HEADINGS, Element, PageTree
from rostersift.llm.words import map_texts

# Fraction of a paragraph's score added to its container and to each successive ancestor.
ANCESTOR_SCORE_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
# Score bonus for a non-empty container whose tag, role, class or id marks it as content.
CONTENT_BONUS = 25
# Minimum fraction of the top score that a sibling container needs to be kept.
SIBLING_SCORE_RATIO = 0.2
# Maximum link density at which a sibling paragraph, list or table is kept.
SIBLING_LINK_DENSITY = 0.25
# A list or container with at least this link count and link density is a menu, regardless of position.
MIN_MENU_LINKS = 3
MENU_LINK_DENSITY = 0.9

# Text elements, which propagate their scores to ancestors but are never article candidates themselves.
_TEXT_TAGS = HEADINGS | frozenset(
    "blockquote dd dl dt figcaption figure li ol p pre ul".split()
)
# Table rows only lay out cells, so they do not count as containers.
_NON_CONTAINER_TAGS = _TEXT_TAGS | frozenset(
    "b em font i span strong tbody tfoot thead tr".split()
)


class _Paragraph(NamedTuple):
    owner: Element
    text: str
    linked_chars: int


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Replace the ``html`` column with the article ``text`` and its length in code points, ``n_chars``.

    Removes menus, headers, footers, sidebars, notices, ads, forms, scripts, styles and comments. Character
    references are decoded, whitespace within a block is collapsed, and blocks are joined with newlines.

    Each row is parsed in full and independently, without a shuffle, so duplicate rows and nulls in other
    columns are preserved and empty input gives empty output. Null or empty pages, and pages with no article,
    yield empty text. Ties go to the first container. Existing ``text`` and ``n_chars`` columns are overwritten.
    """

    def extract_batch(html: pa.Array) -> pa.Array:
        raw = html.cast(pa.large_binary()).fill_null(b"").to_pylist()
        return pa.array(
            [
                extract_article_text(page.decode("utf-8-sig", errors="replace"))
                for page in raw
            ],
            pa.string(),
        )

    extracted = pages.withColumn("text", map_texts(extract_batch, "html", "string"))
    return extracted.withColumn("n_chars", F.length("text").cast("long")).drop("html")


def extract_article_text(html: str) -> str:
    """Extract the article text from a single page.

    Boilerplate elements that appear to wrap the article are included only if no ``article`` is found
    outside them, and only if they add more text than the first pass extracted.
    """
    tree = PageTree(html)
    paragraphs = _select_article_paragraphs(tree, spared=set())
    if tree.wrappers and not any(
        paragraph.owner.in_article for paragraph in paragraphs
    ):
        fallback = _select_article_paragraphs(tree, spared=tree.wrappers)
        if sum(len(p.text) for p in set(fallback) - set(paragraphs)) > sum(
            len(p.text) for p in paragraphs
        ):
            paragraphs = fallback
    return "\n".join(paragraph.text for paragraph in paragraphs)


def _select_article_paragraphs(
    tree: PageTree, spared: set[Element]
) -> list[_Paragraph]:
    paragraphs = _extract_paragraphs(tree, spared)
    article_elements = (
        _with_descendants(tree, _find_article_elements(tree, paragraphs))
        if paragraphs
        else set()
    )
    return [
        paragraph for paragraph in paragraphs if paragraph.owner in article_elements
    ]


def _with_descendants(tree: PageTree, selected: set[Element]) -> set[Element]:
    for element in tree.elements:
        if element.parent in selected:
            selected.add(element)
    return selected


def _find_menus(tree: PageTree, boilerplate: set[Element]) -> set[Element]:
    """Return the lists and containers in which every text block consists almost entirely of links."""
    link_counts, prose_elements = Counter(), set()
    for owner, runs in tree.blocks:
        run_lengths = [
            (len(run.text.strip(" \t\r\n|·•»>/-")), run.linked)
            for run in runs
            if run.element not in boilerplate
        ]
        link_lengths = [length for length, is_link in run_lengths if is_link and length]
        link_counts[owner] += len(link_lengths)
        if sum(link_lengths) < MENU_LINK_DENSITY * sum(
            length for length, _ in run_lengths
        ):
            prose_elements.add(owner)
    for element in reversed(tree.elements):
        link_counts[element.parent] += link_counts[element]
        if element in prose_elements:
            prose_elements.add(element.parent)
    candidates = (
        element for element in tree.elements if element.tag in ("div", "ol", "td", "ul")
    )
    return {
        e
        for e in candidates
        if link_counts[e] >= MIN_MENU_LINKS and e not in prose_elements
    }


def _extract_paragraphs(tree: PageTree, spared: set[Element]) -> list[_Paragraph]:
    """Return a paragraph for each block that still has text after boilerplate removal."""
    boilerplate = _with_descendants(
        tree, {element for element in tree.elements if element.furniture} - spared
    )
    boilerplate = _with_descendants(tree, boilerplate | _find_menus(tree, boilerplate))
    paragraphs = []
    for owner, runs in tree.blocks:
        content_runs = [run for run in runs if run.element not in boilerplate]
        if text := " ".join("".join(run.text for run in content_runs).split()):
            linked_chars = sum(
                len(" ".join(run.text.split())) for run in content_runs if run.linked
            )
            paragraphs.append(_Paragraph(owner, text, linked_chars))
    return paragraphs


def _find_article_elements(
    tree: PageTree, paragraphs: list[_Paragraph]
) -> set[Element]:
    """Return the top-scoring container and any siblings that are part of the same article."""
    scores = Counter()
    char_counts = Counter()
    link_char_counts = Counter()
    containers: dict[Element | None, Element | None] = {None: None}
    for element in tree.elements:
        containers[element] = (
            containers[element.parent]
            if element.tag in _NON_CONTAINER_TAGS
            else element
        )
    for owner, text, linked_chars in paragraphs:
        char_counts[owner] += len(text)
        link_char_counts[owner] += linked_chars
        score = (
            min(len(text) / 25, 1)
            + min(len(text) // 100, 3)
            + sum(map(text.count, ",，、،"))
        )
        container = containers[owner]
        for weight in ANCESTOR_SCORE_WEIGHTS:
            scores[container] += score * weight
            if (container := containers[container.parent]) is None:
                break
    for element in reversed(tree.elements):
        char_counts[element.parent] += char_counts[element]
        link_char_counts[element.parent] += link_char_counts[element]

    def non_link_ratio(element: Element) -> float:
        return 1 - link_char_counts[element] / char_counts[element]

    best = max(
        scores,
        key=lambda e: (scores[e] + CONTENT_BONUS * e.content) * non_link_ratio(e),
    )
    min_sibling_score = SIBLING_SCORE_RATIO * scores[best] * non_link_ratio(best)
    best = _expand_to_article(best, char_counts)

    # A sibling's text may be nested as deeply as the best container was, so use the highest score in its subtree.
    subtree_scores = Counter(
        {element: score * non_link_ratio(element) for element, score in scores.items()}
    )
    for element in reversed(tree.elements):
        subtree_scores[element.parent] = max(
            subtree_scores[element.parent], subtree_scores[element]
        )

    def is_article_part(sibling: Element) -> bool:
        if best.tag in ("article", "main") and sibling.tag not in (best.tag, "h1"):
            return False
        if (
            sibling.tag in _TEXT_TAGS
            or sibling.tag == "table"
            or (sibling.content and best.content)
        ):
            return non_link_ratio(sibling) >= 1 - SIBLING_LINK_DENSITY
        return subtree_scores[sibling] >= min_sibling_score

    return {
        best,
        *(
            e
            for e in tree.elements
            if e.parent is best.parent and char_counts[e] and is_article_part(e)
        ),
    }


def _expand_to_article(best: Element, char_counts: Counter) -> Element:
    """Expand the best container to its enclosing ``article``, or else to the outermost wrapper that adds no text."""
    ancestor = outermost = best
    while ancestor and ancestor.tag != "article":
        if char_counts[ancestor] == char_counts[best] and outermost.tag != "main":
            outermost = ancestor
        ancestor = ancestor.parent
    return ancestor or outermost
