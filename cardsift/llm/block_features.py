"""Block features for the extraction model: DOM ancestors, text statistics and page position."""

import re
from collections import Counter

from cardsift.llm.html_blocks import FORM, FURNITURE, Block, Element, Page

# Tags that mark up parts of a text, and so are not treated as text containers.
_TEXT_TAGS = frozenset(
    "blockquote dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre ul".split()
)
# Phrases common in notices and footers.
_BOILERPLATE_PATTERN = re.compile(
    r"©|cookie|copyright|rights reserved|privacy|subscribe|newsletter|sponsored|advertis|sign up"
)


def extract_block_features(page: Page) -> list[list[str]]:
    """Return the feature names for each block of the page."""
    if not page.blocks:
        return []
    headline_index = _find_headline_index(page)
    scores = _score_containers(page.blocks, headline_index)
    body = max(scores, key=scores.__getitem__)
    article_root = _find_article_root(body, headline_index)
    block_features = []
    for index, block in enumerate(page.blocks):
        element, text = block.element, block.text
        position = (
            "headline"
            if index == headline_index
            else _classify_position(index, element, body, article_root)
        )
        size_bucket = min(len(text).bit_length(), 10)
        link_density_bucket = -(-3 * min(block.link_chars, len(text)) // len(text))
        container = _find_text_container(element)
        score_bucket = int(
            4
            * max(map(scores.__getitem__, _get_candidate_containers(element)))
            / (scores[body] or 1)
        )
        block_count_bucket = min((container.end - container.first).bit_length(), 4)
        features = [
            "bias",
            f"tag={element.tag}",
            f"zone={element.zone}",
            f"where={position}",
            f"size={size_bucket}",
            f"links={link_density_bucket}",
            f"zone={element.zone},where={position}",
            f"zone={element.zone},links={link_density_bucket}",
            f"where={position},tag={element.tag}",
            f"where={position},links={link_density_bucket}",
            f"where={position},company={block_count_bucket}",
            f"where={position},headed={headline_index is not None}",
            f"share={score_bucket},headed={headline_index is not None}",
            *(f"inside={tag}" for tag in sorted(element.ancestors)),
        ]
        if headline_index is not None and index < headline_index:
            features.append(f"above_headline,zone={element.zone}")
        if text[-1] in ".!?。":
            features.append("ends_sentence")
        if size_bucket < 9 and _BOILERPLATE_PATTERN.search(text.lower()):
            features.append(f"stock_phrase,zone={element.zone}")
        block_features.append(features)
    return block_features


def _find_headline_index(page: Page) -> int | None:
    """Return the block index of the most likely article headline, if any."""
    best_index, best_score = None, 0
    for index, block in enumerate(page.blocks):
        if block.element.tag in ("h1", "h2", "h3") and block.element.zone != FURNITURE:
            in_title = (
                3 * len(block.text) > len(page.title) and block.text in page.title
            )
            score = (
                3 * in_title + 2 * (block.element.tag == "h1") - (block.link_chars > 0)
            )
            if score > best_score:
                best_index, best_score = index, score
    return best_index


def _find_text_container(element: Element) -> Element:
    """Return the text container of ``element``. Deeply nested lists are their own containers."""
    for _ in range(3):
        if element.tag in _TEXT_TAGS:
            element = element.parent
    return element


def _get_candidate_containers(element: Element) -> list[Element]:
    """Return the element's container, plus its parent for a paragraph in a bare ``div``."""
    container = _find_text_container(element)
    is_paragraph = (
        container is element and element.end - element.first == 1 and element.parent
    )
    return [container, element.parent] if is_paragraph else [container]


def _score_containers(
    blocks: list[Block], headline_index: int | None
) -> Counter[Element]:
    """Score containers by non-link text length, upweighting text just after the headline."""
    scores: Counter[Element] = Counter()
    chars_since_headline = 0
    for index, block in enumerate(blocks):
        non_link_chars = max(len(block.text) - block.link_chars, 0)
        weight = 0.01 if block.element.zone in (FURNITURE, FORM) else 1
        if headline_index is not None and index < headline_index:
            weight *= 0.1
        elif headline_index is not None and weight == 1 and chars_since_headline < 60:
            weight = 4
            chars_since_headline += non_link_chars * (index > headline_index)
        for container, decay in zip(_get_candidate_containers(block.element), (1, 0.9)):
            scores[container] += decay * weight * non_link_chars
    return scores


def _find_article_root(body: Element, headline_index: int | None) -> Element:
    """Return the lowest common ancestor of body and headline, or ``body`` if it is page-level."""
    ancestor = body
    while (
        headline_index is not None
        and not ancestor.first <= headline_index < ancestor.end
    ):
        ancestor = ancestor.parent
    return body if ancestor.tag in ("root", "html", "body") else ancestor


def _classify_position(
    index: int, element: Element, body: Element, article_root: Element
) -> str:
    container = _find_text_container(element)
    if body.first <= index < body.end:
        return (
            "body"
            if container is body
            else "child" if element.parent is body else "nested"
        )
    side = "before" if index < body.first else "after"
    if not article_root.first <= index < article_root.end:
        return side
    is_same_tag_sibling = container.parent is body.parent and container.tag == body.tag
    return "twin" if is_same_tag_sibling else f"story_{side}"
