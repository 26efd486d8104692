"""Extract the main content of a web page by scoring its element tree."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StringType

from shelflife.llm.batches import decoded
from shelflife.llm.documents import text_bytes
from shelflife.llm.html_tree import (
    CONTAINER_TAGS,
    HEADING_TAGS,
    MAX_LINK_DENSITY,
    PARAGRAPH_TAGS,
    TextBlock,
    Element,
    parse_page,
)
from shelflife.llm.page_furniture import (
    ARTICLE_WORDS,
    WEAK_PENALTY,
    SUBSTANTIAL_SCORE,
    BoilerplateDetector,
    names_only_furniture,
    words_of,
)

# Fraction of a paragraph's points propagated to each enclosing container, innermost first.
_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9)
# Score multiplier for containers whose tag, class or id contains an article keyword.
_ARTICLE_SCORE_MULTIPLIER = 1.5
# Minimum fraction of the best container's points that a dissimilar sibling needs to be included.
_SIBLING_SCORE_RATIO = 0.2


class ScoredTree:
    """An element tree with paragraph points propagated to ancestor containers.

    Nested elements with identical text are collapsed into the outermost one, which inherits their
    tags, classes and ids. Points and link counts do not propagate out of suspected boilerplate.
    """

    def __init__(self, elements: list[Element], blocks: list[TextBlock]) -> None:
        self._furniture = BoilerplateDetector(elements, blocks)
        self._blocks = blocks
        self._elements = list(filter(self._furniture.opening.get, elements))
        penalties = self._furniture.doubts
        self._chars = Counter()
        self._link_chars = Counter()
        block_counts = Counter()
        for block in blocks:
            self._chars[block.element] += len(block.text)
            self._link_chars[block.element] += block.link_chars
            block_counts[block.element] += 1
        for element in reversed(self._elements[1:]):
            if element not in penalties:
                for totals in (self._chars, self._link_chars, block_counts):
                    totals[element.parent] += totals[element]

        self._tags = defaultdict(set)
        self._names = defaultdict(set)
        outermost, self._container_of = {}, {None: None}
        # Per element: nesting depth in suspected boilerplate, and the strongest penalty among it.
        self._suspects = {None: (0, WEAK_PENALTY)}
        for element in self._elements:
            parent = element.parent
            penalty = penalties.get(element)
            depth, strongest = self._suspects[parent]
            self._suspects[element] = depth + bool(penalty), min(
                strongest, penalty or strongest
            )
            is_wrapped = (
                not penalty and parent and self._chars[element] == self._chars[parent]
            )
            outer = outermost[element] = outermost[parent] if is_wrapped else element
            self._tags[outer].add(element.tag)
            self._names[outer].update([element.tag, *words_of(element.names)])
            # Treat a <div> that wraps a single block as a paragraph, not a container.
            is_multi_block = element.tag in CONTAINER_TAGS and block_counts[element] > 1
            is_container = (
                is_multi_block or penalty or element.tag in ("article", "html", "main")
            )
            self._container_of[element] = (
                outer if is_container else self._container_of[parent]
            )

        self._points = Counter()
        self._own_points = Counter()
        self._headed = set()
        for block in blocks:
            self._pass_points(block, outermost[block.element])

    def _containers_around(self, element: Element) -> Iterator[Element]:
        while container := self._container_of[element]:
            yield container
            element = container.parent

    def _pass_points(self, block: TextBlock, paragraph: Element) -> None:
        points = block.points
        for weight, container in zip(
            _ANCESTOR_WEIGHTS, self._containers_around(block.element)
        ):
            self._points[container] += weight * points
            if container in self._furniture.doubts:
                break
        for owner in {paragraph, self._container_of[block.element]}:
            self._own_points[owner] += points
        if block.element.tag == "h1":
            self._headed.add(self._container_of[block.element])

    def _prose_share(self, element: Element) -> float:
        """Return the fraction of text outside links (1 - link density)."""
        return max(0, 1 - self._link_chars[element] / max(1, self._chars[element]))

    def _score(self, container: Element) -> float:
        """Score a container, discounted by link density. Paragraphs beside an <h1> count twice."""
        points = self._points[container] + self._own_points[container] * (
            container in self._headed
        )
        if self._names[container] & ARTICLE_WORDS:
            points = _ARTICLE_SCORE_MULTIPLIER * points + (
                "article" in self._tags[container]
            )
        score, (depth, penalty) = (
            points * self._prose_share(container),
            self._suspects[container],
        )
        return penalty.lowered(score) / depth if depth else score

    def scores(self) -> dict[Element, float]:
        """Return the score of each container that received points."""
        return {container: self._score(container) for container in self._points}

    def _is_whole_article(self, container: Element) -> bool:
        """Check whether a container is an <article>, or has an article keyword and an <h1>."""
        has_article_hints = (
            container in self._headed and self._names[container] & ARTICLE_WORDS
        )
        return "article" in self._tags[container] or bool(has_article_hints)

    def _outweighs_its_name(self, element: Element) -> bool:
        """Check whether an element has no boilerplate penalty, or enough prose to overcome it."""
        if not (penalty := self._furniture.doubts.get(element)):
            return True
        starts_with_heading = (
            self._furniture.opening[element].element.tag in HEADING_TAGS
        )
        # With this bonus, a section needs only one full paragraph.
        bonus = (SUBSTANTIAL_SCORE - 1) * (
            starts_with_heading or element.tag == "section"
        )
        score = (self._own_points[element] + bonus) * self._prose_share(element)
        return penalty.lowered(score) >= WEAK_PENALTY.lowered(SUBSTANTIAL_SCORE)

    def _belongs_beside(self, sibling: Element, best: Element) -> bool:
        """Check whether a sibling of the best container is part of the article.

        A sibling that supplies the missing headline qualifies. Otherwise, explicit article markup
        is trusted, and only high-scoring siblings with matching markup extend it. Only a sibling's
        direct paragraphs are scored, which excludes comment threads.
        """
        own_score = self._own_points[sibling] * self._prose_share(sibling)
        meets_threshold = own_score >= max(
            _SIBLING_SCORE_RATIO * self._points[best], SUBSTANTIAL_SCORE
        )
        is_similar = (sibling.tag, sibling.classes) == (best.tag, best.classes)
        if "h1" in self._tags[sibling] and best not in self._headed:
            return True
        if self._is_whole_article(best) or "main" in self._tags[best]:
            same_id_and_tags = (sibling.id, self._tags[sibling]) == (
                best.id,
                self._tags[best],
            )
            return is_similar and same_id_and_tags and meets_threshold
        is_continuation = is_similar and (
            best.tag == "section" or (best.classes and sibling.id == best.id)
        )
        return meets_threshold or is_continuation or sibling.tag not in CONTAINER_TAGS

    def article_blocks(self) -> list[TextBlock]:
        """Return the blocks of the best container and its qualifying siblings.

        The best container is the highest-scoring one, or the marked-up article that encloses it.
        Boilerplate and link lists are excluded.
        """
        scores = self.scores()
        candidate = max(scores, key=scores.get)
        if scores[candidate] <= 0:
            return []
        ancestor_chain = (candidate, *self._containers_around(candidate.parent))
        best = next(filter(self._is_whole_article, ancestor_chain), candidate)
        selected, header_elements = {best}, set()
        while candidate is not best:
            selected.add(candidate)
            candidate = candidate.parent
        for element in self._elements:
            parent = element.parent
            is_prose = self._prose_share(element) >= 1 - MAX_LINK_DENSITY
            if parent is best.parent:
                is_eligible = is_prose and self._belongs_beside(element, best)
            else:
                spans_parent = self._chars[element] == self._chars[parent]
                is_eligible = parent in selected and (
                    is_prose or spans_parent or element.tag in PARAGRAPH_TAGS
                )
            if is_eligible and self._outweighs_its_name(element):
                selected.add(element)
            elif parent in header_elements or (
                parent in selected and element in self._furniture.own_headers
            ):
                header_elements.add(element)
        selected.update(
            element for element in header_elements if element.tag in HEADING_TAGS
        )
        return [block for block in self._blocks if block.element in selected]


def extract_article(html: str) -> str:
    """Return the main text of one page, one block per line in document order."""
    elements, blocks = parse_page(html, names_only_furniture)
    if not blocks:
        return ""
    return "\n".join(
        block.text for block in ScoredTree(elements, blocks).article_blocks()
    )


@arrow_udf(StringType())
def _extract_articles(pages: pa.Array) -> pa.Array:
    return pa.array(map(extract_article, decoded(pages)), pa.string(), size=len(pages))


def extract_main_text(html: Column | str) -> Column:
    """Extract each page's article text, removing boilerplate, scripts, markup and user comments.

    Paragraphs are scored by length and comma count, and the scores propagate to their ancestors.
    Ancestor totals are discounted by link density and penalised if their tag, class or id suggests
    boilerplate. The best container is selected regardless of what encloses it, along with siblings
    that appear to continue it; ties go to the first. Character references are decoded, and
    whitespace within a block is collapsed to a single space.

    Null pages, empty pages and pages without an article return an empty string. There is no limit
    on page length or nesting depth. The result depends only on the page: duplicate rows produce
    the same output, other columns are ignored, and empty input returns an empty result.
    """
    return _extract_articles(text_bytes(html))
