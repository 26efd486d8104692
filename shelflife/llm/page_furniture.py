"""Detect likely page boilerplate from tags, class/id/role names and captions.

Names are only a heuristic. They penalize scores inside an element, and the scorer decides the rest.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import dropwhile
from typing import NamedTuple

from shelflife.llm.html_tree import CONTAINER_TAGS, HEADING_TAGS, TextBlock, Element

# Tags and class/id/role words that indicate boilerplate, a generic container, or the article.
_BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert aside banner breadcrumb"
    " breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright"
    " dialog disqus footer gdpr header masthead menu modal nav navbar navigation newsletter notice"
    " pager pagination popup promo recommended related replies reply respond share sharing sidebar"
    " signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
_CONTAINER_WORDS = frozenset(
    "area articles bar block body box buttons container content form icons inner item items links"
    " list panel posts section slot stories text thread unit wrap wrapper".split()
)
ARTICLE_WORDS = frozenset("article content entry main post story".split())
# A class such as "has-sidebar" describes the page, not its element.
_STATE_CLASS = re.compile(r"(?<!\S)(?:category|has|no|tag|with|without)[-_]\S*")
# Captions that identify an element as boilerplate even if its names do not.
_COMMENT_HEADING_PATTERN = re.compile(
    r"((\d+|reader|user) (comments?|replies|responses)|comments?|(replies|responses)(?= \())"
    r"( \(\d+\))?:?|leave a (comment|reply)|advertisement|sponsored( content| links)?"
    r"|related (articles|posts|stories)",
    re.IGNORECASE,
)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

# The score of roughly two paragraphs, which is enough to count as part of an article.
SUBSTANTIAL_SCORE = 6


class BoilerplatePenalty(NamedTuple):
    """Penalty that keeps a score under ``ceiling`` and makes scores below ``bar`` negative."""

    ceiling: float
    bar: float

    def lowered(self, score: float) -> float:
        return self.ceiling * (score - self.bar) / (score + self.ceiling)


# The last word of a name determines the element's role: "post-comments" is a comment section,
# whereas "related-work" is only possibly a list of links.
STRONG_PENALTY = BoilerplatePenalty(ceiling=1, bar=2 * SUBSTANTIAL_SCORE)
WEAK_PENALTY = BoilerplatePenalty(ceiling=SUBSTANTIAL_SCORE, bar=0)


def words_of(text: str) -> list[str]:
    """Tokenize element names or a heading into lowercase words."""
    return (
        [word.lower() for word in _WORD.findall(_STATE_CLASS.sub("", text))]
        if text
        else []
    )


def _find_boilerplate_names(names: str) -> list[list[str]]:
    """Return the tokens of each name with a boilerplate word, minus any trailing container words."""
    tokenized = [
        words
        for words in map(words_of, names.split())
        if _BOILERPLATE_WORDS & set(words)
    ]
    return [
        list(dropwhile(_CONTAINER_WORDS.__contains__, reversed(words)))[::-1]
        for words in tokenized
    ]


def names_only_furniture(names: str) -> bool:
    """Return whether any name has only boilerplate words, ignoring trailing container words."""
    return any(map(_BOILERPLATE_WORDS.issuperset, _find_boilerplate_names(names)))


def _iter_ancestors(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent


def _get_container(block: TextBlock) -> Element:
    return (
        block.element if block.element.tag in CONTAINER_TAGS else block.element.parent
    )


class _ElementContext(NamedTuple):
    """Flags describing an element and its ancestors.

    ``plain`` marks boilerplate with an unambiguous tag, name or caption. It resets the ``article``
    flag of an enclosing article, though another article may start inside it.
    """

    article: bool = False
    main: bool = False
    doubted: bool = False
    plain: bool = False
    tagged: bool = False


class BoilerplateDetector:
    """Finds a page's boilerplate penalties (``doubts``) and article title headers (``own_headers``).

    ``opening`` maps each element that contains text to its first text block.
    """

    def __init__(self, elements: list[Element], blocks: list[TextBlock]) -> None:
        self._blocks, self.opening = blocks, {}
        for block in blocks:
            for element in _iter_ancestors(block.element):
                if element in self.opening:
                    break
                self.opening[element] = block
        self._elements = list(filter(self.opening.get, elements))
        self._around_forms = {
            element.parent for element in elements if element.tag == "form"
        }

        self.doubts: dict[Element, BoilerplatePenalty] = {}
        self.own_headers: set[Element] = set()
        self._places = {None: _ElementContext()}
        for element in self._elements:
            parent_context = self._places[element.parent]
            is_page = element.tag in ("body", "html")
            self._places[element] = (
                parent_context if is_page else self._judged(element, parent_context)
            )
        if self.doubts:
            for element in list(self._layout()):
                self.doubts.pop(element, None)

    def _names_of(self, element: Element) -> str:
        """Return an element's names, ignoring an id that is just an anchor for its section heading."""
        first_block = self.opening[element]
        if element.tag in HEADING_TAGS:
            return ""
        if element.id and first_block.element.tag in HEADING_TAGS:
            is_section = element.tag == "section" or not names_only_furniture(
                element.id
            )
            if is_section and set(words_of(element.id)) == set(
                words_of(first_block.text)
            ):
                return element.classes
        return element.names

    def _is_captioned(self, element: Element) -> bool:
        """Return whether the element is a boilerplate caption, or the nearest container it starts."""
        first_block = self.opening[element]
        owns_block = element is _get_container(first_block) or element.tag == "p"
        return owns_block and bool(_COMMENT_HEADING_PATTERN.fullmatch(first_block.text))

    def _judged(
        self, element: Element, parent_context: _ElementContext
    ) -> _ElementContext:
        """Record the element's boilerplate penalty, if any, and return its context."""
        names = self._names_of(element)
        has_boilerplate_tag = element.tag in _BOILERPLATE_TAGS
        if not (
            names
            or has_boilerplate_tag
            or element.tag in CONTAINER_TAGS
            or self._is_captioned(element)
        ):
            return parent_context
        boilerplate_names = (
            _find_boilerplate_names(names) + [[element.tag]] * has_boilerplate_tag
        )
        head_words = {words[-1] for words in boilerplate_names} & _BOILERPLATE_WORDS
        is_unambiguous = self._is_captioned(element) or any(
            map(_BOILERPLATE_WORDS.issuperset, boilerplate_names)
        )
        has_form = element.tag == "form" or (
            bool(boilerplate_names) and element in self._around_forms
        )
        has_strong_signal = is_unambiguous or bool(head_words) or has_form
        if has_strong_signal or boilerplate_names:
            self.doubts[element] = STRONG_PENALTY if has_strong_signal else WEAK_PENALTY

        has_article_hint = not {"article", "entry", "post"}.isdisjoint(
            [element.tag, *words_of(names)]
        )
        if head_words == {"header"} and (
            has_article_hint or parent_context.article or parent_context.main
        ):
            self.own_headers.add(element)
            return parent_context._replace(article=True)
        return _ElementContext(
            article=(has_article_hint and not head_words)
            or (parent_context.article and not is_unambiguous),
            main=parent_context.main or element.tag == "main",
            doubted=parent_context.doubted or has_strong_signal,
            plain=parent_context.plain or is_unambiguous,
            tagged=parent_context.tagged or has_boilerplate_tag,
        )

    def _is_doubted_itself(self, block: TextBlock) -> bool:
        """Return whether a block is directly inside boilerplate, rather than in a nested container."""
        return (
            self.doubts.get(_get_container(block)) is STRONG_PENALTY
            and _get_container(block).tag != "article"
        )

    def _possible_text(self) -> list[TextBlock]:
        """Return the candidate blocks for the article text.

        Blocks in containers nested in unambiguously named boilerplate qualify only if the page has
        little other prose.
        """
        clean_blocks = [
            block for block in self._blocks if not self._places[block.element].plain
        ]
        prose_score = sum(block.points for block in clean_blocks if block.is_prose)

        def is_candidate(block: TextBlock) -> bool:
            context = self._places[block.element]
            if not context.plain or context.tagged or self._is_doubted_itself(block):
                return not context.plain
            return prose_score < (SUBSTANTIAL_SCORE if context.article else 1)

        return list(filter(is_candidate, self._blocks))

    def _unlikeliness(self, heading: TextBlock, text: list[TextBlock]) -> tuple:
        """Return a sort key for a heading and its section text, with the likeliest headline first."""
        context = self._places[heading.element]
        tag = heading.element.tag
        is_article_heading = context.article and tag <= "h2"
        score = is_article_heading * SUBSTANTIAL_SCORE + sum(
            b.points for b in text if b.is_prose
        )
        boilerplate_signals = not score, context.plain, self._is_doubted_itself(text[0])
        return (
            *boilerplate_signals,
            -min(score, SUBSTANTIAL_SCORE),
            not is_article_heading,
            context.doubted,
            tag,
        )

    def _layout(self) -> Iterator[Element]:
        """Yield the elements that wrap the page's content regardless of their names, such as a form.

        These contain the main element, or both the likeliest headline and its first paragraph. If
        there is no headline, they contain most of the text outside unambiguous boilerplate.
        """
        main = next(
            (element for element in self._elements if element.tag == "main"), None
        )
        yield from _iter_ancestors(main)

        sections: list[tuple[TextBlock | None, list[TextBlock]]] = [(None, [])]
        for block in self._possible_text():
            if block.element.tag in HEADING_TAGS:
                sections.append((block, []))
            else:
                sections[-1][1].append(block)
        if candidates := [
            s
            for s in sections[1:]
            if s[1] and not _COMMENT_HEADING_PATTERN.fullmatch(s[0].text)
        ]:
            heading, text = min(
                candidates, key=lambda section: self._unlikeliness(*section)
            )
            first_paragraph = max(text, key=lambda block: block.is_prose)
            yield from set(_iter_ancestors(heading.element)).intersection(
                _iter_ancestors(first_paragraph.element)
            )
            return
        text_lengths = Counter()
        for block in sections[0][1]:
            text_lengths[block.element] += len(block.text) * (
                not self._places[block.element].plain
            )
        half_total = text_lengths.total() / 2
        for element in reversed(self._elements):
            text_lengths[element.parent] += text_lengths[element]
        yield from (
            element for element in self._elements if text_lengths[element] > half_total
        )
