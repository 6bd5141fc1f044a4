"""Select the blocks that hold a page's main content, using the slots of its host's template."""

from collections import Counter, defaultdict
from collections.abc import Mapping, Set
from dataclasses import dataclass

from clickodds.llm.html_blocks import CONTAINER_TAGS, HEADING_TAGS, Block, Element, Page

# Repeated elements with these tags that contain nested blocks are records, such as reader comments.
RECORD_TAGS = frozenset({"div", "li", "article"})
RECORD_WEIGHT = 0.25
MAX_LINK_DENSITY = 0.6
# The article is the first region (after the headline, if any) to reach this share of the highest
# prose weight, because trailing content such as comments is often longer than the article itself.
SHARE_AFTER_HEADLINE = 0.2
SHARE_WITHOUT_HEADLINE = 0.5
# A container below this fraction of the article's variety is treated as rotating ads or notices.
ROTATING_VARIETY = 0.4


@dataclass(frozen=True, slots=True)
class Slot:
    """Statistics for the elements at one DOM path, aggregated over the pages that contain it.

    ``fewest`` and ``most`` are the minimum and maximum element counts per page. ``prose`` is the
    number of non-link characters in distinct texts, averaged per page, and ``variety`` is the ratio
    of characters in distinct texts to all characters.
    """

    fewest: int
    most: int
    prose: float
    variety: float


def select_main_blocks(
    page: Page, template_slots: Mapping[int, Slot], fixed_tokens: Set[int]
) -> list[Block]:
    """Return the article's blocks, given the slots and fixed text tokens of the host's template.

    Paths missing from the template are scored from this page alone. If all text matches the
    template, the host's pages are duplicates of one article, so the text is kept.
    """
    blocks = _drop_boilerplate(page, template_slots)
    blocks = [block for block in blocks if block.token not in fixed_tokens] or blocks
    headline = _find_headline(page, blocks)
    if article := (
        headline.element.article if headline else _find_single_article(page, blocks)
    ):
        article_elements = _descendants(page, {article})
        blocks = [block for block in blocks if block.element in article_elements]
    layout = _Layout(page, blocks, template_slots, headline)

    after_headline = blocks[blocks.index(headline) + 1 :] if headline else []
    if not (weights := layout.weights(after_headline or blocks)):
        return [headline] if after_headline else []
    min_share = SHARE_AFTER_HEADLINE if after_headline else SHARE_WITHOUT_HEADLINE
    min_weight = min_share * max(paths.total() for paths in weights.values())
    region = next(
        region for region, paths in weights.items() if paths.total() >= min_weight
    )
    body_path = max(weights[region], key=weights[region].get)
    # A container with both the headline and the body may contain other parts of the article.
    headline_region = layout.regions[headline.element] if headline else region
    scope = (
        headline_region
        if headline_region.parent and headline_region in region.lineage()
        else region
    )
    scope_elements = _descendants(page, {region.article or scope})
    return [
        block
        for block in blocks
        if block is headline
        or (
            block.element in scope_elements
            and not layout.is_insert(block.element, region, body_path)
        )
    ]


class _Layout:
    """A page segmented into regions: containers that belong to its layout rather than its content."""

    def __init__(
        self,
        page: Page,
        blocks: list[Block],
        template: Mapping[int, Slot],
        headline: Block | None,
    ):
        self._own_prose = Counter()
        for block in blocks:
            self._own_prose[block.element.path] += len(block.text) - block.link_chars
        self.slots = {
            path: template.get(path) or Slot(1, count, self._own_prose[path], 1.0)
            for path, count in Counter(
                element.path for element in page.elements
            ).items()
        }

        root, *elements = page.elements
        block_counts = _totals(page, Counter(block.element for block in blocks))
        headline_lineage = set(headline.element.lineage()) if headline else set()
        self.regions, self.records = {root: root}, set()
        for element in elements:
            parent = element.parent
            slot = self.slots[element.path]
            # Unnamed containers at one path have distinct roles if their count is constant across pages.
            is_fixed = slot.fewest == slot.most and not element.is_named
            is_column = is_fixed or element.tag == "td" or element in headline_lineage
            is_layout_part = (
                is_column and block_counts[element] > 1 and element.tag != "section"
            )
            is_region = element.tag in CONTAINER_TAGS and (
                slot.most == 1 or is_layout_part
            )
            self.regions[element] = element if is_region else self.regions[parent]
            in_record = (
                parent.tag in RECORD_TAGS
                and self._repeats(parent)
                and parent not in headline_lineage
            )
            if parent in self.records or (
                in_record and element.tag not in ("ul", "ol")
            ):
                self.records.add(element)

        self._link_surplus = Counter()
        for block in blocks:
            surplus = block.link_chars - MAX_LINK_DENSITY * len(block.text)
            self._link_surplus[
                self.regions[block.element], block.element.path
            ] += surplus

    def weights(self, blocks: list[Block]) -> dict[Element, Counter]:
        """Return each path's weight by typical prose length, grouped by region in page order."""
        weights = defaultdict(Counter)
        for block in blocks:
            element, path = block.element, block.element.path
            if not self._is_menu(element):
                share = (len(block.text) - block.link_chars) / self._own_prose[path]
                weight = RECORD_WEIGHT if element in self.records else 1
                weights[self.regions[element]][path] += (
                    weight * share * self.slots[path].prose
                )
        return weights

    def is_insert(self, element: Element, region: Element, body_path: int) -> bool:
        """Return whether an element within the article is a menu, rotating content or a record."""
        in_other_region = self.regions[element] is not region
        if element.path == body_path or (
            element.tag in HEADING_TAGS and not in_other_region
        ):
            return False
        is_rotating = (
            self.slots[element.path].variety
            < ROTATING_VARIETY * self.slots[body_path].variety
        )
        if element.tag == "div" and (is_rotating or self._repeats(element)):
            return True
        return self._is_menu(element) or (
            in_other_region and (is_rotating or element in self.records)
        )

    def _is_menu(self, element: Element) -> bool:
        return self._link_surplus[self.regions[element], element.path] > 0

    def _repeats(self, element: Element) -> bool:
        return self.slots[element.path].most > self.slots[element.parent.path].most


def _drop_boilerplate(page: Page, template: Mapping[int, Slot]) -> list[Block]:
    """Return the blocks outside elements marked as boilerplate, such as menus and ads.

    The marker is ignored on a wrapper that contains the headline and most of the text. An ``h1``
    is also kept if it is in an article or varies across pages.
    """
    char_counts = _count_characters(page, page.blocks)
    landmark_counts = _totals(
        page, Counter(e for e in page.elements if e.tag in ("h1", "main"))
    )

    def is_wrapper(element: Element) -> bool:
        has_most_text = 2 * char_counts[element] > char_counts[page.elements[0]]
        return (
            element.tag in CONTAINER_TAGS
            and landmark_counts[element] > 0
            and has_most_text
        )

    excluded = _descendants(
        page, {e for e in page.elements if e.is_furniture and not is_wrapper(e)}
    )

    def is_headline(element: Element) -> bool:
        article = element.article
        slot = template.get(element.path)
        return (
            article not in excluded
            if article
            else bool(slot and slot.variety > ROTATING_VARIETY)
        )

    excluded -= {
        element for element in excluded if element.tag == "h1" and is_headline(element)
    }
    return [block for block in page.blocks if block.element not in excluded]


def _find_headline(page: Page, blocks: list[Block]) -> Block | None:
    """Return the ``h1`` with the most surrounding text; a site name has little and is a link."""
    char_counts = _count_characters(page, blocks)

    def rank_key(block: Block) -> tuple:
        element = block.element
        return (
            char_counts[element.article],
            not block.link_chars,
            char_counts[element.parent],
        )

    return max(
        (block for block in blocks if block.element.tag == "h1"),
        key=rank_key,
        default=None,
    )


def _find_single_article(page: Page, blocks: list[Block]) -> Element | None:
    articles = [
        element
        for element in _count_characters(page, blocks)
        if element.tag == "article"
    ]
    return articles[0] if len(articles) == 1 else None


def _count_characters(page: Page, blocks: list[Block]) -> Counter:
    direct_counts = Counter()
    for block in blocks:
        direct_counts[block.element] += len(block.text)
    return _totals(page, direct_counts)


def _totals(page: Page, counts: Counter) -> Counter:
    """Roll up each element's count into all of its ancestors, in place."""
    for element in reversed(page.elements[1:]):
        if counts[element]:
            counts[element.parent] += counts[element]
    return counts


def _descendants(page: Page, roots: Set[Element]) -> set[Element]:
    descendants = set(roots)
    for element in page.elements:
        if element.parent in descendants:
            descendants.add(element)
    return descendants
