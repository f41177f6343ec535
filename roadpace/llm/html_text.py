"""Extract the main text of web pages by tag-path ratios, based on Wu et al., "Web News Extraction via Path Ratios" (2013).

An article's blocks share a few tag paths that contain long, punctuated text. Length and punctuation are therefore
summed per path and combined into one ratio, which is smoothed over neighbouring blocks. Paths above a fraction of the
best ratio count as content within the best path's container and, unless that is an `article` or `main`, in adjacent
containers. Within that range, any path that is neither in an inset nor mostly links also counts, which preserves
headings, lists and tables. Elements whose tag or attributes mark them as boilerplate are excluded first.
"""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import accumulate, takewhile

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from roadpace.llm.arrays import slice_text_batches
from roadpace.llm.corpus import map_batches, read_corpus
from roadpace.llm.html_blocks import (
    HEADING_TAGS,
    PROSE_TAGS,
    Block,
    Element,
    parse_page,
)

CONTENT_SHARE = 0.4
# Tags and class, id or role keywords that commonly indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsense advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment commentlist "
    "comments complementary consent contentinfo cookie cookies copyright dialog discussion disqus foot footer gdpr "
    "menu modal nav navbar navigation newsletter notice pager pagination popup promo related replies reply search "
    "share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
_HEADER_WORDS = frozenset("byline head header masthead".split())
_CONTENT, _HEADER, _FURNITURE = range(3)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_PUNCTUATION = ".,;:!?。、，！？"
_LANDMARKS = ("article", "main")
_LANDMARK_BOOST = 3.0
_MAX_HEADLINE_DISTANCE = 3
# Articles often wrap these tags in a container purely for layout.
_STANDALONE_TAGS = frozenset("blockquote caption figcaption pre td th".split())
_GAUSSIAN_KERNEL = {offset: math.exp(-(offset**2) / 2) for offset in range(-2, 3)}
_UNRELATED_NEIGHBOUR_WEIGHT = 0.2


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return `page_id`, `url`, the main `text` extracted from `html`, and `n_chars` in code points for each input row.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with newlines.
    Null, empty or boilerplate-only HTML yields an empty string. Malformed markup is parsed on a best-effort basis.
    If paths tie for the best score, the first is used. Pages are processed independently, without a shuffle.
    """

    def extract_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, "html"):
            texts = pa.array(
                (
                    extract_article_text(html or "")
                    for html in batch["html"].to_pylist()
                ),
                pa.string(),
            )
            yield batch.drop_columns("html").append_column("text", texts)

    schema = f"{pages.select('page_id', 'url').schema.toDDL()}, text string"
    texts = map_batches(pages.select("page_id", "url", "html"), extract_batches, schema)
    return texts.withColumn("n_chars", length("text").cast("long"))


def extract_article_text(html: str) -> str:
    """Extract the article text from a single HTML page."""
    elements, blocks = parse_page(html)
    roles = _classify_elements(elements, blocks)
    candidates = [block for block in blocks if roles[block.element] == _CONTENT]
    ratios = _compute_path_ratios(candidates, elements)
    smoothed = _smooth_path_ratios(candidates, ratios)
    if not any(smoothed.values()):
        return ""
    best_path = max(smoothed, key=smoothed.get)
    best_path_blocks = [
        block for block in candidates if block.element.path == best_path
    ]
    high_scoring = {
        block.element
        for block in candidates
        if smoothed[block.element.path] > CONTENT_SHARE * smoothed[best_path]
    }
    article = _find_article_element(best_path_blocks, blocks)
    start, end, seed_elements = (
        article.first_block,
        article.end_block,
        [best_path_blocks[0].element],
    )
    ancestor, adjacent_positions = _find_adjacent_content(
        article, blocks, roles, high_scoring
    )
    for position in adjacent_positions:
        element = blocks[position].element
        container = next(
            (node for node in _self_and_ancestors(element) if node.parent is ancestor),
            None,
        )
        start, end = min(start, container.first_block if container else position), max(
            end, container.end_block if container else position + 1
        )
        seed_elements.append(element)
    insets = _find_inset_elements(
        elements, ancestor if adjacent_positions else article, seed_elements
    )

    def is_content(element: Element) -> bool:
        if element.tag == "h1" or roles[element] != _CONTENT:
            return element.tag == "h1" and roles[element] != _FURNITURE
        is_inset = element in insets and element.tag not in _STANDALONE_TAGS
        return smoothed[element.path] > (
            CONTENT_SHARE * smoothed[best_path] if is_inset else 0
        )

    content_blocks = [block for block in blocks[start:end] if is_content(block.element)]
    if content_blocks[0].element.tag not in HEADING_TAGS:
        preceding_blocks = blocks[max(start - _MAX_HEADLINE_DISTANCE, 0) : start]
        headlines = [
            block
            for block in preceding_blocks
            if block.element.tag == "h1" and roles[block.element] == _CONTENT
        ]
        content_blocks = [
            block for block in headlines[-1:] if block.link_share < 0.5
        ] + content_blocks
    return "\n".join(block.text for block in content_blocks)


def _classify_elements(
    elements: list[Element], blocks: list[Block]
) -> dict[Element, int]:
    """Classify each element as content, header or boilerplate by its own or its ancestors' tags and attributes.

    An element containing `main`, or the headline and half the page's text, is a layout wrapper regardless of its class.
    """
    char_offsets = list(accumulate((len(block.text) for block in blocks), initial=0))
    headline_prefix_sums = list(
        accumulate((block.element.tag == "h1" for block in blocks), initial=0)
    )
    main = next((element for element in elements if element.tag == "main"), None)
    main_ancestors = set(_self_and_ancestors(main))
    roles = {}
    for element in elements:
        start = element.first_block
        end = element.end_block
        has_headline = headline_prefix_sums[end] > headline_prefix_sums[start]
        is_dominant = (
            element.tag == "article"
            or 2 * (char_offsets[end] - char_offsets[start]) > char_offsets[-1]
        )
        words = (
            {word.lower() for word in _NAME_WORD.findall(element.names)}
            if element.tag not in HEADING_TAGS
            else set()
        )
        if (
            element.tag in ("html", "body")
            or element in main_ancestors
            or (has_headline and is_dominant)
        ):
            role = _CONTENT
        elif element.tag in _BOILERPLATE_TAGS or words & _BOILERPLATE_WORDS:
            role = _FURNITURE
        else:
            role = _HEADER if words & _HEADER_WORDS else _CONTENT
        is_header = element.tag == "header" and element not in main_ancestors
        roles[element] = max(
            role,
            _HEADER if is_header else _CONTENT,
            roles.get(element.parent, _CONTENT),
        )
    return roles


def _compute_path_ratios(
    blocks: list[Block], elements: list[Element]
) -> dict[int, float]:
    """Score each path by the geometric mean of its text length and punctuation count, per block and per parent.

    An article's paragraphs share a parent, while comments and teasers have one each. A path is boosted inside
    `article` or `main`, and again if it follows the headline. Paths that are at least half link text score 0.
    """
    blocks_by_path = defaultdict(list)
    for block in blocks:
        blocks_by_path[block.element.path].append(block)
    landmark_paths = set()
    for element in elements[1:]:
        if element.tag in _LANDMARKS or element.parent.path in landmark_paths:
            landmark_paths.add(element.path)
    headline_idx = next(
        (i for i, block in enumerate(blocks) if block.element.tag == "h1"), len(blocks)
    )
    paths_after_headline = {
        block.element.path
        for block in blocks[
            headline_idx + 1 : headline_idx + 1 + _MAX_HEADLINE_DISTANCE
        ]
    }
    ratios = {}
    for path, path_blocks in blocks_by_path.items():
        n_chars = sum(len(block.text) for block in path_blocks)
        n_link_chars = sum(len(block.text) * block.link_share for block in path_blocks)
        n_punctuation = 1 + sum(
            block.text.count(mark) for block in path_blocks for mark in _PUNCTUATION
        )
        n_parents = len({block.element.parent for block in path_blocks})
        features = [
            total / count
            for total in (n_chars - n_link_chars, n_punctuation)
            for count in (len(path_blocks), n_parents)
        ]
        boost = _LANDMARK_BOOST ** (
            (path in landmark_paths) + (path in paths_after_headline)
        )
        ratios[path] = (
            boost * math.prod(features) ** (1 / len(features))
            if 2 * n_link_chars < n_chars
            else 0.0
        )
    return ratios


def _smooth_path_ratios(
    blocks: list[Block], ratios: dict[int, float]
) -> dict[int, float]:
    """Apply Gaussian smoothing across blocks, down-weighting unrelated neighbours, and return each path's maximum."""
    smoothed = dict.fromkeys(ratios, 0.0)
    for position, (_, _, element) in enumerate(blocks):
        weighted_sum = total_weight = 0.0
        for offset, weight in _GAUSSIAN_KERNEL.items():
            if 0 <= position + offset < len(blocks):
                neighbour = blocks[position + offset].element
                is_related = neighbour.path == element.path or (
                    neighbour.parent is element.parent and element.tag in PROSE_TAGS
                )
                weight *= 1 if is_related else _UNRELATED_NEIGHBOUR_WEIGHT
                weighted_sum = weighted_sum + weight * ratios[neighbour.path]
                total_weight = total_weight + weight
        if ratios[element.path]:
            smoothed[element.path] = max(
                smoothed[element.path], weighted_sum / total_weight
            )
    return smoothed


def _find_article_element(
    best_path_blocks: list[Block], blocks: list[Block]
) -> Element:
    """Find the element that contains the article, given the blocks of the best-scoring path.

    Prefer the `article` enclosing their main parent, or that parent itself if it has the headline. Otherwise use the
    lowest common container of their parents within the main parent's top-level subtree under `body`.
    """

    def has_headline(element: Element) -> bool:
        leading_blocks = blocks[
            element.first_block : min(
                element.first_block + _MAX_HEADLINE_DISTANCE, element.end_block
            )
        ]
        return any(block.element.tag == "h1" for block in leading_blocks)

    chars_by_parent = Counter()
    for text, _, element in best_path_blocks:
        chars_by_parent[
            element.parent if element.tag in PROSE_TAGS else element
        ] += len(text)
    main_parent = max(
        chars_by_parent,
        key=lambda parent: chars_by_parent[parent]
        * _LANDMARK_BOOST ** has_headline(parent),
    )
    ancestors = list(_self_and_ancestors(main_parent))
    article_ancestors = [element for element in ancestors if element.tag == "article"]
    inner_ancestors = [
        element for element in ancestors if element.tag not in ("html", "body")
    ]
    if (
        article_ancestors
        or not inner_ancestors
        or (has_headline(main_parent) and main_parent.tag != "section")
    ):
        return (article_ancestors or ancestors)[0]
    parents = [
        parent
        for parent in chars_by_parent
        if inner_ancestors[-1].first_block
        <= parent.first_block
        < inner_ancestors[-1].end_block
    ]
    start = min(parent.first_block for parent in parents)
    end = max(parent.end_block for parent in parents)
    containers = [
        element
        for element in inner_ancestors
        if element.tag in ("div", "main", "section", "td")
    ]
    return next(
        (
            node
            for node in containers
            if node.first_block <= start and end <= node.end_block
        ),
        inner_ancestors[-1].parent,
    )


def _find_adjacent_content(
    article: Element,
    blocks: list[Block],
    roles: dict[Element, int],
    high_scoring: set[Element],
) -> tuple[Element, list[int]]:
    """Return the article's nearest ancestor with additional content and the positions of its other high-scoring blocks.

    The search stops at landmark boundaries and headlines. Blocks outside the article that share its paths are skipped,
    since they belong to other layout columns.
    """
    content_prefix_sums = list(
        accumulate((roles[block.element] == _CONTENT for block in blocks), initial=0)
    )
    n_article_blocks = (
        content_prefix_sums[article.end_block]
        - content_prefix_sums[article.first_block]
    )
    for ancestor in _self_and_ancestors(article):
        if (
            ancestor.tag in _LANDMARKS
            or content_prefix_sums[ancestor.end_block]
            - content_prefix_sums[ancestor.first_block]
            > n_article_blocks
        ):
            break

    def is_continuation(position: int) -> bool:
        return (
            blocks[position].element.tag != "h1"
            or roles[blocks[position].element] == _FURNITURE
        )

    span = range(article.first_block, article.end_block)
    article_paths = {blocks[position].element.path for position in span}
    preceding = (
        range(span.start - 1, ancestor.first_block - 1, -1)
        if all(map(is_continuation, span[:_MAX_HEADLINE_DISTANCE]))
        else ()
    )
    adjacent_positions = [
        *takewhile(is_continuation, preceding),
        *takewhile(is_continuation, range(span.stop, ancestor.end_block)),
    ]
    return ancestor, [
        i
        for i in adjacent_positions
        if blocks[i].element in high_scoring
        and blocks[i].element.path not in article_paths
    ]


def _find_inset_elements(
    elements: list[Element], article: Element, seed_elements: list[Element]
) -> set[Element]:
    """Find elements in insets: containers with a class, id or role that are not on the path to any of `seed_elements`."""
    content_paths = {
        element.path for seed in seed_elements for element in _self_and_ancestors(seed)
    }
    insets = set()
    for element in elements[elements.index(article) + 1 :]:
        is_inset_container = (
            element.tag in ("div", "section")
            and element.names
            and element.path not in content_paths
        )
        if is_inset_container or element.parent in insets:
            insets.add(element)
    return insets


def _self_and_ancestors(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the pages dataset and extract each page's main text, with boilerplate removed."""
    return extract_main_text(read_corpus(spark, data_dir, "pages"))
