"""Main text extraction for web pages: strip the host's template and keep the slot text in the article's container."""

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from airmart.llm.expressions import text_or_empty
from airmart.llm.markup import CONTAINER_TAGS, Block, Element, Page
from airmart.llm.templates import (
    Layout,
    Template,
    infer_templates,
    extract_host,
    join_templates,
    iter_batches_with_templates,
)

# Text among the article's paragraphs is treated as template text only if it appears on at least this many pages.
_MIN_PAGES_TO_DROP_PARAGRAPH = 10
_MIN_PROSE_SHARE = 0.3
# Down-weight text in repeated containers, such as comments and teasers, when locating the article.
_RECORD_WEIGHT = 0.25
# Up-weight text in an `article` element. The tag is not conclusive, because cards and teasers use it too.
_ARTICLE_WEIGHT = 2


class _ElementLocation(NamedTuple):
    """An element's nearest frame (a container that occurs once per page) and its enclosing `article` frame, if any."""

    frame: Element
    article: Element | None
    in_record: bool


def extract_page_texts(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Extract the main text from each page's full `html`, returning `page_id`, `url`, `text` and `n_chars`.

    Character references are decoded, and text blocks are joined in document order with single spaces. By default,
    `templates` are inferred from `pages`. If a page's host has no template or its URL is null, only the page's own
    structure is used. Null HTML yields empty text. All rows are kept, including duplicates; other columns are ignored.
    """
    templates = infer_templates(pages) if templates is None else templates
    normalized_pages = pages.select(
        col("page_id").cast("long").alias("page_id"),
        col("url").cast("string").alias("url"),
        extract_host(col("url")).alias("host"),
        text_or_empty("html").alias("html"),
    )
    texts = join_templates(normalized_pages, templates).mapInArrow(
        _extract_text_batches, "page_id long, url string, text string"
    )
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def extract_main_text(
    page: Page, template: Template, *specific_templates: Template
) -> str:
    """Remove template text, menus and boilerplate, and return the text of the frame whose slots have the most prose.

    Each slot is weighted by its average prose length across the host's pages, so a short article still outscores a
    long advert. An `article` element is scored as one frame, counts double and wins ties; other ties go to the earlier
    frame. An `article` is kept in full. For any other frame, the text from its first block to its last is kept, along
    with the preceding headline and lead. On hosts with rare layouts, `specific_templates` describe the page's layout.
    """
    template, layout, blocks = _apply_templates(page, [template, *specific_templates])
    blocks = _remove_menus(blocks)
    if not blocks:
        return ""
    locations = _locate_elements(page, template, layout)

    prose_by_slot, frame_scores = Counter(), Counter()
    for block in blocks:
        prose_by_slot[layout.slots[block.position]] += block.prose
    for block in blocks:
        slot = layout.slots[block.position]
        location = locations[block.element]
        expected_prose = block.prose and block.prose / prose_by_slot[
            slot
        ] * template.prose.get(slot, prose_by_slot[slot])
        weight = (_RECORD_WEIGHT if location.in_record else 1) * (
            _ARTICLE_WEIGHT if location.article else 1
        )
        frame_scores[location.article or location.frame] += expected_prose * weight
    main_frame = max(
        frame_scores,
        key=lambda frame: (frame_scores[frame], locations[frame].article is not None),
    )

    if article := locations[main_frame].article:
        return " ".join(
            block.text
            for block in blocks
            if locations[block.element].article is article
        )
    frames = [locations[block.element].frame for block in blocks]
    start = frames.index(main_frame)
    end = len(frames) - frames[::-1].index(main_frame)
    headline_idx = max(
        (i for i in range(end) if blocks[i].element.tag == "h1"), default=start
    )
    headline_in_parent = (
        main_frame.parent
        and locations[main_frame.parent].frame is frames[headline_idx]
        and frames[headline_idx].tag != "body"
    )
    lead_blocks = [
        blocks[i]
        for i in range(headline_idx, start)
        if headline_in_parent or frames[i] is frames[headline_idx]
    ]
    return " ".join(block.text for block in (*lead_blocks, *blocks[start:end]))


def _extract_text_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch, templates in iter_batches_with_templates(batches, "html"):
        pages = map(Page, batch["html"].to_pylist())
        texts = [
            extract_main_text(page, *page_templates)
            for page, page_templates in zip(pages, templates, strict=True)
        ]
        yield batch.select(["page_id", "url"]).append_column(
            "text", pa.array(texts, pa.string())
        )


def _apply_templates(
    page: Page, templates: list[Template]
) -> tuple[Template, Layout, list[Block]]:
    """Return the best-matching template, its layout, and the blocks left after removing every template's text.

    The best match covers the most of the page's containers; ties go to the most general template.
    """
    container_roles = {
        e.role
        for e in page.elements
        if (e.tag in CONTAINER_TAGS or e.tag == "h1") and not e.is_furniture
    }
    best_idx = max(
        range(len(templates)),
        key=lambda i: len(container_roles & templates[i].class_of.keys()),
    )
    layouts, blocks = [
        template.match(page.tokens) for template in templates
    ], page.blocks
    for i, (template, layout) in enumerate(zip(templates, layouts, strict=True)):
        content_blocks = [
            block for block in blocks if _is_content(block, page, template, layout)
        ]
        # Pages that share a headline and have no distinctive containers are versions of one article, not a layout.
        if i <= best_idx or _has_headline(content_blocks) == _has_headline(blocks):
            blocks = content_blocks
    return templates[best_idx], layouts[best_idx], blocks


def _has_headline(blocks: list[Block]) -> bool:
    return any(block.element.tag == "h1" for block in blocks)


def _is_content(block: Block, page: Page, template: Template, layout: Layout) -> bool:
    class_id = template.class_of.get(page.tokens[block.position])
    is_template_text = class_id in layout.orders and (
        template.class_of.get(block.element.role) == class_id
        or template.classes[class_id]["pages"] >= _MIN_PAGES_TO_DROP_PARAGRAPH
    )
    return not is_template_text and not block.element.is_furniture


def _remove_menus(blocks: list[Block]) -> list[Block]:
    """Drop blocks in roles whose text is mostly links, except for headings."""
    prose_surplus = Counter()
    for block in blocks:
        prose_surplus[block.element.role] += block.prose - _MIN_PROSE_SHARE * len(
            block.text
        )
    return [
        block
        for block in blocks
        if prose_surplus[block.element.role] >= 0 or block.element.tag in ("h1", "h2")
    ]


def _locate_elements(
    page: Page, template: Template, layout: Layout
) -> dict[Element, _ElementLocation]:
    root, *elements = page.elements
    locations = {root: _ElementLocation(root, None, False)}
    role_counts = Counter(element.role for element in elements)
    for element in elements:
        location = locations[element.parent]
        if element.tag in CONTAINER_TAGS:
            class_id = template.class_of.get(element.role)
            if (
                template.classes[class_id]["repeats"]
                if class_id in layout.orders
                else role_counts[element.role] > 1
            ):
                location = location._replace(in_record=True)
            else:
                location = _ElementLocation(
                    element,
                    location.article or (element if element.tag == "article" else None),
                    False,
                )
        locations[element] = location
    return locations
