"""Infer each host's page template from token equivalence classes (Arasu and Garcia-Molina, SIGMOD 2003).

A token's occurrence vector holds its count on each page of a host. Tokens generated by the same template fragment
have the same vector, and so form an equivalence class. A class is valid if its tokens appear in a consistent order and
nest properly with the other classes. The valid classes form the template; the gaps between their tokens are *slots*.

A host may have any number of layouts, which a single template of bounded size cannot represent. Pages with a rare
layout are therefore split into their own *group*, and inference repeats within each group until no rare layout remains.
"""

import json
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from airmart.llm.batches import map_slices, split_batches
from airmart.llm.expressions import text_or_empty
from airmart.llm.markup import CONTAINER_TAGS, Page
from airmart.operators.frames import union_by_name
from airmart.operators.skew import lookup_join
from airmart.scratch import materialize, drop_materialized

MIN_PAGES = 3
MIN_PAGE_SHARE = 0.05
MIN_AGREEMENT = 0.9
# Slot for content outside all classes. Every other slot is identified by the token that precedes it.
ROOT_SLOT = 0
# Fallback marker present on every page. It identifies the group of pages that have no rare marker.
_DEFAULT_MARKER = 0

_TOKEN_LIST_TYPE = pa.list_(pa.int64())
_SKELETON_SCHEMA = pa.schema(
    {
        "host": "string",
        "content": "binary",
        "outline": "int64",
        "tokens": _TOKEN_LIST_TYPE,
        "prose": pa.list_(pa.int32()),
    }
)
_EVIDENCE_SCHEMA = pa.schema(
    {
        "group": "string",
        "tokens": _TOKEN_LIST_TYPE,
        "slot": "int64",
        "pages": "int64",
        "prose": "int64",
    }
)


class Layout(NamedTuple):
    """A page's match against a template: each token's slot, and each matched class's token order and parent slot."""

    slots: list[int]
    orders: dict[int, tuple[int, ...]]
    parents: dict[int, int]


class Template:
    """A template parsed for use in a task: `classes` in priority order, and each slot's mean `prose` length per page."""

    def __init__(self, template_json: str | None):
        fields = json.loads(template_json or "{}")
        self.classes: list[dict] = sorted(
            fields.get("classes", []),
            key=lambda eq_class: (
                -eq_class["pages"],
                -len(eq_class["tokens"]),
                min(eq_class["tokens"]),
            ),
        )
        self.class_of = {
            token: class_id
            for class_id, eq_class in enumerate(self.classes)
            for token in eq_class["tokens"]
        }
        self.prose = {slot["slot"]: slot["prose"] for slot in fields.get("slots", [])}

    def match(self, tokens: list[int]) -> Layout:
        """Match and nest the consistently ordered classes on a page. If two cross, drop the lower-priority one."""
        occurrences = defaultdict(list)
        for token in filter(self.class_of.__contains__, tokens):
            occurrences[self.class_of[token]].append(token)
        orders = {}
        for class_id, class_tokens in occurrences.items():
            order = list(dict.fromkeys(class_tokens))
            if len(order) == len(
                self.classes[class_id]["tokens"]
            ) and class_tokens == order * (len(class_tokens) // len(order)):
                orders[class_id] = tuple(order)
        while isinstance(result := self._nest(tokens, orders), int):
            del orders[result]
        return result

    def _nest(
        self, tokens: list[int], orders: dict[int, tuple[int, ...]]
    ) -> Layout | int:
        """Return the layout, or the ID of a class that breaks the nesting."""
        layout = Layout([], orders, {})
        open_slots = [ROOT_SLOT]
        for token in tokens:
            if (class_id := self.class_of.get(token)) in orders:
                if token == orders[class_id][0]:
                    layout.parents.setdefault(class_id, open_slots[-1])
                elif (innermost_id := self.class_of[open_slots.pop()]) != class_id:
                    return max(class_id, innermost_id)
                if token != orders[class_id][-1]:
                    open_slots.append(token)
            layout.slots.append(open_slots[-1])
        return layout


def extract_host(url: Column) -> Column:
    """Extract a URL's lowercase host name without user info, port or "www.". Return null if there is no host."""
    host = F.regexp_extract(
        F.lower(F.trim(url)),
        r"^(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?(?:www\.)?([^/?#:]+)",
        1,
    )
    return F.nullif(host, F.lit(""))


def infer_templates(
    pages: DataFrame, min_pages: int = MIN_PAGES, min_share: float = MIN_PAGE_SHARE
) -> DataFrame:
    """Infer and materialize a JSON `template` for each `host` in `pages` (`url`, `html`) and each of its rare layouts.

    A template lists its `classes`, each with its ordered `tokens`, parent `slot`, number of `pages` and whether it
    `repeats` within a page. It also lists its `slots`, each with its mean `prose` length in characters.

    A class must occur on at least `min_pages` pages and contain a tag, since repeated text alone counts as content.
    A class or container outline found on less than `min_share` of a group's pages is a *marker* that splits those pages
    into a subgroup with an additional template. The remaining pages also form a subgroup, because pages from other
    layouts fragment a layout's classes. `marks` is the marker path to a group and is empty at host level. A template
    thus has at most 1 / `min_share` times the tokens of an average page, regardless of host size. Groups shrink on
    every iteration, and a host without rare layouts needs only one.

    Pages are deduplicated by text, and pages without a host are dropped. The HTML is never shuffled.
    """
    sources = pages.select(
        extract_host(col("url")).alias("host"), text_or_empty("html").alias("html")
    ).dropna()
    schema = "host string, content binary, outline long, tokens array<long>, prose array<int>"
    parsed = sources.mapInArrow(_extract_skeletons, schema)
    deduplicated = parsed.groupBy("host", "content").agg(
        F.min(F.struct("tokens", "prose", "outline")).alias("page")
    )
    initial_skeletons = deduplicated.select(
        "host", _empty_markers().alias("marks"), "content", "page.*"
    )
    template_dfs = []
    group_key = F.concat_ws("/", "host", col("marks.mark").cast("array<string>"))
    skeletons = materialize(initial_skeletons.withColumn("group", group_key))
    while skeletons is not None:
        groups = materialize(
            skeletons.groupBy("group", "host", "marks").agg(
                F.count("*").alias("group_pages")
            )
        )
        group_sizes = groups.select("group", "group_pages")
        is_rare = col("pages") < min(min_share, 1) * col("group_pages")
        outlines = skeletons.groupBy("group", col("outline").alias("mark")).agg(
            F.count("*").alias("pages")
        )
        classes = _find_equivalence_classes(skeletons, min_pages).withColumn(
            "mark", F.array_min(_filter_tag_tokens(col("tokens")))
        )
        candidates = materialize(
            lookup_join(
                union_by_name([classes, outlines.filter(col("pages") >= min_pages)]),
                group_sizes,
                ["group"],
            )
        )
        template_dfs.append(
            _build_group_templates(
                skeletons,
                groups,
                candidates.filter(~is_rare & col("tokens").isNotNull()),
            )
        )

        previous_skeletons = skeletons
        rare_markers = candidates.filter(is_rare).select("group", "mark", "pages")
        skeletons = (
            None
            if rare_markers.isEmpty()
            else materialize(
                _assign_page_markers(previous_skeletons, rare_markers).withColumn(
                    "group", group_key
                )
            )
        )
        drop_materialized(previous_skeletons, groups, candidates)
    templates = materialize(union_by_name(template_dfs))
    drop_materialized(*template_dfs)
    return templates


def join_templates(pages: DataFrame, templates: DataFrame) -> DataFrame:
    """Add `templates` to `pages` (`host`, `html`) as JSON Lines: the host's template, then the subgroup templates.

    Markers are only extracted for hosts with rare layouts. Those pages are materialized so that extraction runs once.
    """
    subgroups = templates.filter(F.size("marks") > 0).select(
        "host", "marks", F.element_at("marks.mark", -1).alias("mark")
    )
    if subgroups.isEmpty():
        return lookup_join(
            pages,
            templates.select("host", col("template").alias("templates")),
            ["host"],
            "left",
        )

    flagged_pages = lookup_join(
        pages,
        subgroups.select("host", F.lit(True).alias("is_mixed")).distinct(),
        ["host"],
        "left",
    )
    page_markers = map_slices(
        col("html"), "array<long>", lambda: _extract_candidate_markers
    )
    mixed_pages = materialize(
        flagged_pages.filter("is_mixed").withColumn("own", page_markers)
    ).withColumn("shape", F.xxhash64("own"))
    marker_sets = (
        mixed_pages.select("host", "shape", "own")
        .distinct()
        .withColumn("mark", F.explode("own"))
    )
    matches = lookup_join(marker_sets, subgroups, ["host", "mark"]).filter(
        F.size(F.array_except("marks.mark", "own")) == 0
    )
    # The maximum path picks the most frequent marker at each level, consistent with template inference.
    best_paths = materialize(
        matches.groupBy("host", "shape").agg(F.max("marks").alias("marks"))
    )
    assigned_pages = union_by_name(
        [
            flagged_pages.filter(col("is_mixed").isNull()),
            lookup_join(mixed_pages, best_paths, ["host", "shape"], "left"),
        ]
    )
    pages_with_path = assigned_pages.select(
        *pages.columns, F.coalesce("marks", _empty_markers()).alias("path")
    )
    return lookup_join(
        pages_with_path, _build_template_chains(templates), ["host", "path"], "left"
    ).drop("path")


def iter_batches_with_templates(
    batches: Iterator[pa.RecordBatch], widest_column: str
) -> Iterator[tuple[pa.RecordBatch, list]]:
    """Yield batch slices with each row's parsed `templates`. A row without templates gets one empty `Template`."""
    parse_template = lru_cache(maxsize=256)(Template)
    for batch in split_batches(batches, widest_column):
        yield batch, [
            list(map(parse_template, (lines or "").split("\n")))
            for lines in batch["templates"].to_pylist()
        ]


def _empty_markers() -> Column:
    return F.array().cast("array<struct<pages: long, mark: long>>")


def _filter_tag_tokens(tokens: Column) -> Column:
    return F.filter(tokens, lambda token: token % 2 == 0)


def _hash_outline(page: Page) -> int:
    """Hash a page's container roles to identify its layout, even if all of its tags also occur in other layouts."""
    container_roles = {
        element.role
        for element in page.elements
        if element.tag in CONTAINER_TAGS and not element.is_furniture
    }
    return xxhash.xxh3_64_intdigest(repr(sorted(container_roles)).encode()) >> 1


def _extract_candidate_markers(sources: pa.Array) -> pa.Array:
    def get_markers(page: Page) -> list[int]:
        return sorted(
            {
                _DEFAULT_MARKER,
                _hash_outline(page),
                *(token for token in page.tokens if token % 2 == 0),
            }
        )

    return pa.array(
        [get_markers(Page(source)) for source in sources.to_pylist()], _TOKEN_LIST_TYPE
    )


def _assign_page_markers(skeletons: DataFrame, rare_markers: DataFrame) -> DataFrame:
    """Append each page's most frequent rare marker, or `_DEFAULT_MARKER`, to `marks`. Drop groups with no rare marker."""
    default_markers = rare_markers.select(
        "group", F.lit(_DEFAULT_MARKER).alias("mark"), F.lit(0).alias("pages")
    ).distinct()
    page_marker = F.explode(
        F.array_union(
            _filter_tag_tokens(col("tokens")),
            F.array("outline", F.lit(_DEFAULT_MARKER)),
        )
    ).alias("mark")
    matches = lookup_join(
        skeletons.select("group", "content", page_marker),
        union_by_name([rare_markers, default_markers]),
        ["group", "mark"],
    )
    best_markers = matches.groupBy("group", "content").agg(
        F.max(F.struct("pages", "mark")).alias("chosen")
    )
    path = F.concat("marks", F.array("chosen"))
    return (
        skeletons.join(best_markers, ["group", "content"])
        .withColumn("marks", path)
        .drop("chosen")
    )


def _build_template_chains(templates: DataFrame) -> DataFrame:
    """Materialize the `templates` along each marker `path` of each `host`, from most general to most specific."""
    prefixes = F.transform(
        F.sequence(F.lit(0), F.size("marks")),
        lambda length: F.slice("marks", 1, length),
    )
    prefix_rows = templates.select(
        "host", col("marks").alias("path"), F.explode(prefixes).alias("marks")
    )
    sorted_templates = F.sort_array(F.collect_list(F.struct("marks", "template")))[
        "template"
    ]
    grouped_by_path = lookup_join(prefix_rows, templates, ["host", "marks"]).groupBy(
        "host", "path"
    )
    return materialize(
        grouped_by_path.agg(F.array_join(sorted_templates, "\n").alias("templates"))
    )


def _build_group_templates(
    skeletons: DataFrame, groups: DataFrame, classes: DataFrame
) -> DataFrame:
    """Validate candidate classes against their group's pages and materialize a `template` from the valid ones."""
    classes_json = _to_sorted_json(classes=F.collect_list(F.struct("tokens", "pages")))
    candidate_templates = classes.groupBy("group").agg(classes_json.alias("templates"))
    pages_with_candidates = lookup_join(
        skeletons.select("group", "tokens", "prose"), candidate_templates, ["group"]
    )
    match_counts = pages_with_candidates.mapInArrow(
        _count_class_matches,
        "group string, tokens array<long>, slot long, pages long, prose long",
    )
    totals = (F.sum(name).alias(name) for name in ("pages", "prose"))
    evidence = materialize(match_counts.groupBy("group", "tokens", "slot").agg(*totals))

    mean_prose = F.struct("slot", (col("prose") / col("pages")).alias("prose"))
    slots = (
        evidence.filter(col("tokens").isNull())
        .groupBy("group")
        .agg(F.collect_list(mean_prose).alias("slots"))
    )
    classes_with_slots = _select_valid_classes(
        classes, evidence.filter(col("tokens").isNotNull())
    ).join(slots, "group", "left")
    template_json = _to_sorted_json(classes=col("classes"), slots=col("slots")).alias(
        "template"
    )
    templates = materialize(
        classes_with_slots.join(groups, "group").select("host", "marks", template_json)
    )
    drop_materialized(evidence)
    return templates


def _extract_skeletons(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Extract each page's `content` and `outline` hashes, its `tokens`, and the `prose` character count per token."""
    for batch in split_batches(batches, "html"):
        content_hashes = []
        outline_hashes = []
        tokens = []
        prose_lengths = []
        for page in map(Page, batch["html"].to_pylist()):
            prose_by_position = {
                block.position: block.prose
                for block in page.blocks
                if not block.element.is_furniture
            }
            content_hashes.append(
                xxhash.xxh3_128_digest(
                    repr(
                        [page.tokens[position] for position in prose_by_position]
                    ).encode()
                )
            )
            outline_hashes.append(_hash_outline(page))
            tokens.append(page.tokens)
            prose_lengths.append(
                [
                    prose_by_position.get(position, 0)
                    for position in range(len(page.tokens))
                ]
            )
        yield pa.record_batch(
            [batch["host"], content_hashes, outline_hashes, tokens, prose_lengths],
            schema=_SKELETON_SCHEMA,
        )


def _find_equivalence_classes(skeletons: DataFrame, min_pages: int) -> DataFrame:
    """Group tokens by two random projections of their occurrence vectors, which can be summed in any page order."""
    distinct_page_tokens = skeletons.select(
        "group",
        F.explode(F.array_distinct("tokens")).alias("token"),
        F.lit(1).alias("pages"),
    )
    token_occurrences = skeletons.select(
        "group",
        F.explode("tokens").alias("token"),
        F.lit(1).alias("occurrences"),
        F.hash("content").alias("first_projection"),
        F.shiftright(F.xxhash64("content"), 32).alias("second_projection"),
    )
    signature_columns = (
        "pages",
        "occurrences",
        "first_projection",
        "second_projection",
    )
    token_signatures = (
        distinct_page_tokens.unionByName(token_occurrences, allowMissingColumns=True)
        .groupBy("group", "token")
        .agg(*(F.sum(name).alias(name) for name in signature_columns))
        .filter(col("pages") >= min_pages)
    )
    return (
        token_signatures.groupBy("group", *signature_columns)
        .agg(F.sort_array(F.collect_list("token")).alias("tokens"))
        .filter(F.exists("tokens", lambda token: token % 2 == 0))
        .select(
            "group",
            "tokens",
            "pages",
            (col("occurrences") > col("pages")).alias("repeats"),
        )
    )


def _count_class_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count matching pages per class token order and parent `slot`. Rows with null `tokens` total a slot's prose."""
    for batch, templates in iter_batches_with_templates(batches, "templates"):
        page_counts, prose_totals = Counter(), Counter()
        columns = (batch[name].to_pylist() for name in ("group", "tokens", "prose"))
        for (template,), group, tokens, lengths in zip(
            templates, *columns, strict=True
        ):
            layout, prose_by_slot = template.match(tokens), Counter()
            for token, slot, length in zip(tokens, layout.slots, lengths, strict=True):
                if length and token not in template.class_of:
                    prose_by_slot[group, None, slot] += length
            matched_classes = (
                (group, order, layout.parents[class_id])
                for class_id, order in layout.orders.items()
            )
            page_counts.update([*prose_by_slot, *matched_classes])
            prose_totals.update(prose_by_slot)
        rows = [
            dict(
                zip(
                    _EVIDENCE_SCHEMA.names,
                    (*key, count, prose_totals[key]),
                    strict=True,
                )
            )
            for key, count in page_counts.items()
        ]
        yield pa.RecordBatch.from_pylist(rows, _EVIDENCE_SCHEMA)


def _select_valid_classes(classes: DataFrame, order_counts: DataFrame) -> DataFrame:
    """Collect each group's `classes` that match with the same token order on at least `MIN_AGREEMENT` of their pages."""
    most_common_slot = F.max_by("slot", F.struct("pages", "slot")).alias("slot")
    agreement_counts = order_counts.groupBy("group", "tokens").agg(
        F.sum("pages").alias("agreeing"), most_common_slot
    )
    return (
        agreement_counts.withColumn("members", F.sort_array("tokens"))
        .join(classes.withColumnRenamed("tokens", "members"), ["group", "members"])
        .filter(col("agreeing") >= MIN_AGREEMENT * col("pages"))
        .groupBy("group")
        .agg(
            F.collect_list(F.struct("tokens", "slot", "pages", "repeats")).alias(
                "classes"
            )
        )
    )


def _to_sorted_json(**fields: Column) -> Column:
    return F.to_json(
        F.struct(*(F.sort_array(value).alias(name) for name, value in fields.items()))
    )
