"""Extract the main text of an HTML page using tag-path ratios.

Article paragraphs share a tag path and are long and punctuated, while menus and notices are short
or link-heavy. Text length and punctuation counts are aggregated per path, combined into a single
weight, and smoothed over the path tree so that headings, lists and tables inherit the weight of
sibling paragraphs. Paths close to the page's maximum weight are classified as main content.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewright.llm.batches import split_batches
from ratewright.llm.html_blocks import HEADING_TAGS, Block, TagPath, split_blocks

PUNCTUATION = ".,;:!?。，、；：！？"
# Text directly inside these tags is attributed to them; paragraph and list item text is attributed to the parent.
CONTAINER_TAGS = {"body", "article", "main", "section"}
BOX_TAGS = {"div", "td"}
# Weight multipliers for moving one level up the tree and for paths outside the page's <article> or <main>.
DECAY = 0.3
OUTSIDE_ARTICLE_DECAY = 0.01
# Fraction of the maximum smoothed weight a path needs to count as content.
THRESHOLD = 0.5


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return `page_id`, `url`, the main `text` of `html` and `n_chars` (code points) for every row, regardless of ID.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with a blank line in document order. A null, empty or boilerplate-only page produces an empty
    string. No shuffle is required.
    """
    html = F.make_valid_utf8(F.coalesce(F.col("html").cast("string"), F.lit("")))
    html_df = pages.select(
        F.col("page_id").cast("long"), F.col("url").cast("string"), html.alias("text")
    )
    extracted_df = html_df.mapInArrow(
        _extract_batches, "page_id long, url string, text string"
    )
    return extracted_df.withColumn("n_chars", F.length("text").cast("long"))


def main_text(html: str) -> str:
    paths, blocks = split_blocks(html)
    boilerplate_paths = _find_boilerplate_paths(paths)
    blocks_by_path: dict[TagPath, list[Block]] = defaultdict(list)
    for block in blocks:
        if block.path not in boilerplate_paths:
            blocks_by_path[block.path].append(block)

    weights = {
        path: fused_weight(path, path_blocks)
        for path, path_blocks in blocks_by_path.items()
    }
    if any(path.in_article and weight for path, weight in weights.items()):
        weights = {
            path: weight * (1 if path.in_article else OUTSIDE_ARTICLE_DECAY)
            for path, weight in weights.items()
        }
    smoothed = _smooth_weights(paths, weights)
    cutoff = THRESHOLD * max(smoothed.values())
    candidates = [
        path
        for path, weight in weights.items()
        if weight or path.tag in HEADING_TAGS and path.in_article
    ]
    content_paths = {path for path in candidates if cutoff and smoothed[path] >= cutoff}
    if not any(path.tag == "h1" for path in content_paths):
        # Lower the cutoff for the headline, which is often one level above the body text.
        content_paths.update(
            path
            for path in candidates
            if path.tag == "h1" and smoothed[path] > DECAY * cutoff
        )
    return "\n\n".join(block.text for block in blocks if block.path in content_paths)


def fused_weight(path: TagPath, blocks: list[Block]) -> float:
    """Return the geometric mean of a path's text and punctuation ratios, or 0 if its text is mostly links.

    Ratios are computed per container as well as per block, because an article's paragraphs share one
    container, whereas comments and teasers are spread across many.
    """
    text = "".join(block.text for block in blocks)
    non_link_length = len(text) - sum(block.link_length for block in blocks)
    if 3 * non_link_length < len(text):
        return 0.0
    n_punctuation = 1 + sum(map(text.count, PUNCTUATION))
    n_containers = _find_container(path).elements
    return math.cbrt(
        non_link_length
        / n_containers
        * n_punctuation
        / n_containers
        * non_link_length
        / len(blocks)
    )


def _find_container(path: TagPath) -> TagPath:
    """Return the path whose subtree inherits this path's weight. Repeated <div> and <td> tags count as paragraphs."""
    return (
        path
        if path.tag in CONTAINER_TAGS or path.tag in BOX_TAGS and path.elements == 1
        else path.parent
    )


def _find_boilerplate_paths(paths: list[TagPath]) -> set[TagPath]:
    """Return boilerplate paths and their descendants, exempting article wrappers such as a page-wide <form>."""
    wrappers: set[TagPath | None] = set()
    for path in reversed(paths):
        if (
            path.tag == "main"
            or path.tag == "h1"
            and path.in_article
            or path in wrappers
        ):
            wrappers |= {path, path.parent}
    boilerplate_paths: set[TagPath] = set()
    for path in paths:
        if (
            path.parent in boilerplate_paths
            or path.is_furniture
            and path not in wrappers
        ):
            boilerplate_paths.add(path)
    return boilerplate_paths


def _smooth_weights(
    paths: list[TagPath], weights: dict[TagPath, float]
) -> dict[TagPath, float]:
    """Propagate each weight to its container's subtree and ancestors, with decay outside a declared article."""
    smoothed = dict.fromkeys(paths, 0.0)
    for path, weight in weights.items():
        smoothed[_find_container(path)] = max(smoothed[_find_container(path)], weight)
    for path in reversed(paths[1:]):
        is_article_part = (
            path.tag != "article"
            and path.parent.in_article
            and path.parent.tag != "main"
        )
        should_decay = path.tag in CONTAINER_TAGS | BOX_TAGS and not is_article_part
        smoothed[path.parent] = max(
            smoothed[path.parent], smoothed[path] * (DECAY if should_decay else 1)
        )
    for path in paths[1:]:
        smoothed[path] = max(smoothed[path], smoothed[path.parent])
    return smoothed


def _extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        texts = pa.array(map(main_text, batch["text"].to_pylist()), batch["text"].type)
        yield batch.drop_columns("text").append_column("text", texts)
