"""Shallow text features for classifying a page's blocks as content or boilerplate."""

from collections import Counter

import numpy as np

from arrbook.llm.html_blocks import Block, Container

FEATURES = (
    "words",
    "link_density",
    "previous_words",
    "previous_link_density",
    "next_words",
    "next_link_density",
    "in_furniture",
    "is_prose",
    "is_title",
    "in_core",
    "region",
    "container_share",
)

# Maximum number of blocks by which a headline may precede its body text.
_MAX_TITLE_DISTANCE = 3


def extract_block_features(blocks: list[Block]) -> np.ndarray:
    """Return one row of :data:`FEATURES` for each block of a page.

    The core is the container with the most non-link words, weighted up for main-content markup or a headline
    near its start. ``container_share`` is the ratio of non-link words in a block's container to those in the core.
    ``region`` is the rank of the core's region (0 if it has no main-content markup), or -1 for blocks outside it.
    """
    if not blocks:
        return np.empty((0, len(FEATURES)), np.float32)
    text_features = [(block.words, block.link_density) for block in blocks]
    title_indices = {i for i, block in enumerate(blocks) if _is_headline(block, i)}
    containers = [_get_effective_container(block) for block in blocks]
    non_link_words = Counter()
    for block_container, block, (words, link_density) in zip(
        containers, blocks, text_features
    ):
        non_link_words[block_container] += (
            0 if block.is_furniture else words * (1 - link_density)
        )

    def title_range(container: Container) -> range:
        return range(
            container.first - _MAX_TITLE_DISTANCE,
            min(container.first + _MAX_TITLE_DISTANCE, container.stop),
        )

    def score(container: Container) -> float:
        return (
            non_link_words[container]
            * (1 + container.region.rank)
            * (1 if title_indices.isdisjoint(title_range(container)) else 3)
        )

    core = max(non_link_words, key=score)
    region = core.region
    padded = [(0, 0), *text_features, (0, 0)]
    rows = [
        (
            *padded[i + 1],
            *padded[i],
            *padded[i + 2],
            block.is_furniture,
            block.context.prose,
            i in title_indices
            and (
                i in title_range(core)
                or (region.rank and region.first <= i < core.first)
            ),
            core.first <= i < core.stop,
            region.rank if region.first <= i < region.stop else -1,
            (
                0
                if block.is_furniture
                else non_link_words[block_container] / max(non_link_words[core], 1)
            ),
        )
        for i, (block, block_container) in enumerate(zip(blocks, containers))
    ]
    return np.array(rows, np.float32)


def _is_headline(block: Block, index: int) -> bool:
    """Return whether the block is an ``h1``, or an ``h2`` without links that starts a main-content region."""
    tag = block.context.block_tag
    region = block.context.container.region
    return tag == "h1" or (
        tag == "h2"
        and region.rank > 0
        and region.first == index
        and not block.link_density
    )


def _get_effective_container(block: Block) -> Container:
    """Return the block's container, or its parent if the container is just an unranked single-block wrapper."""
    container = block.context.container
    return (
        container.parent
        if container.parent
        and container.stop - container.first == 1
        and not container.rank
        else container
    )
