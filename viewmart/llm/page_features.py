"""Extract ancestor, text and position features from page blocks for the main-text model."""

import re
from collections import Counter, defaultdict
from collections.abc import Hashable

from viewmart.llm.page_blocks import POSITIVE_CUES, Block, Element

# Keywords common in short boilerplate, and headings that start a comment section.
_BOILERPLATE_PATTERN = re.compile(
    r"copyright|rights reserved|cookie|privacy|subscribe|newsletter|sign (?:in|up)|log in"
    r"|advertisement|sponsored|share|read more|related|comment|repl[yi]|says:|wrote:"
)
_COMMENT_HEADING_PATTERN = re.compile(
    r"(?:\d+ |reader |leave a )?(?:comments?|repl(?:y|ies)|responses?)[\W\d]*"
)

# Negative cues that apply even to a text-heavy container with a heading. Other negative cues may
# just come from a wrapper's class name.
_STRONG_NEGATIVE_CUES = {"header", "footer", "menu"}


def extract_block_features(blocks: list[Block]) -> list[list[str]]:
    """Return the names of the active features for each block."""
    cues = _filter_cues(blocks)
    candidates = [
        block for block in blocks if POSITIVE_CUES.issuperset(cues[block.element])
    ]
    positive_blocks = [
        block for block in candidates if "article" in cues[block.element]
    ]
    positive_blocks = positive_blocks or [
        block for block in candidates if cues[block.element]
    ]
    page_type = (
        min(cues[positive_blocks[0].element])
        if positive_blocks
        else "plain" if candidates else "wrapped"
    )
    headline = next(
        (
            b.element
            for b in positive_blocks + candidates
            if b.element.block.tag == "h1"
        ),
        None,
    )
    headline_container = headline and headline.container
    densest = _find_densest_container(positive_blocks or candidates or blocks)
    group_features = _compute_group_features(candidates or blocks)

    features = []
    is_past_headline = False
    in_comments = False
    for text, link_density, element in blocks:
        lower_prefix, block_cues = text[:200].lower(), cues[element]
        is_past_headline |= element is headline
        if (
            is_past_headline
            and not link_density
            and _COMMENT_HEADING_PATTERN.fullmatch(lower_prefix)
        ):
            in_comments = True
        length_bucket = min(len(text).bit_length(), 9)
        cue_category = (
            min(block_cues, default="plain")
            if POSITIVE_CUES.issuperset(block_cues)
            else "warned"
        )
        base_features = [
            f"on {page_type} page",
            f"place {_relation(element, densest)} {_relation(element, headline_container)}",
            f"links {round(4 * link_density)}",
            f"length {length_bucket}",
            f"sentence {text[-1] in '.!?'}",
            f"stock words {length_bucket < 8 and bool(_BOILERPLATE_PATTERN.search(lower_prefix))}",
            f"copyright sign {'©' in lower_prefix}",
            f"past headline {is_past_headline if headline else None}",
            f"bare {element.block is element.container}",
            *group_features.get(element, ()),
        ]
        features.append(
            [
                *(f"in {tag}" for tag in sorted(element.ancestors)),
                *(f"cue {cue}" for cue in block_cues),
                *(f"{cue_category} {feature}" for feature in base_features),
                f"tag {element.block.tag}",
                f"nearest {block_cues[-1:]}",
                f"nearest two {block_cues[-2:]} {element.block.tag in ('h1', 'h2')}",
                f"discussion {in_comments}",
            ]
        )
    return features


def _non_link_length(block: Block) -> float:
    return len(block.text) * (1 - block.link_share)


def _find_densest_container(blocks: list[Block]) -> Element | None:
    """Return the container with the most non-link text."""
    non_link_lengths: Counter = Counter()
    for block in blocks:
        non_link_lengths[block.element.container] += _non_link_length(block)
    return max(non_link_lengths, key=non_link_lengths.get, default=None)


def _filter_cues(blocks: list[Block]) -> dict[Element, tuple[str, ...]]:
    """Return cues by element, dropping the densest container's weak negative cues if it has an h1."""
    cues = {block.element: block.element.cues for block in blocks}
    densest = _find_densest_container(blocks)
    descendants = [
        element for element in cues if densest in (element.container, element.outer)
    ]
    if any(element.block.tag == "h1" for element in descendants):
        ignored_cues = set(densest.cues) - POSITIVE_CUES - _STRONG_NEGATIVE_CUES
        for element in descendants:
            cues[element] = tuple(
                cue for cue in element.cues if cue not in ignored_cues
            )
    return cues


def _compute_group_features(blocks: list[Block]) -> dict[Element, tuple[str, ...]]:
    """Compute features shared by blocks in the same container or in similar sibling containers."""
    block_counts: Counter = Counter()
    for _, _, element in blocks:
        block_counts.update({element.container, element.outer, element.outer.outer})
    groups = defaultdict(list)
    for block in blocks:
        groups[_sibling_group_key(block.element.container, block_counts)].append(block)
    max_non_link_length = max(
        (sum(map(_non_link_length, group)) for group in groups.values()), default=0
    )
    features = {}
    for group in groups.values():
        non_link_length = sum(map(_non_link_length, group))
        total_length = sum(len(block.text) for block in group)
        group_features = (
            f"family share {int(16 * (non_link_length + 1) / (max_non_link_length + 1)).bit_length()}",
            f"family prose {round(4 * non_link_length / total_length)}",
            f"family opens with a link {group[0].link_share > 0.9}",
        )
        features.update((block.element, group_features) for block in group)
    return features


def _sibling_group_key(container: Element, block_counts: Counter) -> Hashable:
    """Return a key that groups siblings with matching names, or that each wrap a single block."""
    is_named = container.classes or container.tag == "section"
    if container.tag == "td" or block_counts[container] > 1 and not is_named:
        return container
    if block_counts[container.outer] == 1:
        container = container.outer
    return container.outer, container.tag, container.classes


def _relation(element: Element, container: Element | None) -> str:
    if container is None:
        return "none"
    if element.container is container:
        return "in"
    if element.outer is container:
        return "below"
    if container.outer is element.container:
        return "above"
    return "beside" if element.outer is container.outer else "away"
