"""Extract article text by identifying the wrapper slots that hold the main content.

An element's *content score* measures its paragraph text, discounting links and text that recurs across pages,
averaged over all pages of the site. The article body is the first high-scoring element at or after the title, so
extraction still works on a page with a one-line article and long comments.
"""

import math
import re
from collections.abc import Iterator
from dataclasses import replace

from tallyhouse.llm.html_tokens import HEADINGS, TEXT, Node
from tallyhouse.llm.wrappers import MIN_LITERAL_RATIO, PAGES_PER_VARIANT, Pattern

# Text in an article counts as a template literal if it appears on at least this many pages and is missing from few.
MIN_PAGES_FOR_LITERAL = 3
# Recurring text keeps a small weight so that a site of duplicate pages still yields an article.
_RECURRING_TEXT_WEIGHT = 0.1
# The body's content score must exceed this fraction of the highest score on the page.
_BODY_SHARE = 0.3
# Minimum average length of a lead paragraph, and maximum average length of a comment's signature (name and date).
_LEAD_CHARS, _SIGNATURE_CHARS = 80, 40
# Cells and list items up to this average length are treated as data values, which different articles may share.
_VALUE_TAGS = frozenset(["td", "th", "li", "dt", "dd"])
_VALUE_CHARS = 40
# Tags that make up body text.
_PARAGRAPH_TAGS = HEADINGS | {
    TEXT,
    "p",
    "pre",
    "blockquote",
    "ul",
    "ol",
    "li",
    "dl",
    "dt",
    "dd",
}
# Matches the tags and names of elements whose header belongs to an article rather than the site.
_ARTICLE_LABEL = re.compile(
    r"^(?:main|section)\b|(?<![a-z])(?:article|entry|post|story)(?![a-z])"
)
# Matches headings that introduce a comments section.
_COMMENTS_HEADING = re.compile(
    r"(?:readers?'? )?comments(?: \(\d+\))?|\d+ (?:comments?|reply|replies|responses?)"
)

Path = tuple[Node, ...]
Binding = dict[Node, Pattern]


def extract_article_text(page: Node, wrapper: Pattern | None) -> str:
    """Return the article's text blocks in document order, one per line.

    If the wrapper is missing or does not match, one is derived from the page itself.
    """
    bindings: Binding = {}
    if wrapper is None or not wrapper.match(page, bindings):
        page = _with_full_labels(page)
        Pattern.of(page).match(page, bindings)
    paths = list(_iter_content_paths((page,), _count_non_link_chars(page)))
    title = _find_title(paths, bindings)
    body = _find_body(paths, title, bindings)
    region = _find_article_region(body, title, bindings)
    region_paths = [path for path in paths if not region.isdisjoint(path)]
    comments = {
        path[-1]
        for path in region_paths
        if path[-1] not in region and _is_comment(path, body, bindings)
    }
    blocks = [
        path for path in region_paths if path[-1].text and comments.isdisjoint(path)
    ]
    return "\n".join(
        path[-1].text for path in _remove_boilerplate(blocks, title, body, bindings)
    )


def _with_full_labels(node: Node) -> Node:
    return replace(
        node, label=node.full_label, children=[*map(_with_full_labels, node.children)]
    )


def _iter_content_paths(path: Path, page_chars: int) -> Iterator[Path]:
    """Yield paths to all nodes outside boilerplate elements, plus headings in headers that may belong to the article."""
    yield path
    for child in path[-1].children:
        if not (
            child.is_furniture or _has_comments_heading(child)
        ) or _is_page_container(child, page_chars):
            yield from _iter_content_paths((*path, child), page_chars)
        elif "header" in child.full_label and any(
            _ARTICLE_LABEL.search(node.full_label) for node in (*path, child)
        ):
            for heading in _iter_heading_paths((*path, child)):
                yield from _iter_content_paths(heading, page_chars)


def _iter_heading_paths(path: Path) -> Iterator[Path]:
    """Yield paths to an element's headings at any depth, skipping boilerplate elements other than headers."""
    for child in path[-1].children:
        if child.tag in HEADINGS:
            yield (*path, child)
        elif not child.is_furniture or "header" in child.full_label:
            yield from _iter_heading_paths((*path, child))


def _get_leading_subheading(node: Node) -> list[Node]:
    """Return the blocks of the first child if it is a heading below ``h1``, otherwise an empty list."""
    first_child = node.children[0] if node.children else None
    return (
        first_child.children
        if first_child and first_child.tag in HEADINGS and first_child.tag != "h1"
        else []
    )


def _has_comments_heading(node: Node) -> bool:
    return any(
        _COMMENTS_HEADING.fullmatch(block.text.lower())
        for block in _get_leading_subheading(node)
    )


def _is_page_container(node: Node, page_chars: int) -> bool:
    """Return whether an element that looks like boilerplate wraps the main content, such as a page-wide ``form``."""
    tags = {descendant.tag for descendant in _iter_descendants(node)}
    return "main" in tags or (
        "h1" in tags
        and (
            "article" in tags
            or ("p" in tags and 2 * _count_non_link_chars(node) > page_chars)
        )
    )


def _iter_descendants(node: Node) -> Iterator[Node]:
    stack = [node]
    while stack:
        yield stack[-1]
        stack.extend(stack.pop().children)


def _count_non_link_chars(node: Node) -> int:
    return sum(
        len(descendant.text) - descendant.link_chars
        for descendant in _iter_descendants(node)
    )


def _find_title(paths: list[Path], bindings: Binding) -> Path:
    """Return the path to the first ``h1``, preferring one in an ``article`` and one that varies across pages.

    The path is empty if no ``h1`` qualifies.
    """

    def score_title(path: Path) -> tuple[bool, bool]:
        is_site_title = any(
            _is_literal(block, bindings[block], min_pages=2)
            for block in path[-1].children
        )
        return (
            any(node.tag == "article" for node in path),
            _count_non_link_chars(path[-1]) > 0 and not is_site_title,
        )

    return max(
        (path for path in paths if path[-1].tag == "h1" and any(score_title(path))),
        key=score_title,
        default=(),
    )


def _find_body(paths: list[Path], title: Path, bindings: Binding) -> Path:
    """Find the body in the title's ``article``, or else in ``main``. Without a title, use the top-scoring element."""
    containers = [path for path in paths if path[-1].tag not in _PARAGRAPH_TAGS]
    semantic_roots = {node for node in title if node.tag == "article"} or {
        p[-1] for p in containers if p[-1].tag == "main"
    }
    candidates = [
        path for path in containers if not semantic_roots.isdisjoint(path)
    ] or containers
    scores = {path: _mean_content_score(bindings[path[-1]]) for path in candidates}
    best_path = max(candidates, key=lambda path: (scores[path], len(path[-1].children)))
    paths_from_title = [title[:-1], *paths[paths.index(title) :]] if title else []
    return next(
        (
            path
            for path in paths_from_title
            if scores.get(path, 0) > _BODY_SHARE * scores[best_path]
        ),
        best_path,
    )


def _find_article_region(body: Path, title: Path, bindings: Binding) -> set[Node]:
    """Return the article's root nodes: the title and the ``article`` element enclosing the body, if there is one.

    Otherwise, use all nodes matching the body's pattern, plus the paragraphs and other article content in a parent
    that contains both the body and the title. Without a title, a heading directly before the body is used instead.
    """
    if articles := [node for node in body if node.tag == "article"]:
        return {articles[-1], *title[-1:]}
    region = {
        node for node, pattern in bindings.items() if pattern is bindings[body[-1]]
    }
    if len(body) > 2 and body[-2] in title:
        region.update(node for node in body[-2].children if node.tag in _PARAGRAPH_TAGS)
        if body[-1] not in title and body[-2] is not title[-1]:
            region.update(_iter_sibling_content(body, title, bindings))
    if not title and len(body) > 1:
        preceding_siblings = body[-2].children[: body[-2].children.index(body[-1])]
        region.update(
            node for node in preceding_siblings[-1:] if node.tag in HEADINGS - {"h1"}
        )
    return region.union(title[-1:])


def _iter_sibling_content(body: Path, title: Path, bindings: Binding) -> Iterator[Node]:
    """Yield body siblings after the title that are figures, a lead before the body, sections or higher-scoring."""
    siblings, body_node = body[-2].children, body[-1]
    score_threshold = _LEAD_CHARS
    for node in siblings[siblings.index(title[len(body) - 1]) + 1 :]:
        if node is body_node:
            score_threshold = _mean_content_score(bindings[body_node])
        elif not any(
            _is_literal(block, bindings[block])
            for block in _get_leading_subheading(node)
        ):
            if node.tag == "figure" or _mean_content_score(bindings[node]) > (
                0 if node.tag == body_node.tag == "section" else score_threshold
            ):
                yield node


def _is_comment(path: Path, body: Path, bindings: Binding) -> bool:
    """Return whether an element inside the article is a reader comment.

    Semantic HTML marks a comment as a nested ``article``. Otherwise, a comment is a repeated ``div`` in a list at the
    end of its parent, starting with a short, variable signature line in its own slot.
    """
    node, pattern = path[-1], bindings[path[-1]]
    if node.tag != "div":
        return node.tag == "article"
    if (
        pattern.occurrences == pattern.pages
        or path[-2] in body
        or len(node.children) < 2
    ):
        return False
    signature = node
    while signature.children and signature.tag not in HEADINGS:
        signature = signature.children[0]
    slot = bindings[signature]
    parent_siblings = path[-3].children
    is_short = slot.chars <= _SIGNATURE_CHARS * pattern.occurrences
    has_signature = signature.text and is_short and not slot.recurrence().literal_chars
    return bool(has_signature) and not any(
        sibling.tag == "p"
        for sibling in parent_siblings[parent_siblings.index(path[-2]) :]
    )


def _mean_content_score(pattern: Pattern) -> float:
    return (
        math.fsum(map(_content_score, _iter_paragraph_slots(pattern)))
        / pattern.occurrences
    )


def _content_score(slot: Pattern) -> float:
    non_link_ratio = 1 - slot.link_chars / slot.chars
    return non_link_ratio * (
        slot.chars - (1 - _RECURRING_TEXT_WEIGHT) * _count_recurring_chars(slot)
    )


def _iter_paragraph_slots(pattern: Pattern) -> Iterator[Pattern]:
    if pattern.label == TEXT:
        yield pattern
    for child in pattern.children():
        if _is_paragraph(child, pattern):
            yield from _iter_paragraph_slots(child)


def _is_paragraph(pattern: Pattern, parent: Pattern) -> bool:
    """Return whether a pattern has a paragraph tag or is a text-only element repeated several times in its parent."""
    is_text_only = [child.label for child in pattern.children()] == [TEXT]
    return pattern.label.partition(".")[0] in _PARAGRAPH_TAGS or (
        is_text_only and pattern.occurrences > 2 * parent.occurrences
    )


def _count_literal_chars(slot: Pattern) -> int:
    return slot.recurrence().literal_chars if slot.pages > 1 else 0


def _has_rotating_text(slot: Pattern) -> bool:
    return slot.pages >= PAGES_PER_VARIANT * slot.recurrence().variants > 0


def _count_recurring_chars(slot: Pattern) -> int:
    return (
        slot.chars
        if _has_rotating_text(slot)
        else max(_count_literal_chars(slot), slot.recurrence().recurring_chars)
    )


def _is_literal(
    block: Node, slot: Pattern, min_pages: int = MIN_PAGES_FOR_LITERAL
) -> bool:
    page_count = slot.pages_with(block)
    return page_count >= min_pages and page_count > MIN_LITERAL_RATIO * slot.pages


def _count_article_copies(blocks: list[Node], bindings: Binding) -> int:
    """Estimate how many pages contain the article, as the length-weighted median page count in its top-scoring slot."""
    best_slot = max(
        dict.fromkeys(bindings[block] for block in blocks),
        key=_content_score,
        default=None,
    )
    counts = sorted(
        (best_slot.pages_with(block), len(block.text))
        for block in blocks
        if bindings[block] is best_slot
    )
    chars_to_median = sum(char_count for _, char_count in counts) / 2
    for page_count, char_count in counts:
        chars_to_median -= char_count
        if chars_to_median <= 0:
            return page_count
    return 1


def _remove_boilerplate(
    blocks: list[Path], title: Path, body: Path, bindings: Binding
) -> Iterator[Path]:
    """Filter out link-heavy blocks and text that recurs across different articles.

    Subheadings and container labels are kept if they precede article content, and cells if their table contains any.
    """
    slots = {bindings[path[-1]] for path in blocks}.union(
        _iter_paragraph_slots(bindings[body[-1]])
    )
    has_duplicate_pages = bool(title) and any(
        _has_rotating_text(bindings[block]) for block in title[-1].children
    )
    content_varies = not has_duplicate_pages and 2 * sum(
        map(_count_recurring_chars, slots)
    ) < sum(slot.chars for slot in slots)
    copy_count = _count_article_copies([path[-1] for path in blocks], bindings)

    def is_shared(block: Node) -> bool:
        """Return whether the text also appears in other articles, not just in duplicates of this one."""
        slot = bindings[block]
        page_count = slot.pages_with(block)
        if page_count >= PAGES_PER_VARIANT * copy_count:
            return True
        return (
            content_varies
            and page_count not in (1, copy_count)
            and (_has_rotating_text(slot) or _is_literal(block, slot))
        )

    def is_article_content(path: Path) -> bool:
        if path[:-1] == title:
            return True
        return not (
            _is_link(path, bindings)
            or (is_shared(path[-1]) and _is_boilerplate_text(path, body[-1], bindings))
        )

    content_mask = list(map(is_article_content, blocks))
    last_content_index = {
        node: index
        for index, path in enumerate(blocks)
        if content_mask[index]
        for node in path[:-2]
    }
    for index, path in enumerate(blocks):
        container = (
            path[-3]
            if path[-2].tag in HEADINGS
            else None if path[-2] in body else path[-2]
        )
        tables = (
            node for node in path if node.tag in ("table", "dl") and node not in body
        )
        if (
            content_mask[index]
            or 0 < index < last_content_index.get(container, 0)
            or any(table in last_content_index for table in tables)
        ):
            yield path


def _is_link(path: Path, bindings: Binding) -> bool:
    """Return whether a non-heading block and its slot both consist mostly of link text."""
    *_, parent, block = path
    slot = bindings[block]
    return (
        2 * slot.link_chars > slot.chars
        and 2 * block.link_chars > len(block.text)
        and parent.tag not in HEADINGS
    )


def _is_boilerplate_text(path: Path, body: Node, bindings: Binding) -> bool:
    """Return whether a block shared by several articles is a template literal or rotating widget text.

    A block whose slot also holds varying paragraphs or other data values is treated as content that many articles
    happen to have in common.
    """
    *_, parent, block = path
    slot = bindings[block]
    is_body_text = body in path and all(
        node.label in _PARAGRAPH_TAGS for node in path[path.index(body) + 1 :]
    )
    is_value_slot = (
        parent.tag in _VALUE_TAGS and slot.chars <= _VALUE_CHARS * slot.occurrences
    )
    is_repeated_content_slot = slot.occurrences >= 2 * slot.pages and (
        is_value_slot or 2 * _count_recurring_chars(slot) < slot.chars
    )
    if not (is_body_text or is_repeated_content_slot):
        return True
    return _is_literal(block, slot) and not (
        body in path and parent.tag == "p" and _count_literal_chars(slot) < slot.chars
    )
