"""Parse any HTML, including malformed markup, into a well-nested stream of block tags and text.

Inline tags are flattened into the surrounding text, and scripts, styles and comments are removed. Missing end tags
are inferred as in a browser, and unmatched ones are ignored.
"""

import html
import re
from collections import defaultdict
from collections.abc import Container
from dataclasses import dataclass, field
from functools import lru_cache

TEXT = "#text"
# Number of levels preserved from a tree's root and from its leaves. In between, only significant containers are kept.
MAX_DEPTH = 60

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
       | (script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
       | [!?][^>]*+>?
       | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S+)))?""")

# Standard HTML element categories. Any tag not in these sets is treated as a block.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big button cite code data del dfn em font i img input ins kbd label mark nobr picture "
    "q rp rt ruby s samp select small source span strike strong sub sup svg time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_DOCUMENT_TAGS = frozenset(["html", "head", "body"])
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS |= {
    "tr": {"td", "th", "tr"},
    "p": HEADINGS,
    **dict.fromkeys(HEADINGS, HEADINGS),
}

# Tags, and words in a class, id or role, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select svg template".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies footer header masthead menu modal nav navbar navigation newsletter notice pagination "
    "popup promo related replies share sidebar social sponsor sponsored subscribe widget".split()
)
# Classes with these prefixes describe the surrounding layout or the article's topic, not the element itself.
_DESCRIPTIVE_CLASS = re.compile(r"(?<!\S)(?:has|with|no|tag|category)[-_]\S*")


@dataclass(slots=True, eq=False)
class Node:
    """An element with its ``children``, or a block of ``text``. The ``label`` is the tag plus its stable names.

    If page-specific names were removed from the label, ``own_label`` retains them. ``pages`` is the number of the
    host's pages with this text in this slot, when counted separately from the wrapper.
    """

    label: str
    tag: str
    is_furniture: bool = False
    children: list["Node"] = field(default_factory=list)
    text: str = ""
    link_chars: int = 0
    own_label: str = ""
    pages: int | None = None

    @property
    def full_label(self) -> str:
        return self.own_label or self.label


def collect_label_names(page: str) -> set[str]:
    """Return the classes, ids and roles of a page's block elements, normalised as in labels."""
    start_tags = {
        (tag.lower(), attributes)
        for _, is_end, tag, attributes in _MARKUP.findall(page)
        if attributes and not is_end
    }
    return {
        name
        for tag, attributes in start_tags
        if tag not in _INLINE_TAGS
        for name in _parse_label_names(tag, _describe_element(tag, attributes)[0])
    }


def parse_page(page: str, lasting_names: Container[str] | None = None) -> Node:
    """Parse a page into a tree. If ``lasting_names`` is given, labels include only those names."""
    builder, position = _TreeBuilder(lasting_names), 0
    for markup in _MARKUP.finditer(page):
        if markup.start() > position:
            builder.add_text(page[position : markup.start()])
        position, (_, is_end, tag, attributes) = markup.end(), markup.groups()
        if is_end:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag.lower(), attributes)
    builder.add_text(page[position:])
    builder.end_block()
    if builder.is_deep:
        _limit_depth(builder.root)
    return builder.root


class _TreeBuilder:
    def __init__(self, lasting_names: Container[str] | None) -> None:
        self.root = Node("body", "body")
        self._lasting_names = lasting_names
        self.is_deep = False
        self._open = [self.root]
        self._open_tags: dict[str, int] = defaultdict(int)
        self._pieces: list[str] = []
        self._link_chars = 0
        # Stack of open inline elements: (tag, depth of the enclosing block, whether the text is hidden).
        self._inline: list[tuple[str, int, bool]] = []

    def add_text(self, text: str) -> None:
        if not self._is_hidden():
            self._pieces.append(_decode_entities(text) if "&" in text else text)
            if self._open_tags["a"]:
                self._link_chars += len(self._pieces[-1].strip())

    def end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self._append(
                    Node(
                        TEXT,
                        TEXT,
                        text=text,
                        link_chars=min(self._link_chars, len(text)),
                    )
                )
            self._pieces, self._link_chars = [], 0

    def start(self, tag: str, attributes: str) -> None:
        has_content = (
            tag not in _VOID_TAGS
            and not attributes.endswith(('"/', "'/", " /"))
            and attributes != "/"
        )
        if tag in _INLINE_TAGS:
            if has_content:
                self._inline.append(
                    (
                        tag,
                        len(self._open),
                        self._is_hidden() or _describe_element(tag, attributes)[1],
                    )
                )
                self._open_tags[tag] += 1
            return
        self.end_block()
        if tag in _DOCUMENT_TAGS or not has_content:
            return
        while self._open[-1].tag == "p" or self._open[-1].tag in _IMPLIED_END_TAGS.get(
            tag, ()
        ):
            self._close_from(len(self._open) - 1)
        self._append(self._element(tag, attributes))
        self._open.append(self._open[-1].children[-1])
        self._open_tags[tag] += 1
        self.is_deep |= len(self._open) > 2 * MAX_DEPTH

    def end(self, tag: str) -> None:
        if tag in _INLINE_TAGS:
            target_count = max(self._open_tags[tag] - 1, 0)
            while self._open_tags[tag] > target_count:
                self._open_tags[self._inline.pop()[0]] -= 1
            return
        self.end_block()
        if self._open_tags[tag]:
            self._close_from(
                next(
                    depth
                    for depth in reversed(range(len(self._open)))
                    if self._open[depth].tag == tag
                )
            )

    def _is_hidden(self) -> bool:
        return bool(self._inline) and self._inline[-1][2]

    def _element(self, tag: str, attributes: str) -> Node:
        label, is_boilerplate = _describe_element(tag, attributes)
        if label != tag and self._lasting_names is not None:
            names = _parse_label_names(tag, label)
            stable_names = [name for name in names if name in self._lasting_names]
            if stable_names != names:
                return Node(
                    ".".join([tag, *stable_names]), tag, is_boilerplate, own_label=label
                )
        return Node(label, tag, is_boilerplate)

    def _append(self, child: Node) -> None:
        """Append a child, adding the first child's tag to an unnamed container's label to distinguish it from siblings.

        After a leading heading, any tag other than a heading or paragraph is added too, since that indicates a
        masthead or a list rather than an article.
        """
        parent = self._open[-1]
        base_label, _, suffix = parent.label.partition(":")
        follows_heading = suffix in HEADINGS and len(parent.children) == 1
        if base_label in ("div", "td") and (
            not suffix or (follows_heading and child.tag not in (*HEADINGS, "p"))
        ):
            parent.label += f":{child.tag}"
        parent.children.append(child)

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            self._open_tags[self._open.pop().tag] -= 1
        while self._inline and self._inline[-1][1] > depth:
            self._open_tags[self._inline.pop()[0]] -= 1


def _limit_depth(root: Node) -> None:
    """Limit tree depth to allow recursive traversal, preserving all text, its order and its boilerplate context.

    An element far from both the root and its deepest leaf is replaced by its children, unless it is the outermost of
    its kind in that range: article, main, a type of boilerplate, a container with a heading or a plain container.
    """
    nodes, heights = [root], {}
    for node in nodes:
        nodes.extend(node.children)
    for node in reversed(nodes):
        heights[node] = max((heights[child] + 1 for child in node.children), default=0)
    parents = [(root, 0, frozenset())]
    while parents:
        parent, depth, seen_kinds = parents.pop()
        pending, parent.children = parent.children[::-1], []
        while pending:
            node = pending.pop()
            if heights[node] > MAX_DEPTH:
                if (kind := _get_node_kind(node)) in seen_kinds:
                    pending.extend(reversed(node.children))
                    continue
                parents.append(
                    (
                        node,
                        depth + 1,
                        seen_kinds | {kind} if depth >= MAX_DEPTH else seen_kinds,
                    )
                )
            parent.children.append(node)


def _get_node_kind(node: Node) -> tuple[str, bool]:
    if node.tag in _BOILERPLATE_TAGS or node.tag in ("article", "main"):
        return node.tag, node.is_furniture
    return "headed" if node.children[0].tag in HEADINGS else "plain", node.is_furniture


def _parse_label_names(tag: str, label: str) -> list[str]:
    return label[len(tag) :].split(".")[1:]


def _decode_entities(text: str) -> str:
    """Decode character references.

    Decimal references are truncated to eight digits, which is already out of range, because Python refuses to parse
    integers with thousands of digits.
    """
    return html.unescape(re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", text))


@lru_cache(maxsize=2048)
def _classify(tag: str, names: str) -> tuple[str, bool]:
    """Return the label and boilerplate flag. Labels omit digits, which are usually page or item numbers."""
    words = re.findall("[A-Z]?[a-z]+|[A-Z]+", _DESCRIPTIVE_CLASS.sub("", names))
    label = ".".join([tag, *sorted(set(re.sub(r"\d+", "", names).split()))])
    return label, tag in _BOILERPLATE_TAGS or not _BOILERPLATE_WORDS.isdisjoint(
        map(str.lower, words)
    )


def _describe_element(tag: str, attributes: str) -> tuple[str, bool]:
    """Return an element's label and whether it is hidden or marked as boilerplate."""
    if not attributes:
        return tag, tag in _BOILERPLATE_TAGS
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    style = values.get("style", "").replace(" ", "")
    if (
        "hidden" in values
        or values.get("aria-hidden") == "true"
        or "display:none" in style
    ):
        return f"{tag}[hidden]", True
    return _classify(
        tag, " ".join(values.get(name, "") for name in ("class", "id", "role"))
    )
