"""Parse a possibly malformed HTML page into text blocks within nested containers, and score the containers."""

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache

# HTML tags grouped by how the parser handles them.
CONTAINER_TAGS = set(
    "article aside center details dialog div fieldset footer form header main menu nav section table".split()
)
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = set(
    "address blockquote caption dd dl dt figcaption figure hr li ol p pre summary td th tr ul".split()
)
BLOCK_TAGS = CONTAINER_TAGS | HEADING_TAGS | PARAGRAPH_TAGS
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = set(
    "iframe noembed noframes noscript script style textarea title".split()
)
IGNORED_TAGS = set(
    "audio button canvas datalist label object select svg template video".split()
)
BOILERPLATE_TAGS = set("aside dialog footer header menu nav".split())
# Maps each start tag to the open elements it implicitly closes.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("tr",),
    "a": ("a",),
}

# Keywords in a class, id or role that indicate boilerplate.
BOILERPLATE_KEYWORDS = set(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice
    pagination popup promo related replies reply share sharing sidebar social sponsor sponsored subscribe toolbar
    widget""".split()
)

TAG_PATTERN = re.compile(
    r"""<(?:
        !--(?:-?>|.*?(?:-->|\Z))                            # a comment
      | (/?)([a-zA-Z][^\s/>]*)                              # an element's name
        ((?:=\s*"[^"]*"|=\s*'[^']*'|[^>=]+|=)*)(?:>|\Z)     # and attributes, whose quotes may hold a bracket
      | [!?][^>]*>?                                         # a declaration
    )""",
    re.DOTALL | re.VERBOSE,
)
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for tag in RAW_TEXT_TAGS
}

PATH_STEPS, STEP_CLASSES = 6, 3
# Fraction of a child container's score that propagates to its parent.
DECAY = 0.75
# Multipliers on the total text length of containers marked as article content. Suspected boilerplate is downweighted.
ARTICLE_WEIGHT = 3.0
MAIN_WEIGHT = 1.5
TITLED_WEIGHT = 1.2
SUSPECT_WEIGHT = 0.05


@dataclass(eq=False, slots=True)
class Container:
    """A candidate main-content element, spanning the page's blocks from ``first`` to ``last`` (exclusive)."""

    steps: tuple[str, ...]
    depth: int
    first: int
    weight: float = 0.0
    standing: float = 1.0
    last: int = 0
    near_chars: float = 0.0
    all_chars: int = 0

    @property
    def path(self) -> str:
        return ">".join(self.steps)

    @property
    def score(self) -> float:
        return self.standing * max(self.near_chars, self.weight * self.all_chars)


@dataclass(slots=True)
class _OpenElement:
    """An open element. ``furniture`` is the depth of the innermost boilerplate element around its content, or -1."""

    tag: str
    container: Container
    furniture: int = -1
    standing: float = 1.0
    unseen: bool = False


@dataclass
class Page:
    """A parsed page. ``blocks`` holds (text, enclosing boilerplate depth) pairs in document order."""

    blocks: list[tuple[str, int]] = field(default_factory=list)
    containers: list[Container] = field(default_factory=list)

    def ranked_paths(self) -> list[str]:
        """Return the distinct paths of containers with a positive score, highest first. Ties keep document order."""
        ranked = sorted(
            (container for container in self.containers if container.score > 0),
            key=lambda container: -container.score,
        )
        return list(dict.fromkeys(container.path for container in ranked))

    def text_at(self, path: str) -> str:
        """Return the text of all containers with this path, excluding nested boilerplate."""
        content_blocks, next_block = [], 0
        for container in self.containers:
            if container.score > 0 and container.path == path:
                content_blocks += [
                    text
                    for text, boilerplate_depth in self.blocks[
                        max(container.first, next_block) : container.last
                    ]
                    if boilerplate_depth <= container.depth
                ]
                next_block = max(next_block, container.last)
        return "\n\n".join(content_blocks)


def parse(source: str) -> Page:
    """Parse an HTML page in a single pass, without recursion."""
    parser, position = _PageParser(), 0
    while tag := TAG_PATTERN.search(source, position):
        if tag.start() > position:
            parser.add_text(source[position : tag.start()])
        position = tag.end()
        name = (tag[2] or "").lower()
        if tag[1]:
            parser.close(name)
        elif name in RAW_TEXT_TAGS:
            position = (
                position
                if tag[3].endswith("/")
                else RAW_TEXT_END_PATTERNS[name].search(source, position).end()
            )
        elif name not in ("", "html", "head", "body"):
            parser.open(name, tag[3])
    parser.add_text(source[position:])
    return parser.finish()


class _PageParser:
    def __init__(self):
        body = Container(("body",), depth=0, first=0)
        self.page = Page(containers=[body])
        self.stack = [_OpenElement("", body)]
        self.n_open = Counter()
        self.pieces: list[str] = []
        self.link_chars = 0

    def add_text(self, text: str) -> None:
        if not self.stack[-1].unseen:
            text = _decode_entities(text) if "&" in text else text
            self.pieces.append(text)
            self.link_chars += len(text) if self.n_open["a"] else 0

    def open(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self.close("p")
        if tag in IMPLIED_END_TAGS and self.stack[-1].tag in IMPLIED_END_TAGS[tag]:
            self.close(self.stack[-1].tag)
        if tag == "br":
            self.add_text(" ")
        if tag in VOID_TAGS or (attributes.endswith("/") and tag != "a"):
            return

        parent, depth = self.stack[-1], len(self.stack)
        selector, likely_boilerplate, is_hidden, weight = _classify_element(
            tag, attributes
        )
        # Avoid false positives: heading ids repeat the heading text, and classes in code are for syntax highlighting.
        likely_boilerplate = likely_boilerplate and not (
            tag in HEADING_TAGS or self.n_open["pre"] or self.n_open["code"]
        )
        in_article = self.n_open["article"] > 0
        element = _OpenElement(tag, parent.container, parent.furniture, parent.standing)
        element.unseen = (
            parent.unseen or is_hidden or (likely_boilerplate and tag not in BLOCK_TAGS)
        )
        if (tag in BOILERPLATE_TAGS and not (tag == "header" and in_article)) or (
            likely_boilerplate and in_article
        ):
            element.furniture, element.standing = depth, 0.0
        elif likely_boilerplate:
            element.furniture, element.standing = (
                depth,
                parent.standing * SUSPECT_WEIGHT,
            )
        if (
            tag == "h1"
            and parent.container.depth
            and element.furniture < parent.container.depth
        ):
            parent.container.weight = max(parent.container.weight, TITLED_WEIGHT)
        if tag in CONTAINER_TAGS:
            selectors = (*parent.container.steps[1 - PATH_STEPS :], selector)
            element.container = Container(
                selectors, depth, len(self.page.blocks), weight, element.standing
            )
            self.page.containers.append(element.container)
        self.stack.append(element)
        self.n_open[tag] += 1

    def close(self, tag: str) -> None:
        """Close the innermost open element with this tag and its descendants. Inline end tags never close a block."""
        if tag in BLOCK_TAGS:
            self._end_block()
        while self.n_open[tag] and (
            tag in BLOCK_TAGS
            or tag in IGNORED_TAGS
            or self.stack[-1].tag not in BLOCK_TAGS
        ):
            if self._pop().tag == tag:
                break

    def finish(self) -> Page:
        self._end_block()
        while len(self.stack) > 1:
            self._pop()
        self.stack[0].container.last = len(self.page.blocks)
        return self.page

    def _pop(self) -> _OpenElement:
        element = self.stack.pop()
        self.n_open[element.tag] -= 1
        if element.tag in CONTAINER_TAGS:
            child = element.container
            parent = self.stack[-1].container
            child.last = len(self.page.blocks)
            if element.furniture <= parent.depth:
                parent.near_chars += DECAY * child.near_chars
                parent.all_chars += child.all_chars
            if child.standing < 1 and not child.weight:
                child.standing = 0.0
        return element

    def _end_block(self) -> None:
        if not self.pieces:
            return
        if text := " ".join("".join(self.pieces).split()):
            element = self.stack[-1]
            self.page.blocks.append((text, element.furniture))
            if element.furniture <= element.container.depth:
                non_link_chars = max(len(text) - self.link_chars, 0)
                element.container.near_chars += non_link_chars
                element.container.all_chars += non_link_chars
        self.pieces, self.link_chars = [], 0


def _decode_entities(text: str) -> str:
    # Truncate oversized numeric references: they are invalid code points and can exceed Python's int conversion limit.
    return html.unescape(re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", text))


@lru_cache(maxsize=4096)
def _classify_element(tag: str, attributes: str) -> tuple[str, bool, bool, float]:
    """Return an element's selector, whether it is likely boilerplate, whether it is hidden, and its weight.

    The selector is the tag plus its first classes in sorted order. Classes with digits are item-specific and excluded.
    """
    attribute_values = {
        name.lower(): "".join(value_groups)
        for name, *value_groups in ATTRIBUTE_PATTERN.findall(attributes)
    }
    classes = attribute_values.get("class", "").split()
    selector = ".".join(
        [
            tag,
            *sorted({name for name in classes if not re.search(r"\d", name)})[
                :STEP_CLASSES
            ],
        ]
    )
    names = [*classes, attribute_values.get("id", ""), attribute_values.get("role", "")]
    semantic_names = " ".join(
        name
        for name in names
        if name and not re.match(r"(has|with|no|tag|category)[-_]", name)
    )
    likely_boilerplate = tag == "form" or not BOILERPLATE_KEYWORDS.isdisjoint(
        map(str.lower, re.findall(r"[A-Z]?[a-z]+|[A-Z]+", semantic_names))
    )
    is_hidden = (
        tag in IGNORED_TAGS
        or "hidden" in attribute_values
        or "display:none" in attribute_values.get("style", "").replace(" ", "").lower()
    )
    if tag == "article" or attribute_values.get("itemprop") == "articleBody":
        return selector, likely_boilerplate, is_hidden, ARTICLE_WEIGHT
    return (
        selector,
        likely_boilerplate,
        is_hidden,
        MAIN_WEIGHT if "main" in (tag, attribute_values.get("role")) else 0.0,
    )
