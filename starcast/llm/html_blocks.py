"""Split an HTML page into flat text blocks in a single pass that tolerates malformed markup."""

import html
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from operator import attrgetter
from typing import NamedTuple

# HTML elements grouped by role.
VOID = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = set(
    "iframe noembed noframes noscript script style textarea title".split()
)
HIDDEN_TAGS = set(
    "audio button canvas datalist object select svg template video".split()
)
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = set(
    "blockquote caption dd dt figcaption li p pre summary td th".split()
)
GROUPING_TAGS = set(
    "details dl figure hgroup hr ol table tbody tfoot thead tr ul".split()
)
BOILERPLATE_TAGS = set("address aside dialog footer form header menu nav".split())
CONTAINER_TAGS = BOILERPLATE_TAGS | set(
    "article body center div fieldset html main section".split()
)
BLOCK_TAGS = HEADING_TAGS | PARAGRAPH_TAGS | GROUPING_TAGS | CONTAINER_TAGS
IMPLICITLY_CLOSED_TAGS = set("a dd dt li td th".split())

# Keywords in class names, ids and roles that mark comments, other boilerplate and main content.
COMMENT_NAMES = set(
    "comment commentlist comments discussion disqus replies reply".split()
)
BOILERPLATE_NAMES = COMMENT_NAMES | set(
    """ad ads adsense advert advertisement advertising adverts alert banner breadcrumb breadcrumbs
    complementary consent contentinfo cookie cookies copyright dialog foot footer gdpr header legal
    login masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo
    recommended related share sharing side sidebar signup social sponsor sponsored subscribe toolbar
    topbar""".split()
)
CONTENT_NAMES = set("article content entry main post story".split())

MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?][^>]*>?"""
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?""",
    re.DOTALL,
)
RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}\b[^>]*>?|\Z", re.IGNORECASE) for tag in RAW_TEXT_TAGS
}
ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Names like `has-sidebar` and `tag-cookies` are modifiers and do not identify an element's role.
DESCRIPTIVE_NAME = re.compile(r"\b(?:category|has|no|tag|with)[-_]\S+")
NAME_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
HEADLINE_OR_ARTICLE = re.compile(r"<(h1)\b|</?article\b|\Z", re.IGNORECASE)
# Python rejects very long integer strings, and eight digits already exceed the Unicode range.
NUMERIC_CHAR_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
# Chinese, Japanese and Thai are written without spaces; about two characters count as one word.
UNSPACED_SCRIPT_CHAR = re.compile("[฀-๿぀-ヿ一-鿿]")

# Minimum number of non-link words for a block to count as prose rather than a date or byline.
MIN_PROSE_WORDS = 10
# Content markers covering at most this fraction of a page's words are treated as false positives.
MIN_CONTENT_FRACTION = 0.03


class Block(NamedTuple):
    """Text between two block boundaries, with features derived from the surrounding markup."""

    text: str
    words: int
    link_density: float
    is_heading: bool
    is_paragraph: bool
    in_furniture: bool
    in_content: bool
    page_marks_content: bool
    with_headline: bool
    sibling_share: float
    sibling_link_share: float


class _Container(NamedTuple):
    tag: str = ""
    start: int = -1
    parent: "_Container | None" = None

    def lineage(self) -> Iterator[int]:
        """Yield the start offsets of this container and its ancestors.

        Sections are skipped because they hold only part of a text.
        """
        container = self
        while container:
            if container.tag != "section":
                yield container.start
            container = container.parent


class _Context(NamedTuple):
    tag: str = ""
    block: str = ""
    container: _Container = _Container()
    is_unseen: bool = False
    in_link: bool = False
    in_furniture: bool = False
    in_content: bool = False
    in_lead: bool = False


class _TextRun(NamedTuple):
    text: str
    words: int
    link_density: float
    context: _Context

    @property
    def free_words(self) -> float:
        """The number of non-link words, or zero if the run is inside boilerplate."""
        return 0 if self.context.in_furniture else self.words * (1 - self.link_density)


@lru_cache(4096)
def _classify_element(tag: str, markup: str) -> tuple[bool, bool, bool]:
    """Return the (is_hidden, is_boilerplate, is_content) flags for an element."""
    attributes = {name.lower(): value for name, value in ATTRIBUTE.findall(markup)}
    label = " ".join(
        attributes.get(name, "") for name in ("class", "id", "role", "itemprop")
    )
    names = {
        word.lower() for word in NAME_WORD.findall(DESCRIPTIVE_NAME.sub("", label))
    }
    is_hidden = "hidden" in attributes or bool(
        HIDDEN_STYLE.search(attributes.get("style", ""))
    )
    if tag in ("html", "body"):
        return False, False, False
    if tag in ("article", "main"):
        return is_hidden, bool(names & COMMENT_NAMES), True
    is_boilerplate = tag in BOILERPLATE_TAGS or bool(names & BOILERPLATE_NAMES)
    return is_hidden or tag in HIDDEN_TAGS, is_boilerplate, bool(names & CONTENT_NAMES)


def _child_context(parent: _Context, tag: str, match: re.Match) -> _Context:
    """Build the context for an element opened inside `parent`."""
    is_hidden, is_boilerplate, is_content = _classify_element(tag, match[3])
    # Layouts wrap whole pages in forms and sidebar classes, and headlines in headers.
    is_lead = (
        tag == "main"
        or (
            tag == "article"
            and HEADLINE_OR_ARTICLE.search(match.string, match.end())[1]
        )
        or (tag == "h1" and parent.in_lead)
    )
    in_boilerplate = is_boilerplate or (parent.in_furniture and not is_lead)
    return _Context(
        tag,
        tag if tag in BLOCK_TAGS else parent.block,
        (
            _Container(tag, match.start(), parent.container)
            if tag in CONTAINER_TAGS
            else parent.container
        ),
        parent.is_unseen or is_hidden,
        parent.in_link or (tag == "a" and "href" in match[3].lower()),
        in_boilerplate,
        parent.in_content or is_content,
        parent.in_lead or (tag == "article" and bool(is_lead) and not in_boilerplate),
    )


def _text_runs(page: str) -> Iterator[list[tuple[str, _Context]]]:
    """Yield the (text, context) fragments of each block."""
    stack = [_Context()]
    open_tags = Counter()
    fragments = []
    position = 0

    def close_tag(tag: str) -> None:
        target_count = open_tags[tag] - 1
        while open_tags[tag] > target_count >= 0:
            open_tags[stack.pop().tag] -= 1

    while True:
        match = MARKUP.search(page, position)
        text = page[position : match.start() if match else None]
        if text and not stack[-1].is_unseen:
            fragments.append(
                (html.unescape(NUMERIC_CHAR_REFERENCE.sub(r"&#\1", text)), stack[-1])
            )
        if not match:
            yield fragments
            return
        position, tag = match.end(), (match[2] or "").lower()
        if tag in BLOCK_TAGS and fragments:
            yield fragments
            fragments = []
        if tag == "br":
            fragments.append((" ", stack[-1]))
        elif match[1]:
            close_tag(tag)
        elif tag in RAW_TEXT_TAGS:
            position = RAW_TEXT_END[tag].search(page, position).end()
        elif (
            tag
            and tag not in VOID
            and not (tag in HIDDEN_TAGS and match[3].endswith("/"))
        ):
            if tag in BLOCK_TAGS:
                close_tag("p")
            if tag in IMPLICITLY_CLOSED_TAGS and tag in (
                stack[-1].tag,
                stack[-1].block,
            ):
                close_tag(tag)
            stack.append(_child_context(stack[-1], tag, match))
            open_tags[tag] += 1


def _measured_runs(page: str) -> Iterator[_TextRun]:
    for fragments in _text_runs(page):
        if words := "".join(text for text, _ in fragments).split():
            visible = [
                (size, context)
                for text, context in fragments
                if (size := len(text.strip()))
            ]
            link_chars = sum(size for size, context in visible if context.in_link)
            context = next(
                (ctx for _, ctx in visible if not ctx.in_furniture), visible[0][1]
            )
            text = " ".join(words)
            word_count = len(words) + (
                0 if text.isascii() else len(UNSPACED_SCRIPT_CHAR.findall(text)) // 2
            )
            yield _TextRun(
                text, word_count, link_chars / sum(size for size, _ in visible), context
            )


def _find_article_range(runs: list[_TextRun], has_content_markers: bool) -> range:
    """Return the range from the headline to the end of the container it shares with the first prose.

    If the page has content markers, both blocks must lie within the marked content. If either is
    missing, the range covers all blocks.
    """
    candidates = (
        (i, run)
        for i, run in enumerate(runs)
        if run.free_words and (run.context.in_content or not has_content_markers)
    )
    headline_index = next(
        (i for i, run in candidates if run.context.block == "h1"), None
    )
    prose_index = next(
        (i for i, run in candidates if run.free_words >= MIN_PROSE_WORDS), None
    )
    if prose_index is None:
        return range(len(runs))

    def get_ancestors(run: _TextRun) -> set[int]:
        return set(run.context.container.lineage())

    ancestor = max(
        get_ancestors(runs[headline_index]) & get_ancestors(runs[prose_index])
    )
    end = bisect_left(
        runs, True, prose_index, key=lambda run: ancestor not in get_ancestors(run)
    )
    return range(headline_index, end)


def _resolve_containers(runs: list[_TextRun]) -> Iterator[int]:
    """Yield the start offset of each block's container.

    Bare text that is its container's only block, as with one div per paragraph, uses the parent.
    """
    block_counts = Counter(run.context.container.start for run in runs)
    for *_, context in runs:
        container = context.container
        is_only_block = (
            context.block in CONTAINER_TAGS and block_counts[container.start] == 1
        )
        yield (container.parent if is_only_block else container).start


def text_blocks(page: str) -> list[Block]:
    """Extract a page's blocks in order, decoding character references and collapsing whitespace.

    `sibling_share` is the fraction of the page's non-link, non-boilerplate words that lie in the
    block's container. `sibling_link_share` is the fraction of blocks in that container that are
    mostly links. `with_headline` marks blocks in the same article or container as the headline.
    """
    runs = list(_measured_runs(page))
    containers = list(_resolve_containers(runs))
    # An article with a headline takes precedence over wrappers that only have content-like names.
    has_lead = any(run.context.in_lead for run in runs)
    is_content = attrgetter("in_lead" if has_lead else "in_content")
    block_counts = Counter(containers)
    word_counts = Counter()
    link_blocks = Counter()
    content_words = 0
    for run, container in zip(runs, containers):
        word_counts[container] += run.free_words
        link_blocks[container] += run.link_density > 0.5
        content_words += run.free_words * is_content(run.context)
    total_words = word_counts.total() or 1
    has_content_markers = content_words / total_words > MIN_CONTENT_FRACTION
    article_range = _find_article_range(runs, has_content_markers)
    return [
        Block(
            *run_fields,
            context.block in HEADING_TAGS,
            context.block in PARAGRAPH_TAGS,
            context.in_furniture,
            is_content(context) and not context.in_furniture,
            has_content_markers,
            context.in_lead if has_lead else i in article_range,
            word_counts[container] / total_words,
            link_blocks[container] / block_counts[container],
        )
        for i, ((*run_fields, context), container) in enumerate(zip(runs, containers))
    ]
