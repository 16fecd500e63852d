"""Split an HTML page into text blocks annotated with metadata from the markup."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from functools import partial
from html import unescape
from operator import attrgetter
from typing import NamedTuple

# Standard HTML tag names, grouped by role.
BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td
    tfoot th thead tr ul""".split()
)
HEADING_LEVELS = {f"h{level}": level for level in range(1, 7)}
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer label menu nav object select svg template".split()
)
NON_RENDERED_TAGS = "iframe|noscript|script|style|textarea|title"

# Keywords in a class, id or role that flag an element as boilerplate.
BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary
    consent contentinfo cookie cookies footer masthead menu modal nav navbar navigation newsletter notice pagination
    popup promo related replies reply share sidebar social sponsor sponsored subscribe widget""".split()
)
# Modifier classes such as has-sidebar and tag-social do not indicate the element's own role.
MODIFIER_CLASS_PREFIXES = ("has-", "with-", "no-", "tag-", "category-")
# Headings that start a comments or related-links section.
BOILERPLATE_HEADING_PATTERN = re.compile(
    r"(\d+ )?((reader )?comments?|replies|leave a (comment|reply)|related (articles|posts|stories)"
    r"|kommentare|commentaires|comentarios)( \(\d+\))?:?",
    re.IGNORECASE,
)
# An h1 whose wrapper has less text than this is assumed to be the site name.
MIN_WRAPPER_CHARS = 200

# Unterminated markup matches to the end of the page, so the regex never rescans the same input.
MARKUP_PATTERN = re.compile(
    rf"""<(?:!--.*?(?:-->|\Z)
      | ({NON_RENDERED_TAGS})(?=[\s/>]).*?(?:</\1\s*>|\Z)
      | (?P<closing>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>=]+|=\s*"[^"<]*"|=\s*'[^'<]*'|=)*)>?
      | [!?][^>]*>?)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
NAMING_ATTRIBUTE_PATTERN = re.compile(
    r"""\s(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
split_camel_case = partial(re.compile("(?<=[a-z])(?=[A-Z])").sub, "-")
SELF_CLOSING_PATTERN = re.compile(r"""(?:^|[\s"'])/$""")
HIDDEN_PATTERN = re.compile(r"\shidden(?:[\s=]|$)|display\s*:\s*none", re.IGNORECASE)
# Numbers this large are invalid code points, and the longest exceed Python's int conversion limit.
replace_oversized_char_refs = partial(re.compile(r"&#\d{20,};?").sub, "�")


class Element(NamedTuple):
    """An open element and the properties that its descendants inherit.

    ``parent`` is the ``number`` of its block's container. ``mark`` is the ``number`` of the nearest enclosing block
    flagged by a boilerplate keyword. ``furniture`` is true for definite boilerplate.
    """

    tag: str = ""
    number: int = 0
    parent: int = 0
    mark: int = 0
    furniture: bool = False
    form: bool = False
    article: bool = False
    heading: int = 0
    link: bool = False


class Block(NamedTuple):
    text: str
    link_density: float
    element: Element


def extract_text_blocks(html: str) -> list[Block]:
    """Return the non-empty text blocks in page order, excluding those the markup identifies as boilerplate."""
    blocks, fragments, parent_marks = [], [], {}
    stack = [Element()]
    open_counts = Counter()
    position = 0

    def add_text(raw: str) -> None:
        if raw and not (stack[-1].furniture or stack[-1].form):
            fragments.append(
                (
                    unescape(replace_oversized_char_refs(raw)) if "&" in raw else raw,
                    stack[-1],
                )
            )

    def flush_block() -> None:
        text = " ".join("".join(fragment for fragment, _ in fragments).split())
        if (
            text
            and blocks
            and _is_boilerplate_heading(text, fragments[0][1], blocks[-1])
        ):
            skip_rest_of_container(fragments[0][1].parent)
        elif text:
            link_chars = sum(
                len(" ".join(fragment.split()))
                for fragment, element in fragments
                if element.link
            )
            blocks.append(Block(text, link_chars / len(text), fragments[0][1]))
        fragments.clear()

    def skip_rest_of_container(container_number: int) -> None:
        depth = bisect_left(stack, container_number, key=attrgetter("number"))
        stack[depth:] = [element._replace(furniture=True) for element in stack[depth:]]

    def close_tag(tag: str) -> None:
        while open_counts[tag]:
            popped_tag = stack.pop().tag
            open_counts[popped_tag] -= 1
            if popped_tag == tag:
                break

    for number, markup in enumerate(MARKUP_PATTERN.finditer(html), start=1):
        add_text(html[position : markup.start()])
        position, tag = markup.end(), (markup["tag"] or "").lower()
        if tag in BLOCK_TAGS:
            flush_block()
            close_tag("p")
        if tag == "br":
            add_text(" ")
        elif markup["closing"]:
            close_tag(tag)
        elif (
            tag
            and tag not in VOID_TAGS
            and (
                tag in BLOCK_TAGS
                or not SELF_CLOSING_PATTERN.search(markup["attributes"])
            )
        ):
            if tag == "a" or tag == stack[-1].tag and tag in ("li", "td", "dd", "dt"):
                close_tag(tag)
            stack.append(_open_element(stack[-1], tag, markup["attributes"], number))
            open_counts[tag] += 1
            if stack[-1].mark == number:
                parent_marks[number] = stack[-2].mark
    add_text(html[position:])
    flush_block()
    wrappers = _find_content_wrappers(blocks, parent_marks)
    return [
        block
        for block in blocks
        if not block.element.mark or block.element.mark in wrappers
    ]


def _is_boilerplate_heading(text: str, element: Element, previous: Block) -> bool:
    """Return whether a block is a heading such as "3 comments" and is the first block in its container."""
    return (
        element.heading > 1
        and previous.element.number < element.parent
        and bool(BOILERPLATE_HEADING_PATTERN.fullmatch(text))
    )


def _find_content_wrappers(
    blocks: list[Block], parent_marks: dict[int, int]
) -> set[int]:
    """Find elements that wrap the title and body text despite a boilerplate name such as "layout sidebar-left"."""
    if any(block.element.article and not block.element.mark for block in blocks):
        return set()
    non_link_chars = Counter()
    for block in blocks:
        non_link_chars[block.element.mark] += len(block.text) * (1 - block.link_density)
    titles = (block.element for block in blocks if block.element.heading == 1)
    candidates = [
        title.mark
        for title in titles
        if title.article or non_link_chars[title.mark] >= MIN_WRAPPER_CHARS
    ]
    wrappers = set()
    mark = max([0, *candidates], key=non_link_chars.__getitem__)
    while mark:
        wrappers.add(mark)
        mark = parent_marks[mark]
    return wrappers


def _extract_name_keywords(name: str) -> list[str]:
    """Split a class or id into keywords, ignoring modifier classes. sideBar yields side, bar and sidebar."""
    hyphenated = split_camel_case(name).lower()
    return (
        []
        if hyphenated.startswith(MODIFIER_CLASS_PREFIXES)
        else re.findall("[a-z]+", f"{hyphenated} {name.lower()}")
    )


def _open_element(parent: Element, tag: str, attributes: str, number: int) -> Element:
    raw_names = " ".join(
        value.strip("\"'") for value in NAMING_ATTRIBUTE_PATTERN.findall(attributes)
    )
    names = raw_names.lower().split()
    keywords = {
        word for name in raw_names.split() for word in _extract_name_keywords(name)
    }
    is_block = tag in BLOCK_TAGS
    is_page_root = tag in ("html", "body", "main") or "main" in names
    is_article = (
        tag in ("article", "main")
        or "articlebody" in names
        or 'role="main"' in attributes.lower()
    )
    is_boilerplate = (
        tag in BOILERPLATE_TAGS
        or (tag == "header" and not parent.article)
        or HIDDEN_PATTERN.search(attributes)
    )
    has_boilerplate_name = not is_page_root and bool(
        keywords & BOILERPLATE_KEYWORDS or ("header" in keywords and not parent.article)
    )
    if tag == "main":
        parent = parent._replace(furniture=False, mark=0)
    return Element(
        tag,
        number if is_block else parent.number,
        parent.number if is_block else parent.parent,
        mark=number if has_boilerplate_name and is_block else parent.mark,
        furniture=parent.furniture
        or (bool(is_boilerplate) and not is_page_root)
        or (has_boilerplate_name and not is_block),
        # Some sites wrap the whole page in a form, so keep articles nested inside one.
        form=(parent.form or tag == "form") and not is_article,
        article=parent.article or is_article,
        heading=HEADING_LEVELS.get(tag, parent.heading),
        link=parent.link or (tag == "a" and "href" in attributes.lower()),
    )
