"""Bit flags derived from the tag and attributes of an HTML element."""

import re
from enum import IntFlag, auto
from functools import lru_cache


class ElementFlag(IntFlag):
    """Element properties used as model features. Only `HIDDEN` excludes text unconditionally."""

    PARAGRAPH = auto()
    HEADLINE = auto()
    HEADING = auto()
    LIST = auto()
    TABLE = auto()
    INSET = auto()
    ARTICLE_TAG = auto()
    MAIN_TAG = auto()
    CHROME_TAG = auto()
    HEADER = auto()
    FORM = auto()
    CONTENT_NAME = auto()
    CHROME_NAME = auto()
    HIDDEN = auto()


BOILERPLATE_FLAGS = (
    ElementFlag.CHROME_TAG
    | ElementFlag.CHROME_NAME
    | ElementFlag.FORM
    | ElementFlag.HEADER
)

# Tags that start a new text block, grouped by flag.
_BLOCK_TAGS = {
    0: "div section center details summary fieldset legend hgroup address hr",
    ElementFlag.PARAGRAPH: "p",
    ElementFlag.HEADLINE: "h1",
    ElementFlag.HEADING: "h2 h3 h4 h5 h6",
    ElementFlag.LIST: "ul ol li dl dt dd",
    ElementFlag.TABLE: "table caption thead tbody tfoot tr td th",
    ElementFlag.INSET: "blockquote pre figure figcaption",
    ElementFlag.ARTICLE_TAG: "article",
    ElementFlag.MAIN_TAG: "main",
    ElementFlag.CHROME_TAG: "nav aside footer menu dialog",
    ElementFlag.HEADER: "header",
    ElementFlag.FORM: "form search",
}
BLOCK_TAG_FLAGS = {
    tag: int(flag) for flag, tags in _BLOCK_TAGS.items() for tag in tags.split()
}

VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
CONTROL_TAGS = frozenset("input button select label".split())
# Elements whose content is never extracted as text.
NON_TEXT_TAGS = frozenset(
    "button select datalist svg template object video audio canvas".split()
)

# Keywords matched against class names, IDs and roles.
_KEYWORDS_BY_FLAG = {
    ElementFlag.CONTENT_NAME: "article content main post entry story body text prose blog",
    ElementFlag.HEADER: "header masthead topbar hdr",
    ElementFlag.CHROME_NAME: """
        nav navbar navigation menu menubar topnav breadcrumb breadcrumbs crumbs pagination pager
        toolbar footer foot ftr contentinfo colophon copyright legal
        sidebar side aside rail widget widgets complementary related recommended recommendations
        popular trending share sharing social tags
        ad ads adv advert adverts advertisement advertising adsbygoogle adslot adbox sponsor
        sponsored promo promoted promotion banner
        cookie cookies consent gdpr notice alert alertdialog dialog modal popup overlay disclaimer
        newsletter subscribe subscription signup login search form cta
        comment comments commentlist cmt reply replies respond responses discussion disqus feedback
    """,
}
_FLAG_BY_KEYWORD = {
    keyword: int(flag)
    for flag, keywords in _KEYWORDS_BY_FLAG.items()
    for keyword in keywords.split()
}

_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAMING_ATTRIBUTES = frozenset(["class", "id", "role", "itemprop", "aria-label"])
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_GENERATED_NAME_PATTERN = re.compile(r"[0-9][A-Za-z]")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@lru_cache(maxsize=4096)
def _get_name_flags(names: str) -> int:
    flags = 0
    for word in re.findall(r"[A-Za-z0-9]+", names):
        if not _GENERATED_NAME_PATTERN.search(
            word
        ):  # Skip generated hashes such as 9ad4, which carry no meaning.
            for part in _NAME_PART_PATTERN.findall(word):
                flags |= _FLAG_BY_KEYWORD.get(part.lower(), 0)
    return flags


def get_attribute_flags(attributes: str) -> int:
    """Return the `ElementFlag` bitmask derived from the attributes of a start tag."""
    flags = 0
    for name, *value_groups in _ATTRIBUTE_PATTERN.findall(attributes):
        name, value = name.lower(), "".join(value_groups)
        if name in _NAMING_ATTRIBUTES:
            flags |= _get_name_flags(value)
        elif name == "hidden" or (
            name == "style" and _HIDDEN_STYLE_PATTERN.search(value)
        ):
            flags |= ElementFlag.HIDDEN.value
    return flags
