"""Classify an HTML element as content or boilerplate from its tag and attributes."""

import re
from enum import IntEnum

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Tags, and words in a class, id or role, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_SEMANTIC_TAGS = _BOILERPLATE_TAGS | {"article", "main"}
_COMMENT_WORDS = frozenset("comment commentlist comments replies reply".split())
_BOILERPLATE_WORDS = _COMMENT_WORDS | frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs consent contentinfo cookie"
    " cookies footer masthead menu modal nav navbar navigation newsletter pager pagination popup"
    " promo sidebar sponsor sponsored toolbar topbar widget".split()
)
# Words that can indicate either boilerplate or the topic of a section.
_AMBIGUOUS_WORDS = frozenset(
    "alert complementary copyright dialog foot header notice related search share sharing side"
    " social subscribe".split()
)
_ARTICLE_WORDS = frozenset("article entry post story".split())
# Words that only describe position or structure.
_LAYOUT_WORDS = _ARTICLE_WORDS | frozenset(
    "area articles bar block body bottom box buttons col column container content form icons inner"
    " item items js left links list main page panel posts right section site slot stories text"
    " tools top wrap wrapper".split()
)
# Names starting with one of these words describe a property of the element, not its purpose.
_MODIFIER_WORDS = frozenset(
    "category format has is no status tag topic type with without".split()
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class ContentSignal(IntEnum):
    """How strongly the markup indicates main content."""

    NONE = 0
    MAIN = 1
    NAMED_ARTICLE = 2
    ARTICLE = 3


class BoilerplateSignal(IntEnum):
    """How strongly the markup indicates boilerplate. Comment sections never wrap main content."""

    NO = 0
    PERHAPS = 1
    YES = 2
    COMMENTS = 3


def classify_markup(
    tag: str, classes: str, id_: str, role: str, itemprop: str, within_content: bool
) -> tuple[ContentSignal, BoilerplateSignal]:
    """Return the content and boilerplate signals of an element's own markup.

    A name is a strong signal if it has only boilerplate and layout words, e.g. `related-posts`.
    One unambiguous word is also enough for a class, but not for an id, which is often a heading
    slug such as `side-effects`. A header inside the content is treated as the article's header.
    """
    has_hints = classes or id_ or role or itemprop or tag in _SEMANTIC_TAGS
    if not has_hints or tag in ("html", "body"):
        return ContentSignal.NONE, BoilerplateSignal.NO
    word_sets = [
        _tokenize_name(name) for name in f"{classes} {role} {itemprop}".split()
    ]
    if tag == "article":
        content_signal = ContentSignal.ARTICLE
    elif any(words & _ARTICLE_WORDS for words in (*word_sets, _tokenize_name(id_))):
        content_signal = ContentSignal.NAMED_ARTICLE
    else:
        content_signal = (
            ContentSignal.MAIN if "main" in (tag, role) else ContentSignal.NONE
        )
    ignored = {"header"} if within_content or content_signal else set()
    is_anchor = tag == "section" or tag in HEADING_TAGS

    def classify_name(words: set[str], is_id: bool) -> BoilerplateSignal:
        matched = (words & _BOILERPLATE_WORDS | words & _AMBIGUOUS_WORDS) - ignored
        has_only_known_words = words - matched - ignored <= _LAYOUT_WORDS
        if is_id:
            is_strong = has_only_known_words and (
                matched & _COMMENT_WORDS or not is_anchor
            )
        else:
            is_strong = has_only_known_words or matched & _BOILERPLATE_WORDS
        if matched and is_strong:
            return (
                BoilerplateSignal.COMMENTS
                if matched & _COMMENT_WORDS
                else BoilerplateSignal.YES
            )
        return BoilerplateSignal.PERHAPS if matched else BoilerplateSignal.NO

    tag_signal = (
        BoilerplateSignal.YES
        if tag in _BOILERPLATE_TAGS - ignored
        else BoilerplateSignal.NO
    )
    return content_signal, max(
        tag_signal,
        classify_name(_tokenize_name(id_), True),
        *(classify_name(words, False) for words in word_sets),
    )


def _tokenize_name(name: str) -> set[str]:
    words = [word.lower() for word in _NAME_WORD_PATTERN.findall(name)]
    return set() if _MODIFIER_WORDS.intersection(words[:1]) else set(words)
