"""What the elements around a text say that it is: the article, or something else."""

from __future__ import annotations

from dataclasses import dataclass

ARTICLE_WORDS = frozenset("article main post entry story content body".split())
OTHER_WORDS = frozenset(
    "nav navigation navbar menu header masthead footer contentinfo complementary aside sidebar ad ads advert adverts"
    " advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr notice alert popup"
    " modal dialog overlay form search login signup subscribe newsletter comment comments discussion reply replies"
    " disqus respond related recommended share sharing social breadcrumb breadcrumbs pagination pager widget toolbar"
    " tags copyright legal disclaimer paywall".split()
)
ARTICLE_TAGS = frozenset(["article", "main"])
OTHER_TAGS = frozenset("nav header footer aside form dialog button fieldset menu".split())


@dataclass(frozen=True, slots=True)
class Place:
    """A place in a page, as the open elements around it describe it.

    It is made from the place outside its innermost element, so a deeply nested
    page costs no more per element than a flat one.
    """

    #: ``article`` or ``other`` by the innermost element that says what it holds; None if none does.
    landmark: str | None = None
    #: The innermost tag that says so by itself.
    marking_tag: str | None = None
    #: The three innermost tags.
    tags: tuple[str, ...] = ()
    other_words: frozenset[str] = frozenset()
    in_aside: bool = False
    in_article: bool = False

    def inside(self, tag: str, words: frozenset[str]) -> Place:
        """The place inside a further element with these name tokens."""
        if tag in ("html", "body"):
            return self
        found = words & OTHER_WORDS
        return Place(
            self._landmark(tag, words, found),
            tag if tag in ARTICLE_TAGS or tag in OTHER_TAGS else self.marking_tag,
            (*self.tags[-2:], tag),
            self.other_words if found <= self.other_words else self.other_words | found,
            self.in_aside or tag == "aside",
            self.in_article or tag in ARTICLE_TAGS or (not found and not words.isdisjoint(ARTICLE_WORDS)),
        )

    def _landmark(self, tag: str, words: frozenset[str], found: frozenset[str]) -> str | None:
        """A header inside an article holds its title, so it leaves the question to the element around it.

        An article's class names are often its topics and do not count, unless the article is part of
        an aside or of an element named alike, as comments are.
        """
        if tag in ARTICLE_TAGS:
            return "other" if found and (self.in_aside or found & self.other_words) else "article"
        if tag == "header" or found == {"header"}:
            return self.landmark if self.in_article else "other"
        if tag in OTHER_TAGS or found:
            return "other"
        return self.landmark if words.isdisjoint(ARTICLE_WORDS) else "article"
