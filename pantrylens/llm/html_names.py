"""Names and tags that websites commonly use for page sections."""

# Common names for the element that contains the article.
ARTICLE_NAMES = (
    """article article-body article-content body-text content entry entry-content main
    main-content post post-body post-content story story-body text""".split()
)

# Common names for boilerplate sections, by category.
BOILERPLATE_NAMES = {
    "menu": "breadcrumb breadcrumbs menu nav navbar navigation pager pagination tags topbar",
    "header": "brand header logo masthead site-header top",
    "footer": "bottom colophon contentinfo copyright foot footer legal site-footer",
    "sidebar": "aside complementary more popular rail recommended related side sidebar widget",
    "notice": "alert banner consent cookie cookies disclaimer gdpr modal notice paywall popup",
    "advert": "ad ad-slot ads advert advertisement promo sponsor sponsored",
    "form": "login newsletter search signup subscribe",
    "share": "share sharing social toolbar",
    "byline": "author byline dateline meta",
    "comments": "comment comment-list comments discussion replies reply responses thread",
}

# Semantic HTML tag for each boilerplate category that has one.
BOILERPLATE_TAGS = {
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "notice": "dialog",
    "form": "form",
}

# Names used only for layout.
NEUTRAL_NAMES = (
    "box col column container grid inner layout page row section wrap wrapper".split()
)

BOILERPLATE_WORDS = frozenset(
    name for names in BOILERPLATE_NAMES.values() for name in names.split()
)
