"""Penalise elements whose class names or ids suggest boilerplate."""

import re
from functools import lru_cache

# Density multipliers for names that consist of a definite or an ambiguous boilerplate keyword.
SURE, DOUBTFUL = 1 / 256, 1 / 8

# Definite boilerplate keywords, followed by ambiguous ones that are also used for content.
_PENALTIES = dict.fromkeys(
    "ad ads advert advertisement adverts breadcrumb breadcrumbs comment comments consent cookie cookies copyright "
    "footer masthead menu nav navbar navigation newsletter pagination popup promo replies sharing sidebar signup "
    "sponsor sponsored subscribe toolbar".split(),
    SURE,
) | dict.fromkeys("banner modal notice related share social widget".split(), DOUBTFUL)

# Words that only describe an element's position or layout.
_NEUTRAL_WORDS = frozenset(
    "area bar block body bottom box buttons col column container content global inner item js left links list main "
    "outer page panel post posts primary reader right secondary section site slot text top unit user wrap "
    "wrapper".split()
)

_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# A name such as "has-comments" describes an element's contents or topic, not its role.
_DESCRIPTIVE_PREFIXES = ("has-", "no-", "category-", "tag-")


@lru_cache(1 << 12)
def penalty(names: str) -> tuple[float, str]:
    """Return the lowest weight among the whitespace-separated ``names``, and the name that produced it.

    Unrecognised words reduce the penalty: "related-work" is more likely to be content than "related-posts".
    """
    return min(
        ((_name_weight(name), name) for name in names.split()), default=(1.0, "")
    )


def _name_weight(name: str) -> float:
    words = [
        word
        for word in map(str.lower, _WORD.findall(name))
        if word not in _NEUTRAL_WORDS
    ]
    weights = [_PENALTIES[word] for word in words if word in _PENALTIES]
    return (
        min(weights) ** (len(weights) / len(words)) ** 3
        if weights and not name.startswith(_DESCRIPTIVE_PREFIXES)
        else 1.0
    )
