"""Settings that determine whether a request matches a catalog row."""

from dataclasses import dataclass


@dataclass(frozen=True)
class MatchRules:
    """Matching options. Thresholds are inclusive and compared as 32-bit floats.

    Attributes:
        min_title_sim: Minimum similarity between the shorter title and the prefix of the
            longer one. A title that is contained in the other passes at any threshold.
        fuzzy_authors: Also accept names that are close in spelling but share no tokens.
        min_author_sim: Minimum similarity for a fuzzy author match; ignored unless ``fuzzy_authors`` is set.
    """

    min_title_sim: float = 0.7
    fuzzy_authors: bool = False
    min_author_sim: float = 0.7


DEFAULT_RULES = MatchRules()
FUZZY_RULES = MatchRules(fuzzy_authors=True)
STRICT_RULES = MatchRules(min_title_sim=0.9, fuzzy_authors=True, min_author_sim=0.8)
