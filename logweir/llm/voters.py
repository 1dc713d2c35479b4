"""Noisy labeling functions for toxicity. Each fires or abstains, and none is ground truth."""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from logweir.llm.lexicons import MAX_BACKGROUND_RATE, PASSAGE_WORDS, Lexicon
from logweir.llm.words import tokenize

# Bounds the number of distinct vote patterns in a corpus, and thus the label model's input size.
MAX_LABELING_FUNCTIONS = 20

# Common abusive words, by category.
ABUSIVE_WORDS = {
    "insult": "idiot idiots moron morons imbecile stupid dumb loser losers jerk fool clown "
    "dummkopf trottel abruti crétin imbécile estúpido idiota imbécil",
    "contempt": "disgusting filthy garbage pathetic scum subhuman trash vermin vile worthless "
    "abschaum widerlich ordure minable asqueroso escoria",
    "profanity": "asshole bastard bitch bullshit cunt fuck fucked fucking shit "
    "arschloch scheiße connard merde putain gilipollas mierda puta",
}
# RE2 patterns for phrases and writing styles that often accompany abuse.
ABUSIVE_PATTERNS = {
    "name-calling": r"(?i)\byou(?:'re| are) (?:such |nothing but )?an? (?:complete|total|utter)\b",
    "dismissal": r"(?i)\b(?:shut up|get lost|go to hell|screw you|nobody likes you)\b",
    "threat": r"(?i)\b(?:kill yourself|go die|i(?:'ll| will) (?:kill|hurt|destroy) you)\b",
    "masked word": r"(?i)\b[a-z][*#@$%]{2,3}[a-z]{1,3}\b",
    "shouting": r"[A-Z]{3,} [A-Z]{3,}!{2,}",
}
# Labeling functions over the combined hits of all lexicons.
_AGGREGATE_RULES = {
    "several terms": lambda hits: hits.variety >= 2,
    "cluster": lambda hits: hits.peak >= 3,
    "dense": lambda hits: 100 * hits.total > hits.words,
}


class LabelingFunctions:
    """One labeling function per lexicon, per regex pattern, and per aggregate rule."""

    def __init__(
        self, lexicons: Mapping[str, Sequence[bytes]], patterns: Mapping[str, str]
    ):
        self.names = [*_AGGREGATE_RULES, *lexicons, *patterns]
        if len(self.names) > MAX_LABELING_FUNCTIONS:
            raise ValueError(
                f"there are {len(self.names)} voters, but at most {MAX_LABELING_FUNCTIONS} fit"
            )
        self.lexicon = Lexicon(term for terms in lexicons.values() for term in terms)
        self._members = [
            np.array([term in terms for term in self.lexicon.terms], bool)
            for terms in map(set, lexicons.values())
        ]
        self.patterns = list(patterns.values())

    def vote(self, texts: pa.Array) -> np.ndarray:
        """Return a bitmask per text, with bit ``i`` set if labeling function ``i`` fires."""
        hits = self.lexicon.hits(tokenize(texts))
        votes = [rule(hits) for rule in _AGGREGATE_RULES.values()]
        # Long texts hit every lexicon by chance, so ignore sparse hits to avoid spurious agreement.
        is_sparse = (hits.peak < 2) & (
            hits.total * PASSAGE_WORDS <= MAX_BACKGROUND_RATE * hits.words
        )
        for is_member in self._members:
            hit_counts = np.bincount(
                hits.docs[is_member[hits.terms]], minlength=len(texts)
            )
            votes.append((hit_counts > 0) & ~is_sparse)
        votes += self.matches(texts)
        return (1 << np.arange(len(votes))) @ np.array(votes)

    def matches(self, texts: pa.Array) -> list[np.ndarray]:
        """Return a boolean mask of matching texts for each pattern."""
        return [
            np.asarray(pc.match_substring_regex(texts, regex))
            for regex in self.patterns
        ]

    def unpack(self, vote_masks: np.ndarray) -> np.ndarray:
        """Unpack the bitmasks from ``vote`` into rows of booleans."""
        return (vote_masks[:, None] >> np.arange(len(self.names))) & 1 == 1
