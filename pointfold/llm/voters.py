"""Cheap, noisy labelling functions for toxicity: fixed lexicons, regexes, and lexicons mined from labelled texts."""

import math
from collections.abc import Mapping
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pointfold.llm.terms import TERM_KINDS, TermCounts, TermTable, get_term_kinds

# Common abusive English words, by category.
LEXICONS = {
    "stupidity": "cretin dimwit dumb dumbass fool halfwit idiot idiotic idiots imbecile moron moronic morons stupid",
    "contempt": "clown coward freak jerk loser losers lowlife pathetic useless worthless",
    "disgust": "disgusting filth filthy garbage repulsive scum scumbag trash vermin vile",
    "profanity": "asshole bastard bitch bullshit cunt dickhead fuck fucker fucking prick shit",
}
# Abusive phrases, in RE2 syntax.
PATTERNS = {
    "name calling": r"(?i)\byou(?:'re| are)? (?:such )?(?:an? )?(?:\w+ )?(?:idiot|moron|loser|fool|scum|disgrace)\b",
    "threat": r"(?i)\b(?:i(?:'ll| will)|gonna|going to) (?:kill|hurt|beat|destroy) you\b|\bkill yourself\b",
    "dismissal": r"(?i)\b(?:shut up|go to hell|get lost|drop dead|nobody likes you|i hate you)\b",
    "masked swearing": r"(?i)\b(?:f[*#@]+c?k|sh[*#!1]t|b[*#!1]tch|a[*$]{2}hole|1d[i1][o0]t|id1[o0]t|m0r[o0]n)",
}
# Signs of an aggressive tone, treated as weak signals unless the labels show otherwise.
STYLE_PATTERNS = {
    "shouting": r"[A-Z]{3,}\W+[A-Z]{2,}\W+[A-Z]{3,}",
    "exclamations": r"[!?]{2,}",
}

# Minimum log-likelihood ratios for a mined term. The first is rarely reached by chance, even among
# millions of terms; the second applies to positive examples that no stronger term covers.
STRONG_EVIDENCE_THRESHOLD = 16.0
GREEDY_EVIDENCE_THRESHOLD = 9.0
# Abusive stems tend to recur within a text, so up to this many words with the same stem add to its evidence.
MAX_BURST = 4


class VoterEnsemble(NamedTuple):
    """Labelling functions: lexicons (sorted term arrays), then regexes. Each votes for the texts it matches."""

    lexicons: Mapping[str, np.ndarray]
    patterns: Mapping[str, str]

    @classmethod
    def of(cls, lexicons: Mapping[str, str], patterns: Mapping[str, str]) -> Self:
        """Build an ensemble from lexicons of space-separated words and regex patterns."""
        terms_by_lexicon = {
            name: TermCounts([words.encode()]).terms for name, words in lexicons.items()
        }
        return cls(
            {
                name: terms[get_term_kinds(terms) == 0]
                for name, terms in terms_by_lexicon.items()
            },
            patterns,
        )

    @property
    def names(self) -> list[str]:
        return [*self.lexicons, *self.patterns]

    @property
    def vocabulary(self) -> np.ndarray:
        return np.unique(
            np.concatenate([np.zeros(0, dtype=np.int64), *self.lexicons.values()])
        )

    def with_mined(self, examples: TermTable) -> Self:
        """Add a mined lexicon for each term kind, to cover languages and slang that the fixed lexicons miss."""
        mined = {
            f"mined {name}": _mine_lexicon(examples, kind)
            for kind, name in enumerate(TERM_KINDS)
        }
        return VoterEnsemble({**self.lexicons, **mined}, self.patterns)

    def vote(self, texts: list[bytes], term_counts: TermCounts) -> np.ndarray:
        """Return a binary (text, voter) matrix with 1 where the voter matches the text."""
        votes = np.zeros((len(texts), len(self.names)), dtype=np.int64)
        vocabulary = self.vocabulary
        text_indices, term_indices, _ = term_counts.among(vocabulary)
        for voter_index, lexicon in enumerate(self.lexicons.values()):
            votes[
                text_indices[np.isin(vocabulary[term_indices], lexicon)], voter_index
            ] = 1
        text_array = pa.array(texts, pa.binary())
        for voter_index, pattern in enumerate(
            self.patterns.values(), len(self.lexicons)
        ):
            votes[:, voter_index] = pc.match_substring_regex(
                text_array, pattern
            ).to_numpy(zero_copy_only=False)
        return votes


def _mine_lexicon(examples: TermTable, kind: int) -> np.ndarray:
    """Select terms of one kind with strong evidence, then greedily add those that best cover the other positives."""
    terms, evidence, rows, columns, counts, targets = examples
    is_of_kind = get_term_kinds(terms) == kind
    is_selected = is_of_kind & (evidence >= STRONG_EVIDENCE_THRESHOLD)
    tf_weights = np.sqrt(counts.clip(max=MAX_BURST))
    false_positives = np.bincount(columns, 1 - targets[rows], len(terms))
    while is_of_kind.any():
        uncovered = targets.copy()
        uncovered[rows[is_selected[columns]]] = 0
        surprisal = math.log(
            (len(targets) - targets.sum() + uncovered.sum() + 2) / (uncovered.sum() + 1)
        )
        gains = (
            is_of_kind
            * (
                np.bincount(columns, uncovered[rows] * tf_weights, len(terms))
                - 2 * false_positives
            )
            * surprisal
        )
        if gains.max() < GREEDY_EVIDENCE_THRESHOLD:
            break
        is_selected[gains.argmax()] = True
    return terms[is_selected]
