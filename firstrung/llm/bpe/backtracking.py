"""Linear-time BPE encoding of a single word, without replaying its merges.

Two tokens are compatible if running BPE on their concatenated bytes returns the same two tokens. A
word's encoding is the unique segmentation in which all adjacent tokens are compatible (van
Antwerpen and Neubeck, "So many tokens, so little time", 2024). The encoder therefore picks the
longest token compatible with the previous one, and backtracks if there is none.
"""

from functools import lru_cache

import ahocorasick

from firstrung.llm.bpe.vocabulary import Vocabulary

# Maximum number of entries in the lazily populated pair-compatibility cache.
PAIR_TABLE_SIZE = 2**16

_NO_TOKEN = -1
_BEFORE_ALL_MERGES = -1


class BacktrackingEncoder:
    """BPE encoder for words given as Latin-1 strings (one character per byte)."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        token_texts = [token.decode("latin-1") for token in vocabulary.tokens]
        self._lengths = [len(text) for text in token_texts]
        self._never = len(vocabulary.merges)
        self._rank_of_pair: dict[tuple[int, int], int] = {}
        # For each token, the (rank, left token, right token) of the merge that produces it.
        self._origins = [(_BEFORE_ALL_MERGES, _NO_TOKEN, _NO_TOKEN)] * len(token_texts)
        self._is_compatible = lru_cache(PAIR_TABLE_SIZE)(self._stay_apart)

        reachable = self._trace_merges(vocabulary, token_texts)
        self._matcher = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        self._next_shorter = [_NO_TOKEN] * len(token_texts)
        for text, token in reachable.items():
            self._matcher.add_word(text, token)
            prefix = text[:-1]
            while prefix and prefix not in reachable:
                prefix = prefix[:-1]
            self._next_shorter[token] = reachable.get(prefix, _NO_TOKEN)
        self._matcher.make_automaton()

    def encode(self, word: str) -> list[int]:
        """Return the same ids as standard BPE, backtracking from each position at most once."""
        lengths = self._lengths
        next_shorter = self._next_shorter
        compatible = self._is_compatible
        word_length = len(word)
        longest_match = [_NO_TOKEN] * (word_length + 1)
        for end_index, token in self._matcher.iter(word):
            longest_match[end_index + 1 - lengths[token]] = token

        ids, dead_ends = [], set()
        position, token = 0, longest_match[0]
        while position < word_length:
            if token == _NO_TOKEN:
                dead_ends.add(position)
                position -= lengths[ids[-1]]
                token = next_shorter[ids.pop()]
            elif position + lengths[token] in dead_ends or (
                ids and not compatible(ids[-1], token)
            ):
                token = next_shorter[token]
            else:
                ids.append(token)
                position += lengths[token]
                token = longest_match[position]
        return ids

    def _stay_apart(self, left: int, right: int) -> bool:
        """Check that no merge crosses the token boundary, undoing merges in reverse rank order."""
        origins = self._origins
        rank_by_pair = self._rank_of_pair
        no_merge_rank = self._never
        rank_limit = no_merge_rank
        while rank_by_pair.get((left, right), no_merge_rank) >= rank_limit:
            (left_rank, _, left_suffix), (right_rank, right_prefix, _) = (
                origins[left],
                origins[right],
            )
            if left_rank > right_rank:
                left, rank_limit = left_suffix, left_rank
            elif right_rank == _BEFORE_ALL_MERGES:
                return True
            else:
                # Equal-rank merges apply left to right, so the cross-boundary merge wins a tie.
                right, rank_limit = right_prefix, right_rank + 1
        return False

    def _trace_merges(
        self, vocabulary: Vocabulary, token_texts: list[str]
    ) -> dict[str, int]:
        """Record the merges that can apply and return the reachable token ids, keyed by text."""
        special_ids = set(vocabulary.special_ids)
        ids = {
            text: token
            for token, text in enumerate(token_texts)
            if token not in special_ids
        }
        reachable = {chr(byte): ids[chr(byte)] for byte in range(256)}
        unresolved_parts = set()
        for rank, pair in enumerate(vocabulary.merges):
            parts = [token_texts[token] for token in pair]
            merged = "".join(parts)
            missing = [part for part in parts if part not in reachable]
            unresolved_parts.update(missing)
            if not missing and self._stay_apart(*pair):
                reachable[merged] = ids[merged]
                self._origins[ids[merged]] = (rank, *pair)
                self._rank_of_pair[pair] = rank
        if not unresolved_parts.isdisjoint(reachable):
            raise ValueError("a merge uses a token that only a later merge makes")
        return reachable
