"""A deterministic finite automaton (DFA) that accepts exactly the token sequences BPE produces.

The construction follows Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization
DFA" (2024). It starts from a single state that accepts any sequence of base symbols, then applies each
merge (u, v): every path u, v gets a shortcut arc uv, and the arcs labelled u are redirected to a copy
of their target state that has no arc v.

Two properties keep the transition table small. First, all arcs with the same label share a target state.
Second, a merged token has the same source states as its left token. Numbering tokens in pre-order of the
tree where each token's parent is its left token therefore lets a merge remove one contiguous range of arcs.
"""

from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

_NONE = -1


class Merge(NamedTuple):
    """A BPE merge rule: the ids of two adjacent tokens and of the token that replaces them."""

    left: int
    right: int
    merged: int


@dataclass(frozen=True)
class MergeAutomaton:
    """Transition tables of the DFA. Lists are indexed by token id, except `longest` (by trie node).

    A state is represented by its missing arcs, stored as sorted boundaries of `arc_number` intervals.
    `trie` maps `node << 8 | byte` to the child node and is used to find tokens that match the input:
    `longest` gives the longest match at a node, and `shorter` links each token to the next shorter match.
    """

    target: list[array]
    arc_number: list[int]
    label_length: list[int]
    trie: dict[int, int]
    longest: list[int]
    shorter: list[int]

    def encode(self, word: bytes) -> list[int]:
        """Return the token ids of the unique accepted path whose labels concatenate to `word`.

        Every prefix also has a unique path, so backtracking never visits a position twice.
        """
        target = self.target
        arc_number = self.arc_number
        label_length = self.label_length
        shorter = self.shorter
        get_child = self.trie.get
        path = []
        position = 0
        end = len(word)
        while position < end:
            node, lookahead = 0, position
            while lookahead < end and (child := get_child(node << 8 | word[lookahead])):
                node, lookahead = child, lookahead + 1
            token = self.longest[node]
            while token == _NONE or (
                path and bisect_right(target[path[-1]], arc_number[token]) & 1
            ):
                if token == _NONE:
                    if not path:
                        raise ValueError(f"the vocabulary cannot spell {word!r}")
                    token = path.pop()
                    position -= label_length[token]
                token = shorter[token]
            path.append(token)
            position += label_length[token]
        return path


def compile_merges(
    alphabet: Mapping[int, bytes], merges: Sequence[Merge]
) -> MergeAutomaton:
    """Build the automaton from the bytes of each base token and the merges, ordered highest priority first."""
    token_bytes = dict(alphabet)
    for left, right, merged in merges:
        if merged in token_bytes or left not in token_bytes or right not in token_bytes:
            raise ValueError(
                f"token {merged} must be made by one merge, and of tokens that exist by then"
            )
        token_bytes[merged] = token_bytes[left] + token_bytes[right]
    tokens = range(max(token_bytes) + 1)
    arc_number, subtree_end = _number_arcs(alphabet, merges, len(tokens))

    target = [array("i")] * len(tokens)
    reachable_tokens = set(alphabet)
    # The range [arc_number[t], pending_end[t]) covers token t and the tokens that later merges derive from it.
    pending_end = list(subtree_end)
    for left, right, merged in merges:
        if {left, right} <= reachable_tokens and not bisect_right(
            target[left], arc_number[right]
        ) & 1:
            reachable_tokens.add(merged)
            target[merged] = target[right]
            target[left] = _copy_without(
                target[left], arc_number[right], pending_end[right]
            )
        pending_end[left] = arc_number[merged]

    label_length = [len(token_bytes.get(token, b"")) for token in tokens]
    labels = {token: token_bytes[token] for token in reachable_tokens}
    return MergeAutomaton(
        target, arc_number, label_length, *_build_label_trie(labels, len(tokens))
    )


def _number_arcs(
    alphabet: Mapping[int, bytes], merges: Sequence[Merge], vocab_size: int
) -> tuple[list[int], list[int]]:
    """Return each token's pre-order number and subtree end in the left-token tree, visiting later merges first."""
    subtree_size = [1] * vocab_size
    for left, _, merged in reversed(merges):
        subtree_size[left] += subtree_size[merged]
    arc_number = [0] * vocab_size
    free_end = [0] * vocab_size
    offset = 0
    for token in alphabet:
        arc_number[token], offset = offset, offset + subtree_size[token]
        free_end[token] = offset
    for left, _, merged in merges:
        free_end[merged] = free_end[left]
        arc_number[merged] = free_end[left] = free_end[left] - subtree_size[merged]
    return arc_number, [
        start + length for start, length in zip(arc_number, subtree_size, strict=True)
    ]


def _copy_without(state: array, start: int, stop: int) -> array:
    """Return a copy of `state` with the arcs numbered in [start, stop) removed."""
    low = bisect_left(state, start)
    high = bisect_right(state, stop)
    new_bounds = [
        bound for bound, index in ((start, low), (stop, high)) if index % 2 == 0
    ]
    return state[:low] + array("i", new_bounds) + state[high:]


def _build_label_trie(
    labels: Mapping[int, bytes], vocab_size: int
) -> tuple[dict[int, int], list[int], list[int]]:
    trie = {}
    longest = [_NONE]
    shorter = [_NONE] * vocab_size
    for token in sorted(labels, key=lambda token: len(labels[token])):
        node = 0
        for byte in labels[token]:
            parent = node
            node = trie.setdefault(node << 8 | byte, len(longest))
            if node == len(longest):
                longest.append(longest[parent])
        shorter[token], longest[node] = longest[node], token
    return trie, longest, shorter
