"""Word-level suffix automaton for one shard of reference passages."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, islice
from typing import NamedTuple

# Words are never empty, so this separator prevents matches from crossing passage boundaries.
_SEPARATOR = b""


class SuffixAutomaton(NamedTuple):
    """Per-state transitions, suffix link, longest sequence length and earliest doc_id."""

    moves: list[dict[bytes, int]]
    links: list[int]
    lengths: list[int]
    first_docs: list[int]


def build_automaton(passages: Iterable[tuple[int, Sequence[bytes]]]) -> SuffixAutomaton:
    """Build a suffix automaton from (doc_id, words) passages, which must be sorted by doc_id."""
    automaton = transitions, links, lengths, first_docs = SuffixAutomaton(
        [{}], [-1], [0], [0]
    )
    last = 0
    for doc_id, words in passages:
        for word in (*words, _SEPARATOR):
            state, last = last, len(transitions)
            transitions.append({})
            links.append(0)
            lengths.append(lengths[state] + 1)
            first_docs.append(doc_id)
            while (
                state >= 0
                and (target := transitions[state].setdefault(word, last)) == last
            ):
                state = links[state]
            if state < 0:
                continue
            if lengths[target] == lengths[state] + 1:
                links[last] = target
                continue
            clone = len(transitions)
            transitions.append(transitions[target].copy())
            links.append(links[target])
            lengths.append(lengths[state] + 1)
            first_docs.append(first_docs[target])
            links[target] = links[last] = clone
            while state >= 0 and transitions[state][word] == target:
                transitions[state][word] = clone
                state = links[state]
    return automaton


def matching_statistics(
    automaton: SuffixAutomaton, doc_id: int, words: Iterable[bytes]
) -> Iterator[int]:
    """Yield the length of the longest match ending at each word, in documents before ``doc_id``."""
    transitions, links, lengths, first_docs = automaton
    state = match_length = 0
    for word in words:
        while True:
            target = transitions[state].get(word)
            if target is not None and first_docs[target] < doc_id:
                state, match_length = target, match_length + 1
                break
            if not state:
                break
            state = links[state]
            match_length = lengths[state]
        yield match_length


def iter_window_runs(
    automaton: SuffixAutomaton, doc_id: int, words: Iterable[bytes], window_size: int
) -> Iterator[tuple[bool, int, int]]:
    """Yield (is_match, start, end) for each maximal run of matching or non-matching windows.

    ``start`` and ``end`` are the word offsets of the range the run covers.
    """
    match_lengths = islice(
        matching_statistics(automaton, doc_id, words), window_size - 1, None
    )
    start = 0
    for is_match, run in groupby(length >= window_size for length in match_lengths):
        num_windows = len(list(run))
        yield is_match, start, start + num_windows + window_size - 1
        start += num_windows
