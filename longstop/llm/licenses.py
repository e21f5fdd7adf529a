"""Licence detection by template matching, with each template compiled into a word-level automaton.

A word is a run of ASCII letters, digits and non-ASCII characters, with ASCII letters lowercased. Punctuation,
line breaks and comment markers are therefore ignored, but every mandatory word must match the template exactly.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from longstop.llm.batches import with_derived_columns, make_text_derived_column
from longstop.llm.license_templates import TEMPLATES, LicenseTemplate

MAX_REPLACEABLE_WORDS = 20
# A match with this many literal template words scores 0.5.
HALF_SCORE_WORDS = 4

_NORMALIZATION_TABLE = bytes(
    code if code > 127 or chr(code).isalnum() else ord(" ") for code in range(256)
).lower()
_WILDCARD = b"*"
_SCAN_RESULT_SCHEMA = "struct<n_words long, matches array<struct<label string, kind string, start long, stop long, fixed_words int>>>"


def scan_licenses(
    docs: DataFrame, templates: Sequence[LicenseTemplate] = TEMPLATES
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, all licence ``matches`` and a ``score`` for each row, without a shuffle.

    Each match has its template's label and kind, its word span (zero-based, ``stop`` exclusive) and the number of
    literal template words matched (``fixed_words``). The score is 0 without a match and approaches 1 as the largest
    ``fixed_words`` grows. Null ids and duplicate rows pass through.
    """
    automata = [
        (template.label, template.kind, compile_template(template.markup))
        for template in templates
    ]
    prefilter_words = {
        max(sorted(automaton.mandatory), key=len) for _, _, automaton in automata
    }

    def scan_text(text: bytes) -> tuple[int, list[tuple]]:
        words = split_words(text)
        if prefilter_words.isdisjoint(words):
            return len(words), []
        distinct_words = set(words)
        return len(words), [
            (label, kind, *span)
            for label, kind, automaton in automata
            if automaton.mandatory <= distinct_words
            for span in automaton.find(words)
        ]

    scanned = with_derived_columns(
        docs.select("doc_id", "text"),
        make_text_derived_column("scan", _SCAN_RESULT_SCHEMA, scan_text),
        drop=["text"],
    )
    max_fixed_words = F.coalesce(F.array_max("scan.matches.fixed_words"), F.lit(0))
    return scanned.select(
        "doc_id",
        "scan.*",
        (max_fixed_words / (max_fixed_words + HALF_SCORE_WORDS)).alias("score"),
    )


def split_words(text: bytes) -> list[bytes]:
    """Split UTF-8 text into normalized words."""
    return text.translate(_NORMALIZATION_TABLE).split()


@dataclass(frozen=True)
class Automaton:
    """An acyclic NFA with start state 0, where ``moves[state][word]`` is the set of next states."""

    moves: list[dict[bytes, set[int]]]
    accepting: frozenset[int]
    mandatory: frozenset[bytes]

    def find(self, words: list[bytes]) -> Iterator[tuple[int, int, int]]:
        """Yield ``(start, stop, fixed_words)`` for each match that isn't contained in an earlier one.

        A match begins and ends with literal template words, so leading and trailing wildcard text is excluded.
        """
        last_stop = 0
        for start in (
            position for position, word in enumerate(words) if word in self.moves[0]
        ):
            stop, fixed_words = self._longest_match(words, start)
            if stop > last_stop:
                last_stop = stop
                yield start, stop, fixed_words

    def _longest_match(self, words: list[bytes], position: int) -> tuple[int, int]:
        longest = 0, 0
        active_states = {0: 0}
        while active_states and position < len(words):
            next_states: dict[int, int] = {}
            for state, fixed_words in active_states.items():
                for target in self.moves[state].get(_WILDCARD, ()):
                    next_states[target] = max(next_states.get(target, 0), fixed_words)
                for target in self.moves[state].get(words[position], ()):
                    next_states[target] = max(
                        next_states.get(target, 0), fixed_words + 1
                    )
                    if target in self.accepting:
                        longest = max(longest, (position + 1, fixed_words + 1))
            active_states = next_states
            position = position + 1
        return longest


def compile_template(markup: str) -> Automaton:
    """Compile SPDX-style licence template markup into an automaton.

    ``<<beginOptional>>...<<endOptional>>`` marks an optional region, and may nest. ``<<var;match="a|b c">>`` matches
    one of the listed alternatives. Any other ``<<var>>`` matches up to ``words="N"`` arbitrary words, defaulting to
    ``MAX_REPLACEABLE_WORDS``. Raises ``ValueError`` if the markup is malformed or has no mandatory word.
    """
    builder = _NfaBuilder()
    open_regions: list[int] = []
    mandatory: set[bytes] = set()
    for index, part in enumerate(re.split(r"<<(.*?)>>", markup, flags=re.DOTALL)):
        tag = part.partition(";")[0]
        if index % 2 == 0:
            builder.add_choice([part])
            if not open_regions:
                mandatory.update(split_words(part.encode()))
        elif tag == "var":
            options = dict(re.findall(r'(\w+)="([^"]*)"', part))
            if re.fullmatch(r"(?:[\w |-]|(?<=\d)\.)+", options.get("match", "")):
                builder.add_choice(options["match"].split("|"))
            else:
                builder.add_gap(int(options.get("words", MAX_REPLACEABLE_WORDS)))
        elif tag == "beginOptional":
            open_regions.append(builder.end)
        elif tag == "endOptional" and open_regions:
            builder.skips[open_regions.pop()].add(builder.end)
        else:
            raise ValueError(f"Unexpected markup: <<{part}>>")
    if open_regions or not mandatory:
        raise ValueError(
            "A template must close its optional regions and have a mandatory word."
        )
    return builder.finish(frozenset(mandatory))


class _NfaBuilder:
    """Builds an NFA. ``edges`` consume a word and ``skips`` are epsilon transitions; both only point forward."""

    def __init__(self) -> None:
        self.end = 0
        self.edges: dict[int, list[tuple[bytes, int]]] = defaultdict(list)
        self.skips: dict[int, set[int]] = defaultdict(set)

    def add_choice(self, alternatives: list[str]) -> None:
        start_state = self.end
        self._join(
            [
                self._add_path(start_state, split_words(phrase.encode()))[-1]
                for phrase in alternatives
            ]
        )

    def add_gap(self, max_words: int) -> None:
        self._join(self._add_path(self.end, [_WILDCARD] * max_words))

    def finish(self, mandatory: frozenset[bytes]) -> Automaton:
        """Eliminate epsilon transitions and return the automaton."""
        closures: dict[int, set[int]] = {}
        transitions: list[dict[bytes, set[int]]] = [{} for _ in range(self.end + 1)]
        for state in reversed(range(self.end + 1)):
            closures[state] = {state}.union(
                *(closures[successor] for successor in self.skips[state] - {state})
            )
            for word, target in (
                edge for reachable in closures[state] for edge in self.edges[reachable]
            ):
                transitions[state].setdefault(word, set()).add(target)
        return Automaton(
            transitions,
            frozenset(state for state in closures if self.end in closures[state]),
            mandatory,
        )

    def _add_path(self, start_state: int, words: list[bytes]) -> list[int]:
        path = [start_state]
        for word in words:
            self.end += 1
            self.edges[path[-1]].append((word, self.end))
            path.append(self.end)
        return path

    def _join(self, states: list[int]) -> None:
        self.end += 1
        for state in states:
            self.skips[state].add(self.end)
