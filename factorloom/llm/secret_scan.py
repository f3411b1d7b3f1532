"""Detect credentials in text using regex patterns and learned formats.

Three patterns match assignments to names like ``password``, access key ids and long hexadecimal
strings. To detect other secrets, an automaton is inferred for each kind of labelled credential. It
also constrains candidates: their alphabet, which characters may be adjacent, and their minimum
length. A candidate is reported if it is far more likely under an automaton than under a background
model of the corpus's ordinary words.

Texts are read to extract examples, fit the background model and scan. They are never shuffled.
"""

import re
import string
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from itertools import accumulate, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, length, pmod, xxhash64

from factorloom.llm.automata import (
    END,
    Alphabet,
    Automaton,
    build_bigram_automaton,
    infer_automaton,
)
from factorloom.llm.blocks import (
    map_blocks,
    lengths_to_offsets,
    python_values,
    concat_ranges,
    sorted_distinct,
)
from factorloom.llm.corpus import null_to_empty, select_texts
from factorloom.operators.joins import join_lookup
from factorloom.sources.scratch import materialize

PATTERN_KINDS = ("assign", "access", "hex")
INFERRED_KIND = "inferred"

_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""

# (regex, capture group of the secret, minimum secret length), in PATTERN_KINDS order.
_PATTERNS = (
    (_ASSIGNMENT_PATTERN, 2, 8),
    (r"AKIA[A-Z0-9]+", 0, 16),
    (r"[0-9a-f]{32,}", 0, 32),
)
_ALPHANUMERIC = string.ascii_letters + string.digits
_WORDS_OR_NUMBERS = r"^(?:(?:[A-Z]?[a-z]{2,}|[^A-Za-z0-9])+|[^A-Za-z]+)$"
_SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long, format: string, log_odds: double>>"

# Lone surrogates never occur in the input, so no format can match across this sentinel.
_BOUNDARY_CODE_POINT = 0xD800


class CredentialFormat:
    """The learned ``automaton`` and minimum example length for one kind of credential."""

    def __init__(self, examples: Sequence[str], min_length: int):
        automaton = infer_automaton(examples)
        self.automaton = automaton
        self.least_length = min_length
        self.alphabet = Alphabet(_ALPHANUMERIC + "".join(automaton.alphabet.symbols))
        is_alnum = self.alphabet.marks(_ALPHANUMERIC)
        self._may_open = is_alnum | self.alphabet.marks(automaton.states[0])
        self._binds = np.outer(is_alnum, is_alnum)
        next_symbol_masks = [
            self.alphabet.marks(transitions) for transitions in automaton.states
        ]
        for transitions in automaton.states:
            for symbol in transitions.keys() - {END}:
                self._binds[self.alphabet.number(symbol)] |= next_symbol_masks[
                    transitions[symbol][1]
                ]
        self._may_close = is_alnum | self.alphabet.marks(
            example[-1] for example in examples
        )

    def candidates(self, code_points: np.ndarray) -> np.ndarray:
        """Return the start and end offsets of candidate spans for this format.

        Spans never split an ASCII alphanumeric run, and include other characters only where the
        format allows them. A ``KEY=`` prefix or a full stop therefore cannot hide a credential.
        """
        symbols = self.alphabet.numbers(code_points)
        boundaries = np.flatnonzero(
            np.r_[True, ~self._binds[symbols[:-1], symbols[1:]], True]
        )
        valid_starts = np.flatnonzero(np.r_[self._may_open[symbols], True])
        valid_ends = np.flatnonzero(np.r_[True, self._may_close[symbols]])
        starts = valid_starts[np.searchsorted(valid_starts, boundaries[:-1])]
        ends = valid_ends[np.searchsorted(valid_ends, boundaries[1:], side="right") - 1]
        # Include trailing punctuation not seen in the examples only to reach the minimum length.
        ends = np.maximum(ends, np.minimum(boundaries[1:], starts + self.least_length))
        return np.array([starts, ends])[:, ends - starts >= self.least_length]


def find_secrets(
    docs: DataFrame,
    credentials: DataFrame | None = None,
    min_log_odds: float = 15.0,
    sample_size: int = 1000,
) -> DataFrame:
    """Scan each row's full text and return its ``doc_id`` and the ``spans`` of detected secrets.

    Each span has a ``kind`` and covers the code points in ``[start, end)``. Spans are sorted by
    start, then in ``PATTERN_KINDS`` order; spans from different patterns may overlap. If any learned
    format accepts the secret, the span includes the most likely ``format`` and its ``log_odds``.
    Null and empty texts have no spans.

    ``credentials`` holds labelled examples (see ``learn_formats``) and defaults to the pattern
    matches in ``docs``. If there are no examples, only pattern matches are reported.
    """
    docs = select_texts(docs)
    formats = learn_formats(
        _extract_examples(docs) if credentials is None else credentials, sample_size
    )
    background = _fit_background_model(docs, formats)

    def scan_block(block: pa.RecordBatch) -> tuple[pa.Array, list]:
        return block["doc_id"], _CodePointBlock(block["text"]).spans(
            formats, background, min_log_odds
        )

    return map_blocks(docs, scan_block, f"doc_id long, spans {_SPANS_SCHEMA}")


def learn_formats(
    credentials: DataFrame, sample_size: int = 1000
) -> dict[str, CredentialFormat]:
    """Infer the format of each ``kind`` of ``secret``, ignoring null kinds and empty secrets.

    Each format is fitted on a hash-based sample of about ``sample_size`` distinct secrets, with no
    restriction on length or character set.
    """
    examples = credentials.select("kind", null_to_empty("secret").alias("secret"))
    examples = materialize(
        examples.filter("kind IS NOT NULL AND secret != ''").distinct()
    )
    agg_exprs = count("*").alias("n"), F.min(length("secret")).alias("least")
    with_stats = join_lookup(
        examples, examples.groupBy("kind").agg(*agg_exprs), ["kind"]
    )
    sample = sorted(
        with_stats.filter(pmod(xxhash64("secret"), "n") < sample_size).collect()
    )
    return {
        kind: CredentialFormat([row.secret for row in rows], min_length)
        for (kind, min_length), rows in groupby(sample, itemgetter("kind", "least"))
    }


def _iter_pattern_matches(batch: pa.Array) -> Iterator[tuple[int, str, re.Match, int]]:
    """Yield the row index, kind, match and secret's capture group for each match, kind by kind."""
    for kind, (pattern, group, min_length) in zip(PATTERN_KINDS, _PATTERNS):
        # Arrow's regex engine does not return positions, but is a fast prefilter for matching texts.
        for row in np.flatnonzero(pc.match_substring_regex(batch, pattern)).tolist():
            for match in re.finditer(pattern, batch[row].as_py(), re.ASCII):
                if len(match[group]) >= min_length:
                    yield row, kind, match, group


def _extract_examples(docs: DataFrame) -> DataFrame:
    def extract_matches(block: pa.RecordBatch) -> tuple[list, list]:
        matches = {
            (kind, match[group])
            for _, kind, match, group in _iter_pattern_matches(block["text"])
        }
        return [kind for kind, _ in matches], [secret for _, secret in matches]

    return map_blocks(docs, extract_matches, "kind string, secret string")


def _fit_background_model(
    docs: DataFrame, formats: Mapping[str, CredentialFormat]
) -> Automaton:
    """Fit a character bigram model on the corpus, excluding suspected secrets.

    A suspected secret is a candidate that a format accepts and that is not a plain word or number.
    Including these would make frequently leaked kinds of credential score as ordinary text.
    """
    alphabet = Alphabet(_collect_format_characters(formats))

    def count_bigrams(block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        symbol_ids = alphabet.numbers(
            _CodePointBlock(block["text"]).without_suspects(formats)
        )
        symbol_ids = np.maximum(symbol_ids, alphabet.number(END), dtype=np.int64)
        counts = np.bincount(np.roll(symbol_ids, 1) * len(alphabet) + symbol_ids)
        return np.flatnonzero(counts), counts[counts > 0]

    totals = (
        map_blocks(docs, count_bigrams, "pair long, n long").groupBy("pair").sum("n")
    )
    # The collect is bounded: at most one row per pair of characters in the formats' alphabets.
    counts = {
        tuple(
            alphabet.symbols[symbol_id - 1]
            for symbol_id in divmod(bigram_id, len(alphabet))
        ): n
        for bigram_id, n in (totals.collect() if formats else [])
    }
    return build_bigram_automaton(
        counts | {(END, END): 0}, _collect_format_characters(formats)
    )


def _collect_format_characters(formats: Mapping[str, CredentialFormat]) -> str:
    return "".join(
        sorted({symbol for fmt in formats.values() for symbol in fmt.alphabet.symbols})
    )


class _CodePointBlock:
    """A block of texts concatenated into a single array of code points."""

    def __init__(self, batch: pa.Array):
        self._batch = batch
        self._joined = " ".join([*python_values(batch), ""])
        self._offsets = lengths_to_offsets(pc.utf8_length(batch).to_numpy() + 1)
        self._points = np.frombuffer(self._joined.encode("utf-32-le"), "<u4").copy()
        self._points[self._offsets[1:] - 1] = _BOUNDARY_CODE_POINT

    def without_suspects(self, formats: Mapping[str, CredentialFormat]) -> np.ndarray:
        """Return the code points, masking format matches that are not plain words or numbers."""
        starts, ends = self._candidates(formats)
        candidates = [
            self._joined[start:end]
            for start, end in zip(starts.tolist(), ends.tolist())
        ]
        is_plain = pc.match_substring_regex(
            pa.array(candidates, pa.string()), _WORDS_OR_NUMBERS
        )
        non_plain = np.flatnonzero(pc.invert(is_plain))
        to_mask = non_plain[
            np.isfinite(self._fits(formats, starts[non_plain], ends[non_plain])).any(
                axis=0
            )
        ]
        code_points = self._points.copy()
        code_points[concat_ranges(starts[to_mask], (ends - starts)[to_mask])] = (
            _BOUNDARY_CODE_POINT
        )
        return code_points

    def spans(
        self,
        formats: Mapping[str, CredentialFormat],
        background: Automaton,
        min_log_odds: float,
    ) -> list:
        """Return each text's pattern matches and the candidates scoring at least ``min_log_odds``."""
        matches = list(_iter_pattern_matches(self._batch))
        secret_spans = [
            self._offsets[row] + match.span(group) for row, _, match, group in matches
        ]
        starts, ends = np.c_[
            np.array(secret_spans, int).reshape(-1, 2).T, self._candidates(formats)
        ]
        log_likelihoods = self._fits(formats, starts, ends)
        format_names = [None, *formats]
        log_odds = log_likelihoods.max(axis=0)
        best_format = log_likelihoods.argmax(axis=0)
        accepted = np.flatnonzero(best_format)
        log_odds[accepted] -= background.log_likelihoods(
            self._points, starts[accepted], ends[accepted]
        )

        def score_span(i: int) -> tuple[str | None, float | None]:
            secret = self._joined[starts[i] : ends[i]]
            score = log_odds[i]
            # Uppercase words should not score higher just because capitals are rare in the corpus.
            if best_format[i] and secret.isupper():
                score = min(
                    score,
                    log_likelihoods[best_format[i], i]
                    - background.log_likelihood(secret.lower()),
                )
            return (
                (format_names[best_format[i]], score)
                if best_format[i]
                else (None, None)
            )

        pattern_spans = defaultdict(list)
        inferred_spans = defaultdict(list)
        for i, (row, kind, match, _) in enumerate(matches):
            pattern_spans[row].append((kind, *match.span(), *score_span(i)))
        for i in len(matches) + np.flatnonzero(
            log_odds[len(matches) :] >= min_log_odds
        ):
            row = int(np.searchsorted(self._offsets, starts[i], side="right")) - 1
            bounds = starts[i] - self._offsets[row], ends[i] - self._offsets[row]
            if (span := (INFERRED_KIND, *bounds, *score_span(i)))[-1] >= min_log_odds:
                inferred_spans[row].append(span)
        return [
            _merge_spans(pattern_spans[row], inferred_spans[row])
            for row in range(len(self._batch))
        ]

    def _candidates(self, formats: Mapping[str, CredentialFormat]) -> np.ndarray:
        """Return candidate start and end offsets for all formats, skipping runs that are too short."""
        in_alphabet = (
            Alphabet(_collect_format_characters(formats)).numbers(self._points) > 0
        )
        edges = np.flatnonzero(np.diff(in_alphabet, prepend=False))
        starts = edges[::2]
        lengths = edges[1::2] - edges[::2]
        packed_spans = [np.zeros(0, int)]
        for fmt in formats.values():
            meets_min_length = lengths >= fmt.least_length
            positions = concat_ranges(
                starts[meets_min_length], lengths[meets_min_length] + 1
            )
            span_starts, span_ends = positions[fmt.candidates(self._points[positions])]
            packed_spans.append(span_starts << 32 | span_ends)
        return np.array(
            np.divmod(sorted_distinct(np.concatenate(packed_spans)), 1 << 32)
        )

    def _fits(
        self, formats: Mapping[str, CredentialFormat], *spans: np.ndarray
    ) -> np.ndarray:
        """Return span log-likelihoods: a first row of ``-inf`` for no match, then one row per format."""
        rows = (
            fmt.automaton.log_likelihoods(self._points, *spans)
            for fmt in formats.values()
        )
        return np.array([np.full(len(spans[0]), -np.inf), *rows])


def _merge_spans(
    pattern_spans: list[tuple], inferred_spans: list[tuple]
) -> list[tuple]:
    """Return all pattern spans, plus inferred spans that do not overlap an already selected span."""
    pattern_spans.sort(key=itemgetter(1))
    starts = [span[1] for span in pattern_spans]
    running_max_ends = list(
        accumulate((span[2] for span in pattern_spans), max, initial=0)
    )
    selected, last_end = [], 0
    for span in sorted(inferred_spans, key=lambda span: (span[1], -span[2])):
        if max(last_end, running_max_ends[bisect_left(starts, span[2])]) <= span[1]:
            selected.append(span)
            last_end = span[2]
    return sorted(pattern_spans + selected, key=itemgetter(1))
