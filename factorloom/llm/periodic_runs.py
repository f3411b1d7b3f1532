"""Detect and collapse periodic runs: word sequences that repeat with a fixed period.

A *run* is a maximal span in which each word equals the word one period later, and which has no
shorter period. The search is partitioned by period length and position:

1. Periods are bucketed into octaves (doubling ranges). For each octave, a document is exploded into
   overlapping tiles. Boundaries divide each tile into cells small enough that every run in the
   octave repeats at least one full cell.
2. Tiles are processed independently. At each boundary whose cell repeats, two Z-function passes
   compute how far each period extends to the right and to the left (Main and Lorentz, 1984).
3. Fragments are shuffled by document and period, and overlapping or adjacent ones are merged.

Time complexity is O(n log n) for n words, even on highly repetitive text. Matching is exact.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    octet_length,
    sequence,
    sort_array,
    struct,
    substr,
    transform,
    when,
)

from factorloom.llm.blocks import (
    MEGABYTE,
    from_byte_buffer,
    map_blocks,
    lengths_to_offsets,
    python_values,
)
from factorloom.llm.corpus import deduplicate_by_doc_id, select_texts
from factorloom.llm.words import is_space
from factorloom.operators.bloom import BloomFilter
from factorloom.sources.scratch import materialize

_WORD_CODE_DTYPE = np.dtype(np.int32)
_RUNS_SCHEMA = "array<struct<start: long, length: long, period: long>>"


@dataclass(frozen=True)
class RunSearchConfig:
    """Configuration for ``find_runs``.

    A run must span at least ``min_words`` words and ``min_repeats`` periods. The other settings only
    affect performance: a tile covers about ``tile_words`` words (at least four cells), and tiles of
    texts larger than ``spread_bytes`` are rebalanced across the cluster before processing.
    """

    min_words: int = 24
    min_repeats: int = 3
    tile_words: int = 4096
    spread_bytes: int = 4 * MEGABYTE

    def __post_init__(self) -> None:
        if self.min_repeats < 3:
            raise ValueError(
                f"a run spans at least three periods, not {self.min_repeats}"
            )

    @property
    def least_cell(self) -> int:
        """Cell size of the first octave, which covers all periods below twice this size."""
        return max(1, self.min_words // 3)

    def least_length(self, period: int) -> int:
        """Return the minimum run length, in words, for the given period."""
        return max(self.min_words, self.min_repeats * period)


def find_runs(
    docs: DataFrame, config: RunSearchConfig = RunSearchConfig()
) -> DataFrame:
    """Return one row per run: ``doc_id``, ``start`` (0-based word index), ``length`` and ``period``.

    Words are split on ASCII whitespace and compared without normalization. Runs may overlap or nest.
    Null and empty texts have no runs. Document ids are handled as in ``deduplicate_by_doc_id``.
    """
    return _detect_runs(select_texts(deduplicate_by_doc_id(docs)), config)


def collapse_runs(
    docs: DataFrame, config: RunSearchConfig = RunSearchConfig()
) -> DataFrame:
    """Return each ``doc_id`` with its collapsed ``text`` and ``runs`` sorted by start, then period.

    Only the first period of each run is kept. Words are removed with their trailing whitespace, and
    all other whitespace is preserved. Null texts become empty strings, and ids are handled as in
    ``deduplicate_by_doc_id``. Texts without runs skip the shuffle, except for Bloom filter false
    positives.
    """
    docs = select_texts(deduplicate_by_doc_id(docs))
    sorted_runs = sort_array(collect_list(struct("start", "period", "length")))
    fields = ("start", "length", "period")
    runs_array = transform(
        sorted_runs, lambda run: struct(*(run[f].alias(f) for f in fields))
    )
    doc_runs = materialize(
        _detect_runs(docs, config).groupBy("doc_id").agg(runs_array.alias("runs"))
    )

    bloom_filter = BloomFilter.of(doc_runs, ["doc_id"], doc_runs.count())
    empty_runs = array().cast(_RUNS_SCHEMA)
    candidates = bloom_filter.may_match(docs).join(
        doc_runs.hint("shuffle_hash"), "doc_id", "left"
    )
    candidates = candidates.withColumn("runs", coalesce("runs", empty_runs))
    collapsed = map_blocks(
        candidates, _collapse_block, f"doc_id long, runs {_RUNS_SCHEMA}, text string"
    )
    return collapsed.unionByName(
        bloom_filter.cannot_match(docs).withColumn("runs", empty_runs)
    )


def most_repeated_run(runs: Column | str) -> Column:
    """Return the run with the highest length-to-period ratio, or null if there are no runs.

    Ratios are compared exactly, and ties resolve to the first run in the array.
    """

    def max_by_repeats(best: Column, run: Column) -> Column:
        keep_best = best["length"] * run["period"] >= run["length"] * best["period"]
        return when(keep_best, best).otherwise(run)

    return aggregate(runs, get(runs, 0), max_by_repeats)


def z_function(symbols: Sequence[int]) -> list[int]:
    """Return the common prefix length of ``symbols`` and ``symbols[shift:]`` for each shift >= 1."""
    n = len(symbols)
    z_values, left, right = [0] * n, 0, 0
    for shift in range(1, n):
        if shift < right and z_values[shift - left] < right - shift:
            z_values[shift] = z_values[shift - left]
            continue
        left, right = shift, max(shift, right)
        while right < n and symbols[right] == symbols[right - shift]:
            right += 1
        z_values[shift] = right - shift
    return z_values


def _detect_runs(docs: DataFrame, config: RunSearchConfig) -> DataFrame:
    is_long = octet_length("text") > config.spread_bytes
    rebalanced = _build_tiles(docs.filter(is_long), config).hint(
        "rebalance", "doc_id", "cell", "first"
    )
    tiles = _build_tiles(docs.filter(~is_long), config).unionByName(rebalanced)

    def find_fragments(block: pa.RecordBatch) -> np.ndarray:
        rows = [
            (doc_id, *fragment)
            for doc_id, *tile in zip(*map(python_values, block.columns))
            for fragment in _Tile(*tile, config).fragments()
        ]
        return np.array(rows, np.int64).reshape(-1, 4).T

    return _merge_fragments(
        map_blocks(tiles, find_fragments, "doc_id long, period long, lo long, hi long"),
        config,
    )


def _build_tiles(docs: DataFrame, config: RunSearchConfig) -> DataFrame:
    """Explode documents into tiles for each ``cell`` size, with boundaries in ``[first, stop)``.

    ``text`` holds the word codes from one cell before that range to three cells after it.
    """
    n = col("n")
    cell = col("cell")
    first = col("first")
    cell_sizes = array(
        *(lit(config.least_cell << octave).cast("long") for octave in range(30))
    )
    valid_sizes = F.filter(
        cell_sizes, lambda c: (c == config.least_cell) | (c * config.min_repeats <= n)
    )
    step = cell * greatest(lit(4), floor(config.tile_words / cell))
    start = greatest(first - cell, lit(0))
    end = least(first + step + 3 * cell, n)
    text = substr(
        "text",
        start * _WORD_CODE_DTYPE.itemsize + 1,
        (end - start) * _WORD_CODE_DTYPE.itemsize,
    )
    return (
        map_blocks(docs, _encode, "doc_id long, n long, text binary")
        .filter(n >= config.least_length(1))
        .withColumn("cell", explode(valid_sizes))
        .withColumn("first", explode(sequence(lit(0), n - 1, step)))
        .select(
            "doc_id",
            cell,
            first,
            least(first + step, n).alias("stop"),
            text.alias("text"),
        )
    )


def _encode(block: pa.RecordBatch) -> tuple:
    """Dictionary-encode words, returning each document's id, word count and word codes."""
    tokens = pc.ascii_split_whitespace(block["text"])
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    codes = (
        tokens.values.dictionary_encode()
        .indices.to_numpy()[is_word]
        .astype(_WORD_CODE_DTYPE)
    )
    offsets = lengths_to_offsets(is_word)[tokens.offsets.to_numpy()]
    encoded = from_byte_buffer(codes, _WORD_CODE_DTYPE.itemsize * offsets).cast(
        pa.binary()
    )
    return block["doc_id"], np.diff(offsets), encoded


class _Tile:
    """A range of cell boundaries in one octave, with the surrounding encoded words."""

    def __init__(
        self,
        cell_size: int,
        first: int,
        stop: int,
        encoded: bytes,
        config: RunSearchConfig,
    ):
        self._cell = cell_size
        self._coded = encoded
        self._search = config
        self._words = memoryview(encoded).cast(_WORD_CODE_DTYPE.char)
        self._origin = max(first - cell_size, 0)
        self._boundaries = range(first - self._origin, stop - self._origin, cell_size)
        self._periods = range(
            1 if cell_size == config.least_cell else cell_size, 2 * cell_size
        )

    def fragments(self) -> Iterator[tuple[int, int, int]]:
        """Yield ``(period, lo, hi)`` where the words in ``[lo, hi)`` repeat one period later.

        Fragments below the minimum run length are emitted only if they may continue in another tile.
        """
        spans_by_period: dict[int, list[list[int]]] = {}
        for boundary in self._recurring():
            for period, lo, hi in self._through(boundary):
                spans = spans_by_period.setdefault(period, [])
                if spans and lo <= spans[-1][1]:
                    spans[-1][1] = hi
                else:
                    spans.append([lo, hi])
        for period, spans in spans_by_period.items():
            for lo, hi in spans:
                at_tile_edge = (
                    lo <= self._boundaries.start or hi >= self._boundaries.stop
                )
                if at_tile_edge or hi + period - lo >= self._search.least_length(
                    period
                ):
                    yield period, self._origin + lo, self._origin + hi

    def _recurring(self) -> Iterator[int]:
        """Yield boundaries whose cell repeats within the octave. These are rare in normal text."""
        encoded = self._coded
        itemsize = _WORD_CODE_DTYPE.itemsize
        cell_bytes = itemsize * self._cell
        min_shift = itemsize * self._periods.start
        stop = min(
            itemsize * self._boundaries.stop, len(encoded) - min_shift - cell_bytes + 1
        )
        for pos in range(itemsize * self._boundaries.start, stop, cell_bytes):
            if (
                encoded.find(
                    encoded[pos : pos + cell_bytes],
                    pos + min_shift,
                    pos + 3 * cell_bytes - itemsize,
                )
                >= 0
            ):
                yield pos // itemsize

    def _through(self, boundary: int) -> Iterator[tuple[int, int, int]]:
        """Yield ``(period, lo, hi)`` for the octave's minimal periods covering a boundary's cell."""
        cell_size, words = self._cell, self._words
        right_z = z_function(words[boundary : boundary + 4 * cell_size].tolist())
        periods, covered_end = [], 0
        for shift in (
            shift for shift, n in enumerate(right_z[: 2 * cell_size]) if n >= cell_size
        ):
            # Within a span whose period is at most one cell, only its multiples match (Fine and Wilf).
            if shift in self._periods and covered_end < shift + cell_size:
                periods.append(shift)
            if shift <= cell_size:
                covered_end = max(covered_end, shift + right_z[shift])
        if not periods:
            return
        start = max(boundary - cell_size, 0)
        end = boundary + periods[-1]
        reversed_prefix = words[start:boundary].tolist()[::-1]
        left_z = z_function([*reversed_prefix, -1, *words[start:end].tolist()[::-1]])
        for period in periods:
            left_extension = left_z[len(reversed_prefix) + 1 + periods[-1] - period]
            yield period, boundary - left_extension, boundary + right_z[period]


def _merge_fragments(fragments: DataFrame, config: RunSearchConfig) -> DataFrame:
    """Merge overlapping or adjacent fragments per document and period, then filter by minimum length."""
    window = Window.partitionBy("doc_id", "period").orderBy("lo", "hi")
    prev_max_hi = F.max("hi").over(window.rowsBetween(Window.unboundedPreceding, -1))
    length = F.max("hi") + col("period") - F.min("lo")
    min_length = greatest(lit(config.min_words), config.min_repeats * col("period"))
    return (
        fragments.withColumn("is_apart", col("lo") > prev_max_hi)
        .withColumn("run", count_if("is_apart").over(window))
        .groupBy("doc_id", "period", "run")
        .agg(F.min("lo").alias("start"), length.alias("length"))
        .filter(col("length") >= min_length)
        .select("doc_id", "start", "length", "period")
    )


def _collapse_block(block: pa.RecordBatch) -> tuple:
    encoded = python_values(block["text"].cast(pa.large_binary()))
    collapsed = [
        _keep_first_periods(text, runs)
        for text, runs in zip(encoded, block["runs"].to_pylist())
    ]
    return block["doc_id"], block["runs"], collapsed


def _keep_first_periods(text: bytes, runs: list[dict]) -> bytes:
    """Remove every word that falls within a run but after that run's first period."""
    in_word = ~is_space(np.frombuffer(text, np.uint8))
    word_offsets = np.r_[
        np.flatnonzero(np.diff(in_word, prepend=False))[::2], len(text)
    ]
    drop_ranges = sorted(
        (run["start"] + run["period"], run["start"] + run["length"]) for run in runs
    )
    chunks, cursor = [], 0
    for start, end in drop_ranges:
        chunks.append(text[cursor : word_offsets[start]])
        cursor = max(cursor, word_offsets[end])
    return b"".join([*chunks, text[cursor:]])
