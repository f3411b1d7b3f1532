"""Mix sources according to target weights, with a cap on how often each source is repeated.

Each source gets a weighted share of the word budget, capped at a maximum number of epochs. Targets
are computed by capped water-filling: sources above their cap are clamped, and the excess is
redistributed by weight among the rest until no source exceeds its cap. Each iteration is a single
aggregation over the sources, so this scales to any number of them.

Targets are then met with whole documents. Every document is included once per full epoch. For the
remaining partial epoch, a seeded hash assigns documents to small buckets (the ``lot`` column).
Whole buckets are selected while they fit, and individual documents from the next bucket fill the
gap. Only that boundary bucket is collected into an array, and no text is shuffled.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    floor,
    isnull,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from factorloom.functions.numeric import is_finite, is_positive, null_to_zero, total
from factorloom.llm.corpus import deduplicate_by_doc_id, null_to_empty
from factorloom.operators.groups import GroupedRows, rank, running_sum
from factorloom.operators.joins import join_lookup
from factorloom.sources.scratch import materialize, materialize_with_metrics


@dataclass(frozen=True)
class MixtureConfig:
    """Configuration for ``build_mix_plan``.

    ``budget`` is the size of the mix as a multiple of the corpus word count. ``max_epochs`` is the
    default cap for sources without their own. ``seed`` and ``lot_documents`` (the target bucket
    size) determine which documents are sampled for a partial epoch.
    """

    budget: float = 1.0
    max_epochs: float = 2.0
    seed: int = 0
    lot_documents: int = 256

    def __post_init__(self) -> None:
        if not (0 <= self.budget < math.inf and 0 < self.max_epochs < math.inf):
            raise ValueError(
                f"the budget and the epochs must be finite and positive: {self}"
            )
        if self.lot_documents < 1:
            raise ValueError(
                f"a lot needs at least one document, not {self.lot_documents}"
            )


def build_mix_plan(
    docs: DataFrame, weights: DataFrame, config: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Return the word count (``size``), ``repeats`` and total words ``taken`` per ``doc_id``.

    Each row also includes its ``source`` and that source's ``source_size`` and ``target`` in words.
    A source deviates from its target by at most half a document. If the caps make the budget
    unreachable, every source stops at its cap.

    ``weights`` provides a ``weight`` per ``source``, summed over duplicate rows. Sources without a
    finite, positive weight are excluded from the mix. A null source is treated as a regular source.
    Null and empty texts have size 0 and are never sampled. Ids are deduplicated with
    ``deduplicate_by_doc_id``, and empty input produces an empty plan.

    An optional ``max_epochs`` column in ``weights`` sets per-source caps, e.g. four epochs of books
    but half an epoch of a crawl. The minimum applies across duplicate rows, and null, negative or
    non-finite values fall back to ``config.max_epochs``.
    """
    word_count = (
        regexp_count(null_to_empty("text"), lit(r"\S+")).cast("long").alias("size")
    )
    doc_sizes = deduplicate_by_doc_id(docs).select(
        col("doc_id").cast("long"), "source", word_count
    )
    doc_sizes = materialize(doc_sizes).withColumn("key", _source_key())

    sources = doc_sizes.groupBy("key").agg(
        F.sum("size").alias("source_size"), count("*").alias("n")
    )
    weight = F.sum(col("weight").cast("double")).alias("weight")
    source_settings = weights.filter(is_positive("weight")).groupBy(
        _source_key().alias("key")
    )
    source_settings = source_settings.agg(
        weight, F.min(_source_epoch_cap(weights)).alias("max_epochs")
    )
    sources = water_fill(sources.join(source_settings, "key", "left"), config)

    sample_hash = xxhash64(lit(config.seed), "doc_id")
    bucket = pmod(xxhash64(sample_hash), ceil(col("n") / config.lot_documents))
    bucketed_docs = join_lookup(doc_sizes, sources, ["key"]).withColumns(
        {"draw": sample_hash, "lot": bucket}
    )
    bucketed_docs = bucketed_docs.withColumn(
        "epochs", floor(null_to_zero(try_divide("target", "source_size")))
    )

    in_partial_epoch = (col("lot") < col("last_lot")) | array_contains(
        "picks", col("doc_id")
    )
    repeats = when(
        col("size") > 0, col("epochs") + when(in_partial_epoch, 1).otherwise(0)
    )
    return (
        join_lookup(bucketed_docs, _plan_partial_epochs(bucketed_docs), ["key"], "left")
        .withColumn("repeats", repeats.otherwise(0))
        .withColumn("taken", col("repeats") * col("size"))
        .select("doc_id", "source", "size", "source_size", "target", "repeats", "taken")
    )


def apply_mix_plan(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate documents as planned by ``build_mix_plan``, numbering copies from 1 in ``epoch``.

    All input columns are preserved, except that an existing ``epoch`` column is replaced.
    """
    epochs = explode(sequence(lit(1), "repeats")).alias("epoch")
    copies = plan.filter("repeats > 0").select("doc_id", epochs)
    return deduplicate_by_doc_id(docs).drop("epoch").join(copies, "doc_id")


def summarize_mix_plan(plan: DataFrame) -> DataFrame:
    """Summarize a mix plan by ``source`` so it can be reviewed before any text is copied.

    Reports ``source_size``, ``target``, words ``taken``, effective ``epochs``, ``share`` of the
    mix, and the document counts ``n_documents`` and ``n_unused``. ``epochs`` is null if the source
    has no words, and ``share`` is null if the mix has no words.
    """
    sources = plan.groupBy("source", "source_size", "target").agg(
        F.sum("taken").alias("taken"),
        count("*").alias("n_documents"),
        count_if(col("repeats") == 0).alias("n_unused"),
    )
    sources, (n_words,) = materialize_with_metrics(sources, total("taken"))
    epochs = try_divide("taken", "source_size")
    share = try_divide("taken", lit(n_words))
    return sources.withColumns({"epochs": epochs, "share": share})


def water_fill(sources: DataFrame, config: MixtureConfig) -> DataFrame:
    """Add each source's ``target`` from ``source_size``, ``weight`` and optional ``max_epochs``."""
    sources = materialize(sources)
    weight = null_to_zero("weight")
    max_epochs = coalesce(_source_epoch_cap(sources), lit(config.max_epochs))
    cap = when(weight > 0, max_epochs * col("source_size"))
    level, prev_n_clamped = 0.0, -1
    while True:
        is_clamped = cap <= level * weight
        corpus_size, n_clamped, clamped_words, unclamped_weight = sources.agg(
            total("source_size"),
            count_if(is_clamped),
            total(when(is_clamped, cap)),
            total(when(~is_clamped, weight)),
        ).first()
        if n_clamped == prev_n_clamped or not unclamped_weight:
            return sources.withColumn("target", least(cap, level * weight))
        level = max(
            level, (config.budget * corpus_size - clamped_words) / unclamped_weight
        )
        prev_n_clamped = n_clamped


def assign_round_robin_weights(
    docs: DataFrame, weight_cycle: Sequence[float]
) -> DataFrame:
    """Assign weights round-robin to the distinct sources, sorted by code point with nulls last."""
    sources = docs.select("source").distinct().withColumn("corpus", lit(0))
    ranked = GroupedRows.of(sources, ["corpus"]).ordered(
        [isnull("source"), "source"], place=rank()
    )
    weights = array(*(lit(float(weight)) for weight in weight_cycle))
    weight_index = ((col("place") - 1) % len(weight_cycle)).cast("int")
    return ranked.rows.select("source", weights[weight_index].alias("weight"))


def _source_key() -> Column:
    """Return a null-safe join key for ``source``."""
    return coalesce(concat(lit("="), col("source").cast("string")), lit(""))


def _source_epoch_cap(sources: DataFrame) -> Column:
    """Return ``max_epochs`` if it is present, finite and non-negative, otherwise null."""
    if "max_epochs" not in sources.columns:
        return lit(None).cast("double")
    max_epochs = col("max_epochs").cast("double")
    return when(is_finite(max_epochs) & (max_epochs >= 0), max_epochs)


def _plan_partial_epochs(bucketed_docs: DataFrame) -> DataFrame:
    """Find each source's first overflowing bucket (``last_lot``) and sample ``picks`` from it."""
    remainder = (col("target") - col("epochs") * col("source_size")).alias("rest")
    buckets = bucketed_docs.groupBy("key", "lot", remainder).agg(
        F.sum("size").alias("words")
    )
    buckets = GroupedRows.of(buckets.filter("rest > 0"), ["key"]).ordered(
        ["lot"], filled=running_sum("words")
    )
    gap = col("rest") - (col("filled") - col("words"))
    boundary_buckets = buckets.rows.filter((gap >= 0) & (gap < col("words")))

    candidates = sort_array(collect_list(struct("draw", "size", "doc_id"))).alias(
        "members"
    )
    return (
        join_lookup(
            bucketed_docs,
            boundary_buckets.select("key", "lot", gap.alias("gap")),
            ["key", "lot"],
        )
        .groupBy("key", col("lot").alias("last_lot"), "gap")
        .agg(candidates)
        .select(
            "key",
            "last_lot",
            _pick_to_fill_gap(col("members"), col("gap")).alias("picks"),
        )
    )


def _pick_to_fill_gap(candidates: Column, gap: Column) -> Column:
    """Fill ``gap`` greedily, then add the smallest skipped document if that reduces the error."""

    def select_if_fits(acc: Column, doc: Column) -> Column:
        selected = acc.withField("gap", acc["gap"] - doc["size"])
        selected = selected.withField(
            "picks", array_append(acc["picks"], doc["doc_id"])
        )
        skipped = acc.withField("least", least(acc["least"], doc.dropFields("draw")))
        return when(doc["size"] <= acc["gap"], selected).otherwise(skipped)

    def finalize_selection(acc: Column) -> Column:
        with_smallest_skipped = array_append(acc["picks"], acc["least"]["doc_id"])
        reduces_error = acc["least"]["size"] < 2 * acc["gap"]
        return when(reduces_error, with_smallest_skipped).otherwise(acc["picks"])

    initial_state = struct(
        gap.alias("gap"),
        array().cast("array<long>").alias("picks"),
        lit(None).cast("struct<size: long, doc_id: long>").alias("least"),
    )
    return aggregate(candidates, initial_state, select_if_fits, finalize_selection)
