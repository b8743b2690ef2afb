"""Weighted mixing of data sources in blocks with a fixed number of words.

Each source's documents are concatenated and split into numbered blocks. For every output shard, the number
of slots per source is sampled from a multinomial distribution. A source's n-th slot is assigned the block at
index n of a pseudorandom permutation, and blocks are joined to slots on that block index. Only sizes and
positions are shuffled until ``build_mixed_blocks`` or ``build_mixed_documents`` joins in the texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparecast.llm.arrays import mix64, sizes_to_segment_ids, concat_ranges
from sparecast.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    map_groups,
    iter_text_chunks,
)
from sparecast.llm.words import Words
from sparecast.operators.ordering import with_row_number
from sparecast.sources.scratch import materialize

# Documents are hashed into this many buckets (``lane``) per source, so no cumulative sum window spans a whole source.
N_BUCKETS = 2048
# Each task samples a series of this many consecutive shards from an equal share of every source's blocks.
SHARDS_PER_SERIES = 64
FEISTEL_ROUNDS = 6
ROW_KEY = ["doc_id", "source_key", "digest"]
SLOTS_SCHEMA = (
    "shard long, slot long, source_key string, epoch long, block long, room long"
)


@dataclass(frozen=True)
class MixSettings:
    """Mixture settings. The output has ``volume`` times the corpus word count, capped at ``max_epochs`` per source."""

    volume: float = 1.5
    max_epochs: float = 2.0
    block_words: int = 1024
    shard_blocks: int = 256
    seed: int = 0


@dataclass(frozen=True)
class MixturePlan:
    """The assignment of document spans to output shards and slots.

    ``ledger`` has one row per input row: its ``size`` in words, the ``position`` of its first word in its source,
    and that source's ``source_size`` and ``target``. ``placements`` has one row per document span in the mixture:
    ``n_words`` words starting at ``first_word``, placed at ``offset`` in a ``slot`` of a ``shard``, with its ``epoch``.
    """

    ledger: DataFrame
    placements: DataFrame

    def usage(self) -> DataFrame:
        """Return ``doc_id``, ``size``, ``source_size``, ``target``, words ``taken`` and ``source`` per input row."""
        join_keys = ["source_key", "position", "size"]
        sampled_words = self.placements.groupBy(*join_keys).agg(
            F.sum("n_words").alias("taken")
        )
        joined = self.ledger.join(sampled_words, join_keys, "left").fillna(0, ["taken"])
        return joined.select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        )


def assign_cyclic_weights(
    documents: DataFrame, weight_cycle: Sequence[float]
) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``weight_cycle``, in code point order with nulls last."""
    ranked = with_row_number(
        documents.select("source").distinct(),
        [F.col("source").asc_nulls_last()],
        "rank",
    )
    weights = F.array(*(F.lit(float(weight)) for weight in weight_cycle))
    return ranked.select(
        "source",
        F.get(weights, (F.col("rank") % len(weight_cycle)).cast("int")).alias("weight"),
    )


def plan_mixture(
    documents: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> MixturePlan:
    """Plan a mixture in which each source contributes its target, rounded to whole words. Deterministic per seed.

    ``weights`` has ``source`` and ``weight`` columns; sources without a positive weight are excluded. Targets are
    proportional to the weights until a source reaches ``max_epochs``, after which its excess is redistributed among
    the others. A null source is treated as a separate source. Null and empty texts have size 0, and long texts span
    as many blocks as needed. Duplicate rows and rows with a null id are treated like any other row. Other columns are
    ignored, and empty input produces an empty plan.
    """
    schema = "doc_id long, source string, source_key string, digest long, size long"
    texts = documents.select(
        *_row_key_columns(), F.col("source").cast("string"), "text"
    )
    sizes = materialize(map_batches(texts, _count_document_words, schema))
    sizes = sizes.withColumn(
        "lane",
        F.pmod(F.xxhash64("doc_id", "digest", F.lit(settings.seed)), F.lit(N_BUCKETS)),
    )
    buckets = materialize(
        sizes.groupBy("source_key", "lane").agg(F.sum("size").alias("lane_size"))
    )
    sources = _compute_source_targets(buckets, weights, settings)

    bucket_start = _exclusive_cumsum("lane_size", ["source_key"], ["lane"]).alias(
        "lane_start"
    )
    bucket_offsets = buckets.join(sources, "source_key").select(
        "source_key", "lane", "source_size", "target", bucket_start
    )
    position = F.col("lane_start") + _exclusive_cumsum(
        "size", ["source_key", "lane"], ["doc_id", "digest"]
    )
    with_position = sizes.join(bucket_offsets, ["source_key", "lane"]).withColumn(
        "position", position
    )
    doc_index = materialize(with_position.drop("lane", "lane_start"))

    # Slots grow with the corpus, but the planner would estimate their size from the few sources and broadcast them.
    slots = _assign_slots(sources, settings).hint("shuffle_hash")
    spans = _blocks(doc_index, settings.block_words).join(
        slots, ["source_key", "block"]
    )
    truncated = spans.withColumn(
        "n_words", F.least("n_words", F.col("room") - F.col("offset"))
    )
    return MixturePlan(
        doc_index,
        truncated.where(F.col("n_words") > 0).drop("room", "source_size", "target"),
    )


def build_mixed_blocks(documents: DataFrame, plan: MixturePlan) -> DataFrame:
    """Return the mixture as blocks: one row per ``shard`` and ``slot``, with its ``source`` and passages.

    Passages are listed in order in ``doc_ids``, ``lengths`` (in words) and ``texts``. Only a block that ends an epoch
    or reaches a source's target may be partial. Each shard is in a single partition, sorted by slot and ready to
    write. Texts without words are excluded, other columns are ignored, and empty input returns an empty DataFrame.
    """
    passages = _slice_documents(
        documents.select("doc_id", "source", "text"), plan, _compute_word_ranges(plan)
    )
    length = (F.col("cut.end_word") - F.col("cut.first_word")).alias("length")
    slot_passages = passages.select(
        "cut.shard",
        "cut.slot",
        "row.source",
        F.struct("cut.offset", "row.doc_id", length, "text").alias("passage"),
    )
    by_slot = slot_passages.repartition("shard").groupBy("shard", "slot", "source")
    blocks = by_slot.agg(F.sort_array(F.collect_list("passage")).alias("passages"))
    return blocks.sortWithinPartitions("shard", "slot").selectExpr(
        "shard",
        "slot",
        "source",
        "passages.doc_id AS doc_ids",
        "passages.length AS lengths",
        "passages.text AS texts",
    )


def build_mixed_documents(documents: DataFrame, plan: MixturePlan) -> DataFrame:
    """Return the mixture as documents: one row per epoch and contiguous passage, with the document's other columns.

    A document sampled in full keeps its exact text. One sampled twice appears twice with the same id. Each partition
    holds a random subset of the documents, sorted by starting slot. This interleaves sources as sampled and spreads
    out repeats of a document while shuffling the texts only once. Null and empty texts have no words and are
    excluded. Empty input returns an empty DataFrame.
    """

    def filter_boundary_spans(field: str, step: int, neighbour_field: str) -> Column:
        return F.filter(
            "cuts",
            lambda span, i: ~span[field].eqNullSafe(
                F.get("cuts", i + step)[neighbour_field]
            ),
        )

    # Merge adjacent spans into a single passage.
    first_spans = filter_boundary_spans("first_word", -1, "end_word")
    last_spans = filter_boundary_spans("end_word", 1, "first_word")
    merged_spans = F.zip_with(
        first_spans,
        last_spans,
        lambda first, last: first.withField("end_word", last["end_word"]),
    )
    passages = _slice_documents(
        documents, plan, _compute_word_ranges(plan).withColumn("cuts", merged_spans)
    )
    ordered = passages.sortWithinPartitions("cut.shard", "cut.slot", "cut.offset")
    return ordered.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")


def permute(indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through the pseudorandom permutation of ``range(size)`` selected by its key.

    Uses a Feistel network over the next power of four, with cycle walking until the value is in range.
    """
    values, sizes, keys = (array.astype(np.uint64) for array in (indices, sizes, keys))
    half_bits = ((np.frexp(sizes)[1] + 1) // 2).astype(np.uint64)
    pending = np.arange(len(values))
    while len(pending):
        bits = half_bits[pending]
        mask = (np.uint64(1) << bits) - 1
        left = values[pending] >> bits
        right = values[pending] & mask
        for round_idx in range(FEISTEL_ROUNDS):
            left, right = right, left ^ (mix64(right ^ keys[pending], round_idx) & mask)
        values[pending] = left << bits | right
        pending = pending[values[pending] >= sizes[pending]]
    return values.astype(np.int64)


def _source_key() -> Column:
    """Return the source as a non-null join key."""
    return F.coalesce(
        F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")
    ).alias("source_key")


def _row_key_columns() -> list[Column]:
    return [
        F.col("doc_id").cast("long").alias("doc_id"),
        _source_key(),
        F.xxhash64("text").alias("digest"),
    ]


def _exclusive_cumsum(
    column: str, partition_by: Sequence[str], order_by: Sequence[str]
) -> Column:
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum(column).over(window) - F.col(column)


def _count_document_words(batches: Batches) -> Iterator[Columns]:
    for chunk in iter_text_chunks(batches):
        yield {
            **dict(zip(chunk.column_names, chunk.columns)),
            "size": Words(chunk["text"]).counts,
        }


def _compute_source_targets(
    buckets: DataFrame, weights: DataFrame, settings: MixSettings
) -> DataFrame:
    """Return each source's size and target, raising the words per unit of weight until no more sources are capped."""
    source_weights = weights.groupBy(_source_key()).agg(
        F.sum(F.col("weight").cast("double")).alias("weight")
    )
    source_sizes = buckets.groupBy("source_key").agg(
        F.sum("lane_size").alias("source_size")
    )
    sources = materialize(source_sizes.join(source_weights, "source_key", "left"))
    weight = F.greatest("weight", F.lit(0.0))
    max_words = F.col("source_size") * float(settings.max_epochs)
    words_per_weight, n_capped = 0.0, -1
    while True:
        is_capped = weight * words_per_weight > max_words
        totals = sources.agg(
            F.count_if(is_capped).alias("n_full"),
            F.sum("source_size").alias("words"),
            F.sum(F.when(is_capped, F.col("source_size")).otherwise(0)).alias(
                "full_words"
            ),
            F.sum(F.when(~is_capped, weight)).alias("open_weight"),
        ).first()
        if totals.n_full <= n_capped or not totals.open_weight:
            return sources.select(
                "source_key",
                "source_size",
                F.least(weight * words_per_weight, max_words).alias("target"),
            )
        words_per_weight = (
            settings.volume * totals.words - settings.max_epochs * totals.full_words
        ) / totals.open_weight
        n_capped = totals.n_full


def _blocks(doc_index: DataFrame, block_words: int) -> DataFrame:
    """Split each document into one span per block that it overlaps."""
    block_ids = F.expr(
        f"sequence(position div {block_words}, (position + size - 1) div {block_words})"
    )
    block_start = F.col("block") * block_words
    start = F.greatest("position", block_start)
    end = F.least(F.col("position") + F.col("size"), block_start + block_words)
    span_columns = {
        "first_word": start - F.col("position"),
        "n_words": end - start,
        "offset": start - block_start,
    }
    return (
        doc_index.where(F.col("size") > 0)
        .withColumn("block", F.explode(block_ids))
        .withColumns(span_columns)
    )


def _assign_slots(sources: DataFrame, settings: MixSettings) -> DataFrame:
    """Return one row per shard and slot, with its assigned block and its capacity in words (``room``)."""
    block_words = settings.block_words
    active_sources = sources.withColumn("words", F.round("target").cast("long")).where(
        F.col("words") > 0
    )
    quotas = active_sources.withColumn(
        "quota",
        F.expr(
            f"(words div source_size) * ceil(source_size / {block_words}) + ceil(words % source_size / {block_words})"
        ),
    )
    n_slots = quotas.agg(F.sum("quota")).first()[0] or 0
    n_series = max(1, math.ceil(n_slots / (settings.shard_blocks * SHARDS_PER_SERIES)))
    shares = quotas.withColumns(
        {
            "n_shares": F.least("quota", F.lit(n_series)),
            "key": F.xxhash64("source_key", F.lit(settings.seed)),
        }
    ).withColumn("share", F.explode(F.sequence(F.lit(0), F.col("n_shares") - 1)))
    series = shares.selectExpr(
        *("source_key", "source_size", "words", "key"),
        f"(pmod(key, {n_series}) + share * {n_series} div n_shares) % {n_series} AS series",
        "quota * share div n_shares AS first_draw",
        "quota * (share + 1) div n_shares AS end_draw",
    )
    return map_groups(
        series,
        ["series"],
        partial(_sample_shard_series, n_series=n_series, settings=settings),
        SLOTS_SCHEMA,
    )


def _sample_shard_series(
    shares: pa.Table, n_series: int, settings: MixSettings
) -> Columns:
    shares = shares.sort_by("source_key")
    series_id = shares["series"][0].as_py()
    first_draw = shares["first_draw"].to_numpy()
    quotas = shares["end_draw"].to_numpy() - first_draw
    slot_sources = _sample_slot_sources(
        quotas, settings.shard_blocks, np.random.default_rng([settings.seed, series_id])
    )
    draws = np.empty_like(slot_sources)
    draws[np.argsort(slot_sources, kind="stable")] = concat_ranges(first_draw, quotas)

    source_size, target_words, key = (
        shares[name].to_numpy()[slot_sources]
        for name in ("source_size", "words", "key")
    )
    epoch, draw_in_epoch = np.divmod(draws, -(-source_size // settings.block_words))
    # A source's partial final block stays last in each epoch, so the word count before any draw is known.
    block = draw_in_epoch.copy()
    n_full_blocks = source_size // settings.block_words
    is_full = draw_in_epoch < n_full_blocks
    block[is_full] = permute(
        draw_in_epoch[is_full], n_full_blocks[is_full], mix64(key ^ epoch)[is_full]
    )
    shard, slot = np.divmod(np.arange(len(slot_sources)), settings.shard_blocks)
    return {
        "shard": shard * n_series + series_id,
        "slot": slot,
        "source_key": shares["source_key"].take(slot_sources),
        "epoch": epoch,
        "block": block,
        "room": np.minimum(
            settings.block_words,
            target_words - epoch * source_size - draw_in_epoch * settings.block_words,
        ),
    }


def _sample_slot_sources(
    quotas: np.ndarray, shard_blocks: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample the source index of each slot, in shard order.

    A shard's counts are drawn from a multinomial weighted by each source's remaining quota. Draws that exceed a quota
    are resampled from the other sources, so randomness affects shard composition but not the per-source totals.
    """
    remaining, shards = quotas.copy(), []
    while shard_size := min(shard_blocks, remaining.sum()):
        counts = np.zeros_like(remaining)
        while n_unfilled := shard_size - counts.sum():
            sampled = np.minimum(
                rng.multinomial(n_unfilled, remaining / remaining.sum()), remaining
            )
            counts += sampled
            remaining -= sampled
        shards.append(rng.permutation(sizes_to_segment_ids(counts)))
    return np.concatenate(shards)


def _compute_word_ranges(plan: MixturePlan) -> DataFrame:
    """Return the ``key`` and ``cuts`` (sorted word spans with their output locations) per input row and epoch."""
    end_word = (F.col("first_word") + F.col("n_words")).alias("end_word")
    spans = F.sort_array(
        F.collect_list(F.struct("first_word", end_word, "shard", "slot", "offset"))
    )
    grouped = plan.placements.groupBy(*ROW_KEY, "position", "epoch").agg(
        spans.alias("cuts")
    )
    return grouped.select(F.struct(*ROW_KEY).alias("key"), "cuts")


def _slice_documents(
    documents: DataFrame, plan: MixturePlan, word_ranges: DataFrame
) -> DataFrame:
    """Return one row per span (``cut``), with its ``text`` and the document's other columns as ``row``."""
    metadata = F.struct("*").withField("text", F.lit("")).alias("row")
    rows = documents.select(
        F.struct(*_row_key_columns()).alias("key"), metadata, "text"
    )
    if not plan.ledger.groupBy(*ROW_KEY).count().where(F.col("count") > 1).isEmpty():
        # Each duplicate row already has its own spans, so deduplicate the texts to avoid join fan-out.
        rows = rows.dropDuplicates(["key"])
    joined = rows.join(word_ranges.hint("shuffle_hash"), "key").select(
        "text", "row", "cuts"
    )
    return joined.mapInArrow(
        _extract_passages,
        joined.select("text", "row", F.explode("cuts").alias("cut")).schema,
    )


def _extract_passages(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Extract the words ``[first_word, end_word)`` of each span. Each text is split once for all of its spans."""
    for chunk in iter_text_chunks(batches):
        words, spans = Words(chunk["text"]), chunk["cuts"].flatten()
        row_idx = sizes_to_segment_ids(chunk["cuts"].value_lengths().to_numpy())
        first, end = (
            words.bounds[row_idx] + spans.field(name).to_numpy()
            for name in ("first_word", "end_word")
        )
        starts = np.where(
            first == words.bounds[row_idx],
            words.byte_bounds[row_idx],
            words.starts[first],
        )
        stops = np.where(
            end == words.bounds[row_idx + 1],
            words.byte_bounds[row_idx + 1] - 1,
            words.ends[end - 1],
        )
        passages = [
            words.data[start:stop].tobytes()
            for start, stop in zip(starts.tolist(), stops.tolist())
        ]
        texts = pa.array(passages, pa.binary()).cast(chunk["text"].type, safe=False)
        yield pa.record_batch(
            {"text": texts, "row": chunk["row"].take(row_idx), "cut": spans}
        )
