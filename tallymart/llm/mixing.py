"""Mix sources to target weights in fixed-length word blocks, using only built-in Spark functions.

1. Concatenate each source's documents in pseudorandom order and split them into blocks.
2. Sample a source for each slot of each output shard, with probability proportional to the source's target. Sampling
   is stratified over the whole mix, so per-shard counts are multinomial conditional on the totals meeting the targets.
3. Number each source's draws across shards and map them to its blocks, using a new permutation for every epoch.
4. Join slots to blocks on the block index. Document text is joined in only when requested.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    asc_nulls_last,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    explode,
    from_json,
    greatest,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    regexp_count,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tallymart.llm.corpus import (
    KEY_COLUMNS,
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    with_document_key,
    evaluate_once,
    unpack_with_text,
)
from tallymart.operators.frames import create_local_dataframe
from tallymart.operators.ordered import OrderedGroups
from tallymart.session import stash

Source = str | None
Weights = Mapping[Source, float]

# The plan has one row per source and is broadcast. Exceeding this limit raises an error instead of truncating.
MAX_SOURCES = 100_000
_SHUFFLE_ROUNDS = 48
_PLAN_SCHEMA = "source_no int, source string, source_size long, target double, quota long, epoch_blocks long"
# Columns that identify a packed document, even among duplicate rows.
_POSITION_COLUMNS = ["source_no", "offset", "size"]


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan returned by :func:`mix_sources`.

    ``spans`` has one row per document span in a slot: ``shard``, ``slot``, ``position`` within the slot,
    ``epoch``, ``source``, ``doc_id``, ``first_word`` (zero-based) and ``n_words``.
    """

    docs: DataFrame
    packed: DataFrame
    spans: DataFrame

    def usage(self) -> DataFrame:
        """Return each input row's ``size``, its source's size and ``target``, and the words ``taken`` across epochs."""
        words_taken = self.spans.groupBy(*_POSITION_COLUMNS).agg(
            F.sum("n_words").alias("taken")
        )
        usage_df = self.packed.join(words_taken, _POSITION_COLUMNS, "left").fillna(
            0, ["taken"]
        )
        return usage_df.select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        )

    def documents(self) -> DataFrame:
        """Return each input row once per epoch in which it is sampled.

        Full epochs include every text unchanged. A source's last epoch may sample only some blocks of a text, in
        which case the text contains only those words. The ``n_chars`` column, if present, is updated to match.
        """
        sampled_text = array_join(
            transform(_extract_span_texts(), lambda span: span["text"]), ""
        )
        return unpack_with_text(
            self._takes(), when(col("whole"), col("row.text")).otherwise(sampled_text)
        )

    def blocks(self) -> DataFrame:
        """Return one row per ``shard`` and ``slot``, with ``source``, ``n_words`` and ``passages`` (doc_id, text)."""
        spans = self._takes().select(
            "row.doc_id", "row.source", inline(_extract_span_texts())
        )
        sorted_passages = sort_array(collect_list(struct("position", "doc_id", "text")))
        passages = transform(
            sorted_passages, lambda passage: passage.dropFields("position")
        ).alias("passages")
        return spans.groupBy("shard", "slot", "source").agg(
            F.sum("n_words").alias("n_words"), passages
        )

    def _takes(self) -> DataFrame:
        spans = sort_array(
            collect_list(struct("first_word", "n_words", "shard", "slot", "position"))
        )
        is_full_doc = F.sum("n_words") == col("size")
        doc_spans = self.spans.groupBy(*KEY_COLUMNS, *_POSITION_COLUMNS, "epoch").agg(
            spans.alias("spans"), is_full_doc.alias("whole")
        )
        return doc_spans.join(self.docs.dropDuplicates(KEY_COLUMNS), KEY_COLUMNS)


def mix_sources(
    docs: DataFrame,
    weights: Weights | Callable[[Sequence[Source]], Weights],
    share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 1024,
    shard_blocks: int = 4096,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``share`` times the word count of ``docs``, allocated across ``source`` values by weight.

    ``weights`` is a source-to-weight mapping, or a callable that builds one from the sources in code-point order,
    nulls last. Sources without a weight are excluded. No word is sampled more than ``max_epochs`` times; a source's
    shortfall is redistributed to the others. Each source contributes its target, rounded to the nearest word. The
    result is deterministic for a given seed.

    Null is treated as a regular source. Texts that are null or have no words have size 0 and are never sampled, and
    long texts span multiple blocks. Rows with null or duplicate ids and duplicate rows are all counted. Empty input
    produces an empty mix.
    """
    if min(max_epochs, block_words, shard_blocks) < 1 or share < 0:
        raise ValueError(
            "Epochs and the sizes of blocks and shards must be positive, and the share not negative."
        )
    keyed_docs = with_document_key(docs, "source")
    word_count = (
        coalesce(regexp_count("row.text", lit(WORD_PATTERN)), lit(0))
        .cast("long")
        .alias("size")
    )
    doc_sizes = stash(
        keyed_docs.select(
            *KEY_COLUMNS,
            "row.doc_id",
            col("row.source").cast("string").alias("source"),
            word_count,
        ),
        "sizes",
    )

    source_sizes = _collect_source_sizes(doc_sizes)
    weights = weights(list(source_sizes)) if callable(weights) else weights
    targets = compute_capped_targets(
        source_sizes, weights, share * sum(source_sizes.values()), max_epochs
    )
    plan_rows, draw_counts = [], []
    for source_no, (source, source_size) in enumerate(source_sizes.items()):
        quota = round(targets[source])
        epoch_blocks = math.ceil(source_size / block_words)
        full_epochs, remaining_words = divmod(quota, max(source_size, 1))
        plan_rows.append(
            (source_no, source, source_size, targets[source], quota, epoch_blocks)
        )
        draw_counts.append(
            full_epochs * epoch_blocks + math.ceil(remaining_words / block_words)
        )
    plan = broadcast(
        create_local_dataframe(
            docs.sparkSession, plan_rows, StructType.fromDDL(_PLAN_SCHEMA)
        )
    )

    packed_docs = _assign_word_offsets(doc_sizes, plan, seed)
    slots = _assign_blocks(
        _assign_sources_to_slots(plan, draw_counts, shard_blocks, seed),
        block_words,
        seed,
    )
    return MixPlan(
        keyed_docs, packed_docs, _build_spans(packed_docs, slots, block_words)
    )


def compute_capped_targets(
    sizes: Mapping[Source, int], weights: Weights, budget: float, max_epochs: int
) -> Weights:
    """Allocate ``budget`` by weight, capping each target at ``max_epochs`` times its source's size."""
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("Weights must not be negative.")
    targets = dict.fromkeys(sizes, 0.0)
    # Process sources in the order they reach their cap, so any excess is redistributed to the remaining ones.
    active_sources = sorted(
        (source for source in sizes if weights.get(source)),
        key=lambda name: sizes[name] / weights[name],
    )
    remaining_weights = list(
        accumulate(weights[source] for source in reversed(active_sources))
    )
    for source in active_sources:
        targets[source] = min(
            budget * weights[source] / remaining_weights.pop(),
            float(max_epochs * sizes[source]),
        )
        budget -= targets[source]
    return targets


def permute(index: Column, size: Column, key: Column) -> Column:
    """Map ``index`` through a keyed pseudorandom permutation of 0 to ``size - 1``, without a lookup table.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012): each round pairs up the indices, and a hash bit
    shared by each pair decides whether they are swapped.
    """

    def swap_or_not(position: Column, round_no: Column) -> Column:
        partner = pmod(pmod(xxhash64(key, round_no), size) - position, size)
        return when(
            xxhash64(key, round_no, greatest(position, partner)) < 0, partner
        ).otherwise(position)

    return aggregate(
        sequence(lit(1), lit(_SHUFFLE_ROUNDS)), index.cast("long"), swap_or_not
    )


def _div(dividend: Column, divisor: Column | int) -> Column:
    return call_function("div", dividend, lit(divisor))


def _collect_source_sizes(doc_sizes: DataFrame) -> dict[Source, int]:
    rows = (
        doc_sizes.groupBy("source")
        .sum("size")
        .orderBy(asc_nulls_last("source"))
        .take(MAX_SOURCES + 1)
    )
    if len(rows) > MAX_SOURCES:
        raise ValueError(f"More than {MAX_SOURCES} sources; group them before mixing.")
    return dict(rows)


def _assign_word_offsets(doc_sizes: DataFrame, plan: DataFrame, seed: int) -> DataFrame:
    """Add each document's starting word ``offset`` within its source. Large sources are split across tasks."""
    sources = plan.select(
        "source_no", col("source").alias("name"), "source_size", "target"
    )
    joined = doc_sizes.join(sources, col("source").eqNullSafe(col("name"))).drop("name")
    ordered = OrderedGroups.of(
        joined.withColumn("lot", xxhash64(lit(seed), *KEY_COLUMNS)),
        ["source_no"],
        ["lot", *KEY_COLUMNS],
    )
    running_totals = ordered.with_running_total("end", col("size")).rows()
    return stash(
        running_totals.withColumn("offset", col("end") - col("size")).drop(
            "lot", "end"
        ),
        "packed-documents",
    )


def _assign_sources_to_slots(
    plan: DataFrame, draw_counts: list[int], shard_blocks: int, seed: int
) -> DataFrame:
    """Assign each ``shard`` and ``slot`` a source and a sequential ``draw`` index within that source."""
    total_slots = sum(draw_counts)
    slot_id = col("id")
    cumulative_draws = from_json(lit(str(list(accumulate(draw_counts)))), "array<long>")
    variate = permute(slot_id, lit(max(total_slots, 1)), lit(seed))
    source_no = evaluate_once(
        variate,
        lambda value: F.size(F.filter(cumulative_draws, lambda bound: bound <= value)),
    )
    slots = plan.sparkSession.range(total_slots).select(
        _div(slot_id, shard_blocks).alias("shard"),
        (slot_id % shard_blocks).alias("slot"),
        source_no.alias("source_no"),
    )
    grouped_slots = slots.groupBy("shard", "source_no").agg(
        sort_array(collect_list("slot")).alias("slots")
    )
    running_totals = (
        OrderedGroups.of(grouped_slots, ["source_no"], ["shard"])
        .with_running_total("drawn", F.size("slots"))
        .rows()
    )
    draw_offset = (col("drawn") - F.size("slots")).alias("before")
    indexed_slots = running_totals.select(
        "shard", "source_no", draw_offset, posexplode("slots").alias("nth", "slot")
    )
    return indexed_slots.withColumn("draw", col("before") + col("nth")).join(
        plan, "source_no"
    )


def _assign_blocks(slots: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Map draws to blocks. A source's partial block ends each epoch, and its final draw is truncated to the quota."""
    epoch = _div(col("draw"), col("epoch_blocks"))
    draw_in_epoch = col("draw") % col("epoch_blocks")
    full_blocks = _div(col("source_size"), block_words)
    permutation_key = xxhash64(lit(seed), "source", epoch)
    draws = slots.withColumns(
        {
            "epoch": epoch,
            "turn": draw_in_epoch,
            "full_blocks": full_blocks,
            "key": permutation_key,
        }
    )
    permuted_block = permute(col("turn"), col("full_blocks"), col("key"))
    block = when(col("turn") < col("full_blocks"), permuted_block).otherwise(
        col("turn")
    )
    remaining_quota = (
        col("quota") - col("epoch") * col("source_size") - col("turn") * block_words
    )
    capacity = least(remaining_quota, lit(block_words))
    return draws.select(
        "shard",
        "slot",
        "source_no",
        "epoch",
        block.alias("block"),
        capacity.alias("room"),
    )


def _build_spans(
    packed_docs: DataFrame, slots: DataFrame, block_words: int
) -> DataFrame:
    doc_start = col("offset")
    doc_end = col("offset") + col("size")
    blocks = explode(
        sequence(_div(doc_start, block_words), _div(doc_end - 1, block_words))
    )
    # Force a sort-merge join: slots compress so well that Spark would underestimate a large table and broadcast it.
    slots = stash(slots, "slots").hint("merge")
    joined = (
        packed_docs.where("size > 0")
        .withColumn("block", blocks)
        .join(slots, ["source_no", "block"])
    )
    block_start = col("block") * block_words
    start = greatest(doc_start, block_start)
    stop = least(doc_end, block_start + col("room"))
    spans = joined.withColumns(
        {
            "position": start - block_start,
            "first_word": start - doc_start,
            "n_words": stop - start,
        }
    )
    return spans.where("n_words > 0").drop("block", "room", "source_size", "target")


def _extract_span_texts() -> Column:
    """Add a ``text`` field to each of a document's ``spans``, containing its words and their trailing whitespace."""

    def slice_spans(words: Column) -> Column:
        def with_text(span: Column) -> Column:
            return span.withField(
                "text",
                array_join(F.slice(words, span["first_word"] + 1, span["n_words"]), ""),
            )

        return transform("spans", with_text)

    return evaluate_once(
        regexp_extract_all("row.text", lit(f"{WORD_PATTERN}{WHITESPACE_PATTERN}*"), 0),
        slice_spans,
    )
