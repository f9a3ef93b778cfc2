"""Mix sources to target weights and assign the mixture to shards with a multivariate hypergeometric tree.

Each source is read in a fixed pseudo-random order for as many epochs as its target requires, and that stream is split
into blocks. The tree divides the sources' block quotas among the shards, each shard takes a disjoint range of every
source's permuted blocks, and rows are shuffled within each shard. Text is only joined in when the plan is applied.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from ackledger.llm.columns import (
    let,
    int_div,
    row_fingerprint,
    unique_column_name,
    word_count,
)
from ackledger.llm.feistel import permute_index, seeded_round_function
from ackledger.llm.numbering import with_prefix_sums
from ackledger.operators.ordered import (
    Scan,
    group_min,
    group_sum,
    order_within,
    running_count,
    running_sum,
)
from ackledger.storage.scratch import stage

# Maps a source's name and index to its weight. Indices are zero-based, in code-point order with nulls last.
Weighting = Callable[[Column, Column], Column]

_MIN_SHARDS = 16
_WORDS_PER_SHARD = 8_000_000


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Return a weighting that looks up each source's weight by name."""
    return lambda source, _: coalesce(
        *[
            when(source.eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ],
        lit(float(default)),
    )


def round_robin_weights(pattern: Sequence[float]) -> Weighting:
    """Return a weighting that assigns the weights in ``pattern`` to sources in round-robin order."""
    return lambda _, source_no: array(*map(lit, pattern))[
        (source_no % len(pattern)).cast("int")
    ]


@dataclass(frozen=True)
class MixturePlan:
    """Sampling plan for a mixture, without the document text.

    ``sources``: ``source_no``, ``source`` and ``documents``, plus ``source_size`` and ``target`` in words.
    ``documents``: each input row's ``doc_id``, ``size`` and ``fingerprint``, keyed by ``source_no`` and ``row_no``.
    ``draws``: one row per document draw, with its key, ``size``, ``epoch``, ``shard`` and ``shuffle_key``.
    """

    sources: DataFrame
    documents: DataFrame
    draws: DataFrame
    shards: int


def plan_mixture(
    docs: DataFrame,
    weighting: Weighting,
    share: float = 1.0,
    max_epochs: int = 3,
    shards: int | None = None,
    block_rows: int = 8,
    seed: int = 0,
) -> MixturePlan:
    """Plan a mixture of ``share`` times the word count of ``docs``, which needs ``doc_id``, ``text`` and ``source``.

    Each target is capped at ``max_epochs`` times the source size, and the excess is redistributed to the other sources
    by weight. Documents are never split, so a source misses its target by at most half a document. By default, each
    shard holds about eight million words.

    Null is treated as its own source, and sources without a positive weight contribute no rows. Null and empty texts
    have size 0 and are sampled at their source's rate. IDs may be null or duplicated, and rows are not deduplicated.
    Empty input produces an empty plan.
    """
    if (
        share < 0
        or max_epochs < 1
        or block_rows < 1
        or (shards is not None and shards < 1)
    ):
        raise ValueError(
            "share must not be negative, and max_epochs, shards and block_rows must be positive"
        )
    size = word_count("text").alias("size")
    doc_sizes = stage(
        docs.select(
            "doc_id", "source", size, row_fingerprint(docs).alias("fingerprint")
        )
    )
    totals = stage(
        doc_sizes.groupBy("source").agg(
            count("*").alias("documents"), F.sum("size").alias("source_size")
        )
    )
    sources = stage(_with_targets(totals, weighting, share, max_epochs))
    if shards is None:
        shards = max(
            _MIN_SHARDS,
            int((sources.agg(F.sum("target")).first()[0] or 0) / _WORDS_PER_SHARD),
        )

    source_ids = sources.select(col("source").alias("name"), "source_no")
    doc_sizes = doc_sizes.join(
        source_ids, col("source").eqNullSafe(col("name"))
    ).withColumn("seed", lit(seed))
    sum_exprs = {"row_no": lit(1), "words_before": col("size")}
    numbered = with_prefix_sums(
        doc_sizes,
        row_fingerprint(doc_sizes, ["seed", "fingerprint"]),
        sum_exprs,
        ["source_no"],
    )
    documents = stage(numbered.drop("source", "name", "seed"))

    doc_epochs = stage(_explode_epochs(documents, sources, max_epochs, block_rows))
    blocks = doc_epochs.where("opens_block").select("source_no", "block")
    draws = doc_epochs.join(
        assign_blocks_to_shards(blocks, shards, seed), ["source_no", "block"]
    ).drop("opens_block")
    shuffle_key = xxhash64(lit(seed), "source_no", "row_no", "epoch")
    return MixturePlan(
        sources, documents, draws.withColumn("shuffle_key", shuffle_key), shards
    )


def apply_mixture(docs: DataFrame, plan: MixturePlan) -> DataFrame:
    """Apply ``plan`` to the rows it was built from, returning one row per draw and one shuffled partition per shard.

    Adds ``shard`` and ``epoch``, replacing any existing columns with those names.
    """
    key_col = unique_column_name(docs, "fingerprint")
    draw_col = unique_column_name(docs, "draw")
    draws = plan.draws.select(
        col("fingerprint").alias(key_col),
        struct("shard", "epoch", "shuffle_key").alias(draw_col),
    )
    sampled = (
        docs.withColumn(key_col, row_fingerprint(docs))
        .dropDuplicates([key_col])
        .join(draws, key_col)
    )
    sharded = sampled.withColumns(
        {name: col(draw_col)[name] for name in ("shard", "epoch")}
    )
    return (
        sharded.repartitionById(plan.shards, "shard")
        .sortWithinPartitions(col(draw_col)["shuffle_key"])
        .drop(key_col, draw_col)
    )


def assign_blocks_to_shards(blocks: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` to rows of ``source_no`` and ``block``. Block numbers must be consecutive from 0 per source.

    Each block is assigned to exactly one shard, and block counts differ by at most one between shards.
    """
    counts = stage(blocks.groupBy("source_no").agg(count("*").alias("quota")))
    quotas = _scan_sources(
        counts,
        ["source_no"],
        through=running_sum(col("quota")),
        total=group_sum(col("quota")),
    )
    blocks = blocks.join(quotas, "source_no")

    global_index = col("through") - col("quota") + col("block")
    leaves = blocks.select(
        "source_no", _find_leaf(global_index, col("total"), shards, seed).alias("shard")
    )
    shard_quotas = leaves.groupBy("source_no", "shard").agg(count("*").alias("quota"))

    ranges = shard_quotas.withColumn(
        "end", F.sum("quota").over(Window.partitionBy("source_no").orderBy("shard"))
    )
    slots = sequence(col("end") - col("quota"), col("end") - 1)
    shard_slots = ranges.repartition("source_no", "shard").select(
        "source_no", "shard", explode(slots).alias("turn")
    )
    slot = permute_index(
        col("block"),
        col("quota"),
        seeded_round_function("blocks", seed, col("source_no")),
    )
    return (
        blocks.select("source_no", "block", slot.alias("turn"))
        .join(shard_slots, ["source_no", "turn"])
        .drop("turn")
    )


def _find_leaf(
    global_index: Column, total_blocks: Column, shards: int, seed: int
) -> Column:
    """Return the shard (leaf of the splitting tree) that receives one unit of a source's quota.

    Each node covers a range of shards and holds one quota unit per block, labelled by source. It permutes the units
    and sends the left half of its shards exactly their capacity. This is sampling without replacement, so the
    per-source counts on the left are multivariate hypergeometric. Each unit's path is computed independently, so no
    task has to materialise a node's units.
    """

    def shard_offset(shard: Column) -> Column:
        return shard * int_div(total_blocks, shards) + least(
            shard, total_blocks % shards
        )

    def make_node(start: Column, end: Column, index: Column) -> Column:
        return struct(
            start.cast("long").alias("first"),
            end.cast("long").alias("end"),
            index.alias("index"),
        )

    def descend(node: Column, _: Column) -> Column:
        start, end = node["first"], node["end"]
        mid = int_div(start + end, 2)
        left_size = shard_offset(mid) - shard_offset(start)
        permuted = permute_index(
            node["index"],
            shard_offset(end) - shard_offset(start),
            seeded_round_function("urn", seed, start, end),
        )
        return let(
            permuted,
            lambda i: when(i < left_size, make_node(start, mid, i)).otherwise(
                make_node(mid, end, i - left_size)
            ),
        )

    levels = array_repeat(lit(0), (shards - 1).bit_length())
    return aggregate(levels, make_node(lit(0), lit(shards), global_index), descend)[
        "first"
    ].cast("int")


def _with_targets(
    totals: DataFrame, weighting: Weighting, share: float, max_epochs: int
) -> DataFrame:
    """Allocate the word budget to sources by weight, up to each source's cap (water-filling).

    Sources saturate in order of cap / weight. Capping any prefix of that order and allocating the remainder by weight
    gives a lower bound on the true rate of words per unit weight. The correct prefix attains it, so the true rate is
    the maximum over all prefixes.
    """
    flagged = totals.withColumn("unnamed", col("source").isNull())
    numbered = _scan_sources(flagged, ["unnamed", "source"], source_no=running_count())
    numbered = numbered.withColumn("source_no", col("source_no") - 1)
    weighted = numbered.withColumn(
        "weight", greatest(weighting(col("source"), col("source_no")), lit(0.0))
    )
    weight = col("weight")
    cap = when(weight > 0, col("source_size") * max_epochs).otherwise(0)
    cumulative = _scan_sources(
        weighted.withColumn("last_to_fill", -try_divide(cap, weight)),
        ["last_to_fill", "source_no"],
        open_weight=running_sum(weight),
        open_caps=running_sum(cap),
        all_caps=group_sum(cap),
        all_words=group_sum(col("source_size")),
    )
    remaining_words = col("all_words") * float(share) - (
        col("all_caps") - col("open_caps")
    )
    rates = cumulative.withColumn(
        "rate", try_divide(remaining_words, col("open_weight"))
    )
    with_max_rate = _scan_sources(
        rates, ["source_no"], negated_rate=group_min(-col("rate"))
    )
    target = least(cap.cast("double"), F.abs("negated_rate") * weight)
    return with_max_rate.select(
        "source_no", "source", "documents", "source_size", target.alias("target")
    )


def _scan_sources(
    sources: DataFrame, order_cols: Sequence[str], **scans: Scan
) -> DataFrame:
    return (
        order_within(sources.withColumn("corpus", lit(0)), ["corpus"], order_cols)
        .scan(**scans)
        .rows.drop("corpus")
    )


def _explode_epochs(
    documents: DataFrame, sources: DataFrame, max_epochs: int, block_rows: int
) -> DataFrame:
    """Return one row, with its block, for each epoch in which a document's midpoint is below its source's target."""
    epochs = documents.join(sources, "source_no").withColumn(
        "epoch", explode(lit(list(range(max_epochs))))
    )
    midpoint = col("epoch") * col("source_size") + col("words_before") + col("size") / 2
    position = col("epoch") * col("documents") + col("row_no")
    block_cols = [
        int_div(position, block_rows).alias("block"),
        (position % block_rows == 0).alias("opens_block"),
    ]
    return epochs.where(midpoint < col("target")).select(
        "source_no", "row_no", "fingerprint", "size", "epoch", *block_cols
    )
