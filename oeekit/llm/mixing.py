"""Mixing the sources of a corpus to target weights, in fixed-length blocks of words.

Every source's words form one long run, cut into blocks. A source gets as many slots as its
target needs; each slot draws one of the output shards, so that a shard's counts of the
sources are multinomial, and a pseudorandom permutation of the source's blocks names the
slot's block. A permutation is used up before it starts again, so no block is taken more than
`most` times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from oeekit.plans.scratch import materialize
from oeekit.sources.tables import read_table

WEIGHTS = (5, 2, 1)
#: Most words in a block, rows whose sizes one task adds up in order, blocks in a shard, slots made at once and by a task.
BLOCK_WORDS, RUN_ROWS, SHARD_BLOCKS, SLOT_RUN, TASK_SLOTS = 64, 5_000, 65_536, 10_000, 250_000
#: Rounds of the permutation that names each slot's block.
ROUNDS = 12

WORD = r"[^\x20\x09-\x0D]+"
SPACED_WORD = r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"


def source_targets(sized: DataFrame, most: int = 3) -> DataFrame:
    """Target words of each source of `sized` (source, size): source, source_size, target, place
    and width, the words of its blocks, fewer than BLOCK_WORDS where a source is small.

    The sources in code point order, null last, weigh 5, 2 and 1 in turn and share all words by
    weight. None gets more than `most` times its size: what is above goes to the others by
    weight, which makes a target the smaller of that bound and a common level times the weight.
    """
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    weights = F.element_at(F.array(*map(F.lit, WEIGHTS)), (F.col("place") % len(WEIGHTS) + 1).cast("int"))
    ranked = sizes.withColumn("place", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    full = ranked.withColumns({"weight": weights, "bound": most * F.col("source_size")})
    by_need = Window.orderBy(F.col("bound") / F.col("weight"), "place")
    everything = Window.partitionBy()
    before = F.sum("bound").over(by_need) - F.col("bound")
    left = F.sum("weight").over(everything) - F.sum("weight").over(by_need) + F.col("weight")
    levels = full.withColumn("level", (F.sum("source_size").over(everything) - before) / left)
    fits = F.when(F.col("level") * F.col("weight") <= F.col("bound"), F.col("level"))
    common = F.coalesce(F.max(fits).over(everything), F.lit(0.0))
    target = F.least(F.col("bound").cast("double"), common * F.col("weight"))
    width = F.greatest(F.lit(1), F.least(F.lit(BLOCK_WORDS), F.expr(f"source_size div {BLOCK_WORDS}"))).alias("width")
    return levels.select("source", "source_size", target.alias("target"), "place", width)


def mixed_words(sized: DataFrame, most: int = 3) -> DataFrame:
    """What the mix takes of each row of `sized` (row, key, source, size), row being unique.

    The rows of a source are lined up by key, a hash of what they hold, so that the mix doesn't
    depend on how they are read. Returns row, source_size, target and parts: an array of (first,
    words, times, shards), the runs of the row's words that lie in one block, how often that block
    is taken, and the output shards that take it.
    """
    targets = materialize(source_targets(sized, most), "source-targets")
    placed = sized.join(targets, sized.source.eqNullSafe(targets.source)).select(
        "row", "key", "size", "source_size", "target", "place", "width"
    )
    runs = max(1, sized.count() // RUN_ROWS)
    run = F.pmod(F.xxhash64("key"), F.lit(runs))
    inside = Window.partitionBy("place", "run").orderBy("key", "row")
    local = placed.withColumn("run", run).withColumn("within", F.sum("size").over(inside) - F.col("size"))
    totals = placed.withColumn("run", run).groupBy("place", "run").agg(F.sum("size").alias("words"))
    earlier = F.sum("words").over(Window.partitionBy("place").orderBy("run")) - F.col("words")
    starts = local.join(totals.select("place", "run", earlier.alias("before")), ["place", "run"]).withColumn(
        "start", F.col("before") + F.col("within")
    )
    pieces = starts.where("size > 0").withColumn(
        "block", F.explode(F.expr("sequence(start div width, (start + size - 1) div width)"))
    )
    first = F.greatest(F.col("block") * F.col("width"), F.col("start"))
    end = F.least((F.col("block") + 1) * F.col("width"), F.col("start") + F.col("size"))
    taken = mixture_slots(targets, most).groupBy("place", "block").agg(
        F.count(F.lit(1)).alias("times"), F.sort_array(F.collect_list("shard")).alias("shards")  # `most` of them at most
    )
    parts = (
        pieces.select("row", "place", "block", (first - F.col("start")).alias("first"), (end - first).alias("words"))
        # The slots grow with the corpus, but Spark expects them to be as few as the sources and would broadcast them.
        .join(taken.hint("merge"), ["place", "block"])
        .groupBy("row")
        .agg(F.sort_array(F.collect_list(F.struct("first", "words", "times", "shards"))).alias("parts"))
    )
    none = F.array().cast("array<struct<first: bigint, words: bigint, times: bigint, shards: array<bigint>>>")
    return placed.join(parts, "row", "left").select("row", "source_size", "target", F.coalesce("parts", none).alias("parts"))


def mixture_slots(targets: DataFrame, most: int = 3) -> DataFrame:
    """One row for each block of the mix: shard, place (of its source) and block.

    Slots go to blocks by a swap-or-not shuffle: each round pairs up the source's blocks and
    swaps a pair or not by a pseudorandom bit, which permutes any number of blocks.
    """
    blocks = F.ceil(F.col("source_size") / F.col("width"))
    wanted = F.least(most * F.col("blocks"), F.round(F.col("target") * F.col("blocks") / F.col("source_size")))
    sized = targets.where("source_size > 0").withColumn("blocks", blocks).withColumn("slots", wanted.cast("bigint"))
    total = sized.agg(F.sum("slots")).first()[0] or 0
    shards, tasks = max(1, -(-total // SHARD_BLOCKS)), max(1, -(-total // TASK_SLOTS))
    runs = sized.withColumn("shards", F.lit(shards)).where("slots > 0").withColumn(
        "run", F.explode(F.expr(f"sequence(0, (slots - 1) div {SLOT_RUN})"))
    )
    last = f"least(slots, (run + 1) * {SLOT_RUN}) - 1"
    slots = runs.repartition(tasks, "place", "run").withColumn("slot", F.explode(F.expr(f"sequence(run * {SLOT_RUN}, {last})")))
    partner = "pmod(pmod(xxhash64(place, r), blocks) - x, blocks)"
    swapped = f"if(xxhash64(place, r, greatest(x, {partner})) % 2 = 0, x, {partner})"
    block = F.expr(f"aggregate(sequence(1, {ROUNDS}), slot % blocks, (x, r) -> {swapped})")
    return slots.select(F.pmod(F.xxhash64("place", "slot"), "shards").alias("shard"), "place", block.alias("block"))


def mix_sources(docs: DataFrame, text_col: str = "text", source_col: str = "source", most: int = 3) -> DataFrame:
    """The documents that the mix consists of, with the columns of `docs`.

    A document of which all words are taken once comes out as it was. Where blocks are taken
    again, another row holds them; where some are left out, so are their words. Rows without
    words have nothing to take and are left out. Repeated rows count as documents each. However
    the rows are read, the mix is the same.
    """
    names = docs.columns
    key = F.xxhash64(*(c for c, kind in docs.dtypes if "map<" not in kind)).alias("key")
    held = materialize(docs.select(F.monotonically_increasing_id().alias("row"), key, F.struct("*").alias("doc")), "mixed-documents")
    text, source = F.col("doc")[text_col], F.col("doc")[source_col]
    size = F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")
    sized = materialize(held.select("row", "key", source.alias("source"), size.alias("size")), "document-sizes")
    plan = mixed_words(sized, most).where("size(parts) > 0").join(sized.select("row", "size"), "row")
    copies = plan.withColumn("copy", F.explode(F.expr("sequence(1, array_max(transform(parts, p -> p.times)))")))
    used = copies.withColumn("used", F.expr("filter(parts, p -> p.times >= copy)"))
    full = F.expr("aggregate(used, 0L, (n, p) -> n + p.words) = size")
    words = F.regexp_extract_all(text, F.lit(SPACED_WORD), F.lit(0))
    cut = used.select("row", "used", full.alias("whole")).join(held.drop("key").hint("merge"), "row")
    cut = cut.withColumn("words", F.when(~F.col("whole"), words))
    # The outer array binds the split text, which would be split again for each part otherwise.
    parts = "flatten(transform(used, p -> slice(split, int(p.first + 1), int(p.words))))"
    piece = F.expr(f"transform(array(words), split -> array_join({parts}, ''))[0]")
    new_text = F.when(F.col("whole"), text).otherwise(piece)
    return cut.select(*(new_text.alias(n) if n == text_col else F.col("doc")[n].alias(n) for n in names))


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the mix of all sources takes, and which output shards take them."""
    docs = read_table(spark, tables_dir, "documents")
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint")
    row, key = F.monotonically_increasing_id().alias("row"), F.xxhash64("doc_id", "source", "text").alias("key")
    sized = materialize(docs.select(row, key, "doc_id", "source", size.alias("size")), "document-sizes")
    taken = F.expr("aggregate(parts, 0L, (n, p) -> n + p.words * p.times)")
    shards = F.expr("array_sort(array_distinct(flatten(transform(parts, p -> p.shards))))")
    return sized.join(mixed_words(sized), "row").select(
        "doc_id", "size", "source_size", "target", taken.alias("taken"), shards.alias("shards")
    )
