"""Split a corpus into even shards that keep linked documents together.

Balanced label propagation: documents start in shards drawn by hash, and in every
round the members of a link group move to the shard where most of the group already
lies, as far as that shard's quota allows. Documents without links then fill the
shards up, so that row counts differ by one at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabloom.llm.common import running_index, spread, written


#: Rows up to which a group has one place in its shard's order.
TOGETHER = 10_000


def propagate(members: DataFrame, shards: int, quota: float, rounds: int = 8) -> DataFrame:
    """Shards of linked documents: (part, born, shard).

    ``members`` has (part, born, n): of the link group ``part``, ``n`` documents were
    born in shard ``born``. They move together. A shard takes in what its quota leaves
    free; if more want to come, a part comes with the matching chance. The rounds end
    when no group is spread over several shards, or after ``rounds``.
    """
    state = written(members.withColumn("shard", F.col("born")), "labels")
    for turn in range(rounds):
        held = state.groupBy("part", "shard").agg(F.sum("n").alias("n"))
        best = (held.groupBy("part").agg(F.max_by("shard", F.struct("n", F.xxhash64("part", "shard", F.lit(turn)))).alias("to"),
                                         F.count("*").alias("pieces"))
                .select(F.col("part").alias("of"), "to", "pieces"))
        wish = state.join(best, F.col("part") == F.col("of")).drop("of")
        # One row per shard.
        free = (wish.groupBy("to").agg(
            F.sum(F.when(F.col("shard") == F.col("to"), F.col("n")).otherwise(0)).alias("stay"),
            F.sum(F.when(F.col("shard") != F.col("to"), F.col("n")).otherwise(0)).alias("come"))
            .select(F.col("to").alias("into"), ((quota - F.col("stay")) / F.greatest("come", F.lit(1))).alias("chance")))
        moves = F.pmod(F.xxhash64("part", F.lit(-1 - turn)), F.lit(1_000_003)) / 1_000_003 < F.col("chance")
        moved = written(wish.join(F.broadcast(free), F.col("to") == F.col("into"))
                        .select("part", "born", "n", F.when(moves, F.col("to")).otherwise(F.col("shard")).alias("shard"),
                                (F.col("pieces") > 1).alias("open")), "labels")
        state = moved.drop("open")
        if moved.where("open").isEmpty():
            break
    return state.select("part", "born", "shard")


def balanced_shards(rows: DataFrame, shards: int, rounds: int = 8) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard) to ``rows``.

    ``rows`` has a long ``link``: rows of equal ``link`` are linked; null links nothing.
    A group larger than half a shard is treated as several groups, as it cannot stay
    whole. Shards differ by one row at most. Repeated rows are placed one by one; an
    empty table gives an empty table. Column names that begin with ``_`` are reserved.
    """
    rows = written(rows.withColumn("_draw", spread(*rows.columns)).withColumn("_row", F.monotonically_increasing_id())
                   .withColumn("_draw", spread("_draw", "_row")), "rows")
    total = rows.count()
    quota = total / shards
    groups = (rows.where("link is not null").groupBy("link").agg(F.count("*").alias("_size")).where("_size > 1")
              .select(F.col("link").alias("_link"), F.ceil(F.col("_size") / max(1.0, quota / 2)).alias("_parts"),
                      (F.col("_size") <= TOGETHER).alias("_small")))
    marked = written(rows.join(groups, F.col("link") == F.col("_link"), "left")
                     .withColumn("_part", F.when(F.col("_parts").isNotNull(),
                                                 F.xxhash64("link", F.col("_draw") % F.col("_parts"))))
                     .withColumn("_born", (F.shiftright("_draw", 20) % shards).cast("int"))
                     .drop("_link", "_parts"), "marked")
    members = (marked.where("_part is not null").groupBy(F.col("_part").alias("part"), F.col("_born").alias("born"))
               .agg(F.count("*").alias("n")))
    # A little more than the quota may gather here, as what is over is dealt out evenly below.
    labels = propagate(members, shards, quota * 1.05, rounds)
    # Linked rows come first in the order of their shard, so rows without links overflow before them.
    # Small groups are in one place there and overflow as a whole.
    order = (F.when(F.col("_part").isNull(), F.shiftright("_draw", 1) + F.lit(2**62))
             .otherwise(F.shiftright(F.when(F.col("_small"), spread("_part")).otherwise(F.col("_draw")), 1)))
    wished = written(marked.join(labels, (F.col("_part") == F.col("part")) & (F.col("_born") == F.col("born")), "left")
                     .withColumn("_wish", F.coalesce("shard", "_born"))
                     .withColumn("_order", order)
                     .drop("part", "born", "shard", "_part", "_born", "_draw", "_row", "_small"), "wished")
    # One row per shard: its even size, the rows over it and the places left in it.
    every = rows.sparkSession.range(shards).select(F.col("id").cast("int").alias("_shard"))
    before = Window.orderBy("_shard").rowsBetween(Window.unboundedPreceding, -1)
    plan = (every.join(wished.groupBy("_wish").agg(F.count("*").alias("_n")), F.col("_shard") == F.col("_wish"), "left")
            .select("_shard", F.coalesce("_n", F.lit(0)).alias("_n"),
                    (F.lit(total // shards) + (F.col("_shard") < total % shards).cast("int")).alias("_even"))
            .withColumn("_over_before", F.coalesce(F.sum(F.greatest(F.col("_n") - F.col("_even"), F.lit(0))).over(before), F.lit(0)))
            .withColumn("_free_before", F.coalesce(F.sum(F.greatest(F.col("_even") - F.col("_n"), F.lit(0))).over(before), F.lit(0))))
    home = plan.select(F.col("_shard").alias("_home"), "_even", "_over_before")
    room = plan.where("_n < _even").select(F.col("_shard").alias("_room"), F.col("_n").alias("_filled"),
                                           F.col("_free_before").alias("_from"),
                                           (F.col("_free_before") + F.col("_even") - F.col("_n")).alias("_to"))
    spare = F.when(F.col("position") >= F.col("_even"), F.col("_over_before") + F.col("position") - F.col("_even"))
    return (running_index(wished, "_wish", "_order")
            .join(F.broadcast(home), F.col("_wish") == F.col("_home")).withColumn("_spare", spare)
            .join(F.broadcast(room), (F.col("_spare") >= F.col("_from")) & (F.col("_spare") < F.col("_to")), "left")
            .withColumn("shard", F.coalesce("_room", "_wish"))
            .withColumn("slot", F.when(F.col("_room").isNotNull(), F.col("_filled") + F.col("_spare") - F.col("_from"))
                        .otherwise(F.col("position")))
            .drop("_wish", "_order", "position", "_home", "_even", "_over_before", "_spare",
                  "_room", "_filled", "_from", "_to"))


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 24 shards of even row counts, with equal texts kept together."""
    text = F.col("text")
    docs = spark.read.parquet(f"{root}/documents.parquet").select(
        "doc_id", (F.coalesce(F.octet_length(text), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
        F.xxhash64(F.coalesce(text, F.lit(""))).alias("link"))
    return (balanced_shards(docs, 24)
            .select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))
