"""Even shards from a consistent-hash ring with bounded loads.

Every shard owns many points (virtual nodes) on a ring. A row goes to the next
point clockwise from the hash of its key, as long as that point has room; the
rest continue clockwise to the next points with room. Rooms are in proportion to
the arcs before the points and add up to each shard's limit, so nearly all rows
stay where plain consistent hashing puts them, and no shard exceeds its limit.
One more shard therefore moves few rows, yet the balance is exact.

Everything that runs over ring points is a running sum over a table whose size
depends on the ring alone. Rows are numbered within their arc, in parts of
bounded size, and shuffled once, without their texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from exprlab.session import new_run_folder

SHARDS = 40
VIRTUAL_NODES = 128
# The ring is cut into this many places, which bounds the table of arcs.
PLACES = 1 << 16
PART_ROWS = 1_000_000


def ring_arcs(spark: SparkSession, shards: int, virtual_nodes: int = VIRTUAL_NODES) -> DataFrame:
    """One row per place of the ring: place, arc and the shard that owns the arc.

    An arc is named by the place of the point that ends it. Of points on one
    place, the lowest shard's counts, so a new shard takes none over.
    """
    if shards * virtual_nodes > PLACES // 4:
        raise ValueError(f"{shards} shards of {virtual_nodes} points are too many for {PLACES} places")
    points = (spark.range(shards * virtual_nodes)
              .select((F.col("id") % shards).cast("int").alias("shard"), (F.col("id") / shards).cast("int").alias("copy"))
              .select(F.pmod(F.xxhash64(F.lit("point"), "shard", "copy"), F.lit(PLACES)).alias("place"), "shard")
              .groupBy("place").agg(F.min("shard").alias("shard")))
    places = spark.range(PLACES).withColumnRenamed("id", "place").join(points, "place", "left")
    point = F.when(F.col("shard").isNotNull(), F.struct(F.col("place").alias("arc"), "shard"))
    onward = Window.orderBy(F.desc("place")).rowsBetween(Window.unboundedPreceding, 0)
    everything = Window.orderBy(F.desc("place")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # Past the last point the ring begins again.
    owner = F.coalesce(F.last(point, ignorenulls=True).over(onward), F.last(point, ignorenulls=True).over(everything))
    return places.select("place", owner.alias("owner")).select("place", "owner.arc", "owner.shard")


def arc_segments(arcs: DataFrame, loads: DataFrame, rows: int, shards: int, slack: float = 0.0) -> DataFrame:
    """Where the rows of each arc go: arc, from, to, target, slot.

    Rows numbered ``from`` up to ``to`` (exclusive) within the arc belong to shard
    ``target``, the first of them at ``slot``. ``loads`` has the rows n of each arc.
    """
    limit = (F.lit(rows) / shards * (1 + slack)).cast("long") + (F.col("shard") < rows % shards).cast("long")
    own = Window.partitionBy("shard")
    line = own.orderBy("arc").rowsBetween(Window.unboundedPreceding, 0)
    sizes = arcs.groupBy("arc", "shard").agg(F.count("*").alias("width")).join(loads, "arc", "left")
    # Each point's share of the limit, rounded so that the shares add up to it.
    shares = sizes.select(
        "arc", "shard", F.coalesce("n", F.lit(0)).alias("n"), limit.alias("limit"), "width",
        F.sum("width").over(line).alias("upto"), F.sum("width").over(own).alias("whole"))
    room = F.expr("limit * upto div whole - limit * (upto - width) div whole")
    nodes = shares.withColumn("room", room).withColumn("home", F.least("n", "room"))

    # Begin after the point where the running surplus is lowest: nothing is carried over it.
    running = Window.orderBy("arc").rowsBetween(Window.unboundedPreceding, 0)
    everything = Window.orderBy("arc").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    turned = (nodes.withColumn("surplus", F.sum(F.col("n") - F.col("room")).over(running))
              .withColumn("start", F.min(F.struct("surplus", "arc")).over(everything)["arc"])
              .withColumn("turn", F.pmod(F.col("arc") - F.col("start") - 1, F.lit(PLACES))))
    running = Window.orderBy("turn").rowsBetween(Window.unboundedPreceding, 0)
    surplus = F.sum(F.col("n") - F.col("room")).over(running)
    carried = (turned.withColumn("surplus", surplus)
               .withColumn("carried", F.col("surplus") - F.least(F.lit(0), F.min("surplus").over(running)))
               .withColumn("sent", F.sum(F.col("n") - F.col("home")).over(running))
               .withColumn("taken", F.col("sent") - F.col("carried")))

    # Rows sent on queue up in ring order. Sources and targets cut the queue into pieces.
    previous = Window.orderBy("turn")
    sources = carried.select(
        F.coalesce(F.lag("sent").over(previous), F.lit(0)).alias("at"), F.col("sent").alias("end"),
        F.struct("arc", "home", F.coalesce(F.lag("sent").over(previous), F.lit(0)).alias("at")).alias("source"),
        F.lit(None).cast("int").alias("target"))
    targets = carried.select(
        F.coalesce(F.lag("taken").over(previous), F.lit(0)).alias("at"), F.col("taken").alias("end"),
        F.lit(None).cast("struct<arc:bigint,home:bigint,at:bigint>").alias("source"), F.col("shard").alias("target"))
    cuts = sources.unionByName(targets).where("at < end")
    before = Window.orderBy("at").rangeBetween(Window.unboundedPreceding, 0)
    after = Window.orderBy("at")
    pieces = (cuts.groupBy("at").agg(F.max("source").alias("source"), F.max("target").alias("target"), F.max("end").alias("end"))
              .select("at", F.coalesce(F.lead("at").over(after), F.max("end").over(before)).alias("end"),
                      F.last("source", ignorenulls=True).over(before).alias("source"),
                      F.last("target", ignorenulls=True).over(before).alias("target")))
    first = F.col("source.home") + F.col("at") - F.col("source.at")
    moved = pieces.select(F.col("source.arc").alias("arc"), first.alias("from"),
                          (first + F.col("end") - F.col("at")).alias("to"), "target")
    stayed = nodes.where("home > 0").select("arc", F.lit(0).cast("long").alias("from"), F.col("home").alias("to"),
                                            F.col("shard").alias("target"))
    filled = Window.partitionBy("target").orderBy("arc", "from").rowsBetween(Window.unboundedPreceding, -1)
    return stayed.unionByName(moved).withColumn(
        "slot", F.coalesce(F.sum(F.col("to") - F.col("from")).over(filled), F.lit(0)))


def deal_rows(rows: DataFrame, key: list[str], shards: int = SHARDS, virtual_nodes: int = VIRTUAL_NODES,
              slack: float = 0.0) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (gapless from 0 within the shard) to every row.

    Without ``slack`` the shards' row counts differ by one at most; a slack of 0.1
    lets a shard exceed the mean by a tenth, and fewer rows move on. Rows of equal
    or null keys start at one place of the ring and are dealt on from there like
    all others. An empty table gives an empty result. The rows are written first
    (pass only the columns to keep), so that each keeps its number. Columns named
    shard or slot are replaced; other columns may have any name.
    """
    spark = rows.sparkSession
    names = [c for c in rows.columns if c not in ("shard", "slot")]
    path = new_run_folder(spark, "shards", "rows")
    (rows.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("row"),
                 F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in key]), F.lit(PLACES)).alias("place"),
                 F.monotonically_increasing_id().alias("id")).write.parquet(path))
    placed = spark.read.parquet(path)
    total = placed.count()
    arcs = ring_arcs(spark, shards, virtual_nodes)
    # A hot key fills one arc: its rows are numbered in parts, by the task that wrote them.
    parts = 1 + total // PART_ROWS
    on_arc = (placed.join(F.broadcast(arcs.select("place", "arc")), "place")
              .withColumn("part", F.pmod(F.xxhash64(F.shiftright("id", 33), F.shiftright("id", 16)), F.lit(parts))))
    counts = on_arc.groupBy("arc", "part").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("arc").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("arc", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    segments = arc_segments(arcs, counts.groupBy("arc").agg(F.sum("n").alias("n")), total, shards, slack)
    number = F.row_number().over(Window.partitionBy("arc", "part").orderBy("id")) - 1
    numbered = (on_arc.withColumn("number", number).join(offsets, ["arc", "part"])
                .withColumn("number", F.col("number") + F.col("offset")))
    within = (F.col("number") >= F.col("from")) & (F.col("number") < F.col("to"))
    return (numbered.join(F.broadcast(segments.withColumnRenamed("arc", "of")), (F.col("arc") == F.col("of")) & within)
            .select("row.*", F.col("target").alias("shard"),
                    (F.col("slot") + F.col("number") - F.col("from")).alias("slot")))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal all documents over forty shards of equal row counts, by their doc_id."""
    text = F.coalesce(F.encode(F.col("text"), "UTF-8"), F.lit(b""))
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return deal_rows(docs, ["doc_id"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
