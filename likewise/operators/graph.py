"""The like graph: edges, triangles, hubs, reciprocity, rank and communities.

An *edge* is a distinct ``(user_id, target_id)`` with at least one like,
both ids non-empty and different.  Everything here is joins, aggregations and
windows over edge DataFrames; iterative jobs cut their lineage with
``checkpoint()`` into the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def like_edges(swipes: DataFrame) -> DataFrame:
    """Distinct directed like edges ``src -> dst`` (non-empty, non-self ids)."""
    return (swipes.where(F.col("is_like")
                         & (F.coalesce(F.length("user_id"), F.lit(0)) > 0)
                         & (F.coalesce(F.length("target_id"), F.lit(0)) > 0)
                         & (F.col("user_id") != F.col("target_id")))
            .select(F.col("user_id").alias("src"), F.col("target_id").alias("dst"))
            .distinct())


def _pairs_with_directions(edges: DataFrame) -> DataFrame:
    """Undirected edges ``(lo, hi)`` with flags ``fwd`` (lo->hi) and ``bwd`` (hi->lo)."""
    lo = F.least("src", "dst")
    hi = F.greatest("src", "dst")
    return (edges.select(lo.alias("lo"), hi.alias("hi"),
                         (F.col("src") == lo).alias("_f"))
            .groupBy("lo", "hi")
            .agg(F.max(F.col("_f").cast("int")).cast("boolean").alias("fwd"),
                 F.max((~F.col("_f")).cast("int")).cast("boolean").alias("bwd")))


def like_triangles(edges: DataFrame) -> DataFrame:
    """Directed like cycles ``a -> b -> c -> a``, written from the smallest id ``a``.

    Triangles are listed on the undirected graph with degree ordering: each
    undirected edge points from its lower-ranked end to its higher-ranked end
    (rank = degree, then id), and wedges are formed only at a triangle's
    lowest-ranked vertex.  A vertex keeps at most about sqrt(2m) higher-ranked
    neighbours, so a hub never fans out into all pairs of its neighbours.
    Each undirected triangle is then checked for the two directed cycles;
    ``no_return`` is true when none of the cycle's reverse edges exists.
    """
    pairs = _pairs_with_directions(edges).checkpoint()  # read by the degrees, the wedges and the closing join
    ends = pairs.select(F.col("lo").alias("v")).unionAll(pairs.select(F.col("hi").alias("v")))
    degree = ends.groupBy("v").agg(F.count("*").alias("deg"))
    ranked = (pairs
              .join(degree.select(F.col("v").alias("lo"), F.col("deg").alias("dlo")), "lo")
              .join(degree.select(F.col("v").alias("hi"), F.col("deg").alias("dhi")), "hi"))
    lo_first = F.col("dlo") <= F.col("dhi")  # equal degrees: the smaller id ranks lower
    # Oriented edge low -> high with both direction flags and the far end's rank.
    oriented = ranked.select(
        F.when(lo_first, F.col("lo")).otherwise(F.col("hi")).alias("v"),
        F.when(lo_first, F.col("hi")).otherwise(F.col("lo")).alias("x"),
        F.when(lo_first, F.col("dhi")).otherwise(F.col("dlo")).alias("dx"),
        # out_: v -> x exists; in_: x -> v exists
        F.when(lo_first, F.col("fwd")).otherwise(F.col("bwd")).alias("out_"),
        F.when(lo_first, F.col("bwd")).otherwise(F.col("fwd")).alias("in_"),
    )
    left = oriented.select("v", F.col("x").alias("u"), F.col("dx").alias("du"),
                           F.col("out_").alias("vu"), F.col("in_").alias("uv"))
    right = oriented.select("v", F.col("x").alias("w"), F.col("dx").alias("dw"),
                            F.col("out_").alias("vw"), F.col("in_").alias("wv"))
    u_first = (F.col("du") < F.col("dw")) | ((F.col("du") == F.col("dw")) & (F.col("u") < F.col("w")))
    wedges = left.join(right, "v").where(u_first)
    closing = pairs.select(F.col("lo").alias("_lo"), F.col("hi").alias("_hi"),
                           F.col("fwd").alias("_fwd"), F.col("bwd").alias("_bwd"))
    tri = wedges.join(closing, (F.least("u", "w") == F.col("_lo")) & (F.greatest("u", "w") == F.col("_hi")))
    u_is_lo = F.col("u") == F.col("_lo")
    uw = F.when(u_is_lo, F.col("_fwd")).otherwise(F.col("_bwd"))
    wu = F.when(u_is_lo, F.col("_bwd")).otherwise(F.col("_fwd"))
    tri = tri.select("v", "u", "w", "vu", "uv", "vw", "wv", uw.alias("uw"), wu.alias("wu"))
    # Cycle 1: v -> u -> w -> v.  Cycle 2: v -> w -> u -> v.
    one = F.col("vu") & F.col("uw") & F.col("wv")
    two = F.col("vw") & F.col("wu") & F.col("uv")
    both = F.array(
        F.when(one, F.struct(F.array("v", "u", "w").alias("cyc"), (~(F.col("uv") | F.col("wu") | F.col("vw"))).alias("no_return"))),
        F.when(two, F.struct(F.array("v", "w", "u").alias("cyc"), (~(F.col("wv") | F.col("uw") | F.col("vu"))).alias("no_return"))))
    cycles = tri.where(one | two).select(F.inline(F.array_compact(both)))
    x0, x1, x2 = F.col("cyc")[0], F.col("cyc")[1], F.col("cyc")[2]
    smallest = F.least(x0, x1, x2)
    return cycles.select(
        smallest.alias("a"),
        F.when(smallest == x0, x1).when(smallest == x1, x2).otherwise(x0).alias("b"),
        F.when(smallest == x0, x2).when(smallest == x1, x0).otherwise(x1).alias("c"),
        "no_return",
    )


def hot_targets(edges: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` targets with most distinct admirers, ties by id; ranked from 1.

    The per-target count is a partial aggregate, and ``orderBy().limit(k)``
    is a top-k that keeps only ``k`` rows per task.
    """
    counts = edges.groupBy(F.col("dst").alias("target_id")).agg(F.count("*").alias("admirers"))
    top = counts.orderBy(F.desc("admirers"), F.asc("target_id")).limit(k)
    w = Window.orderBy(F.desc("admirers"), F.asc("target_id"))
    return top.select(F.row_number().over(w).alias("rank"), "target_id", "admirers")


def reciprocity_by_user(edges: DataFrame) -> DataFrame:
    """Per liker: edges, edges whose reverse exists, and their ratio.

    Both directions of a pair meet in one group of at most two rows keyed by
    the unordered pair, so no join is needed to find the reverse edge.
    """
    pair = Window.partitionBy(F.least("src", "dst"), F.greatest("src", "dst"))
    flagged = edges.withColumn("_back", (F.count("*").over(pair) == 2).cast("int"))
    return (flagged.groupBy(F.col("src").alias("user_id"))
            .agg(F.count("*").alias("liked"), F.sum("_back").cast("long").alias("liked_back"))
            .withColumn("ratio", F.col("liked_back") / F.col("liked")))


def mutual_pairs(edges: DataFrame) -> DataFrame:
    """Unordered pairs ``(user_lo, user_hi)`` with edges in both directions."""
    return (edges.groupBy(F.least("src", "dst").alias("user_lo"),
                          F.greatest("src", "dst").alias("user_hi"))
            .agg(F.count("*").alias("_n")).where(F.col("_n") == 2).drop("_n"))


def reconcile_matches(edges: DataFrame, matches: DataFrame) -> DataFrame:
    """Each mutual pair with its number of matches in either direction (0 if none)."""
    counts = (matches.groupBy(F.least("user_a_id", "user_b_id").alias("user_lo"),
                              F.greatest("user_a_id", "user_b_id").alias("user_hi"))
              .agg(F.count("*").alias("matches")))
    return (mutual_pairs(edges).join(counts, ["user_lo", "user_hi"], "left")
            .select("user_lo", "user_hi",
                    F.coalesce(F.col("matches"), F.lit(0)).cast("long").alias("matches")))


def rematched_pairs(matches: DataFrame) -> DataFrame:
    """Unordered pairs with two or more matches, with first and last match time."""
    return (matches.groupBy(F.least("user_a_id", "user_b_id").alias("user_lo"),
                            F.greatest("user_a_id", "user_b_id").alias("user_hi"))
            .agg(F.count("*").alias("matches"),
                 F.min("match_ts").alias("first_match_ts"),
                 F.max("match_ts").alias("last_match_ts"))
            .where(F.col("matches") >= 2))


def like_rank(edges: DataFrame, iterations: int = 20, damping: float = 0.85) -> DataFrame:
    """PageRank over the like graph; ranks sum to 1.

    Each iteration joins ranks to edges on the source, sums shares per
    target (a partial aggregate, so a popular target is pre-summed in every
    task) and spreads the rank of members without likes evenly.  Ranks are
    checkpointed every iteration so the plan stays one iteration long.  Edges
    are dealt out by source once and stay there, so an iteration moves only
    ranks and sums.
    """
    spark = edges.sparkSession
    edges = edges.checkpoint()  # read for the vertices, the counts and the links
    outdeg = edges.groupBy(F.col("src").alias("id")).agg(F.count("*").alias("outdeg"))
    vertices = (edges.select(F.col("src").alias("id"))
                .unionAll(edges.select(F.col("dst").alias("id"))).distinct()
                .join(outdeg, "id", "left")
                .select("id", F.coalesce(F.col("outdeg"), F.lit(0)).alias("outdeg"))
                .checkpoint())
    n = vertices.count()
    if n == 0:
        return spark.createDataFrame([], "user_id string, rank double")
    links = edges.join(outdeg.where(F.col("outdeg") > 0).select(F.col("id").alias("src"), "outdeg"),
                       "src").repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "src").persist(StorageLevel.DISK_ONLY)
    ranks = vertices.select("id", "outdeg", F.lit(1.0 / n).alias("rank"))
    for _ in range(iterations):
        dangling = ranks.where(F.col("outdeg") == 0).agg(F.sum("rank")).first()[0] or 0.0
        shares = (links.join(ranks.select(F.col("id").alias("src"), "rank"), "src")
                  .groupBy(F.col("dst").alias("id"))
                  .agg(F.sum(F.col("rank") / F.col("outdeg")).alias("_in")))
        base = (1.0 - damping) / n + damping * dangling / n
        ranks = (vertices.join(shares, "id", "left")
                 .select("id", "outdeg",
                         (F.lit(base) + F.lit(damping) * F.coalesce(F.col("_in"), F.lit(0.0)))
                         .alias("rank"))
                 .checkpoint())
    links.unpersist()
    return ranks.select(F.col("id").alias("user_id"), "rank")


def connected_components(links: DataFrame) -> DataFrame:
    """Label each vertex with the smallest id of its connected component.

    ``links`` has columns ``a`` and ``b``.  Uses the alternating large-star /
    small-star rounds of Kiveris et al. (2014): every round is a group-by and
    a join, and the edge set converges to one star per component centred on
    its smallest id in O(log^2 n) rounds.  Each round is checkpointed.
    Returns ``user_id, community_id``.
    """
    edges = (links.where(F.col("a") != F.col("b"))
             .select(F.least("a", "b").alias("lo"), F.greatest("a", "b").alias("hi"))
             .distinct().checkpoint())
    vertices = links.select(F.col("a").alias("v")).unionAll(links.select(F.col("b").alias("v"))).distinct()
    while True:
        # Large star: every neighbour above u links to the minimum of u's closed neighbourhood.
        sym = edges.select(F.col("lo").alias("u"), F.col("hi").alias("x")).unionAll(
            edges.select(F.col("hi").alias("u"), F.col("lo").alias("x")))
        low = sym.groupBy("u").agg(F.min("x").alias("_mx")).select(
            "u", F.least("u", "_mx").alias("m"))
        large = (sym.where(F.col("x") > F.col("u")).join(low, "u")
                 .select(F.least("x", "m").alias("lo"), F.greatest("x", "m").alias("hi"))
                 .where(F.col("lo") != F.col("hi")).distinct())
        # Small star: u and its smaller neighbours link to the minimum of that set.
        low2 = large.groupBy(F.col("hi").alias("u")).agg(F.min("lo").alias("m"))
        small = (large.join(low2, large["hi"] == low2["u"])
                 .select(F.col("lo").alias("x"), "m", "u"))
        nxt = (small.select(F.least("x", "m").alias("lo"), F.greatest("x", "m").alias("hi"))
               .unionAll(small.select(F.col("m").alias("lo"), F.col("u").alias("hi")))
               .where(F.col("lo") != F.col("hi")).distinct().checkpoint())
        changed = nxt.exceptAll(edges).limit(1).count() + edges.exceptAll(nxt).limit(1).count()
        edges = nxt
        if changed == 0:
            break
    star = edges.groupBy(F.col("hi").alias("v")).agg(F.min("lo").alias("community_id"))
    return (vertices.join(star, "v", "left")
            .select(F.col("v").alias("user_id"),
                    F.coalesce(F.col("community_id"), F.col("v")).alias("community_id")))


def match_communities(matches: DataFrame) -> DataFrame:
    """Members linked by chains of matches, with the community's smallest id and size."""
    labels = connected_components(
        matches.select(F.col("user_a_id").alias("a"), F.col("user_b_id").alias("b")))
    sizes = labels.groupBy("community_id").agg(F.count("*").alias("community_size"))
    return labels.join(sizes, "community_id").select("user_id", "community_id", "community_size")
