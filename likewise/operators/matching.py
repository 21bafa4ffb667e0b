"""Reciprocal-like matching: the per-pair walk and everything derived from it.

Swipes are grouped by unordered pair ``(lo, hi)`` -- the two ids themselves,
never their joined text -- and each pair's likes are walked in order.  A pair
is empty or has one member ``w`` waiting since ``s``.  A like by ``u`` at
``t``:

* empty pair, or ``t >= s + ttl`` (the wait expired): ``u`` waits since ``t``
  -- outcome ``stored``;
* ``w != u``: a match ``(user_a = w, user_b = u, match_ts = t)``; the pair
  empties -- outcome ``matched``;
* ``w == u``: nothing changes and ``s`` is *not* moved -- outcome ``duplicate``.

A pass never touches the walk, a self-like waits but can never match, and a
pair may match again with two new likes.

The walk is inherently sequential within a pair, so the plan is: one hash
exchange on ``(lo, hi)``, a sort within each partition by pair and order, and
a streaming fold over the sorted Arrow batches (``mapInArrow``).  The fold
holds only the current pair's state, so memory stays constant however many
likes one pair has, and the sort spills to disk when a partition is large.
Exact copies of a like (same pair and order key) sit next to each other after
the sort and are counted once, which saves a separate de-duplication shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from likewise.functions.time import FIFTEEN_DAYS_MS, parse_duration_ms

STORED = "stored"
MATCHED = "matched"
DUPLICATE = "duplicate"
FINAL = "final"


def pair_columns(user: Column, target: Column) -> tuple[Column, Column]:
    """Direction-free pair: the smaller and larger id in UTF-8 byte order."""
    return F.least(user, target), F.greatest(user, target)


def with_pair_key(swipes: DataFrame, user: str = "user_id", target: str = "target_id") -> DataFrame:
    """Add ``lo``, ``hi`` and the display key ``pair_key = lo:hi``.

    Grouping always uses ``lo`` and ``hi``; ``pair_key`` is only for display,
    since ids holding ``:`` can make two pairs share one text.
    """
    lo, hi = pair_columns(F.col(user), F.col(target))
    return (swipes.withColumn("lo", lo).withColumn("hi", hi)
            .withColumn("pair_key", F.concat_ws(":", "lo", "hi")))


def step(waiting: str | None, since: int | None, user: str, t: int, ttl_ms: int):
    """One transition of the walk.

    Returns ``(outcome, waiting, since, expired_waiting, expired_since)``;
    the last two name a wait that expired on this like, else ``None``.
    """
    if waiting is None:
        return STORED, user, t, None, None
    if t >= since + ttl_ms:
        return STORED, user, t, waiting, since
    if waiting != user:
        return MATCHED, None, None, None, None
    return DUPLICATE, waiting, since, None, None


def _walk_schema(likes: DataFrame, order: Sequence[str]) -> T.StructType:
    fields = {f.name: f for f in likes.schema.fields}
    out = [
        T.StructField("lo", T.StringType()),
        T.StructField("hi", T.StringType()),
        T.StructField("u", T.StringType()),
        T.StructField("t", T.LongType()),
    ]
    out += [T.StructField(c, fields[c].dataType) for c in order]
    out += [
        T.StructField("outcome", T.StringType()),
        T.StructField("waiting", T.StringType()),
        T.StructField("since", T.LongType()),
        T.StructField("expired_waiting", T.StringType()),
        T.StructField("expired_since", T.LongType()),
    ]
    return T.StructType(out)


def _fold_fn(order: Sequence[str], schema: T.StructType, ttl_ms: int):
    names = [f.name for f in schema.fields]
    pa_schema = to_arrow_schema(schema)
    n_order = len(order)

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = None
        last_order = None
        waiting = since = None
        for batch in batches:
            cols = batch.to_pydict()
            lo, hi, us, ts = cols["lo"], cols["hi"], cols["u"], cols["t"]
            ords = [cols[c] for c in order]
            out = {n: [] for n in names}

            def emit(row_lo, row_hi, u, t, ord_vals, outcome, w, s, ew, es):
                out["lo"].append(row_lo)
                out["hi"].append(row_hi)
                out["u"].append(u)
                out["t"].append(t)
                for c, v in zip(order, ord_vals):
                    out[c].append(v)
                out["outcome"].append(outcome)
                out["waiting"].append(w)
                out["since"].append(s)
                out["expired_waiting"].append(ew)
                out["expired_since"].append(es)

            for i in range(len(lo)):
                row_key = (lo[i], hi[i])
                row_order = (ts[i],) + tuple(o[i] for o in ords)
                if row_key != key:
                    if key is not None and waiting is not None:
                        emit(key[0], key[1], None, None, [None] * n_order,
                             FINAL, waiting, since, None, None)
                    key = row_key
                    waiting = since = None
                elif row_order == last_order:
                    continue  # an exact copy of the previous like
                last_order = row_order
                outcome, new_w, new_s, ew, es = step(waiting, since, us[i], ts[i], ttl_ms)
                if outcome == MATCHED:
                    emit(lo[i], hi[i], us[i], ts[i], row_order[1:], outcome,
                         waiting, since, None, None)
                else:
                    emit(lo[i], hi[i], us[i], ts[i], row_order[1:], outcome,
                         new_w, new_s, ew, es)
                waiting, since = new_w, new_s
            yield pa.RecordBatch.from_pydict(out, schema=pa_schema)
        if key is not None and waiting is not None:
            tail = {n: [None] for n in names}
            tail.update(lo=[key[0]], hi=[key[1]], outcome=[FINAL],
                        waiting=[waiting], since=[since])
            yield pa.RecordBatch.from_pydict(tail, schema=pa_schema)

    return fold


def pair_walk(likes: DataFrame, order: Sequence[str] = ("seq",),
              ttl: str | int = FIFTEEN_DAYS_MS) -> DataFrame:
    """Run the per-pair walk over ``likes``.

    ``likes`` has ``lo, hi`` (the pair), ``u`` (the liker), ``t`` (the clock in
    epoch ms) and the tie-break columns ``order``; likes are taken in order
    of ``(t, *order)``.  Rows with a null id must be removed beforehand.

    The result has one row per distinct like with its ``outcome`` and the
    state it leaves (``waiting``, ``since``; for a match, the state it
    consumed), plus one ``final`` row per pair still holding a waiting member
    after its last like.  ``expired_waiting``/``expired_since`` name the wait
    a ``stored`` like replaced because it had expired.
    """
    ttl_ms = parse_duration_ms(ttl)
    order = list(order)
    cols = ["lo", "hi", "u", "t", *order]
    schema = _walk_schema(likes, order)
    sorted_likes = (likes.select(*cols)
                    .repartition("lo", "hi")
                    .sortWithinPartitions("lo", "hi", "t", *order))
    return sorted_likes.mapInArrow(_fold_fn(order, schema, ttl_ms), schema)


def match_id(lo: Column, hi: Column, t: Column, *order: Column) -> Column:
    """Stable match id: a hash of the pair and the completing like's order key.

    The length of ``lo`` is part of the text, so ids holding ``:`` cannot make
    two different pairs hash the same text.
    """
    return F.md5(F.concat_ws(":", F.length(lo), lo, hi, t, *order))


def matches_from_walk(walk: DataFrame, order: Sequence[str] = ("seq",)) -> DataFrame:
    """Matches of a walk: ``match_id, user_a_id, user_b_id, match_ts, *order``."""
    order = list(order)
    return (walk.where(F.col("outcome") == MATCHED)
            .select(
                match_id(F.col("lo"), F.col("hi"), F.col("t"), *[F.col(c) for c in order])
                .alias("match_id"),
                F.col("waiting").alias("user_a_id"),
                F.col("u").alias("user_b_id"),
                F.col("t").alias("match_ts"),
                *order,
            ))


def likes_only(swipes: DataFrame) -> DataFrame:
    """Likes with both ids present and non-empty; passes never touch the walk."""
    return swipes.where(
        F.col("is_like")
        & (F.coalesce(F.length("user_id"), F.lit(0)) > 0)
        & (F.coalesce(F.length("target_id"), F.lit(0)) > 0)
    )


def walk_input(swipes: DataFrame, clock_ms: Column, order: Sequence[str | Column]) -> DataFrame:
    """Shape valid likes of ``swipes`` for :func:`pair_walk`."""
    lo, hi = pair_columns(F.col("user_id"), F.col("target_id"))
    return likes_only(swipes).select(
        lo.alias("lo"), hi.alias("hi"), F.col("user_id").alias("u"),
        clock_ms.alias("t"), *order)


def detect_matches(swipes: DataFrame, *, clock: str = "received_at",
                   order: Sequence[str] = ("seq",),
                   ttl: str | int = FIFTEEN_DAYS_MS) -> DataFrame:
    """Batch matcher over swipes ``(user_id, target_id, is_like, <clock>, *order)``.

    ``clock`` is a TIMESTAMP column; ties are broken by ``order``.
    """
    likes = walk_input(swipes, F.unix_millis(F.col(clock)), order)
    return matches_from_walk(pair_walk(likes, order, ttl), order)


def other_member(lo: Column, hi: Column, member: Column) -> Column:
    """The pair's other id, or the member itself for a self-pair."""
    return F.when(member == lo, hi).otherwise(lo)


def pending_from_walk(walk: DataFrame, as_of_ms: Column | int,
                      ttl: str | int = FIFTEEN_DAYS_MS) -> DataFrame:
    """Pairs still waiting at ``as_of``: ``user_id, target_id, since, expires_at``.

    ``walk`` must hold only likes up to ``as_of``; a wait that has expired by
    then (``as_of >= since + ttl``) is never shown.
    """
    ttl_ms = parse_duration_ms(ttl)
    as_of = F.lit(as_of_ms) if isinstance(as_of_ms, int) else as_of_ms
    final = walk.where(F.col("outcome") == FINAL)
    return (final.where(as_of < F.col("since") + F.lit(ttl_ms))
            .select(
                F.col("waiting").alias("user_id"),
                other_member(F.col("lo"), F.col("hi"), F.col("waiting")).alias("target_id"),
                F.timestamp_millis("since").alias("since"),
                F.timestamp_millis(F.col("since") + F.lit(ttl_ms)).alias("expires_at"),
            ))


def expirations_from_walk(walk: DataFrame, end_ms: Column | int,
                          ttl: str | int = FIFTEEN_DAYS_MS) -> DataFrame:
    """Every wait that expired: ``lo, hi, waiting, since, expired_at`` (epoch ms).

    A wait expires when a later like of its pair arrives at or after
    ``since + ttl``, or when none arrives and ``since + ttl <= end``.
    """
    ttl_ms = parse_duration_ms(ttl)
    end = F.lit(end_ms) if isinstance(end_ms, int) else end_ms
    replaced = (walk.where(F.col("expired_since").isNotNull())
                .select("lo", "hi", F.col("expired_waiting").alias("waiting"),
                        F.col("expired_since").alias("since")))
    lapsed = (walk.where((F.col("outcome") == FINAL)
                         & (F.col("since") + F.lit(ttl_ms) <= end))
              .select("lo", "hi", "waiting", "since"))
    return (replaced.unionByName(lapsed)
            .withColumn("expired_at", F.col("since") + F.lit(ttl_ms)))
