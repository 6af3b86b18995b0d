"""Per-machine ordered series: fills, rolling statistics, lags and positions.

Every per-machine feature depends on the machine's rows in (timestamp,
row id) order. A window partitioned by machine alone would put a machine's
whole history into one task, and one machine may hold a large share of all
rows. The series is therefore cut into *chunks*:

* Machines with at most ``spec.chunk_rows`` rows form one chunk.
* Larger machines are cut by time on the running count of their rows.

A small per-chunk table carries what crosses chunk borders: the last known
value of each measure (forward fill), the next known value (backward fill),
the machine's first known value, and the number of rows before the chunk
(positions). Rolling and lag values of the first ``history`` rows of a chunk
read rows of earlier chunks; those few rows are recomputed from a small side
table holding each chunk's first rows and the last rows before it, then put
back with a union. Results are exactly those of one window per machine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wearcast.session import materialize
from wearcast.spec import FeatureSpec

CHUNK = "_chunk"
START = "_start"  # rows of the machine before this chunk
NROWS = "_n"  # rows in this chunk
POS = "machine_row"  # 1-based position of the row in its machine's order
RN = "_rn"  # 1-based position inside the chunk

# Largest number of rows of a table about hot machines or chunks that is broadcast;
# beyond it the table is joined with a shuffle.
MAX_BROADCAST_ROWS = 200_000


def _pre(m: str) -> str:
    return f"_fill__{m}"


def _order_cols(spec: FeatureSpec, desc: bool = False) -> list[Column]:
    return [F.col(c).desc() if desc else F.col(c) for c in spec.order]


# ---------------------------------------------------------------------------
# chunking
# ---------------------------------------------------------------------------
def _bounded(side: DataFrame, n_rows: int) -> DataFrame:
    """``side`` marked for a broadcast where its row count allows that."""
    return F.broadcast(side) if n_rows <= MAX_BROADCAST_ROWS else side


def assign_chunks(df: DataFrame, spec: FeatureSpec) -> tuple[DataFrame, int]:
    """Add ``_chunk``: 0 for ordinary machines, a number that grows with time for hot ones.

    Hot machines are cut on the running count of their rows, so a chunk has at most
    ``chunk_rows`` rows however unevenly they lie in time. Only rows that tie on the
    timestamp always share a chunk. The count runs within each day, on top of the
    totals of the days before. Also returns the number of hot machines (0 means every
    machine is a single chunk).
    """
    key, ts = spec.key, spec.ts
    hot = df.groupBy(key).count().filter(F.col("count") > spec.chunk_rows).select(key)
    n_hot = hot.count()
    if n_hot == 0:
        return df.withColumn(CHUNK, F.lit(0).cast("long")), 0

    day = F.to_date(ts)
    times = (df.select(key, ts).join(_bounded(hot, n_hot), key, "left_semi")
             .groupBy(key, day.alias("_day"), ts).agg(F.count(F.lit(1)).alias("_rows")))

    def before(*part: str, order: str) -> Column:
        earlier = Window.partitionBy(*part).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum("_rows").over(earlier), F.lit(0))

    days = (times.groupBy(key, "_day").agg(F.sum("_rows").alias("_rows"))
            .select(key, "_day", before(key, order="_day").alias("_days_before")))
    total = F.col("_days_before") + F.col("_in_day")
    starts = (times.withColumn("_in_day", before(key, "_day", order=ts)).join(days, [key, "_day"])
              .groupBy(key, "_day", F.floor(total / max(1, spec.chunk_rows // 2)).alias("chunk")).agg(F.min(ts).alias("start")))
    # per day the few chunks that begin or go on in it
    cuts = materialize(starts.groupBy(key, "_day").agg(F.collect_list(F.struct("start", "chunk")).alias("_cuts")), "chunks")
    out = df.withColumn("_day", day).join(_bounded(cuts, cuts.count()), [key, "_day"], "left")
    latest = F.array_max(F.filter("_cuts", lambda cut: cut["start"] <= F.col(ts)))
    return out.select(*df.columns, F.coalesce(latest["chunk"], F.lit(0)).cast("long").alias(CHUNK)), n_hot


def _local_pass(chunked: DataFrame, spec: FeatureSpec) -> DataFrame:
    """One window pass per (machine, chunk): positions and fills inside the chunk.

    Adds ``_rn`` (position in chunk), ``_n`` (chunk rows) and the chunk's first and last
    known values ``_cf__m`` / ``_cl__m`` of each measure. The measure itself gives way to
    ``_ff__m``, its own or else its last earlier value in the chunk.
    """
    # The means of the fills need the same shuffle as the rows, but not all their columns. With these as last
    # columns of the order both read the same, and Spark shuffles the rows once for the two.
    others = [c for c in chunked.columns if c not in (spec.key, CHUNK, *spec.order, *spec.filled)]
    w = Window.partitionBy(spec.key, CHUNK).orderBy(*_order_cols(spec), *others)
    run = w.rowsBetween(Window.unboundedPreceding, 0)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    cols = {RN: F.row_number().over(w), NROWS: F.count(F.lit(1)).over(whole)}
    for m in spec.filled:
        cols[f"_ff__{m}"] = F.last(m, ignorenulls=True).over(run)
        cols[f"_cf__{m}"] = F.first(m, ignorenulls=True).over(whole)
        cols[f"_cl__{m}"] = F.last(m, ignorenulls=True).over(whole)
    return chunked.withColumns(cols).drop(*spec.filled)


def chunk_table(local: DataFrame, spec: FeatureSpec, history: int = 0) -> DataFrame:
    """One row per (machine, chunk) with everything that crosses chunk borders.

    Built from the local pass with a hash aggregate (every row of a chunk
    carries the chunk's values). Columns: key, _chunk, _n, _start, and per
    measure ``_carry__m`` (last known value before the chunk) and ``_head__m``
    (the machine's first known value). With ``history`` > 0 also ``_targets``: the later chunks that
    begin within ``history`` rows of this chunk's end, with the rows before each.
    """
    key = spec.key
    aggs = [F.max(NROWS).alias(NROWS)]
    for m in spec.filled:
        aggs += [F.max(f"_cl__{m}").alias(f"_last__{m}"), F.max(f"_cf__{m}").alias(f"_first__{m}")]
    t = local.groupBy(key, CHUNK).agg(*aggs)

    w = Window.partitionBy(key).orderBy(CHUNK)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    cols = {START: F.coalesce(F.sum(NROWS).over(before), F.lit(0)).cast("long")}
    for m in spec.filled:
        cols[f"_carry__{m}"] = F.last(f"_last__{m}", ignorenulls=True).over(before)
        cols[f"_head__{m}"] = F.first(f"_first__{m}", ignorenulls=True).over(whole)
    t = t.withColumns(cols)
    if history > 0:
        nxt = F.collect_list(F.struct(F.col(CHUNK).alias("c"), F.col(START).alias("s")))
        t = t.withColumn("_targets", nxt.over(w.rowsBetween(1, history)))
        end = F.col(START) + F.col(NROWS)
        t = t.withColumn("_targets", F.filter("_targets", lambda x: x["s"] - end < F.lit(history)))
    drop = [f"_{p}__{m}" for p in ("last", "first") for m in spec.filled] + [NROWS]
    return t.drop(*drop)


def _attach_carries(local: DataFrame, table: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Join the per-chunk carries onto the rows of the local pass.

    The chunk table is broadcast when its row count allows; otherwise both
    sides meet on (machine, chunk), the partitioning the rows already have.
    """
    side = table.select(*[c for c in table.columns if c != "_targets"])
    n_chunks = side.count()
    if n_chunks <= MAX_BROADCAST_ROWS:
        return local.join(F.broadcast(side), [spec.key, CHUNK])
    return local.join(side, [spec.key, CHUNK])


def _no_carries(local: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Every machine is one chunk: nothing crosses a border."""
    cols = {START: F.lit(0).cast("long")}
    for m in spec.filled:
        cols[f"_carry__{m}"] = F.lit(None).cast("double")
        cols[f"_head__{m}"] = F.col(f"_cf__{m}")
    return local.withColumns(cols)


def _prepared(valid: DataFrame, spec: FeatureSpec, history: int = 0, materialize_fn=None):
    """Chunked rows after the local pass, with carries attached; also the chunk table."""
    chunked, n_hot = assign_chunks(valid, spec)
    local = _local_pass(chunked, spec)
    if not n_hot:
        return _no_carries(local, spec), None
    if materialize_fn is not None:
        local = materialize_fn(local, "local")
    table = chunk_table(local, spec, history)
    return _attach_carries(local, table, spec), table


# ---------------------------------------------------------------------------
# fills
# ---------------------------------------------------------------------------
def forward_fill(valid: DataFrame, spec: FeatureSpec, materialize_fn=None) -> DataFrame:
    """Each measure: own value, else the machine's last earlier known value."""
    joined, _ = _prepared(valid, spec, materialize_fn=materialize_fn)
    filled = {m: F.coalesce(F.col(f"_ff__{m}"), F.col(f"_carry__{m}")) for m in spec.filled}
    return joined.withColumns(filled).select(*valid.columns)


def backward_fill(valid: DataFrame, spec: FeatureSpec, materialize_fn=None) -> DataFrame:
    """Each measure: own value, else the machine's next later known value."""
    chunked, n_hot = assign_chunks(valid, spec)
    later = {m: F.lit(None).cast("double") for m in spec.filled}
    if n_hot:
        nexts = materialize(_next_values(chunked, spec), "next-values")
        chunked = chunked.join(_bounded(nexts, nexts.count()), [spec.key, CHUNK], "left")
        later = {m: F.col(f"_next__{m}") for m in spec.filled}
    # a running frame in descending order: one reaching the end of the chunk would be recomputed for every row
    after = Window.partitionBy(spec.key, CHUNK).orderBy(*_order_cols(spec, desc=True)).rowsBetween(Window.unboundedPreceding, 0)
    filled = {m: F.coalesce(F.last(m, ignorenulls=True).over(after), later[m]) for m in spec.filled}
    return chunked.withColumns(filled).select(*valid.columns)


def _next_values(chunked: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Per chunk of a machine with several: ``_next__m``, the first known value of each measure after the chunk."""
    key, order = spec.key, F.struct(*[F.col(c) for c in spec.order])
    firsts = chunked.filter(F.col(CHUNK) > 0).groupBy(key, CHUNK).agg(
        *[F.min_by(m, F.when(F.col(m).isNotNull(), order)).alias(m) for m in spec.filled])
    start = firsts.select(key).distinct().select(key, F.lit(0).cast("long").alias(CHUNK), *[F.lit(None).cast("double").alias(m) for m in spec.filled])
    after = Window.partitionBy(key).orderBy(F.col(CHUNK).desc()).rowsBetween(Window.unboundedPreceding, -1)
    return firsts.unionByName(start).select(key, CHUNK, *[F.last(m, ignorenulls=True).over(after).alias(f"_next__{m}") for m in spec.filled])


# ---------------------------------------------------------------------------
# the full series pass
# ---------------------------------------------------------------------------
def _derived(spec: FeatureSpec, order: list[Column], part: list[str]) -> dict[str, Column]:
    """Rolling statistics and lags of the pre-mean filled values."""
    w = Window.partitionBy(*part).orderBy(*order)
    frame = w.rowsBetween(-(spec.window - 1), 0)
    out: dict[str, Column] = {}
    for m in spec.measures:
        v = F.col(_pre(m))
        out[f"_r__{m}_roll_mean"] = F.avg(v).over(frame)
        out[f"_r__{m}_roll_std"] = F.stddev_samp(v).over(frame)
        out[f"_r__{m}_roll_min"] = F.min(v).over(frame)
        out[f"_r__{m}_roll_max"] = F.max(v).over(frame)
    for m in spec.measures:
        for k in spec.lags:
            out[f"_r__{m}_lag_{k}"] = F.lag(F.col(_pre(m)), k).over(w)
    return out


def series_features(valid: DataFrame, spec: FeatureSpec, with_derived: bool = True,
                    materialize_fn=None) -> DataFrame:
    """Gap-filled measures, machine positions and (optionally) rolling and lag values.

    Fill rule per measure: own value, else the machine's last earlier known
    value, else its next later known value, else the mean of the measure over
    all rows after those two fills (NULL when no row has a value).

    Returns the input columns with filled measures, ``machine_row``, and with
    ``with_derived`` the columns ``{m}_roll_{mean,std,min,max}`` and
    ``{m}_lag_{k}``. ``materialize_fn`` (for example
    :func:`wearcast.session.materialize`) stores intermediates that feed
    several consumers once.
    """
    key = spec.key
    hist = spec.history if with_derived else 0
    joined, table = _prepared(valid, spec, hist, materialize_fn=materialize_fn)
    fills = {
        _pre(m): F.coalesce(F.col(f"_ff__{m}"), F.col(f"_carry__{m}"), F.col(f"_head__{m}"))
        for m in spec.filled
    }
    base = joined.withColumns(fills).withColumn(POS, (F.col(START) + F.col(RN)).cast("long"))
    helper = [c for c in base.columns if c.startswith(("_ff__", "_cf__", "_cl__", "_carry__", "_head__"))]
    filled = base = base.drop(*helper)
    if with_derived:
        base = base.withColumns(_derived(spec, _order_cols(spec), [key, CHUNK]))
    if not with_derived and table is None and materialize_fn is not None:
        filled = base = materialize_fn(base, "series")
    elif with_derived and table is not None:  # the local pass is stored, so the filled rows are at hand
        base = _patch_chunk_heads(base, filled, table, spec)

    means = filled.agg(*[F.avg(_pre(m)).alias(f"_mean__{m}") for m in spec.filled])
    # a global aggregate has exactly one row
    out = base.crossJoin(F.broadcast(means))
    cols: dict[str, Column] = {}
    for m in spec.filled:
        mean = F.col(f"_mean__{m}")
        pre = F.col(_pre(m))
        cols[m] = F.coalesce(pre, mean)
        if not with_derived or m in spec.numbers:
            continue

        def r(stat: str, m: str = m) -> Column:
            return F.col(f"_r__{m}_{stat}")

        cols[f"{m}_roll_mean"] = F.coalesce(r("roll_mean"), mean)
        # a machine without any value is constant at the mean: std 0 from two rows on
        cols[f"{m}_roll_std"] = F.when(
            pre.isNull(), F.when(mean.isNotNull() & (F.col(POS) >= 2), F.lit(0.0))
        ).otherwise(r("roll_std"))
        cols[f"{m}_roll_min"] = F.coalesce(r("roll_min"), mean)
        cols[f"{m}_roll_max"] = F.coalesce(r("roll_max"), mean)
        for k in spec.lags:
            cols[f"{m}_lag_{k}"] = F.coalesce(r(f"lag_{k}"), F.when(F.col(POS) > k, mean))
    out = out.withColumns(cols)
    keep = list(valid.columns) + [POS]
    if with_derived:
        keep += spec.derived_columns()
    return out.select(*keep)


def _patch_chunk_heads(base: DataFrame, filled: DataFrame, table: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Recompute rolling and lag values of rows whose frame starts in an earlier chunk.

    Only the first ``history`` rows of chunks after a machine's first chunk
    are affected. Their frames are rebuilt from the last ``history`` rows
    before each such chunk, which may come from several earlier chunks. ``filled`` has the
    rows of ``base`` without these values.
    """
    key, hist = spec.key, spec.history
    needs = (F.col(RN) <= hist) & (F.col(START) > 0)
    heads = filled.filter(needs).select("*", F.col(CHUNK).alias("_target"), F.lit(False).alias("_halo"))
    tails = filled.filter(F.col(NROWS) - F.col(RN) < hist)
    tails = tails.join(table.select(key, CHUNK, "_targets"), [key, CHUNK])
    tails = tails.withColumn(
        "_t", F.explode(F.filter("_targets", lambda x: x["s"] + 1 - F.col(POS) <= F.lit(hist)))
    ).withColumn("_target", F.col("_t")["c"]).drop("_t", "_targets")
    halo = tails.withColumn("_halo", F.lit(True))

    side = heads.unionByName(halo.select(*heads.columns))
    side = side.withColumns(_derived(spec, [F.col(POS)], [key, "_target"]))
    patched = side.filter(~F.col("_halo")).select(*base.columns)
    return base.filter(~needs).unionByName(patched)


def machine_positions(valid: DataFrame, spec: FeatureSpec, materialize_fn=None) -> DataFrame:
    """``machine_row``: 1-based rank of each row in its machine's order."""
    joined, _ = _prepared(valid, spec, materialize_fn=materialize_fn)
    pos = (F.col(START) + F.col(RN)).cast("long")
    return joined.withColumn(POS, pos).select(*valid.columns, POS)
