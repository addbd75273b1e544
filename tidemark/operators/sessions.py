"""Session windows under the shared watermark, without a per-key replay.

The rules are stated in arrival order: a reading proposes ``[t, t + gap)``,
merges every open session it overlaps or touches, and otherwise starts a new
session unless its window is already closed (``t + gap <= L`` with
``L = m - delay``). Replaying them key by key puts a key's readings, however
many, into one task. This module computes the same sessions with grouped
aggregates and small per-slice passes, from three facts:

1. Call a reading *open* when ``t + gap > L`` on arrival, *closed* otherwise.
   After the sessions whose end is at or below ``L`` close, the open sessions
   are exactly the batch sessions (gap-chained runs) of the *alive* open
   readings, those with ``t > L - gap`` that arrived earlier.
2. Hence open readings ``a`` (earlier) and ``b`` share a session exactly when
   they are connected by edges ``a - b`` with ``|t_a - t_b| <= gap`` and
   ``t_a + gap > L_b``; it is enough to link ``b`` with its nearest
   earlier-arrived open reading in time on each side. Edges never span more
   than ``gap`` seconds, so event time is cut into slices that each see a
   ``gap``-wide halo of their neighbours; each slice finds its edges with a
   monotonic stack and joins them with a local union-find, and a small stitch
   pass joins components across slices.
3. A closed reading never starts or merges sessions and never changes what an
   open reading does. It can only join the leftmost open session: the one
   holding the alive reading of smallest time (found in the same slice pass),
   and it joins when that session already holds a reading at or below
   ``t + gap``. The earliest such time among the session's open readings is
   a running minimum in arrival order; only closed readings below it need
   the earlier closed joins too, in a short pass in arrival order.

Everything runs per batch session (``key, session_start``): exact sessions
never leave their batch session.
"""

from __future__ import annotations

import bisect

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.plans.prefix import plan_buckets, running_aggregates
from tidemark.sources.sink import work_dir

GROUP = ["key", "session_start"]

_LINK_SCHEMA = (
    "key STRING, session_start BIGINT, kind STRING, seq BIGINT, ref BIGINT, t BIGINT, value INT"
)
_MAP_SCHEMA = "key STRING, session_start BIGINT, node BIGINT, root BIGINT"
_JOIN_SCHEMA = "seq BIGINT, joined BOOLEAN"


def _slice_range(lo, hi):
    """Array of slice ids ``lo..hi``; empty when ``hi < lo``."""
    return F.when(hi >= lo, F.sequence(lo, hi)).otherwise(F.array().cast("array<bigint>"))


def _find(parent: dict, x):
    root = x
    while parent[root] != root:
        root = parent[root]
    while parent[x] != root:
        parent[x], x = root, parent[x]
    return root


def _union(parent: dict, a, b) -> None:
    parent.setdefault(a, a)
    parent.setdefault(b, b)
    ra, rb = _find(parent, a), _find(parent, b)
    if ra != rb:
        parent[max(ra, rb)] = min(ra, rb)


def _link_slice(rows: list, gap: int, reach: int, lo: int, hi: int, out: list, key, start) -> None:
    """Edges, local components and closed-reading targets of one slice.

    ``rows`` holds ``(kind, seq, t, lim, value)``: kind 0 = open reading of the
    slice ``[lo, hi)`` (``lim`` = its ``L`` or None), 1 = open reading of a
    neighbouring slice (halo), 2 = closed reading placed at ``lim = L - gap``.
    Emits ``root`` rows (own open readings with their local component),
    ``border`` rows (own readings that neighbours see as halo), ``halo`` rows
    (halo readings joined to a local component) and ``target`` rows (closed
    readings with the local component of the leftmost alive reading).
    """
    elems = sorted((r for r in rows if r[0] != 2), key=lambda r: (r[2], r[1]))
    queries = [r for r in rows if r[0] == 2]
    n = len(elems)
    ts = [e[2] for e in elems]
    seqs = [e[1] for e in elems]
    left = [None] * n
    right = [None] * n
    stack: list[int] = []
    for i in range(n):
        while stack and seqs[stack[-1]] > seqs[i]:
            stack.pop()
        left[i] = stack[-1] if stack else None
        stack.append(i)
    # Right to left: nearest later-in-time element that arrived earlier. The
    # stack's arrival numbers rise towards its top, the nearest element.
    at: dict[int, list] = {}
    for q in queries:
        at.setdefault(bisect.bisect_right(ts, q[3]), []).append(q)
    found = [(q, None) for q in at.get(n, [])]
    stack = []
    stack_seqs: list[int] = []
    for i in range(n - 1, -1, -1):
        while stack and seqs[stack[-1]] > seqs[i]:
            stack.pop()
            stack_seqs.pop()
        right[i] = stack[-1] if stack else None
        stack.append(i)
        stack_seqs.append(seqs[i])
        for q in at.get(i, []):
            k = bisect.bisect_left(stack_seqs, q[1]) - 1
            found.append((q, seqs[stack[k]] if k >= 0 else None))
    parent: dict = {}
    for i, (kind, seq, t, lim, _) in enumerate(elems):
        if kind != 0:
            continue
        parent.setdefault(seq, seq)
        j = left[i]
        if j is not None and t - ts[j] <= gap and (lim is None or ts[j] > lim - gap):
            _union(parent, seq, seqs[j])
        j = right[i]
        if j is not None and ts[j] - t <= gap:
            _union(parent, seq, seqs[j])
    for _, a in found:
        if a is not None:
            parent.setdefault(a, a)
    for q, a in found:
        out.append((key, start, "target", q[1], None if a is None else _find(parent, a), q[2], q[4]))
    for kind, seq, t, _, value in elems:
        if kind == 0:
            root = _find(parent, seq)
            out.append((key, start, "root", seq, root, t, value))
            if t >= hi - gap or t < lo + reach:
                out.append((key, start, "border", seq, root, None, None))
        elif seq in parent:
            out.append((key, start, "halo", seq, _find(parent, seq), None, None))


def _runs(pdf: pd.DataFrame, by: list[str]):
    """Yield (first row index, end index) of runs of equal ``by`` values in a
    frame already sorted by them."""
    n = len(pdf)
    if not n:
        return
    cols = pdf[by].reset_index(drop=True)
    change = (cols != cols.shift()).any(axis=1).to_numpy()
    starts = np.flatnonzero(change).tolist() + [n]
    yield from zip(starts[:-1], starts[1:])


def exact_sessions(
    rows: DataFrame,
    gap: int,
    delay: int,
    slice_seconds: int,
    groups: int,
) -> DataFrame:
    """Sessions under the shared watermark of the readings in ``rows``.

    ``rows`` holds ``seq, key, session_start, t, value, m`` for whole batch
    sessions, with or without the readings that are sure to be dropped. Returns
    ``key, window_start, window_end, count, sum, max, events`` and ``sid``, the
    ``seq`` of one of the session's readings. ``groups`` is the number of Python calls each pass is spread
    over; ``slice_seconds`` the event-time slice width (any width gives the
    same result).
    """
    g, dl, w = int(gap), int(delay), int(slice_seconds)
    if g <= 0 or dl < 0 or w <= 0:
        raise ValueError("gap and slice_seconds must be positive and delay >= 0")
    w = max(w, g + dl)  # narrower slices would copy readings into many neighbours
    groups = max(1, int(groups))
    work_dir(rows.sparkSession)
    lim = F.col("m") - F.lit(dl)
    d = rows.select(
        *GROUP, "seq", "t", "value",
        lim.alias("lim"),
        (lim.isNull() | (F.col("t") + F.lit(g) > lim)).alias("open"),
    )
    opened = d.where("open")
    closed = d.where(~F.col("open"))

    # Slice pass: own open readings, halo copies for the neighbours (gap to
    # the left of a slice, gap + delay to its right) and closed readings
    # placed at L - gap, where the alive readings they look for begin.
    def slot(c):
        return F.floor(c / F.lit(w)).cast("long")

    t = F.col("t")
    own = opened.select(
        *GROUP, slot(t).alias("slice"), F.lit(0).alias("kind"), "seq", "t", "lim", "value"
    )
    halo_slices = F.concat(
        _slice_range(slot(t) + F.lit(1), slot(t + F.lit(g))),
        _slice_range(slot(t - F.lit(g + dl)), slot(t) - F.lit(1)),
    )
    halo = opened.select(
        *GROUP, F.explode(halo_slices).alias("slice"), F.lit(1).alias("kind"), "seq", "t",
        F.lit(None).cast("long").alias("lim"), F.lit(None).cast("int").alias("value"),
    )
    q = F.col("lim") - F.lit(g)
    queries = closed.select(
        *GROUP, slot(q).alias("slice"), F.lit(2).alias("kind"), "seq", "t", q.alias("lim"), "value"
    )

    def link(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["key", "session_start", "slice"], kind="mergesort")
        kinds, seqs, ts = pdf["kind"].tolist(), pdf["seq"].tolist(), pdf["t"].tolist()
        lims = [None if pd.isna(x) else int(x) for x in pdf["lim"].tolist()]
        values = [None if pd.isna(x) else int(x) for x in pdf["value"].tolist()]
        keys, starts, slices = pdf["key"].tolist(), pdf["session_start"].tolist(), pdf["slice"].tolist()
        out: list = []
        for i, j in _runs(pdf, ["key", "session_start", "slice"]):
            part = [(int(kinds[k]), int(seqs[k]), int(ts[k]), lims[k], values[k]) for k in range(i, j)]
            lo = int(slices[i]) * w
            _link_slice(part, g, g + dl, lo, lo + w, out, keys[i], int(starts[i]))
        return pd.DataFrame(out, columns=["key", "session_start", "kind", "seq", "ref", "t", "value"])

    unit = F.pmod(F.xxhash64(*GROUP, "slice"), F.lit(groups))
    links = (
        own.unionByName(halo).unionByName(queries)
        .withColumn("_group", unit)
        .groupBy("_group")
        .applyInPandas(link, _LINK_SCHEMA)
    )
    links = links.checkpoint(eager=True)

    # Stitch: a halo reading's component in a neighbouring slice is the same
    # session as its component at home. Only readings near slice borders
    # take part, and few distinct pairs remain per border.
    border = links.where("kind = 'border'").select(*GROUP, "seq", F.col("ref").alias("home"))
    cross = (
        links.where("kind = 'halo'")
        .join(border, [*GROUP, "seq"])
        .where(F.col("ref") != F.col("home"))
        .select(*GROUP, F.col("ref").alias("a"), F.col("home").alias("b"))
        .distinct()
    )

    def stitch(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(GROUP, kind="mergesort")
        a, b = pdf["a"].tolist(), pdf["b"].tolist()
        keys, starts = pdf["key"].tolist(), pdf["session_start"].tolist()
        out = []
        for i, j in _runs(pdf, GROUP):
            parent: dict = {}
            for k in range(i, j):
                _union(parent, int(a[k]), int(b[k]))
            out.extend((keys[i], int(starts[i]), x, _find(parent, x)) for x in parent)
        return pd.DataFrame(out, columns=["key", "session_start", "node", "root"])

    roots = (
        cross.withColumn("_group", F.pmod(F.xxhash64(*GROUP), F.lit(groups)))
        .groupBy("_group")
        .applyInPandas(stitch, _MAP_SCHEMA)
    )

    def labelled(kind: str) -> DataFrame:
        part = links.where(F.col("kind") == kind).where(F.col("ref").isNotNull())
        return part.join(roots, (part["key"] == roots["key"]) & (part["session_start"] == roots["session_start"])
                         & (part["ref"] == roots["node"]), "left").select(
            part["key"], part["session_start"], F.coalesce(roots["root"], part["ref"]).alias("sid"),
            part["seq"], part["t"], part["value"],
        )

    members = labelled("root")

    # Closed readings: the session of the leftmost alive open reading, and the
    # smallest time among its open readings that arrived before them.
    cands = labelled("target")
    both = members.select(*GROUP, "sid", "seq", "t", F.col("t").alias("_open_t")).unionByName(
        cands.select(*GROUP, "sid", "seq", "t", F.lit(None).cast("long").alias("_open_t"))
    )
    first = running_aggregates(
        both, {"x0": ("min", "_open_t")}, ["seq"], plan_buckets(rows.select("seq"), "seq"),
        partition_by=(*GROUP, "sid"), exclusive=True,
    ).where(F.col("_open_t").isNull())
    cands = cands.join(first.select(*GROUP, "seq", "x0"), [*GROUP, "seq"])
    direct = cands.where(F.col("t") >= F.col("x0"))

    def chain(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values([*GROUP, "sid", "seq"], kind="mergesort")
        seqs, ts, x0s = pdf["seq"].tolist(), pdf["t"].tolist(), pdf["x0"].tolist()
        out = []
        for i, j in _runs(pdf, [*GROUP, "sid"]):
            low = None
            for k in range(i, j):
                bound = int(x0s[k]) if low is None else min(int(x0s[k]), low)
                ok = int(ts[k]) + g >= bound
                if ok:
                    low = int(ts[k]) if low is None else min(low, int(ts[k]))
                out.append((int(seqs[k]), ok))
        return pd.DataFrame(out, columns=["seq", "joined"])

    below = cands.where(F.col("t") < F.col("x0"))
    decided = (
        below.select(*GROUP, "sid", "seq", "t", "x0")
        .withColumn("_group", F.pmod(F.xxhash64(*GROUP, "sid"), F.lit(groups)))
        .groupBy("_group")
        .applyInPandas(chain, _JOIN_SCHEMA)
        .where("joined")
        .select("seq")
    )
    joined = direct.select(*GROUP, "sid", "t", "value").unionByName(
        below.join(decided, "seq", "left_semi").select(*GROUP, "sid", "t", "value")
    )
    all_members = members.select(*GROUP, "sid", "t", "value").unionByName(joined)
    return all_members.groupBy(*GROUP, "sid").agg(
        F.min("t").alias("window_start"),
        (F.max("t") + F.lit(g)).alias("window_end"),
        F.count(F.lit(1)).alias("count"),
        F.sum(F.col("value").cast("long")).alias("sum"),
        F.max("value").alias("max"),
        F.sort_array(F.collect_list(F.col("t").cast("long"))).alias("events"),
    ).select("key", "window_start", "window_end", "count", "sum", "max", "events", "sid")
