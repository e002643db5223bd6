"""Exact quantiles of columns of any size.

Spark's ``percentile`` gathers every distinct value of a column in one task.
Here each wanted rank is searched for instead: approximate quantiles propose
two bounds, exact counts prove where the rank lies relative to them, and the
search goes on in that part. Values are gathered only once few are left, so a
task's memory does not depend on the table.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.session import work_path

#: Most values of one span that are gathered and sorted in a task.
GATHER = 50_000
ACCURACY = 10_000


def stored_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Some columns of ``df``, computed once and kept in the shared folder for several passes."""
    path = work_path(df.sparkSession, "columns", uuid.uuid4().hex)
    df.select(*dict.fromkeys(columns)).write.parquet(path)
    return df.sparkSession.read.parquet(path)


@dataclass(frozen=True)
class _Span:
    """The ``inside`` values of a column between two exclusive bounds, after ``below`` smaller or equal ones."""

    column: str
    below: int
    inside: int
    low: float | None = None
    high: float | None = None

    def values(self) -> Column:
        x = F.col(self.column).cast("double")
        kept = x.isNotNull()
        if self.low is not None:
            kept &= x > F.lit(self.low)
        if self.high is not None:
            kept &= x < F.lit(self.high)
        return F.when(kept, x)


def _gathered(df: DataFrame, spans: Mapping[_Span, set[int]]) -> dict[tuple[str, int], float]:
    """The values at the wanted ranks of spans that hold few values."""
    order = [(span, sorted(ranks)) for span, ranks in spans.items()]
    picks = []
    for i, (span, ranks) in enumerate(order):
        values = F.sort_array(F.collect_list(span.values()))
        picks.append(F.array(*[F.get(values, F.lit(r - span.below)) for r in ranks]).alias(str(i)))
    row = df.agg(*picks).first() if picks else []
    return {(s.column, r): v for (s, ranks), found in zip(order, row, strict=True) for r, v in zip(ranks, found, strict=True)}


def _counted(df: DataFrame, cuts: Sequence[tuple[str, float]]) -> list[tuple[int, int]]:
    """For each column and cut, how many of the column's values are smaller, and how many are not larger.

    Tasks sort a batch of a column once for all of its cuts; a test per row and cut would take far longer.
    """
    columns, at = list(dict.fromkeys(c for c, _ in cuts)), np.array([cut for _, cut in cuts], dtype=float)
    own = [np.flatnonzero([c == name for c, _ in cuts]) for name in columns]

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        under, upto = np.zeros((2, len(at)), dtype=np.int64)
        for batch in batches:
            for values, places in zip(batch.columns, own, strict=True):
                x = np.sort(values.drop_null().to_numpy(zero_copy_only=False))
                under[places] += np.searchsorted(x, at[places], "left")
                upto[places] += np.searchsorted(x, at[places], "right")
        yield pa.RecordBatch.from_pydict({"cut": np.arange(len(at)), "under": under, "upto": upto})

    values = df.select(*[F.col(c).cast("double").alias(f"x{i}") for i, c in enumerate(columns)])
    summed = values.mapInArrow(counts, "cut long, under long, upto long").groupBy("cut").agg(F.sum("under"), F.sum("upto"))
    found = {cut: (under, upto) for cut, under, upto in summed.collect()}
    return [found.get(i, (0, 0)) for i in range(len(at))]


def _narrowed(df: DataFrame, targets: Sequence[tuple[_Span, int]]) -> list[_Span | float]:
    """For each span and rank, the value at the rank or a smaller span that holds it."""
    shares: dict[_Span, list[float]] = {}
    places = []
    for span, rank in targets:
        share, margin = (rank - span.below) / span.inside, 2 / ACCURACY
        places.append(len(shares.setdefault(span, [])))
        shares[span] += [max(0.0, share - margin), min(1.0, share + margin)]
    # A summary of a span's values costs far more than what is asked of it, so all ranks of a span share one.
    cuts = [F.percentile_approx(span.values(), probs, ACCURACY).alias(str(i)) for i, (span, probs) in enumerate(shares.items())]
    proposed = dict(zip(shares, df.agg(*cuts).first(), strict=True))
    bounds = [proposed[span][at : at + 2] for (span, _), at in zip(targets, places, strict=True)]
    counts = _counted(df, [(span.column, cut) for (span, _), cuts in zip(targets, bounds, strict=True) for cut in cuts])

    found: list[_Span | float] = []
    for i, ((span, rank), (low, high)) in enumerate(zip(targets, bounds, strict=True)):
        (under_low, to_low), (under_high, to_high) = counts[2 * i : 2 * i + 2]
        if rank < under_low:
            found.append(_Span(span.column, span.below, under_low - span.below, span.low, low))
        elif rank < to_low:
            found.append(low)
        elif rank < under_high:
            found.append(_Span(span.column, to_low, under_high - to_low, low, high))
        elif rank < to_high:
            found.append(high)
        else:
            found.append(_Span(span.column, to_high, span.below + span.inside - to_high, high, span.high))
    return found


def exact_quantiles(df: DataFrame, wanted: Mapping[str, Sequence[float]]) -> dict[str, list[float | None]]:
    """Quantiles of the non-null values of each column, linearly interpolated between neighbours.

    A column without values has null quantiles. ``df`` is read several times,
    so pass a stored table or ``stored_columns`` of a computed one.
    """
    if not wanted:
        return {}
    totals = dict(zip(wanted, df.agg(*[F.count(F.col(c).cast("double")).alias(str(i)) for i, c in enumerate(wanted)]).first(), strict=True))
    places = {c: [p * (totals[c] - 1) for p in probs] for c, probs in wanted.items() if totals[c]}
    spans = {_Span(c, 0, totals[c]): {f(x) for x in at for f in (math.floor, math.ceil)} for c, at in places.items()}
    found: dict[tuple[str, int], float] = {}
    while spans:
        found |= _gathered(df, {s: ranks for s, ranks in spans.items() if s.inside <= GATHER})
        targets = [(s, r) for s, ranks in spans.items() if s.inside > GATHER for r in sorted(ranks)]
        spans = {}
        for (span, rank), result in zip(targets, _narrowed(df, targets) if targets else [], strict=True):
            if isinstance(result, _Span):
                spans.setdefault(result, set()).add(rank)
            else:
                found[span.column, rank] = result

    def between(column: str, place: float) -> float:
        low, high = math.floor(place), math.ceil(place)
        a, b = found[column, low], found[column, high]
        return a if a == b else (high - place) * a + (place - low) * b

    return {c: [between(c, x) for x in places[c]] if c in places else [None] * len(probs) for c, probs in wanted.items()}
