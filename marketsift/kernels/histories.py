"""Vectorized statistics over the price histories of many symbols.

Window statistics take a column of concatenated histories, with NaN for null, and each row's window
bounds ``start`` and ``stop``. Each window is computed independently rather than incrementally, so
an outlier leaves no residual floating-point error once it drops out of the window.
"""

import datetime as dt
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import wraps
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

CLIPPED_SCHEMA = """
    symbol string, n_returns bigint, n_removed bigint, n_rounds int,
    clean_mean double, clean_std double, raw_std double
"""

BAR_NO = "_bar_no"

_CELLS_PER_BLOCK = 50_000


class Span(NamedTuple):
    """A row frame from ``oldest`` to ``newest`` bars ago, inclusive. The current bar is 0."""

    oldest: int
    newest: int


class Statistic(NamedTuple):
    """A statistic kernel with its input columns and window frame."""

    kernel: Callable[..., np.ndarray]
    columns: tuple[str, ...]
    span: Span


def _flatten_and_sort_bars(
    histories: pa.Array, order_by: str
) -> tuple[pa.StructArray, np.ndarray]:
    """Return the flattened histories, each sorted by ``order_by``, and each bar's history index."""
    bars = histories.flatten()
    history_ids = histories.value_parent_indices().to_numpy()
    days = bars.field(order_by).cast(pa.int32()).to_numpy()
    return bars.take(np.argsort((history_ids << 32) + days, kind="stable")), history_ids


def _compute_window_fields(
    bars: pa.StructArray,
    history_ids: np.ndarray,
    row_indices: np.ndarray,
    statistics: Mapping[str, Statistic],
    lagged: Mapping[str, str],
) -> dict[str, pa.Array]:
    """Compute lagged fields and statistics for selected rows from ``_flatten_and_sort_bars``."""
    first_row = np.searchsorted(history_ids, history_ids[row_indices])
    previous_row = pa.array(row_indices - 1, mask=row_indices == first_row)
    fields = {
        name: bars.field(column).take(previous_row) for name, column in lagged.items()
    }
    with np.errstate(all="ignore"):
        for name, (kernel, columns, frame) in statistics.items():
            start = np.maximum(row_indices - frame.oldest, first_row)
            stop = np.maximum(row_indices - frame.newest + 1, first_row)
            values = (np.asarray(bars.field(column), dtype=float) for column in columns)
            fields[name] = pa.array(kernel(start, stop, *values), from_pandas=True)
    return fields


def _fields(bars: pa.StructArray) -> dict[str, pa.Array]:
    return {field.name: bars.field(field.name) for field in bars.type}


def add_window_fields(
    histories: pa.Array,
    order_by: str,
    statistics: Mapping[str, Statistic],
    lagged: Mapping[str, str],
) -> pa.Array:
    """Sort each history by the date field ``order_by`` and add lagged fields and statistics."""
    bars, history_ids = _flatten_and_sort_bars(histories, order_by)
    fields = _fields(bars) | _compute_window_fields(
        bars, history_ids, np.arange(len(bars)), statistics, lagged
    )
    offsets = np.searchsorted(history_ids, np.arange(len(histories) + 1)).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(offsets, pa.record_batch(fields).to_struct_array())


def stream_window_fields(
    batches: Iterable[pa.StructArray],
    order_by: str,
    statistics: Mapping[str, Statistic],
    lagged: Mapping[str, str],
) -> Iterator[pa.StructArray]:
    """Yield lagged fields and statistics for bars grouped by history and sorted oldest first.

    ``BAR_NO`` is the 1-based row number within each history. A history may cross batch
    boundaries, so the lookback bars are carried over to the next batch.
    """
    names = list({**lagged, **statistics})
    lookback_bars = max(
        [1, *(statistic.span.oldest for statistic in statistics.values())]
    )
    carryover = []
    for batch in filter(len, batches):
        bars = pa.concat_arrays([*carryover, batch])
        bar_numbers = bars.field(BAR_NO).to_numpy()
        starts = np.flatnonzero(np.diff(bar_numbers) != 1) + 1
        if (bar_numbers[starts] != 1).any():
            raise ValueError(
                "the bars of a history did not arrive together and in order"
            )
        offsets = [0, *starts.tolist(), len(bars)]
        histories = pa.ListArray.from_arrays(offsets, bars)
        enriched = add_window_fields(histories, order_by, statistics, lagged).flatten()[
            -len(batch) :
        ]
        yield pa.StructArray.from_arrays(
            [enriched.field(name) for name in names], names
        )
        carryover = [bars[max(offsets[-2], len(bars) - lookback_bars) :]]


def _iter_complete_histories(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.Array, pa.Array]]:
    """Yield symbols and their complete ``bar`` lists from rows sorted by ``symbol``.

    The last symbol of each batch is buffered because it may continue in the next batch.
    """
    carryover = []
    for batch in filter(len, batches):
        rows = pa.concat_arrays([*carryover, batch.to_struct_array()])
        runs = pc.run_end_encode(rows.field("symbol"))
        starts = [0, *runs.run_ends[:-1].to_pylist()]
        if len(starts) > 1:
            yield runs.values[:-1], pa.ListArray.from_arrays(starts, rows.field("bar"))
        carryover = [rows[starts[-1] :]]
    for rows in carryover:
        yield rows.field("symbol")[:1], pa.ListArray.from_arrays(
            [0, len(rows)], rows.field("bar")
        )


def replay_histories(
    batches: Iterable[pa.RecordBatch],
    dates_as_of: Mapping[dt.date, Sequence[dt.date]],
    statistics: Mapping[str, Statistic],
    lagged: Mapping[str, str],
) -> Iterator[pa.RecordBatch]:
    """Yield the requested bars with point-in-time window fields, from versions sorted by symbol."""
    for symbols, histories in _iter_complete_histories(batches):
        versions, version_history_ids = _flatten_and_sort_bars(histories, "date")
        date, known_from, known_until = (
            np.asarray(versions.field(name))
            for name in ("date", "known_from", "known_until")
        )
        for as_of, requested_dates in dates_as_of.items():
            is_effective = (known_from <= np.datetime64(as_of)) & ~(
                known_until <= np.datetime64(as_of)
            )
            row_indices = np.flatnonzero(
                np.isin(date[is_effective], np.array(requested_dates, dtype=date.dtype))
            )
            if len(row_indices):
                bars = versions.filter(is_effective)
                history_ids = version_history_ids[is_effective]
                keys = {
                    "symbol": symbols.take(history_ids[row_indices]),
                    "as_of": pa.repeat(as_of, len(row_indices)),
                }
                window_fields = _compute_window_fields(
                    bars, history_ids, row_indices, statistics, lagged
                )
                yield pa.record_batch(
                    keys | _fields(bars.take(row_indices)) | window_fields
                )


def _reduce_windows(
    operation: np.ufunc, start: np.ndarray, stop: np.ndarray, values: np.ndarray
) -> np.ndarray:
    bounds = np.column_stack([start, stop]).ravel()
    reduced = operation.reduceat(np.append(values, np.nan), bounds)[::2]
    return np.where(stop > start, reduced, np.nan)


def maximum(start: np.ndarray, stop: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the maximum of each window."""
    return _reduce_windows(np.fmax, start, stop, values)


def minimum(start: np.ndarray, stop: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the minimum of each window."""
    return _reduce_windows(np.fmin, start, stop, values)


def mean(start: np.ndarray, stop: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the mean of each window."""
    is_valid = ~np.isnan(values)
    cumulative_count = np.append(0, is_valid.cumsum())
    return _reduce_windows(np.add, start, stop, np.where(is_valid, values, 0)) / (
        cumulative_count[stop] - cumulative_count[start]
    )


def _with_window_matrix(
    statistic: Callable[..., np.ndarray],
) -> Callable[..., np.ndarray]:
    """Wrap a statistic so it receives each column as a matrix with one NaN-padded window per row.

    The matrices are built one block of rows at a time so they fit in the CPU cache.
    """

    @wraps(statistic)
    def apply_to_windows(
        start: np.ndarray, stop: np.ndarray, *columns: np.ndarray, **options
    ) -> np.ndarray:
        lengths = stop - start
        width = max(1, lengths.max())
        views = [
            sliding_window_view(np.pad(column, (0, width)), width) for column in columns
        ]
        padding_mask = np.arange(width) >= np.arange(width + 1)[:, None]
        block_rows = max(1, _CELLS_PER_BLOCK // width)
        results = []
        for offset in range(0, len(start), block_rows):
            block = slice(offset, offset + block_rows)
            matrices = [view[start[block]] for view in views]
            for matrix in matrices:
                matrix[padding_mask[lengths[block]]] = np.nan
            results.append(statistic(*matrices, **options))
        return np.concatenate(results)

    return apply_to_windows


def _row_dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", left, right)


def _centre(spans: np.ndarray, is_missing: np.ndarray) -> np.ndarray:
    """Subtract each window's mean in place, zero its missing values and return its non-null count.

    Shifting by the first valid value preserves precision and makes constant windows exactly zero.
    """
    count = spans.shape[1] - is_missing.sum(axis=1, dtype=np.int32)
    spans -= spans[np.arange(len(spans)), is_missing.argmin(axis=1), None]
    spans[is_missing] = 0
    spans -= (spans.sum(axis=1) / count)[:, None]
    spans[is_missing] = 0
    return count


@_with_window_matrix
def deviation(spans: np.ndarray) -> np.ndarray:
    """Return the population standard deviation of each window."""
    count = _centre(spans, np.isnan(spans))
    return np.sqrt(_row_dot(spans, spans) / count)


@_with_window_matrix
def median(spans: np.ndarray) -> np.ndarray:
    """Return the median of each window, averaging the two middle values for an even count."""
    spans.sort(axis=1)
    row_indices = np.arange(len(spans))
    count = spans.shape[1] - np.isnan(spans).sum(axis=1, dtype=np.int32)
    return (spans[row_indices, (count - 1) // 2] + spans[row_indices, count // 2]) / 2


@_with_window_matrix
def slope(y: np.ndarray, x: np.ndarray, min_pairs: int) -> np.ndarray:
    """Return the OLS slope of y on x over each window's complete pairs, or NaN if x is constant."""
    is_missing = np.isnan(x) | np.isnan(y)
    _centre(y, is_missing)
    n_pairs = _centre(x, is_missing)
    return np.where(n_pairs >= min_pairs, _row_dot(x, y) / _row_dot(x, x), np.nan)


def decayed_mean(
    start: np.ndarray, stop: np.ndarray, values: np.ndarray, decay: float
) -> np.ndarray:
    """Return the exponentially weighted mean of windows that start at the symbol's first row."""
    weighted = (
        pd.Series(values)
        .groupby(start)
        .ewm(alpha=1 - decay, adjust=False, ignore_na=True)
    )
    return np.where(stop > start, weighted.mean().to_numpy()[stop - 1], np.nan)


def clip_outliers(samples: pa.Array) -> pa.Array:
    """Apply 3-sigma clipping to each list until no outliers remain, and return its statistics."""
    sizes = samples.value_lengths().to_numpy().astype(np.int64)
    values = samples.flatten().to_numpy()
    sample_ids = np.repeat(np.arange(len(sizes)), sizes)
    n_passes = np.zeros(len(sizes), dtype=np.int32)
    raw_stddevs = None
    while True:
        n_inliers = np.bincount(sample_ids)
        means = np.bincount(sample_ids, values) / n_inliers
        distances = np.abs(values - means[sample_ids])
        stddevs = np.sqrt(np.bincount(sample_ids, distances**2) / n_inliers)
        if raw_stddevs is None:
            raw_stddevs = stddevs
        is_outlier = distances - 3 * stddevs[sample_ids] > 1e-12
        if not is_outlier.any():
            break
        n_passes[np.unique(sample_ids[is_outlier])] += 1
        values = values[~is_outlier]
        sample_ids = sample_ids[~is_outlier]
    return pa.StructArray.from_arrays(
        [sizes, sizes - n_inliers, n_passes, means, stddevs, raw_stddevs],
        ["n_returns", "n_removed", "n_rounds", "clean_mean", "clean_std", "raw_std"],
    )


def clip_histories(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one ``clip_outliers`` row per symbol from scalar ``bar`` values sorted by symbol."""
    for symbols, samples in _iter_complete_histories(batches):
        yield pa.record_batch({"symbol": symbols} | _fields(clip_outliers(samples)))
