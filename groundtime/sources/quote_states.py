"""The quote state machine that each task runs over its input split of a CSV file.

A line break ends a record unless it is inside a quoted field. Only runs of double quotes change that state:

* An even-length run has no effect. It is escaped quotes, literal text, or a complete quoted field.
* An odd-length run after a comma or line break *toggles* the state: it opens a field or closes the open one.
* Any other odd-length run *resets* the state to outside: it closes the open field, or is literal, as in ``5" gap``.

A task cannot know the initial state of its split, so it tracks both. They converge at the first reset.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from groundtime.session import register_pickle_by_value

register_pickle_by_value(__name__)

_QUOTE, _COMMA, _CR, _LF = b'",\r\n'

_LONG = pa.int64()
_SCAN_RESULT_TYPE = pa.struct(
    {
        "n_before": _LONG,
        "n_records": _LONG,
        "cuts": pa.list_(_LONG),
        "ends_inside": pa.bool_(),
    }
)
_BLOCK_LOCATION_FIELDS = {"file": pa.string(), "split": _LONG, "block": _LONG}
BLOCK_SCHEMA = pa.schema(
    _BLOCK_LOCATION_FIELDS
    | {
        "text": pa.binary(),
        "from_outside": _SCAN_RESULT_TYPE,
        "from_inside": _SCAN_RESULT_TYPE,
    }
)


class QuoteRuns:
    """The runs of double quotes in a block of complete lines, and the quote state after each run."""

    def __init__(self, lines: bytes):
        self.text = np.frombuffer(lines, np.uint8)
        quote_offsets = np.flatnonzero(self.text == _QUOTE)
        run_indices = np.flatnonzero(np.diff(quote_offsets, prepend=-2) > 1)
        self._starts = quote_offsets[run_indices]
        self._lengths = np.diff(run_indices, append=len(quote_offsets))
        # For a run at offset 0, index -1 wraps around to the final line terminator.
        self._follows_delimiter = np.isin(
            self.text[self._starts - 1], (_COMMA, _CR, _LF)
        )
        is_odd = self._lengths % 2 == 1
        n_toggles = np.append(0, np.cumsum(is_odd & self._follows_delimiter))
        is_reset = np.append(False, is_odd & ~self._follows_delimiter)
        last_reset = np.maximum.accumulate(is_reset * np.arange(len(is_reset)))
        self._is_flipped = (n_toggles - n_toggles[last_reset]) % 2 == 1
        self._is_unsettled = last_reset == 0

    def enclosed(self, offsets: np.ndarray, starts_inside: bool = False) -> np.ndarray:
        """Return whether a quoted field is open immediately before each byte offset."""
        n_runs_before = np.searchsorted(self._starts, offsets)
        return self._is_flipped[n_runs_before] ^ (
            starts_inside & self._is_unsettled[n_runs_before]
        )

    def markup(self) -> np.ndarray:
        """Return the byte offsets of the enclosing and escape quotes. The text must consist of complete records."""
        is_inside = self.enclosed(self._starts)
        n_literal = np.where(
            is_inside | self._follows_delimiter,
            (self._lengths - 1 + is_inside) // 2,
            self._lengths,
        )
        n_markup = self._lengths - n_literal
        return np.repeat(
            self._starts - (np.cumsum(n_markup) - n_markup), n_markup
        ) + np.arange(n_markup.sum())


class ParsedRecords(NamedTuple):
    """A flat array of field ``values``, with each record's ``first`` field index and its field count in ``size``."""

    values: pa.Array
    first: np.ndarray
    size: np.ndarray

    @classmethod
    def parse(cls, data: bytes) -> ParsedRecords:
        """Parse complete CSV records into fields. Blank lines are skipped and invalid UTF-8 bytes are replaced."""
        quote_runs = QuoteRuns(data.decode(errors="replace").encode())
        text = quote_runs.text
        markup = quote_runs.markup()
        delimiters = np.flatnonzero((text == _COMMA) | (text == _CR) | (text == _LF))
        field_ends = delimiters[~quote_runs.enclosed(delimiters)]
        offsets = np.append(
            0,
            field_ends
            - np.arange(len(field_ends))
            - np.searchsorted(markup, field_ends),
        ).astype(np.int32)
        content = np.delete(text, np.append(field_ends, markup))
        values = pa.Array.from_buffers(
            pa.string(),
            len(field_ends),
            [None, pa.py_buffer(offsets), pa.py_buffer(content)],
        )

        last_fields = np.flatnonzero(text[field_ends] != _COMMA)
        n_fields = np.diff(last_fields, prepend=-1)
        has_text = np.diff(field_ends[last_fields], prepend=-1) > 1
        return cls(values, (last_fields + 1 - n_fields)[has_text], n_fields[has_text])

    def column(self, index: int) -> pa.Array:
        """Return each record's field at the zero-based ``index``, or null where the index is out of range."""
        return self.values.take(
            pa.array(self.first + index, mask=(index >= self.size) | (index < 0))
        )


class _ScanResult(NamedTuple):
    """The result of scanning a block of lines, assuming a given initial quote state for its split.

    ``n_records`` records start in the block, preceded by ``n_before`` in the split. ``cuts`` holds the start offsets
    of the first, second and last of them, or the block's end if there are too few. Only complete records lie
    between the last two offsets.
    """

    n_before: int = 0
    n_records: int = 0
    cuts: tuple[int, ...] = ()
    ends_inside: bool = False

    def continued(self, quote_runs: QuoteRuns, line_breaks: np.ndarray) -> _ScanResult:
        text = quote_runs.text
        is_inside = quote_runs.enclosed(np.append(0, line_breaks), self.ends_inside)
        line_starts = np.append(0, line_breaks[:-1] + 1)
        record_starts = line_starts[~is_inside[:-1] & (line_starts < line_breaks)]
        cuts = [
            *record_starts[:2].tolist(),
            *record_starts[1:][-1:].tolist(),
            *[len(text)] * 3,
        ][:3]
        return _ScanResult(
            self.n_before + self.n_records,
            len(record_starts),
            tuple(cuts),
            bool(is_inside[-1]),
        )


def read_both_ways(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate a task's ``file, split, line`` rows into blocks in read order, and scan each for both initial states."""
    current_split, scan_results, block_ids = None, {}, count()
    for batch in filter(len, batches):
        files = batch["file"]
        split_starts = batch["split"]
        split_changed = pc.or_(
            pc.not_equal(files[1:], files[:-1]),
            pc.not_equal(split_starts[1:], split_starts[:-1]),
        )
        for start, stop in pairwise(
            [0, *np.flatnonzero(split_changed) + 1, len(batch)]
        ):
            if (
                split_key := {
                    "file": files[start].as_py(),
                    "split": split_starts[start].as_py(),
                }
            ) != current_split:
                current_split, scan_results = split_key, {
                    "from_outside": _ScanResult(),
                    "from_inside": _ScanResult(ends_inside=True),
                }
            lines = b"\n".join(
                [*batch["line"][start:stop].to_numpy(zero_copy_only=False), b""]
            )
            quote_runs = QuoteRuns(lines)
            line_breaks = np.flatnonzero(
                (quote_runs.text == _CR) | (quote_runs.text == _LF)
            )
            scan_results = {
                name: result.continued(quote_runs, line_breaks)
                for name, result in scan_results.items()
            }
            yield pa.RecordBatch.from_pylist(
                [
                    current_split
                    | scan_results
                    | {"block": next(block_ids), "text": lines}
                ],
                BLOCK_SCHEMA,
            )
