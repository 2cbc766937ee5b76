"""Per-task steps of the repeat search. Each maps the Arrow tables of one document block or anchor bucket to a table."""

from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest
from zstandard import ZstdCompressor, ZstdDecompressor

from swipewatch.llm.repeats.anchors import (
    BRANCHING,
    CROWDED,
    LEFT_DIVERSE,
    SHARED,
    TextBlock,
    Tally,
)
from swipewatch.llm.repeats.suffix_array import DIVERSE, Segment, find_maximal_repeats
from swipewatch.llm.tasks import find_run_starts, runs

NO_ID = np.iinfo(np.int64).max
# Unless ``uncut`` is set, about one in this many anchors forces a new segment. Duplicates of a very long document
# are then compared a few kilobytes at a time, in different tasks.
ANCHORS_PER_SEGMENT = 128

_LONG = pa.int64()
_BYTES = pa.binary()
_PLACES = pa.list_(pa.int32())
_TALLY_TYPES = (np.uint32, np.uint64, np.uint16, np.uint8)
_IDENTITY_FIELDS = {"anchor": _LONG, "text": _BYTES, "starts": _LONG, "before": _LONG}
_TOTAL_FIELDS = {"first_doc": _LONG, "last_doc": _LONG, "copies": _LONG}
_GROUP_FIELDS = {
    "repeat_id": _LONG,
    "length": _LONG,
    "first_doc_id": _LONG,
    "n_occurrences": _LONG,
}

# Anchor statistics and flags are stored as packed arrays, one row per (block, bucket) pair.
TALLY_SCHEMA = pa.schema(
    {"bucket": _LONG, "block": _LONG, **dict.fromkeys(Tally._fields, _BYTES)}
)
VERDICT_SCHEMA = pa.schema(
    {"block": _LONG, "bucket": _LONG, "key": _BYTES, "flags": _BYTES}
)
HOT_ANCHOR_SCHEMA = pa.schema({"bucket": _LONG, **_IDENTITY_FIELDS, **_TOTAL_FIELDS})
SEGMENT_SCHEMA = pa.schema(
    [*HOT_ANCHOR_SCHEMA, ("crowded", pa.bool_()), ("block", _LONG), ("places", _PLACES)]
)
REPEAT_SCHEMA = pa.schema(
    {"block": _LONG, "places": _PLACES, "offset": _LONG, **_GROUP_FIELDS}
)
REMOVAL_SCHEMA = pa.schema(
    {
        "block": _LONG,
        "places": _PLACES,
        "offset": _LONG,
        "stop": _LONG,
        "first_doc_id": _LONG,
    }
)
OCCURRENCE_SCHEMA = pa.schema({**_GROUP_FIELDS, "doc_id": _LONG, "start": _LONG})
SEGMENT_KEY_COLUMNS = tuple(_IDENTITY_FIELDS)


def compressed(texts: pa.Array) -> pa.Array:
    """Compress texts for the shuffle. They are read three times, and this shrinks them more than Spark would."""
    return _map_to_binary(texts, ZstdCompressor(level=1).compress)


def _map_to_binary(
    values: pa.Array | pa.ChunkedArray, convert: Callable[[bytes], bytes]
) -> pa.Array:
    return pa.array(
        [convert(value.as_py()) if value.is_valid else None for value in values], _BYTES
    )


def _rows_to_table(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    return (
        pa.table([list(column) for column in zip(*rows)], schema=schema)
        if rows
        else schema.empty_table()
    )


def _pack_runs(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Split ``values`` at ``starts`` into one binary value per run. Zero-copy, as a large corpus has many short runs."""
    offsets = (np.append(starts, len(values)) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        _BYTES, len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    )


def _unpack_runs(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    joined = pc.binary_join(
        pa.ListArray.from_arrays([0, len(column)], column.combine_chunks()), b""
    )
    return np.frombuffer(joined[0].as_buffer(), dtype)


def _repeat_per_entry(packed: pa.Table, column_name: str) -> np.ndarray:
    return np.repeat(
        packed[column_name].to_numpy(), pc.binary_length(packed["flags"]).to_numpy()
    )


def _explode_occurrences(repeats: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return each occurrence's row index in ``repeats`` and its position in the block."""
    source_rows = np.repeat(
        np.arange(len(repeats)), pc.list_value_length(repeats["places"]).to_numpy()
    )
    return (
        source_rows,
        pc.list_flatten(repeats["places"]).to_numpy()
        + repeats["offset"].to_numpy()[source_rows],
    )


@dataclass(frozen=True)
class RepeatSearchSteps:
    """The steps of a repeat search, in execution order."""

    min_length: int
    crowd: int
    uncut: bool
    anchor_buckets: int
    suffix_buckets: int
    salts: int

    def _open(self, documents: pa.Table) -> tuple[pa.Table, TextBlock, np.ndarray]:
        """Sort and decompress a block, so its layout is the same in every step and retry regardless of row order."""
        documents = documents.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        texts = _map_to_binary(documents["text"], ZstdDecompressor().decompress)
        documents = documents.drop_columns("text").append_column("text", texts)
        block = TextBlock(texts.fill_null(b"").to_pylist(), self.min_length)
        return documents, block, documents["doc_id"].fill_null(NO_ID).to_numpy()

    def tally_anchors(self, documents: pa.Table) -> pa.Table:
        """Count a block's anchors, pre-aggregating to one entry per anchor before the shuffle."""
        stats = self._open(documents)[1].tally(self.anchor_buckets)
        starts = find_run_starts(stats.key >> 32)
        packed = (
            _pack_runs(column.astype(dtype), starts)
            for column, dtype in zip(stats, _TALLY_TYPES)
        )
        partition_keys = stats.key[starts] >> 32, pa.repeat(
            documents["block"][0], len(starts)
        )
        return pa.table([*partition_keys, *packed], schema=TALLY_SCHEMA)

    def judge_anchors(self, anchor_stats: pa.Table) -> pa.Table:
        """Merge a bucket's anchor statistics and return the flags of each block's shared anchors."""
        entries = Tally(
            *(
                _unpack_runs(anchor_stats[name], dtype)
                for name, dtype in zip(Tally._fields, _TALLY_TYPES)
            )
        )
        block_ids = _repeat_per_entry(anchor_stats, "block")
        order = np.argsort(entries.key)
        sorted_entries = entries.take(order)
        totals = sorted_entries.merged(block_ids[order])
        flags = np.empty(len(order), np.uint8)
        sizes = np.diff(find_run_starts(sorted_entries.key), append=len(order))
        flags[order] = np.repeat(
            totals.flags | CROWDED * (totals.occurrences > self.crowd), sizes
        )
        is_shared = flags & SHARED > 0
        starts = find_run_starts(block_ids[is_shared])
        partition_keys = block_ids[is_shared][starts], pa.repeat(
            anchor_stats["bucket"][0], len(starts)
        )
        return pa.table(
            [
                *partition_keys,
                *(
                    _pack_runs(column[is_shared], starts)
                    for column in (entries.key, flags)
                ),
            ],
            schema=VERDICT_SCHEMA,
        )

    def cut_segments(self, documents: pa.Table, anchor_flags: pa.Table) -> pa.Table:
        """Extract the segments of a block that go into the suffix array, with one row per distinct segment."""
        if not len(anchor_flags):
            return SEGMENT_SCHEMA.empty_table()
        _, block, doc_ids = self._open(documents)
        keys, begin, end, suffix_counts, prev_bytes, is_hot = self._stretches(
            block, anchor_flags
        )
        occurrences_by_segment = defaultdict(list)
        columns = (
            keys,
            begin,
            end,
            suffix_counts,
            prev_bytes,
            is_hot,
            doc_ids[block.row_at(begin)],
        )
        for key, start, stop, suffix_count, prev_byte, is_salted, doc_id in zip(
            *(column.tolist() for column in columns)
        ):
            occurrences_by_segment[
                key, block.data[start:stop], suffix_count, prev_byte, is_salted
            ].append((start, doc_id))
        block_id, rows = documents["block"][0].as_py(), []
        for (*segment_key, is_salted), occurrences in occurrences_by_segment.items():
            positions, docs = zip(*occurrences)
            bucket = (
                segment_key[0] + is_salted * (block_id % self.salts)
            ) % self.suffix_buckets
            rows.append(
                (
                    bucket,
                    *segment_key,
                    min(docs),
                    max(docs),
                    len(docs),
                    is_salted,
                    block_id,
                    positions,
                )
            )
        return _rows_to_table(rows, SEGMENT_SCHEMA)

    def _stretches(self, block: TextBlock, anchor_flags: pa.Table) -> list[np.ndarray]:
        """Return each segment's anchor key, start, end, suffix count, preceding byte and hot-anchor flag.

        A segment starts where a maximal repeat can start, and extends as long as anchors are shared. Each window of
        an anchor that is both hot and branching becomes its own segment, so that identical windows can be aggregated
        and distinct ones go to different tasks.
        """
        _, _, first, stop = anchors = block.anchors()
        keys = block.keys(anchors, self.anchor_buckets)
        shared_keys = _repeat_per_entry(anchor_flags, "bucket") << 32 | _unpack_runs(
            anchor_flags["key"], np.uint32
        )
        match_indices = (
            pc.index_in(pa.array(keys), pa.array(shared_keys)).fill_null(-1).to_numpy()
        )
        is_shared = match_indices >= 0
        flags = _unpack_runs(anchor_flags["flags"], np.uint8)[match_indices[is_shared]]
        keys, first, stop, row = (
            keys[is_shared],
            first[is_shared],
            stop[is_shared],
            anchors.row[is_shared],
        )

        is_hot = flags & CROWDED > 0
        is_split = is_hot & (flags & BRANCHING > 0)
        is_contiguous = first == np.roll(stop, 1)
        is_break = ~is_contiguous | is_split | np.roll(is_split, 1)
        is_start = (
            is_break
            | (flags & LEFT_DIVERSE > 0)
            | (keys % ANCHORS_PER_SEGMENT == 0) & (not self.uncut)
        )
        is_boundary = is_break if self.uncut else is_start
        end = (
            stop[np.roll(is_boundary, -1)][np.cumsum(is_boundary) - 1]
            + self.min_length
            - 1
        )
        raw_prev_bytes = np.frombuffer(block.data, np.uint8)[first - 1].astype(np.int64)
        prev_bytes = np.where(
            is_boundary & is_contiguous | (first == block.starts[row]),
            DIVERSE,
            raw_prev_bytes,
        )
        segment_columns = [
            column[is_start & ~is_split]
            for column in (keys, first, end, stop - first, prev_bytes, is_hot)
        ]

        window_counts = (stop - first)[is_split]
        window_starts = np.repeat(
            stop[is_split] - np.cumsum(window_counts), window_counts
        ) + np.arange(window_counts.sum())
        window_keys = (block.digest(window_starts, self.min_length) >> 2).astype(
            np.int64
        )
        window_columns = np.broadcast_arrays(
            -1 - window_keys,
            window_starts,
            window_starts + self.min_length,
            1,
            DIVERSE,
            True,
        )
        return [np.concatenate(pair) for pair in zip(segment_columns, window_columns)]

    def count_crowds(self, segments: pa.Table) -> pa.Table:
        """Compute one bucket's partial totals for hot-anchor segments, which are salted across buckets."""
        grouped = segments.filter(segments["crowded"]).group_by(
            ["bucket", *SEGMENT_KEY_COLUMNS], use_threads=False
        )
        totals = grouped.aggregate(
            [("first_doc", "min"), ("last_doc", "max"), ("copies", "sum")]
        )
        return totals.rename_columns(HOT_ANCHOR_SCHEMA.names)

    def _scan_suffixes(self, segments: pa.Table, hot_totals: pa.Table) -> pa.Table:
        """Return a bucket's maximal repeats, once for each ``row`` of ``segments`` and ``offset`` where they occur."""
        local = segments.select(HOT_ANCHOR_SCHEMA.names[:-1])
        local = local.append_column(
            "copies", pc.if_else(segments["crowded"], 0, segments["copies"])
        )
        combined = pa.concat_tables(
            [local.cast(HOT_ANCHOR_SCHEMA), hot_totals.cast(HOT_ANCHOR_SCHEMA)]
            if len(hot_totals)
            else [local]
        )
        order = np.argsort(combined["anchor"].to_numpy())
        combined = combined.take(order)
        rows = list(
            zip(
                order.tolist(),
                *(combined[name].to_numpy().tolist() for name in Segment._fields)
            )
        )
        matches, num_local_rows = [], len(segments)
        for start, stop in runs(combined["anchor"].to_numpy()):
            rows_by_segment = defaultdict(list)
            for row in rows[start:stop]:
                rows_by_segment[row[1:4]].append(row)
            distinct_segments, source_rows = [], []
            for segment_key, members in rows_by_segment.items():
                row_indices, _, _, _, first_docs, last_docs, copies = zip(*members)
                distinct_segments.append(
                    Segment(*segment_key, min(first_docs), max(last_docs), sum(copies))
                )
                source_rows.append(
                    [index for index in row_indices if index < num_local_rows]
                )
            for repeat in find_maximal_repeats(distinct_segments, self.min_length):
                group = (
                    xxh64_intdigest(repeat.text) - 2**63,
                    len(repeat.text),
                    repeat.first_doc,
                    repeat.occurrences,
                )
                matches += [
                    (row, suffix.offset, *group)
                    for suffix in repeat.suffixes
                    for row in source_rows[suffix.segment]
                ]
        names = ["row", "offset", *_GROUP_FIELDS]
        return pa.table(
            list(np.array(matches, np.int64).reshape(-1, len(names)).T), names
        )

    def find_repeats(self, segments: pa.Table, hot_totals: pa.Table) -> pa.Table:
        """Return all occurrences of a bucket's repeats, keyed by the block that contains them."""
        repeats = self._scan_suffixes(segments, hot_totals)
        locations = segments.select(["block", "places"]).take(repeats["row"])
        return pa.table(
            [*locations.columns, *repeats.drop_columns("row").columns],
            schema=REPEAT_SCHEMA,
        )

    def find_removals(self, segments: pa.Table, hot_totals: pa.Table) -> pa.Table:
        """Like :meth:`find_repeats`, but return only the spans to remove from documents after ``first_doc_id``.

        Repeats that start in the same segment all overlap, so they merge into one span that is removed from every
        copy of the segment and one that is removed from all copies outside its first document.
        """
        repeats = self._scan_suffixes(segments, hot_totals)
        repeats = repeats.filter(
            pc.less(repeats["first_doc_id"], segments["last_doc"].take(repeats["row"]))
        )
        keep_in_first_doc = pc.equal(
            repeats["first_doc_id"], segments["first_doc"].take(repeats["row"])
        )
        stop = pc.add(repeats["offset"], repeats["length"])
        grouped = (
            repeats.append_column("spared", keep_in_first_doc)
            .append_column("stop", stop)
            .group_by(["row", "spared"], False)
        )
        merged = grouped.aggregate(
            [("offset", "min"), ("stop", "max"), ("first_doc_id", "min")]
        )
        locations = segments.select(["block", "places"]).take(merged["row"])
        return pa.table(
            [*locations.columns, *merged.drop_columns(["row", "spared"]).columns],
            schema=REMOVAL_SCHEMA,
        )

    def list_occurrences(self, documents: pa.Table, repeats: pa.Table) -> pa.Table:
        """Convert positions in a block to document ids and offsets."""
        if not len(repeats):
            return OCCURRENCE_SCHEMA.empty_table()
        documents, block, _ = self._open(documents)
        source_rows, positions = _explode_occurrences(repeats)
        row = block.row_at(positions)
        group_columns = repeats.select(list(_GROUP_FIELDS)).take(source_rows).columns
        return pa.table(
            [
                *group_columns,
                documents["doc_id"].take(row),
                positions - block.starts[row],
            ],
            schema=OCCURRENCE_SCHEMA,
        )

    def remove_later(
        self, documents: pa.Table, removals: pa.Table, whole_characters: bool
    ) -> pa.Table:
        """Remove every occurrence outside the first document of its repeat group."""
        documents, block, doc_ids = self._open(documents)
        removals = removals if len(removals) else REMOVAL_SCHEMA.empty_table()
        source_rows, begin = _explode_occurrences(removals)
        is_duplicate = (
            doc_ids[block.row_at(begin)]
            > removals["first_doc_id"].to_numpy()[source_rows]
        )
        lengths = pc.subtract(removals["stop"], removals["offset"]).to_numpy()
        begin, end = begin[is_duplicate], (begin + lengths[source_rows])[is_duplicate]
        if whole_characters:
            data = np.frombuffer(block.data, np.uint8)
            doc_starts = block.starts[block.row_at(begin)]
            for _ in range(3):
                begin = np.maximum(begin - (data[begin] >> 6 == 2), doc_starts)
                end = end + (data[end] >> 6 == 2)
        begin, end = np.sort(begin), np.sort(end)
        gap_indices = np.flatnonzero(begin[1:] > end[:-1])
        begin = np.concatenate([begin[:1], begin[gap_indices + 1]])
        end = np.concatenate([end[gap_indices], end[-1:]])

        row = block.row_at(begin)
        begin = begin - block.starts[row]
        end = end - block.starts[row]
        texts = documents["text"].to_pylist()
        for lo, hi in runs(row):
            retained_ranges = zip(
                [0, *end[lo:hi].tolist()], [*begin[lo:hi].tolist(), None]
            )
            texts[row[lo]] = b"".join(
                [texts[row[lo]][start:stop] for start, stop in retained_ranges]
            )
        list_offsets = np.searchsorted(row, np.arange(len(texts) + 1)).astype(np.int32)
        spans = pa.ListArray.from_arrays(
            list_offsets, pa.StructArray.from_arrays([begin, end], ["start", "end"])
        )
        passthrough = documents.drop_columns(["block", "doc_id", "text"])
        return passthrough.append_column(
            "kept_bytes", pa.array(texts, _BYTES)
        ).append_column("removed_spans", spans)
