"""Splitting large CSV files between tasks although quoted fields may break lines.

Spark splits a text file at line breaks. Whether a split starts inside a quoted
field depends on all text before it, so a first pass finds, for each split, how
it would end from either beginning. With that known, a second pass joins the
lines of each record; a record that crosses splits goes to the one it began in.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A whole field with its comma, and a quoted field that the line doesn't close.
_FIELD = r'(?:"(?:[^"]|"")*"(?:[^",][^,]*)?|[^",][^,]*)?,'
_OPEN = r'"(?:[^"]|"")*$'
# Lines that end inside a quoted field, by whether they start in one.
_OPENS = rf"^(?:{_FIELD})*{_OPEN}"
_STAYS = rf'^(?:[^"]|"")*(?:"(?:[^",][^,]*)?,(?:{_FIELD})*{_OPEN})?$'

# The rest of a record that a split starts with is passed on by the driver up to this many bytes.
MAX_REST = 1 << 20

SPLIT_SCHEMA = "file string, start long, opened boolean, stayed boolean, rest binary, returns boolean"


def _record_ends(lines: pa.Array, inside: bool) -> tuple[np.ndarray, bool]:
    """Which lines end a record, given whether the first starts inside a field; and whether the last ends in one."""
    opens = np.flatnonzero(pc.match_substring_regex(lines, _OPENS).to_numpy(zero_copy_only=False))
    ends, at = np.ones(len(lines), dtype=bool), 0
    if not inside and not len(opens):
        return ends, False
    closes = np.flatnonzero(~pc.match_substring_regex(lines, _STAYS).to_numpy(zero_copy_only=False))
    while at < len(lines):
        turns = closes if inside else opens
        k = np.searchsorted(turns, at)
        turn = int(turns[k]) if k < len(turns) else len(lines)
        if inside:
            ends[at:turn] = False
        elif turn < len(lines):
            ends[turn] = False
        if turn == len(lines):
            break
        inside, at = not inside, turn + 1
    return ends, inside


def _by_split(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[tuple[str, int], pa.Array]]:
    """Runs of lines of one split."""
    for batch in batches:
        starts, files = batch.column("start").to_numpy(), batch.column("file")
        new_file = pc.not_equal(files[1:], files[:-1]).to_numpy(zero_copy_only=False) if len(files) > 1 else np.zeros(0, dtype=bool)
        cuts = [0, *(np.flatnonzero((starts[1:] != starts[:-1]) | new_file) + 1).tolist(), len(starts)]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield (files[a].as_py(), int(starts[a])), batch.column("value")[a:b]


def _look_at_splits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per split: how it ends from either beginning, and the rest of a record it may start with."""
    splits: dict[tuple[str, int], dict] = {}
    for key, lines in _by_split(batches):
        s = splits.setdefault(key, {"opened": False, "stayed": True, "rest": [], "size": 0, "whole": False, "returns": lines[0].as_py().endswith(b"\r")})
        _, s["opened"] = _record_ends(lines, s["opened"])
        ends, s["stayed"] = _record_ends(lines, s["stayed"])
        if not s["whole"] and s["size"] <= MAX_REST:
            upto = int(np.argmax(ends)) + 1 if ends.any() else len(lines)
            s["size"] += pc.sum(pc.binary_length(lines[:upto])).as_py() + upto
            s["whole"] = bool(ends.any())
            s["rest"] = s["rest"] + lines[:upto].to_pylist() if s["size"] <= MAX_REST else []
    rows = [
        {"file": f, "start": at, "opened": s["opened"], "stayed": s["stayed"], "rest": b"\n".join(s["rest"]) if s["size"] <= MAX_REST else None, "returns": s["returns"]}
        for (f, at), s in splits.items()
    ]
    schema = pa.schema([("file", pa.string()), ("start", pa.int64()), ("opened", pa.bool_()), ("stayed", pa.bool_()), ("rest", pa.binary()), ("returns", pa.bool_())])
    yield pa.RecordBatch.from_pylist(rows, schema=schema)


def _join_lines(splits: dict[tuple[str, int], tuple[bool, bytes | None, bool]]):
    """A function that turns the lines of whole splits into records, without header and empty lines."""

    def records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch(file: str, found: pa.Array, returns: bool) -> pa.RecordBatch:
            if returns:
                found = pc.replace_substring(found, b"\r\n", b"\n")
                found = pc.replace_substring_regex(found, r"\r$", "")
            found = found.filter(pc.greater(pc.binary_length(found), 0))
            return pa.RecordBatch.from_arrays([pa.repeat(file, len(found)), found], ["file", "record"])

        last, inside, skip, begun, header = None, False, False, [], False
        for key, lines in _by_split(batches):
            if key != last:
                if begun:
                    yield batch(last[0], pa.array([b"\n".join([*begun, *splits[last][1]])], pa.binary()), splits[last][2])
                last, inside, begun, header = key, splits[key][0], [], key[1] == 0
                skip = inside
            ends, inside = _record_ends(lines, inside)
            if skip:  # the first lines belong to the split before
                if not ends.any():
                    continue
                upto = int(np.argmax(ends)) + 1
                lines, ends, skip = lines[upto:], ends[upto:], False
            if begun or not ends.all():
                joined, texts = [], lines.to_pylist()
                for text, end in zip(texts, ends.tolist()):
                    begun.append(text)
                    if end:
                        joined.append(b"\n".join(begun))
                        begun = []
                lines = pa.array(joined, pa.binary())
            if header:
                filled = np.flatnonzero(pc.greater(pc.binary_length(pc.replace_substring_regex(lines, r"\r$", "")), 0).to_numpy(zero_copy_only=False))
                lines, header = (lines[int(filled[0]) + 1 :], False) if len(filled) else (lines[:0], True)
            if len(lines):
                yield batch(key[0], lines, splits[key][2])
        if begun:
            yield batch(last[0], pa.array([b"\n".join([*begun, *splits[last][1]])], pa.binary()), splits[last][2])

    return records


def needs_splitting(spark: SparkSession, path: str) -> bool:
    """Whether a file at ``path`` is larger than what Spark gives one task to read."""
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    share = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(spark.conf.get("spark.sql.files.maxPartitionBytes"))
    files = p.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(p) or []
    return any(f.isDirectory() or f.getLen() > share for f in files)


def csv_records(spark: SparkSession, path: str) -> DataFrame | None:
    """Every record below the header as text in ``record``, with its ``file``, read by many tasks in file order.

    None if a record's rest in a later split is too long to pass on.
    """
    text = spark.read.option("lineSep", "\n").text(path)
    lines = text.select(
        F.col("value").cast("binary").alias("value"), F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start")
    )
    found = sorted(lines.mapInArrow(_look_at_splits, SPLIT_SCHEMA).collect(), key=lambda s: (s["file"], s["start"]))
    splits, inside, file, returns = {}, False, None, False
    for s in found:
        if s["file"] != file:
            file, inside, returns = s["file"], False, s["returns"]
        splits[file, s["start"]] = [inside, [], returns]
        inside = s["stayed"] if inside else s["opened"]
    # what follows a split that ends inside a field, up to the end of that record
    for k in range(len(found) - 2, -1, -1):
        s, after = found[k], found[k + 1]
        if s["file"] == after["file"] and splits[after["file"], after["start"]][0]:
            if after["rest"] is None:
                return None
            closed = _closes(after["rest"])
            splits[s["file"], s["start"]][1] = [after["rest"], *([] if closed else splits[after["file"], after["start"]][1])]
    return lines.mapInArrow(_join_lines(splits), "file string, record binary")


def _closes(rest: bytes) -> bool:
    """Whether these lines, which start inside a quoted field, reach the end of a record."""
    return not _record_ends(pa.array(rest.split(b"\n"), pa.binary()), True)[1]
