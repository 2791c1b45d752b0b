"""Deduplicate lines shared by many documents, using a sharded minimal perfect hash index.

A line's key is the line with ASCII whitespace trimmed and A-Z lowercased. The index maps each
distinct key to a slot in two arrays, fingerprints and document counts, at about six bytes per key.
Keys found in multiple documents also record an owner, the document that retains the line. The
lines themselves are never shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import xxhash
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame

from feedwarden.llm.corpus import DOCUMENT_KEY, salted_join_by_key, select_texts
from feedwarden.llm.perfect_hash import PerfectHash, build_shard
from feedwarden.llm.tasks import map_blocks
from feedwarden.llm.words import sizes_to_offsets
from feedwarden.operators.frames import project, aggregate_by
from feedwarden.operators.skew import skew_aware_join, get_shuffle_partitions
from feedwarden.scratch import materialize

KEYS_PER_SHARD = 500_000
PROBES_PER_TASK = 1_000_000
MAX_LOADED_BYTES = 64 * 2**20
MAX_COUNT = np.iinfo(np.uint8).max

# NumPy dtype of each array stored in a shard.
_ARRAY_DTYPES = {
    "levels": "<i8",
    "words": "<u8",
    "fingerprints": "<u4",
    "counts": "u1",
    "owners": "<i8",
}

# Represents a null id and sorts before all other ids.
_NULL_ID_SENTINEL = int(np.iinfo(np.int64).min)


@dataclass(frozen=True)
class LineIndex:
    """Materialized index ``shards`` covering line keys of at least ``min_chars`` code points."""

    shards: DataFrame
    shard_count: int
    min_chars: int


def build_line_index(
    docs: DataFrame, min_chars: int = 20, keys_per_shard: int = KEYS_PER_SHARD
) -> LineIndex:
    """Index each key's distinct id count (capped at ``MAX_COUNT``) and owner (the largest id)."""
    key_stats = aggregate_by(
        _hash_lines(select_texts(docs), min_chars),
        ["high", "low"],
        holders="count(DISTINCT holder)",
        owner="max(holder)",
    )
    key_stats = materialize(key_stats)
    shard_count = max(
        -(-key_stats.count() // keys_per_shard), get_shuffle_partitions(docs)
    )
    sharded = project(key_stats, "*", shard=_shard_id_expr(shard_count))
    sharded = sharded.repartitionById(get_shuffle_partitions(docs), "shard")
    schema = ", ".join(["shard INT", *(f"{name} BINARY" for name in _ARRAY_DTYPES)])
    shards = sharded.groupBy("shard").applyInArrow(_build_index_shard, schema)
    return LineIndex(materialize(shards), shard_count, min_chars)


def drop_repeated_lines(
    docs: DataFrame,
    index: LineIndex | None = None,
    *,
    min_documents: int = 3,
    max_loaded_bytes: int = MAX_LOADED_BYTES,
) -> DataFrame:
    """Drop lines whose key occurs in at least ``min_documents`` documents, except from the owner.

    Returns one row per input row: ``doc_id``, the remaining ``text``, ``n_lines`` before dropping
    and ``n_dropped``. By default, ``index`` is built from ``docs``. If it fits in
    ``max_loaded_bytes``, each task loads it from shared storage. If it is larger, or on storage
    that only Spark can read, the line hashes are shuffled to its shards instead.

    A null or empty text counts as one empty line, and long texts are not truncated. Rows with the
    same id are one document, so duplicate rows count once and get the same result; a null id sorts
    first. Other columns are ignored, and empty input produces empty output.
    """
    if not 2 <= min_documents <= MAX_COUNT:
        raise ValueError(f"min_documents must be between 2 and {MAX_COUNT}.")
    index = index or build_line_index(docs)
    shard_bytes_expr = " + ".join(f"bigint(length({name}))" for name in _ARRAY_DTYPES)
    [index_bytes] = index.shards.selectExpr(
        f"coalesce(sum({shard_bytes_expr}), 0)"
    ).first()
    is_loadable = index_bytes <= max_loaded_bytes and all(
        map(_can_open, index.shards.inputFiles()[:1])
    )
    probe_fn = _probe_map_side if is_loadable else _probe_with_shuffle
    return probe_fn(select_texts(docs), index, min_documents)


def _can_open(file: str) -> bool:
    try:
        _open_parquet_file(file).close(force=True)
    except (OSError, pa.ArrowException):
        return False
    return True


def _open_parquet_file(file: str) -> pq.ParquetFile:
    filesystem, path = FileSystem.from_uri(file)
    return pq.ParquetFile(filesystem.open_input_file(path))


def _shard_id_expr(shard_count: int) -> str:
    return f"int(pmod(high, {shard_count}))"


class _LineBlock:
    """A block's lines, with the indices (``places``) and 128-bit ``keys`` of those long enough."""

    def __init__(self, block: pa.RecordBatch, min_chars: int):
        lines_by_doc = pc.split_pattern(block["text"], "\n")
        self.lines = lines_by_doc.flatten()
        self.bounds = lines_by_doc.offsets.to_numpy()
        normalized = pc.ascii_lower(pc.ascii_trim_whitespace(self.lines))
        self.places = np.flatnonzero(pc.utf8_length(normalized).to_numpy() >= min_chars)
        encoded = (
            normalized.take(self.places)
            .cast(pa.large_binary())
            .to_numpy(zero_copy_only=False)
        )
        digests = b"".join(map(xxhash.xxh3_128_digest, encoded))
        self.keys = np.frombuffer(digests, "<i8").reshape(-1, 2)
        self.rows = pc.list_parent_indices(lines_by_doc).to_numpy()[self.places]
        self.holders = (
            block["doc_id"]
            .cast(pa.int64())
            .fill_null(_NULL_ID_SENTINEL)
            .to_numpy()[self.rows]
        )


def _hash_lines(texts: DataFrame, min_chars: int) -> DataFrame:
    def hash_lines(blocks: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for block in blocks:
            line_block = _LineBlock(block, min_chars)
            yield {
                "high": line_block.keys[:, 0],
                "low": line_block.keys[:, 1],
                "holder": line_block.holders,
                "text_hash": block["text_hash"].take(line_block.rows),
                "line": line_block.places - line_block.bounds[line_block.rows],
            }

    keyed_texts = project(texts, "*", f"{DOCUMENT_KEY}.text_hash AS text_hash")
    schema = "high BIGINT, low BIGINT, holder BIGINT, text_hash BIGINT, line BIGINT"
    return map_blocks(keyed_texts, hash_lines, schema)


def _extract_keys(table: pa.Table) -> np.ndarray:
    return np.column_stack([table["high"].to_numpy(), table["low"].to_numpy()])


def _build_index_shard(entries: pa.Table) -> pa.Table:
    keys = _extract_keys(entries).view(np.uint64)
    levels, words = build_shard(keys)
    slot_order = np.argsort(
        PerfectHash([levels], words).slots(np.zeros(len(keys), np.intp), keys)
    )
    doc_counts = entries["holders"].to_numpy()[slot_order]
    arrays = {
        "levels": levels,
        "words": words,
        "fingerprints": keys[slot_order, 1],
        "counts": np.minimum(doc_counts, MAX_COUNT),
        "owners": entries["owner"].to_numpy()[slot_order][doc_counts > 1],
    }
    serialized = {
        name: [arrays[name].astype(dtype).tobytes()]
        for name, dtype in _ARRAY_DTYPES.items()
    }
    return pa.table({"shard": entries["shard"][:1], **serialized})


class _LoadedShards:
    """Some or all shards of an index, loaded into memory for lookups."""

    def __init__(self, shards: pa.Table, shard_count: int):
        shards = shards.sort_by("shard").to_pydict()
        arrays = {
            name: np.frombuffer(b"".join(shards[name]), _ARRAY_DTYPES[name])
            for name in _ARRAY_DTYPES
        }
        levels_by_shard = dict(zip(shards["shard"], shards["levels"]))
        # Missing and empty shards all map to an extra placeholder shard with no levels.
        levels = [
            np.frombuffer(sizes, _ARRAY_DTYPES["levels"])
            for sizes in [*levels_by_shard.values(), b""]
        ]
        self.places = np.full(shard_count, len(levels_by_shard))
        self.places[list(levels_by_shard)] = np.arange(len(levels_by_shard))
        self.hash = PerfectHash(levels, arrays["words"])
        self.fingerprints = arrays["fingerprints"]
        self.counts = arrays["counts"]
        self.owned = np.flatnonzero(self.counts > 1)
        self.owners = arrays["owners"]

    def dropped(
        self, keys: np.ndarray, holders: np.ndarray, min_documents: int
    ) -> np.ndarray:
        """Return the indices of keys that reach ``min_documents`` and are owned by another document."""
        slots = self.hash.slots(
            self.places[keys[:, 0] % len(self.places)], keys.view(np.uint64)
        )
        hits = np.flatnonzero(slots >= 0)
        hits = hits[self.counts[slots[hits]] >= min_documents]
        hits = hits[self.fingerprints[slots[hits]] == keys[hits, 1].astype(np.uint32)]
        return hits[
            self.owners[np.searchsorted(self.owned, slots[hits])] != holders[hits]
        ]


def _probe_map_side(
    texts: DataFrame, index: LineIndex, min_documents: int
) -> DataFrame:
    files = index.shards.inputFiles()
    shard_count = index.shard_count
    min_chars = index.min_chars

    def deduplicate_lines(blocks: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        shards = _LoadedShards(
            pa.concat_tables(_open_parquet_file(file).read() for file in files),
            shard_count,
        )
        for block in blocks:
            line_block = _LineBlock(block, min_chars)
            keep_mask = np.ones(len(line_block.lines), bool)
            keep_mask[
                line_block.places[
                    shards.dropped(line_block.keys, line_block.holders, min_documents)
                ]
            ] = False
            kept_offsets = sizes_to_offsets(keep_mask)[line_block.bounds]
            kept_lines = pa.ListArray.from_arrays(
                kept_offsets.astype(np.int32), line_block.lines.filter(keep_mask)
            )
            yield {
                "doc_id": block["doc_id"],
                "text": pc.binary_join(kept_lines, "\n"),
                "n_lines": np.diff(line_block.bounds),
                "n_dropped": np.diff(line_block.bounds - kept_offsets),
            }

    return map_blocks(
        texts,
        deduplicate_lines,
        "doc_id BIGINT, text STRING, n_lines BIGINT, n_dropped BIGINT",
    )


def _probe_with_shuffle(
    texts: DataFrame, index: LineIndex, min_documents: int
) -> DataFrame:
    """Shuffle hashes to their shards and join back the line numbers to drop. Hot shards are salted."""
    shard_count = index.shard_count
    line_id_cols = ["holder", "text_hash", "line"]

    def probe_shard(probes: pa.Table, shard: pa.Table) -> pa.Table:
        loaded_shard = _LoadedShards(shard, shard_count)
        hits = loaded_shard.dropped(
            _extract_keys(probes), probes["holder"].to_numpy(), min_documents
        )
        return probes.select(line_id_cols).take(hits)

    probes = project(
        _hash_lines(texts, index.min_chars), "*", shard=_shard_id_expr(shard_count)
    )
    probes = materialize(project(probes, "*", part="spark_partition_id()"))
    tasks_per_shard = materialize(
        aggregate_by(probes, ["shard"], tasks=f"ceil(count(*) / {PROBES_PER_TASK})")
    )
    salt_expr = ", ".join([*line_id_cols, "part"])
    probes = skew_aware_join(probes, tasks_per_shard, ["shard"], spread_by=salt_expr)
    probes = project(probes, "*", task=f"pmod(xxhash64({salt_expr}), tasks)")
    probed_shards = index.shards.join(tasks_per_shard, "shard")
    shard_replicas = project(probed_shards, "*", task="explode(sequence(0, tasks - 1))")
    matches = probes.groupBy("shard", "task").cogroup(
        shard_replicas.drop("tasks").groupBy("shard", "task")
    )
    matches = matches.applyInArrow(probe_shard, probes.select(line_id_cols).schema)
    key_expr = (
        f"struct(nullif(holder, {_NULL_ID_SENTINEL}L) AS doc_id, text_hash) AS key"
    )
    lines_to_drop = aggregate_by(
        matches, [key_expr], cuts="sort_array(collect_set(int(line)))"
    )
    # Texts without a long enough line have no probes, so they need no join key and can go to any task.
    has_long_line = rf"text RLIKE '[^\n]{{{index.min_chars}}}'"
    keyed_texts = project(texts, "*", key=f"IF({has_long_line}, {DOCUMENT_KEY}, NULL)")
    joined = salted_join_by_key(
        keyed_texts, lines_to_drop, "left", key_sample=probes.selectExpr(key_expr)
    )
    return _remove_lines(
        project(joined, "doc_id", "text", cuts="coalesce(cuts, array())")
    )


def _remove_lines(texts: DataFrame) -> DataFrame:
    """Remove the lines whose numbers are listed in ``cuts``, which must be sorted ascending."""
    kept_slices_expr = """zip_with(array_prepend(cuts, -1), array_append(cuts, size(lines)),
        (before, after) -> slice(lines, before + 2, after - before - 1))"""
    return project(
        project(texts, "doc_id", "cuts", lines=r"split(text, '\n', -1)"),
        "doc_id",
        text=rf"concat_ws('\n', flatten({kept_slices_expr}))",
        n_lines="bigint(size(lines))",
        n_dropped="bigint(size(cuts))",
    )
