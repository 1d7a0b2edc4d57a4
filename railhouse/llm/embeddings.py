"""Near-duplicate embedding search: product-quantised candidates, verified by exact cosine."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railhouse.llm import ragged
from railhouse.llm.columns import bounded_sample
from railhouse.llm.components import compute_spanning_edges, with_component_ids
from railhouse.llm.execution import map_columns, materialize_with_shuffle_cleanup
from railhouse.llm.quantiser import Quantiser
from railhouse.operators.joins import skew_join
from railhouse.operators.rows import union_all

MIN_COSINE = 0.98

_VECTORS_PER_LIST = 512
_SAMPLES_PER_LIST = 8
_MAX_SAMPLED_NUMBERS = 8_000_000
_SUBSPACE_DIMENSIONS = 8
_PROBES_PER_PASS = 2
_SLICE_BYTES = 256 << 10
_INVERTED_LIST_KEYS = ["label", "dimension", "list"]
_MATCH_SCHEMA = "source long, target long, links long"


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    max_sample: int = 32_768,
    tile_size: int = 2_048,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
) -> DataFrame:
    """Link same-label vectors whose double-precision cosine similarity is at least ``min_cosine``.

    Returns one row per input row: ``vec_id``, ``n_links`` (the number of other rows linked
    directly), ``component_id`` (the smallest id in the connected component) and ``kept`` (whether
    the row has that id).

    The quantiser is trained on at most ``max_sample`` vectors and then indexes all of them. Probing
    and filtering use distance bounds, so no link is missed. Identical vectors are deduplicated
    before the search. Large inverted lists are split into tiles of about ``tile_size`` members by
    ``tile_size`` queries, and each tile emits link counts and a spanning forest instead of all
    matching pairs. The lists are searched in passes that each shuffle a vector about twice, so
    local disk usage does not grow with the number of probes.

    Null, empty and zero vectors, vectors with a null or non-finite component, and rows with a null
    label are never linked. Vectors of different dimensions never link to each other, and duplicate
    rows do. A row with a null id can be linked but is never kept. Other columns are ignored.
    """
    df = embeddings.select(
        F.col(id_column).cast("long").alias("vec_id"),
        F.col(label_column).alias("label"),
        F.col(vector_column).alias("vector"),
    )
    valid_df = df.filter(_is_valid_vector())
    vector_counts = valid_df.groupBy("label", "vector").agg(
        F.count("*").alias("copies")
    )
    distinct_df = materialize_with_shuffle_cleanup(
        vector_counts.withColumn("node", F.monotonically_increasing_id())
    )

    quantiser = _train_quantiser(distinct_df, max_sample)
    radius = math.sqrt(2 - 2 * min_cosine)
    passes = _iter_search_passes(
        materialize_with_shuffle_cleanup(
            _index_vectors(distinct_df, quantiser, radius)
        ),
        tile_size,
    )
    search = partial(_search_tiles, quantiser, radius, min_cosine)
    matches = union_all(
        materialize_with_shuffle_cleanup(map_columns(tiles, search, _MATCH_SCHEMA))
        for tiles in passes
    )

    link_counts = matches.groupBy(F.col("source").alias("node")).agg(
        F.sum("links").alias("links")
    )
    n_links = F.expr("coalesce(links, 0) + copies - 1 AS n_links")
    nodes = distinct_df.join(link_counts, "node", "left").select(
        "label", "vector", "node", n_links
    )
    members = materialize_with_shuffle_cleanup(
        skew_join(valid_df, nodes, ["label", "vector"]).drop("label", "vector")
    )
    components = with_component_ids(
        members, matches.select("source", "target"), "vec_id"
    )
    invalid_df = df.filter(~_is_valid_vector())
    singletons = invalid_df.selectExpr(
        "vec_id", "0L AS n_links", "vec_id AS component_id"
    )
    is_representative = F.expr("coalesce(vec_id = component_id, false)")
    return (
        components.select(*singletons.columns)
        .unionByName(singletons)
        .withColumn("kept", is_representative)
    )


def _is_valid_vector() -> Column:
    is_finite = F.forall("vector", lambda x: F.abs(x) < math.inf)
    is_nonzero = F.exists("vector", lambda x: x != 0)
    return F.coalesce(F.isnotnull("label") & is_finite & is_nonzero, F.lit(False))


def _train_quantiser(distinct_df: DataFrame, max_sample: int) -> Quantiser:
    """Train a quantiser with enough inverted lists for the largest label, capped by sample size."""
    group_sizes = distinct_df.groupBy(
        "label", F.size("vector").alias("dimension")
    ).count()
    largest_group = (
        group_sizes.orderBy(F.desc("count"), "dimension")
        .select("dimension", "count")
        .first()
    )
    dimension, group_size = largest_group or (1, 0)
    n_subspaces = math.ceil(dimension / _SUBSPACE_DIMENSIONS)
    index_dim = n_subspaces * _SUBSPACE_DIMENSIONS

    vectors = distinct_df.select(F.slice("vector", 1, dimension).alias("vector"))
    sample_limit = max(1, min(max_sample, _MAX_SAMPLED_NUMBERS // index_dim))
    sample = (
        bounded_sample(vectors, sample_limit, "vector")
        .toArrow()["vector"]
        .combine_chunks()
    )
    unit_vectors = (
        _to_unit_vectors(sample, index_dim)
        if group_size
        else np.zeros((1, index_dim), np.float32)
    )
    n_lists = min(
        math.ceil(group_size / _VECTORS_PER_LIST),
        len(unit_vectors) // _SAMPLES_PER_LIST,
    )
    return Quantiser.fit(unit_vectors, max(n_lists, 2), n_subspaces)


def _index_vectors(
    distinct_df: DataFrame, quantiser: Quantiser, radius: float
) -> DataFrame:
    """Add each vector's assigned list (``home``), PQ ``code`` and ``error``, and ``probes``."""

    def index_batch(*columns: pa.Array) -> dict:
        input_columns = dict(zip(column_names, columns))
        unit_vectors = _to_unit_vectors(
            input_columns["vector"], quantiser.centroids.shape[1]
        )
        list_ids, codes, errors = quantiser.encode(unit_vectors)
        probe_mask = quantiser.probes(unit_vectors, list_ids, radius)
        probed_list_ids = np.nonzero(probe_mask)[1].astype(np.int32)
        return input_columns | {
            "home": list_ids.astype(np.int32),
            "code": ragged.binary_from(
                np.arange(len(codes) + 1) * codes.shape[1], codes
            ),
            "error": errors,
            "probes": ragged.build_list_array(
                ragged.lengths_to_offsets(probe_mask.sum(axis=1)), probed_list_ids
            ),
        }

    column_names = distinct_df.columns
    schema = f"{distinct_df.schema.toDDL()}, home int, code binary, error float, probes array<int>"
    return map_columns(distinct_df, index_batch, schema, _SLICE_BYTES)


def _iter_search_passes(indexed_df: DataFrame, tile_size: int) -> Iterator[DataFrame]:
    """Yield one DataFrame of tiles per pass, each covering a subset of the inverted lists."""
    entries = indexed_df.withColumns(
        {"dimension": F.size("vector"), "list": F.explode("probes")}
    )
    count_exprs = F.expr("count_if(list = home) AS members"), F.count("*").alias(
        "queries"
    )
    list_sizes = materialize_with_shuffle_cleanup(
        entries.groupBy(*_INVERTED_LIST_KEYS).agg(*count_exprs).filter("members > 0")
    )
    probes_per_vector = (
        list_sizes.selectExpr("sum(queries) / sum(members)").first()[0] or 1
    )
    n_passes = math.ceil(probes_per_vector / _PROBES_PER_PASS)
    assigned_pass = F.pmod(F.hash("label").cast("long") + F.col("list"), n_passes)
    for pass_index in range(n_passes):
        yield _build_tiles(
            skew_join(
                entries.filter(assigned_pass == pass_index),
                list_sizes,
                _INVERTED_LIST_KEYS,
            ),
            tile_size,
        )


def _build_tiles(entries: DataFrame, tile_size: int) -> DataFrame:
    """Return one row per inverted-list tile, pairing a shard of members with a block of queries.

    Tiles are numbered in row-major order on a grid of shards by blocks. Each query is replicated
    across its block's column, and each member also across its shard's row. The tile at the
    intersection receives the entry only once.
    """
    in_assigned_list = F.col("list") == F.col("home")
    tile = F.col("tile")
    n_shards, n_blocks = (
        F.ceil(F.col(count_column) / tile_size)
        for count_column in ("members", "queries")
    )
    shard, block = (F.pmod(F.xxhash64("node"), count) for count in (n_shards, n_blocks))
    row_bounds = (shard * n_blocks, shard * n_blocks + n_blocks - 1)
    column_tiles = F.sequence(block, n_shards * n_blocks - 1, n_blocks)
    target_tiles = F.when(
        in_assigned_list, F.array_union(column_tiles, F.sequence(*row_bounds))
    ).otherwise(column_tiles)

    is_member = in_assigned_list & tile.between(*row_bounds)
    is_query = tile % n_blocks == block
    role_flags = is_member.alias("is_member"), is_query.alias("is_query")
    member_fields = (
        F.when(is_member, F.col(name)).alias(name) for name in ("code", "probes")
    )
    entry = F.struct(
        "node", "copies", "vector", "home", "error", *member_fields, *role_flags
    )
    return (
        entries.withColumn("tile", F.explode(target_tiles))
        .select(*_INVERTED_LIST_KEYS, "tile", entry.alias("entry"))
        .repartition(*_INVERTED_LIST_KEYS, "tile")
        .groupBy(*_INVERTED_LIST_KEYS, "tile")
        .agg(F.collect_list("entry").alias("entries"))
        .select("entries")
    )


def _search_tiles(
    quantiser: Quantiser, radius: float, min_cosine: float, tiles: pa.Array
) -> dict:
    matches = [np.empty((3, 0), np.int64)]
    for entries in (tile.values for tile in tiles):
        members = entries.filter(entries.field("is_member"))
        queries = entries.filter(entries.field("is_query"))
        if len(members) and len(queries):
            matches.append(
                _search_tile(quantiser, radius, min_cosine, members, queries)
            )
    return dict(zip(("source", "target", "links"), np.concatenate(matches, axis=1)))


def _search_tile(
    quantiser: Quantiser,
    radius: float,
    min_cosine: float,
    members: pa.Array,
    queries: pa.Array,
) -> np.ndarray:
    """Return a tile's spanning edges, plus a self-edge with each matched node's link count."""
    nodes, copies, list_ids, errors = _fields(
        members, "node", "copies", "home", "error"
    )
    query_nodes, query_copies, query_list_ids = _fields(
        queries, "node", "copies", "home"
    )
    codes = ragged.get_binary_buffers(members.field("code"))[1].reshape(
        len(members), -1
    )
    query_vectors = _to_unit_vectors(
        queries.field("vector"), quantiser.centroids.shape[1]
    )
    candidates = quantiser.may_be_within(
        query_vectors, list_ids[0], codes, errors, radius
    )

    # Vectors that probe each other's list are paired twice; keep the pair with the lower query id.
    probes = members.field("probes")
    probe_mask = np.zeros((len(members), len(quantiser.centroids)), bool)
    probe_mask[
        ragged.offsets_to_parent_indices(ragged.get_list_offsets(probes)),
        probes.flatten().to_numpy(),
    ] = True
    candidates &= ~probe_mask[:, query_list_ids] | (query_nodes < nodes[:, None])

    rows = np.flatnonzero(candidates.any(axis=1))
    columns = np.flatnonzero(candidates.any(axis=0))
    similarities = _cosine_similarities(
        _to_matrix(members)[rows], _to_matrix(queries)[columns]
    )
    left, right = np.nonzero(
        candidates[np.ix_(rows, columns)] & (similarities >= min_cosine)
    )
    left, right = rows[left], columns[right]

    all_nodes = np.concatenate([nodes, query_nodes])
    endpoints = np.concatenate([left, right + len(nodes)])
    link_counts = np.bincount(
        endpoints, np.concatenate([query_copies[right], copies[left]]), len(all_nodes)
    )
    source, target = compute_spanning_edges(left, right + len(nodes))
    self_edges = np.stack([all_nodes, all_nodes, link_counts.astype(np.int64)])[
        :, link_counts > 0
    ]
    spanning_edges = np.stack(
        [all_nodes[source], all_nodes[target], np.zeros_like(source)]
    )
    return np.concatenate([self_edges, spanning_edges], axis=1)


def _fields(structs: pa.Array, *names: str) -> list[np.ndarray]:
    return [structs.field(name).to_numpy() for name in names]


def _to_matrix(entries: pa.Array) -> np.ndarray:
    """Return a tile's rescaled vectors as matrix rows. All must have the same dimension."""
    return _rescale_vectors(entries.field("vector")).reshape(len(entries), -1)


def _cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (
        left
        @ right.T
        / np.sqrt(np.outer((left**2).sum(axis=1), (right**2).sum(axis=1)))
    )


def _rescale_vectors(vectors: pa.ListArray) -> np.ndarray:
    """Flatten the vectors, scaling each by a power of two so that squaring cannot overflow."""
    offsets = ragged.get_list_offsets(vectors)
    values = np.asarray(vectors.flatten(), np.float64)
    _, exponents = np.frexp(np.maximum.reduceat(np.abs(values), offsets[:-1]))
    return np.ldexp(values, -np.repeat(exponents, np.diff(offsets)))


def _to_unit_vectors(vectors: pa.ListArray, index_dim: int) -> np.ndarray:
    """L2-normalise, then truncate or zero-pad to ``index_dim``, which cannot increase distances."""
    offsets = ragged.get_list_offsets(vectors)
    values = _rescale_vectors(vectors)
    row_indices = ragged.offsets_to_parent_indices(offsets)
    norms = np.sqrt(np.add.reduceat(values**2, offsets[:-1]))
    column_indices = np.arange(len(values)) - offsets[row_indices]
    mask = (column_indices < index_dim) & (values != 0)
    unit_vectors = np.zeros((len(vectors), index_dim), np.float32)
    unit_vectors[row_indices[mask], column_indices[mask]] = (
        values[mask] / norms[row_indices[mask]]
    )
    return unit_vectors
