"""Block-partitioned passes over the ratings, for computations that need each rating's full movie vector.

A join would copy the vector onto every rating and shuffle every copy. Instead, the ratings are partitioned once
into user blocks and cached. A pass sends each movie's vector once to each block that references it, and each
block sends back at most one result per movie. A block holds about twice ``spark.starfit.blockCells`` ratings
regardless of the total size, and a hot user's ratings are salted across all blocks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from starfit.collaborative.arrays import to_list_array, to_matrix
from starfit.functions.parcels import (
    serialize_table,
    group_indices_by_label,
    iter_chunks,
    hash_partition,
    stable_argsort,
    unpack,
)
from starfit.operators.skew import SkewProfile, null_safe_isin, salt_bucket
from starfit.runtime import BLOCK_CELLS, inline_table, materialize, get_setting

# Blocks with fewer cells than this do not justify the overhead of a separate task.
MIN_BLOCK_CELLS = 50_000

# Approximate number of cells aggregated per chunk.
CHUNK_CELLS = 2**15

MESSAGE_DDL = "receiver int, sender int, is_summed boolean, parcel binary"
MESSAGE_ARROW_SCHEMA = pa.schema(
    {
        "receiver": pa.int32(),
        "sender": pa.int32(),
        "is_summed": pa.bool_(),
        "parcel": pa.binary(),
    }
)
VECTOR_SCHEMA = "id bigint, vector array<double>"

# Returns the terms to sum. Takes one per-cell array for each vector component, then one for each value column.
TermsFn = Callable[..., Iterable[np.ndarray]]

# Maps each user's or movie's row of sums to its output vector.
FinalizeFn = Callable[[np.ndarray], np.ndarray]


class Block(NamedTuple):
    """The cells processed by one task. ``user`` and ``movie`` are indices into ``user_ids`` and ``movie_ids``."""

    user: np.ndarray
    movie: np.ndarray
    values: list[np.ndarray]
    user_ids: np.ndarray
    movie_ids: np.ndarray
    vectors: np.ndarray  # one row per movie


class UserBlocks:
    """Context manager that caches cells (``user_id, movie_id`` and numeric values, all non-null) in user blocks.

    ``like`` is a cheap-to-read DataFrame with the same distribution as the cells, such as the source ratings.
    Every pass takes a two-column ``movies_df`` with an id and a vector for each movie in the cells.
    """

    def __init__(self, cells: DataFrame, like: DataFrame | None = None):
        spark = cells.sparkSession
        if like is None:
            cells = like = materialize(cells)
        n_cells = like.count()
        self.hot_users = SkewProfile(like).hot("user_id")
        min_blocks = min(
            spark.sparkContext.defaultParallelism, n_cells // MIN_BLOCK_CELLS + 1
        )
        n_blocks = self._n_blocks = max(
            min_blocks, math.ceil(n_cells / (2 * get_setting(spark, BLOCK_CELLS)))
        )

        def serialize_by_block(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in iter_chunks(batches):
                yield from _parcels(
                    chunk.drop_columns("_block"), chunk["_block"].to_numpy()
                ).to_batches()

        cells = cells.withColumns(
            {key: F.col(key).cast("bigint") for key in ("user_id", "movie_id")}
        )
        partition_key = F.when(
            null_safe_isin("user_id", self.hot_users), salt_bucket(cells)
        ).otherwise(F.xxhash64("user_id"))
        messages_df = cells.withColumn(
            "_block", F.pmod(partition_key, F.lit(n_blocks))
        ).mapInArrow(serialize_by_block, MESSAGE_DDL)
        self._cells = messages_df.repartitionById(n_blocks, "receiver")

    def __enter__(self) -> UserBlocks:
        n_blocks = self._n_blocks

        def build_vector_requests(key: tuple[pa.Scalar], cells: pa.Table) -> pa.Table:
            movie_ids = pc.unique(unpack(cells["parcel"])["movie_id"]).sort().to_numpy()
            return _parcels(
                pa.table({"id": movie_ids}),
                hash_partition(movie_ids, n_blocks),
                key[0].as_py(),
            )

        self._requests = materialize(
            self._cells.persist()
            .groupBy("receiver")
            .applyInArrow(build_vector_requests, MESSAGE_DDL)
        )
        return self

    def __exit__(self, *_) -> None:
        self._cells.unpersist()

    def movie_sizes(self) -> DataFrame:
        """Return the number of cells per movie as ``movie_id, n_cells``."""

        def count_by_movie(cells: pa.Table) -> pa.Table:
            return pa.table(
                pc.value_counts(unpack(cells["parcel"])["movie_id"]).flatten(),
                ["movie_id", "n"],
            )

        counts_df = self._cells.groupBy("receiver").applyInArrow(
            count_by_movie, "movie_id bigint, n bigint"
        )
        return counts_df.groupBy("movie_id").agg(F.sum("n").alias("n_cells"))

    def visit(
        self, movies_df: DataFrame, block_fn: Callable[[Block], pa.Table], schema: str
    ) -> DataFrame:
        """Apply ``block_fn`` to each block, loaded with its movie vectors, and return the resulting rows."""

        def send_vectors(requests: pa.Table, local_vectors: pa.Table) -> pa.Table:
            local_vectors = (
                local_vectors.select(["id", "vector"]).sort_by("id").combine_chunks()
            )
            messages = [MESSAGE_ARROW_SCHEMA.empty_table()]
            for block_id, request in zip(
                requests["sender"].to_pylist(), requests["parcel"]
            ):
                requested_idx = np.searchsorted(
                    local_vectors["id"].to_numpy(), unpack([request])["id"].to_numpy()
                )
                messages.append(
                    _parcels(
                        local_vectors.take(requested_idx),
                        np.full(len(requested_idx), block_id),
                    )
                )
            return pa.concat_tables(messages)

        def process_block(cells: pa.Table, vector_messages: pa.Table) -> pa.Table:
            return block_fn(_block(cells, vector_messages))

        movies_df = movies_df.toDF("id", "vector").withColumn(
            "id", F.col("id").cast("bigint")
        )
        routed_movies_df = movies_df.withColumn(
            "receiver", hash_partition(F.col("id"), self._n_blocks).cast("int")
        )
        vectors_df = (
            self._delivered(self._requests)
            .cogroup(self._delivered(routed_movies_df))
            .applyInArrow(send_vectors, MESSAGE_DDL)
        )
        return (
            self._cells.groupBy("receiver")
            .cogroup(self._delivered(vectors_df))
            .applyInArrow(process_block, schema)
        )

    def per_user(
        self, movies_df: DataFrame, terms_fn: TermsFn, finalize_fn: FinalizeFn
    ) -> DataFrame:
        """Return ``user_id, vector`` by summing ``terms_fn`` over each user's cells and movie vectors, then finalizing."""
        hot_user_sums = self._hot_sums(movies_df, terms_fn)

        def compute_non_hot_vectors(block: Block) -> pa.Table:
            is_non_hot = ~np.isin(
                block.user_ids, np.array(list(hot_user_sums), np.int64)
            )
            return _vector_table(
                block.user_ids[is_non_hot],
                _compute_user_vectors(block, terms_fn, finalize_fn, {})[is_non_hot],
            )

        users_df = self.visit(movies_df, compute_non_hot_vectors, VECTOR_SCHEMA)
        if hot_user_sums:  # Hot users span many blocks but must be emitted only once
            hot_vectors = finalize_fn(np.array(list(hot_user_sums.values()))).tolist()
            users_df = users_df.union(
                inline_table(
                    movies_df.sparkSession,
                    zip(hot_user_sums, hot_vectors),
                    VECTOR_SCHEMA,
                )
            )
        return users_df.withColumnRenamed("id", "user_id")

    def there_and_back(
        self,
        movies_df: DataFrame,
        user_terms_fn: TermsFn,
        finalize_users: FinalizeFn,
        movie_terms_fn: TermsFn,
        finalize_movies: FinalizeFn,
    ) -> DataFrame:
        """Compute user vectors as in :meth:`per_user`, then aggregate them over each movie's cells into ``movie_id, vector``.

        For each movie, a block sends partial sums, or the unaggregated cells if those are smaller.
        """
        hot_user_sums = self._hot_sums(movies_df, user_terms_fn)
        n_blocks = self._n_blocks

        def compute_movie_partials(block: Block) -> pa.Table:
            user_vectors = _compute_user_vectors(
                block, user_terms_fn, finalize_users, hot_user_sums
            )
            n_features = user_vectors.shape[1] + len(block.values)
            n_terms = len(list(movie_terms_fn(*np.zeros((n_features, 0)))))
            is_rare = (np.bincount(block.movie) * n_features < n_terms)[block.movie]

            def get_features(cells: np.ndarray) -> np.ndarray:
                return np.column_stack(
                    [
                        user_vectors[block.user[cells]],
                        *(value[cells] for value in block.values),
                    ]
                )

            messages = []
            for partition_id, cells in group_indices_by_label(
                hash_partition(block.movie_ids, n_blocks)[block.movie]
            ).items():
                rare_cells = cells[is_rare[cells]]
                partial_sums = _sum_by_key(
                    block.movie, cells[~is_rare[cells]], get_features, movie_terms_fn
                )
                for movie_idx, rows, is_summed in [
                    (block.movie[rare_cells], get_features(rare_cells), False),
                    *((*s, True) for s in partial_sums),
                ]:
                    table = _vector_table(block.movie_ids[movie_idx], rows)
                    messages.append(
                        _parcels(
                            table,
                            np.full(len(movie_idx), partition_id),
                            is_summed=is_summed,
                        )
                    )
            return pa.concat_tables(messages)

        def merge_movie_partials(messages: pa.Table) -> pa.Table:
            tables = [unpack([payload]) for payload in messages["parcel"]]
            movie_ids = np.unique(
                np.concatenate([table["id"].to_numpy() for table in tables])
            )
            totals = None
            for table, is_summed in zip(tables, messages["is_summed"].to_pylist()):
                movie_idx = np.searchsorted(movie_ids, table["id"].to_numpy())
                rows = _matrix(table)
                cells = np.arange(len(movie_idx))
                for target_idx, sums in (
                    [(movie_idx, rows)]
                    if is_summed
                    else _sum_by_key(movie_idx, cells, rows.__getitem__, movie_terms_fn)
                ):
                    totals = (
                        np.zeros((len(movie_ids), sums.shape[1]))
                        if totals is None
                        else totals
                    )
                    totals[target_idx] += sums
            return _vector_table(movie_ids, finalize_movies(totals))

        grouped_partials = self._delivered(
            self.visit(movies_df, compute_movie_partials, MESSAGE_DDL)
        )
        return grouped_partials.applyInArrow(
            merge_movie_partials, VECTOR_SCHEMA
        ).withColumnRenamed("id", "movie_id")

    def _delivered(self, df: DataFrame) -> GroupedData:
        return df.repartitionById(self._n_blocks, "receiver").groupBy("receiver")

    def _hot_sums(
        self, movies_df: DataFrame, terms_fn: TermsFn
    ) -> dict[int, list[float]]:
        """Collect each hot user's sums across all blocks. There are at most a few hot users per shuffle partition."""
        hot_users, totals = self.hot_users, {}

        def compute_partial_sums(block: Block) -> pa.Table:
            hot_cells = np.flatnonzero(np.isin(block.user_ids, hot_users)[block.user])
            tables = [
                _vector_table(block.user_ids[user_idx], sums)
                for user_idx, sums in _sum_by_user(block, hot_cells, terms_fn)
            ]
            return pa.concat_tables(
                [_vector_table(block.user_ids[:0], np.zeros((0, 0))), *tables]
            )

        if hot_users:
            entries_df = self.visit(
                movies_df, compute_partial_sums, VECTOR_SCHEMA
            ).selectExpr("id", "posexplode(vector) AS (slot, entry)")
            for user_id, _, total in sorted(
                materialize(entries_df.groupBy("id", "slot").sum("entry")).collect()
            ):
                totals.setdefault(user_id, []).append(total)
        return totals


def _block(cell_messages: pa.Table, vector_messages: pa.Table) -> Block:
    cells = unpack(cell_messages["parcel"])
    movies = unpack(vector_messages["parcel"])
    encoded_users = cells["user_id"].chunk(0).dictionary_encode()
    return Block(
        encoded_users.indices.to_numpy(),
        pc.index_in(cells["movie_id"], movies["id"]).to_numpy(),
        [
            column.to_numpy()
            for column in cells.drop_columns(["user_id", "movie_id"]).columns
        ],
        encoded_users.dictionary.to_numpy(),
        movies["id"].to_numpy(),
        _matrix(movies),
    )


def _compute_user_vectors(
    block: Block,
    terms_fn: TermsFn,
    finalize_fn: FinalizeFn,
    hot_user_sums: Mapping[int, list[float]],
) -> np.ndarray:
    vectors = np.concatenate(
        [
            finalize_fn(sums)
            for _, sums in _sum_by_user(block, np.arange(len(block.user)), terms_fn)
        ]
    )
    for user_idx in np.flatnonzero(
        np.isin(block.user_ids, np.array(list(hot_user_sums), np.int64))
    ):
        vectors[user_idx] = finalize_fn(
            np.array([hot_user_sums[block.user_ids[user_idx]]])
        )[0]
    return vectors


def _sum_by_user(
    block: Block, cells: np.ndarray, terms_fn: TermsFn
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    def get_features(chunk: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [
                block.vectors[block.movie[chunk]],
                *(value[chunk] for value in block.values),
            ]
        )

    return _sum_by_key(block.user, cells, get_features, terms_fn)


def _sum_by_key(
    keys: np.ndarray,
    cells: np.ndarray,
    features_fn: Callable[[np.ndarray], np.ndarray],
    terms_fn: TermsFn,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group ``cells`` by key and sum ``terms_fn`` over their features, yielding ``(keys, sums)`` chunks in ascending key order."""
    cells = cells[stable_argsort(keys[cells])]
    sorted_keys = keys[cells]
    chunk_bounds = [
        *np.unique(np.searchsorted(sorted_keys, sorted_keys[::CHUNK_CELLS])),
        len(cells),
    ]
    for start, end in zip(chunk_bounds, chunk_bounds[1:]):
        group_offsets = np.flatnonzero(np.diff(sorted_keys[start:end], prepend=-1))
        columns = np.ascontiguousarray(features_fn(cells[start:end]).T)
        yield sorted_keys[start + group_offsets], np.array(
            [np.add.reduceat(term, group_offsets) for term in terms_fn(*columns)]
        ).T


def _parcels(
    table: pa.Table,
    receivers: np.ndarray,
    sender: int | None = None,
    is_summed: bool = False,
) -> pa.Table:
    """Group the rows by receiver and serialize each group into one message."""
    records = [
        {
            "receiver": receiver,
            "sender": sender,
            "is_summed": is_summed,
            "parcel": serialize_table(table.take(row_idx)),
        }
        for receiver, row_idx in group_indices_by_label(receivers).items()
    ]
    return pa.Table.from_pylist(records, MESSAGE_ARROW_SCHEMA)


def _vector_table(ids: np.ndarray, vectors: np.ndarray) -> pa.Table:
    return pa.table({"id": ids, "vector": to_list_array(vectors)})


def _matrix(table: pa.Table) -> np.ndarray:
    return to_matrix(table["vector"], len(table["vector"][0]))
