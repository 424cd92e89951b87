"""Saving and loading fitted models.

Each model is stored as one :class:`Store` table, with a partition per effect table. The mean,
factor order and penalties are stored in the manifest. An interrupted save has no manifest, so a
partially written model is never loaded.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import asdict

from pyspark.sql import functions as F

from starfit.collaborative.taste import TasteModel, TasteSettings
from starfit.functions.sql_text import quoted
from starfit.operators.effects import EffectsModel
from starfit.operators.joins import Lookup
from starfit.runtime import union_all
from starfit.sources.store import Store

MODEL_TABLE_COLUMN = "model_table"


def save_model(store: Store, name: str, model: EffectsModel) -> None:
    """Save a model at full precision as the latest version of ``name``."""
    model_params = {
        "factors": list(model.factors.items()),
        "variants": list(model.variants.items()),
        "mean": model.mean,
        "n_rows": model.n_rows,
    }
    _save_lookups(store, name, model.tables, {"model": model_params})


def load_model(store: Store, name: str) -> EffectsModel:
    """Load the latest committed version of model ``name``. Its tables are read lazily."""
    tables, metadata = _load_lookups(store, name)
    model_params = metadata["model"]
    variants = {
        variant: tuple(penalties) for variant, penalties in model_params["variants"]
    }
    return EffectsModel(
        dict(model_params["factors"]),
        variants,
        model_params["mean"],
        model_params["n_rows"],
        tables,
    )


def load_or_fit_model(
    store: Store, name: str, fit_fn: Callable[[], EffectsModel]
) -> EffectsModel:
    """Load model ``name`` if it was saved under the same resume key; otherwise fit it with ``fit_fn`` and save it."""
    if store.is_done(name):
        return load_model(store, name)
    model = fit_fn()
    save_model(store, name, model)
    return model


def save_taste_model(store: Store, name: str, model: TasteModel) -> None:
    """Save a :class:`TasteModel` as the latest version of ``name``."""
    metadata = {"settings": asdict(model.settings), "mean": model.mean}
    _save_lookups(store, name, {"movie": model.movies, "user": model.users}, metadata)


def load_taste_model(store: Store, name: str) -> TasteModel:
    """Load the latest committed :class:`TasteModel` stored as ``name``."""
    tables, metadata = _load_lookups(store, name)
    return TasteModel(
        TasteSettings(**metadata["settings"]),
        metadata["mean"],
        tables["movie"],
        tables["user"],
    )


def _save_lookups(
    store: Store, name: str, tables: Mapping[str, Lookup], metadata: Mapping
) -> None:
    """Write multiple lookup tables and their size statistics in one atomic commit."""
    table_specs = {
        partition: {
            "columns": table.rows.columns,
            "keys": table.keys,
            "n_shares": table.n_shares,
            "size": {
                "n_rows": table.n_rows,
                "n_bytes": table.n_bytes,
                "has_null_key": table.has_null_key,
            },
        }
        for partition, table in tables.items()
    }
    df = union_all(
        table.rows.withColumn(MODEL_TABLE_COLUMN, F.lit(partition))
        for partition, table in tables.items()
    )
    store.write(
        name,
        df,
        partition_by=[MODEL_TABLE_COLUMN],
        notes={**metadata, "tables": table_specs},
    )


def _load_lookups(store: Store, name: str) -> tuple[dict[str, Lookup], Mapping]:
    """Load the lookup tables and metadata written by :func:`_save_lookups`."""
    version = store.newest(name)
    df = store.read_version(version)
    tables = {
        partition: Lookup(
            df.where(F.col(MODEL_TABLE_COLUMN) == partition).selectExpr(
                *map(quoted, spec["columns"])
            ),
            tuple(spec["keys"]),
            **spec["size"],
            n_shares=spec.get("n_shares", 1),
        )
        for partition, spec in version.notes["tables"].items()
    }
    return tables, version.notes
