"""Releases that publish a model and its recommendation lists together atomically."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame

from starfit.operators.effects import EffectsModel
from starfit.runtime import inline_table
from starfit.sources.model_store import load_model, save_model
from starfit.sources.store import Store

ACTIVE_RELEASE = "in_service"


@dataclass(frozen=True)
class Release:
    """An immutable model and its recommendation lists, stored under ``releases/<name>``."""

    name: str
    model: EffectsModel
    lists: DataFrame

    @classmethod
    def write(
        cls, store: Store, label: str, model: EffectsModel, recommendations: DataFrame
    ) -> Release:
        """Write a new release without activating it."""
        name = f"{label}-{uuid.uuid4().hex}"
        save_model(store, f"releases/{name}/model", model)
        return cls(
            name,
            model,
            store.write(f"releases/{name}/recommendations", recommendations),
        )

    @classmethod
    def in_service(cls, store: Store) -> Release:
        """Load the active (most recently published) release."""
        name = store.read(ACTIVE_RELEASE).first().release
        return cls(
            name,
            load_model(store, f"releases/{name}/model"),
            store.read(f"releases/{name}/recommendations"),
        )

    def publish(self, store: Store) -> None:
        """Atomically make this the active release."""
        store.write(
            ACTIVE_RELEASE, inline_table(store.spark, [(self.name,)], "release string")
        )
