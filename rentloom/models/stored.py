"""Persist the fair rent model as published tables so that other jobs can score listings without retraining."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rentloom.models.valuation import RENT_MODEL, AREA_COLUMNS, prepare_rent_model_input
from rentloom.sources.store import Table, TableStore

MODEL_TERMS = Table("model", "fair_rent_terms")
MODEL_AREAS = Table("model", "fair_rent_areas")


def train_and_publish_rent_model(
    training_df: DataFrame, areas_df: DataFrame, store: TableStore
) -> None:
    """Train the fair rent model on the given latest listings and publish it with the area features it uses."""
    terms_df = RENT_MODEL.fit(prepare_rent_model_input(training_df, areas_df))
    store.publish(
        store.write_draft(MODEL_TERMS, terms_df),
        store.write_draft(MODEL_AREAS, areas_df.select(*AREA_COLUMNS)),
    )


class StoredRentModel:
    """A snapshot of the published model, pinned at construction. Later versions do not affect its predictions."""

    def __init__(self, store: TableStore) -> None:
        self._terms = store.read(MODEL_TERMS)
        self._areas = store.read(MODEL_AREAS)
        if store.run_of(MODEL_TERMS) != store.run_of(MODEL_AREAS):
            raise RuntimeError(
                "The stored model's tables are not from one training run; train it again."
            )

    def with_fair_rent(self, df: DataFrame) -> DataFrame:
        """Add ``fair_rent`` to a batch or streaming DataFrame with a latest listing's unit, postal and date columns."""
        return RENT_MODEL.apply(
            self._terms, df.join(self._areas, "postal_fsa", "left"), "fair_rent"
        )
