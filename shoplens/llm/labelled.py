"""Small models, trained on bounded samples of labelled documents."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import TypeVar

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Model = TypeVar("Model")


def labelled_sample(documents: DataFrame, labels: DataFrame, *, limit: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Texts and labels of up to ``limit`` documents of each label, 0 and 1.

    ``labels`` has the ids and a column ``label``; other labels than 0 and 1,
    and null ones, are left out.  The choice follows a hash of the id, so it
    is the same in every run.
    """
    chosen = None
    for label in (0, 1):
        own = labels.where(F.col("label") == label).select(F.col(id_column).alias("id"), F.col("label").cast("int").alias("label"))
        own = own.where("id IS NOT NULL").distinct().orderBy(F.xxhash64("id"), "id").limit(limit)
        chosen = own if chosen is None else chosen.union(own)
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    # At most twice `limit` ids.
    return texts.join(F.broadcast(chosen), "id")


def train_on_sample(sample: DataFrame, train: Callable[[pd.DataFrame], Model]) -> Model:
    """Run ``train`` on all rows of a bounded sample, in one task; only the model comes back."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame({"id": [], "text": [], "label": []}), *batches])
        rows = rows.astype({"label": "int32"}).sort_values(["id", "text"], na_position="first", ignore_index=True)
        yield pd.DataFrame({"model": [pickle.dumps(train(rows))]})

    return pickle.loads(sample.repartition(1).mapInPandas(run, "model binary").first()["model"])
