"""Shared fixtures: one local session, a checkpoint folder and table writers."""

from __future__ import annotations

import os

import pandas as pd
import pytest

from latentspark.session import build_session
from latentspark.sources.tables import SCHEMAS


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    checkpoints = tmp_path_factory.mktemp("checkpoints")
    session = build_session("local[4]", app_name="latentspark-tests", shuffle_partitions=8,
                            checkpoint_dir=str(checkpoints))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture
def table_dir(spark, tmp_path):
    """A fresh data folder; ``write(name, rows)`` adds one table to it."""
    folder = str(tmp_path / "tables")

    def write(name: str, rows: list[tuple], partitions: int = 3):
        df = spark.createDataFrame(rows, SCHEMAS[name]).repartition(partitions)
        df.write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
        return df

    write.folder = folder
    return write


def rows_of(df, order=None) -> list[tuple]:
    pdf = df.toPandas()
    if order:
        pdf = pdf.sort_values(order, kind="stable")
    return [tuple(None if (isinstance(v, float) and pd.isna(v)) else v for v in r)
            for r in pdf.itertuples(index=False)]
