import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[4]")
               .appName("socialspark-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="socialspark-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


def normalise(df: pd.DataFrame) -> pd.DataFrame:
    """Comparable form of a result: UTC-naive times, nullable ints, tuples for lists, sorted rows."""
    df = df.copy()
    for c in df.columns:
        s = df[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            df[c] = s.astype("datetime64[us]")
        elif pd.api.types.is_float_dtype(s) and (s.dropna() % 1 == 0).all():
            df[c] = s.astype("Int64")
        elif pd.api.types.is_integer_dtype(s) or pd.api.types.is_bool_dtype(s):
            df[c] = s.astype("Int64") if pd.api.types.is_integer_dtype(s) else s
        elif s.dtype == object:
            df[c] = s.map(lambda v: tuple(x.item() if hasattr(x, "item") else x for x in v)
                         if hasattr(v, "__len__") and not isinstance(v, str) else v)
    return df.astype(str).sort_values(list(df.columns)).reset_index(drop=True)


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame):
    a = normalise(actual)
    b = normalise(expected[list(actual.columns)])
    if not a.equals(b):
        merged = a.merge(b, how="outer", indicator=True)
        diff = merged[merged["_merge"] != "both"]
        raise AssertionError(f"{len(a)} vs {len(b)} rows; differences:\n{diff.head(20).to_string()}")
