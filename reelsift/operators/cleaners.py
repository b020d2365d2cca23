"""Text cleaners of a caller's own, kept with the model that they were used for."""

from __future__ import annotations

import sys
from collections.abc import Callable
from dataclasses import dataclass
from hashlib import sha256

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CUSTOM = "custom"  # what a model's settings name in place of a preset
SAVED_SCHEMA = "code binary, digest string, python_version string, rowwise boolean"


def python_version() -> str:
    return f"{sys.version_info.major}.{sys.version_info.minor}"


@dataclass(frozen=True)
class Cleaner:
    """A ``Column -> Column`` expression, or a plain ``str -> str`` function if ``rowwise``.

    An expression runs in the JVM. A function runs in Arrow batches, and is not called for nulls.
    """

    function: Callable[[Column], Column] | Callable[[str], str]
    rowwise: bool = False

    def apply(self, docs: DataFrame, text_col: str, out_col: str) -> DataFrame:
        if not self.rowwise:
            return docs.withColumn(out_col, self.function(F.col(text_col)))
        function = self.function

        @F.pandas_udf("string")
        def clean(texts: pd.Series) -> pd.Series:
            return texts.map(lambda t: None if t is None else function(t))

        return docs.withColumn(out_col, clean(F.col(text_col)))

    def saved(self) -> tuple:
        """The row to keep: the code with all that it refers to outside installed packages."""
        code = cloudpickle.dumps(self.function)
        return code, sha256(code).hexdigest(), python_version(), self.rowwise

    @classmethod
    def restored(cls, code: bytes, digest: str, version: str, rowwise: bool) -> Cleaner:
        """The cleaner of a saved row. This runs the saved code, so use only stores that you trust.

        Raises when the code is damaged, was saved by another Python version or needs a module that is gone.
        """
        if sha256(bytes(code)).hexdigest() != digest:
            raise ValueError("the saved cleaner is damaged")
        if version != python_version():
            raise ValueError(f"the cleaner was saved by Python {version}, this is {python_version()}")
        try:
            return cls(cloudpickle.loads(bytes(code)), rowwise)
        except Exception as e:
            raise ValueError(f"the saved cleaner cannot be restored: {e}") from e
