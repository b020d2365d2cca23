"""Saved model versions: a catalog table and a term table per version.

A store folder holds ``catalog/`` (one row per version, the model-catalog
schema), ``terms/model_name=<version>/`` (term, idf, coef) and, for models with a
cleaner of the caller's own, ``cleaners/model_name=<version>/``. The catalog row is written last, so
a save that breaks off leaves the catalog as it was. A store can be
layered over existing catalog and term tables, so versions saved earlier
elsewhere stay visible.

Version names are fit times formatted ``dd.MM.yyyy_HH.mm``. Picking the
newest compares parsed times, never the text (day-first names sort wrongly).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsift import schemas
from reelsift.operators.cleaners import CUSTOM, SAVED_SCHEMA, Cleaner
from reelsift.operators.models import LinearModel, ModelSpec

VERSION_FORMAT = "%d.%m.%Y_%H.%M"
# day.month.year_hour.minute with 1- or 2-digit day, month, hour and minute.
VERSION_PATTERN = r"^([0-9]{1,2})\.([0-9]{1,2})\.([0-9]{4})_([0-9]{1,2})\.([0-9]{1,2})$"


def version_time(name):
    """Parsed version time of a name Column; null unless it is a real time."""
    day, month, year, hour, minute = (F.lpad(F.regexp_extract(name, VERSION_PATTERN, i), n, "0")
                                      for i, n in enumerate((2, 2, 4, 2, 2), 1))
    iso = F.concat(year, F.lit("-"), month, F.lit("-"), day, F.lit(" "), hour, F.lit(":"), minute, F.lit(":00"))
    return F.when(name.rlike(VERSION_PATTERN), iso.try_cast("timestamp_ntz"))


def version_name(when: dt.datetime) -> str:
    return when.strftime(VERSION_FORMAT)


class ModelStore:
    """Catalog and terms of saved versions, optionally layered on base tables."""

    def __init__(self, spark: SparkSession, root: str, base_catalog: DataFrame | None = None,
                 base_terms: DataFrame | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base_catalog = base_catalog
        self.base_terms = base_terms

    # ------------------------------------------------------------ reading
    def _own(self, sub: str, schema) -> DataFrame | None:
        path = f"{self.root}/{sub}"
        if not exists(self.spark, path):
            return None
        return self.spark.read.schema(schema).parquet(path)

    def catalog(self) -> DataFrame:
        parts = [p for p in (self.base_catalog, self._own("catalog", schemas.MODEL_CATALOG)) if p is not None]
        if not parts:
            return self.spark.createDataFrame([], schemas.MODEL_CATALOG)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def terms(self) -> DataFrame:
        own = self._own("terms", schemas.MODEL_TERMS)
        parts = [p for p in (self.base_terms, own) if p is not None]
        if not parts:
            return self.spark.createDataFrame([], schemas.MODEL_TERMS)
        out = parts[0].select(*schemas.MODEL_TERMS.fieldNames())
        for p in parts[1:]:
            out = out.unionByName(p.select(*schemas.MODEL_TERMS.fieldNames()))
        return out

    def versions(self) -> DataFrame:
        """(model_name, version_at) of every catalog entry."""
        return self.catalog().select("model_name", version_time(F.col("model_name")).alias("version_at"))

    def resolve(self, model_name: str | None = None) -> tuple[str, dt.datetime | None]:
        """The named version, else the newest parsable one; checks it has terms."""
        rows = self.versions().collect()
        if model_name is None:
            timed = [r for r in rows if r.version_at is not None]
            if not timed:
                raise ValueError("no model version name parses as a version time")
            best = max(timed, key=lambda r: (r.version_at, r.model_name))
            chosen = (best.model_name, best.version_at)
        else:
            match = [r for r in rows if r.model_name == model_name]
            if not match:
                raise ValueError(f"model version {model_name!r} is not in the catalog")
            chosen = (match[0].model_name, match[0].version_at)
        if not self.terms().where(F.col("model_name") == chosen[0]).limit(1).collect():
            raise ValueError(f"model version {chosen[0]!r} has no saved terms")
        return chosen

    def load(self, model_name: str) -> LinearModel:
        """The saved model of a version; raises when it is missing."""
        rows = self.catalog().where(F.col("model_name") == model_name).collect()
        if not rows:
            raise ValueError(f"model version {model_name!r} is not in the catalog")
        r = rows[0]
        terms = self.terms().where(F.col("model_name") == model_name).select("term", "idf", "coef")
        if not terms.limit(1).collect():
            raise ValueError(f"model version {model_name!r} has no saved terms")
        spec = ModelSpec(r.model_name, r.preprocessing, r.vectorizer, bool(r.sublinear_tf), r.max_features,
                         r.classifier, float(r.intercept))
        return LinearModel(spec, terms, self._cleaner(spec))

    def _cleaner(self, spec: ModelSpec) -> Cleaner | None:
        if spec.preprocessing != CUSTOM:
            return None
        path = f"{self.root}/cleaners/model_name={spec.model_name}"
        if not exists(self.spark, path):
            raise ValueError(f"model version {spec.model_name!r} has lost its cleaner")
        return Cleaner.restored(*self.spark.read.schema(SAVED_SCHEMA).parquet(path).first())

    # ------------------------------------------------------------ writing
    def next_version(self, now: dt.datetime | None = None) -> str:
        """A version name for a fit at ``now``, later than every catalog time."""
        now = (now or dt.datetime.now()).replace(second=0, microsecond=0)
        latest = self.versions().agg(F.max("version_at")).collect()[0][0]
        if latest is not None and now <= latest:
            now = latest + dt.timedelta(minutes=1)
        return version_name(now)

    def save(self, model: LinearModel, name: str) -> LinearModel:
        """Write a version's terms and catalog row; refuses an existing name."""
        taken = self.catalog().where(F.col("model_name") == name).limit(1).collect()
        if taken or exists(self.spark, f"{self.root}/terms/model_name={name}"):
            raise ValueError(f"model version {name!r} already exists")
        spec = model.spec
        model.terms.select("term", "idf", "coef").write.mode("error").parquet(f"{self.root}/terms/model_name={name}")
        if model.cleaner:
            self.spark.createDataFrame([model.cleaner.saved()], SAVED_SCHEMA).coalesce(1).write.parquet(
                f"{self.root}/cleaners/model_name={name}")
        saved_at = dt.datetime.now().replace(microsecond=0)
        row = [(name, spec.preprocessing, spec.vectorizer, bool(spec.sublinear_tf), spec.max_features,
                spec.classifier, float(spec.intercept), saved_at)]
        self.spark.createDataFrame(row, schemas.MODEL_CATALOG).coalesce(1).write.mode("append").parquet(
            f"{self.root}/catalog")
        return model.named(name)


    def newest(self) -> str | None:
        """The name that ``resolve`` picks, or None where no version can be used."""
        try:
            return self.resolve()[0]
        except ValueError:
            return None

    def promote(self, model: LinearModel, over: str | None) -> LinearModel:
        """Save the model as the newest version, unless the version it was compared with is no longer the newest."""
        if self.newest() != over:
            raise RuntimeError(f"the newest version is no longer {over!r}; compare again")
        return self.save(model, self.next_version())


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))
