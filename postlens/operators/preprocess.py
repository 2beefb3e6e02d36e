"""The model preprocessor as a Spark ML Estimator / Model pair.

Categoricals are filled with their mode and coded by sorted category
(unseen values get -1; codes are not scaled).  Numerics are filled with
their exact median and standardised with the population standard
deviation (a constant feature is divided by 1).  Other columns pass
through; an assembled vector feeds MLlib classifiers.

Fitting runs the aggregations of ``postlens.operators.features``; the
fitted statistics are a few numbers per feature and are kept as params, so
the model saves and loads with Spark ML persistence and transforms with
plain column expressions (no join, no Python per row).
"""

from __future__ import annotations

import json

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.param.shared import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.operators import features as FE

PREFIX = "pp_"


class _PreprocessParams(Params):
    categoricalCols = Param(
        Params._dummy(), "categoricalCols", "categorical feature columns", TypeConverters.toListString
    )
    numericCols = Param(
        Params._dummy(), "numericCols", "numeric feature columns", TypeConverters.toListString
    )
    outputCol = Param(Params._dummy(), "outputCol", "assembled vector column", TypeConverters.toString)

    def __init__(self):
        super().__init__()
        self._setDefault(
            categoricalCols=list(FE.CATEGORICAL), numericCols=list(FE.NUMERIC), outputCol="features"
        )

    def feature_names(self) -> list[str]:
        """Output feature order: categoricals first, then numerics."""
        return list(self.getOrDefault("categoricalCols")) + list(self.getOrDefault("numericCols"))


class PostPreprocessor(Estimator, _PreprocessParams, DefaultParamsReadable, DefaultParamsWritable):
    """Learns fill values, category codes and scaling from the rows it is fitted on."""

    @keyword_only
    def __init__(self, *, categoricalCols=None, numericCols=None, outputCol=None):
        super().__init__()
        kwargs = {k: v for k, v in self._input_kwargs.items() if v is not None}
        self._set(**kwargs)

    def _fit(self, dataset: DataFrame) -> "PostPreprocessorModel":
        cats = list(self.getOrDefault("categoricalCols"))
        nums = list(self.getOrDefault("numericCols"))
        modes, codes = {}, {c: [] for c in cats}
        if cats:
            # One query: both read the same counts.
            learned = FE.ordinal_codes(dataset, cats).join(FE.impute_mode(dataset, cats).select("feature", "mode"), "feature")
            for r in sorted(learned.collect(), key=lambda r: r["code"]):
                codes[r["feature"]].append(r["category"])
                modes[r["feature"]] = r["mode"]
        medians, means, scales = {}, {}, {}
        if nums:
            for r in FE.impute_median(dataset, nums).join(FE.standard_scale(dataset, nums), "feature").collect():
                medians[r["feature"]] = r["median"]
                means[r["feature"]] = r["mean"]
                scales[r["feature"]] = r["scale"]
        state = {
            "modes": [modes.get(c) for c in cats],
            "categories": [codes[c] for c in cats],
            "medians": [medians.get(n) for n in nums],
            "means": [means.get(n) for n in nums],
            "scales": [scales.get(n) for n in nums],
        }
        model = PostPreprocessorModel(state=json.dumps(state))
        return self._copyValues(model)


class PostPreprocessorModel(Model, _PreprocessParams, DefaultParamsReadable, DefaultParamsWritable):
    """Applies the fitted preprocessing; adds ``pp_<feature>`` columns and a vector."""

    state = Param(Params._dummy(), "state", "fitted statistics as JSON", TypeConverters.toString)

    @keyword_only
    def __init__(self, *, state=None, categoricalCols=None, numericCols=None, outputCol=None):
        super().__init__()
        kwargs = {k: v for k, v in self._input_kwargs.items() if v is not None}
        self._set(**kwargs)

    def statistics(self) -> dict:
        return json.loads(self.getOrDefault("state"))

    def columns(self) -> dict[str, Column]:
        """Preprocessed value expression of each feature, by feature name."""
        st = self.statistics()
        cats = list(self.getOrDefault("categoricalCols"))
        nums = list(self.getOrDefault("numericCols"))
        out: dict[str, Column] = {}
        for c, mode, cats_c in zip(cats, st["modes"], st["categories"]):
            filled = F.coalesce(F.col(c).cast("string"), F.lit(mode))
            codes = F.array(*[F.lit(v) for v in cats_c]) if cats_c else F.array().cast("array<string>")
            out[c] = (F.array_position(codes, filled) - 1).cast("double")
        for n, med, mean, scale in zip(nums, st["medians"], st["means"], st["scales"]):
            filled = F.coalesce(F.col(n).cast("double"), F.lit(med if med is not None else 0.0))
            out[n] = ((filled - F.lit(mean or 0.0)) / F.lit(scale or 1.0)).cast("double")
        return out

    def _transform(self, dataset: DataFrame) -> DataFrame:
        cols = self.columns()
        names = self.feature_names()
        staged = dataset.select("*", *[cols[n].alias(PREFIX + n) for n in names])
        assembler = VectorAssembler(
            inputCols=[PREFIX + n for n in names], outputCol=self.getOrDefault("outputCol")
        )
        return assembler.transform(staged)
