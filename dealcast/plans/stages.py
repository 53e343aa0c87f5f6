"""The stages of one build as composable DataFrame plans.

``Inputs`` holds the raw tables of one data folder; ``BuildStages`` derives the
fact, the model and everything scored from it for one ``BuildConfig``. Each
stage is a lazy DataFrame; nothing runs until a result is written or collected.

With a ``stage_root`` (a folder under the cluster's shared checkpoint folder),
the fact and the segment model are written there once, when first used, and
read back. Every later stage then scans those two tables instead of replaying
the extracts again inside each join and broadcast: the plans stay small, the
lineage is cut (a lost executor recomputes from the written tables), and the
read-back still prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from dealcast.config import BuildConfig
from dealcast.operators import backtest as bt
from dealcast.operators import fact as fact_ops
from dealcast.operators import monthly as monthly_ops
from dealcast.operators import scoring
from dealcast.operators import segments as seg
from dealcast.operators import summary as summary_ops
from dealcast.sources import inputs as src


@dataclass(frozen=True)
class Inputs:
    """Raw input tables read with their declared schemas."""

    extracts: DataFrame
    dims: DataFrame
    batches: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, root: str) -> Inputs:
        return cls(
            src.extracts(spark, root),
            # Members are few, so each of their many scans takes a few tasks, not one for each shuffle partition.
            src.dim_members(spark, root).dropDuplicates(["Dimension", "MemberKey"]).coalesce(4).cache(),
            src.load_batches(spark, root),
        )


@dataclass
class BuildStages:
    """Every stage of one build over ``inputs`` with ``cfg``; stages are built once."""

    inputs: Inputs
    cfg: BuildConfig = field(default_factory=BuildConfig)
    stage_root: str | None = None

    @property
    def dims(self) -> DataFrame:
        return self.inputs.dims

    def _stage(self, df: DataFrame, name: str) -> DataFrame:
        """``df`` written once under ``stage_root`` and read back; ``df`` itself without a root."""
        if self.stage_root is None:
            return df
        path = f"{self.stage_root.rstrip('/')}/{name}"
        df.write.mode("errorifexists").parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)

    @cached_property
    def fact(self) -> DataFrame:
        return self._stage(
            fact_ops.build_fact(self.inputs.extracts, self.dims, self.cfg.through_batch, self.cfg.lenient_names),
            "fact",
        )

    @cached_property
    def training(self) -> DataFrame:
        return seg.training_set(self.fact, self.cfg.windows)

    @cached_property
    def candidates(self) -> DataFrame:
        return seg.scoring_candidates(self.fact, self.cfg.windows)

    @cached_property
    def segments(self) -> DataFrame:
        return self._stage(
            seg.fit_segments(self.training, self.dims, scoring.model_outcomes(self.cfg)), "segments"
        )

    @cached_property
    def matched(self) -> DataFrame:
        return scoring.matched_candidates(self.fact, self.segments, self.dims, self.cfg)

    @cached_property
    def jobs(self) -> DataFrame:
        return scoring.job_estimates(self.matched, self.cfg)

    @cached_property
    def monthly(self) -> DataFrame:
        return monthly_ops.monthly_forecast(self.jobs)

    @cached_property
    def summary(self) -> DataFrame:
        return summary_ops.training_summary(self.segments, self.dims)

    @cached_property
    def backtest_rows(self) -> DataFrame:
        return bt.backtest_rows(self.fact, self.segments, self.dims, self.cfg)

    @cached_property
    def test_results(self) -> DataFrame:
        return bt.backtest(self.fact, self.segments, self.dims, self.cfg)
