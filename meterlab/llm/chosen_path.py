"""Candidate bucket generation for a set similarity join, using the Chosen Path algorithm.

A set's *signature* samples one token per MinHash function, so two sets match at each position with
probability equal to their Jaccard similarity. A run starts with all sets in one bucket. It samples
1 / threshold positions on average and splits the bucket by the token at each one. A similar pair therefore
shares at least one child bucket in expectation, while dissimilar pairs are pruned. Buckets are split
until they are small, or their members are too similar for splitting to shrink them (Christiani, Pagh and
Sivertsen, "Scalable and robust set similarity join", 2018).
"""

import math
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlab.frames import union_all
from meterlab.llm.joins import join_sparse, join_skewed_groups
from meterlab.llm.workspace import Workspace

SIGNATURE_SIZE = 128

# Depth assumed when estimating the number of runs. More runs are added if they go deeper.
_PLANNED_DEPTH = 4
_DENSITY_POSITIONS = 48


@dataclass(frozen=True)
class ChosenPath:
    """Find each pair with a similarity of at least ``threshold`` with a probability of at least ``recall``."""

    threshold: float = 0.8
    recall: float = 0.999
    bucket_limit: int = 1_024
    seed: int = 0

    def __post_init__(self):
        if not (
            0.1 <= self.threshold <= 1
            and 0 < self.recall <= 0.99999
            and self.bucket_limit > 1
        ):
            raise ValueError(
                "need a threshold from 0.1 to 1, a recall up to 0.99999 and buckets of two or more"
            )

    def agreement_odds(self) -> np.ndarray:
        """Return the binomial PMF of the number of matching signature positions for a pair at the threshold."""
        n, p = SIGNATURE_SIZE, self.threshold
        return np.array(
            [math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)]
        )

    def min_agreement(self) -> int:
        """Return the minimum matching positions for a pair to be verified. Uses 10% of the false negative budget."""
        return int(
            np.searchsorted(np.cumsum(self.agreement_odds()), (1 - self.recall) / 10)
        )

    def recall_after(self, depths: Iterable[int]) -> float:
        """Return the recall of runs with these depths for a pair at the threshold, assuming their deepest buckets."""
        match_rates = np.arange(SIGNATURE_SIZE + 1) / SIGNATURE_SIZE
        min_branches, extra_branch_prob = divmod(1 / self.threshold, 1)
        miss_prob = np.ones_like(match_rates)
        for depth in depths:
            survival_prob = np.ones_like(match_rates)
            for _ in range(depth):
                branch_prob = match_rates * survival_prob
                survival_prob = 1 - (1 - branch_prob) ** min_branches * (
                    1 - extra_branch_prob * branch_prob
                )
            miss_prob *= 1 - survival_prob
        return float(
            (self.agreement_odds() * (1 - miss_prob))[self.min_agreement() :].sum()
        )

    def buckets(self, workspace: Workspace, signatures_df: DataFrame) -> DataFrame:
        """Assign nodes to leaf buckets, returning the ``path`` and ``size`` of each bucket a node belongs to.

        Expects a materialized ``node``, ``signature`` table. Adds runs until their depths guarantee the target recall.
        """
        buckets, depths = [], []
        while self.recall_after(depths) < self.recall:
            depth = max([_PLANNED_DEPTH, *depths])
            num_runs = 1
            while self.recall_after(depths + [depth] * num_runs) < self.recall:
                num_runs += 1
            new_buckets, new_depths = self._run(
                workspace,
                signatures_df.select("node", "signature"),
                range(len(depths), len(depths) + num_runs),
            )
            buckets += new_buckets
            depths += new_depths
        return union_all(
            bucket_df.select("path", "size", "node") for bucket_df in buckets
        )

    def _run(
        self, workspace: Workspace, signatures_df: DataFrame, runs: range
    ) -> tuple[list[DataFrame], list[int]]:
        """Execute several runs together, one tree level per pass, and return their leaf buckets and depths."""
        members_df = signatures_df.withColumn("run", F.explode(F.lit(list(runs))))
        members_df = members_df.withColumn("path", F.xxhash64(F.lit(self.seed), "run"))
        leaves, depths, active_runs = [], dict.fromkeys(runs, 0), list(runs)
        while active_runs:
            depths.update({run: depths[run] + 1 for run in active_runs})
            children_df = self._split(members_df)
            sizes_df = workspace.store(
                children_df.groupBy("path")
                .agg(F.count("*").alias("size"))
                .filter("size > 1")
            )
            assigned_df = workspace.store(
                join_skewed_groups(children_df, sizes_df, "path", "size")
            )
            oversized_df = assigned_df.filter(F.col("size") > self.bucket_limit)
            signatures_df = _get_member_signatures(
                workspace, signatures_df, oversized_df
            )
            oversized_signatures_df = oversized_df.join(signatures_df, "node")
            sparse_df = workspace.store(self._sparse_buckets(oversized_signatures_df))
            active_runs = sparse_df.agg(F.collect_set("run")).first()[0]
            sparse_df = sparse_df.drop("run")
            leaves.append(
                join_skewed_groups(
                    assigned_df, sparse_df, "path", "members", "left"
                ).filter(F.isnull("members"))
            )
            members_df = join_skewed_groups(
                oversized_signatures_df, sparse_df, "path", "members"
            )
        return leaves, list(depths.values())

    def _split(self, members_df: DataFrame) -> DataFrame:
        """Split buckets into children. Positions are hashed from the bucket path, so all its members share them."""
        min_branches, extra_branch_prob = divmod(1 / self.threshold, 1)
        has_extra_branch = F.pmod(
            F.xxhash64("path"), F.lit(1 << 30)
        ) < extra_branch_prob * (1 << 30)
        branches = F.explode(
            F.sequence(F.lit(1), has_extra_branch.cast("int") + int(min_branches))
        )
        token = F.col("signature")[
            F.pmod(F.xxhash64("path", "branch"), F.lit(SIGNATURE_SIZE)).cast("int")
        ]
        child_path = F.xxhash64("path", "branch", token)
        return members_df.withColumn("branch", branches).select(
            child_path.alias("path"), "run", "node"
        )

    def _sparse_buckets(self, members_df: DataFrame) -> DataFrame:
        """Return the buckets worth splitting: those with mean pairwise similarity below the squared threshold.

        Each token's parity acts as a random sign. The squared mean sign at a position estimates the similarity.
        """
        n_odd = [
            F.sum(F.col("signature")[position].bitwiseAND(1))
            for position in range(_DENSITY_POSITIONS)
        ]
        counts_df = members_df.groupBy("path", "run").agg(
            F.count("*").alias("members"), F.array(*n_odd).alias("odd")
        )
        sum_squares = F.aggregate(
            "odd",
            F.lit(0.0),
            lambda acc, n: acc + F.pow(2 * n / F.col("members") - 1, 2),
        )
        return counts_df.filter(
            sum_squares < _DENSITY_POSITIONS * self.threshold**2
        ).drop("odd")


def _get_member_signatures(
    workspace: Workspace, signatures_df: DataFrame, members_df: DataFrame
) -> DataFrame:
    """Return the signatures of nodes in ``members_df``. Deeper levels need only these and avoid shuffling the rest."""
    keys_df = workspace.store(members_df.select(F.col("node").alias("key")).distinct())
    return workspace.store(
        join_sparse(
            signatures_df.withColumn("key", F.col("node")), keys_df, "left_semi"
        ).drop("key")
    )
