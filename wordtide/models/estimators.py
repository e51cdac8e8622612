"""Select an ensemble's base estimator by name."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from wordtide.defaults import SEED, NUM_SHARDS, NUM_TREES
from wordtide.models import linear, trees

_TREE_LEARNERS = {"forest": trees.random_forest, "boosted": trees.boosted_trees}
ESTIMATORS = ("linear", *_TREE_LEARNERS)


@dataclass(frozen=True)
class Estimator:
    """Settings for fitting an ensemble to one series.

    The linear estimator ignores ``tree_count`` and ``seed``.
    """

    name: str = "linear"
    shards: int = NUM_SHARDS
    tree_count: int = NUM_TREES
    seed: int = SEED

    def __post_init__(self) -> None:
        if self.name not in ESTIMATORS:
            raise ValueError(f"estimator must be one of {', '.join(ESTIMATORS)}")

    def fit(self, examples: DataFrame) -> linear.LinearEnsemble | trees.TreeEnsemble:
        """Fit an ensemble to the training rows of materialized examples with a train/test split."""
        if self.name == "linear":
            return linear.fit(examples, self.shards)
        learner = _TREE_LEARNERS[self.name](self.tree_count)
        return trees.fit_shards(examples, learner, self.shards, self.seed)
