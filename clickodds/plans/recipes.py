"""Standard model recipes: the feature set and training configuration for each model."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from clickodds.learners.base import Learner, Model
from clickodds.learners.boosting import BoostedTrees
from clickodds.learners.forest import Forest
from clickodds.learners.linear import Logistic
from clickodds.learners.network import EmbeddingNetwork
from clickodds.learners.svm import KernelSvm
from clickodds.operators.feature_sets import BASIC, EXTENDED, GAPS, FeatureSet
from clickodds.operators.preparation import Predictors, fit_scaler
from clickodds.operators.roles import select_role
from clickodds.schema import CODE_COLUMNS, TRAIN


@dataclass(frozen=True)
class Recipe:
    """Training configuration for a model.

    ``standardize`` scales the predictors before fitting, and ``keep_model`` saves the fitted model.
    """

    name: str
    features: FeatureSet
    predictors: Predictors
    learner: Learner
    standardize: bool = False
    keep_model: bool = False

    def fit(self, features_df: DataFrame) -> Model:
        """Fit on the training split. The scaler is fitted on all splits, but uses no labels."""
        train_df = select_role(features_df, TRAIN)
        if not self.standardize:
            return self.learner.fit(train_df, self.predictors)
        scaler = fit_scaler(features_df, self.predictors.names)
        return self.learner.fit(scaler.transform(train_df), self.predictors).after(
            scaler
        )

    def with_learner(self, **overrides) -> "Recipe":
        """Return a copy of the recipe with the given learner parameters overridden."""
        return replace(self, learner=replace(self.learner, **overrides))

    def monitored(self) -> "Recipe":
        """Return a copy that tracks training metrics and saves the fitted model.

        Only boosting and network recipes support this.
        """
        return replace(self.with_learner(track_fit=True), keep_model=True)


CATEGORIES = (*CODE_COLUMNS, "hour")
EXTENDED_AND_CALENDAR = Predictors((*EXTENDED.predictors, "month", "year"))
SHALLOW_TREES = BoostedTrees(
    positive_weight=200,
    rate=0.05,
    depth=3,
    min_leaf_rows=100,
    bins=100,
    row_sample=0.7,
    column_sample=0.9,
    max_rounds=4000,
    patience=30,
)
# MLlib grows trees level-wise and has no L1 regularization. Depth 10 (up to 1024 leaves)
# approximates a limit of 1400 leaves. The 40-row minimum approximates an L1 penalty of 4, which
# zeroes out any leaf whose residuals sum to less than 4 (40 clicks at a probability of 0.1).
DEEP_TREES = BoostedTrees(
    positive_weight=200,
    rate=0.3,
    depth=10,
    min_leaf_rows=40,
    row_sample=0.9,
    column_sample=0.7,
    max_rounds=200,
    patience=25,
    seed=99,
)

BOOST_BASIC = Recipe(
    "boost_basic",
    BASIC,
    Predictors(
        (*CATEGORIES, "day", "qty", "ip_app_count", "ip_app_os_count"), CATEGORIES
    ),
    replace(
        SHALLOW_TREES,
        positive_weight=170,
        column_sample=0.7,
        max_rounds=3000,
        patience=50,
    ),
)
BOOST_EXTENDED = Recipe(
    "boost_extended",
    EXTENDED,
    Predictors(EXTENDED.predictors, (*CATEGORIES, "day")),
    SHALLOW_TREES,
)
BOOST_GAPS = Recipe(
    "boost_gaps", GAPS, Predictors(GAPS.predictors, CATEGORIES), SHALLOW_TREES
)
BOOST_DEEP = Recipe("boost_deep", EXTENDED, Predictors(EXTENDED.predictors), DEEP_TREES)
FOREST = Recipe(
    "forest",
    EXTENDED,
    Predictors(EXTENDED.predictors),
    Forest(positive_weight=200, trees=14, depth=14),
)
LOGISTIC = Recipe(
    "logistic",
    EXTENDED,
    EXTENDED_AND_CALENDAR,
    Logistic(positive_weight=160),
    standardize=True,
)
KERNEL_SVM = Recipe(
    "kernel_svm",
    EXTENDED,
    EXTENDED_AND_CALENDAR,
    KernelSvm(positive_weight=80),
    standardize=True,
)
NETWORK = Recipe(
    "network",
    BASIC,
    Predictors(BASIC.predictors, BASIC.predictors),
    EmbeddingNetwork(positive_weight=200),
    keep_model=True,
)

STANDARD_SUITE = (BOOST_EXTENDED, BOOST_GAPS, BOOST_DEEP, FOREST, NETWORK)
STANDARD_BLEND = (BOOST_BASIC, BOOST_EXTENDED, BOOST_GAPS, FOREST)
RECIPES = {
    recipe.name: recipe
    for recipe in (BOOST_BASIC, *STANDARD_SUITE, LOGISTIC, KERNEL_SVM)
}
