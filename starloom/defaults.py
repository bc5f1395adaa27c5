"""Default parameter values."""

import math
from collections.abc import Mapping
from dataclasses import dataclass

# Rating scale bounds and the sentinel value for a missing prediction.
MIN_STARS = 1
MAX_STARS = 5
NO_PREDICTION = 0

# Minimum rating counts applied during data cleaning.
MIN_USER_RATINGS = 50
MIN_ITEM_RATINGS = 110

# Model hyperparameters.
N_NEIGHBOURS = 20
N_FACTORS = 20
N_ITERATIONS = 20
REG_PARAM = 0.1
LEARNING_RATE = 0.01
N_SEGMENTS = 8

# Recommendation and evaluation settings.
TOP_N = 10
N_FOLDS = 5
N_RESAMPLES = 1000
SEED = 42

# Values are rounded to these precisions before comparison, so floating-point summation order cannot affect ties.
SIMILARITY_DECIMALS = 10
SCORE_DECIMALS = 9


@dataclass(frozen=True)
class RatingScale:
    """The range of ratings a model can predict, such as 0.5 to 5 or -10 to 10. Persisted with the model."""

    low: float = MIN_STARS
    high: float = MAX_STARS

    def __post_init__(self):
        if not (
            math.isfinite(self.low)
            and math.isfinite(self.high)
            and math.ceil(self.low) <= self.high
        ):
            raise ValueError(
                f"a scale must be finite, ascend and hold a whole rating: {self}"
            )

    @property
    def whole(self) -> "RatingScale":
        """The scale narrowed to integer bounds, used to clamp integer predictions."""
        return RatingScale(math.ceil(self.low), math.floor(self.high))

    @property
    def no_answer(self) -> int | None:
        """The sentinel value for a missing prediction, or ``None`` if 0 is a valid rating on this scale."""
        return None if self.low <= NO_PREDICTION <= self.high else NO_PREDICTION

    @classmethod
    def restored(cls, fields: Mapping) -> dict:
        """Return a copy of the saved fields with ``scale`` deserialized into a :class:`RatingScale`."""
        return {**fields, "scale": cls(**fields["scale"])}


DEFAULT_RATING_SCALE = RatingScale()
