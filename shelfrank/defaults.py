"""Business constants, used as default arguments by the operators."""

# Number of entries in a recommendation list or chart, and of candidates scored per live event.
LIST_SIZE = 20
# Number of recent ratings per user used for live scoring.
HISTORY_SIZE = 21
# A recent rating contributes to a candidate's score only if their similarity strictly exceeds this.
MIN_EVIDENCE_SIM = 0.4
# Similarity threshold above which products are close substitutes.
SUBSTITUTE_SIM = 0.6
# A score strictly above this is a like; any other score is a dislike.
LIKE_THRESHOLD = 3.0
# Rating scale bounds. Out-of-range scores are kept and reported by the audit.
MIN_RATING = 0.5
MAX_RATING = 5.0
# Expected dimension of the saved model's factor vectors.
SAVED_MODEL_RANK = 16
# Fraction of the ratings used for training during hyperparameter tuning.
TRAIN_FRACTION = 0.7
# Seed for all random operations.
SEED = 42
