"""Default sizes and thresholds. Each job exposes the ones it uses as parameters."""

# Minimum term length, in code points, for a vocabulary and for a daily bag of words.
VOCABULARY_MIN_LENGTH = 3
BAG_MIN_LENGTH = 2

# Term list sizes.
TEXT_VOCABULARY_SIZE = 2000
COUNT_VOCABULARY_SIZE = 5000
SELECTION_SIZE = 100
TEXT_FEATURE_COUNT = 50

# Daily term counts below this threshold are treated as zero.
MIN_DAILY_COUNT = 5

# Phrases whose total count across all days is below this threshold are not scored.
PHRASE_MIN_COUNT = 5

# Fractions of the input rows to sample for a quick run.
POST_SAMPLE_FRACTION = 0.2
UNIGRAM_SAMPLE_FRACTION = 0.05

# Training.
TRAIN_FRACTION = 0.8
NUM_SHARDS = 4
NUM_TREES = 50
NUM_BOOSTED_TREES = 10
POOLED_SPLIT_POINTS = 255
LASSO_PENALTY = 0.05
SEED = 0

# Horizon for projections and for the leading indicator search.
DAYS_AHEAD = 14

# Partition granularity of streaming tables. A lookup reads at least one full partition.
PERIOD = "day"

# Evaluation: relative error tolerances, in percent, and number of bins in the ratio histogram.
TOLERANCES = (10, 40, 50)
HISTOGRAM_BINS = 10
