"""Sentiment class labels and dataset split names."""

NEGATIVE = "negative"
NEUTRAL = "neutral"
POSITIVE = "positive"

# Class order in score arrays. Ties are broken in favour of the earlier class.
SENTIMENTS = (NEGATIVE, NEUTRAL, POSITIVE)
BINARY_SENTIMENTS = (NEGATIVE, POSITIVE)

TRAIN, VAL, TEST = "train", "val", "test"
SPLITS = (TRAIN, VAL, TEST)
