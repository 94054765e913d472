"""Default job settings."""

STATE = "PA"
SEED = 12345

# Embedding dimensions.
CATEGORY_WIDTH = 20
TIP_WIDTH = 30

# Stored feature vectors contain the category embedding followed by 39 attribute features.
EXAMPLE_WIDTH = 59
EXAMPLE_KEY = "example_id"

HIDDEN_UNITS = 10
TRAIN_FRACTION = 0.7
HOLDOUT_SIZE = 680
BATCH_SIZE = 100
