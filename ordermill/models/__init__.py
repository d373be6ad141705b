"""Models that impute missing warehouse values and detect errors not covered by any rule.

Each model is trained by aggregation and is itself a small table: fitting returns a DataFrame to
store, and later batches are scored by joining against it.
"""

from datetime import date

# Rows on or after this date are held out from training, to evaluate models on unseen data.
HOLDOUT_START_DATE = date(2023, 1, 1)
