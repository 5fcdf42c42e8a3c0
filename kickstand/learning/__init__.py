"""ML models trained on trips. Predictions are evaluated on dates after the training period."""

# Pass as ``maxIter`` so that the estimator's convergence tolerance decides when training stops.
UNLIMITED_ITERATIONS = 2**31 - 1
