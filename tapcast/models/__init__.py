"""Training, persistence and scoring for logistic regression and random forest models."""
