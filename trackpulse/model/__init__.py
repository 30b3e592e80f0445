"""Training, evaluation, promotion and monitoring of the popularity model."""
