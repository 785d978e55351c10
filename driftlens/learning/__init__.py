"""Classifier architectures, distributed training, persistence and scoring."""
