"""Image feature extraction, classifier training and scoring for plankton, on Spark."""

from driftlens.session import attach, build_session

__all__ = ["attach", "build_session"]
