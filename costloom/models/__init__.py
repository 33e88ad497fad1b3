"""Modeling jobs on rate data: estimation, segmentation, labeling and matching."""
