"""Machine learning jobs for match scoring, propensity, segmentation and source trust."""
