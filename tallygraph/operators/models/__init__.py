"""Models for rating prediction, recommendation, segmentation, trend fitting and link prediction."""
