"""Models for rating tiers, rater bias and revenue estimation."""
