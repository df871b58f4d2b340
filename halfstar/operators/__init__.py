"""DataFrame operators that clean, profile, sample, split and summarise ratings."""
