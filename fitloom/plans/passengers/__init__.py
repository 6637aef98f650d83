"""Ship passengers dataset: feature engineering, summary statistics and survival prediction."""
