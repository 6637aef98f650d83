"""Film reviews dataset: text cleaning, bag-of-words features, word vectors and sentiment models."""
