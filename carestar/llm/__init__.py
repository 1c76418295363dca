"""Preparation of language-model training data: text cleaning, deduplication,
scoring, tokenisation and packing over tables of documents."""
