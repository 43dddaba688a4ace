"""Operations on text corpora for training language models: scoring, filtering, deduplication, mixing."""
