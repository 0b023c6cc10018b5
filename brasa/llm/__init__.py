"""Jobs that prepare text corpora for training language models: scanning, cleaning,
deduplicating, mixing, formatting, packing and searching documents at scale."""
