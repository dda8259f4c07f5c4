"""Training-data jobs: archives, near-duplicates, filtering, scanning, packing and sharding of text corpora."""
