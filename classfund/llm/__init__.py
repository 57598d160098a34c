"""Training-data jobs over web documents: URL filtering, quality scoring, near-duplicate
and passage removal, decontamination, sharding, tokenised files and sequence packing."""
