"""Training-data operators: cleaning, de-duplication, scoring, mixing and sharding of documents."""
